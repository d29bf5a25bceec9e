-- uses: purchase_history
WITH train AS (SELECT * FROM purchase_history WHERE split_name = 'train'),
levelled AS (
    SELECT
        *,
        (SELECT coalesce(list_sort(list_distinct(list(age_group)))[2:], []) FROM train) AS ages,
        (SELECT coalesce(list_sort(list_distinct(list(gender)))[2:], []) FROM train) AS genders,
        (SELECT avg(bought_later) FROM train) AS overall_rate
    FROM purchase_history
)
SELECT
    customer_id, split_name, bought_later,
    coalesce((SELECT avg(bought_later) FROM train t WHERE t.region = c.region), overall_rate) AS region_enc,
    coalesce((SELECT avg(bought_later) FROM train t WHERE t.acquisition_channel = c.acquisition_channel), overall_rate)
        AS channel_enc,
    coalesce(array_to_string([if(level = age_group, '1', '0') FOR level IN ages], ''), '') AS age_dummies,
    coalesce(array_to_string([if(level = gender, '1', '0') FOR level IN genders], ''), '') AS gender_dummies
FROM levelled c
