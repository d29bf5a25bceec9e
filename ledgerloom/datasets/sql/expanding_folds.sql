WITH numbered AS (
    SELECT
        store_id,
        ledger_date,
        row_number() OVER (PARTITION BY store_id ORDER BY ledger_date) AS i,
        count(*) OVER (PARTITION BY store_id) AS n
    FROM daily_ledger
    WHERE ledger_date <= DATE '2021-12-31'
),
folds AS (SELECT *, n // 6 AS b, unnest([1, 2, 3, 4, 5]) AS fold FROM numbered)
SELECT store_id, fold, ledger_date, if(i <= n - (6 - fold) * b, 'train', 'val') AS fold_role
FROM folds
WHERE b > 0 AND i <= n - (5 - fold) * b
