-- uses: sold_lines
WITH means AS (
    SELECT
        count(*) AS n_lines,
        100 * count(promo_id) / nullif(count(*), 0) AS promo_id_pct,
        coalesce(avg(net_revenue) FILTER (promo_type IS NOT NULL), avg(net_revenue)) AS avg_promoted,
        coalesce(nullif(avg(net_revenue) FILTER (promo_type IS NULL), 0), avg(net_revenue)) AS avg_plain
    FROM sold_lines
)
SELECT *, 100 * (avg_promoted - avg_plain) / (avg_plain + 1e-9) AS lift_pct FROM means
