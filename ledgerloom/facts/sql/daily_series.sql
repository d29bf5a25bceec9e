-- uses: daily_sales
SELECT * REPLACE (daily_revenue::DOUBLE AS daily_revenue, daily_cogs::DOUBLE AS daily_cogs)
FROM daily_sales
