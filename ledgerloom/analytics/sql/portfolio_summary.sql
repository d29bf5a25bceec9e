-- uses: product_portfolio
SELECT
    portfolio_class,
    count(*) AS n_products,
    fsum(net_revenue) AS total_revenue,
    fsum(revenue_share_pct) AS revenue_share_pct,
    favg(margin_pct) AS avg_margin_pct,
    favg(return_rate_pct) AS avg_return_rate_pct,
    CASE portfolio_class
        WHEN 'Stars' THEN 'Invest in stock and visibility'
        WHEN 'Cash Cows' THEN 'Defend volume and negotiate costs down'
        WHEN 'Question Marks' THEN 'Test whether more exposure brings volume'
        ELSE 'Sell off the stock and retire'
    END AS recommendation
FROM product_portfolio
GROUP BY portfolio_class
