-- uses: median_order_gap, segment_mix_margin, return_reasons, traffic_quality, promo_lift
-- uses: orders_per_customer, region_opportunity, payment_mix, line_return_rates
SELECT 1 AS question_no, NULL::TEXT AS answer, median_gap_days AS value FROM median_order_gap
UNION ALL SELECT 2, max(segment), max(avg_margin) FROM segment_mix_margin WHERE is_best_margin
UNION ALL SELECT 3, max(return_reason), max(n_records)
    FROM return_reasons WHERE category = 'Streetwear' AND is_top_reason
UNION ALL SELECT 4, max(traffic_source), max(avg_bounce_rate) FROM traffic_quality WHERE is_lowest_bounce
UNION ALL SELECT 5, NULL, promo_id_pct FROM promo_lift
UNION ALL SELECT 6, max(age_group), max(n_orders / n_customers) FROM orders_per_customer WHERE is_highest
UNION ALL SELECT 7, arg_min(region, revenue_rank), max(total_revenue) FROM region_opportunity WHERE region <> 'Unknown'
UNION ALL SELECT 8, max(label), max(n_orders) FROM payment_mix WHERE question = 'cancelled_method' AND is_top
UNION ALL SELECT 9, first(label ORDER BY records_per_line DESC, sort_order), max(records_per_line)
    FROM line_return_rates WHERE dimension = 'size'
UNION ALL SELECT 10, max(label), max(avg_payment) FROM payment_mix WHERE question = 'installments' AND is_top
