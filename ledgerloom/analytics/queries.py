"""Analytics queries over a directory of Parquet tables. Each query reads only the tables and columns it needs."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import month

from ledgerloom.analytics import (
    customers,
    delivery,
    estimates,
    geography,
    inventory,
    payments,
    portfolio,
    promotions,
    returns,
    rfm,
    sales,
)
from ledgerloom.facts.lines import (
    net_lines,
    order_lines,
    with_customer,
    with_order,
    with_place,
    with_product,
    with_promotion,
)
from ledgerloom.facts.rollups import (
    order_facts,
    aggregate_by_keys,
    aggregate_by_product,
    product_facts,
    reaggregate,
)
from ledgerloom.functions.money import cast_amounts_to_double
from ledgerloom.sources.catalog import Catalog
from ledgerloom.sources.outputs import OutputFolder


def revenue_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily net revenue per store and its trailing mean over 30 days with sales."""
    return sales.compute_revenue_trend(
        order_facts(Catalog.from_parquet(spark, data_dir))
    )


def revenue_leaders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 10 product categories and top 10 delivery cities by net revenue."""
    tables = Catalog.from_parquet(spark, data_dir)
    top_categories = sales.get_top_by_revenue(product_facts(tables), "category")
    return top_categories.unionByName(
        sales.get_top_by_revenue(order_facts(tables, with_place), "city")
    )


def seasonal_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the monthly seasonal index per store, flagging the peak and low months."""
    return sales.compute_seasonal_index(
        Catalog.from_parquet(spark, data_dir)["daily_ledger"]
    )


def category_seasonality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return net revenue by product category and calendar month."""
    tables = Catalog.from_parquet(spark, data_dir)
    monthly_sales = aggregate_by_keys(
        with_order(net_lines(tables), tables),
        "product_id",
        month("order_date").alias("month_no"),
    )
    return sales.compute_category_seasonality(with_product(monthly_sales, tables))


def annual_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return annual revenue and year-over-year growth for the whole ledger and per region."""
    tables = Catalog.from_parquet(spark, data_dir)
    return sales.compute_annual_growth(
        tables["daily_ledger"], order_facts(tables, with_place)
    )


def region_opportunity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare regions by revenue, revenue per customer and on-time delivery."""
    tables = Catalog.from_parquet(spark, data_dir)
    return geography.compute_region_opportunity(
        order_facts(tables, with_place), delivery.get_deliveries_with_location(tables)
    )


def top_districts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 15 districts by net revenue, including revenue per customer."""
    return geography.get_top_districts(
        order_facts(Catalog.from_parquet(spark, data_dir), with_place)
    )


def promo_lift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the promotion usage rate and the lift in net revenue per order line."""
    tables = Catalog.from_parquet(spark, data_dir)
    return promotions.compute_promo_lift(with_promotion(net_lines(tables), tables))


def promo_roi(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return revenue, margin and effective discount per promotion type."""
    tables = Catalog.from_parquet(spark, data_dir)
    promo_totals = aggregate_by_keys(
        with_promotion(net_lines(tables), tables), "product_id", "promo_type_p1"
    )
    return promotions.compute_promo_roi(
        with_product(promo_totals, tables),
        with_promotion(tables["order_items"], tables),
    )


def promo_cannibalization(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare promotional revenue lift with margin erosion for each category."""
    return promotions.compute_promo_cannibalization(
        product_facts(Catalog.from_parquet(spark, data_dir), "has_promo")
    )


def discount_targets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank age and region segments by their reliance on discounts."""
    tables = Catalog.from_parquet(spark, data_dir)
    customer_totals = reaggregate(
        order_facts(tables, with_place), "customer_id", "region"
    )
    return promotions.rank_discount_targets(with_customer(customer_totals, tables))


def order_returns(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compute each order's return flag, refunds and primary category. Write `order_returns` and `returns_overview`."""
    tables = Catalog.from_parquet(spark, data_dir)
    output = OutputFolder(spark, output_dir)
    orders = returns.aggregate_order_returns(with_product(net_lines(tables), tables))
    saved_orders = output.write(
        "order_returns", returns.with_total_refund(orders, tables["product_returns"])
    )
    output.write("returns_overview", returns.summarize_returns(saved_orders))
    return cast_amounts_to_double(
        saved_orders.select(
            "order_id",
            "is_returned",
            "max_refund",
            "total_refund",
            "category",
            "net_revenue",
        )
    )


def returns_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the overall return rate and refunds as a percentage of net revenue."""
    return returns.summarize_returns(
        returns.aggregate_order_returns(
            net_lines(Catalog.from_parquet(spark, data_dir))
        )
    )


def returns_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute order return rates and refunds per product category, banded against the overall rate."""
    tables = Catalog.from_parquet(spark, data_dir)
    return returns.summarize_returns_by_category(
        returns.aggregate_order_returns(with_product(net_lines(tables), tables))
    )


def returns_by_demographic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute order return rates by gender and age group."""
    tables = Catalog.from_parquet(spark, data_dir)
    orders = with_order(returns.aggregate_order_returns(net_lines(tables)), tables)
    return returns.summarize_returns_by_demographic(
        with_customer(returns.aggregate_customer_returns(orders), tables)
    )


def return_reasons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize return reasons, overall and per product category."""
    tables = Catalog.from_parquet(spark, data_dir)
    return returns.summarize_return_reasons(
        tables["product_returns"], tables["products"]
    )


def line_return_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute order line return rates per product category and per garment size."""
    tables = Catalog.from_parquet(spark, data_dir)
    return returns.compute_line_return_rates(
        aggregate_by_product(net_lines(tables)),
        tables["product_returns"],
        tables["products"],
    )


def sla_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare review ratings and returns by delivery speed."""
    tables = Catalog.from_parquet(spark, data_dir)
    rated_deliveries = delivery.with_rating(
        delivery.deliveries(tables), tables["reviews"]
    )
    return delivery.compute_sla_impact(rated_deliveries, tables["product_returns"])


def sla_by_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize delivery time, rating and late delivery rate per region."""
    tables = Catalog.from_parquet(spark, data_dir)
    return delivery.summarize_sla_by_region(
        delivery.with_rating(
            delivery.get_deliveries_with_location(tables), tables["reviews"]
        )
    )


def delivery_gap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare regional box plot statistics of transit days with the national median, for orders with line items."""
    tables = Catalog.from_parquet(spark, data_dir)
    orders_with_lines = tables["order_items"].select("order_id").distinct()
    return delivery.compare_regional_delivery_times(
        delivery.get_deliveries_with_location(tables).join(
            orders_with_lines, "order_id"
        )
    )


def rfm_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer's recency, frequency and monetary quintile scores and marketing segment."""
    return cast_amounts_to_double(
        rfm.compute_rfm_scores(
            rfm.rfm_measures(order_facts(Catalog.from_parquet(spark, data_dir)))
        )
    )


def rfm_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize revenue by RFM segment, with a recommended action for each."""
    return rfm.summarize_rfm_segments(
        rfm.compute_rfm_scores(
            rfm.rfm_measures(order_facts(Catalog.from_parquet(spark, data_dir)))
        )
    )


def channel_ltv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank acquisition channels by customer lifetime value."""
    tables = Catalog.from_parquet(spark, data_dir)
    return customers.rank_channels_by_ltv(
        with_customer(customers.aggregate_customer_spend(order_facts(tables)), tables)
    )


def traffic_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare web traffic sources by sessions, bounce rate and estimated conversion."""
    return customers.summarize_traffic_quality(
        Catalog.from_parquet(spark, data_dir)["web_traffic"]
    )


def median_order_gap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the median number of days between consecutive orders for repeat customers."""
    return customers.compute_median_order_gap(
        Catalog.from_parquet(spark, data_dir)["shop_orders"]
    )


def orders_per_customer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of orders per registered customer for each age group."""
    tables = Catalog.from_parquet(spark, data_dir)
    return customers.compute_orders_per_customer(
        tables["shop_orders"], tables["shop_customers"]
    )


def payment_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the payment method mix of cancelled orders and the mean payment per instalment plan."""
    return payments.compute_payment_mix(
        Catalog.from_parquet(spark, data_dir)["shop_orders"]
    )


def free_shipping_threshold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a free-shipping threshold 15% above the most common consumer cart value."""
    return payments.ConsumerPayments(
        Catalog.from_parquet(spark, data_dir)["shop_orders"]
    ).free_shipping_threshold()


def cart_value_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a histogram of consumer cart values with 50 equal-width bins."""
    return payments.ConsumerPayments(
        Catalog.from_parquet(spark, data_dir)["shop_orders"]
    ).histogram()


def segment_mix_margin(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each product segment's share of order lines and mean list margin."""
    tables = Catalog.from_parquet(spark, data_dir)
    return portfolio.compute_segment_mix_margin(
        tables["products"], portfolio.aggregate_units_sold(tables["order_items"])
    )


def product_portfolio(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute revenue, margin, return rate and portfolio class for each product with sales."""
    return cast_amounts_to_double(
        portfolio.classify_product_portfolio(
            product_facts(Catalog.from_parquet(spark, data_dir))
        )
    )


def portfolio_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the four portfolio classes to show which products to promote or discontinue."""
    products = product_facts(Catalog.from_parquet(spark, data_dir))
    return portfolio.summarize_portfolio(portfolio.classify_product_portfolio(products))


def sample_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a deterministic sample of 800 products with sales, for plotting."""
    return portfolio.sample_products(
        Catalog.from_parquet(spark, data_dir)["order_items"]
    )


def zombie_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all stocked products, flagging dead stock: slow-moving, low-earning products still on hand."""
    tables = Catalog.from_parquet(spark, data_dir)
    return inventory.flag_dead_stock(tables["inventory"], tables["products"])


def inventory_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each product's gross margin return on inventory (GMROI), safety stock and reorder point."""
    tables = Catalog.from_parquet(spark, data_dir)
    return inventory.build_inventory_plan(tables["inventory"], tables["products"])


def category_gmroi(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each category's GMROI relative to break-even and the sum of its reorder points."""
    return inventory.compute_category_gmroi(inventory_plan(spark, data_dir))


def stockout_seasonality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize stockouts by category and month."""
    tables = Catalog.from_parquet(spark, data_dir)
    return inventory.compute_stockout_seasonality(
        tables["inventory"], tables["products"]
    )


def approx_line_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the quartiles and 95th percentile of line revenue per category and year."""
    tables = Catalog.from_parquet(spark, data_dir)
    return estimates.estimate_line_revenue_quantiles(
        with_product(with_order(order_lines(tables), tables), tables)
    )


def approx_region_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct purchasing customers per region and year, with totals across both."""
    tables = Catalog.from_parquet(spark, data_dir)
    return estimates.estimate_customers_by_region(
        with_place(tables["shop_orders"], tables)
    )


def approx_rfm_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the quintile boundaries of customer recency, frequency and monetary value."""
    return estimates.estimate_rfm_edges(
        order_facts(Catalog.from_parquet(spark, data_dir))
    )
