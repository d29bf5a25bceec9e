"""Test hand-computed cases and approximation error bounds. `test_sql_definitions` covers full reports."""

import math
from datetime import date
from decimal import Decimal

import numpy as np
import pytest

from ledgerloom import Catalog
from ledgerloom.analytics import customers, inventory, payments, promotions, queries
from ledgerloom.definitions import load_sql
from ledgerloom.facts.lines import net_lines, with_promotion
from ledgerloom.operators.rows import literal_table
from tests.awkward import write_tables
from tests.comparison import run_sql
from tests.helpers import as_dict


def make_product(product_id, price, cogs):
    return (
        product_id,
        "Shirt",
        "Casual",
        None,
        None,
        None,
        Decimal(price),
        Decimal(cogs),
    )


def make_line(order_id, line_seq, product_id, price):
    return (order_id, line_seq, product_id, 1, Decimal(price), None, None, None)


def test_order_returns_reports_max_and_total_refund(spark, tmp_path):
    refunds = [
        (1, product_id, None, None, 1, Decimal(amount))
        for product_id, amount in ((1, 30), (2, 50))
    ]
    tables = {
        "order_items": [make_line(1, 1, 1, 100), make_line(1, 2, 2, 100)],
        "product_returns": refunds,
    }
    order = queries.order_returns(
        spark, write_tables(tmp_path / "in", tables), str(tmp_path / "out")
    ).first()
    assert (order.max_refund, order.total_refund, order.net_revenue) == (50, 80, 120)
    overview = spark.read.parquet(
        str(tmp_path / "out" / "returns_overview.parquet")
    ).first()
    assert (overview.return_rate_pct, overview.refunds) == (100, 50)


def test_product_at_both_medians_is_classified_as_dog(spark, tmp_path):
    tables = {
        "products": [
            make_product(1, 10, 9),
            make_product(2, 20, 10),
            make_product(3, 30, 3),
        ],
        "order_items": [make_line(key, 1, key, 10 * key) for key in (1, 2, 3)],
    }
    classes = as_dict(
        queries.product_portfolio(spark, write_tables(tmp_path, tables)),
        "product_id",
        "portfolio_class",
    )
    assert classes == {1: "Dogs", 2: "Dogs", 3: "Stars"}


def test_free_shipping_threshold_uses_lowest_mode_on_ties(spark):
    orders = literal_table(
        spark, zip(map(Decimal, (15, 25, 35, 45, 1000))), "payment_value decimal(18,4)"
    )
    result = payments.ConsumerPayments(orders).free_shipping_threshold().first()
    assert (result.n_kept, result.modal_value, result.n_modal, result.threshold) == (
        4,
        20,
        2,
        23,
    )


@pytest.mark.parametrize(
    ("monthly_units", "gmroi", "reorder_point"), [(30, 2, 45), (62, 4.133333, 93)]
)
def test_inventory_plan(spark, tmp_path, monthly_units, gmroi, reorder_point):
    snapshots = [
        (1, date(2022, month, 28), 20, monthly_units, *[None] * 11) for month in (1, 2)
    ]
    data_dir = write_tables(
        tmp_path, {"products": [make_product(1, 10, 6)], "inventory": snapshots}
    )
    tables = Catalog.from_parquet(spark, data_dir)
    lifetime, yearly = (
        inventory.build_inventory_plan(
            tables["inventory"], tables["products"], per_year=per_year
        ).first()
        for per_year in (False, True)
    )
    assert (lifetime.gmroi, yearly.gmroi, lifetime.reorder_point) == pytest.approx(
        (gmroi, 6 * gmroi, reorder_point)
    )


def assert_within_half_a_percent_of_rank(estimate, values, q):
    sorted_values = np.sort(np.asarray(values, dtype=float))
    n = len(values)
    low, high = np.clip(
        [math.floor((q - 0.005) * n), math.ceil((q + 0.005) * n) + 1], 1, n
    )
    assert sorted_values[low - 1] <= estimate <= sorted_values[high - 1]


@pytest.mark.parametrize("folder", ["sample_dir", "awkward_dir", "empty_dir"])
class TestEstimates:
    @pytest.fixture
    def data_dir(self, request, folder):
        return request.getfixturevalue(folder)

    def test_line_quantiles(self, spark, data_dir):
        lines = (
            run_sql(load_sql("sold_lines"), data_dir)
            .to_pandas()
            .dropna(subset="order_date")
        )
        groups = lines.groupby(
            [
                lines["category"].fillna("Unknown"),
                lines["order_date"].map(lambda day: day.year),
            ]
        )
        rows = queries.approx_line_quantiles(spark, data_dir).collect()
        assert len(rows) == groups.ngroups
        for row in rows:
            values = groups.get_group((row.category, row.year_no))["line_revenue"]
            assert row.n_lines == len(values)
            for pct in (25, 50, 75, 95):
                assert_within_half_a_percent_of_rank(row[f"p{pct}"], values, pct / 100)

    def test_rfm_edges(self, spark, data_dir):
        measures = run_sql(load_sql("rfm_measures"), data_dir).to_pandas()
        rows = queries.approx_rfm_edges(spark, data_dir).collect()
        assert len(rows) == (12 if len(measures) else 0)
        for row in rows:
            assert row.n_customers == len(measures)
            assert_within_half_a_percent_of_rank(
                row.edge, measures[row.measure], row.pct / 100
            )

    def test_distinct_customers(self, spark, data_dir):
        exact_counts_sql = """
            SELECT coalesce(place, 'All'), coalesce(year_no::TEXT, 'All'), count(*), count(DISTINCT customer_id)
            FROM (
                SELECT coalesce(region, 'Unknown') AS place, year(order_date) AS year_no, customer_id
                FROM shop_orders LEFT JOIN (SELECT DISTINCT * FROM zip_areas) USING (zip)
                WHERE customer_id IS NOT NULL
            )
            GROUP BY CUBE (place, year_no)
            HAVING count(*) > 0
        """
        exact = {
            row[:2]: row[2:]
            for row in zip(*run_sql(exact_counts_sql, data_dir).to_pydict().values())
        }
        estimated = {
            row[:2]: row[2:]
            for row in queries.approx_region_customers(spark, data_dir).collect()
        }
        assert estimated.keys() == exact.keys()
        for group_key, (n_orders, n_customers) in exact.items():
            assert estimated[group_key] == (
                n_orders,
                pytest.approx(n_customers, rel=0.05, abs=2),
            )


def test_promo_cogs_is_estimated_from_list_revenue_without_cost_column(awkward):
    lines = with_promotion(net_lines(awkward), awkward)
    for row in promotions.compute_promo_roi(lines, lines).collect():
        assert row.total_cogs == pytest.approx(0.55 * row.list_revenue)


def test_tracked_conversion_rate_overrides_estimate(spark):
    schema = "traffic_source string, sessions long, bounce_rate double, conversion_rate double"
    traffic = literal_table(
        spark, [("email", 10, 0.2, 0.3), ("email", 10, 0.4, 0.1)], schema
    )
    tracked, estimated = (
        customers.summarize_traffic_quality(df).first()
        for df in (traffic, traffic.drop("conversion_rate"))
    )
    assert (
        tracked.avg_conversion_rate,
        estimated.avg_conversion_rate,
    ) == pytest.approx((0.2, 0.035))
