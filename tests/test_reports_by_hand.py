"""Test reports against hand-computed results on small synthetic inputs with ties, nulls and boundary values."""

from datetime import date, timedelta

import pytest
from pyspark.sql.functions import expr

from ledgerloom.analytics import queries, rfm
from ledgerloom.operators.rows import literal_table
from ledgerloom.plans.review import business_review_run
from tests.helpers import write_partial_tables

DAY = date(2022, 3, 1)
LINE_COLUMNS = "order_id product_id quantity unit_price"
ZIPS = (
    "zip region",
    [
        ("1", "East"),
        ("1", "East"),
        ("2", "North"),
        ("3", "South"),
        ("4", "West"),
        ("5", "Centre"),
    ],
)


def build_shipment_table(days_by_order: dict[int, int | None]) -> tuple:
    rows = [
        (order_id, DAY, None if days is None else DAY + timedelta(days))
        for order_id, days in days_by_order.items()
    ]
    return "order_id ship_date delivery_date", rows + rows[:1]


def assert_rows_equal(report, expected: list[tuple]) -> None:
    assert [tuple(row) for row in report.orderBy(*report.columns).collect()] == list(
        map(pytest.approx, expected)
    )


@pytest.mark.parametrize(
    ("lines", "expected"),
    [
        (
            [
                (1, 1, 2, 100, 20, "P"),
                (2, 1, 1, 100, None, "p"),
                (3, 1, 1, 50, 0, None),
                (4, 1, 1, 20, 0, None),
            ],
            (4, 50, 150, 50, 200),
        ),
        ([(1, 1, 2, 100, 20, "P"), (4, 1, 1, 20, 0, None)], (2, 50, 150, 75, 100)),
        ([(3, 1, 1, 50, 0, None)], (1, 0, 50, 50, 0)),
    ],
    ids=["unknown_promotions_are_plain", "a_baseline_of_zero", "no_promoted_line"],
)
def test_promo_lift(spark, tmp_path, lines, expected):
    folder = write_partial_tables(
        tmp_path,
        order_items=(f"{LINE_COLUMNS} discount_amount promo_id", lines),
        promotions=("promo_id start_date", [("P", DAY)]),
        product_returns=(
            "order_id product_id refund_amount",
            [(1, 1, 10), (1, 1, 20), (4, 1, 99)],
        ),
    )
    assert_rows_equal(queries.promo_lift(spark, folder), [expected])


def test_promo_cannibalization(spark, tmp_path):
    lines = [
        (1, 1, 1, 100, 0, None),
        (2, 2, 1, 300, 0, None),
        (3, 1, 3, 100, 90, "unknown"),
        (4, 3, 1, 10, 0, "P"),
    ]
    folder = write_partial_tables(
        tmp_path,
        order_items=(
            f"{LINE_COLUMNS} discount_amount promo_id",
            [*lines, (5, 4, 1, 10, 0, None)],
        ),
        products=(
            "product_id category cogs",
            [(1, "Casual", 60), (2, "Casual", None), (3, "GenZ", 4), (4, None, 1)],
        ),
    )
    expected = [
        ("Casual", 200, 210, 40, 30, 2, 3, 5, 25),
        ("GenZ", 0, 10, 0, 6, 0, 1, None, None),
    ]
    assert_rows_equal(queries.promo_cannibalization(spark, folder), expected)


def test_discount_targets(spark, tmp_path):
    orders = [
        (1, 1, "1"),
        (2, 1, "2"),
        (3, 1, "9"),
        (4, 2, "1"),
        (5, 2, "2"),
        (6, 2, "3"),
        (7, 2, "4"),
        (8, 3, "1"),
    ]
    prices = [
        (1, 10, "P"),
        (2, 5, "P"),
        (2, 5, None),
        (3, 0, "P"),
        (4, 10, "P"),
        (5, 20, None),
        (6, 30, None),
    ]
    folder = write_partial_tables(
        tmp_path,
        order_items=(
            f"{LINE_COLUMNS} promo_id",
            [
                (order_id, 1, 1, *rest)
                for order_id, *rest in [*prices, (7, 40, None), (8, 1, "P")]
            ],
        ),
        shop_orders=("order_id customer_id zip", orders),
        shop_customers=(
            "customer_id age_group",
            [(1, "18-24"), (2, "55+"), (3, "18–24")],
        ),
        zip_areas=ZIPS,
    )
    expected = [
        ("18-24", "East", 10, 1, 10, 0.1, 1, True, True, False),
        ("18-24", "North", 10, 0.5, 5, 0.1, 2, True, False, False),
        ("18-24", "Unknown", 0, 1, 0, None, 7, False, True, False),
        ("55+", "East", 10, 1, 10, 0.1, 3, True, True, False),
        ("55+", "North", 20, 0, 20, 0, 4, True, False, True),
        ("55+", "South", 30, 0, 30, 0, 5, True, False, True),
        ("55+", "West", 40, 0, 40, 0, 6, False, False, True),
    ]
    assert_rows_equal(queries.discount_targets(spark, folder), expected)


def test_sla_impact(spark, tmp_path):
    folder = write_partial_tables(
        tmp_path,
        shipments=build_shipment_table(
            {1: 0, 2: 4, 3: 5, 4: 9, 5: 10, 6: 60, 7: 61, 8: -1, 9: None}
        ),
        reviews=(
            "order_id rating",
            [(1, 5), (1, 5), (1, 2), (2, 5), (3, 2), (4, None), (7, 1)],
        ),
        product_returns=(
            "order_id return_quantity",
            [(1, 0), (3, 1), (5, 2), (6, 0), (6, 1)],
        ),
    )
    expected = [
        ("late", 2, 100 / 3, 2, 50, 2.5, 50),
        ("on_time", 2, 100 / 3, 4.5, 0, 0, 0),
        ("very_late", 2, 100 / 3, None, 100, None, 100),
    ]
    assert_rows_equal(queries.sla_impact(spark, folder), expected)


@pytest.fixture
def regions(tmp_path):
    """Write 20 deliveries for each of five regions, of which 3, 4, 5, 6 and 6 are late (five days instead of four)."""
    n_late = {1: 3, 2: 4, 3: 5, 4: 6, 5: 6}
    orders = [
        (100 * zip_code + n, n % 2, str(zip_code))
        for zip_code in n_late
        for n in range(20)
    ]
    prices = [(100, 3), (101, 2), (200, 4), (201, 3), (300, 7), (999, 1)]
    return write_partial_tables(
        tmp_path,
        shop_orders=("order_id customer_id zip", orders),
        order_items=(
            LINE_COLUMNS,
            [(order_id, 1, 1, price) for order_id, price in prices],
        ),
        shipments=build_shipment_table(
            {
                order_id: 4 + (order_id % 100 < n_late[order_id // 100])
                for order_id, _, _ in orders
            }
            | {999: 1}
        ),
        reviews=("order_id rating", [(100, 1), (100, 3), (101, 5)]),
        zip_areas=ZIPS,
    )


def test_sla_by_region(spark, regions):
    expected = [
        ("Centre", 20, 4.3, None, 30, "high", True),
        ("East", 20, 4.15, 3.5, 15, "low", False),
        ("North", 20, 4.2, None, 20, "medium", False),
        ("South", 20, 4.25, None, 25, "medium", False),
        ("West", 20, 4.3, None, 30, "high", False),
    ]
    assert_rows_equal(queries.sla_by_region(spark, regions), expected)


def test_region_opportunity(spark, regions):
    expected = [
        ("East", 5, 2, 2, 2.5, 25, 2, False, 3, 85, True),
        ("North", 7, 2, 2, 3.5, 35, 4, False, 1, 80, False),
        ("South", 7, 1, 1, 7, 35, 7, True, 2, 75, False),
        ("Unknown", 1, 0, 1, 1, 5, None, False, 4, None, False),
    ]
    assert_rows_equal(queries.region_opportunity(spark, regions), expected)


def test_seasonal_index(spark, tmp_path):
    revenues = {1: [150, 150, 100, 99, 1], 2: [5, -5], 3: [1, 1]}
    ledger = [
        (store, date(2021, month, 1), x)
        for store in revenues
        for month, x in enumerate(revenues[store], 1)
    ]
    folder = write_partial_tables(
        tmp_path,
        daily_ledger=("store_id ledger_date revenue", [*ledger, (1, DAY, 100)]),
    )
    expected = [
        (1, 1, 150, 1.5, "high", True, False),
        (1, 2, 150, 1.5, "high", False, False),
        (1, 3, 100, 1, "medium", False, False),
        (1, 4, 99, 0.99, "low", False, False),
        (1, 5, 1, 0.01, "low", False, True),
        (2, 1, 5, None, None, False, False),
        (2, 2, -5, None, None, False, False),
        (3, 1, 1, 1, "medium", True, True),
        (3, 2, 1, 1, "medium", False, False),
    ]
    assert_rows_equal(queries.seasonal_index(spark, folder), expected)


def test_annual_growth(spark, tmp_path):
    ledger = [
        (date(year, 1, 1), x)
        for year, x in [(2017, 60), (2017, 40), (2019, 150), (2020, 0), (2021, 7)]
    ]
    folder = write_partial_tables(
        tmp_path,
        daily_ledger=("ledger_date revenue", ledger),
        shop_orders=(
            "order_id order_date zip",
            [(1, date(2020, 12, 31), "1"), (2, DAY, "1"), (3, DAY, None)],
        ),
        order_items=(
            LINE_COLUMNS,
            [(1, 1, 1, 40), (2, 1, 3, 10), (3, 1, 1, 5), (4, 1, 1, 999)],
        ),
        zip_areas=ZIPS,
    )
    expected = [
        ("ledger", "All", 2017, 100, None),
        ("ledger", "All", 2019, 150, 50),
        ("ledger", "All", 2020, 0, -100),
        ("ledger", "All", 2021, 7, None),
        ("lines", "East", 2020, 40, None),
        ("lines", "East", 2022, 30, -25),
        ("lines", "Unknown", 2022, 5, None),
    ]
    assert_rows_equal(queries.annual_growth(spark, folder), expected)


def test_rfm_segment_boundaries(spark):
    segments = {
        "Champions": [444],
        "Loyal": [344, 434, 443, 331, 333],
        "New Customers": [425, 421],
        "At-Risk": [233, 155],
        "Cant Lose": [223, 113],
        "Lost": [152, 111],
        "Potential": [323, 232, 222],
    }
    scores = literal_table(
        spark, [(code,) for codes in segments.values() for code in codes], "code int"
    )
    digits = map(expr, ("code div 100", "code div 10 % 10", "code % 10"))
    actual = dict(scores.select("code", rfm.assign_segment(*digits)).collect())
    assert actual == {code: name for name, codes in segments.items() for code in codes}


def test_impact_estimates(spark, tmp_path):
    """Customer 1 has two old orders and is At-Risk. Products 2 and 3 exceed neither median (BCG "dogs" quadrant)."""
    later_date = DAY + timedelta(100)
    folder = write_partial_tables(
        tmp_path,
        shop_orders=(
            "order_id order_date customer_id zip order_status",
            [
                (1, DAY, 1, "1", "delivered"),
                (2, DAY, 1, "1", "Completed"),
                (3, later_date, 2, "2", "shipped"),
            ],
        ),
        order_items=(
            f"{LINE_COLUMNS} line_seq",
            [(1, 1, 1, 700, 1), (2, 2, 1, 300, 1), (3, 3, 1, 100, 1)],
        ),
        products=(
            "product_id category cogs",
            [(1, "Casual", 70), (2, "Casual", 100), (3, "GenZ", 90)],
        ),
        product_returns=(
            "order_id product_id return_quantity refund_amount",
            [(2, 2, 1, 100)],
        ),
        shipments=build_shipment_table({1: 4, 2: 10, 3: 60}),
        inventory=(
            "product_id snapshot_date stockout_days",
            [(1, DAY, 1), (2, DAY, 4), (3, DAY, 2)],
        ),
        daily_ledger=(
            "store_id ledger_date revenue",
            [(1, DAY, 1299), (1, later_date, 701)],
        ),
        zip_areas=ZIPS,
    )
    expected = {
        "return_saving": 0.3 * 100,
        "win_back": 0.2 * 900,
        "stockout_loss": 12 * 500 * 2.5,
        "stock_saving": 30 * 500,
        "peak_top_up_pct": 79,
        "sla_gain": 25,
        "dogs_saving": 0.15 * 300,
        "region_uplift": 800,
    }
    assert dict(business_review_run(spark, folder).collect()) == pytest.approx(expected)
