"""Declared schemas and categorical values for the retailer's twelve raw tables."""

from pyspark.sql.types import (
    DataType,
    DateType,
    DecimalType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

BIGINT = LongType()
INT = IntegerType()
DOUBLE = DoubleType()
TEXT = StringType()
DATE = DateType()

# Keep monetary amounts as decimals until reporting, so that totals do not depend on task completion order.
MONEY = DecimalType(18, 4)
MONEY_SUM = DecimalType(38, 4)

# Valid values of the ordinal categories, in ascending order.
SIZES = ("S", "M", "L", "XL")
AGE_GROUPS = ("18-24", "25-34", "35-44", "45-54", "55+")
ORDER_STATUSES = ("created", "paid", "shipped", "delivered", "returned", "cancelled")

# Expected values of the nominal categories that are one-hot encoded for models.
GENDERS = ("Female", "Male", "Non-binary")
CATEGORIES = ("Casual", "GenZ", "Outdoor", "Streetwear")


def schema_of(**columns: DataType) -> StructType:
    """Build a schema of nullable columns in the given order."""
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


SCHEMAS: dict[str, StructType] = {
    "shop_orders": schema_of(
        order_id=BIGINT,
        store_id=BIGINT,
        order_date=DATE,
        customer_id=BIGINT,
        zip=TEXT,
        order_status=TEXT,
        payment_method=TEXT,
        device_type=TEXT,
        order_source=TEXT,
        payment_value=MONEY,
        installments=INT,
        loaded_at=TimestampNTZType(),
    ),
    "order_items": schema_of(
        order_id=BIGINT,
        line_seq=INT,
        product_id=BIGINT,
        quantity=INT,
        unit_price=MONEY,
        discount_amount=MONEY,
        promo_id=TEXT,
        promo_id_2=TEXT,
    ),
    "products": schema_of(
        product_id=BIGINT,
        product_name=TEXT,
        category=TEXT,
        segment=TEXT,
        size=TEXT,
        color=TEXT,
        price=MONEY,
        cogs=MONEY,
    ),
    "shop_customers": schema_of(
        customer_id=BIGINT,
        zip=TEXT,
        city=TEXT,
        signup_date=TEXT,
        gender=TEXT,
        age_group=TEXT,
        acquisition_channel=TEXT,
    ),
    "zip_areas": schema_of(zip=TEXT, city=TEXT, region=TEXT, district=TEXT),
    "promotions": schema_of(
        promo_id=TEXT,
        promo_name=TEXT,
        promo_type=TEXT,
        discount_value=DOUBLE,
        start_date=DATE,
        end_date=DATE,
        applicable_category=TEXT,
        promo_channel=TEXT,
        stackable_flag=INT,
        min_order_value=MONEY,
    ),
    "shipments": schema_of(
        order_id=BIGINT, ship_date=DATE, delivery_date=DATE, shipping_fee=MONEY
    ),
    "product_returns": schema_of(
        order_id=BIGINT,
        product_id=BIGINT,
        return_date=DATE,
        return_reason=TEXT,
        return_quantity=INT,
        refund_amount=MONEY,
    ),
    "reviews": schema_of(
        order_id=BIGINT,
        product_id=BIGINT,
        customer_id=BIGINT,
        review_date=DATE,
        rating=INT,
        review_text=TEXT,
    ),
    "inventory": schema_of(
        product_id=BIGINT,
        snapshot_date=DATE,
        stock_on_hand=BIGINT,
        units_sold=BIGINT,
        stockout_days=INT,
        fill_rate=DOUBLE,
        sell_through_rate=DOUBLE,
        stockout_flag=INT,
        overstock_flag=INT,
        reorder_flag=INT,
        product_name=TEXT,
        category=TEXT,
        segment=TEXT,
        snapshot_year=INT,
        snapshot_month=INT,
    ),
    "web_traffic": schema_of(
        store_id=BIGINT,
        traffic_date=DATE,
        traffic_source=TEXT,
        sessions=BIGINT,
        bounce_rate=DOUBLE,
        avg_session_duration_sec=DOUBLE,
    ),
    "daily_ledger": schema_of(
        store_id=BIGINT, ledger_date=DATE, revenue=MONEY, cogs=MONEY
    ),
}
