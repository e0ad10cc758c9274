"""Explicit schemas for the landing and warehouse tables. Schemas are never inferred."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql.types import (
    ArrayType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

STRING = StringType()
INT = IntegerType()
LONG = LongType()
DOUBLE = DoubleType()
DATE = DateType()
TIMESTAMP_NTZ = TimestampNTZType()


def build_schema(**columns: DataType) -> StructType:
    """Build a schema of nullable columns in the given order."""
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


def extend_schema(base: StructType, **columns: DataType) -> StructType:
    """Return a copy of `base` with the given columns appended."""
    return StructType(base.fields + build_schema(**columns).fields)


ORDER = build_schema(
    order_id=STRING,
    customer_id=LONG,
    product_id=LONG,
    product_name=STRING,
    category=STRING,
    order_date=DATE,
    city=STRING,
    state=STRING,
    zone=STRING,
    tier=STRING,
    quantity=INT,
    unit_price=DOUBLE,
    discount_pct=DOUBLE,
    amount=LONG,
    payment_method=STRING,
    status=STRING,
    age_group=STRING,
    traffic_source=STRING,
    delivery_days=INT,
    ab_group=STRING,
)

ENRICHED_ORDER = extend_schema(
    ORDER,
    month=STRING,
    month_name=STRING,
    dow=STRING,
    week=INT,
    year=INT,
    is_returned=INT,
)

ORDER_MESSAGE = build_schema(
    message_id=LONG,
    updated_at=TIMESTAMP_NTZ,
    order_id=STRING,
    customer_id=LONG,
    product_id=LONG,
    order_date=DATE,
    city=STRING,
    quantity=INT,
    discount=DOUBLE,
    payment_method=STRING,
    status=STRING,
    age_group=STRING,
    traffic_source=STRING,
    delivery_days=INT,
    ab_group=STRING,
)

# `rating` is raw JSON because the catalogue service may send an object, a number or a string.
RAW_PRODUCT = build_schema(
    id=LONG,
    title=STRING,
    description=STRING,
    category=STRING,
    price=DOUBLE,
    rating=STRING,
)

PRODUCT = build_schema(
    product_id=LONG,
    product_name=STRING,
    category=STRING,
    category_mapped=STRING,
    price_usd=DOUBLE,
    price_inr=DOUBLE,
    rating_score=DOUBLE,
    rating_count=INT,
    description=STRING,
)

CART = build_schema(
    id=LONG,
    user_id=LONG,
    products=ArrayType(build_schema(id=LONG, product_id=LONG, quantity=INT)),
)

CART_LINE = build_schema(
    cart_id=LONG, user_id=LONG, cart_date=DATE, product_id=LONG, quantity=INT
)

VISIT_EVENT = build_schema(
    event_id=LONG,
    event_time=TIMESTAMP_NTZ,
    received_at=TIMESTAMP_NTZ,
    visitor_id=LONG,
    customer_id=LONG,
    stage=STRING,
    product_id=LONG,
    traffic_source=STRING,
    ab_group=STRING,
)

CUSTOMER_ATTRIBUTES = ("age_group", "city", "state", "zone", "tier")

CUSTOMER = build_schema(
    customer_id=LONG,
    **dict.fromkeys(CUSTOMER_ATTRIBUTES, STRING),
    first_order_date=DATE,
    last_order_date=DATE,
    total_orders=LONG,
    total_spend=DOUBLE,
)

LANDED_TABLES = {
    "order_history": ORDER,
    "order_feed": ORDER_MESSAGE,
    "order_csv": build_schema(line_id=LONG, file_name=STRING, line_no=INT, line=STRING),
    "product_pages": build_schema(page_id=LONG, fetched_at=TIMESTAMP_NTZ, body=STRING),
    "product_snapshot": RAW_PRODUCT,
    "cart_pages": build_schema(
        page_id=LONG, fetched_at=TIMESTAMP_NTZ, carts=ArrayType(CART)
    ),
    "visit_events": VISIT_EVENT,
    "city_geography": build_schema(city=STRING, state=STRING, zone=STRING, tier=STRING),
    "category_map": build_schema(category=STRING, category_label=STRING),
}


@dataclass(frozen=True)
class WarehouseTable:
    """A star schema table definition, including constraints the file format cannot enforce."""

    name: str
    schema: StructType
    key: str
    required: tuple[str, ...] = ()
    defaults: Mapping[str, int | float] = field(default_factory=dict)

    @property
    def changes_name(self) -> str:
        """Name of the change log table that records row changes from an incremental update."""
        return f"{self.name}_changes"


DIM_PRODUCTS = WarehouseTable(
    "dim_products", PRODUCT, "product_id", required=("product_name",)
)

# Store each attribute's source order ID so that later batches can be merged with exact results.
DIM_CUSTOMERS = WarehouseTable(
    "dim_customers",
    extend_schema(
        CUSTOMER, **{f"{name}_order_id": STRING for name in CUSTOMER_ATTRIBUTES}
    ),
    "customer_id",
    defaults={"total_orders": 0, "total_spend": 0.0},
)

FACT_ORDERS = WarehouseTable(
    "fact_orders",
    ENRICHED_ORDER,
    "order_id",
    required=("order_date", "amount"),
    defaults={"quantity": 1, "discount_pct": 0.0, "is_returned": 0},
)
