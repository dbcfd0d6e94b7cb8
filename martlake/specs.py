"""Table specifications for the five retail entities.

One ``TableSpec`` per entity replaces five near-identical staging, quality
and dimension scripts: every job is written once and driven by these specs.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql.types import (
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

MONEY = DecimalType(12, 2)

ADDRESS = StructType(
    [
        StructField("street", StringType()),
        StructField("city", StringType()),
        StructField("postal_code", StringType()),
        StructField("country_code", StringType()),
    ]
)


@dataclass(frozen=True)
class TableSpec:
    """How one entity is staged, checked and versioned.

    name            short name used in reports (``customers``)
    raw_table       name of the raw extract table (``raw_customers``)
    schema          declared schema of the raw extract, ``extract_date`` included
    null_key        column whose NULLs the quality report counts
    duplicate_key   columns whose repeated groups the quality report counts
    merge_key       natural key of the type 2 dimension (NULL is a key value)
    tracked         columns whose change opens a new dimension version
    surrogate_key   name of the per-version surrogate key column
    """

    name: str
    raw_table: str
    schema: StructType
    null_key: str
    duplicate_key: tuple[str, ...]
    merge_key: tuple[str, ...]
    tracked: tuple[str, ...]
    surrogate_key: str

    @property
    def staged_table(self) -> str:
        return f"stg_{self.name}"

    @property
    def dim_table(self) -> str:
        return f"dim_{self.name}"

    @property
    def columns(self) -> list[str]:
        return [f.name for f in self.schema.fields]


def _schema(*fields: tuple[str, object]) -> StructType:
    return StructType([StructField(n, t, True) for n, t in fields])


CUSTOMERS = TableSpec(
    name="customers",
    raw_table="raw_customers",
    schema=_schema(
        ("customer_id", LongType()),
        ("full_name", StringType()),
        ("email_address", StringType()),
        ("address", ADDRESS),
        ("extract_date", DateType()),
    ),
    null_key="customer_id",
    duplicate_key=("customer_id", "email_address"),
    merge_key=("customer_id",),
    tracked=("email_address", "full_name"),
    surrogate_key="dim_customer_sk",
)

PRODUCTS = TableSpec(
    name="products",
    raw_table="raw_products",
    schema=_schema(
        ("product_id", LongType()),
        ("product_name", StringType()),
        ("unit_price", MONEY),
        ("category", StringType()),
        ("extract_date", DateType()),
    ),
    null_key="product_id",
    duplicate_key=("product_id", "product_name"),
    merge_key=("product_id",),
    tracked=("product_name", "unit_price"),
    surrogate_key="dim_product_sk",
)

STORES = TableSpec(
    name="stores",
    raw_table="raw_stores",
    schema=_schema(
        ("store_id", LongType()),
        ("store_name", StringType()),
        ("web_address", StringType()),
        ("latitude", DoubleType()),
        ("longitude", DoubleType()),
        ("extract_date", DateType()),
    ),
    null_key="store_id",
    duplicate_key=("store_id", "store_name"),
    merge_key=("store_id",),
    tracked=("store_name", "web_address", "latitude", "longitude"),
    surrogate_key="dim_store_sk",
)

ORDERS = TableSpec(
    name="orders",
    raw_table="raw_orders",
    schema=_schema(
        ("order_id", LongType()),
        ("order_datetime", TimestampNTZType()),
        ("customer_id", LongType()),
        ("order_status", StringType()),
        ("store_id", LongType()),
        ("extract_date", DateType()),
    ),
    null_key="order_id",
    duplicate_key=("order_id", "customer_id", "order_datetime", "store_id"),
    merge_key=("order_id", "customer_id", "store_id"),
    tracked=("order_status", "order_datetime"),
    surrogate_key="dim_order_sk",
)

ORDER_ITEMS = TableSpec(
    name="order_items",
    raw_table="raw_order_items",
    schema=_schema(
        ("order_id", LongType()),
        ("line_item_id", IntegerType()),
        ("product_id", LongType()),
        ("unit_price", MONEY),
        ("quantity", IntegerType()),
        ("extract_date", DateType()),
    ),
    null_key="order_id",
    duplicate_key=("order_id", "line_item_id", "product_id"),
    merge_key=("order_id", "line_item_id", "product_id"),
    tracked=("unit_price", "quantity"),
    surrogate_key="dim_order_item_sk",
)

# Staging order of the ingest job: an error in one table stops the rest.
INGEST_ORDER: tuple[TableSpec, ...] = (CUSTOMERS, ORDERS, PRODUCTS, ORDER_ITEMS, STORES)

# Order used by reports and dimension loads.
ALL_SPECS: tuple[TableSpec, ...] = (CUSTOMERS, PRODUCTS, STORES, ORDERS, ORDER_ITEMS)

SPECS_BY_NAME = {s.name: s for s in ALL_SPECS}
