"""Sales facts: priced order lines joined to the current dimensions, and the
store, product and day summaries built on them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from martlake.functions.columns import nulls_last_struct, surrogate_key
from martlake.plans.context import Warehouse
from martlake.session import new_run_root
from martlake.sources.store import TableStore
from martlake.specs import ALL_SPECS, CUSTOMERS, ORDER_ITEMS, ORDERS, PRODUCTS, STORES, TableSpec

MONEY_SUM = "decimal(38,2)"

SALES_LINE_COLUMNS = [
    "order_id", "line_item_id", "product_id", "customer_id", "store_id", "order_datetime", "order_status",
    "quantity", "unit_price", "list_price", "line_amount", "customer_found", "product_found", "store_found",
]


def line_amount(quantity="quantity", unit_price="unit_price") -> F.Column:
    """Quantity times the line's own unit price, exact decimal; NULL if either is NULL."""
    return (F.col(quantity).cast("decimal(10,0)") * F.col(unit_price)).cast(MONEY_SUM)


def sales_lines_from(
    lines: DataFrame,
    orders: DataFrame,
    customers: DataFrame | None = None,
    products: DataFrame | None = None,
    stores: DataFrame | None = None,
) -> DataFrame:
    """Priced order lines with lookups of the current customer, product and store.

    Customers and stores are attached to the orders before the orders meet
    the lines: orders are about a quarter the size of lines, so the shuffle
    by customer_id moves orders, not lines. Lookups are left joins on keys
    that are unique among active versions, so they never drop or repeat a
    line; a lookup that is not needed can be left out without changing any
    total.
    """
    o = orders.select("order_id", "customer_id", "store_id", "order_datetime", "order_status")
    if customers is not None:
        c = customers.select("customer_id", F.lit(True).alias("customer_found"))
        o = o.join(c, "customer_id", "left")
    if stores is not None:
        s = stores.select("store_id", F.lit(True).alias("store_found"))
        o = o.join(s, "store_id", "left")
    li = lines.select("order_id", "line_item_id", "product_id", "quantity", "unit_price")
    out = li.join(o, "order_id", "inner")
    if products is not None:
        p = products.select("product_id", F.col("unit_price").alias("list_price"), F.lit(True).alias("product_found"))
        out = out.join(p, "product_id", "left")
    for flag in ("customer_found", "product_found", "store_found"):
        if flag in out.columns:
            out = out.withColumn(flag, F.coalesce(F.col(flag), F.lit(False)))
    return out.withColumn("line_amount", line_amount())


def sales_lines_of(wh: Warehouse, lookups: bool = True) -> DataFrame:
    """Sales lines from the current versions; every column used is a key or a tracked value."""
    v = {s.name: wh.current_values(s) for s in (CUSTOMERS, PRODUCTS, STORES, ORDERS, ORDER_ITEMS)}
    if not lookups:
        return sales_lines_from(v["order_items"], v["orders"])
    return sales_lines_from(v["order_items"], v["orders"], v["customers"], v["products"], v["stores"])


def sales_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every current order line joined to its order, customer, product and store, priced."""
    return sales_lines_of(Warehouse(spark, source_dir)).select(*SALES_LINE_COLUMNS)


def sales_measures(lines: DataFrame, by: list) -> DataFrame:
    """Amount, quantity and line count (lines with a non-NULL order id) per group."""
    return lines.groupBy(*by).agg(
        F.sum("line_amount").cast(MONEY_SUM).alias("amount"),
        F.sum("quantity").cast("bigint").alias("quantity"),
        F.count("order_id").alias("lines"),
    )


def fact_sales_from(lines: DataFrame) -> DataFrame:
    m = sales_measures(lines, ["store_id", "product_id"])
    return m.select(
        "store_id", "product_id",
        F.col("amount").alias("total_sales_amount"),
        F.col("quantity").alias("total_quantity_sold"),
        F.col("lines").alias("num_orders"),
    )


def fact_customer_sales_from(lines: DataFrame) -> DataFrame:
    return lines.select(
        "order_id",
        F.col("line_item_id").alias("order_item_id"),
        F.col("order_datetime").alias("order_date"),
        F.when(F.col("customer_found"), F.col("customer_id")).alias("customer_id"),
        F.when(F.col("product_found"), F.col("product_id")).alias("product_id"),
        F.when(F.col("store_found"), F.col("store_id")).alias("store_id"),
        "quantity",
        "unit_price",
        F.col("line_amount").alias("total_amount"),
    )


def fact_daily_sales_summary_from(lines: DataFrame) -> DataFrame:
    m = sales_measures(lines, [F.col("order_datetime").alias("order_date"), "store_id", "product_id"])
    return m.select(
        "order_date", "store_id", "product_id",
        F.col("quantity").alias("total_qty"),
        F.col("amount").alias("total_revenue"),
        F.col("lines").alias("total_orders"),
    )


def with_new_orders(lines: DataFrame) -> DataFrame:
    """Mark the first line of each order per day, store and product with 1, so that orders can be counted by a sum.

    Lines just joined on order_id or product_id already lie together for this; counting
    distinct orders later would shuffle them twice.
    """
    same = Window.partitionBy("order_id", "product_id", "store_id", F.to_date("order_datetime")).orderBy("line_item_id")
    return lines.withColumn("new_order", ((F.row_number().over(same) == 1) & F.col("order_id").isNotNull()).cast("int"))


def daily_sales_by_date_from(lines: DataFrame) -> DataFrame:
    """Sales per day, store and product; lines from ``with_new_orders`` spare the count of distinct orders."""
    marked = "new_order" in lines.columns
    return lines.groupBy(
        F.to_date("order_datetime").alias("sale_date"), "store_id", "product_id"
    ).agg(
        F.sum("quantity").cast("bigint").alias("total_qty"),
        F.sum("line_amount").cast(MONEY_SUM).alias("total_revenue"),
        F.count("order_id").alias("total_orders"),
        (F.sum("new_order") if marked else F.count_distinct("order_id")).alias("distinct_orders"),
    )


def _written(spark: SparkSession, table: str, df: DataFrame) -> DataFrame:
    """Overwrite ``table`` in this run's folder and return what was written."""
    return TableStore(spark, new_run_root(spark)).write(table, df)


def fact_sales(spark: SparkSession, source_dir: str) -> DataFrame:
    """Total sales amount, quantity and line count per store and product.

    Only the order join is needed: the lookups neither drop nor repeat lines.
    """
    wh = Warehouse(spark, source_dir)
    return _written(spark, "fact_sales", fact_sales_from(sales_lines_of(wh, lookups=False)))


def fact_customer_sales(spark: SparkSession, source_dir: str) -> DataFrame:
    """One priced row per current order line with the matched dimension ids."""
    wh = Warehouse(spark, source_dir)
    return _written(spark, "fact_customer_sales", fact_customer_sales_from(sales_lines_of(wh)))


def fact_daily_sales_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """Quantity, revenue and line count per order timestamp, store and product."""
    wh = Warehouse(spark, source_dir)
    return _written(spark, "fact_daily_sales_summary", fact_daily_sales_summary_from(sales_lines_of(wh, lookups=False)))


def daily_sales_by_date(spark: SparkSession, source_dir: str) -> DataFrame:
    """Quantity, revenue, line count and distinct orders per calendar day, store and product."""
    wh = Warehouse(spark, source_dir)
    lines = with_new_orders(sales_lines_of(wh, lookups=False))
    return _written(spark, "daily_sales_by_date", daily_sales_by_date_from(lines))


def fact_with_surrogate_keys(spark: SparkSession, source_dir: str) -> DataFrame:
    """The per-line fact with the surrogate key of each matched active dimension version."""
    wh = Warehouse(spark, source_dir)
    # Surrogate keys follow from key and start of a version. They hardly compress, so the joins carry the starts.
    d = {s.name: wh.dims[s.name].withColumn(f"{s.name}_from", F.col("effective_from")) for s in ALL_SPECS}
    lines = d["order_items"].select("order_id", "line_item_id", "product_id", "quantity", "unit_price", "order_items_from")
    orders = d["orders"].select("order_id", "customer_id", "store_id", "order_datetime", "orders_from")
    orders = orders.join(d["customers"].select("customer_id", "customers_from"), "customer_id", "left").join(
        d["stores"].select("store_id", "stores_from"), "store_id", "left"
    )
    joined = lines.join(orders, "order_id", "inner").join(d["products"].select("product_id", "products_from"), "product_id", "left")

    def key(spec: TableSpec) -> F.Column:
        start = F.col(f"{spec.name}_from")
        return F.when(start.isNotNull(), surrogate_key(spec.merge_key, start)).alias(spec.surrogate_key)

    return joined.select(
        "order_id",
        F.col("line_item_id").alias("order_item_id"),
        F.col("order_datetime").alias("order_date"),
        F.when(F.col("customers_from").isNotNull(), F.col("customer_id")).alias("customer_id"),
        F.when(F.col("products_from").isNotNull(), F.col("product_id")).alias("product_id"),
        F.when(F.col("stores_from").isNotNull(), F.col("store_id")).alias("store_id"),
        "quantity",
        "unit_price",
        line_amount().alias("total_amount"),
        *[key(spec) for spec in (ORDER_ITEMS, ORDERS, CUSTOMERS, PRODUCTS, STORES)],
    )


def fact_sales_all_versions(spark: SparkSession, source_dir: str) -> DataFrame:
    """The store-by-product fact computed over every dimension version, expired ones included.

    Revenue is multiplied by the number of matching version combinations;
    the job exists to reconcile with reports that were built this way.
    Versions are combined per key, never across keys.
    """
    wh = Warehouse(spark, source_dir)
    lines = wh.history(ORDER_ITEMS).select("order_id", "product_id", "quantity", "unit_price")
    orders = wh.history(ORDERS).select("order_id", "customer_id", "store_id")
    # Each lookup contributes a multiplicity: its number of versions per id
    # (at least 1, since a left join keeps an unmatched row once).
    cust = wh.history(CUSTOMERS).groupBy("customer_id").agg(F.count("*").alias("_nc"))
    prod = wh.history(PRODUCTS).groupBy("product_id").agg(F.count("*").alias("_np"))
    stor = wh.history(STORES).groupBy("store_id").agg(F.count("*").alias("_ns"))
    o = (
        orders.join(cust, "customer_id", "left")
        .join(stor, "store_id", "left")
        .select("order_id", "store_id",
                (F.coalesce("_nc", F.lit(1)) * F.coalesce("_ns", F.lit(1))).cast("bigint").alias("_mo"))
    )
    j = lines.join(o, "order_id", "inner").join(prod, "product_id", "left")
    weight = F.col("_mo") * F.coalesce("_np", F.lit(1)).cast("bigint")
    return j.groupBy("store_id", "product_id").agg(
        F.sum(F.col("quantity").cast("decimal(10,0)") * weight.cast("decimal(20,0)") * F.col("unit_price"))
        .cast(MONEY_SUM).alias("total_sales_amount"),
        F.sum(F.col("quantity").cast("bigint") * weight).cast("bigint").alias("total_quantity_sold"),
        F.sum(F.when(F.col("order_id").isNotNull(), weight)).cast("bigint").alias("num_orders"),
    ).withColumn("num_orders", F.coalesce("num_orders", F.lit(0)).cast("bigint"))


def fact_daily_sales_summary_all_versions(spark: SparkSession, source_dir: str) -> DataFrame:
    """The per-timestamp summary computed over every dimension version, with the orders
    joined a second time for the order time.

    Each line version meets every version of its order twice, so an order
    with n versions counts n times n; the job exists to reconcile with
    reports that were built this way. Lookups of customers, products and
    stores contribute their version counts as multiplicities instead of
    repeated rows.
    """
    wh = Warehouse(spark, source_dir)
    lines = wh.history(ORDER_ITEMS).select("order_id", "product_id", "quantity", "unit_price")
    orders = wh.history(ORDERS).select("order_id", "customer_id", "store_id")
    times = wh.history(ORDERS).select("order_id", F.col("order_datetime").alias("order_date"))
    cust = wh.history(CUSTOMERS).groupBy("customer_id").agg(F.count("*").alias("_nc"))
    prod = wh.history(PRODUCTS).groupBy("product_id").agg(F.count("*").alias("_np"))
    stor = wh.history(STORES).groupBy("store_id").agg(F.count("*").alias("_ns"))
    o = (
        orders.join(cust, "customer_id", "left").join(stor, "store_id", "left")
        .select("order_id", "store_id",
                (F.coalesce("_nc", F.lit(1)) * F.coalesce("_ns", F.lit(1))).cast("bigint").alias("_mo"))
    )
    j = lines.join(o, "order_id").join(prod, "product_id", "left").join(times, "order_id", "left")
    weight = (F.col("_mo") * F.coalesce("_np", F.lit(1))).cast("decimal(20,0)")
    return j.groupBy("order_date", "store_id", "product_id").agg(
        F.sum(F.col("quantity").cast("decimal(20,0)") * weight).cast("bigint").alias("total_qty"),
        F.sum(F.col("quantity").cast("decimal(10,0)") * weight * F.col("unit_price")).cast(MONEY_SUM)
        .alias("total_revenue"),
        F.sum(weight).cast("bigint").alias("total_orders"),
    )


def sales_preview(spark: SparkSession, source_dir: str, rows: int = 10) -> DataFrame:
    """The ``rows`` store-product pairs with the highest sales amount, for a quick look at the fact."""
    wh = Warehouse(spark, source_dir)
    return fact_sales_from(sales_lines_of(wh, lookups=False)).orderBy(
        F.col("total_sales_amount").desc_nulls_last(), F.col("store_id").asc_nulls_last(),
        F.col("product_id").asc_nulls_last(),
    ).limit(rows)


def revenue_reconciliation(spark: SparkSession, source_dir: str) -> DataFrame:
    """From the value of all raw order lines to the total of the sales facts, step by step.

    Every raw row has one fate: passed over for another row of its key and extract, kept
    but replaced later (or a repetition), active without an order, or in the facts, once
    per active version of its order. Steps 1 to 5 add up to step 6, which is counted
    from the sales lines themselves.
    """
    wh = Warehouse(spark, source_dir)
    amount = F.coalesce(line_amount(), F.lit(0))
    keys = [*ORDER_ITEMS.merge_key, "extract_date"]
    packed = nulls_last_struct(list(ORDER_ITEMS.tracked))
    per_load = wh.raw(ORDER_ITEMS).groupBy(*keys).agg(
        F.count(F.lit(1)).alias("n"), F.sum(amount).alias("total"), F.min(packed).alias("kept")
    ).withColumn("one", F.coalesce(line_amount("kept.o1v", "kept.o0v"), F.lit(0)))
    raw = per_load.agg(
        F.sum("n").alias("n1"), F.sum("total").alias("a1"), F.count(F.lit(1)).alias("kept"), F.sum("one").alias("kept_amount")
    )
    per_order = wh.current_values(ORDERS).groupBy("order_id").agg(F.count(F.lit(1)).alias("versions"))
    lines = wh.current_values(ORDER_ITEMS).select("order_id", amount.alias("one")).join(per_order, "order_id", "left")
    lost, extra = F.col("versions").isNull(), F.coalesce(F.col("versions") - 1, F.lit(0))
    active = lines.agg(
        F.count(F.lit(1)).alias("active"), F.sum("one").alias("active_amount"), F.count_if(lost).alias("n4"),
        F.sum(F.when(lost, F.col("one"))).alias("a4"), F.sum(extra).alias("n5"),
        F.sum(extra.cast("decimal(10,0)") * F.col("one").cast("decimal(25,2)")).alias("a5"),
    )
    fact = sales_lines_of(wh, lookups=False).agg(F.count(F.lit(1)).alias("n6"), F.sum("line_amount").alias("a6"))
    sums = raw.crossJoin(active).crossJoin(fact).na.fill(0)  # one row each
    steps = [
        ("raw", "n1", "a1"), ("repeated_in_extract", "kept - n1", "kept_amount - a1"),
        ("superseded", "active - kept", "active_amount - kept_amount"), ("without_order", "-n4", "-a4"),
        ("several_orders", "n5", "a5"), ("fact", "n6", "a6"),
    ]
    return sums.select(F.inline(F.array(*[
        F.struct(
            F.lit(number).alias("step_no"), F.lit(step).alias("step"), F.expr(n).cast("bigint").alias("lines"),
            F.expr(a).cast(MONEY_SUM).alias("amount"),
        ) for number, (step, n, a) in enumerate(steps, start=1)
    ])))
