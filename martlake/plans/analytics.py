"""Sales analytics over the priced sales lines and the dimension history.

Every report starts from ``sales_lines`` (current order lines joined to
current orders; all statuses count; revenue sums ``line_amount`` skipping
NULLs). Aggregations combine map-side before shuffling, windows are always
partitioned by a key whose groups stay small (a store's days or months, a
key's versions), and orderings over all rows go through the ranking
operator instead of a single-partition window.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from martlake.functions.columns import (
    ORDER_STATUSES,
    date_of_utc,
    month_start,
    normalised_category,
    normalised_status,
    ntz_as_utc,
)
from martlake.operators.ranking import ntile_of, with_position, with_running_sum
from martlake.operators.spatial import nearest_neighbours
from martlake.plans.context import Warehouse
from martlake.plans.facts import MONEY_SUM, line_amount, sales_lines_of
from martlake.specs import ORDER_ITEMS, ORDERS, PRODUCTS, STORES

REFERENCE_DATE = "2024-03-01"


def ratio(num: F.Column, den: F.Column) -> F.Column:
    """num / den in double precision (decimal division would round to six places first)."""
    return num.cast("double") / den.cast("double")


def revenue(c: str = "line_amount") -> F.Column:
    return F.sum(c).cast(MONEY_SUM)


def _lines(spark: SparkSession, source_dir: str, lookups: bool = False) -> DataFrame:
    return sales_lines_of(Warehouse(spark, source_dir), lookups=lookups)


def _lines_with_category(wh: Warehouse) -> DataFrame:
    """Sales lines with the active product's normalised category (NULL if unknown)."""
    lines = sales_lines_of(wh, lookups=False)
    cats = wh.current(PRODUCTS).select("product_id", normalised_category().alias("category"))
    return lines.join(cats, "product_id", "left")


# -- customers ----------------------------------------------------------------

def sales_by_customer_from(lines: DataFrame) -> DataFrame:
    return (
        lines.filter(F.col("customer_id").isNotNull())
        .groupBy("customer_id")
        .agg(
            F.count_distinct("order_id").alias("orders"),
            F.count("*").alias("lines"),
            F.sum("quantity").cast("bigint").alias("units"),
            revenue().alias("revenue"),
            F.min("order_datetime").alias("first_order_at"),
            F.max("order_datetime").alias("last_order_at"),
        )
    )


def sales_by_customer(spark: SparkSession, source_dir: str) -> DataFrame:
    """Lifetime orders, lines, units, revenue and first and last order time per customer."""
    return sales_by_customer_from(_lines(spark, source_dir))


def customer_rfm(spark: SparkSession, source_dir: str, reference_date: str = REFERENCE_DATE) -> DataFrame:
    """Recency, frequency and monetary quintile scores (5 = most recent, frequent, spending)."""
    base = sales_by_customer_from(_lines(spark, source_dir)).filter(F.col("last_order_at").isNotNull())
    scored = base.select(
        "customer_id",
        F.datediff(F.lit(reference_date).cast("date"), F.to_date("last_order_at")).alias("recency_days"),
        F.col("orders").alias("frequency"),
        F.coalesce("revenue", F.lit(0).cast(MONEY_SUM)).cast(MONEY_SUM).alias("monetary"),
    )
    scored = scored.checkpoint(eager=True)  # the sales join runs once, for the count and the three orders
    total = F.lit(scored.count())
    scored = with_position(scored, [F.col("recency_days").desc(), F.col("customer_id").asc()], "_pr")
    scored = with_position(scored, [F.col("frequency").asc(), F.col("customer_id").asc()], "_pf")
    scored = with_position(scored, [F.col("monetary").asc(), F.col("customer_id").asc()], "_pm")
    out = scored.select(
        "customer_id", "recency_days", "frequency", "monetary",
        ntile_of(F.col("_pr"), total, 5).alias("r_score"),
        ntile_of(F.col("_pf"), total, 5).alias("f_score"),
        ntile_of(F.col("_pm"), total, 5).alias("m_score"),
    )
    return out.withColumn("rfm", F.col("r_score") * 100 + F.col("f_score") * 10 + F.col("m_score"))


def top_customers(spark: SparkSession, source_dir: str, top: int = 100) -> DataFrame:
    """The ``top`` customers by revenue; a top-k report, so the limit is the feature."""
    by_customer = sales_by_customer_from(_lines(spark, source_dir))
    total = by_customer.agg(F.sum("revenue").alias("t")).collect()[0]["t"]
    ranked = (
        by_customer.filter(F.col("revenue").isNotNull())
        .orderBy(F.col("revenue").desc(), F.col("customer_id").asc())
        .limit(top)
    )
    w = Window.partitionBy(F.lit(1)).orderBy(F.col("revenue").desc(), F.col("customer_id").asc())
    share = ratio(F.col("revenue"), F.lit(total)) if total else F.lit(None).cast("double")
    return ranked.select(
        F.row_number().over(w).cast("int").alias("rank"),
        "customer_id", "orders", "units", "revenue",
        share.alias("revenue_share"),
    )


def customer_cohort_retention(spark: SparkSession, source_dir: str) -> DataFrame:
    """Share of each first-order-month cohort that orders again k months later."""
    lines = _lines(spark, source_dir).filter(F.col("customer_id").isNotNull() & F.col("order_datetime").isNotNull())
    active = lines.select("customer_id", month_start("order_datetime").alias("month")).distinct()
    cohorts = active.groupBy("customer_id").agg(F.min("month").alias("cohort_month"))
    sizes = cohorts.groupBy("cohort_month").agg(F.count("*").alias("cohort_size"))
    joined = active.join(cohorts, "customer_id")
    counts = joined.groupBy(
        "cohort_month", F.months_between("month", "cohort_month").cast("int").alias("month_offset")
    ).agg(F.count("*").alias("active_customers"))
    return counts.join(sizes, "cohort_month").select(
        "cohort_month", "month_offset", "cohort_size", "active_customers",
        (F.col("active_customers") / F.col("cohort_size")).cast("double").alias("retention"),
    )


def repeat_purchase_rate(spark: SparkSession, source_dir: str) -> DataFrame:
    """Share of each store's customers with at least two orders there."""
    lines = _lines(spark, source_dir).filter(
        F.col("store_id").isNotNull() & F.col("customer_id").isNotNull() & F.col("order_id").isNotNull()
    )
    per_customer = lines.groupBy("store_id", "customer_id").agg(F.count_distinct("order_id").alias("n"))
    return per_customer.groupBy("store_id").agg(
        F.count("*").alias("customers"),
        F.count_if(F.col("n") >= 2).cast("bigint").alias("repeat_customers"),
    ).withColumn("repeat_rate", (F.col("repeat_customers") / F.col("customers")).cast("double"))


def new_vs_returning_customers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per month: customers ordering for the first time against returning ones, and what each spent."""
    lines = _lines(spark, source_dir).filter(F.col("customer_id").isNotNull() & F.col("order_datetime").isNotNull())
    lines = lines.withColumn("month", month_start("order_datetime"))
    first = lines.groupBy("customer_id").agg(F.min("month").alias("first_month"))
    tagged = lines.join(first, "customer_id").withColumn("is_new", F.col("month") == F.col("first_month"))
    zero = F.lit(0).cast(MONEY_SUM)
    return tagged.groupBy("month").agg(
        F.count_distinct(F.when(F.col("is_new"), F.col("customer_id"))).alias("new_customers"),
        F.count_distinct(F.when(~F.col("is_new"), F.col("customer_id"))).alias("returning_customers"),
        F.coalesce(F.sum(F.when(F.col("is_new"), F.col("line_amount"))), zero).cast(MONEY_SUM).alias("new_revenue"),
        F.coalesce(F.sum(F.when(~F.col("is_new"), F.col("line_amount"))), zero).cast(MONEY_SUM)
        .alias("returning_revenue"),
    )


def customer_purchase_intervals(spark: SparkSession, source_dir: str) -> DataFrame:
    """Mean, largest and latest gap in days between consecutive orders of repeat customers."""
    lines = _lines(spark, source_dir).filter(
        F.col("customer_id").isNotNull() & F.col("order_id").isNotNull() & F.col("order_datetime").isNotNull()
    )
    orders = lines.groupBy("customer_id", "order_id").agg(F.min("order_datetime").alias("at"))
    at = F.unix_micros(ntz_as_utc("at"))
    w = Window.partitionBy("customer_id").orderBy("at", "order_id")
    gaps = orders.withColumn("gap", (at - F.lag(at).over(w)) / F.lit(86400 * 1e6))
    return (
        gaps.groupBy("customer_id")
        .agg(
            F.count("*").alias("orders"),
            F.avg("gap").alias("mean_gap_days"),
            F.max("gap").alias("max_gap_days"),
            F.max_by("gap", F.struct("at", "order_id")).alias("last_gap_days"),
        )
        .filter(F.col("orders") >= 2)
    )


# -- stores and months --------------------------------------------------------

def monthly_store_revenue_from(lines: DataFrame) -> DataFrame:
    per = lines.filter(F.col("order_datetime").isNotNull()).groupBy(
        month_start("order_datetime").alias("month"), "store_id"
    ).agg(
        revenue().alias("revenue"),
        F.sum("quantity").cast("bigint").alias("units"),
        F.count_distinct("order_id").alias("orders"),
        F.count_distinct("customer_id").alias("customers"),
    )
    month_total = F.sum("revenue").over(Window.partitionBy("month"))
    return per.withColumn(
        "revenue_share",
        F.when(month_total.isNull() | (month_total == 0), F.lit(None)).otherwise(
            ratio(F.col("revenue"), month_total)
        ).cast("double"),
    )


def monthly_store_revenue(spark: SparkSession, source_dir: str) -> DataFrame:
    """Revenue, units, orders, customers and share of the month per store and month."""
    return monthly_store_revenue_from(_lines(spark, source_dir))


def store_month_over_month_growth(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each store's monthly revenue against its previous calendar month, empty months as 0.00."""
    monthly = monthly_store_revenue_from(_lines(spark, source_dir)).filter(F.col("store_id").isNotNull())
    span = monthly.groupBy("store_id").agg(F.min("month").alias("lo"), F.max("month").alias("hi"))
    spine = span.select("store_id", F.explode(F.sequence("lo", "hi", F.expr("INTERVAL 1 MONTH"))).alias("month"))
    present = monthly.select("store_id", "month", "revenue", F.lit(True).alias("_has"))
    filled = spine.join(present, ["store_id", "month"], "left").withColumn(
        "revenue",
        F.when(F.col("_has").isNull(), F.lit(0).cast(MONEY_SUM)).otherwise(F.col("revenue")).cast(MONEY_SUM),
    )
    w = Window.partitionBy("store_id").orderBy("month")
    prev = F.lag("revenue").over(w)
    return filled.select(
        "store_id", "month", "revenue", prev.cast(MONEY_SUM).alias("prev_revenue"),
    ).withColumn(
        "growth",
        F.when(F.col("prev_revenue").isNull() | (F.col("prev_revenue") == 0), F.lit(None).cast("double")).otherwise(
            ratio(F.col("revenue") - F.col("prev_revenue"), F.col("prev_revenue"))
        ),
    )


def revenue_rollup_store_category(spark: SparkSession, source_dir: str) -> DataFrame:
    """Revenue by store and category, with store subtotals and a grand total (ROLLUP)."""
    wh = Warehouse(spark, source_dir)
    # Summed per product first: the category join and the rollup's copies then see few rows.
    per_product = sales_lines_of(wh, lookups=False).groupBy("store_id", "product_id").agg(
        revenue().alias("revenue"), F.sum("quantity").alias("units"), F.count("*").alias("lines")
    )
    categories = wh.current(PRODUCTS).select("product_id", normalised_category().alias("category"))
    rolled = per_product.join(categories, "product_id", "left").rollup("store_id", "category").agg(
        F.sum("revenue").cast(MONEY_SUM).alias("revenue"),
        F.sum("units").cast("bigint").alias("units"),
        F.sum("lines").alias("lines"),
        F.grouping_id().alias("_g"),
    )
    level = F.when(F.col("_g") == 0, 0).when(F.col("_g") == 1, 1).otherwise(2).cast("int")
    return rolled.select(level.alias("level"), "store_id", "category", "revenue", "units", "lines")


def top_products_per_store(spark: SparkSession, source_dir: str, top: int = 5) -> DataFrame:
    """The ``top`` products by revenue in each store (ties broken by product id)."""
    lines = _lines(spark, source_dir).filter(
        F.col("store_id").isNotNull() & F.col("product_id").isNotNull() & F.col("line_amount").isNotNull()
    )
    per = lines.groupBy("store_id", "product_id").agg(
        revenue().alias("revenue"), F.sum("quantity").cast("bigint").alias("units")
    )
    w = Window.partitionBy("store_id").orderBy(F.col("revenue").desc(), F.col("product_id").asc())
    ranked = per.withColumn("rank", F.row_number().over(w).cast("int")).filter(F.col("rank") <= top)
    return ranked.select("store_id", "rank", "product_id", "revenue", "units")


def _store_days(lines: DataFrame) -> DataFrame:
    return lines.filter(F.col("store_id").isNotNull() & F.col("order_datetime").isNotNull()).groupBy(
        "store_id", F.to_date("order_datetime").alias("sale_date")
    ).agg(revenue().alias("day_revenue"), F.count_distinct("order_id").alias("day_orders"))


def store_daily_running_revenue(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each store's revenue per day and its running total since its first sale."""
    days = _store_days(_lines(spark, source_dir))
    w = Window.partitionBy("store_id").orderBy("sale_date").rowsBetween(Window.unboundedPreceding, 0)
    return days.select(
        "store_id", "sale_date", "day_revenue", "day_orders",
        F.sum(F.coalesce("day_revenue", F.lit(0).cast(MONEY_SUM))).over(w).cast(MONEY_SUM).alias("running_revenue"),
    )


def store_revenue_moving_average(spark: SparkSession, source_dir: str) -> DataFrame:
    """Trailing seven-day revenue and average per store over every calendar day of its selling span."""
    days = _store_days(_lines(spark, source_dir))
    span = days.groupBy("store_id").agg(F.min("sale_date").alias("lo"), F.max("sale_date").alias("hi"))
    spine = span.select("store_id", F.explode(F.sequence("lo", "hi")).alias("sale_date"))
    filled = spine.join(days.select("store_id", "sale_date", "day_revenue"), ["store_id", "sale_date"], "left")
    day_rev = F.coalesce("day_revenue", F.lit(0)).cast(MONEY_SUM)
    w = Window.partitionBy("store_id").orderBy("sale_date").rowsBetween(-6, 0)
    out = filled.select("store_id", "sale_date", day_rev.alias("day_revenue"))
    return out.withColumn("revenue_7d", F.sum("day_revenue").over(w).cast(MONEY_SUM)).withColumn(
        "avg_7d", ratio(F.col("revenue_7d"), F.lit(7))
    )


def basket_size_by_store(spark: SparkSession, source_dir: str) -> DataFrame:
    """Average lines, units and value per order, per store and month."""
    lines = _lines(spark, source_dir).filter(
        F.col("order_id").isNotNull() & F.col("store_id").isNotNull() & F.col("order_datetime").isNotNull()
    )
    orders = lines.groupBy("store_id", "order_id").agg(
        month_start(F.min("order_datetime")).alias("month"),
        F.count("*").alias("lines"),
        F.coalesce(F.sum("quantity"), F.lit(0)).alias("units"),
        F.coalesce(F.sum("line_amount"), F.lit(0)).alias("value"),
    )
    return orders.groupBy("store_id", "month").agg(
        F.count("*").alias("orders"),
        F.avg("lines").cast("double").alias("avg_lines"),
        F.avg("units").cast("double").alias("avg_units"),
        F.avg(F.col("value").cast("double")).alias("avg_value"),
        F.max("lines").cast("bigint").alias("max_lines"),
    )


def hourly_order_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    """Orders, revenue and units by store, ISO weekday (1 = Monday) and hour."""
    lines = _lines(spark, source_dir).filter(F.col("order_datetime").isNotNull())
    return lines.groupBy(
        "store_id",
        (F.weekday("order_datetime") + 1).cast("int").alias("weekday"),
        F.hour("order_datetime").cast("int").alias("hour"),
    ).agg(
        F.count_distinct("order_id").alias("orders"),
        revenue().alias("revenue"),
        F.sum("quantity").cast("bigint").alias("units"),
    )


def status_revenue_pivot(spark: SparkSession, source_dir: str) -> DataFrame:
    """Revenue per store in one column per normalised order status, plus other and total."""
    lines = _lines(spark, source_dir).withColumn("_status", normalised_status())

    def status_sum(cond: F.Column, name: str) -> F.Column:
        return F.when(F.count_if(cond) == 0, F.lit(0).cast(MONEY_SUM)).otherwise(
            F.sum(F.when(cond, F.col("line_amount")))
        ).cast(MONEY_SUM).alias(name)

    known = F.col("_status").isin(*ORDER_STATUSES)
    cols = [status_sum(F.coalesce(F.col("_status") == s, F.lit(False)), s.lower()) for s in ORDER_STATUSES]
    cols.append(status_sum(~F.coalesce(known, F.lit(False)), "other"))
    cols.append(revenue().alias("total"))
    return lines.groupBy("store_id").agg(*cols)


def store_nearest_neighbour(spark: SparkSession, source_dir: str) -> DataFrame:
    """The closest other located store of each located store (haversine, ties by smaller id)."""
    stores = Warehouse(spark, source_dir).current_values(STORES)
    located = stores.filter(
        F.col("latitude").between(-90.0, 90.0) & F.col("longitude").between(-180.0, 180.0)
    ).select("store_id", "latitude", "longitude")
    return nearest_neighbours(located, "store_id", "latitude", "longitude").select(
        "store_id", F.col("neighbour_id").alias("nearest_store_id"), "distance_km"
    )


# -- products -----------------------------------------------------------------

def product_revenue_rank(spark: SparkSession, source_dir: str) -> DataFrame:
    """Products by revenue with rank, share and cumulative share of total revenue."""
    lines = _lines(spark, source_dir).filter(F.col("product_id").isNotNull() & F.col("line_amount").isNotNull())
    per = lines.groupBy("product_id").agg(revenue().alias("revenue"))
    total = per.agg(F.sum("revenue")).collect()[0][0]
    order = [F.col("revenue").desc(), F.col("product_id").asc()]
    placed = with_position(per, order, "pos")
    first_pos = placed.groupBy("revenue").agg(F.min("pos").alias("first_pos"))
    ranked = placed.join(first_pos, "revenue").withColumn("revenue_rank", (F.col("first_pos") + 1).cast("int"))
    cum = with_running_sum(ranked.drop("first_pos"), order, "revenue", "cum_revenue")
    t = F.lit(total).cast(MONEY_SUM) if total is not None else F.lit(None).cast(MONEY_SUM)
    return cum.select(
        "product_id", "revenue", "revenue_rank",
        ratio(F.col("revenue"), t).alias("revenue_share"),
        ratio(F.col("cum_revenue"), t).alias("cumulative_share"),
    )


def category_monthly_sales(spark: SparkSession, source_dir: str) -> DataFrame:
    """Revenue, units, distinct products and orders per normalised category and month."""
    lines = _lines_with_category(Warehouse(spark, source_dir)).filter(F.col("order_datetime").isNotNull())
    return lines.groupBy(month_start("order_datetime").alias("month"), "category").agg(
        revenue().alias("revenue"),
        F.sum("quantity").cast("bigint").alias("units"),
        F.count_distinct("product_id").alias("products"),
        F.count_distinct("order_id").alias("orders"),
    )


def product_price_changes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every list-price change between consecutive versions of a product."""
    hist = Warehouse(spark, source_dir).history(PRODUCTS)
    w = Window.partitionBy("product_id").orderBy("effective_from")
    pairs = hist.select(
        "product_id", F.col("effective_from").alias("changed_at"),
        F.lag("unit_price").over(w).alias("old_price"), F.col("unit_price").alias("new_price"),
        F.lag("effective_from").over(w).alias("_prev"),
    ).filter(F.col("_prev").isNotNull() & ~F.col("old_price").eqNullSafe(F.col("new_price")))
    pct = F.when(F.col("old_price").isNull() | F.col("new_price").isNull() | (F.col("old_price") == 0), None).otherwise(
        ratio(F.col("new_price") - F.col("old_price"), F.col("old_price"))
    )
    return pairs.select("product_id", "changed_at", "old_price", "new_price", pct.cast("double").alias("pct_change"))


def lines_at_list_price_of(wh: Warehouse) -> DataFrame:
    """Sales lines priced against the product version valid when the order was placed.

    Versions of a product cover contiguous intervals, so stretching the first
    one back to the beginning of time makes exactly one version match every
    instant: an equi-join on product_id plus a range filter, with a fan-out
    bounded by the number of loads.
    """
    lines = sales_lines_of(wh, lookups=False)
    w = Window.partitionBy("product_id").orderBy("effective_from")
    versions = wh.history(PRODUCTS).filter(F.col("product_id").isNotNull()).select(
        "product_id",
        F.when(F.row_number().over(w) == 1, F.lit(None)).otherwise(F.unix_micros("effective_from")).alias("_lo"),
        F.unix_micros("effective_to").alias("_hi"),
        F.col("unit_price").alias("list_price_at_order"),
    )
    t = F.unix_micros(ntz_as_utc("order_datetime"))
    cond = (
        (lines.product_id == versions.product_id)
        & t.isNotNull()
        & (versions._lo.isNull() | (versions._lo <= t))
        & (versions._hi.isNull() | (t < versions._hi))
    )
    joined = lines.join(versions, cond, "left").drop(versions.product_id)
    return joined.withColumn(
        "discount_amount",
        ((F.col("list_price_at_order") - F.col("unit_price")) * F.col("quantity").cast("decimal(10,0)")).cast(MONEY_SUM),
    )


def lines_at_list_price_as_of(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each sales line with the list price valid at order time and the discount it got."""
    priced = lines_at_list_price_of(Warehouse(spark, source_dir))
    return priced.select(
        "order_id", "line_item_id", "product_id", "order_datetime", "quantity", "unit_price",
        "list_price_at_order", "discount_amount",
    )


def store_discount_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """How much each store sold below or above the list price valid at order time."""
    priced = lines_at_list_price_of(Warehouse(spark, source_dir))
    list_value = F.when(
        F.col("discount_amount").isNotNull(),
        F.col("list_price_at_order") * F.col("quantity").cast("decimal(10,0)"),
    )
    agg = priced.groupBy("store_id").agg(
        F.count("*").alias("lines"),
        F.count("discount_amount").alias("priced_lines"),
        F.count_if(F.col("unit_price") < F.col("list_price_at_order")).cast("bigint").alias("discounted_lines"),
        F.count_if(F.col("unit_price") > F.col("list_price_at_order")).cast("bigint").alias("surcharged_lines"),
        F.sum("discount_amount").cast(MONEY_SUM).alias("total_discount"),
        F.sum(list_value).cast(MONEY_SUM).alias("_list"),
    )
    rate = F.when(F.col("_list").isNull() | (F.col("_list") == 0), F.lit(None)).otherwise(
        ratio(F.col("total_discount"), F.col("_list"))
    )
    return agg.withColumn("discount_rate", rate.cast("double")).drop("_list")


# -- order values ---------------------------------------------------------------

def order_values(lines: DataFrame) -> DataFrame:
    """Value of each (store, order): sum of line amounts over lines with an amount."""
    return (
        lines.filter(F.col("order_id").isNotNull() & F.col("line_amount").isNotNull() & F.col("store_id").isNotNull())
        .groupBy("store_id", "order_id")
        .agg(F.sum("line_amount").cast(MONEY_SUM).alias("value"))
    )


PERCENTILES = (("p50", 0.5), ("p90", 0.9), ("p99", 0.99))


def order_value_percentiles(spark: SparkSession, source_dir: str) -> DataFrame:
    """Exact median, 90th and 99th percentile (linear interpolation) of order value per store.

    Values are placed globally in (store, value) order; each percentile needs
    only the two values at its interpolation points, picked by position, so
    no store's values are gathered in one place.
    """
    values = order_values(_lines(spark, source_dir))
    placed = with_position(values, [F.col("store_id"), F.col("value"), F.col("order_id")], "pos")
    stats = placed.groupBy("store_id").agg(
        F.count("*").alias("orders"), F.min("pos").alias("start"), F.avg(F.col("value").cast("double")).alias("mean_value")
    )
    j = placed.join(stats, "store_id").withColumn("k", F.col("pos") - F.col("start"))
    aggs = []
    for name, p in PERCENTILES:
        h = (F.col("orders") - 1) * F.lit(p)
        lo, hi = F.floor(h), F.ceil(h)
        frac = h - lo
        aggs.append(F.max(F.when(F.col("k") == lo, F.col("value").cast("double"))).alias(f"{name}_lo"))
        aggs.append(F.max(F.when(F.col("k") == hi, F.col("value").cast("double"))).alias(f"{name}_hi"))
        aggs.append(F.max(frac).alias(f"{name}_f"))
    picked = j.filter(
        F.col("k").isin(*[F.floor((F.col("orders") - 1) * F.lit(p)) for _, p in PERCENTILES],
                        *[F.ceil((F.col("orders") - 1) * F.lit(p)) for _, p in PERCENTILES])
    ).groupBy("store_id", "orders", "mean_value").agg(*aggs)
    out = [F.col(f"{n}_lo") + (F.col(f"{n}_hi") - F.col(f"{n}_lo")) * F.col(f"{n}_f") for n, _ in PERCENTILES]
    return picked.select(
        "store_id", "orders", "mean_value", *[c.cast("double").alias(n) for c, (n, _) in zip(out, PERCENTILES)]
    )


def approx_order_value_quantiles(spark: SparkSession, source_dir: str, accuracy: int = 10000) -> DataFrame:
    """Approximate quantiles of order value per store from mergeable sketches.

    ``percentile_approx`` returns values that occur in the data, with rank
    error at most n / ``accuracy``.
    """
    values = order_values(_lines(spark, source_dir))
    q = F.percentile_approx("value", [0.5, 0.9, 0.99], accuracy)
    return values.groupBy("store_id").agg(F.count("*").alias("orders"), q.alias("_q")).select(
        "store_id", "orders",
        F.col("_q")[0].cast(MONEY_SUM).alias("q50"),
        F.col("_q")[1].cast(MONEY_SUM).alias("q90"),
        F.col("_q")[2].cast(MONEY_SUM).alias("q99"),
    )


def approx_distinct_customers_per_store(spark: SparkSession, source_dir: str, rsd: float = 0.01) -> DataFrame:
    """Orders and an estimate of distinct customers per store over current orders (HyperLogLog++)."""
    orders = Warehouse(spark, source_dir).current_values(ORDERS)
    return orders.groupBy("store_id").agg(
        F.count("*").alias("exact_orders"),
        F.approx_count_distinct("customer_id", rsd).cast("bigint").alias("approx_customers"),
    )


def order_status_transitions(spark: SparkSession, source_dir: str) -> DataFrame:
    """Counts of status moves between consecutive versions of each order."""
    hist = Warehouse(spark, source_dir).history(ORDERS)
    w = Window.partitionBy(*ORDERS.merge_key).orderBy("effective_from")
    pairs = hist.select(
        F.lag(normalised_status()).over(w).alias("from_status"),
        normalised_status().alias("to_status"),
        F.lag("effective_from").over(w).alias("_prev"),
    ).filter(F.col("_prev").isNotNull())
    return pairs.groupBy("from_status", "to_status").agg(F.count("*").alias("transitions"))


def revenue_as_known_by_load(spark: SparkSession, source_dir: str) -> DataFrame:
    """Monthly revenue as known after each load, and how much each load restated it.

    Every pairing of a line version with an order version is valid over a
    range of loads; it adds its amount when that range starts and removes it
    when it ends. Summing those changes over the loads gives every load's
    monthly revenue from one join, without rebuilding the facts per load.
    """
    wh = Warehouse(spark, source_dir)
    loads = sorted(set(wh.extract_dates(ORDER_ITEMS)) | set(wh.extract_dates(ORDERS)))
    li = wh.history(ORDER_ITEMS).select(
        "order_id", "quantity", "unit_price",
        F.col("effective_from").alias("lf"), F.col("effective_to").alias("lt"),
    )
    od = wh.history(ORDERS).filter(F.col("order_datetime").isNotNull()).select(
        "order_id", month_start("order_datetime").alias("month"),
        F.col("effective_from").alias("of"), F.col("effective_to").alias("ot"),
    )
    pairs = li.join(od, "order_id").select(
        "month",
        line_amount().alias("amount"),
        F.greatest("lf", "of").alias("start"),
        F.least("lt", "ot").alias("end"),
    ).filter(F.col("end").isNull() | (F.col("start") < F.col("end")))
    events = pairs.select(
        "month",
        F.explode(F.array(
            F.struct(date_of_utc("start").alias("load_date"), F.col("amount").alias("d_amount"),
                     F.when(F.col("amount").isNotNull(), 1).otherwise(0).alias("d_priced"), F.lit(1).alias("d_lines")),
            F.when(F.col("end").isNotNull(), F.struct(
                date_of_utc("end").alias("load_date"), (-F.col("amount")).alias("d_amount"),
                F.when(F.col("amount").isNotNull(), -1).otherwise(0).alias("d_priced"), F.lit(-1).alias("d_lines"))),
        )).alias("e"),
    ).filter(F.col("e").isNotNull()).select("month", "e.*")
    deltas = events.groupBy("month", "load_date").agg(
        F.sum("d_amount").alias("d_amount"), F.sum("d_priced").alias("d_priced"), F.sum("d_lines").alias("d_lines"),
    )
    months = deltas.select("month").distinct()
    grid = months.select("month", F.explode(F.array(*[F.lit(d).cast("date") for d in loads])).alias("load_date"))
    w = Window.partitionBy("month").orderBy("load_date").rowsBetween(Window.unboundedPreceding, 0)
    state = grid.join(deltas, ["month", "load_date"], "left").select(
        "month", "load_date",
        F.sum(F.coalesce("d_amount", F.lit(0))).over(w).alias("amount"),
        F.sum(F.coalesce("d_priced", F.lit(0))).over(w).alias("priced"),
        F.sum(F.coalesce("d_lines", F.lit(0))).over(w).alias("lines"),
    )
    state = state.withColumn(
        "revenue", F.when(F.col("priced") > 0, F.col("amount")).cast(MONEY_SUM)
    )
    w2 = Window.partitionBy("month").orderBy("load_date")
    prev_rev = F.lag(F.when(F.col("lines") > 0, F.coalesce("revenue", F.lit(0))).otherwise(F.lit(0))).over(w2)
    first_load = F.lit(loads[0]).cast("date") if loads else F.lit(None).cast("date")
    restated = F.when(F.col("load_date") == first_load, F.lit(None)).otherwise(
        F.coalesce("revenue", F.lit(0)) - F.coalesce(prev_rev, F.lit(0))
    )
    return state.select(
        "load_date", "month", "revenue", F.col("lines").cast("bigint").alias("lines"),
        restated.cast(MONEY_SUM).alias("restated"),
    ).filter(F.col("lines") > 0)
