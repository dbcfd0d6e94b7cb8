"""Data-quality jobs over raw and staged extracts and over the dimensions.

Each check is a DataFrame, not a printout, so it can gate loads and be
stored. Checks of one table share one aggregation wherever they can: the
null-check column is part of the duplicate key, so row, NULL and duplicate
counts all come from one grouping.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from martlake.functions.columns import email_malformed, url_malformed
from martlake.plans.context import Warehouse, lit_date, stamp_ingested_at
from martlake.plans.dimensions import replay_dimension
from martlake.plans.ingest import extract_dates, ingest_all_into, ingest_load
from martlake.session import configure, new_run_root
from martlake.sources.files import read_raw
from martlake.sources.store import TableStore
from martlake.specs import ALL_SPECS, ORDER_ITEMS, ORDERS, TableSpec

def union_all(parts: list[DataFrame]) -> DataFrame:
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def _checks(df: DataFrame, table_name: str, names: list[str]) -> DataFrame:
    """Turn per-extract count columns into (extract_date, table_name, check_name, violations, passed)."""
    return df.select(
        "extract_date",
        F.lit(table_name).alias("table_name"),
        F.inline(F.array(*[F.struct(F.lit(n).alias("check_name"), F.col(n).cast("bigint").alias("violations"))
                           for n in names])),
    ).withColumn("passed", F.col("violations") == 0)


# -- staging checks -----------------------------------------------------------

def key_profile(staged: DataFrame, spec: TableSpec) -> DataFrame:
    """Per extract: staged rows, rows with a NULL key and duplicated key groups."""
    groups = staged.groupBy("extract_date", *spec.duplicate_key).agg(F.count("*").alias("n"))
    return groups.groupBy("extract_date").agg(
        F.sum("n").cast("bigint").alias("rows"),
        F.coalesce(F.sum(F.when(F.col(spec.null_key).isNull(), F.col("n"))), F.lit(0)).cast("bigint").alias("null_key"),
        F.count_if(F.col("n") > 1).cast("bigint").alias("duplicate_key"),
    )


def row_counts(df: DataFrame) -> DataFrame:
    return df.groupBy("extract_date").agg(F.count("*").alias("rows"))


def reconcile(raw: DataFrame, staged: DataFrame, table_name: str, dates: DataFrame) -> DataFrame:
    """Raw and staged rows per extract; a table absent from an extract counts 0."""
    r = row_counts(raw).withColumnRenamed("rows", "raw_rows")
    s = row_counts(staged).withColumnRenamed("rows", "staged_rows")
    return (
        dates.join(r, "extract_date", "left")
        .join(s, "extract_date", "left")
        .select(
            "extract_date",
            F.lit(table_name).alias("table_name"),
            F.coalesce("raw_rows", F.lit(0)).cast("bigint").alias("raw_rows"),
            F.coalesce("staged_rows", F.lit(0)).cast("bigint").alias("staged_rows"),
        )
        .withColumn("matches", F.col("raw_rows") == F.col("staged_rows"))
    )


def staging_counts(raws: dict[str, DataFrame], stageds: dict[str, DataFrame]) -> DataFrame:
    """Per extract and table: raw rows, staged rows, NULL-key rows and duplicated key groups.

    One grouping of the staged rows and one count of the raw rows per table;
    the report and the gate are both read off this small table.
    """
    dates = union_all([raws[s.name].select("extract_date") for s in ALL_SPECS]).distinct()
    parts = []
    for spec in ALL_SPECS:
        raw = row_counts(raws[spec.name]).withColumnRenamed("rows", "raw_rows")
        prof = key_profile(stageds[spec.name], spec)
        parts.append(
            dates.join(raw, "extract_date", "left").join(prof, "extract_date", "left").select(
                "extract_date",
                F.lit(spec.name).alias("table_name"),
                F.coalesce("raw_rows", F.lit(0)).cast("bigint").alias("raw_rows"),
                F.coalesce("rows", F.lit(0)).cast("bigint").alias("staged_rows"),
                F.coalesce("null_key", F.lit(0)).alias("null_key"),
                F.coalesce("duplicate_key", F.lit(0)).alias("duplicate_key"),
            )
        )
    return union_all(parts)


def report_from(counts: DataFrame) -> DataFrame:
    """The fifteen staging checks per extract from ``staging_counts``."""
    return counts.select(
        "extract_date", "table_name",
        F.inline(F.array(
            F.struct(F.lit("null_key").alias("check_name"), F.col("null_key").alias("violations")),
            F.struct(F.lit("duplicate_key").alias("check_name"), F.col("duplicate_key").alias("violations")),
            F.struct(F.lit("row_count_match").alias("check_name"),
                     F.abs(F.col("raw_rows") - F.col("staged_rows")).alias("violations")),
        )),
    ).withColumn("violations", F.col("violations").cast("bigint")).withColumn("passed", F.col("violations") == 0)


def gate_from(counts: DataFrame, tolerance: float = 0.05) -> DataFrame:
    """Pass or fail per (extract_date, table_name) from ``staging_counts``.

    A row-count mismatch always fails; NULL keys and duplicate groups fail
    above the larger of 1 and ``tolerance`` times the table's staged rows, so
    one stray row never fails a table. Format checks inform but do not gate.
    """
    allowed = F.greatest(F.lit(1.0), F.lit(tolerance) * F.col("staged_rows"))
    failed = (
        (F.col("raw_rows") != F.col("staged_rows")).cast("bigint")
        + (F.col("null_key") > allowed).cast("bigint")
        + (F.col("duplicate_key") > allowed).cast("bigint")
    )
    return counts.select("extract_date", "table_name", failed.alias("failed_checks")).withColumn(
        "passed", F.col("failed_checks") == 0
    )


def quality_report(raws: dict[str, DataFrame], stageds: dict[str, DataFrame]) -> DataFrame:
    """The fifteen staging checks per extract: null_key, duplicate_key, row_count_match."""
    return report_from(staging_counts(raws, stageds))


def _staged_run(spark: SparkSession, source_dir: str):
    """Stage every extract into a fresh folder; returns raw and staged tables by name."""
    wh = Warehouse(spark, source_dir)
    store = TableStore(spark, new_run_root(spark))
    ingest_all_into(spark, source_dir, store)
    raws = {s.name: wh.raw(s) for s in ALL_SPECS}
    stageds = {s.name: store.read(s.staged_table) for s in ALL_SPECS}
    return raws, stageds


def dq_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Stage every extract, then run the fifteen staging checks per extract."""
    raws, stageds = _staged_run(spark, source_dir)
    return quality_report(raws, stageds)


def dq_reconcile_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Raw against staged row counts per table and extract."""
    raws, stageds = _staged_run(spark, source_dir)
    dates = union_all([raws[s.name].select("extract_date") for s in ALL_SPECS]).distinct()
    return union_all([reconcile(raws[s.name], stageds[s.name], s.name, dates) for s in ALL_SPECS])


def dq_gate(spark: SparkSession, source_dir: str, tolerance: float = 0.05) -> DataFrame:
    """Pass or fail verdict per staged table and extract; a failure blocks dimension loads."""
    raws, stageds = _staged_run(spark, source_dir)
    return gate_from(staging_counts(raws, stageds), tolerance)


# -- format checks ------------------------------------------------------------

def format_checks(stageds: dict[str, DataFrame], loads: DataFrame) -> DataFrame:
    """Malformed values for every load; NULLs always pass, copies count each time, and a
    table that a load didn't bring has none."""
    c = stageds["customers"].groupBy("extract_date").agg(F.count_if(email_malformed()).alias("email_format"))
    s = stageds["stores"].groupBy("extract_date").agg(
        F.count_if(url_malformed()).alias("url_format"),
        F.count_if(~F.col("latitude").between(-90.0, 90.0)).alias("latitude_range"),
        F.count_if(~F.col("longitude").between(-180.0, 180.0)).alias("longitude_range"),
    )
    p = stageds["products"].groupBy("extract_date").agg(F.count_if(F.col("unit_price") < 0).alias("price_negative"))
    i = stageds["order_items"].groupBy("extract_date").agg(
        F.count_if(F.col("unit_price") < 0).alias("price_negative"),
        F.count_if(F.col("quantity") <= 0).alias("quantity_positive"),
    )
    c, s, p, i = (loads.join(x, "extract_date", "left").fillna(0) for x in (c, s, p, i))
    return union_all([
        _checks(c, "customers", ["email_format"]),
        _checks(s, "stores", ["url_format", "latitude_range", "longitude_range"]),
        _checks(p, "products", ["price_negative"]),
        _checks(i, "order_items", ["price_negative", "quantity_positive"]),
    ])


def dq_format_checks(spark: SparkSession, source_dir: str) -> DataFrame:
    """Malformed e-mails, web addresses, coordinates, prices and quantities per extract."""
    wh = Warehouse(spark, source_dir)
    return format_checks({s.name: wh.staged(s) for s in ALL_SPECS}, wh.loads())


# -- schema and profile -------------------------------------------------------

def schema_report(stageds: dict[str, DataFrame], spark: SparkSession) -> DataFrame:
    """Columns of each staged table from its schema alone; no rows are read."""
    rows = []
    for spec in ALL_SPECS:
        for pos, f in enumerate(stageds[spec.name].schema.fields, start=1):
            rows.append((spec.name, pos, f.name.lower(), f.dataType.simpleString(), bool(f.nullable)))
    return spark.createDataFrame(
        rows, "table_name string, position int, column_name string, data_type string, nullable boolean"
    )


def dq_schema_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every column of each staged table with its position, type and nullability."""
    wh = Warehouse(spark, source_dir)
    return schema_report({s.name: wh.staged(s) for s in ALL_SPECS}, spark)


def column_profile(raw: DataFrame, table_name: str) -> DataFrame:
    """Rows, NULLs and exact distinct non-NULL values of every column per extract, in one aggregation."""
    cols = [c for c in raw.columns if c != "extract_date"]
    aggs = [F.count("*").alias("_rows")]
    for i, c in enumerate(cols):
        aggs.append(F.count_if(F.col(c).isNull()).alias(f"_n{i}"))
        aggs.append(F.count_distinct(F.col(c)).alias(f"_d{i}"))
    per_extract = raw.groupBy("extract_date").agg(*aggs)
    return per_extract.select(
        F.lit(table_name).alias("table_name"),
        F.inline(F.array(*[
            F.struct(F.lit(c).alias("column_name"), F.col(f"_n{i}").cast("bigint").alias("null_count"),
                     F.col(f"_d{i}").cast("bigint").alias("distinct_count"))
            for i, c in enumerate(cols)
        ])),
        "extract_date",
        F.col("_rows").cast("bigint").alias("row_count"),
    ).select(
        "table_name", "column_name", "extract_date", "row_count", "null_count", "distinct_count",
        (F.col("null_count") / F.col("row_count")).cast("double").alias("null_fraction"),
    )


def dq_column_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    """NULL and distinct counts of every raw column per extract, to spot drift."""
    wh = Warehouse(spark, source_dir)
    return union_all([column_profile(wh.raw(s), s.raw_table) for s in ALL_SPECS])


# -- order lines --------------------------------------------------------------

# Quarantine rules for order lines, checked in this order; a row gets the first it breaks.
QUARANTINE_RULES = (
    ("null_order_id", "order_id IS NULL"),
    ("null_product_id", "product_id IS NULL"),
    ("null_line_item_id", "line_item_id IS NULL"),
    ("null_unit_price", "unit_price IS NULL"),
    ("negative_unit_price", "unit_price < 0"),
    ("null_quantity", "quantity IS NULL"),
    ("non_positive_quantity", "quantity <= 0"),
)


def quarantine_reason() -> F.Column:
    expr = None
    for name, rule in QUARANTINE_RULES:
        cond = F.expr(rule)
        expr = F.when(cond, F.lit(name)) if expr is None else expr.when(cond, F.lit(name))
    return expr


def split_quarantine(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(clean, quarantined): quarantined rows carry every column plus ``reason``."""
    tagged = lines.withColumn("reason", quarantine_reason())
    return tagged.filter(F.col("reason").isNull()).drop("reason"), tagged.filter(F.col("reason").isNotNull())


def order_items_quarantine(spark: SparkSession, source_dir: str) -> DataFrame:
    """Order lines that cannot be priced or keyed, with the first rule each breaks.

    Both parts are written to tables of their own, and the order-line dimension is loaded
    from the clean rows alone.
    """
    wh = Warehouse(spark, source_dir)
    store = TableStore(spark, new_run_root(spark))
    clean, bad = split_quarantine(wh.raw(ORDER_ITEMS))
    clean = store.write("order_items_clean", clean)
    replay_dimension(spark, stamp_ingested_at(clean), ORDER_ITEMS, store)
    return store.write("order_items_quarantine", bad)


def duplicate_key_groups(spark: SparkSession, source_dir: str) -> DataFrame:
    """Order-line keys delivered more than once in an extract, with their conflicting payloads."""
    wh = Warehouse(spark, source_dir)
    keys = ["extract_date", *ORDER_ITEMS.duplicate_key]
    return (
        wh.raw(ORDER_ITEMS)
        .groupBy(*keys)
        .agg(
            F.count("*").alias("row_count"),
            F.count_distinct(F.struct("unit_price", "quantity")).alias("distinct_payloads"),
        )
        .filter(F.col("row_count") > 1)
    )


# -- dimensions ---------------------------------------------------------------

def orphans(rows: DataFrame, ref: str, target: DataFrame, target_key: str, check: str) -> DataFrame:
    """Rows whose ``ref`` matches no ``target_key``; a NULL reference is an orphan."""
    t = target.select(F.col(target_key).alias(ref)).filter(F.col(ref).isNotNull()).distinct()
    lost = rows.select(ref).join(t, ref, "left_anti")
    return lost.agg(
        F.lit(check).alias("check_name"),
        F.count("*").alias("orphan_rows"),
        F.count_distinct(ref).alias("orphan_keys"),
    ).withColumn("passed", F.col("orphan_rows") == 0)


def dq_referential_integrity(spark: SparkSession, source_dir: str) -> DataFrame:
    """Current rows whose references point at no current dimension row."""
    wh = Warehouse(spark, source_dir)
    d = {s.name: wh.current_values(s) for s in ALL_SPECS}
    return union_all([
        orphans(d["order_items"], "order_id", d["orders"], "order_id", "line_order"),
        orphans(d["order_items"], "product_id", d["products"], "product_id", "line_product"),
        orphans(d["orders"], "customer_id", d["customers"], "customer_id", "order_customer"),
        orphans(d["orders"], "store_id", d["stores"], "store_id", "order_store"),
        orphans(d["orders"], "order_id", d["order_items"], "order_id", "order_lines"),
    ])


def dq_late_orders(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per extract: orders first delivered in it, how many were late, and by how many days at most.

    An order is due in the first extract dated after the day it was placed;
    it is late when it first arrives in a later extract.
    """
    wh = Warehouse(spark, source_dir)
    raw = wh.raw(ORDERS)
    dates = wh.extract_dates(ORDERS)
    per_order = (
        raw.filter(F.col("order_id").isNotNull() & F.col("order_datetime").isNotNull())
        .groupBy("order_id")
        .agg(F.min("extract_date").alias("first"), F.min("order_datetime").alias("placed"))
    )
    extracts = F.array(*[F.lit(d).cast("date") for d in dates])
    placed_day = F.to_date("placed")
    due = F.array_min(F.filter(extracts, lambda e: e > placed_day))
    late = due.isNotNull() & (F.col("first") > due)
    flagged = per_order.select("first", late.alias("late"), F.datediff("first", placed_day).alias("days"))
    received = flagged.groupBy(F.col("first").alias("extract_date")).agg(
        F.count("*").alias("orders_received"),
        F.count_if("late").cast("bigint").alias("late_orders"),
        F.max(F.when(F.col("late"), F.col("days"))).cast("int").alias("max_days_late"),
    )
    return raw.select("extract_date").distinct().join(received, "extract_date", "left").fillna(
        0, ["orders_received", "late_orders"]
    )



def dq_null_keys(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rows whose key column is NULL, per extract and table."""
    wh = Warehouse(spark, source_dir)
    return union_all([
        key_profile(wh.staged(s), s).select(
            "extract_date", F.lit(s.name).alias("table_name"), F.lit(s.null_key).alias("column_name"),
            F.col("null_key").alias("null_rows"),
        )
        for s in ALL_SPECS
    ])


def dq_duplicate_keys(spark: SparkSession, source_dir: str) -> DataFrame:
    """Key groups delivered more than once, per extract and table (groups, not surplus rows)."""
    wh = Warehouse(spark, source_dir)
    return union_all([
        key_profile(wh.staged(s), s).select(
            "extract_date", F.lit(s.name).alias("table_name"), F.col("duplicate_key").alias("duplicate_groups"),
        )
        for s in ALL_SPECS
    ])


def dq_staging_freshness(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per staged table its newest extract and how many days that lags the newest raw one.

    Order transfers are staged like the other tables. A feed that stopped arriving shows a
    lag even though all it ever sent is staged.
    """
    wh = Warehouse(spark, source_dir)
    store = TableStore(spark, new_run_root(spark))
    raws = {s.name: wh.raw(s) for s in ALL_SPECS}
    raws["order_transfers"] = spark.read.parquet(f"{source_dir}/raw_order_transfers.parquet")
    newest = union_all([
        store.write(f"staging_{name}", stamp_ingested_at(raw)).agg(
            F.lit(name).alias("table_name"), F.max("extract_date").alias("newest_staged")
        )
        for name, raw in raws.items()
    ])
    latest = union_all([raw.select("extract_date") for raw in raws.values()]).agg(F.max("extract_date")).first()[0]
    newest_raw = F.lit(latest).cast("date")
    return newest.select(
        "table_name", "newest_staged", newest_raw.alias("newest_raw"), F.datediff(newest_raw, "newest_staged").alias("lag_days")
    )


HISTORY = "dq_history"


def record_quality(spark: SparkSession, source_dir: str, store: TableStore, extract_date) -> None:
    """Stage one extract, run its checks and keep the counts; an earlier record of the extract is replaced."""
    ingest_load(spark, source_dir, store, extract_date)
    raws = {s.name: read_raw(spark, source_dir, s).filter(F.col("extract_date") == lit_date(extract_date)) for s in ALL_SPECS}
    counts = staging_counts(raws, {s.name: store.read(s.staged_table, [str(extract_date)]) for s in ALL_SPECS}).checkpoint()
    checks = report_from(counts).drop("passed").join(counts.select("extract_date", "table_name", "staged_rows"), ["extract_date", "table_name"])
    store.write(HISTORY, checks, str(extract_date))


def quality_history(store: TableStore) -> DataFrame:
    """All recorded checks with their share of the staged rows, now and in the last extract before that had rows."""
    earlier = Window.partitionBy("table_name", "check_name").orderBy("extract_date").rowsBetween(Window.unboundedPreceding, -1)
    history = store.read(HISTORY)
    if history is None:
        history = store.spark.createDataFrame(
            [], "extract_date date, table_name string, check_name string, violations bigint, staged_rows bigint"
        )
    share = F.when(F.col("staged_rows") > 0, F.col("violations") / F.col("staged_rows"))
    return history.select(
        "extract_date", "table_name", "check_name", "violations", F.col("staged_rows").cast("bigint"), share.alias("violation_share")
    ).withColumn("previous_share", F.last("violation_share", ignorenulls=True).over(earlier))


def dq_history(spark: SparkSession, source_dir: str) -> DataFrame:
    """Check the extracts one by one as they arrive, and report from the stored counts alone."""
    store = TableStore(configure(spark), new_run_root(spark))
    for d in extract_dates(spark, source_dir):
        if not store.has(HISTORY, str(d)):
            record_quality(spark, source_dir, store, d)
    return quality_history(store)
