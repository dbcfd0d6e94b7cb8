"""The whole warehouse run, its restart, incremental daily sales and exports.

``refresh`` goes extract by extract: stage the five tables, check them, gate,
load the five dimensions at the extract's time, then rebuild the facts from
the final dimensions. Independent jobs (an extract's five dimension loads,
the four facts) run concurrently. Every table is
published atomically per slice (see ``TableStore``), each finished step
leaves a record, and a rerun over the same folder skips what is already
recorded. So a run stopped after any
step, or in the middle of a write, finishes with exactly the tables of an
uninterrupted one, and no extract is merged twice.
"""

from __future__ import annotations

import logging
from collections.abc import Mapping
from concurrent.futures import ThreadPoolExecutor, wait

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from martlake.functions.columns import load_time
from martlake.plans.context import Warehouse, lit_date, stamp_ingested_at
from martlake.plans.dimensions import active_dimension, backfill_dimension, load_dimension, or_empty, read_dimension
from martlake.plans.facts import (
    daily_sales_by_date_from,
    fact_customer_sales_from,
    fact_daily_sales_summary_from,
    fact_sales_from,
    line_amount,
    sales_lines_from,
    with_new_orders,
)
from martlake.plans.ingest import declare_tables, extract_dates, ingest, ingest_load
from martlake.plans.quality import gate_from, report_from, staging_counts
from martlake.session import configure, free_shuffle_files, new_run_root
from martlake.sources.files import legacy_session, read_raw
from martlake.sources.store import SLICE, TABLE, TableStore, Written
from martlake.specs import ALL_SPECS, INGEST_ORDER, ORDER_ITEMS, ORDERS, SPECS_BY_NAME, TableSpec

log = logging.getLogger(__name__)

FACT_TABLES = ("fact_sales", "fact_customer_sales", "fact_daily_sales_summary", "daily_sales_by_date")
# Their columns of units and of money.
FACT_TOTALS = {
    "fact_sales": ("total_quantity_sold", "total_sales_amount"),
    "fact_customer_sales": ("quantity", "total_amount"),
    "fact_daily_sales_summary": ("total_qty", "total_revenue"),
    "daily_sales_by_date": ("total_qty", "total_revenue"),
}
FACT_BUCKET_ROWS = 20_000_000  # order lines in a bucket of the stored facts when they are first built
LOADS = "_loads"


class RefreshStopped(RuntimeError):
    """The run stopped after its step budget; rerun over the same folder to finish it."""


class GateFailed(RuntimeError):
    """A staged table failed its quality gate; no dimension was changed for that extract."""


class _Steps:
    def __init__(self, budget: int | None):
        self.budget = budget
        self.done = 0

    def __call__(self, name: str) -> None:
        self.done += 1
        log.info("step %d: %s", self.done, name)
        if self.budget is not None and self.done >= self.budget:
            raise RefreshStopped(f"stopped after step {self.done} ({name})")


def refresh(
    spark: SparkSession,
    source_dir: str,
    root: str,
    tolerance: float = 0.05,
    max_steps: int | None = None,
    raise_on_gate_failure: bool = False,
    formats: str | Mapping[str, str] = "parquet",
) -> DataFrame:
    """Run (or resume) the warehouse in ``root`` from the raw extracts in ``source_dir``.

    ``root`` must differ from ``source_dir``: the run never writes a table it
    reads. ``max_steps`` stops the run after that many steps, to run it in
    bounded pieces. When an extract fails its quality gate, no dimension is
    loaded from it or from any later extract; the facts are built from the
    dimensions as they stand, and the verdicts stay in ``dq_gate`` (or
    ``GateFailed`` is raised with ``raise_on_gate_failure``). ``formats`` names
    the format of the raw extracts, one for all or one by table (see
    ``DELIVERED_FORMATS``). Returns one row per written table with its row count.
    """
    configure(spark)
    if root.rstrip("/") == source_dir.rstrip("/"):
        raise ValueError("the warehouse folder must differ from the folder of raw extracts")
    store = TableStore(spark, root)
    step = _Steps(max_steps)
    raws = {s.name: read_raw(spark, source_dir, s, formats) for s in ALL_SPECS}
    loaded = set(store.slices(LOADS))

    for d in extract_dates(spark, source_dir, INGEST_ORDER, formats):
        key = str(d)
        if key in loaded:
            continue
        for spec in INGEST_ORDER:  # one after the other: a failure leaves the later tables unstaged
            if not store.has(spec.staged_table, key):
                ingest(spark, spec, source_dir, store, d, formats)
                step(f"stage {spec.name} {key}")
        staged = {s.name: store.read(s.staged_table, [key]) for s in ALL_SPECS}
        raw_d = {n: r.filter(F.col("extract_date") == lit_date(d)) for n, r in raws.items()}
        counts = staging_counts(raw_d, staged).checkpoint(eager=True)
        store.write("dq_report", report_from(counts), key)
        verdict = store.write("dq_gate", gate_from(counts, tolerance), key)
        step(f"check {key}")
        failed = [r["table_name"] for r in verdict.filter(~F.col("passed")).collect()]
        if failed:
            message = f"extract {key}: quality gate failed for {', '.join(failed)}; no dimension loaded"
            if raise_on_gate_failure:
                raise GateFailed(message)
            log.error("%s; later extracts are not loaded", message)
            break
        loads = {
            f"load {spec.dim_table} {key}": (lambda spec=spec: load_dimension(store, spec, staged[spec.name], d))
            for spec in ALL_SPECS if not store.has(spec.dim_table, key)
        }
        side_by_side(loads, step)
        store.write(LOADS, spark.createDataFrame([(d,)], "extract_date date"), key)
        free_shuffle_files(spark)

    declare_tables(spark, source_dir, store, INGEST_ORDER, formats)
    rebuild_facts(store, {s.name: or_empty(active_dimension(store, s.dim_table), spark, s) for s in ALL_SPECS})
    for name in FACT_TABLES:
        step(f"build {name}")
    return table_sizes(store)


def _fact_bucket(buckets: int) -> Column:
    """The slice of a stored fact that a row belongs to, by its product."""
    bucket = F.pmod(F.xxhash64("product_id"), F.lit(buckets)) if buckets > 1 else F.lit(0)
    return F.format_string(f"%05d-of-{buckets:05d}", bucket)


def _fact_buckets(store: TableStore) -> int:
    return int(store.slices("fact_sales")[0].rpartition("-")[2])


def rebuild_facts(store: TableStore, dims: dict[str, DataFrame], touched: list[str] | None = None) -> None:
    """Write the four sales facts from current dimension versions and publish them as one unit:
    a run that fails leaves all four as they were.

    Facts are stored in buckets by product, whose number the first build fixes. With
    ``touched``, only these buckets are computed and replaced. The lines are joined to their
    lookups once, for all four facts.
    """
    stored = store.slices("fact_sales")
    buckets = _fact_buckets(store) if stored else 1 + dims["order_items"].count() // FACT_BUCKET_ROWS
    names = [f"{b:05d}-of-{buckets:05d}" for b in range(buckets)] if touched is None else touched
    if not names:
        return
    items = dims["order_items"]
    if len(names) < buckets:  # lines of products that the catalogue lacks lie in the bucket of NULL in one of the facts
        listed = dims["products"].select("product_id", F.lit(True).alias("_listed"))
        items = items.join(listed, "product_id", "left").filter(_fact_bucket(buckets).isin(names) | F.col("_listed").isNull())
    # Few products of the lines are missing from the catalogue: those are looked up, so that lines need not be shuffled by product for it.
    scratch = TableStore(store.spark, new_run_root(store.spark, "lines"))
    missing = items.select("product_id").distinct().join(dims["products"].select("product_id"), "product_id", "left_anti")
    missing = scratch.write("missing_products", missing.withColumn("_missing", F.lit(True)))
    joined = sales_lines_from(items, dims["orders"], dims["customers"], stores=dims["stores"]).join(missing, "product_id", "left")
    joined = joined.withColumn("product_found", F.col("product_id").isNotNull() & F.col("_missing").isNull())
    joined = with_new_orders(joined.drop("order_status", "line_amount", "_missing"))
    lines = scratch.write("sales_lines", joined).withColumn("line_amount", line_amount())
    # Lines of a store and product lie together, as all three summaries need them: none shuffles them again.
    placed = lines.select("store_id", "product_id", "order_datetime", "quantity", "unit_price", "new_order")
    # Sorted first, since neighbours that share store, product and price take up less of the shuffle.
    placed = placed.sortWithinPartitions("store_id", "product_id").repartition("store_id", "product_id").persist(StorageLevel.DISK_ONLY)
    placed.count()
    summed = placed.withColumns({"line_amount": line_amount(), "order_id": F.lit(1)})  # every line has an order, which is only counted
    builders = {
        "fact_sales": fact_sales_from,
        "fact_customer_sales": fact_customer_sales_from,
        "fact_daily_sales_summary": fact_daily_sales_summary_from,
        "daily_sales_by_date": daily_sales_by_date_from,
    }

    def build(name: str) -> list[Written]:
        fact = builders[name](lines if name == "fact_customer_sales" else summed).withColumns({TABLE: F.lit(name), SLICE: _fact_bucket(buckets)})
        if len(names) < buckets:
            fact = fact.filter(F.col(SLICE).isin(names))
        return store.put_slices(fact, [(name, key) for key in names])

    store.publish(sum(side_by_side({name: (lambda name=name: build(name)) for name in FACT_TABLES}), []))
    placed.unpersist()
    for table in ("missing_products", "sales_lines"):
        scratch.discard(table)
    free_shuffle_files(store.spark)


def correct_order_lines(spark: SparkSession, root: str, corrections: DataFrame, extract_date) -> DataFrame:
    """Merge corrected order lines into a stored warehouse and bring its facts up to date.

    ``corrections`` has the columns of the raw order lines and becomes an extract of its
    own, dated ``extract_date``, which must be later than all loaded ones. Only the buckets of
    the dimension and of the facts that hold corrected lines are computed and rewritten. A
    stopped run can be repeated, and repeating a finished one changes nothing. Returns
    amount and quantity, before and after, of each store and product whose sales changed.
    """
    store, key = TableStore(configure(spark), root), str(extract_date)
    if not store.has(ORDER_ITEMS.staged_table, key):
        dated = corrections.withColumn("extract_date", lit_date(extract_date))
        store.write(ORDER_ITEMS.staged_table, stamp_ingested_at(dated), key)
    batch = store.read(ORDER_ITEMS.staged_table, [key])
    if not store.has(ORDER_ITEMS.dim_table, key):
        load_dimension(store, ORDER_ITEMS, batch, extract_date)
    dims = {s.name: or_empty(active_dimension(store, s.dim_table), spark, s) for s in ALL_SPECS}
    # The fact of single lines has no product_id where the catalogue lacks the product.
    listed = dims["products"].select("product_id", F.col("product_id").alias("known"))
    ids = batch.select("product_id").distinct().join(listed, "product_id", "left")
    ids = ids.select(F.explode(F.array("product_id", "known")).alias("product_id"))
    touched = sorted(name for name, in ids.select(_fact_bucket(_fact_buckets(store))).distinct().collect())
    before = store.read("fact_sales", touched)
    if not store.has(LOADS, key):
        rebuild_facts(store, dims, touched)
        store.write(LOADS, spark.createDataFrame([(extract_date,)], "extract_date date"), key)
    after = store.read("fact_sales", touched)
    return _changed_sales(before, after) if touched else _changed_sales(*[store.read("fact_sales").limit(0)] * 2)


def _changed_sales(before: DataFrame, after: DataFrame) -> DataFrame:
    """Stores and products whose row of the sales fact differs, with its values in both."""
    def side(fact: DataFrame, name: str) -> DataFrame:
        values = F.struct(F.col("total_sales_amount").alias("amount"), F.col("total_quantity_sold").alias("quantity"), "num_orders")
        return fact.select("store_id", "product_id", values.alias(name))

    both = side(before, "before").unionByName(side(after, "after"), allowMissingColumns=True)
    met = both.groupBy("store_id", "product_id").agg(F.max("before").alias("before"), F.max("after").alias("after"))
    return met.filter(~F.col("before").eqNullSafe(F.col("after"))).select(
        "store_id", "product_id", *[F.col(f"{when}.{v}").alias(f"{v}_{when}") for v in ("amount", "quantity") for when in ("before", "after")]
    )


class DimensionMissing(RuntimeError):
    """A dimension has never been stored, so no fact can be built from it."""


def facts_from_store(spark: SparkSession, root: str) -> DataFrame:
    """Rebuild the sales facts of a warehouse folder from its stored dimensions alone.

    Neither raw nor staged extracts are read, and no dimension changes. If one is missing
    or can't be read, the run fails and the stored facts stay as they were. Returns
    the control totals of each fact: rows, units and money.
    """
    store = TableStore(configure(spark), root)
    dims = {s.name: active_dimension(store, s.dim_table) for s in ALL_SPECS}
    missing = [SPECS_BY_NAME[name].dim_table for name, dim in dims.items() if dim is None]
    if missing:
        raise DimensionMissing(f"not stored in {root}: {', '.join(missing)}")
    rebuild_facts(store, dims)
    totals = None
    for name, (units, money) in FACT_TOTALS.items():
        total = store.read(name).agg(
            F.lit(name).alias("table_name"), F.count(F.lit(1)).alias("row_count"),
            F.sum(units).cast("bigint").alias("total_quantity"), F.sum(money).cast("decimal(38,2)").alias("total_amount"),
        )
        totals = total if totals is None else totals.unionByName(total)
    return totals


def facts_from_stored_warehouse(spark: SparkSession, source_dir: str) -> DataFrame:
    """Refresh the warehouse, then rebuild its facts in a run of their own and report their control totals."""
    root = new_run_root(spark, "warehouse")
    refresh(spark, source_dir, root)
    return facts_from_store(spark, root)


def backfill(spark: SparkSession, source_dir: str, root: str, extract_date) -> None:
    """Bring an extract of ``source_dir`` into a warehouse folder that has later ones already.

    The extract is staged, spliced into the history of all five dimensions, and the facts
    are rebuilt from them. Doing it again changes nothing.
    """
    store, key = TableStore(configure(spark), root), str(extract_date)

    def splice(spec: TableSpec) -> None:
        staged = store.read(spec.staged_table)
        batch = store.read(spec.staged_table, [key])
        backfill_dimension(store, spec, batch, extract_date, staged.filter(F.col("extract_date") > lit_date(extract_date)))

    for spec in INGEST_ORDER:
        if not store.has(spec.staged_table, key):
            ingest(spark, spec, source_dir, store, extract_date)
    side_by_side({s.dim_table: (lambda s=s: splice(s)) for s in ALL_SPECS})
    rebuild_facts(store, {s.name: active_dimension(store, s.dim_table) for s in ALL_SPECS})


def warehouse_backfill(spark: SparkSession, source_dir: str, late_extract=None) -> DataFrame:
    """Load all extracts but ``late_extract`` (default: the second-earliest), then that one, and
    report per dimension how many versions it added and removed."""
    root = new_run_root(configure(spark), "warehouse")
    store = TableStore(spark, root)
    dates = extract_dates(spark, source_dir)
    late = late_extract or (dates[1] if len(dates) > 1 else None)
    for d in dates:
        if d != late:
            ingest_load(spark, source_dir, store, d)
            side_by_side({s.dim_table: (lambda s=s: load_dimension(store, s, store.read(s.staged_table, [str(d)]), d)) for s in ALL_SPECS})
    before = {s.name: or_empty(read_dimension(store, s.dim_table), spark, s) for s in ALL_SPECS}
    if late:
        backfill(spark, source_dir, root, late)
    report = None
    for spec in ALL_SPECS:
        old, new = before[spec.name], or_empty(read_dimension(store, spec.dim_table), spark, spec)
        columns = [c for c in new.columns if c != spec.surrogate_key]
        both = old.select(*columns, F.lit(0).alias("_new")).unionByName(new.select(*columns, F.lit(1).alias("_new")))
        met = both.groupBy(*columns).agg(F.count_if(F.col("_new") == 0).alias("_before"), F.count_if(F.col("_new") == 1).alias("_after"))
        row = met.agg(
            F.lit(spec.name).alias("table_name"),
            F.coalesce(F.sum("_before"), F.lit(0)).alias("rows_before"), F.coalesce(F.sum("_after"), F.lit(0)).alias("rows_after"),
            F.count_if(F.col("_before") == 0).alias("versions_added"), F.count_if(F.col("_after") == 0).alias("versions_removed"),
        )
        report = row if report is None else report.unionByName(row)
    return report


def side_by_side(tasks: dict, step=lambda name: None) -> list:
    """Run independent jobs concurrently (Spark schedules jobs from several threads at
    once), count each finished one as a step and return their results. The first error is
    raised after every job has ended, so no write is left running."""
    if not tasks:
        return []
    with ThreadPoolExecutor(max_workers=len(tasks)) as pool:
        futures = {name: pool.submit(fn) for name, fn in tasks.items()}
        wait(list(futures.values()))
    results = [future.result() for future in futures.values()]
    for name in futures:
        step(name)
    return results


def load_dimensions(spark: SparkSession, root: str) -> dict[str, DataFrame]:
    """Every dimension of a warehouse folder after its newest load, keyed ``dim_<table>``."""
    store = TableStore(spark, root)
    return {s.dim_table: read_dimension(store, s.dim_table) for s in ALL_SPECS if store.slices(s.dim_table)}


def table_sizes(store: TableStore) -> DataFrame:
    """Row count of every table the refresh writes, counted in one job."""
    tables = [(s.staged_table, store.read(s.staged_table)) for s in ALL_SPECS]
    tables += [(s.dim_table, or_empty(read_dimension(store, s.dim_table), store.spark, s)) for s in ALL_SPECS]
    tables += [(name, store.read(name)) for name in FACT_TABLES]
    counts = None
    for name, df in tables:
        c = df.agg(F.lit(name).alias("table_name"), F.count(F.lit(1)).alias("row_count"))
        counts = c if counts is None else counts.unionByName(c)
    return store.spark.createDataFrame(counts.collect(), "table_name string, row_count bigint")


def warehouse_refresh(spark: SparkSession, source_dir: str) -> DataFrame:
    """Raw extracts to facts in one run: stage, check, gate, load dimensions, build facts."""
    return refresh(spark, source_dir, new_run_root(spark, "warehouse"))


def warehouse_resume(spark: SparkSession, source_dir: str, stop_after: int = 9) -> DataFrame:
    """Stop a refresh part-way (after ``stop_after`` steps), then finish it from its stored state."""
    root = new_run_root(spark, "warehouse")
    try:
        refresh(spark, source_dir, root, max_steps=stop_after)
    except RefreshStopped as stopped:
        log.info("%s; resuming", stopped)
    return refresh(spark, source_dir, root)


def incremental_daily_sales(spark: SparkSession, source_dir: str) -> DataFrame:
    """Daily sales kept current by recomputing, after each load, only the days it touched.

    A load touches an order when it opens or closes a version of the order
    or of one of its lines; the touched days are the order days of those
    orders before and after the load (a late or corrected order updates its
    own older day). The stored table is partitioned by ``sale_date``; a load
    replaces only the partitions of its touched days (dynamic partition
    overwrite) and removes the partitions of touched days left without
    lines. Other days are not rewritten.
    """
    wh = Warehouse(spark, source_dir)
    path = f"{new_run_root(spark, 'daily')}/daily_sales_by_date"
    # Every load reads both histories several times, so they are built once.
    histories = TableStore(spark, new_run_root(spark, "histories"))
    items, orders = (
        histories.write(spec.dim_table, wh.history(spec).select(*columns, "effective_from", "effective_to"))
        for spec, columns in (
            (ORDER_ITEMS, ["order_id", "line_item_id", "product_id", "quantity", "unit_price"]),
            (ORDERS, ["order_id", "customer_id", "store_id", "order_datetime", "order_status"]),
        )
    )
    loads = sorted(set(wh.extract_dates(ORDER_ITEMS)) | set(wh.extract_dates(ORDERS)))
    if not loads:
        return daily_sales_by_date_from(sales_lines_from(items, orders))
    prev_t = None
    for d in loads:
        t = load_time(lit_date(d))
        current = valid_at(orders, t)
        if prev_t is None:
            write_days(daily_sales_by_date_from(sales_lines_from(valid_at(items, t), current)), path, replace=False)
        else:
            touched = (
                changed_at(orders, t).select("order_id").unionByName(changed_at(items, t).select("order_id")).distinct()
            )
            around = valid_at(orders, t).unionByName(valid_at(orders, prev_t))
            days = around.join(touched, "order_id", "left_semi").select(
                F.to_date("order_datetime").alias("sale_date")
            ).distinct().checkpoint(eager=True)
            same_day = F.col("d.sale_date").eqNullSafe(F.col("x.sale_date"))
            # Only the touched days' orders meet the lines.
            that_day = F.to_date("order_datetime").eqNullSafe(F.col("sale_date"))
            redo = daily_sales_by_date_from(
                sales_lines_from(valid_at(items, t), current.join(days, that_day, "left_semi"))
            ).checkpoint(eager=True)
            emptied = days.alias("x").join(redo.alias("d"), same_day, "left_anti").collect()
            write_days(redo, path, replace=True)
            drop_days(spark, path, [r.sale_date for r in emptied])
        prev_t = t
    for spec in (ORDER_ITEMS, ORDERS):
        histories.discard(spec.dim_table)
    return read_days(spark, path)


DAY_PARTITION_NULL = "__HIVE_DEFAULT_PARTITION__"


def write_days(daily: DataFrame, path: str, replace: bool) -> None:
    """Write daily rows partitioned by sale_date; with ``replace``, only the days present are overwritten."""
    writer = daily.hint("rebalance", "sale_date").write.partitionBy("sale_date")
    if replace:
        writer = writer.mode("overwrite").option("partitionOverwriteMode", "dynamic")
    else:
        writer = writer.mode("errorifexists")
    writer.parquet(path)


def drop_days(spark: SparkSession, path: str, days: list) -> None:
    """Remove the partitions of days that lost all their lines (partitions this job wrote)."""
    jvm = spark.sparkContext._jvm
    for day in days:
        folder = jvm.org.apache.hadoop.fs.Path(f"{path}/sale_date={day if day is not None else DAY_PARTITION_NULL}")
        fs = folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
        if fs.exists(folder):
            fs.delete(folder, True)


def read_days(spark: SparkSession, path: str) -> DataFrame:
    cols = ["sale_date", "store_id", "product_id", "total_qty", "total_revenue", "total_orders", "distinct_orders"]
    return spark.read.parquet(path).select(*cols)


def changed_at(hist: DataFrame, t) -> DataFrame:
    """Versions opened or closed at instant ``t``."""
    return hist.filter((F.col("effective_from") == t) | (F.col("effective_to") == t))


def valid_at(hist: DataFrame, t) -> DataFrame:
    """Versions valid at instant ``t`` (half-open validity)."""
    return hist.filter((F.col("effective_from") <= t) & (F.col("effective_to").isNull() | (F.col("effective_to") > t)))


def export_dimension_legacy_parquet(spark: SparkSession, source_dir: str) -> DataFrame:
    """The order-lines dimension written for legacy readers and read back from the export."""
    path = f"{new_run_root(spark, 'export')}/dim_order_items"
    Warehouse(legacy_session(spark), source_dir).history(ORDER_ITEMS).write.mode("errorifexists").parquet(path)
    return spark.read.parquet(path)
