"""Dimension load jobs: replay staged extracts into stored type 2 dimensions,
plus the reports built on dimension history."""

from __future__ import annotations

import logging
from datetime import datetime, timezone

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from martlake.functions.columns import all_of, any_of, date_of_utc, load_time, same_key, surrogate_key
from martlake.operators.dedup import first_per_key
from martlake.operators.scd2 import (
    conformed, deliveries, initial_load, merge_load, null_safe_key, rebuild_history, same_columns, with_change_flags,
    with_surrogate_key,
)
from martlake.plans.context import Warehouse, lit_date, stamp_ingested_at
from martlake.session import new_run_root
from martlake.sources.store import SLICE, TABLE, TableStore
from martlake.specs import ALL_SPECS, CUSTOMERS, ORDER_ITEMS, ORDERS, PRODUCTS, STORES, TableSpec

log = logging.getLogger(__name__)


class LoadOrderError(ValueError):
    """A load is not later than the newest version already in the dimension."""


BUCKET_ROWS = 20_000_000  # active versions in a bucket when a dimension is first loaded


def active_table(table: str) -> str:
    """Where a dimension's active versions are stored; closed ones lie in ``table`` itself."""
    return f"{table}_active"


def _bucket_name(spec: TableSpec, buckets: int) -> Column:
    bucket = F.pmod(F.xxhash64(*spec.merge_key), F.lit(buckets)) if buckets > 1 else F.lit(0)
    return F.format_string(f"%05d-of-{buckets:05d}", bucket)


def _placed(versions: DataFrame, spec: TableSpec, table: str, buckets: int) -> DataFrame:
    """Say where each version is stored: active ones in their key's bucket, closed ones with the load that closed them.

    The surrogate key is left out: it would take up most of the files, and readers get it from key and start.
    """
    active = F.col("is_active") == 1
    return versions.drop(spec.surrogate_key).withColumn(TABLE, F.when(active, active_table(table)).otherwise(table)).withColumn(
        SLICE, F.when(active, _bucket_name(spec, buckets)).otherwise(date_of_utc("effective_to").cast("string"))
    )


def _bucket_count(store: TableStore, table: str) -> int:
    return int(store.slices(active_table(table))[0].rpartition("-")[2])


def load_dimension(
    store: TableStore,
    spec: TableSpec,
    batch: DataFrame,
    load_date,
    reopen: bool = True,
    null_safe: bool = True,
    table: str | None = None,
) -> DataFrame:
    """Apply one extract to the stored dimension and publish the result.

    Active versions are stored in buckets by merge key. A load reads and rewrites
    only the buckets that its keys fall into, and adds the versions it closed as a
    slice of its own; one marker publishes both. Expired history and other buckets stay
    as they are, a table the load reads is never overwritten, and a load dated at or
    before the newest one is refused (see ``backfill_dimension``). The source may have
    added, dropped, reordered or retyped columns (see ``conformed``). Returns the whole
    dimension after the load.
    """
    table = table or spec.dim_table
    batch = conformed(batch, spec)
    as_of = load_time(lit_date(load_date))
    done = store.slices(table)
    key = str(load_date)
    if done and key <= done[-1]:
        raise LoadOrderError(f"{table}: load {key} is not later than {done[-1]}")
    if not done:
        buckets = 1 + batch.count() // BUCKET_ROWS
        touched = [f"{b:05d}-of-{buckets:05d}" for b in range(buckets)]
        changed = initial_load(batch, spec, as_of)
    else:
        buckets = _bucket_count(store, table)
        names = batch.select(_bucket_name(spec, buckets)).distinct().collect() if buckets > 1 else [("00000-of-00001",)]
        touched = sorted(name for name, in names)
        if touched:
            changed = merge_load(store.read(active_table(table), touched), batch, spec, as_of, reopen, null_safe)
        else:
            changed = initial_load(batch, spec, as_of)
    slices = [(table, key), *((active_table(table), name) for name in touched)]
    # Each task writes a file per bucket: buckets are large, and whole versions are not shuffled again to have fewer files.
    store.publish(store.put_slices(_placed(changed, spec, table, buckets), slices))
    return read_dimension(store, table, spec=spec)


def backfill_dimension(store: TableStore, spec: TableSpec, batch: DataFrame, load_date, later: DataFrame) -> None:
    """Apply an extract that arrived after later ones were loaded, as if it had come in time.

    ``later`` holds the staged rows of all later extracts. Only keys of ``batch`` can
    change, and only between their valid version at the load's time and their next
    delivery. Where the late row differs from that version, the version is cut there. The
    late row then lasts until the next delivery; if that one brought the same values, the two
    are joined to one version; if it had repeated the older version and so opened none,
    it does now. Only slices with such versions are rewritten, and all are published at
    once. An extract that was loaded before changes nothing.
    """
    table, key = spec.dim_table, str(load_date)
    loads = store.slices(table)
    if key in loads:
        return
    if not loads or key > loads[-1]:
        load_dimension(store, spec, batch, load_date)
        return
    versions = read_dimension(store, table).drop(spec.surrogate_key)  # it follows from key and start
    for _ in range(2):  # columns that only one of the three has
        versions, batch = same_columns(versions, batch, spec)
        versions, later = same_columns(versions, later, spec)
    columns, staged, tracked = versions.columns, batch.columns, list(spec.tracked)

    def packed(df: DataFrame, keys: list[str], name: str) -> DataFrame:
        return df.select(*keys, F.struct(*[c for c in df.columns if c not in keys]).alias(name))

    keys, rows = null_safe_key(batch, spec.merge_key)
    late = packed(first_per_key(rows, keys, tracked), keys, "late").checkpoint(eager=True)
    following = null_safe_key(later, spec.merge_key)[1].join(late.select(*keys), keys, "left_semi")
    following = packed(first_per_key(following, keys, ["extract_date", *tracked]), keys, "next")
    at = load_time(lit_date(load_date))
    # Read twice below: the versions of delivered keys are few, and all others are shuffled only here.
    known = null_safe_key(versions, spec.merge_key)[1].join(late.select(*keys), keys, "left_semi")
    known = packed(known, keys, "v").checkpoint(eager=True)
    valid = known.filter((F.col("v.effective_from") < at) & (F.col("v.effective_to").isNull() | (F.col("v.effective_to") > at)))
    opened = known.select(*keys, F.col("v.effective_from").alias("_from"), F.col("v").alias("then"))
    met = late.join(following, keys, "left").withColumn("_from", load_time("next.extract_date")).join(
        valid.withColumnRenamed("v", "now"), keys, "left"
    ).join(opened, [*keys, "_from"], "left")

    def same(a: str, b: str) -> Column:
        return all_of([F.col(f"{a}.{c}").eqNullSafe(F.col(f"{b}.{c}")) for c in tracked])

    def version(row: str, start: Column, end: Column) -> Column:
        return F.struct(
            *[F.col(f"{row}.{c}").alias(c) for c in staged],
            start.alias("effective_from"), end.cast("timestamp").alias("effective_to"),
            F.when(end.isNull(), 1).otherwise(0).alias("is_active"),
        )

    def change(added: bool, row: Column, when: Column) -> Column:
        return F.when(when, F.struct(F.lit(added).alias("_added"), *[row[c].alias(c) for c in columns]))

    had, goes_on = F.col("now").isNotNull(), F.col("next").isNotNull()
    joins = goes_on & same("late", "next")
    end = F.when(joins, F.col("then.effective_to")).when(goes_on, F.col("_from"))
    reopened = goes_on & ~joins & F.col("then").isNull()
    changes = met.filter(~had | ~same("now", "late")).select(F.inline(F.filter(F.array(
        change(False, F.col("now"), had), change(False, F.col("then"), joins),
        change(True, version("now", F.col("now.effective_from"), at), had), change(True, version("late", at, end), F.lit(True)),
        change(True, version("next", F.col("_from"), F.col("now.effective_to")), reopened),
    ), lambda c: c.isNotNull()))).checkpoint(eager=True)

    buckets = _bucket_count(store, table)
    touched = {tuple(r) for r in _placed(changes, spec, table, buckets).select(TABLE, SLICE).distinct().collect()}
    stored = [store.read(t, [k for name, k in touched if name == t]) for t in (table, active_table(table))]
    kept = changes.filter("_added").drop("_added")
    version_key = [*spec.merge_key, "effective_from"]
    gone = changes.filter("not _added").select(*version_key)
    for slices in stored:
        if slices is not None:
            kept = kept.unionByName(slices.join(gone, same_key(slices, gone, version_key), "left_anti"), allowMissingColumns=True)
    store.publish(store.put_slices(_placed(kept.select(*columns), spec, table, buckets), sorted(touched | {(table, key)}, reverse=True)))


def erase_values(store: TableStore, spec: TableSpec, ids: DataFrame, columns: list[str]) -> None:
    """Set ``columns`` to NULL in every stored row of the listed ids, old versions and staged extracts included.

    ``ids`` has the first column of the merge key. Keys, validity and all other columns stay,
    and no version is added, dropped or merged. Only slices that still hold such values are
    rewritten, and all of them are published at once, so erasing again changes nothing.
    Readers no longer see the old files; deleting them is left to the storage's retention rules.
    """
    key, tables = spec.merge_key[0], (spec.dim_table, active_table(spec.dim_table), spec.staged_table)
    listed = ids.select(F.col(key).alias("_id")).filter("_id is not null").distinct()
    written = []
    for table in tables:
        rows = store.read(table)
        if rows is None:
            continue
        if table == spec.staged_table:
            rows = rows.withColumn(TABLE, F.lit(table)).withColumn(SLICE, F.col("extract_date").cast("string"))
        else:
            rows = _placed(rows, spec, spec.dim_table, _bucket_count(store, spec.dim_table))
        marked = rows.join(listed, F.col(key) == F.col("_id"), "left")
        holds = F.col("_id").isNotNull() & any_of([F.col(c).isNotNull() for c in columns])
        touched = [r[0] for r in marked.filter(holds).select(SLICE).distinct().collect()]
        if touched:
            erased = marked.filter(F.col(SLICE).isin(touched)).withColumns({c: F.when(F.col("_id").isNull(), F.col(c)) for c in columns})
            written += store.put_slices(erased.select(rows.columns), [(table, name) for name in touched])
    if written:
        store.publish(written)


def _spec_of(table: str) -> TableSpec:
    return next(s for s in ALL_SPECS if table.startswith(s.dim_table))


def read_dimension(
    store: TableStore, table: str, up_to: str | None = None, spec: TableSpec | None = None
) -> DataFrame | None:
    """A stored dimension, or how it stood after load ``up_to``: later versions are left out
    and the ones they closed are open again. ``spec`` is needed if ``table`` doesn't begin
    with the name of its dimension."""
    active = store.read(active_table(table))
    if active is None:
        return None
    out = with_surrogate_key(active.unionByName(store.read(table), allowMissingColumns=True), spec or _spec_of(table))
    if up_to is None:
        return out
    at = load_time(F.lit(up_to).cast("date"))
    open_then = F.col("effective_to").isNull() | (F.col("effective_to") > at)
    return out.filter(F.col("effective_from") <= at).withColumn("is_active", open_then.cast("int")).withColumn(
        "effective_to", F.when(~open_then, F.col("effective_to"))
    )


def or_empty(dim: DataFrame | None, spark: SparkSession, spec: TableSpec) -> DataFrame:
    """A dimension, or one without rows if nothing has been loaded into it yet."""
    if dim is not None:
        return dim
    return initial_load(stamp_ingested_at(spark.createDataFrame([], spec.schema)), spec, F.current_timestamp())


def active_dimension(store: TableStore, table: str) -> DataFrame | None:
    """The active versions of a stored dimension, without reading any history."""
    active = store.read(active_table(table))
    return active if active is None else with_surrogate_key(active, _spec_of(table))


def replay_dimension(
    spark: SparkSession,
    staged: DataFrame,
    spec: TableSpec,
    store: TableStore,
    reopen: bool = True,
    null_safe: bool = True,
    table: str | None = None,
) -> DataFrame:
    """Load every extract of ``staged`` in date order and return the final dimension."""
    dates = sorted(r[0] for r in staged.select("extract_date").distinct().collect())
    result = None
    for d in dates:
        result = load_dimension(
            store, spec, staged.filter(F.col("extract_date") == lit_date(d)), d, reopen, null_safe, table
        )
        if log.isEnabledFor(logging.INFO):
            log.info("%s after load %s: sample of active rows\n%s", table or spec.dim_table, d,
                     result.filter("is_active = 1").limit(5).collect())
    return or_empty(result, spark, spec)


def _dimension_job(spec: TableSpec, reopen: bool = True, null_safe: bool = True, table: str | None = None):
    def job(spark: SparkSession, source_dir: str) -> DataFrame:
        wh = Warehouse(spark, source_dir)
        store = TableStore(spark, new_run_root(spark))
        return replay_dimension(spark, wh.staged(spec), spec, store, reopen, null_safe, table)

    job.__name__ = table or spec.dim_table
    job.__doc__ = f"Type 2 history of {spec.name}, loaded extract by extract into a stored table."
    return job


dim_customers = _dimension_job(CUSTOMERS)
dim_products = _dimension_job(PRODUCTS)
dim_stores = _dimension_job(STORES)
dim_orders = _dimension_job(ORDERS)
dim_order_items = _dimension_job(ORDER_ITEMS)

# The as-written merges: they close a changed version without opening its
# successor and compare tracked columns with SQL <>.
dim_customers_as_written = _dimension_job(CUSTOMERS, reopen=False, null_safe=False, table="dim_customers_as_written")
dim_products_as_written = _dimension_job(PRODUCTS, reopen=False, null_safe=False, table="dim_products_as_written")
dim_stores_as_written = _dimension_job(STORES, reopen=False, null_safe=False, table="dim_stores_as_written")
dim_orders_as_written = _dimension_job(ORDERS, reopen=False, null_safe=False, table="dim_orders_as_written")
dim_order_items_as_written = _dimension_job(ORDER_ITEMS, reopen=False, null_safe=False, table="dim_order_items_as_written")


def customers_as_of(spark: SparkSession, source_dir: str, at: str = "2024-02-15 00:00:00") -> DataFrame:
    """Each customer's version valid at instant ``at`` (UTC); validity is half-open."""
    wh = Warehouse(spark, source_dir)
    p = F.lit(datetime.fromisoformat(at).replace(tzinfo=timezone.utc))
    hist = wh.history(CUSTOMERS)
    return hist.filter(
        (F.col("effective_from") <= p) & (F.col("effective_to").isNull() | (p < F.col("effective_to")))
    )


def dq_dimension_audit(spark: SparkSession, source_dir: str, sample_rows: int = 5) -> DataFrame:
    """Total and active versions of each dimension right after each load.

    Versions opened and closed per load are counted once and accumulated
    over the (short) list of loads, so no version is paired with every load.
    A sample of the active rows after each load is logged.
    """
    wh = Warehouse(spark, source_dir)
    parts, samples = [], []
    for spec in ALL_SPECS:
        hist = wh.history(spec)
        loads = wh.loads()
        opened = hist.groupBy(F.col("extract_date").alias("d")).agg(F.count("*").alias("opened"))
        closed = (
            hist.filter(F.col("effective_to").isNotNull())
            .groupBy(date_of_utc("effective_to").alias("d"))
            .agg(F.count("*").alias("closed"))
        )
        per_load = (
            loads.join(opened, loads.extract_date == opened.d, "left")
            .drop("d")
            .join(closed, loads.extract_date == closed.d, "left")
            .drop("d")
            .fillna(0, ["opened", "closed"])
        )
        w = Window.partitionBy(F.lit(spec.name)).orderBy("extract_date").rowsBetween(Window.unboundedPreceding, 0)
        parts.append(
            per_load.select(
                "extract_date",
                F.lit(spec.name).alias("table_name"),
                F.sum("opened").over(w).cast("bigint").alias("total_rows"),
                (F.sum("opened").over(w) - F.sum("closed").over(w)).cast("bigint").alias("active_rows"),
            )
        )
        if sample_rows and log.isEnabledFor(logging.INFO):
            for d in wh.extract_dates(spec):
                t = load_time(lit_date(d))
                samples.append(hist.filter(
                    (F.col("effective_from") <= t) & (F.col("effective_to").isNull() | (F.col("effective_to") > t))
                ).limit(sample_rows).select(
                    F.lit(spec.dim_table).alias("table_name"), F.lit(d).cast("date").alias("load"),
                    F.to_json(F.struct(*hist.columns)).alias("row"),
                ))
    if samples:
        shown = samples[0]
        for extra in samples[1:]:
            shown = shown.unionByName(extra)
        for r in shown.collect():
            log.info("%s after load %s, active: %s", r.table_name, r.load, r.row)
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


CHANGE_TYPES = ("new", "changed", "unchanged", "absent")


def dim_change_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per dimension and load: keys that were new, changed, unchanged or absent."""
    wh = Warehouse(spark, source_dir)
    parts = []
    for spec in ALL_SPECS:
        flagged = with_change_flags(deliveries(wh.staged(spec), spec), spec)
        per_load = wh.loads().join(flagged.groupBy("extract_date").agg(
            F.count_if("_first").alias("new"),
            F.count_if("_changed").alias("changed"),
            F.count_if(~F.col("_first") & ~F.col("_changed")).alias("unchanged"),
        ), "extract_date", "left").fillna(0)
        w = Window.partitionBy(F.lit(spec.name)).orderBy("extract_date")
        known_before = F.coalesce(
            F.sum("new").over(w.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)
        )
        counted = per_load.withColumn("absent", known_before - F.col("changed") - F.col("unchanged"))
        parts.append(
            counted.select(
                F.lit(spec.name).alias("table_name"),
                "extract_date",
                F.inline(
                    F.array(*[F.struct(F.lit(t).alias("change_type"), F.col(t).cast("bigint").alias("key_count"))
                              for t in CHANGE_TYPES])
                ),
            )
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def dim_integrity_check(spark: SparkSession, source_dir: str) -> DataFrame:
    """Type 2 invariants of every dimension after all loads, one row per check."""
    wh = Warehouse(spark, source_dir)
    store = TableStore(spark, new_run_root(spark))
    parts = []
    for spec in ALL_SPECS:
        parts.append(integrity_checks(replay_dimension(spark, wh.staged(spec), spec, store), spec))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def integrity_checks(dim: DataFrame, spec: TableSpec) -> DataFrame:
    """multiple_active, overlapping_validity, bad_interval, active_flag_mismatch,
    duplicate_surrogate_key for one dimension.

    Overlapping pairs are counted per version: in ``effective_from`` order, it
    overlaps with every earlier version that ends after it starts. A key has one
    version per load at most, so its ends fit beside each of its rows.
    """
    keys = list(spec.merge_key)
    far = F.lit("9999-12-31 00:00:00").cast("timestamp")
    end = F.coalesce(F.col("effective_to"), far)
    w = Window.partitionBy(*keys).orderBy("effective_from", end)
    earlier_ends = F.collect_list(end).over(w.rowsBetween(Window.unboundedPreceding, -1))
    per_row = dim.select(
        *keys,
        (F.col("is_active") == 1).alias("_active"),
        (F.col("effective_to").isNotNull() & (F.col("effective_to") <= F.col("effective_from"))).alias("_bad"),
        ((F.col("is_active") == 1) != F.col("effective_to").isNull()).alias("_flag"),
        "effective_from", earlier_ends.alias("_ends"),
    ).withColumn("_overlap", F.size(F.filter("_ends", lambda e: e > F.col("effective_from"))))
    per_key = per_row.groupBy(*keys).agg(
        F.count_if("_active").alias("n_active"),
        F.sum("_overlap").alias("n_overlap"),
        F.count_if("_bad").alias("n_bad"),
        F.count_if("_flag").alias("n_flag"),
    )
    key_checks = per_key.agg(
        F.count_if(F.col("n_active") > 1).alias("multiple_active"),
        F.coalesce(F.sum("n_overlap"), F.lit(0)).alias("overlapping_validity"),
        F.coalesce(F.sum("n_bad"), F.lit(0)).alias("bad_interval"),
        F.coalesce(F.sum("n_flag"), F.lit(0)).alias("active_flag_mismatch"),
    )
    # Surrogate keys are long texts that hardly compress, so their digests of 16 bytes are shuffled.
    sk_check = (
        dim.groupBy(F.unhex(F.md5(spec.surrogate_key)).alias("_digest")).count().filter("count > 1")
        .agg(F.count("*").alias("duplicate_surrogate_key"))
    )
    return unpivot_checks(key_checks, spec.name).unionByName(unpivot_checks(sk_check, spec.name))


def unpivot_checks(counts: DataFrame, table_name: str) -> DataFrame:
    """One row per column of a one-row count table: (table_name, check_name, violations, passed)."""
    return counts.select(
        F.inline(F.array(*[F.struct(F.lit(table_name).alias("table_name"), F.lit(c).alias("check_name"),
                                     F.col(c).cast("bigint").alias("violations")) for c in counts.columns]))
    ).withColumn("passed", F.col("violations") == 0)


def products_latest_upsert(spark: SparkSession, source_dir: str) -> DataFrame:
    """Current-state product catalogue: each extract upserted on product_id, in date order."""
    wh = Warehouse(spark, source_dir)
    raw = wh.raw(PRODUCTS).filter(F.col("product_id").isNotNull())
    store = TableStore(spark, new_run_root(spark))
    dates = wh.extract_dates(PRODUCTS)
    catalogue = None
    for d in dates:
        batch = raw.filter(F.col("extract_date") == lit_date(d))
        catalogue = store.write("products_catalogue", upsert_products(catalogue, batch), str(d))
    return upsert_products(None, raw) if catalogue is None else catalogue


def upsert_products(catalogue: DataFrame | None, batch: DataFrame) -> DataFrame:
    """Merge one extract into the catalogue: delivered rows replace all values that are no newer."""
    picked = first_per_key(
        batch.select("product_id", "product_name", "unit_price", "category", "extract_date"),
        ["product_id"], ["product_name", "unit_price", "category"],
    ).select(
        "product_id", "product_name", "unit_price", "category",
        F.col("extract_date").alias("first_extract_date"), F.col("extract_date").alias("last_extract_date"),
    )
    if catalogue is None:
        return picked
    old, new = catalogue.alias("o"), picked.alias("n")
    joined = old.join(new, same_key(old, new, ["product_id"]), "full_outer")
    has_new = F.col("n.product_id").isNotNull() & (
        F.col("o.product_id").isNull() | (F.col("n.last_extract_date") >= F.col("o.last_extract_date"))
    )

    def pick(c: str):
        return F.when(has_new, F.col(f"n.{c}")).otherwise(F.col(f"o.{c}")).alias(c)

    return joined.select(
        F.coalesce("n.product_id", "o.product_id").alias("product_id"),
        pick("product_name"), pick("unit_price"), pick("category"),
        F.least("o.first_extract_date", "n.first_extract_date").alias("first_extract_date"),
        F.greatest("o.last_extract_date", "n.last_extract_date").alias("last_extract_date"),
    )


def _load_changes(spark: SparkSession, source_dir: str, closed: bool) -> DataFrame:
    wh = Warehouse(spark, source_dir)
    parts = []
    for spec in ALL_SPECS:
        hist = wh.history(spec)
        if closed:
            rows = hist.filter(F.col("effective_to").isNotNull()).select(
                F.lit(spec.name).alias("table_name"), date_of_utc("effective_to").alias("extract_date"),
                F.col(spec.surrogate_key).alias("surrogate_key"), "effective_from", "effective_to",
            )
        else:
            first = F.min("effective_from").over(Window.partitionBy(*spec.merge_key))
            rows = hist.withColumn("_first", first).filter(F.col("effective_from") == F.col("_first")).select(
                F.lit(spec.name).alias("table_name"), F.col("extract_date"),
                F.col(spec.surrogate_key).alias("surrogate_key"), "effective_from",
            )
        parts.append(rows)
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def merge_changed_rows(spark: SparkSession, source_dir: str) -> DataFrame:
    """Versions each load closed because a tracked value changed (the merge's matched arm)."""
    return _load_changes(spark, source_dir, closed=True)


def merge_new_rows(spark: SparkSession, source_dir: str) -> DataFrame:
    """Versions each load opened for keys with no earlier version (the merge's unmatched arm)."""
    return _load_changes(spark, source_dir, closed=False)


def dim_orders_current_by_order(spark: SparkSession, source_dir: str) -> DataFrame:
    """One active version per order, also if it was re-sent with another customer or store.

    Order transfers count as further rows of the orders extract of their date. Of an order's
    active versions the one delivered last is current, re-sent unchanged rows included.
    """
    wh = Warehouse(spark, source_dir)
    transfers = spark.read.schema(ORDERS.schema).parquet(f"{source_dir}/raw_order_transfers.parquet")
    staged = stamp_ingested_at(wh.raw(ORDERS).unionByName(transfers, allowMissingColumns=True)).filter("order_id is not null")
    active = rebuild_history(staged, ORDERS).filter("is_active = 1")
    keys, delivered = null_safe_key(staged, ORDERS.merge_key)
    last = delivered.groupBy(*keys).agg((-F.unix_date(F.max("extract_date"))).alias("_age"))
    _, keyed = null_safe_key(active, ORDERS.merge_key)
    return first_per_key(
        keyed.join(last, keys).select(*active.columns, "_age"), ["order_id"], ["_age", "customer_id", "store_id"]
    ).select(*active.columns)
