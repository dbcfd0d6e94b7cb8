"""Staging jobs: land each raw extract as delivered, stamped with its load time.

Nothing is cleaned, cast or dropped. Each extract is one load and one slice
of the staged table, so re-running a load replaces exactly that extract's
rows and never appends.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from martlake.plans.context import lit_date, stamp_ingested_at
from martlake.session import configure, new_run_root
from martlake.sources.files import EXTENSIONS, delivered_dates, format_of, raw_path, read_raw
from martlake.sources.store import TableStore
from martlake.specs import CUSTOMERS, INGEST_ORDER, ORDER_ITEMS, ORDERS, PRODUCTS, STORES, TableSpec


class IngestError(RuntimeError):
    """A table failed to stage; ``report`` holds the counts staged before it."""

    def __init__(self, message: str, report: list[tuple]):
        super().__init__(message)
        self.report = report


def extract_dates(spark: SparkSession, source_dir: str, specs=INGEST_ORDER, fmt: str = "parquet") -> list:
    """Every extract date delivered for any of ``specs``, oldest first."""
    known, dates = set(), None
    for spec in specs:
        listed = delivered_dates(spark, raw_path(source_dir, spec, format_of(spec, fmt)))
        known.update(listed)
        if not listed:
            d = read_raw(spark, source_dir, spec, fmt).select("extract_date")
            dates = d if dates is None else dates.unionByName(d)
    if dates is not None:
        known.update(r[0] for r in dates.distinct().collect())
    return sorted(known)


def ingest(spark: SparkSession, spec: TableSpec, source_dir: str, store: TableStore, extract_date,
           fmt: str = "parquet") -> int:
    """Stage one extract of one table and return the number of rows staged.

    The extract is read with the declared schema and filtered on
    ``extract_date`` at the scan; the count is observed during the write, so
    the data is read once.
    """
    raw = read_raw(spark, source_dir, spec, fmt).filter(F.col("extract_date") == lit_date(extract_date))
    obs = Observation(f"{spec.name}_{extract_date}")
    staged = stamp_ingested_at(raw).observe(obs, F.count(F.lit(1)).alias("rows"))
    store.write(spec.staged_table, staged, str(extract_date))
    return int(obs.get["rows"])


def ingest_load(spark: SparkSession, source_dir: str, store: TableStore, extract_date,
                specs=INGEST_ORDER, fmt: str = "parquet") -> list[tuple]:
    """Stage the tables of one extract in the fixed order; the first failure stops the rest."""
    report = []
    for spec in specs:
        try:
            report.append((extract_date, spec.name, ingest(spark, spec, source_dir, store, extract_date, fmt)))
        except Exception as exc:
            raise IngestError(f"staging {spec.name} for {extract_date} failed: {exc}", report) from exc
    return report


def declare_tables(spark: SparkSession, source_dir: str, store: TableStore, specs=INGEST_ORDER, fmt: str = "parquet") -> None:
    """Stage tables that no extract has brought yet without rows, so that readers find their columns."""
    for spec in specs:
        if not store.slices(spec.staged_table):
            store.write(spec.staged_table, stamp_ingested_at(read_raw(spark, source_dir, spec, fmt).limit(0)))


def ingest_all_into(spark: SparkSession, source_dir: str, store: TableStore, fmt: str = "parquet") -> DataFrame:
    """Stage every extract of the five tables; one row per (extract_date, table_name)."""
    report = []
    for d in extract_dates(spark, source_dir, INGEST_ORDER, fmt):
        report.extend(ingest_load(spark, source_dir, store, d, INGEST_ORDER, fmt))
    declare_tables(spark, source_dir, store, INGEST_ORDER, fmt)
    return spark.createDataFrame(report, "extract_date date, table_name string, row_count bigint")


def ingest_all(spark: SparkSession, source_dir: str) -> DataFrame:
    """Stage the five tables for every extract in a fixed order and report the staged row counts."""
    configure(spark)
    return ingest_all_into(spark, source_dir, TableStore(spark, new_run_root(spark)))


def staged_table(spark: SparkSession, source_dir: str, spec: TableSpec, store: TableStore | None = None,
                 fmt: str = "parquet") -> DataFrame:
    """Stage every extract of one table and read the staged table back."""
    configure(spark)
    store = store or TableStore(spark, new_run_root(spark))
    for d in extract_dates(spark, source_dir, [spec], fmt):
        ingest(spark, spec, source_dir, store, d, fmt)
    declare_tables(spark, source_dir, store, [spec], fmt)
    return store.read(spec.staged_table)


def _ingest_job(spec: TableSpec):
    def job(spark: SparkSession, source_dir: str) -> DataFrame:
        return staged_table(spark, source_dir, spec)

    job.__name__ = f"ingest_{spec.name}"
    job.__doc__ = f"Stage every {spec.name} extract as delivered, stamped with its load time."
    return job


ingest_customers = _ingest_job(CUSTOMERS)
ingest_products = _ingest_job(PRODUCTS)
ingest_stores = _ingest_job(STORES)
ingest_orders = _ingest_job(ORDERS)
ingest_order_items = _ingest_job(ORDER_ITEMS)


def _text_landing_job(spec: TableSpec, fmt: str):
    def job(spark: SparkSession, source_dir: str) -> DataFrame:
        """Land the raw extracts in the source system's text format, then stage them from it."""
        configure(spark)
        root = new_run_root(spark, "landing")
        raw = read_raw(spark, source_dir, spec)
        writer = raw.write.mode("errorifexists")
        path = f"{root}/{spec.raw_table}.{EXTENSIONS[fmt]}"
        (writer.option("header", True).csv(path) if fmt == "csv" else writer.json(path))
        return staged_table(spark, root, spec, fmt=fmt)

    job.__name__ = f"ingest_{spec.name}_{fmt}"
    return job


# Customers arrive as JSON Lines and order lines as CSV with a header in the source systems.
ingest_customers_json = _text_landing_job(CUSTOMERS, "json")
ingest_order_items_csv = _text_landing_job(ORDER_ITEMS, "csv")
