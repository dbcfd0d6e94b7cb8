"""Scans of raw extracts and plain file sinks.

Raw systems deliver JSON Lines, comma-separated text with a header, or
Parquet. Every scan takes a declared schema so that no pass over the data is
spent on inference and types never drift between extracts.
"""

from __future__ import annotations

from collections.abc import Mapping
from datetime import date

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from martlake.specs import TableSpec

EXTENSIONS = {"parquet": "parquet", "json": "json", "csv": "txt"}

# How the source systems deliver each table.
DELIVERED_FORMATS = {"customers": "json", "products": "json", "stores": "json", "orders": "parquet", "order_items": "csv"}


def scan_json(spark: SparkSession, path: str, schema: StructType | None = None) -> DataFrame:
    """JSON Lines; the schema is inferred when none is given."""
    reader = spark.read.schema(schema) if schema is not None else spark.read
    return reader.json(path)


def scan_csv(spark: SparkSession, path: str, schema: StructType | None = None) -> DataFrame:
    """Comma-separated text with a header row."""
    if schema is not None:
        return spark.read.schema(schema).option("header", True).csv(path)
    return spark.read.option("header", True).option("inferSchema", True).csv(path)


def scan_parquet(spark: SparkSession, path: str, schema: StructType | None = None) -> DataFrame:
    reader = spark.read.schema(schema) if schema is not None else spark.read
    return reader.parquet(path)


def scan(spark: SparkSession, path: str, fmt: str, schema: StructType | None = None) -> DataFrame:
    return {"json": scan_json, "csv": scan_csv, "parquet": scan_parquet}[fmt](spark, path, schema)


def raw_path(source_dir: str, spec: TableSpec, fmt: str = "parquet") -> str:
    return f"{source_dir.rstrip('/')}/{spec.raw_table}.{EXTENSIONS[fmt]}"


def with_extra_columns(declared: StructType, found: StructType) -> StructType:
    """The declared schema followed by any further columns the source carries."""
    known = {f.name.lower() for f in declared.fields}
    extra = [f for f in found.fields if f.name.lower() not in known]
    return StructType(list(declared.fields) + extra)


def format_of(spec: TableSpec, fmt: str | Mapping[str, str]) -> str:
    """The format of one table, given one for all or one by table name."""
    return fmt if isinstance(fmt, str) else fmt[spec.name]


def read_raw(spark: SparkSession, source_dir: str, spec: TableSpec, fmt: str | Mapping[str, str] = "parquet") -> DataFrame:
    """All extracts of one raw table, read with its declared schema.

    Parquet files describe themselves, so columns the source added beyond the
    declared ones are carried through; for text formats the declared schema
    is the whole schema. Extracts may lie in folders of their own, named
    ``extract_date=<date>``; then a line of text that can't be parsed still has its
    extract_date, with NULL in every other column.
    """
    fmt = format_of(spec, fmt)
    path = raw_path(source_dir, spec, fmt)
    schema = spec.schema
    if fmt == "parquet":
        try:
            schema = with_extra_columns(schema, spark.read.parquet(path).schema)
        except AnalysisException as error:  # a folder without files holds a table without rows
            if error.getCondition() != "UNABLE_TO_INFER_SCHEMA":
                raise
    return scan(spark, path, fmt, schema)


def delivered_dates(spark: SparkSession, path: str) -> list[date]:
    """Dates of the extracts that lie in folders of their own below ``path``, read off the folders' names."""
    folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{path}/extract_date=*")
    found = folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).globStatus(folder) or []
    return [date.fromisoformat(status.getPath().getName().partition("=")[2]) for status in found]


def sink_parquet_overwrite(df: DataFrame, path: str, partition_by: list[str] | None = None) -> None:
    """Replace a Parquet folder. Never point it at a folder the plan reads."""
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def scan_table(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """Read a dimension or fact table in any format the cluster has (Parquet here, Delta where installed)."""
    return spark.read.format(fmt).load(path)


def sink_table_overwrite(df: DataFrame, path: str, fmt: str = "parquet") -> None:
    """Replace a table in any file format the cluster has (Parquet here, Delta where installed)."""
    df.write.format(fmt).mode("overwrite").save(path)


def legacy_session(spark: SparkSession) -> SparkSession:
    """A session whose Parquet files have the legacy layout with millisecond timestamps.

    Older readers (Hive, Impala, early Spark) need the legacy decimal and list encoding
    and cannot read microsecond timestamps. Both settings hold for a whole session, so
    exports get one of their own and no write that runs beside them changes. Tables to
    export must be read through this session.
    """
    session = spark.newSession()
    session.conf.set("spark.sql.parquet.writeLegacyFormat", "true")
    session.conf.set("spark.sql.parquet.outputTimestampType", "TIMESTAMP_MILLIS")
    return session
