"""Scans and staging: declared schemas, text-format round trips, replaced slices."""

from __future__ import annotations

from pyspark.sql import functions as F

from compare import same_rows, spark_rows
from martlake.plans.context import Warehouse
from martlake.plans.ingest import ingest, staged_table
from martlake.sources.files import read_raw, scan, with_extra_columns
from martlake.sources.store import TableStore
from martlake.specs import ORDER_ITEMS, PRODUCTS, STORES


def test_text_formats_round_trip_with_declared_schema(spark, data_dir, scratch):
    source = f"{data_dir}/odd"
    for spec, fmt, ext in ((STORES, "json", "json"), (ORDER_ITEMS, "csv", "txt")):
        raw = Warehouse(spark, source).raw(spec)
        path = f"{scratch}/{spec.raw_table}.{ext}"
        writer = raw.write.mode("errorifexists")
        (writer.option("header", True).csv(path) if fmt == "csv" else writer.json(path))
        back = read_raw(spark, scratch, spec, fmt)
        assert back.schema == spec.schema
        assert same_rows(spark_rows(back), spark_rows(raw)) is None


def test_extra_source_columns_are_carried(spark, scratch):
    df = spark.createDataFrame([(1, "x", 2.5, "toys", None, "new")],
                               "product_id bigint, product_name string, unit_price double, category string, "
                               "extract_date date, supplier string")
    schema = with_extra_columns(PRODUCTS.schema, df.schema)
    assert schema.fieldNames() == [*PRODUCTS.columns, "supplier"]
    df.write.parquet(f"{scratch}/raw_products.parquet")
    assert "supplier" in read_raw(spark, scratch, PRODUCTS).columns
    assert scan(spark, f"{scratch}/raw_products.parquet", "parquet", schema).count() == 1


def test_restaging_an_extract_replaces_it(spark, data_dir, scratch):
    source = f"{data_dir}/odd"
    store = TableStore(spark, scratch)
    first = staged_table(spark, source, STORES, store).count()
    dates = store.slices(STORES.staged_table)
    ingest(spark, STORES, source, store, dates[0])
    assert store.read(STORES.staged_table).count() == first


def test_overwriting_a_table_keeps_only_the_second_write(spark, scratch):
    from martlake.sources.files import scan_table, sink_parquet_overwrite, sink_table_overwrite

    path = f"{scratch}/fact"
    sink_table_overwrite(spark.range(5), path)
    sink_table_overwrite(spark.range(3), path)
    assert sorted(r.id for r in scan_table(spark, path).collect()) == [0, 1, 2]
    staged = f"{scratch}/staged"
    sink_parquet_overwrite(spark.range(4).withColumn("part", F.col("id") % 2), staged, ["part"])
    sink_parquet_overwrite(spark.range(2).withColumn("part", F.lit(0)), staged, ["part"])
    assert spark.read.parquet(staged).count() == 2
