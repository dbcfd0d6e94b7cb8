"""Deliveries as they really come: absent tables, new columns, corrections, odd places.

The rows are small and made up; expected values are worked out by hand.
"""

from __future__ import annotations

from datetime import date, datetime
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from martlake.functions.columns import url_malformed
from martlake.operators.dedup import first_per_key
from martlake.operators.scd2 import rebuild_history
from martlake.operators.spatial import nearest_neighbours
from martlake.plans import dimensions, quality, warehouse
from martlake.plans.context import Warehouse, stamp_ingested_at
from martlake.plans.facts import sales_lines_of
from martlake.sources.store import TableStore
from martlake.specs import ALL_SPECS, PRODUCTS

D1, D2 = date(2024, 1, 1), date(2024, 2, 1)


def landed(spark, folder, data_dir, keep):
    """The smallest raw tables, each cut by the SQL condition that ``keep`` has for it."""
    for spec in ALL_SPECS:
        raw = spark.read.parquet(f"{data_dir}/sf0.001/{spec.raw_table}.parquet")
        raw.filter(keep.get(spec.name, "true")).write.parquet(f"{folder}/{spec.raw_table}.parquet")
    return folder


def test_refresh_with_a_table_absent_from_the_first_extract(spark, data_dir, scratch):
    source = landed(spark, f"{scratch}/raw", data_dir, {"products": "extract_date > '2024-01-01'"})
    sizes = {r.table_name: r.row_count for r in warehouse.refresh(spark, source, f"{scratch}/wh", tolerance=1.0).collect()}
    assert sizes["dim_products"] == rebuild_history(Warehouse(spark, source).staged(PRODUCTS), PRODUCTS).count() > 0
    audit = dimensions.dq_dimension_audit(spark, source).filter("table_name = 'products'").collect()
    assert sorted((str(r.extract_date), r.total_rows) for r in audit)[0] == ("2024-01-01", 0) and len(audit) == 3
    checks = quality.dq_format_checks(spark, source).groupBy("extract_date").count().collect()
    assert [r["count"] for r in checks] == [7, 7, 7]
    summary = dimensions.dim_change_summary(spark, source).filter("table_name = 'products' and extract_date = '2024-01-01'")
    assert {r.key_count for r in summary.collect()} == {0}


def test_a_gate_that_fails_at_once_leaves_empty_dimensions_and_facts(spark, data_dir, scratch):
    sizes = warehouse.refresh(spark, f"{data_dir}/sf0.001", f"{scratch}/wh", tolerance=-1.0).collect()
    staged = {s.staged_table for s in ALL_SPECS}
    assert {r.row_count for r in sizes if r.table_name not in staged} == {0}


def test_a_new_source_column_joins_the_dimension(spark, scratch):
    store = TableStore(spark, scratch)
    rows = [(1, "a", 2.0, "c", D1), (2, "b", 3.0, "c", D1)]
    first = stamp_ingested_at(spark.createDataFrame(rows, PRODUCTS.schema.simpleString()[7:-1].replace("decimal(12,2)", "double")))
    dimensions.load_dimension(store, PRODUCTS, first, D1)
    later = first.filter("product_id = 1").withColumns({"product_name": F.lit("z"), "colour": F.lit("red"), "extract_date": F.lit(D2)})
    found = dimensions.load_dimension(store, PRODUCTS, later, D2).collect()
    assert sorted((r.product_id, r.product_name, r.colour, r.is_active) for r in found if r.is_active) == [(1, "z", "red", 1), (2, "b", None, 1)]
    assert [(r.product_name, r.colour) for r in found if not r.is_active] == [("a", None)]


def test_dedup_carries_map_columns(spark):
    rows = spark.createDataFrame([(1, {"b": 2}), (1, {"a": 1}), (2, None)], "k int, m map<string,int>")
    assert sorted((r.k, r.m) for r in first_per_key(rows, ["k"], []).collect()) == [(1, {"a": 1}), (2, None)]


def test_every_overlapping_pair_counts(spark):
    at = lambda day: datetime(2024, 1, day)
    rows = [(1, f"s{i}", at(i), at(20), 0) for i in (1, 2, 3)]
    dim = spark.createDataFrame(rows, "product_id long, dim_product_sk string, effective_from timestamp, effective_to timestamp, is_active int")
    found = {r.check_name: r.violations for r in dimensions.integrity_checks(dim, PRODUCTS).collect()}
    assert found["overlapping_validity"] == 3


def test_an_extract_applied_again_restores_nothing(spark):
    schema = "product_id long, product_name string, unit_price double, category string, extract_date date"
    old, new = (spark.createDataFrame([(1, name, 1.0, "c", day)], schema) for name, day in (("old", D1), ("new", D2)))
    catalogue = dimensions.upsert_products(dimensions.upsert_products(None, old), new)
    assert dimensions.upsert_products(catalogue, old).collect() == catalogue.collect()


def test_nearest_point_across_the_date_line(spark):
    points = spark.createDataFrame([(1, 0.0, 179.0), (2, 0.0, -170.5), (3, 0.0, 166.0)], "id long, lat double, lon double")
    found = {r.id: r.neighbour_id for r in nearest_neighbours(points, "id", "lat", "lon").collect()}
    assert found == {1: 2, 2: 1, 3: 1}


def test_a_url_ending_in_a_line_end_is_malformed(spark):
    urls = spark.createDataFrame([("http://a.org\n",), ("http://a.org",)], "web_address string")
    assert [r[0] for r in urls.select(url_malformed()).collect()] == [True, False]


def test_one_current_version_per_order(spark, data_dir):
    source = f"{data_dir}/sf0.001"
    found = dimensions.dim_orders_current_by_order(spark, source)
    delivered = spark.read.parquet(f"{source}/raw_orders.parquet", f"{source}/raw_order_transfers.parquet")
    assert found.count() == found.select("order_id").distinct().count() == delivered.select("order_id").na.drop().distinct().count()
    assert {r.lag_days for r in quality.dq_staging_freshness(spark, source).filter("table_name = 'order_transfers'").collect()} == {29}
