"""Corrections to a stored warehouse, copies without personal data, changed source columns, tables without rows.

Small deliveries are made up for these tests.
"""

from __future__ import annotations

import hashlib
import hmac
from datetime import date

import pytest
from pyspark.sql import functions as F

from martlake.plans import dimensions, ingest, quality, warehouse
from martlake.plans.dimensions import active_dimension, active_table
from martlake.sources.store import TableStore
from martlake.specs import ALL_SPECS, ORDER_ITEMS, PRODUCTS

LATER = date(2024, 6, 1)


def equal(a, b):
    return a.exceptAll(b).isEmpty() and b.exceptAll(a).isEmpty()


def test_a_correction_rewrites_only_what_it_touches(spark, data_dir, scratch, monkeypatch):
    monkeypatch.setattr(warehouse, "FACT_BUCKET_ROWS", 500)
    monkeypatch.setattr(dimensions, "BUCKET_ROWS", 200)
    warehouse.refresh(spark, f"{data_dir}/sf0.001", scratch)
    store = TableStore(spark, scratch)
    lines = active_dimension(store, ORDER_ITEMS.dim_table).select(*ORDER_ITEMS.columns)
    sold = store.read("fact_customer_sales").filter("product_id is not null and quantity > 0").orderBy("order_id", "order_item_id").first()
    wrong = lines.filter((F.col("order_id") == sold.order_id) & (F.col("line_item_id") == sold.order_item_id)).limit(1).checkpoint()
    unknown = lines.join(active_dimension(store, "dim_products"), "product_id", "left_anti").filter("quantity > 0").select(*wrong.columns).limit(1)
    fixed = wrong.unionByName(unknown).withColumn("quantity", F.lit(0)).checkpoint()
    assert fixed.count() == 2
    tables = [*warehouse.FACT_TABLES, active_table(ORDER_ITEMS.dim_table)]
    before = {name: store.published(name) for name in tables}
    changed = warehouse.correct_order_lines(spark, scratch, fixed, LATER).collect()
    assert {r.product_id for r in changed} <= {r.product_id for r in fixed.collect()} and changed
    assert all(r.quantity_after < r.quantity_before for r in changed)
    after = {name: store.published(name) for name in tables}
    for name in tables:
        rewritten = [key for key in before[name] if before[name][key] != after[name][key]]
        assert set(before[name]) == set(after[name]) and 0 < len(rewritten) <= 3 < len(before[name])
    stored = {name: store.read(name) for name in warehouse.FACT_TABLES}
    assert warehouse.correct_order_lines(spark, scratch, fixed, LATER).isEmpty()
    assert {name: store.published(name) for name in tables} == after
    warehouse.facts_from_store(spark, scratch)
    assert all(equal(stored[name], store.read(name)) for name in warehouse.FACT_TABLES)


def test_columns_match_in_any_case_order_and_type(spark, scratch):
    store = TableStore(spark, scratch)
    first = spark.sql("select 1L product_id, 'Cup ' product_name, 2.50 unit_price, 'Kitchen' category, date'2024-01-01' extract_date, now() ingested_at")
    again = first.selectExpr("'Home' DEPARTMENT", "'2.50' Unit_Price", "ingested_at", "product_name", "date'2024-02-01' EXTRACT_DATE", "product_id")
    dimensions.load_dimension(store, PRODUCTS, first, date(2024, 1, 1))
    kept = dimensions.load_dimension(store, PRODUCTS, again, date(2024, 2, 1)).collect()
    assert [(r.category, r.department, r.is_active) for r in kept] == [("Kitchen", None, 1)]
    dearer = again.withColumns({"Unit_Price": F.lit("3.1"), "EXTRACT_DATE": F.lit(date(2024, 3, 1))})
    found = dimensions.load_dimension(store, PRODUCTS, dearer, date(2024, 3, 1)).orderBy("effective_from").collect()
    assert [(str(r.unit_price), r.category, r.department) for r in found] == [("2.50", "Kitchen", None), ("3.10", None, "Home")]


@pytest.fixture(scope="module")
def nothing(spark, data_dir):
    from martlake.session import new_run_root

    folder = new_run_root(spark, "test")
    for spec in ALL_SPECS:
        spark.createDataFrame([], spec.schema).coalesce(1).write.parquet(f"{folder}/{spec.raw_table}.parquet")
    return folder


@pytest.mark.parametrize("job", [
    dimensions.dim_customers, dimensions.products_latest_upsert, ingest.ingest_orders, quality.dq_report, quality.dq_history,
    quality.order_items_quarantine,
    warehouse.incremental_daily_sales,
])
def test_tables_without_rows_give_results_without_rows(spark, nothing, data_dir, job):
    found = job(spark, nothing)
    assert found.isEmpty() and found.columns == job(spark, f"{data_dir}/sf0.001").columns


def test_a_refresh_of_tables_without_rows_reports_empty_tables(spark, nothing):
    assert {r.row_count for r in warehouse.warehouse_refresh(spark, nothing).collect()} == {0}


def test_quarantined_lines_reach_no_dimension(spark, data_dir, monkeypatch, scratch):
    monkeypatch.setattr(quality, "new_run_root", lambda spark: scratch)
    assert not quality.order_items_quarantine(spark, f"{data_dir}/odd").isEmpty()
    loaded = dimensions.read_dimension(TableStore(spark, scratch), ORDER_ITEMS.dim_table)
    assert not loaded.isEmpty() and loaded.filter(quality.quarantine_reason().isNotNull()).isEmpty()
