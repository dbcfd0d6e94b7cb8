"""Stored dimensions: late extracts, buckets that a load leaves alone, and facts published as one unit.

All deliveries are made up for these tests.
"""

from __future__ import annotations

import random
from datetime import date

import pytest
from pyspark.sql import functions as F

from martlake.plans import dimensions, warehouse
from martlake.plans.context import stamp_ingested_at
from martlake.session import new_run_root
from martlake.sources.store import TableStore
from martlake.specs import ALL_SPECS, STORES

DATES = [date(2024, month, 1) for month in range(1, 6)]


def deliveries(spark, seed):
    """Five extracts of some stores with few values, so that many are sent again unchanged or change back."""
    draw = random.Random(seed)
    rows = [
        (draw.choice([*range(30), None]), draw.choice(["A", "B", None]), None, draw.choice([0.0, 1.0]), None, d)
        for d in DATES for _ in range(25)
    ]
    return stamp_ingested_at(spark.createDataFrame(rows, STORES.schema))


def of(staged, *days):
    return staged.filter(F.col("extract_date").isin(*days))


@pytest.mark.parametrize("late", [0, 2, 4])
def test_late_extract_reads_as_if_it_came_in_time(spark, monkeypatch, late):
    monkeypatch.setattr(dimensions, "BUCKET_ROWS", 6)
    staged, store = deliveries(spark, late), TableStore(spark, new_run_root(spark, "test"))
    for d in DATES:
        if d != DATES[late]:
            dimensions.load_dimension(store, STORES, of(staged, d), d)
    for _ in range(2):  # the second time changes nothing
        dimensions.backfill_dimension(store, STORES, of(staged, DATES[late]), DATES[late], of(staged, *DATES[late + 1 :]))
        found = dimensions.read_dimension(store, STORES.dim_table)
        in_order = dimensions.rebuild_history(staged, STORES).select(found.columns)
        assert found.exceptAll(in_order).isEmpty() and in_order.exceptAll(found).isEmpty()
    then = dimensions.read_dimension(store, STORES.dim_table, str(DATES[2]))
    in_order = dimensions.rebuild_history(of(staged, *DATES[:3]), STORES).select(then.columns)
    assert then.exceptAll(in_order).isEmpty() and in_order.exceptAll(then).isEmpty()


def test_a_load_rewrites_only_the_buckets_of_its_keys(spark, monkeypatch):
    monkeypatch.setattr(dimensions, "BUCKET_ROWS", 10)
    store, kept = TableStore(spark, new_run_root(spark, "test")), dimensions.active_table(STORES.dim_table)
    rows = [(i, "A", None, 0.0, 0.0, DATES[0]) for i in range(1000)]
    dimensions.load_dimension(store, STORES, stamp_ingested_at(spark.createDataFrame(rows, STORES.schema)), DATES[0])
    before = store.published(kept)
    assert len(before) == 101
    change = spark.createDataFrame([(7, "B", None, 0.0, 0.0, DATES[1])], STORES.schema)
    found = dimensions.load_dimension(store, STORES, stamp_ingested_at(change), DATES[1])
    after = store.published(kept)
    assert sum(before[name] != after[name] for name in before) == 1 and set(before) == set(after)
    assert sorted((r.store_name, r.is_active) for r in found.filter("store_id = 7").collect()) == [("A", 0), ("B", 1)]
    assert found.count() == 1001


def test_facts_change_together_or_not_at_all(spark, data_dir, monkeypatch):
    root = new_run_root(spark, "test")
    with pytest.raises(warehouse.DimensionMissing):
        warehouse.facts_from_store(spark, root)
    warehouse.refresh(spark, f"{data_dir}/sf0.001", root)
    store = TableStore(spark, root)
    facts = {name: store.published(name) for name in warehouse.FACT_TABLES}
    refreshed = {name: store.read(name) for name in warehouse.FACT_TABLES}

    def broken(lines):
        raise OSError("a file of the dimension can't be read")

    with monkeypatch.context() as patched:
        patched.setattr(warehouse, "daily_sales_by_date_from", broken)
        with pytest.raises(OSError):
            warehouse.facts_from_store(spark, root)
    assert {name: TableStore(spark, root).published(name) for name in warehouse.FACT_TABLES} == facts
    dims = {s.dim_table: store.published(s.dim_table) for s in ALL_SPECS}
    totals = warehouse.facts_from_store(spark, root).collect()
    assert len({(r.total_quantity, r.total_amount) for r in totals}) == 1
    assert {s.dim_table: store.published(s.dim_table) for s in ALL_SPECS} == dims
    for name, fact in refreshed.items():
        again = TableStore(spark, root).read(name)
        assert again.exceptAll(fact).isEmpty() and fact.exceptAll(again).isEmpty()
