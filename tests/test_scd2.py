"""Type 2 merge on hand-sized histories, and the merge against the one-pass rebuild."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from compare import same_rows, spark_rows
from martlake.functions.columns import load_time
from martlake.operators.scd2 import initial_load, merge_load, rebuild_history
from martlake.plans.context import Warehouse, lit_date, stamp_ingested_at
from martlake.plans.dimensions import LoadOrderError, load_dimension, replay_dimension
from martlake.sources.store import TableStore
from martlake.specs import ALL_SPECS, CUSTOMERS

T1, T2, T3 = dt.date(2024, 1, 1), dt.date(2024, 2, 1), dt.date(2024, 3, 1)

# Made-up customers: 1 unchanged, 2 changes e-mail, 3 fills a NULL e-mail,
# 4 is absent from batch 2, 5 is new in batch 2, and a NULL id in both.
BATCH1 = [(1, "A", "a@x", T1), (2, "B", "b@x", T1), (3, "C", None, T1), (4, "D", "d@x", T1), (None, None, None, T1)]
BATCH2 = [(1, "A", "a@x", T2), (2, "B", "b2@x", T2), (3, "C", "c@x", T2), (5, "E", "e@x", T2), (None, None, None, T2)]


def customers(spark, rows):
    df = spark.createDataFrame(
        rows, "customer_id bigint, full_name string, email_address string, extract_date date"
    ).withColumn("address", F.lit(None).cast(CUSTOMERS.schema["address"].dataType))
    return stamp_ingested_at(df.select(*CUSTOMERS.columns))


def versions(dim):
    return sorted(
        ((r.customer_id, r.email_address, r.effective_from.date(), r.effective_to.date() if r.effective_to else None,
          r.is_active) for r in dim.collect()),
        key=str,
    )


def replay(spark, scratch, batches, **kw):
    store = TableStore(spark, scratch)
    staged = customers(spark, [r for b in batches for r in b])
    return replay_dimension(spark, staged, CUSTOMERS, store, **kw)


def test_complete_history(spark, scratch):
    dim = replay(spark, scratch, [BATCH1, BATCH2])
    assert versions(dim) == sorted([
        (1, "a@x", T1, None, 1),
        (2, "b@x", T1, T2, 0), (2, "b2@x", T2, None, 1),
        (3, None, T1, T2, 0), (3, "c@x", T2, None, 1),
        (4, "d@x", T1, None, 1),
        (5, "e@x", T2, None, 1),
        (None, None, T1, None, 1),
    ], key=str)


def test_as_written_history_closes_without_reopening(spark, scratch):
    b3 = [(r[0], r[1], r[2], T3) for r in BATCH2]
    dim = replay(spark, scratch, [BATCH1, BATCH2, b3], reopen=False, null_safe=False)
    assert versions(dim) == sorted([
        (1, "a@x", T1, None, 1),
        (2, "b@x", T1, T2, 0), (2, "b2@x", T3, None, 1),
        (3, None, T1, None, 1),
        (4, "d@x", T1, None, 1),
        (5, "e@x", T2, None, 1),
        (None, None, T1, None, 1),
    ], key=str)


def test_reloading_a_batch_changes_nothing(spark):
    b1 = customers(spark, BATCH1)
    first = initial_load(b1, CUSTOMERS, load_time(lit_date(T1)))
    again = merge_load(first, customers(spark, [(*r[:3], T2) for r in BATCH1]), CUSTOMERS, load_time(lit_date(T2)))
    assert versions(first) == versions(again)


def test_load_not_later_than_newest_is_refused(spark, scratch):
    store = TableStore(spark, scratch)
    load_dimension(store, CUSTOMERS, customers(spark, BATCH2), T2)
    with pytest.raises(LoadOrderError):
        load_dimension(store, CUSTOMERS, customers(spark, BATCH1), T1)


@pytest.mark.parametrize("spec", ALL_SPECS, ids=lambda s: s.name)
def test_merge_replay_equals_rebuild(spark, data_dir, scratch, spec):
    staged = Warehouse(spark, f"{data_dir}/odd").staged(spec)
    replayed = replay_dimension(spark, staged, spec, TableStore(spark, scratch))
    rebuilt = rebuild_history(staged, spec)
    assert same_rows(spark_rows(replayed), spark_rows(rebuilt.select(*replayed.columns))) is None


def test_rebuild_does_not_depend_on_partitioning(spark, data_dir):
    staged = Warehouse(spark, f"{data_dir}/odd").staged(CUSTOMERS)
    a = rebuild_history(staged, CUSTOMERS)
    b = rebuild_history(staged.repartition(7, "full_name"), CUSTOMERS)
    assert same_rows(spark_rows(a), spark_rows(b)) is None
