"""Delivered text files, erased values, kept quality counts and reconciled revenue on small made-up tables."""

from __future__ import annotations

from datetime import date

from pyspark.sql import functions as F

from martlake.operators.scd2 import rebuild_history
from martlake.plans import dimensions, facts, quality
from martlake.plans.context import stamp_ingested_at
from martlake.session import new_run_root
from martlake.sources.files import raw_path, read_raw
from martlake.sources.store import TableStore
from martlake.specs import CUSTOMERS, ORDER_ITEMS

FIRST, SECOND = date(2024, 1, 1), date(2024, 2, 1)


def test_text_files_lose_nothing_and_bad_lines_become_rows(spark):
    folder = new_run_root(spark, "test")
    rows = [
        (2**62, '"Zoë"\n\\N', "", None, FIRST), (1, None, " ", (None, None, None, None), FIRST),
        (1, None, " ", (None, None, None, None), FIRST), (3, "", None, ("a,b", "", None, "DE"), SECOND),
    ]
    path = raw_path(folder, CUSTOMERS, "json")
    raw = spark.createDataFrame(rows, CUSTOMERS.schema)
    raw.write.partitionBy("extract_date").option("ignoreNullFields", False).json(path)
    spark.createDataFrame([("{broken",)], "value string").write.mode("append").text(f"{path}/extract_date={SECOND}")
    lines = raw_path(folder, ORDER_ITEMS, "csv")
    spark.createDataFrame([("order_id,line_item_id,product_id,unit_price,quantity",), ("9007199254740993,1,,0.10,2",), ("?",)],
                          "value string").coalesce(1).write.text(f"{lines}/extract_date={FIRST}")
    back = read_raw(spark, folder, CUSTOMERS, "json")
    expected = raw.unionByName(spark.createDataFrame([(None, None, None, None, SECOND)], CUSTOMERS.schema))
    assert back.dtypes == raw.dtypes
    assert back.exceptAll(expected).isEmpty() and expected.exceptAll(back).isEmpty()
    items = sorted(map(str, map(tuple, read_raw(spark, folder, ORDER_ITEMS, "csv").collect())))
    assert items == [
        "(9007199254740993, 1, None, Decimal('0.10'), 2, datetime.date(2024, 1, 1))",
        "(None, None, None, None, None, datetime.date(2024, 1, 1))",
    ]


def test_erased_values_are_gone_from_every_version_and_nothing_else(spark):
    store = TableStore(spark, new_run_root(spark, "test"))
    where = ("s", "c", "p", "DE")
    rows = [(1, "Ann", "a@x.org", where, FIRST), (2, "Ann", "a@x.org", where, FIRST), (None, "Ann", "a@x.org", where, FIRST),
            (1, "Anne", None, where, SECOND), (2, "Ann", "a@x.org", where, SECOND)]
    staged = stamp_ingested_at(spark.createDataFrame(rows, CUSTOMERS.schema))
    for d in (FIRST, SECOND):
        store.write(CUSTOMERS.staged_table, staged.filter(F.col("extract_date") == d), str(d))
        dimensions.load_dimension(store, CUSTOMERS, staged.filter(F.col("extract_date") == d), d)
    tables = (CUSTOMERS.staged_table, CUSTOMERS.dim_table, dimensions.active_table(CUSTOMERS.dim_table))
    before = {t: store.read(t) for t in tables}
    personal = ["full_name", "email_address", "address"]
    ids = spark.createDataFrame([(1,), (1,), (None,), (99,)], "customer_id long")
    dimensions.erase_values(store, CUSTOMERS, ids, personal)
    published = {t: store.published(t) for t in tables}
    for table, old in before.items():
        expected = old.withColumns({c: F.when(~F.col("customer_id").eqNullSafe(1), F.col(c)) for c in personal})
        found = store.read(table)
        assert found.exceptAll(expected).isEmpty() and expected.exceptAll(found).isEmpty()
    dimensions.erase_values(store, CUSTOMERS, ids, personal)
    assert {t: store.published(t) for t in tables} == published


def test_quality_counts_are_replaced_and_read_without_their_extracts(spark, data_dir):
    store = TableStore(spark, new_run_root(spark, "test"))
    quality.record_quality(spark, f"{data_dir}/odd", store, FIRST)
    once = sorted(map(tuple, quality.quality_history(store).collect()), key=str)
    quality.record_quality(spark, f"{data_dir}/odd", store, FIRST)
    assert sorted(map(tuple, quality.quality_history(store).collect()), key=str) == once and len(once) == 15


def test_every_raw_line_has_one_fate(spark, data_dir):
    steps = facts.revenue_reconciliation(spark, f"{data_dir}/odd").collect()
    assert [s.step_no for s in steps] == [1, 2, 3, 4, 5, 6]
    assert (sum(s.lines for s in steps[:5]), sum(s.amount for s in steps[:5])) == (steps[5].lines, steps[5].amount)
    total = facts.fact_sales(spark, f"{data_dir}/odd").agg(F.sum("total_sales_amount")).first()[0]
    assert steps[5].amount == total


def test_surrogate_keys_are_not_stored_and_come_back_with_every_version(spark):
    store = TableStore(spark, new_run_root(spark, "test"))
    rows = [(1, 1, None, "2.00", 1, FIRST), (None, 1, 7, "2.00", 1, FIRST), (1, 1, None, "2.50", 1, SECOND), (2, 1, 7, "1.00", 3, SECOND)]
    raw = spark.createDataFrame(rows, "order_id long, line_item_id int, product_id long, price string, quantity int, extract_date date")
    staged = stamp_ingested_at(raw.withColumn("unit_price", F.col("price").cast("decimal(12,2)")).select(*ORDER_ITEMS.columns))
    found = dimensions.replay_dimension(spark, staged, ORDER_ITEMS, store)
    for table in (ORDER_ITEMS.dim_table, dimensions.active_table(ORDER_ITEMS.dim_table)):
        assert ORDER_ITEMS.surrogate_key not in store.read(table).columns
    expected = rebuild_history(staged, ORDER_ITEMS)
    assert found.columns == expected.columns and found.count() == 4
    assert found.exceptAll(expected).isEmpty() and expected.exceptAll(found).isEmpty()
