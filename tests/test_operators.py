"""Operators against plain Python: dedup, global positions, running sums, buckets."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import functions as F

from martlake.operators.dedup import first_per_key
from martlake.operators.ranking import ntile_of, with_position, with_running_sum


def test_first_per_key_prefers_non_null_and_keeps_null_keys(spark):
    df = spark.createDataFrame(
        [(1, None, 5), (1, 2, 9), (1, 2, 3), (None, 7, 1), (None, 6, 2)], "k int, a int, b int"
    )
    got = {r.k: (r.a, r.b) for r in first_per_key(df, ["k"], ["a"]).collect()}
    assert got == {1: (2, 3), None: (6, 2)}


def test_positions_and_running_sums_match_a_sort(spark):
    rows = [(i % 7, Decimal(i % 5) / 4, i) for i in range(500)]
    df = spark.createDataFrame(rows, "g int, v decimal(12,2), id int").repartition(5)
    order = [F.col("v").desc(), F.col("id").asc()]
    placed = {r.id: r.position for r in with_position(df, order).collect()}
    want = sorted(rows, key=lambda r: (-r[1], r[2]))
    assert placed == {r[2]: i for i, r in enumerate(want)}
    summed = {r.id: r.running for r in with_running_sum(df, order, "v").collect()}
    total = Decimal(0)
    for r in want:
        total += r[1]
        assert summed[r[2]] == total


def test_ntile_matches_sql_ntile(spark):
    for n in (1, 4, 5, 7, 23):
        df = spark.range(n).withColumn("b", ntile_of(F.col("id"), F.lit(n), 5))
        sql = spark.range(n).selectExpr("id", "ntile(5) OVER (ORDER BY id) AS b")
        assert sorted(df.collect()) == sorted(sql.collect())
