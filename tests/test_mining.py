"""Mining, approximate and model-based jobs against direct computations."""

from __future__ import annotations

import numpy as np

from martlake.plans import analytics
from martlake.plans.context import Warehouse
from martlake.plans.facts import sales_lines_of
from martlake.specs import ORDERS


def baskets(spark, source):
    lines = sales_lines_of(Warehouse(spark, source), lookups=False)
    rows = lines.filter("order_id IS NOT NULL AND product_id IS NOT NULL").select("order_id", "product_id").collect()
    out: dict = {}
    for r in rows:
        out.setdefault(r.order_id, set()).add(r.product_id)
    return list(out.values())


def test_approx_distinct_customers_within_five_percent(spark, data_dir):
    source = f"{data_dir}/sf0.01"
    exact = {
        r.store_id: r.n for r in Warehouse(spark, source).current(ORDERS)
        .groupBy("store_id").agg({"customer_id": "approx_count_distinct"}).withColumnRenamed(
            "approx_count_distinct(customer_id)", "n").collect()
    }
    from pyspark.sql import functions as F

    truth = {
        r.store_id: r.n for r in Warehouse(spark, source).current(ORDERS)
        .groupBy("store_id").agg(F.count_distinct("customer_id").alias("n")).collect()
    }
    got = {r.store_id: r.approx_customers for r in analytics.approx_distinct_customers_per_store(spark, source).collect()}
    assert got.keys() == truth.keys() == exact.keys()
    for k, t in truth.items():
        assert abs(got[k] - t) <= 0.05 * t


def test_approx_quantiles_within_rank_error(spark, data_dir):
    source = f"{data_dir}/sf0.01"
    values: dict = {}
    for r in analytics.order_values(sales_lines_of(Warehouse(spark, source), lookups=False)).collect():
        values.setdefault(r.store_id, []).append(r.value)
    for r in analytics.approx_order_value_quantiles(spark, source).collect():
        vs = sorted(values[r.store_id])
        n = len(vs)
        assert r.orders == n
        for q, p in ((r.q50, 0.5), (r.q90, 0.9), (r.q99, 0.99)):
            assert q in vs
            rank = sum(1 for v in vs if v <= q)
            assert abs(rank - p * n) <= 0.01 * n + 1
