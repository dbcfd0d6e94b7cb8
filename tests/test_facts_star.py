"""Facts on a hand-sized star: unknown ids, cancelled orders, line counts and version fan-out."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal as D

import pytest

from martlake.plans import facts
from martlake.specs import CUSTOMERS, ORDER_ITEMS, ORDERS, PRODUCTS, STORES

E1, E2 = dt.date(2024, 1, 1), dt.date(2024, 2, 1)
AM9, PM5 = dt.datetime(2024, 3, 1, 9), dt.datetime(2024, 3, 1, 17)


@pytest.fixture(scope="module")
def star(spark, tmp_path_factory):
    """Made-up extracts. Order 1000 is re-sent in the second extract with another status,
    so it has an expired version; customer 9 and product 99 are unknown; order 1002 has
    no lines and line 1999 no order."""
    folder = str(tmp_path_factory.mktemp("star"))
    tables = {
        CUSTOMERS: [(1, "A", "a@x", None, E1), (2, "B", "b@x", None, E1)],
        PRODUCTS: [(10, "p10", D("2.00"), "toys", E1), (20, "p20", D("5.00"), "toys", E1)],
        STORES: [(100, "S", None, 1.0, 1.0, E1)],
        ORDERS: [
            (1000, AM9, 1, "PENDING", 100, E1),
            (1001, PM5, 9, "CANCELLED", 100, E1),
            (1002, dt.datetime(2024, 3, 2, 10), 2, "COMPLETE", 100, E1),
            (1000, AM9, 1, "COMPLETE", 100, E2),
        ],
        ORDER_ITEMS: [
            (1000, 1, 10, D("1.50"), 2, E1),
            (1000, 2, 10, D("1.50"), 1, E1),
            (1001, 1, 10, D("2.00"), 4, E1),
            (1001, 2, 99, D("3.00"), 1, E1),
            (1999, 1, 20, D("5.00"), 1, E1),
        ],
    }
    for spec, rows in tables.items():
        spark.createDataFrame(rows, spec.schema).write.parquet(f"{folder}/{spec.raw_table}.parquet")
    return folder


def test_fact_sales_counts_lines_and_keeps_unknown_ids(spark, star):
    got = sorted(tuple(r) for r in facts.fact_sales(spark, star).collect())
    assert got == [(100, 10, D("12.50"), 7, 3), (100, 99, D("3.00"), 1, 1)]


def test_customer_sales_has_null_ids_for_unknown_lookups(spark, star):
    rows = facts.fact_customer_sales(spark, star).collect()
    assert sorted(r.total_amount for r in rows) == [D("1.50"), D("3.00"), D("3.00"), D("8.00")]
    cancelled = [r for r in rows if r.order_id == 1001]
    assert all(r.customer_id is None for r in cancelled)
    assert sorted((r.order_item_id, r.product_id) for r in cancelled) == [(1, 10), (2, None)]


def test_summary_by_timestamp_and_by_day(spark, star):
    by_ts = sorted(tuple(r) for r in facts.fact_daily_sales_summary(spark, star).collect())
    assert by_ts == [
        (AM9, 100, 10, 3, D("4.50"), 2),
        (PM5, 100, 10, 4, D("8.00"), 1),
        (PM5, 100, 99, 1, D("3.00"), 1),
    ]
    by_day = sorted(tuple(r) for r in facts.daily_sales_by_date(spark, star).collect())
    day = dt.date(2024, 3, 1)
    assert by_day == [(day, 100, 10, 7, D("12.50"), 3, 2), (day, 100, 99, 1, D("3.00"), 1, 1)]


def test_every_version_multiplies_the_original_facts(spark, star):
    all_versions = sorted(tuple(r) for r in facts.fact_sales_all_versions(spark, star).collect())
    assert all_versions[0] == (100, 10, D("17.00"), 10, 5)
    summary = sorted(tuple(r) for r in facts.fact_daily_sales_summary_all_versions(spark, star).collect())
    assert summary[0] == (AM9, 100, 10, 12, D("18.00"), 8)
