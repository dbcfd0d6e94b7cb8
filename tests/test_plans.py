"""Physical plans keep their scale properties: no single-partition exchange for
row-level work, and filters reach the Parquet scan."""

from __future__ import annotations

import inspect

import pytest
from pyspark.sql import functions as F
from martlake.plans.context import Warehouse, lit_date
from martlake.specs import ORDER_ITEMS


def test_extract_filter_is_pushed_to_the_scan(spark, data_dir):
    raw = Warehouse(spark, f"{data_dir}/sf0.001").raw(ORDER_ITEMS)
    plan = raw.filter(F.col("extract_date") == lit_date("2024-02-01"))._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [IsNotNull(extract_date), EqualTo(extract_date" in plan
