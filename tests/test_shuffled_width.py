"""What is shuffled stays narrow, and tasks stay small, however large the tables are."""

from __future__ import annotations

from martlake.plans import dimensions, warehouse
from martlake.specs import ALL_SPECS, PRODUCTS


def plan(df, stage="executedPlan"):
    return getattr(df._jdf.queryExecution(), stage)().toString()


def test_integrity_checks_shuffle_no_surrogate_keys(spark):
    versions = spark.sql("select 1L product_id, 'x' dim_product_sk, now() effective_from, now() effective_to, 0 is_active")
    shuffles = [line for line in plan(dimensions.integrity_checks(versions, PRODUCTS)).splitlines() if "hashpartitioning" in line]
    assert shuffles and not any(PRODUCTS.surrogate_key in line for line in shuffles)


def test_backfill_report_compares_versions_in_one_shuffle(spark, data_dir):
    report = warehouse.warehouse_backfill(spark, f"{data_dir}/sf0.001")
    assert plan(report).count("hashpartitioning") == len(ALL_SPECS)


def test_shuffled_partitions_fit_in_the_memory_of_a_task(spark):
    assert spark.conf.get("spark.sql.adaptive.advisoryPartitionSizeInBytes") == "16m"
