"""Whole-warehouse runs: restart after any stop, failed gates, incremental upkeep."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from compare import same_rows, spark_rows
from martlake.plans import warehouse
from martlake.plans.dimensions import read_dimension
from martlake.plans.facts import daily_sales_by_date
from martlake.session import new_run_root
from martlake.sources.store import TableStore
from martlake.specs import ALL_SPECS


def sizes(df):
    return {r.table_name: r.row_count for r in df.collect()}


@pytest.fixture(scope="module")
def uninterrupted(spark, data_dir):
    return sizes(warehouse.refresh(spark, f"{data_dir}/sf0.001", new_run_root(spark, "test")))


@pytest.mark.parametrize("stop_after", [1, 6, 9, 13, 27, 37])
def test_resume_after_any_step_matches_uninterrupted(spark, data_dir, uninterrupted, stop_after):
    source = f"{data_dir}/sf0.001"
    root = new_run_root(spark, "test")
    with pytest.raises(warehouse.RefreshStopped):
        warehouse.refresh(spark, source, root, max_steps=stop_after)
    assert sizes(warehouse.refresh(spark, source, root)) == uninterrupted


def test_half_written_table_is_not_read(spark, data_dir, uninterrupted):
    """Files of a write that never finished sit beside the table; the rerun ignores them."""
    source = f"{data_dir}/sf0.001"
    root = new_run_root(spark, "test")
    with pytest.raises(warehouse.RefreshStopped):
        warehouse.refresh(spark, source, root, max_steps=20)
    store = TableStore(spark, root)
    key = store.slices("dim_orders")[-1]
    spark.range(5).write.parquet(f"{root}/dim_orders/9999-12-31/a-00000000000000000000-partial")
    spark.range(5).write.parquet(f"{root}/dim_orders/{key}/a-00000000000000000000-partial")
    assert sizes(warehouse.refresh(spark, source, root)) == uninterrupted


def test_rerunning_a_finished_refresh_changes_nothing(spark, data_dir, uninterrupted):
    source = f"{data_dir}/sf0.001"
    root = new_run_root(spark, "test")
    warehouse.refresh(spark, source, root)
    store = TableStore(spark, root)
    before = {s.dim_table: spark_rows(read_dimension(store, s.dim_table)) for s in ALL_SPECS}
    assert sizes(warehouse.refresh(spark, source, root)) == uninterrupted
    for s in ALL_SPECS:
        assert same_rows(spark_rows(read_dimension(store, s.dim_table)), before[s.dim_table]) is None
    loaded = warehouse.load_dimensions(spark, root)
    assert sorted(loaded) == sorted(s.dim_table for s in ALL_SPECS)
    assert loaded["dim_orders"].count() == uninterrupted["dim_orders"]


def test_failed_gate_loads_no_dimension_from_that_extract(spark, data_dir):
    """The odd tables fail the products gate in the second extract."""
    source = f"{data_dir}/odd"
    root = new_run_root(spark, "test")
    warehouse.refresh(spark, source, root)
    store = TableStore(spark, root)
    gate = store.read("dq_gate")
    failed = sorted({str(r.extract_date) for r in gate.filter(~F.col("passed")).collect()})
    assert failed
    for s in ALL_SPECS:
        assert all(k < failed[0] for k in store.slices(s.dim_table))
    with pytest.raises(warehouse.GateFailed):
        warehouse.refresh(spark, source, new_run_root(spark, "test"), raise_on_gate_failure=True)


def test_refresh_refuses_to_write_into_its_source(spark, data_dir):
    with pytest.raises(ValueError):
        warehouse.refresh(spark, f"{data_dir}/sf0.001", f"{data_dir}/sf0.001")


def test_incremental_daily_sales_equals_full_rebuild(spark, data_dir):
    source = f"{data_dir}/odd"
    assert same_rows(spark_rows(warehouse.incremental_daily_sales(spark, source)),
                     spark_rows(daily_sales_by_date(spark, source))) is None


def test_legacy_export_uses_millisecond_timestamps(spark, data_dir):
    import glob

    import pyarrow.parquet as pq

    df = warehouse.export_dimension_legacy_parquet(spark, f"{data_dir}/sf0.001")
    path = df.inputFiles()[0].removeprefix("file:")
    schema = pq.ParquetFile(path).schema_arrow
    assert str(schema.field("effective_from").type).startswith("timestamp[ms")
    assert spark.conf.get("spark.sql.parquet.outputTimestampType") != "TIMESTAMP_MILLIS"
    assert glob.glob(path)
