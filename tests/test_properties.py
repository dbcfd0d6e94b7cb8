"""Properties that must hold for any input: merge equals rebuild, invariants hold, totals agree."""

from __future__ import annotations

import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from compare import same_rows, spark_rows
from martlake.operators.scd2 import rebuild_history
from martlake.plans import facts
from martlake.plans.context import stamp_ingested_at
from martlake.plans.dimensions import integrity_checks, replay_dimension
from martlake.session import new_run_root
from martlake.sources.store import TableStore
from martlake.specs import CUSTOMERS

DATES = [dt.date(2024, 1, 1), dt.date(2024, 2, 1), dt.date(2024, 3, 1)]

# Small made-up customer rows: few ids (NULL included) and few values, so keys
# repeat inside an extract and values flip to and from NULL between extracts.
rows = st.lists(
    st.tuples(
        st.sampled_from([1, 2, 3, None]),
        st.sampled_from(["Ann", "Bo", None]),
        st.sampled_from(["a@x", "b@x", " A@X", None]),
        st.sampled_from(DATES),
    ),
    min_size=1,
    max_size=25,
)


@settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(batch=rows)
def test_stored_merge_equals_rebuild_and_keeps_invariants(spark, batch):
    df = spark.createDataFrame(batch, "customer_id bigint, full_name string, email_address string, extract_date date")
    df = df.withColumn("address", F.lit(None).cast(CUSTOMERS.schema["address"].dataType))
    staged = stamp_ingested_at(df.select(*CUSTOMERS.columns))
    store = TableStore(spark, new_run_root(spark, "prop"))
    replayed = replay_dimension(spark, staged, CUSTOMERS, store)
    rebuilt = rebuild_history(staged, CUSTOMERS).select(*replayed.columns)
    assert same_rows(spark_rows(replayed), spark_rows(rebuilt)) is None
    assert all(r.passed for r in integrity_checks(replayed, CUSTOMERS).collect())


def test_fact_totals_agree(spark, data_dir):
    source = f"{data_dir}/odd"
    a = facts.fact_sales(spark, source).agg(F.sum("total_sales_amount"), F.sum("total_quantity_sold")).first()
    b = facts.fact_customer_sales(spark, source).agg(F.sum("total_amount"), F.sum("quantity")).first()
    c = facts.daily_sales_by_date(spark, source).agg(F.sum("total_revenue"), F.sum("total_qty")).first()
    assert tuple(a) == tuple(b) == tuple(c)


def test_dimensions_built_from_real_extracts_pass_integrity(spark, data_dir):
    from martlake.plans.dimensions import dim_integrity_check

    assert all(r.passed for r in dim_integrity_check(spark, f"{data_dir}/odd").collect())
