"""Tables stored in several buckets are written without shuffling their rows once more."""

from __future__ import annotations

from martlake.plans import dimensions, facts, warehouse
from martlake.plans.context import Warehouse
from martlake.sources.store import TableStore
from martlake.specs import ALL_SPECS


def shuffles(monkeypatch, run) -> list[tuple[str, int]]:
    """How often each table write of ``run`` shuffles rows, by table."""
    found, put = [], TableStore.put_slices

    def counted(self, df, slices):
        # Kept rows are shown with the plan that made them and, after that, with its first draft.
        plan = df._jdf.queryExecution().executedPlan().toString().split("== Initial Plan ==")[0]
        found.append((slices[0][0], plan.count("Exchange hashpartitioning")))
        return put(self, df, slices)

    with monkeypatch.context() as patched:
        patched.setattr(TableStore, "put_slices", counted)
        run()
    return sorted(found)


def test_a_dimension_in_several_buckets_needs_no_further_shuffle(spark, data_dir, monkeypatch):
    def load():
        dimensions.dim_order_items(spark, f"{data_dir}/sf0.001")

    one = shuffles(monkeypatch, load)
    monkeypatch.setattr(dimensions, "BUCKET_ROWS", 200)
    assert shuffles(monkeypatch, load) == one


def test_facts_in_several_buckets_need_no_further_shuffle(spark, data_dir, monkeypatch, scratch):
    warehouse.refresh(spark, f"{data_dir}/sf0.001", scratch)
    dims = {s.name: dimensions.active_dimension(TableStore(spark, scratch), s.dim_table) for s in ALL_SPECS}

    def build(name):
        return shuffles(monkeypatch, lambda: warehouse.rebuild_facts(TableStore(spark, f"{scratch}/{name}"), dims))

    one = build("one")
    assert dict(one)["daily_sales_by_date"] == 1  # distinct orders included
    monkeypatch.setattr(warehouse, "FACT_BUCKET_ROWS", 500)
    assert build("several") == one


def test_summaries_share_one_shuffle_of_the_lines(spark, data_dir, monkeypatch, scratch):
    own, put = {}, TableStore.put_slices

    def planned(self, df, slices):
        plan = df._jdf.queryExecution().executedPlan().toString()
        own[slices[0][0]] = plan.split("InMemoryRelation")[0].count("Exchange")  # what follows is the plan of the kept lines
        return put(self, df, slices)

    monkeypatch.setattr(TableStore, "put_slices", planned)
    warehouse.refresh(spark, f"{data_dir}/sf0.001", scratch)
    assert {name: own[name] for name in warehouse.FACT_TABLES} == dict.fromkeys(warehouse.FACT_TABLES, 0)


def test_orders_are_counted_once_per_day_store_and_product(spark, data_dir):
    lines = facts.sales_lines_of(Warehouse(spark, f"{data_dir}/odd")).drop("customer_found")
    lines = lines.unionByName(lines)
    marked = facts.daily_sales_by_date_from(facts.with_new_orders(lines))
    counted = facts.daily_sales_by_date_from(lines)
    assert marked.exceptAll(counted).isEmpty() and counted.exceptAll(marked).isEmpty() and not marked.isEmpty()


def test_daily_sales_keep_no_table_of_orders_in_memory(spark, data_dir, monkeypatch):
    monkeypatch.setattr(facts, "_written", lambda spark, table, df: df)
    daily = facts.daily_sales_by_date(spark, f"{data_dir}/sf0.001")
    assert "count(distinct" not in daily._jdf.queryExecution().optimizedPlan().toString()
    assert daily.exceptAll(facts.daily_sales_by_date_from(facts.sales_lines_of(Warehouse(spark, f"{data_dir}/sf0.001")))).isEmpty()
