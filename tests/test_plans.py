"""Plans read only what they need: partition pruning, pushdown and top-k."""

import os

from tessera.plans import relational


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_top_k_plans_without_full_sort(spark, small_dir):
    assert "TakeOrderedAndProject" in _plan(relational.top_k(spark, small_dir))


def test_filters_reach_the_scan(spark, small_dir):
    plan = _plan(relational.filter_equals(spark, small_dir))
    assert "PushedFilters: [IsNotNull(country), EqualTo(country,Belmora)]" in plan


def _physical(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_lines_are_folded_before_any_shuffle(spark, small_dir):
    from tessera.plans import reports

    for job in (reports.line_revenue_by_month, reports.account_order_summary, relational.group_sum_multi_key):
        plan = _physical(job(spark, small_dir))
        assert "partial_sum" in plan or "partial_count" in plan
        assert "order_lines.parquet" in plan


def test_scans_read_only_needed_columns(spark, small_dir):
    plan = _physical(relational.group_count_star(spark, small_dir))
    assert "ReadSchema: struct<product_id:bigint>" in plan


def _files_read(df) -> int:
    """Files the Parquet scans of an executed query opened, from the scan metrics."""
    df.collect()
    plan = df._jdf.queryExecution().executedPlan()
    if plan.getClass().getSimpleName() == "AdaptiveSparkPlanExec":
        plan = plan.executedPlan()
    leaves = plan.collectLeaves()
    total = 0
    for i in range(leaves.size()):
        node = leaves.apply(i)
        metric = node.metrics().get("numFiles")
        if metric.isDefined():
            total += metric.get().value()
    return total
