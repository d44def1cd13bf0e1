"""Physical plan checks: work stays in the JVM, filters reach the scan and
each fact table is read as few times as the query needs."""

import pytest

from tillsight.plans import batch


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def _final_or_initial(plan: str) -> str:
    # An adaptive plan prints its initial plan; take that text once.
    return plan.split("+- == Initial Plan ==")[-1]


LAZY_QUERIES = [
    "clean_sales", "cleaning_audit", "drop_duplicate_rows", "invoice_conflicts", "quarantined_rows",
    "payment_summary", "city_category_ratings", "category_profit", "branch_shift_counts",
    "top_rated_category", "busiest_weekday", "preferred_payment", "yoy_revenue_decline",
    "monthly_revenue", "weekday_revenue", "correlation_matrix", "branch_kpis", "forecast_features",
    "price_scenarios", "dashboard_overview", "null_counts", "column_info",
]


@pytest.mark.parametrize("name", LAZY_QUERIES)
def test_no_python_evaluation(spark, sf001, name):
    plan = _plan(getattr(batch, name)(spark, sf001))
    assert "EvalPython" not in plan and "PythonUDF" not in plan and "MapInPandas" not in plan


def test_decline_reads_the_table_once_with_a_pushed_date_range(spark, sf001):
    plan = _final_or_initial(_plan(batch.yoy_revenue_decline(spark, sf001)))
    assert plan.count("FileScan parquet") == 1
    assert "GreaterThanOrEqual(date,2022-01-01)" in plan and "LessThanOrEqual(date,2023-12-31)" in plan
    assert "ReadSchema: struct<branch:string,date:date,total:double>" in plan
    assert "TakeOrderedAndProject" in plan


def test_parsing_runs_after_the_deduplicating_shuffle(spark, sf001):
    plan = _final_or_initial(_plan(batch.clean_sales(spark, sf001)))
    exchange = plan.index("Exchange hashpartitioning")
    # Plans print top-down, so the parser text must come before (above) the exchange.
    assert plan.index("RLIKE") < exchange
    assert "RLIKE" not in plan[exchange:]


def test_reports_read_their_table_once(spark, sf001):
    # The report writes its one grouping-sets aggregate when called; the
    # answers then read that small table, never the loaded table again.
    report = _final_or_initial(_plan(batch.business_questions_report(spark, sf001)))
    assert "loaded_transactions" not in report and "business_questions" in report
    overview = _final_or_initial(_plan(batch.dashboard_overview(spark, sf001)))
    assert overview.count("FileScan parquet") == 1


def test_per_store_ranking_aggregates_before_the_window(spark, sf001):
    plan = _final_or_initial(_plan(batch.top_rated_category(spark, sf001)))
    assert plan.index("Window") < plan.index("HashAggregate")
    assert "WindowGroupLimit" in plan
