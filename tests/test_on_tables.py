"""Checks on the stored sf0.01 tables for queries that have no check SQL:
sketches against exact answers, model properties, and result laws."""

import datetime as dt
import re

import pytest
from pyspark.sql import functions as F
from tillsight.operators.features import standardize
from tillsight.plans import batch
from tillsight.sources.tables import read_pos_transactions


def test_approx_distinct_within_five_percent(spark, sf001):
    approx = batch.approx_distinct_branches(spark, sf001).first()[0]
    exact = batch.clean_sales(spark, sf001).select("branch").distinct().count()
    assert abs(approx - exact) <= 0.05 * exact


def test_approx_quartiles_within_one_percent_rank(spark, sf001):
    clean = batch.clean_sales(spark, sf001)
    ratings = {}
    for r in clean.select("payment_method", "rating").collect():
        ratings.setdefault(r[0], []).append(r[1])
    for row in batch.approx_rating_quantiles(spark, sf001).collect():
        values = sorted(ratings[row.payment_method])
        n = len(values)
        assert row.n == n
        for p, q in ((0.25, row.q1), (0.5, row.median), (0.75, row.q3)):
            target = p * (n - 1)
            ranks = [i for i, v in enumerate(values) if v == q]
            assert ranks and min(abs(i - target) for i in ranks) <= 0.01 * n + 1


def test_dashboard_and_report_agree_with_panels(spark, sf001):
    overview = batch.dashboard_overview(spark, sf001)
    kpi = {r.measure: r.value for r in overview.where("panel = 'kpi'").collect()}
    direct = batch.sales_kpis(spark, sf001).first()
    assert kpi["num_transactions"] == direct.num_transactions
    monthly = overview.where("panel = 'monthly_revenue'").agg(F.sum("value")).first()[0]
    assert abs(monthly - direct.total_sales) < 1e-6 * abs(direct.total_sales)
    report = batch.business_questions_report(spark, sf001)
    q9 = {(r.group_key, r.label): r.value for r in report.where("question = 'q9_yoy_revenue_decline'").collect()}
    figures = ["last_year_revenue", "current_year_revenue", "revenue_decrease_ratio"]
    assert q9 == {(r.branch, figure): r[figure] for r in batch.yoy_revenue_decline(spark, sf001).collect() for figure in figures}


def test_branch_features_shares_sum_to_one(spark, sf001):
    wide = batch.branch_features(spark, sf001)
    share_cols = [c for c in wide.columns if c.startswith("share_")]
    total = wide.select((sum(F.col(f"`{c}`") for c in share_cols)).alias("s")).collect()
    assert all(abs(r.s - 1) < 1e-9 for r in total)


def test_one_hot_has_one_indicator_per_row(spark, sf001):
    hot = batch.one_hot_category(spark, sf001)
    flags = [c for c in hot.columns if c.startswith("cat_")]
    assert hot.where(sum(F.col(f"`{c}`") for c in flags) != 1).count() == 0


def test_results_do_not_depend_on_partitioning(spark, sf001):
    before = sorted(batch.top_rated_category(spark, sf001).collect())
    old = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        spark.conf.set("spark.sql.shuffle.partitions", "3")
        after = sorted(batch.top_rated_category(spark, sf001).collect())
        yoy = batch.yoy_revenue_decline(spark, sf001).collect()
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", old)
    assert before == after
    assert yoy == batch.yoy_revenue_decline(spark, sf001).collect()


# Brute-force restatements of the parsing rules, applied to every distinct
# text in the feed.

def _price(text):
    t = text.replace("$", "").strip()
    return float(t) if re.fullmatch(r"-?[0-9]+(\.[0-9]+)?", t) else None


def _date(text):
    m = re.fullmatch(r"([0-9]{1,2})/([0-9]{1,2})/([0-9]{4}|[0-9]{2})", text)
    try:
        if m:
            year = int(m.group(3)) + (2000 if len(m.group(3)) == 2 else 0)
            return dt.date(year, int(m.group(2)), int(m.group(1)))
        m = re.fullmatch(r"([0-9]{4})-([0-9]{2})-([0-9]{2})", text)
        if m:
            return dt.date(int(m.group(1)), int(m.group(2)), int(m.group(3)))
    except ValueError:
        return None
    return None


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_parsers_match_brute_force(spark, folder):
    from tests.conftest import data_root
    import os

    d = os.path.join(data_root(), folder)
    for r in batch.parse_currency(spark, d).collect():
        assert r.unit_price == _price(r.price_text), r
    for r in batch.parse_sale_date(spark, d).collect():
        assert r.sale_date == _date(r.date_text), r
    assert read_pos_transactions(spark, d).count() > 0
