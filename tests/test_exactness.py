"""Answers that rounding, time zones, odd values or size limits could spoil."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tests.rows import clean_df, clean_row, raw_df, raw_row
from tillsight.functions.parsing import delay_micros
from tillsight.operators import features, profiling, reports
from tillsight.operators.quantiles import select_ranks
from tillsight.sources import jdbc


def test_quartiles_with_an_infinite_value(spark):
    rows = [raw_row(i, quantity=q) for i, q in enumerate([1.0, 2.0, 3.0, 4.0, float("inf")])]
    got = {r.column_name: r for r in profiling.describe_numeric(raw_df(spark, rows)).collect()}
    assert (got["quantity"].p25, got["quantity"].p50, got["quantity"].p75) == (2.0, 3.0, 4.0)


def test_ranks_among_extremes(spark):
    values = [float("-inf"), -1.7e308, -1.0, 5e-324, 1.0, 1.7e308, float("inf"), float("inf")]
    df = spark.createDataFrame([("k", v) for v in values], "k string, v double")
    got = select_ranks(df, "k", "v", [("k", r, values[0], values[-1]) for r in range(len(values))], buckets=4)
    assert [got["k", r] for r in range(len(values))] == values


def test_ratings_that_differ_in_the_fifth_decimal_do_not_tie(spark):
    rows = [clean_row(1, category="X", rating=8.00001), clean_row(2, category="Y", rating=8.00002)]
    assert [(r.category, r.avg_rating) for r in reports.top_rated_category(clean_df(spark, rows)).collect()] == [("Y", 8.00002)]


def test_decline_is_rounded_once(spark):
    sale = lambda i, year, total: clean_row(i, date=dt.date(year, 5, 1), total=total)
    # 100 - 87.65500001 = 12.34499999 percent
    found = reports.yoy_revenue_decline(clean_df(spark, [sale(1, 2022, 1_000_000.0), sale(2, 2023, 876_550.0001)])).first()
    assert found.revenue_decrease_ratio == 12.34
    found = reports.yoy_revenue_decline(clean_df(spark, [sale(1, 2022, 1000.0), sale(2, 2023, 876.55)])).first()
    assert found.revenue_decrease_ratio == 12.35


def test_more_than_a_thousand_categories(spark):
    rows = spark.range(1001).select(F.concat(F.lit("c"), "id").alias("category"))
    assert len(features.distinct_categories(rows)) == 1001


def test_delay_in_another_session_time_zone(spark):
    row = spark.sql("select date'2023-07-01' date, '10:00' time, timestamp'2023-07-03 11:00:00Z' at")
    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/New_York")
        assert row.select(delay_micros("at")).first()[0] == 49 * 3_600_000_000
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)


def test_bounds_are_quoted_for_the_database():
    assert jdbc.bounds_query("jdbc:mysql://h/d", "t", "id") == "(SELECT MIN(`id`) AS lo, MAX(`id`) AS hi FROM t) b"
    assert jdbc.bounds_query("jdbc:postgresql://h/d", "t", "id") == '(SELECT MIN("id") AS lo, MAX("id") AS hi FROM t) b'


def test_report_has_every_answer(spark):
    sale = lambda i, year, total: clean_row(i, date=dt.date(year, 5, 1), total=total, rating=float(i))
    found = reports.business_questions_report(clean_df(spark, [sale(1, 2022, 100.0), sale(2, 2023, 80.0)])).collect()
    values = {(r.question, r.label): r.value for r in found}
    assert values["record_count", "n_records"] == 2
    assert [values["q5_city_category_ratings", m] for m in ("min_rating", "max_rating", "avg_rating")] == [1, 2, 1.5]
    assert [values["q9_yoy_revenue_decline", m] for m in ("last_year_revenue", "current_year_revenue", "revenue_decrease_ratio")] == [100, 80, 20]
