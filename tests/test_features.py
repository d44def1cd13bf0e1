import datetime as dt

from pyspark.sql import functions as F

from tests.rows import clean_df, clean_row
from tillsight.functions.calendar import week_label
from tillsight.operators import features, pricing


def test_week_labels(spark):
    df = spark.createDataFrame([(dt.date(2023, 1, 1),), (dt.date(2023, 1, 2),)], "d date")
    sun = [r[0] for r in df.select(week_label("d")).collect()]
    mon = [r[0] for r in df.select(week_label("d", "Mon")).collect()]
    assert sun == [dt.date(2023, 1, 1), dt.date(2023, 1, 8)]
    assert mon == [dt.date(2023, 1, 2), dt.date(2023, 1, 2)]


def _series(spark, values, start=dt.date(2023, 1, 1), gap_weeks=(1, 6, 2, 3, 1)):
    rows, d = [], start
    for i, v in enumerate(values):
        rows.append(("C", d, float(v)))
        d = d + dt.timedelta(weeks=gap_weeks[i % len(gap_weeks)])
    return spark.createDataFrame(rows, "category string, date date, weekly_sales double")


def test_lags_and_rolling_count_rows_not_weeks(spark):
    weekly = _series(spark, [1196, 419, 371, 864, 606])
    lags = features.lag_features(weekly).orderBy("date").collect()
    roll = features.rolling_features(weekly).orderBy("date").collect()
    assert lags[-1].lag_1 == 864 and lags[-1].lag_4 == 1196 and lags[3].lag_4 is None
    assert abs(roll[-1].rolling_mean_4 - 712.5) < 1e-9
    assert abs(roll[-1].rolling_std_4 - 391.360448) < 1e-6
    assert roll[3].rolling_mean_4 is None


def test_warm_up_rows_are_dropped(spark):
    sales = clean_df(spark, [clean_row(i, category="Short", date=dt.date(2023, 1, 2) + dt.timedelta(weeks=i)) for i in range(4)]
                     + [clean_row(10 + i, category="Long", date=dt.date(2023, 1, 2) + dt.timedelta(weeks=i)) for i in range(6)])
    feats = features.forecast_features(sales)
    assert [r.category for r in feats.collect()] == ["Long", "Long"]
    hot = features.one_hot_category(feats)
    assert "cat_Long" in hot.columns and "cat_Short" not in hot.columns and "category" not in hot.columns


def test_editing_a_week_never_changes_earlier_features(spark):
    base = [clean_row(i, category="C", price=float(10 + i), date=dt.date(2023, 1, 2) + dt.timedelta(weeks=i)) for i in range(10)]
    edited = list(base)
    edited[7] = clean_row(7, category="C", price=999.0, date=dt.date(2023, 1, 2) + dt.timedelta(weeks=7))
    a = features.forecast_features(clean_df(spark, base)).orderBy("date").collect()
    b = features.forecast_features(clean_df(spark, edited)).orderBy("date").collect()
    label = dt.date(2023, 1, 2) + dt.timedelta(weeks=7, days=6)
    for ra, rb in zip(a, b):
        if ra.date <= label:
            assert ra.lag_1 == rb.lag_1 and ra.rolling_mean_4 == rb.rolling_mean_4


def test_time_split_compares_labels(spark):
    df = spark.createDataFrame([(dt.date(2022, 12, 25),), (dt.date(2023, 1, 1),)], "date date")
    assert [r.split for r in features.time_split(df).orderBy("date").collect()] == ["train", "test"]


def test_branch_category_revenue_fills_zero_and_shares_sum_to_one(spark):
    sales = clean_df(spark, [
        clean_row(1, branch="A", category="X", price=30.0), clean_row(2, branch="A", category="Y", price=10.0),
        clean_row(3, branch="B", category="X", price=5.0),
    ])
    rev = {(r.branch, r.category): r.revenue for r in features.branch_category_revenue(sales).collect()}
    assert rev[("B", "Y")] == 0.0 and len(rev) == 4
    shares = features.branch_category_shares(sales).groupBy("branch").agg(F.sum("share").alias("s")).collect()
    assert all(abs(r.s - 1) < 1e-12 for r in shares)
    wide = features.branch_features(sales)
    assert {"share_x", "share_y", "total_revenue"} <= set(wide.columns)


def test_share_names_never_collide():
    names = features.share_column_names(["Personal care", "personal care", "Personal care "])
    assert len({n.lower() for n in names.values()}) == 3


def test_standardize_population_deviation_and_constant(spark):
    df = spark.createDataFrame([("a", 0.0, 5.0), ("b", 1.0, 5.0)], "branch string, x double, c double")
    scored, scaler = features.standardize(df, ["x", "c"])
    got = {r.branch: (r.z_x, r.z_c) for r in scored.collect()}
    assert got == {"a": (-1.0, 0.0), "b": (1.0, 0.0)}
    assert {r.feature for r in scaler.collect()} == {"x", "c"}


def test_price_scenario_example(spark):
    sales = clean_df(spark, [clean_row(1, category="K", price=10.0, quantity=100.0)])
    el = spark.createDataFrame([("K", -1.5), ("Other", -0.5)], "category string, elasticity double")
    rows = {r.price_change_pct: r for r in pricing.price_scenarios(sales, el).collect()}
    assert len(rows) == 41
    r = rows[10]
    assert abs(r.proj_price - 11) < 1e-9 and abs(r.proj_qty - 85) < 1e-9 and abs(r.proj_rev - 935) < 1e-9
    assert r.proj_units in (84, 85) and r.is_elastic and abs(r.qty_change_pct + 15) < 1e-9


def test_branch_category_pivot_is_zero_filled(spark):
    sales = clean_df(spark, [clean_row(1, branch="A", category="X", price=3.0), clean_row(2, branch="B", category="Y", price=4.0)])
    got = {r.branch: (r.revenue_x, r.revenue_y) for r in features.branch_category_pivot(sales).collect()}
    assert got == {"A": (3.0, 0.0), "B": (0.0, 4.0)}
