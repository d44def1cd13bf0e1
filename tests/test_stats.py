import datetime as dt

from tests.rows import clean_df, clean_row, raw_df, raw_row
from tillsight.operators import overview, profiling, stats
from tillsight.operators.quantiles import interpolated_quantiles


def test_describe_quartiles_interpolate(spark):
    raw = raw_df(spark, [raw_row(i, quantity=float(q)) for i, q in enumerate([1, 2, 3, 4], start=1)])
    row = {r.column_name: r for r in profiling.describe_numeric(raw).collect()}["quantity"]
    assert (row.p25, row.p50, row.p75) == (1.75, 2.5, 3.25)
    assert row["count"] == 4 and abs(row.std - 1.2909944487) < 1e-9


def test_describe_empty_column(spark):
    raw = raw_df(spark, [raw_row(1, rating=float("nan")), raw_row(2, rating=None)])
    row = {r.column_name: r for r in profiling.describe_numeric(raw).collect()}["rating"]
    assert row["count"] == 0 and row.mean is None and row.p50 is None


def test_rank_selection_matches_sorting_on_wide_values(spark):
    # Values spread over many magnitudes force several narrowing passes.
    import random

    rng = random.Random(7)
    values = [rng.choice([1, -1]) * 10 ** rng.uniform(-6, 12) for _ in range(3000)] + [5.0] * 50
    df = spark.createDataFrame([("k", v) for v in values], "k string, v double")
    got = interpolated_quantiles(df, "k", "v", [0.1, 0.5, 0.9], {"k": len(values)}, {"k": min(values)}, {"k": max(values)})
    ordered = sorted(values)
    for p in (0.1, 0.5, 0.9):
        pos = p * (len(values) - 1)
        lo, hi = ordered[int(pos)], ordered[min(int(pos) + 1, len(values) - 1)]
        assert abs(got[("k", p)] - (lo + (hi - lo) * (pos - int(pos)))) <= 1e-9 * max(1, abs(lo))


def test_box_plot_statistics(spark):
    sales = clean_df(spark, [clean_row(i, rating=float(v)) for i, v in enumerate([1, 2, 3, 4, 100], start=1)])
    r = stats.rating_distribution(sales).first()
    assert (r.q1, r.median, r.q3) == (2.0, 3.0, 4.0)
    assert (r.whisker_low, r.whisker_high, r.n_outliers) == (1.0, 4.0, 1)


def test_correlation_of_constant_column_is_null(spark):
    sales = clean_df(spark, [clean_row(i, price=float(i), rating=5.0) for i in range(1, 6)])
    cells = {(r.col_a, r.col_b): r.corr for r in stats.correlation_matrix(sales).collect()}
    assert len(cells) == 25
    assert cells[("unit_price", "rating")] is None and cells[("rating", "rating")] is None
    assert cells[("unit_price", "unit_price")] == 1.0
    assert abs(cells[("unit_price", "total")] - 1.0) < 1e-12
    assert cells[("unit_price", "total")] == cells[("total", "unit_price")]


def test_monthly_gap_is_zero(spark):
    sales = clean_df(spark, [clean_row(1, date=dt.date(2024, 1, 31)), clean_row(2, date=dt.date(2024, 3, 1))])
    got = [(r.month_end, r.total) for r in overview.monthly_revenue(sales).orderBy("month_end").collect()]
    assert got == [(dt.date(2024, 1, 31), 10.0), (dt.date(2024, 2, 29), 0.0), (dt.date(2024, 3, 31), 10.0)]


def test_weekday_rows_always_seven(spark):
    sales = clean_df(spark, [clean_row(1, date=dt.date(2023, 1, 2))])
    rows = overview.weekday_revenue(sales).collect()
    assert [r.day_name for r in rows][:2] == ["Monday", "Tuesday"] and len(rows) == 7
    assert rows[0].total == 10.0 and all(r.total is None for r in rows[1:])


def test_kpis_of_no_rows(spark):
    empty = clean_df(spark, [])
    r = overview.sales_kpis(empty).first()
    assert r.num_transactions == 0 and r.total_sales is None
    assert overview.date_bounds(empty).first().min_date is None


def test_shares_sum_to_one(spark):
    sales = clean_df(spark, [clean_row(1, payment="Cash", price=30.0), clean_row(2, payment="Card", price=10.0)])
    shares = {r.payment_method: r.share for r in overview.payment_revenue_share(sales).collect()}
    assert shares == {"Cash": 0.75, "Card": 0.25}


def test_approximate_figures(spark):
    sales = clean_df(spark, [clean_row(i, branch=f"S{i % 37}", rating=float(i % 11)) for i in range(2000)])
    n = stats.approx_distinct_branches(sales).first().n_branches_approx
    assert abs(n - 37) <= 0.05 * 37
    q = stats.approx_rating_quantiles(sales).first()
    assert q.n == 2000 and q.q1 <= q.median <= q.q3


def test_null_counts_and_column_info(spark):
    raw = raw_df(spark, [raw_row(1, city=None, rating=float("nan")), raw_row(2, city="")])
    nulls = {r.column_name: r.n_null for r in profiling.null_counts(raw).collect()}
    assert nulls["City"] == 1 and nulls["rating"] == 1 and nulls["invoice_id"] == 0
    info = profiling.column_info(raw).collect()
    assert [(r.position, r.column_name, r.dtype) for r in info][:2] == [(0, "invoice_id", "bigint"), (1, "Branch", "string")]
    assert info[9].non_null == 2 and info[12].dtype == "timestamp"
    assert profiling.duplicate_count(raw_df(spark, [raw_row(1), raw_row(1), raw_row(1)])).first().n_duplicates == 2
    assert profiling.table_shape(raw).first().asDict() == {"n_rows": 2, "n_columns": 13}


def test_preview_orders_by_every_column(spark):
    sales = clean_df(spark, [clean_row(i % 3, branch=chr(70 - i)) for i in range(8)])
    got = [(r.invoice_id, r.branch) for r in profiling.preview_rows(sales).collect()]
    assert got == sorted(got)[:5] and len(got) == 5


def test_spelling_variants_and_arrival_delays(spark):
    from tillsight.operators import quality

    sales = clean_df(spark, [clean_row(1, category="Toys"), clean_row(2, category="toys "), clean_row(3, category="Food")])
    got = sorted((r.column_name, r.value, r.n_rows) for r in quality.spelling_variants(sales).collect())
    assert got == [("category", "Toys", 1), ("category", "toys ", 1)]
    arrival = dt.datetime(2023, 1, 4, 12, 0, 0, 500000)
    raw = raw_df(spark, [
        raw_row(1, date="02/01/2023", time="12:00", received_at=arrival),
        raw_row(2, date="02/01/2023", time="12:00", received_at=dt.datetime(2023, 1, 2, 13)),
    ])
    r = quality.arrival_delays(raw).first()
    assert (r.n_lines, r.n_late) == (2, 1) and abs(r.max_delay_hours - (48 + 0.5 / 3600)) < 1e-9
