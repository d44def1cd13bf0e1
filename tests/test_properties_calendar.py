"""Generated clean rows: calendar buckets, rankings and the decline question
equal plain-Python restatements.  The rows are made up for the tests."""

import datetime as dt
from collections import defaultdict
from decimal import ROUND_HALF_UP, Decimal

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from tests.rows import clean_df, clean_row
from tillsight.operators import features, overview, reports

DAYS = st.dates(min_value=dt.date(2021, 12, 20), max_value=dt.date(2024, 3, 10))

clean_rows = st.lists(
    st.tuples(
        st.sampled_from(["A", "B", "b"]),
        st.sampled_from(["X", "Y", "Y "]),
        st.sampled_from([1.0, 2.5, 10.0]),
        st.sampled_from([1.0, 2.0, -1.0]),
        DAYS,
        st.sampled_from([1.0, 5.5, 7.7, 10.0]),
    ),
    min_size=1,
    max_size=30,
)

SETTINGS = dict(max_examples=20, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])


def _df(spark, rows):
    return clean_df(spark, [
        clean_row(i, branch=b, category=c, price=p, quantity=q, date=d, rating=r)
        for i, (b, c, p, q, d, r) in enumerate(rows)
    ])


@settings(**SETTINGS)
@given(rows=clean_rows)
def test_weeks_months_and_weekdays(spark, rows):
    sales = _df(spark, rows)
    weekly = defaultdict(float)
    monthly = defaultdict(float)
    weekday = defaultdict(float)
    for b, c, p, q, d, r in rows:
        weekly[(c, d + dt.timedelta(days=6 - d.weekday()))] += p * q
        monthly[(d.year, d.month)] += p * q
        weekday[d.weekday()] += p * q
    got_weekly = {(r.category, r.date): r.weekly_sales for r in features.weekly_category_sales(sales).collect()}
    assert got_weekly.keys() == weekly.keys()
    assert all(abs(got_weekly[k] - v) < 1e-9 for k, v in weekly.items())
    got_monthly = [(r.month_end, r.total) for r in overview.monthly_revenue(sales).orderBy("month_end").collect()]
    first, last = min(monthly), max(monthly)
    expected_months = []
    y, m = first
    while (y, m) <= last:
        nxt = dt.date(y + (m == 12), m % 12 + 1, 1)
        expected_months.append((nxt - dt.timedelta(days=1), monthly.get((y, m), 0.0)))
        y, m = nxt.year, nxt.month
    assert [d for d, _ in got_monthly] == [d for d, _ in expected_months]
    assert all(abs(a - b) < 1e-9 for (_, a), (_, b) in zip(got_monthly, expected_months))
    got_weekday = {r.day_index: r.total for r in overview.weekday_revenue(sales).collect()}
    assert len(got_weekday) == 7
    assert all((got_weekday[i] is None) == (i not in weekday) for i in range(7))
    assert all(abs(got_weekday[i] - weekday[i]) < 1e-9 for i in weekday)


@settings(**SETTINGS)
@given(rows=clean_rows)
def test_top_rated_and_decline(spark, rows):
    sales = _df(spark, rows)
    sums = defaultdict(lambda: [0, 0])
    for b, c, p, q, d, r in rows:
        sums[(b, c)][0] += round(r * 10)
        sums[(b, c)][1] += 1
    best = {}
    for (b, c), (s, n) in sums.items():
        best.setdefault(b, []).append((s / n, c))
    expected = sorted((b, c) for b, vals in best.items() for mean, c in vals if mean == max(v for v, _ in vals))
    got = sorted((r.branch, r.category) for r in reports.top_rated_category(sales).collect())
    assert got == expected

    years = defaultdict(lambda: {2022: None, 2023: None})
    for b, c, p, q, d, r in rows:
        if d.year in (2022, 2023):
            cents = round(p * q * 100)
            years[b][d.year] = (years[b][d.year] or 0) + cents
    kept = []
    for b, y in years.items():
        last, cur = y[2022], y[2023]
        if last is not None and cur is not None and last != 0 and last > cur:
            ratio = (Decimal(last - cur) * 100 / Decimal(last)).quantize(Decimal("0.01"), ROUND_HALF_UP)
            kept.append((-ratio, b, float(ratio)))
    expected_decline = [(b, r) for _, b, r in sorted(kept)[:5]]
    got_decline = [(r.branch, r.revenue_decrease_ratio) for r in reports.yoy_revenue_decline(sales).collect()]
    assert got_decline == expected_decline
