"""Generated raw tables: the Spark cleaning equals a plain-Python statement
of the same rules, and the audit adds up.

The values below are made up for the tests, mixing well-formed and
malformed prices, dates, blanks, case variants, NaN and nulls.
"""

import datetime as dt
import math
import re

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from tests.rows import raw_df
from tillsight.operators import cleaning

ARRIVAL = dt.datetime(2023, 1, 2, 12, 0)

raw_rows = st.lists(
    st.tuples(
        st.sampled_from([1, 2, 3]),
        st.sampled_from(["A", "a", "A ", None]),
        st.sampled_from(["X", "Zé", None]),
        st.sampled_from(["Food", "food ", None]),
        st.sampled_from(["$1.00", "$1.0", " $2.50 ", "3", "$1,200.50", "x", "-4.5", None]),
        st.sampled_from([1.0, 2.0, -1.0, float("nan"), None]),
        st.sampled_from(["02/01/2023", "2/1/23", "2023-01-02", "31/02/2023", "bad", None]),
        st.sampled_from(["12:00", "9:05:01", None]),
        st.sampled_from(["Cash", "Card", None]),
        st.sampled_from([5.0, 7.5, float("nan"), None]),
        st.sampled_from([0.1, 0.25, None]),
        st.sampled_from(["f1", "f2"]),
    ),
    max_size=25,
)


def _price(text):
    t = text.replace("$", "").strip()
    return float(t) if re.fullmatch(r"-?[0-9]+(\.[0-9]+)?", t) else None


def _date(text):
    m = re.fullmatch(r"([0-9]{1,2})/([0-9]{1,2})/([0-9]{4}|[0-9]{2})", text)
    try:
        if m:
            return dt.date(int(m.group(3)) + (2000 if len(m.group(3)) == 2 else 0), int(m.group(2)), int(m.group(1)))
        m = re.fullmatch(r"([0-9]{4})-([0-9]{2})-([0-9]{2})", text)
        if m:
            return dt.date(int(m.group(1)), int(m.group(2)), int(m.group(3)))
    except ValueError:
        return None
    return None


def _key(row):
    return tuple("NaN" if isinstance(v, float) and math.isnan(v) else v for v in row)


def _expected(rows):
    distinct = {}
    for r in rows:
        distinct.setdefault(_key(r[:11]), r[:11])
    incomplete = quarantined = 0
    clean = []
    for r in distinct.values():
        if any(v is None or (isinstance(v, float) and math.isnan(v)) for v in r):
            incomplete += 1
            continue
        price, date = _price(r[4]), _date(r[6])
        if price is None or date is None:
            quarantined += 1
            continue
        clean.append((r[0], r[1], r[2], r[3], price, r[5], date, r[7], r[8], r[9], r[10], price * r[5]))
    audit = (len(rows), len(rows) - len(distinct), incomplete, quarantined, len(clean))
    return sorted(clean, key=repr), audit


@settings(max_examples=25, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows=raw_rows)
def test_cleaning_matches_the_rules(spark, rows):
    raw = raw_df(spark, [r + (ARRIVAL,) for r in rows])
    expected_clean, expected_audit = _expected(rows)
    got = sorted((tuple(r) for r in cleaning.clean_sales(raw).collect()), key=repr)
    assert got == expected_clean
    assert tuple(cleaning.cleaning_audit(raw).first()) == expected_audit


def _quantile(sorted_values, p):
    pos = p * (len(sorted_values) - 1)
    lo = int(math.floor(pos))
    hi = min(lo + 1, len(sorted_values) - 1)
    return sorted_values[lo] + (sorted_values[hi] - sorted_values[lo]) * (pos - lo)


grouped_ratings = st.lists(
    st.tuples(st.sampled_from(["Cash", "Card", "Gift card"]), st.sampled_from([0.0, 1.0, 2.5, 2.5, 5.0, 7.7, 9.9, 10.0, 100.0])),
    min_size=1,
    max_size=40,
)


@settings(max_examples=20, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows=grouped_ratings)
def test_box_plot_matches_sorting(spark, rows):
    from tests.rows import clean_df, clean_row
    from tillsight.operators import stats

    sales = clean_df(spark, [clean_row(i, payment=m, rating=v) for i, (m, v) in enumerate(rows)])
    got = {r.payment_method: r for r in stats.rating_distribution(sales).collect()}
    groups = {}
    for m, v in rows:
        groups.setdefault(m, []).append(v)
    assert set(got) == set(groups)
    for m, values in groups.items():
        values.sort()
        q1, med, q3 = (_quantile(values, p) for p in (0.25, 0.5, 0.75))
        lo_fence, hi_fence = q1 - 1.5 * (q3 - q1), q3 + 1.5 * (q3 - q1)
        r = got[m]
        assert r.n == len(values)
        assert all(math.isclose(a, b, abs_tol=1e-9) for a, b in ((r.q1, q1), (r.median, med), (r.q3, q3)))
        assert r.whisker_low == min(min(v for v in values if v >= lo_fence), q1)
        assert r.whisker_high == max(max(v for v in values if v <= hi_fence), q3)
        assert r.n_outliers == sum(1 for v in values if v < lo_fence or v > hi_fence)
