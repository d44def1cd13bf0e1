import datetime as dt
import math

from tests.rows import raw_df, raw_row
from tillsight.functions.parsing import clock_hour, day_shift, parse_day_first_date, parse_price
from tillsight.operators import cleaning


def test_copies_from_other_files_are_one_row(spark):
    later = dt.datetime(2023, 3, 1)
    raw = raw_df(spark, [raw_row(7, "ST9"), raw_row(7, "ST9", source_file="b.csv", received_at=later), raw_row(7, "st9")])
    assert sorted(r.branch for r in cleaning.clean_sales(raw).collect()) == ["ST9", "st9"]


def test_any_missing_value_drops_the_row(spark):
    gaps = [{k: None} for k in ("branch", "city", "category", "price", "quantity", "date", "time", "payment", "rating", "margin")]
    raw = raw_df(spark, [raw_row(i, **gap) for i, gap in enumerate(gaps)] + [raw_row(99)])
    assert [r.invoice_id for r in cleaning.clean_sales(raw).collect()] == [99]


def test_returns_have_a_negative_total(spark):
    out = cleaning.clean_sales(raw_df(spark, [raw_row(3, price=" 7.25 ", quantity=-3.0, date="2021-12-31")])).first()
    assert (out.unit_price, out.total, out.date) == (7.25, -21.75, dt.date(2021, 12, 31))


def test_a_line_break_after_price_date_or_time_is_not_ignored(spark):
    raw = raw_df(spark, [raw_row(1, date="02/01/2023\n"), raw_row(2, date="2023-01-02\n"), raw_row(3)])
    assert [r.invoice_id for r in cleaning.clean_sales(raw).collect()] == [3]
    assert {r.reason for r in cleaning.quarantined_rows(raw).collect()} == {"date"}


def test_nan_counts_as_missing(spark):
    raw = raw_df(spark, [raw_row(1, rating=float("nan")), raw_row(2)])
    assert [r.invoice_id for r in cleaning.clean_sales(raw).collect()] == [2]


def test_same_invoice_with_different_values_is_kept(spark):
    raw = raw_df(spark, [raw_row(1, quantity=1.0), raw_row(1, quantity=2.0)])
    assert cleaning.clean_sales(raw).count() == 2


def test_price_spellings_stay_separate_rows(spark):
    raw = raw_df(spark, [raw_row(1, price="$10.0"), raw_row(1, price="$10.00")])
    out = cleaning.clean_sales(raw).collect()
    assert len(out) == 2 and {r.unit_price for r in out} == {10.0}


def test_price_texts(spark):
    texts = ["$12.50", " $12.50 ", "12.50", "$12.5", "$1,204.50", "-3", "12.", ".5", "abc", "$"]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = dict(df.select("t", parse_price("t").alias("v")).collect())
    assert got["$12.50"] == got[" $12.50 "] == got["12.50"] == got["$12.5"] == 12.5
    assert got["-3"] == -3.0
    for bad in ("$1,204.50", "12.", ".5", "abc", "$"):
        assert got[bad] is None


def test_date_texts(spark):
    cases = {
        "02/01/2023": dt.date(2023, 1, 2),
        "2/1/2023": dt.date(2023, 1, 2),
        "05/01/19": dt.date(2019, 1, 5),
        "2023-03-04": dt.date(2023, 3, 4),
        "31/02/2023": None,
        "2022-02-30": None,
        "01/13/2023": None,
        "00/01/2023": None,
        "29/02/2024": dt.date(2024, 2, 29),
        "29/02/2023": None,
        "2023/01/02": None,
        "": None,
    }
    df = spark.createDataFrame([(t,) for t in cases], "t string")
    got = dict(df.select("t", parse_day_first_date("t").alias("d")).collect())
    assert got == cases


def test_shifts(spark):
    times = ["11:59", "12:00", "17:59:59", "18:00", None, "25:00", "9:05", "junk"]
    df = spark.createDataFrame([(t,) for t in times], "t string")
    got = [r.s for r in df.select(day_shift("t").alias("s")).collect()]
    assert got == ["Morning", "Afternoon", "Afternoon", "Evening", "Evening", "Evening", "Morning", "Evening"]
    assert df.select(clock_hour("t")).collect()[6][0] == 9


def test_audit_adds_up(spark):
    raw = raw_df(spark, [
        raw_row(1),
        raw_row(2, branch=None),
        raw_row(2, branch=None),
        raw_row(3, date="31/02/2023"),
        raw_row(4, price="$1,200.50"),
        raw_row(5),
        raw_row(5, source_file="landing/f9.csv"),
    ])
    a = cleaning.cleaning_audit(raw).first()
    assert (a.rows_in, a.duplicates_removed, a.nulls_removed, a.rows_quarantined, a.rows_out) == (7, 2, 1, 2, 2)
    assert a.rows_in == a.duplicates_removed + a.nulls_removed + a.rows_quarantined + a.rows_out
    reasons = {r.invoice_id: r.reason for r in cleaning.quarantined_rows(raw).collect()}
    assert reasons == {3: "date", 4: "price"}


def test_quarantine_reason_both(spark):
    raw = raw_df(spark, [raw_row(1, price="x", date="y")])
    assert cleaning.quarantined_rows(raw).first().reason == "price,date"


def test_filter_sales_bounds_and_lists(spark):
    from tests.rows import clean_df, clean_row

    sales = clean_df(spark, [
        clean_row(1, date=dt.date(2023, 3, 1), category="Toys"),
        clean_row(2, date=dt.date(2023, 8, 31), category="Toys"),
        clean_row(3, date=dt.date(2023, 9, 1), category="Toys"),
        clean_row(4, date=dt.date(2023, 5, 1), category="toys "),
    ])
    def ids(df):
        return sorted(r.invoice_id for r in df.collect())

    assert ids(cleaning.filter_sales(sales, "2023-03-01", "2023-08-31", ["Toys"], None)) == [1, 2]
    assert ids(cleaning.filter_sales(sales, categories=[])) == []
    assert ids(cleaning.filter_sales(sales)) == [1, 2, 3, 4]


def test_invoice_conflicts(spark):
    from tests.rows import clean_df, clean_row

    sales = clean_df(spark, [
        clean_row(1, quantity=1.0),
        clean_row(1, quantity=2.0, payment="Card"),
        clean_row(2),
    ])
    rows = cleaning.invoice_conflicts(sales).collect()
    assert [(r.invoice_id, r.n_versions, r.fields_differing) for r in rows] == [(1, 2, 3)]


def test_parse_maps_cover_distinct_texts(spark):
    raw = raw_df(spark, [raw_row(1, price="$1.00"), raw_row(2, price="$1.00"), raw_row(3, price=None)])
    assert cleaning.parse_currency(raw).count() == 1
    assert not math.isnan(cleaning.parse_currency(raw).first().unit_price)
