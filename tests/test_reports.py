import datetime as dt

from tests.rows import clean_df, clean_row
from tillsight.operators import reports


def test_ties_are_kept(spark):
    sales = clean_df(spark, [
        clean_row(1, branch="A", category="X", rating=8.0),
        clean_row(2, branch="A", category="Y", rating=7.0),
        clean_row(3, branch="A", category="Y", rating=9.0),
        clean_row(4, branch="B", category="X", rating=5.0),
    ])
    top = sorted((r.branch, r.category) for r in reports.top_rated_category(sales).collect())
    assert top == [("A", "X"), ("A", "Y"), ("B", "X")]


def test_ties_with_one_decimal_means(spark):
    # 0.1 + 0.2 summed in floating point is not 0.3; the fixed-point mean is.
    sales = clean_df(spark, [
        clean_row(1, branch="A", category="X", rating=0.1),
        clean_row(2, branch="A", category="X", rating=0.2),
        clean_row(3, branch="A", category="Y", rating=0.3),
        clean_row(4, branch="A", category="Y", rating=0.0),
    ])
    assert reports.top_rated_category(sales).count() == 2


def test_busiest_weekday_and_preferred_payment(spark):
    sales = clean_df(spark, [
        clean_row(1, branch="A", date=dt.date(2023, 1, 2), payment="Cash"),
        clean_row(2, branch="A", date=dt.date(2023, 1, 3), payment="Card"),
        clean_row(3, branch="A", date=dt.date(2023, 1, 9), payment="Cash"),
    ])
    assert [(r.day_name, r.no_transactions) for r in reports.busiest_weekday(sales).collect()] == [("Monday", 2)]
    assert [r.preferred_payment_method for r in reports.preferred_payment(sales).collect()] == ["Cash"]


def test_yoy_decline(spark):
    d22, d23 = dt.date(2022, 6, 1), dt.date(2023, 6, 1)
    sales = clean_df(spark, [
        clean_row(1, branch="A", date=d22, price=200.0), clean_row(2, branch="A", date=d23, price=150.0),
        clean_row(3, branch="B", date=d22, price=100.0), clean_row(4, branch="B", date=d23, price=100.0),
        clean_row(5, branch="C", date=d22, price=100.0),
        clean_row(6, branch="D", date=d22, price=100.0), clean_row(7, branch="D", date=d23, price=12.345 + 75),
    ])
    rows = reports.yoy_revenue_decline(sales, 2022, 2023, 5).collect()
    assert [(r.branch, r.revenue_decrease_ratio) for r in rows] == [("A", 25.0), ("D", 12.66)]


def test_yoy_ratio_rounds_half_away_from_zero(spark):
    d22, d23 = dt.date(2022, 6, 1), dt.date(2023, 6, 1)
    sales = clean_df(spark, [clean_row(1, branch="A", date=d22, price=200.0), clean_row(2, branch="A", date=d23, price=199.99)])
    assert reports.yoy_revenue_decline(sales).first().revenue_decrease_ratio == 0.01


def test_shift_counts_order(spark):
    sales = clean_df(spark, [
        clean_row(1, branch="B", time="09:00:00"),
        clean_row(2, branch="A", time="19:00:00"),
        clean_row(3, branch="A", time="13:00:00"),
        clean_row(4, branch="A", time="13:30:00"),
    ])
    got = [(r.branch, r.shift, r.num_invoices) for r in reports.branch_shift_counts(sales).collect()]
    assert got == [("A", "Afternoon", 2), ("A", "Evening", 1), ("B", "Morning", 1)]


def test_report_answers_equal_the_single_questions(spark):
    from tests.rows import clean_row as row

    d22, d23 = dt.date(2022, 3, 7), dt.date(2023, 3, 7)
    sales = clean_df(spark, [
        row(1, branch="A", category="X", date=d22, price=200.0, rating=8.0, payment="Cash", time="09:00:00"),
        row(2, branch="A", category="Y", date=d23, price=150.0, rating=8.0, payment="Card", time="19:00:00"),
        row(3, branch="B", category="X", date=d22, price=50.0, rating=6.5, payment="Cash"),
        row(4, branch="B", category="X", date=d23, price=60.0, rating=7.5, payment="Cash"),
    ])
    report = {(r.question, r.group_key, r.label): r.value for r in reports.business_questions_report(sales).collect()}
    assert report[("q9_yoy_revenue_decline", "A", "revenue_decrease_ratio")] == 25.0
    assert report[("distinct_branch_count", None, "n_branches")] == 2.0
    assert ("q2_top_rated_category", "A", "X") in report and ("q2_top_rated_category", "A", "Y") in report
    assert report[("q7_preferred_payment", "B", "Cash")] is None
    assert report[("q8_branch_shift_counts", "A", "Morning")] == 1.0
    assert report[("q1_payment_summary", "Cash", "no_payments")] == 3.0
