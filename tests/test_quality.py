"""Versions over time, spellings, partial exports and the loaded table, by hand.

All rows are made up for the tests.
"""

import datetime as dt

from pyspark.sql import functions as F

from tests.rows import clean_df, clean_row, loaded_df, raw_df, raw_row
from tillsight.operators import cleaning, quality

DAY = [dt.datetime(2023, 1, d) for d in range(1, 10)]


def test_history_begins_a_version_with_each_change(spark):
    raw = raw_df(spark, [
        raw_row(1, quantity=1.0, price="$12.5", received_at=DAY[0]),
        raw_row(1, quantity=1.0, price="$12.50", received_at=DAY[1]),
        raw_row(1, quantity=2.0, price="$12.50", received_at=DAY[2]),
        raw_row(1, quantity=1.0, price="$12.50", received_at=DAY[3]),
        raw_row(1, quantity=1.0, price="$12.50", received_at=DAY[3], source_file="again"),
        raw_row(1, price="free", received_at=DAY[4]),
        raw_row(2, rating=None, received_at=DAY[0]),
        raw_row(3, received_at=DAY[5]),
    ])
    got = sorted((r.invoice_id, r.quantity, r.valid_from, r.valid_to, r.is_current) for r in cleaning.invoice_history(raw).collect())
    assert got == sorted([
        (1, 1.0, DAY[0], DAY[2], False), (1, 2.0, DAY[2], DAY[3], False), (1, 1.0, DAY[3], None, True), (3, 1.0, DAY[5], None, True),
    ], key=lambda r: r[:3])


def test_history_has_one_version_an_instant(spark):
    raw = raw_df(spark, [raw_row(1, quantity=q, received_at=DAY[0]) for q in (3.0, 2.0, 4.0)] + [raw_row(1, quantity=2.0, received_at=DAY[1])])
    versions = cleaning.invoice_history(raw).collect()
    assert [(r.quantity, r.valid_from, r.is_current) for r in versions] == [(2.0, DAY[0], True)]


def test_history_shuffles_once(spark):
    plan = cleaning.invoice_history(raw_df(spark, [raw_row()]))._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange hashpartitioning") == 1


def test_spellings_follow_the_majority(spark):
    names = ["Toys", "toys ", " toys", "TOYS", "Toys", "Café", "Cafe", "b", "B"]
    sales = clean_df(spark, [clean_row(i, category=c) for i, c in enumerate(names)])
    out = quality.conform_spellings(sales)
    got = {r.invoice_id: r.category for r in out.collect()}
    # Two rows each for "Toys" and "toys" once trimmed: the first by code point stays.
    assert [got[i] for i in range(len(names))] == ["Toys"] * 5 + ["Café", "Cafe", "B", "B"]
    assert out.columns == sales.columns
    assert quality.respellings(out).count() == 0


def test_an_export_without_prices_is_cleaned(spark):
    raw = raw_df(spark, [
        raw_row(1, price="$1"), raw_row(1, price="$2"), raw_row(2, price=None), raw_row(3, date="31/02/2023"), raw_row(4, rating=None),
    ]).drop("unit_price")
    out = cleaning.clean_sales(raw)
    assert sorted(r.invoice_id for r in out.collect()) == [1, 2]
    assert not {"unit_price", "total"} & set(out.columns)
    assert [(r.invoice_id, r.reason) for r in cleaning.quarantined_rows(raw).collect()] == [(3, "date")]


def test_an_export_without_dates_or_quantities_is_cleaned(spark):
    raw = raw_df(spark, [raw_row(1, date="junk"), raw_row(2, price="junk")]).drop("date", "quantity")
    out = cleaning.clean_sales(raw)
    assert [(r.invoice_id, r.unit_price) for r in out.collect()] == [(1, 10.0)]
    assert not {"date", "quantity", "total"} & set(out.columns)


def test_loaded_table_is_reconciled_by_versions(spark):
    sales = clean_df(spark, [clean_row(1), clean_row(2, quantity=2.0), clean_row(3), clean_row(3, rating=1.0), clean_row(5), clean_row(5)])
    loaded = loaded_df(spark, [clean_row(1), clean_row(1, rating=2.0), clean_row(3), clean_row(4), clean_row(5, total=99.0)])
    got = {r.invoice_id: tuple(r)[1:] for r in quality.reconcile_loaded(sales, loaded).collect()}
    assert got == {
        1: ("agrees", 1, 2, 1), 2: ("not loaded", 1, 0, 0), 3: ("differs", 2, 1, 1), 4: ("not in feed", 0, 1, 0), 5: ("agrees", 1, 1, 1),
    }
    again = loaded.unionByName(sales.withColumn("loaded_at", F.lit(DAY[8])))
    assert not quality.reconcile_loaded(sales, again).where("status in ('not loaded', 'differs')").count()
