"""Builders for small hand-made tables in the raw and clean schemas.

All rows built here are made up for the tests.
"""

import datetime as dt

from tillsight.schema import CLEAN_SCHEMA, LOADED_SCHEMA, RAW_SCHEMA

ARRIVAL = dt.datetime(2023, 1, 2, 12, 0, 0)


def raw_row(invoice_id=1, branch="A", city="X", category="Food", price="$10.00", quantity=1.0,
            date="02/01/2023", time="12:00", payment="Cash", rating=8.0, margin=0.1,
            source_file="landing/f1.csv", received_at=ARRIVAL):
    return (invoice_id, branch, city, category, price, quantity, date, time, payment, rating, margin,
            source_file, received_at)


def raw_df(spark, rows):
    return spark.createDataFrame(rows, RAW_SCHEMA)


def clean_row(invoice_id=1, branch="A", city="X", category="Food", price=10.0, quantity=1.0,
              date=dt.date(2023, 1, 2), time="12:00:00", payment="Cash", rating=8.0, margin=0.1, total=None):
    return (invoice_id, branch, city, category, price, quantity, date, time, payment, rating, margin,
            price * quantity if total is None else total)


def clean_df(spark, rows):
    return spark.createDataFrame(rows, CLEAN_SCHEMA)


def loaded_df(spark, rows, loaded_at=dt.datetime(2023, 2, 1)):
    return spark.createDataFrame([r + (loaded_at,) for r in rows], LOADED_SCHEMA)
