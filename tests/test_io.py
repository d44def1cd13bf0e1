import datetime as dt
import os
import tempfile

import pytest

from tests.rows import clean_df, clean_row
from tillsight.sources import jdbc


def test_database_round_trip(spark):
    url = "jdbc:derby:memory:tillsight_test;create=true"
    rows = [clean_row(1, city="Zéro Falls ", category="Café"), clean_row(2, date=dt.date(2019, 1, 1))]
    back = jdbc.replace_and_read_back(clean_df(spark, rows), url, "sales_test")
    assert sorted(tuple(r) for r in back.collect()) == sorted(rows)
    jdbc.write_table(clean_df(spark, rows[:1]), url, "sales_test", mode="append")
    assert jdbc.read_table(spark, url, "sales_test", partition_column="invoice_id").count() == 3
    jdbc.write_table(clean_df(spark, rows[:1]), url, "sales_test", mode="overwrite")
    assert jdbc.read_table(spark, url, "sales_test").count() == 1


def test_connection_settings_from_environment():
    # Made-up connection settings.
    assert jdbc.url_from_environment({}) is None
    assert jdbc.url_from_environment({"DB_HOST": "db", "DB_NAME": "sales"}) == "jdbc:postgresql://db:5432/sales"
    assert jdbc.url_from_environment({"DB_TYPE": "MySQL", "DB_HOST": "db", "DB_NAME": "s"}) == "jdbc:mysql://db:3306/s"
    assert jdbc.url_from_environment({"DB_TYPE": "postgres", "DB_HOST": "h", "DB_PORT": "6543"}) == "jdbc:postgresql://h:6543/"
    with pytest.raises(ValueError):
        jdbc.url_from_environment({"DB_TYPE": "oracle", "DB_HOST": "h"})


def test_load_table_modes(spark):
    url = "jdbc:derby:memory:modes_test;create=true"
    df = clean_df(spark, [clean_row(1)])
    jdbc.load_table(df, url, "m", if_exists="replace")
    jdbc.load_table(df, url, "m", if_exists="append")
    assert jdbc.read_table(spark, url, "m").count() == 2
    with pytest.raises(Exception):
        jdbc.load_table(df, url, "m", if_exists="fail")
