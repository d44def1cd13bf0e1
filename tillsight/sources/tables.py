"""Readers for the stored tables, with declared schemas.

Declaring the schema avoids a schema-inference pass and pins column types, so
a file with a drifted type fails at read time instead of deep in a query.
"""

from pyspark.sql import DataFrame, SparkSession

from tillsight.schema import ELASTICITY_SCHEMA, LOADED_SCHEMA, RAW_SCHEMA


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_pos_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """The raw till feed as it landed: eleven export columns plus arrival stamps."""
    return spark.read.schema(RAW_SCHEMA).parquet(table_path(data_dir, "pos_transactions"))


def read_loaded_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """The clean table an earlier load wrote to the reporting database."""
    return spark.read.schema(LOADED_SCHEMA).parquet(table_path(data_dir, "loaded_transactions"))


def read_category_elasticity(spark: SparkSession, data_dir: str) -> DataFrame:
    """The fixed price-elasticity lookup, one row per category."""
    return spark.read.schema(ELASTICITY_SCHEMA).parquet(table_path(data_dir, "category_elasticity"))
