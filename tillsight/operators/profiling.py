"""Profiling of the raw feed: shape, column summaries, duplicates and gaps.

Each profile is a single aggregate over the table (the per-column figures are
computed side by side and unpivoted afterwards), so the feed is scanned once
per profile and only the columns a profile names are read.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillsight.operators.quantiles import interpolated_quantiles
from tillsight.schema import EXPORT_COLUMNS

QUARTILES = [0.25, 0.5, 0.75]


def _stack(pairs: list[tuple[str, str]], names: tuple[str, str]) -> str:
    """A ``stack`` expression turning one wide row into (label, value) rows."""
    body = ", ".join(f"'{label}', {expr}" for label, expr in pairs)
    return f"stack({len(pairs)}, {body}) as ({names[0]}, {names[1]})"


def table_shape(df: DataFrame) -> DataFrame:
    """Row count and column count."""
    return df.agg(F.count(F.lit(1)).alias("n_rows")).withColumn("n_columns", F.lit(len(df.columns)).cast("int"))


def column_info(df: DataFrame) -> DataFrame:
    """Position, name, Spark SQL type and filled count of each column."""
    counts = df.agg(*[F.count(F.col(f"`{c}`")).alias(f"c{i}") for i, c in enumerate(df.columns)])
    rows = [
        f"{i}, '{f.name}', '{f.dataType.simpleString()}', c{i}"
        for i, f in enumerate(df.schema.fields)
    ]
    expr = f"stack({len(rows)}, {', '.join(rows)}) as (position, column_name, dtype, non_null)"
    return counts.selectExpr(expr).select(
        F.col("position").cast("int"), "column_name", "dtype", F.col("non_null").cast("bigint")
    )


def null_counts(df: DataFrame) -> DataFrame:
    """Missing values per column: null, or NaN in a floating column."""
    exprs = []
    for i, f in enumerate(df.schema.fields):
        c = F.col(f"`{f.name}`")
        missing = c.isNull()
        if isinstance(f.dataType, (T.DoubleType, T.FloatType)):
            missing = missing | F.isnan(c)
        exprs.append(F.count_if(missing).alias(f"n{i}"))
    wide = df.agg(*exprs)
    return wide.selectExpr(_stack([(f.name, f"n{i}") for i, f in enumerate(df.schema.fields)], ("column_name", "n_null")))


def duplicate_count(raw: DataFrame, columns: list[str] = EXPORT_COLUMNS) -> DataFrame:
    """Surplus copies of rows, equal in the given columns (null equals null)."""
    groups = raw.groupBy(*columns).agg(F.count(F.lit(1)).alias("copies"))
    return groups.agg(F.coalesce(F.sum(F.col("copies") - 1), F.lit(0).cast("bigint")).alias("n_duplicates"))


def describe_numeric(df: DataFrame) -> DataFrame:
    """Count, mean, sample deviation, extremes and interpolated quartiles of
    every numeric column, over values that are neither null nor NaN.

    Moments come from one wide aggregate.  The quartiles come from the exact,
    bounded-memory rank selection in ``quantiles`` over a union of one
    (column_name, value) select per column: the selection filters on the
    column name, which prunes whole union branches, so a pass reads only the
    columns that still have open targets.  Only one summary row per column
    and one row per target and pass reach the driver.
    """
    spark = df.sparkSession
    numeric = [
        f.name for f in df.schema.fields
        if isinstance(f.dataType, (T.LongType, T.IntegerType, T.ShortType, T.DoubleType, T.FloatType))
    ]

    def present(c):
        v = F.col(f"`{c}`").cast("double")
        return F.when(v.isNotNull() & ~F.isnan(v), v)

    wide = df.agg(
        *[
            agg(present(c)).alias(f"{name}_{i}")
            for i, c in enumerate(numeric)
            for name, agg in (("count", F.count), ("mean", F.avg), ("std", F.stddev_samp), ("min", F.min), ("max", F.max))
        ]
    ).first()
    moments = {
        c: {name: wide[f"{name}_{i}"] for name in ("count", "mean", "std", "min", "max")} for i, c in enumerate(numeric)
    }
    branches = [
        df.select(F.lit(c).alias("column_name"), present(c).alias("value")).where(F.col("value").isNotNull())
        for c in numeric
    ]
    long = reduce(lambda a, b: a.unionByName(b), branches)
    counts = {c: moments[c]["count"] for c in numeric}
    q = interpolated_quantiles(
        long, "column_name", "value", QUARTILES, counts,
        {c: moments[c]["min"] for c in numeric}, {c: moments[c]["max"] for c in numeric},
    )
    rows = [
        (c, counts[c], moments[c]["mean"], moments[c]["std"], moments[c]["min"],
         q[(c, 0.25)], q[(c, 0.5)], q[(c, 0.75)], moments[c]["max"])
        for c in numeric
    ]
    schema = (
        "column_name string, count bigint, mean double, std double, min double, "
        "p25 double, p50 double, p75 double, max double"
    )
    return spark.createDataFrame(rows, schema)


def preview_rows(df: DataFrame, n: int = 5, order_by: list[str] | None = None) -> DataFrame:
    """The first n rows in a fixed order, all columns ascending by default.

    Sort and limit stay adjacent, so Spark plans a top-k per partition
    instead of a full sort.
    """
    keys = order_by or df.columns
    return df.orderBy(*[F.col(f"`{c}`").asc_nulls_first() for c in keys]).limit(n)


# Check SQL (DuckDB dialect) over the raw feed, used by the tests.

_DUCKDB_TYPE_NAMES = (
    "CASE data_type WHEN 'BIGINT' THEN 'bigint' WHEN 'VARCHAR' THEN 'string' "
    "WHEN 'DOUBLE' THEN 'double' WHEN 'TIMESTAMP WITH TIME ZONE' THEN 'timestamp' "
    "ELSE lower(data_type) END"
)

TABLE_SHAPE_SQL = """
    SELECT count(*) AS n_rows,
           (SELECT CAST(count(*) AS INTEGER) FROM information_schema.columns
            WHERE table_name = 'pos_transactions') AS n_columns
    FROM pos_transactions
"""

COLUMN_INFO_SQL = f"""
    WITH c AS (
      UNPIVOT (SELECT count(COLUMNS(*)) FROM pos_transactions)
      ON COLUMNS(*) INTO NAME column_name VALUE non_null
    )
    SELECT CAST(i.ordinal_position - 1 AS INTEGER) AS position, i.column_name,
           {_DUCKDB_TYPE_NAMES} AS dtype, CAST(c.non_null AS BIGINT) AS non_null
    FROM information_schema.columns i JOIN c USING (column_name)
    WHERE i.table_name = 'pos_transactions'
"""

_RAW_DOUBLES = ("quantity", "rating", "profit_margin")
_RAW_COLUMNS = (
    "invoice_id", "Branch", "City", "category", "unit_price", "quantity", "date", "time",
    "payment_method", "rating", "profit_margin", "source_file", "received_at",
)

NULL_COUNTS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{c}' AS column_name, count(*) FILTER (WHERE \"{c}\" IS NULL"
    + (f" OR isnan(\"{c}\")" if c in _RAW_DOUBLES else "")
    + ") AS n_null FROM pos_transactions"
    for c in _RAW_COLUMNS
)

DUPLICATE_COUNT_SQL = """
    SELECT CAST(coalesce(sum(n - 1), 0) AS BIGINT) AS n_duplicates
    FROM (SELECT count(*) AS n FROM pos_transactions
          GROUP BY invoice_id, Branch, City, category, unit_price, quantity, date, time,
                   payment_method, rating, profit_margin)
"""

DESCRIBE_NUMERIC_SQL = "\nUNION ALL\n".join(
    f"""SELECT '{c}' AS column_name, count(v) AS count, avg(v) AS mean, stddev_samp(v) AS std,
           min(v) AS min, quantile_cont(v, 0.25) AS p25, quantile_cont(v, 0.5) AS p50,
           quantile_cont(v, 0.75) AS p75, max(v) AS max
    FROM (SELECT CAST({c} AS DOUBLE) AS v FROM pos_transactions
          WHERE {c} IS NOT NULL AND NOT isnan(CAST({c} AS DOUBLE)))"""
    for c in ("invoice_id", "quantity", "rating", "profit_margin")
)
