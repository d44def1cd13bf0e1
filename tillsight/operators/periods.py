"""Category figures for any period, from small parts stored per day.

A part holds counts, sums and two sketches: one that estimates how many different
stores there are, and one that knows prices by rank.  Sketches of several days merge
into that of the whole, so a month or a year costs a few parts and no sales are read.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

#: Size of the store sketch (2**12 registers, a standard error of 1.6%) and of the price sketch.
STORE_SKETCH, PRICE_SKETCH = 12, 1000
PERIODS = ("month", "quarter", "year")


def daily_parts(sales: DataFrame) -> DataFrame:
    """One part per category and sale day."""
    return sales.groupBy("category", "date").agg(
        F.count(F.lit(1)).alias("n_lines"),
        F.sum("total").alias("revenue"),
        F.hll_sketch_agg("branch", STORE_SKETCH).alias("stores"),
        F.kll_sketch_agg_double("unit_price", PRICE_SKETCH).alias("prices"),
    )


def load_parts(sales: DataFrame, path: str) -> None:
    """Store the parts of all days in ``sales``, in place of earlier ones of these days.

    Nothing is deleted: parts carry the moment they were loaded, and of each day those
    loaded last count.  Hand over whole days.
    """
    daily_parts(sales).withColumn("loaded_at", F.current_timestamp()).write.mode("append").parquet(path)


def current_parts(spark: SparkSession, path: str) -> DataFrame:
    """The newest parts of every day."""
    parts = spark.read.parquet(path)
    newest = parts.groupBy("date").agg(F.max("loaded_at").alias("loaded_at"))
    return parts.join(newest, ["date", "loaded_at"], "left_semi")


def category_period_summary(parts: DataFrame) -> DataFrame:
    """Lines, revenue, selling stores and price quartiles per category and month, quarter and year."""
    periods = F.array(*[F.struct(F.lit(p).alias("period_type"), F.trunc("date", p).alias("period_start")) for p in PERIODS])
    merged = parts.select("*", F.inline(periods)).groupBy("category", "period_type", "period_start").agg(
        F.sum("n_lines").alias("n_lines"), F.sum("revenue").alias("revenue"), F.hll_union_agg("stores").alias("stores"), F.kll_merge_agg_double("prices", PRICE_SKETCH).alias("prices")
    )
    quartiles = [F.kll_sketch_get_quantile_double("prices", F.lit(q)).alias(name) for q, name in ((0.25, "price_q1"), (0.5, "price_median"), (0.75, "price_q3"))]
    return merged.select("category", "period_type", "period_start", "n_lines", "revenue", F.hll_sketch_estimate("stores").alias("n_branches"), *quartiles)
