"""The coming week's sales for the chain, its stores and its categories, in figures that add up."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillsight.functions.calendar import week_label
from tillsight.session import materialize

#: Weeks that tell how large a series is at present.
RECENT_WEEKS = 52
#: Weights of the newest week to choose from.  Small ones only, as the last week may be a part of one.
SMOOTHING = np.array([0.05, 0.1, 0.15, 0.2, 0.25, 0.3])


def smoothed_forecasts(series: np.ndarray) -> np.ndarray:
    """Next value of every row by exponential smoothing, each with the weight that would have done best."""
    level = np.repeat(series[:, :8].mean(axis=1)[:, None], len(SMOOTHING), axis=1)
    errors = np.zeros_like(level)
    for week in series.T:
        off = week[:, None] - level
        errors += off * off
        level = level + SMOOTHING * off
    return level[np.arange(len(series)), errors.argmin(axis=1)]


def reconciled_forecast(sales: DataFrame) -> DataFrame:
    """One row per series: its own forecast, and one with which stores and categories add up to the chain.

    Forecasts are changed as little as possible, large series rather than small ones:
    the least sum of squared changes, each divided by the series' recent sales.  For
    that, all stores move by one multiple of their recent sales, and so do all
    categories; the two multiples follow from the levels' sums alone.
    """
    weekly = sales.groupBy("branch", "category", week_label("date").alias("week")).agg(F.sum("total").alias("total"))
    kinds = F.array(*[F.struct(F.lit(level).alias("level"), name.alias("name")) for level, name in (("total", F.lit("all")), ("branch", F.col("branch")), ("category", F.col("category")))])
    totals = weekly.select(F.inline(kinds), "week", "total").groupBy("level", "name", "week").agg(F.sum("total").alias("total"))
    totals = materialize(totals, "weekly_series")
    first, last = totals.agg(F.min("week"), F.max("week")).first()
    n_weeks = (last - first).days // 7 + 1 if first else 1
    in_weeks = F.floor(F.datediff("week", F.lit(first)) / 7).cast("int").alias("week")
    series = totals.groupBy("level", "name").agg(F.collect_list(F.struct(in_weeks, "total")).alias("s")).select("level", "name", "s.week", "s.total")

    def forecast(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = np.zeros((batch.num_rows, n_weeks))
            row = np.repeat(np.arange(batch.num_rows), batch.column(2).value_lengths().to_numpy())
            values[row, batch.column(2).flatten().to_numpy()] = batch.column(3).flatten().to_numpy()
            recent = np.abs(values[:, -RECENT_WEEKS:]).mean(axis=1)
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(recent), pa.array(smoothed_forecasts(values))], ["level", "name", "recent_sales", "base_forecast"])

    own = materialize(series.mapInArrow(forecast, "level string, name string, recent_sales double, base_forecast double"), "own_forecasts")
    sums = {r.level: (r.recent, r.base) for r in own.groupBy("level").agg(F.sum("recent_sales").alias("recent"), F.sum("base_forecast").alias("base")).collect()}
    (chain, base), (stores, of_stores), (categories, of_categories) = (sums.get(level, (0.0, 0.0)) for level in ("total", "branch", "category"))
    # Stores' sum + a * stores = categories' sum + b * categories = chain's forecast - (a + b) * chain.
    a, b = np.linalg.lstsq(np.array([[stores + chain, chain], [chain, categories + chain]]), np.array([base - of_stores, base - of_categories]), rcond=None)[0].tolist()
    share = F.when(F.col("level") == "branch", a).when(F.col("level") == "category", b).otherwise(-(a + b))
    return own.select("level", "name", F.date_add(F.lit(last), 7).alias("date"), "recent_sales", "base_forecast", (F.col("base_forecast") + share * F.col("recent_sales")).alias("forecast"))
