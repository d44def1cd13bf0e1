"""Lasting shifts of each store's share in the chain's revenue."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillsight.functions.sizing import broadcast_if_small
from tillsight.session import materialize

#: Months that a share must last to count as a level of its own.
LEAST_MONTHS = 6


def best_runs(series: np.ndarray, least: int = LEAST_MONTHS) -> list[np.ndarray]:
    """Where the runs of each row begin, so that the rows' costs are least.

    The cost is the squared deviation from each run's mean plus a price per cut, which
    grows with how much neighbouring values differ.  For each number of cuts the best
    runs up to every column are built on the best ones with a cut less, for all rows
    together; of equal costs the fewest cuts win.
    """
    rows, n = series.shape
    if n < 2 * least:
        return [np.zeros(1, np.int64)] * rows
    price = np.log(n) * np.square(np.diff(series, axis=1)).mean(axis=1)
    centred = series - series.mean(axis=1, keepdims=True)
    sums, squares = (np.concatenate([np.zeros((rows, 1)), np.cumsum(x, axis=1)], axis=1) for x in (centred, centred * centred))

    def deviation(first: np.ndarray, last: int) -> np.ndarray:
        inner = sums[:, [last]] - sums[:, first]
        return np.maximum(squares[:, [last]] - squares[:, first] - inner * inner / (last - first), 0)

    most = n // least - 1
    best = np.full((most + 1, rows, n + 1), np.inf)
    begins = np.zeros((most + 1, rows, n + 1), np.int64)
    for last in range(least, n + 1):
        best[0, :, last] = deviation(np.array([0]), last)[:, 0]
        first = np.arange(least, last - least + 1)
        if len(first):
            own = deviation(first, last)
            for cuts in range(1, min(most, last // least - 1) + 1):
                cost = best[cuts - 1][:, first] + own
                chosen = cost.argmin(axis=1)
                best[cuts, :, last], begins[cuts, :, last] = cost[np.arange(rows), chosen], first[chosen]
    totals = best[:, :, n] + price * np.arange(most + 1)[:, None]
    allowed = totals.min(axis=0) * (1 + 1e-9) + 1e-15 * np.square(series).sum(axis=1)
    out = []
    for row, cuts in enumerate((totals <= allowed).argmax(axis=0)):
        found, last = [], n
        for k in range(cuts, 0, -1):
            last = begins[k, row, last]
            found.append(last)
        out.append(np.array([0, *reversed(found)], np.int64))
    return out


def branch_share_shifts(sales: DataFrame, least: int = LEAST_MONTHS) -> DataFrame:
    """One row per store and run of months in which its share of revenue kept a level.

    Months without sales count as 0.  ``change`` is the step from the level before.
    A store's series is as long as the sales go back, so each is one short list, and
    tasks cut many of them at once.
    """
    month = (F.year("date") * 12 + F.month("date") - 1).alias("month")
    monthly = materialize(sales.groupBy("branch", month).agg(F.sum("total").alias("total")), "branch_months")
    chain = monthly.groupBy("month").agg(F.sum("total").alias("chain"))
    first, last = monthly.agg(F.min("month"), F.max("month")).first()
    n = (last or 0) - (first or 0) + 1
    shares = monthly.join(broadcast_if_small(chain), "month").withColumn("share", F.coalesce(F.try_divide("total", "chain"), F.lit(0.0)))
    series = shares.groupBy("branch").agg(F.collect_list(F.struct("month", "share")).alias("s")).select("branch", "s.month", "s.share")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = np.zeros((batch.num_rows, n))
            row = np.repeat(np.arange(batch.num_rows), batch.column(1).value_lengths().to_numpy())
            values[row, batch.column(1).flatten().to_numpy() - (first or 0)] = batch.column(2).flatten().to_numpy()
            runs = best_runs(values, least)
            owner = np.repeat(np.arange(len(runs)), [len(r) for r in runs])
            begins = np.concatenate([*runs, np.empty(0, np.int64)])
            ends = np.concatenate([*[np.append(r[1:], n) for r in runs], np.empty(0, np.int64)]).astype(np.int64)
            means = np.array([values[i, a:b].mean() for i, a, b in zip(owner, begins, ends)], float)
            change = pa.array(np.diff(means, prepend=0.0), mask=begins == 0)
            yield pa.RecordBatch.from_arrays([batch.column(0).take(pa.array(owner)), pa.array(begins + (first or 0)), pa.array(ends - 1 + (first or 0)), pa.array(means), change], ["branch", "begins", "ends", "share", "change"])

    as_date = lambda c: F.make_date(F.floor(F.col(c) / 12).cast("int"), (F.col(c) % 12 + 1).cast("int"), F.lit(1))
    found = series.mapInArrow(cut, "branch string, begins long, ends long, share double, change double")
    return found.select("branch", as_date("begins").alias("start_month"), as_date("ends").alias("end_month"), "share", "change")
