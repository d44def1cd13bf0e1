"""Exact order statistics with bounded memory, by histogram narrowing.

Spark's exact ``percentile`` keeps a map of every distinct value of a group in
one task, which is fine for ratings but not for an identifier column at
scale.  Here each pass counts the candidate values of every target in a fixed
number of equal-width buckets (one distributed aggregate with map-side
combine), and only the bucket holding the wanted rank survives to the next
pass.  Each pass shrinks a target's value range by the bucket count, so two
or three passes pin the exact value.  Only one row per target and pass
reaches the driver.
"""

from __future__ import annotations

import math
import sys

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillsight.functions.sizing import broadcast_if_small

BUCKETS = 65536


def select_ranks(
    values: DataFrame, key: str, value: str, targets: list[tuple], buckets: int = BUCKETS, weight: str | None = None
) -> dict:
    """Values at given 0-based ranks within each key's sorted values.

    ``values`` has one row per observation with columns ``key`` and
    ``value`` (no nulls or NaN), or, with ``weight``, one row per distinct
    value carrying its number of observations.  ``targets`` lists ``(key_value, rank,
    low, high)`` where ``low``/``high`` are the key's minimum and maximum.
    Returns ``{(key_value, rank): value}``.

    Each pass counts every open target's candidates per bucket, then a
    running sum over each target's buckets (a window over at most
    ``buckets`` histogram rows, never over the observations) picks the one
    bucket holding the wanted rank; only that row per target is collected.
    """
    spark = values.sparkSession
    state = {}
    for key_value, rank, low, high in targets:
        state[(key_value, rank)] = [float(low), float(high), 0]
    while True:
        open_targets = [(k, r, a, b, below) for (k, r), (a, b, below) in state.items() if a < b]
        if not open_targets:
            break
        spec = spark.createDataFrame(
            [(i, k, a, b, r - below) for i, (k, r, a, b, below) in enumerate(open_targets)],
            f"_qt int, _qk {dict(values.dtypes)[key]}, _qa double, _qb double, _qr long",
        )
        v = F.col(value).cast("double")
        # Infinite values have buckets of their own at both ends.  Halved bounds keep the
        # width of any finite range finite.
        half_low = F.greatest("_qa", F.lit(-sys.float_info.max)) / 2
        half_width = F.least("_qb", F.lit(sys.float_info.max)) / 2 - half_low
        inner = F.least(F.floor(F.try_divide(v / 2 - half_low, half_width) * buckets).cast("int"), F.lit(buckets - 1))
        bucket = F.when(v == -math.inf, -1).when(v == math.inf, buckets).otherwise(F.coalesce(inner, F.lit(0)))
        open_keys = sorted({k for k, *_ in open_targets}, key=str)
        hist = (
            # One row per open target: broadcast unless there are very many keys.
            values.where(F.col(key).isin(open_keys))
            .join(broadcast_if_small(spec, known_rows=len(open_targets)), (F.col(key) == F.col("_qk")) & v.between(F.col("_qa"), F.col("_qb")))
            .groupBy("_qt", "_qr", bucket.alias("_bucket"))
            .agg(
                (F.sum(weight) if weight else F.count(F.lit(1))).alias("n"),
                F.min(v).alias("lo"),
                F.max(v).alias("hi"),
            )
        )
        running = F.sum("n").over(
            Window.partitionBy("_qt").orderBy("_bucket").rowsBetween(Window.unboundedPreceding, Window.currentRow)
        )
        chosen = (
            hist.withColumn("_upto", running)
            .where((F.col("_upto") - F.col("n") <= F.col("_qr")) & (F.col("_qr") < F.col("_upto")))
            .select("_qt", "lo", "hi", (F.col("_upto") - F.col("n")).alias("skipped"))
            .collect()
        )
        for row in chosen:
            k, r, a, b, below = open_targets[row["_qt"]]
            if (row["lo"], row["hi"]) == (a, b):
                raise ArithmeticError(f"the values between {a} and {b} can't be told apart")
            state[(k, r)] = [row["lo"], row["hi"], below + row["skipped"]]
    return {target: a for target, (a, b, below) in state.items()}


def interpolated_quantiles(
    values: DataFrame,
    key: str,
    value: str,
    probs: list[float],
    counts: dict,
    lows: dict,
    highs: dict,
    weight: str | None = None,
) -> dict:
    """Quantiles by linear interpolation between closest ranks (position
    ``p * (n - 1)``), per key.  Returns ``{(key_value, p): quantile}``."""
    wanted = set()
    for k, n in counts.items():
        if not n:
            continue
        for p in probs:
            pos = p * (n - 1)
            wanted.add((k, math.floor(pos)))
            wanted.add((k, math.ceil(pos)))
    at = select_ranks(values, key, value, [(k, r, lows[k], highs[k]) for k, r in sorted(wanted, key=str)], weight=weight)
    out = {}
    for k, n in counts.items():
        for p in probs:
            if not n:
                out[(k, p)] = None
                continue
            pos = p * (n - 1)
            lo, hi = at[(k, math.floor(pos))], at[(k, math.ceil(pos))]
            part = pos - math.floor(pos)
            out[(k, p)] = lo if lo == hi or not part else lo + (hi - lo) * part
    return out
