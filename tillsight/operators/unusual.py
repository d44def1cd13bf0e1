"""Sale lines that are least like the others of their category, to look for till errors."""

from __future__ import annotations

from functools import reduce
from operator import add

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillsight.functions.sizing import broadcast_if_small
from tillsight.operators.quantiles import select_ranks
from tillsight.session import materialize

COMPARED = ("unit_price", "quantity", "rating", "profit_margin")


def with_unusualness(sales: DataFrame) -> DataFrame:
    """The rows with a ``score`` from 0 to 1 for how far they are from the middle of their category.

    In each compared column, a row's distance from the median is measured in mean
    distances of its category.  The four are averaged to d, and the score is d / (1 + d).
    """
    medians = sales.groupBy("category").agg(*[F.percentile_approx(c, 0.5, 100_000).cast("double").alias(f"_middle_{c}") for c in COMPARED])
    # Written down, as a sketch may come out otherwise when it is computed again.
    medians = materialize(medians, "category_medians")
    distance = {c: F.abs(F.col(c) - F.col(f"_middle_{c}")) for c in COMPARED}
    spread = sales.join(broadcast_if_small(medians), "category").groupBy("category").agg(*[F.avg(d).alias(f"_spread_{c}") for c, d in distance.items()])
    usual = materialize(spread.join(medians, "category"), "category_spreads")
    d = reduce(add, [F.coalesce(F.try_divide(distance[c], F.col(f"_spread_{c}")), F.lit(0.0)) for c in COMPARED]) / len(COMPARED)
    scored = sales.join(broadcast_if_small(usual), "category")
    # A distance beyond all measure counts as 1.
    return scored.select(*sales.columns, F.when(d < float("inf"), d / (1 + d)).otherwise(1.0).alias("score"))


def unusual_sales(sales: DataFrame, share: float = 0.001) -> DataFrame:
    """Per category the ``share`` of its rows, rounded up, with the highest scores.

    The score at which to cut is found by counting, so no task sorts a category.  Of
    the rows at the cut, as many as are needed stay.  ``sales`` is read several times;
    hand over a written table.
    """
    scored = with_unusualness(sales)
    counts = scored.groupBy("category").agg(F.count(F.lit(1)).alias("n"), F.min("score").alias("low"), F.max("score").alias("high")).collect()
    wanted = {r.category: -int(-r.n * share // 1) for r in counts}
    at = select_ranks(scored, "category", "score", [(r.category, r.n - wanted[r.category], r.low, r.high) for r in counts])
    if not at:
        return scored
    cuts = sales.sparkSession.createDataFrame([(category, cut, wanted[category]) for (category, _), cut in at.items()], "category string, _cut double, _wanted long")
    top = materialize(scored.join(broadcast_if_small(cuts, known_rows=len(at)), "category").where("score >= _cut"), "unusual_sales")
    above = top.where("score > _cut").groupBy("category").agg(F.count(F.lit(1)).alias("_above"))
    missing = top.where("score = _cut").join(broadcast_if_small(above), "category", "left").withColumn("_missing", F.col("_wanted") - F.coalesce("_above", F.lit(0)))
    # The constant bound lets every task drop surplus rows before they meet.
    place = F.row_number().over(Window.partitionBy("category").orderBy("_cut"))
    at_cut = missing.withColumn("_place", place).where((F.col("_place") <= max(wanted.values())) & (F.col("_place") <= F.col("_missing")))
    columns = [*sales.columns, "score"]
    return top.where("score > _cut").select(*columns).unionByName(at_cut.select(*columns))
