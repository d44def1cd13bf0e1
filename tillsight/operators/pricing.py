"""Price scenarios: project volume and revenue under linear price elasticity."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillsight.functions.sizing import broadcast_if_small


def category_price_baseline(sales: DataFrame) -> DataFrame:
    """Plain mean price, units and revenue per category."""
    return sales.groupBy("category").agg(
        F.avg("unit_price").alias("avg_price"),
        F.sum("quantity").alias("total_qty"),
        F.sum("total").alias("current_rev"),
    )


def price_scenarios(
    sales: DataFrame, elasticities: DataFrame, changes: range | list[int] = range(-20, 21)
) -> DataFrame:
    """Projected price, units and revenue per category for each whole-percent
    price change.

    With p = change / 100 and q = p x elasticity, price scales by (1 + p),
    quantity by (1 + q) and revenue by both.  Only categories spelled exactly
    as in the elasticity table are projected.  The elasticity lookup and the
    list of changes are small inputs, broadcast after a size check; the facts
    are reduced to one row per category before the join.
    """
    spark = sales.sparkSession
    values = [int(c) for c in changes]
    steps = spark.range(len(values)).select(
        F.element_at(F.array(*[F.lit(v) for v in values]), (F.col("id") + 1).cast("int")).alias("price_change_pct")
    )
    base = category_price_baseline(sales).join(broadcast_if_small(elasticities), "category")
    p = F.col("price_change_pct") / 100.0
    q = p * F.col("elasticity")
    proj_qty = F.col("total_qty") * (1 + q)
    proj_rev = F.col("current_rev") * (1 + p) * (1 + q)
    return base.crossJoin(broadcast_if_small(steps, known_rows=len(values))).select(
        "category",
        "price_change_pct",
        "elasticity",
        (F.abs("elasticity") > 1).alias("is_elastic"),
        (F.col("avg_price") * (1 + p)).alias("proj_price"),
        proj_qty.alias("proj_qty"),
        proj_qty.cast("bigint").alias("proj_units"),
        proj_rev.alias("proj_rev"),
        (proj_qty - F.col("total_qty")).alias("qty_diff"),
        (proj_rev - F.col("current_rev")).alias("rev_diff"),
        (q * 100).alias("qty_change_pct"),
        F.try_divide((proj_rev - F.col("current_rev")) * 100, F.col("current_rev")).alias("rev_change_pct"),
    )


# Check SQL (DuckDB dialect), used by the tests; ``{clean}`` stands for
# the clean rows.

CATEGORY_PRICE_BASELINE_SQL = """
    SELECT category, avg(unit_price) AS avg_price, sum(quantity) AS total_qty, sum(total) AS current_rev
    FROM ({clean}) GROUP BY category
"""

PRICE_SCENARIOS_SQL = f"""
    WITH b AS ({CATEGORY_PRICE_BASELINE_SQL}),
    s AS (
      SELECT b.*, e.elasticity, CAST(c AS INTEGER) AS price_change_pct,
             c / 100.0 AS p, c / 100.0 * e.elasticity AS q
      FROM b JOIN category_elasticity e USING (category), range(-20, 21) t(c)
    )
    SELECT category, price_change_pct, elasticity, abs(elasticity) > 1 AS is_elastic,
           avg_price * (1 + p) AS proj_price, total_qty * (1 + q) AS proj_qty,
           CAST(trunc(total_qty * (1 + q)) AS BIGINT) AS proj_units,
           current_rev * (1 + p) * (1 + q) AS proj_rev,
           total_qty * (1 + q) - total_qty AS qty_diff,
           current_rev * (1 + p) * (1 + q) - current_rev AS rev_diff,
           100 * q AS qty_change_pct,
           CASE WHEN current_rev = 0 THEN NULL
                ELSE 100 * (current_rev * (1 + p) * (1 + q) - current_rev) / current_rev END AS rev_change_pct
    FROM s
"""
