"""How soon customers order again, with those who haven't yet counted rightly."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def time_to_next_order(orders: DataFrame, customer: str = "o_custkey", day: str = "o_orderdate") -> DataFrame:
    """Share of customers who are back within so many days of an order.

    One row per number of days after which someone came back.  ``n_waiting`` counts the
    orders that had waited that long for the next, ``n_returned`` those whose next order
    came on that very day.  An order without a next one counts as waiting up to the last
    day in the table and not beyond, so recent orders don't pass for lost customers.

    Several orders of a customer on one day are one; so a customer never has more rows
    than the table has days, and neither has the result.
    """
    days = orders.where(F.col(customer).isNotNull() & F.col(day).isNotNull()).select(F.col(customer).alias("customer"), F.to_date(day).alias("day")).distinct()
    end = days.agg(F.max("day")).first()[0]
    following = F.lead("day").over(Window.partitionBy("customer").orderBy("day"))
    waits = days.withColumn("next", following).select(F.datediff(F.coalesce("next", F.lit(end)), "day").alias("days"), F.col("next").isNotNull().cast("long").alias("back"))
    by_days = waits.groupBy("days").agg(F.count(F.lit(1)).alias("n"), F.sum("back").alias("n_returned"))
    # From here on there is one row per number of days, so one task is enough.
    longer = Window.partitionBy(F.lit(0)).orderBy(F.desc("days")).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    shorter = Window.partitionBy(F.lit(0)).orderBy("days").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    waiting = by_days.withColumn("n_waiting", F.sum("n").over(longer)).where("n_returned > 0")
    still_away = F.product(1 - F.col("n_returned") / F.col("n_waiting")).over(shorter)
    return waiting.select("days", "n_waiting", "n_returned", (1 - still_away).alias("share_returned"))


# Check SQL (DuckDB dialect), used by the tests.

TIME_TO_NEXT_ORDER_SQL = """
    WITH d AS (SELECT DISTINCT o_custkey AS c, o_orderdate::DATE AS day FROM orders WHERE o_custkey IS NOT NULL AND o_orderdate IS NOT NULL),
    w AS (
      SELECT coalesce(lead(day) OVER (PARTITION BY c ORDER BY day), (SELECT max(day) FROM d)) - day AS days,
             lead(day) OVER (PARTITION BY c ORDER BY day) IS NOT NULL AS back
      FROM d
    ), t AS (
      SELECT days, (SELECT count(*) FROM w o WHERE o.days >= w.days) AS n_waiting, count(*) AS n_returned
      FROM w WHERE back GROUP BY days
    )
    SELECT CAST(days AS INTEGER) AS days, n_waiting, n_returned,
           1 - product(1 - n_returned / n_waiting) OVER (ORDER BY days) AS share_returned
    FROM t
"""
