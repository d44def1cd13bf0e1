"""How the figures of closed months change as late arrivals and corrections come in."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _month_of(moment: Column) -> Column:
    """The first day of a moment's month in UTC, whatever the session's time zone."""
    return F.trunc(F.date_add(F.lit("1970-01-01").cast("date"), F.floor(F.unix_micros(moment) / 86_400_000_000).cast("int")), "month")


def restated_revenue(versions: DataFrame, raw: DataFrame) -> DataFrame:
    """Each sale month's revenue as it was known at the end of every month since.

    ``versions`` are those of ``invoice_history``; months run up to the last arrival in
    ``raw``.  A version counts from the month of its arrival up to the one before it was
    replaced.  So it is added in one month and taken away in another, and running sums
    over these few monthly changes give all figures; no version is copied per month.
    """
    last = raw.agg(F.max(_month_of(F.col("received_at"))).alias("last")).first()["last"]
    sale_month = F.trunc("date", "month")
    known, gone = F.greatest(_month_of(F.col("valid_from")), sale_month), _month_of(F.col("valid_to"))
    changes = F.array(F.struct(known.alias("known_month"), F.lit(1).alias("n")), F.struct(gone.alias("known_month"), F.lit(-1).alias("n")))
    # A version replaced before its sale month ends, or in the month of its arrival, is never seen.
    seen = gone.isNull() | (gone > known)
    monthly = (
        versions.select(sale_month.alias("sale_month"), "total", seen.alias("seen"), F.explode(changes).alias("c"))
        .where("c.known_month is not null")
        .groupBy("sale_month", "c.known_month")
        .agg(F.sum(F.when(F.col("seen"), F.col("c.n") * F.col("total")).otherwise(0.0)).alias("revenue"), F.sum(F.when(F.col("seen"), F.col("c.n")).otherwise(0)).alias("n_invoices"))
    )
    months = monthly.select("sale_month").distinct().withColumn("last", F.greatest("sale_month", F.lit(last)))
    every = months.select("sale_month", F.explode(F.sequence("sale_month", "last", F.expr("interval 1 month"))).alias("known_month"))
    so_far = Window.partitionBy("sale_month").orderBy("known_month")
    whole = Window.partitionBy("sale_month").orderBy("known_month").rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    counted = every.join(monthly, ["sale_month", "known_month"], "left").withColumn("n_invoices", F.coalesce(F.sum("n_invoices").over(so_far), F.lit(0)))
    revenue = F.when(F.col("n_invoices") == 0, 0.0).otherwise(F.sum("revenue").over(so_far))
    return counted.withColumn("revenue", revenue).select(
        "sale_month", "known_month", "revenue", "n_invoices", F.try_divide("revenue", F.last("revenue").over(whole)).alias("share_of_latest")
    )


# Check SQL (DuckDB dialect), used by the tests; ``{history}`` stands for the invoice versions.

RESTATED_REVENUE_SQL = """
    WITH v AS ({history}), latest AS (SELECT date_trunc('month', max(received_at))::DATE AS m FROM pos_transactions),
    months AS (
      SELECT s AS sale_month, unnest(generate_series(s, greatest(s, m), INTERVAL 1 MONTH))::DATE AS known_month
      FROM (SELECT DISTINCT date_trunc('month', date)::DATE AS s FROM v), latest
    ), known AS (
      SELECT sale_month, known_month, coalesce(sum(total), 0) AS revenue, count(total) AS n_invoices
      FROM months LEFT JOIN v ON date_trunc('month', date) = sale_month
           AND valid_from < known_month + INTERVAL 1 MONTH AND (valid_to IS NULL OR valid_to >= known_month + INTERVAL 1 MONTH)
      GROUP BY ALL
    )
    SELECT *, revenue / nullif(last_value(revenue) OVER (PARTITION BY sale_month ORDER BY known_month
                                                         ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING), 0) AS share_of_latest
    FROM known
"""
