"""Figures behind the dashboard's overview page, one DataFrame per panel."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillsight.functions.calendar import WEEKDAY_NAMES
from tillsight.functions.sizing import broadcast_if_small


def date_bounds(sales: DataFrame) -> DataFrame:
    """First and last sale date; both null when there are no rows."""
    return sales.agg(F.min("date").alias("min_date"), F.max("date").alias("max_date"))


def dimension_values(sales: DataFrame, cols: tuple[str, ...] = ("category", "payment_method")) -> DataFrame:
    """Distinct values of each listed column, as (dimension, value) rows.

    One scan emits a (dimension, value) pair per column per row and one
    distinct removes repeats, partially on each executor before the shuffle.
    """
    pairs = F.array(*[F.struct(F.lit(c).alias("dimension"), F.col(c).alias("value")) for c in cols])
    return sales.select(F.inline(pairs)).distinct()


def sales_kpis(sales: DataFrame) -> DataFrame:
    """Revenue, profit, mean rating and transaction count."""
    return sales.agg(
        F.sum("total").alias("total_sales"),
        F.sum(F.col("total") * F.col("profit_margin")).alias("total_profit"),
        F.avg("rating").alias("avg_rating"),
        F.count(F.lit(1)).alias("num_transactions"),
    )


def monthly_revenue(sales: DataFrame) -> DataFrame:
    """Revenue per calendar month from the first to the last month, empty
    months as zero, labelled by the month's last day.

    The facts are reduced to one row per month; those few rows (one per month
    of the span, however many sales there are) are gathered into one map
    alongside the span's ends, and the calendar is generated from the span
    with ``sequence``.  The monthly aggregate is used once, so the facts are
    read once.
    """
    monthly = sales.groupBy(F.last_day("date").alias("month_end")).agg(F.sum("total").alias("total"))
    span = monthly.agg(
        F.min("month_end").alias("lo"),
        F.max("month_end").alias("hi"),
        F.map_from_entries(F.collect_list(F.struct("month_end", "total"))).alias("totals"),
    )
    months = span.select(
        F.explode(F.sequence(F.trunc("lo", "month"), F.trunc("hi", "month"), F.expr("INTERVAL 1 MONTH"))).alias("start"),
        "totals",
    )
    return months.select(
        F.last_day("start").alias("month_end"),
        F.coalesce(F.col("totals")[F.last_day("start")], F.lit(0.0)).alias("total"),
    )


def payment_revenue_share(sales: DataFrame) -> DataFrame:
    """Revenue per payment method and its share of all revenue."""
    per_method = sales.groupBy("payment_method").agg(F.sum("total").alias("total"))
    grand = per_method.agg(F.sum("total").alias("_grand"))
    # One row: the grand total of the per-method aggregate.
    return per_method.crossJoin(broadcast_if_small(grand, known_rows=1)).select(
        "payment_method", "total", F.try_divide(F.col("total"), F.col("_grand")).alias("share")
    )


def category_revenue(sales: DataFrame) -> DataFrame:
    """Revenue per category, smallest first."""
    return sales.groupBy("category").agg(F.sum("total").alias("total")).orderBy("total", "category")


def weekday_revenue(sales: DataFrame) -> DataFrame:
    """Revenue per weekday, always seven rows from Monday (0); a day without
    sales has a null total."""
    spark = sales.sparkSession
    names = F.array(*[F.lit(n) for n in WEEKDAY_NAMES])
    days = spark.range(7).select(
        F.col("id").cast("int").alias("day_index"), F.element_at(names, (F.col("id") + 1).cast("int")).alias("day_name")
    )
    per_day = sales.groupBy(F.weekday("date").alias("day_index")).agg(F.sum("total").alias("total"))
    # At most seven totals: the small side of the join is broadcast.
    return days.join(broadcast_if_small(per_day, known_rows=7), "day_index", "left").select("day_index", "day_name", "total").orderBy("day_index")


def category_performance(sales: DataFrame) -> DataFrame:
    """Revenue and plain mean margin per category, largest revenue first."""
    return (
        sales.groupBy("category")
        .agg(F.sum("total").alias("total_revenue"), F.avg("profit_margin").alias("avg_profit_margin"))
        .orderBy(F.col("total_revenue").desc(), "category")
    )


def dashboard_overview(sales: DataFrame) -> DataFrame:
    """All overview panels as one long table: (panel, label, measure, value).

    ``sales`` is the already filtered selection.  One ``GROUPING SETS``
    aggregate computes the headline figures, the monthly, payment-method and
    category totals in a single pass over the selection (one shuffle of
    partial aggregates); each resulting row then emits its panel entries.
    The grand-total row also emits a zero for every month of the span, so a
    final sum over the small result fills empty months.
    """
    base = sales.select(
        F.last_day("date").alias("month_end"),
        "payment_method",
        "category",
        "total",
        (F.col("total") * F.col("profit_margin")).alias("profit"),
        "rating",
    )
    sets = base.groupingSets([[], ["month_end"], ["payment_method"], ["category"]], "month_end", "payment_method", "category")
    agg = sets.agg(
        F.sum("total").alias("t"),
        F.sum("profit").alias("p"),
        F.avg("rating").alias("r"),
        F.count(F.lit(1)).alias("n"),
        F.min("month_end").alias("lo"),
        F.max("month_end").alias("hi"),
        F.grouping_id().alias("gid"),
    )
    # grouping_id bits follow the column order (month_end, payment_method,
    # category); a set's own column is the 0 bit.
    is_total, is_month, is_payment, is_category = (F.col("gid") == g for g in (7, 3, 5, 6))
    grand = F.max(F.when(is_total, F.col("t"))).over(Window.partitionBy())

    def entry(panel, label, measure, value):
        return F.struct(
            F.lit(panel).alias("panel"), label.cast("string").alias("label"),
            F.lit(measure).alias("measure"), value.cast("double").alias("value"),
        )

    none = F.lit(None).cast("string")
    empty_months = F.transform(
        F.sequence(F.trunc("lo", "month"), F.trunc("hi", "month"), F.expr("INTERVAL 1 MONTH")),
        lambda m: entry("monthly_revenue", F.last_day(m), "total", F.lit(0.0)),
    )
    entries = (
        F.when(
            is_total,
            F.concat(
                F.array(
                    entry("kpi", none, "total_sales", F.col("t")),
                    entry("kpi", none, "total_profit", F.col("p")),
                    entry("kpi", none, "avg_rating", F.col("r")),
                    entry("kpi", none, "num_transactions", F.col("n")),
                ),
                F.coalesce(empty_months, F.array().cast("array<struct<panel:string,label:string,measure:string,value:double>>")),
            ),
        )
        .when(is_month, F.array(entry("monthly_revenue", F.col("month_end"), "total", F.col("t"))))
        .when(
            is_payment,
            F.array(
                entry("payment_revenue", F.col("payment_method"), "total", F.col("t")),
                entry("payment_revenue", F.col("payment_method"), "share", F.try_divide(F.col("t"), F.col("_grand"))),
            ),
        )
        .when(is_category, F.array(entry("category_revenue", F.col("category"), "total", F.col("t"))))
    )
    # The window spans the few aggregated rows, not the facts.
    rows = agg.withColumn("_grand", grand).select(F.inline(entries))
    # Only the month rows meet their zero entries; all other keys are unique.
    return rows.groupBy("panel", "label", "measure").agg(F.sum("value").alias("value"))


# Check SQL (DuckDB dialect), used by the tests.  ``{clean}`` stands for
# the clean rows and is filled in by ``check_sql``.

DATE_BOUNDS_SQL = "SELECT min(date) AS min_date, max(date) AS max_date FROM ({clean})"

DIMENSION_VALUES_SQL = """
    SELECT DISTINCT 'category' AS dimension, category AS value FROM ({clean})
    UNION
    SELECT DISTINCT 'payment_method' AS dimension, payment_method AS value FROM ({clean})
"""

SALES_KPIS_SQL = """
    SELECT sum(total) AS total_sales, sum(total * profit_margin) AS total_profit,
           avg(rating) AS avg_rating, count(*) AS num_transactions
    FROM ({clean})
"""

MONTHLY_REVENUE_SQL = """
    WITH c AS (SELECT * FROM ({clean})),
    months AS (
      SELECT CAST(last_day(m) AS DATE) AS month_end
      FROM (SELECT unnest(generate_series(date_trunc('month', min(date)), date_trunc('month', max(date)),
                                          INTERVAL 1 MONTH)) AS m FROM c)
    ),
    totals AS (SELECT last_day(date) AS month_end, sum(total) AS total FROM c GROUP BY 1)
    SELECT months.month_end, coalesce(totals.total, 0.0) AS total
    FROM months LEFT JOIN totals USING (month_end)
"""

PAYMENT_REVENUE_SHARE_SQL = """
    WITH t AS (SELECT payment_method, sum(total) AS total FROM ({clean}) GROUP BY 1)
    SELECT payment_method, total,
           CASE WHEN sum(total) OVER () = 0 THEN NULL ELSE total / sum(total) OVER () END AS share
    FROM t
"""

CATEGORY_REVENUE_SQL = """
    SELECT category, sum(total) AS total FROM ({clean}) GROUP BY 1 ORDER BY total, category
"""

WEEKDAY_REVENUE_SQL = """
    WITH days AS (
      SELECT CAST(i AS INTEGER) AS day_index,
             ['Monday', 'Tuesday', 'Wednesday', 'Thursday', 'Friday', 'Saturday', 'Sunday'][i + 1] AS day_name
      FROM range(7) t(i)
    ), totals AS (
      SELECT isodow(date) - 1 AS day_index, sum(total) AS total FROM ({clean}) GROUP BY 1
    )
    SELECT day_index, day_name, total FROM days LEFT JOIN totals USING (day_index) ORDER BY day_index
"""

CATEGORY_PERFORMANCE_SQL = """
    SELECT category, sum(total) AS total_revenue, avg(profit_margin) AS avg_profit_margin
    FROM ({clean}) GROUP BY 1 ORDER BY total_revenue DESC, category
"""
