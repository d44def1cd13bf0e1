"""The business questions asked of the loaded sales table.

Each question is one aggregate over the table.  The "per store, the best X"
questions aggregate first and rank the small aggregate, so the fact rows are
shuffled once, by their group key, with map-side partial aggregation; a store
holding a third of all rows is pre-aggregated on every executor before the
exchange and never lands in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillsight.functions.calendar import weekday_name
from tillsight.functions.parsing import day_shift

# Wide enough for every digit of a rating stored as a double.  Decimal sums don't
# depend on the order rows are added in, so ties between groups are found exactly on
# any partitioning.
RATING_TYPE = "decimal(20,16)"


def exact_mean(total: Column, n: Column) -> Column:
    """The quotient of an exact sum and a count, with over twenty decimals."""
    return total / n.cast("decimal(12,0)")


def _keep_top(df: DataFrame, by: str, measure: str) -> DataFrame:
    """Rows whose measure equals the highest within their ``by`` group; ties kept."""
    w = Window.partitionBy(by).orderBy(F.col(measure).desc())
    return df.withColumn("_rank", F.rank().over(w)).where(F.col("_rank") == 1).drop("_rank")


def distinct_branch_count(sales: DataFrame) -> DataFrame:
    """Number of distinct store codes, text exact."""
    return sales.agg(F.count_distinct("branch").alias("n_branches"))


def min_quantity(sales: DataFrame) -> DataFrame:
    """Smallest quantity sold; returns are negative and included."""
    return sales.agg(F.min("quantity").alias("min_quantity"))


def payment_counts(sales: DataFrame) -> DataFrame:
    """Transactions per payment method."""
    return sales.groupBy("payment_method").agg(F.count(F.lit(1)).alias("no_payments"))


def payment_summary(sales: DataFrame) -> DataFrame:
    """Transactions and units sold per payment method."""
    return sales.groupBy("payment_method").agg(
        F.count(F.lit(1)).alias("no_payments"),
        F.sum("quantity").alias("no_qty_sold"),
    )


def quantity_by_payment(sales: DataFrame) -> DataFrame:
    """Units sold per payment method."""
    return sales.groupBy("payment_method").agg(F.sum("quantity").alias("no_qty_sold"))


def city_category_ratings(sales: DataFrame) -> DataFrame:
    """Lowest, highest and mean rating per city and category."""
    return sales.groupBy("city", "category").agg(
        F.min("rating").alias("min_rating"),
        F.max("rating").alias("max_rating"),
        F.avg("rating").alias("avg_rating"),
    )


def category_profit(sales: DataFrame) -> DataFrame:
    """Profit (price x quantity x margin) per category, largest first."""
    profit = F.col("unit_price") * F.col("quantity") * F.col("profit_margin")
    return (
        sales.groupBy("category")
        .agg(F.sum(profit).alias("total_profit"))
        .orderBy(F.col("total_profit").desc(), "category")
    )


def branch_shift_counts(sales: DataFrame) -> DataFrame:
    """Transactions per store and part of day, by store then count descending."""
    return (
        sales.groupBy("branch", day_shift("time").alias("shift"))
        .agg(F.count(F.lit(1)).alias("num_invoices"))
        .orderBy("branch", F.col("num_invoices").desc(), "shift")
    )


def top_rated_category(sales: DataFrame) -> DataFrame:
    """Per store, every category with the store's best mean rating."""
    mean = exact_mean(F.sum(F.col("rating").cast(RATING_TYPE)), F.count("rating"))
    means = sales.groupBy("branch", "category").agg(mean.alias("avg_rating"))
    return _keep_top(means, "branch", "avg_rating").withColumn("avg_rating", F.col("avg_rating").cast("double"))


def busiest_weekday(sales: DataFrame) -> DataFrame:
    """Per store, every weekday with the most transactions."""
    counts = sales.groupBy("branch", weekday_name("date").alias("day_name")).agg(
        F.count(F.lit(1)).alias("no_transactions")
    )
    return _keep_top(counts, "branch", "no_transactions")


def preferred_payment(sales: DataFrame) -> DataFrame:
    """Per store, every payment method used most often."""
    counts = sales.groupBy("branch", F.col("payment_method").alias("preferred_payment_method")).agg(
        F.count(F.lit(1)).alias("n")
    )
    return _keep_top(counts, "branch", "n").select("branch", "preferred_payment_method")


def decline_percent() -> Column:
    """By how many percent ``current`` lies below ``last``, rounded once, half away
    from zero, to two decimals.

    Decimal division would round to six decimals first, so the hundredths are counted
    in whole numbers.
    """
    hundredths = F.expr("(2 * 10000 * (last - current) + abs(last)) div (2 * abs(last))")
    return (F.signum("last").cast("int") * hundredths).cast("decimal(20,0)") / 100


def yoy_revenue_decline(
    sales: DataFrame, base_year: int = 2022, year: int = 2023, k: int = 5
) -> DataFrame:
    """The k stores whose revenue fell most, in percent, from base_year to year.

    One scan: rows are restricted by a date range (which reaches the Parquet
    reader as a pushed filter) and both yearly totals are conditional sums in
    one aggregate, instead of two aggregates joined on the store.  Totals are
    summed as decimals, so the rounded percentage, its order and the cut at k
    do not depend on how rows are partitioned.  A store missing either year,
    or with a zero base, drops out; ties are ordered by store code.
    """
    money = F.col("total").cast("decimal(20,6)")
    in_base = F.year("date") == base_year
    in_year = F.year("date") == year
    lo, hi = sorted((base_year, year))
    window = sales.where(
        (F.col("date") >= F.lit(f"{lo:04d}-01-01").cast("date"))
        & (F.col("date") <= F.lit(f"{hi:04d}-12-31").cast("date"))
    )
    totals = window.groupBy("branch").agg(
        F.sum(F.when(in_base, money)).alias("last"),
        F.sum(F.when(in_year, money)).alias("current"),
    )
    ratio = decline_percent()
    kept = totals.where(
        F.col("last").isNotNull()
        & F.col("current").isNotNull()
        & (F.col("last") != 0)
        & (F.col("last") > F.col("current"))
    )
    return (
        kept.select(
            "branch",
            F.col("last").cast("double").alias("last_year_revenue"),
            F.col("current").cast("double").alias("current_year_revenue"),
            ratio.alias("_ratio"),
        )
        .orderBy(F.col("_ratio").desc(), "branch")
        .limit(k)
        .select(
            "branch",
            "last_year_revenue",
            "current_year_revenue",
            F.col("_ratio").cast("double").alias("revenue_decrease_ratio"),
        )
    )


# Check SQL (DuckDB dialect) over the loaded table, used by the tests.

DISTINCT_BRANCH_COUNT_SQL = "SELECT count(DISTINCT branch) AS n_branches FROM loaded_transactions"

MIN_QUANTITY_SQL = "SELECT min(quantity) AS min_quantity FROM loaded_transactions"

PAYMENT_COUNTS_SQL = """
    SELECT payment_method, count(*) AS no_payments FROM loaded_transactions GROUP BY payment_method
"""

PAYMENT_SUMMARY_SQL = """
    SELECT payment_method, count(*) AS no_payments, sum(quantity) AS no_qty_sold
    FROM loaded_transactions GROUP BY payment_method
"""

QUANTITY_BY_PAYMENT_SQL = """
    SELECT payment_method, sum(quantity) AS no_qty_sold FROM loaded_transactions GROUP BY payment_method
"""

CITY_CATEGORY_RATINGS_SQL = """
    SELECT city, category, min(rating) AS min_rating, max(rating) AS max_rating,
           avg(rating) AS avg_rating
    FROM loaded_transactions GROUP BY city, category
"""

CATEGORY_PROFIT_SQL = """
    SELECT category, sum(unit_price * quantity * profit_margin) AS total_profit
    FROM loaded_transactions GROUP BY category ORDER BY total_profit DESC
"""

BRANCH_SHIFT_COUNTS_SQL = """
    WITH t AS (
      SELECT branch,
             CASE WHEN regexp_full_match(time, '[0-9]{1,2}:[0-9]{2}(:[0-9]{2})?')
                   AND CAST(split_part(time, ':', 1) AS INTEGER) <= 23
                   AND CAST(split_part(time, ':', 2) AS INTEGER) <= 59
                   AND coalesce(TRY_CAST(nullif(split_part(time, ':', 3), '') AS INTEGER), 0) <= 59
                  THEN CAST(split_part(time, ':', 1) AS INTEGER) END AS h
      FROM loaded_transactions
    )
    SELECT branch,
           CASE WHEN h < 12 THEN 'Morning' WHEN h < 18 THEN 'Afternoon' ELSE 'Evening' END AS shift,
           count(*) AS num_invoices
    FROM t GROUP BY ALL ORDER BY branch, num_invoices DESC
"""

TOP_RATED_CATEGORY_SQL = """
    WITH m AS (
      SELECT branch, category, sum(CAST(rating AS DECIMAL(18, 4))) AS s, count(*) AS n
      FROM loaded_transactions GROUP BY branch, category
    ), r AS (
      SELECT *, rank() OVER (PARTITION BY branch ORDER BY s / n DESC) AS rk FROM m
    )
    SELECT branch, category, CAST(s AS DOUBLE) / n AS avg_rating FROM r WHERE rk = 1
"""

BUSIEST_WEEKDAY_SQL = """
    WITH c AS (
      SELECT branch, dayname(date) AS day_name, count(*) AS no_transactions
      FROM loaded_transactions GROUP BY ALL
    )
    SELECT branch, day_name, no_transactions FROM c
    QUALIFY rank() OVER (PARTITION BY branch ORDER BY no_transactions DESC) = 1
"""

PREFERRED_PAYMENT_SQL = """
    WITH c AS (
      SELECT branch, payment_method, count(*) AS n FROM loaded_transactions GROUP BY ALL
    )
    SELECT branch, payment_method AS preferred_payment_method FROM c
    QUALIFY rank() OVER (PARTITION BY branch ORDER BY n DESC) = 1
"""

YOY_REVENUE_DECLINE_SQL = """
    WITH y AS (
      SELECT branch,
             sum(CASE WHEN year(date) = 2022 THEN CAST(total AS DECIMAL(20, 6)) END) AS last,
             sum(CASE WHEN year(date) = 2023 THEN CAST(total AS DECIMAL(20, 6)) END) AS cur
      FROM loaded_transactions GROUP BY branch
    )
    SELECT branch, CAST(last AS DOUBLE) AS last_year_revenue,
           CAST(cur AS DOUBLE) AS current_year_revenue,
           CAST(round((last - cur) * 100 / last, 2) AS DOUBLE) AS revenue_decrease_ratio
    FROM y
    WHERE last IS NOT NULL AND cur IS NOT NULL AND last <> 0 AND last > cur
    ORDER BY revenue_decrease_ratio DESC, branch
    LIMIT 5
"""


# All questions from one pass ------------------------------------------------

_DIMENSIONS = ["branch", "category", "city", "payment_method", "day_name", "shift"]

# The grouping of each question's answer.
_SETS = {
    "all": [],
    "payment": ["payment_method"],
    "branch_category": ["branch", "category"],
    "branch_day": ["branch", "day_name"],
    "city_category": ["city", "category"],
    "category": ["category"],
    "branch_payment": ["branch", "payment_method"],
    "branch_shift": ["branch", "shift"],
    "branch": ["branch"],
}


def _grouping_id(columns: list[str]) -> int:
    """Spark's grouping_id of a set: one bit per dimension, first dimension
    most significant, set where the dimension is not grouped."""
    n = len(_DIMENSIONS)
    return sum(1 << (n - 1 - i) for i, d in enumerate(_DIMENSIONS) if d not in columns)


def business_questions_report(sales: DataFrame, base_year: int = 2022, year: int = 2023, k: int = 5) -> DataFrame:
    """The nine business questions and the exploratory counts, stacked as
    (question, group_key, label, value) rows.

    One ``GROUPING SETS`` aggregate reads the table once and computes every
    question's group figures (partially on each executor, then one shuffle);
    the small result is written to the shared folder and each question is
    answered from its own grouping.  The answers equal those of the
    individual question operators in this module.
    """
    from tillsight.session import materialize

    money = F.col("total").cast("decimal(20,6)")
    base = sales.select(
        "branch", "category", "city", "payment_method",
        weekday_name("date").alias("day_name"), day_shift("time").alias("shift"),
        "quantity", "rating",
        (F.col("unit_price") * F.col("quantity") * F.col("profit_margin")).alias("profit"),
        F.when(F.year("date") == base_year, money).alias("last"),
        F.when(F.year("date") == year, money).alias("current"),
    )
    agg = base.groupingSets(list(_SETS.values()), *_DIMENSIONS).agg(
        F.grouping_id().alias("gid"),
        F.count(F.lit(1)).alias("n"),
        F.sum("quantity").alias("qty"),
        F.min("quantity").alias("min_qty"),
        F.sum(F.col("rating").cast(RATING_TYPE)).alias("rating_sum"),
        F.count("rating").alias("rating_n"),
        F.min("rating").alias("min_rating"),
        F.max("rating").alias("max_rating"),
        F.avg("rating").alias("avg_rating"),
        F.sum("profit").alias("profit"),
        F.sum("last").alias("last"),
        F.sum("current").alias("current"),
    )
    agg = materialize(agg, "business_questions")

    def grouping(name: str) -> DataFrame:
        return agg.where(F.col("gid") == _grouping_id(_SETS[name]))

    def rows(question: str, df: DataFrame, key, label, value) -> DataFrame:
        return df.select(
            F.lit(question).alias("question"),
            key.cast("string").alias("group_key"),
            label.cast("string").alias("label"),
            value.cast("double").alias("value"),
        )

    none = F.lit(None)
    pay = grouping("payment")
    mean_rating = exact_mean(F.col("rating_sum"), F.col("rating_n"))
    top_category = _keep_top(grouping("branch_category").withColumn("avg", mean_rating), "branch", "avg")
    busiest = _keep_top(grouping("branch_day"), "branch", "n")
    preferred = _keep_top(grouping("branch_payment"), "branch", "n")
    ratio = decline_percent()
    decline = (
        grouping("branch")
        .where(F.col("last").isNotNull() & F.col("current").isNotNull() & (F.col("last") != 0) & (F.col("last") > F.col("current")))
        .withColumn("ratio", ratio)
        .orderBy(F.col("ratio").desc(), "branch")
        .limit(k)
    )
    parts = [
        rows("distinct_branch_count", grouping("branch").agg(F.count(F.lit(1)).alias("c")), none, F.lit("n_branches"), F.col("c")),
        rows("record_count", grouping("all"), none, F.lit("n_records"), F.col("n")),
        rows("min_quantity", grouping("all"), none, F.lit("min_quantity"), F.col("min_qty")),
        rows("payment_counts", pay, F.col("payment_method"), F.lit("no_payments"), F.col("n")),
        rows("q1_payment_summary", pay, F.col("payment_method"), F.lit("no_payments"), F.col("n")),
        rows("q1_payment_summary", pay, F.col("payment_method"), F.lit("no_qty_sold"), F.col("qty")),
        rows("q2_top_rated_category", top_category, F.col("branch"), F.col("category"), F.col("avg")),
        rows("q3_busiest_weekday", busiest, F.col("branch"), F.col("day_name"), F.col("n")),
        rows("q4_quantity_by_payment", pay, F.col("payment_method"), F.lit("no_qty_sold"), F.col("qty")),
        *[
            rows("q5_city_category_ratings", grouping("city_category"), F.concat_ws(" | ", "city", "category"), F.lit(measure), F.col(measure))
            for measure in ("min_rating", "max_rating", "avg_rating")
        ],
        rows("q6_category_profit", grouping("category"), F.col("category"), F.lit("total_profit"), F.col("profit")),
        rows("q7_preferred_payment", preferred, F.col("branch"), F.col("payment_method"), none),
        rows("q8_branch_shift_counts", grouping("branch_shift"), F.col("branch"), F.col("shift"), F.col("n")),
        *[
            rows("q9_yoy_revenue_decline", decline, F.col("branch"), F.lit(label), F.col(value))
            for label, value in (("last_year_revenue", "last"), ("current_year_revenue", "current"), ("revenue_decrease_ratio", "ratio"))
        ],
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
