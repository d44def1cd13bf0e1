"""Feature tables: per-store measures and category mix, and weekly category
sales series with lags, rolling figures and calendar fields.

The fact rows are reduced by one aggregate each (per store, per store and
category, per category and week); windows then run on those small results,
partitioned by category, never on the facts.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillsight.functions.calendar import week_label
from tillsight.session import materialize

KPI_COLUMNS = ["total_revenue", "avg_transaction_val", "avg_profit_margin", "avg_rating", "total_quantity"]
LAG_COLUMNS = ["lag_1", "lag_2", "lag_3", "lag_4"]
ROLLING_COLUMNS = ["rolling_mean_4", "rolling_std_4"]
NUMERIC_FORECAST_FEATURES = LAG_COLUMNS + ROLLING_COLUMNS + ["month", "week_of_year"]


def branch_kpis(sales: DataFrame) -> DataFrame:
    """Five measures per store: revenue, mean line total, plain mean margin,
    mean rating and units."""
    return sales.groupBy("branch").agg(
        F.sum("total").alias("total_revenue"),
        F.avg("total").alias("avg_transaction_val"),
        F.avg("profit_margin").alias("avg_profit_margin"),
        F.avg("rating").alias("avg_rating"),
        F.sum("quantity").alias("total_quantity"),
    )


def branch_category_totals(sales: DataFrame) -> DataFrame:
    """Sums per (store, category) pair: revenue, rows, margins, ratings and
    units.  Every store-level figure follows from these, so the facts are
    aggregated once; the result is written to the shared folder because the
    cross product and the store measures each read it."""
    totals = sales.groupBy("branch", "category").agg(
        F.sum("total").alias("revenue"),
        F.count(F.lit(1)).alias("n"),
        F.sum("profit_margin").alias("margin_sum"),
        F.sum("rating").alias("rating_sum"),
        F.sum("quantity").alias("quantity"),
    )
    return materialize(totals, "branch_category_totals")


def _zero_filled(totals: DataFrame) -> DataFrame:
    branches = totals.select("branch").distinct()
    categories = totals.select("category").distinct()
    return branches.crossJoin(categories).join(totals.select("branch", "category", "revenue"), ["branch", "category"], "left").select(
        "branch", "category", F.coalesce("revenue", F.lit(0.0)).alias("revenue")
    )


def branch_category_revenue(sales: DataFrame) -> DataFrame:
    """Revenue of every (store, category) pair of the cross product of the
    stores and categories present, zero where the pair has no sales.

    The cross product is built from the two distinct lists of the small
    pair table; Spark picks the join strategy from their measured sizes.
    """
    return _zero_filled(branch_category_totals(sales))


def branch_category_pivot(sales: DataFrame, categories: list[str] | None = None) -> DataFrame:
    """Wide revenue cross-tab: one row per store, one column per category
    (named as the share columns but prefixed ``revenue_``), zero where the
    store sold nothing in the category."""
    totals = branch_category_totals(sales)
    cats = categories if categories is not None else distinct_categories(totals)
    names = {c: "revenue_" + n[len("share_"):] for c, n in share_column_names(cats).items()}
    return totals.groupBy("branch").agg(
        *[F.coalesce(F.sum(F.when(F.col("category") == F.lit(c), F.col("revenue"))), F.lit(0.0)).alias(names[c]) for c in cats]
    )


def _shares(revenue: DataFrame) -> DataFrame:
    store_total = F.sum("revenue").over(Window.partitionBy("branch"))
    return revenue.select("branch", "category", F.try_divide(F.col("revenue"), store_total).alias("share"))


def branch_category_shares(sales: DataFrame) -> DataFrame:
    """Each category's share of its store's revenue; null when the store's
    revenue sums to zero."""
    return _shares(branch_category_revenue(sales))


def distinct_categories(df: DataFrame, col: str = "category") -> list[str]:
    """Sorted distinct values of a category column, which wide tables have as columns."""
    values = [r[0] for r in df.select(col).distinct().collect()]
    return sorted(v for v in values if v is not None)


def share_column_names(categories: list[str]) -> dict[str, str]:
    """Column name for each category's share: lower-cased, runs of other
    characters as underscores, prefixed ``share_``.  Spellings that collapse
    to the same name get ``_2``, ``_3`` ... in sorted order."""
    return _unique_names({c: "share_" + re.sub(r"[^0-9a-z]+", "_", c.lower()).strip("_") for c in categories})


def _unique_names(bases: dict[str, str]) -> dict[str, str]:
    """Make column names unique ignoring case (Spark resolves names without
    case), numbering repeats ``_2``, ``_3`` ... in sorted category order."""
    names, used = {}, {}
    for c in sorted(bases):
        base = bases[c]
        used[base.lower()] = used.get(base.lower(), 0) + 1
        n = used[base.lower()]
        names[c] = base if n == 1 else f"{base}_{n}"
    return names


def branch_features(sales: DataFrame, categories: list[str] | None = None) -> DataFrame:
    """Wide per-store table: the five measures plus one revenue-share column
    per category (see ``share_column_names``), from one pass over the facts."""
    totals = branch_category_totals(sales)
    cats = categories if categories is not None else distinct_categories(totals)
    names = share_column_names(cats)
    shares = _shares(_zero_filled(totals))
    # Conditional sums rather than pivot: pivot names columns after the raw
    # values, and spellings differing only in case would clash.
    wide = shares.groupBy("branch").agg(
        *[F.sum(F.when(F.col("category") == F.lit(c), F.col("share"))).alias(names[c]) for c in cats]
    )
    kpis = totals.groupBy("branch").agg(
        F.sum("revenue").alias("total_revenue"),
        (F.sum("revenue") / F.sum("n")).alias("avg_transaction_val"),
        (F.sum("margin_sum") / F.sum("n")).alias("avg_profit_margin"),
        (F.sum("rating_sum") / F.sum("n")).alias("avg_rating"),
        F.sum("quantity").alias("total_quantity"),
    )
    return kpis.join(wide, "branch", "left")


def standardize(df: DataFrame, cols: list[str], prefix: str = "z_", rel_tol: float = 1e-12) -> tuple[DataFrame, DataFrame]:
    """Z-scores with the population deviation; a constant column gives 0.

    Returns the scored frame and a one-row-per-column table of the fitted
    means and deviations (the scaler), which is what a saved model keeps.
    """
    stats = df.agg(
        *[F.avg(c).alias(f"m_{i}") for i, c in enumerate(cols)],
        *[F.stddev_pop(c).alias(f"s_{i}") for i, c in enumerate(cols)],
        *[(F.max(c) - F.min(c)).alias(f"r_{i}") for i, c in enumerate(cols)],
    )
    scored = df.crossJoin(stats)
    out = []
    for i, c in enumerate(cols):
        m, s, r = F.col(f"m_{i}"), F.col(f"s_{i}"), F.col(f"r_{i}")
        constant = r <= F.lit(rel_tol) * F.greatest(F.abs(m), F.lit(1.0))
        out.append(F.when(constant, F.lit(0.0)).otherwise((F.col(c) - m) / s).alias(f"{prefix}{c}"))
    keep = [c for c in df.columns]
    scaler_rows = ", ".join(
        f"'{c}', m_{i}, CASE WHEN r_{i} <= {rel_tol} * greatest(abs(m_{i}), 1.0) THEN 0.0 ELSE s_{i} END"
        for i, c in enumerate(cols)
    )
    scaler = stats.selectExpr(f"stack({len(cols)}, {scaler_rows}) as (feature, mean, std)")
    return scored.select(*keep, *out), scaler


def standardize_features(sales: DataFrame) -> DataFrame:
    """Z-scores of the five store measures."""
    scored, _ = standardize(branch_kpis(sales), KPI_COLUMNS)
    return scored.select("branch", *[f"z_{c}" for c in KPI_COLUMNS])


def weekly_category_sales(sales: DataFrame, week_end: str = "Sun") -> DataFrame:
    """Revenue per category and week (Monday to Sunday, labelled by the
    Sunday) for weeks with sales."""
    return sales.groupBy("category", week_label("date", week_end).alias("date")).agg(
        F.sum("total").alias("weekly_sales")
    )


def _series_window() -> Window:
    return Window.partitionBy("category").orderBy("date")


def lag_features(weekly: DataFrame, lags: int = 4) -> DataFrame:
    """Previous observations of each category's series; rows, not calendar
    weeks, so gaps are skipped and never filled."""
    w = _series_window()
    return weekly.select(
        "category", "date", "weekly_sales", *[F.lag("weekly_sales", i).over(w).alias(f"lag_{i}") for i in range(1, lags + 1)]
    )


def _rolling(window: int):
    frame = _series_window().rowsBetween(-window, -1)
    enough = F.count("weekly_sales").over(frame) == window
    mean = F.when(enough, F.avg("weekly_sales").over(frame))
    std = F.when(enough, F.stddev_samp("weekly_sales").over(frame))
    return mean, std


def rolling_features(weekly: DataFrame, window: int = 4) -> DataFrame:
    """Mean and sample deviation of the ``window`` observations before each
    row, the row itself excluded; null until that many exist."""
    mean, std = _rolling(window)
    return weekly.select(
        "category", "date", "weekly_sales", mean.alias(f"rolling_mean_{window}"), std.alias(f"rolling_std_{window}")
    )


def calendar_features(weekly: DataFrame) -> DataFrame:
    """Month and ISO-8601 week number of each week label."""
    return weekly.select(
        "category", "date", "weekly_sales",
        F.month("date").alias("month"), F.weekofyear("date").alias("week_of_year"),
    )


def forecast_features(sales: DataFrame, week_end: str = "Sun") -> DataFrame:
    """Model-ready weekly rows: sales, four lags, rolling mean and deviation,
    month and ISO week; each category's first four rows (the warm-up) are
    dropped."""
    return series_features(weekly_category_sales(sales, week_end))


def series_features(weekly: DataFrame) -> DataFrame:
    """The features of ``forecast_features`` from weekly sales per category.

    All come from one window specification."""
    w = _series_window()
    mean, std = _rolling(4)
    feats = weekly.select(
        "category", "date", "weekly_sales",
        *[F.lag("weekly_sales", i).over(w).alias(f"lag_{i}") for i in range(1, 5)],
        mean.alias("rolling_mean_4"), std.alias("rolling_std_4"),
        F.month("date").alias("month"), F.weekofyear("date").alias("week_of_year"),
    )
    return feats.dropna(subset=LAG_COLUMNS + ROLLING_COLUMNS)


def coming_week_features(weekly: DataFrame) -> DataFrame:
    """Features of the week after the latest one, per category with four weeks or more.

    The coming week joins each series as a row without sales, so its features are made
    exactly like those of past weeks.
    """
    coming = weekly.agg(F.date_add(F.max("date"), 7).alias("date"))
    rows = weekly.select("category").distinct().crossJoin(F.broadcast(coming)).withColumn("weekly_sales", F.lit(None).cast("double"))
    return series_features(weekly.unionByName(rows)).where(F.col("weekly_sales").isNull()).drop("weekly_sales")


def indicator_names(categories: list[str]) -> dict[str, str]:
    """Indicator column per category: ``cat_`` plus the category, case and
    spaces kept."""
    return _unique_names({c: f"cat_{c}" for c in categories})


def one_hot_category(df: DataFrame, categories: list[str] | None = None) -> DataFrame:
    """Replace ``category`` by one 0/1 integer column per category value,
    sorted, none dropped."""
    cats = categories if categories is not None else distinct_categories(df)
    names = indicator_names(cats)
    others = [F.col(f"`{c}`") for c in df.columns if c != "category"]
    flags = [(F.col("category") == F.lit(c)).cast("int").alias(names[c]) for c in sorted(cats)]
    return df.select(*others, *flags)


def time_split(df: DataFrame, cutoff: str = "2023-01-01") -> DataFrame:
    """Label rows whose week label is before the cutoff 'train', the rest 'test'."""
    return df.withColumn(
        "split", F.when(F.col("date") < F.lit(cutoff).cast("date"), F.lit("train")).otherwise(F.lit("test"))
    )


# Check SQL (DuckDB dialect), used by the tests; ``{clean}`` stands for
# the clean rows.

BRANCH_KPIS_SQL = """
    SELECT branch, sum(total) AS total_revenue, avg(total) AS avg_transaction_val,
           avg(profit_margin) AS avg_profit_margin, avg(rating) AS avg_rating,
           sum(quantity) AS total_quantity
    FROM ({clean}) GROUP BY branch
"""

BRANCH_CATEGORY_REVENUE_SQL = """
    WITH c AS (SELECT * FROM ({clean})),
    s AS (SELECT branch, category, sum(total) AS revenue FROM c GROUP BY 1, 2)
    SELECT b.branch, k.category, coalesce(s.revenue, 0.0) AS revenue
    FROM (SELECT DISTINCT branch FROM c) b CROSS JOIN (SELECT DISTINCT category FROM c) k
    LEFT JOIN s ON s.branch = b.branch AND s.category = k.category
"""

BRANCH_CATEGORY_SHARES_SQL = f"""
    WITH r AS ({BRANCH_CATEGORY_REVENUE_SQL})
    SELECT branch, category,
           CASE WHEN sum(revenue) OVER (PARTITION BY branch) = 0 THEN NULL
                ELSE revenue / sum(revenue) OVER (PARTITION BY branch) END AS share
    FROM r
"""

STANDARDIZE_FEATURES_SQL = f"""
    WITH k AS ({BRANCH_KPIS_SQL})
    SELECT branch,
    {", ".join(
        f"CASE WHEN max({c}) OVER () - min({c}) OVER () <= 1e-12 * greatest(abs(avg({c}) OVER ()), 1.0) "
        f"THEN 0.0 ELSE ({c} - avg({c}) OVER ()) / stddev_pop({c}) OVER () END AS z_{c}"
        for c in KPI_COLUMNS
    )}
    FROM k
"""

WEEKLY_CATEGORY_SALES_SQL = """
    SELECT category, CAST(date + (7 - isodow(date)) * INTERVAL 1 DAY AS DATE) AS date,
           sum(total) AS weekly_sales
    FROM ({clean}) GROUP BY 1, 2
"""

LAG_FEATURES_SQL = f"""
    SELECT category, date, weekly_sales,
           lag(weekly_sales, 1) OVER w AS lag_1, lag(weekly_sales, 2) OVER w AS lag_2,
           lag(weekly_sales, 3) OVER w AS lag_3, lag(weekly_sales, 4) OVER w AS lag_4
    FROM ({WEEKLY_CATEGORY_SALES_SQL})
    WINDOW w AS (PARTITION BY category ORDER BY date)
"""

ROLLING_FEATURES_SQL = f"""
    SELECT category, date, weekly_sales,
           CASE WHEN count(weekly_sales) OVER r = 4 THEN avg(weekly_sales) OVER r END AS rolling_mean_4,
           CASE WHEN count(weekly_sales) OVER r = 4 THEN stddev_samp(weekly_sales) OVER r END AS rolling_std_4
    FROM ({WEEKLY_CATEGORY_SALES_SQL})
    WINDOW r AS (PARTITION BY category ORDER BY date ROWS BETWEEN 4 PRECEDING AND 1 PRECEDING)
"""

CALENDAR_FEATURES_SQL = f"""
    SELECT category, date, weekly_sales, CAST(month(date) AS INTEGER) AS month,
           CAST(weekofyear(date) AS INTEGER) AS week_of_year
    FROM ({WEEKLY_CATEGORY_SALES_SQL})
"""

FORECAST_FEATURES_SQL = f"""
    SELECT l.category, l.date, l.weekly_sales, lag_1, lag_2, lag_3, lag_4,
           rolling_mean_4, rolling_std_4, month, week_of_year
    FROM ({LAG_FEATURES_SQL}) l
    JOIN ({ROLLING_FEATURES_SQL}) r USING (category, date)
    JOIN ({CALENDAR_FEATURES_SQL}) c USING (category, date)
    WHERE lag_1 IS NOT NULL AND lag_2 IS NOT NULL AND lag_3 IS NOT NULL AND lag_4 IS NOT NULL
      AND rolling_mean_4 IS NOT NULL AND rolling_std_4 IS NOT NULL
"""

TIME_SPLIT_SQL = f"""
    SELECT *, CASE WHEN date < DATE '2023-01-01' THEN 'train' ELSE 'test' END AS split
    FROM ({FORECAST_FEATURES_SQL})
"""
