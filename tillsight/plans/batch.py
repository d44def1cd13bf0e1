"""Batch queries over the stored tables.

Each function takes a session and the folder holding the tables, reads what
it needs and returns the query's DataFrame.  Most do no work until the caller
acts on the result; those that fit a model, look up categories or write an
intermediate table run jobs when called.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillsight.operators import (
    asof,
    baskets,
    cleaning,
    elasticity,
    features,
    forecasting,
    misspelled,
    overview,
    periods,
    planning,
    pricing,
    profiling,
    quality,
    reports,
    restatements,
    returning,
    segmentation,
    shifts,
    stats,
    unusual,
)
from tillsight.schema import CLEAN_COLUMNS
from tillsight.session import materialize, new_work_dir
from tillsight.sources.tables import (
    read_category_elasticity,
    read_loaded_transactions,
    read_pos_transactions,
    table_path,
)


def clean_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean sale lines of the raw feed."""
    return cleaning.clean_sales(read_pos_transactions(spark, data_dir))


def loaded_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """The loaded table in the clean schema, without its load stamp."""
    return read_loaded_transactions(spark, data_dir).select(*CLEAN_COLUMNS)


# Cleaning -----------------------------------------------------------------


def clean_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    return clean_feed(spark, data_dir)


def cleaning_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.cleaning_audit(read_pos_transactions(spark, data_dir))


def drop_duplicate_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.drop_duplicate_rows(read_pos_transactions(spark, data_dir))


def drop_incomplete_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.drop_incomplete_rows(read_pos_transactions(spark, data_dir))


def parse_currency(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.parse_currency(read_pos_transactions(spark, data_dir))


def parse_sale_date(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.parse_sale_date(read_pos_transactions(spark, data_dir))


def add_line_total(spark: SparkSession, data_dir: str) -> DataFrame:
    loaded = read_loaded_transactions(spark, data_dir).select("invoice_id", "unit_price", "quantity")
    return cleaning.add_line_total(loaded, name="line_total")


def filter_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.filter_sales(
        clean_feed(spark, data_dir),
        start="2023-03-01",
        end="2023-08-31",
        categories=["Apparel and shoes", "Toys and hobbies"],
        payment_methods=["Cash", "Mobile wallet"],
    )


def invoice_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.invoice_conflicts(clean_feed(spark, data_dir))


def quarantined_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.quarantined_rows(read_pos_transactions(spark, data_dir))


def invoice_history(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.invoice_history(read_pos_transactions(spark, data_dir))


# Business questions over the loaded table ---------------------------------


def distinct_branch_count(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.distinct_branch_count(loaded_sales(spark, data_dir))


def min_quantity(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.min_quantity(loaded_sales(spark, data_dir))


def payment_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.payment_counts(loaded_sales(spark, data_dir))


def payment_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.payment_summary(loaded_sales(spark, data_dir))


def quantity_by_payment(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.quantity_by_payment(loaded_sales(spark, data_dir))


def city_category_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.city_category_ratings(loaded_sales(spark, data_dir))


def category_profit(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.category_profit(loaded_sales(spark, data_dir))


def branch_shift_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.branch_shift_counts(loaded_sales(spark, data_dir))


def top_rated_category(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.top_rated_category(loaded_sales(spark, data_dir))


def busiest_weekday(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.busiest_weekday(loaded_sales(spark, data_dir))


def preferred_payment(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.preferred_payment(loaded_sales(spark, data_dir))


def yoy_revenue_decline(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.yoy_revenue_decline(loaded_sales(spark, data_dir), base_year=2022, year=2023, k=5)


# Profiling of the raw feed ------------------------------------------------


def table_shape(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiling.table_shape(read_pos_transactions(spark, data_dir))


def describe_numeric(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiling.describe_numeric(read_pos_transactions(spark, data_dir))


def column_info(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiling.column_info(read_pos_transactions(spark, data_dir))


def duplicate_count(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiling.duplicate_count(read_pos_transactions(spark, data_dir))


def null_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiling.null_counts(read_pos_transactions(spark, data_dir))


def preview_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiling.preview_rows(clean_feed(spark, data_dir), n=5)


# Overview page and statistics over the clean feed -------------------------


def date_bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    return overview.date_bounds(clean_feed(spark, data_dir))


def dimension_values(spark: SparkSession, data_dir: str) -> DataFrame:
    return overview.dimension_values(clean_feed(spark, data_dir))


def sales_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    return overview.sales_kpis(clean_feed(spark, data_dir))


def monthly_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    return overview.monthly_revenue(clean_feed(spark, data_dir))


def payment_revenue_share(spark: SparkSession, data_dir: str) -> DataFrame:
    return overview.payment_revenue_share(clean_feed(spark, data_dir))


def category_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    return overview.category_revenue(clean_feed(spark, data_dir))


def weekday_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    return overview.weekday_revenue(clean_feed(spark, data_dir))


def category_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    return overview.category_performance(clean_feed(spark, data_dir))


def dashboard_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """The overview page over the whole date span and every category and
    payment method, which is what the page shows before any selection."""
    return overview.dashboard_overview(cleaning.filter_sales(clean_feed(spark, data_dir)))


def rating_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    return stats.rating_distribution(clean_feed(spark, data_dir))


def correlation_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    return stats.correlation_matrix(clean_feed(spark, data_dir))


def approx_distinct_branches(spark: SparkSession, data_dir: str) -> DataFrame:
    return stats.approx_distinct_branches(clean_feed(spark, data_dir))


def approx_rating_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return stats.approx_rating_quantiles(clean_feed(spark, data_dir))


# Store features and segmentation ------------------------------------------


def branch_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    return features.branch_kpis(clean_feed(spark, data_dir))


def branch_category_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    return features.branch_category_revenue(clean_feed(spark, data_dir))


def branch_category_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    return features.branch_category_shares(clean_feed(spark, data_dir))


def branch_features(spark: SparkSession, data_dir: str) -> DataFrame:
    return features.branch_features(clean_feed(spark, data_dir))


def standardize_features(spark: SparkSession, data_dir: str) -> DataFrame:
    return features.standardize_features(clean_feed(spark, data_dir))


def segment_branches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store segments; the fitted scaling statistics and cluster centres are
    saved under a fresh folder of the shared folder."""
    from tillsight.plans.jobs import save_segmentation
    from tillsight.session import new_work_dir

    result = segmentation.segment_branches(clean_feed(spark, data_dir), k=4, seed=42, n_init=10)
    save_segmentation(result, new_work_dir(spark, "segment_branches"))
    return result.segments.select("branch", "cluster")


def segment_branch_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    segments = segmentation.segment_branches(clean_feed(spark, data_dir), k=4, seed=42, n_init=10).segments
    return segmentation.branch_profiles(segments)


# Weekly series and forecasting features -----------------------------------


def weekly_category_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    return features.weekly_category_sales(clean_feed(spark, data_dir))


def lag_features(spark: SparkSession, data_dir: str) -> DataFrame:
    return features.lag_features(features.weekly_category_sales(clean_feed(spark, data_dir)))


def rolling_features(spark: SparkSession, data_dir: str) -> DataFrame:
    return features.rolling_features(features.weekly_category_sales(clean_feed(spark, data_dir)))


def calendar_features(spark: SparkSession, data_dir: str) -> DataFrame:
    return features.calendar_features(features.weekly_category_sales(clean_feed(spark, data_dir)))


def forecast_features(spark: SparkSession, data_dir: str) -> DataFrame:
    return features.forecast_features(clean_feed(spark, data_dir))


def one_hot_category(spark: SparkSession, data_dir: str) -> DataFrame:
    return features.one_hot_category(features.forecast_features(clean_feed(spark, data_dir)))


def time_split(spark: SparkSession, data_dir: str) -> DataFrame:
    return features.time_split(features.forecast_features(clean_feed(spark, data_dir)), cutoff="2023-01-01")


def forecast_weekly_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test-week forecasts; the fitted model and its ordered feature names are
    saved under a fresh folder of the shared folder."""
    from tillsight.plans.jobs import save_forecaster
    from tillsight.session import new_work_dir

    result = forecasting.forecast_weekly_sales(clean_feed(spark, data_dir), cutoff="2023-01-01")
    save_forecaster(result, new_work_dir(spark, "forecast_weekly_sales"))
    return result.scored.select("category", "date", "weekly_sales", "predicted_sales")


def forecast_vs_naive(spark: SparkSession, data_dir: str) -> DataFrame:
    return forecasting.forecast_vs_naive(forecasting.forecast_weekly_sales(clean_feed(spark, data_dir), cutoff="2023-01-01").scored)


def coming_week_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    return forecasting.coming_week_forecast(clean_feed(spark, data_dir))


# Price scenarios ----------------------------------------------------------


def category_price_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    return pricing.category_price_baseline(clean_feed(spark, data_dir))


def price_scenarios(spark: SparkSession, data_dir: str) -> DataFrame:
    return pricing.price_scenarios(clean_feed(spark, data_dir), read_category_elasticity(spark, data_dir))


def business_questions_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The nine business questions and the exploratory counts over the loaded
    table, stacked as (question, group_key, label, value) rows, from one
    pass over the table."""
    return reports.business_questions_report(loaded_sales(spark, data_dir), base_year=2022, year=2023, k=5)


# Data quality ---------------------------------------------------------------


def spelling_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.spelling_variants(clean_feed(spark, data_dir))


def arrival_delays(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.arrival_delays(read_pos_transactions(spark, data_dir), late_after_hours=48)


def conform_spellings(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.conform_spellings(materialize(clean_feed(spark, data_dir), "clean_sales"))


def _conformed(spark: SparkSession, data_dir: str) -> DataFrame:
    """The clean rows with one spelling per value, written down for operators that read them again."""
    return materialize(conform_spellings(spark, data_dir), "conformed_sales")


def restated_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Revenue per month as it was known at every later month end."""
    raw = read_pos_transactions(spark, data_dir)
    return restatements.restated_revenue(cleaning.invoice_history(raw), raw)


def price_in_force(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each loaded sale line beside its invoice's version in the feed at the load."""
    return asof.price_in_force(read_loaded_transactions(spark, data_dir), cleaning.invoice_history(read_pos_transactions(spark, data_dir)))


def time_to_next_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many customers order again within so many days."""
    return returning.time_to_next_order(spark.read.parquet(table_path(data_dir, "orders")))


def bought_together(spark: SparkSession, data_dir: str) -> DataFrame:
    """Brands that are often in one order."""
    lines = spark.read.parquet(table_path(data_dir, "lineitem")).select("l_orderkey", "l_partkey")
    brands = spark.read.parquet(table_path(data_dir, "part")).select(F.col("p_partkey").alias("l_partkey"), "p_brand")
    return baskets.bought_together(lines.join(brands, "l_partkey"), "l_orderkey", "p_brand")


def misspelled_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Names in the clean feed that are a letter or two away from a more frequent one."""
    return misspelled.misspelled_names(clean_feed(spark, data_dir), ["branch", "city", "category", "payment_method"])


def estimated_elasticity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Price elasticity per category from the sales, beside the one that price scenarios assume."""
    return elasticity.estimated_elasticity(conform_spellings(spark, data_dir), read_category_elasticity(spark, data_dir))


def branch_share_shifts(spark: SparkSession, data_dir: str) -> DataFrame:
    """When each store's share of the chain's revenue rose or fell for good."""
    return shifts.branch_share_shifts(conform_spellings(spark, data_dir))


def reconciled_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Next week's sales of the chain, each store and each category, in figures that add up."""
    return planning.reconciled_forecast(conform_spellings(spark, data_dir))


def unusual_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """The sale lines least like the others of their category."""
    return unusual.unusual_sales(_conformed(spark, data_dir))


def category_period_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Price quartiles and selling stores per category and period, from parts stored per day."""
    path = new_work_dir(spark, "daily_parts")
    periods.load_parts(clean_feed(spark, data_dir), path)
    return periods.category_period_summary(periods.current_parts(spark, path))


def reconcile_loaded_table(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.reconcile_loaded(clean_feed(spark, data_dir), read_loaded_transactions(spark, data_dir))
