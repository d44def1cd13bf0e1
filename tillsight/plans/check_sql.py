"""Check SQL for each query that has one, keyed by query name.

The statements are DuckDB SQL over the stored tables registered as views
under their own names.  They restate what each query returns independently
of the Spark plans and serve as the tests' second opinion.
"""

from tillsight.operators import asof, baskets, cleaning, features, overview, pricing, profiling, quality, reports, restatements, returning, stats

CHECK_SQL = {
    "clean_sales": cleaning.CLEAN_SALES_SQL,
    "cleaning_audit": cleaning.CLEANING_AUDIT_SQL,
    "drop_duplicate_rows": cleaning.DROP_DUPLICATE_ROWS_SQL,
    "drop_incomplete_rows": cleaning.DROP_INCOMPLETE_ROWS_SQL,
    "parse_currency": cleaning.PARSE_CURRENCY_SQL,
    "parse_sale_date": cleaning.PARSE_SALE_DATE_SQL,
    "add_line_total": cleaning.ADD_LINE_TOTAL_SQL,
    "filter_sales": cleaning.FILTER_SALES_SQL,
    "invoice_conflicts": cleaning.INVOICE_CONFLICTS_SQL,
    "quarantined_rows": cleaning.QUARANTINED_ROWS_SQL,
    "invoice_history": cleaning.INVOICE_HISTORY_SQL,
    "restated_revenue": restatements.RESTATED_REVENUE_SQL.format(history=cleaning.INVOICE_HISTORY_SQL),
    "price_in_force": asof.PRICE_IN_FORCE_SQL.format(history=cleaning.INVOICE_HISTORY_SQL),
    "time_to_next_order": returning.TIME_TO_NEXT_ORDER_SQL,
    "bought_together": baskets.BOUGHT_TOGETHER_SQL,
    "distinct_branch_count": reports.DISTINCT_BRANCH_COUNT_SQL,
    "min_quantity": reports.MIN_QUANTITY_SQL,
    "payment_counts": reports.PAYMENT_COUNTS_SQL,
    "payment_summary": reports.PAYMENT_SUMMARY_SQL,
    "quantity_by_payment": reports.QUANTITY_BY_PAYMENT_SQL,
    "city_category_ratings": reports.CITY_CATEGORY_RATINGS_SQL,
    "category_profit": reports.CATEGORY_PROFIT_SQL,
    "branch_shift_counts": reports.BRANCH_SHIFT_COUNTS_SQL,
    "top_rated_category": reports.TOP_RATED_CATEGORY_SQL,
    "busiest_weekday": reports.BUSIEST_WEEKDAY_SQL,
    "preferred_payment": reports.PREFERRED_PAYMENT_SQL,
    "yoy_revenue_decline": reports.YOY_REVENUE_DECLINE_SQL,
    "table_shape": profiling.TABLE_SHAPE_SQL,
    "column_info": profiling.COLUMN_INFO_SQL,
    "null_counts": profiling.NULL_COUNTS_SQL,
    "duplicate_count": profiling.DUPLICATE_COUNT_SQL,
    "describe_numeric": profiling.DESCRIBE_NUMERIC_SQL,
}

_CLEAN = cleaning.CLEAN_SALES_SQL

# Queries over the clean rows; their SQL names the clean rows as {clean}.
_OVER_CLEAN = {
    "preview_rows": "SELECT * FROM ({clean}) ORDER BY ALL LIMIT 5",
    "date_bounds": overview.DATE_BOUNDS_SQL,
    "dimension_values": overview.DIMENSION_VALUES_SQL,
    "sales_kpis": overview.SALES_KPIS_SQL,
    "monthly_revenue": overview.MONTHLY_REVENUE_SQL,
    "payment_revenue_share": overview.PAYMENT_REVENUE_SHARE_SQL,
    "category_revenue": overview.CATEGORY_REVENUE_SQL,
    "weekday_revenue": overview.WEEKDAY_REVENUE_SQL,
    "category_performance": overview.CATEGORY_PERFORMANCE_SQL,
    "rating_distribution": stats.RATING_DISTRIBUTION_SQL,
    "correlation_matrix": stats.CORRELATION_MATRIX_SQL,
    "branch_kpis": features.BRANCH_KPIS_SQL,
    "branch_category_revenue": features.BRANCH_CATEGORY_REVENUE_SQL,
    "branch_category_shares": features.BRANCH_CATEGORY_SHARES_SQL,
    "standardize_features": features.STANDARDIZE_FEATURES_SQL,
    "weekly_category_sales": features.WEEKLY_CATEGORY_SALES_SQL,
    "lag_features": features.LAG_FEATURES_SQL,
    "rolling_features": features.ROLLING_FEATURES_SQL,
    "calendar_features": features.CALENDAR_FEATURES_SQL,
    "forecast_features": features.FORECAST_FEATURES_SQL,
    "time_split": features.TIME_SPLIT_SQL,
    "category_price_baseline": pricing.CATEGORY_PRICE_BASELINE_SQL,
    "price_scenarios": pricing.PRICE_SCENARIOS_SQL,
    "spelling_variants": quality.SPELLING_VARIANTS_SQL,
    "conform_spellings": quality.CONFORM_SPELLINGS_SQL,
    "reconcile_loaded_table": quality.RECONCILE_LOADED_SQL,
}

CHECK_SQL.update({name: sql.replace("{clean}", _CLEAN) for name, sql in _OVER_CLEAN.items()})

CHECK_SQL.update(
    {
    }
)


def _with_first_arrival() -> str:
    """Clean rows with the earliest arrival among their raw copies."""
    return f"""
    SELECT invoice_id, Branch AS branch, City AS city, category, price_value AS unit_price, quantity,
           sale_date AS date, time, payment_method, rating, profit_margin,
           price_value * quantity AS total, received_at
    FROM (
      SELECT *, {cleaning.PRICE_VALUE_SQL} AS price_value, {cleaning.SALE_DATE_SQL} AS sale_date
      FROM (SELECT invoice_id, Branch, City, category, unit_price, quantity, date, time,
                   payment_method, rating, profit_margin, min(received_at) AS received_at
            FROM pos_transactions WHERE {cleaning.COMPLETE_ROW_PREDICATE_SQL} GROUP BY ALL)
    )
    WHERE price_value IS NOT NULL AND sale_date IS NOT NULL
    """


CHECK_SQL["arrival_delays"] = quality.ARRIVAL_DELAYS_SQL.format(earliest=_with_first_arrival())
