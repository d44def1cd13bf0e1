"""Cleaning of the raw till feed.

The rules: keep one copy of each distinct export row, drop rows missing any
sale value, parse price and date, and set aside (quarantine) rows whose price
or date does not parse.  Rows that share an invoice number but differ in any
value are all kept; text is never trimmed or case-folded.

An export may lack columns, such as that of a till without prices.  The rules
then hold for the columns it has, and steps that need a missing one are left out.

Scale notes: whole-row de-duplication is one hash aggregate over the export
columns with a map-side partial aggregate, so copies within a task collapse
before the shuffle.  The completeness filter only reads row values, so it runs
before the shuffle as well.  Parsing (built-in expressions inside whole-stage
code) runs after it, once per distinct row (see ``after_dedup``).
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillsight.functions.parsing import parse_day_first_date, parse_price
from tillsight.schema import CLEAN_COLUMNS, DOUBLE_EXPORT_COLUMNS, EXPORT_COLUMNS


def exported_columns(raw: DataFrame) -> list[str]:
    """The export columns that a frame has, in export order."""
    return [c for c in EXPORT_COLUMNS if c in raw.columns]


def missing_any_export_value(columns: list[str] = EXPORT_COLUMNS) -> Column:
    """True where any of the export columns is null or a double one is NaN."""
    missing = [F.col(c).isNull() for c in columns]
    missing += [F.isnan(F.col(c)) for c in columns if c in DOUBLE_EXPORT_COLUMNS]
    return reduce(lambda a, b: a | b, missing)


def drop_duplicate_rows(raw: DataFrame) -> DataFrame:
    """One row per distinct combination of the eleven export columns.

    Null equals null and NaN equals NaN; arrival stamps are ignored.
    """
    return raw.select(*EXPORT_COLUMNS).distinct()


def drop_incomplete_rows(raw: DataFrame) -> DataFrame:
    """Rows with every export value present; other columns pass through."""
    return raw.where(~missing_any_export_value())


def parse_currency(raw: DataFrame, col: str = "unit_price") -> DataFrame:
    """Each distinct non-null price text with its dollar amount, or null."""
    texts = raw.select(F.col(col).alias("price_text")).where(F.col("price_text").isNotNull()).distinct()
    return texts.select("price_text", parse_price("price_text").alias("unit_price"))


def parse_sale_date(raw: DataFrame, col: str = "date") -> DataFrame:
    """Each distinct non-null date text with its calendar date, or null."""
    texts = raw.select(F.col(col).alias("date_text")).where(F.col("date_text").isNotNull()).distinct()
    return texts.select("date_text", parse_day_first_date("date_text").alias("sale_date"))


def add_line_total(df: DataFrame, name: str = "total") -> DataFrame:
    """Add price times quantity as a new column."""
    return df.withColumn(name, F.col("unit_price") * F.col("quantity"))


def distinct_parsed_rows(raw: DataFrame, *extra_aggs) -> DataFrame:
    """Distinct complete export rows with their copy count (``_copies``),
    any extra aggregates over the copies, and parsed ``_price`` and
    ``_sale_date``.

    The parsers run in the projection above the de-duplicating aggregate,
    so they see each distinct row once, after the shuffle, instead of every
    raw copy before it.  Filters on the parse results must go through
    ``after_dedup`` to stay up there.
    """
    columns = exported_columns(raw)
    complete = raw.where(~missing_any_export_value(columns))
    return with_parsed_values(complete.groupBy(*columns).agg(F.count(F.lit(1)).alias("_copies"), *extra_aggs))


def with_parsed_values(rows: DataFrame) -> DataFrame:
    """Add ``_price`` and ``_sale_date``, each if its text is there to be parsed."""
    parsers = {"_price": ("unit_price", parse_price), "_sale_date": ("date", parse_day_first_date)}
    return rows.withColumns({name: parse(text) for name, (text, parse) in parsers.items() if text in rows.columns})


def _unparsed(parsed: DataFrame) -> Column:
    tests = [F.col(c).isNull() for c in ("_price", "_sale_date") if c in parsed.columns]
    return reduce(lambda a, b: a | b, tests, F.lit(False))


def after_dedup(condition: Column) -> Column:
    """Wrap a test on parse results so the optimizer keeps it above the
    de-duplicating aggregate.

    Catalyst pushes a filter on grouping columns below an aggregate, which
    here would run the parsers on every raw row and then again on every
    distinct row.  A condition that also reads the group size cannot move
    below the aggregate that produces it; the size of a group is never zero,
    so the result is the plain condition.
    """
    return F.when(F.col("_copies") > 0, condition)


def to_clean_rows(parsed: DataFrame, extra: list = ()) -> DataFrame:
    """Clean-schema rows of a parsed frame whose price and date parsed.

    A column that the export lacks is not made up, and without price or quantity
    there is no total.
    """
    parsed_values = {"unit_price": "_price", "date": "_sale_date"}
    columns = [F.col(parsed_values.get(c, c)).alias(c.lower()) for c in exported_columns(parsed)]
    if {"unit_price", "quantity"} <= set(parsed.columns):
        columns.append((F.col("_price") * F.col("quantity")).alias("total"))
    return parsed.where(after_dedup(~_unparsed(parsed))).select(*columns, *extra)


def to_quarantine_rows(parsed: DataFrame, extra: list = ()) -> DataFrame:
    """Export rows of a parsed frame whose price or date did not parse, with the reason."""
    names = {"_price": "price", "_sale_date": "date"}
    reasons = [F.when(F.col(c).isNull(), F.lit(name)) for c, name in names.items() if c in parsed.columns]
    bad = parsed.where(after_dedup(_unparsed(parsed)))
    return bad.select(*exported_columns(parsed), F.concat_ws(",", *reasons).alias("reason"), *extra)


def clean_sales(raw: DataFrame) -> DataFrame:
    """Typed, de-duplicated, complete sale lines with a line total.

    Works on the export columns that ``raw`` has, see ``to_clean_rows``.
    """
    return to_clean_rows(distinct_parsed_rows(raw))


def quarantined_rows(raw: DataFrame) -> DataFrame:
    """Distinct complete raw rows whose price or date does not parse, with the reason."""
    return to_quarantine_rows(distinct_parsed_rows(raw))


def clean_and_quarantine(raw: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Both outputs of the cleaning step from one parsed frame.

    Callers that write both should persist or checkpoint the raw input (or
    the parsed frame) so the de-duplication shuffle runs once.
    """
    parsed = distinct_parsed_rows(raw)
    return to_clean_rows(parsed), to_quarantine_rows(parsed)


def clean_sales_with_arrival(raw: DataFrame, how: str = "min") -> DataFrame:
    """Clean rows carrying the earliest (``min``) or latest (``max``) arrival
    time among the raw copies that produced each row, as ``received_at``."""
    agg = F.min if how == "min" else F.max
    parsed = distinct_parsed_rows(raw, agg("received_at").alias("received_at"))
    return to_clean_rows(parsed, extra=["received_at"])


def cleaning_audit(raw: DataFrame) -> DataFrame:
    """One row counting the rows lost at each cleaning step.

    rows_in = duplicates_removed + nulls_removed + rows_quarantined + rows_out.
    The raw rows are grouped once by the export columns; every count follows
    from the group sizes and per-group flags, so the feed is read once.
    """
    groups = raw.groupBy(*EXPORT_COLUMNS).agg(F.count(F.lit(1)).alias("copies"))
    flagged = groups.select(
        "copies",
        missing_any_export_value().alias("incomplete"),
        (parse_price("unit_price").isNull() | parse_day_first_date("date").isNull()).alias("unparsed"),
    )
    zero = F.lit(0).cast("bigint")
    return flagged.agg(
        F.coalesce(F.sum("copies"), zero).alias("rows_in"),
        F.coalesce(F.sum(F.col("copies") - 1), zero).alias("duplicates_removed"),
        F.count_if(F.col("incomplete")).alias("nulls_removed"),
        F.count_if(~F.col("incomplete") & F.col("unparsed")).alias("rows_quarantined"),
        F.count_if(~F.col("incomplete") & ~F.col("unparsed")).alias("rows_out"),
    )


def filter_sales(
    sales: DataFrame,
    start=None,
    end=None,
    categories: list[str] | None = None,
    payment_methods: list[str] | None = None,
) -> DataFrame:
    """Clean rows inside an inclusive date range and the listed categories
    and payment methods.  ``None`` restricts nothing; an empty list matches
    nothing.  Matching is exact text."""
    cond = F.lit(True)
    if start is not None:
        cond = cond & (F.col("date") >= F.lit(start).cast("date"))
    if end is not None:
        cond = cond & (F.col("date") <= F.lit(end).cast("date"))
    for col, values in (("category", categories), ("payment_method", payment_methods)):
        if values is not None:
            cond = cond & (F.col(col).isin(list(values)) if values else F.lit(False))
    return sales.where(cond)


def invoice_conflicts(sales: DataFrame) -> DataFrame:
    """Invoices with two or more clean versions and how many fields differ.

    Clean rows hold no nulls or NaN, so a field takes more than one value
    exactly when its minimum and maximum differ; that keeps the whole test in
    one partially combined aggregate instead of eleven distinct counts.
    """
    fields = [c for c in CLEAN_COLUMNS if c != "invoice_id"]
    differing = reduce(
        lambda a, b: a + b,
        [(F.min(c) != F.max(c)).cast("int") for c in fields],
    )
    return (
        sales.groupBy("invoice_id")
        .agg(F.count(F.lit(1)).alias("n_versions"), differing.alias("fields_differing"))
        .where(F.col("n_versions") >= 2)
    )


def invoice_history(raw: DataFrame) -> DataFrame:
    """Every version of each invoice with the period in which it was current.

    Arrivals are all complete rows that parse.  A version begins with an invoice's
    first arrival and with each whose clean values differ from those of the arrival
    before, so a repeated copy begins none, but values that come back do.  ``valid_to``
    is null for the current version.  Of different values that arrive at the same
    instant the smallest count.

    All steps look at an invoice's arrivals in one order, so they share one shuffle
    and one sort.
    """
    complete = raw.where(~missing_any_export_value()).withColumn("_copies", F.lit(1))
    arrivals = to_clean_rows(with_parsed_values(complete), extra=["received_at"])
    values = [c for c in CLEAN_COLUMNS if c != "invoice_id"]
    in_order = Window.partitionBy("invoice_id").orderBy("received_at", *values)
    instants = arrivals.withColumn("_before", F.lag("received_at").over(in_order)).where(
        F.col("_before").isNull() | (F.col("_before") != F.col("received_at"))
    )
    version = F.struct(*values)
    versions = instants.withColumn("_before", F.lag(version).over(in_order)).where(
        F.col("_before").isNull() | (F.col("_before") != version)
    )
    return versions.withColumn("valid_to", F.lead("received_at").over(in_order)).select(
        *CLEAN_COLUMNS, F.col("received_at").alias("valid_from"), "valid_to", F.col("valid_to").isNull().alias("is_current")
    )


# Check SQL (DuckDB dialect) over the stored tables, used by the tests to
# check the Spark operators against an independent engine.

EXPORT_COLUMN_LIST_SQL = (
    "invoice_id, Branch, City, category, unit_price, quantity, date, time, "
    "payment_method, rating, profit_margin"
)

COMPLETE_ROW_PREDICATE_SQL = """
    invoice_id IS NOT NULL AND Branch IS NOT NULL AND City IS NOT NULL
    AND category IS NOT NULL AND unit_price IS NOT NULL AND quantity IS NOT NULL
    AND date IS NOT NULL AND time IS NOT NULL AND payment_method IS NOT NULL
    AND rating IS NOT NULL AND profit_margin IS NOT NULL
    AND NOT isnan(quantity) AND NOT isnan(rating) AND NOT isnan(profit_margin)
"""

PRICE_VALUE_SQL = """
    CASE WHEN regexp_full_match(
            regexp_replace(replace(unit_price, '$', ''), '^\\s+|\\s+$', '', 'g'),
            '-?[0-9]+(\\.[0-9]+)?')
         THEN CAST(regexp_replace(replace(unit_price, '$', ''), '^\\s+|\\s+$', '', 'g') AS DOUBLE)
    END
"""

SALE_DATE_SQL = """
    CAST(try_strptime(
        CASE
          WHEN regexp_full_match(date, '([0-9]{1,2})/([0-9]{1,2})/([0-9]{4}|[0-9]{2})') THEN
            CASE WHEN length(regexp_extract(date, '/([0-9]+)$', 1)) = 2
                 THEN '20' || regexp_extract(date, '/([0-9]+)$', 1)
                 ELSE regexp_extract(date, '/([0-9]+)$', 1) END
            || '-' || lpad(regexp_extract(date, '^[0-9]+/([0-9]+)/', 1), 2, '0')
            || '-' || lpad(regexp_extract(date, '^([0-9]+)/', 1), 2, '0')
          WHEN regexp_full_match(date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN date
        END, '%Y-%m-%d') AS DATE)
"""

PARSED_DISTINCT_ROWS_SQL = f"""
    SELECT *, {PRICE_VALUE_SQL} AS price_value, {SALE_DATE_SQL} AS sale_date
    FROM (SELECT DISTINCT {EXPORT_COLUMN_LIST_SQL} FROM pos_transactions
          WHERE {COMPLETE_ROW_PREDICATE_SQL})
"""

CLEAN_SALES_SQL = f"""
    SELECT invoice_id, Branch AS branch, City AS city, category,
           price_value AS unit_price, quantity, sale_date AS date, time,
           payment_method, rating, profit_margin, price_value * quantity AS total
    FROM ({PARSED_DISTINCT_ROWS_SQL})
    WHERE price_value IS NOT NULL AND sale_date IS NOT NULL
"""

QUARANTINED_ROWS_SQL = f"""
    SELECT {EXPORT_COLUMN_LIST_SQL},
           concat_ws(',', CASE WHEN price_value IS NULL THEN 'price' END,
                          CASE WHEN sale_date IS NULL THEN 'date' END) AS reason
    FROM ({PARSED_DISTINCT_ROWS_SQL})
    WHERE price_value IS NULL OR sale_date IS NULL
"""

CLEANING_AUDIT_SQL = f"""
    WITH groups AS (
      SELECT {EXPORT_COLUMN_LIST_SQL}, count(*) AS copies
      FROM pos_transactions GROUP BY ALL
    ), flagged AS (
      SELECT copies,
             NOT ({COMPLETE_ROW_PREDICATE_SQL}) AS incomplete,
             ({PRICE_VALUE_SQL}) IS NULL OR ({SALE_DATE_SQL}) IS NULL AS unparsed
      FROM groups
    )
    SELECT CAST(coalesce(sum(copies), 0) AS BIGINT) AS rows_in,
           CAST(coalesce(sum(copies - 1), 0) AS BIGINT) AS duplicates_removed,
           CAST(count(*) FILTER (WHERE incomplete) AS BIGINT) AS nulls_removed,
           CAST(count(*) FILTER (WHERE NOT incomplete AND unparsed) AS BIGINT) AS rows_quarantined,
           CAST(count(*) FILTER (WHERE NOT incomplete AND NOT unparsed) AS BIGINT) AS rows_out
    FROM flagged
"""

DROP_DUPLICATE_ROWS_SQL = f"SELECT DISTINCT {EXPORT_COLUMN_LIST_SQL} FROM pos_transactions"

DROP_INCOMPLETE_ROWS_SQL = f"SELECT * FROM pos_transactions WHERE {COMPLETE_ROW_PREDICATE_SQL}"

PARSE_CURRENCY_SQL = f"""
    SELECT unit_price AS price_text, {PRICE_VALUE_SQL} AS unit_price
    FROM (SELECT DISTINCT unit_price FROM pos_transactions WHERE unit_price IS NOT NULL)
"""

PARSE_SALE_DATE_SQL = f"""
    SELECT date AS date_text, {SALE_DATE_SQL} AS sale_date
    FROM (SELECT DISTINCT date FROM pos_transactions WHERE date IS NOT NULL)
"""

ADD_LINE_TOTAL_SQL = """
    SELECT invoice_id, unit_price, quantity, unit_price * quantity AS line_total
    FROM loaded_transactions
"""

FILTER_SALES_SQL = f"""
    SELECT * FROM ({CLEAN_SALES_SQL})
    WHERE date BETWEEN DATE '2023-03-01' AND DATE '2023-08-31'
      AND category IN ('Apparel and shoes', 'Toys and hobbies')
      AND payment_method IN ('Cash', 'Mobile wallet')
"""

INVOICE_CONFLICTS_SQL = f"""
    SELECT invoice_id, count(*) AS n_versions,
           CAST((count(DISTINCT branch) > 1)::INT + (count(DISTINCT city) > 1)::INT
              + (count(DISTINCT category) > 1)::INT + (count(DISTINCT unit_price) > 1)::INT
              + (count(DISTINCT quantity) > 1)::INT + (count(DISTINCT date) > 1)::INT
              + (count(DISTINCT time) > 1)::INT + (count(DISTINCT payment_method) > 1)::INT
              + (count(DISTINCT rating) > 1)::INT + (count(DISTINCT profit_margin) > 1)::INT
              + (count(DISTINCT total) > 1)::INT AS INTEGER) AS fields_differing
    FROM ({CLEAN_SALES_SQL})
    GROUP BY invoice_id HAVING count(*) >= 2
"""

# Ties at one instant are left to the smallest values, as in the Spark code.
INVOICE_HISTORY_SQL = f"""
    WITH arrivals AS (
      SELECT invoice_id, received_at,
             min(struct_pack(branch := Branch, city := City, category := category, unit_price := price_value,
                             quantity := quantity, date := sale_date, time := time, payment_method := payment_method,
                             rating := rating, profit_margin := profit_margin, total := price_value * quantity)) AS v
      FROM (SELECT *, {PRICE_VALUE_SQL} AS price_value, {SALE_DATE_SQL} AS sale_date
            FROM pos_transactions WHERE {COMPLETE_ROW_PREDICATE_SQL})
      WHERE price_value IS NOT NULL AND sale_date IS NOT NULL
      GROUP BY ALL
    ), versions AS (
      SELECT * FROM arrivals
      QUALIFY lag(v) OVER (PARTITION BY invoice_id ORDER BY received_at) IS DISTINCT FROM v
    )
    SELECT invoice_id, v.branch, v.city, v.category, v.unit_price, v.quantity, v.date, v.time, v.payment_method,
           v.rating, v.profit_margin, v.total, received_at AS valid_from,
           lead(received_at) OVER w AS valid_to, lead(received_at) OVER w IS NULL AS is_current
    FROM versions WINDOW w AS (PARTITION BY invoice_id ORDER BY received_at)
"""
