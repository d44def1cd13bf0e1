"""Data quality of the till feed: spelling variants of dimension values and their
mending, how late sale lines arrive, and whether the loaded table holds the feed."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillsight.functions.parsing import delay_micros
from tillsight.functions.sizing import broadcast_if_small
from tillsight.operators.cleaning import clean_sales_with_arrival
from tillsight.schema import CLEAN_COLUMNS
from tillsight.session import materialize

DIMENSIONS = ("branch", "city", "category", "payment_method")


def _spelling_counts(sales: DataFrame, cols: tuple[str, ...]) -> DataFrame:
    """Rows per column and spelling, with the spelling trimmed and in lower case."""
    pairs = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("value")) for c in cols])
    counts = sales.select(F.inline(pairs)).groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("n_rows"))
    return counts.withColumn("normalized", F.lower(F.trim("value")))


def spelling_variants(sales: DataFrame, cols: tuple[str, ...] = DIMENSIONS) -> DataFrame:
    """Values that differ only by case or surrounding white space.

    One row per (column, spelling) whose normalised form (trimmed, lower
    case) has more than one spelling, with the rows using that spelling.
    The values are unpivoted once and counted in one aggregate; the variant
    test is a window over the small (column, spelling) counts.
    """
    spellings = F.count(F.lit(1)).over(Window.partitionBy("column_name", "normalized"))
    return (
        _spelling_counts(sales, cols).withColumn("_spellings", spellings)
        .where(F.col("_spellings") > 1)
        .select("column_name", "normalized", "value", "n_rows")
    )


def respellings(sales: DataFrame, cols: tuple[str, ...] = DIMENSIONS) -> DataFrame:
    """The values to respell: (column, ``value``, ``spelling`` to use instead).

    Values equal but for case and surrounding spaces get the spelling, spaces removed,
    that most rows have; of equally frequent ones the first by code point.
    """
    counts = _spelling_counts(sales, cols).withColumn("_trimmed", F.trim("value"))
    used = counts.withColumn("_used", F.sum("n_rows").over(Window.partitionBy("column_name", "normalized", "_trimmed")))
    most_used_first = Window.partitionBy("column_name", "normalized").orderBy(F.desc("_used"), "_trimmed")
    chosen = used.withColumn("spelling", F.first("_trimmed").over(most_used_first))
    return chosen.where("value != spelling").select("column_name", "value", "spelling")


def conform_spellings(sales: DataFrame, cols: tuple[str, ...] = DIMENSIONS) -> DataFrame:
    """All rows, with one spelling for values that differ by case or surrounding spaces.

    Only values that change are looked up.  They are few unless the feed is badly kept,
    so they are written down and counted first: a short list is broadcast, a long one
    joined by shuffle.  ``sales`` is read twice; hand over a written table.
    """
    changes = materialize(respellings(sales, cols), "respellings")

    def respell(rows: DataFrame, col: str) -> DataFrame:
        own = changes.where(F.col("column_name") == col).select(F.col("value").alias(col), F.col("spelling").alias("_spelling"))
        joined = rows.join(broadcast_if_small(own), col, "left")
        return joined.withColumn(col, F.coalesce("_spelling", col)).drop("_spelling")

    return reduce(respell, cols, sales).select(*sales.columns)


def reconcile_loaded(sales: DataFrame, loaded: DataFrame) -> DataFrame:
    """Per invoice on either side: its versions in the feed, in the loaded table and in
    both, and a ``status`` that says whether the loaded table has what the feed has.

    A version is a distinct set of sale values; the total follows from them and the
    load time says nothing about the sale, so neither counts.
    """
    values = [c for c in CLEAN_COLUMNS if c != "total"]
    sides = sales.select(*values, F.lit(1).alias("fed"), F.lit(0).alias("held")).unionByName(
        loaded.select(*values, F.lit(0).alias("fed"), F.lit(1).alias("held"))
    )
    versions = sides.groupBy(*values).agg(F.max("fed").alias("fed"), F.max("held").alias("held"))
    counts = versions.groupBy("invoice_id").agg(
        F.sum("fed").alias("feed_versions"),
        F.sum("held").alias("loaded_versions"),
        F.sum(F.col("fed") * F.col("held")).alias("shared_versions"),
    )
    status = (
        F.when(F.col("loaded_versions") == 0, "not loaded")
        .when(F.col("feed_versions") == 0, "not in feed")
        .when(F.col("shared_versions") == F.col("feed_versions"), "agrees")
        .otherwise("differs")
    )
    return counts.select("invoice_id", status.alias("status"), "feed_versions", "loaded_versions", "shared_versions")


def arrival_delays(raw: DataFrame, late_after_hours: int = 48) -> DataFrame:
    """Per store: clean lines, lines that first arrived more than
    ``late_after_hours`` after the sale moment (date plus till time, as
    UTC), their share, and the longest delay in hours."""
    clean = clean_sales_with_arrival(raw, how="min")
    delay = delay_micros("received_at")
    late = delay > late_after_hours * 3_600_000_000
    return clean.groupBy("branch").agg(
        F.count(F.lit(1)).alias("n_lines"),
        F.count_if(late).alias("n_late"),
        (F.count_if(late) / F.count(F.lit(1))).alias("share_late"),
        (F.max(delay) / 3.6e9).alias("max_delay_hours"),
    )


# Check SQL (DuckDB dialect), used by the tests; ``{clean}`` stands for the
# clean rows and ``{earliest}`` for the clean rows with their first arrival.

SPELLING_VARIANTS_SQL = "\nUNION ALL\n".join(
    f"""SELECT '{c}' AS column_name, lower(trim({c})) AS normalized, {c} AS value, count(*) AS n_rows
    FROM ({{clean}}) GROUP BY {c}
    QUALIFY count(*) OVER (PARTITION BY lower(trim({c}))) > 1"""
    for c in DIMENSIONS
)

ARRIVAL_DELAYS_SQL = """
    WITH c AS ({earliest}),
    d AS (
      SELECT branch,
             epoch_us(received_at) - epoch_us(CAST(date AS TIMESTAMP))
             - CAST(1000000 AS BIGINT) * coalesce(CASE WHEN regexp_full_match(time, '[0-9]{{1,2}}:[0-9]{{2}}(:[0-9]{{2}})?')
                        THEN CAST(split_part(time, ':', 1) AS INTEGER) * 3600
                           + CAST(split_part(time, ':', 2) AS INTEGER) * 60
                           + coalesce(TRY_CAST(nullif(split_part(time, ':', 3), '') AS INTEGER), 0) END, 0) AS delay
      FROM c
    )
    SELECT branch, count(*) AS n_lines, count(*) FILTER (WHERE delay > 48 * 3600000000) AS n_late,
           count(*) FILTER (WHERE delay > 48 * 3600000000) / count(*) AS share_late,
           max(delay) / 3.6e9 AS max_delay_hours
    FROM d GROUP BY branch
"""

CONFORM_SPELLINGS_SQL = (
    "WITH c AS ({clean})"
    + "".join(
        f""", {c}_spellings AS (
      SELECT lower(trim({c}, ' ')) AS same, arg_min(spelling, (-n, spelling)) AS spelling
      FROM (SELECT {c}, trim({c}, ' ') AS spelling, count(*) OVER (PARTITION BY trim({c}, ' ')) AS n FROM c)
      GROUP BY 1)"""
        for c in DIMENSIONS
    )
    + """
    SELECT invoice_id, b.spelling AS branch, t.spelling AS city, k.spelling AS category, unit_price, quantity,
           date, time, p.spelling AS payment_method, rating, profit_margin, total
    FROM c JOIN branch_spellings b ON b.same = lower(trim(branch, ' '))
           JOIN city_spellings t ON t.same = lower(trim(city, ' '))
           JOIN category_spellings k ON k.same = lower(trim(category, ' '))
           JOIN payment_method_spellings p ON p.same = lower(trim(payment_method, ' '))
"""
)

RECONCILE_LOADED_SQL = """
    WITH feed AS (SELECT DISTINCT * EXCLUDE (total) FROM ({clean})),
    held AS (SELECT DISTINCT * EXCLUDE (total, loaded_at) FROM loaded_transactions),
    both_sides AS (SELECT * FROM feed INTERSECT SELECT * FROM held),
    f AS (SELECT invoice_id, count(*) AS n FROM feed GROUP BY 1),
    h AS (SELECT invoice_id, count(*) AS n FROM held GROUP BY 1),
    s AS (SELECT invoice_id, count(*) AS n FROM both_sides GROUP BY 1)
    SELECT invoice_id,
           CASE WHEN h.n IS NULL THEN 'not loaded' WHEN f.n IS NULL THEN 'not in feed'
                WHEN s.n = f.n THEN 'agrees' ELSE 'differs' END AS status,
           coalesce(f.n, 0) AS feed_versions, coalesce(h.n, 0) AS loaded_versions, coalesce(s.n, 0) AS shared_versions
    FROM f FULL JOIN h USING (invoice_id) LEFT JOIN s USING (invoice_id)
"""
