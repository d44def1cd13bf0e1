"""Joining each row to what was valid at its moment, without comparing ranges.

Both sides are laid on one time line per key, which is cut into periods.  What is valid
when a period begins follows from the newest row of each earlier one, a small table.
Then every period is looked through on its own, so a key with very many rows is spread
over as many tasks as it has periods.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillsight.session import materialize

#: Length of a period in days.
PERIOD_DAYS = 30


def as_of_join(rows: DataFrame, states: DataFrame, key: str, moment: str, since: str, period_days: int = PERIOD_DAYS) -> DataFrame:
    """``rows`` with ``state``, the newest row of ``states`` whose ``since`` isn't after ``moment``.

    ``state`` is a struct of the columns of ``states`` but the key, or null if there was
    none yet.  Of states that begin at the same instant the largest counts, column by
    column.  Rows without key or moment have none.
    """
    period = lambda at: F.floor(F.unix_micros(at) / (period_days * 86_400_000_000))
    state = F.struct(since, *[c for c in states.columns if c not in (key, since)])
    begins = states.where(F.col(key).isNotNull() & F.col(since).isNotNull()).select(
        F.col(key).alias("_key"), period(F.col(since)).alias("_period"), F.col(since).alias("_at"), F.lit(0).alias("_kind"), state.alias("_state"), F.lit(None).cast(rows.schema).alias("_row")
    )
    asked = rows.select(
        F.col(key).alias("_key"), period(F.col(moment)).alias("_period"), F.col(moment).alias("_at"), F.lit(1).alias("_kind"), F.lit(None).cast(begins.schema["_state"].dataType).alias("_state"), F.struct(*rows.columns).alias("_row")
    )
    line = begins.unionByName(asked)
    # The newest state of every period, carried into the next one that has rows.
    newest = line.groupBy("_key", "_period").agg(F.max("_state").alias("_newest"))
    before = Window.partitionBy("_key").orderBy("_period").rowsBetween(Window.unboundedPreceding, -1)
    carried = newest.withColumn("_state", F.last("_newest", ignorenulls=True).over(before)).where("_state is not null")
    carried = carried.select("_key", "_period", F.lit(None).cast("timestamp").alias("_at"), F.lit(0).alias("_kind"), "_state", F.lit(None).cast(rows.schema).alias("_row"))
    # Carried states have no moment, so they come first; at one moment states come before rows.
    so_far = Window.partitionBy("_key", "_period").orderBy("_at", "_kind", "_state").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    known = F.when(F.col("_key").isNotNull() & F.col("_at").isNotNull(), F.last("_state", ignorenulls=True).over(so_far))
    return line.unionByName(carried).withColumn("state", known).where("_kind = 1").select("_row.*", "state")


def price_in_force(loaded: DataFrame, versions: DataFrame) -> DataFrame:
    """For each loaded sale line, its invoice's version in the feed when it was loaded.

    ``versions`` are those of ``invoice_history``.  ``price_change`` is the loaded price
    less the one in force; both are null if the invoice hadn't arrived by then.
    """
    states = materialize(versions.select("invoice_id", "valid_from", F.col("unit_price").alias("price"), F.col("quantity").alias("units")), "feed_versions")
    found = as_of_join(loaded.select("invoice_id", "branch", "loaded_at", "unit_price", "quantity"), states, "invoice_id", "loaded_at", "valid_from")
    return found.select(
        "invoice_id", "branch", "loaded_at", "unit_price", "quantity",
        F.col("state.valid_from").alias("valid_from"), F.col("state.price").alias("price_in_force"), F.col("state.units").alias("quantity_in_force"), (F.col("unit_price") - F.col("state.price")).alias("price_change"),
    )


# Check SQL (DuckDB dialect), used by the tests; ``{history}`` stands for the invoice versions.

PRICE_IN_FORCE_SQL = """
    SELECT l.invoice_id, l.branch, l.loaded_at, l.unit_price, l.quantity, h.valid_from,
           h.unit_price AS price_in_force, h.quantity AS quantity_in_force, l.unit_price - h.unit_price AS price_change
    FROM loaded_transactions l ASOF LEFT JOIN ({history}) h ON l.invoice_id = h.invoice_id AND l.loaded_at >= h.valid_from
"""
