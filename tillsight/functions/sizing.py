"""Broadcasting only under a proven size bound.

A broadcast copies a table to every executor, so it is safe only when the
table's size is known not to grow with the data.  These helpers hint a
broadcast when the row count is known (the caller built the rows) or has
been checked with a capped count; otherwise the join is left to Spark's
adaptive execution, which picks a shuffle join from measured sizes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Rows a hinted broadcast may hold.  Lookup tables here have a handful of
# rows; the cap only guards against a caller passing a fact-sized table.
MAX_BROADCAST_ROWS = 100_000


def broadcast_if_small(df: DataFrame, known_rows: int | None = None, max_rows: int = MAX_BROADCAST_ROWS) -> DataFrame:
    """``df`` hinted for broadcast if it has at most ``max_rows`` rows.

    ``known_rows`` skips the check for tables built from a list on the
    driver; otherwise rows are counted up to ``max_rows + 1`` only.
    """
    rows = known_rows if known_rows is not None else df.limit(max_rows + 1).count()
    return F.broadcast(df) if rows <= max_rows else df
