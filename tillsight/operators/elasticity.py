"""Price elasticity of each category, estimated from its sales.

Volume and price of every store and month are compared within the store and within the
month, so that neither large stores nor busy months pass for an effect of the price.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillsight.functions.sizing import broadcast_if_small
from tillsight.session import materialize

#: Share of the log price's variance that the two effects must leave.
LEAST_VARIANCE = 1e-9


def _monthly_cells(sales: DataFrame) -> DataFrame:
    """Log volume and mean log price per category, store and month (counted from year 0)."""
    month = (F.year("date") * 12 + F.month("date")).alias("month")
    cells = sales.where("unit_price > 0").groupBy("category", "branch", month).agg(F.sum("quantity").alias("volume"), F.avg(F.log("unit_price")).alias("log_price"))
    return cells.where("volume > 0").select("category", "branch", "month", F.log("volume").alias("log_volume"), "log_price")


def _normal_equations(cells: DataFrame, first_month: int, n_months: int) -> DataFrame:
    """(category, cell, total): the sums that the fit needs, with store effects taken out.

    What a store adds follows from its own months alone, so tasks add up their stores
    and only these sums are shuffled.  The layout of ``cell`` is that of ``_fit``.
    """
    stores = cells.groupBy("category", "branch").agg(F.collect_list(F.struct("month", "log_price", "log_volume")).alias("c"))
    stores = stores.select("category", F.col("c.month").alias("month"), F.col("c.log_price").alias("x"), F.col("c.log_volume").alias("y"))

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sums: dict[str, np.ndarray] = {}
            for category, months, x, y in zip(*[c.to_pylist() for c in batch.columns]):
                total = sums.setdefault(category, np.zeros(n_months * (n_months + 2) + 5))
                at, x, y = np.array(months) - first_month, np.array(x), np.array(y)
                among, of_price, of_volume, rest = np.split(total, np.cumsum([n_months * n_months, n_months, n_months]))
                own_price, own_volume = x - x.mean(), y - y.mean()
                among = among.reshape(n_months, n_months)
                among[np.ix_(at, at)] -= 1 / len(at)
                among[at, at] += 1
                of_price[at] += own_price
                of_volume[at] += own_volume
                rest += [len(at), own_price @ own_price, own_price @ own_volume, x.sum(), x @ x]
            for category, total in sums.items():
                used = np.flatnonzero(total)
                yield pa.RecordBatch.from_arrays([pa.array([category] * len(used), pa.string()), pa.array(used), pa.array(total[used])], ["category", "cell", "total"])

    return stores.mapInArrow(add_up, "category string, cell long, total double").groupBy("category", "cell").agg(F.sum("total").alias("total"))


def _fit(sums: np.ndarray, n_months: int) -> tuple[int, float | None]:
    """Number of cells and elasticity, or None if the effects explain the price."""
    among, of_price, of_volume, rest = np.split(sums, np.cumsum([n_months * n_months, n_months, n_months]))
    n, price_squares, products, price_sum, all_squares = rest
    # Months that no store links leave the equations open; any solution will do.
    month_effects = np.linalg.lstsq(among.reshape(n_months, n_months), np.stack([of_price, of_volume], axis=1), rcond=1e-10)[0]
    left = price_squares - of_price @ month_effects[:, 0]
    if left <= LEAST_VARIANCE * (all_squares - price_sum**2 / n) or left <= 1e-12 * price_squares or price_squares <= 1e-24 * all_squares:
        return int(n), None
    return int(n), float((products - of_price @ month_effects[:, 1]) / left)


def estimated_elasticity(sales: DataFrame, assumed: DataFrame) -> DataFrame:
    """Each category's elasticity as its sales show it, beside the assumed one.

    A cell is a store and a month.  The log of its volume is fitted by least squares as a
    store effect, a month effect and elasticity times the mean log price.  Null where
    prices hardly differ once both effects are taken out.
    """
    cells = materialize(_monthly_cells(sales), "monthly_cells")
    first, last = cells.agg(F.min("month"), F.max("month")).first()
    n_months = (last or 0) - (first or 0) + 1

    def fit(rows: pd.DataFrame) -> pd.DataFrame:
        sums = np.zeros(n_months * (n_months + 2) + 5)
        sums[rows.cell] = rows.total
        n, elasticity = _fit(sums, n_months)
        return pd.DataFrame({"category": [rows.category.iloc[0]], "n_cells": [n], "elasticity": pd.Series([elasticity], dtype=object)})

    fitted = _normal_equations(cells, first or 0, n_months).groupBy("category").applyInPandas(fit, "category string, n_cells long, elasticity double")
    return fitted.join(broadcast_if_small(assumed.select("category", F.col("elasticity").alias("assumed_elasticity"))), "category", "left").select(
        "category", "n_cells", "elasticity", "assumed_elasticity"
    )
