"""Distribution statistics: box plots, correlations and sketches."""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillsight.functions.sizing import broadcast_if_small
from tillsight.operators.quantiles import interpolated_quantiles
from tillsight.session import materialize

CORRELATION_COLUMNS = ["unit_price", "quantity", "rating", "profit_margin", "total"]


def rating_distribution(sales: DataFrame, by: str = "payment_method", value: str = "rating") -> DataFrame:
    """Box-plot statistics of a measure per group.

    The measure is first reduced to (group, value, count) rows, which is
    small whenever values repeat.  Quartiles interpolate linearly between
    closest ranks and are exact (see ``quantiles``, with the counts as
    weights).  The 1.5 x IQR fences go back to the executors as a table with
    one row per group (broadcast while groups are few), and whiskers and
    outlier counts are one conditional aggregate.  Whiskers never fall inside
    the box.
    """
    spark = sales.sparkSession
    observed = sales.select(F.col(by).alias("_k"), F.col(value).cast("double").alias("_v")).where(
        F.col("_v").isNotNull() & ~F.isnan("_v")
    )
    # One row per (group, distinct value) with its count: measures such as
    # ratings repeat heavily, so this partial aggregate shrinks the data to
    # groups x distinct values before anything is written or re-read.
    values = materialize(observed.groupBy("_k", "_v").agg(F.count(F.lit(1)).alias("_w")), "rating_values")
    summary = values.groupBy("_k").agg(
        F.sum("_w").alias("n"), F.min("_v").alias("lo"), F.max("_v").alias("hi")
    ).collect()
    counts = {r["_k"]: r["n"] for r in summary}
    q = interpolated_quantiles(
        values, "_k", "_v", [0.25, 0.5, 0.75], counts,
        {r["_k"]: r["lo"] for r in summary}, {r["_k"]: r["hi"] for r in summary}, weight="_w",
    )
    key_type = dict(values.dtypes)["_k"]
    fences = spark.createDataFrame(
        [(k, counts[k], q[(k, 0.25)], q[(k, 0.5)], q[(k, 0.75)]) for k in counts],
        f"_k {key_type}, n bigint, q1 double, median double, q3 double",
    )
    iqr = F.col("q3") - F.col("q1")
    low_fence, high_fence = F.col("q1") - 1.5 * iqr, F.col("q3") + 1.5 * iqr
    v = F.col("_v")
    stats = (
        values.join(broadcast_if_small(fences, known_rows=len(counts)), "_k")
        .groupBy("_k", "n", "q1", "median", "q3")
        .agg(
            F.min(F.when(v >= low_fence, v)).alias("_wl"),
            F.max(F.when(v <= high_fence, v)).alias("_wh"),
            F.coalesce(F.sum(F.when((v < low_fence) | (v > high_fence), F.col("_w"))), F.lit(0)).cast("bigint").alias("n_outliers"),
        )
    )
    return stats.select(
        F.col("_k").alias(by),
        "n",
        "q1",
        "median",
        "q3",
        F.least("_wl", "q1").alias("whisker_low"),
        F.greatest("_wh", "q3").alias("whisker_high"),
        "n_outliers",
    )


def correlation_matrix(df: DataFrame, cols: list[str] = CORRELATION_COLUMNS) -> DataFrame:
    """Pearson correlation of every ordered pair of columns, long form.

    One aggregate computes the co-moments of every unordered pair; a
    constant column or fewer than two rows gives null instead of a division
    error.  Rows with a null in either column are left out of that pair.
    """
    exprs = []
    for a, b in combinations(cols, 2):
        ca, cb = F.col(a).cast("double"), F.col(b).cast("double")
        corr = F.try_divide(F.regr_sxy(ca, cb), F.sqrt(F.regr_sxx(ca, cb) * F.regr_syy(ca, cb)))
        exprs.append(corr.alias(f"{a}__{b}"))
    for a in cols:
        ca = F.col(a).cast("double")
        exprs.append(F.when(F.regr_sxx(ca, ca) > 0, F.lit(1.0)).alias(f"{a}__{a}"))
    wide = df.agg(*exprs)
    cells = []
    for a in cols:
        for b in cols:
            name = f"{a}__{b}" if f"{a}__{b}" in wide.columns else f"{b}__{a}"
            cells.append(f"'{a}', '{b}', `{name}`")
    return wide.selectExpr(f"stack({len(cells)}, {', '.join(cells)}) as (col_a, col_b, corr)")


def approx_distinct_branches(sales: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of the distinct store count (relative error ~rsd)."""
    return sales.agg(F.approx_count_distinct("branch", rsd).cast("bigint").alias("n_branches_approx"))


def approx_rating_quantiles(
    sales: DataFrame, by: str = "payment_method", accuracy: int = 10_000
) -> DataFrame:
    """Rating quartiles per group from a mergeable quantile sketch.

    The rank error is at most n / accuracy, well inside 1% of n; each
    returned quantile is a rating that occurs in the group.  Counts are exact.
    """
    q = F.percentile_approx("rating", [0.25, 0.5, 0.75], accuracy)
    return sales.groupBy(by).agg(F.count(F.lit(1)).alias("n"), q.alias("_q")).select(
        by, "n", F.col("_q")[0].alias("q1"), F.col("_q")[1].alias("median"), F.col("_q")[2].alias("q3")
    )


# Check SQL (DuckDB dialect), used by the tests; ``{clean}`` stands for
# the clean rows.

RATING_DISTRIBUTION_SQL = """
    WITH c AS (SELECT payment_method, rating FROM ({clean})),
    q AS (
      SELECT payment_method, count(*) AS n, quantile_cont(rating, 0.25) AS q1,
             quantile_cont(rating, 0.5) AS median, quantile_cont(rating, 0.75) AS q3
      FROM c GROUP BY 1
    )
    SELECT q.payment_method, n, q1, median, q3,
           least(min(rating) FILTER (WHERE rating >= q1 - 1.5 * (q3 - q1)), q1) AS whisker_low,
           greatest(max(rating) FILTER (WHERE rating <= q3 + 1.5 * (q3 - q1)), q3) AS whisker_high,
           count(*) FILTER (WHERE rating < q1 - 1.5 * (q3 - q1) OR rating > q3 + 1.5 * (q3 - q1)) AS n_outliers
    FROM q JOIN c USING (payment_method)
    GROUP BY q.payment_method, n, q1, median, q3
"""

CORRELATION_MATRIX_SQL = "\nUNION ALL\n".join(
    f"""SELECT '{a}' AS col_a, '{b}' AS col_b,
           CASE WHEN var_samp({a}) > 0 AND var_samp({b}) > 0
                THEN {"1.0" if a == b else f"covar_samp({a}, {b}) / sqrt(var_samp({a}) * var_samp({b}))"} END AS corr
    FROM ({{clean}})"""
    for a in CORRELATION_COLUMNS
    for b in CORRELATION_COLUMNS
)
