"""What is often ordered together."""

from __future__ import annotations

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillsight.session import materialize


def bought_together(lines: DataFrame, order: str, item: str, min_share: float = 0.001) -> DataFrame:
    """Every set of two or more items that at least ``min_share`` of the orders hold.

    ``lift`` is how many times more orders hold the set than if its items were ordered
    independently of each other.  Lines without order or item are left out, and an item
    counts once per order.

    Orders are split by item into prefix trees, so sets are counted without listing the
    pairs of any order.  ``min_share`` bounds the items that can be in a set; items should
    be of a kind that doesn't grow with the sales, such as brands, as rarer ones never reach it.
    """
    held = lines.where(F.col(order).isNotNull() & F.col(item).isNotNull()).groupBy(order).agg(F.collect_set(item).alias("items"))
    held = materialize(held, "baskets")
    found = FPGrowth(itemsCol="items", minSupport=min_share).fit(held.select("items"))
    n_orders = held.count()
    sets = found.freqItemsets.withColumn("items", F.array_sort("items"))
    single = sets.where(F.size("items") == 1).select(F.col("items")[0].alias("item"), (F.col("freq") / n_orders).alias("share"))
    several = sets.where(F.size("items") > 1).withColumn("item", F.explode("items"))
    together = several.join(single, "item").groupBy("items", "freq").agg(F.product("share").alias("by_chance"))
    share = F.col("freq") / n_orders
    return together.select("items", F.col("freq").alias("n_orders"), share.alias("share"), (share / F.col("by_chance")).alias("lift"))


# Check SQL (DuckDB dialect), used by the tests: lists every subset of every order.

BOUGHT_TOGETHER_SQL = """
    WITH RECURSIVE held AS (
      SELECT DISTINCT l_orderkey AS o, p_brand AS item FROM lineitem JOIN part ON l_partkey = p_partkey
      WHERE l_orderkey IS NOT NULL AND p_brand IS NOT NULL
    ), subsets AS (
      SELECT o, [item] AS items FROM held
      UNION ALL
      SELECT s.o, list_append(s.items, h.item) FROM subsets s JOIN held h ON s.o = h.o AND h.item > s.items[-1]
    ), counted AS (
      SELECT items, count(*) AS n, count(*) / (SELECT count(DISTINCT o) FROM held) AS share FROM subsets GROUP BY items
      HAVING count(*) >= ceil(0.001 * (SELECT count(DISTINCT o) FROM held))
    )
    SELECT c.items, c.n AS n_orders, c.share, c.share / product(s.share) AS lift
    FROM counted c JOIN counted s ON len(s.items) = 1 AND list_contains(c.items, s.items[1])
    WHERE len(c.items) > 1 GROUP BY c.items, c.n, c.share
"""
