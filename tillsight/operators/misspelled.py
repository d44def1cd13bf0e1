"""Names that are likely misspellings of more frequent ones, without comparing all pairs.

Two names within ``d`` edits of each other become equal after deleting at most ``d``
letters from each.  So every name is filed under what is left of it after deletions, and
only names that meet there are compared.  Deletions within the first letters are enough:
if two names are that close, so are their beginnings.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Letters from which deletions are made; bounds the entries per name at about 300.
PREFIX = 24
#: A name may have one wrong letter for this many letters.
LETTERS_PER_EDIT = 4


def _with_deletions(text: Column, edits: int) -> Column:
    """All texts left after deleting up to ``edits`` letters."""
    one_less = lambda t: F.transform(F.sequence(F.lit(1), F.greatest(F.length(t), F.lit(1))), lambda i: F.concat(F.substring(t, F.lit(1), i - 1), F.substring(t, i + 1, F.length(t))))
    left = F.array(text)
    for _ in range(edits):
        left = F.array_union(left, F.flatten(F.transform(left, one_less)))
    return left


def misspelled_names(rows: DataFrame, columns: Sequence[str], max_edits: int = 2, times_rarer: int = 10) -> DataFrame:
    """Pairs of a name and another of the same column that is one or two letters away and far more frequent.

    The other must have at least ``times_rarer`` times as many rows, as two names that are
    both common are rather two places with similar names.

    A letter added, left out or replaced is one edit.  A pair may have ``max_edits``, but
    no more than one for every four letters of the shorter name.  Upper and lower case
    and outer spaces don't count; names are shown in their most frequent spelling.  Names
    whose digits differ, such as store codes, are never misspellings of each other.  Of
    equally frequent names the first in order counts as right.
    """
    values = rows.select(F.explode(F.array(*[F.struct(F.lit(c).alias("column"), F.col(c).alias("spelling")) for c in columns])).alias("v")).select("v.*")
    spellings = values.where("spelling is not null").groupBy("column", "spelling").agg(F.count(F.lit(1)).alias("n"))
    names = spellings.groupBy("column", F.lower(F.trim("spelling")).alias("name")).agg(F.sum("n").alias("n"), F.max_by("spelling", F.struct("n", "spelling")).alias("spelling"))
    names = names.where(F.length("name") >= LETTERS_PER_EDIT)
    filed = names.select(
        "column", F.regexp_replace("name", "[^0-9]+", " ").alias("digits"), F.explode(_with_deletions(F.substring("name", 1, PREFIX), max_edits)).alias("left"), F.struct("n", "name", "spelling").alias("entry")
    )
    keys = ["column", "digits", "left"]
    rare, usual = F.col("rare"), F.col("usual")
    more_frequent = (usual.n > rare.n) | ((usual.n == rare.n) & (usual["name"] < rare["name"]))
    met = filed.withColumnRenamed("entry", "rare").join(filed.withColumnRenamed("entry", "usual"), keys).where(more_frequent & (usual.n >= times_rarer * rare.n))
    allowed = F.floor(F.least(F.length(rare["name"]), F.length(usual["name"])) / LETTERS_PER_EDIT)
    pairs = met.select("column", "rare", "usual").distinct().withColumn("edits", F.levenshtein(rare["name"], usual["name"], max_edits))
    return pairs.where((F.col("edits") > 0) & (F.col("edits") <= allowed)).select(
        "column", rare.spelling.alias("name"), rare.n.alias("n_rows"), usual.spelling.alias("likely_name"), usual.n.alias("n_likely"), "edits"
    )
