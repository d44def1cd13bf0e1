"""Linking documents whose sets of word n-grams overlap, by a blocked sparse product.

The overlaps of all documents are the product of the document by n-gram matrix with
its transpose.  Nearly all of its entries are far too small to matter, so the matrix
is cut into blocks first: documents with equal sets become one row, and rows that
could be similar are brought together by min-hash keys.  Within a block the product
is computed in slices of n-grams, adding up overlap counts.  From two sets' sizes
follows the overlap that a link needs; rows that can't reach it any more with any
other leave the product.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillsight.llm.components import connected_components
from tillsight.llm.shingles import shingle_sets
from tillsight.llm.textbytes import mix, text_chunks
from tillsight.session import materialize

#: Keys per document and hashes per key.  Two documents at the least similarity of
#: 0.75 miss each other in all keys with a chance of 2 in 10 million; documents that
#: share a tenth of their n-grams meet with one of 1 in 12,000.
KEYS, HASHES_PER_KEY = 80, 6
#: Documents in a block, and n-grams in a slice of the product.
BLOCK_ROWS = 1000
SLICE_COLUMNS = 4096

_rng = np.random.default_rng(17)
_MULTIPLIERS = _rng.integers(1, 1 << 32, KEYS * HASHES_PER_KEY, dtype=np.uint32) | np.uint32(1)
_SHIFTS = _rng.integers(0, 1 << 32, KEYS * HASHES_PER_KEY, dtype=np.uint32)
_FACTORS = _rng.integers(1, 1 << 63, HASHES_PER_KEY, dtype=np.uint64) | np.uint64(1)


def _min_hash_keys(hashes: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """One row of keys per non-empty set; sets begin at ``starts``."""
    small = mix(hashes).astype(np.uint32)
    keys = np.zeros((KEYS, len(starts)), np.uint64)
    for key in range(KEYS):
        for k in range(HASHES_PER_KEY):
            i = key * HASHES_PER_KEY + k
            keys[key] += np.minimum.reduceat((small ^ _SHIFTS[i]) * _MULTIPLIERS[i], starts) * _FACTORS[k]
    return mix(keys + np.arange(KEYS, dtype=np.uint64)[:, None]).T


def _features(texts: DataFrame, size: int) -> DataFrame:
    """Per document the size of its set, a 128-bit ``digest`` of the set and its keys.

    Digest and keys are null for an empty set.
    """
    schema = T.StructType([texts.schema["doc_id"], T.StructField("n_shingles", T.LongType()), T.StructField("digest", T.BinaryType()), T.StructField("keys", T.ArrayType(T.LongType()))])

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, data, offsets in text_chunks(batch.column(1)):
                hashes, bounds = shingle_sets(data, offsets, size)
                sizes = np.diff(bounds)
                filled = np.flatnonzero(sizes)
                digests, keys = np.full(len(sizes), None, object), pa.nulls(len(sizes), pa.list_(pa.int64()))
                if len(filled):
                    starts = bounds[:-1][filled]
                    sums = np.stack([np.add.reduceat(mix(hashes + np.uint64(salt)), starts) for salt in (1, 2)], axis=1)
                    digests[filled] = [s.tobytes() for s in sums]
                    rows = np.full(len(sizes), -1)
                    rows[filled] = np.arange(len(filled))
                    flat = pa.array(_min_hash_keys(hashes, starts).view(np.int64).ravel())
                    lists = pa.ListArray.from_arrays(pa.array(np.arange(len(filled) + 1) * KEYS, pa.int32()), flat)
                    keys = lists.take(pa.array(rows, mask=rows < 0))
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(row, len(sizes)), pa.array(sizes), pa.array(digests, pa.binary()), keys], schema.names)

    return texts.select("doc_id", "text").mapInArrow(describe, schema)


def _meetings(nodes: DataFrame) -> DataFrame:
    """Edges (a, b) that lead from all nodes with a key in common to the least of them.

    A key may be that of any share of all nodes.  So nodes of one batch are tied to
    their least first, and only that one goes on to meet those of other batches.
    """

    def tie(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys = batch.column(1).flatten().to_numpy()
            node = np.repeat(batch.column(0).to_numpy(), KEYS)
            order = np.lexsort((node, keys))
            keys, node = keys[order], node[order]
            begins = np.append(True, keys[1:] != keys[:-1])[: len(keys)]
            least = node[begins][np.cumsum(begins) - 1]
            ties = np.unique(np.stack([node, least], axis=1)[node != least], axis=0)
            # Ties are complete; a key of their own keeps them apart from the rest.
            columns = [np.concatenate(c) for c in ((keys[begins], mix(ties[:, 0].astype(np.uint64)).view(np.int64)), (node[begins], ties[:, 0]), (node[begins], ties[:, 1]))]
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["key", "a", "b"])

    tied = nodes.select("node", "keys").mapInArrow(tie, "key long, a long, b long")
    first = F.min(F.when(F.col("a") == F.col("b"), F.col("a"))).over(Window.partitionBy("key"))
    return tied.select("a", F.when(F.col("a") == F.col("b"), first).otherwise(F.col("b")).alias("b")).where("a != b")


def _sets(texts: DataFrame, size: int) -> DataFrame:
    """The texts' sets as binary columns of 64-bit hashes, beside all other columns."""
    kept = [c for c in texts.columns if c != "text"]
    schema = T.StructType([*[texts.schema[c] for c in kept], T.StructField("shingles", T.BinaryType())])

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, data, offsets in text_chunks(batch.column("text")):
                hashes, bounds = shingle_sets(data, offsets, size)
                sets = pa.Array.from_buffers(pa.binary(), len(offsets) - 1, [None, pa.py_buffer((bounds * 8).astype(np.int32)), pa.py_buffer(hashes)])
                yield pa.RecordBatch.from_arrays([*[batch.column(c).slice(row, len(offsets) - 1) for c in kept], sets], schema.names)

    return texts.mapInArrow(read, schema)


def overlapping(sets: list[np.ndarray], percent: int) -> np.ndarray:
    """Which sets are similar: a boolean matrix, true where 100 * overlap >= percent * union."""
    n = len(sets)
    sizes = np.array([len(s) for s in sets], np.int64)
    # 100 * overlap >= percent * (a + b - overlap), solved for the overlap.
    needed = percent * (sizes[:, None] + sizes) / (100 + percent)
    links = np.zeros((n, n), bool)
    row = np.repeat(np.arange(n), sizes)
    _, column, counts = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    shared = counts[column] > 1
    number = np.cumsum(counts > 1) - 1
    row, column = row[shared], number[column[shared]]
    order = np.argsort(column, kind="stable")
    row, column = row[order], column[order]
    alive = np.arange(n)
    overlap = np.zeros((n, n), np.float32)
    left = np.bincount(row, minlength=n)
    for start in range(0, int(column[-1]) + 1 if len(column) else 0, SLICE_COLUMNS):
        part = slice(*np.searchsorted(column, (start, start + SLICE_COLUMNS)))
        incidence = np.zeros((n, SLICE_COLUMNS), np.float32)
        incidence[row[part], column[part] - start] = 1
        incidence = incidence[alive]
        overlap += incidence @ incidence.T
        left -= np.bincount(row[part], minlength=n)
        within = overlap + np.minimum(left[alive][:, None], left[alive]) >= needed[np.ix_(alive, alive)]
        np.fill_diagonal(within, False)
        stays = within.any(axis=1)
        alive, overlap = alive[stays], overlap[np.ix_(stays, stays)]
        if not len(alive):
            return links
    links[np.ix_(alive, alive)] = overlap >= needed[np.ix_(alive, alive)]
    np.fill_diagonal(links, False)
    return links


def _least_reachable(links: np.ndarray, ids: np.ndarray) -> np.ndarray:
    """For every row the smallest id that its links lead to."""
    least = ids.copy()
    for first in np.argsort(ids, kind="stable"):
        if least[first] < ids[first]:
            continue
        seen = np.zeros(len(ids), bool)
        edge = np.zeros(len(ids), bool)
        edge[first] = True
        while edge.any():
            seen |= edge
            edge = links[edge].any(axis=0) & ~seen
        least[seen] = ids[first]
    return least


def link_similar(documents: DataFrame, size: int = 5, percent: int = 75, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """One row per document: its id, ``n_shingles``, ``component_id`` and ``n_links``.

    Two documents link if their sets of ``size`` words share ``percent`` of their union
    or more.  ``component_id`` is the smallest id that links lead to, the document's own
    included; ``n_links`` counts the documents it links to.

    A null text or one without words has an empty set and no links.  Repeated rows
    link like any equal texts; rows that share an id but not a text count as one node of
    the graph.  Ids are whole numbers.  Other columns are left out.
    """
    texts = documents.select(F.col(id_column).cast("long").alias("doc_id"), F.coalesce(F.col(text_column), F.lit("")).alias("text"))
    features = materialize(_features(texts, size), "shingle-keys")
    # Equal sets become one node, named by the smallest id.
    nodes = materialize(features.where("digest is not null").groupBy("digest").agg(F.min("doc_id").alias("node"), F.count("*").alias("copies"), F.min_by("keys", "doc_id").alias("keys")), "distinct-sets")
    families = connected_components(_meetings(nodes)).withColumnRenamed("component", "family")
    sizes = families.groupBy("family").agg(F.ceil(F.count("*") / BLOCK_ROWS).cast("int").alias("n_blocks"))
    members = families.join(sizes, "family").join(nodes.select("node", "copies"), "node").withColumnRenamed("node", "doc_id")
    sets = _sets(texts.join(members, "doc_id").dropDuplicates(["doc_id"]), size)
    # Every two blocks of a family meet in one task; a family of one block has just that.
    own = F.pmod(F.xxhash64("doc_id"), F.col("n_blocks")).cast("int")
    placed = sets.withColumn("own", own).withColumn("other", F.explode(F.sequence(F.lit(0), F.col("n_blocks") - 1)))
    paired = placed.withColumn("low", F.least("own", "other")).withColumn("high", F.greatest("own", "other"))

    def link(block: pd.DataFrame) -> pd.DataFrame:
        ids, copies = block.doc_id.to_numpy(), block.copies.to_numpy()
        links = overlapping([np.frombuffer(s, np.uint64) for s in block.shingles], percent)
        if block.low.iloc[0] != block.high.iloc[0]:
            links &= block.own.to_numpy()[:, None] != block.own.to_numpy()
        linked = links.any(axis=1)
        found = pd.DataFrame({"a": ids, "b": _least_reachable(links, ids), "n_links": links @ copies})
        return found[linked]

    links = materialize(paired.groupBy("family", "low", "high").applyInPandas(link, "a long, b long, n_links long"), "links")
    components = connected_components(links.select("a", "b"))
    counts = links.groupBy(F.col("a").alias("node")).agg(F.sum("n_links").alias("others"))
    linked = nodes.select("digest", "node", "copies").join(components, "node", "left").join(counts, "node", "left")
    known = linked.select("digest", F.coalesce("component", "node").alias("component"), (F.coalesce("others", F.lit(0)) + F.col("copies") - 1).alias("n_links"))
    return features.select("doc_id", "n_shingles", "digest").join(known, "digest", "left").select(
        F.col("doc_id").alias(id_column), "n_shingles", F.coalesce("component", "doc_id").alias("component_id"), F.coalesce("n_links", F.lit(0)).alias("n_links")
    )
