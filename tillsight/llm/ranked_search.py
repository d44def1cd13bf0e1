"""Ranking documents for a set of texts, by exact search in ball trees of sparse vectors.

A document is a vector with one whole number per term, and so is a text to search
for; a document's score is the inner product of the two.  Documents are dealt into
shards, and each shard is halved again and again into a tree.  Every node knows the
centre of its documents and the distance of the farthest, from which follows the most
that any of them can score.  For each text the most promising node is opened next,
until none can reach the best documents found.  Scores themselves are computed in
whole numbers.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillsight.llm.textbytes import ASCII_LOWER, gather_runs, prefix_sums, span_hashes, text_chunks, word_spans
from tillsight.llm.vectors import best_of
from tillsight.session import materialize

#: Documents per shard and per leaf of its tree.
SHARD_ROWS = 16_384
LEAF_ROWS = 256
#: Texts, and terms of all its texts, that a group to search for holds on average.
GROUP_ROWS = 256
GROUP_TERMS = 16_384
#: Bits of the table that tells which terms may occur in a text to search for.
TERM_BITS = 20
#: What rounding may take off a bound is far less than this share of it.
ROUNDING = 1e-9

#: Digits, letters and everything beyond ASCII make up terms.
_IS_TERM = np.zeros(256, bool)
_IS_TERM[[*range(0x30, 0x3A), *range(0x41, 0x5B), *range(0x61, 0x7B), *range(0x80, 0x100)]] = True


def _binaries(values: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """One binary value per text from the numbers of all texts."""
    return pa.Array.from_buffers(pa.binary(), len(bounds) - 1, [None, pa.py_buffer((bounds * values.itemsize).astype(np.int32)), pa.py_buffer(np.ascontiguousarray(values))])


def _terms(texts: DataFrame, wanted: np.ndarray | None = None) -> DataFrame:
    """(id, n_terms, terms, counts): how many terms each text has, and how often it has each.

    Terms are 64-bit hashes.  With ``wanted``, those are left out for whose last
    ``TERM_BITS`` bits it is false.
    """
    schema = T.StructType([texts.schema["id"], T.StructField("n_terms", T.LongType()), T.StructField("terms", T.BinaryType()), T.StructField("counts", T.BinaryType())])

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, data, offsets in text_chunks(batch.column(1)):
                lowered = ASCII_LOWER[data]
                starts, ends = word_spans(_IS_TERM[lowered], offsets)
                hashes = span_hashes(prefix_sums(lowered), starts, ends)
                first = np.searchsorted(starts, offsets)
                text = np.repeat(np.arange(len(offsets) - 1), np.diff(first))
                if wanted is not None:
                    kept = wanted[hashes & np.uint64((1 << TERM_BITS) - 1)]
                    hashes, text = hashes[kept], text[kept]
                order = np.lexsort((hashes, text))
                hashes, text = hashes[order], text[order]
                begins = np.flatnonzero(np.append(True, (hashes[1:] != hashes[:-1]) | (text[1:] != text[:-1]))[: len(hashes)])
                counts = np.diff(np.append(begins, len(hashes))).astype(np.uint32)
                bounds = np.searchsorted(text[begins], np.arange(len(offsets)))
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(row, len(offsets) - 1), pa.array(np.diff(first)), _binaries(hashes[begins], bounds), _binaries(counts, bounds)], schema.names)

    return texts.select("id", "text").mapInArrow(read, schema)


def _wanted_terms(queries: DataFrame) -> np.ndarray:
    """A table of fixed size that is true for the last bits of all terms of the queries."""

    def mark(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = np.zeros(1 << TERM_BITS, bool)
            found[np.frombuffer(b"".join(batch.column(0).to_pylist()), np.uint64) & np.uint64((1 << TERM_BITS) - 1)] = True
            words = np.packbits(found).view(np.int64)
            used = np.flatnonzero(words)
            yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(words[used])], ["word", "bits"])

    words = np.zeros(1 << TERM_BITS - 6, np.int64)
    for word, bits in queries.select("terms").mapInArrow(mark, "word long, bits long").groupBy("word").agg(F.bit_or("bits")).collect():
        words[word] = bits
    return np.unpackbits(words.view(np.uint8)).astype(bool)


def _document_frequencies(documents: DataFrame) -> DataFrame:
    """(term, df), added up within each batch before the shuffle."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            terms, counts = np.unique(np.frombuffer(b"".join(batch.column(0).to_pylist()), np.uint64), return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(terms.view(np.int64)), pa.array(counts)], ["term", "df"])

    return documents.select("terms").mapInArrow(count, "term long, df long").groupBy("term").agg(F.sum("df").alias("df"))


def _weighted_queries(queries: DataFrame, frequencies: DataFrame, n_documents: int) -> DataFrame:
    """(query, terms, weights): the terms of each query that documents hold, repeats counted in."""

    def explode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            terms, counts = batch.column(1).to_pylist(), batch.column(2).to_pylist()
            query = np.repeat(np.arange(len(terms)), [len(t) // 8 for t in terms])
            yield pa.RecordBatch.from_arrays([batch.column(0).take(pa.array(query)), pa.array(np.frombuffer(b"".join(terms), np.int64)), pa.array(np.frombuffer(b"".join(counts), np.uint32).astype(np.int64))], ["query", "term", "n"])

    single = queries.select("id", "terms", "counts").mapInArrow(explode, "query long, term long, n long").groupBy("query", "term").agg(F.sum("n").alias("n"))
    weight = F.floor(F.lit(1000.0) * F.log((F.lit(2.0) * n_documents + 2) / (2 * F.col("df") + 1)))
    weighted = single.join(frequencies, "term").select("query", F.struct("term", (weight * F.col("n")).alias("weight")).alias("t"))
    return weighted.groupBy("query").agg(F.collect_list("t").alias("t")).select("query", F.col("t.term").alias("terms"), F.col("t.weight").alias("weights"))


class BallTree:
    """Documents as sparse vectors over ``n_terms`` terms, halved until leaves are small.

    ``rows``, ``columns`` and ``values`` list the non-zero entries by row.  ``scale``
    has a positive number per term: bounds measure distances with each term's axis
    stretched by it, which leaves inner products alone if queries shrink likewise.
    """

    def __init__(self, ids: np.ndarray, starts: np.ndarray, columns: np.ndarray, values: np.ndarray, scale: np.ndarray):
        self.n_terms = len(scale)
        self.scale = scale
        self.centres: list[np.ndarray] = []
        self.radii: list[float] = []
        self.children: list[tuple[int, int] | None] = []
        self.leaves: dict[int, tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]] = {}
        self._grow(ids, starts, columns, values)
        self.centre_matrix, self.radius_array = np.array(self.centres), np.array(self.radii)

    def _grow(self, ids: np.ndarray, starts: np.ndarray, columns: np.ndarray, values: np.ndarray) -> int:
        node, lengths = len(self.radii), np.diff(starts)
        row = np.repeat(np.arange(len(ids)), lengths)
        stretched = values * self.scale[columns]
        centre = np.bincount(columns, stretched, minlength=self.n_terms) / max(len(ids), 1)
        along = lambda axis: np.bincount(row, stretched * axis[columns], minlength=len(ids))
        norms = np.bincount(row, stretched * stretched, minlength=len(ids))
        distances = np.maximum(norms - 2 * along(centre) + centre @ centre, 0)
        # Squares of large numbers are subtracted, so the margin is a share of these.
        self.radii.append(float(np.sqrt(distances + ROUNDING * (norms + centre @ centre)).max(initial=0.0)))
        self.centres.append(centre)
        self.children.append(None)
        if len(ids) <= LEAF_ROWS:
            order = np.argsort(columns, kind="stable")
            self.leaves[node] = ids, np.searchsorted(columns[order], np.arange(self.n_terms + 1)), row[order], values[order]
            return node
        # Two documents far apart give the direction along which to halve.
        dense = lambda i: np.bincount(columns[starts[i] : starts[i + 1]], stretched[starts[i] : starts[i + 1]], minlength=self.n_terms)
        one = dense(int(distances.argmax()))
        other = dense(int((norms - 2 * along(one)).argmax()))
        order = np.argsort(along(one - other), kind="stable")
        halves = []
        for half in (np.sort(order[: len(ids) // 2]), np.sort(order[len(ids) // 2 :])):
            bounds = np.append(0, np.cumsum(lengths[half]))
            halves.append(self._grow(ids[half], bounds, gather_runs(columns, starts[half], lengths[half]), gather_runs(values, starts[half], lengths[half])))
        self.children[node] = tuple(halves)
        return node

    def search(self, terms: np.ndarray, weights: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Ids and scores of the ``k`` documents with the largest inner products above 0."""
        shrunk = weights / self.scale[terms]
        most = (self.centre_matrix[:, terms] @ shrunk + np.sqrt(shrunk @ shrunk) * self.radius_array) * (1 + ROUNDING)
        ids, scores, bar = np.empty(0, np.int64), np.empty(0, np.int64), 1
        open_nodes = [(-most[0], 0)]
        while open_nodes and -open_nodes[0][0] >= bar:
            _, node = heapq.heappop(open_nodes)
            if self.children[node]:
                for child in self.children[node]:
                    heapq.heappush(open_nodes, (-most[child], child))
                continue
            leaf_ids, starts, rows, values = self.leaves[node]
            lengths = starts[terms + 1] - starts[terms]
            found = np.zeros(len(leaf_ids), np.int64)
            np.add.at(found, gather_runs(rows, starts[terms], lengths), gather_runs(values, starts[terms], lengths) * np.repeat(weights, lengths))
            good = found >= bar
            if good.any():
                ids, scores = np.append(ids, leaf_ids[good]), np.append(scores, found[good])
                best = best_of(ids, scores, k)
                ids, scores = ids[best], scores[best]
                bar = int(scores[-1]) if len(ids) == k else 1
        return ids, scores


def _search_shard(documents: pd.DataFrame, queries: pd.DataFrame, n_documents: int, n_terms: int, k: int) -> pd.DataFrame:
    """The ``k`` best documents of a shard for every query of a group."""
    out: list[pd.DataFrame] = []
    if len(documents) and len(queries):
        query_terms = np.concatenate([np.asarray(t, np.int64) for t in queries.terms]).view(np.uint64)
        query_weights = np.concatenate([np.asarray(w, np.int64) for w in queries.weights])
        vocabulary, column = np.unique(query_terms, return_inverse=True)
        scale = np.ones(len(vocabulary))
        np.maximum.at(scale, column, np.sqrt(query_weights))
        terms = np.frombuffer(b"".join(documents.terms), np.uint64)
        counts = np.frombuffer(b"".join(documents["counts"]), np.uint32).astype(np.int64)
        row = np.repeat(np.arange(len(documents)), [len(t) // 8 for t in documents.terms])
        at = np.minimum(np.searchsorted(vocabulary, terms), len(vocabulary) - 1)
        known = vocabulary[at] == terms
        at, counts, row = at[known], counts[known], row[known]
        # Long documents need more occurrences for the same value.
        damping = np.array([25 + 75 * n * n_documents // n_terms for n in documents.n_terms.tolist()], np.int64)
        values = 1_000_000_000 * counts // (1000 * counts + 8 * damping[row])
        tree = BallTree(documents.id.to_numpy(), np.searchsorted(row, np.arange(len(documents) + 1)), at, values, scale)
        bounds = np.append(0, np.cumsum([len(t) for t in queries.terms]))
        for query, first, last in zip(queries["query"], bounds[:-1], bounds[1:]):
            ids, scores = tree.search(column[first:last], query_weights[first:last], k)
            out.append(pd.DataFrame({"query": query, "id": ids, "score": scores}))
    return pd.concat(out) if out else pd.DataFrame({"query": [], "id": [], "score": []})


def rank_documents(documents: DataFrame, items: DataFrame, k: int = 10, id_column: str = "doc_id", text_column: str = "text", item_column: str = "item_id", item_text: str = "text") -> DataFrame:
    """For every item the ``k`` documents that its words speak for most: (item, rank, document, score).

    Terms are runs of letters, digits and signs beyond ASCII, with A-Z in lower case.
    A term weighs more the fewer documents hold it; further occurrences in a document
    count less and less, and less in long documents.  Only scores above 0 count; equal
    scores go by the smaller document id.  All items are searched for in all documents.

    Null texts have no terms.  Ids are whole numbers.  Documents that share an id are
    counted each, and ranked once, by the best of them; items that share an id are one
    item with the terms of all its different texts.  Documents and items without an id
    aren't ranked.  Other columns are left out.
    """
    wanted = items.select(F.col(item_column).cast("long").alias("id"), F.col(item_text).alias("text")).where("id is not null").distinct()
    queries = materialize(_terms(wanted), "query-terms")
    texts = documents.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).alias("text"))
    found = materialize(_terms(texts, _wanted_terms(queries)), "document-terms")
    n_rows, n_documents, n_terms = found.agg(F.count("*"), F.count_if(F.col("n_terms") > 0), F.coalesce(F.sum("n_terms"), F.lit(0))).first()
    weighted = materialize(_weighted_queries(queries, _document_frequencies(found), n_documents), "weighted-queries")
    n_queries, query_terms = weighted.agg(F.count("*"), F.coalesce(F.sum(F.size("terms")), F.lit(0))).first()
    shards, groups = -(-n_rows // SHARD_ROWS) or 1, max(-(-n_queries // GROUP_ROWS), -(-query_terms // GROUP_TERMS)) or 1
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    one_of = lambda column, n: F.pmod(F.xxhash64(column), F.lit(n)).cast("int")
    shard = found.where("id is not null and length(terms) > 0").select("id", "n_terms", "terms", "counts", one_of("id", shards).alias("shard"), every(groups).alias("group"))
    group = weighted.select("query", "terms", "weights", every(shards).alias("shard"), one_of("query", groups).alias("group"))

    def search(rows: pd.DataFrame, wanted: pd.DataFrame) -> pd.DataFrame:
        return _search_shard(rows, wanted, n_documents, n_terms, k)

    best = shard.groupBy("shard", "group").cogroup(group.groupBy("shard", "group")).applyInPandas(search, "query long, id long, score long")
    rank = F.row_number().over(Window.partitionBy("query").orderBy(F.desc("score"), "id"))
    return best.withColumn("rank", rank).where(F.col("rank") <= k).select(F.col("query").alias(item_column), "rank", F.col("id").alias(id_column), "score")
