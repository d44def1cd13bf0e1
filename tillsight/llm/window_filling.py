"""Filling training windows with documents by non-negative least squares.

How many documents have how many tokens is a short histogram, whatever the size of
the corpus.  All combinations of up to three lengths that fill a window exactly are
enumerated, and least squares tells how often to use each so that together they use
up the histogram.  What rounding leaves over is strung together greedily, and only
there documents are cut where a window ends.

The solution is a short plan: the first so many documents of a length go here, the
next ones there.  Every task numbers its own documents by length and looks their
places up in the plan.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillsight.functions.sizing import broadcast_if_small
from tillsight.llm.packing import ranked_words
from tillsight.llm.textbytes import text_chunks
from tillsight.session import materialize

WINDOW = 2048
#: Passes over all combinations in search of the least squares.
MAX_PASSES = 150


def combinations_filling(window: int, histogram: np.ndarray) -> np.ndarray:
    """All (a, b, c) with a >= b >= c >= 0 and a sum of ``window`` whose lengths occur."""
    b, c = np.tril_indices(window // 2 + 1)
    a = window - b - c
    occurs = histogram > 0
    occurs[0] = True  # an empty place
    found = (a >= b) & occurs[a] & occurs[b] & occurs[c] & (a > 0)
    return np.stack([a[found], b[found], c[found]], axis=1)


def solve_repeats(combinations: np.ndarray, histogram: np.ndarray) -> np.ndarray:
    """How often to use each combination: the non-negative least squares fit to the histogram.

    In each pass the combinations that lower the error most are set to their best
    value, as many as have no length in common.
    """
    a, b, c = combinations.T
    # Squared norms: a length that occurs k times in a combination counts k squared.
    norms = 1.0 * (a > 0) + (b > 0) + (c > 0) + 2.0 * ((a == b) & (b > 0)) + 2.0 * ((b == c) & (c > 0)) + 2.0 * ((a == c) & (c > 0))
    repeats = np.zeros(len(combinations))
    left = histogram.astype(float)
    left[0] = 0
    for _ in range(MAX_PASSES):
        step = np.maximum((left[a] + left[b] + left[c]) / norms, -repeats)
        gain = step * step * norms
        best = _largest(gain, 4 * len(histogram))
        used: set[int] = set()
        chosen = []
        for i, lengths in zip(best.tolist(), combinations[best].tolist()):
            if gain[i] < 0.25:
                break
            if used.isdisjoint(lengths):
                used.update(n for n in lengths if n)
                chosen.append(i)
        if not chosen:
            break
        repeats[chosen] += step[chosen]
        for lengths in (a, b, c):
            np.subtract.at(left, lengths[chosen], step[chosen])
        left[0] = 0
    return repeats


def _largest(values: np.ndarray, n: int) -> np.ndarray:
    """Positions of the ``n`` largest values, largest first."""
    found = np.sort(np.argpartition(-values, n)[:n]) if n < len(values) else np.arange(len(values))
    return found[np.argsort(-values[found], kind="stable")]


@dataclass(frozen=True)
class WindowPlan:
    """Where each document of a length goes, in tokens from the start of the first window.

    Row ``i`` holds for documents of ``key[i] >> 40`` tokens from number ``key[i] %
    2**40`` on: the first lies at ``position[i]``, each next one ``stride[i]`` further.
    ``edges`` are the ends of the sequences that the last, unfilled window is split into.
    """

    window: int
    key: np.ndarray
    position: np.ndarray
    stride: np.ndarray
    edges: np.ndarray

    def places(self, lengths: np.ndarray, numbers: np.ndarray) -> np.ndarray:
        """Positions of documents, given as lengths and numbers from 0 within each length."""
        row = np.searchsorted(self.key, lengths << 40 | numbers, side="right") - 1
        return self.position[row] + (numbers - (self.key[row] & ((1 << 40) - 1))) * self.stride[row]

    def cut(self, position: np.ndarray, length: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """(document, tokens before, tokens, sequence, offset) of the parts that windows cut documents into."""
        ends = (position + length)[:, None]
        next_window = (position // self.window + 1) * self.window
        cuts = np.concatenate([position[:, None], next_window[:, None], np.broadcast_to(self.edges, (len(position), len(self.edges))), ends], axis=1)
        cuts = np.sort(np.clip(cuts, position[:, None], ends), axis=1)
        document, part = np.nonzero(np.diff(cuts, axis=1))
        first, last = cuts[document, part], cuts[document, part + 1]
        # Sequences of the last window are numbered on from its own number.
        later = np.searchsorted(self.edges[:-1], first, side="right")
        offset = np.where(later > 0, first - np.append(0, self.edges)[later], first % self.window)
        return document, first - position[document], last - first, first // self.window + later, offset


def plan_windows(histogram: np.ndarray, window: int = WINDOW) -> WindowPlan:
    """A plan for ``histogram[n]`` documents of ``n`` tokens, up to ``window``."""
    combinations = combinations_filling(window, histogram)
    repeats = np.rint(solve_repeats(combinations, histogram)).astype(np.int64)
    left, taken = histogram.astype(np.int64), np.zeros(len(histogram), np.int64)
    keys, positions, strides, n_windows = [], [], [], 0
    for i in np.argsort(-repeats, kind="stable"):
        if not repeats[i]:
            break
        lengths = [n for n in combinations[i].tolist() if n]
        times = min(int(repeats[i]), *[int(left[n]) // lengths.count(n) for n in lengths])
        if times:
            offset = 0
            for n in lengths:
                keys.append(n << 40 | int(taken[n]))
                positions.append(n_windows * window + offset)
                strides.append(window)
                taken[n] += times
                left[n] -= times
                offset += n
            n_windows += times
    position = n_windows * window
    for n in np.flatnonzero(left[1:])[::-1].tolist():
        n += 1
        keys.append(n << 40 | int(taken[n]))
        positions.append(position)
        strides.append(n)
        position += n * int(left[n])
    # The last window isn't full: its tokens make sequences of powers of two, which need no padding.
    rest = position % window
    parts = [1 << bit for bit in reversed(range(rest.bit_length())) if rest >> bit & 1]
    edges = position - rest + np.cumsum(parts, dtype=np.int64)
    order = np.argsort(np.array(keys, np.int64))
    return WindowPlan(window, np.array(keys, np.int64)[order], np.array(positions, np.int64)[order], np.array(strides, np.int64)[order], edges)


def _numbered_pieces(documents: DataFrame, vocabulary: str, window: int, end_token: int, id_column: str, text_column: str) -> DataFrame:
    """Tokenised documents in pieces of at most a window, numbered by length within each ``block``."""
    kinds = {"start": T.LongType(), "length": T.LongType(), "doc_tokens": T.LongType(), "block": T.LongType(), "number": T.LongType(), "tokens": T.BinaryType()}
    schema = T.StructType([T.StructField(id_column, documents.schema[id_column].dataType), *[T.StructField(k, v) for k, v in kinds.items()]])

    def tokenise(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words, seen, block = ranked_words(vocabulary), np.zeros(window + 1, np.int64), TaskContext.get().partitionId()
        for batch in batches:
            for row, data, offsets in text_chunks(batch.column(1)):
                ids, bounds = words.encode(data, offsets)
                ids = np.insert(ids, bounds[1:], end_token)
                bounds = bounds + np.arange(len(bounds))
                sizes = np.diff(bounds)
                pieces = -(-sizes // window)
                document = np.repeat(np.arange(len(sizes)), pieces)
                starts = (np.arange(len(document)) - np.repeat(np.cumsum(pieces) - pieces, pieces)) * window
                lengths = np.minimum(sizes[document] - starts, window)
                order = np.argsort(lengths, kind="stable")
                counts = np.bincount(lengths, minlength=window + 1)
                numbers = np.empty(len(lengths), np.int64)
                numbers[order] = np.arange(len(lengths)) - (np.cumsum(counts) - counts)[lengths[order]] + seen[lengths[order]]
                seen += counts
                cuts = np.append(bounds[document] + starts, len(ids)) * 4
                tokens = pa.Array.from_buffers(pa.binary(), len(document), [None, pa.py_buffer(cuts.astype(np.int32)), pa.py_buffer(ids.astype("<u4"))])
                numeric = [starts, lengths, sizes[document], np.full(len(lengths), block), numbers]
                yield pa.RecordBatch.from_arrays([batch.column(0).take(pa.array(document + row)), *map(pa.array, numeric), tokens], schema.names)

    return documents.select(id_column, text_column).mapInArrow(tokenise, schema)


def fill_windows(documents: DataFrame, vocabulary: str, window: int = WINDOW, end_token: int = 1, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """One row per piece of a document: where it lies in which sequence, and its tokens.

    A document is its text's tokens and ``end_token``, ``doc_tokens`` in all.  ``start``
    is the number of them before the piece, ``length`` the piece's own, ``tokens`` holds
    these as little-endian unsigned 32-bit numbers.  ``sequence_id`` and ``offset`` tell
    the place.  Every sequence holds ``window`` tokens without gaps, but for a few at
    the end, whose lengths are different powers of two.

    Documents longer than a window are cut into windows and a rest.  Whole documents
    fill windows together where their lengths allow it; of those left over, the ones
    that windows end in are cut there.

    A null text counts as empty and gives the end token alone.  Repeated rows are
    packed each on its own, an empty table gives no rows, other columns are left out.
    """
    pieces = materialize(_numbered_pieces(documents, vocabulary, window, end_token, id_column, text_column), "numbered-pieces")
    counts = materialize(pieces.groupBy("block", "length").agg(F.count("*").alias("n")), "piece-lengths")
    histogram = np.zeros(window + 1, np.int64)
    for length, n in counts.groupBy("length").agg(F.sum("n")).collect():
        histogram[length] = n
    plan = plan_windows(histogram, window)
    # Numbers within a block become numbers within the corpus.
    earlier = Window.partitionBy("length").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    before = counts.select("block", "length", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before"))
    numbered = pieces.join(broadcast_if_small(before), ["block", "length"]).withColumn("number", F.col("number") + F.col("before"))
    kinds = {"start": T.LongType(), "length": T.LongType(), "doc_tokens": T.LongType(), "sequence_id": T.LongType(), "offset": T.LongType(), "tokens": T.BinaryType()}
    schema = T.StructType([documents.select(id_column).schema[0], *[T.StructField(k, v) for k, v in kinds.items()]])

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            starts, lengths, sizes, numbers = (batch.column(i).to_numpy() for i in range(1, 5))
            piece, before, length, sequence, offset = plan.cut(plan.places(lengths, numbers), lengths)
            # Pieces stay in order, so their parts are the same bytes cut more often.
            _, bounds, data = batch.column(5).cast(pa.large_binary()).buffers()
            first = np.frombuffer(bounds, np.int64)[batch.column(5).offset :][: len(lengths) + 1]
            cuts = np.append(first[piece] + 4 * before, first[-1])
            tokens = pa.Array.from_buffers(pa.large_binary(), len(piece), [None, pa.py_buffer(cuts), data]).cast(pa.binary())
            numeric = [starts[piece] + before, length, sizes[piece], sequence, offset]
            yield pa.RecordBatch.from_arrays([batch.column(0).take(pa.array(piece)), *map(pa.array, numeric), tokens], schema.names)

    return numbered.select(id_column, "start", "length", "doc_tokens", "number", "tokens").mapInArrow(place, schema)
