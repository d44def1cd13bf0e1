"""Removing passages that occur elsewhere in the corpus, by suffix arrays.

A passage counts as repeated if a string of ``length`` bytes that covers it also
starts at another place.  Sorting the suffixes of a whole corpus would move many
times its size, so only suffixes at anchors are sorted.  Anchors are picked by what
the text says there (the smallest hash of ``length / 2`` bytes within a window), in
such a way that every string of ``length`` bytes holds one, and equal strings hold it
at the same place.

Anchors with equal hashes form a group.  Within it, the texts to the right of the
anchors make a suffix array with common-prefix lengths.  A scan with a stack yields
the tree of common-prefix intervals: every set of places that go on alike, not only
neighbours.  In each interval it is tested how far the places also agree to the left.
Where both together reach ``length``, the repeat is maximal and its places are marked.

Texts are read as bytes, or as words; all of the above holds for either.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillsight.llm.textbytes import IS_SPACE, mix, prefix_sums, span_hashes, text_chunks, window_hashes, word_spans
from tillsight.session import materialize

LENGTH = 400
#: Distinct surroundings of equal anchors that one task compares; larger groups are
#: counted string by string instead, which needs no task to hold them.
MAX_GROUP = 20_000

KEYS = ["doc_id", "digest"]


@dataclass(frozen=True)
class Units:
    """What texts are compared by: strings of ``length`` bytes, or runs of ``length`` words.

    Words lie between white space and are told apart by 32-bit hashes.  With
    ``max_words``, strings of bytes in which more words begin are left out.
    """

    length: int = LENGTH
    words: bool = False
    max_words: int | None = None

    @property
    def reach(self) -> int:
        """How far before an anchor a string that holds it can start."""
        return self.length - self.length // 2

    def read(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The units of several texts as numbers, and each text's offsets into them."""
        if not self.words:
            return data, offsets
        starts, ends = word_spans(~IS_SPACE[data], offsets)
        return span_hashes(prefix_sums(data), starts, ends).astype(np.uint32), np.searchsorted(starts, offsets)

    def read_one(self, data: np.ndarray) -> np.ndarray:
        return self.read(data, np.array([0, len(data)]))[0]

    def counts_at(self, data: np.ndarray) -> np.ndarray:
        """For every place whether the string from there on counts."""
        starts = np.arange(max(len(data) - self.length + 1, 0))
        if self.max_words is None:
            return np.ones(len(starts), bool)
        space = IS_SPACE[data]
        begins = np.zeros(len(data) + 1, np.int64)
        np.cumsum(space[:-1] & ~space[1:], out=begins[2:])
        # Only beginnings whose white space lies in the string too.
        return begins[starts + self.length] - begins[starts + 1] <= self.max_words


def select_anchors(data: np.ndarray, offsets: np.ndarray, units: Units) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """(text number, place, hash there, hash of its surroundings) of all anchors.

    ``data`` and ``offsets`` are as ``Units.read`` returns them.
    """
    length, half = units.length, units.length // 2
    none = np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0, np.uint64), np.empty(0, np.uint64)
    if len(data) < length:
        return none
    sums = prefix_sums(data)
    hashes = window_hashes(sums, half)
    # The place in the low bits settles ties in favour of the leftmost.
    bits = np.uint64(len(data).bit_length())
    least = hashes >> bits << bits | np.arange(len(hashes), dtype=np.uint64)
    span, width = length - half + 1, 1
    while 2 * width <= span:
        least = np.minimum(least[:-width], least[width:])
        width *= 2
    if span > width:
        least = np.minimum(least[: width - span], least[span - width :])
    text = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))
    inside = text[: len(data) - length + 1] == text[length - 1 :]
    inside = np.flatnonzero(inside if units.max_words is None else inside & units.counts_at(data))
    if not len(inside):
        return none
    places = (least[inside] & ((np.uint64(1) << bits) - np.uint64(1))).astype(np.int64)
    places = places[np.append(True, places[1:] != places[:-1])]
    text = text[places]
    start, stop = np.maximum(places - units.reach, offsets[text]), np.minimum(places + length, offsets[text + 1])
    around = mix(span_hashes(sums, start, stop) + (places - start).astype(np.uint64))
    return text, places - offsets[text], hashes[places], around


def _anchors(texts: DataFrame, units: Units) -> DataFrame:
    """One row per anchor: its text's keys, place, hashes and ``copies``.

    Anchors with equal surroundings in one chunk of texts are counted together: the
    first carries their number, the others carry 0 and need not be compared again.
    """
    anchor = T.StructType([T.StructField("at", T.IntegerType()), T.StructField("hash", T.LongType()), T.StructField("around", T.LongType()), T.StructField("copies", T.IntegerType())])
    schema = T.StructType([texts.schema["doc_id"], texts.schema["digest"], *anchor.fields])

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, data, offsets in text_chunks(batch.column(2)):
                text, at, hashes, around = select_anchors(*units.read(data, offsets), units)
                _, first, counts = np.unique(around, return_index=True, return_counts=True)
                copies = np.zeros(len(around), np.int32)
                copies[first] = counts
                owner = pa.array(text + row)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).take(owner), batch.column(1).take(owner), pa.array(at.astype(np.int32)), pa.array(hashes.view(np.int64)), pa.array(around.view(np.int64)), pa.array(copies)], schema.names
                )

    return texts.select(*KEYS, "text").mapInArrow(find, schema)


def _shared_anchors(anchors: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Anchors whose surroundings occur elsewhere too, and anchors to compare.

    To compare is one anchor for each of the ``n_different`` surroundings of a hash, if
    there are several.  A hash may occur in any share of all texts, so counts are summed
    up before they are shuffled, and no task gathers the anchors of one hash.
    """
    counted = anchors.where("copies > 0")
    repeated = counted.groupBy("hash").agg(F.sum("copies").alias("n")).where("n > 1")
    shared = materialize(counted.join(repeated, "hash", "left_semi"), "shared-anchors")
    kinds = shared.groupBy("hash", "around").agg(F.sum("copies").alias("n_same"), F.min(F.struct(*KEYS, "at")).alias("first"))
    kinds = materialize(kinds, "surroundings")
    whole = shared.join(kinds.where("n_same > 1"), ["hash", "around"], "left_semi")
    several = kinds.groupBy("hash").agg(F.count("*").alias("n_different")).where("n_different > 1")
    whole = whole.select(*KEYS, "at").unionByName(anchors.where("copies = 0").select(*KEYS, "at"))
    return whole, kinds.join(several, "hash").select("first.*", "hash", "n_different")


def common_lengths(a: np.ndarray, b: np.ndarray, limit: np.ndarray) -> np.ndarray:
    """How many entries the rows of two matrices have in common from the left."""
    differs = a != b
    first = differs.argmax(axis=1)
    return np.minimum(np.where(differs[np.arange(len(a)), first], first, a.shape[1]), limit)


def prefix_intervals(common: np.ndarray, least: int) -> Iterator[tuple[int, int, int]]:
    """(length, first, last) of all common-prefix intervals of a suffix array.

    ``common[i]`` is what suffix ``i`` shares with suffix ``i + 1``.  Intervals that share
    less than ``least`` are left out.
    """
    open_intervals: list[tuple[int, int]] = []
    for i, shared in enumerate([*common.tolist(), 0]):
        first = i
        while open_intervals and open_intervals[-1][0] > shared:
            length, first = open_intervals.pop()
            yield length, first, i
        if shared >= least and (not open_intervals or open_intervals[-1][0] < shared):
            open_intervals.append((shared, first))


def _matrix(texts: list[bytes], width: int, unit: int) -> tuple[np.ndarray, np.ndarray]:
    """Texts of units of ``unit`` bytes as rows of ``width`` units, and how many each has."""
    lengths = np.fromiter(map(len, texts), np.int64, len(texts)) // unit
    return np.frombuffer(b"".join([t.ljust(width * unit, b"\0") for t in texts]), f"<u{unit}").reshape(len(texts), width), lengths


def repeated_around(groups: np.ndarray, lefts: list[bytes], rights: list[bytes], units: Units) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(row, units to the left, units to the right) of all maximal repeats around anchors.

    Rows are sorted by group and right text.  ``lefts`` are read backwards.
    """
    length, half, unit = units.length, units.length // 2, 4 if units.words else 1
    right, right_lengths = _matrix(rights, length, unit)
    left, left_lengths = _matrix(lefts, units.reach, unit)
    common = common_lengths(right[1:], right[:-1], np.minimum(right_lengths[1:], right_lengths[:-1]))
    common[groups[1:] != groups[:-1]] = 0
    rank = np.empty(len(left), np.int64)
    # Padding looks like bytes of zero, so of texts that are equal but for those the shorter comes first.
    rank[np.lexsort((left_lengths, left.view(f"S{units.reach * unit}").ravel()))] = np.arange(len(left))
    pairs, found = [], []
    for shared, first, last in prefix_intervals(common, half):
        if last == first + 1:
            pairs.append((first, last, shared))
            continue
        rows = np.arange(first, last + 1)
        rows = rows[np.argsort(rank[rows])]
        agree = common_lengths(left[rows[1:]], left[rows[:-1]], np.minimum(left_lengths[rows[1:]], left_lengths[rows[:-1]]))
        back = np.maximum(np.append(agree, 0), np.append(0, agree))
        found.append((rows, back, np.full(len(rows), shared)))
    if pairs:
        one, other, shared = np.array(pairs).T
        back = common_lengths(left[one], left[other], np.minimum(left_lengths[one], left_lengths[other]))
        found += [(one, back, shared), (other, back, shared)]
    if not found:
        return np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0, np.int64)
    rows, back, ahead = map(np.concatenate, zip(*found))
    long_enough = back + ahead >= length
    return rows[long_enough], back[long_enough], ahead[long_enough]


def _surroundings(texts: DataFrame, compared: DataFrame, units: Units) -> DataFrame:
    """The texts to both sides of the anchors to compare; none for those in large groups.

    Anchors in large groups get ``strings`` instead: a hash of every string of
    ``units.length`` around them, by start.
    """
    wanted = compared.groupBy(*KEYS).agg(F.collect_list(F.struct("at", "hash", (F.col("n_different") > MAX_GROUP).alias("large"))).alias("anchors"))
    schema = T.StructType(
        [texts.schema["doc_id"], texts.schema["digest"], T.StructField("at", T.IntegerType()), T.StructField("hash", T.LongType()), T.StructField("left", T.BinaryType()), T.StructField("right", T.BinaryType()), T.StructField("strings", T.ArrayType(T.LongType()))]
    )

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            columns: list[list] = [[] for _ in range(7)]
            types = [batch.schema.types[0], pa.int64(), pa.int32(), pa.int64(), pa.binary(), pa.binary(), pa.list_(pa.int64())]
            for doc_id, digest, text, anchors in zip(*[batch.column(i) for i in range(4)]):
                if not anchors.is_valid:
                    continue
                data = units.read_one(np.frombuffer(text.as_buffer(), np.uint8))
                for anchor in anchors.as_py():
                    at, strings = anchor["at"], None
                    start, stop = max(at - units.reach, 0), min(at + units.length, len(data))
                    if anchor["large"]:
                        strings = window_hashes(prefix_sums(data[start:stop]), units.length).view(np.int64).tolist()
                    left, right = (b"", b"") if strings else (data[start:at][::-1].tobytes(), data[at:stop].tobytes())
                    for column, value in zip(columns, (doc_id.as_py(), digest.as_py(), at, anchor["hash"], left, right, strings)):
                        column.append(value)
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], schema.names)

    return texts.join(wanted, KEYS, "left").select(*KEYS, "text", "anchors").mapInArrow(cut, schema)


def _compared(around: DataFrame, units: Units) -> DataFrame:
    """Spans of repeats found by comparing surroundings within groups of anchors."""
    schema = T.StructType([around.schema["doc_id"], around.schema["digest"], T.StructField("start", T.IntegerType()), T.StructField("stop", T.IntegerType())])

    def spans(table: pa.Table) -> pa.RecordBatch:
        hashes, at = table["hash"].to_numpy(), table["at"].to_numpy()
        rows, back, ahead = repeated_around(hashes, table["left"].to_pylist(), table["right"].to_pylist(), units)
        table, owner = table.combine_chunks(), pa.array(rows)
        keys = [table[k].take(owner).combine_chunks() for k in KEYS]
        return pa.RecordBatch.from_arrays([*keys, pa.array((at[rows] - back).astype(np.int32)), pa.array((at[rows] + ahead).astype(np.int32))], schema.names)

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting: list[pa.RecordBatch] = []
        for batch in batches:
            if not batch.num_rows:
                continue
            # The last group may go on in the next batch.
            hashes = batch.column("hash").to_numpy()
            begins = int(np.flatnonzero(hashes != hashes[-1])[-1]) + 1 if hashes[0] != hashes[-1] else 0
            if begins or (waiting and waiting[-1].column("hash")[-1].as_py() != hashes[0]):
                done = [*waiting, batch.slice(0, begins)]
                yield spans(pa.Table.from_batches(done))
                waiting = []
            waiting.append(batch.slice(begins))
        if waiting:
            yield spans(pa.Table.from_batches(waiting))

    return around.where("strings is null").select(*KEYS, "at", "hash", "left", "right").repartition("hash").sortWithinPartitions("hash", "right").mapInArrow(compare, schema)


def _counted(around: DataFrame, units: Units) -> DataFrame:
    """Spans of repeats in large groups, found by counting strings."""
    first = F.greatest(F.col("at") - units.reach, F.lit(0))
    strings = around.where("strings is not null").select(*KEYS, first.alias("first"), F.posexplode("strings").alias("place", "string"))
    starts = strings.select(*KEYS, (F.col("first") + F.col("place")).alias("start"), "string").distinct()
    repeated = starts.groupBy("string").count().where("count > 1")
    return starts.join(repeated, "string", "left_semi").select(*KEYS, "start", (F.col("start") + units.length).alias("stop"))


def merge_spans(spans: list[dict[str, int]], size: int) -> list[dict[str, int]]:
    """Join spans that touch or overlap; they come sorted and end with the text."""
    merged: list[dict[str, int]] = []
    for found in spans:
        stop = min(found["stop"], size)
        if merged and found["start"] <= merged[-1]["stop"]:
            merged[-1]["stop"] = max(merged[-1]["stop"], stop)
        else:
            merged.append({"start": found["start"], "stop": stop})
    return merged


def _spans_in_bytes(spans: list[dict[str, int]], data: np.ndarray, units: Units) -> list[dict[str, int]]:
    """Spans of repeats as spans of the text's bytes, merged."""
    if units.words:
        starts, ends = word_spans(~IS_SPACE[data], np.array([0, len(data)]))
        return [{"start": int(starts[m["start"]]), "stop": int(ends[m["stop"] - 1])} for m in merge_spans(spans, len(starts))]
    if units.max_words is None:
        return merge_spans(spans, len(data))
    # A repeat may also hold strings that don't count.
    counts, out = units.counts_at(data), []
    for found in spans:
        first = found["start"]
        edges = np.flatnonzero(np.diff(np.concatenate([[False], counts[first : min(found["stop"], len(data)) - units.length + 1], [False]]).astype(np.int8)))
        out += [{"start": first + int(a), "stop": first + int(b) - 1 + units.length} for a, b in zip(edges[::2], edges[1::2])]
    return merge_spans(sorted(out, key=lambda m: m["start"]), len(data))


def _without_spans(texts: DataFrame, searches: list[Units]) -> DataFrame:
    """Take out the spans in the columns ``spans0``, ``spans1`` and so on, one for each search."""
    span = T.StructType([T.StructField("start", T.IntegerType()), T.StructField("stop", T.IntegerType())])
    schema = T.StructType([texts.schema["doc_id"], T.StructField("n_bytes", T.LongType()), T.StructField("spans", T.ArrayType(span)), T.StructField("kept", T.BinaryType())])

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, joined, kept = [], [], []
            for text, *found in zip(*batch.columns[1:]):
                data = text.as_buffer().to_pybytes()
                spans = [m for units, s in zip(searches, found) if s.is_valid for m in _spans_in_bytes(s.as_py(), np.frombuffer(data, np.uint8), units)]
                merged = merge_spans(sorted(spans, key=lambda m: m["start"]), len(data))
                edges = [0, *(x for m in merged for x in (m["start"], m["stop"])), len(data)]
                sizes.append(len(data))
                joined.append(merged)
                kept.append(b"".join([data[a:b] for a, b in zip(edges[::2], edges[1::2])]))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(sizes, pa.int64()), pa.array(joined, pa.list_(pa.struct([("start", pa.int32()), ("stop", pa.int32())]))), pa.array(kept, pa.binary())], schema.names
            )

    return texts.select("doc_id", "text", *[f"spans{i}" for i in range(len(searches))]).mapInArrow(cut, schema)


def _texts(documents: DataFrame, id_column: str, text_column: str) -> DataFrame:
    return documents.select(F.col(id_column).alias("doc_id"), F.coalesce(F.col(text_column), F.lit("")).alias("text")).withColumn("digest", F.xxhash64("text"))


def _repeats(texts: DataFrame, units: Units) -> DataFrame:
    """Spans, in units, that together cover all strings of ``units.length`` that occur several times."""
    anchors = materialize(_anchors(texts, units), "anchors")
    whole, compared = _shared_anchors(anchors)
    around = _surroundings(texts, compared, units)
    whole = whole.select(*KEYS, F.greatest(F.col("at") - units.reach, F.lit(0)).alias("start"), (F.col("at") + units.length).alias("stop"))
    return whole.unionByName(_compared(around, units)).unionByName(_counted(around, units))


def _remove(documents: DataFrame, searches: list[Units], id_column: str, text_column: str) -> DataFrame:
    texts = _texts(documents, id_column, text_column)
    # Spans of all searches meet in one shuffle; ``search`` tells them apart.
    spans = [_repeats(texts, units).withColumn("search", F.lit(i)) for i, units in enumerate(searches)]
    found = spans[0]
    for others in spans[1:]:
        found = found.unionByName(others)
    lists = [F.array_sort(F.collect_set(F.when(F.col("search") == i, F.struct("start", "stop")))).alias(f"spans{i}") for i in range(len(searches))]
    return _without_spans(texts.join(found.groupBy(*KEYS).agg(*lists), KEYS, "left"), searches).withColumnRenamed("doc_id", id_column)


def remove_repeats(documents: DataFrame, length: int = LENGTH, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """One row per document: its id, ``n_bytes``, the repeated ``spans`` and what is ``kept``.

    Spans are (start, stop) in bytes of the UTF-8 text, in order and apart from each
    other.  They cover each byte that lies in a string of ``length`` bytes which also
    starts anywhere else, in the same document or another.  Strings don't cross
    documents.  ``kept`` holds the other bytes; a cut may split a character.

    A null text counts as empty.  Repeated rows count as documents of their own, so
    their texts are repeats of each other.  Other columns are left out.
    """
    return _remove(documents, [Units(length)], id_column, text_column)


def kept_text(kept: str = "kept") -> Column:
    """The bytes that were kept as text; a character that a cut went through is left out."""
    return F.replace(F.make_valid_utf8(F.col(kept).cast("string")), F.lit("\ufffd"), F.lit(""))


def remove_repeated_passages(documents: DataFrame, words: int, length: int = LENGTH, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """As ``remove_repeats``, for passages of ``words`` words, or of ``length`` bytes in texts with few words.

    The spans cover each run of ``words`` whole words that also stands elsewhere,
    whatever the white space between them.  For scripts without spaces and for long
    strings of other signs they also cover each string of ``length`` bytes that also
    starts elsewhere, if at most ``words`` words begin in it.
    """
    return _remove(documents, [Units(words, words=True), Units(length, max_words=words)], id_column, text_column)
