"""Packing tokenised documents into training sequences of a fixed length.

Bounded-space online best fit: a task keeps a fixed number of sequences open.  A
piece goes to the open sequence that it fills best; when all are taken and none has
room, the fullest is closed.  Free lengths are kept as bits of one integer, so both
choices are bit operations.  Tasks pack their own documents and need no shuffle.

The pieces in sequences that tasks leave part-filled are packed once more, the largest
first.  Only their lengths and places are moved about for that, not their tokens.
"""

from __future__ import annotations

import functools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillsight.functions.sizing import broadcast_if_small
from tillsight.llm.bpe import MergeAutomaton, WordTable
from tillsight.llm.textbytes import text_chunks
from tillsight.session import materialize

#: Open sequences per task: enough that nearly every free length is on offer.
OPEN_SEQUENCES = 4096
#: Share of its length from which on a sequence counts as filled.
FILLED = 0.995
#: Pieces of part-filled sequences that one task packs anew.
MOVED_ROWS = 500_000


class OpenSequences:
    """Sequences with room left, by free length."""

    def __init__(self, length: int, limit: int = OPEN_SEQUENCES):
        self.length, self.limit = length, limit
        self.free = 0  # bit f: some open sequence has f tokens of room
        self.with_room: list[list[int]] = [[] for _ in range(length + 1)]
        self.n_open = self.n_made = 0

    def place(self, size: int) -> tuple[int, int]:
        """(sequence, offset) for a piece of ``size`` tokens."""
        fitting = self.free >> size
        if fitting:
            room = size + (fitting & -fitting).bit_length() - 1
            sequence = self._take(room)
        else:
            if self.n_open == self.limit:
                self._take((self.free & -self.free).bit_length() - 1)
            sequence, room = self.n_made, self.length
            self.n_made += 1
        if room > size:
            self.with_room[room - size].append(sequence)
            self.free |= 1 << (room - size)
            self.n_open += 1
        return sequence, self.length - room

    def _take(self, room: int) -> int:
        sequences = self.with_room[room]
        sequence = sequences.pop()
        if not sequences:
            self.free ^= 1 << room
        self.n_open -= 1
        return sequence


class RankedWords(WordTable):
    """Encodes words with ``tiktoken``, which takes the vocabulary's ids as merge ranks."""

    def __init__(self, path: str):
        source = MergeAutomaton(path)
        if not source.ids_follow_merges:
            raise ValueError(f"{path}: its token ids are not in the order of its merges")
        self.special = source.special
        self.whole = source.whole
        # One pattern for any text: words come split already.
        self.encode_bytes = tiktoken.Encoding("words", pat_str=r"(?s).+", mergeable_ranks=source.token_of, special_tokens={}).encode_ordinary
        self._forget_words()

    def encode_word(self, word: bytes) -> tuple[int, ...]:
        return self.whole.get(word) or self.encode_bytes(word.decode())


@functools.cache
def ranked_words(path: str) -> RankedWords:
    """The encoder of a vocabulary file, built once per Python process."""
    return RankedWords(path)


def _moved_pieces(packed: DataFrame, length: int, open_sequences: int) -> DataFrame:
    """(sequence_id, offset, into, at): where the pieces of part-filled sequences go."""
    used = packed.groupBy("sequence_id").agg(F.sum("length").alias("used")).where(F.col("used") < FILLED * length)
    pieces = materialize(packed.select("sequence_id", "offset", "length").join(used, "sequence_id", "left_semi"), "part-filled-sequences")
    tasks = -(-pieces.count() // MOVED_ROWS) or 1

    def move(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Numbers beyond those of the tasks that packed first.
        bins, first_id = OpenSequences(length, open_sequences), (TaskContext.get().partitionId() + (1 << 22)) << 40
        for batch in batches:
            places = np.array([bins.place(n) for n in batch.column(2).to_pylist()], np.int64).reshape(-1, 2)
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(places[:, 0] + first_id), pa.array(places[:, 1])], ["sequence_id", "offset", "into", "at"])

    by_size = pieces.repartition(tasks, "sequence_id").sortWithinPartitions(F.desc("length"), "sequence_id", "offset")
    return by_size.mapInArrow(move, "sequence_id long, offset long, into long, at long")


def pack_documents(
    documents: DataFrame, vocabulary: str, length: int = 1024, end_token: int = 2, open_sequences: int = OPEN_SEQUENCES, id_column: str = "doc_id", text_column: str = "text"
) -> DataFrame:
    """One row per piece of a document: where it lies in which sequence, and its tokens.

    A document is its text's tokens and ``end_token``.  Documents longer than
    ``length`` are cut into pieces of that length, of which the first may be shorter.
    ``piece`` counts a document's pieces from 0, ``start`` is the number of its
    tokens before the piece, ``sequence_id`` and ``offset`` tell the place, ``length``
    the piece's tokens and ``tokens`` holds them as little-endian unsigned 32-bit
    numbers.  Sequences have no gaps; only their ends may be empty.

    A null text counts as empty and gives the end token alone.  Repeated rows are
    packed each on its own, an empty table gives no rows, other columns are left out.
    """
    id_type = documents.schema[id_column].dataType
    schema = T.StructType(
        [
            T.StructField(id_column, id_type),
            T.StructField("piece", T.IntegerType()),
            T.StructField("start", T.LongType()),
            T.StructField("length", T.LongType()),
            T.StructField("sequence_id", T.LongType()),
            T.StructField("offset", T.LongType()),
            T.StructField("tokens", T.BinaryType()),
        ]
    )

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words, bins = ranked_words(vocabulary), OpenSequences(length, open_sequences)
        first_id = TaskContext.get().partitionId() << 40
        for batch in batches:
            for row, data, offsets in text_chunks(batch.column(1)):
                ids, bounds = words.encode(data, offsets)
                ids = np.insert(ids, bounds[1:], end_token)
                bounds = bounds + np.arange(len(bounds))
                sizes = np.diff(bounds)
                pieces = -(-sizes // length)
                document = np.repeat(np.arange(len(sizes)), pieces)
                piece = np.arange(len(document)) - np.repeat(np.cumsum(pieces) - pieces, pieces)
                # The first piece takes what full pieces leave over.
                ends = sizes[document] - (pieces[document] - 1 - piece) * length
                starts = np.maximum(ends - length, 0)
                # Of the documents at hand the largest go first: small ones fit in anywhere.
                order = np.argsort(starts - ends, kind="stable")
                places = np.empty((len(order), 2), np.int64)
                places[order] = np.array([bins.place(n) for n in (ends - starts)[order].tolist()], np.int64).reshape(-1, 2)
                cuts = np.append(bounds[document] + starts, len(ids)) * 4
                tokens = pa.Array.from_buffers(pa.binary(), len(document), [None, pa.py_buffer(cuts.astype(np.int32)), pa.py_buffer(ids.astype("<u4"))])
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).take(pa.array(document + row)), pa.array(piece.astype(np.int32)), pa.array(starts), pa.array(ends - starts), pa.array(places[:, 0] + first_id), pa.array(places[:, 1]), tokens],
                    schema.names,
                )

    packed = materialize(documents.select(id_column, text_column).mapInArrow(pack, schema), "packed-pieces")
    moved = materialize(_moved_pieces(packed, length, open_sequences), "moved-pieces")
    placed = packed.join(broadcast_if_small(moved), ["sequence_id", "offset"], "left")
    return placed.withColumns({"sequence_id": F.coalesce("into", "sequence_id"), "offset": F.coalesce("at", "offset")}).select(*schema.names)
