"""Byte-pair encoding and decoding by an automaton compiled from the merge list.

The automaton's states are tokens: being in state ``a`` means that ``a`` was the
last token read.  An arc from ``a`` on token ``b`` exists exactly if the merges
leave the border between the two alone, so a text has one path, and that path is
its encoding.  The automaton starts with one state per byte and grows by one gadget
per merge, in order: merging (u, v) adds the state uv, takes away the arc from u
on v, and lets uv inherit the arcs into u and out of v.

All arcs together would be some billions, so the gadgets are stored as links (a
token's two parts and the time of its merge).  Arcs are derived from the links on
first use and then looked up in a table.
"""

from __future__ import annotations

import functools
import json
import unicodedata
from collections.abc import Iterator

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from tillsight.llm.textbytes import gather_runs, prefix_sums, span_hashes, string_array, text_chunks

_NEVER = 1 << 60
#: Entries kept in the arc table and the word table; a full one is begun anew.
MAX_ARCS = 400_000
MAX_WORDS = 800_000
OTHER, LETTER, NUMBER, SPACE = range(4)


def _byte_symbols() -> dict[str, int]:
    """The printable characters that stand for bytes in byte-level vocabularies.

    Printable Latin-1 characters stand for themselves, the other bytes for the
    characters from U+0100 on, in order.
    """
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    rest = [b for b in range(256) if b not in set(plain)]
    return {chr(b): b for b in plain} | {chr(0x100 + i): b for i, b in enumerate(rest)}


class WordTable:
    """Encodes texts word by word, each distinct word once.

    Words are told apart by 64-bit hashes.  Subclasses say how a word is encoded.
    """

    special: dict[bytes, int]

    def encode_word(self, word: bytes) -> tuple[int, ...]:
        raise NotImplementedError

    def _forget_words(self) -> None:
        self._keys = np.empty(0, np.uint64)
        self._starts = self._lengths = np.empty(0, np.int64)
        self._ids = np.empty(0, np.uint32)

    def encode(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Token ids of several texts, and each text's offsets into them."""
        starts = word_starts(data, offsets, self.special)
        ends = np.append(starts[1:], len(data))
        hashes = span_hashes(prefix_sums(data), starts, ends)
        distinct, first, which = np.unique(hashes, return_index=True, return_inverse=True)
        self._learn(data, distinct, starts[first], ends[first])
        at = np.searchsorted(self._keys, distinct)[which]
        lengths = self._lengths[at]
        ids = gather_runs(self._ids, self._starts[at], lengths)
        sums = np.append(0, np.cumsum(lengths))
        return ids, sums[np.searchsorted(starts, offsets)]

    def _learn(self, data: np.ndarray, hashes: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> None:
        if len(self._keys) > MAX_WORDS:
            self._forget_words()
        at = np.searchsorted(self._keys, hashes)
        new = np.ones(len(hashes), bool)
        inside = at < len(self._keys)
        new[inside] = self._keys[at[inside]] != hashes[inside]
        if not new.any():
            return
        raw = data.tobytes()
        words = [self.encode_word(raw[s:e]) for s, e in zip(starts[new].tolist(), ends[new].tolist())]
        lengths = np.fromiter(map(len, words), np.int64, len(words))
        first = len(self._ids)
        self._ids = np.concatenate([self._ids, np.fromiter((t for w in words for t in w), np.uint32, lengths.sum())])
        self._keys = np.insert(self._keys, at[new], hashes[new])
        self._starts = np.insert(self._starts, at[new], first + np.cumsum(lengths) - lengths)
        self._lengths = np.insert(self._lengths, at[new], lengths)


class MergeAutomaton(WordTable):
    """States, gadgets and labels of one vocabulary, read from a ``tokenizers`` file."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as file:
            spec = json.load(file)
        symbols = _byte_symbols()
        as_bytes = lambda text: bytes(symbols[c] for c in text)
        vocab = spec["model"]["vocab"]
        self.token_of = {as_bytes(text): token for text, token in vocab.items()}
        self.special = {t["content"].encode(): t["id"] for t in spec["added_tokens"]}
        size = 1 + max([*self.token_of.values(), *self.special.values()])
        self.merged_at: dict[int, int] = {}
        self.ids_follow_merges = True
        # For a token and the side that faces the border: its parts there from the
        # single byte up to the token, each with the time at which it is merged away.
        self.inner_right = [[(token, _NEVER)] for token in range(size)]
        self.inner_left = [[(token, _NEVER)] for token in range(size)]
        newest = 255
        for time, merge in enumerate(spec["model"]["merges"]):
            left, right = merge.split(" ") if isinstance(merge, str) else merge
            self._add_gadget(time, vocab[left], vocab[right], vocab[left + right])
            self.ids_follow_merges &= vocab[left + right] > newest
            newest = vocab[left + right]
        self.whole = {word: (token,) for word, token in self.token_of.items() if self._reachable(word, token)}
        self.whole |= {word: (token,) for word, token in self.special.items()}
        # Finds all tokens within a word in one pass, by where they end.
        self.finder = ahocorasick.Automaton()
        for word, token in self.token_of.items():
            self.finder.add_word(word.decode("latin-1"), (token, len(word)))
        self.finder.make_automaton()
        self.arcs: dict[int, bool] = {}
        labels = [b""] * size
        for word, token in [*self.token_of.items(), *self.special.items()]:
            labels[token] = word
        self.label_bytes = np.frombuffer(b"".join(labels), np.uint8)
        self.label_lengths = np.array([len(x) for x in labels], np.int64)
        self.label_starts = np.cumsum(self.label_lengths) - self.label_lengths
        self._forget_words()

    def _add_gadget(self, time: int, left: int, right: int, both: int) -> None:
        self.merged_at[left << 20 | right] = time
        self.inner_right[both] = [*self.inner_right[right][:-1], (right, time), (both, _NEVER)]
        self.inner_left[both] = [*self.inner_left[left][:-1], (left, time), (both, _NEVER)]

    def _border_holds(self, a: int, b: int, until: int = _NEVER) -> bool:
        """Whether no merge before ``until`` joins what faces the border of ``a`` and ``b``."""
        rights, lefts, i, j = self.inner_right[a], self.inner_left[b], 0, 0
        while True:
            (x, x_ends), (y, y_ends) = rights[i], lefts[j]
            joined = self.merged_at.get(x << 20 | y, _NEVER)
            # Of equal merges the leftmost comes first.
            if joined < until and joined < x_ends and joined <= y_ends:
                return False
            if x_ends == y_ends == _NEVER:
                return True
            if x_ends <= y_ends:
                i += 1
            else:
                j += 1

    def _reachable(self, word: bytes, token: int) -> bool:
        """Whether the merges turn the token's own bytes into the token."""
        if len(word) == 1:
            return True
        right, left = self.inner_right[token], self.inner_left[token]
        return len(right) > 1 and self._border_holds(left[-2][0], right[-2][0], right[-2][1])

    def _arc(self, a: int, b: int) -> bool:
        if len(self.arcs) >= MAX_ARCS:
            self.arcs.clear()
        holds = self.arcs[a << 20 | b] = self._border_holds(a, b)
        return holds

    def encode_word(self, word: bytes) -> tuple[int, ...]:
        """The tokens of one pre-split word."""
        found = self.whole.get(word)
        if found:
            return found
        # Every beginning of the word has one path, so one state.
        state, came_from, arcs = {}, {}, self.arcs
        for last, (token, length) in self.finder.iter(word.decode("latin-1")):
            if last not in state:
                start = last - length
                if start >= 0:
                    before = state[start]
                    holds = arcs.get(before << 20 | token)
                    if not (self._arc(before, token) if holds is None else holds):
                        continue
                state[last], came_from[last] = token, start
        path, at = [], len(word) - 1
        while at >= 0:
            path.append(state[at])
            at = came_from[at]
        path.reverse()
        return tuple(path)

    def decode(self, ids: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The labels of the tokens, strung together: bytes and each text's offsets."""
        lengths = self.label_lengths[ids]
        sums = np.append(0, np.cumsum(lengths))
        return gather_runs(self.label_bytes, self.label_starts[ids], lengths), sums[offsets]


_classes: list[np.ndarray] = []


def _character_classes() -> np.ndarray:
    """Letter, number, white space or other, for every code point."""
    if not _classes:
        kinds = {"L": LETTER, "N": NUMBER}
        table = np.fromiter((kinds.get(unicodedata.category(chr(c))[0], OTHER) for c in range(0x110000)), np.uint8, 0x110000)
        # Unicode's White_Space characters.
        table[[*range(9, 14), 0x20, 0x85, 0xA0, 0x1680, *range(0x2000, 0x200B), 0x2028, 0x2029, 0x202F, 0x205F, 0x3000]] = SPACE
        _classes.append(table)
    return _classes[0]


def byte_classes(data: np.ndarray) -> np.ndarray:
    """The class of the character that each byte belongs to."""
    table = _character_classes()
    classes = table[:256][data]
    lead = np.flatnonzero(data >= 0xC0)
    if len(lead):
        first, length = data[lead].astype(np.int64), 2 + (data[lead] >= 0xE0).astype(np.int64) + (data[lead] >= 0xF0)
        point = first & (0x7F >> length)
        for k in range(1, 4):
            has = length > k
            point[has] = point[has] << 6 | data[lead[has] + k] & 0x3F
        kind = table[np.minimum(point, 0x10FFFF)]
        for k in range(4):
            has = length > k
            classes[lead[has] + k] = kind[has]
    return classes


def word_starts(data: np.ndarray, offsets: np.ndarray, special: dict[bytes, int]) -> np.ndarray:
    """Where the pre-split words of byte-level encoding start.

    A word is a run of letters, of digits or of other signs, with one space before
    it if there is one; the English endings 's 't 're 've 'm 'll 'd stand alone;
    further white space makes words of its own.  Special tokens are words too.
    """
    n = len(data)
    if not n:
        return np.empty(0, np.int64)
    edge = np.zeros(n + 1, bool)
    edge[offsets] = True
    spans = []
    for word in special:
        raw, at = data.tobytes(), -1
        while (at := raw.find(word, at + 1)) >= 0:
            if not edge[at + 1 : at + len(word)].any():
                spans.append((at, at + len(word)))
    for start, end in spans:
        edge[start] = edge[end] = True
    classes = byte_classes(data)
    lead = (data & 0xC0) != 0x80
    changes = np.ones(n, bool)
    changes[1:] = classes[1:] != classes[:-1]
    starts = lead & (changes | edge[:n])
    # A word after white space: the last white-space character begins a word, which goes on if it is a space.
    after = np.flatnonzero(starts & (classes != SPACE) & ~edge[:n])
    after = after[classes[after - 1] == SPACE]
    starts[after[data[after - 1] == 0x20]] = False
    last = after - 1
    while (inside := ~lead[last]).any():
        last = last - inside
    starts[last] = True
    quote = np.flatnonzero(starts & (data == 0x27))
    if len(quote):
        padded = np.append(data, np.zeros(3, np.uint8))
        inside = lambda k: ~np.append(edge, [True] * 3)[quote + k]
        one, two = padded[quote + 1], padded[quote + 2]
        short = np.isin(one, list(b"stmd")) & inside(1)
        long = (((one == 0x72) | (one == 0x76)) & (two == 0x65) | (one == 0x6C) & (two == 0x6C)) & inside(1) & inside(2)
        starts[quote[short | long] + 1] = False
        for hits, length in ((quote[short], 2), (quote[long], 3)):
            rest = hits + length
            starts[rest[rest < n]] |= classes[rest[rest < n]] == LETTER
    for start, end in spans:
        starts[start + 1 : end] = False
    return np.flatnonzero(starts)


@functools.cache
def automaton(path: str) -> MergeAutomaton:
    """The automaton of a vocabulary file, compiled once per Python process."""
    return MergeAutomaton(path)


def encode_documents(documents: DataFrame, vocabulary: str, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """One row per document: its id, ``n_tokens``, ``ids`` and ``decoded``.

    ``ids`` holds the token ids as decimal numbers joined by commas, ``decoded``
    the text that the ids stand for.  A null text counts as empty: no tokens, two
    empty strings.  Repeated rows are encoded each on its own; other columns are
    left out.  ``vocabulary`` is the path of a byte-level ``tokenizers`` file that
    every executor can open.
    """
    id_type = documents.schema[id_column].dataType
    schema = T.StructType([T.StructField(id_column, id_type), T.StructField("n_tokens", T.LongType()), T.StructField("ids", T.StringType()), T.StructField("decoded", T.StringType())])

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = automaton(vocabulary)
        for batch in batches:
            for row, data, offsets in text_chunks(batch.column(1)):
                ids, bounds = table.encode(data, offsets)
                decoded, ends = table.decode(ids, bounds)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(row, len(offsets) - 1), pa.array(np.diff(bounds)), decimal_lists(ids, bounds), string_array(decoded, ends)],
                    schema.names,
                )

    return documents.select(id_column, text_column).mapInArrow(encode, schema)


def decimal_lists(ids: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """Each text's ids as decimal numbers joined by commas."""
    width = len(str(int(ids.max()))) if len(ids) else 1
    places = 10 ** np.arange(width - 1, -1, -1)
    signs = np.empty((len(ids), width + 1), np.uint8)
    signs[:, :width] = ids[:, None] // places.astype(np.uint32) % 10 + 48
    signs[:, width] = 44
    keep = np.ones_like(signs, bool)
    keep[:, : width - 1] = ids[:, None] >= places[:-1]
    last = bounds[1:][np.diff(bounds) > 0] - 1
    keep[last, width] = False
    lengths = np.append(0, np.cumsum(keep.sum(axis=1)))
    return string_array(signs[keep], lengths[bounds])
