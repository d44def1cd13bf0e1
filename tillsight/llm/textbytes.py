"""Numpy views of Arrow text columns and rolling hashes over their UTF-8 bytes.

Operators that look at every word or byte of a corpus work on whole Arrow
batches: the text buffer is read in place, in chunks of about a megabyte, so
no Python string is made per word and memory stays bounded by the longest text.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Text bytes handled at a time; a longer single text makes its own chunk.
CHUNK_BYTES = 1 << 20
#: Rows per chunk, so that a row number fits into ``ROW_BITS`` bits of a sort key.
ROW_BITS = 12

_SEED = 20240229
_BASE = np.uint64(0x9E3779B97F4A7C15 | 1)
_BASE_INVERSE = np.uint64(pow(int(_BASE), -1, 1 << 64))
_BYTE_CODES = np.random.default_rng(_SEED).integers(1, 1 << 63, 256, dtype=np.uint64)
#: A-Z to a-z, all other bytes unchanged.
ASCII_LOWER = np.arange(256, dtype=np.uint8)
ASCII_LOWER[65:91] += 32
#: Space and the control characters from tab to carriage return.
IS_SPACE = np.zeros(256, bool)
IS_SPACE[[9, 10, 11, 12, 13, 32]] = True

_powers = {"up": np.ones(1, np.uint64), "down": np.ones(1, np.uint64)}


def _power_table(name: str, base: np.uint64, n: int) -> np.ndarray:
    if len(_powers[name]) < n:
        size = 1 << int(n - 1).bit_length()
        factors = np.full(size, base, np.uint64)
        factors[0] = 1
        _powers[name] = np.multiply.accumulate(factors)
    return _powers[name][:n]


def text_chunks(column: pa.Array, max_bytes: int = CHUNK_BYTES, max_rows: int = 1 << ROW_BITS) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """(first row, bytes, offsets) for runs of rows; a null text counts as empty.

    ``offsets`` has one entry more than the run has rows and starts at 0.
    """
    texts = pc.fill_null(column, "") if column.null_count else column
    texts = texts.cast(pa.large_string())
    if len(texts) == 0:
        return
    _, offsets_buffer, data_buffer = texts.buffers()
    offsets = np.frombuffer(offsets_buffer, np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(data_buffer, np.uint8) if data_buffer else np.empty(0, np.uint8)
    row = 0
    while row < len(texts):
        end = int(np.searchsorted(offsets, offsets[row] + max_bytes, side="right")) - 1
        end = min(max(end, row + 1), row + max_rows, len(texts))
        yield row, data[offsets[row] : offsets[end]], offsets[row : end + 1] - offsets[row]
        row = end


def string_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """An Arrow string column over UTF-8 bytes."""
    return pa.StringArray.from_buffers(len(offsets) - 1, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(np.ascontiguousarray(data)))


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values, so that any of them may serve as a hash."""
    x = x ^ (x >> np.uint64(32))
    x = x * np.uint64(0xD6E8FEB86659FD93)
    x ^= x >> np.uint64(32)
    x *= np.uint64(0xD6E8FEB86659FD93)
    x ^= x >> np.uint64(32)
    return x


def prefix_sums(data: np.ndarray) -> np.ndarray:
    """Running polynomial sums of bytes or other numbers, from which any span's hash follows."""
    codes = _BYTE_CODES[data] if data.dtype == np.uint8 else mix(data.astype(np.uint64) + np.uint64(1))
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(codes * _power_table("up", _BASE, len(data)), out=sums[1:])
    return sums


def span_hashes(sums: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """64-bit hashes of the byte spans, equal for equal bytes wherever they stand."""
    shift = _power_table("down", _BASE_INVERSE, len(sums))
    return mix((sums[ends] - sums[starts]) * shift[starts] + (ends - starts).astype(np.uint64))


def window_hashes(sums: np.ndarray, width: int) -> np.ndarray:
    """Hashes of all windows of ``width`` bytes, by start."""
    shift = _power_table("down", _BASE_INVERSE, len(sums))
    return mix((sums[width:] - sums[: len(sums) - width]) * shift[: len(sums) - width] + np.uint64(width))


def word_spans(is_word: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Starts and ends of the maximal runs of word bytes; runs end with their text."""
    n = len(is_word)
    edge = np.zeros(n + 1, bool)
    edge[offsets] = True
    before = np.zeros(n + 1, bool)
    before[1:] = is_word
    here = np.zeros(n + 1, bool)
    here[:n] = is_word
    return np.flatnonzero(here & (~before | edge)), np.flatnonzero(before & (~here | edge))


def gather_runs(values: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``values[start : start + length]`` for all runs."""
    ends = np.cumsum(lengths)
    if not len(ends) or not ends[-1]:
        return values[:0]
    index = np.repeat(starts - (ends - lengths), lengths)
    index += np.arange(ends[-1])
    return values[index]
