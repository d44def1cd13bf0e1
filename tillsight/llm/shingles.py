"""Sets of word n-grams per text, as sorted 52-bit hashes."""

from __future__ import annotations

import numpy as np

from tillsight.llm.textbytes import ASCII_LOWER, IS_SPACE, ROW_BITS, mix, prefix_sums, span_hashes, word_spans

_FACTORS = np.random.default_rng(5).integers(1, 1 << 63, 64, dtype=np.uint64) | np.uint64(1)
_HASH_BITS = np.uint64(64 - ROW_BITS)


def shingle_sets(data: np.ndarray, offsets: np.ndarray, size: int = 5) -> tuple[np.ndarray, np.ndarray]:
    """The distinct runs of ``size`` words of every text: hashes, and each text's offsets.

    Words lie between white space, with A-Z in lower case.  A text with fewer words
    has them all as one run; a text without words has an empty set.
    """
    lowered = ASCII_LOWER[data]
    starts, ends = word_spans(~IS_SPACE[lowered], offsets)
    words = span_hashes(prefix_sums(lowered), starts, ends)
    first = np.searchsorted(starts, offsets)
    n_words = np.diff(first)
    n_runs = np.where(n_words >= size, n_words - size + 1, np.minimum(n_words, 1))
    text = np.repeat(np.arange(len(n_words)), n_runs)
    at = np.arange(len(text)) - np.repeat(np.cumsum(n_runs) - n_runs, n_runs) + first[text]
    length = np.minimum(n_words[text], size)
    padded = np.append(words, np.zeros(size, np.uint64))
    runs = length.astype(np.uint64)
    for k in range(size):
        runs = runs + np.where(k < length, padded[at + k] * _FACTORS[k], np.uint64(0))
    keyed = np.sort(text.astype(np.uint64) << _HASH_BITS | mix(runs) >> np.uint64(ROW_BITS))
    keyed = keyed[np.append(True, keyed[1:] != keyed[:-1])[: len(keyed)]]
    return keyed & ((np.uint64(1) << _HASH_BITS) - np.uint64(1)), np.searchsorted(keyed >> _HASH_BITS, np.arange(len(n_words) + 1).astype(np.uint64))
