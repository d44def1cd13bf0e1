"""Language identification by the nearest of several centroids per language.

A text becomes a vector of hashed letter n-grams, weighted by TF-IDF and scaled to
length one.  Each language has a few centroids, found by clustering its training
texts, so that different kinds of text in one language don't blur into one mean.  A
text belongs to the language of the centroid with the largest cosine, and to none
if that cosine is far smaller than for most texts of the language with as many
letters.  The fewer letters, the smaller are the cosines of clean texts too, so each
length has a bound of its own, measured on texts that the centroids don't know.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillsight.llm.bpe import LETTER, byte_classes
from tillsight.llm.textbytes import ASCII_LOWER, text_chunks

#: Length of the vectors, and bytes per n-gram.
N_FEATURES = 4096
GRAMS = (2, 3)
#: Vectors held at a time.
MAX_ROWS = 512
#: Numbers of letters (in bytes) from which on a bound of its own holds.
LETTERS = np.array([4, 8, 16, 32, 64, 128, 256, 512, 1024, 2048])
#: Bytes kept of a sampled text to measure the bounds on.
OPENING_BYTES = 4096
#: Name of "no language".
UNKNOWN = "und"
_FACTORS = np.random.default_rng(7).integers(1, 1 << 31, max(GRAMS), dtype=np.uint32) | np.uint32(1)


@dataclass(frozen=True)
class LanguageModel:
    """Centroids with their languages, the least cosines each accepts, and feature weights.

    ``least`` has a row per centroid, and columns for fewer letters than ``LETTERS``
    begins with and for each of its steps.
    """

    languages: list[str]
    centroids: np.ndarray
    least: np.ndarray
    weights: np.ndarray


def _counts(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """n-gram counts per text, and its number of letters in bytes.

    Only n-grams that hold a letter count, with all other signs alike, so numbers
    and punctuation say nothing about the language.
    """
    n_texts = len(offsets) - 1
    letters = byte_classes(data) == LETTER
    folded = np.where(letters, ASCII_LOWER[data], 32).astype(np.uint32)
    text = np.repeat(np.arange(n_texts), np.diff(offsets))
    counts = np.zeros(n_texts * N_FEATURES)
    for size in GRAMS:
        n = len(data) - size + 1
        if n > 0:
            code = np.full(n, size, np.uint32)
            for k in range(size):
                code = (code ^ folded[k : n + k]) * _FACTORS[k]
                code ^= code >> np.uint32(15)
            inside = (text[:n] == text[size - 1 :]) & (letters[:n] | letters[size - 1 :])
            counts += np.bincount(text[:n][inside] * N_FEATURES + code[inside] % N_FEATURES, minlength=len(counts))
    return counts.reshape(n_texts, N_FEATURES), np.bincount(text[letters], minlength=n_texts)


def _unit_vectors(counts: np.ndarray, weights: np.ndarray) -> np.ndarray:
    vectors = np.sqrt(counts) * weights
    return vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-12)


def _document_frequencies(texts: DataFrame) -> tuple[np.ndarray, int]:
    """Over all texts, how many hold each feature, and their number."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(N_FEATURES + 1, np.int64)
        for batch in batches:
            for _, data, offsets in text_chunks(batch.column(0), max_rows=MAX_ROWS):
                total[:-1] += (_counts(data, offsets)[0] > 0).sum(axis=0)
                total[-1] += len(offsets) - 1
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(N_FEATURES + 1)), pa.array(total)], ["feature", "n"])

    rows = texts.mapInArrow(count, "feature long, n long").groupBy("feature").agg(F.sum("n").alias("n")).collect()
    found = np.zeros(N_FEATURES + 1, np.int64)
    for row in rows:
        found[row.feature] = row.n
    return found[:-1], int(found[-1])


def _cluster(vectors: np.ndarray, k: int, rounds: int = 12) -> tuple[np.ndarray, np.ndarray]:
    """Spherical k-means: centroids and each vector's own; starts from far-apart vectors."""
    centroids = vectors[:1]
    while len(centroids) < min(k, len(vectors)):
        centroids = np.vstack([centroids, vectors[(vectors @ centroids.T).max(axis=1).argmin()]])
    for _ in range(rounds):
        own = (vectors @ centroids.T).argmax(axis=1)
        sums = np.stack([vectors[own == c].sum(axis=0) if (own == c).any() else centroids[c] for c in range(len(centroids))])
        centroids = sums / np.maximum(np.linalg.norm(sums, axis=1, keepdims=True), 1e-12)
    return centroids, (vectors @ centroids.T).argmax(axis=1)


def _pieces(opening: str, n: int) -> list[str]:
    """Up to three parts of a text with ``n`` letters: from its start, middle and end."""
    data = opening.encode()
    letters = np.flatnonzero(byte_classes(np.frombuffer(data, np.uint8)) == LETTER)
    spare = len(letters) - n
    return [data[letters[first] : letters[first + n - 1] + 1].decode(errors="ignore") for first in sorted({0, spare // 2, spare})] if spare >= 0 else []


def _least_cosines(vectors: np.ndarray, openings: list[str], weights: np.ndarray, clusters: int, missed: float, tolerance: float) -> np.ndarray:
    """The least cosine to accept by number of letters, see ``LanguageModel``.

    Each half of the texts is cut into pieces and compared with centroids of the other.
    The lowest share of ``missed`` is left out, as texts also quote other languages.
    """
    cosines: list[list[np.ndarray]] = [[] for _ in LETTERS]
    for side in (0, 1):
        others = vectors[1 - side :: 2]
        centroids = _cluster(others if len(others) else vectors, clusters)[0]
        for found, n in zip(cosines, LETTERS):
            pieces = [piece for opening in openings[side::2] for piece in _pieces(opening, n)]
            for _, data, offsets in text_chunks(pa.array(pieces, pa.string()), max_rows=MAX_ROWS):
                found.append((_unit_vectors(_counts(data, offsets)[0], weights) @ centroids.T).max(axis=1))
    least = [tolerance * np.quantile(np.concatenate(found), missed) if found else 0.0 for found in cosines]
    return np.maximum.accumulate([0.0, *least])


def _samples(known: DataFrame, per_language: int, max_languages: int) -> DataFrame:
    """(lang, digest, counts, opening) of about ``2 * per_language`` different texts per language.

    Texts with small hashes are taken, each once however often it occurs.
    """
    digest = F.xxhash64("text")
    sizes = known.groupBy("lang").agg(F.approx_count_distinct(digest).alias("n")).limit(max_languages + 1).collect()
    if len(sizes) > max_languages:
        raise ValueError(f"more than {max_languages} languages")
    wanted = F.lit(False)
    for lang, n in sizes:
        wanted |= (F.col("lang") == lang) & (F.pmod(digest, F.lit(1 << 30)) < min(1.0, (2 * per_language + 16) / max(n, 1)) * (1 << 30))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: set[tuple[str, int]] = set()
        for batch in batches:
            keys = list(zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()))
            new = [i for i, key in enumerate(keys) if key not in seen and not seen.add(key)]
            batch = batch.take(pa.array(new, pa.int64()))
            for row, data, offsets in text_chunks(batch.column(2), max_rows=MAX_ROWS):
                counts = [c.tobytes() for c in _counts(data, offsets)[0].astype(np.float32)]
                openings = [data[start : min(start + OPENING_BYTES, stop)].tobytes().decode(errors="ignore") for start, stop in zip(offsets[:-1], offsets[1:])]
                yield pa.RecordBatch.from_arrays([*batch.slice(row, len(counts)).columns[:2], pa.array(counts, pa.binary()), pa.array(openings, pa.string())], ["lang", "digest", "counts", "opening"])

    sampled = known.where(wanted).select("lang", digest.alias("digest"), "text")
    return sampled.mapInArrow(count, "lang string, digest long, counts binary, opening string").dropDuplicates(["lang", "digest"])


def fit_languages(labelled: DataFrame, per_language: int = 400, clusters: int = 4, missed: float = 0.05, tolerance: float = 0.6, max_languages: int = 400) -> LanguageModel:
    """A model from rows of (text, lang).

    Feature weights come from all texts.  Centroids come from at most
    ``per_language`` different texts of each language, those with the smallest hashes,
    so the sample is bounded and the same each time; each language is clustered in a
    task of its own.  A language accepts texts whose cosine is at least ``tolerance``
    times what all but a share of ``missed`` of its held-out texts with as many letters
    reach.

    Rows without text or language don't count.  If none are left, the model calls
    every text ``und`` and accepts those with letters.
    """
    known = labelled.where("text is not null and lang is not null").select("text", "lang")
    found, n_texts = _document_frequencies(known.select("text"))
    if not n_texts:
        return LanguageModel([UNKNOWN], np.zeros((1, N_FEATURES)), np.zeros((1, len(LETTERS) + 1)), np.ones(N_FEATURES))
    weights = np.log((1 + n_texts) / (1 + found)) + 0.05
    # What no training text holds weighs as much as the average, not more than all else.
    weights[found == 0] = weights[found > 0].mean() if found.any() else 1.0

    def cluster(sample: pd.DataFrame) -> pd.DataFrame:
        chosen = sample.assign(position=sample.digest % (1 << 30)).sort_values(["position", "digest"]).head(per_language)
        vectors = _unit_vectors(np.stack([np.frombuffer(c, np.float32) for c in chosen.counts]), weights)
        centroids, own = _cluster(vectors, clusters)
        least = _least_cosines(vectors, list(chosen.opening), weights, clusters, missed, tolerance)
        used = np.unique(own)
        return pd.DataFrame({"lang": sample.lang.iloc[0], "cluster": used, "least": [least.tolist()] * len(used), "centroid": [centroids[c].tobytes() for c in used]})

    fitted = _samples(known, per_language, max_languages).groupBy("lang").applyInPandas(cluster, "lang string, cluster long, least array<double>, centroid binary")
    rows = sorted(fitted.collect(), key=lambda row: (row.lang, row.cluster))
    return LanguageModel([r.lang for r in rows], np.stack([np.frombuffer(r.centroid) for r in rows]), np.array([r.least for r in rows]), weights)


def identify_languages(documents: DataFrame, model: LanguageModel, text_column: str = "text") -> DataFrame:
    """The documents with ``lang_pred``, ``score`` and ``accepted`` added.

    ``lang_pred`` is the language of the nearest centroid and ``score`` the cosine (0
    to 1); of equally near ones the first language by name counts.  ``accepted`` is false
    if that is too far away.  A null text or one without
    letters is ``und`` with score 0 and not accepted.  Columns of these names are
    replaced, all others stay as they are.
    """
    kept = documents.drop("lang_pred", "score", "accepted")
    schema = T.StructType([*kept.schema.fields, T.StructField("lang_pred", T.StringType()), T.StructField("score", T.DoubleType()), T.StructField("accepted", T.BooleanType())])
    position = kept.columns.index(text_column)
    names = np.array([*model.languages, UNKNOWN], object)

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, data, offsets in text_chunks(batch.column(position), max_rows=MAX_ROWS):
                counts, letters = _counts(data, offsets)
                has_letter = letters > 0
                cosines = _unit_vectors(counts, model.weights) @ model.centroids.T
                nearest = cosines.argmax(axis=1)
                score = np.where(has_letter, np.clip(cosines.max(axis=1), 0, 1), 0.0)
                accepted = has_letter & (score >= model.least[nearest, np.searchsorted(LETTERS, letters, side="right")])
                part = batch.slice(row, len(offsets) - 1)
                yield pa.RecordBatch.from_arrays([*part.columns, pa.array(names[np.where(has_letter, nearest, -1)], pa.string()), pa.array(score), pa.array(accepted)], schema.names)

    return kept.mapInArrow(predict, schema)
