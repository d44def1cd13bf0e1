"""Queries that run the operators over whole tables and return compact digests."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillsight.llm import bpe, chat, exact_search, language, licenses, nearest, packing, ranked_search, repeats, secrets, similar, whitening, window_filling
from tillsight.sources.tables import table_path

#: Byte-level vocabulary in the folder that TOKENIZER_DIR names.
VOCABULARY = "byte_bpe_50k.json"
#: Every so many vectors one is searched for.
QUERY_STEP = 50


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def vocabulary_path() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY)


def linked_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which documents share three quarters of their five-word runs, directly or through others."""
    return similar.link_similar(_table(spark, data_dir, "documents"))


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where every piece of every document lies in training sequences of 1024 tokens."""
    pieces = packing.pack_documents(_table(spark, data_dir, "documents"), vocabulary_path())
    return pieces.select("doc_id", "piece", "start", "length", F.crc32("tokens").alias("ids_crc32"), "sequence_id", "offset")


def window_filling_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where every piece of every document lies in full training sequences of 2048 tokens."""
    pieces = window_filling.fill_windows(_table(spark, data_dir, "documents"), vocabulary_path())
    return pieces.select("doc_id", "start", "length", F.crc32("tokens").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def encoded_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token counts and digests of every document's ids and of the text decoded from them."""
    encoded = bpe.encode_documents(_table(spark, data_dir, "documents"), vocabulary_path())
    return encoded.select("doc_id", "n_tokens", F.sha2("ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every document, learned from three quarters of the labelled ones."""
    documents = _table(spark, data_dir, "documents").select("doc_id", "text", "lang")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    model = language.fit_languages(documents.where(~held_out))
    return language.identify_languages(documents.select("doc_id", held_out.alias("held_out"), "text"), model).select("doc_id", "held_out", "lang_pred", "score", "accepted")


def _is_query() -> Column:
    return F.col("vec_id") % QUERY_STEP == 0


def best_inner_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five vectors with the largest integer inner product for every fiftieth vector."""
    return exact_search.top_inner_products(_table(spark, data_dir, "embeddings"), _is_query())


def ranked_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten documents that the words of each benchmark item speak for most."""
    return ranked_search.rank_documents(_table(spark, data_dir, "documents"), _table(spark, data_dir, "benchmark"))


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five nearest vectors by cosine for every fiftieth vector."""
    return nearest.nearest_by_cosine(_table(spark, data_dir, "embeddings"), _is_query())


def whitened_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every vector's coordinates on the four directions in which all vectors differ most."""
    vectors = _table(spark, data_dir, "embeddings")
    return whitening.whiten(vectors, whitening.fit_whitening(vectors))


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of every document repeats passages of 400 bytes or more, and the rest with its digest."""
    found = repeats.remove_repeats(_table(spark, data_dir, "documents"))
    removed = F.aggregate("spans", F.lit(0).cast("long"), lambda total, s: total + s.stop - s.start)
    return found.select("doc_id", "n_bytes", removed.alias("n_removed"), F.size("spans").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"), repeats.kept_text().alias("text"))


def formatted_conversations(turns: DataFrame) -> DataFrame:
    """Digests of every formatted conversation, read back from its formatted text.

    ``turns`` has the columns conv_id, turn, role and text.
    """
    done = chat.format_conversations(turns.select("conv_id", "turn", "role", chat.text_part(F.col("text")).alias("parts")))
    read = done.select("conv_id", chat.read_turns(F.col("formatted")).alias("turns"), chat.learned_text(F.col("segments")).alias("learned"), F.length("formatted").cast("long").alias("formatted_chars"))
    listed = F.array_join(F.transform("turns", lambda turn: F.concat(turn.role, F.lit("\n"), turn.text, F.lit("\n"))), "")
    return read.select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(listed, 256).alias("turns_sha256"),
        F.length("learned").cast("long").alias("loss_chars"),
        F.sha2("learned", 256).alias("loss_sha256"),
        "formatted_chars",
    )


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many secrets every document holds, and where."""
    found = secrets.find_secrets(_table(spark, data_dir, "documents"))
    ranks = F.transform("strong", lambda s: s["rank"])
    counts = [(F.size(ranks) - F.size(F.array_remove(ranks, rank))).cast("long").alias(f"n_{kind}") for rank, (kind, *_) in enumerate(secrets.STRONG)]
    return found.select("doc_id", *counts, F.sha2(secrets.span_list(F.col("strong")), 256).alias("base_sha256"), secrets.span_list(F.col("spans")).alias("spans"))


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """License references and texts in every document."""
    found = licenses.find_licenses(_table(spark, data_dir, "documents"))
    references = F.filter("matches", lambda m: m.is_reference)
    starts = F.transform(references, lambda m: m["first"].cast("long"))
    labels = lambda matches: F.array_join(F.array_sort(F.array_distinct(F.transform(matches, lambda m: m.label))), ",")
    return found.select(
        "doc_id",
        "n_words",
        F.size(references).cast("long").alias("n_base"),
        F.array_min(starts).alias("first_word"),
        F.array_max(starts).alias("last_word"),
        labels(references).alias("base_labels"),
        labels(F.col("matches")).alias("labels"),
        F.coalesce(F.array_max(F.transform("matches", lambda m: m.coverage)), F.lit(0.0)).alias("score"),
    )
