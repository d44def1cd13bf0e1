"""From raw documents to packed training sequences, in five stages.

Every stage takes the documents that the one before kept and returns documents with
the same columns; the last returns the packed pieces.  Results are written down between
stages, so a lost executor never costs more than the stage at work.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillsight.llm import language, packing, repeats, secrets, similar
from tillsight.llm.queries import vocabulary_path
from tillsight.session import materialize
from tillsight.sources.tables import table_path

#: Words of the shortest passage that may not occur twice.
PASSAGE_WORDS = 51


def _named_apart(docs: DataFrame) -> tuple[DataFrame, dict[str, str]]:
    """The documents under column names that no operator uses, and these names by the old ones.

    A ``key`` is added, which is the document's id or, without one, a hash of its text.
    """
    names = {column: f"column{i}" for i, column in enumerate(docs.columns)}
    apart = docs.toDF(*names.values())
    return apart.withColumn("key", F.coalesce(names["doc_id"], F.xxhash64(names["text"]))), names


def _named_back(apart: DataFrame, names: dict[str, str], text: str | None = None) -> DataFrame:
    """The documents under their own names, with the column ``text`` as their texts."""
    if text:
        apart = apart.withColumn(names["text"], F.col(text))
        if "n_chars" in names:
            apart = apart.withColumn(names["n_chars"], F.length(text).cast(apart.schema[names["n_chars"]].dataType))
    return apart.select(*names.values()).toDF(*names)


def keep_known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents without letters or far from every language of the labelled ones."""
    apart, names = _named_apart(docs)
    model = language.fit_languages(docs)
    return _named_back(language.identify_languages(apart, model, names["text"]).where("accepted"), names)


def keep_one_of_similar(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Of documents that are near copies of each other, keep the one with the smallest id.

    Rows that share an id are parts of one document: they stay or go together, and of
    equal ones one stays.
    """
    apart, names = _named_apart(docs)
    kept = similar.link_similar(apart, id_column="key", text_column=names["text"]).where("key = component_id").select("key")
    once = apart.join(kept, "key", "left_semi").withColumn("digest", F.xxhash64(names["text"])).dropDuplicates(["key", "digest"])
    return _named_back(once, names)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Take passages of over 50 words that occur several times out of the texts; documents of nothing else go.

    Where few words begin, as in scripts without spaces, so do passages of 400 bytes.
    """
    apart, names = _named_apart(docs)
    # Texts are told apart by their hash too, as rows may share an id.
    keyed = apart.withColumn("key", F.struct("key", F.xxhash64(names["text"]).alias("digest")))
    cut = repeats.remove_repeated_passages(keyed, PASSAGE_WORDS, id_column="key", text_column=names["text"]).where(F.size("spans") > 0)
    changed = keyed.join(cut.select("key", repeats.kept_text().alias("kept")).dropDuplicates(["key"]), "key", "left")
    left = changed.where("kept is null or trim(kept) != ''").withColumn("kept", F.coalesce("kept", names["text"]))
    return _named_back(left, names, "kept")


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Put a mark in place of every secret; all documents stay."""
    apart, names = _named_apart(docs)
    keyed = apart.withColumn("key", F.struct("key", F.xxhash64(names["text"]).alias("digest")))
    found = secrets.find_secrets(keyed, id_column="key", text_column=names["text"]).where(F.size("spans") > 0).select("key", "spans").dropDuplicates(["key"])
    text = F.col(names["text"])
    redacted = F.when(F.col("spans").isNull(), text).otherwise(secrets.redact(text, F.col("spans")))
    return _named_back(keyed.join(found, "key", "left").withColumn("marked", redacted), names, "marked")


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenise the documents and pack them into sequences of 1024 tokens."""
    return packing.pack_documents(docs, vocabulary_path())


STAGES = [
    ("language identification", keep_known_languages),
    ("n-gram Jaccard join", keep_one_of_similar),
    ("suffix-array deduplication", cut_repeated_passages),
    ("secret scan", redact_secrets),
    ("best-fit packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The packed pieces of all documents in ``sf_dir``."""
    docs = spark.read.parquet(table_path(sf_dir, "documents"))
    for name, stage in STAGES[:-1]:
        docs = materialize(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return STAGES[-1][1](spark, docs, sf_dir)
