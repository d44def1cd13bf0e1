"""The till feed as a stream of landed export files, and the shared
per-batch cleaning used by the streaming and incremental jobs.

Exactly-once output without a transactional table format: every micro-batch
(or run) writes its rows into its own partition, ``batch_id=<n>``, with
dynamic partition overwrite.  A batch replayed after a crash gets the same
id and the same input, so it overwrites its own partial output instead of
adding to it, and readers see each batch once.  De-duplication against
earlier batches looks for copies among the rows already written, restricted to
the sale months the batch touches, so a batch reads only the recent part of
the history (a month is a partition of the output).  Only invoice numbers and
row hashes are shuffled for that, and the few copies found are sent to the rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillsight.functions.sizing import broadcast_if_small
from tillsight.operators.cleaning import distinct_parsed_rows, to_clean_rows, to_quarantine_rows
from pyspark.sql import types as T

from tillsight.schema import CLEAN_COLUMNS, CLEAN_SCHEMA, EXPORT_COLUMNS, EXPORT_SCHEMA, RAW_SCHEMA
from tillsight.session import materialize

BATCH = "batch_id"
MONTH = "sale_month"

# Quarantined rows have no readable date to be filed by, so a hash of the row
# says which of these partitions holds it.
PART = "part"
QUARANTINE_PARTS = 64

_PARTS = [T.StructField(MONTH, T.IntegerType()), T.StructField(BATCH, T.IntegerType())]

# The raw price and date texts travel with each clean row: two raw rows that
# differ only in how the price or date was written are two clean rows, so
# rows from different batches are matched on these texts as well.
RAW_TEXTS = ["_price_text", "_date_text"]
_TEXT_FIELDS = [T.StructField(c, T.StringType()) for c in RAW_TEXTS]
ROW_KEY = CLEAN_COLUMNS + RAW_TEXTS

# Stands for the whole row: different versions of one invoice share a 64-bit hash
# with a chance of less than one in 10^18.
SHORT_KEY = ["invoice_id", "_row_hash"]

# Copies of earlier rows that may be sent to every task; they are two or three numbers each.
MAX_BROADCAST_COPIES = 1_000_000

# Schemas of the batch-partitioned tables the jobs write.  Declaring them
# lets a table whose batches all came out empty be read as empty.
CLEAN_TABLE_SCHEMA = T.StructType(CLEAN_SCHEMA.fields + _TEXT_FIELDS + _PARTS)
QUARANTINE_TABLE_SCHEMA = T.StructType(
    EXPORT_SCHEMA.fields
    + [T.StructField("reason", T.StringType()), T.StructField(PART, T.IntegerType()), T.StructField(BATCH, T.IntegerType())]
)
SEEN_TABLE_SCHEMA = T.StructType(
    CLEAN_SCHEMA.fields + _TEXT_FIELDS + [T.StructField("received_at", T.TimestampType())] + _PARTS
)
MANIFEST_SCHEMA = T.StructType([T.StructField("source_file", T.StringType()), T.StructField(BATCH, T.IntegerType())])


def feed_stream(spark: SparkSession, landing_dir: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Landed Parquet export files as a stream, oldest files first.  Files
    may sit in nested folders (for instance one per landing day).  A batch takes
    all files that have landed, unless it is given a limit."""
    reader = spark.readStream.schema(RAW_SCHEMA).option("recursiveFileLookup", "true")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(landing_dir)


def distinct_parsed(raw: DataFrame) -> DataFrame:
    """Distinct complete export rows with parsed price and date, each with
    the earliest arrival time among its copies in ``raw``."""
    return distinct_parsed_rows(raw, F.min("received_at").alias("received_at"))


def to_clean(parsed: DataFrame) -> DataFrame:
    """Clean rows with their raw price and date texts and arrival time."""
    return to_clean_rows(
        parsed,
        extra=[F.col("unit_price").alias("_price_text"), F.col("date").alias("_date_text"), "received_at"],
    )


def to_quarantine(parsed: DataFrame) -> DataFrame:
    """Quarantined rows with their arrival time."""
    return to_quarantine_rows(parsed, extra=["received_at"])


def month_of(date_col: str = "date"):
    """Sale month as the integer yyyyMM (an integer partition value reads
    back with the same type)."""
    return (F.year(date_col) * 100 + F.month(date_col)).cast("int")


def write_batch(df: DataFrame, path: str, partition_cols: list[str]) -> None:
    """Write one batch's rows, replacing only the partitions it produces.

    Rows are dealt out by partition first, so that a month gets few files; a large
    month is written by several tasks.
    """
    (
        df.hint("rebalance", *partition_cols).write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*partition_cols)
        .parquet(path)
    )


def _exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(hadoop_path)


def read_partitioned(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame | None:
    """Rows written so far, or None when nothing has been written."""
    if not _exists(spark, path):
        return None
    return spark.read.schema(schema).option("basePath", path).parquet(path)


def earlier_rows(
    spark: SparkSession, path: str, batch_id: int, values: list[int], schema: T.StructType, partition: str = MONTH
) -> DataFrame | None:
    """Rows of earlier batches in the given partitions, such as sale months; others aren't read."""
    existing = read_partitioned(spark, path, schema)
    if existing is None:
        return None
    return existing.where((F.col(BATCH) < batch_id) & F.col(partition).isin(values))


def write_quarantine(spark: SparkSession, parsed: DataFrame, path: str, batch_id: int) -> None:
    """Write the batch's quarantined rows that no earlier batch has written."""
    part = F.pmod(F.xxhash64(*EXPORT_COLUMNS), F.lit(QUARANTINE_PARTS)).cast("int")
    rows = to_quarantine(parsed).drop("received_at").withColumn(PART, part)
    touched = [r[0] for r in rows.select(PART).distinct().collect()]
    earlier = earlier_rows(spark, path, batch_id, touched, QUARANTINE_TABLE_SCHEMA, PART)
    if earlier is not None:
        key = [*EXPORT_COLUMNS, PART]
        rows = rows.join(earlier.select(*key), key, "left_anti")
    write_batch(rows.withColumn(BATCH, F.lit(batch_id)), path, [PART, BATCH])


def with_row_hash(rows: DataFrame) -> DataFrame:
    return rows.withColumn("_row_hash", F.xxhash64(*ROW_KEY))


def copies_written(rows: DataFrame, earlier: DataFrame, *aggs) -> DataFrame:
    """The short keys of those rows that ``earlier`` holds too, with aggregates over its copies."""
    keys = with_row_hash(rows).select(*SHORT_KEY)
    copies = with_row_hash(earlier).join(keys, SHORT_KEY, "left_semi").groupBy(*SHORT_KEY).agg(F.count(F.lit(1)).alias("_n"), *aggs)
    return broadcast_if_small(materialize(copies.drop("_n"), "copies"), max_rows=MAX_BROADCAST_COPIES)


def new_clean_rows(spark: SparkSession, clean: DataFrame, table_dir: str, batch_id: int) -> DataFrame:
    """Clean rows of this batch (with their raw texts) whose raw row was not
    already written by an earlier batch."""
    clean = clean.withColumn(MONTH, month_of("date"))
    months = [r[0] for r in clean.select(MONTH).distinct().collect()]
    earlier = earlier_rows(spark, table_dir, batch_id, months, CLEAN_TABLE_SCHEMA)
    if earlier is None:
        return clean
    return with_row_hash(clean).join(copies_written(clean, earlier), SHORT_KEY, "left_anti").drop("_row_hash")


def read_clean_table(spark: SparkSession, table_dir: str, through_batch: int | None = None) -> DataFrame:
    """The clean table written so far, in the clean schema."""
    df = spark.read.schema(CLEAN_TABLE_SCHEMA).option("basePath", table_dir).parquet(table_dir)
    if through_batch is not None:
        df = df.where(F.col(BATCH) <= through_batch)
    return df.select(*CLEAN_COLUMNS)
