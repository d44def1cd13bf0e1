"""Incremental cleaning of landed export files, run after run.

Each run first finds the files that no earlier run processed, for which it reads
nothing but file names, then takes the rows of those files, cleans them, appends the clean rows that are not already in the clean table, and
finally records the files it processed in a manifest.  Recording the files
is the run's commit: a run stopped before it is repeated under the same run
id, replacing its own partial output, so nothing is lost or written twice.
A run with no new files changes nothing.

Keep the landed table partitioned by landing time and name that column: a run
then reads the sale values of partitions with new files only, however long the
history is.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillsight.session import materialize
from tillsight.streaming.feed import (
    BATCH,
    MANIFEST_SCHEMA,
    MONTH,
    distinct_parsed,
    new_clean_rows,
    read_clean_table,
    read_partitioned,
    to_clean,
    write_batch,
    write_quarantine,
)


def last_committed_run(spark: SparkSession, manifest_dir: str) -> int | None:
    manifest = read_partitioned(spark, manifest_dir, MANIFEST_SCHEMA)
    if manifest is None:
        return None
    return manifest.agg(F.max(BATCH)).first()[0]


def new_rows(spark: SparkSession, landed: DataFrame, manifest_dir: str, landing: str | None = None) -> tuple[DataFrame, DataFrame]:
    """The names of landed files that are not in the manifest, and their rows.

    ``landing`` is the column that ``landed`` is partitioned by, if any.
    """
    columns = ["source_file", landing] if landing else ["source_file"]
    names = landed.select(*columns).distinct()
    manifest = read_partitioned(spark, manifest_dir, MANIFEST_SCHEMA)
    if manifest is not None:
        names = names.join(manifest.select("source_file"), "source_file", "left_anti")
    names = materialize(names, "new-files")
    if landing:
        # One value per landing period with new files, so that Spark skips all other partitions.
        landed = landed.where(F.col(landing).isin([r[0] for r in names.select(landing).distinct().collect()]))
    names = names.select("source_file").distinct()
    return names, landed.join(names, "source_file", "left_semi")


def ingest_new_files(
    spark: SparkSession, landed: DataFrame, table_dir: str, quarantine_dir: str, manifest_dir: str, landing: str | None = None
) -> int | None:
    """Process landed rows from unprocessed files; return the last committed run id.

    ``landing`` is the column that ``landed`` is partitioned by, if any.
    """
    last = last_committed_run(spark, manifest_dir)
    run_id = 0 if last is None else last + 1
    files, new = new_rows(spark, landed, manifest_dir, landing)
    if files.isEmpty():
        return last
    parsed = distinct_parsed(new).persist()
    try:
        clean = new_clean_rows(spark, to_clean(parsed).drop("received_at"), table_dir, run_id)
        write_batch(clean.withColumn(BATCH, F.lit(run_id)), table_dir, [MONTH, BATCH])
        write_quarantine(spark, parsed, quarantine_dir, run_id)
        write_batch(files.withColumn(BATCH, F.lit(run_id)), manifest_dir, [BATCH])
    finally:
        parsed.unpersist()
    return run_id


def read_ingested(spark: SparkSession, table_dir: str, manifest_dir: str) -> DataFrame:
    """The clean table as of the last committed run."""
    last = last_committed_run(spark, manifest_dir)
    if last is None:
        raise ValueError("no run has been committed yet")
    return read_clean_table(spark, table_dir, through_batch=last)
