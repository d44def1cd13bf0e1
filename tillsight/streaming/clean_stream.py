"""Continuous cleaning of the till feed with Structured Streaming.

Each micro-batch is cleaned with the batch rules, rows already in the clean
table (copies that arrived earlier, however long ago) are removed by an
anti-join on the sale months the batch touches, and the rest is written as
that batch's partition.  Quarantined rows go to their own table the same
way.  The streaming checkpoint records which files were consumed, so a
restart resumes after the last committed batch; a replayed batch rewrites
its own partition, so nothing is written twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tillsight.session import materialize
from tillsight.streaming.feed import (
    BATCH,
    MONTH,
    distinct_parsed,
    new_clean_rows,
    to_clean,
    write_batch,
    write_quarantine,
)


def clean_batch(batch: DataFrame, batch_id: int, table_dir: str, quarantine_dir: str) -> None:
    spark = batch.sparkSession
    parsed = materialize(distinct_parsed(batch), "stream_batch")
    clean = new_clean_rows(spark, to_clean(parsed).drop("received_at"), table_dir, batch_id)
    write_batch(clean.withColumn(BATCH, F.lit(batch_id)), table_dir, [MONTH, BATCH])
    write_quarantine(spark, parsed, quarantine_dir, batch_id)


def start_clean_stream(
    feed: DataFrame, table_dir: str, quarantine_dir: str, checkpoint_dir: str, available_now: bool = True
) -> StreamingQuery:
    """Start cleaning a streaming feed into the clean and quarantine tables.

    With ``available_now`` the query processes every file landed so far, in
    as many micro-batches as the source's file limit gives, and then stops.
    """
    writer = (
        feed.writeStream.foreachBatch(lambda df, bid: clean_batch(df, bid, table_dir, quarantine_dir))
        .option("checkpointLocation", checkpoint_dir)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()
