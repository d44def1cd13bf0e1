"""Running revenue per store and sale day from the streaming feed.

Each clean row counts once, with the earliest arrival among its copies;
a row is late when it arrived more than ``late_after_hours`` after its sale
moment (sale date plus till time, read as UTC).  Late rows still count.

Every micro-batch finds the clean rows it brings for the first time, or an
earlier copy of a row already counted (which can change that row's late
flag), records them in a ``seen`` table and writes the change to the daily
figures as a delta partition.  The running table is the sum of the deltas,
which is exact whatever order the files arrive in.  Both writes are
partitioned by batch id, so a replayed batch replaces its own output.

There is no watermark: a watermark would finalise a day and then drop rows
arriving after it, while late rows must still count.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tillsight.functions.parsing import delay_micros
from tillsight.session import materialize
from tillsight.streaming.feed import (
    BATCH,
    MONTH,
    SEEN_TABLE_SCHEMA,
    SHORT_KEY,
    copies_written,
    distinct_parsed,
    earlier_rows,
    month_of,
    to_clean,
    with_row_hash,
    write_batch,
)


def _late(received_at: str, hours: int):
    return delay_micros(received_at) > hours * 3_600_000_000


def revenue_batch(batch: DataFrame, batch_id: int, state_dir: str, late_after_hours: int = 48) -> None:
    spark = batch.sparkSession
    seen_dir, delta_dir = f"{state_dir}/seen", f"{state_dir}/deltas"
    clean = materialize(to_clean(distinct_parsed(batch)).withColumn(MONTH, month_of("date")), "stream_batch")
    months = [r[0] for r in clean.select(MONTH).distinct().collect()]
    earlier = earlier_rows(spark, seen_dir, batch_id, months, SEEN_TABLE_SCHEMA)
    if earlier is None:
        changes = clean.select("*", F.lit(None).cast("timestamp").alias("_prev"))
    else:
        prev = copies_written(clean, earlier, F.min("received_at").alias("_prev"))
        changes = with_row_hash(clean).join(prev, SHORT_KEY, "left").drop("_row_hash").where(
            F.col("_prev").isNull() | (F.col("received_at") < F.col("_prev"))
        )
    # Read twice: the copies it rests on are stored, and leave out this batch's own output.
    write_batch(changes.drop("_prev").withColumn(BATCH, F.lit(batch_id)), seen_dir, [MONTH, BATCH])
    is_new = F.col("_prev").isNull()
    late_now = _late("received_at", late_after_hours).cast("int")
    late_before = F.when(is_new, F.lit(0)).otherwise(_late("_prev", late_after_hours).cast("int"))
    delta = changes.groupBy("branch", "date").agg(
        F.sum(F.when(is_new, F.col("total")).otherwise(F.lit(0.0))).alias("revenue"),
        F.count_if(is_new).alias("n_lines"),
        F.sum(late_now - late_before).cast("bigint").alias("n_late"),
    )
    write_batch(delta.withColumn(BATCH, F.lit(batch_id)), delta_dir, [BATCH])


def start_daily_revenue_stream(
    feed: DataFrame, state_dir: str, checkpoint_dir: str, late_after_hours: int = 48, available_now: bool = True
) -> StreamingQuery:
    writer = (
        feed.writeStream.foreachBatch(lambda df, bid: revenue_batch(df, bid, state_dir, late_after_hours))
        .option("checkpointLocation", checkpoint_dir)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def read_daily_revenue(spark: SparkSession, state_dir: str) -> DataFrame:
    """The running table: per store and day, revenue, lines and late lines."""
    schema = "branch string, date date, revenue double, n_lines bigint, n_late bigint, batch_id int"
    deltas = spark.read.schema(schema).option("basePath", f"{state_dir}/deltas").parquet(f"{state_dir}/deltas")
    return deltas.groupBy("branch", "date").agg(
        F.sum("revenue").alias("revenue"),
        F.sum("n_lines").cast("bigint").alias("n_lines"),
        F.sum("n_late").cast("bigint").alias("n_late"),
    )
