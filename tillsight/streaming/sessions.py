"""Visits of users, put together from their events as these arrive.

A visit ends when its user has been silent for ``gap``.  Spark keeps the open visits as
keyed state.  It writes a visit out and forgets it once no event can belong to it any
more, that is when the newest event is ``delay`` past its end.  The state lies beside the
written visits, so the next run goes on where the last one stopped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

EVENT_COLUMNS = ["event_id", "user_id", "ts", "event_type", "value"]
SESSIONS_SCHEMA = "user_id bigint, started timestamp, ended timestamp, n_events bigint, n_purchases bigint, purchase_value double"

#: Joins a user's events within each task before they are shuffled, which a very busy user needs.
_MERGE_EARLY = "spark.sql.streaming.sessionWindow.merge.sessions.in.local.partition"


def sessions(events: DataFrame, gap: str = "30 minutes", delay: str = "1 day") -> DataFrame:
    """One row per finished visit of a stream of events.

    Events without user or time belong to no visit.  An event that arrives several times
    counts once.  Events over ``delay`` older than the newest seen before come too late.
    """
    known = events.select(*EVENT_COLUMNS).withColumn("ts", F.col("ts").cast("timestamp")).where("user_id is not null and ts is not null")
    once = known.withWatermark("ts", delay).dropDuplicates(EVENT_COLUMNS)
    bought = F.col("event_type") == "purchase"
    visits = once.groupBy("user_id", F.session_window("ts", gap)).agg(
        F.min("ts").alias("started"), F.max("ts").alias("ended"), F.count(F.lit(1)).alias("n_events"), F.count_if(bought).alias("n_purchases"), F.sum(F.when(bought, F.col("value"))).alias("purchase_value")
    )
    return visits.drop("session_window")


def start_sessions_stream(events: DataFrame, out_dir: str, gap: str = "30 minutes", delay: str = "1 day") -> StreamingQuery:
    """Add the visits that have ended to those in ``out_dir``, and stop when all events are read."""
    conf = events.sparkSession.conf
    before = conf.get(_MERGE_EARLY)
    conf.set(_MERGE_EARLY, "true")
    try:
        return (
            sessions(events, gap, delay).writeStream.format("parquet").outputMode("append")
            .option("path", f"{out_dir}/sessions").option("checkpointLocation", f"{out_dir}/state").trigger(availableNow=True).start()
        )
    finally:
        conf.set(_MERGE_EARLY, before)


def read_sessions(spark: SparkSession, out_dir: str) -> DataFrame:
    """All visits written so far."""
    return spark.read.schema(SESSIONS_SCHEMA).parquet(f"{out_dir}/sessions")


# Check SQL (DuckDB dialect), used by the tests.

EVENT_SESSIONS_SQL = """
    WITH e AS (SELECT DISTINCT event_id, user_id, ts, event_type, value FROM events WHERE user_id IS NOT NULL AND ts IS NOT NULL),
    b AS (SELECT *, coalesce(ts - lag(ts) OVER (PARTITION BY user_id ORDER BY ts) > INTERVAL 30 MINUTE, true) AS begins FROM e),
    s AS (SELECT *, count(*) FILTER (begins) OVER (PARTITION BY user_id ORDER BY ts) AS visit FROM b)
    SELECT user_id, min(ts) AS started, max(ts) AS ended, count(*) AS n_events,
           count(*) FILTER (event_type = 'purchase') AS n_purchases, sum(value) FILTER (event_type = 'purchase') AS purchase_value
    FROM s GROUP BY user_id, visit
    HAVING max(ts) + INTERVAL 30 MINUTE <= date_trunc('milliseconds', (SELECT max(ts) FROM e) - INTERVAL 1 DAY)
"""
