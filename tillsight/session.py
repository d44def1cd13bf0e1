"""Session helpers: building a session for command-line use and finding the
shared folder that jobs may write intermediate tables to."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


def build_session(app_name: str = "tillsight", master: str | None = None) -> SparkSession:
    """A session with settings suited to these jobs.

    Settings already present (from spark-defaults or the launcher) win; only
    the ones left unset are filled in.  Adaptive execution re-plans joins and
    coalesces small shuffle partitions at run time, and its skew handling
    splits the oversized partitions a dominant store produces.
    """
    # Jobs run unattended: no web UI (and so no extra listening port).
    builder = SparkSession.builder.appName(app_name).config("spark.ui.enabled", "false")
    if master:
        builder = builder.master(master)
    spark = builder.getOrCreate()
    defaults = {
        "spark.sql.session.timeZone": "UTC",
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
    }
    for key, value in defaults.items():
        if spark.conf.get(key, None) in (None, ""):
            spark.conf.set(key, value)
    return spark


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared folder for checkpoints and intermediate tables.

    It is read from ``spark.checkpoint.dir``; a job that writes intermediate
    data must not fall back to a machine-local folder, so an unset value is
    an error here.  Tests set it before calling.
    """
    current = spark.sparkContext.getCheckpointDir()
    path = spark.conf.get("spark.checkpoint.dir", None) or current
    if not path:
        raise RuntimeError("spark.checkpoint.dir is not set; set it to a folder every executor can reach")
    if not current:
        # Spark adds a folder of its own below the one it is given, so it is set once.
        spark.sparkContext.setCheckpointDir(path)
    return path.rstrip("/")


def new_work_dir(spark: SparkSession, purpose: str) -> str:
    """A fresh folder under the shared folder for one run of one job."""
    return f"{shared_dir(spark)}/tillsight/{purpose}/{uuid.uuid4().hex}"


def materialize(df, purpose: str):
    """Write a DataFrame as Parquet under the shared folder and read it back.

    Used where one result feeds several later steps (or must outlive the
    files it was computed from): the work behind it runs once, its lineage is
    cut, and a lost executor costs a re-read of the written files rather than
    a recomputation.  Parquet keeps it columnar and compressed, which is much
    cheaper than a serialized RDD checkpoint.
    """
    spark = df.sparkSession
    path = new_work_dir(spark, purpose)
    df.write.parquet(path)
    return spark.read.parquet(path)
