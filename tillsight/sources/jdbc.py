"""Relational database tables over JDBC.

Writes run in parallel batches from the executors, one connection per
partition, so the number of partitions is capped to what the database
accepts.  A write is not atomic across partitions; a replace that fails
midway leaves a partial table, and callers treat the load as failed.
Reads are split into ranges of a numeric key so that many tasks fetch in
parallel instead of one task pulling the whole table.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Session setting naming the reporting database; when unset the jobs use an
# embedded in-memory Derby database inside the Spark driver's JVM.
JDBC_URL_SETTING = "spark.tillsight.jdbc.url"
CONNECTIONS_SETTING = "spark.tillsight.jdbc.connections"
DEFAULT_CONNECTIONS = 8
EMBEDDED_URL = "jdbc:derby:memory:tillsight;create=true"
DERBY_DRIVER = "org.apache.derby.jdbc.EmbeddedDriver"

# Longest text Derby stores in a VARCHAR column.
DERBY_VARCHAR_MAX = 32672


# Default port of each supported database type.
DEFAULT_PORTS = {"postgresql": 5432, "mysql": 3306}

# How an existing table is treated: replaced, appended to, or an error.
IF_EXISTS_MODES = {"replace": "overwrite", "append": "append", "fail": "errorifexists"}


def url_from_environment(env=None) -> str | None:
    """JDBC URL from ``DB_TYPE`` (postgresql or mysql, any case; postgresql
    when unset), ``DB_HOST``, ``DB_PORT`` (the type's default when unset) and
    ``DB_NAME``; None when ``DB_HOST`` is unset.  Credentials stay out of the
    URL and are passed as connection properties from ``DB_USER`` and
    ``DB_PASSWORD``."""
    env = os.environ if env is None else env
    host = env.get("DB_HOST")
    if not host:
        return None
    kind = (env.get("DB_TYPE") or "postgresql").lower()
    kind = "postgresql" if kind == "postgres" else kind
    if kind not in DEFAULT_PORTS:
        raise ValueError(f"unsupported DB_TYPE {kind!r}: use postgresql or mysql")
    port = env.get("DB_PORT") or DEFAULT_PORTS[kind]
    return f"jdbc:{kind}://{host}:{port}/{env.get('DB_NAME', '')}"


def database_url(spark: SparkSession) -> str:
    """The reporting database: the session setting, else the environment,
    else the embedded database."""
    return spark.conf.get(JDBC_URL_SETTING, None) or url_from_environment() or EMBEDDED_URL


def load_table(df: DataFrame, url: str, table: str, if_exists: str = "replace") -> None:
    """Load rows into a table; ``if_exists`` is ``replace``, ``append`` or ``fail``."""
    if if_exists not in IF_EXISTS_MODES:
        raise ValueError(f"if_exists must be one of {sorted(IF_EXISTS_MODES)}")
    write_table(df, url, table, mode=IF_EXISTS_MODES[if_exists])


def _options(url: str, table: str) -> dict:
    opts = {"url": url, "dbtable": table}
    if url.startswith("jdbc:derby:"):
        opts["driver"] = DERBY_DRIVER
    for key, env in (("user", "DB_USER"), ("password", "DB_PASSWORD")):
        if os.environ.get(env):
            opts[key] = os.environ[env]
    return opts


def _column_types(df: DataFrame, url: str) -> str | None:
    """Declare text columns as VARCHAR on Derby, whose default for text is
    CLOB (which cannot be compared or filtered)."""
    if not url.startswith("jdbc:derby:"):
        return None
    text = [f.name for f in df.schema.fields if isinstance(f.dataType, T.StringType)]
    return ", ".join(f"{c} VARCHAR({DERBY_VARCHAR_MAX})" for c in text) or None


def write_table(df: DataFrame, url: str, table: str, mode: str = "overwrite", connections: int | None = None) -> None:
    """Write rows to a database table; ``overwrite`` recreates it, ``append``
    adds rows (so running an append twice adds them twice).

    ``connections`` write at a time, by default as many as the session setting
    ``spark.tillsight.jdbc.connections`` says.  The rows are dealt out anew for them,
    so the work before the write keeps its own parallelism.
    """
    connections = connections or int(df.sparkSession.conf.get(CONNECTIONS_SETTING, str(DEFAULT_CONNECTIONS)))
    writer = df.repartition(connections).write.format("jdbc").options(**_options(url, table))
    writer = writer.option("batchsize", 10000).option("isolationLevel", "READ_COMMITTED")
    types = _column_types(df, url)
    if types and mode == "overwrite":
        writer = writer.option("createTableColumnTypes", types)
    writer.mode(mode).save()


def bounds_query(url: str, table: str, column: str) -> str:
    """A subquery for the smallest and largest value of a column."""
    quote = "`" if url.startswith("jdbc:mysql:") else '"'
    name = f"{quote}{column}{quote}"
    return f"(SELECT MIN({name}) AS lo, MAX({name}) AS hi FROM {table}) b"


def read_table(
    spark: SparkSession, url: str, table: str, partition_column: str | None = None, num_partitions: int = 8
) -> DataFrame:
    """Read a whole table, split into key ranges when a numeric key is given."""
    reader = spark.read.format("jdbc").options(**_options(url, table))
    if partition_column:
        bounds = (
            spark.read.format("jdbc")
            .options(**_options(url, bounds_query(url, table, partition_column)))
            .load()
            .first()
        )
        if bounds is not None and bounds[0] is not None:
            reader = (
                reader.option("partitionColumn", partition_column)
                .option("lowerBound", int(bounds[0]))
                .option("upperBound", int(bounds[1]) + 1)
                .option("numPartitions", num_partitions)
            )
    df = reader.load()
    # Database identifiers may come back upper-cased; restore the writer's names.
    return df.select([F.col(f"`{c}`").alias(c.lower()) for c in df.columns])


def replace_and_read_back(df: DataFrame, url: str, table: str, key: str = "invoice_id") -> DataFrame:
    """Replace a table with the rows and read the whole table back."""
    write_table(df, url, table, mode="overwrite")
    back = read_table(df.sparkSession, url, table, partition_column=key)
    return back.select([F.col(f.name).cast(f.dataType) for f in df.schema.fields])
