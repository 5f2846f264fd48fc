"""Reading the stored tables and message logs from a folder of Parquet tables.

A folder holds one Parquet table per name (``<folder>/<name>.parquet``):

* ``txn_log``: the camelCase message log (seq, msg_key, value, ingest_ts)
* ``txn_log_snake``: the snake_case message log, same columns
* ``ledger_snapshot``: stored transactions before the logs began
* ``category_day_totals``: stored net sales per day and category
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from salestream.session import prepare

LOG_TABLES = {"camel": "txn_log", "snake": "txn_log_snake"}


def table_path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    prepare(spark)
    return spark.read.parquet(table_path(base_dir, name))


def read_log(spark: SparkSession, base_dir: str, dialect: str = "camel") -> DataFrame:
    """A message log as (seq, msg_key, value, ingest_ts)."""
    return spread(read_table(spark, base_dir, LOG_TABLES[dialect]).select("seq", "msg_key", "value", "ingest_ts"))


def spread(df: DataFrame) -> DataFrame:
    """Spread a small input over all cores before CPU-heavy work.

    Large inputs already arrive in many file splits and are left alone; a
    table stored in a few row groups would otherwise be decoded by a few tasks.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < cores:
        return df.repartition(cores)
    return df
