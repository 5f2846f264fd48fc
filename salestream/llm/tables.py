"""Helpers that cut long plans and bound samples."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salestream.session import new_work_dir


def materialize(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` as Parquet under the cluster's shared folder and read it back.

    What follows starts from the files: nothing is computed twice, and a lost executor
    costs no more than its own tasks. The files stay until the shared folder is emptied.
    """
    path = f"{new_work_dir(df.sparkSession, name)}/{name}.parquet"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def small(df: DataFrame, rows: int, most: int) -> DataFrame:
    """Mark a table of ``rows`` rows for broadcasting if it has at most ``most`` of them.

    Above that bound the join is left to Spark, which then shuffles both sides.
    """
    return F.broadcast(df) if rows <= most else df


def pick(df: DataFrame, key: Column, most: int) -> DataFrame:
    """At most ``most`` rows, those with the smallest hash of ``key``; the same on every run."""
    return df.orderBy(F.xxhash64(key), key).limit(most)
