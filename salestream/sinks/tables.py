"""Result tables stored as Parquet (or text) folders with atomic, versioned commits.

A table lives in ``<root>/<name>/``. Each write goes to a new attempt folder
``v=<version>/a=<attempt>`` and never replaces or deletes anything; an attempt
counts once Spark has written its ``_SUCCESS`` marker. Readers take, for a
version, any committed attempt (attempts of one version hold the same rows,
because every job computes a version from earlier versions only), and for a
table, its highest committed version. A job that fails half way therefore
leaves the previous content visible, and a retried write adds an identical
attempt instead of double counting.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from salestream.schema import TRANSACTION_SCHEMA


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath, jvm


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, hpath, _ = _fs(spark, path)
    return fs.exists(hpath)


def version_path(root: str, name: str, version: int) -> str:
    return f"{root}/{name}/v={version:010d}"


def _committed_attempts(spark: SparkSession, folder: str) -> list[str]:
    fs, hpath, jvm = _fs(spark, folder)
    if not fs.exists(hpath):
        return []
    found = []
    for status in fs.listStatus(hpath):
        if status.isDirectory() and status.getPath().getName().startswith("a="):
            if fs.exists(jvm.org.apache.hadoop.fs.Path(status.getPath(), "_SUCCESS")):
                found.append(status.getPath().toString())
    return sorted(found)


def committed_versions(spark: SparkSession, root: str, name: str) -> list[int]:
    """Version numbers of a table with at least one committed attempt, ascending."""
    fs, hpath, _ = _fs(spark, f"{root}/{name}")
    if not fs.exists(hpath):
        return []
    found = []
    for status in fs.listStatus(hpath):
        leaf = status.getPath().getName()
        if status.isDirectory() and leaf.startswith("v=") and _committed_attempts(spark, status.getPath().toString()):
            found.append(int(leaf[2:]))
    return sorted(found)


def committed_path(spark: SparkSession, root: str, name: str, version: int) -> str:
    """The folder of a committed attempt of one version."""
    attempts = _committed_attempts(spark, version_path(root, name, version))
    if not attempts:
        raise FileNotFoundError(f"version {version} of {name} under {root} is not committed")
    return attempts[-1]


def write_version(df: DataFrame, root: str, name: str, version: int, fmt: str = "parquet", partition_by: list[str] | None = None) -> str:
    """Write one version of a table as a new attempt; nothing existing is touched."""
    path = f"{version_path(root, name, version)}/a={uuid.uuid4().hex}"
    writer = df.write.mode("errorifexists").format(fmt)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.save(path)
    return path


def write_next(df: DataFrame, root: str, name: str, fmt: str = "parquet") -> int:
    """Write the table as a new version after the highest committed one."""
    versions = committed_versions(df.sparkSession, root, name)
    version = (versions[-1] + 1) if versions else 1
    write_version(df, root, name, version, fmt)
    return version


def read_current(spark: SparkSession, root: str, name: str, schema: T.StructType | None = None) -> DataFrame:
    """The highest committed version of a table, or an empty table of ``schema``."""
    versions = committed_versions(spark, root, name)
    if versions:
        reader = spark.read.schema(schema) if schema is not None else spark.read
        return reader.parquet(committed_path(spark, root, name, versions[-1]))
    if schema is None:
        raise FileNotFoundError(f"no committed version of {name} under {root}")
    return spark.createDataFrame([], schema)


def read_upto(spark: SparkSession, root: str, name: str, version: int, schema: T.StructType) -> DataFrame:
    """The highest committed version not above ``version``, or an empty table of ``schema``."""
    usable = [v for v in committed_versions(spark, root, name) if v <= version]
    if not usable:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(committed_path(spark, root, name, usable[-1]))


def committed_paths(spark: SparkSession, root: str, name: str, low: int, high: int) -> list[tuple[int, str]]:
    """(version, folder) of every committed version in (low, high]."""
    return [(v, committed_path(spark, root, name, v)) for v in committed_versions(spark, root, name) if low < v <= high]


# Schemas of the result tables of the ledger job.
LEDGER_TABLES: dict[str, T.StructType] = {
    "transactions": TRANSACTION_SCHEMA,
    "sales_per_category": T.StructType(
        [T.StructField("transaction_date", T.DateType()), T.StructField("category", T.StringType()), T.StructField("total_sales", T.DoubleType())]
    ),
    "sales_per_day": T.StructType([T.StructField("transaction_date", T.DateType()), T.StructField("total_sales", T.DoubleType())]),
    "sales_per_month": T.StructType(
        [T.StructField("year", T.IntegerType()), T.StructField("month", T.IntegerType()), T.StructField("total_sales", T.DoubleType())]
    ),
}

def ensure_tables(spark: SparkSession, root: str, tables: dict[str, T.StructType]) -> None:
    """Create each table as an empty first version if it has none; keep existing data."""
    for name, schema in tables.items():
        if not committed_versions(spark, root, name):
            write_version(spark.createDataFrame([], schema), root, name, 0)
