"""Keyed upserts into a relational table, in batches, with bounded retries.

Rows are first assigned to batches of at most ``batch_rows`` rows: hash
buckets of the key, each cut by row number, so the assignment is exact and
the same on every run. Spark's JDBC writer stages the rows in parallel
(``batchsize`` rows per round trip). Then each batch is applied with one
set-based ``MERGE`` from the staging table, in its own transaction, retried up
to ``retries`` times. Rows carry absolute values (latest versions, absolute
totals), never increments, so applying a batch twice leaves the same table.

Only statements travel through the Spark driver, never rows.
"""

from __future__ import annotations

import time
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

BATCH_COLUMN = "_batch"


def assign_batches(df: DataFrame, keys: list[str], batch_rows: int = 1000) -> tuple[DataFrame, int]:
    """``df`` with ``_batch`` in [0, slots): no batch holds more than ``batch_rows`` rows.

    Rows are hashed by key into buckets of about half a batch, then each
    bucket is cut by row number; two small aggregations size the buckets.
    """
    total = df.count()
    buckets = max(1, -(-total // max(1, batch_rows // 2)))
    bucket = F.pmod(F.xxhash64(*[F.col(k) for k in keys]), F.lit(buckets))
    numbered = df.withColumn("_bucket", bucket).withColumn(
        "_row", F.row_number().over(Window.partitionBy("_bucket").orderBy(*[F.col(k) for k in keys]))
    )
    widest = numbered.agg(F.max("_row")).first()[0] or 0
    slices = max(1, -(-widest // batch_rows))
    batch = F.col("_bucket") * F.lit(slices) + F.floor((F.col("_row") - 1) / F.lit(batch_rows))
    return numbered.withColumn(BATCH_COLUMN, batch.cast("bigint")).drop("_bucket", "_row"), buckets * slices


def merge_statement(target: str, staging: str, keys: list[str], columns: list[str]) -> str:
    """A MERGE that upserts one staged batch (``?`` is the batch number)."""
    on = " AND ".join(f"t.{k} = s.{k}" for k in keys)
    others = [c for c in columns if c not in keys]
    update = ", ".join(f"{c} = s.{c}" for c in others)
    insert_cols = ", ".join(columns)
    insert_vals = ", ".join(f"s.{c}" for c in columns)
    source = f"(SELECT {insert_cols} FROM {staging} WHERE {BATCH_COLUMN} = ?) s"
    return (
        f"MERGE INTO {target} t USING {source} ON ({on}) "
        f"WHEN MATCHED THEN UPDATE SET {update} "
        f"WHEN NOT MATCHED THEN INSERT ({insert_cols}) VALUES ({insert_vals})"
    )


class JdbcConnection:
    """A driver-side JDBC connection through the JVM, used only to run statements."""

    def __init__(self, spark, url: str, properties: dict[str, str]):
        jvm = spark.sparkContext._jvm
        props = jvm.java.util.Properties()
        for key, value in properties.items():
            props.setProperty(key, value)
        self._conn = jvm.java.sql.DriverManager.getConnection(url, props)
        self._conn.setAutoCommit(False)

    def execute(self, sql: str, params: tuple = ()) -> None:
        statement = self._conn.prepareStatement(sql)
        try:
            for i, value in enumerate(params, start=1):
                statement.setLong(i, int(value))
            statement.executeUpdate()
        finally:
            statement.close()

    def commit(self) -> None:
        self._conn.commit()

    def rollback(self) -> None:
        self._conn.rollback()

    def close(self) -> None:
        self._conn.close()


def apply_batches(connect: Callable[[], object], statement: str, batches: range, retries: int = 5, backoff: float = 0.2) -> int:
    """Run ``statement`` once per batch number, each in its own transaction.

    A failed batch is rolled back and retried up to ``retries`` more times;
    then the error is raised. Returns the number of attempts made.
    """
    attempts = 0
    conn = connect()
    try:
        for batch in batches:
            for attempt in range(retries + 1):
                attempts += 1
                try:
                    conn.execute(statement, (batch,))
                    conn.commit()
                    break
                except Exception:
                    conn.rollback()
                    if attempt == retries:
                        raise
                    time.sleep(backoff * (attempt + 1))
    finally:
        conn.close()
    return attempts


def upsert_jdbc(
    df: DataFrame,
    url: str,
    table: str,
    keys: list[str],
    properties: dict[str, str] | None = None,
    batch_rows: int = 1000,
    retries: int = 5,
    staging_table: str | None = None,
) -> None:
    """Upsert ``df`` into ``table`` by ``keys`` through a staging table."""
    props = dict(properties or {})
    staging = staging_table or f"{table}_staging_{uuid.uuid4().hex[:12]}"
    staged, slots = assign_batches(df, keys, batch_rows)
    (
        staged.write.mode("errorifexists")
        .option("batchsize", str(batch_rows))
        .option("isolationLevel", "READ_COMMITTED")
        .jdbc(url, staging, properties=props)
    )
    statement = merge_statement(table, staging, keys, df.columns)
    def connect():
        return JdbcConnection(df.sparkSession, url, props)

    apply_batches(connect, statement, range(slots), retries)
    conn = connect()
    try:
        conn.execute(f"DROP TABLE {staging}")
        conn.commit()
    finally:
        conn.close()


def create_table_statement(table: str, schema, keys: list[str]) -> str:
    """``CREATE TABLE`` for a keyed result table, for targets that lack it."""
    kinds = {"string": "VARCHAR(255)", "double": "DOUBLE PRECISION", "int": "INTEGER", "bigint": "BIGINT",
             "date": "DATE", "timestamp_ntz": "TIMESTAMP", "timestamp": "TIMESTAMP"}
    cols = ", ".join(f"{f.name} {kinds[f.dataType.simpleString()]}" for f in schema.fields)
    return f"CREATE TABLE {table} ({cols}, PRIMARY KEY ({', '.join(keys)}))"
