"""Shared inputs of the query plans: decoded logs, valid transactions and seq spans."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salestream.functions.decode import REASON_COLUMN, decode_messages, valid_transactions
from salestream.operators.versions import seq_span_width
from salestream.schema import TRANSACTION_COLUMNS
from salestream.sources.tables import read_log


def decoded_log(spark: SparkSession, base_dir: str, dialect: str = "camel") -> DataFrame:
    """The log with decoded columns and ``reject_reason``."""
    return decode_messages(read_log(spark, base_dir, dialect), dialect)


def valid_log(spark: SparkSession, base_dir: str, dialect: str = "camel") -> DataFrame:
    """Valid messages of a log as typed transaction rows with ``seq``.

    Only ``seq`` and ``value`` are read from the log.
    """
    return valid_transactions(decode_messages(read_log(spark, base_dir, dialect).select("seq", "value"), dialect))


def valid_with_ingest(spark: SparkSession, base_dir: str, dialect: str = "camel", received_by: str | None = None) -> DataFrame:
    """Valid messages with their broker timestamp ``ingest_ts``.

    With ``received_by`` (a UTC time), only messages the broker appended up to
    then are read; the condition reaches the Parquet scan before any decoding.
    """
    log = read_log(spark, base_dir, dialect).select("seq", "value", "ingest_ts")
    if received_by is not None:
        log = log.filter(F.col("ingest_ts") <= F.lit(f"{received_by}Z").cast("timestamp"))
    decoded = decode_messages(log, dialect)
    return decoded.filter(F.col(REASON_COLUMN).isNull()).select("seq", *TRANSACTION_COLUMNS, "ingest_ts")


def log_span_width(spark: SparkSession, base_dir: str, dialect: str = "camel") -> int:
    """Seq-range width for per-id lookups, from the raw log's seq column alone (no decoding)."""
    return seq_span_width(read_log(spark, base_dir, dialect).select("seq"))
