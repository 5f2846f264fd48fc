"""Republishing a log in the other key dialect, so that jobs which read that dialect can follow it."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from salestream.functions.decode import decode_messages, valid_transactions
from salestream.functions.encode import snake_document

PUBLISHED_COLUMNS = "seq long, msg_key string, value string"


def snake_messages(log: DataFrame) -> DataFrame:
    """(seq, msg_key, value): each valid camelCase message as a snake_case one, keyed by its transaction id."""
    valid = valid_transactions(decode_messages(log, "camel"))
    return valid.select("seq", F.col("transaction_id").alias("msg_key"), snake_document().alias("value"))


def start_publish_stream(
    messages: DataFrame, checkpoint: str, folder: str | None = None, servers: str | None = None, topic: str | None = None, trigger: dict | None = None
) -> StreamingQuery:
    """Publish (seq, msg_key, value) rows to a folder of Parquet files or to a Kafka topic.

    A folder receives each message exactly once, restarts included. Kafka can receive those of the
    batch that failed again; their key and value are the same.
    """
    if folder:
        writer = messages.writeStream.format("parquet").option("path", folder)
    else:
        records = messages.select(F.col("msg_key").alias("key"), "value")
        writer = records.writeStream.format("kafka").option("kafka.bootstrap.servers", servers).option("topic", topic)
    return writer.option("checkpointLocation", checkpoint).outputMode("append").trigger(**(trigger or {"availableNow": True})).start()


def read_published(spark: SparkSession, folder: str) -> DataFrame:
    """Published messages with the transaction columns that they decode to."""
    published = spark.read.schema(PUBLISHED_COLUMNS).parquet(folder)
    decoded = decode_messages(published, "snake")
    return decoded.drop("reject_reason")
