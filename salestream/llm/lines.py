"""Removal of lines that many documents repeat, such as menus, notices and licence headers.

What is known about lines lives in sorted runs: tables of (key, docs, newest), bucketed and sorted
by the key, so that a join with one reads it as it lies. Documents come in batches. A batch's lines
are joined with the runs, those that the runs have already settled are left out, and the rest
becomes a run of its own. When a level holds ``FAN`` runs they are merged into one of the next
level, so a line is rewritten once a level and few runs are ever open.
"""

from __future__ import annotations

import hashlib
import uuid

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salestream.llm.tables import materialize
from salestream.session import new_work_dir

SPACES = " \t\n\x0b\x0c\r"
#: Runs of one level that are merged into one of the next.
FAN = 4
#: Keys that are looked up without moving their lines to one task: those with the most documents.
HOT_KEYS = 100_000


def line_key(line: str, shortest: int) -> bytes | None:
    """A 128-bit hash of a line without outer spaces and with A to Z lower-cased; None for short lines."""
    line = line.strip(SPACES)
    return hashlib.blake2b(line.encode().lower(), digest_size=16).digest() if len(line) >= shortest else None


class LineRuns:
    """What is known about the lines of all batches so far, as sorted runs on a few levels."""

    def __init__(self, spark: SparkSession, least: int):
        self.spark, self.least = spark, least
        self.folder = new_work_dir(spark, "line_runs")
        self.buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
        self.runs: list[tuple[int, str]] = []

    def write(self, lines: DataFrame, level: int) -> None:
        name = f"line_run_{uuid.uuid4().hex}"
        placed = lines.select("key", "docs", "newest").repartition(self.buckets, "key")
        placed.write.bucketBy(self.buckets, "key").sortBy("key").option("path", f"{self.folder}/{name}").saveAsTable(name)
        self.runs.append((level, name))

    def merged(self, runs: list[tuple[int, str]]) -> DataFrame:
        """All runs as one, with the documents of each key added up."""
        # Read as plain files: Spark takes a union of bucketed tables for bucketed, but may then not read it so.
        schema = self.spark.table(runs[0][1]).schema
        lines = self.spark.read.schema(schema).parquet(*(f"{self.folder}/{name}" for _, name in runs))
        return lines.groupBy("key").agg(F.sum("docs").alias("docs"), F.max("newest").alias("newest"))

    def add(self, lines: DataFrame) -> None:
        """Add a batch of (key, doc_id), whose documents no other batch has.

        A key is settled for the batch if a run knows enough documents with it and a newer one
        than all of the batch.
        """
        lines = lines.groupBy("key").agg(F.count_distinct("doc_id").alias("docs"), F.max("doc_id").alias("newest"))
        for _, name in self.runs:
            known = self.spark.table(name).where(F.col("docs") >= self.least).select("key", F.col("newest").alias("known"))
            lines = lines.join(known, (lines["key"] == known["key"]) & (F.col("known") >= F.col("newest")), "left_anti")
        self.write(lines, 0)
        level = 0
        while len(full := [run for run in self.runs if run[0] == level]) >= FAN:
            self.write(self.merged(full), level + 1)
            self.drop(full)
            level += 1

    def drop(self, runs: list[tuple[int, str]]) -> None:
        """Forget runs. Their files stay in the shared folder, like those of all intermediate tables."""
        for run in runs:
            self.spark.sql(f"DROP TABLE {run[1]}")
            self.runs.remove(run)

    def close(self) -> DataFrame:
        """The keys with enough documents, as a table that outlives the runs."""
        found = materialize(self.merged(self.runs).where(F.col("docs") >= self.least), "repeated_lines")
        self.drop(list(self.runs))
        return found


def lost_lines(entries: DataFrame, repeated: DataFrame) -> DataFrame:
    """Each document's keys that a newer document keeps: (doc_id, keys).

    The keys with the most documents, at most ``HOT_KEYS``, are broadcast. Any other key has so few
    entries that one task can take them.
    """
    hot = F.col("docs") > entries.count() // HOT_KEYS
    keys = repeated.select("key", "newest", "docs")
    found = entries.join(F.broadcast(keys.where(hot)), "key").unionByName(entries.join(keys.where(~hot), "key"))
    return found.where("doc_id < newest").groupBy("doc_id").agg(F.collect_set("key").alias("keys"))


def drop_repeated_lines(documents: DataFrame, least: int = 3, shortest: int = 20, batches: int = 8) -> DataFrame:
    """All documents without the lines that ``least`` documents or more share; the largest doc_id keeps its own.

    Lines are compared without spaces at their ends and with A to Z lower-cased, and must then have
    ``shortest`` characters. Adds n_lines (lines before) and n_dropped and replaces ``text``; columns
    with the added names are replaced, all others stay. A null text becomes an empty one, which has
    one empty line. Rows that share a doc_id count as one document and are treated alike. Rows
    without a doc_id stay whole and aren't counted.
    """

    def keys(parts):
        for part in parts:
            ids, found = [], []
            for row, text in enumerate(part.column(1)):
                own = {line_key(line, shortest) for line in (text.as_py() or "").split("\n")} - {None}
                ids += [row] * len(own)
                found += own
            yield pa.RecordBatch.from_arrays([part.column(0).take(pa.array(ids, pa.int64())), pa.array(found, pa.binary())], ["doc_id", "key"])

    schema = documents.select("doc_id", F.lit(b"").alias("key")).schema
    entries = documents.where("doc_id is not null").select("doc_id", "text").mapInArrow(keys, schema)
    path = f"{new_work_dir(documents.sparkSession, 'lines')}/lines"
    entries.withColumn("batch", F.pmod(F.xxhash64("doc_id"), F.lit(batches)).cast("int")).write.partitionBy("batch").parquet(path)
    entries = documents.sparkSession.read.schema(f"{schema.simpleString()[7:-1].replace(':', ' ')}, batch int").parquet(path)
    runs = LineRuns(documents.sparkSession, least)
    for batch in range(batches):
        runs.add(entries.where(F.col("batch") == batch))
    lost = lost_lines(entries.select("doc_id", "key"), runs.close())

    @F.pandas_udf("text string, n_lines long, n_dropped long")
    def clean(texts: pd.Series, lost: pd.Series) -> pd.DataFrame:
        rows = []
        for text, keys in zip(texts, lost):
            lines = (text or "").split("\n")
            gone = set() if keys is None else set(keys)
            kept = [line for line in lines if line_key(line, shortest) not in gone] if gone else lines
            rows.append(("\n".join(kept), len(lines), len(lines) - len(kept)))
        return pd.DataFrame(rows, columns=["text", "n_lines", "n_dropped"])

    added = ("n_lines", "n_dropped")
    others = [c for c in documents.columns if c not in added]
    packed = documents.select(F.col("doc_id").alias("_id"), F.struct(*others).alias("_row"))
    joined = packed.join(lost.withColumnRenamed("doc_id", "_lost"), F.col("_id") == F.col("_lost"), "left")
    cleaned = joined.select("_row", clean("_row.text", "keys").alias("_clean"))
    return cleaned.select(*(F.col("_clean.text") if c == "text" else F.col("_row")[c].alias(c) for c in others), *(f"_clean.{c}" for c in added))
