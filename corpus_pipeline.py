"""From raw documents to training shards, in five stages.

Each stage takes all documents that the one before it kept and is written as Parquet, so that
a failure costs no more than the stage it happens in.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salestream.llm import decontamination, mixing, rules, sharding, similar
from salestream.llm.tables import materialize
from salestream.llm.text import split_words
from salestream.sources.tables import read_table


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the rule ensemble, trained on the labels, finds more likely bad than good."""
    model = rules.train_quality_rules(docs, read_table(spark, sf_dir, "labels"))
    scored = rules.score_quality(docs.select(F.struct("*").alias("_row"), "text"), model)
    # The filter would take a copy of the whole score with it if it could pass the generator.
    judged = scored.select(F.inline(F.array(F.struct("_row", "predicted"))))
    return judged.where("predicted = 1").select("_row.*")


def keep_distinct(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near copies, the one with the smallest id.

    Five-word shingles, a similarity of 0.8. Documents without words are no copies of each other.
    Of rows that share an id one stays; only their texts are shuffled for that.
    """
    groups = similar.join_similar(docs, gram=5, percent=80, with_links=False)
    copies = groups.where("component_id <> doc_id").select("doc_id")
    repeated = groups.groupBy("doc_id").count().where("count > 1").select("doc_id")
    kept = docs.join(copies, "doc_id", "left_anti").select(docs.columns)
    single = kept.join(repeated, "doc_id", "left_anti").select(docs.columns)
    return single.unionByName(kept.join(repeated, "doc_id", "left_semi").select(docs.columns).dropDuplicates(["doc_id"]))


def keep_unseen(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that share ten words in a row, or a whole shorter item, with the benchmark."""
    found = decontamination.find_contamination(docs, read_table(spark, sf_dir, "benchmark"), ["doc_id"])
    return docs.join(found.select("doc_id"), "doc_id", "left_anti").select(docs.columns)


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Take each source as often as its target weight asks; a row stands for each time."""
    size, quality = F.size(split_words(F.col("_row.text"))), mixing.quality_weight(F.col("_row.text"))
    rows = docs.select(F.struct("*").alias("_row"), "doc_id", "source")
    return mixing.repeat_rows(mixing.mix_sources(rows, [1, 2, 3], size, quality, ["doc_id"])).select("_row.*")


def shard(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Give every row its shard and slot in a reproducible shuffle over 16 shards."""
    return sharding.shard_rows(docs, ["doc_id"], shards=16)


STAGES = [
    ("quality classifier", keep_good),
    ("near duplicates", keep_distinct),
    ("benchmark decontamination", keep_unseen),
    ("source mix", mix),
    ("shards", shard),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` of a folder."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name.replace(" ", "_"))
    return docs
