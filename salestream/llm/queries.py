"""Each operator applied to whole tables of a folder, with production settings.

Every function takes ``(spark, folder)``. The folder holds ``documents`` (doc_id, text, lang,
source), ``labels`` (doc_id, quality, toxic), ``benchmark`` (item_id, text) and ``pages``
(page_id, url, html) as Parquet.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from salestream.llm import decontamination, likelihood, lines, mixing, outliers, rules, secrets, sharding, similar, toxicity, warc
from salestream.llm.tables import materialize
from salestream.llm.text import filled, split_words
from salestream.session import new_work_dir
from salestream.sources.tables import read_table


def fold(folds: int) -> Column:
    """A document's fold, from its id alone."""
    return F.crc32(F.col("doc_id").cast("string")) % folds


def outlier_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Which documents pass the plain quality rules and lie near others of their language and source."""
    judged = outliers.judge_quality(read_table(spark, folder, "documents"), ["doc_id"], ["lang", "source"])
    return judged.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "distance", "outlier"
    )


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Probability that a document is good, by rules learned on two of three folds."""
    documents = read_table(spark, folder, "documents")
    model = rules.train_quality_rules(documents, read_table(spark, folder, "labels").where(fold(3) != 1))
    scored = rules.score_quality(documents.select("doc_id", "text"), model)
    return scored.select("doc_id", (fold(3) == 1).alias("held_out"), "score", "predicted")


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document a mix with source weights 1, 2, 3 takes."""
    text = F.col("text")
    sizes = read_table(spark, folder, "documents").select(
        "doc_id", "source", F.size(split_words(text)).alias("words"), mixing.quality_weight(text).alias("quality")
    )
    mixed = mixing.mix_sources(materialize(sizes, "words"), [1, 2, 3], F.col("words"), F.col("quality"), ["doc_id", "words"])
    return mixed.select("doc_id", "size", "source_size", "target", (F.col("times") * F.col("size")).alias("taken"), "source", "times")


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Shard and slot of each document in a reproducible shuffle over 16 shards."""
    text = filled(F.col("text"))
    slim = read_table(spark, folder, "documents").select(
        "doc_id", (F.octet_length(text) + 1).cast("long").alias("size"), F.crc32(text.cast("binary")).alias("text_crc32")
    )
    placed = sharding.shard_rows(materialize(slim, "sizes"), ["doc_id", "text_crc32", "size"], shards=16)
    return placed.select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard")
    )


def benchmark_overlap(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document lie in spans that it shares with benchmark items."""
    documents = read_table(spark, folder, "documents").select("doc_id", "text")
    found = decontamination.find_contamination(documents, read_table(spark, folder, "benchmark"), ["doc_id"])
    found = materialize(found, "contaminated")
    words = F.size(split_words(F.col("text"), decontamination.BREAKS)).cast("long")
    n_hit, items = F.coalesce("n_hit", F.lit(0).cast("long")), F.coalesce("items", F.array().cast("array<string>"))
    return documents.select("doc_id", words.alias("n_words")).join(found, "doc_id", "left").select(
        "doc_id", "n_words", n_hit.alias("n_hit"), F.size(items).cast("long").alias("n_items"),
        F.sha2(F.array_join(items, ","), 256).alias("items_sha256"), (n_hit > 0).alias("contaminated"),
    )


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets in each document, as counts, a digest of the plain patterns' spans, and all spans."""
    documents = read_table(spark, folder, "documents").select("doc_id", "text")
    ratios = secrets.train_pairs(secrets.label_tokens(documents))
    found = secrets.scan_secrets(documents, ratios)
    count = lambda kind: F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    joined = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    base = F.filter("secrets", lambda s: s["kind"] != "random")
    return found.select(
        "doc_id", *map(count, secrets.BASE), F.sha2(joined(base), 256).alias("base_sha256"), joined(F.col("secrets")).alias("spans")
    )


def similar_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents whose four-word shingles are 85% alike, and each document's number of such links."""
    return similar.join_similar(read_table(spark, folder, "documents"), gram=4, percent=85)


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Probability that a document is toxic, by models counted on four of five folds."""
    documents = read_table(spark, folder, "documents")
    model = toxicity.train_toxicity(documents, read_table(spark, folder, "labels").where(fold(5) != 0))
    scored = toxicity.score_toxicity(documents, model)
    return scored.select("doc_id", (fold(5) == 0).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def page_archive(spark: SparkSession, folder: str) -> DataFrame:
    """Archive all pages as WARC files, read them back, and report what each record holds."""
    path = f"{new_work_dir(spark, 'archive')}/pages"
    warc.archive_pages(read_table(spark, folder, "pages"), path)
    page = lambda c: F.regexp_extract(c, r"<urn:page:(-?\d+)>", 1).cast("long")
    stored = warc.read_warc(spark, path).where("record_type = 'response'").select(
        page("record_id").alias("page_id"), F.octet_length("payload").cast("long").alias("payload_bytes"),
        F.sha2("payload", 256).alias("payload_digest"), "record_type", F.lit(None).cast("long").alias("refers_to"),
    )
    again = warc.read_warc(spark, path, payload=False).where("record_type = 'revisit'").select(
        page("record_id").alias("page_id"), F.col("payload_length").cast("long").alias("payload_bytes"),
        F.substring_index("digest", ":", -1).alias("payload_digest"), "record_type", page("refers_to").alias("refers_to"),
    )
    return stored.unionByName(again)


def document_likelihood(spark: SparkSession, folder: str) -> DataFrame:
    """Summed and mean log-probability of each document's words, given the words around them."""
    documents = read_table(spark, folder, "documents")
    scored = likelihood.score_likelihood(documents, likelihood.train_likelihood(documents))
    return scored.withColumn("per_word", F.col("log_likelihood") / F.greatest("n_words", F.lit(1)))


def repeated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """How many lines each document loses because others repeat them, and a digest of what stays."""
    cleaned = lines.drop_repeated_lines(read_table(spark, folder, "documents").select("doc_id", "text"))
    return cleaned.select("doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))
