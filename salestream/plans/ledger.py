"""The ledger: latest versions, signed deltas, net rollups and upserts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salestream.functions.dates import calendar_date
from salestream.functions.money import join_parts, sum_parts
from salestream.operators import rollups
from salestream.operators.contributions import event_date_contributions as contributions_of
from salestream.operators.upserts import upsert_replace as replace_rows
from salestream.operators.versions import latest_versions, previous_versions
from salestream.plans.common import log_span_width, valid_log, valid_with_ingest
from salestream.session import new_work_dir
from salestream.sinks.tables import write_version
from salestream.sources.tables import read_table

PREVIOUS_PAYLOAD = ["transaction_date", "product_category", "total_amount"]


def latest_transactions(spark: SparkSession, base_dir: str) -> DataFrame:
    """The valid message with the largest seq for every transaction id."""
    return latest_versions(valid_log(spark, base_dir, "camel"))


def ledger_as_of(spark: SparkSession, base_dir: str, cutoff: str = "2025-07-01 00:00:00") -> DataFrame:
    """The ledger as it stood at a broker time: latest valid version among messages up to ``cutoff`` (UTC)."""
    upto = valid_with_ingest(spark, base_dir, "camel", received_by=cutoff).drop("ingest_ts")
    return latest_versions(upto)


def event_date_contributions(spark: SparkSession, base_dir: str) -> DataFrame:
    """(seq, transaction_id, transaction_date, category, amount) of every valid message."""
    return contributions_of(valid_log(spark, base_dir, "camel"))


def log_previous_versions(valid: DataFrame, span_width: int | None = None) -> DataFrame:
    """Valid messages with the preceding valid version of the same id in the log."""
    return previous_versions(valid.select("seq", "transaction_id", *PREVIOUS_PAYLOAD), PREVIOUS_PAYLOAD, span_width=span_width)


def previous_version_of(valid: DataFrame, stored: DataFrame, span_width: int | None = None) -> DataFrame:
    """For each message, the version it replaces: an earlier log message, else the stored row.

    One pipeline: every message carries its log predecessor and is joined to
    the stored ledger by id; the log predecessor, when there is one, wins. The
    join side's size is measured at run time (a small ledger is broadcast), and
    a hot id on the message side is split by adaptive skew handling.
    """
    prev = log_previous_versions(valid, span_width)
    stored_cols = stored.select(
        "transaction_id",
        F.lit(True).alias("_stored"),
        calendar_date(F.col("transaction_date")).alias("_sdate"),
        F.col("product_category").alias("_scat"),
        F.col("total_amount").alias("_samt"),
    )
    joined = prev.join(stored_cols, "transaction_id", "left")
    from_log = F.col("prev_seq").isNotNull()
    return joined.select(
        "seq",
        "transaction_id",
        F.when(from_log, F.lit("log")).when(F.col("_stored"), F.lit("stored")).alias("prev_source"),
        F.col("prev_seq"),
        F.when(from_log, calendar_date(F.col("prev_transaction_date"))).otherwise(F.col("_sdate")).alias("prev_date"),
        F.when(from_log, F.col("prev_product_category")).otherwise(F.col("_scat")).alias("prev_category"),
        F.when(from_log, F.col("prev_total_amount")).otherwise(F.col("_samt")).alias("prev_amount"),
    )


def previous_version(spark: SparkSession, base_dir: str) -> DataFrame:
    """The stored or earlier version each valid camelCase message replaces."""
    stored = read_table(spark, base_dir, "ledger_snapshot")
    return previous_version_of(valid_log(spark, base_dir, "camel"), stored, log_span_width(spark, base_dir))


def deltas_from_previous(prev: DataFrame, extra: list[str] | None = None) -> DataFrame:
    """Signed rollup changes: +amount at a message's own bucket, -amount at the replaced version's.

    One pass: each message yields an array of its addition and, when it
    replaces a version, the retraction, which is then exploded.
    """
    extra = extra or []
    addition = F.struct(
        F.lit("add").alias("kind"),
        calendar_date(F.col("transaction_date")).alias("transaction_date"),
        F.col("product_category").alias("category"),
        F.col("total_amount").alias("amount"),
    )
    retraction = F.when(
        F.col("prev_seq").isNotNull(),
        F.struct(
            F.lit("retract").alias("kind"),
            calendar_date(F.col("prev_transaction_date")).alias("transaction_date"),
            F.col("prev_product_category").alias("category"),
            (-F.col("prev_total_amount")).alias("amount"),
        ),
    )
    changes = F.filter(F.array(addition, retraction), lambda change: change.isNotNull())
    exploded = prev.select("seq", "transaction_id", *extra, F.explode(changes).alias("_change"))
    return exploded.select(
        "seq",
        F.col("_change.kind").alias("kind"),
        "transaction_id",
        F.col("_change.transaction_date").alias("transaction_date"),
        F.col("_change.category").alias("category"),
        F.col("_change.amount").alias("amount"),
        *extra,
    )


def log_deltas(valid: DataFrame, extra: list[str] | None = None, span_width: int | None = None) -> DataFrame:
    """Deltas of a log applied to an empty ledger (``extra`` columns are carried along)."""
    extra = extra or []
    prev = previous_versions(valid.select("seq", "transaction_id", *PREVIOUS_PAYLOAD, *extra), PREVIOUS_PAYLOAD, span_width=span_width)
    return deltas_from_previous(prev, extra)


def sales_deltas(spark: SparkSession, base_dir: str) -> DataFrame:
    """Retractions and additions of every valid camelCase message, from an empty ledger."""
    return log_deltas(valid_log(spark, base_dir, "camel"), span_width=log_span_width(spark, base_dir))


def net_sales_per_day_category(spark: SparkSession, base_dir: str) -> DataFrame:
    return rollups.net_sales_per_day_category(valid_log(spark, base_dir, "camel"))


def net_sales_per_day(spark: SparkSession, base_dir: str) -> DataFrame:
    return rollups.net_sales_per_day(valid_log(spark, base_dir, "camel"))


def net_sales_per_month(spark: SparkSession, base_dir: str) -> DataFrame:
    return rollups.net_sales_per_month(valid_log(spark, base_dir, "camel"))


def net_rollup_grouping_sets(spark: SparkSession, base_dir: str) -> DataFrame:
    return rollups.net_rollup_grouping_sets(valid_log(spark, base_dir, "camel"))


def merged_ledger(spark: SparkSession, base_dir: str) -> DataFrame:
    """The stored ledger with every id's latest log version replacing its stored row."""
    stored = read_table(spark, base_dir, "ledger_snapshot")
    latest = latest_versions(valid_log(spark, base_dir, "camel")).drop("seq")
    return replace_rows(stored, latest)


def upsert_replace(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the merged ledger (stored rows replaced by latest log versions) and return it."""
    root = out_dir or new_work_dir(spark, "ledger")
    path = write_version(merged_ledger(spark, base_dir), root, "transactions", 1)
    return spark.read.parquet(path)


def updated_category_totals(spark: SparkSession, base_dir: str) -> DataFrame:
    stored = read_table(spark, base_dir, "category_day_totals")
    deltas = log_deltas(valid_log(spark, base_dir, "camel"), span_width=log_span_width(spark, base_dir))
    return rollups.apply_deltas(stored, deltas, ["transaction_date", "category"])


def upsert_additive(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Add the log's signed deltas to the stored day-category totals; write and return them."""
    root = out_dir or new_work_dir(spark, "totals")
    path = write_version(updated_category_totals(spark, base_dir), root, "sales_per_category", 1)
    return spark.read.parquet(path)


def ledger_reconciliation(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each net rollup's total against the total of the current ledger, per grain.

    The rollups are those that :func:`net_rollup_grouping_sets` reports; the ledger is summed on its
    own, from the latest version of every transaction. An empty log has three rows of zeros.
    """
    valid = valid_log(spark, base_dir, "camel")
    rollup = rollups.net_rollup_parts(valid).groupBy("grain").agg(F.sum("exact").alias("exact"), F.sum("large").alias("large"))
    exact, large = sum_parts(F.col("total_amount"))
    current = latest_versions(valid.select("seq", "transaction_id", "total_amount")).agg(exact.alias("_exact"), large.alias("_large"))
    grain = F.explode(F.array(F.lit("day_category"), F.lit("day"), F.lit("month"))).alias("grain")
    both = current.select("*", grain).join(rollup, "grain", "left")
    filled = {c: F.coalesce(c, F.lit(0)) for c in ("exact", "_exact", "large", "_large")}
    return both.select(
        "grain",
        F.coalesce(join_parts(F.col("exact"), F.col("large")), F.lit(0.0)).alias("rollup_total"),
        F.coalesce(join_parts(F.col("_exact"), F.col("_large")), F.lit(0.0)).alias("ledger_total"),
        ((filled["exact"] - filled["_exact"]).cast("double") + filled["large"] - filled["_large"]).alias("difference"),
    )
