"""Jobs that mend results: sales lost under an id that was never set, and stored totals that drifted."""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salestream.functions.dates import calendar_date
from salestream.functions.money import at_six_places, exact_sum
from salestream.operators.rollups import net_bucket_amounts
from salestream.operators.versions import latest_versions
from salestream.plans.common import valid_log
from salestream.schema import TRANSACTION_COLUMNS
from salestream.session import new_work_dir
from salestream.sinks.tables import write_version
from salestream.sources.tables import read_table

UNSET_ID = "00000000-0000-0000-0000-000000000000"


def recover_unset(messages: DataFrame) -> DataFrame:
    """One row per sale among messages that share an id by mistake.

    Messages of equal content are resends of one sale. The sale is named after the first of them, so
    a resend changes only the number of ``messages``. Equal messages combine before they are shuffled.
    """
    content = [c for c in TRANSACTION_COLUMNS if c != "transaction_id"]
    sales = messages.groupBy(*content).agg(F.min("seq").alias("seq"), F.count("*").alias("messages"))
    return sales.select(F.concat(F.lit("unset-"), F.col("seq").cast("string")).alias("transaction_id"), "messages", *content)


def unset_id_recovery_job(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Recover the sales of terminals that never set a transaction id, and so overwrote each other's.

    Writes the recovered sales, the ledger with them in place of the one transaction that was left,
    and net sales per day and category over that ledger. Returns the recovered sales.
    """
    root = out_dir or new_work_dir(spark, "unset-ids")
    valid = valid_log(spark, base_dir).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        found = recover_unset(valid.where(F.col("transaction_id") == UNSET_ID))
        sales = spark.read.schema(found.schema).parquet(write_version(found, root, "recovered_sales", 1))
        others = valid.where(F.col("transaction_id") != UNSET_ID)
        ledger = latest_versions(others).select(*TRANSACTION_COLUMNS).unionByName(sales.select(*TRANSACTION_COLUMNS))
        write_version(ledger, root, "transactions", 1)
        buckets = net_bucket_amounts(others).unionByName(
            sales.select(calendar_date(F.col("transaction_date")).alias("transaction_date"), F.col("product_category").alias("category"), F.col("total_amount").alias("amount"))
        )
        totals = buckets.groupBy("transaction_date", "category").agg(exact_sum(F.col("amount")).alias("total_sales"))
        write_version(totals, root, "sales_per_category", 1)
    finally:
        valid.unpersist()
    return sales


def rebuild_totals(stored: DataFrame, ledger: DataFrame) -> DataFrame:
    """Day-category totals by the ledger beside the stored ones: (transaction_date, category, is_stored, stored_total, rebuilt_total).

    A stored bucket without transactions stays, at 0.0.
    """
    amounts = ledger.select(
        calendar_date(F.col("transaction_date")).alias("transaction_date"), F.col("product_category").alias("category"),
        F.lit(False).alias("is_stored"), F.lit(None).cast("double").alias("stored_total"), F.col("total_amount").alias("amount"),
    )
    kept = stored.select("transaction_date", "category", F.lit(True).alias("is_stored"), F.col("total_sales").alias("stored_total"), F.lit(0.0).alias("amount"))
    return kept.unionByName(amounts).groupBy("transaction_date", "category").agg(
        F.bool_or("is_stored").alias("is_stored"), F.max("stored_total").alias("stored_total"), exact_sum(F.col("amount")).alias("rebuilt_total")
    )


def category_day_totals_rebuild(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the stored day-category totals anew from the stored ledger; returns the rows that change.

    Totals that agree at six decimal places are no change.
    """
    root = out_dir or new_work_dir(spark, "totals-rebuild")
    both = rebuild_totals(read_table(spark, base_dir, "category_day_totals"), read_table(spark, base_dir, "ledger_snapshot"))
    both = spark.read.schema(both.schema).parquet(write_version(both, root, "comparison", 1))
    write_version(both.select("transaction_date", "category", F.col("rebuilt_total").alias("total_sales")), root, "category_day_totals", 1)
    same = F.col("is_stored") & F.equal_null(at_six_places(F.col("stored_total")), F.col("rebuilt_total"))
    return both.where(~same).select("transaction_date", "category", "stored_total", "rebuilt_total")
