"""Net and gross sales rollups.

Net rollups sum the current version of every transaction. A bucket reached by
any version stays in the rollup, at zero once revisions have moved every
version out of it, exactly as an incrementally maintained table would keep
it: rows are only ever added to, never deleted.

The batch form needs no per-version retractions: every version contributes a
zero to the bucket it reached, and each id's latest version contributes its
amount. Both inputs are combined map side before any shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from salestream.functions.dates import calendar_date, month_of, year_of
from salestream.functions.money import exact_sum, join_parts, sum_parts


def bucket_versions(valid: DataFrame) -> DataFrame:
    """One row per (id, day, category) reached by a valid version, with ``is_current``.

    ``seq`` and ``total_amount`` are those of the newest version in the bucket,
    ``versions`` counts the id's versions there, and ``is_current`` marks the
    bucket holding the id's newest version overall. The aggregation combines
    map side, so an id with many versions shrinks to one row per bucket before
    the window over the id sees it.
    """
    per_bucket = valid.groupBy(
        "transaction_id",
        calendar_date(F.col("transaction_date")).alias("transaction_date"),
        F.col("product_category").alias("category"),
    ).agg(
        F.max("seq").alias("seq"),
        F.max_by(F.col("total_amount"), F.col("seq")).alias("total_amount"),
        F.count(F.lit(1)).alias("versions"),
    )
    newest = F.max("seq").over(Window.partitionBy("transaction_id"))
    return per_bucket.withColumn("is_current", F.col("seq") == newest)


def net_bucket_amounts(valid: DataFrame) -> DataFrame:
    """(transaction_date, category, amount) rows whose bucket sums are the net rollup.

    ``amount`` is the current version's amount in its bucket, and 0 in every
    other bucket any version reached, which keeps emptied buckets.
    One pass over the messages.
    """
    amount = F.when(F.col("is_current"), F.col("total_amount")).otherwise(F.lit(0.0))
    return bucket_versions(valid).select("transaction_date", "category", amount.alias("amount"))


def _sum_amounts(buckets: DataFrame, keys: list) -> DataFrame:
    return buckets.groupBy(*keys).agg(exact_sum(F.col("amount")).alias("total_sales"))


def net_sales_per_day_category(valid: DataFrame) -> DataFrame:
    return _sum_amounts(net_bucket_amounts(valid), ["transaction_date", "category"])


def net_sales_per_day(valid: DataFrame) -> DataFrame:
    return _sum_amounts(net_bucket_amounts(valid), ["transaction_date"])


def net_sales_per_month(valid: DataFrame) -> DataFrame:
    buckets = net_bucket_amounts(valid).select(
        year_of(F.col("transaction_date")).alias("year"),
        month_of(F.col("transaction_date")).alias("month"),
        "amount",
    )
    return _sum_amounts(buckets, ["year", "month"])


def net_rollups_from_buckets(buckets: DataFrame) -> dict[str, DataFrame]:
    """The three net rollups from one set of bucket amounts."""
    day_category = _sum_amounts(buckets, ["transaction_date", "category"])
    day = _sum_amounts(buckets, ["transaction_date"])
    month = _sum_amounts(
        buckets.select(year_of(F.col("transaction_date")).alias("year"), month_of(F.col("transaction_date")).alias("month"), "amount"),
        ["year", "month"],
    )
    return {"day_category": day_category, "day": day, "month": month}


def net_rollup_grouping_sets(valid: DataFrame) -> DataFrame:
    """All three net rollups in one aggregation, tagged by grain."""
    total = join_parts(F.col("exact"), F.col("large")).alias("total_sales")
    return net_rollup_parts(valid).select("grain", "transaction_date", "category", "year", "month", total)


def net_rollup_parts(valid: DataFrame) -> DataFrame:
    """The rollups of :func:`net_rollup_grouping_sets` with both parts of each total, ``exact`` and ``large``.

    The day-category partial sums are computed once; the day and month grains
    are grouping sets over them, so the message data is aggregated in one pass.
    """
    exact, large = sum_parts(F.col("amount"))
    day_category = (
        net_bucket_amounts(valid)
        .groupBy("transaction_date", "category")
        .agg(exact.alias("exact"), large.alias("large"))
        .withColumn("year", year_of(F.col("transaction_date")))
        .withColumn("month", month_of(F.col("transaction_date")))
    )
    grouped = day_category.groupingSets(
        [["transaction_date", "category"], ["transaction_date"], ["year", "month"]],
        "transaction_date",
        "category",
        "year",
        "month",
    ).agg(F.sum("exact").alias("exact"), F.sum("large").alias("large"), F.grouping_id().alias("_gid"))
    # grouping_id bits follow (transaction_date, category, year, month); a set bit marks an unused column.
    grain = (
        F.when(F.col("_gid") == 3, F.lit("day_category"))
        .when(F.col("_gid") == 7, F.lit("day"))
        .otherwise(F.lit("month"))
    )
    return grouped.select(
        grain.alias("grain"),
        F.when(F.col("_gid") != 12, F.col("transaction_date")).alias("transaction_date"),
        F.when(F.col("_gid") == 3, F.col("category")).alias("category"),
        F.when(F.col("_gid") == 12, F.col("year")).alias("year"),
        F.when(F.col("_gid") == 12, F.col("month")).alias("month"),
        "exact",
        "large",
    )


def gross_sales_per_day_category(valid: DataFrame) -> DataFrame:
    """Every valid version counts: (transaction_date, category, gross_sales, messages)."""
    return (
        valid.groupBy(calendar_date(F.col("transaction_date")).alias("transaction_date"), F.col("product_category").alias("category"))
        .agg(exact_sum(F.col("total_amount")).alias("gross_sales"), F.count(F.lit(1)).alias("messages"))
    )


def apply_deltas(totals: DataFrame, deltas: DataFrame, keys: list[str], total: str = "total_sales", amount: str = "amount") -> DataFrame:
    """Additive upsert: stored totals plus summed deltas, inserting new keys.

    A stored key without deltas keeps its value; a key with deltas that cancel
    stays at the stored value; a new key starts from zero.
    """
    stored = totals.select(*keys, F.col(total).cast("double").alias("_amount"))
    changes = deltas.select(*keys, F.col(amount).cast("double").alias("_amount"))
    return stored.unionByName(changes).groupBy(*keys).agg(exact_sum(F.col("_amount")).alias(total))
