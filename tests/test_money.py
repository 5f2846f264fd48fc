"""Totals with amounts too large for a decimal (rows are made up for the test)."""

from pyspark.sql import functions as F

from salestream.functions.money import exact_sum
from salestream.operators import rollups

ROWS = [
    (1, "t1", "2024-01-01 10:00:00", "books", 0.1),
    (2, "t2", "2024-01-01 11:00:00", "books", 0.2),
    (3, "t3", "2024-01-02 10:00:00", "toys", 1e40),
    (4, "t4", "2024-01-02 10:00:00", "toys", 5.0),
    (5, "t5", "2024-02-02 10:00:00", "toys", -1e300),
    (6, "t5", "2024-02-03 10:00:00", "toys", 7.0),
]


def _log(spark):
    rows = spark.createDataFrame(ROWS, "seq long, transaction_id string, stamp string, product_category string, total_amount double")
    return rows.withColumn("transaction_date", F.col("stamp").cast("timestamp_ntz"))


def test_huge_amounts_leave_other_buckets_exact(spark):
    log = _log(spark)
    days = {(str(r.transaction_date), r.category): r.total_sales for r in rollups.net_sales_per_day_category(log).collect()}
    assert days == {("2024-01-01", "books"): 0.3, ("2024-01-02", "toys"): 1e40, ("2024-02-02", "toys"): 0.0, ("2024-02-03", "toys"): 7.0}
    months = {(r.year, r.month): r.total_sales for r in rollups.net_sales_per_month(log).collect()}
    assert months == {(2024, 1): 1e40, (2024, 2): 7.0}
    grouped = {(r.grain, str(r.transaction_date), r.category, r.month): r.total_sales for r in rollups.net_rollup_grouping_sets(log).collect()}
    assert grouped["day_category", "2024-01-01", "books", None] == 0.3
    assert grouped["day", "2024-01-02", None, None] == 1e40
    assert grouped["month", "None", None, 2] == 7.0


def test_sums_of_nothing_and_of_nulls(spark):
    amounts = spark.createDataFrame([(1, None), (2, 1e40), (3, 2.5), (3, None)], "k int, amount double")
    sums = {r.k: r.total for r in amounts.groupBy("k").agg(exact_sum(F.col("amount")).alias("total")).collect()}
    assert sums == {1: None, 2: 1e40, 3: 2.5}
    assert amounts.where("false").agg(exact_sum(F.col("amount"))).first()[0] is None
