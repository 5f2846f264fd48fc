"""A log in which one id carries a third of all messages (rows are made up for the test)."""

import pandas as pd
from pyspark.sql import functions as F

from salestream.operators import rollups
from salestream.operators.versions import DEFAULT_SPANS, latest_versions, previous_versions, seq_span_width

ROWS = 30_000


def _hot_log(spark):
    ids = F.when(F.col("id") % 3 == 0, F.lit("hot")).otherwise(F.concat(F.lit("id-"), (F.col("id") % 7001).cast("string")))
    return spark.range(0, ROWS).select(
        (F.col("id") * 7 + 3).alias("seq"),
        ids.alias("transaction_id"),
        F.timestamp_add("DAY", F.col("id") % 40, F.lit("2024-01-01 00:00:00").cast("timestamp_ntz")).alias("transaction_date"),
        F.element_at(F.array(F.lit("a"), F.lit("b"), F.lit("c")), (F.col("id") % 3 + 1).cast("int")).alias("product_category"),
        ((F.col("id") % 1000) / 10 - 20).cast("double").alias("total_amount"),
    )


def test_hot_id_previous_versions_and_rollups(spark):
    log = _hot_log(spark)
    payload = ["transaction_date", "product_category", "total_amount"]
    width = seq_span_width(log)
    got = previous_versions(log, payload, span_width=width).select("seq", "prev_seq").toPandas().set_index("seq")["prev_seq"]

    frame = log.toPandas().sort_values("seq")
    expected = frame.groupby("transaction_id")["seq"].shift(1)
    expected.index = frame["seq"]
    assert got.sort_index().fillna(-1).astype("int64").equals(expected.sort_index().fillna(-1).astype("int64"))

    latest = {r.transaction_id: r.seq for r in latest_versions(log).collect()}
    assert latest == frame.groupby("transaction_id")["seq"].max().to_dict()

    frame["day"] = frame["transaction_date"].dt.date
    current = frame.loc[frame.groupby("transaction_id")["seq"].idxmax()]
    net = current.groupby(["day", "product_category"])["total_amount"].sum().round(6)
    reached = frame.groupby(["day", "product_category"]).size()
    expected_net = pd.Series(0.0, index=reached.index).add(net, fill_value=0.0)
    got_net = {(r.transaction_date, r.category): r.total_sales for r in rollups.net_sales_per_day_category(log).collect()}
    assert got_net.keys() == set(expected_net.index)
    assert all(abs(got_net[k] - v) < 1e-6 for k, v in expected_net.items())


def test_hot_id_is_split_into_bounded_pieces(spark):
    log = _hot_log(spark)
    width = seq_span_width(log)
    pieces = log.groupBy("transaction_id", F.floor(F.col("seq") / width).alias("span")).count()
    largest = pieces.agg(F.max("count")).first()[0]
    hot_total = ROWS // 3
    assert largest <= 2 * hot_total / DEFAULT_SPANS + 2
