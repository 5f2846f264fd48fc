"""One valid message with an amount that no decimal total can hold. The message is made up for the test."""

import pytest
from pyspark.sql import functions as F

from salestream.plans import  ledger

DAY, HUGE = "2031-05-06", 1e40


@pytest.fixture(scope="module")
def folder(spark, odd_dir, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("huge"))
    message = {
        "txn_log": f'{{"transactionId": "huge", "productId": "p", "productName": "n", "productCategory": "c", "productPrice": 1, "productQuantity": 1, "productBrand": "b", "currency": "EUR", "customerId": "u", "transactionDate": "{DAY}", "paymentMethod": "m", "totalAmount": {HUGE}}}',
        "txn_log_snake": f'{{"transaction_id": "huge", "product_id": "p", "product_name": "n", "product_category": "c", "product_price": 1, "product_quantity": 1, "product_brand": "b", "currency": "EUR", "customer_id": "u", "transaction_date": "{DAY}", "payment_method": "m", "total_amount": {HUGE}}}',
    }
    for name, value in message.items():
        log = spark.read.parquet(f"{odd_dir}/{name}.parquet")
        last = log.agg((F.max("seq") + 1).alias("seq"), F.lit("k").alias("msg_key"), F.lit(value).alias("value"), F.max("ingest_ts").alias("ingest_ts"))
        log.unionByName(last).coalesce(1).write.parquet(f"{path}/{name}.parquet")
    for name in ("ledger_snapshot", "category_day_totals"):
        spark.read.parquet(f"{odd_dir}/{name}.parquet").write.parquet(f"{path}/{name}.parquet")
    return path


@pytest.mark.parametrize("query, huge, key", [
    (ledger.upsert_additive, "total_sales", ["transaction_date", "category"]),
])
def test_only_its_own_total_is_huge(spark, odd_dir, folder, query, huge, key):
    rows = lambda where: {tuple(r[k] for k in key): r[huge] for r in query(spark, where).collect()}
    found, usual = rows(folder), rows(odd_dir)
    assert [total for k, total in found.items() if k not in usual or total != usual[k]] == [HUGE]
