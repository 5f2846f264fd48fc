"""Stored logs as one file and as a folder, Kafka's columns, and text after a message."""

import datetime

import pytest

from salestream.functions.decode import decode_messages
from salestream.plans.ledger import latest_transactions


def test_nothing_may_follow_the_closing_brace(spark):
    """The messages are made up for the test."""
    good = ('{"transactionId": "a]", "productId": "p", "productName": "n", "productCategory": "c", "productPrice": 1, "productQuantity": 1,'
            ' "productBrand": "b", "currency": "EUR", "customerId": "u", "transactionDate": "2025-01-02", "paymentMethod": "m"}')
    values = [good, good + " \n", good + "]", good + "] x", good + ", 1", good + "}", good.replace("2025", "0000")]
    log = spark.createDataFrame(list(enumerate(values)), "seq long, value string")
    decoded = decode_messages(log, "camel").orderBy("seq").collect()
    assert [r.reject_reason is None for r in decoded] == [True, True] + [False] * 5
