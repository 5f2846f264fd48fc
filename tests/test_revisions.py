import collections
import datetime
import decimal

import pytest

import contract_oracle as oracle
from salestream.plans import  ledger


def _utc(ts):
    """Collected broker times are naive in the session time zone, which is UTC."""
    return ts.astimezone(datetime.timezone.utc) if ts.tzinfo else ts.replace(tzinfo=datetime.timezone.utc)


@pytest.fixture(scope="module")
def log_rows(spark, sf001):
    return [r.asDict() for r in spark.read.parquet(f"{sf001}/txn_log.parquet").collect()]


@pytest.fixture(scope="module")
def valid(log_rows):
    return oracle.valid_rows(log_rows, "camel")


def test_ledger_as_of_cutoff(spark, sf001, valid):
    cutoff = datetime.datetime(2025, 7, 1, tzinfo=datetime.timezone.utc)
    before = {}
    for r in valid:
        if _utc(r["ingest_ts"]) <= cutoff:
            before[r["transaction_id"]] = r["seq"]
    assert {r.transaction_id: r.seq for r in ledger.ledger_as_of(spark, sf001).collect()} == before
