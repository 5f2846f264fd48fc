"""Property tests over random revision histories (the histories are made up for the test)."""

import collections
import json

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

import contract_oracle as oracle
from salestream.functions.decode import decode_messages, valid_transactions
from salestream.operators import rollups
from salestream.operators.versions import latest_versions, previous_versions
from salestream.plans.ledger import log_deltas
from salestream.schema import LOG_SCHEMA

IDS = ["a", "b", "c", "hot"]
CATEGORIES = ["x", "y", " x"]
DAYS = ["2024-01-30", "2024-01-31", "2024-02-01"]

message = st.tuples(
    st.sampled_from(IDS + ["hot"] * 4),
    st.sampled_from(CATEGORIES),
    st.sampled_from(DAYS),
    st.integers(min_value=-500, max_value=5000).map(lambda cents: cents / 100),
    st.booleans(),
)


def _text(tid, category, day, amount, broken):
    body = {
        "transactionId": tid, "productId": "p", "productName": "n", "productCategory": category,
        "productPrice": 1.0, "productQuantity": 1, "productBrand": None, "currency": "USD",
        "customerId": "u", "transactionDate": f"{day}T12:00:00", "paymentMethod": "card", "totalAmount": amount,
    }
    text = json.dumps(body)
    return text + " trailing" if broken else text


@settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(history=st.lists(message, min_size=1, max_size=40), width=st.integers(min_value=1, max_value=20))
def test_random_histories_match_replay(spark, history, width):
    rows = [(seq, None, _text(*m), None) for seq, m in enumerate(history, start=1)]
    log = spark.createDataFrame(rows, LOG_SCHEMA)
    valid = valid_transactions(decode_messages(log, "camel"))
    model_valid = oracle.valid_rows([{"seq": s, "value": v, "ingest_ts": None} for s, _, v, _ in rows])
    _, net, deltas, _ = oracle.replay(model_valid)

    got = {(r.transaction_date, r.category): r.total_sales for r in rollups.net_sales_per_day_category(valid).collect()}
    assert got == {k: float(v) for k, v in net.items()}
    assert sum(got.values()) == pytest.approx(float(sum(oracle.money(r["total_amount"]) for r in oracle.latest(model_valid).values())))

    got_deltas = sorted(tuple(r) for r in log_deltas(valid, span_width=width).collect())
    assert got_deltas == sorted(deltas)
    payload = ["transaction_date", "product_category", "total_amount"]
    prev = {r.seq: r.prev_seq for r in previous_versions(valid.select("seq", "transaction_id", *payload), payload, span_width=width).collect()}
    last = {}
    for r in model_valid:
        assert prev[r["seq"]] == last.get(r["transaction_id"])
        last[r["transaction_id"]] = r["seq"]
    assert {r.transaction_id: r.seq for r in latest_versions(valid).collect()} == {t: r["seq"] for t, r in oracle.latest(model_valid).items()}
