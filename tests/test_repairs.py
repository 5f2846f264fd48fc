"""Recovered sales, rebuilt totals, the field census, customer scores and the forecast against plain Python models."""

import collections
import datetime
import decimal
import json

import pytest

import contract_oracle as oracle
from salestream.plans import  repairs
from salestream.schema import TRANSACTION_COLUMNS
from salestream.sinks.tables import read_current

CONTENT = [c for c in TRANSACTION_COLUMNS if c != "transaction_id"]


@pytest.fixture(scope="module")
def log(spark, sf001):
    return [r.asDict() for r in spark.read.parquet(f"{sf001}/txn_log.parquet").collect()]


@pytest.fixture(scope="module")
def valid(log):
    return oracle.valid_rows(log, "camel")


def test_sales_without_an_id_are_recovered(spark, sf001, valid, tmp_path):
    sales = {}
    for row in valid:
        if row["transaction_id"] == repairs.UNSET_ID:
            sales.setdefault(tuple(row[c] for c in CONTENT), []).append(row["seq"])
    found = repairs.unset_id_recovery_job(spark, sf001, str(tmp_path)).collect()
    assert {tuple(r[c] for c in CONTENT): (r.transaction_id, r.messages) for r in found} == {k: (f"unset-{s[0]}", len(s)) for k, s in sales.items()}
    assert len(found) == len(sales) > 1

    others = oracle.latest([r for r in valid if r["transaction_id"] != repairs.UNSET_ID])
    ledger = [*others.values(), *(dict(zip(CONTENT, k)) for k in sales)]
    assert read_current(spark, str(tmp_path), "transactions").count() == len(ledger)
    totals = {(r["transaction_date"].date(), r["product_category"]): decimal.Decimal(0) for r in valid}
    for r in ledger:
        totals[r["transaction_date"].date(), r["product_category"]] += oracle.money(r["total_amount"])
    written = read_current(spark, str(tmp_path), "sales_per_category").collect()
    assert {(r.transaction_date, r.category): r.total_sales for r in written} == {k: float(v) for k, v in totals.items()}


def test_rebuilt_totals_need_no_second_rebuild(spark, sf001, tmp_path):
    ledger = spark.read.parquet(f"{sf001}/ledger_snapshot.parquet")
    totals = collections.defaultdict(decimal.Decimal)
    for r in ledger.collect():
        totals[r.transaction_date.date(), r.product_category] += oracle.money(r.total_amount)
    stored = {(r.transaction_date, r.category): r.total_sales for r in spark.read.parquet(f"{sf001}/category_day_totals.parquet").collect()}
    changed = {}
    for key in stored.keys() | totals.keys():
        if stored.get(key) is None or oracle.money(stored[key]) != totals.get(key, 0):
            changed[key] = (stored.get(key), float(totals.get(key, 0)))
    found = {(r.transaction_date, r.category): (r.stored_total, r.rebuilt_total) for r in repairs.category_day_totals_rebuild(spark, sf001, str(tmp_path)).collect()}
    assert found == changed and changed
    again = repairs.rebuild_totals(read_current(spark, str(tmp_path), "category_day_totals"), ledger)
    assert again.where("not is_stored or stored_total <> rebuilt_total").count() == 0


def json_type(value):
    if isinstance(value, bool):
        return "boolean"
    return {str: "string", int: "number", float: "number", type(None): "null", dict: "object", list: "array"}[type(value)]


def fields_of(rows):
    """(messages, first seq, last seq) by key and type, one message at a time."""
    def refuse(token):
        raise ValueError(token)

    found = {}
    for row in sorted(rows, key=lambda r: r["seq"]):
        try:
            message = json.loads(row["value"], parse_constant=refuse)
        except (TypeError, ValueError):
            continue
        for key, value in message.items() if isinstance(message, dict) else ():
            n, first, _ = found.get((key, json_type(value)), (0, row["seq"], None))
            found[key, json_type(value)] = (n + 1, first, row["seq"])
    return found


def scores_of(values):
    ordered = sorted(values)
    below = {}
    for i, v in enumerate(ordered):
        below.setdefault(v, i)
    return [1 + 5 * below[v] // len(values) for v in values]
