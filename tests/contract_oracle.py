"""Brute-force, single-process models of the record contract and the ledger queries.

These walk the messages one by one in arrival order, the way the original
row-at-a-time jobs did, and serve only as the expected side of the tests.
"""

from __future__ import annotations

import collections
import datetime
import decimal
import json
import math
import re

CAMEL = [
    "transactionId", "productId", "productName", "productCategory", "productPrice", "productQuantity",
    "productBrand", "totalAmount", "currency", "customerId", "transactionDate", "paymentMethod",
]
SNAKE = [
    "transaction_id", "product_id", "product_name", "product_category", "product_price", "product_quantity",
    "product_brand", "total_amount", "currency", "customer_id", "transaction_date", "payment_method",
]
NUM_TEXT = re.compile(r"^\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*$", re.ASCII)
INT_TEXT = re.compile(r"^\s*[+-]?\d+\s*$", re.ASCII)
DATE = re.compile(
    r"^(\d{4})-(\d{2})-(\d{2})(?:[T ](\d{2}):(\d{2})(?::(\d{2})(?:\.(\d{1,6}))?)?)?(?:Z|[+-]\d{2}:\d{2})?\Z", re.ASCII
)
SIX = decimal.Decimal("0.000001")


def _no_constants(token):
    raise ValueError(token)


def decode(text, dialect="camel"):
    """(row dict, None) for a valid message, else (None, reason)."""
    keys = CAMEL if dialect == "camel" else SNAKE
    amount_optional = dialect == "camel"
    if text is None:
        return None, "null value"
    try:
        obj = json.loads(text, parse_constant=_no_constants)
    except Exception:
        return None, "not json"
    if not isinstance(obj, dict):
        return None, "not object"
    out = {}
    for i, key in enumerate(keys):
        column = SNAKE[i]
        if key not in obj:
            if column == "total_amount" and amount_optional:
                out[column] = 0.0
                continue
            return None, f"missing {key}"
        v = obj[key]
        if isinstance(v, str) and len(v) > 255:
            return None, f"long {key}"
        if column in ("product_price", "total_amount"):
            if v is None or isinstance(v, bool):
                return None, f"bad {key}"
            if isinstance(v, (int, float)):
                f = float(v)
            elif isinstance(v, str) and NUM_TEXT.match(v):
                f = float(v)
            else:
                return None, f"bad {key}"
            if not math.isfinite(f):
                return None, f"bad {key}"
            out[column] = f
        elif column == "product_quantity":
            if isinstance(v, bool):
                q = int(v)
            elif isinstance(v, int):
                q = v
            elif isinstance(v, float) and math.isfinite(v):
                q = int(v)
            elif isinstance(v, str) and INT_TEXT.match(v):
                q = int(v)
            else:
                return None, "bad quantity"
            if not -(2**31) <= q < 2**31:
                return None, "quantity range"
            out[column] = q
        elif column == "transaction_date":
            m = DATE.match(v) if isinstance(v, str) else None
            if not m:
                return None, "date shape"
            y, mo, d, h, mi, s, fr = m.groups()
            try:
                out[column] = datetime.datetime(
                    int(y), int(mo), int(d), int(h or 0), int(mi or 0), int(s or 0), int((fr or "0").ljust(6, "0"))
                )
            except ValueError:
                return None, "date invalid"
        else:
            if v is not None and not isinstance(v, str):
                return None, f"not text {key}"
            if v is None and column in ("transaction_id", "product_category"):
                return None, f"null {key}"
            out[column] = v
    return out, None


def money(x) -> decimal.Decimal:
    return decimal.Decimal(x).quantize(SIX, rounding=decimal.ROUND_HALF_UP)


def valid_rows(log_rows, dialect="camel"):
    """Valid messages in seq order, each a dict with seq, ingest_ts and the decoded columns."""
    out = []
    for r in sorted(log_rows, key=lambda r: r["seq"]):
        row, _ = decode(r["value"], dialect)
        if row is not None:
            row["seq"] = r["seq"]
            row["ingest_ts"] = r.get("ingest_ts")
            out.append(row)
    return out


def latest(valid):
    current = {}
    for row in valid:
        current[row["transaction_id"]] = row
    return current


def replay(valid, stored=None):
    """Apply messages one at a time: look up the stored version, retract it, upsert, add.

    Returns (ledger, net per (date, category), deltas, previous-version rows).
    """
    ledger = dict(stored or {})
    source = {k: "stored" for k in ledger}
    net = collections.defaultdict(decimal.Decimal)
    deltas, previous = [], []
    for row in valid:
        tid = row["transaction_id"]
        old = ledger.get(tid)
        if old is not None:
            bucket = (old["transaction_date"].date(), old["product_category"])
            net[bucket] += -money(old["total_amount"])
            deltas.append((row["seq"], "retract", tid, bucket[0], bucket[1], -old["total_amount"]))
            previous.append((row["seq"], tid, source[tid], old.get("seq") if source[tid] == "log" else None,
                             bucket[0], bucket[1], old["total_amount"]))
        else:
            previous.append((row["seq"], tid, None, None, None, None, None))
        ledger[tid] = row
        source[tid] = "log"
        bucket = (row["transaction_date"].date(), row["product_category"])
        net[bucket] += money(row["total_amount"])
        deltas.append((row["seq"], "add", tid, bucket[0], bucket[1], row["total_amount"]))
    return ledger, net, deltas, previous
