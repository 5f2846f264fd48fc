"""Versions of keyed, revisable records.

A transaction id can arrive many times; arrival order (``seq``) decides which
version is current, whatever the timestamps say. One id may carry a large
share of all messages (a sender that never sets its id), so nothing here sorts
or buffers a whole id in one task:

* the latest version is a ``max_by`` aggregation, which Spark combines map
  side before the shuffle, so a hot id costs one row per input partition;
* the previous version of each message is found within seq ranges ("spans"),
  and the first message of a span looks back over the first and last rows of
  the id's earlier spans only.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

KEY = "transaction_id"
ORDER = "seq"

# Number of equal seq ranges the log is cut into for per-id lookups. A hot id
# is processed as this many independent pieces, and the window that links the
# pieces sees at most two rows per piece.
DEFAULT_SPANS = 4096
# A long log is cut into more ranges. As no two messages share a seq, a range of
# this width holds at most as many of them, even if one id sends them all in a burst.
WIDEST_SPAN = 1_000_000


def latest_versions(rows: DataFrame, key: str = KEY, order: str = ORDER) -> DataFrame:
    """One row per key: the row with the largest ``order`` value, all columns kept."""
    others = [c for c in rows.columns if c != key]
    best = F.max_by(F.struct(*[F.col(c) for c in others]), F.col(order)).alias("_best")
    return rows.groupBy(key).agg(best).select(*[F.col(key) if c == key else F.col(f"_best.{c}").alias(c) for c in rows.columns])


def seq_span_width(rows: DataFrame, spans: int = DEFAULT_SPANS, order: str = ORDER) -> int:
    """Width of the seq ranges used by :func:`previous_versions` and running totals.

    Reads only the minimum and maximum of ``order``: two numbers.
    """
    bounds = rows.agg(F.min(order).alias("lo"), F.max(order).alias("hi")).first()
    if bounds is None or bounds.lo is None:
        return 1
    return min(WIDEST_SPAN, max(1, -(-(int(bounds.hi) - int(bounds.lo) + 1) // spans)))


def previous_versions(
    rows: DataFrame,
    payload: list[str],
    key: str = KEY,
    order: str = ORDER,
    spans: int = DEFAULT_SPANS,
    span_width: int | None = None,
) -> DataFrame:
    """Each row with the payload of the row of the same key that precedes it.

    Adds ``prev_<order>`` and ``prev_<c>`` for every payload column; all are
    null for the first row of a key. Exact for any data: rows are grouped by
    (key, seq span), so a key with many rows is split into up to ``spans``
    pieces. A span's first row takes the last row of the nearest earlier span
    of its key, found by a second window that sees only the first and last
    rows of each span (at most two per span, whatever the key's size).
    """
    width = span_width if span_width is not None else seq_span_width(rows, spans, order)
    packed_cols = [order, *payload]
    # The packed version is one column that both windows read, so every branch
    # below needs the same input columns and Spark computes the input once.
    with_span = rows.withColumn("_span", F.floor(F.col(order) / F.lit(width))).withColumn(
        "_self", F.struct(*[F.col(c) for c in packed_cols])
    )

    within = Window.partitionBy(key, "_span").orderBy(order)
    local = with_span.withColumn("_prev", F.lag("_self").over(within)).withColumn("_next", F.lead(F.col(order)).over(within))

    # Rows with a predecessor in their span are done.
    inner = local.filter(F.col("_prev").isNotNull()).select(*rows.columns, F.col("_prev").alias("_found"))
    # A span's first row follows the last row of the nearest earlier span of its key:
    # among the first and last rows of every span, that is simply the preceding row.
    edges = local.filter(F.col("_prev").isNull() | F.col("_next").isNull())
    across = Window.partitionBy(key).orderBy(order)
    firsts = (
        edges.withColumn("_carry", F.lag("_self").over(across))
        .filter(F.col("_prev").isNull())
        .select(*rows.columns, F.col("_carry").alias("_found"))
    )
    found = inner.unionByName(firsts)
    return found.select(*[F.col(c) for c in rows.columns], *[F.col("_found").getField(c).alias(f"prev_{c}") for c in packed_cols])
