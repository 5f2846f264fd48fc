"""Gross running totals per key in arrival order, without a hot partition.

A running total over a window partitioned by category would push every
message of a category through one task. Instead the seq range is cut into
spans: each (category, span) is summed on its own, the spans' totals are
accumulated in a small table of categories times spans, and each row adds its
span's offset to its running sum within the span.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from salestream.functions.money import MONEY, add_parts, join_parts, split_amount
from salestream.operators.versions import DEFAULT_SPANS, seq_span_width


def running_totals(
    rows: DataFrame,
    key: str,
    amount: str,
    order: str = "seq",
    spans: int = DEFAULT_SPANS,
    span_width: int | None = None,
    carried: DataFrame | None = None,
) -> DataFrame:
    """Each row with ``running_total``: the sum of ``amount`` over rows of its key up to it, as double.

    ``carried`` holds what each key had before the first row, as (key, exact, large), for totals
    that go on from an earlier run.
    """
    width = span_width if span_width is not None else seq_span_width(rows, spans, order)
    exact, large = split_amount(F.col(amount))
    with_span = rows.withColumns({"_span": F.floor(F.col(order) / F.lit(width)), "_exact": exact, "_large": large})
    in_span = Window.partitionBy(key, "_span").orderBy(order).rowsBetween(Window.unboundedPreceding, 0)
    local = with_span.withColumns({"_exact_here": F.sum("_exact").over(in_span), "_large_here": F.sum("_large").over(in_span)})
    # Span totals come from the windowed rows, which are already partitioned by (key, span).
    totals = local.groupBy(key, "_span").agg(F.sum("_exact").cast(MONEY).alias("exact"), F.sum("_large").alias("large"))
    if carried is not None:
        totals = totals.unionByName(carried.select(key, F.lit(None).cast("long").alias("_span"), F.col("exact").cast(MONEY).alias("exact"), "large"))
    before = Window.partitionBy(key).orderBy(F.asc_nulls_first("_span")).rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(key, "_span", F.sum("exact").over(before).alias("_exact_before"), F.sum("large").over(before).alias("_large_before"))
    joined = local.join(offsets.where("_span is not null"), [key, "_span"], "left")
    total = join_parts(add_parts(F.col("_exact_here"), F.col("_exact_before")), add_parts(F.col("_large_here"), F.col("_large_before")))
    return joined.select(*rows.columns, total.alias("running_total"))
