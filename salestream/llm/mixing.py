"""Mixing sources to target weights by weighted sampling without replacement.

Efraimidis and Spirakis: a row gets an exponential key divided by its quality weight, and
rows are taken in the order of their keys. A source's budget first pays for complete epochs
of the source; what is left selects the rows whose running size fits. The running sum over a
large source is not computed by one task: sizes are first summed over ranges of the key, and
only the range in which the budget ends is sorted.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from salestream.llm.tables import materialize, small
from salestream.llm.text import SYMBOLS, count_chars, filled

#: Ranges of the key per source; one of them is sorted by one task.
RANGES = 4096
#: So many sources are met where the rows lie; with more of them, rows are shuffled by source.
BROADCAST_SOURCES = 200_000


def quality_weight(text: Column) -> Column:
    """1 for plain prose, falling towards 0.1 with the share of markup symbols."""
    share = count_chars(filled(text), SYMBOLS) / F.greatest(F.char_length(filled(text)), F.lit(1))
    return F.greatest(1 - 5 * share, F.lit(0.1))


def exponential_key(identity: list[Column], weight: Column, seed: int) -> Column:
    """-ln(u) / weight, with u in (0, 1) fixed by the row's identity and the seed."""
    u = (F.pmod(F.xxhash64(F.lit(seed), *identity), F.lit(1 << 52)) + 0.5) / float(1 << 52)
    return -F.log(u) / weight


def target_sizes(sizes: DataFrame, weights: list[float], most: float) -> DataFrame:
    """Share the total size among sources by weight, each at most ``most`` times its own size.

    ``sizes`` has (source, source_size). Sources sorted by code point, null last, take the
    ``weights`` in turn. What a full source leaves is shared by weight among the others, until
    no target is above its bound. Full sources are those with the lowest bound per weight, so
    one pass over the sources in that order finds them all.
    """
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    turn = F.pmod(F.row_number().over(by_name) - 1, F.lit(len(weights)))
    df = sizes.withColumn("weight", F.get(F.array(*[F.lit(float(w)) for w in weights]), turn))
    df = df.withColumn("bound", most * F.col("source_size"))
    order = Window.orderBy((F.col("bound") / F.col("weight")).asc(), F.col("source").asc_nulls_last())
    before, rest = order.rowsBetween(Window.unboundedPreceding, -1), order.rowsBetween(0, Window.unboundedFollowing)
    everything = Window.partitionBy(F.lit(0))
    left = F.sum("source_size").over(everything) - F.coalesce(F.sum("bound").over(before), F.lit(0.0))
    df = df.withColumn("level", left / F.sum("weight").over(rest)).withColumn("turn", F.row_number().over(order))
    fits = F.col("level") * F.col("weight") <= F.col("bound")
    free = F.min(F.when(fits, F.struct("turn", "level"))).over(everything)["level"]
    target = F.least(F.col("bound"), F.coalesce(free * F.col("weight"), F.col("bound")))
    return df.select("source", "source_size", target.alias("target"))


def plan_mix(rows: DataFrame, weights: list[float], most: float) -> DataFrame:
    """For each source: size, target, complete epochs, and the last key taken once more.

    ``rows`` is a narrow, stored table of (source, size, key). A row belongs to the selection
    while at least half of it fits into the budget. Rows with equal keys share their fate.
    """
    sizes = rows.groupBy("source").agg(F.sum("size").alias("source_size"))
    plan = target_sizes(sizes, weights, most)
    epochs = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size") + 1e-12)).otherwise(0)
    plan = plan.withColumn("epochs", epochs.cast("long"))
    plan = materialize(plan.withColumn("budget", F.col("target") - F.col("epochs") * F.col("source_size")), "targets")

    slot = F.floor(RANGES * (1 - F.exp(-F.col("key")))).cast("int")
    by_source = lambda a, b: a["source"].eqNullSafe(b["source"])
    ranges = rows.groupBy("source", slot.alias("slot")).agg(F.sum("size").alias("range_size"))
    upto = Window.partitionBy("source").orderBy("slot")
    ranges = ranges.withColumn("before", F.sum("range_size").over(upto) - F.col("range_size"))
    last = ranges.join(plan.select("source", "budget"), by_source(ranges, plan)).drop(plan["source"])
    last = last.where("before < budget").groupBy("source").agg(F.max(F.struct("slot", "before", "budget")).alias("last"))

    inside = rows.withColumn("slot", slot)
    inside = inside.join(last, by_source(inside, last) & (inside["slot"] == last["last"]["slot"])).drop(last["source"])
    inside = inside.groupBy("source", "last", "key").agg(F.sum("size").alias("size"))
    running = F.sum("size").over(Window.partitionBy("source").orderBy("key"))
    fits = F.col("last.before") + running - F.col("size") / 2 <= F.col("last.budget")
    cut = inside.withColumn("fits", fits).groupBy("source").agg(
        F.max(F.when(F.col("fits"), F.col("key"))).alias("last_key"), F.min("key").alias("first_key")
    )
    # With no row of the last range taken, everything before that range still is.
    cut = cut.select("source", F.coalesce("last_key", F.col("first_key") - 1e-15 * F.greatest(F.col("first_key"), F.lit(1e-3))).alias("last_key"))
    return plan.join(cut, by_source(plan, cut), "left").drop(cut["source"]).drop("budget")


def mix_sources(
    rows: DataFrame, weights: list[float], size: Column, quality: Column, identity: list[str],
    most: float = 3.0, source: str = "source", seed: int = 11,
) -> DataFrame:
    """Add how often each row is taken: ``times``, with ``size``, ``source_size`` and ``target``.

    ``size`` and ``quality`` (a positive weight) are computed twice, so store them first where
    they are costly. Rows of size 0 may be taken or not. Rows equal in ``identity`` share their
    fate. Sources of size 0 have target 0, and null is a source like any other. Other columns
    stay; columns with the added names are replaced. Reruns agree, whatever the partitioning.
    """
    key = exponential_key([F.col(c) for c in identity], quality, seed)
    rows = rows.withColumns({"_size": size.cast("long"), "_key": key})
    slim = materialize(rows.select(F.col(source).alias("source"), F.col("_size").alias("size"), F.col("_key").alias("key")), "sizes")
    plan = materialize(plan_mix(slim, weights, most), "mix")
    plan = plan.select(F.col("source").alias("_source"), "source_size", "target", F.col("epochs").alias("_epochs"), F.col("last_key").alias("_last"))
    taken = rows.drop("size", "source_size", "target", "times").withColumnRenamed("_size", "size")
    taken = taken.join(small(plan, plan.count(), BROADCAST_SOURCES), F.col(source).eqNullSafe(F.col("_source")), "left")
    extra = F.coalesce((F.col("_key") <= F.col("_last")).cast("long"), F.lit(0))
    return taken.withColumn("times", F.col("_epochs") + extra).drop("_source", "_key", "_epochs", "_last")


def repeat_rows(mixed: DataFrame) -> DataFrame:
    """One row for each time a row is taken, without the columns of the mix."""
    copies = F.explode(F.expr("sequence(1L, times)"))
    return mixed.where("times > 0").withColumn("_copy", copies).drop("_copy", "size", "source_size", "target", "times")
