"""Sharding by a computable shuffle.

Every row gets a global number, and a Feistel permutation of all numbers says where it goes:
the remainder of its new number is the shard, the quotient the slot in it. Shards differ by
one row at most, slots have no gaps, and anyone who knows the number of rows and the seed can
compute where a row lies without reading the data.
"""

from __future__ import annotations

from math import isqrt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from salestream.llm.tables import materialize

ROUNDS = 6
#: Hash ranges that number their rows side by side.
RANGES = 4096


def quotient(x: Column, by: int) -> Column:
    """Whole quotient of non-negative numbers, exact beyond the 53 bits of a double."""
    return ((x - x % by) / F.lit(by).cast("decimal(20,0)")).cast("long")


def number_rows(df: DataFrame, order: list[Column], out: str) -> DataFrame:
    """Number all rows from 0 without gaps, by the hash of ``order`` and then by ``order``.

    Rows are numbered within hash ranges, and each range starts where the last one ends, so
    that no task sees all rows. Numbers do not depend on the partitioning. Rows that are equal
    in ``order`` are interchangeable.
    """
    df = df.withColumn("_hash", F.xxhash64(*order)).withColumn("_range", F.shiftrightunsigned("_hash", 52).cast("int"))
    sizes = df.groupBy("_range").agg(F.count("*").alias("_rows"))
    starts = sizes.select("_range", (F.sum("_rows").over(Window.orderBy("_range")) - F.col("_rows")).alias("_start"))
    place = F.row_number().over(Window.partitionBy("_range").orderBy("_hash", *order)) - 1
    numbered = df.withColumn("_place", place).join(F.broadcast(starts), "_range")  # at most RANGES rows
    return numbered.withColumn(out, F.col("_start") + F.col("_place")).drop("_hash", "_range", "_place", "_start")


def permute(number: Column, count: int, seed: int) -> Column:
    """A pseudo-random permutation of 0 .. count - 1.

    The numbers are laid out on a grid of nearly ``count`` cells, whose coordinates take turns
    in shifting each other by a hash. A result in one of the few cells beyond ``count`` goes
    through again (cycle walking). Chains of such cells can't be longer than their number,
    and beyond 64 steps their chance is below 1e-100 on any grid large enough to have them.
    """
    if count < 2:
        return F.lit(0).cast("long")
    width = isqrt(count - 1) + 1
    height = -(-count // width)

    def shift(name: str, other: str, size: int, r: int):
        return lambda p: F.struct(*[
            (F.pmod(p[c] + F.pmod(F.xxhash64(F.lit(seed), F.lit(r), p[other]), F.lit(size)), F.lit(size)) if c == name else p[c]).alias(c)
            for c in ("a", "b")
        ])

    def once(x: Column) -> Column:
        cell = F.struct((x % width).cast("long").alias("a"), quotient(x, width).cast("long").alias("b"))
        for r in range(ROUNDS):
            cell = F.transform(F.array(cell), shift("a", "b", width, r) if r % 2 == 0 else shift("b", "a", height, r))[0]
        return F.transform(F.array(cell), lambda p: p["a"] + p["b"] * width)[0]

    spare = min(width * height - count, 64)
    walked = once(number)
    if spare:
        walked = F.aggregate(F.sequence(F.lit(1), F.lit(spare)), walked, lambda x, _: F.when(x < count, x).otherwise(once(x)))
    return walked


def shard_rows(df: DataFrame, order: list[str], shards: int, seed: int = 5) -> DataFrame:
    """Add ``shard`` (0 to shards - 1) and ``slot`` (from 0, without gaps); keep all columns.

    ``order`` names columns that identify a row; rows equal in all of them are interchangeable.
    Columns named ``shard`` and ``slot`` are replaced. An empty table stays empty.
    """
    df = df.drop("shard", "slot")
    count = df.count()
    numbered = number_rows(df, [F.col(c) for c in order], "_number")
    moved = numbered.withColumn("_number", permute(F.col("_number"), count, seed))
    return moved.withColumns({
        "shard": (F.col("_number") % shards).cast("int"), "slot": quotient(F.col("_number"), shards),
    }).drop("_number")
