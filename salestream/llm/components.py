"""Connected components of a graph whose links are rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salestream.llm.tables import materialize


def star(links: DataFrame, larger: bool) -> DataFrame:
    """Hang the larger (or the smaller) neighbours of each node on its smallest neighbour."""
    both = links.select(F.col("a").alias("u"), F.col("b").alias("v"))
    if larger:
        both = both.unionByName(links.select(F.col("b").alias("u"), F.col("a").alias("v")))
    else:
        both = links.select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v"))
    least = both.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("m"))
    joined = both.join(least, "u")
    moved = joined.where("v > u").select("v", "m") if larger else joined.select("v", "m").unionByName(least.select(F.col("u").alias("v"), "m"))
    return moved.where("v <> m").select(F.col("v").alias("a"), F.col("m").alias("b")).distinct()


def components(links: DataFrame) -> DataFrame:
    """The smallest node each linked node can reach: (node, root). ``links`` has (a, b).

    Large and small stars take turns until nothing changes, which takes a number of steps that
    grows with the logarithm of the graph. A node with very many links is never one task's
    work: minima are combined before they are shuffled, and the joins can be split.
    """
    links, before = materialize(links.where("a <> b").select("a", "b").distinct(), "links"), None
    while True:
        mark = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if mark == before:
            return links.select(F.col("a").alias("node"), F.col("b").alias("root"))
        before = mark
        links = materialize(star(star(links, True), False), "links")
