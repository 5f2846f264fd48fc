"""Products that the same customers buy."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from salestream.plans.ledger import merged_ledger
from salestream.session import new_work_dir
from salestream.sinks.tables import write_version

#: A customer's products are paired in blocks of about so many.
BLOCK_PRODUCTS = 1000


def count_shared_customers(bought: DataFrame, block_products: int = BLOCK_PRODUCTS) -> DataFrame:
    """(one, other, customers) for each two products with customers in common, ``one`` before ``other``.

    ``bought`` has distinct (customer_id, product_id). A reseller may buy the whole range. Such a
    customer's products are dealt into blocks and each two blocks meet under a key of their own, so
    that no task has to pair all of them. Pairs are counted before they are shuffled.
    """
    blocks = bought.groupBy("customer_id").agg(F.ceil(F.count("*") / block_products).alias("blocks"))
    dealt = bought.join(blocks, "customer_id").withColumn("own", F.pmod(F.xxhash64("product_id"), F.col("blocks")))
    met = dealt.withColumn("met", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)))
    left = met.select("customer_id", F.col("own").alias("a"), F.col("met").alias("b"), F.col("product_id").alias("one"))
    right = met.select("customer_id", F.col("met").alias("a"), F.col("own").alias("b"), F.col("product_id").alias("other"))
    pairs = left.join(right, ["customer_id", "a", "b"]).where("one < other")
    return pairs.groupBy("one", "other").agg(F.count("*").alias("customers"))


def rank_companions(transactions: DataFrame, work_dir: str, most: int = 10, least_customers: int = 2) -> DataFrame:
    """For each product, the ``most`` others that it shares the most customers with.

    Among equals, the product with fewer buyers comes first. ``lift`` says how many times more
    customers two products share than if customers chose them independently.
    """
    bought = transactions.where("customer_id is not null and product_id is not null").select("customer_id", "product_id").distinct()
    bought = transactions.sparkSession.read.schema(bought.schema).parquet(write_version(bought, work_dir, "bought", 1))
    n = bought.select("customer_id").distinct().count()
    buyers = bought.groupBy("product_id").agg(F.count("*").alias("buyers"))
    side = lambda product: F.struct(F.col(product).alias("product_id"), F.col(f"{product}_buyers").alias("buyers"))
    named = lambda product: buyers.select(F.col("product_id").alias(product), F.col("buyers").alias(f"{product}_buyers"))
    pairs = count_shared_customers(bought).where(F.col("customers") >= least_customers).join(named("one"), "one").join(named("other"), "other")
    both = F.array(F.struct(side("one").alias("a"), side("other").alias("b")), F.struct(side("other").alias("a"), side("one").alias("b")))
    ways = pairs.select("customers", F.inline(both))
    best = Window.partitionBy("a.product_id").orderBy(F.desc("customers"), "b.buyers", "b.product_id")
    lift = F.col("customers").cast("double") * n / (F.col("a.buyers").cast("double") * F.col("b.buyers"))
    return ways.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= most).select(
        F.col("a.product_id").alias("product_id"), "rank", F.col("b.product_id").alias("other_product_id"), "customers", lift.alias("lift")
    )


def products_bought_together(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """The ten products that most customers of each product also bought."""
    return rank_companions(merged_ledger(spark, base_dir), out_dir or new_work_dir(spark, "baskets"))
