"""Products bought together, against counting every customer's pairs one by one."""

import collections
import itertools

import pytest

from salestream.plans import baskets, ledger


def companions(bought, most=10):
    """Ranked rows by product, from (customer, product) pairs."""
    products, buyers, shared = collections.defaultdict(set), collections.Counter(), collections.Counter()
    for customer, product in set(bought):
        products[customer].add(product)
        buyers[product] += 1
    for own in products.values():
        shared.update(itertools.permutations(own, 2))
    ranked = collections.defaultdict(list)
    for (a, b), n in sorted(shared.items(), key=lambda x: (-x[1], buyers[x[0][1]], x[0][1].encode())):
        if n > 1 and len(ranked[a]) < most:
            ranked[a].append((len(ranked[a]) + 1, b, n, pytest.approx(n * len(products) / (buyers[a] * buyers[b]))))
    return {(a, row[0]): row[1:] for a, rows in ranked.items() for row in rows}


def test_products_bought_together(spark, sf001):
    rows = ledger.merged_ledger(spark, sf001).where("customer_id is not null and product_id is not null").select("customer_id", "product_id").collect()
    found = {tuple(r)[:2]: tuple(r)[2:] for r in baskets.products_bought_together(spark, sf001).collect()}
    assert found == companions(map(tuple, rows)) and found


def test_a_customer_of_many_blocks_loses_no_pair(spark):
    """Purchases made up for the test; one customer bought everything."""
    bought = [("all", f"p{i}") for i in range(60)] + [(f"c{i}", f"p{i * k % 60}") for i in range(30) for k in (1, 7)]
    table = spark.createDataFrame(sorted(set(bought)), "customer_id string, product_id string")
    few, many = (sorted(map(tuple, baskets.count_shared_customers(table, size).collect())) for size in (1000, 7))
    assert few == many and len(few) == 60 * 59 // 2


def test_missing_customers_and_products_count_for_nothing(spark, tmp_path):
    rows = [(None, "a"), (None, "b"), ("x", None), ("x", "a"), ("x", "a"), ("x", "b"), ("y", "a"), ("y", "b"), ("z", "a")]
    found = baskets.rank_companions(spark.createDataFrame(rows, "customer_id string, product_id string"), str(tmp_path)).collect()
    assert {tuple(r)[:4] for r in found} == {("a", 1, "b", 2), ("b", 1, "a", 2)}
    assert all(r.lift == 1.0 for r in found)
