"""Ordered scans, connected components and basket mining against brute force on small built rows."""

from __future__ import annotations

import itertools
import random

import pytest
from pyspark.sql import functions as F

from tillstar.operators.graph import connected_components
from tillstar.plans.baskets import (
    approx_top_products,
    association_rules,
    frequent_itemsets,
    product_pair_counts,
    receipt_pairs,
    sample_receipts,
)


def test_connected_components(spark):
    # ids 1-2-3 chained through two e-mails, 4 alone, 5-6 sharing one, a long chain 10..30.
    links = [(1, "a"), (2, "a"), (2, "b"), (3, "b"), (4, "c"), (5, "d"), (6, "d")]
    links += [(i, f"chain{i}") for i in range(10, 31)] + [(i + 1, f"chain{i}") for i in range(10, 30)]
    got = {r.n: r.group_id for r in connected_components(spark.createDataFrame(links, "n bigint, e string"), "n", "e").collect()}
    assert got[1] == got[2] == got[3] == 1 and got[4] == 4 and got[5] == got[6] == 5
    assert all(got[i] == 10 for i in range(10, 31))


def test_connected_components_refuse_unsettled_labels(spark):
    links = [(i, f"chain{i}") for i in range(10, 31)] + [(i + 1, f"chain{i}") for i in range(10, 30)]
    with pytest.raises(RuntimeError, match="did not settle"):
        connected_components(spark.createDataFrame(links, "n bigint, e string"), "n", "e", max_rounds=1).collect()


def _baskets():
    rnd = random.Random(11)
    rows = []
    for r in range(1, 400):
        for p in rnd.sample(range(1, 12), rnd.randint(1, 5)):
            rows.append((r, p, 1, 1.0))
    rows += [(1, 1, 1, 1.0), (None, 3, 1, 1.0), (2, None, 1, 1.0), (999, None, 1, 1.0)]
    return rows


def test_frequent_itemsets_and_rules_brute_force(spark):
    rows = _baskets()
    items = spark.createDataFrame(rows, "transaction_id bigint, product_id bigint, quantity bigint, price double")
    sets = {}
    for r, p, _, _ in rows:
        if r is not None:
            sets.setdefault(r, set())
            if p is not None:
                sets[r].add(p)
    total = len(sets)
    counts = {}
    for s in sets.values():
        for k in (1, 2, 3):
            for c in itertools.combinations(sorted(s), k):
                counts[c] = counts.get(c, 0) + 1
    minimum = 0.05
    need = minimum * total
    expected = {c: n for c, n in counts.items() if n >= need - 1e-9}
    got = {tuple(r["items"]): r["receipts"] for r in frequent_itemsets(items, minimum).collect()}
    assert got == expected
    rules = {(tuple(r.antecedent), tuple(r.consequent)): r.confidence
             for r in association_rules(frequent_itemsets(items, minimum), 0.3).collect()}
    for s, n in expected.items():
        for k in range(1, len(s)):
            for a in itertools.combinations(s, k):
                c = tuple(x for x in s if x not in a)
                conf = n / expected[a]
                assert ((a, c) in rules) == (conf >= 0.3)


def test_receipt_pairs_of_a_large_receipt_in_chunks(spark):
    rows = [(1, p) for p in range(100, 150)] + [(2, 7), (2, 8), (3, 9)]
    got = sorted(tuple(r) for r in receipt_pairs(spark.createDataFrame(rows, "transaction_id bigint, product_id bigint"), 4)
                 .select("transaction_id", "product_a", "product_b").collect())
    want = sorted([(1, a, b) for a, b in itertools.combinations(range(100, 150), 2)] + [(2, 7, 8)])
    assert got == want


@pytest.mark.parametrize("chunk", [256, 3, 2])
def test_pair_counts_brute_force(spark, chunk):
    rows = _baskets()
    items = spark.createDataFrame(rows, "transaction_id bigint, product_id bigint, quantity bigint, price double")
    sets = {}
    for r, p, _, _ in rows:
        if r is not None and p is not None:
            sets.setdefault(r, set()).add(p)
    pairs = {}
    for s in sets.values():
        for c in itertools.combinations(sorted(s), 2):
            pairs[c] = pairs.get(c, 0) + 1
    got = {(r.product_a, r.product_b): r.receipts for r in product_pair_counts(items, 30, chunk).collect()}
    assert got == {c: n for c, n in pairs.items() if n >= 30}


def test_sample_is_reproducible_and_whole(spark):
    txns = spark.range(1, 20001).select(F.col("id").alias("transaction_id"))
    items = spark.range(1, 20001).select(F.col("id").alias("transaction_id"), F.lit(1).cast("bigint").alias("product_id"),
                                         F.lit(1).cast("bigint").alias("quantity"), F.lit(1.0).alias("price"))
    items = items.unionByName(items)
    a = sorted(r.transaction_id for r in sample_receipts(txns, items, 0.01, 7).collect())
    b = sorted(r.transaction_id for r in sample_receipts(txns, items.repartition(3), 0.01, 7).collect())
    assert a == b
    ids = set(a)
    assert all(a.count(i) == 2 for i in list(ids)[:20])
    assert abs(len(ids) - 200) <= 4 * (20000 * 0.01 * 0.99) ** 0.5


def test_products_always_sold_together_give_sets_up_to_the_size_only(spark):
    items = spark.createDataFrame([(r, p) for r in range(4) for p in range(25)], "transaction_id bigint, product_id bigint")
    sizes = [r["size"] for r in frequent_itemsets(items, 0.5).collect()]
    assert [sizes.count(k) for k in (1, 2, 3)] == [25, 300, 2300] and len(sizes) == 2625


def test_top_products_with_more_products_than_the_sketch_tracks(spark):
    # Products 0 to 9 have 2 % of the lines each; the others are all different.
    lines = spark.range(200_000).selectExpr("if(id % 5 = 0, id div 5 % 10, id + 100) as product_id")
    got = {r.product_id: r.est_lines for r in approx_top_products(lines, share=0.01, tracked=4000).collect()}
    assert set(got) == set(range(10)) and all(4000 - 0.001 * 200_000 <= n <= 4000 for n in got.values())
    assert approx_top_products(lines.limit(0)).collect() == []
