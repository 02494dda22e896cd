"""Basket analysis and sketches over the sales lines.

Frequent product sets grow level by level from frequent products and pairs.
Pairs come from a self-join of (receipt, product) restricted to products that
can reach the minimum; a very large receipt is paired in chunks, in many
tasks.  The sketches (frequent items, quantiles) are partial aggregates
merged after the shuffle.
"""

from __future__ import annotations

import math
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillstar.functions.text import normalise_label
from tillstar.session import fits_broadcast, maybe_broadcast, shared_root


def receipt_items(items: DataFrame) -> DataFrame:
    """One row per distinct (receipt, product), NULLs dropped."""
    return items.select("transaction_id", "product_id").where(
        F.col("transaction_id").isNotNull() & F.col("product_id").isNotNull()).distinct()


def frequent_itemsets(items: DataFrame, min_support: float = 0.005, max_size: int = 3) -> DataFrame:
    """Product sets of up to ``max_size`` bought together in at least ``min_support`` of receipts.

    Receipts are the distinct non-NULL transaction_ids of the lines; a receipt's
    set is its distinct non-NULL products.  Output: items (ascending),
    size, receipts, support.

    Sets grow by one product at a time and only frequent ones are extended, so
    nothing larger than ``max_size`` is ever enumerated and no receipt is
    gathered into one row.  Each size's counts are stored.
    """
    shared_root(items.sparkSession)
    receipts = items.select("transaction_id").where(F.col("transaction_id").isNotNull()).distinct()
    total = receipts.count()  # a receipt without any non-NULL product counts here, never in a set
    need = max(1, math.ceil(min_support * total - 1e-9))
    bought = receipt_items(items).checkpoint()

    def frequent(held: DataFrame) -> DataFrame:
        return held.groupBy("items").agg(F.count(F.lit(1)).alias("receipts")).where(F.col("receipts") >= need).checkpoint()

    sets = [frequent(bought.select(F.array("product_id").alias("items")))]
    kept = bought.join(maybe_broadcast(sets[0].select(F.col("items")[0].alias("product_id"))), "product_id", "left_semi")
    held = None  # the sets of the last size in each receipt
    for size in range(2, max_size + 1):
        if held is None:
            held = receipt_pairs(kept).select("transaction_id", F.array("product_a", "product_b").alias("items"))
        else:
            begins, last = F.slice("items", 1, size - 2).alias("begins"), F.element_at("items", -1)
            wider = sets[-1].select("items", begins, last.alias("last")).join(
                sets[-1].select(begins, last.alias("product_id")), "begins").where(F.col("last") < F.col("product_id"))
            held = held.join(maybe_broadcast(wider.select("items", "product_id")), "items").join(
                kept, ["transaction_id", "product_id"]).select("transaction_id", F.concat("items", F.array("product_id")).alias("items"))
        sets.append(frequent(held))
    found = reduce(DataFrame.unionByName, sets)
    return found.select("items", F.size("items").cast("int").alias("size"), "receipts", (F.col("receipts") / F.lit(total)).alias("support"))


def association_rules(itemsets: DataFrame, min_confidence: float = 0.2) -> DataFrame:
    """Rules A -> S minus A from frequent sets S of size 2 or 3, with confidence and lift.

    ``itemsets`` is the output of :func:`frequent_itemsets`; every subset of a
    frequent set is frequent, so antecedent and consequent supports are
    looked up in it with joins, broadcast when the measured sets fit.
    """
    sets = itemsets.where(F.col("size") >= 2).select(F.col("items").alias("s_items"), F.col("receipts").alias("s_n"))
    # every non-empty proper subset of a set, as a bit mask over its positions
    masks = sets.select("s_items", "s_n", F.explode(F.expr("sequence(1, shiftleft(1, size(s_items)) - 2)")).alias("mask"))

    def chosen(bit: int):
        return F.expr(f"filter(s_items, (x, i) -> shiftright(mask, i) % 2 = {bit})")

    rules = masks.select("s_items", "s_n", chosen(1).alias("antecedent"), chosen(0).alias("consequent"))
    support = itemsets.select(F.col("items").alias("k"), F.col("receipts").alias("k_n"), F.col("support").alias("k_s"))
    a = support.select(F.col("k").alias("antecedent"), F.col("k_n").alias("a_n"))
    c = support.select(F.col("k").alias("consequent"), F.col("k_s").alias("c_support"))
    small = fits_broadcast(support)
    out = rules.join(maybe_broadcast(a, small), "antecedent").join(maybe_broadcast(c, small), "consequent")
    confidence = F.col("s_n") / F.col("a_n")
    return out.select(
        "antecedent", "consequent", F.col("s_n").alias("receipts"), confidence.alias("confidence"),
        (confidence / F.col("c_support")).alias("lift"),
    ).where(F.col("confidence") >= min_confidence)


def receipt_pairs(receipt_products: DataFrame, chunk: int = 256, line_counts: DataFrame | None = None) -> DataFrame:
    """Every unordered pair of distinct products of a receipt, once: transaction_id, product_a < product_b.

    ``receipt_products`` holds distinct (transaction_id, product_id) rows.  A
    receipt of ``k`` products is cut into ``ceil(k / chunk)`` chunks by a hash
    of the product id, and each pair of chunks is its own join group, so a
    receipt with very many products spreads its pairs over many tasks instead
    of producing them all in the one task that holds it.  A receipt of at most
    ``chunk`` products is one chunk and one group, as in a plain self-join.
    ``line_counts`` (transaction_id, ``_k``) may give any upper bound of each
    receipt's product count, such as its raw line count: the chunks only have
    to be the same for all rows of a receipt.
    """
    if line_counts is None:
        line_counts = receipt_products.groupBy("transaction_id").agg(F.count(F.lit(1)).alias("_k"))
    # only receipts over ``chunk`` products get several chunks; they are at most lines / chunk receipts,
    # and their list is broadcast when measured small, so other rows are not shuffled to learn their size
    large = (line_counts.where(F.col("_k") > chunk)
             .select("transaction_id", F.ceil(F.col("_k") / F.lit(chunk)).cast("int").alias("_m")))
    tagged = receipt_products.join(maybe_broadcast(large), "transaction_id", "left").withColumn(
        "_m", F.coalesce(F.col("_m"), F.lit(1))).withColumn(
        "_c", F.pmod(F.xxhash64("product_id"), F.col("_m")).cast("int"))
    # chunk c meets every chunk d >= c: its rows go left to groups (c, d) and right to groups (d', c), d' <= c
    left = tagged.select("transaction_id", F.col("product_id").alias("_x"), F.col("_c").alias("_ca"),
                         F.explode(F.sequence(F.col("_c"), F.col("_m") - 1)).alias("_cb"))
    right = tagged.select("transaction_id", F.col("product_id").alias("_y"), F.col("_c").alias("_cb"),
                          F.explode(F.sequence(F.lit(0), F.col("_c"))).alias("_ca"))
    met = left.join(right, ["transaction_id", "_ca", "_cb"])
    # within one chunk both orders meet, keep one; across chunks each pair meets once, in either order
    return met.where((F.col("_ca") < F.col("_cb")) | (F.col("_x") < F.col("_y"))).select(
        "transaction_id", F.least("_x", "_y").alias("product_a"), F.greatest("_x", "_y").alias("product_b"))


def product_pair_counts(items: DataFrame, min_receipts: int = 20, chunk: int = 256) -> DataFrame:
    """Pairs of products in at least ``min_receipts`` receipts, with lift.

    Only products themselves in ``min_receipts`` receipts can form such a
    pair, so the pairing is restricted to them first; receipts with more than
    ``chunk`` such products are paired in chunks (see :func:`receipt_pairs`).
    """
    ri = receipt_items(items)
    total = items.select("transaction_id").where(F.col("transaction_id").isNotNull()).distinct().count()
    per_product = ri.groupBy("product_id").agg(F.count(F.lit(1)).alias("n"))
    shared_root(items.sparkSession)
    frequent = per_product.where(F.col("n") >= min_receipts).checkpoint()
    small = fits_broadcast(frequent)
    kept = ri.join(maybe_broadcast(frequent.select("product_id"), small), "product_id", "left_semi")
    lines = items.where(F.col("transaction_id").isNotNull()).groupBy("transaction_id").agg(
        F.count(F.lit(1)).alias("_k"))
    pairs = receipt_pairs(kept, chunk, lines)
    counts = pairs.groupBy("product_a", "product_b").agg(F.count(F.lit(1)).alias("receipts")).where(
        F.col("receipts") >= min_receipts)
    na = frequent.select(F.col("product_id").alias("product_a"), F.col("n").alias("n_a"))
    nb = frequent.select(F.col("product_id").alias("product_b"), F.col("n").alias("n_b"))
    out = counts.join(maybe_broadcast(na, small), "product_a").join(maybe_broadcast(nb, small), "product_b")
    return out.select("product_a", "product_b", "receipts",
                      (F.col("receipts") * F.lit(float(total)) / (F.col("n_a") * F.col("n_b"))).alias("lift"))


def sample_receipts(transactions: DataFrame, items: DataFrame, fraction: float = 0.01, seed: int = 42) -> DataFrame:
    """A reproducible uniform sample of receipts with all their lines.

    A receipt is in the sample when a hash of its id and the seed falls below
    ``fraction``; the verdict depends on nothing else, so reruns, other
    partitionings and retried tasks agree.
    """
    bucket = F.pmod(F.xxhash64(F.col("transaction_id"), F.lit(seed)), F.lit(1 << 53)) / F.lit(float(1 << 53))
    chosen = transactions.select("transaction_id").where(F.col("transaction_id").isNotNull()).where(
        bucket < fraction).distinct()
    return items.join(maybe_broadcast(chosen), "transaction_id", "left_semi").select(
        "transaction_id", "product_id", "quantity", "price")


def approx_top_products(items: DataFrame, share: float = 0.005, tracked: int = 20_000) -> DataFrame:
    """Products on at least ``share`` of the lines, with an estimate of their line counts.

    One pass: each task keeps a sketch of at most ``tracked`` products, however many there are, and the
    sketches are merged.  A sketch counts a product's lines at most ``3.5 / tracked`` of all lines too
    high and never too low.  So no product is missed, and with that error taken off, the estimate
    is at most the true count.  A product just below ``share``, by less than the error, may be listed.
    """
    error = 3.5 / tracked
    most = math.ceil(1 / (share - error))  # so many products can reach the share
    found = items.where(F.col("product_id").isNotNull()).agg(
        F.count(F.lit(1)).alias("lines"), F.expr(f"approx_top_k(product_id, {most}, {tracked})").alias("top"))
    return found.select("lines", F.explode("top").alias("t")).where(F.col("t.count") >= F.col("lines") * share).select(
        F.col("t.item").alias("product_id"), (F.col("t.count") - F.floor(F.col("lines") * error)).cast("long").alias("est_lines"))


def approx_line_value_quantiles(items: DataFrame, products: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate quartiles and 99th percentile of line amounts per normalised category."""
    catalog = products.select("product_id", normalise_label(F.col("category")).alias("category"))
    lines = items.where(F.col("price").isNotNull()).select("product_id", "price").join(
        maybe_broadcast(catalog), "product_id", "left")
    q = F.percentile_approx("price", [0.25, 0.5, 0.75, 0.99], accuracy)
    return lines.groupBy("category").agg(F.count(F.lit(1)).alias("lines"), q.alias("_q")).select(
        "category", "lines", *[F.col("_q")[i].alias(n) for i, n in enumerate(("q25", "q50", "q75", "q99"))])
