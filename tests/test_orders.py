"""Order quantities must cover the demand of a week they haven't seen, without too much left over."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tillstar.operators.incremental import all_sales_lines
from tillstar.plans.orders import order_quantities
from tillstar.schemas import SOURCES
from tillstar.sources.tables import read_table


@pytest.mark.parametrize("start", [dt.date(2026, 6, 6), dt.date(2026, 8, 1)])
def test_most_products_are_covered(spark, data_root, start):
    receipts, items, products = (read_table(spark, f"{data_root}/sf0.1", t) for t in ("transactions", "transaction_items", "products"))
    units = lambda a, b: all_sales_lines(receipts.where(F.col("transaction_date").between(a, b)), items).where("quantity > 0").groupBy("product_id").agg(F.sum("quantity").alias("n"))
    demand = dict(units(start, start + dt.timedelta(6)).collect())
    before = dict(units(start - dt.timedelta(90), start - dt.timedelta(1)).collect())
    orders = {r.product_id: r.order_quantity for r in order_quantities(receipts, items, products, start).collect()}
    covered = {p: demand.get(p, 0) <= q for p, q in orders.items()}
    best = sorted(orders, key=lambda p: -before.get(p, 0))[:len(orders) // 10]
    figures = (sum(covered.values()) / len(covered), sum(covered[p] for p in best) / len(best), sum(orders.values()) / sum(demand.values()))
    print(start, figures)
    assert len(orders) == products.count() and 0.85 <= figures[0] <= 0.95 and figures[1] >= 0.8 and figures[2] <= 1.8


def test_later_and_undated_sales_and_returns_have_no_influence(spark):
    start = dt.date(2026, 8, 1)
    days = [*(start - dt.timedelta(7 * w + 1) for w in range(21)), start, None]
    receipts = spark.createDataFrame([(n, 1, d) for n, d in enumerate(days)], SOURCES["transactions"])
    items = spark.createDataFrame([(n, 1, 5 if n < 21 else 900, 1.0) for n in range(23)] + [(0, 1, -3, 1.0), (0, None, 7, 1.0), (0, 1, None, 1.0)], SOURCES["transaction_items"])
    products = spark.createDataFrame([(1, "a", "x", 1.0), (2, None, None, None)], SOURCES["products"])
    ordered = lambda r: dict(order_quantities(r, items, products, start).collect())
    assert ordered(receipts) == {1: 5, 2: 0} and ordered(receipts.where("false")) == {1: 0, 2: 0}
    assert order_quantities(receipts, items, products.where("false"), start).collect() == []
