"""The wide sales table on made-up rows: past cities, undated and anonymous sales, repeated products, campaign borders."""

from __future__ import annotations

import datetime as dt

from tillstar.plans.mart import sales_mart
from tillstar.schemas import SOURCES


def test_lines_keep_their_number_and_take_the_state_of_their_day(spark):
    day = lambda m, d: dt.date(2025, m, d)
    table = lambda name, rows: spark.createDataFrame(rows, SOURCES[name])
    customers = table("customers", [(5, "A", "a@x", "Old", "02/01/2025"), (5, "A", "a@x", "New", "03/01/2025"), (5, "A", "a@x", "Older", "soon"), (6, "B", None, "Only", "12/01/2025"), (None, "C", None, "None", None)])
    products = table("products", [(1, "bag", "x", 0.1), (1, "bag", "y", 0.1), (2, None, None, None)])
    campaigns = table("marketing_campaigns", [(1, "a", day(2, 1), day(2, 28), "x"), (2, "b", day(2, 28), None, "x"), (3, "c", day(3, 5), day(3, 1), "x"), (4, "d", None, None, "x")])
    receipts = [(1, 5, day(1, 1)), (2, 5, day(2, 28)), (3, 5, day(3, 1)), (4, 5, None), (5, 6, day(1, 1)), (6, None, day(3, 1)), (7, 9, day(3, 1)), (7, 9, day(3, 1)), (None, 5, day(3, 1))]
    items = [(i, 1, 1, 2.0) for i in range(1, 8)] + [(1, 2, None, None), (1, 3, 1, 1.0), (1, None, 1, 1.0), (None, 1, 1, 1.0), (99, 1, 1, 1.0)]
    got = sales_mart(table("transactions", receipts), table("transaction_items", items), customers, products, campaigns).collect()
    assert sorted((r.transaction_id, r.city, r.campaigns) for r in got if r.product_id == 1 and r.transaction_id < 6) == [
        (1, "Older", 0), (2, "Old", 2), (3, "New", 1), (4, "New", 0), (5, "Only", 0)]
    assert [(r.transaction_id, r.city) for r in got if r.transaction_id > 5].count((7, None)) == 2 and len(got) == 11
    assert {(r.product_id, r.product_name, r.category) for r in got} == {(1, "bag", "y"), (2, None, None), (3, None, None), (None, None, None)}
