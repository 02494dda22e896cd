"""Receipts stored more than once, on made-up rows."""

from __future__ import annotations

import datetime as dt

from tillstar.plans.quality import conflicting_transaction_dates
from tillstar.schemas import SOURCES


def test_only_repeated_receipts_are_compared(spark):
    one, two = dt.date(2025, 9, 1), dt.date(2025, 9, 2)
    rows = [(1, 5, one), (2, 5, one), (2, 5, two), (3, 5, one), (3, None, one), (4, None, None), (4, None, None), (5, 5, one), (5, 6, one), (6, 5, None), (6, 5, one), (6, 5, one)]
    found = conflicting_transaction_dates(spark.createDataFrame(rows, SOURCES["transactions"]))
    assert "Expand" not in found._jdf.queryExecution().executedPlan().toString()  # it would hold each row several times
    assert {r[0]: tuple(r[1:]) for r in found.collect()} == {
        2: (2, 2, one, two, True), 3: (2, 1, one, one, True), 4: (2, 0, None, None, False), 5: (2, 1, one, one, True), 6: (3, 1, one, one, False)}
