"""Keyed upsert and the fact guard, on small made-up tables."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tillstar.operators.incremental import FACT_COLUMNS, fact_candidates, new_fact_rows
from tillstar.operators.upsert import AmbiguousMergeError, ambiguous_keys, upsert, upsert_outcomes
from tillstar.plans.load import load_fact_sales, upsert_dimensions
from tillstar.plans.warehouse import Warehouse
from tillstar.schemas import DIM_DATES

KV = "k bigint, v string"

CASES = [
    ([(1, "a"), (2, "b")], [(1, "x"), (3, "c")], [(1, "x"), (2, "b"), (3, "c")]),
    ([(1, "a")], [(1, None)], [(1, None)]),
    ([(None, "a")], [(None, "b")], [(None, "a"), (None, "b")]),
    ([(1, "a")], [(2, "x"), (2, "y")], [(1, "a"), (2, "x"), (2, "y")]),
    ([(1, "a"), (1, "b")], [(1, "x")], [(1, "x"), (1, "x")]),
]


@pytest.mark.parametrize("small", [True, False])
@pytest.mark.parametrize("target,source,expected", CASES)
def test_upsert_cases(spark, target, source, expected, small):
    t = spark.createDataFrame(target, KV)
    s = spark.createDataFrame(source, KV)
    got = sorted(upsert(t, s, "k", small=small).collect(), key=lambda r: (r.k is None, r.k, r.v or ""))
    assert [tuple(r) for r in got] == sorted(expected, key=lambda r: (r[0] is None, r[0], r[1] or ""))


def test_ambiguous_merge_refused(spark):
    t = spark.createDataFrame([(1, "a")], KV)
    s = spark.createDataFrame([(1, "x"), (1, "y"), (2, "z"), (2, "w")], KV)
    assert [tuple(r) for r in ambiguous_keys(s, t, "k").collect()] == [(1, 2)]
    with pytest.raises(AmbiguousMergeError):
        upsert(t, s, "k")


def test_upsert_outcomes(spark):
    t = spark.createDataFrame([(1, "a"), (2, "b"), (3, "c")], KV)
    s = spark.createDataFrame([(1, "a"), (2, "z"), (4, "d"), (None, "n")], KV)
    got = {r.outcome: r.row_count for r in upsert_outcomes(t, s, "k").collect()}
    assert got == {"unchanged": 1, "changed": 1, "kept": 1, "inserted": 2}


def test_failed_upsert_leaves_dimension(spark):
    wh = Warehouse.fresh(spark)
    wh.create()
    wh.replace_dimension("dim_dates", spark.createDataFrame([(1, dt.date(2025, 1, 1))], DIM_DATES))
    source = spark.createDataFrame([(1, dt.date(2025, 1, 2)), (1, dt.date(2025, 1, 3))], DIM_DATES)
    with pytest.raises(AmbiguousMergeError):
        upsert_dimensions(wh, {"dim_dates": source})
    assert [tuple(r) for r in wh.table("dim_dates").collect()] == [(1, dt.date(2025, 1, 1))]


def test_fact_load_reruns(spark):
    """Two loads of the same batch: repeats enter once per load, a NULL-holding row on every load."""
    txns = spark.createDataFrame([(1, 10), (2, 20), (3, None), (4, 40)], "transaction_id bigint, customer_id bigint")
    items = spark.createDataFrame(
        [(1, 100, 2, 5.0), (1, 101, 3, 2.5), (1, 101, 3, 2.5), (2, 100, 4, 5.0), (3, 100, 1, 5.0), (9, 100, 1, 5.0)],
        "transaction_id bigint, product_id bigint, quantity bigint, price double")
    wh = Warehouse.fresh(spark)
    wh.create()
    seed = spark.createDataFrame([(1, 10, 100, 2, 5.0), (2, 20, 100, 1, 5.0)], ",".join(
        f"{c} {'double' if c == 'total_price' else 'bigint'}" for c in FACT_COLUMNS))
    wh.append_fact(seed, dt.date(2025, 1, 1))
    day = dt.date(2025, 1, 2)
    load_fact_sales(spark, wh, txns, items, day)
    assert wh.table("fact_sales").count() == 6
    load_fact_sales(spark, wh, txns, items, day)
    assert wh.table("fact_sales").count() == 7
    rows = wh.table("fact_sales").where(F.col("transaction_id") == 1).collect()
    assert sorted(r.total_price for r in rows) == [2.5, 2.5, 5.0]


def test_fact_guard_plain_equality(spark):
    cand = spark.createDataFrame([(1, None, 5, 1, 1.0), (2, 3, 5, 1, 1.0)], "transaction_id bigint, customer_id bigint, "
                                 "product_id bigint, quantity bigint, total_price double")
    assert new_fact_rows(cand, cand).count() == 1


def test_fact_candidates_multiply(spark):
    txns = spark.createDataFrame([(1, 10), (1, 10)], "transaction_id bigint, customer_id bigint")
    items = spark.createDataFrame([(1, 5, 1, 2.0)] * 3 + [(None, 5, 1, 2.0)],
                                  "transaction_id bigint, product_id bigint, quantity bigint, price double")
    assert fact_candidates(txns, items).count() == 6
