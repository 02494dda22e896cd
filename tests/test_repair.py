"""Repairing loaded sales on made-up rows, and dimension blocks of widely spaced keys."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from tillstar.plans import warehouse
from tillstar.plans.load import upsert_dimensions
from tillstar.plans.repair import dated_fact_rows, day_digests, repair_fact_sales
from tillstar.plans.warehouse import Warehouse
from tillstar.schemas import SOURCES


def test_changed_days_are_replaced_and_others_left_alone(spark):
    day = lambda d: dt.date(2025, 9, d)
    receipts = spark.createDataFrame([(1, 5, day(1)), (2, None, day(2)), (3, 5, day(3)), (3, 5, day(4)), (4, 5, None), (6, 6, day(6))], SOURCES["transactions"])
    items = spark.createDataFrame([(1, 1, 1, 2.0), (1, 1, 1, 2.0), (2, 1, None, 3.0), (3, 2, 1, 1.0), (4, 1, 1, 1.0), (6, 1, 1, 1.0)], SOURCES["transaction_items"])
    wh = Warehouse.fresh(spark)
    wh.create()
    loaded = [(1, 5, 1, 1, 2.0, day(1)),  # once instead of twice
              (2, None, 1, None, 3.0, day(2)),  # equal
              (3, 5, 2, 9, 1.0, day(3)),  # corrected since; day 4 and 6 are missing
              (9, 5, 2, 1, 1.0, day(5))]  # gone from the source
    spark.createDataFrame(loaded, dated_fact_rows(receipts, items).schema).write.insertInto(wh.name("fact_sales"))
    files = lambda: {r[0] for r in spark.table(wh.name("fact_sales")).where(F.col("load_date") == day(2)).select("_metadata.file_path").collect()}
    before = files()
    assert repair_fact_sales(wh, receipts, items) == [day(1), day(3), day(4), day(5), day(6)]
    rows = lambda df: sorted(map(str, df.collect()))
    assert rows(spark.table(wh.name("fact_sales"))) == rows(dated_fact_rows(receipts, items))
    assert files() == before and wh.fact_days() == {day(d) for d in (1, 2, 3, 4, 6)}
    assert repair_fact_sales(wh, receipts, items) == []


def test_days_are_compared_without_shuffling_their_rows(spark):
    days = {1: [(1, None), (2, 3), (2, 3)], 2: [(2, 3), (1, None), (2, 3)], 3: [(None, 1), (2, 3), (2, 3)], 4: [(1, None), (2, 3)], 5: [(1, None), (1, None), (2, 3)]}
    digests = day_digests(spark.createDataFrame([(d, *r) for d, rows in days.items() for r in rows], "day int, a long, b long"), "day")
    assert "hashpartitioning(day" in (plan := digests._jdf.queryExecution().executedPlan().toString()) and plan.count("Exchange") == 1
    found = {r.day: r.digest for r in digests.collect()}
    assert found[1] == found[2] and len(set(found.values())) == 4


def test_widely_spaced_keys_share_few_blocks(spark, monkeypatch):
    monkeypatch.setattr(warehouse, "MAX_BLOCKS", 10)
    wh = Warehouse.fresh(spark)
    wh.create()
    schema = wh.table("dim_products").schema
    made = lambda ids, name: spark.createDataFrame([(i, name, "x", 1.0) for i in ids], schema)
    spaced = [i << 30 for i in range(-5, 60)]
    upsert_dimensions(wh, {"dim_products": made([*spaced, None], "old")})
    upsert_dimensions(wh, {"dim_products": made([*spaced[::2], 7], "new")})
    assert spark.sql(f"SHOW PARTITIONS {wh.name('dim_products')}").count() <= 11
    got = {r.product_id: r.product_name for r in wh.table("dim_products").collect()}
    assert got == {i: "new" if i in spaced[::2] or i == 7 else "old" for i in [*spaced, 7, None]}
    assert wh.table("dim_products").count() == len(spaced) + 2
