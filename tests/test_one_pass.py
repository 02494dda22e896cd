"""The one-pass backfill reaches the warehouse of daily replay, refusals included."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from tests.conftest import same_rows
from tillstar.plans.load import backfill_range, daily_load
from tillstar.plans.one_pass import backfill_one_pass
from tillstar.plans.warehouse import Warehouse
from tillstar.schemas import SOURCES, WAREHOUSE_TABLES
from tillstar.sources.tables import ParquetSource

D = dt.date


def _same_warehouse(a: Warehouse, b: Warehouse) -> None:
    for table in WAREHOUSE_TABLES:
        problem = same_rows([tuple(r) for r in a.table(table).collect()], [tuple(r) for r in b.table(table).collect()])
        assert problem is None, f"{table}: {problem}"


def _both(spark, folder, first, last, daily=None, once=None):
    src = ParquetSource(spark, folder)
    daily, once = daily or Warehouse.fresh(spark), once or Warehouse.fresh(spark)
    replay = backfill_range(spark, src, daily, first, last)
    single = backfill_one_pass(spark, src, once, first, last)
    assert single.loaded == replay.loaded
    assert single.failed_day == replay.failed_day
    _same_warehouse(daily, once)
    return replay, single


@pytest.mark.parametrize("first,last", [(D(2025, 9, 1), D(2025, 9, 8)), (D(2025, 9, 15), D(2025, 9, 17))])
def test_equals_daily_replay_on_odd_tables(spark, data_root, first, last):
    # receipts repeated on one day, receipts on two days, and one on both (9/16 twice, 9/17 once)
    replay, _ = _both(spark, os.path.join(data_root, "odd"), first, last)
    assert replay.failed_day is None


def test_equals_daily_replay_on_smallest_tables(spark, small):
    _both(spark, small, D(2025, 9, 1), D(2025, 9, 6))


def _write_sources(spark, folder, customers, products, transactions):
    # made-up rows for the test: repeated keys, NULL keys, updates on later days
    items = [(100, 10, 1, 1.0), (101, 11, 2, 3.0), (102, 10, 1, 1.0), (None, 10, 1, 1.0), (103, 11, 1, 3.0)]
    campaigns = [(7, "spring", D(2025, 9, 1), D(2025, 9, 30), "web"),
                 (7, "spring again", D(2025, 9, 3), D(2025, 9, 30), "mail"),
                 (None, "unnamed", D(2025, 9, 2), None, None)]
    tables = {"customers": customers, "products": products, "transactions": transactions,
              "transaction_items": items, "marketing_campaigns": campaigns}
    for name, rows in tables.items():
        spark.createDataFrame(rows, SOURCES[name]).coalesce(1).write.parquet(f"{folder}/{name}.parquet")


BASE_CUSTOMERS = [
    (1, "Ann", "ann@example.com", "Oslo", "09/01/2025"),
    (1, "Ann B", "annb@example.com", None, "09/03/2025"),
    (2, "Bo", "bo@example.com", "Rome", "09/02/2025"),
    (2, "Bo", "bo@example.com", "Rome", "09/02/2025"),
    (2, "Bo C", None, "Nice", "09/04/2025"),
    (None, "Nobody", None, None, "09/02/2025"),
    (3, "Cy", "cy@example.com", "Lima", "9/2/2025"),
    (4, "Di", "di@example.com", "Kyiv", None),
]
BASE_PRODUCTS = [(10, "pen", "office", 1.0), (None, "loose", "misc", 2.0), (11, "ink", "office", 3.0)]
BASE_TRANSACTIONS = [
    (100, 1, D(2025, 9, 1)), (100, 1, D(2025, 9, 2)), (101, 2, D(2025, 9, 2)), (101, 2, D(2025, 9, 2)),
    (102, None, D(2025, 9, 3)), (103, 1, D(2025, 9, 9)), (None, 2, D(2025, 9, 2)),
]

CASES = {
    "updates_and_null_keys": (BASE_CUSTOMERS, BASE_PRODUCTS, BASE_TRANSACTIONS, None),
    "stored_customer_arrives_twice": (
        BASE_CUSTOMERS + [(1, "Ann", "x@example.com", "Oslo", "09/03/2025")], BASE_PRODUCTS, BASE_TRANSACTIONS,
        D(2025, 9, 3)),
    "refused_before_a_key_in_another_block": (
        BASE_CUSTOMERS + [(1, "Ann", "x@example.com", "Oslo", "09/03/2025"),
                          (500_000_000, "Eve", "eve@example.com", "Bern", "09/04/2025")],
        BASE_PRODUCTS, BASE_TRANSACTIONS, D(2025, 9, 3)),
    "repeated_product_key": (BASE_CUSTOMERS, BASE_PRODUCTS + [(11, "ink", "office", 3.5)], BASE_TRANSACTIONS,
                             D(2025, 9, 2)),
    "receipt_twice_then_once": (
        BASE_CUSTOMERS, BASE_PRODUCTS,
        BASE_TRANSACTIONS + [(101, 1, D(2025, 9, 4)), (100, 2, D(2025, 9, 4)), (100, 2, D(2025, 9, 4))],
        D(2025, 9, 4)),
}


@pytest.mark.parametrize("case", sorted(CASES))
def test_equals_daily_replay_on_made_up_tables(spark, tmp_path, case):
    customers, products, transactions, refused = CASES[case]
    folder = str(tmp_path / case)
    _write_sources(spark, folder, customers, products, transactions)
    daily, once = Warehouse.fresh(spark), Warehouse.fresh(spark)
    replay, single = _both(spark, folder, D(2025, 9, 1), D(2025, 9, 4), daily, once)
    assert replay.failed_day == refused
    # products are read whole every day: the row without a key is inserted once per loaded day
    for wh in (daily, once):
        assert wh.table("dim_products").where("product_id IS NULL").count() == len(replay.loaded)


def test_loaded_days_are_logged_and_a_rerun_resumes(spark, small):
    src = ParquetSource(spark, small)
    wh = Warehouse.fresh(spark)
    first, last = D(2025, 9, 1), D(2025, 9, 3)
    done = backfill_one_pass(spark, src, wh, first, last)
    assert wh.finished_days(first, last) == set(done.loaded)
    before = {r.table_name: r.row_count for r in wh.row_counts().collect()}
    again = backfill_one_pass(spark, src, wh, first, last)
    assert again.skipped == done.loaded and not again.loaded
    assert {r.table_name: r.row_count for r in wh.row_counts().collect()} == before


@pytest.mark.parametrize("case", sorted(CASES))
def test_equals_daily_replay_after_earlier_loads(spark, tmp_path, case):
    customers, products, transactions, _ = CASES[case]
    folder = str(tmp_path / case)
    _write_sources(spark, folder, customers, products, transactions)
    src = ParquetSource(spark, folder)
    daily, once = Warehouse.fresh(spark), Warehouse.fresh(spark)
    for wh in (daily, once):
        daily_load(spark, src, wh, D(2025, 9, 1))
    # keys stored before the backfill: updated by single rows, refused when they arrive twice
    _both(spark, folder, D(2025, 9, 2), D(2025, 9, 4), daily, once)


def test_items_are_read_once(spark, small):
    read = spark.sparkContext.accumulator(0)

    @F.udf("double")
    def counted(price):
        read.add(1)
        return price

    class CountingSource(ParquetSource):
        def read(self, name):
            df = super().read(name)
            return df.withColumn("price", counted("price")) if name == "transaction_items" else df

    first, last = D(2025, 9, 1), D(2025, 9, 10)
    backfill_one_pass(spark, CountingSource(spark, small), Warehouse.fresh(spark), first, last)
    source = ParquetSource(spark, small)
    ids = source.read("transactions").where(F.col("transaction_date").between(first, last)).agg(F.min("transaction_id"), F.max("transaction_id")).first()
    assert 0 < read.value <= source.read("transaction_items").where(F.col("transaction_id").between(*ids)).count()
