"""Physical plans: filters reach the scan, big sides are not shuffled, no row-at-a-time Python."""

from __future__ import annotations

import datetime as dt
import re

from tillstar import jobs
from tillstar.operators.incremental import fact_candidates, new_fact_rows, slice_by_date, slice_by_text_date
from tillstar.sources.tables import read_table


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_slices_push_down(spark, small):
    day = dt.date(2025, 10, 15)
    plan = _plan(slice_by_date(read_table(spark, small, "transactions"), "transaction_date", day))
    assert "PushedFilters: [IsNotNull(transaction_date), EqualTo(transaction_date,2025-10-15)]" in plan
    plan = _plan(slice_by_text_date(read_table(spark, small, "customers"), "signup_date", day))
    assert "EqualTo(signup_date,10/15/2025)" in plan


def test_fact_guard_broadcasts_the_day(spark, small):
    txns = slice_by_date(read_table(spark, small, "transactions"), "transaction_date", dt.date(2025, 10, 15))
    cand = fact_candidates(txns, read_table(spark, small, "transaction_items"), small=True)
    plan = _plan(new_fact_rows(cand, cand, small=True))
    assert "BroadcastHashJoin" in plan and "LeftSemi" in plan


def test_reports_have_no_row_python_and_no_cartesian(spark, small):
    for name in ("daily_sales", "sales_by_city", "campaign_period_sales", "late_entered_receipts", "customer_rfm",
                 "transactions_per_minute", "product_pair_counts", "producer_restart_runs"):
        plan = _plan(getattr(jobs, name)(spark, small))
        assert "BatchEvalPython" not in plan, name
        assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan, name


def test_column_pruning(spark, small):
    plan = _plan(jobs.returns_by_product(spark, small))
    assert "ReadSchema: struct<product_id:bigint,quantity:bigint,price:double>" in plan


def test_fact_guard_range_reaches_the_scan(spark, small):
    txns = slice_by_date(read_table(spark, small, "transactions"), "transaction_date", dt.date(2025, 10, 15))
    cand = fact_candidates(txns, read_table(spark, small, "transaction_items"), small=True)
    history = read_table(spark, small, "transaction_items").selectExpr(
        "transaction_id", "transaction_id AS customer_id", "product_id", "quantity", "price AS total_price")
    plan = _plan(new_fact_rows(cand, history, small=True, id_bounds=(100, 200)))
    scans = [line for line in plan.split("\n") if "FileScan parquet" in line]
    assert any(re.search(r"DataFilters: \[.*transaction_id#\d+L >= 100\).*transaction_id#\d+L <= 200\)", line)
               for line in scans)


def test_day_items_range_reaches_the_scan(spark, small):
    txns = slice_by_date(read_table(spark, small, "transactions"), "transaction_date", dt.date(2025, 10, 15))
    plan = _plan(fact_candidates(txns, read_table(spark, small, "transaction_items"), small=True,
                                 id_bounds=(100, 200)))
    scans = [line for line in plan.split("\n") if "FileScan parquet" in line and "transaction_items" in line]
    assert scans
    assert all(re.search(r"DataFilters: \[.*transaction_id#\d+L >= 100\).*transaction_id#\d+L <= 200\)", line)
               and "PushedFilters: [IsNotNull(transaction_id), GreaterThanOrEqual(transaction_id,100)" in line
               for line in scans)
