"""Erasing customers: no stored file may hold them afterwards, and sales stay as they were."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from tillstar.plans.erasure import erase_customers, files_holding
from tillstar.plans.load import daily_load
from tillstar.plans.warehouse import Warehouse
from tillstar.sources.staging import stage_table
from tillstar.sources.tables import ParquetSource


def test_erased_customers_are_in_no_file_and_totals_stay(spark, small):
    source = ParquetSource(spark, small)
    wh = Warehouse.fresh(spark)
    for day in (14, 15):
        daily_load(spark, source, wh, dt.date(2025, 10, day))
    for _ in range(2):
        stage_table(spark, wh.database, "customers", source.read("customers"))
    wh.replace_dimension("dim_customers", wh.table("dim_customers"))  # leaves an earlier version behind
    totals = lambda: wh.table("fact_sales").agg(F.count("*"), F.sum("quantity"), F.round(F.sum("total_price"), 4)).first()
    before, buyers = totals(), wh.table("fact_sales").where("customer_id > 1").select("customer_id").distinct().limit(2)
    asked = spark.createDataFrame([*map(tuple, buyers.collect()), (2,), (None,)], "customer_id bigint")
    assert files_holding(wh, asked).count() > 3
    first = {r["table_name"]: r for r in erase_customers(wh, asked).collect()}
    assert set(first) == {"stg_customers", "dim_customers", "stg_transactions", "fact_sales"}
    assert first["fact_sales"]["anonymised_rows"] > 0 and first["stg_customers"]["deleted_rows"] >= 3
    assert totals() == before and files_holding(wh, asked).isEmpty()
    again = {r["table_name"]: r for r in erase_customers(wh, asked).collect()}
    assert all(r["deleted_rows"] == r["anonymised_rows"] == 0 and r["row_count"] == first[t]["row_count"] for t, r in again.items())


def test_files_of_an_earlier_run_are_left_and_listed(spark, small):
    wh = Warehouse.fresh(spark)
    wh.create()
    for _ in range(2):
        stage_table(spark, wh.database, "customers", ParquetSource(spark, small).read("customers"))
    asked = spark.createDataFrame([(2,)], "customer_id bigint")
    opened_later = Warehouse(spark, wh.database, wh.location)
    erase_customers(opened_later, asked)
    assert files_holding(opened_later, asked).count() == 2
    assert opened_later.staged("customers").where("customer_id = 2").isEmpty()
