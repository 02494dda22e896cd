"""The daily load, rerun, stale staging, backfill and resume on the smallest tables."""

from __future__ import annotations

import datetime as dt
from pathlib import Path

import pytest

from tests.conftest import duck, same_rows
from tillstar.plans.load import (
    StaleStagingError,
    backfill_range,
    daily_load,
    ingest_manifest,
    refresh_star_schema,
    rerun_day,
)
from tillstar.plans.warehouse import Warehouse
from tillstar.sources.tables import ParquetSource

SQL = Path(__file__).resolve().parents[1] / "tillstar" / "plans" / "sql"
D = dt.date(2025, 10, 15)


def _counts(wh):
    return {r.table_name: r.row_count for r in wh.row_counts().collect()}


def test_daily_load_matches_sql(spark, small):
    wh = Warehouse.fresh(spark)
    stats = daily_load(spark, ParquetSource(spark, small), wh, D)
    assert [s.column_count for s in stats] == [5, 4, 3, 4, 5]
    expected = duck(small).execute((SQL / "daily_load.sql").read_text()).fetchall()
    assert same_rows([tuple(r) for r in wh.row_counts().collect()], expected) is None


def test_rerun_adds_only_null_rows(spark, small):
    report = rerun_day(spark, ParquetSource(spark, small), Warehouse.fresh(spark), D)
    expected = duck(small).execute((SQL / "rerun_day.sql").read_text()).fetchall()
    got = [(t, report.rows_first[t], report.rows_second[t], report.failed) for t in report.rows_first]
    assert same_rows(got, expected) is None


def test_refresh_refuses_stale_staging(spark, small):
    src = ParquetSource(spark, small)
    wh = Warehouse.fresh(spark)
    ingest_manifest(spark, src, wh, D)
    with pytest.raises(StaleStagingError):
        refresh_star_schema(spark, wh, D + dt.timedelta(days=1))


def test_backfill_resume_equals_uninterrupted(spark, small):
    src = ParquetSource(spark, small)
    first, last = dt.date(2025, 9, 1), dt.date(2025, 9, 4)
    whole = Warehouse.fresh(spark)
    backfill_range(spark, src, whole, first, last)
    parts = Warehouse.fresh(spark)
    done = backfill_range(spark, src, parts, first, last, stop_after=dt.date(2025, 9, 2))
    assert done.loaded == [first, dt.date(2025, 9, 2)]
    again = backfill_range(spark, src, parts, first, last)
    assert again.skipped == [first, dt.date(2025, 9, 2)] and again.loaded == [dt.date(2025, 9, 3), last]
    assert _counts(whole) == _counts(parts)
    for table in ("fact_sales", "dim_customers", "dim_dates"):
        assert same_rows([tuple(r) for r in whole.table(table).collect()],
                         [tuple(r) for r in parts.table(table).collect()]) is None


def test_drifted_extract_stops_the_load(spark, small):
    from pyspark.sql import functions as F

    from tillstar.session import run_folder
    from tillstar.sources.tables import SchemaDriftError

    folder = run_folder(spark, "drift")
    src = ParquetSource(spark, small)
    for name in ("customers", "products", "transaction_items", "marketing_campaigns"):
        src.read(name).write.parquet(f"{folder}/{name}.parquet")
    # transactions with its date retyped to text and an extra column: made up for the test
    (src.read("transactions").withColumn("transaction_date", F.col("transaction_date").cast("string"))
     .withColumn("note", F.lit("x")).write.parquet(f"{folder}/transactions.parquet"))
    with pytest.raises(SchemaDriftError, match="transaction_date type"):
        daily_load(spark, ParquetSource(spark, folder), Warehouse.fresh(spark), D)


def test_staging_observes_the_receipt_id_bounds(spark, small):
    wh = Warehouse.fresh(spark)
    stats = {s.table_name: s for s in ingest_manifest(spark, ParquetSource(spark, small), wh, D)}
    lo, hi = duck(small).execute(
        f"SELECT min(transaction_id), max(transaction_id) FROM transactions WHERE transaction_date = DATE '{D}'"
    ).fetchone()
    assert stats["stg_transactions"].bounds == (lo, hi)
    assert stats["stg_customers"].bounds is None
    assert wh.staged_bounds["transactions"] == (lo, hi)


def test_manifest_file_may_list_tables_without_declared_schema(spark, small):
    from tillstar.plans.load import read_manifest
    from tillstar.session import run_folder

    source, path = ParquetSource(spark, small), run_folder(spark, "manifest")
    spark.createDataFrame([('{"tables": [{"name": "customers", "date": "signup_date"}, {"name": "supplier"}]}',)], "value string").write.text(path)
    entries = read_manifest(spark, path, source)
    assert [(e.name, e.date_column, e.date_format) for e in entries] == [("customers", "signup_date", "MM/dd/yyyy"), ("supplier", None, None)]
    counts = {s.table_name: s.row_count for s in ingest_manifest(spark, source, Warehouse.fresh(spark), D, entries)}
    assert counts["stg_supplier"] == source.read("supplier").count()
