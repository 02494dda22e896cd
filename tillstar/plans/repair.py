"""Bringing loaded sales back in line with the source after late entries and corrections."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillstar.operators.incremental import FACT_COLUMNS, all_sales_lines
from tillstar.plans.warehouse import Warehouse


def dated_fact_rows(transactions: DataFrame, items: DataFrame) -> DataFrame:
    """The fact rows of all dated receipts, each with its business day as ``load_date``."""
    lines = all_sales_lines(transactions.where(F.col("transaction_date").isNotNull()), items)
    return lines.withColumnsRenamed({"price": "total_price", "transaction_date": "load_date"}).select(*FACT_COLUMNS, "load_date")


def day_digests(rows: DataFrame, day: str) -> DataFrame:
    """``day`` and ``digest``: two days have equal digests if they hold the same rows equally often, in any order.

    A digest sums two 64-bit hashes of each row in halves, so that rows needn't be shuffled to be compared; other
    rows give the same sums with a chance of about 1 in 2^128.  Which values are NULL is hashed too, as a hash passes over NULL.
    """
    values = [F.col(c) for c in rows.columns if c != day]
    hashes = [F.xxhash64(F.lit(i), *[v.isNull() for v in values], *values) for i in range(2)]
    halves = [half for h in hashes for half in (h.bitwiseAND(F.lit(0xFFFFFFFF)), F.shiftrightunsigned(h, 32))]
    return rows.groupBy(day).agg(F.struct(F.count(F.lit(1)).alias("rows"), *[F.sum(half).alias(f"sum{i}") for i, half in enumerate(halves)]).alias("digest"))


def repair_fact_sales(warehouse: Warehouse, transactions: DataFrame, items: DataFrame) -> list[dt.date]:
    """Make every day of ``fact_sales`` that differs from the source equal to it; returns those days.

    Days are compared by :func:`day_digests`: with each row's number of occurrences, NULL equal to NULL.  A plain rerun of a day only adds corrected
    lines beside the old ones; here the day's rows are replaced.  Equal days are not written, and a repair that fails
    while writing leaves the table as it was.
    """
    source = dated_fact_rows(transactions, items)
    loaded = warehouse.spark.table(warehouse.name("fact_sales")).select(*source.columns)
    now, wanted = day_digests(loaded, "load_date").withColumnRenamed("digest", "now"), day_digests(source, "load_date")
    differs = ~F.col("now").eqNullSafe(F.col("digest"))
    days = sorted(r["load_date"] for r in wanted.join(now, "load_date", "full").where(differs).select("load_date").collect())
    if days:
        wanted = dated_fact_rows(transactions.where(F.col("transaction_date").isin(days)), items)
        warehouse.replace_partitions("fact_sales", wanted, "load_date", days)
    return days
