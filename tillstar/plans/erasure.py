"""Erasing customers who asked for it from every stored copy of a warehouse, earlier table versions included."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillstar.plans.warehouse import Warehouse
from tillstar.session import fits_broadcast, shared_root

log = logging.getLogger(__name__)

#: A table with any of these columns describes customers; others only refer to them.
PERSONAL_COLUMNS = {"name", "email"}


def files_holding(wh: Warehouse, ids: DataFrame) -> DataFrame:
    """``file``: each Parquet file below the warehouse's folder, current or not, with a row of a customer in ``ids``.

    Only the column customer_id of the files is read; files without it hold no customer.
    """
    stored = wh.spark.read.schema("customer_id bigint").options(recursiveFileLookup=True, pathGlobFilter="*.parquet").parquet(wh.location)
    return stored.select("customer_id", F.col("_metadata.file_path").alias("file")).join(ids, "customer_id", "left_semi").select("file").distinct()


def _erase_from(wh: Warehouse, table: str, asked: DataFrame) -> tuple[str, int, int]:
    """Rewrite the parts of ``table`` that hold customers in ``asked``; its name, rows deleted and rows anonymised."""
    rows = wh.spark.table(wh.name(table))
    parts = [c.name for c in wh.spark.catalog.listColumns(f"{wh.database}.{table}") if c.isPartition]
    found = [r for r in rows.join(asked, "customer_id", "left_semi").groupBy(*parts).count().collect() if r["count"]]
    hits = sum(r["count"] for r in found)
    describes = bool(PERSONAL_COLUMNS & set(rows.columns))
    if hits:
        touched = [r[parts[0]] for r in found] if parts else []
        old = rows.where(F.col(parts[0]).isin(touched)) if parts else rows
        if describes:
            new = old.join(asked, "customer_id", "left_anti")
        else:
            marked = old.join(asked.withColumn("_asked", F.lit(True)), "customer_id", "left")
            new = marked.withColumn("customer_id", F.when(F.col("_asked").isNull(), F.col("customer_id")))
        new = new.select(*rows.columns)
        if parts:
            wh.replace_partitions(table, new, parts[0], touched)
        else:
            wh.replace_table(table, new)
    return table, hits if describes else 0, 0 if describes else hits


def erase_customers(wh: Warehouse, requests: DataFrame) -> DataFrame:
    """Erase the customers whose customer_id is in ``requests`` from all tables of the warehouse's database.

    Their rows go from tables that describe customers.  In other tables only their customer_id becomes NULL, so no sale
    is lost.  Only partitions that hold such rows are rewritten, beside the old ones, and then swapped.  Afterwards any
    file that still holds these customers belongs to an earlier version and is deleted: repeating an interrupted erasure
    finishes it.  In a warehouse that an earlier run created, those files are left to the operator: a warning
    tells how many there are, and :func:`files_holding` lists them.  CSV extracts lie outside the warehouse's folder.

    One row per table with customers: ``table_name``, ``row_count`` afterwards, ``deleted_rows`` and ``anonymised_rows``.
    """
    spark = wh.spark
    shared_root(spark)
    ids = requests.select(F.col("customer_id").cast("long")).where("customer_id is not null").distinct().checkpoint()  # may come from a table rewritten here
    asked = F.broadcast(ids) if fits_broadcast(ids) else ids
    names = [r["tableName"] for r in spark.sql(f"SHOW TABLES IN `{wh.database}`").collect() if not r["isTemporary"]]
    done = [_erase_from(wh, t, asked) for t in sorted(names) if "customer_id" in spark.table(wh.name(t)).columns]
    left = files_holding(wh, asked)
    if wh.made_here:
        hadoop, conf = spark._jvm.org.apache.hadoop.fs, spark._jsc.hadoopConfiguration()
        for row in left.toLocalIterator():
            path = hadoop.Path(row["file"])
            path.getFileSystem(conf).delete(path, False)
    elif count := left.count():
        log.warning("%d files of earlier versions below %s still hold erased customers; remove them", count, wh.location)
    report = spark.createDataFrame(done, "table_name string, deleted_rows bigint, anonymised_rows bigint")
    return wh.row_counts(tuple(t for t, *_ in done)).join(F.broadcast(report), "table_name").select("table_name", "row_count", "deleted_rows", "anonymised_rows")
