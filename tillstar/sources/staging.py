"""Staging: each extract replaces table ``stg_<name>`` of the warehouse database."""

from __future__ import annotations

import datetime as dt
import logging
import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from tillstar.session import row_bytes

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class LoadStatistics:
    """Rows and columns of one staged table, as logged after each load."""

    table_name: str
    row_count: int
    column_count: int
    size_bytes: int = 0
    #: Smallest and largest value of the observed bounds column (None when not asked or no rows).
    bounds: tuple | None = None


def stage_table(spark: SparkSession, database: str, name: str, df: DataFrame,
                run_date=None, folder: str | None = None, bounds_column: str | None = None) -> LoadStatistics:
    """Create ``<database>.stg_<name>`` if missing and replace its content with ``df``.

    The rows are written to a new folder (below ``folder``, by default the
    database's location) and the table is then pointed at it, so the switch
    is atomic for readers and earlier extracts are never deleted.  Where the
    columns or their types differ from the last extract's, the table is
    defined anew.  The row
    count is observed while the rows are written, so no second pass over the
    data is needed.  An empty ``df`` leaves an empty, typed table.
    ``run_date`` is stored as the table property ``tillstar.run_date`` so a
    later refresh can tell whether staging holds its day.  With
    ``bounds_column`` the smallest and largest value of that column are
    observed in the same pass.
    """
    table = f"stg_{name}"
    obs = Observation(f"stage_{name}")
    metrics = [F.count(F.lit(1)).alias("rows"), F.sum(row_bytes(df)).alias("bytes")]
    if bounds_column:
        metrics += [F.min(bounds_column).alias("lo"), F.max(bounds_column).alias("hi")]
    observed = df.observe(obs, *metrics)
    if folder is None:
        folder = spark.sql(f"DESCRIBE DATABASE `{database}`").where("info_name = 'Location'").first()["info_value"]
    stamp = dt.datetime.now(dt.timezone.utc).strftime("%Y%m%dT%H%M%S%f")
    path = f"{folder.rstrip('/')}/{table}/v-{stamp}-{uuid.uuid4().hex[:8]}"
    observed.write.mode("errorifexists").parquet(path)
    ddl = ", ".join(f"`{f.name}` {f.dataType.simpleString().upper()}" for f in df.schema.fields)
    if spark.catalog.tableExists(f"`{database}`.`{table}`"):
        known = [(f.name, f.dataType) for f in spark.table(f"`{database}`.`{table}`").schema.fields]
        if known != [(f.name, f.dataType) for f in df.schema.fields]:
            spark.sql(f"DROP TABLE `{database}`.`{table}`")  # external: only the definition goes
    spark.sql(f"CREATE TABLE IF NOT EXISTS `{database}`.`{table}` ({ddl}) USING parquet LOCATION '{path}'")
    spark.sql(f"ALTER TABLE `{database}`.`{table}` SET LOCATION '{path}'")
    spark.sql(f"REFRESH TABLE `{database}`.`{table}`")
    if run_date is not None:
        spark.sql(f"ALTER TABLE `{database}`.`{table}` SET TBLPROPERTIES ('tillstar.run_date' = '{run_date}')")
    metrics = obs.get
    rows = int(metrics.get("rows", 0) or 0)
    bounds = (metrics["lo"], metrics["hi"]) if bounds_column and metrics.get("lo") is not None else None
    stats = LoadStatistics(table, rows, len(df.columns), int(metrics.get("bytes", 0) or 0), bounds)
    log.info("staged %s: %d rows, %d columns", table, stats.row_count, stats.column_count)
    return stats


def staged_run_date(spark: SparkSession, database: str, name: str) -> str | None:
    """The run date recorded on ``stg_<name>``, or None."""
    rows = spark.sql(f"SHOW TBLPROPERTIES `{database}`.`stg_{name}`").collect()
    return next((r["value"] for r in rows if r["key"] == "tillstar.run_date"), None)
