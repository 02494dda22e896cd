"""The star-schema warehouse: catalog tables over Parquet folders.

``fact_sales`` is append-only and stored in one folder per load day
(``load_date`` partition), so the day an interrupted run left half-written
can be replaced exactly and a day's rows can be pruned by the scan.
Dimensions are stored in key blocks (runs of 2^26 neighbouring keys, dealt in
turn over at most 4096 partitions, each with its own catalog location).  An upsert reads, merges
and rewrites only the blocks its source keys fall in: the merged blocks are
written to a new version folder and each touched partition is pointed at it
with ``ALTER TABLE ... PARTITION ... SET LOCATION``.  Receipt and customer
ids rise with time, so a day touches one or two blocks of a dimension that
otherwise grows with the fact table.  Readers see either the old or the new
block, a failed write leaves the old ones in place, and superseded versions
stay on disk as backups (the operator decides when to remove them).  One writer per warehouse is
assumed, as with a daily schedule that runs one day at a time.

``load_log`` records each finished run date, which is what lets a backfill
resume without reloading finished days; each sliced staging table carries the
run date it holds as a table property.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tillstar.schemas import DIMENSIONS, FACT_SALES, WAREHOUSE_TABLES

_DIMS = {d.name: d for d in DIMENSIONS}
from tillstar.session import run_folder
from tillstar.sources.staging import staged_run_date

FACT_COLUMNS = tuple(FACT_SALES.fieldNames())
#: Neighbouring keys that share a dimension block.
BLOCK_KEYS = 1 << 26
#: Blocks of a dimension at most, however many or widely spaced its keys are.
MAX_BLOCKS = 4096


#: The block that holds every row with a NULL key.
NULL_KEY_BLOCK = -1


def key_block(key: str):
    """The block of a dimension key; NULL keys share :data:`NULL_KEY_BLOCK`."""
    return F.coalesce(F.pmod(F.floor(F.col(key) / F.lit(BLOCK_KEYS)), F.lit(MAX_BLOCKS)), F.lit(NULL_KEY_BLOCK)).cast("long")


def _ddl(schema: StructType) -> str:
    return ", ".join(f"`{f.name}` {f.dataType.simpleString().upper()}" for f in schema.fields)


class Warehouse:
    """A warehouse database named ``database`` whose files live below ``location``."""

    def __init__(self, spark: SparkSession, database: str, location: str):
        self.spark = spark
        self.database = database
        self.location = location.rstrip("/")
        #: True where this run created the folder, and so may delete files in it.
        self.made_here = False
        self._log: set[tuple[dt.date, str]] | None = None
        #: Bytes of each staged table, observed while staging in this process.
        self.staged_bytes: dict[str, int] = {}
        #: Smallest and largest receipt id of each staged table holding receipt ids, observed while staging.
        self.staged_bounds: dict[str, tuple | None] = {}
        #: A token per staging write, and the token each dimension was last merged from.
        self.staged_tokens: dict[str, str] = {}
        self.merged_from: dict[str, str] = {}

    @classmethod
    def fresh(cls, spark: SparkSession, label: str = "warehouse") -> "Warehouse":
        """A new, empty warehouse in its own database below the shared folder."""
        folder = run_folder(spark, label)
        wh = cls(spark, f"tillstar_{uuid.uuid4().hex[:12]}", folder)
        wh.made_here = True
        return wh

    def name(self, table: str) -> str:
        return f"`{self.database}`.`{table}`"

    def exists(self, table: str) -> bool:
        return self.spark.catalog.tableExists(f"{self.database}.{table}")

    # -- creation -----------------------------------------------------------------------------

    def create(self) -> None:
        """Create the database and any missing warehouse table; existing tables are left alone."""
        sql = self.spark.sql
        sql(f"CREATE DATABASE IF NOT EXISTS `{self.database}` LOCATION '{self.location}'")
        if not self.exists("fact_sales"):
            sql(f"CREATE TABLE IF NOT EXISTS {self.name('fact_sales')} ({_ddl(FACT_SALES)}, load_date DATE) "
                f"USING parquet PARTITIONED BY (load_date) LOCATION '{self.location}/fact_sales'")
        for dim in DIMENSIONS:
            if not self.exists(dim.name):
                sql(f"CREATE TABLE IF NOT EXISTS {self.name(dim.name)} ({_ddl(dim.schema)}, key_block BIGINT) "
                    f"USING parquet PARTITIONED BY (key_block) LOCATION '{self.location}/{dim.name}'")
        if not self.exists("load_log"):
            sql(f"CREATE TABLE IF NOT EXISTS {self.name('load_log')} "
                f"(run_date DATE, step STRING, finished_at TIMESTAMP) USING parquet "
                f"LOCATION '{self.location}/load_log'")

    # -- reads --------------------------------------------------------------------------------

    def table(self, table: str) -> DataFrame:
        """A warehouse or staging table, without the storage columns (load day, key block)."""
        df = self.spark.table(f"{self.database}.{table}")
        if table == "fact_sales":
            return df.select(*FACT_COLUMNS)
        return df.drop("key_block") if table in _DIMS else df

    def dimension_blocks(self, table: str, blocks: list[int]) -> DataFrame:
        """The rows of a dimension in the given key blocks (the other partitions are not read)."""
        df = self.spark.table(f"{self.database}.{table}")
        return df.where(F.col("key_block").isin(blocks)).drop("key_block")

    def touched_blocks(self, table: str, source: DataFrame) -> list[int]:
        """The key blocks an upsert of ``source`` into ``table`` reads and rewrites."""
        key = _DIMS[table].key
        return sorted(r[0] for r in source.select(key_block(key).alias("b")).distinct().collect())

    def staged(self, name: str) -> DataFrame:
        return self.spark.table(f"{self.database}.stg_{name}")

    def row_counts(self, tables: tuple[str, ...] = WAREHOUSE_TABLES) -> DataFrame:
        """One row per table: table_name, row_count."""
        parts = [
            self.table(t).agg(F.count(F.lit(1)).alias("row_count"))
            .select(F.lit(t).alias("table_name"), "row_count")
            for t in tables
        ]
        out = parts[0]
        for p in parts[1:]:
            out = out.unionByName(p)
        return out

    # -- writes -------------------------------------------------------------------------------

    def _new_version(self, table: str) -> str:
        return f"{self.location}/{table}/v-{dt.datetime.now(dt.timezone.utc):%Y%m%dT%H%M%S}-{uuid.uuid4().hex[:8]}"

    def append_fact(self, rows: DataFrame, run_date: dt.date) -> None:
        """Append ``rows`` (the five fact columns) to the run date's fact folder."""
        rows.select(*FACT_COLUMNS).withColumn("load_date", F.lit(run_date)).write.insertInto(self.name("fact_sales"))

    def replace_fact_day(self, rows: DataFrame, run_date: dt.date) -> None:
        """Make ``rows`` the whole content of the run date's fact partition.

        The rows are written to a new folder and the partition is pointed at
        it; the folder an interrupted run left is no longer read, not deleted.
        """
        path = self._new_version(f"fact_sales/load_date={run_date.isoformat()}")
        rows.select(*FACT_COLUMNS).write.mode("errorifexists").parquet(path)
        spec = f"PARTITION (load_date = DATE'{run_date.isoformat()}')"
        if run_date in self.fact_days():
            self.spark.sql(f"ALTER TABLE {self.name('fact_sales')} {spec} SET LOCATION '{path}'")
        else:
            self.spark.sql(f"ALTER TABLE {self.name('fact_sales')} ADD {spec} LOCATION '{path}'")
        self.spark.sql(f"REFRESH TABLE {self.name('fact_sales')}")

    def fact_days(self) -> set[dt.date]:
        """Load days that have a fact folder."""
        rows = self.spark.sql(f"SHOW PARTITIONS {self.name('fact_sales')}").collect()
        return {dt.date.fromisoformat(r[0].split("=", 1)[1]) for r in rows}

    def write_version(self, table: str, rows: DataFrame, blocks: list[int]) -> tuple[str, list[int]]:
        """Write ``rows`` (the full content of ``blocks``) as new, not yet current, block versions."""
        path = self._new_version(table)
        rows = rows.withColumn("key_block", key_block(_DIMS[table].key))
        if len(blocks) > 8:  # else each task would write a file into each block
            rows = rows.hint("rebalance", "key_block")
        rows.write.partitionBy("key_block").parquet(path)
        return path, blocks

    def _point(self, table: str, column: str, folders: dict) -> set[str]:
        """Point the partition of each value of ``column`` at its folder, all new ones in one statement; the values there were before."""
        before = {r[0].split("=", 1)[1] for r in self.spark.sql(f"SHOW PARTITIONS {self.name(table)}").collect()}
        places = {v: f"PARTITION ({column} = '{v}')" for v in folders}
        for v in folders:
            if str(v) in before:
                self.spark.sql(f"ALTER TABLE {self.name(table)} {places[v]} SET LOCATION '{folders[v]}'")
        if new := [f"{places[v]} LOCATION '{folders[v]}'" for v in folders if str(v) not in before]:
            self.spark.sql(f"ALTER TABLE {self.name(table)} ADD {' '.join(new)}")
        return before

    def _drop(self, table: str, column: str, values: list) -> None:
        """Take partitions out of a table; their files stay."""
        if values:
            self.spark.sql(f"ALTER TABLE {self.name(table)} DROP IF EXISTS " + ", ".join(f"PARTITION ({column} = '{v}')" for v in values))

    def publish_versions(self, versions: dict[str, tuple[str, list[int]]], drop_others: bool = False) -> None:
        """Point each touched block of each dimension at its newly written version."""
        for table, (path, blocks) in versions.items():
            existing = self._point(table, "key_block", {b: f"{path}/key_block={b}" for b in blocks})
            if drop_others:
                self._drop(table, "key_block", sorted(existing - {str(b) for b in blocks}))
            self.spark.sql(f"REFRESH TABLE {self.name(table)}")

    def replace_dimension(self, table: str, rows: DataFrame) -> None:
        """Replace a dimension's whole content with ``rows``."""
        blocks = self.touched_blocks(table, rows)
        self.publish_versions({table: self.write_version(table, rows, blocks)}, drop_others=True)

    def replace_table(self, table: str, rows: DataFrame) -> None:
        """Make ``rows`` the content of ``table``, a table beside the star schema; readers see the old rows until all new ones are written."""
        path = self._new_version(table)
        rows.write.parquet(path)
        self.spark.sql(f"CREATE TABLE IF NOT EXISTS {self.name(table)} ({_ddl(rows.schema)}) USING parquet LOCATION '{path}'")
        self.spark.sql(f"ALTER TABLE {self.name(table)} SET LOCATION '{path}'")
        self.spark.sql(f"REFRESH TABLE {self.name(table)}")

    def replace_partitions(self, table: str, rows: DataFrame, column: str, values: list) -> None:
        """Make ``rows`` the content of the partitions ``values`` of ``column``, new ones included; the others stay as they are.

        All rows are written before any partition is changed.  Partitions left without rows are taken out of the table.
        """
        path = self._new_version(table)
        rows.hint("rebalance", column).write.partitionBy(column).parquet(path)
        filled = {r[0] for r in self.spark.read.schema(rows.schema).parquet(path).select(column).distinct().collect()}
        self._point(table, column, {v: f"{path}/{column}={v}" for v in values if v in filled})
        self._drop(table, column, [v for v in values if v not in filled])
        self.spark.sql(f"REFRESH TABLE {self.name(table)}")

    # -- load log -----------------------------------------------------------------------------

    def _read_log(self) -> set[tuple[dt.date, str]]:
        if self._log is None:
            self._log = {(r[0], r[1]) for r in self.table("load_log").select("run_date", "step").collect()}
        return self._log

    def record(self, run_date: dt.date, step: str) -> None:
        """Append one finished step to ``load_log``."""
        self._read_log()
        self.spark.range(1).select(
            F.lit(run_date).alias("run_date"), F.lit(step).alias("step"),
            F.current_timestamp().alias("finished_at"),
        ).write.insertInto(self.name("load_log"))
        self._log.add((run_date, step))

    def record_days(self, days: list[dt.date], step: str) -> None:
        """Append one finished step for each of ``days`` to ``load_log``, in one write."""
        self._read_log()
        if not days:
            return
        self.spark.createDataFrame([(d,) for d in days], "run_date date").select(
            "run_date", F.lit(step).alias("step"), F.current_timestamp().alias("finished_at"),
        ).write.insertInto(self.name("load_log"))
        self._log.update((d, step) for d in days)

    def finished_days(self, first: dt.date, last: dt.date) -> set[dt.date]:
        """Run dates in ``[first, last]`` whose load finished (step 'done' recorded)."""
        return {day for day, step in self._read_log() if step == "done" and first <= day <= last}

    def staged_date(self, names: list[str]) -> dt.date | None:
        """The run date recorded on each of the staging tables ``names`` (None unless they all agree)."""
        dates = {staged_run_date(self.spark, self.database, n) if self.exists(f"stg_{n}") else None for n in names}
        if len(dates) != 1 or None in dates:
            return None
        return dt.date.fromisoformat(dates.pop())
