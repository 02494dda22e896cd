"""A dimension that keeps its earlier versions until they are old enough to go.

A version is the whole dimension as it was after one upsert.  Its rows are stored in blocks of keys, and versions
share the blocks that an upsert didn't touch.  ``<name>_blocks`` is a managed table with a partition for each stored
copy of a block, and ``<name>_versions`` notes which copies each version consists of.  So removing a version
drops exactly the copies that no remaining version needs, and Spark deletes their files with the partitions.
Copies stored by an earlier run are never deleted here: the statement that drops them is logged for the operator.
"""

from __future__ import annotations

import datetime as dt
import logging

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillstar.operators.upsert import upsert
from tillstar.plans.warehouse import Warehouse
from tillstar.schemas import Dimension

log = logging.getLogger(__name__)

#: Keys in a block, the unit that versions share.
BLOCK_KEYS = 1 << 20


class VersionedDimension:
    """Dimension ``dim`` with all its versions, in two tables of the warehouse's database."""

    def __init__(self, wh: Warehouse, dim: Dimension, block_keys: int = BLOCK_KEYS):
        self.spark, self.dim, self.block_keys = wh.spark, dim, block_keys
        self._made: set[int] = set()  # copies stored by this object
        self.blocks, self.notes = wh.name(f"{dim.name}_blocks"), wh.name(f"{dim.name}_versions")
        columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in dim.schema.fields)
        self.spark.sql(f"CREATE DATABASE IF NOT EXISTS `{wh.database}` LOCATION '{wh.location}'")
        self.spark.sql(f"CREATE TABLE IF NOT EXISTS {self.blocks} ({columns}, copy BIGINT) USING parquet PARTITIONED BY (copy)")
        self.spark.sql(f"CREATE TABLE IF NOT EXISTS {self.notes} (created_on DATE, version BIGINT, block BIGINT, copy BIGINT, row_count BIGINT, removed_on DATE) USING parquet")

    def _block(self, key: str):
        return F.coalesce(F.floor(F.col(key) / F.lit(self.block_keys)), F.lit(-1)).cast("long")  # NULL keys are a block of their own

    def _notes(self) -> DataFrame:
        """A row for each block of each version; ``removed_on`` is set once the version is removed."""
        return self.spark.table(self.notes).groupBy("created_on", "version", "block", "copy").agg(F.max("row_count").alias("row_count"), F.max("removed_on").alias("removed_on"))

    def _latest(self) -> list:
        newest = self.spark.table(self.notes).agg(F.max("version")).first()[0]
        return [] if newest is None else self._notes().where(F.col("version") == newest).collect()

    def _copies(self, copies: list[int]) -> DataFrame:
        return self.spark.table(self.blocks).where(F.col("copy").isin(copies)).drop("copy")

    def upsert(self, source: DataFrame, day: dt.date) -> None:
        """Merge ``source`` by the dimension's key; the result is a new version, created on ``day``.

        Only the blocks that ``source`` has keys of are read and written.  The version exists once it is noted, so a
        failed write leaves the dimension as it was.
        """
        latest = {r["block"]: r for r in self._latest()}
        version = 1 + max((r["version"] for r in latest.values()), default=0)
        touched = sorted(r[0] for r in source.select(self._block(self.dim.key)).distinct().collect())
        first = 1 + (self.spark.table(self.blocks).agg(F.max("copy")).first()[0] or 0)
        copies = {block: first + i for i, block in enumerate(touched)}
        counts = {}
        self._made.update(copies.values())
        if touched:
            merged = upsert(self._copies([latest[b]["copy"] for b in touched if b in latest]), source.select(*self.dim.schema.fieldNames()), self.dim.key)
            copy = F.create_map(*(F.lit(x) for pair in copies.items() for x in pair))[self._block(self.dim.key)]
            merged.withColumn("copy", copy).write.insertInto(self.blocks)
            counts = dict(self.spark.table(self.blocks).where(F.col("copy") >= first).groupBy("copy").count().collect())
        kept = [(r["block"], r["copy"], r["row_count"]) for b, r in latest.items() if b not in copies]
        rows = [(day, version, *r, None) for r in kept + [(b, c, counts.get(c, 0)) for b, c in copies.items()]] or [(day, version, -1, None, 0, None)]
        self.spark.createDataFrame(rows, self.spark.table(self.notes).schema).coalesce(1).write.insertInto(self.notes)

    def read(self, created_on: dt.date | None = None) -> DataFrame:
        """The current version, or the last one created on that day."""
        notes = self._notes().where(F.col("removed_on").isNull() if created_on is None else F.col("removed_on").isNull() & (F.col("created_on") == F.lit(created_on))).collect()
        newest = max((r["version"] for r in notes), default=None)
        if newest is None and created_on is not None:
            raise ValueError(f"{self.dim.name} has no version of {created_on}")
        return self._copies([r["copy"] for r in notes if r["version"] == newest and r["copy"] is not None])

    def versions(self) -> DataFrame:
        """Every version ever made: ``version``, ``created_on``, ``superseded_on`` (NULL for the current one), ``row_count`` and ``removed``."""
        each = self._notes().groupBy("version", "created_on").agg(F.sum("row_count").alias("row_count"), F.max("removed_on").isNotNull().alias("removed"))
        return each.select("version", "created_on", F.lead("created_on").over(Window.orderBy("version")).alias("superseded_on"), "row_count", "removed")

    def clean_up(self, today: dt.date, retention_days: int) -> list[int]:
        """Remove the versions superseded more than ``retention_days`` before ``today``, free the storage that this run made for them, and return their numbers.

        The current version stays, however old.  Removals are noted before files go: an interrupted clean-up is finished by the
        next one, and nobody is offered a version that is partly gone.
        """
        last = today - dt.timedelta(days=retention_days)
        old = [r["version"] for r in self.versions().where(~F.col("removed") & (F.col("superseded_on") < F.lit(last))).orderBy("version").collect()]
        if old:
            gone = self._notes().where(F.col("version").isin(old)).withColumn("removed_on", F.lit(today)).collect()
            self.spark.createDataFrame([tuple(r) for r in gone], self._notes().schema).select(*self.spark.table(self.notes).columns).coalesce(1).write.insertInto(self.notes)
        needed = {r[0] for r in self._notes().where(F.col("removed_on").isNull()).select("copy").distinct().collect()}
        stored = {int(r[0].split("=")[1]) for r in self.spark.sql(f"SHOW PARTITIONS {self.blocks}").collect()}
        for mine in (True, False):
            unneeded = sorted(c for c in stored - needed if (c in self._made) == mine)
            if unneeded:
                drop = f"ALTER TABLE {self.blocks} DROP " + ", ".join(f"PARTITION (copy = {c})" for c in unneeded)
                self.spark.sql(drop) if mine else log.warning("no version needs these blocks of earlier runs; to free their storage: %s", drop)
        return old
