"""Source tables read with their declared schemas.

A *source* hands out one typed DataFrame per table name.  Reads are lazy, so a
later date filter and column selection reach the scan: Parquet prunes row
groups and columns, JDBC sends the filter to the database as a WHERE clause.
"""

from __future__ import annotations

from typing import Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tillstar.schemas import SOURCES


class Source(Protocol):
    """Anything that reads a source table by name."""

    def read(self, name: str) -> DataFrame: ...


class SchemaDriftError(ValueError):
    """A stored table does not match its declared schema."""


def schema_problems(name: str, actual: StructType, declared: StructType) -> list[tuple[str, str, str]]:
    """(table, column, 'missing' | 'extra' | 'type') for each difference between two schemas."""
    have = {f.name: f.dataType for f in actual.fields}
    want = {f.name: f.dataType for f in declared.fields}
    out = [(name, c, "missing") for c in want if c not in have]
    out += [(name, c, "extra") for c in have if c not in want]
    out += [(name, c, "type") for c in want if c in have and have[c] != want[c]]
    return out


class ParquetSource:
    """Tables stored as ``<folder>/<name>.parquet`` (a file or a folder of parts).

    With ``validate`` (the default) each read first compares the stored
    schema (file metadata only) with the declared one and raises
    :class:`SchemaDriftError` on a missing, extra or retyped column, so a
    drifted extract stops the load instead of being cast silently.
    """

    def __init__(self, spark: SparkSession, folder: str, schemas: dict[str, StructType] | None = None,
                 validate: bool = True):
        self.spark = spark
        self.folder = folder.rstrip("/")
        self.schemas = schemas or SOURCES
        self.validate = validate
        self._checked: set[str] = set()

    def path(self, name: str) -> str:
        return f"{self.folder}/{name}.parquet"

    def read(self, name: str) -> DataFrame:
        """Every row and column of ``name``, typed by its declared schema, or as stored where none is declared."""
        schema = self.schemas.get(name)
        if schema is None:
            return self.spark.read.parquet(self.path(name))
        if self.validate and name not in self._checked:
            problems = schema_problems(name, self.spark.read.parquet(self.path(name)).schema, schema)
            if problems:
                raise SchemaDriftError(f"{name}: " + ", ".join(f"{c} {p}" for _, c, p in problems))
            self._checked.add(name)
        return self.spark.read.schema(schema).parquet(self.path(name))


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Shorthand for ``ParquetSource(spark, folder).read(name)``."""
    return ParquetSource(spark, folder).read(name)


class JdbcSource:
    """Tables of an operational database, read over JDBC in parallel.

    ``partitioning`` maps a table name to ``(column, lower, upper, partitions)``
    so Spark issues one range query per partition instead of a single-task
    read; tables without an entry are read by one task.  Column types are
    forced to the declared schema with ``customSchema``.
    """

    def __init__(self, spark: SparkSession, url: str, properties: dict[str, str] | None = None,
                 partitioning: dict[str, tuple[str, int, int, int]] | None = None,
                 fetch_size: int = 10_000):
        self.spark = spark
        self.url = url
        self.properties = dict(properties or {})
        self.partitioning = dict(partitioning or {})
        self.fetch_size = fetch_size

    def read(self, name: str) -> DataFrame:
        """Every row and column of ``name``, typed by its declared schema, or by the database where none is declared."""
        schema = SOURCES.get(name)
        reader = (
            self.spark.read.format("jdbc")
            .option("url", self.url)
            .option("dbtable", name)
            .option("fetchsize", str(self.fetch_size))
        )
        if schema is not None:
            reader = reader.option("customSchema", ", ".join(f"{f.name} {f.dataType.simpleString().upper()}" for f in schema.fields))
        for key, value in self.properties.items():
            reader = reader.option(key, value)
        if name in self.partitioning:
            column, lower, upper, parts = self.partitioning[name]
            reader = (reader.option("partitionColumn", column).option("lowerBound", str(lower))
                      .option("upperBound", str(upper)).option("numPartitions", str(parts)))
        df = reader.load()
        return df if schema is None else df.select(*[df[f.name].cast(f.dataType).alias(f.name) for f in schema.fields])
