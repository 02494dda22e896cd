"""Intermediate tables in the cluster's shared folder, and column names that don't clash."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillstar.session import run_folder


def stored(df: DataFrame, label: str) -> DataFrame:
    """``df`` written as Parquet below the shared folder and read back: computed once, safe from lost executors."""
    folder = run_folder(df.sparkSession, label)
    df.write.parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)


def fresh(df: DataFrame, name: str) -> str:
    """``name``, with underscores added until ``df`` has no such column."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name += "_"
    return name


def numbered(df: DataFrame, label: str) -> tuple[DataFrame, str]:
    """``df`` stored with a column of unique row numbers, and that column's name."""
    row = fresh(df, "row_number")
    return stored(df.withColumn(row, F.monotonically_increasing_id()), label), row


def column(name: str):
    """The column of exactly this name, dots and spaces included."""
    return F.col("`" + name.replace("`", "``") + "`")
