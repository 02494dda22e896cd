"""Operators that prepare text corpora for language-model training, each a function on DataFrames."""

from __future__ import annotations

from pathlib import Path

from pyspark.sql import SparkSession

#: Rows in a batch that a Python worker gets.
TEXTS = 1000


def find_on_executors(spark: SparkSession) -> None:
    """Let Python workers import this package from the folder it was imported from here, if they see it.

    Rows reach them in batches of ``TEXTS``: texts are long, and each worker holds a batch whole.
    """
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", str(TEXTS))
    spark.sparkContext.environment.setdefault("PYTHONPATH", str(Path(__file__).resolve().parents[2]))
