"""CSV extracts in the source system's dialect.

Each extract is written to a new folder and its path returned; a newer
extract of a table supersedes the earlier ones, which are never deleted
(they are kept for audit).  Extracts are written with a header, fields holding a comma, a double quote or
a line break are quoted with doubled inner quotes, spaces and backslashes are
kept, and NULL and the empty string are both written as an empty field (so
both load back as NULL).  An extract is a Spark CSV dataset: a folder of part
files, each with its own header, written in parallel; an empty slice still
leaves one header-only file.  Because quoted fields may hold line breaks,
loading uses ``multiLine``, which reads each part file whole; parts keep that
parallel.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, DoubleType, LongType, StringType, StructField, StructType

_DIALECT = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "nullValue": "",
    "emptyValue": "",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "encoding": "UTF-8",
    "lineSep": "\n",
}


def write_csv_extract(df: DataFrame, folder: str) -> str:
    """Write ``df`` as a new extract below ``folder`` and return its path.

    The extract is a header line, then one record per row, in every part file.
    """
    stamp = dt.datetime.now(dt.timezone.utc).strftime("%Y%m%dT%H%M%S%f")
    path = f"{folder.rstrip('/')}/extract-{stamp}-{uuid.uuid4().hex[:8]}"
    df.write.mode("errorifexists").options(**_DIALECT).csv(path)
    return path


def _reader(spark: SparkSession):
    opts = dict(_DIALECT)
    opts.pop("lineSep")
    return spark.read.options(**opts).option("multiLine", "true").option("mode", "FAILFAST")


def read_csv_extract(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Load an extract with a declared schema; empty fields become NULL."""
    return _reader(spark).schema(schema).csv(path)


def read_csv_as_text(spark: SparkSession, path: str, columns: list[str]) -> DataFrame:
    """Load an extract keeping every field as text (for type detection and checks)."""
    schema = StructType([StructField(c, StringType(), True) for c in columns])
    return read_csv_extract(spark, path, schema)


def csv_header(spark: SparkSession, path: str) -> list[str]:
    """Column names from an extract's header."""
    return _reader(spark).csv(path).columns


_BIGINT_TEXT = r"^-?[0-9]+\z"
_DOUBLE_TEXT = r"^-?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][-+]?[0-9]+)?\z"
_DATE_TEXT = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"

_TYPES = {"bigint": LongType(), "double": DoubleType(), "date": DateType(), "string": StringType()}


def detect_column_types(text: DataFrame) -> dict[str, str]:
    """Type each text column from its non-empty values in one distributed pass.

    ``bigint`` when every value is an optional minus and digits within 64-bit
    range; else ``double`` when every value is a decimal number with optional
    fraction and exponent; else ``date`` when every value is a real
    ``yyyy-MM-dd`` day; else ``string``.  A column without values is ``string``.
    """
    aggs = []
    for c in text.columns:
        v = F.col(c)
        present = v.isNotNull() & (v != "")
        is_long = v.rlike(_BIGINT_TEXT) & F.expr(f"try_cast(`{c}` AS BIGINT)").isNotNull()
        is_double = v.rlike(_DOUBLE_TEXT)
        is_date = v.rlike(_DATE_TEXT) & F.try_to_date(v, "yyyy-MM-dd").isNotNull()
        aggs += [
            F.count_if(present).alias(f"{c}__n"),
            F.count_if(present & is_long).alias(f"{c}__long"),
            F.count_if(present & is_double).alias(f"{c}__double"),
            F.count_if(present & is_date).alias(f"{c}__date"),
        ]
    row = text.agg(*aggs).first()
    types = {}
    for c in text.columns:
        n = row[f"{c}__n"]
        if n == 0:
            types[c] = "string"
        elif row[f"{c}__long"] == n:
            types[c] = "bigint"
        elif row[f"{c}__double"] == n:
            types[c] = "double"
        elif row[f"{c}__date"] == n:
            types[c] = "date"
        else:
            types[c] = "string"
    return types


def load_csv_inferred(spark: SparkSession, path: str) -> tuple[DataFrame, dict[str, str]]:
    """Load an extract, typing its columns from their values.

    Returns the typed DataFrame and the detected type per column.  Empty
    fields load as NULL.
    """
    text = read_csv_as_text(spark, path, csv_header(spark, path))
    types = detect_column_types(text)
    typed = text.select(*[
        (F.col(c) if types[c] == "string" else
         F.to_date(F.col(c), "yyyy-MM-dd") if types[c] == "date" else
         F.col(c).cast(_TYPES[types[c]])).alias(c)
        for c in text.columns
    ])
    return typed, types
