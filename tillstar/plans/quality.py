"""Data-quality checks on the source tables, run before (or beside) a load.

They measure what the warehouse load stumbles on: repeated rows, references
that point nowhere, receipts without lines or stored twice, late entries,
dirty customer fields and schema drift.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tillstar.functions.dates import parse_month_first_date
from tillstar.operators.ordered import prefix_max_before
from tillstar.schemas import SOURCES
from tillstar.session import maybe_broadcast, shared_root
from tillstar.sources.tables import schema_problems


def _union(frames: list[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, frames)


def duplicate_rows(name: str, df: DataFrame) -> DataFrame:
    """total_rows, distinct_rows and extra_copies of one table (NULL equals NULL)."""
    groups = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("_copies"))
    return groups.agg(F.sum("_copies").alias("total_rows"), F.count(F.lit(1)).alias("distinct_rows")).select(
        F.lit(name).alias("table_name"),
        F.coalesce("total_rows", F.lit(0)).cast("long").alias("total_rows"),
        F.col("distinct_rows").cast("long"),
        (F.coalesce("total_rows", F.lit(0)) - F.col("distinct_rows")).cast("long").alias("extra_copies"))


def duplicate_source_rows(tables: dict[str, DataFrame]) -> DataFrame:
    """Exact repeated rows per source table."""
    return _union([duplicate_rows(name, df) for name, df in tables.items()])


def _orphans(check: str, rows: DataFrame, parents: DataFrame, key: str, parent_key: str) -> DataFrame:
    refs = rows.select(F.col(key).alias("_k")).where(F.col("_k").isNotNull())
    known = parents.select(F.col(parent_key).alias("_k")).where(F.col("_k").isNotNull()).distinct()
    missing = refs.join(known, "_k", "left_anti")
    return missing.agg(F.count(F.lit(1)).alias("bad_rows"), F.count_distinct("_k").alias("distinct_keys")).select(
        F.lit(check).alias("check_name"), "bad_rows", "distinct_keys")


def orphan_references(transactions: DataFrame, items: DataFrame, products: DataFrame, customers: DataFrame) -> DataFrame:
    """Rows whose references point nowhere, per check: bad_rows and distinct_keys."""
    return _union([
        _orphans("item_without_transaction", items, transactions, "transaction_id", "transaction_id"),
        _orphans("item_without_product", items, products, "product_id", "product_id"),
        _orphans("transaction_without_customer", transactions, customers, "customer_id", "customer_id"),
    ])


def transactions_without_items(transactions: DataFrame, items: DataFrame) -> DataFrame:
    """Receipts no line item carries, with their smallest customer_id and date."""
    with_lines = items.select("transaction_id").where(F.col("transaction_id").isNotNull()).distinct()
    bare = transactions.where(F.col("transaction_id").isNotNull()).join(with_lines, "transaction_id", "left_anti")
    return bare.groupBy("transaction_id").agg(F.min("customer_id").alias("customer_id"),
                                              F.min("transaction_date").alias("transaction_date"))


def conflicting_transaction_dates(transactions: DataFrame) -> DataFrame:
    """Receipt ids stored more than once, with the dates they carry and whether they conflict.

    Ids are counted alone first, so that tasks hold dates and customers of repeated ids only.
    """
    t = transactions.where(F.col("transaction_id").isNotNull()).select("transaction_id", "transaction_date", "customer_id")
    shared_root(t.sparkSession)
    repeated = t.groupBy("transaction_id").count().where("count >= 2").select("transaction_id").checkpoint()
    g = t.join(maybe_broadcast(repeated), "transaction_id", "left_semi").groupBy("transaction_id").agg(
        F.count(F.lit(1)).alias("copies"),
        F.count_distinct("transaction_date").alias("distinct_dates"),
        F.min("transaction_date").alias("first_date"), F.max("transaction_date").alias("last_date"),
        F.min("customer_id").alias("_least"), F.max("customer_id").alias("_greatest"), F.count("customer_id").alias("_known"))
    customers_differ = F.when(F.col("_known") == 0, False).otherwise((F.col("_known") < F.col("copies")) | (F.col("_least") != F.col("_greatest")))
    return g.select("transaction_id", "copies", "distinct_dates", "first_date", "last_date",
                    ((F.col("distinct_dates") > 1) | customers_differ).alias("conflict"))


def late_entered_receipts(transactions: DataFrame) -> DataFrame:
    """Rows dated before the latest date among rows with a smaller transaction_id."""
    dated = transactions.where(F.col("transaction_date").isNotNull() & F.col("transaction_id").isNotNull()) \
        .select("transaction_id", "transaction_date")
    marked = prefix_max_before(dated, "transaction_id", "transaction_date", "high_water")
    return marked.where(F.col("transaction_date") < F.col("high_water")).select(
        "transaction_id", "transaction_date", "high_water",
        F.datediff("high_water", "transaction_date").cast("int").alias("days_late"))


_VALID_EMAIL = r"^[^@]+@[^@]+\z"
_PADDED = r"^\s|\s\z"


def customer_field_quality(customers: DataFrame) -> DataFrame:
    """Per customer field: missing values, padded text and invalid values."""
    stats = []
    for c in ("name", "email", "city", "signup_date"):
        v = F.col(c)
        missing = v.isNull() | (v == "")
        padded = v.isNotNull() & v.rlike(_PADDED)
        if c == "email":
            t = F.trim(v)
            invalid = v.isNotNull() & (~t.rlike(_VALID_EMAIL) | t.contains(" "))
        elif c == "signup_date":
            invalid = v.isNotNull() & (v != "") & parse_month_first_date(v).isNull()
        else:
            invalid = F.lit(False)
        stats += [F.count_if(missing).alias(f"{c}__nulls"), F.count_if(padded).alias(f"{c}__padded"),
                  F.count_if(invalid).alias(f"{c}__invalid")]
    wide = customers.agg(*stats)
    rows = ", ".join(f"'{c}', `{c}__nulls`, `{c}__padded`, `{c}__invalid`" for c in ("name", "email", "city", "signup_date"))
    return wide.selectExpr(f"stack(4, {rows}) AS (column_name, nulls, padded, invalid)")


def schema_drift(spark: SparkSession, tables: dict[str, DataFrame],
                 declared: dict[str, StructType] = SOURCES) -> DataFrame:
    """Missing, extra and retyped columns of each table against its declared schema."""
    problems = [p for name, df in tables.items() for p in schema_problems(name, df.schema, declared[name])]
    return spark.createDataFrame(problems, "table_name string, column_name string, problem string")
