"""Daily slices, projection onto the warehouse schema, sales lines and the fact guard."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillstar.functions.dates import format_run_date, parse_month_first_date
from tillstar.schemas import FACT_SALES
from tillstar.session import maybe_broadcast

FACT_COLUMNS = tuple(FACT_SALES.fieldNames())


def slice_by_date(df: DataFrame, column: str, run_date: dt.date) -> DataFrame:
    """Rows whose DATE ``column`` equals the run date; NULL dates are never kept."""
    return df.where(F.col(column) == F.lit(run_date))


def slice_by_text_date(df: DataFrame, column: str, run_date: dt.date, fmt: str = "MM/dd/yyyy") -> DataFrame:
    """Rows whose text ``column`` equals the run date written with ``fmt``, character for character."""
    return df.where(F.col(column) == format_run_date(run_date, fmt))


def slice_by_date_range(df: DataFrame, column: str, first: dt.date, last: dt.date) -> DataFrame:
    """Rows whose DATE ``column`` lies in ``[first, last]``."""
    return df.where(F.col(column).between(F.lit(first), F.lit(last)))


def conform_customers(staged: DataFrame) -> DataFrame:
    """Customers on the dimension's typed columns: text signup date parsed month-first."""
    return staged.select(
        "customer_id", "name", "email", "city",
        parse_month_first_date(F.col("signup_date")).alias("signup_date"),
    )


def conform(df: DataFrame, schema) -> DataFrame:
    """Select and cast ``df`` onto ``schema``'s columns, by name."""
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


def sales_lines(transactions: DataFrame, items: DataFrame, extra: tuple[str, ...] = (),
                small: bool | None = None, id_bounds: tuple[int, int] | None = None) -> DataFrame:
    """Pair transactions with their items on transaction_id: the sales lines.

    NULL ids never match and repeated rows on either side multiply.  Columns:
    transaction_id, customer_id, product_id, quantity, price, plus ``extra``
    columns of ``transactions``.  When the transactions side is proven small
    (one day's slice) it is broadcast and the items are scanned without a
    shuffle.  ``small`` passes an already known size verdict for the
    transactions side.  ``id_bounds`` (the smallest and largest id of
    ``transactions``) adds a redundant range filter on the items that reaches
    the Parquet scan, so row groups of other periods are skipped.
    """
    headers = transactions.select("transaction_id", "customer_id", *extra).where(F.col("transaction_id").isNotNull())
    lines = items.select("transaction_id", "product_id", "quantity", "price").where(F.col("transaction_id").isNotNull())
    if id_bounds is not None:
        lines = lines.where(F.col("transaction_id").between(*id_bounds))
    return lines.join(maybe_broadcast(headers, small), "transaction_id").select(
        "transaction_id", "customer_id", "product_id", "quantity", "price", *extra
    )


def all_sales_lines(transactions: DataFrame, items: DataFrame, extra: tuple[str, ...] = ("transaction_date",)) -> DataFrame:
    """Sales lines over the whole history (a shuffle join on transaction_id; no broadcast check)."""
    headers = transactions.select("transaction_id", "customer_id", *extra).where(F.col("transaction_id").isNotNull())
    lines = items.select("transaction_id", "product_id", "quantity", "price").where(F.col("transaction_id").isNotNull())
    return lines.join(headers, "transaction_id").select(
        "transaction_id", "customer_id", "product_id", "quantity", "price", *extra
    )


def fact_candidates(transactions: DataFrame, items: DataFrame, small: bool | None = None,
                    id_bounds: tuple[int, int] | None = None) -> DataFrame:
    """The fact rows a batch of transactions yields: total_price is the item price, unchanged."""
    return sales_lines(transactions, items, small=small, id_bounds=id_bounds).withColumnRenamed(
        "price", "total_price").select(*FACT_COLUMNS)


def new_fact_rows(candidates: DataFrame, fact: DataFrame, small: bool | None = None,
                  id_bounds: tuple[int, int] | None = None, batch_ids: DataFrame | None = None) -> DataFrame:
    """Candidates equal to no fact row in all five columns (plain equality).

    A NULL never equals, so candidates holding a NULL always pass; candidates
    are compared with the fact table only, never with each other, so repeats
    within a batch all pass.  History is first reduced to the batch's
    transaction ids with a semi join (the ids are broadcast when their measured
    size allows, or ``small`` says so), so the whole fact table is scanned but
    not shuffled.  ``id_bounds`` (the smallest and largest candidate id) adds
    a redundant range filter that reaches the Parquet scan: receipt ids rise
    with time, so row groups of other periods are skipped by their statistics.
    ``batch_ids`` are the batch's receipts (column transaction_id), where the
    caller has them: then the line items are scanned once, for the candidates.
    """
    ids = (candidates if batch_ids is None else batch_ids).select("transaction_id").where(F.col("transaction_id").isNotNull()).distinct()
    history = fact.select(*FACT_COLUMNS)
    if id_bounds is not None:
        history = history.where(F.col("transaction_id").between(*id_bounds))
    history = history.join(maybe_broadcast(ids, small), "transaction_id", "left_semi")
    return candidates.join(history, list(FACT_COLUMNS), "left_anti")
