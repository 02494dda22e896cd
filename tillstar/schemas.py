"""Declared schemas of the source tables, the warehouse and the message stream."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql.types import (
    BinaryType,
    DateType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)


def _schema(*cols: tuple[str, object]) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in cols])


CUSTOMERS = _schema(
    ("customer_id", LongType()), ("name", StringType()), ("email", StringType()),
    ("city", StringType()), ("signup_date", StringType()),
)
PRODUCTS = _schema(
    ("product_id", LongType()), ("product_name", StringType()), ("category", StringType()),
    ("price", DoubleType()),
)
TRANSACTIONS = _schema(
    ("transaction_id", LongType()), ("customer_id", LongType()), ("transaction_date", DateType()),
)
TRANSACTION_ITEMS = _schema(
    ("transaction_id", LongType()), ("product_id", LongType()), ("quantity", LongType()),
    ("price", DoubleType()),
)
MARKETING_CAMPAIGNS = _schema(
    ("campaign_id", LongType()), ("campaign_name", StringType()), ("start_date", DateType()),
    ("end_date", DateType()), ("channel", StringType()),
)
TRANSACTION_MESSAGES = _schema(
    ("message_id", StringType()), ("publish_time", TimestampType()),
    ("arrival_ts", TimestampType()), ("payload", BinaryType()),
)

SOURCES: dict[str, StructType] = {
    "customers": CUSTOMERS,
    "products": PRODUCTS,
    "transactions": TRANSACTIONS,
    "transaction_items": TRANSACTION_ITEMS,
    "marketing_campaigns": MARKETING_CAMPAIGNS,
    "transaction_messages": TRANSACTION_MESSAGES,
}

FACT_SALES = _schema(
    ("transaction_id", LongType()), ("customer_id", LongType()), ("product_id", LongType()),
    ("quantity", LongType()), ("total_price", DoubleType()),
)
DIM_CUSTOMERS = _schema(
    ("customer_id", LongType()), ("name", StringType()), ("email", StringType()),
    ("city", StringType()), ("signup_date", DateType()),
)
DIM_PRODUCTS = PRODUCTS
DIM_DATES = _schema(("transaction_id", LongType()), ("transaction_date", DateType()))
DIM_CAMPAIGNS = MARKETING_CAMPAIGNS


@dataclass(frozen=True)
class Dimension:
    """A dimension table: its schema and the key it is upserted on."""

    name: str
    schema: StructType
    key: str
    source: str


DIMENSIONS: tuple[Dimension, ...] = (
    Dimension("dim_customers", DIM_CUSTOMERS, "customer_id", "customers"),
    Dimension("dim_products", DIM_PRODUCTS, "product_id", "products"),
    Dimension("dim_dates", DIM_DATES, "transaction_id", "transactions"),
    Dimension("dim_campaigns", DIM_CAMPAIGNS, "campaign_id", "marketing_campaigns"),
)

WAREHOUSE_TABLES: tuple[str, ...] = ("fact_sales",) + tuple(d.name for d in DIMENSIONS)

#: Fields of a transaction event message, in the producer's order.
EVENT_FIELDS: tuple[str, ...] = (
    "transaction_id", "customer_id", "product_id", "quantity", "price", "timestamp",
)


@dataclass(frozen=True)
class ManifestEntry:
    """One table of the extract manifest.

    ``date_column`` names the column a daily run slices on (None: read whole);
    ``date_format`` is set when that column holds dates as text, written with a
    Spark datetime pattern such as ``MM/dd/yyyy``.
    """

    name: str
    date_column: str | None = None
    date_format: str | None = None


#: The daily extract: three tables sliced by business date, two read whole.
DEFAULT_MANIFEST: tuple[ManifestEntry, ...] = (
    ManifestEntry("customers", "signup_date", "MM/dd/yyyy"),
    ManifestEntry("products"),
    ManifestEntry("transactions", "transaction_date"),
    ManifestEntry("transaction_items"),
    ManifestEntry("marketing_campaigns", "start_date"),
)
