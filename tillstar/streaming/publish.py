"""Publishing transaction line items as JSON messages, in the producer's format.

Each message is one UTF-8 JSON object with the fields transaction_id,
customer_id, product_id, quantity, price and timestamp (``yyyy-MM-dd
HH:mm:ss``, UTC), NULL values written as JSON ``null``.  Messages are written
to a folder (one Parquet file per task, ``message_id, publish_time,
payload``) that the consumer reads as a file stream, or to Kafka when its
connector is on the classpath.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, LongType, StringType, StructField, StructType

from tillstar.schemas import EVENT_FIELDS

EVENT_SCHEMA = StructType([
    StructField("transaction_id", LongType()), StructField("customer_id", LongType()),
    StructField("product_id", LongType()), StructField("quantity", LongType()),
    StructField("price", DoubleType()), StructField("timestamp", StringType()),
])


def event_payload(lines: DataFrame, time_col: str = "event_time") -> DataFrame:
    """Add ``payload`` (JSON bytes) built from sales lines and their event time column."""
    body = F.struct(
        F.col("transaction_id").cast("long").alias("transaction_id"),
        F.col("customer_id").cast("long").alias("customer_id"),
        F.col("product_id").cast("long").alias("product_id"),
        F.col("quantity").cast("long").alias("quantity"),
        F.col("price").cast("double").alias("price"),
        F.date_format(time_col, "yyyy-MM-dd HH:mm:ss").alias("timestamp"),
    )
    return lines.withColumn("payload", F.encode(F.to_json(body, {"ignoreNullFields": "false"}), "UTF-8"))


def messages_from_lines(lines: DataFrame) -> DataFrame:
    """Sales lines (with ``transaction_date``) as messages: message_id, publish_time, payload.

    The event time is the business date at midnight UTC.
    """
    timed = lines.withColumn("event_time", F.to_timestamp(F.col("transaction_date")))
    return event_payload(timed).select(
        F.expr("uuid()").alias("message_id"), F.current_timestamp().alias("publish_time"), "payload")


def publish_to_folder(messages: DataFrame, folder: str) -> None:
    """Append messages to a folder the consumer reads as a file stream."""
    messages.write.mode("append").parquet(folder)


def publish_to_kafka(messages: DataFrame, servers: str, topic: str) -> None:
    """Send messages to a Kafka topic (needs the spark-sql-kafka connector)."""
    (messages.select(F.col("message_id").cast("binary").alias("key"), F.col("payload").alias("value"))
     .write.format("kafka").option("kafka.bootstrap.servers", servers).option("topic", topic).save())


def parse_payload(messages: DataFrame) -> DataFrame:
    """The six event fields parsed back from published payloads."""
    parsed = F.from_json(F.col("payload").cast("string"), EVENT_SCHEMA)
    return messages.select(parsed.alias("e")).select(*[F.col(f"e.{f}").alias(f) for f in EVENT_FIELDS])
