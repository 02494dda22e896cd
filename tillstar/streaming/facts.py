"""Streamed transaction events in a fact table that holds each published message once.

A message may be delivered again at any later time, so no window of remembered ids is long enough.  But all
deliveries of a message carry the same payload, hence the same event day, and the table is stored by day: a
micro-batch looks for its messages only among the days it has events of.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tillstar.streaming.consumer import ConsumerPaths, decoded_stream, run_to_end, start_decoder, start_rejects_sink

FACT_EVENTS = ("message_id string, transaction_id bigint, customer_id bigint, product_id bigint, quantity bigint, total_price double, "
               "transaction_date date")
#: A day before all others, whose empty folder lets any choice of days be read.
NO_DAY = "0001-01-01"


def read_slots(spark: SparkSession, folder: str, schema: str, slot: str, values: list | None = None) -> DataFrame:
    """The rows stored in ``folder`` by the column ``slot``, or those of ``values`` alone, of which only the folders are opened."""
    reader = spark.read.schema(schema).option("basePath", folder)
    if values is None:
        return reader.parquet(folder)
    names = ",".join([NO_DAY, *map(str, values)])
    return reader.parquet(f"{folder}/{slot}={{{names}}}")


def append_once(events: DataFrame, folder: str, schema: str, slot: str) -> list:
    """Append the rows of ``events`` whose message_id ``folder`` doesn't hold yet, and return the values of ``slot`` they were looked for in.

    ``events`` has each message once, and ``slot`` is the same in all deliveries of a message.  Safe to repeat: what an
    interrupted run stored is found again and not stored twice.
    """
    values = [r[0] for r in events.select(slot).distinct().collect()]
    if values:
        known = read_slots(events.sparkSession, folder, schema, slot, values).select(slot, "message_id")
        new = events.join(known, [slot, "message_id"], "left_anti")
        new.hint("rebalance", slot).write.mode("append").partitionBy(slot).parquet(folder)
    return values


def create_slots(spark: SparkSession, folder: str, schema: str, slot: str) -> None:
    """Create ``folder`` with an empty slot, if it is missing."""
    spark.createDataFrame([], schema).drop(slot).write.mode("ignore").parquet(f"{folder}/{slot}={NO_DAY}")


def fact_events(spark: SparkSession, folder: str, days: list | None = None) -> DataFrame:
    """The stored fact rows, or those of ``days`` alone."""
    return read_slots(spark, folder, FACT_EVENTS, "transaction_date", days)


def append_events(decoded: DataFrame, folder: str) -> None:
    """Append the valid events of ``decoded`` whose messages ``folder`` doesn't hold yet, each once."""
    events = decoded.where("valid").dropDuplicates(["message_id"]).select(
        "message_id", "transaction_id", "customer_id", "product_id", "quantity", F.col("price").alias("total_price"),
        F.to_date("event_ts").alias("transaction_date")).persist()
    append_once(events, folder, FACT_EVENTS, "transaction_date")
    events.unpersist()


def start_fact_load(deliveries: DataFrame, paths: ConsumerPaths, available_now: bool = False, interval: str = "10 seconds") -> list[StreamingQuery]:
    """Load streamed events into the fact table at ``paths.facts``; undecodable messages go to the rejects table.

    Deliveries are decoded once, into a stored table that both outputs follow.  With ``available_now`` all available
    input is decoded first, then loaded.  Each query resumes from its checkpoint after a stop.
    """
    spark = deliveries.sparkSession
    create_slots(spark, paths.facts, FACT_EVENTS, "transaction_date")
    decoder = start_decoder(deliveries, paths, available_now, interval)
    if available_now:
        run_to_end([decoder])
    decoded = decoded_stream(spark, paths)
    writer = decoded.writeStream.option("checkpointLocation", paths.checkpoint("facts")).foreachBatch(lambda batch, _: append_events(batch, paths.facts))
    facts = (writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=interval)).start()
    queries = [facts, start_rejects_sink(decoded, paths, available_now, interval)]
    return queries if available_now else [decoder, *queries]
