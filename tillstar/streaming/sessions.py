"""Buying sessions on the live stream: each customer's purchases, separated by pauses.

An event may arrive at any later time, lengthen a session or join two.  So that a batch needs only what it changes, events and
sessions are stored by the quarter of the day they fall in.  A batch adds its new events to their quarters and works out the
sessions of its customers there anew, cut where the quarter ends; the newest batch counts.  Reading joins sessions
that go on into the next quarter.  No window of remembered events limits how late an event may be.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tillstar.functions.messages import ensure_decoded
from tillstar.streaming.consumer import ConsumerPaths
from tillstar.streaming.facts import append_once, create_slots, read_slots

EVENTS = "message_id string, customer_id bigint, event_ts timestamp, price double, event_quarter string"
#: Seconds without a purchase that end a session.
PAUSE = 300


def _joined(parts: DataFrame, keys: list[str], pause: int) -> DataFrame:
    """Join the ``parts`` of sessions (session_start, session_end, purchases, amount) of each group less than ``pause`` seconds apart."""
    order = Window.partitionBy(*keys).orderBy("session_start")
    gap: Column = F.unix_seconds("session_start") - F.unix_seconds(F.lag("session_end").over(order))
    numbered = parts.withColumn("_new", F.when(gap < pause, 0).otherwise(1)).withColumn("_session", F.sum("_new").over(order))
    return numbered.groupBy(*keys, "_session").agg(
        F.min("session_start").alias("session_start"), F.max("session_end").alias("session_end"), F.sum("purchases").alias("purchases"),
        F.sum("amount").alias("amount")).drop("_session")


def start_buying_sessions(deliveries: DataFrame, paths: ConsumerPaths, pause: int = PAUSE, available_now: bool = False,
                          interval: str = "10 seconds") -> StreamingQuery:
    """Keep the sessions of all valid events below ``paths.sessions``; :func:`buying_sessions` reads them.

    Each message counts once, however often and late it is delivered.  Purchases of one second are added up before they are put in order, so a
    customer has at most 21,600 rows to order in a quarter, however many events.  A batch repeated after a failure gives the same again.
    """
    spark, events_folder = deliveries.sparkSession, f"{paths.sessions}/events"
    create_slots(spark, events_folder, EVENTS, "event_quarter")

    def update(batch: DataFrame, batch_id: int) -> None:
        events = ensure_decoded(batch).where("valid").dropDuplicates(["message_id"]).select(
            "message_id", "customer_id", "event_ts", "price", F.concat_ws("-", F.to_date("event_ts"), F.floor(F.hour("event_ts") / 6)).alias("event_quarter")).persist()
        quarters = append_once(events, events_folder, EVENTS, "event_quarter")
        if quarters:
            changed = events.select("customer_id", "event_quarter").distinct()
            stored = read_slots(spark, events_folder, EVENTS, "event_quarter", quarters).join(changed, ["customer_id", "event_quarter"], "left_semi")
            seconds = stored.groupBy("customer_id", "event_quarter", F.col("event_ts").alias("session_start")).agg(
                F.count(F.lit(1)).alias("purchases"), F.sum("price").alias("amount")).withColumn("session_end", F.col("session_start"))
            _joined(seconds, ["customer_id", "event_quarter"], pause).write.mode("append").parquet(f"{paths.sessions}/quarters/batch_id={batch_id}")
        events.unpersist()

    writer = deliveries.writeStream.option("checkpointLocation", paths.checkpoint("sessions")).foreachBatch(update)
    return (writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=interval)).start()


def buying_sessions(spark: SparkSession, paths: ConsumerPaths, pause: int = PAUSE) -> DataFrame:
    """The sessions as they are now: ``customer_id``, ``session_start``, ``session_end``, ``purchases`` and ``amount``."""
    schema = ("customer_id bigint, event_quarter string, session_start timestamp, session_end timestamp, purchases bigint, amount double, "
              "batch_id bigint")
    stored = spark.read.schema(schema).parquet(f"{paths.sessions}/quarters")
    newest = F.max("batch_id").over(Window.partitionBy("customer_id", "event_quarter"))
    current = stored.withColumn("_newest", newest).where("batch_id = _newest").dropDuplicates(["customer_id", "event_quarter", "session_start"])
    return _joined(current, ["customer_id"], pause)
