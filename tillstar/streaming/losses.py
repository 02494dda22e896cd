"""Published messages that never reach the consumer, found from the producer's log and the deliveries.

Both streams are appended to tables stored by day.  A report then covers the messages whose time limit ran out since the
last one: it opens only the days that these messages and their deliveries can lie in, however long the streams have run.
A join of the two streams inside the stream engine would drop log rows that are read after later deliveries,
and with them the loss.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tillstar.streaming.consumer import ConsumerPaths

#: A message that hasn't arrived this long after it was published is lost.
LIMIT = dt.timedelta(hours=7)


def start_loss_watch(published: DataFrame, deliveries: DataFrame, paths: ConsumerPaths, available_now: bool = False,
                     interval: str = "10 seconds") -> list[StreamingQuery]:
    """Store what was published (message_id, publish_time) and delivered (message_id, arrival_ts) for :func:`report_losses`."""
    queries = []
    for name, stream, time in (("published", published, "publish_time"), ("delivered", deliveries, "arrival_ts")):
        rows = stream.select("message_id", F.col(time).alias("at"), F.to_date(time).alias("day"))
        writer = rows.writeStream.partitionBy("day").option("checkpointLocation", paths.checkpoint(name)).format("parquet")
        writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=interval)
        queries.append(writer.start(f"{paths.losses}/{name}"))
    return queries


def lost_messages(spark: SparkSession, paths: ConsumerPaths) -> DataFrame:
    """All losses reported so far: ``message_id`` and ``publish_time``."""
    return spark.read.schema("message_id string, publish_time timestamp").parquet(f"{paths.losses}/lost")


def report_losses(spark: SparkSession, paths: ConsumerPaths, limit: dt.timedelta = LIMIT, reading_delay: dt.timedelta = dt.timedelta(0)) -> None:
    """Add the messages to the report whose ``limit`` ran out before the latest arrival and that weren't delivered by then.

    Call it as often as losses should be known.  Each message is reported once, also if a report is interrupted and repeated.  A delivery after
    the limit doesn't undo a loss.  On a live stream, ``reading_delay`` is how much later than others a row may be read: reports stay
    that far behind the latest arrival.  A delivery counts if its clock is at most a day behind the producer's.
    """
    stored = lambda name: spark.read.schema("message_id string, at timestamp, day date").parquet(f"{paths.losses}/{name}")
    spark.createDataFrame([], "until timestamp").write.mode("ignore").parquet(f"{paths.losses}/reported")
    spark.createDataFrame([], "message_id string, publish_time timestamp").write.mode("ignore").parquet(f"{paths.losses}/lost")
    micros = lambda t: F.timestamp_micros(F.lit(t))
    done = spark.read.schema("until timestamp").parquet(f"{paths.losses}/reported").agg(F.unix_micros(F.max("until"))).first()[0]
    delivered = stored("delivered")
    newer = delivered if done is None else delivered.where((F.col("day") >= F.to_date(micros(done))) & (F.col("at") > micros(done)))
    latest = newer.agg(F.unix_micros(F.max("at"))).first()[0]
    if latest is None:
        return
    until = latest - reading_delay // dt.timedelta(microseconds=1)
    if done is not None and until <= done:
        return
    allowed = limit // dt.timedelta(microseconds=1)
    due = stored("published").where((F.col("day") <= F.to_date(micros(until - allowed))) & (F.col("at") < micros(until - allowed)))
    lost = lost_messages(spark, paths)
    if done is not None:
        start = micros(done - allowed)
        due = due.where((F.col("day") >= F.to_date(start)) & (F.col("at") >= start))
        delivered = delivered.where(F.col("day") >= F.date_sub(F.to_date(start), 1))
        lost = lost.where(F.col("publish_time") >= start)
    arrived = delivered.groupBy("message_id").agg(F.min("at").alias("first_arrival"))
    in_time = F.unix_micros("first_arrival") <= F.unix_micros("at") + allowed
    missing = due.join(arrived, "message_id", "left").where(~F.coalesce(in_time, F.lit(False)))
    missing.select("message_id", F.col("at").alias("publish_time")).join(lost.select("message_id"), "message_id", "left_anti").write.mode("append").parquet(f"{paths.losses}/lost")
    spark.range(1).select(micros(until).alias("until")).write.mode("append").parquet(f"{paths.losses}/reported")
