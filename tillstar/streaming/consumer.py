"""The stream consumer: decode, set rejects aside, count per minute, with checkpoints.

Input is any streaming DataFrame of deliveries (``message_id, publish_time,
arrival_ts, payload``): a folder of Parquet files written by a broker sink or
by :func:`tillstar.streaming.publish.publish_to_folder`, or Kafka mapped to
that shape.  A decoder query decodes each delivery once and appends it, with
its verdict and typed fields, to the ``decoded`` table (a file sink, exactly
once through its commit log); the other queries read that table as a stream
and never decode again.  Each query has its own checkpoint, so a restarted
job resumes where it stopped:

``events``   decoded, typed events, one row per accepted delivery (file sink,
             exactly once through its commit log);
``rejects``  deliveries that are not UTF-8 JSON, with the reason (file sink);
``report``   one line per minute, idle ones included, once the watermark has
             closed it (append mode: each minute is reported exactly once; the
             minute still open when input pauses is reported when later data
             closes it);
``counts``   accepted deliveries per UTC minute of arrival.  Each micro-batch
             appends what it adds to each minute, under its batch id, and
             readers sum the additions.  No state and no watermark is needed,
             so a delivery counts however late it is read; a replayed batch
             repeats its own additions, which are read once.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tillstar.functions.messages import DECODED_COLUMNS, EVENT_COLUMNS, decode_messages, ensure_decoded
from tillstar.schemas import TRANSACTION_MESSAGES


def message_stream(spark: SparkSession, folder: str, file_pattern: str = "*.parquet",
                   max_files_per_trigger: int | None = None) -> DataFrame:
    """Deliveries landing in ``folder`` as Parquet files, read as a stream."""
    reader = spark.readStream.schema(TRANSACTION_MESSAGES).option("pathGlobFilter", file_pattern)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(folder)


def kafka_message_stream(spark: SparkSession, servers: str, topic: str,
                         starting_offsets: str = "earliest") -> DataFrame:
    """Deliveries from a Kafka topic in the same shape (needs the spark-sql-kafka connector).

    message_id is topic-partition-offset, so a record read again after a
    restart keeps its id; publish_time is the broker timestamp and arrival_ts
    the time the micro-batch reads it.
    """
    raw = (spark.readStream.format("kafka").option("kafka.bootstrap.servers", servers)
           .option("subscribe", topic).option("startingOffsets", starting_offsets).load())
    return raw.select(
        F.concat_ws("-", "topic", F.col("partition").cast("string"), F.col("offset").cast("string")).alias("message_id"),
        F.col("timestamp").alias("publish_time"), F.current_timestamp().alias("arrival_ts"),
        F.col("value").alias("payload"))


def minute_counts(deliveries: DataFrame, time_col: str = "arrival_ts", watermark: str = "2 minutes",
                  window: str = "1 minute") -> DataFrame:
    """Accepted deliveries per tumbling window of ``time_col`` (streaming or batch)."""
    accepted = ensure_decoded(deliveries).where("accepted").select(time_col)
    if deliveries.isStreaming:
        accepted = accepted.withWatermark(time_col, watermark)
    counts = accepted.groupBy(F.window(time_col, window).alias("w")).agg(F.count(F.lit(1)).alias("transaction_count"))
    return counts.select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"),
                         "transaction_count")


def valid_event_totals(deliveries: DataFrame, keys: list) -> DataFrame:
    """Valid events per group of ``keys`` (columns over the decoded events): count, units, amount.

    The aggregates choose the valid events: a filter before them would be moved below the decoding and decode twice.
    """
    totals = ensure_decoded(deliveries).groupBy(*keys).agg(
        F.count_if("valid").alias("event_count"), F.sum(F.when(F.col("valid"), F.col("quantity"))).alias("units"),
        F.sum(F.when(F.col("valid"), F.col("price"))).alias("amount"))
    return totals.where("event_count > 0")


@dataclass
class ConsumerPaths:
    """Where a consumer job keeps its outputs and checkpoints."""

    root: str

    @property
    def events(self) -> str:
        return f"{self.root}/events"

    @property
    def decoded(self) -> str:
        return f"{self.root}/decoded"

    @property
    def rejects(self) -> str:
        return f"{self.root}/rejects"

    @property
    def counts(self) -> str:
        return f"{self.root}/counts"

    @property
    def facts(self) -> str:
        return f"{self.root}/facts"

    @property
    def sessions(self) -> str:
        return f"{self.root}/sessions"

    @property
    def losses(self) -> str:
        return f"{self.root}/losses"

    @property
    def report(self) -> str:
        return f"{self.root}/report"

    def checkpoint(self, name: str) -> str:
        return f"{self.root}/_checkpoints/{name}"


def _trigger(writer, available_now: bool, interval: str):
    return writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=interval)


def start_events_sink(deliveries: DataFrame, paths: ConsumerPaths, available_now: bool = False,
                      interval: str = "10 seconds") -> list[StreamingQuery]:
    """Append typed events and rejects to their tables; returns both running queries."""
    decoded = ensure_decoded(deliveries)
    events = decoded.where("accepted").select(*EVENT_COLUMNS)
    rejects = decoded.where(~F.col("accepted")).select("message_id", "arrival_ts", "payload", "reason")
    queries = []
    for name, df, path in (("events", events, paths.events), ("rejects", rejects, paths.rejects)):
        writer = (df.writeStream.format("parquet").outputMode("append")
                  .option("checkpointLocation", paths.checkpoint(name)))
        queries.append(_trigger(writer, available_now, interval).start(path))
    return queries


def start_rejects_sink(deliveries: DataFrame, paths: ConsumerPaths, available_now: bool = False,
                       interval: str = "10 seconds") -> StreamingQuery:
    """Append rejected deliveries, with their reason, to the rejects table."""
    rejects = ensure_decoded(deliveries).where(~F.col("accepted")).select("message_id", "arrival_ts", "payload", "reason")
    writer = rejects.writeStream.format("parquet").outputMode("append").option(
        "checkpointLocation", paths.checkpoint("rejects"))
    return _trigger(writer, available_now, interval).start(paths.rejects)


def start_totals(deliveries: DataFrame, totals: Callable[[DataFrame], DataFrame], folder: str, checkpoint: str,
                 available_now: bool = False, interval: str = "10 seconds") -> StreamingQuery:
    """Append ``totals`` of each micro-batch's deliveries to ``folder``; :func:`summed_totals` reads their sum.

    ``totals`` gives one row per key, with columns that add up (counts, sums).
    """
    def write(batch: DataFrame, batch_id: int) -> None:
        totals(batch).write.mode("append").parquet(f"{folder}/batch_id={batch_id}")

    writer = deliveries.writeStream.option("checkpointLocation", checkpoint).foreachBatch(write)
    return _trigger(writer, available_now, interval).start()


def start_closed_minute_report(deliveries: DataFrame, paths: ConsumerPaths, watermark: str = "2 minutes",
                               label: str = "Total transaksi dalam 1 menit terakhir: ",
                               available_now: bool = False, interval: str = "10 seconds") -> StreamingQuery:
    """Append one report line per minute, once the watermark has closed the minute.

    The first minute is that of the first delivery, accepted or not.  A minute without deliveries gets its line,
    with 0, when a later one closes.  A batch replayed after a failure writes only those of its lines that are missing.
    """
    from tillstar.streaming.reports import report_line

    spark = deliveries.sparkSession
    columns = "window_end timestamp, transaction_count long, line string"
    spark.createDataFrame([], columns).write.mode("ignore").parquet(f"{paths.report}/batch_id=-1")

    def write(closed: DataFrame, batch_id: int) -> None:
        closed = closed.persist()  # one row per minute
        first, last = closed.agg(F.min(F.when(F.col("deliveries") > 0, F.col("second"))), F.max("second")).first()
        if last is not None:
            reported = spark.read.schema(f"{columns}, batch_id long").parquet(paths.report)
            before = reported.where(F.col("batch_id") < batch_id).agg(F.unix_seconds(F.max("window_end"))).first()[0]
            begin = first if before is None else before + 60
            minutes = spark.range(last + 60 if begin is None else begin, last + 60, 60).withColumnRenamed("id", "second")
            lines = minutes.join(closed, "second", "left").select(
                F.timestamp_seconds("second").alias("window_end"), F.coalesce("transaction_count", F.lit(0)).alias("transaction_count"))
            missing = lines.join(reported.where(F.col("batch_id") == batch_id).select("window_end"), "window_end", "left_anti")
            missing.select("*", report_line(label)).coalesce(1).write.mode("append").parquet(f"{paths.report}/batch_id={batch_id}")
        closed.unpersist()

    # every delivery also marks the minute before its own, so that idle minutes close without waiting for the next one
    own = F.struct(F.col("arrival_ts").alias("at"), F.col("accepted").alias("accepted"), F.lit(1).alias("delivery"))
    mark = F.struct((F.col("arrival_ts") - F.expr("INTERVAL 1 MINUTE")).alias("at"), F.lit(False).alias("accepted"), F.lit(0).alias("delivery"))
    marked = ensure_decoded(deliveries).select(F.inline(F.array(own, mark))).withWatermark("at", watermark)
    counts = marked.groupBy(F.window("at", "1 minute").alias("w")).agg(F.count_if("accepted").alias("transaction_count"), F.sum("delivery").alias("deliveries"))
    writer = counts.select(F.unix_seconds("w.end").alias("second"), "transaction_count", "deliveries").writeStream.outputMode("append").option(
        "checkpointLocation", paths.checkpoint("report")).foreachBatch(write)
    return _trigger(writer, available_now, interval).start()


def start_decoder(deliveries: DataFrame, paths: ConsumerPaths, available_now: bool = False,
                  interval: str = "10 seconds") -> StreamingQuery:
    """Decode each delivery once and append it, with verdict and typed fields, to the decoded table."""
    decoded = decode_messages(deliveries).select(*DECODED_COLUMNS)
    writer = decoded.writeStream.format("parquet").outputMode("append").option(
        "checkpointLocation", paths.checkpoint("decoded"))
    return _trigger(writer, available_now, interval).start(paths.decoded)


def decoded_stream(spark: SparkSession, paths: ConsumerPaths) -> DataFrame:
    """The decoded table read as a stream (only files its writer committed)."""
    schema = decode_messages(spark.createDataFrame([], TRANSACTION_MESSAGES)).select(*DECODED_COLUMNS).schema
    return spark.readStream.schema(schema).parquet(paths.decoded)


def start_minute_counts(deliveries: DataFrame, paths: ConsumerPaths, watermark: str = "2 minutes",
                        available_now: bool = False, interval: str = "10 seconds",
                        report: bool = True) -> list[StreamingQuery]:
    """The consumer job: decoder, per-minute counts, the rejects table and the closed-minute report.

    With ``available_now`` the decoder first consumes all available input,
    then the downstream queries consume what it decoded.
    """
    spark = deliveries.sparkSession
    decoder = start_decoder(deliveries, paths, available_now, interval)
    if available_now:
        run_to_end([decoder])
    decoded = decoded_stream(spark, paths)
    counts = start_totals(decoded, minute_counts, paths.counts, paths.checkpoint("counts"), available_now, interval)
    queries = [counts, start_rejects_sink(decoded, paths, available_now, interval)]
    if report:
        queries.append(start_closed_minute_report(decoded, paths, watermark, available_now=available_now,
                                                  interval=interval))
    return queries if available_now else [decoder] + queries


def summed_totals(spark: SparkSession, folder: str, keys: list[str]) -> DataFrame:
    """The current totals that :func:`start_totals` keeps in ``folder``: for each key, the sum over all batches.

    A batch replayed after a failure has a second copy of its rows, of which one counts.
    """
    df = spark.read.parquet(folder)
    added = [c for c in df.columns if c not in (*keys, "batch_id")]
    once = df.groupBy("batch_id", *keys).agg(*(F.max(c).alias(c) for c in added))
    return once.groupBy(*keys).agg(*(F.sum(c).alias(c) for c in added))


def run_to_end(queries: list[StreamingQuery]) -> None:
    """Wait until every (availableNow) query has consumed all input, raising its error if any."""
    for q in queries:
        q.awaitTermination()
        if q.exception() is not None:
            raise RuntimeError(str(q.exception()))
