"""Minute counts in batch and on a real stream, idle minutes, restarts."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from tillstar.functions.messages import decode_messages
from tillstar.schemas import TRANSACTION_MESSAGES
from tillstar.session import run_folder
from tillstar.sources.tables import read_table
from tillstar.streaming.consumer import ConsumerPaths, summed_totals, message_stream, run_to_end, valid_event_totals
from tillstar.streaming.publish import messages_from_lines, parse_payload

UTC = dt.timezone.utc


def _at(h, m, s):
    return dt.datetime(2025, 9, 1, h, m, s, tzinfo=UTC)


def _window_fixture(spark):
    # Deliveries made up for the test: four valid minutes' worth and one malformed payload.
    ok = bytearray(b'{"transaction_id": 1}')
    rows = [("a", _at(0, 0, 0), _at(0, 0, 0), ok), ("b", _at(0, 0, 59), _at(0, 0, 59), ok),
            ("c", _at(0, 1, 0), _at(0, 1, 0), ok), ("d", _at(0, 3, 10), _at(0, 3, 10), ok),
            ("e", _at(0, 3, 10), _at(0, 3, 10), ok), ("x", _at(0, 0, 30), _at(0, 0, 30), bytearray(b"{oops"))]
    return spark.createDataFrame(rows, TRANSACTION_MESSAGES)


def test_published_messages_parse_back(spark):
    lines = spark.createDataFrame([(1, None, 3, 2, 4.5, dt.date(2025, 9, 1)), (2, 7, None, None, None, None),
                                   (3, 8, 9, 1, 2.0, dt.date(2025, 9, 2))],
                                  "transaction_id bigint, customer_id bigint, product_id bigint, quantity bigint, "
                                  "price double, transaction_date date")
    msgs = messages_from_lines(lines)
    texts = [bytes(r.payload).decode() for r in msgs.collect()]
    assert sum('"customer_id":null' in t or '"product_id":null' in t for t in texts) == 2
    back = sorted(tuple(r) for r in parse_payload(msgs).collect())
    assert back == [(1, None, 3, 2, 4.5, "2025-09-01 00:00:00"), (2, 7, None, None, None, None),
                    (3, 8, 9, 1, 2.0, "2025-09-02 00:00:00")]
    decoded = decode_messages(msgs.withColumn("arrival_ts", F.current_timestamp()))
    assert decoded.where("accepted").count() == 3 and decoded.where("valid").count() == 1


def test_events_sink_equals_batch(spark, small):
    from tillstar.functions.messages import typed_events
    from tillstar.streaming.consumer import start_events_sink

    paths = ConsumerPaths(run_folder(spark, "events-test"))
    run_to_end(start_events_sink(message_stream(spark, small, "transaction_messages.parquet"), paths, available_now=True))
    streamed = sorted((tuple(r) for r in spark.read.parquet(paths.events).collect()), key=str)
    batch = sorted((tuple(r) for r in typed_events(read_table(spark, small, "transaction_messages")).collect()), key=str)
    assert streamed == batch


def test_late_files_and_replayed_batches_count_once(spark):
    # Deliveries made up for the test: one file per minute, read one per trigger and not in order of arrival.
    from tillstar.streaming.consumer import minute_counts, start_totals

    root = run_folder(spark, "late-files")
    body = bytearray(b'{"transaction_id": 1}')
    paths = ConsumerPaths(f"{root}/consumer")

    def consume():
        stream = message_stream(spark, f"{root}/landing", max_files_per_trigger=1)
        run_to_end([start_totals(stream, minute_counts, paths.counts, paths.checkpoint("counts"), True)])
        return sorted((r.window_start.minute, r.transaction_count) for r in summed_totals(
            spark, paths.counts, ["window_start", "window_end"]).collect())

    for minutes in ((10, 20, 0), (1, 10)):
        for m in minutes:
            rows = [(str(i), _at(0, m, i), _at(0, m, i), body) for i in range(2)]
            spark.createDataFrame(rows, TRANSACTION_MESSAGES).coalesce(1).write.mode("append").parquet(f"{root}/landing")
        got = consume()  # the second time a restart
    assert got == [(0, 2), (1, 2), (10, 4), (20, 2)]
    spark.read.parquet(f"{paths.counts}/batch_id=0").write.mode("append").parquet(f"{paths.counts}/batch_id=0")
    assert consume() == got


def test_published_day_is_consumed_whole(spark, small):
    from tillstar.jobs import stream_publish_consume_check

    rows = stream_publish_consume_check(spark, small).collect()
    assert rows and all(r.matches and r.published for r in rows)


def test_live_report_has_idle_minutes_once_across_a_restart(spark):
    # Deliveries made up for the test; the first minute has a rejected one only.
    from tillstar.streaming.consumer import start_closed_minute_report

    root = run_folder(spark, "live-report")
    paths, body = ConsumerPaths(f"{root}/consumer"), bytearray(b"{}")
    for rows in ([(0, bytearray(b"{oops")), (2, body), (2, body), (3, body)], [(3, body), (6, body), (9, body)]):
        rows = [(str(i), _at(0, m, i), _at(0, m, i), payload) for i, (m, payload) in enumerate(rows)]
        spark.createDataFrame(rows, TRANSACTION_MESSAGES).coalesce(1).write.mode("append").parquet(f"{root}/landing")
        run_to_end([start_closed_minute_report(message_stream(spark, f"{root}/landing"), paths, "0 seconds", available_now=True)])
    got = sorted((r.window_end.minute, r.transaction_count) for r in spark.read.parquet(paths.report).collect())
    assert got == [(1, 0), (2, 0), (3, 2), (4, 2), (5, 0), (6, 0), (7, 1), (8, 0), (9, 0)]


def test_event_totals_decode_each_delivery_once(spark):
    # Made-up deliveries: a valid event twice, one without its price, text that is no JSON, and none at all.
    event = b'{"transaction_id": 1, "customer_id": 2, "product_id": 3, "quantity": 4, "price": 5.5, "timestamp": "2025-09-01 10:00:00"}'
    payloads = [event, event, event.replace(b'"price": 5.5, ', b"").replace(b'"product_id": 3', b'"product_id": 9'), b"oops", None]
    deliveries = spark.createDataFrame([(p and bytearray(p),) for p in payloads], "payload binary")
    totals = valid_event_totals(deliveries, ["product_id"])
    assert [tuple(r) for r in totals.collect()] == [(3, 2, 8, 11.0)]
    plan = totals._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("ArrowEvalPython") == 1 and plan.count('"transaction_id": ?') == 1
