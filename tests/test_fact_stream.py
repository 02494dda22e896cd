"""The streamed fact load: redeliveries in one batch, across restarts and repeated batches; streams over folders of parts."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tillstar import jobs
from tillstar.functions.messages import decode_messages, inspect_payload
from tillstar.session import run_folder
from tillstar.sources.tables import read_table
from tillstar.streaming.consumer import ConsumerPaths, message_stream, run_to_end
from tillstar.streaming.facts import append_events, fact_events, start_fact_load


def _expected(messages):
    events = decode_messages(messages).where("valid").groupBy("message_id").agg(
        *(F.any_value(c) for c in ("transaction_id", "customer_id", "product_id", "quantity", "price")), F.to_date(F.any_value("event_ts")))
    return sorted(tuple(r) for r in events.collect())


def test_each_message_is_loaded_once_across_restarts(spark, small):
    messages = read_table(spark, small, "transaction_messages")
    root = run_folder(spark, "fact-test")
    landing, paths = f"{root}/landing", ConsumerPaths(f"{root}/consumer")
    late = F.col("arrival_ts") >= F.lit(dt.datetime(2025, 9, 5, tzinfo=dt.timezone.utc))
    again = F.col("message_id").endswith("7")  # delivered once more, days later
    for part in (messages.where(~late), messages.where(late | again)):
        part.write.mode("append").parquet(landing)
        run_to_end(start_fact_load(message_stream(spark, landing), paths, available_now=True))
    stored = fact_events(spark, paths.facts)
    assert sorted(tuple(r) for r in stored.collect()) == _expected(messages)
    append_events(decode_messages(messages), paths.facts)  # as after a failure between storing and noting a batch
    assert stored.count() == fact_events(spark, paths.facts).count()
    assert spark.read.parquet(paths.rejects).count() > 0


def test_a_batch_opens_only_the_days_it_has(spark, small):
    root = run_folder(spark, "fact-days")
    paths = ConsumerPaths(root)
    run_to_end(start_fact_load(message_stream(spark, f"{small}/{{transaction_messages}}.parquet"), paths, available_now=True))
    day = dt.date(2025, 9, 3)
    some = fact_events(spark, paths.facts, [day, dt.date(1999, 1, 1)])
    assert {f.split("transaction_date=")[1][:10] for f in some.inputFiles()} == {"0001-01-01", "2025-09-03"}
    assert some.count() == fact_events(spark, paths.facts).where(F.col("transaction_date") == F.lit(day)).count() > 0


@pytest.mark.parametrize("name", ["stream_tumbling_count", "stream_fact_load", "closed_minute_report_sink"])
def test_streams_read_folders_of_parts_like_files(spark, small, name):
    folder = run_folder(spark, "parts")
    read_table(spark, small, "transaction_messages").orderBy("arrival_ts").coalesce(1).write.option("maxRecordsPerFile", 1000).parquet(f"{folder}/transaction_messages.parquet")
    one, parts = (getattr(jobs, name)(spark, f) for f in (small, folder))
    assert one.count() > 0 and one.exceptAll(parts).isEmpty() and parts.exceptAll(one).isEmpty()


def test_unclosed_brackets_are_rejected():
    for text in (b"[" * 100_000, b'{"a":' * 100_000, b"[" * 100_000 + b"]" * 99_999, b"]" * 100_000):
        assert inspect_payload(text) == {"accepted": False, "reason": "json", "is_object": False}
    assert inspect_payload(b"[" * 100_000 + b"]" * 100_000)["accepted"]
