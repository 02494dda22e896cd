"""Buying sessions: late and repeated events over several runs of the stream, against a plain Python version."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from tillstar.functions.messages import decode_messages
from tillstar.session import run_folder
from tillstar.sources.tables import read_table
from tillstar.streaming.consumer import ConsumerPaths, message_stream, run_to_end
from tillstar.streaming.sessions import buying_sessions, start_buying_sessions


def _expected(messages, pause):
    events = decode_messages(messages).where("valid").dropDuplicates(["message_id"]).select("customer_id", F.unix_seconds("event_ts"), "price")
    out = []
    for customer, at, price in sorted(tuple(r) for r in events.collect()):
        if out and out[-1][0] == customer and at - out[-1][2] < pause:
            last = out[-1]
            last[2], last[3], last[4] = at, last[3] + 1, last[4] + price
        else:
            out.append([customer, at, at, 1, price])
    return [(*s[:4], round(s[4], 4)) for s in out]


def test_late_events_join_sessions_across_runs(spark, small):
    messages = read_table(spark, small, "transaction_messages").where("arrival_ts < '2025-09-04'")
    root, pause = run_folder(spark, "sessions-test"), 7200  # long enough for many sessions to go on past a quarter of a day
    landing, paths = f"{root}/landing", ConsumerPaths(f"{root}/consumer")
    held_back = F.crc32("message_id") % 3 == 0  # arrive in the second run, between events of the first
    for part in (messages.where(~held_back), messages.where(held_back | (F.crc32("message_id") % 7 == 0))):
        part.coalesce(1).write.mode("append").parquet(landing)
        run_to_end([start_buying_sessions(message_stream(spark, landing), paths, pause, available_now=True)])
    found = buying_sessions(spark, paths, pause).select("customer_id", F.unix_seconds("session_start"), F.unix_seconds("session_end"), "purchases", F.round("amount", 4))
    expected = _expected(messages, pause)
    assert sorted(tuple(r) for r in found.collect()) == expected
    assert any(start // 21600 != end // 21600 for _, start, end, *_ in expected)


def test_a_pause_of_the_full_length_ends_a_session(spark):
    day = dt.datetime(2025, 9, 1, 5, 56, tzinfo=dt.timezone.utc)  # events made up for the test, around the end of a quarter
    payload = '{{"transaction_id": 1, "customer_id": 7, "product_id": 2, "quantity": 1, "price": 10.5, "timestamp": "{:%Y-%m-%d %H:%M:%S}"}}'
    seconds = [0, 299, 599, 898, 898]
    rows = [(f"m{i}", day, day, bytearray(payload.format(day + dt.timedelta(seconds=s)).encode())) for i, s in enumerate(seconds)]
    root = run_folder(spark, "sessions-test")
    spark.createDataFrame(rows, "message_id string, publish_time timestamp, arrival_ts timestamp, payload binary").write.parquet(f"{root}/landing")
    paths = ConsumerPaths(f"{root}/consumer")
    run_to_end([start_buying_sessions(message_stream(spark, f"{root}/landing"), paths, available_now=True)])
    found = buying_sessions(spark, paths).orderBy("session_start").select("purchases", "amount").collect()
    assert [tuple(r) for r in found] == [(2, 21.0), (3, 31.5)]
