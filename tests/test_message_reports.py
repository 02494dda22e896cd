"""Message reports against a plain-Python model of the same rules, on the odd tables."""

from __future__ import annotations

import collections
import datetime as dt
import json
import math

import pyarrow.parquet as pq
import pytest

from tillstar import jobs

UTC = dt.timezone.utc
MINUTE = dt.timedelta(minutes=1)


def _naive(ts):
    return ts.astimezone(UTC).replace(tzinfo=None) if ts.tzinfo else ts


def _event(payload: bytes):
    """(accepted, fields, valid) by the message rules, written plainly."""
    try:
        value = json.loads(payload.decode("utf-8"))
    except ValueError:
        return False, None, False
    if not isinstance(value, dict):
        return True, None, False

    def whole(v):
        return v if type(v) is int and -2 ** 63 <= v < 2 ** 63 else None

    def number(v):
        if type(v) not in (int, float):
            return None
        try:
            f = float(v)
        except OverflowError:
            return None
        return f if math.isfinite(f) else None

    ts = value.get("timestamp")
    when = None
    if type(ts) is str and len(ts) == 19:
        try:
            when = dt.datetime.strptime(ts, "%Y-%m-%d %H:%M:%S")
        except ValueError:
            when = None
    fields = {"transaction_id": whole(value.get("transaction_id")), "quantity": whole(value.get("quantity")),
              "customer_id": whole(value.get("customer_id")), "product_id": whole(value.get("product_id")),
              "price": number(value.get("price")), "event_ts": when}
    return True, fields, all(v is not None for v in fields.values())


@pytest.fixture(scope="module")
def model(data_root):
    folder = f"{data_root}/odd"
    rows = []
    for r in pq.read_table(f"{folder}/transaction_messages.parquet").to_pylist():
        accepted, fields, valid = _event(r["payload"])
        rows.append({"id": r["message_id"], "pub": _naive(r["publish_time"]), "arr": _naive(r["arrival_ts"]),
                     "accepted": accepted, "fields": fields, "valid": valid})
    return folder, rows


def _minute(t):
    return t.replace(second=0, microsecond=0)


def _rows(df):
    return [tuple(_naive(v) if isinstance(v, dt.datetime) else v for v in r) for r in df.collect()]


def test_minute_counts_with_zeros(spark, model):
    folder, rows = model
    counts = collections.Counter(_minute(r["arr"]) for r in rows if r["accepted"])
    lo, hi = _minute(min(r["arr"] for r in rows)), _minute(max(r["arr"] for r in rows))
    expected, t = [], lo
    while t <= hi:
        expected.append((t, t + MINUTE, counts.get(t, 0)))
        t += MINUTE
    assert sorted(_rows(jobs.minute_counts_with_zeros(spark, folder))) == expected


def test_distinct_messages_per_minute(spark, model):
    folder, rows = model
    first = {}
    for r in rows:
        if r["accepted"]:
            first[r["id"]] = min(first.get(r["id"], r["arr"]), r["arr"])
    per_first = collections.Counter(_minute(t) for t in first.values())
    deliveries = collections.Counter(_minute(r["arr"]) for r in rows if r["accepted"])
    expected = sorted((m, m + MINUTE, n, deliveries[m]) for m, n in per_first.items())
    assert sorted(_rows(jobs.distinct_messages_per_minute(spark, folder))) == expected


def test_event_time_minute_counts(spark, model):
    folder, rows = model
    counted, dropped = collections.Counter(), collections.Counter()
    for r in rows:
        if r["valid"]:
            start = _minute(r["fields"]["event_ts"])
            (counted if r["arr"] < start + MINUTE + dt.timedelta(minutes=10) else dropped)[start] += 1
    minutes = set(counted) | set(dropped)
    expected = sorted((m, m + MINUTE, counted[m], dropped[m]) for m in minutes)
    assert sorted(_rows(jobs.event_time_minute_counts(spark, folder))) == expected


def test_late_messages(spark, model):
    folder, rows = model
    expected = sorted(
        (r["id"], r["fields"]["event_ts"], r["arr"], math.floor((r["arr"] - r["fields"]["event_ts"]).total_seconds()))
        for r in rows if r["valid"] and r["arr"] - r["fields"]["event_ts"] > dt.timedelta(minutes=5))
    assert sorted(_rows(jobs.late_messages(spark, folder))) == expected


def test_producer_restart_runs(spark, model):
    folder, rows = model
    first = {}
    for r in rows:
        if r["valid"] and (r["id"] not in first or r["arr"] < first[r["id"]]["arr"]):
            first[r["id"]] = r
    ordered = sorted(first.values(), key=lambda r: (r["pub"], r["id"]))
    runs, prev = [], None
    for r in ordered:
        tid = r["fields"]["transaction_id"]
        if prev is None or tid < prev:
            runs.append([])
        runs[-1].append(r)
        prev = tid
    expected = [(i + 1, run[0]["pub"], max(x["pub"] for x in run), len(run),
                 max(x["fields"]["transaction_id"] for x in run)) for i, run in enumerate(runs)]
    got = sorted(_rows(jobs.producer_restart_runs(spark, folder)))
    assert [g[0] for g in got] == [e[0] for e in expected]
    assert got == [(e[0], min(x["pub"] for x in runs[i]), e[2], e[3], e[4]) for i, e in enumerate(expected)]


def test_delivery_latency_within_rank_bounds(spark, model):
    folder, rows = model
    delays = collections.defaultdict(list)
    for r in rows:
        us = (r["arr"] - r["pub"]) // dt.timedelta(microseconds=1)
        delays[r["arr"].replace(minute=0, second=0, microsecond=0)].append(us // 1000)
    got = {r[0]: r for r in _rows(jobs.delivery_latency_quantiles(spark, folder))}
    assert set(got) == set(delays)
    for hour, values in delays.items():
        values.sort()
        n = len(values)
        assert got[hour][1] == n
        for col, p in ((2, 50), (3, 95), (4, 99)):
            target = -(-p * n // 100)
            ranks = [i + 1 for i, v in enumerate(values) if v == got[hour][col]]
            assert ranks and min(abs(k - target) for k in ranks) <= 0.01 * n + 1


def test_typed_events_whole_table(spark, model):
    folder, rows = model
    expected = collections.Counter()
    for r in rows:
        if r["accepted"]:
            f = r["fields"] or {}
            expected[(r["id"], r["arr"], f.get("transaction_id"), f.get("customer_id"), f.get("product_id"),
                      f.get("quantity"), f.get("price"), f.get("event_ts"), r["valid"])] += 1
    got = collections.Counter(_rows(jobs.typed_transaction_events(spark, folder)))
    assert got == expected
    rejected = collections.Counter(r["id"] for r in rows if not r["accepted"])
    assert collections.Counter(r[0] for r in _rows(jobs.reject_messages(spark, folder))) == rejected


def test_streamed_event_totals(spark, model):
    folder, rows = model
    per_minute = collections.defaultdict(lambda: [0, 0, 0.0])
    per_hour = collections.defaultdict(lambda: [0, 0])
    for r in rows:
        if r["valid"]:
            f = r["fields"]
            m = per_minute[_minute(r["arr"])]
            m[0] += 1
            m[1] += f["quantity"]
            m[2] += f["price"]
            h = per_hour[(r["arr"].replace(minute=0, second=0, microsecond=0), f["product_id"])]
            h[0] += 1
            h[1] += f["quantity"]
    got = {r[0]: r for r in _rows(jobs.stream_sales_per_minute(spark, folder))}
    assert set(got) == set(per_minute)
    for m, (n, units, amount) in per_minute.items():
        assert got[m][1] == m + MINUTE and got[m][2:4] == (n, units) and abs(got[m][4] - amount) < 1e-6
    hours = {(r[0], r[1]): (r[2], r[3]) for r in _rows(jobs.stream_product_counts(spark, folder))}
    assert hours == {k: tuple(v) for k, v in per_hour.items()}
