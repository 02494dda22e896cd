"""Column functions: month-first dates, label and e-mail normalisation, message decoding."""

from __future__ import annotations

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

from tillstar.functions.dates import format_run_date, parse_month_first_date
from tillstar.operators.incremental import slice_by_text_date
from tillstar.functions.messages import decode_messages, inspect_payload
from tillstar.functions.text import normalise_email, normalise_label


def test_parse_month_first_date(spark):
    cases = [
        ("09/01/2025", dt.date(2025, 9, 1)), ("9/1/2025", dt.date(2025, 9, 1)), ("12/31/2024", dt.date(2024, 12, 31)),
        ("2025-09-01", None), (" 09/01/2025", None), ("09/01/2025 ", None), ("", None), (None, None),
        ("02/30/2025", None), ("13/01/2025", None), ("15/10/2025", None), ("09/01/25", None),
        ("09/01/2025\n", None), ("009/01/2025", None),
    ]
    df = spark.createDataFrame([(t,) for t, _ in cases], "t string")
    got = [r[0] for r in df.select(parse_month_first_date(F.col("t"))).collect()]
    assert got == [d for _, d in cases]


def test_format_run_date(spark):
    patterns = {"MM/dd/yyyy": "09/01/2025", "yyyy-MM-dd": "2025-09-01", "M/d/yyyy": "9/1/2025", "d MMM yy": "1 Sep 25"}
    got = spark.range(1).select(*(format_run_date(dt.date(2025, 9, 1), p) for p in patterns)).first()
    assert list(got) == list(patterns.values())


def test_text_slice_with_single_digits_reaches_the_scan(spark, tmp_path):
    spark.createDataFrame([(1, "9/1/2025"), (2, "09/01/2025"), (3, None)], "id int, day string").write.parquet(f"{tmp_path}/t")
    df = slice_by_text_date(spark.read.parquet(f"{tmp_path}/t"), "day", dt.date(2025, 9, 1), "M/d/yyyy")
    assert [r.id for r in df.collect()] == [1]
    assert "EqualTo(day,9/1/2025)" in df._jdf.queryExecution().toString()


def test_normalise_label_and_email(spark):
    df = spark.createDataFrame([(" Email ", " A@B.example "), ("SMS", "no-at"), (None, ""), ("x", None)], "c string, e string")
    rows = df.select(normalise_label(F.col("c")), normalise_email(F.col("e"))).collect()
    assert [tuple(r) for r in rows] == [("email", "a@b.example"), ("sms", None), (None, None), ("x", None)]


# Payloads made up for the test, one per rule of the message format.
PAYLOADS = [
    (b'{"a":1}', True), (b"{}", True), (b'{"a":"x"}', True), (b"[1,2]", True), (b"42", True), (b"null", True),
    (b'"s"', True), (b"true", True), (b'{"a":NaN}', True), (b'{"a":Infinity, "b": -Infinity}', True),
    (b'{"a":1,"a":2}', True), (b' \n{"a": 1}\t\r\n', True),
    (b'{"a":1} x', False), (b"{'a':1}", False), (b"", False), (b" ", False), (b'{"a":', False),
    (b'\xef\xbb\xbf{"a":1}', False), (b'{"a":"\xff"}', False), (b"\xe9t\xe9", False), (b'{"a":1}\xe2\x80\xa8', False),
    (b'{"transaction_id": 1, "customer_id": 2, "product_id": 3, "quantity": 4, "price": 5.5, "timestamp": "2025-09-01 00:00:01"}', True),
]


def test_decode_matches_python_rules(spark):
    df = spark.createDataFrame([(str(i), bytearray(p)) for i, (p, _) in enumerate(PAYLOADS)], "message_id string, payload binary")
    got = {r["message_id"]: (r["accepted"], r["reason"]) for r in decode_messages(df).collect()}
    for i, (payload, ok) in enumerate(PAYLOADS):
        accepted, reason = got[str(i)]
        assert accepted is ok, payload
        if not ok:
            expected = "utf8" if payload in (b'{"a":"\xff"}', b"\xe9t\xe9") else "json"
            assert reason == expected, payload


def test_typed_fields(spark):
    # Made-up event payloads covering missing, mistyped and repeated fields.
    good = {"transaction_id": 7, "customer_id": 2, "product_id": 3, "quantity": 1, "price": 12.5,
            "timestamp": "2025-09-01 10:00:00"}
    variants = [
        json.dumps(good),
        json.dumps({**good, "price": "12.5"}),
        json.dumps({**good, "quantity": 1.0}),
        json.dumps({k: v for k, v in good.items() if k != "customer_id"}),
        json.dumps(good).replace('"price": 12.5', '"price": NaN'),
        json.dumps(good)[:-1] + ', "quantity": 9}',
        json.dumps({**good, "timestamp": "2025-02-30 10:00:00"}),
        json.dumps({**good, "transaction_id": 2 ** 64}),
        json.dumps([good]),
        json.dumps(good, separators=(",", ":")),
    ]
    df = spark.createDataFrame([(str(i), bytearray(v.encode())) for i, v in enumerate(variants)],
                               "message_id string, payload binary")
    rows = {r["message_id"]: r for r in decode_messages(df).collect()}
    assert rows["0"]["valid"] and rows["0"]["price"] == 12.5
    assert rows["0"]["event_ts"].replace(tzinfo=None) == dt.datetime(2025, 9, 1, 10)
    assert rows["1"]["price"] is None and not rows["1"]["valid"]
    assert rows["2"]["quantity"] is None and not rows["2"]["valid"]
    assert rows["3"]["customer_id"] is None and not rows["3"]["valid"]
    assert rows["4"]["accepted"] and rows["4"]["price"] is None
    assert rows["5"]["quantity"] == 9 and rows["5"]["valid"]
    assert rows["6"]["event_ts"] is None and not rows["6"]["valid"]
    assert rows["7"]["transaction_id"] is None
    assert rows["8"]["accepted"] and not rows["8"]["valid"] and rows["8"]["transaction_id"] is None
    assert rows["9"]["valid"]


def test_numbers_of_the_producer_layout(spark):
    # Made-up event payloads in the producer's exact layout, with and without spaces, at the limits of its numbers.
    good = '{"transaction_id": %s, "customer_id": -0, "product_id": 3, "quantity": -12, "price": %s, "timestamp": "2025-09-01 10:00:59"}'
    numbers = [("999999999999999999", "0.000000001"), ("-1", "-999999999999999.5"), ("0", "7")]
    texts = [t for n in numbers for t in (good % n, (good % n).replace(": ", ":").replace(", ", ","))]
    texts.append(json.dumps({**json.loads(texts[0]), "transaction_id": 2 ** 53 + 1, "note": ""}))  # another layout
    df = spark.createDataFrame([(i, bytearray(t.encode())) for i, t in enumerate(texts)] + [(-1, None)], "n int, payload binary").coalesce(1)
    rows = {r["n"]: r for r in decode_messages(df).collect()}
    for i, text in enumerate(texts):
        value = json.loads(text)
        assert all(rows[i][k] == value[k] for k in ("transaction_id", "customer_id", "product_id", "quantity", "price"))
        assert rows[i]["valid"] and rows[i]["event_ts"].replace(tzinfo=None) == dt.datetime(2025, 9, 1, 10, 0, 59)
    assert rows[-1]["accepted"] is None and rows[-1]["transaction_id"] is None and not rows[-1]["valid"]


def _python_accepts(payload: bytes) -> bool:
    try:
        json.loads(payload.decode("utf-8"))
    except ValueError:
        return False
    return True


def test_inspect_payload_reasons():
    assert inspect_payload(b"\xff")["reason"] == "utf8"
    assert inspect_payload(b"{")["reason"] == "json"
    assert inspect_payload(None) is None


@pytest.mark.parametrize("folder", ["odd", "sf0.001"])
def test_decode_whole_table_against_python(spark, data_root, folder):
    path = f"{data_root}/{folder}/transaction_messages.parquet"
    df = spark.read.parquet(path)
    raw = [bytes(r["payload"]) for r in df.select("payload").collect()]
    expected = sum(1 for p in raw if _python_accepts(p))
    got = decode_messages(df).where("accepted").count()
    assert got == expected
    assert decode_messages(df).where(~F.col("accepted")).count() == len(raw) - expected


def test_any_valid_json_is_accepted(spark):
    # Payloads made up for the test: texts and numbers that common parsers refuse.
    payloads = ['{"timestamp": "\\ud800"}', "7" * 5000, "[" * 20000 + "]" * 20000, '{"price": 2.5, "note": ' + "[" * 9000 + '"]"' + "]" * 9000 + "}",
                "[" * 20000 + "]" * 19999, '{"a": ' + "[" * 9000 + "x" + "]" * 9000 + "}"]
    df = spark.createDataFrame([(i, bytearray(p.encode())) for i, p in enumerate(payloads)], "i int, payload binary")
    got = {r.i: (r.accepted, r.price) for r in decode_messages(df).select("i", "accepted", "price").collect()}
    assert got == {0: (True, None), 1: (True, None), 2: (True, None), 3: (True, 2.5), 4: (False, None), 5: (False, None)}
