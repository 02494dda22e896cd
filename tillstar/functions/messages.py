"""Decoding of transaction messages.

A delivery is *accepted* when its payload is UTF-8 text holding exactly one
JSON value (any type), surrounded only by JSON whitespace.  ``NaN``,
``Infinity`` and ``-Infinity`` count as numbers and a repeated object key is
allowed (the last value wins); a byte-order mark, trailing text, single quotes
and empty or blank payloads are rejected.  Those are the rules of Python's
``json.loads`` on ``bytes.decode("utf-8")``, which the producer and consumer
of the message format use.

Almost every payload is written by the producer in one exact shape, so
:func:`decode_messages` checks that shape once with a JVM regular expression
and cuts its fields out at the separators without leaving the JVM.  Only the
remaining payloads are handed, Arrow-batched, to a small Python check (rows on
the fast path pass a NULL, so they cost only a null bit in the Arrow batch).
"""

from __future__ import annotations

import json
import math
import re
import sys

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf
from pyspark.sql.types import (
    BooleanType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
)

_INT = r"(-?(?:0|[1-9][0-9]{0,17}))"  # at most 18 digits: always inside 64-bit range
_PRICE = r"(-?(?:0|[1-9][0-9]{0,14})(?:\.[0-9]{1,9})?)"
_TS = r"([0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2})"

#: The producer's message layout: six fields in order, with or without a space after ':' and ','.
PRODUCER_LAYOUT = (
    r'^\{"transaction_id": ?' + _INT + r', ?"customer_id": ?' + _INT + r', ?"product_id": ?' + _INT
    + r', ?"quantity": ?' + _INT + r', ?"price": ?' + _PRICE + r', ?"timestamp": ?"' + _TS + r'"\}\z'
)

TIMESTAMP_SHAPE = r"[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}$"
TIMESTAMP_TEXT = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\z"

INSPECTION = StructType([
    StructField("accepted", BooleanType()),
    StructField("reason", StringType()),
    StructField("is_object", BooleanType()),
    StructField("transaction_id", LongType()),
    StructField("customer_id", LongType()),
    StructField("product_id", LongType()),
    StructField("quantity", LongType()),
    StructField("price", DoubleType()),
    StructField("timestamp", StringType()),
])

# Executors run the check below without importing this package: its functions travel by value.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_LONG_MIN, _LONG_MAX = -(2 ** 63), 2 ** 63 - 1
_INT_FIELDS = ("transaction_id", "customer_id", "product_id", "quantity")


def _as_long(v):
    return v if type(v) is int and _LONG_MIN <= v <= _LONG_MAX else None


def _as_price(v):
    if type(v) not in (int, float):
        return None
    try:
        f = float(v)
    except OverflowError:
        return None
    return f if math.isfinite(f) else None


def _integer(digits: str) -> int | float:
    """A JSON integer; those far beyond 64 bits need no exact value."""
    return int(digits) if len(digits) < 400 else math.inf


_STRING_OR_BRACKET = re.compile(r'"(?:[^"\\]|\\.)*"|[\[\]{}]', re.DOTALL)


def _parse(text: str):
    """``json.loads`` for text nested to any depth: values nested too deep are checked, then read as 0."""
    try:
        return json.loads(text, parse_int=_integer)
    except RecursionError:
        pass
    open_values, heights, at = [[]], [0], 0
    for found in _STRING_OR_BRACKET.finditer(text):
        if found[0] in ("[", "{"):
            open_values[-1].append(text[at:found.start()])
            open_values.append([found[0]])
            heights.append(0)
            at = found.end()
        elif found[0] in ("]", "}") and len(heights) > 1:
            value, height = "".join(open_values.pop()) + text[at:found.end()], heights.pop() + 1
            at = found.end()
            if height >= 200:
                json.loads(value, parse_int=_integer)
                value, height = "0", 0
            open_values[-1].append(value)
            heights[-1] = max(heights[-1], height)
    if len(heights) > 1:
        raise ValueError("a bracket is never closed")
    return json.loads("".join("".join(v) for v in open_values) + text[at:], parse_int=_integer)


def inspect_payload(raw: bytes | None) -> dict | None:
    """Accept or reject one payload and pull out the typed event fields."""
    if raw is None:
        return None
    try:
        text = bytes(raw).decode("utf-8")
    except UnicodeDecodeError:
        return {"accepted": False, "reason": "utf8", "is_object": False}
    try:
        value = _parse(text)
    except ValueError:
        return {"accepted": False, "reason": "json", "is_object": False}
    out = {"accepted": True, "reason": None, "is_object": isinstance(value, dict)}
    if out["is_object"]:
        for name in _INT_FIELDS:
            out[name] = _as_long(value.get(name))
        out["price"] = _as_price(value.get("price"))
        ts = value.get("timestamp")
        out["timestamp"] = ts if type(ts) is str and re.match(TIMESTAMP_SHAPE, ts) else None
    return out


@pandas_udf(INSPECTION)
def _inspect(payloads: pd.Series) -> pd.DataFrame:
    given = payloads.dropna()  # few: a payload in the producer's layout comes as NULL
    frame = pd.DataFrame([inspect_payload(p) for p in given], index=given.index, columns=INSPECTION.fieldNames(), dtype=object)
    for name in _INT_FIELDS:
        frame[name] = frame[name].astype("Int64")
    frame["price"] = frame["price"].astype("float64")
    for name in ("accepted", "is_object"):
        frame[name] = frame[name].astype("boolean")
    frame["reason"] = frame["reason"].astype("object")
    frame["timestamp"] = frame["timestamp"].astype("object")
    return frame.reindex(payloads.index)


def _layout_number(text: Column, i: int) -> Column:
    """The ``i``-th field (of the first five) of a text in the producer's layout, whose numbers hold no separator."""
    return F.substring_index(F.substring_index(text, ",", i), ":", -1)


def _layout_timestamp(text: Column) -> Column:
    """The last quoted text of a text in the producer's layout."""
    return F.substring_index(F.substring_index(text, '"', -2), '"', 1)


def decode_messages(messages: DataFrame, payload: str = "payload") -> DataFrame:
    """Add the decoding verdict and the typed event fields to each delivery.

    Added columns: ``accepted`` (bool), ``reason`` ('utf8' or 'json' for
    rejected deliveries, else NULL), ``payload_text`` (decoded text of accepted
    deliveries), ``transaction_id``, ``customer_id``, ``product_id``,
    ``quantity`` (BIGINT when the field is a JSON integer in 64-bit range),
    ``price`` (DOUBLE when a finite JSON number), ``event_ts`` (the
    ``timestamp`` field read as UTC ``yyyy-MM-dd HH:mm:ss``) and ``valid``
    (an object carrying all six fields with those types).
    """
    text = F.col(payload).cast("string")
    fast_c, slow_c = F.col("_fast"), F.col("_slow")
    staged = messages.withColumn("_fast", text.rlike(PRODUCER_LAYOUT)).withColumn(
        "_slow", _inspect(F.when(~fast_c, F.col(payload))))

    def field(i: int, name: str, dtype: str) -> Column:
        return F.when(fast_c, _layout_number(text, i).cast(dtype)).otherwise(slow_c[name])

    ts_text = F.when(fast_c, _layout_timestamp(text)).otherwise(slow_c["timestamp"])
    event_ts = F.when(ts_text.rlike(TIMESTAMP_TEXT), F.try_to_timestamp(ts_text, F.lit("yyyy-MM-dd HH:mm:ss")))
    accepted = fast_c | F.coalesce(slow_c["accepted"], F.lit(False))
    out = (
        staged.withColumn("accepted", accepted)
        .withColumn("reason", F.when(~F.col("accepted"), slow_c["reason"]))
        .withColumn("payload_text", F.when(F.col("accepted"), text))
        .withColumn("transaction_id", field(1, "transaction_id", "bigint"))
        .withColumn("customer_id", field(2, "customer_id", "bigint"))
        .withColumn("product_id", field(3, "product_id", "bigint"))
        .withColumn("quantity", field(4, "quantity", "bigint"))
        .withColumn("price", field(5, "price", "double"))
        .withColumn("event_ts", event_ts)
    )
    is_object = fast_c | F.coalesce(slow_c["is_object"], F.lit(False))
    complete = F.lit(True)
    for name in ("transaction_id", "customer_id", "product_id", "quantity", "price", "event_ts"):
        complete = complete & F.col(name).isNotNull()
    return out.withColumn("valid", F.col("accepted") & is_object & complete).drop("_fast", "_slow")


DECODED_COLUMNS = (
    "message_id", "publish_time", "arrival_ts", "payload", "accepted", "reason", "transaction_id", "customer_id",
    "product_id", "quantity", "price", "event_ts", "valid",
)


def ensure_decoded(deliveries: DataFrame) -> DataFrame:
    """Deliveries with their decoding columns: decoded now, or as already stored by a decoder."""
    if "accepted" in deliveries.columns:
        return deliveries
    return decode_messages(deliveries)


def accepted_messages(messages: DataFrame) -> DataFrame:
    """Deliveries the consumer accepts: message_id, arrival_ts, payload_text."""
    return decode_messages(messages).where("accepted").select("message_id", "arrival_ts", "payload_text")


def rejected_messages(messages: DataFrame) -> DataFrame:
    """Deliveries set aside: message_id, arrival_ts, payload (bytes unchanged), reason."""
    return decode_messages(messages).where(~F.col("accepted")).select("message_id", "arrival_ts", "payload", "reason")


EVENT_COLUMNS = (
    "message_id", "arrival_ts", "transaction_id", "customer_id", "product_id", "quantity",
    "price", "event_ts", "valid",
)


def typed_events(messages: DataFrame) -> DataFrame:
    """Accepted deliveries with their typed event fields and validity flag."""
    return decode_messages(messages).where("accepted").select(*EVENT_COLUMNS)


def valid_events(messages: DataFrame) -> DataFrame:
    """Accepted deliveries that are complete, well-typed transaction events."""
    return decode_messages(messages).where("valid").select(*EVENT_COLUMNS, "publish_time")
