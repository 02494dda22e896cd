"""Sales while campaigns ran: receipts under several dates on made-up rows, and what campaigns are matched with."""

from __future__ import annotations

import datetime as dt
import random

from tillstar.plans.sales import campaign_period_sales
from tillstar.schemas import SOURCES


def test_campaigns_are_matched_with_days_and_count_each_receipt_once(spark):
    draw = random.Random(3)
    day = lambda d: dt.date(2025, 9, d)
    receipts = [(draw.randrange(60), 1, draw.choice([None, *map(day, range(1, 29))])) for _ in range(150)]
    items = [(draw.randrange(70), 1, 1, draw.choice([None, 1.0, 2.5])) for _ in range(200)]
    campaigns = [(i, "made up", draw.choice([None, *map(day, range(1, 31))]), draw.choice([None, *map(day, range(1, 31))]), " SMS ") for i in range(80)]
    frames = [spark.createDataFrame(rows, SOURCES[n]) for n, rows in (("transactions", receipts), ("transaction_items", items), ("marketing_campaigns", campaigns))]
    found = campaign_period_sales(*frames)
    assert "transaction_id" not in found._jdf.queryExecution().analyzed().toString()
    wanted = {}
    for i, _, start, end, _ in campaigns:
        lines = [(r[0], x[3]) for r in receipts for x in items if r[0] == x[0] and r[2] and start and start <= r[2] <= (end or dt.date.max)]
        days = (end - start).days + 1 if start and end and end >= start else None
        wanted[i] = ("sms", days, len(lines), len({r for r, _ in lines}), sum(p or 0.0 for _, p in lines))
    assert {r[0]: tuple(r[1:]) for r in found.collect()} == wanted
    unsold = campaign_period_sales(frames[0], frames[1].limit(0), frames[2]).collect()
    assert {r[0]: tuple(r[1:]) for r in unsold} == {i: (channel, days, 0, 0, 0.0) for i, (channel, days, *_) in wanted.items()}
