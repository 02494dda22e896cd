"""Effects of campaigns on revenue: a made-up period with known effects, and errors by the textbook formula."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pytest

from tillstar.plans.channels import channel_revenue_effects, least_squares
from tillstar.schemas import SOURCES


def test_known_effects_are_found_and_inseparable_ones_are_null(spark):
    first = dt.date(2025, 9, 1)
    day = lambda n: first + dt.timedelta(n)
    campaigns = [(1, "a", day(-5), day(9), " Email"), (2, "b", day(5), day(30), "email"), (3, "c", day(20), None, None), (4, "d", day(12), day(16), "sms"),
                 (5, "e", day(12), day(16), "store"), (6, "f", day(9), day(3), "search"), (7, "g", None, None, "search"), (8, "h", day(70), None, "display")]
    running = lambda n, *ids: sum(c[2] <= day(n) <= (c[3] or day(n)) for c in campaigns if c[0] in ids)
    revenue = [100 + 10 * (n % 7) + n + 50 * running(n, 1, 2) - 20 * running(n, 3) + 8 * running(n, 4, 5) for n in range(60)]
    receipts = spark.createDataFrame([(n, 1, day(n)) for n in range(60)], SOURCES["transactions"])
    items = spark.createDataFrame([(n, 1, 1, float(r)) for n, r in enumerate(revenue)], SOURCES["transaction_items"])
    got = {r.channel: r for r in channel_revenue_effects(receipts, items, spark.createDataFrame(campaigns, SOURCES["marketing_campaigns"]), (first, day(59))).collect()}
    assert {c: r.campaign_days for c, r in got.items()} == {"email": 36, None: 40, "sms": 5, "store": 5}
    assert got["email"].effect == pytest.approx(50) and got[None].effect == pytest.approx(-20) and got["email"].std_error < 1e-6
    assert got["sms"].effect is got["sms"].std_error is got["store"].effect is None


def test_errors_follow_the_textbook_formula():
    rng = np.random.default_rng(1)
    x = rng.normal(size=(80, 5)) * [1, 10, 100, 1, 1000]
    y = x @ [1, 2, 3, 4, 5] + rng.normal(size=80)
    inverse = np.linalg.inv(x.T @ x)
    b = inverse @ x.T @ y
    expected = np.column_stack([b, np.sqrt(((y - x @ b) ** 2).sum() / 75 * np.diag(inverse))])
    assert np.allclose(np.array(least_squares(x, y)), expected)
