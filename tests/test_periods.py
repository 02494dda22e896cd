"""Estimates for periods from daily summaries: error bounds, replaced days, odd periods."""

from __future__ import annotations

import bisect
import datetime as dt
import math

from tillstar.operators.incremental import all_sales_lines
from tillstar.plans.periods import daily_summaries, period_estimates, store_summaries
from tillstar.session import run_folder
from tillstar.sources.tables import read_table


def test_estimates_stay_within_their_bounds(spark, data_root):
    folder, summaries = f"{data_root}/sf0.01", run_folder(spark, "summaries")
    lines = all_sales_lines(*(read_table(spark, folder, n) for n in ("transactions", "transaction_items")))
    store_summaries(lines, summaries)
    campaigns = read_table(spark, folder, "marketing_campaigns")
    found = {r["campaign_id"]: r for r in period_estimates(daily_summaries(spark, summaries), campaigns, "campaign_id").collect()}
    asked = [r for r in campaigns.collect() if r["start_date"] and r["end_date"] and r["start_date"] <= r["end_date"]]
    rows = lines.where("transaction_date is not null").select("transaction_date", "customer_id", "price").collect()
    assert set(found) == {r["campaign_id"] for r in asked}
    for c in asked:
        inside = [r for r in rows if c["start_date"] <= r[0] <= c["end_date"]]
        buyers, prices, got = len({r[1] for r in inside} - {None}), sorted(r[2] for r in inside if r[2] is not None), found[c["campaign_id"]]
        assert got["lines"] == len(inside) and abs(got["approx_buyers"] - buyers) <= max(1, 0.08 * buyers)
        for value, share in ((got["approx_median"], 0.5), (got["approx_p90"], 0.9)):
            rank, slack = math.ceil(share * len(prices)), 0.02 * len(prices)
            assert value in prices and bisect.bisect_left(prices, value) + 1 - slack <= rank <= bisect.bisect_right(prices, value) + slack


def test_a_day_can_be_replaced_and_empty_periods_have_a_row(spark):
    summaries, day = run_folder(spark, "summaries"), dt.date(2026, 1, 1)
    schema = "transaction_date date, customer_id bigint, price double"
    rows = lambda *r: spark.createDataFrame([*r], schema)
    store_summaries(rows((day, 1, 2.0), (day, 2, 4.0), (day + dt.timedelta(1), None, None), (None, 3, 1.0)), summaries)
    store_summaries(rows((day, 5, 9.0)), summaries)
    periods = spark.createDataFrame([(1, day, day), (2, day, day + dt.timedelta(5)), (3, day + dt.timedelta(1), day + dt.timedelta(1)),
                                     (4, dt.date(2020, 1, 1), dt.date(2020, 1, 2)), (5, day, None), (6, day, dt.date(2020, 1, 1))],
                                    "id int, start_date date, end_date date")
    found = period_estimates(daily_summaries(spark, summaries), periods, "id").orderBy("id").collect()
    assert [tuple(r) for r in found] == [(1, 1, 1, 9.0, 9.0), (2, 2, 1, 9.0, 9.0), (3, 1, 0, None, None), (4, 0, 0, None, None)]
