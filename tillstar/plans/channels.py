"""What one more running campaign of each channel adds to a day's revenue."""

from __future__ import annotations

import datetime as dt

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillstar.functions.text import normalise_label
from tillstar.plans.sales import daily_sales


def least_squares(x: np.ndarray, y: np.ndarray) -> list[tuple[float | None, float | None]]:
    """The coefficient of each column of ``x`` and its standard error; None where the rows don't determine them."""
    scale = np.linalg.norm(x, axis=0)
    scale[scale == 0] = 1
    u, s, v = np.linalg.svd(x / scale, full_matrices=False)
    rank = int((s > s[0] * 1e-10).sum())
    u, s, v = u[:, :rank], s[:rank], v[:rank]
    fitted = v.T @ (u.T @ y / s)
    known = np.abs((v ** 2).sum(0) - 1) < 1e-8  # else another mix of columns explains as much
    free = len(y) - rank
    variance = ((y - x / scale @ fitted) ** 2).sum() / free if free else np.nan
    errors = np.sqrt(variance * ((v.T / s) ** 2).sum(1)) / scale
    return [(float(c), None if np.isnan(e) else float(e)) if k else (None, None) for c, e, k in zip(fitted / scale, errors, known)]


def channel_revenue_effects(transactions: DataFrame, items: DataFrame, campaigns: DataFrame, period: tuple[dt.date, dt.date]) -> DataFrame:
    """``channel``, ``campaign_days``, ``effect`` on daily revenue of one more running campaign, and its ``std_error``.

    A day's revenue is explained by its weekday, a linear trend and the number of running campaigns of every channel together, by
    least squares over all days of ``period`` (0 without sales), so campaigns that overlap share what they bring.  Channels
    are trimmed and lower-cased; NULL is one of its own.  Effect and error are NULL where the days don't determine them, as for
    two channels that always run together.

    Spark sums sales and campaigns to a row per day, and per day and channel; only those meet in the fit.
    """
    first, last = period
    sold = daily_sales(transactions, items).where(F.col("sale_date").between(first, last)).select("sale_date", "revenue")
    start, end = F.greatest("start_date", F.lit(first)), F.least(F.coalesce("end_date", F.lit(last)), F.lit(last))
    held = campaigns.where(F.col("start_date").isNotNull() & (start <= end) & (F.col("end_date").isNull() | (F.col("start_date") <= F.col("end_date"))))
    running = held.select(normalise_label(F.col("channel")).alias("channel"), F.explode(F.sequence(start, end)).alias("day")).groupBy("channel", "day").count()

    revenue = np.zeros((last - first).days + 1)
    for r in sold.collect():
        revenue[(r["sale_date"] - first).days] = r["revenue"] or 0
    counts: dict[str | None, np.ndarray] = {}
    for r in running.collect():
        counts.setdefault(r["channel"], np.zeros(len(revenue)))[(r["day"] - first).days] = r["count"]
    names = sorted(counts, key=lambda c: (c is None, c or ""))
    day = np.arange(len(revenue))
    weekdays = (day[:, None] % 7 == np.arange(7)).astype(float)
    found = least_squares(np.column_stack([weekdays, day, *(counts[c] for c in names)]), revenue)[8:]
    rows = [(c, int(counts[c].sum()), *f) for c, f in zip(names, found)]
    return transactions.sparkSession.createDataFrame(rows, "channel string, campaign_days bigint, effect double, std_error double")
