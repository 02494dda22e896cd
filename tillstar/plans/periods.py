"""Buyers and line prices of any period, estimated from one small stored summary per day.

A summary holds the day's number of sales lines, a HyperLogLog sketch of its buyers and a KLL sketch of its line prices.
Sketches of several days merge into that of the whole period, so no sales row is read again.  Their size is bounded
(at most about 30 KB a day), however many sales a day has.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillstar.session import maybe_broadcast

#: 2^14 registers: the number of buyers has a standard error of about 1 %.
BUYER_REGISTERS_LOG2 = 14
#: Ranks of price quantiles are off by more than about 0.6 % of the lines in one of 100 cases.
PRICE_SKETCH_SIZE = 800


def store_summaries(lines: DataFrame, folder: str) -> None:
    """Summarise ``lines`` (transaction_date, customer_id, price) by day and store a row for each day in ``folder``.

    A day stored before is replaced: its newest summary counts.  Other days are neither read nor written.
    Lines without a date belong to no day.
    """
    summaries = lines.where("transaction_date is not null").groupBy(F.col("transaction_date").alias("day")).agg(
        F.count(F.lit(1)).alias("lines"), F.hll_sketch_agg("customer_id", BUYER_REGISTERS_LOG2).alias("buyers"),
        F.kll_sketch_agg_double("price", PRICE_SKETCH_SIZE).alias("prices"))
    summaries.withColumn("stored_at", F.current_timestamp()).coalesce(8).write.mode("append").parquet(folder)


def daily_summaries(spark: SparkSession, folder: str) -> DataFrame:
    """The newest summary of each day: ``day``, ``lines``, ``buyers`` and ``prices`` (sketches)."""
    stored = spark.read.parquet(folder)
    newest = stored.groupBy("day").agg(F.max("stored_at").alias("stored_at"))
    return stored.join(maybe_broadcast(newest), ["day", "stored_at"]).drop("stored_at")


def period_estimates(summaries: DataFrame, periods: DataFrame, key: str) -> DataFrame:
    """``key``, ``lines``, ``approx_buyers``, ``approx_median`` and ``approx_p90`` (of line prices) for each of ``periods``.

    ``periods`` has the unique ``key``, ``start_date`` and ``end_date``, both days included; those without a date or that end before
    they start are left out.  A period without lines has 0, 0, NULL and NULL.
    """
    asked = periods.where("start_date <= end_date").select(key, "start_date", "end_date")
    days = asked.select(key, F.explode(F.sequence("start_date", "end_date")).alias("day"))
    merged = summaries.join(maybe_broadcast(days), "day").groupBy(key).agg(
        F.sum("lines").alias("lines"), F.hll_sketch_estimate(F.hll_union_agg("buyers")).alias("buyers"), F.kll_merge_agg_double("prices").alias("prices"))
    priced = F.kll_sketch_get_n_double("prices") > 0
    price = lambda share: F.when(priced, F.kll_sketch_get_quantile_double("prices", F.lit(share)))
    return asked.select(key).join(merged, key, "left").select(
        key, F.coalesce("lines", F.lit(0)).cast("long").alias("lines"), F.coalesce("buyers", F.lit(0)).cast("long").alias("approx_buyers"),
        price(0.5).alias("approx_median"), price(0.9).alias("approx_p90"))
