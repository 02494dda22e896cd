"""How many units of each product to order for the coming week."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillstar.operators.incremental import all_sales_lines
from tillstar.session import maybe_broadcast


def order_quantities(transactions: DataFrame, items: DataFrame, products: DataFrame, start: dt.date, service: float = 0.9, history: int = 13,
                     trials: int = 8, bands: int = 10) -> DataFrame:
    """``product_id`` and ``order_quantity`` for the week from ``start``: enough for its demand with probability ``service``.

    A product's usual week is its average over the ``history`` weeks before, without the best one, so that a single bulk
    purchase counts little.  How far demand rises above that is learnt from the last ``trials`` weeks, each forecast from the
    weeks before it: separately for ``bands`` groups of products that sell about equally well, so slow and fast sellers are
    both served.  Only sales dated before ``start`` play a part, and returns don't.  Products never sold get what their band needs.

    Sales are summed to a row per product before anything is joined.
    """
    ago = F.floor((F.datediff(F.lit(start), "transaction_date") - 1) / 7)
    weeks = history + trials
    recent = transactions.where(F.col("transaction_date").between(F.lit(start - dt.timedelta(weeks=weeks)), F.lit(start - dt.timedelta(days=1))))
    lines = all_sales_lines(recent, items).where("quantity > 0 and product_id is not null")
    sold = lines.groupBy("product_id").agg(F.array(*(
        F.coalesce(F.sum(F.when(ago == w, F.col("quantity"))), F.lit(0)) for w in range(weeks))).alias("weeks"))
    demand = products.select("product_id").join(maybe_broadcast(sold), "product_id", "left").withColumn(
        "weeks", F.coalesce("weeks", F.array_repeat(F.lit(0).cast("long"), weeks)))

    def usual(before: int):
        past = F.slice("weeks", before + 1, history)
        return (F.aggregate(past, F.lit(0).cast("long"), lambda a, b: a + b) - F.array_max(past)) / (history - 1)

    tried = demand.select(F.explode(F.array(*(F.struct(F.col("weeks")[w].alias("demand"), usual(w + 1).alias("usual")) for w in range(trials)))).alias("t")).select("t.*")
    now = demand.select("product_id", usual(0).alias("usual"))
    limits = sorted(set(now.approxQuantile("usual", [i / bands for i in range(1, bands)], 0.001)))
    band = sum((F.when(F.col("usual") > limit, 1).otherwise(0) for limit in limits), F.lit(0))
    spread = F.sqrt(F.col("usual") + 1)
    margins = tried.groupBy(band.alias("band")).agg(F.percentile_approx((F.col("demand") - F.col("usual")) / spread, service, 10_000).alias("margin"))
    most = F.col("usual") + F.coalesce("margin", F.lit(0.0)) * spread + 1e-9
    return now.withColumn("band", band).join(F.broadcast(margins), "band", "left").select(
        "product_id", F.greatest(F.floor(most), F.lit(0)).cast("long").alias("order_quantity"))
