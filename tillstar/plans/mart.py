"""The wide sales table: every sales line with its day, the buyer's city then, its product and the running campaigns."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillstar.plans.history import customer_history
from tillstar.session import maybe_broadcast


def cities_then(purchases: DataFrame, customers: DataFrame) -> DataFrame:
    """``customer_id``, ``transaction_date`` and the ``city`` the customer had on that day, for each of the distinct ``purchases``.

    A day before the first known state takes the first one, a purchase without a day the current one.
    """
    versions = customer_history(customers).groupBy("customer_id").agg(F.sort_array(F.collect_list(F.struct("version", "valid_from", "city"))).alias("versions"))
    day = F.col("transaction_date")
    valid = F.filter("versions", lambda v: day.isNull() | (v["version"] == 1) | (v["valid_from"] <= day))
    return purchases.join(versions, "customer_id").select("customer_id", "transaction_date", F.element_at(valid, -1)["city"].alias("city"))


def running_campaigns(days: DataFrame, campaigns: DataFrame) -> DataFrame:
    """``transaction_date`` and how many ``campaigns`` run on it, for each of the distinct ``days``.

    A campaign adds one on its first day and takes it away after its last, so a running sum over the calendar gives the
    number; campaigns and days are never compared with each other.  The sum is over one row for each day.
    """
    held = campaigns.where(F.col("start_date").isNotNull() & (F.col("end_date").isNull() | (F.col("end_date") >= F.col("start_date"))))
    changes = held.select(F.col("start_date").alias("day"), F.lit(1).alias("change")).unionByName(
        held.where("end_date is not null").select(F.date_add("end_date", 1).alias("day"), F.lit(-1).alias("change"))).unionByName(
        days.select(F.col("transaction_date").alias("day"), F.lit(0).alias("change")))
    daily = changes.groupBy("day").agg(F.sum("change").alias("change"))
    summed = daily.withColumn("campaigns", F.sum("change").over(Window.orderBy("day")))
    return days.join(summed, days["transaction_date"] == summed["day"]).select("transaction_date", "campaigns")


def sales_mart(transactions: DataFrame, items: DataFrame, customers: DataFrame, products: DataFrame, campaigns: DataFrame) -> DataFrame:
    """Every sales line with ``city`` (of the buyer on the day of sale), product name and category, and the number of running ``campaigns``.

    No dimension row adds or drops a line: of several products with one id the greatest by name, category and price
    counts.  A customer's city is looked up once for each day with a purchase and joined back by customer
    and day, so the lines of the guest account, and anonymous ones, are spread over as many keys as there are days.
    """
    receipts = transactions.where(F.col("transaction_id").isNotNull())
    purchases = receipts.where(F.col("customer_id").isNotNull()).select("customer_id", "transaction_date").distinct()
    then = cities_then(purchases, customers).withColumnsRenamed({"customer_id": "buyer", "transaction_date": "day"})
    receipts = receipts.join(then, (F.col("customer_id") == F.col("buyer")) & F.col("transaction_date").eqNullSafe(F.col("day")), "left").drop("buyer", "day")
    days = running_campaigns(transactions.select("transaction_date").where("transaction_date is not null").distinct(), campaigns)
    receipts = receipts.join(maybe_broadcast(days), "transaction_date", "left")
    catalog = products.where("product_id is not null").groupBy("product_id").agg(F.max(F.struct("product_name", "category", "price")).alias("product"))
    lines = items.where(F.col("transaction_id").isNotNull()).join(receipts, "transaction_id").join(maybe_broadcast(catalog), "product_id", "left")
    return lines.select("transaction_id", F.col("transaction_date").alias("sale_date"), "customer_id", "city", "product_id", "product.product_name", "product.category",
                        "quantity", F.col("price").alias("total_price"), F.coalesce("campaigns", F.lit(0)).cast("long").alias("campaigns"))
