"""What changed over time: past states of customers, and loaded days that no longer match the source."""

from __future__ import annotations

import datetime as dt

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillstar.functions.dates import parse_month_first_date

GUEST = 1


def customer_history(customers: DataFrame) -> DataFrame:
    """Every state (name, email, city) of each customer, with the period in which it was valid.

    States are dated by the signup date; unreadable dates are the oldest.  Of several states with one date
    the one with the greatest email, name and city counts, so a much repeated customer is reduced to one
    row per date before its states are put in order.  A state equal to the one before opens no version.
    """
    states = customers.groupBy("customer_id", parse_month_first_date(F.col("signup_date")).alias("valid_from")).agg(
        F.max(F.struct("email", "name", "city")).alias("state"))
    order = Window.partitionBy("customer_id").orderBy(F.col("valid_from").asc_nulls_first())
    before = states.withColumn("before", F.lag("state").over(order))
    versions = before.where(F.col("before").isNull() | ~F.col("state").eqNullSafe(F.col("before")))
    return versions.select(
        "customer_id", F.row_number().over(order).alias("version"), "state.name", "state.email", "state.city", "valid_from",
        F.lead("valid_from").over(order).alias("valid_to"), F.lead(F.lit(True)).over(order).isNull().alias("is_current"))


def changed_days(source: DataFrame, loaded: DataFrame, day: str = "transaction_date") -> DataFrame:
    """Days whose lines differ between ``source`` and ``loaded``: run_date, added_lines and removed_lines.

    Both hold the same columns, ``day`` among them.  Lines are compared with their number of occurrences, NULL equal to
    NULL, by one aggregation over both tables.
    """
    both = source.withColumn("times", F.lit(1)).unionByName(loaded.withColumn("times", F.lit(-1)))
    more = both.groupBy(*source.columns).agg(F.sum("times").alias("more")).where(F.col("more") != 0)
    return more.groupBy(F.col(day).alias("run_date")).agg(
        F.sum(F.greatest("more", F.lit(0))).alias("added_lines"), F.sum(F.greatest(-F.col("more"), F.lit(0))).alias("removed_lines"))


def customer_churn_risk(transactions: DataFrame, cutoff: dt.date, days: int = 92) -> DataFrame:
    """How likely each customer is to buy nothing in the ``days`` from ``cutoff``: customer_id, last_purchase, churn_risk.

    Learnt by logistic regression from who bought nothing in the ``days`` before ``cutoff``, given what was known
    before those.  Rows dated ``cutoff`` or later, or not dated, and the guest account play no part.  If
    nobody bought anything before those days, there is nothing to learn from and every risk is 0.5.
    """
    known = transactions.where(F.col("customer_id").isNotNull() & (F.col("customer_id") != GUEST) & (F.col("transaction_date") < F.lit(cutoff)))
    names = ["recency", "often", "span", "pace"]

    def described(until: dt.date) -> DataFrame:
        ago = F.datediff(F.lit(until), "transaction_date")
        rows = known.where(F.col("transaction_date") < F.lit(until)).groupBy("customer_id").agg(
            F.max("transaction_date").alias("last_purchase"), F.min(ago).alias("ago"), F.max(ago).alias("since"), F.count(F.lit(1)).alias("n"))
        return rows.select("customer_id", "last_purchase", F.log1p("ago").alias("recency"), F.log1p("n").alias("often"), F.log1p("since").alias("span"),
                           (F.col("n") / F.col("since")).alias("pace"))

    start = cutoff - dt.timedelta(days=days)
    stayed = known.where(F.col("transaction_date") >= F.lit(start)).select("customer_id", F.lit(0.0).alias("label")).distinct()
    past = described(start).join(stayed, "customer_id", "left").fillna(1.0, ["label"])
    now = described(cutoff)
    if past.isEmpty():
        return now.select("customer_id", "last_purchase", F.lit(0.5).alias("churn_risk"))
    model = LogisticRegression(regParam=1e-3).fit(VectorAssembler(inputCols=names, outputCol="features").transform(past))
    odds = sum((F.col(n) * float(w) for n, w in zip(names, model.coefficients)), F.lit(float(model.intercept)))
    return now.select("customer_id", "last_purchase", (1 / (1 + F.exp(-odds))).alias("churn_risk"))
