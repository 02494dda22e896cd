"""Sales reports over the source tables (the star schema's questions, asked of its inputs).

*Sales lines* are pairs of a transactions row and a transaction_items row with
equal transaction_id (NULL never matches, repeated rows multiply), dated by
the transaction's business date; amounts are the stored line prices, never
re-multiplied.  Every report is a DataFrame plan: joins and aggregations run
on the executors, and only catalog-sized sides are broadcast after a size
check.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillstar.functions.text import normalise_label
from tillstar.operators.incremental import all_sales_lines, sales_lines, slice_by_date
from tillstar.operators.ordered import running_sum
from tillstar.session import maybe_broadcast, shared_root


def daily_figures(transactions: DataFrame, items: DataFrame) -> DataFrame:
    """Per business day with sales: receipts, lines, units, revenue."""
    lines = all_sales_lines(transactions, items).where(F.col("transaction_date").isNotNull())
    return lines.groupBy(F.col("transaction_date").alias("sale_date")).agg(
        F.count_distinct("transaction_id").alias("receipts"),
        F.count(F.lit(1)).alias("lines"),
        F.sum("quantity").alias("units"),
        F.sum("price").alias("revenue"),
    )


def daily_sales(transactions: DataFrame, items: DataFrame) -> DataFrame:
    """Sales volume and revenue per business day: sale_date, receipts, lines, units, revenue."""
    return daily_figures(transactions, items)


def day_sales_lines(transactions: DataFrame, items: DataFrame, run_date: dt.date) -> DataFrame:
    """The run date's sales lines: transactions of the day paired with their items."""
    return sales_lines(slice_by_date(transactions, "transaction_date", run_date), items)


def _with_category(lines: DataFrame, products: DataFrame) -> DataFrame:
    catalog = products.select("product_id", normalise_label(F.col("category")).alias("category"))
    return lines.join(maybe_broadcast(catalog), "product_id", "left")


def sales_by_category(transactions: DataFrame, items: DataFrame, products: DataFrame) -> DataFrame:
    """Revenue and units per calendar month and normalised product category."""
    lines = all_sales_lines(transactions, items).where(F.col("transaction_date").isNotNull())
    lines = _with_category(lines, products)
    return lines.groupBy(F.trunc("transaction_date", "month").alias("month"), "category").agg(
        F.count(F.lit(1)).alias("lines"), F.sum("quantity").alias("units"), F.sum("price").alias("revenue"),
    )


def customer_cities(customers: DataFrame) -> DataFrame:
    """One city per customer_id: normalised, or 'ambiguous' when its rows disagree (NULL counts)."""
    city = normalise_label(F.col("city"))
    per_id = customers.where(F.col("customer_id").isNotNull()).groupBy("customer_id").agg(
        F.count_distinct(city).alias("_cities"),
        F.max(F.col("city").isNull().cast("int")).alias("_has_null"),
        F.min(city).alias("_city"),
    )
    return per_id.select(
        "customer_id",
        F.when(F.col("_cities") + F.col("_has_null") > 1, F.lit("ambiguous")).otherwise(F.col("_city")).alias("city"),
    )


def sales_by_city(transactions: DataFrame, items: DataFrame, customers: DataFrame) -> DataFrame:
    """Revenue, buyers and receipts per customer city."""
    lines = all_sales_lines(transactions, items, extra=())
    # Adaptive execution broadcasts the per-customer cities when they turn out small and
    # otherwise splits the guest account's many lines across tasks (skew join).
    lines = lines.join(customer_cities(customers), "customer_id", "left")
    return lines.groupBy("city").agg(
        F.count_distinct("customer_id").alias("buyers"),
        F.count_distinct("transaction_id").alias("receipts"),
        F.sum("price").alias("revenue"),
    )


def top_products_by_revenue(transactions: DataFrame, items: DataFrame, products: DataFrame, top: int = 10) -> DataFrame:
    """The ``top`` products by revenue in each calendar month (ties: lower product_id first)."""
    lines = all_sales_lines(transactions, items).where(
        F.col("transaction_date").isNotNull() & F.col("product_id").isNotNull())
    monthly = lines.groupBy(F.trunc("transaction_date", "month").alias("month"), "product_id").agg(
        F.sum("quantity").alias("units"), F.sum("price").alias("revenue"))
    order = Window.partitionBy("month").orderBy(F.col("revenue").desc_nulls_last(), F.col("product_id"))
    ranked = monthly.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)
    names = products.select("product_id", "product_name")
    return ranked.join(maybe_broadcast(names), "product_id", "left").select(
        "month", F.col("rank").cast("int").alias("rank"), "product_id", "product_name", "units", "revenue")


def customer_sales_summary(transactions: DataFrame, items: DataFrame) -> DataFrame:
    """Per buying customer: receipts, first and last purchase day, units and spend."""
    lines = all_sales_lines(transactions, items).where(F.col("customer_id").isNotNull())
    return lines.groupBy("customer_id").agg(
        F.count_distinct("transaction_id").alias("receipts"),
        F.min("transaction_date").alias("first_purchase"),
        F.max("transaction_date").alias("last_purchase"),
        F.sum("quantity").alias("units"),
        F.sum("price").alias("spend"),
    )


def _campaign_days(campaigns: DataFrame, open_until: dt.date) -> DataFrame:
    """Each valid campaign expanded to the days it runs (an open campaign runs to ``open_until``)."""
    start, end = F.col("start_date"), F.coalesce(F.col("end_date"), F.lit(open_until))
    valid = campaigns.where(start.isNotNull() & (end >= start))
    return valid.select("campaign_id", "channel", F.explode(F.sequence(start, end)).alias("day"))


def _sales_by_day_and_previous(lines: DataFrame) -> DataFrame:
    """Lines, revenue and receipts per day (``day``) and the day before it that the same receipts also carry (``previous``, mostly NULL)."""
    per_receipt = lines.groupBy("transaction_id", "transaction_date").agg(F.count(F.lit(1)).alias("lines"), F.sum("price").alias("revenue"))
    previous = F.lag("transaction_date").over(Window.partitionBy("transaction_id").orderBy("transaction_date"))
    return per_receipt.select(F.col("transaction_date").alias("day"), previous.alias("previous"), "lines", "revenue").groupBy("day", "previous").agg(
        F.sum("lines").alias("lines"), F.sum("revenue").alias("revenue"), F.count(F.lit(1)).alias("receipts"))


def campaign_period_sales(transactions: DataFrame, items: DataFrame, campaigns: DataFrame) -> DataFrame:
    """Sales made while each campaign ran: lines, receipts and revenue per campaign.

    A campaign runs from start_date to end_date inclusive, an open one to the
    last sales day.  Sales are first reduced to days, so no line or receipt is
    matched with the campaigns that ran: what follows has at most a row per pair
    of days and per campaign.  A receipt stored under several dates counts once in
    a campaign: on the first of its days there, the one whose previous day lies
    before the campaign's start.
    """
    lines = all_sales_lines(transactions, items).where(F.col("transaction_date").isNotNull())
    shared_root(lines.sparkSession)
    daily = _sales_by_day_and_previous(lines).checkpoint()
    totals = daily.groupBy("day").agg(*[F.sum(c).alias(c) for c in ("lines", "revenue", "receipts")])
    camps = campaigns.select("campaign_id", "start_date", "end_date", normalise_label(F.col("channel")).alias("channel"),
                             F.coalesce("end_date", F.lit(dt.date.max)).alias("until"))
    periods = camps.where(F.col("until") >= F.col("start_date")).select("start_date", "until").distinct()
    starts = periods.groupBy("start_date").agg(F.max("until").alias("until"))
    first, last = map(F.lit, daily.agg(F.min("day"), F.max("day")).first())
    begin, end = F.greatest("start_date", first), F.least("until", last)
    since = starts.where(last.isNotNull() & (begin <= end)).select("start_date", F.explode(F.sequence(begin, end)).alias("day")).join(totals, "day")
    again = daily.where("previous is not null").select("day", F.col("previous").alias("at"), F.col("receipts").alias("repeated"))
    later = Window.partitionBy("day").orderBy(F.col("at").desc())
    counted = since.withColumn("at", F.col("start_date")).unionByName(again, allowMissingColumns=True).withColumn(
        "receipts", F.col("receipts") - F.coalesce(F.sum("repeated").over(later), F.lit(0))).where("start_date is not null")
    so_far = Window.partitionBy("start_date").orderBy("day")
    sums = counted.select("start_date", "day", "lines", "revenue", "receipts").unionByName(
        periods.select("start_date", F.col("until").alias("day"), "until"), allowMissingColumns=True).select(
        "start_date", "until", *[F.sum(c).over(so_far).alias(c) for c in ("lines", "revenue", "receipts")]).where("until is not null")
    valid_len = F.when(F.col("end_date") >= F.col("start_date"), F.datediff("end_date", "start_date") + 1)
    return camps.join(sums, ["start_date", "until"], "left").select(
        "campaign_id", "channel", valid_len.cast("int").alias("days"),
        F.coalesce("lines", F.lit(0)).cast("long").alias("lines"),
        F.coalesce("receipts", F.lit(0)).cast("long").alias("receipts"),
        F.coalesce("revenue", F.lit(0.0)).alias("revenue"),
    )


def active_campaigns_per_day(transactions: DataFrame, campaigns: DataFrame) -> DataFrame:
    """For each sales day, how many campaigns ran, per normalised channel."""
    days = transactions.where(F.col("transaction_date").isNotNull()).select(
        F.col("transaction_date").alias("day")).distinct()
    last = days.agg(F.max("day")).first()[0]
    if last is None:
        return days.select("day", F.lit(None).cast("string").alias("channel"),
                           F.lit(0).cast("long").alias("active_campaigns")).limit(0)
    camps = campaigns.select("campaign_id", "start_date", "end_date",
                             normalise_label(F.col("channel")).alias("channel"))
    running = _campaign_days(camps, last)
    return running.join(days, "day").groupBy("day", "channel").agg(
        F.count(F.lit(1)).alias("active_campaigns"))


def basket_stats_per_day(transactions: DataFrame, items: DataFrame) -> DataFrame:
    """Basket size and value per business day."""
    lines = all_sales_lines(transactions, items).where(F.col("transaction_date").isNotNull())
    baskets = lines.groupBy("transaction_date", "transaction_id").agg(
        F.count(F.lit(1)).alias("lines"), F.sum("quantity").alias("units"), F.sum("price").alias("value"))
    return baskets.groupBy(F.col("transaction_date").alias("sale_date")).agg(
        F.count(F.lit(1)).alias("baskets"),
        F.avg("lines").alias("avg_lines"), F.avg("units").alias("avg_units"),
        F.avg("value").alias("avg_value"), F.max("value").alias("max_value"),
    )


def running_revenue(transactions: DataFrame, items: DataFrame) -> DataFrame:
    """Cumulative revenue by day within each month and overall.

    Month-to-date is a window per month; the overall running total is a
    prefix sum over range partitions of the days, so no single task holds
    the whole history.
    """
    daily = daily_figures(transactions, items).select("sale_date", "revenue")
    month = (Window.partitionBy(F.trunc("sale_date", "month")).orderBy("sale_date")
             .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    with_month = daily.withColumn("month_to_date", F.sum("revenue").over(month))
    return running_sum(with_month, "sale_date", "revenue", "to_date").select(
        "sale_date", "revenue", "month_to_date", "to_date")


def product_rank_in_category(transactions: DataFrame, items: DataFrame, products: DataFrame) -> DataFrame:
    """Every sold product ranked by revenue within its normalised category, with its share."""
    lines = all_sales_lines(transactions, items, extra=()).where(F.col("product_id").isNotNull())
    revenue = lines.groupBy("product_id").agg(F.sum("price").alias("revenue"))
    catalog = products.select("product_id", normalise_label(F.col("category")).alias("category"))
    ranked = revenue.join(maybe_broadcast(catalog), "product_id", "left")
    by_cat = Window.partitionBy("category")
    order = by_cat.orderBy(F.col("revenue").desc_nulls_last())
    total = F.sum("revenue").over(by_cat)
    share = F.when(F.col("revenue").isNotNull() & (total != 0), F.col("revenue") / total)
    return ranked.select("product_id", "category", "revenue",
                         F.rank().over(order).cast("int").alias("rank"), share.alias("share"))


def weekday_sales(transactions: DataFrame, items: DataFrame) -> DataFrame:
    """Average receipts and revenue per ISO weekday (1 = Monday)."""
    daily = daily_figures(transactions, items)
    return daily.groupBy((F.weekday("sale_date") + 1).cast("int").alias("weekday")).agg(
        F.count(F.lit(1)).alias("days"), F.avg("receipts").alias("avg_receipts"),
        F.avg("revenue").alias("avg_revenue"))


def returns_by_product(items: DataFrame) -> DataFrame:
    """Returned units and refunds per product, from lines with negative quantity."""
    returns = items.where((F.col("quantity") < 0) & F.col("product_id").isNotNull())
    return returns.groupBy("product_id").agg(
        F.count(F.lit(1)).alias("return_lines"), F.sum(-F.col("quantity")).alias("returned_units"),
        F.sum(-F.col("price")).alias("refunded"))


def line_price_deviation(items: DataFrame, products: DataFrame, tolerance: float = 0.005) -> DataFrame:
    """Lines whose amount differs from catalog price times quantity by more than ``tolerance``."""
    catalog = products.select("product_id", F.col("price").alias("catalog_price"))
    lines = items.where(F.col("price").isNotNull() & F.col("quantity").isNotNull())
    joined = lines.join(maybe_broadcast(catalog), "product_id").where(F.col("catalog_price").isNotNull())
    expected = F.col("catalog_price") * F.col("quantity")
    return joined.select(
        "transaction_id", "product_id", "quantity", "price", expected.alias("expected"),
    ).where(F.abs(F.col("price") - F.col("expected")) > tolerance).withColumn(
        "ratio", F.when(F.col("expected") != 0, F.col("price") / F.col("expected")))


def daily_active_customers(transactions: DataFrame) -> DataFrame:
    """Receipts, identified buyers, anonymous and guest receipts per business day."""
    t = transactions.where(F.col("transaction_date").isNotNull())
    cid, tid = F.col("customer_id"), F.col("transaction_id")
    return t.groupBy(F.col("transaction_date").alias("sale_date")).agg(
        F.count_distinct(tid).alias("receipts"),
        F.count_distinct(F.when(cid != 1, cid)).alias("buyers"),
        F.count_distinct(F.when(cid.isNull(), tid)).alias("anonymous_receipts"),
        F.count_distinct(F.when(cid == 1, tid)).alias("guest_receipts"),
    )


def approx_distinct_buyers_per_day(transactions: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Receipts and a HyperLogLog++ estimate of distinct buyers per business day."""
    t = transactions.where(F.col("transaction_date").isNotNull())
    return t.groupBy(F.col("transaction_date").alias("sale_date")).agg(
        F.count(F.lit(1)).alias("receipts"),
        F.approx_count_distinct("customer_id", rsd).alias("approx_buyers"))


def anomalous_sales_days(transactions: DataFrame, items: DataFrame, history: int = 8, minimum: int = 4,
                         threshold: float = 5.0) -> DataFrame:
    """Days whose revenue departs from the median of the previous same-weekday days.

    baseline: median revenue of up to ``history`` previous same-weekday sales
    days (at least ``minimum``); mad: median absolute deviation from it;
    score = (revenue - baseline) / mad.  The window holds one row per sales
    day, a table bounded by the calendar.
    """
    daily = daily_figures(transactions, items).select("sale_date", "revenue")
    prev = Window.partitionBy(F.weekday("sale_date")).orderBy("sale_date").rowsBetween(-history, -1)
    with_prev = daily.withColumn("_prev", F.collect_list("revenue").over(prev)).where(F.size("_prev") >= minimum)

    def median(arr):
        s = F.array_sort(arr)
        n = F.size(s)
        lo = F.element_at(s, F.floor((n + 1) / 2).cast("int"))
        hi = F.element_at(s, F.floor(n / 2).cast("int") + 1)
        return F.when(n % 2 == 1, lo).otherwise((lo + hi) / 2)

    base = with_prev.withColumn("baseline", median(F.col("_prev")))
    mad = median(F.transform("_prev", lambda x: F.abs(x - F.col("baseline"))))
    scored = base.withColumn("_mad", mad).withColumn(
        "score", F.when(F.col("_mad") != 0, (F.col("revenue") - F.col("baseline")) / F.col("_mad")))
    return scored.select("sale_date", "revenue", "baseline", "score",
                         (F.abs("score") > threshold).alias("flagged"))
