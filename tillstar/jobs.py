"""Ready-to-run jobs over a folder of source tables.

Each function takes a SparkSession and the folder holding the source tables
(``<folder>/<table>.parquet``) and returns a DataFrame.  Jobs that load a
warehouse or run a stream create their own warehouse database, files and
checkpoints in a new folder below the session's ``spark.checkpoint.dir``, and
return what they stored, read back.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillstar.functions import messages as msg
from tillstar.operators.incremental import conform_customers, slice_by_date, slice_by_text_date
from tillstar.plans import baskets, channels, customers, history, mart, models, orders, periods, quality, sales
from tillstar.plans.load import backfill_range as run_backfill
from tillstar.plans.load import daily_load as run_daily_load
from tillstar.plans.load import ingest_manifest as run_ingest
from tillstar.plans.load import read_manifest
from tillstar.plans.load import rerun_day as run_rerun
from tillstar.plans.one_pass import backfill_one_pass as run_one_pass
from tillstar.plans.warehouse import Warehouse
from tillstar.schemas import DEFAULT_MANIFEST, SOURCES
from tillstar.session import ensure_utc, run_folder
from tillstar.sources import csv as csvio
from tillstar.sources.staging import stage_table as run_stage
from tillstar.sources.tables import ParquetSource
from tillstar.streaming import reports
from tillstar.streaming.consumer import (
    ConsumerPaths,
    message_stream,
    minute_counts,
    run_to_end,
    start_closed_minute_report,
    start_events_sink,
    start_totals,
    summed_totals,
    start_minute_counts,
    valid_event_totals,
)
from tillstar.streaming.facts import fact_events, start_fact_load
from tillstar.streaming.sessions import buying_sessions, start_buying_sessions
from tillstar.streaming.publish import messages_from_lines, parse_payload, publish_to_folder

RUN_DATE = dt.date(2025, 10, 15)
BACKFILL_FIRST, BACKFILL_LAST = dt.date(2025, 9, 1), dt.date(2025, 9, 30)
#: First and last business day of the source; other dates are typing errors.
TRADING_PERIOD = (dt.date(2025, 9, 1), dt.date(2026, 8, 31))


def _source(spark: SparkSession, folder: str) -> ParquetSource:
    ensure_utc(spark)
    return ParquetSource(spark, folder)


def _t(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return _source(spark, folder).read(name)


# -- extract, slice, stage -------------------------------------------------------------------

def extract_table(spark: SparkSession, folder: str, name: str = "transaction_items") -> DataFrame:
    """Every row and column of one source table, typed by its declared schema."""
    return _t(spark, folder, name)


def slice_by_date_job(spark: SparkSession, folder: str, run_date: dt.date = RUN_DATE) -> DataFrame:
    """Transactions of the run date."""
    return slice_by_date(_t(spark, folder, "transactions"), "transaction_date", run_date)


def slice_by_text_date_job(spark: SparkSession, folder: str, run_date: dt.date = RUN_DATE) -> DataFrame:
    """Customers whose signup text equals the run date written MM/dd/yyyy."""
    return slice_by_text_date(_t(spark, folder, "customers"), "signup_date", run_date, "MM/dd/yyyy")


def parse_signup_dates(spark: SparkSession, folder: str) -> DataFrame:
    return customers.parse_signup_dates(_t(spark, folder, "customers"))


def conform_columns(spark: SparkSession, folder: str) -> DataFrame:
    """All customers on the dimension's typed columns."""
    return conform_customers(_t(spark, folder, "customers"))


def stage_table(spark: SparkSession, folder: str, run_date: dt.date = RUN_DATE) -> DataFrame:
    """Stage the run date's transactions twice (the second replaces the first) and read it back."""
    wh = Warehouse.fresh(spark, "staging")
    wh.create()
    for _ in range(2):
        run_stage(spark, wh.database, "transactions",
                  slice_by_date(_t(spark, folder, "transactions"), "transaction_date", run_date))
    return wh.staged("transactions")


def _staged_counts(wh: Warehouse, names: list[str]) -> DataFrame:
    parts = [wh.staged(n).agg(F.count(F.lit(1)).alias("row_count")).select(
        F.lit(f"stg_{n}").alias("table_name"), "row_count", F.lit(len(wh.staged(n).columns)).alias("column_count"))
        for n in names]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def ingest_manifest(spark: SparkSession, folder: str, run_date: dt.date = RUN_DATE, manifest_file: str | None = None) -> DataFrame:
    """Stage every table of the manifest (the daily one, or a JSON file) for the run date; one row per table with its counts."""
    wh = Warehouse.fresh(spark, "ingest")
    source = _source(spark, folder)
    manifest = read_manifest(spark, manifest_file, source) if manifest_file else DEFAULT_MANIFEST
    stats = run_ingest(spark, source, wh, run_date, manifest)
    counts = _staged_counts(wh, [s.table_name[len("stg_"):] for s in stats])
    return counts.withColumn("table_name", F.regexp_replace("table_name", "^stg_", ""))


def load_statistics(spark: SparkSession, folder: str, run_date: dt.date = RUN_DATE) -> DataFrame:
    """Rows and columns of each staged table after ingesting the run date."""
    wh = Warehouse.fresh(spark, "ingest")
    stats = run_ingest(spark, _source(spark, folder), wh, run_date)
    return _staged_counts(wh, [s.table_name[len("stg_"):] for s in stats])


def schema_drift_check(spark: SparkSession, folder: str) -> DataFrame:
    """Columns of the stored tables that are missing, extra or retyped against the declared schemas."""
    names = ["customers", "products", "transactions", "transaction_items", "marketing_campaigns"]
    tables = {n: spark.read.parquet(f"{folder}/{n}.parquet") for n in names}
    return quality.schema_drift(spark, tables, SOURCES)


# -- CSV extracts ----------------------------------------------------------------------------

def export_csv(spark: SparkSession, folder: str, run_date: dt.date = RUN_DATE) -> DataFrame:
    """Write the run date's customers to a CSV extract (twice: the second supersedes the first), read back as text."""
    extracts = f"{run_folder(spark, 'extract')}/customers"
    day = slice_by_text_date(_t(spark, folder, "customers"), "signup_date", run_date)
    csvio.write_csv_extract(day, extracts)
    latest = csvio.write_csv_extract(day, extracts)
    return csvio.read_csv_as_text(spark, latest, day.columns)


def csv_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Products written to a CSV extract and loaded back with the declared schema."""
    path = csvio.write_csv_extract(_t(spark, folder, "products"), f"{run_folder(spark, 'extract')}/products")
    return csvio.read_csv_extract(spark, path, SOURCES["products"])


def load_csv_inferred(spark: SparkSession, folder: str) -> DataFrame:
    """Products through a CSV extract, typed from the values and staged; per column its type and count."""
    root = run_folder(spark, "extract")
    path = csvio.write_csv_extract(_t(spark, folder, "products"), f"{root}/products")
    typed, types = csvio.load_csv_inferred(spark, path)
    wh = Warehouse.fresh(spark, "staging")
    wh.create()
    run_stage(spark, wh.database, "products", typed)
    staged = wh.staged("products")
    counts = staged.agg(*[F.count(F.col(c)).alias(c) for c in staged.columns])
    pairs = ", ".join(f"'{c}', '{types[c]}', `{c}`" for c in staged.columns)
    return counts.selectExpr(f"stack({len(staged.columns)}, {pairs}) AS (column_name, detected_type, non_null)")


# -- the warehouse load ----------------------------------------------------------------------

def daily_load(spark: SparkSession, folder: str, run_date: dt.date = RUN_DATE) -> DataFrame:
    """One daily run into an empty warehouse; row count per warehouse table."""
    wh = Warehouse.fresh(spark)
    run_daily_load(spark, _source(spark, folder), wh, run_date)
    return wh.row_counts()


def daily_load_via_csv(spark: SparkSession, folder: str, run_date: dt.date = RUN_DATE) -> DataFrame:
    """The daily run with every sliced table passed through a CSV extract; dim_customers afterwards."""
    wh = Warehouse.fresh(spark)
    run_daily_load(spark, _source(spark, folder), wh, run_date, csv_folder=run_folder(spark, "extract"))
    return wh.table("dim_customers")


def backfill_range(spark: SparkSession, folder: str, first: dt.date = BACKFILL_FIRST,
                   last: dt.date = BACKFILL_LAST) -> DataFrame:
    """Daily loads from ``first`` to ``last`` into an empty warehouse; row count per table."""
    wh = Warehouse.fresh(spark)
    run_backfill(spark, _source(spark, folder), wh, first, last)
    return wh.row_counts()


def backfill_one_pass(spark: SparkSession, folder: str, first: dt.date = BACKFILL_FIRST,
                      last: dt.date = BACKFILL_LAST) -> DataFrame:
    """The warehouse of daily loads from ``first`` to ``last``, each source read once; row count per table."""
    wh = Warehouse.fresh(spark)
    run_one_pass(spark, _source(spark, folder), wh, first, last)
    return wh.row_counts()


def rerun_day(spark: SparkSession, folder: str, run_date: dt.date = RUN_DATE) -> DataFrame:
    """The same day loaded twice; row counts after each run and whether the second failed."""
    wh = Warehouse.fresh(spark)
    report = run_rerun(spark, _source(spark, folder), wh, run_date)
    rows = [(t, report.rows_first[t], report.rows_second[t], report.failed) for t in report.rows_first]
    return spark.createDataFrame(rows, "table_name string, rows_first bigint, rows_second bigint, failed boolean")


def join_transaction_items(spark: SparkSession, folder: str, run_date: dt.date = RUN_DATE) -> DataFrame:
    """The run date's sales lines."""
    return sales.day_sales_lines(_t(spark, folder, "transactions"), _t(spark, folder, "transaction_items"), run_date)


# -- sales reports ---------------------------------------------------------------------------

def _ti(spark: SparkSession, folder: str) -> tuple[DataFrame, DataFrame]:
    return _t(spark, folder, "transactions"), _t(spark, folder, "transaction_items")


def daily_sales(spark: SparkSession, folder: str) -> DataFrame:
    return sales.daily_sales(*_ti(spark, folder))


def sales_by_category(spark: SparkSession, folder: str) -> DataFrame:
    return sales.sales_by_category(*_ti(spark, folder), _t(spark, folder, "products"))


def sales_by_city(spark: SparkSession, folder: str) -> DataFrame:
    return sales.sales_by_city(*_ti(spark, folder), _t(spark, folder, "customers"))


def top_products_by_revenue(spark: SparkSession, folder: str) -> DataFrame:
    return sales.top_products_by_revenue(*_ti(spark, folder), _t(spark, folder, "products"))


def customer_sales_summary(spark: SparkSession, folder: str) -> DataFrame:
    return sales.customer_sales_summary(*_ti(spark, folder))


def campaign_period_sales(spark: SparkSession, folder: str) -> DataFrame:
    return sales.campaign_period_sales(*_ti(spark, folder), _t(spark, folder, "marketing_campaigns"))


def active_campaigns_per_day(spark: SparkSession, folder: str) -> DataFrame:
    return sales.active_campaigns_per_day(_t(spark, folder, "transactions"), _t(spark, folder, "marketing_campaigns"))


def basket_stats_per_day(spark: SparkSession, folder: str) -> DataFrame:
    return sales.basket_stats_per_day(*_ti(spark, folder))


def running_revenue(spark: SparkSession, folder: str) -> DataFrame:
    return sales.running_revenue(*_ti(spark, folder))


def product_rank_in_category(spark: SparkSession, folder: str) -> DataFrame:
    return sales.product_rank_in_category(*_ti(spark, folder), _t(spark, folder, "products"))


def weekday_sales(spark: SparkSession, folder: str) -> DataFrame:
    return sales.weekday_sales(*_ti(spark, folder))


def returns_by_product(spark: SparkSession, folder: str) -> DataFrame:
    return sales.returns_by_product(_t(spark, folder, "transaction_items"))


def line_price_deviation(spark: SparkSession, folder: str) -> DataFrame:
    return sales.line_price_deviation(_t(spark, folder, "transaction_items"), _t(spark, folder, "products"))


def daily_active_customers(spark: SparkSession, folder: str) -> DataFrame:
    return sales.daily_active_customers(_t(spark, folder, "transactions"))


def approx_distinct_buyers_per_day(spark: SparkSession, folder: str) -> DataFrame:
    return sales.approx_distinct_buyers_per_day(_t(spark, folder, "transactions"))


def anomalous_sales_days(spark: SparkSession, folder: str) -> DataFrame:
    return sales.anomalous_sales_days(*_ti(spark, folder))


def sales_mart(spark: SparkSession, folder: str) -> DataFrame:
    """The wide sales table, stored in a warehouse and read back."""
    wh = Warehouse.fresh(spark)
    wh.create()
    wh.replace_table("sales_mart", mart.sales_mart(*_ti(spark, folder), *(_t(spark, folder, n) for n in ("customers", "products", "marketing_campaigns"))))
    return wh.table("sales_mart")


def period_buyer_estimates(spark: SparkSession, folder: str) -> DataFrame:
    """Sales lines, buyers and usual line prices while each campaign ran, from daily summaries that are stored first."""
    summaries = run_folder(spark, "summaries")
    periods.store_summaries(sales.all_sales_lines(*_ti(spark, folder)), summaries)
    return periods.period_estimates(periods.daily_summaries(spark, summaries), _t(spark, folder, "marketing_campaigns"), "campaign_id")


# -- customers -------------------------------------------------------------------------------

def new_customers_per_day(spark: SparkSession, folder: str) -> DataFrame:
    return customers.new_customers_per_day(_t(spark, folder, "customers"))


def days_to_first_purchase(spark: SparkSession, folder: str) -> DataFrame:
    return customers.days_to_first_purchase(_t(spark, folder, "customers"), _t(spark, folder, "transactions"))


def monthly_cohort_retention(spark: SparkSession, folder: str) -> DataFrame:
    return customers.monthly_cohort_retention(*_ti(spark, folder))


def customer_rfm(spark: SparkSession, folder: str) -> DataFrame:
    return customers.customer_rfm(*_ti(spark, folder))


def customer_identity_groups(spark: SparkSession, folder: str) -> DataFrame:
    return customers.customer_identity_groups(_t(spark, folder, "customers"))


def customer_history(spark: SparkSession, folder: str) -> DataFrame:
    """Every past state of each customer with its period of validity."""
    return history.customer_history(_t(spark, folder, "customers"))


def customer_churn_risk(spark: SparkSession, folder: str, cutoff: dt.date = dt.date(2026, 6, 1)) -> DataFrame:
    """How likely each customer is to buy nothing in the three months from ``cutoff``."""
    return history.customer_churn_risk(_t(spark, folder, "transactions"), cutoff)


def customer_segments(spark: SparkSession, folder: str) -> DataFrame:
    return models.customer_segments(*_ti(spark, folder))


def daily_revenue_forecast(spark: SparkSession, folder: str, period: tuple[dt.date, dt.date] = TRADING_PERIOD) -> DataFrame:
    """Revenue forecast for the 28 days after the last business day within ``period``."""
    return models.daily_revenue_forecast(*_ti(spark, folder), period=period)


def channel_revenue_effects(spark: SparkSession, folder: str, period: tuple[dt.date, dt.date] = TRADING_PERIOD) -> DataFrame:
    """Daily revenue that one more running campaign of each channel brings."""
    return channels.channel_revenue_effects(*_ti(spark, folder), _t(spark, folder, "marketing_campaigns"), period)


def order_quantities(spark: SparkSession, folder: str, start: dt.date = dt.date(2026, 8, 1)) -> DataFrame:
    """Units of each product to order for the week from ``start``."""
    return orders.order_quantities(*_ti(spark, folder), _t(spark, folder, "products"), start)


def product_recommendations(spark: SparkSession, folder: str) -> DataFrame:
    return models.product_recommendations(*_ti(spark, folder))


# -- quality ---------------------------------------------------------------------------------

def duplicate_source_rows(spark: SparkSession, folder: str) -> DataFrame:
    names = ["customers", "products", "transactions", "transaction_items", "marketing_campaigns"]
    return quality.duplicate_source_rows({n: _t(spark, folder, n) for n in names})


def orphan_references(spark: SparkSession, folder: str) -> DataFrame:
    return quality.orphan_references(*_ti(spark, folder), _t(spark, folder, "products"), _t(spark, folder, "customers"))


def transactions_without_items(spark: SparkSession, folder: str) -> DataFrame:
    return quality.transactions_without_items(*_ti(spark, folder))


def conflicting_transaction_dates(spark: SparkSession, folder: str) -> DataFrame:
    return quality.conflicting_transaction_dates(_t(spark, folder, "transactions"))


def late_entered_receipts(spark: SparkSession, folder: str) -> DataFrame:
    return quality.late_entered_receipts(_t(spark, folder, "transactions"))


def customer_field_quality(spark: SparkSession, folder: str) -> DataFrame:
    return quality.customer_field_quality(_t(spark, folder, "customers"))


# -- baskets and sketches --------------------------------------------------------------------

def frequent_itemsets(spark: SparkSession, folder: str) -> DataFrame:
    return baskets.frequent_itemsets(_t(spark, folder, "transaction_items"))


def association_rules(spark: SparkSession, folder: str) -> DataFrame:
    return baskets.association_rules(baskets.frequent_itemsets(_t(spark, folder, "transaction_items")))


def product_pair_counts(spark: SparkSession, folder: str) -> DataFrame:
    return baskets.product_pair_counts(_t(spark, folder, "transaction_items"))


def sample_receipts(spark: SparkSession, folder: str) -> DataFrame:
    return baskets.sample_receipts(*_ti(spark, folder))


def approx_top_products(spark: SparkSession, folder: str) -> DataFrame:
    return baskets.approx_top_products(_t(spark, folder, "transaction_items"))


def approx_line_value_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    return baskets.approx_line_value_quantiles(_t(spark, folder, "transaction_items"), _t(spark, folder, "products"))


# -- messages, as a batch --------------------------------------------------------------------

def _messages(spark: SparkSession, folder: str) -> DataFrame:
    return _t(spark, folder, "transaction_messages")


def decode_messages(spark: SparkSession, folder: str) -> DataFrame:
    return msg.accepted_messages(_messages(spark, folder))


def reject_messages(spark: SparkSession, folder: str) -> DataFrame:
    """Undecodable deliveries stored in a rejects table, read back."""
    path = f"{run_folder(spark, 'rejects')}/rejects"
    reports.store_rejects(_messages(spark, folder), path)
    return spark.read.parquet(path)


def typed_transaction_events(spark: SparkSession, folder: str) -> DataFrame:
    return msg.typed_events(_messages(spark, folder))


def transactions_per_minute(spark: SparkSession, folder: str) -> DataFrame:
    return reports.transactions_per_minute(_messages(spark, folder))


def minute_counts_with_zeros(spark: SparkSession, folder: str) -> DataFrame:
    return reports.minute_counts_with_zeros(_messages(spark, folder))


def minute_report_lines(spark: SparkSession, folder: str) -> DataFrame:
    """The per-minute report lines, idle minutes included, written to a report table and read back."""
    path = f"{run_folder(spark, 'report')}/lines"
    reports.write_report(reports.minute_report_lines(_messages(spark, folder)), path)
    return spark.read.parquet(path)


def distinct_messages_per_minute(spark: SparkSession, folder: str) -> DataFrame:
    return reports.distinct_messages_per_minute(_messages(spark, folder))


def event_time_minute_counts(spark: SparkSession, folder: str) -> DataFrame:
    return reports.event_time_minute_counts(_messages(spark, folder))


def late_messages(spark: SparkSession, folder: str) -> DataFrame:
    return reports.late_messages(_messages(spark, folder))


def delivery_latency_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    return reports.delivery_latency_quantiles(_messages(spark, folder))


def redelivery_stats(spark: SparkSession, folder: str) -> DataFrame:
    return reports.redelivery_stats(_messages(spark, folder))


def producer_restart_runs(spark: SparkSession, folder: str) -> DataFrame:
    return reports.producer_restart_runs(_messages(spark, folder))


def publish_transaction_events(spark: SparkSession, folder: str) -> DataFrame:
    """All sales lines published as JSON messages to a folder, read back and parsed."""
    lines = sales.all_sales_lines(*_ti(spark, folder))
    topic = f"{run_folder(spark, 'topic')}/transactions"
    publish_to_folder(messages_from_lines(lines), topic)
    return parse_payload(spark.read.parquet(topic))


# -- messages, as a stream -------------------------------------------------------------------

def _stream(spark: SparkSession, folder: str):
    ensure_utc(spark)
    table = f"{folder.rstrip('/')}/{{transaction_messages}}.parquet"  # a pattern may name one file or a folder of parts, a plain path only a folder
    return message_stream(spark, table), ConsumerPaths(run_folder(spark, "consumer"))


def stream_minute_counts(spark: SparkSession, folder: str) -> DataFrame:
    """The consumer run over all stored deliveries: per-minute counts (rejects stored aside)."""
    stream, paths = _stream(spark, folder)
    run_to_end(start_minute_counts(stream, paths, available_now=True))
    return summed_totals(spark, paths.counts, ["window_start", "window_end"])


def stream_tumbling_count(spark: SparkSession, folder: str) -> DataFrame:
    """Per-minute counts on the stream, from what each micro-batch adds to each minute."""
    stream, paths = _stream(spark, folder)
    run_to_end([start_totals(stream, minute_counts, paths.counts, paths.checkpoint("counts"), True)])
    return summed_totals(spark, paths.counts, ["window_start", "window_end"])


def closed_minute_report_sink(spark: SparkSession, folder: str) -> DataFrame:
    """The live report: a line for each minute once a later delivery has closed it, idle minutes included."""
    stream, paths = _stream(spark, folder)
    run_to_end([start_closed_minute_report(stream, paths, watermark="0 seconds", available_now=True)])
    return spark.read.parquet(paths.report).drop("batch_id")


def stream_decoded_events_sink(spark: SparkSession, folder: str) -> DataFrame:
    """Typed events (and rejects) appended by the stream; the events table afterwards."""
    stream, paths = _stream(spark, folder)
    run_to_end(start_events_sink(stream, paths, available_now=True))
    return spark.read.parquet(paths.events)


def stream_sales_per_minute(spark: SparkSession, folder: str) -> DataFrame:
    """Valid events, units and amount per arrival minute, on the stream."""
    stream, paths = _stream(spark, folder)
    def totals(batch: DataFrame) -> DataFrame:
        return valid_event_totals(batch, [F.window("arrival_ts", "1 minute").alias("w")]).select(
            F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "event_count", "units", "amount")

    run_to_end([start_totals(stream, totals, paths.counts, paths.checkpoint("sales"), True)])
    return summed_totals(spark, paths.counts, ["window_start", "window_end"])


def stream_product_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Valid events and units per product and arrival hour, on the stream."""
    stream, paths = _stream(spark, folder)
    def totals(batch: DataFrame) -> DataFrame:
        return valid_event_totals(batch, [F.window("arrival_ts", "1 hour").alias("w"), "product_id"]).select(
            F.col("w.start").alias("hour_start"), "product_id", "event_count", "units")

    run_to_end([start_totals(stream, totals, paths.counts, paths.checkpoint("products"), True)])
    return summed_totals(spark, paths.counts, ["hour_start", "product_id"])


def stream_fact_load(spark: SparkSession, folder: str) -> DataFrame:
    """Streamed events loaded into a fact table, each published message once; the table afterwards."""
    stream, paths = _stream(spark, folder)
    run_to_end(start_fact_load(stream, paths, available_now=True))
    return fact_events(spark, paths.facts)


def stream_buying_sessions(spark: SparkSession, folder: str) -> DataFrame:
    """Each customer's purchases on the stream in sessions, separated by pauses of five minutes or more."""
    stream, paths = _stream(spark, folder)
    run_to_end([start_buying_sessions(stream, paths, available_now=True)])
    return buying_sessions(spark, paths)


def stream_publish_consume_check(spark: SparkSession, folder: str, run_date: dt.date = RUN_DATE) -> DataFrame:
    """Publish a day's sales lines, consume them as a stream, and compare counts per event minute."""
    lines = sales.day_sales_lines(*_ti(spark, folder), run_date).withColumn("transaction_date", F.lit(run_date))
    root = run_folder(spark, "roundtrip")
    published = messages_from_lines(lines).withColumn("arrival_ts", F.current_timestamp())
    publish_to_folder(published.select("message_id", "publish_time", "arrival_ts", "payload"), f"{root}/topic")
    stream = message_stream(spark, f"{root}/topic")
    paths = ConsumerPaths(f"{root}/consumer")
    def totals(batch: DataFrame) -> DataFrame:  # anonymous sales are messages too, though not complete events
        return minute_counts(batch, "event_ts").select("window_start", F.col("transaction_count").alias("event_count"))

    run_to_end([start_totals(stream, totals, paths.counts, paths.checkpoint("check"), True)])
    consumed = summed_totals(spark, paths.counts, ["window_start"])
    sent = lines.groupBy(F.to_timestamp(F.lit(run_date)).alias("window_start")).agg(
        F.count(F.lit(1)).alias("published"))
    return sent.join(consumed, "window_start", "full").select(
        "window_start", F.coalesce("published", F.lit(0)).alias("published"),
        F.coalesce("event_count", F.lit(0)).alias("consumed"),
        (F.coalesce("published", F.lit(0)) == F.coalesce("event_count", F.lit(0))).alias("matches"))
