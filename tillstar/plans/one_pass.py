"""Backfill a date range in one pass over the sources, reaching the warehouse of daily replay.

Daily replay re-reads the whole item table and rewrites every touched
dimension block once per day.  This job reads each source once for the whole
range and states what the days would have done, key by key, with grouped
aggregates and joins:

* **Refusal.**  A day's upsert is refused when a key already stored arrives
  more than once that day.  For a key first seen inside the range that is
  any later day bringing it twice; for a key stored before the backfill it is
  any day bringing it twice; a table read whole brings all of its rows every
  day, so a repeated key there is refused on the second day (on the first if
  stored before).  The earliest refused day over all four dimensions ends the
  backfill: the days before it are loaded and nothing of it is.
* **Facts.**  A sales line of day ``d`` is appended unless a row equal in all
  five columns is stored by then.  Receipts are sliced on their own date, so
  a row not already in the fact table lands on the earliest loaded day that
  yields it (all of that day's copies) and never again; a row holding a NULL
  equals nothing and lands every time it is produced.
* **Dimensions.**  A key first stored inside the range keeps the copies of its
  first day; every later day (one row each, or the day is refused) overwrites
  them with its values, so the result is those copies carrying the values of
  the key's last day.  That equivalent source is merged once with the normal
  upsert, which also updates keys stored before the backfill.  Rows with a
  NULL key match nothing and are inserted once per day that brings them.

No key is assumed unique and nothing is sampled: the result is the one daily
runs give, on any data.  Grouped steps (per key, per key and day, per fact
row) are combined map-side before they shuffle, so a hot key or a much
repeated row is reduced first; the joins back to those groups meet at most
one row per key, so a hot key on the other side only streams, and adaptive
execution splits its partition.  No group is collected into one task.
"""

from __future__ import annotations

import datetime as dt
import logging

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillstar.functions.dates import days_between, format_run_date, parse_month_first_date
from tillstar.operators.incremental import FACT_COLUMNS, new_fact_rows, sales_lines
from tillstar.operators.upsert import AmbiguousMergeError
from tillstar.plans.load import BackfillResult, backfill_range, plan_blocks, upsert_dimensions
from tillstar.plans.warehouse import Warehouse
from tillstar.schemas import DEFAULT_MANIFEST, DIMENSIONS, Dimension, ManifestEntry
from tillstar.session import ensure_utc, is_small, run_concurrently, run_folder
from tillstar.sources.staging import stage_table
from tillstar.sources.tables import Source

log = logging.getLogger(__name__)

#: Day column attached to each row of a sliced table: the run date whose slice holds it.
DAY = "_day"


def slice_range(spark: SparkSession, df: DataFrame, entry: ManifestEntry, days: list[dt.date]) -> DataFrame:
    """The rows of ``df`` that the daily slices of ``days`` hold, each with its day in ``_day``.

    A text date column matches a day only when it equals that day written with
    the entry's format, character for character, exactly as the daily slice
    compares it; the day labels are one row per day of the range.
    """
    column = entry.date_column
    if entry.date_format:
        labels = spark.createDataFrame([(d,) for d in days], f"{DAY} date").withColumn(
            "_text", F.date_format(DAY, entry.date_format))
        texts = [format_run_date(d, entry.date_format) for d in days]
        return (df.where(F.col(column).isin(texts))
                .join(F.broadcast(labels), F.col(column) == F.col("_text")).drop("_text"))
    return df.where(F.col(column).between(F.lit(days[0]), F.lit(days[-1]))).withColumn(DAY, F.col(column))


def conform_with_day(dim: Dimension, staged: DataFrame) -> DataFrame:
    """A staged range slice on the dimension's typed columns, keeping ``_day``."""
    cols: list[Column] = []
    for f in dim.schema.fields:
        if dim.name == "dim_customers" and f.name == "signup_date":
            cols.append(parse_month_first_date(F.col("signup_date")).alias("signup_date"))
        else:
            cols.append(F.col(f.name).cast(f.dataType).alias(f.name))
    return staged.select(*cols, DAY)


def refused_day_sliced(source: DataFrame, stored: DataFrame, key: str) -> DataFrame:
    """One row, ``refused``: the first day whose upsert of a sliced source would be ambiguous (or NULL)."""
    per_day = source.where(F.col(key).isNotNull()).groupBy(key, DAY).agg(F.count(F.lit(1)).alias("_c"))
    first_day = per_day.groupBy(key).agg(F.min(DAY).alias("_first"))
    counted = stored.where(F.col(key).isNotNull()).groupBy(key).agg(F.count(F.lit(1)).alias("_t0"))
    return (per_day.where("_c > 1").join(first_day, key).join(counted, key, "left")
            .where(F.col("_t0").isNotNull() | (F.col(DAY) > F.col("_first")))
            .agg(F.min(DAY).alias("refused")))


def refused_day_whole(source: DataFrame, stored: DataFrame, key: str, first: dt.date, last: dt.date) -> DataFrame:
    """One row, ``refused``, for a table read whole every day of ``[first, last]``."""
    repeated = (source.where(F.col(key).isNotNull()).groupBy(key).agg(F.count(F.lit(1)).alias("_c"))
                .where("_c > 1"))
    counted = stored.where(F.col(key).isNotNull()).groupBy(key).agg(F.count(F.lit(1)).alias("_t0"))
    day = F.when(F.col("_t0").isNotNull(), F.lit(first)).otherwise(F.date_add(F.lit(first), 1))
    return (repeated.join(counted, key, "left").select(day.alias("refused"))
            .where(F.col("refused") <= F.lit(last)).agg(F.min("refused").alias("refused")))


def equivalent_sliced_source(source: DataFrame, key: str, columns: list[str]) -> DataFrame:
    """One merge source with the effect of merging each day's rows in day order.

    Keys seen on one day only keep that day's rows; a key seen on several days
    keeps its first day's copies carrying the values of its last day (chosen by
    a marker, so a NULL value overwrites as the daily merge does).  Rows with a
    NULL key are kept as they are.
    """
    keyed = source.where(F.col(key).isNotNull())
    span = keyed.groupBy(key).agg(F.min(DAY).alias("_first"), F.max(DAY).alias("_last"))
    dated = keyed.join(span, key)
    firsts = dated.where(F.col(DAY) == F.col("_first"))
    lasts = dated.where((F.col(DAY) == F.col("_last")) & (F.col("_last") > F.col("_first"))).select(
        key, *[F.col(c).alias(f"_new_{c}") for c in columns if c != key], F.lit(True).alias("_updated"))
    merged = firsts.join(lasts, key, "left").select(*[
        F.col(c) if c == key else F.when(F.col("_updated"), F.col(f"_new_{c}")).otherwise(F.col(c)).alias(c)
        for c in columns])
    return merged.unionByName(source.where(F.col(key).isNull()).select(*columns))


def equivalent_whole_source(source: DataFrame, key: str, loaded_days: int) -> DataFrame:
    """A table read whole on ``loaded_days`` days: keyed rows once, NULL-key rows once per day."""
    copies = source.where(F.col(key).isNull()).withColumn(
        "_copy", F.explode(F.sequence(F.lit(1), F.lit(loaded_days)))).drop("_copy")
    return source.where(F.col(key).isNotNull()).unionByName(copies)


def first_landing_fact_rows(candidates: DataFrame, history: DataFrame, small: bool | None = None,
                            id_bounds: tuple[int, int] | None = None) -> DataFrame:
    """Candidates (five fact columns and ``load_date``) that daily appends would store.

    Rows equal to a stored row are dropped; of the rest, a row without NULLs
    is kept on the earliest load day that yields it (all copies of that day),
    and a row holding a NULL is always kept.

    The earliest day is a grouped minimum (combined map-side, so a much
    repeated row is no hot group) joined back on the five columns; a row
    holding a NULL finds no partner in that join and is kept as it is.
    """
    fresh = new_fact_rows(candidates, history, small, id_bounds)
    complete = F.lit(True)
    for c in FACT_COLUMNS:
        complete = complete & F.col(c).isNotNull()
    earliest = fresh.where(complete).groupBy(*FACT_COLUMNS).agg(F.min("load_date").alias("_earliest"))
    return (fresh.join(earliest, list(FACT_COLUMNS), "left")
            .where(~complete | (F.col("load_date") == F.col("_earliest"))).drop("_earliest"))


def backfill_one_pass(spark: SparkSession, source: Source, warehouse: Warehouse, first: dt.date, last: dt.date,
                      manifest: tuple[ManifestEntry, ...] = DEFAULT_MANIFEST) -> BackfillResult:
    """Load ``[first, last]`` into ``warehouse`` with the result of daily loads, reading each source once.

    The sliced tables of the range are staged as ``stg_<name>_range`` (the
    daily staging tables are left alone); tables read whole are read once.
    When some day of the range was already loaded or left partly loaded, the
    range is completed by daily replay instead, which resumes such days.
    """
    ensure_utc(spark)
    warehouse.create()
    days = days_between(first, last)
    result = BackfillResult()
    if not days:
        return result
    if warehouse.finished_days(first, last) or any(first <= d <= last for d in warehouse.fact_days()):
        log.info("days of %s..%s were loaded before; completing the range day by day", first, last)
        return backfill_range(spark, source, warehouse, first, last, manifest)

    entries = {e.name: e for e in manifest}
    sliced = [e for e in manifest if e.date_column]

    def stage(entry: ManifestEntry):
        def run():
            df = slice_range(spark, source.read(entry.name), entry, days)
            bounds = "transaction_id" if "transaction_id" in df.columns else None
            return stage_table(spark, warehouse.database, f"{entry.name}_range", df, bounds_column=bounds)
        return run

    stats = dict(zip([e.name for e in sliced], run_concurrently([stage(e) for e in sliced])))
    staged = {name: warehouse.staged(f"{name}_range") for name in stats}
    whole = {e.name: source.read(e.name) for e in manifest if not e.date_column}

    # the first refused day over the four dimensions; stored rows are read from the touched key blocks only
    sources, checks = {}, []
    for dim in DIMENSIONS:
        if dim.source not in entries:
            continue
        if dim.source in staged:
            sources[dim.name] = conform_with_day(dim, staged[dim.source])
        else:
            sources[dim.name] = conform_with_day(dim, whole[dim.source].withColumn(DAY, F.lit(None).cast("date")))
    blocks = plan_blocks(warehouse, sources)
    for dim in DIMENSIONS:
        if dim.name not in sources:
            continue
        target = warehouse.dimension_blocks(dim.name, blocks[dim.name])
        if dim.source in staged:
            checks.append(refused_day_sliced(sources[dim.name], target, dim.key))
        else:
            checks.append(refused_day_whole(sources[dim.name], target, dim.key, first, last))
    refused = None
    if checks:
        union = checks[0]
        for c in checks[1:]:
            union = union.unionByName(c)
        refused = union.agg(F.min("refused")).first()[0]
    loaded = [d for d in days if refused is None or d < refused]
    if refused is not None:
        result.failed_day = refused
        result.error = (f"{AmbiguousMergeError.__name__}: on {refused} a stored key arrives more than once; "
                        f"days before it are loaded")
        log.error("one-pass backfill stops before %s", refused)
    if not loaded:
        return result
    end = loaded[-1]

    # facts: each receipt's lines on its own day, the earliest landing of each row
    txns = staged["transactions"].where(F.col(DAY) <= F.lit(end))
    # the range's receipt-id bounds, observed while staging (a superset when the range was cut short)
    bounds = stats["transactions"].bounds
    if bounds is not None:
        lo, hi = bounds
        small = is_small(stats["transactions"].size_bytes)
        candidates = sales_lines(txns, whole["transaction_items"], extra=(DAY,), small=small,
                                 id_bounds=(lo, hi)).withColumnRenamed("price", "total_price").select(
            *FACT_COLUMNS, F.col(DAY).alias("load_date"))
        lines = run_folder(spark, "range-lines")  # read several times below, while the items are read once
        candidates.write.parquet(lines)
        candidates = spark.read.schema(candidates.schema).parquet(lines)
        rows = first_landing_fact_rows(candidates, warehouse.table("fact_sales"), small, (lo, hi))
        # range partitions on (day, receipt) give each writer one or two day folders, a hot day split
        rows.repartitionByRange("load_date", "transaction_id").select(*FACT_COLUMNS, "load_date").write.insertInto(
            warehouse.name("fact_sales"))

    # dimensions: one merge of each equivalent source
    merges = {}
    for dim in DIMENSIONS:
        if dim.name not in sources:
            continue
        columns = dim.schema.fieldNames()
        if dim.source in staged:
            src = sources[dim.name].where(F.col(DAY) <= F.lit(end))
            merges[dim.name] = equivalent_sliced_source(src, dim.key, columns)
        else:
            merges[dim.name] = equivalent_whole_source(sources[dim.name].select(*columns), dim.key, len(loaded))
    # with no refused day the merge sources hold exactly the keys the check saw, so its blocks are the
    # touched ones; a range cut short touches fewer, which are found again (no empty block is published)
    upsert_dimensions(warehouse, merges, {n: None for n in merges},
                      blocks={n: blocks[n] for n in merges} if refused is None else None)
    warehouse.record_days(loaded, "done")
    result.loaded = loaded
    return result


__all__ = ["backfill_one_pass", "equivalent_sliced_source", "first_landing_fact_rows", "slice_range"]
