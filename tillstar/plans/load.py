"""The daily warehouse load and its variants: manifest ingest, refresh, backfill, rerun.

One daily run extracts the five source tables (three sliced on their business
date, two read whole), stages each as ``stg_<name>``, creates missing
warehouse tables, appends the day's new fact rows and upserts the customer,
product, date and campaign dimensions, in that order.  Every step is a Spark
job; rows never pass through the driver.

Failure rules: a failed extract stops the run before the refresh, so the
warehouse is never refreshed from stale staging; all four upserts are checked
for ambiguous keys *before* anything is written, so a day refused for an
ambiguous merge leaves every table as it was; any other failure stops the run
at that step.  Finished days are recorded in ``load_log`` so a restarted
backfill resumes where it stopped; a day whose fact rows an interrupted run
already appended gets its fact partition rebuilt rather than appended twice.
"""

from __future__ import annotations

import datetime as dt
import logging
import uuid
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillstar.functions.dates import days_between
from tillstar.operators.incremental import (
    conform,
    conform_customers,
    fact_candidates,
    new_fact_rows,
    slice_by_date,
    slice_by_text_date,
)
from tillstar.operators.upsert import AmbiguousMergeError, check_merges, upsert
from tillstar.plans.warehouse import NULL_KEY_BLOCK, Warehouse
from tillstar.schemas import DEFAULT_MANIFEST, DIMENSIONS, ManifestEntry
from tillstar.session import ensure_utc, is_small, run_concurrently
from tillstar.sources.csv import read_csv_extract, write_csv_extract
from tillstar.sources.staging import LoadStatistics, stage_table
from tillstar.sources.tables import Source

log = logging.getLogger(__name__)


class StaleStagingError(RuntimeError):
    """The staging tables do not hold the run date's extracts."""


def extract(source: Source, entry: ManifestEntry, run_date: dt.date) -> DataFrame:
    """One manifest table: whole, or the rows whose date column equals the run date."""
    df = source.read(entry.name)
    if entry.date_column is None:
        return df
    if entry.date_format:
        return slice_by_text_date(df, entry.date_column, run_date, entry.date_format)
    return slice_by_date(df, entry.date_column, run_date)


def read_manifest(spark: SparkSession, path: str, source: Source, text_format: str = "MM/dd/yyyy") -> tuple[ManifestEntry, ...]:
    """The manifest kept in a JSON file: ``{"tables": [{"name": ..., "date": ..., "format": ...}, ...]}``.

    ``date`` names the column to slice on; without it the table is read whole.  ``format`` is the pattern
    of dates kept as text, ``text_format`` if missing.  A listed table that ``source`` lacks is an error.
    """
    listed = spark.read.schema("tables array<struct<name string, date string, format string>>").json(
        path, multiLine=True, mode="FAILFAST").selectExpr("inline(tables)").collect()
    entries = []
    for table in listed:
        kinds = dict(source.read(table["name"]).dtypes)
        text = table["date"] is not None and kinds[table["date"]] == "string"
        entries.append(ManifestEntry(table["name"], table["date"], (table["format"] or text_format) if text else None))
    return tuple(entries)


def ingest_manifest(spark: SparkSession, source: Source, warehouse: Warehouse, run_date: dt.date,
                    manifest: tuple[ManifestEntry, ...] = DEFAULT_MANIFEST,
                    skip_whole: bool = False, csv_folder: str | None = None) -> list[LoadStatistics]:
    """Extract every manifest table for the run date and stage it as ``stg_<name>``.

    With ``skip_whole`` the tables read whole are left as already staged (a
    backfill stages them once; the source is assumed unchanged meanwhile).
    With ``csv_folder``, each sliced table passes through a CSV extract file
    there before staging, as when the source system delivers files.
    Returns the row and column count of each staged table.
    """
    ensure_utc(spark)
    warehouse.create()
    entries = [e for e in manifest
               if not (skip_whole and e.date_column is None and warehouse.exists(f"stg_{e.name}"))]

    def stage(entry: ManifestEntry):
        def run():
            df = extract(source, entry, run_date)
            if csv_folder and entry.date_column:
                path = write_csv_extract(df, f"{csv_folder}/{entry.name}")
                df = read_csv_extract(spark, path, df.schema)
            bounds = "transaction_id" if "transaction_id" in df.columns else None
            return stage_table(spark, warehouse.database, entry.name, df, run_date if entry.date_column else None,
                               bounds_column=bounds)
        return run

    stats = run_concurrently([stage(e) for e in entries])
    for entry, st in zip(entries, stats):
        warehouse.staged_bytes[entry.name] = st.size_bytes
        warehouse.staged_bounds[entry.name] = st.bounds
        warehouse.staged_tokens[entry.name] = uuid.uuid4().hex
    return stats


def dimension_sources(warehouse: Warehouse) -> dict[str, DataFrame]:
    """Each dimension's upsert source, conformed from staging."""
    by_name = {d.name: d for d in DIMENSIONS}
    return {
        "dim_customers": conform_customers(warehouse.staged("customers")),
        "dim_products": conform(warehouse.staged("products"), by_name["dim_products"].schema),
        "dim_dates": conform(warehouse.staged("transactions"), by_name["dim_dates"].schema),
        "dim_campaigns": conform(warehouse.staged("marketing_campaigns"), by_name["dim_campaigns"].schema),
    }


def load_fact_sales(spark: SparkSession, warehouse: Warehouse, transactions: DataFrame, items: DataFrame,
                    run_date: dt.date, small: bool | None = None, replace_day: bool = False,
                    id_bounds: tuple[int, int] | None = None) -> None:
    """Append the batch's sales lines that equal no fact row in all five columns.

    ``transactions`` is the batch (a day's slice), ``items`` all line items.
    With ``replace_day`` the run date's fact folder is rebuilt instead, with
    the guard comparing against the other days only (used when an
    interrupted run already appended part of the day).  ``id_bounds`` (the
    batch's smallest and largest receipt id, observed while staging) saves
    the pass that would find them.
    """
    bounds = id_bounds
    if bounds is None:
        lo, hi = transactions.agg(F.min("transaction_id"), F.max("transaction_id")).first()
        bounds = None if lo is None else (lo, hi)
    candidates = fact_candidates(transactions, items, small, bounds)
    ids = transactions.select("transaction_id")
    if replace_day:
        history = spark.table(f"{warehouse.database}.fact_sales").where(f"load_date <> DATE'{run_date}'")
        warehouse.replace_fact_day(new_fact_rows(candidates, history, small, bounds, ids), run_date)
    else:
        warehouse.append_fact(new_fact_rows(candidates, warehouse.table("fact_sales"), small, bounds, ids), run_date)


def plan_blocks(warehouse: Warehouse, sources: dict[str, DataFrame]) -> dict[str, list[int]]:
    """The key blocks each dimension's upsert touches (small jobs, run together)."""
    names = [d.name for d in DIMENSIONS if d.name in sources]
    found = run_concurrently([lambda n=n: warehouse.touched_blocks(n, sources[n]) for n in names])
    return dict(zip(names, found))


def check_dimension_merges(warehouse: Warehouse, sources: dict[str, DataFrame], blocks: dict[str, list[int]],
                           small: dict[str, bool | None]) -> None:
    """Refuse, in one job, any upsert in which a stored row would match several source rows."""
    check_merges([(d.name, sources[d.name], warehouse.dimension_blocks(d.name, blocks[d.name]), d.key,
                   small.get(d.name)) for d in DIMENSIONS if d.name in sources])


def write_dimension_versions(warehouse: Warehouse, sources: dict[str, DataFrame], blocks: dict[str, list[int]],
                             small: dict[str, bool | None] | None = None,
                             unchanged: set[str] = frozenset()) -> list:
    """Tasks that each merge one dimension's touched blocks and write them (not yet published).

    Dimensions in ``unchanged`` were already merged from this very source, so
    merging its keyed rows again would rewrite identical rows; only its rows
    with a NULL key, which match nothing and are inserted by every merge, are
    merged again (into the NULL-key block alone).
    """
    small = small or {}

    def task(dim, source, touched):
        def run():
            target = warehouse.dimension_blocks(dim.name, touched)
            merged = upsert(target, source, dim.key, check=False, label=dim.name, small=small.get(dim.name))
            return dim.name, warehouse.write_version(dim.name, merged, touched)
        return run

    tasks = []
    for d in DIMENSIONS:
        if d.name not in sources:
            continue
        if d.name not in unchanged:
            tasks.append(task(d, sources[d.name], blocks[d.name]))
        elif NULL_KEY_BLOCK in blocks[d.name]:
            tasks.append(task(d, sources[d.name].where(F.col(d.key).isNull()), [NULL_KEY_BLOCK]))
    return tasks


def upsert_dimensions(warehouse: Warehouse, sources: dict[str, DataFrame],
                      small: dict[str, bool | None] | None = None, check: bool = True,
                      unchanged: set[str] = frozenset(), blocks: dict[str, list[int]] | None = None) -> None:
    """Upsert each named dimension from its source and publish the new versions together.

    All merges are checked for ambiguity in one job before anything is written.
    ``blocks`` passes the key blocks already found for these very sources.
    """
    small = small or {}
    if blocks is None:
        blocks = plan_blocks(warehouse, sources)
    if check:
        check_dimension_merges(warehouse, sources, blocks, small)
    written = run_concurrently(write_dimension_versions(warehouse, sources, blocks, small, unchanged))
    warehouse.publish_versions(dict(written))


def refresh_star_schema(spark: SparkSession, warehouse: Warehouse, run_date: dt.date, resume: bool = False,
                        manifest: tuple[ManifestEntry, ...] = DEFAULT_MANIFEST) -> None:
    """Load fact_sales and upsert the four dimensions from the staged tables.

    Raises :class:`StaleStagingError` when staging holds another day and
    :class:`~tillstar.operators.upsert.AmbiguousMergeError` (before writing
    anything) when an upsert would be ambiguous.  The four new dimension
    versions are written first and then published together, so a failure
    while writing them leaves every dimension as it was.  With ``resume``, a
    day whose fact rows were already appended by an interrupted run is not
    appended twice: its fact folder is rebuilt instead.
    """
    ensure_utc(spark)
    warehouse.create()
    sliced = [e.name for e in manifest if e.date_column and e.name in {d.source for d in DIMENSIONS}]
    staged = warehouse.staged_date(sliced)
    if staged != run_date:
        raise StaleStagingError(f"staging holds {staged}, not {run_date}")
    staged_small = {name: is_small(size) for name, size in warehouse.staged_bytes.items()}
    small_of = {d.name: staged_small.get(d.source) for d in DIMENSIONS}
    empty = {d.name for d in DIMENSIONS if warehouse.staged_bytes.get(d.source, 1) == 0}
    sources = {name: df for name, df in dimension_sources(warehouse).items() if name not in empty}
    blocks = plan_blocks(warehouse, sources)
    check_dimension_merges(warehouse, sources, blocks, small_of)

    replace = resume and run_date in warehouse.fact_days()
    if replace:
        log.info("rebuilding the fact rows an interrupted run of %s left", run_date)

    def fact():
        load_fact_sales(spark, warehouse, warehouse.staged("transactions"), warehouse.staged("transaction_items"),
                        run_date, staged_small.get("transactions"), replace_day=replace,
                        id_bounds=warehouse.staged_bounds.get("transactions"))
        return None

    tokens = {d.name: warehouse.staged_tokens.get(d.source) for d in DIMENSIONS}
    unchanged = {n for n, tok in tokens.items() if tok is not None and warehouse.merged_from.get(n) == tok}
    # The fact rows are appended while the dimension versions are written; the
    # versions are published only after the append has committed.
    results = run_concurrently([fact] + write_dimension_versions(warehouse, sources, blocks, small_of, unchanged))
    warehouse.publish_versions(dict(r for r in results[1:]))
    for name in sources:
        if tokens.get(name):
            warehouse.merged_from[name] = tokens[name]
    warehouse.record(run_date, "done")


def daily_load(spark: SparkSession, source: Source, warehouse: Warehouse, run_date: dt.date,
               manifest: tuple[ManifestEntry, ...] = DEFAULT_MANIFEST, resume: bool = False,
               skip_whole: bool = False, csv_folder: str | None = None) -> list[LoadStatistics]:
    """Extract, stage and refresh one business day; returns the load statistics."""
    stats = ingest_manifest(spark, source, warehouse, run_date, manifest, skip_whole=skip_whole,
                            csv_folder=csv_folder)
    refresh_star_schema(spark, warehouse, run_date, resume=resume, manifest=manifest)
    return stats


@dataclass
class BackfillResult:
    """Days loaded and skipped by a backfill, and the day it stopped at, if any."""

    loaded: list[dt.date] = field(default_factory=list)
    skipped: list[dt.date] = field(default_factory=list)
    failed_day: dt.date | None = None
    error: str | None = None


def backfill_range(spark: SparkSession, source: Source, warehouse: Warehouse, first: dt.date, last: dt.date,
                   manifest: tuple[ManifestEntry, ...] = DEFAULT_MANIFEST, stop_after: dt.date | None = None,
                   raise_on_failure: bool = False) -> BackfillResult:
    """Load every day of ``[first, last]`` in date order, one daily load per day.

    Gives the warehouse that daily runs from the first to the last day give.
    Days already finished (recorded in ``load_log``) are skipped and a day an
    earlier attempt left unfinished is completed once, so restarting an
    interrupted backfill over the same range reaches the same warehouse.
    Tables read whole are staged once per backfill.  A day refused for an
    ambiguous upsert stops the backfill; earlier days stay loaded.
    ``stop_after`` ends the backfill after that day (for partial runs).
    """
    ensure_utc(spark)
    warehouse.create()
    result = BackfillResult()
    finished = warehouse.finished_days(first, last)
    staged_whole = False
    for day in days_between(first, last):
        if day in finished:
            result.skipped.append(day)
            continue
        try:
            daily_load(spark, source, warehouse, day, manifest, resume=True, skip_whole=staged_whole)
        except AmbiguousMergeError as exc:  # a refused day; any other error is raised
            result.failed_day, result.error = day, f"{type(exc).__name__}: {exc}"
            log.error("backfill stopped at %s: %s", day, result.error)
            if raise_on_failure:
                raise
            break
        staged_whole = True
        result.loaded.append(day)
        if stop_after is not None and day >= stop_after:
            break
    return result


@dataclass
class RerunReport:
    rows_first: dict[str, int]
    rows_second: dict[str, int]
    failed: bool
    error: str | None


def count_rows(warehouse: Warehouse) -> dict[str, int]:
    return {r["table_name"]: r["row_count"] for r in warehouse.row_counts().collect()}


def rerun_day(spark: SparkSession, source: Source, warehouse: Warehouse, run_date: dt.date) -> RerunReport:
    """Run the daily load of ``run_date`` twice and report what the second run changed.

    The second run re-inserts only fact rows holding a NULL (they never equal
    a stored row); when a key repeated in a source slice already sits in a
    dimension it is refused and every table stays as after the first run.
    """
    daily_load(spark, source, warehouse, run_date)
    first = count_rows(warehouse)
    failed, error = False, None
    try:
        daily_load(spark, source, warehouse, run_date)
    except AmbiguousMergeError as exc:  # refused before anything was written
        failed, error = True, f"{type(exc).__name__}: {exc}"
    second = count_rows(warehouse)
    return RerunReport(first, second, failed, error)
