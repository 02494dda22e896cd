"""Session helpers: time zone, shared scratch folders and broadcast size checks."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

#: Largest side, in bytes, that jobs broadcast after measuring it.
DEFAULT_BROADCAST_BYTES = 64 * 1024 * 1024


def ensure_utc(spark: SparkSession) -> None:
    """Pin the session time zone to UTC: minutes, hours and days are UTC ones."""
    if spark.conf.get("spark.sql.session.timeZone", "UTC") != "UTC":
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def shared_root(spark: SparkSession) -> str:
    """The shared folder the cluster names in ``spark.checkpoint.dir``.

    Intermediate tables, warehouses built by the bundled jobs and stream
    checkpoints live below it, so that any executor can read them and a lost
    executor does not lose them.  Only a local session without the setting gets
    a fresh temporary folder (as tests do); a cluster session must name one.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        master = spark.sparkContext.master
        if not master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
        root = tempfile.mkdtemp(prefix="tillstar-")
        spark.conf.set("spark.checkpoint.dir", root)
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def run_folder(spark: SparkSession, label: str) -> str:
    """A new, unique folder below :func:`shared_root` for one run of a job."""
    return f"{shared_root(spark)}/tillstar/{label}-{uuid.uuid4().hex[:12]}"


def row_bytes(df: DataFrame):
    """Column expression estimating one row's in-memory size.

    Strings and binaries count their length plus 8 bytes, other columns 16.
    """
    widths = []
    for field in df.schema.fields:
        t = field.dataType.typeName()
        if t in ("string", "binary"):
            widths.append(F.coalesce(F.octet_length(F.col(f"`{field.name}`")), F.lit(0)) + 8)
        else:
            widths.append(F.lit(16))
    return sum(widths[1:], widths[0]) if widths else F.lit(8)


def measured_bytes(df: DataFrame, limit_rows: int) -> int | None:
    """Bytes ``df`` would occupy, or None when it has more than ``limit_rows`` rows.

    Only ``limit_rows + 1`` rows are ever examined, so the check itself is bounded.
    """
    row = df.limit(limit_rows + 1).agg(F.count(F.lit(1)).alias("n"), F.sum(row_bytes(df)).alias("b")).first()
    if row["n"] > limit_rows:
        return None
    return int(row["b"] or 0)


def fits_broadcast(df: DataFrame, max_bytes: int = DEFAULT_BROADCAST_BYTES, limit_rows: int = 2_000_000) -> bool:
    """True when ``df`` is proven small enough to broadcast to every executor."""
    size = measured_bytes(df, limit_rows)
    return size is not None and size <= max_bytes


def maybe_broadcast(df: DataFrame, small: bool | None = None, max_bytes: int = DEFAULT_BROADCAST_BYTES) -> DataFrame:
    """``F.broadcast(df)`` when ``df`` is proven small, else ``df`` unchanged.

    ``small`` passes a bound the caller already knows (for example the size
    observed while a slice was staged); when None the size is measured.
    Beyond the bound the join falls back to the shuffle join Catalyst picks.
    """
    if small is None:
        small = fits_broadcast(df, max_bytes)
    return F.broadcast(df) if small else df


def is_small(size_bytes: int | None, max_bytes: int = DEFAULT_BROADCAST_BYTES) -> bool | None:
    """Turn a known size into a broadcast decision (None when unknown)."""
    return None if size_bytes is None else size_bytes <= max_bytes


def run_concurrently(tasks: list[Callable[[], object]], max_workers: int = 4) -> list[object]:
    """Run independent Spark actions from several threads and return their results in order.

    Small jobs (a day's slice, a dimension version) leave most executor cores
    idle; submitting them together lets the scheduler overlap them.  The first
    failure is raised after all tasks have ended.
    """
    if len(tasks) <= 1:
        return [t() for t in tasks]
    with ThreadPoolExecutor(max_workers=min(max_workers, len(tasks))) as pool:
        futures = [pool.submit(t) for t in tasks]
        errors = [f.exception() for f in futures]
    for e in errors:
        if e is not None:
            raise e
    return [f.result() for f in futures]
