"""Keyed upsert (MERGE) of a source DataFrame into a target DataFrame.

Semantics: a target row whose key equals that of exactly one source row takes
all of the source's non-key values, NULLs included; target rows without a
matching source row stay; source rows whose key matches no target row are
inserted, NULL keys and repeats included (a NULL key never matches).  A target
row matching several source rows makes the merge ambiguous: it is refused
before anything is written.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillstar.session import fits_broadcast


class AmbiguousMergeError(ValueError):
    """A target row would be matched by several source rows."""


def source_key_counts(source: DataFrame, key: str) -> DataFrame:
    """How many source rows carry each non-NULL key."""
    return source.where(F.col(key).isNotNull()).groupBy(key).agg(F.count(F.lit(1)).alias("source_rows"))


def ambiguous_keys(source: DataFrame, target: DataFrame, key: str, small: bool | None = None) -> DataFrame:
    """Keys present in ``target`` that occur in two or more ``source`` rows.

    Output: key and source_rows.  Empty means the merge is safe.  The repeated
    source keys are usually few; when their measured size allows they are
    broadcast so the target is scanned without a shuffle (``small`` passes a
    known verdict for the source, which bounds the repeated keys).
    """
    repeated = source_key_counts(source, key).where(F.col("source_rows") >= 2)
    target_keys = target.select(key).where(F.col(key).isNotNull())
    use_broadcast = small if small is not None else fits_broadcast(repeated)
    if use_broadcast:
        return target_keys.join(F.broadcast(repeated), key).dropDuplicates([key])
    return repeated.join(target_keys.distinct(), key, "left_semi")


def check_unambiguous(source: DataFrame, target: DataFrame, key: str, label: str = "",
                      small: bool | None = None) -> None:
    """Raise :class:`AmbiguousMergeError` when the merge would be ambiguous."""
    check_merges([(label or key, source, target, key, small)])


def check_merges(merges: list[tuple[str, DataFrame, DataFrame, str, bool | None]]) -> None:
    """Check several planned merges ``(label, source, target, key, small)`` in one Spark job.

    Raises :class:`AmbiguousMergeError` naming the first offending merges.
    """
    parts = [
        ambiguous_keys(source, target, key, small).select(F.lit(label).alias("merge"), F.col(key).cast("string").alias("key"))
        for label, source, target, key, small in merges
    ]
    if not parts:
        return
    union = parts[0]
    for p in parts[1:]:
        union = union.unionByName(p)
    bad = union.limit(5).collect()
    if bad:
        keys = ", ".join(f"{r['merge']}:{r['key']}" for r in bad)
        raise AmbiguousMergeError(f"source keys match a target row more than once: {keys}")


def upsert(target: DataFrame, source: DataFrame, key: str, check: bool = True, label: str = "",
           small: bool | None = None) -> DataFrame:
    """The target after merging ``source`` on ``key`` (see module doc).

    Columns are chosen by a marker of source presence, never by ``coalesce``,
    so a NULL source value overwrites.  When the source is proven small (a
    day's slice, a catalog) it is broadcast: the target is scanned in place
    and only the small source side moves.  Otherwise both sides are shuffled
    into one full outer join.  ``small`` passes a known size verdict for the
    source.
    """
    if small is None:
        small = fits_broadcast(source)
    if check:
        check_unambiguous(source, target, key, label, small)
    cols = target.columns
    src = source.select(*[F.col(c).alias(f"_src_{c}") for c in cols]).withColumn("_src_hit", F.lit(True))
    hit = F.col("_src_hit").isNotNull()
    pick = [F.when(hit, F.col(f"_src_{c}")).otherwise(F.col(c)).alias(c) for c in cols]
    on = F.col(key) == F.col(f"_src_{key}")
    if small:
        updated = target.join(F.broadcast(src), on, "left").select(*pick)
        source_keys = source.select(key).where(F.col(key).isNotNull()).distinct()
        matched = target.select(key).join(F.broadcast(source_keys), key).distinct()
        inserted = source.select(*cols).join(matched, key, "left_anti")
        return updated.unionByName(inserted)
    return target.join(src, on, "full").select(*pick)


def upsert_outcomes(target: DataFrame, source: DataFrame, key: str) -> DataFrame:
    """What an upsert does, per outcome: inserted, changed, unchanged, kept.

    'inserted': source rows matching no target row; 'changed': matched target
    rows whose values differ after the update (NULL equal to NULL);
    'unchanged': matched target rows whose values stay equal; 'kept': target
    rows matched by no source row.  Assumes the merge is unambiguous.
    """
    cols = target.columns
    src = source.select(*[F.col(c).alias(f"_src_{c}") for c in cols]).withColumn("_src_hit", F.lit(True))
    tgt = target.withColumn("_tgt_hit", F.lit(True))
    joined = tgt.join(src, F.col(key) == F.col(f"_src_{key}"), "full")
    same = F.lit(True)
    for c in cols:
        same = same & F.col(c).eqNullSafe(F.col(f"_src_{c}"))
    outcome = (
        F.when(F.col("_tgt_hit").isNull(), "inserted")
        .when(F.col("_src_hit").isNull(), "kept")
        .when(same, "unchanged")
        .otherwise("changed")
    )
    return joined.groupBy(outcome.alias("outcome")).agg(F.count(F.lit(1)).alias("row_count"))
