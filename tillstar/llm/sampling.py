"""Document fingerprints by consistent weighted sampling of words."""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillstar.llm.tables import column, fresh
from tillstar.llm.text import TO_LOWER, RollingHash, mix, slices, word_spans

#: Bytes of text sampled together; distinct words are drawn once for each.
TOGETHER = 4 << 20


@cache
def gamma_quantiles() -> np.ndarray:
    """65,536 evenly likely values of the Gamma(2, 1) distribution, ascending."""
    x = np.geomspace(1e-4, 40, 200_000)
    return np.interp((np.arange(65536) + 0.5) / 65536, 1 - (1 + x) * np.exp(-x), x)


def _draws(terms: np.ndarray, weights: np.ndarray, samples: int) -> np.ndarray:
    """One row for each sample: how early each weighted term comes in it, as 32-bit integers.

    With r and c from Gamma(2, 1), b uniform and t = floor(ln w / r + b), a term of weight w arrives at
    a = c exp(-r (t - b + 1)); the first arrival is a consistent sample.  Its logarithm identifies the
    term and t, all but surely, so equal values mean equal samples.
    """
    gamma = gamma_quantiles().astype(np.float32)
    log_gamma = np.log(gamma_quantiles()).astype(np.float32)
    heavy, log_weight = np.flatnonzero(weights > 1), np.log(weights).astype(np.float32)
    out = np.empty((samples, len(terms)), np.uint32)
    for i in range(samples):
        h = mix(terms + np.uint64(0x9E3779B97F4A7C15 * (i + 1) & (1 << 64) - 1))
        bits = h.view(np.uint16).reshape(-1, 4)
        r = gamma[bits[:, 0]]
        b = bits[:, 1] * np.float32(1 / 65536)
        steps = np.float32(1) - b
        steps[heavy] += np.floor(log_weight[heavy] / r[heavy] + b[heavy])
        log_a = log_gamma[bits[:, 2]] - r * steps
        out[i] = np.maximum(log_a + np.float32(128), np.float32(0)).view(np.uint32)  # positive floats sort like their bits
    return out


def _signatures(data: np.ndarray, offsets: np.ndarray, samples: int) -> np.ndarray:
    """A row of ``samples`` 16-bit values for each text; texts without words have the largest value throughout."""
    starts, ends, words = word_spans(data, offsets)
    out = np.full((samples, len(offsets) - 1), (1 << 32) - 1, np.uint32)
    if len(starts):
        terms, code = np.unique(RollingHash(TO_LOWER[data]).spans(starts, ends), return_inverse=True)
        text = np.repeat(np.arange(len(offsets) - 1), np.diff(words))
        pairs, weight = np.unique(text * len(terms) + code, return_counts=True)
        text, code = np.divmod(pairs, len(terms))
        kinds, which = np.unique(code * (len(starts) + 1) + weight, return_inverse=True)
        code, weight = np.divmod(kinds, len(starts) + 1)
        some, begins = np.unique(text, return_index=True)
        for i, row in enumerate(_draws(terms[code], weight, samples)):
            out[i, some] = np.minimum.reduceat(row[which], begins)
    return np.where(out == (1 << 32) - 1, 0xFFFF, mix(out.astype(np.uint64)) % np.uint64(0xFFFF)).T.astype(">u2")


def add_fingerprints(docs: DataFrame, columns: dict[str, str], samples: int = 64) -> DataFrame:
    """``docs`` with a fingerprint of each text column: ``columns`` maps text columns to the names of the new ones.

    A text's terms are its words, A-Z lower-cased, weighted by how often they occur.  A fingerprint has
    ``samples`` groups of four hex digits; two fingerprints agree in each with the generalised Jaccard
    similarity as probability (see ``likeness``).  The text columns themselves are left out.  Equal texts
    have equal fingerprints; a null text counts as an empty one.
    """
    kept = [c for c in docs.columns if c not in columns]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = []
            for i in range(len(columns)):
                prints: list[str] = []
                for _, data, offsets in slices(batch.column(len(kept) + i), TOGETHER):
                    prints += [row.tobytes().hex() for row in _signatures(data, offsets, samples)]
                found.append(pa.array(prints, pa.string()))
            yield pa.record_batch([*batch.columns[:len(kept)], *found], names=[*kept, *columns.values()])

    schema = docs.select(*map(column, kept), *(F.lit("").alias(c) for c in columns.values())).schema
    return docs.select(*map(column, [*kept, *columns])).mapInArrow(run, schema)


def likeness(a: Column, b: Column, samples: int = 64) -> Column:
    """The share of samples, 0 to 1, in which two fingerprints agree: an estimate of generalised Jaccard similarity."""
    same = F.filter(F.sequence(F.lit(0), F.lit(samples - 1)), lambda i: F.substring(a, i * 4 + 1, F.lit(4)) == F.substring(b, i * 4 + 1, F.lit(4)))
    return F.size(same) / samples


def with_followers(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> tuple[DataFrame, Window, str]:
    """``docs`` in ranges of ascending id, each range followed by a copy of the next range's first row.

    Returns the rows, a window in which ``lead`` gives the next document (after the last comes the first),
    and the name of the column that marks the copies, which the caller drops at last.  Null ids come
    first; rows of one id follow a digest of their text.
    """
    part, digest, guest = fresh(docs, "part"), fresh(docs, "digest"), fresh(docs, "guest")
    ranges = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    name = column(id_col)
    cuts = docs.agg(F.percentile_approx(name, [i / ranges for i in range(1, ranges)] or [0.5], 10 * ranges)).first()[0] or []
    keyed = docs.withColumn(digest, F.xxhash64(column(text_col))).withColumn(
        part, F.coalesce(F.size(F.filter(F.lit(sorted(set(cuts))), lambda c: c <= name)), F.lit(0)) if cuts else F.lit(0))
    heads = sorted(keyed.groupBy(part).agg(F.min(F.struct(name.isNotNull().alias("a"), name.alias("b"), column(digest).alias("c"))).alias("first")).collect())
    before = [(heads[i - 1][0], *h["first"][1:]) for i, h in enumerate(heads)]
    kind = docs.schema[id_col].dataType.simpleString()
    firsts = docs.sparkSession.createDataFrame(before, f"guest_part int, first_id {kind}, first_digest long")  # one row for each range
    joined = keyed.join(F.broadcast(firsts), name.eqNullSafe(F.col("first_id")) & (column(digest) == F.col("first_digest")), "left")
    places = F.array_compact(F.array(F.struct(column(part).alias("p"), F.lit(False).alias("g")),
                                     F.when(F.col("guest_part").isNotNull(), F.struct(F.col("guest_part").alias("p"), F.lit(True).alias("g")))))
    rows = joined.select(*map(column, [*docs.columns, digest]), F.explode(places).alias(guest))
    rows = rows.withColumn(part, column(guest)["p"]).withColumn(guest, column(guest)["g"])
    return rows, Window.partitionBy(part).orderBy(guest, id_col, digest), guest
