"""Near-duplicate documents by SimHash fingerprints, searched by chains of segments (pigeonring filtering)."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillstar.llm.tables import column, numbered, stored
from tillstar.llm.text import IS_SPACE, TO_LOWER, ragged, slices, word_spans
from tillstar.operators.graph import connected_components
from tillstar.session import maybe_broadcast

#: Buckets with more fingerprints than this are split by further bits.
MAX_BUCKET = 2048
#: Parts that the bits outside a hot bucket's key are split into, beside one for each bit that may differ.
SPARE_PARTS = 5


def _fingerprints(data: np.ndarray, offsets: np.ndarray, shingle: int) -> np.ndarray:
    space = IS_SPACE[data]
    keep = ~space
    keep[1:] |= ~space[:-1]  # of each run of white space, the first byte
    before = np.concatenate([[0], np.cumsum(keep)])[offsets]
    data = np.where(space, np.uint8(32), TO_LOWER[data])[keep]
    starts, ends, words = word_spans(data, before)
    counts = np.diff(words)
    shingles = np.where(counts > shingle, counts - shingle + 1, np.minimum(counts, 1))
    first = ragged(words[:-1], shingles)
    last = np.minimum(first + shingle, np.repeat(words[1:], shingles)) - 1
    raw, digest = data.tobytes(), xxhash.xxh64_intdigest
    hashes = np.fromiter((digest(raw[s:e], 42) for s, e in zip(starts[first].tolist(), ends[last].tolist())), np.uint64, len(first))
    out = np.zeros(len(counts), np.int64)
    if len(hashes):
        some = shingles > 0
        bits = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        begins = (np.cumsum(shingles) - shingles)[some]
        ones = np.add.reduceat(bits, begins, axis=0, dtype=np.int32)
        out[some] = np.packbits(2 * ones > shingles[some][:, None], axis=1, bitorder="little").view(np.int64).ravel()
    return out


def simhash_fingerprints(docs: DataFrame, shingle: int = 3, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id_col`` and the 64-bit SimHash ``fingerprint`` (a long) of every text's word shingles.

    A-Z are lower-cased; words are separated by ASCII white space.  A bit is set when over half of the
    shingles' XXH64 hashes (seed 42), repeats included, have it set.  A text with fewer words than a
    shingle is one shingle; a null text or one without words has fingerprint zero.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [_fingerprints(data, offsets, shingle) for _, data, offsets in slices(batch.column(1))]
            yield pa.record_batch([batch.column(0), pa.array(np.concatenate(found) if found else [], pa.int64())],
                                  names=[id_col, "fingerprint"])

    kind = docs.schema[id_col].dataType.simpleString()
    return docs.select(column(id_col), column(text_col)).mapInArrow(run, f"`{id_col}` {kind}, fingerprint long")


def _signed(mask: int) -> int:
    return mask - (1 << 64) if mask >> 63 else mask


def chain_masks(max_bits: int, segments: int) -> list[int]:
    """Bit masks of which two fingerprints within ``max_bits`` agree on at least one.

    Lay the segments in a ring.  If the fingerprints differ in at most ``max_bits`` bits, then from some
    segment on every chain of l segments differs in at most ``l * max_bits / segments`` bits.  So the
    chain's beginning agrees wholly, as long as that budget is under one bit, and while it is under two,
    all but one of the following segments agree.
    """
    width = 64 // segments
    equal = max(n for n in range(segments + 1) if n * max_bits < segments)
    single = max(n for n in range(segments + 1) if n * max_bits < 2 * segments)
    out = []
    for start in range(segments):
        chain = [(start + i) % segments for i in range(single)]
        for odd in chain[equal:] or [None]:
            out.append(sum(((1 << width) - 1) << (s * width) for s in chain if s != odd))
    return list(dict.fromkeys(out))


def finer_masks(mask: int, max_bits: int) -> list[int]:
    """Supersets of ``mask``; two fingerprints that agree on it and are within ``max_bits`` agree on one of them."""
    free = [b for b in range(64) if not mask >> b & 1]
    count = min(len(free), max_bits + SPARE_PARTS)
    parts = [sum(1 << b for b in free[i::count]) for i in range(count)]
    full = (1 << 64) - 1
    return [full & ~sum(odd) for odd in combinations(parts, min(max_bits, count))]


def _forest(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Links with the same connected groups as a-b: each member to the smallest of its group."""
    nodes, ends = np.unique(np.concatenate([a, b]), return_inverse=True)
    x, y = ends[:len(a)], ends[len(a):]
    label = np.arange(len(nodes))
    while True:
        low = np.minimum(label[x], label[y])
        then = label.copy()
        for side in (x, y, label[x], label[y]):
            np.minimum.at(then, side, low)
        then = then[then]
        if (then == label).all():
            return nodes, nodes[label]
        label = then


def _near_in_runs(keys: np.ndarray, prints: np.ndarray, max_bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Spanning links between fingerprints of the same key within ``max_bits``; rows are sorted by key."""
    at, lag, left, right = np.arange(len(keys)), 1, [], []
    while True:
        at = at[at + lag < len(keys)]
        at = at[keys[at] == keys[at + lag]]
        if not len(at):
            break
        near = at[np.bitwise_count(prints[at] ^ prints[at + lag]) <= max_bits]
        left.append(prints[near])
        right.append(prints[near + lag])
        if sum(map(len, left)) > 1 << 20:
            a, b = _forest(np.concatenate(left), np.concatenate(right))
            left, right = [a], [b]
        lag += 1
    return _forest(np.concatenate(left), np.concatenate(right)) if left else (prints[:0], prints[:0])


def linked_fingerprints(prints: DataFrame, max_bits: int = 3, segments: int = 8) -> DataFrame:
    """Links ``a``-``b`` that connect all distinct values of ``prints.fingerprint`` within ``max_bits`` bits.

    Fingerprints meet in a bucket for each chain mask they agree on.  A bucket of more than ``MAX_BUCKET``
    is split by ``finer_masks``, which keeps every near pair together and bounds what one comparison
    holds.  A bucket gives a spanning forest of its links, never all pairs.
    """
    masks = chain_masks(max_bits, segments)

    def key(tag, mask: int):
        return F.xxhash64(tag, F.col("fingerprint").bitwiseAND(F.lit(_signed(mask))))

    keyed = prints.select("fingerprint", F.posexplode(F.array(*(key(F.lit(i), m) for i, m in enumerate(masks)))).alias("table", "key"))
    crowded = keyed.groupBy("key").count().where(F.col("count") > MAX_BUCKET).select("key", F.lit(True).alias("crowded"))
    finer = None
    for i, m in enumerate(masks):
        keys = F.array(*(key(F.struct("key", F.lit(j)), f) for j, f in enumerate(finer_masks(m, max_bits))))
        finer = F.when(F.col("table") == i, keys) if finer is None else finer.when(F.col("table") == i, keys)
    crowded = stored(crowded, "crowded-buckets")
    if crowded.isEmpty():
        buckets = keyed.select("key", "fingerprint")
    else:
        flagged = keyed.join(maybe_broadcast(crowded), "key", "left")
        buckets = flagged.where("crowded is null").select("key", "fingerprint").unionByName(
            flagged.where("crowded").select(F.explode(finer).alias("key"), "fingerprint"))

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys, prints = np.zeros(0, np.int64), np.zeros(0, np.int64)

        def links(n: int) -> pa.RecordBatch:
            a, b = _near_in_runs(keys[:n], prints[:n], max_bits)
            return pa.record_batch([pa.array(a), pa.array(b)], names=["a", "b"])

        held, size = [], 0
        for batch in batches:
            held.append(batch)
            size += len(batch)
            if size >= 1 << 19:
                keys = np.concatenate([keys, *(b.column(0).to_numpy() for b in held)])
                prints = np.concatenate([prints, *(b.column(1).to_numpy() for b in held)])
                held, size = [], 0
                whole = int(np.searchsorted(keys, keys[-1]))  # the last bucket may go on
                yield links(whole)
                keys, prints = keys[whole:], prints[whole:]
        keys = np.concatenate([keys, *(b.column(0).to_numpy() for b in held)])
        prints = np.concatenate([prints, *(b.column(1).to_numpy() for b in held)])
        yield links(len(keys))

    return buckets.repartition("key").sortWithinPartitions("key").mapInArrow(compare, "a long, b long")


def near_duplicate_groups(docs: DataFrame, shingle: int = 3, max_bits: int = 3, segments: int = 8,
                          id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id_col``, ``fingerprint`` (a long) and ``component_id`` of every row of ``docs``.

    Documents are linked when their fingerprints differ in at most ``max_bits`` bits; ``component_id`` is
    the smallest id that links lead to, the document's own included.  Copies share a fingerprint and meet
    as one, so their number adds no links.  Null ids take no part in the minimum.
    """
    prints = stored(simhash_fingerprints(docs, shingle, id_col, text_col), "fingerprints")
    distinct = prints.groupBy("fingerprint").agg(F.min(column(id_col)).alias("first"))
    links = stored(linked_fingerprints(distinct.select("fingerprint"), max_bits, segments), "near-fingerprints")
    groups = connected_components(links, "a", "b").select(F.col("a").alias("fingerprint"), "group_id")
    named = distinct.join(groups, "fingerprint", "left").withColumn("group_id", F.coalesce("group_id", "fingerprint"))
    smallest = named.groupBy("group_id").agg(F.min("first").alias("component_id"))
    names = stored(named.join(smallest, "group_id").select("fingerprint", "component_id"), "components")
    return prints.join(names, "fingerprint").select(column(id_col), "fingerprint", "component_id")


def drop_near_duplicates(docs: DataFrame, shingle: int = 3, max_bits: int = 3, text_col: str = "text") -> DataFrame:
    """``docs`` with one row of each group of near duplicates: the one that is read first.

    Rows count one by one, whatever their ids: repeated rows are duplicates, and null ids do no harm.
    """
    rows, row = numbered(docs, "numbered-documents")
    groups = near_duplicate_groups(rows, shingle, max_bits, id_col=row, text_col=text_col)
    extra = stored(groups.where(column(row) != F.col("component_id")).select(column(row)), "near-duplicates")
    return rows.join(maybe_broadcast(extra), row, "left_anti").drop(row)
