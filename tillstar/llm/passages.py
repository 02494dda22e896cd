"""Removing text that repeats across documents, by hashing its lines and sentences."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillstar.llm.tables import column, fresh, numbered, stored
from tillstar.llm.text import TO_LOWER, IS_SPACE, RollingHash, slices, word_spans
from tillstar.session import maybe_broadcast

#: Bytes that count when units are compared: letters and digits, and every byte beyond ASCII.
COUNTS = np.zeros(256, bool)
COUNTS[[*range(48, 58), *range(65, 91), *range(97, 123), *range(128, 256)]] = True

#: A unit ends after a line break, or after one of these marks before white space.
MARKS = np.isin(np.arange(256), [ord(c) for c in ".!?"])

#: A unit also ends after a word whose hash is the smallest among this many words on either side, sentence ends counting as smallest.
REACH = 4

UNIT = pa.schema([("number", pa.int32()), ("digest", pa.int64()), ("start", pa.int32()), ("end", pa.int32()),
                  ("words", pa.int32()), ("again", pa.bool_())])


def _chosen(digests: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Which words end a unit by their own hash: equal runs of words have the same ones, but for ``REACH`` words at each end."""
    rank = np.where(ends, np.uint64(0), digests | np.uint64(1))
    padded = np.concatenate([np.zeros(REACH, np.uint64), rank, np.full(REACH, 2 ** 64 - 1, np.uint64)])
    least = ~ends
    for i in range(REACH):
        least &= (rank < padded[i:i + len(rank)]) & (rank <= padded[REACH + 1 + i:REACH + 1 + i + len(rank)])
    return least


def _units(data: np.ndarray, offsets: np.ndarray, min_words: int) -> tuple[np.ndarray, list[np.ndarray]]:
    """The text of each unit of at least ``min_words`` words, and the columns of ``UNIT``."""
    follows = np.append(IS_SPACE[data[1:]], True)
    stops = np.union1d(np.flatnonzero((data == 10) | (MARKS[data] & follows)) + 1, offsets[1:])
    counted = COUNTS[data]
    before = np.concatenate([[0], np.cumsum(counted)])
    hashes = RollingHash(TO_LOWER[data[counted]])
    firsts, lasts, _ = word_spans(data, offsets)
    ends = np.diff(np.searchsorted(stops, np.append(firsts, len(data)), "right")) > 0
    left, right = before[firsts], before[lasts]
    own = np.where(left < right, hashes.spans(left, right), np.uint64(2 ** 64 - 1))  # a word of mere punctuation ends nothing
    stops = np.union1d(stops, lasts[_chosen(own, ends)])
    stops = stops[stops > 0]
    words = np.diff(np.searchsorted(firsts, np.concatenate([[0], stops])))
    stops = stops[(words >= min_words) | np.isin(stops, offsets)]  # a shorter unit joins the next
    starts = np.concatenate([[0], stops[:-1]])
    words = np.diff(np.searchsorted(firsts, np.append(starts, len(data))))
    keep = words >= min_words
    starts, stops, words = starts[keep], stops[keep], words[keep]
    text = np.searchsorted(offsets, starts, "right") - 1
    digest = hashes.spans(before[starts], before[stops]).view(np.int64)
    chars = np.concatenate([[0], np.cumsum((data & 0xC0) != 0x80)])
    seen = np.lexsort((starts, digest, text))
    again = np.zeros(len(text), bool)
    again[seen[1:]] = (digest[seen[1:]] == digest[seen[:-1]]) & (text[seen[1:]] == text[seen[:-1]])
    number = np.arange(len(text)) - np.searchsorted(text, text)
    origin = chars[offsets[text]]
    return text, [number, digest, chars[starts] - origin, chars[stops] - origin, words, again]


def text_units(docs: DataFrame, min_words: int = 3, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The lines and sentences of every text, long ones in parts: a digest of each, and where it stands.

    Parts end at words chosen by their hash, so a passage breaks alike whatever surrounds it.

    ``number`` counts a text's units, ``start`` and ``end`` are character offsets, and ``again`` says that the
    text has an earlier unit with this digest.  The digest ignores case, white space and punctuation.
    Units of fewer than ``min_words`` words belong to the next one; at a text's end they are left out, so a null or empty text has none.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, data, offsets in slices(batch.column(1)):
                if len(data):
                    text, columns = _units(data, offsets, min_words)
                    yield pa.record_batch([batch.column(0).take(pa.array(text + row)), *(pa.array(c, f.type) for c, f in zip(columns, UNIT))],
                                          names=[id_col, *UNIT.names])

    kind = docs.schema[id_col].dataType.simpleString()
    return docs.select(column(id_col), column(text_col)).mapInArrow(
        run, f"`{id_col}` {kind}, number int, digest long, start int, end int, words int, again boolean")


def repeated_passages(docs: DataFrame, min_words: int = 20, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Passages that stand in an earlier document too, or earlier in the same one.

    Documents rank by id.  Of the units with one digest the earliest document keeps its first; the others
    are repeats.  A run of adjacent repeats with ``min_words`` words or more is a passage: ``id_col``,
    ``start`` and ``end`` (character offsets in the original text), ``words``, and ``first_id``, the smallest
    id that keeps one of its units.  Shorter runs are common phrases and stay.  Rows that share an id rank alike and
    keep what they share; null ids rank nowhere and are left out.
    """
    name = column(id_col)
    units = stored(text_units(docs.where(name.isNotNull()), id_col=id_col, text_col=text_col), "text-units")
    shared = (units.groupBy("digest").agg(F.min(name).alias("first_id"), F.max(name).alias("last_id"), F.max("again").alias("twice"))
              .where("twice or first_id < last_id").select("digest", "first_id"))
    repeats = units.join(shared, "digest").where(F.col("again") | (name > F.col("first_id")))
    place = Window.partitionBy(name).orderBy("start", "end")
    runs = repeats.withColumn("run", F.col("number") - F.row_number().over(place))
    return (runs.groupBy(name, "run").agg(F.min("start").alias("start"), F.max("end").alias("end"), F.sum("words").alias("words"),
                                          F.min("first_id").alias("first_id"))
            .where(F.col("words") >= min_words).drop("run"))


def remove_repeated_passages(docs: DataFrame, min_words: int = 20, text_col: str = "text") -> DataFrame:
    """``docs`` without the passages that an earlier row has; every row stays, if need be with an empty text."""
    rows, row = numbered(docs, "numbered-documents")
    spans = fresh(rows, "spans")
    found = repeated_passages(rows, min_words, id_col=row, text_col=text_col)
    cuts = stored(found.groupBy(row).agg(F.array_sort(F.collect_list(F.struct("start", "end"))).alias(spans)), "repeated-passages")
    joined = rows.join(maybe_broadcast(cuts), row, "left")
    text, cut = column(text_col), column(spans)
    between = F.transform(F.sequence(F.lit(0), F.size(cut)), lambda i: F.substring(
        text, F.when(i == 0, 0).otherwise(F.get(cut, i - 1)["end"]) + 1,
        F.when(i == F.size(cut), F.length(text)).otherwise(F.get(cut, i)["start"]) - F.when(i == 0, 0).otherwise(F.get(cut, i - 1)["end"])))
    return joined.withColumn(text_col, F.when(cut.isNull(), text).otherwise(F.array_join(between, ""))).select(*map(column, docs.columns))
