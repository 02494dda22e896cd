"""Ranked search for words: the documents that match a text best, by an index divided by document length."""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator
from itertools import islice

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillstar.llm.tables import column, stored

#: ASCII letters and digits, and all characters beyond ASCII, in lower-cased UTF-8.
TERM = re.compile(rb"[0-9a-z\x80-\xff]+")
#: Items searched for in one pass over the index, each with its terms; they go to every task.
ITEMS = 2000
#: Bytes of a text whose terms are held at a time, and postings that a task indexes at a time.
PART_BYTES, POSTINGS = 1 << 20, 1 << 21


def text_terms(text: str | None) -> Iterator[list[bytes]]:
    """The terms of a text, some at a time."""
    raw = (text or "").encode().lower()
    at = 0
    while at < len(raw):
        rest = TERM.match(raw, at + PART_BYTES)
        end = rest.end() if rest else at + PART_BYTES
        yield TERM.findall(raw, at, end)
        at = end


def index_documents(docs: DataFrame, terms: list[bytes], id_col: str, text_col: str) -> DataFrame:
    """``id_col``, ``length`` (all terms of the text, repeats included), and how often (``tf``) it has each of ``terms`` (``term``, a position)."""
    kind = docs.schema[id_col].dataType.simpleString()
    shared = docs.sparkSession.sparkContext.broadcast({t: i for i, t in enumerate(terms)})

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = shared.value
        for batch in batches:
            for at in range(0, len(batch), 1000):
                part = batch.slice(at, 1000)
                lengths, cuts, places, times = [], [0], [], []
                for text in part.column(1):
                    found: Counter[bytes] = Counter()
                    length = 0
                    for some in text_terms(text.as_py()):
                        length += len(some)
                        found.update(t for t in some if t in known)
                    places += [known[t] for t in found]
                    times += found.values()
                    lengths.append(length)
                    cuts.append(len(places))
                lists = lambda x: pa.ListArray.from_arrays(pa.array(cuts, pa.int32()), pa.array(x, pa.int32()))
                yield pa.record_batch([part.column(0), pa.array(lengths, pa.int64()), lists(places), lists(times)], names=[id_col, "length", "term", "tf"])

    return docs.select(column(id_col), column(text_col)).mapInArrow(run, f"`{id_col}` {kind}, length long, term array<int>, tf array<int>")


class StratifiedIndex:
    """Postings of some documents, grouped by the documents' length normaliser m.

    A document's score for an item is the sum, over the item's terms, of the term's weight times its impact
    (10^9 tf) div (1000 tf + 8 m).  Within a stratum of equal m the impact depends on tf alone, so it is
    computed once for each tf.  The greatest impact of each term in each stratum bounds what a document there can reach:
    an item visits strata by falling bound, and stops when its k-th best score is above the next one.
    """

    def __init__(self, m: np.ndarray, order: np.ndarray, term: np.ndarray, doc: np.ndarray, tf: np.ndarray, terms: int):
        """``m`` and ``order`` (what decides between equal scores) of each document; then the postings."""
        self.order = order
        self.levels, stratum = np.unique(m, return_inverse=True)
        stratum = stratum[doc]
        by = np.lexsort((tf, stratum, term))
        self.doc, tf, cell = doc[by], tf[by].astype(np.int64), term[by].astype(np.int64) * len(self.levels) + stratum[by]
        first = np.ones(len(cell), bool)
        first[1:] = (cell[1:] != cell[:-1]) | (tf[1:] != tf[:-1])
        once = np.flatnonzero(first)
        impact = (1_000_000_000 * tf[once]) // (1000 * tf[once] + 8 * self.levels[cell[once] % len(self.levels)])
        self.impact = np.repeat(impact, np.diff(np.append(once, len(cell))))
        self.start = np.searchsorted(cell, np.arange(terms * len(self.levels) + 1))
        last = self.start[1:] - 1  # of each cell: its greatest tf, so its greatest impact
        self.bound = np.where(np.diff(self.start) > 0, self.impact[last] if len(cell) else 0, 0).reshape(terms, len(self.levels))

    def best(self, terms: np.ndarray, weights: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Documents and scores of the ``k`` best with a score above 0, best first."""
        bounds = weights @ self.bound[terms]
        visits = np.argsort(-bounds, kind="stable")
        docs, scores = np.zeros(0, np.int64), np.zeros(0, np.int64)
        at, step = 0, 1
        while at < len(visits) and bounds[visits[at]] > 0 and (len(scores) < k or bounds[visits[at]] >= scores[-1]):
            cells = (terms[:, None] * len(self.levels) + visits[at:at + step]).ravel()
            begin, size = self.start[cells], self.start[cells + 1] - self.start[cells]
            each = np.repeat(begin - (np.cumsum(size) - size), size) + np.arange(size.sum())
            found, which = np.unique(self.doc[each], return_inverse=True)
            sums = np.zeros(len(found), np.int64)
            np.add.at(sums, which, np.repeat(np.repeat(weights, len(cells) // len(terms)), size) * self.impact[each])
            docs, scores = np.concatenate([docs, found[sums > 0]]), np.concatenate([scores, sums[sums > 0]])
            top = np.lexsort((self.order[docs], -scores))[:k]
            docs, scores = docs[top], scores[top]
            at, step = at + step, 2 * step
        return docs, scores


def _search(index: DataFrame, items: list[tuple], terms: int, weights: np.ndarray, documents: int, total: int, k: int, id_col: str) -> DataFrame:
    """The ``k`` best documents of each block of the index for each of ``items`` (a number and its terms' positions)."""
    kind = index.schema[id_col].dataType.simpleString()
    shared = index.sparkSession.sparkContext.broadcast((items, weights))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        items, weights = shared.value

        def block(held: list[pa.RecordBatch]) -> pa.RecordBatch:
            table = pa.Table.from_batches(held).combine_chunks()
            ids, length, term, tf = (table.column(i).chunk(0) if table.column(i).num_chunks else table.column(i).combine_chunks() for i in range(4))
            m = 10 + (90 * length.to_numpy() * documents) // total
            order = pc.rank(ids, sort_keys="ascending", null_placement="at_start", tiebreaker="dense").to_numpy().astype(np.int64)
            doc = np.repeat(np.arange(len(ids)), pc.list_value_length(term).to_numpy())
            strata = StratifiedIndex(m, order, term.flatten().to_numpy(), doc, tf.flatten().to_numpy(), len(weights))
            found = [(n, *strata.best(asked, weights[asked], k)) for n, asked in items]
            docs = np.concatenate([d for _, d, _ in found] or [np.zeros(0, np.int64)]).astype(np.int64)
            return pa.record_batch([pa.array(np.repeat([n for n, *_ in found], [len(d) for _, d, _ in found]), pa.int64()), ids.take(pa.array(docs)),
                                    pa.array(np.concatenate([s for *_, s in found] or [np.zeros(0)]), pa.int64())], names=["item", id_col, "score"])

        held, size = [], 0
        for batch in batches:
            if len(batch):
                held.append(batch)
                size += len(batch) + len(batch.column(2).flatten())
            if size > POSTINGS:
                yield block(held)
                held, size = [], 0
        if held:
            yield block(held)

    return index.where("size(term) > 0").select(column(id_col), "length", "term", "tf").mapInArrow(run, f"item long, `{id_col}` {kind}, score long")


def best_documents(docs: DataFrame, items: DataFrame, k: int = 10, id_col: str = "doc_id", text_col: str = "text", item_col: str = "item_id",
                   item_text_col: str = "text") -> DataFrame:
    """The ``k`` documents that match the text of each item best: ``item_col``, ``rank`` (from 1), ``id_col`` and ``score``.

    Terms are runs of ASCII letters and digits and of characters beyond ASCII, A-Z lower-cased.  With N documents that have terms,
    L terms in all and n in a document, that document's normaliser m is 10 + (90 n N) div L; a term in df documents weighs
    floor(1000 ln((2N + 2) / (2 df + 1))); :class:`StratifiedIndex` says how they make a score.  Documents without a score above 0 are left out, equal
    scores rank by id (null first).  Rows of ``items`` that share an id are one item with the terms of all; null and empty
    texts have no terms.  Repeated documents each count and rank.

    Items are searched for in blocks of ``ITEMS``, all at once in each part of the index, so documents are read once for each
    block, and only each part's ``k`` best are shuffled.
    """
    spark = docs.sparkSession
    rows = stored(items.groupBy(column(item_col).alias("item")).agg(F.collect_set(column(item_text_col)).alias("texts")).withColumn("number", F.monotonically_increasing_id()), "items")
    texts, out = rows.select("number", "texts").toLocalIterator(), None
    while some := [(r["number"], {t for text in r["texts"] for part in text_terms(text) for t in part}) for r in islice(texts, ITEMS)]:
        terms = sorted(set().union(*(t for _, t in some)))
        place = {t: i for i, t in enumerate(terms)}
        asked = [(n, np.array(sorted(place[t] for t in ts), np.int64)) for n, ts in some if ts]
        index = stored(index_documents(docs, terms, id_col, text_col), "document-index")
        documents, total = index.where("length > 0").agg(F.count("*"), F.coalesce(F.sum("length"), F.lit(0))).first()
        weights = np.zeros(len(terms), np.int64)
        for r in index.select(F.explode("term").alias("term")).groupBy("term").count().collect():  # one row for each term of the items
            weights[r["term"]] = math.floor(1000 * math.log((2 * documents + 2) / (2 * r["count"] + 1)))
        found = _search(index, asked, len(terms), weights, documents, max(total, 1), k, id_col)
        out = found if out is None else out.unionByName(found)
    if out is None:
        out = spark.createDataFrame([], f"item long, `{id_col}` {docs.schema[id_col].dataType.simpleString()}, score long")
    place = F.row_number().over(Window.partitionBy("item").orderBy(F.desc("score"), column(id_col)))
    ranked = out.withColumn("rank", place).where(F.col("rank") <= k).withColumnRenamed("item", "number")
    return ranked.join(rows.select("number", F.col("item").alias("asked")), "number").select(F.col("asked").alias(item_col), "rank", column(id_col), "score")
