"""The language of texts, by averaged embeddings of subwords and a linear softmax."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillstar.llm.tables import column, stored
from tillstar.llm.text import TO_LOWER, slices

#: Subwords have so many bytes, the white space or sign beside a word included; each is one of ``BUCKETS`` by its hash.
SIZES, BUCKETS = (2, 3, 4), 1 << 14
#: Language of texts without a letter.
UNKNOWN = "und"

#: Letters, lower-cased, and all bytes beyond ASCII stay; others read as a space.
FOLDED = np.where((np.arange(256) >= 128) | np.isin(TO_LOWER, np.arange(97, 123)), TO_LOWER, 32).astype(np.uint8)


def _subwords(data: np.ndarray, offsets: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each size, the buckets of all subwords, and how many come before each text (one more entry than texts)."""
    letters = FOLDED[data]
    letter = letters != 32
    code = np.full(len(letters), 0, np.uint32)
    inside = np.ones(len(letters), bool)
    for n in range(max(SIZES)):
        code = code[:len(letters) - n] * np.uint32(0x01000193) ^ letters[n:]
        if n + 1 in SIZES:
            ends = np.maximum(offsets[1:] - n, offsets[:-1])  # subwords begin before this place of their text
            own = np.zeros(len(code) + 1, np.int8)
            np.add.at(own, np.minimum(offsets[:-1], len(code)), 1)
            np.add.at(own, np.minimum(ends, len(code)), -1)
            whole = np.cumsum(own[:-1], dtype=np.int8) > 0
            whole &= inside[:len(code)] & (letter[:len(code)] | letter[n:])
            at = np.flatnonzero(whole)
            mixed = code[at] * np.uint32(0x9E3779B1)
            yield (mixed >> np.uint32(18)).astype(np.int64) % BUCKETS, np.searchsorted(at, offsets)
        if n:
            inside = inside[:len(letters) - n] & letter[n:]


@dataclass(frozen=True)
class LanguageModel:
    """What each bucket says for each language, and how sure a prediction has to be."""

    languages: tuple[str, ...]
    votes: np.ndarray  # bucket by language: its embedding times the softmax's weights
    bias: np.ndarray
    least: float  # predictions with a lower score are doubtful

    def probabilities(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Text by language; a text's embedding is the mean of its subwords'."""
        sums, times = np.zeros((len(offsets) - 1, len(self.languages))), np.zeros(len(offsets) - 1)
        for buckets, before in _subwords(data, offsets):
            times += np.diff(before)
            some = np.flatnonzero(np.diff(before))
            for i in range(len(self.languages) if len(some) else 0):
                sums[some, i] += np.add.reduceat(self.votes[buckets, i], before[some])
        return _softmax(sums / np.maximum(times, 1)[:, None] + self.bias)


def _softmax(x: np.ndarray) -> np.ndarray:
    x = np.exp(x - x.max(1, keepdims=True))
    return x / x.sum(1, keepdims=True)


def _shares(texts: DataFrame) -> DataFrame:
    """``language``, and the ``buckets`` of each text's subwords with the ``share`` that each has of them."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, data, offsets in slices(batch.column(1)):
                n, keys = len(offsets) - 1, []
                for buckets, before in _subwords(data, offsets):
                    keys.append(np.repeat(np.arange(n), np.diff(before)) * BUCKETS + buckets)
                keys, times = np.unique(np.concatenate(keys), return_counts=True)
                cuts = np.searchsorted(keys, np.arange(n + 1) * BUCKETS)
                total = np.add.reduceat(np.append(times, 0), cuts[:-1]) if n else times
                share = times / np.repeat(total, np.diff(cuts))
                lists = lambda x, t: pa.ListArray.from_arrays(pa.array(cuts, pa.int32()), pa.array(x, t))
                yield pa.record_batch([batch.column(0).slice(row, n), lists(keys % BUCKETS, pa.int32()), lists(share, pa.float32())], names=["language", "buckets", "share"])

    return texts.mapInArrow(run, "language string, buckets array<int>, share array<float>")


def _dense(rows: list[tuple[np.ndarray, np.ndarray]]) -> np.ndarray:
    out = np.zeros((len(rows), BUCKETS), np.float32)
    for one, (buckets, share) in zip(out, rows):
        one[buckets] = share
    return out


def learn_languages(docs: DataFrame, lang_col: str = "lang", text_col: str = "text", per_language: int = 1000, size: int = 16, passes: int = 12,
                    precision: float = 0.99) -> LanguageModel:
    """Learn from at most ``per_language`` texts of each language, chosen by hash; texts without a language teach nothing.

    Embeddings and softmax are trained by stochastic gradient descent on four fifths of the texts.  The others set the
    temperature, which makes scores honest, and the least score above which ``precision`` of the predictions are right.
    Without texts the model knows no language.
    """
    named = docs.select(column(lang_col).alias("language"), column(text_col).alias("text")).where(F.col("language").isNotNull() & F.col("text").rlike(r"\p{L}"))
    keys = named.select("language", F.xxhash64("text").alias("hash")).distinct()
    few = keys.withColumn("place", F.row_number().over(Window.partitionBy("language").orderBy("hash"))).where(F.col("place") <= per_language)
    chosen = named.withColumn("hash", F.xxhash64("text")).join(F.broadcast(few), ["language", "hash"]).dropDuplicates(["language", "hash"])
    table = stored(_shares(chosen.select("language", "text")), "subword-shares").orderBy(F.xxhash64("buckets", "share"), "language").toArrow()
    names = table.column(0).to_pylist()
    languages = tuple(sorted(set(names)))
    if not languages:
        return LanguageModel((), np.zeros((BUCKETS, 0), np.float32), np.zeros(0), 0.0)
    label = np.array([languages.index(n) for n in names])
    rows = [(b.values.to_numpy(), s.values.to_numpy()) for b, s in zip(table.column(1), table.column(2))]
    test = np.arange(len(rows)) % 5 == 4
    rng = np.random.default_rng(0)
    embeddings = rng.normal(0, 0.1, (BUCKETS, size)).astype(np.float32)
    weights, bias = rng.normal(0, 0.1, (size, len(languages))).astype(np.float32), np.zeros(len(languages), np.float32)
    steps, train = 0, np.flatnonzero(~test)
    for _ in range(passes):
        for some in np.array_split(rng.permutation(train), max(1, len(train) // 32)):
            x = _dense([rows[i] for i in some])
            mean = x @ embeddings
            slope = _softmax(mean @ weights + bias)
            slope[np.arange(len(some)), label[some]] -= 1
            slope *= 1 / len(some)
            rate = 50 * (1 - steps / (passes * max(1, len(train) // 32)))
            seen = np.flatnonzero(x.any(0))
            back = slope @ weights.T
            weights -= rate / 50 * (mean.T @ slope)
            bias -= rate / 50 * slope.sum(0)
            embeddings[seen] -= rate * (x[:, seen].T @ back)
            steps += 1
    votes = embeddings @ weights
    scores = np.concatenate([_dense([rows[i]]) @ votes for i in np.flatnonzero(test)] or [np.zeros((0, len(languages)))]) + bias
    truth = label[test]
    loss = lambda heat: -np.log(_softmax(scores / heat)[np.arange(len(truth)), truth] + 1e-12).sum()
    heat = min(np.geomspace(0.1, 10, 41), key=loss) if len(truth) else 1.0
    likely = _softmax(scores / heat)
    order = np.argsort(-likely.max(1, initial=0)) if len(truth) else np.zeros(0, int)
    right = np.cumsum(likely[order].argmax(1) == truth[order]) >= precision * np.arange(1, len(order) + 1)
    least = float(likely.max(1)[order[np.flatnonzero(right)[-1]]]) if right.any() else 0.0
    return LanguageModel(languages, (votes / heat).astype(np.float32), bias / heat, min(least, 0.99))


def detect_languages(docs: DataFrame, model: LanguageModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id_col``, the ``language`` of every text, its ``score`` from 0 to 1, and whether it is ``certain``.

    A null text, or one without a letter, has the language ``und`` with score 0, and so has every text if the model
    knows none.  A prediction is certain when its score reaches the model's calibrated least one.  Each row has a result.
    """
    kind = docs.schema[id_col].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = np.array([*model.languages, UNKNOWN], object)
        for batch in batches:
            for row, data, offsets in slices(batch.column(1)):
                n, lettered = len(offsets) - 1, batch.column(2).slice(row, len(offsets) - 1).to_numpy(zero_copy_only=False)
                likely = model.probabilities(data, offsets) if model.languages else np.zeros((n, 1))
                best = np.where(lettered & bool(model.languages), likely.argmax(1), len(names) - 1)
                score = np.where(best < len(names) - 1, likely.max(1), 0.0)
                yield pa.record_batch([batch.column(0).slice(row, n), pa.array(names[best], pa.string()), pa.array(score), pa.array((best < len(names) - 1) & (score >= model.least))],
                                      names=[id_col, "language", "score", "certain"])

    lettered = F.coalesce(column(text_col).rlike(r"\p{L}"), F.lit(False))
    return docs.select(column(id_col), column(text_col), lettered).mapInArrow(run, f"`{id_col}` {kind}, language string, score double, certain boolean")
