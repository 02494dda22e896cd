"""Log-probabilities of texts by a log-bilinear model of word classes, trained with noise-contrastive estimation."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillstar.llm.tables import column, fresh, stored
from tillstar.llm.text import TO_LOWER, RollingHash, slices, word_spans

#: Words fall into classes by their last bytes; class 0 is the end of a text.
CLASSES, ENDING = 512, 2
#: The end's number among word digests.
END = 0
#: Digests and counts of at most so many frequent words are sent to every task; the others are joined.
FREQUENT_WORDS = 1 << 20


def _tokens(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Digest and class of every token, the class before it, and each text's first token; an end closes each text."""
    data = TO_LOWER[data]
    starts, ends, words = word_spans(data, offsets)
    rolling = RollingHash(data)
    digest = rolling.spans(starts, ends).view(np.int64)
    kind = (rolling.spans(np.maximum(starts, ends - ENDING), ends) % np.uint64(CLASSES - 1)).astype(np.int64) + 1
    digest, kind = np.insert(digest, words[1:], END), np.insert(kind, words[1:], 0)
    return digest, kind, np.concatenate([[0], kind[:-1]]), words[:-1] + np.arange(len(words) - 1)


def corpus_counts(texts: DataFrame, text_col: str = "text") -> DataFrame:
    """How often each word (``class`` 0 or more, ``key`` its digest) and each pair of adjacent classes (``class`` -1) occurs."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pairs = np.zeros(CLASSES * CLASSES, np.int64)

        def rows(key, kind, n) -> pa.RecordBatch:
            return pa.record_batch([pa.array(key, pa.int64()), pa.array(kind, pa.int32()), pa.array(n, pa.int64())], names=["key", "class", "n"])

        for batch in batches:
            found = []
            for _, data, offsets in slices(batch.column(0)):
                digest, kind, before, _ = _tokens(data, offsets)
                pairs += np.bincount(before * CLASSES + kind, minlength=len(pairs))
                key, first, n = np.unique(digest, return_index=True, return_counts=True)
                found.append((key, kind[first], n))
            if found:
                keys, kinds, n = map(np.concatenate, zip(*found))
                key, first, which = np.unique(keys, return_index=True, return_inverse=True)
                yield rows(key, kinds[first], np.bincount(which, n).astype(np.int64))
        seen = np.flatnonzero(pairs)
        yield rows(seen, np.full(len(seen), -1), pairs[seen])

    return texts.select(column(text_col)).mapInArrow(run, "key long, class int, n long").groupBy("key", "class").agg(F.sum("n").alias("n"))


def train_bilinear(pairs: np.ndarray, size: int = 32, noise: float = 8.0, steps: int = 400, rate: float = 0.05) -> np.ndarray:
    """Log-probabilities (natural) of each class after each other class, from counts of all adjacent pairs.

    A pair's score is the product of two vectors plus the second class's bias.  Noise-contrastive
    estimation tells observed pairs from ``noise`` times as many with the second class drawn by its
    frequency; as the counts are known, its expectation over the whole corpus is followed, by Adam steps.
    """
    n = len(pairs)
    total = max(pairs.sum(), 1)
    first, second = pairs.sum(1) / total, (pairs.sum(0) + 0.5) / (total + 0.5 * n)
    data, false = pairs / total, noise * first[:, None] * second
    scale = 1 / np.sqrt(np.maximum(first, 1 / total))[:, None]
    rng = np.random.default_rng(0)
    weights = [rng.normal(0, 0.1, (n, size)), rng.normal(0, 0.1, (n, size)), np.log(second)]
    mean, square = [np.zeros_like(w) for w in weights], [np.zeros_like(w) for w in weights]
    for step in range(1, steps + 1):
        before, after, bias = weights
        true = 1 / (1 + np.exp(np.clip(np.log(noise * second) - (before @ after.T + bias), -30, 30)))
        slope = (data * (1 - true) - false * true) * scale  # frequent contexts would drown the others
        for i, g in enumerate((slope @ after, slope.T @ before, slope.sum(0))):
            mean[i] = 0.9 * mean[i] + 0.1 * g
            square[i] = 0.99 * square[i] + 0.01 * g * g
            pace = rate * (1 - step / (steps + 1))
            weights[i] = weights[i] + pace * (mean[i] / (1 - 0.9 ** step)) / (np.sqrt(square[i] / (1 - 0.99 ** step)) + 1e-9)
    before, after, bias = weights
    scores = before @ after.T + bias
    top = scores.max(1, keepdims=True)
    return scores - top - np.log(np.exp(scores - top).sum(1, keepdims=True))


@dataclass(frozen=True)
class Scorer:
    """What scoring a token needs besides the word's count."""

    total: int  # training tokens
    distinct: int  # of them
    after: np.ndarray  # log10 of each class's probability after each class
    within: np.ndarray  # log10 of each class's smoothed token count

    @property
    def rare(self) -> float:
        """log10 of the smoothed count's share that all words never seen have."""
        return float(np.log10(0.5 / (self.total + 0.5 * (self.distinct + 1))))


def score_texts(docs: DataFrame, train: str, id_col: str = "doc_id", text_col: str = "text", frequent_words: int = FREQUENT_WORDS) -> DataFrame:
    """log10 probability of every text by a model learnt from the rows where the SQL condition ``train`` holds.

    Tokens are words (A-Z lower-cased, split at ASCII white space), then one end.  A known word's probability
    is its class's after the previous class, by the log-bilinear model, times the word's smoothed share of
    its class; all unknown words share one small probability, so the model is normalised.  Returns
    ``id_col``, ``trained`` (boolean), ``n_tokens``, ``n_known``, ``train_tokens``, ``base_score`` (by
    smoothed word frequencies alone) and ``score``.  A null text counts as an empty one.
    """
    spark = docs.sparkSession
    trained = F.coalesce(F.expr(train), F.lit(False))
    counts = stored(corpus_counts(docs.where(trained), text_col), "corpus-counts")
    words = counts.where("class >= 0")
    pairs, classes = np.zeros((CLASSES, CLASSES)), np.zeros(CLASSES)
    for r in counts.where("class = -1").collect():
        pairs[divmod(r["key"], CLASSES)] = r["n"]
    by_class = words.groupBy("class").agg(F.sum("n").alias("n"), F.count("*").alias("words")).collect()
    for r in by_class:
        classes[r["class"]] = r["n"] + 0.5 * r["words"]
    scorer = Scorer(sum(r["n"] for r in by_class), sum(r["words"] for r in by_class), train_bilinear(pairs) / np.log(10),
                    np.log10(np.maximum(classes, 0.5)))
    least, room = 1, frequent_words  # the smallest count of a frequent word
    for r in words.groupBy("n").count().orderBy(F.desc("n")).collect():
        room -= r["count"]
        if room < 0:
            least = r["n"] + 1
            break
    table = words.where(F.col("n") >= least).select("key", "n").toArrow()
    keys, times = table.column(0).to_numpy(), table.column(1).to_numpy()
    order = np.argsort(keys)
    shared = spark.sparkContext.broadcast((scorer, keys[order], times[order]))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scorer, keys, times = shared.value
        base = np.log10(scorer.total + 0.5 * (scorer.distinct + 1))
        seen = np.log10(-np.expm1(scorer.rare * np.log(10)))  # the share left to known words
        for batch in batches:
            for row, data, offsets in slices(batch.column(2)):
                digest, kind, before, firsts = _tokens(data, offsets)
                at = np.minimum(np.searchsorted(keys, digest), max(len(keys) - 1, 0))
                known = keys[at] == digest if len(keys) else np.zeros(len(digest), bool)
                count = np.log10(np.where(known, times[at] if len(keys) else 0, 0) + 0.5)
                model = seen + scorer.after[before, kind] - scorer.within[kind]
                add = lambda x: np.add.reduceat(x, firsts)
                other = np.flatnonzero(~known)
                cuts = np.searchsorted(other, np.append(firsts, len(digest)))
                lists = lambda x: pa.ListArray.from_arrays(pa.array(cuts, pa.int32()), pa.array(x))
                n = len(firsts)
                yield pa.record_batch([batch.column(0).slice(row, n), batch.column(1).slice(row, n),
                                       pa.array(np.diff(np.append(firsts, len(digest)))), pa.array(add(known.astype(np.int64))),
                                       pa.array(add(np.where(known, count - base, 0.0))), pa.array(add(np.where(known, count + model, 0.0))),
                                       lists(digest[other]), lists(model[other])], names=names)

    names = [id_col, *(n for n in ("trained", "n_tokens", "n_known", "base_score", "score", "rare", "parts"))]
    kind = docs.schema[id_col].dataType.simpleString()
    measured = docs.select(column(id_col), trained.alias("trained"), column(text_col)).mapInArrow(
        run, f"`{id_col}` {kind}, trained boolean, n_tokens long, n_known long, base_score double, score double, rare array<long>, parts array<double>")
    row = fresh(measured, "row")
    partial = stored(measured.withColumn(row, F.monotonically_increasing_id()), "partial-scores")
    tokens = partial.select(row, F.explode(F.arrays_zip("rare", "parts")).alias("t")).select(row, F.col("t.rare").alias("key"), F.col("t.parts").alias("part"))
    found = tokens.join(words.where(F.col("n") < least).select("key", "n"), "key", "left")
    count, base = F.log10(F.coalesce("n", F.lit(0)) + 0.5), float(np.log10(scorer.total + 0.5 * (scorer.distinct + 1)))
    rest = found.groupBy(row).agg(F.count("n").alias("more_known"), F.sum(count - base).alias("more_base"),
                                  F.sum(F.when(F.col("n").isNull(), scorer.rare).otherwise(count + F.col("part"))).alias("more_score"))
    plus = lambda a, b: (F.col(a) + F.coalesce(b, F.lit(0))).alias(a)
    return partial.join(rest, row, "left").select(
        column(id_col), "trained", "n_tokens", plus("n_known", "more_known"), F.lit(scorer.total).cast("long").alias("train_tokens"),
        plus("base_score", "more_base"), plus("score", "more_score"))
