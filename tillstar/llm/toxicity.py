"""Toxicity of texts by a weighted lexicon, matched with Aho-Corasick after undoing disguises."""

from __future__ import annotations

import unicodedata
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillstar.llm.tables import column
from tillstar.llm.text import slices

#: Letters of other scripts that look like Latin ones, above the Latin letters they stand for.
LOOKALIKES = ("абвгеикмнопрстухѕіјԁԛԝαβεικνορτυχ", "a6brenkmhonpctyxsijdqwabeiknoptux")
#: Digits and signs written for letters.
SUBSTITUTES = ("0134578@$", "oieastbas")
#: Phrases in which a listed word is harmless.
EXCEPTIONS = ("trash can", "trash bin", "class clown", "clown fish", "stupid question")
#: Common insults, which enter the lexicon on less evidence than other words.
INSULTS = ("clown", "disgusting", "dumb", "filthy", "garbage", "idiot", "imbecile", "loser", "moron", "pathetic", "scum", "stupid", "trash", "vermin", "worthless")
#: How far the evidence for an entry has to exceed the logarithm of the number of texts.
EVIDENCE = 1.5
#: Weight of an insult that the labelled texts don't have.
UNSEEN = 3.0
#: Lengths of the word beginnings that can become lexicon entries.
LENGTHS = (4, 5, 6, 7)


@cache
def folding() -> np.ndarray:
    """The byte for each code point: a to z for what reads as that letter, else a space."""
    table = np.full(0x110000, 32, np.uint8)
    for code in [*range(0x3000), *range(0xFF00, 0xFFF0), *range(0x1D400, 0x1D800)]:
        letter = unicodedata.normalize("NFKD", chr(code))[:1].lower()
        if "a" <= letter <= "z":
            table[code] = ord(letter)
    for written, read in (LOOKALIKES, SUBSTITUTES):
        for w, r in zip(written, read):
            table[[ord(w), ord(w.upper())]] = ord(SUBSTITUTES[1][SUBSTITUTES[0].index(r)] if r in SUBSTITUTES[0] else r)
    return table


def fold(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The folded letters of texts, a space before each, and their offsets.  Accents on letters are dropped."""
    wide = np.frombuffer(data.tobytes().decode("utf-8", "replace").encode("utf-32-le"), np.uint32)
    at = np.concatenate([[0], np.cumsum((data & 0xC0) != 0x80)])[offsets]
    letters = folding()[wide]
    return np.insert(letters, at[:-1], 32), at + np.arange(len(at))


def _word_starts(letters: np.ndarray) -> np.ndarray:
    return np.flatnonzero((letters[:-1] == 32) & (letters[1:] != 32)) + 1


@dataclass(frozen=True)
class ToxicityModel:
    """Word beginnings with their weights, exception phrases, and the curve from a text's sums to its score."""

    weights: dict[str, float]
    exceptions: tuple[str, ...]
    curve: tuple[float, ...] = (0.0, 1.0, 0.0)

    def matcher(self) -> ahocorasick.Automaton:
        found = ahocorasick.Automaton()
        for word, weight in self.weights.items():
            found.add_word(f" {word}", (len(word) + 1, weight))
        for phrase in self.exceptions:
            found.add_word(f" {phrase}", (len(phrase) + 1, 0.0))
        found.make_automaton()
        return found


def _sums(matcher: ahocorasick.Automaton, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each text, the weight of its matches and its number of words."""
    letters, at = fold(data, offsets)
    words = np.diff(np.searchsorted(_word_starts(letters), at))
    hits = [(end, *found) for end, found in matcher.iter(letters.tobytes().decode("ascii"))] if len(matcher) else []
    if not hits:
        return np.zeros(len(words)), words
    end, length, weight = map(np.array, zip(*hits))
    harmless = weight == 0
    if harmless.any():  # a phrase covers the matches that begin within it
        begin = end - length
        cover = np.zeros(len(letters) + 1, np.int64)
        np.add.at(cover, begin[harmless] + 1, 1)
        np.add.at(cover, end[harmless] + 1, -1)
        weight = np.where(np.cumsum(cover)[begin + 1] > 0, 0.0, weight)
    return np.bincount(np.searchsorted(at, end, "right") - 1, weight, len(words)), words


def _features(sums: np.ndarray, words: np.ndarray) -> np.ndarray:
    """What the curve weighs: a constant, the matches' weight for each hundred words, and the whole weight."""
    return np.stack([np.ones(len(sums)), np.log1p(100 * sums / np.maximum(words, 20)), np.log1p(sums)], axis=1)


def _word_counts(texts: DataFrame, label_col: str, text_col: str) -> DataFrame:
    """By word beginning (as a number in base 27) and label: how many texts have it."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            marks = batch.column(0).to_numpy(zero_copy_only=False)
            for row, data, offsets in slices(batch.column(1)):
                letters, at = fold(data, offsets)
                starts = _word_starts(letters)
                text = np.searchsorted(at, starts, "right") - 1
                padded = np.concatenate([letters, np.full(max(LENGTHS), 32, np.uint8)]).astype(np.int64)
                code, whole = np.zeros(len(starts), np.int64), np.ones(len(starts), bool)
                for i in range(max(LENGTHS)):
                    letter = padded[starts + i]
                    whole &= letter != 32
                    code = code * 27 + np.where(whole, letter - 96, 0)
                    if i + 1 in LENGTHS:
                        pairs, times = np.unique(np.stack([code[whole], text[whole]]), axis=1, return_counts=True)
                        dense = times >= np.maximum(1, np.diff(np.searchsorted(starts, at))[pairs[1]] / 200)
                        found, n = np.unique(pairs[0][dense] * 2 + marks[row + pairs[1][dense]], return_counts=True)
                        yield pa.record_batch([pa.array(found // 2), pa.array(found % 2), pa.array(n)], names=["code", "toxic", "texts"])

    return texts.select(column(label_col).cast("long"), column(text_col)).mapInArrow(run, "code long, toxic long, texts long").groupBy(
        "code").agg(F.sum(F.col("texts") * F.col("toxic")).alias("toxic"), F.sum(F.col("texts") * (1 - F.col("toxic"))).alias("clean"))


def _spelled(code: int) -> str:
    out = ""
    while code:
        code, letter = divmod(code, 27)
        out = chr(96 + letter) + out
    return out


def _coded(word: str) -> int:
    code = 0
    for letter in word:
        code = code * 27 + ord(letter) - 96
    return code


def learn_toxicity(texts: DataFrame, label_col: str = "toxic", text_col: str = "text", max_words: int = 2000,
                   exceptions: tuple[str, ...] = EXCEPTIONS,
                   insults: tuple[str, ...] = INSULTS) -> ToxicityModel:
    """A lexicon and its curve from labelled texts (label 1 or 0, a bounded sample chosen by the caller).

    Word beginnings that toxic texts use often, and clean texts seldom, become entries, weighted by the log ratio of
    the two shares less its standard error.  The evidence has to outweigh chance: the more texts, the more words, of which some occur in toxic texts only
    by accident, so the log-likelihood ratio has to exceed ``EVIDENCE`` times the logarithm of the number of texts.  ``insults`` enter
    without such evidence, unless clean texts use them too.  Of beginnings that extend each other only the
    most telling enters.  Without texts of both labels the lexicon is empty and every score is the
    share of toxic labels.  Texts with another label or none teach nothing.
    """
    texts = texts.where(column(label_col).isin(0, 1))
    totals = {r[0]: r[1] for r in texts.groupBy(column(label_col).cast("int")).count().collect()}
    toxic, clean = totals.get(1, 0), totals.get(0, 0)
    share = (toxic + 0.5) / (toxic + clean + 1)
    if not toxic or not clean:
        return ToxicityModel({}, exceptions, (float(np.log(share / (1 - share))), 0.0, 0.0))
    ratio = F.log((F.col("toxic") + 0.5) / (toxic + 1)) - F.log((F.col("clean") + 0.5) / (clean + 1)) - F.sqrt(1 / (F.col("toxic") + 0.5) + 1 / (F.col("clean") + 0.5))
    listed = [w[:max(LENGTHS)] for w in insults]
    texts_with, share = F.col("toxic") + F.col("clean"), toxic / (toxic + clean)
    chance = F.col("toxic") * F.log(F.col("toxic") / (texts_with * share))  # and the same for clean texts, of which 0 add nothing
    chance += F.when(F.col("clean") > 0, F.col("clean") * F.log(F.col("clean") / (texts_with * (1 - share)))).otherwise(0.0)
    counted = _word_counts(texts, label_col, text_col).where("toxic > 0").withColumn("ratio", ratio).where(((F.col("ratio") > 2) & (chance > EVIDENCE * np.log(toxic + clean))) |
        ((F.col("ratio") > 1) & F.col("code").isin([_coded(w) for w in listed])))
    best = counted.orderBy(F.desc(F.col("toxic") * F.col("ratio")), F.col("code")).limit(max_words).collect()
    weights: dict[str, float] = {}
    for r in best:
        word = _spelled(r["code"])
        if not any(w.startswith(word) or word.startswith(w) for w in weights):
            weights[word] = r["ratio"]
    for word in listed:
        if not any(w.startswith(word) or word.startswith(w) for w in weights):
            weights[word] = UNSEEN
    model = ToxicityModel(weights, exceptions)
    rows = _measured(texts.select(column(label_col).cast("int").alias("label"), column(text_col).alias("text")), model, "label", "text").collect()
    x = _features(np.array([r["weight"] for r in rows]), np.array([r["words"] for r in rows]))
    y, b = np.array([r["label"] for r in rows], float), np.zeros(3)
    for _ in range(30):  # Newton's steps of a lightly damped logistic regression
        p = 1 / (1 + np.exp(-x @ b))
        b -= np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + 0.1 * np.eye(3), x.T @ (p - y) + 0.1 * b)
    return ToxicityModel(weights, exceptions, tuple(b.tolist()))


def _measured(docs: DataFrame, model: ToxicityModel, id_col: str, text_col: str) -> DataFrame:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        matcher = model.matcher()
        for batch in batches:
            for row, data, offsets in slices(batch.column(1)):
                sums, words = _sums(matcher, data, offsets)
                score = 1 / (1 + np.exp(-_features(sums, words) @ np.array(model.curve)))
                yield pa.record_batch([batch.column(0).slice(row, len(words)), pa.array(sums), pa.array(words, pa.int64()), pa.array(score)],
                                      names=[id_col, "weight", "words", "score"])

    kind = docs.schema[id_col].dataType.simpleString()
    return docs.select(column(id_col), column(text_col)).mapInArrow(run, f"`{id_col}` {kind}, weight double, words long, score double")


def score_toxicity(docs: DataFrame, model: ToxicityModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id_col``, the ``weight`` of all lexicon matches, the number of ``words``, and ``score`` from 0 to 1, for each row.

    Letters are folded first: case and accents dropped, lookalikes of other scripts and digits written for
    letters read as those letters.  A null text counts as an empty one, which has the score of no match.
    """
    return _measured(docs, model, id_col, text_col)
