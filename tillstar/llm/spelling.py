"""Grouping the spellings of a word: words one letter apart, found in a trie of letter counts."""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillstar.llm.tables import column, stored
from tillstar.session import maybe_broadcast

#: Runs of the letters a to z and U+00C0 to U+00FF, in lower-cased UTF-8.
WORD = re.compile(rb"(?:[a-z]|\xc3[\x80-\xbf])+")
#: Each level of the trie branches by how many of these letters a word has; the last counts all others.
LETTERS = ("e", "a", "i", "n", "r", "s", "t", "o", "l", "u", "dk", "cmz", "ghp", "bfvwy")
#: Bytes of text and different words that a task holds at a time.
PART_BYTES, HELD_WORDS = 1 << 20, 1 << 17
#: Words below one branch that a task searches at a time, and words under which a branch isn't divided further.
BRANCH, LEAF = 20_000, 32
#: Letters of a word that are compared as an array; longer words are compared one by one.
WIDTH = 24


def _parts(raw: bytes) -> Iterator[bytes]:
    """``raw`` in parts that don't cut words."""
    at = 0
    while at < len(raw):
        rest = WORD.match(raw, at + PART_BYTES - (raw[at + PART_BYTES - 1:at + PART_BYTES] == b"\xc3"))
        end = rest.end() if rest else at + PART_BYTES
        yield raw[at:end]
        at = end


def word_counts(docs: DataFrame, least_length: int = 6, text_col: str = "text") -> DataFrame:
    """``word`` and ``n``: how often each word of at least ``least_length`` letters occurs in all texts.

    Words are runs of a to z and of U+00C0 to U+00FF, A-Z lower-cased.  Null and empty texts have none.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: Counter[bytes] = Counter()

        def rows() -> pa.RecordBatch:
            words = [w for w in held if len(w) - w.count(b"\xc3") >= least_length]
            return pa.record_batch([pa.array(words, pa.binary()).cast(pa.string()), pa.array([held[w] for w in words], pa.int64())], names=["word", "n"])

        for batch in batches:
            for text in batch.column(0).cast(pa.large_binary()):
                for part in _parts((text.as_py() or b"").lower()):
                    held.update(WORD.findall(part))
                    if len(held) > HELD_WORDS:
                        yield rows()
                        held.clear()
        yield rows()

    return docs.select(column(text_col)).mapInArrow(run, "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))


def letter_counts(word: Column) -> Column:
    """How many letters of each group of ``LETTERS`` the word has, and how many others."""
    known = [F.length(word) - F.length(F.translate(word, group, "")) for group in LETTERS]
    return F.array(*known, F.length(F.translate(word, "".join(LETTERS), "")))


def _one_apart(letters: np.ndarray, lengths: np.ndarray, i: np.ndarray, j: np.ndarray) -> np.ndarray:
    """Which words i and j, as rows of ``letters``, differ by one letter inserted, deleted or replaced."""
    i, j = np.where(lengths[i] <= lengths[j], i, j), np.where(lengths[i] <= lengths[j], j, i)
    short, long = letters[i], letters[j]
    differ = short != long
    first = differ.argmax(1)
    moved = short[:, :-1] != long[:, 1:]
    rest = np.where(moved.any(1), moved.shape[1] - moved[:, ::-1].argmax(1), 0)  # from here on, the longer word runs one letter behind
    return np.where(lengths[i] == lengths[j], differ.sum(1) == 1, (lengths[j] == lengths[i] + 1) & (rest <= first))


def _long_one_apart(short: bytes, long: bytes) -> bool:
    """The same for two words of any length."""
    first = next((k for k, (a, b) in enumerate(zip(short, long)) if a != b), len(short))
    return short != long and short[first + (len(short) == len(long)):] == long[first + 1:]


def near_words(asked: list[str], kept: list[str], asked_counts: np.ndarray, kept_counts: np.ndarray) -> Iterator[tuple[int, int]]:
    """(i, j) for each word ``asked[i]`` and each word ``kept[j]`` one letter apart.

    ``kept`` forms a trie by its letter counts, level by level.  A letter more adds one to a count, a letter
    less takes one away, another letter does both.  So the search goes down with one letter to spare and one
    to lack, leaves a branch when either is overspent, and compares only the words at its leaves.
    """
    asked_counts, kept_counts = (np.minimum(c, 127).astype(np.int8) for c in (asked_counts, kept_counts))  # clipped counts differ no more
    order = np.lexsort(kept_counts.T[::-1])
    sorted_counts = kept_counts[order]
    words = [w.encode("latin-1") for w in [*asked, *(kept[i] for i in order)]]
    lengths = np.array([len(w) for w in words])
    letters = np.array([w[:WIDTH] for w in words], f"S{WIDTH + 1}").view(np.uint8).reshape(len(words), WIDTH + 1)
    half = min(lengths.min(initial=WIDTH) // 2, 8)  # of two near words, so many letters at the beginning or at the end agree
    heads = np.array([int.from_bytes(w[:half], "big") for w in words], np.uint64)
    tails = np.array([int.from_bytes(w[len(w) - half:], "big") for w in words], np.uint64)
    branches = [(0, 0, len(kept), np.arange(len(asked)), np.ones((len(asked), 2), np.int8))]
    while branches:
        level, first, last, who, budget = branches.pop()
        if last - first > LEAF and level < sorted_counts.shape[1]:
            here = sorted_counts[first:last, level]
            starts = np.concatenate([[0], np.flatnonzero(np.diff(here)) + 1, [len(here)]])
            more = asked_counts[who, level]
            for begin, end in zip(starts[:-1].tolist(), starts[1:].tolist()):
                change = more - here[begin]
                rest = budget - np.stack([np.maximum(change, 0), np.maximum(-change, 0)], axis=1)
                fits = (rest >= 0).all(1)
                if fits.any():
                    branches.append((level + 1, first + begin, first + end, who[fits], rest[fits]))
            continue
        for at in range(0, len(who), 1024):
            some, spare = who[at:at + 1024], budget[at:at + 1024]
            for low in range(first, last, 4096):
                more, less = (np.repeat(spare[:, k:k + 1], min(4096, last - low), axis=1) for k in (0, 1))
                for i in range(level, kept_counts.shape[1]):
                    change = asked_counts[some, i][:, None] - sorted_counts[low:min(low + 4096, last), i]
                    more, less = np.maximum(more - np.maximum(change, 0), -1), np.maximum(less + np.minimum(change, 0), -1)
                fits = (more >= 0) & (less >= 0)
                i, j = np.nonzero(fits)
                i, j = some[i], len(asked) + low + j
                alike = (heads[i] == heads[j]) | (tails[i] == tails[j])
                i, j = i[alike], j[alike]
                near = _one_apart(letters, lengths, i, j)
                long = np.flatnonzero(np.maximum(lengths[i], lengths[j]) > WIDTH)
                near[long] = [_long_one_apart(*sorted((words[a], words[b]), key=len)) for a, b in zip(i[long].tolist(), j[long].tolist())]
                yield from zip(i[near].tolist(), order[j[near] - len(asked)].tolist())


def _branch_depth(words: DataFrame) -> int:
    """How many levels of the trie part all words into branches of at most ``BRANCH``, if any do."""
    for depth in range(len(LETTERS) + 1):
        largest = words.groupBy(F.slice("counts", 1, depth)).count().agg(F.max("count")).first()[0]
        if (largest or 0) <= BRANCH:
            return depth
    return len(LETTERS) + 1


def near_word_counts(words: DataFrame) -> DataFrame:
    """``word``, ``n_near`` (how many other words are one letter apart) and ``best`` (-n and word of the most frequent one).

    ``words`` holds distinct ``word`` and ``n``.  The trie's first levels part the words among tasks.  A word is sought in its own
    branch and in those that a letter more, or a letter more of one group for one less of a later group, leads to: of two near words in
    different branches exactly one looks for the other, and the finding counts for both.
    """
    words = stored(words.withColumn("counts", letter_counts(F.col("word"))), "counted-words")
    depth = _branch_depth(words)
    own = F.slice("counts", 1, depth)
    changes = [{i: 1} for i in range(depth)] + [{i: 1, j: -1} for i in range(depth) for j in range(i + 1, depth)]
    elsewhere = [F.zip_with(own, F.array(*(F.lit(c.get(i, 0)) for i in range(depth))), lambda a, b: a + b) for c in changes]
    home = words.select(F.xxhash64(own).alias("branch"), "word", "n", "counts", F.lit(True).alias("kept"))
    rows = home
    if elsewhere:
        guests = words.select(F.explode(F.array(*elsewhere)).alias("to"), "word", "n", "counts").where(F.forall("to", lambda c: c >= 0))
        wanted = guests.select(F.xxhash64("to").alias("branch"), "word", "n", "counts", F.lit(False).alias("kept"))
        rows = home.unionByName(wanted)

    def search(part: pd.DataFrame) -> pd.DataFrame:
        part = part.sort_values("kept", ascending=False, ignore_index=True)
        names, times, counts, kept = part["word"].tolist(), part["n"].tolist(), np.stack(part["counts"]).astype(np.int64), int(part["kept"].sum())
        found: dict[int, list] = {}
        for i, j in near_words(names, names[:kept], counts, counts[:kept]):
            for one, other in ((i, j), (j, i))[:1 if i < kept else 2]:
                seen = found.setdefault(one, [0, 0, ""])
                seen[0] += 1
                seen[1:] = min((-times[other], names[other]), tuple(seen[1:]))
        return pd.DataFrame([(names[i], *seen) for i, seen in found.items()], columns=["word", "n_near", "rank", "near"])

    found = rows.groupBy("branch").applyInPandas(search, "word string, n_near long, rank long, near string")
    return found.groupBy("word").agg(F.sum("n_near").alias("n_near"), F.min(F.struct("rank", "near")).alias("best"))


def spelling_variants(docs: DataFrame, least_length: int = 6, least_count: int = 5, factor: int = 5, text_col: str = "text") -> DataFrame:
    """Each word of all texts with the more usual spelling it stands for, if any.

    Words have ``least_length`` letters and occur ``least_count`` times, at least.  Two are near when they differ by one letter inserted,
    deleted or replaced.  A word's ``form`` is its most frequent near word (ties: the first in code-point order), if that
    occurs ``factor`` times as often.  Returns ``word``, ``form``, ``root`` (where forms lead to, in the end), ``n``, ``n_near`` and
    ``form_n``.  Null and empty texts add nothing; repeated rows count as often as they stand there.
    """
    words = stored(word_counts(docs, least_length, text_col).where(F.col("n") >= least_count), "words")
    chosen = F.col("best.rank") <= -factor * F.col("n")
    forms = stored(words.join(near_word_counts(words), "word", "left").select(
        "word", F.when(chosen, F.col("best.near")).alias("form"), "n", F.coalesce("n_near", F.lit(0)).alias("n_near"), F.when(chosen, -F.col("best.rank")).alias("form_n")), "forms")
    steps = forms.where("form is not null").select("word", F.col("form").alias("root"))
    while True:  # each time, the way that a step covers doubles
        further = steps.select(F.col("word").alias("root"), F.col("root").alias("next"))
        longer = stored(steps.join(maybe_broadcast(further), "root", "left").select("word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")), "roots")
        steps = longer.drop("moved")
        if longer.where("moved").isEmpty():
            break
    return forms.join(maybe_broadcast(steps), "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
