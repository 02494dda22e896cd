"""Corpus operators against the library they must equal, brute force, or planted cases."""

from __future__ import annotations

import os
import textwrap
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tillstar.llm import find_on_executors, neighbours, simhash
from tillstar.llm.chunks import encoder
from tillstar.llm.language_model import score_texts
from tillstar.llm.licences import NOTICES, licence_notices
from tillstar.llm.neighbours import nearest_neighbours, neighbour_graph, search_graph
from tillstar.llm.packing import Packer
from tillstar.llm.passages import remove_repeated_passages, repeated_passages
from tillstar.llm.sampling import _signatures
from tillstar.llm.text import slices
from tillstar.llm.toxicity import ToxicityModel, learn_toxicity, score_toxicity

PIECES = st.sampled_from(["the", "Ünï", "'s", "  ", "\n", " ", " ", " ", "é", "é", "ΑΣ ", "<|endoftext|>", "12", "!?", "\t", "\x01", "日本", "a", "\0", "x\x1cy"])


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_chunked_encoding_equals_whole_texts(name):
    path = os.path.join(os.environ["TOKENIZER_DIR"], name)
    whole = Tokenizer.from_file(path)

    @settings(max_examples=300, deadline=None)
    @given(st.lists(st.lists(PIECES, max_size=12).map("".join), max_size=5))
    def same(texts):
        got = [x.tolist() for x in encoder(path).encode(pa.array(texts, pa.string()))]
        assert got == [whole.encode(t, add_special_tokens=False).ids for t in texts]

    same()


def test_packing_loses_nothing_and_pads_one_window():
    sizes = np.random.default_rng(1).integers(1, 300, 500)
    packer = Packer(64, 7)
    for doc, n in enumerate(sizes):
        packer.add(doc, np.arange(n, dtype=np.uint32))
    packer.close()
    ids, fill = {}, Counter()
    for doc, start, length, raw, total, sequence, offset in sorted(packer.take(), key=lambda p: (p[5], p[6])):
        assert offset == fill[sequence] and total == sizes[doc]
        fill[sequence] += length
        ids.setdefault(doc, {})[start] = np.frombuffer(raw, np.uint32)
    assert all(np.concatenate([p for _, p in sorted(ids[d].items())]).tolist() == list(range(n)) for d, n in enumerate(sizes))
    assert sorted(fill.values())[1:] == [64] * (len(fill) - 1)


@pytest.mark.parametrize("bucket", [2048, 3])
def test_links_connect_all_near_fingerprints(spark, monkeypatch, bucket):
    find_on_executors(spark)
    monkeypatch.setattr(simhash, "MAX_BUCKET", bucket)
    rng = np.random.default_rng(2)
    prints = []
    for centre in rng.integers(0, 1 << 63, 40):
        for _ in range(10):
            prints.append(int(centre) ^ sum(1 << int(b) for b in set(rng.integers(0, 63, rng.integers(0, 4)))))
    prints = np.unique(np.array(prints, np.int64))

    def groups(links):
        label = {int(p): int(p) for p in prints}
        changed = True
        while changed:
            changed = False
            for a, b in links:
                low = min(label[a], label[b])
                changed |= label[a] != low or label[b] != low
                label[a] = label[b] = low
        return label

    near = [(int(a), int(b)) for a in prints for b in prints[np.bitwise_count(prints ^ a) <= 3]]
    df = spark.createDataFrame([(int(p),) for p in prints], "fingerprint long")
    assert groups([tuple(r) for r in simhash.linked_fingerprints(df).collect()]) == groups(near)


def test_shared_passage_stays_in_its_first_document_only(spark):
    rng = np.random.default_rng(3)

    def prose(sentences):  # invented words
        return " ".join(" ".join(f"w{rng.integers(1e6)}" for _ in range(9)) + "." for _ in range(sentences))

    shared, own = prose(7), [prose(6) for _ in range(3)]
    texts = [own[0] + " mid " + shared + " after it " + prose(2), own[1] + " other " + shared + " goes on.", own[2]]
    got = [r.text for r in remove_repeated_passages(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").coalesce(1)).orderBy("doc_id").collect()]
    assert got[0] == texts[0] and got[2] == texts[2]
    assert got[1].startswith(own[1]) and got[1].endswith(" goes on.") and shared[-300:] not in got[1] and len(got[1]) < len(own[1]) + 120


def test_passages_inside_lines_are_found_with_and_without_full_stops(spark):
    find_on_executors(spark)
    rng = np.random.default_rng(6)

    def words(n, stop=0):  # invented words
        return " ".join(f"w{rng.integers(1e6)}" + "." * (stop > 0 and i % stop == stop - 1) for i in range(n))

    passages = [words(n, stop) for n in (51, 60, 70, 80) for stop in (0, 15)]
    texts = [f"{words(30)} {p} {words(30)}" for _ in range(2) for p in passages]
    got = repeated_passages(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").coalesce(1)).collect()
    assert {(r.doc_id, r.first_id) for r in got} == {(i + len(passages), i) for i in range(len(passages))}
    assert all(texts[r.doc_id][r.start:r.end].strip() in passages[r.first_id] for r in got)


def test_short_text_between_repeated_passages_stays(spark):
    words = [f"w{i}" for i in range(120)]  # invented words
    first, second = (" ".join(words[i:i + 60]) + "." for i in (0, 60))
    texts = [f"{first} {second}", f"{first} Not guilty. {second}", f"{first} Not guilty.\n\n{second} The end."]
    got = [r.text for r in remove_repeated_passages(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").coalesce(1)).orderBy("doc_id").collect()]
    assert got[0] == texts[0] and "Not guilty." in got[1] and len(got[1]) < 90 and len(got[2]) < 90


def test_texts_with_equal_polynomials_keep_their_own_ids():
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    text = "".join("ab"[i.bit_count() % 2] for i in range(2048))  # and its mirror image have one polynomial modulo 2^64
    texts = [text, text.translate(str.maketrans("ab", "ba"))]
    got = [x.tolist() for x in encoder(path).encode(pa.array(texts))]
    assert got == [Tokenizer.from_file(path).encode(t, add_special_tokens=False).ids for t in texts]


def test_toxic_texts_are_found_with_few_labels(spark, data_root):
    docs, labels = (spark.read.parquet(f"{data_root}/sf0.01/{n}.parquet") for n in ("documents", "labels"))
    known = docs.join(labels, "doc_id")
    found = score_toxicity(known.where("doc_id % 2 = 0"), learn_toxicity(known.where("doc_id % 2 = 1"))).join(labels, "doc_id")
    caught, false = found.agg(F.sum(F.expr("int(score >= 0.3 and toxic = 1)")), F.sum(F.expr("int(score >= 0.3 and toxic = 0)"))).first()
    assert caught >= 5 and false <= 2


def test_agreement_of_fingerprints_is_generalised_jaccard():
    a, b = Counter({f"t{i}": 1 + i % 4 for i in range(300)}), Counter({f"t{i}": 1 + i % 3 for i in range(100, 400)})
    true = sum((a & b).values()) / sum((a | b).values())
    (_, data, offsets), = slices(pa.array([" ".join(c.elements()) for c in (a, b)]))
    x, y = _signatures(data, offsets, 4000)
    assert abs((x == y).mean() - true) < 0.03


def test_language_model_beats_word_frequencies_on_held_out_texts(spark, data_root):
    docs = spark.read.parquet(f"{data_root}/sf0.01/documents.parquet")
    for limit in (1 << 20, 500):  # all words sent to the tasks, or most of them joined
        got = score_texts(docs, "doc_id % 5 <> 1", frequent_words=limit).agg(
            F.sum(F.when(~F.col("trained"), F.col("base_score"))), F.sum(F.when(~F.col("trained"), F.col("score"))), F.sum("n_known")).first()
        assert got[1] > got[0] * 0.99
        known = got if limit > 500 else known
        assert np.allclose(list(got), list(known), rtol=1e-9)


def test_disguised_words_match_and_exceptions_do_not(spark):
    model = ToxicityModel({"idiot": 4.0, "trash": 4.0}, ("trash can",), (-3.0, 2.0, 1.0))
    texts = ["you idiot", "you 1d10t", "you іdіоt", "ＩＤＩＯＴ", "a trash can", "such trash", "kind words"]
    got = score_toxicity(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), model)
    assert {r.doc_id for r in got.where("score > 0.5").collect()} == {0, 1, 2, 3, 5}


def test_licence_notices_are_found_despite_small_changes(spark):
    texts = ["intro\nReleased under the MIT license", "Licensed under the Apache License, version 2.0!", "released the hounds under the bridge",
             "Released under the MIT License.\n" * 3]
    got = licence_notices(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"))
    assert sorted((r.doc_id, r.line, r.licence) for r in got.collect()) == [(0, 2, "MIT"), (1, 1, "Apache-2.0"), (3, 1, "MIT"), (3, 2, "MIT"), (3, 3, "MIT")]


@pytest.mark.parametrize("width", [40, 80, 100_000])
def test_whole_licence_texts_are_found_however_wrapped(spark, width):
    """Each notice stands in made-up prose of the same common words, with its holder's name filled in and a word changed."""
    prose = "The rest of the story is told in the second part of the book, and the end of it is in the hands of the reader. "
    whole = [(name, " ".join(text.split())) for name, text in NOTICES]
    changed = [t.replace("the copyright holder nor", "Example Works Ltd nor").replace("this program.", "this tool.") for _, t in whole]
    texts = ["\n".join(textwrap.wrap(prose * 3 + t + " " + prose * 3, width, break_on_hyphens=False, break_long_words=False)) for t in changed]
    got = licence_notices(spark.createDataFrame([*enumerate(texts), (99, prose * 50)], "doc_id long, text string")).collect()
    assert sorted((r.doc_id, r.licence) for r in got) == [(i, name) for i, (name, _) in enumerate(whole)]
    for r in got:
        passage = " ".join(texts[r.doc_id].split("\n")[r.line - 1:r.last_line])
        assert changed[r.doc_id] in passage and len(passage) <= len(changed[r.doc_id]) + max(2 * width, 200)


def test_most_true_neighbours_are_found(spark, data_root):
    vectors = spark.read.parquet(f"{data_root}/sf0.1/embeddings.parquet")
    x, ids = np.stack(vectors.toPandas()["embedding"]).astype(float), vectors.toPandas()["vec_id"].to_numpy()
    found = {(r.query_id, r.vec_id) for r in nearest_neighbours(vectors, "vec_id % 100 = 0").collect()}
    true = {(int(ids[i]), int(ids[j])) for i in np.flatnonzero(ids % 100 == 0) for j in np.argsort(((x - x[i]) ** 2).sum(1))[1:11]}
    assert len(found & true) >= 0.9 * len(true)


def test_search_widens_a_beam_that_misses_neighbours(spark):
    find_on_executors(spark)
    x = np.random.default_rng(4).normal(size=(900, 48)).astype(np.float32)
    points = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(x)], "point long, vector array<float>")
    starts = points.where("point % 30 = 0").selectExpr("point as query", "vector as target", "point")
    found = {(r["query"], r.point) for r in search_graph(neighbour_graph(points, degree=6, trees=1, rounds=0), points, starts, beam=11, degree=6).collect()}
    true = {(i, int(j)) for i in range(0, 900, 30) for j in np.argsort(((x - x[i]) ** 2).sum(1))[1:11]}
    assert len(found & true) >= 0.9 * len(true)


def test_search_of_many_shards_takes_few_jobs(spark, monkeypatch):
    find_on_executors(spark)
    monkeypatch.setattr(neighbours, "SHARD", 300)
    monkeypatch.setattr(neighbours, "ASKED", 20)
    x = np.random.default_rng(6).normal(size=(1500, 32)).astype(np.float32)
    vectors = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(x)], "vec_id long, embedding array<float>")
    spark.sparkContext.setJobGroup("nearest", "")
    found = nearest_neighbours(vectors, "vec_id % 25 = 0").collect()
    jobs = len(spark.sparkContext.statusTracker().getJobIdsForGroup("nearest"))
    spark.sparkContext.setJobGroup("", "")
    far = np.sqrt(((x[::25, None].astype(float) - x) ** 2).sum(2))
    true = {(25 * q, int(j)) for q, row in enumerate(far) for j in np.argsort(row)[1:11]}
    assert len({(r.query_id, r.vec_id) for r in found} & true) >= 0.9 * len(true) and len(found) == len(true)
    assert all(abs(r.score - far[r.query_id // 25, r.vec_id]) < 1e-12 for r in found)
    assert jobs < 60  # steps of the search run inside tasks
