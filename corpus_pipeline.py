"""Prepares a corpus for training: toxic documents go, near duplicates and repeated passages go, the rest is packed."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillstar.llm import find_on_executors
from tillstar.llm.packing import pack_documents
from tillstar.llm.passages import remove_repeated_passages
from tillstar.llm.queries import TOXIC, tokenizer_file, toxicity_model
from tillstar.llm.simhash import drop_near_duplicates
from tillstar.llm.tables import fresh, stored
from tillstar.llm.toxicity import score_toxicity
from tillstar.session import maybe_broadcast


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The rows whose toxicity score is under ``TOXIC``, by a model learnt from the folder's labels.

    Equal texts score alike, so toxic ones are known by a digest of their text.  Null and empty texts stay.
    """
    digest = fresh(docs, "digest")
    rows = docs.withColumn(digest, F.md5("text"))
    scores = score_toxicity(rows, toxicity_model(spark, folder), id_col=digest)
    toxic = stored(scores.where(F.col("score") >= TOXIC).select(digest).distinct(), "toxic-texts")
    return rows.join(maybe_broadcast(toxic), digest, "left_anti").drop(digest)


def drop_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group whose SimHash fingerprints over 3-word shingles link within 3 bits."""
    return drop_near_duplicates(docs, shingle=3, max_bits=3)


def cut_repeats(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Texts without the passages that an earlier document has; ``n_chars`` follows."""
    return remove_repeated_passages(docs).withColumn("n_chars", F.length("text").cast("long")).select(*docs.columns)


def pack(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The pieces of sequences of 1024 tokens."""
    return pack_documents(docs, tokenizer_file("byte_bpe_50k.json"), length=1024)


STAGES: list[tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]] = [
    ("toxicity", drop_toxic),
    ("near duplicates", drop_copies),
    ("repeated passages", cut_repeats),
    ("packing", pack),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the folder's ``documents``, each stored before the next reads it; returns the packed pieces."""
    find_on_executors(spark)
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
