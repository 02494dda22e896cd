"""Ready-to-run jobs over a folder of Parquet tables: each takes (spark, folder) and returns a DataFrame."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillstar.llm import find_on_executors
from tillstar.llm.bpe import encode_documents
from tillstar.llm.language_model import score_texts
from tillstar.llm.languages import detect_languages, learn_languages
from tillstar.llm.licences import licence_notices
from tillstar.llm.neighbours import nearest_neighbours
from tillstar.llm.packing import pack_documents
from tillstar.llm.passages import repeated_passages
from tillstar.llm.sampling import add_fingerprints, likeness, with_followers
from tillstar.llm.search import best_documents
from tillstar.llm.simhash import near_duplicate_groups
from tillstar.llm.tables import stored
from tillstar.llm.toxicity import ToxicityModel, learn_toxicity, score_toxicity
from tillstar.llm.urls import Rule, judge_urls

#: Documents with this toxicity score or a higher one count as toxic.
TOXIC = 0.3


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    find_on_executors(spark)
    return spark.read.parquet(f"{folder}/{name}.parquet")


def tokenizer_file(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """All documents packed into sequences of 1024 tokens; a row for each piece with a checksum of its ids."""
    pieces = pack_documents(_table(spark, folder, "documents"), tokenizer_file("byte_bpe_50k.json"))
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def encoded_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Token count of every document, and digests of its token ids and of the text they decode to."""
    found = encode_documents(_table(spark, folder, "documents"), tokenizer_file("word_bpe_49k.json"))
    return found.select("doc_id", "n_tokens", F.sha2("ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """SimHash fingerprint of every document over 3-word shingles, and its group of documents within 3 bits."""
    found = near_duplicate_groups(_table(spark, folder, "documents"), shingle=3, max_bits=3)
    return found.select("doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id")


def repeated_document_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Passages of 20 words or more of all documents that an earlier document has too, with their offsets."""
    return repeated_passages(_table(spark, folder, "documents"))


def toxicity_model(spark: SparkSession, folder: str, max_rows: int = 20_000) -> ToxicityModel:
    """Learnt from labelled documents whose id's CRC-32 leaves no remainder of 2 by 4: at most ``max_rows``, chosen by hash."""
    labels = _table(spark, folder, "labels").where("doc_id is not null and toxic in (0, 1) and crc32(cast(doc_id as string)) % 4 <> 2")
    chosen = labels.groupBy("doc_id").agg(F.max("toxic").alias("label")).orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_rows)
    docs = _table(spark, folder, "documents").select("doc_id", "text")
    return learn_toxicity(stored(docs.join(F.broadcast(chosen), "doc_id").select("label", "text"), "labelled-texts"), "label")


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity score of every document, and whether it reaches 0.3."""
    found = score_toxicity(_table(spark, folder, "documents"), toxicity_model(spark, folder))
    return found.select("doc_id", F.coalesce(F.expr("crc32(cast(doc_id as string)) % 4 = 2"), F.lit(False)).alias("held_out"), "score",
                        F.when(F.col("score") >= TOXIC, 1).otherwise(0).alias("predicted"))


def document_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprints of every document and of an edited copy, whose last quarter comes from the next document, and their likeness."""
    docs = _table(spark, folder, "documents").select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    rows, order, guest = with_followers(docs)
    quarter = F.floor(F.length("text") / 4).cast("int")
    edited = F.concat(F.substring("text", F.lit(1), F.length("text") - quarter), F.substring(F.coalesce("following", F.lit("")), F.lit(1), quarter))
    texts = rows.withColumn("following", F.lead("text").over(order)).withColumn("edited", edited).drop("following")
    told = texts.withColumn("n_chars", F.length("text").cast("long")).withColumn("edited_sha256", F.sha2("edited", 256))
    prints = add_fingerprints(told, {"text": "fingerprint", "edited": "edited_fingerprint"})
    return prints.withColumn("following", F.lead("fingerprint").over(order)).where(~F.col(guest)).select(
        "doc_id", "n_chars", "edited_sha256", "fingerprint", "edited_fingerprint",
        likeness(F.col("fingerprint"), F.col("edited_fingerprint")).alias("near_edited"), likeness(F.col("fingerprint"), F.col("following")).alias("near_next"))


def document_log_probabilities(spark: SparkSession, folder: str) -> DataFrame:
    """log10 probability of every document by a model of those whose id's CRC-32 leaves no remainder of 1 by 5."""
    held_out = "coalesce(crc32(cast(doc_id as string)) % 5 = 1, false)"
    return score_texts(_table(spark, folder, "documents"), f"not {held_out}").select(
        "doc_id", (~F.col("trained")).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")


def judged_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Verdict on the URL of every page: by the longest of five rules, else by character models of what they decide."""
    rules = [Rule("allow", "com"), Rule("block", "example.com", "/en/"), Rule("allow", "www.example.com", "/en/"), Rule("block", "net", "/es/"),
             Rule("block", "net", "/fr/")]
    return judge_urls(_table(spark, folder, "pages").select("page_id", "url"), rules).drop("url")


def document_licences(spark: SparkSession, folder: str) -> DataFrame:
    """Licence notices in all documents: the line, the licence, and how alike the notice is."""
    return licence_notices(_table(spark, folder, "documents"))


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The ten nearest embeddings found for every embedding whose id is divisible by 100."""
    return nearest_neighbours(_table(spark, folder, "embeddings"), "vec_id % 100 = 0", k=10)


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Language of every document, learnt from those whose id's CRC-32 is not divisible by 5."""
    docs = _table(spark, folder, "documents").select("doc_id", "text", "lang")
    held_out = F.coalesce(F.expr("crc32(cast(doc_id as string)) % 5 = 0"), F.lit(False))
    found = detect_languages(docs, learn_languages(docs.where(~held_out)))
    return found.select("doc_id", held_out.alias("held_out"), F.col("language").alias("lang_pred"), "score", "certain")


def benchmark_matches(spark: SparkSession, folder: str) -> DataFrame:
    """The ten documents that match each benchmark item best."""
    return best_documents(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"), k=10)
