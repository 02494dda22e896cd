"""Accepting or rejecting URLs: by rules for hosts and paths, else by two character models."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillstar.llm.tables import column, fresh, numbered, stored
from tillstar.session import maybe_broadcast

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"

#: Characters before the one that is predicted, at most.
CONTEXT = 4
#: A context has to occur so often under both verdicts to be used.
SEEN = 8
#: Steps of the length-normalised difference among which the threshold is chosen.
STEPS = 100


@dataclass(frozen=True)
class Rule:
    """A verdict ("allow" or "block") for a host, its subdomains, and all paths that start with ``path``."""

    verdict: str
    host: str
    path: str = "/"

    @property
    def name(self) -> str:
        return self.host + self.path


def url_host(url: Column) -> Column:
    """What follows the first ``://``, up to ``/``, ``?``, ``#`` or the end, A-Z lower-cased; else empty."""
    return F.translate(F.coalesce(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1), F.lit("")), UPPER, LOWER)


def url_path(url: Column) -> Column:
    """What follows the host, up to ``?``, ``#`` or the end."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def _windows(urls: DataFrame, text: str) -> DataFrame:
    """``urls`` with a row for each character: it and the ``CONTEXT`` characters before it."""
    padded = F.concat(F.lit("\n" * CONTEXT), F.col(text), F.lit("\n"))
    places = F.sequence(F.lit(1), F.length(text) + 1)
    return urls.withColumn("gram", F.explode(F.transform(places, lambda i: F.substring(padded, i, F.lit(CONTEXT + 1)))))


def _ratios(urls: DataFrame, text: str, allowed: str) -> DataFrame:
    """For each window, the log ratio of its last character's probability among allowed and among blocked URLs.

    ``allowed`` is true, false or, for URLs that teach nothing, null.  The context is the longest that both
    kinds have ``SEEN`` times; counts are smoothed by one half for each of 64 characters.
    """
    counts = stored(_windows(urls.select(text, allowed), text).groupBy("gram").agg(
        F.count_if(F.col(allowed)).alias("yes"), F.count_if(~F.col(allowed)).alias("no")), "url-windows")
    orders = F.explode(F.sequence(F.lit(0), F.lit(CONTEXT))).alias("order")
    parts = counts.select("gram", "yes", "no", orders).withColumn("part", F.expr(f"right(gram, order + 1)"))
    ends = parts.groupBy("part").agg(F.sum("yes").alias("yes"), F.sum("no").alias("no"))
    heads = ends.groupBy(F.expr("left(part, length(part) - 1)").alias("head")).agg(F.sum("yes").alias("all_yes"), F.sum("no").alias("all_no"))
    known = ends.withColumn("head", F.expr("left(part, length(part) - 1)")).join(heads, "head").where(
        (F.length("head") == 0) | (F.least("all_yes", "all_no") >= SEEN))
    ratio = F.log((F.col("yes") + 0.5) / (F.col("all_yes") + 32)) - F.log((F.col("no") + 0.5) / (F.col("all_no") + 32))
    rated = stored(known.select("part", ratio.alias("ratio")), "url-ratios")
    return parts.select("gram", "order", "part").join(maybe_broadcast(rated), "part").groupBy("gram").agg(F.max_by("ratio", "order").alias("ratio"))


def judge_urls(pages: DataFrame, rules: list[Rule], url_col: str = "url") -> DataFrame:
    """``pages`` with ``host``, ``path``, ``rule`` (null where none fits), ``verdict`` and ``log_ratio``.

    Of the rules that fit, the longest decides.  The URLs that rules decide teach two variable-order Markov
    models of characters, one of allowed and one of blocked URLs; four fifths of them, chosen by hash,
    are counted.  The other URLs are allowed when ``log_ratio``, the difference of the two log-likelihoods for each
    character, reaches the threshold that best separates the remaining fifth.  A null URL or one without ``://``
    has an empty host and path, a ratio of the end sign alone, and is judged likewise.  Existing
    columns with these names are replaced.
    """
    pages = pages.drop("host", "path", "rule", "verdict", "log_ratio")
    rows, row = numbered(pages.withColumns({"host": url_host(column(url_col)), "path": url_path(column(url_col))}), "urls")
    rule = ruled = F.lit(None).cast("string")
    for r in sorted(rules, key=lambda r: len(r.name)):  # the last that fits is the longest
        fits = ((F.col("host") == r.host) | F.endswith(F.col("host"), F.lit("." + r.host))) & F.startswith(F.col("path"), F.lit(r.path))
        rule, ruled = F.when(fits, r.name).otherwise(rule), F.when(fits, r.verdict).otherwise(ruled)
    text, taught, marked = (fresh(rows, n) for n in ("address", "allowed", "ruled"))
    judged = rows.withColumn(text, F.concat("host", "path")).withColumn("rule", rule).withColumn(marked, ruled)
    learns = F.pmod(F.xxhash64(text), F.lit(5)) != 0
    ratios = stored(_ratios(judged.withColumn(taught, F.when(learns, F.col(marked) == "allow")), text, taught), "window-ratios")
    scores = _windows(judged.select(row, text), text).join(maybe_broadcast(ratios), "gram").groupBy(row).agg(F.avg("ratio").alias("log_ratio"))
    scored = stored(judged.join(scores, row), "url-scores")
    bins = scored.where(column(marked).isNotNull() & ~learns).groupBy(F.round(F.greatest(F.lit(-9.0), F.least(F.lit(9.0), "log_ratio")) * STEPS).alias("bin")).agg(
        F.count_if(column(marked) == "allow").alias("yes"), F.count_if(column(marked) == "block").alias("no")).orderBy("bin").collect()
    yes, no = max(1, sum(b["yes"] for b in bins)), max(1, sum(b["no"] for b in bins))
    best, threshold, right = 1.0, 0.0, 1.0  # right: the shares of allowed and blocked URLs that are judged so
    for b in bins:
        right += b["no"] / no - b["yes"] / yes
        if right > best:
            best, threshold = right, (b["bin"] + 0.5) / STEPS
    verdict = F.coalesce(column(marked), F.when(F.col("log_ratio") >= threshold, "allow").otherwise("block"))
    return scored.withColumn("verdict", verdict).select(*map(column, pages.columns), "host", "path", "rule", "verdict", "log_ratio")
