"""Quality rules: repetition and length limits, then likeness to trusted text.

Likeness is a log-likelihood ratio between two multinomials over hashed n-grams: one of
trusted documents, one of the whole corpus. The n-grams are pairs of neighbouring words'
last two characters: they tell flowing text from lists, shouting and symbol noise in any
language, and stay frequent enough to count. Only built-in column functions are used.
"""

from __future__ import annotations

import math
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from panelmart.llm.common import broadcast_if_small, read_table

SPACES = " \t\n\x0b\f\r"
SYMBOLS = "#*$%&|<>"
WINDOW = 8


def _words(text: Column) -> Column:
    return F.array_remove(F.split(F.translate(text, SPACES, " " * len(SPACES)), " "), "")


def _pairs(values: Column, distance: int, merge: Callable[[Column, Column], Column]) -> Column:
    """merge(value, the value ``distance`` places on) for all values that have such a partner."""
    n = F.greatest(F.size(values) - distance, F.lit(0))
    return F.zip_with(F.slice(values, F.lit(1), n), F.slice(values, F.lit(1 + distance), n), merge)


def _endings(words: Column) -> Column:
    return F.transform(words, lambda w: F.substring(w, -2, 2))


def _grams(endings: Column, buckets: int) -> Column:
    """Hash bucket of every pair of neighbouring words' endings; ``buckets`` is a power of 2."""
    return _pairs(endings, 1, lambda a, b: F.hash(a, b).bitwiseAND(F.lit(buckets - 1)))


def likeness_weights(docs: DataFrame, trusted_ids: DataFrame, buckets: int = 1 << 14) -> list[float]:
    """Log-likelihood ratio of each bucket: trusted documents against all of ``docs``.

    Counts cover every document and every one of ``trusted_ids`` (column doc_id). All documents are
    counted where they are read. The trusted ones are picked by their ids, which Spark sends to the
    documents if they are few million at most; beyond that both sides are shuffled. One n-gram is
    added to both sides, so rare buckets weigh almost nothing.
    """
    trusted = broadcast_if_small(trusted_ids.select("doc_id").distinct(), 4_000_000)

    def counts(rows: DataFrame, name: str) -> DataFrame:
        ends = rows.select(_endings(_words(F.coalesce("text", F.lit("")))).alias("ends"))
        # outer, as a plain explode would first work out all n-grams to drop texts without any
        return (ends.select(F.explode_outer(_grams(F.col("ends"), buckets)).alias("bucket"))
                .where("bucket is not null").groupBy("bucket").agg(F.count("*").alias(name)))

    shares = (counts(docs, "n").join(counts(docs.join(trusted, "doc_id", "left_semi"), "t"), "bucket", "left")
              .fillna(0, "t").collect())  # one row per bucket at most
    n, t = sum(r["n"] for r in shares) or 1, sum(r["t"] for r in shares)
    weights = [0.0] * buckets
    for r in shares:
        weights[r["bucket"]] = math.log((r["t"] + 1) / (r["n"] / n * t + 1))
    return weights


def with_rules(docs: DataFrame, weights: list[float], min_likeness: float = -0.2, min_words: int = 20,
               max_repeat_percent: int = 30) -> DataFrame:
    """``docs`` plus n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words, base_failed,
    likeness and kept.

    Null texts have no words and fail the base rules, as do all texts under ``min_words``
    words or with more than ``max_repeat_percent`` % of their words in repeated 8-word
    windows. Of the others those with a mean n-gram weight of ``min_likeness`` or more stay.
    """
    text = F.coalesce("text", F.lit(""))
    table = F.split(F.lit(",".join(map(repr, weights))), ",").cast("array<double>")
    lines = F.filter(F.split(text, "\n"), lambda x: F.translate(x, SPACES, "") != "")
    own = docs.columns
    rows = docs.withColumns({"_words": _words(text), "_lines": lines})
    n = F.size("_words")
    # the hash of 8 words is made from those of two halves, and so on down to one word
    rows = rows.withColumns({"_ends": _endings(F.col("_words")), "_hashes": F.transform("_words", lambda w: F.xxhash64(w))})
    for half in (1, 2, 4):
        rows = rows.withColumn("_hashes", _pairs(F.col("_hashes"), half, lambda a, b: F.xxhash64(a, b)))
    order = F.when(F.size(F.array_distinct("_hashes")) < F.size("_hashes"), F.sort_array(
        F.transform("_hashes", lambda h, i: F.struct(h.alias("h"), i.alias("i")))))
    rows = rows.withColumn("_order", order)
    twice = F.filter("_order", lambda x, i: (x["h"] == F.get("_order", i - 1)["h"]) | (x["h"] == F.get("_order", i + 1)["h"]))
    spots = F.sort_array(F.transform(twice, lambda x: x["i"]))
    covered = F.aggregate(spots, F.struct(F.lit(-WINDOW).alias("last"), F.lit(0).alias("n")),
                          lambda a, i: F.struct(i.alias("last"), (a["n"] + F.least(F.lit(WINDOW), i - a["last"])).alias("n")),
                          lambda a: a["n"])
    grams = _grams(F.col("_ends"), len(weights))
    total = F.aggregate(grams, F.lit(0.0), lambda s, g: s + F.get(table, g))
    judged = F.struct(
        n.cast("long").alias("n_words"),
        F.length(F.translate(text, SPACES, "")).cast("long").alias("word_chars"),
        (F.length(text) - F.length(F.translate(text, SYMBOLS, ""))).cast("long").alias("n_symbols"),
        (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long").alias("n_dup_lines"),
        F.coalesce(covered, F.lit(0)).cast("long").alias("n_repeat_words"),
        (total / F.greatest(n - 1, F.lit(1))).alias("likeness"))
    # a later filter on these columns stops at the explode; pushed below it, it would repeat
    # every expression it depends on many times over
    rows = rows.select(*own, F.explode(F.array(judged)).alias("_judged")).select(*own, "_judged.*")
    failed = (F.col("n_words") < min_words) | (100 * F.col("n_repeat_words") > max_repeat_percent * F.col("n_words"))
    return (rows.withColumn("base_failed", failed)
            .withColumn("kept", ~F.col("base_failed") & (F.col("likeness") >= min_likeness)))


def trusted_documents(labels: DataFrame) -> DataFrame:
    """doc_id of all documents labelled as good."""
    return labels.where("quality = 1 and doc_id is not null").select("doc_id").distinct()


def judge_documents(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``docs`` with the rules' columns, trusted text taken from ``labels``."""
    weights = likeness_weights(docs, trusted_documents(labels))
    return with_rules(docs, weights)


def kept_documents(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The documents that the rules keep, columns unchanged whatever their names."""
    rows = docs.select("doc_id", "text", F.struct("*").alias("document"))
    return judge_documents(rows, labels).where("kept").select("document.*")


def document_quality_rules(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rule counts and verdict of every document."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    judged = judge_documents(docs, read_table(spark, tables_dir, "labels"))
    return judged.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                         "base_failed", "kept", "likeness")
