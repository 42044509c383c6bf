"""Quality classifier: boosted trees over statistics of the whole text."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from panelmart.llm.boosted_trees import Forest, train
from panelmart.llm.common import read_table

#: Labelled documents that a classifier is fitted on at most, those with the lowest hash.
FIT_DOCS = 20_000


def fold(folds: int) -> Column:
    """The document's fold: CRC-32 of its doc_id as text, modulo ``folds``; null without one."""
    return F.crc32(F.col("doc_id").cast("string")) % folds


def fitting_sample(docs: DataFrame, labels: DataFrame, label: str, train_rows: Column, most: int = FIT_DOCS) -> DataFrame:
    """(doc_id, text, label) of at most ``most`` labelled documents; repeated labels count once."""
    chosen = (labels.where(train_rows & F.col(label).isNotNull()).groupBy(F.col("doc_id").alias("of"))
              .agg(F.max(label).alias("label")).orderBy(F.xxhash64("of"), "of").limit(most))
    return docs.join(F.broadcast(chosen), F.col("doc_id") == F.col("of")).select("doc_id", "text", "label")


def text_statistics(text: str | None) -> list[float]:
    """Shares of kinds of characters, word lengths and repetition; all 0 for an empty text."""
    words = (text or "").split()
    if not words:
        return [0.0] * 12
    data = text.encode("utf-8", "replace")
    kinds = np.bincount(np.frombuffer(data, np.uint8), minlength=256)
    upper, lower = kinds[65:91].sum(), kinds[97:123].sum()
    n, size = len(words), len(data)
    marks = kinds[[35, 36, 37, 38, 42, 60, 62]].sum()
    lines = text.split("\n")
    return [np.log1p(n), size / n, len(set(words)) / n, upper / (upper + lower + 1), kinds[48:58].sum() / size,
            marks / n, kinds[33] / n, kinds[124] / n, (kinds[46] + kinds[44]) / n, len(lines) / n,
            sum(a == b for a, b in zip(words, words[1:], strict=False)) / n, len(set(lines)) / len(lines)]


def fit_quality(docs: DataFrame, labels: DataFrame, train_rows: Column) -> Forest:
    """Trees fitted on the statistics of a bounded sample of labelled documents."""
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for b in batches:
            yield pd.DataFrame({"doc_id": b["doc_id"], "label": b["label"], "x": [text_statistics(t) for t in b["text"]]})

    rows = fitting_sample(docs, labels, "quality", train_rows).mapInPandas(run, "doc_id long, label int, x array<double>").collect()
    rows.sort(key=lambda r: (r["doc_id"], r["x"]))
    return train(np.array([r["x"] for r in rows]).reshape(-1, 12), np.array([r["label"] for r in rows], float))


def score_quality(docs: DataFrame, forest: Forest) -> DataFrame:
    """(doc_id, score) for every row; null and empty texts get the score of an empty text."""
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for b in batches:
            x = np.array([text_statistics(t) for t in b["text"]]).reshape(-1, 12)
            yield pd.DataFrame({"doc_id": b["doc_id"], "score": forest.predict(x)})

    return docs.select(F.col("doc_id").cast("long"), "text").mapInPandas(run, "doc_id long, score double")


def document_quality_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality score of every document from a model that never saw the held-out fold's labels."""
    docs = read_table(spark, tables_dir, "documents")
    forest = fit_quality(docs, read_table(spark, tables_dir, "labels"), fold(4) != 2)
    return score_quality(docs, forest).select(
        "doc_id", F.coalesce(fold(4) == 2, F.lit(False)).alias("held_out"), "score",
        (F.col("score") >= 0.7).cast("int").alias("predicted"))
