"""Training documents that contain test items, copied or edited.

Local alignment (Smith-Waterman, by words) of a passage with an item scores it, so that
changed, added and lost words count for what they are. Only passages that share enough of the
item's rare word pairs are aligned; how many are enough follows from the score, so no copy that
reaches it is missed.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelmart.llm.common import read_table

WORD = re.compile(r"\w+")
#: Test items are searched in blocks of about this many characters, the most that tasks get.
BLOCK_CHARS = 16_000_000
#: Rare pairs that a passage must share with an item before they are aligned, in short items fewer.
SEEDS = 4


class Items(NamedTuple):
    """A block of test items as the tasks use it."""

    ids: list[int]
    vocabulary: dict[str, int]  # from 1; 0 stands for all other words
    words: list[np.ndarray]
    enough: np.ndarray  # rare pairs of each item that any copy of it shares
    pairs: np.ndarray  # sorted distinct codes of all rare pairs
    first: np.ndarray  # where the owners of each pair start, and the end of the last ones
    owners: np.ndarray  # the items that hold each pair


def _near_pairs(words: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Pairs of known words that are neighbours or have one word between them: places and codes."""
    places, codes = [], []
    for step in (1, 2):
        a, b = words[:-step], words[step:]
        at = np.flatnonzero((a > 0) & (b > 0))
        places.append(at)
        codes.append(a[at] * size + b[at])
    return np.concatenate(places), np.concatenate(codes)


def _index(rows: list, min_score: float = 0.5) -> Items:
    """The items, and which of them hold each of their rare near word pairs.

    An alignment of m common words and e edits scores m - e/2. At most e/2 of its m - 1 steps
    from one common word to the next have two edits or more between them, so a score of s
    leaves s - 1 steps with one edit or none, each a near pair on both sides. Of these, all but
    ``SEEDS`` may be left out: each item leaves out its most common pairs, those that most items
    hold, as long as they occur in it no more often than that.
    """
    vocabulary: dict[str, int] = {}
    words = [np.array([vocabulary.setdefault(w, len(vocabulary) + 1) for w in WORD.findall((r["text"] or "").lower())],
                      np.int64) for r in rows]
    seen = [np.unique(_near_pairs(w, len(vocabulary) + 1)[1], return_counts=True) for w in words]
    known, items_with = np.unique(np.concatenate([np.zeros(0, np.int64), *(c for c, _ in seen)]), return_counts=True)
    held, enough = [], []
    for w, (codes, times) in zip(words, seen, strict=True):
        shared = max(1, int(np.ceil(min_score * len(w) - 1e-9)) - 1)
        common = np.argsort(-items_with[np.searchsorted(known, codes)], kind="stable")
        left_out = np.cumsum(times[common])
        n = int(np.searchsorted(left_out, max(0, shared - SEEDS), "right"))
        held.append(codes[common[n:]])
        enough.append(shared - (int(left_out[n - 1]) if n else 0))
    codes = np.concatenate([np.zeros(0, np.int64), *held])
    order = np.argsort(codes, kind="stable")
    pairs, first = np.unique(codes[order], return_index=True)
    owners = np.repeat(np.arange(len(words), dtype=np.int32), [len(h) for h in held])[order]
    return Items([r["item_id"] for r in rows], vocabulary, words, np.array(enough, np.int64), pairs, np.append(first, len(codes)), owners)


def _document_words(text: str | None, vocabulary: dict[str, int]) -> np.ndarray:
    get = vocabulary.get
    return np.array([get(w, 0) for w in WORD.findall((text or "").lower())], np.int64)


def _shared_pairs(words: np.ndarray, items: Items) -> np.ndarray:
    """Sorted ``item << 32 | place`` of every place in ``words`` where a pair of the item starts."""
    at, codes = _near_pairs(words, len(items.vocabulary) + 1)
    if not len(codes) or not len(items.pairs):
        return np.zeros(0, np.int64)
    which = np.minimum(np.searchsorted(items.pairs, codes), len(items.pairs) - 1)
    found = items.pairs[which] == codes
    at, which = at[found], which[found]
    times = items.first[which + 1] - items.first[which]
    ends = np.cumsum(times)
    owner = np.repeat(items.first[which] - ends + times, times) + np.arange(times.sum())
    return np.unique(items.owners[owner].astype(np.int64) << 32 | np.repeat(at, times))


def align(passage: np.ndarray, item: np.ndarray) -> tuple[int, int]:
    """Best local alignment of two word sequences: (score, last passage word in it).

    A common word scores 1; a word that differs, or stands on one side alone, costs 1/2. The
    score is doubled to stay whole.
    """
    steps = np.arange(len(passage) + 1)
    row = np.zeros(len(passage) + 1, np.int64)
    best, end = 0, 0
    for word in item:
        new = np.zeros_like(row)
        new[1:] = np.maximum(0, row[:-1] + np.where((passage == word) & (word > 0), 2, -1))
        new = np.maximum(new, row - 1)
        row = np.maximum.accumulate(new + steps) - steps  # gaps along the passage
        top = int(row.argmax())
        if row[top] > best:
            best, end = int(row[top]), top
    return best, end


def contaminated(docs: DataFrame, benchmark: DataFrame, min_score: float = 0.5, min_words: int = 8) -> DataFrame:
    """(doc_id, item_id, score, last_word): test items found in documents.

    ``score`` is the alignment's share of the best possible one, an exact copy of the whole
    item having 1; pairs of ``min_score`` or more are returned, one row per document row and
    item. Items under ``min_words`` words are too short to tell and are never found; null and
    empty texts hold nothing. The items go to the tasks in blocks of bounded size.
    """
    spark = docs.sparkSession
    chars = benchmark.agg(F.sum(F.length("text"))).first()[0] or 0
    blocks = 1 + chars // BLOCK_CHARS
    found = None
    for k in range(blocks):
        rows = benchmark.where(F.pmod(F.xxhash64("text"), F.lit(blocks)) == k).select("item_id", "text").distinct().collect()
        part = _search(docs, _index([r for r in rows if len(WORD.findall(r["text"] or "")) >= min_words], min_score), min_score)
        found = part if found is None else found.unionByName(part)
    return found if found is not None else spark.createDataFrame([], SCHEMA)


SCHEMA = "doc_id long, item_id long, score double, last_word long"


def _search(docs: DataFrame, items: Items, min_score: float) -> DataFrame:
    """Pairs of one block of items.

    With n words in the item, an alignment of m common words and e edits that scores s covers at
    most m + e <= 3n - 2s words of the document.
    """
    lengths = np.array([len(w) for w in items.words], np.int64)
    reach = np.ceil((3 - 2 * min_score) * lengths).astype(np.int64)

    def leaks(text: str | None) -> Iterator[tuple[int, float, int]]:
        words = _document_words(text, items.vocabulary)
        shared = _shared_pairs(words, items)
        item = shared >> 32
        last = np.arange(len(shared)) + items.enough[item] - 1
        inside = np.flatnonzero(last < len(shared))
        starts = shared[inside[shared[last[inside]] - shared[inside] <= reach[item[inside]]]]
        passages: dict[int, list[list[int]]] = defaultdict(list)
        for k, place in zip((starts >> 32).tolist(), (starts & 0xFFFFFFFF).tolist(), strict=True):
            begin, end = max(0, place - int(reach[k])), place + int(reach[k]) + 1
            if passages[k] and begin <= passages[k][-1][1]:
                passages[k][-1][1] = end
            else:
                passages[k].append([begin, end])
        for k, parts in passages.items():
            best, at = 0, 0
            for begin, end in parts:
                if np.isin(items.words[k], words[begin:end]).sum() < min_score * lengths[k]:
                    continue  # too few common words for the score
                score, last_word = align(words[begin:end], items.words[k])
                if score > best:
                    best, at = score, begin + last_word
            if best >= min_score * 2 * lengths[k]:
                yield items.ids[k], best / (2 * int(lengths[k])), at

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for b in batches:
            rows = [(d, *x) for d, t in zip(b["doc_id"], b["text"], strict=True) for x in leaks(t)]
            yield pd.DataFrame(rows, columns=["doc_id", "item_id", "score", "last_word"]).astype(
                {"doc_id": "Int64", "item_id": "Int64", "score": float, "last_word": "int64"})

    return docs.select(F.col("doc_id").cast("long"), "text").mapInPandas(run, SCHEMA)


def without_test_items(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents in which no test item is found, columns unchanged.

    Verdicts follow the text, so rows with null or repeated doc_ids are judged like any other.
    """
    key = F.xxhash64("text")
    hit = contaminated(docs.select(key.alias("doc_id"), "text"), benchmark).select(F.col("doc_id").alias("found")).distinct()
    rows = docs.select(F.struct("*").alias("document"), key.alias("key"))
    return rows.join(hit, F.col("key") == F.col("found"), "left_anti").select("document.*")


def benchmark_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents that contain an item of the benchmark, with the item and its score."""
    return contaminated(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark"))
