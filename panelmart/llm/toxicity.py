"""Toxicity scores from a learned lexicon, misspellings of it, and the words around each hit."""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from panelmart.llm.boosted_trees import Forest, train
from panelmart.llm.common import cut, read_table
from panelmart.llm.quality_model import fitting_sample, fold

TOKEN = re.compile(r"\w+|[\"“”„«»]")
QUOTES = frozenset("\"“”„«»")
MARK = re.compile(r"[\"“”„«»]")
#: A quotation: it opens before a word and closes behind one, on one line. A mark without a partner,
#: such as an inch sign, belongs to none.
QUOTATION = re.compile(r"(?<!\w)[\"“”„«»](?=\S)[^\"“”„«»\n]{1,1000}(?<=\S)[\"“”„«»](?!\w)")
STEM_LENGTHS = (4, 5, 6, 7)
WINDOW = 12
FEATURES = 10


def learn_lexicon(sample: DataFrame, least_weight: float = 1.0) -> dict[str, float]:
    """Terms that mark toxic text: whole words, and stems written with a final ``*``.

    A term's weight is the log-odds of meeting it in toxic documents against others, less a
    margin for terms seen in few toxic documents; terms under ``least_weight`` are left out.
    """
    words = F.array_distinct(F.regexp_extract_all(F.lower("text"), F.lit(r"(?U)\w+"), 0))
    def stems_of(n: int) -> Column:
        return F.transform(F.filter("w", lambda w: F.length(w) >= n), lambda w: F.concat(F.substring(w, 1, n), F.lit("*")))

    stems = F.flatten(F.array(*map(stems_of, STEM_LENGTHS)))
    terms = (sample.where("text is not null").select("label", words.alias("w"))
             .select("label", F.explode(F.array_distinct(F.concat("w", stems))).alias("term")))
    totals = sample.agg(F.sum("label"), F.count("*")).first()
    toxic, other = totals[0] or 0, totals[1] - (totals[0] or 0)
    a, b = F.col("a"), F.col("n") - F.col("a")
    weight = F.log((a + 0.5) / (toxic + 1)) - F.log((b + 0.5) / (other + 1)) - 2 / F.sqrt(a)
    found = (terms.groupBy("term").agg(F.sum("label").alias("a"), F.count("*").alias("n")).where("a >= 4")
             .select("term", weight.alias("weight")).where(F.col("weight") >= least_weight))
    return {r["term"]: r["weight"] for r in found.collect()}  # at most a quarter of the sample's toxic terms


def without_stray_marks(text: str) -> str:
    """``text`` with a space for every quotation mark outside ``QUOTATION``."""
    out, at = [], 0
    for m in QUOTATION.finditer(text):
        out += MARK.sub(" ", text[at:m.start()]), m[0]
        at = m.end()
    return "".join([*out, MARK.sub(" ", text[at:])])


class Lexicon:
    """Looks words up in a trie, exactly or with one letter changed, added, lost or swapped."""

    def __init__(self, weights: dict[str, float], least_fuzzy: int = 5, remembered: int = 400_000) -> None:
        self.weights, self.remembered = weights, remembered
        self.trie: dict = {}
        self.shortened: set[str] = set()  # the trie's terms, whole and with any one letter left out
        for term in weights:
            if len(term) >= least_fuzzy and not term.endswith("*"):
                node = self.trie
                for letter in term:
                    node = node.setdefault(letter, {})
                node[""] = term
                self.shortened |= {term, *[term[:i] + term[i + 1:] for i in range(len(term))]}
        self.lengths = range(min(map(len, self.shortened), default=0), max(map(len, self.shortened), default=-1) + 2)
        self.known: dict[str, tuple[int, float] | None] = {}

    def look_up(self, words: list[str]) -> list[tuple[int, tuple[int, float]]]:
        """(place, what ``find`` says) of every hit among the words."""
        new = set(words).difference(self.known)
        if len(self.known) + len(new) > self.remembered:
            self.known.clear()
            new = set(words)
        for word in new:
            self.known[word] = self.find(word)
        return [(i, h) for i, h in enumerate(map(self.known.get, words)) if h]

    def find(self, word: str) -> tuple[int, float] | None:
        """(kind, weight) with kind 0 for a term, 1 for a misspelled one, 2 for a stem."""
        if word in self.weights:
            return 0, self.weights[word]
        fuzzy = self.misspelled(word)
        if fuzzy:
            return 1, self.weights[fuzzy]
        stem = max((self.weights.get(word[:n] + "*", 0.0) for n in STEM_LENGTHS if n <= len(word)), default=0.0)
        return (2, stem) if stem else None

    def misspelled(self, word: str) -> str | None:
        """A term at edit distance 1, swapped neighbours included; of several the one of most weight.

        Runs the Levenshtein automaton of ``word`` along the trie. Its states are places in
        the word, each with or without an edit spent; a branch ends when no state is left.
        """
        n = len(word)
        near = self.shortened
        if n not in self.lengths or word not in near and not any(word[:i] + word[i + 1:] in near for i in range(n)):
            return None  # spares most words the walk: no one edit leads to a term from here
        found = []
        stack = [(self.trie, frozenset({(0, 0, "")}))]
        while stack:
            node, states = stack.pop()
            if "" in node and any(not due and n - at + spent <= 1 for at, spent, due in states):
                found.append(node[""])
            for letter, below in node.items():
                if letter:
                    after = set()
                    for at, spent, due in states:
                        here = word[at:at + 1]
                        if due:  # second letter of a swap
                            if letter == due:
                                after.add((at + 2, 1, ""))
                            continue
                        if here == letter:
                            after.add((at + 1, spent, ""))
                        if not spent:
                            after.add((at, 1, ""))
                            if here:
                                after.add((at + 1, 1, ""))
                            if word[at + 1:at + 2] == letter:
                                after |= {(at + 2, 1, ""), (at, 1, here)}
                    if after:
                        stack.append((below, frozenset(after)))
        return max(found, key=lambda term: (self.weights[term], term), default=None)

    def features(self, text: str | None) -> list[float]:
        """What the model sees of a text; all 0 without a hit.

        Windows of 12 words sum the weights of their hits; hits between quotation marks are
        counted apart, as a text may quote abuse without being abusive.
        """
        tokens = TOKEN.findall((text or "").lower())
        hits = self.look_up(tokens)
        if not hits:
            return [0.0] * FEATURES
        if not QUOTES.isdisjoint(tokens):
            tokens = TOKEN.findall(without_stray_marks(text.lower()))
            hits = self.look_up(tokens)
        marks = np.array([i for i, t in enumerate(tokens) if t in QUOTES], np.int64)
        at = np.array([i for i, _ in hits])
        kind, weight = np.array([h[0] for _, h in hits]), np.array([h[1] for _, h in hits])
        quoted = np.searchsorted(marks, at) % 2 == 1
        sums = np.r_[0.0, np.cumsum(weight)]
        around = sums[np.searchsorted(at, at + WINDOW)] - sums[:-1]
        own, stems = (kind < 2) & ~quoted, (kind == 2) & ~quoted
        n = len(tokens)
        return [float((kind[own] == 0).sum()), float((kind[own] == 1).sum()), float(weight[own].max(initial=0)),
                float(len({tokens[i] for i in at[own]})), float(weight[stems].sum()), float(weight[stems].sum() / n),
                float(weight[stems].max(initial=0)), float(around[~quoted].max(initial=0)), float(quoted.sum()), float(weight[own].sum() / n)]


def _featured(docs: DataFrame, lexicon: dict[str, float]) -> DataFrame:
    """``docs`` (doc_id, text, label) with features ``x`` in the text's place."""
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        look = Lexicon(lexicon)
        for b in batches:
            yield pd.DataFrame({"doc_id": b["doc_id"], "label": b["label"], "x": [look.features(t) for t in b["text"]]})

    return docs.mapInPandas(run, "doc_id long, label int, x array<double>")


def fit_toxicity(docs: DataFrame, labels: DataFrame, train_rows: Column) -> tuple[dict[str, float], Forest]:
    """Lexicon and model from a bounded sample of labelled documents.

    The lexicon is learned from one half of the sample and the model from the other, so that
    the model sees the lexicon's hits as they occur in new text.
    """
    sample = cut(fitting_sample(docs, labels, "toxic", train_rows))
    half = F.pmod(F.xxhash64(F.lit("half"), "doc_id"), F.lit(2)) == 0
    lexicon = learn_lexicon(sample.where(half))
    rows = _featured(sample.where(~half), lexicon).collect()
    rows.sort(key=lambda r: (r["doc_id"], r["x"]))
    x = np.array([r["x"] for r in rows]).reshape(-1, FEATURES)
    return lexicon, train(x, np.array([r["label"] for r in rows], float))


def score_toxicity(docs: DataFrame, lexicon: dict[str, float], forest: Forest) -> DataFrame:
    """(doc_id, score) for every row; null and empty texts score like a text without a hit."""
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        look = Lexicon(lexicon)
        for b in batches:
            x = np.array([look.features(t) for t in b["text"]]).reshape(-1, FEATURES)
            yield pd.DataFrame({"doc_id": b["doc_id"], "score": forest.predict(x)})

    return docs.select(F.col("doc_id").cast("long"), "text").mapInPandas(run, "doc_id long, score double")


def document_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity score of every document from a model that never saw the held-out fold's labels."""
    docs = read_table(spark, tables_dir, "documents")
    lexicon, forest = fit_toxicity(docs, read_table(spark, tables_dir, "labels"), fold(5) != 0)
    return score_toxicity(docs, lexicon, forest).select(
        "doc_id", F.coalesce(fold(5) == 0, F.lit(False)).alias("held_out"), "score",
        (F.col("score") >= 0.5).cast("int").alias("predicted"))
