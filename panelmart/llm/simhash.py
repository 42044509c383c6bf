"""Near-duplicate documents by SimHash fingerprints and a Gray-ordered hierarchical index.

A document's fingerprint holds, for each of 64 bits, whether more than half of its word
shingles' hashes have that bit set. Documents whose fingerprints differ in at most
``max_distance`` bits are linked; linked documents form components.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelmart.llm.common import cut, read_table
from panelmart.llm.components import connected_components

#: Rows under one leaf of the index, and children under one inner node.
LEAF_ROWS = 32
FAN_OUT = 16


def fingerprint(text: str | None, shingle_words: int = 3) -> int:
    """SimHash of a text's word shingles; 0 for null and for texts without a word."""
    data = (text or "").encode("utf-8", "surrogatepass").lower()  # bytes: A-Z only
    words = data.split()  # bytes: exactly space, \t, \n, \v, \f and \r
    if not words:
        return 0
    joined = b" ".join(words)
    digest = xxhash.xxh64_intdigest
    if len(words) <= shingle_words:
        return digest(joined, 42)
    ends = np.cumsum([len(w) + 1 for w in words])
    starts = [0, *(ends[:-shingle_words]).tolist()]
    stops = (ends[shingle_words - 1:] - 1).tolist()
    n = len(starts)
    hashes = np.fromiter((digest(joined[i:j], 42) for i, j in zip(starts, stops, strict=True)),
                         np.uint64, n)
    counts = np.zeros(64, np.int64)
    for at in range(0, n, 1 << 16):
        bits = np.unpackbits(hashes[at:at + (1 << 16)].view(np.uint8).reshape(-1, 8), axis=1,
                             bitorder="little")
        counts += bits.sum(axis=0, dtype=np.int64)
    return int(np.packbits(counts * 2 > n, bitorder="little").view(np.uint64)[0])


def with_fingerprints(docs: DataFrame, shingle_words: int = 3) -> DataFrame:
    """(doc_id, text_key, fp): one row per document; fp is the fingerprint's 64 bits as a signed
    long, text_key a hash that tells texts apart."""
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for b in batches:
            fps = np.array([fingerprint(t, shingle_words) for t in b["text"]], np.uint64)
            yield pd.DataFrame({"doc_id": b["doc_id"], "text_key": b["text_key"], "fp": fps.view(np.int64)})

    return docs.select(F.col("doc_id").cast("long"), F.xxhash64("text").alias("text_key"), "text").mapInPandas(
        run, "doc_id long, text_key long, fp long")


def gray_rank(values: np.ndarray) -> np.ndarray:
    """Position of each 64-bit value in the reflected Gray code's order."""
    rank = values.copy()
    for shift in (1, 2, 4, 8, 16, 32):
        rank ^= rank >> np.uint64(shift)
    return rank


class _Forest:
    """Union-find over the rows of one bucket."""

    def __init__(self, n: int) -> None:
        self.parent = np.arange(n)

    def roots(self) -> np.ndarray:
        while True:
            up = self.parent[self.parent]
            if np.array_equal(up, self.parent):
                return up
            self.parent = up

    def link(self, a: np.ndarray, b: np.ndarray) -> None:
        """Join the components of a[i] and b[i] for every i."""
        while True:
            roots = self.roots()
            x, y = roots[a], roots[b]
            apart = x != y
            if not apart.any():
                return
            np.minimum.at(self.parent, np.maximum(x, y)[apart], np.minimum(x, y)[apart])


def link_bucket(values: np.ndarray, max_distance: int) -> tuple[np.ndarray, np.ndarray]:
    """Index pairs that connect exactly what links within ``max_distance`` bits connect.

    Values sorted by Gray rank are grouped into leaves, leaves into inner nodes. A node keeps
    the bits on which all values below it agree. Two nodes whose agreed bits differ in more
    than ``max_distance`` places hold no link, so the pair is dropped with all below it; so
    is a pair whose values are all in one component already. At most n - 1 pairs come out.
    """
    n = len(values)
    order = np.argsort(gray_rank(values), kind="stable")
    v = values[order]
    forest = _Forest(n)
    starts = np.arange(0, n, LEAF_ROWS)
    ones, zeros = np.bitwise_and.reduceat(v, starts), np.bitwise_and.reduceat(~v, starts)
    levels = [(ones, zeros)]
    while len(levels[-1][0]) > 1:
        ones, zeros = levels[-1]
        at = np.arange(0, len(ones), FAN_OUT)
        levels.append((np.bitwise_and.reduceat(ones, at), np.bitwise_and.reduceat(zeros, at)))

    def below(node: int, depth: int) -> tuple[int, int]:
        width = LEAF_ROWS * FAN_OUT ** depth
        return node * width, min(n, (node + 1) * width)

    stack = [(len(levels) - 1, 0, 0)]
    while stack:
        depth, a, b = stack.pop()
        a0, a1 = below(a, depth)
        b0, b1 = below(b, depth)
        if depth == 0 or n <= 4 * LEAF_ROWS:
            near = np.bitwise_count(v[a0:a1, None] ^ v[None, b0:b1]) <= max_distance
            i, j = np.nonzero(near)
            forest.link(i + a0, j + b0)
            continue
        roots = forest.parent = forest.roots()
        first = roots[a0]
        if (roots[a0:a1] == first).all() and (roots[b0:b1] == first).all():
            continue
        ones, zeros = levels[depth - 1]
        xs = np.arange(a * FAN_OUT, min(len(ones), (a + 1) * FAN_OUT))
        ys = np.arange(b * FAN_OUT, min(len(ones), (b + 1) * FAN_OUT))
        apart = np.bitwise_count((ones[xs][:, None] & zeros[ys]) | (zeros[xs][:, None] & ones[ys]))
        i, j = np.nonzero(apart <= max_distance)
        pairs = [(depth - 1, int(x), int(y)) for x, y in zip(xs[i], ys[j], strict=True) if x <= y]
        stack += sorted(pairs, key=lambda p: p[1] != p[2])[::-1]  # a node with itself first
    roots = forest.roots()
    linked = np.nonzero(roots != np.arange(n))[0]
    return order[linked], order[roots[linked]]


def fingerprint_links(fps: DataFrame, max_distance: int = 3) -> DataFrame:
    """(a, b): links that connect all distinct fingerprints ``fp`` near one another.

    Cut into ``max_distance`` + 1 bands, two near fingerprints agree on a whole band; with
    the rest cut again in the same way, also on a whole part of the rest. So each
    fingerprint goes to one bucket for each choice of band and part, under all the bits of
    both, and near pairs always meet in a bucket. Rows stream through sorted by bucket.
    """
    plans = []
    bands = np.array_split(np.arange(64), max_distance + 1)
    for k, band in enumerate(bands):
        rest = np.concatenate([x for i, x in enumerate(bands) if i != k])
        for part in np.array_split(rest, max_distance + 1):
            mask = sum(1 << int(bit) for bit in [*band, *part])
            plans.append(mask - (1 << 64) if mask >> 63 else mask)
    keys = F.array(*[F.struct(F.lit(i).cast("short").alias("plan"),
                              F.col("fp").bitwiseAND(F.lit(m).cast("long")).alias("bits"))
                     for i, m in enumerate(plans)])
    spread = (fps.select("fp", F.explode(keys).alias("k")).select("k.plan", "k.bits", "fp")
              .repartition("plan", "bits").sortWithinPartitions("plan", "bits"))

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held: list[pd.DataFrame] = []  # of the bucket that may go on in the next batch

        def links(rows: pd.DataFrame) -> pd.DataFrame:
            values = rows["fp"].to_numpy().view(np.uint64)
            plan, bits = rows["plan"].to_numpy(), rows["bits"].to_numpy()
            at = np.flatnonzero(np.r_[True, (plan[1:] != plan[:-1]) | (bits[1:] != bits[:-1])])
            size = np.diff(np.r_[at, len(values)])
            two = at[size == 2]
            near = two[np.bitwise_count(values[two] ^ values[two + 1]) <= max_distance]
            a, b = [values[near]], [values[near + 1]]
            for i, n in zip(at[size > 2], size[size > 2], strict=True):
                group = values[i:i + n]
                x, y = link_bucket(group, max_distance)
                a.append(group[x])
                b.append(group[y])
            return pd.DataFrame({"a": np.concatenate(a).view(np.int64),
                                 "b": np.concatenate(b).view(np.int64)})

        for batch in batches:
            if not len(batch):
                continue
            last = batch.iloc[-1]
            open_ = (batch["plan"] == last["plan"]) & (batch["bits"] == last["bits"])
            if open_.all() and held and (held[0]["bits"].iloc[0] == last["bits"]) \
                    and (held[0]["plan"].iloc[0] == last["plan"]):
                held.append(batch)
                continue
            yield links(pd.concat([*held, batch[~open_]]))
            held = [batch[open_]]
        if held:
            yield links(pd.concat(held))

    return spread.mapInPandas(run, "a long, b long")


def _groups(prints: DataFrame, max_distance: int) -> DataFrame:
    """(fp, root): each distinct fingerprint with one that stands for its component."""
    distinct = cut(prints.select("fp").distinct())
    roots = connected_components(fingerprint_links(distinct, max_distance), "a", "b")
    return distinct.join(roots, distinct["fp"] == roots["node"], "left").select("fp", F.coalesce("root", "fp").alias("root"))


def near_duplicates(docs: DataFrame, shingle_words: int = 3, max_distance: int = 3) -> DataFrame:
    """(doc_id, fp, component_id) for every document.

    ``component_id`` is the smallest doc_id that links reach, the document itself included.
    Texts without a word, null ones too, have fingerprint 0 and link like any other. Equal
    fingerprints are collapsed before the search, so thousands of copies cost one entry.
    Rows with a null doc_id never name a component unless it has no other rows (then null).
    """
    prints = cut(with_fingerprints(docs, shingle_words))
    grouped = _groups(prints, max_distance).join(prints.groupBy("fp").agg(F.min("doc_id").alias("first_id")), "fp")
    lowest = grouped.groupBy("root").agg(F.min("first_id").alias("component_id"))
    named = grouped.join(lowest, "root").select("fp", "component_id")
    return prints.join(named, "fp").select("doc_id", "fp", "component_id")


def keep_one_per_group(docs: DataFrame, shingle_words: int = 3, max_distance: int = 3) -> DataFrame:
    """The documents without near duplicates, columns unchanged.

    Of each component one row stays: that of the smallest doc_id, null last. Different texts
    may share a doc_id; each counts for its own component.
    """
    prints = cut(with_fingerprints(docs, shingle_words))
    first = F.min(F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "text_key"))
    firsts = prints.groupBy("fp").agg(first.alias("first"))
    kept = (_groups(prints, max_distance).join(firsts, "fp").groupBy("root").agg(F.min("first").alias("first"))
            .select(F.col("first.doc_id").alias("kept_id"), F.col("first.text_key").alias("kept_key")))
    rows = docs.select(F.struct("*").alias("document"), F.col("doc_id").cast("long").alias("id"), F.xxhash64("text").alias("key"))
    named = rows.join(kept, (F.col("key") == F.col("kept_key")) & F.col("id").eqNullSafe(F.col("kept_id")), "left_semi")
    return named.dropDuplicates(["id", "key"]).select("document.*")


def simhash_components(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Near-duplicate components of all documents, fingerprints in hexadecimal."""
    found = near_duplicates(read_table(spark, tables_dir, "documents"))
    return found.select("doc_id", F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"),
                        "component_id")
