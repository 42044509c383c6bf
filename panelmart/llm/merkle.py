"""A dataset manifest: one hash tree per language, all joined under one root.

Anyone who knows the root can check a single document with a proof of a few dozen digests.
Trees are binary. Only every eighth level is stored, as groups of up to 256 neighbouring nodes
with a common ancestor; proofs need the levels between, and those are worked out again from
each group and dropped. So the stored inner nodes take under a hundredth of the leaves' space.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from hashlib import sha256

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from panelmart.llm.common import broadcast_if_small, cut
from panelmart.operators.sequence import dense_sequence
from panelmart.sources.workspace import run_folder

#: Levels of a tree from one stored level to the next.
SPAN = 8
#: What a document's leaf covers, in this order.
LEAF_COLUMNS = ("doc_id", "source", "lang", "n_chars", "text")
LEFT, RIGHT = "<", ">"  # where a proof's digest stands; an only child's step is an empty text


def leaf_digest(*values: Column | str) -> Column:
    """SHA-256 of all values: each ``-`` if null, else its length in bytes, ``:`` and its text."""
    texts = [(F.col(v) if isinstance(v, str) else v).cast("string") for v in values]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-"))
                             for t in texts]), 256)


def folded_root(leaf: Column | str, proof: Column | str) -> Column:
    """The root that follows from a leaf and its proof; it equals the manifest's if the leaf is unchanged."""
    def up(digest: Column, step: Column) -> Column:
        other = F.substring(step, 2, 64)
        return F.sha2(F.when(step.startswith(LEFT), F.concat(other, digest)).otherwise(F.concat(digest, other)), 256)
    return F.aggregate(proof, F.col(leaf) if isinstance(leaf, str) else leaf, up)


def proof_digest(proof: Column | str) -> Column:
    """SHA-256 of a proof's digests, from leaf to root."""
    return F.sha2(F.array_join(F.transform(proof, lambda step: F.substring(step, 2, 64)), ""), 256)


def _subtree(digests: Sequence[str], n: int, span: int) -> list[Sequence[str]]:
    """All levels over neighbouring nodes of a level with ``n`` nodes, up to the next stored
    level or the tree's root."""
    levels = [digests]
    for _ in range(min(span, (n - 1).bit_length())):
        row = levels[-1]
        levels.append([sha256("".join(row[i:i + 2]).encode()).hexdigest() for i in range(0, len(row), 2)])
    return levels


def _siblings(levels: list[Sequence[str]], i: int) -> list[str]:
    steps = []
    for row in levels[:-1]:
        steps.append(LEFT + row[i - 1] if i % 2 else RIGHT + row[i + 1] if i + 1 < len(row) else "")
        i //= 2
    return steps


def _tops(span: int):
    @F.pandas_udf("string")
    def tops(digests: pd.Series, n: pd.Series) -> pd.Series:
        return pd.Series([_subtree(d, int(k), span)[-1][0] for d, k in zip(digests, n, strict=True)], dtype=object)
    return tops


def _steps(span: int):
    @F.pandas_udf("array<array<string>>")
    def steps(digests: pd.Series, n: pd.Series) -> pd.Series:
        out = []
        for d, k in zip(digests, n, strict=True):
            levels = _subtree(d, int(k), span)
            out.append([_siblings(levels, i) for i in range(len(d))])
        return pd.Series(out, dtype=object)
    return steps


@dataclass
class Forest:
    """Stored levels of many trees, leaves first, and the trees' roots.

    A level's rows are groups: ``tree``, ``up`` (the place of their common ancestor), ``n`` (nodes
    of the tree on this level) and ``nodes``. ``roots`` has ``tree``, ``digest`` and the number of
    the ``level`` whose one group leads to the root.
    """

    levels: list[DataFrame]
    roots: DataFrame
    span: int

    def proofs(self, above: DataFrame) -> DataFrame:
        """Every leaf with its ``proof``. ``above`` continues the proofs of each ``tree`` (column
        ``above``); its other columns go to all leaves of the tree."""
        context = [c for c in above.columns if c not in ("tree", "above")]
        ended = self.roots.select("tree", "level").join(above, "tree")
        nodes = None
        for k in reversed(range(len(self.levels))):
            parents = ended.where(F.col("level") == k).select("tree", F.lit(0).cast("long").alias("up"), "above", *context)
            if nodes is not None:
                parents = parents.unionByName(nodes.select("tree", F.col("pos").alias("up"), F.col("proof").alias("above"), *context))
            groups = self.levels[k].join(parents, ["tree", "up"])
            nodes = (groups.withColumn("steps", _steps(self.span)(F.col("nodes.digest"), F.col("n")))
                     .select("tree", "above", *context, F.explode(F.arrays_zip("nodes", "steps")).alias("x"))
                     .select("tree", *context, "x.nodes.*", F.concat("x.steps", "above").alias("proof")))
        return nodes


def build_forest(nodes: DataFrame, folder: str, span: int = SPAN) -> Forest:
    """Store trees over ``nodes``: ``tree``, ``pos`` (from 0), ``n`` (leaves of the tree), ``digest`` and
    any columns to keep with the leaves. ``folder`` must be new and shared."""
    spark = nodes.sparkSession
    levels, roots = [], None
    while True:
        path = f"{folder}/level={len(levels)}"
        items = [c for c in nodes.columns if c not in ("tree", "n")]
        (nodes.groupBy("tree", F.shiftright("pos", span).alias("up"))
         .agg(F.max("n").alias("n"), F.sort_array(F.collect_list(F.struct("pos", *[c for c in items if c != "pos"]))).alias("nodes"))
         .write.parquet(path))
        levels.append(spark.read.parquet(path))
        tops = cut(levels[-1].select("tree", F.col("up").alias("pos"), F.ceil(F.col("n") / (1 << span)).alias("n"),
                                     _tops(span)(F.col("nodes.digest"), F.col("n")).alias("digest")))
        ended = tops.where("n = 1").select("tree", "digest", F.lit(len(levels) - 1).alias("level"))
        roots = ended if roots is None else roots.unionByName(ended)
        nodes = tops.where("n > 1")
        if nodes.isEmpty():
            return Forest(levels, roots, span)


def prove_documents(docs: DataFrame, keep: Sequence[str] = (), folder: str | None = None, span: int = SPAN) -> DataFrame:
    """doc_id, ``keep``, leaf, subroot, root and proof of every document.

    A language's leaves stand in ascending order of doc_id, null first, rows of one doc_id by
    leaf; languages stand in order of their bytes, null first, and are leaves of the tree that
    ends in ``root``. Repeated rows are leaves of their own. Without documents the result is empty.
    Columns of ``docs`` beyond ``LEAF_COLUMNS`` and ``keep`` are ignored; names in ``keep`` must
    differ from the result's own. ``folder`` takes the stored levels; by default a new one.
    """
    folder = folder or run_folder(docs.sparkSession, "merkle")
    # a language's name after a sign, so that null can be told from empty text and comes first
    tree = F.coalesce(F.concat(F.lit("="), "lang"), F.lit(""))
    kept = F.struct(F.col("doc_id"), *[F.col(c) for c in keep]).alias("kept")
    leaves = cut(docs.select(tree.alias("tree"), F.col("doc_id").alias("place"), leaf_digest(*LEAF_COLUMNS).alias("digest"), kept))
    numbered = dense_sequence(leaves, ["tree", "place", "digest"], "seq")
    sizes = broadcast_if_small(numbered.groupBy("tree").agg(F.min("seq").alias("first"), F.count("*").alias("n")))
    forest = build_forest(numbered.join(sizes, "tree").select("tree", (F.col("seq") - F.col("first")).alias("pos"), "n", "digest", "kept"),
                          f"{folder}/languages", span)

    subroots = dense_sequence(forest.roots.select(F.col("tree").alias("name"), "digest"), ["name"], "seq")
    top = build_forest(subroots.select(F.lit("").alias("tree"), (F.col("seq") - 1).alias("pos"), F.lit(subroots.count()).cast("long").alias("n"),
                                       "digest", "name"), f"{folder}/root", span)
    root = top.roots.first()
    start = docs.sparkSession.createDataFrame([("", [])], "tree string, above array<string>")
    above = cut(top.proofs(start).select(F.col("name").alias("tree"), F.col("proof").alias("above"), F.col("digest").alias("subroot")))
    return forest.proofs(above).select("kept.*", F.col("digest").alias("leaf"), "subroot",
                                       F.lit(root and root["digest"]).cast("string").alias("root"), "proof")
