"""Manifest proofs against a plain hash tree."""

import random
from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from panelmart.llm.merkle import folded_root, proof_digest, prove_documents

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, digest string, tree int"


def H(*parts):
    return sha256("".join(parts).encode()).hexdigest()


def leaf(row):
    values = [row[0], row[3], row[2], row[4], row[1]]
    return H(*["-" if v is None else f"{len(str(v).encode())}:{v}" for v in values])


def plain_tree(leaves):
    """Root, and each leaf's siblings from the bottom up."""
    proofs, owners, row = [[] for _ in leaves], [[i] for i in range(len(leaves))], leaves
    while len(row) > 1:
        for i, mine in enumerate(owners):
            other = i ^ 1
            if other < len(row):
                for k in mine:
                    proofs[k].append(row[other])
        owners = [sum(owners[i:i + 2], []) for i in range(0, len(row), 2)]
        row = [H(*row[i:i + 2]) for i in range(0, len(row), 2)]
    return row[0], proofs


@pytest.mark.parametrize("span", [2, 8])
def test_proofs_match_a_plain_tree(spark, span):
    sizes = {None: 3, "": 1, "de": 2, "en": 300, "é": 17, "fr": 64}
    rows = [(i, None if i % 11 == 0 else "é" * (i % 7), lang, "s" if i % 5 else None, i if i % 3 else None, "x", 1)
            for i, lang in enumerate(x for x, n in sizes.items() for _ in range(n))]
    shuffled = random.Random(1).sample(rows, len(rows))
    langs = sorted(sizes, key=lambda x: (x is not None, (x or "").encode()))
    trees = {x: plain_tree([leaf(r) for r in rows if r[2] == x]) for x in langs}
    root, upper = plain_tree([trees[x][0] for x in langs])
    want = {}
    for x, above in zip(langs, upper, strict=True):
        for r, proof in zip([r for r in rows if r[2] == x], trees[x][1], strict=True):
            want[r[0]] = (leaf(r), trees[x][0], root, H(*proof, *above), root, False)
    got = prove_documents(spark.createDataFrame(shuffled, SCHEMA), span=span).select(
        "doc_id", "leaf", "subroot", "root", proof_digest("proof"), folded_root("leaf", "proof"),
        folded_root(F.sha2(F.lit("another text"), 256), "proof") == F.col("root"))
    assert {r[0]: tuple(r)[1:] for r in got.collect()} == want


def test_odd_documents_have_proofs(spark):
    rows = [(None, "a", "en", None, 1, None, 0), (None, "a", "en", None, 1, None, 0), (4, "b", "en", None, 1, None, 0),
            (4, "word " * 200_000, "en", None, None, None, 0)]
    got = prove_documents(spark.createDataFrame(rows, SCHEMA), keep=["n_chars"])
    assert got.columns == ["doc_id", "n_chars", "leaf", "subroot", "root", "proof"]
    assert got.where(folded_root("leaf", "proof") == F.col("root")).count() == 4
    alone = prove_documents(spark.createDataFrame(rows[:1], SCHEMA)).first()
    assert alone["leaf"] == alone["root"] and alone["proof"] == []
    assert prove_documents(spark.createDataFrame([], SCHEMA)).collect() == []
