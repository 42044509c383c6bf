"""Line removal against a plain count, and the filters against a set."""

import random

import numpy as np
import pytest

from panelmart.llm.cuckoo import CuckooFilter
from panelmart.llm.line_dedup import LineIndex

UPPER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
SCHEMA = "doc_id long, text string, n_lines string, owner int"


def key(line):
    return line.strip(" \t\n\x0b\f\r").translate(UPPER)


def plain(docs):
    """doc_id -> (lines, dropped lines, what stays), for different doc_ids."""
    owner = {}
    for i, text in docs:
        for k in {key(x) for x in (text or "").split("\n")}:
            owner[k] = min(i, owner.get(k, i))
    out = {}
    for i, text in docs:
        lines = (text or "").split("\n")
        kept = [x for x in lines if len(key(x)) < 10 or owner[key(x)] == i]
        out[i] = (len(lines), len(lines) - len(kept), "\n".join(kept))
    return out


def documents(seed, n):
    pick = random.Random(seed)
    lines = ["All rights reserved.", " all RIGHTS reserved.\t", "short", "", "École d'été à Paris", "école d'été à Paris",
             *[f"a line of the text number {i}" for i in range(150)]]
    return [(i, "\n".join(pick.choices(lines, k=pick.randint(0, 12)))) for i in pick.sample(range(10_000), n)]


def cleaned(index, spark, rows):
    out = index.clean(spark.createDataFrame([(*r, "x", 0) for r in rows], SCHEMA))
    return {r["doc_id"]: (r["n_lines"], r["n_dropped"], r["text"]) for r in out.collect()}


def test_documents_come_and_go(spark, tmp_path):
    first, second = documents(1, 150)[:100], [(i + 10_000, t) for i, t in documents(2, 60)]
    first += [(20_000, None), (20_001, ""), (20_002, "w" * 300_000 + "\nAll rights reserved.")]
    frame = lambda rows: spark.createDataFrame([(*r, "x", 0) for r in rows], SCHEMA)
    index = LineIndex(spark, str(tmp_path), slots=64)  # so small that the filters have to grow
    index.add(frame(first), batches=3)
    assert cleaned(index, spark, first) == plain(first)
    index = LineIndex(spark, str(tmp_path), slots=64)  # what was stored goes on
    index.add(frame(second))
    assert cleaned(index, spark, first + second) == plain(first + second)
    gone, rest = first[::2], first[1::2] + second
    index.remove(frame(gone + [(77_777, "unknown")]))
    assert cleaned(index, spark, rest) == plain(rest)
    index.add(frame(gone))
    assert cleaned(index, spark, first + second) == plain(first + second)


def test_odd_documents(spark, tmp_path):
    line = "a line that all of them hold"
    rows = [(None, line), (None, line), (3, line), (3, line), (3, "other text\n" + line), (5, f"{line}\n{line}\nend")]
    index = LineIndex(spark, str(tmp_path))
    index.add(spark.createDataFrame([(*r, "x", 0) for r in rows], SCHEMA))
    got = index.clean(spark.createDataFrame([(*r, "x", 0) for r in rows], SCHEMA))
    assert got.columns == ["doc_id", "text", "n_lines", "owner"] + ["n_dropped"]
    assert sorted((r["doc_id"] or 0, r["text"]) for r in got.collect()) == [
        (0, line), (0, line), (3, line), (3, line), (3, "other text\n" + line), (5, "end")]


def test_no_documents(spark, tmp_path):
    empty = spark.createDataFrame([], SCHEMA)
    index = LineIndex(spark, str(tmp_path))
    index.remove(empty)
    index.add(empty)
    assert index.clean(empty).collect() == []


@pytest.mark.parametrize("share", [0.3, 0.9])
def test_filter_finds_all_and_few_others(share):
    rng = np.random.default_rng(4)
    a, b = rng.integers(-2 ** 63, 2 ** 63, (2, 200_000))
    n = int(share * (1 << 16))
    held = CuckooFilter(1 << 16)
    for part in np.array_split(np.arange(n), 5):
        held.add(a[part], b[part])
    held = CuckooFilter(1 << 16, held.tobytes())
    assert held.contains(a[:n], b[:n]).all() and held.contains(a[n:], b[n:]).mean() < 5e-4
    held.remove(a[:n // 2], b[:n // 2])
    assert held.contains(a[n // 2:n], b[n // 2:n]).all() and held.contains(a[:n // 2], b[:n // 2]).mean() < 5e-4
    assert np.count_nonzero(held.table) == n - n // 2
