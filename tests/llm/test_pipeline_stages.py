"""The stages of a text pipeline on documents with odd rows and columns, all made up for the tests."""

import random

import pytest
from pyspark.sql import functions as F

from panelmart.llm.decontaminate import without_test_items
from panelmart.llm.mixing import mixed_documents
from panelmart.llm.quality_rules import kept_documents
from panelmart.llm.simhash import keep_one_per_group

CLASHING = ("copies", "n", "d", "s", "id", "key", "fp", "kept", "n_words", "likeness", "base_failed", "document", "root", "words")


def text(seed, n=60):
    return " ".join(random.Random(seed).choice("river stone bright morning seven birds old mill road under".split()) + str(random.Random(seed + i).randrange(99))
                    for i in range(n))


@pytest.fixture(scope="module")
def stages(spark):
    labels = spark.createDataFrame([(k, 1, 0) for k in range(6)], "doc_id long, quality int, toxic int")
    items = spark.createDataFrame([(1, text(500, 30)), (2, None)], "item_id long, text string")
    return {"quality rules": lambda docs: kept_documents(docs, labels), "near duplicates": keep_one_per_group,
            "test items": lambda docs: without_test_items(docs, items), "mix": mixed_documents}


@pytest.mark.parametrize("name", ["quality rules", "near duplicates", "test items", "mix"])
def test_columns_of_any_name_pass_unchanged(make_docs, stages, name):
    docs = make_docs([text(100 * k) for k in range(6)] + [None, "", "one"], ["a", "b", None] * 3)
    extra = docs.select("*", *[F.concat(F.lit(c), F.col("doc_id")).alias(c) for c in CLASHING])
    found = stages[name](extra)
    assert found.columns == extra.columns
    rows = found.collect()
    assert rows and all(r[c] == f"{c}{r['doc_id']}" for r in rows for c in CLASHING)
    assert stages[name](extra.limit(0)).columns == extra.columns and stages[name](extra.limit(0)).count() == 0


def test_rows_with_null_or_repeated_ids_are_judged_by_their_text(make_docs, stages):
    leak = f"{text(700)} {text(500, 30)} {text(800)}"
    texts = [text(100), text(200), text(200), leak, leak, text(300), text(300), text(400)]
    docs = make_docs(texts, ids=[5, 5, 5, None, 5, None, None, None])
    kept = [r["text"] for r in keep_one_per_group(docs).collect()]
    assert sorted(kept) == sorted(set(texts))
    clean = [r["text"] for r in stages["test items"](docs).collect()]
    assert sorted(clean) == sorted(t for t in texts if t != leak)
