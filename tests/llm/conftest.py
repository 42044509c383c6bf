"""Documents with odd rows, made up for the tests."""

import pytest
from pyspark.sql import Row

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


@pytest.fixture(scope="session")
def make_docs(spark):
    def make(texts, sources=None, ids=None):
        rows = [(i if ids is None else ids[i], t, "en", sources[i] if sources else "a", len(t or "")) for i, t in enumerate(texts)]
        return spark.createDataFrame([Row(*r) for r in rows], SCHEMA)
    return make
