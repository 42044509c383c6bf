"""Documents as token ids in compressed, checksummed files.

The files are Parquet, so any store that Spark writes to can hold them. A row is one coded
block with the doc_ids and lengths of the documents in it, in ascending doc_id order.
"""

from __future__ import annotations

import os
import re
import zlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from panelmart.llm.common import read_table
from panelmart.llm.token_coding import decode_block, encode_block
from panelmart.sources.workspace import run_folder

TOKENIZER_FILE = "byte_bpe_50k.json"
END_ID = 0
SPACE = "Ġ"  # how the vocabulary writes a space
#: Ids after which a block is closed; a document is never split, so a longer one fills its own.
BLOCK_IDS = 1 << 21
FILE_SCHEMA = "part int, block int, doc_ids array<long>, lengths array<long>, n_ids long, payload binary"


class WordEncoder:
    """Encodes whole texts, asking the tokenizer only for stretches it has not seen lately.

    The byte-level tokenizer splits a text before it merges, and always splits before a
    space that a visible character follows. So the ids of the stretches between those places,
    each encoded by the tokenizer itself, are the ids of the text.
    """

    def __init__(self, path: str, remembered: int = 300_000) -> None:
        self.tokenizer = Tokenizer.from_file(path)
        self.remembered = remembered
        self.known: dict[str, bytes] = {}
        self.older: dict[str, bytes] = {}  # known before; what is used again moves back
        self.cut = re.compile(r" (?=\S)")
        self.odd = re.compile(r" (?:\s|$)")
        self.spaced = np.zeros(self.tokenizer.get_vocab_size(), bool)
        for token, i in self.tokenizer.get_vocab().items():
            self.spaced[i] = token.startswith(SPACE)

    def encode(self, text: str) -> bytes:
        """The text's ids as little-endian unsigned 32-bit integers."""
        first, *rest = text.split(" ") if not self.odd.search(text) else self.cut.split(text)
        missing = set(rest).difference(self.known)
        if missing:
            if len(self.known) + len(missing) > self.remembered:
                self.known, self.older = {}, self.known
                missing = set(rest)
            new = missing.difference(self.older)
            for word in missing - new:
                self.known[word] = self.older[word]
            if new:
                self._learn(list(new))
        return b"".join([self._ids(first), *map(self.known.__getitem__, rest)])

    def _learn(self, words: list[str]) -> None:
        """Encode stretches in one call, and part the ids where one begins with a space."""
        ids = self._ids(" " + " ".join(words))
        begins = np.flatnonzero(self.spaced[np.frombuffer(ids, "<u4")]) * 4
        if len(begins) == len(words):
            ends = [*begins[1:].tolist(), len(ids)]
            self.known.update(zip(words, [ids[i:j] for i, j in zip(begins.tolist(), ends, strict=True)], strict=True))
        else:  # some stretch has more spaces inside
            self.known.update((w, self._ids(" " + w)) for w in words)

    def _ids(self, text: str) -> bytes:
        found, = self.tokenizer.encode_batch_fast([text], add_special_tokens=False)
        return np.array(found.ids, "<u4").tobytes()


@lru_cache(maxsize=1)
def word_encoder(path: str) -> WordEncoder:
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    return WordEncoder(path)


def write_token_files(docs: DataFrame, folder: str, tokenizer_path: str | None = None) -> None:
    """Encode every document and write the ids, each document's followed by ``END_ID``.

    Documents are range-partitioned by doc_id, null first, rows of one doc_id by text. A null
    text counts as empty. ``tokenizer_path`` names a file present on every machine; by
    default the 50k byte-level BPE in the folder that TOKENIZER_DIR names there.
    """
    end = np.array([END_ID], "<u4").tobytes()

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encoder = word_encoder(tokenizer_path or os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE))
        ids: list[bytes] = []
        owners: list[int | None] = []
        part, block, held = None, 0, 0

        def close() -> pd.DataFrame:
            payload = encode_block(np.frombuffer(b"".join(ids), "<u4"))
            return pd.DataFrame({"part": [part], "block": [block], "doc_ids": [owners],
                                 "lengths": [[len(x) // 4 for x in ids]], "n_ids": [held], "payload": [payload]})

        for b in batches:
            for part, doc_id, text in zip(b["part"], b["doc_id"], b["text"], strict=True):
                ids.append(encoder.encode(text) + end)
                owners.append(None if pd.isna(doc_id) else int(doc_id))
                held += len(ids[-1]) // 4
                if held >= BLOCK_IDS:
                    yield close()
                    ids, owners, block, held = [], [], block + 1, 0
        if ids:
            yield close()

    rows = docs.select(F.col("doc_id").cast("long"), F.coalesce("text", F.lit("")).alias("text"))
    (rows.repartitionByRange("doc_id", F.xxhash64("text")).sortWithinPartitions("doc_id", "text")
     .withColumn("part", F.spark_partition_id()).mapInPandas(run, FILE_SCHEMA).write.parquet(folder))


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """(doc_id, start, n_tokens, ids) per document; ``start`` counts the ids of all documents
    before it, ``ids`` holds little-endian unsigned 32-bit integers."""
    return _with_starts(spark, folder, "ids binary", lambda x: x.tobytes())


def read_token_checksums(spark: SparkSession, folder: str) -> DataFrame:
    """As ``read_token_files``, with the CRC-32 of each document's ids in their place."""
    return _with_starts(spark, folder, "ids_crc32 long", lambda x: zlib.crc32(x.tobytes()))


def _with_starts(spark: SparkSession, folder: str, column: str, value) -> DataFrame:
    files = spark.read.schema(FILE_SCHEMA).parquet(folder)

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for b in batches:
            for r in b.itertuples():
                ids = decode_block(r.payload)
                ends = np.cumsum(r.lengths)
                starts = ends - r.lengths
                yield pd.DataFrame({"part": r.part, "block": r.block, "doc_id": pd.array(
                    [None if pd.isna(d) else int(d) for d in r.doc_ids], "Int64"), "inner": starts, "n_tokens": r.lengths,
                    column.split()[0]: [value(ids[i:j]) for i, j in zip(starts, ends, strict=True)]})

    docs = files.mapInPandas(run, f"part int, block int, doc_id long, inner long, n_tokens long, {column}")
    before = Window.orderBy("part", "block").rowsBetween(Window.unboundedPreceding, -1)
    blocks = files.select("part", "block", F.coalesce(F.sum("n_ids").over(before), F.lit(0)).alias("offset"))
    return docs.join(blocks, ["part", "block"]).select(
        "doc_id", (F.col("offset") + F.col("inner")).alias("start"), "n_tokens", column.split()[0])


def tokenized_documents(docs: DataFrame) -> DataFrame:
    """Write ``docs`` to token files in a new shared folder and read them back."""
    folder = run_folder(docs.sparkSession, "token_files")
    write_token_files(docs, folder)
    return read_token_checksums(docs.sparkSession, folder)


def document_token_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Place, length and checksum of every document in the token files written from all documents."""
    return tokenized_documents(read_table(spark, tables_dir, "documents"))
