"""Token counts of whole documents, huge ones encoded in overlapping chunks."""

from __future__ import annotations

import os
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import sentencepiece
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelmart.llm.common import read_table

MODEL_FILE = "piece_bpe_32k.model"
SPACE = "▁".encode()  # how the library writes a space inside pieces


class ChunkedEncoder:
    """Counts tokens as one call over the whole text would, in bounded steps.

    A long text is encoded in chunks that overlap. A spot is stable if a space begins there
    after something else than a space, and no piece of the vocabulary has a space after other
    characters: then no merge can ever cross the spot, so the tokens on either side do not
    depend on the other side. Neighbouring chunks are spliced at a stable spot inside their
    overlap at which both encodings begin a token. If the overlap has none, it is doubled
    until it has one or the text ends.
    """

    def __init__(self, model_path: str, chunk_bytes: int = 1 << 16, overlap_bytes: int = 256) -> None:
        self.model = sentencepiece.SentencePieceProcessor(model_file=model_path)
        self.chunk, self.overlap = chunk_bytes, overlap_bytes
        ids = range(self.model.get_piece_size())
        pieces = [self.model.id_to_piece(i) for i in ids]
        self.width = np.array([1 if self.model.is_byte(i) else len(p.encode())
                               for i, p in zip(ids, pieces, strict=True)])
        inner = any("▁" in p.lstrip("▁") for p in pieces)
        probe = "a  b\n ﬁ "  # a model that rewrites text has no fixed places to splice at
        kept = self.model.decode(self.model.encode(probe)) == probe
        self.can_splice = kept and not inner

    def counts(self, texts: list[str]) -> list[int]:
        out = [0] * len(texts)
        short = [i for i, t in enumerate(texts) if len(t) < self.chunk or not self.can_splice]
        for i, ids in zip(short, self.model.encode([texts[i] for i in short], num_threads=1),
                          strict=True):
            out[i] = len(ids)
        for i in set(range(len(texts))).difference(short):
            out[i] = self.count_long(texts[i])
        return out

    def count_long(self, text: str) -> int:
        data = text.replace(" ", "▁").encode("utf-8", "replace")
        total, start, skipped = 0, 0, 0  # tokens of the chunk before start are skipped
        begins = self._begins(data, 0, self.chunk + self.overlap)
        at = 0  # where the current chunk's encoding began
        while True:
            end = at + self.chunk
            if end + self.overlap >= len(data):
                if begins[1] < len(data):
                    begins = self._begins(data, at, len(data))
                return total + len(begins[0]) - skipped
            overlap = self.overlap
            while True:
                stop = min(len(data), end + overlap)
                if stop > begins[1]:
                    begins = self._begins(data, at, stop)
                following = self._begins(data, end, max(stop, end + self.chunk + self.overlap))
                spot = self._common_spot(data, begins[0], following[0], end, stop)
                if spot is not None:
                    break
                if stop == len(data):
                    return total + len(self._begins(data, at, stop)[0]) - skipped
                overlap *= 2
            total += int(np.searchsorted(begins[0], spot)) - skipped
            skipped = int(np.searchsorted(following[0], spot))
            at, start, begins = end, spot, following

    def _begins(self, data: bytes, start: int, stop: int) -> tuple[np.ndarray, int]:
        """Where the tokens of data[start:stop] begin, and where that encoding stopped."""
        first = start
        while first and data[first] & 0xC0 == 0x80:
            first -= 1  # not inside a character
        stop = min(stop, len(data))
        while stop < len(data) and data[stop] & 0xC0 == 0x80:
            stop += 1
        ids = self.model.encode(data[first:stop].decode())
        ends = np.cumsum(self.width[np.array(ids, np.int64)]) + first - len(SPACE)
        return np.r_[first - len(SPACE), ends[:-1]], stop  # the library puts a space in front

    @staticmethod
    def _common_spot(data: bytes, left: np.ndarray, right: np.ndarray, lo: int, hi: int) -> int | None:
        for spot in np.intersect1d(left, right):
            if lo < spot <= hi - len(SPACE) and data.startswith(SPACE, spot) \
                    and not data.endswith(SPACE, lo, spot) and spot - lo >= len(SPACE):
                return int(spot)
        return None


@lru_cache(maxsize=2)
def encoder(model_path: str) -> ChunkedEncoder:
    return ChunkedEncoder(model_path)


def count_tokens(docs: DataFrame, limit: int = 4096, model_path: str | None = None) -> DataFrame:
    """(doc_id, n_bytes, n_tokens, over_limit) for every row; a null text counts as empty.

    ``model_path`` is a sentencepiece model present on every machine; by default the 32k
    BPE model in the folder that TOKENIZER_DIR names there.
    """
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        model = encoder(model_path or os.path.join(os.environ["TOKENIZER_DIR"], MODEL_FILE))
        for b in batches:
            n = []
            texts = b["text"].tolist()
            for i in range(0, len(texts), 256):
                n += model.counts(texts[i:i + 256])
            yield pd.DataFrame({"doc_id": b["doc_id"], "n_bytes": b["n_bytes"], "n_tokens": n})

    text = F.coalesce("text", F.lit(""))
    counted = (docs.select(F.col("doc_id").cast("long"), F.octet_length(text).cast("long").alias("n_bytes"),
                           text.alias("text"))
               .mapInPandas(run, "doc_id long, n_bytes long, n_tokens long"))
    return counted.withColumn("over_limit", F.col("n_tokens") > limit)


def document_token_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds a 4,096-token context."""
    return count_tokens(read_table(spark, tables_dir, "documents"))
