"""Lines that several documents share, kept in one document only; documents can leave again.

An index keeps a reference for every line of every document: exact tables say who holds a line.
They are long, so cuckoo filters stand before them, one for each shard of the lines' hashes. A
filter tells at once that most lines of a new batch are new; the rest are looked up. So references
are only ever counted for lines seen before. When a document is removed, its references are
cancelled, the lines that nobody holds any more leave the filters, and a line that it had kept from
others comes back in the next one.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from panelmart.llm.common import cut, read_table
from panelmart.llm.cuckoo import CuckooFilter
from panelmart.sources.versions import Versions
from panelmart.sources.workspace import run_folder

MIN_CHARACTERS = 10
SPACES = " \t\n\x0b\f\r"
UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
#: Entries of one filter (half a megabyte), and the share of them in use after filters grow.
SLOTS, FILL = 1 << 18, 0.4
#: Batches in which a whole table is loaded, to bound what a failed one costs.
BATCHES = 4

LINE = ["a", "b"]  # a line's key is known by 128 bits of hash
FILTERS = "shard int, slots binary, lines long"


def _lines(text: Column) -> Column:
    return F.split(F.coalesce(text, F.lit("")), "\n")


def references(docs: DataFrame) -> DataFrame:
    """One row per document and different line: its hash (``a``, ``b``), doc_id, the text's hash and
    the ``places`` of the line. Lines are compared without white space at either end and in lower case."""
    keys = F.transform(_lines(F.col("text")), lambda x, i: F.struct(F.translate(F.btrim(x, F.lit(SPACES)), UPPER, UPPER.lower()).alias("key"), i.alias("i")))
    return (docs.where("doc_id is not null")
            .select("doc_id", F.xxhash64("text").alias("body"), F.explode(F.filter(keys, lambda x: F.length(x["key"]) >= MIN_CHARACTERS)).alias("x"))
            .select(F.xxhash64("x.key").alias("a"), F.xxhash64(F.lit(1), "x.key").alias("b"), "doc_id", "body", "x.i")
            .groupBy("a", "b", "doc_id", "body").agg(F.collect_set("i").alias("places")))


class LineIndex:
    """The lines of all documents added so far, stored in ``folder`` between calls."""

    def __init__(self, spark: SparkSession, folder: str, slots: int = SLOTS) -> None:
        self.store, self.slots = Versions(spark, folder), slots

    def add(self, docs: DataFrame, batches: int = 1) -> None:
        """Add documents whose doc_ids are new to the index; rows that share a doc_id are one document.

        Rows without a doc_id are left out, so they neither lose lines nor take any from others.
        """
        rows = cut(references(docs))
        for k in range(batches):
            self._add(rows.where(F.pmod(F.xxhash64("doc_id"), F.lit(batches)) == k) if batches > 1 else rows)

    def _add(self, rows: DataFrame) -> None:
        lines = cut(rows.select(*LINE, "doc_id").distinct().groupBy(*LINE).agg(F.count("*").alias("docs")))
        known = self._known(lines)
        self.store.commit(
            {"filters": self._insert(lines.join(known, LINE, "left_anti"))},
            {"references": self.store.write(rows.withColumn("change", F.lit(1))),
             "repeated": self.store.write(lines.where("docs > 1").select(*LINE).union(known))})

    def _known(self, lines: DataFrame) -> DataFrame:
        """Those of ``lines`` that a document in the index holds."""
        if "filters" not in self.store.parts:
            return lines.select(*LINE).limit(0)

        def test(keys: pd.DataFrame, held: CuckooFilter) -> pd.DataFrame:
            return keys[held.contains(keys["a"].to_numpy(), keys["b"].to_numpy())]

        maybe = self._at_filters(lines, self.store.read("filters"), test, "a long, b long")
        return cut(self._held().join(cut(maybe), LINE, "left_semi").groupBy(*LINE).agg(F.sum("change").alias("n")).where("n > 0").select(*LINE))

    def _held(self) -> DataFrame:
        return self.store.read("references")

    def _at_filters(self, lines: DataFrame, filters: DataFrame,
                    work: Callable[[pd.DataFrame, CuckooFilter], pd.DataFrame], schema: str) -> DataFrame:
        """Run ``work`` on the lines of each shard and its filter."""
        slots, shards = self.slots, filters.count()

        def run(key: tuple, keys: pd.DataFrame, held: pd.DataFrame) -> pd.DataFrame:
            return work(keys[LINE], CuckooFilter(slots, held["slots"].iloc[0])).assign(shard=key[0], lines=held["lines"].iloc[0])[
                [c.split()[0] for c in schema.split(", ")]]

        shard = F.pmod(F.shiftright("b", 20), F.lit(shards)).cast("int").alias("shard")
        return lines.select(*LINE, shard).groupBy("shard").cogroup(filters.groupBy("shard")).applyInPandas(run, schema)

    def _insert(self, lines: DataFrame) -> str:
        """Write filters that hold ``lines`` too, and more of them if they would get too full."""
        lines = cut(lines.select(*LINE))
        filters = self.store.read("filters")
        shards, held = (0, 0) if filters is None else filters.agg(F.count("*"), F.sum("lines")).first()
        total = held + lines.count()
        if filters is None or total > 2 * FILL * shards * self.slots:
            shards = max(8, int(total / FILL / self.slots) + 1)
            if filters is not None:  # the tables know all lines, so new filters can be filled from them
                lines = lines.union(self._held().groupBy(*LINE).agg(F.sum("change").alias("n")).where("n > 0").select(*LINE))
            empty = CuckooFilter(self.slots).tobytes()
            filters = lines.sparkSession.range(shards).select(F.col("id").cast("int").alias("shard"), F.lit(empty).alias("slots"),
                                                              F.lit(0).cast("long").alias("lines"))
        return self._changed(lines, filters, 1)

    def _changed(self, lines: DataFrame, filters: DataFrame, sign: int) -> str:
        def change(keys: pd.DataFrame, held: CuckooFilter) -> pd.DataFrame:
            (held.add if sign > 0 else held.remove)(keys["a"].to_numpy(), keys["b"].to_numpy())
            return pd.DataFrame({"slots": [held.tobytes()], "more": [sign * len(keys)]})

        changed = self._at_filters(lines, filters, change, FILTERS + ", more long")
        return self.store.write(changed.select("shard", "slots", (F.col("lines") + F.col("more")).alias("lines")))

    def remove(self, doc_ids: DataFrame) -> None:
        """Take documents out again, given by their doc_id; unknown ids are ignored."""
        if self._held() is None:
            return
        gone = self._alive().join(doc_ids.select("doc_id").distinct(), "doc_id", "left_semi")
        rows = self.store.write(gone.withColumn("change", F.lit(-1)).select(self._held().columns))
        left = self._held().unionByName(self.store.read_folder(rows)).join(self.store.read_folder(rows).select(*LINE).distinct(), LINE, "left_semi")
        free = left.groupBy(*LINE).agg(F.sum("change").alias("n")).where("n = 0")
        self.store.commit({"filters": self._changed(free, self.store.read("filters"), -1)}, {"references": rows})

    def _alive(self, lines: DataFrame | None = None) -> DataFrame:
        """References that are not cancelled, of ``lines`` if given."""
        held = self._held() if lines is None else self._held().join(lines, LINE, "left_semi")
        return (held.groupBy(*LINE, "doc_id", "body").agg(F.sum("change").alias("n"), F.first("places").alias("places"))
                .where("n > 0").drop("n"))

    def surplus(self) -> DataFrame:
        """doc_id, body and the places of lines that a document with a smaller doc_id holds as well."""
        alive = cut(self._alive(self.store.read("repeated").distinct()))
        owners = alive.groupBy(*LINE).agg(F.min("doc_id").alias("owner"), F.max("doc_id").alias("last")).where("owner < last")
        return (alive.join(owners.drop("last"), LINE).where("doc_id > owner")
                .groupBy("doc_id", "body").agg(F.flatten(F.collect_list("places")).alias("surplus")))

    def clean(self, docs: DataFrame) -> DataFrame:
        """``docs`` without surplus lines in ``text``, and with n_lines (before) and n_dropped.

        Columns of ``docs`` with these two names are replaced. A null text counts as one empty line.
        """
        drop = self.surplus().select(F.col("doc_id").alias("_id"), F.col("body").alias("_body"), F.col("surplus").alias("_surplus"))
        rows = docs.join(drop, (F.col("doc_id") == F.col("_id")) & (F.xxhash64("text") == F.col("_body")), "left")
        lines = _lines(F.col("text"))
        stay = F.array_except(F.sequence(F.lit(0), F.size(lines) - 1), "_surplus")
        text = F.when(F.col("_surplus").isNull(), F.coalesce("text", F.lit(""))).otherwise(
            F.array_join(F.transform(stay, lambda i: F.get(lines, i)), "\n"))
        return rows.withColumns({"n_lines": F.size(lines).cast("long"), "n_dropped": F.coalesce(F.size("_surplus"), F.lit(0)).cast("long"),
                                 "text": text}).drop("_id", "_body", "_surplus")


def document_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Line counts of every document, and the digest of what is left of its text."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    index = LineIndex(spark, run_folder(spark, "line_index"))
    index.add(docs, BATCHES)
    return index.clean(docs).select("doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))
