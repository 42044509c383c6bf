"""Mixing sources to target shares of words, by entropy balancing.

Each document gets a rate, the expected number of its copies in the mix. Among all rates
that meet a source's target, entropy balancing takes the ones closest to 1: exponentially
tilted by the document's size, and held between 0 and ``MAX_COPIES``.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from panelmart.llm.common import SPACE_CLASS, cut, read_table

MAX_COPIES = 2
#: Documents that are rounded together; larger sources are dealt over more groups.
GROUP_DOCS = 20_000


def word_count(text: str = "text") -> F.Column:
    """Words of a text; 0 for null."""
    trimmed = F.regexp_replace(F.coalesce(text, F.lit("")), rf"^{SPACE_CLASS}|{SPACE_CLASS}$", "")
    return F.when(trimmed == "", 0).otherwise(F.size(F.split(trimmed, SPACE_CLASS))).cast("long")


def source_targets(sizes: DataFrame, weights: tuple[float, ...], share: float) -> DataFrame:
    """(source, source_size, target) per source.

    ``weights`` repeat over the sources in code point order, null last. Together the sources
    get ``share`` times all words. No source gets more than ``MAX_COPIES`` times its own
    words; what exceeds that goes to the others by weight, until none exceeds it.
    """
    rank = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    weight = F.element_at(F.array(*map(F.lit, map(float, weights))), (rank % len(weights)).cast("int") + 1)
    rows = cut(sizes.groupBy("source").agg(F.sum(F.col("size") * F.col("rows")).alias("source_size"))
               .withColumn("weight", weight))
    total = rows.agg(F.sum("source_size")).first()[0] or 0
    full = F.lit(False)
    while True:
        got = rows.agg(F.sum(F.when(full, MAX_COPIES * F.col("source_size")).otherwise(0)),
                       F.sum(F.when(~full, F.col("weight"))), F.count_if(full)).first()
        level = (share * total - (got[0] or 0)) / got[1] if got[1] else 0.0
        now = full | (F.col("weight") * level > MAX_COPIES * F.col("source_size"))
        if rows.where(now).count() == got[2]:
            break
        full = now
    return rows.select("source", "source_size", F.when(full, MAX_COPIES * F.col("source_size"))
                       .otherwise(F.col("weight") * level).cast("double").alias("target"))


def _rate(tilt: F.Column, x: F.Column) -> F.Column:
    return F.lit(float(MAX_COPIES)) / (1 + (MAX_COPIES - 1) * F.exp(-F.greatest(F.lit(-500.0), F.least(F.lit(500.0), tilt * x))))


def tilts(sizes: DataFrame, targets: DataFrame, tolerance: float = 1e-5, rounds: int = 60) -> DataFrame:
    """(source, unit, tilt): the dual solution, one number per source.

    Every Newton round sums the words that the current rates take, and their derivative, over
    all sizes in parallel. A step that leaves the bracket known to hold the solution is
    replaced by the bracket's middle, so the rounds converge from any start. Sources that
    are taken in full at ``MAX_COPIES`` need no tilt and are left out.
    """
    ratio = F.col("target") / F.col("source_size")
    start = F.when((ratio > 0) & (ratio < MAX_COPIES), F.log(ratio * (MAX_COPIES - 1) / (MAX_COPIES - ratio)))
    targets = targets.where(F.col("target") < MAX_COPIES * F.col("source_size"))
    state = cut(targets.select(
        "source", "target", "source_size", F.coalesce(start, F.lit(0.0)).alias("tilt"), F.lit(-200.0).alias("lo"), F.lit(200.0).alias("hi"))
        .join(sizes.groupBy(F.col("source").alias("s")).agg(
            (F.sum(F.col("size") * F.col("rows")) / F.sum("rows")).alias("unit")), F.col("source").eqNullSafe(F.col("s"))).drop("s"))
    for _ in range(rounds):
        x = F.col("size") / F.col("unit")
        rate = _rate(F.col("tilt"), x)
        words = F.col("size") * F.col("rows")
        sums = (sizes.withColumnRenamed("source", "s").join(state, F.col("s").eqNullSafe(F.col("source")))
                .where("size > 0").groupBy("s")
                .agg(F.sum(words * rate).alias("taken"), F.sum(words * x * rate * (1 - rate / MAX_COPIES)).alias("slope")))
        gap = F.coalesce("taken", F.lit(0.0)) - F.col("target")
        lo = F.when(gap < 0, F.col("tilt")).otherwise(F.col("lo"))
        hi = F.when(gap > 0, F.col("tilt")).otherwise(F.col("hi"))
        newton = F.col("tilt") - gap / F.col("slope")
        good = (F.col("slope") > 0) & (newton > lo) & (newton < hi)
        done = (F.abs(gap) <= tolerance * F.col("source_size")) | (hi - lo < 1e-9)
        state = cut(state.join(sums, F.col("source").eqNullSafe(F.col("s")), "left").select(
            "source", "target", "source_size", "unit", F.when(done, F.col("tilt")).when(good, newton).otherwise((lo + hi) / 2).alias("tilt"),
            lo.alias("lo"), hi.alias("hi"), done.alias("done")))
        if not state.where("not done").take(1):
            break
        state = state.drop("done")
    return state.select("source", "unit", "tilt")


def mix_sources(docs: DataFrame, weights: tuple[float, ...] = (3, 1, 2), share: float = 1.5) -> DataFrame:
    """(doc_id, source, size, source_size, target, copies, rows): how often the mix takes what.

    One line stands for all rows that share doc_id, source and size; each of those ``rows``
    is taken ``copies`` times. Sizes are words; null texts have none and get no copy, and a
    null source is a source of its own.

    Rates become whole copies within groups of at most about ``GROUP_DOCS`` documents of a
    source. From the largest document to the smallest, each takes the whole number nearest
    to its rate plus what rounding has left over so far, so a group ends within about its
    smallest document of its share.
    """
    items = cut(docs.select(F.col("doc_id").cast("long"), F.col("source").cast("string"), word_count().alias("size"))
                .groupBy("doc_id", "source", "size").agg(F.count("*").alias("rows")))
    sizes = cut(items.groupBy("source", "size").agg(F.sum("rows").alias("rows")))
    targets = source_targets(sizes, weights, share)
    per_source = (targets.join(tilts(sizes, targets).withColumnRenamed("source", "s"), F.col("source").eqNullSafe(F.col("s")), "left")
                  .join(items.groupBy(F.col("source").alias("s2")).agg(F.count("*").alias("items")), F.col("source").eqNullSafe(F.col("s2")))
                  .drop("s", "s2").withColumnRenamed("source", "of"))
    share_of = F.pmod(F.xxhash64("doc_id", "size"), F.ceil(F.col("items") / GROUP_DOCS))
    rated = (items.join(per_source, F.col("source").eqNullSafe(F.col("of")))
             .withColumn("rate", F.when(F.col("target") >= MAX_COPIES * F.col("source_size"), float(MAX_COPIES))
                         .otherwise(_rate(F.col("tilt"), F.col("size") / F.col("unit"))))
             .select("doc_id", "source", "size", "source_size", "target", "rows", "rate", share_of.alias("part")))

    def whole(group: pd.DataFrame) -> pd.DataFrame:
        group = group.sort_values(["size", "doc_id"], ascending=[False, True], na_position="last")
        words = (group["size"] * group["rows"]).tolist()
        copies, owed = [], 0.0
        for w, rate in zip(words, group["rate"], strict=True):
            n = min(MAX_COPIES, max(0, int(np.floor(rate + owed / w + 0.5)))) if w else 0
            owed += (rate - n) * w
            copies.append(n)
        return group.assign(copies=copies)[["doc_id", "source", "size", "source_size", "target", "copies", "rows"]]

    return rated.groupBy("source", "part").applyInPandas(
        whole, "doc_id long, source string, size long, source_size long, target double, copies int, rows long")


def mixed_documents(docs: DataFrame, weights: tuple[float, ...] = (3, 1, 2), share: float = 1.5) -> DataFrame:
    """The mix itself: every document as often as ``mix_sources`` takes it, columns unchanged."""
    plan = mix_sources(docs, weights, share).where("copies > 0").select(
        F.col("doc_id").alias("d"), F.col("source").alias("s"), F.col("size").alias("n"), "copies")
    rows = docs.select(F.struct("*").alias("document"), F.col("doc_id").cast("long").alias("id"),
                       F.col("source").cast("string").alias("of"), word_count().alias("words"))
    same = F.col("id").eqNullSafe(F.col("d")) & F.col("of").eqNullSafe(F.col("s")) & (F.col("words") == F.col("n"))
    return rows.join(plan, same).select("document", F.explode(F.expr("sequence(1, copies)"))).select("document.*")


def document_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words that a mix of all sources takes from each document."""
    mix = mix_sources(read_table(spark, tables_dir, "documents"))
    return (mix.withColumn("row", F.explode(F.sequence(F.lit(1), F.col("rows"))))
            .select("doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken")))
