"""Vintages: the same series-month landed many times with revised values.

The latest vintage per key is a max over a struct ordered (ingested_at, value, unit,
source), nulls lowest, which Spark combines per partition before the shuffle, so a key
with millions of landings costs no more than one with two.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

KEY = ["series_name", "trade_date"]
VINTAGE_COLUMNS = ["series_name", "trade_date", "value_gbp_m", "unit", "source", "ingested_at",
                   "versions"]

# Which landing wins: the latest text timestamp, then the greatest value, unit, source.
_WINNER_ORDER = ["ingested_at", "value_gbp_m", "unit", "source"]


def winner() -> F.Column:
    """The landing that counts among several of one series-month, as a struct."""
    return F.max(F.struct(*_WINNER_ORDER))


def latest_vintage(stg: DataFrame) -> DataFrame:
    """One row per (series_name, trade_date): the winning landing and the number of rows."""
    agg = stg.groupBy(*KEY).agg(winner().alias("_w"), F.count(F.lit(1)).alias("versions"))
    return agg.select(*KEY, *[F.col(f"_w.{c}").alias(c) for c in _WINNER_ORDER[1:]],
                      F.col("_w.ingested_at").alias("ingested_at"),
                      F.col("versions").cast("long")).select(*VINTAGE_COLUMNS)


def merge_latest(target: DataFrame | None, incoming: DataFrame) -> DataFrame:
    """Merge latest-vintage rows into a target keyed by (series_name, trade_date).

    New keys are inserted; an existing row is replaced only by a strictly newer landing
    (the same ordering as latest_vintage). `versions` is taken from the incoming rows,
    which carry each key's full count, so merging the same input again changes nothing.
    """
    if target is None:
        return incoming.select(*VINTAGE_COLUMNS)
    both = (target.select(*VINTAGE_COLUMNS).withColumn("_incoming", F.lit(False))
            .unionByName(incoming.select(*VINTAGE_COLUMNS).withColumn("_incoming", F.lit(True))))
    agg = both.groupBy(*KEY).agg(
        winner().alias("_w"),
        F.coalesce(F.max(F.when(F.col("_incoming"), F.col("versions"))),
                   F.max("versions")).alias("versions"))
    return agg.select(*KEY, F.col("_w.value_gbp_m").alias("value_gbp_m"),
                      F.col("_w.unit").alias("unit"), F.col("_w.source").alias("source"),
                      F.col("_w.ingested_at").alias("ingested_at"),
                      F.col("versions").cast("long"))


def revision_history(stg: DataFrame) -> DataFrame:
    """First and latest value, versions and revision sizes per series-month."""
    landed = stg.filter(F.col("ingested_at").isNotNull())
    agg = landed.groupBy(*KEY).agg(
        F.count(F.lit(1)).alias("versions"),
        F.count_distinct("value_gbp_m").alias("distinct_values"),
        F.min(F.struct("ingested_at", "value_gbp_m")).alias("_first"),
        F.max(F.struct("ingested_at", "value_gbp_m")).alias("_last"),
        F.min("value_gbp_m").alias("_lo"), F.max("value_gbp_m").alias("_hi"))
    return agg.select(
        *KEY, F.col("versions").cast("long"), F.col("distinct_values").cast("long"),
        F.col("_first.value_gbp_m").alias("first_value"),
        F.col("_last.value_gbp_m").alias("latest_value"),
        (F.col("_last.value_gbp_m") - F.col("_first.value_gbp_m")).alias("revision"),
        (F.col("_hi") - F.col("_lo")).alias("value_range"),
        F.col("_first.ingested_at").alias("first_landed"),
        F.col("_last.ingested_at").alias("last_landed"))


def landing_month(col: str = "ingested_at") -> F.Column:
    """Calendar month of an ISO landing timestamp text; null when the text is no date."""
    return F.trunc(F.try_to_date(F.substring(col, 1, 10)), "month")


def revision_triangle(stg: DataFrame) -> DataFrame:
    """Each series-month's value as known at the end of every month in which it landed.

    One row per (series, reference date, landing month): the latest landing of that month
    (same ordering as latest_vintage), how many landings it held, the value known before
    it and the revision against that. Landings are first reduced per landing month, so a
    key landed millions of times still windows over no more rows than landing months.
    """
    landed = stg.withColumn("landing_month", landing_month()).filter(
        F.col("landing_month").isNotNull())
    per_month = landed.groupBy(*KEY, "landing_month").agg(
        winner().alias("_w"), F.count(F.lit(1)).cast("long").alias("landings"))
    w = Window.partitionBy(*KEY).orderBy("landing_month")
    known = F.col("_w.value_gbp_m")
    prev = F.lag(known).over(w)
    return per_month.select(
        *KEY, "landing_month", known.alias("value_gbp_m"), "landings",
        prev.alias("previous_value"), (known - prev).alias("revision"),
        F.row_number().over(w).cast("long").alias("release"))


def first_release_bias(stg: DataFrame) -> DataFrame:
    """Per series: how far first releases were from the latest value, over its months.

    Built on revision_history (one row per series-month), so the second aggregation sees
    at most one row per month of each series. mean_revision shows a systematic bias;
    the absolute and percentage means show the typical size of a revision.
    """
    history = revision_history(stg)
    rev = F.col("revision")
    pct = F.abs(F.try_divide(rev, F.abs(F.col("first_value")))) * 100
    return history.groupBy("series_name").agg(
        F.count(F.lit(1)).cast("long").alias("series_months"),
        F.count_if(F.col("first_value") != F.col("latest_value")).cast("long")
        .alias("revised_months"),
        F.avg(rev).alias("mean_revision"),
        F.avg(F.abs(rev)).alias("mean_abs_revision"),
        F.avg(pct).alias("mean_abs_revision_pct"),
        F.max("versions").cast("long").alias("max_versions"))
