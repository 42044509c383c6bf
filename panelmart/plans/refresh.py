"""Latest values and the fact, kept up to date from one fetch run to the next.

A load takes in every run that the store does not hold yet and logs what each of them added or
revised. All runs of a load are worked out together, but as if they came one after another: a
window over the runs of a series-month gives the value that stood before and after each. Only the
series that got rows are written anew; for every series a generation tells which of the stored rows
count. One commit makes all tables of a load visible at once, so a failed load leaves no trace.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from panelmart.functions.text import trim_zs
from panelmart.operators.ingest import ingest
from panelmart.operators.staging import stage, stage_unkeyed
from panelmart.operators.vintages import KEY, VINTAGE_COLUMNS, winner
from panelmart.plans.fact import FACT_COLUMNS, fact_trade_monthly
from panelmart.sources.versions import Versions

RUNS, RAW, LATEST, FACT, LOG, SERIES = "runs", "raw_panel", "latest_values", "fact", "change_log", "series"
LOG_SCHEMA = "run_id long, series_name string, trade_date date, change string, old_value double, new_value double"


def _current(store: Versions, name: str, series: str) -> DataFrame | None:
    """Rows of the newest generation of each series."""
    rows = store.read(name)
    if rows is None:
        return None
    newest = store.read(SERIES).groupBy(F.col("series_name").alias(series)).agg(F.max("generation").alias("generation"))
    return rows.join(newest, [series, "generation"], "left_semi")


def latest_values(store: Versions) -> DataFrame | None:
    """The latest value of every series-month, and how many rows were landed for it."""
    rows = _current(store, LATEST, "series_name")
    return rows and rows.select(*VINTAGE_COLUMNS)


def stored_fact(store: Versions) -> DataFrame | None:
    """The fact over all rows landed so far. A series gets new trade_ids when it gets new rows."""
    rows = _current(store, FACT, "series_id")
    return rows and rows.select(*FACT_COLUMNS)


def change_log(store: Versions) -> DataFrame | None:
    return store.read(LOG)


def _value_changes(landed: DataFrame, stored: DataFrame | None) -> DataFrame:
    """One row per run and series-month of ``landed``: the winning landing ``before`` and ``after`` it.

    Rows with a null run_id are what the store held.
    """
    runs = landed.groupBy("run_id", *KEY).agg(winner().alias("_w"), F.count("*").alias("versions"))
    if stored is not None:
        held = stored.groupBy(F.lit(None).cast("long").alias("run_id"), *KEY).agg(
            winner().alias("_w"), F.max("versions").alias("versions"))
        runs = runs.unionByName(held)
    order = Window.partitionBy(*KEY).orderBy(F.asc_nulls_first("run_id"))
    return runs.select("run_id", *KEY, "versions",
                       F.max("_w").over(order.rowsBetween(Window.unboundedPreceding, -1)).alias("before"),
                       F.max("_w").over(order.rowsBetween(Window.unboundedPreceding, 0)).alias("after"))


def load_runs(store: Versions, payloads: DataFrame, codes: DataFrame, catalogue: DataFrame) -> int:
    """Load all runs of ``payloads`` that are not in the store; returns how many there were.

    Runs count in ascending run_id, so a run must not come in a later call than a greater one. A run
    that was loaded is skipped, whatever it holds now.
    """
    loaded = store.read(RUNS)
    runs = payloads.select("run_id").distinct()
    if loaded is not None:
        runs = runs.join(loaded, "run_id", "left_anti")
    runs = store.read_folder(runs_folder := store.write(runs))
    count = runs.count()
    if count == 0:
        return 0
    raw_folder = store.write(ingest(payloads.join(runs, "run_id", "left_semi"), codes, keep=("run_id",)))
    landed = stage_unkeyed(store.read_folder(raw_folder), keep=("run_id",))
    generation = len(store.parts.get(RUNS, []))
    touched_folder = store.write(landed.select("series_name").distinct().withColumn("generation", F.lit(generation)))
    touched = store.read_folder(touched_folder).select("series_name")

    held = latest_values(store)
    changes = store.read_folder(changes_folder := store.write(
        _value_changes(landed, held and held.join(touched, "series_name", "left_semi"))))
    old, new = F.col("before.value_gbp_m"), F.col("after.value_gbp_m")
    log = changes.where(F.col("run_id").isNotNull() & (F.col("before").isNull() | (old != new))).select(
        "run_id", *KEY, F.when(F.col("before").isNull(), "added").otherwise("revised").alias("change"),
        old.alias("old_value"), new.alias("new_value"))
    latest = (changes.groupBy(*KEY).agg(F.max("after").alias("_w"), F.sum("versions").alias("versions"))
              .select(*KEY, "_w.*", "versions").select(*VINTAGE_COLUMNS))

    raw = store.read_folder(raw_folder)
    if (before := store.read(RAW)) is not None:
        raw = raw.unionByName(before)
    raw = raw.join(touched, trim_zs(raw["series"]) == touched["series_name"], "left_semi")
    facts = stored_fact(store)
    last = 0 if facts is None else facts.agg(F.max("trade_id")).first()[0] or 0
    fact = fact_trade_monthly(stage(raw), catalogue).withColumn("trade_id", F.col("trade_id") + F.lit(last))

    mark = F.lit(generation).alias("generation")
    store.commit(append={RUNS: runs_folder, RAW: raw_folder, SERIES: touched_folder, LOG: store.write(log),
                         LATEST: store.write(latest.select("*", mark)), FACT: store.write(fact.select("*", mark))})
    return count
