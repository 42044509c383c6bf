"""Structured Streaming versions of ingestion, cleaning, vintage tracking and landing volume.

Every stream keeps its progress in a checkpoint folder, so a stopped query restarts where
it left off. Stateless streams append to a Parquet file sink, whose commit log makes each
micro-batch land exactly once. Stateful streams keep per-key aggregates in the state
store (no watermark: late rows of any age still count) and upsert each batch's changed
keys into a replaceable table, recording the batch id so a replayed batch is skipped.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from panelmart.functions.numeric import is_missing_double
from panelmart.functions.text import trim_zs
from panelmart.operators import ingest as ingest_ops
from panelmart.operators.staging import stage_unkeyed
from panelmart.operators.vintages import KEY, VINTAGE_COLUMNS, latest_vintage, merge_latest
from panelmart.sources.store import TableStore


def read_stream(spark: SparkSession, path: str, glob: str | None = None,
                max_files_per_trigger: int | None = None) -> DataFrame:
    """A Parquet file stream over a landing folder; the schema comes from the files.

    With glob, the stream reads what matches it in the folder: files, or whole folders of files.
    """
    if glob:
        path = f"{path.rstrip('/')}/{glob}"
    stream = spark.readStream
    if max_files_per_trigger:
        stream = stream.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return stream.schema(spark.read.parquet(path).schema).parquet(path)


def _run(writer, available_now: bool) -> StreamingQuery:
    trigger = writer.trigger(availableNow=True) if available_now else writer
    query = trigger.start()
    if available_now:
        query.awaitTermination()
    return query


def append_to_files(df: DataFrame, sink: str, checkpoint: str,
                    available_now: bool = True) -> StreamingQuery:
    """Append a stateless stream to a Parquet folder with exactly-once file commits."""
    writer = (df.writeStream.format("parquet").outputMode("append")
              .option("checkpointLocation", checkpoint).option("path", sink))
    return _run(writer, available_now)


def upsert_each_batch(store: TableStore, name: str,
                      merge: Callable[[DataFrame | None, DataFrame], DataFrame]):
    """A foreachBatch function merging each batch into table `name`, once per batch id."""
    def run(batch: DataFrame, epoch_id: int) -> None:
        last = store.last_epoch(name)
        if last is not None and epoch_id <= last:
            return
        current = store.read(name) if store.exists(name) else None
        store.replace(name, merge(current, batch), epoch=epoch_id)
    return run


def upsert_stream(df: DataFrame, store: TableStore, name: str, merge, checkpoint: str,
                  available_now: bool = True) -> StreamingQuery:
    writer = (df.writeStream.outputMode("update").option("checkpointLocation", checkpoint)
              .foreachBatch(upsert_each_batch(store, name, merge)))
    return _run(writer, available_now)


# --- The streams ---------------------------------------------------------------------------

def clean_raw_stream(raw_stream: DataFrame) -> DataFrame:
    """Staging's filter and trimming, row by row, without the global key."""
    return stage_unkeyed(raw_stream)


def ingest_stream(payload_stream: DataFrame, codes: DataFrame) -> DataFrame:
    """Batch ingestion's rules applied to each landed payload; codes are a static lookup."""
    return ingest_ops.ingest(payload_stream, codes)


def latest_vintage_state(raw_stream: DataFrame) -> DataFrame:
    """Running latest vintage and version count per (series_name, trade_date)."""
    return latest_vintage(stage_unkeyed(raw_stream))


def merge_vintages(current: DataFrame | None, batch: DataFrame) -> DataFrame:
    return merge_latest(current, batch.select(*VINTAGE_COLUMNS))


LANDING_KEY = ["landing_day", "series"]


def landing_parts(raw_stream: DataFrame) -> DataFrame:
    """Running rows and missing values per (landing day, trimmed series)."""
    landed = raw_stream.filter(F.col("ingested_at").isNotNull()).select(
        F.try_to_date(F.substring("ingested_at", 1, 10)).alias("landing_day"),
        trim_zs("series").alias("series"), "value")
    return landed.groupBy(*LANDING_KEY).agg(
        F.count(F.lit(1)).alias("rows"), F.count_if(is_missing_double("value")).alias("null_values"))


def replace_keys(keys: list[str]):
    """Merge that replaces every key present in the batch with the batch's row."""
    def merge(current: DataFrame | None, batch: DataFrame) -> DataFrame:
        if current is None:
            return batch
        kept = current.join(batch.select(*keys), [current[k].eqNullSafe(batch[k]) for k in keys],
                            "left_anti")
        return kept.unionByName(batch)
    return merge


def landing_volume(parts: DataFrame) -> DataFrame:
    """Per landing day: rows, distinct trimmed series and missing values."""
    return parts.groupBy("landing_day").agg(
        F.sum("rows").cast("long").alias("rows"),
        F.count("series").cast("long").alias("distinct_series"),
        F.sum("null_values").cast("long").alias("null_values"))


__all__ = ["KEY", "append_to_files", "clean_raw_stream", "ingest_stream", "landing_parts",
           "landing_volume", "latest_vintage_state", "merge_vintages", "read_stream",
           "replace_keys", "upsert_stream"]
