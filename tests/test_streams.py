"""Streams end with the batch results, and a stop and restart neither loses nor repeats rows."""

from __future__ import annotations

import os
import shutil
import tempfile

import pytest
from comparison import assert_same_rows, duck
from pyspark.sql import functions as F

from panelmart.jobs import analysis, ingest, streams
from panelmart.sources.workspace import run_folder

CASES = [
    (streams.stream_clean_raw, streams.STREAM_CLEAN_RAW_SQL),
    (streams.ingest_payloads_stream, ingest.INGEST_PAYLOADS_SQL),
    (streams.stream_latest_vintage, analysis.UPSERT_LATEST_VINTAGE_SQL),
    (streams.landing_volume_daily, streams.LANDING_VOLUME_DAILY_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_stream_equals_batch(spark, odd, job, sql):
    assert_same_rows(job(spark, odd), duck(odd, sql))


FROM_FOLDERS = [
    (streams.ingest_payloads_stream, ingest.INGEST_PAYLOADS_SQL),
    (streams.landing_volume_daily, streams.LANDING_VOLUME_DAILY_SQL),
    (streams.stream_clean_raw, streams.STREAM_CLEAN_RAW_SQL),
    (streams.stream_latest_vintage, analysis.UPSERT_LATEST_VINTAGE_SQL),
]


@pytest.mark.parametrize("job,sql", FROM_FOLDERS, ids=[c[0].__name__ for c in FROM_FOLDERS])
def test_stream_reads_tables_of_many_files(spark, odd, job, sql):
    tables = tempfile.mkdtemp(prefix="tables-", dir="/tmp")
    for name in ("raw_panel", "series_payloads", "series_codes"):
        spark.read.parquet(f"{odd}/{name}.parquet").repartition(3).write.parquet(f"{tables}/{name}.parquet")
    assert_same_rows(job(spark, tables), duck(odd, sql))


def _split(spark, src_folder, table, parts, dest):
    """Write a table as several landed files, the way a landing folder fills up."""
    df = spark.read.parquet(f"{src_folder}/{table}.parquet")
    chunks = df.withColumn("_part", F.abs(F.xxhash64(*df.columns)) % parts)
    paths = []
    for i in range(parts):
        tmp = tempfile.mkdtemp(prefix="landing-part-", dir="/tmp")
        chunks.filter(F.col("_part") == i).drop("_part").coalesce(1).write.parquet(
            f"{tmp}/out")
        part = [f for f in os.listdir(f"{tmp}/out") if f.endswith(".parquet")][0]
        target = os.path.join(dest, f"{table}-{i:03d}.parquet")
        paths.append((os.path.join(tmp, "out", part), target))
    return paths


@pytest.mark.parametrize("job,sql", CASES[1:], ids=[c[0].__name__ for c in CASES[1:]])
def test_restart_neither_loses_nor_repeats(spark, odd, job, sql):
    table = "series_payloads" if job is streams.ingest_payloads_stream else "raw_panel"
    landing = tempfile.mkdtemp(prefix="landing-", dir="/tmp")
    pieces = _split(spark, odd, table, 4, landing)
    # Copy the static lookups the job reads beside the landed files.
    for name in ("series_codes",):
        shutil.copy(f"{odd}/{name}.parquet", os.path.join(landing, f"{name}.parquet"))

    def land(upto):
        for src, dst in pieces[:upto]:
            if not os.path.exists(dst):
                shutil.copy(src, dst)

    folder = run_folder(spark, "restart-test")
    glob = f"{table}-*.parquet"
    land(2)
    job(spark, landing, folder, 1, glob)
    land(4)
    job(spark, landing, folder, 1, glob)
    result = job(spark, landing, folder, 1, glob)
    assert_same_rows(result, duck(odd, sql))
