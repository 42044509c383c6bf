"""Staging, dimensions, the fact and the checks against their SQL statements and worked rows."""

from __future__ import annotations

import datetime as dt

import pytest
from comparison import assert_same_rows, duck
from pyspark.sql import functions as F

from panelmart.functions.numeric import r2
from panelmart.jobs import model
from panelmart.operators import sequence
from panelmart.operators.metrics import trailing_metrics
from panelmart.operators.staging import stage
from panelmart.plans.fact import fact_trade_monthly
from panelmart.plans.incremental import append_staging
from panelmart.sources.workspace import new_run_id, workspace

D = dt.date


@pytest.mark.parametrize("name,job,sql", [
    ("stage_trade", model.stage_trade, model.STAGE_TRADE_SQL),
    ("stage_all_layouts", model.stage_all_layouts, model.STAGE_ALL_LAYOUTS_SQL),
    ("build_dim_date", model.build_dim_date, model.BUILD_DIM_DATE_SQL),
    ("build_dim_series", model.build_dim_series, model.BUILD_DIM_SERIES_SQL),
    ("build_dim_event", model.build_dim_event, model.BUILD_DIM_EVENT_SQL),
    ("build_fact_trade_monthly", model.build_fact_trade_monthly,
     model.BUILD_FACT_TRADE_MONTHLY_SQL),
    ("check_not_null", model.check_not_null, model.CHECK_NOT_NULL_SQL),
    ("check_group_size", model.check_group_size, model.CHECK_GROUP_SIZE_SQL),
    ("check_row_count", model.check_row_count, model.CHECK_ROW_COUNT_SQL),
    ("check_event_key", model.check_event_key, model.CHECK_EVENT_KEY_SQL),
    ("quality_report", model.quality_report, model.QUALITY_REPORT_SQL),
])
@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_matches_sql(spark, request, folder, name, job, sql):
    tables = request.getfixturevalue(folder)
    assert_same_rows(job(spark, tables), duck(tables, sql))


def _raw(spark, rows):
    schema = "period date, value double, series string, unit string, source string, ingested_at string"
    return spark.createDataFrame(rows, schema)


def test_worked_fact_example(spark):
    unit, src, at = "GBP_million", "FEED_MTS", "2024-01-01T00:00:00"
    rows = [
        (D(2020, 1, 1), 100.0, "uk_imports_fuels", unit, src, at),
        (D(2020, 1, 1), 0.0, "misc_exports", unit, src, at),
        (D(2020, 2, 1), 110.0, " uk_imports_fuels ", unit, src, at),
        (D(2020, 2, 1), -20.0, "misc_exports", unit, src, at),
        (D(2020, 3, 1), 0.0, "uk_imports_fuels", unit, src, at),
        (D(2020, 4, 1), 50.0, "uk_imports_fuels", None, src, at),
        (D(2020, 5, 1), None, "uk_imports_fuels", unit, src, at),
        (D(2020, 6, 1), 75.0, "uk_imports_fuels", unit, src, at),
        (None, 1.0, "uk_imports_fuels", unit, src, at),
        (D(2020, 7, 1), 1.0, None, unit, src, at),
    ]
    catalogue = spark.createDataFrame(
        [("uk_imports_fuels", "Fuel Imports", "energy", 0.3)],
        "series_id string, series_label string, commodity_category string, "
        "disruption_risk_weight double")
    stg = stage(_raw(spark, rows))
    assert stg.count() == 7
    assert stg.filter(F.col("unit").isNull()).count() == 1
    got = {r["trade_id"]: r for r in fact_trade_monthly(stg, catalogue, chunk_rows=12).collect()}
    expected = {
        1: ("misc_exports", D(2020, 1, 1), 0.0, None, 0.0, 0.0, None),
        4: ("misc_exports", D(2020, 2, 1), -20.0, None, -10.0, -10.0, 100.0),
        2: ("uk_imports_fuels", D(2020, 1, 1), 100.0, None, 100.0, 100.0, 0.0),
        3: ("uk_imports_fuels", D(2020, 2, 1), 110.0, 10.0, 105.0, 105.0, 4.76),
        5: ("uk_imports_fuels", D(2020, 3, 1), 0.0, -100.0, 70.0, 70.0, -100.0),
        6: ("uk_imports_fuels", D(2020, 4, 1), 50.0, None, 53.33, 65.0, -23.08),
        7: ("uk_imports_fuels", D(2020, 6, 1), 75.0, 50.0, 41.67, 67.0, 11.94),
    }
    assert sorted(got) == sorted(expected)
    for tid, exp in expected.items():
        r = got[tid]
        assert (r["series_id"], r["date_id"], r["value_gbp_m"], r["mom_change_pct"],
                r["rolling_3m_avg"], r["rolling_12m_avg"], r["deviation_from_12m_avg_pct"]) == exp
    assert got[1]["trade_direction"] == "export"
    assert got[1]["commodity_category"] is None
    assert str(got[1]["disruption_risk_weight"]) == "0.00"
    assert got[5]["period_label"] == "covid_disruption"
    assert got[2]["period_label"] == "pre_covid"
    assert str(got[2]["disruption_risk_weight"]) == "0.30"


def test_one_to_thirteen_last_row(spark):
    rows = [(D(2020, 1, 1) + dt.timedelta(days=31 * i), float(i + 1), "s", "u", "x", "t")
            for i in range(13)]
    out = fact_trade_monthly(stage(_raw(spark, rows)), None, chunk_rows=12)
    last = out.orderBy(F.col("date_id").desc()).first()
    assert (last["mom_change_pct"], last["rolling_3m_avg"], last["rolling_12m_avg"],
            last["deviation_from_12m_avg_pct"]) == (8.33, 12.0, 7.5, 73.33)


def test_chunked_windows_equal_whole_series(spark, sf001):
    """Cutting series into small chunks with context rows changes no metric."""
    stg = model.staged(spark, sf001).cache()
    whole = fact_trade_monthly(stg, None).toPandas().sort_values("trade_id").reset_index(drop=True)
    small = fact_trade_monthly(stg, None, chunk_rows=13).toPandas().sort_values(
        "trade_id").reset_index(drop=True)
    assert whole.equals(small)


def test_keys_are_gap_free_and_partitioning_free(spark, sf001):
    raw = spark.read.parquet(f"{sf001}/raw_panel.parquet")
    a = stage(raw).select("trade_id").toPandas()["trade_id"]
    assert sorted(a) == list(range(1, len(a) + 1))
    b = stage(raw.repartition(7)).toPandas().sort_values("trade_id").reset_index(drop=True)
    c = stage(raw.repartition(3, "series")).toPandas().sort_values("trade_id").reset_index(drop=True)
    cols = ["trade_id", "trade_date", "series_name", "value_gbp_m", "unit", "source"]
    assert b[cols].equals(c[cols])


def test_strict_cast_fails_on_bad_text(spark):
    raw = spark.createDataFrame([("2020-01-01", "x", "s", "u", "src", "t")],
                                "period string, value string, series string, unit string, "
                                "source string, ingested_at string")
    with pytest.raises(Exception):
        stage(raw).collect()


def test_event_key_rejects_repeats(spark):
    from panelmart.operators.dimensions import PrimaryKeyError, dim_event
    ev = spark.createDataFrame([("E1", "a", D(2020, 1, 1), None, None),
                                ("E1", "b", D(2020, 2, 1), None, None)],
                               "event_id string, event_name string, start_date date, "
                               "end_date date, description string")
    with pytest.raises(PrimaryKeyError):
        dim_event(ev)
    nulls = spark.createDataFrame([(None, "a", D(2020, 1, 1), None, None)], ev.schema)
    with pytest.raises(PrimaryKeyError):
        dim_event(nulls)


def test_window_tasks_are_cut_by_rows(spark, monkeypatch):
    monkeypatch.setattr(sequence, "TASK_ROWS", 100)
    rows = spark.range(2000).select((F.col("id") % 100).cast("string").alias("series_id"), F.col("id").alias("trade_id"),
                                    F.lit("2020-01-01").cast("date").alias("date_id"), F.lit(1.0).alias("value_gbp_m"))
    measured = trailing_metrics(rows)
    largest = measured.groupBy(F.spark_partition_id()).count().agg(F.max("count")).first()[0]
    assert measured.count() == 2000 and largest <= 400


def test_key_is_sorted_in_tasks_cut_by_rows(spark, sf0001, monkeypatch):
    monkeypatch.setattr(sequence, "TASK_ROWS", 500)
    written = []
    monkeypatch.setattr(sequence, "new_run_id", lambda: written.append(new_run_id()) or written[-1])
    keys = model.staged(spark, sf0001).agg(F.count("trade_id"), F.min("trade_id"), F.max("trade_id")).first()
    parts = spark.read.parquet(workspace(spark, "sequence", written[0])).groupBy("_seq_part").count()
    assert keys[0] == keys[2] > 5000 and keys[1] == 1
    assert parts.agg(F.max("count")).first()[0] <= 1500


def test_fact_sorts_only_write_what_the_fact_needs(spark, sf0001, monkeypatch):
    written = []
    monkeypatch.setattr(sequence, "new_run_id", lambda: written.append(new_run_id()) or written[-1])
    assert model.fact(spark, sf0001).count() > 5000
    columns = spark.read.parquet(workspace(spark, "sequence", written[0])).columns
    assert columns == ["trade_date", "series_name", "value_gbp_m", "_seq_part", "_seq_mid"]


def test_two_place_rounding_is_that_of_round(spark):
    values = [0.0, -0.0, 0.005, -0.005, 0.125, -0.125, 1.005, -0.003, 0.0049999999999999994, 2.675, 1e15, 4503599627370497.5,
              -1e300, 1e307, float("inf"), float("-inf"), float("nan"), None]
    df = spark.createDataFrame([(v,) for v in values], "x double").union(
        spark.range(200000).select((F.rand(1) * 2000 - 1000).alias("x"))).union(
        spark.range(-4000, 4000).select((F.col("id") / 800).alias("x")))
    text = [c.cast("string") for c in (r2("x"), F.round(F.col("x") * 100) / 100)]  # tells -0.0 from 0.0
    assert df.where(~text[0].eqNullSafe(text[1])).collect() == []


def test_added_rows_are_keyed_in_tasks_cut_by_rows(spark, monkeypatch):
    monkeypatch.setattr(sequence, "TASK_ROWS", 100)
    written = []
    monkeypatch.setattr(sequence, "new_run_id", lambda: written.append(new_run_id()) or written[-1])
    raw = spark.range(1000).selectExpr("date'2020-01-01' + int(id) as period", "'s' as series", "double(id) as value",
                                       "'u' as unit", "'o' as source", "'2024' as ingested_at")
    added = append_staging(spark.range(5, 6).toDF("trade_id"), raw)
    assert sorted(r["trade_id"] for r in added.collect()) == list(range(6, 1006))
    parts = spark.read.parquet(workspace(spark, "sequence", written[0])).groupBy("_seq_part").count()
    assert parts.agg(F.max("count")).first()[0] <= 300
