"""Loading fetch runs: the log against SQL and by hand, and the stored tables against full builds."""

from __future__ import annotations

import datetime as dt

import pytest
from comparison import assert_same_rows, duck
from pyspark.sql import functions as F

from panelmart.jobs.refresh import REFRESH_BY_RUN_SQL, refresh_by_run
from panelmart.operators.ingest import ingest
from panelmart.operators.staging import stage
from panelmart.operators.vintages import latest_vintage
from panelmart.plans import refresh
from panelmart.plans.fact import fact_trade_monthly
from panelmart.sources.tables import read_table
from panelmart.sources.versions import Versions

JAN, FEB = dt.date(2019, 1, 1), dt.date(2019, 2, 1)


def same(a, b):
    assert a.columns == b.columns and a.exceptAll(b).isEmpty() and b.exceptAll(a).isEmpty()


def test_runs_in_several_calls_equal_one(spark, sf001, tmp_path):
    payloads, codes, catalogue = (read_table(spark, sf001, t) for t in ("series_payloads", "series_codes", "series_catalogue"))
    whole = refresh_by_run(spark, sf001, str(tmp_path / "once"))
    assert_same_rows(whole, duck(sf001, REFRESH_BY_RUN_SQL))
    store = Versions(spark, str(tmp_path / "often"))
    first = payloads.agg(F.min("run_id")).first()[0]
    assert refresh.load_runs(store, payloads.where(F.col("run_id") == first), codes, catalogue) == 1
    store = Versions(spark, str(tmp_path / "often"))
    assert refresh.load_runs(store, payloads, codes, catalogue) == 2
    same(refresh.change_log(store), whole)
    assert refresh.load_runs(store, payloads, codes, catalogue) == 0
    stg = stage(ingest(payloads, codes))
    same(refresh.latest_values(store), latest_vintage(stg))
    same(refresh.stored_fact(store).drop("trade_id"), fact_trade_monthly(stg, catalogue).drop("trade_id"))
    ids = refresh.stored_fact(store).agg(F.count("*"), F.count_distinct("trade_id")).first()
    assert ids[0] == ids[1]


@pytest.fixture
def tables(spark):
    codes = spark.createDataFrame([("AAAA", "imports_a"), ("BBBB", "imports_b")], "code string, series string")
    catalogue = spark.createDataFrame([], "series_id string, series_label string, commodity_category string, "
                                          "disruption_risk_weight decimal(3,2)")
    return codes, catalogue


def test_what_counts_as_a_change(spark, tables, tmp_path):
    def run(run_id, day, code, **months):
        body = ",".join(f'{{"date":"2019 {m}","value":"{v}"}}' for m, v in months.items())
        return (run_id, run_id, code, dt.datetime(2020, 1, day), 200, f'{{"months":[{body}]}}')

    # responses made up for the test; run 3 was fetched before run 2
    rows = [run(1, 10, "AAAA", JAN="5", FEB="x"), run(2, 20, "AAAA", JAN="6", FEB="7"), run(3, 15, "AAAA", JAN="9"),
            run(4, 30, "AAAA", JAN="6"), run(5, 31, "BBBB", JAN="1"), (6, 6, "BBBB", dt.datetime(2020, 2, 1), 500, None)]
    payloads = spark.createDataFrame(rows, "payload_id long, run_id long, series_code string, fetched_at timestamp_ntz, "
                                           "http_status int, body string")
    store = Versions(spark, str(tmp_path))
    for split in (F.col("run_id") <= 2, F.col("run_id") <= 4, F.lit(True)):
        refresh.load_runs(store, payloads.where(split), *tables)
    assert sorted(map(tuple, refresh.change_log(store).collect())) == [
        (1, "imports_a", JAN, "added", None, 5.0), (2, "imports_a", JAN, "revised", 5.0, 6.0),
        (2, "imports_a", FEB, "added", None, 7.0), (5, "imports_b", JAN, "added", None, 1.0)]
    latest = {(r["series_name"], r["trade_date"]): (r["value_gbp_m"], r["versions"]) for r in refresh.latest_values(store).collect()}
    assert latest == {("imports_a", JAN): (6.0, 4), ("imports_a", FEB): (7.0, 1), ("imports_b", JAN): (1.0, 1)}
    # the other series' fact kept its first rows
    assert store.read("fact").where("series_id = 'imports_a'").select("generation").distinct().count() == 2
    assert store.read("fact").where("series_id = 'imports_b'").count() == 1


def test_nothing_to_load(spark, tables, tmp_path):
    payloads = spark.createDataFrame([], "payload_id long, run_id long, series_code string, fetched_at timestamp_ntz, "
                                         "http_status int, body string")
    store = Versions(spark, str(tmp_path))
    assert refresh.load_runs(store, payloads, *tables) == 0
    assert refresh.change_log(store) is None and refresh.latest_values(store) is None
