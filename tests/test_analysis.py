"""Profiles, analyses, vintages, roll-ups and events against their SQL statements, and the
estimates against exact counts within their stated error."""

from __future__ import annotations

import math

import pytest
from comparison import assert_same_rows, duck
from pyspark.sql import functions as F

from panelmart.jobs import analysis, profile
from panelmart.operators import events, sequence
from panelmart.operators.vintages import KEY

CASES = [
    (profile.table_shape, profile.TABLE_SHAPE_SQL),
    (profile.null_counts, profile.NULL_COUNTS_SQL),
    (profile.period_range, profile.PERIOD_RANGE_SQL),
    (profile.distinct_series, profile.DISTINCT_SERIES_SQL),
    (profile.series_count, profile.SERIES_COUNT_SQL),
    (profile.series_summary, profile.SERIES_SUMMARY_SQL),
    (profile.calibrated_panel_summary, profile.CALIBRATED_PANEL_SUMMARY_SQL),
    (profile.profile_raw_panel, profile.PROFILE_RAW_PANEL_SQL),
    (profile.landing_volume_by_series, profile.LANDING_VOLUME_BY_SERIES_SQL),
    (profile.preview_raw_panel, profile.PREVIEW_RAW_PANEL_SQL),
    (profile.preview_fact, profile.PREVIEW_FACT_SQL),
    (analysis.latest_month_per_series, analysis.LATEST_MONTH_PER_SERIES_SQL),
    (analysis.deviation_alerts, analysis.DEVIATION_ALERTS_SQL),
    (analysis.era_comparison, analysis.ERA_COMPARISON_SQL),
    (analysis.mom_extremes, analysis.MOM_EXTREMES_SQL),
    (analysis.top_movers_by_month, analysis.TOP_MOVERS_BY_MONTH_SQL),
    (analysis.series_coverage, analysis.SERIES_COVERAGE_SQL),
    (analysis.series_gaps, analysis.SERIES_GAPS_SQL),
    (analysis.uncatalogued_series, analysis.UNCATALOGUED_SERIES_SQL),
    (analysis.unobserved_catalogue_entries, analysis.UNOBSERVED_CATALOGUE_ENTRIES_SQL),
    (analysis.duplicate_series_months, analysis.DUPLICATE_SERIES_MONTHS_SQL),
    (analysis.upsert_latest_vintage, analysis.UPSERT_LATEST_VINTAGE_SQL),
    (analysis.revision_history, analysis.REVISION_HISTORY_SQL),
    (analysis.category_monthly_totals, analysis.CATEGORY_MONTHLY_TOTALS_SQL),
    (analysis.era_category_rollup, analysis.ERA_CATEGORY_ROLLUP_SQL),
    (analysis.date_event_bridge, analysis.DATE_EVENT_BRIDGE_SQL),
    (analysis.event_overlay, analysis.EVENT_OVERLAY_SQL),
    (analysis.event_impact, analysis.EVENT_IMPACT_SQL),
    (analysis.event_overlaps, analysis.EVENT_OVERLAPS_SQL),
    (analysis.risk_score, analysis.RISK_SCORE_SQL),
    (analysis.yoy_change_by_month, analysis.YOY_CHANGE_BY_MONTH_SQL),
    (analysis.vintage_revision_triangle, analysis.VINTAGE_REVISION_TRIANGLE_SQL),
    (analysis.event_window_comparison, analysis.EVENT_WINDOW_COMPARISON_SQL),
    (analysis.category_share_of_headline, analysis.CATEGORY_SHARE_OF_HEADLINE_SQL),
    (analysis.first_release_bias, analysis.FIRST_RELEASE_BIAS_SQL),
    (analysis.seasonal_index, analysis.SEASONAL_INDEX_SQL),
    (analysis.trade_balance_by_category, analysis.TRADE_BALANCE_BY_CATEGORY_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_matches_sql(spark, request, folder, job, sql):
    tables = request.getfixturevalue(folder)
    assert_same_rows(job(spark, tables), duck(tables, sql), float_tol=1e-9)


def test_approx_series_count_within_error(spark, sf001):
    exact = duck(sf001, "SELECT count(DISTINCT regexp_replace(series, '^\\p{Zs}+|\\p{Zs}+$', '', 'g'))"
                        " AS n FROM raw_panel")["n"][0]
    est = profile.approx_series_count(spark, sf001).first()["approx_series"]
    assert est >= 0 and abs(est - exact) <= 0.05 * exact


def test_heavy_series_bounds(spark, odd):
    exact = duck(odd, "SELECT regexp_replace(series, '^\\p{Zs}+|\\p{Zs}+$', '', 'g') AS s, "
                      "count(*) AS c FROM raw_panel WHERE series IS NOT NULL GROUP BY 1")
    n = duck(odd, "SELECT count(*) AS n FROM raw_panel")["n"][0]
    got = {r["series"]: r["rows_estimate"] for r in profile.approx_heavy_series(spark, odd).collect()}
    counts = dict(zip(exact["s"], exact["c"]))
    for s, c in counts.items():
        if c >= 0.01 * n:
            assert s in got
        if c < 0.005 * n:
            assert s not in got
    for s, est in got.items():
        assert abs(est - counts[s]) <= 0.001 * n


def test_value_quantiles_rank_error(spark, odd):
    got = profile.approx_value_quantiles(spark, odd).toPandas()
    vals = duck(odd, f"SELECT series_name, value_gbp_m FROM ({analysis.STAGE_TRADE_SQL})")
    groups = {k: sorted(g["value_gbp_m"]) for k, g in vals.groupby("series_name")}
    for r in got.itertuples():
        v = groups[r.series_name]
        n = len(v)
        assert r.rows == n
        for q, est in ((0.5, r.p50), (0.9, r.p90)):
            target = math.ceil(q * n)
            positions = [i + 1 for i, x in enumerate(v) if x == est]
            assert positions and min(abs(p - target) for p in positions) <= 0.01 * n + 1


def test_top_movers_is_limited_before_the_shuffle(spark, sf001):
    from panelmart.jobs.model import fact
    from panelmart.operators.analytics import top_movers
    plan = top_movers(fact(spark, sf001)).select("date_id")._jdf.queryExecution() \
        .executedPlan().toString()
    assert "WindowGroupLimit" in plan


def test_latest_vintage_merge_is_idempotent(spark, odd):
    from panelmart.operators.vintages import merge_latest
    incoming = analysis.latest_vintages(spark, odd).cache()
    once = merge_latest(None, incoming)
    twice = merge_latest(once, incoming)
    cols = once.columns
    assert sorted(map(tuple, once.select(cols).collect()), key=repr) == \
        sorted(map(tuple, twice.select(cols).collect()), key=repr)


def test_older_vintage_never_replaces_newer(spark):
    from panelmart.operators.vintages import merge_latest
    schema = ("series_name string, trade_date date, value_gbp_m double, unit string, "
              "source string, ingested_at string, versions long")
    import datetime as dt
    d = dt.date(2020, 1, 1)
    target = spark.createDataFrame([("s", d, 2.0, "u", "x", "2021-01-02T00:00:00", 2)], schema)
    older = spark.createDataFrame([("s", d, 9.0, "u", "x", "2020-06-01T00:00:00", 3),
                                   ("t", d, 1.0, "u", "x", None, 1)], schema)
    out = {r["series_name"]: r for r in merge_latest(target, older).collect()}
    assert out["s"]["value_gbp_m"] == 2.0 and out["s"]["versions"] == 3
    assert out["t"]["value_gbp_m"] == 1.0
    assert F is not None


def _d(text):
    import datetime as dt
    return dt.date.fromisoformat(text)


def test_year_on_year_matches_calendar_months(spark):
    from panelmart.operators.analytics import year_on_year
    rows = [("a", "2020-01-01", 100.0), ("a", "2021-01-01", 110.0), ("a", "2021-01-15", 5.0),
            ("a", "2021-03-01", 50.0), ("a", "2022-03-01", 60.0),
            ("b", "2020-06-01", 0.0), ("b", "2021-06-01", 7.0)]
    latest = spark.createDataFrame([(s, _d(d), v) for s, d, v in rows],
                                   "series_name string, trade_date date, value_gbp_m double")
    got = {(r["series_name"], r["month"].isoformat()): r for r in year_on_year(latest).collect()}
    assert len(got) == 6
    jan = got[("a", "2021-01-01")]
    assert (jan["value_gbp_m"], jan["observations"], jan["prior_year_value"]) == (115.0, 2, 100.0)
    assert jan["yoy_change_pct"] == 15.0
    assert got[("a", "2021-03-01")]["prior_year_value"] is None
    assert got[("a", "2022-03-01")]["yoy_change_pct"] == 20.0
    zero = got[("b", "2021-06-01")]
    assert zero["yoy_change"] == 7.0 and zero["yoy_change_pct"] is None


def test_revision_triangle_by_landing_month(spark):
    from panelmart.operators.vintages import revision_triangle
    d = _d("2020-01-01")
    stamps = [(10.0, "2020-02-03T00:00:00"), (11.0, "2020-02-20T00:00:00"),
              (12.0, "2020-05-01T00:00:00"), (99.0, "not a time"), (98.0, None)]
    stg = spark.createDataFrame([("s", d, v, "u", "x", t) for v, t in stamps],
                                "series_name string, trade_date date, value_gbp_m double, "
                                "unit string, source string, ingested_at string")
    got = [tuple(r) for r in revision_triangle(stg).orderBy("landing_month").select(
        "landing_month", "value_gbp_m", "landings", "previous_value", "revision", "release")
        .collect()]
    assert got == [(_d("2020-02-01"), 11.0, 2, None, None, 1),
                   (_d("2020-05-01"), 12.0, 1, 11.0, 1.0, 2)]


def test_event_window_comparison_phases(spark):
    from panelmart.operators.events import event_window_comparison
    levels = spark.createDataFrame(
        [("a", _d(d), v) for d, v in [("2019-12-01", 1000.0), ("2020-01-01", 10.0),
                                      ("2020-06-01", 20.0), ("2020-07-01", 30.0),
                                      ("2020-07-15", 40.0), ("2020-08-01", 50.0),
                                      ("2020-09-01", 60.0)]]
        + [("b", _d("2020-08-15"), 5.0)],
        "series_name string, trade_date date, value_gbp_m double")
    # E2 ends before it starts, so it covers nothing; E3 has no end.
    events = spark.createDataFrame(
        [("E1", "one", _d("2020-07-15"), _d("2020-08-31")),
         ("E2", "inverted", _d("2020-05-01"), _d("2020-04-01")),
         ("E3", "open", _d("2020-09-01"), None)],
        "event_id string, event_name string, start_date date, end_date date")
    got = {(r["event_id"], r["series_name"]): tuple(r)[2:]
           for r in event_window_comparison(levels, events, 6).collect()}
    assert got == {("E1", "a"): (3, 20.0, 2, 45.0, 125.0),
                   ("E1", "b"): (0, None, 1, 5.0, None),
                   ("E3", "a"): (4, 35.0, 1, 60.0, 71.43),
                   ("E3", "b"): (1, 5.0, 0, None, None)}


def test_category_share_of_headline_by_direction(spark):
    from panelmart.operators.rollups import category_share_of_headline
    m = _d("2021-01-01")
    rows = [("imports_all_goods_total", m, 100.0), ("imports_coal_x", m, 30.0),
            ("imports_coal_y", _d("2021-01-20"), 10.0), ("imports_grain_z", m, 75.0),
            ("exports_grain_w", m, 5.0), ("unknown_series", m, 1.0)]
    latest = spark.createDataFrame(rows, "series_name string, trade_date date, value_gbp_m double")
    catalogue = spark.createDataFrame(
        [("imports_all_goods_total", "headline"), ("imports_coal_x", "energy"),
         ("imports_coal_y", "energy"), ("imports_grain_z", "agrifood"),
         ("exports_grain_w", "agrifood")],
        "series_id string, commodity_category string")
    got = {(r["trade_direction"], r["commodity_category"]): r
           for r in category_share_of_headline(latest, catalogue).collect()}
    assert set(got) == {("import", "energy"), ("import", "agrifood"), ("export", "agrifood")}
    energy = got[("import", "energy")]
    assert (energy["series"], energy["category_value"], energy["share_pct"]) == (2, 40.0, 40.0)
    assert energy["components_value"] == 115.0 and energy["components_exceed"] is True
    exports = got[("export", "agrifood")]
    assert exports["headline_value"] is None and exports["share_pct"] is None
    assert exports["components_exceed"] is None


def test_first_release_bias_per_series(spark):
    from panelmart.operators.vintages import first_release_bias
    rows = [("s", "2020-01-01", 100.0, "2020-02-01T00:00:00"),
            ("s", "2020-01-01", 110.0, "2020-03-01T00:00:00"),
            ("s", "2020-02-01", 50.0, "2020-03-01T00:00:00"),
            ("s", "2020-03-01", 0.0, "2020-04-01T00:00:00"),
            ("s", "2020-03-01", 4.0, "2020-05-01T00:00:00"),
            ("s", "2020-04-01", 9.0, None)]
    stg = spark.createDataFrame([(s, _d(d), v, "u", "x", t) for s, d, v, t in rows],
                                "series_name string, trade_date date, value_gbp_m double, "
                                "unit string, source string, ingested_at string")
    r = first_release_bias(stg).first()
    assert (r["series_months"], r["revised_months"], r["max_versions"]) == (3, 2, 2)
    assert r["mean_revision"] == 14.0 / 3 and r["mean_abs_revision"] == 14.0 / 3
    # The zero first release has no percentage; the mean covers the other two months.
    assert r["mean_abs_revision_pct"] == 5.0


def test_seasonal_index_by_calendar_month(spark):
    from panelmart.operators.analytics import seasonal_index
    rows = [("2020-01-01", 10.0), ("2021-01-01", 30.0), ("2020-07-01", 40.0),
            ("2020-07-20", 20.0)]
    latest = spark.createDataFrame([("s", _d(d), v) for d, v in rows],
                                   "series_name string, trade_date date, value_gbp_m double")
    got = {r["month_of_year"]: r for r in seasonal_index(latest).collect()}
    assert got[1]["years"] == 2 and got[1]["mean_level"] == 20.0
    assert got[7]["years"] == 1 and got[7]["mean_level"] == 60.0
    assert got[1]["series_mean"] == 100.0 / 3
    assert abs(got[7]["seasonal_index"] - 1.8) < 1e-12


def test_trade_balance_by_category(spark):
    from panelmart.operators.rollups import trade_balance_by_category
    m = _d("2021-01-01")
    rows = [("exports_grain_a", m, 30.0), ("re_exports_grain_b", m, 5.0),
            ("imports_grain_c", m, 50.0), ("imports_coal_d", m, 7.0),
            ("imports_all_goods_total", m, 999.0), ("grain_stocks", m, 3.0)]
    latest = spark.createDataFrame(rows, "series_name string, trade_date date, value_gbp_m double")
    catalogue = spark.createDataFrame(
        [("exports_grain_a", "agrifood"), ("re_exports_grain_b", "agrifood"),
         ("imports_grain_c", "agrifood"), ("imports_coal_d", "energy"),
         ("imports_all_goods_total", "headline"), ("grain_stocks", "agrifood")],
        "series_id string, commodity_category string")
    got = {r["commodity_category"]: tuple(r)[2:]
           for r in trade_balance_by_category(latest, catalogue).collect()}
    assert got == {"agrifood": (35.0, 50.0, -15.0, 2, 1), "energy": (None, 7.0, -7.0, 0, 1)}


def test_event_overlaps_by_hand(spark):
    from panelmart.operators.events import event_overlaps
    rows = [("A", "2020-01-10", "2020-03-05"), ("B", "2020-03-05", None),
            ("C", "2020-03-06", "2020-03-20"), ("D", "2020-01-10", "2020-01-10"),
            ("E", "2020-02-01", "2020-01-01")]
    events = spark.createDataFrame(rows, "event_id string, start_date string, end_date string").select(
        "event_id", F.to_date("start_date").alias("start_date"), F.to_date("end_date").alias("end_date"))
    assert {tuple(r) for r in event_overlaps(events).collect()} == {
        ("A", "B", _d("2020-03-05"), _d("2020-03-05")), ("A", "D", _d("2020-01-10"), _d("2020-01-10")),
        ("B", "C", _d("2020-03-06"), _d("2020-03-20"))}


def test_staged_rows_are_dealt_out_by_series_month(spark, sf0001, monkeypatch):
    monkeypatch.setattr(sequence, "TASK_ROWS", 500)
    dealt = analysis.staged_by_month(spark, sf0001).withColumn("task", F.spark_partition_id())
    per_month = dealt.groupBy(*KEY).agg(F.count_distinct("task").alias("tasks"))
    assert per_month.agg(F.max("tasks")).first()[0] == 1
    assert dealt.select("task").distinct().count() > 5


def test_event_impact_takes_the_dates_of_the_fact(spark):
    fact = spark.sql("select 's' as series_id, date'2020-02-01' as date_id, 4D as value_gbp_m, 2D as deviation_from_12m_avg_pct")
    lasting = spark.sql("select 'e' as event_id, date'2020-01-01' as start_date, cast(null as date) as end_date")
    row = events.event_impact(fact, lasting, fact.select("date_id")).first()
    assert (row["event_id"], row["rows"], row["mean_deviation"]) == ("e", 1, 2.0)
