"""Month levels and what is told from them, by hand and against plain Python."""

from __future__ import annotations

import datetime as dt
import math
import random

import numpy as np
import pytest

from panelmart.jobs import levels as jobs
from panelmart.operators import levels as ops
from panelmart.operators.staging import stage_unkeyed

EVENTS = "event_id string, start_date date, end_date date"
CATALOGUE = "series_id string, commodity_category string"


def month(t):
    return dt.date(2016 + t // 12, t % 12 + 1, 1)


@pytest.fixture(scope="session")
def make_levels(spark):
    def make(series):
        """series: name -> {months from 2016-01: level}"""
        rows = [(s, month(t), t, float(v)) for s, months in series.items() for t, v in months.items()]
        return spark.createDataFrame(rows, "series_name string, month date, t int, level double")
    return make


def test_the_latest_landing_of_a_month_counts(spark):
    rows = [(dt.date(2020, 3, 9), 5.0, " a", "u", "s", "2021"), (dt.date(2020, 3, 1), 7.0, "a", "u", "s", "2020"),
            (dt.date(2020, 4, 1), None, "a", "u", "s", "2020")]
    raw = spark.createDataFrame(rows, "period date, value double, series string, unit string, source string, ingested_at string")
    assert [tuple(r) for r in ops.month_levels(stage_unkeyed(raw)).collect()] == [("a", dt.date(2020, 3, 1), 50, 5.0)]


def test_a_missing_month_ends_an_episode(spark, make_levels):
    calm = {t: 100 for t in range(12)}
    levels = make_levels({"a": calm | {12: 200, 13: 150, 15: 180, 16: 10, 17: 100}, "b": calm, "z": {0: 0, 1: 0}})
    events = spark.createDataFrame([("E2", dt.date(2017, 2, 28), None), ("E10", dt.date(2017, 1, 31), dt.date(2017, 1, 31)),
                                    ("E3", dt.date(2017, 4, 1), dt.date(2017, 1, 1)), ("E4", dt.date(2030, 1, 1), None)], EVENTS)
    got = sorted(map(tuple, ops.disruption_episodes(levels, events).collect()))
    # the trend in January is (11 * 100 + 200) / 12; from March on it has 11 levels, as February's successor is missing
    assert got == [("a", month(12), month(13), 2, "above", 84.62, ["E10", "E2"]),
                   ("a", month(15), month(15), 1, "above", round((180 / (1330 / 11) - 1) * 100, 2), ["E2"]),
                   ("a", month(16), month(16), 1, "below", round((10 / (1240 / 11) - 1) * 100, 2), ["E2"])]


def test_warnings_depend_on_the_past_alone(spark, make_levels):
    pick = random.Random(1)
    series = {f"s{k}": {t: 100 + k % 5 * 12 * math.sin(t / 2) + pick.gauss(0, 8) for t in range(120)} for k in range(40)}
    rows = {(r[0], r[1]): r for r in ops.early_warning(make_levels(series)).collect()}
    assert len(rows) == 40 * 24 and all(0 <= r["probability"] <= 1 for r in rows.values())
    changed = {s: {t: v if t < 110 else 999 for t, v in months.items()} for s, months in reversed(series.items())}
    for r in ops.early_warning(make_levels(changed)).collect():
        if r["month"] < month(110):
            assert r["probability"] == rows[r[0], r[1]]["probability"]
    assert rows["s0", month(119)]["disrupted_next"] is None
    known = [r for r in rows.values() if r["disrupted_next"] is not None]
    past = ops.with_deviation(make_levels(series)).where("t < 96 and deviation is not null")
    share = past.where("abs(deviation) > 15").count() / past.count()
    error = sum((r["probability"] - r["disrupted_next"]) ** 2 for r in known)
    assert error <= 0.85 * sum((share - r["disrupted_next"]) ** 2 for r in known)


def test_backtest_equals_a_refit_at_every_cutoff(make_levels):
    pick = random.Random(2)
    months = {t: 1e6 + 3 * t + 20 * math.sin(t / 2) + pick.gauss(0, 5) for t in range(-3, 60) if t not in (20, 50)}
    levels = make_levels({"a": months, "short": {t: 1 for t in range(35)}, "flat": {t: 1 for t in range(-60, 40, 12)}})
    got = {r["horizon"]: tuple(r)[2:] for r in ops.forecast_backtest(levels).collect()}
    known = [t for t in months if t >= 0]
    season = lambda t: np.sin(2 * np.pi * np.asarray(t) / 12 - np.pi / 2)
    errors = {}
    for n in range(36, len(known) + 1):
        x = np.array(known[:n], float)
        fit, *_ = np.linalg.lstsq(np.c_[np.ones(n), x, season(x)], np.array([months[t] for t in known[:n]]), rcond=None)
        for h in range(1, 13):
            t = known[n - 1] + h
            if t in months and t - 12 in months:
                errors.setdefault(h, []).append((abs(months[t] - fit @ [1, t, season(t)]), abs(months[t] - months[t - 12])))
    assert got.keys() == errors.keys()
    for h, cases in errors.items():
        model, naive = np.mean(cases, 0)
        assert got[h] == pytest.approx((len(cases), model, naive, 1 - model / naive), rel=1e-6)


def test_events_are_measured_against_peers(spark, make_levels):
    flat = lambda inside: {t: 100 for t in range(6)} | {6: inside, 7: inside}
    levels = make_levels({"x1": flat(150), "x2": flat(130), "p1": flat(90), "p2": flat(110), "p3": flat(120), "all": flat(0), "late": {6: 5}})
    catalogue = spark.createDataFrame([("x1", "fuel"), ("x2", "fuel"), ("p1", "food"), ("p2", "food"), ("p3", "wood"), ("all", "headline"),
                                       ("late", "fuel")], CATALOGUE)
    events = spark.createDataFrame([("E1", dt.date(2016, 7, 20), None), ("E2", dt.date(2016, 7, 1), dt.date(2016, 7, 2))], EVENTS)
    exposure = spark.createDataFrame([("E1", "fuel"), ("E1", "fuel"), ("E2", "fuel"), ("E2", "food"), ("E2", "wood"), ("E1", None)],
                                     "event_id string, commodity_category string")
    got = [tuple(r) for r in ops.exposed_event_effect(levels, catalogue, events, exposure).collect()]
    assert got == [("E1", 2, 3, 40.0, 10.0, 30.0)]  # E2 has no peers


def test_a_partner_that_leaves_counts_as_moved(spark, make_levels):
    levels = make_levels({"imports_b": {0: 60, 12: 50}, "imports_a": {0: 40, 12: -1}, "imports_c": {12: 50}, "exports_d": {0: 9}, "imports_e": {0: 9}})
    catalogue = spark.createDataFrame([(f"{s}", "partner") for s in ("imports_a", "imports_b", "imports_c", "exports_d")], CATALOGUE)
    first, second = sorted(map(tuple, ops.partner_diversification(levels, catalogue).collect()))
    assert first == (month(0), 2, 100.0, pytest.approx(0.52), "imports_b", 0.6, None)
    assert second == (month(12), 2, 100.0, 0.5, "imports_b", 0.5, pytest.approx(0.5))


def test_stand_in_series_keep_their_row(make_levels):
    observed = make_levels({"a": {0: 10, 1: 20, 2: 30, 9: 5}, "flat": {0: 3, 1: 3}, "zero": {0: 0}, "only seen": {0: 1}})
    made = make_levels({"a": {0: 12, 1: 19, 2: 33, 3: 7}, "flat": {0: 1, 1: 2}, "zero": {0: 4}, "never seen": {0: 1, 1: 2}})
    got = {r[0]: tuple(r)[1:] for r in ops.stand_in_fidelity(observed, made).collect()}
    assert got == {"a": (4, 3, round(4 / 60 * 100, 6), 10.0, pytest.approx(np.corrcoef([10, 20, 30], [12, 19, 33])[0, 1])),
                   "flat": (2, 2, -50.0, 50.0, None), "zero": (1, 1, None, None, None), "never seen": (2, 0, None, None, None)}


@pytest.mark.parametrize("job", [jobs.stand_in_fidelity, jobs.explain_disruptions, jobs.disruption_early_warning, jobs.forecast_backtest, jobs.exposed_event_effect,
                                 jobs.partner_diversification, jobs.reconcile_quarters, jobs.release_punctuality], ids=lambda j: j.__name__)
def test_odd_tables(spark, odd, job):
    assert job(spark, odd).count() > 0
