"""Payload ingestion against its SQL statements and the worked payload cases."""

from __future__ import annotations

import datetime as dt

import pytest
from comparison import assert_same_rows, duck
from pyspark.sql import functions as F

from panelmart.jobs import ingest
from panelmart.operators import ingest as ops

CASES = [
    (ingest.flatten_months, ingest.FLATTEN_MONTHS_SQL),
    (ingest.ingest_payloads, ingest.INGEST_PAYLOADS_SQL),
    (ingest.ingest_status, ingest.INGEST_STATUS_SQL),
    (ingest.invalid_payloads, ingest.INVALID_PAYLOADS_SQL),
    (ingest.payload_parse_failures, ingest.PAYLOAD_PARSE_FAILURES_SQL),
    (ingest.unconfigured_payload_codes, ingest.UNCONFIGURED_PAYLOAD_CODES_SQL),
    (ingest.payloads_to_fact, ingest.PAYLOADS_TO_FACT_SQL),
    (ingest.stale_series, ingest.STALE_SERIES_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_matches_sql(spark, request, folder, job, sql):
    tables = request.getfixturevalue(folder)
    assert_same_rows(job(spark, tables), duck(tables, sql))


def _payloads(spark, bodies):
    ts = dt.datetime(2020, 7, 2, 6, 10, 21, 944100)
    rows = [(i + 1, "ELTQ", 1, ts, 200, b) for i, b in enumerate(bodies)]
    return spark.createDataFrame(rows, "payload_id long, series_code string, run_id long, "
                                       "fetched_at timestamp_ntz, http_status int, body string")


def test_worked_payloads(spark):
    codes = spark.createDataFrame([("ELTQ", "uk_imports_fuels")], "code string, series string")
    p = _payloads(spark, ['{"months":[{"date":"2019 JAN","value":"12.5"}]}',
                          '{"months":[{"date":"2019 Q1","value":"1,234"},{}]}',
                          '{}', '{"months":[]}', '{oops', None, 'null',
                          '{"months":[{"date":"2019 jan","value":""},{"date":"2019 Jan",'
                          '"value":"x"},{"date":"2019-01","value":"NaN"},{"value":"1d"}]}'])
    rows = ops.ingest(p, codes).orderBy("payload_id").collect()
    assert [(r["period"], r["value"]) for r in rows if r["payload_id"] == 1] == \
        [(dt.date(2019, 1, 1), 12.5)]
    assert [(r["period"], r["value"]) for r in rows if r["payload_id"] == 2] == [(None, None)] * 2
    assert all(r["value"] is None for r in rows if r["payload_id"] == 8)
    assert rows[0]["ingested_at"] == "2020-07-02T06:10:21.944100"
    reasons = {r["payload_id"]: r["reason"] for r in ops.invalid_payloads(p).collect()}
    assert reasons == {3: "no_months", 4: "empty_months", 5: "not_json", 6: "null_body",
                       7: "not_json"}
    status = ops.ingest_status(p, codes).first()
    assert status["rows"] == 7 and status["no_data"] is False


def test_odd_json_keeps_its_rows(spark):
    codes = spark.createDataFrame([("ELTQ", "uk_imports_fuels")], "code string, series string")
    one = '{"months":[{"date":"2019 JAN","value":"12.5"}]}'
    # bodies made up for the test
    p = _payloads(spark, [f"\n {one}\r\n", f"{one} more", f"{one}{one}",
                          '{"months":[5,"x",{"date":"2019 FEB","value":"1"}]}',
                          '{"months":[{"date":"2019 JAN","value":1.50},{"date":"2019 FEB","value":1.2345e+03}]}',
                          '{"months":[{"date":"2019 JAN\\n","value":"12.5\\n"}]}', f'"{{}}"', f"{one},{one}"])
    got = [(r["payload_id"], r["element_index"], r["date_text"], r["value_text"]) for r in
           ops.flatten_months(p).orderBy("payload_id", "element_index").collect()]
    assert got == [(1, 0, "2019 JAN", "12.5"), (4, 0, None, None), (4, 1, None, None), (4, 2, "2019 FEB", "1"),
                   (5, 0, "2019 JAN", "1.50"), (5, 1, "2019 FEB", "1.2345e+03"), (6, 0, "2019 JAN\n", "12.5\n")]
    last = ops.ingest(p, codes).where("payload_id = 6").first()
    assert last["period"] is None and last["value"] is None
    assert {r["payload_id"]: r["reason"] for r in ops.invalid_payloads(p).collect()} == \
        {2: "not_json", 3: "not_json", 7: "not_json", 8: "not_json"}


def test_bodies_that_only_look_like_an_object(spark):
    one = '{"months":[{"date":"2019 JAN","value":"12.5"}]}'
    # bodies made up for the test
    bad = [one + "]", one + "] junk", one.replace('"', "'"), '{"months":[{"date":"2019 JAN","value":NaN}]}',
           '{"x":NaN,"months":[{}]}', '{"months":[{"value":01}]}', '{"months":[{"value":1.2.3}]}', "{},{}]", ""]
    good = [one, '{"months":[{"value":-0.50e2 }],"note":"\\"value\\":5,]"}']
    p = _payloads(spark, bad + good)
    assert [(r["payload_id"], r["value_text"]) for r in ops.flatten_months(p).orderBy("payload_id").collect()] == \
        [(len(bad) + 1, "12.5"), (len(bad) + 2, "-0.50e2")]
    assert {r["reason"] for r in ops.invalid_payloads(p).collect()} == {"not_json"}


def test_payload_files_are_one_row_each(spark, tmp_path):
    from panelmart.sources.payloads import read_payload_files
    texts = {"AAAA": '{\n  "months": [\n    {"date": "2019 JAN", "value": "1"}\n  ]\n}\n',
             "BBBB": '{"months":[]}', "CCCC": "{broken\n"}
    for code, text in texts.items():
        (tmp_path / f"{code}.json").write_text(text)
    got = read_payload_files(spark, str(tmp_path))
    assert {r["series_code"]: r["body"] for r in got.collect()} == texts
    assert [r["date_text"] for r in ops.flatten_months(got).collect()] == ["2019 JAN"]


def test_empty_run_keeps_previous_raw_panel(spark):
    from panelmart.jobs.ingest import land_raw_panel
    from panelmart.jobs.model import warehouse
    first = spark.createDataFrame([(1, dt.date(2020, 1, 1), 1.0, "s", "u", "x", "t")],
                                  "payload_id long, period date, value double, series string, "
                                  "unit string, source string, ingested_at string")
    name = "raw_panel_keep_test"
    land_raw_panel(spark, first, name)
    assert land_raw_panel(spark, first.limit(0), name).count() == 0
    assert warehouse(spark).read(name).count() == 1


def test_stale_series_measures_from_the_newest_fetch(spark):
    good = '{"months":[{"date":"2019 JAN","value":"1"}]}'
    rows = [(1, "FRESH", 1, dt.datetime(2021, 3, 30, 9), 200, good),
            (2, "OLD", 1, dt.datetime(2021, 1, 1, 9), 200, good),
            (3, "OLD", 2, dt.datetime(2021, 3, 31, 23), 200, '{"months":[]}'),
            (4, "EDGE", 1, dt.datetime(2021, 2, 14, 0), 200, good),
            (5, "BROKEN", 1, dt.datetime(2021, 3, 1), 500, "{oops")]
    payloads = spark.createDataFrame(rows, "payload_id long, series_code string, run_id long, "
                                           "fetched_at timestamp_ntz, http_status int, "
                                           "body string")
    codes = spark.createDataFrame([(c, c.lower()) for c in
                                   ["FRESH", "OLD", "EDGE", "BROKEN", "NEVER"]],
                                  "code string, series string")
    got = {r["code"]: r for r in ops.stale_series(payloads, codes, 45).collect()}
    assert got["FRESH"]["days_since_usable"] == 1 and got["FRESH"]["stale"] is False
    assert got["OLD"]["payloads"] == 2 and got["OLD"]["days_since_usable"] == 89
    assert got["OLD"]["last_fetched_at"] == dt.datetime(2021, 3, 31, 23)
    assert got["OLD"]["stale"] is True
    assert got["EDGE"]["days_since_usable"] == 45 and got["EDGE"]["stale"] is False
    assert got["BROKEN"]["last_usable_at"] is None and got["BROKEN"]["stale"] is True
    assert got["NEVER"]["payloads"] == 0 and got["NEVER"]["stale"] is True


def test_each_response_is_a_file_read_whole(spark, sf0001, tmp_path):
    from panelmart.sources.payloads import read_responses, write_responses
    from panelmart.sources.tables import read_table
    payloads = read_table(spark, sf0001, "series_payloads")
    write_responses(payloads, str(tmp_path / "all"))
    got = {r["payload_id"]: r for r in ops.element_counts(read_responses(spark, str(tmp_path / "all"))).collect()}
    rows = {r["payload_id"]: r["n"] for r in ops.flatten_months(payloads).groupBy("payload_id").agg(F.count("*").alias("n")).collect()}
    want = {r["payload_id"]: (r["series_code"], r["body"] + "\n", rows.get(r["payload_id"], 0))
            for r in payloads.collect() if r["body"] is not None}
    assert {i: (r["series_code"], r["body"], r["elements"]) for i, r in got.items()} == want
    # codes and bodies made up for the test
    odd = [(-1, " a/b-%2F é", "\r\n x \r"), (2019, "01", ""), (3, "A", None), (4, "", "{\n}")]
    write_responses(spark.createDataFrame(odd, "payload_id long, series_code string, body string"), str(tmp_path / "odd"))
    assert sorted(map(tuple, read_responses(spark, str(tmp_path / "odd")).collect())) == [
        (i, code, body + "\n") for i, code, body in sorted(odd[:2] + odd[3:])]


def test_many_responses_share_a_folder(spark, tmp_path):
    from panelmart.sources.payloads import read_responses, write_responses
    rows = [(i // 2, " a/b-%2F é", f"{i}") for i in range(1000)]  # ids, codes and bodies made up for the test
    payloads = spark.createDataFrame(rows, "payload_id long, series_code string, body string")
    write_responses(payloads, str(tmp_path / "plain"))
    files = [p for p in (tmp_path / "plain").rglob("*") if p.is_file()]
    assert len(files) == len(rows)
    assert len({p.parent for p in files}) <= 4 * spark.sparkContext.defaultParallelism
    assert read_responses(spark, str(tmp_path / "plain")).rdd.getNumPartitions() <= 4 * spark.sparkContext.defaultParallelism
    # the same disk, by a path that only Spark can open
    spark.conf.set("fs.viewfs.mounttable.responses.link./in", f"file://{tmp_path}")
    write_responses(payloads.where("payload_id < 20 and body % 2 = 0"), "viewfs://responses/in/stored")
    want = [(i, code, body + "\n") for i, code, body in rows]
    assert sorted(map(tuple, read_responses(spark, str(tmp_path / "plain")).collect())) == sorted(want)
    assert sorted(map(tuple, read_responses(spark, "viewfs://responses/in/stored").collect())) == sorted(want[:40:2])


def test_quarters_are_compared_with_their_months(spark):
    def body(months, quarters):
        part = lambda rows: ",".join(f'{{"date":"{d}","value":"{v}"}}' for d, v in rows)
        return f'{{"months":[{part(months)}],"quarters":[{part(quarters)}]}}'

    # figures made up for the test: January is repeated, and its last value is no number
    months = [("2019 JAN", 1), ("2019 JAN", 2.5), ("2019 JAN", "x"), ("2019 FEB", 3), ("2019 MAR", 4), ("2019 APR", 7)]
    p = _payloads(spark, [body(months, [("2019 Q1", 10), ("2019 Q2", 7), ("2019 Q5", 1), ("2019 Q3", 1), ("2019 Q1", "n"), ("2019 Q1", 9.5)]),
                          '{"months":[],"quarters":5}', body([], [("2020 Q4", 1)]), '{"quarters":[{"date":"2019 Q1","value":"1"}]}', "{"])
    got = [tuple(r) for r in ops.reconcile_quarters(p).orderBy("payload_id", "element_index").collect()]
    assert got == [(1, 0, "ELTQ", dt.date(2019, 1, 1), 10.0, 3, 9.5, 0.5), (1, 1, "ELTQ", dt.date(2019, 4, 1), 7.0, 1, 7.0, None),
                   (1, 3, "ELTQ", dt.date(2019, 7, 1), 1.0, 0, None, None), (1, 5, "ELTQ", dt.date(2019, 1, 1), 9.5, 3, 9.5, 0.0),
                   (3, 0, "ELTQ", dt.date(2020, 10, 1), 1.0, 0, None, None)]


def test_releases_at_month_ends_and_pending_ones(spark):
    day = dt.date
    schedule = spark.createDataFrame([("END", day(2021, 1, 31), 1, 2), ("ONCE", day(2021, 1, 10), 0, 0), ("NEVER", day(2021, 4, 20), 3, 9),
                                      ("LATER", day(2021, 5, 2), 1, 0)], "code string, first_due date, every_months int, grace_days int")
    good, empty = '{"months":[{}]}', '{"months":[]}'
    rows = [("END", (2021, 1, 30), good), ("END", (2021, 2, 2), good), ("END", (2021, 2, 1), empty), ("END", (2021, 3, 30), good),
            ("ONCE", (2021, 4, 1), good), ("end", (2021, 3, 31), good), ("OTHER", (2021, 5, 1), good)]
    payloads = spark.createDataFrame([(c, dt.datetime(*d, 23), b) for c, d, b in rows], "series_code string, fetched_at timestamp_ntz, body string")
    got = sorted(map(tuple, ops.release_punctuality(schedule, payloads).collect()))
    assert got == [("END", day(2021, 1, 31), day(2021, 2, 2), 2, "on_time"), ("END", day(2021, 2, 28), day(2021, 3, 30), 30, "late"),
                   ("END", day(2021, 3, 31), None, None, "missed"), ("END", day(2021, 4, 30), None, None, "pending"),
                   ("NEVER", day(2021, 4, 20), None, None, "missed"), ("ONCE", day(2021, 1, 10), day(2021, 4, 1), 81, "late")]
