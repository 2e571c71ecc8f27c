"""Strict screening and staging, printed totals and backfill requests; all values are made up for the tests."""

import pytest
from builders import LandingBuilder, ts

from ceres import jobs
from ceres.plans import ingest, marts, readings


def test_bodies_are_screened_before_loading(spark, tmp_dir):
    b = LandingBuilder()
    stats = b.request("statistics", "https://s.example/values/t/1612/n3/all")
    bodies = [b'[{"V": "1"}, {}]', b"[]", b" \n", None, b'[{"V": 1}', b"[{'V': 1}]", b"[] x", b'{"V": 1}', b"[1]", b"\xff[]", b"[NaN]"]
    for i, body in enumerate(bodies):
        b.response(stats, ts(i), body=body)
    b.response(stats, ts(20), status=503, body=b"[]")
    folder = b.write(spark, f"{tmp_dir}/in")
    rows = ingest.api_body_screen(spark, folder).orderBy("response_id").collect()
    assert [(r.reason, r.records) for r in rows] == [
        (None, 2), (None, 0), ("empty", None), ("empty", None), *[("not_json", None)] * 3,
        *[("not_records", None)] * 2, *[("not_json", None)] * 2, ("status", None)]
    assert not jobs.ingest_statistics_job(spark, folder, f"{tmp_dir}/out")
    assert spark.read.parquet(f"{tmp_dir}/out/raw/rejected_statistics").count() == 10


def workbook() -> LandingBuilder:
    b = LandingBuilder()
    book = b.response(b.request("workbook", "https://w.example/a.xls"), ts(0), content_type="application/x", head=b"\xd0\xcf")
    for sheet in (0, 1, 2):
        b.sheet(book, "Soja", sheet, [["UF", "2019/20", "2020/2021"], ["NORTE", "7", None], ["AC", "2", "3"], ["pa", "4", "1"],
                                      ["Mato Grosso", "5", "6"], [None, "9", "9"], [" ", None, None], ["Brasil ", "6", "x"], []])
    return b


def test_totals_and_strict_staging(spark, tmp_dir):
    folder = workbook().write(spark, f"{tmp_dir}/in")
    totals = ingest.harvest_totals_check(spark, folder).orderBy("sheet", "row_no").collect()
    assert [tuple(r)[1:] for r in totals] == [(s, n, 1, region, "2019/20", reported, 6.0, diff) for s in (0, 2)
                                             for n, region, reported, diff in ((6, "NORTE", 7.0, 1.0), (12, "BRASIL", 6.0, 0.0))]
    rows = marts.stg_production_strict(spark, folder).orderBy("state_code").collect()
    assert [tuple(r) for r in rows] == [(2020, "soja", s, v, v) for s, v in (("AC", 2000.0), ("MT", 5000.0), ("PA", 4000.0))]
    with pytest.raises(ValueError):
        jobs.stage_strict_job(spark, folder, f"{tmp_dir}/out", stop_on_reject=True)
    jobs.stage_strict_job(spark, folder, f"{tmp_dir}/out")
    rejected = spark.read.parquet(f"{tmp_dir}/out/raw/rejected_harvest").groupBy("reason").count().collect()
    assert dict(map(tuple, rejected)) == {"invalid_season": 3, "blank_state": 3}


def test_missing_dates(spark):
    stations = spark.createDataFrame([(" A1 ",), ("A1",), ("B2",), ("",), (None,), ("C3",)], "cd_estacao string")
    days = [("A1", "2020-01-02"), ("A1", "2020-01-02"), ("A1", "2020-01-05"), ("Z9", "2020-01-01"), ("A1", "2019-12-31")]
    days += [("C3", f"2020-01-0{i}") for i in range(1, 6)]
    found = spark.createDataFrame(days, "station_code string, day string").selectExpr("station_code", "cast(day as date) reading_date")
    rows = readings.missing_dates(stations, found, "2020-01-01", "2020-01-05").orderBy("cd_estacao", "start_date").collect()
    assert [tuple(r)[:4] for r in rows] == [("A1", "2020-01-01", "2020-01-01", 1), ("A1", "2020-01-03", "2020-01-04", 2),
                                           ("B2", "2020-01-01", "2020-01-05", 5)]
    assert rows[1].path == "/estacao/historico/2020-01-03/2020-01-04/A1"
