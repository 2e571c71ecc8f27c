"""Odd rows, repeated runs and other time zones (all values made up for the tests)."""

import datetime as dt

from builders import LandingBuilder, ts

from ceres import jobs
from ceres import tables as TB
from ceres.operators.graph import connected_components
from ceres.plans import harvest, ingest, readings


def small_landing() -> LandingBuilder:
    b = LandingBuilder()
    book = b.response(b.request("workbook", "https://c.example/rye.xlsx"), ts(1), content_type="application/xlsx", head=b"PK")
    for sheet, value in enumerate(["2", "900", "1.8"]):
        b.sheet(book, "Rye", sheet, [["UF", "2021/22"], [], ["PR", value]])
    read = b.response(b.request("history", "https://w.example/historico/a/b/Q1", "Q1"), ts(2))
    for pos, rain in enumerate(["1e25", "0.3", "0.7"]):
        b.reading(read, pos, "Q1", "2023-05-01" if pos == 0 else "2023-05-02", f"0{pos}00", rain, ts(2))
    return b


def test_empty_cells_and_huge_rain_pass(spark):
    landing = small_landing().build(spark)
    assert [r.uf for r in ingest.build_ingest_harvest(landing).collect()] == ["PR"]
    assert "PR" in {r.raw_text for r in harvest.build_state_code_normalize(landing).collect()}
    assert sorted(r.rain_mm for r in readings.build_station_daily_rain(landing).collect()) == [1.0, 1e25]


def test_full_refresh_then_resume_adds_nothing(spark, tmp_dir):
    folder, house = small_landing().write(spark, f"{tmp_dir}/landing"), f"{tmp_dir}/house"
    jobs.ingest_harvest_job(spark, folder, house)
    jobs.ingest_weather_job(spark, folder, house)
    early = dt.datetime(2000, 1, 1)
    assert jobs.resume_harvest_job(spark, folder, house, early) == 0
    assert jobs.resume_readings_job(spark, folder, house, early) == 0
    assert TB.read(spark, f"{house}/raw/raw_weather_measurement").count() == 3


def test_dates_do_not_follow_the_session_time_zone(spark):
    landing = small_landing().build(spark)
    results = []
    for zone in ["UTC", "America/Sao_Paulo"]:
        spark.conf.set("spark.sql.session.timeZone", zone)
        try:
            late = readings.lateness(readings.delivered_readings(landing))
            results.append([sorted(map(tuple, x.selectExpr(*[f"string({c})" for c in x.columns]).collect()), key=str)
                            for x in (late, ingest.build_fetch_outcomes(landing))])
        finally:
            spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert results[0] == results[1]


def test_a_long_chain_is_one_component(spark):
    nodes = spark.range(2001)
    edges = spark.range(2000).selectExpr("id as src", "id + 1 as dst")
    assert {r.component for r in connected_components(nodes.filter("id < 2001"), edges).collect()} == {0}
