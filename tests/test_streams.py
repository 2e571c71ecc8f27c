"""Streams over landed readings: the batch result, restarts, late and repeated records."""

import datetime as dt
import os

import pytest

from builders import LandingBuilder, ts
from ceres.plans import readings as RD
from ceres.streaming import readings_stream as S


def land(spark, folder, days, start=0):
    """Add made-up readings of one station to the landed tables, one file for each list of
    (date, hour, rain, landed); a tuple with a fifth value repeats the record of that number."""
    b = LandingBuilder()
    b.response(b.request("stations", "https://w.example/estacoes/T"), ts(0),
               body=[{"CD_ESTACAO": "K7", "SG_ESTADO": "SP", "TP_ESTACAO": "T"}])
    response = b.response(b.request("history", "https://w.example/historico/K7", "K7"), ts(0))
    landing, pos = b.build(spark), start
    for name in ("fetch_requests", "api_responses", "harvest_sheet_rows"):
        if not os.path.exists(f"{folder}/{name}.parquet"):
            getattr(landing, name).write.parquet(f"{folder}/{name}.parquet")
    for rows in days:
        b.readings.clear()
        for date, hour, rain, landed, *copy in rows:
            b.reading(response, copy[0] if copy else pos, "K7", date, f"{hour:02}00", rain, ts(landed))
            pos += not copy
        b.build(spark).weather_readings.coalesce(1).write.mode("append").parquet(f"{folder}/weather_readings.parquet")
    return folder


FIRST = [[("2024-01-01", 0, "2", 1), ("2024-01-01", 5, "1,5", 1), ("2024-01-01", 5, "1,5", 1, 1)],
         [("2024-01-01", 0, "3", 2), ("2024-01-01", 5, "1,5", 1, 1), ("2024-01-01", 14, "1", 2)]]
LATER = [[("2024-01-01", 8, "4", 2), ("2024-01-02", 0, "N/A", 2)]]  # landed at the same instant as the last records


def rows_of(df):
    return sorted((tuple(r) for r in df.collect()), key=str)


@pytest.mark.parametrize("files", [1, 1000])
def test_ingest_takes_every_record_once(spark, tmp_dir, files):
    src, run = land(spark, os.path.join(tmp_dir, "landing"), FIRST), os.path.join(tmp_dir, "run")
    for _ in range(2):
        rows = S.readings_stream_ingest(spark, src, run, files).collect()
        assert sorted((r.pos, r.precip_mm) for r in rows) == [(0, 2), (1, 1.5), (2, 3), (3, 1)]
    land(spark, src, LATER, start=4)
    rows = S.readings_stream_ingest(spark, src, run, files).collect()
    assert sorted((r.pos, r.precip_mm or 0) for r in rows) == [(0, 2), (1, 1.5), (2, 3), (3, 1), (4, 4), (5, 0)]


@pytest.mark.parametrize("files", [1, 1000])
def test_daily_rain_and_events_follow_what_lands(spark, tmp_dir, files):
    src = land(spark, os.path.join(tmp_dir, "landing"), FIRST)
    daily, events = (os.path.join(tmp_dir, name) for name in ("daily", "events"))
    assert [tuple(r)[2:] for r in S.readings_stream_daily_rain(spark, src, daily, files).collect()] == [(5.5, 3, 3)]
    day = dt.datetime(2024, 1, 1)
    assert [tuple(r)[1:] for r in sorted(S.rain_events(spark, src, events, files).collect())] == [
        (day, day.replace(hour=5), 2, 4.5, 3), (day.replace(hour=14), day.replace(hour=14), 1, 1, 1)]
    land(spark, src, LATER, start=4)  # the late hour joins the two events
    assert [tuple(r)[1:] for r in S.rain_events(spark, src, events, files).collect()] == [
        (day, day.replace(hour=14), 4, 9.5, 4)]
    assert rows_of(S.readings_stream_daily_rain(spark, src, daily, files)) == rows_of(RD.station_daily_rain(spark, src))


@pytest.mark.parametrize("files", [1, 1000])
def test_late_readings_drop_however_the_stream_is_cut(spark, tmp_dir, files):
    src = land(spark, os.path.join(tmp_dir, "landing"), [
        [("2024-01-01", 0, "5", 1), ("2024-01-01", 0, "6", 2)], [("2024-03-01", 0, "1", 61)], [("2024-01-01", 0, "9", 60)]])
    run = os.path.join(tmp_dir, "late")
    for _ in range(2):  # a restart reads nothing again
        rows = S.readings_stream_late_drop(spark, src, run, files_per_batch=files).collect()
        assert sorted((r.state_code, r.window_start, r.rain_mm, r.readings) for r in rows) == [
            ("SP", dt.datetime(2024, 1, 1), 6, 1), ("SP", dt.datetime(2024, 3, 1), 1, 1)]


def test_streams_over_an_empty_table(spark, tmp_dir):
    src = land(spark, os.path.join(tmp_dir, "landing"), [[]])
    for stream in (S.readings_stream_ingest, S.readings_stream_daily_rain, S.readings_stream_late_drop, S.rain_events):
        assert stream(spark, src).count() == 0


def test_ingest_writes_no_file_for_each_landing_day(spark, tmp_dir):
    days = [(f"2024-01-{day:02}", 0, "1", day) for day in range(1, 29)]
    src, run = land(spark, os.path.join(tmp_dir, "landing"), [days]), os.path.join(tmp_dir, "run")
    assert S.readings_stream_ingest(spark, src, run).count() == 28
    assert sum(name.endswith(".parquet") for _, _, names in os.walk(run) for name in names) <= 4
