"""Rain series of stations against their neighbours, feed summaries and approximate measures."""

import datetime as dt
import os
import random

import pytest

from builders import LandingBuilder, ts
from ceres.plans import readings as RD
from ceres.plans import stations as ST

DAY = dt.date(2023, 1, 1)


def test_a_planted_shift_is_found_at_its_date(spark):
    chance = random.Random(8)
    weather = [chance.uniform(0, 9) for _ in range(120)]
    rain = [(code, DAY + dt.timedelta(n), mm + chance.uniform(0, 0.5) + (4 if code == "moved" and n >= 70 else 0))
            for code in ("moved", "a", "b", "c", "far") for n, mm in enumerate(weather)]
    rain += [("short", DAY + dt.timedelta(n), 1.0) for n in range(20)]
    places = [("moved", 0.0, 0.0), ("a", 0.0, 0.1), ("b", 0.1, 0.0), ("c", -0.1, 0.0), ("far", 9.0, 9.0), ("short", 0.5, 0.5),
              ("silent", 0.0, 0.01)]
    found = {r.station_code: r for r in ST.rain_breaks(
        spark.createDataFrame(rain, "station_code string, reading_date date, rain_mm double"),
        spark.createDataFrame(places, "station_code string, latitude double, longitude double")).collect()}
    assert set(found) == {"moved", "a", "b", "c", "far"}
    assert (found["moved"].break_date, found["moved"].days) == (DAY + dt.timedelta(70), 120)
    assert found["moved"].shift_mm == pytest.approx(4, abs=0.2)
    assert found["moved"].statistic > 100 > found["far"].statistic or found["far"].station_code == "far"


def test_stations_count_where_they_stood(spark):
    b = LandingBuilder()
    request = b.request("stations", "https://w.example/estacoes/T")
    for day, state, status in ((10, "AC", "Operante"), (10.5, "PA", "Operante"), (12, "PA", None), (13, "PA", None), (14, None, None)):
        b.response(request, ts(day), body=[{"CD_ESTACAO": "K7", "SG_ESTADO": state, "CD_SITUACAO": status}])
    days = [(("K7", (ts(n)).date(), float(n))) for n in range(9, 16)]
    rows = ST.rain_as_of(spark.createDataFrame(days, "station_code string, reading_date date, rain_mm double"),
                         ST.catalog_observations(b.build(spark))).collect()
    assert {int(r.mean_rain_mm): (r.state_code, r.status) for r in rows} == {
        9: ("AC", "Operante"), 10: ("PA", "Operante"), 11: ("PA", "Operante"), 12: ("PA", "Desconhecido"), 13: ("PA", "Desconhecido")}


def test_feed_summaries_count_an_hour_once(spark, tmp_dir):
    b = LandingBuilder()
    response = b.response(b.request("history", "https://w.example/historico/K7", "K7"), ts(0))
    landed = [(n, n % 60) for n in range(300)] + [(300 + n, 60 + n % 40) for n in range(100)] + [(400, 0)]
    for pos, hour in landed:
        when = ts(0) if pos < 300 else ts(20) if pos < 400 else ts(40)
        b.reading(response, pos, "K7", str(DAY + dt.timedelta(hour // 24)), f"{hour % 24:02}00", None, when)
    src, store = b.write(spark, os.path.join(tmp_dir, "landing")), os.path.join(tmp_dir, "store")
    for _ in range(2):  # a rerun replaces the summaries of its days
        rows = sorted(map(tuple, RD.feed_redundancy(spark, src, store).collect()))
        assert [(r[0].month, r[1]) for r in rows] == [(1, 400), (2, 1)]
        assert [r[2:] for r in rows] == [(pytest.approx(100, rel=0.05),) * 2, (pytest.approx(1), pytest.approx(100, rel=0.05))]


def test_approximate_counts_and_quantiles(spark):
    hours = [(f"s{i % 50}", DAY + dt.timedelta(i % 28), i % 24, float(i % 1000)) for i in range(5000)] + [("s1", DAY, 1, None)]
    current = spark.createDataFrame(hours, "station_code string, reading_date date, reading_hour int, precip_mm double")
    states = spark.createDataFrame([(f"s{i}", "AC" if i % 5 else "PA") for i in range(50)], "station_code string, state_code string")
    counts = {r.state_code: r.approx_stations for r in RD.stations_reporting(current, states).collect()}
    assert counts == {"AC": pytest.approx(40, rel=0.03), "PA": pytest.approx(10, rel=0.03)}
    for row in RD.rain_quantiles(current, states).collect():
        values = sorted(mm for code, *_, mm in hours if mm is not None and (int(code[1:]) % 5 > 0) == (row.state_code == "AC"))
        assert row.n == len(values)
        assert [row.p50, row.p90, row.p99] == pytest.approx([values[int(len(values) * q) - 1] for q in (0.5, 0.9, 0.99)], abs=5)
