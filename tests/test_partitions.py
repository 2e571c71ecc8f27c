"""Readings are partitioned by their number, so the memory of a task does not grow with the size of landed files."""

import re

import pytest

from builders import LandingBuilder, ts
from ceres.plans import ingest, marts, readings, stations
from ceres.sources import readings as R
from ceres.sources.landing import Landing


@pytest.fixture()
def landed(spark, tmp_dir):
    """95 made-up readings of one response."""
    b = LandingBuilder()
    b.response(b.request("stations", "https://w.example/estacoes/T"), ts(0), body=[{"CD_ESTACAO": "K7", "SG_ESTADO": "SP"}])
    response = b.response(b.request("history", "https://w.example/historico/K7", "K7"), ts(0))
    b.sheet(response, "Soja", 0, [])
    for pos in range(95):
        b.reading(response, pos, "K7", "2024-01-01", f"{pos % 24:02}00", "1", ts(1))
    return b.write(spark, tmp_dir)


QUERIES = [
    stations.orphan_readings,
    marts.fct_annual_climate,
    marts.stg_climate_by_state,
    ingest.ingest_weather_readings,
    readings.readings_upsert_latest,
    lambda spark, folder: readings.feed_summaries(R.parse_readings(readings._records(Landing.at(spark, folder)))),
    readings.late_readings,
    readings.reading_quality_profile,
]


@pytest.mark.parametrize("query", QUERIES)
def test_partitions_follow_the_number_of_readings(spark, landed, monkeypatch, capsys, query):
    monkeypatch.setattr(R, "ROWS_PER_PARTITION", 10)
    query(spark, landed).explain()
    assert re.search(r"hashpartitioning\(.*, 10\), REPARTITION_BY_NUM", capsys.readouterr().out)


def test_conflicts_are_found_in_partitions_by_day(spark, landed, monkeypatch, capsys):
    monkeypatch.setattr(R, "ROWS_PER_PARTITION", 10)
    readings.conflicting_readings(spark, landed).explain()
    assert re.search(r"hashpartitioning\(station_code.*, reading_date.*, 10\), REPARTITION_BY_NUM", capsys.readouterr().out)
