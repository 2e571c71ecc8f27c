"""Workbook releases, statistics beside harvests, and rain beside yields, on figures worked out by hand."""

import pytest

from builders import LandingBuilder, ts
from ceres import schemas
from ceres.plans import harvest as H
from ceres.plans import statistics as S

RAIN = "state_code string, year int, mean_station_total_mm double, stations long"
FACT = "year long, state_code string, crop_name string, production_ton double, yield_ton_per_ha double"


@pytest.fixture(scope="module")
def releases(spark):
    """Three workbooks of made-up production; the second and third landed at the same time."""
    b = LandingBuilder()
    published = [(1, [["UF", "2001/02", "2002/03"], ["AC", "10", "5"], ["PA", "1", None]]),
                 (4, [["UF", "2001/02"], ["AC", "4"], ["AC", "8"]]),
                 (4, [["UF", "2001/02"], ["AC", "13"], ["PA", None]])]
    for i, (day, rows) in enumerate(published):
        request = b.request("workbook", f"https://books.example/safra-{i}.xls")
        book = b.response(request, ts(day), content_type="application/vnd.ms-excel", head=bytes.fromhex("d0cf11e0a1b11ae1"))
        b.sheet(book, "Aveia", 2, rows)
        for sheet in (0, 1):
            b.sheet(book, "Aveia", sheet, [rows[0], ["TO", "1", "1"]])
    return b.build(spark)


def test_the_newest_workbook_with_a_season_gives_its_figures(releases):
    rows = {(r.uf, r.safra): (r.response_id, r.release_at, r.producao_mil_ton)
            for r in H.build_harvest_latest_release(releases).collect() if r.uf != "TO"}
    assert rows == {("AC", "2001/02"): (3, ts(4), 13.0), ("AC", "2002/03"): (1, ts(1), 5.0), ("PA", "2001/02"): (3, ts(4), None),
                    ("PA", "2002/03"): (1, ts(1), None)}


def test_revisions_follow_the_mean_of_each_workbook(releases):
    rows = {(r.uf, r.safra): tuple(r)[3:] for r in H.build_forecast_revisions(releases).collect()}
    assert rows == {("AC", "2001/02"): (3, 10.0, 13.0, 3.0, 7.0),  # 10, then (4 + 8) / 2, then 13
                    ("AC", "2002/03"): (1, 5.0, 5.0, 0.0, 0.0), ("PA", "2001/02"): (1, 1.0, 1.0, 0.0, 0.0)}


def test_statistics_beside_staged_harvests(spark):
    stats = spark.createDataFrame(
        [("1612", "12", state, variable, None, year, "9", "Aveia", value, None) for state, variable, year, value in
         [("Acre", "214", "2001", 6.0), ("Acre", "214", "2001", 2.0), ("Acre", "216", "2001", 99.0), ("Pará", "214", "2001", 0.0),
          ("Acre", "214", "2002", 5.0)]], schemas.RAW_IBGE_PAM)
    stg = spark.createDataFrame([(2001, "aveia", "AC", 1.0, 4.0), (2001, "aveia", "PA", 1.0, 3.0), (2003, "aveia", "AC", 1.0, 1.0)],
                                schemas.STG_PRODUCTION)
    rows = {(r.state_code, r.year): (r.stats_ton, r.harvest_ton, r["diff"], r.ratio) for r in S.reconcile(stats, stg).collect()}
    assert rows == {("AC", 2001): (8.0, 4.0, -4.0, 0.5), ("PA", 2001): (0.0, 3.0, 3.0, None),
                    ("AC", 2002): (5.0, None, None, None), ("AC", 2003): (None, 1.0, None, None)}
