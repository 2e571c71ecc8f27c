"""Staging, dimensions, facts and harvest analytics, one rule at a time on made-up figures."""

import pytest

from ceres import schemas
from ceres.plans import harvest as H
from ceres.plans import marts as M
from ceres.plans import statistics as S


def stage(spark, *rows):
    """{(year, crop, state): (area, production)} of (crop, season, state, area, production)."""
    raw = spark.createDataFrame([(7, crop, season, state, area, None, tons) for crop, season, state, area, tons in rows],
                                schemas.RAW_CROP_HARVEST)
    return {tuple(r)[:3]: tuple(r)[3:] for r in M.stage_production(raw).collect()}


@pytest.mark.parametrize("season, year", [("2011/12", 2012), ("1999/00", 2000), ("2011/2012", 2020), ("2011", None)])
def test_a_season_is_named_for_the_year_at_its_second_place(spark, season, year):
    assert list(stage(spark, ("Aveia", season, "SC", 1.0, 1.0))) == [(year, "aveia", "SC")]


@pytest.mark.parametrize("series, crop", [("Arroz irrigado", "arroz"), ("ARROZ", "arroz"), ("Cana", "cana-de-açúcar"),
                                          ("Mamona (baga)", "mamona"), (" Arroz", " arroz")])
def test_a_series_is_staged_by_its_prefix(spark, series, crop):
    assert list(stage(spark, (series, "2011/12", "SC", 1.0, 1.0))) == [(2012, crop, "SC")]


def test_only_positive_production_counts_and_units_are_single(spark):
    figures = stage(spark, ("Aveia", "2011/12", "SC", 2.5, 0.25), ("Aveia", "2012/13", "SC", 2.5, 0.0),
                    ("Aveia", "2013/14", "SC", 2.5, None), ("Aveia", "2014/15", "SC", 2.5, -1.0))
    assert figures == {(2012, "aveia", "SC"): (2500.0, 250.0)}


def test_variants_of_a_crop_add_up_and_unknown_area_does_not_spoil_the_sum(spark):
    figures = stage(spark, ("Feijão cores", "2011/12", "SC", 1.0, 1.0), ("Feijão preto", "2011/12", " sc ", None, 2.0),
                    ("Feijão cores", "2011/12", "AC", None, 4.0))
    assert figures == {(2012, "feijão", "SC"): (1000.0, 3000.0), (2012, "feijão", "AC"): (None, 4000.0)}


def facts(spark, *rows):
    """Facts of (year, crop, state, area, production)."""
    return M.production_fact(spark.createDataFrame(rows, schemas.STG_PRODUCTION))


def test_change_is_against_the_year_before_that_the_series_has(spark):
    rows = facts(spark, (2001, "aveia", "SC", 1.0, 10.0), (2004, "aveia", "SC", 1.0, 16.0), (2005, "aveia", "SC", 1.0, 15.0),
                 (2004, "aveia", "AC", 1.0, 99.0), (2004, "mamona", "SC", 1.0, 98.0)).collect()
    assert {(r.year, r.crop_name, r.state_code): r.yoy_change for r in rows} == {
        (2001, "aveia", "SC"): None, (2004, "aveia", "SC"): 6.0, (2005, "aveia", "SC"): -1.0,
        (2004, "aveia", "AC"): None, (2004, "mamona", "SC"): None}


@pytest.mark.parametrize("area, tons, expected", [(8.0, 3.0, 0.38), (0.0, 3.0, None), (None, 3.0, None), (-2.0, 3.0, None)])
def test_yield_has_two_decimals_and_needs_an_area(spark, area, tons, expected):
    assert facts(spark, (2001, "aveia", "SC", area, tons)).first().yield_ton_per_ha == expected


def test_attributes_of_known_and_unknown_members(spark):
    rows = {r.state_code: r for r in facts(spark, (1989, "feijão", "AC", 1.0, 1.0), (1990, "quinoa", "XX", 1.0, 1.0)).collect()}
    assert tuple(rows["AC"])[1:7] == (1980, "AC", "Acre", "Norte", "feijão", "Feijão")
    assert tuple(rows["XX"])[1:5] == (1990, "XX", "Desconhecido", "Desconecido")


def test_dimensions_hold_each_member_once(spark):
    stg = spark.createDataFrame([(y, c, s, 1.0, 1.0) for y in (1999, 2000) for c in ("aveia", "arroz") for s in ("SC", "AC")],
                                schemas.STG_PRODUCTION)
    assert sorted(map(tuple, M.dimension_time(stg).collect())) == [(1999, 1990), (2000, 2000)]
    assert sorted(r.state_code for r in M.dimension_state(stg).collect()) == ["AC", "SC"]
    assert sorted(r.crop_name for r in M.dimension_crop(stg).collect()) == ["aveia", "arroz"][::-1]


def climate(spark, stations, readings):
    """{(state, year): counts and rain} of stations (code, state, type, start, status) and readings (code, date, mm)."""
    columns = ["cd_estacao", "sg_estado", "tp_estacao", "dt_inicio_operacao", "cd_situacao"]
    records = [[dict(zip(columns, s)).get(name) for name in schemas.column_names(schemas.RAW_WEATHER_STATION)] for s in stations]
    rows = M.stage_climate(spark.createDataFrame(records, schemas.RAW_WEATHER_STATION),
                           spark.createDataFrame(readings, schemas.RAW_WEATHER_MEASUREMENT)).collect()
    return {tuple(r)[:2]: tuple(r)[2:] for r in rows}


def test_openings_are_counted_by_kind_and_status(spark):
    found = climate(spark, [("x1", "AC", "T", "2015-02", "Ativa"), ("x2", " ac", "M", "2015", "Pane"),
                            ("x3", "AC", "T", "2016-12-31", None), ("x4", "", "T", "2015", "Ativa"),
                            ("x5", "AC", "T", "n/a", "Ativa"), ("x6", "AC", None, None, None)], [])
    assert found == {("AC", 2015): (2, 1, 1, 1, None), ("AC", 2016): (1, 1, 0, 0, None)}


def test_rain_is_the_mean_over_all_stations_of_the_state_in_the_opening_year(spark):
    found = climate(spark, [("x1", "AC", None, "2015", None), ("x2", "AC", None, "1960", None), ("x3", "SC", None, "2015", None)],
                    [("x1", "2015-03-01", 6.0), ("x2", "2015-04-01", 1.0), ("x2", "2015-04-02", 2.0), ("x2", "2015-04-03", None),
                     ("x1", "2014-03-01", 50.0), ("x9", "2015-03-01", 70.0)])
    assert {k: v[-1] for k, v in found.items()} == {("AC", 2015): 3.0, ("AC", 1960): None, ("SC", 2015): None}


def production(spark, figures):
    """Staged oat production of {(year, state): tons}."""
    return spark.createDataFrame([(y, "aveia", s, 1.0, tons) for (y, s), tons in figures.items()], schemas.STG_PRODUCTION)


def test_shares_and_leaders_of_a_year(spark):
    stg = production(spark, {(2001, "AC"): 1.0, (2001, "SC"): 3.0, (2001, "PA"): 3.0, (2001, "TO"): 1.0, (2002, "AC"): 5.0})
    assert {(r.year, r.state_code): r.share for r in H.production_share(stg).collect()} == {
        (2001, "AC"): 0.125, (2001, "SC"): 0.375, (2001, "PA"): 0.375, (2001, "TO"): 0.125, (2002, "AC"): 1.0}
    assert {(r.year, r.state_code, r.rank) for r in H.top_states(stg, n=1).collect()} == {
        (2001, "SC", 1), (2001, "PA", 1), (2002, "AC", 1)}  # a tie keeps both


def test_growth_and_changes_between_consecutive_years(spark):
    stg = production(spark, {(2001, "AC"): 2.0, (2002, "AC"): 3.0, (2005, "AC"): 32.0, (2001, "SC"): 7.0})
    yoy = {(r.year, r.state_code): (r.prev_ton, r.pct_change) for r in H.consecutive_yoy(stg).collect()}
    assert yoy[2002, "AC"] == (2.0, 50.0) and yoy[2005, "AC"] == (None, None)
    growth = {r.state_code: r.cagr for r in H.growth(stg).collect()}
    assert growth == {"AC": pytest.approx(1.0), "SC": None}  # doubled four times in four years


def test_rollup_has_three_levels(spark):
    fact = M.production_fact(production(spark, {(1999, "AC"): 1.0, (2000, "AC"): 2.0, (2000, "PA"): 3.0}))
    rows = H.rollup(fact).collect()
    assert sorted((r.level, r.rows) for r in rows) == [
        ("decade_crop", 1), ("decade_crop", 2), ("region_year", 1), ("region_year", 2), ("total", 3)]


def test_statistics_become_columns_and_yields_are_checked(spark):
    def record(variable, value, table="1612"):
        return table, "12", "Acre", variable, None, "2001", "9", "Aveia", value, None

    stats = spark.createDataFrame([record("109", 5.0), record("216", 4.0), record("214", 6.0), record("112", 1500.0),
                                   record("2313", 3.0, "1613")], schemas.RAW_IBGE_PAM)
    wide = {r.tabela: r for r in S.widen(stats).collect()}
    assert [wide["1612"][c] for c in ("planted_area", "harvested_area", "quantity", "mean_yield")] == [5.0, 4.0, 6.0, 1500.0]
    assert [wide["1613"][c] for c in ("planted_area", "quantity")] == [3.0, None]
    checks = {r.tabela: (r.computed_yield, r.flagged) for r in S.yield_check(S.widen(stats)).collect()}
    assert checks == {"1612": (1500.0, False), "1613": (None, None)}
