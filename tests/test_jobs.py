"""Write jobs, resume, merges and streaming on a small landing folder written by the test."""

import os

import pytest
from pyspark.sql import functions as F

from builders import LandingBuilder, ts
from ceres import jobs, schemas
from ceres import tables as TB
from ceres.plans import marts as M

XLS = b"\xd0\xcf\x11\xe0made-up-workbook"


def landing_folder(spark, folder, with_readings=True, later_workbook=False):
    b = LandingBuilder()
    wb = b.response(b.request("workbook", "https://wb.example/s1/r1.xls"), ts(0),
                    content_type="application/vnd.ms-excel", head=XLS)
    b.response(b.request("workbook", "https://wb.example/s1/r2.xls"), ts(0),
               content_type="text/html", head=b"<!DOCTYPE html>")
    header = ["UF", "2022/23", "2023/24"]
    for sheet in (0, 1, 2):
        b.sheet(wb, "Soja", sheet, [header, ["SP", "10", "20"], ["SUL", "1", "1"]])
    if later_workbook:
        wb2 = b.response(b.request("workbook", "https://wb.example/s2/r1.xls"), ts(9),
                         content_type="application/vnd.ms-excel", head=XLS)
        for sheet in (0, 1, 2):
            b.sheet(wb2, "Milho 2ª Safra", sheet, [header, ["PR", "3", "4"]])
    t = b.request("stations", "https://w.example/estacoes/T")
    b.response(t, ts(0), body=[{"CD_ESTACAO": "A1", "SG_ESTADO": "SP", "TP_ESTACAO": "T",
                                "DT_INICIO_OPERACAO": "2023-01-01", "CD_SITUACAO": "Ativa",
                                "VL_LATITUDE": "-23,5", "VL_LONGITUDE": "-46.6"}])
    stats = b.request("statistics", "https://s.example/values/t/1612/n3/all/v/214/p/all/c81/0")
    b.response(stats, ts(0), body=[{"V": "Valor"}, {"V": "5", "D1N": "São Paulo", "D2C": "214",
                                                     "D3C": "2023", "D4N": "Soja"}])
    h = b.request("history", "https://w.example/historico/x/y/A1", "A1")
    r = b.response(h, ts(1))
    r2 = b.response(b.request("history", "https://w.example/historico/z/A1", "A1"), ts(3))
    if with_readings:
        b.reading(r, 0, "A1", "2023-01-01", "0000", "1,5", ts(1))
        b.reading(r, 1, "A1", "2023-01-01", "0100", "2.5", ts(1))
        b.reading(r, 1, "A1", "2023-01-01", "0100", "2.5", ts(1))
        b.reading(r2, 0, "A1", "2023-01-01", "0100", "4.0", ts(3))
    return b.write(spark, folder)


def test_full_refresh_and_empty_readings_guard(spark, tmp_dir):
    src = landing_folder(spark, os.path.join(tmp_dir, "landing"))
    wh = os.path.join(tmp_dir, "warehouse")
    summary = {r.table_name: r.row_count for r in jobs.refresh_marts(spark, src, wh).collect()}
    assert summary["stg_production"] == 2 and summary["fct_annual_production"] == 2
    assert summary["stg_climate_by_state"] == 1 and summary["dim_state"] == 1
    climate = TB.read(spark, os.path.join(wh, "staging", "stg_climate_by_state")).collect()
    assert [(c.state_code, c.year, c.station_count, c.automatic_stations, c.active_stations,
             c.avg_precip_mm) for c in climate] == [("SP", 2023, 1, 1, 1, (1.5 + 2.5 + 4.0) / 3)]
    rejects = TB.read(spark, os.path.join(wh, "raw", "rejected_workbooks")).collect()
    assert [r.reason for r in rejects] == ["html_type"]
    fact = TB.read(spark, os.path.join(wh, "gold", "fct_annual_production")).collect()
    assert [f.year for f in fact] == sorted(f.year for f in fact)
    # A delivery without readings leaves the stored readings untouched.
    empty = landing_folder(spark, os.path.join(tmp_dir, "landing2"), with_readings=False)
    assert jobs.ingest_weather_job(spark, empty, wh) is False
    kept = TB.read(spark, os.path.join(wh, "raw", "raw_weather_measurement")).count()
    assert kept == 3


def raw_rows(spark, warehouse, name, schema):
    return TB.read(spark, os.path.join(warehouse, "raw", name), schema).collect()


def test_resume_jobs_load_once(spark, tmp_dir):
    first = landing_folder(spark, os.path.join(tmp_dir, "a"))
    wh = os.path.join(tmp_dir, "warehouse")
    assert jobs.resume_harvest_job(spark, first, wh) == 1
    assert jobs.resume_harvest_job(spark, first, wh) == 0
    later = landing_folder(spark, os.path.join(tmp_dir, "b"), later_workbook=True)
    assert jobs.resume_harvest_job(spark, later, wh) == 1
    raw = raw_rows(spark, wh, "raw_crop_harvest", schemas.RAW_CROP_HARVEST)
    assert sorted({r.uf for r in raw}) == ["PR", "SP"] and len(raw) == 4
    assert jobs.resume_readings_job(spark, first, wh, default_since=ts(-1)) == 3
    assert jobs.resume_readings_job(spark, first, wh, default_since=ts(-1)) == 0


@pytest.mark.parametrize("after", [False, True])
@pytest.mark.parametrize("job, table, schema, rows", [
    (jobs.resume_harvest_job, "raw_crop_harvest", schemas.RAW_CROP_HARVEST, 2),
    (jobs.resume_readings_job, "raw_weather_measurement", schemas.RAW_WEATHER_MEASUREMENT, 3)])
def test_a_load_that_stops_is_made_once(spark, tmp_dir, monkeypatch, job, table, schema, rows, after):
    src, wh = landing_folder(spark, os.path.join(tmp_dir, "a")), os.path.join(tmp_dir, "warehouse")
    write = TB.replace_partitions

    def stopped(*args):  # before or right after the rows are written
        if after:
            write(*args)
        raise RuntimeError("stopped")

    monkeypatch.setattr(TB, "replace_partitions", stopped)
    with pytest.raises(RuntimeError):
        job(spark, src, wh, default_since=ts(-1))
    monkeypatch.setattr(TB, "replace_partitions", write)
    for _ in range(2):
        job(spark, src, wh, default_since=ts(-1))
        assert len(raw_rows(spark, wh, table, schema)) == rows


def test_resume_goes_on_after_a_full_ingest(spark, tmp_dir):
    wh, src = os.path.join(tmp_dir, "warehouse"), landing_folder(spark, os.path.join(tmp_dir, "a"))
    jobs.ingest_harvest_job(spark, src, wh)
    jobs.ingest_weather_job(spark, src, wh)
    assert jobs.resume_harvest_job(spark, src, wh) == jobs.resume_readings_job(spark, src, wh) == 0
    later = landing_folder(spark, os.path.join(tmp_dir, "b"), later_workbook=True)
    assert jobs.resume_harvest_job(spark, later, wh) == 1


def files(folder):
    """Every data file below a folder with the time it was written."""
    return {os.path.join(at, f): os.stat(os.path.join(at, f)).st_mtime_ns
            for at, _, names in os.walk(folder) for f in names if f.endswith(".parquet")}


def test_merges_are_idempotent(spark, tmp_dir):
    src = landing_folder(spark, os.path.join(tmp_dir, "landing"))
    wh = os.path.join(tmp_dir, "warehouse")
    for merge in (jobs.merge_readings_job, jobs.merge_station_register_job, jobs.merge_station_history_job,
                  jobs.merge_harvest_series_job):
        assert merge(spark, src, wh) is True
        before = files(wh)
        assert merge(spark, src, wh) is False and files(wh) == before
    current = TB.read(spark, os.path.join(wh, "staging", "current_readings")).collect()
    assert sorted((r.reading_hour, r.precip_mm) for r in current) == [(0, 1.5), (1, 4.0)]


def readings_folder(spark, folder, rows):
    """Made-up readings (day, hour, rain, landed) of one station, each from a response of its own."""
    b = LandingBuilder()
    for i, (day, hour, rain, landed) in enumerate(rows):
        response = b.response(b.request("history", f"https://w.example/historico/{i}/K7", "K7"), ts(landed))
        b.reading(response, 0, "K7", f"2023-05-{day:02}", f"{hour:02}00", rain, ts(landed))
    return b.write(spark, folder)


def test_a_merge_rewrites_only_the_days_it_changes(spark, tmp_dir):
    wh, rows = os.path.join(tmp_dir, "warehouse"), [(1, 3, "1", 0), (2, 3, "2", 0), (3, 3, "3", 0)]
    table = os.path.join(wh, "staging", "current_readings")
    jobs.merge_readings_job(spark, readings_folder(spark, os.path.join(tmp_dir, "a"), rows), wh)
    before = files(table)
    rows += [(2, 3, "2.5", 1), (4, 0, "4", 1), (2, 4, "9", 0)]  # the last one landed with those merged before
    src = readings_folder(spark, os.path.join(tmp_dir, "b"), rows)
    assert jobs.merge_readings_job(spark, src, wh)
    kept = {f.split("reading_date=")[1][:10] for f in before if files(table).get(f) == before[f]}
    assert kept == {"2023-05-01", "2023-05-03"}
    current = {(r.reading_date.day, r.reading_hour): r.precip_mm for r in TB.read(spark, table).collect()}
    assert current == {(1, 3): 1, (2, 3): 2.5, (2, 4): 9, (3, 3): 3, (4, 0): 4}


def test_a_merge_that_stopped_is_finished_by_the_next(spark, tmp_dir, monkeypatch):
    wh, rows = os.path.join(tmp_dir, "warehouse"), [(1, 3, "1", 0), (2, 3, "2", 0)]
    jobs.merge_readings_job(spark, readings_folder(spark, os.path.join(tmp_dir, "a"), rows), wh)
    write = TB.replace_partitions

    def half(df, path, column):  # only the later day is replaced before the job stops
        write(df.filter(F.col(column) == "2023-05-02"), path, column)
        raise RuntimeError("stopped")

    src = readings_folder(spark, os.path.join(tmp_dir, "b"), rows + [(1, 5, "5", 1), (2, 3, "7", 2)])
    monkeypatch.setattr(TB, "replace_partitions", half)
    with pytest.raises(RuntimeError):
        jobs.merge_readings_job(spark, src, wh)
    monkeypatch.setattr(TB, "replace_partitions", write)
    jobs.merge_readings_job(spark, src, wh)
    current = TB.read(spark, os.path.join(wh, "staging", "current_readings")).collect()
    assert {(r.reading_date.day, r.reading_hour): r.precip_mm for r in current} == {(1, 3): 1, (1, 5): 5, (2, 3): 7}


def test_register_merge_settles_equal_times_by_position(spark, tmp_dir):
    wh = os.path.join(tmp_dir, "warehouse")
    for name, states in (("a", ["SP"]), ("b", ["SP", "AC"])):  # the later record sorts first by its values
        b = LandingBuilder()
        b.response(b.request("stations", "https://w.example/estacoes/T"), ts(0),
                   body=[{"CD_ESTACAO": "A1", "SG_ESTADO": s, "TP_ESTACAO": "T"} for s in states])
        src = b.write(spark, os.path.join(tmp_dir, name))
        jobs.merge_station_register_job(spark, src, wh)
    current = TB.read(spark, os.path.join(wh, "staging", "station_register")).collect()
    assert [(r.station_code, r.state_code, r.pos) for r in current] == [("A1", "AC", 1)]


# ------------------------------------------------------------------ incremental marts

PRODUCTION_TABLES = [("staging", "stg_production"), ("gold", "dim_state"), ("gold", "dim_crop"), ("gold", "dim_time"),
                     ("gold", "fct_annual_production")]


def workbooks_folder(spark, folder, books):
    """Made-up workbooks (url, landed, series, state, {season: production}), with area half of production."""
    b, requests = LandingBuilder(), {}
    for url, landed, series, state, seasons in books:
        request = requests.setdefault(url, None) or b.request("workbook", f"https://wb.example/{url}.xls")
        requests[url] = request
        response = b.response(request, ts(landed), content_type="application/vnd.ms-excel", head=XLS)
        for sheet, scale in ((0, 0.5), (2, 1)):
            b.sheet(response, series, sheet, [["UF", *seasons], [state, *(str(v * scale) for v in seasons.values())]])
    return b.write(spark, folder)


def production_tables(spark, warehouse):
    return {name: sorted((tuple(r) for r in TB.read(spark, os.path.join(warehouse, layer, name)).drop("load").collect()), key=str)
            for layer, name in PRODUCTION_TABLES}


def test_updated_marts_equal_a_full_rebuild(spark, tmp_dir):
    books = [("a", 0, "Soja", "PR", {"2019/20": 8.0, "2020/21": 9.0, "2021/22": 12.0}), ("b", 1, "Trigo", "RS", {"2020/21": 3.0}),
             ("c", 1, "Milho 1ª Safra", "PR", {"2021/22": 4.0})]
    later = [("a", 5, "Soja", "PR", {"2020/21": 10.0, "2021/22": 12.0}),      # supersedes: one year goes, one changes
             ("d", 6, "Milho 2ª Safra", "PR", {"2021/22": 5.0, "2022/23": 6.0})]  # adds to a year of another workbook
    updated, rebuilt = os.path.join(tmp_dir, "updated"), os.path.join(tmp_dir, "rebuilt")
    first = workbooks_folder(spark, os.path.join(tmp_dir, "one"), books)
    assert jobs.update_marts_job(spark, first, updated) == 5
    all_books = workbooks_folder(spark, os.path.join(tmp_dir, "two"), books + later)
    assert jobs.update_marts_job(spark, all_books, updated) == 5
    jobs.full_refresh(spark, all_books, rebuilt)
    assert production_tables(spark, updated) == production_tables(spark, rebuilt)
    before = files(updated)
    assert jobs.update_marts_job(spark, all_books, updated) == 0 and files(updated) == before
    soy = {r.year: r.yoy_change for r in TB.read(spark, os.path.join(updated, "gold", "fct_annual_production")).collect()
           if r.crop_name == "soja"}
    assert soy == {2021: None, 2022: 2000.0}  # the year after a changed one has a new difference


def test_an_update_that_stops_is_made_again(spark, tmp_dir, monkeypatch):
    books = [("a", 0, "Soja", "PR", {"2020/21": 9.0, "2021/22": 12.0})]
    wh, write = os.path.join(tmp_dir, "warehouse"), TB.overwrite
    jobs.update_marts_job(spark, workbooks_folder(spark, os.path.join(tmp_dir, "one"), books), wh)
    src = workbooks_folder(spark, os.path.join(tmp_dir, "two"), books + [("b", 3, "Soja", "PR", {"2020/21": 1.0})])

    def stopped(df, path, load=None):
        if path.endswith("stg_production"):
            raise RuntimeError("stopped")
        write(df, path, load)

    monkeypatch.setattr(TB, "overwrite", stopped)
    with pytest.raises(RuntimeError):
        jobs.update_marts_job(spark, src, wh)
    monkeypatch.setattr(TB, "overwrite", write)
    assert jobs.update_marts_job(spark, src, wh) == 1
    jobs.full_refresh(spark, src, os.path.join(tmp_dir, "rebuilt"))
    assert production_tables(spark, wh) == production_tables(spark, os.path.join(tmp_dir, "rebuilt"))


def test_changed_figures_are_listed(spark, tmp_dir):
    src = workbooks_folder(spark, os.path.join(tmp_dir, "two"), [
        ("a", 0, "Soja", "PR", {"2019/20": 8.0, "2020/21": 9.0, "2021/22": 12.0}),
        ("a", 5, "Soja", "PR", {"2020/21": 10.0, "2021/22": 12.0, "2022/23": 1.0})])
    rows = {r.year: tuple(r)[3:] for r in M.production_marts_incremental(spark, src, since=ts(2)).collect()}
    assert rows == {2020: ("removed", 4000.0, None, 8000.0, None), 2021: ("changed", 4500.0, 5000.0, 9000.0, 10000.0),
                    2023: ("added", None, 500.0, None, 1000.0)}
    assert M.production_marts_incremental(spark, src, since=ts(5)).count() == 0
    assert M.production_marts_incremental(spark, src).count() == 3
