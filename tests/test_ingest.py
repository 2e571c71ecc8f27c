"""Ingest plans on small landing tables built in the test (all values made up)."""

import pytest
from pyspark.sql import functions as F

from builders import LandingBuilder, ts
from ceres.plans import ingest as I

WB = "https://wb.example/series/s1/r{}.xls"
XLS = b"\xd0\xcf\x11\xe0xls-content-here"


def harvest_landing():
    b = LandingBuilder()
    r1 = b.request("workbook", WB.format(1))
    old = b.response(r1, ts(0), content_type="application/vnd.ms-excel", head=XLS)
    new = b.response(r1, ts(5), content_type="application/vnd.ms-excel", head=XLS)
    r2 = b.request("workbook", WB.format(2))
    html = b.response(r2, ts(1), content_type="text/html; charset=utf-8", head=b"<!DOCTYPE html>")
    r3 = b.request("workbook", WB.format(3))
    lower = b.response(r3, ts(2), content_type="application/octet-stream", head=b"<!doctype html>")
    upper_type = b.response(b.request("workbook", WB.format(4)), ts(2), content_type="TEXT/HTML",
                            head=b"<!DOCTYPE html>")
    failed = b.response(b.request("workbook", WB.format(5)), ts(3), status=500,
                        content_type="text/html")
    header = ["REGIÃO/UF", "2022/23", "2023/24 Previsão (¹)", "Obs.", None]
    area = [header, ["NORTE", "100", "120"], ["SP", "50", "60"], ["mg ", "30", "35,5"],
            ["RO", "10", "-"], [None, None, None], ["Goiás", "1", "2"], ["  ", "1"],
            ["SP", "52", "61"]]
    prod = [header, ["SP", "7", "8"], ["MG", "nan", None], ["GO", "1e1"]]
    for sheet, rows in [(0, area), (1, [header, ["SP", "2", "3"]]), (2, prod)]:
        b.sheet(new, "Soja", sheet, rows)
        b.sheet(old, "Soja", sheet, rows)
    b.sheet(new, "Soja", 3, [["notes"], ["SP", "x"]])
    return b, dict(old=old, new=new, html=html, lower=lower, upper_type=upper_type, failed=failed)


def test_payload_screen_reasons(spark):
    b, ids = harvest_landing()
    got = {r.response_id: (r.accepted, r.reason)
           for r in I.build_payload_screen(b.build(spark)).collect()}
    assert got[ids["new"]] == (True, None)
    assert got[ids["html"]] == (False, "html_type")
    assert got[ids["lower"]] == (True, None)           # '<!doctype' is not '<!DOC'
    assert got[ids["upper_type"]] == (False, "html_body")  # 'TEXT/HTML' does not contain 'html'
    assert got[ids["failed"]] == (False, "status")


def test_ingest_harvest_long_rows(spark):
    b, ids = harvest_landing()
    rows = I.build_ingest_harvest(b.build(spark)).collect()
    assert {r.response_id for r in rows} == {ids["new"]}    # newest per url only
    sp = sorted((r.safra, r.area_plantada_mil_ha, r.produtividade_kg_ha, r.producao_mil_ton)
                for r in rows if r.uf == "SP")
    # SP appears twice in the area sheet: both rows survive the full outer join.
    assert sp == [("2022/23", 50.0, 2.0, 7.0), ("2022/23", 52.0, 2.0, 7.0),
                  ("2023/24", 60.0, 3.0, 8.0), ("2023/24", 61.0, 3.0, 8.0)]
    mg = sorted((r.safra, r.area_plantada_mil_ha, r.producao_mil_ton) for r in rows if r.uf == "MG")
    assert mg == [("2022/23", 30.0, None), ("2023/24", None, None)]
    go = sorted((r.safra, r.area_plantada_mil_ha, r.producao_mil_ton) for r in rows if r.uf == "GO")
    assert go == [("2022/23", None, 10.0), ("2023/24", None, None)]
    assert {r.uf for r in rows} == {"SP", "MG", "RO", "GO"}
    assert all(r.produto == "Soja" for r in rows)


def test_multiplicities_are_products(spark):
    b = LandingBuilder()
    wb = b.response(b.request("workbook", WB.format(9)), ts(0),
                    content_type="application/vnd.ms-excel", head=XLS)
    header = ["UF", "2020/21", "2020/21 Prev."]     # one season twice
    b.sheet(wb, "Milho", 0, [header, ["SP", "1", "2"]])
    b.sheet(wb, "Milho", 1, [header, ["SP", "3", "4"], ["SP", "5", "6"]])
    b.sheet(wb, "Milho", 2, [header, ["SP", "7", "8"]])
    rows = I.build_ingest_harvest(b.build(spark)).collect()
    assert len(rows) == 2 * 4 * 2


def test_quarantine_and_header_audit(spark):
    b, ids = harvest_landing()
    landing = b.build(spark)
    q = {(r.sheet, r.first_cell): r.reason for r in I.build_harvest_quarantine(landing).collect()}
    assert q[(0, "NORTE")] == "not_state"
    assert q[(0, "Goiás")] == "not_state"
    assert q[(0, None)] == "blank"
    assert q[(0, "  ")] == "blank"
    audit = {r.sheet: r for r in I.build_season_header_audit(landing).collect()}
    a = audit[0]
    assert (a.season_columns, a.distinct_seasons, a.repeated, a.four_digit, a.forecast,
            a.unmatched) == (2, 2, 0, 0, 1, 2)


def test_harvest_resume_since(spark):
    b, ids = harvest_landing()
    landing = b.build(spark)
    assert I.build_ingest_harvest(landing, since=ts(4)).count() > 0
    assert I.build_ingest_harvest(landing, since=ts(5)).count() == 0


def catalog(b, kind, *snapshots):
    """Responses to one catalog request, a day apart; each snapshot is a body or a list of records."""
    request = b.request("stations", f"https://w.example/estacoes/{kind}")
    return [b.response(request, ts(day), body=body) for day, body in enumerate(snapshots)]


def test_the_newest_catalog_of_each_kind_counts(spark):
    b = LandingBuilder()
    catalog(b, "T", [{"CD_ESTACAO": "gone"}], [{"CD_ESTACAO": "both"}, {"CD_ESTACAO": "auto"}])
    catalog(b, "M", [{"CD_ESTACAO": "both"}])
    landing = b.build(spark)
    assert sorted(r.cd_estacao for r in I.build_ingest_weather_stations(landing).collect()) == ["auto", "both", "both"]
    assert sorted(r.path for r in I.build_measurement_requests(landing).collect()) == [
        "/estacao/historico/2020-01-01/2024-12-31/auto", "/estacao/historico/2020-01-01/2024-12-31/both"]


def test_catalog_texts_stay_and_coordinates_parse(spark):
    b = LandingBuilder()
    catalog(b, "T", [{"SG_ESTADO": " pa ", "VL_LATITUDE": "-1,5", "VL_LONGITUDE": "east", "UNKNOWN": "x", "CD_OSCAR": None}])
    row = I.build_ingest_weather_stations(b.build(spark)).first()
    assert (row.sg_estado, row.vl_latitude, row.vl_longitude, row.cd_oscar, row.dc_nome) == (" pa ", -1.5, None, None, None)
    assert len(row) == 15


@pytest.mark.parametrize("body, reason", [
    (b'{"CD_ESTACAO": "X"}', "not_records"), (b'[{"CD_ESTACAO": "X"}] more', "not_json"), (b'[{"CD_ESTACAO": "X"}, {"CD_', "not_json"),
    (b'["X"]', "not_records"), (b" ", "empty")])
def test_a_catalog_that_is_no_complete_list_is_kept_aside(spark, body, reason):
    b = LandingBuilder()
    catalog(b, "T", body)
    catalog(b, "M", [{"CD_ESTACAO": "ok"}])
    landing = b.build(spark)
    assert [r.cd_estacao for r in I.build_ingest_weather_stations(landing).collect()] == ["ok"]
    assert [r.reason for r in I.build_catalog_rejects(landing).collect()] == [reason]


def statistics_body(*values):
    """A heading record, then one record for each value."""
    return [{"V": "heading"}, *({"V": value, "D3C": str(2000 + i)} for i, value in enumerate(values))]


def test_statistics_drop_the_heading_and_parse_values(spark):
    b = LandingBuilder()
    b.response(b.request("statistics", "https://s.example/values/t/1613/n3/all"), ts(0),
               body=statistics_body("12", "0,25", " 7 ", "-", "...", "X", "", None))
    rows = I.build_ingest_statistics(b.build(spark)).collect()
    assert [r.valor for r in sorted(rows, key=lambda r: r.ano)] == [12.0, 0.25, 7.0, None, None, None, None, None]
    assert {r.tabela for r in rows} == {"1613"}


def test_unknown_statistics_table_fails(spark):
    b = LandingBuilder()
    req = b.request("statistics", "https://s.example/values/t/9999/n3/all/v/1/p/all/c1/0")
    b.response(req, ts(0), body=statistics_body("1"))
    with pytest.raises(Exception):
        I.build_ingest_statistics(b.build(spark)).collect()
    assert I.build_ingest_statistics(b.build(spark), strict=False).count() == 0
    with pytest.raises(ValueError):
        I.statistics_request_path("9999")
    assert I.statistics_request_path("1613") == "/t/1613/n3/all/v/2313,216,214,112/p/all/c82/0"


def test_pending_requests(spark):
    b = LandingBuilder()
    ok = b.request("history", "https://w.example/h/1", "A1")
    b.response(ok, ts(0), status=500)
    b.response(ok, ts(1), status=200)
    retry = b.request("history", "https://w.example/h/2", "A2")
    b.response(retry, ts(0), status=200)
    b.response(retry, ts(2), status=429)   # a later failure does not undo the success
    never = b.request("history", "https://w.example/h/3", "A3")
    html = b.request("workbook", WB.format(1))
    b.response(html, ts(0), content_type="text/html")
    rows = {r.request_id: (r.attempts, r.last_status)
            for r in I.build_pending_requests(b.build(spark)).collect()}
    assert rows == {never: (0, None), html: (1, 200)}


def test_readings_ingest_dedupes_and_keeps_latest_url(spark):
    b = LandingBuilder()
    h = b.request("history", "https://w.example/historico/a/b/A1", "A1")
    old = b.response(h, ts(0))
    new = b.response(h, ts(1))
    for resp in (old, new):
        b.reading(resp, 0, "A1", "2024-01-01", "0000", "1,5", ts(1))
        b.reading(resp, 1, "A1", "2024-01-01", "0100", "-9999", ts(1))
    b.reading(new, 1, "A1", "2024-01-01", "0100", "-9999", ts(1))   # landed twice
    rows = I.build_ingest_weather_readings(b.build(spark)).collect()
    assert sorted(r.precip_mm for r in rows) == [-9999.0, 1.5]
    empty = LandingBuilder()
    assert I.build_ingest_weather_readings(empty.build(spark)).count() == 0
    assert I.build_ingest_weather_readings(empty.build(spark)).columns == \
        ["cd_estacao", "measurement_date", "precip_mm"]
    resumed = I.build_readings_since(b.build(spark), ts(0.5)).collect()
    assert len(resumed) == 2 and {r.response_id for r in resumed} == {new}


def test_fetch_with_injected_transport_then_ingest(spark, tmp_dir):
    import json as _json
    from ceres.sources import fetch as FX

    # A made-up transport: catalogs answer with one station, one history url fails.
    def transport(url):
        if url.endswith("/estacoes/T"):
            return 200, "application/json", _json.dumps([{"CD_ESTACAO": "A1"}]).encode()
        if url.endswith("/estacoes/M"):
            return 200, "application/json", _json.dumps([{"CD_ESTACAO": "B2"}]).encode()
        if url.endswith("/B2"):
            raise TimeoutError("made-up timeout")
        return 200, "application/json", b"[]"

    catalogs = FX.station_catalog_requests(spark, "https://w.example")
    fetched = FX.number_responses(FX.fetch(catalogs, transport, concurrency=2), first_id=1)
    got = {r.request_id: (r.http_status, r.n_bytes > 0) for r in fetched.collect()}
    assert got == {1: (200, True), 2: (200, True)}
    assert len({r.response_id for r in fetched.collect()}) == 2

    b = LandingBuilder()
    for r in catalogs.collect():
        b.requests.append(tuple(r))
    for r in fetched.collect():
        b.responses.append(tuple(r))
    stations = I.build_measurement_requests(b.build(spark))
    hist = FX.history_requests(stations, "https://w.example", first_id=3)
    out = {r.request_id: r.http_status for r in FX.fetch(hist, transport).collect()}
    urls = {r.request_id: r.url for r in hist.collect()}
    assert {urls[k].rsplit("/", 1)[1]: v for k, v in out.items()} == {"A1": 200, "B2": 599}


def test_decode_workbooks_with_a_decoder(spark):
    import json as _json
    from ceres.sources import fetch as FX

    # A made-up stand-in decoder: the payload is JSON {sheet: [[cells], ...]}.
    def decoder(payload):
        for sheet, rows in _json.loads(payload).items():
            for i, cells in enumerate(rows):
                yield int(sheet), i, cells

    body = _json.dumps({"0": [["t"]] * 5 + [["UF", "2020/21"], ["SP", 1.5]],
                        "2": [["t"]] * 5 + [["UF", "2020/21"], ["SP", "3"]]}).encode()
    payloads = spark.createDataFrame([(7, "Soja", bytearray(body))],
                                     "response_id long, series string, body binary")
    rows = FX.decode_workbooks(payloads, decoder)
    from ceres.sources.sheets import harvest_long
    out = harvest_long(rows).collect()
    assert [(r.uf, r.safra, r.area_plantada_mil_ha, r.produtividade_kg_ha, r.producao_mil_ton)
            for r in out] == [("SP", "2020/21", 1.5, None, 3.0)]


def test_header_audit_keeps_headers_without_seasons(spark):
    b = LandingBuilder()
    wb = b.response(b.request("workbook", WB.format(8)), ts(0),
                    content_type="application/vnd.ms-excel", head=XLS)
    b.sheet(wb, "Trigo", 0, [["UF"], ["SP"]])
    b.sheet(wb, "Trigo", 1, [["UF", "x", None, "2021/2022", "2021/22"], ["SP"]])
    audit = {r.sheet: tuple(r)[2:] for r in I.build_season_header_audit(b.build(spark)).collect()}
    assert audit == {0: (0, 0, 0, 0, 0, 0), 1: (2, 2, 0, 1, 0, 2)}


def test_states_are_balanced_to_the_printed_totals(spark):
    b = LandingBuilder()
    wb = b.response(b.request("workbook", WB.format(6)), ts(0), content_type="application/vnd.ms-excel", head=XLS)
    b.sheet(wb, "Aveia", 0, [
        ["UF", "2001/02", "2002/03", "2003/04"], ["NORTE", "8", None, None], ["AC", "1", "1", "0"], ["PA", "3", "2", "0"],
        ["SUL", None, "10", None], ["SC", "4", "5", "0"], ["SC", "4", None, None], ["BRASIL", "32", None, "9"]])
    b.sheet(wb, "Aveia", 1, [["UF", "2001/02"], ["AC", "1"]])  # productivity does not add up
    rows = I.balanced_states(I.workbook_rows(b.build(spark))).collect()
    found = {(r.safra, r.uf, r.row_no): (r.reported, r.adjusted) for r in rows}
    assert found == {
        # north is printed as twice its states, the south is not printed, and the country as twice both
        ("2001/02", "AC", 7): (1, 4), ("2001/02", "PA", 8): (3, 12), ("2001/02", "SC", 10): (4, 8), ("2001/02", "SC", 11): (4, 8),
        ("2002/03", "AC", 7): (1, 1), ("2002/03", "PA", 8): (2, 2), ("2002/03", "SC", 10): (5, 10),
        ("2003/04", "AC", 7): (0, 0), ("2003/04", "PA", 8): (0, 0), ("2003/04", "SC", 10): (0, 0)}
