"""Reading analytics and the spatial operators on small made-up inputs."""

import datetime as dt
import math
import random

import pytest
from pyspark.sql import functions as F

from builders import LandingBuilder, ts
from ceres.operators.graph import connected_components
from ceres.operators.spatial import nearest_candidates, nearest_k, network_links, pairs_within
from ceres.operators.topk import top_rank_with_ties
from ceres.plans import readings as RD
from ceres.plans import stations as ST


def readings_landing():
    b = LandingBuilder()
    h1 = b.request("history", "https://w.example/historico/1/A1", "A1")
    h2 = b.request("history", "https://w.example/historico/2/A1", "A1")
    r1 = b.response(h1, ts(10))
    r2 = b.response(h2, ts(20))
    bad = b.response(h2, ts(30), status=500)
    b.reading(r1, 0, " A1 ", "2024-01-01", "0000", "0,3", ts(10), "30,5", "20", "50")
    b.reading(r1, 1, "A1", "2024-01-01", "0100", "0.7", ts(10))
    b.reading(r1, 2, "A1", "01/01/2024", "0200", "-9999", ts(10))
    b.reading(r1, 3, "A1", "2024-01-02", "0000", "N/A", ts(10), "25", None)
    b.reading(r1, 4, "A1", "2024-13-01", "0000", "1", ts(10))          # bad date
    b.reading(r1, 5, None, "2024-01-01", "0000", "1", ts(10))          # no station
    b.reading(r2, 0, "A1", "2024-01-01", "0100", "2.0", ts(20))        # revision wins
    b.reading(r2, 0, "A1", "2024-01-01", "0100", "2.0", ts(20))        # landed twice
    b.reading(bad, 0, "A1", "2024-01-01", "0000", "9", ts(30))         # failed response
    return b


def test_upsert_daily_and_conflicts(spark):
    landing = readings_landing().build(spark)
    cur = {(r.reading_date, r.reading_hour): r for r in RD.build_readings_upsert_latest(landing).collect()}
    d1 = dt.date(2024, 1, 1)
    assert cur[(d1, 1)].precip_mm == 2.0
    assert cur[(d1, 2)].precip_mm is None          # negative sentinel
    assert cur[(d1, 0)].temp_max == 30.5
    assert len(cur) == 4
    daily = {r.reading_date: r for r in RD.build_station_daily_rain(landing).collect()}
    assert (daily[d1].rain_mm, daily[d1].hours, daily[d1].max_hour_mm) == (2.3, 2, 2.0)
    assert dt.date(2024, 1, 2) not in daily
    conflicts = RD.conflicts(RD.R.parse_readings(RD._records(landing))).collect()
    assert [(c.reading_hour, c.deliveries, c.distinct_values, c.latest_mm) for c in conflicts] == \
        [(1, 2, 2, 2.0)]
    quality = RD.quality_profile(RD._records(landing)).collect()
    by = {q.station_code: q for q in quality}
    assert by["A1"].rain_unparseable == 1 and by["A1"].rain_negative == 1 and by["A1"].bad_date == 1
    assert by[" A1 "].rain_comma == 1


def test_exact_daily_sum_meets_dry_threshold(spark):
    cur = spark.createDataFrame(
        [("S", dt.date(2024, 1, 1), h, v) for h, v in enumerate([0.1] * 10)]
        + [("S", dt.date(2024, 1, 2), 0, 0.2), ("S", dt.date(2024, 1, 4), 0, 0.0)],
        "station_code string, reading_date date, reading_hour int, precip_mm double")
    daily = RD.daily_rain(cur)
    assert {r.reading_date: r.rain_mm for r in daily.collect()}[dt.date(2024, 1, 1)] == 1.0
    sp = RD.spells(daily).collect()
    # Jan 1 is exactly 1.0 mm (wet); Jan 2 and Jan 4 are dry, separated by a missing day.
    assert [(r.year, r.longest_days, r.spell_start, r.spells) for r in sp] == \
        [(2024, 1, dt.date(2024, 1, 2), 2)]


def test_top_rank_keeps_ties(spark):
    df = spark.createDataFrame(
        [("g", s, v) for s, v in [("a", 5.0), ("a", 5.0), ("b", 5.0), ("b", 4.0), ("c", 3.0),
                                  ("c", None)]], "g string, s string, v double")
    got = sorted((r.s, r.v, r.rank) for r in top_rank_with_ties(df, ["g"], "v", 3).collect())
    assert got == [("a", 5.0, 1), ("a", 5.0, 1), ("b", 5.0, 1)]
    got = sorted((r.s, r.v, r.rank) for r in top_rank_with_ties(df, ["g"], "v", 4).collect())
    assert ("b", 4.0, 4) in got and len(got) == 4


def haversine(a, b):
    p1, p2 = math.radians(a[0]), math.radians(b[0])
    dphi, dl = p2 - p1, math.radians(b[1] - a[1])
    h = math.sin(dphi / 2) ** 2 + math.cos(p1) * math.cos(p2) * math.sin(dl / 2) ** 2
    return 2 * 6371.0 * math.asin(math.sqrt(min(1.0, h)))


def random_points(n, seed=3):
    rnd = random.Random(seed)
    pts = [(f"S{i:03d}", rnd.uniform(-30, 5), rnd.uniform(-70, -35)) for i in range(n)]
    pts += [("DUP1", -10.0, -50.0), ("DUP2", -10.0, -50.0), ("FAR", 60.0, 100.0),
            ("NEAR", -10.0001, -50.0)]
    return pts


def test_nearest_k_matches_brute_force(spark):
    pts = random_points(60)
    df = spark.createDataFrame(pts, "id string, lat double, lon double")
    got = {(r.id, r.rank): (r.other, r.distance_km) for r in nearest_k(df, 3).collect()}
    for pid, la, lo in pts:
        others = sorted((haversine((la, lo), (b, c)), o) for o, b, c in pts if o != pid)[:3]
        for rank, (d, o) in enumerate(others, 1):
            assert got[(pid, rank)][0] == o
            assert math.isclose(got[(pid, rank)][1], d, rel_tol=1e-9, abs_tol=1e-9)
    assert len(got) == 3 * len(pts)


def test_pairs_and_components_match_brute_force(spark):
    pts = random_points(80, seed=5)
    df = spark.createDataFrame(pts, "id string, lat double, lon double")
    radius = 300.0
    got = {(r.id, r.other) for r in pairs_within(df, radius).collect()}
    want = {(a, b) for a, x, y in pts for b, u, v in pts
            if a != b and haversine((x, y), (u, v)) <= radius}
    assert got == want
    parent = {p[0]: p[0] for p in pts}

    def find(x):
        while parent[x] != x:
            x = parent[x]
        return x
    for a, b in want:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    comps = connected_components(df.select("id"), spark.createDataFrame(
        sorted(want), "src string, dst string")).collect()
    members = {}
    for p in pts:
        members.setdefault(find(p[0]), []).append(p[0])
    expected = {m: min(ms) for ms in members.values() for m in ms}
    assert {r.id: r.component for r in comps} == expected


def city(n, seed=3):
    """Made-up stations: most within a few km of each other, some at one spot, some far away."""
    rnd = random.Random(seed)
    near = [(f"c{i:04}", -23.5 + rnd.gauss(0, 0.01), -46.6 + rnd.gauss(0, 0.01)) for i in range(n)]
    return (near + [(f"s{i:04}", -23.5, -46.6) for i in range(n // 10)]
            + [(f"f{i:04}", rnd.uniform(-33, 5), rnd.uniform(-73, -35)) for i in range(n // 10)])


def test_candidates_grow_with_the_stations_of_a_city(spark):
    counts = []
    for n in (2000, 8000):
        df = spark.createDataFrame(city(n), "id string, lat double, lon double")
        counts.append(nearest_candidates(df, 3).count())
    assert counts[1] < 6 * counts[0]  # all pairs would be 16 times as many


def test_nearest_in_a_city_matches_brute_force(spark):
    pts = city(150)
    got = {}
    for r in nearest_k(spark.createDataFrame(pts, "id string, lat double, lon double"), 3).collect():
        got.setdefault(r.id, []).append((r.rank, r.other, r.distance_km))
    for pid, la, lo in pts:
        others = sorted((haversine((la, lo), (b, c)), o) for o, b, c in pts if o != pid)[:3]
        assert [d for _, _, d in sorted(got[pid])] == pytest.approx([d for d, _ in others], abs=1e-6)
        if others[2][0] == 0:
            assert [o for _, o, _ in sorted(got[pid])] == [o for _, o in others]


@pytest.mark.parametrize("radius", [0.0, 0.3, 1.0, 25.0, 400.0])
def test_network_links_connect_what_all_pairs_connect(spark, radius):
    pts = city(300)
    df = spark.createDataFrame(pts, "id string, lat double, lon double")

    def classes(links):
        least = {p[0]: p[0] for p in pts}

        def find(x):
            while least[x] != x:
                x = least[x]
            return x
        for a, b in links:
            a, b = find(a), find(b)
            least[max(a, b)] = min(a, b)
        return {x: find(x) for x in least}

    links = [tuple(r) for r in network_links(df, radius).collect()]
    every = [(a, b) for i, (a, x, y) in enumerate(pts) for b, u, v in pts[:i] if haversine((x, y), (u, v)) <= radius]
    assert classes(links) == classes(every)
    assert len(links) < 10 * len(pts)


def test_gap_fill(spark):
    daily = spark.createDataFrame([
        ("A", dt.date(2024, 1, 1), 1.0), ("A", dt.date(2024, 1, 4), 1.0),
        ("B", dt.date(2024, 1, 2), 4.0), ("C", dt.date(2024, 1, 2), 8.0),
        ("D", dt.date(2024, 1, 2), 100.0),
    ], "station_code string, reading_date date, rain_mm double")
    stations = spark.createDataFrame([
        ("A", 0.0, 0.0), ("B", 0.0, 0.1), ("C", 0.0, 0.2), ("D", 0.0, 5.0),
    ], "station_code string, latitude double, longitude double")
    rows = {r.reading_date: r for r in ST.gap_fill(daily, stations).collect()
            if r.station_code == "A"}
    jan2, jan3 = rows[dt.date(2024, 1, 2)], rows[dt.date(2024, 1, 3)]
    d1, d2 = haversine((0, 0), (0, 0.1)), haversine((0, 0), (0, 0.2))
    want = (4 / d1 ** 2 + 8 / d2 ** 2) / (1 / d1 ** 2 + 1 / d2 ** 2)
    assert jan2.donors == 2 and math.isclose(jan2.filled_mm, want)
    assert jan3.donors == 0 and jan3.filled_mm is None
    assert set(rows) == {dt.date(2024, 1, 2), dt.date(2024, 1, 3)}


def test_gaps_are_filled_from_farther_stations_when_the_nearest_are_silent(spark):
    day = dt.date(2024, 1, 2)
    quiet = [(f"Q{i:02}", 0.0, 0.001 * (i + 1)) for i in range(ST.NEAR_DONORS + 2)]
    stations = spark.createDataFrame([("A", 0.0, 0.0), ("Y", 0.0, 0.5), ("Z", 0.0, 0.6), *quiet],
                                     "station_code string, latitude double, longitude double")
    daily = spark.createDataFrame([("A", dt.date(2024, 1, 1), 1.0), ("A", dt.date(2024, 1, 3), 1.0), ("Y", day, 6.0), ("Z", day, 6.0)],
                                  "station_code string, reading_date date, rain_mm double")
    row, = ST.gap_fill(daily, stations).collect()
    assert (row.station_code, row.reading_date, row.donors) == ("A", day, 2) and math.isclose(row.filled_mm, 6.0)


def test_catalog_register_and_history(spark):
    b = LandingBuilder()
    t = b.request("stations", "https://w.example/estacoes/T")
    b.response(t, ts(0), body=[{"CD_ESTACAO": " A1", "SG_ESTADO": "sp", "TP_ESTACAO": "T"},
                               {"CD_ESTACAO": "", "SG_ESTADO": "RJ"}])
    b.response(t, ts(1), body=[{"CD_ESTACAO": "A1", "SG_ESTADO": "sp", "TP_ESTACAO": "T"}])
    b.response(t, ts(2), body=[{"CD_ESTACAO": "A1", "SG_ESTADO": "São Paulo", "TP_ESTACAO": "T",
                                "DT_INICIO_OPERACAO": "2021-01-01", "DT_FIM_OPERACAO": "2023"}])
    landing = b.build(spark)
    reg = ST.build_station_catalog_current(landing).collect()
    assert [(r.station_code, r.state_code, r.seen_at) for r in reg] == [("A1", "SP", ts(2))]
    hist = sorted(ST.history(ST.catalog_observations(landing)).collect(), key=lambda r: r.version)
    assert [(h.version, h.valid_from, h.valid_to, h.is_current) for h in hist] == \
        [(1, ts(0), ts(2), False), (2, ts(2), None, True)]
    stock = {r.year: r.active_stations for r in ST.active_stock(
        ST.build_station_catalog_current(landing)).collect()}
    assert stock == {2021: 1, 2022: 1, 2023: 1}
