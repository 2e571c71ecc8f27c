"""Great-circle neighbourhoods on Spark without all-pairs joins.

Points on the sphere are placed on a 3-D grid over their Cartesian coordinates (km).
The straight-line (chord) distance grows with the great-circle distance, so a grid
over chord space gives exact pruning bounds:

* :func:`pairs_within` finds every pair within a radius by joining each point only
  to the 27 grid cells around it, with cells as wide as the radius' chord;
* :func:`nearest_k` finds the k nearest others on nested grids: each point looks around
  itself on the finest grid on which its own cell holds more than k points, so a dense
  city is searched in small cells and the open country in wide ones;
* :func:`network_links` finds enough links to connect all points within a radius of each
  other, without listing the pairs of a dense city.

Distances reported are haversine distances on a sphere of radius 6371.0 km.
"""

from __future__ import annotations

import itertools
import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ceres.lookups import EARTH_RADIUS_KM
from ceres.session import checkpoint_dir

FINEST = 18  # halvings of the sphere's width; cells of about 50 m
FEW_PAIRS = 64  # so many points of two cells are compared one by one
MAX_SPLITS = 30
OFFSETS = [(dx, dy, dz) for dx in (-1, 0, 1) for dy in (-1, 0, 1) for dz in (-1, 0, 1)]


def haversine_km(lat1, lon1, lat2, lon2, radius: float = EARTH_RADIUS_KM) -> Column:
    p1, p2 = F.radians(lat1), F.radians(lat2)
    dphi = p2 - p1
    dlmb = F.radians(lon2) - F.radians(lon1)
    a = F.pow(F.sin(dphi / 2), 2) + F.cos(p1) * F.cos(p2) * F.pow(F.sin(dlmb / 2), 2)
    return F.lit(2 * radius) * F.asin(F.sqrt(F.least(F.lit(1.0), a)))


def chord_of(arc_km: float, radius: float = EARTH_RADIUS_KM) -> float:
    """Straight-line distance between two points ``arc_km`` apart on the sphere."""
    return 2 * radius * math.sin(min(arc_km, math.pi * radius) / (2 * radius))


def with_xyz(points: DataFrame, lat: str = "lat", lon: str = "lon",
             radius: float = EARTH_RADIUS_KM) -> DataFrame:
    phi, lmb = F.radians(F.col(lat)), F.radians(F.col(lon))
    return points.select("*", (F.lit(radius) * F.cos(phi) * F.cos(lmb)).alias("_x"),
                         (F.lit(radius) * F.cos(phi) * F.sin(lmb)).alias("_y"),
                         (F.lit(radius) * F.sin(phi)).alias("_z"))


def _cell(side: float, prefix: str = "") -> list[Column]:
    return [F.floor(F.col(f"{prefix}_{a}") / F.lit(side)).cast("long").alias(f"_c{a}")
            for a in "xyz"]


def _neighbour_cells(df: DataFrame, side: float) -> DataFrame:
    """Each row repeated for the 27 cells around its own (keys ``_cx, _cy, _cz``)."""
    offsets = F.explode(F.array(*[F.array(*[F.lit(v) for v in o]) for o in OFFSETS]))
    base = df.select("*", *[F.floor(F.col(f"_{a}") / F.lit(side)).cast("long").alias(f"_h{a}")
                            for a in "xyz"])
    rep = base.select("*", offsets.alias("_off"))
    return rep.select(*df.columns, *[(F.col(f"_h{a}") + F.col("_off")[i]).alias(f"_c{a}")
                                     for i, a in enumerate("xyz")],
                      *[F.col(f"_h{a}") for a in "xyz"])


def pairs_within(points: DataFrame, radius_km: float, id_col: str = "id", lat: str = "lat",
                 lon: str = "lon", of: DataFrame | None = None) -> DataFrame:
    """Every ordered pair (``id``, ``other``) of distinct points at most ``radius_km``
    apart, with ``distance_km``; with ``of``, only the pairs of the points whose ids it has."""
    side = chord_of(radius_km) * (1 + 1e-9) + 1e-9
    pts = with_xyz(points.select(id_col, lat, lon), lat, lon)
    probe = _neighbour_cells(pts if of is None else pts.join(of.select(id_col), id_col, "left_semi"), side)
    build = pts.select(F.col(id_col).alias("other"), F.col(lat).alias("_olat"),
                       F.col(lon).alias("_olon"), *_cell(side))
    cand = probe.join(build, ["_cx", "_cy", "_cz"]).filter(F.col(id_col) != F.col("other"))
    dist = haversine_km(F.col(lat), F.col(lon), F.col("_olat"), F.col("_olon"))
    return (cand.select(id_col, "other", dist.alias("distance_km"))
            .filter(F.col("distance_km") <= radius_km))


def _nested_cell(level: Column) -> list[Column]:
    """The cell of a point once the sphere's width is halved ``level`` times."""
    width = 2 * EARTH_RADIUS_KM * (1 + 1e-9)
    return [F.floor((F.col(f"_{a}") + EARTH_RADIUS_KM) / width * F.pow(F.lit(2.0), level)).alias(f"_c{a}") for a in "xyz"]


def nearest_candidates(points: DataFrame, k: int, id_col: str = "id", lat: str = "lat", lon: str = "lon") -> DataFrame:
    """(``id``, other, distance_km) of pairs among which are the ``k`` nearest others of every point.

    A cell with more than k points bounds the distance of the k-th nearest by its diagonal, which
    two cells to each side cover.  Its eight parts have at most k points each, or it is one of the
    finest, so the pairs grow in proportion to the points.  Of points at one place only the first
    k + 1 can be near to anything.
    """
    checkpoint_dir(points.sparkSession)
    pts = with_xyz(points.select(id_col, lat, lon), lat, lon).checkpoint()
    on = ["_level", "_cx", "_cy", "_cz"]

    def on_all_grids(rows: DataFrame) -> DataFrame:
        return (rows.select("*", F.explode(F.sequence(F.lit(0), F.lit(FINEST))).alias("_level"))
                .select("*", *_nested_cell(F.col("_level"))))

    first = F.row_number().over(Window.partitionBy(lat, lon).orderBy(id_col))
    known = on_all_grids(pts.withColumn("_place", first).filter(F.col("_place") <= k + 1).drop("_place"))
    full = known.groupBy(*on).count().filter(F.col("count") > k)
    level = on_all_grids(pts).join(full, on, "left_semi").groupBy(id_col).agg(F.max("_level").alias("_level"))
    steps = [F.explode(F.sequence(F.col(f"_c{a}") - 2, F.col(f"_c{a}") + 2)).alias(f"_c{a}") for a in "xyz"]
    asked = (pts.join(level, id_col, "left").withColumn("_level", F.coalesce("_level", F.lit(0)))
             .select(id_col, lat, lon, "_level", *_nested_cell(F.col("_level"))))
    for i, step in enumerate(steps):
        asked = asked.select(*[c for c in asked.columns if c != f"_c{'xyz'[i]}"], step)
    others = known.select(*on, F.col(id_col).alias("other"), F.col(lat).alias("_olat"), F.col(lon).alias("_olon"))
    return (asked.join(others, on).filter(F.col(id_col) != F.col("other"))
            .select(id_col, "other", haversine_km(F.col(lat), F.col(lon), F.col("_olat"), F.col("_olon")).alias("distance_km")))


def nearest_k(points: DataFrame, k: int, id_col: str = "id", lat: str = "lat", lon: str = "lon") -> DataFrame:
    """The ``k`` nearest other points of every point: (``id``, rank, other, distance_km).

    Ordered by distance, then the other point's id.
    """
    nearest = F.row_number().over(Window.partitionBy(id_col).orderBy("distance_km", "other"))
    return (nearest_candidates(points, k, id_col, lat, lon).withColumn("rank", nearest).filter(F.col("rank") <= k)
            .select(id_col, "rank", "other", "distance_km"))


def network_links(points: DataFrame, radius_km: float, id_col: str = "id", lat: str = "lat",
                  lon: str = "lon") -> DataFrame:
    """Links (src, dst) that connect the same points as all pairs at most ``radius_km`` apart do.

    All points of a cell whose diagonal is the radius are linked through its first one.  Two
    cells need one link: their parts are compared by the boxes around their points, and only
    parts that may or may not be near enough are split further, until few points are left.
    Points within a millimetre of each other may count as one place.
    """
    spark = points.sparkSession
    checkpoint_dir(spark)
    chord = chord_of(radius_km)
    side = max(chord / math.sqrt(3) * (1 - 1e-9), 1e-6)
    pts = (with_xyz(points.select(id_col, lat, lon), lat, lon)
           .select(F.col(id_col).alias("id"), F.col(lat).alias("lat"), F.col(lon).alias("lon"), "_x", "_y", "_z").checkpoint())
    spots = pts.groupBy("lat", "lon").agg(*[F.min(c).alias(c) for c in ("id", "_x", "_y", "_z")])
    cell = lambda level: F.struct(*[F.floor(F.col(f"_{a}") / (side / 2 ** level)).alias(a) for a in "xyz"])

    def parts(level: int, end: str) -> DataFrame:
        """Cells with their size, first point and box; columns end in ``end``."""
        boxes = [f(f"_{a}").alias(f"{name}_{a}") for a in "xyz" for name, f in (("low", F.min), ("high", F.max))]
        cells = (spots.groupBy(cell(max(level - 1, 0)).alias("whole"), cell(level).alias("part"))
                 .agg(F.count("*").alias("n"), F.min("id").alias("id"), *boxes))
        return cells.select([F.col(c).alias(c + end) for c in cells.columns])

    first = pts.groupBy(cell(0).alias("part")).agg(F.min("id").alias("dst"))
    links = pts.select(F.col("id").alias("src"), cell(0).alias("part")).join(first, "part").select("src", "dst")
    steps = F.array(*[F.struct(*[F.lit(v).alias(a) for a, v in zip("xyz", step)])
                      for step in itertools.product(range(-2, 3), repeat=3) if step > (0, 0, 0)])
    around = F.struct(*[(F.col(f"whole_a.{a}") + F.col(f"step.{a}")).alias(a) for a in "xyz"])
    pairs = (parts(0, "_a").withColumn("step", F.explode(steps)).withColumn("whole_b", around).drop("step")
             .join(parts(0, "_b"), "whole_b").withColumns({"home_a": F.col("whole_a"), "home_b": F.col("whole_b")}))
    gap = sum(F.pow(F.greatest(F.lit(0.0), F.col(f"low_{a}_a") - F.col(f"high_{a}_b"), F.col(f"low_{a}_b") - F.col(f"high_{a}_a")), 2)
              for a in "xyz")
    reach = sum(F.pow(F.greatest(F.col(f"high_{a}_a") - F.col(f"low_{a}_b"), F.col(f"high_{a}_b") - F.col(f"low_{a}_a")), 2)
                for a in "xyz")
    home = ["home_a", "home_b"]
    for level in range(MAX_SPLITS + 1):
        near = (pairs.filter(gap <= (chord * (1 + 1e-9) + 1e-6) ** 2)
                .withColumn("sure", reach <= (chord * (1 - 1e-9) - 1e-6) ** 2 if chord > 1e-3 else F.lit(False))
                .withColumn("few", (F.col("n_a") * F.col("n_b") <= FEW_PAIRS) | F.lit(level == MAX_SPLITS))
                .select(*home, "part_a", "part_b", "id_a", "id_b", "sure", "few").checkpoint())
        single = near.filter("few and not sure").select(*home, "part_a", "part_b")
        for end in ("_a", "_b"):
            single = single.join(spots.select(cell(level).alias("part" + end), *[F.col(c).alias(c + end) for c in ("id", "lat", "lon")]),
                                 "part" + end)
        apart = haversine_km(F.col("lat_a"), F.col("lon_a"), F.col("lat_b"), F.col("lon_b"))
        found = (near.filter("sure").select(*home, "id_a", "id_b")
                 .unionByName(single.filter(apart <= radius_km).select(*home, "id_a", "id_b"))
                 .groupBy(*home).agg(F.min(F.struct("id_a", "id_b")).alias("link")).checkpoint())
        links = links.unionByName(found.select(F.col("link.id_a").alias("src"), F.col("link.id_b").alias("dst")))
        still = near.filter("not few and not sure").join(found, home, "left_anti").select(*home, "part_a", "part_b")
        if still.isEmpty():
            break
        pairs = (still.withColumnsRenamed({"part_a": "whole_a", "part_b": "whole_b"})
                 .join(parts(level + 1, "_a"), "whole_a").join(parts(level + 1, "_b"), "whole_b"))
    return links
