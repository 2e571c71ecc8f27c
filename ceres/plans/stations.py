"""Station register, its history, and spatial analyses of stations.

The register keeps the most recently seen catalog record of every station; the
history tracks changes of state, type, status and end date across snapshots as
slowly changing versions.  Spatial jobs (nearest neighbours, proximity networks,
gap filling from neighbours) use the grid operators of :mod:`ceres.operators.spatial`
and never pair every station with every other.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ceres.functions.domain import state_code_from_text
from ceres.functions.text import int_prefix, parse_decimal, ustrip, utc_date
from ceres.operators.graph import connected_components
from ceres.operators.latest import latest_per_key
from ceres.operators.spatial import nearest_k, network_links, pairs_within
from ceres.plans.ingest import (build_ingest_weather_readings, build_ingest_weather_stations,
                                catalog_records)
from ceres.plans.readings import build_station_daily_rain
from ceres.session import checkpoint_dir
from ceres.sources.landing import Landing

OBS_ORDER = ["fetched_at", "response_id", "pos"]
UNKNOWN_STATUS = "Desconhecido"
NEAR_DONORS = 10
TRACKED = ["SG_ESTADO", "TP_ESTACAO", "CD_SITUACAO", "DT_FIM_OPERACAO"]


def catalog_observations(landing: Landing) -> DataFrame:
    """Every station record of every status-200 catalog snapshot, with a trimmed code."""
    records = catalog_records(landing, latest_per_url=False)
    code = ustrip("CD_ESTACAO")
    return (records.withColumn("station_code", code)
            .filter(F.col("station_code").isNotNull() & (F.col("station_code") != "")))


def register(observations: DataFrame, extra: Sequence[str] = ()) -> DataFrame:
    """The newest observation of every station, cleaned."""
    latest = latest_per_key(observations, ["station_code"], OBS_ORDER,
                            ["SG_ESTADO", "TP_ESTACAO", "CD_SITUACAO", "VL_LATITUDE",
                             "VL_LONGITUDE", "DT_INICIO_OPERACAO", "DT_FIM_OPERACAO"])
    return latest.select(
        "station_code", state_code_from_text("SG_ESTADO").alias("state_code"),
        F.col("TP_ESTACAO").alias("station_type"), F.col("CD_SITUACAO").alias("status"),
        parse_decimal("VL_LATITUDE").alias("latitude"),
        parse_decimal("VL_LONGITUDE").alias("longitude"),
        F.col("DT_INICIO_OPERACAO").alias("start_date"),
        F.col("DT_FIM_OPERACAO").alias("end_date"), F.col("fetched_at").alias("seen_at"), *extra)


def build_station_catalog_current(landing: Landing) -> DataFrame:
    return register(catalog_observations(landing))


def station_catalog_current(spark: SparkSession, base_dir: str) -> DataFrame:
    """Current station register with cleaned state code and coordinates."""
    return build_station_catalog_current(Landing.at(spark, base_dir))


def history(observations: DataFrame) -> DataFrame:
    """Slowly changing versions of each station's tracked attributes.

    A version starts at the first observation and whenever a tracked value differs
    (NULL-safe) from the previous observation.  The window is per station over its
    catalog observations, bounded by the number of snapshots.
    """
    w = Window.partitionBy("station_code").orderBy(*OBS_ORDER)
    changed = F.lit(False)
    for c in TRACKED:
        changed = changed | ~F.col(c).eqNullSafe(F.lag(c).over(w))
    first = F.row_number().over(w) == 1
    flagged = observations.select("station_code", *OBS_ORDER, *TRACKED,
                                  (first | changed).cast("int").alias("_new"))
    versioned = flagged.withColumn("version", F.sum("_new").over(
        w.rowsBetween(Window.unboundedPreceding, Window.currentRow)).cast("int"))
    starts = versioned.filter(F.col("_new") == 1)
    vw = Window.partitionBy("station_code").orderBy("version")
    valid_to = F.lead("fetched_at").over(vw)
    return starts.select(
        "station_code", "version", F.col("fetched_at").alias("valid_from"),
        valid_to.alias("valid_to"), valid_to.isNull().alias("is_current"),
        F.col("SG_ESTADO").alias("sg_estado"), F.col("TP_ESTACAO").alias("tp_estacao"),
        F.col("CD_SITUACAO").alias("cd_situacao"), F.col("DT_FIM_OPERACAO").alias("dt_fim_operacao"))


def station_catalog_history(spark: SparkSession, base_dir: str) -> DataFrame:
    """Versioned history of station attributes across catalog snapshots."""
    return history(catalog_observations(Landing.at(spark, base_dir)))


def standing(observations: DataFrame) -> DataFrame:
    """(station_code, since, until, state_code, status): how a station stood from one day to before another.

    The latest observation before the end of a day is in force on it, and the first one also on all days
    before.  Only changes give rows, so a station has few, however often it is observed.
    """
    fields = ["SG_ESTADO", "CD_SITUACAO"]
    by_day = latest_per_key(observations.withColumn("since", utc_date("fetched_at")), ["station_code", "since"], OBS_ORDER, fields)
    first = (observations.groupBy("station_code").agg(F.min(F.struct(*OBS_ORDER, *fields)).alias("first"))
             .select("station_code", F.lit("0001-01-01").cast("date").alias("since"), *[f"first.{c}" for c in fields]))
    known = (by_day.select("station_code", "since", *fields).unionByName(first)
             .select("station_code", "since", state_code_from_text("SG_ESTADO").alias("state_code"),
                     F.coalesce("CD_SITUACAO", F.lit(UNKNOWN_STATUS)).alias("status")))
    in_order, held = Window.partitionBy("station_code").orderBy("since"), F.struct("state_code", "status")
    changes = known.withColumn("same", held.eqNullSafe(F.lag(held).over(in_order))).filter("not same")
    return changes.withColumn("until", F.lead("since").over(in_order)).drop("same")


def rain_as_of(daily: DataFrame, observations: DataFrame) -> DataFrame:
    """Daily rain per state and station status, each station counted as it stood on that day."""
    held = (F.col("reading_date") >= F.col("since")) & F.coalesce(F.col("reading_date") < F.col("until"), F.lit(True))
    return (daily.join(standing(observations).filter("state_code is not null"), "station_code").filter(held)
            .groupBy("state_code", "status", "reading_date")
            .agg(F.count("*").alias("stations"), F.avg("rain_mm").alias("mean_rain_mm")))


def state_rain_as_of(spark: SparkSession, base_dir: str) -> DataFrame:
    """Daily rain per state and station status at that time."""
    landing = Landing.at(spark, base_dir)
    return rain_as_of(build_station_daily_rain(landing), catalog_observations(landing))


def active_stock(current: DataFrame, first_year: int = 2020, last_year: int = 2024) -> DataFrame:
    """Stations in operation per state and year, from start and end dates."""
    start, end = int_prefix("start_date"), int_prefix("end_date")
    years = F.explode(F.sequence(F.lit(first_year), F.lit(last_year))).alias("year")
    rows = (current.filter(F.col("state_code").isNotNull())
            .select("state_code", start.alias("_s"), end.alias("_e"))
            .filter(F.col("_s").isNotNull())
            .select("state_code", "_s", "_e", years))
    active = (F.col("_s") <= F.col("year")) & (F.col("_e").isNull() | (F.col("_e") >= F.col("year")))
    return (rows.filter(active).groupBy("state_code", F.col("year").cast("int").alias("year"))
            .agg(F.count(F.lit(1)).alias("active_stations")))


def station_active_stock(spark: SparkSession, base_dir: str) -> DataFrame:
    """Stations in operation per state for each year 2020 to 2024."""
    return active_stock(build_station_catalog_current(Landing.at(spark, base_dir)))


def orphans(measurements: DataFrame, stations: DataFrame) -> DataFrame:
    """Reading station codes missing from the catalog, with counts and date range."""
    # Minima of texts need sorted rows: count each station's dates first, so that few rows are sorted.
    per_code = (measurements.filter(F.col("cd_estacao").isNotNull())
                .groupBy("cd_estacao", "measurement_date").count()
                .groupBy("cd_estacao")
                .agg(F.sum("count").alias("readings"),
                     F.min("measurement_date").alias("first_date"),
                     F.max("measurement_date").alias("last_date")))
    known = stations.select("cd_estacao").filter(F.col("cd_estacao").isNotNull())
    return per_code.join(known, "cd_estacao", "left_anti")


def build_orphan_readings(landing: Landing) -> DataFrame:
    return orphans(build_ingest_weather_readings(landing), build_ingest_weather_stations(landing))


def orphan_readings(spark: SparkSession, base_dir: str) -> DataFrame:
    """Stations that send readings but are missing from the current catalog."""
    return build_orphan_readings(Landing.at(spark, base_dir))


# ------------------------------------------------------------------ spatial

def located(current: DataFrame) -> DataFrame:
    """Stations with valid coordinates, as (station_code, lat, lon)."""
    return (current.filter(F.col("latitude").between(-90, 90)
                           & F.col("longitude").between(-180, 180))
            .select("station_code", F.col("latitude").alias("lat"),
                    F.col("longitude").alias("lon")))


def build_station_nearest_neighbors(landing: Landing, k: int = 3) -> DataFrame:
    pts = located(build_station_catalog_current(landing))
    near = nearest_k(pts, k, id_col="station_code")
    return near.select("station_code", "rank", F.col("other").alias("neighbor_code"),
                       "distance_km")


def station_nearest_neighbors(spark: SparkSession, base_dir: str) -> DataFrame:
    """The three nearest other stations of every station by great-circle distance."""
    return build_station_nearest_neighbors(Landing.at(spark, base_dir))


def build_station_proximity_components(landing: Landing, radius_km: float = 25.0) -> DataFrame:
    pts = located(build_station_catalog_current(landing))
    links = network_links(pts, radius_km, id_col="station_code")
    labels = connected_components(pts.select("station_code"), links, id_col="station_code")
    sizes = labels.groupBy("component").agg(F.count(F.lit(1)).alias("component_size"))
    return (labels.join(sizes, "component")
            .select("station_code", F.col("component").alias("component_id"), "component_size"))


def station_proximity_components(spark: SparkSession, base_dir: str,
                                 radius_km: float = 25.0) -> DataFrame:
    """Networks of stations linked transitively within ``radius_km``."""
    return build_station_proximity_components(Landing.at(spark, base_dir), radius_km)


def gap_fill(daily: DataFrame, stations: DataFrame, radius_km: float = 100.0,
             donors: int = 3) -> DataFrame:
    """Inverse-distance estimates of missing daily rain from nearby reporting stations.

    Gaps are the dates between a located station's first and last daily row that have
    no row.  Donors are the nearest (then lowest code) other stations within
    ``radius_km`` that reported that date, at most ``donors`` of them.  The nearest
    ``NEAR_DONORS`` stations are tried first; all within the radius are only looked up for
    the gaps that these leave short.
    """
    # The daily table feeds the spans, the gap test and the donors: materialise it
    # once (a reliable checkpoint) instead of recomputing it from the readings.
    checkpoint_dir(daily.sparkSession)
    pts = located(stations)
    days = daily.select("station_code", "reading_date", "rain_mm").checkpoint()
    spans = (days.join(pts.select("station_code"), "station_code", "left_semi")
             .groupBy("station_code").agg(F.min("reading_date").alias("_a"),
                                          F.max("reading_date").alias("_b")))
    every = spans.select("station_code", F.explode(F.sequence("_a", "_b")).alias("reading_date"))
    gaps = every.join(days, ["station_code", "reading_date"], "left_anti").checkpoint()
    reports = days.select(F.col("station_code").alias("donor"), "reading_date", "rain_mm")
    w = Window.partitionBy("station_code", "reading_date")

    def choose(gaps: DataFrame, pairs: DataFrame) -> DataFrame:
        cand = (gaps.join(pairs.withColumnRenamed("other", "donor"), "station_code")
                .join(reports, ["donor", "reading_date"]))
        return (cand.withColumn("_r", F.row_number().over(w.orderBy("distance_km", "donor")))
                .filter(F.col("_r") <= donors))

    near = (nearest_k(pts, NEAR_DONORS, id_col="station_code").filter(F.col("distance_km") <= radius_km)
            .drop("rank").checkpoint())
    chosen = choose(gaps, near).checkpoint()
    more = near.groupBy("station_code").count().filter(F.col("count") == NEAR_DONORS)
    short = (gaps.join(more, "station_code", "left_semi")
             .join(chosen.filter(F.col("_r") == donors), ["station_code", "reading_date"], "left_anti").checkpoint())
    if not short.isEmpty():
        wider = pairs_within(pts, radius_km, id_col="station_code", of=short)
        chosen = (chosen.join(short, ["station_code", "reading_date"], "left_anti")
                  .unionByName(choose(short, wider)))
    zero = F.col("distance_km") == 0
    inv = 1.0 / F.pow(F.col("distance_km"), 2)
    est = chosen.groupBy("station_code", "reading_date").agg(
        F.count(F.lit(1)).cast("int").alias("donors"),
        F.count_if(zero).alias("_zeros"),
        F.avg(F.when(zero, F.col("rain_mm"))).alias("_zero_mean"),
        F.sum(F.when(~zero, F.col("rain_mm") * inv)).alias("_num"),
        F.sum(F.when(~zero, inv)).alias("_den"))
    filled = F.when(F.col("_zeros") > 0, F.col("_zero_mean")).otherwise(F.col("_num") / F.col("_den"))
    est = est.select("station_code", "reading_date", filled.alias("filled_mm"), "donors")
    return (gaps.join(est, ["station_code", "reading_date"], "left")
            .select("station_code", "reading_date", "filled_mm",
                    F.coalesce(F.col("donors"), F.lit(0)).alias("donors")))


def rain_breaks(daily: DataFrame, stations: DataFrame, neighbours: int = 3, least_days: int = 60) -> DataFrame:
    """The date at which each station's rain shifts most clearly against its nearest neighbours.

    Compares the means of the standardised differences before and from each date on (the standard normal
    homogeneity test).  Stations with fewer common days than ``least_days``, or without any change in the
    difference, are left out.  Windows run over the days of one station.
    """
    checkpoint_dir(daily.sparkSession)
    rain = daily.withColumn("anomaly", F.col("rain_mm") - F.avg("rain_mm").over(Window.partitionBy("station_code")))
    rain = rain.select("station_code", "reading_date", "anomaly").checkpoint()
    reporting = located(stations).join(rain.select("station_code").distinct(), "station_code", "left_semi")
    pairs = nearest_k(reporting, neighbours, id_col="station_code").select("station_code", F.col("other").alias("neighbour"))
    around = (pairs.join(rain.withColumnsRenamed({"station_code": "neighbour", "anomaly": "near"}), "neighbour")
              .groupBy("station_code", "reading_date").agg(F.avg("near").alias("near")))
    compared = rain.join(around, ["station_code", "reading_date"]).withColumn("q", F.col("anomaly") - F.col("near"))
    whole = Window.partitionBy("station_code")
    so_far = whole.orderBy("reading_date").rowsBetween(Window.unboundedPreceding, -1)
    before, days = F.count("q").over(so_far), F.count("q").over(whole)
    apart = compared.select("station_code", "reading_date", "q", before.alias("k"), days.alias("days"),
                            F.avg("q").over(whole).alias("mean"), F.stddev_pop("q").over(whole).alias("spread"),
                            F.min("q").over(whole).alias("low"), F.max("q").over(whole).alias("high"),
                            F.avg("q").over(so_far).alias("old"), F.sum("q").over(whole).alias("total"), F.sum("q").over(so_far).alias("sum"))
    new = (F.col("total") - F.col("sum")) / (F.col("days") - F.col("k"))
    part = lambda n, mean: n * F.pow((mean - F.col("mean")) / F.col("spread"), 2)
    scored = (apart.filter((F.col("k") > 0) & (F.col("days") >= least_days) & (F.col("low") < F.col("high")))
              .select("station_code", "days", "reading_date", (new - F.col("old")).alias("shift_mm"),
                      (part(F.col("k"), F.col("old")) + part(F.col("days") - F.col("k"), new)).alias("statistic")))
    best = F.max_by(F.struct("reading_date", "statistic", "shift_mm"), F.struct("statistic", -F.unix_date("reading_date")))
    return (scored.groupBy("station_code", "days").agg(best.alias("best"))
            .select("station_code", "days", F.col("best.reading_date").alias("break_date"), "best.statistic", "best.shift_mm"))


def station_rain_breaks(spark: SparkSession, base_dir: str) -> DataFrame:
    """The clearest shift of every station's rain against its three nearest neighbours."""
    landing = Landing.at(spark, base_dir)
    return rain_breaks(build_station_daily_rain(landing), build_station_catalog_current(landing))


def build_rain_gap_fill(landing: Landing) -> DataFrame:
    return gap_fill(build_station_daily_rain(landing), build_station_catalog_current(landing))


def rain_gap_fill(spark: SparkSession, base_dir: str) -> DataFrame:
    """Estimates of missing daily rain from the nearest reporting stations."""
    return build_rain_gap_fill(Landing.at(spark, base_dir))
