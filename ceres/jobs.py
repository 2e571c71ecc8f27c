"""End-to-end jobs: ingest into the raw layer, rebuild the marts, resume and merge.

Every job takes the landing folder (``base_dir``) and a warehouse root.  The order
of writes follows the data flow: raw tables first (stations before readings), then
staging, dimensions and facts, each materialised and read back by the next step.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import replace
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ceres.session import checkpoint_dir
from ceres import schemas
from ceres import tables as TB
from ceres.plans import harvest as H
from ceres.plans import ingest as I
from ceres.plans import marts as M
from ceres.plans import readings as RD
from ceres.plans import stations as ST
from ceres.sources import readings as R
from ceres.sources.landing import Landing
from ceres.sources.responses import current_workbooks

RAW, STAGING, GOLD = "raw", "staging", "gold"


def _raw(warehouse: str, name: str) -> str:
    return TB.table_dir(warehouse, RAW, name)


def _newest(responses: DataFrame) -> int | None:
    """When the newest of these responses landed, in microseconds."""
    return responses.agg(F.max(F.unix_micros("fetched_at"))).first()[0]


# ------------------------------------------------------------------ ingest

def ingest_harvest_job(spark: SparkSession, base_dir: str, warehouse: str) -> None:
    """Screen workbook downloads (rejects to ``rejected_workbooks``) and replace
    ``raw_crop_harvest`` with the rows of every current accepted workbook."""
    landing = Landing.at(spark, base_dir)
    screen = I.build_payload_screen(landing)
    TB.overwrite(screen.filter(~F.col("accepted")), _raw(warehouse, "rejected_workbooks"))
    TB.overwrite(I.build_ingest_harvest(landing), _raw(warehouse, "raw_crop_harvest"),
                 load=_newest(current_workbooks(landing)) or 0)


def ingest_weather_job(spark: SparkSession, base_dir: str, warehouse: str) -> bool:
    """Write the station table, then the readings unless there are none.

    Catalog bodies that are not JSON arrays go to ``rejected_catalogs``.  Returns
    whether readings were written (an empty delivery keeps the old readings).
    """
    landing = Landing.at(spark, base_dir)
    TB.overwrite(I.build_catalog_rejects(landing), _raw(warehouse, "rejected_catalogs"))
    TB.overwrite(I.build_ingest_weather_stations(landing), _raw(warehouse, "raw_weather_station"))
    if R.history_readings(landing, latest_per_url=True).isEmpty():
        return False
    TB.overwrite(I.build_ingest_weather_readings(landing), _raw(warehouse, "raw_weather_measurement"),
                 load=_newest(R.history_responses(landing, latest_per_url=False)))
    return True


def ingest_statistics_job(spark: SparkSession, base_dir: str, warehouse: str) -> bool:
    """Replace ``raw_ibge_pam`` with the current statistics tables 1612 and 1613.

    Bodies that are no list of records go to ``rejected_statistics``.  If a current body is
    among them, the old table stays as it is; returns whether it was replaced.
    """
    landing, rejected = Landing.at(spark, base_dir), _raw(warehouse, "rejected_statistics")
    TB.overwrite(I.build_api_body_screen(landing).filter("source = 'statistics' and not accepted"), rejected)
    needed = I.current_responses(landing, "statistics").select("response_id")
    if not TB.read(spark, rejected).join(needed, "response_id", "left_semi").isEmpty():
        return False
    TB.overwrite(I.build_ingest_statistics(landing), _raw(warehouse, "raw_ibge_pam"))
    return True


def stage_strict_job(spark: SparkSession, base_dir: str, warehouse: str, stop_on_reject: bool = False) -> None:
    """Write strictly staged production, and what it rejects to ``rejected_harvest``.

    With ``stop_on_reject`` any rejected row raises an error before anything is written.
    """
    rejects = M.strict_rejects(Landing.at(spark, base_dir))
    if stop_on_reject and not rejects.isEmpty():
        raise ValueError("harvest rows with an invalid season or without a state")
    TB.overwrite(rejects, _raw(warehouse, "rejected_harvest"))
    TB.overwrite(M.stg_production_strict(spark, base_dir), TB.table_dir(warehouse, STAGING, "stg_production_strict"))


# ------------------------------------------------------------------ marts

MART_TABLES = [
    (STAGING, "stg_production"), (STAGING, "stg_climate_by_state"),
    (GOLD, "dim_state"), (GOLD, "dim_crop"), (GOLD, "dim_time"),
    (GOLD, "fct_annual_production"), (GOLD, "fct_annual_climate"),
]


FACT_ORDER = ["year", "state_code", "crop_name"]


def _write_dimensions(stg: DataFrame, warehouse: str) -> None:
    TB.overwrite(M.dimension_state(stg).orderBy("state_code"), TB.table_dir(warehouse, GOLD, "dim_state"))
    TB.overwrite(M.dimension_crop(stg).orderBy("crop_name"), TB.table_dir(warehouse, GOLD, "dim_crop"))
    TB.overwrite(M.dimension_time(stg).orderBy("year"), TB.table_dir(warehouse, GOLD, "dim_time"))


def refresh_marts_job(spark: SparkSession, warehouse: str) -> None:
    """Rebuild staging, dimensions and facts from the raw layer, in that order.

    Each table is written, then read back as the input of the next, so every step
    starts from stored data.  Facts are stored sorted by their key.
    """
    def path(layer, name):
        return TB.table_dir(warehouse, layer, name)

    raw_harvest = TB.read(spark, _raw(warehouse, "raw_crop_harvest"), schemas.RAW_CROP_HARVEST)
    stations = TB.read(spark, _raw(warehouse, "raw_weather_station"), schemas.RAW_WEATHER_STATION)
    m_path = _raw(warehouse, "raw_weather_measurement")
    if TB.exists(spark, m_path):
        measurements = TB.read(spark, m_path, schemas.RAW_WEATHER_MEASUREMENT)
    else:
        measurements = spark.createDataFrame([], schemas.RAW_WEATHER_MEASUREMENT)

    TB.overwrite(M.stage_production(raw_harvest), path(STAGING, "stg_production"),
                 load=TB.loaded_until(spark, _raw(warehouse, "raw_crop_harvest")) or 0)
    TB.overwrite(M.stage_climate(stations, measurements), path(STAGING, "stg_climate_by_state"))
    stg = TB.read(spark, path(STAGING, "stg_production"), schemas.STG_PRODUCTION)
    stg_climate = TB.read(spark, path(STAGING, "stg_climate_by_state"))

    _write_dimensions(stg, warehouse)
    dim_state = TB.read(spark, path(GOLD, "dim_state"))
    dim_time = TB.read(spark, path(GOLD, "dim_time"))

    TB.overwrite(M.production_fact(stg).orderBy(*FACT_ORDER), path(GOLD, "fct_annual_production"))
    climate = (stg_climate.join(dim_time, "year").join(dim_state, "state_code")
               .select("year", "decade", "state_code", "state_name", "region", "station_count",
                       "automatic_stations", "manual_stations", "active_stations",
                       "avg_precip_mm")
               .orderBy("year", "state_code"))
    TB.overwrite(climate, path(GOLD, "fct_annual_climate"))


def mart_summary(spark: SparkSession, warehouse: str) -> DataFrame:
    """(layer, table_name, row_count) of every mart table as stored."""
    parts = [TB.read(spark, TB.table_dir(warehouse, layer, name)).groupBy()
             .agg(F.count(F.lit(1)).alias("row_count"))
             .select(F.lit(layer).alias("layer"), F.lit(name).alias("table_name"), "row_count")
             for layer, name in MART_TABLES]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def refresh_marts(spark: SparkSession, base_dir: str, warehouse: str | None = None) -> DataFrame:
    """Ingest the landing folder and rebuild all marts; returns the stored row counts.

    Without ``warehouse`` a fresh folder under the session's checkpoint folder is used.
    """
    import os
    import uuid
    warehouse = warehouse or os.path.join(checkpoint_dir(spark), f"warehouse-{uuid.uuid4().hex[:12]}")
    full_refresh(spark, base_dir, warehouse)
    return mart_summary(spark, warehouse)


def full_refresh(spark: SparkSession, base_dir: str, warehouse: str) -> None:
    """All three ingests, then the marts."""
    ingest_harvest_job(spark, base_dir, warehouse)
    ingest_weather_job(spark, base_dir, warehouse)
    ingest_statistics_job(spark, base_dir, warehouse)
    refresh_marts_job(spark, warehouse)


# ------------------------------------------------------------------ resumable ingest

def _since(spark: SparkSession, path: str, default: dt.datetime) -> Column:
    """Up to when a raw table has taken what landed; ``default`` for one without loads."""
    until = TB.loaded_until(spark, path)
    return F.lit(default) if until is None else F.timestamp_micros(F.lit(until))


def resume_harvest_job(spark: SparkSession, base_dir: str, warehouse: str,
                       default_since: dt.datetime = I.DEFAULT_HARVEST_SINCE) -> int:
    """Add the harvest rows of workbooks that landed after the last load; returns their number.

    The rows and the new position become visible at once, as a partition of the table, so a job
    that stops anywhere loads nothing twice when it is run again.
    """
    path, landing = _raw(warehouse, "raw_crop_harvest"), Landing.at(spark, base_dir)
    since = _since(spark, path, default_since)
    books = current_workbooks(landing).filter(F.col("fetched_at") > since)
    found, until = books.agg(F.count("*"), F.max(F.unix_micros("fetched_at"))).first()
    if found:
        TB.replace_partitions(I.build_ingest_harvest(landing, since).withColumn(TB.LOAD, F.lit(until)), path, TB.LOAD)
    return found


def resume_readings_job(spark: SparkSession, base_dir: str, warehouse: str,
                        default_since: dt.datetime = I.DEFAULT_READINGS_SINCE) -> int:
    """Add the readings of history responses that landed after the last load; returns their number.

    Safe to run again after a stop, like ``resume_harvest_job``.
    """
    path, landing = _raw(warehouse, "raw_weather_measurement"), Landing.at(spark, base_dir)
    since = _since(spark, path, default_since)
    until = _newest(R.history_responses(landing, latest_per_url=False).filter(F.col("fetched_at") > since))
    if until is None:
        return 0
    rows = I.build_readings_since(landing, since).select(*schemas.column_names(schemas.RAW_WEATHER_MEASUREMENT))
    TB.replace_partitions(rows.withColumn(TB.LOAD, F.lit(until)), path, TB.LOAD)
    return spark.read.schema(f"{TB.LOAD} long").parquet(path).filter(F.col(TB.LOAD) == until).count()


# ------------------------------------------------------------------ incremental marts

def update_marts_job(spark: SparkSession, base_dir: str, warehouse: str) -> int:
    """Bring the production marts up to date with workbooks that landed since they were built.

    New workbooks are added to the raw table.  Only the staged figures that a new or superseded
    workbook has a part in are calculated again, and only the series of these figures in the fact,
    with the changes from year to year that follow.  Staged production is written last and names
    the load that it covers, so a job that stopped does the same changes again.

    Returns the number of staged figures calculated again; 0 leaves all tables as they are.
    """
    stg_path, fact_path = TB.table_dir(warehouse, STAGING, "stg_production"), TB.table_dir(warehouse, GOLD, "fct_annual_production")
    resume_harvest_job(spark, base_dir, warehouse)
    landing, raw_path = Landing.at(spark, base_dir), _raw(warehouse, "raw_crop_harvest")
    until = TB.loaded_until(spark, raw_path)
    if until is None:
        return 0
    built = TB.complete(spark, stg_path) and TB.complete(spark, fact_path)
    since = (TB.loaded_until(spark, stg_path) if built else None) or 0
    before, now = (M.workbooks_until(landing, F.timestamp_micros(F.lit(t))) for t in (since, until))
    checkpoint_dir(spark)
    figures = M.restaged(TB.read(spark, raw_path, schemas.RAW_CROP_HARVEST), before, now).checkpoint()
    stg = (figures.filter("new_rows > 0")
           .select(*M.STAGED_KEY, F.col("new_area_ha").alias("harvested_area_ha"), F.col("new_production_ton").alias("production_ton")))
    if built:
        if figures.isEmpty():
            return 0
        old = TB.read(spark, stg_path, schemas.STG_PRODUCTION)
        stg = stg.unionByName(old.join(figures, _same(old, figures, M.STAGED_KEY), "left_anti"))
    stg = stg.checkpoint()
    series = figures.select("state_code", "crop_name").distinct()
    fact = M.production_fact(stg.join(series, _same(stg, series, series.columns), "left_semi"))
    if built:
        old = TB.read(spark, fact_path)
        fact = fact.unionByName(old.join(series, _same(old, series, series.columns), "left_anti")).checkpoint()
    _write_dimensions(stg, warehouse)
    TB.overwrite(fact.orderBy(*FACT_ORDER), fact_path)
    TB.overwrite(stg, stg_path, load=until)
    return figures.count()


def _same(left: DataFrame, right: DataFrame, columns: list[str]) -> Column:
    """Equal in all columns, NULL being equal to NULL."""
    return reduce(Column.__and__, [left[c].eqNullSafe(right[c]) for c in columns])


# ------------------------------------------------------------------ keyed merges

def merge_readings_job(spark: SparkSession, base_dir: str, warehouse: str) -> bool:
    """Merge new deliveries into ``current_readings``, one row per station hour.

    Only readings that landed since the newest one of the table are read, and only the days that
    they change are rewritten.
    """
    path, landing = TB.table_dir(warehouse, STAGING, "current_readings"), Landing.at(spark, base_dir)
    if TB.exists(spark, path):
        newest = spark.read.parquet(path).agg(F.max("ingested_at")).first()[0]
        # readings of the same instant may have landed since; to merge one again changes nothing
        landing = replace(landing, weather_readings=landing.weather_readings.filter(F.col("ingested_at") >= F.lit(newest)))
    return TB.merge_latest(RD.delivered_readings(landing), path, RD.HOUR_KEY, R.READING_ORDER, "reading_date")


def merge_station_register_job(spark: SparkSession, base_dir: str, warehouse: str) -> bool:
    """Merge the newest catalog record of every station into ``station_register``."""
    new = (ST.register(ST.catalog_observations(Landing.at(spark, base_dir)), ["response_id", "pos"])
           .withColumn("code_start", F.substring("station_code", 1, 1)))
    return TB.merge_latest(new, TB.table_dir(warehouse, STAGING, "station_register"),
                           ["station_code"], ["seen_at", "response_id", "pos"], "code_start")


def merge_station_history_job(spark: SparkSession, base_dir: str, warehouse: str) -> bool:
    """Rebuild station versions from all snapshots and store them when they changed
    (superseded versions get their ``valid_to`` closed by the next snapshot)."""
    hist = ST.history(ST.catalog_observations(Landing.at(spark, base_dir)))
    return TB.overwrite_if_changed(hist, TB.table_dir(warehouse, STAGING, "station_history"))


def merge_harvest_series_job(spark: SparkSession, base_dir: str, warehouse: str) -> bool:
    """Store the current harvest series (newest release per series, state and season)."""
    series = H.build_harvest_latest_release(Landing.at(spark, base_dir))
    return TB.overwrite_if_changed(series, TB.table_dir(warehouse, STAGING, "harvest_series"))
