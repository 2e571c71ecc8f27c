"""The star schema: two staging tables, three dimensions and two facts.

Staging:  raw_crop_harvest -> stg_production
          raw_weather_station + raw_weather_measurement -> stg_climate_by_state
Gold:     dim_state, dim_crop, dim_time (from stg_production only)
          fct_annual_production, fct_annual_climate

All are bounded by states x crops x years once staged; only the raw readings and
raw harvest rows grow with the data, and both are reduced by a partial (map-side)
aggregate before their first shuffle.  Dimension lookups use literal maps, so the
facts need no join to fetch names, regions and labels; the joins that remain act
as the filters the definitions call for.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import replace

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ceres import lookups as L
from ceres import schemas
from ceres.functions.domain import (crop_label, crop_name_normalize as crop_rule_trimmed,
                                    crop_name_staged, decade,
                                    season_year_checked, season_year_positional, state_code_trim, state_name,
                                    state_region, yield_rounded)
from ceres.functions.text import int_prefix, is_blank
from ceres.plans.ingest import (DEFAULT_HARVEST_SINCE, build_ingest_harvest, build_ingest_weather_readings,
                                build_ingest_weather_stations, workbook_rows)
from ceres.sources.landing import Landing
from ceres.sources.responses import current_workbooks
from ceres.sources.sheets import data_rows, harvest_long


# ------------------------------------------------------------------ staging

STAGED_KEY = ["year", "crop_name", "state_code"]


def production_rows(raw_harvest: DataFrame, season_year=season_year_positional, crop_name=crop_name_staged,
                    keep: tuple[str, ...] = ()) -> DataFrame:
    """Raw rows with positive production, with their staged key and the figures in units."""
    prod = F.col("producao_mil_ton")
    return (raw_harvest.filter(prod.isNotNull() & (prod > 0))
            .select(season_year("safra").alias("year"), crop_name("produto").alias("crop_name"),
                    state_code_trim("uf").alias("state_code"),
                    (F.col("area_plantada_mil_ha") * 1000).alias("harvested_area_ha"),
                    (prod * 1000).alias("production_ton"), *keep))


def stage_production(raw_harvest: DataFrame, season_year=season_year_positional,
                     crop_name=crop_name_staged) -> DataFrame:
    """Yearly production per crop and state in hectares and tonnes.

    Keeps positive production, derives the end year by position, the crop by the
    staging prefix rule and the state by trim and upper-case, scales thousands to
    units and sums (crop variants such as first and second maize merge).  Other rules for
    the season and the crop can be given.
    """
    return (production_rows(raw_harvest, season_year, crop_name).groupBy(*STAGED_KEY)
            .agg(F.sum("harvested_area_ha").alias("harvested_area_ha"),
                 F.sum("production_ton").alias("production_ton"))
            .select(*schemas.column_names(schemas.STG_PRODUCTION)))


def workbooks_until(landing: Landing, until: Column) -> DataFrame:
    """The workbooks that counted when nothing later than ``until`` had landed."""
    return current_workbooks(replace(landing, api_responses=landing.api_responses.filter(F.col("fetched_at") <= until)))


def restaged(raw_harvest: DataFrame, before: DataFrame, now: DataFrame) -> DataFrame:
    """Old and new figures of every staged key in which a workbook came or went.

    ``raw_harvest`` holds the rows of the workbooks of both times.  Both versions come from one
    partial aggregate, so the rows of all other keys end there.
    """
    books = (before.select("response_id", F.lit(True).alias("old"))
             .join(now.select("response_id", F.lit(True).alias("new")), "response_id", "full").fillna(False))
    rows = production_rows(raw_harvest.join(books, "response_id"), keep=("old", "new"))
    return rows.groupBy(*STAGED_KEY).agg(
        *[F.sum(F.when(F.col(side), F.col(value))).alias(f"{side}_{name}")
          for value, name in (("harvested_area_ha", "area_ha"), ("production_ton", "production_ton")) for side in ("old", "new")],
        *[F.count_if(side).alias(f"{side}_rows") for side in ("old", "new")],
        F.max(F.col("old") != F.col("new")).alias("moved")).filter("moved").drop("moved")


def staged_changes(figures: DataFrame, tolerance: float = 1e-9) -> DataFrame:
    """The staged figures that differ between the two versions of :func:`restaged`."""
    def differs(name: str) -> Column:
        old, new = F.col(f"old_{name}"), F.col(f"new_{name}")
        apart = F.abs(old - new) > tolerance * F.greatest(F.abs(old), F.abs(new))
        return F.coalesce(apart, old.isNull() != new.isNull())

    change = (F.when(F.col("old_rows") == 0, "added").when(F.col("new_rows") == 0, "removed")
              .when(differs("area_ha") | differs("production_ton"), "changed"))
    return (figures.withColumn("change", change).filter("change is not null")
            .select(*STAGED_KEY, "change", "old_area_ha", "new_area_ha", "old_production_ton", "new_production_ton"))


def production_marts_incremental(spark: SparkSession, base_dir: str,
                                 since: dt.datetime = DEFAULT_HARVEST_SINCE) -> DataFrame:
    """Staged production figures that workbooks landed after ``since`` added, changed or removed."""
    landing = Landing.at(spark, base_dir)
    before, now = workbooks_until(landing, F.lit(since)), current_workbooks(landing)
    books = before.select("response_id").union(now.select("response_id"))
    raw = harvest_long(landing.harvest_sheet_rows.join(books, "response_id", "left_semi"))
    return staged_changes(restaged(raw, before, now))


def build_stg_production(landing: Landing) -> DataFrame:
    return stage_production(build_ingest_harvest(landing))


def stg_production(spark: SparkSession, base_dir: str) -> DataFrame:
    """Staged yearly production per crop and state."""
    return build_stg_production(Landing.at(spark, base_dir))


def strict_harvest(landing: Landing) -> DataFrame:
    """Raw harvest rows in which a state's full name counts as its code."""
    return harvest_long(workbook_rows(landing), full_names=True)


def strict_rejects(landing: Landing) -> DataFrame:
    """What strict staging keeps aside, with the reason.

    ``invalid_season``: raw harvest rows whose season is not YYYY or YYYY/YY.
    ``blank_state``: sheet rows that hold values but no state.
    """
    seasons = strict_harvest(landing).filter(season_year_checked("safra").isNull())
    blank = (data_rows(workbook_rows(landing)).filter(is_blank("first_cell"))
             .filter(F.exists(F.slice("cells", 2, F.greatest(F.size("cells"), F.lit(1))), lambda c: ~is_blank(c))))
    return (seasons.withColumn("reason", F.lit("invalid_season"))
            .unionByName(blank.select("response_id", F.col("series").alias("produto"), "sheet", "row_no", "cells",
                                      F.lit("blank_state").alias("reason")), allowMissingColumns=True))


def stg_production_strict(spark: SparkSession, base_dir: str) -> DataFrame:
    """Staged production under the strict rules for states, seasons and crops."""
    valid = strict_harvest(Landing.at(spark, base_dir)).filter(season_year_checked("safra").isNotNull())
    return stage_production(valid, season_year_checked, crop_rule_trimmed)


def stage_climate(stations: DataFrame, measurements: DataFrame,
                  automatic: str = L.AUTOMATIC_TYPE, manual: str = L.MANUAL_TYPE,
                  active: str = L.ACTIVE_STATUS) -> DataFrame:
    """Stations opened per state and start year, with the state's mean rain that year.

    The year of the counts is the station's start year; rain is the plain mean of all
    readings of the state's stations in that calendar year and survives only where
    a station opened in the same state and year.  A station listed twice counts twice
    and weighs its readings double.  Accepted type and status values are parameters.
    """
    source = (stations.filter(F.col("sg_estado").isNotNull() & (F.col("sg_estado") != ""))
              .select("cd_estacao", state_code_trim("sg_estado").alias("state_code"),
                      "tp_estacao", "cd_situacao", "dt_inicio_operacao"))
    start = F.col("dt_inicio_operacao")
    counts = (source.filter(start.isNotNull() & (F.length(start) >= 4))
              .withColumn("year", int_prefix(start))
              .filter(F.col("year").isNotNull())
              .groupBy("state_code", "year")
              .agg(F.count("cd_estacao").alias("station_count"),
                   F.count_if(F.col("tp_estacao") == automatic).alias("automatic_stations"),
                   F.count_if(F.col("tp_estacao") == manual).alias("manual_stations"),
                   F.count_if(F.col("cd_situacao") == active).alias("active_stations")))
    # Readings are the large side: pre-aggregate them per (station, year) before the
    # join to stations, so the join and the final mean work on partial sums.
    per_station = (measurements.filter(F.col("precip_mm").isNotNull())
                   .groupBy("cd_estacao", int_prefix("measurement_date").alias("year"))
                   .agg(F.sum("precip_mm").alias("_sum"), F.count(F.lit(1)).alias("_n")))
    rain = (per_station.join(source.select("cd_estacao", "state_code"), "cd_estacao")
            .groupBy("state_code", "year")
            .agg((F.sum("_sum") / F.sum("_n")).alias("avg_precip_mm")))
    return (counts.join(rain, ["state_code", "year"], "left")
            .select(*schemas.column_names(schemas.STG_CLIMATE_BY_STATE)))


def build_stg_climate_by_state(landing: Landing) -> DataFrame:
    return stage_climate(build_ingest_weather_stations(landing),
                         build_ingest_weather_readings(landing))


def stg_climate_by_state(spark: SparkSession, base_dir: str) -> DataFrame:
    """Staged station openings and mean rain per state and year."""
    return build_stg_climate_by_state(Landing.at(spark, base_dir))


# ------------------------------------------------------------------ dimensions

def dimension_state(stg: DataFrame) -> DataFrame:
    codes = stg.select("state_code").distinct()
    return codes.select("state_code", state_name("state_code").alias("state_name"),
                        state_region("state_code").alias("region"))


def dimension_crop(stg: DataFrame) -> DataFrame:
    crops = stg.select("crop_name").distinct()
    return crops.select("crop_name", crop_label("crop_name").alias("crop_label"))


def dimension_time(stg: DataFrame) -> DataFrame:
    years = stg.select("year").distinct()
    return years.select("year", decade("year").alias("decade"))


def dim_state(spark: SparkSession, base_dir: str) -> DataFrame:
    """State dimension of the staged production states, with names and regions."""
    return dimension_state(build_stg_production(Landing.at(spark, base_dir)))


def dim_crop(spark: SparkSession, base_dir: str) -> DataFrame:
    """Crop dimension of the staged production crops, with display labels."""
    return dimension_crop(build_stg_production(Landing.at(spark, base_dir)))


def dim_time(spark: SparkSession, base_dir: str) -> DataFrame:
    """Year dimension of the staged production years, with decades."""
    return dimension_time(build_stg_production(Landing.at(spark, base_dir)))


# ------------------------------------------------------------------ facts

def production_fact(stg: DataFrame) -> DataFrame:
    """Annual production fact with rounded yield, change from the previous observed
    year of the same state and crop, and dimension attributes.

    Every staged row is in all three dimensions (they are derived from it), so the
    star join reduces to attribute lookups.  The window is partitioned by (state,
    crop); staged data has one row per year there, so partitions stay small.
    """
    w = Window.partitionBy("state_code", "crop_name").orderBy("year")
    return stg.select(
        "year", decade("year").alias("decade"), "state_code",
        state_name("state_code").alias("state_name"), state_region("state_code").alias("region"),
        "crop_name", crop_label("crop_name").alias("crop_label"),
        "harvested_area_ha", "production_ton",
        yield_rounded("production_ton", "harvested_area_ha").alias("yield_ton_per_ha"),
        (F.col("production_ton") - F.lag("production_ton").over(w)).alias("yoy_change"),
    )


def climate_fact(stg_climate: DataFrame, stg_prod: DataFrame) -> DataFrame:
    """Annual climate fact, limited to states and years present in production."""
    return (stg_climate.join(dimension_time(stg_prod), "year").join(dimension_state(stg_prod), "state_code")
            .select("year", "decade", "state_code", "state_name", "region", "station_count",
                    "automatic_stations", "manual_stations", "active_stations",
                    "avg_precip_mm"))


def build_fct_annual_production(landing: Landing) -> DataFrame:
    return production_fact(build_stg_production(landing))


def fct_annual_production(spark: SparkSession, base_dir: str) -> DataFrame:
    """Annual production fact per year, state and crop."""
    return build_fct_annual_production(Landing.at(spark, base_dir))


def build_fct_annual_climate(landing: Landing) -> DataFrame:
    return climate_fact(build_stg_climate_by_state(landing), build_stg_production(landing))


def fct_annual_climate(spark: SparkSession, base_dir: str) -> DataFrame:
    """Annual climate fact per year and state, for production states and years."""
    return build_fct_annual_climate(Landing.at(spark, base_dir))
