"""Harvest analytics over the raw harvest rows, the staged production and its fact.

Cleaning audits (state texts, season labels, crop names, yields), the current
harvest series and its revision history across workbook releases, and production
analyses (shares, leaders, roll-ups, growth and anomalies).  Everything after
staging runs on tables bounded by states x crops x years, so windows partitioned
by (state, crop) or (year, crop) stay small at any input size.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ceres.functions.domain import (crop_name_normalize as crop_rule_trimmed,
                                    crop_name_staged, season_year_checked,
                                    season_year_positional, state_code_from_text,
                                    yield_ratio as ratio_expr, yield_rounded)
from ceres.plans.ingest import (build_ingest_harvest, build_ingest_statistics,
                                build_ingest_weather_stations)
from ceres.plans.marts import build_fct_annual_production, build_stg_production
from ceres.sources.landing import Landing
from ceres.sources.responses import current_workbooks

# ------------------------------------------------------------------ cleaning audits


def build_state_code_normalize(landing: Landing) -> DataFrame:
    """Every distinct state text of harvest sheets and station catalogs, with its code."""
    sheet_texts = (landing.harvest_sheet_rows.filter(F.col("row_no") > 5)
                   .select(F.get("cells", F.lit(0)).alias("raw_text")))
    station_texts = build_ingest_weather_stations(landing).select(
        F.col("sg_estado").alias("raw_text"))
    texts = sheet_texts.union(station_texts).filter(F.col("raw_text").isNotNull()).distinct()
    code = state_code_from_text("raw_text")
    return texts.select("raw_text", code.alias("state_code"), code.isNotNull().alias("valid"))


def state_code_normalize(spark: SparkSession, base_dir: str) -> DataFrame:
    """Two-letter code for each state text seen in sheets and catalogs."""
    return build_state_code_normalize(Landing.at(spark, base_dir))


def build_season_year_check(landing: Landing) -> DataFrame:
    seasons = build_ingest_harvest(landing).select("safra").distinct()
    checked = season_year_checked("safra")
    positional = season_year_positional("safra")
    return seasons.select("safra", checked.alias("year_checked"),
                          positional.alias("year_positional"),
                          F.coalesce(checked == positional, F.lit(False)).alias("agree"))


def season_year_check(spark: SparkSession, base_dir: str) -> DataFrame:
    """End year of each season label by the strict and the positional rule."""
    return build_season_year_check(Landing.at(spark, base_dir))


def build_crop_name_normalize(landing: Landing) -> DataFrame:
    series = landing.harvest_sheet_rows.select(F.col("series").alias("raw_name"))
    products = build_ingest_statistics(landing).select(F.col("produto_nome").alias("raw_name"))
    names = series.union(products).filter(F.col("raw_name").isNotNull()).distinct()
    return names.select("raw_name", crop_rule_trimmed("raw_name").alias("crop_name"),
                        crop_name_staged("raw_name").alias("crop_name_staged"))


def crop_name_normalize(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each distinct crop name by the trimming rule and by the staging rule."""
    return build_crop_name_normalize(Landing.at(spark, base_dir))


def build_yield_ratio(landing: Landing) -> DataFrame:
    stg = build_stg_production(landing)
    return stg.select("year", "crop_name", "state_code",
                      ratio_expr("production_ton", "harvested_area_ha").alias("yield_ratio"),
                      yield_rounded("production_ton", "harvested_area_ha").alias("yield_rounded"))


def yield_ratio(spark: SparkSession, base_dir: str) -> DataFrame:
    """Unrounded production per area next to the rounded fact yield."""
    return build_yield_ratio(Landing.at(spark, base_dir))


# ------------------------------------------------------------------ releases

HARVEST_KEY = ["produto", "uf", "safra"]


def harvest_with_release(landing: Landing) -> DataFrame:
    """Raw harvest rows with the fetch time of their workbook (``release_at``)."""
    books = current_workbooks(landing).select("response_id", F.col("fetched_at").alias("release_at"))
    return build_ingest_harvest(landing).join(books, "response_id")


def build_harvest_latest_release(landing: Landing) -> DataFrame:
    """For each (series, state, season) the rows of the newest release containing it.

    The newest release per key is found by a grouped max (partial aggregation), then
    joined back; all rows of that release for the key are kept.
    """
    rows = harvest_with_release(landing)
    newest = (rows.groupBy(*HARVEST_KEY)
              .agg(F.max(F.struct("release_at", "response_id")).alias("_w"))
              .select(*HARVEST_KEY, F.col("_w.response_id").alias("response_id")))
    return (rows.join(newest, [*HARVEST_KEY, "response_id"])
            .select("produto", "uf", "safra", "response_id", "release_at",
                    "area_plantada_mil_ha", "produtividade_kg_ha", "producao_mil_ton"))


def harvest_latest_release(spark: SparkSession, base_dir: str) -> DataFrame:
    """The current harvest series: newest published metrics per series, state, season."""
    return build_harvest_latest_release(Landing.at(spark, base_dir))


def build_forecast_revisions(landing: Landing) -> DataFrame:
    """How published production of each (series, state, season) moved across releases."""
    rows = harvest_with_release(landing).filter(F.col("producao_mil_ton").isNotNull())
    per_release = (rows.groupBy(*HARVEST_KEY, "response_id", "release_at")
                   .agg(F.avg("producao_mil_ton").alias("value")))
    order = F.struct("release_at", "response_id")
    w = Window.partitionBy(*HARVEST_KEY).orderBy("release_at", "response_id")
    steps = per_release.withColumn("_step", F.abs(F.col("value") - F.lag("value").over(w)))
    return (steps.groupBy(*HARVEST_KEY)
            .agg(F.count(F.lit(1)).alias("releases"),
                 F.min_by("value", order).alias("first_value"),
                 F.max_by("value", order).alias("last_value"),
                 F.coalesce(F.max("_step"), F.lit(0.0)).alias("max_abs_step"))
            .select(*HARVEST_KEY, "releases", "first_value", "last_value",
                    (F.col("last_value") - F.col("first_value")).alias("change"),
                    "max_abs_step"))


def forecast_revisions(spark: SparkSession, base_dir: str) -> DataFrame:
    """Production revisions per series, state and season, first to latest release."""
    return build_forecast_revisions(Landing.at(spark, base_dir))


# ------------------------------------------------------------------ production

def production_share(stg: DataFrame) -> DataFrame:
    w = Window.partitionBy("year", "crop_name")
    national = F.sum("production_ton").over(w)
    return stg.select("year", "crop_name", "state_code", "production_ton",
                      national.alias("national_ton"),
                      (F.col("production_ton") / national).alias("share"))


def national_production_share(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each state's share of national production per crop and year."""
    return production_share(build_stg_production(Landing.at(spark, base_dir)))


def top_states(stg: DataFrame, n: int = 5) -> DataFrame:
    """States ranked by production within (year, crop); ties share a rank and are kept."""
    w = Window.partitionBy("year", "crop_name").orderBy(F.col("production_ton").desc())
    ranked = stg.select("year", "crop_name", "state_code", "production_ton",
                        F.rank().over(w).cast("int").alias("rank"))
    return ranked.filter(F.col("rank") <= n)


def top_states_by_crop(spark: SparkSession, base_dir: str) -> DataFrame:
    """The five leading producing states of each crop and year, ties kept."""
    return top_states(build_stg_production(Landing.at(spark, base_dir)))


def rollup(fact: DataFrame) -> DataFrame:
    """Totals by (region, year), by (decade, crop) and overall, in one grouping-sets pass."""
    sets = [[F.col("region"), F.col("year")], [F.col("decade"), F.col("crop_name")], []]
    gid = F.grouping_id("region", "year", "decade", "crop_name")
    level = (F.when(F.col("_gid") == 0b0011, F.lit("region_year"))
             .when(F.col("_gid") == 0b1100, F.lit("decade_crop"))
             .otherwise(F.lit("total")))
    out = fact.groupingSets(sets, "region", "year", "decade", "crop_name").agg(
        F.sum("production_ton").alias("production_ton"),
        F.sum("harvested_area_ha").alias("harvested_area_ha"),
        F.count(F.lit(1)).alias("rows"),
        gid.alias("_gid"))
    return out.select(level.alias("level"), "region", "year", "decade", "crop_name",
                      "production_ton", "harvested_area_ha", "rows")


def production_rollup(spark: SparkSession, base_dir: str) -> DataFrame:
    """Production and area by region and year, by decade and crop, and overall."""
    return rollup(build_fct_annual_production(Landing.at(spark, base_dir)))


def consecutive_yoy(stg: DataFrame) -> DataFrame:
    """Change from the previous calendar year only (gaps are not bridged)."""
    w = Window.partitionBy("state_code", "crop_name").orderBy("year")
    prev_year = F.lag("year").over(w)
    prev = F.when(prev_year == F.col("year") - 1, F.lag("production_ton").over(w))
    out = stg.select("year", "crop_name", "state_code", "production_ton", prev.alias("prev_ton"))
    change = F.col("production_ton") - F.col("prev_ton")
    return out.select("*", change.alias("abs_change"),
                      (change / F.col("prev_ton") * 100).alias("pct_change"))


def production_consecutive_yoy(spark: SparkSession, base_dir: str) -> DataFrame:
    """Absolute and relative change where the previous year is present."""
    return consecutive_yoy(build_stg_production(Landing.at(spark, base_dir)))


def trailing_yield_anomaly(fact: DataFrame, window_rows: int = 5) -> DataFrame:
    """Yield against the mean of the previous ``window_rows`` observed yields."""
    w = (Window.partitionBy("state_code", "crop_name").orderBy("year")
         .rowsBetween(-window_rows, -1))
    out = fact.select("year", "state_code", "crop_name", "yield_ton_per_ha",
                      F.avg("yield_ton_per_ha").over(w).alias("trailing_mean"))
    anomaly = F.col("yield_ton_per_ha") - F.col("trailing_mean")
    pct = F.when(F.col("trailing_mean") != 0, anomaly / F.col("trailing_mean") * 100)
    return out.select("*", anomaly.alias("anomaly"), pct.alias("anomaly_pct"))


def yield_anomaly(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each year's yield compared with the previous five observed yields."""
    return trailing_yield_anomaly(build_fct_annual_production(Landing.at(spark, base_dir)))


def growth(stg: DataFrame) -> DataFrame:
    """Compound annual growth between the first and last staged year of each series."""
    out = stg.groupBy("state_code", "crop_name").agg(
        F.min("year").alias("first_year"), F.max("year").alias("last_year"),
        F.min_by("production_ton", "year").alias("first_ton"),
        F.max_by("production_ton", "year").alias("last_ton"),
        F.count(F.lit(1)).alias("years_observed"))
    span = F.col("last_year") - F.col("first_year")
    cagr = F.when(span != 0, F.pow(F.col("last_ton") / F.col("first_ton"), 1.0 / span) - 1)
    return out.select("state_code", "crop_name", "first_year", "last_year", "first_ton",
                      "last_ton", "years_observed", cagr.alias("cagr"))


def production_growth(spark: SparkSession, base_dir: str) -> DataFrame:
    """Compound annual production growth per state and crop."""
    return growth(build_stg_production(Landing.at(spark, base_dir)))

