"""Weather-reading analytics: the current hourly readings and everything built on them.

``current_readings`` keeps one reading per (station, date, hour) from all
deliveries, the latest landed revision winning.  The readings are partitioned by station
and day, so a station fetched over and over (a large share of all rows) does not concentrate
in one task, and daily totals need no further shuffle.  Monthly and annual rollups then run
on pre-aggregated rows; windows are only used on daily or coarser tables, where a
station holds at most a few thousand rows.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ceres.functions.text import is_blank, is_decimal_literal, parse_date_text, parse_decimal, ustrip, utc_date
from ceres.lookups import HISTORY_END, HISTORY_START
from ceres.operators.latest import latest_per_key
from ceres.operators.topk import top_rank_with_ties
from ceres.plans.ingest import build_ingest_weather_stations
from ceres.sources import readings as R
from ceres.session import scratch_path
from ceres.sources.landing import Landing
from ceres.tables import replace_partitions

DAY_KEY = ["station_code", "reading_date"]
HOUR_KEY = [*DAY_KEY, "reading_hour"]
MEASURES = ["precip_mm", "temp_max", "temp_min", "humidity"]


def delivered_readings(landing: Landing) -> DataFrame:
    """Parsed readings of every status-200 history response (all deliveries)."""
    return R.parse_readings(R.history_readings(landing, latest_per_url=False))


def current_readings(parsed: DataFrame, measures: list[str] = MEASURES) -> DataFrame:
    """One reading per station hour: the latest (ingested_at, response_id, pos).

    Only ``measures`` are carried from the winning row.  Fields inside the aggregate's
    struct are not pruned by the optimizer, so rain-only queries pass just the rain
    and the other measures are never parsed.
    """
    return latest_per_key(parsed, HOUR_KEY, R.READING_ORDER, measures).select(
        *HOUR_KEY, *measures, "ingested_at")


def build_readings_upsert_latest(landing: Landing, measures: list[str] = MEASURES) -> DataFrame:
    return current_readings(R.spread(delivered_readings(landing), landing, *DAY_KEY), measures)


def readings_upsert_latest(spark: SparkSession, base_dir: str) -> DataFrame:
    """The current reading of every station hour across all deliveries."""
    return build_readings_upsert_latest(Landing.at(spark, base_dir))


# ------------------------------------------------------------------ daily

# Hourly rain is summed as an exact decimal so that daily totals do not depend on the
# order rows meet in a task: ties between days and the dry-day threshold then hold
# exactly (0.3 + 0.7 is 1.0, not 0.9999999999999999).  Values that the decimal cannot hold
# are added as doubles.
EXACT_RAIN = "decimal(28,10)"


def rain_totals() -> list[Column]:
    """Aggregates over hourly rain: sum, count and maximum of the non-null values."""
    exact = F.col("precip_mm").try_cast(EXACT_RAIN)
    held = F.coalesce(exact.cast("double") == F.col("precip_mm"), F.lit(False))
    return [(F.coalesce(F.sum(F.when(held, exact)).cast("double"), F.lit(0.0))
             + F.coalesce(F.sum(F.when(~held, F.col("precip_mm"))), F.lit(0.0))).alias("rain_mm"),
            F.count("precip_mm").alias("hours"), F.max("precip_mm").alias("max_hour_mm")]


def daily_rain(current: DataFrame) -> DataFrame:
    """Daily rain per station, for days with at least one non-null hourly value."""
    return (current.filter(F.col("precip_mm").isNotNull())
            .groupBy("station_code", "reading_date").agg(*rain_totals()))


def build_station_daily_rain(landing: Landing) -> DataFrame:
    return daily_rain(build_readings_upsert_latest(landing, ["precip_mm"]))


def station_daily_rain(spark: SparkSession, base_dir: str) -> DataFrame:
    """Daily rain total per station from the current hourly readings."""
    return build_station_daily_rain(Landing.at(spark, base_dir))


def daily_temperature(current: DataFrame) -> DataFrame:
    has_temp = F.col("temp_max").isNotNull() | F.col("temp_min").isNotNull()
    out = current.groupBy("station_code", "reading_date").agg(
        F.max("temp_max").alias("t_max"), F.min("temp_min").alias("t_min"),
        F.count(F.lit(1)).alias("hours"), F.max(has_temp.cast("int")).alias("_any"))
    return (out.filter(F.col("_any") == 1)
            .select("station_code", "reading_date", "t_max", "t_min", "hours",
                    (F.col("t_max") - F.col("t_min")).alias("amplitude")))


def temperature_daily_extremes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Daily maximum and minimum temperature per station."""
    return daily_temperature(build_readings_upsert_latest(Landing.at(spark, base_dir),
                                                          ["temp_max", "temp_min"]))


# ------------------------------------------------------------------ by state

def _register(landing: Landing) -> DataFrame:
    """Station to state from the register."""
    from ceres.plans.stations import build_station_catalog_current
    return (build_station_catalog_current(landing).filter(F.col("state_code").isNotNull())
            .select("station_code", "state_code"))


def monthly_state_rain(daily: DataFrame, register: DataFrame) -> DataFrame:
    """Per (state, year, month): reporting stations, station-days, mean and total rain.

    Daily rows are first reduced to one row per station and month, so the join to
    the station register and the final shuffle carry far fewer rows.
    """
    per_station = (daily.groupBy("station_code", F.year("reading_date").alias("year"),
                                 F.month("reading_date").alias("month"))
                   .agg(F.sum("rain_mm").alias("_total"), F.count(F.lit(1)).alias("_days")))
    joined = per_station.join(register, "station_code")
    return (joined.groupBy("state_code", "year", "month")
            .agg(F.count(F.lit(1)).alias("stations"), F.sum("_days").alias("station_days"),
                 F.sum("_total").alias("total_rain_mm"))
            .select("state_code", "year", "month", "stations", "station_days",
                    (F.col("total_rain_mm") / F.col("station_days")).alias("mean_daily_rain_mm"),
                    "total_rain_mm"))


def state_monthly_rain(spark: SparkSession, base_dir: str) -> DataFrame:
    """Monthly rainfall per state as the mean of station daily totals."""
    landing = Landing.at(spark, base_dir)
    return monthly_state_rain(build_station_daily_rain(landing), _register(landing))


def annual_state_rain(daily: DataFrame, register: DataFrame) -> DataFrame:
    """Per (state, year): stations, mean of station annual totals, mean covered days."""
    per_station = (daily.groupBy("station_code", F.year("reading_date").alias("year"))
                   .agg(F.sum("rain_mm").alias("_total"), F.count(F.lit(1)).alias("_days")))
    return (per_station.join(register, "station_code")
            .groupBy("state_code", "year")
            .agg(F.count(F.lit(1)).alias("stations"),
                 F.avg("_total").alias("mean_station_total_mm"),
                 F.avg("_days").alias("mean_days")))


def build_state_annual_rain(landing: Landing) -> DataFrame:
    return annual_state_rain(build_station_daily_rain(landing), _register(landing))


def state_annual_rain(spark: SparkSession, base_dir: str) -> DataFrame:
    """Annual rainfall per state as the mean of station annual totals."""
    return build_state_annual_rain(Landing.at(spark, base_dir))


def season_weather(current: DataFrame, register: DataFrame, base_temperature: float = 10.0) -> DataFrame:
    """Rain and degree days per state and crop season (July to June, named for the year it ends in).

    A station's degree days add up how far the middle of each day's extremes lies above the base
    temperature.  Means run over the stations that reported the measure at all.
    """
    days = current.groupBy("station_code", "reading_date").agg(
        *rain_totals(), ((F.max("temp_max") + F.min("temp_min")) / 2 - base_temperature).alias("warmth"))
    season = F.year("reading_date") + (F.month("reading_date") >= 7).cast("int")
    per_station = days.groupBy("station_code", season.alias("year")).agg(
        F.sum(F.when(F.col("hours") > 0, F.col("rain_mm"))).alias("rain"),
        F.sum(F.when(F.col("warmth") > 0, F.col("warmth")).when(F.col("warmth") <= 0, 0.0)).alias("warmth"))
    return (per_station.filter("rain is not null or warmth is not null").join(register, "station_code")
            .groupBy("state_code", "year")
            .agg(F.count("rain").alias("rain_stations"), F.avg("rain").alias("mean_rain_mm"),
                 F.count("warmth").alias("warmth_stations"), F.avg("warmth").alias("mean_degree_days")))


def growing_season_weather(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rain and warmth of each crop season per state."""
    landing = Landing.at(spark, base_dir)
    return season_weather(build_readings_upsert_latest(landing, ["precip_mm", "temp_max", "temp_min"]), _register(landing))


def extreme_days(daily: DataFrame, register: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` wettest station-days of every state and year, ties kept."""
    rows = daily.join(register, "station_code").select(
        "state_code", F.year("reading_date").alias("year"), "station_code", "reading_date",
        "rain_mm")
    ranked = top_rank_with_ties(rows, ["state_code", "year"], "rain_mm", n)
    return ranked.select("state_code", "year", "station_code", "reading_date", "rain_mm", "rank")


def rain_extreme_days(spark: SparkSession, base_dir: str) -> DataFrame:
    """Ten wettest station-days per state and year."""
    landing = Landing.at(spark, base_dir)
    return extreme_days(build_station_daily_rain(landing), _register(landing))


# ------------------------------------------------------------------ station series

def spells(daily: DataFrame, threshold_mm: float = 1.0) -> DataFrame:
    """Longest run of consecutive dry days per station and year of the run's start.

    Gaps and islands: among a station's dry days ordered by date, ``date - row
    number`` is constant within a run.  The window runs over daily rows only.
    """
    dry = daily.filter(F.col("rain_mm") < threshold_mm).select("station_code", "reading_date")
    w = Window.partitionBy("station_code").orderBy("reading_date")
    islands = dry.withColumn("_grp", F.date_sub("reading_date", F.row_number().over(w)))
    runs = (islands.groupBy("station_code", "_grp")
            .agg(F.min("reading_date").alias("start"), F.count(F.lit(1)).alias("length")))
    return (runs.groupBy("station_code", F.year("start").alias("year"))
            .agg(F.max("length").cast("int").alias("longest_days"),
                 F.min_by("start", F.struct(-F.col("length"), F.col("start"))).alias("spell_start"),
                 F.count(F.lit(1)).alias("spells")))


def dry_spells(spark: SparkSession, base_dir: str) -> DataFrame:
    """Longest dry spell of each station and year."""
    return spells(build_station_daily_rain(Landing.at(spark, base_dir)))


def coverage(current: DataFrame) -> DataFrame:
    """Share of the month's hours with a usable rain reading, per station and month."""
    out = current.groupBy("station_code", F.year("reading_date").alias("year"),
                          F.month("reading_date").alias("month")).agg(
        F.count(F.lit(1)).alias("hours_read"), F.count("precip_mm").alias("hours_rain"),
        F.max(F.dayofmonth(F.last_day("reading_date"))).alias("_days"))
    hours = (F.col("_days") * 24).cast("int")
    return out.select("station_code", "year", "month", "hours_read", "hours_rain",
                      hours.alias("hours_in_month"),
                      (F.col("hours_rain") / hours).alias("coverage"))


def reading_coverage(spark: SparkSession, base_dir: str) -> DataFrame:
    """Hourly rain coverage per station and month."""
    return coverage(build_readings_upsert_latest(Landing.at(spark, base_dir), ["precip_mm"]))


def monthly_anomaly(daily: DataFrame) -> DataFrame:
    """z-score of each station month's rain against the same calendar month in the
    station's other years (sample standard deviation; NULL under two years)."""
    monthly = (daily.groupBy("station_code", F.year("reading_date").alias("year"),
                             F.month("reading_date").alias("month"))
               .agg(F.sum("rain_mm").alias("total_mm"), F.count(F.lit(1)).alias("days")))
    w = Window.partitionBy("station_code", "month")
    mean, sd, n = F.avg("total_mm").over(w), F.stddev_samp("total_mm").over(w), F.count(F.lit(1)).over(w)
    z = F.when((n >= 2) & (sd != 0), (F.col("total_mm") - mean) / sd)
    return monthly.select("station_code", "year", "month", "total_mm", "days", z.alias("z"))


def rain_anomaly_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    """Station-month rain scored against the station's other years."""
    return monthly_anomaly(build_station_daily_rain(Landing.at(spark, base_dir)))


def hour_start() -> Column:
    """When the hour of a reading begins."""
    return F.timestamp_seconds(F.unix_date("reading_date").cast("long") * 86_400 + F.col("reading_hour") * 3600)


def events(hourly: DataFrame, gap_hours: int = 6) -> DataFrame:
    """Rain events: a station's wet hours, each at most ``gap_hours`` after the one before.

    The window runs over the wet hours of one station, a few thousand a year.
    """
    in_order = Window.partitionBy("station_code").orderBy("at")
    wet = hourly.filter("precip_mm > 0").select("station_code", hour_start().alias("at"), "precip_mm")
    since = F.unix_seconds("at") - F.unix_seconds(F.lag("at").over(in_order))
    numbered = (wet.withColumn("opens", F.coalesce(since > gap_hours * 3600, F.lit(True)).cast("int"))
                .withColumn("event", F.sum("opens").over(in_order)))
    return (numbered.groupBy("station_code", "event")
            .agg(F.min("at").alias("event_start"), F.max("at").alias("event_end"), *rain_totals())
            .select("station_code", "event_start", "event_end", F.col("hours").alias("wet_hours"), "rain_mm",
                    F.col("max_hour_mm").alias("peak_mm")))


# ------------------------------------------------------------------ delivery audits

def _records(landing: Landing) -> DataFrame:
    """Status-200 history records, each (response_id, pos) once."""
    return R.distinct_records(R.history_readings(landing, latest_per_url=False), landing)


def lateness(parsed: DataFrame, threshold: dt.timedelta = dt.timedelta(days=7)) -> DataFrame:
    """Readings per station and landing month, and how many landed after ``threshold``."""
    read_s = F.unix_date("reading_date").cast("long") * 86_400 + F.col("reading_hour") * 3600
    lag = F.unix_micros("ingested_at") - read_s * 1_000_000
    limit = threshold // dt.timedelta(microseconds=1)
    rows = parsed.select("station_code",
                         F.trunc(utc_date("ingested_at"), "month").alias("landing_month"),
                         lag.alias("_lag"))
    return rows.groupBy("station_code", "landing_month").agg(
        F.count(F.lit(1)).alias("readings"), F.count_if(F.col("_lag") > limit).alias("late"),
        F.floor(F.max("_lag") / 3_600_000_000).cast("long").alias("max_lag_hours"))


def late_readings(spark: SparkSession, base_dir: str) -> DataFrame:
    """Readings that landed more than seven days after they were measured."""
    return lateness(R.parse_readings(_records(Landing.at(spark, base_dir))))


def conflicts(parsed: DataFrame) -> DataFrame:
    """Station hours delivered with at least two distinct rain values."""
    winner = F.max(F.struct(*R.READING_ORDER, "precip_mm"))
    out = parsed.groupBy(*HOUR_KEY).agg(
        F.count(F.lit(1)).alias("deliveries"),
        F.count_distinct("precip_mm").alias("distinct_values"),
        F.min("precip_mm").alias("min_mm"), F.max("precip_mm").alias("max_mm"),
        winner.alias("_w"))
    return (out.filter(F.col("distinct_values") >= 2)
            .select(*HOUR_KEY, "deliveries", "distinct_values", "min_mm", "max_mm",
                    F.col("_w.precip_mm").alias("latest_mm")))


def conflicting_readings(spark: SparkSession, base_dir: str) -> DataFrame:
    """Station hours whose deliveries disagree on rain."""
    landing = Landing.at(spark, base_dir)
    return conflicts(R.spread(R.parse_readings(_records(landing)), landing, *DAY_KEY))


def quality_profile(records: DataFrame) -> DataFrame:
    """Per station code, reading records by rain-value problem and bad dates."""
    rain = F.col("CHUVA")
    missing = is_blank(rain)
    value = parse_decimal(rain)
    return (records.filter(F.col("CD_ESTACAO").isNotNull())
            .groupBy(F.col("CD_ESTACAO").alias("station_code"))
            .agg(F.count(F.lit(1)).alias("records"),
                 F.count_if(missing).alias("rain_missing"),
                 F.count_if(F.coalesce(rain.contains(","), F.lit(False))).alias("rain_comma"),
                 F.count_if(~missing & ~is_decimal_literal(rain)).alias("rain_unparseable"),
                 F.count_if(F.coalesce(value < 0, F.lit(False))).alias("rain_negative"),
                 F.count_if(parse_date_text("DT_MEDICAO").isNull()).alias("bad_date")))


def reading_quality_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per station, reading records by kind of rain-value problem."""
    return quality_profile(_records(Landing.at(spark, base_dir)))


# ------------------------------------------------------------------ approximate

def stations_reporting(current: DataFrame, register: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Approximate distinct reporting stations per state and month (HyperLogLog++)."""
    rows = current.filter(F.col("precip_mm").isNotNull()).join(register, "station_code")
    return (rows.groupBy("state_code", F.year("reading_date").alias("year"),
                         F.month("reading_date").alias("month"))
            .agg(F.approx_count_distinct("station_code", rsd).cast("double")
                 .alias("approx_stations")))


def approx_stations_reporting(spark: SparkSession, base_dir: str) -> DataFrame:
    """Approximate count of stations reporting rain per state and month."""
    landing = Landing.at(spark, base_dir)
    return stations_reporting(build_readings_upsert_latest(landing, ["precip_mm"]),
                              _register(landing))


def rain_quantiles(current: DataFrame, register: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate median, p90 and p99 of hourly rain per state and year (rank error
    at most n / accuracy), with the exact reading count."""
    rows = current.filter(F.col("precip_mm").isNotNull()).join(register, "station_code")
    q = F.percentile_approx("precip_mm", [0.5, 0.9, 0.99], accuracy)
    out = rows.groupBy("state_code", F.year("reading_date").alias("year")).agg(
        F.count(F.lit(1)).alias("n"), q.alias("_q"))
    return out.select("state_code", "year", "n", F.col("_q")[0].alias("p50"),
                      F.col("_q")[1].alias("p90"), F.col("_q")[2].alias("p99"))


def approx_rain_quantiles(spark: SparkSession, base_dir: str) -> DataFrame:
    """Approximate rain percentiles per state and year."""
    landing = Landing.at(spark, base_dir)
    return rain_quantiles(build_readings_upsert_latest(landing, ["precip_mm"]), _register(landing))


def feed_summaries(parsed: DataFrame) -> DataFrame:
    """(landed_on, records, hours) per landing day: the number of records, and a sketch of their station hours."""
    return (parsed.groupBy(utc_date("ingested_at").alias("landed_on"))
            .agg(F.count("*").alias("records"), F.hll_sketch_agg(F.xxhash64(*HOUR_KEY), 14).alias("hours")))


def redundancy(summaries: DataFrame) -> DataFrame:
    """Records and estimated distinct station hours per landing month, and of all months so far.

    Sketches merge without counting an hour twice, so no reading is needed again.
    """
    months = (summaries.groupBy(F.trunc("landed_on", "month").cast("date").alias("landing_month"))
              .agg(F.sum("records").alias("records"), F.hll_union_agg("hours").alias("hours")))
    so_far = F.hll_union_agg("hours").over(Window.orderBy("landing_month"))  # one row a month
    estimate = lambda sketch: F.hll_sketch_estimate(sketch).cast("double")
    return months.withColumn("so_far", so_far).select("landing_month", "records", estimate("hours").alias("month_hours"),
                                                       estimate("so_far").alias("hours_to_date"))


def feed_redundancy(spark: SparkSession, base_dir: str, store: str | None = None) -> DataFrame:
    """How many station hours each month's feed brought, and how many were there by then.

    The summaries of the landed days go to ``store`` (default: a fresh folder), where those of a day that
    is run again are replaced.
    """
    store = store or scratch_path(spark, f"feed_summaries-{uuid.uuid4().hex[:12]}")
    replace_partitions(feed_summaries(R.parse_readings(_records(Landing.at(spark, base_dir)))), store, "landed_on")
    return redundancy(spark.read.schema("records long, hours binary, landed_on date").parquet(store))


# ------------------------------------------------------------------ backfill

def missing_dates(stations: DataFrame, readings: DataFrame, start: str, end: str) -> DataFrame:
    """History requests for the dates from ``start`` to ``end`` that each station lacks.

    A run of missing dates lies between two covered ones; the days around the range count as
    covered.  A station has at most one row per date, so its window stays small.
    """
    first, last = F.lit(start).cast("date"), F.lit(end).cast("date")
    codes = stations.select(ustrip("cd_estacao").alias("cd_estacao")).filter("cd_estacao != ''").distinct()
    covered = (readings.filter(F.col("reading_date").between(first, last))
               .select(F.col("station_code").alias("cd_estacao"), F.col("reading_date").alias("day")).distinct()
               .join(codes, "cd_estacao", "left_semi"))
    edges = codes.select("cd_estacao", F.explode(F.array(F.date_sub(first, 1), F.date_add(last, 1))).alias("day"))
    following = F.lead("day").over(Window.partitionBy("cd_estacao").orderBy("day"))
    runs = (covered.unionByName(edges).withColumn("next", following)
            .withColumn("days", F.datediff("next", "day") - 1).filter("days > 0")
            .select("cd_estacao", F.date_add("day", 1).cast("string").alias("start_date"),
                    F.date_sub("next", 1).cast("string").alias("end_date"), "days"))
    return runs.withColumn("path", F.concat(F.lit("/estacao/historico/"), "start_date", F.lit("/"), "end_date",
                                            F.lit("/"), "cd_estacao"))


def readings_backfill_requests(spark: SparkSession, base_dir: str, start: str = HISTORY_START,
                               end: str = HISTORY_END) -> DataFrame:
    """The history requests that fetch only what each station of the catalog still lacks."""
    landing = Landing.at(spark, base_dir)
    return missing_dates(build_ingest_weather_stations(landing), delivered_readings(landing), start, end)
