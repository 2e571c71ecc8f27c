"""Ingest plans: landed payloads to the four raw tables, plus their audits.

* harvest workbooks  -> raw_crop_harvest        (:func:`build_ingest_harvest`)
* station catalogs   -> raw_weather_station     (:func:`build_ingest_weather_stations`)
* station histories  -> raw_weather_measurement (:func:`build_ingest_weather_readings`)
* statistics tables  -> raw_ibge_pam            (:func:`build_ingest_statistics`)

Each ``build_*`` takes a :class:`~ceres.sources.landing.Landing` and returns a lazy
DataFrame; the same-named function of ``(spark, base_dir)`` reads the landing folder
first.  Writing is done by :mod:`ceres.jobs`.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ceres import lookups as L
from ceres.functions.domain import is_state_name
from ceres.functions.text import int_prefix, is_blank, is_decimal_literal, utc_date
from ceres.sources import readings as R
from ceres.sources.csv_sheets import csv_rows
from ceres.sources.landing import Landing
from ceres.sources.records import (explode_records, judged_body, normalize_statistics,
                                   normalize_stations, rejected_bodies)
from ceres.sources.responses import (current_responses, current_workbooks, responses_of,
                                     screen_reason, usable, with_bodies)
from ceres.sources.sheets import balanced_states, dropped_rows, harvest_long, header_audit, printed_totals

DEFAULT_HARVEST_SINCE = dt.datetime(2015, 1, 1)
DEFAULT_READINGS_SINCE = dt.datetime(2024, 1, 1)


# ------------------------------------------------------------------ harvest

def workbook_rows(landing: Landing, since: dt.datetime | Column | None = None) -> DataFrame:
    """Decoded sheet rows of the current accepted workbooks (optionally only those
    whose chosen response was fetched strictly after ``since``)."""
    books = current_workbooks(landing)
    if since is not None:
        books = books.filter(F.col("fetched_at") > F.lit(since))
    # Sheet rows are small next to readings; AQE broadcasts the workbook ids from their
    # measured size, so no separate size-check job is spent here.
    return landing.harvest_sheet_rows.join(books.select("response_id"), "response_id",
                                           "left_semi")


def build_ingest_harvest(landing: Landing, since: dt.datetime | Column | None = None) -> DataFrame:
    """Raw harvest rows of every current accepted workbook."""
    return harvest_long(workbook_rows(landing, since))


def ingest_harvest(spark: SparkSession, base_dir: str) -> DataFrame:
    """Long rows of state, season and three metrics from every accepted workbook."""
    return build_ingest_harvest(Landing.at(spark, base_dir))


def harvest_ingest_resume(spark: SparkSession, base_dir: str,
                          since: dt.datetime = DEFAULT_HARVEST_SINCE) -> DataFrame:
    """Harvest rows only of workbooks landed after the checkpoint ``since``."""
    return build_ingest_harvest(Landing.at(spark, base_dir), since)


def ingest_csv_sheets(spark: SparkSession, folder: str, series: DataFrame) -> DataFrame:
    """Long harvest rows from CSV exports of workbook sheets; see :func:`ceres.sources.csv_sheets.csv_rows`."""
    return harvest_long(csv_rows(spark, folder, series))


def harvest_totals_balanced(spark: SparkSession, base_dir: str) -> DataFrame:
    """State figures of every workbook, adjusted so that they add up to the printed totals."""
    return balanced_states(workbook_rows(Landing.at(spark, base_dir)))


def build_harvest_quarantine(landing: Landing) -> DataFrame:
    return dropped_rows(workbook_rows(landing))


def harvest_quarantine(spark: SparkSession, base_dir: str) -> DataFrame:
    """Data rows the harvest ingest drops (regional subtotals, names, blanks), with why."""
    return build_harvest_quarantine(Landing.at(spark, base_dir))


def build_season_header_audit(landing: Landing) -> DataFrame:
    return header_audit(workbook_rows(landing))


def season_header_audit(spark: SparkSession, base_dir: str) -> DataFrame:
    """Season-header profile of every ingested workbook sheet."""
    return build_season_header_audit(Landing.at(spark, base_dir))


def harvest_totals_check(spark: SparkSession, base_dir: str) -> DataFrame:
    """Totals printed in the workbooks against the states that the ingest keeps."""
    return printed_totals(workbook_rows(Landing.at(spark, base_dir)))


# ------------------------------------------------------------------ screening

def build_payload_screen(landing: Landing) -> DataFrame:
    """Every workbook download attempt with its screening verdict."""
    reason = screen_reason()
    return (responses_of(landing, "workbook")
            .select("response_id", "request_id", "url", "fetched_at",
                    reason.isNull().alias("accepted"), reason.alias("reason")))


def payload_screen(spark: SparkSession, base_dir: str) -> DataFrame:
    """Workbook downloads split into accepted and rejected, with the rejection reason."""
    return build_payload_screen(Landing.at(spark, base_dir))


def build_api_body_screen(landing: Landing) -> DataFrame:
    """Every catalog and statistics response with its verdict and number of records."""
    meta = responses_of(landing, None, ["response_id", "request_id", "fetched_at", "http_status", "body"])
    ok = F.coalesce(F.col("http_status") == 200, F.lit(False))
    judged = (meta.filter(F.col("source").isin("stations", "statistics"))
              .withColumn("_ok", ok).withColumn("_v", judged_body(F.when(ok, F.col("body")))))
    reason = F.when(~F.col("_ok"), F.lit("status")).otherwise(F.col("_v.reason"))
    return judged.select("response_id", "request_id", "source", "url", "fetched_at",
                         reason.isNull().alias("accepted"), reason.alias("reason"), "_v.records")


def api_body_screen(spark: SparkSession, base_dir: str) -> DataFrame:
    """Catalog and statistics responses split into lists of records and rejected bodies."""
    return build_api_body_screen(Landing.at(spark, base_dir))


def build_pending_requests(landing: Landing) -> DataFrame:
    """Requests without a usable response, with attempts and the last status."""
    attempts = (responses_of(landing, None)
                .groupBy("request_id")
                .agg(F.count(F.lit(1)).alias("attempts"),
                     F.max(F.struct("fetched_at", "response_id", "http_status")).alias("_last"),
                     F.max(usable().cast("int")).alias("_ok")))
    requests = landing.fetch_requests.select("request_id", "source", "url")
    joined = requests.join(attempts, "request_id", "left")
    return (joined.filter(F.coalesce(F.col("_ok"), F.lit(0)) == 0)
            .select("request_id", "source", "url",
                    F.coalesce(F.col("attempts"), F.lit(0)).cast("long").alias("attempts"),
                    F.col("_last.http_status").alias("last_status")))


def pending_requests(spark: SparkSession, base_dir: str) -> DataFrame:
    """Requests a restarted fetch run still has to make."""
    return build_pending_requests(Landing.at(spark, base_dir))


def landing_audit(spark: SparkSession, base_dir: str) -> DataFrame:
    """Whether every usable download landed its records, and every landed record has one.

    ``copies`` counts rows beyond the first of each record.
    """
    landing = Landing.at(spark, base_dir)
    tables = {"workbook": "harvest_sheet_rows", "history": "weather_readings"}
    expected = (responses_of(landing, None).filter(F.col("source").isin(*tables)).filter(usable())
                .select(F.when(F.col("source") == "workbook", tables["workbook"]).otherwise(tables["history"]).alias("table_name"),
                        "response_id", F.lit(True).alias("expected")))

    def landed(rows: DataFrame, record: list[str]) -> DataFrame:
        return (rows.groupBy("response_id", *record).count().groupBy("response_id")
                .agg(F.count("*").alias("records"), F.sum("count").alias("rows")))

    found = (landed(landing.harvest_sheet_rows, ["sheet", "row_no"]).withColumn("table_name", F.lit(tables["workbook"]))
             .unionByName(landed(landing.weather_readings, ["pos"]).withColumn("table_name", F.lit(tables["history"]))))
    status = F.when(F.col("expected").isNull(), "unexpected").when(F.col("records").isNull(), "missing").otherwise("ok")
    zero = F.lit(0).cast("long")
    return (expected.join(found, ["table_name", "response_id"], "full")
            .select("table_name", "response_id", status.alias("status"), F.coalesce("records", zero).alias("records"),
                    F.coalesce(F.col("rows") - F.col("records"), zero).alias("copies")))


def build_fetch_outcomes(landing: Landing) -> DataFrame:
    """Daily fetch health per source."""
    status = F.col("http_status")
    ok = status == 200
    return (responses_of(landing, None)
            .groupBy("source", utc_date("fetched_at").alias("day"))
            .agg(F.count(F.lit(1)).alias("attempts"),
                 F.count_if(ok).alias("ok"),
                 F.count_if(status.between(400, 499)).alias("client_errors"),
                 F.count_if(status.between(500, 599)).alias("server_errors"),
                 F.coalesce(F.sum(F.when(ok, F.col("n_bytes"))), F.lit(0)).cast("long")
                 .alias("ok_bytes"),
                 F.count_distinct("request_id").alias("requests")))


def fetch_outcomes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Attempts, successes, client and server errors and bytes per source and day."""
    return build_fetch_outcomes(Landing.at(spark, base_dir))


# ------------------------------------------------------------------ stations

STATION_KEYS = L.STATION_KEYS


def catalog_bodies(landing: Landing, latest_per_url: bool = True) -> DataFrame:
    """Status-200 station-catalog responses with their bodies."""
    if latest_per_url:
        chosen = current_responses(landing, "stations")
    else:
        chosen = responses_of(landing, "stations").filter(F.col("http_status") == 200)
    return with_bodies(landing, chosen.select("response_id", "url", "fetched_at"))


def catalog_records(landing: Landing, latest_per_url: bool = True) -> DataFrame:
    """One row per station record of the chosen catalogs, with response id and position."""
    return explode_records(catalog_bodies(landing, latest_per_url), STATION_KEYS)


def build_ingest_weather_stations(landing: Landing) -> DataFrame:
    """The current catalog (newest T and M lists) as 15 typed columns."""
    return normalize_stations(catalog_records(landing))


def ingest_weather_stations(spark: SparkSession, base_dir: str) -> DataFrame:
    """Station catalog bodies to the raw station table."""
    return build_ingest_weather_stations(Landing.at(spark, base_dir))


def build_catalog_rejects(landing: Landing) -> DataFrame:
    """Catalog responses whose body is no JSON list of records (kept aside, not loaded)."""
    return rejected_bodies(catalog_bodies(landing))


def build_measurement_requests(landing: Landing) -> DataFrame:
    """One history request per distinct station of the current catalog."""
    stations = (build_ingest_weather_stations(landing).select("cd_estacao")
                .filter(F.col("cd_estacao").isNotNull()).distinct())
    return stations.select(
        "cd_estacao", F.lit(L.HISTORY_START).alias("start_date"),
        F.lit(L.HISTORY_END).alias("end_date"),
        F.concat(F.lit("/estacao/historico/"), F.lit(L.HISTORY_START), F.lit("/"),
                 F.lit(L.HISTORY_END), F.lit("/"), F.col("cd_estacao")).alias("path"))


def measurement_requests(spark: SparkSession, base_dir: str) -> DataFrame:
    """The history request table over the default date range."""
    return build_measurement_requests(Landing.at(spark, base_dir))


def build_station_catalog_quality(landing: Landing) -> DataFrame:
    """Per status-200 catalog response: records and counts of each kind of defect."""
    bodies = catalog_bodies(landing, latest_per_url=False)
    records = explode_records(bodies, STATION_KEYS)
    start = F.col("DT_INICIO_OPERACAO")
    per_code = (records.filter(F.col("CD_ESTACAO").isNotNull())
                .groupBy("response_id", "CD_ESTACAO").count()
                .groupBy("response_id")
                .agg(F.sum(F.when(F.col("count") > 1, F.col("count"))).alias("_repeated")))
    counts = records.groupBy("response_id").agg(
        F.count(F.lit(1)).alias("records"),
        F.count_if(is_blank("SG_ESTADO")).alias("missing_state"),
        F.count_if(F.coalesce(is_state_name("SG_ESTADO"), F.lit(False))).alias("state_by_name"),
        F.count_if(~is_decimal_literal("VL_LATITUDE") | ~is_decimal_literal("VL_LONGITUDE"))
        .alias("bad_coords"),
        F.count_if(start.isNull() | (F.length(start) < 4) | int_prefix(start).isNull())
        .alias("bad_start"),
    )
    base = bodies.select("response_id", "url", "fetched_at")
    zero = F.lit(0).cast("long")
    return (base.join(counts, "response_id", "left").join(per_code, "response_id", "left")
            .select("response_id", "url", "fetched_at",
                    *[F.coalesce(F.col(c), zero).alias(c) for c in
                      ["records", "missing_state", "state_by_name", "bad_coords", "bad_start"]],
                    F.coalesce(F.col("_repeated"), zero).alias("repeated_codes")))


def station_catalog_quality(spark: SparkSession, base_dir: str) -> DataFrame:
    """Defect counts per station-catalog response."""
    return build_station_catalog_quality(Landing.at(spark, base_dir))


# ------------------------------------------------------------------ readings

def build_ingest_weather_readings(landing: Landing) -> DataFrame:
    """Readings of the current history responses, each landed record once."""
    return R.raw_measurements(R.distinct_records(R.history_readings(landing, latest_per_url=True), landing))


def ingest_weather_readings(spark: SparkSession, base_dir: str) -> DataFrame:
    """Station-history readings to the raw measurement table."""
    return build_ingest_weather_readings(Landing.at(spark, base_dir))


def build_readings_since(landing: Landing, since: dt.datetime | Column) -> DataFrame:
    """Readings of every status-200 history response fetched strictly after ``since``."""
    chosen = (R.history_responses(landing, latest_per_url=False)
              .filter(F.col("fetched_at") > F.lit(since)))
    rows = R.of_responses(landing.weather_readings, chosen)
    return R.raw_measurements(R.distinct_records(rows, landing), with_ids=True)


def readings_ingest_resume(spark: SparkSession, base_dir: str,
                           since: dt.datetime = DEFAULT_READINGS_SINCE) -> DataFrame:
    """Normalised readings of history responses landed after the checkpoint ``since``."""
    return build_readings_since(Landing.at(spark, base_dir), since)


# ------------------------------------------------------------------ statistics

def _tabela(url) -> F.Column:
    return F.regexp_extract(F.col(url), r"/t/([^/]+)/", 1)


def build_ingest_statistics(landing: Landing, strict: bool = True) -> DataFrame:
    """Current statistics bodies to raw statistics rows.

    The first record of each body is its header and is dropped by position.  A
    table other than 1612 and 1613 fails the job (``strict``) or is skipped.
    """
    chosen = current_responses(landing, "statistics").select("response_id", "url")
    tabela = _tabela("url")
    valid = tabela.isin(list(L.STATISTICS_TABLES))
    if strict:
        checked = F.when(valid, tabela).otherwise(
            F.raise_error(F.concat(F.lit("unsupported statistics table: "), tabela)))
        chosen = chosen.withColumn("tabela", checked)
    else:
        chosen = chosen.withColumn("tabela", tabela).filter(valid)
    records = explode_records(with_bodies(landing, chosen), L.STATISTICS_KEYS)
    return normalize_statistics(records.filter(F.col("pos") > 0), F.col("tabela"))


def ingest_statistics(spark: SparkSession, base_dir: str) -> DataFrame:
    """Statistics bodies of tables 1612 and 1613 to the raw statistics table."""
    return build_ingest_statistics(Landing.at(spark, base_dir))


def statistics_request_path(tabela: str, classification_category: str = "0") -> str:
    """Request path of a statistics table; only 1612 and 1613 are valid."""
    if tabela not in L.STATISTICS_TABLES:
        raise ValueError(f"unsupported statistics table: {tabela}")
    spec = L.STATISTICS_TABLES[tabela]
    return (f"/t/{tabela}/n3/all/v/{spec['variables']}/p/all/"
            f"{spec['classification']}/{classification_category}")

