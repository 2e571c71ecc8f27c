"""Station-history reading records: selection, normalisation and parsing.

Readings are the one table that grows without bound, so every step here is a
narrow projection, a semi-join against the (much smaller) response metadata, or a
grouped aggregate with map-side combine.  No window is partitioned by station
alone: one station may hold a large share of all rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ceres import schemas
from ceres.functions.text import parse_date_text, parse_decimal, parse_hhmm_hour, ustrip
from ceres.sources.landing import Landing
from ceres.sources.responses import current_responses, responses_of

READING_ORDER = ["ingested_at", "response_id", "pos"]

# Landed readings compress thirtyfold, so partitions sized by their bytes would hold millions of rows to
# sort at once.  Up to 200 partitions, Spark writes shuffled rows straight to files without sorting them.
ROWS_PER_PARTITION = 100_000
MOST_PARTITIONS = 200


def history_responses(landing: Landing, latest_per_url: bool) -> DataFrame:
    """Status-200 history responses; with ``latest_per_url`` only the newest per url."""
    if latest_per_url:
        return current_responses(landing, "history")
    return responses_of(landing, "history").filter(F.col("http_status") == 200)


def of_responses(readings: DataFrame, chosen: DataFrame) -> DataFrame:
    """The readings of the chosen responses.

    A response brings thousands of readings, so its id is broadcast and the readings are
    filtered inside the scan stage without being shuffled.
    """
    return readings.join(F.broadcast(chosen.select("response_id")), "response_id", "left_semi")


def history_readings(landing: Landing, latest_per_url: bool) -> DataFrame:
    """Reading records of the chosen history responses (records landed twice included)."""
    return of_responses(landing.weather_readings, history_responses(landing, latest_per_url))


def partitions_for(landing: Landing) -> int:
    """A number of partitions that suits the landed readings; counting them reads only file footers."""
    return min(MOST_PARTITIONS, 1 + landing.weather_readings.count() // ROWS_PER_PARTITION)


def spread(readings: DataFrame, landing: Landing, *keys: str) -> DataFrame:
    """The readings partitioned by ``keys``; aggregates whose keys include these need no further shuffle."""
    return readings.repartition(partitions_for(landing), *keys)


def distinct_records(readings: DataFrame, landing: Landing) -> DataFrame:
    """Each (response_id, pos) once; copies landed twice are identical rows."""
    return spread(readings, landing, "response_id").dropDuplicates(["response_id", "pos"])


def raw_measurements(readings: DataFrame, with_ids: bool = False) -> DataFrame:
    """Reading records to raw measurement columns: code and date unchanged, rain
    parsed with decimal commas (``-9999`` stays a value, ``N/A`` and NaN are NULL)."""
    cols = [F.col("CD_ESTACAO").alias("cd_estacao"), F.col("DT_MEDICAO").alias("measurement_date"),
            parse_decimal("CHUVA").alias("precip_mm")]
    if with_ids:
        return readings.select("response_id", "pos", *cols)
    return readings.select(*cols).select(*schemas.column_names(schemas.RAW_WEATHER_MEASUREMENT))


def parse_readings(readings: DataFrame) -> DataFrame:
    """Typed hourly readings: trimmed station code, date, hour and four measures.

    Rows without a station code or with an unparseable date or hour are dropped.
    Negative rain (sentinels such as -9999) is NULL; temperatures keep their sign.
    """
    rain = parse_decimal("CHUVA")
    out = readings.select(
        ustrip("CD_ESTACAO").alias("station_code"),
        parse_date_text("DT_MEDICAO").alias("reading_date"),
        parse_hhmm_hour("HR_MEDICAO").alias("reading_hour"),
        F.when(rain >= 0, rain).alias("precip_mm"),
        parse_decimal("TEM_MAX").alias("temp_max"),
        parse_decimal("TEM_MIN").alias("temp_min"),
        parse_decimal("UMD_MED").alias("humidity"),
        "ingested_at", "response_id", "pos",
    )
    return out.filter(F.col("station_code").isNotNull() & F.col("reading_date").isNotNull()
                      & F.col("reading_hour").isNotNull())
