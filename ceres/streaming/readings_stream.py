"""Structured Streaming jobs over landed reading records.

* :func:`readings_stream_ingest` adds normalised readings as they land, each
  (response_id, pos) exactly once across restarts.
* :func:`readings_stream_daily_rain` keeps daily station rain current as revisions
  land: the state holds the latest revision of each hour of a day, and late records
  are never dropped.
* :func:`rain_events` follows wet spells in the same way.
* :func:`readings_stream_late_drop` sums hourly rain per state and drops readings that land
  too long after their hour.

The streams read the files of the landed table; Spark's checkpoint knows the files that were read,
so a record counts whenever it lands.  No result depends on how the files are dealt to
micro-batches.  Each function takes what has landed and returns the result read back from the
sink.  Pass ``out_dir`` to resume an earlier run from its checkpoint; by default each call uses a
fresh folder under the session's checkpoint folder.
"""

from __future__ import annotations

import os
import uuid
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from ceres.operators.latest import latest_per_key
from ceres.plans.readings import events, hour_start, rain_totals
from ceres.plans.stations import build_station_catalog_current
from ceres.session import scratch_path
from ceres.sources.landing import Landing, stream_table
from ceres.sources.readings import (READING_ORDER, history_responses, of_responses, parse_readings, partitions_for,
                                    raw_measurements)

FILES_PER_BATCH = 1_000


def reading_stream(spark: SparkSession, base_dir: str, files_per_batch: int) -> DataFrame:
    """Reading records of status-200 history responses, file by file as they landed
    (static response metadata is semi-joined)."""
    ok = history_responses(Landing.at(spark, base_dir), latest_per_url=False)
    return of_responses(stream_table(spark, base_dir, "weather_readings", files_per_batch), ok)


def _take_landed(writer: DataStreamWriter, run: str) -> None:
    """Run the stream until it has taken all files that have landed."""
    writer.option("checkpointLocation", os.path.join(run, "_checkpoint")).trigger(availableNow=True).start().awaitTermination()


# ------------------------------------------------------------------ ingest

RECORD = ["response_id", "pos"]
INGEST_SCHEMA = "response_id long, pos int, cd_estacao string, measurement_date string, precip_mm double, batch long"


def readings_stream_ingest(spark: SparkSession, base_dir: str, out_dir: str | None = None,
                           files_per_batch: int = FILES_PER_BATCH) -> DataFrame:
    """Add readings to a raw measurement table as they land, each record once.

    Copies of a record belong to one response.  The responses of each batch are stored beside the table,
    so a batch is compared only with the stored records of responses that it shares with earlier batches.
    A batch that is run again replaces what it wrote.
    """
    run = out_dir or scratch_path(spark, f"readings_stream_ingest-{uuid.uuid4().hex[:12]}")
    table, responses = os.path.join(run, "table"), os.path.join(run, "responses")
    partitions = partitions_for(Landing.at(spark, base_dir))

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        read = batch.sparkSession.read
        rows = batch.repartition(partitions, "response_id").dropDuplicates(RECORD)
        batch.select("response_id").distinct().coalesce(1).write.mode("overwrite").parquet(f"{responses}/batch={batch_id}")
        seen = read.schema("response_id long, batch long").parquet(responses)
        shared = (seen.filter(F.col("batch") < batch_id)
                  .join(seen.filter(F.col("batch") == batch_id).select("response_id"), "response_id", "left_semi"))
        batches = [row.batch for row in shared.select("batch").distinct().collect()]
        if batches:
            stored = read.schema(INGEST_SCHEMA).parquet(table).filter(F.col("batch").isin(batches))
            rows = rows.join(of_responses(stored, shared).select(*RECORD), RECORD, "left_anti")
        rows.write.mode("overwrite").parquet(f"{table}/batch={batch_id}")

    rows = raw_measurements(reading_stream(spark, base_dir, files_per_batch), with_ids=True)
    _take_landed(rows.writeStream.foreachBatch(write_batch), run)
    return spark.read.schema(INGEST_SCHEMA).parquet(table).drop("batch")


# ------------------------------------------------------------------ current hours

DAY_KEY = ["station_code", "reading_date"]
DAILY_SCHEMA = "rain_mm double, hours long, max_hour_mm double"
HOURS_SCHEMA = "rain array<double>"


def follow_days(spark: SparkSession, base_dir: str, run: str, shape: Callable[[DataFrame], DataFrame], schema: str,
                accepted: Column | None = None, files_per_batch: int = FILES_PER_BATCH) -> DataFrame:
    """One row per station day, made from the latest revision of each of its hours.

    The state keeps these revisions.  Each micro-batch writes the days it touched to a folder of
    its own, ``shape`` making the columns of ``schema`` from their 24 values in ``rain``; a batch
    that is run again replaces its folder.  The newest row of each day counts.
    """
    latest = [F.max(F.when(F.col("reading_hour") == hour, F.struct(*READING_ORDER, "precip_mm"))) for hour in range(24)]
    readings = parse_readings(reading_stream(spark, base_dir, files_per_batch))
    days = (readings.filter(F.lit(True) if accepted is None else accepted).groupBy(*DAY_KEY)
            .agg(F.array(*latest).alias("latest")).select(*DAY_KEY, F.col("latest.precip_mm").alias("rain")))
    table = os.path.join(run, "emitted")

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        (shape(batch).withColumn("batch_id", F.lit(batch_id).cast("long"))
         .write.mode("overwrite").parquet(os.path.join(table, f"batch={batch_id}")))

    _take_landed(days.writeStream.outputMode("update").foreachBatch(write_batch), run)
    emitted = (spark.read.schema(f"station_code string, reading_date date, {schema}, batch_id long")
               .parquet(os.path.join(table, "batch=*")))
    return latest_per_key(emitted, DAY_KEY, ["batch_id"]).drop("batch_id")


def _hourly(days: DataFrame) -> DataFrame:
    """One row per station hour with a rain value."""
    return (days.select(*DAY_KEY, F.posexplode("rain").alias("reading_hour", "precip_mm"))
            .filter("precip_mm is not null"))


def readings_stream_daily_rain(spark: SparkSession, base_dir: str, out_dir: str | None = None,
                               files_per_batch: int = FILES_PER_BATCH) -> DataFrame:
    """Daily station rain kept current as revisions land."""
    def totals(days: DataFrame) -> DataFrame:  # days left without any rain value have 0 hours
        return (days.select(*DAY_KEY, F.explode("rain").alias("precip_mm")).groupBy(*DAY_KEY).agg(*rain_totals()))

    run = out_dir or scratch_path(spark, f"readings_stream_daily_rain-{uuid.uuid4().hex[:12]}")
    return (follow_days(spark, base_dir, run, totals, DAILY_SCHEMA, files_per_batch=files_per_batch)
            .filter("hours > 0").select(*DAY_KEY, "rain_mm", "hours", "max_hour_mm"))


def rain_events(spark: SparkSession, base_dir: str, out_dir: str | None = None,
                files_per_batch: int = FILES_PER_BATCH) -> DataFrame:
    """Each station's rain events, revised as readings land: late ones may lengthen, join, split or
    remove events."""
    run = out_dir or scratch_path(spark, f"rain_events-{uuid.uuid4().hex[:12]}")
    days = follow_days(spark, base_dir, run, lambda rows: rows, HOURS_SCHEMA, files_per_batch=files_per_batch)
    return events(_hourly(days))


# ------------------------------------------------------------------ late drop

def readings_stream_late_drop(spark: SparkSession, base_dir: str, out_dir: str | None = None,
                              lateness: str = "30 days", files_per_batch: int = FILES_PER_BATCH) -> DataFrame:
    """Hourly rain per state, without readings that landed more than ``lateness`` after their hour.

    Whether a reading is late follows from its own two times, not from what else has landed, so
    the result is the same however the stream is cut.  Of an hour delivered several times in time,
    the latest revision counts.  Stations belong to the state of the current register.
    """
    run = out_dir or scratch_path(spark, f"readings_stream_late_drop-{uuid.uuid4().hex[:12]}")
    in_time = F.col("ingested_at") <= hour_start() + F.expr(f"interval 1 hour + interval {lateness}")
    days = follow_days(spark, base_dir, run, lambda rows: rows, HOURS_SCHEMA, in_time, files_per_batch)
    states = (build_station_catalog_current(Landing.at(spark, base_dir)).filter("state_code is not null")
              .select("station_code", "state_code"))
    return (_hourly(days).join(states, "station_code").groupBy("state_code", hour_start().alias("window_start"))
            .agg(F.sum("precip_mm").alias("rain_mm"), F.count("precip_mm").alias("readings"))
            .select("state_code", "window_start", (F.col("window_start") + F.expr("interval 1 hour")).alias("window_end"),
                    "rain_mm", "readings"))

