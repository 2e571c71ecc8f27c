"""Readers of the landing zone: the request log, the responses and decoded payloads.

The landing zone is a folder of Parquet tables written by the fetchers:

* ``fetch_requests``  one row per planned HTTP request (source, url, station);
* ``api_responses``   one row per HTTP attempt (status, content type, payload head
  and, for JSON, the body);
* ``harvest_sheet_rows`` decoded rows of accepted harvest workbooks;
* ``weather_readings``   reading records of station-history responses.

Every reader returns a lazy DataFrame, so later selections prune columns at the
Parquet scan and filters are pushed into it.
"""

from __future__ import annotations

import os
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

LANDING_TABLES = ("fetch_requests", "api_responses", "harvest_sheet_rows", "weather_readings")


def table_path(base_dir: str, name: str) -> str:
    return os.path.join(base_dir, f"{name}.parquet")


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read one landed table of a landing folder."""
    return spark.read.parquet(table_path(base_dir, name))


def stream_table(spark: SparkSession, base_dir: str, name: str, files_per_batch: int = 1_000) -> DataFrame:
    """The rows of a landed table as a stream that takes its files as they land."""
    schema = read_table(spark, base_dir, name).schema
    # as a pattern the path may be one file as well as a folder
    return (spark.readStream.schema(schema).option("maxFilesPerTrigger", files_per_batch)
            .parquet(os.path.join(base_dir, f"{name}.{{parquet}}")))


@dataclass
class Landing:
    """The four landed tables of one landing folder."""

    fetch_requests: DataFrame
    api_responses: DataFrame
    harvest_sheet_rows: DataFrame
    weather_readings: DataFrame

    @classmethod
    def at(cls, spark: SparkSession, base_dir: str) -> "Landing":
        return cls(*(read_table(spark, base_dir, name) for name in LANDING_TABLES))
