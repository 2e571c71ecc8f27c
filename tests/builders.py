"""Small landed tables built in tests (all values made up for the tests)."""

from __future__ import annotations

import datetime as dt
import json

from pyspark.sql import types as T

from ceres.sources.landing import Landing

FETCH_REQUESTS = T.StructType([
    T.StructField("request_id", T.LongType()), T.StructField("source", T.StringType()),
    T.StructField("url", T.StringType()), T.StructField("station_code", T.StringType()),
    T.StructField("planned_at", T.TimestampType())])
API_RESPONSES = T.StructType([
    T.StructField("response_id", T.LongType()), T.StructField("request_id", T.LongType()),
    T.StructField("fetched_at", T.TimestampType()), T.StructField("http_status", T.IntegerType()),
    T.StructField("content_type", T.StringType()), T.StructField("head", T.BinaryType()),
    T.StructField("body", T.BinaryType()), T.StructField("n_bytes", T.LongType())])
HARVEST_SHEET_ROWS = T.StructType([
    T.StructField("response_id", T.LongType()), T.StructField("series", T.StringType()),
    T.StructField("sheet", T.IntegerType()), T.StructField("row_no", T.IntegerType()),
    T.StructField("cells", T.ArrayType(T.StringType()))])
WEATHER_READINGS = T.StructType(
    [T.StructField("response_id", T.LongType()), T.StructField("pos", T.IntegerType())]
    + [T.StructField(c, T.StringType()) for c in
       ["CD_ESTACAO", "DT_MEDICAO", "HR_MEDICAO", "CHUVA", "TEM_MAX", "TEM_MIN", "UMD_MED"]]
    + [T.StructField("ingested_at", T.TimestampType())])

T0 = dt.datetime(2024, 1, 1)


def ts(days: float) -> dt.datetime:
    return T0 + dt.timedelta(days=days)


class LandingBuilder:
    """Collects requests, responses, sheet rows and readings, then builds a Landing."""

    def __init__(self):
        self.requests, self.responses, self.sheets, self.readings = [], [], [], []
        self._next_req, self._next_resp = 1, 1

    def request(self, source: str, url: str, station: str | None = None) -> int:
        rid = self._next_req
        self._next_req += 1
        self.requests.append((rid, source, url, station, T0))
        return rid

    def response(self, request_id: int, fetched: dt.datetime, status: int = 200,
                 content_type: str | None = "application/json", body=None,
                 head: bytes | None = None) -> int:
        rid = self._next_resp
        self._next_resp += 1
        if body is not None and not isinstance(body, (bytes, bytearray)):
            body = json.dumps(body).encode()
        head = head if head is not None else (body[:16] if body else b"")
        self.responses.append((rid, request_id, fetched, status, content_type, bytearray(head),
                               bytearray(body) if body is not None else None,
                               len(body) if body else 0))
        return rid

    def sheet(self, response_id: int, series: str, sheet: int, rows: list[list]) -> None:
        """Rows 0-4 are filler; ``rows[0]`` becomes the header at row 5."""
        for i in range(5):
            self.sheets.append((response_id, series, sheet, i, [f"title {i}"]))
        for j, cells in enumerate(rows):
            self.sheets.append((response_id, series, sheet, 5 + j, cells))

    def reading(self, response_id: int, pos: int, station, date, hour, rain, ingested,
                tmax=None, tmin=None, hum=None) -> None:
        self.readings.append((response_id, pos, station, date, hour, rain, tmax, tmin, hum, ingested))

    def build(self, spark) -> Landing:
        return Landing(spark.createDataFrame(self.requests, FETCH_REQUESTS),
                       spark.createDataFrame(self.responses, API_RESPONSES),
                       spark.createDataFrame(self.sheets, HARVEST_SHEET_ROWS),
                       spark.createDataFrame(self.readings, WEATHER_READINGS))

    def write(self, spark, folder: str) -> str:
        landing = self.build(spark)
        for name in ["fetch_requests", "api_responses", "harvest_sheet_rows", "weather_readings"]:
            getattr(landing, name).coalesce(1).write.parquet(f"{folder}/{name}.parquet")
        return folder
