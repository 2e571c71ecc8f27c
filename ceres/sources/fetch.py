"""Planning and running HTTP fetches as Spark jobs, and decoding landed workbooks.

Requests live in a DataFrame (``request_id, source, url, station_code, planned_at``).
:func:`fetch` sends them from executor tasks with a caller-supplied *transport*, a
picklable callable ``url -> (status, content_type, body_bytes)``, and returns rows in
the shape of ``api_responses`` for the caller to land (append) before anything
parses them; tasks may rerun, so parsing always starts from landed rows.  The number
of partitions of the request frame bounds how many fetches run at once.

Workbook payloads are decoded into the sheet-row cell table by
:func:`decode_workbooks` with a caller-supplied *decoder*
``bytes -> iterable of (sheet, row_no, cells)``; no spreadsheet codec ships here.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable, Iterable

import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ceres import lookups as L

Transport = Callable[[str], tuple[int, str | None, bytes | None]]
Decoder = Callable[[bytes], Iterable[tuple[int, int, list]]]

REQUEST_SCHEMA = T.StructType([
    T.StructField("request_id", T.LongType()), T.StructField("source", T.StringType()),
    T.StructField("url", T.StringType()), T.StructField("station_code", T.StringType()),
    T.StructField("planned_at", T.TimestampType())])

RESPONSE_SCHEMA = T.StructType([
    T.StructField("request_id", T.LongType()), T.StructField("fetched_at", T.TimestampType()),
    T.StructField("http_status", T.IntegerType()), T.StructField("content_type", T.StringType()),
    T.StructField("head", T.BinaryType()), T.StructField("body", T.BinaryType()),
    T.StructField("n_bytes", T.LongType())])

SHEET_ROW_SCHEMA = T.StructType([
    T.StructField("response_id", T.LongType()), T.StructField("series", T.StringType()),
    T.StructField("sheet", T.IntegerType()), T.StructField("row_no", T.IntegerType()),
    T.StructField("cells", T.ArrayType(T.StringType()))])


# ------------------------------------------------------------------ request tables

def _with_ids(df: DataFrame, source: str, first_id: int) -> DataFrame:
    """Number requests densely by url.  The numbering window is global, so it is only
    used on request lists (one row per station or table), never on readings."""
    order = F.row_number().over(Window.orderBy("url"))
    return df.select((F.lit(first_id) - 1 + order).cast("long").alias("request_id"),
                     F.lit(source).alias("source"), "url",
                     F.col("station_code").cast("string"),
                     F.current_timestamp().alias("planned_at"))


def station_catalog_requests(spark: SparkSession, base_url: str, first_id: int = 1) -> DataFrame:
    """One request per station type: ``{base}/estacoes/T`` (automatic), ``/M`` (manual)."""
    rows = [(f"{base_url}/estacoes/{t}", None) for t in (L.AUTOMATIC_TYPE, L.MANUAL_TYPE)]
    df = spark.createDataFrame(rows, "url string, station_code string")
    return _with_ids(df, "stations", first_id)


def history_requests(measurement_requests: DataFrame, base_url: str,
                     first_id: int = 1) -> DataFrame:
    """One history request per station of the measurement-request table."""
    df = measurement_requests.select(F.concat(F.lit(base_url), F.col("path")).alias("url"),
                                     F.col("cd_estacao").alias("station_code"))
    return _with_ids(df, "history", first_id)


def statistics_requests(spark: SparkSession, base_url: str, tables: Iterable[str] = ("1612", "1613"),
                        classification_category: str = "0", first_id: int = 1) -> DataFrame:
    """One request per statistics table; only 1612 and 1613 are valid."""
    from ceres.plans.ingest import statistics_request_path
    rows = [(f"{base_url}{statistics_request_path(t, classification_category)}", None)
            for t in tables]
    return _with_ids(spark.createDataFrame(rows, "url string, station_code string"),
                     "statistics", first_id)


def workbook_requests(spark: SparkSession, series_urls: dict[str, str],
                      first_id: int = 1) -> DataFrame:
    """One request per harvest workbook url (``series_urls`` maps series name to url)."""
    rows = [(url, None) for url in series_urls.values()]
    return _with_ids(spark.createDataFrame(rows, "url string, station_code string"),
                     "workbook", first_id)


# ------------------------------------------------------------------ fetching

def fetch(requests: DataFrame, transport: Transport, concurrency: int | None = None) -> DataFrame:
    """Send every request with ``transport`` from executor tasks.

    Returns ``request_id, fetched_at, http_status, content_type, head, body, n_bytes``;
    a transport exception becomes status 599 with no body, so one bad url does not fail
    the job.  Land the result before parsing it: a rerun task fetches again.
    """
    if concurrency:
        requests = requests.repartition(concurrency)

    def run(batches):
        for pdf in batches:
            out = []
            for rid, url in zip(pdf["request_id"], pdf["url"]):
                try:
                    status, ctype, body = transport(url)
                except Exception:
                    status, ctype, body = 599, None, None
                body = bytes(body) if body is not None else None
                out.append((int(rid), dt.datetime.now(dt.timezone.utc).replace(tzinfo=None),
                            int(status), ctype, (body or b"")[:16], body,
                            len(body) if body is not None else 0))
            yield pd.DataFrame(out, columns=[f.name for f in RESPONSE_SCHEMA.fields])

    return requests.select("request_id", "url").mapInPandas(run, RESPONSE_SCHEMA)


def number_responses(responses: DataFrame, first_id: int) -> DataFrame:
    """Give fetched rows unique response ids from ``first_id`` on.

    Ids come from ``monotonically_increasing_id`` (unique, increasing within each
    partition, not dense), so numbering needs no global sort; they are fixed when the
    rows are landed.
    """
    return responses.select((F.lit(first_id) + F.monotonically_increasing_id()).alias("response_id"),
                            *[f.name for f in RESPONSE_SCHEMA.fields])


# ------------------------------------------------------------------ workbook decoding

def decode_workbooks(payloads: DataFrame, decoder: Decoder) -> DataFrame:
    """Decode accepted workbook payloads into sheet rows with ``decoder``.

    ``payloads`` holds ``response_id, series, body``; each payload is decoded inside
    one task (payloads are independent), and its rows become
    ``response_id, series, sheet, row_no, cells`` with every cell as text.
    """
    def run(batches):
        for pdf in batches:
            out = []
            for rid, series, body in zip(pdf["response_id"], pdf["series"], pdf["body"]):
                for sheet, row_no, cells in decoder(bytes(body)):
                    out.append((int(rid), series, int(sheet), int(row_no),
                                [None if c is None else str(c) for c in cells]))
            yield pd.DataFrame(out, columns=[f.name for f in SHEET_ROW_SCHEMA.fields])

    return payloads.select("response_id", "series", "body").mapInPandas(run, SHEET_ROW_SCHEMA)
