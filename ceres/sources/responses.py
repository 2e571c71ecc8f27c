"""Selecting the responses a job should parse: by source, by status, newest per url.

All selection works on response metadata only (ids, url, status, time, head), so
the JSON bodies are read just for the responses that survive.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ceres.operators.latest import latest_ids
from ceres.sources.landing import Landing

META_COLUMNS = ["response_id", "request_id", "fetched_at", "http_status", "content_type",
                "head", "n_bytes"]


def responses_of(landing: Landing, source: str | None, columns: list[str] | None = None) -> DataFrame:
    """Responses to requests of one ``source`` (all sources when None), with the
    request's source, url and station."""
    requests = landing.fetch_requests
    if source is not None:
        requests = requests.filter(F.col("source") == source)
    requests = requests.select("request_id", "source", "url", "station_code")
    cols = columns or META_COLUMNS
    return landing.api_responses.select(*cols).join(requests, "request_id")


def html_type(content_type) -> Column:
    """Content type names HTML (case-sensitive; NULL does not)."""
    return F.coalesce(F.col(content_type).contains("html"), F.lit(False))


def html_body(head) -> Column:
    """Payload starts with the five bytes ``<!DOC`` (case-sensitive)."""
    return F.coalesce(F.substring(F.col(head), 1, 5) == F.lit(bytearray(b"<!DOC")), F.lit(False))


def screen_reason(status: str = "http_status", content_type: str = "content_type",
                  head: str = "head") -> Column:
    """Why a workbook download is rejected: 'status', 'html_type', 'html_body' or NULL."""
    return (F.when(F.col(status) != 200, F.lit("status"))
            .when(html_type(content_type), F.lit("html_type"))
            .when(html_body(head), F.lit("html_body")))


def usable(source_col: str = "source") -> Column:
    """A response is usable when it is a 200 and, for workbooks, not an HTML page."""
    return (F.col("http_status") == 200) & ~(
        (F.col(source_col) == "workbook") & (html_type("content_type") | html_body("head")))


def current_responses(landing: Landing, source: str, accepted: Column | None = None) -> DataFrame:
    """Newest accepted response per url of one source (status 200, plus ``accepted``).

    Ties on ``fetched_at`` go to the highest ``response_id``.  Returns response
    metadata with url; join bodies or readings to its ``response_id``.
    """
    meta = responses_of(landing, source).filter(F.col("http_status") == 200)
    if accepted is not None:
        meta = meta.filter(accepted)
    winners = latest_ids(meta, ["url"], ["fetched_at", "response_id"], "response_id")
    return meta.join(winners, "response_id", "left_semi")


def current_workbooks(landing: Landing) -> DataFrame:
    """Accepted workbook downloads, the newest per url (not HTML by type or by head)."""
    return current_responses(landing, "workbook",
                             ~html_type("content_type") & ~html_body("head"))


def with_bodies(landing: Landing, chosen: DataFrame) -> DataFrame:
    """Attach the body of each chosen response (a narrow join on response_id)."""
    bodies = landing.api_responses.select("response_id", "body")
    return bodies.join(chosen, "response_id")
