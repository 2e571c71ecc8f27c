"""Harvest workbook sheets that arrive as CSV exports, one file per sheet."""

from __future__ import annotations

import csv
import io
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession

LONGEST_CELL = 1 << 30


def cells_of(text: str) -> Iterator[list[str | None]]:
    """The rows of a CSV text; an empty line is a row without cells, an empty field a null cell.

    A line break inside quotes belongs to its cell.  A byte order mark is skipped.
    """
    csv.field_size_limit(LONGEST_CELL)
    for row in csv.reader(io.StringIO(text.removeprefix("\ufeff"), newline="")):
        yield [cell or None for cell in row]


def csv_rows(spark: SparkSession, folder: str, series: DataFrame) -> DataFrame:
    """Sheet rows (response_id, series, sheet, row_no, cells) of exports under ``folder``.

    The file of a sheet lies in ``response_id=<id>/sheet=<number>/``; ``series`` (response_id,
    series) names the crop series of each workbook.  A sheet is small and read as a whole, since
    only its beginning tells which line breaks are quoted; the sheets are read side by side.
    """
    def rows(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for response_id, sheet, text in zip(batch["response_id"], batch["sheet"], batch["value"]):
                cells = list(cells_of(text))
                yield pd.DataFrame({"response_id": response_id, "sheet": sheet, "row_no": range(len(cells)),
                                    "cells": pd.Series(cells, dtype=object)})

    texts = spark.read.schema("value string, response_id long, sheet int").text(folder, wholetext=True)
    return (texts.mapInPandas(rows, "response_id long, sheet int, row_no int, cells array<string>")
            .join(series, "response_id").select("response_id", "series", "sheet", "row_no", "cells"))
