"""Harvest workbook sheets: wide state-by-season rows to long metric rows.

Input is the decoded cell table ``harvest_sheet_rows`` (one row per sheet row, cells
as ``array<string>``).  Each sheet's header row names a season per column; every data
row of a state becomes one row per season column (null cells kept), and the three
metric sheets are combined on (workbook, series, state, season) with full-outer
multiplicities.  Headers may differ per workbook, so seasons are resolved per
(workbook, sheet) by joining data rows to their own header row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ceres import lookups as L
from ceres import schemas
from ceres.functions.domain import is_state_code, state_code_from_text, state_code_trim, state_region
from ceres.functions.text import first_match, is_blank, parse_decimal, ustrip

METRIC_SHEETS = [sheet for sheet, _ in L.SHEET_METRICS]
PRODUCTIVITY_SHEET = 1
REGIONS = sorted({region.upper() for region in L.REGION_BY_CODE.values()})
NATION = "BRASIL"


def metric_rows(rows: DataFrame) -> DataFrame:
    """Rows of the three metric sheets (0 area, 1 productivity, 2 production)."""
    return rows.filter(F.col("sheet").isin(METRIC_SHEETS))


def header_rows(rows: DataFrame) -> DataFrame:
    """(response_id, sheet, header) for each metric sheet's header row."""
    return (metric_rows(rows).filter(F.col("row_no") == L.HEADER_ROW)
            .select("response_id", "sheet", F.col("cells").alias("header")))


def data_rows(rows: DataFrame) -> DataFrame:
    """Metric-sheet rows below the header, with their raw first cell."""
    return (metric_rows(rows).filter(F.col("row_no") > L.HEADER_ROW)
            .withColumn("first_cell", F.get("cells", F.lit(0))))


def state_rows(rows: DataFrame, full_names: bool = False) -> DataFrame:
    """Data rows whose first cell is a state code; regional subtotals drop out.

    With ``full_names`` a state's full name counts as its code.
    """
    if full_names:
        return data_rows(rows).withColumn("uf", state_code_from_text("first_cell")).filter(is_state_code("uf"))
    return (data_rows(rows).filter(is_state_code("first_cell"))
            .withColumn("uf", state_code_trim("first_cell")))


def dropped_rows(rows: DataFrame) -> DataFrame:
    """Data rows the ingest drops, with the reason: 'blank' or 'not_state'."""
    reason = F.when(is_blank("first_cell"), F.lit("blank")).otherwise(F.lit("not_state"))
    return (data_rows(rows).filter(~F.coalesce(is_state_code("first_cell"), F.lit(False)))
            .select("response_id", "sheet", "row_no", "first_cell", reason.alias("reason")))


def season_columns(headers: DataFrame) -> DataFrame:
    """One row per header column from the second on: position, text and season."""
    cols = headers.select("response_id", "sheet",
                          F.posexplode("header").alias("col_idx", "header_text"))
    return (cols.filter(F.col("col_idx") >= 1)
            .withColumn("safra", first_match("header_text", L.SEASON_PATTERN)))


def season_cells(picked: DataFrame, rows: DataFrame) -> DataFrame:
    """``picked`` data rows with one row per season column: column_no, safra and value.

    Each data row is joined to its own sheet's header (one row per sheet, broadcast by
    AQE from its measured size; skewed keys are split by AQE's skew join otherwise),
    then the header is exploded: no shuffle of the data rows by column.
    Values parse as dot-decimal numbers, NULL otherwise.
    """
    with_header = picked.join(header_rows(rows), ["response_id", "sheet"])
    exploded = with_header.select(*picked.columns, F.posexplode("header").alias("column_no", "header_text"))
    seasons = (exploded.filter(F.col("column_no") >= 1)
               .withColumn("safra", first_match("header_text", L.SEASON_PATTERN))
               .filter(F.col("safra").isNotNull()))
    value = parse_decimal(F.try_element_at("cells", F.col("column_no") + 1), comma_decimal=False)
    return seasons.withColumn("value", value).drop("cells", "header_text")


def long_metrics(rows: DataFrame, full_names: bool = False) -> DataFrame:
    """(response_id, series, sheet, uf, safra, value) per state row and season column."""
    states = state_rows(rows, full_names).select("response_id", "series", "sheet", "uf", "cells")
    return season_cells(states, rows).drop("column_no")


def merge_metrics(long: DataFrame) -> DataFrame:
    """Combine the three metric sheets on (response_id, series, uf, safra).

    Equivalent to two full outer joins: a key present a, b and c times in the three
    sheets gives a*b*c rows (a missing sheet counts as one NULL).  Done as one
    grouped shuffle; each group holds only one workbook's copies of one key.
    """
    keys = ["response_id", "series", "uf", "safra"]
    lists = [F.collect_list(F.when(F.col("sheet") == sheet, F.struct(F.col("value").alias("v"))))
             .alias(f"_m{sheet}") for sheet in METRIC_SHEETS]
    grouped = long.groupBy(*keys).agg(*lists)
    out = grouped
    for sheet, metric in L.SHEET_METRICS:
        out = (out.withColumn(f"_e{sheet}", F.explode_outer(f"_m{sheet}"))
               .withColumn(metric, F.col(f"_e{sheet}.v")).drop(f"_m{sheet}", f"_e{sheet}"))
    return out.select(
        "response_id", F.col("series").alias("produto"), "safra", "uf",
        *[metric for _, metric in L.SHEET_METRICS],
    ).select(*schemas.column_names(schemas.RAW_CROP_HARVEST))


def harvest_long(rows: DataFrame, full_names: bool = False) -> DataFrame:
    """Decoded sheet rows of accepted workbooks to raw harvest rows."""
    return merge_metrics(long_metrics(rows, full_names))


def total_cells(rows: DataFrame) -> DataFrame:
    """(response_id, sheet, row_no, region, column_no, safra, value) of printed region and national totals."""
    totals = data_rows(rows).withColumn("region", F.upper(ustrip("first_cell"))).filter(F.col("region").isin([*REGIONS, NATION]))
    return (season_cells(totals.select("response_id", "sheet", "row_no", "region", "cells"), rows)
            .filter("value is not null"))


def printed_totals(rows: DataFrame) -> DataFrame:
    """Printed region and national totals of area and production next to the sum of the states.

    One row per total and season column that holds a number.  Productivity does not add up
    and is left out.
    """
    rows = rows.filter(F.col("sheet") != PRODUCTIVITY_SHEET)
    reported = total_cells(rows).withColumnRenamed("value", "reported")
    states = season_cells(state_rows(rows).select("response_id", "sheet", "uf", "cells"), rows)
    sums = (states.withColumn("region", F.explode(F.array(F.upper(state_region("uf")), F.lit(NATION))))
            .groupBy("response_id", "sheet", "column_no", "region").agg(F.sum("value").alias("states_sum")))
    total = F.coalesce("states_sum", F.lit(0.0))
    return (reported.join(sums, ["response_id", "sheet", "column_no", "region"], "left")
            .select("response_id", "sheet", "row_no", "column_no", "region", "safra", "reported",
                    total.alias("states_sum"), F.round(F.col("reported") - total, 6).alias("diff")))


def balanced_states(rows: DataFrame) -> DataFrame:
    """State figures in proportion to their region, and regions in proportion to the country.

    Per season column of the area and production sheets: a region's states are scaled to its
    printed total, then all regions to the national one; where no total is printed, the sum of the parts
    stands in for it.  Regions whose states do not sum to more than 0 take no part, and their states get 0.
    """
    rows, column = rows.filter(F.col("sheet") != PRODUCTIVITY_SHEET), ["response_id", "sheet", "column_no"]
    states = (season_cells(state_rows(rows).select("response_id", "sheet", "row_no", "uf", "cells"), rows)
              .filter("value is not null").withColumn("region", F.upper(state_region("uf"))))
    printed = total_cells(rows).groupBy(*column, "region").agg(F.min_by("value", "row_no").alias("printed"))
    regions = (states.groupBy(*column, "region").agg(F.sum("value").alias("states_sum")).filter("states_sum > 0")
               .join(printed, [*column, "region"], "left").withColumn("total", F.coalesce("printed", "states_sum")))
    nation = printed.filter(F.col("region") == NATION).select(*column, F.col("printed").alias("national"))
    country = (regions.groupBy(*column).agg(F.sum("total").alias("regions_sum")).join(nation, column, "left")
               .select(*column, F.try_divide(F.coalesce("national", "regions_sum"), "regions_sum").alias("scale")))
    share = F.col("value") * (F.col("total") / F.col("states_sum")) * F.col("scale")
    return (states.join(regions.select(*column, "region", "states_sum", "total"), [*column, "region"], "left")
            .join(country, column, "left")
            .select("response_id", "sheet", "row_no", "column_no", "uf", "safra", F.col("value").alias("reported"),
                    F.when(F.col("total").isNull(), 0.0).otherwise(share).alias("adjusted")))


def header_audit(rows: DataFrame) -> DataFrame:
    """Per (workbook, sheet): season columns, repeats, 4-digit suffixes, forecasts,
    unmatched columns of the header row."""
    # posexplode_outer keeps a header with no season columns as one all-NULL row, so
    # every header row gets an audit row (with zero counts).
    cols = (header_rows(rows)
            .select("response_id", "sheet",
                    F.posexplode_outer("header").alias("col_idx", "header_text"))
            .withColumn("_col", F.coalesce(F.col("col_idx") >= 1, F.lit(False)))
            .withColumn("safra", F.when(F.col("_col"),
                                        first_match("header_text", L.SEASON_PATTERN))))
    matched = F.col("safra").isNotNull()
    after = F.regexp_replace(F.coalesce(F.col("header_text"), F.lit("")),
                             r"(?s)^.*?" + L.SEASON_PATTERN, "")
    return cols.groupBy("response_id", "sheet").agg(
        F.count_if(matched).cast("int").alias("season_columns"),
        F.count_distinct("safra").cast("int").alias("distinct_seasons"),
        F.count_if(matched & (F.length("safra") == 9)).cast("int").alias("four_digit"),
        F.count_if(matched & ~is_blank(after)).cast("int").alias("forecast"),
        F.count_if(F.col("_col") & ~matched).cast("int").alias("unmatched"),
    ).select("response_id", "sheet", "season_columns", "distinct_seasons",
             (F.col("season_columns") - F.col("distinct_seasons")).alias("repeated"),
             "four_digit", "forecast", "unmatched")
