"""JSON-array bodies to records, and the normalisers of stations and statistics.

A body is parsed with ``from_json`` into ``array<struct<...>>`` of strings (absent keys
become NULL, extra keys are ignored) and exploded with its position.  Bodies that are not a
complete JSON list of records are kept aside instead of failing the whole job.
"""

from __future__ import annotations

import json
from collections.abc import Sequence

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ceres import lookups as L
from ceres import schemas
from ceres.functions.text import parse_decimal, ustrip


def record_schema(keys: Sequence[str]) -> T.ArrayType:
    return T.ArrayType(T.StructType([T.StructField(k, T.StringType()) for k in keys]))


def explode_records(df: DataFrame, keys: Sequence[str], body: str = "body") -> DataFrame:
    """One row per element of each JSON-array body: the input columns minus the body,
    ``pos`` (0-based) and one string column per key.  A body that is no complete JSON list of
    records gives no rows; see :func:`rejected_bodies`."""
    keep = [c for c in df.columns if c != body]
    lists = df.filter(judged_body(F.col(body))["reason"].isNull())
    records = F.from_json(F.col(body).cast("string"), record_schema(keys))
    return (lists.select(*keep, F.posexplode(records).alias("pos", "_r"))
            .select(*keep, "pos", *[F.col(f"_r.{k}").alias(k) for k in keys]))


def rejected_bodies(df: DataFrame, body: str = "body") -> DataFrame:
    """Responses whose body is no JSON list of records, with the reason (the quarantine)."""
    return (df.withColumn("reason", judged_body(F.col(body))["reason"]).filter("reason is not null").drop(body))


def _no_constant(name: str) -> None:
    raise ValueError(f"{name} is not JSON")


def _judge(body: bytes | None) -> tuple[str | None, int | None]:
    if body is None:
        return "empty", None
    try:
        text = bytes(body).decode()
        if not text.strip():
            return "empty", None
        value = json.loads(text, parse_constant=_no_constant)
    except (ValueError, RecursionError):
        return "not_json", None
    if not isinstance(value, list) or not all(isinstance(v, dict) for v in value):
        return "not_records", None
    return None, len(value)


def judged_body(body) -> Column:
    """Why a body is no JSON list of records ('empty', 'not_json', 'not_records'), else its length.

    Spark's own JSON functions accept cut-off bodies and text after the value.
    """
    def judge(bodies: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([_judge(b) for b in bodies], columns=["reason", "records"]).astype({"records": "Int64"})

    return F.pandas_udf(judge, "reason string, records long")(body)


def normalize_stations(records: DataFrame) -> DataFrame:
    """Station records to the 15 typed catalog columns.

    Text values are kept exactly; the three coordinates parse with commas as decimal
    points, NULL when not a finite decimal literal.
    """
    out = []
    for key in L.STATION_KEYS:
        col = F.col(key)
        if key.startswith("VL_"):
            col = parse_decimal(col)
        out.append(col.alias(key.lower()))
    return records.select(*out)


def normalize_statistics(records: DataFrame, tabela: Column) -> DataFrame:
    """Statistics records to the raw statistics columns, ``valor`` via sentinels."""
    v = ustrip(F.col("V"))
    valor = F.when(~v.isin(L.STATISTICS_SENTINELS), parse_decimal(v))
    return records.select(
        tabela.alias("tabela"),
        F.col("D1C").alias("uf_cod"), F.col("D1N").alias("uf_nome"),
        F.col("D2C").alias("variavel_cod"), F.col("D2N").alias("variavel_nome"),
        F.col("D3C").alias("ano"),
        F.col("D4C").alias("produto_cod"), F.col("D4N").alias("produto_nome"),
        valor.alias("valor"), F.col("MN").alias("unidade"),
    ).select(*schemas.column_names(schemas.RAW_IBGE_PAM))
