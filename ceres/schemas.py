"""Declared schemas of the raw and mart tables.

Jobs select into these column lists so that an empty input still yields a typed,
correctly ordered table.
"""

from __future__ import annotations

from pyspark.sql import types as T

RAW_CROP_HARVEST = T.StructType([
    T.StructField("response_id", T.LongType()),
    T.StructField("produto", T.StringType()),
    T.StructField("safra", T.StringType()),
    T.StructField("uf", T.StringType()),
    T.StructField("area_plantada_mil_ha", T.DoubleType()),
    T.StructField("produtividade_kg_ha", T.DoubleType()),
    T.StructField("producao_mil_ton", T.DoubleType()),
])

RAW_WEATHER_STATION = T.StructType(
    [T.StructField(name, T.StringType()) for name in
     ["cd_estacao", "dc_nome", "sg_estado", "tp_estacao"]]
    + [T.StructField(name, T.DoubleType()) for name in
       ["vl_latitude", "vl_longitude", "vl_altitude"]]
    + [T.StructField(name, T.StringType()) for name in
       ["dt_inicio_operacao", "dt_fim_operacao", "cd_situacao", "fl_capital", "cd_oscar",
        "cd_distrito", "sg_entidade", "cd_wsi"]]
)

RAW_WEATHER_MEASUREMENT = T.StructType([
    T.StructField("cd_estacao", T.StringType()),
    T.StructField("measurement_date", T.StringType()),
    T.StructField("precip_mm", T.DoubleType()),
])

RAW_IBGE_PAM = T.StructType(
    [T.StructField(name, T.StringType()) for name in
     ["tabela", "uf_cod", "uf_nome", "variavel_cod", "variavel_nome", "ano", "produto_cod",
      "produto_nome"]]
    + [T.StructField("valor", T.DoubleType()), T.StructField("unidade", T.StringType())]
)

STG_PRODUCTION = T.StructType([
    T.StructField("year", T.LongType()),
    T.StructField("crop_name", T.StringType()),
    T.StructField("state_code", T.StringType()),
    T.StructField("harvested_area_ha", T.DoubleType()),
    T.StructField("production_ton", T.DoubleType()),
])

STG_CLIMATE_BY_STATE = T.StructType([
    T.StructField("state_code", T.StringType()),
    T.StructField("year", T.LongType()),
    T.StructField("station_count", T.LongType()),
    T.StructField("automatic_stations", T.LongType()),
    T.StructField("manual_stations", T.LongType()),
    T.StructField("active_stations", T.LongType()),
    T.StructField("avg_precip_mm", T.DoubleType()),
])


def column_names(schema: T.StructType) -> list[str]:
    return [f.name for f in schema.fields]
