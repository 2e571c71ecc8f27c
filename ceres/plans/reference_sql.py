"""Reference SQL (DuckDB dialect) stating what each query returns, for testing.

Each constant is a complete DuckDB query over the landed tables registered as views
under their names (``fetch_requests``, ``api_responses``, ``harvest_sheet_rows``,
``weather_readings``).  They are written directly from the query definitions, with
plain window functions and joins, and serve as an independent check of the Spark
plans; they are not used by the plans themselves.  Shared pieces (text trimming,
number parsing, response selection) are built by the helpers below and inlined.
"""

from __future__ import annotations

from ceres import lookups as L

# Unicode whitespace, spelled out because DuckDB's \s is ASCII only.
_WS = r"[\s\x{0085}\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]"
_LITERAL = r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?"
_SEASON = r"\d{4}/\d{2,4}"
_STATE_LIST = ", ".join(f"'{c}'" for c in L.STATE_CODES)


def _strip(x: str) -> str:
    return f"regexp_replace({x}, '^{_WS}+|{_WS}+$', '', 'g')"


def _num(x: str, comma: bool = True) -> str:
    s = _strip(f"replace({x}, ',', '.')" if comma else x)
    return (f"(CASE WHEN regexp_full_match({s}, '{_LITERAL}') "
            f"AND isfinite(TRY_CAST({s} AS DOUBLE)) THEN TRY_CAST({s} AS DOUBLE) END)")


def _int4(x: str) -> str:
    s = f"substr({x}, 1, 4)"
    return f"(CASE WHEN regexp_full_match({s}, '\\s*[+-]?[0-9]+\\s*') THEN TRY_CAST(trim({s}) AS BIGINT) END)"


def _state_from_text(x: str) -> str:
    s = _strip(x)
    names = " ".join(f"WHEN '{name.lower()}' THEN '{code}'" for code, name, _ in L.STATES)
    return (f"(CASE WHEN {s} = '' THEN NULL WHEN length({s}) = 2 THEN upper({s}) "
            f"ELSE coalesce(CASE lower({s}) {names} END, upper({s})) END)")


def _date(x: str) -> str:
    return (f"coalesce(CASE WHEN regexp_full_match({x}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') "
            f"THEN CAST(try_strptime({x}, '%Y-%m-%d') AS DATE) END, "
            f"CASE WHEN regexp_full_match({x}, '[0-9]{{2}}/[0-9]{{2}}/[0-9]{{4}}') "
            f"THEN CAST(try_strptime({x}, '%d/%m/%Y') AS DATE) END)")


def _hour(x: str) -> str:
    return (f"(CASE WHEN regexp_full_match({x}, '[0-9]{{4}}') AND CAST(substr({x},1,2) AS INT) <= 23 "
            f"AND CAST(substr({x},3,2) AS INT) <= 59 THEN CAST(substr({x},1,2) AS INT) END)")


def _crop_prefix(p: str) -> str:
    whens = " ".join(f"WHEN starts_with({p}, '{prefix}') THEN '{name}'"
                     for prefix, name in L.CROP_PREFIXES)
    return f"(CASE {whens} END)"


_RESP = """resp AS (
  SELECT r.response_id, r.request_id, r.fetched_at, r.http_status, r.content_type, r.head,
         r.n_bytes, f.source, f.url
  FROM api_responses r JOIN fetch_requests f USING (request_id))"""

_HTML = ("(coalesce(contains(content_type, 'html'), false) "
         "OR starts_with(hex(head), '3C21444F43'))")

_LATEST = "QUALIFY row_number() OVER (PARTITION BY url ORDER BY fetched_at DESC, response_id DESC) = 1"

_BOOKS = f"""books AS (
  SELECT response_id, fetched_at FROM resp
  WHERE source = 'workbook' AND http_status = 200 AND NOT {_HTML} {_LATEST})"""

_HARVEST_BODY = f"""{_BOOKS},
sheet_rows AS (SELECT h.* FROM harvest_sheet_rows h SEMI JOIN books USING (response_id)
               WHERE sheet IN (0, 1, 2)),
hdr AS (SELECT response_id, sheet, cells AS header FROM sheet_rows WHERE row_no = 5),
seasons AS (
  SELECT response_id, sheet, i AS col_idx, regexp_extract(header[i + 1], '{_SEASON}') AS safra
  FROM hdr, unnest(range(1, len(header))) t(i)
  WHERE regexp_matches(header[i + 1], '{_SEASON}')),
state_rows AS (
  SELECT response_id, series, sheet, upper({_strip('cells[1]')}) AS uf, cells
  FROM sheet_rows WHERE row_no > 5 AND upper({_strip('cells[1]')}) IN ({_STATE_LIST})),
long AS (
  SELECT d.response_id, d.series, d.sheet, d.uf, s.safra, {_num('d.cells[s.col_idx + 1]', False)} AS v
  FROM state_rows d JOIN seasons s USING (response_id, sheet)),
s0 AS (SELECT response_id, series, uf, safra, v AS a FROM long WHERE sheet = 0),
s1 AS (SELECT response_id, series, uf, safra, v AS b FROM long WHERE sheet = 1),
s2 AS (SELECT response_id, series, uf, safra, v AS c FROM long WHERE sheet = 2),
j01 AS (
  SELECT coalesce(s0.response_id, s1.response_id) AS response_id,
         coalesce(s0.series, s1.series) AS series, coalesce(s0.uf, s1.uf) AS uf,
         coalesce(s0.safra, s1.safra) AS safra, a, b
  FROM s0 FULL JOIN s1 ON s0.response_id = s1.response_id AND s0.series = s1.series
                       AND s0.uf = s1.uf AND s0.safra = s1.safra),
raw_crop_harvest AS (
  SELECT coalesce(j01.response_id, s2.response_id) AS response_id,
         coalesce(j01.series, s2.series) AS produto, coalesce(j01.safra, s2.safra) AS safra,
         coalesce(j01.uf, s2.uf) AS uf, a AS area_plantada_mil_ha, b AS produtividade_kg_ha,
         c AS producao_mil_ton
  FROM j01 FULL JOIN s2 ON j01.response_id = s2.response_id AND j01.series = s2.series
                        AND j01.uf = s2.uf AND j01.safra = s2.safra)"""
_HARVEST_CTES = f"{_RESP}, {_HARVEST_BODY}"

INGEST_HARVEST = f"WITH {_HARVEST_CTES}\nSELECT * FROM raw_crop_harvest"

HARVEST_INGEST_RESUME = (
    f"WITH {_HARVEST_CTES}\nSELECT h.* FROM raw_crop_harvest h JOIN books USING (response_id)\n"
    "WHERE books.fetched_at > TIMESTAMPTZ '2015-01-01 00:00:00+00'")

_STG_PRODUCTION_CTE = f"""stg_production AS (
  SELECT year, crop_name, state_code, sum(area) AS harvested_area_ha, sum(prod) AS production_ton
  FROM (
    SELECT CASE WHEN c < b THEN (a // 100) * 100 + 100 + c ELSE (a // 100) * 100 + c END AS year,
           coalesce({_crop_prefix('lower(produto)')},
                    lower(regexp_replace(produto, '\\s*\\(.*?\\)', '', 'g'))) AS crop_name,
           upper({_strip('uf')}) AS state_code,
           area_plantada_mil_ha * 1000 AS area, producao_mil_ton * 1000 AS prod
    FROM (SELECT *, TRY_CAST(substr(safra, 1, 4) AS BIGINT) AS a,
                 TRY_CAST(substr(safra, 3, 2) AS BIGINT) AS b,
                 TRY_CAST(substr(safra, 6, 2) AS BIGINT) AS c
          FROM raw_crop_harvest
          WHERE producao_mil_ton IS NOT NULL AND producao_mil_ton > 0))
  GROUP BY year, crop_name, state_code)"""

STG_PRODUCTION = f"WITH {_HARVEST_CTES}, {_STG_PRODUCTION_CTE}\nSELECT * FROM stg_production"

_STATE_NAME = "CASE state_code " + " ".join(
    f"WHEN '{c}' THEN '{n}'" for c, n, _ in L.STATES) + f" ELSE '{L.UNKNOWN_STATE_NAME}' END"
_REGION = "CASE " + " ".join(
    f"WHEN state_code IN ({', '.join(repr(c) for c, _, r2 in L.STATES if r2 == region)}) THEN '{region}'"
    for region in ["Norte", "Nordeste", "Centro-Oeste", "Sudeste", "Sul"]
) + f" ELSE '{L.UNKNOWN_REGION}' END"
_CROP_LABEL = "CASE crop_name " + " ".join(
    f"WHEN '{k}' THEN '{v}'" for k, v in L.CROP_LABELS.items()) + f" ELSE '{L.UNKNOWN_CROP_LABEL}' END"

_DIMS = f"""dim_state AS (SELECT state_code, {_STATE_NAME} AS state_name, {_REGION} AS region
                FROM (SELECT DISTINCT state_code FROM stg_production)),
dim_crop AS (SELECT crop_name, {_CROP_LABEL} AS crop_label
             FROM (SELECT DISTINCT crop_name FROM stg_production)),
dim_time AS (SELECT year, (year // 10) * 10 AS decade FROM (SELECT DISTINCT year FROM stg_production))"""

_MARTS = f"{_HARVEST_CTES}, {_STG_PRODUCTION_CTE}, {_DIMS}"

DIM_STATE = f"WITH {_MARTS}\nSELECT * FROM dim_state"
DIM_CROP = f"WITH {_MARTS}\nSELECT * FROM dim_crop"
DIM_TIME = f"WITH {_MARTS}\nSELECT * FROM dim_time"

_FACT_CTE = """fct_annual_production AS (
  SELECT p.year, t.decade, p.state_code, s.state_name, s.region, p.crop_name, c.crop_label,
         p.harvested_area_ha, p.production_ton,
         CASE WHEN p.harvested_area_ha > 0
              THEN round(p.production_ton / p.harvested_area_ha * 100) / 100 END AS yield_ton_per_ha,
         p.production_ton - lag(p.production_ton) OVER (
             PARTITION BY p.state_code, p.crop_name ORDER BY p.year) AS yoy_change
  FROM stg_production p JOIN dim_state s USING (state_code) JOIN dim_crop c USING (crop_name)
       JOIN dim_time t USING (year))"""

FCT_ANNUAL_PRODUCTION = f"WITH {_MARTS}, {_FACT_CTE}\nSELECT * FROM fct_annual_production"

_STATIONS_BODY = f"""catalogs AS (SELECT response_id, url, fetched_at, json(decode(body)) AS j
             FROM resp JOIN (SELECT response_id, body FROM api_responses) USING (response_id)
             WHERE source = 'stations' AND http_status = 200),
station_records AS (
  SELECT response_id, url, fetched_at, p AS pos, j -> p AS e
  FROM catalogs, unnest(range(json_array_length(j)::BIGINT)) t(p)
  WHERE json_type(j) = 'ARRAY'),
current_catalogs AS (SELECT response_id FROM catalogs {_LATEST}),
raw_weather_station AS (
  SELECT e->>'CD_ESTACAO' AS cd_estacao, e->>'DC_NOME' AS dc_nome, e->>'SG_ESTADO' AS sg_estado,
         e->>'TP_ESTACAO' AS tp_estacao, {_num("e->>'VL_LATITUDE'")} AS vl_latitude,
         {_num("e->>'VL_LONGITUDE'")} AS vl_longitude, {_num("e->>'VL_ALTITUDE'")} AS vl_altitude,
         e->>'DT_INICIO_OPERACAO' AS dt_inicio_operacao, e->>'DT_FIM_OPERACAO' AS dt_fim_operacao,
         e->>'CD_SITUACAO' AS cd_situacao, e->>'FL_CAPITAL' AS fl_capital,
         e->>'CD_OSCAR' AS cd_oscar, e->>'CD_DISTRITO' AS cd_distrito,
         e->>'SG_ENTIDADE' AS sg_entidade, e->>'CD_WSI' AS cd_wsi
  FROM station_records SEMI JOIN current_catalogs USING (response_id))"""
_STATIONS_CTES = f"{_RESP}, {_STATIONS_BODY}"

INGEST_WEATHER_STATIONS = f"WITH {_STATIONS_CTES}\nSELECT * FROM raw_weather_station"

MEASUREMENT_REQUESTS = f"""WITH {_STATIONS_CTES}
SELECT cd_estacao, '2020-01-01' AS start_date, '2024-12-31' AS end_date,
       '/estacao/historico/2020-01-01/2024-12-31/' || cd_estacao AS path
FROM (SELECT DISTINCT cd_estacao FROM raw_weather_station WHERE cd_estacao IS NOT NULL)"""

_READINGS_CTES = f"""{_RESP},
current_history AS (SELECT response_id FROM resp WHERE source = 'history' AND http_status = 200 {_LATEST}),
raw_weather_measurement AS (
  SELECT CD_ESTACAO AS cd_estacao, DT_MEDICAO AS measurement_date, {_num('CHUVA')} AS precip_mm
  FROM (SELECT DISTINCT ON (response_id, pos) * FROM weather_readings
        SEMI JOIN current_history USING (response_id)))"""

INGEST_WEATHER_READINGS = f"WITH {_READINGS_CTES}\nSELECT * FROM raw_weather_measurement"

_STG_CLIMATE_CTE = f"""src AS (
  SELECT cd_estacao, upper({_strip('sg_estado')}) AS state_code, tp_estacao, cd_situacao,
         dt_inicio_operacao
  FROM raw_weather_station WHERE sg_estado IS NOT NULL AND sg_estado <> ''),
counts AS (
  SELECT state_code, {_int4('dt_inicio_operacao')} AS year, count(cd_estacao) AS station_count,
         CAST(count(*) FILTER (WHERE tp_estacao = 'T') AS BIGINT) AS automatic_stations,
         CAST(count(*) FILTER (WHERE tp_estacao = 'M') AS BIGINT) AS manual_stations,
         CAST(count(*) FILTER (WHERE cd_situacao = 'Ativa') AS BIGINT) AS active_stations
  FROM src WHERE dt_inicio_operacao IS NOT NULL AND length(dt_inicio_operacao) >= 4
             AND {_int4('dt_inicio_operacao')} IS NOT NULL
  GROUP BY ALL),
rain AS (
  SELECT s.state_code, {_int4('m.measurement_date')} AS year, avg(m.precip_mm) AS avg_precip_mm
  FROM raw_weather_measurement m JOIN src s ON m.cd_estacao = s.cd_estacao
  WHERE m.precip_mm IS NOT NULL GROUP BY ALL),
stg_climate_by_state AS (
  SELECT c.*, r.avg_precip_mm FROM counts c LEFT JOIN rain r USING (state_code, year))"""

_CLIMATE_ALL = (f"{_STATIONS_CTES}, "
                f"current_history AS (SELECT response_id FROM resp WHERE source = 'history' "
                f"AND http_status = 200 {_LATEST}),\n"
                f"raw_weather_measurement AS (\n  SELECT CD_ESTACAO AS cd_estacao, DT_MEDICAO AS "
                f"measurement_date, {_num('CHUVA')} AS precip_mm\n  FROM (SELECT DISTINCT ON "
                f"(response_id, pos) * FROM weather_readings SEMI JOIN current_history USING "
                f"(response_id))), {_STG_CLIMATE_CTE}")

STG_CLIMATE_BY_STATE = f"WITH {_CLIMATE_ALL}\nSELECT * FROM stg_climate_by_state"

FCT_ANNUAL_CLIMATE = f"""WITH {_CLIMATE_ALL}, {_HARVEST_BODY}, {_STG_PRODUCTION_CTE}, {_DIMS}
SELECT c.year, t.decade, c.state_code, s.state_name, s.region, c.station_count,
       c.automatic_stations, c.manual_stations, c.active_stations, c.avg_precip_mm
FROM stg_climate_by_state c JOIN dim_time t USING (year) JOIN dim_state s USING (state_code)"""

_STATS_CTES = f"""{_RESP},
current_stats AS (SELECT response_id, url FROM resp WHERE source = 'statistics' AND http_status = 200 {_LATEST}),
stats_bodies AS (SELECT c.response_id, regexp_extract(c.url, '/t/([^/]+)/', 1) AS tabela,
                        json(decode(a.body)) AS j
                 FROM current_stats c JOIN api_responses a USING (response_id)),
raw_ibge_pam AS (
  SELECT tabela, e->>'D1C' AS uf_cod, e->>'D1N' AS uf_nome, e->>'D2C' AS variavel_cod,
         e->>'D2N' AS variavel_nome, e->>'D3C' AS ano, e->>'D4C' AS produto_cod,
         e->>'D4N' AS produto_nome,
         CASE WHEN {_strip("e->>'V'")} IN ('-', '...', 'X', '') THEN NULL ELSE {_num("e->>'V'")} END AS valor,
         e->>'MN' AS unidade
  FROM (SELECT tabela, j -> p AS e FROM stats_bodies, unnest(range(1, json_array_length(j)::BIGINT)) t(p)))"""

INGEST_STATISTICS = f"WITH {_STATS_CTES}\nSELECT * FROM raw_ibge_pam"

PAYLOAD_SCREEN = f"""WITH {_RESP}
SELECT response_id, request_id, url, fetched_at, reason IS NULL AS accepted, reason
FROM (SELECT *, CASE WHEN http_status <> 200 THEN 'status'
                     WHEN coalesce(contains(content_type, 'html'), false) THEN 'html_type'
                     WHEN starts_with(hex(head), '3C21444F43') THEN 'html_body' END AS reason
      FROM resp WHERE source = 'workbook')"""

PENDING_REQUESTS = f"""WITH {_RESP},
per_request AS (
  SELECT request_id, count(*) AS attempts,
         arg_max(http_status, (fetched_at, response_id)) AS last_status,
         bool_or(http_status = 200 AND NOT (source = 'workbook' AND {_HTML})) AS ok
  FROM resp GROUP BY request_id)
SELECT f.request_id, f.source, f.url, coalesce(p.attempts, 0) AS attempts, p.last_status
FROM fetch_requests f LEFT JOIN per_request p USING (request_id)
WHERE NOT coalesce(p.ok, false)"""

FETCH_OUTCOMES = f"""WITH {_RESP}
SELECT source, CAST(timezone('UTC', fetched_at) AS DATE) AS day, count(*) AS attempts,
       count(*) FILTER (WHERE http_status = 200) AS ok,
       count(*) FILTER (WHERE http_status BETWEEN 400 AND 499) AS client_errors,
       count(*) FILTER (WHERE http_status BETWEEN 500 AND 599) AS server_errors,
       CAST(coalesce(sum(n_bytes) FILTER (WHERE http_status = 200), 0) AS BIGINT) AS ok_bytes,
       count(DISTINCT request_id) AS requests
FROM resp GROUP BY ALL"""

HARVEST_QUARANTINE = f"""WITH {_RESP}, {_BOOKS}
SELECT response_id, sheet, row_no, cells[1] AS first_cell,
       CASE WHEN cells[1] IS NULL OR {_strip('cells[1]')} = '' THEN 'blank' ELSE 'not_state' END AS reason
FROM harvest_sheet_rows SEMI JOIN books USING (response_id)
WHERE sheet IN (0, 1, 2) AND row_no > 5
  AND NOT coalesce(upper({_strip('cells[1]')}) IN ({_STATE_LIST}), false)"""

SEASON_HEADER_AUDIT = f"""WITH {_RESP}, {_BOOKS},
hdr AS (SELECT response_id, sheet, cells AS header FROM harvest_sheet_rows
        SEMI JOIN books USING (response_id) WHERE sheet IN (0, 1, 2) AND row_no = 5),
cols AS (SELECT response_id, sheet, header[i + 1] AS txt,
                CASE WHEN regexp_matches(header[i + 1], '{_SEASON}')
                     THEN regexp_extract(header[i + 1], '{_SEASON}') END AS season
         FROM hdr, unnest(range(1, len(header))) t(i))
SELECT h.response_id, h.sheet,
       CAST(count(season) AS INT) AS season_columns,
       CAST(count(DISTINCT season) AS INT) AS distinct_seasons,
       CAST(count(season) - count(DISTINCT season) AS INT) AS repeated,
       CAST(count(*) FILTER (WHERE length(season) = 9) AS INT) AS four_digit,
       CAST(count(*) FILTER (WHERE season IS NOT NULL AND {_strip(f"regexp_replace(txt, '^.*?{_SEASON}', '')")} <> '') AS INT) AS forecast,
       CAST(count(*) FILTER (WHERE season IS NULL AND txt IS NOT DISTINCT FROM txt) AS INT) AS unmatched
FROM hdr h LEFT JOIN cols c USING (response_id, sheet)
GROUP BY h.response_id, h.sheet"""

YIELD_RATIO = f"""WITH {_HARVEST_CTES}, {_STG_PRODUCTION_CTE}
SELECT year, crop_name, state_code,
       CASE WHEN harvested_area_ha <> 0 THEN production_ton / harvested_area_ha END AS yield_ratio,
       CASE WHEN harvested_area_ha > 0 THEN round(production_ton / harvested_area_ha * 100) / 100 END AS yield_rounded
FROM stg_production"""

NATIONAL_PRODUCTION_SHARE = f"""WITH {_HARVEST_CTES}, {_STG_PRODUCTION_CTE}
SELECT year, crop_name, state_code, production_ton,
       sum(production_ton) OVER (PARTITION BY year, crop_name) AS national_ton,
       production_ton / sum(production_ton) OVER (PARTITION BY year, crop_name) AS share
FROM stg_production"""

TOP_STATES_BY_CROP = f"""WITH {_HARVEST_CTES}, {_STG_PRODUCTION_CTE}
SELECT * FROM (
  SELECT year, crop_name, state_code, production_ton,
         CAST(rank() OVER (PARTITION BY year, crop_name ORDER BY production_ton DESC) AS INT) AS rank
  FROM stg_production) WHERE rank <= 5"""

PRODUCTION_CONSECUTIVE_YOY = f"""WITH {_HARVEST_CTES}, {_STG_PRODUCTION_CTE}
SELECT p.year, p.crop_name, p.state_code, p.production_ton, q.production_ton AS prev_ton,
       p.production_ton - q.production_ton AS abs_change,
       (p.production_ton - q.production_ton) / q.production_ton * 100 AS pct_change
FROM stg_production p LEFT JOIN stg_production q
  ON q.state_code = p.state_code AND q.crop_name = p.crop_name AND q.year = p.year - 1"""

PRODUCTION_GROWTH = f"""WITH {_HARVEST_CTES}, {_STG_PRODUCTION_CTE}
SELECT state_code, crop_name, first_year, last_year, first_ton, last_ton, years_observed,
       CASE WHEN last_year <> first_year
            THEN pow(last_ton / first_ton, 1.0 / (last_year - first_year)) - 1 END AS cagr
FROM (SELECT state_code, crop_name, min(year) AS first_year, max(year) AS last_year,
             arg_min(production_ton, year) AS first_ton, arg_max(production_ton, year) AS last_ton,
             count(*) AS years_observed
      FROM stg_production GROUP BY ALL)"""

YIELD_ANOMALY = f"""WITH {_MARTS}, {_FACT_CTE}
SELECT year, state_code, crop_name, yield_ton_per_ha, trailing_mean,
       yield_ton_per_ha - trailing_mean AS anomaly,
       CASE WHEN trailing_mean <> 0 THEN (yield_ton_per_ha - trailing_mean) / trailing_mean * 100 END AS anomaly_pct
FROM (SELECT *, avg(yield_ton_per_ha) OVER (PARTITION BY state_code, crop_name ORDER BY year
                ROWS BETWEEN 5 PRECEDING AND 1 PRECEDING) AS trailing_mean
      FROM fct_annual_production)"""

PRODUCTION_ROLLUP = f"""WITH {_MARTS}, {_FACT_CTE}
SELECT 'region_year' AS level, region, year, NULL::BIGINT AS decade, NULL::VARCHAR AS crop_name,
       sum(production_ton) AS production_ton, sum(harvested_area_ha) AS harvested_area_ha, count(*) AS rows
FROM fct_annual_production GROUP BY region, year
UNION ALL
SELECT 'decade_crop', NULL, NULL, decade, crop_name, sum(production_ton), sum(harvested_area_ha), count(*)
FROM fct_annual_production GROUP BY decade, crop_name
UNION ALL
SELECT 'total', NULL, NULL, NULL, NULL, sum(production_ton), sum(harvested_area_ha), count(*)
FROM fct_annual_production"""

SEASON_YEAR_CHECK = f"""WITH {_HARVEST_CTES}
SELECT safra, year_checked, year_positional,
       coalesce(year_checked = year_positional, false) AS agree
FROM (SELECT safra,
        CASE WHEN regexp_full_match(s, '[0-9]{{4}}') THEN CAST(s AS BIGINT)
             WHEN regexp_full_match(s, '[0-9]{{4}}/[0-9]{{2}}') THEN
               (CAST(substr(s,1,4) AS BIGINT) // 100) * 100 + CAST(substr(s,6,2) AS BIGINT)
               + CASE WHEN CAST(substr(s,6,2) AS BIGINT) < CAST(substr(s,1,4) AS BIGINT) % 100 THEN 100 ELSE 0 END
        END AS year_checked,
        (TRY_CAST(substr(safra,1,4) AS BIGINT) // 100) * 100 + TRY_CAST(substr(safra,6,2) AS BIGINT)
          + CASE WHEN TRY_CAST(substr(safra,6,2) AS BIGINT) < TRY_CAST(substr(safra,3,2) AS BIGINT) THEN 100 ELSE 0 END
          AS year_positional
      FROM (SELECT DISTINCT safra, {_strip('safra')} AS s FROM raw_crop_harvest))"""

_OBS = f"""obs AS (SELECT *, {_strip("e->>'CD_ESTACAO'")} AS station_code FROM station_records
        WHERE {_strip("e->>'CD_ESTACAO'")} <> '')"""
_CATALOG_OBS = f"{_STATIONS_CTES}, {_OBS}"

STATION_CATALOG_CURRENT = f"""WITH {_CATALOG_OBS}
SELECT station_code, {_state_from_text("e->>'SG_ESTADO'")} AS state_code,
       e->>'TP_ESTACAO' AS station_type, e->>'CD_SITUACAO' AS status,
       {_num("e->>'VL_LATITUDE'")} AS latitude, {_num("e->>'VL_LONGITUDE'")} AS longitude,
       e->>'DT_INICIO_OPERACAO' AS start_date, e->>'DT_FIM_OPERACAO' AS end_date,
       fetched_at AS seen_at
FROM obs QUALIFY row_number() OVER (PARTITION BY station_code
                                    ORDER BY fetched_at DESC, response_id DESC, pos DESC) = 1"""

STATION_CATALOG_HISTORY = f"""WITH {_CATALOG_OBS},
o AS (SELECT station_code, fetched_at, response_id, pos, e->>'SG_ESTADO' AS sg_estado,
             e->>'TP_ESTACAO' AS tp_estacao, e->>'CD_SITUACAO' AS cd_situacao,
             e->>'DT_FIM_OPERACAO' AS dt_fim_operacao FROM obs),
flagged AS (
  SELECT *, CASE WHEN row_number() OVER w = 1
                   OR sg_estado IS DISTINCT FROM lag(sg_estado) OVER w
                   OR tp_estacao IS DISTINCT FROM lag(tp_estacao) OVER w
                   OR cd_situacao IS DISTINCT FROM lag(cd_situacao) OVER w
                   OR dt_fim_operacao IS DISTINCT FROM lag(dt_fim_operacao) OVER w THEN 1 ELSE 0 END AS new
  FROM o WINDOW w AS (PARTITION BY station_code ORDER BY fetched_at, response_id, pos)),
versions AS (
  SELECT *, CAST(sum(new) OVER (PARTITION BY station_code ORDER BY fetched_at, response_id, pos
                                ROWS UNBOUNDED PRECEDING) AS INT) AS version
  FROM flagged)
SELECT station_code, version, fetched_at AS valid_from,
       lead(fetched_at) OVER (PARTITION BY station_code ORDER BY version) AS valid_to,
       lead(fetched_at) OVER (PARTITION BY station_code ORDER BY version) IS NULL AS is_current,
       sg_estado, tp_estacao, cd_situacao, dt_fim_operacao
FROM versions WHERE new = 1"""

_UPSERT = f"""{_RESP},
ok_history AS (SELECT response_id FROM resp WHERE source = 'history' AND http_status = 200),
parsed AS (
  SELECT {_strip('CD_ESTACAO')} AS station_code, {_date('DT_MEDICAO')} AS reading_date,
         {_hour('HR_MEDICAO')} AS reading_hour,
         CASE WHEN {_num('CHUVA')} >= 0 THEN {_num('CHUVA')} END AS precip_mm,
         {_num('TEM_MAX')} AS temp_max, {_num('TEM_MIN')} AS temp_min, {_num('UMD_MED')} AS humidity,
         ingested_at, response_id, pos
  FROM weather_readings SEMI JOIN ok_history USING (response_id)),
valid AS (SELECT * FROM parsed WHERE station_code IS NOT NULL AND reading_date IS NOT NULL
                                 AND reading_hour IS NOT NULL),
upsert AS (
  SELECT station_code, reading_date, reading_hour, precip_mm, temp_max, temp_min, humidity, ingested_at
  FROM valid QUALIFY row_number() OVER (PARTITION BY station_code, reading_date, reading_hour
                                        ORDER BY ingested_at DESC, response_id DESC, pos DESC) = 1),
daily AS (
  SELECT station_code, reading_date, CAST(sum(CAST(precip_mm AS DECIMAL(30,6))) AS DOUBLE) AS rain_mm, count(*) AS hours,
         max(precip_mm) AS max_hour_mm
  FROM upsert WHERE precip_mm IS NOT NULL GROUP BY ALL)"""

READINGS_UPSERT_LATEST = f"WITH {_UPSERT}\nSELECT * FROM upsert"
STATION_DAILY_RAIN = f"WITH {_UPSERT}\nSELECT * FROM daily"

TEMPERATURE_DAILY_EXTREMES = f"""WITH {_UPSERT}
SELECT station_code, reading_date, max(temp_max) AS t_max, min(temp_min) AS t_min,
       count(*) AS hours, max(temp_max) - min(temp_min) AS amplitude
FROM upsert GROUP BY ALL HAVING count(temp_max) + count(temp_min) > 0"""

READING_COVERAGE = f"""WITH {_UPSERT}
SELECT station_code, CAST(year(reading_date) AS INT) AS year, CAST(month(reading_date) AS INT) AS month,
       count(*) AS hours_read, count(precip_mm) AS hours_rain,
       CAST(24 * day(last_day(min(reading_date))) AS INT) AS hours_in_month,
       count(precip_mm) / (24 * day(last_day(min(reading_date)))) AS coverage
FROM upsert GROUP BY ALL"""

CONFLICTING_READINGS = f"""WITH {_UPSERT},
once AS (SELECT DISTINCT ON (response_id, pos) * FROM valid)
SELECT station_code, reading_date, reading_hour, count(*) AS deliveries,
       count(DISTINCT precip_mm) AS distinct_values, min(precip_mm) AS min_mm, max(precip_mm) AS max_mm,
       arg_max_null(precip_mm, (ingested_at, response_id, pos)) AS latest_mm
FROM once GROUP BY ALL HAVING count(DISTINCT precip_mm) >= 2"""

LATE_READINGS = f"""WITH {_UPSERT},
once AS (SELECT DISTINCT ON (response_id, pos) * FROM valid)
SELECT station_code, CAST(date_trunc('month', timezone('UTC', ingested_at)) AS DATE) AS landing_month,
       count(*) AS readings,
       count(*) FILTER (WHERE epoch(ingested_at) - epoch(reading_date::TIMESTAMP + to_hours(reading_hour)) > 7 * 86400) AS late,
       CAST(floor(max(epoch(ingested_at) - epoch(reading_date::TIMESTAMP + to_hours(reading_hour))) / 3600) AS BIGINT) AS max_lag_hours
FROM once GROUP BY ALL"""

READING_QUALITY_PROFILE = f"""WITH {_RESP},
ok_history AS (SELECT response_id FROM resp WHERE source = 'history' AND http_status = 200),
once AS (SELECT DISTINCT ON (response_id, pos) * FROM weather_readings SEMI JOIN ok_history USING (response_id))
SELECT CD_ESTACAO AS station_code, count(*) AS records,
       count(*) FILTER (WHERE CHUVA IS NULL OR {_strip('CHUVA')} = '') AS rain_missing,
       count(*) FILTER (WHERE contains(CHUVA, ',')) AS rain_comma,
       count(*) FILTER (WHERE NOT (CHUVA IS NULL OR {_strip('CHUVA')} = '') AND {_num('CHUVA')} IS NULL) AS rain_unparseable,
       count(*) FILTER (WHERE {_num('CHUVA')} < 0) AS rain_negative,
       count(*) FILTER (WHERE {_date('DT_MEDICAO')} IS NULL) AS bad_date
FROM once WHERE CD_ESTACAO IS NOT NULL GROUP BY CD_ESTACAO"""

_REGISTER_BODY = f"""{_STATIONS_BODY}, {_OBS},
register AS (
  SELECT station_code, {_state_from_text("e->>'SG_ESTADO'")} AS state_code,
         {_num("e->>'VL_LATITUDE'")} AS latitude, {_num("e->>'VL_LONGITUDE'")} AS longitude,
         e->>'DT_INICIO_OPERACAO' AS start_date, e->>'DT_FIM_OPERACAO' AS end_date
  FROM obs QUALIFY row_number() OVER (PARTITION BY station_code
                                      ORDER BY fetched_at DESC, response_id DESC, pos DESC) = 1)"""

_UPSERT_AND_REGISTER = f"{_UPSERT}, {_REGISTER_BODY}"

STATE_MONTHLY_RAIN = f"""WITH {_UPSERT_AND_REGISTER}
SELECT r.state_code, CAST(year(reading_date) AS INT) AS year, CAST(month(reading_date) AS INT) AS month,
       count(DISTINCT d.station_code) AS stations, count(*) AS station_days,
       avg(rain_mm) AS mean_daily_rain_mm, sum(rain_mm) AS total_rain_mm
FROM daily d JOIN register r USING (station_code) WHERE r.state_code IS NOT NULL GROUP BY ALL"""

STATE_ANNUAL_RAIN = f"""WITH {_UPSERT_AND_REGISTER}
SELECT state_code, year, count(*) AS stations, avg(total) AS mean_station_total_mm, avg(days) AS mean_days
FROM (SELECT r.state_code, d.station_code, CAST(year(reading_date) AS INT) AS year,
             sum(rain_mm) AS total, count(*) AS days
      FROM daily d JOIN register r USING (station_code) WHERE r.state_code IS NOT NULL GROUP BY ALL)
GROUP BY ALL"""

RAIN_EXTREME_DAYS = f"""WITH {_UPSERT_AND_REGISTER}
SELECT * FROM (
  SELECT r.state_code, CAST(year(reading_date) AS INT) AS year, d.station_code, d.reading_date, d.rain_mm,
         CAST(rank() OVER (PARTITION BY r.state_code, year(reading_date) ORDER BY d.rain_mm DESC) AS INT) AS rank
  FROM daily d JOIN register r USING (station_code) WHERE r.state_code IS NOT NULL)
WHERE rank <= 10"""

STATION_ACTIVE_STOCK = f"""WITH {_CATALOG_OBS},
register AS (
  SELECT station_code, {_state_from_text("e->>'SG_ESTADO'")} AS state_code,
         e->>'DT_INICIO_OPERACAO' AS start_date, e->>'DT_FIM_OPERACAO' AS end_date
  FROM obs QUALIFY row_number() OVER (PARTITION BY station_code
                                      ORDER BY fetched_at DESC, response_id DESC, pos DESC) = 1)
SELECT state_code, CAST(y AS INT) AS year, count(*) AS active_stations
FROM register, range(2020, 2025) t(y)
WHERE state_code IS NOT NULL AND {_int4('start_date')} IS NOT NULL AND {_int4('start_date')} <= y
  AND ({_int4('end_date')} IS NULL OR {_int4('end_date')} >= y)
GROUP BY ALL"""

DRY_SPELLS = f"""WITH {_UPSERT},
dry AS (SELECT station_code, reading_date,
               reading_date - CAST(row_number() OVER (PARTITION BY station_code ORDER BY reading_date) AS INT) AS grp
        FROM daily WHERE rain_mm < 1.0),
runs AS (SELECT station_code, min(reading_date) AS start, count(*) AS len FROM dry GROUP BY station_code, grp)
SELECT station_code, CAST(year(start) AS INT) AS year, CAST(max(len) AS INT) AS longest_days,
       arg_min(start, (-len, start)) AS spell_start, count(*) AS spells
FROM runs GROUP BY ALL"""

RAIN_ANOMALY_SCORES = f"""WITH {_UPSERT},
monthly AS (SELECT station_code, CAST(year(reading_date) AS INT) AS year, CAST(month(reading_date) AS INT) AS month,
                   sum(rain_mm) AS total_mm, count(*) AS days FROM daily GROUP BY ALL)
SELECT station_code, year, month, total_mm, days,
       CASE WHEN count(*) OVER w >= 2 AND stddev_samp(total_mm) OVER w <> 0
            THEN (total_mm - avg(total_mm) OVER w) / stddev_samp(total_mm) OVER w END AS z
FROM monthly WINDOW w AS (PARTITION BY station_code, month)"""

ORPHAN_READINGS = f"""WITH {_STATIONS_CTES},
current_history AS (SELECT response_id FROM resp WHERE source = 'history' AND http_status = 200 {_LATEST}),
m AS (SELECT CD_ESTACAO AS cd_estacao, DT_MEDICAO AS measurement_date
      FROM (SELECT DISTINCT ON (response_id, pos) * FROM weather_readings SEMI JOIN current_history USING (response_id)))
SELECT cd_estacao, count(*) AS readings, min(measurement_date) AS first_date, max(measurement_date) AS last_date
FROM m WHERE cd_estacao IS NOT NULL
  AND cd_estacao NOT IN (SELECT cd_estacao FROM raw_weather_station WHERE cd_estacao IS NOT NULL)
GROUP BY cd_estacao"""

READINGS_INGEST_RESUME = f"""WITH {_RESP},
chosen AS (SELECT response_id FROM resp WHERE source = 'history' AND http_status = 200
           AND fetched_at > TIMESTAMPTZ '2024-01-01 00:00:00+00')
SELECT response_id, pos, CD_ESTACAO AS cd_estacao, DT_MEDICAO AS measurement_date, {_num('CHUVA')} AS precip_mm
FROM (SELECT DISTINCT ON (response_id, pos) * FROM weather_readings SEMI JOIN chosen USING (response_id))"""

READINGS_STREAM_INGEST = f"""WITH {_RESP},
chosen AS (SELECT response_id FROM resp WHERE source = 'history' AND http_status = 200)
SELECT response_id, pos, CD_ESTACAO AS cd_estacao, DT_MEDICAO AS measurement_date, {_num('CHUVA')} AS precip_mm
FROM (SELECT DISTINCT ON (response_id, pos) * FROM weather_readings SEMI JOIN chosen USING (response_id))"""

STATISTICS_WIDE = f"""WITH {_STATS_CTES}
SELECT tabela, uf_cod, ano, produto_cod, any_value(uf_nome) AS uf_nome, any_value(produto_nome) AS produto_nome,
       avg(valor) FILTER (WHERE variavel_cod = CASE WHEN tabela = '1613' THEN '2313' ELSE '109' END) AS planted_area,
       avg(valor) FILTER (WHERE variavel_cod = '216') AS harvested_area,
       avg(valor) FILTER (WHERE variavel_cod = '214') AS quantity,
       avg(valor) FILTER (WHERE variavel_cod = '112') AS mean_yield
FROM raw_ibge_pam GROUP BY tabela, uf_cod, ano, produto_cod"""

STATISTICS_YIELD_CHECK = f"""WITH w AS ({STATISTICS_WIDE}),
c AS (SELECT *, CASE WHEN harvested_area <> 0 THEN quantity * 1000 / harvested_area END AS computed_yield FROM w)
SELECT tabela, uf_cod, ano, produto_cod, mean_yield, computed_yield,
       CASE WHEN computed_yield <> 0 THEN (mean_yield - computed_yield) / computed_yield END AS rel_diff,
       abs(CASE WHEN computed_yield <> 0 THEN (mean_yield - computed_yield) / computed_yield END) > 0.05 AS flagged
FROM c"""

CROP_NAME_NORMALIZE = f"""WITH {_STATS_CTES},
names AS (SELECT DISTINCT series AS raw_name FROM harvest_sheet_rows WHERE series IS NOT NULL
          UNION SELECT produto_nome FROM raw_ibge_pam WHERE produto_nome IS NOT NULL),
q AS (SELECT raw_name, lower(raw_name) AS p,
             {_strip("regexp_replace(lower(raw_name), '" + _WS + "*\\(.*?\\)', '', 'g')")} AS q
      FROM names)
SELECT raw_name, coalesce({_crop_prefix('p')}, {_crop_prefix('q')}, q) AS crop_name,
       coalesce({_crop_prefix('p')}, lower(regexp_replace(raw_name, '\\s*\\(.*?\\)', '', 'g'))) AS crop_name_staged
FROM q"""

STATE_CODE_NORMALIZE = f"""WITH {_STATIONS_CTES},
texts AS (SELECT DISTINCT cells[1] AS raw_text FROM harvest_sheet_rows WHERE row_no > 5 AND cells[1] IS NOT NULL
          UNION SELECT sg_estado FROM raw_weather_station WHERE sg_estado IS NOT NULL)
SELECT raw_text, {_state_from_text('raw_text')} AS state_code, {_state_from_text('raw_text')} IS NOT NULL AS valid
FROM texts"""

STATION_CATALOG_QUALITY = f"""WITH {_STATIONS_CTES},
elems AS (SELECT response_id, e, e->>'CD_ESTACAO' AS code,
                 count(*) OVER (PARTITION BY response_id, e->>'CD_ESTACAO') AS dup
          FROM station_records)
SELECT c.response_id, c.url, c.fetched_at,
       count(e.e) AS records,
       count(*) FILTER (WHERE e.e IS NOT NULL AND (e->>'SG_ESTADO' IS NULL OR {_strip("e->>'SG_ESTADO'")} = '')) AS missing_state,
       count(*) FILTER (WHERE length({_strip("e->>'SG_ESTADO'")}) > 2 AND lower({_strip("e->>'SG_ESTADO'")}) IN ({", ".join(repr(n.lower()) for _, n, _ in L.STATES)})) AS state_by_name,
       count(*) FILTER (WHERE e.e IS NOT NULL AND ({_num("e->>'VL_LATITUDE'")} IS NULL OR {_num("e->>'VL_LONGITUDE'")} IS NULL)) AS bad_coords,
       count(*) FILTER (WHERE e.e IS NOT NULL AND (e->>'DT_INICIO_OPERACAO' IS NULL OR length(e->>'DT_INICIO_OPERACAO') < 4
                              OR {_int4("e->>'DT_INICIO_OPERACAO'")} IS NULL)) AS bad_start,
       count(*) FILTER (WHERE code IS NOT NULL AND dup > 1) AS repeated_codes
FROM catalogs c LEFT JOIN elems e USING (response_id)
GROUP BY c.response_id, c.url, c.fetched_at"""

PRODUCTION_MARTS_INCREMENTAL = f"""WITH {_MARTS.replace("api_responses r", "(SELECT * FROM api_responses WHERE fetched_at <= TIMESTAMPTZ '2015-01-01 00:00:00+00') r")},
new AS ({STG_PRODUCTION}),
both_versions AS (
  SELECT coalesce(o.year, n.year) AS year, coalesce(o.crop_name, n.crop_name) AS crop_name,
         coalesce(o.state_code, n.state_code) AS state_code, o.production_ton IS NOT NULL AS was, n.production_ton IS NOT NULL AS stays,
         o.harvested_area_ha AS old_area_ha, n.harvested_area_ha AS new_area_ha,
         o.production_ton AS old_production_ton, n.production_ton AS new_production_ton
  FROM stg_production o FULL JOIN new n ON o.year IS NOT DISTINCT FROM n.year
    AND o.crop_name IS NOT DISTINCT FROM n.crop_name AND o.state_code IS NOT DISTINCT FROM n.state_code)
SELECT year, crop_name, state_code, CASE WHEN NOT was THEN 'added' WHEN NOT stays THEN 'removed' ELSE 'changed' END AS change,
       old_area_ha, new_area_ha, old_production_ton, new_production_ton
FROM both_versions
WHERE NOT was OR NOT stays OR (old_area_ha IS NULL) <> (new_area_ha IS NULL)
   OR abs(old_area_ha - new_area_ha) > 1e-9 * greatest(abs(old_area_ha), abs(new_area_ha))
   OR abs(old_production_ton - new_production_ton) > 1e-9 * greatest(abs(old_production_ton), abs(new_production_ton))"""

LANDING_AUDIT = f"""WITH {_RESP},
expected AS (SELECT CASE source WHEN 'workbook' THEN 'harvest_sheet_rows' ELSE 'weather_readings' END AS table_name, response_id
             FROM resp WHERE http_status = 200 AND (source = 'history' OR source = 'workbook' AND NOT {_HTML})),
found AS (
  SELECT 'harvest_sheet_rows' AS table_name, response_id, count(DISTINCT (sheet, row_no)) AS records, count(*) AS n
  FROM harvest_sheet_rows GROUP BY ALL
  UNION ALL SELECT 'weather_readings', response_id, count(DISTINCT pos), count(*) FROM weather_readings GROUP BY ALL)
SELECT coalesce(e.table_name, f.table_name) AS table_name, coalesce(e.response_id, f.response_id) AS response_id,
       CASE WHEN e.response_id IS NULL THEN 'unexpected' WHEN f.response_id IS NULL THEN 'missing' ELSE 'ok' END AS status,
       coalesce(records, 0) AS records, coalesce(n - records, 0) AS copies
FROM expected e FULL JOIN found f ON e.table_name = f.table_name AND e.response_id = f.response_id"""

STATE_RAIN_AS_OF = f"""WITH {_UPSERT}, {_STATIONS_BODY}, {_OBS},
seen AS (SELECT station_code, fetched_at, response_id, pos, CAST(timezone('UTC', fetched_at) AS DATE) AS day,
                {_state_from_text("e->>'SG_ESTADO'")} AS state_code, coalesce(e->>'CD_SITUACAO', 'Desconhecido') AS status FROM obs),
by_day AS (SELECT * FROM seen QUALIFY row_number() OVER (PARTITION BY station_code, day
                                                        ORDER BY fetched_at DESC, response_id DESC, pos DESC) = 1),
first AS (SELECT * FROM seen QUALIFY row_number() OVER (PARTITION BY station_code ORDER BY fetched_at, response_id, pos) = 1),
placed AS (
  SELECT d.reading_date, d.rain_mm, CASE WHEN b.day IS NULL THEN f.state_code ELSE b.state_code END AS state_code,
         CASE WHEN b.day IS NULL THEN f.status ELSE b.status END AS status
  FROM daily d JOIN first f USING (station_code)
  ASOF LEFT JOIN by_day b ON d.station_code = b.station_code AND d.reading_date >= b.day)
SELECT state_code, status, reading_date, count(*) AS stations, avg(rain_mm) AS mean_rain_mm
FROM placed WHERE state_code IS NOT NULL GROUP BY ALL"""

GROWING_SEASON_WEATHER = f"""WITH {_UPSERT_AND_REGISTER}, temperature AS ({TEMPERATURE_DAILY_EXTREMES}),
rain AS (SELECT station_code, CAST(year(reading_date) + (month(reading_date) >= 7)::INT AS INT) AS year, sum(rain_mm) AS mm
         FROM daily GROUP BY ALL),
warmth AS (SELECT station_code, CAST(year(reading_date) + (month(reading_date) >= 7)::INT AS INT) AS year,
                  sum(greatest((t_max + t_min) / 2 - 10, 0)) AS degree_days
           FROM temperature WHERE t_max IS NOT NULL AND t_min IS NOT NULL GROUP BY ALL)
SELECT state_code, year, count(mm) AS rain_stations, avg(mm) AS mean_rain_mm, count(degree_days) AS warmth_stations,
       avg(degree_days) AS mean_degree_days
FROM rain FULL JOIN warmth USING (station_code, year) JOIN register USING (station_code)
WHERE state_code IS NOT NULL GROUP BY ALL"""

OVERDUE_REQUESTS = f"""WITH {_RESP}
SELECT request_id, source, url, station_code, planned_at + INTERVAL 24 HOUR AS deadline
FROM fetch_requests f
WHERE planned_at + INTERVAL 24 HOUR < (SELECT max(fetched_at) FROM api_responses) AND NOT EXISTS (
  SELECT 1 FROM resp WHERE resp.request_id = f.request_id AND http_status = 200 AND NOT (resp.source = 'workbook' AND {_HTML})
    AND fetched_at BETWEEN planned_at AND planned_at + INTERVAL 24 HOUR)"""

RAIN_EVENTS = f"""WITH {_UPSERT},
wet AS (SELECT station_code, precip_mm, timezone('UTC', reading_date + to_hours(reading_hour)) AS t FROM upsert WHERE precip_mm > 0),
opened AS (SELECT *, coalesce(t - lag(t) OVER w > INTERVAL 6 HOUR, true)::INT AS opens
           FROM wet WINDOW w AS (PARTITION BY station_code ORDER BY t)),
numbered AS (SELECT *, sum(opens) OVER (PARTITION BY station_code ORDER BY t) AS event FROM opened)
SELECT station_code, min(t) AS event_start, max(t) AS event_end, count(*) AS wet_hours, sum(precip_mm) AS rain_mm,
       max(precip_mm) AS peak_mm
FROM numbered GROUP BY station_code, event"""

HARVEST_LATEST_RELEASE = f"""WITH {_HARVEST_CTES}
SELECT produto, uf, safra, response_id, fetched_at AS release_at, area_plantada_mil_ha, produtividade_kg_ha, producao_mil_ton
FROM raw_crop_harvest JOIN books USING (response_id)
QUALIFY rank() OVER (PARTITION BY produto, uf, safra ORDER BY fetched_at DESC, response_id DESC) = 1"""

FORECAST_REVISIONS = f"""WITH {_HARVEST_CTES},
released AS (SELECT produto, uf, safra, response_id, fetched_at, avg(producao_mil_ton) AS ton
             FROM raw_crop_harvest JOIN books USING (response_id) WHERE producao_mil_ton IS NOT NULL GROUP BY ALL),
stepped AS (SELECT *, abs(ton - lag(ton) OVER w) AS step, row_number() OVER w AS n, count(*) OVER (PARTITION BY produto, uf, safra) AS releases
            FROM released WINDOW w AS (PARTITION BY produto, uf, safra ORDER BY fetched_at, response_id))
SELECT produto, uf, safra, any_value(releases) AS releases, max(ton) FILTER (n = 1) AS first_value,
       max(ton) FILTER (n = releases) AS last_value, max(ton) FILTER (n = releases) - max(ton) FILTER (n = 1) AS change,
       coalesce(max(step), 0) AS max_abs_step
FROM stepped GROUP BY produto, uf, safra"""

STATISTICS_VS_HARVEST = f"""WITH crops AS ({CROP_NAME_NORMALIZE}), stats AS ({INGEST_STATISTICS}), harvest AS ({STG_PRODUCTION}),
produced AS (SELECT {_state_from_text('uf_nome')} AS state_code, TRY_CAST(ano AS BIGINT) AS year, crop_name, sum(valor) AS stats_ton
             FROM stats LEFT JOIN crops ON raw_name = produto_nome WHERE variavel_cod = '214' GROUP BY ALL)
SELECT state_code, year, crop_name, stats_ton, production_ton AS harvest_ton, production_ton - stats_ton AS diff,
       production_ton / nullif(stats_ton, 0) AS ratio
FROM produced FULL JOIN harvest USING (state_code, year, crop_name)"""

CLIMATE_PRODUCTION_PANEL = f"""WITH production AS ({FCT_ANNUAL_PRODUCTION}), rain AS ({STATE_ANNUAL_RAIN})
SELECT year, state_code, crop_name, production_ton, yield_ton_per_ha, mean_station_total_mm, stations
FROM production LEFT JOIN rain USING (state_code, year)"""

RAIN_YIELD_CORRELATION = f"""WITH panel AS ({CLIMATE_PRODUCTION_PANEL})
SELECT state_code, crop_name, count(*) AS n,
       CASE WHEN count(*) >= 3 AND min(yield_ton_per_ha) < max(yield_ton_per_ha) AND min(mean_station_total_mm) < max(mean_station_total_mm)
            THEN corr(yield_ton_per_ha, mean_station_total_mm) END AS pearson
FROM panel WHERE yield_ton_per_ha IS NOT NULL AND mean_station_total_mm IS NOT NULL GROUP BY ALL"""

REFERENCE_SQL = {
    "harvest_latest_release": HARVEST_LATEST_RELEASE,
    "forecast_revisions": FORECAST_REVISIONS,
    "statistics_vs_harvest": STATISTICS_VS_HARVEST,
    "production_marts_incremental": PRODUCTION_MARTS_INCREMENTAL,
    "landing_audit": LANDING_AUDIT,
    "state_rain_as_of": STATE_RAIN_AS_OF,
    "growing_season_weather": GROWING_SEASON_WEATHER,
    "overdue_requests": OVERDUE_REQUESTS,
    "rain_events": RAIN_EVENTS,
    "ingest_harvest": INGEST_HARVEST,
    "harvest_ingest_resume": HARVEST_INGEST_RESUME,
    "ingest_weather_stations": INGEST_WEATHER_STATIONS,
    "ingest_weather_readings": INGEST_WEATHER_READINGS,
    "ingest_statistics": INGEST_STATISTICS,
    "payload_screen": PAYLOAD_SCREEN,
    "pending_requests": PENDING_REQUESTS,
    "measurement_requests": MEASUREMENT_REQUESTS,
    "harvest_quarantine": HARVEST_QUARANTINE,
    "season_header_audit": SEASON_HEADER_AUDIT,
    "fetch_outcomes": FETCH_OUTCOMES,
    "stg_production": STG_PRODUCTION,
    "stg_climate_by_state": STG_CLIMATE_BY_STATE,
    "dim_state": DIM_STATE,
    "dim_crop": DIM_CROP,
    "dim_time": DIM_TIME,
    "fct_annual_production": FCT_ANNUAL_PRODUCTION,
    "fct_annual_climate": FCT_ANNUAL_CLIMATE,
    "state_code_normalize": STATE_CODE_NORMALIZE,
    "season_year_check": SEASON_YEAR_CHECK,
    "crop_name_normalize": CROP_NAME_NORMALIZE,
    "yield_ratio": YIELD_RATIO,
    "national_production_share": NATIONAL_PRODUCTION_SHARE,
    "top_states_by_crop": TOP_STATES_BY_CROP,
    "production_rollup": PRODUCTION_ROLLUP,
    "production_consecutive_yoy": PRODUCTION_CONSECUTIVE_YOY,
    "yield_anomaly": YIELD_ANOMALY,
    "production_growth": PRODUCTION_GROWTH,
    "statistics_wide": STATISTICS_WIDE,
    "statistics_yield_check": STATISTICS_YIELD_CHECK,
    "readings_upsert_latest": READINGS_UPSERT_LATEST,
    "station_catalog_current": STATION_CATALOG_CURRENT,
    "station_catalog_history": STATION_CATALOG_HISTORY,
    "station_daily_rain": STATION_DAILY_RAIN,
    "state_monthly_rain": STATE_MONTHLY_RAIN,
    "state_annual_rain": STATE_ANNUAL_RAIN,
    "rain_extreme_days": RAIN_EXTREME_DAYS,
    "dry_spells": DRY_SPELLS,
    "reading_coverage": READING_COVERAGE,
    "late_readings": LATE_READINGS,
    "conflicting_readings": CONFLICTING_READINGS,
    "orphan_readings": ORPHAN_READINGS,
    "station_active_stock": STATION_ACTIVE_STOCK,
    "temperature_daily_extremes": TEMPERATURE_DAILY_EXTREMES,
    "reading_quality_profile": READING_QUALITY_PROFILE,
    "rain_anomaly_scores": RAIN_ANOMALY_SCORES,
    "station_catalog_quality": STATION_CATALOG_QUALITY,
    "readings_ingest_resume": READINGS_INGEST_RESUME,
    "readings_stream_ingest": READINGS_STREAM_INGEST,
    "readings_stream_daily_rain": STATION_DAILY_RAIN,
}
