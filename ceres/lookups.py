"""Static lookup values of the domain, stated as plain data.

These values must match the published mart definitions exactly: state codes, names
and regions of Brazil's 27 federative units, crop-name prefixes and display labels,
and the statistics tables and variables the ingest accepts.
"""

from __future__ import annotations

# The 27 federative units: code, name (with accents), region.
STATES = [
    ("AC", "Acre", "Norte"),
    ("AL", "Alagoas", "Nordeste"),
    ("AM", "Amazonas", "Norte"),
    ("AP", "Amapá", "Norte"),
    ("BA", "Bahia", "Nordeste"),
    ("CE", "Ceará", "Nordeste"),
    ("DF", "Distrito Federal", "Centro-Oeste"),
    ("ES", "Espírito Santo", "Sudeste"),
    ("GO", "Goiás", "Centro-Oeste"),
    ("MA", "Maranhão", "Nordeste"),
    ("MG", "Minas Gerais", "Sudeste"),
    ("MS", "Mato Grosso do Sul", "Centro-Oeste"),
    ("MT", "Mato Grosso", "Centro-Oeste"),
    ("PA", "Pará", "Norte"),
    ("PB", "Paraíba", "Nordeste"),
    ("PE", "Pernambuco", "Nordeste"),
    ("PI", "Piauí", "Nordeste"),
    ("PR", "Paraná", "Sul"),
    ("RJ", "Rio de Janeiro", "Sudeste"),
    ("RN", "Rio Grande do Norte", "Nordeste"),
    ("RO", "Rondônia", "Norte"),
    ("RR", "Roraima", "Norte"),
    ("RS", "Rio Grande do Sul", "Sul"),
    ("SC", "Santa Catarina", "Sul"),
    ("SE", "Sergipe", "Nordeste"),
    ("SP", "São Paulo", "Sudeste"),
    ("TO", "Tocantins", "Norte"),
]

STATE_CODES = [code for code, _, _ in STATES]
STATE_NAME_BY_CODE = {code: name for code, name, _ in STATES}
REGION_BY_CODE = {code: region for code, _, region in STATES}
# Full names in lower case, as matched by the name-to-code rule (accent-sensitive).
CODE_BY_LOWER_NAME = {name.lower(): code for code, name, _ in STATES}

# Fallback labels of the state dimension.  The region fallback keeps the spelling
# of the published mart ("Desconecido"), unlike the name fallback.
UNKNOWN_STATE_NAME = "Desconhecido"
UNKNOWN_REGION = "Desconecido"

# Crop-name prefixes in matching order, each with its canonical crop name.
CROP_PREFIXES = [
    ("milho", "milho"),
    ("soja", "soja"),
    ("trigo", "trigo"),
    ("algodão", "algodão"),
    ("arroz", "arroz"),
    ("feijão", "feijão"),
    ("sorgo", "sorgo"),
    ("cana", "cana-de-açúcar"),
]

# Display labels of the crop dimension; any other crop is "Desconhecido".
CROP_LABELS = {
    "milho": "Milho",
    "soja": "Soja",
    "trigo": "Trigo",
    "algodão": "Algodão",
    "arroz": "Arroz",
    "feijão": "Feijão",
    "sorgo": "Sorgo",
    "cana-de-açúcar": "Cana-de-Açúcar",
}
UNKNOWN_CROP_LABEL = "Desconhecido"

# Harvest workbook sheets: index and the metric column it fills.
SHEET_METRICS = [
    (0, "area_plantada_mil_ha"),
    (1, "produtividade_kg_ha"),
    (2, "producao_mil_ton"),
]
HEADER_ROW = 5

# Season label inside a sheet header: start year, slash, 2 to 4 digits.
SEASON_PATTERN = r"\d{4}/\d{2,4}"

# Statistics tables accepted by the ingest, with their variable lists and
# classification: 1612 temporary crops, 1613 permanent crops.
STATISTICS_TABLES = {
    "1612": {"variables": "109,216,214,112", "classification": "c81"},
    "1613": {"variables": "2313,216,214,112", "classification": "c82"},
}
# Statistics variables: planted area (109; 2313 area meant for harvest in 1613),
# harvested area (216), quantity produced (214), mean yield (112).
VAR_PLANTED = "109"
VAR_PLANTED_PERMANENT = "2313"
VAR_HARVESTED = "216"
VAR_QUANTITY = "214"
VAR_YIELD = "112"

# Values of the statistics "V" field that mean "no value" (not zero).
STATISTICS_SENTINELS = ["-", "...", "X", ""]

# Station types and status accepted by the climate staging counts.
AUTOMATIC_TYPE = "T"
MANUAL_TYPE = "M"
ACTIVE_STATUS = "Ativa"

# Default date range of station-history requests.
HISTORY_START = "2020-01-01"
HISTORY_END = "2024-12-31"

# Catalog keys of a station record, in output order.
STATION_KEYS = [
    "CD_ESTACAO", "DC_NOME", "SG_ESTADO", "TP_ESTACAO", "VL_LATITUDE", "VL_LONGITUDE",
    "VL_ALTITUDE", "DT_INICIO_OPERACAO", "DT_FIM_OPERACAO", "CD_SITUACAO", "FL_CAPITAL",
    "CD_OSCAR", "CD_DISTRITO", "SG_ENTIDADE", "CD_WSI",
]
# Keys of a statistics record.
STATISTICS_KEYS = ["NC", "NN", "MC", "MN", "V", "D1C", "D1N", "D2C", "D2N", "D3C", "D3N",
                   "D4C", "D4N"]

EARTH_RADIUS_KM = 6371.0
