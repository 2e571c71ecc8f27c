"""Column rules on small hand-made values, including odd ones."""

from pyspark.sql import functions as F

from ceres.functions import domain as D
from ceres.functions import text as X


def one_col(spark, values, expr, dtype="string"):
    df = spark.createDataFrame([(v,) for v in values], f"v {dtype}")
    return [r[0] for r in df.select(expr(F.col("v"))).collect()]


def test_ustrip_handles_unicode_whitespace(spark):
    vals = ["  MT ", " sp\t", " GO　", None, "   "]
    assert one_col(spark, vals, X.ustrip) == ["MT", "sp", "GO", None, ""]


def test_parse_decimal_with_comma(spark):
    vals = ["3.14", "-15,789", "100", "N/A", None, "1.234,5", " 3,5 ", "NaN", "inf", "1e999",
            "-9999", "", "1e3", ".5", "+2."]
    got = one_col(spark, vals, X.parse_decimal)
    assert got == [3.14, -15.789, 100.0, None, None, None, 3.5, None, None, None,
                   -9999.0, None, 1000.0, 0.5, 2.0]


def test_parse_decimal_dot_only(spark):
    vals = ["12.5", "1,5", "-", "nan", None]
    assert one_col(spark, vals, lambda c: X.parse_decimal(c, comma_decimal=False)) == \
        [12.5, None, None, None, None]


def test_state_code_from_text(spark):
    vals = ["sp", "  MT ", "Mato Grosso", "GO", "Far Coast", "zz", "Sao Paulo", "SÃO PAULO",
            "", "  ", "mato grosso do sul"]
    assert one_col(spark, vals, D.state_code_from_text) == \
        ["SP", "MT", "MT", "GO", "FAR COAST", "ZZ", "SAO PAULO", "SP", None, None, "MS"]


def test_state_lookups(spark):
    assert one_col(spark, ["SP", "ZZ"], D.state_name) == ["São Paulo", "Desconhecido"]
    assert one_col(spark, ["SP", "ZZ"], D.state_region) == ["Sudeste", "Desconecido"]


def test_season_years(spark):
    vals = ["2023/24", "1999/00", "2023", "spring", None, "2023/23", "2023/2024", " 2023/24 "]
    assert one_col(spark, vals, D.season_year_checked) == \
        [2024, 2000, 2023, None, None, 2023, None, 2024]
    positional = one_col(spark, ["1999/00", "2023/2024", "2023/24", "2023"], D.season_year_positional)
    assert positional == [2000, 2120, 2024, None]


def test_crop_names(spark):
    vals = ["Milho 1ª Safra", "Milho 2ª Safra", "Soja (em grão)", "Feijão", "Café (em grão)",
            "(x) Soja", " Milho 1ª Safra", "(Total) Grãos", "Cana-de-açúcar"]
    assert one_col(spark, vals, D.crop_name_normalize) == \
        ["milho", "milho", "soja", "feijão", "café", "soja", "milho", "grãos", "cana-de-açúcar"]
    assert one_col(spark, vals, D.crop_name_staged) == \
        ["milho", "milho", "soja", "feijão", "café", " soja", " milho 1ª safra", " grãos",
         "cana-de-açúcar"]


def test_crop_label(spark):
    assert one_col(spark, ["cana-de-açúcar", "soja", "Soja", "café"], D.crop_label) == \
        ["Cana-de-Açúcar", "Soja", "Desconhecido", "Desconhecido"]


def test_yields(spark):
    df = spark.createDataFrame([(3000.0, 1000.0), (1000.0, 3000.0), (5.0, 0.0), (None, 1.0),
                                (10.0, -5.0), (2.125, 1.0), (1.005, 1.0)], "p double, a double")
    rows = df.select(D.yield_ratio("p", "a"), D.yield_rounded("p", "a")).collect()
    assert rows[0] == (3.0, 3.0)
    assert abs(rows[1][0] - 1 / 3) < 1e-12 and rows[1][1] == 0.33
    assert rows[2] == (None, None)
    assert rows[3] == (None, None)
    assert rows[4] == (-2.0, None)
    assert rows[5][1] == 2.13
    assert rows[6][1] == 1.0


def test_dates_and_hours(spark):
    dates = one_col(spark, ["2021-02-28", "2021-02-30", "31/12/2022", "2021-1-05", None],
                    X.parse_date_text)
    assert [str(d) if d else None for d in dates] == ["2021-02-28", None, "2022-12-31", None, None]
    assert one_col(spark, ["0000", "1300", "2300", "2400", "130", None, "12:00"], X.parse_hhmm_hour) == \
        [0, 13, 23, None, None, None, None]


def test_int_prefix(spark):
    assert one_col(spark, ["1998-03-15", "n/a", "15/03/1998", "2001", "", None], X.int_prefix) == \
        [1998, None, None, 2001, None, None]
