"""Workbook sheets from CSV texts."""

from ceres.sources.csv_sheets import cells_of, csv_rows


def test_cells_keep_commas_quotes_and_line_breaks():
    text = '\ufeffUF,2001/02\r\n\r\nAC,"1,5"\r\n"a ""b""","x\ny",,é\n'
    assert list(cells_of(text)) == [["UF", "2001/02"], [], ["AC", "1,5"], ['a "b"', "x\ny", None, "é"]]
    assert list(cells_of("x" * 200_000)) == [["x" * 200_000]] and list(cells_of("")) == []


def test_exports_are_read_by_folder(spark, tmp_dir):
    texts = [(3, 0, "UF\n\nAC,1"), (3, 2, "UF"), (4, 0, "PA,2")]
    spark.createDataFrame(texts, "response_id long, sheet int, value string").write.partitionBy("response_id", "sheet").text(f"{tmp_dir}/x")
    series = spark.createDataFrame([(3, "Aveia"), (4, None)], "response_id long, series string")
    rows = sorted(tuple(r) for r in csv_rows(spark, f"{tmp_dir}/x", series).collect())
    assert rows == [(3, "Aveia", 0, 0, ["UF"]), (3, "Aveia", 0, 1, []), (3, "Aveia", 0, 2, ["AC", "1"]), (3, "Aveia", 2, 0, ["UF"]),
                    (4, None, 0, 0, ["PA", "2"])]
