"""Small tables with odd rows; every text is made up for the tests."""

from pyspark.sql import DataFrame, SparkSession

SCHEMA = ("doc_id long, text string, lang string, source string, n_chars long, part int, size string, copies int, "
          "_id string, _row long, _copies long, _ranges string, _removed string, id string, row string, kept string, "
          "text_hash string, n string, key string")
CLASHING = ("i", 5, 6, "r", "m", "own", "row", "no", "h", "1", "k")  # values of the columns after copies
WORDS = "amber brook cedar dune ember fjord grove heath islet jetty knoll ledge marsh notch orchard pond".split()


def prose(seed: int, n: int) -> str:
    """n words without a short period."""
    return " ".join(WORDS[(seed * 7 + i * i + i // 3 * seed) % 16] + str((i * seed) % 11) for i in range(1, n + 1))


def documents(spark: SparkSession, texts: list) -> DataFrame:
    """Rows (text or (text, source)) with ids from 0 and clashing extra columns."""
    rows = [t if isinstance(t, tuple) else (t, "a") for t in texts]
    return spark.createDataFrame([(i, t, "en", s, None, 3, "x", 9, *CLASHING) for i, (t, s) in enumerate(rows)], SCHEMA)


def odd_documents(spark: SparkSession) -> DataFrame:
    """Nulls in every column, empty and very long texts, repeated rows and ids."""
    rows = [(1, prose(1, 40), "en", "a", 5, 1, "x", 1)] * 3 + [
        (1, prose(2, 40), "en", "b", 5, 1, "x", 1), (2, "", "en", "a", 0, 1, "x", 1),
        (3, None, None, None, None, None, None, None), (None, prose(3, 30), None, None, None, 2, "y", 1),
        (4, " \n\t ", "de", "b", 4, 1, "x", 1), (5, prose(4, 60_000), "en", "a", 9, 1, "x", 1),
        (6, "é漢😀<|endoftext|>" * 30, "fr", "b", 9, 1, "x", 1), (7, "z" * 5_000, "en", "c", 9, 1, "x", 1)]
    return spark.createDataFrame([(*r, *CLASHING) for r in rows], SCHEMA)
