"""Fill-in-the-middle training texts: cut at two line ends and put the middle last.

A model trained on such texts learns to write what stands between a given prefix and suffix.
The lines of a text form an indexable skip list: each lane above the lines has one node for
several nodes below, which knows how many lines and how many code points it spans.  Going down
from the highest lane, the widths passed add up to the place of any line.

Every random choice follows from the document's id, so a rerun cuts alike.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

FAN = 16  # nodes of a lane under one node of the lane above
MARKS = "<[PSM]>"


class Lines:
    """Indexable skip list over the lines of a text, each with its line end."""

    def __init__(self, text: str):
        widths = [len(line) + 1 for line in text.split("\n")]
        widths[-1] -= 1  # what follows the last line end has none
        lane = [(1, width) for width in widths if width]
        self.count, self.lanes = len(lane), [lane]
        while len(lane) > FAN:
            groups = (lane[i:i + FAN] for i in range(0, len(lane), FAN))
            lane = [(sum(lines for lines, _ in g), sum(width for _, width in g)) for g in groups]
            self.lanes.append(lane)

    def place(self, rank: int) -> int:
        """Code points before the line of this rank; all of them for the number of lines."""
        node = passed = 0
        for lane in reversed(self.lanes):
            node *= FAN
            while node < len(lane) and lane[node][0] <= rank:
                rank -= lane[node][0]
                passed += lane[node][1]
                node += 1
        return passed


def _cuts(text: pd.Series, one: pd.Series, other: pd.Series) -> pd.DataFrame:
    """Number of lines, and the places of two cuts whose ranks follow from two random numbers."""
    rows = []
    for t, *draws in zip(text, one, other):
        lines = Lines(t)
        rows.append((lines.count, *map(lines.place, sorted(d % (lines.count + 1) for d in draws))))
    return pd.DataFrame(rows, columns=["n", "low", "high"])


def fill_in_middle(docs: DataFrame, percent: int = 100, suffix_first: int = 50, seed: int = 7) -> DataFrame:
    """(doc_id, n, form, prefix_chars, middle_chars, output) for every row of (doc_id, text).

    ``percent`` of the texts are rearranged, ``suffix_first`` percent of those as
    ``<S>suffix<P>prefix<M>middle`` (form ``spm``), the others as ``<P>prefix<S>suffix<M>middle``
    (``psm``).  Texts that are empty or hold one of the marks stay as they are (``plain``, without
    lengths).  ``n`` is the number of lines.

    A null text counts as empty.  Rows that share an id are cut by the same draws, as are all
    rows without one.  Other columns are ignored; an empty table gives no rows.
    """
    key = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit(""))), 256)
    draws = [F.conv(F.substring("key", 8 * i + 1, 8), 16, 10).cast("long") for i in range(4)]
    plain = (F.col("text") == "") | F.col("text").rlike(MARKS) | (draws[2] % 100 >= percent)
    form = F.when(plain, "plain").when(draws[3] % 100 < suffix_first, "spm").otherwise("psm")
    cuts = F.pandas_udf(_cuts, "n long, low long, high long")
    cut = (docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"), key.alias("key"))
           .select("doc_id", "text", form.alias("form"), cuts("text", draws[0], draws[1]).alias("cut")))
    low, high, one = F.col("cut.low"), F.col("cut.high"), F.lit(1)
    prefix, middle = F.substring("text", one, low), F.substring("text", low + 1, high - low)
    suffix = F.substring("text", high + 1, F.length("text"))
    output = (F.when(F.col("form") == "spm", F.concat(F.lit("<S>"), suffix, F.lit("<P>"), prefix, F.lit("<M>"), middle))
              .when(F.col("form") == "psm", F.concat(F.lit("<P>"), prefix, F.lit("<S>"), suffix, F.lit("<M>"), middle))
              .otherwise(F.col("text")))
    moved = F.col("form") != "plain"
    return cut.select("doc_id", "cut.n", "form", F.when(moved, low).alias("prefix_chars"),
                      F.when(moved, high - low).alias("middle_chars"), output.alias("output"))


def restored(output: str, form: str) -> Column:
    """The text that a rearranged one was made from."""
    parts = F.split(output, MARKS)
    return (F.when(F.col(form) == "spm", F.concat(parts[2], parts[3], parts[1]))
            .when(F.col(form) == "psm", F.concat(parts[1], parts[3], parts[2]))
            .otherwise(F.col(output)))


def document_fill_in_middle(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cuts of all documents, with digests of the rearranged and of the restored texts."""
    made = fill_in_middle(spark.read.parquet(f"{data_dir}/documents.parquet"))
    return made.select("doc_id", "n", "form", "prefix_chars", "middle_chars",
                       F.sha2("output", 256).alias("output_sha256"),
                       F.sha2(restored("output", "form"), 256).alias("restored_sha256"))
