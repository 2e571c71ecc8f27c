"""Removing lines and sentences that an earlier document already has.

Texts are cut into units at their own marks, so a shared passage gives the same units wherever
it stands.  Equal units have equal digests once case, punctuation and spacing are levelled; the
earliest occurrence of a digest stays and all others go.  Lines are units whatever their length.
Short sentences inside a line count together with their neighbours, so that "Yes." or the "Dr." of
a name stays where only that repeats.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


MIN_CHARS = 25  # letters and digits; a shorter sentence inside a line repeats by chance

_END = re.compile(r"(?:[.!?]+(?=\s)|[。！？]|\n)\s*")
_NOISE = re.compile(r"[\W_]+")


def units(text: str, min_chars: int = MIN_CHARS) -> Iterator[tuple[int, int, str]]:
    """(start, stop, levelled text) of the units of a text, by place.

    Units are all sentences of at least ``min_chars`` characters and all lines that are shorter than
    that.  A shorter sentence of a longer line makes two units, which may overlap others: with as
    many of the sentences after it as give ``min_chars`` characters, and with as many before it.  A run of short
    sentences thus has the same units wherever it was put.
    """
    line, last = [], 0
    for stop in [*(m.end() for m in _END.finditer(text)), len(text)]:
        sentence = text[last:stop]
        line.append((last, stop, _NOISE.sub("", sentence.casefold())))
        if stop == len(text) or "\n" in sentence:
            if len(line) == 1 and len(line[0][2]) >= min_chars:
                yield line[0]
            else:
                yield from _line_units(text, line, min_chars)
            line = []
        last = stop


def _line_units(text: str, line: list[tuple[int, int, str]], min_chars: int) -> Iterator[tuple[int, int, str]]:
    sizes = [len(s) for *_, s in line]
    if sum(sizes) < min_chars:
        start, stop = line[0][0], line[-1][1]
        # a line of marks alone, such as a rule, is known by its marks
        unit = " ".join(s for *_, s in line if s) or "".join(text[start:stop].split())
        if unit:
            yield start, stop, unit
        return
    runs = set()
    for i, size in enumerate(sizes):
        for step, end in ((1, len(line)), (-1, -1)):
            j, held = i, size
            while held < min_chars and j + step != end:
                j += step
                held += sizes[j]
            if held >= min_chars:
                runs.add((min(i, j), max(i, j)))
    for i, j in sorted(runs):
        # the space keeps sentences apart: equal units have equal sentences, so each one's first occurrence stays
        yield line[i][0], line[j][1], " ".join(s for *_, s in line[i:j + 1])


def repeated_units(docs: DataFrame, min_chars: int = MIN_CHARS) -> DataFrame:
    """(id, removed): the units to remove from each text, by ``id``, the hash of doc_id and text.

    ``removed`` holds (start, stop, first_doc_id) in text order: places in the original text, in
    code points, and the first document that has the unit.  Where units overlap, the later one begins where the
    earlier one stops.  Occurrences are ranked by doc_id (null last), then ``id``, then place.
    """
    def digests(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = [(hashlib.blake2b(unit.encode(), digest_size=16).digest(), doc_id, key, start, stop)
                    for doc_id, key, text in zip(batch["rank"], batch["id"], batch["text"])
                    for start, stop, unit in units(text, min_chars)]
            yield pd.DataFrame(rows, columns=["digest", "rank", "id", "start", "stop"])

    last = (1 << 63) - 1
    texts = docs.filter("text is not null").select(F.coalesce("doc_id", F.lit(last)).alias("rank"),
                                                   F.xxhash64("doc_id", "text").alias("id"), "text")
    found = texts.mapInPandas(digests, "digest binary, rank long, id long, start int, stop int")
    # partial minima travel, so a line that a third of all documents share is no large group
    firsts = (found.groupBy("digest").agg(F.min(F.struct("rank", "id", "start")).alias("first"), F.count("*").alias("n"))
              .filter("n > 1").select("digest", "first"))
    later = found.join(firsts, "digest").filter(F.struct("rank", "id", "start") != F.col("first"))
    owner = F.when(F.col("first.rank") != last, F.col("first.rank")).alias("first_doc_id")
    spans = later.groupBy("id").agg(F.sort_array(F.collect_set(F.struct("start", "stop", owner))).alias("removed"))
    # no unit lies inside the one before it, so its neighbour's stop is all a span need know
    apart = F.transform("removed", lambda s, i: F.struct(
        F.greatest(s["start"], F.get("removed", i - 1)["stop"]).alias("start"), s["stop"].alias("stop"),
        s["first_doc_id"].alias("first_doc_id")))
    return spans.select("id", F.filter(apart, lambda s: s["start"] < s["stop"]).alias("removed"))


def without_repeated_units(docs: DataFrame, min_chars: int = MIN_CHARS) -> DataFrame:
    """``docs`` without its repeated units in ``text``, and with ``removed`` (see ``repeated_units``).

    Null texts stay null and lose nothing.  Rows equal in doc_id and text count as one occurrence
    and keep the same text; rows that share only the id are ranked by their hash.  A column
    ``removed`` of the input is replaced, all others stay.
    """
    @F.pandas_udf("string")
    def shortened(texts: pd.Series, removed: pd.Series) -> pd.Series:
        def cut(text: str | None, spans: list) -> str | None:
            if text is None:
                return None
            stops = [0, *(s["stop"] for s in spans)]
            return "".join(text[a:b] for a, b in zip(stops, [*(s["start"] for s in spans), len(text)]))
        return pd.Series([cut(t, s) for t, s in zip(texts, removed)], dtype=object)

    found = repeated_units(docs.select("doc_id", "text"), min_chars)
    rows = docs.select(F.struct("*").alias("row"), F.xxhash64("doc_id", "text").alias("id")).join(found, "id", "left")
    spans = F.coalesce("removed", F.expr("cast(array() as array<struct<start:int,stop:int,first_doc_id:bigint>>)"))
    # Spark evaluates Python functions for every row; a text without repeats need not travel there
    loses = F.col("removed").isNotNull()
    text = F.when(loses, shortened(F.when(loses, F.col("row.text")), spans)).otherwise(F.col("row.text"))
    return rows.select(*(text.alias(c) if c == "text" else F.col("row")[c].alias(c) for c in docs.columns if c != "removed"),
                       spans.alias("removed"))


def document_repeated_units(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document without the lines and sentences that an earlier one has, and what it lost."""
    docs = without_repeated_units(spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text"))
    lost = F.aggregate("removed", F.lit(0), lambda n, s: n + s["stop"] - s["start"])
    return docs.select("doc_id", lost.alias("n_removed"), F.size("removed").alias("n_units"), "removed", "text")
