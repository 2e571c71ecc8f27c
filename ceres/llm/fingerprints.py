"""Document fingerprints: Merkle trees over sections and paragraphs.

A text is cut at its own marks: sections at blank lines, paragraphs at line ends, so an edit
changes the digests on one path only.  Each node's digest covers its children's; equal roots mean
equal texts, and where roots differ the differing branches lead to the edited paragraphs.

A fingerprint is written as the root's digest, ``:``, and the paragraphs, with ``/`` between them and
``|`` between sections.  A paragraph is its own short digest and one for each of its words, taken
together with the word after it, by which texts of any length are compared.
"""

from __future__ import annotations

import base64
import hashlib
import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ceres.llm.shingles import mixed, word_hashes

SHORT = 4  # characters of a short digest, 24 bits

_SECTION = re.compile(r".+?(?:\n\s*\n|\Z)", re.S)
_PARAGRAPH = re.compile(r"[^\n]*\n+|[^\n]+")
_WORD = re.compile(r"\S{1,16}")  # scripts without spaces and very long words are cut


def _digest(parts: list[bytes]) -> bytes:
    return hashlib.blake2b(b"".join(parts), digest_size=16).digest()


def _written(numbers: np.ndarray) -> str:
    """24 bits of each number in four characters."""
    return base64.urlsafe_b64encode(numbers.view(np.uint8).reshape(-1, 8)[:, :3].tobytes()).decode()


def fingerprint(text: str) -> str:
    """The fingerprint of a whole text; the empty text has a root without paragraphs."""
    sections = [_PARAGRAPH.findall(s) for s in _SECTION.findall(text)]
    paragraphs = [p for s in sections for p in s]
    hashes, counts = word_hashes([" ".join(_WORD.findall(p)).encode() for p in paragraphs])
    ends = np.cumsum(counts)
    following = np.append(hashes[1:], np.uint64(0))[:len(hashes)]
    following[ends[counts > 0] - 1] = 0
    words = _written(mixed(hashes * np.uint64(3) + following))
    own = [_digest([p.encode()]) for p in paragraphs]
    branches = iter([base64.urlsafe_b64encode(d[:3]).decode() + words[SHORT * (end - n):SHORT * end]
                     for d, n, end in zip(own, counts, ends)])
    nodes = iter(own)
    root = _digest([_digest([next(nodes) for _ in s]) for s in sections]).hex()
    return root + ":" + "|".join("/".join(next(branches) for _ in s) for s in sections)


def _branches(mark: str) -> list[list[str]]:
    return [s.split("/") for s in mark.partition(":")[2].split("|")]


def _words(mark: str) -> tuple[np.ndarray, np.ndarray]:
    """The distinct word digests of a fingerprint and how often each occurs."""
    digests = "".join(p[SHORT:] for s in _branches(mark) for p in s)
    return np.unique(np.frombuffer(digests.encode(), dtype=np.uint32), return_counts=True)


def likeness(a: str, b: str) -> float:
    """Common words (each with the next) over the words of the text that has more; 1 for equal texts."""
    if a == b:
        return 1.0
    (left, times), (right, others) = _words(a), _words(b)
    _, i, j = np.intersect1d(left, right, assume_unique=True, return_indices=True)
    return float(np.minimum(times[i], others[j]).sum() / max(times.sum(), others.sum(), 1))


def changed_paragraphs(a: str, b: str) -> list[tuple[int, int]]:
    """(section, paragraph) of every paragraph of ``b`` that ``a`` does not have at that place."""
    old, new = _branches(a), _branches(b)
    return [(i, j) for i, section in enumerate(new) for j, paragraph in enumerate(section)
            if i >= len(old) or j >= len(old[i]) or old[i][j] != paragraph]


def with_next(docs: DataFrame, per_range: int | None = None) -> tuple[DataFrame, int]:
    """Deal rows into ranges of ascending ``doc_id``, each followed by the next range's first row.

    Adds ``range`` and ``borrowed`` (the row belongs to the next range and only ends this one);
    after the last range comes the first row.  Rows are ordered by doc_id (null first), then
    text.  Every text travels once.
    """
    spark = docs.sparkSession
    ranges = per_range or int(spark.conf.get("spark.sql.shuffle.partitions"))
    key = F.coalesce("doc_id", F.lit(-(1 << 63)))
    cuts = docs.select(F.percentile_approx(key, [i / ranges for i in range(1, ranges)] or [0.5], 1000)).first()[0]
    cuts = np.array(cuts or [], dtype=np.int64)

    def number(bounds: np.ndarray, side: str):
        return F.pandas_udf(lambda keys: pd.Series(np.searchsorted(bounds, keys, side=side)), "long")

    # the smallest id of each range that has rows: one per range reaches the driver
    firsts = np.array(sorted(r[0] for r in docs.select(key.alias("key"))
                             .groupBy(number(cuts, "right")(F.col("key"))).agg(F.min("key").alias("first"))
                             .select("first").collect()), dtype=np.int64)
    last = max(len(firsts) - 1, 0)
    own = (number(firsts, "right")(key) - 1).alias("range")
    before = F.when(F.col("range") == 0, last).otherwise(F.col("range") - 1)
    first = key.isin(firsts.tolist()) if len(firsts) else F.lit(False)
    places = F.when(first, F.array(F.struct(F.col("range"), F.lit(False).alias("borrowed")),
                                   F.struct(before.alias("range"), F.lit(True).alias("borrowed"))))
    places = places.otherwise(F.array(F.struct(F.col("range"), F.lit(False).alias("borrowed"))))
    dealt = docs.select("*", own).withColumn("place", F.explode(places))
    return dealt.select(*docs.columns, "place.range", "place.borrowed"), ranges


def fingerprint_edits(docs: DataFrame) -> DataFrame:
    """Fingerprints of every text and of an edited one, whose last quarter (in code points) is
    replaced by the beginning of the next document in ascending ``doc_id``.

    A null text counts as empty, and a lone document follows itself.  Repeated ids are ordered by
    text.  Other columns are ignored.
    """
    def marks(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held = None  # the row before, waiting for its next document
        for batch in batches:
            rows = []
            for doc_id, text, number, borrowed in zip(batch["doc_id"].array, batch["text"],
                                                      batch["range"], batch["borrowed"]):
                mark = fingerprint(text)
                if held and held[3] == number:
                    before, old, old_mark, _ = held
                    cut = len(old) // 4
                    edited = old[:len(old) - cut] + text[:cut]
                    new_mark = fingerprint(edited)
                    rows.append((before, len(old), hashlib.sha256(edited.encode()).hexdigest(), old_mark,
                                 new_mark, likeness(old_mark, new_mark), likeness(old_mark, mark)))
                held = None if borrowed else (doc_id, text, mark, number)
            yield pd.DataFrame(rows, columns=names).astype({"doc_id": "Int64"})

    schema = ("doc_id long, n_chars long, edited_sha256 string, fingerprint string, "
              "edited_fingerprint string, near_edited double, near_next double")
    names = [c.split()[0] for c in schema.split(", ")]
    texts, ranges = with_next(docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")))
    return (texts.repartition(ranges, "range").sortWithinPartitions("range", "borrowed", "doc_id", "text")
            .mapInPandas(marks, schema))


def document_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprints of all documents, of their edited texts, and how alike they are."""
    return fingerprint_edits(spark.read.parquet(f"{data_dir}/documents.parquet"))
