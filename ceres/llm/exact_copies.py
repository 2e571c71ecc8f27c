"""Finding texts that are equal but for their white space.

Full texts are put into compressed radix tries whose leaves hold the smallest id and the number
of rows of their text.  Each task first builds a trie of its own documents, so of a text that a
third of all rows share, every task hands on one row.  These go to partitions by length and
content hash, in byte order, and a second trie settles each text's owner.

A trie that outgrows its memory sheds subtrees.  In the first pass their texts meet again later;
in the second, byte order ensures that no text of a shed subtree follows.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ceres.session import checkpoint_dir

SPACE = r"[\x20\x09-\x0D]+"
HELD_BYTES = 64 << 20  # texts in a task's trie
LARGEST = 1_000  # groups that join without a shuffle


class Branch:
    """A place at which the texts below differ, and their subtrees by the byte there (-1: the text ends)."""

    __slots__ = ("place", "below")

    def __init__(self, place: int, below: dict):
        self.place, self.below = place, below


class Leaf:
    """A text, the smallest id of its rows (None: no row has one) and their number."""

    __slots__ = ("text", "first", "rows")

    def __init__(self, text: bytes, first: int | None, rows: int):
        self.text, self.first, self.rows = text, first, rows


def _byte(text: bytes, place: int) -> int:
    return text[place] if place < len(text) else -1


def _difference(a: bytes, b: bytes) -> int:
    """The first place at which two texts differ."""
    low, high = 0, min(len(a), len(b))
    while low < high:
        middle = (low + high + 1) // 2
        if a[low:middle] == b[low:middle]:
            low = middle
        else:
            high = middle - 1
    return low


class Trie:
    """A compressed radix trie of whole texts."""

    def __init__(self):
        self.root: Branch | Leaf | None = None
        self.held = 0

    def insert(self, text: bytes, first: int | None, rows: int) -> None:
        leaf = self.root
        while isinstance(leaf, Branch):  # to the text that is most like this one
            leaf = leaf.below.get(_byte(text, leaf.place)) or next(iter(leaf.below.values()))
        if leaf is not None and leaf.text == text:
            leaf.rows += rows
            leaf.first = min((i for i in (leaf.first, first) if i is not None), default=None)
            return
        self.held += len(text)
        new = Leaf(text, first, rows)
        if leaf is None:
            self.root = new
            return
        place, above, node = _difference(text, leaf.text), None, self.root
        while isinstance(node, Branch) and node.place < place:
            above, node = node, node.below[_byte(text, node.place)]
        if isinstance(node, Branch) and node.place == place:
            node.below[_byte(text, place)] = new
            return
        split = Branch(place, {_byte(leaf.text, place): node, _byte(text, place): new})
        if above is None:
            self.root = split
        else:
            above.below[_byte(text, above.place)] = split

    def shed(self, last: bytes | None = None) -> Iterator[Leaf]:
        """Take out all subtrees but what lies on the way to ``last``."""
        node, out, self.held = self.root, [], len(last or b"")
        if last is None:
            self.root, out = None, [node] if node else []
        while last is not None and isinstance(node, Branch):
            way = _byte(last, node.place)
            out += [node.below.pop(b) for b in list(node.below) if b != way]
            node = node.below[way]
        while out:
            if isinstance(node := out.pop(), Leaf):
                yield node
            else:
                out += node.below.values()


def _owners(batches: Iterator[pd.DataFrame], most: int) -> Iterator[list[Leaf]]:
    """Leaves of a trie of (text, first, rows), shed whenever its texts outgrow ``most`` bytes."""
    trie = Trie()
    for batch in batches:
        for text, first, rows in zip(batch["text"], batch["first"].array, batch["rows"]):
            trie.insert(text, None if pd.isna(first) else int(first), rows)
            if trie.held > most:
                yield list(trie.shed(text))
    yield list(trie.shed())


def text_groups(texts: DataFrame, held_bytes: int = HELD_BYTES) -> DataFrame:
    """(text_sha256, keep_id, group_size) of every text that several rows of (doc_id, text) share."""
    def first_pass(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for leaves in _owners(batches, held_bytes):
            yield pd.DataFrame([(o.text, o.first, o.rows) for o in leaves],
                               columns=["text", "first", "rows"]).astype({"first": "Int64"})

    def second_pass(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for leaves in _owners(batches, held_bytes):
            yield pd.DataFrame([(hashlib.sha256(o.text).hexdigest(), o.first, o.rows) for o in leaves if o.rows > 1],
                               columns=["text_sha256", "keep_id", "group_size"]).astype({"keep_id": "Int64"})

    rows = texts.select(F.col("text").cast("binary").alias("text"), F.col("doc_id").alias("first"), F.lit(1).alias("rows"))
    return (rows.mapInPandas(first_pass, "text binary, first long, rows long")
            .repartition(F.octet_length("text"), F.xxhash64("text")).sortWithinPartitions("text")
            .mapInPandas(second_pass, "text_sha256 string, keep_id long, group_size long"))


def exact_copies(docs: DataFrame) -> DataFrame:
    """(doc_id, keep_id, group_size, kept, text_sha256) for every row of (doc_id, text).

    Texts are equal if they are the same after each run of ASCII white space became one space.
    Of equal texts the row with the smallest id is kept.  A null text counts as empty.  Rows
    without an id are kept only if no equal text has one; rows that share both the text and the
    smallest id cannot be told apart and are all kept.  Other columns are ignored; an empty
    table gives no rows.
    """
    checkpoint_dir(docs.sparkSession)
    texts = docs.select("doc_id", F.regexp_replace(F.coalesce("text", F.lit("")), SPACE, " ").alias("text"))
    groups = text_groups(texts).checkpoint()
    # The largest groups, a fixed number, are matched where the rows are read.  Any other group has
    # less than a thousandth of all rows, so none overloads a task of the join that follows.
    largest = (groups.orderBy(F.desc("group_size"), "text_sha256").limit(LARGEST)
               .select("text_sha256", F.struct("keep_id", "group_size").alias("large")))
    rows = (texts.select("doc_id", F.sha2("text", 256).alias("text_sha256"))
            .join(F.broadcast(largest), "text_sha256", "left"))
    key = F.when(F.col("large").isNull(), F.col("text_sha256")).otherwise(F.coalesce(F.col("doc_id").cast("string"), F.lit("")))
    others = groups.select(F.col("text_sha256").alias("key"), F.struct("keep_id", "group_size").alias("other"))
    group = F.coalesce("large", "other", F.struct(F.col("doc_id").alias("keep_id"), F.lit(1).cast("long").alias("group_size")))
    return (rows.withColumn("key", key).join(others, "key", "left").withColumn("group", group)
            .select("doc_id", "group.keep_id", "group.group_size", F.col("doc_id").eqNullSafe(F.col("group.keep_id")).alias("kept"),
                    "text_sha256"))


def document_exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact copies among all documents, one row per document."""
    return exact_copies(spark.read.parquet(f"{data_dir}/documents.parquet"))
