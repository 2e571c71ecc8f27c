"""Packing tokenized documents into fixed-size training sequences.

Every task reads its documents once and keeps a fixed number of open windows.  Whole windows
of a long document leave at once.  The rest goes into the open window that it fits best; when
it fits none and no further window may be opened, the fullest one is topped up with the
beginning of the piece and leaves.  What stays open at the end of a task is packed again with
the leftovers of many other tasks, level by level, so that padding does not grow with the
documents.  Only leftovers carry token ids between tasks.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterable, Iterator

import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ceres.llm.tokenizer import encoder, read_vocabulary, vocabulary_path
from ceres.session import checkpoint_dir

ID_BYTES = 4
FAN_IN = 256  # leftovers of so many tasks are packed together
PIECES = ("doc_id long, start long, length long, ids_crc32 long, doc_tokens long, "
          "sequence_id long, offset long")
_LEFT = PIECES + ", ids binary, part long"
_ROWS_OUT = 20_000


class Windows:
    """A bounded number of open windows of ``size`` tokens, numbered from ``first`` on."""

    def __init__(self, size: int, most: int, first: int):
        self.size, self.most, self.next = size, most, first
        self.open: list[list] = []  # [tokens held, [(doc_id, start, doc_tokens, ids), ...]]

    def close(self, window: list, keep_ids: bool = False) -> Iterator[tuple]:
        offset = 0
        for doc_id, start, doc_tokens, ids in window[1]:
            length = len(ids) // ID_BYTES
            yield (doc_id, start, length, zlib.crc32(ids), doc_tokens, self.next, offset,
                   ids if keep_ids else None)
            offset += length
        self.next += 1

    def add(self, doc_id: int | None, start: int, doc_tokens: int, ids: bytes) -> Iterator[tuple]:
        """Place a piece; yields the rows of every window that leaves."""
        while ids:
            length = len(ids) // ID_BYTES
            if length >= self.size:
                window, room = [0, []], self.size
            else:
                fits = [w for w in self.open if w[0] + length <= self.size]
                if fits:
                    window = max(fits, key=lambda w: w[0])
                elif len(self.open) < self.most:
                    self.open.append(window := [0, []])
                else:
                    window = max(self.open, key=lambda w: w[0])
                room = min(length, self.size - window[0])
            window[1].append((doc_id, start, doc_tokens, ids[:room * ID_BYTES]))
            window[0] += room
            start, ids = start + room, ids[room * ID_BYTES:]
            if window[0] == self.size:
                self.open = [w for w in self.open if w is not window]
                yield from self.close(window)

    def leave(self, keep_ids: bool) -> Iterator[tuple]:
        """Close what is still open."""
        for window in self.open:
            yield from self.close(window, keep_ids)
        self.open = []


def _frames(rows: Iterable[tuple], part: int) -> Iterator[pd.DataFrame]:
    names = [c.split()[0] for c in _LEFT.split(", ")]
    block = []

    def frame() -> pd.DataFrame:
        out = pd.DataFrame([(*r, part) for r in block], columns=names)
        return out.astype({"doc_id": "Int64"})

    for row in rows:
        block.append(row)
        if len(block) >= _ROWS_OUT:
            yield frame()
            block = []
    if block:
        yield frame()


def pack_documents(docs: DataFrame, vocabulary: str, size: int = 1024, open_windows: int = 32,
                   end_id: int = 0) -> DataFrame:
    """One row per piece: (doc_id, start, length, ids_crc32, doc_tokens, sequence_id, offset).

    A document is its token ids and ``end_id``; a null or empty text is ``end_id`` alone.
    Documents may be cut anywhere, every id lies in exactly one piece, and sequences are filled
    from offset 0 without gaps.  Repeated rows are packed each for itself; other columns are
    ignored; an empty table gives no rows.
    """
    end = end_id.to_bytes(ID_BYTES, "little")

    def pack(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        part = TaskContext.get().partitionId()
        windows, encode = Windows(size, open_windows, part << 32), encoder(vocabulary).ids

        def rows() -> Iterator[tuple]:
            for batch in batches:
                for doc_id, text in zip(batch["doc_id"].array, batch["text"]):
                    ids = encode(text) + end
                    yield from windows.add(None if pd.isna(doc_id) else int(doc_id), 0,
                                           len(ids) // ID_BYTES, ids)
            yield from windows.leave(keep_ids=True)

        yield from _frames(rows(), part)

    checkpoint_dir(docs.sparkSession)
    packed = (docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
              .mapInPandas(pack, _LEFT).checkpoint())
    done, left = packed.filter("ids is null"), packed.filter("ids is not null")
    tasks, level = packed.sparkSession.sparkContext.defaultParallelism, 0
    tasks = max(tasks, packed.rdd.getNumPartitions())
    columns = [c.split()[0] for c in PIECES.split(", ")]
    out = done.select(columns)
    while True:
        level, tasks = level + 1, -(-tasks // FAN_IN)
        merged = _merge(left, size, level, last=tasks == 1)
        if tasks == 1:
            return out.unionByName(merged.select(columns))
        merged = merged.checkpoint()
        out = out.unionByName(merged.filter("ids is null").select(columns))
        left = merged.filter("ids is not null")


def _merge(left: DataFrame, size: int, level: int, last: bool) -> DataFrame:
    """Pack the leftovers of ``FAN_IN`` tasks each with one open window."""

    def pack(key: tuple, pieces: pd.DataFrame) -> pd.DataFrame:
        windows = Windows(size, 1, level << 56 | key[0] << 32)
        pieces = pieces.sort_values(["part", "sequence_id", "offset"])
        rows = [row for doc_id, start, tokens, ids in zip(
                    pieces["doc_id"].array, pieces["start"], pieces["doc_tokens"], pieces["ids"])
                for row in windows.add(None if pd.isna(doc_id) else int(doc_id), start, tokens, ids)]
        rows += windows.leave(keep_ids=not last)
        return pd.concat(_frames(rows, key[0]))

    return left.groupBy(F.expr(f"part div {FAN_IN}").alias("batch")).applyInPandas(pack, _LEFT)


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents packed into sequences of at most 1024 tokens."""
    return pack_documents(spark.read.parquet(f"{data_dir}/documents.parquet"),
                          read_vocabulary(vocabulary_path()))
