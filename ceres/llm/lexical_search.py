"""Ranking all documents for each item of a stated list by the terms they share.

The search is turned round: the items are few, so their terms make the inverted index, and the
documents stream through it.  A document's terms are counted once and only those that some item
has are kept.  Every task then holds one heap per item with the best documents it has seen, so it
hands on a bounded number of rows, however many documents it reads, and the heaps of all tasks
are merged.

An index holds a bounded number of terms.  Longer lists of items are dealt into blocks, and the
documents stream through one block's index after the other.
"""

from __future__ import annotations

import heapq
import math
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ceres.session import checkpoint_dir

BLOCK_TERMS = 1_000_000  # terms of all items whose index travels to the tasks at once
CELLS = 2_000_000  # scores and postings that a task holds at once
MERGE_PARTS = 64

# ASCII letters and digits and all bytes above ASCII make terms, the others part them; A-Z are lower-cased
_LEVEL = bytes(ord(c.lower()) if (c := chr(b)).isalnum() else 32 for b in range(128)) + bytes(range(128, 256))


def terms(text: str | None) -> list[bytes]:
    """The terms of a text in order; none for a null text."""
    return (text or "").encode().translate(_LEVEL).split()


class Index:
    """Inverted index over items: for the n-th term, which items have it and how often."""

    def __init__(self, items: dict[int | None, Counter]):
        held: dict[bytes, list[tuple[int, int]]] = {}
        for place, counts in enumerate(items.values()):
            for term, times in counts.items():
                held.setdefault(term, []).append((place, times))
        self.ids = list(items)
        self.places = {term: n for n, term in enumerate(held)}
        self.sizes = np.array([len(p) for p in held.values()], dtype=np.int64)
        self.starts = np.cumsum(self.sizes) - self.sizes
        self.items, self.times = np.array([p for some in held.values() for p in some], dtype=np.int64).reshape(-1, 2).T

    def scores(self, owner: np.ndarray, term: np.ndarray, worth: np.ndarray, documents: int) -> np.ndarray:
        """(document, item) sums of ``worth`` over the terms that they share."""
        sizes = self.sizes[term]
        at = np.arange(sizes.sum()) - np.repeat(np.cumsum(sizes) - sizes - self.starts[term], sizes)
        out = np.zeros(documents * len(self.ids), dtype=np.int64)
        np.add.at(out, np.repeat(owner, sizes) * len(self.ids) + self.items[at], np.repeat(worth, sizes) * self.times[at])
        return out.reshape(documents, -1)


class Heaps:
    """The ``most`` best documents of each item; of equal scores the smallest ids, null last."""

    def __init__(self, items: int, most: int):
        self.most, self.heaps, self.least = most, [[] for _ in range(items)], np.ones(items, dtype=np.int64)

    def update(self, ids: list[int | None], scores: np.ndarray) -> None:
        bar = self.least
        if len(scores) > self.most:
            bar = np.maximum(bar, np.partition(scores, -self.most, axis=0)[-self.most])
        for row, item in np.argwhere(scores >= bar):
            heap = self.heaps[item]
            entry = (int(scores[row, item]), (1 << 63) * -2 if ids[row] is None else -ids[row])
            if len(heap) < self.most:
                heapq.heappush(heap, entry)
            else:
                heapq.heappushpop(heap, entry)
            if len(heap) == self.most:
                self.least[item] = heap[0][0]


def _pieces(postings: np.ndarray, items: int) -> Iterator[tuple[int, int]]:
    """Ranges of documents whose scores and postings fit in ``CELLS``, one document at least."""
    start, ends = 0, np.cumsum(postings)
    while start < len(postings):
        held = ends[start - 1] if start else 0
        stop = min(int(np.searchsorted(ends, held + CELLS, side="right")), start + CELLS // items)
        yield start, max(stop, start + 1)
        start = max(stop, start + 1)


def _best(counted: DataFrame, index: Index, most: int) -> DataFrame:
    """Each task's best documents for every item, from counted terms (doc_id, n, terms, times)."""
    documents, words = counted.agg(F.count("*"), F.coalesce(F.sum("n"), F.lit(0))).first()
    weights = np.zeros(len(index.places), dtype=np.int64)
    # one row for each of the index's terms
    for term, holding in counted.select(F.explode("terms").alias("term")).groupBy("term").count().collect():
        weights[term] = math.floor(1000 * math.log((2 * documents + 2) / (2 * holding + 1)))

    def scored(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        heaps = Heaps(len(index.ids), most)
        for batch in batches:
            ids = [None if pd.isna(i) else int(i) for i in batch["doc_id"].array]
            sizes = batch["terms"].str.len().to_numpy(dtype=np.int64)
            term, times = (np.concatenate([*batch[c], np.zeros(0)]).astype(np.int64) for c in ("terms", "times"))
            owner = np.repeat(np.arange(len(batch)), sizes)
            length = 75 + 25 * batch["n"].to_numpy(dtype=np.int64) * documents // words
            worth = weights[term] * (1_000_000_000 * times // (1000 * times + 12 * length[owner]))
            ends = np.concatenate([[0], np.cumsum(sizes)])
            postings = np.diff(np.concatenate([[0], np.cumsum(index.sizes[term])])[ends])
            for start, stop in _pieces(postings, len(index.ids)):
                some = slice(ends[start], ends[stop])
                heaps.update(ids[start:stop], index.scores(owner[some] - start, term[some], worth[some], stop - start))
        rows = [(index.ids[item], None if last < -(1 << 63) else -last, score)
                for item, heap in enumerate(heaps.heaps) for score, last in heap]
        yield pd.DataFrame(rows, columns=["item_id", "doc_id", "score"]).astype({"item_id": "Int64", "doc_id": "Int64"})

    return counted.filter(F.size("terms") > 0).mapInPandas(scored, "item_id long, doc_id long, score long")


def _counted(docs: DataFrame, index: Index) -> DataFrame:
    """(doc_id, n, terms, times): number of terms of each text that has any, and the indexed ones by number."""
    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        known = index.places
        for batch in batches:
            rows = []
            for text in batch["text"]:
                found = terms(text)
                counts = Counter(filter(known.__contains__, found))
                rows.append((len(found), [known[t] for t in counts], list(counts.values())))
            yield pd.DataFrame(rows, columns=["n", "terms", "times"]).assign(doc_id=batch["doc_id"].astype("Int64"))

    return (docs.select("doc_id", "text").mapInPandas(count, "doc_id long, n long, terms array<int>, times array<int>")
            .filter("n > 0"))


def ranked_documents(docs: DataFrame, items: DataFrame, most: int = 20) -> DataFrame:
    """(item_id, rank, doc_id, score): the ``most`` best documents (doc_id, text) for each item (item_id, text).

    A term shared with the item scores the more, the rarer it is among the documents, the more
    often the document has it (with falling returns) and the shorter the document is.  Only
    documents that share a term are ranked, equal scores by ascending ``doc_id``, null last.

    Repeated items count once, and different texts under one item_id (null included) are one
    item with the terms of all.  Every document row is ranked for itself.  Null and empty texts
    have no terms: such documents are never ranked and such items get no rows.  Other columns
    are ignored.
    """
    spark = docs.sparkSession
    checkpoint_dir(spark)
    asked = items.select("item_id", "text").filter("text is not null").distinct()
    size = asked.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = -(-size // (2 * BLOCK_TERMS)) or 1  # a term takes two bytes at least, with the space after it
    found = None
    for block in range(blocks):
        held: dict[int | None, Counter] = {}
        for item_id, text in asked.filter(F.expr(f"pmod(xxhash64(item_id), {blocks})") == block).collect():
            held.setdefault(item_id, Counter()).update(terms(text))
        index = Index({i: held[i] for i in sorted(held, key=lambda i: (i is None, i))} or {None: Counter()})
        best = _best(_counted(docs, index).checkpoint(), index, most)
        found = best if found is None else found.unionByName(best)
    order = [F.desc("score"), F.asc_nulls_last("doc_id")]
    part = F.expr(f"pmod(xxhash64(doc_id), {MERGE_PARTS})")  # the heaps of very many tasks are merged in two steps
    for keys in (["item_id", part], ["item_id"]):
        rank = F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
        found = found.withColumn("rank", rank).filter(F.col("rank") <= most)
    return found.select("item_id", "rank", "doc_id", "score")


def benchmark_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 documents that come closest to each benchmark item."""
    return ranked_documents(spark.read.parquet(f"{data_dir}/documents.parquet"),
                            spark.read.parquet(f"{data_dir}/benchmark.parquet"))
