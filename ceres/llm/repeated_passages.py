"""Removing long passages that occur more than once anywhere in a corpus.

Strings of ``length`` bytes are found by the hash of the stretch they stand in, or else in
run-length indexes (see ``run_index``).  Every string has an anchor: of all parts a third as long, the
one with the smallest hash.  Shorter anchors would bring more unlike texts together, longer
ones would be more in number.  Equal strings have equal anchors at the same place, so only
anchors that occur more than once matter, each with the stretch of text whose strings it
anchors.  Equal stretches are repeats as they stand and are kept once; different ones with one
anchor meet in one index.  Passages found in very many documents thus cost an aggregate, not a
large group.
"""

from __future__ import annotations

import hashlib
import uuid
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ceres.llm.groups import in_cells
from ceres.llm.run_index import long_matches
from ceres.llm.shingles import _BASE, _INVERSE, SLICE_BYTES, _powers, mixed
from ceres.session import scratch_path

SHARD_ROWS = 1_000
_PLACE = np.uint64((1 << 32) - 1)


def anchors(raw: list[bytes], length: int) -> tuple[np.ndarray, ...]:
    """The stretches whose strings share an anchor: (text, start, size, anchor hash, own hash)."""
    part = -(-length // 3)
    data = np.frombuffer(b"".join(raw) + b"\0" * length, dtype=np.uint8)
    ends = np.cumsum([len(r) for r in raw])
    begins = ends - [len(r) for r in raw]
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(data * _powers(_BASE, len(data)), dtype=np.uint64)])
    back = _powers(_INVERSE, len(data))
    grams = mixed((sums[part:] - sums[:-part]) * back[:len(data) - part + 1])
    # the smallest hash in each string, of equal ones the first
    least = grams & ~_PLACE | np.arange(len(grams), dtype=np.uint64)
    reach, window = 1, length - part + 1
    while reach < window:
        step = min(reach, window - reach)
        least = np.minimum(least[:-step], least[step:])
        reach += step
    text = np.searchsorted(ends, np.arange(len(least)), side="right")
    inside = np.flatnonzero(text < len(raw))
    inside = inside[inside + length <= ends[text[inside]]]
    anchor = (least[inside] & _PLACE).astype(np.int64)
    change = np.flatnonzero(np.diff(anchor, prepend=-1))
    start, anchor = inside[change], anchor[change]
    stop = inside[np.append(change[1:], len(inside))[:len(change)] - 1] + length
    own = mixed((sums[stop] - sums[start]) * back[start] + ((anchor - start) * 512 + stop - start).astype(np.uint64))
    return text[start], start - begins[text[start]], stop - start, grams[anchor].view(np.int64), own.view(np.int64)


def _slices(raw: list[bytes]) -> Iterator[tuple[int, list[bytes]]]:
    start = held = 0
    for i, r in enumerate(raw):
        if held and held + len(r) > SLICE_BYTES:
            yield start, raw[start:i]
            start, held = i, 0
        held += len(r)
    yield start, raw[start:]


def _covered(starts: np.ndarray, stops: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The union of ranges as maximal ranges."""
    order = np.argsort(starts, kind="stable")
    starts, stops = starts[order], np.maximum.accumulate(stops[order])
    first = np.concatenate([[True], starts[1:] > stops[:-1]])[:len(starts)]
    return starts[first], stops[np.flatnonzero(np.concatenate([first[1:], [True]])[:len(starts)])]


def repeated_ranges(docs: DataFrame, length: int = 200) -> DataFrame:
    """(id, ranges): for each distinct text, by its xxhash64, the byte ranges to remove.

    A byte is in a range if a string of ``length`` bytes that covers it also starts anywhere
    else, in the same text or another row.  ``ranges`` holds ascending starts and stops in turn.
    """
    texts = docs.select("doc_id", "text", F.xxhash64("text").alias("id"))

    def anchored(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            ids, raw = batch["id"].to_numpy(), [t.encode() for t in batch["text"]]
            for start, some in _slices(raw):
                text, at, size, gram, own = anchors(some, length)
                yield pd.DataFrame({"id": ids[start:start + len(some)][text], "at": at, "size": size,
                                    "gram": gram, "own": own})

    def matched(_: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.drop_duplicates(["gram", "own"], ignore_index=True)
        text, start = long_matches(rows["bytes"].tolist(), length)
        # neighbouring starts make one range
        first = np.flatnonzero((np.diff(text, prepend=-1) != 0) | (np.diff(start, prepend=-1 << 40) != 1))
        last = np.append(first[1:], len(text))[:len(first)] - 1
        return pd.DataFrame({"gram": rows["gram"].to_numpy()[text[first]], "own": rows["own"].to_numpy()[text[first]],
                             "start": start[first], "stop": start[last] + length})

    @F.pandas_udf("array<struct<gram:long,own:long,bytes:binary>>")
    def stretches(text: pd.Series, places: pd.Series) -> pd.Series:
        def cut(text: str | None, places: list | None) -> list:
            if text is None:
                return []
            raw = text.encode()
            return [(p["gram"], p["own"], raw[p["at"]:p["at"] + p["size"]]) for p in places]
        return pd.Series([cut(t, p) for t, p in zip(text, places)])

    # read twice below, and dear to find
    schema, folder = "id long, at int, size int, gram long, own long", scratch_path(docs.sparkSession, f"anchors-{uuid.uuid4()}")
    texts.filter("text is not null").select("id", "text").mapInPandas(anchored, schema).write.parquet(folder)
    found = docs.sparkSession.read.schema(schema).parquet(folder)
    often = found.groupBy("gram").agg(F.count("*").alias("n")).filter("n > 1").select("gram")
    kept = found.join(often, "gram").groupBy("gram", "own", "id", "at", "size").agg(F.count("*").alias("n")).checkpoint()
    kinds = kept.groupBy("gram", "own").agg(F.sum("n").alias("n"), F.min(F.struct("id", "at", "size")).alias("one"))
    several = kinds.groupBy("gram").agg(F.count("*").alias("kinds")).filter("kinds > 1").select("gram")
    unlike = kinds.join(several, "gram").checkpoint()
    shards = -(-unlike.count() // SHARD_ROWS) or 1
    owners = texts.groupBy("id").agg(F.min("doc_id").alias("owner"))
    places = (unlike.groupBy("one.id").agg(F.collect_list(F.struct("gram", "own", "one.at", "one.size")).alias("places"))
              .join(owners, "id"))
    # one row of each text cuts; as a join key the id would need a text shuffle of its own
    cuts = F.col("doc_id").eqNullSafe(F.col("owner"))
    cut = (texts.join(places, "id")
           .select(F.inline(stretches(F.when(cuts, F.col("text")), F.when(cuts, F.col("places"))))))
    dealt = unlike.select("gram", "own", F.expr(f"pmod(gram, {shards})").alias("shard"))
    cells = in_cells(dealt, ["shard"], "own", 2 * SHARD_ROWS).join(cut, ["gram", "own"])
    matches = cells.groupBy("shard", "low", "high").applyInPandas(matched, "gram long, own long, start int, stop int")
    partly = kept.join(matches, ["gram", "own"]).select("id", (F.col("at") + F.col("start")).alias("start"),
                                                         (F.col("at") + F.col("stop")).alias("stop"))
    whole = (kept.join(kinds.filter("n > 1").select("gram", "own"), ["gram", "own"])
             .select("id", F.col("at").alias("start"), (F.col("at") + F.col("size")).alias("stop")))
    return (partly.unionByName(whole).groupBy("id")
            .agg(F.flatten(F.collect_set(F.array("start", "stop"))).alias("ranges")))


def _keep(text: str | None, ranges) -> tuple[bytes, int, int]:
    """What stays of a text, and how many bytes and ranges go."""
    raw = (text or "").encode()
    if ranges is None or not len(ranges):
        return raw, 0, 0
    pairs = np.asarray(ranges, dtype=np.int64).reshape(-1, 2)
    starts, stops = _covered(pairs[:, 0], np.minimum(pairs[:, 1], len(raw)))
    cuts = [0, *np.column_stack([starts, stops]).ravel().tolist(), len(raw)]
    return (b"".join(raw[a:b] for a, b in zip(cuts[::2], cuts[1::2])), int((stops - starts).sum()), len(starts))


def removal_report(docs: DataFrame, length: int = 200) -> DataFrame:
    """(doc_id, n_bytes, n_removed, n_spans, kept_sha256) for every row.

    A null text counts as empty; texts shorter than ``length`` stay as they are.  Repeated rows
    repeat each other, so both lose their text.
    """
    @F.pandas_udf("n_bytes long, n_removed long, n_spans long, kept_sha256 string")
    def report(texts: pd.Series, ranges: pd.Series) -> pd.DataFrame:
        rows = []
        for text, some in zip(texts, ranges):
            kept, removed, spans = _keep(text, some)
            rows.append((len(kept) + removed, removed, spans, hashlib.sha256(kept).hexdigest()))
        return pd.DataFrame(rows, columns=["n_bytes", "n_removed", "n_spans", "kept_sha256"])

    # the same columns as the texts that the ranges come from, so that Spark shuffles them once for both
    return (docs.select("doc_id", "text", F.xxhash64("text").alias("id")).join(repeated_ranges(docs, length), "id", "left")
            .select("doc_id", report("text", "ranges").alias("r")).select("doc_id", "r.*"))


def without_repeats(docs: DataFrame, length: int = 200) -> DataFrame:
    """``docs`` with repeated passages cut from ``text``; characters cut in part go as well."""
    @F.pandas_udf("string")
    def shortened(texts: pd.Series, ranges: pd.Series) -> pd.Series:
        return pd.Series([None if t is None else _keep(t, r)[0].decode(errors="ignore")
                          for t, r in zip(texts, ranges)], dtype=object)

    text: Column = F.when(F.col("ranges").isNull(), F.col("row.text")).otherwise(shortened("row.text", "ranges"))
    rows = docs.select(F.xxhash64("text").alias("id"), F.struct("*").alias("row")).join(repeated_ranges(docs, length), "id", "left")
    return rows.select(*(text.alias(c) if c == "text" else F.col("row")[c].alias(c) for c in docs.columns))


def document_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """What every document loses when passages of 200 bytes that occur elsewhere are removed."""
    return removal_report(spark.read.parquet(f"{data_dir}/documents.parquet"))
