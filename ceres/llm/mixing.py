"""Mixing sources to target weights by dependent rounding.

Every source gets a share of the mix by its weight, at most a set number of times its own
size.  A document should then appear ``target / source size`` times, which is rarely a whole
number.  Pivotal rounding takes two documents with fractional copies and moves words from one
to the other, in a random direction that keeps both expectations, until one of them is whole.
The words taken from the source do not change, so the mix meets its target but for the last
fractional document, whose error a few smaller ones make up for.  Documents are paired inside groups, and what each group leaves is paired
again in a tree with a fixed fan-in.

The random choices follow from the document ids, so another run, or another partitioning of
the same table, takes the same documents.
"""

from __future__ import annotations

import random
from collections.abc import Sequence

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ceres.session import checkpoint_dir

WORD = r"[^\x20\x09-\x0D]+"
GROUP_ROWS = 20_000
FAN_IN = 64
CHANGE = 8  # the smallest fractional documents of a group wait for the next level
_EXACT = 1e-9


def word_count(text: Column) -> Column:
    """Runs of characters other than ASCII white space; 0 for a null text."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def share(sizes: Sequence[int], weights: Sequence[float], total: float, most: float) -> list[float]:
    """Split ``total`` by weight; no share exceeds ``most`` times its size, and what lies above
    is shared again by weight among the others."""
    shares, free = [0.0] * len(sizes), [i for i, s in enumerate(sizes) if s > 0]
    while free:
        unit = total / sum(weights[i] for i in free)
        full = [i for i in free if unit * weights[i] > most * sizes[i]]
        for i in full or free:
            shares[i] = float(most) * sizes[i] if full else unit * weights[i]
            total -= shares[i]
        free = [i for i in free if i not in full] if full else []
    return shares


def _settle(size: list[int], part: list[float], before: list[float]) -> None:
    """Turn round single choices while that brings the words taken nearer to those ``before``.

    The last fractional document may be a large one, and its choice alone far off the target.
    """
    free = [i for i, p in enumerate(before) if _EXACT < p < 1 - _EXACT]
    over = sum(size[i] * (part[i] - before[i]) for i in free)
    while True:
        turned, i = min((abs(over + size[i] * (1 - 2 * part[i])), i) for i in free)
        if turned >= abs(over) - _EXACT:
            return
        over += size[i] * (1 - 2 * part[i])
        part[i] = 1 - part[i]


def _round(docs: pd.DataFrame, seed: str, last: bool) -> pd.DataFrame:
    """Make the copies of one source's documents whole, but for the few left to the next level."""
    docs = docs.sort_values(["size", "doc_id", "row"], ascending=[False, True, True], ignore_index=True)
    size, part, copies = (docs[c].tolist() for c in ("size", "part", "copies"))
    before, chance = part.copy(), random.Random(seed)
    end = len(docs) if last else max(0, len(docs) - CHANGE)
    open_ = None
    for i in range(end):
        if not _EXACT < part[i] < 1 - _EXACT:
            continue
        if open_ is None:
            open_ = i
            continue
        a, b = size[open_], size[i]
        up = min((1 - part[open_]) * a, part[i] * b)    # words that may move from i to open_
        down = min(part[open_] * a, (1 - part[i]) * b)  # and back
        moved = up if chance.random() * (up + down) < down else -down
        part[open_] += moved / a
        part[i] -= moved / b
        open_ = next((j for j in (open_, i) if _EXACT < part[j] < 1 - _EXACT), None)
    if last and open_ is not None:
        part[open_] = float(chance.random() < part[open_])
        _settle(size, part, before)
    for i, p in enumerate(part):
        if not _EXACT < p < 1 - _EXACT:
            copies[i], part[i] = copies[i] + round(p), 0.0
    return docs.assign(part=part, copies=copies)


def mix(docs: DataFrame, weights: Sequence[float] = (3, 1, 2), total: float = 1.5, most: int = 2,
        seed: int = 7) -> DataFrame:
    """(doc_id, source, row, size, source_size, target, copies): how often the mix takes each row.

    Sources in code point order, null last, take the weights in turn and share ``total`` times
    all words.  ``row`` tells rows with one doc_id apart.  Texts without words (null, empty,
    white space) get no copies.  One row per source passes through the driver: a mix states a
    weight for each source, so there are few.
    """
    spark = docs.sparkSession
    checkpoint_dir(spark)
    sized = docs.select("doc_id", "source", word_count(F.col("text")).alias("size"),
                        F.xxhash64("doc_id", "source", "text").alias("row")).checkpoint()
    sources = sized.groupBy("source").agg(F.sum("size").alias("source_size"),
                                          F.count("*").alias("n")).collect()
    sources.sort(key=lambda s: (s["source"] is None, (s["source"] or "").encode("utf-32-be")))
    sizes = [s["source_size"] for s in sources]
    targets = share(sizes, [weights[i % len(weights)] for i in range(len(sizes))],
                    total * sum(sizes), most)
    plan = spark.createDataFrame(
        [(s["source"], s["source_size"], t, min(t / s["source_size"], float(most)) if t else 0.0,
          -(-s["n"] // GROUP_ROWS)) for s, t in zip(sources, targets)],
        "source string, source_size long, target double, rate double, groups long")
    rated = (sized.join(F.broadcast(plan), sized["source"].eqNullSafe(plan["source"]))
             .select("doc_id", sized["source"], "row", "size", "source_size", "target",
                     F.when(F.col("size") > 0, F.floor("rate")).otherwise(0).alias("copies"),
                     F.when(F.col("size") > 0, F.col("rate") - F.floor("rate")).otherwise(0.0).alias("part"),
                     F.expr("pmod(xxhash64(doc_id, row), greatest(groups, 1))").alias("batch")))
    groups, schema = max([-(-s["n"] // GROUP_ROWS) for s in sources], default=1), rated.schema
    done = None
    while True:
        last = groups <= 1
        rounded = rated.groupBy("source", "batch").applyInPandas(_rounding(seed, groups, last), schema)
        if last:
            return (rounded if done is None else done.unionByName(rounded)).drop("part", "batch")
        rounded = rounded.checkpoint()
        whole = rounded.filter("part = 0")
        done = whole if done is None else done.unionByName(whole)
        groups = -(-groups // FAN_IN)
        rated = rounded.filter("part > 0").withColumn("batch", F.expr(f"batch div {FAN_IN}"))


def _rounding(seed: int, level: int, last: bool):
    return lambda key, docs: _round(docs, f"{seed} {level} {key[0]} {key[1]}", last)


def mixed_texts(docs: DataFrame, **options) -> DataFrame:
    """``docs`` with every row as often as the mix takes it; see ``mix`` for the options.

    Identical rows all appear equally often, rounded up.
    """
    taken = (mix(docs, **options).groupBy("row")
             .agg(F.ceil(F.sum("copies") / F.count("*")).alias("copies")).filter("copies > 0"))
    return (docs.select(F.struct("*").alias("doc"), F.xxhash64("doc_id", "source", "text").alias("row")).join(taken, "row")
            .select("doc", F.explode(F.expr("sequence(1, copies)"))).select("doc.*"))


def mixed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words that a mix of 150% of all documents takes from each document."""
    mixed = mix(spark.read.parquet(f"{data_dir}/documents.parquet"))
    return mixed.select("doc_id", "size", "source_size", "target",
                        (F.col("size") * F.col("copies")).alias("taken"), "source", "copies")
