"""Near-duplicate embeddings: random hyperplanes, exact cosines, connected components.

The signs of a vector's products with random planes make a code in each of several tables.
Vectors that share a code are compared by all their signs first.  Only those with a likely
partner are fetched and compared exactly, in double precision.  A pair is counted in the
first table whose codes agree, so links are counted without listing pairs.  Code length
follows the number of vectors, and the number of tables follows the code length, so that a
pair at the threshold is missed once in ten thousand times.  Equal vectors
(by a 64-bit hash) are compared once.
"""

from __future__ import annotations

import math
import uuid
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ceres.llm.groups import for_each_group, join_labels, link_counts
from ceres.session import checkpoint_dir, scratch_path

MISSED = 1e-4  # chance to miss a pair at the threshold
SPREAD = 4  # standard deviations that the share of equal signs may lie below its expected value
PER_CODE = 16  # vectors a code should hold if they were spread evenly
CELL_ROWS = 2_000
PAIRS_AT_ONCE = 1 << 20


def plan_tables(vectors: int, threshold: float, missed: float = MISSED) -> tuple[int, int]:
    """(bits of a code, number of tables) for a number of vectors."""
    bits = min(31, max(4, math.ceil(math.log2(max(vectors, 1) / PER_CODE))))
    agree = (1 - math.acos(threshold) / math.pi) ** bits
    return bits, math.ceil(math.log(missed) / math.log(1 - agree))


def least_agreement(threshold: float, signs: int) -> float:
    """The cosine that the sign vectors (of 1 and -1) of a pair at the threshold hardly ever fall below."""
    equal = 1 - math.acos(threshold) / math.pi
    return 2 * (equal - SPREAD * math.sqrt(equal * (1 - equal) / signs)) - 1


def plane_signs(vectors: np.ndarray, signs: int, seed: int) -> np.ndarray:
    """On which side of each random plane the vectors lie."""
    return vectors @ np.random.default_rng([seed, vectors.shape[1]]).standard_normal((vectors.shape[1], signs)) > 0


def table_codes(signs: np.ndarray, bits: int) -> np.ndarray:
    """One code per row and table."""
    return (signs.reshape(len(signs), -1, bits) @ (1 << np.arange(bits))).astype(np.int32)


def first_meetings(vectors: np.ndarray, least: float, codes: np.ndarray, table: int,
                   block: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Pairs of a cell, both ways round, with at least this cosine and without a common code in an earlier table."""
    n, mixed = len(vectors), block.min() != block.max()
    unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    step = max(1, PAIRS_AT_ONCE // n)
    for start in range(0, n, step):
        a, b = np.nonzero(unit[start:start + step] @ unit.T >= least)
        a += start
        keep = (block[a] != block[b]) if mixed else (a != b)
        a, b = a[keep], b[keep]
        for earlier in range(table if len(a) else 0):
            keep = codes[a, earlier] != codes[b, earlier]
            a, b = a[keep], b[keep]
        yield a, b


def near_vectors(vectors: DataFrame, threshold: float = 0.95, seed: int = 11) -> DataFrame:
    """(vec_id, n_links, component_id, kept) for every row of (vec_id, embedding).

    Two vectors are linked if their cosine is at least ``threshold``; of each component the
    smallest id is kept.  Vectors that are null, empty or zero, or hold a null or a component
    that is not finite, link with nothing; so do vectors of different lengths.  Equal vectors
    link with each other, repeated rows too.
    """
    checkpoint_dir(vectors.sparkSession)
    finite = ("embedding is not null and size(embedding) > 0 and exists(embedding, x -> x != 0) and "
              "forall(embedding, x -> x is not null and not isnan(x) and abs(x) < double('infinity'))")
    usable = F.coalesce(F.expr(finite), F.lit(False)) & F.col("vec_id").isNotNull()
    keyed = vectors.select("vec_id", "embedding", F.when(usable, F.xxhash64("embedding")).alias("id"))
    distinct = (keyed.filter("id is not null").groupBy("id")
                .agg(F.min("vec_id").alias("first"), F.count("*").alias("copies"),
                     F.min_by("embedding", "vec_id").alias("embedding")).checkpoint())
    bits, tables = plan_tables(distinct.count(), threshold)

    agreement = least_agreement(threshold, bits * tables) - 1e-6

    def signed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for length, rows in batch.groupby(batch["embedding"].map(len)):
                signs = plane_signs(np.stack(rows["embedding"]).astype(float), bits * tables, seed)
                yield pd.DataFrame({"id": rows["id"].to_numpy(), "length": length, "codes": list(table_codes(signs, bits)),
                                    "signs": [s.tobytes() for s in np.packbits(signs, axis=1)]})

    def unpacked(signs: np.ndarray) -> np.ndarray:
        packed = np.frombuffer(b"".join(signs), dtype=np.uint8).reshape(len(signs), -1)
        return np.unpackbits(packed, axis=1, count=bits * tables)

    def likely(rows: dict) -> dict:
        near = np.zeros(len(rows["id"]), dtype=bool)
        if len(near) > 1:
            signs = unpacked(rows["signs"])
            for a, _ in first_meetings(signs * np.float32(2) - 1, agreement, table_codes(signs, bits), rows["table"][0],
                                       rows["block"]):
                near[a] = True
        return {name: values[near] for name, values in rows.items()}

    def linked(rows: dict) -> dict:
        ids, copies, labels = rows["id"], rows["copies"], np.arange(len(rows["id"]))
        links = np.zeros(len(ids), dtype=np.int64)
        for a, b in first_meetings(np.stack(rows["embedding"]).astype(float), threshold,
                                   table_codes(unpacked(rows["signs"]), bits), rows["table"][0], rows["block"]):
            links += np.bincount(a, weights=copies[b], minlength=len(ids)).astype(np.int64)
            labels = join_labels(labels, a, b)
        return {"id": ids[links > 0], "links": links[links > 0], "label": ids[labels][links > 0]}

    codes = distinct.select("id", "embedding").mapInPandas(
        signed, "id long, length int, codes array<int>, signs binary").checkpoint()
    placed = codes.select("id", "length", "signs", F.posexplode("codes").alias("table", "code"))
    keys, folder = ["table", "code", "length"], scratch_path(vectors.sparkSession, f"crowded-{uuid.uuid4()}")
    # as a table its size is known, so Spark moves the signs once unless very many codes are crowded
    (placed.groupBy(*keys).agg(F.ceil(F.count("*") / CELL_ROWS).alias("blocks")).filter("blocks > 1")
     .write.parquet(folder))
    crowded = vectors.sparkSession.read.schema("table int, code int, length int, blocks long").parquet(folder)
    cells = (placed.join(crowded, keys, "left").withColumn("blocks", F.coalesce("blocks", F.lit(1)))
             .withColumn("block", F.expr("pmod(xxhash64(id), blocks)"))
             .withColumn("other", F.explode(F.expr("sequence(0, blocks - 1)")))
             .select("id", "signs", *keys, "block", F.least("block", "other").alias("low"),
                     F.greatest("block", "other").alias("high")))
    keys += ["low", "high"]
    partners = for_each_group(cells, keys, likely, cells.schema)
    found = for_each_group(partners.join(distinct.select("id", "copies", "embedding"), "id"), keys, linked,
                           "id long, links long, label long").checkpoint()
    return (keyed.select("vec_id", "id").join(link_counts(distinct, found), "id", "left")
            .select("vec_id", F.coalesce("n_links", F.lit(0)).alias("n_links"),
                    F.coalesce("component_id", "vec_id").alias("component_id"))
            .withColumn("kept", F.col("vec_id").eqNullSafe(F.col("component_id"))))


def embedding_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Links and components of all embeddings with a cosine of at least 0.95."""
    return near_vectors(spark.read.parquet(f"{data_dir}/embeddings.parquet"))
