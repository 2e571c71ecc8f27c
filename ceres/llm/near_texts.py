"""Similarity join of texts on word shingles: a MinHash LSH forest, then exact Jaccard similarity.

Every text has a MinHash signature, dealt to several trees.  A tree is a prefix trie of its part of
the signatures.  It is cut into subtries at the longest prefix with which a pair at the threshold is
found with the target recall, and each subtrie is sorted by one task.  There texts first meet those
that share all values with them, then their prefixes are shortened value by value, as long as that
brings them to texts outside their candidate class.  Texts that meet join a class if their signatures
agree well enough, and inside a class every pair is compared exactly by its shingles.

Equal texts (by a 64-bit hash) are compared once.  Large nodes and classes are cut into cells, and links are
counted inside a cell, so no list of pairs is ever written.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ceres.llm.groups import for_each_group, in_cells, join_labels, link_counts
from ceres.llm.shingles import multipliers, shingle_sets, signature
from ceres.operators.graph import connected_components
from ceres.session import checkpoint_dir, scratch_path

TREES, DEPTH = 16, 8
RECALL = 0.9995  # of pairs at the threshold
SPREAD = 4  # standard deviations that an estimate from signatures may lie below the truth
CELL_TEXTS = 500


def prefix_length(similarity: float, recall: float = RECALL, trees: int = TREES, depth: int = DEPTH) -> int:
    """The longest prefix at which some tree matches a pair with the target recall."""
    while depth > 1 and 1 - (1 - similarity ** depth) ** trees < recall:
        depth -= 1
    return depth


def subtrie_classes(signatures: np.ndarray, values: np.ndarray, shortest: int, least: float) -> np.ndarray:
    """A class label (the position of one member) for each text of a subtrie.

    ``values`` are the texts' places in the tree.  Two texts meet at the longest prefix that they share, if it has
    ``shortest`` values or more; they join if their signatures agree in at least the share ``least`` of places.
    Texts that others have joined already are not compared again.
    """
    order = np.lexsort(values.T[::-1])
    signatures, values, labels = signatures[order], values[order], np.arange(len(order))
    shared = np.append(0, (values[1:] == values[:-1]).cumprod(axis=1).sum(axis=1))  # with the text before
    child_ends = labels + 1
    for length in range(values.shape[1], shortest - 1, -1):
        edges = np.append(np.flatnonzero(shared < length), len(order))
        ends = np.repeat(edges[1:], np.diff(edges))
        for i in np.flatnonzero(child_ends < ends):
            others = np.arange(child_ends[i], ends[i])
            others = others[labels[others] != labels[i]]
            near = others[(signatures[others] == signatures[i]).mean(axis=1) >= least] if len(others) else others
            if len(near):
                labels[np.isin(labels, labels[near])] = labels[i]
        child_ends = ends
    classes = np.empty_like(order)
    classes[order] = order[labels]
    return classes


def exact_links(sets: list[np.ndarray], copies: np.ndarray, block: np.ndarray,
                similarity: float) -> tuple[np.ndarray, np.ndarray]:
    """Links of each set within a cell, counting copies, and class labels."""
    _, place = np.unique(np.concatenate(sets), return_inverse=True)
    sizes = np.array([len(s) for s in sets])
    starts = np.cumsum(sizes) - sizes
    held = np.zeros(place.max() + 1, dtype=np.int32)
    mixed, labels, links = block.min() != block.max(), np.arange(len(sets)), np.zeros(len(sets), dtype=np.int64)
    for i, (start, size) in enumerate(zip(starts, sizes)):
        own = place[start:start + size]
        held[own] = 1
        common = np.add.reduceat(held[place], starts)
        held[own] = 0
        near = common >= similarity * (sizes + size - common) - 1e-9
        near &= (block != block[i]) if mixed else (np.arange(len(sets)) != i)
        others = np.flatnonzero(near)
        links[i] = copies[others].sum()
        labels = join_labels(labels, np.full(len(others), i), others)
    return links, labels


def near_texts(docs: DataFrame, similarity: float = 0.8, seed: int = 3) -> DataFrame:
    """(doc_id, component_id, n_links, kept) for every row of (doc_id, text).

    Texts are linked if their sets of five-word shingles have at least this Jaccard similarity;
    ``n_links`` counts the other rows linked directly, equal texts among them, and of each
    component the row with the smallest id is kept.  Words are runs of characters other than
    ASCII white space.  Shorter texts are one shingle; texts without words (null, empty, white
    space) link with nothing and are all kept, as are rows without an id.  Rows that share an id
    but not the text have components of their own; of identical rows each counts as a link.
    """
    return _judged(docs, similarity, seed).drop("text_hash")


def _judged(docs: DataFrame, similarity: float, seed: int = 3) -> DataFrame:
    """``near_texts`` with ``text_hash``, which tells apart texts that share an id."""
    spark = docs.sparkSession
    checkpoint_dir(spark)
    seeds, depth = multipliers(TREES * DEPTH, seed), prefix_length(similarity)
    estimate = similarity - SPREAD * (similarity * (1 - similarity) / len(seeds)) ** 0.5

    def signed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            marks = [signature(s, seeds).tobytes() if len(s) else None for s in shingle_sets(batch["text"])]
            yield pd.DataFrame({"doc_id": batch["doc_id"].astype("Int64"), "id": batch["id"], "mark": marks})

    def candidates(rows: dict) -> dict:
        ids, start = rows["id"], DEPTH * rows["tree"][0]
        marks = np.frombuffer(b"".join(rows["mark"]), dtype=np.uint32).reshape(len(ids), -1)
        joined = ids[subtrie_classes(marks, marks[:, start:start + DEPTH], depth, estimate)]
        return {"src": ids[ids != joined], "dst": joined[ids != joined]}

    def linked(_: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        sets = [np.frombuffer(s, dtype=np.uint64) for s in rows["shingles"]]
        links, labels = exact_links(sets, rows["copies"].to_numpy(), rows["block"].to_numpy(), similarity)
        ids = rows["id"].to_numpy()
        return pd.DataFrame({"id": ids, "links": links, "label": ids[labels]})[links > 0]

    @F.pandas_udf("binary")
    def shingled(texts: pd.Series) -> pd.Series:
        return pd.Series([s.tobytes() for s in shingle_sets(texts)])

    keyed = docs.select("doc_id", "text", F.xxhash64("text").alias("id"))
    rows = keyed.mapInPandas(signed, "doc_id long, id long, mark binary").checkpoint()
    texts = (rows.filter("mark is not null and doc_id is not null").groupBy("id")
             .agg(F.min("doc_id").alias("first"), F.count("*").alias("copies"), F.min("mark").alias("mark")).checkpoint())
    nodes = texts.select("id", F.posexplode(F.array(*[
        F.xxhash64(F.substring("mark", 1 + 4 * DEPTH * t, 4 * depth)) for t in range(TREES)])).alias("tree", "node"))
    placed = in_cells(nodes, ["tree", "node"], "id", 2 * CELL_TEXTS).join(texts.select("id", "mark"), "id")
    pairs = for_each_group(placed, ["tree", "node", "low", "high"], candidates, "src long, dst long")
    classes = connected_components(texts, pairs).withColumnRenamed("component", "class")
    members = in_cells(classes, ["class"], "id", CELL_TEXTS).checkpoint()
    chosen = (texts.select("id", F.col("first").alias("doc_id"), "copies")
              .join(members.select("id").distinct(), "id"))
    sets = (keyed.join(chosen, ["id", "doc_id"]).dropDuplicates(["id"])
            .select("id", "copies", shingled("text").alias("shingles")))
    found = (members.join(sets, "id").groupBy("class", "low", "high")
             .applyInPandas(linked, "id long, links long, label long").checkpoint())
    known = link_counts(texts, found)
    return (rows.select("doc_id", F.col("id").alias("text_hash"),
                        F.when(F.expr("mark is not null and doc_id is not null"), F.col("id")).alias("id"))
            .join(known, "id", "left")
            .select("doc_id", "text_hash", F.coalesce("component_id", "doc_id").alias("component_id"),
                    F.coalesce("n_links", F.lit(0)).alias("n_links"))
            .withColumn("kept", F.col("doc_id").eqNullSafe(F.col("component_id"))))


def document_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near duplicates among all documents, one row per document."""
    return near_texts(spark.read.parquet(f"{data_dir}/documents.parquet"))


def first_of_each(docs: DataFrame, similarity: float = 0.8) -> DataFrame:
    """``docs`` with one row of each near-duplicate component; see ``near_texts``.

    Identical rows of (doc_id, text) become one.  Rows without an id all stay, and so do all columns.
    """
    spark, folder = docs.sparkSession, scratch_path(docs.sparkSession, f"verdicts-{uuid.uuid4()}")
    # as a table its size is known, so Spark moves the texts only if there are too many verdicts to send round
    (_judged(docs, similarity).filter("doc_id is not null").groupBy("doc_id", "text_hash")
     .agg(F.first("kept").alias("kept"), F.count("*").alias("n")).filter("not kept or n > 1").write.parquet(folder))
    verdicts = spark.read.schema("doc_id long, text_hash long, kept boolean, n long").parquet(folder)
    rows = docs.select(F.struct("*").alias("row"), F.col("doc_id").cast("long"), F.xxhash64("text").alias("text_hash"))
    stay, again = rows.join(verdicts.filter("not kept"), ["doc_id", "text_hash"], "left_anti"), verdicts.filter("kept")
    if not again.isEmpty():
        repeated = stay.join(again, ["doc_id", "text_hash"], "left_semi").dropDuplicates(["doc_id", "text_hash"])
        stay = stay.join(again, ["doc_id", "text_hash"], "left_anti").unionByName(repeated)
    return stay.select("row.*")
