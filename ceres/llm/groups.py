"""Comparing all members of a group without giving a large group to one task."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ceres.operators.graph import connected_components


def in_cells(rows: DataFrame, keys: list[str], member: str, most: int) -> DataFrame:
    """Cut groups into blocks of about ``most`` members; every pair of blocks is a cell.

    Adds ``block`` (the row's own), ``low`` and ``high`` (the cell's two blocks); a row appears
    once in each cell of its block, and two rows meet in exactly one cell when those of a
    mixed cell are compared across its blocks only.  Groups of one are left out.
    """
    sizes = rows.groupBy(*keys).agg(F.count("*").alias("_n")).filter("_n > 1")
    return (rows.join(sizes, keys).withColumn("_blocks", F.ceil(F.col("_n") / most))
            .withColumn("block", F.expr(f"pmod(xxhash64({member}), _blocks)"))
            .withColumn("_other", F.explode(F.expr("sequence(0, _blocks - 1)")))
            .withColumn("low", F.least("block", "_other")).withColumn("high", F.greatest("block", "_other"))
            .drop("_n", "_blocks", "_other"))


def link_counts(distinct: DataFrame, found: DataFrame) -> DataFrame:
    """(id, component_id, n_links) of distinct items (id, first, copies), where ``first`` is the
    smallest public id of an item's copies, from cell results (id, links, label)."""
    classes = connected_components(distinct, found.select(F.col("id").alias("src"), F.col("label").alias("dst")))
    items = distinct.select("id", "first", "copies").join(classes, "id")
    return (items.join(items.groupBy("component").agg(F.min("first").alias("component_id")), "component")
            .join(found.groupBy("id").agg(F.sum("links").alias("links")), "id", "left")
            .select("id", "component_id", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links")))


def join_labels(labels: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Merge the classes of the linked positions ``a`` and ``b``; a class is labelled by its
    smallest position."""
    while (labels[a] != labels[b]).any():
        low, high = np.minimum(labels[a], labels[b]), np.maximum(labels[a], labels[b])
        target = np.arange(len(labels))
        np.minimum.at(target, high, low)
        while (target[target] != target).any():
            target = target[target]
        labels = target[labels]
    return labels


def for_each_group(rows: DataFrame, keys: list[str], work: Callable[[dict], dict],
                   schema: str | StructType) -> DataFrame:
    """``applyInPandas`` for very many small groups.

    ``work`` takes the columns of one group as arrays and returns those of its result.  A task reads its groups
    one after the other from Arrow batches, so that no group costs a batch of its own.  Keys must not be null.
    """

    def results(frame: pd.DataFrame, edges: np.ndarray) -> pd.DataFrame:
        columns = {name: frame[name].to_numpy() for name in frame}
        found = [work({name: values[a:b] for name, values in columns.items()}) for a, b in zip(edges, edges[1:])]
        return pd.DataFrame({name: np.concatenate([f[name] for f in found]) for name in found[0]})

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held = None
        for batch in batches:
            held = batch if held is None else pd.concat([held, batch], ignore_index=True)
            begins = np.append(True, (held[keys].to_numpy()[1:] != held[keys].to_numpy()[:-1]).any(axis=1))
            edges = np.flatnonzero(begins[:len(held)])
            if len(edges) > 1:  # the last group may go on in the next batch
                yield results(held, edges)
                held = held[edges[-1]:]
        if held is not None and len(held):
            yield results(held, np.array([0, len(held)]))

    return rows.repartition(*keys).sortWithinPartitions(*keys).mapInPandas(read, schema)
