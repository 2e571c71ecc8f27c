"""Pick the newest row per key without a window over a possibly skewed key.

A window ``row_number() over (partition by key order by ...)`` sends every row of a
key to one task.  A grouped ``max(struct(order..., payload...))`` instead runs a
partial aggregate on the map side, so even a key that holds a third of all rows is
reduced before the shuffle and each task only merges one candidate per partition.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def latest_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[str],
                   payload: Sequence[str] | None = None) -> DataFrame:
    """One row per ``keys``: the row with the greatest ``order`` tuple.

    ``order`` columns are compared left to right, NULLs lowest; ``payload`` columns
    (default: every other column) are carried from the winning row.
    """
    keys, order = list(keys), list(order)
    if payload is None:
        payload = [c for c in df.columns if c not in keys and c not in order]
    carried = [c for c in payload if c not in order]
    fields = [F.col(c).alias(f"_o{i}") for i, c in enumerate(order)] + \
             [F.col(c) for c in carried]
    best = F.max(F.struct(*fields)).alias("_best")
    out = df.groupBy(*keys).agg(best)
    return out.select(*keys, *[F.col(f"_best._o{i}").alias(c) for i, c in enumerate(order)],
                      *[F.col(f"_best.{c}").alias(c) for c in carried])


def latest_ids(df: DataFrame, keys: Sequence[str], order: Sequence[str], id_col: str) -> DataFrame:
    """The ``id_col`` values of the newest row per key, as a one-column DataFrame."""
    chosen = latest_per_key(df.select(*keys, *[c for c in order], *([id_col] if id_col not in order else [])),
                            keys, order, [id_col])
    return chosen.select(id_col)
