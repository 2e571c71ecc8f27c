"""Top-n per group with ties."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def top_rank_with_ties(df: DataFrame, group: Sequence[str], value: str, n: int) -> DataFrame:
    """Rows of ``df`` with rank <= n by descending ``value`` within ``group``; adds ``rank``.

    NULL values rank after every non-null value, as in a descending SQL sort.  Spark limits
    each group before its shuffle, so a large group sends few rows to one task.
    """
    w = Window.partitionBy(*group).orderBy(F.col(value).desc_nulls_last())
    return df.withColumn("rank", F.rank().over(w)).filter(F.col("rank") <= n).withColumn(
        "rank", F.col("rank").cast("int"))
