"""Writing tables: replace, add one load, merge by key.

Tables are Parquet folders under a warehouse root, one folder per layer (``raw``, ``staging``,
``gold``).  Raw tables that grow are partitioned by load: a load is named for the time up to which
it took what had landed, so the table itself says where the next one begins, and a load that was
cut short is simply made again.  Keyed tables are partitioned so that a merge rewrites only the
partitions in which a row changes.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ceres.operators.latest import latest_per_key
from ceres.session import checkpoint_dir

LOAD = "load"  # microseconds since 1970


def table_dir(warehouse: str, layer: str, name: str) -> str:
    return os.path.join(warehouse, layer, name)


def exists(spark: SparkSession, path: str) -> bool:
    jpath = spark._jvm.org.apache.hadoop.fs.Path(path)
    return bool(jpath.getFileSystem(spark._jsc.hadoopConfiguration()).exists(jpath))


def complete(spark: SparkSession, path: str) -> bool:
    """Whether the last ``overwrite`` of the table ended."""
    return exists(spark, os.path.join(path, "_SUCCESS"))


def read(spark: SparkSession, path: str, schema: T.StructType | None = None) -> DataFrame:
    """The table, with just the columns of ``schema`` if one is given."""
    if schema is None:
        return spark.read.parquet(path)
    return spark.read.schema(schema).parquet(path).select(*schema.fieldNames())


def overwrite(df: DataFrame, path: str, load: int | None = None) -> None:
    """Replace the table's contents, as one load if it is given; an empty frame leaves an empty table."""
    if load is None:
        df.write.mode("overwrite").parquet(path)
    else:
        df.withColumn(LOAD, F.lit(load)).write.mode("overwrite").partitionBy(LOAD).parquet(path)


def replace_partitions(df: DataFrame, path: str, column: str) -> None:
    """Replace the partitions that ``df`` has rows for; the others stay as they are."""
    (df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(column).parquet(path))


def loaded_until(spark: SparkSession, path: str) -> int | None:
    """The name of the newest load, None for a table without any."""
    if not exists(spark, path):
        return None
    return spark.read.schema(f"{LOAD} long").parquet(path).agg(F.max(LOAD)).first()[0]


def _content(df: DataFrame) -> tuple:
    """Row count and hash sum: equal for equal rows in any order."""
    return tuple(df.agg(F.count("*"), F.sum(F.xxhash64(*df.columns).cast("decimal(38,0)"))).first())


def overwrite_if_changed(df: DataFrame, path: str) -> bool:
    """Replace a small table unless it has the same rows already; returns whether it was replaced."""
    spark = df.sparkSession
    checkpoint_dir(spark)
    rows = df.checkpoint()
    if complete(spark, path) and _content(read(spark, path, rows.schema)) == _content(rows):
        return False
    overwrite(rows, path)
    return True


def merge_latest(new: DataFrame, path: str, keys: list[str], order: list[str], part: str) -> bool:
    """Merge rows into a table with one row per ``keys``, the greatest ``order`` winning.

    ``part``, a column that follows from the keys, partitions the table; partitions in which no row
    changes are not rewritten.  The rewritten ones are first written to a folder beside the table.
    If the job stops while it replaces them, the next merge does that first.
    Returns whether anything changed.
    """
    spark, staged, schema = new.sparkSession, f"{path}_merged", new.schema
    checkpoint_dir(spark)
    same = [*keys, *order]
    if complete(spark, staged):
        merged = read(spark, staged, schema)
        if not exists(spark, path) or not merged.join(read(spark, path, schema).select(*same), same, "left_anti").isEmpty():
            replace_partitions(merged, path, part)
    changed = latest_per_key(new, keys, order).select(*new.columns)
    if exists(spark, path):
        stored = read(spark, path, schema)
        held = stored.select(*keys, F.struct(*order).alias("_held"))
        changed = (changed.join(held, keys, "left").filter(F.col("_held").isNull() | (F.struct(*order) > F.col("_held")))
                   .select(*new.columns).checkpoint())
        rows = changed.unionByName(stored.join(changed.select(part).distinct(), part, "left_semi"))
    else:
        rows = changed = changed.checkpoint()
    if changed.isEmpty():
        return False
    overwrite(latest_per_key(rows, keys, order).select(*new.columns), staged)
    replace_partitions(read(spark, staged, schema), path, part)
    return True
