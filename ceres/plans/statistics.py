"""Agricultural statistics: the wide table, yield checks and reconciliation with harvest.

The statistics table is long (one row per table, state, variable, year and
product).  ``statistics_wide`` pivots the four variables into columns with a
single grouped pass (conditional averages, no pivot discovery job).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ceres import lookups as L
from ceres.functions.domain import crop_name_normalize, state_code_from_text
from ceres.plans.ingest import build_ingest_statistics
from ceres.plans.marts import build_stg_production
from ceres.sources.landing import Landing

WIDE_KEY = ["tabela", "uf_cod", "ano", "produto_cod"]


def widen(stats: DataFrame) -> DataFrame:
    """One row per (table, state, year, product) with the four variables as columns.

    Planted area is variable 109, or 2313 for table 1613.  Repeated records of a
    variable are averaged over their non-null values.
    """
    var = F.col("variavel_cod")
    planted = F.when(F.col("tabela") == "1613", F.lit(L.VAR_PLANTED_PERMANENT)) \
        .otherwise(F.lit(L.VAR_PLANTED))

    def mean_of(cond):
        return F.avg(F.when(cond, F.col("valor")))

    return stats.groupBy(*WIDE_KEY).agg(
        F.first("uf_nome", ignorenulls=True).alias("uf_nome"),
        F.first("produto_nome", ignorenulls=True).alias("produto_nome"),
        mean_of(var == planted).alias("planted_area"),
        mean_of(var == L.VAR_HARVESTED).alias("harvested_area"),
        mean_of(var == L.VAR_QUANTITY).alias("quantity"),
        mean_of(var == L.VAR_YIELD).alias("mean_yield"),
    )


def build_statistics_wide(landing: Landing) -> DataFrame:
    return widen(build_ingest_statistics(landing))


def statistics_wide(spark: SparkSession, base_dir: str) -> DataFrame:
    """The statistics table with planted and harvested area, quantity and yield as columns."""
    return build_statistics_wide(Landing.at(spark, base_dir))


def yield_check(wide: DataFrame, tolerance: float = 0.05) -> DataFrame:
    """Reported mean yield against quantity * 1000 / harvested area (kg/ha)."""
    area = F.col("harvested_area")
    computed = F.when(area != 0, F.col("quantity") * 1000 / area)
    out = wide.select(*WIDE_KEY, "mean_yield", computed.alias("computed_yield"))
    rel = F.when(F.col("computed_yield") != 0,
                 (F.col("mean_yield") - F.col("computed_yield")) / F.col("computed_yield"))
    out = out.withColumn("rel_diff", rel)
    return out.withColumn("flagged", F.abs(F.col("rel_diff")) > tolerance)


def statistics_yield_check(spark: SparkSession, base_dir: str) -> DataFrame:
    """Flag statistics rows whose mean yield departs from quantity over area."""
    return yield_check(build_statistics_wide(Landing.at(spark, base_dir)))


def reconcile(stats: DataFrame, stg: DataFrame) -> DataFrame:
    """Produced quantity of the statistics table against staged harvest production."""
    key = ["state_code", "year", "crop_name"]
    side = (stats.filter(F.col("variavel_cod") == L.VAR_QUANTITY)
            .select(state_code_from_text("uf_nome").alias("state_code"),
                    F.col("ano").try_cast("long").alias("year"),
                    crop_name_normalize("produto_nome").alias("crop_name"), "valor")
            .groupBy(*key).agg(F.sum("valor").alias("stats_ton")))
    harvest = stg.select(*key, F.col("production_ton").alias("harvest_ton"))
    joined = side.join(harvest, key, "full")
    diff = F.col("harvest_ton") - F.col("stats_ton")
    ratio = F.when(F.col("stats_ton") != 0, F.col("harvest_ton") / F.col("stats_ton"))
    return joined.select(*key, "stats_ton", "harvest_ton", diff.alias("diff"), ratio.alias("ratio"))


def build_statistics_vs_harvest(landing: Landing) -> DataFrame:
    return reconcile(build_ingest_statistics(landing), build_stg_production(landing))


def statistics_vs_harvest(spark: SparkSession, base_dir: str) -> DataFrame:
    """Statistics quantity against staged harvest per state, year and crop."""
    return build_statistics_vs_harvest(Landing.at(spark, base_dir))
