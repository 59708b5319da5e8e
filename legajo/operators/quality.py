"""Run profile and dataset-level quality gates, kept as tables.

Each figure is a global aggregate over a built table; the gate verdicts are
computed from those one-row results with no driver-side loop over data.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from legajo import profile
from legajo.functions.text import unicode_trim


PROFILED_FLAGS = ("tentativa", "agravado_flag", "posible_delito_multiple")


def case_tallies(cases: DataFrame) -> DataFrame:
    """Cases per combination of the profiled flags and the match state: a few rows, however many cases."""
    return cases.groupBy(*PROFILED_FLAGS, "estado_match_ministerio").agg(F.count(F.lit(1)).alias("n"))


def run_profile(intake: DataFrame, not_blank: DataFrame, tallies: DataFrame, ids: DataFrame) -> DataFrame:
    """(metric, value) rows describing the case build stage by stage.

    ``tallies`` comes from ``case_tallies``; ``ids`` has the typed id of every case.
    """
    read = intake.agg(F.count(F.lit(1)).alias("v")).select(F.lit("rows_read").alias("metric"), "v")
    kept_blank = not_blank.agg(F.count(F.lit(1)).alias("v"))
    distinct_ids = ids.agg(F.count_distinct(unicode_trim(F.col("ipp"))).alias("v"))
    stats = tallies.agg(
        F.coalesce(F.sum("n"), F.lit(0)).alias("rows_kept"),
        *[F.coalesce(F.sum(F.when(F.col(c), F.col("n"))), F.lit(0)).alias(c) for c in PROFILED_FLAGS])
    combined = stats.select("*", kept_blank.select("v").scalar().alias("rows_not_blank"),
                            distinct_ids.select("v").scalar().alias("distinct_ipp"))
    metrics = ["rows_not_blank", "rows_kept", "rows_bad_or_early_date", "distinct_ipp",
               "tentativa", "agravado_flag", "posible_delito_multiple"]
    combined = combined.withColumn("rows_bad_or_early_date", F.col("rows_not_blank") - F.col("rows_kept"))
    fixed = combined.select(F.inline(F.array(*[
        F.struct(F.lit(m).alias("metric"), F.col(m).cast("long").alias("value")) for m in metrics])))
    states = (tallies.groupBy("estado_match_ministerio").agg(F.sum("n").alias("value"))
              .select(F.concat(F.lit("status_"), F.col("estado_match_ministerio")).alias("metric"),
                      F.col("value").cast("long")))
    return read.select("metric", F.col("v").cast("long").alias("value")).unionByName(fixed).unionByName(states)


def _counted(rows: DataFrame, count: Column) -> Column:
    """A count as a gate's value; a table without rows gives none."""
    return rows.agg(F.when(F.count(F.lit(1)) > 0, count).cast("double").alias("v")).scalar()


def quality_gates(cases: DataFrame, resolutions: DataFrame, linked: DataFrame,
                  indicators_long: DataFrame) -> DataFrame:
    """(gate, valor, passed) for the dataset-level acceptance thresholds."""
    share = resolutions.agg(
        F.try_divide(F.count_if(F.col("categoria_resolucion") == "sin_match").cast("double"),
                     F.count(F.lit(1)).cast("double")).alias("v")).scalar()
    case_ids = linked.select("ipp_canonico").filter(F.col("ipp_canonico").isNotNull()).distinct()
    ruling_ids = resolutions.select(F.col("ipp_canonico").alias("_r")).filter(F.col("_r").isNotNull()).distinct()
    overlap = (case_ids.join(ruling_ids, case_ids["ipp_canonico"] == ruling_ids["_r"], "left")
               .agg(F.try_divide(F.count_if(F.col("_r").isNotNull()).cast("double"),
                                 F.count(F.lit(1)).cast("double")).alias("v"))).scalar()
    lag = linked.agg(F.median("dias_hasta_primera_resolucion").cast("double").alias("v")).scalar()
    volume = _counted(cases, F.count(F.lit(1)))
    sources = _counted(resolutions, F.count_distinct("fuente_raw"))
    wanted = list(profile.RECONCILED_SLUGS)
    slugs = _counted(indicators_long, F.count_distinct(F.when(F.col("indicador_slug").isin(wanted), F.col("indicador_slug"))))
    rows = [
        ("share_sin_match", share, share < 0.05),
        ("id_overlap", overlap, overlap >= 0.70),
        ("median_first_lag", lag, lag.between(0, 365)),
        ("case_volume", volume, volume.between(1000, 10_000_000)),
        ("sources_present", sources, sources == 3),
        ("slugs_present", slugs, slugs == len(wanted)),
    ]
    spark = cases.sparkSession
    one = spark.range(1)
    return one.select(F.inline(F.array(*[
        F.struct(F.lit(name).alias("gate"), value.cast("double").alias("valor"),
                 F.coalesce(ok, F.lit(False)).alias("passed"))
        for name, value, ok in rows])))
