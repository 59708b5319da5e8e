"""Case to ruling linkage: per-case metrics, the linked table and its audit.

Ruling parts are aggregated per canonical case id before the join. Count,
min, max, set and boolean aggregates all combine partially inside each task,
so a hot case id with a large share of the lines shrinks to one partial row
per task before the shuffle. The metrics side has one row per id, and the
join relies on adaptive execution to split a skewed case partition.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from legajo import profile
from legajo.functions.dates import whole_days
from legajo.functions.identifiers import with_case_id

METRIC_COLUMNS = (
    "ipp_canonico", "n_resoluciones", "fecha_primera_resolucion", "fecha_ultima_resolucion",
    "categorias_resolucion",
) + tuple(flag for _, flag in profile.OUTCOME_CATEGORIES)

LINK_COLUMNS = (
    "row_id", "ipp_canonico", "tipo_ipp", "n_resoluciones", "tiene_resoluciones",
    "categorias_resolucion", "fecha_primera_resolucion", "fecha_ultima_resolucion",
    "dias_hasta_primera_resolucion", "dias_proceso",
) + tuple(flag for _, flag in profile.OUTCOME_CATEGORIES)


def case_metrics(resolutions: DataFrame) -> DataFrame:
    """Per non-null canonical id: part count, first and last ruling date,
    pipe-joined categories and the seven outcome flags."""
    flags = [F.bool_or(F.col("categoria_resolucion").eqNullSafe(cat)).alias(flag)
             for cat, flag in profile.OUTCOME_CATEGORIES]
    return (resolutions.filter(F.col("ipp_canonico").isNotNull())
            .groupBy("ipp_canonico")
            .agg(F.count(F.lit(1)).alias("n_resoluciones"),
                 F.min("fecha_resolucion").alias("fecha_primera_resolucion"),
                 F.max("fecha_resolucion").alias("fecha_ultima_resolucion"),
                 F.array_join(F.sort_array(F.collect_set("categoria_resolucion")), " | ")
                 .alias("categorias_resolucion"),
                 *flags)
            .select(*METRIC_COLUMNS))


def attach_metrics(cases: DataFrame, metrics: DataFrame) -> DataFrame:
    """Left-join per-id metrics to every case row and derive day lags.

    Unmatched cases get count 0, false flags, an empty category string and
    null dates; the row count of ``cases`` is unchanged because the metrics
    side has one row per id. Cases without an id join on a per-row key that
    no ruling id can equal, so many id-less cases spread over all reducers
    instead of hashing to one.
    """
    keyed = with_case_id(cases, "ipp")
    join_key = F.coalesce(F.col("ipp_canonico"), F.concat(F.lit("\u0000"), F.col("row_id").cast("string")))
    keyed = keyed.withColumn("_join_key", join_key)
    m = metrics.withColumnRenamed("ipp_canonico", "_join_key")
    joined = keyed.join(m, "_join_key", "left").drop("_join_key")
    fills = {flag: F.coalesce(F.col(flag), F.lit(False)) for _, flag in profile.OUTCOME_CATEGORIES}
    fills.update({
        "n_resoluciones": F.coalesce(F.col("n_resoluciones"), F.lit(0)).cast("long"),
        "categorias_resolucion": F.coalesce(F.col("categorias_resolucion"), F.lit("")),
    })
    out = joined.withColumns(fills)
    return out.withColumns({
        "tiene_resoluciones": F.col("n_resoluciones") > 0,
        "dias_hasta_primera_resolucion": whole_days(F.col("fecha_ingreso"), F.col("fecha_primera_resolucion")),
        "dias_proceso": whole_days(F.col("fecha_ingreso"), F.col("fecha_ultima_resolucion")),
    })


def link_audit(linked_cases: DataFrame, resolutions: DataFrame) -> DataFrame:
    """Seven overlap counts between case ids and ruling ids, as one row.

    Both sides are reduced to (id, rows) before a single full outer join, so
    the intersection, both differences and orphan rows come from one pass.
    """
    c = (linked_cases.groupBy("ipp_canonico").agg(F.count(F.lit(1)).alias("c_rows")))
    r = (resolutions.filter(F.col("ipp_canonico").isNotNull())
         .groupBy("ipp_canonico").agg(F.count(F.lit(1)).alias("r_rows")))
    both = c.join(r, "ipp_canonico", "full_outer")
    has_c = F.col("c_rows").isNotNull() & F.col("ipp_canonico").isNotNull()
    has_r = F.col("r_rows").isNotNull()
    return both.agg(
        F.coalesce(F.sum("c_rows"), F.lit(0)).cast("long").alias("n_causas"),
        F.count_if(has_c).cast("long").alias("n_ipp_causas"),
        F.count_if(has_r).cast("long").alias("n_ipp_resoluciones"),
        F.count_if(has_c & has_r).cast("long").alias("n_ipp_comunes"),
        F.count_if(has_c & ~has_r).cast("long").alias("n_solo_causas"),
        F.count_if(has_r & ~has_c).cast("long").alias("n_solo_resoluciones"),
        F.coalesce(F.sum(F.when(has_r & ~has_c, F.col("r_rows"))), F.lit(0)).cast("long")
        .alias("n_filas_huerfanas"),
    )
