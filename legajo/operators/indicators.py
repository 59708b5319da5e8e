"""Official monthly indicators: tidy long rows, slugs, the wide pivot, ratios.

The indicator table grows only with courts and months, yet every step is a
plain aggregate keyed by court and month, so it scales with the table.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from legajo import profile
from legajo.functions.dates import month_start_ts
from legajo.functions.text import fold_accents, slugify, unicode_trim


def indicator_slugs(indicators: DataFrame) -> DataFrame:
    return indicators.select("row_id", slugify(F.col("indicador")).alias("indicador_slug"))


def normalize_indicators(indicators: DataFrame) -> DataFrame:
    """Trim labels, fold the dimension, add the slug, NaN to null; rows
    without a year or month drop out. Repeated rows stay."""
    v = F.col("valor")
    return (indicators.filter(F.col("anio").isNotNull() & F.col("mes").isNotNull())
            .select(
                "row_id",
                unicode_trim(F.col("departamento")).alias("departamento"),
                unicode_trim(F.col("dependencia")).alias("dependencia"),
                "anio", "mes",
                F.lower(fold_accents(unicode_trim(F.col("dimension")))).alias("dimension"),
                unicode_trim(F.col("indicador")).alias("indicador"),
                slugify(F.col("indicador")).alias("indicador_slug"),
                F.when(~F.isnan(v), v).alias("valor"),
            ))


def pivot_indicators(long: DataFrame, slugs: Sequence[str] = profile.RECONCILED_SLUGS) -> DataFrame:
    """One row per (court, year, month) with a value; one column per slug,
    taking the value of the row with the smallest row_id."""
    valued = long.filter(F.col("valor").isNotNull())
    firsts = [
        F.min(F.when(F.col("indicador_slug") == s, F.struct("row_id", "valor")))["valor"].alias(s)
        for s in slugs
    ]
    wide = valued.groupBy("dependencia", "anio", "mes").agg(*firsts)
    return wide.select("dependencia", "anio", "mes",
                       month_start_ts(F.col("anio"), F.col("mes")).alias("fecha_mes"), *slugs)


def indicator_ratios(wide: DataFrame) -> DataFrame:
    """Closing ratio, recomputed resolution rate and opened minus closed."""
    opened, closed = F.col("causas_ingresadas"), F.col("causas_finalizadas")
    ratio = F.when(opened != 0, closed / opened)
    return wide.select(
        "dependencia", "anio", "mes",
        ratio.alias("ratio_finalizacion"),
        (ratio * 100).alias("tasa_resolucion_calculada"),
        (opened - closed).alias("delta_ingreso_finalizacion"),
    )


class UnknownIndicator(ValueError):
    """The requested indicator slug does not occur in the table."""


def indicator_series(long: DataFrame, slug: str = "causas_ingresadas") -> DataFrame:
    """One indicator per court as a dated monthly series, in date order."""
    rows = long.filter(F.col("indicador_slug") == slug)
    if rows.isEmpty():
        known = sorted(r[0] for r in long.select("indicador_slug").distinct()
                       .filter(F.col("indicador_slug").isNotNull()).collect())
        raise UnknownIndicator(f"unknown indicator {slug!r}; known: {', '.join(known)}")
    return (rows.select("row_id", "dependencia",
                        month_start_ts(F.col("anio"), F.col("mes")).alias("fecha_mes"), "valor")
            .orderBy("dependencia", "fecha_mes", "row_id"))
