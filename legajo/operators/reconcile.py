"""Reconciliation of computed monthly series with the official indicators.

Computed series are counts per (court, month) of the cases and rulings
tables, so the fact tables are reduced by partial aggregation to one row per
court month before anything is joined with the official figures.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from legajo import profile
from legajo.functions.dates import month_label, month_label_of

REPORT_COLUMNS = (
    "dependencia", "nivel", "granularidad", "indicador_slug", "periodo", "valor_oficial",
    "valor_pipeline", "diff", "ratio", "dentro_banda", "correlacion", "clasificacion",
)
ALIGNED_SLUGS = ("causas_ingresadas", "causas_finalizadas", "tramites_de_resoluciones")


def monthly_series(cases: DataFrame, resolutions: DataFrame) -> DataFrame:
    """Long (dependencia, periodo, serie, valor) counts of opened cases, dated
    rulings and dated closing rulings; months with no row are absent.

    Lines are grouped by the month's first day, and only the counts get its label.
    """
    def month(c: str) -> Column:
        return F.trunc(F.col(c).cast("date"), "month").alias("_month")

    opened = (cases.groupBy("dependencia", month("fecha_ingreso"))
              .agg(F.count(F.lit(1)).alias("valor"))
              .withColumns({"serie": F.lit("causas_ingresadas"), "periodo": month_label(F.col("_month"))}))
    closing = F.col("categoria_resolucion").isin(list(profile.CLOSING_CATEGORIES))
    dated = (resolutions.filter(F.col("fecha_resolucion").isNotNull())
             .groupBy("dependencia", month("fecha_resolucion"))
             .agg(F.count(F.lit(1)).alias("tramites_de_resoluciones"),
                  F.count_if(closing).alias("causas_finalizadas"))
             .withColumn("periodo", month_label(F.col("_month"))).drop("_month"))
    rulings = (dated.unpivot(["dependencia", "periodo"],
                             ["tramites_de_resoluciones", "causas_finalizadas"], "serie", "valor")
               .filter(F.col("valor") > 0))
    return (opened.select("dependencia", "periodo", "serie", F.col("valor").cast("long"))
            .unionByName(rulings.select("dependencia", "periodo", "serie",
                                        F.col("valor").cast("long"))))


def _ratio(num: Column, den: Column) -> Column:
    return F.when(den != 0, num / den)


def series_align(wide: DataFrame, series: DataFrame) -> DataFrame:
    """Official and computed values on the court's official months, gaps as 0."""
    official = (wide.select("dependencia", "anio", "mes",
                            month_label_of(F.col("anio"), F.col("mes")).alias("periodo"),
                            *ALIGNED_SLUGS)
                .unpivot(["dependencia", "anio", "mes", "periodo"], list(ALIGNED_SLUGS),
                         "indicador_slug", "valor_oficial"))
    computed = series.select("dependencia", "periodo", F.col("serie").alias("indicador_slug"),
                             F.col("valor").alias("valor_pipeline"))
    joined = official.join(computed, ["dependencia", "periodo", "indicador_slug"], "left")
    o = F.coalesce(F.col("valor_oficial"), F.lit(0.0)).cast("double")
    p = F.coalesce(F.col("valor_pipeline"), F.lit(0)).cast("double")
    return joined.select("dependencia", "indicador_slug", "periodo", "anio",
                         o.alias("valor_oficial"), p.alias("valor_pipeline"),
                         (p - o).alias("diff"), _ratio(p, o).alias("ratio"))


def _report(df: DataFrame, nivel: str, granularidad: Column, clasificacion: Column,
            dentro_banda: Column, correlacion: Column) -> DataFrame:
    return df.select(
        "dependencia", F.lit(nivel).alias("nivel"), granularidad.alias("granularidad"),
        "indicador_slug", "periodo", "valor_oficial", "valor_pipeline", "diff", "ratio",
        dentro_banda.cast("boolean").alias("dentro_banda"),
        correlacion.cast("double").alias("correlacion"), clasificacion.alias("clasificacion"),
    )


def intake_band_check(aligned: DataFrame, band: tuple[float, float] = profile.INTAKE_BAND) -> DataFrame:
    """Monthly, yearly and whole-window checks of opened cases.

    The three levels come from one rollup over (court, year, month).
    """
    rows = aligned.filter(F.col("indicador_slug") == "causas_ingresadas")
    rolled = (rows.rollup("dependencia", "anio", "periodo")
              .agg(F.sum("valor_oficial").alias("valor_oficial"),
                   F.sum("valor_pipeline").alias("valor_pipeline"),
                   F.min("periodo").alias("_first"), F.max("periodo").alias("_last"),
                   F.grouping_id().alias("_gid"))
              .filter(F.col("_gid") < 4))
    gran = (F.when(F.col("_gid") == 0, F.lit("mensual"))
            .when(F.col("_gid") == 1, F.lit("anual")).otherwise(F.lit("agregado")))
    periodo = (F.when(F.col("_gid") == 0, F.col("periodo"))
               .when(F.col("_gid") == 1, F.format_string("%04d", F.col("anio").cast("int")))
               .otherwise(F.concat_ws("_", F.col("_first"), F.col("_last"))))
    o, p = F.col("valor_oficial"), F.col("valor_pipeline")
    ratio = _ratio(p, o)
    in_band = F.coalesce(ratio.between(band[0], band[1]) & (p <= o), F.lit(False))
    shaped = rolled.select("dependencia", F.col("_gid"),
                           F.lit("causas_ingresadas").alias("indicador_slug"),
                           periodo.alias("periodo"), o, p, (p - o).alias("diff"),
                           ratio.alias("ratio"), in_band.alias("_in_band"))
    monthly = F.col("_gid") == 0
    return _report(
        shaped, "nivel_validacion", gran,
        F.when(monthly, F.lit("ruido_atribucion_temporal"))
        .when(F.col("_in_band"), F.lit("metodologica_universo")).otherwise(F.lit("anomalia_revisar")),
        F.when(~monthly, F.col("_in_band")), F.lit(None),
    )


def rate_consistency(wide: DataFrame, tolerance: float = profile.RATE_TOLERANCE) -> DataFrame:
    """Published resolution rate against closed/opened x 100, each month."""
    opened, closed, rate = F.col("causas_ingresadas"), F.col("causas_finalizadas"), F.col("tasa_de_resolucion")
    rows = wide.filter(opened.isNotNull() & closed.isNotNull() & rate.isNotNull() & (opened != 0))
    p = closed / opened * 100
    shaped = rows.select("dependencia", F.lit("tasa_de_resolucion").alias("indicador_slug"),
                         month_label_of(F.col("anio"), F.col("mes")).alias("periodo"),
                         rate.cast("double").alias("valor_oficial"), p.alias("valor_pipeline"),
                         (p - rate).alias("diff"), _ratio(p, rate).alias("ratio"))
    return _report(
        shaped, "consistencia_interna", F.lit("mensual"),
        F.when(F.abs(F.col("diff")) <= tolerance, F.lit("consistencia_interna_ok"))
        .otherwise(F.lit("consistencia_interna_revisar")),
        F.lit(None), F.lit(None),
    )


def coverage_correlation(aligned: DataFrame,
                         slugs: tuple[str, ...] = ("causas_finalizadas", "tramites_de_resoluciones")) -> DataFrame:
    """Monthly coverage rows plus one whole-window row with the Pearson
    correlation (null with fewer than two months or a constant series)."""
    rows = aligned.filter(F.col("indicador_slug").isin(list(slugs)))
    monthly = rows.select("dependencia", "indicador_slug", "periodo", "valor_oficial",
                          "valor_pipeline", "diff", "ratio", F.lit(None).cast("double").alias("correlacion"),
                          F.lit("mensual").alias("granularidad"))
    o, p = F.col("valor_oficial"), F.col("valor_pipeline")
    denom = F.stddev_samp(o) * F.stddev_samp(p)
    corr = F.when(denom != 0, F.covar_samp(o, p) / denom)
    total = (rows.groupBy("dependencia", "indicador_slug")
             .agg(F.sum(o).alias("valor_oficial"), F.sum(p).alias("valor_pipeline"),
                  F.min("periodo").alias("_first"), F.max("periodo").alias("_last"),
                  corr.alias("correlacion"))
             .select("dependencia", "indicador_slug",
                     F.concat_ws("_", "_first", "_last").alias("periodo"), "valor_oficial",
                     "valor_pipeline", (p - o).alias("diff"), _ratio(p, o).alias("ratio"),
                     "correlacion", F.lit("agregado").alias("granularidad")))
    both = monthly.unionByName(total)
    return _report(both, "caracterizacion", F.col("granularidad"), F.lit("cobertura_parcial"),
                   F.lit(None), F.col("correlacion"))


def reconciliation_report(wide: DataFrame, series: DataFrame) -> DataFrame:
    """Stack the band check, the rate check and both coverage checks."""
    aligned = series_align(wide, series)
    out = (intake_band_check(aligned)
           .unionByName(rate_consistency(wide))
           .unionByName(coverage_correlation(aligned)))
    return out.select(*REPORT_COLUMNS)


def reconciliation_summary(report: DataFrame) -> DataFrame:
    """One line per court and indicator of the validation report."""
    total = F.col("granularidad") == "agregado"
    return report.groupBy("dependencia", "indicador_slug").agg(
        F.max(F.when(total, F.col("ratio"))).alias("ratio_total"),
        F.bool_or(F.when(total, F.col("dentro_banda"))).alias("dentro_banda"),
        F.max(F.when(total, F.col("correlacion"))).alias("correlacion"),
        F.count_if((F.col("nivel") == "consistencia_interna")
                   & (F.col("clasificacion") == "consistencia_interna_ok")).cast("long")
        .alias("meses_consistentes"),
        F.count_if(F.col("nivel") == "consistencia_interna").cast("long").alias("meses_revisados"),
    )
