"""Report tables over the cases and linked cases tables.

Each report is a grouped aggregate (partial aggregation per task, then one
shuffle of small per-key rows). Top-k uses ``orderBy().limit()``, which Spark
plans as a per-partition top-k merged on one task, and totals are scalar
subqueries, so no report gathers the fact table in one place.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from legajo import profile
from legajo.operators.cases import FLAG_COLUMNS

OUTCOME_FLAGS = tuple(flag for _, flag in profile.OUTCOME_CATEGORIES)


def _pct(part: Column, total: Column) -> Column:
    """100 * part / total, 0 when the total is 0."""
    return F.coalesce(F.try_divide(part.cast("double") * 100.0, total.cast("double")), F.lit(0.0))


def headline_kpis(cases: DataFrame) -> DataFrame:
    n = F.count(F.lit(1))
    return cases.agg(
        n.cast("long").alias("total"),
        _pct(F.count_if(F.col("tentativa")), n).alias("pct_tentativa"),
        _pct(F.count_if(F.col("agravado_flag")), n).alias("pct_agravado"),
        _pct(F.count_if(F.col("estado_match_ministerio") == "sin_equivalencia_definida"), n)
        .alias("pct_sin_match"),
    )


def monthly_trend(cases: DataFrame) -> DataFrame:
    month = F.trunc(F.col("fecha_ingreso").cast("date"), "month")
    return (cases.filter(F.col("fecha_ingreso").isNotNull())
            .groupBy(month.alias("mes_inicio"))
            .agg(F.count(F.lit(1)).cast("long").alias("casos")))


def flag_summary(cases: DataFrame, flags: Sequence[str] = FLAG_COLUMNS) -> DataFrame:
    counts = cases.agg(F.count(F.lit(1)).alias("_n"),
                       *[F.count_if(F.col(f)).alias(f) for f in flags])
    rows = F.array(*[F.struct(F.lit(f).alias("flag"), F.col(f).cast("long").alias("casos"))
                     for f in flags])
    return counts.select("_n", F.inline(rows)).select(
        "flag", "casos", _pct(F.col("casos"), F.col("_n")).alias("pct"))


def _median_long(c: Column) -> Column:
    return F.coalesce(F.median(c).cast("long"), F.lit(0).cast("long"))


def management_kpis(linked: DataFrame) -> DataFrame:
    n = F.count(F.lit(1))
    first = F.col("dias_hasta_primera_resolucion")
    ok = first >= 0
    return linked.agg(
        n.cast("long").alias("total"),
        F.count_if(F.col("tiene_resoluciones")).cast("long").alias("con_resoluciones"),
        _pct(F.count_if(F.col("tiene_resoluciones")), n).alias("pct_con_resoluciones"),
        _pct(F.count_if(F.col("tiene_cierre_proceso")), n).alias("pct_cerradas"),
        _median_long(F.when(ok, first)).alias("mediana_dias_primera"),
        _median_long(F.when(ok, F.col("dias_proceso"))).alias("mediana_dias_proceso"),
    )


def duration_histogram(linked: DataFrame, bins=profile.DURATION_BINS) -> DataFrame:
    lag = F.col("dias_hasta_primera_resolucion")
    counted = linked.filter(lag >= 0).agg(
        F.count(F.lit(1)).alias("_n"),
        *[F.count_if(lag.between(lo, hi)).alias(f"_b{o}") for o, _, lo, hi in bins])
    rows = F.array(*[F.struct(F.lit(o).cast("int").alias("orden"), F.lit(label).alias("rango"),
                              F.col(f"_b{o}").cast("long").alias("casos"))
                     for o, label, _, _ in bins])
    out = counted.filter(F.col("_n") > 0).select(F.inline(rows))
    # six rows at most, so the ranking window runs on a single tiny partition
    rank = F.row_number().over(Window.orderBy(F.desc("casos"), F.asc("orden")))
    return out.withColumn("mayor", rank == 1)


def cohort_status(linked: DataFrame) -> DataFrame:
    estado = F.when(F.col("tiene_resoluciones"), F.lit("con resoluciones")).otherwise(F.lit("sin resoluciones"))
    return linked.groupBy("anio", estado.alias("estado")).agg(F.count(F.lit(1)).cast("long").alias("casos"))


def pair_counts(cases: DataFrame) -> DataFrame:
    return (cases.filter(F.col("tipo_tramite_estandar").isNotNull())
            .groupBy("tipo_tramite_estandar", "delito_estandar")
            .agg(F.count(F.lit(1)).cast("long").alias("casos"))
            .orderBy(F.desc("casos"), "tipo_tramite_estandar", "delito_estandar"))


def _review_reasons() -> Column:
    """Why a case needs human review, joined by ``; ``; empty if it needs none."""
    return F.concat_ws(
        "; ",
        F.when(F.col("estado_match_ministerio") == "sin_match", F.lit("sin cruce ministerial")),
        F.when(F.col("delito_informado") == "no", F.lit("delito no informado")),
        F.when(F.col("posible_delito_multiple"), F.lit("posible múltiple")),
        F.when(F.col("agravante_no_especificado"), F.lit("agravante sin especificar")),
    )


def review_queue(cases: DataFrame) -> DataFrame:
    """Cases needing human review, with their reasons."""
    return (cases.withColumn("motivos", _review_reasons()).filter(F.col("motivos") != "")
            .select("row_id", "anio", "ipp", "delito_raw", "delito_estandar",
                    "estado_match_ministerio", "posible_delito_multiple",
                    "agravante_no_especificado", "motivos"))


def match_quality_kpis(cases: DataFrame) -> DataFrame:
    """Catalog match quality and size of the review queue, from one pass over the cases."""
    n = F.count(F.lit(1))
    state = F.col("estado_match_ministerio")
    queued = F.count_if(_review_reasons() != "")
    return cases.agg(
        _pct(F.count_if(state == "match_univoco"), n).alias("pct_univoco"),
        _pct(F.count_if(state.isin(list(profile.PROBLEM_MATCH_STATES))), n).alias("pct_problemas"),
        queued.cast("long").alias("en_cola"),
        _pct(queued, n).alias("pct_cola"),
    ).select("pct_univoco", "pct_problemas", (F.col("pct_univoco") >= 60).alias("univoco_suficiente"),
             "en_cola", "pct_cola")


def facet_values(cases: DataFrame) -> DataFrame:
    facets = cases.select(F.inline(F.array(
        F.struct(F.lit("anio").alias("faceta"), F.col("anio").cast("string").alias("valor")),
        F.struct(F.lit("delito").alias("faceta"), F.col("delito_estandar").alias("valor")),
        F.struct(F.lit("estado").alias("faceta"), F.col("estado_match_ministerio").alias("valor")),
    )))
    return facets.filter(F.col("valor").isNotNull()).distinct()


def choose_cases(cases: DataFrame, years: Sequence[int], offences: Sequence[str], statuses: Sequence[str]) -> DataFrame:
    """Cases whose year, offence and status are in their lists; an empty
    list means no filter on that column."""
    cond = F.lit(True)
    for col, values in (("anio", years), ("delito_estandar", offences),
                        ("estado_match_ministerio", statuses)):
        if values:
            cond = cond & F.coalesce(F.col(col).isin(list(values)), F.lit(False))
    return cases.filter(cond)


def facet_filter(cases: DataFrame, years: Sequence[int] = (2024, 2025), offences: Sequence[str] = (),
                 statuses: Sequence[str] = ("match_ambiguo", "sin_match")) -> DataFrame:
    """Year, offence and status of the chosen cases."""
    return choose_cases(cases, years, offences, statuses).select(
        "row_id", "anio", "delito_estandar", "estado_match_ministerio")


def yearly_peak(cases: DataFrame) -> DataFrame:
    per_year = cases.groupBy("anio").agg(F.count(F.lit(1)).cast("long").alias("casos"))
    peak = (per_year.orderBy(F.desc("casos"), F.asc("anio")).limit(1)
            .select(F.col("anio").alias("_peak")))
    return (per_year.join(peak, per_year["anio"].eqNullSafe(peak["_peak"]), "left")
            .select("anio", "casos", F.col("_peak").isNotNull().alias("pico")))


def match_distribution(cases: DataFrame) -> DataFrame:
    counts = (cases.groupBy("estado_match_ministerio")
              .agg(F.count(F.lit(1)).cast("long").alias("casos")))
    total = counts.agg(F.sum("casos")).scalar()
    return counts.withColumn("pct", _pct(F.col("casos"), total))


def outcome_shares(linked: DataFrame, flags: Sequence[str] = OUTCOME_FLAGS) -> DataFrame:
    counts = linked.agg(F.count(F.lit(1)).alias("_n"), *[F.count_if(F.col(f)).alias(f) for f in flags])
    rows = F.array(*[F.struct(F.lit(f).alias("flag"), F.col(f).cast("long").alias("casos")) for f in flags])
    out = counts.select("_n", F.inline(rows)).select(
        "flag", "casos", _pct(F.col("casos"), F.col("_n")).alias("pct"))
    # seven rows, so the ranking window runs on a single tiny partition
    rank = F.row_number().over(Window.orderBy(F.desc("casos"), F.asc("flag")))
    return out.withColumn("mayor", rank == 1)


def _top(counts: DataFrame, label: str, top_n: int) -> DataFrame:
    """Top ``top_n`` rows by casos desc, label asc, with their rank."""
    top = counts.orderBy(F.desc("casos"), F.asc(label)).limit(top_n)
    # at most top_n rows remain, so an unpartitioned window is cheap here
    rank = F.row_number().over(Window.orderBy(F.desc("casos"), F.asc(label)))
    return top.withColumn("rank", rank.cast("int"))


def case_counts(cases: DataFrame, *columns: str) -> DataFrame:
    """Number of cases per combination of ``columns``, as ``casos``."""
    return cases.groupBy(*columns).agg(F.count(F.lit(1)).cast("long").alias("casos"))


def _leading(counts: DataFrame, label: str, top_n: int) -> DataFrame:
    """The ``top_n`` most frequent values of ``label`` in a table of counts; nulls don't compete."""
    per = counts.filter(F.col(label).isNotNull()).groupBy(label).agg(F.sum("casos").alias("casos"))
    return per.orderBy(F.desc("casos"), F.asc(label)).limit(top_n).select(label)


def top_offences(cases: DataFrame, top_n: int = 10, highlight: int = 2) -> DataFrame:
    """Top offences; the total is summed from the same per-offence counts, so
    the cases table is aggregated once."""
    counts = case_counts(cases, "delito_estandar")
    top = _top(counts, "delito_estandar", max(top_n, highlight))
    total = counts.agg(F.sum("casos")).scalar()
    # the leading rows are among those ranked, a tiny window
    lead = F.sum(F.when(F.col("rank") <= highlight, F.col("casos"))).over(Window.partitionBy())
    return top.select("rank", "delito_estandar", "casos",
                      (F.col("rank") <= highlight).alias("destacado"),
                      _pct(F.coalesce(lead, F.lit(0)), total).alias("pct_top2")).filter(F.col("rank") <= top_n)


def top_procedures(cases: DataFrame, top_n: int = 10) -> DataFrame:
    """Top procedures; the leader's share is over all cases, null procedures
    included, counted in the same aggregate as the per-procedure counts."""
    counts = case_counts(cases, "tipo_tramite_estandar")
    total = counts.agg(F.sum("casos")).scalar()
    top = _top(counts.filter(F.col("tipo_tramite_estandar").isNotNull()), "tipo_tramite_estandar", top_n)
    lead = F.max(F.when(F.col("rank") == 1, F.col("casos"))).over(Window.partitionBy())
    return top.select("rank", "tipo_tramite_estandar", "casos",
                      _pct(F.coalesce(lead, F.lit(0)), total).alias("pct_lider"))


def top_offence_trend(counts: DataFrame, top_n: int = 5) -> DataFrame:
    """Yearly counts of the leading offences, from ``case_counts`` per anio and delito_estandar."""
    # the semi join's right side holds at most top_n rows
    return (counts.join(F.broadcast(_leading(counts, "delito_estandar", top_n)), "delito_estandar", "left_semi")
            .select("anio", "delito_estandar", "casos"))


def top_pair_matrix(counts: DataFrame, top_procedures_n: int = 5, top_offences_n: int = 8) -> DataFrame:
    """Pairs of leading procedures and offences, from ``case_counts`` per tipo_tramite_estandar and delito_estandar."""
    # both semi-join sides are bounded by their top-k sizes
    return (counts
            .join(F.broadcast(_leading(counts, "tipo_tramite_estandar", top_procedures_n)), "tipo_tramite_estandar", "left_semi")
            .join(F.broadcast(_leading(counts, "delito_estandar", top_offences_n)), "delito_estandar", "left_semi")
            .select("tipo_tramite_estandar", "delito_estandar", "casos"))


def duration_by_offence(linked: DataFrame, top_n: int = 10, min_cases: int = 5,
                        marked: int = 2) -> DataFrame:
    days = F.col("dias_proceso")
    per = (linked.filter(days.isNotNull() & (days >= 0))
           .groupBy("delito_estandar")
           .agg(F.count(F.lit(1)).cast("long").alias("casos"), F.median(days).cast("double").alias("mediana_dias"))
           .filter(F.col("casos") >= min_cases))
    top = per.orderBy(F.desc("casos"), F.asc("delito_estandar")).limit(top_n)
    # at most top_n rows remain, so the ranking windows are cheap
    fast = F.row_number().over(Window.orderBy(F.asc("mediana_dias"), F.asc("delito_estandar")))
    slow = F.row_number().over(Window.orderBy(F.desc("mediana_dias"), F.asc("delito_estandar")))
    return top.select("delito_estandar", "casos", "mediana_dias",
                      (fast <= marked).alias("rapido"), (slow <= marked).alias("lento"))


def unmatched_offence_review(cases: DataFrame) -> DataFrame:
    states = ("sin_equivalencia_definida", "sin_match", "match_ambiguo")
    return (cases.filter(F.col("estado_match_ministerio").isin(list(states)))
            .groupBy("delito_estandar", "estado_match_ministerio")
            .agg(F.count(F.lit(1)).cast("long").alias("casos"),
                 F.count_distinct("delito_raw").cast("long").alias("variantes"))
            .orderBy(F.desc("casos"), F.asc("delito_estandar")))


def repeated_case_ids(cases_with_ids: DataFrame) -> DataFrame:
    return (cases_with_ids.filter(F.col("ipp_canonico").isNotNull())
            .groupBy("ipp_canonico")
            .agg(F.count(F.lit(1)).cast("long").alias("n_filas"),
                 F.count_distinct("fecha_ingreso").cast("long").alias("n_fechas"),
                 F.count_distinct("delito_estandar").cast("long").alias("n_delitos"))
            .filter(F.col("n_filas") >= 2))


def court_scorecard(linked: DataFrame, band_rows: DataFrame) -> DataFrame:
    n = F.count(F.lit(1))
    first = F.col("dias_hasta_primera_resolucion")
    per_court = linked.groupBy("dependencia").agg(
        n.cast("long").alias("casos"),
        _pct(F.count_if(F.col("tiene_resoluciones")), n).alias("pct_con_resoluciones"),
        _median_long(F.when(first >= 0, first)).alias("mediana_dias_primera"),
        _pct(F.count_if(F.col("estado_match_ministerio") == "sin_equivalencia_definida"), n)
        .alias("pct_sin_match"),
    )
    totals = (band_rows.filter(F.col("granularidad") == "agregado")
              .select(F.col("dependencia").alias("_dep"), F.col("ratio").alias("ratio_ingresadas"),
                      "dentro_banda"))
    return (per_court.join(totals, per_court["dependencia"] == totals["_dep"], "left")
            .select("dependencia", "casos", "pct_con_resoluciones", "mediana_dias_primera",
                    "pct_sin_match", "ratio_ingresadas", "dentro_banda"))


def ruling_source_profile(resolutions: DataFrame) -> DataFrame:
    return resolutions.groupBy("fuente_raw").agg(
        # every line has exactly one part numbered 0, so this counts lines
        F.count_if(F.col("parte_idx") == 0).cast("long").alias("lineas"),
        F.count(F.lit(1)).cast("long").alias("partes"),
        F.count_if(F.col("multi_resolucion_origen")).cast("long").alias("multi"),
        F.count_if(F.col("categoria_resolucion") == "sin_match").cast("long").alias("sin_match"),
        F.count_if(F.col("fecha_resolucion").isNull()).cast("long").alias("solo_anio"),
        F.count_if(F.col("requiere_validacion")).cast("long").alias("a_validar"),
        F.count_distinct("ipp_canonico").cast("long").alias("ipp_distintos"),
    )


def court_monthly_backlog(linked: DataFrame) -> DataFrame:
    """Per court and month: cases opened, cases reaching their first ruling,
    and cases still without one at month end.

    A case counts as resolved in the month of the later of its intake and its
    first ruling, so the pending count never goes below zero. The running
    totals are windows partitioned by court over its months only.
    """
    first = F.col("fecha_primera_resolucion")
    resolved_month = F.when(first.isNotNull(),
                            F.date_format(F.greatest(F.col("fecha_ingreso"), first), "yyyy-MM"))
    # both events of a case come from one pass over the linked rows
    events = linked.select("dependencia", F.inline(F.array(
        F.struct(F.date_format("fecha_ingreso", "yyyy-MM").alias("periodo"),
                 F.lit(1).alias("abiertas"), F.lit(0).alias("resueltas")),
        F.struct(resolved_month.alias("periodo"), F.lit(0).alias("abiertas"), F.lit(1).alias("resueltas")),
    ))).filter(F.col("periodo").isNotNull())
    monthly = (events.groupBy("dependencia", "periodo")
               .agg(F.sum("abiertas").cast("long").alias("abiertas"),
                    F.sum("resueltas").cast("long").alias("con_primera_resolucion")))
    running = Window.partitionBy("dependencia").orderBy("periodo").rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    pending = F.sum("abiertas").over(running) - F.sum("con_primera_resolucion").over(running)
    return monthly.withColumn("pendientes", pending.cast("long"))


def procedure_offence_lags(linked: DataFrame, min_cases: int = 5) -> DataFrame:
    """Median days to first ruling per procedure and offence pair, for pairs
    with at least ``min_cases`` cases with a non-negative lag."""
    lag = F.col("dias_hasta_primera_resolucion")
    return (linked.filter(lag.isNotNull() & (lag >= 0) & F.col("tipo_tramite_estandar").isNotNull())
            .groupBy("tipo_tramite_estandar", "delito_estandar")
            .agg(F.count(F.lit(1)).cast("long").alias("casos"),
                 F.median(lag).cast("double").alias("mediana_dias_primera"))
            .filter(F.col("casos") >= min_cases)
            .orderBy(F.desc("casos"), "tipo_tramite_estandar", "delito_estandar"))


def ruling_category_mix(resolutions: DataFrame) -> DataFrame:
    """Per court and ruling year, parts and share of each ruling category."""
    counts = (resolutions.filter(F.col("anio_resolucion").isNotNull())
              .groupBy("dependencia", "anio_resolucion", "categoria_resolucion")
              .agg(F.count(F.lit(1)).cast("long").alias("partes")))
    # one window per court and year, over its categories only
    total = F.sum("partes").over(Window.partitionBy("dependencia", "anio_resolucion"))
    return counts.withColumn("pct", _pct(F.col("partes"), total))
