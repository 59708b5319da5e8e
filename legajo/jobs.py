"""Named jobs over a folder of landed register tables.

Every function takes ``(spark, base)``, where ``base`` holds the tables as
``<base>/<table>.parquet``, and returns a DataFrame. Jobs whose purpose is a
write (the builds, the CSV export, refreshes) write under the shared output
folder and return what they wrote.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from legajo import profile
from legajo.functions.dates import month_label
from legajo.functions.frames import pass_through
from legajo.functions.identifiers import with_case_id
from legajo.functions.text import (
    apply_rewrite_rules, clean_procedure, clean_text, fold_accents, match_key, slugify, token_key,
)
from legajo.operators import cases as C
from legajo.operators import contracts, curation, entry_dates, linkage, lookups, quality, reconcile, repeats
from legajo.operators import reports, rulings, timelines
from legajo.operators import indicators as ind
from legajo.plans import builds, refresh
from legajo.plans.published import publish
from legajo.session import materialize, output_path, spread
from legajo.sources.csv_io import read_csv, write_csv
from legajo.sources.headers import conform_headers
from legajo.sources.tables import Tables
from legajo.streaming import incremental


def _t(spark: SparkSession, base: str) -> Tables:
    return Tables(spark, base)


# --- text -------------------------------------------------------------------

def fold_accents_job(spark, base):
    """Offence text of every intake line with accents folded, case kept."""
    return _t(spark, base).case_intake.select("row_id", fold_accents(F.col("delito")).alias("folded"))


def clean_text_job(spark, base):
    """Offence text of every intake line after the full free-text cleanup."""
    return _t(spark, base).case_intake.select("row_id", clean_text(F.col("delito")).alias("limpio"))


def match_key_job(spark, base):
    """Conservative join key of every intake offence; inner punctuation stays."""
    return _t(spark, base).case_intake.select("row_id", match_key(F.col("delito")).alias("clave"))


def clean_procedure_job(spark, base):
    """Procedure text of every intake line cleaned, brackets kept, slashes padded."""
    return _t(spark, base).case_intake.select("row_id", clean_procedure(F.col("tipo_tramite")).alias("limpio"))


def token_key_job(spark, base):
    """Lookup key of every ruling cell; all punctuation stays."""
    return _t(spark, base).ruling_rows.select("row_id", token_key(F.col("resolucion")).alias("clave"))


def sentinel_to_null(spark, base):
    """Cleaned offence and procedure with placeholder values turned into null."""
    return _t(spark, base).case_intake.select(
        "row_id", C.offence_text(F.col("delito")).alias("delito_limpio"),
        C.procedure_text(F.col("tipo_tramite")).alias("tramite_limpio"))


def rewrite_rules(spark, base):
    """Cleaned offence text of every intake line before and after the rules."""
    cleaned = pass_through(_t(spark, base).case_intake.select("row_id", "delito"),
                             {"delito_limpio": C.offence_text(F.col("delito"))})
    return cleaned.select("row_id", "delito_limpio",
                          apply_rewrite_rules(F.col("delito_limpio"), profile.OFFENCE_REWRITE_RULES)
                          .alias("delito_reescrito"))


def _attempt_frame(spark, base) -> DataFrame:
    intake = _t(spark, base).case_intake.select("row_id", "delito")
    cleaned = pass_through(intake, {"t": C.offence_text(F.col("delito"))})
    return cleaned.withColumns(C.attempt_columns(F.col("t")))


def attempt_extract(spark, base):
    """Attempt flag and attempt-free offence text of every intake line."""
    return _attempt_frame(spark, base).select("row_id", "tentativa", "delito_sin_tentativa")


def special_process_flag(spark, base):
    """Whether an intake offence is really a special process (amparo, habeas corpus)."""
    return _attempt_frame(spark, base).select(
        "row_id", C.special_process(F.col("delito_sin_tentativa")).alias("es_proceso_especial"))


def aggravation_flags(spark, base):
    """General aggravation flag, five subtypes and aggravated-without-subtype per line."""
    df = _attempt_frame(spark, base)
    flags = C.aggravation_flags(F.col("delito_sin_tentativa"))
    return df.select("row_id", *[e.alias(n) for n, e in flags.items()])


def multi_offence_flag(spark, base):
    """Whether an intake offence seems to list several offences."""
    df = _attempt_frame(spark, base)
    s = F.col("delito_sin_tentativa")
    return df.select("row_id", C.multiple_offence(s, C.special_process(s)).alias("posible_delito_multiple"))


def drop_blank_rows(spark, base):
    """Intake lines with at least one of the five key fields present."""
    return C.drop_blank_rows(_t(spark, base).case_intake).select("row_id", "fecha_ingreso", "ipp", "delito")


def intake_prepare(spark, base):
    """Non-blank intake lines dated 2020 or later, trimmed, with raw audit copies."""
    return C.intake_prepare(_t(spark, base).case_intake).select(
        "row_id", "fecha_ingreso", "anio", "ipp", "tipo_tramite", "caratula_anonimizada",
        "responsable", "delito", "delito_raw", "tipo_tramite_raw")


def month_key(spark, base):
    """Calendar month of every kept intake line."""
    df = C.intake_prepare(_t(spark, base).case_intake)
    return df.select("row_id", F.trunc(F.col("fecha_ingreso").cast("date"), "month").alias("mes_inicio"),
                     month_label(F.col("fecha_ingreso")).alias("periodo"),
                     F.year("fecha_ingreso").cast("long").alias("anio"),
                     F.month("fecha_ingreso").cast("long").alias("mes"))


def offence_lookup(spark, base):
    """Standard offence of every intake line through the local dictionary."""
    t = _t(spark, base)
    df = _attempt_frame(spark, base)
    return C.standardize_offence(df, t.offence_dictionary, "delito_sin_tentativa").select(
        "row_id", "delito_estandar", "delito_informado")


def procedure_overrides(spark, base):
    """Pattern rules on the cleaned procedure that overrule the dictionary."""
    return _t(spark, base).case_intake.select(
        "row_id", C.procedure_override(C.procedure_text(F.col("tipo_tramite"))).alias("override"))


def procedure_standardize(spark, base):
    """Standard procedure of every intake line: overrides, dictionary, cleaned text."""
    t = _t(spark, base)
    df = pass_through(t.case_intake.select("row_id", "tipo_tramite"),
                        {"tipo_tramite_limpio": C.procedure_text(F.col("tipo_tramite"))})
    return C.standardize_procedure(df, t.procedure_dictionary, "tipo_tramite_limpio").select(
        "row_id", "tipo_tramite_limpio", "tipo_tramite_estandar")


# --- lookups ----------------------------------------------------------------

def _dictionary_keys(spark, base):
    t = _t(spark, base)
    return lookups.dictionary_keys(t.offence_dictionary, t.offence_bridge, t.procedure_dictionary,
                                   t.ruling_dictionary)


def dictionary_dedup(spark, base):
    """Surviving row per cleaned key of each lookup dictionary."""
    return lookups.dictionary_dedup(_dictionary_keys(spark, base))


def cardinality_check(spark, base):
    """Lookup keys shared by several rows after cleaning."""
    return lookups.cardinality_check(_dictionary_keys(spark, base))


def catalog_scan(spark, base):
    """Official catalog rows in force."""
    return lookups.catalog_scan(_t(spark, base).offence_catalog)


def catalog_collapse(spark, base):
    """Catalog in force collapsed to one row per cleaned description."""
    return lookups.catalog_collapse(lookups.catalog_scan(_t(spark, base).offence_catalog))


def catalog_crosswalk(spark, base):
    """Standard offence to catalog target, codes and match state."""
    t = _t(spark, base)
    return lookups.catalog_crosswalk(t.offence_bridge, t.offence_catalog)


# --- cases ------------------------------------------------------------------

def cases_build(spark, base):
    """Validated cases table, written and read back."""
    return builds.publish_cases(spark, base)


def cases_contract_report(spark, base):
    """Violations of the cases contract per column and check."""
    return contracts.violation_report(builds.cases_frame(spark, base), contracts.cases_checks())


def header_conform(spark, base):
    """Standard column name of every landed workbook header."""
    return conform_headers(_t(spark, base).sheet_headers)


# --- rulings ----------------------------------------------------------------

def case_id_classify(spark, base):
    """Identifier type of every typed intake case id."""
    df = with_case_id(_t(spark, base).case_intake.select("row_id", "ipp"), "ipp")
    return df.select("row_id", "tipo_ipp")


def case_id_canonical(spark, base):
    """Identifier type and canonical case key of every ruling line."""
    df = with_case_id(_t(spark, base).ruling_rows.select("row_id", "ipp", "ipp_normalizada"), "ipp",
                      prefer_col="ipp_normalizada")
    return df.select("row_id", "tipo_ipp", "ipp_canonico")


def source_union(spark, base):
    """Source workbook generation of every ruling line; unknown files fail the job."""
    rr = _t(spark, base).ruling_rows
    bad = rulings.unknown_sources(rr)
    if bad:
        raise rulings.UnknownSourceFile(f"unknown ruling workbook(s): {', '.join(map(str, bad))}")
    return rulings.source_union(rr).select("row_id", "fuente_raw")


def split_explode(spark, base):
    """One row per ruling named in a multi-valued ruling cell."""
    return rulings.split_explode(_t(spark, base).ruling_rows).select(
        "row_id", "parte_idx", "parte", "n_partes", "multi")


def mixed_date_parse(spark, base):
    """Ruling date, year and month from a year-or-date cell."""
    return rulings.with_ruling_dates(_t(spark, base).ruling_rows).select(
        "row_id", "fecha_resolucion", "anio_resolucion", "mes_resolucion")


def resolution_lookup(spark, base):
    """Canonical ruling, category and validation mark of every ruling part."""
    t = _t(spark, base)
    parts = rulings.split_explode(t.ruling_rows.select("row_id", "resolucion"))
    return rulings.resolution_lookup(parts, t.ruling_dictionary).select(
        "row_id", "parte_idx", "resolucion_canonica", "categoria_resolucion", "validar")


def resolution_review_flag(spark, base):
    """Whether a ruling part needs human validation."""
    return builds.resolutions_frame(spark, base).select("row_id", "parte_idx", "requiere_validacion")


def resolutions_build(spark, base):
    """Validated resolutions table, written (partitioned by source) and read back."""
    return builds.publish_resolutions(spark, base).select(*rulings.RESOLUTION_COLUMNS)


def ruling_source_profile(spark, base):
    """Lines, parts, multi-valued, unmatched and year-only parts per source generation."""
    return reports.ruling_source_profile(builds.resolutions_frame(spark, base))


def ruling_token_inventory(spark, base):
    """Frequency of every cleaned ruling token and whether the dictionary knows it."""
    t = _t(spark, base)
    parts = rulings.split_explode(rulings.source_union(t.ruling_rows))
    return rulings.token_inventory(parts, t.ruling_dictionary)


# --- linkage ----------------------------------------------------------------

def case_metrics(spark, base):
    """Per canonical case id: ruling count, dates, categories and outcome flags."""
    return linkage.case_metrics(builds.resolutions_frame(spark, base))


def _linked(spark, base) -> DataFrame:
    return builds.linked_frame(builds.cases_frame(spark, base), builds.resolutions_frame(spark, base))


def _linked_dates(spark, base) -> DataFrame:
    """Linked cases without the offence and procedure columns."""
    return builds.linked_frame(builds.case_dates_frame(spark, base), builds.resolutions_frame(spark, base))


def case_resolution_join(spark, base):
    """Per-case ruling metrics and day lags attached to every case."""
    return _linked_dates(spark, base).select(*linkage.LINK_COLUMNS)


def link_audit(spark, base):
    """Overlap counts between case ids and ruling ids."""
    return linkage.link_audit(with_case_id(builds.case_dates_frame(spark, base), "ipp"), builds.resolutions_frame(spark, base))


def linkage_build(spark, base):
    """Builds and writes cases and resolutions, then the linked table and audit."""
    cases = builds.publish_cases(spark, base)
    res = builds.publish_resolutions(spark, base)
    linked = builds.publish_linkage(spark, base, cases, res)
    return linked.select(*linkage.LINK_COLUMNS[:10])


def repeated_case_ids(spark, base):
    """Canonical case ids registered on more than one intake line.

    Ids are counted without cleaning any text. Cases are then built only from
    the lines whose id came more than once.
    """
    counted = (with_case_id(builds.case_dates_frame(spark, base), "ipp").filter("ipp_canonico is not null")
               .groupBy("ipp_canonico").agg(F.count("*").alias("n")).filter("n >= 2").select("ipp_canonico"))
    intake = with_case_id(_t(spark, base).case_intake, "ipp").join(counted, "ipp_canonico", "left_semi")
    cases = builds.cases_frame(spark, base, intake.drop("ipp_canonico", "tipo_ipp"))
    return reports.repeated_case_ids(with_case_id(cases, "ipp"))


# --- indicators and reconciliation -----------------------------------------

def slugify_job(spark, base):
    """Stable identifier of every published indicator label."""
    return _t(spark, base).indicator_rows.select("row_id", slugify(F.col("indicador")).alias("indicador_slug"))


def indicator_normalize(spark, base):
    """Official indicator rows coerced and tidied, with slugs."""
    return builds.indicator_frames(spark, base)[0]


def indicator_pivot(spark, base):
    """Wide monthly official figures per court for the four reconciled indicators."""
    return builds.indicator_frames(spark, base)[1]


def indicator_ratios(spark, base):
    """Closing ratio, recomputed rate and opened minus closed per court month."""
    return ind.indicator_ratios(builds.indicator_frames(spark, base)[1])


def indicator_series(spark, base, slug: str = "causas_ingresadas"):
    """One official indicator per court as a dated monthly series."""
    return ind.indicator_series(builds.indicator_frames(spark, base)[0], slug)


def contract_check(spark, base):
    """Violations of the long indicator contract per column and check."""
    return contracts.violation_report(builds.indicator_frames(spark, base)[0],
                                      contracts.indicator_long_checks())


def monthly_series(spark, base):
    """Computed monthly counts per court of opened cases and dated rulings."""
    return reconcile.monthly_series(builds.case_dates_frame(spark, base), builds.resolutions_frame(spark, base))


def _written_series(spark, base) -> DataFrame:
    """The monthly counts, written once for reports that read them several times."""
    return materialize(monthly_series(spark, base))


def _aligned(spark, base):
    wide = builds.indicator_frames(spark, base)[1]
    return reconcile.series_align(wide, _written_series(spark, base))


def series_align(spark, base):
    """Official and computed monthly values on the court's official months."""
    return _aligned(spark, base).drop("anio")


def intake_band_check(spark, base):
    """Computed against official opened cases by month, year and window."""
    return reconcile.intake_band_check(_aligned(spark, base))


def rate_consistency(spark, base):
    """Published resolution rate against closed over opened, each month."""
    return reconcile.rate_consistency(builds.indicator_frames(spark, base)[1])


def coverage_correlation(spark, base):
    """Coverage and correlation of computed closed cases and ruling procedures."""
    return reconcile.coverage_correlation(_aligned(spark, base))


def reconciliation_build(spark, base):
    """Validated reconciliation report, written and read back."""
    return builds.publish_reconciliation(spark, base, builds.case_dates_frame(spark, base),
                                         builds.resolutions_frame(spark, base))


def reconciliation_summary(spark, base):
    """One summary line per court and indicator of the validation report."""
    wide = builds.indicator_frames(spark, base)[1]
    return reconcile.reconciliation_summary(reconcile.reconciliation_report(wide, _written_series(spark, base)))


def register_full_run(spark, base):
    """The four builds in order, one row per stage with its written row count."""
    return builds.full_run(spark, base)


# --- reports ----------------------------------------------------------------

def headline_kpis(spark, base):
    """Total cases and shares attempted, aggravated and without defined equivalence."""
    return reports.headline_kpis(builds.cases_frame(spark, base))


def monthly_trend(spark, base):
    """Cases per calendar month."""
    return reports.monthly_trend(builds.case_dates_frame(spark, base))


def flag_summary(spark, base):
    """Count and share of each of the ten case flags."""
    return reports.flag_summary(builds.cases_frame(spark, base))


def management_kpis(spark, base):
    """Share of cases with rulings and closed; median days to first and last ruling."""
    return reports.management_kpis(_linked_dates(spark, base))


def duration_histogram(spark, base):
    """Cases by days to first ruling in six fixed bins, largest bin marked."""
    return reports.duration_histogram(_linked_dates(spark, base))


def cohort_status(spark, base):
    """Cases by intake year, with and without rulings."""
    return reports.cohort_status(_linked_dates(spark, base))


def pair_counts(spark, base):
    """Counts of every procedure and offence pair, largest first."""
    return reports.pair_counts(builds.cases_frame(spark, base))


def match_quality_kpis(spark, base):
    """Catalog match quality and review queue size."""
    return reports.match_quality_kpis(builds.cases_frame(spark, base))


def facet_values(spark, base):
    """Distinct years, offences and match statuses offered as filters."""
    return reports.facet_values(builds.cases_frame(spark, base))


def facet_filter(spark, base, years=(2024, 2025), offences=(), statuses=("match_ambiguo", "sin_match")):
    """Cases matching chosen years, offences and match statuses."""
    return reports.facet_filter(builds.cases_frame(spark, base), years, offences, statuses)


def review_queue(spark, base):
    """Review queue, exported as headed UTF-8 CSV and returned as read back."""
    queue = reports.review_queue(builds.cases_frame(spark, base))
    path = output_path(spark, base, "review_queue_csv")
    write_csv(queue, path)
    return read_csv(spark, path, queue.schema)


def yearly_peak(spark, base):
    """Cases per intake year with the peak year marked."""
    return reports.yearly_peak(builds.case_dates_frame(spark, base))


def match_distribution(spark, base):
    """Count and share of each catalog match status."""
    return reports.match_distribution(builds.cases_frame(spark, base))


def outcome_shares(spark, base):
    """Share of cases that ever had each outcome category, highest marked."""
    return reports.outcome_shares(_linked_dates(spark, base))


def duration_by_offence(spark, base, top_n: int = 10):
    """Median process length per frequent offence, fastest and slowest marked."""
    return reports.duration_by_offence(_linked(spark, base), top_n)


def top_offences(spark, base, top_n: int = 10):
    """Most frequent standard offences and the leading two's joint share."""
    return reports.top_offences(builds.cases_frame(spark, base), top_n)


def top_procedures(spark, base, top_n: int = 10):
    """Most frequent standard procedures and the leader's share of all cases."""
    return reports.top_procedures(builds.case_procedures_frame(spark, base), top_n)


def _case_counts(spark, base, *columns: str) -> DataFrame:
    """Cases per combination of ``columns``, written once for reports that read the counts several times."""
    return materialize(reports.case_counts(builds.cases_frame(spark, base), *columns))


def top_offence_trend(spark, base, top_n: int = 5):
    """Yearly counts of the most frequent offences of the whole period."""
    return reports.top_offence_trend(_case_counts(spark, base, "anio", "delito_estandar"), top_n)


def top_pair_matrix(spark, base):
    """Pair counts of top procedures by top offences."""
    return reports.top_pair_matrix(_case_counts(spark, base, "tipo_tramite_estandar", "delito_estandar"))


def court_scorecard(spark, base):
    """Per court: volume, ruling coverage, speed and agreement with official figures.

    Cases and rulings feed both the linkage and the computed series, so they
    are derived once and read twice from a checkpoint.
    """
    cases = materialize(builds.cases_frame(spark, base).select(
        "row_id", "dependencia", "fecha_ingreso", "ipp", "estado_match_ministerio"))
    res = materialize(builds.resolutions_frame(spark, base).select(
        "dependencia", "ipp_canonico", "fecha_resolucion", "categoria_resolucion"))
    wide = builds.indicator_frames(spark, base)[1]
    aligned = reconcile.series_align(wide, reconcile.monthly_series(cases, res))
    return reports.court_scorecard(builds.linked_frame(cases, res), reconcile.intake_band_check(aligned))


def unmatched_offence_review(spark, base):
    """Standard offences without a unique catalog code, by volume."""
    return reports.unmatched_offence_review(builds.cases_frame(spark, base))


# --- profiles, gates and exports -------------------------------------------

def run_profile(spark, base):
    """Per-stage row and value counts of the case build."""
    intake = _t(spark, base).case_intake
    tallies = materialize(quality.case_tallies(builds.cases_frame(spark, base)))
    return quality.run_profile(intake, C.drop_blank_rows(intake), tallies, builds.case_dates_frame(spark, base))


def register_quality_gates(spark, base):
    """Dataset-level acceptance thresholds with value and verdict.

    The gates read the built tables several times, so the cases, rulings and
    linked cases are derived once and read from a checkpoint, which holds the
    columns that the gates and the linkage read.
    """
    cases = materialize(builds.cases_frame(spark, base).select("row_id", "fecha_ingreso", "ipp"))
    res = materialize(builds.resolutions_frame(spark, base).select(
        "ipp_canonico", "fecha_resolucion", "categoria_resolucion", "fuente_raw"))
    linked = materialize(builds.linked_frame(cases, res).select("ipp_canonico", "dias_hasta_primera_resolucion"))
    return quality.quality_gates(cases, res, linked, builds.indicator_frames(spark, base)[0])


def cases_csv_export(spark, base):
    """Write the cases table as headed UTF-8 CSV and read it back typed."""
    cases = builds.cases_frame(spark, base)
    path = output_path(spark, base, "cases_csv")
    write_csv(cases, path)
    back = read_csv(spark, path, cases.schema)
    return back.select("row_id", "fecha_ingreso", "anio", "ipp", "delito_raw", "caratula_anonimizada",
                       "estado_match_ministerio")


# --- streaming --------------------------------------------------------------

def ruling_metrics_stream(spark, base):
    """Per-case ruling metrics kept current from the ruling lines as a stream."""
    out = incremental.ruling_metrics_stream(spark, base, output_path(spark, base, "streams/ruling_metrics"))
    return out.select("ipp_canonico", "n_resoluciones", "fecha_primera_resolucion",
                      "fecha_ultima_resolucion", "categorias_resolucion", "tiene_cierre_proceso",
                      "tiene_rebeldia")


def intake_month_stream(spark, base):
    """Opened cases per court and month kept current from the intake stream."""
    return incremental.intake_month_stream(spark, base, output_path(spark, base, "streams/intake_months"))


# --- incremental refreshes --------------------------------------------------

def current_file_refresh(spark, base):
    """Replace only the current workbook's slice of the table that ``resolutions_build`` writes."""
    out = refresh.refresh_resolutions(spark, base, output_path(spark, base, "resolutions"))
    return out.select("row_id", "parte_idx", "ipp_canonico", "categoria_resolucion", "fuente_raw")


def linkage_refresh_merge(spark, base):
    """Merge changed per-case ruling metrics into the bucketed linked table."""
    out = refresh.merge_linkage(spark, builds.cases_frame(spark, base), builds.resolutions_frame(spark, base),
                        output_path(spark, base, "linked_cases_by_bucket"), rows=builds.case_count(spark, base))
    return out.select("row_id", "ipp_canonico", "n_resoluciones", "dias_hasta_primera_resolucion",
                      "dias_proceso")


# --- further reports ---------------------------------------------------------

def court_monthly_backlog(spark, base):
    """Per court and month: opened, first-ruled and still pending cases."""
    return reports.court_monthly_backlog(_linked_dates(spark, base))


def procedure_offence_lags(spark, base):
    """Median days to first ruling per procedure and offence pair."""
    return reports.procedure_offence_lags(_linked(spark, base))


def ruling_category_mix(spark, base):
    """Per court and ruling year, parts and share of each ruling category."""
    return reports.ruling_category_mix(builds.resolutions_frame(spark, base))


# --- build stages exposed on their own -------------------------------------

def match_status(spark, base):
    """Catalog match state of every case with the inputs it is decided from."""
    return builds.cases_frame(spark, base).select(
        "row_id", "delito_estandar", "es_proceso_especial", "delito_informado",
        "objetivo_ministerio", "codigo_delito_ministerio", "estado_match_ministerio")


def elapsed_days(spark, base):
    """Whole days from intake to the first and last ruling of every case."""
    return _linked_dates(spark, base).select(
        "row_id", "fecha_ingreso", "fecha_primera_resolucion", "fecha_ultima_resolucion",
        "dias_hasta_primera_resolucion", "dias_proceso")


def category_flags(spark, base):
    """The seven outcome flags of every canonical case id."""
    return linkage.case_metrics(builds.resolutions_frame(spark, base)).select(
        "ipp_canonico", *[flag for _, flag in profile.OUTCOME_CATEGORIES])


def dictionary_scan(spark, base):
    """The four lookup dictionaries with their cleaned keys, in one long table."""
    t = _t(spark, base)
    parts = [
        t.offence_dictionary.select(F.lit("delitos").alias("diccionario"), "entry_no",
                                    F.col("delito_fuente").alias("fuente"),
                                    F.col("delito_estandar").alias("estandar"),
                                    match_key(F.col("delito_fuente")).alias("clave")),
        t.offence_bridge.select(F.lit("ministerio").alias("diccionario"), "entry_no",
                                F.col("delito_estandar").alias("fuente"),
                                F.col("objetivo_ministerio").alias("estandar"),
                                match_key(F.col("delito_estandar")).alias("clave")),
        t.procedure_dictionary.select(F.lit("tramites").alias("diccionario"), "entry_no",
                                      F.col("tramite_fuente").alias("fuente"),
                                      F.col("tramite_estandar").alias("estandar"),
                                      clean_procedure(F.col("tramite_fuente")).alias("clave")),
        t.ruling_dictionary.select(F.lit("resoluciones").alias("diccionario"), "entry_no",
                                   F.col("token_normalizado").alias("fuente"),
                                   F.col("resolucion_canonica").alias("estandar"),
                                   token_key(F.col("token_normalizado")).alias("clave")),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


# --- repeated and late lines -------------------------------------------------

def intake_dedup(spark, base):
    """Writes the register without lines typed twice, and those lines apart; tells which line stays for each."""
    intake = _t(spark, base).case_intake
    found = materialize(repeats.find_repeats(intake))
    extra = found.filter("es_repetida")
    publish(intake.join(extra, "row_id", "left_anti").select(intake.columns), output_path(spark, base, "intake_cleared"),
            [], "intake_cleared")
    publish(intake.join(extra.select("row_id", "fila_conservada"), "row_id").select(*intake.columns, "fila_conservada"),
            output_path(spark, base, "intake_repeats"), [], "intake_repeats")
    return intake.select("row_id").join(found, "row_id", "left").select(
        "row_id", F.coalesce("fila_conservada", "row_id").alias("fila_conservada"),
        F.coalesce("es_repetida", F.lit(False)).alias("es_repetida"), F.coalesce("veces", F.lit(1)).alias("veces"))


def late_entry_audit(spark, base):
    """Per court, register lines by how long after their date they were typed."""
    return entry_dates.late_entry_audit(_t(spark, base).case_intake)


def undated_line_recovery(spark, base):
    """A proposed date for every register line whose own can't be read."""
    return entry_dates.undated_line_recovery(_t(spark, base).case_intake)


# --- cases over time ---------------------------------------------------------

def ruling_transitions(spark, base):
    """Which kind of ruling follows which, how often and how fast."""
    return timelines.ruling_transitions(builds.resolutions_frame(spark, base))


def closure_survival(spark, base):
    """Share of cases still open after so many days, per intake year, open cases included."""
    return timelines.closure_survival(with_case_id(builds.case_dates_frame(spark, base), "ipp"),
                                      builds.resolutions_frame(spark, base))


def stalled_cases(spark, base, min_days: int = 180):
    """Open cases without any event for half a year or more, with court and desk."""
    cases = C.intake_prepare(_t(spark, base).case_intake).select(
        "row_id", "dependencia", "responsable", "fecha_ingreso", "ipp")
    return timelines.stalled_cases(with_case_id(cases, "ipp"), builds.resolutions_frame(spark, base), min_days)


def filtered_cases_export(spark, base, years=(2024, 2025), offences=(), statuses=("match_ambiguo", "sin_match")):
    """Writes the linked rows of chosen cases as headed UTF-8 CSV and reads them back typed."""
    cases = reports.choose_cases(builds.cases_frame(spark, base), years, offences, statuses)
    chosen = builds.linked_frame(cases, builds.resolutions_frame(spark, base))
    path = output_path(spark, base, "filtered_cases_csv")
    write_csv(chosen, path)
    return read_csv(spark, path, chosen.schema).select(
        "row_id", "dependencia", "fecha_ingreso", "anio", "ipp", "caratula_anonimizada", "delito_raw", "delito_estandar",
        "estado_match_ministerio", "ipp_canonico", "n_resoluciones", "categorias_resolucion", "fecha_primera_resolucion",
        "dias_proceso")


# --- care of the dictionaries ------------------------------------------------

def offence_variant_clusters(spark, base):
    """Offence spellings unknown to the dictionary, grouped by a looser key, each with a proposed standard."""
    return curation.variant_clusters(builds.cases_frame(spark, base), _t(spark, base).offence_dictionary)


def dictionary_trial(spark, base):
    """What would change if the proposed offence dictionary rows were accepted.

    Register text is cleaned once and written; the cases as they are, the
    proposals and the trial cases all start from there. Writes the proposed rows
    for the curator and stops if the trial cases break the cases contract.
    """
    t = _t(spark, base)
    cleaned = materialize(C.clean_register(spread(t.case_intake)).select(*curation.CLEANED_COLUMNS))
    lookups_ = (t.offence_bridge, t.offence_catalog, t.procedure_dictionary)
    clusters = curation.variant_clusters(C.complete_cases(cleaned, t.offence_dictionary, *lookups_), t.offence_dictionary)
    added = publish(curation.proposed_rows(clusters, t.offence_dictionary),
                    output_path(spark, base, "proposed_offence_rows"), [], "proposed_offence_rows")
    trial = t.offence_dictionary.unionByName(added)
    contracts.enforce(C.complete_cases(cleaned, trial, *lookups_), contracts.cases_checks(), "trial_cases")
    return curation.changed_standards(cleaned, t.offence_dictionary, trial, t.offence_bridge, t.offence_catalog)


def dictionary_usage(spark, base):
    """How often the data uses each dictionary row, and which rows are dead or hidden."""
    cases = materialize(curation.lookup_counts(builds.cases_frame(spark, base)))
    return curation.dictionary_usage(_dictionary_keys(spark, base), cases, rulings.split_explode(
        _t(spark, base).ruling_rows.select("row_id", "resolucion")))
