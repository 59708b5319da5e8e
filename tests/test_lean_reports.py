"""Reports on dates and ids clean no offence text and equal the same report over the full cases table."""

import pytest

from helpers import same_rows
from legajo import jobs
from legajo.functions.identifiers import with_case_id
from legajo.operators import linkage, reconcile, reports
from legajo.plans import builds

OVER_CASES = {"monthly_trend": reports.monthly_trend, "yearly_peak": reports.yearly_peak}
OVER_LINKED = {
    "case_resolution_join": lambda linked: linked.select(*linkage.LINK_COLUMNS),
    "management_kpis": reports.management_kpis,
    "cohort_status": reports.cohort_status,
    "court_monthly_backlog": reports.court_monthly_backlog,
}


@pytest.fixture(scope="module")
def full(spark, odd):
    cases = builds.cases_frame(spark, odd).checkpoint()
    rulings = builds.resolutions_frame(spark, odd).checkpoint()
    return cases, rulings, builds.linked_frame(cases, rulings).checkpoint()


@pytest.mark.parametrize("name", [*OVER_CASES, *OVER_LINKED, "monthly_series", "link_audit"])
def test_equals_report_over_full_cases(spark, odd, full, name):
    cases, rulings, linked = full
    found = getattr(jobs, name)(spark, odd)
    assert "delito_limpio" not in found._jdf.queryExecution().optimizedPlan().toString()
    if name == "monthly_series":
        want = reconcile.monthly_series(cases, rulings)
    elif name == "link_audit":
        want = linkage.link_audit(linked, rulings)
    else:
        want = OVER_CASES[name](cases) if name in OVER_CASES else OVER_LINKED[name](linked)
    assert same_rows(found, want)


@pytest.mark.parametrize("name", ["coverage_correlation", "intake_band_check", "reconciliation_summary"])
def test_monthly_counts_are_derived_once(spark, odd, name):
    """These reports read the counts several times, so they start from written ones and not from the lines."""
    plan = getattr(jobs, name)(spark, odd)._jdf.queryExecution().optimizedPlan().toString()
    assert "anio_celda" not in plan and "fecha_ingreso" not in plan


@pytest.mark.parametrize("name", ["register_quality_gates", "court_scorecard"])
def test_writes_no_column_that_nobody_reads(spark, odd, monkeypatch, name):
    written = []
    keep = jobs.materialize
    monkeypatch.setattr(jobs, "materialize", lambda df: written.append(set(df.columns)) or keep(df))
    getattr(jobs, name)(spark, odd)
    assert written and not set().union(*written) & {
        "delito_limpio", "caratula_anonimizada", "resolucion_raw", "ipp_original", "categorias_resolucion"}


def test_repeated_ids_are_found_before_any_cleaning(spark, odd, full):
    found = jobs.repeated_case_ids(spark, odd)
    assert "LeftSemi" in found._jdf.queryExecution().optimizedPlan().toString()
    want = reports.repeated_case_ids(with_case_id(full[0], "ipp"))
    assert want.count() and same_rows(found, want)


def test_run_profile_writes_tallies_only(spark, odd, full, monkeypatch):
    written = []
    keep = jobs.materialize
    monkeypatch.setattr(jobs, "materialize", lambda df: written.append(keep(df)) or written[-1])
    found = {r.metric: r.value for r in jobs.run_profile(spark, odd).collect()}
    cases = full[0]
    assert [set(w.columns) & {"row_id", "ipp"} for w in written] == [set()]
    assert found["rows_kept"] == cases.count()
    assert found["distinct_ipp"] == cases.filter("ipp is not null").select("ipp").distinct().count()
    assert found["agravado_flag"] == cases.filter("agravado_flag").count()


def test_spellings_are_grouped_after_counting(spark, odd):
    """No condition on a group's letters is tested on every case."""
    plan = jobs.offence_variant_clusters(spark, odd)._jdf.queryExecution().optimizedPlan().toString()
    cases_side = [line for line in plan.split("\n") if "Filter" in line and "delito_sin_tentativa" in line]
    assert "array_distinct" in plan and not any("array_distinct" in line for line in cases_side)
