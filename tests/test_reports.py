"""Report queries against pandas computations over the built tables."""

import os

import numpy as np
import pytest

import expected as model
from legajo import jobs, profile
from legajo.operators.cases import FLAG_COLUMNS


@pytest.fixture(scope="module", params=["odd", "small"])
def base(request, odd, small):
    path = odd if request.param == "odd" else small
    if not os.path.isdir(path):
        pytest.skip("no data")
    return path


@pytest.fixture(scope="module")
def frames(spark, base):
    cases = jobs.cases_build(spark, base).toPandas()
    linked = jobs._linked(spark, base).toPandas()
    return base, cases, linked


def _pct(a, n):
    return 100.0 * a / n if n else 0.0


def test_headline_and_flags(spark, frames):
    base, cases, _ = frames
    n = len(cases)
    h = jobs.headline_kpis(spark, base).first()
    assert h.total == n
    assert h.pct_tentativa == pytest.approx(_pct(cases.tentativa.sum(), n))
    assert h.pct_sin_match == pytest.approx(_pct((cases.estado_match_ministerio == "sin_equivalencia_definida").sum(), n))
    flags = {r.flag: (r.casos, r.pct) for r in jobs.flag_summary(spark, base).collect()}
    assert set(flags) == set(FLAG_COLUMNS)
    for f in FLAG_COLUMNS:
        assert flags[f][0] == cases[f].sum()


def test_management_and_histogram(spark, frames):
    base, _, linked = frames
    ok = linked[linked.dias_hasta_primera_resolucion >= 0]
    m = jobs.management_kpis(spark, base).first()
    assert m.total == len(linked)
    assert m.mediana_dias_primera == (int(np.median(ok.dias_hasta_primera_resolucion)) if len(ok) else 0)
    proc = ok.dias_proceso.dropna()
    assert m.mediana_dias_proceso == (int(np.median(proc)) if len(proc) else 0)
    hist = sorted(jobs.duration_histogram(spark, base).collect(), key=lambda r: r.orden)
    counts = [((ok.dias_hasta_primera_resolucion >= lo) & (ok.dias_hasta_primera_resolucion <= hi)).sum()
              for _, _, lo, hi in profile.DURATION_BINS]
    assert [r.casos for r in hist] == counts
    assert [r.mayor for r in hist].count(True) == 1
    assert hist[[r.mayor for r in hist].index(True)].casos == max(counts)


def test_cohort_and_outcomes(spark, frames):
    base, _, linked = frames
    got = {(r.anio, r.estado): r.casos for r in jobs.cohort_status(spark, base).collect()}
    est = np.where(linked.tiene_resoluciones, "con resoluciones", "sin resoluciones")
    want = linked.assign(estado=est).groupby(["anio", "estado"]).size().to_dict()
    assert got == want
    shares = jobs.outcome_shares(spark, base).collect()
    best = sorted(shares, key=lambda r: (-r.casos, r.flag))[0]
    assert [r.flag for r in shares if r.mayor] == [best.flag]
    for r in shares:
        assert r.casos == linked[r.flag].sum()


def test_top_k(spark, frames):
    base, cases, _ = frames
    counts = cases.groupby("delito_estandar").size().reset_index(name="casos")
    counts = counts.sort_values(["casos", "delito_estandar"], ascending=[False, True])
    top = jobs.top_offences(spark, base).collect()
    assert [(r.delito_estandar, r.casos) for r in sorted(top, key=lambda r: r.rank)] == \
        list(counts.head(10).itertuples(index=False, name=None))
    assert top[0].pct_top2 == pytest.approx(_pct(counts.casos.head(2).sum(), len(cases)))
    procs = cases[cases.tipo_tramite_estandar.notna()].groupby("tipo_tramite_estandar").size()
    procs = procs.reset_index(name="casos").sort_values(["casos", "tipo_tramite_estandar"], ascending=[False, True])
    tp = sorted(jobs.top_procedures(spark, base).collect(), key=lambda r: r.rank)
    assert [r.tipo_tramite_estandar for r in tp] == list(procs.tipo_tramite_estandar.head(10))
    assert tp[0].pct_lider == pytest.approx(_pct(procs.casos.iloc[0], len(cases)))
    trend = {(r.anio, r.delito_estandar): r.casos for r in jobs.top_offence_trend(spark, base).collect()}
    top5 = set(counts.delito_estandar.head(5))
    want = cases[cases.delito_estandar.isin(top5)].groupby(["anio", "delito_estandar"]).size().to_dict()
    assert trend == want
    matrix = {(r.tipo_tramite_estandar, r.delito_estandar): r.casos for r in jobs.top_pair_matrix(spark, base).collect()}
    sub = cases[cases.tipo_tramite_estandar.isin(set(procs.tipo_tramite_estandar.head(5)))
                & cases.delito_estandar.isin(set(counts.delito_estandar.head(8)))]
    assert matrix == sub.groupby(["tipo_tramite_estandar", "delito_estandar"]).size().to_dict()


def test_peak_distribution_review(spark, frames):
    base, cases, _ = frames
    years = cases.groupby("anio").size()
    peak = [r.anio for r in jobs.yearly_peak(spark, base).collect() if r.pico]
    assert peak == [sorted(years.items(), key=lambda kv: (-kv[1], kv[0]))[0][0]]
    dist = jobs.match_distribution(spark, base).collect()
    assert sum(r.pct for r in dist) == pytest.approx(100.0)
    queue = {r.row_id: r.motivos for r in jobs.review_queue(spark, base).collect()}
    for r in cases.itertuples():
        reasons = [m for m, c in (("sin cruce ministerial", r.estado_match_ministerio == "sin_match"),
                                  ("delito no informado", r.delito_informado == "no"),
                                  ("posible múltiple", r.posible_delito_multiple),
                                  ("agravante sin especificar", r.agravante_no_especificado)) if c]
        assert queue.get(r.row_id) == ("; ".join(reasons) if reasons else None)
    q = jobs.match_quality_kpis(spark, base).first()
    assert q.en_cola == len(queue)


def test_facets_and_review_lists(spark, frames):
    base, cases, _ = frames
    facets = {(r.faceta, r.valor) for r in jobs.facet_values(spark, base).collect()}
    want = ({("anio", str(y)) for y in cases.anio} | {("delito", d) for d in cases.delito_estandar}
            | {("estado", e) for e in cases.estado_match_ministerio})
    assert facets == want
    picked = {r.row_id for r in jobs.facet_filter(spark, base).collect()}
    sel = cases[cases.anio.isin([2024, 2025]) & cases.estado_match_ministerio.isin(["match_ambiguo", "sin_match"])]
    assert picked == set(sel.row_id)
    review = {(r.delito_estandar, r.estado_match_ministerio): (r.casos, r.variantes)
              for r in jobs.unmatched_offence_review(spark, base).collect()}
    sub = cases[cases.estado_match_ministerio.isin(["sin_equivalencia_definida", "sin_match", "match_ambiguo"])]
    g = sub.groupby(["delito_estandar", "estado_match_ministerio"])
    assert review == {k: (len(v), v.delito_raw.dropna().nunique()) for k, v in g}
    ids = cases.assign(k=[model.canonical_id(i) for i in cases.ipp])
    rep = {r.ipp_canonico: (r.n_filas, r.n_fechas, r.n_delitos) for r in jobs.repeated_case_ids(spark, base).collect()}
    want = {k: (len(v), v.fecha_ingreso.nunique(), v.delito_estandar.dropna().nunique())
            for k, v in ids[ids.k.notna()].groupby("k") if len(v) >= 2}
    assert rep == want


def test_duration_by_offence(spark, frames):
    base, _, linked = frames
    ok = linked[linked.dias_proceso.notna() & (linked.dias_proceso >= 0)]
    g = ok.groupby("delito_estandar").dias_proceso.agg(["size", "median"]).reset_index()
    g = g[g["size"] >= 5].sort_values(["size", "delito_estandar"], ascending=[False, True]).head(10)
    got = {r.delito_estandar: r for r in jobs.duration_by_offence(spark, base).collect()}
    assert set(got) == set(g.delito_estandar)
    for r in g.itertuples():
        assert got[r.delito_estandar].mediana_dias == pytest.approx(r.median)


def test_link_audit(spark, frames):
    base, _, linked = frames
    res = jobs.resolutions_build(spark, base).toPandas()
    a = jobs.link_audit(spark, base).first()
    cids = set(linked.ipp_canonico.dropna())
    rids = set(res.ipp_canonico.dropna())
    assert (a.n_causas, a.n_ipp_causas, a.n_ipp_resoluciones, a.n_ipp_comunes, a.n_solo_causas,
            a.n_solo_resoluciones) == (len(linked), len(cids), len(rids), len(cids & rids),
                                       len(cids - rids), len(rids - cids))
    assert a.n_filas_huerfanas == res.ipp_canonico.isin(rids - cids).sum()
    prof = {r.fuente_raw: r for r in jobs.ruling_source_profile(spark, base).collect()}
    for f, v in res.groupby("fuente_raw"):
        assert prof[f].lineas == v.row_id.nunique() and prof[f].partes == len(v)


def test_backlog_and_lags(spark, frames):
    base, _, linked = frames
    rows = jobs.court_monthly_backlog(spark, base).collect()
    by_court = {}
    for r in sorted(rows, key=lambda r: (r.dependencia, r.periodo)):
        by_court.setdefault(r.dependencia, []).append(r)
    for dep, months in by_court.items():
        sub = linked[linked.dependencia == dep]
        for r in months:
            end = r.periodo
            opened = (sub.fecha_ingreso.dt.strftime("%Y-%m") <= end).sum()
            res = sub[sub.fecha_primera_resolucion.notna()]
            done = (np.maximum(res.fecha_ingreso, res.fecha_primera_resolucion).dt.strftime("%Y-%m") <= end).sum()
            assert r.pendientes == opened - done
    lags = {(r.tipo_tramite_estandar, r.delito_estandar): r for r in jobs.procedure_offence_lags(spark, base).collect()}
    ok = linked[(linked.dias_hasta_primera_resolucion >= 0) & linked.tipo_tramite_estandar.notna()]
    g = ok.groupby(["tipo_tramite_estandar", "delito_estandar"]).dias_hasta_primera_resolucion
    want = {k: v for k, v in g.agg(["size", "median"]).iterrows() if v["size"] >= 5}
    assert set(lags) == set(want)
    for k, v in want.items():
        assert lags[k].mediana_dias_primera == pytest.approx(v["median"])


def test_court_scorecard(spark, frames):
    base, _, linked = frames
    band = {r.dependencia: r for r in jobs.intake_band_check(spark, base).collect() if r.granularidad == "agregado"}
    got = {r.dependencia: r for r in jobs.court_scorecard(spark, base).collect()}
    assert set(got) == set(linked.dependencia)
    for dep, sub in linked.groupby("dependencia"):
        r = got[dep]
        assert r.casos == len(sub)
        assert r.pct_con_resoluciones == pytest.approx(_pct(sub.tiene_resoluciones.sum(), len(sub)))
        lags = sub.dias_hasta_primera_resolucion[sub.dias_hasta_primera_resolucion >= 0]
        assert r.mediana_dias_primera == (int(np.median(lags)) if len(lags) else 0)
        assert r.pct_sin_match == pytest.approx(
            _pct((sub.estado_match_ministerio == "sin_equivalencia_definida").sum(), len(sub)))
        if dep in band:
            assert r.dentro_banda == band[dep].dentro_banda
            assert (r.ratio_ingresadas is None) == (band[dep].ratio is None)
        else:
            assert r.ratio_ingresadas is None and r.dentro_banda is None
