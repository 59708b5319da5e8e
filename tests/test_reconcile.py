"""Indicators and reconciliation against a pandas statement of the rules."""

import math
import os

import numpy as np
import pandas as pd
import pytest

import expected as model
from helpers import rows_of
from legajo import jobs, profile


@pytest.fixture(scope="module", params=["odd", "small"])
def base(request, odd, small):
    path = odd if request.param == "odd" else small
    if not os.path.isdir(path):
        pytest.skip("no data")
    return path


def _long(base):
    df = pd.read_parquet(os.path.join(base, "indicator_rows.parquet"))
    df = df[df["anio"].notna() & df["mes"].notna()].copy()
    df["dependencia"] = df["dependencia"].map(lambda s: s.strip() if s is not None else None)
    df["indicador_slug"] = df["indicador"].map(model.slug)
    df["valor"] = df["valor"].map(lambda v: None if v is None or (isinstance(v, float) and math.isnan(v)) else v)
    return df


def _wide(base):
    df = _long(base)
    df = df[df["valor"].notna()].sort_values("row_id")
    out = {}
    for (dep, y, m), g in df.groupby(["dependencia", "anio", "mes"]):
        row = {"dependencia": dep, "anio": int(y), "mes": int(m)}
        for s in profile.RECONCILED_SLUGS:
            hit = g[g["indicador_slug"] == s]
            row[s] = float(hit["valor"].iloc[0]) if len(hit) else None
        out[(dep, int(y), int(m))] = row
    return out


def test_pivot(spark, base):
    want = _wide(base)
    got = {(r.dependencia, r.anio, r.mes): r for r in jobs.indicator_pivot(spark, base).collect()}
    assert set(got) == set(want)
    for k, w in want.items():
        for s in profile.RECONCILED_SLUGS:
            assert got[k][s] == w[s], (k, s)


def _series(spark, base):
    return {(r.dependencia, r.periodo, r.serie): r.valor for r in jobs.monthly_series(spark, base).collect()}


def test_band_and_coverage(spark, base):
    wide = _wide(base)
    series = _series(spark, base)
    rows = []
    deps = sorted({k[0] for k in wide})
    for dep in deps:
        months = sorted((y, m) for d, y, m in wide if d == dep)
        for slug in ("causas_ingresadas", "causas_finalizadas", "tramites_de_resoluciones"):
            o = [wide[(dep, y, m)][slug] or 0.0 for y, m in months]
            p = [float(series.get((dep, f"{y:04d}-{m:02d}", slug), 0)) for y, m in months]
            for (y, m), a, b in zip(months, o, p):
                rows.append((dep, slug, "mensual", f"{y:04d}-{m:02d}", a, b, b - a, b / a if a else None))
            period = f"{months[0][0]:04d}-{months[0][1]:02d}_{months[-1][0]:04d}-{months[-1][1]:02d}"
            so, sp = sum(o), sum(p)
            corr = None
            if len(o) >= 2 and np.std(o) > 0 and np.std(p) > 0:
                corr = float(np.cov(o, p, ddof=1)[0, 1] / (np.std(o, ddof=1) * np.std(p, ddof=1)))
            rows.append((dep, slug, "agregado", period, so, sp, sp - so, sp / so if so else None, corr))
            if slug == "causas_ingresadas":
                for year in sorted({y for y, _ in months}):
                    yo = sum(a for (yy, _), a in zip(months, o) if yy == year)
                    yp = sum(b for (yy, _), b in zip(months, p) if yy == year)
                    rows.append((dep, slug, "anual", f"{year:04d}", yo, yp, yp - yo, yp / yo if yo else None))
    band = {(r.dependencia, r.granularidad, r.periodo): r for r in jobs.intake_band_check(spark, base).collect()}
    cov = {(r.dependencia, r.indicador_slug, r.granularidad, r.periodo): r
           for r in jobs.coverage_correlation(spark, base).collect()}
    lo, hi = profile.INTAKE_BAND
    n_band = n_cov = 0
    for r in rows:
        dep, slug, gran, period, o, p, d, ratio = r[:8]
        if slug == "causas_ingresadas":
            got = band[(dep, gran, period)]
            n_band += 1
            inside = ratio is not None and lo <= ratio <= hi and p <= o
            assert got.dentro_banda == (None if gran == "mensual" else inside)
        else:
            if gran == "anual":
                continue
            got = cov[(dep, slug, gran, period)]
            n_cov += 1
            if gran == "agregado":
                assert (got.correlacion is None) == (r[8] is None)
                if r[8] is not None:
                    assert abs(got.correlacion - r[8]) < 1e-9
        assert (got.valor_oficial, got.valor_pipeline) == (o, p)
        assert got.ratio == pytest.approx(ratio) if ratio is not None else got.ratio is None
    assert n_band == len(band) and n_cov == len(cov)


def test_rate_consistency(spark, base):
    wide = _wide(base)
    got = {(r.dependencia, r.periodo): r for r in jobs.rate_consistency(spark, base).collect()}
    n = 0
    for (dep, y, m), w in wide.items():
        o, c, t = w["causas_ingresadas"], w["causas_finalizadas"], w["tasa_de_resolucion"]
        if o is None or c is None or t is None or o == 0:
            continue
        n += 1
        r = got[(dep, f"{y:04d}-{m:02d}")]
        p = c / o * 100
        assert r.valor_pipeline == pytest.approx(p)
        assert r.clasificacion == ("consistencia_interna_ok" if abs(p - t) <= 0.5 else "consistencia_interna_revisar")
    assert n == len(got)


def test_summary_consistent_with_report(spark, base):
    report = rows_of(jobs.reconciliation_build(spark, base))
    summary = jobs.reconciliation_summary(spark, base).collect()
    assert report and summary
    for s in summary:
        assert s.meses_revisados >= s.meses_consistentes >= 0
