"""Header conforming, token inventory, run profile and gates, brute force."""

import os
import re
from collections import defaultdict

import numpy as np
import pyarrow.parquet as pq
import pytest

import expected as model
from legajo import jobs, profile


@pytest.fixture(scope="module", params=["odd", "small"])
def base(request, odd, small):
    path = odd if request.param == "odd" else small
    if not os.path.isdir(path):
        pytest.skip("no data")
    return path


def _rows(base, table):
    return pq.read_table(os.path.join(base, f"{table}.parquet")).to_pylist()


def test_header_conform(spark, base):
    got = {r.header_id: (r.folded, r.columna) for r in jobs.header_conform(spark, base).collect()}
    intake = dict(profile.INTAKE_HEADER_ALIASES)
    ruling = dict(profile.RULING_HEADER_ALIASES)
    indicators = dict(profile.INDICATOR_HEADER_ALIASES)
    for r in _rows(base, "sheet_headers"):
        text = r["header_text"]
        folded = None
        if text is not None:
            folded = re.sub(r"\s+", " ", model.fold(text.strip().lower())).replace("°", "n").strip()
        name = r["source_file"].rsplit("/", 1)[-1]
        if name.startswith("registro_"):
            col = intake.get(folded)
        elif name.startswith("resoluciones_"):
            col = ruling.get(text)
        elif name.startswith("indicadores"):
            col = indicators.get(folded)
        else:
            col = None
        assert got[r["header_id"]] == (folded, col), text


def test_token_inventory(spark, base):
    dic = {model.token_key(r["token_normalizado"]) for r in _rows(base, "ruling_dictionary")} - {None}
    tags = dict(profile.RULING_SOURCES)
    freq, sources, spellings = defaultdict(int), defaultdict(set), defaultdict(set)
    for r in _rows(base, "ruling_rows"):
        for p in model.split_cell(r["resolucion"]):
            k = model.token_key(p)
            if k is None:
                continue
            freq[k] += 1
            sources[k].add(tags[r["source_file"].rsplit("/", 1)[-1]])
            spellings[k].add(p)
    got = {r.token_normalizado: r for r in jobs.ruling_token_inventory(spark, base).collect()}
    assert set(got) == set(freq)
    for k, n in freq.items():
        g = got[k]
        assert (g.frecuencia_total, g.datasets_presentes, g.en_diccionario) == (n, len(sources[k]), k in dic)
        assert 1 <= len(g.ejemplos_raw) <= 3 and set(g.ejemplos_raw) <= spellings[k]


def test_run_profile_and_gates(spark, base):
    prof = {r.metric: r.value for r in jobs.run_profile(spark, base).collect()}
    cases = jobs.cases_build(spark, base).toPandas()
    intake = _rows(base, "case_intake")
    assert prof["rows_read"] == len(intake)
    assert prof["rows_kept"] == len(cases)
    assert prof["rows_not_blank"] - prof["rows_kept"] == prof["rows_bad_or_early_date"]
    for state, n in cases.estado_match_ministerio.value_counts().items():
        assert prof[f"status_{state}"] == n
    gates = {r.gate: (r.valor, r.passed) for r in jobs.register_quality_gates(spark, base).collect()}
    assert set(gates) == {"share_sin_match", "id_overlap", "median_first_lag", "case_volume",
                          "sources_present", "slugs_present"}
    assert gates["case_volume"][0] == len(cases)
    linked = jobs._linked(spark, base).toPandas()
    lags = linked.dias_hasta_primera_resolucion.dropna()
    if len(lags):
        assert gates["median_first_lag"][0] == pytest.approx(float(np.median(lags)))
