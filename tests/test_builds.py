"""Case, ruling and linkage builds against a brute-force Python version."""

import math
import os
import re
from collections import defaultdict

import pyarrow.parquet as pq
import pytest

import expected as model
from legajo import jobs, profile


def _rows(base, table):
    return pq.read_table(os.path.join(base, f"{table}.parquet")).to_pylist()


def _first_per_key(rows, keyfn):
    out = {}
    for r in sorted(rows, key=lambda r: r["entry_no"]):
        k = keyfn(r)
        if k is not None and k not in out:
            out[k] = r
    return out


def expected_cases(base):
    offences = _first_per_key(_rows(base, "offence_dictionary"), lambda r: model.match_key(r["delito_fuente"]))
    bridge = _first_per_key(_rows(base, "offence_bridge"), lambda r: model.match_key(r["delito_estandar"]))
    procs = _first_per_key(_rows(base, "procedure_dictionary"), lambda r: model.clean_procedure(r["tramite_fuente"]))
    catalog = defaultdict(list)
    for r in _rows(base, "offence_catalog"):
        if r["vigente"] is not None and r["vigente"].strip().upper() == "SI":
            k = model.match_key(r["delito_descripcion"])
            if k is not None:
                catalog[k].append(r)

    def joined(rows, col):
        vals = sorted({r[col] for r in rows if r[col] is not None})
        return " | ".join(vals) if vals else None

    out = {}
    for r in _rows(base, "case_intake"):
        if all(r[c] is None for c in ("fecha_ingreso", "ipp", "tipo_tramite", "caratula_anonimizada", "delito")):
            continue
        ts = model.parse_iso(r["fecha_ingreso"])
        if ts is None or ts.year < 2020:
            continue
        raw = r["delito"].strip() if r["delito"] is not None else None
        limpio = model.rewrite(model.offence_text(raw))
        tent, sin = model.attempt(limpio)
        special = sin in profile.SPECIAL_PROCESSES
        k = model.match_key(sin)
        hit = offences.get(k) if k is not None else None
        std = (model.match_key(hit["delito_estandar"]) if hit else None) or k or "delito_no_informado"
        informed = "no" if std == "delito_no_informado" else "si"
        flags = {"agravado_flag": bool(re.search(profile.AGGRAVATED_PATTERN, std))}
        for name, pat in profile.AGGRAVATION_SUBTYPES:
            flags[name] = bool(re.search(pat, std))
        flags["agravante_no_especificado"] = flags["agravado_flag"] and not any(
            flags[n] for n, _ in profile.AGGRAVATION_SUBTYPES)
        multi = (not special and bool(re.search(r",|\s+y\s+", std))
                 and std not in profile.SINGLE_OFFENCE_EXCEPTIONS)
        b = bridge.get(std)
        target = model.match_key(b["objetivo_ministerio"]) if b else None
        cat = catalog.get(target, []) if target is not None else []
        n_codes = len({c["codigo_delito"] for c in cat if c["codigo_delito"] is not None})
        if special:
            state = "proceso_especial"
        elif informed == "no":
            state = "sin_delito_informado"
        elif b and b["criterio_match"] == "sin_equivalencia_definida":
            state = "sin_equivalencia_definida"
        elif n_codes == 1:
            state = "match_univoco"
        elif n_codes > 1:
            state = "match_ambiguo"
        elif target is None:
            state = "sin_equivalencia_definida"
        else:
            state = "sin_match"
        traw = r["tipo_tramite"].strip() if r["tipo_tramite"] is not None else None
        tl = model.procedure_text(traw)
        override = None
        if tl is not None:
            if re.search("declinatoria|delinatoria", tl):
                override = "declinatoria_de_competencia"
            elif re.search("^remite a|^radicacion", tl):
                override = "competencia"
            elif re.search("elevacion|requisitoria", tl):
                override = "elevacion_a_juicio_ofrece_sjp" if re.search(r"\bsjp\b", tl) else "elevacion_a_juicio"
        ph = procs.get(tl) if tl is not None else None
        tstd = override or (model.clean_procedure(ph["tramite_estandar"]) if ph else None) or tl
        out[r["row_id"]] = dict(
            fecha_ingreso=ts, anio=ts.year, ipp=r["ipp"].strip() if r["ipp"] is not None else None,
            delito_raw=raw, delito_limpio=limpio, delito_sin_tentativa=sin, delito_estandar=std,
            delito_informado=informed, tentativa=tent, es_proceso_especial=special,
            posible_delito_multiple=multi, objetivo_ministerio=target,
            descripcion_ministerio=joined(cat, "delito_descripcion"),
            articulo_ministerio=joined(cat, "delito_articulo"),
            codigo_delito_ministerio=joined(cat, "codigo_delito"),
            estado_match_ministerio=state, tipo_tramite_limpio=tl, tipo_tramite_estandar=tstd,
            **flags)
    return out


@pytest.fixture(scope="module", params=["odd", "small"])
def base(request, odd, small):
    path = odd if request.param == "odd" else small
    if not os.path.isdir(path):
        pytest.skip("no data")
    return path


def test_cases_build_matches_model(spark, base):
    want = expected_cases(base)
    got = {r["row_id"]: r.asDict() for r in jobs.cases_build(spark, base).collect()}
    assert set(got) == set(want)
    for rid, exp in want.items():
        row = got[rid]
        diff = {k: (row[k], v) for k, v in exp.items() if row[k] != v}
        assert not diff, (rid, diff)


def expected_resolutions(base):
    dic = _first_per_key(_rows(base, "ruling_dictionary"), lambda r: model.token_key(r["token_normalizado"]))
    sources = dict(profile.RULING_SOURCES)
    out = {}
    for r in _rows(base, "ruling_rows"):
        fuente = sources[r["source_file"].rsplit("/", 1)[-1]]
        tipo = model.classify_id(r["ipp"])
        key = model.canonical_id(r["ipp"], r["ipp_normalizada"])
        ts, year, month = model.year_or_date(r["anio_celda"])
        parts = model.split_cell(r["resolucion"]) or [None]
        for i, p in enumerate(parts):
            hit = dic.get(model.token_key(p)) if p is not None else None
            cat = (hit["categoria"] if hit else None) or "sin_match"
            validar = hit["validar"].strip().lower() if hit and hit["validar"] is not None else None
            out[(r["row_id"], i)] = dict(
                ipp_canonico=key, tipo_ipp=tipo, fecha_resolucion=ts, anio_resolucion=year,
                mes_resolucion=month, resolucion_canonica=hit["resolucion_canonica"] if hit else None,
                categoria_resolucion=cat, multi_resolucion_origen=len(parts) >= 2 and parts[0] is not None,
                requiere_validacion=validar == "si" or cat == "descarte" or tipo == "pp_malformada",
                fuente_raw=fuente)
    return out


def test_resolutions_build_matches_model(spark, base):
    want = expected_resolutions(base)
    got = {(r["row_id"], r["parte_idx"]): r.asDict() for r in jobs.resolutions_build(spark, base).collect()}
    assert set(got) == set(want)
    for key, exp in want.items():
        diff = {k: (got[key][k], v) for k, v in exp.items() if got[key][k] != v}
        assert not diff, (key, diff)


def test_linkage_matches_model(spark, base):
    res = expected_resolutions(base)
    per_id = defaultdict(list)
    for v in res.values():
        if v["ipp_canonico"] is not None:
            per_id[v["ipp_canonico"]].append(v)
    cases = expected_cases(base)
    got = {r["row_id"]: r.asDict() for r in jobs.case_resolution_join(spark, base).collect()}
    assert set(got) == set(cases)
    for rid, c in cases.items():
        key = model.canonical_id(c["ipp"])
        rows = per_id.get(key, []) if key is not None else []
        dates = [v["fecha_resolucion"] for v in rows if v["fecha_resolucion"] is not None]
        first, last = (min(dates), max(dates)) if dates else (None, None)

        def days(d):
            return None if d is None else math.floor((d - c["fecha_ingreso"]).total_seconds() / 86400)

        cats = {v["categoria_resolucion"] for v in rows}
        exp = dict(ipp_canonico=key, n_resoluciones=len(rows), tiene_resoluciones=bool(rows),
                   categorias_resolucion=" | ".join(sorted(cats)), fecha_primera_resolucion=first,
                   fecha_ultima_resolucion=last, dias_hasta_primera_resolucion=days(first),
                   dias_proceso=days(last))
        for cat, flag in profile.OUTCOME_CATEGORIES:
            exp[flag] = cat in cats
        diff = {k: (got[rid][k], v) for k, v in exp.items() if got[rid][k] != v}
        assert not diff, (rid, diff)
