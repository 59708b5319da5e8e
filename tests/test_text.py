"""Cleaning expressions against the row-at-a-time statement of the rules."""

import os

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

import expected as model
from legajo import jobs, profile
from legajo.functions import text
from legajo.operators.cases import clean_register
from legajo.operators.rulings import with_ruling_dates
from legajo.sources.tables import SCHEMAS


def _column(base, table, col):
    tb = pq.read_table(os.path.join(base, f"{table}.parquet"), columns=["row_id", col])
    return dict(zip(tb.column("row_id").to_pylist(), tb.column(col).to_pylist()))


def _result(df, col):
    return {r[0]: r[1] for r in df.select(df.columns[0], col).collect()}


@pytest.fixture(scope="module", params=["odd", "small"])
def base(request, odd, small):
    path = odd if request.param == "odd" else small
    if not os.path.isdir(path):
        pytest.skip("no data")
    return path


def _compare(got, raw, fn):
    bad = [(k, raw[k], got[k], fn(raw[k])) for k in raw if got[k] != fn(raw[k])]
    assert not bad, bad[:5]


def test_fold_accents(spark, base):
    raw = _column(base, "case_intake", "delito")
    _compare(_result(jobs.fold_accents_job(spark, base), "folded"), raw, model.fold)


def test_clean_text(spark, base):
    raw = _column(base, "case_intake", "delito")
    _compare(_result(jobs.clean_text_job(spark, base), "limpio"), raw, model.clean_text)


def test_match_key(spark, base):
    raw = _column(base, "case_intake", "delito")
    _compare(_result(jobs.match_key_job(spark, base), "clave"), raw, model.match_key)


def test_clean_procedure(spark, base):
    raw = _column(base, "case_intake", "tipo_tramite")
    _compare(_result(jobs.clean_procedure_job(spark, base), "limpio"), raw, model.clean_procedure)


def test_token_key(spark, base):
    raw = _column(base, "ruling_rows", "resolucion")
    _compare(_result(jobs.token_key_job(spark, base), "clave"), raw, model.token_key)


def test_sentinels(spark, base):
    raw = _column(base, "case_intake", "delito")
    _compare(_result(jobs.sentinel_to_null(spark, base), "delito_limpio"), raw, model.offence_text)
    raw = _column(base, "case_intake", "tipo_tramite")
    _compare(_result(jobs.sentinel_to_null(spark, base), "tramite_limpio"), raw, model.procedure_text)


def test_rewrite_rules(spark, base):
    raw = _column(base, "case_intake", "delito")
    got = _result(jobs.rewrite_rules(spark, base), "delito_reescrito")
    _compare(got, raw, lambda s: model.rewrite(model.offence_text(s)))


def test_attempt(spark, base):
    raw = _column(base, "case_intake", "delito")
    df = jobs.attempt_extract(spark, base)
    flags, rest = _result(df, "tentativa"), _result(df, "delito_sin_tentativa")
    for k, v in raw.items():
        assert (flags[k], rest[k]) == model.attempt(model.offence_text(v)), v


def test_slugify(spark, base):
    tb = pq.read_table(os.path.join(base, "indicator_rows.parquet"), columns=["row_id", "indicador"])
    raw = dict(zip(tb.column("row_id").to_pylist(), tb.column("indicador").to_pylist()))
    _compare(_result(jobs.slugify_job(spark, base), "indicador_slug"), raw, model.slug)


def test_case_ids(spark, base):
    raw = _column(base, "case_intake", "ipp")
    _compare(_result(jobs.case_id_classify(spark, base), "tipo_ipp"), raw, model.classify_id)


def test_canonical_ids(spark, base):
    tb = pq.read_table(os.path.join(base, "ruling_rows.parquet"), columns=["row_id", "ipp", "ipp_normalizada"])
    rows = zip(tb.column("row_id").to_pylist(), tb.column("ipp").to_pylist(),
               tb.column("ipp_normalizada").to_pylist())
    got = jobs.case_id_canonical(spark, base).collect()
    got = {r.row_id: (r.tipo_ipp, r.ipp_canonico) for r in got}
    for rid, ipp, norm in rows:
        assert got[rid] == (model.classify_id(ipp), model.canonical_id(ipp, norm)), (ipp, norm)


def test_mixed_dates(spark, base):
    raw = _column(base, "ruling_rows", "anio_celda")
    got = {r.row_id: (r.fecha_resolucion, r.anio_resolucion, r.mes_resolucion)
           for r in jobs.mixed_date_parse(spark, base).collect()}
    for k, v in raw.items():
        assert got[k] == model.year_or_date(v), v


def test_split_explode(spark, base):
    raw = _column(base, "ruling_rows", "resolucion")
    got = {}
    for r in jobs.split_explode(spark, base).collect():
        got.setdefault(r.row_id, []).append((r.parte_idx, r.parte, r.n_partes, r.multi))
    for k, v in raw.items():
        parts = model.split_cell(v)
        want = [(i, p, len(parts), len(parts) >= 2) for i, p in enumerate(parts)] or [(0, None, 0, False)]
        assert sorted(got[k]) == want, v


@pytest.mark.parametrize("value,expected", [
    ("robo (en tentativa)", "robo en tentativa"),
    ("hurto... agravado", "hurto. agravado"),
    (",,hurto..", "hurto"),
    ("...", None),
    ("  Lesiones \tleves ", "lesiones leves"),
    (None, None),
])
def test_clean_text_examples(spark, value, expected):
    df = spark.createDataFrame([(value,)], "s string")
    assert df.select(text.clean_text(F.col("s"))).first()[0] == expected


@pytest.mark.parametrize("value,expected", [
    ("ñandú", "nandu"), ("", ""), ("Ó x", "O x"), ("á", "a"), ("Ĳ", "IJ"), (None, None),
])
def test_fold_examples(spark, value, expected):
    df = spark.createDataFrame([(value,)], "s string")
    assert df.select(text.fold_accents(F.col("s"))).first()[0] == expected


def test_fold_idempotent(spark, small):
    df = jobs.fold_accents_job(spark, small)
    again = df.select(text.fold_accents(F.col("folded")).alias("f2"), "folded")
    assert again.filter(~F.col("f2").eqNullSafe(F.col("folded"))).count() == 0


@pytest.mark.parametrize("value,expected", [
    ("hurto en tva.", "hurto tentativa"), ("robo en grado de tentativa", "robo tentativa"), ("amenazas", "amenazas"), (None, None),
])
def test_rewrite_examples(spark, value, expected):
    rewritten = text.apply_rewrite_rules(F.col("s"), profile.OFFENCE_REWRITE_RULES)
    assert spark.createDataFrame([(value,)], "s string").select(rewritten).first()[0] == expected


def _uses(spark, table, step, function):
    """How often the plan of ``step`` over a table calls a function per row."""
    rows = spark.range(1).select(*[F.col("id").cast(f.dataType).alias(f.name) for f in SCHEMAS[table]])
    return step(rows)._jdf.queryExecution().optimizedPlan().toString().count(f"{function}(")


def test_register_texts_are_cleaned_once(spark):
    # every cleaner lower-cases its text a single time: one offence, one procedure
    assert _uses(spark, "case_intake", clean_register, "lower") == 2


def test_bare_years_are_read_once(spark):
    assert _uses(spark, "ruling_rows", with_ruling_dates, "regexp_extract") == 1


def test_any_of_finds_what_each_pattern_finds(spark):
    patterns = [r"\bx\b", r"\bp/\s*", r"\bab|cd", "ef"]
    df = spark.createDataFrame([(v,) for v in ("x", "ax", "a p/", "ap/", "ab", "xcd", "zef", "b")], "s string")
    each = F.lit(False)
    for p in patterns:
        each = each | F.col("s").rlike(p)
    assert df.filter(F.col("s").rlike(text._any_of(patterns)) != each).count() == 0
