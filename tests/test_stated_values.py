"""Small tables, made up for these tests, whose results are written out value by value."""

from datetime import date, datetime

import pytest
from pyspark.sql import functions as F

from legajo import jobs, profile
from legajo.functions.text import apply_rewrite_rules
from legajo.operators import indicators, lookups, reconcile, reports

#: for each rewrite rule, in order, a text that it changes and what the rule alone makes of it
REWRITTEN = [
    ("robo en tva", "robo tentativa"),
    ("tva robo", "tentativa robo"),
    ("robo en grado de tentativa", "robo tentativa"),
    ("robo grado de tentativa", "robo tentativa"),
    ("lesiones x arma", "lesiones por arma"),
    ("robo p/ banda", "robo por banda"),
    ("res. a la autoridad", "resistencia a la autoridad"),
    ("atentado a la au", "atentado a la autoridad"),
    ("violacion de dom", "violacion de domicilio"),
    ("violacion de domic", "violacion de domicilio"),
    ("robo de vehic", "robo de vehiculo"),
    ("robo de vehicul", "robo de vehiculo"),
    ("robo en via publ", "robo en via publica"),
    ("robo en via pub", "robo en via publica"),
    ("huto simple", "hurto simple"),
    ("hurto rn", "hurto"),
    ("hurto en entativa", "hurto en tentativa"),
    ("lesioens culposas", "lesiones culposas"),
    ("lesioes culposas", "lesiones culposas"),
    ("lesones culposas", "lesiones culposas"),
    ("lesioens leves", "lesiones leves"),
    ("lesiones levs", "lesiones leves"),
    ("lesones leves", "lesiones leves"),
    ("lesiones leves-amenazas", "lesiones leves y amenazas"),
    ("amanazas", "amenazas"),
    ("amenanzas", "amenazas"),
    ("robo agrabado", "robo agravado"),
    ("amenaza agrabada", "amenaza agravada"),
    ("robo agvdo", "robo agravado"),
    ("robo agdo", "robo agravado"),
    ("robo en pobaldo", "robo en poblado"),
    ("robo pro banda", "robo por banda"),
    ("robo de behiculo", "robo de vehiculo"),
    ("via puvlica", "via publica"),
    ("comercialiacion de armas", "comercializacion de armas"),
    ("uso de estupefefacientes", "uso de estupefacientes"),
    ("uso de estupefaciones", "uso de estupefacientes"),
    ("desobedencia", "desobediencia"),
    ("exibiciones obsenas", "exhibiciones obscenas"),
    ("uso de estupef", "uso de estupefacientes"),
    ("tenencia estupefacientes", "tenencia de estupefacientes"),
    ("tenencia de estupefacientes p/ comer", "tenencia de estupefacientes con fines de comercializacion"),
    ("tenencia de estupefacientes con fines de comerc", "tenencia de estupefacientes con fines de comercializacion"),
    ("tenencia de estupefacientes con fines de comer", "tenencia de estupefacientes con fines de comercializacion"),
    ("tenencia de estupefacientes con fines de com", "tenencia de estupefacientes con fines de comercializacion"),
]

CLOSING = ["cierre de proceso", "salida alternativa", "elevacion a juicio", "competencia", "medida de seguridad",
           "medidas alternativas"]


def found(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def test_each_rewrite_rule_alone(spark):
    one = spark.range(1)
    rules = list(zip(profile.OFFENCE_REWRITE_RULES, REWRITTEN, strict=True))
    got = one.select(*[apply_rewrite_rules(F.lit(text), [rule]).alias(f"r{i}") for i, (rule, (text, _)) in enumerate(rules)])
    assert list(got.first()) == [want for _, want in REWRITTEN]


def test_monthly_series(spark):
    cases = spark.createDataFrame(
        [("A", datetime(2024, 1, 1)), ("A", datetime(2024, 1, 31, 23, 59)), ("A", datetime(2024, 2, 1)),
         ("B", datetime(2024, 1, 5)), (None, datetime(2023, 12, 31))], "dependencia string, fecha_ingreso timestamp")
    rulings = spark.createDataFrame(
        [("A", datetime(2024, 3, 1), "rebeldia"), ("A", datetime(2024, 3, 2), None), ("A", None, "cierre de proceso"),
         ("A", datetime(2024, 4, 30), "sin_match"), ("A", datetime(2024, 4, 30), "competencia"),
         *((f"court of {c}", datetime(2024, 5, 1), c) for c in CLOSING)],
        "dependencia string, fecha_resolucion timestamp, categoria_resolucion string")
    assert found(reconcile.monthly_series(cases, rulings)) == sorted([
        ("A", "2024-01", "causas_ingresadas", 2), ("A", "2024-02", "causas_ingresadas", 1),
        ("B", "2024-01", "causas_ingresadas", 1), (None, "2023-12", "causas_ingresadas", 1),
        ("A", "2024-03", "tramites_de_resoluciones", 2),
        ("A", "2024-04", "tramites_de_resoluciones", 2), ("A", "2024-04", "causas_finalizadas", 1),
        *((f"court of {c}", "2024-05", s, 1) for c in CLOSING for s in ("tramites_de_resoluciones", "causas_finalizadas")),
    ], key=repr)


def test_reconciliation_summary(spark):
    report = spark.createDataFrame(
        [("A", "causas_ingresadas", "agregado", "ingresos", 0.98, True, None, "ok"),
         ("A", "causas_ingresadas", "mensual", "ingresos", 3.5, False, None, "revisar"),
         ("A", "tasa", "mensual", "consistencia_interna", 1.0, None, None, "consistencia_interna_ok"),
         ("A", "tasa", "mensual", "consistencia_interna", 2.0, None, None, "consistencia_interna_revisar"),
         ("B", "causas_finalizadas", "agregado", "cobertura", 0.4, None, 0.75, "parcial")],
        "dependencia string, indicador_slug string, granularidad string, nivel string, ratio double, "
        "dentro_banda boolean, correlacion double, clasificacion string")
    assert found(reconcile.reconciliation_summary(report)) == [
        ("A", "causas_ingresadas", 0.98, True, None, 0, 0), ("A", "tasa", None, None, None, 1, 2),
        ("B", "causas_finalizadas", 0.4, None, 0.75, 0, 0)]


def test_case_counts(spark):
    cases = spark.createDataFrame(
        [(2023, datetime(2023, 5, 31), "p", "hurto"), (2023, datetime(2023, 5, 1), "p", "hurto"),
         (2024, datetime(2024, 1, 1), "q", "robo"), (2024, datetime(2024, 1, 2), None, "robo"), (2024, None, "p", "robo")],
        "anio int, fecha_ingreso timestamp, tipo_tramite_estandar string, delito_estandar string")
    assert [tuple(r) for r in reports.pair_counts(cases).collect()] == [("p", "hurto", 2), ("p", "robo", 1), ("q", "robo", 1)]
    assert found(reports.monthly_trend(cases)) == [(date(2023, 5, 1), 2), (date(2024, 1, 1), 2)]
    per_year = reports.case_counts(cases, "anio", "delito_estandar")
    assert found(reports.top_offence_trend(per_year, 1)) == [(2024, "robo", 3)]
    pairs = reports.case_counts(cases, "tipo_tramite_estandar", "delito_estandar")
    assert found(reports.top_pair_matrix(pairs, 1, 2)) == [("p", "hurto", 2), ("p", "robo", 1)]
    assert found(reports.top_pair_matrix(pairs, 2, 1)) == [("p", "robo", 1), ("q", "robo", 1)]
    assert [tuple(r) for r in reports.top_procedures(cases).collect()] == [(1, "p", 3, 60.0), (2, "q", 1, 60.0)]


def test_match_quality(spark):
    cases = spark.createDataFrame(
        [("match_univoco", "si", False, False), ("match_univoco", "si", True, False), ("match_univoco", "si", False, False),
         ("sin_match", "si", False, True), ("sin_delito_informado", "no", False, False)],
        "estado_match_ministerio string, delito_informado string, posible_delito_multiple boolean, "
        "agravante_no_especificado boolean")
    got = reports.match_quality_kpis(cases).first()
    assert (got.pct_univoco, got.univoco_suficiente, got.en_cola, got.pct_cola) == (60.0, True, 3, 60.0)
    assert tuple(reports.match_quality_kpis(cases.limit(0)).first()) == (0.0, 0.0, False, 0, 0.0)


def test_indicators(spark):
    wide = spark.createDataFrame([("A", 2024, 1, 200.0, 50.0), ("A", 2024, 2, 0.0, 5.0), ("A", 2024, 3, None, 5.0)],
                                 "dependencia string, anio int, mes int, causas_ingresadas double, causas_finalizadas double")
    assert found(indicators.indicator_ratios(wide)) == [
        ("A", 2024, 1, 0.25, 25.0, 150.0), ("A", 2024, 2, None, None, -5.0), ("A", 2024, 3, None, None, None)]
    long = spark.createDataFrame([(2, "A", 2024, 2, "abiertas", 7.0), (1, "A", 2024, 1, "abiertas", None), (3, "A", 2024, 1, "otra", 1.0)],
                                 "row_id long, dependencia string, anio int, mes int, indicador_slug string, valor double")
    assert [(r.row_id, r.fecha_mes.strftime("%Y-%m-%d"), r.valor) for r in indicators.indicator_series(long, "abiertas").collect()] \
        == [(1, "2024-01-01", None), (2, "2024-02-01", 7.0)]
    with pytest.raises(indicators.UnknownIndicator, match="abiertas, otra"):
        indicators.indicator_series(long, "cerradas")


def test_dictionary_keys(spark):
    keys = spark.createDataFrame([("delitos", "robo", 4), ("delitos", "robo", 2), ("delitos", "hurto", 3), ("delitos", None, 1),
                                  ("delitos", None, 5), ("tramites", "robo", 9)],
                                 "diccionario string, clave string, entry_no long")
    assert found(lookups.dictionary_dedup(keys)) == [("delitos", "hurto", 3), ("delitos", "robo", 2), ("tramites", "robo", 9)]
    assert found(lookups.cardinality_check(keys)) == [("delitos", "robo", 2, [2, 4])]


def _landed(spark, like, folder, name, rows):
    """Writes a table with the columns of ``like``'s table of that name; columns not given are null."""
    schema = spark.read.parquet(f"{like}/{name}.parquet").schema
    spark.createDataFrame([tuple(r.get(c) for c in schema.names) for r in rows], schema).write.parquet(f"{folder}/{name}.parquet")


def test_months_and_dictionary_scan(spark, odd, tmp_path):
    base = str(tmp_path)
    _landed(spark, odd, base, "case_intake", [
        {"row_id": 1, "fecha_ingreso": "2024-02-29"}, {"row_id": 2, "fecha_ingreso": "2019-12-31"}, {"row_id": 3, "delito": "robo"}])
    assert found(jobs.month_key(spark, base)) == [(1, date(2024, 2, 1), "2024-02", 2024, 2)]
    _landed(spark, odd, base, "offence_dictionary", [{"entry_no": 1, "delito_fuente": " Róbo  SIMPLE", "delito_estandar": "robo"}])
    _landed(spark, odd, base, "offence_bridge", [{"entry_no": 2, "delito_estandar": "Hurto", "objetivo_ministerio": "HURTO"}])
    _landed(spark, odd, base, "procedure_dictionary", [{"entry_no": 3, "tramite_fuente": "Archivo", "tramite_estandar": "archivo"}])
    _landed(spark, odd, base, "ruling_dictionary", [{"entry_no": 4, "token_normalizado": None, "resolucion_canonica": "x"}])
    assert found(jobs.dictionary_scan(spark, base)) == [
        ("delitos", 1, " Róbo  SIMPLE", "robo", "robo simple"), ("ministerio", 2, "Hurto", "HURTO", "hurto"),
        ("resoluciones", 4, None, "x", None), ("tramites", 3, "Archivo", "archivo", "archivo")]
