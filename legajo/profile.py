"""Default rule profile: word lists, rewrite rules, thresholds and bins.

Every value here is data the jobs take as an argument; a court with a
different register layout passes its own lists instead of editing code.
"""

from __future__ import annotations

# Cleaned offence texts that mean "no offence was typed".
OFFENCE_PLACEHOLDERS: tuple[str, ...] = (
    "", "nan", "none", "#value!", "#valor!", "sin delito", "s/", "s", "/", "n/a", "na",
)

# Cleaned procedure texts that mean "no procedure was typed"; `s / d` is the
# cleaned form of `s/d`, because procedure cleaning pads slashes.
PROCEDURE_PLACEHOLDERS: tuple[str, ...] = ("", "nan", "none", "n/a", "na", "sd", "s / d")

# Attempt-free offences that are really special processes.
SPECIAL_PROCESSES: tuple[str, ...] = ("amparo", "habeas corpus")

# The 45 ordered offence rewrite rules (regex, replacement), in the order they
# run: attempt forms, abbreviations, frequent typos, drug-offence phrases.
# Each rule sees the previous rule's result; replacements are space-padded.
OFFENCE_REWRITE_RULES: tuple[tuple[str, str], ...] = (
    # attempt forms
    (r"\ben\s+tva\.?\b", " tentativa "),
    (r"\btva\.?\b", " tentativa "),
    (r"\ben\s+grado\s+de\s+tentativa\b", " tentativa "),
    (r"\bgrado\s+de\s+tentativa\b", " tentativa "),
    # abbreviations
    (r"\bx\b", " por "),
    (r"\bp/\s*", " por "),
    (r"\bres\.?\s*a\s*la\s*autoridad\b", " resistencia a la autoridad "),
    (r"\bau\b", " autoridad "),
    (r"\bdom\b", " domicilio "),
    (r"\bdomic\b", " domicilio "),
    (r"\bvehic\b", " vehiculo "),
    (r"\bvehicul\b", " vehiculo "),
    (r"\bvia publ\b", " via publica "),
    (r"\bvia pub\b", " via publica "),
    # frequent typos
    (r"\bhuto\b", " hurto "),
    (r"\bhurto rn\b", " hurto "),
    (r"\bhurto en entativa\b", " hurto en tentativa "),
    (r"\blesioens\b", " lesiones "),
    (r"\blesioes\b", " lesiones "),
    (r"\blesones\b", " lesiones "),
    (r"\blesioens leves\b", " lesiones leves "),
    (r"\blesiones levs\b", " lesiones leves "),
    (r"\blesones leves\b", " lesiones leves "),
    (r"\blesiones leves-amenazas\b", " lesiones leves y amenazas "),
    (r"\bamanazas\b", " amenazas "),
    (r"\bamenanzas\b", " amenazas "),
    (r"\bagrabado\b", " agravado "),
    (r"\bagrabada\b", " agravada "),
    (r"\bagvdo\b", " agravado "),
    (r"\bagdo\b", " agravado "),
    (r"\bpobaldo\b", " poblado "),
    (r"\bpro\b", " por "),
    (r"\bbehiculo\b", " vehiculo "),
    (r"\bpuvlica\b", " publica "),
    (r"\bcomercialiacion\b", " comercializacion "),
    (r"\bestupefefacientes\b", " estupefacientes "),
    (r"\bestupefaciones\b", " estupefacientes "),
    (r"\bdesobedencia\b", " desobediencia "),
    (r"\bexibiciones obsenas\b", " exhibiciones obscenas "),
    # drug-offence phrases
    (r"\bestupef\b", " estupefacientes "),
    (r"\btenencia estupefacientes\b", " tenencia de estupefacientes "),
    (r"\btenencia de estupefacientes p/ comer\b",
     " tenencia de estupefacientes con fines de comercializacion "),
    (r"\btenencia de estupefacientes con fines de comerc\b",
     " tenencia de estupefacientes con fines de comercializacion "),
    (r"\btenencia de estupefacientes con fines de comer\b",
     " tenencia de estupefacientes con fines de comercializacion "),
    (r"\btenencia de estupefacientes con fines de com\b",
     " tenencia de estupefacientes con fines de comercializacion "),
)

# General aggravation: the whole words agravado/a(s) or calificado/a(s).
AGGRAVATED_PATTERN = r"\bagravad[oa]s?\b|\bcalificad[oa]s?\b"
# One of these is in every text that the pattern finds.
AGGRAVATED_STEMS = ("agravad", "calificad")

# Aggravation subtypes (flag column, regex searched anywhere in the offence).
AGGRAVATION_SUBTYPES: tuple[tuple[str, str], ...] = (
    ("agravante_poblado_banda", r"poblado y en banda|despoblado y banda"),
    ("agravante_arma", r"arma"),
    ("agravante_escalamiento", r"escalamiento"),
    ("agravante_efraccion", r"efraccion"),
    ("agravante_vehiculo_via_publica", r"vehiculo.*via publica|de vehiculo"),
)

# Offences that contain a comma or " y " but name a single offence.
SINGLE_OFFENCE_EXCEPTIONS: tuple[str, ...] = (
    "robo agravado en poblado y en banda",
    "robo agravado arma no apta en poblado y en banda",
    "robo agravado por el uso de arma",
    "robo agravado por el uso de arma de fuego",
    "robo agravado por uso de arma no apta",
    "robo agravado por efraccion",
    "robo agravado por escalamiento",
    "robo agravado de vehiculo dejado en la via publica",
    "hurto agravado de vehiculo dejado en la via publica",
    "hurto agravado por escalamiento",
)

# Case-id prefixes of processes other than a criminal investigation.
CASE_ID_PREFIXES: tuple[tuple[str, str], ...] = (
    ("OE", "oficio_exhorto"),
    ("AM", "amparo"),
    ("QU", "querella"),
    ("HC", "habeas_corpus"),
    ("FC", "faltas_contravenciones"),
    ("AC", "apelacion_contravencional"),
    ("HD", "habeas_data"),
    ("DC", "dictamen_civil"),
)
CASE_ID_TYPES: tuple[str, ...] = (
    "nulo", "estandar", "pp_malformada", "externa",
) + tuple(t for _, t in CASE_ID_PREFIXES)

# Ruling workbook file name -> source generation tag.
RULING_SOURCES: tuple[tuple[str, str], ...] = (
    ("resoluciones_2017_2019.xlsx", "backfill_2017_2019"),
    ("resoluciones_2020_2023a.xlsx", "backfill_2020_2023a"),
    ("resoluciones_2023b_2026.xlsx", "raw_2023b_2026"),
)
CURRENT_RULING_SOURCE = "raw_2023b_2026"

# Separators inside a multi-valued ruling cell.
RULING_SEPARATORS = r"\s*,\s*|\s+/\s+|\s+-\s+|\s+y\s+"

# The seven outcome categories that get a tiene_* flag, with the flag names.
OUTCOME_CATEGORIES: tuple[tuple[str, str], ...] = (
    ("cierre de proceso", "tiene_cierre_proceso"),
    ("elevacion a juicio", "tiene_elevacion_juicio"),
    ("salida alternativa", "tiene_salida_alternativa"),
    ("competencia", "tiene_competencia"),
    ("medida de coercion", "tiene_medida_coercion"),
    ("derivacion a servicio local", "tiene_derivacion_servicio_local"),
    ("rebeldia", "tiene_rebeldia"),
)

# Ruling categories that close a case, for the closed-cases series.
CLOSING_CATEGORIES: tuple[str, ...] = (
    "cierre de proceso",
    "salida alternativa",
    "elevacion a juicio",
    "competencia",
    "medida de seguridad",
    "medidas alternativas",
)

# Match states of the official catalog crosswalk.
MATCH_STATES: tuple[str, ...] = (
    "proceso_especial", "sin_delito_informado", "sin_equivalencia_definida",
    "match_univoco", "match_ambiguo", "sin_match",
)
PROBLEM_MATCH_STATES: tuple[str, ...] = (
    "sin_equivalencia_definida", "sin_match", "sin_delito_informado",
)

# Indicators reconciled against the computed series.
RECONCILED_SLUGS: tuple[str, ...] = (
    "causas_ingresadas", "causas_finalizadas", "tasa_de_resolucion", "tramites_de_resoluciones",
)

# Accepted yearly band of computed/official opened cases, and the tolerance of
# a published resolution rate against the recomputed one (percentage points).
INTAKE_BAND: tuple[float, float] = (0.85, 0.95)
RATE_TOLERANCE = 0.5

# Days-to-first-ruling histogram bins: (order, label, low, high), inclusive.
DURATION_BINS: tuple[tuple[int, str, int, int], ...] = (
    (1, "0-7", 0, 7),
    (2, "8-30", 8, 30),
    (3, "31-90", 31, 90),
    (4, "91-180", 91, 180),
    (5, "181-365", 181, 365),
    (6, "366-10000", 366, 10000),
)

# Year bounds of the contracts.
CASE_YEAR_RANGE: tuple[int, int] = (2020, 2030)
RULING_YEAR_RANGE: tuple[int, int] = (2017, 2030)
MIN_INTAKE_YEAR = 2020
BARE_YEAR_RANGE: tuple[int, int] = (2000, 2100)

# Intake register header aliases (folded header -> column).
INTAKE_HEADER_ALIASES: tuple[tuple[str, str], ...] = (
    ("fecha de ingreso", "fecha_ingreso"),
    ("ipp", "ipp"),
    ("tipo tramite", "tipo_tramite"),
    ("caratula anonimizada", "caratula_anonimizada"),
    ("responsable", "responsable"),
    ("delito", "delito"),
    ("observaciones", "observaciones"),
)
# Ruling workbook headers, matched literally as typed.
RULING_HEADER_ALIASES: tuple[tuple[str, str], ...] = (
    ("Año", "fecha_o_anio"),
    ("IPP", "ipp_original"),
    ("RESOLUCION", "resolucion_raw"),
    ("IPP  Normalizada", "ipp_normalizada_fuente"),
)
# Indicator workbook header aliases (folded header -> column).
INDICATOR_HEADER_ALIASES: tuple[tuple[str, str], ...] = (
    ("departamento", "departamento"),
    ("dependencia", "dependencia"),
    ("ano", "anio"),
    ("mes", "mes"),
    ("dimension", "dimension"),
    ("indicador", "indicador"),
    ("valor", "valor"),
)

# Allowed values of the reconciliation report.
REPORT_VALUES = {
    "nivel": ("nivel_validacion", "consistencia_interna", "caracterizacion"),
    "granularidad": ("mensual", "anual", "agregado"),
    "clasificacion": ("metodologica_universo", "ruido_atribucion_temporal", "consistencia_interna_ok",
                      "consistencia_interna_revisar", "cobertura_parcial", "anomalia_revisar"),
}
