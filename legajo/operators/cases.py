"""Intake register to the cases table.

The build is row-wise cleaning plus lookups in dictionaries. Spark broadcasts
a dictionary where its measured size allows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from legajo import profile
from legajo.functions.dates import parse_iso_timestamp
from legajo.functions.frames import pass_through
from legajo.functions.text import (
    apply_rewrite_rules, clean_procedure, clean_text, contains_regex, match_key, null_if_in, strip_attempt, unicode_trim,
)
from legajo.operators.lookups import catalog_crosswalk, offence_lookup_table, procedure_lookup_table

KEY_FIELDS = ("fecha_ingreso", "ipp", "tipo_tramite", "caratula_anonimizada", "delito")
TRIMMED_FIELDS = ("ipp", "tipo_tramite", "caratula_anonimizada", "responsable", "delito")

FLAG_COLUMNS = (
    "tentativa", "es_proceso_especial", "agravado_flag", "agravante_poblado_banda",
    "agravante_arma", "agravante_escalamiento", "agravante_efraccion",
    "agravante_vehiculo_via_publica", "agravante_no_especificado", "posible_delito_multiple",
)

CASE_COLUMNS = (
    "row_id", "dependencia", "fecha_ingreso", "anio", "ipp", "tipo_tramite_raw",
    "tipo_tramite_limpio", "tipo_tramite_estandar", "caratula_anonimizada", "responsable",
    "delito_raw", "delito_limpio", "delito_sin_tentativa", "delito_estandar", "delito_informado",
) + FLAG_COLUMNS + (
    "objetivo_ministerio", "descripcion_ministerio", "articulo_ministerio",
    "codigo_delito_ministerio", "estado_match_ministerio",
)


# --- register lines -------------------------------------------------------

def drop_blank_rows(intake: DataFrame, fields: Sequence[str] = KEY_FIELDS) -> DataFrame:
    """Drop lines whose key fields are all null; blank strings count as data."""
    has_data = F.lit(False)
    for c in fields:
        has_data = has_data | F.col(c).isNotNull()
    return intake.filter(has_data)


def intake_prepare(intake: DataFrame, min_year: int = profile.MIN_INTAKE_YEAR) -> DataFrame:
    """Trim text, parse the intake date, keep lines dated ``min_year`` or later,
    and keep raw audit copies of the offence and procedure."""
    trimmed = drop_blank_rows(intake).withColumn("_date_txt", unicode_trim(F.col("fecha_ingreso")))
    dated = pass_through(trimmed, {"fecha_ingreso": parse_iso_timestamp(F.col("_date_txt"), trimmed=True)}) \
        .drop("_date_txt")
    out = (dated.filter(F.year(F.col("fecha_ingreso")) >= min_year)
           .withColumn("anio", F.year("fecha_ingreso").cast("long"))
           .withColumns({c: unicode_trim(F.col(c)) for c in TRIMMED_FIELDS + ("dependencia",)}))
    return out.withColumns({"delito_raw": F.col("delito"), "tipo_tramite_raw": F.col("tipo_tramite")})


# --- offences ------------------------------------------------------------

def offence_text(raw: Column) -> Column:
    """Cleaned offence with placeholders nulled (no rewrite rules)."""
    return null_if_in(clean_text(raw), profile.OFFENCE_PLACEHOLDERS)


def procedure_text(raw: Column) -> Column:
    """Cleaned procedure with placeholders nulled."""
    return null_if_in(clean_procedure(raw), profile.PROCEDURE_PLACEHOLDERS)


def attempt_columns(cleaned: Column) -> dict[str, Column]:
    return {
        "tentativa": contains_regex(cleaned, r"\btentativa\b", ["tentativa"]),
        "delito_sin_tentativa": strip_attempt(cleaned),
    }


def special_process(attempt_free: Column) -> Column:
    return F.coalesce(attempt_free.isin(list(profile.SPECIAL_PROCESSES)), F.lit(False))


def aggravation_flags(offence: Column) -> dict[str, Column]:
    """General aggravation flag, five subtypes and "aggravated, no subtype"."""
    flags = {"agravado_flag": contains_regex(offence, profile.AGGRAVATED_PATTERN, profile.AGGRAVATED_STEMS)}
    for name, pattern in profile.AGGRAVATION_SUBTYPES:
        flags[name] = contains_regex(offence, pattern)
    any_subtype = F.lit(False)
    for name, _ in profile.AGGRAVATION_SUBTYPES:
        any_subtype = any_subtype | flags[name]
    flags["agravante_no_especificado"] = flags["agravado_flag"] & ~any_subtype
    return flags


def multiple_offence(offence: Column, special: Column) -> Column:
    """Text that seems to list several offences, less known single offences."""
    listed = contains_regex(offence, r",|\s+y\s+", [",", "y"])
    excepted = F.coalesce(offence.isin(list(profile.SINGLE_OFFENCE_EXCEPTIONS)), F.lit(False))
    return ~special & listed & ~excepted


def procedure_override(cleaned: Column) -> Column:
    """Pattern rules on the cleaned procedure that overrule the dictionary."""
    t = cleaned
    elevation = F.when(contains_regex(t, r"\bsjp\b"), F.lit("elevacion_a_juicio_ofrece_sjp")) \
        .otherwise(F.lit("elevacion_a_juicio"))
    return (F.when(contains_regex(t, "declinatoria|delinatoria"), F.lit("declinatoria_de_competencia"))
            .when(contains_regex(t, "^remite a|^radicacion"), F.lit("competencia"))
            .when(contains_regex(t, "elevacion|requisitoria"), elevation))


def standardize_offence(df: DataFrame, offence_dictionary: DataFrame, attempt_free: str) -> DataFrame:
    """Look up ``match_key(attempt_free)`` in the offence dictionary; fall back
    to the key, then to ``delito_no_informado``."""
    lookup = offence_lookup_table(offence_dictionary)
    keyed = df.withColumn("_offence_key", match_key(F.col(attempt_free)))
    joined = keyed.join(lookup, keyed["_offence_key"] == lookup["dict_key"], "left")
    std = F.coalesce(F.col("dict_estandar"), F.col("_offence_key"), F.lit("delito_no_informado"))
    return (joined.withColumn("delito_estandar", std)
            .withColumn("delito_informado",
                        F.when(F.col("delito_estandar") == "delito_no_informado", F.lit("no"))
                        .otherwise(F.lit("si")))
            .drop("_offence_key", "dict_key", "dict_estandar"))


def standardize_procedure(df: DataFrame, procedure_dictionary: DataFrame, cleaned: str) -> DataFrame:
    """Override rules first, then the dictionary, then the cleaned text."""
    lookup = procedure_lookup_table(procedure_dictionary)
    joined = df.join(lookup, df[cleaned] == lookup["dict_key"], "left")
    std = F.coalesce(procedure_override(F.col(cleaned)), F.col("dict_tramite"), F.col(cleaned))
    return joined.withColumn("tipo_tramite_estandar", std).drop("dict_key", "dict_tramite")


def clean_register(intake: DataFrame, rules: Sequence[tuple[str, str]] = profile.OFFENCE_REWRITE_RULES) -> DataFrame:
    """Dated intake lines with offence and procedure text cleaned, before any dictionary is asked."""
    text = intake_prepare(intake).withColumns({
        "delito_limpio": clean_text(F.col("delito_raw")), "tipo_tramite_limpio": clean_procedure(F.col("tipo_tramite_raw"))})
    # each step reads the one before it as a column, which keeps all of them compiled
    typed = text.withColumns({c: F.when(~F.col(c).isin(list(placeholders)), F.col(c)) for c, placeholders in (
        ("delito_limpio", profile.OFFENCE_PLACEHOLDERS), ("tipo_tramite_limpio", profile.PROCEDURE_PLACEHOLDERS))})
    cleaned = pass_through(typed, {"delito_limpio": apply_rewrite_rules(F.col("delito_limpio"), rules)})
    attempt = cleaned.withColumns(attempt_columns(F.col("delito_limpio")))
    return attempt.withColumn("es_proceso_especial", special_process(F.col("delito_sin_tentativa")))


def with_catalog_match(df: DataFrame, offence_bridge: DataFrame, offence_catalog: DataFrame) -> DataFrame:
    """Catalog columns and ``estado_match_ministerio`` of standardised offences."""
    crosswalk = catalog_crosswalk(offence_bridge, offence_catalog).withColumnRenamed("delito_estandar", "_cw_key")
    matched = df.join(crosswalk, df["delito_estandar"] == crosswalk["_cw_key"], "left")
    state = (F.when(F.col("es_proceso_especial"), F.lit("proceso_especial"))
             .when(F.col("delito_informado") == "no", F.lit("sin_delito_informado"))
             .otherwise(F.coalesce(F.col("estado"), F.lit("sin_equivalencia_definida"))))
    return matched.withColumn("estado_match_ministerio", state)


def complete_cases(cleaned: DataFrame, offence_dictionary: DataFrame, offence_bridge: DataFrame,
                   offence_catalog: DataFrame, procedure_dictionary: DataFrame) -> DataFrame:
    """Cleaned register lines to the 30-column cases table (unvalidated)."""
    std = standardize_offence(cleaned, offence_dictionary, "delito_sin_tentativa")
    offence = F.col("delito_estandar")
    flagged = std.withColumns(aggravation_flags(offence)).withColumn(
        "posible_delito_multiple", multiple_offence(offence, F.col("es_proceso_especial")))
    matched = with_catalog_match(flagged, offence_bridge, offence_catalog)
    procedures = standardize_procedure(matched, procedure_dictionary, "tipo_tramite_limpio")
    return procedures.select(*CASE_COLUMNS)


def build_cases(intake: DataFrame, offence_dictionary: DataFrame, offence_bridge: DataFrame,
                offence_catalog: DataFrame, procedure_dictionary: DataFrame,
                rules: Sequence[tuple[str, str]] = profile.OFFENCE_REWRITE_RULES) -> DataFrame:
    """Raw intake lines to the 30-column cases table (unvalidated)."""
    return complete_cases(clean_register(intake, rules), offence_dictionary, offence_bridge, offence_catalog,
                          procedure_dictionary)
