"""Lookup tables: first-row-per-key deduplication, key audits, the catalog.

Lookup tables are small and fixed, but keys are compared only after
cleaning, so two typed spellings can collide. The first row by ``entry_no``
wins; null keys never match anything.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from legajo.functions.text import clean_procedure, match_key, token_key, unicode_trim


def first_per_key(df: DataFrame, key: Column, keep: list[str], order_col: str = "entry_no",
                  key_name: str = "clave") -> DataFrame:
    """Keep the row with the smallest ``order_col`` per non-null cleaned key.

    Implemented as an aggregate of ``min(struct(order, kept columns))``, so
    each task keeps one candidate per key before the shuffle.
    """
    keyed = df.select(key.alias(key_name), order_col, *keep).filter(F.col(key_name).isNotNull())
    best = keyed.groupBy(key_name).agg(
        F.min(F.struct(F.col(order_col), *[F.col(c) for c in keep])).alias("_w")
    )
    return best.select(key_name, F.col(f"_w.{order_col}").alias(order_col),
                       *[F.col(f"_w.{c}").alias(c) for c in keep])


def dictionary_keys(offence_dictionary: DataFrame, offence_bridge: DataFrame,
                    procedure_dictionary: DataFrame, ruling_dictionary: DataFrame) -> DataFrame:
    """(diccionario, clave, entry_no) for every row of the four dictionaries."""
    parts = [
        offence_dictionary.select(F.lit("delitos").alias("diccionario"),
                                  match_key(F.col("delito_fuente")).alias("clave"), "entry_no"),
        offence_bridge.select(F.lit("ministerio").alias("diccionario"),
                              match_key(F.col("delito_estandar")).alias("clave"), "entry_no"),
        procedure_dictionary.select(F.lit("tramites").alias("diccionario"),
                                    clean_procedure(F.col("tramite_fuente")).alias("clave"), "entry_no"),
        ruling_dictionary.select(F.lit("resoluciones").alias("diccionario"),
                                 token_key(F.col("token_normalizado")).alias("clave"), "entry_no"),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def dictionary_dedup(keys: DataFrame) -> DataFrame:
    """Surviving row per (diccionario, clave): the smallest entry_no."""
    return (keys.filter(F.col("clave").isNotNull())
            .groupBy("diccionario", "clave")
            .agg(F.min("entry_no").alias("entry_no")))


def cardinality_check(keys: DataFrame) -> DataFrame:
    """Cleaned keys shared by more than one dictionary row."""
    return (keys.filter(F.col("clave").isNotNull())
            .groupBy("diccionario", "clave")
            .agg(F.count(F.lit(1)).alias("n_filas"),
                 F.sort_array(F.collect_list("entry_no")).alias("entry_nos"))
            .filter(F.col("n_filas") > 1))


def offence_lookup_table(offence_dictionary: DataFrame) -> DataFrame:
    """Cleaned source offence -> cleaned standard offence (first row wins)."""
    return (first_per_key(offence_dictionary, match_key(F.col("delito_fuente")),
                          ["delito_estandar"], key_name="dict_key")
            .select("dict_key", match_key(F.col("delito_estandar")).alias("dict_estandar")))


def procedure_lookup_table(procedure_dictionary: DataFrame) -> DataFrame:
    """Cleaned source procedure -> cleaned standard procedure (first row wins)."""
    return (first_per_key(procedure_dictionary, clean_procedure(F.col("tramite_fuente")),
                          ["tramite_estandar"], key_name="dict_key")
            .select("dict_key", clean_procedure(F.col("tramite_estandar")).alias("dict_tramite")))


def ruling_lookup_table(ruling_dictionary: DataFrame) -> DataFrame:
    """Ruling token key -> canonical ruling, category and validation mark."""
    return (first_per_key(ruling_dictionary, token_key(F.col("token_normalizado")),
                          ["resolucion_canonica", "categoria", "validar"], key_name="dict_key")
            .select("dict_key", "resolucion_canonica", F.col("categoria").alias("dict_categoria"),
                    F.lower(unicode_trim(F.col("validar"))).alias("dict_validar")))


def catalog_scan(offence_catalog: DataFrame) -> DataFrame:
    """Catalog rows in force: ``vigente`` trimmed and upper-cased is ``SI``."""
    return offence_catalog.filter(F.upper(unicode_trim(F.col("vigente"))) == "SI")


def _joined_distinct(c: str) -> Column:
    return F.nullif(F.array_join(F.sort_array(F.collect_set(F.col(c))), " | "), F.lit(""))


def catalog_collapse(catalog_in_force: DataFrame) -> DataFrame:
    """One row per cleaned description, listing its articles and codes."""
    return (catalog_in_force.withColumn("clave", match_key(F.col("delito_descripcion")))
            .filter(F.col("clave").isNotNull())
            .groupBy("clave")
            .agg(_joined_distinct("delito_descripcion").alias("descripciones"),
                 _joined_distinct("delito_articulo").alias("articulos"),
                 _joined_distinct("codigo_delito").alias("codigos"),
                 _joined_distinct("tipo").alias("tipos"),
                 F.count_distinct(F.col("codigo_delito")).cast("long").alias("n_codigos")))


def match_state(n_codes: Column, criterion: Column, target: Column) -> Column:
    """Crosswalk state of a standard offence, first true rule wins."""
    return (F.when(criterion == "sin_equivalencia_definida", F.lit("sin_equivalencia_definida"))
            .when(n_codes == 1, F.lit("match_univoco"))
            .when(n_codes > 1, F.lit("match_ambiguo"))
            .when(target.isNull(), F.lit("sin_equivalencia_definida"))
            .otherwise(F.lit("sin_match")))


def catalog_crosswalk(offence_bridge: DataFrame, offence_catalog: DataFrame) -> DataFrame:
    """Standard offence -> catalog target, codes and match state.

    Both inputs are small fixed tables, so the two hops are resolved here once
    and the fact table joins the result in a single broadcast lookup.
    """
    bridge = (first_per_key(offence_bridge, match_key(F.col("delito_estandar")),
                            ["objetivo_ministerio", "criterio_match"], key_name="delito_estandar")
              .select("delito_estandar",
                      match_key(F.col("objetivo_ministerio")).alias("objetivo_ministerio"),
                      "criterio_match"))
    collapsed = catalog_collapse(catalog_scan(offence_catalog))
    joined = bridge.join(collapsed, bridge["objetivo_ministerio"] == collapsed["clave"], "left")
    n_codes = F.coalesce(F.col("n_codigos"), F.lit(0)).cast("long")
    return joined.select(
        "delito_estandar", "objetivo_ministerio",
        F.col("descripciones").alias("descripcion_ministerio"),
        F.col("articulos").alias("articulo_ministerio"),
        F.col("codigos").alias("codigo_delito_ministerio"),
        n_codes.alias("n_codigos"),
        match_state(n_codes, F.col("criterio_match"), F.col("objetivo_ministerio")).alias("estado"),
    )
