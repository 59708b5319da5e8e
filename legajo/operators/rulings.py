"""Ruling workbook lines to the consolidated resolutions table.

Each line is tagged with its source generation, split into its rulings
(one output row per part), keyed by canonical case id, dated from a
year-or-date cell and mapped through the ruling dictionary with a broadcast
lookup. No step shuffles the ruling lines.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from legajo import profile
from legajo.functions.dates import bare_year, parse_iso_timestamp
from legajo.functions.identifiers import with_case_id
from legajo.functions.text import WHITE_SPACE, token_key, unicode_trim
from legajo.operators.lookups import ruling_lookup_table

RESOLUTION_COLUMNS = (
    "row_id", "parte_idx", "dependencia", "ipp_original", "ipp_canonico", "tipo_ipp",
    "fecha_resolucion", "anio_resolucion", "mes_resolucion", "resolucion_raw",
    "resolucion_canonica", "categoria_resolucion", "multi_resolucion_origen",
    "requiere_validacion", "fuente_raw",
)


class UnknownSourceFile(ValueError):
    """A ruling line came from a workbook that is not a known generation."""


def file_name(path: Column) -> Column:
    """File name after the last ``/``."""
    return F.substring_index(path, "/", -1)


def source_tag(path: Column, sources: Sequence[tuple[str, str]] = profile.RULING_SOURCES) -> Column:
    """Source generation of a workbook path, null for an unknown file name."""
    mapping = F.create_map(*[F.lit(x) for pair in sources for x in pair])
    return F.try_element_at(mapping, file_name(path))


UNKNOWN_WORKBOOK = "unknown ruling workbook"


def source_union(rulings: DataFrame,
                 sources: Sequence[tuple[str, str]] = profile.RULING_SOURCES) -> DataFrame:
    """Tag every line with ``fuente_raw``; an unknown file name fails the job.

    The check is a filter, so it also runs where nobody reads ``fuente_raw``,
    and it costs no separate pass over the lines.
    """
    tag = source_tag(F.col("source_file"), sources)
    known = F.when(tag.isNotNull(), F.lit(True)).otherwise(
        F.raise_error(F.concat(F.lit(UNKNOWN_WORKBOOK), F.lit(": "),
                               F.coalesce(F.col("source_file"), F.lit("<null>")))).cast("boolean"))
    return rulings.filter(known).withColumn("fuente_raw", tag)


def unknown_sources(rulings: DataFrame,
                    sources: Sequence[tuple[str, str]] = profile.RULING_SOURCES) -> list[str]:
    """Distinct file names with no known generation (a small list)."""
    bad = (rulings.select(F.col("source_file"))
           .filter(source_tag(F.col("source_file"), sources).isNull())
           .distinct().collect())
    return [r[0] for r in bad]


def split_parts(cell: Column) -> Column:
    """Trimmed, non-empty parts of a multi-valued ruling cell, in cell order.

    Splitting by a pattern compiles it for every cell, replacing does so once.
    Every separator therefore becomes a comma, which is one itself, and the
    cell is split there. Separators take the white space around them along, so
    only the ends of the cell are left to trim. ASCII text has no other white
    space or letter case than the faster pattern knows.
    """
    usual, pattern = "(?i)" + profile.RULING_SEPARATORS, "(?iU)" + profile.RULING_SEPARATORS
    is_ascii = F.octet_length(cell) == F.char_length(cell)
    several = F.when(is_ascii, cell.rlike(usual)).otherwise(cell.rlike(pattern))
    listed = F.when(is_ascii, F.regexp_replace(cell, usual, ",")).otherwise(F.regexp_replace(cell, pattern, ","))
    single = unicode_trim(cell)
    return (F.when(several, F.array_remove(F.split(F.btrim(listed, F.lit(WHITE_SPACE)), ","), ""))
            .when(single != "", F.array(single))
            .when(cell.isNotNull(), F.array().cast("array<string>")))


def split_explode(rulings: DataFrame, cell: str = "resolucion") -> DataFrame:
    """One row per ruling part; a cell with no part keeps one row, null part.

    Adds ``parte_idx`` (from 0), ``parte``, ``n_partes`` and ``multi``.
    """
    parts = F.coalesce(split_parts(F.col(cell)), F.array().cast("array<string>"))
    with_parts = rulings.withColumn("_parts", parts)
    exploded = with_parts.select("*", F.posexplode_outer("_parts").alias("parte_idx", "parte"))
    return (exploded
            .withColumn("parte_idx", F.coalesce(F.col("parte_idx"), F.lit(0)).cast("int"))
            .withColumn("n_partes", F.size("_parts").cast("int"))
            .withColumn("multi", F.col("n_partes") >= 2)
            .drop("_parts"))


def with_ruling_dates(df: DataFrame, cell: str = "anio_celda") -> DataFrame:
    """Add ruling date, year and month.

    The trimmed cell, a bare year and the parsed date are materialised as
    columns, so the year and month reuse them instead of parsing again.
    """
    trimmed = df.withColumn("_cell", unicode_trim(F.col(cell)))
    dated = trimmed.withColumn("_year", bare_year(F.col("_cell"))).withColumn(
        "fecha_resolucion", F.when(F.col("_year").isNull(), parse_iso_timestamp(F.col("_cell"), trimmed=True)))
    return (dated.withColumns({
        "anio_resolucion": F.coalesce(F.year("fecha_resolucion").cast("long"), F.col("_year")),
        "mes_resolucion": F.month("fecha_resolucion").cast("long"),
    }).drop("_cell", "_year"))


def resolution_lookup(parts: DataFrame, ruling_dictionary: DataFrame) -> DataFrame:
    """Canonical ruling, category (``sin_match`` on a miss) and validation mark."""
    lookup = ruling_lookup_table(ruling_dictionary)
    keyed = parts.withColumn("_token", token_key(F.col("parte")))
    joined = keyed.join(lookup, keyed["_token"] == lookup["dict_key"], "left")
    return (joined
            .withColumn("categoria_resolucion", F.coalesce(F.col("dict_categoria"), F.lit("sin_match")))
            .withColumnRenamed("dict_validar", "validar")
            .drop("_token", "dict_key", "dict_categoria"))


def review_flag(validar: Column, category: Column, id_type: Column) -> Column:
    """Part needs human validation: marked ``si``, a ``descarte`` or a malformed id."""
    return (validar.eqNullSafe("si") | category.eqNullSafe("descarte")
            | id_type.eqNullSafe("pp_malformada"))


def build_resolutions(rulings: DataFrame, ruling_dictionary: DataFrame) -> DataFrame:
    """Raw ruling lines to the resolutions table (unvalidated)."""
    tagged = source_union(rulings)
    keyed = with_case_id(tagged, "ipp", prefer_col="ipp_normalizada")
    dated = with_ruling_dates(keyed)
    parts = split_explode(dated)
    mapped = resolution_lookup(parts, ruling_dictionary)
    return mapped.select(
        "row_id", "parte_idx", unicode_trim(F.col("dependencia")).alias("dependencia"),
        unicode_trim(F.col("ipp")).alias("ipp_original"), "ipp_canonico", "tipo_ipp",
        "fecha_resolucion", "anio_resolucion", "mes_resolucion",
        F.col("resolucion").alias("resolucion_raw"), "resolucion_canonica", "categoria_resolucion",
        F.col("multi").alias("multi_resolucion_origen"),
        review_flag(F.col("validar"), F.col("categoria_resolucion"), F.col("tipo_ipp"))
        .alias("requiere_validacion"),
        "fuente_raw",
    )


def token_inventory(parts: DataFrame, ruling_dictionary: DataFrame, examples: int = 3) -> DataFrame:
    """Frequency of each cleaned ruling token across sources, and whether the
    dictionary knows it, with up to ``examples`` distinct original spellings.

    Spellings are first reduced to distinct (token, spelling) pairs and then
    limited per token with a ranked window, so a very frequent token never
    gathers all its lines in one task.
    """
    keyed = (parts.withColumn("token_normalizado", token_key(F.col("parte")))
             .filter(F.col("token_normalizado").isNotNull()))
    agg = keyed.groupBy("token_normalizado").agg(
        F.count(F.lit(1)).alias("frecuencia_total"),
        F.count_distinct("fuente_raw").alias("datasets_presentes"),
    )
    spellings = keyed.select("token_normalizado", "parte").distinct()
    ranked = spellings.withColumn(
        "_rn", F.row_number().over(Window.partitionBy("token_normalizado").orderBy("parte")))
    sample = (ranked.filter(F.col("_rn") <= examples)
              .groupBy("token_normalizado")
              .agg(F.array_sort(F.collect_list("parte")).alias("ejemplos_raw")))
    known = (ruling_dictionary.select(token_key(F.col("token_normalizado")).alias("dict_key"))
             .filter(F.col("dict_key").isNotNull()).distinct())
    joined = (agg.join(sample, "token_normalizado", "left")
              .join(known, F.col("token_normalizado") == known["dict_key"], "left"))
    return joined.select(
        "token_normalizado", F.col("frecuencia_total").cast("long"),
        F.col("datasets_presentes").cast("long"),
        F.col("dict_key").isNotNull().alias("en_diccionario"), "ejemplos_raw",
    )
