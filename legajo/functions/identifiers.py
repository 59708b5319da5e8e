"""Case identifier classification and canonical join keys."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from legajo import profile
from legajo.functions.frames import pass_through
from legajo.functions.text import once, unicode_trim

# Canonical case number: 14-03-001393-20/00.
CANONICAL_ID = r"(?U)^\d{2}-\d{2}-\d{6}-\d{2}/\d{2}$"
PP_PREFIX = r"(?U)^PP[-\s]+"
# A canonical case number in ASCII digits, as most ids are typed.
USUAL_ID = r"^(?:PP-)?[0-9]{2}-[0-9]{2}-[0-9]{6}-[0-9]{2}/[0-9]{2}\z"


def classify_case_id(ipp: Column,
                     prefixes: Sequence[tuple[str, str]] = profile.CASE_ID_PREFIXES) -> Column:
    """One of twelve identifier types for a typed case id; first rule wins.

    ``prefixes`` are two letters each, other than ``PP``. No rule before the
    one for canonical numbers can apply to a usual id, so it is told first.
    """
    prefix_map = F.create_map(*[F.lit(x) for pair in prefixes for x in pair])

    def classify(s: Column) -> Column:
        prefix_type = F.when(F.substring(s, 3, 1) == "-", F.try_element_at(prefix_map, F.upper(F.substring(s, 1, 2))))
        standard = F.regexp_replace(s, PP_PREFIX, "").rlike(CANONICAL_ID)
        return (
            F.when(s.isNull() | (s == "") | (F.lower(s) == "nan"), F.lit("nulo"))
            .when(prefix_type.isNotNull(), prefix_type)
            .when(s.rlike(PP_PREFIX), F.when(standard, F.lit("estandar")).otherwise(F.lit("pp_malformada")))
            .when(s.rlike(CANONICAL_ID), F.lit("estandar"))
            .otherwise(F.lit("externa"))
        )

    return F.when(ipp.rlike(USUAL_ID), F.lit("estandar")).otherwise(once(unicode_trim(ipp), classify))


def canonical_case_id(ipp: Column, id_type: Column) -> Column:
    """Join key from a typed id and its type: null for ``nulo``, the bare
    canonical number for ``estandar``, else the trimmed id unchanged."""
    s = unicode_trim(ipp)
    return (
        F.when(id_type == "nulo", F.lit(None).cast("string"))
        .when((id_type == "estandar") & s.startswith("PP"), F.regexp_replace(s, PP_PREFIX, ""))
        .otherwise(s)
    )


def with_case_id(df, ipp_col: str = "ipp", prefer_col: str | None = None):
    """Add ``tipo_ipp`` and ``ipp_canonico`` from a typed id column.

    When ``prefer_col`` names a column holding the source's own normalised id,
    its trimmed, non-empty value wins for the key.
    """
    out = df.withColumn("tipo_ipp", classify_case_id(F.col(ipp_col)))
    key = canonical_case_id(F.col(ipp_col), F.col("tipo_ipp"))
    if prefer_col is not None:
        preferred = unicode_trim(F.col(prefer_col))
        key = F.when(preferred != "", preferred).otherwise(key)
    return pass_through(out, {"tipo_ipp": F.col("tipo_ipp"), "ipp_canonico": key})
