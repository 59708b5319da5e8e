"""Register lines typed twice, told apart from lines that only look alike."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from legajo.functions.text import unicode_trim
from legajo.operators.cases import KEY_FIELDS

#: a line repeats another of the same workbook and court if these texts agree
COMPARED_FIELDS = ("fecha_ingreso", "ipp", "tipo_tramite", "caratula_anonimizada", "responsable", "delito", "observaciones")


def line_digest() -> Column:
    """Digest of a line's content, equal only for equal content.

    Every text is preceded by its length and null by none, so that neither a
    null and an empty text nor texts cut at another place agree.
    """
    texts = [F.col("source_file"), F.col("dependencia"), *[unicode_trim(F.col(c)) for c in COMPARED_FIELDS]]
    return F.unhex(F.sha2(F.concat(*[F.coalesce(F.concat(F.length(t), F.lit(":"), t), F.lit("-")) for t in texts]), 256))


def find_repeats(intake: DataFrame) -> DataFrame:
    """Lines that share their content: row_id, fila_conservada, es_repetida and veces.

    Lines without a repeat are not listed. The line with the smallest place in
    its sheet stays. Blank lines repeat nothing. Long texts are reduced to
    digests before any row travels, and a content typed very often to one row
    per task.
    """
    has_data = F.coalesce(*[F.col(c) for c in KEY_FIELDS]).isNotNull()
    lines = intake.filter(has_data).select("row_id", "sheet_row", line_digest().alias("_digest"))
    shared = (lines.groupBy("_digest").agg(F.count("*").alias("veces"), F.min(F.struct("sheet_row", "row_id")).alias("_first"))
              .filter("veces > 1"))
    return lines.join(shared, "_digest").select(
        "row_id", F.col("_first.row_id").alias("fila_conservada"),
        (F.col("row_id") != F.col("_first.row_id")).alias("es_repetida"), "veces")
