"""Landed register tables, read with explicit schemas.

Each table lives at ``<base>/<name>.parquet``. Reading with a declared
schema keeps types stable across landings and lets Parquet prune columns and
push filters into the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

S, L, I, D, B = T.StringType(), T.LongType(), T.IntegerType(), T.DoubleType(), T.BooleanType()


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


SCHEMAS: dict[str, T.StructType] = {
    "case_intake": _schema(
        ("row_id", L), ("source_file", S), ("sheet_row", L), ("dependencia", S),
        ("fecha_ingreso", S), ("ipp", S), ("tipo_tramite", S), ("caratula_anonimizada", S),
        ("responsable", S), ("delito", S), ("observaciones", S),
    ),
    "ruling_rows": _schema(
        ("row_id", L), ("source_file", S), ("sheet_row", L), ("dependencia", S),
        ("anio_celda", S), ("ipp", S), ("ipp_normalizada", S), ("resolucion", S),
    ),
    "indicator_rows": _schema(
        ("row_id", L), ("departamento", S), ("dependencia", S), ("anio", L), ("mes", L),
        ("dimension", S), ("indicador", S), ("valor", D),
    ),
    "sheet_headers": _schema(
        ("header_id", L), ("source_file", S), ("col_pos", I), ("header_text", S),
    ),
    "offence_dictionary": _schema(
        ("entry_no", L), ("delito_fuente", S), ("delito_estandar", S), ("observacion", S),
        ("fuente_regla", S), ("requiere_revision", B), ("activo", B),
    ),
    "offence_bridge": _schema(
        ("entry_no", L), ("delito_estandar", S), ("objetivo_ministerio", S),
        ("criterio_match", S), ("observacion", S), ("activo", B),
    ),
    "offence_catalog": _schema(
        ("entry_no", L), ("delito_descripcion", S), ("delito_articulo", S),
        ("codigo_delito", S), ("tipo", S), ("vigente", S),
    ),
    "procedure_dictionary": _schema(
        ("entry_no", L), ("tramite_fuente", S), ("tramite_estandar", S), ("categoria", S),
        ("observacion", S), ("activo", B),
    ),
    "ruling_dictionary": _schema(
        ("entry_no", L), ("token_normalizado", S), ("resolucion_canonica", S), ("categoria", S),
        ("validar", S), ("observaciones", S), ("frecuencia_total", L),
        ("datasets_presentes", L), ("ejemplos_raw", S),
    ),
}


def table_path(base: str, name: str) -> str:
    return f"{base.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base: str, name: str) -> DataFrame:
    """Read one landed table with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(base, name))


class Tables:
    """Lazy accessor for the landed tables under one base folder."""

    def __init__(self, spark: SparkSession, base: str):
        self.spark = spark
        self.base = base

    def __getattr__(self, name: str) -> DataFrame:
        if name in SCHEMAS:
            return read_table(self.spark, self.base, name)
        raise AttributeError(name)
