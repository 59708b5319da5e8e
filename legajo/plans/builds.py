"""Build jobs that validate and write the register tables.

Every table is checked while it is written and replaces the earlier one only
if its contract holds, so a failed or stopped build leaves earlier output alone.
"""

from __future__ import annotations

import logging

from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from legajo.functions.frames import pass_through
from legajo.operators import contracts
from legajo.operators.cases import CASE_COLUMNS, build_cases, intake_prepare, procedure_text, standardize_procedure
from legajo.operators.contracts import ContractViolation
from legajo.operators.indicators import normalize_indicators, pivot_indicators
from legajo.operators.linkage import attach_metrics, case_metrics, link_audit
from legajo.operators.reconcile import REPORT_COLUMNS, monthly_series, reconciliation_report
from legajo.operators.rulings import UNKNOWN_WORKBOOK, build_resolutions
from legajo.plans.published import publish
from legajo.plans.refresh import refresh_resolutions
from legajo.session import materialize, output_path, spread
from legajo.sources.tables import Tables

log = logging.getLogger(__name__)


# --- lazy frames (no writes) ---------------------------------------------

def cases_frame(spark: SparkSession, base: str, intake: DataFrame | None = None) -> DataFrame:
    """Cases of all register lines, or of those in ``intake``."""
    t = Tables(spark, base)
    return build_cases(spread(t.case_intake if intake is None else intake), t.offence_dictionary, t.offence_bridge, t.offence_catalog,
                       t.procedure_dictionary)


def case_dates_frame(spark: SparkSession, base: str) -> DataFrame:
    """The rows of ``cases_frame`` with court, date and id only.

    Reports that need no offence or procedure start here, so the text of the
    register lines is not cleaned for them.
    """
    return intake_prepare(Tables(spark, base).case_intake).select("row_id", "dependencia", "fecha_ingreso", "anio", "ipp")


def case_procedures_frame(spark: SparkSession, base: str) -> DataFrame:
    """The rows of ``cases_frame`` with their standard procedure only; no offence text is cleaned."""
    t = Tables(spark, base)
    cleaned = pass_through(intake_prepare(spread(t.case_intake)).select("row_id", "tipo_tramite_raw"),
                           {"tipo_tramite_limpio": procedure_text(F.col("tipo_tramite_raw"))})
    return standardize_procedure(cleaned, t.procedure_dictionary, "tipo_tramite_limpio").select(
        "row_id", "tipo_tramite_estandar")


def resolutions_frame(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    return build_resolutions(spread(t.ruling_rows), t.ruling_dictionary)


def linked_frame(cases: DataFrame, resolutions: DataFrame) -> DataFrame:
    return attach_metrics(cases, case_metrics(resolutions))


def indicator_frames(spark: SparkSession, base: str) -> tuple[DataFrame, DataFrame]:
    long = normalize_indicators(Tables(spark, base).indicator_rows)
    return long, pivot_indicators(long)


# --- published builds ----------------------------------------------------

def case_count(spark: SparkSession, base: str) -> int:
    """Intake lines that become cases. Enrichments are left joins, which never
    drop a line, so a build with this many rows was kept by each of them."""
    return intake_prepare(Tables(spark, base).case_intake).count()


def publish_cases(spark: SparkSession, base: str) -> DataFrame:
    df = cases_frame(spark, base).select(*CASE_COLUMNS)
    return publish(df, output_path(spark, base, "cases"), contracts.cases_checks(), "cases",
                   rows=case_count(spark, base))


def publish_resolutions(spark: SparkSession, base: str) -> DataFrame:
    """Every slice of the resolutions table, which later refreshes replace one by one."""
    return refresh_resolutions(spark, base, output_path(spark, base, "resolutions"), current=None)


def publish_linkage(spark: SparkSession, base: str, cases: DataFrame,
                    resolutions: DataFrame) -> DataFrame:
    """Link written cases and resolutions into a table of as many rows as
    cases, and write the audit of their ids."""
    published = publish(linked_frame(cases, resolutions), output_path(spark, base, "linked_cases"),
                        contracts.linkage_checks(), "linked_cases", rows=cases.count())
    publish(link_audit(published, resolutions), output_path(spark, base, "link_audit"), [], "link_audit")
    return published


def publish_reconciliation(spark: SparkSession, base: str, cases: DataFrame,
                           resolutions: DataFrame) -> DataFrame:
    """Validate both indicator contracts, build the report, check its columns
    and values and write it.

    An indicator's value may be missing. A row without a label has no slug and
    can't feed any series: such rows go to a table of their own,
    ``unlabelled_indicators``, and don't stop the build.
    """
    long, wide = indicator_frames(spark, base)
    fatal = [c for c in contracts.indicator_long_checks() if c[0] not in ("valor", "indicador_slug")]
    contracts.enforce(long, fatal, "indicators_long")
    contracts.enforce(wide, contracts.indicator_wide_checks(), "indicators_wide")
    unlabelled = publish(long.filter(F.col("indicador_slug").isNull()),
                         output_path(spark, base, "unlabelled_indicators"), [], "unlabelled_indicators").count()
    if unlabelled:
        log.warning("%d indicator rows have no label and are left out of the reconciliation", unlabelled)
    report = reconciliation_report(wide, materialize(monthly_series(cases, resolutions)))
    contracts.require_columns(report, REPORT_COLUMNS, "reconciliation_report")
    return publish(report, output_path(spark, base, "reconciliation"), contracts.reconciliation_checks(),
                   "reconciliation")


STAGES = ("cases", "resolutions", "linkage", "reconciliation")


def full_run(spark: SparkSession, base: str) -> DataFrame:
    """Run the four builds in order, each reading what the previous wrote.

    Returns one row per stage that ran: (orden, stage, filas, ok). A stage
    whose contract fails, or that meets an unknown workbook, gets ``ok`` false and null ``filas``, and later
    stages do not run.
    """
    rows: list[tuple[int, str, int | None, bool]] = []
    written: dict[str, DataFrame] = {}

    def step(i: int, name: str, fn) -> bool:
        try:
            df = fn()
        except ContractViolation:
            rows.append((i, name, None, False))
            return False
        except PySparkException as e:
            if UNKNOWN_WORKBOOK not in str(e):
                raise
            rows.append((i, name, None, False))
            return False
        written[name] = df
        rows.append((i, name, df.count(), True))
        return True

    plan = (
        ("cases", lambda: publish_cases(spark, base)),
        ("resolutions", lambda: publish_resolutions(spark, base)),
        ("linkage", lambda: publish_linkage(spark, base, written["cases"], written["resolutions"])),
        ("reconciliation", lambda: publish_reconciliation(spark, base, written["cases"],
                                                          written["resolutions"])),
    )
    for i, (name, fn) in enumerate(plan, start=1):
        if not step(i, name, fn):
            break
    schema = "orden int, stage string, filas long, ok boolean"
    return spark.createDataFrame(rows, schema)


def run_failed(stages: DataFrame) -> bool:
    """True when any stage failed, for a non-zero exit status."""
    return stages.filter(~F.col("ok")).limit(1).count() > 0
