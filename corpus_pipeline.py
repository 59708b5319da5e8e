"""From raw documents to packed training sequences, stage by stage.

Each stage reads what the one before it kept, written as Parquet, so a failed
run can start again at its last table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from legajo.llm import jobs
from legajo.llm.storage import Workspace, table

STAGES = [
    ("quality_rules", jobs.pass_rules),
    ("language", jobs.pass_language),
    ("near_duplicates", jobs.drop_near_duplicates),
    ("decontamination", jobs.drop_leaks),
    ("packing", jobs.pack_documents),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Applies all stages to the table ``documents`` under ``sf_dir``."""
    space = Workspace(spark, "pipeline")
    docs = table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = space.write(stage(spark, docs, sf_dir), name)
    return docs
