"""Spark session settings and shared output locations."""

from __future__ import annotations

import hashlib
import os
import re
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

OUTPUT_CONF = "legajo.output.dir"
PARTITIONS_CONF = "legajo.input.partitions"

# Layout version of tables that later runs update in place (stream state,
# refreshed partitions, merged buckets). A change of their schema or state
# gets a new version, so a run never resumes from an incompatible layout.
LAYOUT_VERSION = 3


def build_session(master: str | None = None, shuffle_partitions: int | None = None,
                  app_name: str = "legajo", input_partitions: int | None = None) -> SparkSession:
    """Session with adaptive execution and skew handling switched on."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    builder = (
        builder.config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.sources.partitionOverwriteMode", "static")
        .config("spark.cleaner.referenceTracking.cleanCheckpoints", "true")
    )
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    if input_partitions:
        builder = builder.config(PARTITIONS_CONF, str(input_partitions))
    return builder.getOrCreate()


def shared_dir(spark: SparkSession) -> str:
    """Shared folder for written tables and checkpoints.

    Uses ``legajo.output.dir`` or else the cluster's ``spark.checkpoint.dir``.
    Only a local session without either gets a fresh temporary folder.
    """
    conf = spark.conf
    out = conf.get(OUTPUT_CONF, None)
    if out:
        return out.rstrip("/")
    ckpt = conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not ckpt:
        master = spark.sparkContext.master
        if not master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir or legajo.output.dir to a shared folder")
        ckpt = tempfile.mkdtemp(prefix="legajo-")
        spark.sparkContext.setCheckpointDir(ckpt)
    out = f"{str(ckpt).rstrip('/')}/legajo"
    conf.set(OUTPUT_CONF, out)
    return out


def output_path(spark: SparkSession, base: str, table: str) -> str:
    """Location of a written table derived from the inputs under ``base``.

    A plain path counts from the working folder; an address with a scheme
    stands for itself wherever the job starts.
    """
    place = base.rstrip("/") if re.match(r"[A-Za-z][\w+.-]*:", base) else os.path.abspath(base)
    tag = hashlib.sha1(place.encode()).hexdigest()[:12]
    return f"{shared_dir(spark)}/{tag}/v{LAYOUT_VERSION}/{table}"


def spread(df: DataFrame, key: str = "row_id") -> DataFrame:
    """Deal rows by their unique ``key`` before CPU-heavy text work, if asked to.

    ``legajo.input.partitions`` gives the number of partitions. It helps where
    tables landed as a few large files, which scan in fewer tasks than there
    are cores. Unset, rows stay where they were read.
    """
    n = int(df.sparkSession.conf.get(PARTITIONS_CONF, None) or 0)
    return df.repartition(n, key) if n else df


def scratch_path(spark: SparkSession, name: str) -> str:
    """A new folder for one run's intermediate table, under ``work`` in the shared folder."""
    return f"{shared_dir(spark)}/work/{name}-{uuid.uuid4().hex}"


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` once as Parquet to the shared folder and read it from there.

    Used when a job reads the same derived table several times. Readers still
    scan only the columns they need, and a lost executor costs no derivation.
    """
    path = scratch_path(df.sparkSession, "frame")
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)
