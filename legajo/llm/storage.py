"""Tables that a run writes to the shared folder and reads again."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from legajo.session import shared_dir


class Workspace:
    """One run's own folder under the cluster's shared folder.

    Writing a table cuts the lineage: a lost executor costs the tasks that were
    running, not the steps before them. Later steps also see the table's true
    size, so Spark picks join strategies from bytes on disk.
    """

    def __init__(self, spark: SparkSession, purpose: str):
        self.spark = spark
        self.path = f"{shared_dir(spark)}/work/{purpose}-{uuid.uuid4().hex}"

    def write(self, df: DataFrame, name: str) -> DataFrame:
        df.write.parquet(f"{self.path}/{name}")
        return self.read(name)

    def read(self, name: str) -> DataFrame:
        return self.spark.read.parquet(f"{self.path}/{name}")

    def drop(self, *names: str) -> None:
        """Remove tables that this run wrote and no longer reads."""
        for name in names:
            path = self.spark._jvm.org.apache.hadoop.fs.Path(f"{self.path}/{name}")
            fs = path.getFileSystem(self.spark._jsc.hadoopConfiguration())
            fs.delete(path, True)


def table(spark: SparkSession, base: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{base.rstrip('/')}/{name}.parquet")
