"""Intermediate tables in the shared folder that ``spark.checkpoint.dir`` names."""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession

import tessera
from tessera.session import checkpoint_root


class Scratch:
    """Parquet tables of one job.

    A saved table cuts the lineage and is read again by every executor, so a
    lost executor costs only the tasks it was running.  ``drop`` removes
    tables that the same job has saved and no longer reads.
    """

    def __init__(self, spark: SparkSession, purpose: str):
        self.spark = spark
        self.root = f"{checkpoint_root(spark)}/{purpose}-{uuid.uuid4().hex}"
        self.saved: list[tuple[DataFrame, str]] = []
        self.count = 0

    def save(self, df: DataFrame) -> DataFrame:
        path = f"{self.root}/{self.count}"
        self.count += 1
        df.write.option("compression", "zstd").parquet(path)
        table = self.spark.read.schema(df.schema).parquet(path)
        self.saved.append((table, path))
        return table

    def drop(self, *tables: DataFrame) -> None:
        context = self.spark.sparkContext
        for name in [path for table, path in self.saved if any(table is x for x in tables)]:
            path = context._jvm.org.apache.hadoop.fs.Path(name)
            path.getFileSystem(context._jsc.hadoopConfiguration()).delete(path, True)


def share_package(spark: SparkSession) -> None:
    """Let Python workers find this package where the session has found it, if it isn't installed."""
    home = os.path.dirname(os.path.dirname(os.path.abspath(tessera.__file__)))
    paths = spark.sparkContext.environment.get("PYTHONPATH", "").split(os.pathsep)
    if home not in paths:
        spark.sparkContext.environment["PYTHONPATH"] = os.pathsep.join([home, *filter(None, paths)])
