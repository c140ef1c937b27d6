"""Writing results as text files and as versioned Parquet tables.

All writers run on the executors; nothing is gathered on the driver.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tessera.session import path_exists, rename_path


def _flat_text(df: DataFrame) -> DataFrame:
    """Nested columns become JSON text so that they fit in a delimited line."""
    cols = []
    for field in df.schema.fields:
        if isinstance(field.dataType, (T.StructType, T.ArrayType, T.MapType)):
            cols.append(F.to_json(F.col(field.name)).alias(field.name))
        else:
            cols.append(F.col(field.name))
    return df.select(*cols)


def write_delimited(df: DataFrame, path: str, sep: str = ",", mode: str = "errorifexists") -> None:
    """Headerless delimited part files; NULL is written as an empty field."""
    (_flat_text(df).write.mode(mode)
        .option("header", "false").option("sep", sep)
        .option("timestampFormat", "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX")
        .csv(path))


def key_value_lines(df: DataFrame, key: str, values: Sequence[str],
                    sep: str = "\t", value_sep: str = ",") -> DataFrame:
    """One ``value`` column: the key, ``sep``, then the values joined by ``value_sep``.

    NULL values become empty text so every line has the same number of fields.
    """
    parts = [F.coalesce(F.col(v).cast("string"), F.lit("")) for v in values]
    return df.select(F.concat(F.coalesce(F.col(key).cast("string"), F.lit("")), F.lit(sep),
                              F.concat_ws(value_sep, *parts)).alias("value"))


def write_key_value(df: DataFrame, path: str, key: str, values: Sequence[str],
                    sep: str = "\t", value_sep: str = ",", mode: str = "errorifexists") -> None:
    """Lines of key, separator and comma-joined values, as text part files."""
    key_value_lines(df, key, values, sep, value_sep).write.mode(mode).text(path)


def _versions(spark: SparkSession, table_dir: str) -> list[int]:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(table_dir)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(hpath):
        return []
    found = []
    for status in fs.listStatus(hpath):
        name = status.getPath().getName()
        if status.isDirectory() and name.startswith("v=") and name[2:].isdigit():
            found.append(int(name[2:]))
    return sorted(found)


def current_version_path(spark: SparkSession, table_dir: str) -> str | None:
    """Folder of the newest complete version of a versioned table, if any."""
    versions = _versions(spark, table_dir)
    return f"{table_dir.rstrip('/')}/v={versions[-1]:08d}" if versions else None


def publish_version(spark: SparkSession, table_dir: str, df: DataFrame,
                    key: str | None = None) -> str:
    """Write ``df`` as the next version of a table and return its folder.

    The rows go to a staging folder first and are renamed into place only
    after the write has succeeded, so readers and a failed run never see a
    partial version and earlier versions stay untouched.
    """
    versions = _versions(spark, table_dir)
    nxt = (versions[-1] + 1) if versions else 1
    staging = f"{table_dir.rstrip('/')}/_staging-{uuid.uuid4().hex}"
    out = df
    if key:
        out = out.sortWithinPartitions(key)
    out.write.mode("errorifexists").parquet(staging)
    target = f"{table_dir.rstrip('/')}/v={nxt:08d}"
    rename_path(spark, staging, target)
    return target


def upsert_table(spark: SparkSession, table_dir: str, incoming: DataFrame,
                 merge: Callable[[DataFrame, DataFrame], DataFrame], key: str) -> DataFrame:
    """Merge ``incoming`` into the newest version of a table and publish the result."""
    current = current_version_path(spark, table_dir)
    if current and path_exists(spark, current):
        merged = merge(spark.read.parquet(current), incoming)
    else:
        merged = merge(incoming.limit(0), incoming)
    target = publish_version(spark, table_dir, merged, key=key)
    return spark.read.parquet(target)
