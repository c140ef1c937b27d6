"""Typed schemas of the library's tables and a loader for Parquet tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

CUSTOMERS = T.StructType([
    T.StructField("cust_id", T.LongType()),
    T.StructField("name", T.StringType()),
    T.StructField("age", T.IntegerType()),
    T.StructField("gender", T.StringType()),
    T.StructField("country_code", T.IntegerType()),
    T.StructField("salary", T.DecimalType(12, 2)),
])

TRANSACTIONS = T.StructType([
    T.StructField("trans_id", T.LongType()),
    T.StructField("cust_id", T.LongType()),
    T.StructField("total", T.DecimalType(12, 2)),
    T.StructField("num_items", T.IntegerType()),
    T.StructField("description", T.StringType()),
])

PURCHASES = T.StructType(TRANSACTIONS.fields + [T.StructField("logged_at", T.TimestampType())])

RAW_LINES = T.StructType([
    T.StructField("file_name", T.StringType()),
    T.StructField("line_no", T.LongType()),
    T.StructField("line", T.StringType()),
])

POINTS = T.StructType([T.StructField("x", T.LongType()), T.StructField("y", T.LongType())])

BOXES = T.StructType([
    T.StructField("rect_id", T.StringType()),
    T.StructField("x", T.LongType()),
    T.StructField("y", T.LongType()),
    T.StructField("height", T.LongType()),
    T.StructField("width", T.LongType()),
])

NAME = T.StructType([T.StructField("first", T.StringType()), T.StructField("last", T.StringType())])
AWARD = T.StructType([
    T.StructField("award", T.StringType()),
    T.StructField("year", T.IntegerType()),
    T.StructField("by", T.StringType()),
])
BIOS = T.StructType([
    T.StructField("_id", T.LongType()),
    T.StructField("name", NAME),
    T.StructField("birth", T.TimestampType()),
    T.StructField("death", T.TimestampType()),
    T.StructField("contribs", T.ArrayType(T.StringType())),
    T.StructField("awards", T.ArrayType(AWARD)),
    T.StructField("comments", T.ArrayType(T.StringType())),
])

PARENT_LINKS = T.StructType([T.StructField("id", T.StringType()), T.StructField("parent", T.StringType())])
CHILD_LISTS = T.StructType([
    T.StructField("id", T.StringType()),
    T.StructField("children", T.ArrayType(T.StringType())),
])

LINKS = T.StructType([T.StructField("src", T.StringType()), T.StructField("dst", T.StringType())])

CENTERS_2D = T.StructType([
    T.StructField("cluster_id", T.IntegerType()),
    T.StructField("x", T.DoubleType()),
    T.StructField("y", T.DoubleType()),
])


def table_path(data_dir: str, name: str) -> str:
    """Location of a Parquet table called ``name`` inside ``data_dir``."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one Parquet table; column pruning and filters reach the scan."""
    return spark.read.parquet(table_path(data_dir, name))
