"""Generator queries: synthetic tables shaped like the existing ones.

Each takes the column names and types of an existing table (its rows are
not read) and writes headerless CSV when given an output folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tessera.sources import generate as gen
from tessera.sources import sinks
from tessera.sources.tables import table_path


def _like(spark: SparkSession, data_dir: str, name: str):
    return spark.read.parquet(table_path(data_dir, name)).schema


def _out(df: DataFrame, out_dir: str | None) -> DataFrame:
    if out_dir:
        sinks.write_delimited(df, out_dir)
    return df


def generate_customers(spark: SparkSession, data_dir: str, n: int = 5000, seed: int = 0,
                       out_dir: str | None = None) -> DataFrame:
    return _out(gen.generate_customers(spark, n, seed, like=_like(spark, data_dir, "shoppers")), out_dir)


def generate_transactions(spark: SparkSession, data_dir: str, n: int = 500000, customers: int = 5000,
                          seed: int = 0, out_dir: str | None = None) -> DataFrame:
    like = _like(spark, data_dir, "purchases")
    return _out(gen.generate_transactions(spark, n, customers, seed, like=like), out_dir)


def generate_points(spark: SparkSession, data_dir: str, n: int = 10000, extent: int = 10000, seed: int = 1,
                    out_dir: str | None = None) -> DataFrame:
    return _out(gen.generate_points(spark, n, extent, seed, like=_like(spark, data_dir, "points")), out_dir)


def generate_rectangles(spark: SparkSession, data_dir: str, n: int = 1000, extent: int = 10000, seed: int = 1,
                        out_dir: str | None = None) -> DataFrame:
    """Rectangles written with height before width, as the boxes table orders them."""
    return _out(gen.generate_rectangles(spark, n, extent, seed, like=_like(spark, data_dir, "boxes")), out_dir)
