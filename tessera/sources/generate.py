"""Seeded synthetic tables for scale runs.

Every value is a function of the row id, the seed and the field alone,
computed with Spark's 64-bit xxHash, so the same parameters give the same
rows whatever the number of partitions or executors, and rows are generated
in parallel by ``spark.range`` without any driver-side data.  Values are
uniform over their ranges (``pmod`` of a 64-bit hash over a small span has
negligible bias) and independent between rows and fields.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def _draw(seed: int, field: str, lo: int, hi: int, *extra: Column) -> Column:
    """Uniform integer in ``[lo, hi]`` for the current row."""
    h = F.xxhash64(F.col("id"), F.lit(seed), F.lit(field), *extra)
    return (F.pmod(h, F.lit(hi - lo + 1)) + F.lit(lo)).cast("bigint")


def _letters(seed: int, field: str, lo: int, hi: int) -> Column:
    """A string of lower-case letters with a uniform length in ``[lo, hi]``."""
    length = _draw(seed, field + ".len", lo, hi)
    idx = F.sequence(F.lit(1).cast("bigint"), length)
    chars = F.transform(idx, lambda i: F.chr(F.lit(97) + F.pmod(
        F.xxhash64(F.col("id"), F.lit(seed), F.lit(field), i), F.lit(26))))
    return F.array_join(chars, "")


def _cents(seed: int, field: str, lo_cents: int, hi_cents: int) -> Column:
    return (_draw(seed, field, lo_cents, hi_cents).cast("decimal(14,0)") / F.lit(100)).cast("decimal(12,2)")


def _ids(spark: SparkSession, n: int, partitions: int | None) -> DataFrame:
    return spark.range(1, n + 1, numPartitions=partitions) if partitions else spark.range(1, n + 1)


def _conform(df: DataFrame, like: T.StructType | None) -> DataFrame:
    """Cast generated columns to the names and types of an existing table."""
    if like is None:
        return df
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in like.fields if f.name in df.columns])


def generate_customers(spark: SparkSession, n: int = 5000, seed: int = 0,
                       like: T.StructType | None = None, partitions: int | None = None) -> DataFrame:
    """Customers 1..n: capitalized name of 10-20 letters, age 10-70, Male or Female,
    country 1-10, salary 100.00-10000.00."""
    name = _letters(seed, "name", 10, 20)
    df = _ids(spark, n, partitions).select(
        F.col("id").alias("cust_id"),
        F.concat(F.upper(F.substring(name, 1, 1)), F.substring(name, 2, 100)).alias("name"),
        _draw(seed, "age", 10, 70).cast("int").alias("age"),
        F.when(_draw(seed, "gender", 0, 1) == 0, F.lit("Male")).otherwise(F.lit("Female")).alias("gender"),
        _draw(seed, "country", 1, 10).cast("int").alias("country_code"),
        _cents(seed, "salary", 10000, 1000000).alias("salary"))
    return _conform(df, like)


def generate_transactions(spark: SparkSession, n: int = 500000, customers: int = 5000, seed: int = 0,
                          like: T.StructType | None = None, partitions: int | None = None) -> DataFrame:
    """Transactions 1..n of customers 1..customers: total 10.00-1000.00,
    1-10 items, description of 20-50 lower-case letters."""
    df = _ids(spark, n, partitions).select(
        F.col("id").alias("trans_id"),
        _draw(seed, "cust", 1, customers).alias("cust_id"),
        _cents(seed, "total", 1000, 100000).alias("total"),
        _draw(seed, "items", 1, 10).cast("int").alias("num_items"),
        _letters(seed, "description", 20, 50).alias("description"))
    return _conform(df, like)


def generate_points(spark: SparkSession, n: int = 10000, extent: int = 10000, seed: int = 1,
                    like: T.StructType | None = None, partitions: int | None = None) -> DataFrame:
    """``n`` integer points with x and y uniform in 1..extent; repeats possible."""
    df = _ids(spark, n, partitions).select(_draw(seed, "x", 1, extent).alias("x"),
                                           _draw(seed, "y", 1, extent).alias("y"))
    return _conform(df, like)


def generate_rectangles(spark: SparkSession, n: int = 1000, extent: int = 10000, seed: int = 1,
                        like: T.StructType | None = None, partitions: int | None = None) -> DataFrame:
    """Rectangles R1..Rn: corner uniform in 1..extent, height 1-20, width 1-5."""
    df = _ids(spark, n, partitions).select(
        F.concat(F.lit("R"), F.col("id").cast("string")).alias("rect_id"),
        _draw(seed, "x", 1, extent).alias("x"), _draw(seed, "y", 1, extent).alias("y"),
        _draw(seed, "height", 1, 20).alias("height"), _draw(seed, "width", 1, 5).alias("width"))
    return _conform(df, like)
