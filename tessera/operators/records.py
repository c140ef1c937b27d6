"""Aggregates over parsed airfield records."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def flag_elevation_stats(records: DataFrame) -> DataFrame:
    """``(flags, num_records, max_elevation, min_elevation)`` per flag value.

    NULL flags form one group; extremes ignore NULL elevations and start
    from the data, never from a preset bound.
    """
    return (records.groupBy("flags")
            .agg(F.count(F.lit(1)).alias("num_records"),
                 F.max("elevation").alias("max_elevation"),
                 F.min("elevation").alias("min_elevation")))
