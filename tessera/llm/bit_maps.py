"""Leaving out most rows that a join would drop, before anything is shuffled."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Bits of the map that tells which rows may be needed.
_MAP_BITS = 1 << 26


def _marked(rows: DataFrame, chosen: DataFrame, keys: tuple[str, ...], how: str) -> DataFrame:
    place = F.pmod(F.xxhash64(*keys), F.lit(_MAP_BITS))
    placed = chosen.select(F.floor(place / 32768).alias("part"), (place % 32768).alias("bit"))
    bits = placed.groupBy("part").agg(F.bitmap_construct_agg("bit").alias("bits"))
    byte = F.conv(F.hex(F.substring(F.col("bits"), ((F.col("bit") / 8).cast("int") + 1), F.lit(1))), 16, 10).cast("int")
    return (rows.withColumns({"part": F.floor(place / 32768), "bit": (place % 32768).cast("int")}).join(F.broadcast(bits), "part", how)
            .withColumn("among", F.getbit(byte, F.col("bit") % 8)))


def maybe_among(rows: DataFrame, chosen: DataFrame, *keys: str) -> DataFrame:
    """Those of ``rows`` that may be in ``chosen`` by ``keys``: all that are, and few others.

    A bit map of hashes goes to all tasks.  It takes ``_MAP_BITS`` / 8 bytes
    at most, whatever the number of rows is; the more there are, the more
    others stay.  So most rows needn't be shuffled to find the chosen ones.
    """
    return _marked(rows, chosen, keys, "inner").where("among = 1").select(*rows.columns)


def surely_not_among(rows: DataFrame, chosen: DataFrame, *keys: str) -> DataFrame:
    """The rows that ``maybe_among`` leaves out."""
    return _marked(rows, chosen, keys, "left").where("among is null or among = 0").select(*rows.columns)
