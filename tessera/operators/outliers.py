"""Distance-based outliers among integer points.

A point is an outlier when fewer than ``k`` other points lie strictly closer
than ``r``.  Both jobs avoid comparing all pairs:

* Repeated points are collapsed to one row with a weight, so coincident
  copies cost nothing extra and still count as neighbors of each other.
* Points in a small sub-square whose diagonal is below ``r`` are all within
  ``r`` of each other, so a sub-square holding more than ``k`` points settles
  every point in it without any comparison.  This removes the crowded
  clusters, which are where pair counts would explode.
* The remaining points are compared only with points of the surrounding
  cells, found by an equi-join on cell keys.  With integer coordinates a cell
  of side ``c`` holds at most ``c * c`` distinct points, so the work per
  point is bounded by a constant that depends on ``r`` alone.
"""

from __future__ import annotations


from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tessera.session import checkpoint_root


def _floor_div(v: Column, size: float) -> Column:
    return F.floor(v / F.lit(size)).cast("bigint")


def _settling_side(r: float) -> int:
    """Largest integer side s with every pair of integer points in an s-square closer than r."""
    s = 1
    while 2 * s * s < r * r:
        s += 1
    return s


def _weighted(points: DataFrame) -> DataFrame:
    """Distinct positions with their row counts, written once to the checkpoint folder.

    Both sides of the neighbor join and the crowd test read this table, so
    the raw points are scanned and aggregated only once.
    """
    checkpoint_root(points.sparkSession)
    return (points.filter(F.col("x").isNotNull() & F.col("y").isNotNull())
                  .groupBy("x", "y").agg(F.count(F.lit(1)).alias("w"))
                  .checkpoint(eager=True))


def _expand(df: DataFrame) -> DataFrame:
    """One row per original copy of each weighted point."""
    return df.select("x", "y", F.explode(F.sequence(F.lit(1).cast("bigint"), F.col("w")))).select("x", "y")


def _unsettled(weighted: DataFrame, r: float, k: int, group: list[Column]) -> DataFrame:
    """Weighted points not settled by a crowded sub-square of their group."""
    s = _settling_side(r)
    part = group + [_floor_div(F.col("x"), s), _floor_div(F.col("y"), s)]
    crowd = F.sum("w").over(Window.partitionBy(*part))
    return weighted.withColumn("_crowd", crowd).filter(F.col("_crowd") <= k).drop("_crowd")


def distance_outliers(points: DataFrame, r: float = 20, k: int = 3) -> DataFrame:
    """Point rows with fewer than ``k`` other points at distance strictly below ``r``.

    Exact: every pair closer than ``r`` lies in the same or an adjacent cell
    of side ``r``.  Coordinates outside any nominal space are points like
    any other.  Returns ``(x, y)``, one row per outlier row of the input.
    """
    if r <= 0 or k < 1:
        raise ValueError("need r > 0 and k >= 1")
    pts = _weighted(points).select("x", "y", "w",
                                   _floor_div(F.col("x"), r).alias("cx"), _floor_div(F.col("y"), r).alias("cy"))
    query = _unsettled(pts, r, k, [])
    steps = F.array(*[F.struct(F.lit(dx).alias("dx"), F.lit(dy).alias("dy"))
                      for dx in (-1, 0, 1) for dy in (-1, 0, 1)])
    probes = query.select(F.col("x").alias("qx"), F.col("y").alias("qy"), F.col("w").alias("qw"),
                          F.col("cx"), F.col("cy"), F.inline(steps))
    probes = probes.select("qx", "qy", "qw", (F.col("cx") + F.col("dx")).alias("cx"),
                           (F.col("cy") + F.col("dy")).alias("cy"))
    near = ((F.col("x") - F.col("qx")) * (F.col("x") - F.col("qx"))
            + (F.col("y") - F.col("qy")) * (F.col("y") - F.col("qy"))) < F.lit(r * r)
    counts = (probes.join(pts, ["cx", "cy"], "inner").filter(near)
                    .groupBy("qx", "qy", "qw").agg(F.sum("w").alias("s")))
    outl = counts.filter(F.col("s") - 1 < k).select(F.col("qx").alias("x"), F.col("qy").alias("y"),
                                                    F.col("qw").alias("w"))
    return _expand(outl)


def cell_local_outliers(points: DataFrame, r: float = 20, k: int = 3, extent: int = 10000) -> DataFrame:
    """Approximate outliers judged only within square cells of side ``2r``.

    Points with a NULL coordinate or outside ``[0, extent]`` are dropped; a
    coordinate equal to ``extent`` belongs to the cell below it.  A point is
    reported when fewer than ``k`` of its cell-mates are closer than ``r``
    and at least one is at ``r`` or farther, so a point alone in its cell is
    never reported.  This is a fast approximation that ignores neighbors
    across cell borders; ``distance_outliers`` is the exact job.
    """
    if r <= 0 or k < 1:
        raise ValueError("need r > 0 and k >= 1")
    side = 2 * r

    def cell(v: Column) -> Column:
        return _floor_div(v, side) - F.when(v == F.lit(extent), 1).otherwise(0)

    kept = points.filter(F.col("x").between(0, extent) & F.col("y").between(0, extent))
    pts = _weighted(kept).select("x", "y", "w", cell(F.col("x")).alias("cx"), cell(F.col("y")).alias("cy"))
    pts = pts.withColumn("cell_total", F.sum("w").over(Window.partitionBy("cx", "cy")))
    query = _unsettled(pts, r, k, [F.col("cx"), F.col("cy")])
    probes = query.select(F.col("x").alias("qx"), F.col("y").alias("qy"), F.col("w").alias("qw"),
                          "cx", "cy", "cell_total")
    near = ((F.col("x") - F.col("qx")) * (F.col("x") - F.col("qx"))
            + (F.col("y") - F.col("qy")) * (F.col("y") - F.col("qy"))) < F.lit(r * r)
    counts = (probes.join(pts.select("x", "y", "w", "cx", "cy"), ["cx", "cy"], "inner").filter(near)
                    .groupBy("qx", "qy", "qw", "cell_total").agg(F.sum("w").alias("s")))
    near_others = F.col("s") - 1
    far = F.col("cell_total") - F.col("s")
    hits = counts.filter((near_others < k) & (far >= 1))
    return _expand(hits.select(F.col("qx").alias("x"), F.col("qy").alias("y"), F.col("qw").alias("w")))


__all__ = ["distance_outliers", "cell_local_outliers"]
