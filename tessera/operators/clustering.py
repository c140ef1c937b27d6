"""K-means from given starting centers.

The centers are few (k rows), so each round's centers travel to the tasks
inside the query as a literal array, and every point finds its nearest center
with ``array_min`` over ``struct(distance, cluster_id)``: the smallest distance
wins and ties go to the lowest id.  No join and no shuffle is needed to label
points; only the per-cluster sums of a round are shuffled, after map-side
partial aggregation, and only the k new centers come back to the driver.

Points are collapsed to distinct positions with a weight before the loop and
kept in memory, so a round reads each distinct position once.  Sums of
integer coordinates are exact, so the centers of a round do not depend on how
the data is partitioned.

Many centers are put into groups around some of them.  A point is compared
with the heads of all groups and then only with the members of groups that
reach near enough; both distances used here obey the triangle inequality,
which makes that exact.
"""

from __future__ import annotations

import json
import math
from collections.abc import Callable, Sequence

import numpy as np
from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.session import path_exists
from tessera.sources.text_files import center_lines, read_centers

#: From this many centers on they are put into groups.
GROUPS_FROM = 64

def collect_centers(centers: DataFrame, cols: Sequence[str]) -> list[tuple]:
    """The center rows, ordered by id; k-means keeps them on the driver between rounds."""
    return sorted((tuple(r) for r in centers.select(*cols).collect()), key=lambda r: r[0])


def _constant(rows: list[dict], schema: str) -> Column:
    """Rows as one array constant, whatever their number."""
    return F.from_json(F.lit(json.dumps(rows)), f"array<struct<{schema}>>", {"allowNonNumericNumbers": "true"})


def group_centers(positions: np.ndarray, distances: Callable[[np.ndarray, np.ndarray], np.ndarray]
                  ) -> list[tuple[int, float, np.ndarray]]:
    """About as many groups as each has members: ``(head, radius, members)`` by row of ``positions``.

    Heads are far from each other, and every center joins its nearest head.
    ``distances`` gives the distance of one position to each of many.
    """
    heads, nearest = [0], distances(positions[0], positions)
    group = np.zeros(len(positions), int)
    while len(heads) ** 2 < len(positions) and nearest.max() > 0:
        heads.append(int(nearest.argmax()))
        apart = distances(positions[heads[-1]], positions)
        group[apart < nearest] = len(heads) - 1
        nearest = np.minimum(apart, nearest)
    return [(head, float(nearest[group == g].max()), np.flatnonzero(group == g)) for g, head in enumerate(heads)]


def _nearest(centers: list[dict], schema: str, positions: np.ndarray, squared: Callable[[Column], Column],
             distances: Callable[[np.ndarray, np.ndarray], np.ndarray]) -> Column:
    """Cluster id of the center with the smallest ``squared`` distance; ties to the lowest id."""
    def best_of(rows: Column) -> Column:
        return F.array_min(F.transform(rows, lambda c: F.struct(squared(c).alias("d"), c["cluster_id"].alias("cluster_id"))))["cluster_id"]

    if len(centers) < GROUPS_FROM or not np.isfinite(positions).all():
        return best_of(_constant(centers, schema))
    groups = _constant([{"head": centers[head], "radius": radius, "members": [centers[i] for i in members]}
                        for head, radius, members in group_centers(positions, distances)],
                       f"head struct<{schema}>, radius double, members array<struct<{schema}>>")
    scored = F.transform(groups, lambda g: F.struct(F.sqrt(squared(g["head"])).alias("d"), g["radius"].alias("radius"), g["members"].alias("members")))

    def among(found: Column) -> Column:
        # The nearest center is no farther than the nearest head; the factor allows for rounding.
        least = F.array_min(F.transform(found, lambda g: g["d"]))
        return F.transform(F.array(least), lambda most: best_of(F.flatten(F.transform(
            F.filter(found, lambda g: g["d"] * (1 - 1e-9) <= (most + g["radius"]) * (1 + 1e-9)), lambda g: g["members"]))))[0]

    return F.transform(F.array(scored), lambda found: among(found))[0]


def nearest_center(centers: list[tuple], x: Column | None = None, y: Column | None = None) -> Column:
    """Cluster id of the nearest 2-D center; ties to the lowest id."""
    x = F.col("x") if x is None else x
    y = F.col("y") if y is None else y
    return _nearest([{"cluster_id": c, "cx": float(cx), "cy": float(cy)} for c, cx, cy in centers],
                    "cluster_id int, cx double, cy double", np.array([c[1:] for c in centers], float).reshape(-1, 2),
                    lambda c: (x - c["cx"]) * (x - c["cx"]) + (y - c["cy"]) * (y - c["cy"]),
                    lambda one, many: np.sqrt(((many - one) ** 2).sum(1)))


def weighted_points(points: DataFrame) -> DataFrame:
    """Distinct positions of points with both coordinates, with their row counts."""
    return (points.filter(F.col("x").isNotNull() & F.col("y").isNotNull())
                  .groupBy("x", "y").agg(F.count(F.lit(1)).alias("w")))


def assign_clusters(points: DataFrame, centers: DataFrame | list[tuple]) -> DataFrame:
    """``(x, y, cluster_id)`` for every point row with both coordinates."""
    cs = centers if isinstance(centers, list) else collect_centers(centers, ("cluster_id", "x", "y"))
    return (points.filter(F.col("x").isNotNull() & F.col("y").isNotNull())
                  .select("x", "y", nearest_center(cs).alias("cluster_id")))


def _step_2d(weighted: DataFrame, centers: list[tuple]) -> list[tuple]:
    """One Lloyd step over weighted positions; returns (cluster_id, x, y) per center."""
    sums = (weighted.select(nearest_center(centers).alias("cluster_id"), "x", "y", "w")
                    .groupBy("cluster_id")
                    .agg(F.sum(F.col("x") * F.col("w")).alias("sx"),
                         F.sum(F.col("y") * F.col("w")).alias("sy"), F.sum("w").alias("n"))
                    .collect())
    moved = {r.cluster_id: (r.sx / r.n, r.sy / r.n) for r in sums}
    return [(c, *moved.get(c, (x, y))) for c, x, y in centers]


def update_centers(points: DataFrame, centers: DataFrame) -> DataFrame:
    """One k-means step: ``(cluster_id, x, y, moved)``; empty clusters stay put."""
    spark = points.sparkSession
    old = collect_centers(centers, ("cluster_id", "x", "y"))
    new = _step_2d(weighted_points(points), old)
    rows = [(c, x, y, math.dist((x, y), (ox, oy))) for (c, x, y), (_, ox, oy) in zip(new, old)]
    return spark.createDataFrame(rows, "cluster_id int, x double, y double, moved double")


def _saved_rounds(spark: SparkSession, save_dir: str, max_iter: int) -> list[tuple[int, list[tuple]]]:
    found = []
    for r in range(max_iter + 1):
        path = f"{save_dir}/round={r:04d}"
        if not path_exists(spark, f"{path}/_SUCCESS"):
            break
        found.append((r, collect_centers(read_centers(spark, path), ("cluster_id", "x", "y"))))
    return found


def _save_round(spark: SparkSession, save_dir: str, r: int, centers: list[tuple]) -> None:
    df = spark.createDataFrame(centers, "cluster_id int, x double, y double")
    center_lines(df).coalesce(1).write.mode("overwrite").text(f"{save_dir}/round={r:04d}")


def _check_input(weighted: DataFrame, save_dir: str, start: list[tuple], history: list) -> None:
    """Refuse saved rounds of other points or starting centers; note the points of a new run."""
    spark, path = weighted.sparkSession, f"{save_dir}/input"
    found = weighted.agg(F.count(F.lit(1)), F.sum(F.xxhash64("x", "y", "w").cast("decimal(38,0)"))).first()
    mark = f"{found[0]} {found[1]}"
    if not history:
        spark.createDataFrame([(mark,)], "value string").coalesce(1).write.mode("overwrite").text(path)
    elif history[0][1] != start or not path_exists(spark, path) or spark.read.text(path).first()[0] != mark:
        raise ValueError(f"{save_dir} holds rounds of another run; give a new folder")


def kmeans(points: DataFrame, centers: DataFrame, max_iter: int = 6, tol: float = 0.0,
           save_dir: str | None = None) -> DataFrame:
    """K-means from the given centers: ``(cluster_id, x, y, rounds)``.

    Stops after the round in which no center moved more than ``tol`` or
    after ``max_iter`` rounds.  With ``save_dir`` the starting centers and
    the centers after every round are written there as ``cluster_id#x,y``
    lines, and a run that finds saved rounds resumes from the last one,
    giving the same result as an uninterrupted run.
    """
    spark = points.sparkSession
    start = collect_centers(centers, ("cluster_id", "x", "y"))
    history = _saved_rounds(spark, save_dir, max_iter) if save_dir else []
    if save_dir:
        _check_input(weighted_points(points), save_dir, start, history)
    if not history:
        history = [(0, start)]
        if save_dir:
            _save_round(spark, save_dir, 0, start)
    rounds, current = history[-1]
    converged = False
    if len(history) >= 2:
        prev = history[-2][1]
        converged = max(math.dist(a[1:], b[1:]) for a, b in zip(prev, current)) <= tol
    if rounds < max_iter and not converged:
        weighted = weighted_points(points).persist(StorageLevel.MEMORY_AND_DISK)
        try:
            while rounds < max_iter:
                new = _step_2d(weighted, current)
                rounds += 1
                if save_dir:
                    _save_round(spark, save_dir, rounds, new)
                shift = max(math.dist(a[1:], b[1:]) for a, b in zip(current, new))
                current = new
                if shift <= tol:
                    break
        finally:
            weighted.unpersist()
    rows = [(c, x, y, rounds) for c, x, y in current]
    return spark.createDataFrame(rows, "cluster_id int, x double, y double, rounds int")


def kmeans_labels(points: DataFrame, final_centers: DataFrame) -> DataFrame:
    """Every point labeled with its cluster under the final centers."""
    return assign_clusters(points, final_centers)


# ------------------------------------------------------------ n-dimensional

def relative_distance(c: Column, v: Column) -> Column:
    """Sum over positions of ``((|c|-|v|)/(|c|+|v|))^2``; a 0/0 term counts 0."""
    def term(a, b):
        den = F.abs(a) + F.abs(b)
        return F.when(den == 0, F.lit(0.0)).otherwise(F.pow((F.abs(a) - F.abs(b)) / den, 2))
    return F.aggregate(F.zip_with(c, v, term), F.lit(0.0), lambda acc, t: acc + t)


def relative_distances(one: np.ndarray, many: np.ndarray) -> np.ndarray:
    """Square roots of the relative distance; these obey the triangle inequality."""
    a, b = np.abs(one), np.abs(many)
    total = a + b
    return np.sqrt((np.divide(a - b, total, out=np.zeros_like(total), where=total > 0) ** 2).sum(1))


def nearest_relative(centers: list[tuple], v: Column) -> Column:
    """Cluster id of the center at the smallest relative distance; ties to the lowest id."""
    return _nearest([{"cluster_id": c, "f": [float(x) for x in f]} for c, f in centers], "cluster_id int, f array<double>",
                    np.array([f for _, f in centers], float), lambda c: relative_distance(c["f"], v), relative_distances)


def valid_vectors(vectors: DataFrame, dim: int) -> DataFrame:
    """Vectors with exactly ``dim`` non-null features."""
    f = F.col("features")
    return vectors.filter(f.isNotNull() & (F.size(f) == dim) & F.forall(f, lambda v: v.isNotNull()))


def _py_relative(c: Sequence[float], v: Sequence[float]) -> float:
    total = 0.0
    for a, b in zip(c, v):
        den = abs(a) + abs(b)
        total += 0.0 if den == 0 else ((abs(a) - abs(b)) / den) ** 2
    return total


def _step_nd(vectors: DataFrame, centers: list[tuple], dim: int) -> list[tuple]:
    means = [F.avg(F.col("features")[i]).alias(f"m{i}") for i in range(dim)]
    rows = (vectors.select(nearest_relative(centers, F.col("features")).alias("cluster_id"), "features")
                   .groupBy("cluster_id").agg(*means).collect())
    moved = {r.cluster_id: [r[f"m{i}"] for i in range(dim)] for r in rows}
    return [(c, moved.get(c, list(f))) for c, f in centers]


def kmeans_relative(vectors: DataFrame, centers: DataFrame, max_iter: int = 6,
                    save_dir: str | None = None) -> DataFrame:
    """K-means on vectors with the relative distance: ``(cluster_id, features, rounds)``.

    Vectors that are NULL, of the wrong length or hold a NULL are ignored.
    A center without vectors stays.  Stops after a round in which every
    center's distance to its previous value is 0, or after ``max_iter``.
    With ``save_dir`` the centers after each round are written there.
    """
    spark = vectors.sparkSession
    current = [(c, list(f)) for c, f in collect_centers(centers, ("cluster_id", "features"))]
    dim = len(current[0][1])
    usable = valid_vectors(vectors, dim).select("features").persist(StorageLevel.MEMORY_AND_DISK)
    rounds = 0
    try:
        while rounds < max_iter:
            new = _step_nd(usable, current, dim)
            rounds += 1
            if save_dir:
                spark.createDataFrame(new, "cluster_id int, features array<double>") \
                     .coalesce(1).write.mode("overwrite").json(f"{save_dir}/round={rounds:04d}")
            still = all(_py_relative(a[1], b[1]) == 0 for a, b in zip(current, new))
            current = new
            if still:
                break
    finally:
        usable.unpersist()
    return spark.createDataFrame([(c, f, rounds) for c, f in current],
                                 "cluster_id int, features array<double>, rounds int")


def kmeans_relative_labels(vectors: DataFrame, final_centers: DataFrame) -> DataFrame:
    """``(id, cluster_id)`` for every usable vector under the final centers."""
    cs = [(c, list(f)) for c, f in collect_centers(final_centers, ("cluster_id", "features"))]
    return (valid_vectors(vectors, len(cs[0][1]))
            .select("id", nearest_relative(cs, F.col("features")).alias("cluster_id")))
