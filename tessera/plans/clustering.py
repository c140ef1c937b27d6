"""Clustering queries over ``points``, ``vectors`` and the given ``centers``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tessera.operators import clustering as C
from tessera.sources.tables import read_table
from tessera.sources.text_files import read_centers


def _centers_2d(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "centers").select("cluster_id", "x", "y")


def assign_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    return C.assign_clusters(read_table(spark, data_dir, "points"), _centers_2d(spark, data_dir))


def update_centers(spark: SparkSession, data_dir: str) -> DataFrame:
    return C.update_centers(read_table(spark, data_dir, "points"), _centers_2d(spark, data_dir))


def kmeans(spark: SparkSession, data_dir: str, save_dir: str | None = None,
           centers_path: str | None = None) -> DataFrame:
    """At most six rounds from the given centers; per-round centers saved when asked.

    The starting centers come from the ``centers`` table, or from text lines
    ``cluster_id#x,y`` at ``centers_path`` when given.
    """
    start = read_centers(spark, centers_path) if centers_path else _centers_2d(spark, data_dir)
    return C.kmeans(read_table(spark, data_dir, "points"), start, max_iter=6, tol=0.0, save_dir=save_dir)


def kmeans_relative(spark: SparkSession, data_dir: str, save_dir: str | None = None) -> DataFrame:
    centers = read_table(spark, data_dir, "centers").select("cluster_id", "features")
    return C.kmeans_relative(read_table(spark, data_dir, "vectors"), centers, max_iter=6, save_dir=save_dir)


def kmeans_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every point with its cluster under the final k-means centers."""
    points = read_table(spark, data_dir, "points")
    final = C.kmeans(points, _centers_2d(spark, data_dir), max_iter=6, tol=0.0)
    return C.kmeans_labels(points, final)


def kmeans_relative_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every usable vector with its cluster under the final relative-distance centers."""
    vectors = read_table(spark, data_dir, "vectors")
    centers = read_table(spark, data_dir, "centers").select("cluster_id", "features")
    return C.kmeans_relative_labels(vectors, C.kmeans_relative(vectors, centers, max_iter=6))
