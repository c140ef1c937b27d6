"""Spatial queries over the ``points`` and ``boxes`` tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.operators import grid as G
from tessera.operators import outliers as O
from tessera.operators import spatial as S
from tessera.sources import sinks
from tessera.sources.tables import read_table

#: The query window of the window queries, as 'x#y#height#width'.
DEFAULT_WINDOW = "2000#3000#4000#3000"
GRID = G.Grid(size=20, n=500)


def _points(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "points")


def _boxes(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "boxes")


def _tab_lines(df: DataFrame, out_dir: str) -> None:
    sinks.write_key_value(df, out_dir, "rect_id", ["x", "y"])


def points_in_window(spark: SparkSession, data_dir: str, window: str = DEFAULT_WINDOW) -> DataFrame:
    return S.points_in_window(_points(spark, data_dir), S.Window.parse(window))


def rectangles_in_window(spark: SparkSession, data_dir: str, window: str = DEFAULT_WINDOW) -> DataFrame:
    return S.rectangles_in_window(_boxes(spark, data_dir), S.Window.parse(window))


def spatial_join(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Every (box, point) pair with the point inside the box; tab lines when asked."""
    result = S.spatial_join(_points(spark, data_dir), _boxes(spark, data_dir))
    if out_dir:
        _tab_lines(result, out_dir)
    return result


def spatial_join_window(spark: SparkSession, data_dir: str, window: str = DEFAULT_WINDOW,
                        out_dir: str | None = None) -> DataFrame:
    """The spatial join inside a window given as 'x#y#height#width'."""
    result = S.spatial_join_window(_points(spark, data_dir), _boxes(spark, data_dir), S.Window.parse(window))
    if out_dir:
        _tab_lines(result, out_dir)
    return result


def boxes_point_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return S.boxes_point_counts(_points(spark, data_dir), _boxes(spark, data_dir))


def distance_outliers(spark: SparkSession, data_dir: str, r: float = 20, k: int = 3,
                      out_dir: str | None = None) -> DataFrame:
    """Exact distance outliers; comma-separated point lines when asked."""
    result = O.distance_outliers(_points(spark, data_dir), r, k)
    if out_dir:
        sinks.write_delimited(result, out_dir)
    return result


def cell_local_outliers(spark: SparkSession, data_dir: str, r: float = 20, k: int = 3,
                        out_dir: str | None = None) -> DataFrame:
    result = O.cell_local_outliers(_points(spark, data_dir), r, k, extent=10000)
    if out_dir:
        sinks.write_delimited(result, out_dir)
    return result


def grid_cell_counts(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    result = G.cell_counts(_points(spark, data_dir), GRID)
    if out_dir:
        sinks.write_delimited(result, out_dir)
    return result


def points_in_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    return G.points_in_cells(_points(spark, data_dir), GRID)


def _counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cell counts, materialized once; at most one row per grid cell."""
    from tessera.session import checkpoint_root

    checkpoint_root(spark)
    return G.cell_counts(_points(spark, data_dir), GRID).checkpoint(eager=True)


def cell_neighbor_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return G.cell_neighbor_counts(G.cell_counts(_points(spark, data_dir), GRID), GRID)


def relative_density(spark: SparkSession, data_dir: str) -> DataFrame:
    return G.relative_density(G.cell_counts(_points(spark, data_dir), GRID), GRID)


def top_dense_cells(spark: SparkSession, data_dir: str, k: int = 50) -> DataFrame:
    counts = G.cell_counts(_points(spark, data_dir), GRID)
    return G.top_dense_cells(G.relative_density(counts, GRID), k)


def top_cell_neighbor_density(spark: SparkSession, data_dir: str, k: int = 50) -> DataFrame:
    counts = _counts(spark, data_dir)
    top = G.top_dense_cells(G.relative_density(counts, GRID), k)
    return G.top_cell_neighbor_density(counts, top, GRID)


def grid_density_report(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                        k: int = 50) -> DataFrame:
    """The whole density job: counts, top cells by density, their neighbors.

    With ``out_dir`` the cell counts, the ranked top cells and each top
    cell's neighbors with densities are written there as CSV.  The counts
    are computed once and reused by every output; they are bounded by the
    grid size, and the top cells at most ``k`` rows.
    """
    counts = _counts(spark, data_dir)
    top = G.ranked(G.top_dense_cells(G.relative_density(counts, GRID), k))
    if out_dir:
        top = top.persist()
        sinks.write_delimited(counts, f"{out_dir}/cell_counts")
        sinks.write_delimited(top, f"{out_dir}/top_cells")
        sinks.write_delimited(G.top_cell_neighbor_density(counts, top.drop("rank"), GRID),
                              f"{out_dir}/top_cell_neighbors")
    return top.select(F.col("rank"), "cell_id", "density")
