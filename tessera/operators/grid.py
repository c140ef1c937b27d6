"""Point density on a square grid of cells.

Cells are numbered from 1 at the top left, row by row: with ``col`` counted
from the left and ``row`` from the bottom, ``cell_id = (n-1-row)*n + col + 1``.
Points on the far edges (coordinate ``n * size``) belong to the outermost
cells; points with a NULL coordinate or outside ``[0, n * size]`` are dropped.

Relative density compares a cell's count with the mean count of its in-grid
neighbors.  Instead of joining every cell with its eight neighbors, each
occupied cell *sends* its count to its neighbors and one aggregation adds up
what every cell received; the grid size, not the number of points, bounds
every table after the first count.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.functions.columns import significant

#: Neighbor positions 1-8 as (row step from the top, column step):
#: left, right, top, bottom, top-left, top-right, bottom-left, bottom-right.
NEIGHBOR_STEPS = ((0, -1), (0, 1), (-1, 0), (1, 0), (-1, -1), (-1, 1), (1, -1), (1, 1))



@dataclass(frozen=True)
class Grid:
    size: int = 20
    n: int = 500

    @property
    def extent(self) -> int:
        return self.size * self.n

    def keep(self) -> Column:
        return (F.col("x").isNotNull() & F.col("y").isNotNull()
                & F.col("x").between(0, self.extent) & F.col("y").between(0, self.extent))

    def col_of(self, v: Column) -> Column:
        return F.least(F.floor(v / F.lit(self.size)), F.lit(self.n - 1)).cast("bigint")

    def cell_id(self, col: Column, row: Column) -> Column:
        return ((F.lit(self.n - 1) - row) * self.n + col + 1).cast("bigint")

    def top_row(self, cell_id: Column) -> Column:
        """Row counted from the top, 0-based."""
        return F.floor((cell_id - 1) / F.lit(self.n)).cast("bigint")

    def left_col(self, cell_id: Column) -> Column:
        return F.pmod(cell_id - 1, F.lit(self.n)).cast("bigint")

    def with_neighbors(self, df: DataFrame, cell_col: str = "cell_id", include_self: bool = False) -> DataFrame:
        """``df`` with one row per in-grid neighbor: columns ``position`` and ``neighbor_id``.

        The eight steps are exploded from a literal array and the neighbor id
        is plain column arithmetic, so the expansion stays in generated code.
        With ``include_self`` the cell itself comes first, at position 0.
        """
        numbered = list(enumerate(NEIGHBOR_STEPS, start=1))
        if include_self:
            numbered = [(0, (0, 0))] + numbered
        steps = F.array(*[F.struct(F.lit(pos).alias("position"), F.lit(dr).alias("dr"), F.lit(dc).alias("dc"))
                          for pos, (dr, dc) in numbered])
        last = self.n - 1
        keep = df.columns
        spread = df.select("*", F.explode(steps).alias("_s")).select(
            *keep, F.col("_s.position").alias("position"),
            (self.top_row(F.col(cell_col)) + F.col("_s.dr")).alias("_rr"),
            (self.left_col(F.col(cell_col)) + F.col("_s.dc")).alias("_cc"))
        return (spread.filter(F.col("_rr").between(0, last) & F.col("_cc").between(0, last))
                      .select(*keep, "position",
                              (F.col("_rr") * self.n + F.col("_cc") + 1).cast("bigint").alias("neighbor_id")))

    def neighbor_total(self, cell_col: str = "cell_id") -> Column:
        """Number of in-grid neighbors of a cell: 3, 5 or 8."""
        r = self.top_row(F.col(cell_col))
        c = self.left_col(F.col(cell_col))
        last = self.n - 1

        def span(v: Column) -> Column:
            return F.lit(1) + (v > 0).cast("int") + (v < last).cast("int")
        return span(r) * span(c) - 1


def points_in_cells(points: DataFrame, grid: Grid = Grid()) -> DataFrame:
    """Each kept point with its cell and the cell's half-open bounds."""
    col = grid.col_of(F.col("x"))
    row = grid.col_of(F.col("y"))
    labeled = points.filter(grid.keep()).select("x", "y", col.alias("_c"), row.alias("_r"))
    return labeled.select(
        "x", "y", grid.cell_id(F.col("_c"), F.col("_r")).alias("cell_id"),
        (F.col("_c") * grid.size).alias("x1"), (F.col("_c") * grid.size + grid.size).alias("x2"),
        (F.col("_r") * grid.size).alias("y1"), (F.col("_r") * grid.size + grid.size).alias("y2"))


def cell_counts(points: DataFrame, grid: Grid = Grid()) -> DataFrame:
    """``(cell_id, count)`` for occupied cells; repeated points count each time."""
    cell = grid.cell_id(grid.col_of(F.col("x")), grid.col_of(F.col("y")))
    return (points.filter(grid.keep()).select(cell.alias("cell_id"))
                  .groupBy("cell_id").agg(F.count(F.lit(1)).alias("count")))


def cell_neighbor_counts(counts: DataFrame, grid: Grid = Grid()) -> DataFrame:
    """``(cell_id, position, neighbor_id, count)`` for occupied cells; empty neighbors count 0."""
    pairs = grid.with_neighbors(counts.select("cell_id"))
    lookup = counts.select(F.col("cell_id").alias("neighbor_id"), "count")
    return (pairs.join(lookup, "neighbor_id", "left")
                 .select("cell_id", "position", "neighbor_id",
                         F.coalesce("count", F.lit(0).cast("bigint")).alias("count")))


def neighborhood_sums(counts: DataFrame, grid: Grid = Grid()) -> DataFrame:
    """``(cell_id, count, neighbor_sum)`` for every cell that is occupied or next to one.

    Each occupied cell sends its count to itself and to its neighbors in one
    expansion, and one aggregation adds up what every cell received.
    """
    sent = grid.with_neighbors(counts.select("cell_id", "count"), include_self=True)
    own = F.col("position") == 0
    return (sent.groupBy(F.col("neighbor_id").alias("cell_id"))
                .agg(F.sum(F.when(own, F.col("count")).otherwise(F.lit(0))).alias("count"),
                     F.sum(F.when(own, F.lit(0)).otherwise(F.col("count"))).alias("neighbor_sum")))


def density_of(count: Column, neighbor_sum: Column, neighbor_total: Column) -> Column:
    """count / mean neighbor count; Infinity for a positive count over a zero mean, NULL for 0/0."""
    mean = neighbor_sum.cast("double") / neighbor_total.cast("double")
    return (F.when(neighbor_sum > 0, count.cast("double") / mean)
             .when(count > 0, F.lit(float("inf")))
             .otherwise(F.lit(None).cast("double")))


def relative_density(counts: DataFrame, grid: Grid = Grid()) -> DataFrame:
    """``(cell_id, density)`` for every occupied cell."""
    sums = neighborhood_sums(counts, grid).filter(F.col("count") > 0)
    return sums.select("cell_id", density_of(F.col("count"), F.col("neighbor_sum"),
                                             grid.neighbor_total()).alias("density"))


def top_dense_cells(density: DataFrame, k: int = 50) -> DataFrame:
    """The k densest cells, Infinity first, ties to the lower cell id.

    Densities are compared after rounding to 9 significant digits so the
    order does not depend on floating-point summation order.  The top-k is
    taken per partition before one small final sort.
    """
    key = significant(F.col("density"))
    return (density.filter(F.col("density").isNotNull())
                   .orderBy(key.desc(), F.col("cell_id").asc()).limit(k)
                   .select("cell_id", "density"))


def ranked(top: DataFrame, order_col: str = "density", id_col: str = "cell_id",
           rank_name: str = "rank") -> DataFrame:
    """Number at most a few hundred top rows 1..k in ranking order."""
    from pyspark.sql import Window

    w = Window.orderBy(significant(F.col(order_col)).desc(), F.col(id_col).asc())
    return top.select(F.row_number().over(w).cast("int").alias(rank_name), "*")


def top_cell_neighbor_density(counts: DataFrame, top: DataFrame, grid: Grid = Grid()) -> DataFrame:
    """Density of every in-grid neighbor of each top cell, empty neighbors included."""
    pairs = grid.with_neighbors(top.select("cell_id"))  # at most 8 * k rows
    sums = neighborhood_sums(counts, grid).select(
        F.col("cell_id").alias("neighbor_id"), F.col("count").alias("n_count"), "neighbor_sum")
    joined = F.broadcast(pairs).join(sums, "neighbor_id", "left")
    dens = density_of(F.coalesce("n_count", F.lit(0)), F.coalesce("neighbor_sum", F.lit(0)),
                      grid.neighbor_total("neighbor_id"))
    return joined.select("cell_id", F.col("position").cast("int").alias("position"),
                         "neighbor_id", dens.alias("neighbor_density"))
