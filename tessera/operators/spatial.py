"""Points, rectangles and query windows.

A rectangle ("box") has its bottom-left corner at ``(x, y)`` and reaches
``x + width`` and ``y + height``; it covers a point when the point lies
inside or on its edges.  Spark has no range join, and a plain non-equi join
becomes a nested loop, so the point-in-box join is planned as equi-joins on
the cells of a grid with several levels.  Cells of a level are ``LEVEL_STEP``
times as wide as those of the level below, and each box belongs to the level
that suits its longer side, so that it overlaps at most 25 cells however large
it is.  On each level that has boxes every point lies in one cell, and an
exact filter keeps the covered points; each (box, point) pair is found once
and no de-duplication is needed.

Repeated input rows are collapsed before the join into one row with a
multiplicity, so a point stored a million times costs one join row, and the
multiplicity is expanded again only when a result needs one row per copy.
A crowded cell therefore holds at most ``cell_size ** 2`` distinct integer
points, which bounds the work per join key.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Width of the finest cells, and of each further level's in those of the one before.
DEFAULT_CELL = 32
LEVEL_STEP = 16
#: Copies of one (box, point) pair that are made at once.
COPY_STEP = 1 << 16


@dataclass(frozen=True)
class Window:
    """An axis-aligned query window with edges included."""
    x: int
    y: int
    height: int
    width: int

    @classmethod
    def parse(cls, text: str) -> "Window":
        """Parse ``'x#y#height#width'`` (height before width)."""
        parts = [p.strip() for p in text.split("#")]
        if len(parts) != 4:
            raise ValueError(f"window must be 'x#y#height#width', got {text!r}")
        x, y, h, w = (int(p) for p in parts)
        return cls(x, y, h, w)

    def holds_point(self, x: Column, y: Column) -> Column:
        return x.between(self.x, self.x + self.width) & y.between(self.y, self.y + self.height)

    def holds_box(self) -> Column:
        return ((F.col("x") >= self.x) & (F.col("x") + F.col("width") <= self.x + self.width)
                & (F.col("y") >= self.y) & (F.col("y") + F.col("height") <= self.y + self.height))


def valid_points(points: DataFrame) -> DataFrame:
    return points.filter(F.col("x").isNotNull() & F.col("y").isNotNull())


def points_in_window(points: DataFrame, window: Window) -> DataFrame:
    """Points inside the window, edges included; repeated points stay repeated."""
    return valid_points(points).filter(window.holds_point(F.col("x"), F.col("y"))).select("x", "y")


def rectangles_in_window(boxes: DataFrame, window: Window) -> DataFrame:
    """Boxes lying wholly inside the window; overlap is not enough."""
    return boxes.filter(F.coalesce(window.holds_box(), F.lit(False)))


def collapse_points(points: DataFrame) -> DataFrame:
    """``(x, y, pmult)``: distinct valid points with their number of rows."""
    return valid_points(points).groupBy("x", "y").agg(F.count(F.lit(1)).alias("pmult"))


def collapse_boxes(boxes: DataFrame) -> DataFrame:
    """Distinct boxes able to cover something, with their number of rows.

    Boxes with a NULL field or a negative side cover nothing and are dropped.
    """
    usable = boxes.filter(F.col("x").isNotNull() & F.col("y").isNotNull()
                          & (F.col("height") >= 0) & (F.col("width") >= 0))
    return (usable.groupBy("rect_id", "x", "y", "height", "width")
                  .agg(F.count(F.lit(1)).alias("bmult")))


def _cell(v: Column, size: int) -> Column:
    return F.floor(v / F.lit(size)).cast("bigint")


def _level(cell_size: int) -> Column:
    """The lowest level on which the box is less than four cells wide and high."""
    side = F.greatest("width", "height") + 1
    return F.greatest(F.lit(0), F.ceil(F.log(float(LEVEL_STEP), side / (4 * cell_size)))).cast("int")


def box_cells(boxes: DataFrame, level: int, cell_size: int = DEFAULT_CELL) -> DataFrame:
    """One row for each distinct box of a level and each cell ``(cx, cy)`` of that level it overlaps."""
    size = cell_size * LEVEL_STEP ** level
    return (boxes.where(_level(cell_size) == level)
            .select("rect_id", "bmult", F.col("x").alias("bx"), F.col("y").alias("by"),
                    (F.col("x") + F.col("width")).alias("bx2"), (F.col("y") + F.col("height")).alias("by2"))
            .select("*", F.explode(F.sequence(_cell(F.col("bx"), size), _cell(F.col("bx2"), size))).alias("cx"))
            .select("*", F.explode(F.sequence(_cell(F.col("by"), size), _cell(F.col("by2"), size))).alias("cy")))


def levels_in_use(boxes: DataFrame, cell_size: int = DEFAULT_CELL) -> list[int]:
    """Levels that have boxes; side lengths are 64-bit numbers, so there are 16 at most."""
    usable = boxes.where((F.col("height") >= 0) & (F.col("width") >= 0))
    return sorted(r["level"] for r in usable.select(_level(cell_size).alias("level")).distinct().collect())


def _covered(points: DataFrame, boxes: DataFrame, levels: list[int], cell_size: int) -> DataFrame:
    """``covered_pairs`` of collapsed points and boxes, one join for each level."""
    inside = F.col("x").between(F.col("bx"), F.col("bx2")) & F.col("y").between(F.col("by"), F.col("by2"))
    def on(level: int) -> DataFrame:
        size = cell_size * LEVEL_STEP ** level
        placed = points.select("x", "y", "pmult", _cell(F.col("x"), size).alias("cx"), _cell(F.col("y"), size).alias("cy"))
        return (box_cells(boxes, level, cell_size).join(placed, ["cx", "cy"]).filter(inside)
                .select("rect_id", "bmult", "x", "y", "pmult"))
    return reduce(DataFrame.union, map(on, levels or [0]))


def covered_pairs(points: DataFrame, boxes: DataFrame, cell_size: int = DEFAULT_CELL) -> DataFrame:
    """``(rect_id, bmult, x, y, pmult)`` for each distinct box and covered distinct point."""
    return _covered(collapse_points(points), collapse_boxes(boxes), levels_in_use(boxes, cell_size), cell_size)


def spatial_join(points: DataFrame, boxes: DataFrame, cell_size: int = DEFAULT_CELL,
                 copy_step: int = COPY_STEP) -> DataFrame:
    """``(rect_id, x, y)`` for every box row and point row the box covers.

    Copies of a pair are made ``copy_step`` at a time.  Where a point or a
    box is repeated so often that one pair may need more than that, the steps
    are dealt out over tasks first; all other pairs are copied where the join
    finds them.
    """
    pts, bx, levels = collapse_points(points), collapse_boxes(boxes), levels_in_use(boxes, cell_size)
    few = int(copy_step ** 0.5)
    step = F.lit(copy_step).cast("bigint")
    copies = F.col("bmult") * F.col("pmult")
    once = _covered(pts.where(F.col("pmult") <= few), bx.where(F.col("bmult") <= few), levels, cell_size).select(
        "rect_id", "x", "y", copies.alias("copies"))
    often = _covered(pts.where(F.col("pmult") > few), bx, levels, cell_size).union(
        _covered(pts.where(F.col("pmult") <= few), bx.where(F.col("bmult") > few), levels, cell_size))
    tasks = int(points.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    steps = (often.select("rect_id", "x", "y", copies.alias("copies"),
                          F.explode(F.sequence(F.lit(0).cast("bigint"), copies - 1, step)).alias("done"))
             .repartition(tasks, "rect_id", "x", "y", "done")
             .select("rect_id", "x", "y", F.least(step, F.col("copies") - F.col("done")).alias("copies")))
    return (once.union(steps).select("rect_id", "x", "y", F.explode(F.sequence(F.lit(1).cast("bigint"), F.col("copies"))))
            .select("rect_id", "x", "y"))


def spatial_join_window(points: DataFrame, boxes: DataFrame, window: Window,
                        cell_size: int = DEFAULT_CELL) -> DataFrame:
    """The spatial join restricted to a window.

    Only boxes wholly inside the window and points inside it take part, so a
    box crossing the window's edge yields nothing.  Both filters run before
    the join and reach the Parquet scan.
    """
    return spatial_join(points_in_window(points, window), rectangles_in_window(boxes, window), cell_size)


def boxes_point_counts(points: DataFrame, boxes: DataFrame, cell_size: int = DEFAULT_CELL) -> DataFrame:
    """``(rect_id, num_points)`` for each distinct rect_id, 0 when it covers nothing.

    Rows sharing a rect_id are copies and count once.  Every box id and every
    covered pair feed one aggregation, so the zero fill needs no extra join.
    """
    pairs = covered_pairs(points, boxes, cell_size).select("rect_id", F.col("pmult").alias("n"))
    every = boxes.select("rect_id", F.lit(0).cast("bigint").alias("n"))
    return (every.unionByName(pairs).groupBy("rect_id")
                 .agg(F.sum("n").cast("bigint").alias("num_points")))
