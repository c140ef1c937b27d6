"""Walking category hierarchies stored as parent links or child lists.

All walks share one method, which doubles its reach in every round.  Once all
pairs up to ``n`` links apart are known with their distance, those exactly
``n`` apart, followed by any known pair, give all pairs up to ``2 * n`` apart.
A hierarchy of depth ``d`` so takes about ``log2(d)`` rounds of joins, also
where a node has several parents or links form a loop; a round that finds
nothing new ends the walk.  Every round is saved once in the shared checkpoint
folder, so the plan stays short and a lost executor costs one round, not the
whole walk.  A walk deeper than ``max_depth`` raises instead of going on.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.session import checkpoint_root


class DepthExceeded(RuntimeError):
    """A walk went deeper than its cap."""


def _cut(df: DataFrame) -> DataFrame:
    """Materialize in the shared checkpoint folder and drop the lineage."""
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)


def parent_edges(parent_links: DataFrame) -> DataFrame:
    """``(node, parent)`` for rows whose parent has a row of its own."""
    ids = parent_links.select(F.col("id").alias("parent"))
    return (parent_links.filter(F.col("parent").isNotNull())
            .join(ids, "parent", "left_semi")
            .select(F.col("id").alias("node"), "parent"))


def reachable(links: DataFrame, max_depth: int = 10_000) -> DataFrame:
    """``(start, node, level)`` for all nodes that ``links (start, node)`` lead to, ``level`` being the fewest links.

    Links must not repeat.  A node on a loop reaches itself.
    """
    pairs = _cut(links.select("start", "node", F.lit(1).alias("level")))
    span = 1
    while True:
        first = pairs.filter(F.col("level") == span).select("start", F.col("node").alias("middle"))
        second = pairs.select(F.col("start").alias("middle"), "node", "level")
        fresh = _cut(first.join(second, "middle").groupBy("start", "node").agg((F.min("level") + span).alias("level"))
                     .join(pairs.select("start", "node"), ["start", "node"], "left_anti"))
        deepest = fresh.agg(F.max("level")).first()[0]
        if deepest is None:
            return pairs
        if deepest > max_depth:
            raise DepthExceeded(f"a walk is deeper than {max_depth} levels")
        pairs = pairs.union(fresh)
        span *= 2


def ancestors(parent_links: DataFrame, max_depth: int = 10_000, starts: DataFrame | None = None) -> DataFrame:
    """``(start, ancestor, level)`` for every row and every ancestor with a row.

    ``level`` is the fewest links (the parent is level 1).  A walk stops at
    a NULL parent or at a parent id without a row.  On a loop a node can be
    its own ancestor.  ``starts`` (a one-column table of ids) keeps only
    those start nodes; the doubling itself needs every node's links.
    """
    pairs = reachable(parent_edges(parent_links).select(F.col("node").alias("start"), F.col("parent").alias("node")), max_depth)
    return _only(pairs.withColumnRenamed("node", "ancestor"), "start", starts)


def _only(df: DataFrame, col: str, ids: DataFrame | None) -> DataFrame:
    if ids is None:
        return df
    return df.join(ids.select(F.col(ids.columns[0]).alias(col)), col, "left_semi")


def depth_below_top(parent_links: DataFrame, max_depth: int = 10_000) -> DataFrame:
    """``(node, top, depth)``: the node at the top of each node's chain and the links to it.

    The top of a chain is a root (NULL parent) or a row whose parent has no
    row.  Every node points at a node further up, at first its parent, and
    each round takes over that node's own pointer, so a chain of depth ``d``
    needs about ``log2(d)`` rounds.  A pointer tells whether it has reached a top;
    such nodes are finished and leave the joins, so a top with very many nodes below is
    never joined on after the start.  Nodes that lead into a loop never reach a top and
    are left out: the walk ends with a round that finishes no node, which
    in a chain of links cannot happen while any node is still on its way.
    """
    edges = parent_edges(parent_links)
    below = edges.select(F.col("node").alias("parent"), F.lit(True).alias("has_parent"))
    active = _cut(edges.join(below, "parent", "left").select(
        "node", F.col("parent").alias("top"), F.lit(1).cast("bigint").alias("depth"), F.col("has_parent").isNull().alias("done")))
    every, finished = active, [active.filter("done")]
    while True:
        ahead = every.select(F.col("node").alias("top"), F.col("top").alias("next"), F.col("depth").alias("more"), F.col("done").alias("ends"))
        active = _cut(active.filter("not done").join(ahead, "top").select(
            "node", F.col("next").alias("top"), (F.col("depth") + F.col("more")).alias("depth"), F.col("ends").alias("done")))
        deepest = active.filter("done").agg(F.max("depth")).first()[0]
        if deepest is None:
            break
        if deepest > max_depth:
            raise DepthExceeded(f"a chain is deeper than {max_depth} levels")
        finished.append(active.filter("done"))
        every = reduce(DataFrame.union, finished, active.filter("not done"))
    tops = parent_links.join(edges.select(F.col("node").alias("id")), "id", "left_anti")
    return reduce(DataFrame.union, [part.drop("done") for part in finished],
                  tops.select(F.col("id").alias("node"), F.col("id").alias("top"), F.lit(0).cast("bigint").alias("depth")))


def tree_height(parent_links: DataFrame, max_depth: int = 10_000, roots: DataFrame | None = None) -> DataFrame:
    """``(root, height)``: nodes on the longest downward path from each root.

    Roots are rows with a NULL parent; a root without children has height 1.
    Rows whose parent has no row, and loops, hang under no root.  The height
    is one more than the greatest depth of a node whose chain tops out at
    the root.  ``roots`` (a one-column table of ids) keeps only those roots.
    """
    tops = parent_links.filter(F.col("parent").isNull()).select(F.col("id").alias("top"))
    depths = depth_below_top(parent_links, max_depth).join(tops, "top", "left_semi")
    heights = (depths.groupBy(F.col("top").alias("root"))
                     .agg((F.max("depth") + 1).cast("int").alias("height")))
    return _only(heights, "root", roots)


def child_edges(child_lists: DataFrame) -> DataFrame:
    """Distinct ``(parent, child)`` links to children that have a row."""
    ids = child_lists.select(F.col("id").alias("child"))
    listed = child_lists.select(F.col("id").alias("parent"), F.explode("children").alias("child"))
    return listed.join(ids, "child", "left_semi").distinct()


def parent_of(child_lists: DataFrame) -> DataFrame:
    """``(id, parent)`` for each row listed in another row's children."""
    return child_edges(child_lists).select(F.col("child").alias("id"), "parent")


def descendants(child_lists: DataFrame, max_depth: int = 10_000, starts: DataFrame | None = None) -> DataFrame:
    """``(start, descendant)`` for every row and every row below it.

    Listed ids without a row are skipped; the start itself is never listed;
    several paths to the same node give one row, and children may be shared
    between parents.  ``starts`` keeps only those start ids.
    """
    pairs = reachable(child_edges(child_lists).select(F.col("parent").alias("start"), F.col("child").alias("node")), max_depth)
    below = pairs.filter(F.col("start") != F.col("node")).select("start", F.col("node").alias("descendant"))
    return _only(below, "start", starts)


def audit_trees(parent_links: DataFrame, child_lists: DataFrame, max_depth: int = 10_000) -> DataFrame:
    """``(problem, id, parent)`` for every link that the two forms of one tree don't agree on or that hangs loose.

    ``not_in_children``: a parent link that no child list has;
    ``not_in_parents``: a listed child that has no such parent link;
    ``no_root``: a parent link from which no row with a NULL parent is
    reached, since the walk meets a parent without a row or a loop.
    """
    up = parent_links.filter(F.col("parent").isNotNull()).select("id", "parent")
    down = (child_lists.select(F.explode("children").alias("child"), F.col("id").alias("parent"))
            .filter(F.col("child").isNotNull()).select(F.col("child").alias("id"), "parent").distinct())
    roots = parent_links.filter(F.col("parent").isNull()).select(F.col("id").alias("top"))
    rooted = depth_below_top(parent_links, max_depth).join(roots, "top", "left_semi").select(F.col("node").alias("id"))
    problems = (("not_in_children", up.join(down, ["id", "parent"], "left_anti")),
                ("not_in_parents", down.join(up, ["id", "parent"], "left_anti")),
                ("no_root", up.join(rooted, "id", "left_anti")))
    found = [links.select(F.lit(name).alias("problem"), "id", "parent") for name, links in problems]
    return found[0].unionByName(found[1]).unionByName(found[2])
