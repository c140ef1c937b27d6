"""Rank propagation over a directed link list (PageRank-style).

Each node with out-links starts at rank 1.0.  A round sends ``rank(u) *
share(u, v)`` along every link and sums what each node receives; a node
that receives nothing drops out, and rank reaching a node without out-links
goes no further.  The undamped variant keeps repeated links (a link listed
twice carries twice the share); the damped one uses distinct links and sets
``rank = (1 - d) + d * received``.

Plan: links are collapsed once to ``(src, dst, share)`` and laid out,
partitioned by source, in the shared checkpoint folder.  Every round moves
only what each node receives, summed on the map side before its shuffle.  The
sums arrive partitioned like the links, so they meet the next round's links
where they are.  A source with a huge out-degree is split into several
buckets ("salts") of at most ``bucket_links`` links each, and its sum is sent
to each bucket, so no single task holds a hot node's links.  Until the last
round, nodes travel as numbers, which take less room than their ids, and what
reaches nodes without out-links isn't sent at all.  The rank table
is checkpointed every few rounds to keep the plan short.
"""

from __future__ import annotations

import uuid

from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.functions.columns import significant
from tessera.session import checkpoint_root

BUCKET_LINKS = 200_000


def weighted_links(links: DataFrame, distinct: bool = False) -> DataFrame:
    """``(src, dst, share, fan)``: each distinct link's share of its source's out-degree.

    With ``distinct`` repeated links count once; otherwise each repeat adds
    to the share.  ``fan`` is the source's number of distinct targets.
    """
    edges = links.filter(F.col("src").isNotNull() & F.col("dst").isNotNull()).select("src", "dst")
    counted = edges.groupBy("src", "dst").agg(F.count(F.lit(1)).alias("mult"))
    if distinct:
        counted = counted.withColumn("mult", F.lit(1).cast("bigint"))
    per_src = counted.groupBy("src").agg(F.sum("mult").alias("outdeg"), F.count(F.lit(1)).alias("fan"))
    return (counted.join(per_src, "src")
                   .select("src", "dst", (F.col("mult") / F.col("outdeg")).alias("share"), "fan"))


def _bucket_keys(sources: DataFrame) -> list[str]:
    """What tells the buckets of links apart: the source and, if any source has several, the salt."""
    return ["src"] if sources.where("salts > 1").isEmpty() else ["src", "salt"]


def _layout(links: DataFrame, distinct: bool, bucket_links: int) -> tuple[DataFrame, DataFrame]:
    """Links partitioned by bucket, and the number and salt count of every source.

    The links first learn the salt count of their target, null if no link
    leaves it, in a join that
    adaptive execution may split where many links have one target.
    """
    wl = weighted_links(links, distinct)
    salts = F.greatest(F.lit(1), F.ceil(F.col("fan") / F.lit(bucket_links))).cast("int")
    wl = (wl.withColumn("salts", salts)
            .withColumn("salt", F.pmod(F.xxhash64("dst"), F.col("salts")).cast("int"))
            .persist(StorageLevel.MEMORY_AND_DISK))
    try:
        # Numbers are drawn once, as the checkpoint holds them.
        sources = (wl.select(F.col("src").alias("node"), "salts").distinct()
                     .withColumn("number", F.monotonically_increasing_id()).checkpoint(eager=True))
        targets = sources.select(F.col("node").alias("dst"), F.col("salts").alias("dst_salts"),
                                 F.col("number").alias("dst_number"))
        numbered = wl.join(sources.select(F.col("node").alias("src"), "number"), "src").drop("src")
        told = (numbered.join(targets, "dst", "left")
                  .select(F.col("number").alias("src"), "salt", "dst", "share", "dst_salts", "dst_number"))
        laid = _laid_out(told, _bucket_keys(sources))
    finally:
        wl.unpersist()
    return laid, sources


def _laid_out(told: DataFrame, keys: list[str]) -> DataFrame:
    """The links, hash-partitioned and sorted, in a checkpoint that keeps this on record.

    Under adaptive execution a checkpoint forgets how its rows are
    partitioned, and every round would shuffle the links again.  So a session
    of its own plans this one write without it; other queries keep theirs.
    """
    spark = told.sparkSession
    path = f"{checkpoint_root(spark)}/links-{uuid.uuid4().hex}"
    told.write.parquet(path)
    plain = spark.newSession()
    plain.conf.set("spark.sql.adaptive.enabled", "false")
    partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return (plain.read.parquet(path).repartition(partitions, *keys)
                 .sortWithinPartitions(*keys).checkpoint(eager=True))


def propagate(links: DataFrame, iterations: int, damping: float | None = None,
              distinct: bool = False, checkpoint_every: int = 5,
              bucket_links: int = BUCKET_LINKS) -> DataFrame:
    """``(node, rank)`` for every node holding a rank after ``iterations`` rounds."""
    spark = links.sparkSession
    checkpoint_root(spark)
    laid, sources = _layout(links, distinct, bucket_links)
    keys = _bucket_keys(sources)

    def to_buckets(rows: DataFrame, node: str, salts: str, value: str) -> DataFrame:
        """One row for each bucket of a node's links, none for a node without links."""
        rows = rows.filter(F.col(salts).isNotNull())
        salt = [F.explode(F.sequence(F.lit(0), F.col(salts) - 1)).alias("salt")] if "salt" in keys else []
        return rows.select(F.col(node).alias("src"), *salt, value)

    ranks = to_buckets(sources.withColumn("rank", F.lit(1.0)), "number", "salts", "rank")
    for i in range(1, iterations + 1):
        sent = ranks.join(laid, keys).select("dst", "dst_number", "dst_salts", (F.col("rank") * F.col("share")).alias("part"))
        if i == iterations:
            received = sent.groupBy(F.col("dst").alias("node"))
        else:
            received = to_buckets(sent, "dst_number", "dst_salts", "part").groupBy(*keys)
        got = F.sum("part")
        ranks = received.agg((got if damping is None else F.lit(1.0 - damping) + F.lit(damping) * got).alias("rank"))
        if i % checkpoint_every == 0 and i < iterations:
            ranks = ranks.checkpoint(eager=True)
    return ranks if iterations > 0 else sources.select("node", F.lit(1.0).alias("rank"))


def pagerank_undamped(links: DataFrame, iterations: int = 50) -> DataFrame:
    """Undamped propagation over the links, repeated links included."""
    return propagate(links, iterations, damping=None, distinct=False)


def pagerank_damped(links: DataFrame, iterations: int = 10, damping: float = 0.85) -> DataFrame:
    """Damped propagation over the distinct links."""
    return propagate(links, iterations, damping=damping, distinct=True)


def top_ranked_nodes(ranks: DataFrame, k: int = 100) -> DataFrame:
    """``(position, node, rank)`` of the k highest ranks, ties to the lower node id.

    Ranks are compared after rounding to 9 significant digits.
    """
    from pyspark.sql import Window

    key = significant(F.col("rank"))
    top = ranks.orderBy(key.desc(), F.col("node").asc()).limit(k)
    w = Window.orderBy(significant(F.col("rank")).desc(), F.col("node").asc())
    return top.select(F.row_number().over(w).cast("int").alias("position"), "node", "rank")
