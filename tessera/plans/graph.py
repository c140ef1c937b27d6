"""Rank propagation queries over the ``links`` table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tessera.operators import graph as Gr
from tessera.sources import sinks
from tessera.sources.tables import read_table


def _links(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "links")


def pagerank_undamped(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Fifty undamped rounds; node and rank lines written when asked."""
    ranks = Gr.pagerank_undamped(_links(spark, data_dir), 50)
    if out_dir:
        sinks.write_delimited(ranks, out_dir)
    return ranks


def pagerank_top_nodes(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """The ranking job: fifty undamped rounds, then the 100 highest ranks."""
    top = Gr.top_ranked_nodes(Gr.pagerank_undamped(_links(spark, data_dir), 50), 100)
    if out_dir:
        sinks.write_delimited(top.select("node", "rank"), out_dir)
    return top


def pagerank_damped(spark: SparkSession, data_dir: str) -> DataFrame:
    return Gr.pagerank_damped(_links(spark, data_dir), 10, 0.85)


def top_ranked_nodes(spark: SparkSession, data_dir: str) -> DataFrame:
    return Gr.top_ranked_nodes(Gr.pagerank_damped(_links(spark, data_dir), 10, 0.85), 100)
