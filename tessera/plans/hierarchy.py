"""Hierarchy walks over ``category_parents`` and ``category_children``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tessera.operators import hierarchy as H
from tessera.sources.tables import read_table


def ancestors(spark: SparkSession, data_dir: str) -> DataFrame:
    return H.ancestors(read_table(spark, data_dir, "category_parents"))


def tree_height(spark: SparkSession, data_dir: str) -> DataFrame:
    return H.tree_height(read_table(spark, data_dir, "category_parents"))


def parent_of(spark: SparkSession, data_dir: str) -> DataFrame:
    return H.parent_of(read_table(spark, data_dir, "category_children"))


def descendants(spark: SparkSession, data_dir: str) -> DataFrame:
    return H.descendants(read_table(spark, data_dir, "category_children"))


def category_tree_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Links on which parent links and child lists disagree, and links cut off from every root."""
    return H.audit_trees(read_table(spark, data_dir, "category_parents"), read_table(spark, data_dir, "category_children"))
