"""Queries and updates over the ``bios`` document collection."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tessera.operators import documents as D
from tessera.sources import sinks
from tessera.sources.tables import read_table


def _bios(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "bios")


def find_by_size_or_member(spark: SparkSession, data_dir: str) -> DataFrame:
    return D.find_by_size_or_member(_bios(spark, data_dir), 3, "FP")


def find_by_value(spark: SparkSession, data_dir: str) -> DataFrame:
    return D.find_by_value(_bios(spark, data_dir))


def people_sharing_contribs(spark: SparkSession, data_dir: str) -> DataFrame:
    return D.people_sharing_contribs(_bios(spark, data_dir))


def people_sharing_contribs_named(spark: SparkSession, data_dir: str, first: str | None = None,
                                  last: str | None = None) -> DataFrame:
    """Who shares the contributions of the person named ``first`` ``last``."""
    return D.people_sharing_contribs_named(_bios(spark, data_dir), first, last)


def distinct_nested(spark: SparkSession, data_dir: str) -> DataFrame:
    return D.distinct_nested(_bios(spark, data_dir), "awards", "by")


def repeat_winners(spark: SparkSession, data_dir: str) -> DataFrame:
    return D.repeat_winners(_bios(spark, data_dir), 2001, 2)


def find_one_by_element(spark: SparkSession, data_dir: str) -> DataFrame:
    return D.find_one_by_element(_bios(spark, data_dir), "awards", "by", "ACM")


def award_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return D.award_counts(_bios(spark, data_dir))


def find_with_field(spark: SparkSession, data_dir: str) -> DataFrame:
    return D.find_with_field(_bios(spark, data_dir), "awards")


def ids_by_birth_year(spark: SparkSession, data_dir: str) -> DataFrame:
    return D.ids_by_birth_year(_bios(spark, data_dir))


def extreme_id_document(spark: SparkSession, data_dir: str) -> DataFrame:
    return D.extreme_id_document(_bios(spark, data_dir), largest=True)


def push_element(spark: SparkSession, data_dir: str, table_dir: str | None = None) -> DataFrame:
    """Append 'OOP' to the contribs of the first document named like the first named person."""
    docs = _bios(spark, data_dir)
    result = D.push_element(docs, D.first_match_id(docs), "contribs", "OOP")
    return _maybe_publish(spark, result, table_dir)


def set_field(spark: SparkSession, data_dir: str, table_dir: str | None = None) -> DataFrame:
    """Set two comments on the first document named like the first named person."""
    docs = _bios(spark, data_dir)
    result = D.set_field(docs, D.first_match_id(docs), "comments",
                         ["taught at three schools", "lived by the coast"])
    return _maybe_publish(spark, result, table_dir)


def pull_elements(spark: SparkSession, data_dir: str, table_dir: str | None = None) -> DataFrame:
    """Remove the awards of 2011 from every document."""
    return _maybe_publish(spark, D.pull_elements(_bios(spark, data_dir), "awards", 2011), table_dir)


def _maybe_publish(spark: SparkSession, result: DataFrame, table_dir: str | None) -> DataFrame:
    """Write the updated collection as a new version of ``table_dir`` when given.

    The input collection is never written to; a failed step leaves no new
    version behind.
    """
    if not table_dir:
        return result
    return spark.read.parquet(sinks.publish_version(spark, table_dir, result, key="_id"))


def insert_documents(spark: SparkSession, data_dir: str, new: DataFrame,
                     table_dir: str | None = None) -> DataFrame:
    """The collection with ``new`` documents inserted (existing ids kept)."""
    result = D.insert_documents(_bios(spark, data_dir), new).select(*D.DOC_COLUMNS)
    return _maybe_publish(spark, result, table_dir)


def apply_updates(spark: SparkSession, data_dir: str, new: DataFrame,
                  table_dir: str | None = None) -> DataFrame:
    """Insert, push, set and pull in order; the result is published as one new version.

    Every step is part of one plan and the collection is written only after
    all of them succeed, so a failing step leaves the input and the earlier
    versions unchanged.
    """
    return _maybe_publish(spark, D.apply_updates(_bios(spark, data_dir), new), table_dir)
