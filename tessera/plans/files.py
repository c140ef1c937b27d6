"""Whole jobs from text files to reports.

Each job starts from a folder or from a table.  The ``*_of_folder`` functions
read a folder of files, large ones by several tasks.  The ``*_of`` functions
take a table with one row per file, ``file_name`` and ``content``; the
functions of ``(spark, data_dir)`` run those over the tables ``export_files``,
``link_files`` and ``airfield_files``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.operators import graph as Gr
from tessera.operators import reports as R
from tessera.operators.records import flag_elevation_stats
from tessera.plans.text import CUSTOMER_FILES, TRANSACTION_FILES
from tessera.sources import sinks
from tessera.sources.delimited import CUSTOMER_LINE, TRANSACTION_LINE, read_mixed_directory, route_mixed
from tessera.sources.json_records import parse_records
from tessera.sources.tables import read_table
from tessera.sources.text_files import (edges_of_lines, json_objects_of_files, lines_of_contents, read_edges,
                                        read_json_files)

KINDS = {CUSTOMER_FILES: CUSTOMER_LINE, TRANSACTION_FILES: TRANSACTION_LINE}


def customer_reports_of(files: DataFrame, out_dir: str | None = None) -> DataFrame:
    return _customer_reports(route_mixed(lines_of_contents(files), KINDS), out_dir)


def customer_reports_of_folder(spark: SparkSession, path: str, out_dir: str | None = None) -> DataFrame:
    return _customer_reports(read_mixed_directory(spark, path, KINDS), out_dir)


def _customer_reports(routed: dict[str, tuple[DataFrame, DataFrame]], out_dir: str | None) -> DataFrame:
    """The country report and the age and gender report in one table.

    The file name alone decides whether a file holds customers or
    transactions.  Of several valid lines for one customer the last counts, by
    file name, then position.  With ``out_dir``, each report is also written
    as comma-separated lines, the totals per customer as key and value lines,
    and lines that fit no schema as a quarantine table.
    """
    (customers, bad_customers), (tx, bad_tx) = routed[CUSTOMER_FILES], routed[TRANSACTION_FILES]
    current = (customers.groupBy("cust_id")
               .agg(F.max(F.struct("file_name", "line_no", "name", "age", "gender", "country_code")).alias("last"))
               .select("cust_id", "last.name", "last.age", "last.gender", "last.country_code"))
    result = R.group_reports(current, tx)
    if out_dir:
        for report in ("country", "age_gender"):
            sinks.write_delimited(result.filter(F.col("report") == report).drop("report"), f"{out_dir}/{report}")
        sinks.write_key_value(R.customer_totals(current, tx), f"{out_dir}/customer_totals",
                              "cust_id", ["name", "num_trans", "total_sum"])
        bad_customers.unionByName(bad_tx).write.mode("errorifexists").parquet(f"{out_dir}/quarantine")
    return result


def link_ranking_of(files: DataFrame, iterations: int = 50, k: int = 100, out_dir: str | None = None) -> DataFrame:
    return _link_ranking(edges_of_lines(lines_of_contents(files)), iterations, k, out_dir)


def link_ranking_of_folder(spark: SparkSession, path: str, iterations: int = 50, k: int = 100,
                           out_dir: str | None = None) -> DataFrame:
    return _link_ranking(read_edges(spark, path, "\t", header=True), iterations, k, out_dir)


def _link_ranking(links: DataFrame, iterations: int, k: int, out_dir: str | None) -> DataFrame:
    """The ``k`` highest-ranked nodes after undamped rounds over edge-list files with headers."""
    top = Gr.top_ranked_nodes(Gr.pagerank_undamped(links, iterations), k)
    if out_dir:
        sinks.write_delimited(top.select("node", "rank"), out_dir)
    return top


def airfield_report_of(files: DataFrame, out_dir: str | None = None) -> DataFrame:
    return _airfield_report(*json_objects_of_files(files), out_dir)


def airfield_report_of_folder(spark: SparkSession, path: str, out_dir: str | None = None) -> DataFrame:
    return _airfield_report(*read_json_files(spark, path), out_dir)


def _airfield_report(objects: DataFrame, cut_off: DataFrame, out_dir: str | None) -> DataFrame:
    """Records, highest and lowest elevation per flag, from pretty-printed JSON files.

    With ``out_dir``, the report is also written as tab-separated lines, and
    invalid and cut-off objects as a quarantine table of file name and text.
    """
    records, invalid = parse_records(objects, keep=("file_name", "body"))
    result = flag_elevation_stats(records)
    if out_dir:
        sinks.write_delimited(result, f"{out_dir}/report", sep="\t")
        invalid.unionByName(cut_off).write.mode("errorifexists").parquet(f"{out_dir}/quarantine")
    return result


def customer_file_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    return customer_reports_of(read_table(spark, data_dir, "export_files"))


def link_file_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    return link_ranking_of(read_table(spark, data_dir, "link_files"))


def airfield_file_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return airfield_report_of(read_table(spark, data_dir, "airfield_files"))
