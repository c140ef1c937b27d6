"""Queries over the exported text files in the ``raw_lines`` table.

``raw_lines`` holds one row per line of a folder of exported files: customer
and transaction CSV files and prose.  The file name decides what a line is.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.operators import reports as R
from tessera.operators import text as X
from tessera.operators.records import flag_elevation_stats as flag_elevation_stats_of
from tessera.sources import sinks
from tessera.sources.delimited import (CUSTOMER_LINE, TRANSACTION_LINE, lines_of_files,
                                       route_mixed, split_valid)
from tessera.sources.json_records import parse_records
from tessera.sources.tables import read_table

CUSTOMER_FILES = "Customers_"
TRANSACTION_FILES = "Transactions_"
WORD_FILES = "words_"


def _raw(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "raw_lines")


def _prose(spark: SparkSession, data_dir: str) -> DataFrame:
    return lines_of_files(_raw(spark, data_dir), WORD_FILES)


def read_customer_files(spark: SparkSession, data_dir: str, quarantine_dir: str | None = None) -> DataFrame:
    """Typed customer rows from ``Customers_*`` files; rejected lines quarantined when asked."""
    rows, rejected = split_valid(lines_of_files(_raw(spark, data_dir), CUSTOMER_FILES), CUSTOMER_LINE)
    if quarantine_dir:
        rejected.write.mode("errorifexists").parquet(quarantine_dir)
    return rows


def read_transaction_files(spark: SparkSession, data_dir: str, quarantine_dir: str | None = None) -> DataFrame:
    """Typed transaction rows from ``Transactions_*`` files."""
    rows, rejected = split_valid(lines_of_files(_raw(spark, data_dir), TRANSACTION_FILES),
                                 TRANSACTION_LINE)
    if quarantine_dir:
        rejected.write.mode("errorifexists").parquet(quarantine_dir)
    return rows


def raw_rejected_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """The quarantine of customer and transaction lines that fail validation."""
    routed = route_mixed(_raw(spark, data_dir),
                         {CUSTOMER_FILES: CUSTOMER_LINE, TRANSACTION_FILES: TRANSACTION_LINE})
    return routed[CUSTOMER_FILES][1].unionByName(routed[TRANSACTION_FILES][1])


def raw_customer_totals(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Purchase count and total per customer id from one folder of mixed files.

    When several valid customer lines share an id, the name comes from the
    one with the greatest file name, then line number.
    """
    routed = route_mixed(_raw(spark, data_dir),
                         {CUSTOMER_FILES: CUSTOMER_LINE, TRANSACTION_FILES: TRANSACTION_LINE})
    cust_rows = routed[CUSTOMER_FILES][0]
    tx_rows = routed[TRANSACTION_FILES][0]
    names = (cust_rows.groupBy("cust_id")
             .agg(F.max(F.struct("file_name", "line_no", "name")).alias("_latest"))
             .select("cust_id", F.col("_latest.name").alias("name")))
    result = R.customer_totals(names, tx_rows)
    if out_dir:
        sinks.write_key_value(result, out_dir, "cust_id", ["name", "num_trans", "total_sum"])
    return result


def transaction_threshold_workflow(spark: SparkSession, data_dir: str,
                                   out_dir: str | None = None) -> DataFrame:
    """The amount-threshold workflow over raw transaction files.

    Loads typed transactions, then (when ``out_dir`` is given) writes the
    per-item summary of purchases of at least 200 and the per-customer
    counts for ``>= 200`` and ``< 600``; returns the customers whose count
    of the first kind exceeds five times a non-zero count of the second.
    """
    tx, _ = split_valid(lines_of_files(_raw(spark, data_dir), TRANSACTION_FILES), TRANSACTION_LINE)
    if out_dir:
        tx = tx.persist()
        R.item_count_stats(tx, at_least=200).write.mode("errorifexists").parquet(f"{out_dir}/item_stats")
        big = R.transaction_counts(tx, at_least=200).withColumnRenamed("num_trans", "at_least_200")
        small = R.transaction_counts(tx, at_least=None, below=600).withColumnRenamed("num_trans", "below_600")
        big.join(small, "cust_id", "full").write.mode("errorifexists").parquet(f"{out_dir}/customer_counts")
    return R.customers_by_count_ratio(tx, at_least=200, below=600, factor=5)


def _transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    return split_valid(lines_of_files(_raw(spark, data_dir), TRANSACTION_FILES), TRANSACTION_LINE)[0]


def transaction_threshold_item_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum, mean, smallest and largest total per number of items, over transactions of at least 200."""
    return R.item_count_stats(_transactions(spark, data_dir), at_least=200)


def raw_transaction_customer_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per customer, the transactions of at least 200 and those below 600."""
    return R.customer_amount_counts(_transactions(spark, data_dir), at_least=200, below=600)


def word_count(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Occurrences of every word in the prose files; tab-separated lines when asked."""
    result = X.word_count(_prose(spark, data_dir))
    if out_dir:
        sinks.write_key_value(result, out_dir, "word", ["count"])
    return result


def count_lines_containing(spark: SparkSession, data_dir: str) -> DataFrame:
    return X.count_lines_containing(_prose(spark, data_dir), ("a", "b"))


def approx_distinct_words(spark: SparkSession, data_dir: str) -> DataFrame:
    return X.approx_distinct_words(_prose(spark, data_dir))


def read_json_records(spark: SparkSession, data_dir: str, quarantine_dir: str | None = None) -> DataFrame:
    """Typed airfield records parsed by key from pretty-printed JSON bodies."""
    records, rejected = parse_records(read_table(spark, data_dir, "airfield_records"))
    if quarantine_dir:
        rejected.write.mode("errorifexists").parquet(quarantine_dir)
    return records


def flag_elevation_stats(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Records, highest and lowest elevation per airfield flag value."""
    records, _ = parse_records(read_table(spark, data_dir, "airfield_records"))
    result = flag_elevation_stats_of(records)
    if out_dir:
        sinks.write_delimited(result, out_dir, sep="\t")
    return result
