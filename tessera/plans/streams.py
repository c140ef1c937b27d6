"""The streaming queries, run over the tables' files until all rows have arrived.

Each function starts (or resumes) its streaming query, waits until every
available row is processed, and returns the current result table.  The
progress and results live under the shared checkpoint folder in a place
derived from the input path, so calling a function again resumes the same
query instead of counting the rows twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.sources.tables import PURCHASES, RAW_LINES, table_path
from tessera.streaming import feeds
from tessera.session import stable_path


def _places(spark: SparkSession, job: str, source: str) -> tuple[str, str]:
    base = stable_path(spark, job, source)
    return f"{base}/result", f"{base}/progress"


def word_count_stream(spark: SparkSession, data_dir: str, source: str | None = None) -> DataFrame:
    """Word counts kept up to date while text lines arrive."""
    source = source or table_path(data_dir, "raw_lines")
    out, ck = _places(spark, "word_count_stream", source)
    feeds.run_changes(feeds.word_counts(feeds.stream_table(spark, source, RAW_LINES)), out, ck)
    shape = (["word"], ["count"], "word string, count bigint")
    feeds.snapshot_if_due(spark, out, *shape)
    return feeds.current_table(spark, out, *shape)


def purchase_stream_customer_totals(spark: SparkSession, data_dir: str, source: str | None = None) -> DataFrame:
    """Running purchase count and total per customer over the purchase feed."""
    source = source or table_path(data_dir, "purchases")
    out, ck = _places(spark, "purchase_stream_customer_totals", source)
    feeds.run_changes(feeds.customer_totals(feeds.stream_table(spark, source, PURCHASES)), out, ck)
    shape = (["cust_id"], ["num_trans", "total_sum"], "cust_id bigint, num_trans bigint, total_sum decimal(22,2)")
    feeds.snapshot_if_due(spark, out, *shape)
    cur = feeds.current_table(spark, out, *shape)
    return cur.select("cust_id", "num_trans",
                      F.coalesce("total_sum", F.lit(0).cast("decimal(22,2)")).alias("total_sum"))


def purchase_stream_current_totals(spark: SparkSession, data_dir: str, source: str | None = None,
                                   files_per_batch: int = 1000) -> DataFrame:
    """Purchase count and total per customer over current versions only, while rows are corrected later in the feed."""
    source = source or table_path(data_dir, "purchases")
    out, ck = _places(spark, "purchase_stream_current_totals", source)
    feeds.run_sums(feeds.current_total_changes(feeds.stream_table(spark, source, PURCHASES, files_per_batch)), ["cust_id"], out, ck)
    shape = (["cust_id"], ["num_trans", "total_sum"], "cust_id bigint, num_trans bigint, total_sum decimal(22,2)")
    feeds.snapshot_if_due(spark, out, *shape, table=feeds.summed_table)
    return feeds.summed_table(spark, out, *shape).filter(F.col("num_trans") > 0)


def hourly_purchase_totals_stream(spark: SparkSession, data_dir: str, source: str | None = None) -> DataFrame:
    """Purchase count and total per hour of logging time over the feed."""
    source = source or table_path(data_dir, "purchases")
    out, ck = _places(spark, "hourly_purchase_totals_stream", source)
    feeds.run_changes(feeds.hourly_totals(feeds.stream_table(spark, source, PURCHASES)), out, ck)
    shape = (["window_start"], ["num_trans", "total_sum"],
             "window_start timestamp, num_trans bigint, total_sum decimal(22,2)")
    feeds.snapshot_if_due(spark, out, *shape)
    cur = feeds.current_table(spark, out, *shape)
    return cur.select("window_start", "num_trans",
                      F.coalesce("total_sum", F.lit(0).cast("decimal(22,2)")).alias("total_sum"))


def purchase_stream_dedup(spark: SparkSession, data_dir: str, source: str | None = None) -> DataFrame:
    """The feed without re-delivered rows, appended to a table as rows arrive."""
    source = source or table_path(data_dir, "purchases")
    out, ck = _places(spark, "purchase_stream_dedup", source)
    feeds.run_distinct(feeds.stream_table(spark, source, PURCHASES), out, ck)
    return spark.read.schema(PURCHASES).parquet(out).select(*feeds.PURCHASE_COLUMNS)
