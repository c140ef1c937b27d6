"""Customer and purchase report queries over the ``shoppers`` and ``purchases`` tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tessera.operators import reports as R
from tessera.sources import sinks
from tessera.sources.tables import read_table


def _customers(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "shoppers")


def _purchases(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "purchases")


def customers_by_age(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Customers aged 20 to 50, whole rows; written as headerless CSV when asked."""
    result = R.customers_by_age(_customers(spark, data_dir), 20, 50)
    if out_dir:
        sinks.write_delimited(result, out_dir)
    return result


def customer_totals(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Count and total for every customer id on either side; key-value lines when asked."""
    result = R.customer_totals(_customers(spark, data_dir), _purchases(spark, data_dir))
    if out_dir:
        sinks.write_key_value(result, out_dir, "cust_id", ["name", "num_trans", "total_sum"])
    return result


def active_customer_totals(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Count, total and name for each customer id that has purchases."""
    result = R.active_customer_totals(_customers(spark, data_dir), _purchases(spark, data_dir))
    if out_dir:
        sinks.write_key_value(result, out_dir, "cust_id", ["name", "num_trans", "total_sum"])
    return result


def customer_summary(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Per customer id on either side: name, salary, count, total, fewest items."""
    result = R.customer_summary(_customers(spark, data_dir), _purchases(spark, data_dir), "full")
    if out_dir:
        sinks.write_key_value(result, out_dir, "cust_id",
                              ["name", "salary", "num_trans", "total_sum", "min_items"])
    return result


def customer_summary_known(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """The customer summary over known customers only."""
    result = R.customer_summary(_customers(spark, data_dir), _purchases(spark, data_dir), "left")
    if out_dir:
        sinks.write_delimited(result, out_dir)
    return result


def country_summary(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    result = R.country_summary(_customers(spark, data_dir), _purchases(spark, data_dir))
    if out_dir:
        sinks.write_delimited(result, out_dir)
    return result


def age_gender_stats(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    result = R.age_gender_stats(_customers(spark, data_dir), _purchases(spark, data_dir))
    if out_dir:
        sinks.write_delimited(result, out_dir)
    return result


def segment_stats_age_gender(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    result = R.segment_stats(_customers(spark, data_dir), _purchases(spark, data_dir))
    if out_dir:
        sinks.write_delimited(result, out_dir)
    return result


def least_active_customers(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    result = R.least_active_customers(_customers(spark, data_dir), _purchases(spark, data_dir))
    if out_dir:
        sinks.write_delimited(result, out_dir)
    return result


def countries_by_size(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    result = R.countries_by_size(_customers(spark, data_dir), below=2000, above=5000)
    if out_dir:
        sinks.write_delimited(result, out_dir)
    return result


def label_age_gender(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.label_age_gender(_customers(spark, data_dir))


def enrich_transactions(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    result = R.enrich_transactions(_purchases(spark, data_dir), _customers(spark, data_dir))
    if out_dir:
        sinks.write_delimited(result, out_dir, sep="\t")
    return result


def customer_purchase_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.customer_purchase_pairs(_customers(spark, data_dir), _purchases(spark, data_dir))


def transactions_by_total(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.transactions_by_total(_purchases(spark, data_dir), at_least=200)


def item_count_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.item_count_stats(_purchases(spark, data_dir), at_least=200)


def transaction_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.transaction_counts(_purchases(spark, data_dir), at_least=200)


def customers_by_count_ratio(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.customers_by_count_ratio(_purchases(spark, data_dir), at_least=200, below=600, factor=5)


def latest_purchases_upsert(spark: SparkSession, data_dir: str, table_dir: str | None = None) -> DataFrame:
    """Current version of each transaction; merged into ``table_dir`` when given.

    With ``table_dir`` the existing table there (if any) is merged with the
    feed and a new version is written beside it, keyed and sorted by
    trans_id; the new version is returned.
    """
    feed = _purchases(spark, data_dir)
    if not table_dir:
        return R.latest_purchases(feed)
    return sinks.upsert_table(spark, table_dir, feed, R.merge_latest, key="trans_id")


def approx_total_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.approx_total_quantiles(_purchases(spark, data_dir))
