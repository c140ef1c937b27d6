"""Streaming versions of the feed jobs.

Each job reads a Parquet table as a file stream (new files are new rows),
keeps its state in Spark's state store, and records its progress in a
checkpoint folder, so a stopped job restarts where it left off without
losing or double-counting rows.

Results are kept as a change table: every micro-batch writes the rows whose
value changed into its own ``batch=<id>`` folder, overwriting that folder if
the batch is replayed after a failure, which makes the sink idempotent.
``current_table`` reads the newest value per key.  So that reads do not
slow down as batches pile up, ``snapshot_if_due`` writes the current table
as a snapshot every so many batches; a read then takes the newest snapshot
and only the batches after it (partition pruning skips the rest).  Nothing is dropped for
lateness: the running aggregates use no watermark, since their state grows
with the number of keys (customers, words, hours), not with the rows.

Where a later row can take back an earlier one, a batch writes what it adds to
each key's sums instead, less what it takes back; ``summed_table`` adds these up.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tessera.operators.text import word_count
from tessera.session import is_directory, path_exists
from tessera.sources.delimited import lines_of_files

PURCHASE_COLUMNS = ("trans_id", "cust_id", "total", "num_items", "description", "logged_at")


def stream_table(spark: SparkSession, path: str, schema: T.StructType,
                 files_per_batch: int = 1000) -> DataFrame:
    """A Parquet table as a stream; a folder of files or a single file.

    A micro-batch reads ``files_per_batch`` files at most, so a job that
    starts late, or anew, doesn't take the whole history at once.

    A single file is matched through a one-file pattern, since a file
    stream watches folders.
    """
    source = path.rstrip("/")
    if not is_directory(spark, source):
        source = source[:-1] + "[" + source[-1] + "]"
    return spark.readStream.schema(schema).option("maxFilesPerTrigger", files_per_batch).parquet(source)


def _changes_sink(out_dir: str):
    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{out_dir}/changes/batch={batch_id}")
    return write


def run_changes(result: DataFrame, out_dir: str, checkpoint_dir: str) -> None:
    """Run an updating aggregate until all available input is processed."""
    query = (result.writeStream.outputMode("update")
             .foreachBatch(_changes_sink(out_dir))
             .option("checkpointLocation", checkpoint_dir)
             .trigger(availableNow=True).start())
    query.awaitTermination()


def _snapshots(spark: SparkSession, out_dir: str) -> list[int]:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(f"{out_dir}/snapshot")
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(hpath):
        return []
    found = []
    for status in fs.listStatus(hpath):
        name = status.getPath().getName()
        if name.startswith("upto=") and fs.exists(jvm.org.apache.hadoop.fs.Path(status.getPath(), "_SUCCESS")):
            found.append(int(name[5:]))
    return sorted(found)


def current_table(spark: SparkSession, out_dir: str, keys: Sequence[str], values: Sequence[str],
                  schema: str) -> DataFrame:
    """The newest value of every key: the latest snapshot plus later change batches."""
    path = f"{out_dir}/changes"
    if not path_exists(spark, path):
        return spark.createDataFrame([], schema)
    changes = spark.read.parquet(path).select(*keys, *values, "batch")
    snaps = _snapshots(spark, out_dir)
    if snaps:
        upto = snaps[-1]
        base = spark.read.parquet(f"{out_dir}/snapshot/upto={upto}").select(
            *keys, *values, F.lit(upto).cast(changes.schema["batch"].dataType).alias("batch"))
        changes = base.unionByName(changes.filter(F.col("batch") > upto))
    latest = changes.groupBy(*keys).agg(F.max_by(F.struct(*values), "batch").alias("v"))
    return latest.select(*keys, *[F.col(f"v.{v}").alias(v) for v in values])


def summed_table(spark: SparkSession, out_dir: str, keys: Sequence[str], values: Sequence[str],
                 schema: str) -> DataFrame:
    """The sum of all changes of every key: the latest snapshot plus later change batches."""
    path = f"{out_dir}/changes"
    if not path_exists(spark, path):
        return spark.createDataFrame([], schema)
    changes = spark.read.parquet(path)
    snaps = _snapshots(spark, out_dir)
    if snaps:
        changes = changes.filter(F.col("batch") > snaps[-1]).select(*keys, *values).unionByName(
            spark.read.parquet(f"{out_dir}/snapshot/upto={snaps[-1]}"))
    return changes.groupBy(*keys).agg(*[F.sum(v).alias(v) for v in values]).select(
        *[F.col(f.name).cast(f.dataType).alias(f.name) for f in T.StructType.fromDDL(schema)])


def snapshot_if_due(spark: SparkSession, out_dir: str, keys: Sequence[str], values: Sequence[str],
                    schema: str, every: int = 20, table: Callable[..., DataFrame] = current_table) -> None:
    """Write the current table, as ``table`` reads it, as a snapshot once ``every`` batches follow the last one."""
    path = f"{out_dir}/changes"
    if not path_exists(spark, path):
        return
    last_batch = spark.read.parquet(path).agg(F.max("batch")).first()[0]
    snaps = _snapshots(spark, out_dir)
    if last_batch is None or last_batch - (snaps[-1] if snaps else -1) < every:
        return
    current = table(spark, out_dir, keys, values, schema)
    target = f"{out_dir}/snapshot/upto={last_batch}"
    if not path_exists(spark, target):
        current.write.mode("errorifexists").parquet(target)


# ----------------------------------------------------------------- the jobs

def word_counts(lines: DataFrame, prefix: str = "words_") -> DataFrame:
    """Running ``(word, count)`` over lines of files whose name starts with ``prefix``."""
    picked = lines_of_files(lines, prefix)
    return word_count(picked)


def customer_totals(purchases: DataFrame) -> DataFrame:
    """Running ``(cust_id, num_trans, total_sum)`` per non-null customer."""
    return (purchases.filter(F.col("cust_id").isNotNull())
            .groupBy("cust_id")
            .agg(F.count(F.lit(1)).alias("num_trans"), F.sum("total").alias("total_sum")))


def current_total_changes(purchases: DataFrame) -> DataFrame:
    """What each batch changes in the count and total of customers' current purchases.

    The current version of a ``trans_id`` is chosen as in
    ``reports.latest_purchases``.  The state holds each transaction's
    versions with the batch in which they came; a re-delivered row adds one
    entry in each batch that repeats it.  The version that was current before
    this batch is taken back from its customer, and the one that is current
    now is added to its own.  Result: ``cust_id``, ``num_trans`` and
    ``total_sum``, to be added up by customer.
    """
    version = F.struct("logged_at", "total", "num_items", "cust_id", "description")
    # Within a batch, current_timestamp() is one value, and the same one if the batch is replayed.
    seen = (purchases.select("trans_id", version.alias("version"), F.current_timestamp().alias("batch"))
            .groupBy("trans_id").agg(F.collect_set(F.struct("version", "batch")).alias("seen")))
    newest = lambda entries: F.array_max(F.transform(entries, lambda e: e["version"]))
    ends = seen.select(newest(F.col("seen")).alias("now"),
                       newest(F.filter("seen", lambda e: e["batch"] != F.current_timestamp())).alias("before"))
    change = lambda v, sign: F.struct(F.col(v)["cust_id"].alias("cust_id"), F.lit(sign).cast("bigint").alias("num_trans"),
                                      (F.coalesce(F.col(v)["total"], F.lit(0)) * sign).cast("decimal(22,2)").alias("total_sum"))
    return (ends.filter(~F.col("now").eqNullSafe(F.col("before")))
            .select(F.inline(F.array(change("now", 1), change("before", -1))))
            .filter(F.col("cust_id").isNotNull()))


def run_sums(changes: DataFrame, keys: Sequence[str], out_dir: str, checkpoint_dir: str) -> None:
    """Write the changes of every batch, added up by key, until all available input is processed."""
    def write(batch: DataFrame, batch_id: int) -> None:
        sums = [F.sum(c).alias(c) for c in batch.columns if c not in keys]
        batch.groupBy(*keys).agg(*sums).write.mode("overwrite").parquet(f"{out_dir}/changes/batch={batch_id}")

    (changes.writeStream.outputMode("update").foreachBatch(write).option("checkpointLocation", checkpoint_dir)
     .trigger(availableNow=True).start().awaitTermination())


def hourly_totals(purchases: DataFrame) -> DataFrame:
    """Running count and total per UTC hour of ``logged_at``; late rows count in their hour."""
    return (purchases.groupBy(F.window("logged_at", "1 hour").alias("w"))
            .agg(F.count(F.lit(1)).alias("num_trans"), F.sum("total").alias("total_sum"))
            .select(F.col("w.start").alias("window_start"), "num_trans", "total_sum"))


def distinct_rows(purchases: DataFrame, late_bound: str | None = None) -> DataFrame:
    """Each distinct purchase row once, in order of first arrival.

    Rows equal in all six columns (NULLs equal) are re-deliveries.  By
    default the set of rows seen is kept in the state store forever, which
    is exact however late a copy arrives.  With ``late_bound`` (such as
    ``"31 days"``) a row's state is dropped once the feed's ``logged_at`` has
    moved past it by that much, which bounds the state; a copy arriving
    later than that would be emitted again.
    """
    rows = purchases.select(*PURCHASE_COLUMNS)
    if late_bound is None:
        return rows.dropDuplicates(list(PURCHASE_COLUMNS))
    return rows.withWatermark("logged_at", late_bound).dropDuplicatesWithinWatermark(list(PURCHASE_COLUMNS))


def run_distinct(purchases: DataFrame, out_dir: str, checkpoint_dir: str,
                 late_bound: str | None = None) -> None:
    """Append every new distinct row to a Parquet table, exactly once."""
    query = (distinct_rows(purchases, late_bound).writeStream.outputMode("append").format("parquet")
             .option("path", out_dir).option("checkpointLocation", checkpoint_dir)
             .trigger(availableNow=True).start())
    query.awaitTermination()
