"""Customer and purchase reports.

Every report aggregates purchases per customer *before* joining customer
attributes, so the join sees one row per customer instead of one per
purchase.  Aggregates run partially on the map side, which also absorbs hot
customers: a customer holding a large share of purchases is reduced to one
partial row per input partition before the shuffle.  Customer tables may be
large, so no join is forced to broadcast; Spark broadcasts a side only when
its measured size is under ``spark.sql.autoBroadcastJoinThreshold`` and
adaptive execution splits skewed partitions otherwise.

Money stays decimal throughout: sums are ``decimal(22,2)`` and means are
rounded half up from the exact quotient.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.functions.columns import age_gender_label, exact_mean, zero_money


# --------------------------------------------------------------------- filters

def customers_by_age(customers: DataFrame, lo: int = 20, hi: int = 50) -> DataFrame:
    """Whole customer rows with ``lo <= age <= hi``; NULL ages never match."""
    return customers.filter(F.col("age").between(lo, hi))


def transactions_by_total(tx: DataFrame, at_least=200, below=None) -> DataFrame:
    """Purchases with ``total >= at_least`` and/or ``total < below``.

    Either bound may be None.  NULL totals never qualify.
    """
    return tx.filter(_amount_range(at_least, below))


def _amount_range(at_least=None, below=None) -> Column:
    cond = F.col("total").isNotNull()
    if at_least is not None:
        cond = cond & (F.col("total") >= F.lit(at_least).cast("decimal(12,2)"))
    if below is not None:
        cond = cond & (F.col("total") < F.lit(below).cast("decimal(12,2)"))
    return cond


def label_age_gender(customers: DataFrame) -> DataFrame:
    """``(cust_id, age_gender)`` for every customer; NULL label when unlabeled."""
    return customers.select("cust_id", age_gender_label().alias("age_gender"))


# ------------------------------------------------------------ per-customer sums

def purchase_totals(tx: DataFrame) -> DataFrame:
    """Per non-null cust_id: purchase count, summed total, fewest items.

    Every row counts, repeated rows included.
    """
    return (tx.filter(F.col("cust_id").isNotNull())
              .groupBy("cust_id")
              .agg(F.count(F.lit(1)).alias("num_trans"),
                   F.sum("total").alias("total_sum"),
                   F.min("num_items").alias("min_items")))


def customer_totals(customers: DataFrame, tx: DataFrame) -> DataFrame:
    """Count and summed total for every id seen in customers or purchases.

    ``name`` is NULL for an id only seen in purchases; counts and sums are 0
    for an id without purchases.
    """
    sums = purchase_totals(tx).drop("min_items")
    joined = customers.select("cust_id", "name").join(sums, "cust_id", "full")
    return joined.select(
        "cust_id", "name",
        F.coalesce("num_trans", F.lit(0).cast("bigint")).alias("num_trans"),
        F.coalesce("total_sum", zero_money()).alias("total_sum"))


def active_customer_totals(customers: DataFrame, tx: DataFrame) -> DataFrame:
    """Count and summed total for each customer id that has purchases."""
    sums = purchase_totals(tx).drop("min_items")
    joined = sums.join(customers.select("cust_id", "name"), "cust_id", "left")
    return joined.select(
        "cust_id", "name", "num_trans",
        F.coalesce("total_sum", zero_money()).alias("total_sum"))


def customer_summary(customers: DataFrame, tx: DataFrame, how: str = "full") -> DataFrame:
    """Name, salary, purchase count, summed total and fewest items per customer.

    ``how="full"`` keeps ids from both sides; ``how="left"`` keeps only the
    customers table's ids and ignores purchases of unknown customers.  A
    customer without purchases gets ``0, 0.00, 0``; one whose purchases all
    lack ``num_items`` gets ``min_items`` NULL.
    """
    if how not in ("full", "left"):
        raise ValueError("how must be 'full' or 'left'")
    sums = purchase_totals(tx)
    joined = customers.select("cust_id", "name", "salary").join(sums, "cust_id", how)
    has_tx = F.col("num_trans").isNotNull()
    return joined.select(
        "cust_id", "name", "salary",
        F.coalesce("num_trans", F.lit(0).cast("bigint")).alias("num_trans"),
        F.coalesce("total_sum", zero_money()).alias("total_sum"),
        F.when(has_tx, F.col("min_items")).otherwise(F.lit(0)).cast("int").alias("min_items"))


def country_summary(customers: DataFrame, tx: DataFrame) -> DataFrame:
    """Per country: customers, and smallest and largest purchase total.

    Customers without purchases count; purchases of unknown customers are
    ignored.  NULL country codes form one group.
    """
    per_customer = (tx.filter(F.col("cust_id").isNotNull())
                      .groupBy("cust_id")
                      .agg(F.min("total").alias("min_total"), F.max("total").alias("max_total")))
    joined = customers.select("cust_id", "country_code").join(per_customer, "cust_id", "left")
    return (joined.groupBy("country_code")
                  .agg(F.count(F.lit(1)).alias("num_customers"),
                       F.min("min_total").alias("min_total"),
                       F.max("max_total").alias("max_total")))


def _labeled_purchase_stats(customers: DataFrame, tx: DataFrame, label_name: str) -> DataFrame:
    """min, max, sum and count of non-null totals per age and gender label."""
    per_customer = (tx.filter(F.col("cust_id").isNotNull() & F.col("total").isNotNull())
                      .groupBy("cust_id")
                      .agg(F.min("total").alias("mn"), F.max("total").alias("mx"),
                           F.sum("total").alias("sm"), F.count("total").alias("n")))
    labels = (label_age_gender(customers)
              .filter(F.col("age_gender").isNotNull())
              .withColumnRenamed("age_gender", label_name))
    joined = labels.join(per_customer, "cust_id", "inner")
    return (joined.groupBy(label_name)
                  .agg(F.min("mn").alias("min_total"), F.max("mx").alias("max_total"),
                       F.sum("sm").alias("sum_total"), F.sum("n").alias("n")))


def age_gender_stats(customers: DataFrame, tx: DataFrame) -> DataFrame:
    """Smallest, largest and mean purchase total per age and gender label.

    The mean is over purchases (not customers), rounded half up to 2 places.
    Labels without any non-null total give no row.
    """
    stats = _labeled_purchase_stats(customers, tx, "age_gender")
    return stats.select("age_gender", "min_total", "max_total",
                        exact_mean(F.col("sum_total"), F.col("n"), 2).alias("avg_total"))


def group_reports(customers: DataFrame, tx: DataFrame) -> DataFrame:
    """Customers and their purchase totals, per country and per age and gender label.

    ``(report, group_name, num_customers, min_total, max_total, avg_total)``
    with a row for each group that has customers; totals are NULL if those
    have no purchases.  Purchases are summed per customer before the join.
    """
    per_customer = (tx.filter(F.col("total").isNotNull()).groupBy("cust_id")
                    .agg(F.min("total").alias("mn"), F.max("total").alias("mx"),
                         F.sum("total").alias("sm"), F.count("total").alias("n")))
    groups = F.array(
        F.struct(F.lit("country").alias("report"), F.col("country_code").cast("string").alias("group_name")),
        F.struct(F.lit("age_gender").alias("report"), age_gender_label().alias("group_name")))
    stats = (customers.select("cust_id", F.inline(groups)).filter(F.col("group_name").isNotNull())
             .join(per_customer, "cust_id", "left").groupBy("report", "group_name")
             .agg(F.count(F.lit(1)).alias("num_customers"), F.min("mn").alias("min_total"),
                  F.max("mx").alias("max_total"), F.sum("sm").alias("sum_total"), F.sum("n").alias("n")))
    return stats.select("report", "group_name", "num_customers", "min_total", "max_total",
                        exact_mean(F.col("sum_total"), F.col("n"), 2).alias("avg_total"))


def named_segment_stats(rows: DataFrame, segments: dict[str, Column], value: str,
                        label: str = "segment") -> DataFrame:
    """Minimum, maximum and mean of ``value`` for each named predicate.

    A row counts in every segment whose predicate it satisfies; segments
    without a non-NULL value give no row.  Every row is labeled with the
    names it matches and grouped once, which gives the rows of a union of
    one filtered aggregate per segment from a single scan.
    """
    names = F.array(*[F.when(pred, F.lit(name)) for name, pred in segments.items()])
    tagged = (rows.filter(F.col(value).isNotNull())
                  .select(F.explode(names).alias(label), value)
                  .filter(F.col(label).isNotNull()))
    return (tagged.groupBy(label)
                  .agg(F.min(value).alias("min_" + value), F.max(value).alias("max_" + value),
                       F.avg(value).alias("avg_" + value)))


def segment_stats(customers: DataFrame, tx: DataFrame) -> DataFrame:
    """Smallest, largest and mean total for each of the twelve segments.

    A purchase counts in the segment of its customer's label.  Segments are
    computed by labeling rows once and grouping once, which gives the same
    rows as a union of one filtered aggregate per segment with a single scan.
    The mean is kept to 6 places.
    """
    stats = _labeled_purchase_stats(customers, tx, "segment")
    return stats.select("segment", "min_total", "max_total",
                        exact_mean(F.col("sum_total"), F.col("n"), 6).alias("avg_total"))


def countries_by_size(customers: DataFrame, below: int = 2000, above: int = 5000) -> DataFrame:
    """Country codes whose customer count is above ``above`` or below ``below``."""
    counts = customers.groupBy("country_code").agg(F.count(F.lit(1)).alias("num_customers"))
    return counts.filter((F.col("num_customers") > above) | (F.col("num_customers") < below))


def least_active_customers(customers: DataFrame, tx: DataFrame) -> DataFrame:
    """All customers tied at the lowest purchase count among those with purchases.

    The minimum is a one-row aggregate, joined back by equality on the count,
    so no row is ever collected to the driver.
    """
    counts = (tx.filter(F.col("cust_id").isNotNull())
                .groupBy("cust_id").agg(F.count(F.lit(1)).alias("num_trans")))
    lowest = counts.agg(F.min("num_trans").alias("num_trans"))
    tied = counts.join(F.broadcast(lowest), "num_trans", "inner")
    named = tied.join(customers.select("cust_id", "name"), "cust_id", "left")
    return named.select("cust_id", "name", "num_trans")


# ---------------------------------------------------------------------- joins

def equi_join(left: DataFrame, right: DataFrame, on: str | list[str] = "id") -> DataFrame:
    """Many-to-many inner join; every pair of rows with equal keys, NULL keys never match.

    Spark plans it as a sort-merge join (or a broadcast join when one side
    is measured small) and splits skewed keys adaptively.
    """
    return left.join(right, on, "inner")


def enrich_transactions(tx: DataFrame, customers: DataFrame) -> DataFrame:
    """Every purchase with its customer's name (NULL when unknown)."""
    names = customers.select("cust_id", "name")
    return (tx.select("trans_id", "cust_id", "total")
              .join(names, "cust_id", "left")
              .select("trans_id", "cust_id", "name", "total"))


def customer_purchase_pairs(customers: DataFrame, tx: DataFrame) -> DataFrame:
    """Many-to-many inner join of customers and purchases on ``cust_id``."""
    return (customers.select("cust_id", "name")
            .join(tx.select("cust_id", "trans_id", "total"), "cust_id", "inner")
            .select("cust_id", "name", "trans_id", "total"))


# ------------------------------------------------------ amount-threshold steps

def item_count_stats(tx: DataFrame, at_least=200) -> DataFrame:
    """Sum, mean, minimum and maximum total per ``num_items`` over large purchases."""
    big = transactions_by_total(tx, at_least=at_least)
    stats = big.groupBy("num_items").agg(
        F.sum("total").alias("sum_total"), F.count("total").alias("n"),
        F.min("total").alias("min_total"), F.max("total").alias("max_total"))
    return stats.select("num_items", "sum_total",
                        exact_mean(F.col("sum_total"), F.col("n"), 6).alias("avg_total"),
                        "min_total", "max_total")


def transaction_counts(tx: DataFrame, at_least=200, below=None) -> DataFrame:
    """Purchases per customer within an amount range."""
    return (transactions_by_total(tx, at_least=at_least, below=below)
            .filter(F.col("cust_id").isNotNull())
            .groupBy("cust_id").agg(F.count(F.lit(1)).alias("num_trans")))


def customer_amount_counts(tx: DataFrame, at_least=200, below=600) -> DataFrame:
    """``(cust_id, num_at_least, num_below)`` for every customer with a purchase; one may count in both."""
    return (tx.filter(F.col("cust_id").isNotNull()).groupBy("cust_id")
              .agg(F.count_if(_amount_range(at_least=at_least)).alias("num_at_least"),
                   F.count_if(_amount_range(below=below)).alias("num_below")))


def customers_by_count_ratio(tx: DataFrame, at_least=200, below=600, factor=5) -> DataFrame:
    """Customers with more than ``factor`` times as many large as small purchases.

    Both counts come from one grouped pass.  A customer with no purchase
    below ``below`` is excluded, as an inner join of the two counts would.
    """
    big = _amount_range(at_least=at_least)
    small = _amount_range(below=below)
    counts = (tx.filter(F.col("cust_id").isNotNull())
                .groupBy("cust_id")
                .agg(F.count_if(big).alias("c1"), F.count_if(small).alias("c2")))
    return counts.filter((F.col("c2") > 0) & (F.col("c1") > F.col("c2") * factor)).select("cust_id")


# ------------------------------------------------------------- current version

def latest_purchases(rows: DataFrame) -> DataFrame:
    """The current version of each transaction.

    Per ``trans_id`` keep the row with the greatest ``logged_at``; ties go to
    the greatest total, then num_items, cust_id and description, NULLs
    lowest.  ``max`` over a struct is associative and commutative, so the
    result does not depend on row order or batching, and it is computed
    partially before the shuffle.
    """
    order = F.struct("logged_at", "total", "num_items", "cust_id", "description")
    best = rows.groupBy("trans_id").agg(F.max(order).alias("v"))
    return best.select("trans_id", "v.cust_id", "v.total", "v.num_items",
                       "v.description", "v.logged_at")


def merge_latest(current: DataFrame, incoming: DataFrame) -> DataFrame:
    """Upsert ``incoming`` rows into a table of current versions.

    Merging the same rows twice gives the same table.
    """
    cols = ["trans_id", "cust_id", "total", "num_items", "description", "logged_at"]
    return latest_purchases(current.select(*cols).unionByName(incoming.select(*cols)))


def last_change(versions: list[DataFrame], key: str = "trans_id") -> DataFrame:
    """The last of several versions of a table, with ``changed_by``: the number of the step that last changed a row.

    0 means that the row is as in the first version.  ``key`` is unique in every version.
    """
    last = versions[-1]
    columns = last.columns
    steps = [v.select(key, F.struct(*columns).alias(f"v{i}")) for i, v in enumerate(versions)]
    joined = steps[-1]
    for step in steps[:-1]:
        joined = joined.join(step, key, "left")
    changes = [F.when(~F.col(f"v{i}").eqNullSafe(F.col(f"v{i - 1}")), F.lit(i)) for i in range(len(versions) - 1, 0, -1)]
    return joined.select(f"v{len(versions) - 1}.*", F.coalesce(*changes, F.lit(0)).alias("changed_by"))


def approx_total_quantiles(tx: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate median and 90th percentile of totals per ``num_items``.

    Uses Spark's mergeable quantile sketch, computed partially per partition;
    with the default accuracy the rank error is at most ``n / accuracy``, far
    inside 1% of the group size.  Each value returned is a total from the
    data.
    """
    pct = F.percentile_approx("total", [0.5, 0.9], accuracy)
    return (tx.filter(F.col("total").isNotNull())
              .groupBy("num_items").agg(pct.alias("q"))
              .select("num_items", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90")))
