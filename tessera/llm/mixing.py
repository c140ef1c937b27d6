"""Mixing sources to target weights by systematic sampling.

Each source gets a share of the words wanted in all.  Its documents are put
in an order of size, every document adds the source's expected number of
copies to a running sum that starts at one random offset, and a document is
taken once for each whole number that the sum passes.  Since neighbors in
that order are alike in size, the words taken stay near the target.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tessera.llm.scratch import Scratch

#: Documents that one running count covers, about; the counts of such runs are summed up first.
RUN_ROWS = 10_000


def word_count(text: Column) -> Column:
    """Runs of anything but space, tab, line ends, vertical tab and form feed; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: Sequence[float], share: float, most: float) -> DataFrame:
    """Words wanted from each source: ``(source, source_size, rows, target)``.

    Sources in code-point order, null last, take the weights in turn.  They
    share ``share`` times all words by weight, but none gets over ``most``
    times its own; what is left over goes to the others by weight.  The
    windows here run over one row for each source.
    """
    sources = sizes.groupBy("source").agg(F.sum("size").alias("source_size"), F.count("*").alias("rows"))
    position = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    turn = F.array(*[F.lit(float(w)) for w in weights])
    by_room = Window.orderBy(F.col("limit") / F.col("weight"), "position")
    before = by_room.rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.partitionBy(F.lit(0))
    level = ((share * F.sum("source_size").over(everything) - F.coalesce(F.sum("limit").over(before), F.lit(0.0)))
             / (F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(before), F.lit(0.0))))
    return (sources.withColumn("position", position)
            .withColumn("weight", F.get(turn, (F.col("position") % len(weights)).cast("int")))
            .withColumn("limit", most * F.col("source_size"))
            .withColumn("level", level)
            .withColumn("level", F.max("level").over(everything))
            .select("source", "source_size", "rows",
                    F.least("limit", F.col("level") * F.col("weight")).alias("target")))


def mix_sources(docs: DataFrame, weights: Sequence[float] = (3, 1, 2), share: float = 1.5, most: float = 2.0,
                seed: int = 17) -> DataFrame:
    """How often the mix takes each document.

    ``docs`` has ``doc_id``, ``text`` and ``source``; other columns don't
    matter.  One row for each input row: ``doc_id``, ``text_id``
    (``xxhash64`` of the text), ``source``, ``size`` in words, the source's ``source_size`` and ``target``, and ``copies``, a
    whole number that differs from the source's mean by less than 1.  Null
    sources form one source.  Null, empty and blank texts have size 0 and
    are sampled like others.  A source without words has the target 0 and no
    copies.  The same rows and seed give the same copies; of rows that repeat
    an id and size, which one gets more is open.
    """
    scratch = Scratch(docs.sparkSession, "mix")
    sizes = scratch.save(docs.select("doc_id", F.xxhash64("text").alias("text_id"), "source", word_count(F.col("text")).alias("size")))
    targets = scratch.save(source_targets(sizes, weights, share, most))
    spread = F.xxhash64(F.lit(seed), "doc_id")
    runs = F.ceil(F.col("rows") / RUN_ROWS)
    step = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    rows = (sizes.alias("d").join(targets.alias("t"), F.expr("d.source <=> t.source"))
            .select("d.*", "source_size", "target", "rows")
            .withColumns({"step": step,
                          "offset": F.pmod(F.xxhash64(F.lit(seed), F.lit("offset"), "source"), F.lit(1 << 20)) / (1 << 20),
                          "run": F.struct(F.floor(F.log2(F.col("size") + 1) * 8).alias("scale"),
                                          F.pmod(spread, runs).alias("part"))}))
    ahead = (rows.groupBy("source", "run").agg(F.count("*").alias("in_run"))
             .withColumn("ahead", F.sum("in_run").over(Window.partitionBy("source").orderBy("run")) - F.col("in_run")))
    in_run = Window.partitionBy("source", "run").orderBy("size", spread, "doc_id", "text_id")
    place = F.col("place") + F.col("ahead")
    return (rows.withColumn("place", F.row_number().over(in_run)).alias("d")
            .join(ahead.alias("a"), F.expr("d.source <=> a.source and d.run = a.run"))
            .select("doc_id", "text_id", "d.source", "size", "source_size", "target",
                    (F.floor(place * F.col("step") + F.col("offset"))
                     - F.floor((place - 1) * F.col("step") + F.col("offset"))).alias("copies")))
