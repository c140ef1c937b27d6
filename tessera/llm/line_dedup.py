"""Removing repeated lines, also those that differ in one word, by deletion neighborhoods.

Two lines are within one word edit exactly if they become equal when a word is
deleted from one or from both at the same place.  So every line gives a hashed
key for itself and for each variant with one word deleted, and equal keys
meet in an aggregation that finds the earliest line behind them: no pairs of
lines are made, however often a template occurs.

An edit leaves nearly half of a line's words as they are, at its start or its
end.  Only lines that share such a half with another line give keys, which
spares nearly all lines of ordinary prose and loses none.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tessera.llm.bit_maps import maybe_among, surely_not_among
from tessera.llm.scratch import Scratch

#: Lines of fewer words are repeats only if they are equal.
EDIT_WORDS = 8

_PLACE = ["doc_id", "text_id", "line_no"]


def _lines(docs: DataFrame) -> DataFrame:
    return docs.select("doc_id", F.xxhash64("text").alias("text_id"),
                       F.posexplode(F.split("text", "\n")).alias("line_no", "line"))


def _with_plain(lines: DataFrame) -> DataFrame:
    """``lines`` with ``plain`` for ``line``: its words in lower case with one space between them.

    Searching for single characters is much cheaper than a regular expression,
    which few lines need.  The result comes out of an ``explode``, as Spark
    would move a filter on a plain column below it and work it out twice.
    """
    spaced = F.lower("line")
    for space in "\t\v\f\r":
        spaced = F.replace(spaced, F.lit(space), F.lit(" "))
    single = F.when(F.contains("line", F.lit("  ")), F.regexp_replace("line", " +", " ")).otherwise(F.col("line"))
    others = [c for c in lines.columns if c != "line"]
    return lines.select(*others, spaced.alias("line")).select(*others, F.explode(F.array(F.trim(single))).alias("plain"))


def _line_id(plain: str) -> Column:
    """128 bits that stand for the whole line."""
    return F.struct(F.xxhash64(F.lit(1), plain).alias("x"), F.xxhash64(F.lit(2), plain).alias("y"))


def _halves(plain: str, n: str) -> Column:
    """Hashes of nearly half of the ``n`` words at either end; lines within one edit share one.

    If the shorter of two such lines has ``s`` words, they share ``s // 2`` at
    an end.  Steps of four words let most lines do with one length for both
    ``s = n`` and ``s = n - 1``.
    """
    def ends(words: str) -> list[Column]:
        return [F.xxhash64(F.lit(sign), F.expr(f"substring_index({plain}, ' ', cast({sign} * ({words}) as int))")) for sign in (1, -1)]

    here, below = ends(f"{n} div 4 * 2"), ends(f"{n} div 4 * 2 - 2")
    return F.when(F.col(n) < EDIT_WORDS, None).when((F.col(n) % 4 == 0) & (F.col(n) > EDIT_WORDS), F.array(*here, *below)).otherwise(F.array(*here))


def _variants(lines: DataFrame) -> DataFrame:
    """Keys ``(key, cut)`` of each line: itself (``cut`` -1) and each variant without the word at ``cut``.

    A key is taken from sums of hashes of (word, position), so a variant costs the same in a long line.
    """
    def placed(seed: int, position: Column) -> Column:
        return F.shiftrightunsigned(F.xxhash64(F.lit(seed), "word", position), 24)

    whole = Window.partitionBy("place")
    upto = whole.orderBy("cut").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    # Lines travel whole, with one hash for each word; the four sums' terms are made from it afterwards.
    words = lines.select("place", F.transform("words", lambda w: F.xxhash64(w)).alias("words")).repartition("place").select(
        "place", F.posexplode("words").alias("cut", "word")).select(
        "place", "cut", *[placed(k, F.col("cut")).alias(f"here{k}") for k in (1, 2)],
        *[placed(k, F.col("cut") - 1).alias(f"moved{k}") for k in (1, 2)])
    own = [F.sum(f"here{k}").over(whole).alias(f"own{k}") for k in (1, 2)]
    without = [(F.sum(f"here{k}").over(upto) - F.col(f"here{k}") + F.sum(f"moved{k}").over(whole)
                - F.sum(f"moved{k}").over(upto)).alias(f"without{k}") for k in (1, 2)]
    variant = F.struct("cut", F.xxhash64("without1", "without2").alias("key"))
    itself = F.struct(F.lit(-1).alias("cut"), F.xxhash64("own1", "own2").alias("key"))
    return words.select("place", "cut", *own, *without).select(
        "place", F.inline(F.when(F.col("cut") == 0, F.array(itself, variant)).otherwise(F.array(variant))))


def _close_to_earlier(lines: DataFrame, scratch: Scratch) -> DataFrame:
    """``line_id`` of the lines that an earlier line equals but for one word.

    Nearly all keys occur once; they leave before anything else is done.
    """
    every = scratch.save(_variants(lines))
    keys = scratch.save(every.join(every.groupBy("key").count().where("count > 1"), "key", "left_semi")
                        .withColumn("line", F.struct("place", "cut")))
    scratch.drop(every)
    first = keys.groupBy("key", "cut").agg(F.min("line").alias("same_cut"))
    by_key = first.groupBy("key").agg(F.min(F.when(F.col("cut") < 0, F.col("same_cut"))).alias("whole"),
                                      F.min(F.when(F.col("cut") >= 0, F.col("same_cut"))).alias("part"))
    # A variant meets variants with the same cut and whole lines; a whole line meets variants.
    earliest = first.join(by_key, "key").select("key", "cut", F.when(
        F.col("cut") < 0, F.col("part")).otherwise(F.least("same_cut", "whole")).alias("other"))
    pairs = (keys.join(earliest, ["key", "cut"]).where("other.place < place")
             .select("place", "cut", F.col("other.place").alias("other_place"), F.col("other.cut").alias("other_cut")))

    def rest(words: str, cut: str) -> Column:
        return F.expr(f"if({cut} < 0, {words}, concat(slice({words}, 1, {cut}), slice({words}, {cut} + 2, size({words}))))")

    return (pairs.join(lines, "place")
            .join(lines.select(F.col("place").alias("other_place"), F.col("words").alias("other_words")), "other_place")
            .where(rest("words", "cut") == rest("other_words", "other_cut")).select("line_id").distinct())


def dedup_lines(docs: DataFrame) -> DataFrame:
    """``docs`` with every line gone that an earlier line of any document repeats.

    Lines are equal if their words are, in upper or lower case and however
    spaced; lines of at least ``EDIT_WORDS`` words also repeat a line that
    differs by one word replaced, inserted or left out.  Earlier means by
    ``doc_id`` (null first) and line number.  Blank lines stay.  All columns
    are returned, ``text`` with what is left, and ``n_lines`` and ``n_removed``
    are set (0 for null and, as to removals, empty texts).  Rows that repeat
    both id and text count as one document and are treated alike.
    """
    scratch = Scratch(docs.sparkSession, "lines")
    slim = docs.select("doc_id", "text")
    plain = _with_plain(_lines(slim)).where("plain <> ''")
    spaces = F.octet_length("plain") - F.octet_length(F.replace("plain", F.lit(" "), F.lit("")))
    lines = scratch.save(plain.withColumn("n", spaces + 1).select(
        *_PLACE, _line_id("plain").alias("line_id"), _halves("plain", "n").alias("halves")))
    repeated = scratch.save(lines.groupBy("line_id").agg(F.min(F.struct(*_PLACE)).alias("first"), F.count("*").alias("times"))
                            .where("times > 1").select("line_id", "first"))
    halves = lines.select(F.struct(*_PLACE).alias("place"), "line_id", F.explode("halves").alias("half"))
    shared = scratch.save(halves.groupBy("half").agg(F.min("line_id.x").alias("least"), F.max("line_id.x").alias("most"))
                          .where("least < most").select("half"))
    # Inner joins, as Spark would move a semi-join below the bit map and shuffle all lines; the right sides are distinct.
    likely = scratch.save(maybe_among(halves, shared, "half").join(shared, "half").groupBy("line_id").agg(
        F.min("place").alias("place")))
    holders = maybe_among(slim.withColumn("text_id", F.xxhash64("text")), likely.select("place.doc_id", "place.text_id"), "doc_id", "text_id")
    placed = _lines(holders).select(F.struct(*_PLACE).alias("place"), "line")
    near = _with_plain(maybe_among(placed, likely, "place").join(likely, "place").dropDuplicates(["place"]))
    close = _close_to_earlier(scratch.save(near.select("place", "line_id", F.split("plain", " ").alias("words"))), scratch)
    repeats = scratch.save(repeated.join(close.withColumn("close", F.lit(True)), "line_id", "full"))
    gone = scratch.save(
        maybe_among(lines, repeats, "line_id").join(repeats, "line_id")
        .where(F.col("close").isNotNull() | (F.col("first") != F.struct(*_PLACE)))
        .groupBy("doc_id", "text_id").agg(F.collect_set("line_no").alias("gone")))
    # Texts that lose nothing stay where they are.
    rows = docs.select("doc_id", F.xxhash64("text").alias("text_id"), F.struct("*").alias("document"))
    changed = maybe_among(rows, gone, "doc_id", "text_id").alias("d").join(
        gone.alias("g"), F.expr("d.doc_id <=> g.doc_id and d.text_id = g.text_id"), "left").select("document", "gone")
    whole = surely_not_among(rows, gone, "doc_id", "text_id").select("document", F.lit(None).cast("array<int>").alias("gone"))
    # ``parts`` is a column, as an expression in the lambda would split the text again for every line.
    joined = changed.union(whole).select("document", "gone", F.explode(F.array(F.split("document.text", "\n"))).alias("parts"))
    left = F.array_except(F.sequence(F.lit(0), F.size("parts") - 1), "gone")
    text = F.when(F.col("gone").isNull(), F.col("document.text")).otherwise(
        F.array_join(F.transform(left, lambda i: F.get("parts", i)), "\n"))
    found = joined.select("document", F.struct(
        text.alias("text"), F.coalesce(F.size("parts"), F.lit(0)).alias("n_lines"),
        F.coalesce(F.size("gone"), F.lit(0)).alias("n_removed")).alias("found"))
    names = [c for c in docs.columns if c not in ("n_lines", "n_removed")]
    return found.select(*[F.col("found.text") if c == "text" else F.col("document").getField(c).alias(c) for c in names],
                        "found.n_lines", "found.n_removed")
