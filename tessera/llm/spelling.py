"""Spelling variants: words one character apart, found through grams of variable length.

A dictionary holds the grams that many words share.  The gram that begins at a
place of a word grows until it is rare, so common endings lead to few words
and not to all that have them.  Whether a gram is long enough depends on its
own characters alone, so an edit changes only the grams that cover it.  Of two
grams apart from each other one edit affects at most one; for each word it is
therefore enough to merge the lists of the two rarest such grams.  What they
lead to is compared letter by letter.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.llm.scratch import Scratch

_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
#: Ends of a word within its grams.
_FIRST, _LAST = "\x02", "\x03"
#: Fewest characters of a gram, unless its word is too short or ends before.
SHORTEST = 3


def letter_runs(docs: DataFrame, fewest: int = 1) -> DataFrame:
    """Every run of ``fewest`` or more Latin letters in ``docs (doc_id, text)`` as ``word``, with A-Z in lower case.

    A run that repeats gives a row each time.  Null and empty texts have none; other columns don't matter.
    """
    runs = F.regexp_extract_all("text", F.lit(f"[A-Za-z\\u00C0-\\u00FF]{{{fewest},}}"), F.lit(0))
    return docs.select("doc_id", F.explode(runs).alias("word")).withColumn("word", F.translate("word", _UPPER, _LOWER))


def _join(left: DataFrame, right: DataFrame, key: str, how: str = "inner") -> DataFrame:
    """A merge join: tables of words are small on disk and large in memory, so none may go through the driver."""
    return left.join(right.hint("merge"), key, how)


def _longest(letters: Column) -> Column:
    """Most characters of a gram: half of a word with its ends, so that every word has two grams apart."""
    return F.floor((letters + 2) / 2).cast("int")


def _gram(word: Column, at: Column, size: Column) -> Column:
    return F.substring(F.concat(F.lit(_FIRST), word, F.lit(_LAST)), at + 1, size)


def variable_grams(words: DataFrame, scratch: Scratch, rare: int) -> DataFrame:
    """``words (word, n)`` with ``letters`` and ``grams``: for each place ``at`` the gram's ``size`` and how many words' grams are alike (``shared``).

    A gram that at most ``rare`` words share doesn't grow further, and ``shared`` is then ``rare``.
    """
    letters = F.length("word")
    rest = letters + 2 - F.col("at")
    sizes = F.sequence(F.least(F.lit(SHORTEST), _longest(letters), rest), F.least(_longest(letters), rest))
    every = (words.select("word", F.explode(F.sequence(F.lit(0), letters)).alias("at"))
             .select("word", "at", F.explode(sizes).alias("size"))
             .select("word", "at", "size", _gram(F.col("word"), F.col("at"), F.col("size")).alias("gram")))
    common = scratch.save(every.groupBy("gram").agg(F.count("*").alias("shared")).where(F.col("shared") > rare))
    grown = (_join(every, common, "gram", "left").select("word", "at", "size", "shared").repartition("word")
             .groupBy("word", "at").agg(F.coalesce(F.min(F.when(F.col("shared").isNull(), F.col("size"))), F.max("size")).alias("size"),
                                        F.when(F.count("shared") < F.count("*"), F.lit(rare)).otherwise(F.min("shared")).alias("shared")))
    return _join(grown.groupBy("word").agg(F.collect_list(F.struct("at", "size", "shared")).alias("grams")), words, "word").select(
        "word", "n", letters.alias("letters"), "grams")


def near_words(words: DataFrame, scratch: Scratch, rare: int = 20) -> DataFrame:
    """Pairs of ``words (word, n)`` that one inserted, deleted or replaced character makes equal.

    Words must not repeat.  Result: ``word``, ``n``, ``other`` and ``other_n``; each pair comes once in either order.
    """
    grams = scratch.save(variable_grams(words, scratch, rare))
    # The shorter word of a pair, or either if they are alike, sets how long grams may be ("base").  It looks for its
    # two grams in words as long as itself, and in longer ones also a place further on, behind an inserted letter.
    apart = F.flatten(F.transform("grams", lambda a: F.transform(
        F.filter("grams", lambda b: b["at"] >= a["at"] + a["size"]),
        lambda b: F.struct((a["shared"] + b["shared"]).alias("shared"), a["at"].alias("at"), a["size"].alias("size"),
                           b["at"].alias("next_at"), b["size"].alias("next_size")))))
    key = lambda base, letters, at, size: F.xxhash64(base, letters, at, _gram(F.col("word"), at, size))
    longer = F.col("letters") + 1
    looks = lambda at, size: [F.xxhash64("letters", letters, at + step, _gram(F.col("word"), at, size))
                              for letters, step in ((F.col("letters"), 0), (longer, 0), (longer, 1))]
    sought = (grams.withColumn("best", F.array_min(apart))
              .select("word", "n", F.explode(F.array_distinct(F.array(
                  *looks(F.col("best.at"), F.col("best.size")), *looks(F.col("best.next_at"), F.col("best.next_size"))))).alias("key")))
    bases = F.array(F.col("letters"), F.col("letters") - 1)
    held = (grams.select("word", "n", "letters", F.explode("grams").alias("gram")).select("*", F.explode(bases).alias("base"))
            .select(F.col("word").alias("other"), F.col("n").alias("other_n"),
                    key(F.col("base"), F.col("letters"), F.col("gram.at"), F.least("gram.size", _longest(F.col("base")))).alias("key")))
    pairs = _join(sought, held, "key").where(
        "(length(word) < length(other) or word < other) and levenshtein(word, other, 1) = 1").select("word", "n", "other", "other_n").distinct()
    pairs = scratch.save(pairs)
    return pairs.union(pairs.select("other", "other_n", "word", "n"))


def group_spellings(words: DataFrame, times: float = 5.0, rare: int = 20) -> DataFrame:
    """For each of ``words (word, n)`` the more usual spelling that it probably stands for.

    ``word`` must be unique and ``n`` says how often it occurs; rows where
    either is null and empty words are left out.  Result: ``word``, ``n``,
    ``n_near``, the number of words one character apart, ``form``, the most
    frequent of these (the first in code-point order, if several are) if it occurs ``times`` as
    often, else null, its ``form_n``, and ``root``, where following forms
    ends.  An empty table gives an empty one.
    """
    scratch = Scratch(words.sparkSession, "spelling")
    words = scratch.save(words.select("word", "n").where("word <> '' and n is not null"))
    usual = F.max("other_n") >= times * F.first("n")
    near = near_words(words, scratch, rare).groupBy("word").agg(
        F.count("*").alias("n_near"), F.when(usual, F.min_by("other", F.struct(-F.col("other_n"), "other"))).alias("form"),
        F.when(usual, F.max("other_n")).alias("form_n"))
    found = scratch.save(_join(words, near, "word", "left").select("word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"), "form", "form_n"))
    # Every step doubles how far a word has been followed; forms grow in frequency, so this ends.
    roots = scratch.save(found.where("form is not null").select("word", F.col("form").alias("root")))
    while True:
        ahead = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        if _join(roots, ahead, "root", "left_semi").isEmpty():
            break
        roots = scratch.save(_join(roots, ahead, "root", "left").select("word", F.coalesce("next", "root").alias("root")))
    return _join(found, roots, "word", "left").select("word", "n", "n_near", "form", "form_n", F.coalesce("root", "word").alias("root"))
