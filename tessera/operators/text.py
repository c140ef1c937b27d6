"""Word and substring counts over lines of text.

Words are the maximal runs of characters other than space, tab, line feed,
carriage return and form feed, compared exactly as written.  Splitting and
counting are built-in expressions; the per-word count is a hash aggregate
that combines on the map side, so a word making up a large share of all
words is reduced before the shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.functions.columns import WORD_SEPARATORS


def word_occurrences(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """One row per word occurrence, column ``word``.

    Empty strings left by leading separators are dropped after the explode,
    which keeps the whole step in generated code.
    """
    return (lines.select(F.explode(F.split(F.col(line_col), WORD_SEPARATORS)).alias("word"))
                 .filter(F.col("word") != ""))


def word_count(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """``(word, count)`` over all lines, repeated lines included."""
    return word_occurrences(lines, line_col).groupBy("word").agg(F.count(F.lit(1)).alias("count"))


def count_lines_containing(lines: DataFrame, needles: Sequence[str] = ("a", "b"),
                           line_col: str = "line") -> DataFrame:
    """``(needle, num_lines)``: lines containing each substring, case-sensitive.

    All needles are counted in one pass over the lines, then turned into rows.
    """
    counts = lines.agg(*[F.count_if(F.col(line_col).contains(n)).alias(f"n{i}")
                         for i, n in enumerate(needles)])
    pairs = F.array(*[F.struct(F.lit(n).alias("needle"), F.col(f"n{i}").alias("num_lines"))
                      for i, n in enumerate(needles)])
    return counts.select(F.inline(pairs))


def approx_distinct_words(lines: DataFrame, line_col: str = "line", rsd: float = 0.01) -> DataFrame:
    """Estimated number of distinct words (HyperLogLog++, relative std. error ``rsd``).

    With the default 1% standard error the estimate stays within 5% of the
    exact count with overwhelming probability, and the sketch is a few
    kilobytes per partition whatever the data size.
    """
    return (word_occurrences(lines, line_col)
            .agg(F.approx_count_distinct("word", rsd).cast("double").alias("distinct_words")))
