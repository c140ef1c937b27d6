"""A training corpus from raw documents: five stages, each a table from the one before.

``run(spark, data_dir)`` reads ``documents`` (and ``benchmark``) from the
folder and returns the mixed corpus.  ``docs`` needs ``doc_id``, ``text``,
``lang``, ``source`` and ``n_chars``; further columns, whatever their names,
pass through all stages unchanged.  Null ids and sources are ids and sources of
their own, null and empty texts go in the first stage, and an empty table gives
an empty corpus.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.language import fit_languages, identify_languages
from tessera.llm.leaks import find_leaks
from tessera.llm.line_dedup import dedup_lines
from tessera.llm.mixing import mix_sources
from tessera.llm.near_duplicates import near_duplicates
from tessera.llm.scratch import Scratch, share_package
from tessera.sources.tables import read_table

#: Name of a passing column that tells rows of one id apart.
ROW = "_text_hash"
#: Name of a passing field with a text's length before the stage.
LENGTH = "_length"
#: Name of a passing column that holds all others, out of the way of the columns that a stage adds.
OTHERS = "_others"
#: A document of which line dedup leaves a smaller share of characters is a near copy of earlier ones.
LEAST_LEFT = 0.2
#: A text of lower score is in no one language, unless its label says the same as the network.
#: Of 4000 labelled texts held out from training, in four languages, the lowest had 0.36.
LEAST_SCORE = 0.3


def packed(docs: DataFrame) -> DataFrame:
    """``doc_id`` and ``text``, with the text's length and all other columns in one."""
    others = [c for c in docs.columns if c not in ("doc_id", "text")]
    return docs.select("doc_id", "text", F.struct(F.length("text").alias(LENGTH), *others).alias(OTHERS))


def unpacked(rows: DataFrame, docs: DataFrame, **changed: Column) -> DataFrame:
    """The columns of ``docs`` again, some of them changed."""
    kept = {c: F.col(c) if c in ("doc_id", "text") else F.col(OTHERS).getField(c) for c in docs.columns}
    return rows.select([column.alias(c) for c, column in (kept | changed).items() if c in kept])


def with_language(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents whose language can be told, with the network's answer where ``lang`` is null.

    Those without text or letters go, and so do those of a score under
    ``LEAST_SCORE`` whose label is missing or another one.
    """
    lang = F.col(OTHERS).getField("lang")
    told = identify_languages(packed(docs), fit_languages(docs)).where("lang_pred <> 'und'")
    return unpacked(told.where((F.col("score") >= LEAST_SCORE) | lang.eqNullSafe(F.col("lang_pred"))), docs,
                    lang=F.coalesce(lang, "lang_pred"))


def without_repeated_lines(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents without lines that earlier ones have.

    Those of which nothing or less than ``LEAST_LEFT`` is left go: what a near
    copy has of its own, such as one altered line, is no document.
    """
    before = F.col(OTHERS).getField(LENGTH)
    left = dedup_lines(packed(docs)).where(
        (F.col("n_removed") == 0)
        | F.col("text").rlike(r"[^\x20\x09-\x0D]") & (F.length("text") >= LEAST_LEFT * before))
    return unpacked(left, docs, n_chars=F.length("text").cast("long"))


def one_of_each_group(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group of near duplicates; the others go, and so do repeated rows."""
    keep = near_duplicates(docs).where("keep").select("doc_id", "text_id")
    return (docs.withColumn(ROW, F.xxhash64("text")).alias("d")
            .join(keep.alias("k"), F.expr(f"d.doc_id <=> k.doc_id and d.{ROW} = k.text_id"), "left_semi")
            .dropDuplicates(["doc_id", ROW]).select(docs.columns))


def without_benchmark(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that hold no benchmark item."""
    leaks = find_leaks(docs, read_table(spark, data_dir, "benchmark")).select("doc_id", "text_id").distinct()
    return docs.alias("d").join(leaks.alias("l"), F.expr("d.doc_id <=> l.doc_id and xxhash64(d.text) = l.text_id"), "left_anti")


def mixed(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The corpus: documents by source weight, each in as many rows as the mix takes it."""
    copies = mix_sources(docs).groupBy("doc_id", "text_id").agg(F.max("copies").alias("copies")).where("copies > 0")
    return unpacked(
        packed(docs).alias("d").join(copies.alias("c"), F.expr("d.doc_id <=> c.doc_id and xxhash64(d.text) = c.text_id"))
        .select("d.*", F.explode(F.array_repeat(F.lit(0), F.col("c.copies").cast("int")))), docs)


STAGES = [
    ("language", with_language),
    ("line dedup", without_repeated_lines),
    ("near duplicates", one_of_each_group),
    ("benchmark decontamination", without_benchmark),
    ("source mix", mixed),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to ``documents``; each result is written and read again before the next."""
    share_package(spark)
    scratch = Scratch(spark, "corpus")
    docs = read_table(spark, data_dir, "documents")
    for _, stage in STAGES:
        docs = scratch.save(stage(spark, docs, data_dir))
    return docs
