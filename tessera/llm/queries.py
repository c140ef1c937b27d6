"""Jobs over the corpus tables ``documents``, ``pages``, ``benchmark`` and ``embeddings``.

Each takes a session and the folder of the Parquet tables and works on the
whole of them.
"""

from __future__ import annotations

import hashlib
import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.language import fit_languages, identify_languages
from tessera.llm.leaks import find_leaks
from tessera.llm.line_dedup import dedup_lines
from tessera.llm.mixing import mix_sources
from tessera.llm.near_duplicates import near_duplicates
from tessera.llm.neighbors import nearest_neighbors
from tessera.llm.ngram_model import score_texts
from tessera.llm.repeated_passages import cut_repeated_passages
from tessera.llm.scratch import share_package
from tessera.llm.secrets import RULES, find_secrets, spans_text
from tessera.llm.token_counts import count_section_tokens
from tessera.llm.url_rules import PAGE_RULES, judge_urls, site_rule
from tessera.llm.vector_codes import compress_vectors, with_label_error
from tessera.sources import tables

#: Sites to keep or leave out; the longest that fits a URL decides.
SITE_RULES = (
    site_rule("allow", "org/"),
    site_rule("block", "example.org/es/"),
    site_rule("block", "example.org/en/1"),
    site_rule("allow", "com/fr/"),
    site_rule("block", "com/de/"),
)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    share_package(spark)
    return tables.read_table(spark, data_dir, name)


def fold(doc_id: str, folds: int) -> Column:
    """Fold of a document, 0 to ``folds`` - 1, the same in every run; fold 2 is held out from training."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string").cast("binary")) % folds, F.lit(0))


def judged_urls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Verdict on the URL of every page; ``rule`` names the site rule, if one decided."""
    pages = judge_urls(read_table(spark, data_dir, "pages"), [*SITE_RULES, *PAGE_RULES])
    return pages.withColumn("rule", F.when(F.col("rule").isin([r.name for r in SITE_RULES]), F.col("rule")))


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Benchmark items that documents hold, word for word or with other values."""
    return find_leaks(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark")).drop("text_id")


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document without the lines that earlier ones repeat."""
    return dedup_lines(read_table(spark, data_dir, "documents")).select("doc_id", "text", "n_lines", "n_removed")


def predicted_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language of every document, by a network that learns from three folds of four."""
    docs = read_table(spark, data_dir, "documents")
    held_out = fold("doc_id", 4) == 2
    net = fit_languages(docs.where(~held_out))
    return identify_languages(docs.select("doc_id", held_out.alias("held_out"), "text"), net).drop("text")


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words that a mix of all sources by weight takes from each document."""
    return mix_sources(read_table(spark, data_dir, "documents")).select(
        "doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"))


def similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents whose four-word shingle sets are alike to 85 percent."""
    return near_duplicates(read_table(spark, data_dir, "documents"), shingle_words=4, percent=85).select("doc_id", "n_shingles", "component_id")


def documents_without_repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of each document once passages of earlier ones are cut, as a digest."""
    return cut_repeated_passages(read_table(spark, data_dir, "documents")).select(
        "doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def document_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log10 probability of every document under a two-word model that learns from six folds of seven."""
    docs = read_table(spark, data_dir, "documents")
    scores = score_texts(docs, fold("doc_id", 7) != 2)
    return scores.select("doc_id", (fold("doc_id", 7) == 2).alias("held_out"), "n_tokens", "n_known",
                         "train_tokens", "base_score", "score")


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 nearest vectors found for every twentieth one, among all."""
    vectors = read_table(spark, data_dir, "embeddings")
    return nearest_neighbors(vectors, vectors.where("vec_id % 20 = 0"))


def section_token_counts(spark: SparkSession, data_dir: str, rank_file: str | None = None) -> DataFrame:
    """Tokens of every line of every document; the vocabulary is by default one from the folder TOKENIZER_DIR."""
    rank_file = rank_file or "file://" + os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")
    return count_section_tokens(read_table(spark, data_dir, "documents"), rank_file)


def vector_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sixteen-byte code of every vector and what it loses, with a digest of the codebooks."""
    coded, books = compress_vectors(read_table(spark, data_dir, "embeddings"))
    digest = hashlib.sha256(",".join(map(str, books.entries.ravel())).encode()).hexdigest()
    return with_label_error(coded).select("vec_id", F.lower(F.hex("code")).alias("code"), "error", "label_error",
                                          F.lit(digest).alias("codebooks_sha256"))


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where every document holds secrets, with a digest of what the rules find."""
    found = find_secrets(read_table(spark, data_dir, "documents"))

    def count(kind: str) -> Column:
        return F.size(F.filter("by_rule", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    return found.select("doc_id", *[count(kind) for kind, *_ in RULES], F.sha2(spans_text(F.col("by_rule")), 256).alias("base_sha256"),
                        spans_text(F.array_sort(F.concat("by_rule", "by_model"))).alias("spans"))
