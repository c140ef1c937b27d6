"""Reading text files: plain lines, edge lists, saved centers and JSON objects."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """One row per text line: ``file_name`` (base name) and ``line``.

    Files are split across tasks, so the position of a line within its file
    is not known; ``line_no`` is NULL.
    """
    df = spark.read.text(path)
    return df.select(F.col("_metadata.file_name").alias("file_name"),
                     F.lit(None).cast("bigint").alias("line_no"),
                     F.col("value").alias("line"))


def read_placed_lines(spark: SparkSession, path: str, prefix: str = "") -> DataFrame:
    """Lines of the files whose name starts with ``prefix``, each with its place.

    Returns ``(file_name, line_no, line)`` like an exported table of lines.
    A large file is read by several tasks, so ``line_no`` isn't a number but
    ``(start, row)``: where the task's part of the file starts and the row
    in it.  Within a file it orders lines as they stand there.  Lines end with a line
    feed and may keep a carriage return.
    """
    lines = spark.read.option("lineSep", "\n").text(path).select(
        F.col("_metadata.file_name").alias("file_name"), F.col("_metadata.file_block_start").alias("start"), "value")
    # The filter comes first: once rows are numbered, Spark can't use it to pass over files.
    return lines.filter(F.col("file_name").startswith(prefix)).select(
        "file_name", F.struct("start", F.monotonically_increasing_id().alias("row")).alias("line_no"), F.col("value").alias("line"))


def edges_of_lines(lines: DataFrame, sep: str = "\t", header: bool = True) -> DataFrame:
    """``(src, dst)`` from ``(file_name, line_no, line)`` of edge-list files.

    With ``header``, the first line of each file is its header; lines of the
    same file with the same first two fields are dropped wherever they occur.
    So are lines that lack a source or a target.  Headers are looked up by
    file and fields together, so the lines of a large file stay spread out.
    """
    parts = F.split(F.regexp_replace("line", "\r\\z", ""), sep)
    edge = [F.coalesce(F.get(parts, i), F.lit("")).alias(name) for i, name in enumerate(("src", "dst"))]
    edges = lines.select("file_name", *edge).filter("src <> '' and dst <> ''")
    if header:
        start = "line_no.start = 0" if isinstance(lines.schema["line_no"].dataType, T.StructType) else "line_no = 1"
        first = (lines.filter(start).groupBy("file_name").agg(F.min_by("line", "line_no").alias("line"))
                 .select("file_name", *edge))
        edges = edges.join(first, ["file_name", "src", "dst"], "left_anti")
    return edges.select("src", "dst")


def read_edges(spark: SparkSession, path: str, sep: str = r"\s+", header: bool = False) -> DataFrame:
    """Edge lists to ``(src, dst)`` strings; with ``header`` each file starts with a header of its own.

    See ``edges_of_lines`` for the lines that are dropped.
    """
    lines = read_placed_lines(spark, path)
    return edges_of_lines(lines.withColumn("line", F.trim("line")), sep, header)


def read_centers(spark: SparkSession, path: str) -> DataFrame:
    """Centers saved as lines ``cluster_id#x,y`` (one file or a folder of parts)."""
    parts = F.split(F.trim(F.col("value")), "[#,]")
    return (spark.read.text(path)
            .filter(F.trim("value") != "")
            .select(parts[0].cast("int").alias("cluster_id"),
                    parts[1].cast("double").alias("x"),
                    parts[2].cast("double").alias("y")))


def center_lines(centers: DataFrame) -> DataFrame:
    """Centers as ``cluster_id#x,y`` text; doubles print in round-trip form."""
    return centers.select(F.concat_ws("", F.col("cluster_id").cast("string"), F.lit("#"),
                                      F.col("x").cast("string"), F.lit(","),
                                      F.col("y").cast("string")).alias("value"))


def read_json_files(spark: SparkSession, path: str) -> tuple[DataFrame, DataFrame]:
    """``(objects, cut_off)``, both ``(file_name, body)``, from files of flat JSON objects.

    The same as ``json_objects_of_files``, but a large file is read by
    several tasks: it is cut at every ``{``, so a piece runs from behind one opening
    brace to the next and the borders of the tasks' parts can fall anywhere.
    Only the text before a file's first brace is a piece that nothing opens.
    """
    pieces = spark.read.option("lineSep", "{").text(path).select(
        F.col("_metadata.file_name").alias("file_name"), F.col("_metadata.file_path").alias("path"),
        F.col("_metadata.file_block_start").alias("start"), F.col("value").alias("piece"))

    def mark_opened(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        before = None
        for batch in batches:
            if not batch.num_rows:
                continue
            starts, paths = batch["start"].to_numpy(), batch["path"]
            first = np.ones(len(starts), bool)
            first[1:] = (starts[1:] != starts[:-1]) | pc.not_equal(paths[1:], paths[:-1]).to_numpy(zero_copy_only=False)
            first[0] = (paths[0].as_py(), starts[0]) != before
            before = paths[-1].as_py(), starts[-1]
            yield pa.RecordBatch.from_arrays([batch["file_name"], batch["piece"], pa.array(~(first & (starts == 0)))],
                                             names=["file_name", "piece", "opened"])

    marked = pieces.mapInArrow(mark_opened, "file_name string, piece string, opened boolean")
    whole = F.col("opened") & F.col("piece").contains("}")
    objects = marked.filter(whole).select("file_name", F.concat(F.lit("{"), F.substring_index("piece", "}", 1), F.lit("}")).alias("body"))
    # What a piece holds behind its object, or all of it if it has none.
    text = F.concat(F.when(F.col("opened"), "{").otherwise(""), "piece")
    outside = F.split(text, r"\}")
    rest = F.when(whole, F.slice(outside, F.lit(2), F.size(outside))).otherwise(outside)
    cut_off = marked.select("file_name", F.explode(rest).alias("body")).filter(F.col("body").rlike(r"[^\s,\[\]]"))
    return objects, cut_off


def read_json_objects(spark: SparkSession, path: str) -> DataFrame:
    """The objects of ``read_json_files`` as ``(file_name, line_start, body)`` with ``line_start`` NULL."""
    return read_json_files(spark, path)[0].select("file_name", F.lit(None).cast("bigint").alias("line_start"), "body")


def read_whole_files(spark: SparkSession, path: str) -> DataFrame:
    """One row per file of a folder: ``file_name`` (base name) and ``content``.

    For files that fit in a task's memory and whose line positions matter.
    """
    return (spark.read.text(path, wholetext=True)
            .select(F.col("_metadata.file_name").alias("file_name"), F.col("value").alias("content")))


def lines_of_contents(files: DataFrame) -> DataFrame:
    """``(file_name, line_no, line)`` from whole files; lines count from 1 and may keep a carriage return."""
    return (files.select("file_name", F.posexplode(F.split("content", "\n")).alias("at", "line"))
            .select("file_name", (F.col("at") + 1).cast("bigint").alias("line_no"), "line"))


def json_objects_of_files(files: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``(objects, cut_off)``, both ``(file_name, body)``, from whole files of flat JSON objects.

    An object is the text from a ``{`` to the next ``}`` with no brace
    between.  ``cut_off`` has the text outside objects that holds more than
    separators: what is left of objects that lack their end or beginning.
    """
    pieces = (files.withColumn("_pieces", F.split("content", r"\}"))
              .select("file_name", F.size("_pieces").alias("n"), F.posexplode("_pieces").alias("at", "piece"))
              .withColumn("whole", F.col("piece").contains("{") & (F.col("at") < F.col("n") - 1)))
    body = F.substring_index("piece", "{", -1)
    objects = pieces.filter("whole").select("file_name", F.concat(F.lit("{"), body, F.lit("}")).alias("body"))
    outside = F.when(F.col("whole"), F.expr("left(piece, length(piece) - length(substring_index(piece, '{', -1)) - 1)")
                     ).otherwise(F.col("piece"))
    cut_off = pieces.select("file_name", outside.alias("body")).filter(F.col("body").rlike(r"[^\s,\[\]]"))
    return objects, cut_off
