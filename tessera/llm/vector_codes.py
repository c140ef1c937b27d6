"""Vector codes: each part of a vector is replaced by the nearest of a few entries.

The entries of every part position are learned by ball k-means.  The parts
held by an entry form a ball around it.  Only entries closer to it than
twice the ball's radius can take a part away; parts within half the distance
to the nearest of those form a stable core and are not compared at all, and
each of the others is compared only with the entries within twice its own
distance, a ring that grows outwards.  All sums and distances are whole
numbers, so results don't depend on how rows are dealt out.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.llm.scratch import Scratch

#: Components are kept as whole multiples of 1 / SCALE and end at this many of them, so that squares fit in 64 bits.
SCALE = 256
LARGEST = 1 << 26
#: Vectors handled at once.
ROWS = 8192


class Codebooks:
    """``entries`` is an array (parts, entries, components of a part) of whole numbers."""

    def __init__(self, entries: np.ndarray):
        self.entries = entries
        between = ((entries[:, :, None, :] - entries[:, None, :, :]) ** 2).sum(-1)
        self.order = np.argsort(between, axis=2, kind="stable")
        self.between = np.take_along_axis(between, self.order, axis=2)

    def nearest(self, parts: np.ndarray, position: int) -> tuple[np.ndarray, np.ndarray, int]:
        """Entry and squared distance of each part, by comparing it with all entries, and the number of comparisons."""
        entries = self.entries[position]
        apart = (entries ** 2).sum(1) - 2 * parts @ entries.T
        best = apart.argmin(1)
        return best, apart[np.arange(len(parts)), best] + (parts ** 2).sum(1), apart.size

    def nearest_from(self, parts: np.ndarray, position: int, held: np.ndarray) -> tuple[np.ndarray, np.ndarray, int]:
        """The same from the entries that hold the parts so far, and the number of comparisons."""
        entries = self.entries[position]
        best, least, compared = held.copy(), ((parts - entries[held]) ** 2).sum(1), len(parts)
        order = np.argsort(held, kind="stable")
        for ball in np.split(order, np.flatnonzero(np.diff(held[order])) + 1) if len(parts) else ():
            at = held[ball[0]]
            own = least[ball]
            # Distances are squared: half of one is a quarter here.  Equal ones count, as the first of equally near entries wins.
            around, far = self.order[position, at], self.between[position, at]
            for k in range(np.searchsorted(far, 4 * own.max(), side="right")):
                if around[k] == at:
                    continue
                ring = ball[far[k] <= 4 * own]
                if not len(ring):
                    break
                apart = ((parts[ring] - entries[around[k]]) ** 2).sum(1)
                compared += len(ring)
                closer = (apart < least[ring]) | (apart == least[ring]) & (around[k] < best[ring])
                best[ring[closer]], least[ring[closer]] = around[k], apart[closer]
        return best, least, compared


def _parts(vectors: pa.ListArray, n_parts: int) -> np.ndarray:
    """Vectors of equal length cut into equal parts, (rows, parts, components); zeros fill the last ones."""
    values = vectors.flatten().to_numpy().astype(np.int64).reshape(len(vectors), -1)
    return np.pad(values, ((0, 0), (0, -values.shape[1] % n_parts))).reshape(len(vectors), n_parts, -1)


def whole_numbers(vectors: DataFrame) -> DataFrame:
    """``vectors (vec_id, label, embedding)`` with ``vector``, its components rounded down to multiples of 1 / ``SCALE``.

    Vectors that are null or empty or hold null, infinite or undefined components are left out.
    """
    def convert(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            given = batch["embedding"]
            sizes = given.value_lengths().fill_null(0).to_numpy()
            values = given.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
            row = np.repeat(np.arange(len(sizes)), sizes)
            usable = sizes > 0
            usable[row[~np.isfinite(values)]] = False
            numbers = np.floor(np.clip(values[usable[row]], -LARGEST / SCALE, LARGEST / SCALE) * SCALE).astype(np.int32)
            ends = np.concatenate([[0], np.cumsum(sizes[usable])]).astype(np.int32)
            kept = batch.filter(pa.array(usable))
            yield pa.RecordBatch.from_arrays([kept["vec_id"], kept["label"], pa.ListArray.from_arrays(ends, pa.array(numbers))],
                                             names=["vec_id", "label", "vector"])

    kinds = dict(vectors.dtypes)
    return vectors.select("vec_id", "label", "embedding").mapInArrow(
        convert, f"vec_id {kinds['vec_id']}, label {kinds['label']}, vector array<int>")


def _assign(vectors: DataFrame, books: Codebooks, n_parts: int) -> DataFrame:
    """Each row again with the entry nearest to each part as ``code``, one byte a part, and ``error``.

    A ``code`` from an earlier round tells where to begin.
    """
    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for start in range(0, whole.num_rows, ROWS):
                batch = whole.slice(start, ROWS)
                parts = _parts(batch["vector"], n_parts)
                codes, errors = np.empty(parts.shape[:2], np.uint8), np.zeros(len(parts), np.int64)
                before = None
                if not batch["code"].null_count:
                    before = np.frombuffer(b"".join(batch["code"].to_pylist()), np.uint8).reshape(codes.shape).astype(np.int64)
                for p in range(n_parts):
                    codes[:, p], error, _ = (books.nearest(parts[:, p], p) if before is None
                                             else books.nearest_from(parts[:, p], p, before[:, p]))
                    errors += error
                yield pa.RecordBatch.from_arrays(
                    [batch["vec_id"], batch["label"], batch["vector"], pa.array([c.tobytes() for c in codes], pa.binary()), pa.array(errors)],
                    names=["vec_id", "label", "vector", "code", "error"])

    kinds = dict(vectors.dtypes)
    return vectors.mapInArrow(assign, f"vec_id {kinds['vec_id']}, label {kinds['label']}, vector array<int>, code binary, error long")


def _means(assigned: DataFrame, books: Codebooks) -> Codebooks:
    """Entries moved to the mean of their parts, rounded down; those without parts stay.

    Every task sums up its own parts, so what is shuffled and collected is as
    large as the codebooks, whatever the number of vectors is.
    """
    n_parts, n_entries, width = shape = books.entries.shape

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums, counts = np.zeros(shape, np.int64), np.zeros(shape[:2], np.int64)
        for batch in batches:
            parts = _parts(batch["vector"], n_parts)
            codes = np.frombuffer(b"".join(batch["code"].to_pylist()), np.uint8).reshape(parts.shape[:2])
            for p in range(n_parts):
                np.add.at(sums[p], codes[:, p], parts[:, p])
                counts[p] += np.bincount(codes[:, p], minlength=n_entries)
        place = np.flatnonzero(np.repeat(counts.ravel() > 0, width))
        yield pa.RecordBatch.from_arrays([pa.array(place), pa.array(sums.ravel()[place]), pa.array(np.repeat(counts.ravel(), width)[place])],
                                         names=["place", "total", "n"])

    moved = books.entries.copy()
    for r in (assigned.select("vector", "code").mapInArrow(add_up, "place long, total long, n long")
              .groupBy("place").agg(F.sum("total").alias("total"), F.sum("n").alias("n")).collect()):
        moved.flat[r["place"]] = r["total"] // r["n"]
    return Codebooks(moved)


def compress_vectors(vectors: DataFrame, n_parts: int = 16, n_entries: int = 64, rounds: int = 2) -> tuple[DataFrame, Codebooks]:
    """Codes of ``vectors (vec_id, label, embedding)`` and the codebooks that they refer to.

    The codebooks start as the parts of the ``n_entries`` (256 at most)
    smallest ``vec_id``, then are improved in ``rounds``.  The table has
    ``vec_id``, ``label``, ``code`` (one byte a part, an entry's index) and
    ``error``, the squared distance to the entries in whole numbers.  Equally
    near entries go by index.

    Vectors that are null or empty or hold null or non-finite components are
    left out, and so are those that differ in length from most.  Zeros fill
    up vectors whose length isn't a multiple of ``n_parts``.  Repeated rows
    stay, also among the first entries.  Larger components than ``LARGEST /
    SCALE`` count as that.  Without vectors the table and the codebooks are empty.
    """
    scratch = Scratch(vectors.sparkSession, "vector-codes")
    numbers = scratch.save(whole_numbers(vectors))
    length = numbers.groupBy(F.size("vector").alias("length")).count().orderBy(F.desc("count"), F.desc("length")).first()
    numbers = numbers.where(F.size("vector") == (length["length"] if length else 0)).withColumn("code", F.lit(None).cast("binary"))
    first = numbers.select("vec_id", "vector").orderBy(F.asc_nulls_last("vec_id"), "vector").limit(n_entries).collect()
    start = _parts(pa.array([r["vector"] for r in first], pa.list_(pa.int32())), n_parts) if first else np.empty((0, n_parts, 1), np.int64)
    books = Codebooks(np.ascontiguousarray(start.transpose(1, 0, 2)))
    for _ in range(rounds):
        assigned = scratch.save(_assign(numbers, books, n_parts))
        books = _means(assigned, books)
        scratch.drop(numbers)
        numbers = assigned.drop("error")
    return scratch.save(_assign(numbers, books, n_parts).drop("vector")), books


def with_label_error(coded: DataFrame) -> DataFrame:
    """``compress_vectors``' table with ``label_error``, the error of all rows of the same label; null is one too."""
    scratch = Scratch(coded.sparkSession, "label-errors")
    sums = scratch.save(coded.groupBy("label").agg(F.sum("error").alias("label_error")))
    return coded.alias("v").join(sums.alias("s"), F.expr("v.label <=> s.label")).select("v.*", "label_error")
