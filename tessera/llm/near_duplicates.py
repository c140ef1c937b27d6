"""Groups of documents whose word shingles overlap: a Jaccard join over grouped prefixes.

If two sets reach the wanted similarity, the rarest shingles of one meet the
rarest shingles of the other: with ``n`` shingles it is enough to look at the
``n - ceil(similarity * n) + 1`` rarest, the prefix.

1. Documents with equal shingle sets collapse into one set.
2. Most sets have no partner at all.  In the order of the shingles' hashes, a
   slightly longer prefix must hold several shingles that other sets have too;
   the sets that miss this leave before any further work.
3. Over the remaining sets the shingles are counted, and the prefixes are
   taken rarest first.  Sets of one size and one prefix form a group.
4. Groups that share prefix shingles are gathered, in blocks of bounded size,
   and joined there: group pairs are filtered by size and prefix, then their
   members are compared exactly.
5. The links found give the components.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tessera.llm.bit_maps import maybe_among
from tessera.llm.components import connected_components
from tessera.llm.scratch import Scratch
from tessera.llm.text_arrays import mix, shingle_sets, slices

#: Sets compared in one task; larger gatherings are compared block by block.
BLOCK_SETS = 2000
#: Members of other components compared with a set at once.
_STEP = 64


def _set_ids(sets: list[np.ndarray]) -> np.ndarray:
    """A hash of each whole set."""
    return np.array([np.bitwise_xor.reduce(mix(s + np.uint64(len(s)))) if len(s) else 0 for s in sets],
                    np.uint64).view(np.int64)


def _lists(arrays: list[np.ndarray]) -> pa.Array:
    flat = np.concatenate([*arrays, np.empty(0, np.uint64)]).view(np.int64)
    return pa.ListArray.from_arrays(np.cumsum([0, *map(len, arrays)]).astype(np.int32), pa.array(flat))


def _looked_at(n: int, percent: int) -> int:
    """How many shingles, in the order of their hashes, hold the first n // 20 that a set shares with a partner.

    The partner may be larger by 100 / percent, and so need a few more.
    """
    return n - -(-n * percent // 100) + max(1, 100 * n // percent // 20)


def _read_sets(size: int, percent: int):
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            sets = shingle_sets(batch["text"], size)
            first = [s[: _looked_at(len(s), percent)] for s in sets]
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], batch["text_id"], pa.array(list(map(len, sets)), pa.int64()), pa.array(_set_ids(sets)),
                 _lists(first)], ["doc_id", "text_id", "n_shingles", "set_id", "first"])
    return read


def _read_whole_sets(size: int):
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            sets = shingle_sets(batch["text"], size)
            yield pa.RecordBatch.from_arrays([pa.array(_set_ids(sets)), _lists(sets)], ["set_id", "shingles"])
    return read


class _Forest:
    """Which of the sets in a task are already known to be connected."""

    def __init__(self, n: int):
        self.parent = np.arange(n)

    def roots(self, nodes: np.ndarray) -> np.ndarray:
        found = self.parent[nodes]
        while True:
            above = self.parent[found]
            if (above == found).all():
                self.parent[nodes] = found
                return found
            found = above

    def join(self, a: int, b: int) -> None:
        ra, rb = self.roots(np.array([a, b]))
        self.parent[max(ra, rb)] = min(ra, rb)


def join_block(sets: list[np.ndarray], groups: list[tuple], sides: np.ndarray, percent: int) -> list[tuple[int, int]]:
    """Links that connect all sets of a block which reach the similarity.

    ``groups`` holds each set's (size, prefix).  Pairs that earlier links
    connect already are left out, so the links are fewer than the sets.
    With two ``sides``, only pairs across them are compared.
    """
    bounds = np.cumsum([0, *map(len, sets)])
    tokens, flat = np.unique(np.concatenate(sets), return_inverse=True)
    marked, forest, links = np.zeros(len(tokens), bool), _Forest(len(sets)), []
    members: dict[tuple, list[int]] = {}
    for i, group in enumerate(groups):
        members.setdefault(group, []).append(i)
    by_size = sorted(members, key=lambda g: g[0])
    index: dict[int, list[int]] = {}
    two = sides.min() != sides.max()
    for g, group in enumerate(by_size):
        size, prefix = group
        near = np.unique(np.array([x for t in prefix for x in index.get(t, ())], np.int64))
        near = [x for x in near if 100 * by_size[x][0] >= percent * size]
        others = np.array([m for x in near for m in members[by_size[x]]], np.int64)
        for k, i in enumerate(members[group]):
            left = np.concatenate([others, np.array(members[group][:k], np.int64)])
            left = left[sides[left] != sides[i]] if two else left
            marked[mine := flat[bounds[i]: bounds[i + 1]]] = True
            while len(left := left[forest.roots(left) != forest.roots(np.array([i]))]):
                some, left = left[:_STEP], left[_STEP:]
                sizes = bounds[some + 1] - bounds[some]
                at = np.repeat(bounds[some] - np.cumsum(sizes) + sizes, sizes) + np.arange(sizes.sum())
                both = np.add.reduceat(marked[flat[at]].astype(np.int64), np.cumsum(sizes) - sizes)
                for j in some[100 * both >= percent * (len(mine) + sizes - both)]:
                    if (r := forest.roots(np.array([i, j])))[0] != r[1]:
                        forest.join(i, j)
                        links.append((i, int(j)))
            marked[mine] = False
        for t in prefix:
            index.setdefault(t, []).append(g)
    return links


def _join_blocks(percent: int):
    def join(rows: pd.DataFrame) -> pd.DataFrame:
        ids = rows["set_id"].to_numpy()
        groups = [(len(s), tuple(p)) for s, p in zip(rows["shingles"], rows["prefix"])]
        links = join_block(list(rows["shingles"]), groups, rows["block"].to_numpy(), percent)
        return pd.DataFrame({"a": [ids[a] for a, _ in links], "b": [ids[b] for _, b in links]}, dtype="int64")
    return join


def _with_partners(sets: DataFrame, percent: int) -> DataFrame:
    """Step 2: the sets whose first shingles by hash meet enough of other sets'.

    A shingle of two sets counts only if their sizes allow the similarity.
    The shingles travel once.  One that every set holds is still a small part
    of all rows, since a set gives a row for each of its first shingles.
    """
    same = Window.partitionBy("shingle")
    met = (sets.select("set_id", F.col("set.n_shingles").alias("n"), F.explode("set.first").alias("shingle"))
           .select("set_id", "n", F.count("*").over(same).alias("held"), (F.sum("n").over(same) - F.col("n")).alias("other"))
           .where((F.col("held") > 2) | (F.col("held") == 2)
                  & (F.greatest("n", "other") * percent <= F.least("n", "other") * 100))
           .groupBy("set_id").count())
    needed = F.greatest(F.lit(1), F.floor(F.col("set.n_shingles") / 20))
    return sets.join(met, "set_id").where(F.col("count") >= needed).select("set_id", "set")


def _whole_sets(docs: DataFrame, chosen: DataFrame, size: int) -> DataFrame:
    """``(set_id, shingles)`` of the chosen sets, each read from the one document chosen for it.

    Texts stay where they are: the bit map lets few others through, and those leave as sets.
    """
    return (maybe_among(docs, chosen, "doc_id", "text_id").mapInArrow(_read_whole_sets(size), "set_id long, shingles array<long>")
            .join(chosen.select("set_id"), "set_id", "left_semi").dropDuplicates(["set_id"]))


def _prefixes(whole: DataFrame, percent: int) -> DataFrame:
    """Step 3: ``(set_id, prefix)``, rarest first, without shingles that no other set has.

    A prefix holds marks: the shingle's count above 48 bits of its hash, so they sort by rarity.
    Should two shingles get one mark, their sets are compared for nothing.
    """
    mark = F.shiftleft(F.least("count", F.lit(2**15 - 1)), 48).bitwiseOR(F.shiftrightunsigned("shingle", 16))
    ranked = (whole.select("set_id", F.size("shingles").alias("n"), F.explode("shingles").alias("shingle"))
              .withColumn("count", F.count("*").over(Window.partitionBy("shingle"))).where("count > 1")
              .groupBy("set_id", "n").agg(F.sort_array(F.collect_list(mark)).alias("common")))
    length = F.expr(f"n - ceil(n * {percent} / 100) + 1 - (n - size(common))").cast("int")
    return ranked.where(length > 0).select("set_id", F.slice("common", F.lit(1), length).alias("prefix"))


def near_duplicates(docs: DataFrame, shingle_words: int = 5, percent: int = 80) -> DataFrame:
    """Component of every document under links of shingle-set similarity.

    Two documents link if the Jaccard similarity of their sets of distinct
    ``shingle_words``-word shingles is ``percent`` / 100 or more; ``docs`` has
    ``doc_id`` and ``text``, other columns don't matter.  The result has a row
    for each input row: ``doc_id``, ``text_id`` (``xxhash64`` of the text),
    ``n_shingles``, ``component_id`` (smallest doc_id that links reach) and ``keep``, which is true for one document of
    each component.  Texts shorter than a shingle count as one shingle.
    Null, empty and blank texts have none, link with nothing and are kept.
    Rows repeated whole get equal answers.  A document without an id is kept
    only if its component has none with one.
    """
    scratch = Scratch(docs.sparkSession, "near-duplicates")
    slim = docs.select("doc_id", F.xxhash64("text").alias("text_id"), "text")
    read = scratch.save(slim.mapInArrow(
        _read_sets(shingle_words, percent),
        "doc_id long, text_id long, n_shingles long, set_id long, first array<long>"))
    rows = scratch.save(read.drop("first"))
    # One column, so that all uses need the same columns and share one shuffle.
    sets = read.where("n_shingles > 0 and set_id is not null").groupBy("set_id").agg(
        F.min(F.struct("doc_id", "text_id", "n_shingles", "first")).alias("set"))
    likely = scratch.save(_with_partners(sets, percent))
    scratch.drop(read)
    for _ in range(2):  # sets that only met sets which have left
        before, likely = likely, scratch.save(_with_partners(likely, percent))
        scratch.drop(before)
    chosen = scratch.save(likely.select("set_id", "set.doc_id", "set.text_id"))
    scratch.drop(likely)
    whole = scratch.save(_whole_sets(slim, chosen, shingle_words))
    prefixes = scratch.save(_prefixes(whole, percent))
    shared = prefixes.select("set_id", F.explode("prefix").alias("shingle"))
    least = shared.groupBy("shingle").agg(F.min("set_id").alias("least"))
    gathered = connected_components(shared.join(least, "shingle").select("set_id", "least"), scratch)
    blocks = gathered.groupBy("component").agg(F.ceil(F.count("*") / BLOCK_SETS).cast("int").alias("blocks"))
    placed = (gathered.join(blocks, "component").withColumnRenamed("node", "set_id")
              .withColumn("block", F.pmod(F.xxhash64("set_id"), "blocks").cast("int"))
              .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
              .select("set_id", "component", "block", F.least("block", "other").alias("low"),
                      F.greatest("block", "other").alias("high")))
    links = (placed.join(prefixes, "set_id").join(whole, "set_id").groupBy("component", "low", "high")
             .applyInPandas(_join_blocks(percent), "a long, b long"))
    labels = connected_components(links, scratch)
    named = (rows.join(labels.withColumnRenamed("node", "set_id"), "set_id", "left")
             .withColumn("component", F.when(F.col("n_shingles") > 0, F.coalesce("component", "set_id"))))
    first = named.where("component is not null").groupBy("component").agg(
        F.min(F.struct(F.col("doc_id").isNull().alias("nameless"), "doc_id", "text_id")).alias("chosen"))
    return named.join(first, "component", "left").select(
        "doc_id", "text_id", "n_shingles", F.coalesce("chosen.doc_id", "doc_id").alias("component_id"),
        F.when(F.col("chosen").isNull(), True).otherwise(
            F.col("chosen.doc_id").eqNullSafe(F.col("doc_id")) & (F.col("chosen.text_id") == F.col("text_id")))
        .alias("keep"))
