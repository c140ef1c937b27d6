"""Scoring texts with a smoothed two-word model kept in Elias-Fano tries.

The probability of a word after another one is

    (count(previous, word) + room(previous) * p(word)) / (count(previous) + room(previous))

with p(word) from add-one smoothed word counts.  Its numerator belongs to the
word and its denominator to the previous word, so a text's score is a sum of
parts that can be found apart.  Words are dealt out by hash; each group counts
its share of the training texts, builds the trie for its words and scores every
text's occurrences of them.  So no part of the model has to fit one machine.

Very frequent words, of which there can be only so many, are known to every
task.  Their occurrences are dealt out by the word before, as no single group
could hold them.
"""

from __future__ import annotations

import os
import tempfile
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.llm.scratch import Scratch
from tessera.llm.text_arrays import mix, slices, word_hashes

#: Tokens of all texts for which there is one group.
GROUP_TOKENS = 1_500_000
#: Runs of tokens that a group scores at once, about; temporary arrays take up to 200 bytes for each.
SCORED_RUNS = 1 << 18
#: A word is frequent if it makes more than one in so many tokens; there are fewer such words than this.
FREQUENT = 50_000
#: What ``room`` is for a word that isn't frequent, and the share of its count that a frequent one gets besides.
ROOM, ROOM_SHARE = 100.0, 0.3
#: Steps of the stored logarithms in one unit.
STEPS = 1000

_END, _BEGIN = np.uint64(0x9D8A7C6B5E4F3021), np.uint64(0x1F2E3D4C5B6A7988)


class Monotone:
    """A rising sequence of integers: low bits as they are, high bits as counts in unary, on disk and memory-mapped."""

    def __init__(self, values: np.ndarray, folder: str, name: str):
        self.n = len(values)
        top = int(values[-1]) + 1 if self.n else 1
        self.shift = min(32, -(-(top // max(self.n, 1)).bit_length() // 8) * 8)
        kind = {0: np.uint8, 8: np.uint8, 16: np.uint16, 24: np.uint32, 32: np.uint32}[self.shift]
        high = (values >> np.uint64(self.shift)).astype(np.int64)
        bits = np.zeros(self.n + (int(high[-1]) if self.n else 0) + 2, bool)
        bits[high + np.arange(self.n)] = True
        self.low = _mapped((values & np.uint64((1 << self.shift) - 1)).astype(kind), folder, f"{name}-low")
        self.high = _mapped(np.packbits(bits), folder, f"{name}-high")
        self.length = len(bits)

    def find(self, wanted: np.ndarray) -> np.ndarray:
        """Place of the first value not below each wanted one (the successor)."""
        zeros = np.flatnonzero(np.unpackbits(self.high, count=self.length) == 0)
        ends = zeros - np.arange(len(zeros))
        high = np.minimum((wanted >> np.uint64(self.shift)).astype(np.int64), len(ends))
        ends = np.concatenate([[0], ends, [self.n]])
        a, b = ends[high], ends[np.minimum(high + 1, len(ends) - 1)]
        low = (wanted & np.uint64((1 << self.shift) - 1)).astype(np.int64)
        while len(todo := np.flatnonzero(a < b)):
            middle = (a[todo] + b[todo]) // 2
            less = self.low[middle] < low[todo]
            a[todo], b[todo] = np.where(less, middle + 1, a[todo]), np.where(less, b[todo], middle)
        return a

    def get(self, places: np.ndarray) -> np.ndarray:
        ones = np.flatnonzero(np.unpackbits(self.high, count=self.length))
        high = (ones[places] - places).astype(np.uint64)
        return (high << np.uint64(self.shift)) | self.low[places]


def _mapped(values: np.ndarray, folder: str, name: str) -> np.ndarray:
    path = os.path.join(folder, f"{name}.npy")
    np.save(path, values)
    return np.load(path, mmap_mode="r") if len(values) else values


class Trie:
    """Words, and below each the words seen before it with the logarithm of the smoothed numerator.

    A word's contexts are stored relative to it: the word's rank times 2**32
    is added, which makes the whole level one rising sequence.
    """

    def __init__(self, words: np.ndarray, pairs: np.ndarray, logs: np.ndarray, folder: str):
        """``words`` sorted; ``pairs`` sorted, as word rank * 2**32 + context."""
        self.words = Monotone(words >> np.uint64(24), folder, "words")
        self.exact = _mapped(words, folder, "exact")
        self.contexts = Monotone(pairs, folder, "contexts")
        self.logs = _mapped(np.round(logs * STEPS).astype(np.int16), folder, "logs")

    def rank(self, words: np.ndarray) -> np.ndarray:
        """Rank of each word, all of which the trie must hold."""
        at = self.words.find(words >> np.uint64(24))
        while len(other := np.flatnonzero(self.exact[at] != words)):
            at[other] += 1
        return at

    def look_up(self, ranks: np.ndarray, contexts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Whether each context is below its word, and the logarithm stored there."""
        wanted = (ranks.astype(np.uint64) << np.uint64(32)) | contexts
        at = np.minimum(self.contexts.find(wanted), max(self.contexts.n - 1, 0))
        if not self.contexts.n:
            return np.zeros(len(wanted), bool), np.zeros(len(wanted))
        return self.contexts.get(at) == wanted, self.logs[at] / STEPS


def _tokens(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Token hashes with an end for each text, the token before each, and the text of each."""
    words, first = word_hashes(texts)
    tokens = np.insert(words, first[1:], _END)
    text = np.repeat(np.arange(len(texts)), np.diff(first) + 1)
    before = np.concatenate([[_BEGIN], tokens[:-1]]).astype(np.uint64)
    before[before == _END] = _BEGIN
    return tokens, before, text


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches, most=1 << 22):
        words, counts = np.unique(_tokens(batch["text"])[0], return_counts=True)
        yield pa.RecordBatch.from_arrays([pa.array(words.view(np.int64)), pa.array(counts)], ["word", "count"])


class _Frequent:
    """Counts of frequent words, found by hash or by its upper half, as contexts are kept."""

    def __init__(self, words: np.ndarray, counts: np.ndarray):
        order = np.argsort(words)
        self.words, self.counts = words[order], counts[order].astype(float)
        self.halves = self.words >> np.uint64(32)

    def _of(self, table: np.ndarray, wanted: np.ndarray) -> np.ndarray:
        if not len(table):
            return np.zeros(len(wanted))
        at = np.minimum(np.searchsorted(table, wanted), len(table) - 1)
        return np.where(table[at] == wanted, self.counts[at], 0.0)

    def count(self, words: np.ndarray) -> np.ndarray:
        return self._of(self.words, words)

    def room_after(self, contexts: np.ndarray) -> np.ndarray:
        return ROOM + ROOM_SHARE * self._of(self.halves, contexts.astype(np.uint64))


def _pack_ids(ids: pa.Array) -> bytes:
    """All ids, then a byte for each that tells whether it is null."""
    return np.asarray(ids.fill_null(0)).astype(np.int64).tobytes() + np.asarray(ids.is_null()).tobytes()


def _deal(groups: int, frequent: _Frequent):
    """Each slice's tokens by group: runs of one word, with context, text and times; and once its ids."""
    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for number, batch in enumerate(slices(batches)):
            part = (TaskContext.get().partitionId() << 32) + number
            tokens, before, text = _tokens(batch["text"])
            context = (before >> np.uint64(32)).astype(np.uint32)
            text = text * 2 + np.asarray(batch["trains"].cast(pa.int8()))[text]
            key = np.where(frequent.count(tokens) > 0, mix(tokens ^ context), tokens)
            group = ((key >> np.uint64(32)) * np.uint64(groups) >> np.uint64(32)).astype(np.int64)
            order = np.lexsort((text, context, tokens))
            order = order[np.argsort(group[order], kind="stable")]
            columns = [x[order] for x in (group, tokens, context, text)]
            new = np.ones(len(order), bool)
            new[1:] = np.any([x[1:] != x[:-1] for x in columns], 0)
            at = np.flatnonzero(new)
            times = np.diff(np.append(at, len(order)))
            group, tokens, context, text = (x[at] for x in columns)
            cuts = np.searchsorted(group, np.arange(groups + 1))
            rows = []
            for g in np.flatnonzero(np.diff(cuts)):
                a, b = cuts[g], cuts[g + 1]
                runs = np.flatnonzero(np.concatenate([[True], tokens[a + 1: b] != tokens[a: b - 1], [True]]))
                kind = np.uint16 if len(batch) < 1 << 15 else np.uint32
                rows.append((int(g), tokens[a:b][runs[:-1]].tobytes(), np.diff(runs).astype(np.uint32).tobytes(),
                             context[a:b].tobytes(), text[a:b].astype(kind).tobytes(), times[a:b].astype(np.uint32).tobytes()))
            rows.append((part % groups, *[None] * 5))
            columns = [pa.array([r[0] for r in rows], pa.int32()), pa.array([part] * len(rows), pa.int64()),
                       *[pa.array([r[k] for r in rows], pa.binary()) for k in range(1, 6)],
                       pa.array([None] * (len(rows) - 1) + [_pack_ids(batch["doc_id"])], pa.binary())]
            yield pa.RecordBatch.from_arrays(
                columns, ["group", "part", "words", "runs", "contexts", "texts", "times", "ids"])
    return deal


#: Sums of a text, and as what they travel: one column after another, so that they compress well.
_SUMS = {"n_tokens": np.uint32, "n_known": np.uint32, "base": np.float64, "logs": np.float32}
_FOUND = ["part", "texts", "sums", "ids"]


def _score(total: int, vocabulary: int, frequent: _Frequent):
    def score_words(words: np.ndarray, context: np.ndarray, times: np.ndarray, trains: np.ndarray) -> dict[str, np.ndarray]:
        """What each run of tokens adds to its text's sums."""
        if not len(words):
            return {}
        trains = np.where(trains, times, 0)
        held = np.unique(words)
        with tempfile.TemporaryDirectory() as folder:
            rank = np.searchsorted(held, words)
            known = frequent.count(held)
            counts = np.where(known > 0, known, np.bincount(rank, trains, len(held)))
            smooth = (counts + 1) / (total + vocabulary + 1)
            pairs, at = np.unique((rank.astype(np.uint64) << np.uint64(32)) | context, return_inverse=True)
            seen = np.bincount(at, trains, len(pairs))
            pairs, seen = pairs[seen > 0], seen[seen > 0]
            above = (pairs >> np.uint64(32)).astype(np.int64)
            after = frequent.room_after(pairs & np.uint64(0xFFFFFFFF))
            trie = Trie(held, pairs, np.log10(seen + after * smooth[above]), folder)
            rank = trie.rank(words)
            found, logs = trie.look_up(rank, context)
        above = np.where(found, logs, np.log10(frequent.room_after(context) * smooth[rank]))
        count = counts[rank]
        below = np.where(words == _END, 0.0, np.log10(count + ROOM + ROOM_SHARE * frequent.count(words)))
        return {"n_tokens": times, "n_known": times * (count > 0), "base": times * np.log10(count + 1), "logs": times * (above - below)}

    def score(rows: pd.DataFrame) -> pd.DataFrame:
        named = [(part, None, None, ids) for part, ids in zip(rows["part"], rows["ids"]) if ids is not None]
        rows = rows[rows["words"].notna()]
        if not len(rows):
            return pd.DataFrame(named, columns=_FOUND, dtype=object)
        words = np.concatenate([np.repeat(np.frombuffer(w, np.uint64), np.frombuffer(r, np.uint32))
                                for w, r in zip(rows["words"], rows["runs"])])
        context = np.concatenate([np.frombuffer(x, np.uint32) for x in rows["contexts"]])
        times = np.concatenate([np.frombuffer(x, np.uint32) for x in rows["times"]])
        sizes = [len(x) // 4 for x in rows["contexts"]]
        text = np.concatenate([np.frombuffer(x, np.uint16 if len(x) == 2 * n else np.uint32)
                               for x, n in zip(rows["texts"], sizes)]).astype(np.int64)
        part = np.repeat(np.arange(len(rows)), sizes)
        texts, to = np.unique((part << 32) | text // 2, return_inverse=True)
        trains = text % 2 == 1
        del part, text
        sums = {c: np.zeros(len(texts)) for c in _SUMS}
        # All runs of a word are scored together.
        parts = len(words) // SCORED_RUNS + 1
        turn = ((mix(words) >> np.uint64(32)) * np.uint64(parts) >> np.uint64(32)).astype(np.uint16)
        for k in range(parts):
            some = np.flatnonzero(turn == k)
            for c, x in score_words(words[some], context[some], times[some].astype(np.int64), trains[some]).items():
                sums[c] += np.bincount(to[some], x, len(texts))
        cuts = np.searchsorted(texts >> 32, np.arange(len(rows) + 1))
        numbers = (texts & 0xFFFFFFFF).astype(np.uint32)
        pack = lambda a, b: b"".join(sums[c][a:b].astype(kind).tobytes() for c, kind in _SUMS.items())
        table = [(part, numbers[a:b].tobytes(), pack(a, b), None) for part, a, b in zip(rows["part"], cuts, cuts[1:])]
        return pd.DataFrame(table + named, columns=_FOUND, dtype=object)
    return score


def _add_up(rows: pd.DataFrame) -> pd.DataFrame:
    """Sums of all texts of one slice, from what each group found for them."""
    packed = next(x for x in rows["ids"] if x is not None)
    n = len(packed) // 9
    ids = pd.array(np.frombuffer(packed, np.int64, n).copy(), "Int64")
    ids[np.frombuffer(packed, bool, n, 8 * n)] = pd.NA
    sums = {c: np.zeros(n) for c in _SUMS}
    for texts, found in zip(rows["texts"], rows["sums"]):
        at, start = np.frombuffer(texts or b"", np.uint32), 0
        for c, kind in _SUMS.items():
            sums[c][at] += np.frombuffer(found or b"", kind, len(at), start) if len(at) else 0
            start += len(at) * np.dtype(kind).itemsize
    return pd.DataFrame({"doc_id": ids, **sums})


def score_texts(docs: DataFrame, trains: Column) -> DataFrame:
    """Log10 probabilities of all texts under a model of those where ``trains`` is true.

    ``docs`` has ``doc_id`` and ``text``; other columns matter only to
    ``trains``.  A row for each input row: ``doc_id``, ``n_tokens`` (words and
    one end), ``n_known`` (seen in training), ``train_tokens``, ``base_score``
    (add-one smoothed single words) and ``score`` (the two-word model).
    Null texts are empty: they have an end only.  Without training texts all tokens are unknown.
    """
    scratch = Scratch(docs.sparkSession, "ngrams")
    slim = docs.select("doc_id", "text", F.coalesce(trains, F.lit(False)).alias("trains"))
    words = scratch.save(slim.where("trains").select("text").mapInArrow(_count, "word long, count long")
                         .groupBy("word").agg(F.sum("count").alias("count")))
    known = words.agg(F.coalesce(F.sum("count"), F.lit(0)), F.count("*")).first()
    texts = words.where(F.col("word") == int(_END.astype(np.int64))).select("count").first()
    total, vocabulary, ends = known[0], known[1], texts[0] if texts else 0
    often = words.where(F.col("count") > total / FREQUENT).toPandas()
    frequent = _Frequent(often["word"].to_numpy(np.int64).view(np.uint64), often["count"].to_numpy())
    groups = total // GROUP_TOKENS + 1
    parts = (slim.mapInArrow(_deal(groups, frequent), "group int, part long, words binary, runs binary, contexts binary, "
                                                      "texts binary, times binary, ids binary")
             .groupBy("group").applyInPandas(_score(total, vocabulary, frequent), "part long, texts binary, sums binary, ids binary"))
    sums = parts.groupBy("part").applyInPandas(_add_up, "doc_id long, n_tokens double, n_known double, base double, logs double")
    return sums.select(
        "doc_id", F.col("n_tokens").cast("long").alias("n_tokens"), F.col("n_known").cast("long").alias("n_known"), F.lit(total).cast("long").alias("train_tokens"),
        (F.col("base") - F.col("n_tokens") * float(np.log10(total + vocabulary + 1))).alias("base_score"),
        (F.col("logs") - float(np.log10(ends + ROOM))).alias("score"))
