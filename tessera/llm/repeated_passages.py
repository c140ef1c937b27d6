"""Cutting passages that an earlier document holds already, by sorting suffixes.

A passage is found through every string of ``LENGTH`` bytes in it.  Strings
that are equal hold the same *anchor*, the short string in them of the lowest
hash, so they meet in one group when text is dealt out by anchors: neighboring
strings with the same anchor travel as one piece of text.

No group may grow with the number of copies of a text or a phrase, so a sample
of the documents tells beforehand what is common:

* Of a common string, the sample knows a document that holds it.  In all later
  documents it is a repeat and needn't travel; the few earlier ones decide
  which is the first.
* A common short string is no anchor.  Where all are common, a longer one is
  taken, in the end the whole string.

The sample only saves work: whatever it holds, the result is the same.  In a
group,

* equal pieces collapse into the earliest one,
* suffixes whose first ``LENGTH`` bytes have no equal hash beside them leave,
* the others are merge-sorted.  Two suffixes are compared through prefix
  hashes: a binary search gives the length of their common start, and the
  byte after it decides.  Neighbors in that order that agree in ``LENGTH``
  bytes, checked byte by byte, are repeats.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.llm.text_arrays import _BYTE, mix, prefix_hashes, row_hashes, slices, span_hashes, text_bytes

LENGTH = 50
#: Bytes of an anchor, and of those taken instead where all shorter ones are common.
_ANCHORS = (8, 24, LENGTH)
#: Bytes of all texts for which there is one group.
GROUP_BYTES = 3 << 20
#: Parts of a group that are sorted one after another; temporary arrays take about fifty times the text of one.
PARTS = 8
#: Text bytes whose anchors are found at once, and those whose pieces are packed together.
#: The more are packed, the fewer and the smaller the blocks are that a group gets.
SLICE_BYTES, PACK_BYTES = 1 << 20, 1 << 24
#: Share of the documents in the sample, and how often it must hold a string or an anchor that counts as common.
SAMPLE = 1 / 1024
COMMON_STRING, COMMON_ANCHOR = 8, 32

_NONE = np.uint64(2**64 - 1)
#: A run of repeated bytes in a text, and the hash of what it holds.
_SPAN = np.dtype([("begin", np.int64), ("held", np.int64), ("size", np.int32)])


class Lookup:
    """Finds known hashes among many others; a table of their first bits rules most others out."""

    def __init__(self, known: np.ndarray):
        bits = min(22, max(16, len(known).bit_length() + 8))
        self.known, self.shift = known, np.uint64(64 - bits)
        self.table = np.zeros(1 << bits, bool)
        self.table[known >> self.shift] = True

    def find(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Places in ``hashes`` that hold a known one, and its place among the known."""
        if not len(self.known):
            return np.empty(0, np.int64), np.empty(0, np.int64)
        some = np.flatnonzero(self.table[(hashes >> self.shift).view(np.int64)])
        at = np.searchsorted(self.known, hashes[some])
        same = self.known[np.minimum(at, len(self.known) - 1)] == hashes[some]
        return some[same], at[same]


class Common(NamedTuple):
    """Sorted hashes of common anchors by length, and of common strings with their first half's hash and a holder."""

    anchors: dict[int, np.ndarray]
    strings: np.ndarray
    halves: np.ndarray
    docs: np.ndarray


def _owners(offsets: np.ndarray) -> np.ndarray:
    """For each byte the text or piece that holds it."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def _hashes(sums: np.ndarray, width: int) -> np.ndarray:
    """Hashes of all strings of ``width`` bytes."""
    return mix(row_hashes(sums, width))


def _halves(sums: np.ndarray, starts: np.ndarray) -> np.ndarray:
    return span_hashes(sums, starts, starts + LENGTH // 2)


def _count_strings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches):
        data, offsets = text_bytes(batch["text"])
        ids = np.asarray(batch["doc_id"].fill_null(np.iinfo(np.int64).min))
        sums = prefix_hashes(_BYTE[data])
        for width in _ANCHORS:
            hashes = _hashes(sums, width)
            text = _owners(offsets)[: len(hashes)]
            whole = np.flatnonzero(np.arange(len(hashes)) + width <= offsets[text + 1])
            whole = whole[np.lexsort((ids[text[whole]], hashes[whole]))]
            first = np.flatnonzero(np.concatenate([[True], hashes[whole][1:] != hashes[whole][:-1]])[: len(whole)])
            at = whole[first]
            half = _halves(sums, at) if width == LENGTH else np.zeros(len(at), np.uint64)
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.full(len(at), width, np.int32)), pa.array(hashes[at].view(np.int64)), pa.array(half.view(np.int64)),
                 pa.array(ids[text[at]]), pa.array(np.diff(np.append(first, len(whole))))],
                ["width", "hash", "half", "doc_id", "count"])


def find_common(docs: DataFrame) -> Common:
    """What a sample of ``docs`` holds often."""
    least = F.when(F.col("width") == LENGTH, COMMON_STRING).otherwise(COMMON_ANCHOR)
    table = (docs.sample(SAMPLE, seed=8).mapInArrow(_count_strings, "width int, hash long, half long, doc_id long, count long")
             .groupBy("width", "hash", "half").agg(F.sum("count").alias("count"), F.min("doc_id").alias("doc_id"))
             .where(F.col("count") >= least).drop("count").toArrow())
    width, hashes, halves, ids = (table[c].to_numpy() for c in ("width", "hash", "half", "doc_id"))
    hashes = hashes.astype(np.int64).view(np.uint64)
    strings = np.flatnonzero(width == LENGTH)
    strings = strings[np.argsort(hashes[strings])]
    return Common({w: np.sort(hashes[width == w]) for w in _ANCHORS[:-1]}, hashes[strings],
                  halves[strings].astype(np.int64).view(np.uint64), ids[strings].astype(np.int64))


def _known_repeats(sums: np.ndarray, common: Common, lookup: Lookup) -> tuple[np.ndarray, np.ndarray]:
    """Starts of common strings, and the document that is known to hold each."""
    if not len(common.strings):
        return np.empty(0, np.int64), np.empty(0, np.int64)
    starts, at = lookup.find(_hashes(sums, LENGTH))
    same = _halves(sums, starts) == common.halves[at]
    return starts[same], common.docs[at[same]]


def common_start(sums: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Length of the common start of suffixes ``a`` and ``b``, up to ``LENGTH``, by binary search on prefix hashes."""
    low = np.where(span_hashes(sums, a, a + LENGTH) == span_hashes(sums, b, b + LENGTH), LENGTH, 0)
    open_ = np.flatnonzero(low == 0)
    high = np.full(len(open_), LENGTH - 1)
    found = np.zeros(len(open_), np.int64)
    a, b = a[open_], b[open_]
    while (found < high).any():
        middle = (found + high + 1) // 2
        same = span_hashes(sums, a, a + middle) == span_hashes(sums, b, b + middle)
        found, high = np.where(same, middle, found), np.where(same, high, middle - 1)
    low[open_] = found
    return low


def _before(data: np.ndarray, sums: np.ndarray, a: np.ndarray, b: np.ndarray, or_equal: np.ndarray) -> np.ndarray:
    same = common_start(sums, a, b)
    next_ = np.minimum(same, LENGTH - 1)
    return np.where(same == LENGTH, or_equal, data[a + next_] < data[b + next_])


def sort_suffixes(data: np.ndarray, sums: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """``starts`` in the order of the first ``LENGTH`` bytes from there.

    Blocks that agree in eight bytes are merge-sorted, all blocks at once: at
    each level every suffix finds its place in the neighboring run.
    """
    head = np.zeros(len(starts), np.uint64)
    for k in range(8):
        head = (head << np.uint64(8)) | data[starts + k]
    order = np.argsort(head, kind="stable")
    starts, head = starts[order], head[order]
    new = np.flatnonzero(np.concatenate([[True], head[1:] != head[:-1]]))
    sizes = np.diff(np.append(new, len(starts)))
    begin, size = np.repeat(new, sizes), np.repeat(sizes, sizes)
    run = 1
    while run < sizes.max(initial=0):
        at = np.flatnonzero(size > run)
        place = at - begin[at]
        mine = place // run
        other = begin[at] + (mine ^ 1) * run
        low, high = np.zeros(len(at), np.int64), np.clip(begin[at] + size[at] - other, 0, run)
        left = mine % 2 == 0
        while len(todo := np.flatnonzero(low < high)):
            middle = (low[todo] + high[todo]) // 2
            goes = _before(data, sums, starts[other[todo] + middle], starts[at[todo]], ~left[todo])
            low[todo], high[todo] = np.where(goes, middle + 1, low[todo]), np.where(goes, high[todo], middle)
        to = begin[at] + (mine // 2) * 2 * run + place % run + low
        starts[to] = starts[at].copy()
        run *= 2
    return starts


def _lowest(hashes: np.ndarray, span: int) -> np.ndarray:
    """Lowest of each ``span`` hashes in a row, from windows that double in length."""
    lowest, width, count = hashes, 1, len(hashes) - span + 1
    while 2 * width <= span:
        lowest, width = np.minimum(lowest[:-width], lowest[width:]), 2 * width
    return np.minimum(lowest[:count], lowest[span - width: span - width + count])


def _anchors(sums: np.ndarray, lookups: dict[int, Lookup]) -> np.ndarray:
    """Anchor hash of every string of ``LENGTH`` bytes."""
    anchors = np.full(len(sums) - LENGTH, _NONE)
    for width in _ANCHORS:
        hashes = _hashes(sums, width)
        if width in lookups:
            hashes[lookups[width].find(hashes)[0]] = _NONE
        anchors = np.where(anchors == _NONE, _lowest(hashes, LENGTH - width + 1), anchors)
        if not (anchors == _NONE).any():
            break
    return anchors


def _pieces(data: np.ndarray, offsets: np.ndarray, docs: np.ndarray, common: Common,
            lookups: dict[int, Lookup]) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Text, start, end and anchor hash of each piece: strings of ``LENGTH`` bytes in a row with one anchor.

    Strings that are known to be repeats are in none.
    """
    if len(data) < LENGTH:
        none = np.empty(0, np.int64)
        return none, none, none, none.astype(np.uint64)
    sums = prefix_hashes(_BYTE[data])
    lowest = _anchors(sums, {w: lookups[w] for w in common.anchors})
    open_ = np.ones(len(lowest), bool)
    for a, b in zip(offsets[:-1].tolist(), offsets[1:].tolist()):
        open_[max(a, b - LENGTH + 1): b] = False
    starts, holders = _known_repeats(sums, common, lookups[LENGTH])
    open_[starts[docs[np.searchsorted(offsets, starts, "right") - 1] > holders]] = False
    # The last strings of a text reach into the next and aren't open, so no piece holds two texts.
    new = np.ones(len(lowest) + 1, bool)
    np.not_equal(lowest[1:], lowest[:-1], out=new[1:-1])
    new[1:-1] |= ~open_[:-1]
    first = np.flatnonzero(open_ & new[:-1])
    new[1:-1] |= ~open_[1:]
    last = np.flatnonzero(open_ & new[1:])
    text = np.searchsorted(offsets, first, "right") - 1
    # Anchors are the lowest of many hashes; mixed again, they spread evenly over the groups.
    return text, first, last + LENGTH, mix(lowest[first] + np.uint64(1))


def _gather(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """The bytes of all spans, one after another."""
    sizes = ends - starts
    return data[np.repeat(starts - np.cumsum(sizes) + sizes, sizes) + np.arange(sizes.sum())]


def _distinct(data: np.ndarray, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hashes of all pieces, one piece for each hash, and the bytes of those.

    The pieces are hashed some at a time, so a phrase that fills much of the text takes little more room than its bytes.
    """
    bounds = np.concatenate([[0], np.cumsum(sizes)])
    cuts = np.unique(np.append(np.searchsorted(bounds, np.arange(0, len(data), SLICE_BYTES)), len(sizes)))
    whole = [np.empty(0, np.uint64)]
    for a, b in zip(cuts[:-1], cuts[1:]):
        at = bounds[a: b + 1] - bounds[a]
        whole.append(span_hashes(prefix_hashes(_BYTE[data[bounds[a]: bounds[b]]]), at[:-1], at[1:]))
    whole = np.concatenate(whole)
    one = np.unique(whole, return_index=True)[1]
    return whole, one, _gather(data, bounds[one], bounds[one + 1])


def _repeats(data: np.ndarray, bounds: np.ndarray, docs: np.ndarray) -> tuple[np.ndarray, ...]:
    """Piece, start and end within the piece of every run of bytes that a piece of an earlier document repeats, and its hash.

    No two pieces are equal.
    """
    padded = np.concatenate([data, np.zeros(LENGTH, np.uint8)])
    sums = prefix_hashes(_BYTE[padded])
    counts = np.diff(bounds) - LENGTH + 1
    piece = np.repeat(np.arange(len(docs)), counts)
    starts = bounds[piece] + np.arange(len(piece)) - np.repeat(np.cumsum(counts) - counts, counts)
    hashes = span_hashes(sums, starts, starts + LENGTH)
    order = np.argsort(hashes)
    equal = hashes[order][1:] == hashes[order][:-1]
    again = np.zeros(len(hashes), bool)
    again[order[1:][equal]] = again[order[:-1][equal]] = True
    if not again.any():
        none = np.empty(0, np.int64)
        return none, none, none, none.astype(np.uint64)
    owners = _owners(bounds)
    suffixes = sort_suffixes(padded, sums, starts[again])
    owner = owners[suffixes]
    equal = common_start(sums, suffixes[:-1], suffixes[1:]) == LENGTH
    for k in range(LENGTH):
        equal &= padded[suffixes[:-1] + k] == padded[suffixes[1:] + k]
    group = np.cumsum(np.concatenate([[0], ~equal]))
    earliest = np.full(group[-1] + 1, np.iinfo(np.int64).max)
    np.minimum.at(earliest, group, docs[owner])
    late = np.sort(suffixes[docs[owner] > earliest[group]])
    owner = owners[late]
    new = np.ones(len(late), bool)
    new[1:] = (late[1:] != late[:-1] + 1) | (owner[1:] != owner[:-1])
    a = np.flatnonzero(new)
    b = np.append(a[1:], len(late)) - 1 if len(a) else a
    return (owner[a], late[a] - bounds[owner[a]], late[b] + LENGTH - bounds[owner[a]],
            span_hashes(sums, late[a], late[b] + LENGTH))


def _squeeze(data: bytes) -> bytes:
    return pa.Codec("zstd", compression_level=3).compress(data, asbytes=True)


def _pack(docs: np.ndarray, starts: np.ndarray, sizes: np.ndarray, data: np.ndarray) -> tuple[bytes, int]:
    """One compressed block; bytes of like place in the numbers stand together, as most of them are zero."""
    numbers = np.stack([docs, starts, sizes]).astype(np.int64)
    block = numbers.view(np.uint8).reshape(-1, 8).T.tobytes() + data.tobytes()
    return _squeeze(block), len(block)


def _unpack(block: bytes, size: int, pieces: int) -> tuple[np.ndarray, np.ndarray]:
    """The three rows of numbers, and the text bytes."""
    data = np.frombuffer(pa.decompress(block, size, "zstd", asbytes=True), np.uint8)
    numbers = np.ascontiguousarray(data[: 24 * pieces].reshape(8, -1).T).view(np.int64).reshape(3, -1)
    return numbers, data[24 * pieces:]


def _lookups(common: Common) -> dict[int, Lookup]:
    return {w: Lookup(x) for w, x in {**common.anchors, LENGTH: common.strings}.items()}


def _blocks(waiting: list[tuple[np.ndarray, ...]], groups: int) -> pa.RecordBatch:
    """The pieces of several slices of text, one block for each group."""
    data = np.concatenate([x[0] for x in waiting])
    base = np.cumsum([0, *[len(x[0]) for x in waiting]])
    begins = np.concatenate([x[1] + at for x, at in zip(waiting, base)])
    docs, starts, sizes, anchors = (np.concatenate([x[k] for x in waiting]) for k in range(2, 6))
    share = ((anchors >> np.uint64(32)) * np.uint64(groups * PARTS) >> np.uint64(32)).astype(np.int64)
    order = np.argsort(share, kind="stable")
    cuts = np.searchsorted(share[order], np.arange(groups + 1) * PARTS)
    rows = []
    for g in np.flatnonzero(np.diff(cuts)):
        mine = order[cuts[g]: cuts[g + 1]]
        rows.append((int(g), np.bincount(share[mine] % PARTS, minlength=PARTS), *_pack(
            docs[mine], starts[mine], sizes[mine], _gather(data, begins[mine], begins[mine] + sizes[mine]))))
    group, pieces, block, size = list(zip(*rows)) or [()] * 4
    return pa.RecordBatch.from_arrays([pa.array(group, pa.int32()), pa.array(pieces, pa.list_(pa.int64())), pa.array(block, pa.binary()),
                                       pa.array(size, pa.int64())], ["group", "pieces", "block", "size"])


def _deal(groups: int, common: Common):
    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lookups = _lookups(common)
        waiting, size = [], 0
        for batch in slices(batches, most=SLICE_BYTES):
            data, offsets = text_bytes(batch["text"])
            docs = np.asarray(batch["doc_id"].fill_null(np.iinfo(np.int64).min))
            text, starts, ends, anchors = _pieces(data, offsets, docs, common, lookups)
            waiting.append((data, starts, docs[text], starts - offsets[text], ends - starts, anchors))
            size += len(data)
            if size >= PACK_BYTES:
                yield _blocks(waiting, groups)
                waiting, size = [], 0
        if waiting:
            yield _blocks(waiting, groups)
    return deal


def _binaries(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Binary values that lie one after another in ``data``."""
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1,
                                 [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(np.ascontiguousarray(data))])


def _find(rows: pa.Table) -> pa.Table:
    """Repeats in one group: a row for each document, with its spans as bytes of ``_SPAN``."""
    blocks = []
    for block, size, pieces in zip(*(rows[c].to_pylist() for c in ("block", "size", "pieces"))):
        numbers, data = _unpack(block, size, sum(pieces))
        cuts = np.concatenate([[0], np.cumsum(pieces)])
        blocks.append((numbers, data, cuts, np.concatenate([[0], np.cumsum(numbers[2])])[cuts]))
    docs, spans = (np.concatenate(x) for x in zip(*[_find_in_part(blocks, k) for k in range(PARTS)]))
    order = np.argsort(docs, kind="stable")
    docs = docs[order]
    first = np.flatnonzero(np.concatenate([[True], docs[1:] != docs[:-1]])[: len(docs)])
    return pa.table({"doc_id": docs[first], "spans": _binaries(spans[order].view(np.uint8), np.append(first, len(docs)) * _SPAN.itemsize)})


def _find_in_part(blocks: list[tuple[np.ndarray, ...]], k: int) -> tuple[np.ndarray, np.ndarray]:
    """Repeats among the pieces of part ``k`` of each block: documents and spans.

    Equal pieces collapse before their text is gathered, so copies of a passage cost a few numbers each.
    """
    docs, starts, sizes = np.concatenate([numbers[:, cuts[k]: cuts[k + 1]] for numbers, _, cuts, _ in blocks], 1)
    found = [_distinct(data[at[k]: at[k + 1]], numbers[2, cuts[k]: cuts[k + 1]]) for numbers, data, cuts, at in blocks]
    whole = np.concatenate([x[0] for x in found])
    base = np.cumsum([0, *[len(x[0]) for x in found]])
    one = np.concatenate([x[1] + at for x, at in zip(found, base)])
    ends = np.cumsum(sizes[one])
    known, at = np.unique(whole[one], return_index=True)
    data = _gather(np.concatenate([x[2] for x in found]), ends[at] - sizes[one[at]], ends[at])
    same = np.searchsorted(known, whole)
    earliest = np.full(len(known), np.iinfo(np.int64).max)
    np.minimum.at(earliest, same, docs)
    gone = np.flatnonzero(docs > earliest[same])
    piece, begin, end, held = _repeats(data, np.concatenate([[0], np.cumsum(sizes[one[at]])]), earliest)
    # All equal pieces of the earliest document share what was found for one.
    first = np.flatnonzero(docs == earliest[same])
    by = np.argsort(piece, kind="stable")
    low, high = (np.searchsorted(piece[by], same[first], side) for side in ("left", "right"))
    count = high - low
    each = by[np.repeat(low - np.cumsum(count) + count, count) + np.arange(count.sum())]
    owner = np.concatenate([gone, np.repeat(first, count)])
    spans = np.empty(len(owner), _SPAN)
    spans["begin"] = starts[owner] + np.concatenate([np.zeros(len(gone), np.int64), begin[each]])
    spans["size"] = np.concatenate([sizes[gone], (end - begin)[each]])
    # Texts that share an id are told apart by what a span holds.
    spans["held"] = np.concatenate([whole[gone], held[each]]).view(np.int64)
    return docs[owner], spans


def _compress(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Texts on their way to the join take half the room so."""
    for batch in slices(batches, most=SLICE_BYTES):
        raw = [(x or "").encode() for x in batch["text"].to_pylist()]
        yield pa.RecordBatch.from_arrays(
            [batch["doc_id"], pa.array([_squeeze(x) for x in raw], pa.binary()),
             pa.array(list(map(len, raw)), pa.int64())], ["doc_id", "block", "size"])


def _depths(data: np.ndarray, offsets: np.ndarray, docs: np.ndarray, found: list[list[bytes] | None], common: Common,
            lookup: Lookup) -> np.ndarray:
    """For each byte, how many of the spans found and of the known repeats cover it.

    Of the spans found in all texts of an id, those count that hold the same
    bytes here: what another text holds at the same place is a repeat as well.
    """
    sums, depth = prefix_hashes(_BYTE[data]), np.zeros(len(data) + 1, np.int64)
    packed = [b"".join(x or ()) for x in found]
    spans = np.frombuffer(b"".join(packed), _SPAN)
    text = np.repeat(np.arange(len(docs)), [len(x) // _SPAN.itemsize for x in packed])
    begins = offsets[text] + spans["begin"]
    ends = begins + spans["size"]
    inside = ends <= offsets[text + 1]
    begins, ends, held = begins[inside], ends[inside], spans["held"][inside]
    same = span_hashes(sums, begins, ends).view(np.int64) == held
    np.add.at(depth, begins[same], 1)
    np.add.at(depth, ends[same], -1)
    starts, holders = _known_repeats(sums, common, lookup)
    text = np.searchsorted(offsets, starts, "right") - 1
    starts = starts[(docs[text] > holders) & (starts + LENGTH <= offsets[text + 1])]
    depth[starts] += 1
    depth[starts + LENGTH] -= 1
    return np.cumsum(depth)[:-1]


def _cut(common: Common):
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lookup = Lookup(common.strings)
        for whole in batches:
            part = np.cumsum(np.asarray(whole["size"])) // SLICE_BYTES
            bounds = [0, *(np.flatnonzero(np.diff(part)) + 1), len(part)]
            for batch in (whole.slice(a, b - a) for a, b in zip(bounds, bounds[1:]) if b > a):
                sizes = np.asarray(batch["size"])
                data = np.frombuffer(b"".join(pa.decompress(block, size, "zstd", asbytes=True) for block, size in zip(
                    batch["block"].to_pylist(), sizes.tolist())), np.uint8)
                offsets = np.concatenate([[0], np.cumsum(sizes)])
                docs = np.asarray(batch["doc_id"].fill_null(np.iinfo(np.int64).min))
                gone = _depths(data, offsets, docs, batch["spans"].to_pylist(), common, lookup) > 0
                run = gone.copy()
                run[1:] &= ~gone[:-1]
                firsts = offsets[:-1][sizes > 0]
                run[firsts] = gone[firsts]
                removed, runs = (np.concatenate([[0], np.cumsum(x)])[offsets] for x in (gone, run))
                yield pa.RecordBatch.from_arrays(
                    [batch["doc_id"], batch["size"], pa.array(np.diff(removed)), pa.array(np.diff(runs)),
                     _binaries(data[~gone], offsets - removed)], ["doc_id", "n_bytes", "n_removed", "n_spans", "kept"])
    return cut


def cut_repeated_passages(docs: DataFrame) -> DataFrame:
    """Every document without the bytes in ``LENGTH``-byte strings that a document of smaller ``doc_id`` holds too.

    ``docs`` has ``doc_id`` and ``text``; other columns don't matter.  Result:
    ``doc_id``, ``n_bytes``, ``n_removed``, ``n_spans`` (runs removed) and
    ``kept``, the remaining UTF-8 bytes, which may begin or end within a
    character.  Strings are judged on the texts as given.  Null texts count as
    empty, null ids as the smallest, and rows that share an id as one
    document that never repeats itself.
    """
    slim = docs.select("doc_id", "text")
    size = slim.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    common = find_common(slim)
    found = (slim.mapInArrow(_deal(size // GROUP_BYTES + 1, common), "group int, pieces array<long>, block binary, size long")
             .groupBy("group").applyInArrow(_find, "doc_id long, spans binary")
             .groupBy("doc_id").agg(F.collect_list("spans").alias("spans")))
    texts = slim.mapInArrow(_compress, "doc_id long, block binary, size long")
    return (texts.join(found, "doc_id", "left").select("doc_id", "block", "size", "spans")
            .mapInArrow(_cut(common), "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary"))
