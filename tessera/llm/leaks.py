"""Finding benchmark questions in documents, also with other numbers, names and units.

Texts become templates: a number (in digits or words), a unit after it and a
name (a capitalized word, or several) each turn into a placeholder.  The first
word of a sentence counts as a name too, since it may be one; if it isn't, it
stands for itself.  Items are also looked for in lower case, where names can't
be told from other words.  Windows of template words are joined by hash.  Windows that line up, in a document and an
item, belong to one occurrence, and there each value of the item stands for the
value that most of its mentions have in the document.  Windows with another
value don't count.  So a question with its values changed throughout is found,
also if a mention was missed or two values became equal, and prose that only
shares its phrases isn't.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.llm.text_arrays import mix, prefix_hashes, slices, span_hashes, text_bytes
from tessera.llm import text_arrays

#: Template words in a window; items of fewer words can't be told from prose and are passed over.
WINDOW = 5
#: Windows of items that tasks hold at once; beyond that the items are searched for in several passes.
PASS_WINDOWS = 1_000_000

#: Words that count as a unit when they follow a number.
UNITS = ("mm cm m km in inch inches ft foot feet yd yard yards mi mile miles mg g kg gram grams lb lbs pound pounds "
         "oz ounce ounces ton tons ml l liter liters s sec second seconds min minute minutes h hour hours day days "
         "week weeks month months year years kmh mph usd eur dollar dollars euro euros cent cents percent "
         "st nd rd th").split()
#: Words that are numbers; several in a row are one number.
NUMBER_WORDS = ("zero one two three four five six seven eight nine ten eleven twelve thirteen fourteen fifteen sixteen "
                "seventeen eighteen nineteen twenty thirty forty fifty sixty seventy eighty ninety "
                "hundred thousand million billion dozen").split()

_NUMBER, _NAME, _UNIT = np.array([11, 12, 13], np.uint64)
_DIGIT, _UPPER, _WORD, _JOIN, _STOP = (np.zeros(256, bool) for _ in range(5))
_DIGIT[48:58] = _UPPER[65:91] = True
_WORD[48:58] = _WORD[65:91] = _WORD[97:123] = _WORD[128:] = True
_JOIN[[44, 46]] = True
_STOP[list(b".!?:;\n\"")] = True


def _hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    return mix(span_hashes(prefix_hashes(text_arrays._WORD_BYTE[data]), starts, ends))


def _among(hashes: np.ndarray, words: list[str]) -> np.ndarray:
    """Which hashes are those of ``words``."""
    data, offsets = text_bytes(pa.array(words))
    return np.isin(hashes, _hashes(data, offsets[:-1], offsets[1:]))


def template_words(texts: pa.Array) -> tuple[np.ndarray, ...]:
    """Hash, byte start and end of each template word, whether it is a placeholder, and where each text's words begin."""
    data, offsets = text_bytes(texts)
    if not len(data):
        none = np.empty(0, np.int64)
        return none.astype(np.uint64), none, none, none.astype(bool), np.zeros(len(offsets), np.int64)
    inside, digit = _WORD[data], _DIGIT[data]
    inside[1:-1] |= _JOIN[data[1:-1]] & digit[:-2] & digit[2:]
    # A word also ends where letters follow a digit, as in "5km".
    glued = np.zeros(len(data), bool)
    glued[1:] = digit[:-1] & inside[1:] & ~digit[1:] & ~_JOIN[data[1:]]
    begins, ends = inside.copy(), inside.copy()
    begins[1:] &= ~inside[:-1] | glued[1:]
    ends[:-1] &= ~inside[1:] | glued[1:]
    full = offsets[:-1] < offsets[1:]
    heads, tails = offsets[:-1][full], offsets[1:][full] - 1
    begins[heads], ends[tails] = inside[heads], inside[tails]
    starts, ends = np.flatnonzero(begins), np.flatnonzero(ends) + 1
    hashes = _hashes(data, starts, ends)
    first = np.searchsorted(starts, offsets)
    opens = np.zeros(len(starts) + 1, bool)
    opens[first] = True
    opens = opens[:-1]
    stops = np.concatenate([[0], np.cumsum(_STOP[data])])
    opens[1:] |= stops[starts[1:]] > stops[ends[:-1]]
    spelled = _among(hashes, NUMBER_WORDS)
    number = digit[starts] | spelled
    unit = np.zeros(len(starts), bool)
    unit[1:] = number[:-1] & ~opens[1:] & ~number[1:] & _among(hashes[1:], UNITS)
    second = data[np.minimum(starts + 1, ends - 1)]
    name = _UPPER[data[starts]] & (ends - starts > 1) & ~_UPPER[second] & ~_DIGIT[second] & ~number & ~unit
    hashes = np.where(number, _NUMBER, np.where(unit, _UNIT, np.where(name, _NAME, hashes)))
    kept = np.ones(len(starts), bool)
    kept[1:] = opens[1:] | ~(name[1:] & name[:-1] | spelled[1:] & number[:-1])
    at = np.flatnonzero(kept)
    last = np.append(at[1:], len(starts)) - 1
    return hashes[at], starts[at], ends[last], (number | unit | name)[at], np.searchsorted(starts[at], offsets)


def windows(texts: pa.Array, wanted: np.ndarray | None = None) -> Iterator[tuple[int, int, int, int, list[str], list[int]]]:
    """Row, position, hash, window count of the text, placeholder values and their positions, of each window or those in ``wanted``."""
    words, starts, ends, slot, first = template_words(texts)
    if len(words) < WINDOW:
        return
    hashes = np.zeros(len(words) - WINDOW + 1, np.uint64)
    for k in range(WINDOW):
        hashes += words[k: k + len(hashes)] * text_arrays._PLACE[k]
    hashes = mix(hashes).view(np.int64)
    row = np.searchsorted(first, np.arange(len(hashes)), "right") - 1
    use = np.arange(len(hashes)) + WINDOW <= first[row + 1]
    if wanted is not None:
        use &= wanted[np.minimum(np.searchsorted(wanted, hashes), len(wanted) - 1)] == hashes
    data = text_bytes(texts)[0]
    for i in np.flatnonzero(use).tolist():
        r = int(row[i])
        slots = [j for j in range(i, i + WINDOW) if slot[j]]
        values = [data[starts[j]: ends[j]].tobytes().decode(errors="replace").lower() for j in slots]
        yield (r, i - int(first[r]), int(hashes[i]), int(first[r + 1] - first[r]) - WINDOW + 1, values,
               [j - int(first[r]) for j in slots])


def _read_windows(ids: list[str], wanted: np.ndarray | None):
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            rows, places, hashes, counts, values, slots = [list(x) for x in zip(*windows(batch["text"], wanted))] or [[]] * 6
            yield pa.RecordBatch.from_arrays(
                [*(batch[c].take(pa.array(rows, pa.int64())) for c in ids), pa.array(places, pa.int64()),
                 pa.array(hashes, pa.int64()), pa.array(counts, pa.int64()), pa.array(values, pa.list_(pa.string())),
                 pa.array(slots, pa.list_(pa.int64()))],
                [*ids, "place", "window", "windows", "values", "slots"])
    return read


_WINDOWS = "place long, window long, windows long, values array<string>, slots array<long>"


def agreeing_windows(seen: list[dict]) -> tuple[int, bool]:
    """How many windows of an item have agreeing values in a document, and whether each occurrence changes a value.

    A value stands for the one that most of its mentions have.  If several
    are equally frequent, it is the unchanged value or none.
    """
    occurrences: dict[int, list[dict]] = {}
    for window in seen:
        occurrences.setdefault(window["shift"], []).append(window)
    places, reworded = set(), True
    for together in occurrences.values():
        mentions = {m for w in together for m in zip(w["slots"], w["asked"], w["given"])}
        ranks: dict[str, list[tuple[int, bool, str]]] = {}
        for (asked, given), count in Counter((a, g) for _, a, g in mentions).items():
            ranks.setdefault(asked, []).append((count, asked == given, given))
        stands = {}
        for asked, found in ranks.items():
            found.sort(reverse=True)
            if len(found) == 1 or found[0][:2] != found[1][:2]:
                stands[asked] = found[0][2]
        agreeing = {w["place"] for w in together if all(stands.get(a) == g for a, g in zip(w["asked"], w["given"]))}
        places |= agreeing
        reworded &= not agreeing or any(a != g for _, a, g in mentions)
    return len(places), reworded


def _judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        judged = [agreeing_windows(seen.as_py()) for seen in batch["seen"]]
        share = [n / of for (n, _), of in zip(judged, batch["windows"].to_pylist())]
        yield pa.RecordBatch.from_arrays(
            [*batch.columns[:-2], pa.array(share, pa.float64()), pa.array([x for _, x in judged], pa.bool_())],
            [*batch.schema.names[:-2], "coverage", "reworded"])


def find_leaks(docs: DataFrame, items: DataFrame, coverage: float = 0.5) -> DataFrame:
    """Benchmark items that documents hold: ``doc_id``, ``text_id``, ``item_id``, ``coverage`` and ``reworded``.

    ``docs`` has ``doc_id`` and ``text``, ``items`` has ``item_id`` and
    ``text``; other columns don't matter.  ``coverage`` is the share of the
    item's windows found with agreeing values, in its own or in lower case; pairs with
    less than the given one are left out.  ``reworded`` tells that every
    occurrence changes a value.  Null and short texts match nothing.
    ``text_id``, the ``xxhash64`` of the text, tells documents of one id
    apart; rows repeated whole count as one, and so do items of one id.
    """
    forms = items.select("item_id", F.posexplode(F.array_distinct(F.array("text", F.lower("text")))).alias("form", "text"))
    wanted = forms.mapInArrow(_read_windows(["item_id", "form"], None), f"item_id long, form int, {_WINDOWS}")
    passes = max(1, -(-wanted.count() // PASS_WINDOWS))
    named, found = docs.select("doc_id", F.xxhash64("text").alias("text_id"), "text"), []
    for k in range(passes):
        some = wanted.where(F.pmod(F.xxhash64("window"), F.lit(passes)) == k).select("window").distinct()
        hashes = np.sort(np.array([r.window for r in some.toLocalIterator()], np.int64))
        if len(hashes):
            found.append(named.mapInArrow(
                _read_windows(["doc_id", "text_id"], hashes), f"doc_id long, text_id long, {_WINDOWS}"))
    if not found:
        found = [named.select(F.col("doc_id").cast("long"), "text_id", *[F.lit(None).cast(t).alias(c) for c, t in (
            x.split(" ") for x in _WINDOWS.split(", "))]).limit(0)]
    hits = found[0]
    for more in found[1:]:
        hits = hits.union(more)
    pairs = (hits.alias("d").join(wanted.alias("i"), "window")
             .select("doc_id", "text_id", "item_id", "form", F.col("i.windows").alias("windows"), F.struct(
                 (F.col("d.place") - F.col("i.place")).alias("shift"), F.col("i.place").alias("place"),
                 F.col("i.slots").alias("slots"), F.col("i.values").alias("asked"), F.col("d.values").alias("given")).alias("seen"))
             .groupBy("doc_id", "text_id", "item_id", "form").agg(F.max("windows").alias("windows"), F.collect_set("seen").alias("seen"))
             .where(F.size(F.array_distinct("seen.place")) / F.col("windows") >= coverage))
    judged = pairs.mapInArrow(_judge, "doc_id long, text_id long, item_id long, form int, coverage double, reworded boolean")
    return (judged.where(F.col("coverage") >= coverage).groupBy("doc_id", "text_id", "item_id")
            .agg(F.max(F.struct("coverage", "reworded")).alias("best")).select("doc_id", "text_id", "item_id", "best.*"))
