"""Token counts of a document's sections, from one encoding of the whole text.

Encoding sections apart gives other tokens at their borders than a model will
see.  So the whole text is encoded once, and its tokens, whose byte spans
follow from their lengths, are joined to the spans of the sections.
"""

from __future__ import annotations

import base64
import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tessera.llm.text_arrays import slices, text_bytes

#: How text is split before pairs are merged; it belongs to the byte-pair vocabularies in rank files.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

_SPACE = "\\t-\\r \\x85\\xa0\\u1680\\u2000-\\u200a\\u2028\\u2029\\u202f\\u205f\\u3000"
#: White space of this length overflows the stack when the pattern, which must step back by one character, is matched.
LONG_SPACE = re.compile(f"(?<![{_SPACE}])[{_SPACE}]{{1000,}}")


@lru_cache(maxsize=2)
def _encoder(ranks: bytes):
    """The encoding of a rank file's content, one that takes a text as a single piece, and the byte length of each token."""
    import tiktoken

    table = {base64.b64decode(a): int(b) for a, b in map(bytes.split, ranks.splitlines())}
    sizes = np.zeros(max(table.values()) + 1, np.int64)
    for token, rank in table.items():
        sizes[rank] = len(token)
    encoding, whole = (tiktoken.Encoding("ranks", pat_str=p, mergeable_ranks=table, special_tokens={}) for p in (PATTERN, "(?s).+"))
    return encoding, whole, sizes


def encode(encoding, whole, text: str) -> np.ndarray:
    """Tokens of a text, the same as ``encoding`` gives, with white space of any length.

    The pattern takes a run of white space as one piece, but for the last
    character if a word follows; long runs are cut out and merged as such.
    """
    parts, done = [], 0
    for run in LONG_SPACE.finditer(text):
        end = run.end() - (run.end() < len(text))
        parts += [encoding.encode_ordinary(text[done: run.start()]), whole.encode_ordinary(text[run.start(): end])]
        done = end
    parts.append(encoding.encode_ordinary(text[done:]))
    return np.concatenate([np.array(p, np.int64) for p in parts])


def attribute(sizes: np.ndarray, borders: np.ndarray, rule: str) -> np.ndarray:
    """Tokens of each section, given token lengths and the sections' borders (one more entry than sections).

    A token over a border belongs to the section of its first byte
    (``"start"``) or of most of its bytes (``"most"``; the first of several).
    """
    ends = np.cumsum(sizes)
    begins = ends - sizes
    section = np.searchsorted(borders, begins, "right") - 1
    if rule == "most":
        for t in np.flatnonzero(ends > borders[section + 1]):
            last = np.searchsorted(borders, ends[t] - 1, "right") - 1
            held = (np.minimum(borders[section[t] + 1: last + 2], ends[t]) - np.maximum(borders[section[t]: last + 1], begins[t]))
            section[t] += int(held.argmax())
    elif rule != "start":
        raise ValueError(f"unknown rule {rule!r}")
    return np.bincount(section, minlength=len(borders) - 1)


def count_section_tokens(docs: DataFrame, rank_file: str, rule: str = "most") -> DataFrame:
    """Tokens of every line of every document: ``doc_id``, ``section`` (from 0), ``n_chars`` and ``n_tokens``.

    ``docs`` has ``doc_id`` and ``text``; other columns don't matter.  A line
    includes its line feed, so counts add up to those of the whole text.
    A null text is a single section of 0 characters, and so is an empty one; no section
    follows a line feed at the end.  Rows that repeat are counted each.  ``rule`` tells whose a token over a border
    is, see ``attribute``.  ``rank_file`` is a byte-pair vocabulary, read through
    Spark, with one token in base 64 and its rank on each line.
    """
    spark = docs.sparkSession
    ranks = bytes(spark.read.format("binaryFile").load(rank_file).select("content").first()[0])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoding, whole, lengths = _encoder(ranks)
        for batch in slices(batches):
            data, offsets = text_bytes(batch["text"])
            feeds = np.flatnonzero(data == 10) + 1
            chars = np.concatenate([[0], np.cumsum((data & 0xC0) != 0x80)])
            rows, sections, n_chars, n_tokens = [], [], [], []
            for k, text in enumerate(batch["text"].to_pylist()):
                a, b = offsets[k], offsets[k + 1]
                inner = feeds[np.searchsorted(feeds, a, "right"): np.searchsorted(feeds, b, "left")]
                borders = np.concatenate([[a], inner, [b]])
                tokens = lengths[encode(encoding, whole, text or "")]
                n_tokens.append(attribute(tokens, borders - a, rule))
                n_chars.append(chars[borders[1:]] - chars[borders[:-1]])
                rows.append(np.full(len(borders) - 1, k))
                sections.append(np.arange(len(borders) - 1))
            row, section, n_chars, n_tokens = map(np.concatenate, (rows, sections, n_chars, n_tokens))
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"].take(pa.array(row)), *map(pa.array, (section, n_chars, n_tokens))],
                ["doc_id", "section", "n_chars", "n_tokens"])

    return docs.select("doc_id", "text").mapInArrow(count, "doc_id long, section long, n_chars long, n_tokens long")
