"""Sections' tokens against their bytes taken one by one, and totals against the encoding."""

from __future__ import annotations

import base64
import os
import re

import numpy as np
import pytest

from tessera.llm import token_counts as T
from tests.llm.helpers import documents, prose


@pytest.fixture()
def rank_file(scratch_dir):
    """All single bytes and a few merges, one of which spans a line feed."""
    tokens = [bytes([b]) for b in range(256)] + [b"w1", b"w2", b"\n\n", b"\n\n\n", " é".encode()[:2], " é".encode()]
    path = os.path.join(scratch_dir, "ranks.txt")
    with open(path, "wb") as f:
        f.writelines(base64.b64encode(t) + b" %d\n" % k for k, t in enumerate(tokens))
    return path


@pytest.mark.parametrize("rule", ["start", "most"])
def test_border_rules(rule):
    sizes, borders = np.array([2, 3, 1, 4, 1]), np.array([0, 3, 7, 8, 11])
    # Tokens cover bytes 0-1, 2-4, 5, 6-9 and 10.
    assert T.attribute(sizes, borders, rule).tolist() == {"start": [2, 2, 0, 1], "most": [1, 2, 0, 2]}[rule]


def test_sections_add_up(spark, rank_file):
    texts = [None, "", "\n", "a\n\n\nb", " é é\nw1w2\n", prose(1, 5000).replace("w7", "\n"), "line\r\nnext 12"]
    encoding, *_ = T._encoder(open(rank_file, "rb").read())
    docs = documents(spark, texts)
    rows = sorted(T.count_section_tokens(docs, rank_file).collect())
    for i, text in enumerate(texts, 1):
        mine = [r for r in rows if r.doc_id == i]
        assert sum(r.n_tokens for r in mine) == len(encoding.encode_ordinary(text or ""))
        assert [r.n_chars for r in mine] == [len(x) for x in re.findall(r"[^\n]*\n|[^\n]+", text or "") or [""]]
    assert T.count_section_tokens(docs.limit(0), rank_file).count() == 0


def test_each_section_against_its_bytes(spark, rank_file):
    """Every byte is labelled with its line and its token; a token goes to the line that has most of it."""
    texts = ["a\n\n\nb\n\nw1", "\n\n\n\n\n é\n", prose(3, 300).replace(" w1", "\n\n\n")]
    encoding, _, sizes = T._encoder(open(rank_file, "rb").read())
    docs = documents(spark, texts).selectExpr("*", "1 section", "2 n_tokens")
    got = sorted(T.count_section_tokens(docs.union(docs), rank_file).collect())
    want = []
    for i, text in enumerate(texts, 1):
        lines = re.findall(rb"[^\n]*\n|[^\n]+", text.encode())
        line_of = [k for k, line in enumerate(lines) for _ in line]
        counts, at = [0] * len(lines), 0
        for token in encoding.encode_ordinary(text):
            held = line_of[at: at + sizes[token]]
            counts[max(held, key=lambda k: (held.count(k), -k))] += 1
            at += sizes[token]
        want += [(i, k, len(line.decode()), n) for k, (line, n) in enumerate(zip(lines, counts))] * 2
    assert [tuple(r) for r in got] == sorted(want)


def test_white_space_of_any_length(spark, rank_file, monkeypatch):
    encoding, whole, _ = T._encoder(open(rank_file, "rb").read())
    monkeypatch.setattr(T, "LONG_SPACE", re.compile(T.LONG_SPACE.pattern.replace("1000", "3")))
    for text in ["   ", "\n\n\na", "a   b", "a \n\n\n\n é", "   \u3000x \x1c  \x1c   1", "a  b    \n", "é\xa0\xa0\xa0\xa0é"]:
        assert T.encode(encoding, whole, text).tolist() == encoding.encode_ordinary(text)
    monkeypatch.undo()
    texts = ["a" + " " * 1_000_000 + "b", "\n" * 30_000, " " * 1_000_000]
    rows = T.count_section_tokens(documents(spark, texts), rank_file).collect()
    # Line feeds are joined in twos, the first merge of the vocabulary; blanks aren't.
    assert len(encoding.encode_ordinary(texts[1])) == 15_000
    assert [sum(r.n_tokens for r in rows if r.doc_id == i) for i in (1, 2, 3)] == [1_000_002, 15_000, 1_000_000]
