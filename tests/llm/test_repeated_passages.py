"""Removed bytes against a search for every string in all earlier documents."""

from __future__ import annotations

import random

import numpy as np
import pyarrow as pa

from tessera.llm import repeated_passages as P
from tests.llm.helpers import documents, prose


def brute(texts):
    seen, out = set(), []
    for text in texts:
        raw = (text or "").encode()
        strings = [raw[i:i + 50] for i in range(len(raw) - 49)]
        gone = np.zeros(len(raw), bool)
        for i, s in enumerate(strings):
            if s in seen:
                gone[i:i + 50] = True
        seen.update(strings)
        runs = int((np.diff(np.concatenate([[0], gone])) == 1).sum())
        out.append((len(raw), int(gone.sum()), runs, bytes(b for b, g in zip(raw, gone) if not g)))
    return out


def test_matches_search_in_earlier_documents(spark, monkeypatch):
    monkeypatch.setattr(P, "GROUP_BYTES", 3000)
    r = random.Random(8)
    passages = [prose(k, 40) for k in range(5)] + ["ab" * 70, "é" * 60, "x" * 49, "y" * 50]
    texts = [None, "", "y" * 50, "y" * 51]
    for k in range(60):
        parts = []
        for _ in range(r.randrange(1, 5)):
            p = r.choice(passages)
            a = r.randrange(len(p) // 2)
            parts += [prose(100 + r.randrange(999), r.randrange(20)), p[a: a + r.randrange(40, 200)]]
        texts.append("".join(parts))
    texts += texts[10:14]
    docs = documents(spark, texts)
    got = sorted(tuple(x) for x in P.cut_repeated_passages(docs.repartition(7)).collect())
    assert [(n, g, s, bytes(b)) for _, n, g, s, b in got] == brute(texts)
    assert P.cut_repeated_passages(docs.limit(0)).count() == 0


def test_copies_of_a_text_and_a_phrase_are_spread(spark, monkeypatch):
    """No anchor may gather a piece of every copy, whether the texts around are equal or not."""
    copied, phrase = prose(1, 60), prose(2, 12)
    texts = [f"{prose(100 + k, 15)} {phrase} {prose(900 + k, 15)}" if k % 2 else copied for k in range(400)]
    for name, value in {"SAMPLE": 1.0, "COMMON_STRING": 5, "COMMON_ANCHOR": 20}.items():
        monkeypatch.setattr(P, name, value)
    docs = documents(spark, texts)
    common = P.find_common(docs)
    data, offsets = P.text_bytes(pa.array(texts))
    anchors = P._pieces(data, offsets, np.arange(1, 401), common, P._lookups(common))[3]
    assert np.unique(anchors, return_counts=True)[1].max() <= 20
    got = sorted(tuple(x) for x in P.cut_repeated_passages(docs.repartition(7)).collect())
    assert [(n, g, s, bytes(b)) for _, n, g, s, b in got] == brute(texts)


def test_texts_that_share_an_id_lose_their_own_repeats_only(spark):
    known, clean = prose(1, 40), prose(2, 90)
    texts = [(1, known), (2, prose(3, 40) + known), (2, clean), (2, "short"), (2, known + prose(4, 9))]
    docs = spark.createDataFrame(texts, "doc_id long, text string")
    got = sorted((r.doc_id, bytes(r.kept).decode()) for r in P.cut_repeated_passages(docs).collect())
    assert got == sorted([(1, known), (2, prose(3, 40)), (2, clean), (2, "short"), (2, prose(4, 9))])


def test_suffix_order():
    data = np.frombuffer(("banana " * 40 + "bandana " * 30).encode() + bytes(60), np.uint8)
    starts = np.random.default_rng(1).permutation(len(data) - 60)
    got = P.sort_suffixes(data, P.prefix_hashes(P._BYTE[data]), starts.copy())
    cut = [data[i: i + P.LENGTH].tobytes() for i in got]
    assert cut == sorted(cut) and sorted(got) == sorted(starts)


def test_a_group_gets_one_block_from_many_slices(monkeypatch):
    """Blocks are few and compress well only if the pieces of many slices are packed together."""
    monkeypatch.setattr(P, "SLICE_BYTES", 2000)
    texts = [prose(k, 60) for k in range(60)]
    batch = pa.RecordBatch.from_pydict({"doc_id": list(range(60)), "text": texts})
    none = np.empty(0, np.int64)
    common = P.Common({w: none.astype(np.uint64) for w in P._ANCHORS[:-1]}, none.astype(np.uint64), none.astype(np.uint64), none)
    blocks = pa.Table.from_batches(P._deal(5, common)(iter([batch])))
    assert sorted(blocks["group"].to_pylist()) == list(range(5))


def test_copies_of_a_passage_are_gathered_once(monkeypatch):
    texts = [prose(k, 15) + " " + prose(999, 200) for k in range(300)]
    batch = pa.RecordBatch.from_arrays([pa.array(range(300)), pa.array(texts)], ["doc_id", "text"])
    none = np.empty(0, np.int64)
    hashes = none.astype(np.uint64)
    common = P.Common({w: hashes for w in P._ANCHORS[:-1]}, hashes, hashes, none)
    blocks = pa.Table.from_batches(P._deal(1, common)(iter([batch])))
    sizes, repeats = [], P._repeats
    monkeypatch.setattr(P, "_repeats", lambda data, *rest: sizes.append(len(data)) or repeats(data, *rest))
    found = P._find(blocks)
    assert sorted(found["doc_id"].to_pylist()) == list(range(1, 300))
    assert sum(sizes) < sum(blocks["size"].to_pylist()) / 2
