"""Vector codes against plain k-means in whole numbers."""

from __future__ import annotations

import math
import random

import numpy as np

from tessera.llm.vector_codes import Codebooks, compress_vectors, with_label_error

SCHEMA = "vec_id long, label int, embedding array<float>, code string, error double"


def plain(rows, n_parts, n_entries, rounds):
    """Every part compared with every entry, one by one."""
    kept = sorted((i, k, [math.floor(256 * x) for x in v]) for i, k, v in rows)
    width = len(kept[0][2]) // n_parts
    cut = lambda v: [tuple(v[p * width: (p + 1) * width]) for p in range(n_parts)]
    books = [[cut(v)[p] for _, _, v in kept[:n_entries]] for p in range(n_parts)]
    apart = lambda a, b: sum((x - y) ** 2 for x, y in zip(a, b))
    nearest = lambda part, book: min(range(len(book)), key=lambda e: (apart(part, book[e]), e))
    for _ in range(rounds):
        for p, book in enumerate(books):
            held = {}
            for _, _, v in kept:
                held.setdefault(nearest(cut(v)[p], book), []).append(cut(v)[p])
            books[p] = [tuple(sum(c) // len(c) for c in zip(*held[e])) if e in held else book[e] for e in range(len(book))]
    out = {}
    for i, _, v in kept:
        codes = [nearest(part, book) for part, book in zip(cut(v), books)]
        out[i] = bytes(codes), sum(apart(part, book[c]) for part, book, c in zip(cut(v), books, codes))
    return out, books


def test_same_codes_as_plain_k_means_with_odd_rows(spark):
    r = random.Random(3)
    rows = [(i, r.choice([1, 2, None]), [r.choice([-0.5, 0.25, r.gauss(0, 1)]) for _ in range(8)]) for i in range(120)]
    rows[9] = (9, 1, rows[8][2])
    odd = [(200, 1, None), (201, 1, []), (202, 2, [1.0, None] * 4), (203, 2, [math.nan] * 8), (204, 2, [math.inf] * 8), (205, 2, [1.0] * 3)]
    given = spark.createDataFrame([(*x, "x", 0.5) for x in rows + odd], SCHEMA).repartition(5)
    coded, books = compress_vectors(given, n_parts=4, n_entries=16)
    as_floats = [(i, k, [float(np.float32(x)) for x in v]) for i, k, v in rows]
    wanted, wanted_books = plain(as_floats, 4, 16, 2)
    got = with_label_error(coded).collect()
    assert {x["vec_id"]: (bytes(x["code"]), x["error"]) for x in got} == wanted
    assert books.entries.tolist() == [[list(e) for e in book] for book in wanted_books]
    totals = {k: sum(wanted[i][1] for i, label, _ in rows if label == k) for k in (1, 2, None)}
    assert all(x["label_error"] == totals[x["label"]] for x in got)


def test_balls_save_comparisons_and_keep_ties():
    r = np.random.default_rng(1)
    centers = r.integers(-2000, 2000, (32, 4))
    parts = centers[r.integers(0, 32, 5000)] + r.integers(-60, 60, (5000, 4))
    books = Codebooks(np.concatenate([centers, centers[:2]])[None])
    best, apart, all_pairs = books.nearest(parts, 0)
    again, apart_again, compared = books.nearest_from(parts, 0, r.integers(0, 34, 5000))
    settled, _, few = books.nearest_from(parts, 0, best)
    assert (best == again).all() and (apart == apart_again).all() and (settled == best).all()
    assert compared <= all_pairs and few < all_pairs / 10


def test_empty_table_few_vectors_and_uneven_length(spark):
    coded, books = compress_vectors(spark.createDataFrame([], SCHEMA))
    assert coded.count() == 0 and with_label_error(coded).count() == 0 and books.entries.shape[1] == 0
    coded, _ = compress_vectors(spark.createDataFrame([(1, None, [1.0, 2.0, 3.0], "", 0.0), (1, None, [1.0, 2.0, 3.0], "", 0.0)], SCHEMA), n_parts=2)
    assert [(x["vec_id"], bytes(x["code"]), x["error"]) for x in coded.collect()] == [(1, b"\0\0", 0)] * 2
