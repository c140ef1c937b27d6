"""Secrets by rules against regular expressions one by one, and by models on held-out strings.

All passwords, keys and tokens here are made up for the tests.
"""

from __future__ import annotations

import hashlib
import random
import re

from pyspark.sql import functions as F

from tessera.llm.queries import secret_spans
from tessera.llm.secrets import find_matches, find_secrets, fit_ratios, log_ratio, spans_text
from tests.llm.helpers import documents, prose

KINDS = (("assign", r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 1, 6),
         ("access", "AKIA[A-Z0-9]+", 0, 20), ("hex", "[0-9a-f]+", 0, 24))


def plain(text):
    found = [(m.start(), i, m.end(), kind) for i, (kind, pattern, group, fewest) in enumerate(KINDS)
             for m in re.finditer(pattern, text or "") if len(m[group]) >= fewest]
    return ",".join(f"{kind}:{a}:{b}" for a, _, b, kind in sorted(found))


def made_up_texts(n):
    r = random.Random(7)
    pieces = ["password", "PassWD", "secret", "token", "api_key", "APIKEY", ":", "=", " ", "'", '"', "AKIA", "x", "é", "😀", "\n", ".",
              "abcdef0123456789abcdef01", "Q7" * 8, "hello", "abc12"]
    return ["".join(r.choice(pieces) for _ in range(r.randrange(40))) for _ in range(n)]


def test_rules_find_what_plain_patterns_find(spark):
    texts = [*made_up_texts(300), None, "", "token=token:abcdefg", "a" * 200_000, "é password=abcdef " * 3000, "f" * 24 + "😀" + "e" * 24]
    docs = documents(spark, texts).withColumns({"by_rule": F.lit(1), "others": F.lit(2)})
    got = {r["doc_id"]: r["s"] for r in find_secrets(docs.union(docs.limit(5))).select("doc_id", spans_text(F.col("by_rule")).alias("s")).collect()}
    assert got == {i + 1: plain(t) for i, t in enumerate(texts)}


def test_query_counts_each_kind_wherever_it_stands(spark, scratch_dir):
    key, run = "AKIA" + "Z9" * 8, "0f" * 12
    texts = [*made_up_texts(100), f"{run} {key} token=abcdef", f"token=abcdef {run} password:abcdef {key} {run}", None, ""]
    documents(spark, texts).write.parquet(f"{scratch_dir}/documents.parquet")
    got = {r["doc_id"]: r[1:5] for r in secret_spans(spark, scratch_dir).collect()}
    spans = [plain(t) for t in texts]
    assert got == {i + 1: (*(s.count(f"{kind}:") for kind, *_ in KINDS), hashlib.sha256(s.encode()).hexdigest()) for i, s in enumerate(spans)}
    assert got[102][:3] == (2, 1, 2)


def test_models_add_random_strings_outside_of_rules(spark):
    r = random.Random(2)
    key = lambda n: "".join(r.choice("abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ0123456789") for _ in range(n))
    words = ["get", "element", "by", "class", "name", "customer", "order", "total", "report", "index", "value"]
    name = lambda: "_".join(r.choice(words) for _ in range(5))
    texts = [f"{prose(i, 5)} {name()} password: {key(18)} {name()}" for i in range(300)]
    texts += [f"{prose(i, 5)} {key(32)} {name()}" for i in range(40)]
    found = find_secrets(documents(spark, texts)).orderBy("doc_id").collect()
    assert not any(x["by_model"] for x in found[:300])
    assert [[s["value"] for s in x["by_model"]] for x in found[300:]] == [[t.split(" ")[5]] for t in texts[300:]]


def test_ratios_without_samples_and_matches_of_many_blocks(spark):
    ratios = fit_ratios(spark.createDataFrame([], "value string, is_random boolean"))
    assert max(map(abs, ratios.values())) < 1e-9
    row = spark.range(1).select(log_ratio(F.lit("Ab9-"), {("A", "b"): 1.5, ("9", "-"): -4.0}).alias("x"),
                                find_matches(F.lit("-ab" * 1000), "a(b)", 1).alias("m")).first()
    assert row["x"] == -2.5 and [(m["start"], m["end"], m["value"]) for m in row["m"]] == [(3 * i + 1, 3 * i + 3, "b") for i in range(1000)]


def test_empty_table(spark):
    assert find_secrets(documents(spark, [])).count() == 0
