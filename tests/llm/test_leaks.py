"""Planted questions, word for word and with other values, among clean texts made up for the test."""

from __future__ import annotations

import random
import re

import pytest

from tessera.llm import leaks
from tests.llm.helpers import documents, prose

QUESTION = ("A train leaves Boston at 7.30 and covers 120 miles before Anna boards. "
            "If Anna rides another 120 miles, how far is Boston from where she gets off?")
CHANGED = ("A train leaves New York at 9 and covers 85 km before Omar boards. "
           "If Omar rides another 85 km, how far is New York from where she gets off?")
MIXED_UP = ("A train leaves New York at 9 and covers 85 km before Omar boards. "
            "If Lena rides another 31 km, how far is Paris from where she gets off?")


@pytest.mark.parametrize("most", [1_000_000, 7])
def test_finds_questions_with_consistent_values_only(spark, monkeypatch, most):
    monkeypatch.setattr(leaks, "PASS_WINDOWS", most)
    pad = prose(1, 300)
    texts = [f"{pad}. {QUESTION} {pad}", f"{pad}. {CHANGED}", f"{pad}. {MIXED_UP}", QUESTION.lower().replace(" ", "\n"),
             pad, None, "", "Short one.", prose(2, 40_000)]
    items = spark.createDataFrame([(7, QUESTION), (8, None), (9, "too short"), (10, prose(3, 20))], "item_id long, text string")
    got = {(r.doc_id, r.item_id): r for r in leaks.find_leaks(documents(spark, texts), items.union(items)).collect()}
    assert {(1, 7), (2, 7)} <= set(got) and {d for d, _ in got} <= {1, 2, 4}
    assert got[1, 7].coverage == 1 and not got[1, 7].reworded and got[2, 7].reworded
    assert leaks.find_leaks(documents(spark, texts), items.limit(0)).count() == 0
    assert leaks.find_leaks(documents(spark, texts).limit(0), items).count() == 0


def test_a_missed_mention_or_equal_new_values_hide_nothing(spark):
    missed = QUESTION.replace("another 120", "another 121")
    items = spark.createDataFrame([(7, QUESTION), (8, "Today Anna buys 3 red apples and then 4 green pears at the market.")],
                                  "item_id long, text string")
    texts = [missed, CHANGED.replace("another 85", "another 86"), "Today Omar buys 5 red apples and then 5 green pears at the market.",
             MIXED_UP]
    got = {(r.doc_id, r.item_id): r.coverage for r in leaks.find_leaks(documents(spark, texts), items).collect()}
    assert set(got) == {(1, 7), (2, 7), (3, 8)} and got[3, 8] == 1 and 0.7 < got[1, 7] < 1


@pytest.mark.parametrize("asked, given", [
    ("A shop sells three pens for two dollars, so how much do nine pens cost there?",
     "A shop sells six pens for four dollars, so how much do twenty five pens cost there?"),
    ("A runner covers 5 km before noon and then walks another 3 km back to the start.",
     "A runner covers 12km before noon and then walks another 7km back to the start."),
    ("Anna has 12 apples. Anna gives Ben 5 of them. How many apples are left for Anna?",
     "Omar has 31 apples. Omar gives Lena 8 of them. How many apples are left for Omar?"),
    (QUESTION, QUESTION.lower()), (QUESTION, QUESTION.upper())])
def test_number_words_glued_units_opening_names_and_other_case(spark, asked, given):
    items = spark.createDataFrame([(7, asked)], "item_id long, text string").selectExpr("*", "'x' form", "1 coverage")
    clean = "A shop sells pens. Anna has a runner who covers the floor before noon, and two dollars are left for Ben there."
    docs = documents(spark, [f"{prose(1, 50)}.\n{given}", clean, asked]).selectExpr("*", "1 window", "2 item_id")
    got = {r.doc_id: r.coverage for r in leaks.find_leaks(docs, items).collect()}
    assert set(got) == {1, 3} and got[1] > 0.9 and got[3] == 1


def plain_template(text):
    """Words of a text, with placeholders, and the values of the latter, worked out word by word."""
    out, before, end = [], None, 0
    for m in re.finditer(r"\d+(?:[.,]\d+)*|[^\W\d_]+", text):
        word, opens = m[0], not out or re.search(r'[.!?:;\n"]', text[end: m.start()])
        spelled = word.lower() in leaks.NUMBER_WORDS
        if word[0].isdigit() or spelled:
            kind = "number"
        elif before == "number" and not opens and word.lower() in leaks.UNITS:
            kind = "unit"
        else:
            kind = "name" if re.match("[A-Z][^A-Z]", word) else None
        if not opens and before and (kind == before == "name" or spelled and before == "number"):
            out[-1] = (kind, text[start: m.end()].lower())
        else:
            start = m.start()
            out.append((kind, word.lower()))
        before, end = kind, m.end()
    return out


def plain_coverage(text, item):
    """Best share of the item's windows that a document has, by comparing each window with each."""
    best = 0
    for form in (item, item.lower()):
        a, b = plain_template(form), plain_template(text)
        n, seen = len(a) - leaks.WINDOW + 1, []
        for i in range(n):
            for j in range(len(b) - leaks.WINDOW + 1):
                pairs = list(zip(range(i, i + leaks.WINDOW), a[i: i + leaks.WINDOW], b[j: j + leaks.WINDOW]))
                if all(x[0] == y[0] and (x[0] or x[1] == y[1]) for _, x, y in pairs):
                    slots = [(k, x[1], y[1]) for k, x, y in pairs if x[0]]
                    seen.append({"shift": j - i, "place": i, "slots": [s[0] for s in slots],
                                 "asked": [s[1] for s in slots], "given": [s[2] for s in slots]})
        if n > 0:
            best = max(best, leaks.agreeing_windows(seen)[0] / n)
    return best


def test_matches_a_comparison_of_all_windows(spark):
    r = random.Random(5)
    words = "Anna Ben has gives apples 12 5km 3.5 two twenty km the The of and. left? days 7th".split()
    items = [" ".join(r.choices(words, k=r.randrange(4, 12))) for _ in range(12)]
    texts = []
    for _ in range(60):
        text = " ".join([*r.choices(words, k=5), r.choice(items), *r.choices(words, k=5)])
        texts.append(r.choice([text, text.lower(), text.replace("Anna", "Omar"), text.replace("12", "40").replace("two", "six")]))
    table = spark.createDataFrame(list(enumerate(items)), "item_id long, text string")
    got = {(x.doc_id, x.item_id): round(x.coverage, 9) for x in leaks.find_leaks(documents(spark, texts), table).collect()}
    want = {(d, i): round(plain_coverage(t, item), 9) for d, t in enumerate(texts, 1) for i, item in enumerate(items)}
    assert got == {k: v for k, v in want.items() if v >= 0.5} and len(got) > 50
