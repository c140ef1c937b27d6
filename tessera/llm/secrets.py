"""Secrets in texts, by rules and by character models of random strings.

Rules find assignments such as ``password = ...``, access keys and long runs
of hexadecimal digits.  Other runs of letters, digits and punctuation are
judged by two character Markov models, one of random strings and one of
ordinary identifiers: the logarithm of the ratio of their likelihoods is the
sum of one figure for each pair of neighboring characters.

All steps are expressions on one row, so no text is shuffled.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.llm.scratch import Scratch

#: Characters of keys and identifiers.
CHARACTERS = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/_.=-"
_RUN = "[A-Za-z0-9+/_.=-]"
_NAMES = ("password", "passwd", "secret", "token", "apikey", "api_key")
_NAME = "(?i:password|passwd|secret|token|api_?key)"
_GIVES = r"""["']?\x20*[:=]\x20*["']?"""

#: Kind, pattern, group that holds the secret itself and its fewest characters.
RULES = (
    ("assign", f"{_NAME}{_GIVES}({_RUN}+)", 1, 6),
    ("access", "AKIA[A-Z0-9]{16,}", 0, 20),
    ("hex", "[0-9a-f]{24,}", 0, 24),
)



def _may_hold(text: Column, kind: str) -> Column:
    """A quick test that every text with a match of this kind passes."""
    if kind == "assign":
        return reduce(or_, [F.contains(F.lower(text), F.lit(name)) for name in _NAMES])
    return F.contains(text, F.lit("AKIA")) if kind == "access" else F.lit(True)


#: Fewest characters of a run that the models judge.
SHORTEST = 16
#: What marks a run that a rule deals with.
_KNOWN = f"{_NAME}|{RULES[1][1]}|{RULES[2][1]}"

#: How many pairs the overall frequency of a character counts for.
_LEAN = 10
#: Items that one running sum covers; appending to an array copies it.
_BLOCK = 200
_MATCHES = "array<struct<start:int,end:int,value:string>>"


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of a value that is worked out once, however often ``body`` uses it."""
    return F.get(F.transform(F.array(value), lambda x: body(x)), 0)


def _sums_before(items: Column) -> Column:
    """For each whole number of an array the sum of all before it."""
    def running(first: Column, steps: Column) -> Column:
        sums = F.aggregate(steps, F.array(first), lambda s, x: F.array_append(s, F.element_at(s, -1) + x))
        return F.slice(sums, F.lit(1), F.size(steps))

    def of_blocks(blocks: Column) -> Column:
        totals = F.transform(blocks, lambda b: F.aggregate(b, F.lit(0), lambda a, x: a + x))
        return F.flatten(F.zip_with(_let(totals, lambda t: running(F.lit(0), t)), blocks, running))

    last = (F.greatest(F.size(items) - 1, F.lit(0)) / _BLOCK).cast("int")
    return _let(F.transform(F.sequence(F.lit(0), last), lambda i: F.slice(items, i * _BLOCK + 1, _BLOCK)), of_blocks)


def find_matches(text: Column, pattern: str, group: int = 0) -> Column:
    """Matches of ``pattern``, leftmost first: an array of ``start``, ``end`` (code points, end exclusive) and ``value``.

    ``value`` is what ``group`` holds.  Matches must not be empty.  Null
    texts and texts without a match give an empty array.
    """
    def placed(values: Column, found: Column, between: Column) -> Column:
        steps = F.zip_with(found, F.slice(between, F.lit(1), F.size(found)),
                           lambda m, gap: F.struct(F.length(gap).alias("gap"), F.length(m).alias("size")))
        ends = _let(steps, lambda s: F.zip_with(
            _let(F.transform(s, lambda x: x["gap"] + x["size"]), _sums_before), s,
            lambda before, x: F.struct((before + x["gap"]).alias("start"), (before + x["gap"] + x["size"]).alias("end"))))
        return F.zip_with(ends, values, lambda x, v: F.struct(x["start"].alias("start"), x["end"].alias("end"), v.alias("value")))

    every = lambda group: F.regexp_extract_all(text, F.lit(pattern), F.lit(group))
    spans = _let(F.struct(every(group).alias("values"), every(0).alias("found"), F.split(text, pattern, -1).alias("between")),
                 lambda x: placed(x["values"], x["found"], x["between"]))
    return F.when(text.rlike(pattern), spans).otherwise(F.array().cast(_MATCHES))


def mark_strings(docs: DataFrame) -> DataFrame:
    """Every row of ``docs (doc_id, text)`` with the strings that may be secrets.

    Result: ``doc_id``, ``by_rule``, an array of ``start``, ``rule`` (the
    place in ``RULES``), ``end`` (code points, end exclusive), ``kind`` and
    ``value``, in this order, and ``others``, an array of ``start``, ``end``
    and ``value`` of long runs outside of those.  Rules may find the same place under
    several kinds.  Null and empty texts have neither; other columns don't matter.
    """
    def by_rule(rule: int) -> Column:
        kind, pattern, group, fewest = RULES[rule]
        matches = F.filter(find_matches(F.col("text"), pattern, group), lambda m: F.length(m["value"]) >= fewest)
        spans = F.transform(matches, lambda m: F.struct(
            m["start"].alias("start"), F.lit(rule).alias("rule"), m["end"].alias("end"), F.lit(kind).alias("kind"), m["value"].alias("value")))
        return F.when(_may_hold(F.col("text"), kind), spans).otherwise(F.array().cast(
            "array<struct<start:int,rule:int,end:int,kind:string,value:string>>"))

    runs = F.filter(find_matches(F.col("text"), f"{_RUN}{{{SHORTEST},}}"), lambda m: ~m["value"].rlike(_KNOWN))
    found = docs.select("doc_id", F.array_sort(F.concat(*map(by_rule, range(len(RULES))))).alias("by_rule"), runs.alias("runs"))
    # A run without a rule's mark can only be the value of an assignment, which ends where the run ends.
    others = _let(F.transform("by_rule", lambda s: s["end"]), lambda ends: F.filter("runs", lambda s: ~F.array_contains(ends, s["end"])))
    return found.select("doc_id", "by_rule", F.when(F.size("by_rule") * F.size("runs") > 0, others).otherwise(F.col("runs")).alias("others"))


def labelled_strings(marked: DataFrame) -> DataFrame:
    """Samples for the models out of ``mark_strings``: ``(value, is_random)``.

    What a rule finds counts as random if it holds both letters and digits; other long runs are ordinary if they don't.
    """
    kinds = F.array(F.struct(F.transform("by_rule", lambda m: m["value"]).alias("found"), F.lit(True).alias("is_random")),
                    F.struct(F.transform("others", lambda m: m["value"]).alias("found"), F.lit(False).alias("is_random")))
    return (marked.select(F.inline(kinds)).select(F.explode("found").alias("value"), "is_random")
            .where((F.col("value").rlike("[0-9]") & F.col("value").rlike("[A-Za-z]")) == F.col("is_random")))


def fit_ratios(samples: DataFrame, even: float = 0.5) -> dict[tuple[str, str], float]:
    """For each pair of neighboring characters the log-likelihood ratio of random to ordinary strings.

    ``samples`` has ``value`` and ``is_random``.  Pairs are counted by Spark
    over all samples; there are at most as many as pairs of ``CHARACTERS``.
    ``even`` is the chance that a random string's next character is any one,
    whatever was learned; keys of kinds that no sample shows depend on it.
    Without samples of either kind all characters are equally likely there.
    """
    pairs = samples.select("is_random", F.explode(F.regexp_extract_all(
        "value", F.lit(f"(?=({_RUN}{{2}}))."), F.lit(1))).alias("pair")).where("pair <> ''")
    seen = {(r["is_random"], *r["pair"]): r["count"] for r in pairs.groupBy("is_random", "pair").count().collect()}
    size = len(CHARACTERS)

    def chances(kind: bool) -> dict[tuple[str, str], float]:
        """Chance of each character after each other one; rare ones lean on how often the character occurs at all."""
        total = sum(n for (k, *_), n in seen.items() if k == kind)
        overall = {b: (sum(seen.get((kind, a, b), 0) for a in CHARACTERS) + 1) / (total + size) for b in CHARACTERS}
        after = {a: sum(seen.get((kind, a, b), 0) for b in CHARACTERS) for a in CHARACTERS}
        return {(a, b): (seen.get((kind, a, b), 0) + _LEAN * overall[b]) / (after[a] + _LEAN) for a in CHARACTERS for b in CHARACTERS}

    random, ordinary = chances(True), chances(False)
    return {pair: math.log(((1 - even) * random[pair] + even / size) / ordinary[pair]) for pair in ordinary}


def log_ratio(value: Column, ratios: dict[tuple[str, str], float]) -> Column:
    """How much likelier a string of ``CHARACTERS`` is as a random than as an ordinary one, as a natural logarithm."""
    table = F.split(F.lit(",".join(f"{ratios.get((chr(a), chr(b)), 0.0):.4f}" for a in range(128) for b in range(128))), ",")
    start = F.struct(F.lit(0.0).alias("total"), F.lit(0).alias("last"))
    step = lambda done, code: F.struct((done["total"] + F.get(table.cast("array<double>"), done["last"] * 128 + code)).alias("total"), code.alias("last"))
    return F.aggregate(F.transform(F.split(value, ""), lambda c: F.ascii(c)), start, step, lambda done: done["total"])


def judge_strings(marked: DataFrame, ratios: dict[tuple[str, str], float], least: float = 3.0) -> DataFrame:
    """``mark_strings`` with the other runs that are secrets by the models.

    Those hold a letter and have a ``log_ratio`` of ``least`` or more for each pair of neighbors.
    Result: ``doc_id``, ``by_rule`` and ``by_model``, which has the same fields.
    """
    random = F.filter("others", lambda m: m["value"].rlike("[A-Za-z]") & (log_ratio(m["value"], ratios) >= least * (F.length(m["value"]) - 1)))
    return marked.select("doc_id", "by_rule", F.transform(random, lambda m: F.struct(
        m["start"].alias("start"), F.lit(len(RULES)).alias("rule"), m["end"].alias("end"), F.lit("random").alias("kind"),
        m["value"].alias("value"))).alias("by_model"))


def find_secrets(docs: DataFrame) -> DataFrame:
    """Secrets of every row of ``docs (doc_id, text)``, by rules and by models that learn from what these rules find.

    See ``mark_strings`` and ``judge_strings`` for the result.  Rows that repeat are judged alike.
    """
    marked = Scratch(docs.sparkSession, "secrets").save(mark_strings(docs))
    return judge_strings(marked, fit_ratios(labelled_strings(marked)))


def spans_text(spans: Column) -> Column:
    """Spans as ``kind:start:end``, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
