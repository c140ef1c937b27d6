"""URL filtering by pattern rules that are indexed by their rarest literal token.

A rule's regular expression runs only against URLs that hold a token which
every URL it fits must hold.  Of the rule's tokens, the one that is rarest in
the URLs at hand leads to it, so a common host label costs nothing.
"""

from __future__ import annotations

import re
from collections.abc import Iterable
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_TOKEN = "[0-9a-z]+"
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


class Rule(NamedTuple):
    """``pattern`` is searched in host and path, written together.

    ``tokens`` are runs of a-z and 0-9 that a fitting URL holds whole (in
    lower case); a rule without any is tried on every URL.  Of the rules that
    fit a URL the one of the highest ``rank`` decides, and of those the first by name.
    """

    name: str
    pattern: str
    tokens: tuple[str, ...]
    verdict: str
    rank: int


def site_rule(verdict: str, site: str) -> Rule:
    """A rule such as ``example.org/es/`` for a host, its subdomains and all paths that begin so; longer ones win."""
    tokens = re.findall(_TOKEN, site.lower())
    if re.search("[0-9A-Za-z]$", site):
        tokens = tokens[:-1]
    return Rule(site, rf"^(?:[^/]*\.)?\Q{site}\E", tuple(tokens), verdict, 1000 + len(site))


#: Pages that hold no text worth keeping, wherever they are; any site rule goes before them.
PAGE_RULES = (
    Rule("login page", r"/(?i:log-?in|sign-?in)(?:/|\.[a-z]+$|$)", (), "block", 1),
    Rule("shopping cart", r"/(?i:cart|checkout)(?:/|\.[a-z]+$|$)", (), "block", 1),
    Rule("administration", r"/(?i:wp-admin)(?:/|$)", ("wp", "admin"), "block", 1),
)


def host_and_path(pages: DataFrame) -> DataFrame:
    """Adds ``host`` (A-Z in lower case) and ``path`` of ``url``; both are empty without ``://``."""
    at = F.instr("url", "://")
    rest = F.when(at > 0, F.substring("url", at + 3, F.length("url"))).otherwise("")
    return pages.withColumns({
        "host": F.translate(F.regexp_extract(rest, "^[^/?#]*", 0), _UPPER, _LOWER),
        "path": F.regexp_extract(rest, "^[^/?#]*([^?#]*)", 1)})


def judge_urls(pages: DataFrame, rules: Iterable[Rule], default: str = "allow") -> DataFrame:
    """Every row of ``pages`` (``page_id``, ``url``) with the rule that decides it.

    Result: ``page_id``, ``host``, ``path``, ``rule`` (null if none fits) and
    ``verdict`` (then ``default``).  Null URLs and URLs without ``://`` have
    an empty host and path.  Repeated rows are judged alike.  Equal
    URLs are looked up once, which also keeps a very common URL from
    piling up.
    """
    spark = pages.sparkSession
    urls = host_and_path(pages.select("page_id", "url")).drop("url")
    table = spark.createDataFrame([(*r[:2], list(r.tokens) or [""], *r[3:]) for r in rules],
                                  "name string, pattern string, tokens array<string>, verdict string, rank int")
    distinct = urls.select("host", "path").distinct()
    held = distinct.select("*", F.explode(F.array_append(F.array_distinct(
        F.regexp_extract_all(F.lower(F.concat("host", "path")), F.lit(_TOKEN), F.lit(0))), "")).alias("token"))
    wanted = table.select("*", F.explode("tokens").alias("token"))
    seen = held.join(wanted.select("token").distinct(), "token").groupBy("token").count()
    index = (wanted.join(seen, "token", "left")
             .groupBy("name", "pattern", "verdict", "rank")
             .agg(F.min_by("token", F.struct(F.coalesce("count", F.lit(0)), "token")).alias("token")))
    best = (held.join(index, "token").where(F.expr("regexp_like(concat(host, path), pattern)"))
            .groupBy("host", "path").agg(F.min_by(F.struct("name", "verdict"), F.struct(-F.col("rank"), "name")).alias("best")))
    return urls.join(best, ["host", "path"], "left").select(
        "page_id", "host", "path", F.col("best.name").alias("rule"),
        F.coalesce("best.verdict", F.lit(default)).alias("verdict"))
