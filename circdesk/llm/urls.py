"""Judging URLs by many rules while running few regular expressions.

Each rule is filed under the rarest of the words it requires. The words of a
URL fetch the rules filed under them, and only those are tried.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterator
from typing import NamedTuple

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

WORD = re.compile(r"[a-z0-9]+")
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


class UrlRule(NamedTuple):
    """``site``: ``host/path``, fits the host and its subdomains if the path starts so.

    Otherwise ``text`` is a pattern over host and path in lower case: ``*`` is
    any text, ``^`` a character that is no letter or digit, or either end.
    """

    text: str
    verdict: str
    site: bool = False

    def regex(self) -> re.Pattern:
        if self.site:
            return re.compile(r"(?:[^/]*\.)?" + re.escape(self.text))
        parts = {"*": ".*", "^": "(?:^|$|[^a-z0-9])"}
        return re.compile(".*?" + "".join(parts.get(c, re.escape(c)) for c in self.text), re.DOTALL)

    def words(self) -> list[str]:
        """Words that any URL fitting the rule has whole, between separators."""
        text = f"^{self.text}" if self.site else self.text
        whole = r"(?<![*a-z0-9])(?<!\A)[a-z0-9]+(?![*a-z0-9]|\Z)"
        return re.findall(whole, text.lower())


SITE_RULES = [
    UrlRule("net/", "block", site=True),
    UrlRule("example.net/en/", "allow", site=True),
    UrlRule("example.com/de/", "block", site=True),
    UrlRule("org/fr/", "allow", site=True),
]
#: Advertising, tracking, adult and gambling addresses.
PATTERN_RULES = [
    UrlRule(text, "block")
    for text in (
        "^adult^", "^porn^", "^xxx^", "^casino^", "^bets^", "^betting^", "^pills^", "^ads^", "^adserver^", "^doubleclick^",
        "^track^", "^tracker^", "^tracking^", "^click^track^", "^malware^", "^phishing^", "^spam^",
    )
]


def read_rules(spark: SparkSession, path: str) -> tuple[list[UrlRule], list[UrlRule]]:
    """Site rules and pattern rules from text files, for ``judge_urls``.

    A line is a verdict, ``site`` or ``pattern``, and the rule, as in
    ``block site example.com/de/``. Blank lines and those that start with ``#``
    are skipped; any other line is an error. Every worker holds all rules.
    """
    found: dict[str, list[UrlRule]] = {"site": [], "pattern": []}
    for line in sorted({row.value.strip() for row in spark.read.text(path).collect()}):
        if not line or line.startswith("#"):
            continue
        verdict, kind, text = [*line.split(maxsplit=2), "", ""][:3]
        if verdict not in ("allow", "block") or kind not in found or not text:
            raise ValueError(f"{line!r} is not a URL rule")
        found[kind].append(UrlRule(text, verdict, kind == "site"))
    return found["site"], found["pattern"]


def host_of(url: str | Column) -> Column:
    """The host: after the first ``://`` up to a slash, question mark, hash or the end, A-Z in lower case."""
    return F.translate(F.coalesce(F.regexp_extract(url, r"(?s)\A.*?://([^/?#]*)", 1), F.lit("")), UPPER, LOWER)


def path_of(url: str | Column) -> Column:
    """What follows the host up to a question mark, hash or the end."""
    return F.coalesce(F.regexp_extract(url, r"(?s)\A.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def file_rules(rules: list[UrlRule], counts: dict[str, int]) -> dict[str, list[int]]:
    """Rule numbers by the rarest word each requires; rules that require none are under the empty word."""
    filed = defaultdict(list)
    for number, rule in enumerate(rules):
        filed[min(rule.words(), key=lambda w: (counts.get(w, 0), w), default="")].append(number)
    return dict(filed)


def judge_urls(
    pages: DataFrame, site_rules: list[UrlRule], pattern_rules: list[UrlRule], url_col: str = "url", default: str = "allow"
) -> DataFrame:
    """``pages`` with ``host``, ``path``, ``rule``, ``pattern`` and ``verdict``.

    The longest fitting site rule decides (``rule``), else the longest fitting
    pattern (``pattern``), else ``default``. A null URL or one without ``://``
    has an empty host and path and the default verdict. Columns of ``pages``
    with these five names are replaced; repeated rows are judged each.
    """
    rules = [*site_rules, *pattern_rules]
    required = sorted({w for rule in rules for w in rule.words()})
    parts = pages.drop("host", "path", "rule", "pattern", "verdict").withColumns(
        {"host": host_of(url_col), "path": path_of(url_col)}
    )
    words = F.array_distinct(F.regexp_extract_all(F.lower(F.concat("host", "path")), F.lit("([a-z0-9]+)"), 1))
    seen = parts.select(F.explode(F.array_intersect(words, F.lit(required))).alias("word")).groupBy("word").count()
    filed = file_rules(rules, {r["word"]: r["count"] for r in seen.collect()})  # a row for each word of the rules at most

    @F.pandas_udf("rule string, pattern string, verdict string")
    def judge(batches: Iterator[tuple[pd.Series, pd.Series]]) -> Iterator[pd.DataFrame]:
        compiled = [rule.regex() for rule in rules]
        always = filed.get("", [])
        for hosts, paths in batches:
            found = []
            for host, path in zip(hosts, paths, strict=True):
                plain, lower = host + path, (host + path).lower()
                tried = {n for word in set(WORD.findall(lower)) for n in filed.get(word, ())}.union(always)
                fits = [rules[n] for n in tried if compiled[n].match(plain if rules[n].site else lower)]
                best = max(fits, key=lambda rule: (rule.site, len(rule.text), rule.text), default=None)
                site = best is not None and best.site
                found.append(
                    (best.text if site else None, None if site or best is None else best.text, best.verdict if best else default)
                )
            yield pd.DataFrame(found, columns=["rule", "pattern", "verdict"])

    return parts.withColumn("_judged", judge("host", "path")).select("*", "_judged.*").drop("_judged")
