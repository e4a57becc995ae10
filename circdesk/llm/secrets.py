"""Scanning every version of a text for secrets, once.

Texts are addressed by their content. A ledger says which rules, in which
version, each content has been scanned with; only contents and rules that have
not met are scanned, and the findings hold for every place that has the content.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


class SecretRule(NamedTuple):
    """A pattern whose matches count if group ``part`` has ``least`` characters. Raise ``version`` with any change."""

    kind: str
    pattern: str
    least: int = 0
    part: int = 0
    version: int = 1

    @property
    def label(self) -> str:
        return f"{self.kind}@{self.version}"


BASE_RULES = [
    SecretRule(
        "assign",
        r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        least=8,
        part=2,
    ),
    SecretRule("access", r"AKIA[A-Z0-9]+", least=16),
    SecretRule("hex", r"[0-9a-f]+", least=32),
]
#: Private keys, signed web tokens, and access tokens that start with a known mark.
MORE_RULES = [
    SecretRule("private_key", r"-----BEGIN [A-Z ]{0,20}PRIVATE KEY-----[^-]*"),
    SecretRule("signed_token", r"eyJ[A-Za-z0-9_-]+\.eyJ[A-Za-z0-9_-]+\.[A-Za-z0-9_-]+"),
    SecretRule("marked_token", r"(?:gh[pousr]_|xox[abprs]-|sk_live_)[A-Za-z0-9-]+", least=20),
]
RULES = BASE_RULES + MORE_RULES
SPANS = "array<struct<start:int,rule:int,end:int>>"
LEDGER = f"content string, rules array<string>, spans {SPANS}"


def rule_spans(text: Column, rule: SecretRule, number: int) -> Column:
    """Where a rule matches, leftmost first and without overlap, in characters; the end is exclusive.

    Splitting by the pattern gives the lengths between matches, so sums of
    lengths give their places.
    """
    pattern = F.lit(rule.pattern)
    found = F.regexp_extract_all(text, pattern, 0)
    parts = found if rule.part == 0 else F.regexp_extract_all(text, pattern, rule.part)
    lengths = F.arrays_zip(
        F.slice(F.transform(F.split(text, rule.pattern, -1), F.char_length), 1, F.size(found)).alias("gap"),
        F.transform(found, F.char_length).alias("all"),
        F.transform(parts, F.char_length).alias("part"),
    )

    def place(state: Column, match: Column) -> Column:
        start = state["at"] + match["gap"]
        end = start + match["all"]
        span = F.array(F.struct(start.alias("start"), F.lit(number).alias("rule"), end.alias("end")))
        kept = F.when(match["part"] >= rule.least, F.concat(state["spans"], span)).otherwise(state["spans"])
        return F.struct(end.alias("at"), kept.alias("spans"))

    nothing = F.array().cast(SPANS)
    start = F.struct(F.lit(0).alias("at"), nothing.alias("spans"))
    placed = F.aggregate(lengths, start, place, lambda state: state["spans"])
    # a quick look first: few texts hold a match that is long enough
    likely = rule.pattern if rule.part or not rule.pattern.endswith("+") else f"{rule.pattern[:-1]}{{{_shortest(rule)},}}"
    return F.when(text.rlike(likely), placed).otherwise(nothing)


def _shortest(rule: SecretRule) -> int:
    """Repeats of the pattern's last part that a match of the least length has, its fixed beginning aside."""
    return max(1, rule.least - len(rule.pattern.partition("[")[0])) if "(" not in rule.pattern and "." not in rule.pattern else 1


def scan_new(texts: DataFrame, rules: list[SecretRule] = RULES, ledger: DataFrame | None = None) -> DataFrame:
    """New rows for the ledger: ``content`` (SHA-256), ``rules`` it has now been scanned with, and ``spans``.

    ``texts`` has ``content`` and ``text``. Contents are scanned once however
    often they occur, and only with those rules that the ledger doesn't list for
    them; a content that needs none is left out. Append the result to the ledger.
    """
    contents = texts.select("content", "text").dropDuplicates(["content"])
    known = F.array().cast("array<string>")
    if ledger is not None:
        scanned = ledger.groupBy("content").agg(F.flatten(F.collect_set("rules")).alias("known"))
        contents = contents.join(scanned, "content", "left")
        known = F.coalesce("known", known)
    labels = F.array(*[F.lit(rule.label) for rule in rules])
    pending = contents.withColumn("rules", F.array_except(labels, known)).where(F.size("rules") > 0)
    spans = [
        F.when(F.array_contains("rules", rule.label), rule_spans(F.col("text"), rule, number)).otherwise(F.array().cast(SPANS))
        for number, rule in enumerate(rules)
    ]
    return pending.select("content", "rules", F.array_sort(F.concat(*spans)).alias("spans"))


def address_contents(rows: DataFrame, text_col: str = "text") -> DataFrame:
    """``rows`` with ``text`` (null: empty) and its address ``content``."""
    return rows.withColumn("text", F.coalesce(text_col, F.lit(""))).withColumn("content", F.sha2("text", 256))


def find_secrets(docs: DataFrame, rules: list[SecretRule] = RULES, ledger: DataFrame | None = None) -> DataFrame:
    """``doc_id``, ``content`` and ``spans`` of every document, by the ledger and a scan of what it lacks.

    Each span has ``start``, ``rule`` (its number in ``rules``) and ``end``; they
    are sorted in this order. A null or empty text has none. Repeated rows are
    returned each. A ledger has to come from the same list of rules, in which
    versions may have been raised since.
    """
    versions = address_contents(docs.select("doc_id", "text"))
    found = scan_new(versions, rules, ledger).select("content", "spans")
    if ledger is not None:
        found = found.union(_current_spans(ledger, rules))
        found = found.groupBy("content").agg(_joined_spans())
    return _of_documents(versions, found)


def _current_spans(ledger: DataFrame, rules: list[SecretRule]) -> DataFrame:
    """Contents of a ledger with the spans that rules found in their present versions."""
    current = F.array(*[F.lit(rule.label) for rule in rules])
    is_current = lambda span: F.array_contains("rules", F.get(current, span["rule"]))
    return ledger.where(F.arrays_overlap("rules", current)).select("content", F.filter("spans", is_current).alias("spans"))


def _joined_spans() -> Column:
    return F.array_sort(F.array_distinct(F.flatten(F.collect_list("spans")))).alias("spans")


def _of_documents(versions: DataFrame, found: DataFrame) -> DataFrame:
    return versions.select("doc_id", "content").join(found, "content").select("doc_id", "content", "spans")


def scan_with_ledger(docs: DataFrame, ledger_path: str, rules: list[SecretRule] = RULES) -> DataFrame:
    """As ``find_secrets``, by a ledger that is kept as a table at ``ledger_path``.

    The ledger is brought up to date first: it grows by contents that it lacks
    and by rules that are new or raised since. Scanning the same documents again
    adds nothing. A missing table is started.
    """
    spark = docs.sparkSession
    versions = address_contents(docs.select("doc_id", "text"))
    try:
        ledger = spark.read.schema(LEDGER).parquet(ledger_path)
    except AnalysisException as missing:
        if missing.getCondition() != "PATH_NOT_FOUND":
            raise
        ledger = None
    scan_new(versions, rules, ledger).write.mode("append").parquet(ledger_path)
    found = _current_spans(spark.read.schema(LEDGER).parquet(ledger_path), rules)
    return _of_documents(versions, found.groupBy("content").agg(_joined_spans()))


def span_list(spans: Column, rules: list[SecretRule]) -> Column:
    """Spans as ``kind:start:end``, joined by commas."""
    kinds = F.array(*[F.lit(rule.kind) for rule in rules])
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", F.get(kinds, s["rule"]), s["start"], s["end"])), ",")


def masked(text: Column, spans: Column, mask: str = "[secret]") -> Column:
    """The text with each span, or run of overlapping spans, replaced by ``mask``."""

    def copy(state: Column, span: Column) -> Column:
        gap = F.substring(text, state["at"] + 1, F.greatest(span["start"] - state["at"], F.lit(0)))
        mark = F.when(span["start"] >= state["at"], mask).otherwise("")
        return F.struct(F.greatest(state["at"], span["end"]).alias("at"), F.concat(state["out"], gap, mark).alias("out"))

    def finish(state: Column) -> Column:
        return F.concat(state["out"], F.substring(text, state["at"] + 1, F.char_length(text)))

    start = F.struct(F.lit(0).alias("at"), F.lit("").alias("out"))
    return F.when(F.size(spans) > 0, F.aggregate(spans, start, copy, finish)).otherwise(text)
