"""Find secrets in texts through a trigram inverted index.

Each rule is a regular expression.  From its parse tree comes a Boolean trigram
query: in one of its alternatives, every trigram of the fixed strings must
occur.  The index lists the documents of each trigram that a rule asks for; a
rule's postings are intersected, and only the documents left are matched
against the expression.  Rules without a fixed string of three characters scan
every text.  All of it is DataFrame expressions.
"""

from __future__ import annotations

from dataclasses import dataclass
from re import _parser

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dockline.sources.tables import read_table


@dataclass(frozen=True)
class Rule:
    """A kind of secret: its expression, and the length that a group must reach."""

    kind: str
    pattern: str
    group: int = 0
    least: int = 1


# Order decides ties between spans that start together.
BASE_RULES = (
    Rule("assign", r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 6),
    Rule("access", r"AKIA[A-Z0-9]{16,}"),
    Rule("hex", r"[0-9a-f]{24,}"),
)
# Widely documented formats that the base rules miss.
MORE_RULES = (
    Rule("private_key", r"-----BEGIN [A-Z ]*PRIVATE KEY-----"),
    Rule("github", r"ghp_[A-Za-z0-9]{36}|github_pat_[A-Za-z0-9_]{22,}"),
    Rule("slack", r"xox[abprs]-[A-Za-z0-9-]{20,}"),
)
RULES = BASE_RULES + MORE_RULES


def _fixed_strings(tree) -> list[str]:
    """The fixed strings of each alternative, in order, with a line end where anything may stand."""
    found = [""]
    for kind, value in tree:
        name = str(kind)
        if name == "LITERAL":
            more = [chr(value)]
        elif name == "BRANCH":
            more = [text for branch in value[1] for text in _fixed_strings(branch)]
        elif name == "SUBPATTERN":
            more = _fixed_strings(value[3])
        elif name == "MAX_REPEAT" and value[0] > 0:
            more = [text + "\n" for text in _fixed_strings(value[2])]
        else:
            more = ["\n"]
        found = [a + b for a in found for b in more]
    return found


def trigram_query(pattern: str) -> list[list[str]]:
    """Alternatives of lower-case trigrams that a match must hold; empty if some alternative has none."""
    alternatives = []
    for text in _fixed_strings(_parser.parse(pattern)):
        runs = text.lower().split("\n")
        alternatives.append(sorted({run[i:i + 3] for run in runs for i in range(len(run) - 2)}))
    return alternatives if all(alternatives) else []


def trigram_postings(documents: DataFrame, trigrams: list[str]) -> DataFrame:
    """The inverted index for ``trigrams``: ``trigram``, ``doc_id``, ``content`` (hash of the text)."""
    lower = F.lower("text")
    held = F.filter(F.array(*[F.when(F.contains(F.col("lower"), F.lit(t)), F.lit(t)) for t in trigrams]), F.isnotnull)
    return (documents.select("doc_id", F.xxhash64("text").alias("content"), lower.alias("lower"))
            .select("doc_id", "content", F.explode(held).alias("trigram")))


def candidate_rules(documents: DataFrame, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """Documents whose postings satisfy a rule's trigram query: ``doc_id``, ``content``, ``kinds``."""
    asked = {rule.kind: trigram_query(rule.pattern) for rule in rules}
    trigrams = sorted({t for query in asked.values() for alternative in query for t in alternative})
    postings = trigram_postings(documents, trigrams).groupBy("doc_id", "content").agg(F.collect_set("trigram").alias("held"))
    # A set holds at most the trigrams of the rules.
    satisfied = F.array(*[F.when(F.exists(F.array(*[F.array(*map(F.lit, alternative)) for alternative in query]),
                                          lambda a: F.size(F.array_except(a, "held")) == 0), F.lit(kind))
                          for kind, query in asked.items() if query])
    return postings.select("doc_id", "content", F.filter(satisfied, F.isnotnull).alias("kinds")).where("size(kinds) > 0")


def _spans(rule: Rule, text: Column) -> Column:
    """Spans of a rule's matches, left to right, as structs of start, end, order and kind.

    The texts between the matches give the positions.
    """
    pattern = F.lit(rule.pattern)
    parts = F.arrays_zip(F.split(text, rule.pattern, -1).alias("gap"), F.regexp_extract_all(text, pattern, F.lit(0)).alias("all"),
                         F.regexp_extract_all(text, pattern, F.lit(rule.group)).alias("checked"))
    order = F.lit([r.kind for r in RULES].index(rule.kind) if rule in RULES else len(RULES))
    empty = F.array().cast("array<struct<start:int,end:int,order:int,kind:string>>")

    def step(state: Column, part: Column) -> Column:
        start = state["at"] + F.length(part["gap"])
        end = start + F.coalesce(F.length(part["all"]), F.lit(0))
        span = F.struct(start.alias("start"), end.alias("end"), order.alias("order"), F.lit(rule.kind).alias("kind"))
        kept = F.when(F.length(part["checked"]) >= rule.least, F.concat(state["spans"], F.array(span))).otherwise(state["spans"])
        return F.struct(end.alias("at"), kept.alias("spans"))

    found = F.aggregate(parts, F.struct(F.lit(0).alias("at"), empty.alias("spans")), step, lambda state: state["spans"])
    return F.when(text.rlike(rule.pattern), found).otherwise(empty)


def find_secrets(documents: DataFrame, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """All input rows and columns as ``row``, with ``spans``: the secrets in the text.

    A span is a struct of ``start`` and ``end`` (code points, end exclusive),
    ``order`` and ``kind``, sorted by start and then by the order of the rules.
    Matches of one rule do not overlap; those of different rules may.  Null and
    empty texts have no spans.
    """
    candidates = candidate_rules(documents, rules).toDF("candidate_id", "candidate_content", "kinds")
    rows = documents.select(F.struct(*[documents[c] for c in documents.columns]).alias("row"))
    joined = rows.join(candidates, F.col("row.doc_id").eqNullSafe(F.col("candidate_id"))
                       & (F.xxhash64("row.text") == F.col("candidate_content")), "left")
    none = F.array().cast("array<struct<start:int,end:int,order:int,kind:string>>")
    text = F.coalesce(F.col("row.text"), F.lit(""))
    found = [F.when(F.array_contains("kinds", rule.kind), _spans(rule, text)).otherwise(none) if trigram_query(rule.pattern)
             else _spans(rule, text) for rule in rules]
    return joined.select("row", F.array_sort(F.concat(*[F.coalesce(f, none) for f in found]),
                                             lambda a, b: F.when(a["start"] != b["start"], a["start"] - b["start"]).otherwise(a["order"] - b["order"])).alias("spans"))


def spans_text(spans: Column) -> Column:
    """Spans as ``kind:start:end``, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")


def mask_secrets(documents: DataFrame, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """The same rows and columns with every secret in ``text`` replaced by ``[kind]``.

    Of overlapping spans the first names the whole stretch.  Documents without
    secrets stay as they are.
    """
    found = find_secrets(documents, rules)
    text = F.col("row.text")

    def step(state: Column, span: Column) -> Column:
        gap = F.concat(state["out"], F.substring(text, state["at"] + 1, span["start"] - state["at"]), F.lit("["), span["kind"], F.lit("]"))
        return F.struct(F.greatest(state["at"], span["end"]).alias("at"), F.when(span["start"] >= state["at"], gap).otherwise(state["out"]).alias("out"))

    masked = F.aggregate("spans", F.struct(F.lit(0).alias("at"), F.lit("").alias("out")), step,
                         lambda state: F.concat(state["out"], F.substring(text, state["at"] + 1, F.length(text))))
    columns = [F.when(F.size("spans") > 0, masked).otherwise(text).alias(c) if c == "text" else F.col("row")[c].alias(c) for c in documents.columns]
    return found.select(*columns)


def secret_report(documents: DataFrame) -> DataFrame:
    """Counts and places of the secrets of every document.

    Returns one row per input row: ``doc_id``, ``n_assign``, ``n_access``,
    ``n_hex``, ``base_sha256`` (of the base rules' spans as text) and ``spans``
    (of all rules, as text).
    """
    base = [rule.kind for rule in BASE_RULES]
    kinds = F.transform("spans", lambda s: s["kind"])
    counts = [(F.size(kinds) - F.size(F.array_remove(kinds, kind))).cast("long").alias(f"n_{kind}") for kind in base]
    own = F.filter("spans", lambda s: s["kind"].isin(base))
    return find_secrets(documents.select("doc_id", "text")).select(
        F.col("row.doc_id").alias("doc_id"), *counts, F.sha2(spans_text(own).cast("binary"), 256).alias("base_sha256"),
        spans_text(F.col("spans")).alias("spans"))


def document_secrets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Secrets of all documents of a folder of tables."""
    return secret_report(read_table(spark, tables_dir, "documents"))
