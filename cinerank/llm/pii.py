"""Personal data in texts: patterns propose spans, checksums confirm them, nearby words adjust the score.

Everything here is Spark column expressions over one row at a time.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

CONTEXT_CHARS = 40
CONTEXT_BONUS = 0.3
LEAST_SCORE = 0.5
RUN = 64


def _digits(match: Column) -> Column:
    return F.regexp_replace(match, "[^0-9]", "")


def passes_luhn(match: Column) -> Column:
    """12 to 19 digits whose Luhn sum is a multiple of ten."""

    def total(digits: Column) -> Column:
        def add(acc: Column, i: Column) -> Column:
            digit = F.substring(digits, F.length(digits) - i, F.lit(1)).cast("int") * (1 + i % 2)
            return acc + F.when(digit > 9, digit - 9).otherwise(digit)

        return F.aggregate(F.sequence(F.lit(0), F.length(digits) - 1), F.lit(0), add)

    digits = _digits(match)
    return F.when(F.length(digits).between(12, 19), total(digits) % 10 == 0).otherwise(False)


def passes_mod97(match: Column) -> Column:
    """The IBAN check: with the first four signs moved to the end and letters as 10 to 35, the number leaves 1."""
    signs = F.regexp_replace(match, " ", "")
    moved = F.split(F.concat(F.substring(signs, F.lit(5), F.length(signs)), F.substring(signs, 1, 4)), "")

    def add(acc: Column, sign: Column) -> Column:
        code = F.ascii(sign)
        return F.when(code < 58, acc * 10 + code - 48).otherwise(acc * 100 + code - 55) % 97

    return F.aggregate(moved, F.lit(0), add) == 1


@dataclass(frozen=True)
class Rule:
    """What a kind of personal data looks like, how it is confirmed, and how sure a match is by itself."""

    kind: str
    pattern: str
    confirm: Callable[[Column], Column]
    score: float
    context: str


# Repeats are possessive and runs are entered at their start only, so a search
# takes time in proportion to the text; the matches are those of the plain form.
RULES = (
    Rule("email", r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++", lambda m: F.lit(True), 0.9, "e-?mail|contact|write"),
    Rule("ip", r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}", lambda m: m.rlike(r"^(?:0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])(?:\.|$)){4}"), 0.7, "ip|address|host|server"),
    Rule("card", r"[0-9](?:[\x20-]?+[0-9])++", passes_luhn, 0.8, "card|visa|payment|credit"),
    Rule("phone", r"\+[0-9][\x20().0-9-]+[0-9]", lambda m: F.length(_digits(m)).between(9, 15), 0.6, "phone|call|tel|mobile"),
    Rule("iban", r"(?<![A-Za-z0-9])[A-Z]{2}[0-9]{2}(?:\x20?[A-Z0-9]{4}){2,7}(?:\x20?[A-Z0-9]{1,3})?(?![A-Za-z0-9])", passes_mod97, 0.9, "iban|account|bank"),
    Rule("ssn", r"(?<![0-9-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![0-9-])", lambda m: ~m.rlike("^(?:000|666|9)|-00-|-0000$"), 0.3, "ssn|social security"),
)
BASE_KINDS = ("email", "ip", "card", "phone")


def _score(rule: Rule, before: Column) -> Column:
    """A match's score, raised when a word of its context stands shortly before it."""
    near = F.right(before, F.lit(CONTEXT_CHARS)).rlike(rf"(?i)\b(?:{rule.context})")
    return F.lit(rule.score) + F.when(near, CONTEXT_BONUS).otherwise(0.0)


def _running(values: Column, first: Column) -> Column:
    """``first`` and then the running totals of ``values`` on top of it."""
    return F.aggregate(values, F.array(first), lambda acc, v: F.concat(acc, F.array(F.element_at(acc, -1) + v)))


def running_totals(values: Column) -> Column:
    """Totals before each value, in runs, so that long arrays are not copied once per value."""
    runs = F.transform(F.sequence(F.lit(0), F.floor((F.size(values) - 1) / RUN).cast("int")), lambda i: F.slice(values, i * RUN + 1, F.lit(RUN)))
    sums = F.transform(runs, lambda run: F.aggregate(run, F.lit(0), lambda acc, v: acc + v))
    parts = F.zip_with(runs, F.slice(_running(sums, F.lit(0)), F.lit(1), F.size(runs)), lambda run, first: F.slice(_running(run, first), F.lit(1), F.size(run)))
    return F.flatten(parts)


def find_personal_data(docs: DataFrame, text_col: str = "text", spans_col: str = "spans") -> DataFrame:
    """``docs`` with an array of (start, rank, kind, end, score), ordered by start and then by rule.

    Positions count code points and ends are exclusive.  A null or empty text
    has no spans.  Spans of different kinds may overlap.  Other columns and
    repeated rows pass through; ``spans_col`` replaces a column of that name.
    """
    names = [c for c in docs.columns if c != spans_col]
    whole = docs.select(F.struct(*(F.col(f"`{c}`") for c in names)).alias("row"), F.coalesce(F.col(f"`{text_col}`"), F.lit("")).alias("text"))
    found = whole.select("row", "text", *(F.regexp_extract_all("text", F.lit(r.pattern), F.lit(0)).alias(r.kind) for r in RULES))
    # What lies between the matches gives their positions and their context.
    nothing = F.array().cast("array<string>")
    gaps = [F.when(F.size(r.kind) > 0, F.split("text", r.pattern, -1)).otherwise(nothing).alias(f"{r.kind}_gaps") for r in RULES]
    parts = found.select("row", *(r.kind for r in RULES), *gaps)

    def spans(rank: int, rule: Rule) -> Column:
        matches, before = F.col(rule.kind), F.slice(F.col(f"{rule.kind}_gaps"), F.lit(1), F.size(rule.kind))
        steps = F.zip_with(before, matches, lambda gap, match: F.length(gap) + F.length(match))
        placed = F.filter(F.arrays_zip(matches.alias("m"), before.alias("g"), running_totals(steps).alias("at")), lambda s: rule.confirm(s["m"]))

        def span(s: Column) -> Column:
            start = s["at"] + F.length(s["g"])
            return F.struct(start.alias("start"), F.lit(rank).alias("rank"), F.lit(rule.kind).alias("kind"), (start + F.length(s["m"])).alias("end"), _score(rule, s["g"]).alias("score"))

        return F.when(F.size(matches) > 0, F.filter(F.transform(placed, span), lambda s: s["score"] >= LEAST_SCORE))

    each = [F.coalesce(spans(i, r), F.array().cast("array<struct<start:int,rank:int,kind:string,end:int,score:double>>")) for i, r in enumerate(RULES)]
    return parts.select("row.*", F.array_sort(F.flatten(F.array(*each))).alias(spans_col))


def _masked(text: Column, rule: Rule) -> Column:
    def keep_or_mask(gap: Column, match: Column) -> Column:
        sure = rule.confirm(match) & (_score(rule, gap) >= LEAST_SCORE)
        return F.concat(gap, F.when(match.isNull(), "").when(sure, f"[{rule.kind.upper()}]").otherwise(match))

    matches = F.regexp_extract_all(text, F.lit(rule.pattern), F.lit(0))
    masked = F.array_join(F.zip_with(F.split(text, rule.pattern, -1), matches, keep_or_mask), "")
    return F.when(text.rlike(rule.pattern), masked).otherwise(text)


def mask_personal_data(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """``docs`` with every confirmed span of personal data in ``text_col`` replaced by its kind, such as ``[EMAIL]``.

    Rules apply one after another, each to the text that the ones before it
    left.  Texts without personal data, null ones included, stay as they are.
    """
    for rule in RULES:
        docs = docs.withColumn(text_col, _masked(F.col(f"`{text_col}`"), rule))
    return docs


def document_personal_data(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Numbers and positions of personal data in every document."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet").select("doc_id", "text")
    found = find_personal_data(docs)

    def written(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def count(kind: str) -> Column:
        return F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    base = F.filter("spans", lambda s: s["rank"] < len(BASE_KINDS))
    return found.select("doc_id", *map(count, BASE_KINDS), F.sha2(written(base), 256).alias("base_sha256"), written(F.col("spans")).alias("spans"))
