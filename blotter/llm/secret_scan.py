"""Secret scan driven by a trigram index.

From each rule's regular expression a Boolean trigram query is derived: texts that can match
must hold all trigrams of one of the strings in each clause.  The index keeps one posting
bitmap per trigram, laid out along the rows of the table: bit t of a row's ``postings``
says that the row is in the posting list of trigram t.  Intersecting posting lists is a
bitwise AND in place, needs no shuffle, and only the rows left over are verified with the
regular expression.  Rules without a mandatory trigram scan every text.
"""

from __future__ import annotations

from re import _constants as kinds
from re import _parser as regex_parser
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from blotter.llm.frames import let, pick


class Rule(NamedTuple):
    """A kind of secret: matches of ``pattern`` whose ``group`` has at least ``shortest`` characters."""

    kind: str
    pattern: str
    group: int = 0
    shortest: int = 1


# Assignments, access keys and long hexadecimal runs.
BASE_RULES = (
    Rule("assign", r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 6),
    Rule("access", r"AKIA[A-Z0-9]+", 0, 20),
    Rule("hex", r"[0-9a-f]{24,}"),
)
# Published formats of code hosting tokens, chat tokens and private key files.
FORMAT_RULES = (
    Rule("hosting", r"gh[opusr]_[A-Za-z0-9]{36,}"),
    Rule("chat", r"xox[abprs]-[A-Za-z0-9-]{10,}"),
    Rule("private", r"-----BEGIN [A-Z ]*PRIVATE KEY-----"),
)

_MOST_STRINGS = 64
_BITS = 62
_SPAN = "array<struct<start:int,place:int,end:int>>"


def mandatory_strings(pattern: str) -> list[set[str]]:
    """Clauses of lower-case strings; every match holds at least one string of each clause.

    Strings under three characters say nothing about trigrams; a clause with one is left out,
    and so is a string that holds another one of its clause.
    """
    clauses, current = [], {""}
    for item in regex_parser.parse(pattern):
        options = _strings([item])
        if options is not None and len(current) * len(options) <= _MOST_STRINGS:
            current = {a + b for a in current for b in options}
        else:
            clauses.append(current)
            current = options or {""}
    clauses.append(current)
    return [{s for s in c if not any(t in s for t in c - {s})} for c in clauses if min(map(len, c)) >= 3]


def _strings(items) -> set[str] | None:
    """All strings a piece of a parsed expression can match, in lower case; None if too many."""
    found = {""}
    for kind, value in items:
        if kind is kinds.LITERAL:
            options = {chr(value).lower()}
        elif kind is kinds.IN and all(k is kinds.LITERAL for k, _ in value):
            options = {chr(v).lower() for _, v in value}
        elif kind is kinds.SUBPATTERN:
            options = _strings(value[-1])
        elif kind is kinds.BRANCH:
            branches = [_strings(b) for b in value[1]]
            options = None if None in branches else set().union(*branches)
        elif kind is kinds.MAX_REPEAT and value[1] == 1:
            inner = _strings(value[2])
            options = None if inner is None else inner | ({""} if value[0] == 0 else set())
        else:
            options = None
        if options is None or len(found) * len(options) > _MOST_STRINGS:
            return None
        found = {a + b for a in found for b in options}
    return found


def _trigrams(text: str) -> set[str]:
    return {text[i:i + 3] for i in range(len(text) - 2)}


def indexed_trigrams(rules: tuple[Rule, ...]) -> list[str]:
    """The trigrams any of the rules asks for, in the order of their bits."""
    return sorted({t for r in rules for clause in mandatory_strings(r.pattern) for s in clause for t in _trigrams(s)})


def postings(text: Column, trigrams: list[str]) -> Column:
    """Posting bits of a lower-cased text, ``_BITS`` trigrams to a long."""
    words = [trigrams[i:i + _BITS] for i in range(0, len(trigrams), _BITS)]
    bits = [[F.when(F.contains(text, F.lit(t)), F.lit(1 << i)).otherwise(F.lit(0)).cast("long") for i, t in enumerate(w)]
            for w in words]
    return F.array(*(sum(b[1:], b[0]) for b in bits)) if bits else F.array().cast("array<long>")


def may_match(rule: Rule, trigrams: list[str], index: Column) -> Column:
    """The rule's trigram query over the posting bits; true for a rule without mandatory trigrams."""
    query = F.lit(True)
    for clause in mandatory_strings(rule.pattern):
        some = F.lit(False)
        for string in sorted(clause):
            places = [trigrams.index(t) for t in _trigrams(string)]
            every = F.lit(True)
            for word in sorted({p // _BITS for p in places}):
                mask = F.lit(sum(1 << p % _BITS for p in places if p // _BITS == word)).cast("long")
                every = every & (F.get(index, F.lit(word)).bitwiseAND(mask) == mask)
            some = some | every
        query = query & some
    return query


def rule_spans(text: Column, rule: Rule, place: int) -> Column:
    """Spans (start, place, end) of the rule's matches, left to right without overlap.

    Positions count code points.  They come from the lengths of the matches and of the
    pieces between them.
    """
    pattern = F.lit(rule.pattern)
    gaps = F.transform(F.split(text, rule.pattern, -1), F.length)
    sizes = F.transform(F.regexp_extract_all(text, pattern, F.lit(0)), F.length)
    values = F.transform(F.regexp_extract_all(text, pattern, F.lit(rule.group)), F.length)
    matches = F.arrays_zip(gaps.alias("gap"), sizes.alias("size"), values.alias("value"))

    def spans(found: Column) -> Column:
        ends = running_sums(F.transform(found, lambda m: m["gap"] + m["size"]))
        placed = F.filter(F.arrays_zip(found.alias("match"), ends.alias("end")), lambda m: m["match"]["value"] >= rule.shortest)
        return F.transform(placed, lambda m: F.struct(
            (m["end"] - m["match"]["size"]).alias("start"), F.lit(place).alias("place"), m["end"].alias("end")))

    # The piece after the last match belongs to none.
    return let(F.filter(matches, lambda m: m["size"].isNotNull()), spans)


def running_sums(numbers: Column) -> Column:
    """The sum up to each element of an array of integers.

    Arrays cannot be added to in place, so an array of n numbers is summed in blocks of
    about the square root of n: what is copied stays small in texts with very many matches.
    """
    def sums(block: Column, start: Column) -> Column:
        return F.aggregate(block, F.array(start), lambda done, n: F.concat(done, F.array(F.element_at(done, -1) + n)))

    def in_blocks(values: Column) -> Column:
        width = F.ceil(F.sqrt(F.size(values))).cast("int")
        blocks = F.transform(F.sequence(F.lit(1), F.size(values), width), lambda i: F.slice(values, i, width))
        return let(blocks, lambda parts: F.flatten(F.zip_with(
            parts, sums(F.transform(parts, lambda p: F.aggregate(p, F.lit(0), lambda a, n: a + n)), F.lit(0)),
            lambda part, start: F.when(part.isNotNull(), F.slice(sums(part, start), F.lit(2), F.size(part))).otherwise(
                F.array().cast("array<int>")))))

    return let(numbers, lambda values: F.when(F.size(values) > 0, in_blocks(values)).otherwise(F.array().cast("array<int>")))


def scan(docs: DataFrame, rules: tuple[Rule, ...] = BASE_RULES + FORMAT_RULES) -> DataFrame:
    """doc_id and ``found``: the spans (start, place of the rule, end) of all secrets in order.

    NULL counts as empty text.
    """
    trigrams = indexed_trigrams(rules)
    texts = pick(docs, "doc_id", "text").withColumn("text", F.coalesce("text", F.lit("")))
    indexed = texts.withColumn("postings", postings(F.lower("text"), trigrams))
    text, index, none = F.col("text"), F.col("postings"), F.array().cast(_SPAN)
    spans = [F.when(may_match(r, trigrams, index) & text.rlike(r.pattern), rule_spans(text, r, i)).otherwise(none)
             for i, r in enumerate(rules)]
    return indexed.select("doc_id", F.array_sort(F.concat(*spans)).alias("found"))


def secret_report(docs: DataFrame, rules: tuple[Rule, ...] = FORMAT_RULES) -> DataFrame:
    """doc_id, counts and digest of the base rules' spans, and the spans of all rules as text.

    A span is written ``kind:start:end``; spans are ordered by start, then by rule.
    """
    every = BASE_RULES + rules
    names = F.array(*(F.lit(r.kind) for r in every))

    def written(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(
            ":", F.get(names, s["place"]), s["start"], s["end"])), ",")

    def base(spans: Column) -> Column:
        return F.filter(spans, lambda s: s["place"] < len(BASE_RULES))

    def count(place: int) -> Column:
        return F.size(F.filter("found", lambda s: s["place"] == place)).cast("long")

    counts = [count(i).alias(f"n_{r.kind}") for i, r in enumerate(BASE_RULES)]
    return scan(docs, every).select("doc_id", *counts, F.sha2(written(base(F.col("found"))), 256).alias("base_sha256"),
                                    written(F.col("found")).alias("spans"))


def secrets_in_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Find secrets in all documents."""
    return secret_report(spark.read.parquet(f"{tables_dir}/documents.parquet"))
