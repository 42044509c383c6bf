"""Personal data in texts: fixed patterns, and more spans chosen by boosted trees.

Patterns with their checks give the base spans. Broader generators propose what the patterns
miss: card and phone numbers with other digits before or after them, local phone numbers, and
addresses with "at" or "dot" written out. They try every place in the text, wherever a pattern's
match began or ended. Of the numbers that pass their check, boosted trees over format and context
keep those that are unlikely to pass it by chance; for addresses the form alone decides. Texts are
only touched by built-in column functions; the trees become one column expression.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from panelmart.llm.boosted_trees import Forest, train
from panelmart.llm.common import read_table

KINDS = ("email", "ip", "card", "phone")
#: As plain patterns would match, but never starting inside a run that has just failed, and
#: without retries inside repeated groups, so that time grows with the text's length only.
PATTERNS = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}",
    "card": r"[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
#: Cheap conditions without which a text has no match.
NEEDS = {"email": "@", "ip": ".", "card": "", "phone": "+"}
#: What follows each place where a number can begin, up to 20 digits and the character after them.
#: One character is consumed, so that the next number is tried as well.
STRETCH = r"(?<![0-9+])(?=(\+?\(?[0-9](?:[\x20().-]{0,3}[0-9]){8,19}+[^0-9]?))[0-9+(]"
STRETCH_NEED = r"[0-9](?:[\x20().-]{0,3}[0-9]){8}"
CARD_FORMS = (
    r"[0-9]{12,19}",
    r"[0-9]{4}(?:[\x20-][0-9]{4}){3}",
    r"[0-9]{4}(?:[\x20-][0-9]{4}){3}[\x20-][0-9]{1,3}",
    r"[0-9]{4}[\x20-][0-9]{6}[\x20-][0-9]{4,5}",
)
ABROAD = r"\+[1-9][0-9]{0,2}[\x20.-]?(?:\(0\)[\x20.-]?)?"
PHONE_FORMS = (
    r"\(?[0-9]{3}\)?[\x20.-][0-9]{3}[\x20.-][0-9]{4}",
    ABROAD + r"\(?[0-9]{1,4}\)?(?:[\x20.-][0-9]{3,4}){2}",
    ABROAD + r"[0-9]{1,3}(?:[\x20.-][0-9]{2}){3,4}",
    ABROAD + r"\(?[0-9]{2,5}\)?[\x20.-][0-9]{4,8}",
    r"\+[1-9][0-9]{8,14}",
    r"\(?0[0-9]{1,4}\)?[\x20.-]?[0-9]{3,4}[\x20.-][0-9]{3,4}",
    r"0[0-9](?:[\x20.-][0-9]{2}){4}",
    r"\(?0[0-9]{2,4}\)?[\x20.-][0-9]{5,8}",
)
AT_MARK = r"\x20?[\[({<]\x20?(?:at|AT|@)\x20?[\])}>]\x20?"
DOT_MARK = r"\x20?[\[({<]\x20?(?:dot|DOT|\.)\x20?[\])}>]\x20?"
DOT_WORD = r"\x20(?:dot|DOT)\x20"
#: Without brackets "at" and "dot" are words too, so there the address must end as addresses do.
ENDINGS = "com|org|net|edu|gov|info|biz|io|eu|uk|de|fr|es|nl|ch|pl|se|ca|au|jp|br|COM|ORG|NET|EDU"
OCTET = "(?:25[0-5]|2[0-4][0-9]|1[0-9]{2}|[1-9]?[0-9])"
WRITTEN = {
    "email": rf"(?<![A-Za-z0-9._%+-])[A-Za-z0-9._%+-]++(?:(?:{AT_MARK}|@)[A-Za-z0-9-]++(?:(?:\.|{DOT_MARK}|{DOT_WORD})[A-Za-z0-9-]++)++"
             rf"|\x20(?:at|AT)\x20[A-Za-z0-9-]++(?:(?:{DOT_MARK}|{DOT_WORD})[A-Za-z0-9-]+)*(?:{DOT_MARK}|{DOT_WORD})(?:{ENDINGS})(?![A-Za-z0-9]))",
    "ip": rf"(?<![0-9]){OCTET}(?:(?:\.|{DOT_MARK}|{DOT_WORD}){OCTET}){{3}}(?![0-9]|\.[0-9])",
}
MARKS = (" dot ", " DOT ", "dot]", "dot)", "dot}", "dot>", "DOT]", "DOT)", "[.]", "(.)", "{.}", "<.>",
         "at]", "at)", "at}", "at>", "AT]", "AT)", "[@]", "(@)", "{@}", "<@>", "dot ]", "dot )", "at ]", "at )")
SPANS = "array<struct<start:int,hit:string,before:string>>"
#: Words that announce a number of the two kinds.
CUES = r"(?i)\b(?:card|visa|mastercard|amex|tel|phone|call|fax|mobile)\b[^\p{L}0-9]*$"
#: Inputs of the trees, all small whole numbers. What makes a number valid is not among them.
FEATURES = ("digits", "separators", "brackets", "digits_at_end", "digits_after", "letter_before", "letter_after", "cue")
#: Characters kept before a match, for its context.
CONTEXT = 16
#: Examples that the trees are trained on; larger counts are scaled down together.
EXAMPLES = 100_000


class Judge(NamedTuple):
    """Trees for the numbers of one kind, and the score from which on they are personal data."""

    forest: Forest
    threshold: float


def _running(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Each value combined with all before it, in about log(n) passes over the array."""
    steps = F.sequence(F.lit(0), F.ceil(F.log2(F.greatest(F.size(values), F.lit(1)))).cast("int"))
    return F.aggregate(F.transform(steps, lambda k: F.pow(F.lit(2), k).cast("int")), values, lambda a, step: F.transform(
        a, lambda x, i: F.when(i < step, x).otherwise(combine(x, F.get(a, i - step)))))


def _given(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use`` of a value that is worked out only once."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def find_spans(text: Column, pattern: str, need: str | Column = "", ahead: bool = False) -> Column:
    """Leftmost matches in order, each with its start in code points and the characters before it.

    With ``ahead`` the pattern consumes one character, and its first group holds the match.
    """
    def used(hit: Column) -> Column:
        return F.lit(1) if ahead else F.length(hit)

    pieces = F.zip_with(
        F.split(text, pattern, -1), F.regexp_extract_all(text, F.lit(pattern), F.lit(int(ahead))),
        lambda gap, hit: F.struct(hit.alias("hit"), F.substring(gap, -CONTEXT, CONTEXT).alias("before"),
                                  (F.length(gap) + F.coalesce(used(hit), F.lit(0))).alias("moved")))
    spans = _given(pieces, lambda p: F.zip_with(
        p, _running(F.transform(p, lambda x: x["moved"]), lambda x, y: x + y),
        lambda x, end: F.struct((end - used(x["hit"])).alias("start"), x["hit"].alias("hit"), x["before"].alias("before"))))
    if isinstance(need, Column):
        possible = need
    else:
        possible = text.contains(need) if need else text.rlike("[0-9]{2}|[0-9][ -][0-9]")
    return F.when(possible, F.filter(spans, lambda s: s["hit"].isNotNull())).otherwise(F.expr(f"cast(array() as {SPANS})"))


def _digits(hit: Column) -> Column:
    return F.regexp_replace(hit, "[^0-9]", "")


def luhn(digits: Column) -> Column:
    """Whether a string of digits passes the check-sum of card numbers."""
    each = F.transform(F.array_remove(F.split(F.reverse(digits), ""), ""), lambda d, i: F.when(i % 2 == 0, d.cast("int")).otherwise(
        d.cast("int") * 2 - F.when(d.cast("int") > 4, 9).otherwise(0)))
    return F.aggregate(each, F.lit(0), lambda a, d: a + d) % 10 == 0


def _valid(kind: str, hit: Column) -> Column:
    digits = _digits(hit)
    if kind == "ip":
        return ~F.exists(F.split(hit, r"\."), lambda p: F.length(F.regexp_replace(p, "^0+", "")).between(4, 1 << 30)
                         | (F.right(F.concat(F.lit("000"), p), F.lit(3)).cast("int") > 255))
    if kind == "card":
        return F.when(F.length(digits).between(12, 19), luhn(digits)).otherwise(False)
    return F.length(digits).between(9, 15) if kind == "phone" else F.lit(True)


def _numbers(stretches: Column, kind: str) -> Column:
    """Numbers in the forms of a kind that begin the stretches: (start, hit, x), x their ``FEATURES``.

    At each place they come in the order of the forms.
    """
    def features(stretch: Column, hit: Column) -> Column:
        rest = F.substring(stretch["hit"], F.length(hit) + 1, F.lit(40))
        return F.array(*[x.cast("int") for x in (
            F.length(_digits(hit)), F.length(hit) - F.length(_digits(hit)), hit.contains("("),
            F.length(F.regexp_extract(hit, "[0-9]+$", 0)), F.length(_digits(rest)),
            stretch["before"].rlike(r"\p{L}$"), rest.rlike(r"^\p{L}"), stretch["before"].rlike(CUES))])

    forms = CARD_FORMS if kind == "card" else PHONE_FORMS
    each = F.transform(stretches, lambda s: F.filter(F.transform(
        F.array(*[F.regexp_extract(s["hit"], f"^(?:{form})(?![0-9])", 0) for form in forms]),
        lambda hit: F.when(hit != "", F.struct(s["start"].alias("start"), hit.alias("hit"), features(s, hit).alias("x")))),
        lambda n: n.isNotNull()))
    return F.flatten(each)


def fit_redactor(docs: DataFrame, precision: float = 0.8) -> tuple[Judge, Judge]:
    """What decides on card and on phone numbers, learned from all documents.

    The trees learn in which formats and contexts numbers are what they look like. A number in
    the form of a card is an example if its check-sum is right, else a counter-example. Phone
    numbers have no check-sum: those with a country code are the examples, valid cards the
    counter-examples. Only counts of equal inputs leave the tasks; inputs are a few small
    numbers, so there are few of them however many documents there are.

    Half of the documents, told by a hash of the text, train the trees. The other half sets the
    threshold: the lowest score from which on a share of ``precision`` is right. One in ten other
    numbers passes the check-sum by chance, so nine failures stand for one wrong pass. Without
    examples in both halves the threshold lets nothing pass.
    """
    stretches = docs.where(F.col("text").rlike(STRETCH_NEED)).select(
        (F.pmod(F.xxhash64("text"), F.lit(2)) == 0).alias("held"), find_spans(F.col("text"), STRETCH, F.lit(True), ahead=True).alias("s"))
    cards = stretches.select("held", F.explode(_numbers(F.col("s"), "card")).alias("n")).select(
        "held", "n.x", _valid("card", F.col("n.hit")).alias("passes"))
    phones = stretches.select("held", F.explode(_numbers(F.col("s"), "phone")).alias("n")).where(
        F.col("n.hit").startswith("+") & _valid("phone", F.col("n.hit"))).select("held", "n.x")
    found = (cards.withColumn("kind", F.lit("card")).unionByName(phones.select("held", "x", F.lit(True).alias("passes"), F.lit("phone").alias("kind")))
             .groupBy("kind", "held", "x", "passes").agg(F.count("*").alias("n")).collect())
    found.sort()
    shown = [(r["held"], r["x"], r["passes"], r["n"]) for r in found if r["kind"] == "card"]
    called = [(r["held"], r["x"], True, r["n"]) for r in found if r["kind"] == "phone"]
    called += [(held, x, False, n) for held, x, passes, n in shown if passes]
    return _judge(shown, precision, failures_per_error=9), _judge(called, precision, failures_per_error=1)


def _judge(counts: list[tuple], precision: float, failures_per_error: int) -> Judge:
    """Trees from the counts (held, x, passes, n) that are not held, a threshold from the others."""
    held = np.array([c[0] for c in counts], bool)
    x = np.array([c[1] for c in counts], float).reshape(-1, len(FEATURES))
    y, n = np.array([c[2] for c in counts], float), np.array([c[3] for c in counts], float)
    times = np.ceil(n * min(1, EXAMPLES / max(1, n[~held].sum()))).astype(int)[~held]
    forest = train(np.repeat(x[~held], times, axis=0), np.repeat(y[~held], times), trees=12, depth=3, rate=0.5)
    if not len(forest.value) or not held.any():
        return Judge(forest, 2.0)
    score = forest.predict(x[held])
    order = np.argsort(-score, kind="stable")
    score, good, bad = score[order], (n * y)[held][order].cumsum(), (n * (1 - y))[held][order].cumsum()
    last = np.flatnonzero((bad / failures_per_error <= (1 - precision) * good) & (good > 0) & (np.diff(score, append=-1) < 0))
    if not len(last):
        return Judge(forest, 2.0)
    # halfway to the next lower score, as the column expression may round otherwise than NumPy
    return Judge(forest, float(max(0.5, np.append(score, 0)[last[-1]:last[-1] + 2].mean())))


def forest_column(forest: Forest, features: list[Column]) -> Column:
    """The forest's log-odds as a column expression."""
    inner = forest.feature.shape[1]

    def node(t: int, i: int) -> Column:
        if i >= inner:
            return F.lit(float(forest.value[t, i - inner]))
        limit = float(forest.threshold[t, i])
        if limit == float("inf"):
            return node(t, 2 * i + 1)
        return F.when(features[forest.feature[t, i]].cast("double") <= limit, node(t, 2 * i + 1)).otherwise(node(t, 2 * i + 2))

    return reduce(lambda a, b: a + b, [node(t, 0) for t in range(len(forest.value))], F.lit(forest.start))


def _apart(spans: Column, taken: Column) -> Column:
    """The spans that overlap none of the taken ones, in text order."""
    def marked(array: Column, new: int) -> Column:
        return F.transform(array, lambda s, i: F.struct(s["start"].alias("start"), F.lit(new).alias("new"), i.alias("i"), s["kind"].alias("kind"), s["end"].alias("end")))

    def free(both: Column) -> Column:
        ends = _running(F.transform(both, lambda s: F.when(s["new"] == 0, s["end"]).otherwise(0)), F.greatest)
        starts = F.reverse(_running(F.transform(F.reverse(both), lambda s: F.when(s["new"] == 0, s["start"]).otherwise(F.lit((1 << 31) - 1))), F.least))
        around = F.zip_with(ends, starts, lambda e, s: F.struct(e.alias("before"), s.alias("next")))
        told = F.zip_with(both, around, lambda s, a: F.when(
            (s["new"] == 1) & (a["before"] <= s["start"]) & (a["next"] >= s["end"]), F.struct(
                s["start"].alias("start"), s["kind"].alias("kind"), s["end"].alias("end"))))
        return F.filter(told, lambda s: s.isNotNull())

    return _given(F.sort_array(F.concat(marked(taken, 0), marked(spans, 1))), free)


def _leftmost(spans: Column) -> Column:
    """Spans in text order without those that overlap an earlier one that stays."""
    return F.aggregate(spans, F.slice(spans, 1, 0), lambda kept, s: F.when(
        F.coalesce(F.get(kept, F.size(kept) - 1)["end"], F.lit(0)) > s["start"], kept).otherwise(F.concat(kept, F.array(s))))


def _chosen(numbers: Column, kind: str, judge: Judge) -> Column:
    """The numbers that pass their check and that the trees take for personal data."""
    least = float(np.log(judge.threshold / (1 - judge.threshold)))
    return F.filter(numbers, lambda n: _valid(kind, n["hit"]) & (
        forest_column(judge.forest, [n["x"][i] for i in range(len(FEATURES))]) >= least))


def with_spans(docs: DataFrame, cards: Judge, phones: Judge) -> DataFrame:
    """``docs`` plus ``base`` and ``spans``: arrays of (start, kind, end) in text order.

    Starts and ends count code points, end exclusive; ``kind`` is a place in ``KINDS``.
    ``spans`` holds all of ``base`` and the chosen candidates that overlap none of them, nor each
    other; where they do, the kinds come first in their order, then what begins first. Null and
    empty texts have none; repeated rows are judged alike. Columns of ``docs`` named ``base`` or
    ``spans`` are replaced.
    """
    text = F.coalesce("text", F.lit(""))

    def shaped(spans: Column, kind: int) -> Column:
        return F.transform(spans, lambda s: F.struct(s["start"].alias("start"), F.lit(kind).alias("kind"),
                                                     (s["start"] + F.length(s["hit"])).alias("end")))

    def passing(kind: str) -> Column:
        return F.filter(find_spans(text, PATTERNS[kind], NEEDS[kind]), lambda s: _valid(kind, s["hit"]))

    base = F.concat(*[shaped(passing(kind), i) for i, kind in enumerate(KINDS)])
    rows = docs.withColumn("base", F.sort_array(base)).withColumn("spans", F.col("base"))
    written = reduce(lambda a, b: a | b, [text.contains(m) for m in MARKS])
    long_run = text.rlike(r"[0-9]\.[0-9]++\.[0-9]++\.[0-9]++\.[0-9]")
    more = {"email": find_spans(text, WRITTEN["email"], written), "ip": find_spans(text, WRITTEN["ip"], written | long_run)}
    rows = rows.withColumn("_stretches", find_spans(text, STRETCH, text.rlike(STRETCH_NEED), ahead=True))
    for kind, judge in (("card", cards), ("phone", phones)):
        if judge.threshold < 1:
            more[kind] = _chosen(_numbers(F.col("_stretches"), kind), kind, judge)
    for kind, found in more.items():
        rows = rows.withColumn("_more", shaped(found, KINDS.index(kind)))
        rows = rows.withColumn("spans", F.when(F.size("_more") == 0, F.col("spans")).otherwise(
            F.concat("spans", _given(_apart(F.col("_more"), F.col("spans")), _leftmost))))
    return rows.withColumn("spans", F.sort_array("spans")).drop("_more", "_stretches")


def _told(spans: str) -> Column:
    names = F.array(*map(F.lit, KINDS))
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", F.get(names, s["kind"]), s["start"], s["end"])), ",")


def document_personal_data(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Base spans of each kind counted and hashed, and all spans to redact, per document."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    found = with_spans(docs, *fit_redactor(docs))
    kinds = F.transform("base", lambda s: s["kind"])
    counts = [(F.size(kinds) - F.size(F.array_remove(kinds, i))).cast("long").alias(f"n_{k}") for i, k in enumerate(KINDS)]
    return found.select("doc_id", *counts, F.sha2(_told("base"), 256).alias("base_sha256"), _told("spans").alias("spans"))
