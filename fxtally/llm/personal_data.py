"""Personal data and secrets in texts, found with native Spark expressions only."""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Callable
from functools import partial, reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fxtally.llm.common import documents

#: Stands around matches while a text is split; occurs in no pattern.
MARK, OTHER = "\ue000", "\ue001"
#: Numbers of an array that are summed up together.
BLOCK = 64

#: Kinds found by pattern alone.  ``\G`` and the look-behind only spare futile
#: starts inside a run of the same characters, and possessive loops the stack.
PATTERNS = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?:\G|(?<![0-9]))[0-9]++(?:\.[0-9]++){3}",
    "card": r"[0-9](?:[ -]?[0-9])++",
    "phone": r"\+[0-9][ ().0-9-]+[0-9]",
}
#: Words that announce a secret.
SECRET_WORDS = ["token", "secret", "password", "passwd", "apikey", "api_key", "access_key", "bearer", "credential"]
#: Such a word and an assignment sign stand before.  The shorter looks back come first and spare most places the long one.
ANNOUNCED = (
    r"(?<=[=:\s\"'])(?<=[=:]\s{0,3}[\"']?)"
    rf"(?<=(?i:{'|'.join(SECRET_WORDS)})s?[\"']?\s{{0,3}}[=:]\s{{0,3}}[\"']?)"
)
#: Secrets, perhaps: announced values of any length, in quotes or up to a space,
#: and long runs of letters, digits and signs with a digit among them.
CANDIDATE = (
    rf"{ANNOUNCED}(?:(?<=\")[^\"\r\n]++(?=\")|(?<=')[^'\r\n]++(?=')|(?<![\"'])[^\s\"',;]++)"
    r"|(?:\G|(?<![A-Za-z0-9+/_=-]))(?=[A-Za-z+/_=-]*+[0-9])[A-Za-z0-9+/_=-]{16,}+"
)
KINDS = [*PATTERNS, "secret"]

SPAN = "array<struct<start: int, end: int, value: string, before: string>>"


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of a value that is worked out once, however often lambdas inside use it."""
    return F.get(F.transform(F.array(value), body), F.lit(0))


def before_each(numbers: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """For each number of an array, all earlier ones combined, from 0 on.

    Each looks back to the start of its block alone, and each block over the
    blocks before: a fold that carried the result along would copy it at
    every step.
    """
    fold = lambda a, count, first=1: F.aggregate(F.slice(a, first, count), F.lit(0), combine)
    block = lambda i: F.floor(i / BLOCK).cast("int")

    def placed(a: Column) -> Column:
        blocks = F.transform(F.sequence(F.lit(0), block(F.size(a))), lambda b: fold(a, F.lit(BLOCK), b * BLOCK + 1))
        starts = _let(blocks, lambda each: F.transform(each, lambda _, b: fold(each, b)))
        return _let(starts, lambda at: F.transform(a, lambda _, i: combine(F.get(at, block(i)), fold(a, i % BLOCK, block(i) * BLOCK + 1))))

    return _let(numbers, placed)


def matches(text: Column, pattern: str) -> Column:
    """Leftmost non-overlapping matches of a Java pattern in a non-null text.

    An array of ``start``, ``end`` (code points, end exclusive), ``value`` and
    up to 24 characters ``before`` it.
    """
    marked = F.regexp_replace(F.translate(text, MARK, OTHER), pattern, f"{MARK}$0{MARK}")

    def spans(parts: Column) -> Column:
        starts = before_each(F.transform(parts, F.char_length), lambda a, b: a + b)
        span = lambda at: lambda part, i: F.struct(
            F.get(at, i).alias("start"),
            (F.get(at, i) + F.char_length(part)).alias("end"),
            part.alias("value"),
            F.right(F.get(parts, i - 1), F.lit(24)).alias("before"),
        )
        # Every other part is a match, adjacent ones being parted by an empty string.
        return F.filter(_let(starts, lambda at: F.transform(parts, span(at))), lambda _, i: i % 2 == 1)

    return F.when(text.rlike(pattern), _let(F.split(marked, MARK, -1), spans)).otherwise(F.array().cast(SPAN))


def _holds(kind: str, match: Column) -> Column:
    """Whether a match of a kind's pattern is valid."""
    value = match["value"]
    digits = F.regexp_replace(value, "[^0-9]", "")
    if kind == "card":
        return F.char_length(digits).between(12, 19) & F.call_function("luhn_check", digits)
    if kind == "phone":
        return F.char_length(digits).between(9, 15)
    if kind == "ip":
        part = "0*(?:[0-9]{1,2}|1[0-9]{2}|2[0-4][0-9]|25[0-5])"
        return value.rlike(rf"^{part}(?:\.{part}){{3}}$")
    return F.lit(True)


def pattern_spans(text: Column) -> Column:
    """Valid matches of all patterns: array of ``start``, ``kind`` (its place in KINDS) and ``end``."""
    found = []
    for order, kind in enumerate(PATTERNS):
        valid = F.filter(matches(text, PATTERNS[kind]), partial(_holds, kind))
        found.append(F.transform(valid, partial(_span, order)))
    return F.array_sort(F.concat(*found))


def _span(order: int, match: Column) -> Column:
    return F.struct(match["start"].alias("start"), F.lit(order).alias("kind"), match["end"].alias("end"))


def _votes(c: Column) -> list[Column]:
    """Labelers: each says whether a candidate looks like a secret to it."""
    value, before = c["value"], F.lower(c["before"])
    return [
        value.rlike("^(?:[0-9a-f]{32,}|[0-9A-F]{32,})$"),  # pattern of a digest or key
        reduce(lambda a, b: a | b, [before.contains(w) for w in SECRET_WORDS]),  # gazetteer
        before.rlike("[=:] ?[\"']?$"),  # context: a value being assigned
        value.rlike("[A-Za-z]") & (F.char_length(F.regexp_replace(value, "[^0-9]", "")) >= 4),  # mixed signs
    ]


def _features(c: Column) -> list[Column]:
    """What the final classifier sees: a few classes of length, signs and surroundings."""
    value, before = c["value"], c["before"]
    return [
        F.least(F.char_length(value) / 8, F.lit(8)).cast("int"),
        F.when(value.rlike("^[0-9]+$"), 0).when(value.rlike("^[0-9A-Fa-f]+$"), 1).when(value.rlike("^[0-9A-Za-z]+$"), 2).otherwise(3),
        F.when(before.rlike("[\"']$"), 0).when(before.rlike(r"\s$"), 1).when(before == "", 2).otherwise(3),
        F.when(before.rlike("[=:]\\s?[\"']?$"), 1).otherwise(0),
    ]


def label_probabilities(counts: dict[tuple[bool, ...], int], rounds: int = 50) -> dict[tuple[bool, ...], float]:
    """Probability of being positive for each pattern of votes, by expectation-maximisation.

    Labelers are taken as independent given the truth.  Starts from the share
    of positive votes, then alternates between the labelers' reliabilities and
    the patterns' probabilities.  Counts are kept off 0 by one half.
    """
    truth = {v: (sum(v) + 0.5) / (len(v) + 1) for v in counts}
    total = sum(counts.values())
    for _ in range(rounds):
        positive = sum(n * truth[v] for v, n in counts.items())
        odds = (positive + 0.5) / (total - positive + 0.5)
        rates = [
            (
                (sum(n * truth[v] for v, n in counts.items() if v[i]) + 0.5) / (positive + 1),
                (sum(n * (1 - truth[v]) for v, n in counts.items() if v[i]) + 0.5) / (total - positive + 1),
            )
            for i in range(len(next(iter(counts), ())))
        ]
        for v in truth:
            ratio = odds
            for vote, (hit, false_alarm) in zip(v, rates):
                ratio *= hit / false_alarm if vote else (1 - hit) / (1 - false_alarm)
            truth[v] = ratio / (1 + ratio)
    return truth


class SecretClassifier:
    """Naive Bayes over span features, taught by the labelers' combined opinion."""

    def __init__(self, weights: list[dict[int, float]], bias: float):
        self.weights, self.bias = weights, bias

    @classmethod
    def fit(cls, docs: DataFrame, text_col: str = "text") -> SecretClassifier:
        """Learn from the candidates in all documents.

        Only counts per pattern of votes and class of features are gathered,
        a few thousand rows for any number of documents.
        """
        found = docs.select(F.explode(matches(F.coalesce(text_col, F.lit("")), CANDIDATE)).alias("c"))
        seen = found.groupBy(F.array(*_votes(F.col("c"))).alias("votes"), F.array(*_features(F.col("c"))).alias("features")).count().collect()
        by_votes: dict[tuple[bool, ...], int] = defaultdict(int)
        for r in seen:
            by_votes[tuple(r.votes)] += r["count"]
        truth = label_probabilities(dict(by_votes))
        sums = [defaultdict(lambda: [0.5, 0.5]) for _ in range(4)]
        positive, negative = 0.5, 0.5
        for r in seen:
            p = truth[tuple(r.votes)]
            positive += p * r["count"]
            negative += (1 - p) * r["count"]
            for table, value in zip(sums, r.features):
                table[value][0] += p * r["count"]
                table[value][1] += (1 - p) * r["count"]
        weights = [{v: math.log(a / positive) - math.log(b / negative) for v, (a, b) in sorted(t.items())} for t in sums]
        return cls(weights, math.log(positive / negative))

    def accepts(self, candidate: Column) -> Column:
        """Whether a candidate is more likely a secret than not."""
        score = F.lit(self.bias)
        for table, value in zip(self.weights, _features(candidate)):
            weight = F.lit(0.0)
            for known, w in table.items():
                weight = F.when(value == known, w).otherwise(weight)
            score += weight
        return score > 0


def find_personal_data(docs: DataFrame, classifier: SecretClassifier, text_col: str = "text") -> DataFrame:
    """Add to each document the places of personal data and secrets.

    Returns ``row`` (all columns of ``docs``), ``base`` (e-mail and IP
    addresses, card and phone numbers, by pattern) and ``spans`` (these and
    the secrets that the classifier accepts, where no base span overlaps).
    Both are arrays of ``start``, ``kind`` (its place in ``KINDS``) and
    ``end``, in that order, in code points.  A null text has none.
    """
    text = F.coalesce(text_col, F.lit(""))
    based = docs.select(F.struct("*").alias("row"), pattern_spans(text).alias("base"), matches(text, CANDIDATE).alias("candidates"))
    apart = lambda c: ~F.exists("base", lambda b: (b["start"] < c["end"]) & (b["end"] > c["start"]))
    secrets = F.filter("candidates", lambda c: classifier.accepts(c) & apart(c))
    added = F.transform(secrets, partial(_span, len(PATTERNS)))
    return based.select("row", "base", F.array_sort(F.concat("base", added)).alias("spans"))


def redacted(text: Column, spans: Column) -> Column:
    """The text with each span replaced by its kind in angle brackets.

    Where spans overlap, the first names the whole stretch.
    """
    names = F.array(*[F.lit(f"<{k.upper()}>") for k in KINDS])
    last = F.struct(F.char_length(text).alias("start"), F.lit(len(KINDS)).alias("kind"), F.char_length(text).alias("end"))

    def replaced(all_: Column) -> Column:
        """Each span gives the text since the one before and its kind; the text's end gives what is left."""
        part = lambda at: lambda span, i: F.when(
            span["start"] >= F.get(at, i),
            F.concat(F.substring(text, F.get(at, i) + 1, span["start"] - F.get(at, i)), F.coalesce(F.get(names, span["kind"]), F.lit(""))),
        )
        ends = before_each(F.transform(all_, lambda span: span["end"]), lambda a, b: F.greatest(a, b))
        return F.array_join(_let(ends, lambda at: F.transform(all_, part(at))), "")

    return F.when(F.size(spans) == 0, text).otherwise(_let(F.concat(spans, F.array(last)), replaced))


def redact_documents(docs: DataFrame) -> DataFrame:
    """Documents with personal data and secrets replaced; ``n_chars`` follows the new text."""
    found = find_personal_data(docs, SecretClassifier.fit(docs))
    clean = found.select("row", redacted(F.col("row.text"), F.col("spans")).alias("clean"))
    changed = clean.withColumn("row", F.col("row").withField("text", F.col("clean")))
    if "n_chars" in docs.columns:
        changed = changed.withColumn("row", F.col("row").withField("n_chars", F.char_length("clean").cast(docs.schema["n_chars"].dataType)))
    return changed.select("row.*")


def _is_kind(order: int, span: Column) -> Column:
    return span["kind"] == order


def _listed(spans: str) -> Column:
    names = F.array(*[F.lit(k) for k in KINDS])
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", F.get(names, s["kind"]), s["start"], s["end"])), ",")


def document_personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Counts and places of personal data in every document."""
    docs = documents(spark, folder).select("doc_id", "text")
    found = find_personal_data(docs, SecretClassifier.fit(docs))
    counts = [
        F.size(F.filter("base", partial(_is_kind, i))).cast("long").alias(f"n_{kind}") for i, kind in enumerate(PATTERNS)
    ]
    return found.select("row.doc_id", *counts, F.sha2(_listed("base"), 256).alias("base_sha256"), _listed("spans").alias("spans"))
