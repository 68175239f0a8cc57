"""Personal data by weak supervision, in DataFrame functions only.

Candidate spans come from strict patterns (with their checks) and from looser ones: telephone
numbers without a country code and addresses with a spelled-out at sign. Three labelers vote on
each candidate or abstain: its form, a gazetteer (known top-level domains, card issuers, country
codes) and the words before it. Expectation-maximisation estimates from agreement alone how
reliable each labeler is, and a logistic classifier is trained on the resulting probabilities.

Spans of the strict patterns always count. The classifier decides which looser ones join them.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

KINDS = ("email", "ip", "card", "phone")
LOCAL = "A-Za-z0-9._%+-"
# Possessive repeats never go back, and an address can only start where a run of its characters
# does or where the last match ended; so the time stays in proportion to the text.
STRICT = {
    "email": rf"(?:(?<![{LOCAL}])|\G)[{LOCAL}]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
LOOSE = {
    "email": rf"(?<![{LOCAL}])[{LOCAL}]++ ?[(\[]at[)\]] ?[A-Za-z0-9-]++(?: ?(?:\.|[(\[]dot[)\]]) ?[A-Za-z0-9-]++)++",
    "phone": r"(?<![0-9+.(-])(?<![0-9)] )(?:\([0-9]{3}\) ?|[0-9]{3}[ .-])[0-9]{3}[ .-][0-9]{4}(?![0-9.-]|\x20[0-9])",
}
OCTET = "0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]{1,2})"
# Known top-level domains, card issuers' first digits, private networks and country codes.
GAZETTEER = {
    "email": r"(?i)(?:\.|dot[)\]] ?)(?:com|org|net|edu|gov|io|info|de|fr|es|uk|eu)$",
    "ip": r"^(?!0|10\.|127\.|192\.168\.|22[4-9]|2[3-5][0-9])",
    "card": r"^(?:3[47]|3[068]|4|5[1-5]|2[2-7]|6)",
    "phone": r"^(?:\+(?:1|7|2[07]|3[0-469]|4[013-9]|5[1-8]|6[0-6]|8[1246]|9[0-58])|\(?[2-9])",
}
# Words before a span that speak for or against each kind.
BEFORE = {
    "email": r"(?i)\b(?:e-?mail|mail|contact|write|reach)\b",
    "ip": r"(?i)\b(?:ip|address|host|login|client)\b",
    "card": r"(?i)\b(?:card|visa|mastercard|amex|credit|payment)\b",
    "phone": r"(?i)\b(?:phone|tel|call|mobile|cell|fax|telefon|tél|teléfono)\b",
}
AGAINST = r"(?i)\b(?:version|order|invoice|isbn|token|serial|part|ticket|section)\b"
BEFORE_CHARS = 32
LABELERS = ("form", "gazetteer", "context")
ADD_FROM = 0.9
PRIOR = 0.5


@dataclass(frozen=True)
class SpanClassifier:
    """Weights of a logistic classifier over votes: 1 for, -1 against, 0 abstained."""

    bias: float
    weights: tuple[float, ...]

    def probability(self, votes: list[Column]) -> Column:
        total = F.lit(self.bias)
        for weight, vote in zip(self.weights, votes):
            total = total + vote * F.lit(weight)
        return 1 / (1 + F.exp(-total))


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of a value that is computed once, however often the body uses it."""
    return F.get(F.transform(F.array(value), body), F.lit(0))


def _blocks(items: Column, power: float) -> Column:
    """An array of n items cut into blocks of n to the given power.

    Adding to an array copies it, and comparing two arrays meets all pairs. Done block by block, both
    take little more than time in proportion to the items.
    """
    width = F.greatest(F.lit(32), F.ceil(F.pow(F.size(items), F.lit(power))).cast("int"))
    starts = F.sequence(F.lit(1), F.greatest(F.size(items), F.lit(1)), width)
    return F.transform(starts, lambda start: F.slice(items, start, width))


def _matches(text: Column, pattern: str) -> Column:
    """Start, end, value and preceding characters of each match, counted in code points.

    The text between matches has their lengths, so positions add up: first within each block of
    matches, then over the blocks.
    """
    steps = F.arrays_zip(
        F.split(text, pattern, -1).alias("gap"), F.regexp_extract_all(text, F.lit(pattern), F.lit(0)).alias("value")
    )
    placed = F.transform(_let(steps, lambda s: _blocks(s, 1 / 3)), _places)

    def add(so_far: Column, block: Column) -> Column:
        at = so_far["at"] + block["at"]
        return F.struct(at.alias("at"), F.array_append(so_far["starts"], so_far["at"]).alias("starts"))

    def shifted(block: Column) -> Column:
        def shift(span: Column) -> Column:
            return F.struct(
                (span["start"] + block["from"]).alias("start"), (span["end"] + block["from"]).alias("end"), span["value"], span["before"]
            )

        return F.transform(block["block"]["found"], shift)

    def joined(blocks: Column) -> Column:
        empty = F.struct(F.lit(0).alias("at"), F.array().cast("array<int>").alias("starts"))
        starts = F.aggregate(blocks, empty, add, lambda done: done["starts"])
        return F.flatten(F.transform(F.arrays_zip(blocks.alias("block"), starts.alias("from")), shifted))

    return _let(placed, joined)


def _places(steps: Column) -> Column:
    """The matches of one block, counted from its start, and the length of its text as ``at``."""
    found = "array<struct<start:int,end:int,value:string,before:string>>"

    def step(so_far: Column, part: Column) -> Column:
        start = so_far["at"] + F.char_length(part["gap"])
        end = start + F.char_length(part["value"])
        span = F.struct(
            start.alias("start"), end.alias("end"), part["value"].alias("value"), F.right(part["gap"], F.lit(BEFORE_CHARS)).alias("before")
        )
        return F.when(part["value"].isNull(), so_far).otherwise(
            F.struct(end.alias("at"), F.array_append(so_far["found"], span).alias("found"))
        )

    empty = F.struct(F.lit(0).alias("at"), F.array().cast(found).alias("found"))
    return F.aggregate(steps, empty, step)


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _luhn(digits: Column) -> Column:
    """Whether the check digit fits: every second digit from the right counts double."""
    turned = F.reverse(digits)

    def add(total: Column, i: Column) -> Column:
        digit = F.substr(turned, i, F.lit(1)).cast("int") * F.when(i % 2 == 0, 2).otherwise(1)
        return total + F.when(digit > 9, digit - 9).otherwise(digit)

    return F.aggregate(F.sequence(F.lit(1), F.char_length(digits)), F.lit(0), add) % 10 == 0


def _passes(kind: str, value: Column) -> Column:
    length = F.char_length(_digits(value))
    if kind == "ip":
        return value.rlike(rf"^{OCTET}(?:\.{OCTET}){{3}}$")
    if kind == "card":
        return F.when(length.between(14, 19), _luhn(_digits(value))).otherwise(False)
    if kind == "phone":
        return length.between(10, 15)
    return F.lit(True)


def _candidates(text: Column) -> Column:
    """All candidate spans of a text with their votes."""
    digit = text.rlike("[0-9]")
    searched = [
        ("email", STRICT, F.contains(text, F.lit("@"))),
        ("email", LOOSE, text.rlike(r"[(\[]at[)\]]")),
        ("ip", STRICT, digit),
        ("card", STRICT, digit),
        ("phone", STRICT, F.contains(text, F.lit("+"))),
        ("phone", LOOSE, digit),
    ]
    return F.concat(
        *(
            F.when(worth, F.transform(_matches(text, patterns[kind]), _votes(kind, patterns is STRICT))).otherwise(
                F.array().cast(SPANS)
            )
            for kind, patterns, worth in searched
        )
    )


def _votes(kind: str, strict: bool) -> Callable[[Column], Column]:
    """What the three labelers say about a match: 1 personal data, -1 not, 0 no vote."""

    def vote(span: Column) -> Column:
        form = F.when(_passes(kind, span["value"]), 1).otherwise(-1) if strict else F.lit(0)
        context = F.when(span["before"].rlike(BEFORE[kind]), 1).when(span["before"].rlike(AGAINST), -1).otherwise(0)
        return F.struct(
            span["start"].alias("start"),
            F.lit(KINDS.index(kind)).alias("kind"),
            span["end"].alias("end"),
            form.alias("form"),
            F.when(span["value"].rlike(GAZETTEER[kind]), 1).otherwise(-1).alias("gazetteer"),
            context.alias("context"),
        )

    return vote


SPANS = "array<struct<start:int,kind:int,end:int,form:int,gazetteer:int,context:int>>"


def train_classifier(candidates: DataFrame, rounds: int = 30) -> SpanClassifier:
    """Estimate labeler reliabilities and fit the classifier to the resulting probabilities.

    ``candidates`` has a column ``spans``. Spans with equal votes are alike, so only the number
    of spans for each of the at most 27 combinations of votes leaves the executors.
    """
    votes = candidates.select(F.explode("spans").alias("span")).groupBy(*(F.col(f"span.{n}") for n in LABELERS)).count()
    rows = [(tuple(r[n] for n in LABELERS), r["count"]) for r in votes.collect()]
    belief = {v: min(0.95, max(0.05, 0.5 + 0.4 * sum(v) / 2)) for v, _ in rows}
    for _ in range(rounds):
        total = sum(n for _, n in rows)
        share = (sum(belief[v] * n for v, n in rows) + PRIOR) / (total + 2 * PRIOR)
        odds = []  # for each labeler: log odds that a vote for or against adds
        for i in range(len(LABELERS)):
            said = {}
            for truth in (1, 0):
                weight = {v: n * (belief[v] if truth else 1 - belief[v]) for v, n in rows if v[i]}
                for vote in (1, -1):
                    said[truth, vote] = (sum(w for v, w in weight.items() if v[i] == vote) + PRIOR) / (sum(weight.values()) + 2 * PRIOR)
            odds.append({vote: math.log(said[1, vote] / said[0, vote]) for vote in (1, -1)} | {0: 0.0})
        for v, _ in rows:
            belief[v] = _logistic(math.log(share / (1 - share)) + sum(o[x] for o, x in zip(odds, v)))
    return _fit_logistic(rows, belief)


def _logistic(x: float) -> float:
    return 1 / (1 + math.exp(-max(-30.0, min(30.0, x))))


def _fit_logistic(rows: list, belief: dict, steps: int = 500, rate: float = 0.5, decay: float = 1e-3) -> SpanClassifier:
    """Gradient descent on the mean log loss against soft labels, with a little weight decay."""
    total = max(1, sum(n for _, n in rows))
    weights = [0.0] * (len(LABELERS) + 1)
    for _ in range(steps):
        slope = [decay * w for w in weights]
        for votes, n in rows:
            inputs = (1, *votes)
            miss = _logistic(sum(w * x for w, x in zip(weights, inputs))) - belief[votes]
            slope = [s + miss * x * n / total for s, x in zip(slope, inputs)]
        weights = [w - rate * s for w, s in zip(weights, slope)]
    return SpanClassifier(weights[0], tuple(weights[1:]))


def find_personal_data(df: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """Find emails, IP addresses, card and telephone numbers in every whole text.

    Returns ``id``, ``base`` (spans of the strict patterns) and ``added`` (looser spans that the
    classifier accepts and that overlap no strict one), both arrays of ``start``, ``kind`` (name),
    ``end`` in code points, end exclusive, by start. NULL and empty texts have no spans.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    found = df.select(F.col(id_col).alias("id"), _candidates(text).alias("spans"))
    classifier = train_classifier(found)
    base = F.filter("spans", lambda s: s["form"] == 1)
    likely = F.filter(
        "spans",
        lambda s: (s["form"] == 0)
        & ((s["gazetteer"] == 1) | (s["context"] == 1))
        & (classifier.probability([s[n] for n in LABELERS]) >= ADD_FROM),
    )
    apart = _apart(F.array_sort("likely"), F.col("base"))
    return found.select("id", base.alias("base"), likely.alias("likely")).select(
        "id", _named(F.col("base")).alias("base"), _named(apart).alias("added")
    )


def _apart(spans: Column, others: Column) -> Column:
    """The spans, given by start, that overlap none of the others."""

    def overlaps(start: Column, end: Column) -> Callable[[Column], Column]:
        return lambda other: (other["start"] < end) & (start < other["end"])

    def beside(block: Column) -> Column:
        reach = F.struct(F.get(block, F.lit(0))["start"].alias("start"), F.array_max(F.transform(block, lambda s: s["end"])).alias("end"))
        near = _let(reach, lambda r: F.filter(others, overlaps(r["start"], r["end"])))
        return F.struct(block.alias("block"), near.alias("near"))

    pairs = F.transform(_let(spans, lambda s: _blocks(s, 1 / 2)), beside)
    return F.flatten(
        F.transform(pairs, lambda p: F.filter(p["block"], lambda s: ~F.exists(p["near"], overlaps(s["start"], s["end"]))))
    )


def _named(spans: Column) -> Column:
    names = F.array(*map(F.lit, KINDS))
    return F.transform(
        F.array_sort(spans),
        lambda s: F.struct(s["start"].alias("start"), F.get(names, s["kind"]).alias("kind"), s["end"].alias("end")),
    )


def span_list(spans: Column) -> Column:
    """Spans as ``kind:start:end``, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def merged_spans(one: Column, other: Column) -> Column:
    """Both span lists in one, by start and then by kind."""
    order = {kind: i for i, kind in enumerate(KINDS)}
    rank = lambda s: sum((F.when(s["kind"] == k, i).otherwise(0) for k, i in order.items()), F.lit(0))
    keyed = F.transform(F.concat(one, other), lambda s: F.struct(s["start"].alias("at"), rank(s).alias("rank"), s.alias("span")))
    return F.transform(F.array_sort(keyed), lambda s: s["span"])
