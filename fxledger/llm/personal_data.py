"""Finding and redacting personal data with SQL functions only.

Generators propose spans: e-mail and IP addresses, payment cards and
international phone numbers, which simple checks confirm, and all other
numbers with as many digits as a phone number.  Which of the latter are phone
numbers too is decided by boosted trees over their format.  The trees learn from the
numbers of the same texts that are known to be phone numbers, by a leading
plus or a cue word before them, with both hidden.  Other numbers may be phone
numbers or not.  The trees become one SQL expression.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fxledger.llm.secrets import spans_text
from fxledger.llm.texts import documents
from fxledger.operators.sizing import materialize

# The possessive repeats and the looks behind keep every search linear in the length of a text.
PATTERNS = {
    "email": r"(?:(?<![A-Za-z0-9._%+-])|\G)[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}",
    "card": r"[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
    "number": r"(?<![0-9A-Za-z])[(]?[0-9](?:[\x20()./-]{0,2}[0-9])++",
}
BASE_KINDS = ("email", "ip", "card", "phone")
KINDS = (*BASE_KINDS, "number")
_PART = "0*(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[0-9]{1,2})"
PRECISION = 0.95
ROUNDS = 20
RATE = 0.3
_BLOCK = 256


def _luhn(digits: str) -> str:
    """SQL: whether a string of digits ends in its check digit; false beyond 19 digits."""
    doubled = f"transform(split(reverse({digits}), ''), (d, i) -> if(i % 2 = 1, int(2 * int(d) / 10) + 2 * int(d) % 10, int(d)))"
    return f"if(length({digits}) between 2 and 19, aggregate({doubled}, 0, (a, b) -> a + b) % 10 = 0, false)"


# The number without a country code, so that it looks the same as when written at home.
_HOME = "regexp_replace(s.value, '^[0-9]{1,2}[ ()./-]+', '')"
# What the trees see of a number ``s``: SQL over its value and its digits.
FEATURES = {
    "digits": f"length(regexp_replace({_HOME}, '[^0-9]', ''))",
    "groups": f"least(size(split(trim(BOTH ' ()./-' FROM {_HOME}), '[^0-9]+')), 8)",
    "longest": f"least(array_max(transform(split({_HOME}, '[^0-9]+'), g -> length(g))), 16)",
    "dots": "least(length(s.value) - length(replace(s.value, '.', '')), 4)",
    "brackets": "int(contains(s.value, ')'))",
    "check_digit": f"int({_luhn('s.digits')})",
}
# What makes a number ``s`` known to be a phone number.
EVIDENCE = {
    "plus": "right(s.before, 1) = '+' and length(s.digits) between 9 and 15",
    "cue": "s.before rlike '(?i)(?:tel|phone|fono|call|fax|mobile?)[^A-Za-z0-9]{0,4}$' and length(s.digits) <= 15",
}
# Phone numbers with a plus that need a cue word before the share of cue words is relied on.
_ENOUGH = 10


def candidates(docs: DataFrame, text: str, *keep: str) -> DataFrame:
    """``keep`` columns of ``docs``, and ``found``: the proposed spans by kind.

    A span has start and end in characters (end exclusive), its value and what
    stands before it.  The positions are sums over the lengths of the pieces
    between matches, kept in blocks so that long texts with many matches stay
    cheap.
    """
    some = {k: "contains(text, '@')" if k == "email" else "contains(text, '+')" if k == "phone" else "text rlike '[0-9]'" for k in KINDS}
    out = docs.select(*keep, F.coalesce(F.col(text), F.lit("")).alias("text"))
    search = [
        F.when(F.expr(some[k]), part).otherwise(F.array().cast("array<string>")).alias(f"{name}_{k}")
        for k in KINDS
        for name, part in (("match", F.regexp_extract_all("text", F.lit(PATTERNS[k]), F.lit(0))), ("piece", F.split("text", PATTERNS[k], -1)))
    ]
    out = out.select(*keep, *search)
    steps = [F.expr(f"transform(match_{k}, (m, i) -> length(m) + length(piece_{k}[i]))").alias(f"step_{k}") for k in KINDS]
    out = out.select("*", *steps)
    total = "aggregate(slice(step_{k}, {first}, {n}), 0, (a, b) -> a + b)"
    blocks = [F.expr(f"transform(sequence(0, int(size(step_{k}) / {_BLOCK})), b -> {total.format(k=k, first=f'b * {_BLOCK} + 1', n=_BLOCK)})").alias(f"block_{k}") for k in KINDS]
    out = out.select("*", *blocks)
    spans = []
    for k in KINDS:
        inner = total.format(k=k, first=f"i - i % {_BLOCK} + 1", n=f"i % {_BLOCK} + 1")
        end = f"aggregate(slice(block_{k}, 1, int(i / {_BLOCK})), 0, (a, b) -> a + b) + {inner}"
        spans.append(
            F.expr(f"transform(match_{k}, (m, i) -> struct({end} - length(m) as start, {end} as end, m as value, right(piece_{k}[i], 16) as before))").alias(k)
        )
    return out.select(*keep, *spans).select(*keep, F.struct(*(_confirmed(k) for k in KINDS)).alias("found"))


def _confirmed(kind: str) -> Column:
    """Spans of a kind that pass its check; numbers get their features and the evidence that they are phone numbers."""
    if kind == "email":
        return F.col(kind)
    if kind == "ip":
        return F.expr(rf"filter(ip, s -> s.value rlike '^{_PART}(?:[.]{_PART}){{3}}$')").alias(kind)
    digits = f"transform({kind}, s -> struct(s.*, regexp_replace(s.value, '[^0-9]', '') as digits))".replace("s.*", "s.start as start, s.end as end, s.value as value, s.before as before")
    if kind == "card":
        return F.expr(f"filter({digits}, s -> length(s.digits) between 12 and 19 and {_luhn('s.digits')})").alias(kind)
    if kind == "phone":
        return F.expr(f"filter({digits}, s -> length(s.digits) between 9 and 15)").alias(kind)
    right_size = f"filter({digits}, s -> length(s.digits) between 7 and 19)"
    told = [f"{expression} as {name}" for name, expression in (FEATURES | EVIDENCE).items()]
    return F.expr(f"transform({right_size}, s -> struct(s.start as start, s.end as end, {', '.join(told)}))").alias(kind)


class PhoneModel(NamedTuple):
    """SQL for the score of a number ``s``, and the least score that counts."""

    score: str
    threshold: float


def _tree(rows: list[tuple], slopes: list[float], depth: int) -> tuple[str, list[float]]:
    """A regression tree on weighted rows of (features, label, weight): its SQL and its value for each row."""
    weight = [r[-1] for r in rows]
    total, mass = sum(s * w for s, w in zip(slopes, weight)), sum(weight)
    best = None
    for f, name in enumerate(FEATURES if depth else ()):
        for cut in sorted({r[f] for r in rows})[:-1]:
            left = [i for i, r in enumerate(rows) if r[f] <= cut]
            a, n = sum(slopes[i] * weight[i] for i in left), sum(weight[i] for i in left)
            gain = a * a / n + (total - a) ** 2 / (mass - n)
            if best is None or gain > best[0]:
                best = gain, f, name, cut
    if best is None or best[0] <= total * total / mass + 1e-9:
        value = RATE * 4 * total / (mass + 1)
        return f"{value:.6f}D", [value] * len(rows)
    _, f, name, cut = best
    sides, values = [], [0.0] * len(rows)
    for low in (True, False):
        chosen = [i for i, r in enumerate(rows) if (r[f] <= cut) == low]
        sql, part = _tree([rows[i] for i in chosen], [slopes[i] for i in chosen], depth - 1)
        sides.append(sql)
        for i, v in zip(chosen, part):
            values[i] = v
    return f"if(s.{name} <= {cut}, {sides[0]}, {sides[1]})", values


def _share_known(groups: list[tuple[int, int]], plus: int, cued: int) -> float:
    """How many of all phone numbers are known to be some, from (known, all) numbers by score.

    Cue words stand as often before phone numbers without a plus as before
    the ``plus`` ones with it, of which ``cued`` have one.  The share is also
    no more than that among numbers written like the known ones.
    """
    alike = sum(k * k / n for k, n in groups) / max(1, sum(k for k, _ in groups))
    return min(alike, (cued - math.sqrt(cued)) / plus) if cued >= _ENOUGH else alike


def fit_phone_model(found: DataFrame) -> PhoneModel:
    """Boosted trees that tell phone numbers from other numbers.

    ``found`` comes from ``candidates``.  All numbers count: they are summed by
    their features, of which there are a bounded number of combinations.  Half
    of the texts give the trees and the other half the threshold, the least
    score from which the share of phone numbers is at least ``PRECISION``.
    As only some phone numbers are known, their number is estimated: the known
    ones, give or take chance, divided by the share that is known.
    """
    numbers = found.select(F.pmod(F.xxhash64("found.number.start", "found.number.end"), F.lit(2)).alias("half"), F.explode("found.number").alias("s"))
    cells = numbers.groupBy("half", *(F.col(f"s.{n}").alias(n) for n in (*FEATURES, *EVIDENCE))).agg(F.count("*").alias("n")).collect()
    rows = [(*(r[n] for n in FEATURES), int(r.plus or r.cue), r.n, r.half) for r in cells]
    learn = [r[:-1] for r in rows if r[-1] == 0]
    trees, scores, held = [], [0.0] * len(learn), [r[:-1] for r in rows if r[-1] == 1]
    for _ in range(ROUNDS if len({r[-2] for r in learn}) == 2 and held else 0):
        slopes = [r[-2] - 1 / (1 + math.exp(-s)) for r, s in zip(learn, scores)]
        sql, values = _tree(learn, slopes, depth=3)
        trees.append(sql)
        scores = [s + v for s, v in zip(scores, values)]
    by_features = {r[: len(FEATURES)]: s for r, s in zip(learn, scores)}
    groups: dict[float, tuple[int, int]] = {}
    for *features, known, count in held:
        if (score := by_features.get(tuple(features))) is not None:
            k, n = groups.get(score, (0, 0))
            groups[score] = k + known * count, n + count
    pools: list[tuple[int, int, float]] = []  # groups with neighbours joined until the share of known numbers falls with the score
    for score, (known, n) in sorted(groups.items(), reverse=True):
        while pools and known * pools[-1][1] >= pools[-1][0] * n:
            k, m, _ = pools.pop()
            known, n = known + k, n + m
        pools.append((known, n, score))
    share = _share_known([p[:2] for p in pools], sum(r.n for r in cells if r.plus), sum(r.n for r in cells if r.plus and r.cue))
    threshold, good, total = math.inf, 0.0, 0
    for known, n, score in pools:
        good, total = good + (min(n, (known + 2 * math.sqrt(known)) / share) if known else 0), total + n
        if good >= PRECISION * total:
            threshold = score - 1e-4
    return PhoneModel(" + ".join(trees) or "0D", threshold)


def selected_spans(model: PhoneModel) -> Column:
    """All spans to redact, from the ``found`` column: (kind, start, end) by start and then in the order of kinds.

    Numbers after a cue word, and those that the model takes for phone numbers,
    are added where no confirmed span overlaps them.
    """
    base = [f"transform(found.{k}, s -> struct(s.start as start, {i} as place, s.end as end, '{k}' as kind))" for i, k in enumerate(BASE_KINDS)]
    apart = " and ".join(f"not exists(found.{k}, b -> b.start < s.end and s.start < b.end)" for k in BASE_KINDS)
    phone = "s.cue" if math.isinf(model.threshold) else f"(s.cue or {model.score} >= {model.threshold:.6f}D)"
    more = f"filter(found.number, s -> {phone} and {apart})"
    spans = f"concat({', '.join(base)}, transform({more}, s -> struct(s.start as start, {len(base)} as place, s.end as end, 'number' as kind)))"
    return F.expr(f"transform(array_sort({spans}), s -> struct(s.kind as kind, s.start as start, s.end as end))")


def _furthest_before(spans: str) -> str:
    """SQL: for each span and for the end of the text, the greatest end of all spans before it, or zero.

    Only the ends in the same block and the greatest of each earlier block are
    compared, so a text with many spans takes little more than linear time.
    """
    ends = f"transform({spans}, s -> s.end)"
    blocks = f"transform(sequence(0, int(size({spans}) / {_BLOCK})), b -> coalesce(array_max(slice(ends, b * {_BLOCK} + 1, {_BLOCK})), 0))"
    before = f"greatest(coalesce(array_max(slice(blocks, 1, int(i / {_BLOCK}))), 0), coalesce(array_max(slice(ends, i - i % {_BLOCK} + 1, i % {_BLOCK})), 0))"
    # One-element arrays name what the inner steps use again, so that it is computed once.
    named = f"transform(array({ends}), ends -> transform(array({blocks}), blocks -> transform(sequence(0, size(ends)), i -> {before})))"
    return f"{named}[0][0]"


def without_spans(docs: DataFrame, text: str, spans: str, clean: str) -> DataFrame:
    """``docs`` with a column ``clean``: the text, each run of overlapping spans replaced by the kind of its first, as in ``[email]``.

    Texts are cut from their blocks of characters, as Spark counts characters
    from the start of a string each time.
    """
    ready = docs.withColumns({"_before": F.expr(_furthest_before(spans)), "_blocks": F.regexp_extract_all(text, F.lit(f"(?s).{{1,{_BLOCK}}}"), F.lit(0))})

    def cut(start: str, end: str) -> str:
        first = f"int({start} / {_BLOCK})"
        return f"substring(array_join(slice(_blocks, {first} + 1, int({end} / {_BLOCK}) - {first} + 1), ''), {start} % {_BLOCK} + 1, {end} - {start})"

    pieces = f"transform({spans}, (s, i) -> if(s.start < _before[i], '', concat({cut('_before[i]', 's.start')}, '[', s.kind, ']')))"
    rest = cut(f"_before[size({spans})]", f"length({text})")
    return ready.withColumn(clean, F.expr(f"if(size({spans}) = 0, {text}, concat(array_join({pieces}, ''), {rest}))")).drop("_before", "_blocks")


def without_personal_data(docs: DataFrame) -> DataFrame:
    """``docs`` with personal data in their texts replaced by its kind; all rows and columns stay."""
    columns: Sequence[str] = docs.columns
    found = materialize(candidates(docs.select(F.struct(*columns).alias("document")), "document.text", "document"))
    spans = found.select("document", F.col("document.text").alias("text"), selected_spans(fit_phone_model(found)).alias("spans"))
    clean = without_spans(spans, "text", "spans", "clean")
    return clean.select(*(F.col("clean").alias(c) if c == "text" else F.col(f"document.{c}") for c in columns))


def documents_with_personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with its personal data: counts and a digest of the confirmed kinds, and all spans.

    NULL and empty texts have none, and the digest of an empty string.
    """
    found = materialize(candidates(documents(spark, data_dir), "text", "doc_id"))
    counts = [F.size(f"found.{k}").cast("long").alias(f"n_{k}") for k in BASE_KINDS]
    spans = found.select("doc_id", *counts, selected_spans(fit_phone_model(found)).alias("all"))
    base = F.filter("all", lambda s: s.kind.isin(*BASE_KINDS))
    return spans.select("doc_id", *(f"n_{k}" for k in BASE_KINDS), F.sha2(spans_text(base), 256).alias("base_sha256"), spans_text(F.col("all")).alias("spans"))
