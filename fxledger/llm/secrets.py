"""Finding credentials in texts with one automaton for all rules.

All rules are compiled together into one minimal deterministic automaton that
reads every byte of a text once.  Where it reports a match, the stretch since
its last idle state is resolved into exact spans, leftmost and longest for
each kind, by the same kind of automaton for the single rule.
"""

from __future__ import annotations

import functools
import operator
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fxledger.llm.automata import Automaton
from fxledger.llm.texts import documents, per_text


class Rule(NamedTuple):
    """A secret is ``head`` followed by ``body``, a run of at least ``least`` characters."""

    kind: str
    head: str
    body: str
    least: int
    either_case: bool = False


# Assignments of credentials, cloud access keys and long hexadecimal digests.
BASE_RULES = (
    Rule("assign", r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?""", "[A-Za-z0-9+/_.=-]+", 12, True),
    Rule("access", "AKIA", "[A-Z0-9]+", 14),
    Rule("hex", "", "[0-9a-f]+", 16),
)
# Tokens with a fixed prefix and private key blocks.
MORE_RULES = (
    Rule("private_key", r"-----BEGIN [A-Z ]*PRIVATE KEY-----", r"[A-Za-z0-9+/=\x0A\x0D]+", 32),
    Rule("prefixed", "(gh[pousr]_|xox[abprs]-|sk_live_|AIza)", "[A-Za-z0-9_-]+", 16),
    Rule("signed", r"eyJ[A-Za-z0-9_-]+\.eyJ[A-Za-z0-9_-]+\.", "[A-Za-z0-9_-]+", 16),
)
SPANS = "array<struct<kind:string,start:int,end:int>>"
_SPANS = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())]))


class Scanner:
    def __init__(self, rules: Sequence[Rule]) -> None:
        self.rules = rules
        # A rule without a head would report every character of its body; ask for the whole run there.
        whole = [r.head + r.body if r.head else f"{r.body.removesuffix('+')}{{{r.least},}}" for r in rules]
        both = [r.either_case for r in rules]
        self.together = Automaton(whole, both, anywhere=True)
        self.parts = [(Automaton([r.head], [r.either_case], False), Automaton([r.body], [r.either_case], False)) for r in rules]

    @functools.cached_property
    def linked(self) -> tuple[list, list]:
        """The start rows of two forms of the automaton whose rows hold the next rows themselves.

        In the first, all matches lead to one last row, so that a text without
        any is told by where it ends.  Rows of the second have the matched
        rules behind their 256 moves.
        """
        matched: list = []
        matched += [matched] * 256
        once = [matched if accepts else [] for accepts in self.together.accepts]
        each: list[list] = [[] for _ in once]
        for s, (row, accepts) in enumerate(zip(self.together.rows, self.together.accepts, strict=True)):
            each[s] += [*(each[t] for t in row), accepts]
            if not accepts:
                once[s] += [once[t] for t in row]
        self.matched = matched
        return once[0], each[0]

    def stretches(self, data: bytes) -> Iterator[tuple[int, int, int]]:
        """Begin, end and matched rules of each stretch between idle states that holds a match."""
        once, start = self.linked
        if functools.reduce(operator.getitem, data, once) is not self.matched:
            return
        row, begin, found = start, 0, 0
        for i, b in enumerate(data):
            row = row[b]
            if row is start:
                if found:
                    yield begin, i, found
                    found = 0
                begin = i + 1
            elif row[256]:
                found |= row[256]
        if found:
            yield begin, len(data), found

    def __getstate__(self) -> dict:
        return {k: v for k, v in vars(self).items() if k not in ("linked", "matched")}

    def matches(self, rule: int, data: bytes, at: int, end: int) -> Iterator[tuple[int, int]]:
        head, body = self.parts[rule]
        while at < end:
            value = head.longest(data, at, end)
            after = body.longest(data, value, end) if value >= 0 else -1
            if after - value >= self.rules[rule].least and after >= 0:
                yield at, after
            at = max(after, at + 1)

    def spans(self, text: bytes | None) -> list[tuple[str, int, int]]:
        """Kind, start and end in code points, by start and then in the order of the rules."""
        data = text or b""
        found = sorted(
            (a, rule, b)
            for begin, end, hit in self.stretches(data)
            for rule in range(len(self.rules))
            if hit >> rule & 1
            for a, b in self.matches(rule, data, begin, end)
        )
        spans, at, characters = [], 0, 0
        for a, rule, b in found:
            characters += len(data[at:a].decode())
            at = a
            spans.append((self.rules[rule].kind, characters, characters + len(data[a:b].decode())))
        return spans


def secret_spans(text: Column, rules: Sequence[Rule] = BASE_RULES + MORE_RULES) -> Column:
    """Spans of secrets in a text column, as an array of (kind, start, end).

    Positions count characters; the end is exclusive.  Matches of one kind do
    not overlap, those of different kinds may.  A match whose body is too
    short is passed over whole.  NULL and empty texts have no spans.
    """
    scanner = Scanner(rules)

    def scan(texts: list[bytes | None]) -> list:
        return [[dict(zip(("kind", "start", "end"), s, strict=True)) for s in scanner.spans(t)] for t in texts]

    return per_text(scan, SPANS, _SPANS)(text)


def spans_text(spans: Column) -> Column:
    """``kind:start:end`` of each span, comma-joined."""
    return F.concat_ws(",", F.transform(spans, lambda s: F.concat_ws(":", s.kind, s.start, s.end)))


def documents_with_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with its secrets: counts and a digest of the base kinds, and all spans.

    Repeated rows are each reported; a NULL or empty text has no secrets and
    the digest of an empty string.
    """
    base = [r.kind for r in BASE_RULES]
    found = documents(spark, data_dir).select("doc_id", secret_spans(F.col("text")).alias("spans"))
    of_base = F.filter("spans", lambda s: s.kind.isin(base))
    counts = [F.expr(f"size(filter(spans, s -> s.kind = '{kind}'))").cast("long").alias(f"n_{kind}") for kind in base]
    return found.select("doc_id", *counts, F.sha2(spans_text(of_base), 256).alias("base_sha256"), spans_text(F.col("spans")).alias("spans"))
