"""Repairing the structure of conversations at the least cost.

A repaired conversation is empty, or an optional system turn followed by pairs
of a user's and an assistant's turn.  Each turn has at most one fault: it is
blank, repeats an earlier turn, or breaks off before its sentence ends.  Turns
can be kept, given the other role, deleted or inserted, each at a cost.

What the rest of a conversation costs depends only on the roles and faults
still to come.  These signatures are therefore merged from their ends into one
acyclic automaton, whose nodes hold the cost to go and the best next edit for
each state of the grammar.  A node is solved once, however many conversations
end in the same way.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fxledger.operators.sizing import materialize

KEEP, REROLE, DELETE, INSERT = "KRDI"
COST = {KEEP: 0, REROLE: 3, DELETE: 4, INSERT: 3}
TRUNCATED_COST = 3
WHITE_SPACE = " \t\n\x0b\x0c\r"

# States of the grammar: nothing yet, after the system's, a user's and an assistant's turn.
START, SYSTEM, USER, ASSISTANT = range(4)
_NEXT_TURN = (USER, USER, ASSISTANT, USER)
_KEPT = {(START, "s"): SYSTEM, **{(state, "ua"[turn - USER]): turn for state, turn in enumerate(_NEXT_TURN)}}
_COUNTS = ("blank", "duplicate", "truncated", "illegal")


class Node(NamedTuple):
    """Least cost and first edit from each state of the grammar to the end of the conversation."""

    costs: tuple[int, ...]
    edits: tuple[str, ...]


def _with_inserts(costs: list[int], edits: list[str]) -> Node:
    """Lets a turn be inserted first; of equal costs the edit that sorts first wins."""
    for _ in range(2):
        for state, turn in enumerate(_NEXT_TURN):
            costs[state], edits[state] = min((costs[state], edits[state]), (COST[INSERT] + costs[turn], INSERT))
    return Node(tuple(costs), tuple(edits))


_NEVER = 1 << 60
END = _with_inserts([0, _NEVER, _NEVER, 0], [""] * 4)


def before(turn: str, rest: Node) -> Node:
    """The node of a signature that starts with ``turn`` and goes on with ``rest``."""
    costs, edits = [], []
    for state in range(4):
        ways = [(COST[DELETE] + rest.costs[state], DELETE)]
        if turn != "x":
            extra = TRUNCATED_COST if turn.isupper() else 0
            ways.append((COST[REROLE] + extra + rest.costs[_NEXT_TURN[state]], REROLE))
            if (kept := _KEPT.get((state, turn.lower()))) is not None:
                ways.append((COST[KEEP] + extra + rest.costs[kept], KEEP))
        cost, edit = min(ways)
        costs.append(cost)
        edits.append(edit)
    return _with_inserts(costs, edits)


def audit(signature: str, nodes: list[Node]) -> str:
    """The cheapest edits in order; ``nodes[n]`` is that of the last n turns."""
    state, left, edits = START, len(signature), []
    while edit := nodes[left].edits[state]:
        edits.append(edit)
        if edit == KEEP:
            state = _KEPT[state, signature[-left].lower()]
        elif edit != DELETE:
            state = _NEXT_TURN[state]
        left -= edit != INSERT
    return "".join(edits)


def _solved(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Cost and audit of signatures sorted from their ends, so that the nodes of shared endings are at hand."""
    last, nodes = "", [END]
    for batch in batches:
        costs, audits = [], []
        signatures = batch["signature"].to_pylist()
        for signature in signatures:
            shared = 0
            for a, b in zip(reversed(last), reversed(signature)):
                if a != b:
                    break
                shared += 1
            del nodes[shared + 1 :]
            for turn in reversed(signature[: len(signature) - shared]):
                nodes.append(before(turn, nodes[-1]))
            last = signature
            costs.append(nodes[-1].costs[START])
            audits.append(audit(signature, nodes))
        yield pa.RecordBatch.from_arrays([pa.array(signatures, pa.string()), pa.array(costs, pa.int64()), pa.array(audits, pa.string())], names=["signature", "cost", "audit"])


def solved_signatures(signatures: DataFrame) -> DataFrame:
    """(signature, cost, audit) of distinct signatures.

    A signature has one letter for each turn: s, u, a or o for the role's
    initial, in upper case for a truncated turn, and x for one that must go.
    """
    backwards = F.reverse("signature")
    ordered = signatures.repartitionByRange(backwards).sortWithinPartitions(backwards)
    return ordered.mapInArrow(_solved, "signature string, cost long, audit string")


def marked_turns(turns: DataFrame) -> DataFrame:
    """``turns(conv_id, turn, role, text)`` in order, with their first fault, as (conv_id, turn, place, role, text, fault, initial).

    Turns are ordered by number, those without one first, and then by role and
    text.  A missing role or text counts as one space.
    """
    rows = turns.select("conv_id", "turn", F.coalesce("role", F.lit(" ")).alias("role"), F.coalesce("text", F.lit(" ")).alias("text"))
    in_order = Window.partitionBy("conv_id").orderBy(F.col("turn").asc_nulls_first(), "role", "text")
    placed = rows.withColumn("place", F.row_number().over(in_order))
    again = F.row_number().over(Window.partitionBy("conv_id", "role", "text").orderBy("place")) > 1
    said = F.rtrim(F.col("text"), F.lit(WHITE_SPACE))
    fault = (
        F.when(said == "", "blank").when(again, "duplicate").when(~F.right(said, F.lit(1)).isin(*".!?"), "truncated")
    )
    return placed.select("conv_id", "turn", "place", "role", "text", fault.alias("fault"), F.left("role", F.lit(1)).alias("initial"))


def structure(marked: DataFrame) -> DataFrame:
    """One row per conversation: missing turn numbers, faults, illegal neighbours, least cost and audit."""
    in_order = Window.partitionBy("conv_id").orderBy("place")
    pair = F.concat(F.lag("initial").over(in_order), "initial")
    role = F.when(F.col("initial").isin(*"sua"), F.col("initial")).otherwise("o")
    symbol = F.when(F.col("fault").isin("blank", "duplicate"), "x").when(F.col("fault") == "truncated", F.upper(role)).otherwise(role)
    new = F.col("turn").isNotNull() & ~F.lag("turn").over(in_order).eqNullSafe(F.col("turn"))
    each = marked.select("conv_id", "turn", "place", "fault", symbol.alias("symbol"), (~pair.isin("su", "ua", "au")).alias("illegal"), new.alias("new"))
    found = materialize(
        each.groupBy("conv_id").agg(
            F.coalesce(F.max("turn") - F.min("turn") + 1 - F.count_if("new"), F.lit(0)).cast("long").alias("gaps"),
            *(F.count_if(F.col("fault") == c).alias(c) for c in _COUNTS[:-1]),
            F.count_if("illegal").alias("illegal"),
            F.expr("listagg(symbol, '') within group (order by place)").alias("signature"),
        )
    )
    return found.join(solved_signatures(found.select("signature").distinct()), "signature").drop("signature")


def _edited(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[int, bool, list[tuple[str, str]]]]:
    """Conversations with their edits made: (conv_id, whether it starts, next repaired turns), a row at a time.

    The rows are in order, the audit of a conversation before its turns.
    """
    edits, at, assistant = "", 0, False
    conv_id = None

    def turns(role: str | None, text: str | None) -> list[tuple[str, str]]:
        nonlocal at, assistant
        made = []
        while at < len(edits):
            edit = edits[at]
            if edit != INSERT and role is None:
                break
            at += 1
            if edit != DELETE:
                name = role if edit == KEEP else ("user", "assistant")[assistant]
                made.append((name, "" if edit == INSERT else text))
                assistant = name.startswith("u")
            if edit != INSERT:
                role = None
        return made

    for batch in batches:
        for conv_id, place, role, text in zip(*(batch[c].to_pylist() for c in ("conv_id", "place", "role", "text"))):
            if place == 0:
                edits, at, assistant = text, 0, False
                yield conv_id, True, turns(None, None)
            else:
                yield conv_id, False, turns(role, text)


def _repaired(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    rows: list[tuple] = []
    place = 0

    def batch() -> pa.RecordBatch:
        types = (("conv_id", pa.int64()), ("place", pa.int32()), ("role", pa.string()), ("text", pa.string()))
        return pa.RecordBatch.from_arrays([pa.array([r[i] for r in rows], t) for i, (_, t) in enumerate(types)], names=[n for n, _ in types])

    for conv_id, first, turns in _edited(batches):
        place = 0 if first else place
        for role, text in turns:
            place += 1
            rows.append((conv_id, place, role, text))
        if len(rows) > 1000:
            yield batch()
            rows.clear()
    yield batch()


def _digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    digest, last, empty = None, None, True

    def row() -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array([last], pa.int64()), pa.array([digest.hexdigest()], pa.string())], names=["conv_id", "repaired_sha256"])

    for conv_id, first, turns in _edited(batches):
        if first:
            if digest:
                yield row()
            digest, last, empty = hashlib.sha256(), conv_id, True
        for role, text in turns:
            digest.update(f"{'' if empty else chr(10)}{role}:{text}".encode())
            empty = False
    if digest:
        yield row()


def _with_audits(marked: DataFrame, found: DataFrame) -> DataFrame:
    """The turns of each conversation after its audit; a conversation is read in order, never held whole."""
    audits = found.select("conv_id", F.lit(0).alias("place"), F.lit(None).cast("string").alias("role"), F.col("audit").alias("text"))
    return audits.union(marked.select("conv_id", "place", "role", "text")).repartition("conv_id").sortWithinPartitions("conv_id", "place")


def repaired_conversations(turns: DataFrame) -> DataFrame:
    """The repaired turns (conv_id, place, role, text) of conversations with integer ids; inserted texts are empty."""
    marked = materialize(marked_turns(turns))
    return _with_audits(marked, structure(marked)).mapInArrow(_repaired, "conv_id long, place int, role string, text string")


def repair_report(turns: DataFrame) -> DataFrame:
    """What each conversation lacks, the edits that repair it, and the SHA-256 of the repaired ``role:text`` lines."""
    marked = materialize(marked_turns(turns))
    found = materialize(structure(marked))
    digests = _with_audits(marked, found).mapInArrow(_digests, "conv_id long, repaired_sha256 string")
    return found.join(digests, "conv_id").select("conv_id", "gaps", *_COUNTS, "cost", "audit", "repaired_sha256")
