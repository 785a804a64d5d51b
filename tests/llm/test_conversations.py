"""Repairs against a search over all edits.  All conversations are made up for the test."""

import hashlib
import heapq
import random
import re
from collections import defaultdict

from fxledger.llm.conversations import END, audit, before, repair_report, repaired_conversations

GRAMMAR = re.compile(r"(s?(ua)+)?")
SCHEMA = "conv_id long, turn long, role string, text string, place int, fault string"


def cheapest(turns):
    """Least (cost, audit, repaired turns) by best-first search; ``turns`` are (role, text, fault)."""
    queue = [(0, "", 0, ())]
    while queue:
        cost, edits, at, made = heapq.heappop(queue)
        roles = "".join(r[:1] for r, _ in made)
        if at == len(turns) and GRAMMAR.fullmatch(roles):
            return cost, edits, made
        ways = [(3, "I", at, (r, "")) for r in ("user", "assistant")]
        if at < len(turns):
            role, text, fault = turns[at]
            ways.append((4, "D", at + 1, None))
            if fault not in ("blank", "duplicate"):
                more = 3 if fault else 0
                ways += [(more, "K", at + 1, (role, text)), *((3 + more, "R", at + 1, (r, text)) for r in ("user", "assistant"))]
        for more, edit, to, turn in ways:
            new = (*made, turn) if turn else made
            roles = "".join(r[:1] if r[:1] in tuple("sua") else "?" for r, _ in new)
            if re.fullmatch(r"s?(ua)*u?", roles):
                heapq.heappush(queue, (cost + more, edits + edit, to, new))


def faults(rows):
    """Rows in order as (role, text, fault)."""
    out, seen = [], set()
    for _, role, text in rows:
        said = text.strip(" \t\n\x0b\x0c\r")
        fault = "blank" if not said else "duplicate" if (role, text) in seen else None if said[-1] in ".!?" else "truncated"
        seen.add((role, text))
        out.append((role, text, fault))
    return out


def conversations():
    rng = random.Random(12)
    rows = []
    for conv in range(250):
        for turn in range(rng.randrange(1, 6)):
            role = rng.choice(["user", "assistant", "user", "assistant", "system", "tool", "", None])
            text = rng.choice(["Yes.", "No!", "Why?", "and then", "", " \n", "é…", None, "Fine. \t", f"Text {conv} {turn}."])
            rows.append((conv, rng.choice([turn, turn, turn * 2, None]), role, text, 9, "z"))
    return rows


def test_report_agrees_with_search(spark):
    rows = conversations()
    got = {r.conv_id: r for r in repair_report(spark.createDataFrame(rows, SCHEMA)).collect()}
    by_id = defaultdict(list)
    for conv, turn, role, text, *_ in rows:
        by_id[conv].append((turn, " " if role is None else role, " " if text is None else text))
    assert got.keys() == by_id.keys()
    for conv, turns in by_id.items():
        turns.sort(key=lambda r: (r[0] is not None, r[0] or 0, r[1].encode(), r[2].encode()))
        marked = faults(turns)
        cost, edits, made = cheapest(marked)
        r = got[conv]
        assert (r.cost, r.audit) == (cost, edits), marked
        assert r.repaired_sha256 == hashlib.sha256("\n".join(f"{a}:{b}" for a, b in made).encode()).hexdigest()
        assert [r.blank, r.duplicate, r.truncated] == [sum(m[2] == k for m in marked) for k in ("blank", "duplicate", "truncated")]
        assert r.illegal == sum(a[0][:1] + b[0][:1] not in ("su", "ua", "au") for a, b in zip(marked, marked[1:]))
        known = {t for t, *_ in turns if t is not None}
        assert r.gaps == (max(known) - min(known) + 1 - len(known) if known else 0)


def test_repaired_turns_follow_the_grammar(spark):
    found = defaultdict(list)
    for r in repaired_conversations(spark.createDataFrame(conversations(), SCHEMA)).collect():
        found[r.conv_id].append((r.place, r.role[:1]))
    for turns in found.values():
        places, roles = zip(*sorted(turns))
        assert places == tuple(range(1, len(turns) + 1)) and GRAMMAR.fullmatch("".join(roles))


def test_one_very_long_conversation(spark):
    turns = [(1, i, "user" if i % 2 else "assistant", f"Turn {i}.", 0, "") for i in range(30_000)]
    r = repair_report(spark.createDataFrame(turns, SCHEMA)).first()
    assert (r.cost, r.audit[:2], len(r.audit)) == (6, "IK", 30_002)


def test_endings_are_solved_once():
    nodes = [END]
    for turn in reversed("suxA"):
        nodes.append(before(turn, nodes[-1]))
    assert audit("suxA", nodes) == "KKDK" and nodes[-1].costs[0] == 7


def test_no_turns(spark):
    assert repair_report(spark.createDataFrame([], SCHEMA)).count() == 0
