"""Regular expressions over bytes compiled to minimal deterministic automata.

The syntax covers what scanning rules need: literal characters, ``\\x20`` and
other escapes, classes, groups, ``|`` and the repeats ``? * + {m} {m,} {m,n}``.
"""

from __future__ import annotations

import re
from collections.abc import Sequence

_REPEAT = re.compile(r"\{(\d+)(,?)(\d*)\}")


class _Parser:
    """Recursive descent to nested tuples: ("set", bytes), ("cat", parts), ("alt", parts), ("rep", part, least, most)."""

    def __init__(self, pattern: str, either_case: bool) -> None:
        self.text, self.at, self.either_case = pattern, 0, either_case

    def peek(self) -> str:
        return self.text[self.at : self.at + 1]

    def alternatives(self) -> tuple:
        parts = [self.sequence()]
        while self.peek() == "|":
            self.at += 1
            parts.append(self.sequence())
        return ("alt", parts)

    def sequence(self) -> tuple:
        parts = []
        while self.peek() not in ("", "|", ")"):
            parts.append(self.repeated(self.atom()))
        return ("cat", parts)

    def repeated(self, part: tuple) -> tuple:
        sign = self.peek()
        if sign and sign in "?*+":
            self.at += 1
            return ("rep", part, int(sign == "+"), 1 if sign == "?" else None)
        if m := _REPEAT.match(self.text, self.at):
            self.at = m.end()
            least = int(m[1])
            return ("rep", part, least, int(m[3]) if m[3] else None if m[2] else least)
        return part

    def atom(self) -> tuple:
        if self.peek() == "(":
            self.at += 1
            inner = self.alternatives()
            self.at += 1
            return inner
        if self.peek() == "[":
            self.at += 1
            return self.byte_class()
        return self.bytes_of({self.character()})

    def character(self) -> int:
        c = self.text[self.at]
        self.at += 1
        if c != "\\":
            return ord(c)
        c = self.text[self.at]
        self.at += 1
        if c != "x":
            return ord(c)
        self.at += 2
        return int(self.text[self.at - 2 : self.at], 16)

    def byte_class(self) -> tuple:
        found: set[int] = set()
        while self.peek() != "]":
            low = high = self.character()
            if self.peek() == "-" and self.text[self.at + 1] != "]":
                self.at += 1
                high = self.character()
            found.update(range(low, high + 1))
        self.at += 1
        return self.bytes_of(found)

    def bytes_of(self, found: set[int]) -> tuple:
        if self.either_case:
            found = {ord(x) for b in found for x in (chr(b).lower(), chr(b).upper()) if ord(x) < 256}
        return ("set", frozenset(found))


class _Steps:
    """A nondeterministic automaton: free moves and moves on a set of bytes."""

    def __init__(self) -> None:
        self.free: list[list[int]] = []
        self.on: list[tuple[frozenset, int] | None] = []

    def state(self) -> int:
        self.free.append([])
        self.on.append(None)
        return len(self.free) - 1

    def add(self, node: tuple, begin: int) -> int:
        """Append ``node`` behind state ``begin``; the state it ends in."""
        kind = node[0]
        if kind == "set":
            end = self.state()
            step = self.state()
            self.free[begin].append(step)
            self.on[step] = (node[1], end)
            return end
        if kind == "cat":
            for part in node[1]:
                begin = self.add(part, begin)
            return begin
        if kind == "alt":
            end = self.state()
            for part in node[1]:
                self.free[self.add(part, begin)].append(end)
            return end
        _, part, least, most = node
        for _ in range(least):
            begin = self.add(part, begin)
        end = self.state()
        self.free[begin].append(end)
        if most is None:
            loop = self.state()
            self.free[begin].append(loop)
            after = self.add(part, loop)
            self.free[after] += [loop, end]
        for _ in range((most or least) - least):
            begin = self.add(part, begin)
            self.free[begin].append(end)
        return end

    def closure(self, states: frozenset) -> frozenset:
        found, todo = set(states), list(states)
        while todo:
            for nxt in self.free[todo.pop()]:
                if nxt not in found:
                    found.add(nxt)
                    todo.append(nxt)
        return frozenset(found)


class Automaton:
    """Transition rows of the minimal automaton of several patterns.

    ``rows[state][byte]`` is the next state; ``accepts[state]`` has bit ``i``
    set where pattern ``i`` has just been matched.  State 0 is the start.
    With ``anywhere`` a match may begin at any byte, otherwise only at the
    first, and ``dead`` is the state no match can come from (-1 if none).
    """

    def __init__(self, patterns: Sequence[str], either_case: Sequence[bool], anywhere: bool) -> None:
        steps = _Steps()
        root = steps.state()
        ends: dict[int, int] = {}
        for i, (pattern, both) in enumerate(zip(patterns, either_case, strict=True)):
            begin = steps.state()
            steps.free[root].append(begin)
            ends[steps.add(_Parser(pattern, both).alternatives(), begin)] = 1 << i
        self._determine(steps, root, ends, anywhere)
        self._minimise()
        self.dead = next((s for s, row in enumerate(self.rows) if not self.accepts[s] and set(row) == {s}), -1)

    def _determine(self, steps: _Steps, root: int, ends: dict[int, int], anywhere: bool) -> None:
        sets = list({on[0] for on in steps.on if on})
        signs = [tuple(b in s for s in sets) for b in range(256)]
        samples = {sign: b for b, sign in enumerate(signs)}  # bytes no set tells apart move alike
        place = {sign: i for i, sign in enumerate(samples)}
        self.columns = [place[sign] for sign in signs]
        start = steps.closure(frozenset([root]))
        number, todo, rows = {start: 0}, [start], []
        while len(rows) < len(todo):
            here = [steps.on[s] for s in todo[len(rows)] if steps.on[s]]
            row = []
            for b in samples.values():
                after = steps.closure(frozenset(end for on, end in here if b in on)) | (start if anywhere else frozenset())
                if after not in number:
                    number[after] = len(todo)
                    todo.append(after)
                row.append(number[after])
            rows.append(row)
        self.rows = rows
        self.accepts = [sum({ends[s] for s in states if s in ends}) for states in todo]

    def _minimise(self) -> None:
        """Merge states that no continuation tells apart, by refining a partition until it is stable."""
        block = {a: i for i, a in enumerate(dict.fromkeys(self.accepts))}
        of, blocks = [block[a] for a in self.accepts], 0
        while blocks < len(block):
            blocks = len(block)
            signs = [(of[s], *[of[t] for t in row]) for s, row in enumerate(self.rows)]
            block = {sign: i for i, sign in enumerate(dict.fromkeys(signs))}
            of = [block[sign] for sign in signs]
        first = {b: s for s, b in reversed(list(enumerate(of)))}
        narrow = [[of[t] for t in self.rows[first[b]]] for b in range(len(first))]
        self.rows = [[row[c] for c in self.columns] for row in narrow]
        self.accepts = [self.accepts[first[b]] for b in range(len(first))]

    def longest(self, data: bytes, at: int, end: int) -> int:
        """End of the longest match that begins at ``at``, or -1."""
        state, found = 0, at if self.accepts[0] else -1
        while at < end:
            state = self.rows[state][data[at]]
            at += 1
            if self.accepts[state]:
                found = at
            elif state == self.dead:
                break
        return found
