"""Byte automata: regular expressions compiled to transition tables.

A pattern becomes a graph of states, the subsets of states that text can reach become the
states of a deterministic automaton, and states that no text tells apart are merged. What is
left is one table that gives the next state for a state and a byte.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Sequence
from functools import cached_property

# Patterns know literals, \xHH and escaped characters, [...] with ranges, (...), (?i:...), | and ? * + {m} {m,} {m,n}.
TOKEN = re.compile(r"\(\?i:|\\x[0-9A-Fa-f]{2}|\\.|\[(?:\\.|[^\]\\])+\]|\{\d+(?:,\d*)?\}|.", re.DOTALL)
TIMES = {"?": (0, 1), "*": (0, None), "+": (1, None)}


def _byte(token: str) -> int:
    return int(token[2:], 16) if token[:2] == "\\x" else ord(token[-1])


def _bytes(token: str, any_case: bool) -> frozenset[int]:
    """The bytes that a literal or a class stands for."""
    if token[0] != "[" or len(token) == 1:
        found = {_byte(token)}
    else:
        parts, found = TOKEN.findall(token[1:-1]), set()
        while parts:
            low = _byte(parts.pop(0))
            if len(parts) > 1 and parts[0] == "-":
                found.update(range(low, _byte(parts[1]) + 1))
                del parts[:2]
            else:
                found.add(low)
    if any_case:
        found |= {ord(chr(b).swapcase()) for b in found if b < 128}
    return frozenset(found)


def parse(pattern: str) -> tuple:
    """The pattern as nested tuples: ("bytes", set), ("all", parts), ("any", branches), ("times", part, least, most)."""
    tokens = TOKEN.findall(pattern)[::-1]

    def branches(any_case: bool) -> tuple:
        found, parts = [], []
        while tokens and tokens[-1] != ")":
            token = tokens.pop()
            if token == "|":
                found.append(("all", parts))
                parts = []
            elif token in ("(", "(?i:"):
                parts.append(branches(any_case or token != "("))
                tokens.pop()
            elif token in TIMES:
                parts.append(("times", parts.pop(), *TIMES[token]))
            elif token[0] == "{" and len(token) > 1:
                least, comma, most = token[1:-1].partition(",")
                parts.append(("times", parts.pop(), int(least), int(most) if most else None if comma else int(least)))
            else:
                parts.append(("bytes", _bytes(token, any_case)))
        return ("any", [*found, ("all", parts)])

    return branches(False)


class Graph:
    """States joined by steps that read one byte of a set, or none."""

    def __init__(self) -> None:
        self.steps: list[list[tuple[frozenset[int], int]]] = []
        self.free: list[list[int]] = []

    def state(self) -> int:
        self.steps.append([])
        self.free.append([])
        return len(self.steps) - 1

    def add(self, node: tuple, start: int, backwards: bool) -> int:
        """Add the node's states behind ``start``; returns the state in which it ends."""
        kind, inner = node[:2]
        if kind == "bytes":
            end = self.state()
            self.steps[start].append((inner, end))
            return end
        if kind == "all":
            for part in reversed(inner) if backwards else inner:
                start = self.add(part, start, backwards)
            return start
        if kind == "any":
            end = self.state()
            for branch in inner:
                self.free[self.add(branch, start, backwards)].append(end)
            return end
        _, inner, least, most = node
        for _ in range(least):
            start = self.add(inner, start, backwards)
        if most is None:
            loop = self.state()
            self.free[start].append(loop)
            self.free[self.add(inner, loop, backwards)].append(loop)
            return loop
        end = self.state()
        for _ in range(most - least):
            self.free[start].append(end)
            start = self.add(inner, start, backwards)
        self.free[start].append(end)
        return end

    def closed(self, states: Iterable[int]) -> frozenset[int]:
        """``states`` and all that can be reached from them without reading."""
        found, todo = set(states), list(states)
        while todo:
            for s in self.free[todo.pop()]:
                if s not in found:
                    found.add(s)
                    todo.append(s)
        return frozenset(found)


class Automaton:
    """One transition table for several patterns.

    Bytes that no pattern tells apart are of one kind, which keeps the table small enough for a
    processor's cache: ``table[state + kinds[byte]]`` is the next state. States are multiples of the
    number of kinds, from 0. From ``accepting`` on they stand for a match, of the patterns whose
    numbers ``matched[state]`` lists.
    With ``anywhere``, a match may start at every byte. ``backwards`` reads text from its end.
    """

    def __init__(self, patterns: Sequence[str], anywhere: bool = False, backwards: bool = False):
        graph = Graph()
        start = graph.state()
        ends = {}
        for number, pattern in enumerate(patterns):
            own = graph.state()
            graph.free[start].append(own)
            ends[graph.add(parse(pattern), own, backwards)] = number
        rows, labels, self.kinds = self._subsets(graph, graph.closed([start]), ends, anywhere)
        rows, labels = self._merged(rows, labels)
        # The start comes first and accepting states last, so that one comparison tells a match.
        order = sorted(range(len(rows)), key=lambda s: (s != 0 and bool(labels[s]), s))
        place = {s: len(rows[0]) * i for i, s in enumerate(order)}
        self.table = [place[t] for s in order for t in rows[s]]
        self.matched = {place[s]: labels[s] for s in order if labels[s]}
        self.accepting = min((p for p in self.matched if p), default=len(self.table))
        # Text that leads here can no longer match.
        self.dead = next((place[s] for s in order if s and not labels[s] and set(rows[s]) == {s}), -1)

    @staticmethod
    def _subsets(graph: Graph, start: frozenset[int], ends: dict[int, int], anywhere: bool) -> tuple[list, list, bytes]:
        """Rows of next states per kind of byte, the patterns matched by each state, and each byte's kind."""
        sets = list({s for steps in graph.steps for s, _ in steps})
        signs = [tuple(b in s for s in sets) for b in range(256)]
        kinds = {sign: k for k, sign in enumerate(dict.fromkeys(signs))}
        sample = [signs.index(sign) for sign in kinds]
        numbers, rows, todo = {start: 0}, [], [start]
        for subset in todo:
            row = []
            for byte in sample:
                after = {end for s in subset for read, end in graph.steps[s] if byte in read}
                after = graph.closed(after) | start if anywhere else graph.closed(after)
                if after not in numbers:
                    numbers[after] = len(numbers)
                    todo.append(after)
                row.append(numbers[after])
            rows.append(row)
        return rows, [tuple(sorted(ends[s] for s in subset if s in ends)) for subset in todo], bytes(kinds[s] for s in signs)

    @staticmethod
    def _merged(rows: list, labels: list) -> tuple[list, list]:
        """One state for all that match alike and whose next states are alike."""
        groups: list = labels
        count = 0
        while True:
            found: dict = {}
            groups = [found.setdefault((groups[s], *(groups[t] for t in row)), len(found)) for s, row in enumerate(rows)]
            if len(found) == count:
                break
            count = len(found)
        first = {g: s for s, g in reversed(list(enumerate(groups)))}
        return [[groups[t] for t in rows[first[g]]] for g in range(count)], [labels[first[g]] for g in range(count)]

    @cached_property
    def rows(self) -> list[list]:
        """The table as rows that hold the next rows themselves; a match leads to the last row for good."""
        width = max(self.kinds) + 1
        rows: list[list] = [[] for _ in range(0, self.accepting + 1, width)]
        for state in range(0, self.accepting, width):
            rows[state // width].extend(rows[min(t, self.accepting) // width] for t in self.table[state : state + width])
        rows[-1].extend([rows[-1]] * width)
        return rows

    def __getstate__(self) -> dict:
        # Rows that hold each other are too deep to send; each process makes its own.
        return {k: v for k, v in self.__dict__.items() if k != "rows"}

    def hits(self, data: bytes) -> list[tuple[int, int]]:
        """(number of bytes read, state) at every match while reading all of ``data``."""
        data = data.translate(self.kinds)
        row = self.rows[0]
        for kind in data:
            row = row[kind]
        if row is not self.rows[-1]:
            return []
        # Few texts hold a match; only they are read again, now with the places.
        table, accepting, state, found = self.table, self.accepting, 0, []
        for read, kind in enumerate(data, 1):
            state = table[state + kind]
            if state >= accepting:
                found.append((read, state))
        return found

    def longest(self, data: bytes, start: int) -> tuple[int, tuple[int, ...]]:
        """End of the longest match from ``start`` on, and the patterns matched there; (-1, ()) if none."""
        table, kinds, accepting, dead, state, end, last = self.table, self.kinds, self.accepting, self.dead, 0, -1, 0
        for place in range(start, len(data)):
            state = table[state + kinds[data[place]]]
            if state >= accepting:
                end, last = place + 1, state
            elif state == dead:
                break
        return end, self.matched.get(last, ()) if end >= 0 else ()
