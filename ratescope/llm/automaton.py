"""One deterministic automaton for many regular expressions.

The rules' expressions become one nondeterministic automaton over bytes, read
from right to left.  Subset construction and minimisation turn it into a table
of transitions.  One pass over a text then marks every byte at which a match
of any rule starts; the expression itself only runs from those bytes on.
"""

from __future__ import annotations

import re
from operator import length_hint
from re import _parser  # the parse tree of Python's own expressions

import numpy as np


class _Nfa:
    """States with moves on byte sets, and with empty moves."""

    def __init__(self) -> None:
        self.moves: list[list[tuple[frozenset[int], int]]] = []
        self.empty: list[list[int]] = []

    def state(self) -> int:
        self.moves.append([])
        self.empty.append([])
        return len(self.moves) - 1

    def add(self, tree: object, at: int, fold: bool) -> int:
        """Append the expression from right to left; returns the state behind it."""
        for op, arg in reversed(list(tree)):
            kind = str(op)
            if kind in ("LITERAL", "NOT_LITERAL", "IN", "ANY"):
                to = self.state()
                self.moves[at].append((_bytes(kind, arg, fold), to))
                at = to
            elif kind == "SUBPATTERN":
                _, on, off, inner = arg
                at = self.add(inner, at, (fold or bool(on & re.I)) and not off & re.I)
            elif kind == "BRANCH":
                to = self.state()
                for inner in arg[1]:
                    self.empty[self.add(inner, at, fold)].append(to)
                at = to
            elif kind in ("MAX_REPEAT", "MIN_REPEAT"):
                least, most, inner = arg
                for _ in range(least):
                    at = self.add(inner, at, fold)
                if most == _parser.MAXREPEAT:
                    loop, to = self.state(), self.state()
                    self.empty[at].append(loop)
                    self.empty[self.add(inner, loop, fold)].append(loop)
                    self.empty[loop].append(to)
                    at = to
                else:
                    to = self.state()
                    for _ in range(most - least):
                        self.empty[at].append(to)
                        at = self.add(inner, at, fold)
                    self.empty[at].append(to)
                    at = to
            else:
                raise ValueError(f"{kind} isn't supported in a rule")
        return at

    def closure(self, states: set[int]) -> frozenset[int]:
        found, left = set(states), list(states)
        while left:
            for s in self.empty[left.pop()]:
                if s not in found:
                    found.add(s)
                    left.append(s)
        return frozenset(found)


def _bytes(kind: str, arg: object, fold: bool) -> frozenset[int]:
    if kind == "ANY":
        return frozenset(range(256)) - {10}
    chosen: set[int] = set()
    negated = kind == "NOT_LITERAL"
    for op, value in [("LITERAL", arg)] if kind != "IN" else arg:
        if str(op) == "NEGATE":
            negated = True
        elif str(op) == "LITERAL":
            chosen.add(value)
        elif str(op) == "RANGE":
            chosen.update(range(value[0], value[1] + 1))
        else:
            raise ValueError(f"{op} isn't supported in a rule")
    if fold:
        chosen |= {ord(f(chr(b))) for b in chosen if b < 128 for f in (str.lower, str.upper)}
    return frozenset(range(256)) - chosen if negated else frozenset(chosen)


class Automaton:
    """Marks where matches of the given expressions (over bytes, ASCII only) start."""

    def __init__(self, expressions: list[str]):
        nfa = _Nfa()
        start = nfa.state()
        ends = {nfa.add(_parser.parse(e.encode()), start, False): 1 << i for i, e in enumerate(expressions)}
        # Bytes that no rule tells apart share a column.
        sets = {chosen for moves in nfa.moves for chosen, _ in moves}
        kinds: dict[tuple[bool, ...], int] = {}
        self.classes = bytes(kinds.setdefault(tuple(b in s for s in sets), len(kinds)) for b in range(256))
        example = [self.classes.index(c) for c in range(len(kinds))]
        # Subset construction; a match may begin anywhere, so every subset holds the start.
        first = nfa.closure({start})
        number, table = {first: 0}, []
        for subset in (queue := [first]):
            row = []
            for b in example:
                to = nfa.closure({start} | {t for s in subset for chosen, t in nfa.moves[s] if b in chosen})
                if to not in number:
                    number[to] = len(number)
                    queue.append(to)
                row.append(number[to])
            table.append(row)
        accepts = np.array([sum(bit for s, bit in ends.items() if s in subset) for subset in queue])
        self.table, self.accepts = _minimal(np.array(table), accepts)
        self._rows: list[list] | None = None

    def __getstate__(self) -> dict:
        return self.__dict__ | {"_rows": None}

    def starts(self, data: bytes) -> list[tuple[int, int]]:
        """(position, rules as a bit set) of every byte where a match starts, in order."""
        if self._rows is None:
            rows: list[list] = [[] for _ in self.table]
            marks = [_Mark(row, int(a)) if a else row for row, a in zip(rows, self.accepts, strict=True)]
            for row, to in zip(rows, self.table, strict=True):
                row.extend(marks[t] for t in to)
            self._rows = rows
        found = []
        row = self._rows[0]
        kinds = iter(data.translate(self.classes)[::-1])
        while True:
            try:
                for kind in kinds:
                    row = row[kind]
                break
            except TypeError:  # the byte before this one was a mark
                left = length_hint(kinds)
                found.append((left + 1, row.rules))
                row = row.row[kind]
        if isinstance(row, _Mark):
            found.append((0, row.rules))
        return found[::-1]


class _Mark:
    """Stands for an accepting state in the rows.  It can't be indexed, so the scan needs no test for each byte."""

    __slots__ = ("row", "rules")

    def __init__(self, row: list, rules: int):
        self.row, self.rules = row, rules


def _minimal(table: np.ndarray, accepts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Merge states that no text can tell apart, by refining a partition; state 0 stays first."""
    _, group = np.unique(accepts, return_inverse=True)
    while True:
        _, finer = np.unique(np.column_stack((group, group[table])), axis=0, return_inverse=True)
        if finer.max() == group.max():
            break
        group = finer
    _, member = np.unique(group, return_index=True)
    order = np.argsort(np.where(np.arange(len(member)) == group[0], -1, np.arange(len(member))), kind="stable")
    place = np.argsort(order)
    return place[group[table[member]]][order], accepts[member][order]
