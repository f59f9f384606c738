"""Byte automata compiled from a plain subset of regular expressions.

The subset: literals, a backslash before a literal, classes such as ``[a-z0-9_-]`` (a
leading ``^`` inverts one), groups, ``|``, ``?``, ``*``, ``+``, ``{n}`` and ``{n,}``. Several
patterns become one automaton by subset construction; minimisation then merges the
states that behave alike.
"""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass

EVERY_BYTE = frozenset(range(256))


class _Positions:
    """The byte sets of a pattern's places, and which place may follow which."""

    def __init__(self):
        self.bytes: list[frozenset[int]] = []
        self.after: list[set[int]] = []

    def place(self, allowed: frozenset[int]):
        self.bytes.append(allowed)
        self.after.append(set())
        return False, {len(self.bytes) - 1}, {len(self.bytes) - 1}

    def joined(self, one, two):
        for i in one[2]:
            self.after[i] |= two[1]
        return one[0] and two[0], one[1] | (two[1] if one[0] else set()), two[2] | (one[2] if two[0] else set())


def _tree(text: str, at: int = 0) -> tuple[tuple, int]:
    """Parse up to the end or a closing bracket: ("or", [("then", parts), ...]) and where it stopped."""
    choices: list[tuple] = [("then", [])]
    while at < len(text) and text[at] != ")":
        char, at = text[at], at + 1
        if char == "|":
            choices.append(("then", []))
            continue
        if char == "(":
            part, at = _tree(text, at)
            at += 1
        elif char == "[":
            end = text.index("]", at + 1)
            part, at = ("byte", _class(text[at:end])), end + 1
        else:
            if char == "\\":
                char, at = text[at], at + 1
            part = ("byte", frozenset(char.encode("ascii")))
        least, most = 1, 1
        if at < len(text) and text[at] in "?*+{":
            if text[at] == "{":
                end = text.index("}", at)
                low, comma, _ = text[at + 1 : end].partition(",")
                least, most, at = int(low), None if comma else int(low), end + 1
            else:
                (least, most), at = {"?": (0, 1), "*": (0, None), "+": (1, None)}[text[at]], at + 1
        choices[-1][1].append(("times", part, least, most))
    return ("or", choices), at


def _class(body: str) -> frozenset[int]:
    inverted, body = body.startswith("^"), body.removeprefix("^")
    found, i = set(), 0
    while i < len(body):
        last = body[i + 2] if body[i + 1 : i + 2] == "-" and i + 2 < len(body) else body[i]
        found |= set(range(ord(body[i]), ord(last) + 1))
        i += 3 if last != body[i] else 1
    return EVERY_BYTE - found if inverted else frozenset(found)


def _placed(node: tuple, to: _Positions, backward: bool):
    """Give a parsed part its places: whether it may be empty, its first and its last places."""
    empty = (True, set(), set())
    if node[0] == "byte":
        return to.place(node[1])
    if node[0] == "or":
        found = [_placed(x, to, backward) for x in node[1]]
        return any(x[0] for x in found), set().union(*(x[1] for x in found)), set().union(*(x[2] for x in found))
    if node[0] == "then":
        whole = empty
        for part in reversed(node[1]) if backward else node[1]:
            whole = to.joined(whole, _placed(part, to, backward))
        return whole
    _, part, least, most = node
    whole = empty
    for _ in range(max(least, 1)):
        last = _placed(part, to, backward)
        if most is None and _ == max(least, 1) - 1:
            to.joined(last, last)
        whole = to.joined(whole, last)
    return (True, *whole[1:]) if least == 0 else whole


@dataclass(frozen=True)
class Automaton:
    """``rows[state][byte]`` is the next state; ``found[state]`` numbers the patterns that end there.

    State 0 is the start. States from ``first_final`` on end some pattern. In an anchored
    automaton ``dead`` is the state that nothing leaves.
    """

    rows: list[tuple[int, ...]]
    found: list[tuple[int, ...]]
    first_final: int
    dead: int | None

    def longest(self, data: bytes, start: int, stop: int | None = None) -> int:
        """End of the longest match that begins at ``start`` and ends by ``stop``; -1 if there is none."""
        state, end = 0, -1
        for i in range(start, len(data) if stop is None else stop):
            state = self.rows[state][data[i]]
            if state == self.dead:
                break
            if state >= self.first_final:
                end = i + 1
        return end


def compiled(patterns: Iterable[str], anywhere: bool = False, backward: bool = False) -> Automaton:
    """Compile patterns into one automaton.

    ``anywhere``: a match may begin at any byte, else only at the first. ``backward``: the
    automaton reads text from its end, so it stops where matches begin.
    """
    places, starts, ends = _Positions(), set(), {}
    for number, pattern in enumerate(patterns):
        empty, first, last = _placed(_tree(pattern)[0], places, backward)
        if empty:
            raise ValueError(f"{pattern} matches nothing at all")
        starts |= first
        ends |= dict.fromkeys(last, number)
    kinds: dict[tuple[bool, ...], int] = {}  # bytes that no pattern tells apart
    kind = [kinds.setdefault(tuple(b in allowed for allowed in places.bytes), len(kinds)) for b in range(256)]
    sample = [kind.index(k) for k in range(len(kinds))]

    begin = frozenset({-1})
    states, rows = {begin: 0}, []
    for state in (queue := [begin]):
        reach = set().union(*(places.after[i] for i in state if i >= 0)) | (starts if anywhere or -1 in state else set())
        row = []
        for byte in sample:
            target = frozenset(i for i in reach if byte in places.bytes[i])
            if target not in states:
                states[target] = len(states)
                queue.append(target)
            row.append(states[target])
        rows.append(row)
    found = [tuple(sorted({ends[i] for i in state if i in ends})) for state in queue]

    group, count = [sorted(set(found)).index(x) for x in found], 0
    while count < len(set(group)):  # split groups until the states of each behave alike
        count = len(set(group))
        numbers: dict[tuple[int, ...], int] = {}
        group = [numbers.setdefault((group[s], *(group[t] for t in row)), len(numbers)) for s, row in enumerate(rows)]
    member = {g: s for s, g in reversed(list(enumerate(group)))}
    order = sorted(member, key=lambda g: (g != group[0], bool(found[member[g]]), member[g]))
    renumbered = {g: i for i, g in enumerate(order)}
    small = [[renumbered[group[t]] for t in rows[member[g]]] for g in order]
    finals = [found[member[g]] for g in order]
    return Automaton(
        [tuple(row[kind[b]] for b in range(256)) for row in small], finals,
        next((i for i, x in enumerate(finals) if x), len(finals)),
        next((i for i, row in enumerate(small) if i and set(row) == {i} and not finals[i]), None))
