"""Finding secrets in texts: all rules together are one automaton that reads each byte once.

The rules' expressions become one set of positions (Glushkov's construction). Subset
construction turns it into a deterministic automaton and minimisation merges its equal
states. It reads texts from the end to the start. Its state after a byte then tells which
rules have a match that starts there, so that the leftmost matches are known at once. How
far a match reaches is settled by the rule's own automaton, which runs over matches only.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache
from itertools import accumulate
from operator import getitem, itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType, StringType, StructField, StructType

from reviewlens.llm.text import cuts, utf8
from reviewlens.sources.tables import read_table

_VALUE = "[A-Za-z0-9+/_.=-]+"


@dataclass(frozen=True)
class Rule:
    """A kind of secret: ``head`` followed by ``value``, which has ``least`` bytes or more.

    Both are expressions over ASCII of literals, classes, groups, ``|``, ``?``, ``*``, ``+``
    and ``{n,}``. Matches are taken from left to right and without overlaps, first the head
    and then the value as long as possible. One whose value is too short is no secret but
    still takes up its place.
    """

    kind: str
    head: str
    value: str
    least: int
    any_case: bool = False


#: Assigned passwords and keys, access keys and long hexadecimal digests.
BASE_RULES = (
    Rule("assign", "(password|passwd|secret|token|api_?key)[\"']?\x20*[:=]\x20*[\"']?", _VALUE, 8, any_case=True),
    Rule("access", "AKIA", "[A-Z0-9]+", 12),
    # A run that is too short is never part of a longer one, so the automaton may skip it.
    Rule("hex", "", "[0-9a-f]{32,}", 32),
)
#: Formats that public services document for their own tokens.
TOKEN_RULES = (
    Rule("code_host", "gh(p|o|u|s|r)_", "[A-Za-z0-9]+", 36),
    Rule("chat_bot", "xox(a|b|p|r|s)-", "[A-Za-z0-9-]+", 20),
    Rule("web_token", "eyJ[A-Za-z0-9_-]+[.]eyJ[A-Za-z0-9_-]+[.]", "[A-Za-z0-9_-]+", 16),
    Rule("private_key", "-----BEGIN\x20([A-Z]+\x20)*PRIVATE\x20KEY-----", "", 0),
    Rule("login", "(https?|ftp|postgres|mysql|mongodb)://[A-Za-z0-9_.-]+:", "[A-Za-z0-9_.!-]+@", 5),
)
RULES = BASE_RULES + TOKEN_RULES

#: Separates texts; no UTF-8 text has it, so every match ends at it.
_BREAK = 0xFF


class Positions:
    """The positions of expressions: which bytes each takes and which others may follow it.

    Sets of positions are whole numbers with one bit for each.
    """

    def __init__(self) -> None:
        self.bytes: list[frozenset[int]] = []
        self.next: list[int] = []

    def add(self, expression: str, any_case: bool) -> tuple[bool, int, int]:
        """Whether the expression matches nothing at all, and its first and last positions."""
        self.text, self.at, self.any_case = expression, 0, any_case
        found = self._either()
        if self.at < len(expression):
            raise ValueError(f"unexpected {expression[self.at :]!r} in {expression!r}")
        return found

    def joined(self, a: tuple[bool, int, int], b: tuple[bool, int, int]) -> tuple[bool, int, int]:
        """``a`` followed by ``b``."""
        for i in bits(a[2]):
            self.next[i] |= b[1]
        return a[0] and b[0], a[1] | (b[1] if a[0] else 0), b[2] | (a[2] if b[0] else 0)

    def _taken(self, symbol: str) -> bool:
        here = self.text.startswith(symbol, self.at)
        self.at += len(symbol) if here else 0
        return here

    def _either(self) -> tuple[bool, int, int]:
        empty, first, last = self._sequence()
        while self._taken("|"):
            other = self._sequence()
            empty, first, last = empty or other[0], first | other[1], last | other[2]
        return empty, first, last

    def _sequence(self) -> tuple[bool, int, int]:
        found = (True, 0, 0)
        while self.at < len(self.text) and self.text[self.at] not in "|)":
            found = self.joined(found, self._repeated())
        return found

    def _repeated(self) -> tuple[bool, int, int]:
        start = self.at
        empty, first, last = part = self._single()
        end = self.at
        if self._taken("{"):
            times = int(self.text[self.at : self.text.index(",}", self.at)])
            after = self.text.index(",}", self.at) + 2
            for _ in range(times - 1):
                self.at = start
                again = self._single()
                part = self.joined(part, again)
            self.at = after
            self.joined(again if times > 1 else part, again if times > 1 else part)
            return part
        if self._taken("?"):
            return True, first, last
        if self._taken("*") or self._taken("+"):
            self.joined(part, part)
            return empty or self.text[end] == "*", first, last
        return part

    def _single(self) -> tuple[bool, int, int]:
        if self._taken("("):
            found = self._either()
            if not self._taken(")"):
                raise ValueError(f"no closing bracket in {self.text!r}")
            return found
        if self._taken("["):
            chosen, end = set(), self.text.index("]", self.at)
            while self.at < end:
                low = high = ord(self.text[self.at])
                if self.text[self.at + 1] == "-" and self.at + 2 < end:
                    high, self.at = ord(self.text[self.at + 2]), self.at + 2
                chosen.update(range(low, high + 1))
                self.at += 1
            self.at = end + 1
        else:
            chosen, self.at = {ord(self.text[self.at])}, self.at + 1
        if self.any_case:
            chosen |= {ord(c) for b in list(chosen) for c in (chr(b).lower(), chr(b).upper())}
        self.bytes.append(frozenset(chosen))
        self.next.append(0)
        return False, 1 << len(self.next) - 1, 1 << len(self.next) - 1


def bits(positions: int) -> Iterator[int]:
    """The members of a set of positions."""
    while positions:
        lowest = positions & -positions
        yield lowest.bit_length() - 1
        positions ^= lowest


@dataclass(frozen=True)
class Automaton:
    """``moves[state, byte]`` is the next state; ``accepts[state]`` has a bit for each rule matched.

    State 0 is the start.
    """

    moves: np.ndarray
    accepts: np.ndarray


def determined(
    taken: list[frozenset[int]], following: list[int], first: int, accepting: list[int], start_empty: int, search: bool
) -> Automaton:
    """The minimal automaton of a set of positions; ``search`` lets a match begin at every byte."""
    groups: dict[int, list[int]] = {}
    for byte in range(256):
        groups.setdefault(sum(1 << i for i, b in enumerate(taken) if byte in b), []).append(byte)
    states, moves, accepts, todo = {-1: 0}, [], [], [-1]
    for state in todo:  # grows while it is read; -1 stands for the start
        reach = first
        if state >= 0:
            reach = first if search else 0
            for i in bits(state):
                reach |= following[i]
        row = np.zeros(256, np.int64)
        for kind, members in groups.items():
            target = reach & kind
            if not target and search:
                target = -1
            if target not in states:
                states[target] = len(states)
                todo.append(target)
            row[members] = states[target]
        moves.append(row)
        accepts.append(start_empty if state < 0 else sum(1 << k for k, a in enumerate(accepting) if a & state))
    table, accept = np.array(moves), np.array(accepts, np.int64)
    # States are equal until their results or their moves set them apart.
    kinds, block = 0, np.unique(accept, return_inverse=True)[1]
    while block.max() + 1 > kinds:
        kinds = block.max() + 1
        block = np.unique(np.column_stack([block, block[table]]), axis=0, return_inverse=True)[1].ravel()
    order, where = np.unique(block, return_index=True)
    number = np.empty(len(order), np.int64)
    number[np.argsort(where)] = np.arange(len(order))  # in order of appearance, so that the start is 0
    where = np.sort(where)
    return Automaton(number[block[table[where]]], accept[where])


#: An automaton as plain lists, and its state without a match that it never leaves.
Lists = tuple[list[list[int]], list[int], int]


def _lists(automaton: Automaton) -> Lists:
    stuck = (automaton.moves == np.arange(len(automaton.accepts))[:, None]).all(1) & (automaton.accepts == 0)
    dead = int(np.flatnonzero(stuck)[0]) if stuck.any() else -1
    return automaton.moves.tolist(), automaton.accepts.tolist(), dead


@cache
def compiled(rules: tuple[Rule, ...]) -> tuple[Automaton, list[tuple[Lists, Lists]]]:
    """The backward automaton of all rules, and each one's forward automata of head and value."""
    all_rules, starts, ends, forward = Positions(), [], 0, []
    for rule in rules:
        head = all_rules.add(rule.head, rule.any_case)
        whole = all_rules.joined(head, all_rules.add(rule.value, rule.any_case))
        starts.append(whole[1])
        ends |= whole[2]
        parts = []
        for expression in (rule.head, rule.value):
            part = Positions()
            empty, first, last = part.add(expression, rule.any_case)
            parts.append(_lists(determined(part.bytes, part.next, first, [last], int(empty), search=False)))
        forward.append(tuple(parts))
    before = [0] * len(all_rules.next)
    for i, following in enumerate(all_rules.next):
        for j in bits(following):
            before[j] |= 1 << i
    return determined(all_rules.bytes, before, ends, starts, 0, search=True), forward


@cache
def _linked_rows(rules: tuple[Rule, ...]) -> list:
    """The start of the backward automaton, as a list of the states that follow, with its results last."""
    automaton, _ = compiled(rules)
    rows: list[list] = [[] for _ in automaton.accepts]
    for row, moves, accepts in zip(rows, automaton.moves.tolist(), automaton.accepts.tolist()):
        row.extend(rows[m] for m in moves)
        row.append(accepts)
    return rows[0]


def _longest(automaton: Lists, data: bytes, start: int) -> int:
    """Where the longest match that begins at ``start`` ends, or -1."""
    moves, accepts, dead = automaton
    state, end = 0, start if accepts[0] else -1
    for at in range(start, len(data)):
        state = moves[state][data[at]]
        if state == dead:
            break
        if accepts[state]:
            end = at + 1
    return end


def matches(data: np.ndarray, rules: tuple[Rule, ...]) -> Iterator[tuple[int, int, int]]:
    """Rule, start and end of each secret in an array of bytes."""
    backwards = data[::-1].tobytes()
    states = accumulate(backwards, getitem, initial=_linked_rows(rules))
    found = np.fromiter(map(itemgetter(256), states), np.int32, len(data) + 1)[:0:-1]
    raw, (_, forward) = data.tobytes(), compiled(rules)
    some = np.flatnonzero(found)
    for number, (rule, (head, value)) in enumerate(zip(rules, forward)):
        starts, at, past = some[found[some] >> number & 1 == 1], 0, 0
        while at < len(starts):
            start = int(starts[at])
            middle = _longest(head, raw, start)
            past = _longest(value, raw, middle)
            if past - middle >= rule.least:
                yield number, start, past
            at = max(at + 1, int(np.searchsorted(starts, past)))


def find_secrets(text: Column | str, rules: tuple[Rule, ...] = RULES) -> Column:
    """All secrets of a text as structs of ``kind``, ``start`` and ``end``, in characters.

    They come by start, and of equal starts by the order of their rules. A null or empty
    text has none. Secrets of different kinds may overlap.
    """

    def find(texts: pa.Array) -> pa.Array:
        data, offsets = utf8(texts)
        spans = []
        for a, b in cuts(offsets):
            part = np.insert(data[offsets[a] : offsets[b]], offsets[a + 1 : b + 1] - offsets[a], _BREAK)
            # Of each text and the break after it, where it starts and how many characters precede.
            begins = offsets[a:b] - offsets[a] + np.arange(b - a)
            characters = np.concatenate([[0], np.cumsum(part & 0xC0 != 0x80)])
            rows = [[] for _ in range(a, b)]
            for number, start, end in matches(part, rules):
                row = int(np.searchsorted(begins, start, "right")) - 1
                before = characters[begins[row]]
                rows[row].append((int(characters[start] - before), number, int(characters[end] - before)))
            spans += [[(rules[k].kind, s, e) for s, k, e in sorted(row)] for row in rows]
        flat = [span for row in spans for span in row]
        columns = zip(*flat) if flat else ([], [], [])
        values = [pa.array(c, t) for c, t in zip(columns, (pa.string(), pa.int64(), pa.int64()))]
        ends = np.concatenate([[0], np.cumsum([len(row) for row in spans], dtype=np.int64)])
        return pa.ListArray.from_arrays(
            pa.array(ends, pa.int32()), pa.StructArray.from_arrays(values, ["kind", "start", "end"])
        )

    fields = [StructField("kind", StringType()), StructField("start", LongType()), StructField("end", LongType())]
    return F.arrow_udf(find, ArrayType(StructType(fields)))(text)


def secrets_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The secrets of every document, and separately those of the base rules."""
    found = read_table(spark, data_dir, "documents").select("doc_id", find_secrets(F.col("text")).alias("found"))

    def listed(spans: Column) -> Column:
        return F.concat_ws(",", F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])))

    def of(*kinds: str) -> Column:
        return F.filter("found", lambda s: s["kind"].isin(*kinds))

    base = [r.kind for r in BASE_RULES]
    return found.select(
        "doc_id",
        *(F.size(of(kind)).cast("long").alias(f"n_{kind}") for kind in base),
        F.sha2(listed(of(*base)), 256).alias("base_sha256"),
        listed(F.col("found")).alias("spans"),
    )
