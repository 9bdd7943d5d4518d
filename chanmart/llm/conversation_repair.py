"""Cheapest repair of broken conversations, so that they can train a chat model.

A sound conversation has an optional system turn, then user and assistant turns by pairs, all
with finished texts. Turns can be kept, given the role that is due, deleted, or inserted with
an empty text, each at a cost (``COSTS``). The cheapest edits are found depth first by branch and
bound: an explicit stack of begun repairs, a lower bound for what the remaining turns cost at
least, the best complete repair so far, and for every place and state the best way to
reach it, which rules out all worse ones.

Turns stream through in order. Every STRETCH turns only the best way to each of four states
is kept, and edits that all of them share are carried out, so a long conversation needs no more
memory than a short one, but for 16 bytes a turn to recognise repeats.

Results for odd rows: a null role or text counts as one space; turns without a number come first;
turns with equal numbers are ordered by role, then text. A conversation without turns has zeros
and an empty audit. Rows without ``conv_id`` form one conversation.
"""

from __future__ import annotations

import hashlib
from functools import lru_cache
from itertools import groupby, islice
from os.path import commonprefix

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

DELETE, INSERT, KEEP, REROLE = "DIKR"
COSTS = {DELETE: 2, INSERT: 5, KEEP: 0, REROLE: 1}
#: What a text that breaks off costs unless its turn is deleted.
UNFINISHED = 5

STRETCH = 32
WHITE_SPACE = " \t\n\v\f\r"

#: The role initial that came last in a repaired conversation, "" at its start, and those that may follow.
FOLLOWS = {"": "su", "s": "u", "u": "a", "a": "u"}
COMPLETE = ("", "a")
ROLES = {"u": "user", "a": "assistant"}

REPORT = "conv_id long, gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string, repaired_sha256 string"
TURNS = "conv_id long, position long, edit string, role string, text string"


def _edits(last: str, mark: str) -> list[tuple[int, str, str]]:
    """Cost, edit and new last initial of all that can be done with a turn, the dearest first.

    ``mark`` is the turn's role initial, upper case if its text breaks off, or "x" if the turn must go.
    """
    found = [(COSTS[DELETE], DELETE, last)]
    if mark != "x":
        extra = UNFINISHED if mark.isupper() else 0
        if mark.lower() in FOLLOWS[last]:
            found.append((COSTS[KEEP] + extra, KEEP, mark.lower()))
        found.append((COSTS[REROLE] + extra, REROLE, FOLLOWS[last][-1]))
    return sorted(found, reverse=True)


_MARKS = "suaoSUAOx"
EDITS = {(last, mark): _edits(last, mark) for last in FOLLOWS for mark in _MARKS}
LEAST = {mark: min(cost for last in FOLLOWS for cost, _, _ in EDITS[last, mark]) for mark in _MARKS}


def search(marks: str, begun: dict[str, tuple[int, str]], final: bool) -> dict[str, tuple[int, str]]:
    """The cheapest edits of the turns ``marks``, ties going to the first in ASCII order, for each way to end.

    ``begun`` gives cost and edits so far by last initial. With ``final`` the conversation ends
    here, and only the best complete repair is returned.
    """
    bound = [0]
    for mark in reversed(marks):
        bound.append(bound[-1] + LEAST[mark])
    bound.reverse()
    best = {(0, last): way for last, way in begun.items()}
    stack = sorted(((cost, edits, 0, last) for last, (cost, edits) in begun.items()), reverse=True)
    incumbent = None
    while stack:
        cost, edits, at, last = stack.pop()
        if best[at, last] < (cost, edits) or incumbent and (cost + bound[at], edits) > incumbent:
            continue
        if at < len(marks):
            options = [(price, edit, new, at + 1) for price, edit, new in EDITS[last, marks[at]]]
        elif final and last in COMPLETE:
            incumbent = min(incumbent or (cost, edits), (cost, edits))
            continue
        else:
            options = []
        if at < len(marks) or final:
            options.insert(0, (COSTS[INSERT], INSERT, FOLLOWS[last][-1], at))
        for price, edit, new, then in options:
            way = (cost + price, edits + edit)
            if way < best.get((then, new), (float("inf"),)):
                best[then, new] = way
                stack.append((*way, then, new))
    if final:
        return {"": incumbent}
    return {last: best[len(marks), last] for last in FOLLOWS if (len(marks), last) in best}


@lru_cache(maxsize=100_000)
def _whole(marks: str) -> tuple[int, str]:
    return search(marks, {"": (0, "")}, True)[""]


class Repair:
    """Reads a conversation's turns (number, role, text) in order and yields its edits; counts its faults."""

    def __init__(self):
        self.blank = self.duplicate = self.truncated = self.illegal = self.cost = 0
        self.seen, self.lowest, self.highest, self.numbers, self.before = set(), None, None, 0, None

    def gaps(self) -> int:
        return 0 if self.lowest is None else self.highest - self.lowest + 1 - self.numbers

    def mark(self, number: int | None, role: str, text: str) -> str:
        if number is not None and number != self.highest:
            self.lowest, self.highest, self.numbers = number if self.lowest is None else self.lowest, number, self.numbers + 1
        initial = role[:1]
        self.illegal += self.before is not None and self.before + initial not in ("su", "ua", "au")
        self.before = initial
        end = text.rstrip(WHITE_SPACE)[-1:]
        if not end:
            self.blank += 1
            return "x"
        key = hashlib.blake2b(f"{len(role)}:{role}{text}".encode(), digest_size=16).digest()
        if key in self.seen:
            self.duplicate += 1
            return "x"
        self.seen.add(key)
        known = initial if initial in ("s", "u", "a") else "o"
        if end in ".!?":
            return known
        self.truncated += 1
        return known.upper()

    def edits(self, turns):
        """Yield (edit, role, text) for every turn and every inserted one, as soon as they are certain."""
        open_turns, begun, last = [], {"": (0, "")}, ""
        following = list(islice(turns, STRETCH))
        first = True
        while following or first:
            stretch, following = following, list(islice(turns, STRETCH))
            marks = "".join(self.mark(*turn) for turn in stretch)
            open_turns.extend(stretch)
            begun = {"": _whole(marks)} if first and not following else search(marks, begun, not following)
            first = False
            certain = commonprefix([edits for _, edits in begun.values()])
            begun = {state: (cost, edits[len(certain) :]) for state, (cost, edits) in begun.items()}
            used = 0
            for edit in certain:
                _, role, text = (None, "", "") if edit == INSERT else open_turns[used]
                used += edit != INSERT
                if edit != DELETE:
                    last = role[:1] if edit == KEEP else FOLLOWS[last][-1]
                    role = role if edit == KEEP else ROLES[last]
                yield edit, role, text
            del open_turns[:used]
        self.cost = begun[""][0]


def _conversations(batches):
    """Each conversation's id and its turns, from rows in order."""
    rows = (row for batch in batches for row in zip(*(batch.column(c).to_pylist() for c in ("conv_id", "turn", "role", "text", "stands"))))
    for conv_id, turns in groupby(rows, lambda row: row[0]):
        yield conv_id, (row[1:4] for row in turns if row[4])


def _batches(rows, names, types, limit=2000):
    while chunk := list(islice(rows, limit)):
        yield pa.RecordBatch.from_arrays([pa.array(column, kind) for column, kind in zip(zip(*chunk), types)], names)


def _report(batches):
    def rows():
        for conv_id, turns in _conversations(batches):
            repair, digest, audit, between = Repair(), hashlib.sha256(), [], ""
            for edit, role, text in repair.edits(turns):
                audit.append(edit)
                if edit != DELETE:
                    digest.update(f"{between}{role}:{text}".encode())
                    between = "\n"
            yield conv_id, repair.gaps(), repair.blank, repair.duplicate, repair.truncated, repair.illegal, repair.cost, "".join(audit), digest.hexdigest()

    yield from _batches(rows(), [c.split()[0] for c in REPORT.split(", ")], [pa.int64()] * 7 + [pa.string()] * 2)


def _turns(batches):
    def rows():
        for conv_id, turns in _conversations(batches):
            kept = (edited for edited in Repair().edits(turns) if edited[0] != DELETE)
            yield from ((conv_id, position, *edited) for position, edited in enumerate(kept))

    yield from _batches(rows(), [c.split()[0] for c in TURNS.split(", ")], [pa.int64()] * 2 + [pa.string()] * 3)


def _ordered(turns: DataFrame, conversations: DataFrame | None) -> DataFrame:
    text = [F.coalesce(F.col(c).cast("string"), F.lit(" ")).alias(c) for c in ("role", "text")]
    rows = turns.select(F.col("conv_id").cast("long").alias("conv_id"), F.col("turn").cast("long").alias("turn"), *text, F.lit(True).alias("stands"))
    if conversations is not None:
        ids = conversations.select(F.col("conv_id").cast("long").alias("conv_id")).distinct()
        rows = rows.unionByName(ids.withColumn("stands", F.lit(False)), allowMissingColumns=True)
    return rows.repartition("conv_id").sortWithinPartitions("conv_id", F.col("turn").asc_nulls_first(), "role", "text")


def repair_report(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """Per conversation: its faults, the cost and edits of its cheapest repair, and a checksum of the result.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``. ``conversations`` may name further
    ``conv_id`` to report on, which have lost all their turns.
    """
    return _ordered(turns, conversations).mapInArrow(_report, REPORT)


def repaired_turns(turns: DataFrame) -> DataFrame:
    """The turns of all repaired conversations in their new order, with the edit that each one took."""
    return _ordered(turns, None).mapInArrow(_turns, TURNS)
