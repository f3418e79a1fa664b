"""Conversation repair: the cheapest edits that make a damaged conversation well formed.

A well-formed conversation has an optional system turn and then pairs of a user
and an assistant turn, or no turn at all.  Edits are steps through a lattice of
places in the conversation and roles of the last turn so far.  An auction finds
the prices of all its nodes: a path grows along the step that looks cheapest, and
draws back, raising the price where it stood, when every step costs more than
thought.  At the end a node's price is the cost from there to the goal, so the
steps of cheapest repairs are those that cost just the fall in price, and the
first of them in alphabetical order is followed.
"""

from __future__ import annotations

import hashlib
from array import array
from collections.abc import Callable, Iterator
from dataclasses import dataclass, field
from itertools import batched, chain, groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

DELETE, INSERT, KEEP, REROLE = "DIKR"
DELETE_COST, INSERT_COST, REROLE_COST, TRUNCATED_COST = 2, 5, 1, 5
SPACES = " \t\n\r\x0b\x0c"

#: States of a repair: nothing so far, or the role of its last turn.
NONE, SYSTEM, USER, ASSISTANT = range(4)
ROLES = {"s": SYSTEM, "u": USER, "a": ASSISTANT}
#: What the lattice knows of a turn: the state of its role, and marks for faults.
TRUNCATED, LOST, END = 4, 8, 9


def _steps(turn: int, state: int) -> list[tuple[int, int, str]]:
    """Steps from ``state`` before a ``turn``: distance to the next node, cost and edit, in alphabetical order."""
    reply = ASSISTANT if state == USER else USER
    insert = (reply - state, INSERT_COST, INSERT)
    if turn == END:
        return [(4 - state, 0, "")] * (state in (NONE, ASSISTANT)) + [insert]
    steps = [(4, DELETE_COST, DELETE), insert]
    if turn != LOST:
        role, extra = turn % 4, TRUNCATED_COST * (turn >= TRUNCATED)
        if role == reply or (role, state) == (SYSTEM, NONE):
            steps.append((4 + role - state, extra, KEEP))
        steps.append((4 + reply - state, REROLE_COST + extra, REROLE))
    return steps


STEPS = [[_steps(turn, state) for state in range(4)] for turn in range(END + 1)]


def auction(turns: bytes) -> array:
    """The cost from each node (four for each turn, then the goal) to the goal.

    Paths start from the last nodes first and end as soon as they reach one whose
    price is final.  A turn's nodes start at the lowest price after the turn, which
    none of them can be below, so the work grows with the number of turns.
    """
    goal = 4 * len(turns)
    price, final = array("q", bytes(8 * goal + 8)), bytearray(goal + 1)
    final[goal] = 1
    for origin in range(goal - 1, -1, -1):
        if origin % 4 == 3:
            price[origin - 3 : origin + 1] = array("q", [min(price[origin + 1 : origin + 5])] * 4)
        path = [origin]
        while not final[node := path[-1]]:
            cost, ahead = min((cost + price[node + by], node + by) for by, cost, _ in STEPS[turns[node // 4]][node % 4])
            if price[node] == cost:
                path.append(ahead)
            else:
                price[node] = cost
                if len(path) > 1:
                    path.pop()
        for node in path:
            final[node] = 1
    return price


def cheapest_edits(turns: bytes) -> tuple[int, str]:
    """Cost of the cheapest repair and its edits; of several, the alphabetically first."""
    turns += bytes([END])
    price, node, edits = auction(turns), 0, []
    while node < 4 * len(turns):
        by, _, edit = next(s for s in STEPS[turns[node // 4]][node % 4] if price[node] == s[1] + price[node + s[0]])
        edits.append(edit)
        node += by
    return price[0], "".join(edits)


@dataclass
class Conversation:
    """What is kept of a conversation's turns while they stream by: 17 bytes for each."""

    turns: bytearray = field(default_factory=bytearray)
    texts: bytearray = field(default_factory=bytearray)
    first: int | None = None
    last: int | None = None
    numbers: int = 0
    illegal: int = 0
    before: str | None = None

    def add(self, turn: int | None, role: str, text: str) -> None:
        if turn is not None and turn != self.last:
            self.first, self.last, self.numbers = turn if self.first is None else self.first, turn, self.numbers + 1
        if self.before is not None:
            self.illegal += self.before + role[:1] not in ("su", "ua", "au")
        self.before = role[:1]
        end = text.rstrip(SPACES)[-1:]
        self.turns.append(ROLES.get(role[:1], NONE) + TRUNCATED * (end not in (".", "!", "?")) if end else LOST)
        self.texts += xxhash.xxh3_128_digest(f"{len(role)} {role}{text}".encode())

    def report(self) -> tuple:
        """Gaps, blank, duplicate and truncated turns, illegal neighbours, and the cheapest repair."""
        turns, texts = np.frombuffer(self.turns, np.uint8).copy(), np.frombuffer(self.texts, np.uint64).reshape(-1, 2)
        order = np.lexsort((texts[:, 0], texts[:, 1]))  # equal texts stay in order
        seen = np.zeros(len(turns), bool)
        seen[order[1:]] = (texts[order[1:]] == texts[order[:-1]]).all(axis=1)
        blank = turns == LOST
        turns[seen] = LOST
        faults = blank, seen & ~blank, (turns & TRUNCATED) > 0
        gaps = self.last - self.first + 1 - self.numbers if self.numbers else 0
        return gaps, *(int(f.sum()) for f in faults), self.illegal, *cheapest_edits(turns.tobytes())


REPORT = "conv_id long, gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string"


def _in_order(rows: DataFrame, *first: str) -> DataFrame:
    """Each conversation's rows together in one task, sorted by turn number; ties by role and text."""
    return rows.repartition("conv_id").sortWithinPartitions("conv_id", *first, "turn", "role", "text")


def _turns(turns: DataFrame) -> DataFrame:
    filled = [F.coalesce(F.col(c).cast("string"), F.lit(" ")).alias(c) for c in ("role", "text")]
    return turns.select(F.col("conv_id").cast("long"), F.col("turn").cast("long"), *filled)


def _map_rows(df: DataFrame, compute: Callable[[Iterator[tuple]], Iterator[tuple]], schema: str) -> DataFrame:
    """Stream the rows of each task through ``compute``."""
    columns = to_arrow_schema(T.StructType.fromDDL(schema))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = chain.from_iterable(zip(*(c.to_pylist() for c in batch.columns), strict=True) for batch in batches)
        for part in batched(compute(rows), 1000):
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*part, strict=True), columns, strict=True)], schema=columns)

    return df.mapInArrow(run, schema)


def audit(turns: DataFrame) -> DataFrame:
    """Faults of each conversation in ``turns`` (conv_id, turn, role, text) and its cheapest repair.

    ``gaps``: turn numbers missing between the first and the last.  Each turn
    counts with its first fault: ``blank``, ``duplicate`` (role and text of an
    earlier turn) or ``truncated`` (no sentence end).  ``illegal``: neighbouring
    roles that do not follow each other.  ``audit`` has one letter for each edit:
    delete, insert, keep, rerole.

    Turns are taken by number, those without one first, and ties by role and
    text.  Null roles and texts count as one space; repeated rows are duplicates;
    a null ``conv_id`` is a conversation of its own.  Other columns are ignored.
    """

    def reports(rows: Iterator[tuple]) -> Iterator[tuple]:
        for conv_id, own in groupby(rows, itemgetter(0)):
            seen = Conversation()
            for _, *turn in own:
                seen.add(*turn)
            yield conv_id, *seen.report()

    return _map_rows(_in_order(_turns(turns)), reports, REPORT)


TURN = "conv_id long, place long, role string, text string"


def repair(turns: DataFrame, audits: DataFrame) -> DataFrame:
    """The turns of every repaired conversation, numbered from 0 by ``place``.

    ``audits`` as :func:`audit` returns them for ``turns``.  A conversation's rows
    stay together and in order.  It is streamed, not held, so its length does not matter.
    """
    edits = audits.select("conv_id", F.lit(None).cast("long").alias("turn"), F.lit("").alias("role"), F.lit("").alias("text"), "audit")
    rows = _turns(turns).withColumn("audit", F.lit(None).cast("string")).union(edits)

    def repaired(stream: Iterator[tuple]) -> Iterator[tuple]:
        for conv_id, own in groupby(stream, itemgetter(0)):
            place, before = 0, ""
            for edit in next(own)[-1]:
                role, text = ("", "") if edit == INSERT else next(own)[2:4]
                if edit == DELETE:
                    continue
                if edit != KEEP:
                    role = "assistant" if before == "u" else "user"
                yield conv_id, place, role, text
                place, before = place + 1, role[:1]

    ordered = _in_order(rows.withColumn("_later", F.col("audit").isNull()), "_later").drop("_later")
    return _map_rows(ordered, repaired, TURN)


def digest(repaired: DataFrame) -> DataFrame:
    """SHA-256 of each conversation as :func:`repair` returned it, in lines of ``role:text``."""

    def digests(rows: Iterator[tuple]) -> Iterator[tuple]:
        for conv_id, own in groupby(rows, itemgetter(0)):
            state = hashlib.sha256()
            for _, place, role, text in own:
                state.update(f"{chr(10) if place else ''}{role}:{text}".encode())
            yield conv_id, state.hexdigest()

    return _map_rows(repaired, digests, "conv_id long, repaired_sha256 string")
