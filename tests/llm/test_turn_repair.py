"""Conversation repair against all possible edits, over turns made up for the tests."""

import hashlib
import heapq
import re
from itertools import product

import pytest

from quoteloom.llm import turn_repair

SCHEMA = "conv_id long, turn long, role string, text string, cost string"  # the last clashes with a result column
WELL_FORMED = re.compile(r"(s?(ua)+)?")


def best_by_search(turns):
    """Cheapest, then alphabetically first edits, tried in order of cost; turns are (initial, lost, truncated)."""
    queue = [(0, "", 0, "")]
    while queue:
        cost, edits, at, roles = heapq.heappop(queue)
        if at == len(turns) and WELL_FORMED.fullmatch(roles):
            return cost, edits
        if len(roles) <= len(turns) + 2:
            for role in "ua":
                heapq.heappush(queue, (cost + 5, edits + "I", at, roles + role))
        if at < len(turns):
            initial, lost, truncated = turns[at]
            heapq.heappush(queue, (cost + 2, edits + "D", at + 1, roles))
            if not lost:
                heapq.heappush(queue, (cost + 5 * truncated, edits + "K", at + 1, roles + initial))
                for role in "ua":
                    heapq.heappush(queue, (cost + 1 + 5 * truncated, edits + "R", at + 1, roles + role))


KINDS = [("s", 0, 0), ("u", 0, 0), ("a", 0, 0), ("x", 0, 0), ("u", 0, 1), ("a", 0, 1), ("u", 1, 0)]


@pytest.mark.parametrize("length", range(5))
def test_cheapest_edits_equal_a_search_of_all(length):
    for turns in list(product(KINDS, repeat=length))[:: 1 if length < 4 else 7]:
        codes = bytes(turn_repair.LOST if lost else turn_repair.ROLES.get(role, 0) + 4 * truncated for role, lost, truncated in turns)
        assert turn_repair.cheapest_edits(codes) == best_by_search(turns), turns


def test_prices_of_a_very_long_conversation():
    cost, edits = turn_repair.cheapest_edits(bytes([turn_repair.USER]) * 100_001)
    assert (cost, edits) == (50_002, "D" + "KR" * 50_000)


def test_faults_and_repairs(spark):
    one = "Made-up words."
    rows = [
        (1, 0, "system", one), (1, 1, "user", one), (1, 2, "assistant", one),
        (2, 0, "user", one), (2, 3, "user", one), (2, 4, "assistant", " \n"), (2, 5, "assistant", "an end! "),
        (3, None, None, None), (3, None, "user", one), (3, 7, "assistant", None),
        (4, 1, "assistant", "Yes \n"), (4, 1, "assistant", "Yes \n"),
        (None, 0, "user", "é?"), (None, 1, "assistant", "x " * 50_000 + "."),
    ]
    turns = spark.createDataFrame([(*r, "") for r in rows], SCHEMA)
    audits = turn_repair.audit(turns)
    found = {r.conv_id: tuple(r)[1:] for r in audits.collect()}
    assert found == {
        1: (0, 0, 0, 0, 0, 0, "KKK"),
        2: (2, 1, 1, 0, 2, 4, "KDDK"),
        3: (0, 2, 0, 0, 1, 6, "DDD"),
        4: (0, 0, 1, 1, 1, 4, "DD"),
        None: (0, 0, 0, 0, 0, 0, "KK"),
    }
    repaired = turn_repair.repair(turns, audits)
    texts: dict = {}
    for r in sorted(repaired.collect(), key=lambda r: r.place):
        texts.setdefault(r.conv_id, []).append(f"{r.role}:{r.text}")
    assert texts[2] == [f"user:{one}", "assistant:an end! "] and len(texts[1]) == 3 and set(texts) == {1, 2, None}
    digests = {r.conv_id: r.repaired_sha256 for r in turn_repair.digest(repaired).collect()}
    assert digests == {k: hashlib.sha256("\n".join(t).encode()).hexdigest() for k, t in texts.items()}


def test_no_turns(spark):
    none = spark.createDataFrame([], SCHEMA)
    audits = turn_repair.audit(none)
    assert audits.isEmpty() and turn_repair.digest(turn_repair.repair(none, audits)).isEmpty()
