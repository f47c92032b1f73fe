"""Conversation repair against a search over all edits."""

from __future__ import annotations

import hashlib
import heapq
import random
import re

from chanlake.llm import conversation_repair as repair

SCHEMA = "conv_id long, turn long, role string, text string, cost int"


def cheapest(turns):
    """Least (cost, audit) by best-first search over strings of edits, for turns of (role initial, fault)."""
    queue, done = [(0, "", 0, "")], set()
    while queue:
        cost, audit, at, roles = heapq.heappop(queue)
        if at == len(turns) and re.fullmatch("(s?(ua)+)?", roles):
            return cost, audit
        state = at, roles[-2:]
        if state in done or not re.fullmatch("s?(ua)*u?", roles):
            continue
        done.add(state)
        for role in "ua":
            heapq.heappush(queue, (cost + 3, audit + "I", at, roles + role))
        if at < len(turns):
            initial, fault = turns[at]
            heapq.heappush(queue, (cost + 4, audit + "D", at + 1, roles))
            if fault not in ("blank", "duplicate"):
                extra = 3 * (fault == "truncated")
                heapq.heappush(queue, (cost + extra, audit + "K", at + 1, roles + initial))
                for role in "ua":
                    heapq.heappush(queue, (cost + extra + 3, audit + "R", at + 1, roles + role))


def test_repairs_are_the_cheapest():
    rng = random.Random(6)
    for n in [0, 1, 2, 3, 5, 8, 9, 17, 40] * 60:
        turns = [(rng.choice("suuaa-"), rng.choice([None, None, "truncated", "blank", "duplicate"])) for _ in range(n)]
        assert repair.least_repair(turns) == cheapest(turns)


def test_faults_and_odd_rows(spark):
    # Made-up turns: repeated, blank, cut short, out of order, without a role or a number.
    rows = [(1, 2, "assistant", "Yes.", 0), (1, 1, "user", "Is it?", 0), (1, 2, "assistant", "Yes.", 0), (1, 5, "user", " \n", 0), (1, 6, None, "And", 0)]
    rows += [(2, None, "system", "Be kind.", 0), (2, None, "user", " ", 0), (None, 3, "user", None, 0), (3, 1, "user", "Long. " * 9000, 0)]
    edits = repair.repair_conversations(spark.createDataFrame(rows, SCHEMA))
    got = {r.conv_id: r for r in repair.summarise_repairs(edits).collect()}
    digest = lambda text: hashlib.sha256(text.encode()).hexdigest()
    assert tuple(got[1])[1:] == (2, 1, 1, 1, 2, 12, "KKDDD", digest("user:Is it?\nassistant:Yes."))
    assert tuple(got[2])[1:] == (0, 0, 0, 1, 0, 6, "KKI", digest("system:Be kind.\nuser: \nassistant:"))
    assert tuple(got[None])[1:] == (0, 1, 0, 0, 0, 4, "D", digest(""))
    assert tuple(got[3])[1:] == (0, 0, 0, 0, 0, 3, "KI", digest("user:" + "Long. " * 9000 + "\nassistant:"))
    assert repair.summarise_repairs(repair.repair_conversations(spark.createDataFrame([], SCHEMA))).count() == 0
