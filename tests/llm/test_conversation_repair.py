"""Repair of conversations against a search over all edits. All turns are made up for the tests."""

import hashlib
import heapq
import random
import re

import pytest

from gustline.llm import conversation_repair


def cheapest(turns):
    """Dijkstra over (turn, roles so far as a state): cheapest edits, then the first audit in the alphabet."""
    nexts = {0: "su", 1: "u", 2: "a", 3: "u"}
    heap, done = [(0, "", 0, 0, ())], set()
    while heap:
        cost, audit, i, state, out = heapq.heappop(heap)
        if i == len(turns) and state in (0, 3):
            return cost, audit, out
        if (i, state) in done:
            continue
        done.add((i, state))
        to = {"s": 1, "u": 2, "a": 3}
        name = {"u": "user", "a": "assistant"}
        for r in nexts[state]:
            if r != "s":
                heapq.heappush(heap, (cost + 3, audit + "I", i, to[r], (*out, name[r] + ":")))
            if i < len(turns):
                role, text, fault = turns[i]
                if fault in ("blank", "duplicate"):
                    continue
                extra = 3 * (fault == "truncated")
                if role[:1] == r:
                    heapq.heappush(heap, (cost + extra, audit + "K", i + 1, to[r], (*out, f"{role}:{text}")))
                if r != "s":
                    heapq.heappush(heap, (cost + 3 + extra, audit + "R", i + 1, to[r], (*out, f"{name[r]}:{text}")))
        if i < len(turns):
            heapq.heappush(heap, (cost + 4, audit + "D", i + 1, state, out))


def expected(conv, rows):
    rows = sorted(((t, r or "", x or "") for _, t, r, x in rows), key=lambda r: (r[0] is not None, r[0] or 0, r[1], r[2]))
    turns, seen = [], set()
    for _, role, text in rows:
        solid = re.sub(r"[\x20\x09-\x0D]", "", text)
        fault = "blank" if not solid else "duplicate" if (role, text) in seen else None if solid[-1] in ".!?" else "truncated"
        seen.add((role, text))
        turns.append((role, text, fault))
    numbers = [t for t, *_ in rows if t is not None]
    gaps = max(numbers) - min(numbers) + 1 - len(set(numbers)) if numbers else 0
    count = lambda fault: sum(f == fault for *_, f in turns)
    illegal = sum(a[0][:1] + b[0][:1] not in ("su", "ua", "au") for a, b in zip(turns, turns[1:]))
    cost, audit, out = cheapest(turns)
    return conv, gaps, count("blank"), count("duplicate"), count("truncated"), illegal, cost, audit, hashlib.sha256("\n".join(out).encode()).hexdigest()


def test_repairs_equal_a_search_over_all_edits(spark, monkeypatch):
    rng = random.Random(6)
    roles = ["user", "assistant", "user", "assistant", "system", None, "tool", ""]
    convs = {c: [(c, rng.choice([None, *range(12)]), rng.choice(roles), rng.choice(["Yes.", "No", "", None, " \n", "Why? ", f"text {rng.random()}.", f"cut {rng.random()}"]))
                 for _ in range(rng.randint(1, 14))] for c in [None, *range(150)]}
    convs[900] = [(900, i, rng.choice(roles), f"turn {i}.") for i in range(1300)]  # parsed in several blocks
    rows = [(*r, "clash") for turns in convs.values() for r in turns]
    frame = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, key string").repartition(3)
    known = spark.createDataFrame([(c,) for c in (*convs, 901)], "conv_id long")
    found = {r.conv_id: tuple(r) for r in conversation_repair.repair_conversations(frame, known).collect()}
    assert len(found) == len(convs) + 1
    for conv, turns in convs.items():
        assert found[conv] == expected(conv, turns), turns[:20]
    assert found[901] == (901, 0, 0, 0, 0, 0, 0, "", hashlib.sha256(b"").hexdigest())
    left = conversation_repair.repair_turns(frame).where("conv_id = 7").orderBy("turn").collect()
    assert hashlib.sha256("\n".join(f"{r.role}:{r.text}" for r in left).encode()).hexdigest() == found[7][-1]
    assert conversation_repair.repair_conversations(frame.limit(0)).count() == 0


@pytest.mark.parametrize("turns, audit", [("ua", "KK"), ("sua", "KKK"), ("u", "KI"), ("au", "IKKI"), ("uu", "DKI"), ("s", "D"), ("", "")])
def test_small_repairs(turns, audit):
    cell = conversation_repair.parse([conversation_repair.turn_cell(t, None) for t in turns] or [conversation_repair.INSERTED])
    cost, found = min(cell[0, end] for end in conversation_repair.SOUND)
    assert (cost, found) == (cheapest([(t, "", None) for t in turns])[0], cheapest([(t, "", None) for t in turns])[1])
    if turns in ("ua", "sua", "u", "s", ""):
        assert found == audit
