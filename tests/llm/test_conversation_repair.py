"""Repair of conversations against a search over all edits. All turns are made up."""

from __future__ import annotations

import hashlib
import heapq
import itertools
import random

import pytest

from rivulet.llm import conversation_repair as repair

NEXT = {"": "u", "s": "u", "u": "a", "a": "u"}
FULL = {"u": "user", "a": "assistant"}


def cheapest(turns: list[tuple[str, str, str]]) -> tuple[int, str, list[str]]:
    """Try edits in order of cost, then of their initials."""
    waiting, done = [(0, "", 0, "", [])], set()
    while True:
        cost, edits, at, last, out = heapq.heappop(waiting)
        if (at, last) in done:
            continue
        done.add((at, last))
        if at == len(turns) and last in ("", "a"):
            return cost, edits, out
        new = NEXT[last]
        heapq.heappush(waiting, (cost + 2, edits + "I", at, new, [*out, FULL[new] + ":"]))
        if at < len(turns):
            role, text, fault = turns[at]
            broken = fault == "truncated"
            heapq.heappush(waiting, (cost + 3, edits + "D", at + 1, last, out))
            if fault in ("", "truncated"):
                heapq.heappush(waiting, (cost + 2 + broken, edits + "R", at + 1, new, [*out, f"{FULL[new]}:{text}"]))
                if role[:1] == new or (role[:1], last) == ("s", ""):
                    heapq.heappush(waiting, (cost + broken, edits + "K", at + 1, role[:1], [*out, f"{role}:{text}"]))


def test_tables_agree_with_the_search():
    faults = {0: "blank", 1: "", 2: "truncated"}
    kinds = [("user", 0), *itertools.product(["system", "user", "assistant", "tool"], [1, 2])]
    draw = random.Random(1)
    cases = [list(c) for n in range(4) for c in itertools.product(kinds, repeat=n)] + [draw.choices(kinds, k=draw.randint(4, 30)) for _ in range(300)]
    for case in cases:
        turns = [(role, "", faults[kind]) for role, kind in case]
        signs = [0 if kind == 0 else repair.symbol(role, kind == 2) for role, kind in case]
        edits, last = repair.trace(signs)
        assert "".join(edits) + repair.CLOSING[last] == cheapest(turns)[1]


@pytest.mark.parametrize("page_turns", [1, 3, 1000])
def test_pages_of_any_size_give_the_same_repair(spark, page_turns):
    draw = random.Random(2)
    texts = ["Yes.", "No!", "And then", "", " \n", "So? ", "é", "Well. Then"]
    rows = [(c, draw.choice([None, *range(9)]), draw.choice(["user", "assistant", "system", "tool", ""]), draw.choice(texts))
            for c in range(12) for _ in range(1 if c == 3 else 15)]
    rows += [(20, t, "user" if t % 2 == 0 else "assistant", f"Turn {t}.") for t in range(400)] + [(21, 0, None, None), (22, 1, "user", "w " * 100_000)]
    table = spark.createDataFrame([(*r, "x") for r in rows], "conv_id long, turn long, role string, text string, PAGE string")
    got = {r.conv_id: r for r in repair.summaries(repair.repair(table, page_turns)).collect()}
    assert len(got) == 15
    for conv, found in got.items():
        turns = sorted(((t is not None, t or 0, (r or "").encode(), (x or "").encode()) for c, t, r, x in rows if c == conv))
        turns = [(r.decode(), x.decode()) for _, _, r, x in turns]
        kinds = ["blank" if not x.strip() else "duplicate" if (r, x) in turns[:i] else "" if x.strip()[-1] in ".!?" else "truncated"
                 for i, (r, x) in enumerate(turns)]
        cost, edits, out = cheapest([(*t, k) for t, k in zip(turns, kinds, strict=True)])
        illegal = sum(a[0][:1] + b[0][:1] not in ("su", "ua", "au") for a, b in itertools.pairwise(turns))
        assert (found.cost, found.edits, found.illegal) == (cost, edits, illegal)
        assert (found.blank, found.duplicate, found.truncated) == tuple(map(kinds.count, ("blank", "duplicate", "truncated")))
        assert found.sha256 == hashlib.sha256("\n".join(out).encode()).hexdigest()


def test_no_turns_give_no_rows(spark):
    none = spark.createDataFrame([], "conv_id long, turn long, role string, text string")
    assert repair.summaries(repair.repair(none)).count() == 0
