"""Cheapest repair of damaged conversations, by tables over blocks of turns.

A sound conversation may open with a system turn; then user and assistant alternate, the
user first and the assistant last. Turns are kept (K), given the role that fits (R, cost
2), deleted (D, 3) or inserted without text (I, 2). Blank and repeated turns must go, and
a turn that breaks off costs 1 unless it is deleted.

What the rest of a conversation costs depends only on the last role so far. These four
costs, less the smallest, take few forms. So a table tells for each form behind each
block of turns which form is before it; blocks are looked up from the last one to the
first, and then expanded to trace the edits. Of equally cheap repairs, the one whose
edits come first in ASCII order is taken.

Conversations are cut into pages that are worked on apart. Those with several pages are
joined by what each page does to every form and role, so no task holds a whole one.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator
from functools import cache

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rivulet.llm.storage import small_batches, stored

#: Turns and bytes of text that a page holds at most, unless one turn alone is longer.
PAGE, PAGE_BYTES = 1000, 1 << 20
#: Turns of a block.
BLOCK = 4
SPACES, STOPS = " \t\n\x0b\x0c\r", (".", "!", "?")

# The last role so far, and the one that must follow unless a system turn opens.
START, SYSTEM, USER, ASSISTANT = range(4)
FOLLOWS = (USER, USER, ASSISTANT, USER)
NAMES = {USER: "user", ASSISTANT: "assistant"}
#: At the end, these costs and edits remain.
AT_END, CLOSING = (0, 4, 2, 0), ("", "II", "I", "")
#: A turn's symbol: 0 if it must go, else by initial of its role and whether it breaks off.
SYMBOLS = 9
INITIALS = {"s": SYSTEM, "u": USER, "a": ASSISTANT}


def symbol(role: str, breaks_off: bool) -> int:
    return 1 + 2 * INITIALS.get(role[:1], 0) + breaks_off


def _turn_costs(after: tuple, sign: int, last: int) -> dict[str, tuple[int, int]]:
    """Total cost and role afterwards for each edit of a turn."""
    found = {"D": (3 + after[last], last)}
    if sign:
        role, broken = (sign - 1) // 2, (sign - 1) % 2
        fits = role == FOLLOWS[last] or (role, last) == (SYSTEM, START)
        if fits:
            found["K"] = broken + after[role], role
        found["R"] = 2 + broken + after[FOLLOWS[last]], FOLLOWS[last]
    return found


def _before(after: tuple, sign: int) -> tuple:
    """Costs before a turn from those after it; up to two turns may be inserted first."""
    own = [min(_turn_costs(after, sign, last).values())[0] for last in range(4)]
    once = [min(own[last], 2 + own[FOLLOWS[last]]) for last in range(4)]
    return tuple(min(own[last], 2 + once[FOLLOWS[last]]) for last in range(4))


def _edits(after: tuple, sign: int, last: int) -> tuple[str, int]:
    """The first of the cheapest edits up to this turn, and the role afterwards."""
    costs, done = _before(after, sign), ""
    while True:
        found = {edit: to for edit, (cost, to) in _turn_costs(after, sign, last).items() if cost == costs[last]}
        if "D" not in found and 2 + costs[FOLLOWS[last]] == costs[last]:
            done, last = done + "I", FOLLOWS[last]
        else:
            return done + min(found), found[min(found)]


@cache
def tables() -> tuple[np.ndarray, np.ndarray, list]:
    """The form before each symbol and before each block, by the form behind it; and the
    edits and next role by form, symbol and role."""
    forms, turns = [AT_END], []
    for form in forms:  # grows while it is read
        turns.append([])
        for sign in range(SYMBOLS):
            costs = _before(form, sign)
            costs = tuple(c - min(costs) for c in costs)
            if costs not in forms:
                forms.append(costs)
            turns[-1].append(forms.index(costs))
    single = np.array(turns)
    blocks = np.arange(len(forms))[:, None]
    for _ in range(BLOCK):  # a block's first symbol counts most
        blocks = np.stack([single[blocks, sign] for sign in range(SYMBOLS)], 1).reshape(len(forms), -1)
    return single, blocks, [[[_edits(form, sign, last) for last in range(4)] for sign in range(SYMBOLS)] for form in forms]


def forms_behind(signs: list[int], last: int = 0) -> list[int]:
    """The form behind each turn, given that behind the last one: whole blocks are looked
    up from the end to the start, then each is expanded backward."""
    single, blocks, _ = tables()
    rest = len(signs) - len(signs) % BLOCK
    borders, form = [], last
    for sign in reversed(signs[rest:]):
        form = single[form, sign]
    for at in range(rest - BLOCK, -1, -BLOCK):
        borders.append(form)
        code = 0
        for sign in signs[at:at + BLOCK]:
            code = code * SYMBOLS + sign
        form = blocks[form, code]
    found = []
    for at, form in zip(range(0, len(signs), BLOCK), [*reversed(borders), last], strict=False):
        inner = [int(form)]
        for sign in reversed(signs[at + 1:at + BLOCK]):
            inner.append(int(single[inner[-1], sign]))
        found += reversed(inner)
    return found


def trace(signs: list[int], form: int = 0, last: int = START) -> tuple[list[str], int]:
    """The edits of each turn, insertions before it included, and the role at the end."""
    edits, out = tables()[2], []
    for sign, behind in zip(signs, forms_behind(signs, form), strict=True):
        found, last = edits[behind][sign][last]
        out.append(found)
    return out, last


def faults(roles: list[str], texts: list[str], new: list[int] | None) -> list[str]:
    """Each turn's first fault: blank, duplicate or truncated, or "" if it has none.

    ``new`` lists the turns that no earlier one equals, if other pages must be known."""
    out, seen = [], set()
    for at, turn in enumerate(zip(roles, texts, strict=True)):
        bare = turn[1].rstrip(SPACES)
        known = turn in seen if new is None else at not in new
        out.append("blank" if not bare else "duplicate" if known else "" if bare.endswith(STOPS) else "truncated")
        seen.add(turn)
    return out


def _signs(roles: list[str], found: list[str]) -> list[int]:
    return [0 if f in ("blank", "duplicate") else symbol(r, f == "truncated") for r, f in zip(roles, found, strict=True)]


PAGES = "conv_id long, roles array<string>, texts array<string>"


def _cut(batches: Iterable[pa.RecordBatch], most: int) -> Iterator[pa.RecordBatch]:
    """Pages from turns in order."""
    kind = pa.schema([("conv_id", pa.int64()), ("roles", pa.list_(pa.string())), ("texts", pa.list_(pa.string()))])
    page, size = None, 0
    for batch in batches:
        done = []
        for conv, role, text in zip(*(batch[c].to_pylist() for c in ("conv_id", "role", "text")), strict=True):
            if page is None or page["conv_id"] != conv or len(page["roles"]) >= most or size > PAGE_BYTES:
                done += [page] if page else []
                page, size = {"conv_id": conv, "roles": [], "texts": []}, 0
            page["roles"].append(role or "")
            page["texts"].append(text or "")
            size += len(text or "")
        yield pa.RecordBatch.from_pylist(done, schema=kind)
    yield pa.RecordBatch.from_pylist([page] if page else [], schema=kind)


def _effect(roles: pa.Array, texts: pa.Array, new: pa.Array) -> pa.Array:
    """For every form behind a page: the form before it, then the last role after it for
    each of the four before it."""
    single, _, edits = tables()
    goes = np.array([[[to for _, to in by_role] for by_role in by_sign] for by_sign in edits])
    out = []
    for page in zip(roles.to_pylist(), texts.to_pylist(), new.to_pylist(), strict=True):
        signs = _signs(page[0], faults(*page))
        behind = [np.arange(len(single))]
        for sign in reversed(signs):
            behind.append(single[behind[-1], sign])
        last = np.tile(np.arange(4), (len(single), 1))
        for sign, form in zip(signs, reversed(behind[:-1]), strict=True):
            last = goes[form[:, None], sign, last]
        out.append(np.column_stack([behind[-1], last]).astype(np.uint8).tobytes())
    return pa.array(out, pa.binary())


_effect.__annotations__ = {"roles": pa.Array, "texts": pa.Array, "new": pa.Array, "return": pa.Array}


def _joined(pages: pd.DataFrame) -> pd.DataFrame:
    """What stands behind and before each page of one conversation."""
    pages = pages.sort_values("page")
    effects = [np.frombuffer(e, np.uint8).reshape(-1, 5) for e in pages["effect"]]
    forms = [0]
    for effect in reversed(effects):
        forms.append(int(effect[forms[-1], 0]))
    forms, last = forms[-2::-1], [START]
    for effect, form in zip(effects, forms, strict=True):
        last.append(int(effect[form, 1 + last[-1]]))
    before = [None, *pages["last_role"].iloc[:-1]]
    return pages[["page"]].assign(form=forms, last=last[:-1], role_before=before, ends=[False] * (len(forms) - 1) + [True])


def _context(pages: DataFrame) -> DataFrame:
    """For the pages of conversations with several: which turns are new, and how the page
    before and the page behind meet it."""
    many = pages.select("page", F.count("*").over(Window.partitionBy("conv_id")).alias("n")).where("n > 1").select("page")
    pages = pages.join(many, "page")
    turns = pages.select("conv_id", "page", F.posexplode(F.arrays_zip("roles", "texts")).alias("at", "turn"))
    first = turns.groupBy("conv_id", "turn.roles", F.sha2("turn.texts", 256)).agg(F.min(F.struct("page", "at")).alias("first"))
    new = first.groupBy("first.page").agg(F.collect_list("first.at").alias("new"))
    known = pages.join(new, "page", "left").withColumn("new", F.coalesce("new", F.array().cast("array<int>")))
    known = stored(known.select("conv_id", "page", "new", F.element_at("roles", -1).alias("last_role"),
                                F.arrow_udf(_effect, "binary")("roles", "texts", "new").alias("effect")), "page-effects")
    met = known.groupBy("conv_id").applyInPandas(_joined, "page long, form int, last int, role_before string, ends boolean")
    return stored(known.select("page", "new").join(met, "page"), "page-context")


REPAIRED = ("edits string, blank long, duplicate long, truncated long, illegal long, cost long, "
            "turns array<struct<role string, text string>>")


def _repair_page(page: dict) -> dict:
    """The repair of one page, with its faults counted and its edits priced."""
    roles, texts, alone = page["roles"], page["texts"], page["ends"] is None
    found = faults(roles, texts, page["new"])
    last = START if alone else page["last"]
    edits, end = trace(_signs(roles, found), 0 if alone else page["form"], last)
    if alone or page["ends"]:
        edits = [*edits, CLOSING[end]]
    turns, cost = [], 0
    for role, text, fault, done in zip([*roles, ""], [*texts, ""], [*found, ""], edits, strict=False):
        for edit in done:
            cost += {"K": 0, "I": 2, "R": 2, "D": 3}[edit] + (fault == "truncated" and edit in "KR")
            if edit != "D":
                last = INITIALS[role[:1]] if edit == "K" else FOLLOWS[last]
                turns.append({"role": role if edit == "K" else NAMES[last], "text": "" if edit == "I" else text})
    initials = [r[:1] for r in ([] if page["role_before"] is None else [page["role_before"]]) + roles]
    illegal = sum(a + b not in ("su", "ua", "au") for a, b in zip(initials, initials[1:], strict=False))
    return {"edits": "".join(edits), "illegal": illegal, "cost": cost, "turns": turns,
            **{kind: found.count(kind) for kind in ("blank", "duplicate", "truncated")}}


def _repaired(pages: pa.Array) -> pa.Array:
    turns = pa.list_(pa.struct([("role", pa.string()), ("text", pa.string())]))
    kind = pa.struct([("edits", pa.string()), *((c, pa.int64()) for c in ("blank", "duplicate", "truncated", "illegal", "cost")), ("turns", turns)])
    return pa.array(map(_repair_page, pages.to_pylist()), kind)


_repaired.__annotations__ = {"pages": pa.Array, "return": pa.Array}


def repair(turns: DataFrame, page_turns: int = PAGE) -> DataFrame:
    """The repaired conversations in pages: ``conv_id``, ``page`` in ascending order, the
    repaired ``turns``, the ``edits`` that lead there, their ``cost``, and how many turns
    were ``blank``, ``duplicate`` or ``truncated`` and how many neighbours had ``illegal`` roles.

    ``turns`` has conv_id, turn, role and text; other columns are ignored. Turns of equal
    number go by role and text, those without a number come first. A null role or text
    counts as empty, and rows without conv_id are one conversation.
    """
    keys = ["conv_id", "turn", "role", "text"]
    rows = small_batches(turns).select(*keys, F.monotonically_increasing_id().alias("row"))  # tells equal turns apart
    rows = rows.repartitionByRange(*keys, "row").sortWithinPartitions(*keys, "row")
    pages = rows.select("conv_id", "role", "text").mapInArrow(lambda batches: _cut(batches, page_turns), PAGES)
    pages = stored(pages.withColumn("page", F.monotonically_increasing_id()), "conversation-pages")
    known = pages.join(_context(pages), "page", "left")
    facts = F.struct("roles", "texts", "new", "form", "last", "role_before", "ends")
    return known.select("conv_id", "page", "ends", F.arrow_udf(_repaired, REPAIRED)(facts).alias("done")).select(
        "conv_id", "page", F.col("ends").isNull().alias("whole"), "done.*")


def _digested(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row per conversation from its pages in order; only its edits are held."""
    counts = ("blank", "duplicate", "truncated", "illegal", "cost")
    kind = pa.schema([("conv_id", pa.int64()), *((c, pa.int64()) for c in counts), ("edits", pa.string()), ("sha256", pa.string())])
    row, digest, empty = None, hashlib.sha256(), True

    def close() -> pa.RecordBatch:
        done = [] if row is None else [{**row, "edits": "".join(row["edits"]), "sha256": digest.hexdigest()}]
        return pa.RecordBatch.from_pylist(done, schema=kind)

    for batch in batches:
        for page in batch.to_pylist():
            if row is None or row["conv_id"] != page["conv_id"]:
                yield close()
                row, digest, empty = {"conv_id": page["conv_id"], "edits": [], **dict.fromkeys(counts, 0)}, hashlib.sha256(), True
            for count in counts:
                row[count] += page[count]
            row["edits"].append(page["edits"])
            if page["n_turns"]:
                digest.update(("" if empty else "\n").encode() + page["lines"].encode())
                empty = False
    yield close()


def summaries(repaired: DataFrame) -> DataFrame:
    """One row per conversation: its counts, cost and edits, and the SHA-256 of its repaired
    turns as lines of ``role:text``.

    A digest needs the text in order. So the pages of one conversation pass through one
    task, one at a time; most conversations have a single page and aren't moved.
    """
    lines = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit(":"), t["text"])), "\n")
    counts = ["blank", "duplicate", "truncated", "illegal", "cost"]
    pages = repaired.select("conv_id", "page", "whole", *counts, "edits", F.size("turns").alias("n_turns"), lines.alias("lines"))
    whole = pages.where("whole").select("conv_id", *counts, "edits", F.sha2("lines", 256).alias("sha256"))
    parts = pages.where("not whole").repartition("conv_id").sortWithinPartitions("conv_id", "page")
    kinds = "conv_id long, " + ", ".join(f"{c} long" for c in counts) + ", edits string, sha256 string"
    return whole.union(parts.mapInArrow(_digested, kinds))
