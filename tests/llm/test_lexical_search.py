"""Ranked search against scores computed one by one, on small rows made up for the tests."""

from __future__ import annotations

import math
import re
from collections import Counter

import numpy as np
import pytest

from rivulet.llm import lexical_search

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
LOWER = str.maketrans({chr(c): chr(c + 32) for c in range(65, 91)})


def best(docs: list[tuple], queries: dict, k: int) -> set[tuple]:
    counted = [(i, Counter(TERM.findall((text or "").translate(LOWER)))) for i, text in docs]
    counted = [(i, c) for i, c in counted if c]
    size, length = len(counted), sum(c.total() for _, c in counted)
    held = Counter(t for _, c in counted for t in c)
    out = set()
    for item, text in queries.items():
        scores = []
        for i, c in counted:
            norm = 10 + 90 * c.total() * size // length
            found = set(TERM.findall(text.translate(LOWER))) & set(c)
            score = sum(math.floor(1000 * math.log((2 * size + 2) / (2 * held[t] + 1))) * (10**9 * c[t] // (1000 * c[t] + 8 * norm)) for t in found)
            if score > 0:
                scores.append((-score, math.inf if i is None else i))
        out |= {(item, rank + 1, None if i == math.inf else i, -score) for rank, (score, i) in enumerate(sorted(scores)[:k])}
    return out


@pytest.fixture(scope="module")
def docs():
    random = np.random.default_rng(3)
    rows = [(i, " ".join(f"W{int(w)}" for w in random.zipf(1.3, random.integers(1, 60)) if w < 500)) for i in range(300)]
    copies = [(1000 + i, rows[i][1]) for i in range(20)]
    return [*rows, *copies, (400, None), (401, ""), (402, ".,; \n"), (403, "É1 é1 KK w3-w4"), (404, "w7 " * 5000), (None, "w2 w5 w9"), (0, rows[0][1])]


QUERIES = {1: "w1 W2 w3, w4!", 2: "w7 w7 w9 w77", 3: "é1 É1 k", 5: "nothing", 6: " ".join(f"w{i}" for i in range(300))}


@pytest.mark.parametrize("places", [lexical_search.PLACES, 16])
def test_ranks_equal_scores_of_all_documents(spark, docs, places, monkeypatch):
    monkeypatch.setattr(lexical_search, "BLOCK", 3)  # several blocks of queries
    monkeypatch.setattr(lexical_search, "PLACES", places)
    table = spark.createDataFrame([(i, t, "x") for i, t in docs], "doc_id long, text string, ROW string").repartition(3)
    asked = [*QUERIES.items(), (4, None), (7, "")]
    asked = [(i, t) for i, t in asked if i != 1] + [(1, "w1 w2"), (1, "W3 w4"), (1, "w1 w2")]
    found = lexical_search.search(lexical_search.build_index(table), spark.createDataFrame(asked, "item_id long, text string"), 4)
    rows = [tuple(r) for r in found.collect()]
    assert set(rows) == best(docs, QUERIES, 4) and len(rows) == len(set(rows))


def test_bounds_hold_when_terms_share_places(docs, monkeypatch):
    monkeypatch.setattr(lexical_search, "PLACES", 8)
    import pyarrow as pa

    counts = [Counter(lexical_search.terms(t.encode())) for _, t in docs if t and t[0] == "W"]
    asked = [set(lexical_search.terms(t.encode())) for t in QUERIES.values()]
    block = lexical_search.Block([*QUERIES], asked, {t: 7 for found in asked for t in found}, len(counts), sum(c.total() for c in counts))
    norms = block.norms(np.array([c.total() for c in counts]))
    bounds = block.bounds(pa.array([lexical_search.sketch(c) for c in counts]), norms, block.lookups())
    exact = [[block.score(item, c, int(n)) for c, n in zip(counts, norms, strict=True)] for item in range(len(asked))]
    assert (bounds >= np.array(exact)).all() and (bounds > np.array(exact)).any()


def test_empty_tables_give_no_rows(spark):
    none = spark.createDataFrame([], "doc_id long, text string")
    some = spark.createDataFrame([(1, "a b")], "item_id long, text string")
    assert lexical_search.search(lexical_search.build_index(none), some).count() == 0
    index = lexical_search.build_index(some.withColumnRenamed("item_id", "doc_id"))
    assert lexical_search.search(index, some.limit(0)).count() == 0
