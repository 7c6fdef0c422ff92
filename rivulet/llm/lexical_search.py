"""Ranked search by words, exact, with a sketch of each document that bounds its score.

A term counts for more in a document the more often it occurs there and the shorter the
document is: its impact. Every term hashes to one of the places of the document's
sketch, where only the largest impact stays. So a query that looks up its terms there
gets a bound that the document's score can't exceed. Empty places aren't stored.

Documents are then scored on their whole texts in descending order of their bounds,
until the next bound is below the lowest score that still makes it into the result. The
sketches keep counts rather than impacts: within one document the larger count has the
larger impact, and counts stay right when documents are added.
"""

from __future__ import annotations

import zlib
from bisect import insort
from collections import Counter
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field
from math import floor, log

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rivulet.llm.storage import small_batches, stored
from rivulet.llm.words import utf8

#: Places of a sketch; the largest count that it tells apart stands for all above, too.
PLACES, MANY = 1 << 16, 255
#: Queries are answered in blocks of about so many terms.
BLOCK = 50_000
#: Digits, ASCII letters and all characters beyond ASCII make up terms.
_FOLD = bytes(b + 32 if 65 <= b <= 90 else b if b >= 128 or chr(b).isalnum() else 32 for b in range(256))


def terms(text: bytes) -> list[bytes]:
    """The terms of a UTF-8 text, A to Z in lower case."""
    return text.translate(_FOLD).split()


def places(found: Iterable[bytes], count: int) -> np.ndarray:
    return np.fromiter(map(zlib.crc32, found), np.uint32, count) % np.uint32(PLACES)


def sketch(counts: Counter[bytes]) -> bytes:
    """For each place in use, in order, 256 times its number plus its largest count."""
    most = np.minimum(np.fromiter(counts.values(), np.int64, len(counts)), MANY)
    found = np.sort(places(counts, len(counts)) * np.uint32(256) + most.astype("<u4"))
    last = np.ones(len(found), bool)
    last[:-1] = found[1:] >> np.uint32(8) != found[:-1] >> np.uint32(8)
    return found[last].tobytes()


def _described(text: Column) -> Column:
    def describe(texts: pa.Array) -> pa.Array:
        counts = [Counter(terms(t)) for t in utf8(texts)]
        return pa.StructArray.from_arrays(
            [pa.array([c.total() for c in counts], pa.int64()), pa.array(map(sketch, counts), pa.binary())], names=["n_terms", "sketch"])

    describe.__annotations__ = {"texts": pa.Array, "return": pa.Array}
    return F.arrow_udf(describe, "n_terms long, sketch binary")(text)


def build_index(docs: DataFrame) -> DataFrame:
    """The documents that have a term, with their sketches, stored for many searches."""
    about = small_batches(docs).select(docs["doc_id"], docs["text"], _described(docs["text"]).alias("about"))
    found = about.select(F.monotonically_increasing_id().alias("row"), "doc_id", "text", "about.*")
    return stored(found.where("n_terms > 0"), "term-index")


@dataclass
class Block:
    """Queries that are answered together, and what the corpus says about their terms."""

    items: list = field(default_factory=list)
    terms: list[set[bytes]] = field(default_factory=list)
    weights: dict[bytes, int] = field(default_factory=dict)
    documents: int = 0
    length: int = 0

    def norms(self, n_terms: np.ndarray) -> np.ndarray:
        """What the length of a document adds below the line of its impacts."""
        return 10 + np.array([90 * n * self.documents // self.length for n in n_terms.tolist()], np.int64)

    def score(self, item: int, counts: Counter[bytes], norm: int) -> int:
        found = [t for t in self.terms[item] if t in counts]
        return sum(self.weights[t] * (10**9 * counts[t] // (1000 * counts[t] + 8 * norm)) for t in found)

    def lookups(self) -> tuple[np.ndarray, list[tuple[np.ndarray, np.ndarray]]]:
        """The places that the queries ask for, in order; and for each query the
        positions of its terms among them, with the terms' weights."""
        asked = [(places(found, len(found)), [self.weights[t] for t in found]) for found in self.terms]
        used = np.unique(np.concatenate([at for at, _ in asked]))
        return used, [(np.searchsorted(used, at), np.array(weights, float)) for at, weights in asked]

    def bounds(self, sketches: pa.Array, norms: np.ndarray, lookups: tuple) -> np.ndarray:
        """Per query and document, a score that the document can't exceed.

        Sums of weighted impacts stay far below 2**53, so floating point holds them exactly.
        """
        used, asked = lookups
        sketches = sketches.to_pylist()
        found = np.frombuffer(b"".join(sketches), "<u4")
        docs = np.repeat(np.arange(len(sketches)), [len(s) // 4 for s in sketches])
        at = np.searchsorted(used, found >> np.uint32(8)).clip(max=len(used) - 1)
        held = used[at] == found >> np.uint32(8)
        at, docs, count = at[held], docs[held], (found[held] % np.uint32(256)).astype(np.int64)
        impacts = np.zeros((len(used), len(sketches)))
        impacts[at, docs] = np.where(count == MANY, 10**6, 10**9 * count // (1000 * count + 8 * norms[docs]))
        return np.stack([weights @ impacts[rows] for rows, weights in asked])


def blocks(queries: DataFrame) -> Iterator[Block]:
    """The queries in blocks; rows with the same item_id are one query."""
    block, size = Block(), 0
    for row in queries.select("item_id", "text").orderBy("item_id").toLocalIterator():
        found = set(terms((row["text"] or "").encode()))
        if not found:
            continue
        if block.items and block.items[-1] == row["item_id"]:
            block.terms[-1] |= found
        else:
            if size > BLOCK:
                yield block
                block, size = Block(), 0
            block.items.append(row["item_id"])
            block.terms.append(found)
        size += len(found)
    if block.items:
        yield block


def weigh(index: DataFrame, block: Block) -> None:
    """Count the documents that hold each term of the block, and weigh rare terms higher."""
    asked = frozenset().union(*block.terms)

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: Counter[bytes] = Counter()
        for batch in batches:
            for text in utf8(batch["text"]):
                found.update(asked.intersection(terms(text)))
        yield pa.RecordBatch.from_arrays([pa.array(found.keys(), pa.binary()), pa.array(found.values(), pa.int64())], names=["term", "n"])

    size = index.agg(F.count("*"), F.sum("n_terms")).first()
    block.documents, block.length = size[0], size[1] or 0
    counted = index.select("text").mapInArrow(count, "term binary, n long").groupBy("term").agg(F.sum("n").alias("n"))
    held = {bytes(row["term"]): row["n"] for row in counted.collect()}  # terms of the block at most
    block.weights = {t: floor(1000 * log((2 * block.documents + 2) / (2 * held.get(t, 0) + 1))) for t in asked}


def _highest_bounds(index: DataFrame, block: Block, k: int) -> DataFrame:
    """The documents with the ``k`` highest bounds of each query."""
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lookups = block.lookups()
        best, rows = np.zeros((len(block.items), 0)), np.zeros((len(block.items), 0), np.int64)
        for batch in batches:
            bounds = block.bounds(batch["sketch"], block.norms(batch["n_terms"].to_numpy()), lookups)
            here = np.broadcast_to(batch["row"].to_numpy(), bounds.shape)
            best, rows = np.concatenate([best, bounds], 1), np.concatenate([rows, here], 1)
            if best.shape[1] > k:
                top = np.argpartition(-best, k - 1)[:, :k]
                best, rows = np.take_along_axis(best, top, 1), np.take_along_axis(rows, top, 1)
        items = np.broadcast_to(np.arange(len(block.items))[:, None], best.shape)
        yield pa.RecordBatch.from_arrays([pa.array(a.ravel()) for a in (items, rows, best)], names=["item", "row", "bound"])

    found = index.select("row", "n_terms", "sketch").mapInArrow(run, "item long, row long, bound double")
    order = Window.partitionBy("item").orderBy(F.desc("bound"), "row")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("row").distinct()


def _ranked(index: DataFrame, block: Block, k: int, least: dict[int, int]) -> DataFrame:
    """The ``k`` best documents of each query, given the ``least`` scores that it takes."""
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lookups = block.lookups()
        best: list[list[tuple]] = [[] for _ in block.items]
        floors = np.array([least.get(item, 1) for item in range(len(best))])
        for batch in batches:
            norms = block.norms(batch["n_terms"].to_numpy())
            bounds = block.bounds(batch["sketch"], norms, lookups)
            ids, counted = batch["doc_id"].to_pylist(), {}
            for item in np.flatnonzero(bounds.max(1, initial=0) >= floors).tolist():
                able = np.flatnonzero(bounds[item] >= floors[item])
                for at in able[np.argsort(-bounds[item, able])].tolist():
                    if bounds[item, at] < floors[item]:
                        break
                    if at not in counted:
                        counted[at] = Counter(terms(batch["text"][at].as_py().encode()))
                    score = block.score(item, counted[at], int(norms[at]))
                    if score >= floors[item]:
                        insort(best[item], (-score, ids[at] is None, ids[at] or 0))
                        del best[item][k:]
                        if len(best[item]) == k:
                            floors[item] = max(floors[item], -best[item][-1][0])
        rows = [(item, None if null else doc, -score) for item, top in enumerate(best) for score, null, doc in top]
        yield pa.RecordBatch.from_arrays([pa.array([r[i] for r in rows], pa.int64()) for i in range(3)], names=["item", "doc_id", "score"])

    found = index.select("doc_id", "text", "n_terms", "sketch").mapInArrow(run, "item long, doc_id long, score long")
    order = Window.partitionBy("item").orderBy(F.desc("score"), F.asc_nulls_last("doc_id"))
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def search(index: DataFrame, queries: DataFrame, k: int = 10) -> DataFrame:
    """item_id, rank, doc_id and score of the ``k`` best documents for each query.

    Equal scores go by ascending doc_id. Documents that share no weighted term with a
    query aren't found. Texts that are null or have no terms, on either side, match
    nothing; queries with the same item_id are one. Repeated documents rank separately.
    """
    spark = index.sparkSession
    results = spark.createDataFrame([], "item_id long, rank int, doc_id long, score long")
    for block in blocks(queries):
        weigh(index, block)
        if not block.documents:
            continue
        # Exact scores of the documents with the highest bounds say what a result must reach.
        first = index.join(F.broadcast(_highest_bounds(index, block, k)), "row", "left_semi")
        least = {r["item"]: r["score"] for r in _ranked(first, block, k, {}).where(F.col("rank") == k).collect()}
        names = spark.createDataFrame(list(enumerate(block.items)), "item long, item_id long")
        found = _ranked(index, block, k, least).join(F.broadcast(names), "item")
        results = results.union(stored(found.select("item_id", "rank", "doc_id", "score"), "search-results"))
    return results
