"""Near duplicates by MinHash signatures and a multi-index Hamming join.

A document is its set of word shingles. Of its signature, the first symbols are cut
into chunks. Two signatures that differ in few symbols have, by the pigeonhole
principle, a chunk that differs in at most one; so documents meet in a bucket for
each chunk with one symbol left out.

Buckets join documents with close signatures into families, which hold every pair that
may be linked. Within a family, links are decided on the full sets. Both steps look for
what a document reaches, and return one row for each document reached instead of all
pairs. So a family of any size gives few rows, and no component is torn apart.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import cache
from math import comb

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rivulet.llm.components import components
from rivulet.llm.storage import hidden, small_batches, stored, with_likely
from rivulet.llm.words import utf8

#: Symbols of 16 bits in a signature, and how many of them are indexed.
SYMBOLS, INDEXED = 96, 48
#: Members of a bucket that are compared with as many others at a time.
BLOCK = 2048
#: The same for members of a family, and how many shingles count as one more member.
TEXTS, LONG = 128, 4000
#: A pair at the threshold is missed about this rarely.
MISSED = 1e-6

_MIX = [np.uint64(m) for m in (0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9, 0xD6E8FEB86659FD93)]
_random = np.random.default_rng(20)
_MULTIPLY = _random.integers(0, 1 << 31, SYMBOLS).astype(np.uint32) * np.uint32(2) + np.uint32(1)
_ADD = _random.integers(0, 1 << 32, SYMBOLS).astype(np.uint32)


class _WordHashes(dict):
    def __missing__(self, word: bytes) -> int:
        if len(self) > 100_000:
            self.clear()
        self[word] = found = xxhash.xxh3_64_intdigest(word)
        return found


_HASHES = _WordHashes()


def shingles(text: bytes, length: int = 5) -> np.ndarray:
    """Sorted 64-bit hashes of the distinct runs of ``length`` words, A to Z in lower
    case. A text with fewer words is one shingle, one without words has none."""
    words = text.lower().split()
    if not words:
        return np.zeros(0, np.uint64)
    hashes = np.fromiter((_HASHES[w] for w in words), np.uint64, len(words))
    size = min(length, len(words))
    count = len(words) - size + 1
    mixed = np.full(count, size, np.uint64)
    for i in range(size):
        mixed = (mixed ^ hashes[i:i + count]) * _MIX[i % 4]
        mixed ^= mixed >> np.uint64(31)
    return np.unique(mixed)


def signature(found: np.ndarray) -> bytes:
    """The low 16 bits of the least hash of the set, for each of the hash functions."""
    short = (found >> np.uint64(32)).astype(np.uint32)
    least = np.full(SYMBOLS, 0xFFFFFFFF, np.uint32)
    for at in range(0, len(short), 512):
        part = short[at:at + 512]
        np.minimum(least, (_MULTIPLY[:, None] * part + _ADD[:, None]).min(1), out=least)
    return least.astype(np.uint16).tobytes()


@cache
def allowed_errors(similarity: int, symbols: int = INDEXED) -> int:
    """In how many of the symbols documents of this similarity (in percent) may differ."""
    p, missed = 1 - similarity / 100, 1.0
    for errors in range(symbols + 1):
        missed -= comb(symbols, errors) * p**errors * (1 - p) ** (symbols - errors)
        if missed < MISSED:
            return errors
    return symbols


def bucket_keys(symbols: np.ndarray, errors: int) -> np.ndarray:
    """A column of keys for each indexed symbol, which its chunk leaves out.

    With more than half as many chunks as errors, one chunk has one error at most.
    """
    edges = np.linspace(0, INDEXED, errors // 2 + 2).astype(int)
    keys = []
    for start, end in zip(edges[:-1], edges[1:], strict=True):
        for out in range(start, end):
            key = np.full(len(symbols), out + 1, np.uint64)
            for i in range(start, end):
                if i != out:
                    key = (key ^ symbols[:, i]) * _MIX[0]
                    key ^= key >> np.uint64(29)
            keys.append(key.view(np.int64))
    return np.stack(keys, 1)


def _described(length: int):
    kind = T.StructType([T.StructField("n_shingles", T.LongType()), T.StructField("node", T.LongType()),
                         T.StructField("signature", T.BinaryType())])

    def describe(texts: pa.Array) -> pa.Array:
        counts, nodes, signatures = [], [], []
        for text in utf8(texts):
            found = shingles(text, length)
            counts.append(len(found))
            nodes.append(xxhash.xxh3_64_intdigest(found.tobytes()) - (1 << 63) if len(found) else None)
            signatures.append(signature(found) if len(found) else None)
        return pa.StructArray.from_arrays([pa.array(counts, pa.int64()), pa.array(nodes, pa.int64()), pa.array(signatures, pa.binary())],
                                          names=["n_shingles", "node", "signature"])

    describe.__annotations__ = {"texts": pa.Array, "return": pa.Array}
    return F.arrow_udf(describe, kind)


def _keyed(errors: int):
    def keys(signatures: pa.Array) -> pa.Array:
        symbols = np.frombuffer(b"".join(signatures.to_pylist()), np.uint16).reshape(-1, SYMBOLS)
        found = bucket_keys(symbols, errors)
        ends = np.arange(len(found) + 1, dtype=np.int32) * found.shape[1]
        return pa.ListArray.from_arrays(pa.array(ends), pa.array(found.ravel()))

    keys.__annotations__ = {"signatures": pa.Array, "return": pa.Array}
    return F.arrow_udf(keys, "array<long>")


#: Whether the member at a place is linked to each of those at other places.
Linked = Callable[[int, np.ndarray], np.ndarray]


def _reached(members: np.ndarray, linked: Linked) -> Iterator[tuple[int, np.ndarray]]:
    """Links that join the members as all their links would.

    Each member is tested only against those that none has reached yet.
    """
    while len(members) > 1:
        waiting, members = [members[0]], members[1:]
        while waiting and len(members):
            one = waiting.pop()
            found = linked(one, members)
            if found.any():
                yield one, members[found]
                waiting.extend(members[found])
                members = members[~found]


def _by_signature(rows: pa.Table, differ: int) -> Linked:
    symbols = np.frombuffer(b"".join(rows["signature"].to_pylist()), np.uint16).reshape(-1, SYMBOLS)
    return lambda one, others: (symbols[one] != symbols[others]).sum(-1) <= differ


def _by_shingles(rows: pa.Table, similarity: int, length: int) -> Linked:
    sets = [shingles(text, length) for text in utf8(rows["text"].combine_chunks())]
    sizes = np.array([len(s) for s in sets])
    ends = np.cumsum(sizes)
    kinds, places = np.unique(np.concatenate(sets), return_inverse=True)

    def linked(one: int, others: np.ndarray) -> np.ndarray:
        has = np.zeros(len(kinds), bool)
        has[places[ends[one] - sizes[one]:ends[one]]] = True
        both = np.add.reduceat(has[places], ends - sizes, dtype=np.int64)[others]
        return 100 * both >= similarity * (sizes[one] + sizes[others] - both)

    return linked


def _group_starts(rows: pa.Table) -> np.ndarray:
    new = np.zeros(len(rows), bool)
    new[:1] = True
    for c in ("key", "i", "j"):
        values = rows[c].to_numpy()
        new[1:] |= values[1:] != values[:-1]
    return np.flatnonzero(new)


def _joined_by_signature(rows: pa.Table, starts: np.ndarray, differ: int) -> Iterator[tuple[int, np.ndarray]]:
    """Most buckets are small, so all are tested against their first member at once."""
    linked, ends = _by_signature(rows, differ), np.append(starts[1:], len(rows))
    first = np.repeat(starts, ends - starts)
    found = linked(first, np.arange(len(rows)))
    for start in np.unique(first[~found]):
        end = ends[np.searchsorted(starts, start)]
        if end - start > 2:
            yield from _reached(np.arange(start, end), linked)
            found[start:end] = False
    yield first[found], np.flatnonzero(found)


def _joined_by_shingles(rows: pa.Table, starts: np.ndarray, similarity: int, length: int) -> Iterator[tuple[int, np.ndarray]]:
    for start, end in zip(starts, np.append(starts[1:], len(rows)), strict=True):
        for one, others in _reached(np.arange(end - start), _by_shingles(rows.slice(start, end - start), similarity, length)):
            yield one + start, others + start


def _links(members: DataFrame, blocks: Column, joined: Callable, *settings: int) -> DataFrame:
    """Links ``a``, ``b`` that join the nodes of each key as all their links would.

    The nodes of a key are cut into blocks, and any two blocks are compared apart.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def found(rows: pa.Table, starts: np.ndarray) -> pa.RecordBatch:
            nodes = rows["node"].to_numpy()
            pairs = [np.stack(np.broadcast_arrays(nodes[a], nodes[b]), 1) for a, b in joined(rows, starts, *settings)]
            once = np.unique(np.concatenate([np.zeros((0, 2), np.int64), *pairs]), axis=0)
            once = once[once[:, 0] != once[:, 1]]
            return pa.RecordBatch.from_arrays([pa.array(once[:, 0]), pa.array(once[:, 1])], names=["a", "b"])

        rest: pa.Table | None = None
        for batch in batches:
            here = pa.Table.from_batches([batch])
            rest = pa.concat_tables([rest, here]) if rest is not None else here
            starts = _group_starts(rest)
            if len(starts) > 1:  # the last group may go on in the next batch
                yield found(rest.slice(0, starts[-1]), starts[:-1])
                rest = rest.slice(starts[-1])
        if rest is not None and len(rest):
            yield found(rest, _group_starts(rest))

    cut = members.withColumn("blocks", blocks.cast("int")).withColumn("block", F.pmod(F.xxhash64("node"), F.col("blocks")).cast("int"))
    others = F.filter(F.sequence(F.lit(0), F.col("blocks") - 1), lambda other: (other != F.col("block")) | (F.col("blocks") == 1))
    paired = cut.withColumn("other", F.explode(others)).select(
        *members.columns, F.least("block", "other").alias("i"), F.greatest("block", "other").alias("j"))
    dealt = paired.repartition("key", "i", "j").sortWithinPartitions("key", "i", "j")
    return dealt.mapInArrow(run, "a long, b long").distinct()


def _shared_buckets(classes: DataFrame, errors: int) -> DataFrame:
    """Each ``node`` with the ``key`` and ``count`` of the buckets that it shares with others."""
    keys = classes.select("node", F.explode(_keyed(errors)("signature")).alias("key"))
    buckets = keys.groupBy("key").agg(F.count("*").alias("count"), F.bit_xor("node").alias("members")).where("count > 1")
    # Near copies share many buckets; of those with the same members, one is enough.
    buckets = buckets.groupBy("count", "members").agg(F.min("key").alias("key")).select("key", "count")
    # Spark takes the exploded keys for as few rows as there are nodes, and would broadcast them.
    return keys.join(buckets.hint("merge"), "key")


def near_duplicates(docs: DataFrame, similarity: int = 80, length: int = 5) -> DataFrame:
    """doc_id, n_shingles and component_id, the smallest doc_id of linked documents.

    Documents are linked if their sets of ``length``-word shingles have a Jaccard
    similarity of ``similarity`` percent or more. Every row stays. Texts that are
    null or have no words are linked with nothing and keep their own doc_id; rows
    without doc_id take part but name a component only among themselves (null).
    """
    described = small_batches(docs).select(docs["doc_id"], docs["text"]).withColumn("about", _described(length)("text"))
    described = stored(described.select(F.monotonically_increasing_id().alias("row"), "doc_id", "text", "about.*"), "signatures")
    # Equal sets are one node from here on.
    classes = stored(described.where("node is not null").select("node", "row", "n_shingles", "signature").dropDuplicates(["node"]), "classes")

    members = stored(_shared_buckets(classes, allowed_errors(similarity)), "buckets").join(classes.select("node", "signature"), "node")
    close = _links(members, F.ceil(F.col("count") / BLOCK), _joined_by_signature, allowed_errors(similarity, SYMBOLS))

    families = components(close).withColumnRenamed("component", "key").join(classes.select("node", "row", "n_shingles"), "node")
    families = stored(families, "families")
    sizes = families.groupBy("key").agg(F.greatest(F.count("*"), F.sum("n_shingles") / LONG).alias("size"))
    asked = stored(families.join(sizes, "key").select("key", "node", "row", "size"), "asked")
    texts = asked.join(with_likely(described.select("row", "text"), asked, "row").where("likely").drop("likely"), "row")
    # Blocks grow with the root of the family, and so does the number of copies of a text.
    blocks = F.ceil(F.col("size") / F.greatest(F.lit(TEXTS), 4 * F.sqrt("size")))
    links = _links(texts, blocks, _joined_by_shingles, similarity, length)

    joined = described.select("doc_id", "n_shingles", "node").join(components(links), "node", "left")
    joined = joined.withColumn("component", F.coalesce("component", "node"))
    names = joined.where("component is not null").groupBy("component").agg(F.min("doc_id").alias("component_id"))
    return joined.join(names, "component", "left").select(
        "doc_id", "n_shingles", F.when(F.col("component").isNull(), F.col("doc_id")).otherwise(F.col("component_id")).alias("component_id"))


def drop_near_duplicates(docs: DataFrame, similarity: int = 80, length: int = 5) -> DataFrame:
    """``docs`` with one document of each component, that of the smallest doc_id.

    Rows of one doc_id are one document and stay or go together; so do rows without
    doc_id, which stay.
    """
    (gone,) = hidden(docs, "gone")
    found = near_duplicates(docs, similarity, length).where("doc_id <> component_id")
    return docs.join(found.select(F.col("doc_id").alias(gone)).distinct(), docs["doc_id"] == F.col(gone), "left_anti")
