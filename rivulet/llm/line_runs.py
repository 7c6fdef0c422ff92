"""Removing repeated runs of lines with a suffix array built by prefix doubling.

Documents are sequences of line ids. Ranks order all suffixes by their first line,
then by their first 2, 4, 8, ... lines: a suffix's next rank is the place of its rank
and that of the suffix half as far on. Suffixes that share their first n lines form an
interval of the suffix array with a common prefix of n lines, which two overlapping
ranks name. The interval's first member is the original; the run is deleted from the
others. Lines that occur once leave the array at the start, and later everything that
has become unique.

It is enough to look at shortest runs of the wanted number of words, from each line on
and up to each line: every longer repeated run is made up of them.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rivulet.llm.storage import hidden, small_batches, stored
from rivulet.llm.words import utf8

DOC = ["doc_id", "digest"]


def shortest_runs(words: np.ndarray, least: int) -> np.ndarray:
    """Start and length of the shortest runs with ``least`` words: from each line on,
    and up to each line. Sorted, without repeats."""
    total = np.concatenate([[0], np.cumsum(words)])
    last = np.searchsorted(total, total[:-1] + least)
    first = np.searchsorted(total, total[1:] - least, "right") - 1
    on = np.flatnonzero(last < len(total))
    up = np.flatnonzero(total[1:] >= least)
    runs = np.concatenate([np.stack([on, last[on] - on], 1), np.stack([first[up], up + 1 - first[up]], 1)])
    return np.unique(runs, axis=0)


def _parsed(least: int):
    run = T.StructType([T.StructField("start", T.IntegerType()), T.StructField("length", T.IntegerType())])
    kind = T.StructType([T.StructField("ids", T.ArrayType(T.LongType())), T.StructField("runs", T.ArrayType(run))])

    def parse(texts: pa.Array) -> pa.Array:
        ids, runs = [], []
        for text in utf8(texts):
            lines = [(line, len(line.split())) for line in text.split(b"\n")]
            lines = [(line, n) for line, n in lines if n]
            found = shortest_runs(np.array([n for _, n in lines], np.int64), least)
            ids.append(np.array([xxhash.xxh3_64_intdigest(line) for line, _ in lines] if len(found) else [], np.uint64).view(np.int64))
            runs.append(found.astype(np.int32).reshape(-1, 2))
        ends = lambda parts: pa.array(np.cumsum([0, *map(len, parts)]).astype(np.int32))
        pairs = np.concatenate([*runs, np.zeros((0, 2), np.int32)])
        flat = pa.StructArray.from_arrays([pa.array(pairs[:, 0]), pa.array(pairs[:, 1])], names=["start", "length"])
        return pa.StructArray.from_arrays([
            pa.ListArray.from_arrays(ends(ids), pa.array(np.concatenate([*ids, np.zeros(0, np.int64)]))),
            pa.ListArray.from_arrays(ends(runs), flat)], names=["ids", "runs"])

    parse.__annotations__ = {"texts": pa.Array, "return": pa.Array}
    return F.arrow_udf(parse, kind)


def _ranked(suffixes: DataFrame, step: int) -> DataFrame:
    """Ranks by twice as many lines, for suffixes that still share theirs with others.

    Sorting the distinct pairs of ranks and numbering them keeps the order.
    """
    on = suffixes.select(*DOC, (F.col("line") - step).alias("line"), F.col("rank").alias("next"))
    pairs = stored(suffixes.join(on, [*DOC, "line"]), "rank-pairs")
    shared = pairs.groupBy("rank", "next").count().where("count > 1").drop("count")
    numbered = stored(shared.orderBy("rank", "next").withColumn("place", F.monotonically_increasing_id()), "ranks")
    return stored(pairs.join(numbered, ["rank", "next"]).select(*DOC, "line", F.col("place").alias("rank")), "suffixes")


def repeated_runs(docs: DataFrame, least_words: int = 50) -> DataFrame:
    """Later copies of runs of lines: doc_id, digest of the text, start and length.

    Lines without words don't count, neither in runs nor in ``start``. A run has
    ``least_words`` or more; longer ones come as runs that overlap. The copy in the
    smallest doc_id, and there the first, is no later copy; null is smallest. Rows
    equal in doc_id and text are one document. Lines are the same if their 64-bit
    hashes are.
    """
    text = docs["text"]
    parsed = small_batches(docs).select(F.coalesce(docs["doc_id"], F.lit(-(1 << 63))).alias("doc_id"), F.xxhash64(text).alias("digest"), _parsed(least_words)(text).alias("p"))
    parsed = stored(parsed.where(F.size("p.runs") > 0).select(*DOC, "p.ids", "p.runs").dropDuplicates(DOC), "lines")
    lines = parsed.select(*DOC, F.posexplode("ids").alias("line", "rank"))
    shared = lines.groupBy("rank").count().where("count > 1").select("rank")
    suffixes = stored(lines.join(shared, "rank"), "suffixes")
    runs = parsed.select(*DOC, F.inline("runs"))
    longest, step, found = runs.agg(F.max("length")).first()[0] or 0, 1, []
    while True:
        at = lambda line, rank: suffixes.select(*DOC, F.col("line").alias(line), F.col("rank").alias(rank))
        here = runs.where((F.col("length") >= step) & (F.col("length") < 2 * step)).withColumn("tail", F.col("start") + F.col("length") - step)
        named = here.join(at("start", "head_rank"), [*DOC, "start"])
        named = named.withColumn("tail_rank", F.col("head_rank")) if step == 1 else named.join(at("tail", "tail_rank"), [*DOC, "tail"])
        named = stored(named, "intervals")
        interval, place = ["head_rank", "tail_rank", "length"], F.struct(*DOC, "start")
        first = named.groupBy(*interval).agg(F.min(place).alias("first"), F.max(place).alias("last")).where("first < last")
        found.append(named.join(first, interval).where(place > F.col("first")).select(*DOC, "start", "length"))
        if 2 * step > longest or suffixes.isEmpty():
            break
        suffixes, step = _ranked(suffixes, step), 2 * step
    out = found[0]
    for more in found[1:]:
        out = out.union(more)
    return out


def _without(text: Column, runs: Column) -> Column:
    def cut(texts: pa.Array, deleted: pa.Array) -> pa.Array:
        out = []
        for whole, spans in zip(texts.to_pylist(), deleted.to_pylist(), strict=True):
            if spans:
                gone = {i for s in spans for i in range(s["start"], s["start"] + s["length"])}
                kept, at = [], 0
                for line in whole.split("\n"):
                    wordy = bool(line.strip(" \t\r\x0b\x0c"))
                    if not (wordy and at in gone):
                        kept.append(line)
                    at += wordy
                whole = "\n".join(kept)
            out.append(whole)
        return pa.array(out, pa.string())

    cut.__annotations__ = {"texts": pa.Array, "deleted": pa.Array, "return": pa.Array}
    return F.arrow_udf(cut, "string")(text, runs)


def drop_repeated_runs(docs: DataFrame, least_words: int = 50) -> DataFrame:
    """``docs`` without the lines of later copies; other columns stay as they are.

    Every row stays, with an empty text if all its lines are copies. Lines without
    words stay, and a null text stays null.
    """
    key, digest, spans = hidden(docs, "run_doc", "run_digest", "runs")
    runs = repeated_runs(docs, least_words).groupBy(*DOC).agg(F.collect_set(F.struct("start", "length")).alias("runs")).toDF(key, digest, spans)
    same = (F.coalesce(docs["doc_id"], F.lit(-(1 << 63))) == F.col(key)) & (F.xxhash64(docs["text"]) == F.col(digest))
    return docs.join(runs, same, "left").withColumn("text", _without(F.col("text"), F.col(spans))).select(*[f"`{c}`" for c in docs.columns])
