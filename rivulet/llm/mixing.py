"""Mixing sources to target weights by a low-discrepancy schedule.

The mix is a sequence of slots. A step near the golden ratio of their number visits every
point of the line once, and the line is divided among the sources by the slots that their
targets need. So a source gets its share of any stretch of the mix, not only of the whole.
The words of a source, with its documents in shuffled order, are cut into blocks of equal
length, and the n-th slot of a source takes its n-th block, starting over when all are
used. Small sources have shorter blocks, so that they meet their targets too.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rivulet.llm.storage import hidden, stored
from rivulet.llm.words import WORD
from rivulet.operators.scan import RunningAgg, running

#: Blocks that a source has at least, if it has as many words.
LEAST_BLOCKS = 1000


def document_sizes(docs: DataFrame) -> DataFrame:
    """doc_id, source, digest of the text and size in words, stored for reuse."""
    text = docs["text"]
    return stored(docs.select(docs["doc_id"], docs["source"], F.xxhash64(text).alias("digest"),
                              F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long").alias("size")), "sizes")


def source_targets(sizes: DataFrame, weights: Sequence[int] = (1, 2, 3), max_repeats: int = 3) -> DataFrame:
    """Words to take per source: source, source_size and target.

    Sources in code-point order, null last, get the weights in turn and share the
    total size by weight. No source gets more than ``max_repeats`` times its size;
    what is above goes to the others by weight. The windows see one row per source.
    """
    totals = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    named = Window.orderBy(F.col("source").asc_nulls_last())
    turn = F.element_at(F.array(*map(F.lit, weights)), (F.row_number().over(named) - 1) % len(weights) + 1)
    limited = totals.withColumn("weight", turn).withColumn("limit", F.col("source_size") * max_repeats)
    # In this order, a source is full if its limit is at most what it would get of
    # the words that the full sources before it leave.
    order = Window.orderBy(F.col("limit") / F.col("weight"), F.col("source").asc_nulls_last())
    whole = order.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    taken = F.coalesce(F.sum("limit").over(order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    weight_left = F.sum("weight").over(order.rowsBetween(0, Window.unboundedFollowing))
    leveled = (limited.withColumn("level", (F.sum("source_size").over(whole) - taken) / weight_left)
               .withColumn("full", F.col("limit") <= F.col("weight") * F.col("level")))
    level = F.max(F.when(~F.col("full"), F.col("level"))).over(whole)
    return leveled.select("source", "source_size", F.when(F.col("full"), F.col("limit").cast("double"))
                          .otherwise(F.least(F.col("limit").cast("double"), F.col("weight") * level)).alias("target"))


def source_blocks(targets: DataFrame, slots: int = 1 << 18) -> DataFrame:
    """``targets`` of the sources with words, with block_size and blocks: the words in
    each block but the last, and how many blocks there are."""
    everything = Window.orderBy(F.col("source").asc_nulls_last()).rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    even = F.ceil(F.sum("target").over(everything) / slots)
    size = F.greatest(F.lit(1), F.least(even, F.floor(F.col("source_size") / LEAST_BLOCKS))).cast("long")
    return (targets.where("source_size > 0").withColumn("block_size", size)
            .withColumn("blocks", F.ceil(F.col("source_size") / F.col("block_size")).cast("long")))


def golden_step(points: int) -> int:
    """The least number from ``points`` over the golden ratio on that has no factor in
    common with it, so that multiples of it meet every point once."""
    step = max(1, round(points * (math.sqrt(5) - 1) / 2))
    while math.gcd(step, points) > 1:
        step += 1
    return step


def schedule(targets: DataFrame, slots: int = 1 << 18, max_repeats: int = 3) -> DataFrame:
    """The mix as rows of slot, source, block, ``repeat`` (0 at the first use) and
    ``block_size``, the words in each of the source's blocks but the last.

    ``slot`` counts from 0. Slot k lies at k times ``golden_step`` on a line as long as
    the mix, where each source has a stretch of as many points as it gets slots.
    ``slots`` sets the resolution: a block holds at most about that part of the mix, and
    a source's words come within a block of its target. It also bounds the slots that are
    ranked together for one source.
    """
    whole = F.floor(F.col("target") / F.col("source_size"))
    more = F.round((F.col("target") - whole * F.col("source_size")) / F.col("block_size"))
    uses = F.least(whole * F.col("blocks") + more, F.col("blocks") * max_repeats).cast("long")
    plan = source_blocks(targets, slots).withColumn("uses", uses).where("uses > 0")
    length = plan.agg(F.sum("uses")).first()[0] or 1
    # Which slot comes to a point: its place times the inverse of the step.
    back = pow(golden_step(length), -1, length)
    before = Window.orderBy(F.col("source").asc_nulls_last()).rowsBetween(Window.unboundedPreceding, -1)
    begins = F.coalesce(F.sum("uses").over(before), F.lit(0))
    points = plan.withColumn("begins", begins).withColumn("point", F.explode(F.sequence("begins", F.col("begins") + F.col("uses") - 1)))
    slots_of = points.withColumn("slot", F.col("point") * F.lit(back).cast("long") % length)
    nth = F.row_number().over(Window.partitionBy("source").orderBy("slot")).cast("long") - 1
    return slots_of.withColumn("n", nth).select("slot", "source", (F.col("n") % F.col("blocks")).alias("block"),
                                                F.floor(F.col("n") / F.col("blocks")).alias("repeat"), "block_size")


def shuffled(sizes: DataFrame, seed: int = 0) -> DataFrame:
    """``sizes`` with ``begins``, the words before each document in the shuffled
    order of its source. The same documents and seed give the same order."""
    order = F.shiftright(F.xxhash64(F.lit(seed), "doc_id", "digest"), 2)
    summed = running(sizes.withColumn("_order", order), ["source"], ["_order", "doc_id", "digest", "size"],
                     [RunningAgg("sum", F.col("size"), exclusive="begins")])
    return summed.withColumn("begins", F.coalesce("begins", F.lit(0))).drop("_order")


def in_blocks(sizes: DataFrame, targets: DataFrame, slots: int, seed: int) -> DataFrame:
    """The documents with words as ``shuffled``, with ``length``, the block size of their source."""
    lengths = source_blocks(targets, slots).select(F.col("source").alias("source_"), F.col("block_size").alias("length"))
    return shuffled(sizes.where("size > 0"), seed).join(lengths, F.col("source").eqNullSafe(F.col("source_"))).drop("source_")


def block_uses(mix: DataFrame) -> DataFrame:
    """How often the mix takes each block: source_, block, block_size, uses."""
    return mix.groupBy(F.col("source").alias("source_"), "block", "block_size").agg(F.count("*").alias("uses"))


def words_taken(docs: DataFrame, weights: Sequence[int] = (1, 2, 3), max_repeats: int = 3,
                slots: int = 1 << 18, seed: int = 0) -> DataFrame:
    """One row per document: doc_id, size, source, source_size, target, taken.

    ``taken`` counts the document's words in the mix, repeats included. Repeated
    rows count as documents of their own. A null text has size 0, a null source is a
    source, and an empty table gives no rows.
    """
    sizes = document_sizes(docs)
    targets = stored(source_targets(sizes, weights, max_repeats), "mix-targets")
    uses = block_uses(schedule(targets, slots, max_repeats))
    ends = F.col("begins") + F.col("size")
    at = F.sequence(F.floor(F.col("begins") / F.col("length")), F.floor((ends - 1) / F.col("length")))
    spread = in_blocks(sizes, targets, slots, seed).withColumn("at", F.explode(at))
    part = F.least(ends, (F.col("at") + 1) * F.col("length")) - F.greatest("begins", F.col("at") * F.col("length"))
    met = spread.withColumn("part", part).join(uses, F.col("source").eqNullSafe(F.col("source_")) & (F.col("at") == F.col("block")), "left")
    some = met.groupBy("source", "begins", "doc_id", "size").agg(F.coalesce(F.sum(F.col("part") * F.col("uses")), F.lit(0)).alias("taken"))
    none = sizes.where("size = 0").select("source", F.lit(0).cast("long").alias("begins"), "doc_id", "size", F.lit(0).cast("long").alias("taken"))
    named = targets.withColumnRenamed("source", "source_")
    return some.unionByName(none).join(named, F.col("source").eqNullSafe(F.col("source_"))).select(
        "doc_id", "size", "source", "source_size", "target", "taken")


def mix_documents(docs: DataFrame, weights: Sequence[int] = (1, 2, 3), max_repeats: int = 3,
                  slots: int = 1 << 18, seed: int = 0) -> DataFrame:
    """The mixed corpus in whole documents, with the columns of ``docs``.

    A document comes once for each slot that takes the block of its middle word, so
    up to ``max_repeats`` times. Documents without words aren't taken. Rows equal in
    doc_id and text are taken equally often.
    """
    sizes = document_sizes(docs)
    targets = stored(source_targets(sizes, weights, max_repeats), "mix-targets")
    uses = block_uses(schedule(targets, slots, max_repeats))
    middle = F.floor((F.col("begins") + F.floor(F.col("size") / 2)) / F.col("length"))
    taken = (in_blocks(sizes, targets, slots, seed).withColumn("at", middle)
             .join(uses, F.col("source").eqNullSafe(F.col("source_")) & (F.col("at") == F.col("block")))
             .groupBy(F.col("doc_id").alias("_id"), F.col("digest").alias("_digest")).agg(F.max("uses").alias("_uses")))
    key, digest, times, copy = hidden(docs, "mix_id", "mix_digest", "mix_uses", "mix_copy")
    taken = taken.toDF(key, digest, times)
    joined = docs.join(taken, docs["doc_id"].eqNullSafe(taken[key]) & (F.xxhash64(docs["text"]) == taken[digest]))
    return joined.withColumn(copy, F.explode(F.sequence(F.lit(1).cast("long"), F.col(times)))).select(*[F.col(f"`{c}`") for c in docs.columns])
