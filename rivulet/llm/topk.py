"""Exact top-k search by inner product over an impact-ordered index.

The postings of a block of vectors are cut into segments by impact, the size of a
component: the largest first, each segment down to half the limit of the one before.
Queries add up one segment after the other. What the segments to come can still add
is bounded by the Cauchy-Schwarz inequality, so a vector whose bound stays below the
k-th best is out for good. Once few vectors are left, they are scored exactly.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rivulet.llm.storage import stored

#: Largest sum that 32-bit and 64-bit floats hold exactly.
_EXACT32, _EXACT64 = 1 << 24, 1 << 53
#: Scoring exactly pays once at most this part of the vectors is left.
_FEW = 0.02


def integer_vector(vector: Column, scale: int = 64) -> Column:
    """floor(scale * x) of each component, or null if one is null or not finite."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
    return F.when(finite, F.transform(vector, lambda x: F.floor(x.cast("double") * scale).cast("long")))


def as_rows(*blocks: pd.Series) -> list[np.ndarray]:
    """A matrix of each block's vectors; all get the length of the longest, filled up with zeros."""
    width, out = max(len(v) for block in blocks for v in block), []
    for block in blocks:
        rows = np.zeros((len(block), width), np.int64)
        for row, vector in zip(rows, block, strict=True):
            row[:len(vector)] = vector
        out.append(rows)
    return out


def impact_segments(vectors: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Segments by descending impact: the components in it, zero elsewhere, and the
    length of what each vector has in later segments."""
    impact, rest = np.abs(vectors), vectors.copy()
    limit = float(impact.max(initial=0)) / 2
    while True:
        inside = impact > limit if limit >= 1 else impact > 0
        segment = np.where(inside, rest, 0)
        rest = rest - segment
        impact = np.abs(rest)
        yield segment, np.sqrt((rest.astype(np.float64) ** 2).sum(1))
        if not rest.any():
            return
        limit /= 2


def search_block(queries: np.ndarray, vectors: np.ndarray, own: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Query rows, vector rows and exact scores of all that may be among the k best.

    ``own`` is true where a query must not find a vector. Vectors tied with the
    k-th best are returned too.
    """
    bound = float(np.abs(queries).max(initial=0)) * float(np.abs(vectors).max(initial=0)) * max(1, vectors.shape[1])
    kind = np.float32 if bound < _EXACT32 else np.float64 if bound < _EXACT64 else np.int64
    asked, scores = queries.astype(kind), np.zeros((len(queries), len(vectors)), kind)
    length = np.sqrt((queries.astype(np.float64) ** 2).sum(1))
    possible = ~own
    for segment, rest in impact_segments(vectors):
        scores += asked @ segment.astype(kind).T
        # Rounding must not exclude a vector, so the slack is a little larger.
        slack = np.outer(length, rest) * (1 + 1e-6) + 1e-3 * (rest > 0)
        if len(vectors) > k:
            least = np.where(own, -np.inf, scores - slack)
            proven = np.partition(least, -k, axis=1)[:, -k][:, None]
            possible = ~own & (scores + slack >= proven)
        if possible.mean() <= _FEW:
            break
    rows, found = np.nonzero(possible)
    exact = np.concatenate([np.einsum("ij,ij->i", queries[rows[i:i + 65536]], vectors[found[i:i + 65536]])
                            for i in range(0, len(rows), 65536)] or [np.zeros(0, np.int64)])
    return rows, found, exact


def top_k(vectors: DataFrame, queries: DataFrame, k: int = 20, query_rows: int = 1024, block_rows: int = 16384) -> DataFrame:
    """The ``k`` vectors of highest inner product for each query.

    Both inputs have id (long) and vector (array of long); null vectors are left out,
    and components that a shorter vector lacks count as zero. A query doesn't find
    rows of its own id. Ties go to the smaller id. Repeated vectors are found as
    often as they occur; repeated queries are answered once. Returns query_id, rank
    from 1, vec_id and score; nothing for an empty input, and all vectors if there
    are fewer than ``k``. Scores beyond 64 bits wrap around.

    Blocks of queries meet blocks of vectors, so a task holds one of each.
    """
    vectors = stored(vectors.where("vector is not null").select("id", "vector"), "vectors")
    queries = stored(queries.where("vector is not null").select("id", "vector").distinct(), "queries")
    n, m = max(1, -(-vectors.count() // block_rows)), max(1, -(-queries.count() // query_rows))
    every = lambda count: F.explode(F.sequence(F.lit(0), F.lit(count - 1)))
    block = lambda count: F.pmod(F.xxhash64("id", "vector"), F.lit(count)).cast("int")
    # Equal vectors would meet in one block; the row's place deals them out.
    dealt = F.pmod(F.xxhash64("id", F.monotonically_increasing_id()), F.lit(n)).cast("int")
    left = queries.withColumn("q", block(m)).withColumn("v", every(n))
    right = vectors.withColumn("v", dealt).withColumn("q", every(m))

    def search(asked: pd.DataFrame, there: pd.DataFrame) -> pd.DataFrame:
        if asked.empty or there.empty:
            return pd.DataFrame({"query_id": [], "query": [], "vec_id": [], "score": []})
        a, b = as_rows(asked["vector"], there["vector"])
        ids, others = asked["id"].to_numpy(), there["id"].to_numpy()
        rows, found, scores = search_block(a, b, ids[:, None] == others[None, :], k)
        order = np.lexsort((others[found], -scores, rows))
        rows, found, scores = rows[order], found[order], scores[order]
        place = np.arange(len(rows)) - np.searchsorted(rows, rows)
        best = place < k
        return pd.DataFrame({"query_id": ids[rows[best]], "query": asked["query"].to_numpy()[rows[best]],
                             "vec_id": others[found[best]], "score": scores[best]})

    found = (left.withColumn("query", F.xxhash64("id", "vector")).groupBy("q", "v").cogroup(right.groupBy("q", "v"))
             .applyInPandas(search, "query_id long, query long, vec_id long, score long"))
    order = Window.partitionBy("query_id", "query").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
