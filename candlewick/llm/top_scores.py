"""Exact top-k inner products by reading sorted lists, without random access.

Each vector component is a list of candidates sorted by their value. A query reads
all lists from the end that serves the sign of its own component. After some depth
a candidate's score is known in part: components not yet read lie between the last
value read and the far end of their list. That bounds every score from below and
above. Candidates whose upper bound is under the k-th best lower bound can't
qualify; once few are left, their full scores are resolved.

Queries and candidates are cut into blocks, and a task treats one block of each, so
the bounds of a whole block at one depth are two matrix products. Where these products
are too large to be exact, the bounds are widened by their rounding error, and the
remaining scores are computed in whole numbers of any size.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from candlewick.llm.matrices import padded_rows
from candlewick.sources.lake import staged

QUERY_ROWS, CANDIDATE_ROWS = 512, 8192
# Sums of whole numbers are exact in floating point below this.
EXACT = 2.0**53
DEPTHS = (0.25, 0.5, 0.75)


def quantized(vectors: DataFrame, factor: float = 64.0) -> DataFrame:
    """``vec_id, v``: each component times ``factor``, rounded down, as a double.

    Leaves out vectors that are NULL or hold a NULL or non-finite component. An empty one
    scores 0 with every other.
    """
    def usable(x: Column) -> Column:
        return x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))

    def floor(x: Column) -> Column:
        return F.when(F.abs(x) < EXACT, F.floor(x).cast("double")).otherwise(x)  # larger doubles are whole

    whole = F.transform("embedding", lambda x: floor(x.cast("double") * factor))
    fit = F.forall("embedding", lambda x: F.coalesce(usable(x.cast("double")), F.lit(False)))
    return vectors.filter(F.col("vec_id").isNotNull() & F.coalesce(fit, F.lit(False))).select(F.col("vec_id").cast("bigint"), whole.alias("v"))


_integers = np.frompyfunc(int, 1, 1)


def _scores(x: np.ndarray, q: np.ndarray) -> np.ndarray:
    """Exact inner products of the rows with ``q``; Python integers where 64 bits could be too few."""
    reach = np.abs(x) @ np.abs(q)
    if np.all(reach < EXACT):
        return (x @ q).astype(np.int64)
    if np.all(reach < 2.0**62) and max(np.abs(x).max(), np.abs(q).max()) < 2.0**62:
        return x.astype(np.int64) @ q.astype(np.int64)
    large = ~(reach < EXACT)
    scores = np.empty(len(x), object)
    scores[~large] = _integers(x[~large] @ q)
    scores[large] = _integers(x[large]) @ _integers(q)
    return scores


def _beyond(score: int) -> list[int] | None:
    """A list that sorts like the score, for scores that 64 bits can't hold."""
    if -2**63 <= score < 2**63:
        return None
    sign, rest, digits = (1 if score > 0 else -1), abs(score), []
    while rest:
        rest, digit = divmod(rest, 2**62)
        digits.append(sign * digit)
    return [sign * len(digits), *reversed(digits)]


def _block_top(k: int):
    def top(table: pa.Table) -> pa.Table:
        asks = table.column("asks").to_numpy(zero_copy_only=False)
        ids, vectors = table.column("vec_id").to_numpy(), padded_rows(table.column("v"))
        queries, q, c, x = ids[asks], vectors[asks], ids[~asks], vectors[~asks]
        found: list[list] = [[], [], [], []]
        if len(queries) and len(c):
            alive = _qualified(q, x, min(k + 1, len(c)))
            for i, query in enumerate(queries):
                near = np.flatnonzero(alive[i] & (c != query))
                scores = _scores(x[near], q[i])
                if scores.dtype == object:
                    best = sorted(range(len(near)), key=lambda n: (-scores[n], c[near[n]]))[:k]
                else:
                    best = np.lexsort((c[near], -scores))[:k]
                beyond = [_beyond(s) for s in scores[best].tolist()]
                values = [s if b is None else None for s, b in zip(scores[best].tolist(), beyond)]
                for column, part in zip(found, ([query] * len(best), c[near][best].tolist(), values, beyond)):
                    column.extend(part)
        types = (pa.int64(), pa.int64(), pa.int64(), pa.list_(pa.int64()))
        return pa.table([pa.array(column, kind) for column, kind in zip(found, types)], ["query_id", "vec_id", "score", "beyond"])

    return top


def _qualified(q: np.ndarray, x: np.ndarray, k: int) -> np.ndarray:
    """Which candidates (columns) can still be among a query's (row's) ``k`` best."""
    lists = np.sort(x, axis=0)
    up, down = np.maximum(q, 0), np.minimum(q, 0)
    alive = np.ones((len(q), len(x)), bool)
    reach = np.abs(q) @ np.abs(x).max(axis=0)
    # Twice what rounding can add to a sum of this many products, for either bound.
    slack = np.where(reach < EXACT, 0, reach * (x.shape[1] + 2) * 2.0**-51)[:, None]
    for depth in DEPTHS:
        read = max(1, int(depth * len(x)))
        last_high, last_low = lists[-read], lists[read - 1]
        # Values read are known; the others lie between the last one read and the list's far end.
        known_up, known_down = x >= last_high, x <= last_low
        upper = up @ np.where(known_up, x, last_high).T + down @ np.where(known_down, x, last_low).T
        lower = up @ np.where(known_up, x, lists[0]).T + down @ np.where(known_down, x, lists[-1]).T
        least = np.partition(lower, len(x) - k, axis=1)[:, len(x) - k]
        alive &= ~(upper + slack < least[:, None] - slack)  # bounds too large for a double rule nothing out
        if alive.sum() <= 4 * k * len(q):
            break
    return alive


def top_scores(vectors: DataFrame, is_query: Column, k: int = 20) -> DataFrame:
    """``query_id, rank, vec_id, score``: the ``k`` best inner products of each query.

    ``vectors`` has ``vec_id, v`` (whole numbers, see ``quantized``). Queries are the rows
    where ``is_query`` holds; every other row is a candidate. Ties go to the smaller
    vec_id. A query with fewer than ``k`` others returns them all. A score that 64 bits
    can't hold is NULL, but has its right rank. Vectors that are equal under different
    vec_ids all count; rows with a query's own vec_id are never its candidates. Other columns
    are ignored; an empty table gives no rows.
    """
    rows = staged(vectors.withColumn("asks", is_query), "vectors")
    counts = rows.agg(F.count_if("asks"), F.count("*")).first()
    query_blocks, blocks = (max(1, -(-n // size)) for n, size in zip(counts, (QUERY_ROWS, CANDIDATE_ROWS)))

    def dealt(n: int) -> Column:
        return F.array(F.pmod(F.xxhash64("vec_id"), F.lit(n)).cast("int"))

    def every(n: int) -> Column:
        return F.sequence(F.lit(0), F.lit(n - 1))

    queries = rows.filter("asks").withColumn("i", F.explode(dealt(query_blocks))).withColumn("j", F.explode(every(blocks)))
    others = rows.withColumn("asks", F.lit(False)).withColumn("i", F.explode(every(query_blocks))).withColumn("j", F.explode(dealt(blocks)))
    best = queries.unionByName(others).groupBy("i", "j").applyInArrow(_block_top(k), "query_id bigint, vec_id bigint, score bigint, beyond array<bigint>")
    side = F.coalesce(F.get("beyond", F.lit(0)), F.lit(0))  # scores beyond 64 bits come first or last
    order = Window.partitionBy("query_id").orderBy(F.desc(side), F.desc("score"), F.desc("beyond"), "vec_id")
    return best.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
