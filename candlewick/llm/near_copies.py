"""N-gram Jaccard join: documents whose word shingles overlap by at least 80%.

Token groups give every shingle set a *count vector*: the number of shingles in
each of ``GROUPS`` hash groups. The sum of coordinate minima of two vectors
bounds the sets' overlap from above, and the same bound holds for a box of
vectors (its largest coordinates), which is what an R-tree needs to skip a whole
node. One tree over a large corpus would not prune, because the boxes of
unrelated texts cover each other. So the join first cuts the corpus into tiles of
sets that agree on a band of min-hashes, then works tile by tile:

1. sets that are equal become one class (exact copies cost one row each);
2. every class is compared with the first class of each of its tiles;
3. tiles whose members are still in several components are searched with a
   count-vector R-tree for pairs across components;
4. every surviving pair is verified on the shingle sets themselves.

Only pairs that can still join two components are looked at, so a group of
thousands of near copies costs about one row per copy and tile, not one per pair.
A pair at a similarity of exactly 0.8 shares no tile with probability
(1 - 0.8^4)^40, under 1e-9.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from candlewick.llm.components import connected_components
from candlewick.sources.lake import staged

SHINGLE_WORDS = 5
BANDS, ROWS = 40, 4
GROUPS = 256
LEAF = 32
# Members of a tile that one task compares at once; larger tiles are cut into blocks.
BLOCK = 2048

_RANDOM = np.random.default_rng(20_021)
_FACTORS = _RANDOM.integers(0, 2**32, (BANDS * ROWS, 1), dtype=np.uint32) | np.uint32(1)
_SHIFTS = _RANDOM.integers(0, 2**32, (BANDS * ROWS, 1), dtype=np.uint32)
_MIX = _RANDOM.integers(0, 2**63, max(SHINGLE_WORDS, ROWS + 1), dtype=np.uint64) | np.uint64(1)


class _WordHashes(dict):
    """64-bit hashes of words, remembered between documents."""

    def __missing__(self, word: bytes) -> int:
        if len(self) > 500_000:
            self.clear()
        value = self[word] = xxhash.xxh64_intdigest(word)
        return value


def _mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(31))) * _MIX[0]
    return x ^ (x >> np.uint64(29))


def shingles(text: bytes | None, hashes: dict) -> np.ndarray:
    """The sorted distinct hashes of a text's word shingles.

    ASCII letters are lower-cased and words are split at ASCII white space. A text
    with fewer words than a shingle has one shingle; one without words has none.
    """
    words = (text or b"").lower().split()
    if not words:
        return np.empty(0, np.uint64)
    h = np.fromiter(map(hashes.__getitem__, words), np.uint64, len(words))
    width = min(SHINGLE_WORDS, len(h))
    total = np.zeros(len(h) - width + 1, np.uint64)
    for i in range(width):
        total += h[i : i + len(total)] * _MIX[i]
    return np.unique(_mixed(total))


def _bands(s: np.ndarray) -> np.ndarray:
    """One hash per band of min-hashes."""
    h = (s >> np.uint64(32)).astype(np.uint32)
    least = np.full(BANDS * ROWS, 2**32 - 1, np.uint32)
    for i in range(0, len(h), 2048):
        np.minimum(least, (h[i : i + 2048] * _FACTORS + _SHIFTS).min(axis=1), out=least)
    out = np.arange(1, BANDS + 1, dtype=np.uint64) * _MIX[ROWS]
    for row in least.reshape(BANDS, ROWS).T:
        out = _mixed(out + row)
    return out.view(np.int64)


def _signatures(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    hashes = _WordHashes()
    for batch in batches:
        sizes, sums, folds, bands = [], [], [], []
        for text in batch.column(1):
            s = shingles(text.as_py(), hashes)
            sizes.append(len(s))
            sums.append(s.sum(dtype=np.uint64).astype(np.int64))
            folds.append(np.bitwise_xor.reduce(_mixed(s)).astype(np.int64) if len(s) else 0)
            bands.append(_bands(s) if len(s) else np.empty(0, np.int64))
        yield pa.RecordBatch.from_arrays(
            [batch.column(0), pa.array(sizes, pa.int64()), pa.array(sums, pa.int64()),
             pa.array(folds, pa.int64()), pa.array(bands, pa.list_(pa.int64()))],
            ["doc_id", "n_shingles", "set_sum", "set_fold", "bands"],
        )


def _sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    hashes = _WordHashes()
    for batch in batches:
        sets = [shingles(text.as_py(), hashes) for text in batch.column(1)]
        counts = [np.bincount((s % np.uint64(GROUPS)).astype(np.int64), minlength=GROUPS).astype("<i4") for s in sets]
        yield pa.RecordBatch.from_arrays(
            [batch.column(0), pa.array([s.tobytes() for s in sets], pa.binary()),
             pa.array([c.tobytes() for c in counts], pa.binary())],
            ["doc_id", "shingles", "counts"],
        )


def _least_overlap(a, b):
    """The smallest overlap of sets of ``a`` and ``b`` shingles that links them: 80% of the union."""
    return -(-4 * (a + b) // 9)


def _linked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The pairs whose sets overlap enough; the counts' bound spares most others the set comparison."""
    for batch in batches:
        keep = np.zeros(batch.num_rows, bool)
        counts = [np.frombuffer(b"".join(batch.column(c).to_pylist()), "<i4").reshape(-1, GROUPS) for c in ("counts_a", "counts_b")]
        need = _least_overlap(counts[0].sum(1), counts[1].sum(1))
        for i in np.flatnonzero(np.minimum(*counts).sum(1) >= need):
            a, b = (np.frombuffer(batch.column(c)[int(i)].as_py(), np.uint64) for c in ("shingles_a", "shingles_b"))
            keep[i] = len(np.intersect1d(a, b, assume_unique=True)) >= need[i]
        yield pa.RecordBatch.from_arrays(
            [batch.column(c).filter(pa.array(keep)) for c in ("a", "b")], ["a", "b"]
        )


def _tree_pairs(tile: pa.Table) -> pa.Table:
    """Pairs of one tile block that lie in different components and may overlap enough.

    The points are the count vectors, packed by size into leaves; a leaf whose box
    can't reach the needed overlap is skipped as a whole.
    """
    ids, parts = (tile.column(c).to_numpy() for c in ("doc_id", "component"))
    asks, point, first = (tile.column(c).to_numpy(zero_copy_only=False) for c in ("asks", "is_point", "head"))
    counts = np.frombuffer(b"".join(tile.column("counts").to_pylist()), "<i4").reshape(-1, GROUPS)
    sizes = counts.sum(1)
    order = np.flatnonzero(point)
    order = order[np.argsort(sizes[order], kind="stable")]
    starts = np.arange(0, len(order), LEAF)
    boxes = np.maximum.reduceat(counts[order], starts, axis=0)
    smallest = sizes[order][starts]
    found_a, found_b = [], []
    for q in np.flatnonzero(asks):
        leaves = np.flatnonzero(np.minimum(boxes, counts[q]).sum(1) >= _least_overlap(smallest, sizes[q]))
        near = order[(leaves[:, None] * LEAF + np.arange(LEAF)).ravel().clip(max=len(order) - 1)]
        near = np.unique(near[(parts[near] != parts[q]) & (ids[near] != first[q])])
        near = near[np.minimum(counts[near], counts[q]).sum(1) >= _least_overlap(sizes[near], sizes[q])]
        found_a.append(np.minimum(ids[near], ids[q]))
        found_b.append(np.maximum(ids[near], ids[q]))
    empty = np.empty(0, np.int64)
    return pa.table({"a": np.concatenate([empty, *found_a]), "b": np.concatenate([empty, *found_b])})


def _verified(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """The pairs (a, b) that are linked, on their shingle sets."""
    for side in ("a", "b"):
        own = sets.select(F.col("doc_id").alias(side), F.col("shingles").alias(f"shingles_{side}"),
                          F.col("counts").alias(f"counts_{side}"))
        pairs = pairs.join(own, side)
    return staged(pairs.mapInArrow(_linked, "a bigint, b bigint"), "links")


def near_copies(docs: DataFrame) -> DataFrame:
    """One row per document: its shingle count and the smallest doc_id it is linked to.

    ``docs`` has ``doc_id`` (integer, unique) and ``text``; other columns are ignored.
    Returns ``doc_id, n_shingles, component_id``. Links are followed, so a document
    belongs to all it reaches over other documents. A document without words (NULL,
    empty or blank text) is linked with nothing and is its own component. Repeated
    texts share a component; rows without a doc_id have no component. An empty
    table gives no rows.
    """
    texts = docs.select(F.col("doc_id").cast("bigint"), F.col("text").cast("binary").alias("text"))
    signed = staged(texts.mapInArrow(
        _signatures, "doc_id bigint, n_shingles bigint, set_sum bigint, set_fold bigint, bands array<bigint>"
    ), "signatures")
    same = ["n_shingles", "set_sum", "set_fold"]
    classes = staged(
        signed.filter("n_shingles > 0 AND doc_id IS NOT NULL").groupBy(*same)
        .agg(F.min("doc_id").alias("class_id"), F.any_value("bands").alias("bands")), "classes",
    )

    # Tiles with at least two classes, and their members.
    keys = classes.select(F.col("class_id").alias("doc_id"), F.explode("bands").alias("tile"))
    shared = keys.groupBy("tile").agg(F.min("doc_id").alias("head"), F.max("doc_id").alias("tail"))
    members = staged(keys.join(shared.filter("head < tail").drop("tail"), "tile"), "tiles")
    sets = staged(
        texts.join(members.select("doc_id").distinct(), "doc_id", "left_semi")
        .mapInArrow(_sets, "doc_id bigint, shingles binary, counts binary"), "sets",
    )

    to_heads = members.filter("doc_id != head").select(F.col("head").alias("a"), F.col("doc_id").alias("b")).distinct()
    links = _verified(to_heads, sets)
    links = links.unionByName(_verified(_across(members, connected_components(links), sets), sets))
    parts = connected_components(links)

    joined = (
        classes.drop("bands").join(parts.withColumnRenamed("node", "class_id"), "class_id", "left")
        .select(*same, F.coalesce("component", "class_id").alias("component_id"))
    )
    return signed.drop("bands").join(joined, same, "left").select(
        "doc_id", "n_shingles",
        F.when(F.col("n_shingles") > 0, F.col("component_id")).otherwise(F.col("doc_id")).alias("component_id"),
    )


def _across(members: DataFrame, parts: DataFrame, sets: DataFrame) -> DataFrame:
    """Pairs that may link two components, from the tiles that still hold several.

    The members outside a tile's main component ask, all members are points; both
    are cut into blocks, so that one task sees at most two blocks of a tile.
    """
    placed = members.join(parts.withColumnRenamed("node", "doc_id"), "doc_id", "left").withColumn(
        "component", F.coalesce("component", "doc_id")
    )
    mixed = placed.groupBy("tile").agg(
        F.count("*").alias("size"), F.min("component").alias("low"), F.max("component").alias("high"),
        F.min(F.struct("doc_id", "component"))["component"].alias("main"),
    ).filter("size > 2 AND low < high").drop("low", "high")
    rows = staged(placed.join(mixed, "tile").withColumn("asks", F.col("component") != F.col("main")).drop("main"), "mixed")
    asking = rows.filter("asks").groupBy("tile").agg(F.count("*").alias("asking"))

    def blocks(n: str):
        return F.ceil(F.col(n) / BLOCK).cast("int")

    def one(n: str):
        return F.array(F.pmod(F.xxhash64("doc_id"), blocks(n)).cast("int"))

    def every(n: str):
        return F.sequence(F.lit(0), blocks(n) - 1)

    rows = rows.join(asking, "tile").join(sets.select("doc_id", "counts"), "doc_id")
    points = rows.withColumn("asks", F.lit(False)).withColumn("is_point", F.lit(True)).withColumn(
        "i", F.explode(every("asking"))).withColumn("j", F.explode(one("size")))
    askers = rows.filter("asks").withColumn("is_point", F.lit(False)).withColumn(
        "i", F.explode(one("asking"))).withColumn("j", F.explode(every("size")))
    return points.unionByName(askers).groupBy("tile", "i", "j").applyInArrow(
        _tree_pairs, "a bigint, b bigint").distinct()


def without_near_copies(docs: DataFrame) -> DataFrame:
    """``docs`` with one document of each component: the one with the smallest doc_id."""
    dropped = near_copies(docs).filter("doc_id != component_id").select("doc_id")
    return docs.join(staged(dropped, "dropped"), "doc_id", "left_anti").select(*docs.columns)
