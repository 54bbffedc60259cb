"""Near-duplicate embeddings: vectors of one label whose cosine reaches a threshold.

Equal vectors are first merged into classes. The classes of a label are dealt to blocks,
and one task compares two blocks as a tile. In it, each unit vector is rounded to whole
numbers of 8 bits times a scale. The products of these numbers are exact in single
precision, and the length of what rounding removed bounds how far a product can be from
the true cosine. Only pairs within that bound of the threshold are computed again in
double precision.

A tile doesn't return its pairs. It returns how many vectors each one is linked to, and
the smallest vector that it reaches over links in the tile, so a large group of near
copies costs one row for each copy and tile.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from candlewick.llm.components import connected_components
from candlewick.llm.matrices import padded_rows
from candlewick.sources.lake import staged

THRESHOLD = 0.93
# Vectors in a block, and rows of a tile that are compared at once.
BLOCK, ROWS = 4096, 1024
# Pairs that are computed again at once.
PAIRS = 65_536


def _units(table: pa.Table) -> np.ndarray:
    x = padded_rows(table.column("embedding"))
    x /= np.abs(x).max(axis=1, keepdims=True)  # so that squares neither overflow nor vanish
    return x / np.linalg.norm(x, axis=1, keepdims=True)


def _quantised(x: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Whole numbers up to 127, each row's scale, and the length of each row's rounding error."""
    scale = np.abs(x).max(axis=1, keepdims=True) / 127
    codes = np.rint(x / scale).astype(np.int8)
    return codes, scale, np.linalg.norm(x - codes * scale, axis=1, keepdims=True)


def linked(x: np.ndarray, y: np.ndarray, threshold: float) -> np.ndarray:
    """Which rows of ``x`` and ``y`` (unit vectors) have a cosine of at least ``threshold``."""
    (a, a_scale, a_error), (b, b_scale, b_error) = _quantised(x), _quantised(y)
    # Sums of products of 8-bit numbers are exact in single precision for 1,040 components.
    exact = np.float32 if x.shape[1] * 127**2 < 2**24 else np.float64
    b = b.astype(exact).T
    out = np.empty((len(x), len(y)), bool)
    for i in range(0, len(x), ROWS):
        part = slice(i, i + ROWS)
        near = (a[part].astype(exact) @ b) * a_scale[part] * b_scale.T
        # |u.v - u'.v'| <= |u'||v - v'| + |v||u - u'|, with room for the rounding of the lines above.
        bound = (1 + a_error[part]) * (1 + b_error.T) - 1 + 1e-9
        out[part] = near >= threshold + bound
        rows, columns = np.nonzero(np.abs(near - threshold) < bound)
        for k in range(0, len(rows), PAIRS):
            r, c = rows[k : k + PAIRS] + i, columns[k : k + PAIRS]
            out[r, c] = np.einsum("ij,ij->i", x[r], y[c]) >= threshold
    return out


def _least_reached(links: np.ndarray, rows: np.ndarray, columns: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each row and column, the smallest id that it reaches over the links."""
    row_least, column_least = rows.copy(), columns.copy()
    new_rows, new_columns = links.any(axis=1), np.ones(len(columns), bool)
    for start in np.flatnonzero(new_rows):
        if not new_rows[start]:
            continue
        edge, in_rows, in_columns = np.array([start]), [], []
        while len(edge):
            new_rows[edge] = False
            in_rows.append(edge)
            found = np.flatnonzero(links[edge].any(axis=0) & new_columns)
            new_columns[found] = False
            in_columns.append(found)
            edge = np.flatnonzero(links[:, found].any(axis=1) & new_rows)
        r, c = np.concatenate(in_rows), np.concatenate(in_columns)
        row_least[r] = column_least[c] = min(rows[r].min(), columns[c].min())
    return row_least, column_least


def _compare_tile(threshold: float):
    def compare(tile: pa.Table) -> pa.Table:
        asks = tile.column("asks").to_numpy(zero_copy_only=False)
        ids, copies, x = tile.column("class_id").to_numpy(), tile.column("copies").to_numpy(), _units(tile)
        same_block = tile.column("i")[0] == tile.column("j")[0]
        left, right = asks, asks if same_block else ~asks
        links = linked(x[left], x[right], threshold)
        if same_block:
            np.fill_diagonal(links, True)  # copies of one vector are linked, whatever rounding does
        least = _least_reached(links, ids[left], ids[right])
        found = [(ids[left], links @ copies[right], least[0])]
        if not same_block:
            found.append((ids[right], copies[left] @ links, least[1]))
        ids, counts, least = map(np.concatenate, zip(*found))
        return pa.table({"class_id": ids, "links": counts, "reached": least}).filter(pa.array(counts > 0))

    return compare


def _tiles(classes: DataFrame) -> DataFrame:
    """Every class in each tile that compares its block: once for all pairs of blocks of a label."""
    sizes = classes.groupBy("label").agg(F.ceil(F.count("*") / BLOCK).cast("int").alias("blocks"))
    own = F.pmod(F.xxhash64("class_id"), F.col("blocks")).cast("int")
    dealt = classes.join(sizes, "label").withColumn("own", own).withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    return dealt.select(
        "label", F.least("own", "other").alias("i"), F.greatest("own", "other").alias("j"),
        (F.col("own") <= F.col("other")).alias("asks"), "class_id", "copies", "embedding")


def _usable(embedding: Column) -> Column:
    """No NULL or non-finite component, and one that isn't zero."""
    def finite(x: Column) -> Column:
        return F.coalesce((F.abs(x) < float("inf")) & ~F.isnan(x), F.lit(False))

    return F.coalesce(F.forall(embedding, finite) & F.exists(embedding, lambda x: x != 0), F.lit(False))


def near_vectors(vectors: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """``vec_id, n_links, component_id, kept`` for every row of ``vectors``.

    ``vectors`` has ``vec_id`` (integer, unique), ``embedding`` and ``label``; other
    columns are ignored. Two vectors are linked if their labels are equal and not NULL
    and their cosine is at least ``threshold``. ``n_links`` counts the others that a vector is
    linked to, ``component_id`` is the smallest vec_id that it reaches over links, and
    ``kept`` marks that one. Vectors that are NULL, empty or zero, or hold a NULL or non-finite
    component, are linked with nothing. Shorter vectors count as if they ended in zeros.
    An empty table gives no rows.
    """
    rows = vectors.select(F.col("vec_id").cast("bigint"), "embedding", "label")
    key = ["label", "hash", "check"]
    usable = F.col("label").isNotNull() & _usable(F.col("embedding"))
    rows = rows.withColumn("hash", F.when(usable, F.xxhash64("embedding"))).withColumn("check", F.xxhash64(F.reverse("embedding"), F.lit(1)))
    classes = staged(
        rows.filter("hash IS NOT NULL").groupBy(*key)
        .agg(F.min("vec_id").alias("class_id"), F.count("*").alias("copies"), F.any_value("embedding").alias("embedding")), "classes")
    found = staged(
        _tiles(classes).groupBy("label", "i", "j").applyInArrow(_compare_tile(threshold), "class_id bigint, links bigint, reached bigint"), "links")
    parts = connected_components(found.select(F.col("class_id").alias("a"), F.col("reached").alias("b")))
    counted = found.groupBy("class_id").agg((F.sum("links") - 1).alias("n_links"))
    known = classes.select(*key, "class_id").join(counted, "class_id").join(parts.withColumnRenamed("node", "class_id"), "class_id", "left")
    result = rows.drop("embedding").join(known, key, "left")
    return result.select("vec_id", F.coalesce("n_links", F.lit(0)).alias("n_links"),
                         F.coalesce("component", "class_id", "vec_id").alias("component_id")).withColumn(
        "kept", F.col("vec_id") == F.col("component_id"))
