"""Packing tokenized documents into training sequences of one length with little padding.

Every document is cut at multiples of the sequence length, so only its last piece
is shorter than a sequence. How the short pieces share sequences is a cutting-stock
problem over the histogram of their lengths, which has one row per length class
however many documents there are. It is solved on the driver; the resulting
patterns are then dealt out to the pieces by their rank within a length class.
"""

from __future__ import annotations

import base64
import os
import zlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
import tiktoken
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from candlewick.llm.cutting_stock import patterns
from candlewick.sources.lake import staged

SEQUENCE_TOKENS = 1024
# Lengths are planned in steps of so many tokens; a piece wastes less than a step.
STEP = 8
END_ID = 0
# How the byte-level vocabulary splits text before merging bytes.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
SPECIAL = "<|endoftext|>"
LONG_RUN = 100_000
LONG_BLANKS = regex.compile(rf"\p{{White_Space}}{{{LONG_RUN},}}")


def read_ranks(tokenizer_dir: str | None = None) -> bytes:
    """The rank file of the 50k byte-level vocabulary, from ``tokenizer_dir`` or TOKENIZER_DIR."""
    with open(os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"), "rb") as file:
        return file.read()


@lru_cache(maxsize=2)
def encoder(ranks: bytes, split: str = SPLIT) -> tiktoken.Encoding:
    """The tokenizer of a rank file, built once per Python worker."""
    merges = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, ranks.splitlines())}
    return tiktoken.Encoding("byte_bpe_50k", pat_str=split, mergeable_ranks=merges, special_tokens={SPECIAL: len(merges)})


def encode(ranks: bytes, text: str) -> np.ndarray:
    """The text's token ids; special marks count as their token."""
    whole = encoder(ranks)
    # The tokenizer's split fails on a million blanks in a row, so long runs are taken out. All
    # but the last blank are one piece, as that one may belong to the next word.
    parts, start = [], 0
    for run in LONG_BLANKS.finditer(text) if len(text) > LONG_RUN else ():
        end = run.end() if run.end() == len(text) or text.startswith(SPECIAL, run.end()) else run.end() - 1
        parts += [whole.encode_to_numpy(text[start : run.start()], allowed_special="all"),
                  encoder(ranks, r"\s+").encode_to_numpy(text[run.start() : end], allowed_special="all")]
        start = end
    return np.concatenate([*parts, whole.encode_to_numpy(text[start:], allowed_special="all")])


def pieces(docs: DataFrame, ranks: bytes) -> DataFrame:
    """Each document's token ids and an end id, cut at multiples of the sequence length.

    Returns ``doc_id, start, length, ids_crc32, doc_tokens`` per piece.
    """
    shared = docs.sparkSession.sparkContext.broadcast(ranks)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                ids = encode(shared.value, text.as_py() or "").astype("<u4").tobytes() + END_ID.to_bytes(4, "little")
                total = len(ids) // 4
                for start in range(0, total, SEQUENCE_TOKENS):
                    part = ids[4 * start : 4 * (start + SEQUENCE_TOKENS)]
                    rows.append((doc_id, start, len(part) // 4, zlib.crc32(part), total))
            names = ["doc_id", "start", "length", "ids_crc32", "doc_tokens"]
            columns = zip(*rows) if rows else [()] * len(names)
            yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], names)

    return docs.select(F.col("doc_id").cast("bigint"), "text").mapInArrow(
        cut, "doc_id bigint, start bigint, length bigint, ids_crc32 bigint, doc_tokens bigint"
    )


def pack(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Place every token id of every document in a sequence of at most ``SEQUENCE_TOKENS``.

    ``docs`` has ``doc_id`` (integer) and ``text``; other columns are ignored. Returns
    one row per piece: ``doc_id, start`` (the document's ids before it), ``length,
    ids_crc32`` (of the ids as little-endian 32-bit integers), ``doc_tokens`` (with the
    end id), ``sequence_id, offset`` (in the sequence). A NULL or empty text is one end
    id. Repeated rows are packed as often as they occur. An empty table gives no rows.
    """
    cut = staged(pieces(docs, read_ranks(tokenizer_dir)).withColumn(
        "class", F.ceil(F.col("length") / STEP).cast("int")), "pieces")
    histogram = {r["class"]: r["count"] for r in cut.groupBy("class").count().collect()}  # one row per length class
    placed = _ranked(cut, sum(histogram.values())).join(
        F.broadcast(_runs(docs.sparkSession, histogram)), "class"
    ).filter((F.col("rank") >= F.col("first")) & (F.col("rank") < F.col("last")))
    within = F.col("rank") - F.col("first")
    slots = placed.withColumn("sequence_id", F.col("bin") + F.floor(within / F.col("per_bin"))).withColumn(
        "slot", F.col("slot") + within % F.col("per_bin"))
    before = Window.partitionBy("sequence_id").orderBy("slot").rowsBetween(Window.unboundedPreceding, -1)
    return slots.select(
        "doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id",
        F.coalesce(F.sum("length").over(before), F.lit(0)).alias("offset"),
    )


def _ranked(cut: DataFrame, total: int) -> DataFrame:
    """Number the pieces of each length class from 0.

    A class is split into buckets, each numbered on its own and moved up by the
    number of pieces in the buckets before it, so a common length isn't one task.
    """
    buckets = max(64, total // 100_000)
    cut = cut.withColumn("bucket", F.pmod(F.xxhash64("doc_id", "start"), F.lit(buckets)))
    earlier = Window.partitionBy("class").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    sizes = cut.groupBy("class", "bucket").count().select(
        "class", "bucket", F.coalesce(F.sum("count").over(earlier), F.lit(0)).alias("before"))
    own = Window.partitionBy("class", "bucket").orderBy("doc_id", "start", "ids_crc32", "doc_tokens")
    return cut.withColumn("rank", F.row_number().over(own) - 1).join(sizes, ["class", "bucket"]).withColumn(
        "rank", F.col("rank") + F.col("before")).drop("before", "bucket")


def _runs(spark: SparkSession, histogram: dict[int, int]) -> DataFrame:
    """Which ranks of a length class go to which sequences: one row per pattern and class.

    Its size depends on the number of length classes alone, not on the documents.
    """
    rows, bin_id, used = [], 0, dict.fromkeys(histogram, 0)
    for pattern, times in patterns(histogram, SEQUENCE_TOKENS // STEP):
        slot = 0
        for size, count in pattern.items():
            rows.append((size, used[size], used[size] + count * times, count, bin_id, slot))
            used[size] += count * times
            slot += count
        bin_id += times
    return spark.createDataFrame(rows, "class int, first long, last long, per_bin long, bin long, slot long")
