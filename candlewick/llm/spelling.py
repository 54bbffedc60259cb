"""Spelling variants: words one edit apart, each led to the most common form.

Two words one edit apart have nearly the same letters: their vectors of letter counts
are at a squared distance of 1 or 2. The words are dealt to blocks by their length and
by how many letters they have of each of ``GROUPS`` groups. One edit changes these
numbers by one at most, so a block has to be compared with itself and its neighbours
only. One matrix product gives all distances between two blocks; the few pairs at
2 or less are then checked letter by letter.
"""

from __future__ import annotations

import re
import zlib
from collections import Counter
from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from candlewick.sources.lake import staged

RUNS = re.compile("[A-Za-zÀ-ÿ]+")
LEAST_LETTERS, LEAST_COUNT = 5, 3
# A run loses a letter if this number divides its hash.
DAMAGE = 97
# Different words that a task counts before it hands on its counts.
HELD_WORDS = 500_000
# Letters by how common they are, dealt in turn to the groups.
LETTERS = "etaoinshrdlucmfwypvbgkjqxz" + "".join(map(chr, range(0xC0, 0x100)))
GROUPS = [LETTERS[i::4] for i in range(4)]
# Letters in a part of a block, its rows that are multiplied at once, and letters that are checked at once.
BLOCK_LETTERS, ROWS, CHECKED_LETTERS = 65_536, 512, 4_000_000


def _add_runs(counts: Counter, doc_id: int, text: str, damage: int | None) -> None:
    """Count a text's runs of letters; with ``damage``, one letter is dropped from some."""
    start = zlib.crc32(b"%d:" % doc_id)
    for run, n in Counter(RUNS.findall(text)).items():
        if len(run) < LEAST_LETTERS:
            continue
        word = run.encode().lower()  # bytes: only A-Z change
        if damage and (h := zlib.crc32(word, start)) % damage == 0:
            at = h % len(run)
            word = word.decode()
            word = (word[:at] + word[at + 1 :]).encode()
        counts[word] += n


def word_counts(docs: DataFrame, damage: int | None = None) -> DataFrame:
    """``word, n`` of the words with ``LEAST_LETTERS`` and ``LEAST_COUNT`` or more in all of ``docs``.

    Words are runs of Latin letters with A-Z in lower case. With ``damage`` one letter is
    left out of about one in so many of them, to measure how well variants are found.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: Counter = Counter()

        def held() -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array(list(counts), pa.binary()).cast(pa.string()), pa.array(list(counts.values()), pa.int64())], ["word", "n"])

        for batch in batches:
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                _add_runs(counts, doc_id, text.as_py(), damage)
                if len(counts) > HELD_WORDS:
                    yield held()
                    counts.clear()
        yield held()

    texts = docs.select(F.coalesce(F.col("doc_id").cast("bigint"), F.lit(0)), F.coalesce("text", F.lit("")))
    total = texts.mapInArrow(count, "word string, n bigint").groupBy("word").agg(F.sum("n").alias("n"))
    return total.filter((F.col("n") >= LEAST_COUNT) & (F.length("word") >= LEAST_LETTERS))


def _letter_counts(words: list[bytes]) -> np.ndarray:
    """One row per word: letters by the last five bits of their code, which tell a to z apart."""
    lengths = np.fromiter(map(len, words), np.int64, len(words))
    cells = np.repeat(np.arange(len(words)) * 32, lengths) + (np.frombuffer(b"".join(words), np.uint8) & 31)
    return np.bincount(cells, minlength=32 * len(words)).reshape(-1, 32).astype(np.float32)


def _agreeing(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """How many letters of each row agree before the first that doesn't."""
    return np.logical_and.accumulate(a == b, axis=1).sum(axis=1)


def one_edit_apart(a: list[bytes], b: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Positions of the pairs of ``a`` and ``b`` (Latin-1) that differ by one letter inserted, deleted or replaced.

    Lengths in ``a`` and ``b`` must differ by one at most, as in neighbouring blocks.
    """
    nothing = np.empty(0, np.int64)
    if not a or not b:
        return nothing, nothing
    x, y = _letter_counts(a), _letter_counts(b)
    own, others = (x * x).sum(axis=1)[:, None], (y * y).sum(axis=1)
    width = max(map(len, a + b))
    step = max(1, CHECKED_LETTERS // width)
    longest = [np.fromiter(map(len, words), np.int64, len(words)) for words in (a, b)]
    starts, ends = ([np.array(words, f"S{width}").view(np.uint8).reshape(-1, width) for words in pair]
                    for pair in ((a, b), ([w[::-1] for w in a], [w[::-1] for w in b])))
    rows, columns = [nothing], [nothing]
    for i in range(0, len(a), ROWS):
        part = slice(i, i + ROWS)
        near = np.nonzero(own[part] + others - 2 * (x[part] @ y.T) <= 2)
        for k in range(0, len(near[0]), step):
            r, c = near[0][k : k + step] + i, near[1][k : k + step]
            # One edit leaves all letters but one in place, counted from both ends.
            same = _agreeing(starts[0][r], starts[1][c])
            kept = same + _agreeing(ends[0][r], ends[1][c]) >= np.maximum(longest[0][r], longest[1][c]) - 1
            kept &= same < width  # the same word
            rows.append(r[kept])
            columns.append(c[kept])
    return np.concatenate(rows), np.concatenate(columns)


def _compare_blocks(tile: pa.Table) -> pa.Table:
    """Each word of two blocks with the words of the other block that are one edit away, and their counts."""
    hosts = tile.column("host").to_numpy(zero_copy_only=False)
    words, counts, home = tile.column("word").to_numpy(), tile.column("n").to_numpy(), tile.column("home").to_numpy(zero_copy_only=False)
    letters = [w.encode("latin-1") for w in words]
    mine, theirs = np.flatnonzero(hosts), np.flatnonzero(~hosts)
    r, c = one_edit_apart([letters[i] for i in mine], [letters[i] for i in theirs])
    r, c = mine[r], theirs[c]
    # Words of one block come both ways round; the others meet once.
    back = ~home[c]
    a, b = np.concatenate([r, c[back]]), np.concatenate([c, r[back]])
    return pa.table({"word": pa.array(words[a], pa.string()), "near": pa.array(words[b], pa.string()), "near_n": counts[b]})


def _neighbours() -> list[tuple[int, ...]]:
    """Half of the changes that one edit makes to the numbers of letters per group, and no change."""
    n = range(len(GROUPS))
    inserted = [tuple(int(g == i) for g in n) for i in n]
    replaced = [tuple((g == i) - (g == j) for g in n) for i, j in combinations(n, 2)]
    return [(0,) * len(GROUPS), *inserted, *replaced]


def near_words(words: DataFrame) -> DataFrame:
    """``word, near, near_n``: the pairs of ``words`` (``word, n``) one edit apart, both ways round."""
    per_group = [F.length("word") - F.length(F.translate("word", group, "")) for group in GROUPS]

    def block(change: tuple[int, ...]) -> Column:
        return F.concat_ws(",", *[(F.col(f"g{i}") - c).cast("string") for i, c in enumerate(change)])

    grouped = words.select("word", "n", *[g.alias(f"g{i}") for i, g in enumerate(per_group)])
    visits = F.explode(F.array(*[F.struct(block(c).alias("block"), F.lit(not any(c)).alias("home")) for c in _neighbours()]))
    letters = sum((F.col(f"g{i}") for i in range(len(GROUPS))), F.lit(0))
    # The blocks and their sizes are few, however many words there are.
    blocks = staged(grouped.groupBy(*[f"g{i}" for i in range(len(GROUPS))]).agg(F.sum(letters).alias("letters")), "blocks")
    sizes = blocks.select(visits.alias("visit"), "letters").select("visit.*", "letters").groupBy("block").agg(
        F.ceil(F.sum(F.when(F.col("home"), F.col("letters"))) / BLOCK_LETTERS).cast("int").alias("host_parts"),
        F.ceil(F.sum("letters") / BLOCK_LETTERS).cast("int").alias("guest_parts")).filter("host_parts IS NOT NULL")

    def part(n: str) -> Column:
        return F.array(F.pmod(F.xxhash64("word"), F.col(n)).cast("int"))

    def every(n: str) -> Column:
        return F.sequence(F.lit(0), F.col(n) - 1)

    guests = grouped.select("word", "n", visits.alias("visit")).select("word", "n", "visit.*").join(sizes, "block")
    guests = guests.withColumn("host", F.lit(False)).withColumn("i", F.explode(every("host_parts"))).withColumn("j", F.explode(part("guest_parts")))
    hosts = grouped.select("word", "n", block((0,) * len(GROUPS)).alias("block"), F.lit(True).alias("home")).join(sizes, "block")
    hosts = hosts.withColumn("host", F.lit(True)).withColumn("i", F.explode(part("host_parts"))).withColumn("j", F.explode(every("guest_parts")))
    return hosts.unionByName(guests).drop("host_parts", "guest_parts").groupBy("block", "i", "j").applyInArrow(
        _compare_blocks, "word string, near string, near_n bigint")


def _roots(forms: DataFrame) -> DataFrame:
    """``word, root`` for the rows of ``forms`` (``word, form``), following forms to the last.

    Each round doubles the steps taken. A form is at least twice as common as its word,
    so no path is longer than the logarithm of the largest count.
    """
    roots = staged(forms.withColumnRenamed("form", "root"), "roots")
    while True:
        beyond = roots.select(F.col("word").alias("root"), F.col("root").alias("beyond"))
        if roots.join(beyond, "root", "left_semi").isEmpty():
            return roots
        roots = staged(roots.join(beyond, "root", "left").select("word", F.coalesce("beyond", "root").alias("root")), "roots")


def variants(words: DataFrame) -> DataFrame:
    """``word, form, root, n, n_near, form_n`` for every row of ``words`` (``word, n``).

    ``n_near`` counts the words one edit away. The most common of them, by ties the first
    in code-point order, is the word's ``form`` if it is at least twice as common. The
    ``root`` is where the forms lead in the end; a word without a form is its own root.
    """
    words = staged(words.select("word", "n"), "words")
    best = near_words(words).groupBy("word").agg(
        F.count("*").alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("less"), "near")).alias("best"))
    common = -F.col("best.less") >= 2 * F.col("n")
    found = staged(words.join(best, "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"),
        F.when(common, F.col("best.near")).alias("form"), F.when(common, -F.col("best.less")).alias("form_n")), "variants")
    roots = _roots(found.filter("form IS NOT NULL").select("word", "form"))
    return found.join(roots, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")


def spelling_variants(docs: DataFrame, damage: int | None = None) -> DataFrame:
    """The ``variants`` among the words of ``docs`` (``doc_id, text``); see ``word_counts``.

    NULL and empty texts have no words; repeated rows count as often as they occur. Other
    columns are ignored. An empty table gives no rows.
    """
    return variants(word_counts(docs, damage))
