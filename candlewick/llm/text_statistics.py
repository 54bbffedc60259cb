"""Statistics of whole texts as Spark SQL expressions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from candlewick.functions.rows import keep_where

# ASCII white space splits words; nothing else does.
BLANKS = " \t\n\u000b\f\r"
BLANK_RUN = r"[\x20\x09-\x0D]+"
STATISTICS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_capitals"]


def word_count(text: Column) -> Column:
    """The number of words of a text; 0 for NULL."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("bigint")


def _characters(text: Column, others: str) -> Column:
    """How many characters of a text remain without those that match ``others``."""
    return F.length(F.regexp_replace(text, others, "")).cast("bigint")


def with_statistics(docs: DataFrame) -> DataFrame:
    """Add ``STATISTICS`` to documents; a NULL text counts as empty.

    ``word_chars`` are the characters in words, ``n_symbols`` those of ``#*$%&|<>``,
    ``n_capitals`` ASCII capitals. ``n_dup_lines`` are lines with a word that equal an
    earlier line. ``n_repeat_words`` are words inside a run of three words that the
    text holds at least twice. Columns of these names are replaced, in any case of letters;
    others keep their name and value, whatever it is.
    """
    # Working columns have longer names than any column of the documents, so they clash with none.
    words_, lines_, runs_, sorted_, at_ = ("_" * max(map(len, docs.columns)) + name for name in ("words", "lines", "runs", "sorted", "at"))
    text = F.coalesce("text", F.lit(""))
    trimmed = F.btrim(text, F.lit(BLANKS))
    lines = F.filter(F.split(text, "\n"), lambda line: F.btrim(line, F.lit(BLANKS)) != "")
    own = docs.select(
        *[F.col(c) for c in docs.columns if c.lower() not in STATISTICS],
        F.when(trimmed != "", F.split(trimmed, BLANK_RUN)).otherwise(F.array().cast("array<string>")).alias(words_),
        lines.alias(lines_),
        _characters(text, r"[^#*$%&|<>]+").alias("n_symbols"),
        _characters(text, r"[^A-Z]+").alias("n_capitals"),
    )
    words = F.col(words_)
    runs = F.transform(
        F.slice(words, F.lit(1), F.greatest(F.size(words) - 2, F.lit(0))),
        lambda word, i: F.xxhash64(word, F.get(words, i + 1), F.get(words, i + 2)),
    )
    own = own.select(
        "*", F.size(words).cast("bigint").alias("n_words"),
        F.length(F.array_join(words, "")).cast("bigint").alias("word_chars"),
        (F.size(lines_) - F.size(F.array_distinct(lines_))).cast("bigint").alias("n_dup_lines"),
        runs.alias(runs_),
    )
    # Runs in hash order, with their positions; only texts that repeat one are sorted.
    repeats = F.size(F.array_distinct(runs_)) < F.size(runs_)
    own = own.select("*", F.when(repeats, F.sort_array(F.transform(
        runs_, lambda run, i: F.struct(run.alias("run"), i.alias("at"))))).alias(sorted_))
    ordered = F.col(sorted_)
    repeated = F.filter(ordered, lambda x, i: x["run"].eqNullSafe(F.get(ordered, i - 1)["run"])
                        | x["run"].eqNullSafe(F.get(ordered, i + 1)["run"]))
    own = own.select("*", F.sort_array(F.transform(repeated, lambda x: x["at"])).alias(at_))
    at = F.col(at_)
    covered = F.aggregate(at, F.struct(F.lit(0).alias("n"), F.lit(-3).alias("last")), lambda s, x: F.struct(
        (s["n"] + F.least(F.lit(3), x - s["last"])).alias("n"), x.alias("last")))["n"]
    own = own.withColumn("n_repeat_words", F.coalesce(covered, F.lit(0)).cast("bigint"))
    # A later filter on a statistic must not be pushed down here, where it would compute it again.
    return keep_where(own.drop(words_, lines_, runs_, sorted_, at_), F.lit(True))
