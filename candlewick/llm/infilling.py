"""Fill-in-the-middle texts: a document cut into prefix, middle and suffix at line ends.

A model learns to fill gaps from documents whose middle is moved to the end, behind
marks that tell the parts apart. Cuts fall between lines. One match of a repeated line
pattern keeps the end of every repetition, which gives the number of lines and both cut
offsets at once. All draws come from a hash of the document's id, so reruns agree.
"""

from __future__ import annotations

from array import array

import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
LINES = regex.compile(r"([^\n]*\n|[^\n]+)*")
# Characters that one match covers, up to the next line end: its memory grows with the lines.
STRETCH = 500_000
CUTS = ("n", "first", "second")


def line_ends(text: str) -> array:
    """The offset behind each line of ``text``."""
    ends, start = array("q"), 0
    while start < len(text):
        stop = text.find("\n", start + STRETCH) + 1 or len(text)
        ends.extend(LINES.fullmatch(text, start, stop).ends(1))
        start = stop
    return ends


@F.arrow_udf(StructType([StructField(name, LongType()) for name in CUTS]))
def cuts(texts: pa.Array, a: pa.Array, b: pa.Array) -> pa.Array:
    """Number of lines, and the offsets behind the lines that the draws ``a`` and ``b`` fall on."""
    rows = []
    for text, *draws in zip(texts, a.to_pylist(), b.to_pylist()):
        ends = line_ends(text.as_py())
        few, many = sorted(draw % (len(ends) + 1) for draw in draws)
        rows.append((len(ends), ends[few - 1] if few else 0, ends[many - 1] if many else 0))
    columns = zip(*rows) if rows else [()] * len(CUTS)
    return pa.StructArray.from_arrays([pa.array(c, pa.int64()) for c in columns], list(CUTS))


def _draw(key: Column, i: int) -> Column:
    """The ``i``-th 32-bit number in a hexadecimal key."""
    return F.conv(F.substring(key, 8 * i + 1, 8), 16, 10).cast("bigint")


def fill_in_middle(docs: DataFrame, percent: int = 100, suffix_first: int = 50, seed: int = 7) -> DataFrame:
    """``doc_id, n, form, prefix_chars, middle_chars, output`` for every row of ``docs``.

    ``docs`` has ``doc_id`` and ``text``; other columns are ignored. ``n`` is the number
    of lines. About ``percent`` of the documents are rearranged, of these ``suffix_first``
    percent as ``spm`` (suffix, prefix, middle), the others as ``psm``. The rest stay
    ``plain``, as do empty and NULL texts and those that hold one of the marks; their
    output is the text, their part lengths are NULL. Repeated rows give equal results;
    an empty table gives no rows.
    """
    key = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit(""))), 256)
    rows = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"), key.alias("key"))
    cut = rows.withColumn("cut", cuts("text", _draw(F.col("key"), 0), _draw(F.col("key"), 1)))
    text, first, second = F.col("text"), F.col("cut.first").cast("int"), F.col("cut.second").cast("int")
    marked = F.contains(text, F.lit(PREFIX)) | F.contains(text, F.lit(SUFFIX)) | F.contains(text, F.lit(MIDDLE))
    plain = (text == "") | marked | (_draw(F.col("key"), 2) % 100 >= percent)
    form = F.when(plain, "plain").when(_draw(F.col("key"), 3) % 100 < suffix_first, "spm").otherwise("psm")
    prefix = F.concat(F.lit(PREFIX), F.substring(text, F.lit(1), first))
    middle = F.concat(F.lit(MIDDLE), F.substring(text, first + 1, second - first))
    suffix = F.concat(F.lit(SUFFIX), F.substring(text, second + 1, F.length(text)))
    return cut.withColumn("form", form).select(
        "doc_id", F.col("cut.n").alias("n"), "form",
        F.when(F.col("form") != "plain", F.col("cut.first")).alias("prefix_chars"),
        F.when(F.col("form") != "plain", F.col("cut.second") - F.col("cut.first")).alias("middle_chars"),
        F.when(F.col("form") == "psm", F.concat(prefix, suffix, middle))
        .when(F.col("form") == "spm", F.concat(suffix, prefix, middle)).otherwise(text).alias("output"),
    )


def restored(output: Column, form: Column) -> Column:
    """The document's text, put together again from an output and its form."""
    part = F.split(output, "<[PSM]>", -1)
    return (F.when(form == "plain", output)
            .when(form == "psm", F.concat(part[1], part[3], part[2]))
            .otherwise(F.concat(part[2], part[3], part[1])))
