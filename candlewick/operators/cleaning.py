"""Message cleaning: topic messages to typed ticks, and the reasons for dropping.

The cleaning rule, shared by every batch and streaming job:

* the value is read as UTF-8 text and must be a JSON object;
* ``symbol`` is a JSON string kept exactly (case, spaces, empty, Unicode), or a
  JSON number as its text;
* ``price`` is a JSON number, or a string holding a decimal number or NaN;
* ``eventTime`` is a JSON integer, or a string of digits whose fraction is cut
  off; it must lie in the years 1 to 9999 as epoch milliseconds (seconds are not
  converted);
* keys are case-sensitive and a repeated key keeps its last value;
* zero, negative and NaN prices pass. Nothing is deduplicated.

All functions work on batch and streaming DataFrames alike.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from candlewick.functions import json_fields as J
from candlewick.functions.rows import keep_where
from candlewick.session import configure

KEPT = "kept"
NOT_JSON = "not_json"
NO_SYMBOL = "no_symbol"
BAD_PRICE = "bad_price"
BAD_TIME = "bad_time"

def value_text(df: DataFrame) -> Column:
    """The message value as UTF-8 text; invalid byte sequences become U+FFFD."""
    value = df["value"]
    if dict(df.dtypes)["value"] == "binary":
        return F.make_valid_utf8(value.cast("string"))
    return value


def with_message_fields(df: DataFrame) -> DataFrame:
    """Add ``_text``, ``_obj``, ``symbol``, ``price`` and ``event_time`` (NULL when unreadable).

    Every value that later steps name more than once is a column of its own, so Spark
    works it out once a message. Only messages that are not in the compact form are parsed.
    """
    configure(df.sparkSession)
    obj, compact = F.col("_obj"), F.col("_compact")
    texts = df.withColumn("_text", value_text(df)).withColumn("_compact", J.is_compact_message(F.col("_text")))
    parsed = texts.withColumn("_v", F.when(~compact, J.parse(F.col("_text"))))
    fields = parsed.withColumn("_obj", compact | J.is_object(F.col("_text"), F.col("_v"))).withColumns(
        {f"_{name}": F.when(obj, J.field(F.col("_v"), name)) for name in ("symbol", "price", "eventTime")})
    typed = fields.withColumns({f"{c}_type": J.json_type(F.col(c)) for c in ("_symbol", "_price", "_eventTime")})
    contents = typed.withColumns({f"{c}_text": J.string_content(F.col(c), F.col(f"{c}_type")) for c in ("_price", "_eventTime")})
    parsed_fields = {
        "symbol": J.message_symbol(F.col("_symbol"), F.col("_symbol_type")),
        "price": J.message_price(F.col("_price"), F.col("_price_type"), F.col("_price_text")),
        "event_time": J.message_event_time(F.col("_eventTime"), F.col("_eventTime_type"), F.col("_eventTime_text")),
    }
    read = contents.withColumns(
        {name: F.when(compact, cut).otherwise(parsed_fields[name]) for name, cut in J.compact_fields(F.col("_text")).items()})
    in_range = F.when(J.in_timestamp_range(F.col("event_time")), F.col("event_time"))
    return read.withColumn("event_time", in_range).select(*df.columns, "_text", "_obj", "symbol", "price", "event_time")


def outcome_column() -> Column:
    """``kept`` for a clean tick, otherwise the first reason the message fails."""
    return (
        F.when(~F.col("_obj"), F.lit(NOT_JSON))
        .when(F.col("symbol").isNull(), F.lit(NO_SYMBOL))
        .when(F.col("price").isNull(), F.lit(BAD_PRICE))
        .when(F.col("event_time").isNull(), F.lit(BAD_TIME))
        .otherwise(F.lit(KEPT))
    )


def clean_ticks(messages: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Parse and clean messages into ``symbol, price, event_time, event_timestamp``.

    ``keep`` names input columns to carry along (such as ``partition`` and
    ``offset``), placed before the tick columns. Unreadable messages are dropped.
    """
    fields = with_message_fields(messages).select(*keep, "symbol", "price", "event_time")
    readable = F.col("symbol").isNotNull() & F.col("price").isNotNull() & F.col("event_time").isNotNull()
    return keep_where(fields, readable).select(
        *keep,
        "symbol",
        "price",
        "event_time",
        F.timestamp_millis("event_time").alias("event_timestamp"),
    )


def classify_messages(messages: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Every message with its ``outcome``: kept, or the reason it is dropped."""
    return with_message_fields(messages).select(*keep, outcome_column().alias("outcome"))


def quarantine(messages: DataFrame) -> DataFrame:
    """Messages the cleaning rule drops: ``partition, offset, value, reason``."""
    fields = with_message_fields(messages).withColumn("reason", outcome_column())
    dropped = fields.select("partition", "offset", F.col("_text").alias("value"), "reason")
    return keep_where(dropped, F.col("reason") != KEPT)


def extract_fields(messages: DataFrame) -> DataFrame:
    """The raw texts of ``symbol``, ``price`` and ``eventTime``, before any typing.

    A string gives its content, a number its text; a missing field or JSON null
    gives NULL, and a value that is not a JSON object gives NULL in all three.
    """
    configure(messages.sparkSession)
    text = value_text(messages)
    df = messages.select("partition", "offset", text.alias("_text")).withColumn(
        "_v", J.parse(F.col("_text"))
    )
    obj = J.is_object(F.col("_text"), F.col("_v"))
    return df.select(
        "partition",
        "offset",
        F.when(obj, J.as_text(F.col("_v"), "symbol")).alias("symbol"),
        F.when(obj, J.as_text(F.col("_v"), "price")).alias("price"),
        F.when(obj, J.as_text(F.col("_v"), "eventTime")).alias("event_time"),
    )
