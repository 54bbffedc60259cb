"""Quote-poller responses: decode into ticks, route rejects, encode as topic messages.

A response is good when its status is 2xx, its body is a JSON object whose
``symbol`` is a JSON string and whose ``price`` is a JSON string holding a
decimal that fits ``decimal(38,18)``. Each tick is stamped with the time the
response arrived (``fetched_at``), so re-running a job gives the same ticks.
A bad response gets the first check it fails as its error code.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from candlewick.functions import json_fields as J
from candlewick.functions.rows import keep_where
from candlewick.session import configure

OK = "ok"
HTTP_ERROR = "http_error"
MALFORMED_JSON = "malformed_json"
BAD_SYMBOL = "bad_symbol"
BAD_PRICE = "bad_price"


def with_decoded(responses: DataFrame) -> DataFrame:
    """Add ``symbol``, ``price`` (decimal), ``event_time`` and ``outcome`` to responses."""
    configure(responses.sparkSession)
    parsed_df = responses.withColumn("_v", J.parse(F.col("body")))
    v = F.col("_v")
    valid, obj = J.is_json(F.col("body"), v), J.is_object(F.col("body"), v)
    symbol = F.when(obj, J.quote_symbol(v))
    price = F.when(obj, J.quote_price(v))
    status_ok = F.coalesce(F.col("status").between(200, 299), F.lit(False))
    outcome: Column = (
        F.when(~status_ok, F.lit(HTTP_ERROR))
        .when(~F.coalesce(valid, F.lit(False)), F.lit(MALFORMED_JSON))
        .when(F.col("symbol").isNull(), F.lit(BAD_SYMBOL))
        .when(F.col("price").isNull(), F.lit(BAD_PRICE))
        .otherwise(F.lit(OK))
    )
    return (
        parsed_df.withColumn("symbol", symbol)
        .withColumn("price", price)
        .withColumn("event_time", F.unix_millis("fetched_at"))
        .withColumn("outcome", outcome)
        .drop("_v")
    )


def decode_quotes(responses: DataFrame) -> DataFrame:
    """Good responses as ticks: ``response_id, symbol, price decimal(38,18), event_time``."""
    decoded = with_decoded(responses).select("response_id", "symbol", "price", "event_time", "outcome")
    return keep_where(decoded, F.col("outcome") == OK).drop("outcome")


def received_quotes(responses: DataFrame) -> DataFrame:
    """Good responses with the time they arrived: ``response_id, symbol, fetched_at``."""
    decoded = with_decoded(responses).select("response_id", "symbol", "fetched_at", "outcome")
    return keep_where(decoded, F.col("outcome") == OK).drop("outcome")


def unanswered(quotes: DataFrame, messages: DataFrame, wait_minutes: int = 5, lateness: str = "1 minute") -> DataFrame:
    """Quotes after which no message of their symbol came: ``response_id, symbol, fetched_at``.

    ``quotes`` has these columns, ``messages`` has ``symbol`` and ``timestamp``. A message
    answers a quote if it comes from ``fetched_at`` to ``wait_minutes`` (1 at least) later,
    both included. Works on tables and on streams; a stream lists a quote once both inputs
    have passed the end of its wait, by ``lateness`` and two minutes more.

    Messages are first reduced to the first and last time of each minute. A minute is no
    longer than the wait, so these two tell whether any message fell into it, and a busy
    symbol costs the join one row a minute.

    Time is cut into stretches as long as a quote looks ahead. Minutes join the quotes of
    their own stretch and of the one before, so a quote meets a few minutes only, however
    long its symbol's history is.
    """
    minutes = messages.withWatermark("timestamp", lateness).groupBy(
        F.window("timestamp", "1 minute").alias("minute"), F.col("symbol").alias("heard")
    ).agg(F.min("timestamp").alias("first"), F.max("timestamp").alias("last"))
    minutes = minutes.select("heard", "first", "last", F.window_time("minute").alias("minute_end"))

    def stretch(time: str) -> Column:
        return F.floor(F.unix_seconds(time) / (60 * (wait_minutes + 1)))

    minutes = minutes.withColumn("near", F.explode(F.array(stretch("minute_end") - 1, stretch("minute_end"))))
    # Plain intervals: from these a stream tells how long to keep a row.
    end, last_end = (F.col("fetched_at") + F.expr(f"INTERVAL {n} MINUTES") for n in (wait_minutes, wait_minutes + 1))
    within = (F.col("minute_end") >= F.col("fetched_at")) & (F.col("minute_end") <= last_end)
    same = (F.col("symbol") == F.col("heard")) & (F.col("stretch") == F.col("near"))
    answers = same & within & (F.col("last") >= F.col("fetched_at")) & (F.col("first") <= end)
    asked = quotes.withWatermark("fetched_at", lateness).withColumn("stretch", stretch("fetched_at"))
    joined = asked.join(minutes, answers, "left")
    return joined.filter(F.col("heard").isNull()).select("response_id", "symbol", "fetched_at")


def quote_rejects(responses: DataFrame) -> DataFrame:
    """Bad responses with the first failing check: ``response_id, error``."""
    decoded = with_decoded(responses).select("response_id", F.col("outcome").alias("error"))
    return keep_where(decoded, F.col("error") != OK)


def split_quotes(responses: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Both routes of one decoding: ``(ticks, rejects)``."""
    return decode_quotes(responses), quote_rejects(responses)


def message_value(symbol: Column, price: Column, event_time: Column) -> Column:
    """Compact JSON ``{"symbol":…,"price":…,"eventTime":…}`` with a numeric price."""
    return F.to_json(
        F.struct(symbol.alias("symbol"), price.alias("price"), event_time.alias("eventTime"))
    )


def encode_messages(ticks: DataFrame, as_bytes: bool = False) -> DataFrame:
    """Ticks as keyed topic messages: key is the symbol, value compact JSON.

    With ``as_bytes`` both are UTF-8 binary, as the Kafka sink expects.
    """
    key = F.col("symbol")
    value = message_value(F.col("symbol"), F.col("price"), F.col("event_time"))
    if as_bytes:
        key, value = key.cast("binary"), value.cast("binary")
    extra = [c for c in ("response_id",) if c in ticks.columns]
    return ticks.select(*extra, key.alias("key"), value.alias("value"))


def error_hourly(responses: DataFrame) -> DataFrame:
    """Responses per requested symbol, UTC hour and outcome (``ok`` or the error code)."""
    return (
        with_decoded(responses)
        .groupBy(
            "requested_symbol",
            F.date_trunc("hour", "fetched_at").alias("hour"),
            "outcome",
        )
        .agg(F.count(F.lit(1)).alias("responses"))
    )


def symbol_mismatch(responses: DataFrame) -> DataFrame:
    """Good responses naming another symbol than the one requested (exact comparison)."""
    decoded = with_decoded(responses).select(
        "response_id", "requested_symbol", "symbol", "fetched_at", "outcome"
    )
    mismatch = (F.col("outcome") == OK) & (F.col("symbol") != F.col("requested_symbol"))
    return keep_where(decoded, mismatch).drop("outcome")


def quote_ticks_for_candles(ticks: DataFrame) -> DataFrame:
    """Decoded quote ticks with an event timestamp, ready for :func:`candles.ohlc`."""
    return ticks.withColumn("event_timestamp", F.timestamp_millis("event_time"))


def latency_hourly(responses: DataFrame, requests: DataFrame) -> DataFrame:
    """Polls and exact latency percentiles in milliseconds per requested symbol and UTC hour.

    Polls without a response or without a logged request are left out. A percentile
    is the smallest latency that at least so many percent of the polls don't exceed.
    Polls are first counted per latency, so that a busy symbol's hour is a few
    thousand rows at most however often it was polled.
    """
    answered = responses.filter(F.col("status").isNotNull()).select("response_id", "requested_symbol", "fetched_at")
    latency = F.unix_millis("fetched_at") - F.unix_millis("sent_at")
    key = ["requested_symbol", "hour"]
    counts = (
        answered.join(requests.select("response_id", "sent_at"), "response_id")
        .groupBy("requested_symbol", F.date_trunc("hour", "fetched_at").alias("hour"), latency.alias("ms"))
        .agg(F.count(F.lit(1)).alias("n"))
    )
    group = Window.partitionBy(*key)
    ranked = counts.withColumn("upto", F.sum("n").over(group.orderBy("ms"))).withColumn("polls", F.sum("n").over(group))

    def percentile(p: int) -> Column:
        return F.min(F.when(100 * F.col("upto") >= p * F.col("polls"), F.col("ms"))).alias(f"p{p}_ms")

    return ranked.groupBy(*key).agg(F.max("polls").alias("polls"), *map(percentile, (50, 95, 99)))


def with_latest_tick(quotes: DataFrame, ticks: DataFrame, stage) -> DataFrame:
    """Each decoded quote with the symbol's latest tick at that moment, and how far the two prices drift apart.

    Of ticks with equal times the highest price counts. Quotes before the symbol's first
    tick have none. The search runs within (symbol, hour); what earlier hours hold comes
    from one row per hour, so no window spans a symbol's ticks. ``stage`` writes the
    joined rows once, as two branches read them.
    """
    tick = F.struct("event_time", "price")
    none = F.lit(None)
    rows = quotes.select(
        "response_id", "symbol", "event_time", F.col("price").alias("quote_price"),
        none.cast("struct<event_time:bigint,price:double>").alias("tick"),
    ).unionByName(ticks.select(
        none.cast("bigint").alias("response_id"), "symbol", "event_time",
        none.cast("decimal(38,18)").alias("quote_price"), tick.alias("tick"),
    ))
    rows = stage(rows.withColumn("hour", F.floor(F.col("event_time") / 3_600_000)), "quotes-and-ticks")
    earlier = Window.partitionBy("symbol").orderBy("hour").rowsBetween(Window.unboundedPreceding, -1)
    hours = rows.groupBy("symbol", "hour").agg(F.max("tick").alias("last")).select(
        "symbol", "hour", F.max("last").over(earlier).alias("carried"))
    so_far = Window.partitionBy("symbol", "hour").orderBy("event_time").rangeBetween(Window.unboundedPreceding, 0)
    found = rows.withColumn("seen", F.max("tick").over(so_far)).filter(F.col("tick").isNull()).join(hours, ["symbol", "hour"])
    found = found.withColumn("tick", F.coalesce("seen", "carried"))
    quoted = F.col("quote_price").cast("double")
    return found.select(
        "response_id", "symbol", "event_time", "quote_price",
        F.col("tick.price").alias("tick_price"),
        (F.col("event_time") - F.col("tick.event_time")).alias("age_ms"),
        F.when(quoted != 0, F.col("tick.price") / quoted - 1).alias("drift"),
    )
