"""DuckDB SQL that states what the batch queries and jobs return.

Each statement reads the landed tables registered as views under their own
names (``tick_messages``, ``quote_responses``, ``price_ticks``, ``candle_log``)
and is used by the tests to check the Spark queries row for row. Timestamps
come out as naive UTC values, so the SQL does not depend on the DuckDB session's
time zone. NaN is tested through its text, because DuckDB folds ``isnan`` to
false when a Parquet column's statistics hold no NaN. The cleaning rule is spelled out once, as a chain of CTEs, and shared
by every statement that starts from clean ticks.
"""

from __future__ import annotations

# Typed ticks of tick_messages under the cleaning rule: JSON objects only, the
# last value of a repeated key, strict types per field, times in years 1-9999.
_CLEAN_TICKS_TEMPLATE = r"""
_msg AS (
  SELECT row_number() OVER () AS _rid, *, {text} AS _text FROM {source}
),
_obj AS (
  SELECT _rid, _text::JSON AS _j FROM _msg
  WHERE _text IS NOT NULL AND json_valid(_text) AND json_type(_text::JSON) = 'OBJECT'
),
_kv AS (
  SELECT o._rid, e.key AS k, e.value AS v, e.type AS t,
         row_number() OVER (PARTITION BY o._rid, e.key ORDER BY e.id DESC) AS _r
  FROM _obj o, json_each(o._j) e
  WHERE e.key IN ('symbol', 'price', 'eventTime')
),
_f AS (
  SELECT _rid,
    max(CASE WHEN k = 'symbol' THEN t END) AS st, max(CASE WHEN k = 'symbol' THEN v::VARCHAR END) AS sv,
    max(CASE WHEN k = 'price' THEN t END) AS pt, max(CASE WHEN k = 'price' THEN v::VARCHAR END) AS pv,
    max(CASE WHEN k = 'eventTime' THEN t END) AS et, max(CASE WHEN k = 'eventTime' THEN v::VARCHAR END) AS ev
  FROM _kv WHERE _r = 1 GROUP BY _rid
),
_typed AS (
  SELECT o._rid,
    CASE WHEN st = 'VARCHAR' THEN json_extract_string(sv::JSON, '$')
         WHEN st IN ('UBIGINT', 'BIGINT', 'HUGEINT') THEN sv END AS symbol,
    CASE WHEN pt IN ('UBIGINT', 'BIGINT', 'HUGEINT', 'DOUBLE') THEN TRY_CAST(pv AS DOUBLE)
         WHEN pt = 'VARCHAR' AND (regexp_full_match(json_extract_string(pv::JSON, '$'), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?')
                                  OR json_extract_string(pv::JSON, '$') = 'NaN')
           THEN TRY_CAST(json_extract_string(pv::JSON, '$') AS DOUBLE) END AS price,
    CASE WHEN et IN ('UBIGINT', 'BIGINT') THEN TRY_CAST(ev AS BIGINT)
         WHEN et = 'VARCHAR' AND regexp_full_match(json_extract_string(ev::JSON, '$'), '[0-9]+(\.[0-9]*)?')
           THEN TRY_CAST(regexp_extract(json_extract_string(ev::JSON, '$'), '^([0-9]+)', 1) AS BIGINT) END AS et0
  FROM _obj o LEFT JOIN _f USING (_rid)
),
_outcome AS (
  SELECT m.*, t.symbol, t.price,
    CASE WHEN t.et0 BETWEEN -62135596800000 AND 253402300799999 THEN t.et0 END AS event_time,
    CASE WHEN t._rid IS NULL THEN 'not_json'
         WHEN t.symbol IS NULL THEN 'no_symbol'
         WHEN t.price IS NULL THEN 'bad_price'
         WHEN NOT coalesce(t.et0 BETWEEN -62135596800000 AND 253402300799999, false) THEN 'bad_time'
         ELSE 'kept' END AS outcome
  FROM _msg m LEFT JOIN _typed t USING (_rid)
),
clean AS (
  SELECT *, make_timestamp(event_time * 1000) AS event_timestamp FROM _outcome WHERE outcome = 'kept'
)
"""

CLEAN_TICKS_CTE = _CLEAN_TICKS_TEMPLATE.format(text="try(decode(value))", source="tick_messages")
# The same rule over the raw archive, whose values are already text.
CLEAN_RAW_ARCHIVE_CTE = _CLEAN_TICKS_TEMPLATE.format(text="value", source="raw_archive")

# Final candles of candle_log: the largest trade_count per (symbol, window_start).
FINAL_CANDLES_CTE = r"""
_ranked AS (
  SELECT window_start AT TIME ZONE 'UTC' AS window_start, window_end AT TIME ZONE 'UTC' AS window_end,
         symbol, open_price, high_price, low_price, close_price, trade_count,
         row_number() OVER (PARTITION BY symbol, window_start
           ORDER BY trade_count DESC, window_end DESC, open_price DESC, high_price DESC,
                    low_price DESC, close_price DESC) AS _r
  FROM candle_log
),
final AS (
  SELECT window_start, window_end, symbol, open_price, high_price, low_price, close_price, trade_count
  FROM _ranked WHERE _r = 1
)
"""

# Serving-table ticks with naive UTC timestamps.
TICKS_CTE = r"""
ticks AS (
  SELECT event_time, event_timestamp AT TIME ZONE 'UTC' AS event_timestamp, symbol, price FROM price_ticks
)
"""

# Good quote responses, or the first failing check, per response.
QUOTE_OUTCOME_CTE = r"""
_q AS (
  SELECT *,
    CASE WHEN body IS NOT NULL AND json_valid(body) THEN body::JSON END AS _j
  FROM quote_responses
),
_qf AS (
  SELECT *,
    CASE WHEN json_type(_j) = 'OBJECT' AND json_type(_j, '$.symbol') = 'VARCHAR'
         THEN json_extract_string(_j, '$.symbol') END AS symbol,
    CASE WHEN json_type(_j) = 'OBJECT' AND json_type(_j, '$.price') = 'VARCHAR'
          AND regexp_full_match(json_extract_string(_j, '$.price'), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)')
         THEN TRY_CAST(json_extract_string(_j, '$.price') AS DECIMAL(38, 18)) END AS price
  FROM _q
),
quotes AS (
  SELECT response_id, requested_symbol, symbol, price, fetched_at AT TIME ZONE 'UTC' AS fetched_at,
    epoch_us(fetched_at) // 1000 AS event_time,
    CASE WHEN status IS NULL OR status NOT BETWEEN 200 AND 299 THEN 'http_error'
         WHEN _j IS NULL THEN 'malformed_json'
         WHEN symbol IS NULL THEN 'bad_symbol'
         WHEN price IS NULL THEN 'bad_price'
         ELSE 'ok' END AS outcome
  FROM _qf
)
"""


def _with(*ctes: str) -> str:
    return "WITH " + ",\n".join(c.strip() for c in ctes) + "\n"


def _ohlc(source: str, size: str, order: str = "event_time", time: str = "event_timestamp") -> str:
    # Open and close by (order, price); NaN ranks above every number in both engines.
    return f"""
SELECT symbol,
  arg_min(price, ({order}, price)) AS open_price, max(price) AS high_price, min(price) AS low_price,
  arg_max(price, ({order}, price)) AS close_price, count(*) AS trade_count,
  time_bucket(INTERVAL '{size}', {time}, TIMESTAMP '1970-01-01') AS window_start,
  time_bucket(INTERVAL '{size}', {time}, TIMESTAMP '1970-01-01') + INTERVAL '{size}' AS window_end
FROM {source}
GROUP BY symbol, time_bucket(INTERVAL '{size}', {time}, TIMESTAMP '1970-01-01')
"""


CLEAN_TICK_MESSAGES_SQL = _with(CLEAN_TICKS_CTE) + """
SELECT symbol, price, event_time, event_timestamp FROM clean
"""

MESSAGE_QUARANTINE_SQL = _with(CLEAN_TICKS_CTE) + """
SELECT "partition", "offset", _text AS value, outcome AS reason FROM _outcome WHERE outcome <> 'kept'
"""

OHLC_CANDLES_1M_SQL = _with(CLEAN_TICKS_CTE) + _ohlc("clean", "1 minute")
OHLC_CANDLES_1H_SQL = _with(CLEAN_TICKS_CTE) + _ohlc("clean", "1 hour")
OHLC_CANDLES_1D_SQL = _with(TICKS_CTE) + _ohlc("ticks", "1 day", order="event_timestamp")

CONFORM_CANDLE_TABLE_SQL = _with(CLEAN_TICKS_CTE) + f"""
SELECT window_start, window_end, symbol, open_price, high_price, low_price, close_price, trade_count
FROM ({_ohlc("clean", "1 minute")}) c
"""

OHLC_SLIDING_5M_SQL = _with(CLEAN_TICKS_CTE) + """
, _slid AS (
  SELECT c.*, time_bucket(INTERVAL '1 minute', event_timestamp, TIMESTAMP '1970-01-01') - INTERVAL (k) MINUTE AS window_start
  FROM clean c, range(0, 5) r(k)
)
SELECT symbol, window_start, window_start + INTERVAL '5 minutes' AS window_end,
  arg_min(price, (event_time, price)) AS open_price, max(price) AS high_price, min(price) AS low_price,
  arg_max(price, (event_time, price)) AS close_price, count(*) AS trade_count
FROM _slid GROUP BY symbol, window_start
"""

OHLC_QUOTE_TICKS_1M_SQL = _with(QUOTE_OUTCOME_CTE) + """
, qt AS (SELECT symbol, price, event_time, make_timestamp(event_time * 1000) AS event_timestamp FROM quotes WHERE outcome = 'ok')
SELECT symbol,
  time_bucket(INTERVAL '1 minute', event_timestamp, TIMESTAMP '1970-01-01') AS window_start,
  time_bucket(INTERVAL '1 minute', event_timestamp, TIMESTAMP '1970-01-01') + INTERVAL '1 minute' AS window_end,
  arg_min(price, (event_time, price)) AS open_price, max(price) AS high_price, min(price) AS low_price,
  arg_max(price, (event_time, price)) AS close_price, count(*) AS trade_count
FROM qt GROUP BY 1, 2, 3
"""

QUOTE_CANDLES_SQL = _with(QUOTE_OUTCOME_CTE) + """
, qt AS (SELECT symbol, CAST(price AS DOUBLE) AS price, event_time, make_timestamp(event_time * 1000) AS event_timestamp
         FROM quotes WHERE outcome = 'ok')
SELECT time_bucket(INTERVAL '1 minute', event_timestamp, TIMESTAMP '1970-01-01') AS window_start,
  time_bucket(INTERVAL '1 minute', event_timestamp, TIMESTAMP '1970-01-01') + INTERVAL '1 minute' AS window_end, symbol,
  arg_min(price, (event_time, price)) AS open_price, max(price) AS high_price, min(price) AS low_price,
  arg_max(price, (event_time, price)) AS close_price, count(*) AS trade_count
FROM qt GROUP BY 1, 2, 3
"""

MINUTE_AVG_PRICE_SQL = _with(TICKS_CTE) + """
SELECT symbol, date_trunc('minute', event_timestamp) AS minute_bucket, avg(price) AS avg_price
FROM ticks GROUP BY 1, 2
"""

LATEST_MINUTE_AVG_SQL = _with(TICKS_CTE) + """
, m AS (SELECT symbol, date_trunc('minute', event_timestamp) AS minute_bucket, avg(price) AS avg_price FROM ticks GROUP BY 1, 2)
SELECT CAST(row_number() OVER (ORDER BY minute_bucket DESC, symbol ASC) AS INTEGER) AS rank, symbol, minute_bucket, avg_price
FROM m ORDER BY minute_bucket DESC, symbol ASC LIMIT 100
"""

PRICE_SERIES_SQL = _with(TICKS_CTE) + """
, s AS (SELECT symbol FROM ticks GROUP BY symbol ORDER BY count(*) DESC, symbol ASC LIMIT 1),
  d AS (SELECT date_trunc('day', min(event_timestamp)) + INTERVAL 1 DAY AS t_from FROM ticks)
SELECT t.symbol, t.event_timestamp, t.price
FROM ticks t, s, d
WHERE t.symbol = s.symbol AND t.event_timestamp >= d.t_from AND t.event_timestamp < d.t_from + INTERVAL 1 DAY
ORDER BY t.event_timestamp
"""

SYMBOL_DAILY_STATS_SQL = _with(TICKS_CTE) + """
SELECT symbol, CAST(event_timestamp AS DATE) AS day, count(*) AS ticks,
  count(DISTINCT date_trunc('minute', event_timestamp)) AS active_minutes,
  min(price) AS min_price, max(price) AS max_price, avg(price) AS mean_price
FROM ticks GROUP BY 1, 2
"""

TOP_MOVERS_DAILY_SQL = _with(TICKS_CTE) + f"""
, d AS ({_ohlc("ticks", "1 day", order="event_timestamp")}),
  e AS (
    SELECT CAST(window_start AS DATE) AS day, symbol, open_price, close_price, close_price / open_price - 1 AS change
    FROM d WHERE open_price > 0 AND NOT (CAST(open_price AS VARCHAR) = 'nan') AND NOT (CAST(close_price AS VARCHAR) = 'nan')
  ),
  r AS (SELECT *, CAST(row_number() OVER (PARTITION BY day ORDER BY abs(change) DESC, symbol ASC) AS INTEGER) AS rank FROM e)
SELECT day, rank, symbol, open_price, close_price, change FROM r WHERE rank <= 10
"""

STALE_SYMBOLS_SQL = _with(TICKS_CTE) + """
, a AS (SELECT date_trunc('day', min(event_timestamp)) + INTERVAL 1 DAY + INTERVAL 12 HOUR AS as_of FROM ticks),
  l AS (SELECT symbol, max(event_timestamp) AS last_tick FROM ticks, a WHERE event_timestamp <= a.as_of GROUP BY symbol)
SELECT symbol, last_tick, (epoch_us(a.as_of) - epoch_us(last_tick)) // 60000000 AS silent_minutes
FROM l, a WHERE epoch_us(a.as_of) - epoch_us(last_tick) > 15 * 60000000
"""

TICK_TIME_MISMATCH_SQL = _with(TICKS_CTE) + """
SELECT event_time, event_timestamp, symbol, price, epoch_us(event_timestamp) // 1000 - event_time AS diff_ms
FROM ticks WHERE epoch_us(event_timestamp) // 1000 <> event_time
"""

LATEST_PRICE_PER_SYMBOL_SQL = _with(CLEAN_TICKS_CTE) + """
SELECT symbol, arg_max(price, (event_time, price)) AS price, max(event_time) AS event_time,
  make_timestamp(max(event_time) * 1000) AS event_timestamp
FROM clean GROUP BY symbol
"""

PRICE_SPIKE_ALERTS_SQL = _with(CLEAN_TICKS_CTE) + """
, p AS (
  SELECT symbol, event_time, event_timestamp, price,
    lag(price) OVER (PARTITION BY symbol ORDER BY event_time, price) AS prev_price
  FROM clean
)
SELECT symbol, event_time, event_timestamp, prev_price, price, price / prev_price - 1 AS change
FROM p
WHERE prev_price > 0 AND NOT (CAST(prev_price AS VARCHAR) = 'nan') AND NOT (CAST(price AS VARCHAR) = 'nan') AND abs(price / prev_price - 1) > 0.05
"""

FEED_SESSIONS_SQL = _with(CLEAN_TICKS_CTE) + """
, g AS (
  SELECT symbol, event_time, event_timestamp,
    CASE WHEN lag(event_time) OVER (PARTITION BY symbol ORDER BY event_time) IS NULL
           OR event_time - lag(event_time) OVER (PARTITION BY symbol ORDER BY event_time) > 300000 THEN 1 ELSE 0 END AS _open
  FROM clean
),
  s AS (SELECT *, sum(_open) OVER (PARTITION BY symbol ORDER BY event_time ROWS UNBOUNDED PRECEDING) AS _sid FROM g)
SELECT symbol, min(event_timestamp) AS session_start, max(event_timestamp) AS session_end, count(*) AS ticks
FROM s GROUP BY symbol, _sid
"""

DUPLICATE_MESSAGE_REPORT_SQL = """
WITH d AS (SELECT DISTINCT topic, "partition", "offset", key, value FROM tick_messages),
  r AS (SELECT topic, "partition", count(*) AS rows, count(DISTINCT "offset") AS messages FROM tick_messages GROUP BY 1, 2),
  g AS (SELECT topic, "partition", count(*) - 1 AS extra FROM d GROUP BY topic, "partition", key, value),
  s AS (SELECT topic, "partition", sum(extra) AS resent FROM g GROUP BY 1, 2)
SELECT r.topic, r."partition", r.rows, r.messages, r.rows - r.messages AS redelivered,
  CAST(coalesce(s.resent, 0) AS BIGINT) AS resent
FROM r LEFT JOIN s USING (topic, "partition")
"""

PARTITION_OFFSET_GAPS_SQL = """
WITH o AS (SELECT DISTINCT topic, "partition", "offset" FROM tick_messages),
  n AS (SELECT *, lead("offset") OVER (PARTITION BY topic, "partition" ORDER BY "offset") AS nxt FROM o)
SELECT topic, "partition", "offset" + 1 AS gap_start, nxt - 1 AS gap_end, nxt - "offset" - 1 AS missing
FROM n WHERE nxt - "offset" > 1
"""

FUTURE_TICK_AUDIT_SQL = _with(CLEAN_TICKS_CTE) + """
SELECT "partition", "offset", symbol, event_timestamp, "timestamp" AT TIME ZONE 'UTC' AS "timestamp",
  event_time - epoch_us("timestamp") // 1000 AS ahead_ms
FROM clean WHERE epoch_us(event_timestamp) - epoch_us("timestamp") > 300000000
"""

SYMBOL_KEY_MISMATCH_SQL = _with(CLEAN_TICKS_CTE) + """
SELECT "partition", "offset", try(decode(key)) AS key_text, symbol
FROM clean WHERE key IS NULL OR try(decode(key)) IS DISTINCT FROM symbol
"""

MESSAGE_QUALITY_HOURLY_SQL = _with(CLEAN_TICKS_CTE) + """
SELECT "partition", date_trunc('hour', "timestamp" AT TIME ZONE 'UTC') AS hour, outcome, count(*) AS messages
FROM _outcome GROUP BY 1, 2, 3
"""

APPROX_TOP_SYMBOLS_SQL = """
WITH k AS (SELECT decode(key) AS key_text FROM tick_messages WHERE key IS NOT NULL),
  c AS (SELECT key_text, count(*) AS est_messages FROM k GROUP BY 1)
SELECT key_text, est_messages FROM c WHERE est_messages >= (SELECT count(*) FROM k) * 0.01
"""

DECODE_QUOTE_RESPONSES_SQL = _with(QUOTE_OUTCOME_CTE) + """
SELECT response_id, symbol, price, event_time FROM quotes WHERE outcome = 'ok'
"""

QUOTE_REJECTS_SQL = _with(QUOTE_OUTCOME_CTE) + """
SELECT response_id, outcome AS error FROM quotes WHERE outcome <> 'ok'
"""

QUOTE_ERROR_HOURLY_SQL = _with(QUOTE_OUTCOME_CTE) + """
SELECT requested_symbol, date_trunc('hour', fetched_at) AS hour, outcome, count(*) AS responses
FROM quotes GROUP BY 1, 2, 3
"""

QUOTE_SYMBOL_MISMATCH_SQL = _with(QUOTE_OUTCOME_CTE) + """
SELECT response_id, requested_symbol, symbol, fetched_at FROM quotes
WHERE outcome = 'ok' AND symbol <> requested_symbol
"""

CANDLE_LOG_FINAL_SQL = _with(FINAL_CANDLES_CTE) + "SELECT * FROM final\n"

CANDLE_LOG_REVISION_AUDIT_SQL = """
SELECT symbol, window_start AT TIME ZONE 'UTC' AS window_start, count(*) AS rows,
  count(DISTINCT (window_end, open_price, high_price, low_price, close_price, trade_count)) AS revisions,
  min(trade_count) AS first_count, max(trade_count) AS final_count
FROM candle_log GROUP BY symbol, window_start HAVING count(*) > 1
"""

LATEST_CANDLES_SQL = """
SELECT CAST(row_number() OVER (ORDER BY window_start DESC, symbol ASC, trade_count DESC) AS INTEGER) AS rank,
  symbol, window_start AT TIME ZONE 'UTC' AS window_start, window_end AT TIME ZONE 'UTC' AS window_end,
  open_price, high_price, low_price, close_price, trade_count
FROM candle_log ORDER BY window_start DESC, symbol ASC, trade_count DESC LIMIT 100
"""

LATEST_FINAL_CANDLES_SQL = _with(FINAL_CANDLES_CTE) + """
SELECT CAST(row_number() OVER (ORDER BY window_start DESC, symbol ASC) AS INTEGER) AS rank,
  symbol, window_start, window_end, open_price, high_price, low_price, close_price, trade_count
FROM final ORDER BY window_start DESC, symbol ASC LIMIT 100
"""

LATEST_CANDLE_PER_SYMBOL_SQL = _with(FINAL_CANDLES_CTE) + """
SELECT symbol, window_start, window_end, open_price, high_price, low_price, close_price, trade_count
FROM (SELECT *, row_number() OVER (PARTITION BY symbol ORDER BY window_start DESC) AS _n FROM final) WHERE _n = 1
"""

CANDLE_SERIES_SQL = _with(FINAL_CANDLES_CTE) + """
, s AS (SELECT symbol FROM candle_log GROUP BY symbol ORDER BY count(*) DESC, symbol ASC LIMIT 1),
  d AS (SELECT date_trunc('day', min(window_start)) + INTERVAL 1 DAY AS t_from FROM final)
SELECT f.symbol, f.window_start, f.close_price, f.high_price, f.low_price
FROM final f, s, d
WHERE f.symbol = s.symbol AND f.window_start >= d.t_from AND f.window_start < d.t_from + INTERVAL 1 DAY
ORDER BY f.window_start
"""

_MINUTE_FINAL = """
, mf AS (
  SELECT * FROM final
  WHERE epoch_us(window_start) % 60000000 = 0 AND epoch_us(window_end) - epoch_us(window_start) = 60000000
)
"""

CANDLE_ROLLUP_HOURLY_SQL = _with(FINAL_CANDLES_CTE) + _MINUTE_FINAL + """
SELECT symbol, date_trunc('hour', window_start) AS window_start, date_trunc('hour', window_start) + INTERVAL 1 HOUR AS window_end,
  arg_min(open_price, window_start) AS open_price, max(high_price) AS high_price, min(low_price) AS low_price,
  arg_max(close_price, window_start) AS close_price, sum(trade_count)::BIGINT AS trade_count, count(*) AS minutes
FROM mf GROUP BY symbol, date_trunc('hour', window_start)
"""

CANDLE_ROLLUPS_SQL = _with(FINAL_CANDLES_CTE) + _MINUTE_FINAL + """
, levels AS (SELECT *, unnest(['hour', 'day']) AS level FROM mf)
SELECT level, symbol, date_trunc(level, window_start) AS window_start,
  date_trunc(level, window_start) + CASE level WHEN 'day' THEN INTERVAL 1 DAY ELSE INTERVAL 1 HOUR END AS window_end,
  arg_min(open_price, window_start) AS open_price, max(high_price) AS high_price, min(low_price) AS low_price,
  arg_max(close_price, window_start) AS close_price, sum(trade_count)::BIGINT AS trade_count, count(*) AS minutes
FROM levels GROUP BY level, symbol, date_trunc(level, levels.window_start)
"""

CANDLE_ROLLUP_5M_SQL = _with(FINAL_CANDLES_CTE) + _MINUTE_FINAL + """
SELECT symbol, time_bucket(INTERVAL 5 MINUTE, window_start, TIMESTAMP '1970-01-01') AS window_start,
  time_bucket(INTERVAL 5 MINUTE, window_start, TIMESTAMP '1970-01-01') + INTERVAL 5 MINUTE AS window_end,
  arg_min(open_price, window_start) AS open_price, max(high_price) AS high_price, min(low_price) AS low_price,
  arg_max(close_price, window_start) AS close_price, sum(trade_count)::BIGINT AS trade_count, count(*) AS minutes
FROM mf GROUP BY symbol, time_bucket(INTERVAL 5 MINUTE, window_start, TIMESTAMP '1970-01-01')
"""

DAILY_RETURNS_SQL = _with(TICKS_CTE) + f"""
, d AS (SELECT symbol, CAST(window_start AS DATE) AS day, close_price FROM ({_ohlc("ticks", "1 day", order="event_timestamp")}) x)
SELECT a.symbol, a.day, b.close_price AS prev_close, a.close_price, ln(a.close_price / b.close_price) AS log_return
FROM d a JOIN d b ON a.symbol = b.symbol AND b.day = a.day - 1
WHERE a.close_price > 0 AND b.close_price > 0
  AND NOT (CAST(a.close_price AS VARCHAR) = 'nan') AND NOT (CAST(b.close_price AS VARCHAR) = 'nan')
"""

CANDLE_SANITY_CHECK_SQL = """
WITH c AS (
  SELECT window_start AT TIME ZONE 'UTC' AS window_start, window_end AT TIME ZONE 'UTC' AS window_end,
    symbol, open_price, high_price, low_price, close_price, trade_count FROM candle_log
),
p AS (
  SELECT *, CASE
    WHEN epoch_us(window_start) % 60000000 <> 0 THEN 'misaligned'
    WHEN epoch_us(window_end) - epoch_us(window_start) <> 60000000 THEN 'bad_length'
    WHEN (CAST(open_price AS VARCHAR) = 'nan') OR (CAST(high_price AS VARCHAR) = 'nan') OR (CAST(low_price AS VARCHAR) = 'nan') OR (CAST(close_price AS VARCHAR) = 'nan') THEN 'nan_price'
    WHEN low_price > open_price OR low_price > close_price OR high_price < open_price OR high_price < close_price THEN 'bad_range'
    WHEN trade_count < 1 THEN 'bad_count' END AS problem
  FROM c
)
SELECT * FROM p WHERE problem IS NOT NULL
"""

CLOSE_MOVING_AVERAGE_SQL = _with(FINAL_CANDLES_CTE) + """
SELECT symbol, window_start, close_price,
  avg(close_price) OVER w AS ma_close, CAST(count(*) OVER w AS INTEGER) AS candles_used
FROM final
WINDOW w AS (PARTITION BY symbol ORDER BY window_start ROWS BETWEEN 4 PRECEDING AND CURRENT ROW)
"""

HOURLY_VOLATILITY_SQL = _with(FINAL_CANDLES_CTE) + """
, mf AS (SELECT * FROM final WHERE date_trunc('minute', window_start) = window_start)
, r AS (
  SELECT a.symbol, date_trunc('hour', a.window_start) AS hour, ln(a.close_price / b.close_price) AS ret
  FROM mf a JOIN mf b ON a.symbol = b.symbol AND b.window_start = a.window_start - INTERVAL 1 MINUTE
  WHERE date_trunc('hour', a.window_start) = date_trunc('hour', b.window_start)
    AND a.close_price > 0 AND b.close_price > 0 AND NOT (CAST(a.close_price AS VARCHAR) = 'nan') AND NOT (CAST(b.close_price AS VARCHAR) = 'nan')
)
SELECT symbol, hour, count(*) AS returns, stddev_samp(ret) AS volatility FROM r GROUP BY symbol, hour
"""

CANDLE_RECONCILE_TICKS_SQL = _with(FINAL_CANDLES_CTE, TICKS_CTE) + f"""
, rc AS ({_ohlc("ticks", "1 minute", order="event_timestamp")})
SELECT coalesce(s.symbol, r.symbol) AS symbol, coalesce(s.window_start, r.window_start) AS window_start,
  CASE WHEN r.symbol IS NULL THEN 'only_stored'
       WHEN s.symbol IS NULL THEN 'only_recomputed'
       WHEN s.open_price IS NOT DISTINCT FROM r.open_price AND s.high_price IS NOT DISTINCT FROM r.high_price
        AND s.low_price IS NOT DISTINCT FROM r.low_price AND s.close_price IS NOT DISTINCT FROM r.close_price
        AND s.trade_count = r.trade_count THEN 'match'
       ELSE 'mismatch' END AS status,
  s.trade_count AS stored_count, r.trade_count AS recomputed_count
FROM final s FULL OUTER JOIN rc r ON s.symbol = r.symbol AND s.window_start = r.window_start
"""

CANDLE_GAP_FILL_SQL = _with(FINAL_CANDLES_CTE) + _MINUTE_FINAL + """
, spans AS (SELECT symbol, unnest(generate_series(min(window_start), max(window_start), INTERVAL 1 MINUTE)) AS m FROM mf GROUP BY symbol)
SELECT s.m AS window_start, s.m + INTERVAL 1 MINUTE AS window_end, s.symbol,
  CASE WHEN s.m = c.window_start THEN open_price ELSE close_price END AS open_price,
  CASE WHEN s.m = c.window_start THEN high_price ELSE close_price END AS high_price,
  CASE WHEN s.m = c.window_start THEN low_price ELSE close_price END AS low_price, close_price,
  CASE WHEN s.m = c.window_start THEN trade_count ELSE 0 END AS trade_count, s.m <> c.window_start AS filled
FROM spans s ASOF JOIN mf c ON s.symbol = c.symbol AND s.m >= c.window_start
"""

CANDLE_RETENTION_JOB_SQL = _with(FINAL_CANDLES_CTE) + """
, cut AS (SELECT date_trunc('day', max(window_start)) AS cutoff FROM final)
SELECT window_start, window_end, symbol, open_price, high_price, low_price, close_price, trade_count
FROM final, cut WHERE window_start >= cutoff
UNION ALL
SELECT date_trunc('hour', window_start), date_trunc('hour', window_start) + INTERVAL 1 HOUR, symbol,
  arg_min(open_price, window_start), max(high_price), min(low_price), arg_max(close_price, window_start), sum(trade_count)::BIGINT
FROM final, cut WHERE window_start < cutoff GROUP BY symbol, date_trunc('hour', window_start)
"""

LEAD_SYMBOL_BETA_SQL = _with(FINAL_CANDLES_CTE) + """
, lead_one AS (SELECT symbol FROM final GROUP BY symbol ORDER BY sum(trade_count) DESC, symbol LIMIT 1),
closes AS (
  SELECT symbol, date_trunc('hour', window_start) AS hour, arg_max(close_price, window_start) AS c FROM final GROUP BY 1, 2
),
r AS (
  SELECT a.symbol, a.hour, ln(a.c / b.c) AS r FROM closes a JOIN closes b ON a.symbol = b.symbol AND a.hour = b.hour + INTERVAL 1 HOUR
  WHERE a.c > 0 AND b.c > 0 AND CAST(a.c AS VARCHAR) NOT IN ('nan', 'inf') AND CAST(b.c AS VARCHAR) NOT IN ('nan', 'inf')
)
SELECT a.symbol, count(*) AS pairs,
  CASE WHEN min(b.r) < max(b.r) AND min(a.r) < max(a.r) THEN corr(a.r, b.r) END AS correlation,
  CASE WHEN min(b.r) < max(b.r) THEN covar_pop(a.r, b.r) / var_pop(b.r) END AS beta
FROM r a JOIN r b ON a.hour = b.hour AND b.symbol = (SELECT symbol FROM lead_one)
WHERE a.symbol <> b.symbol GROUP BY a.symbol
"""

QUOTE_LATENCY_HOURLY_SQL = """
WITH polls AS (
  SELECT requested_symbol, date_trunc('hour', fetched_at AT TIME ZONE 'UTC') AS hour,
    epoch_us(fetched_at) // 1000 - epoch_us(sent_at) // 1000 AS ms
  FROM quote_responses JOIN quote_requests USING (response_id) WHERE status IS NOT NULL
),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY requested_symbol, hour ORDER BY ms) AS r,
    count(*) OVER (PARTITION BY requested_symbol, hour) AS n
  FROM polls
)
SELECT requested_symbol, hour, count(*) AS polls, min(ms) FILTER (100 * r >= 50 * n) AS p50_ms,
  min(ms) FILTER (100 * r >= 95 * n) AS p95_ms, min(ms) FILTER (100 * r >= 99 * n) AS p99_ms
FROM ranked GROUP BY requested_symbol, hour
"""

QUOTE_TICK_DRIFT_SQL = _with(QUOTE_OUTCOME_CTE, CLEAN_TICKS_CTE) + """
, latest AS (SELECT symbol, event_time, max(price) AS price FROM clean GROUP BY symbol, event_time)
SELECT q.response_id, q.symbol, q.event_time, q.price AS quote_price, t.price AS tick_price,
  q.event_time - t.event_time AS age_ms,
  CASE WHEN q.price <> 0 THEN t.price / CAST(q.price AS DOUBLE) - 1 END AS drift
FROM (SELECT * FROM quotes WHERE outcome = 'ok') q
ASOF LEFT JOIN latest t ON q.symbol = t.symbol AND q.event_time >= t.event_time
"""

SYMBOL_TICK_COUNTS_SQL = _with(CLEAN_TICKS_CTE) + """
SELECT symbol, count(*) AS ticks, max(event_time) AS last_event_time FROM clean GROUP BY symbol
"""

MESSAGE_QUALITY_TOTALS_SQL = _with(CLEAN_TICKS_CTE) + """
SELECT "partition", outcome, count(*) AS messages FROM _outcome GROUP BY 1, 2
"""

RECOMPUTED_MINUTE_CANDLES_SQL = _with(TICKS_CTE) + _ohlc("ticks", "1 minute", order="event_timestamp")

RAW_ARCHIVE_CANDLES_SQL = _with(CLEAN_RAW_ARCHIVE_CTE) + f"""
SELECT window_start, window_end, symbol, open_price, high_price, low_price, close_price, trade_count
FROM ({_ohlc("clean", "1 minute")}) c
"""

DEDUP_MESSAGES_SQL = """
SELECT DISTINCT key, value, topic, "partition", "offset", "timestamp" AT TIME ZONE 'UTC' AS "timestamp", timestampType
FROM tick_messages
"""

LAKE_BACKFILL_JOB_SQL = RAW_ARCHIVE_CANDLES_SQL

CANDLE_TABLE_REBUILD_SQL = _with(FINAL_CANDLES_CTE, TICKS_CTE) + f"""
, rc AS ({_ohlc("ticks", "1 minute", order="event_timestamp")})
SELECT window_start, window_end, symbol, open_price, high_price, low_price, close_price, trade_count FROM rc
UNION ALL
SELECT f.* FROM final f ANTI JOIN rc ON f.symbol = rc.symbol AND f.window_start = rc.window_start
"""

TICK_TABLE_LOAD_SQL = _with(CLEAN_TICKS_CTE) + """
SELECT event_time, event_timestamp, symbol, price FROM clean
"""

TICK_TABLE_DEDUP_SQL = _with(TICKS_CTE) + """
SELECT DISTINCT event_time, event_timestamp, symbol, price FROM ticks
"""

TICK_TABLE_MERGE_SQL = _with(CLEAN_TICKS_CTE, TICKS_CTE) + """
SELECT DISTINCT * FROM (
  SELECT event_time, event_timestamp, symbol, price FROM ticks
  UNION ALL
  SELECT event_time, event_timestamp, symbol, price FROM clean
)
"""

INTERLEAVED_TICK_LAYOUT_SQL = "SELECT event_time, event_timestamp, symbol, price FROM price_ticks"

CLUSTERED_TICK_LAYOUT_SQL = _with(TICKS_CTE) + """
SELECT event_time, event_timestamp, symbol, price, CAST(event_timestamp AS DATE) AS day FROM ticks
"""

CLUSTERED_RANGE_SCAN_SQL = _with(TICKS_CTE) + """
, s AS (SELECT symbol FROM ticks GROUP BY symbol ORDER BY count(*) DESC, symbol ASC LIMIT 1),
  d AS (SELECT date_trunc('day', min(event_timestamp)) + INTERVAL 1 DAY AS t_from FROM ticks)
SELECT t.event_time, t.event_timestamp, t.symbol, t.price
FROM ticks t, s, d
WHERE t.symbol = s.symbol AND t.event_timestamp >= d.t_from AND t.event_timestamp < d.t_from + INTERVAL 1 DAY
ORDER BY t.event_timestamp
"""

# Job results, checked against the tables the jobs write and read back.
JOB_ORACLES = {
    "lake_backfill_job": LAKE_BACKFILL_JOB_SQL,
    "candle_table_rebuild": CANDLE_TABLE_REBUILD_SQL,
    "tick_table_load": TICK_TABLE_LOAD_SQL,
    "tick_table_dedup": TICK_TABLE_DEDUP_SQL,
    "tick_table_merge": TICK_TABLE_MERGE_SQL,
    "clustered_tick_layout": CLUSTERED_TICK_LAYOUT_SQL,
    "interleaved_tick_layout": INTERLEAVED_TICK_LAYOUT_SQL,
    "clustered_range_scan": CLUSTERED_RANGE_SCAN_SQL,
}

ORACLES = {
    "dedup_messages": DEDUP_MESSAGES_SQL,
    "symbol_tick_counts": SYMBOL_TICK_COUNTS_SQL,
    "message_quality_totals": MESSAGE_QUALITY_TOTALS_SQL,
    "recomputed_minute_candles": RECOMPUTED_MINUTE_CANDLES_SQL,
    "raw_archive_candles": RAW_ARCHIVE_CANDLES_SQL,
    "clean_tick_messages": CLEAN_TICK_MESSAGES_SQL,
    "message_quarantine": MESSAGE_QUARANTINE_SQL,
    "ohlc_candles_1m": OHLC_CANDLES_1M_SQL,
    "ohlc_candles_1h": OHLC_CANDLES_1H_SQL,
    "ohlc_candles_1d": OHLC_CANDLES_1D_SQL,
    "ohlc_sliding_5m": OHLC_SLIDING_5M_SQL,
    "ohlc_quote_ticks_1m": OHLC_QUOTE_TICKS_1M_SQL,
    "conform_candle_table": CONFORM_CANDLE_TABLE_SQL,
    "minute_avg_price": MINUTE_AVG_PRICE_SQL,
    "latest_minute_avg": LATEST_MINUTE_AVG_SQL,
    "price_series": PRICE_SERIES_SQL,
    "symbol_daily_stats": SYMBOL_DAILY_STATS_SQL,
    "top_movers_daily": TOP_MOVERS_DAILY_SQL,
    "stale_symbols": STALE_SYMBOLS_SQL,
    "tick_time_mismatch": TICK_TIME_MISMATCH_SQL,
    "latest_price_per_symbol": LATEST_PRICE_PER_SYMBOL_SQL,
    "price_spike_alerts": PRICE_SPIKE_ALERTS_SQL,
    "feed_sessions": FEED_SESSIONS_SQL,
    "duplicate_message_report": DUPLICATE_MESSAGE_REPORT_SQL,
    "partition_offset_gaps": PARTITION_OFFSET_GAPS_SQL,
    "future_tick_audit": FUTURE_TICK_AUDIT_SQL,
    "symbol_key_mismatch": SYMBOL_KEY_MISMATCH_SQL,
    "message_quality_hourly": MESSAGE_QUALITY_HOURLY_SQL,
    "approx_top_symbols": APPROX_TOP_SYMBOLS_SQL,
    "decode_quote_responses": DECODE_QUOTE_RESPONSES_SQL,
    "quote_rejects": QUOTE_REJECTS_SQL,
    "quote_error_hourly": QUOTE_ERROR_HOURLY_SQL,
    "quote_symbol_mismatch": QUOTE_SYMBOL_MISMATCH_SQL,
    "candle_log_final": CANDLE_LOG_FINAL_SQL,
    "candle_log_revision_audit": CANDLE_LOG_REVISION_AUDIT_SQL,
    "latest_candles": LATEST_CANDLES_SQL,
    "latest_final_candles": LATEST_FINAL_CANDLES_SQL,
    "latest_candle_per_symbol": LATEST_CANDLE_PER_SYMBOL_SQL,
    "candle_series": CANDLE_SERIES_SQL,
    "candle_rollup_hourly": CANDLE_ROLLUP_HOURLY_SQL,
    "candle_sanity_check": CANDLE_SANITY_CHECK_SQL,
    "candle_rollup_5m": CANDLE_ROLLUP_5M_SQL,
    "daily_returns": DAILY_RETURNS_SQL,
    "close_moving_average": CLOSE_MOVING_AVERAGE_SQL,
    "hourly_volatility": HOURLY_VOLATILITY_SQL,
    "candle_reconcile_ticks": CANDLE_RECONCILE_TICKS_SQL,
    "candle_retention_job": CANDLE_RETENTION_JOB_SQL,
    "lead_symbol_beta": LEAD_SYMBOL_BETA_SQL,
    "quote_latency_hourly": QUOTE_LATENCY_HOURLY_SQL,
    "quote_tick_drift": QUOTE_TICK_DRIFT_SQL,
}

# The clean rule over distinct messages, as a deduplicating clean lake yields.
CLEAN_DISTINCT_MESSAGES_CTE = _CLEAN_TICKS_TEMPLATE.format(
    text="try(decode(value))", source="(SELECT DISTINCT * FROM tick_messages) AS distinct_messages"
)
