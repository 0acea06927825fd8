"""Reference SQL (DuckDB dialect) stating what several jobs return.

Each constant is a standalone query over views named like the tables
(``detail_history``, ``symbol_directory``, ...). The test suite runs them in
DuckDB over the same Parquet files and compares the jobs' results with them.
Time truncation works on epoch microseconds so no time zone setting matters.
"""

# The detail table without replayed copies: within a batch, rows equal in all
# columns but uuid form a group; the batch's write count is the gcd of its group
# sizes, and each group keeps size / count rows.
DETAIL_WITHOUT_REPLAYS = """
g AS (
  SELECT *,
    count(*) OVER (PARTITION BY batch_id, ingest_timestamp, trade_conditions, price, symbol, trade_timestamp, volume) AS n,
    row_number() OVER (PARTITION BY batch_id, ingest_timestamp, trade_conditions, price, symbol, trade_timestamp, volume ORDER BY uuid) AS rn
  FROM detail_history
),
k AS (SELECT batch_id, list_reduce(list(DISTINCT n), lambda a, b: gcd(a, b)) AS k FROM g GROUP BY batch_id),
clean AS (
  SELECT g.trade_conditions, g.price, g.symbol, g.trade_timestamp, g.volume, g.uuid, g.ingest_timestamp, g.batch_id
  FROM g JOIN k USING (batch_id) WHERE g.rn * k.k <= g.n
)"""


def _with_clean(body: str) -> str:
    return "WITH " + DETAIL_WITHOUT_REPLAYS + ",\n" + body


HOUR = "make_timestamp(epoch_us({c}) - (epoch_us({c}) % 3600000000))"
MINUTE = "make_timestamp(epoch_us({c}) - (epoch_us({c}) % 60000000))"
DAY = "CAST(make_timestamp(epoch_us({c}) - (epoch_us({c}) % 86400000000)) AS DATE)"

AVG_NOTIONAL = _with_clean("""
q AS (SELECT symbol, trade_timestamp, avg(price * volume) AS price_volume_multiply, count(*) AS trades
      FROM clean GROUP BY symbol, trade_timestamp)
SELECT * FROM q""")

WINDOW_AVG_NOTIONAL_15S = _with_clean("""
w AS (SELECT *, make_timestamp(epoch_us(trade_timestamp) - (epoch_us(trade_timestamp) % 15000000)) AS ws
      FROM clean WHERE trade_timestamp IS NOT NULL)
SELECT symbol, ws AS window_start, ws + INTERVAL 15 SECOND AS window_end,
       avg(price * volume) AS avg_notional, count(*) AS trades
FROM w GROUP BY symbol, ws""")

OHLCV_1M = _with_clean(f"""
r AS (SELECT *, {MINUTE.format(c="trade_timestamp")} AS minute FROM clean
      WHERE symbol IS NOT NULL AND trade_timestamp IS NOT NULL AND price IS NOT NULL)
SELECT symbol, minute,
  arg_min(price, (trade_timestamp, price)) AS open, max(price) AS high, min(price) AS low,
  arg_max(price, (trade_timestamp, price)) AS close,
  coalesce(sum(volume), 0.0) AS volume, sum(price * volume) AS notional, count(*) AS trades
FROM r GROUP BY symbol, minute""")

VWAP_DAILY = _with_clean(f"""
r AS (SELECT *, {DAY.format(c="trade_timestamp")} AS day FROM clean WHERE symbol IS NOT NULL AND trade_timestamp IS NOT NULL)
SELECT symbol, day,
  sum(price * volume) / nullif(sum(CASE WHEN price IS NOT NULL AND volume IS NOT NULL THEN volume END), 0) AS vwap,
  sum(volume) AS total_volume, count(*) AS trades
FROM r GROUP BY symbol, day""")

SLIDING_VWAP_1M = _with_clean("""
r AS (SELECT *, epoch_us(trade_timestamp) AS us FROM clean
      WHERE symbol IS NOT NULL AND trade_timestamp IS NOT NULL AND price IS NOT NULL AND volume IS NOT NULL),
s AS (SELECT r.*, (r.us - (r.us % 15000000)) - 15000000 * o.i AS start_us
      FROM r CROSS JOIN (SELECT unnest([0, 1, 2, 3]) AS i) o)
SELECT symbol, make_timestamp(start_us) AS window_start, make_timestamp(start_us + 60000000) AS window_end,
  sum(price * volume) / nullif(sum(volume), 0) AS vwap, sum(volume) AS volume, count(*) AS trades
FROM s GROUP BY symbol, start_us""")

TOP_SYMBOLS_BY_NOTIONAL = _with_clean(f"""
h AS (SELECT {HOUR.format(c="trade_timestamp")} AS hour, symbol, sum(price * volume) AS notional, count(*) AS trades
      FROM clean WHERE symbol IS NOT NULL AND trade_timestamp IS NOT NULL GROUP BY 1, 2),
r AS (SELECT *, row_number() OVER (PARTITION BY hour ORDER BY notional DESC, symbol ASC) AS rank
      FROM h WHERE notional IS NOT NULL)
SELECT hour, CAST(rank AS INTEGER) AS rank, symbol, notional, trades FROM r WHERE rank <= 10""")

LAST_TRADE_PER_SYMBOL = """
WITH r AS (SELECT *, row_number() OVER (PARTITION BY symbol
             ORDER BY trade_timestamp DESC, batch_id DESC, price DESC NULLS LAST, volume DESC NULLS LAST) AS rn
           FROM detail_history WHERE symbol IS NOT NULL AND trade_timestamp IS NOT NULL)
SELECT symbol, trade_timestamp, price, volume, batch_id FROM r WHERE rn = 1"""

SYMBOL_DAY_STATS = _with_clean(f"""
r AS (SELECT *, {DAY.format(c="trade_timestamp")} AS day FROM clean WHERE symbol IS NOT NULL AND trade_timestamp IS NOT NULL)
SELECT symbol, day, count(*) AS trades, min(trade_timestamp) AS first_trade, max(trade_timestamp) AS last_trade,
  min(price) AS min_price, max(price) AS max_price, coalesce(sum(volume), 0.0) AS volume,
  coalesce(sum(price * volume), 0.0) AS notional
FROM r GROUP BY symbol, day""")

TRADE_RETURNS = _with_clean("""
r AS (SELECT *, lag(price) OVER (PARTITION BY symbol ORDER BY trade_timestamp, batch_id, price, volume NULLS FIRST) AS prev_price
      FROM clean WHERE symbol IS NOT NULL AND trade_timestamp IS NOT NULL AND price > 0)
SELECT symbol, trade_timestamp, price, prev_price, ln(price / prev_price) AS log_return FROM r WHERE prev_price IS NOT NULL""")

PRICE_JUMPS = _with_clean("""
r AS (SELECT *, lag(price) OVER (PARTITION BY symbol ORDER BY trade_timestamp, batch_id, price, volume NULLS FIRST) AS prev_price
      FROM clean WHERE symbol IS NOT NULL AND trade_timestamp IS NOT NULL AND price > 0)
SELECT symbol, trade_timestamp, price, prev_price, price / prev_price - 1 AS change, batch_id
FROM r WHERE prev_price IS NOT NULL AND abs(price / prev_price - 1) > 0.05""")

EWMA_PRICE = _with_clean("""
r AS (SELECT symbol, trade_timestamp, price,
        row_number() OVER (PARTITION BY symbol ORDER BY trade_timestamp, batch_id, price, volume NULLS FIRST) AS seq
      FROM clean WHERE symbol IS NOT NULL AND trade_timestamp IS NOT NULL AND price IS NOT NULL),
e AS (
  SELECT symbol, seq, trade_timestamp, price, price AS ewma FROM r WHERE seq = 1
  UNION ALL
  SELECT r.symbol, r.seq, r.trade_timestamp, r.price, 0.1 * r.price + 0.9 * e.ewma
  FROM r JOIN e ON r.symbol = e.symbol AND r.seq = e.seq + 1
)
SELECT symbol, CAST(seq AS BIGINT) AS seq, trade_timestamp, price, ewma FROM e""").replace("WITH ", "WITH RECURSIVE ", 1)

TRADING_SESSIONS = _with_clean("""
r AS (SELECT *, lag(trade_timestamp) OVER (PARTITION BY symbol ORDER BY trade_timestamp) AS prev_ts
      FROM clean WHERE symbol IS NOT NULL AND trade_timestamp IS NOT NULL),
s AS (SELECT *, sum(CASE WHEN prev_ts IS NULL OR epoch_us(trade_timestamp) - epoch_us(prev_ts) > 60000000 THEN 1 ELSE 0 END)
        OVER (PARTITION BY symbol ORDER BY trade_timestamp ROWS UNBOUNDED PRECEDING) AS session
      FROM r)
SELECT symbol, min(trade_timestamp) AS session_start, max(trade_timestamp) AS session_end, count(*) AS trades,
  coalesce(sum(price * volume), 0.0) AS notional
FROM s GROUP BY symbol, session""")

KIND_OF_SYMBOL = "kinds AS (SELECT symbol, min(kind) AS kind FROM symbol_directory GROUP BY symbol)"

ACTIVITY_BY_KIND_HOURLY = _with_clean(KIND_OF_SYMBOL + f""",
r AS (SELECT c.*, coalesce(k.kind, 'unlisted') AS kind FROM clean c LEFT JOIN kinds k USING (symbol)
      WHERE c.symbol IS NOT NULL AND c.trade_timestamp IS NOT NULL)
SELECT kind, {HOUR.format(c="trade_timestamp")} AS hour, count(*) AS trades, count(DISTINCT symbol) AS symbols,
  coalesce(sum(price * volume), 0.0) AS notional
FROM r GROUP BY 1, 2""")

NOTIONAL_ROLLUP = _with_clean("""
pick AS (SELECT symbol, min((kind, exchange)) AS ke FROM symbol_directory GROUP BY symbol),
r AS (SELECT c.*, coalesce(p.ke[1], 'unlisted') AS kind, coalesce(p.ke[2], 'unlisted') AS exchange
      FROM clean c LEFT JOIN pick p USING (symbol) WHERE c.symbol IS NOT NULL)
SELECT CASE grouping(kind, exchange, symbol) WHEN 0 THEN 'symbol' WHEN 1 THEN 'exchange' WHEN 3 THEN 'kind' ELSE 'total' END AS level,
  kind, exchange, symbol, count(*) AS trades, coalesce(sum(price * volume), 0.0) AS notional
FROM r GROUP BY ROLLUP (kind, exchange, symbol)""")

UNLISTED_SYMBOLS = _with_clean("""
q AS (SELECT symbol, count(*) AS trades, min(trade_timestamp) AS first_trade, max(trade_timestamp) AS last_trade
      FROM clean WHERE symbol IS NOT NULL AND symbol NOT IN (SELECT symbol FROM symbol_directory WHERE symbol IS NOT NULL)
      GROUP BY symbol)
SELECT * FROM q""")

INGEST_LAG_HOURLY = _with_clean(f"""
r AS (SELECT *, (epoch_us(ingest_timestamp) - epoch_us(trade_timestamp)) // 1000 AS lag FROM clean)
SELECT {HOUR.format(c="ingest_timestamp")} AS hour, count(*) AS rows, count(trade_timestamp) AS timed_rows,
  avg(lag) AS mean_lag_ms, max(lag) AS max_lag_ms,
  count(*) FILTER (WHERE lag > 15000) AS late_rows, count(*) FILTER (WHERE lag < 0) AS early_rows
FROM r GROUP BY 1""")

BATCH_QUALITY_REPORT = """
WITH g AS (SELECT batch_id, ingest_timestamp, trade_conditions, price, symbol, trade_timestamp, volume, count(*) AS n
           FROM detail_history GROUP BY ALL)
SELECT batch_id, min(ingest_timestamp) AS ingest_timestamp, sum(n) AS rows,
  list_reduce(list(DISTINCT n), lambda a, b: gcd(a, b)) AS writes,
  coalesce(sum(n) FILTER (WHERE price IS NULL), 0) AS null_price, coalesce(sum(n) FILTER (WHERE volume IS NULL), 0) AS null_volume,
  coalesce(sum(n) FILTER (WHERE symbol IS NULL), 0) AS null_symbol, coalesce(sum(n) FILTER (WHERE trade_timestamp IS NULL), 0) AS null_trade_timestamp,
  coalesce(sum(n) FILTER (WHERE trade_conditions IS NULL), 0) AS null_conditions
FROM g GROUP BY batch_id"""

IDENTICAL_TRADES = _with_clean("""
q AS (SELECT trade_conditions, price, symbol, trade_timestamp, volume, count(*) AS copies, count(DISTINCT batch_id) AS batches
      FROM clean GROUP BY ALL HAVING count(*) >= 2)
SELECT * FROM q""")

CONDITION_CODE_COUNTS = _with_clean("""
r AS (SELECT row_number() OVER () AS rid, symbol, CAST(trade_conditions AS JSON) AS j FROM clean WHERE trade_conditions IS NOT NULL),
e AS (SELECT rid, symbol, unnest(CAST(j AS VARCHAR[])) AS code FROM r),
f AS (SELECT * FROM e WHERE code IS NOT NULL)
SELECT code, count(*) AS occurrences, count(DISTINCT rid) AS trades, count(DISTINCT symbol) AS symbols FROM f GROUP BY code""")

DIRECTORY_CURRENT = """
SELECT symbol, count(*) AS listings,
  min((kind, exchange, currency))[1] AS kind, min((kind, exchange, currency))[2] AS exchange, min((kind, exchange, currency))[3] AS currency,
  min(regexp_replace(display_symbol, '^\\s+|\\s+$', '', 'g')) AS display_symbol,
  min(regexp_replace(description, '^\\s+|\\s+$', '', 'g')) AS description,
  min(listed_on) AS listed_on
FROM symbol_directory GROUP BY symbol"""

DIRECTORY_CONFLICTS = """
SELECT symbol, count(*) AS listings, count(DISTINCT description) AS descriptions, count(DISTINCT kind) AS kinds,
  count(DISTINCT exchange) AS exchanges, min(listed_on) AS first_listed_on
FROM symbol_directory GROUP BY symbol HAVING count(*) >= 2"""

SUMMARY_LATEST_REVISION = """
SELECT symbol, trade_timestamp,
  arg_max_null(price_volume_multiply, batch_id) AS price_volume_multiply, max(batch_id) AS batch_id,
  arg_max(ingest_timestamp, batch_id) AS ingest_timestamp, count(DISTINCT batch_id) AS revisions, min(batch_id) AS first_batch_id
FROM summary_revisions GROUP BY symbol, trade_timestamp"""

SUMMARY_REVISION_CHURN = """
WITH per AS (SELECT batch_id, symbol, trade_timestamp, count(*) AS n, min(ingest_timestamp) AS ing,
                    bool_or(price_volume_multiply IS NULL) AS has_null
             FROM summary_revisions GROUP BY ALL),
firsts AS (SELECT symbol, trade_timestamp, min(batch_id) AS first_batch FROM summary_revisions GROUP BY ALL)
SELECT p.batch_id, min(p.ing) AS ingest_timestamp, sum(p.n) AS rows, count(*) AS keys, max(p.n) AS writes,
  count(*) FILTER (WHERE f.first_batch = p.batch_id) AS new_keys, count(*) FILTER (WHERE f.first_batch < p.batch_id) AS revised_keys,
  count(*) FILTER (WHERE p.has_null) AS null_values
FROM per p JOIN firsts f ON p.symbol IS NOT DISTINCT FROM f.symbol AND p.trade_timestamp IS NOT DISTINCT FROM f.trade_timestamp
GROUP BY p.batch_id"""

SUMMARY_DETAIL_RECONCILE = _with_clean("""
s AS (SELECT symbol, trade_timestamp, arg_max_null(price_volume_multiply, batch_id) AS summary_value FROM summary_revisions
      WHERE symbol IS NOT NULL AND trade_timestamp IS NOT NULL GROUP BY ALL),
d AS (SELECT symbol, trade_timestamp, avg(price * volume) AS detail_value FROM clean
      WHERE symbol IS NOT NULL AND trade_timestamp IS NOT NULL GROUP BY ALL)
SELECT coalesce(s.symbol, d.symbol) AS symbol, coalesce(s.trade_timestamp, d.trade_timestamp) AS trade_timestamp,
  s.summary_value, d.detail_value,
  CASE WHEN d.symbol IS NULL THEN 'summary_only' WHEN s.symbol IS NULL THEN 'detail_only'
       WHEN s.summary_value IS NULL AND d.detail_value IS NULL THEN 'match'
       WHEN abs(s.summary_value - d.detail_value) <= 1e-9 * greatest(abs(s.summary_value), abs(d.detail_value)) THEN 'match'
       ELSE 'mismatch' END AS status
FROM s FULL JOIN d ON s.symbol = d.symbol AND s.trade_timestamp = d.trade_timestamp""")

VALID_TICKERS = """
SELECT symbol, count(*) AS requests, min(requested_at) AS first_requested_at FROM ticker_requests
WHERE symbol IN (SELECT symbol FROM symbol_directory) GROUP BY symbol"""

REJECTED_TICKERS = """
WITH r AS (SELECT symbol, count(*) AS requests FROM ticker_requests
           WHERE symbol IS NULL OR symbol NOT IN (SELECT symbol FROM symbol_directory WHERE symbol IS NOT NULL) GROUP BY symbol)
SELECT r.symbol, r.requests,
  (SELECT min(d.symbol) FROM symbol_directory d
   WHERE upper(regexp_replace(d.symbol, '^\\s+|\\s+$', '', 'g')) = upper(regexp_replace(r.symbol, '^\\s+|\\s+$', '', 'g'))) AS near_match
FROM r"""

TOPIC_GAPS = """
WITH o AS (SELECT DISTINCT topic, partition, "offset", timestamp FROM topic_records),
l AS (SELECT *, lag("offset") OVER w AS prev_offset, lag(timestamp) OVER w AS prev_ts FROM o
      WINDOW w AS (PARTITION BY topic, partition ORDER BY "offset"))
SELECT topic, partition, prev_offset AS from_offset, "offset" AS to_offset, prev_ts AS gap_start, timestamp AS gap_end,
  (epoch_us(timestamp) - epoch_us(prev_ts)) // 1000 AS gap_ms
FROM l WHERE prev_offset IS NOT NULL AND epoch_us(timestamp) - epoch_us(prev_ts) > 60000000"""

TOPIC_OFFSET_AUDIT = """
WITH o AS (SELECT topic, partition, "offset", count(*) AS copies, min(timestamp) AS ts FROM topic_records GROUP BY ALL),
l AS (SELECT *, lag(ts) OVER (PARTITION BY topic, partition ORDER BY "offset") AS prev_ts FROM o)
SELECT topic, partition, sum(copies) AS records, min("offset") AS min_offset, max("offset") AS max_offset,
  max("offset") - min("offset") + 1 - count(*) AS missing_offsets, sum(copies) - count(*) AS repeated_offsets,
  min(ts) AS first_timestamp, max(ts) AS last_timestamp, coalesce(sum(copies) FILTER (WHERE ts < prev_ts), 0) AS time_reversals
FROM l GROUP BY topic, partition"""

TOPIC_RETRY_DUPLICATES = """
WITH o AS (SELECT DISTINCT topic, partition, "offset", timestamp, value FROM topic_records),
l AS (SELECT *, lag("offset") OVER w AS prev_offset, lag(timestamp) OVER w AS prev_ts, lag(value) OVER w AS prev_value FROM o
      WINDOW w AS (PARTITION BY topic, partition ORDER BY "offset"))
SELECT topic, partition, "offset", prev_offset AS original_offset, (epoch_us(timestamp) - epoch_us(prev_ts)) // 1000 AS delay_ms
FROM l WHERE value = prev_value"""

CLOSES = f"""closes AS (SELECT symbol, {MINUTE.format(c="trade_timestamp")} AS minute, arg_max(price, (trade_timestamp, price)) AS close
      FROM clean WHERE symbol IS NOT NULL AND trade_timestamp IS NOT NULL AND price > 0 GROUP BY 1, 2)"""

REALIZED_VOLATILITY_HOURLY = _with_clean(CLOSES + f""",
r AS (SELECT symbol, {HOUR.format(c="minute")} AS hour,
        ln(close / lag(close) OVER (PARTITION BY symbol, {HOUR.format(c="minute")} ORDER BY minute)) AS r FROM closes)
SELECT symbol, hour, count(r) AS returns, stddev_samp(r) AS volatility FROM r WHERE r IS NOT NULL
GROUP BY symbol, hour HAVING count(r) >= 2""")

RETURN_CORRELATION = _with_clean("""
counts AS (SELECT symbol, count(*) AS n FROM clean WHERE symbol IS NOT NULL GROUP BY symbol),
top AS (SELECT symbol FROM counts ORDER BY n DESC, symbol ASC LIMIT 20),
tclean AS (SELECT * FROM clean WHERE symbol IN (SELECT symbol FROM top)),
""" + CLOSES.replace("FROM clean", "FROM tclean") + """,
rets AS (SELECT symbol, minute,
           CASE WHEN epoch_us(minute) - epoch_us(lag(minute) OVER w) = 60000000 THEN ln(close / lag(close) OVER w) END AS r
         FROM closes WINDOW w AS (PARTITION BY symbol ORDER BY minute)),
pairs AS (SELECT a.symbol AS symbol_a, b.symbol AS symbol_b FROM top a JOIN top b ON a.symbol < b.symbol),
j AS (SELECT x.symbol AS symbol_a, y.symbol AS symbol_b, x.r AS x, y.r AS y FROM rets x JOIN rets y
      ON x.minute = y.minute AND x.symbol < y.symbol WHERE x.r IS NOT NULL AND y.r IS NOT NULL),
st AS (SELECT symbol_a, symbol_b, count(*) AS n, corr(x, y) AS c, var_pop(x) AS vx, var_pop(y) AS vy FROM j GROUP BY 1, 2)
SELECT p.symbol_a, p.symbol_b, coalesce(st.n, 0) AS n,
  CASE WHEN st.n >= 3 AND st.vx > 0 AND st.vy > 0 THEN st.c END AS correlation
FROM pairs p LEFT JOIN st USING (symbol_a, symbol_b)""")

CROSS_EXCHANGE_SPREAD = f"""
WITH crypto AS (SELECT DISTINCT symbol FROM symbol_directory WHERE kind = 'crypto'),
last AS (SELECT symbol, {MINUTE.format(c="trade_timestamp")} AS minute, arg_max(price, (trade_timestamp, price)) AS lp
         FROM detail_history WHERE trade_timestamp IS NOT NULL AND price > 0 AND contains(symbol, ':')
           AND symbol IN (SELECT symbol FROM crypto) GROUP BY 1, 2),
e AS (SELECT split_part(symbol, ':', 1) AS exchange, substr(symbol, strpos(symbol, ':') + 1) AS pair, minute, lp FROM last)
SELECT pair, minute, count(DISTINCT exchange) AS exchanges,
  arg_min(exchange, (-lp, exchange)) AS high_exchange, arg_min(exchange, (lp, exchange)) AS low_exchange,
  max(lp) / min(lp) - 1 AS spread
FROM e GROUP BY pair, minute HAVING count(DISTINCT exchange) >= 2"""

OHLCV_1M_FILLED = _with_clean(f"""
r AS (SELECT *, {MINUTE.format(c="trade_timestamp")} AS minute FROM clean
      WHERE symbol IS NOT NULL AND trade_timestamp IS NOT NULL AND price IS NOT NULL),
bars AS (SELECT symbol, minute, arg_min(price, (trade_timestamp, price)) AS open, max(price) AS high, min(price) AS low,
           arg_max(price, (trade_timestamp, price)) AS close, coalesce(sum(volume), 0.0) AS volume, count(*) AS trades
         FROM r GROUP BY symbol, minute),
spans AS (SELECT symbol, min(minute) AS lo, max(minute) AS hi FROM bars GROUP BY symbol),
grid AS (SELECT symbol, unnest(generate_series(lo, hi, INTERVAL 1 MINUTE)) AS minute FROM spans),
j AS (SELECT g.symbol, g.minute, b.open, b.high, b.low, b.close, b.volume, b.trades FROM grid g LEFT JOIN bars b USING (symbol, minute)),
f AS (SELECT *, last_value(close IGNORE NULLS) OVER (PARTITION BY symbol ORDER BY minute ROWS UNBOUNDED PRECEDING) AS carry FROM j)
SELECT symbol, minute, coalesce(open, carry) AS open, coalesce(high, carry) AS high, coalesce(low, carry) AS low,
  coalesce(close, carry) AS close, coalesce(volume, 0.0) AS volume, coalesce(trades, 0) AS trades, open IS NULL AS filled
FROM f""")

USD_NOTIONAL_ASOF = _with_clean("""
quotes AS (SELECT symbol, min(currency) AS quote FROM symbol_directory GROUP BY symbol),
fx AS (SELECT DISTINCT symbol FROM symbol_directory WHERE kind = 'forex'),
rates AS (SELECT regexp_extract(substr(symbol, strpos(symbol, ':') + 1), '^(.*)_USD$', 1) AS quote, trade_timestamp AS ts, max(price) AS rate
          FROM clean WHERE trade_timestamp IS NOT NULL AND price IS NOT NULL AND contains(symbol, ':')
            AND symbol IN (SELECT symbol FROM fx) AND ends_with(substr(symbol, strpos(symbol, ':') + 1), '_USD')
          GROUP BY 1, 2),
t AS (SELECT c.symbol, c.trade_timestamp, c.price, c.volume, q.quote FROM clean c JOIN quotes q USING (symbol)
      WHERE c.trade_timestamp IS NOT NULL AND c.price IS NOT NULL AND c.volume IS NOT NULL)
SELECT t.symbol, t.trade_timestamp, t.price, t.volume, t.quote,
  CASE WHEN t.quote IN ('USD', 'USDT', 'USDC') THEN 1.0 ELSE r.rate END AS rate,
  t.price * t.volume * (CASE WHEN t.quote IN ('USD', 'USDT', 'USDC') THEN 1.0 ELSE r.rate END) AS usd_notional
FROM t ASOF LEFT JOIN rates r ON t.quote = r.quote AND t.trade_timestamp >= r.ts""")

CURRENCY_EDGES = """
traded AS (SELECT DISTINCT symbol FROM detail_history WHERE symbol IS NOT NULL),
listing AS (SELECT symbol, min(kind) AS kind, min(currency) AS currency FROM symbol_directory GROUP BY symbol),
s AS (SELECT t.symbol, l.kind, l.currency, substr(t.symbol, strpos(t.symbol, ':') + 1) AS after
      FROM traded t JOIN listing l USING (symbol) WHERE l.kind IN ('forex', 'crypto') AND contains(t.symbol, ':')),
fx AS (SELECT split_part(after, '_', 1) AS a, substr(after, strpos(after, '_') + 1) AS b FROM s WHERE kind = 'forex' AND contains(after, '_')),
cr AS (SELECT substr(after, 1, length(after) - length(currency)) AS a, currency AS b FROM s
       WHERE kind = 'crypto' AND ends_with(after, currency) AND length(after) > length(currency)),
und AS (SELECT a, b FROM fx UNION SELECT b, a FROM fx UNION SELECT a, b FROM cr UNION SELECT b, a FROM cr)"""

CURRENCY_COMPONENTS = "WITH RECURSIVE " + CURRENCY_EDGES + """,
reach(node, r) AS (SELECT a, a FROM und UNION SELECT reach.node, und.b FROM reach JOIN und ON reach.r = und.a),
comp AS (SELECT node, min(r) AS component FROM reach GROUP BY node)
SELECT node AS currency, component, count(*) OVER (PARTITION BY component) AS size FROM comp"""

CONVERSION_HOPS = "WITH RECURSIVE " + CURRENCY_EDGES + """,
bfs(currency, hops) AS (
  SELECT DISTINCT a, 0 FROM und WHERE a = 'USD'
  UNION
  SELECT und.b, bfs.hops + 1 FROM bfs JOIN und ON und.a = bfs.currency WHERE bfs.hops < 64
),
d AS (SELECT currency, min(hops) AS hops FROM bfs GROUP BY currency)
SELECT d.currency, CAST(d.hops AS BIGINT) AS hops,
  (SELECT min(n.currency) FROM und JOIN d n ON n.currency = und.b WHERE und.a = d.currency AND n.hops = d.hops - 1) AS via
FROM d"""

# Name -> reference SQL, for the jobs that have one.
BY_QUERY = {
    "avg_notional": AVG_NOTIONAL,
    "window_avg_notional_15s": WINDOW_AVG_NOTIONAL_15S,
    "ohlcv_1m": OHLCV_1M,
    "vwap_daily": VWAP_DAILY,
    "sliding_vwap_1m": SLIDING_VWAP_1M,
    "top_symbols_by_notional": TOP_SYMBOLS_BY_NOTIONAL,
    "last_trade_per_symbol": LAST_TRADE_PER_SYMBOL,
    "symbol_day_stats": SYMBOL_DAY_STATS,
    "trade_returns": TRADE_RETURNS,
    "price_jumps": PRICE_JUMPS,
    "ewma_price": EWMA_PRICE,
    "trading_sessions": TRADING_SESSIONS,
    "activity_by_kind_hourly": ACTIVITY_BY_KIND_HOURLY,
    "notional_rollup": NOTIONAL_ROLLUP,
    "unlisted_symbols": UNLISTED_SYMBOLS,
    "ingest_lag_hourly": INGEST_LAG_HOURLY,
    "batch_quality_report": BATCH_QUALITY_REPORT,
    "identical_trades": IDENTICAL_TRADES,
    "condition_code_counts": CONDITION_CODE_COUNTS,
    "directory_current": DIRECTORY_CURRENT,
    "directory_conflicts": DIRECTORY_CONFLICTS,
    "summary_latest_revision": SUMMARY_LATEST_REVISION,
    "summary_revision_churn": SUMMARY_REVISION_CHURN,
    "summary_detail_reconcile": SUMMARY_DETAIL_RECONCILE,
    "valid_tickers": VALID_TICKERS,
    "rejected_tickers": REJECTED_TICKERS,
    "topic_gaps": TOPIC_GAPS,
    "topic_offset_audit": TOPIC_OFFSET_AUDIT,
    "topic_retry_duplicates": TOPIC_RETRY_DUPLICATES,
    "realized_volatility_hourly": REALIZED_VOLATILITY_HOURLY,
    "return_correlation": RETURN_CORRELATION,
    "cross_exchange_spread": CROSS_EXCHANGE_SPREAD,
    "ohlcv_1m_filled": OHLCV_1M_FILLED,
    "usd_notional_asof": USD_NOTIONAL_ASOF,
    "currency_components": CURRENCY_COMPONENTS,
    "conversion_hops": CONVERSION_HOPS,
}
