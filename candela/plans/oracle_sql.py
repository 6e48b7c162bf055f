"""Reference SQL (DuckDB dialect) stating what each job returns.

Each constant is a complete query over the raw tables, registered as views
under their table names. Tests run them next to the Spark jobs and compare
the results; the jobs themselves never use this SQL.
"""

# ---------------------------------------------------------------- shared parts

_STRIP_CSV = "CASE WHEN ends_with({c}, '.csv') THEN {c}[1:length({c}) - 4] ELSE {c} END"
_UTC_TS = "timezone('UTC', TRY_CAST({c} AS TIMESTAMPTZ))"
_DAY_FIRST = "'^([0-9]{1,2})[^0-9]([0-9]{1,2})[^0-9]([0-9]{4})$'"
_LOCALE = "TRY_CAST(replace(replace({c}, '.', ''), ',', '.') AS DECIMAL(18,8))"

CANDLE_BARS = f"""
candle_bars AS (
  SELECT symbol, symbol_id, bar_start, bar_end, first_trade_at, last_trade_at,
         open, high, low, close, volume, trades, source_file
  FROM (
    SELECT *, row_number() OVER (PARTITION BY symbol, bar_start ORDER BY line_no) AS rn
    FROM (
      SELECT line_no, source_file,
             {_STRIP_CSV.format(c="s")} AS symbol,
             {_STRIP_CSV.format(c="source_file")} AS symbol_id,
             {_UTC_TS.format(c="time_period_start")} AS bar_start,
             {_UTC_TS.format(c="time_period_end")} AS bar_end,
             {_UTC_TS.format(c="time_open")} AS first_trade_at,
             {_UTC_TS.format(c="time_close")} AS last_trade_at,
             TRY_CAST(price_open AS DECIMAL(18,8)) AS open,
             TRY_CAST(price_high AS DECIMAL(18,8)) AS high,
             TRY_CAST(price_low AS DECIMAL(18,8)) AS low,
             TRY_CAST(price_close AS DECIMAL(18,8)) AS close,
             TRY_CAST(volume_traded AS DECIMAL(28,8)) AS volume,
             TRY_CAST(trades_count AS BIGINT) AS trades
      FROM (SELECT *, CASE WHEN starts_with(source_file, 'BINANCE_SPOT_')
                           THEN source_file[14:] ELSE source_file END AS s
            FROM candle_rows) r
    ) t
    WHERE bar_start IS NOT NULL
  ) d
  WHERE rn = 1
)"""

QUOTE_BARS = f"""
quote_lines AS (
  SELECT line_no, {_STRIP_CSV.format(c="source_file")} AS symbol,
         CAST(try_strptime(regexp_extract(fecha, {_DAY_FIRST}, 3) || '-' ||
                           regexp_extract(fecha, {_DAY_FIRST}, 2) || '-' ||
                           regexp_extract(fecha, {_DAY_FIRST}, 1), '%Y-%m-%d') AS TIMESTAMP) AS bar_start,
         {_LOCALE.format(c="apertura")} AS open, {_LOCALE.format(c="maximo")} AS high,
         {_LOCALE.format(c="minimo")} AS low, {_LOCALE.format(c="ultimo")} AS close,
         var_pct AS change_text
  FROM quote_rows
),
quote_bars AS (
  SELECT symbol, bar_start, open, high, low, close, change_text,
         row_number() OVER (PARTITION BY symbol ORDER BY bar_start DESC) - 1 AS idx,
         year(bar_start) AS year, month(bar_start) AS month, day(bar_start) AS day
  FROM (
    SELECT *, row_number() OVER (PARTITION BY symbol, bar_start ORDER BY line_no) AS rn
    FROM quote_lines WHERE bar_start IS NOT NULL
  ) d
  WHERE rn = 1
)"""

TRADES = """
trades AS (
  SELECT trade_id, symbol_id, timezone('UTC', ts) AS ts, price, size, taker_side,
         timezone('UTC', received_at) AS received_at
  FROM trade_ticks
  QUALIFY row_number() OVER (PARTITION BY trade_id ORDER BY received_at, symbol_id, ts, price, size,
                                                           taker_side NULLS FIRST) = 1
)"""


def _trade_bars(unit: str, length: str) -> str:
    return f"""
bars AS (
  SELECT symbol_id, date_trunc('{unit}', ts) AS bar_start,
         date_trunc('{unit}', ts) + INTERVAL {length} AS bar_end,
         first(price ORDER BY ts, trade_id) AS open, max(price) AS high, min(price) AS low,
         last(price ORDER BY ts, trade_id) AS close,
         CAST(sum(size) AS DECIMAL(28,8)) AS volume, count(*) AS trades
  FROM trades GROUP BY 1, 2
)"""


DAILY_TRADE_BARS = _trade_bars("day", "1 DAY")

# json_type fails on malformed text and DuckDB does not short-circuit AND, so guard its input.
_IS_ARRAY = "coalesce(json_type(CASE WHEN json_valid(body) THEN body END) = 'ARRAY', false)"
_VALID = f"status_code = 200 AND {_IS_ARRAY}"

HISTORY_BARS = f"""
history_bars AS (
  SELECT response_id, symbol_id, period_id, timezone('UTC', fetched_at) AS fetched_at, limit_n,
         {_UTC_TS.format(c="b->>'time_period_start'")} AS bar_start,
         {_UTC_TS.format(c="b->>'time_period_end'")} AS bar_end,
         {_UTC_TS.format(c="b->>'time_open'")} AS first_trade_at,
         {_UTC_TS.format(c="b->>'time_close'")} AS last_trade_at,
         TRY_CAST(b->>'price_open' AS DECIMAL(18,8)) AS open,
         TRY_CAST(b->>'price_high' AS DECIMAL(18,8)) AS high,
         TRY_CAST(b->>'price_low' AS DECIMAL(18,8)) AS low,
         TRY_CAST(b->>'price_close' AS DECIMAL(18,8)) AS close,
         TRY_CAST(b->>'volume_traded' AS DECIMAL(28,8)) AS volume,
         TRY_CAST(b->>'trades_count' AS BIGINT) AS trades
  FROM (SELECT *, unnest(CAST(body AS JSON[])) AS b FROM history_responses WHERE {_VALID}) r
)"""

NEW_PAIRS = """
new_pairs AS (
  SELECT base, symbol_id, quote, data_start, pos FROM (
    SELECT c.asset_id_base AS base, c.symbol_id, c.asset_id_quote AS quote, c.data_start, c.pos,
           row_number() OVER (PARTITION BY c.asset_id_base
                              ORDER BY e.list_pos, c.pos, c.symbol_id, c.asset_id_quote, c.data_start) AS rn
    FROM symbol_catalog c LEFT JOIN exchanges e ON e.exchange_id = c.exchange
    WHERE c.exchange IN ('BINANCE') AND c.symbol_id IS NOT NULL AND c.asset_id_base IS NOT NULL
      AND c.asset_id_quote IS NOT NULL AND c.data_start IS NOT NULL
      AND split_part(c.data_start, '-', 1) = '2021'
      AND c.asset_id_quote IN ('USDT', 'USDC', 'BUSD', 'UST')
  ) s WHERE rn = 1
)"""

SELECTED_HISTORY = f"""
{HISTORY_BARS.strip()},
{NEW_PAIRS.strip()},
latest AS (
  SELECT symbol_id, arg_max(response_id, (fetched_at, response_id)) AS response_id
  FROM history_responses
  WHERE {_VALID} AND period_id = '1DAY' AND symbol_id IN (SELECT symbol_id FROM new_pairs)
  GROUP BY symbol_id
),
selected AS (
  SELECT symbol_id, bar_start, bar_end, first_trade_at, last_trade_at, open, high, low, close,
         volume, trades
  FROM (
    SELECT h.*, row_number() OVER (PARTITION BY h.symbol_id ORDER BY h.bar_start) AS rn
    FROM history_bars h JOIN latest l USING (symbol_id, response_id)
    WHERE h.bar_start >= TIMESTAMP '2021-01-01 00:00:00'
  ) x WHERE rn <= limit_n
)"""


def _with(*parts: str) -> str:
    return "WITH " + ",\n".join(p.strip() for p in parts)


_MEAN = "sum({c})::DOUBLE / count({c})"

# ---------------------------------------------------------------- candle feed

PEAK_HIGH_SQL = _with(CANDLE_BARS) + """
SELECT b.symbol, b.high AS max_high FROM candle_bars b
JOIN (SELECT symbol, max(high) AS m FROM candle_bars GROUP BY symbol) x
  ON b.symbol = x.symbol AND b.high = x.m"""

TROUGH_LOW_SQL = _with(CANDLE_BARS) + """
SELECT b.symbol, b.low AS min_low FROM candle_bars b
JOIN (SELECT symbol, min(low) AS m FROM candle_bars GROUP BY symbol) x
  ON b.symbol = x.symbol AND b.low = x.m"""

LOWEST_CLOSE_DAY_SQL = _with(CANDLE_BARS) + """
SELECT b.symbol, b.close AS min_close, CAST(day(b.bar_start) AS INTEGER) AS day FROM candle_bars b
JOIN (SELECT symbol, min(close) AS m FROM candle_bars GROUP BY symbol) x
  ON b.symbol = x.symbol AND b.close = x.m"""

PRICE_EXTREMES_SQL = _with(CANDLE_BARS) + """
SELECT symbol, max(high) AS max_high, min(low) AS min_low, max(close) AS max_close,
       min(close) AS min_close
FROM candle_bars GROUP BY symbol"""

AVG_CLOSE_SQL = _with(CANDLE_BARS) + f"""
SELECT symbol, {_MEAN.format(c="close")} AS avg_close FROM candle_bars GROUP BY symbol"""

AVG_HIGH_SQL = _with(CANDLE_BARS) + f"""
SELECT symbol, {_MEAN.format(c="high")} AS avg_high FROM candle_bars GROUP BY symbol"""

AVG_LOW_SQL = _with(CANDLE_BARS) + f"""
SELECT symbol, {_MEAN.format(c="low")} AS avg_low FROM candle_bars GROUP BY symbol"""

_LOWEST = """
lowest AS (
  SELECT b.symbol, b.close AS min_close, CAST(day(b.bar_start) AS INTEGER) AS day FROM candle_bars b
  JOIN (SELECT symbol, min(close) AS m FROM candle_bars GROUP BY symbol) x
    ON b.symbol = x.symbol AND b.close = x.m
)"""

AVG_LOWEST_CLOSE_BY_DAY_SQL = _with(CANDLE_BARS, _LOWEST) + f"""
SELECT day, {_MEAN.format(c="min_close")} AS avg_min_close FROM lowest GROUP BY day"""


def _ranked(inner: str, order: str, cols: str, n: int = 20) -> str:
    return f"""
SELECT CAST(row_number() OVER (ORDER BY {order}) AS INTEGER) AS position, {cols}
FROM ({inner}) q ORDER BY {order} LIMIT {n}"""


RANK_BY_PEAK_SQL = _with(CANDLE_BARS) + _ranked("""
SELECT b.symbol, b.high AS max_high FROM candle_bars b
JOIN (SELECT symbol, max(high) AS m FROM candle_bars GROUP BY symbol) x
  ON b.symbol = x.symbol AND b.high = x.m""", "max_high DESC, symbol", "symbol, max_high")

RANK_BY_TROUGH_SQL = _with(CANDLE_BARS) + _ranked("""
SELECT b.symbol, b.low AS min_low FROM candle_bars b
JOIN (SELECT symbol, min(low) AS m FROM candle_bars GROUP BY symbol) x
  ON b.symbol = x.symbol AND b.low = x.m""", "min_low, symbol", "symbol, min_low")

RANK_BY_AVG_HIGH_SQL = _with(CANDLE_BARS) + _ranked(f"""
SELECT symbol, {_MEAN.format(c="high")} AS avg_high FROM candle_bars GROUP BY symbol
HAVING count(high) > 0""", "avg_high, symbol", "symbol, avg_high")

RANK_BY_AVG_LOW_SQL = _with(CANDLE_BARS) + _ranked(f"""
SELECT symbol, {_MEAN.format(c="low")} AS avg_low FROM candle_bars GROUP BY symbol
HAVING count(low) > 0""", "avg_low DESC, symbol", "symbol, avg_low")

RANK_BY_LOWEST_CLOSE_SQL = _with(CANDLE_BARS, _LOWEST) + _ranked(
    "SELECT * FROM lowest", "min_close, symbol, day", "symbol, min_close, day")

RANK_DAYS_BY_LOWEST_CLOSE_SQL = _with(CANDLE_BARS, _LOWEST) + _ranked(
    f"SELECT day, {_MEAN.format(c='min_close')} AS avg_min_close FROM lowest GROUP BY day",
    "avg_min_close, day", "day, avg_min_close")

SERIES_ROW_INDEX_SQL = _with(CANDLE_BARS) + """
SELECT symbol, bar_start, close,
       row_number() OVER (PARTITION BY symbol ORDER BY bar_start) - 1 AS idx
FROM candle_bars"""

CANDLE_HISTORY_TO_PEAK_SQL = _with(CANDLE_BARS) + """
SELECT b.symbol, b.bar_start, b.open, b.high, b.low, b.close FROM candle_bars b
JOIN (SELECT c.symbol, min(c.bar_start) AS k FROM candle_bars c
      JOIN (SELECT symbol, max(high) AS m FROM candle_bars GROUP BY symbol) x
        ON c.symbol = x.symbol AND c.high = x.m
      GROUP BY c.symbol) p
  ON b.symbol = p.symbol AND b.bar_start <= p.k"""

CANDLE_CLOSES_AT_OR_ABOVE_MEAN_SQL = _with(CANDLE_BARS) + """
SELECT b.symbol, b.bar_start, b.close FROM candle_bars b
JOIN (SELECT symbol, sum(close) AS total, count(close) AS n FROM candle_bars GROUP BY symbol) s
  ON b.symbol = s.symbol
WHERE b.close IS NOT NULL AND s.n > 0 AND b.close * s.n >= s.total"""

CANDLE_AVG_CLOSE_MONTHLY_SQL = _with(CANDLE_BARS) + f"""
SELECT symbol, CAST(year(bar_start) AS INTEGER) AS year, CAST(month(bar_start) AS INTEGER) AS month,
       {_MEAN.format(c="close")} AS avg_close
FROM candle_bars GROUP BY 1, 2, 3"""

CANDLE_BARS_AT_MIN_CLOSE_SQL = _with(CANDLE_BARS) + """
SELECT b.symbol, b.bar_start, b.open, b.high, b.low, b.close FROM candle_bars b
JOIN (SELECT symbol, min(close) AS m FROM candle_bars GROUP BY symbol) x
  ON b.symbol = x.symbol AND b.close = x.m"""

FIRST_BARS_PER_SYMBOL_SQL = _with(CANDLE_BARS) + """
SELECT symbol, bar_start, open, high, low, close FROM (
  SELECT *, row_number() OVER (PARTITION BY symbol ORDER BY bar_start) AS rn
  FROM candle_bars WHERE bar_start >= TIMESTAMP '2021-01-01 00:00:00'
) t WHERE rn <= 100"""

NORMALIZE_CANDLE_FILES_SQL = _with(CANDLE_BARS) + """
SELECT symbol, symbol_id, bar_start, bar_end, first_trade_at, last_trade_at, open, high, low, close,
       volume, trades
FROM candle_bars"""

VALIDATE_CANDLE_ROWS_SQL = """
WITH typed AS (
  SELECT source_file, line_no, time_period_start,
         TRY_CAST(time_period_start AS TIMESTAMPTZ) AS ts,
         TRY_CAST(price_open AS DECIMAL(18,8)) AS o, TRY_CAST(price_high AS DECIMAL(18,8)) AS h,
         TRY_CAST(price_low AS DECIMAL(18,8)) AS l, TRY_CAST(price_close AS DECIMAL(18,8)) AS c,
         CASE WHEN time_period_start IS NOT NULL THEN
           min(line_no) OVER (PARTITION BY source_file, time_period_start) END AS first_line
  FROM candle_rows
)
SELECT source_file, line_no, reason FROM (
  SELECT source_file, line_no,
         CASE WHEN ts IS NULL OR o IS NULL OR h IS NULL OR l IS NULL OR c IS NULL THEN 'unparsable'
              WHEN line_no > first_line THEN 'duplicate'
              WHEN h < o OR h < c OR h < l OR l > o OR l > c THEN 'inconsistent' END AS reason
  FROM typed
) r WHERE reason IS NOT NULL"""

_SYMBOL_REPORT_PARTS = f"""
peaks AS (
  SELECT b.symbol, b.high AS v FROM candle_bars b
  JOIN (SELECT symbol, max(high) AS m FROM candle_bars GROUP BY symbol) x
    ON b.symbol = x.symbol AND b.high = x.m
),
troughs AS (
  SELECT b.symbol, b.low AS v FROM candle_bars b
  JOIN (SELECT symbol, min(low) AS m FROM candle_bars GROUP BY symbol) x
    ON b.symbol = x.symbol AND b.low = x.m
)"""

SYMBOL_EXTREMES_REPORT_SQL = _with(CANDLE_BARS, _SYMBOL_REPORT_PARTS) + f"""
SELECT 'peak' AS result, position, symbol, value FROM (
  SELECT CAST(row_number() OVER (ORDER BY v DESC, symbol) AS INTEGER) AS position, symbol,
         CAST(v AS DOUBLE) AS value
  FROM peaks ORDER BY v DESC, symbol LIMIT 20) p
UNION ALL
SELECT 'trough', position, symbol, value FROM (
  SELECT CAST(row_number() OVER (ORDER BY v, symbol) AS INTEGER) AS position, symbol,
         CAST(v AS DOUBLE) AS value
  FROM troughs ORDER BY v, symbol LIMIT 20) t
UNION ALL
SELECT 'avg_close', CAST(NULL AS INTEGER), symbol, {_MEAN.format(c="close")}
FROM candle_bars GROUP BY symbol"""

SYMBOL_AVERAGES_REPORT_SQL = _with(CANDLE_BARS, _LOWEST) + f"""
SELECT 'avg_high' AS result, position, symbol, CAST(NULL AS INTEGER) AS day, value FROM (
  SELECT CAST(row_number() OVER (ORDER BY v, symbol) AS INTEGER) AS position, symbol, v AS value
  FROM (SELECT symbol, {_MEAN.format(c="high")} AS v FROM candle_bars GROUP BY symbol
        HAVING count(high) > 0) a
  ORDER BY v, symbol LIMIT 20) p
UNION ALL
SELECT 'avg_low', position, symbol, CAST(NULL AS INTEGER), value FROM (
  SELECT CAST(row_number() OVER (ORDER BY v DESC, symbol) AS INTEGER) AS position, symbol, v AS value
  FROM (SELECT symbol, {_MEAN.format(c="low")} AS v FROM candle_bars GROUP BY symbol
        HAVING count(low) > 0) a
  ORDER BY v DESC, symbol LIMIT 20) q
UNION ALL
SELECT 'lowest_close', position, symbol, day, value FROM (
  SELECT CAST(row_number() OVER (ORDER BY min_close, symbol, day) AS INTEGER) AS position, symbol, day,
         CAST(min_close AS DOUBLE) AS value
  FROM lowest ORDER BY min_close, symbol, day LIMIT 20) r
UNION ALL
SELECT 'day_avg', position, CAST(NULL AS VARCHAR), day, value FROM (
  SELECT CAST(row_number() OVER (ORDER BY v, day) AS INTEGER) AS position, day, v AS value
  FROM (SELECT day, {_MEAN.format(c="min_close")} AS v FROM lowest GROUP BY day) d
  ORDER BY v, day LIMIT 20) s"""

# ---------------------------------------------------------------- quote feed

_QUOTE_DETAIL = ("symbol, bar_start, idx, open, high, low, close, change_text, "
                 "CAST(year AS INTEGER) AS year, CAST(month AS INTEGER) AS month, "
                 "CAST(day AS INTEGER) AS day")


def _quote_at(col: str, agg: str) -> str:
    return _with(QUOTE_BARS) + f"""
SELECT {_QUOTE_DETAIL} FROM quote_bars b
WHERE b.{col} = (SELECT {agg}({col}) FROM quote_bars x WHERE x.symbol = b.symbol)"""


BARS_AT_MAX_CLOSE_SQL = _quote_at("close", "max")
BARS_AT_MIN_CLOSE_SQL = _quote_at("close", "min")
BARS_AT_MAX_HIGH_SQL = _quote_at("high", "max")
BARS_AT_MIN_LOW_SQL = _quote_at("low", "min")


def _quote_history(col: str, agg: str) -> str:
    return f"""
reach AS (
  SELECT b.symbol, min(b.bar_start) AS k FROM quote_bars b
  WHERE b.{col} = (SELECT {agg}({col}) FROM quote_bars x WHERE x.symbol = b.symbol)
  GROUP BY b.symbol
),
history AS (
  SELECT b.* FROM quote_bars b JOIN reach r ON b.symbol = r.symbol AND b.bar_start <= r.k
)"""


HISTORY_TO_PEAK_SQL = _with(QUOTE_BARS, _quote_history("high", "max")) + f"""
SELECT {_QUOTE_DETAIL} FROM history"""

HISTORY_TO_TROUGH_SQL = _with(QUOTE_BARS, _quote_history("low", "min")) + f"""
SELECT {_QUOTE_DETAIL} FROM history"""

_ABOVE_MEAN = """
above AS (
  SELECT b.* FROM quote_bars b
  JOIN (SELECT symbol, sum(close) AS total, count(close) AS n FROM quote_bars GROUP BY symbol) s
    ON b.symbol = s.symbol
  WHERE b.close IS NOT NULL AND s.n > 0 AND b.close * s.n >= s.total
)"""

CLOSES_AT_OR_ABOVE_MEAN_SQL = _with(QUOTE_BARS, _ABOVE_MEAN) + """
SELECT symbol, bar_start, idx, CAST(year AS INTEGER) AS year, CAST(month AS INTEGER) AS month,
       CAST(day AS INTEGER) AS day, close
FROM above"""

AVG_CLOSE_ALL_TIME_SQL = _with(QUOTE_BARS) + f"""
SELECT symbol, {_MEAN.format(c="close")} AS avg_close FROM quote_bars GROUP BY symbol"""

_MONTHLY = f"""
monthly AS (
  SELECT symbol, CAST(year(bar_start) AS INTEGER) AS year, CAST(month(bar_start) AS INTEGER) AS month,
         {_MEAN.format(c="close")} AS avg_close
  FROM quote_bars GROUP BY 1, 2, 3
)"""

AVG_CLOSE_MONTHLY_SQL = _with(QUOTE_BARS, _MONTHLY) + """
SELECT symbol, year, month, avg_close FROM monthly"""

QUOTE_PRICE_EXTREMES_SQL = _with(QUOTE_BARS) + """
SELECT symbol, max(high) AS max_high, min(low) AS min_low, max(close) AS max_close,
       min(close) AS min_close
FROM quote_bars GROUP BY symbol"""

RANK_INSTRUMENTS_BY_PEAK_SQL = _with(QUOTE_BARS) + _ranked(
    "SELECT symbol, max(high) AS max_high FROM quote_bars GROUP BY symbol HAVING count(high) > 0",
    "max_high DESC, symbol", "symbol, max_high")

RECENT_CLOSES_ABOVE_MEAN_SQL = _with(QUOTE_BARS, _ABOVE_MEAN) + """
SELECT symbol, position, bar_start, idx, close FROM (
  SELECT *, CAST(row_number() OVER (PARTITION BY symbol ORDER BY bar_start DESC) AS INTEGER) AS position
  FROM above) t
WHERE position <= 20"""

RECENT_MONTHLY_AVG_CLOSE_SQL = _with(QUOTE_BARS, _MONTHLY) + """
SELECT symbol, position, year, month, avg_close FROM (
  SELECT *, CAST(row_number() OVER (PARTITION BY symbol ORDER BY year DESC, month DESC) AS INTEGER)
           AS position
  FROM monthly) t
WHERE position <= 20"""

RECENT_HISTORY_TO_PEAK_SQL = _with(QUOTE_BARS, _quote_history("high", "max")) + """
SELECT symbol, position, bar_start, high, close FROM (
  SELECT *, CAST(row_number() OVER (PARTITION BY symbol ORDER BY bar_start DESC) AS INTEGER) AS position
  FROM history) t
WHERE position <= 20"""

RECENT_HISTORY_TO_TROUGH_SQL = _with(QUOTE_BARS, _quote_history("low", "min")) + """
SELECT symbol, position, bar_start, low, close FROM (
  SELECT *, CAST(row_number() OVER (PARTITION BY symbol ORDER BY bar_start DESC) AS INTEGER) AS position
  FROM history) t
WHERE position <= 20"""

_STAGED = f"""
staged AS (
  SELECT {_STRIP_CSV.format(c="source_file")} AS symbol, line_no - 1 AS idx,
         fecha, ultimo, apertura, maximo, minimo, var_pct AS var,
         CASE WHEN regexp_full_match(fecha[7:10], '[0-9]+') THEN TRY_CAST(fecha[7:10] AS INTEGER) END AS year,
         CASE WHEN regexp_full_match(fecha[4:5], '[0-9]+') THEN TRY_CAST(fecha[4:5] AS INTEGER) END AS month,
         CASE WHEN regexp_full_match(fecha[1:2], '[0-9]+') THEN TRY_CAST(fecha[1:2] AS INTEGER) END AS day
  FROM quote_rows
)"""

STAGE_QUOTE_FILES_SQL = _with(_STAGED) + """
SELECT symbol, idx, fecha, ultimo, apertura, maximo, minimo, var, year, month, day FROM staged"""

CONVERT_QUOTE_NUMBERS_SQL = _with(_STAGED) + f"""
SELECT symbol, idx, fecha, {_LOCALE.format(c="ultimo")} AS ultimo,
       {_LOCALE.format(c="apertura")} AS apertura, {_LOCALE.format(c="maximo")} AS maximo,
       {_LOCALE.format(c="minimo")} AS minimo, var, year, month, day
FROM staged"""

NORMALIZE_QUOTE_FILES_SQL = _with(QUOTE_BARS) + """
SELECT symbol, bar_start, open, high, low, close, change_text, idx FROM quote_bars"""

UNIFIED_BARS_SQL = _with(CANDLE_BARS, QUOTE_BARS) + """
SELECT 'candle' AS feed, symbol, bar_start, open, high, low, close FROM candle_bars
UNION ALL
SELECT 'quote', symbol, bar_start, open, high, low, close FROM quote_bars"""

# ---------------------------------------------------------------- catalog and downloads

EXPORT_SYMBOL_CATALOG_SQL = """
SELECT exchange, symbol_id AS id, data_start FROM symbol_catalog WHERE data_start IS NOT NULL"""

SELECT_NEW_PAIRS_SQL = _with(NEW_PAIRS) + """
SELECT base, symbol_id, quote, data_start, pos FROM new_pairs"""

PAIRS_BY_BASE_SQL = """
SELECT c.asset_id_base AS base, count(*) AS n_pairs,
       string_agg(c.symbol_id, ',' ORDER BY coalesce(e.list_pos, 1 << 62), c.pos, c.symbol_id) AS symbol_ids
FROM symbol_catalog c LEFT JOIN exchanges e ON e.exchange_id = c.exchange
WHERE c.asset_id_base IS NOT NULL
GROUP BY c.asset_id_base"""

CATALOG_INCOMPLETE_RECORDS_SQL = """
SELECT exchange, pos, symbol_id,
       concat_ws(',', CASE WHEN asset_id_base IS NULL THEN 'asset_id_base' END,
                      CASE WHEN asset_id_quote IS NULL THEN 'asset_id_quote' END,
                      CASE WHEN data_start IS NULL THEN 'data_start' END) AS missing
FROM symbol_catalog
WHERE asset_id_base IS NULL OR asset_id_quote IS NULL OR data_start IS NULL"""

CANDLES_FOR_PAIRS_SQL = _with(CANDLE_BARS, NEW_PAIRS) + """
SELECT symbol, bar_start, open, high, low, close FROM candle_bars
WHERE source_file IN (SELECT symbol_id || '.csv' FROM new_pairs)"""

AVG_CLOSE_OF_NEW_PAIRS_SQL = _with(CANDLE_BARS, NEW_PAIRS) + f"""
SELECT p.symbol_id, {_MEAN.format(c="b.close")} AS avg_close
FROM candle_bars b JOIN new_pairs p ON b.source_file = p.symbol_id || '.csv'
GROUP BY p.symbol_id"""

FLATTEN_HISTORY_RESPONSES_SQL = _with(HISTORY_BARS) + """
SELECT response_id, symbol_id, period_id, fetched_at, bar_start, bar_end, first_trade_at,
       last_trade_at, open, high, low, close, volume, trades
FROM history_bars"""

FAILED_HISTORY_REQUESTS_SQL = f"""
SELECT response_id, symbol_id, status_code, reason FROM (
  SELECT response_id, symbol_id, status_code,
         CASE WHEN status_code <> 200 THEN 'status'
              WHEN NOT {_IS_ARRAY} THEN 'invalid_body'
              WHEN json_array_length(CASE WHEN json_valid(body) THEN body ELSE '[0]' END) = 0
                   THEN 'empty' END AS reason
  FROM history_responses) r
WHERE reason IS NOT NULL"""

DOWNLOAD_SELECTED_HISTORY_SQL = _with(SELECTED_HISTORY) + """
SELECT * FROM selected"""

ACQUIRE_MARKET_DATA_SQL = DOWNLOAD_SELECTED_HISTORY_SQL

UPSERT_CANDLE_HISTORY_SQL = _with(HISTORY_BARS) + """
SELECT symbol_id, period_id, bar_start, bar_end, first_trade_at, last_trade_at, open, high, low, close,
       volume, trades, response_id
FROM history_bars
QUALIFY row_number() OVER (PARTITION BY symbol_id, period_id, bar_start
                           ORDER BY fetched_at DESC, response_id DESC) = 1"""

PLAN_HISTORY_REQUESTS_SQL = _with(HISTORY_BARS, NEW_PAIRS) + f"""
SELECT p.symbol_id, coalesce(strftime(b.newest, '%Y-%m-%dT%H:%M:%S'), '2021-01-01T00:00:00') AS time_start,
       CASE WHEN b.newest IS NOT NULL THEN 'continue' WHEN r.valid > 0 THEN 'empty'
            WHEN r.symbol_id IS NOT NULL THEN 'failed' ELSE 'new' END AS reason, r.last_status
FROM (SELECT DISTINCT symbol_id FROM new_pairs) p
LEFT JOIN (SELECT symbol_id, max(bar_start) AS newest FROM history_bars WHERE period_id = '1DAY' GROUP BY 1) b
  USING (symbol_id)
LEFT JOIN (SELECT symbol_id, count(*) FILTER ({_VALID}) AS valid,
                  arg_max(status_code, (fetched_at, response_id)) AS last_status
           FROM history_responses WHERE period_id = '1DAY' GROUP BY 1) r USING (symbol_id)"""

# New pairs of every listed venue instead of one.
_ANY_VENUE = ("c.exchange IN ('BINANCE')", "e.exchange_id IS NOT NULL")

REBUILD_FROM_SAVED_RESPONSES_SQL = _with(SELECTED_HISTORY).replace(*_ANY_VENUE) + f"""
SELECT p.base, split_part(p.symbol_id, '_', 1) AS exchange, p.symbol_id, count(s.symbol_id) AS bars,
       min(s.bar_start) AS first_bar, max(s.bar_start) AS last_bar, max(s.high) AS max_high, min(s.low) AS min_low,
       {_MEAN.format(c="s.close")} AS avg_close
FROM new_pairs p LEFT JOIN selected s ON s.symbol_id = p.symbol_id GROUP BY p.base, p.symbol_id"""

NEW_LISTING_PERFORMANCE_SQL = _with(CANDLE_BARS, NEW_PAIRS) + """,
days AS (
  SELECT symbol, CAST(bar_start AS DATE) AS day, arg_max(close, bar_start) AS close FROM candle_bars
  WHERE source_file IN (SELECT symbol_id || '.csv' FROM new_pairs) AND bar_start >= '2021-01-01' AND close > 0
  GROUP BY 1, 2),
aged AS (
  SELECT close, day, first_value(close) OVER w AS start, first_value(day) OVER w AS listed FROM days
  WINDOW w AS (PARTITION BY symbol ORDER BY day))
SELECT CAST(day - listed AS INTEGER) AS age_days, count(*) AS pairs,
       avg(close::DOUBLE / start::DOUBLE) AS avg_ratio, count(*) FILTER (close < start) AS below_start
FROM aged GROUP BY 1"""

# ---------------------------------------------------------------- whole price files

_QUOTE_PRICES = f"""
SELECT 'quote' AS feed, source_file, line_no,
       CAST(try_strptime(regexp_replace(fecha, {_DAY_FIRST}, '\\3-\\2-\\1'), '%Y-%m-%d') AS TIMESTAMP) AS bar_start,
       {_LOCALE.format(c="apertura")} AS open, {_LOCALE.format(c="maximo")} AS high,
       {_LOCALE.format(c="minimo")} AS low, {_LOCALE.format(c="ultimo")} AS close
FROM quote_rows"""

AUDIT_PRICE_FILES_SQL = f"""
WITH lines AS (
  SELECT 'candle' AS feed, source_file, line_no,
         CASE WHEN regexp_matches(time_period_start, '^\\s*[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}[T ][0-9]{{2}}:[0-9]{{2}}')
              THEN {_UTC_TS.format(c="time_period_start")} END AS bar_start,
         TRY_CAST(price_open AS DECIMAL(18,8)) AS open, TRY_CAST(price_high AS DECIMAL(18,8)) AS high,
         TRY_CAST(price_low AS DECIMAL(18,8)) AS low, TRY_CAST(price_close AS DECIMAL(18,8)) AS close
  FROM candle_rows UNION ALL {_QUOTE_PRICES}),
fates AS (
  SELECT *, CASE WHEN bar_start IS NULL THEN 'undated'
                 WHEN row_number() OVER (PARTITION BY feed, source_file, bar_start ORDER BY line_no) > 1 THEN 'repeated'
                 ELSE 'bar' END AS fate FROM lines)
SELECT feed, source_file, count(*) AS lines, count(*) FILTER (fate = 'undated') AS undated,
       count(*) FILTER (fate = 'repeated') AS repeated, count(*) FILTER (fate = 'bar') AS bars,
       count(*) FILTER (fate = 'bar' AND open + high + low + close IS NULL) AS unpriced,
       count(*) FILTER (fate = 'bar' AND open + high + low + close IS NOT NULL
                        AND (high < greatest(open, low, close) OR low > least(open, close))) AS inconsistent,
       min(bar_start) FILTER (fate = 'bar') AS first_bar, max(bar_start) FILTER (fate = 'bar') AS last_bar
FROM fates GROUP BY ALL"""

COMPARE_REFRESHED_CANDLE_FILES_SQL = _with(SELECTED_HISTORY) + f""",
files AS (
  SELECT symbol_id || '.csv' AS source_file, true AS refreshed, bar_start, high, low, close FROM selected
  UNION ALL
  SELECT source_file, false, {_UTC_TS.format(c="time_period_start")} AS bar_start, TRY_CAST(price_high AS DECIMAL(18,8)),
         TRY_CAST(price_low AS DECIMAL(18,8)), TRY_CAST(price_close AS DECIMAL(18,8))
  FROM candle_rows WHERE source_file NOT IN (SELECT symbol_id || '.csv' FROM latest) AND bar_start IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY source_file, bar_start ORDER BY line_no) = 1)
SELECT source_file, refreshed, count(*) AS bars, min(bar_start) AS first_bar, max(bar_start) AS last_bar,
       max(high) AS max_high, min(low) AS min_low, min(close) AS min_close, {_MEAN.format(c="high")} AS avg_high,
       {_MEAN.format(c="low")} AS avg_low, {_MEAN.format(c="close")} AS avg_close
FROM files GROUP BY ALL"""

SQL_OVER_BARS_SQL = _with(QUOTE_BARS) + """,
peaks AS (
  SELECT symbol, bar_start, close, max(close) OVER (PARTITION BY symbol ORDER BY bar_start) AS peak_close
  FROM quote_bars WHERE close > 0),
dated AS (
  SELECT *, min(bar_start) OVER (PARTITION BY symbol, peak_close) AS peak_start,
         1 - close::DOUBLE / peak_close::DOUBLE AS drawdown FROM peaks)
SELECT symbol, peak_start, peak_close, bar_start AS trough_start, close AS trough_close, drawdown FROM dated
QUALIFY row_number() OVER (PARTITION BY symbol ORDER BY drawdown DESC, bar_start) = 1"""

# ---------------------------------------------------------------- trades

DEDUPE_TRADE_TICKS_SQL = _with(TRADES) + """
SELECT trade_id, symbol_id, ts, price, size, taker_side, received_at FROM trades"""

DAILY_BARS_FROM_TRADES_SQL = _with(TRADES, DAILY_TRADE_BARS) + """
SELECT * FROM bars"""

HOURLY_BARS_FROM_TRADES_SQL = _with(TRADES, _trade_bars("hour", "1 HOUR")) + """
SELECT * FROM bars"""

MONTHLY_BARS_FROM_TRADES_SQL = _with(TRADES, _trade_bars("month", "1 MONTH")) + """
SELECT * FROM bars"""

RANK_PEAKS_FROM_TRADES_SQL = _with(TRADES, DAILY_TRADE_BARS) + _ranked("""
SELECT b.symbol_id, b.high AS max_high FROM bars b
JOIN (SELECT symbol_id, max(high) AS m FROM bars GROUP BY symbol_id) x
  ON b.symbol_id = x.symbol_id AND b.high = x.m""", "max_high DESC, symbol_id", "symbol_id, max_high")

RANK_TROUGHS_FROM_TRADES_SQL = _with(TRADES, DAILY_TRADE_BARS) + _ranked("""
SELECT b.symbol_id, b.low AS min_low FROM bars b
JOIN (SELECT symbol_id, min(low) AS m FROM bars GROUP BY symbol_id) x
  ON b.symbol_id = x.symbol_id AND b.low = x.m""", "min_low, symbol_id", "symbol_id, min_low")

AVG_DAILY_CLOSE_FROM_TRADES_SQL = _with(TRADES, DAILY_TRADE_BARS) + f"""
SELECT symbol_id, {_MEAN.format(c="close")} AS avg_close FROM bars GROUP BY symbol_id"""

AVG_LOWEST_CLOSE_BY_DAY_FROM_TRADES_SQL = _with(TRADES, DAILY_TRADE_BARS) + f"""
SELECT CAST(day(b.bar_start) AS INTEGER) AS day, {_MEAN.format(c="b.close")} AS avg_min_close
FROM bars b JOIN (SELECT symbol_id, min(close) AS m FROM bars GROUP BY symbol_id) x
  ON b.symbol_id = x.symbol_id AND b.close = x.m
GROUP BY 1"""

STREAM_BARS_FROM_TRADES_SQL = DAILY_BARS_FROM_TRADES_SQL

STREAM_PRICE_EXTREMES_SQL = _with(TRADES) + """
SELECT symbol_id, max(price) AS max_price, min(price) AS min_price, count(*) AS trades,
       max(ts) AS last_ts
FROM trades GROUP BY symbol_id"""

# ---------------------------------------------------------------- the market as a whole

MERGE_DAILY_HISTORY_SQL = _with(CANDLE_BARS, HISTORY_BARS, TRADES, DAILY_TRADE_BARS) + """,
sources AS (
  SELECT 1 AS pref, 'download' AS source, symbol_id, bar_start, open, high, low, close, volume, trades
  FROM history_bars WHERE period_id = '1DAY'
  QUALIFY row_number() OVER (PARTITION BY symbol_id, bar_start ORDER BY fetched_at DESC, response_id DESC) = 1
  UNION ALL SELECT 2, 'file', symbol_id, bar_start, open, high, low, close, volume, trades FROM candle_bars
  UNION ALL SELECT 3, 'trades', symbol_id, bar_start, open, high, low, close, volume, trades FROM bars)
SELECT symbol_id, bar_start, source, open, high, low, close, volume, trades,
       CAST(count(*) OVER same AS INTEGER) AS sources,
       CASE WHEN count(*) FILTER (close > 0) OVER same > 1
            THEN (max(close) FILTER (close > 0) OVER same)::DOUBLE / (min(close) FILTER (close > 0) OVER same)::DOUBLE - 1
       END AS close_spread
FROM sources WHERE bar_start IS NOT NULL
WINDOW same AS (PARTITION BY symbol_id, bar_start)
QUALIFY row_number() OVER (PARTITION BY symbol_id, bar_start ORDER BY open + high + low + close IS NULL, pref) = 1"""

COMPARE_COINS_WITH_MARKET_SQL = _with(CANDLE_BARS) + """,
days AS (
  SELECT symbol, CAST(bar_start AS DATE) AS day, arg_max(close, bar_start) AS close
  FROM candle_bars WHERE close > 0 GROUP BY 1, 2),
gains AS (
  SELECT d.symbol, d.day, d.close::DOUBLE / b.close::DOUBLE - 1 AS gain
  FROM days d JOIN days b ON b.symbol = d.symbol AND b.day + 1 = d.day),
both_sides AS (SELECT *, avg(gain) OVER (PARTITION BY day) AS market FROM gains)
SELECT symbol, count(*) AS days, avg(gain) AS avg_return, avg(market) AS market_return,
       CASE WHEN max(market) - min(market) > 1e-12 THEN covar_pop(gain, market) / var_pop(market) END AS beta,
       CASE WHEN max(market) - min(market) > 1e-12 AND max(gain) - min(gain) > 1e-12 THEN corr(gain, market) END AS correlation
FROM both_sides GROUP BY symbol"""

# Sums become doubles by way of text, which gives the nearest double.
TURNOVER_BY_MARKET_SQL = _with(TRADES) + """,
records AS (
  SELECT symbol_id, exchange, upper(trim(asset_id_quote)) AS quote FROM symbol_catalog
  QUALIFY row_number() OVER (PARTITION BY symbol_id ORDER BY exchange, pos) = 1),
placed AS (
  SELECT t.symbol_id, r.quote, r.exchange, CAST(date_trunc('month', t.ts) AS DATE) AS month,
         t.price * t.size::DECIMAL(20,8) AS value, upper(taker_side) AS side
  FROM trades t LEFT JOIN records r USING (symbol_id))
SELECT CASE grouping(quote, exchange, month) WHEN 3 THEN 'quote' WHEN 1 THEN 'exchange' ELSE 'month' END AS level,
       quote, exchange, month, count(DISTINCT symbol_id) AS pairs, count(*) AS trades, CAST(sum(value) AS VARCHAR)::DOUBLE AS turnover,
       coalesce(sum(value) FILTER (side = 'BUY'), 0)::DOUBLE / nullif(sum(value) FILTER (side IN ('BUY', 'SELL')), 0)::DOUBLE AS buy_share
FROM placed GROUP BY GROUPING SETS ((quote), (quote, exchange), (quote, exchange, month))"""


def by_query() -> dict[str, str]:
    """Query name -> reference SQL, for every job whose result SQL can state."""
    return {name[:-4].lower(): sql for name, sql in globals().items()
            if name.endswith("_SQL") and isinstance(sql, str)}
