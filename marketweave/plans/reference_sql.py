"""Reference SQL (DuckDB dialect) stating what the queries in `queries.py` return.

Each constant reads the landed tables registered as views under their table
names and states one query's answer the plain way: row by row recursion for
the exponential means, an ASOF join for currency rates, QUALIFY for
newest-row rules. The tests run them with DuckDB and compare with the Spark
plans. Parameters match the ones `queries.py` fixes (evaluation instant
2025-01-01T00:00Z, baseline cutoff 2024-06-30, ranges from 2024-01-01).
"""

from __future__ import annotations

NUMBER = r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?"
AS_OF = "TIMESTAMPTZ '2025-01-01 00:00:00+00'"
AS_OF_DATE = "DATE '2025-01-01'"
CUTOFF = "DATE '2024-06-30'"
RANGE_START = "DATE '2024-01-01'"
FIRST_LOAD = "TIMESTAMPTZ '2024-07-02 00:00:00+00'"
SECOND_LOAD = "TIMESTAMPTZ '2024-12-31 22:00:00+00'"


def _num(col: str) -> str:
    return f"CASE WHEN regexp_full_match(trim({col}), '{NUMBER}') THEN TRY_CAST(trim({col}) AS DOUBLE) END"


DAILY_TICKER = r"regexp_replace(source_file, '_raw\.csv$', '')"
FIRST_DAILY_TICKER = f"(SELECT min({DAILY_TICKER}) FROM landed_bars)"

# Typed daily bars: newest landing per (ticker, date), then numbers parsed.
BARS_CTE = f"""
keyed AS (
  SELECT {DAILY_TICKER} AS ticker,
         CASE WHEN regexp_full_match(substr(trim(bar_time), 1, 10), '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}')
              THEN CAST(try_strptime(substr(trim(bar_time), 1, 10), '%Y-%m-%d') AS DATE) END AS date,
         *
  FROM landed_bars
),
newest AS (
  SELECT * FROM keyed WHERE date IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY ticker, date ORDER BY load_id DESC, landed_at DESC) = 1
),
parsed AS (
  SELECT ticker, date, {_num('open')} AS open, {_num('high')} AS high, {_num('low')} AS low,
         {_num('close')} AS close, {_num('adj_close')} AS adj_close, {_num('volume')} AS volume,
         adj_close AS adj_text
  FROM newest
),
bars AS (
  SELECT ticker, date, open, high, low, close, adj_close, volume FROM parsed
  WHERE open IS NOT NULL AND high IS NOT NULL AND low IS NOT NULL AND close IS NOT NULL AND volume IS NOT NULL
    AND (adj_text IS NULL OR adj_close IS NOT NULL)
)"""

CONVERTED_CTE = BARS_CTE + """,
rates AS (SELECT rate_date, close AS rate FROM fx_rates WHERE close IS NOT NULL),
matched AS (
  SELECT b.*, CASE WHEN b.ticker LIKE '%.NS' OR b.ticker LIKE '%.BO' THEN NULL ELSE r.rate END AS m_rate
  FROM bars b ASOF LEFT JOIN rates r ON b.date >= r.rate_date
),
ratecol AS (
  SELECT *, CASE WHEN ticker LIKE '%.NS' OR ticker LIKE '%.BO' THEN NULL
                 ELSE coalesce(m_rate, first_value(m_rate IGNORE NULLS) OVER (PARTITION BY ticker ORDER BY date
                      ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING)) END AS fx_rate
  FROM matched
),
converted AS (
  SELECT ticker, date,
         CASE WHEN fx_rate IS NOT NULL THEN open * fx_rate ELSE open END AS open,
         CASE WHEN fx_rate IS NOT NULL THEN high * fx_rate ELSE high END AS high,
         CASE WHEN fx_rate IS NOT NULL THEN low * fx_rate ELSE low END AS low,
         CASE WHEN fx_rate IS NOT NULL THEN close * fx_rate ELSE close END AS close,
         adj_close, volume, fx_rate, fx_rate IS NOT NULL AS converted
  FROM ratecol
)"""


def _indicator_ctes(src: str, keys: str, prefix: str) -> str:
    """Row-by-row exponential means (MACD 12/26 and RSI 14 smoothing) by recursion."""
    on = " AND ".join(f"s.{k} = r.{k}" for k in keys.split(", "))
    return f"""
{prefix}seq AS (
  SELECT *, row_number() OVER (PARTITION BY {keys} ORDER BY date) - 1 AS i,
         close - lag(close) OVER (PARTITION BY {keys} ORDER BY date) AS d
  FROM {src}
),
{prefix}gl AS (
  SELECT *, CASE WHEN d IS NULL THEN NULL ELSE greatest(d, 0.0) END AS gain,
            CASE WHEN d IS NULL THEN NULL ELSE greatest(-d, 0.0) END AS loss
  FROM {prefix}seq
),
{prefix}seed AS (
  SELECT *, coalesce(gain, lead(gain) OVER (PARTITION BY {keys} ORDER BY date)) AS g0,
            coalesce(loss, lead(loss) OVER (PARTITION BY {keys} ORDER BY date)) AS l0
  FROM {prefix}gl
),
{prefix}rec AS (
  SELECT {keys}, i, close AS e12, close AS e26, g0 AS gs, l0 AS ls FROM {prefix}seed WHERE i = 0
  UNION ALL
  SELECT {", ".join("s." + k for k in keys.split(", "))}, s.i,
         (1 - 2.0/13) * r.e12 + (2.0/13) * s.close,
         (1 - 2.0/27) * r.e26 + (2.0/27) * s.close,
         (1 - 1.0/14) * r.gs + (1.0/14) * s.g0,
         (1 - 1.0/14) * r.ls + (1.0/14) * s.l0
  FROM {prefix}rec r JOIN {prefix}seed s ON {on} AND s.i = r.i + 1
)"""


RSI_EXPR = """CASE WHEN i < 14 THEN NULL WHEN ls = 0 AND gs > 0 THEN 100.0 WHEN ls = 0 AND gs = 0 THEN NULL
            ELSE 100.0 - 100.0 / (1.0 + gs / ls) END"""

FEATURES_CTE = CONVERTED_CTE + "," + _indicator_ctes("converted", "ticker", "f_") + f""",
f_all AS (
  SELECT s.ticker, s.date, s.open, s.high, s.low, s.close, s.adj_close, s.volume, s.fx_rate, s.converted, s.i,
    s.close / nullif(lag(s.close) OVER w, 0) - 1 AS daily_return,
    CASE WHEN count(s.close) OVER w20 = 20 THEN avg(s.close) OVER w20 END AS sma_20,
    CASE WHEN count(s.close) OVER w50 = 50 THEN avg(s.close) OVER w50 END AS sma_50,
    x.e12 - x.e26 AS macd, x.gs, x.ls
  FROM f_seed s JOIN f_rec x ON x.ticker = s.ticker AND x.i = s.i
  WINDOW w AS (PARTITION BY s.ticker ORDER BY s.date),
         w20 AS (PARTITION BY s.ticker ORDER BY s.date ROWS BETWEEN 19 PRECEDING AND CURRENT ROW),
         w50 AS (PARTITION BY s.ticker ORDER BY s.date ROWS BETWEEN 49 PRECEDING AND CURRENT ROW)
),
f_vol AS (
  SELECT *, {RSI_EXPR} AS rsi_14,
    CASE WHEN count(daily_return) OVER w20 = 20 THEN stddev_samp(daily_return) OVER w20 END AS volatility
  FROM f_all
  WINDOW w20 AS (PARTITION BY ticker ORDER BY date ROWS BETWEEN 19 PRECEDING AND CURRENT ROW)
),
features AS (
  SELECT ticker, date, open, high, low, close, adj_close, volume, fx_rate, converted,
         daily_return, sma_20, sma_50, rsi_14, macd, volatility
  FROM f_vol
  WHERE daily_return IS NOT NULL AND sma_20 IS NOT NULL AND sma_50 IS NOT NULL AND rsi_14 IS NOT NULL
    AND macd IS NOT NULL AND volatility IS NOT NULL
)"""

# Same indicators on unconverted bars (the single-indicator queries read cleaned bars).
BAR_INDICATORS_CTE = BARS_CTE + "," + _indicator_ctes("bars", "ticker", "b_") + """,
bar_ind AS (
  SELECT s.ticker, s.date, s.close, r.e12, r.e26, r.gs, r.ls, s.i
  FROM b_seed s JOIN b_rec r ON r.ticker = s.ticker AND r.i = s.i
)"""

SERVING_CTE = FEATURES_CTE + """,
serving_rows AS (
  SELECT ticker, date,
    TRY_CAST(CAST(open AS VARCHAR) AS DECIMAL(12,2)) AS open, TRY_CAST(CAST(high AS VARCHAR) AS DECIMAL(12,2)) AS high,
    TRY_CAST(CAST(low AS VARCHAR) AS DECIMAL(12,2)) AS low, TRY_CAST(CAST(close AS VARCHAR) AS DECIMAL(12,2)) AS close,
    TRY_CAST(CAST(adj_close AS VARCHAR) AS DECIMAL(12,2)) AS adj_close, TRY_CAST(trunc(volume) AS BIGINT) AS volume,
    TRY_CAST(CAST(daily_return AS VARCHAR) AS DECIMAL(10,6)) AS daily_return, TRY_CAST(CAST(sma_20 AS VARCHAR) AS DECIMAL(12,2)) AS sma_20,
    TRY_CAST(CAST(sma_50 AS VARCHAR) AS DECIMAL(12,2)) AS sma_50, TRY_CAST(CAST(rsi_14 AS VARCHAR) AS DECIMAL(6,2)) AS rsi_14,
    TRY_CAST(CAST(macd AS VARCHAR) AS DECIMAL(12,4)) AS macd, TRY_CAST(CAST(volatility AS VARCHAR) AS DECIMAL(10,6)) AS volatility
  FROM features
)"""


def _with(cte: str, body: str) -> str:
    """A query over plain (non-recursive) CTEs; a body starting with ',' adds more CTEs."""
    return f"WITH {cte}\n{body}"


CLEAN_DAILY_BARS_SQL = _with(BARS_CTE, "SELECT * FROM bars")

MERGE_KEEP_LAST_SQL = f"""
SELECT {DAILY_TICKER} AS ticker, source_file, load_id, landed_at, bar_time, open, high, low, close, adj_close, volume
FROM landed_bars
QUALIFY row_number() OVER (PARTITION BY {DAILY_TICKER}, trim(bar_time) ORDER BY load_id DESC, landed_at DESC) = 1
"""

LANDING_REJECTS_SQL = f"""
WITH k AS (
  SELECT *, {DAILY_TICKER} AS ticker,
         CASE WHEN regexp_full_match(substr(trim(bar_time), 1, 10), '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}')
              THEN CAST(try_strptime(substr(trim(bar_time), 1, 10), '%Y-%m-%d') AS DATE) END AS date
  FROM landed_bars
), r AS (
  SELECT *, CASE WHEN date IS NOT NULL THEN row_number() OVER (PARTITION BY ticker, date ORDER BY load_id DESC, landed_at DESC) END AS rk
  FROM k
), reasons AS (
  SELECT source_file, load_id, bar_time,
    CASE WHEN date IS NULL THEN 'bad_date'
         WHEN rk > 1 THEN 'superseded'
         WHEN {_num('open')} IS NULL OR {_num('high')} IS NULL OR {_num('low')} IS NULL OR {_num('close')} IS NULL
              OR {_num('volume')} IS NULL OR (adj_close IS NOT NULL AND {_num('adj_close')} IS NULL) THEN 'bad_value'
    END AS reason
  FROM r
)
SELECT * FROM reasons WHERE reason IS NOT NULL
"""

CLEAN_INTRADAY_BARS_SQL = rf"""
WITH k AS (
  SELECT regexp_extract(source_file, '^(.*)_([^_]*)_raw\.csv$', 1) AS ticker,
         regexp_extract(source_file, '^(.*)_([^_]*)_raw\.csv$', 2) AS interval,
         CASE WHEN regexp_full_match(substr(trim(bar_time), 1, 19), '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}} [0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}')
              THEN try_strptime(substr(trim(bar_time), 1, 19), '%Y-%m-%d %H:%M:%S') END AS date,
         *
  FROM landed_intraday
), n AS (
  SELECT * FROM k WHERE date IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY ticker, interval, date ORDER BY load_id DESC, landed_at DESC) = 1
), p AS (
  SELECT ticker, interval, date, {_num('open')} AS open, {_num('high')} AS high, {_num('low')} AS low,
         {_num('close')} AS close, {_num('volume')} AS volume FROM n
)
SELECT * FROM p WHERE open IS NOT NULL AND high IS NOT NULL AND low IS NOT NULL AND close IS NOT NULL AND volume IS NOT NULL
"""

FX_CONVERT_SQL = _with(CONVERTED_CTE, "SELECT * FROM converted")

DAILY_RETURN_SQL = _with(BARS_CTE, """
SELECT ticker, date, close / nullif(lag(close) OVER (PARTITION BY ticker ORDER BY date), 0) - 1 AS daily_return FROM bars""")

SMA_SQL = _with(BARS_CTE, """
SELECT ticker, date,
  CASE WHEN count(close) OVER w20 = 20 THEN avg(close) OVER w20 END AS sma_20,
  CASE WHEN count(close) OVER w50 = 50 THEN avg(close) OVER w50 END AS sma_50
FROM bars
WINDOW w20 AS (PARTITION BY ticker ORDER BY date ROWS BETWEEN 19 PRECEDING AND CURRENT ROW),
       w50 AS (PARTITION BY ticker ORDER BY date ROWS BETWEEN 49 PRECEDING AND CURRENT ROW)""")

EMA_SQL = "WITH RECURSIVE " + BAR_INDICATORS_CTE + "\nSELECT ticker, date, e12 AS ema FROM bar_ind"
MACD_SQL = "WITH RECURSIVE " + BAR_INDICATORS_CTE + "\nSELECT ticker, date, e12 - e26 AS macd FROM bar_ind"
RSI_SQL = "WITH RECURSIVE " + BAR_INDICATORS_CTE + f"\nSELECT ticker, date, {RSI_EXPR} AS rsi_14 FROM bar_ind"

VOLATILITY_SQL = _with(BARS_CTE, """,
r AS (SELECT ticker, date, close / nullif(lag(close) OVER (PARTITION BY ticker ORDER BY date), 0) - 1 AS ret FROM bars)
SELECT ticker, date, CASE WHEN count(ret) OVER w = 20 THEN stddev_samp(ret) OVER w END AS volatility
FROM r WINDOW w AS (PARTITION BY ticker ORDER BY date ROWS BETWEEN 19 PRECEDING AND CURRENT ROW)""")


def _feat(body: str) -> str:
    return "WITH RECURSIVE " + FEATURES_CTE + "\n" + body


def _serv(body: str) -> str:
    return "WITH RECURSIVE " + SERVING_CTE + "\n" + body


BUILD_DAILY_FEATURES_SQL = _feat("SELECT * FROM features")
CONSOLIDATE_SQL = _with(BARS_CTE, "SELECT ticker, date, close, adj_close FROM bars")
SIGNAL_LABELS_SQL = _feat("""
SELECT ticker, date, rsi_14, daily_return,
  CASE WHEN rsi_14 IS NULL THEN NULL WHEN rsi_14 BETWEEN 0 AND 30 THEN 'oversold'
       WHEN rsi_14 BETWEEN 70 AND 100 THEN 'overbought' ELSE 'neutral' END AS rsi_signal,
  CASE WHEN daily_return IS NULL THEN NULL WHEN daily_return > 0 THEN 'up' ELSE 'down' END AS direction
FROM features""")
ML_FEATURE_VIEW_SQL = _feat(f"""
SELECT ticker AS "Ticker", date, open, high, low, close, volume, daily_return AS "Return", sma_20 AS "SMA_20",
       sma_50 AS "SMA_50", rsi_14 AS "RSI_14", macd AS "MACD", volatility AS "Volatility"
FROM features WHERE date >= {RANGE_START}""")
TRAINING_DATA_SQL = _feat(f"""
SELECT ticker, date, close, daily_return, sma_20, sma_50, rsi_14, macd, volatility FROM features
WHERE date BETWEEN {RANGE_START} AND {AS_OF_DATE}""")
TRAILING_TRAINING_DATA_SQL = _feat(f"""
SELECT ticker, date, close, rsi_14, daily_return FROM features
WHERE ticker = {FIRST_DAILY_TICKER} AND date >= {AS_OF_DATE} - INTERVAL 90 DAY ORDER BY date""")
TICKER_SERIES_SQL = _feat(f"SELECT ticker, date, close, rsi_14 FROM features WHERE ticker = {FIRST_DAILY_TICKER} ORDER BY date")
TICKER_RANGE_SQL = _serv(f"""
SELECT ticker, date, open, high, low, close, volume, daily_return, sma_20, sma_50, rsi_14, macd FROM serving_rows
WHERE ticker = {FIRST_DAILY_TICKER} AND date BETWEEN {RANGE_START} AND DATE '2024-12-31' ORDER BY date DESC""")
LATEST_PER_TICKER_SQL = _feat("""
SELECT ticker, date, close, daily_return, rsi_14, volume FROM features
QUALIFY row_number() OVER (PARTITION BY ticker ORDER BY date DESC) = 1 ORDER BY ticker""")
RECENT_BARS_SQL = _feat(f"""
SELECT date, open, high, low, close, volume, rsi_14, daily_return FROM (
  SELECT * FROM features WHERE ticker = {FIRST_DAILY_TICKER} ORDER BY date DESC LIMIT 30) ORDER BY date""")
TOP_PERFORMERS_SQL = _feat("""
SELECT CAST(row_number() OVER (ORDER BY daily_return DESC, ticker) AS INTEGER) AS rank, ticker, date, close, daily_return, rsi_14
FROM features WHERE date = (SELECT max(date) FROM features) AND daily_return IS NOT NULL
ORDER BY rank LIMIT 10""")
RSI_SEARCH_SQL = _feat("SELECT ticker, date, close, rsi_14 FROM features WHERE rsi_14 BETWEEN 0 AND 30 ORDER BY rsi_14, ticker, date")
PAGINATE_SQL = _feat("SELECT ticker, date, close FROM features ORDER BY date DESC NULLS LAST, ticker, date LIMIT 100 OFFSET 0")
LOOKBACK_WINDOW_SQL = _feat("SELECT ticker, date, close FROM features WHERE date >= (SELECT max(date) FROM features) - INTERVAL 60 DAY")

DAILY_MARKET_SUMMARY_SQL = _feat("""
SELECT date, count(DISTINCT ticker) AS tickers, avg(daily_return) AS avg_return, stddev_samp(daily_return) AS std_return,
       max(volume) AS max_volume
FROM features GROUP BY date ORDER BY date DESC""")
_TICKER_STATS_BODY = f"""
stats AS (
  SELECT ticker, count(*) AS rows, avg(daily_return) AS avg_return, stddev_samp(daily_return) AS std_return,
         avg(rsi_14) AS avg_rsi, CAST(trunc(avg(volume)) AS BIGINT) AS avg_volume,
         (arg_max(close, date) / nullif(arg_min(close, date), 0) - 1) * 100 AS price_change_pct
  FROM features WHERE date BETWEEN {RANGE_START} AND {AS_OF_DATE} GROUP BY ticker
)"""
TICKER_STATS_SQL = "WITH RECURSIVE " + FEATURES_CTE + "," + _TICKER_STATS_BODY + "\nSELECT * FROM stats"
SHARPE_RATIO_SQL = "WITH RECURSIVE " + FEATURES_CTE + "," + _TICKER_STATS_BODY + """
SELECT ticker, avg_return, std_return, CASE WHEN std_return > 0 THEN avg_return / std_return ELSE 0.0 END AS sharpe FROM stats"""
SNAPSHOT_SUMMARY_SQL = _feat("""
SELECT count(*) AS tickers, avg(daily_return) AS avg_return, avg(rsi_14) AS avg_rsi FROM (
  SELECT * FROM features QUALIFY row_number() OVER (PARTITION BY ticker ORDER BY date DESC) = 1)""")


def _profile(where: str) -> str:
    parts = []
    for f in ("sma_20", "rsi_14", "volatility"):
        parts.append(
            f"SELECT '{f}' AS feature, count({f}) AS count, avg({f}) AS mean, stddev_samp({f}) AS std, "
            f"min({f}) AS min, max({f}) AS max FROM features {where}"
        )
    return _feat("\nUNION ALL\n".join(parts))


BASELINE_PROFILE_SQL = _profile(f"WHERE date <= {CUTOFF}")
SNAPSHOT_BASELINE_SQL = _profile("")


def _hist(feature: str, k: int) -> str:
    return f"""
SELECT '{feature}' AS feature, CAST(b.bin AS INTEGER) AS bin, lo + b.bin * w AS bin_lo, lo + b.bin * w + w AS bin_hi,
       CAST(coalesce(c.cnt, 0) AS BIGINT) AS count
FROM (SELECT min({feature}) AS lo, max({feature}) AS hi, (max({feature}) - min({feature})) / {k} AS w FROM features) m
CROSS JOIN range({k}) b(bin)
LEFT JOIN (
  SELECT CASE WHEN m2.hi = m2.lo THEN 0 ELSE least(floor(({feature} - m2.lo) / m2.w), {k - 1}) END AS bin, count(*) AS cnt
  FROM features, (SELECT min({feature}) AS lo, max({feature}) AS hi, (max({feature}) - min({feature})) / {k} AS w FROM features) m2
  WHERE {feature} IS NOT NULL GROUP BY 1
) c ON c.bin = b.bin"""


FEATURE_HISTOGRAM_SQL = _feat(_hist("daily_return", 30) + "\nUNION ALL\n" + _hist("rsi_14", 20))
TABLE_CENSUS_SQL = _feat("SELECT count(*) AS rows, count(DISTINCT ticker) AS tickers, count(*) > 0 AS has_data FROM features")
RUN_SUMMARY_SQL = _feat(""",
req AS (SELECT DISTINCT ticker FROM ticker_config WHERE coalesce(enabled, true)),
j AS (SELECT r.ticker, r.ticker IN (SELECT ticker FROM features) AS done FROM req r)
SELECT count(*) AS requested, count(*) FILTER (WHERE done) AS processed, count(*) FILTER (WHERE NOT done) AS failed,
       coalesce(list_sort(list(ticker) FILTER (WHERE NOT done)), []) AS failed_tickers, count(*) FILTER (WHERE done) > 0 AS success
FROM j""")

RUN_METRICS_SQL = """
WITH d AS (SELECT DISTINCT * FROM run_log),
a AS (
  SELECT run_id, count(DISTINCT ticker) AS tickers, count(DISTINCT ticker) FILTER (WHERE ok) AS ok_tickers,
         CAST(coalesce(sum(rows), 0) AS BIGINT) AS total_rows,
         coalesce(sum(CAST(CAST(CASE WHEN isnan(run_seconds) THEN NULL ELSE run_seconds END AS VARCHAR) AS DECIMAL(30,9))), 0) AS secs,
         max(finished_at) AS finished_at
  FROM d GROUP BY run_id
)
SELECT run_id, tickers, ok_tickers, total_rows, CAST(secs AS DOUBLE) AS total_seconds,
  CASE WHEN tickers = 0 THEN 0.0 ELSE CAST(round(CAST(secs / tickers AS DECIMAL(38,9)), 2) AS DOUBLE) END AS seconds_per_ticker,
  CASE WHEN secs = 0 THEN 0.0 ELSE CAST(round(CAST(total_rows / secs AS DECIMAL(38,9)), 2) AS DOUBLE) END AS rows_per_second,
  CASE WHEN tickers = 0 THEN 0.0 ELSE CAST(round(CAST(100.0 * ok_tickers / tickers AS DECIMAL(38,9)), 2) AS DOUBLE) END AS success_pct,
  finished_at
FROM a"""

TICKER_COVERAGE_SQL = "WITH RECURSIVE " + FEATURES_CTE + f""",
u AS (
  SELECT ticker FROM ticker_config UNION SELECT {DAILY_TICKER} FROM landed_bars
  UNION SELECT ticker FROM features UNION SELECT ticker FROM ticks
)
SELECT u.ticker,
  u.ticker IN (SELECT ticker FROM ticker_config) AS configured,
  u.ticker IN (SELECT {DAILY_TICKER} FROM landed_bars) AS landed,
  u.ticker IN (SELECT ticker FROM features) AS featured,
  u.ticker IN (SELECT ticker FROM ticks) AS ticking,
  (SELECT count(*) FROM bars b WHERE b.ticker = u.ticker) AS bars,
  (SELECT count(DISTINCT tick_id) FROM ticks t WHERE t.ticker = u.ticker) AS ticks
FROM u"""

OHLC_VIOLATIONS_SQL = _with(BARS_CTE, """
SELECT ticker, count(*) FILTER (WHERE close <= 0) AS close_le_zero, count(*) FILTER (WHERE open <= 0) AS open_le_zero,
  count(*) FILTER (WHERE high < low) AS high_lt_low, count(*) FILTER (WHERE high < open) AS high_lt_open,
  count(*) FILTER (WHERE high < close) AS high_lt_close, count(*) FILTER (WHERE low > open) AS low_gt_open,
  count(*) FILTER (WHERE low > close) AS low_gt_close,
  count(*) FILTER (WHERE close <= 0 OR open <= 0 OR high < low OR high < open OR high < close OR low > open OR low > close) = 0 AS valid
FROM bars GROUP BY ticker""")

_LONG_BARS = """
long AS (
  SELECT ticker, date, 'open' AS "column", open AS value FROM bars UNION ALL
  SELECT ticker, date, 'high', high FROM bars UNION ALL
  SELECT ticker, date, 'low', low FROM bars UNION ALL
  SELECT ticker, date, 'close', close FROM bars UNION ALL
  SELECT ticker, date, 'volume', volume FROM bars
)"""
OUTLIERS_IQR_SQL = "WITH " + BARS_CTE + "," + _LONG_BARS + """,
q AS (SELECT ticker, "column", quantile_cont(value, 0.25) AS q1, quantile_cont(value, 0.75) AS q3 FROM long GROUP BY ALL),
f AS (SELECT ticker, "column", q1 - 3 * (q3 - q1) AS lo, q3 + 3 * (q3 - q1) AS hi FROM q)
SELECT l.ticker, l.date, l."column", l.value, f.lo, f.hi FROM long l JOIN f USING (ticker, "column")
WHERE l.value < f.lo OR l.value > f.hi"""
OUTLIERS_ZSCORE_SQL = "WITH " + BARS_CTE + "," + _LONG_BARS + """,
s AS (SELECT ticker, "column", avg(value) AS mu, stddev_samp(value) AS sd FROM long GROUP BY ALL)
SELECT l.ticker, l.date, l."column", l.value, abs(l.value - s.mu) / s.sd AS z FROM long l JOIN s USING (ticker, "column")
WHERE s.sd > 0 AND abs(l.value - s.mu) / s.sd > 3"""
_GAPS = """
gaps AS (
  SELECT ticker, lag(date) OVER (PARTITION BY ticker ORDER BY date) AS prev_date, date,
         CAST(date - lag(date) OVER (PARTITION BY ticker ORDER BY date) AS INTEGER) AS gap_days
  FROM bars
)"""
DATE_GAPS_SQL = "WITH " + BARS_CTE + "," + _GAPS + "\nSELECT * FROM gaps WHERE gap_days > 5"
_RANGE = """
rw AS (
  SELECT ticker, list_filter([
      CASE WHEN count(*) FILTER (WHERE least(open, high, low, close) <= 0) > 0 THEN 'price_le_zero' END,
      CASE WHEN count(*) FILTER (WHERE greatest(open, high, low, close) > 1000000) > 0 THEN 'price_over_1e6' END,
      CASE WHEN count(*) FILTER (WHERE volume < 0) > 0 THEN 'negative_volume' END,
      CASE WHEN ticker IN (SELECT ticker FROM gaps WHERE gap_days > 5) THEN 'date_gap' END], lambda x: x IS NOT NULL) AS warnings
  FROM bars GROUP BY ticker
)"""
RANGE_WARNINGS_SQL = "WITH " + BARS_CTE + "," + _GAPS + "," + _RANGE + "\nSELECT ticker, warnings, len(warnings) = 0 AS valid FROM rw"
MIN_ROWS_CHECK_SQL = "WITH " + BARS_CTE + f""",
intra AS ({CLEAN_INTRADAY_BARS_SQL})
SELECT 'daily' AS kind, ticker, CAST(NULL AS VARCHAR) AS interval, count(*) AS rows, count(*) < 50 AS too_short FROM bars GROUP BY ticker
UNION ALL
SELECT 'intraday', ticker, interval, count(*), count(*) < 5 FROM intra GROUP BY ticker, interval"""
QUALITY_REPORT_SQL = "WITH " + BARS_CTE + "," + _LONG_BARS + "," + _GAPS + "," + _RANGE + """,
q AS (SELECT ticker, "column", quantile_cont(value, 0.25) AS q1, quantile_cont(value, 0.75) AS q3 FROM long GROUP BY ALL),
o AS (SELECT l.ticker, count(*) AS cells FROM long l JOIN q USING (ticker, "column")
      WHERE l.value < q1 - 3 * (q3 - q1) OR l.value > q3 + 3 * (q3 - q1) GROUP BY l.ticker),
base AS (
  SELECT ticker, count(*) AS rows, min(date) AS first_date, max(date) AS last_date,
    count(*) FILTER (WHERE open IS NULL) + count(*) FILTER (WHERE high IS NULL) + count(*) FILTER (WHERE low IS NULL)
    + count(*) FILTER (WHERE close IS NULL) + count(*) FILTER (WHERE adj_close IS NULL) + count(*) FILTER (WHERE volume IS NULL) AS null_cells,
    count(*) FILTER (WHERE close <= 0 OR open <= 0 OR high < low OR high < open OR high < close OR low > open OR low > close) = 0 AS ohlc_valid
  FROM bars GROUP BY ticker
)
SELECT b.ticker, b.rows, b.first_date, b.last_date, b.null_cells, b.ohlc_valid, coalesce(o.cells, 0) AS outlier_cells,
  len(rw.warnings) = 0 AS range_valid,
  greatest(100.0 - least(20.0, 100.0 * b.null_cells / b.rows) - CASE WHEN b.ohlc_valid THEN 0 ELSE 30 END
    - least(20.0, 100.0 * coalesce(o.cells, 0) / b.rows) - CASE WHEN len(rw.warnings) = 0 THEN 0 ELSE 20 END, 0.0) AS score
FROM base b LEFT JOIN o USING (ticker) LEFT JOIN rw USING (ticker)"""

OUTPUT_GATE_SQL = _feat(f"""
SELECT count(*) AS rows, count(*) > 1000 AS enough_rows, true AS columns_ok,
  count(*) FILTER (WHERE date > {AS_OF_DATE}) AS future_dates,
  count(*) FILTER (WHERE close <= 0 OR open <= 0 OR high < low OR high < open OR high < close OR low > open OR low > close) AS ohlc_errors,
  count(*) > 1000 AND count(*) FILTER (WHERE date > {AS_OF_DATE}) = 0
    AND count(*) FILTER (WHERE close <= 0 OR open <= 0 OR high < low OR high < open OR high < close OR low > open OR low > close) = 0 AS passed
FROM features""")

LANDING_FRESHNESS_SQL = f"""
WITH l AS (SELECT {DAILY_TICKER} AS ticker, max(landed_at) AS last_landed FROM landed_bars GROUP BY 1),
u AS (SELECT ticker FROM l UNION SELECT ticker FROM ticker_config)
SELECT u.ticker, l.last_landed, (epoch_us({AS_OF}) - epoch_us(l.last_landed)) / 3600000000.0 AS age_hours,
  CASE WHEN l.last_landed IS NULL THEN 'missing'
       WHEN (epoch_us({AS_OF}) - epoch_us(l.last_landed)) / 3600000000.0 > 24 THEN 'stale' ELSE 'fresh' END AS status
FROM u LEFT JOIN l USING (ticker)"""

EFFECTIVE_TICKER_POLICY_SQL = """
SELECT ticker, coalesce(auto_retrain_enabled, false) AS auto_retrain_enabled, coalesce(requires_approval, false) AS requires_approval,
  coalesce(is_critical, false) AS is_critical, coalesce(enabled, true) AS enabled,
  coalesce(drift_threshold, 0.05)::DECIMAL(4,3) AS drift_threshold, coalesce(psi_threshold, 0.2)::DECIMAL(4,3) AS psi_threshold,
  coalesce(min_retrain_interval_hours, 6) AS min_retrain_interval_hours
FROM ticker_config"""

RETRAIN_COOLDOWN_SQL = f"""
WITH p AS (SELECT ticker, max(triggered_at) AS last_pending FROM retraining_jobs
           WHERE status = 'pending' AND triggered_at IS NOT NULL GROUP BY ticker),
t AS (SELECT DISTINCT ticker FROM ticker_config),
j AS (SELECT t.ticker, p.last_pending, (epoch_us({AS_OF}) - epoch_us(p.last_pending)) / 3600000000.0 AS hours_since
      FROM t LEFT JOIN p USING (ticker))
SELECT ticker, last_pending, hours_since, (last_pending IS NULL OR hours_since >= 6) AS allowed,
  CASE WHEN last_pending IS NULL OR hours_since >= 6 THEN 0.0 ELSE 6 - hours_since END AS hours_remaining
FROM j"""

RETRAIN_JOB_LOG_SQL = """
SELECT id, ticker, CASE WHEN ml_api_status = 'success' THEN 'pending' ELSE 'failed' END AS log_status,
  CASE WHEN ml_api_status = 'success' THEN coalesce(
      json_extract_string(TRY_CAST(ml_api_response AS JSON), '$.job_id'),
      json_extract_string(TRY_CAST(ml_api_response AS JSON), '$.id'), 'unknown') END AS log_job_id
FROM retraining_jobs"""

MODEL_HEALTH_SQL = f"""
WITH r AS (SELECT *, detected_at BETWEEN {AS_OF} - INTERVAL 24 HOUR AND {AS_OF} AS recent FROM model_health_alerts),
n AS (SELECT ticker, count(*) FILTER (WHERE recent) AS n FROM r GROUP BY ticker),
l AS (SELECT ticker, detected_at, feature, severity FROM r WHERE recent
      QUALIFY row_number() OVER (PARTITION BY ticker ORDER BY detected_at DESC, id DESC) = 1)
SELECT n.ticker, CASE WHEN n.n > 0 THEN 'drifted' ELSE 'stable' END AS status, CAST(least(n.n, 100) AS INTEGER) AS alert_count,
  l.detected_at AS latest_at, l.feature AS latest_feature, l.severity AS latest_severity
FROM n LEFT JOIN l USING (ticker)"""

LIST_ALERTS_SQL = """
SELECT id, ticker, feature, p_value, severity, detected_at FROM model_health_alerts ORDER BY detected_at DESC, id DESC LIMIT 50"""

RETRAINING_HISTORY_SQL = """
SELECT id, ticker, triggered_at, status, ml_api_status FROM retraining_jobs
WHERE ticker = (SELECT min(ticker) FROM retraining_jobs) ORDER BY triggered_at DESC NULLS LAST, id DESC LIMIT 20"""

OPEN_ALERT_BACKLOG_SQL = f"""
SELECT ticker, count(*) AS open_count, min(detected_at) AS oldest_at,
  (epoch_us({AS_OF}) - epoch_us(min(detected_at))) / 3600000000.0 AS age_hours,
  arg_max(severity, CASE severity WHEN 'LOW' THEN 1 WHEN 'MEDIUM' THEN 2 WHEN 'HIGH' THEN 3 WHEN 'CRITICAL' THEN 4 END) AS worst,
  list_sort(list(DISTINCT feature)) AS features
FROM model_health_alerts WHERE NOT coalesce(acknowledged, false) GROUP BY ticker"""

RETRAIN_OUTCOME_SUMMARY_SQL = """
SELECT ticker, count(*) AS jobs, count(*) FILTER (WHERE status = 'pending') AS pending,
  count(*) FILTER (WHERE status = 'running') AS running, count(*) FILTER (WHERE status = 'completed') AS completed,
  count(*) FILTER (WHERE status = 'failed') AS failed, count(*) FILTER (WHERE status = 'cancelled') AS cancelled,
  count(*) FILTER (WHERE ml_api_status = 'timeout') AS api_timeouts, count(*) FILTER (WHERE ml_api_status = 'failed') AS api_failures,
  max(triggered_at) AS last_triggered, avg((epoch_us(completed_at) - epoch_us(triggered_at)) / 60000000.0) AS mean_minutes
FROM retraining_jobs GROUP BY ticker"""

ACKNOWLEDGE_ALERTS_SQL = f"""
WITH t AS (SELECT min(ticker) AS tk FROM model_health_alerts),
a AS (SELECT m.*, (m.ticker = t.tk AND coalesce(m.acknowledged = false, false)) AS chg FROM model_health_alerts m, t)
SELECT id, ticker, CASE WHEN chg THEN true ELSE acknowledged END AS acknowledged,
  CASE WHEN chg THEN 'auto_system' ELSE acknowledged_by END AS acknowledged_by,
  CASE WHEN chg THEN {AS_OF} ELSE acknowledged_at END AS acknowledged_at, chg AS changed
FROM a"""

EVOLVE_SERVING_SCHEMA_SQL = "SELECT id, alpha, acknowledged FROM model_health_alerts"

SEED_TICKER_POLICY_SQL = f"""
WITH seeds AS (SELECT DISTINCT {DAILY_TICKER} AS ticker FROM landed_bars)
SELECT ticker, requires_approval, enabled, drift_threshold, psi_threshold, min_retrain_interval_hours FROM ticker_config
UNION ALL
SELECT ticker, false, true, 0.050::DECIMAL(4,3), 0.200::DECIMAL(4,3), 6 FROM seeds
WHERE ticker NOT IN (SELECT ticker FROM ticker_config)"""

INCREMENTAL_LOAD_RANGES_SQL = "WITH " + BARS_CTE + f""",
l AS (SELECT ticker, max(date) AS last FROM bars GROUP BY ticker),
r AS (SELECT t.ticker, coalesce(l.last + INTERVAL 1 DAY, {RANGE_START})::DATE AS range_start, (DATE '2025-01-02') AS range_end
      FROM (SELECT DISTINCT ticker FROM ticker_config) t LEFT JOIN l USING (ticker))
SELECT * FROM r WHERE range_start < range_end"""

COMMON_TICKERS_SQL = _feat(f"""
SELECT DISTINCT ticker FROM features WHERE date <= {CUTOFF}
INTERSECT SELECT DISTINCT ticker FROM features WHERE date > {CUTOFF} ORDER BY ticker""")

_NUMERIC_FEATURES = ("open", "high", "low", "close", "adj_close", "volume", "fx_rate", "daily_return", "sma_20", "sma_50", "rsi_14", "macd", "volatility")


def _moment_rows(cols, src: str, where_ref: str, where_cur: str, group: str = "") -> str:
    parts = []
    g = f"{group}, " if group else ""
    for c in cols:
        parts.append(
            f"SELECT {g}'{c}' AS \"column\", avg({c}) FILTER (WHERE {where_ref}) AS ref_mean, avg({c}) FILTER (WHERE {where_cur}) AS cur_mean, "
            f"stddev_samp({c}) FILTER (WHERE {where_ref}) AS ref_std, stddev_samp({c}) FILTER (WHERE {where_cur}) AS cur_std "
            f"FROM {src}" + (f" GROUP BY {group}" if group else "")
        )
    return "\nUNION ALL\n".join(parts)


_CHANGE = """CASE WHEN ref IS NULL OR cur IS NULL THEN NULL WHEN ref = 0 AND cur = 0 THEN 0.0
  WHEN ref = 0 THEN 'Infinity'::DOUBLE ELSE abs((cur - ref) / ref) END"""

MOMENT_DRIFT_SQL = _feat(f""",
m AS ({_moment_rows(_NUMERIC_FEATURES, "features", f"date <= {CUTOFF}", f"date > {CUTOFF}")}),
s AS (SELECT "column", 'mean' AS stat, ref_mean AS ref, cur_mean AS cur FROM m UNION ALL
      SELECT "column", 'std', ref_std, cur_std FROM m),
c AS (SELECT *, {_CHANGE} AS change FROM s)
SELECT "column", stat, ref, cur, change, coalesce(change > 0.1, false) AS drifted,
  CASE WHEN coalesce(change > 0.1, false) THEN 'DRIFT' ELSE 'OK' END AS status FROM c""")

SPLIT_HALF_DRIFT_SQL = "WITH " + BARS_CTE + f""",
r AS (SELECT *, row_number() OVER (PARTITION BY ticker ORDER BY date) AS rn, count(*) OVER (PARTITION BY ticker) AS n FROM bars),
h AS (SELECT *, rn <= floor(n / 2) AS is_ref FROM r WHERE n >= 100),
m AS ({_moment_rows(("open", "high", "low", "close", "adj_close", "volume"), "h", "is_ref", "NOT is_ref", "ticker")}),
s AS (SELECT ticker, "column", 'mean' AS stat, ref_mean AS ref, cur_mean AS cur FROM m UNION ALL
      SELECT ticker, "column", 'std', ref_std, cur_std FROM m),
c AS (SELECT *, {_CHANGE} AS change FROM s)
SELECT ticker, "column", stat, ref, cur, change, coalesce(change > 0.1, false) AS drifted FROM c"""

ZSCORE_DRIFT_SQL = _serv(""",
w AS (SELECT ticker, CAST(daily_return AS DOUBLE) AS ret, CAST(rsi_14 AS DOUBLE) AS rsi,
        row_number() OVER (PARTITION BY ticker ORDER BY date DESC) AS rn, count(*) OVER (PARTITION BY ticker) AS n
      FROM serving_rows),
a AS (SELECT ticker,
  avg(ret) FILTER (WHERE rn > 7) AS bmr, avg(ret) FILTER (WHERE rn <= 7) AS cmr, stddev_samp(ret) FILTER (WHERE rn > 7) AS bsr,
  avg(rsi) FILTER (WHERE rn > 7) AS bmi, avg(rsi) FILTER (WHERE rn <= 7) AS cmi, stddev_samp(rsi) FILTER (WHERE rn > 7) AS bsi
  FROM w WHERE n >= 37 AND rn <= 37 GROUP BY ticker),
z AS (SELECT *, CASE WHEN bsr > 0 THEN abs((cmr - bmr) / bsr) ELSE 0.0 END AS zr,
               CASE WHEN bsi > 0 THEN abs((cmi - bmi) / bsi) ELSE 0.0 END AS zi FROM a)
SELECT ticker, round(bmr, 4) AS base_mean_return, round(cmr, 4) AS cur_mean_return, round(bsr, 4) AS base_std_return,
  round(bmi, 2) AS base_mean_rsi, round(cmi, 2) AS cur_mean_rsi, round(bsi, 2) AS base_std_rsi,
  round(zr, 3) AS z_return, round(zi, 3) AS z_rsi, round(greatest(zr, zi), 3) AS z, greatest(zr, zi) >= 2 AS detected,
  CASE WHEN greatest(zr, zi) > 3 THEN 'high' WHEN greatest(zr, zi) > 2 THEN 'medium' ELSE 'low' END AS confidence
FROM z""")

TO_SERVING_TYPES_SQL = _serv("SELECT *, false AS overflow FROM serving_rows")

_CONSTRAINT_CTES = """
c AS (SELECT *, count(*) OVER (PARTITION BY ticker, date) > 1 AS dup FROM serving_rows),
f AS (SELECT ticker, date, list_filter([
    CASE WHEN ticker IS NULL OR date IS NULL THEN 'key_null' END,
    CASE WHEN length(ticker) > 20 THEN 'ticker_length' END,
    CASE WHEN high < low THEN 'high_low' END, CASE WHEN high < open THEN 'high_open' END,
    CASE WHEN high < close THEN 'high_close' END, CASE WHEN low > open THEN 'low_open' END,
    CASE WHEN low > close THEN 'low_close' END, CASE WHEN rsi_14 < 0 OR rsi_14 > 100 THEN 'rsi_range' END,
    CASE WHEN volume < 0 THEN 'volume_negative' END, CASE WHEN dup THEN 'duplicate_key' END], lambda x: x IS NOT NULL) AS failed
  FROM c)"""

ENFORCE_CONSTRAINTS_SQL = _serv(",\n" + _CONSTRAINT_CTES + """
SELECT ticker, date, failed, len(failed) = 0 AS accepted FROM f""")

_TWO_LOADS = f""",
acc AS (
  SELECT s.* FROM serving_rows s
  WHERE NOT (high < low OR high < open OR high < close OR low > open OR low > close OR rsi_14 < 0 OR rsi_14 > 100 OR volume < 0)
     OR (high IS NULL OR low IS NULL OR open IS NULL OR close IS NULL OR rsi_14 IS NULL OR volume IS NULL)
),
ok AS (
  SELECT * FROM acc a WHERE coalesce(NOT (a.high < a.low), true) AND coalesce(NOT (a.high < a.open), true)
    AND coalesce(NOT (a.high < a.close), true) AND coalesce(NOT (a.low > a.open), true) AND coalesce(NOT (a.low > a.close), true)
    AND coalesce(NOT (a.rsi_14 < 0 OR a.rsi_14 > 100), true) AND coalesce(NOT (a.volume < 0), true)
),
first_keys AS (SELECT ticker, date FROM ok WHERE date <= {CUTOFF}),
served AS (
  SELECT o.*, CASE WHEN f.ticker IS NOT NULL THEN {FIRST_LOAD} ELSE {SECOND_LOAD} END AS created_at, {SECOND_LOAD} AS updated_at
  FROM ok o LEFT JOIN first_keys f USING (ticker, date)
)"""

CHANGED_SINCE_SQL = _serv(_TWO_LOADS + f"\nSELECT ticker, date, close, updated_at FROM served WHERE updated_at > {FIRST_LOAD} + INTERVAL 1 DAY").replace(
    "serving_rows\n)\n,", "serving_rows\n),", 1
)
SYNC_SERVING_TABLE_SQL = _serv(_TWO_LOADS + "\nSELECT * FROM served")
ARCHIVE_FEATURES_SQL = _serv(_TWO_LOADS + f"""
SELECT CASE WHEN date < {RANGE_START} THEN 'archive' ELSE 'serving' END AS store, CAST(year(date) AS INTEGER) AS year, count(*) AS rows,
  count(DISTINCT ticker) AS tickers, min(date) AS first_date, max(date) AS last_date, CAST(sum(close) AS DECIMAL(22,2)) AS close_total
FROM served GROUP BY ALL""")
ROW_FRESHNESS_SQL = _serv(_TWO_LOADS + f"""
SELECT max(updated_at) AS newest, min(updated_at) AS oldest,
  (epoch_us({AS_OF}) - epoch_us(max(updated_at))) / 3600000000.0 AS age_hours,
  CASE WHEN max(updated_at) IS NULL THEN 'no_data'
       WHEN (epoch_us({AS_OF}) - epoch_us(max(updated_at))) / 3600000000.0 < 24 THEN 'fresh'
       WHEN (epoch_us({AS_OF}) - epoch_us(max(updated_at))) / 3600000000.0 < 72 THEN 'moderately_stale' ELSE 'stale' END AS tier
FROM served""")
HEALTH_SCORE_SQL = _serv(_TWO_LOADS + f""",
l AS (SELECT ticker, (epoch_us({AS_OF}) - epoch_us(max(updated_at))) / 3600000000.0 AS age_hours FROM served GROUP BY ticker),
u AS (SELECT ticker FROM l UNION SELECT ticker FROM ticker_config),
t AS (SELECT u.ticker, l.age_hours, CASE WHEN l.age_hours IS NULL THEN 'no_data' WHEN l.age_hours < 1 THEN 'fresh'
        WHEN l.age_hours < 24 THEN 'acceptable' ELSE 'stale' END AS tier FROM u LEFT JOIN l USING (ticker))
SELECT ticker, age_hours, tier,
  CAST(CASE tier WHEN 'fresh' THEN 100 WHEN 'acceptable' THEN 80 WHEN 'stale' THEN 60 ELSE 50 END AS INTEGER) AS score,
  CASE WHEN tier IN ('fresh', 'acceptable') THEN 'green' WHEN tier IN ('stale', 'no_data') THEN 'yellow' ELSE 'red' END AS colour
FROM t""")

SYNC_SUMMARY_SQL = _serv(",\n" + _CONSTRAINT_CTES + """
SELECT count(*) AS total, count(*) FILTER (WHERE len(failed) = 0) AS loaded, count(*) FILTER (WHERE len(failed) > 0) AS rejected,
  CAST(ceil(count(*) / 1000.0) AS BIGINT) AS batches, true AS dry_run
FROM f""")

_MONITORED = ("sma_20", "sma_50", "rsi_14", "macd", "volatility", "daily_return")
_LONG_SIDES = ",\nlong AS (\n" + "\nUNION ALL\n".join(
    f"  SELECT ticker, '{f}' AS feature, CASE WHEN date <= {CUTOFF} THEN 'baseline' ELSE 'current' END AS side, {f} AS value "
    f"FROM features WHERE {f} IS NOT NULL AND NOT isnan({f})"
    for f in _MONITORED
) + "\n)"

CAPPED_SAMPLE_SQL = _feat(_LONG_SIDES + """,
n AS (SELECT ticker, feature, side, count(*) AS n_input FROM long GROUP BY ALL),
p AS (SELECT ticker, feature, coalesce(max(n_input) FILTER (WHERE side = 'baseline'), 0) AS nb,
             coalesce(max(n_input) FILTER (WHERE side = 'current'), 0) AS nc FROM n GROUP BY ALL)
SELECT n.ticker, n.feature, n.side, n.n_input,
  CASE WHEN p.nb < 30 OR p.nc < 30 THEN 0 ELSE least(n.n_input, 5000) END AS n_kept,
  (p.nb < 30 OR p.nc < 30) AS skipped
FROM n JOIN p USING (ticker, feature)""")

DRIFT_DISTRIBUTIONS_SQL = _serv(""",
w AS (SELECT ticker, CAST(daily_return AS DOUBLE) AS r,
        CASE WHEN row_number() OVER (PARTITION BY ticker ORDER BY date DESC) <= 7 THEN 'current' ELSE 'baseline' END AS side,
        row_number() OVER (PARTITION BY ticker ORDER BY date DESC) AS rn, count(*) OVER (PARTITION BY ticker) AS n
      FROM serving_rows),
v AS (SELECT ticker, side, r FROM w WHERE n >= 37 AND rn <= 37 AND r IS NOT NULL),
b AS (SELECT ticker, min(r) AS lo, max(r) AS hi, (max(r) - min(r)) / 20 AS wd FROM v GROUP BY ticker),
c AS (SELECT v.ticker, v.side, CAST(CASE WHEN b.hi = b.lo THEN 0 ELSE least(floor((v.r - b.lo) / b.wd), 19) END AS INTEGER) AS bin, count(*) AS cnt
      FROM v JOIN b USING (ticker) GROUP BY ALL),
g AS (SELECT b.ticker, s.side, CAST(k.bin AS INTEGER) AS bin, b.lo, b.wd
      FROM b CROSS JOIN (VALUES ('baseline'), ('current')) s(side) CROSS JOIN range(20) k(bin))
SELECT g.ticker, g.side, g.bin, g.lo + g.bin * g.wd AS bin_lo, g.lo + g.bin * g.wd + g.wd AS bin_hi,
  CAST(coalesce(c.cnt, 0) AS BIGINT) AS count
FROM g LEFT JOIN c USING (ticker, side, bin)""")

SESSION_BARS_SQL = "WITH bars AS (" + CLEAN_INTRADAY_BARS_SQL + """),
keyed AS (
  SELECT *, CAST(date AS DATE) AS day, to_minutes(CAST(regexp_extract("interval", '[0-9]+') AS INT)) AS step,
         CASE WHEN ticker LIKE '%.NS' THEN '.NS' WHEN ticker LIKE '%.BO' THEN '.BO' ELSE '' END AS suffix
  FROM bars
),
span AS (SELECT ticker, "interval", suffix, step, min(day) AS lo, max(day) AS hi FROM keyed GROUP BY ALL),
open_days AS (
  SELECT ticker, "interval", step, session_date, session_date + CAST(open_time AS TIME) AS opens, session_date + CAST(close_time AS TIME) AS closes
  FROM span JOIN trading_sessions s ON s.suffix = span.suffix AND session_date BETWEEN lo AND hi
),
slots AS (
  SELECT ticker, "interval", session_date, unnest(generate_series(opens, closes - INTERVAL 1 SECOND, step)) AS date FROM open_days
),
counted AS (
  SELECT s.ticker, s."interval", s.session_date, count(*) AS expected_bars, count(*) FILTER (b.ticker IS NULL) AS missing_bars
  FROM slots s LEFT JOIN keyed b ON b.ticker = s.ticker AND b."interval" = s."interval" AND b.date = s.date GROUP BY ALL
),
held AS (
  SELECT d.ticker, d."interval", d.session_date, b.*, b.date >= opens AND b.date < closes AS inside
  FROM open_days d LEFT JOIN keyed b ON b.ticker = d.ticker AND b."interval" = d."interval" AND b.day = d.session_date
)
SELECT h.ticker, h."interval", h.session_date, arg_min(open, date) FILTER (inside) AS open, max(high) FILTER (inside) AS high,
       min(low) FILTER (inside) AS low, arg_max(close, date) FILTER (inside) AS close, sum(volume) FILTER (inside) AS volume,
       count(*) FILTER (inside) AS bars, any_value(expected_bars) AS expected_bars, any_value(missing_bars) AS missing_bars,
       count(*) FILTER (NOT inside) AS outside_bars
FROM held h JOIN counted c ON c.ticker = h.ticker AND c."interval" = h."interval" AND c.session_date = h.session_date
GROUP BY h.ticker, h."interval", h.session_date
"""

STREAM_TICK_BARS_SQL = """
WITH once AS (SELECT DISTINCT tick_id, ticker, ts, price FROM ticks WHERE price IS NOT NULL)
SELECT ticker, time_bucket(INTERVAL 5 MINUTE, ts) AS bar_start, first(price ORDER BY ts, tick_id) AS open, max(price) AS high,
       min(price) AS low, last(price ORDER BY ts, tick_id) AS close, count(*) AS ticks
FROM once GROUP BY ALL
"""

# The breaker followed call by call: a count of failures and the time of the last one.
MANUAL_RETRAIN_RUN_SQL = """
WITH RECURSIVE calls AS (
  SELECT triggered_at AS at, ml_api_status <> 'success' AS failed, row_number() OVER (ORDER BY triggered_at, id) AS i
  FROM retraining_jobs WHERE ml_api_status IN ('success', 'timeout', 'failed')
),
states AS (
  SELECT CAST(0 AS BIGINT) AS i, CAST(NULL AS TIMESTAMPTZ) AS at, 0 AS failures, CAST(NULL AS TIMESTAMPTZ) AS last_failure
  UNION ALL
  SELECT c.i, c.at,
         CASE WHEN NOT c.failed THEN 0 WHEN s.failures >= 5 AND c.at >= s.last_failure + INTERVAL 300 SECOND THEN 1 ELSE s.failures + 1 END,
         CASE WHEN c.failed THEN c.at ELSE s.last_failure END
  FROM states s JOIN calls c ON c.i = s.i + 1
),
judged AS (
  SELECT m.*, coalesce(arg_max(s.failures >= 5 AND m.requested_at < s.last_failure + INTERVAL 300 SECOND, s.i), false) AS blocked
  FROM manual_retrains m LEFT JOIN states s ON s.at <= m.requested_at GROUP BY ALL
)
SELECT request_id, ticker, coalesce(reason, 'manual_api_request') AS reason, requested_at,
       CASE WHEN blocked THEN 'blocked' ELSE 'accepted' END AS decision, CASE WHEN NOT blocked THEN 'pending' END AS status
FROM judged
"""

BY_QUERY: dict[str, str] = {
    "session_bars": SESSION_BARS_SQL,
    "stream_tick_bars": STREAM_TICK_BARS_SQL,
    "manual_retrain_run": MANUAL_RETRAIN_RUN_SQL,
    "clean_daily_bars": CLEAN_DAILY_BARS_SQL,
    "merge_keep_last": MERGE_KEEP_LAST_SQL,
    "landing_rejects": LANDING_REJECTS_SQL,
    "clean_intraday_bars": CLEAN_INTRADAY_BARS_SQL,
    "fx_convert": FX_CONVERT_SQL,
    "daily_return": DAILY_RETURN_SQL,
    "sma": SMA_SQL,
    "ema": EMA_SQL,
    "macd": MACD_SQL,
    "rsi": RSI_SQL,
    "volatility": VOLATILITY_SQL,
    "build_daily_features": BUILD_DAILY_FEATURES_SQL,
    "consolidate": CONSOLIDATE_SQL,
    "signal_labels": SIGNAL_LABELS_SQL,
    "ml_feature_view": ML_FEATURE_VIEW_SQL,
    "training_data": TRAINING_DATA_SQL,
    "trailing_training_data": TRAILING_TRAINING_DATA_SQL,
    "ticker_series": TICKER_SERIES_SQL,
    "ticker_range": TICKER_RANGE_SQL,
    "latest_per_ticker": LATEST_PER_TICKER_SQL,
    "recent_bars": RECENT_BARS_SQL,
    "top_performers": TOP_PERFORMERS_SQL,
    "rsi_search": RSI_SEARCH_SQL,
    "paginate": PAGINATE_SQL,
    "lookback_window": LOOKBACK_WINDOW_SQL,
    "daily_market_summary": DAILY_MARKET_SUMMARY_SQL,
    "ticker_stats": TICKER_STATS_SQL,
    "sharpe_ratio": SHARPE_RATIO_SQL,
    "snapshot_summary": SNAPSHOT_SUMMARY_SQL,
    "baseline_profile": BASELINE_PROFILE_SQL,
    "snapshot_baseline": SNAPSHOT_BASELINE_SQL,
    "feature_histogram": FEATURE_HISTOGRAM_SQL,
    "table_census": TABLE_CENSUS_SQL,
    "run_summary": RUN_SUMMARY_SQL,
    "run_metrics": RUN_METRICS_SQL,
    "ticker_coverage": TICKER_COVERAGE_SQL,
    "ohlc_violations": OHLC_VIOLATIONS_SQL,
    "outliers_iqr": OUTLIERS_IQR_SQL,
    "outliers_zscore": OUTLIERS_ZSCORE_SQL,
    "date_gaps": DATE_GAPS_SQL,
    "range_warnings": RANGE_WARNINGS_SQL,
    "min_rows_check": MIN_ROWS_CHECK_SQL,
    "quality_report": QUALITY_REPORT_SQL,
    "output_gate": OUTPUT_GATE_SQL,
    "landing_freshness": LANDING_FRESHNESS_SQL,
    "effective_ticker_policy": EFFECTIVE_TICKER_POLICY_SQL,
    "retrain_cooldown": RETRAIN_COOLDOWN_SQL,
    "retrain_job_log": RETRAIN_JOB_LOG_SQL,
    "model_health": MODEL_HEALTH_SQL,
    "list_alerts": LIST_ALERTS_SQL,
    "retraining_history": RETRAINING_HISTORY_SQL,
    "open_alert_backlog": OPEN_ALERT_BACKLOG_SQL,
    "retrain_outcome_summary": RETRAIN_OUTCOME_SUMMARY_SQL,
    "acknowledge_alerts": ACKNOWLEDGE_ALERTS_SQL,
    "evolve_serving_schema": EVOLVE_SERVING_SCHEMA_SQL,
    "seed_ticker_policy": SEED_TICKER_POLICY_SQL,
    "incremental_load_ranges": INCREMENTAL_LOAD_RANGES_SQL,
    "common_tickers": COMMON_TICKERS_SQL,
    "moment_drift": MOMENT_DRIFT_SQL,
    "split_half_drift": SPLIT_HALF_DRIFT_SQL,
    "zscore_drift": ZSCORE_DRIFT_SQL,
    "to_serving_types": TO_SERVING_TYPES_SQL,
    "enforce_constraints": ENFORCE_CONSTRAINTS_SQL,
    "changed_since": CHANGED_SINCE_SQL,
    "sync_serving_table": SYNC_SERVING_TABLE_SQL,
    "row_freshness": ROW_FRESHNESS_SQL,
    "health_score": HEALTH_SCORE_SQL,
    "sync_summary": SYNC_SUMMARY_SQL,
    "capped_sample": CAPPED_SAMPLE_SQL,
    "drift_distributions": DRIFT_DISTRIBUTIONS_SQL,
}
