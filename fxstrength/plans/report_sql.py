"""Reference SQL (DuckDB dialect) for the report jobs.

Written directly from the report definitions, with plain windows and
calendar arithmetic, as independent checks of the Spark jobs.
"""

from __future__ import annotations

from fxstrength.plans.signal_sql import CLEAN_CTES, signal_ctes, strength_ctes

# Trading minutes before a time, counted from Monday 1970-01-05 00:00:
# whole weeks give 5 * 1440 minutes, and a weekend day counts as the end of Friday.
_TRADING_INDEX = """(
  (floor(datediff('day', DATE '1970-01-05', CAST({t} AS DATE)) / 7) * 7200)
  + CASE WHEN (datediff('day', DATE '1970-01-05', CAST({t} AS DATE)) % 7 + 7) % 7 < 5
         THEN ((datediff('day', DATE '1970-01-05', CAST({t} AS DATE)) % 7 + 7) % 7) * 1440
              + hour({t}) * 60 + minute({t})
         ELSE 7200 END)"""


def _trading_index(expr: str) -> str:
    return _TRADING_INDEX.format(t=expr)


REFERENCE_CHECKS_SQL = """
WITH basket AS (SELECT * FROM fx_instruments WHERE in_basket)
SELECT 'instrument' AS source, pair AS item, 'bad_sign' AS problem FROM basket
WHERE NOT coalesce((base_ccy = 'USD' AND usd_sign = 1) OR (quote_ccy = 'USD' AND usd_sign = -1), false)
UNION ALL
SELECT 'instrument', pair, 'bad_pip' FROM basket
WHERE NOT coalesce(CASE WHEN quote_ccy = 'JPY' THEN pip = 0.01 ELSE pip = 0.0001 END, false)
UNION ALL
SELECT 'instrument', 'basket', 'basket_size'
WHERE (SELECT count(*) FROM basket) <> 7 OR (SELECT count(DISTINCT basket_ccy) FROM basket) <> 7
UNION ALL
SELECT 'preset', preset, 'null_field' FROM strategy_presets
WHERE period IS NULL OR timeframe IS NULL OR threshold IS NULL OR quiet_minutes IS NULL
UNION ALL SELECT 'preset', preset, 'bad_period' FROM strategy_presets WHERE period < 1
UNION ALL SELECT 'preset', preset, 'bad_timeframe' FROM strategy_presets WHERE timeframe < 1 OR timeframe > 60
UNION ALL SELECT 'preset', preset, 'bad_threshold' FROM strategy_presets WHERE threshold <= 0
UNION ALL SELECT 'preset', preset, 'bad_quiet' FROM strategy_presets WHERE quiet_minutes < 0"""

BAR_QUALITY_DAILY_SQL = "WITH " + CLEAN_CTES + """,
readable AS (SELECT *, CAST(ts AS DATE) AS day FROM checked WHERE pair IS NOT NULL AND ts IS NOT NULL),
valid AS (SELECT * FROM readable WHERE reason IS NULL),
raw_counts AS (
  SELECT feed_id, pair, day, count(*) AS lines, count(*) FILTER (WHERE reason IS NOT NULL) AS rejected,
    count(*) FILTER (WHERE reason IS NULL AND received_at > ts + INTERVAL 61 MINUTE) AS late,
    count(*) FILTER (WHERE reason IS NULL) AS n_valid
  FROM readable GROUP BY ALL),
distinct_valid AS (
  SELECT feed_id, pair, day, count(*) AS n_distinct
  FROM (SELECT DISTINCT feed_id, file_name, line_no, bar_date, bar_time, open, high, low, close, tick_volume,
                        received_at, extra, pair, day FROM valid) GROUP BY ALL),
clean_days AS (SELECT feed_id, pair, CAST(ts AS DATE) AS day, count(*) AS clean FROM clean GROUP BY ALL),
versions AS (
  SELECT feed_id, pair, day, count(*) FILTER (WHERE v >= 2) AS conflicted
  FROM (SELECT feed_id, pair, day, ts, count(DISTINCT (open, high, low, close, tick_volume)) AS v
        FROM valid GROUP BY ALL) GROUP BY ALL)
SELECT r.feed_id, r.pair, r.day, r.lines, r.rejected, coalesce(c.clean, 0) AS clean,
  r.n_valid - coalesce(d.n_distinct, 0) AS repeated, coalesce(x.conflicted, 0) AS conflicted, r.late
FROM raw_counts r
LEFT JOIN distinct_valid d USING (feed_id, pair, day)
LEFT JOIN clean_days c USING (feed_id, pair, day)
LEFT JOIN versions x USING (feed_id, pair, day)"""

DUPLICATE_BARS_SQL = "WITH " + CLEAN_CTES + """,
valid AS (SELECT * FROM checked WHERE reason IS NULL)
SELECT v.feed_id, v.pair, v.ts, count(*) AS copies,
  count(DISTINCT (v.open, v.high, v.low, v.close, v.tick_volume)) AS versions,
  CASE WHEN count(DISTINCT (v.open, v.high, v.low, v.close, v.tick_volume)) = 1 THEN 'repeat' ELSE 'conflict' END
    AS kind,
  any_value(c.line_no) AS kept_line_no
FROM valid v JOIN clean c USING (feed_id, pair, ts)
GROUP BY v.feed_id, v.pair, v.ts HAVING count(*) >= 2"""

LATE_BARS_SQL = "WITH " + CLEAN_CTES + """
SELECT feed_id, pair, ts, line_no, received_at,
  epoch_us(received_at - ts) / 60000000.0 - 1.0 AS delay_minutes
FROM checked WHERE reason IS NULL AND received_at > ts + INTERVAL 61 MINUTE"""

FEED_COVERAGE_SQL = "WITH " + CLEAN_CTES + f""",
spans AS (SELECT feed_id, pair, min(ts) AS first_ts, max(ts) AS last_ts, count(*) AS bars FROM clean GROUP BY ALL)
SELECT s.feed_id, f.feed_code,
  lower(regexp_replace(trim(regexp_replace(f.vendor, '^\\s+|\\s+$', '', 'g')), '\\s+', ' ', 'g')) AS vendor,
  s.pair, s.first_ts, s.last_ts, s.bars,
  CAST({_trading_index('s.last_ts')} - {_trading_index('s.first_ts')} + 1 AS BIGINT) AS trading_minutes,
  s.bars / ({_trading_index('s.last_ts')} - {_trading_index('s.first_ts')} + 1) AS coverage
FROM spans s JOIN fx_feeds f USING (feed_id)"""

MISSING_MINUTE_RUNS_SQL = "WITH " + CLEAN_CTES + f""",
indexed AS (
  SELECT feed_id, pair, ts, CAST({_trading_index('ts')} AS BIGINT) AS i FROM clean),
steps AS (
  SELECT *, lag(i) OVER (PARTITION BY feed_id, pair ORDER BY ts) AS p FROM indexed)
SELECT feed_id, pair,
  TIMESTAMP '1970-01-05 00:00:00' + to_minutes(CAST(floor((p + 1) / 7200) * 10080
      + floor(((p + 1) % 7200) / 1440) * 1440 + ((p + 1) % 1440) AS BIGINT)) AS first_missing,
  TIMESTAMP '1970-01-05 00:00:00' + to_minutes(CAST(floor((i - 1) / 7200) * 10080
      + floor(((i - 1) % 7200) / 1440) * 1440 + ((i - 1) % 1440) AS BIGINT)) AS last_missing,
  i - p - 1 AS minutes
FROM steps WHERE i - p > 1"""

FROZEN_PRICE_RUNS_SQL = "WITH " + CLEAN_CTES + """,
ordered AS (
  SELECT *, row_number() OVER (PARTITION BY feed_id, pair ORDER BY ts) AS rn,
    open IS NOT NULL AND open = high AND high = low AND low = close AS flat
  FROM clean),
marked AS (
  SELECT *, CASE WHEN flat AND coalesce(lag(flat) OVER w AND lag(close) OVER w = close, false) THEN 0 ELSE 1 END
    AS starts
  FROM ordered WINDOW w AS (PARTITION BY feed_id, pair ORDER BY rn)),
runs AS (
  SELECT *, sum(starts) OVER (PARTITION BY feed_id, pair ORDER BY rn) AS run FROM marked)
SELECT feed_id, pair, min(ts) AS first_ts, max(ts) AS last_ts, count(*) AS bars, any_value(close) AS price
FROM runs WHERE flat GROUP BY feed_id, pair, run HAVING count(*) >= 30"""

READ_CLOSES_SQL = "WITH " + CLEAN_CTES + """
SELECT c.feed_id, upper(i.basket_ccy) AS ccy, c.ts, CAST(minute(c.ts) AS INTEGER) AS minute, c.close
FROM clean c JOIN fx_instruments i ON c.pair = i.pair AND i.in_basket"""

READ_BASKET_SQL = "WITH " + CLEAN_CTES + """
SELECT c.feed_id, c.pair, upper(i.basket_ccy) AS ccy, i.usd_sign, CAST(i.pip AS DOUBLE) AS pip,
  CAST(i.spread_pips AS DOUBLE) AS spread_pips, CAST(i.target_pips AS DOUBLE) AS target_pips,
  c.ts, c.high, c.low, c.close
FROM clean c JOIN fx_instruments i ON c.pair = i.pair AND i.in_basket"""

COMPACT_TIME_CLOSES_SQL = "WITH " + CLEAN_CTES + """
SELECT feed_id, pair, CAST(strftime(ts, '%Y%m%d%H%M') AS BIGINT) AS time_key, close FROM clean"""

_VALUES = """,
vals AS (
  """ + "\n  UNION ALL ".join(
    f"SELECT feed_id, ts, synthetic, source_ts, '{c.upper()}' AS ccy, {c} AS strength FROM strength"
    for c in ["eur", "cad", "gbp", "jpy", "nzd", "chf", "aud", "basket"]) + ")"

DAILY_STRENGTH_SUMMARY_SQL = "WITH " + strength_ctes(30, 33) + _VALUES + """
SELECT feed_id, ccy, CAST(ts AS DATE) AS day, count(*) AS samples, min(strength) AS min_strength,
  max(strength) AS max_strength, avg(strength) AS mean_strength,
  arg_max(strength, (ts, synthetic, source_ts)) AS last_strength
FROM vals GROUP BY feed_id, ccy, CAST(ts AS DATE)"""

EXACT_DISTINCT_MINUTES_SQL = "WITH " + CLEAN_CTES + """
SELECT feed_id, pair, count(DISTINCT ts) AS minutes FROM checked WHERE reason IS NULL GROUP BY ALL"""

BREACH_PERSISTENCE_SQL = "WITH " + signal_ctes(30, 33, 25.0, 121) + """,
ordered AS (
  SELECT *, row_number() OVER (PARTITION BY feed_id ORDER BY ts, synthetic, source_ts) AS rn,
    CASE WHEN basket > 25.0 THEN 'sell' WHEN basket < -25.0 THEN 'buy' END AS side
  FROM strength),
islands AS (
  SELECT *, rn - row_number() OVER (PARTITION BY feed_id, side ORDER BY rn) AS island
  FROM ordered WHERE side IS NOT NULL)
SELECT i.feed_id, i.side, arg_min(i.ts, i.rn) AS first_ts, arg_max(i.ts, i.rn) AS last_ts, count(*) AS samples,
  CASE WHEN i.side = 'sell' THEN max(i.basket) ELSE min(i.basket) END AS peak_basket,
  bool_or(s.ts IS NOT NULL) AS signal
FROM islands i LEFT JOIN signals s ON s.feed_id = i.feed_id AND s.side = i.side AND s.ts = i.ts
GROUP BY i.feed_id, i.side, i.island"""

SIGNAL_TO_BAR_LINEAGE_SQL = "WITH " + signal_ctes(30, 33, 25.0, 121) + """,
kept AS (
  SELECT feed_id, pair, ts, file_name, line_no, received_at
  FROM (SELECT *, row_number() OVER (PARTITION BY feed_id, pair, ts
                                     ORDER BY received_at DESC, line_no DESC, file_name DESC) AS rn
        FROM checked WHERE reason IS NULL) WHERE rn = 1)
SELECT s.feed_id, s.side, s.ts, i.pair, s.synthetic, k.file_name, k.line_no, k.received_at
FROM signals s CROSS JOIN (SELECT pair FROM fx_instruments WHERE in_basket) i
LEFT JOIN kept k ON k.feed_id = s.feed_id AND k.pair = i.pair AND k.ts = s.ts"""

FEED_SCORECARD_SQL = "WITH " + signal_ctes(30, 33, 25.0, 121) + """
SELECT f.feed_id, f.feed_code,
  lower(regexp_replace(regexp_replace(f.vendor, '^\\s+|\\s+$', '', 'g'), '\\s+', ' ', 'g')) AS vendor,
  (SELECT count(*) FROM checked c WHERE c.feed_id = f.feed_id) AS lines,
  (SELECT count(*) FROM checked c WHERE c.feed_id = f.feed_id AND c.reason IS NOT NULL) AS rejected,
  (SELECT count(*) FROM clean c WHERE c.feed_id = f.feed_id) AS clean,
  (SELECT count(*) FROM aligned a WHERE a.feed_id = f.feed_id) AS aligned,
  (SELECT count(*) FROM signals s WHERE s.feed_id = f.feed_id) AS signals_m30,
  (SELECT count(*) FROM checked c WHERE c.feed_id = f.feed_id AND c.reason IS NULL
     AND c.received_at > c.ts + INTERVAL 61 MINUTE) AS late
FROM fx_feeds f"""
