"""Reference SQL (DuckDB dialect) for the labelling program's jobs.

The first touch is a plain correlated minimum over all later bars (no block
search) and admission is a recursive walk over each group's signals, so the
tests check the Spark forms against independent statements of the rules.
"""

from __future__ import annotations

from fxstrength.plans.signal_sql import signal_ctes

_TRAINING = ["eur", "gbp", "jpy", "aud", "chf", "nzd", "cad"]
_PAIR_OF = {"eur": "EURUSD", "gbp": "GBPUSD", "jpy": "USDJPY", "aud": "AUDUSD",
            "chf": "USDCHF", "nzd": "NZDUSD", "cad": "USDCAD"}


def labelling_ctes(timeframe: int = 5, period: int = 33, threshold: float = 15.0, quiet: int = 121) -> str:
    return signal_ctes(timeframe, period, threshold, quiet) + r""",
legs AS (
  SELECT s.feed_id, s.side, s.ts, i.pair,
    CAST(CASE WHEN s.side = 'buy' THEN i.usd_sign ELSE -i.usd_sign END AS INTEGER) AS dir,
    CAST(i.pip AS DOUBLE) AS pip, CAST(i.spread_pips AS DOUBLE) AS spread_pips,
    CAST(i.target_pips AS DOUBLE) AS target_pips
  FROM signals s, fx_instruments i WHERE i.in_basket),
priced AS (
  SELECT l.*, b.close, b.close + l.dir * (l.spread_pips * l.pip) AS entry
  FROM legs l LEFT JOIN clean b ON b.feed_id = l.feed_id AND b.pair = l.pair AND b.ts = l.ts),
entries AS (
  SELECT feed_id, side, ts, pair, dir, close, entry,
    entry - target_pips * pip AS lower, entry + target_pips * pip AS upper
  FROM priced),
exits AS (
  SELECT e.feed_id, e.side, e.ts, e.pair,
    (SELECT min(b.ts) FROM clean b
     WHERE b.feed_id = e.feed_id AND b.pair = e.pair AND b.ts > e.ts
       AND (b.low < e.lower OR b.high > e.upper)) AS exit_ts
  FROM entries e WHERE e.entry IS NOT NULL),
touches AS (
  SELECT x.feed_id, x.side, x.ts, x.pair, x.exit_ts,
    coalesce(b.low < e.lower, false) AS hit_lower, coalesce(b.high > e.upper, false) AS hit_upper
  FROM exits x JOIN entries e USING (feed_id, side, ts, pair)
  LEFT JOIN clean b ON b.feed_id = x.feed_id AND b.pair = x.pair AND b.ts = x.exit_ts),
cand AS (
  SELECT *, row_number() OVER (PARTITION BY feed_id, side, pair ORDER BY ts) AS k FROM touches),
walk AS (
  WITH RECURSIVE w(feed_id, side, pair, k, ts, admitted, blocked_until) AS (
    SELECT feed_id, side, pair, k, ts, true, exit_ts FROM cand WHERE k = 1
    UNION ALL
    SELECT c.feed_id, c.side, c.pair, c.k, c.ts,
      coalesce(w.blocked_until <= c.ts, false),
      CASE WHEN coalesce(w.blocked_until <= c.ts, false) THEN c.exit_ts ELSE w.blocked_until END
    FROM w JOIN cand c ON c.feed_id = w.feed_id AND c.side = w.side AND c.pair = w.pair AND c.k = w.k + 1)
  SELECT feed_id, side, pair, ts, admitted FROM w),
graded AS (
  SELECT e.feed_id, e.side, e.ts, e.pair, e.dir, e.entry, t.exit_ts, t.hit_lower, t.hit_upper, a.admitted,
    CASE WHEN e.entry IS NULL THEN 'no_bar'
         WHEN NOT a.admitted THEN 'skipped'
         WHEN t.exit_ts IS NULL THEN 'open'
         WHEN t.hit_lower AND t.hit_upper THEN 'both'
         WHEN t.hit_lower THEN 'lower' ELSE 'upper' END AS s
  FROM entries e LEFT JOIN touches t USING (feed_id, side, ts, pair)
  LEFT JOIN walk a USING (feed_id, side, ts, pair)),
outcomes AS (
  SELECT feed_id, side, ts, pair, entry,
    CASE WHEN s IN ('both', 'lower', 'upper') THEN exit_ts END AS exit_ts,
    CASE WHEN s IN ('lower', 'upper') THEN
           CASE WHEN (s = 'upper') = (dir > 0) THEN 'win' ELSE 'loss' END
         ELSE s END AS status,
    CAST(CASE WHEN s = 'no_bar' THEN NULL
              WHEN s = 'skipped' THEN -1
              WHEN s = 'open' THEN CASE WHEN side = 'sell' THEN -1 ELSE 0 END
              WHEN s IN ('both', 'lower') THEN CASE WHEN dir > 0 THEN 0 ELSE 1 END
              ELSE CASE WHEN dir > 0 THEN 1 ELSE 0 END END AS INTEGER) AS label,
    hit_lower, hit_upper
  FROM graded),
emitted AS (
  SELECT feed_id, pair, side, ts AS signal_ts, exit_ts AS emit_at, CASE WHEN hit_lower THEN 0 ELSE 1 END AS kind, label
  FROM outcomes WHERE status IN ('win', 'loss')
  UNION ALL SELECT feed_id, pair, side, ts, exit_ts, 0, label FROM outcomes WHERE status = 'both'
  UNION ALL SELECT feed_id, pair, side, ts, exit_ts, 1, 1 - label FROM outcomes WHERE status = 'both'
  UNION ALL SELECT feed_id, pair, side, ts, ts, 2, -1 FROM outcomes WHERE status = 'skipped'
  UNION ALL SELECT feed_id, pair, side, ts, TIMESTAMP '9999-12-31 23:59:59', 3, label FROM outcomes WHERE status = 'open'),
results AS (
  SELECT feed_id, pair, side,
    CAST(row_number() OVER (PARTITION BY feed_id, pair, side ORDER BY emit_at, kind, signal_ts) - 1 AS INTEGER) AS position,
    signal_ts, CAST(label AS INTEGER) AS label
  FROM emitted),
matrix AS (
  SELECT feed_id, side, ts,
    """ + ",\n    ".join(
        f"CAST(max(label) FILTER (WHERE pair = '{_PAIR_OF[c]}') AS INTEGER) AS res_{c}" for c in _TRAINING
    ) + """
  FROM outcomes GROUP BY feed_id, side, ts),
counts AS (
  SELECT f.feed_id, i.pair, sd.side,
    coalesce((SELECT count(*) FROM signals s WHERE s.feed_id = f.feed_id AND s.side = sd.side), 0) AS n_signals,
    coalesce((SELECT count(*) FROM results r WHERE r.feed_id = f.feed_id AND r.pair = i.pair AND r.side = sd.side), 0)
      AS n_results
  FROM (SELECT DISTINCT feed_id FROM clean) f, fx_instruments i, (VALUES ('buy'), ('sell')) sd(side)
  WHERE i.in_basket)"""


_L = labelling_ctes()
_FEATURES = ", ".join(_TRAINING)
_COMPLETE = " AND ".join(f"res_{c} IN (0, 1)" for c in _TRAINING)

TRADE_ENTRIES_SQL = "WITH " + _L + "\nSELECT feed_id, side, ts, pair, dir, close, entry, lower, upper FROM entries"
FIRST_TOUCH_SQL = "WITH " + _L + "\nSELECT feed_id, side, ts, pair, exit_ts, hit_lower, hit_upper FROM touches"
ADMIT_TRADES_SQL = "WITH " + _L + "\nSELECT feed_id, side, ts, pair, admitted FROM walk"
SIGNAL_OUTCOMES_SQL = "WITH " + _L + (
    "\nSELECT feed_id, side, ts, pair, entry, exit_ts, status, label FROM outcomes")
RESULT_LOG_SQL = "WITH " + _L + "\nSELECT * FROM results"
LABEL_MATRIX_SQL = "WITH " + _L + "\nSELECT * FROM matrix"
COMPLETE_CASES_SQL = "WITH " + _L + f"\nSELECT * FROM matrix WHERE {_COMPLETE}"
SIGNAL_FEATURES_SQL = "WITH " + _L + (
    f"\nSELECT feed_id, side, ts, {_FEATURES}, CAST(hour(ts) * 60 + minute(ts) AS DOUBLE) AS time_day,"
    " gap_minutes AS time_diff FROM signals")
TRAINING_TABLES_SQL = "WITH " + _L + (
    f"\nSELECT s.feed_id, s.side, s.ts, {', '.join('s.' + c for c in _TRAINING)},"
    " CAST(hour(s.ts) * 60 + minute(s.ts) AS DOUBLE) AS time_day, s.gap_minutes AS time_diff,"
    f" {', '.join('m.res_' + c for c in _TRAINING)}"
    f" FROM signals s JOIN matrix m USING (feed_id, side, ts) WHERE {_COMPLETE.replace('res_', 'm.res_')}")
TRAINING_TABLES_POSITIONAL_SQL = "WITH " + _L + f""",
numbered AS (
  SELECT *, CAST(row_number() OVER (PARTITION BY feed_id, side ORDER BY ts) - 1 AS INTEGER) AS ordinal
  FROM signals),
by_position AS (
  SELECT feed_id, side, position AS ordinal,
    {", ".join(f"CAST(max(label) FILTER (WHERE pair = '{_PAIR_OF[c]}') AS INTEGER) AS res_{c}" for c in _TRAINING)}
  FROM results GROUP BY feed_id, side, position)
SELECT n.feed_id, n.side, n.ordinal, n.ts, {", ".join("n." + c for c in _TRAINING)},
  CAST(hour(n.ts) * 60 + minute(n.ts) AS DOUBLE) AS time_day, n.gap_minutes AS time_diff,
  {", ".join("p.res_" + c for c in _TRAINING)}
FROM numbered n JOIN by_position p USING (feed_id, side, ordinal)
WHERE {" AND ".join(f"p.res_{c} IS NOT NULL AND p.res_{c} <> -1" for c in _TRAINING)}"""
RECONCILE_COUNTS_SQL = "WITH " + _L + (
    "\nSELECT feed_id, pair, side, n_signals, n_results, n_signals <> n_results AS mismatch FROM counts")
COUNT_CONSISTENCY_SQL = "WITH " + _L + """
SELECT feed_id, side, min(n_results) AS min_results, max(n_results) AS max_results,
  min(n_results) = max(n_results) AS consistent
FROM counts GROUP BY feed_id, side"""


OUTCOME_SUMMARY_SQL = "WITH " + _L + """
SELECT f.feed_id, i.pair, sd.side,
  count(o.status) FILTER (WHERE o.status = 'win') AS wins,
  count(o.status) FILTER (WHERE o.status = 'loss') AS losses,
  count(o.status) FILTER (WHERE o.status = 'both') AS both_hits,
  count(o.status) FILTER (WHERE o.status = 'open') AS still_open,
  count(o.status) FILTER (WHERE o.status = 'skipped') AS skipped,
  count(o.status) FILTER (WHERE o.status = 'no_bar') AS no_bar,
  CASE WHEN count(o.status) FILTER (WHERE o.status IN ('win', 'loss')) > 0
       THEN count(o.status) FILTER (WHERE o.status = 'win')
            / count(o.status) FILTER (WHERE o.status IN ('win', 'loss')) END AS win_rate
FROM (SELECT DISTINCT feed_id FROM signals) f
CROSS JOIN (SELECT pair FROM fx_instruments WHERE in_basket) i
CROSS JOIN (VALUES ('buy'), ('sell')) sd(side)
LEFT JOIN outcomes o ON o.feed_id = f.feed_id AND o.pair = i.pair AND o.side = sd.side
GROUP BY f.feed_id, i.pair, sd.side"""

TRADE_DURATIONS_SQL = "WITH " + _L + """
SELECT pair, side, count(*) AS trades,
  min(epoch_us(exit_ts - ts) // 60000000) AS min_minutes, max(epoch_us(exit_ts - ts) // 60000000) AS max_minutes,
  avg(epoch_us(exit_ts - ts) // 60000000) AS mean_minutes,
  CAST(median(epoch_us(exit_ts - ts) // 60000000) AS DOUBLE) AS median_minutes
FROM outcomes WHERE status IN ('win', 'loss', 'both') GROUP BY pair, side"""

SIGNAL_HOUR_PROFILE_SQL = "WITH " + _L + f""",
complete AS (SELECT *, {" + ".join("res_" + c for c in _TRAINING)} AS wins FROM matrix WHERE {_COMPLETE})
SELECT s.side, CAST(hour(s.ts) AS INTEGER) AS hour, count(*) AS signals, count(c.ts) AS complete,
  avg(abs(s.basket)) AS mean_abs_basket,
  sum(c.wins) / (count(c.ts) * 7.0) AS win_share
FROM signals s LEFT JOIN complete c USING (feed_id, side, ts)
GROUP BY s.side, hour(s.ts)"""
