"""Reference SQL (DuckDB dialect) for the signal program's jobs.

Each constant is a complete query over the tables registered as views under
their own names (``fx_bars``, ``fx_instruments``, ``strategy_presets``).  They
state the same results as the Spark jobs in the most direct form: plain
windows over whole series and row-numbered deduplication.  The tests run both
and compare.
"""

from __future__ import annotations

_CCYS = ["eur", "cad", "gbp", "jpy", "nzd", "chf", "aud"]
_SUM_ORDER = ["cad", "eur", "gbp", "jpy", "nzd", "chf", "aud"]

CLEAN_CTES = r"""
parsed AS (
  SELECT *,
    nullif(regexp_extract(upper(file_name), '([A-Z]{6})(_M1_|S\.CSV$)', 1), '') AS pair,
    CASE WHEN regexp_full_match(bar_date, '[0-9]{4}\.[0-9]{2}\.[0-9]{2}')
          AND regexp_full_match(bar_time, '[0-9]{2}:[0-9]{2}')
         THEN try_strptime(bar_date || ' ' || bar_time, '%Y.%m.%d %H:%M') END AS ts
  FROM fx_bars),
checked AS (
  SELECT *,
    CASE WHEN pair IS NULL THEN 'bad_pair'
         WHEN ts IS NULL THEN 'bad_time'
         WHEN high IS NULL OR low IS NULL OR close IS NULL THEN 'missing_price'
         WHEN high <= 0 OR low <= 0 OR close <= 0 THEN 'non_positive'
         WHEN NOT (low <= close AND close <= high) THEN 'bad_range' END AS reason
  FROM parsed),
clean AS (
  SELECT feed_id, pair, ts, open, high, low, close, tick_volume, received_at, line_no
  FROM (SELECT *, row_number() OVER (PARTITION BY feed_id, pair, ts
                                     ORDER BY received_at DESC, line_no DESC, file_name DESC) AS rn
        FROM checked WHERE reason IS NULL)
  WHERE rn = 1)"""

_PIVOT = ",\n    ".join(
    f"max(c.close) FILTER (WHERE upper(i.basket_ccy) = '{c.upper()}') AS {c}" for c in _CCYS
)
_ALL_PRESENT = " AND ".join(f"{c} IS NOT NULL" for c in _CCYS)
_LAGS = ",\n    ".join(f"lag({c}) OVER w AS prev_{c}" for c in ["ts", "minute", *_CCYS])
_MIDS = ", ".join(f"({c} + prev_{c}) / 2 AS {c}" for c in _CCYS)
_CLOSE_LIST = ", ".join(_CCYS)

PANEL_CTES = CLEAN_CTES + f""",
aligned AS (
  SELECT feed_id, ts, CAST(minute(ts) AS INTEGER) AS minute, {_CLOSE_LIST}
  FROM (SELECT c.feed_id, c.ts,
    {_PIVOT}
    FROM clean c JOIN fx_instruments i ON c.pair = i.pair AND i.in_basket
    GROUP BY c.feed_id, c.ts)
  WHERE {_ALL_PRESENT}),
prev AS (
  SELECT *,
    {_LAGS}
  FROM aligned WINDOW w AS (PARTITION BY feed_id ORDER BY ts)),
gaps AS (
  SELECT * FROM prev
  WHERE prev_minute IS NOT NULL AND minute - prev_minute > 1
    AND ((minute % 10 > 5 AND prev_minute % 10 < 5)
         OR (minute % 10 > 0 AND minute % 10 < 5 AND prev_minute % 10 > 5))),
fills AS (
  SELECT feed_id,
    date_trunc('hour', ts) + to_minutes(CAST(5 * ceil(prev_minute / 5) AS BIGINT)) AS ts,
    ts AS source_ts, {_MIDS}
  FROM gaps),
panel AS (
  SELECT feed_id, ts, false AS synthetic, ts AS source_ts, {_CLOSE_LIST} FROM aligned
  UNION ALL
  SELECT feed_id, ts, true AS synthetic, source_ts, {_CLOSE_LIST} FROM fills)"""


def _param(ccy: str, field: str) -> str:
    return f"(SELECT CAST({field} AS DOUBLE) FROM fx_instruments WHERE in_basket AND upper(basket_ccy) = '{ccy.upper()}')"


def _strength(ccy: str, period: int) -> str:
    n = f"{float(period)!r}"
    c, s = ccy, f"sma_{ccy}"
    pos = f"({c} - ({s} + {c} / {n} - {s} / {n}))"
    neg = f"(-{c} + ({s} - {c} / {n} + {s} / {n}))"
    return (f"CASE WHEN {_param(ccy, 'usd_sign')} > 0 THEN {pos} ELSE {neg} END"
            f" / {_param(ccy, 'pip')} AS {ccy}")


def strength_ctes(timeframe: int, period: int) -> str:
    """CTEs up to ``strength``: sampled rows, averages and strengths."""
    smas = ",\n    ".join(f"avg({c}) OVER w AS sma_{c}" for c in _CCYS)
    strengths = ",\n    ".join(_strength(c, period) for c in _CCYS)
    basket = " + ".join(_SUM_ORDER)
    return PANEL_CTES + f""",
sampled AS (SELECT * FROM panel WHERE minute(ts) % {timeframe} = 0),
sma AS (
  SELECT *,
    {smas}
  FROM sampled
  WINDOW w AS (PARTITION BY feed_id ORDER BY ts, synthetic, source_ts
               ROWS BETWEEN {period - 1} PRECEDING AND CURRENT ROW)),
strength0 AS (
  SELECT feed_id, ts, synthetic, source_ts,
    {strengths}
  FROM sma),
strength AS (SELECT *, ({basket}) / 7.0 AS basket FROM strength0)"""


def signal_ctes(timeframe: int, period: int, threshold: float, quiet: int) -> str:
    t = float(threshold)
    return strength_ctes(timeframe, period) + f""",
breaches AS (
  SELECT *, CASE WHEN basket > {t} THEN 'sell' ELSE 'buy' END AS side
  FROM strength WHERE basket > {t} OR basket < -{t}),
breach_gaps AS (
  SELECT *, epoch_us(ts - prev_ts) / 60000000.0 AS gap_minutes
  FROM (SELECT *, lag(ts) OVER (PARTITION BY feed_id, side ORDER BY ts, synthetic, source_ts) AS prev_ts
        FROM breaches)),
signals AS (SELECT * FROM breach_gaps WHERE gap_minutes > {quiet})"""


_SIGNAL_SELECT = f"SELECT feed_id, side, ts, {_CLOSE_LIST}, basket, gap_minutes FROM signals"

CLEAN_BARS_SQL = "WITH " + CLEAN_CTES + "\nSELECT * FROM clean"

BAR_QUARANTINE_SQL = "WITH " + CLEAN_CTES + """
SELECT feed_id, file_name, line_no, bar_date, bar_time, high, low, close, received_at, reason
FROM checked WHERE reason IS NOT NULL"""

ALIGN_PANEL_SQL = "WITH " + PANEL_CTES + "\nSELECT * FROM aligned"

PREVIOUS_ROW_SQL = "WITH " + PANEL_CTES + "\nSELECT feed_id, ts, minute, prev_ts, prev_minute, " + ", ".join(
    f"prev_{c}" for c in _CCYS) + " FROM prev"

FIND_GAPS_SQL = "WITH " + PANEL_CTES + "\nSELECT feed_id, ts, prev_ts, minute, prev_minute FROM gaps"

INTERPOLATE_GAPS_SQL = "WITH " + PANEL_CTES + f"\nSELECT feed_id, ts, source_ts, {_CLOSE_LIST} FROM fills"

REPAIRED_PANEL_SQL = "WITH " + PANEL_CTES + f"\nSELECT feed_id, ts, synthetic, {_CLOSE_LIST} FROM panel"

FILL_AUDIT_SQL = "WITH " + PANEL_CTES + """
SELECT a.feed_id, a.day, a.aligned,
  coalesce(f.fills, 0) AS fills, coalesce(f.fills_on_observed, 0) AS fills_on_observed
FROM (SELECT feed_id, CAST(ts AS DATE) AS day, count(*) AS aligned FROM aligned GROUP BY ALL) a
LEFT JOIN (
  SELECT fi.feed_id, CAST(fi.ts AS DATE) AS day, count(*) AS fills,
         count(*) FILTER (WHERE EXISTS (SELECT 1 FROM aligned x WHERE x.feed_id = fi.feed_id AND x.ts = fi.ts))
           AS fills_on_observed
  FROM fills fi GROUP BY ALL) f
ON a.feed_id = f.feed_id AND a.day = f.day"""

SAMPLE_TIMEFRAME_SQL = "WITH " + PANEL_CTES + f"""
SELECT t.timeframe, p.feed_id, p.ts, p.synthetic, {", ".join("p." + c for c in _CCYS)}
FROM panel p JOIN (SELECT DISTINCT timeframe FROM strategy_presets WHERE timeframe >= 1) t
  ON minute(p.ts) % t.timeframe = 0"""

MOVING_AVERAGE_SQL = "WITH " + strength_ctes(30, 33) + "\nSELECT feed_id, ts, synthetic, " + ", ".join(
    f"sma_{c}" for c in _CCYS) + " FROM sma"

BASKET_STRENGTH_M30_SQL = "WITH " + strength_ctes(30, 33) + (
    f"\nSELECT feed_id, ts, synthetic, {_CLOSE_LIST}, basket FROM strength")

THRESHOLD_BREACHES_SQL = "WITH " + signal_ctes(30, 33, 25.0, 121) + (
    "\nSELECT feed_id, side, ts, synthetic, basket FROM breaches")

BREACH_GAPS_SQL = "WITH " + signal_ctes(30, 33, 25.0, 121) + (
    "\nSELECT feed_id, side, ts, synthetic, prev_ts, gap_minutes FROM breach_gaps")

USD_SIGNALS_M30_SQL = "WITH " + signal_ctes(30, 33, 25.0, 121) + "\n" + _SIGNAL_SELECT

USD_SIGNALS_M5_SQL = "WITH " + signal_ctes(5, 33, 15.0, 121) + "\n" + _SIGNAL_SELECT

SIGNAL_PREVIEW_SQL = "WITH " + signal_ctes(30, 33, 25.0, 121) + f""",
ranked AS (SELECT *, CAST(row_number() OVER (PARTITION BY feed_id, side ORDER BY ts) AS INTEGER) AS rank
           FROM signals)
SELECT feed_id, side, rank, ts, {_CLOSE_LIST}, basket, gap_minutes FROM ranked WHERE rank <= 20"""

_UNPIVOT = "\n  UNION ALL ".join(
    f"SELECT s.feed_id, s.ts, s.synthetic, '{c.upper()}' AS ccy, s.{c} AS close, s.sma_{c} AS sma, t.{c} AS strength"
    f" FROM sma s JOIN strength t ON s.feed_id = t.feed_id AND s.ts = t.ts AND s.synthetic = t.synthetic"
    f" AND s.source_ts = t.source_ts"
    for c in _CCYS
)
CURRENCY_STRENGTH_SQL = "WITH " + strength_ctes(30, 33) + "\n" + _UNPIVOT

_TIE = ["cad", "eur", "gbp", "jpy", "nzd", "chf", "aud"]
STRONGEST_CURRENCY_SQL = "WITH " + strength_ctes(30, 33) + f""",
longform AS (
  {" UNION ALL ".join(f"SELECT feed_id, ts, synthetic, {i} AS o, '{c.upper()}' AS ccy, {c} AS s FROM strength"
                      for i, c in enumerate(_TIE))}),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY feed_id, ts, synthetic ORDER BY s DESC, o) AS top_r,
            row_number() OVER (PARTITION BY feed_id, ts, synthetic ORDER BY s ASC, o) AS bottom_r
  FROM longform)
SELECT t.feed_id, t.ts, t.synthetic, t.ccy AS top_ccy, t.s AS top_strength,
       b.ccy AS bottom_ccy, b.s AS bottom_strength, t.s - b.s AS spread_pips
FROM ranked t JOIN ranked b
  ON t.feed_id = b.feed_id AND t.ts = b.ts AND t.synthetic = b.synthetic AND b.bottom_r = 1
WHERE t.top_r = 1"""

PAIR_STRENGTH_SERIES_SQL = "WITH " + CLEAN_CTES + """,
sampled AS (
  SELECT c.feed_id, c.pair, c.ts, c.close, i.usd_sign, CAST(i.pip AS DOUBLE) AS pip,
    avg(c.close) OVER (PARTITION BY c.feed_id, c.pair ORDER BY c.ts ROWS BETWEEN 32 PRECEDING AND CURRENT ROW) AS s
  FROM clean c JOIN fx_instruments i ON c.pair = i.pair AND i.in_basket
  WHERE minute(c.ts) % 30 = 0)
SELECT feed_id, pair, ts, CAST(minute(ts) AS INTEGER) AS minute,
  CASE WHEN usd_sign > 0 THEN (close - (s + close / 33.0 - s / 33.0))
       ELSE (-close + (s - close / 33.0 + s / 33.0)) END / pip AS strength
FROM sampled"""

SIGNAL_FILES_ROUNDTRIP_SQL = "WITH " + signal_ctes(30, 33, 25.0, 121) + f"""
SELECT feed_id, side, ts, strftime(ts, '%Y.%m.%d %H:%M') AS bar_key, {_CLOSE_LIST}, gap_minutes FROM signals"""

PANEL_CSV_EXPORT_SQL = "WITH " + PANEL_CTES + """
SELECT feed_id, ts, minute, cad, eur, gbp, jpy, nzd, chf, aud FROM aligned"""
