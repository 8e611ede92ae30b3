"""Reference SQL (DuckDB dialect) for the research jobs."""

from __future__ import annotations

from fxstrength.plans.signal_sql import CLEAN_CTES

ROLLUP_BARS_SQL = f"""
WITH {CLEAN_CTES},
sizes AS (SELECT unnest([5, 15, 30, 60, 240, 1440])::INT AS size)
SELECT feed_id, pair, size, date_trunc('day', ts) + to_minutes((hour(ts) * 60 + minute(ts)) // size * size) AS period_start,
  first(open ORDER BY ts) AS open, max(high) AS high, min(low) AS low, last(close ORDER BY ts) AS close,
  sum(tick_volume)::BIGINT AS tick_volume, count(*) AS bars
FROM clean, sizes GROUP BY ALL"""
