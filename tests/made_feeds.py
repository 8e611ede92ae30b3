"""Made-up price feeds with many signals: late lines, corrections, gaps and every way a trade can end."""

from __future__ import annotations

import datetime as dt
import os

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq

from tests.conftest import data_dir

START = dt.datetime(2025, 3, 3)
PRICES = {"EURUSD": 1.08, "USDCAD": 1.43, "GBPUSD": 1.29, "USDJPY": 148.0, "NZDUSD": 0.57, "USDCHF": 0.88, "AUDUSD": 0.63}


def bar_lines(feeds: int = 2, days: int = 4, step: int = 5, seed: int = 1) -> pa.Table:
    """Lines of every ``step`` minutes, as a feed delivers them; all arrive within two days of the last minute."""
    rng = np.random.default_rng(seed)
    columns = {c: [] for c in ["feed_id", "file_name", "line_no", "bar_date", "bar_time", "open", "high", "low", "close", "tick_volume", "received_at", "extra"]}

    def add(feed, pair, line_no, ts, price, wick, late):
        row = [feed, f"{pair}s.csv", line_no, f"{ts:%Y.%m.%d}", f"{ts:%H:%M}", price, price + wick, price - wick, price, 10,
               ts + dt.timedelta(minutes=1) + late, None]
        for column, value in zip(columns.values(), row, strict=True):
            column.append(value)

    marks = np.arange(0, days * 1440, step)
    # Every tenth mark is skipped between two bars, so that it is filled in.
    skipped = rng.random(len(marks)) < 0.1
    minutes = np.sort(np.concatenate([marks[~skipped], marks[skipped] - 1, marks[skipped] + 1]).clip(0))
    usd = np.cumsum(rng.normal(0, 1, len(minutes)))  # one dollar move behind all pairs
    for feed in range(1, feeds + 1):
        for pair, start in PRICES.items():
            pip = 0.01 if pair == "USDJPY" else 0.0001
            sign = 1 if pair.startswith("USD") else -1
            moves = 0.2 if pair == "USDCHF" else 12  # trades in francs stay open for long
            prices = start + pip * moves * (sign * usd + np.cumsum(rng.normal(0, 0.2, len(minutes))))
            for n, (minute, price) in enumerate(zip(minutes, prices, strict=True)):
                ts = START + dt.timedelta(minutes=int(minute))
                if rng.random() < 0.003:
                    continue  # a missing minute
                wick = pip * (60 if rng.random() < 0.02 and moves > 1 else rng.uniform(0, 4))
                late = dt.timedelta(hours=float(rng.uniform(8, 40))) if rng.random() < 0.004 else dt.timedelta()
                add(feed, pair, n + 1, ts, float(price), wick, late)
                if rng.random() < 0.003:
                    add(feed, pair, len(minutes) + n + 1, ts, float(price) + 40 * pip, wick, dt.timedelta(hours=30))
    types = [pa.int64(), pa.string(), pa.int64(), pa.string(), pa.string(), *[pa.float64()] * 4, pa.int64(), pa.timestamp("us"), pa.string()]
    return pa.table({name: pa.array(values, kind) for (name, values), kind in zip(columns.items(), types, strict=True)})


def write_tables(folder: str, lines: pa.Table) -> str:
    """A folder of tables with these bar lines."""
    os.makedirs(folder)
    pq.write_table(lines, os.path.join(folder, "fx_bars.parquet"))
    for name in ("fx_feeds", "fx_instruments", "strategy_presets"):
        pq.write_table(pq.read_table(os.path.join(data_dir("sf0.001"), f"{name}.parquet")), os.path.join(folder, f"{name}.parquet"))
    return folder
