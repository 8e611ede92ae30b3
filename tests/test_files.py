"""Signal, text and training files: exact round trips, folders per feed and side, empty runs."""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import functions as F

from fxstrength.sources import files
from fxstrength.session import scratch_dir

FIELDS = files.SIGNAL_FIELDS


def _signals(spark, rows):
    schema = "feed_id long, side string, ts timestamp, " + ", ".join(f"{c} double" for c in FIELDS)
    return spark.createDataFrame(rows, schema).withColumn("ts", F.col("ts").cast("timestamp_ntz"))


ROWS = [
    (7, "buy", dt.datetime(2025, 3, 5, 0, 30), -28.255280073463673, 1e-7, 0.1 + 0.2, 3.0, -0.0, 12345.678,
     2 / 3, -29.515807424898643, 1320.0),
    (7, "sell", dt.datetime(2025, 3, 6, 9, 0), 31.5, 25.000000000000004, 1e22, -4.5e-5, 8.0, 9.0, 10.0,
     25.5, 122.0),
    (9, "sell", dt.datetime(2025, 3, 6, 9, 30), 1.0, 2.0, 3.0, 4.0, 5.0, 6.0, 7.0, 4.0, 600.5),
]


def test_signal_csv_round_trip_is_exact(spark):
    path = scratch_dir(spark, "files_test")
    files.write_signal_files(_signals(spark, ROWS), path)
    back = sorted(files.read_signal_files(spark, path).collect(), key=lambda r: (r["feed_id"], r["ts"]))
    assert [(r["feed_id"], r["side"], r["ts"], *[r[c] for c in FIELDS]) for r in back] == sorted(
        ROWS, key=lambda r: (r[0], r[2]))
    assert sorted(n for n in os.listdir(path) if not n.startswith(("_", "."))) == ["feed_id=7", "feed_id=9"]
    assert sorted(os.listdir(os.path.join(path, "feed_id=7"))) == ["side=buy", "side=sell"]


def test_signal_text_lines_read_back_to_the_same_values(spark):
    path = scratch_dir(spark, "text_test")
    files.write_signal_text(_signals(spark, ROWS), path)
    back = files.read_signal_text(spark, path).collect()
    assert len(back) == 3
    for r in back:
        fields = r["line"][1:-1].split(",")
        want = next(x for x in ROWS if x[0] == r["feed_id"] and x[1] == r["side"] and x[2] == r["ts"])
        assert fields[0] == want[2].strftime("%Y-%m-%d %H:%M:%S")
        assert [float(v) for v in fields[1:]] == list(want[3:])
    # Each side's lines are only in its own folder.
    sell_dir = os.path.join(path, "feed_id=7", "side=sell")
    text = "".join(open(os.path.join(sell_dir, n)).read() for n in os.listdir(sell_dir) if n.startswith("part-"))
    assert text.count("[") == 1 and "2025-03-06 09:00:00" in text


def test_empty_signal_text_reads_back_empty(spark):
    path = scratch_dir(spark, "empty_text_test")
    files.write_signal_text(_signals(spark, []), path)
    back = files.read_signal_text(spark, path)
    assert back.columns == ["feed_id", "side", "ts", "line"] and back.count() == 0
