"""Bar files as text: line numbers over several blocks, odd lines, and the row that is kept."""

from __future__ import annotations

import datetime as dt

from fxstrength.sources import bars
from fxstrength.sources.bar_text import parse_bar_text, read_bar_files


def test_lines_are_numbered_within_each_file(spark, tmp_path):
    for name, n in (("EURUSDs.csv", 500), ("USDJPYs.csv", 30)):
        (tmp_path / name).write_text("".join(f"line {i}\n" for i in range(1, n + 1)))
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "700b")
    try:
        found = read_bar_files(spark, str(tmp_path), 3).collect()
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    assert len(found) == 530
    assert all(r.line == f"line {r.line_no}" and r.feed_id == 3 for r in found)


def test_odd_lines_and_corrections(spark):
    early, late = dt.datetime(2025, 3, 4, 10), dt.datetime(2025, 3, 5)
    minute = "2025.03.04,09:05,"
    lines = [  # made up for this test
        ("EURUSDs.csv", 1, "date,time,open,high,low,close", early), ("EURUSDs.csv", 2, "", early),
        ("EURUSDs.csv", 3, minute + "1.1,1.3,1.0,1.2,7\r", early), ("EURUSDs.csv", 3, minute + "1.1,1.3,1.0,1.2,7\r", early),
        ("EURUSDs.csv", 4, minute + "n/a,1.4,1.0,1.25,7,text", late), ("dat_mt_eurusd_m1_202503.csv", 4, minute + ",1.4,1.0,1.3", late),
        ("EURUSDs.csv", 5, "2025.03.04,09:06,1.1,1.3,1.0", late), ("EURUSDs.csv", 6, "2025.03.04,09:06,1,1.3, 1.0,1.1", late),
    ]
    table = spark.createDataFrame([(1, *x) for x in lines], "feed_id long, file_name string, line_no long, line string, received_at timestamp_ntz")
    raw = parse_bar_text(table)
    kept = bars.latest_version(bars.valid_lines(raw), several_files=True).collect()
    assert [(r.pair, r.ts, r.open, r.close, r.line_no) for r in kept] == [("EURUSD", dt.datetime(2025, 3, 4, 9, 5), None, 1.3, 4)]
    reasons = {r.line_no: r.reason for r in bars.quarantine(raw).collect()}
    assert reasons == {1: "bad_time", 2: "bad_time", 5: "missing_price", 6: "missing_price"}
