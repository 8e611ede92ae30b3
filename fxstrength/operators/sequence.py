"""Row-counted windows over long ordered series, without one task per series.

A moving average over the last N rows, or the previous row, is a window
ordered by time within a series (a feed, or a feed and side).  Partitioning
such a window by the series key alone sends a whole feed's history to one
task, and a feed may hold a large share of all rows.  A fixed time overlap
between time slices does not work either, because the frame counts rows
across gaps of any length (nights, weekends, outages).

``trailing_window`` numbers the rows exactly and splits each series into
chunks of ``chunk_rows`` rows, or twice the lookback if that is more:

1. Count rows per series and time block (a day by default) and take a running
   sum over that small table: the block's offset in the series.
2. A row's number is its block offset plus its position in the block, found by
   a window partitioned by series and block.
3. Each row is copied into its own chunk and into the next chunk when it lies
   within ``lookback`` rows of that chunk's start.
4. The requested window runs per series and chunk, ordered by row number, and
   each row is kept only in its own chunk.

Every step partitions by (series, block) or (series, chunk), so the work
spreads over many tasks however long one series is.  Copies add
``lookback / chunk_rows`` of the rows.  Results equal the plain window
partitioned by the series key alone.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from fxstrength.functions.columns import day_start

ROW = "_rn"
DEFAULT_CHUNK_ROWS = 4096


def number_rows(df: DataFrame, keys: Sequence[str], order: Sequence[Column | str],
                block: Column) -> DataFrame:
    """Add ``_rn``: the 0-based position of each row in its series.

    ``block`` must never decrease along ``order`` (a day of the time column
    does not).  The per-block counts are one row per series and block; their
    running sum is the only window over a whole series, and it is small.
    """
    keys = list(keys)
    blocked = df.withColumn("_blk", block)
    counts = blocked.groupBy(*keys, "_blk").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.partitionBy(*keys).orderBy("_blk").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(*keys, "_blk", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_off"))
    in_block = Window.partitionBy(*keys, "_blk").orderBy(*order)
    return (
        blocked.join(offsets, [*keys, "_blk"])
        .withColumn(ROW, F.col("_off") + F.row_number().over(in_block) - 1)
        .drop("_blk", "_off")
    )


def trailing_window(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column | str],
    lookback: int,
    columns: Callable[[WindowSpec], list[Column]],
    time_col: str = "ts",
    chunk_rows: int = DEFAULT_CHUNK_ROWS,
    keep_row_number: bool = False,
) -> DataFrame:
    """Add window columns that look back at most ``lookback`` rows in a series.

    ``columns`` receives a window spec partitioned by series and chunk and
    ordered by row number; it returns the new columns, e.g.
    ``[F.lag("ts").over(w), F.avg("x").over(w.rowsBetween(-32, 0))]``.  Frames
    must not reach further back than ``lookback`` rows, nor forward.
    """
    if lookback < 0:
        raise ValueError("lookback must not be negative")
    chunk_rows = max(chunk_rows, 2 * lookback)
    numbered = number_rows(df, keys, order, day_start(F.col(time_col)))
    home = F.floor(F.col(ROW) / F.lit(chunk_rows))
    reach = F.floor((F.col(ROW) + F.lit(lookback)) / F.lit(chunk_rows))
    copies = numbered.withColumn("_home", home).withColumn("_chunk", F.explode(F.sequence(home, reach)))
    spec = Window.partitionBy(*keys, "_chunk").orderBy(ROW)
    out = copies.select("*", *columns(spec)).where(F.col("_chunk") == F.col("_home")).drop("_home", "_chunk")
    return out if keep_row_number else out.drop(ROW)
