"""Trading each signal on each basket pair and labelling the result.

For a signal and a pair, ``dir`` is the pair's ``usd_sign`` for a buy and its
negative for a sell (+1 is long the pair).  On the signal's own bar the entry
is ``close + dir * spread``; the barriers lie ``target`` pips either side.
From the next bar on, with no time limit, the trade ends at the first bar
with ``low < lower`` or ``high > upper`` (strict).  The upper barrier wins for
a long trade and the lower for a short one; a bar that crosses both is
``both`` and takes the lower barrier's label.  A trade still running when the
data ends is ``open``: -1 for a sell, 0 for a buy.  Per feed, pair and side
only one trade is open at a time: a signal arriving while the last admitted
trade runs is ``skipped`` (-1).  A signal on the exit bar is admitted.  A
signal without a bar at its minute is ``no_bar`` and has no label.

First touch without a horizon is found by a coarse-to-fine search over bar
summaries (min low and max high per hour, day, month and year), so each trade
looks at a bounded number of rows however long it stays open.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fxstrength.functions.columns import day_start, hour_start, month_start, year_start
from fxstrength.operators.sequence import number_rows
from fxstrength.session import cut_lineage
from fxstrength.sources.parameters import Instrument

ENTRY_COLUMNS = ["side", "ts", "pair", "dir", "close", "entry", "lower", "upper"]
OUTCOME_COLUMNS = ["side", "ts", "pair", "entry", "exit_ts", "status", "label"]


def basket_legs(basket: dict[str, Instrument]) -> Column:
    """The seven basket instruments as an array of structs, one per pair."""
    return F.array(*[
        F.struct(
            F.lit(i.pair).alias("pair"),
            F.lit(int(i.usd_sign)).alias("usd_sign"),
            F.lit(float(i.pip)).alias("pip"),
            F.lit(float(i.spread_pips)).alias("spread_pips"),
            F.lit(float(i.target_pips)).alias("target_pips"),
        )
        for i in sorted(basket.values(), key=lambda i: i.pair)
    ])


def trade_entries(signals: DataFrame, bars: DataFrame, basket: dict[str, Instrument],
                  keys: Sequence[str] = ("feed_id",)) -> DataFrame:
    """One row per signal and basket pair, priced on the bar at exactly the signal minute.

    Each signal is expanded to the seven pairs (an explode of constants, not a
    join), then left-joined to the bars on (feed, pair, minute) and any other of the
    ``keys`` that the bars have.
    """
    keys = list(keys)
    at = [*[k for k in keys if k in bars.columns], "pair", "ts"]
    legs = signals.select(*keys, "side", "ts", F.inline(basket_legs(basket)))
    direction = F.when(F.col("side") == "buy", F.col("usd_sign")).otherwise(-F.col("usd_sign")).cast("int")
    priced = (
        legs.withColumn("dir", direction)
        .join(bars.select(*at, "close"), at, "left")
        .withColumn("entry", F.col("close") + F.col("dir") * (F.col("spread_pips") * F.col("pip")))
        .withColumn("_target", F.col("target_pips") * F.col("pip"))
    )
    return priced.select(
        *keys, *ENTRY_COLUMNS[:-2],
        (F.col("entry") - F.col("_target")).alias("lower"),
        (F.col("entry") + F.col("_target")).alias("upper"),
    )


def _crosses(low: Column, high: Column) -> Column:
    return (low < F.col("lower")) | (high > F.col("upper"))


_LEVELS = [  # (name, truncation of a bar time to that level's block)
    ("hour", hour_start),
    ("day", day_start),
    ("month", month_start),
    ("year", year_start),
]


def bar_summaries(bars: DataFrame) -> dict[str, DataFrame]:
    """Min low and max high per feed, pair and hour, day, month and year.

    Each level is aggregated from the one below, so the bars are read once.
    """
    out = {}
    below = bars.select("feed_id", "pair", F.col("ts").alias("start"),
                        F.col("low").alias("min_low"), F.col("high").alias("max_high"))
    for name, trunc in _LEVELS:
        level = below.groupBy("feed_id", "pair", trunc(F.col("start")).alias("start")).agg(
            F.min("min_low").alias("min_low"), F.max("max_high").alias("max_high"))
        if name == "hour":
            # A sixtieth of the bars, read by every coarser level and search step.
            level = cut_lineage(level, "hour_summary")
        out[name] = level
        below = level
    return out


def first_touch(entries: DataFrame, bars: DataFrame, keys: Sequence[str] = ("feed_id",)) -> DataFrame:
    """Exit bar of every priced entry: the first later bar crossing a barrier.

    Output: keys, side, ts, pair, exit_ts, hit_lower, hit_upper (null exit and
    false flags when no later bar crosses).

    1. Bars after the entry in its own hour are checked directly.
    2. Otherwise the first crossing block among the later hours of the same
       day, later days of the month, later months of the year and later years
       is found from the summaries.  Blocks are disjoint and ordered, so the
       first non-empty level holds the exit.
    3. The search then descends from that block to its first crossing child
       until it reaches an hour, whose bars give the exit bar.
    """
    keys = list(keys)
    if "feed_id" not in keys:
        raise ValueError("the series key must include feed_id")
    entry_key = [*keys, "side", "ts", "pair"]
    priced = entries.where(F.col("entry").isNotNull()).select(*entry_key, "lower", "upper")
    summaries = bar_summaries(bars)
    b = bars.select("feed_id", "pair", F.col("ts").alias("bar_ts"), "low", "high")

    def bars_after(requests: DataFrame, hour_col: str, after_col: str | None) -> DataFrame:
        cond = [F.col("r.feed_id") == F.col("b.feed_id"), F.col("r.pair") == F.col("b.pair"),
                hour_start(F.col("b.bar_ts")) == F.col(f"r.{hour_col}")]
        if after_col is not None:
            cond.append(F.col("b.bar_ts") > F.col(f"r.{after_col}"))
        hits = requests.alias("r").join(b.alias("b"), cond).where(_crosses(F.col("b.low"), F.col("b.high")))
        # Fixed-width results: a struct's minimum would sort all crossing bars.
        return hits.groupBy(*[F.col(f"r.{k}") for k in entry_key]).agg(
            F.min("b.bar_ts").alias("exit_ts"),
            F.min_by(F.col("b.low") < F.col("r.lower"), "b.bar_ts").alias("hit_lower"),
            F.min_by(F.col("b.high") > F.col("r.upper"), "b.bar_ts").alias("hit_upper"))

    # Step 1: the rest of the entry's own hour.
    own = priced.withColumn("_hour", hour_start(F.col("ts")))
    in_own_hour = cut_lineage(bars_after(own, "_hour", "ts"))

    # Step 2: the first crossing block among later hours of the day, days of
    # the month, months of the year and later years.  The finest level with a
    # crossing block holds the exit (blocks are disjoint and ordered).
    rest = priced.join(in_own_hour.select(*entry_key), entry_key, "left_anti").alias("r")
    searches = [
        (1, "hour", day_start, hour_start),
        (2, "day", month_start, day_start),
        (3, "month", year_start, month_start),
        (4, "year", None, year_start),
    ]
    candidates = []
    for level, name, parent, own_level in searches:
        piece = summaries[name].alias("p")
        match = [F.col("r.feed_id") == F.col("p.feed_id"), F.col("r.pair") == F.col("p.pair"),
                 F.col("p.start") > own_level(F.col("r.ts"))]
        if parent is not None:
            match.append(parent(F.col("p.start")) == parent(F.col("r.ts")))
        hits = rest.join(piece, match).where(_crosses(F.col("p.min_low"), F.col("p.max_high")))
        candidates.append(hits.select(*[F.col(f"r.{k}").alias(k) for k in entry_key], "r.lower", "r.upper",
                                      F.lit(level).alias("_level"), F.col("p.start").alias("_block")))
    union = candidates[0]
    for more in candidates[1:]:
        union = union.unionByName(more)
    first = {level: f"_first_{name}" for level, name, *_ in searches}
    found = cut_lineage(
        union.groupBy(*entry_key, "lower", "upper")
        .agg(*[F.min(F.when(F.col("_level") == level, F.col("_block"))).alias(c) for level, c in first.items()])
        .select(*entry_key, "lower", "upper",
                F.coalesce(*[F.when(F.col(c).isNotNull(), level) for level, c in first.items()]).alias("_level"),
                F.coalesce(*first.values()).alias("_block"))
    )

    # Step 3: descend year -> month -> day -> hour, one level per pass.
    children = {4: ("month", year_start), 3: ("day", month_start), 2: ("hour", day_start)}
    for level in (4, 3, 2):
        name, parent = children[level]
        at = found.where(F.col("_level") == level).alias("r")
        piece = summaries[name].alias("p")
        match = [F.col("r.feed_id") == F.col("p.feed_id"), F.col("r.pair") == F.col("p.pair"),
                 parent(F.col("p.start")) == F.col("r._block")]
        hits = at.join(piece, match).where(_crosses(F.col("p.min_low"), F.col("p.max_high")))
        stepped = (hits.groupBy(*[F.col(f"r.{k}").alias(k) for k in entry_key], "r.lower", "r.upper")
                   .agg(F.min("p.start").alias("_block"))
                   .withColumn("_level", F.lit(level - 1)))
        found = found.where(F.col("_level") != level).unionByName(stepped)

    in_block_hour = bars_after(found, "_block", None)
    exits = in_own_hour.unionByName(in_block_hour)
    return priced.select(*entry_key).join(exits, entry_key, "left").select(
        *entry_key, "exit_ts",
        F.coalesce("hit_lower", F.lit(False)).alias("hit_lower"),
        F.coalesce("hit_upper", F.lit(False)).alias("hit_upper"),
    )


ADMISSION_SCHEMA_FIELDS = [T.StructField("admitted", T.BooleanType())]
_NEVER = np.iinfo("int64").max


def _admit_group(pdf: pd.DataFrame, series: Sequence[str]) -> pd.DataFrame:
    """Walk the candidate trades of one feed, pair and side in time order, each of its ``series`` on its own."""
    pdf = pdf.sort_values("ts", kind="stable")
    micros = lambda c: pdf[c].to_numpy("datetime64[us]").astype("int64")
    exits = np.where(pdf["exit_ts"].isna(), _NEVER, micros("exit_ts")).tolist()
    names = zip(*[pdf[c].tolist() for c in series]) if series else [()] * len(pdf)
    admitted, free_from = [], {}
    for name, ts, exit_ts in zip(names, micros("ts").tolist(), exits):
        free = name not in free_from or free_from[name] <= ts
        admitted.append(free)
        if free:
            free_from[name] = exit_ts
    return pdf.drop(columns=["exit_ts"]).assign(admitted=admitted)


def admit(touches: DataFrame, keys: Sequence[str] = ("feed_id",)) -> DataFrame:
    """Mark which candidate trades are admitted under one open trade per series, pair and side.

    Each decision depends on the last *admitted* trade, which no window
    function can express, so trades are walked in time order in a grouped pandas
    function.  The input holds one small row per signal (never bars), and signals are
    at least the quiet period apart, so a series is a few rows per day of history.
    Calling the function takes longer than walking so few rows; one call therefore
    walks all series of a feed, pair and side, such as those of many presets.
    """
    keys = list(keys)
    slim = touches.select(*keys, "side", "ts", "pair", "exit_ts")
    schema = T.StructType([f for f in slim.schema.fields if f.name != "exit_ts"] + ADMISSION_SCHEMA_FIELDS)
    series = [k for k in keys if k != "feed_id"]
    return slim.groupBy("feed_id", "pair", "side").applyInPandas(lambda pdf: _admit_group(pdf, series), schema)


def outcomes(entries: DataFrame, touches: DataFrame, admitted: DataFrame,
             keys: Sequence[str] = ("feed_id",)) -> DataFrame:
    """Status and label of every signal on every pair."""
    keys = list(keys)
    entry_key = [*keys, "side", "ts", "pair"]
    joined = (entries.select(*entry_key, "dir", "entry")
              .join(touches, entry_key, "left")
              .join(admitted, entry_key, "left"))
    long_trade = F.col("dir") > 0
    lower_label = F.when(long_trade, 0).otherwise(1)
    upper_label = F.when(long_trade, 1).otherwise(0)
    status = (
        F.when(F.col("entry").isNull(), F.lit("no_bar"))
        .when(~F.col("admitted"), F.lit("skipped"))
        .when(F.col("exit_ts").isNull(), F.lit("open"))
        .when(F.col("hit_lower") & F.col("hit_upper"), F.lit("both"))
        .when(F.col("hit_lower"), F.lit("lower"))
        .otherwise(F.lit("upper"))
    )
    label = (
        F.when(F.col("_s") == "no_bar", F.lit(None))
        .when(F.col("_s") == "skipped", F.lit(-1))
        .when(F.col("_s") == "open", F.when(F.col("side") == "sell", -1).otherwise(0))
        .when(F.col("_s").isin("both", "lower"), lower_label)
        .otherwise(upper_label)
    ).cast("int")
    final_status = (
        F.when(F.col("_s").isin("lower", "upper"),
               F.when(label == 1, F.lit("win")).otherwise(F.lit("loss")))
        .otherwise(F.col("_s"))
    )
    exit_ts = F.when(F.col("_s").isin("both", "lower", "upper"), F.col("exit_ts"))
    return joined.withColumn("_s", status).select(
        *keys, "side", "ts", "pair", "entry", exit_ts.alias("exit_ts"),
        final_status.alias("status"), label.alias("label"),
        "hit_lower", "hit_upper",
    )


_OPEN_AT_END = "9999-12-31 23:59:59"


def result_log(outcome_rows: DataFrame, keys: Sequence[str] = ("feed_id",)) -> DataFrame:
    """Every emitted result in emission order, numbered from 0 per (series, pair, side).

    Finished trades emit at the exit bar (a ``both`` bar emits the lower
    barrier's label, then the upper's), skipped signals emit -1 at their own
    time, and an open trade emits last.  Ties at one time order lower hit,
    upper hit, skip.
    """
    keys = list(keys)
    lower_label = F.when(F.col("status") == "both", F.col("label"))
    upper_label = F.when(F.col("status") == "both", 1 - F.col("label"))
    events = F.array(
        # (emission time, kind order, label)
        F.when(F.col("status").isin("win", "loss"),
               F.struct(F.col("exit_ts").alias("at"),
                        F.when(F.col("hit_lower"), 0).otherwise(1).alias("kind"),
                        F.col("label").alias("label"))),
        F.when(F.col("status") == "both",
               F.struct(F.col("exit_ts").alias("at"), F.lit(0).alias("kind"), lower_label.alias("label"))),
        F.when(F.col("status") == "both",
               F.struct(F.col("exit_ts").alias("at"), F.lit(1).alias("kind"), upper_label.alias("label"))),
        F.when(F.col("status") == "skipped",
               F.struct(F.col("ts").alias("at"), F.lit(2).alias("kind"), F.lit(-1).alias("label"))),
        F.when(F.col("status") == "open",
               F.struct(F.lit(_OPEN_AT_END).cast("timestamp_ntz").alias("at"), F.lit(3).alias("kind"),
                        F.col("label").alias("label"))),
    )
    emitted = (outcome_rows.select(*keys, "pair", "side", F.col("ts").alias("signal_ts"),
                                   F.explode(events).alias("e"))
               .where(F.col("e").isNotNull())
               .select(*keys, "pair", "side", "signal_ts", "e.at", "e.kind", F.col("e.label").cast("int").alias("label")))
    numbered = number_rows(emitted, [*keys, "pair", "side"], ["at", "kind", "signal_ts"], F.to_date("at"))
    return numbered.select(*keys, "pair", "side", F.col("_rn").cast("int").alias("position"),
                           "signal_ts", "label")


# The grouped admission walk is shipped to the Python workers by value, so
# executors need pandas but not this package.
cloudpickle.register_pickle_by_value(__import__(__name__, fromlist=["_"]))
