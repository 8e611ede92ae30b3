"""Moving averages and currency strength in pips.

Strength of a currency at a sampled row is the signed distance of its close
``c`` from ``s``, the mean close of the last ``N`` sampled rows of the feed
(this one included; fewer at the start, while the formula still divides by
``N``), in pips of its pair:

    usd_sign +1:  (c - (s + c/N - s/N)) / pip
    usd_sign -1:  (-c + (s - c/N + s/N)) / pip

evaluated in exactly that order.  Positive means USD is strong against the
currency.  The basket is the plain mean of the seven strengths.  The frame
counts rows, whatever time lies between them.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fxstrength.operators.panel import CLOSES, PANEL_ORDER
from fxstrength.operators.sequence import trailing_window
from fxstrength.sources.parameters import PANEL_CCYS, Instrument, basket_expr, strength_expr

SMAS = [f"sma_{c}" for c in CLOSES]


def moving_average(sampled: DataFrame, period: int, keys: Sequence[str] = ("feed_id",),
                   order=PANEL_ORDER) -> DataFrame:
    """Add ``sma_<ccy>``: the mean close over this row and up to period-1 before it."""
    def cols(w):
        frame = w.rowsBetween(-(period - 1), 0)
        return [F.avg(c).over(frame).alias(f"sma_{c}") for c in CLOSES]

    return trailing_window(sampled, list(keys), list(order), period - 1, cols)


def strengths(with_sma: DataFrame, basket: dict[str, Instrument], period: int) -> DataFrame:
    """Replace closes and averages by the seven strengths and the basket."""
    strength = {
        ccy: strength_expr(F.col(ccy.lower()), F.col(f"sma_{ccy.lower()}"), period, basket[ccy])
        for ccy in PANEL_CCYS
    }
    keep = [c for c in with_sma.columns if c not in CLOSES and c not in SMAS]
    with_strength = with_sma.select(*keep, *[strength[ccy].alias(ccy.lower()) for ccy in PANEL_CCYS])
    return with_strength.withColumn(
        "basket", basket_expr({ccy: F.col(ccy.lower()) for ccy in PANEL_CCYS})
    )


def basket_strength(sampled: DataFrame, basket: dict[str, Instrument], period: int,
                    keys: Sequence[str] = ("feed_id",)) -> DataFrame:
    """Per-currency strengths and the basket on a sampled panel."""
    return strengths(moving_average(sampled, period, keys), basket, period)


def currency_strength_long(with_sma: DataFrame, basket: dict[str, Instrument], period: int) -> DataFrame:
    """One row per sampled row and currency with close, average and strength."""
    parts = F.array(*[
        F.struct(
            F.lit(ccy).alias("ccy"),
            F.col(ccy.lower()).alias("close"),
            F.col(f"sma_{ccy.lower()}").alias("sma"),
            strength_expr(F.col(ccy.lower()), F.col(f"sma_{ccy.lower()}"), period, basket[ccy]).alias("strength"),
        )
        for ccy in PANEL_CCYS
    ])
    return with_sma.select("feed_id", "ts", "synthetic", F.inline(parts))


def cross_strengths(sampled: DataFrame, basket: dict[str, Instrument], period: int) -> DataFrame:
    """Strength of each currency, USD included, against all others, in percent.

    Every pair of currencies has a rate, taken from their values in USD.  One
    window pass averages all rates over the last ``period`` rows; a currency's
    strength is its mean distance from these averages.  ``currencies`` lists
    (ccy, strength, value) in alphabetical order.
    """
    values = {"USD": F.lit(1.0)} | {
        i.ccy: 1 / F.col(i.ccy.lower()) if i.usd_sign > 0 else F.col(i.ccy.lower()) for i in basket.values()}
    rates = {(x, y): values[x] / values[y] for x in values for y in values if x != y}
    averaged = trailing_window(sampled, ["feed_id"], PANEL_ORDER, period - 1, lambda w: [
        F.avg(rate).over(w.rowsBetween(-(period - 1), 0)).alias(f"_{x}_{y}") for (x, y), rate in rates.items()])

    def strength(ccy: str) -> Column:
        distances = [100 * (rate - F.col(f"_{x}_{y}")) / F.col(f"_{x}_{y}") for (x, y), rate in rates.items() if x == ccy]
        return sum(distances[1:], distances[0]) / len(distances)

    return averaged.select("feed_id", "ts", "synthetic", F.array(*[
        F.struct(F.lit(ccy).alias("ccy"), strength(ccy).alias("strength"), values[ccy].alias("value")) for ccy in sorted(values)]).alias("currencies"))


def cross_strength(sampled: DataFrame, basket: dict[str, Instrument], period: int) -> DataFrame:
    """``cross_strengths`` with one row per sample and currency."""
    return cross_strengths(sampled, basket, period).select("feed_id", "ts", "synthetic", F.inline("currencies")).drop("value")


def pair_strength(bars: DataFrame, basket: dict[str, Instrument], period: int, timeframe: int) -> DataFrame:
    """Strength of each basket pair on its own sampled bars (no alignment or repair)."""
    by_pair = {inst.pair: inst for inst in basket.values()}
    sampled = bars.where(F.col("pair").isin(list(by_pair)) & (F.minute("ts") % F.lit(timeframe) == 0))

    def cols(w):
        return [F.avg("close").over(w.rowsBetween(-(period - 1), 0)).alias("sma")]

    with_sma = trailing_window(sampled.select("feed_id", "pair", "ts", "close"),
                               ["feed_id", "pair"], ["ts"], period - 1, cols)
    strength = None
    for pair, inst in by_pair.items():
        expr = strength_expr(F.col("close"), F.col("sma"), period, inst)
        strength = (F.when(F.col("pair") == pair, expr) if strength is None
                    else strength.when(F.col("pair") == pair, expr))
    return with_sma.select(
        "feed_id", "pair", "ts", F.minute("ts").cast("int").alias("minute"), strength.alias("strength")
    )
