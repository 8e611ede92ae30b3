"""Instrument and strategy-preset reference tables.

Both are small, fixed tables: twelve instruments and a few dozen presets.  The
jobs read their parameters into the driver once (behind a row-count bound) to
build column expressions and per-period windows; the bar data never goes
through the driver.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# The seven currencies of the USD basket in the column order of panels and
# strength tables.
PANEL_CCYS = ("EUR", "CAD", "GBP", "JPY", "NZD", "CHF", "AUD")
# The same seven in the order the basket index adds them up (left to right).
BASKET_SUM_ORDER = ("CAD", "EUR", "GBP", "JPY", "NZD", "CHF", "AUD")
# Feature and label column order of the training tables.
TRAINING_CCYS = ("EUR", "GBP", "JPY", "AUD", "CHF", "NZD", "CAD")

# Reference tables are read into the driver only below this many rows.
MAX_REFERENCE_ROWS = 10_000


@dataclass(frozen=True)
class Instrument:
    pair: str
    ccy: str
    usd_sign: int
    pip: float
    spread_pips: float
    target_pips: float


@dataclass(frozen=True)
class Preset:
    name: str
    period: int
    timeframe: int
    threshold: float
    quiet_minutes: int


M30 = Preset("M30", 33, 30, 25.0, 121)
M5 = Preset("M5", 33, 5, 15.0, 121)


def _bounded_collect(df: DataFrame, what: str) -> list:
    rows = df.limit(MAX_REFERENCE_ROWS + 1).collect()
    if len(rows) > MAX_REFERENCE_ROWS:
        raise ValueError(f"{what} has more than {MAX_REFERENCE_ROWS} rows; not a reference table")
    return rows


def basket_table(instruments: DataFrame) -> DataFrame:
    """The in-basket instruments with the columns the jobs use, as a DataFrame."""
    return instruments.where(F.col("in_basket")).select(
        "pair",
        F.upper(F.col("basket_ccy")).alias("ccy"),
        F.col("usd_sign").cast("int").alias("usd_sign"),
        F.col("pip").cast("double").alias("pip"),
        F.col("spread_pips").cast("double").alias("spread_pips"),
        F.col("target_pips").cast("double").alias("target_pips"),
    )


def basket_instruments(instruments: DataFrame) -> dict[str, Instrument]:
    """The seven basket instruments keyed by currency; fails on an incomplete basket."""
    rows = _bounded_collect(basket_table(instruments), "fx_instruments")
    found = {
        r["ccy"]: Instrument(r["pair"], r["ccy"], r["usd_sign"], r["pip"], r["spread_pips"], r["target_pips"])
        for r in rows
    }
    if len(rows) != len(PANEL_CCYS) or set(found) != set(PANEL_CCYS):
        raise ValueError(f"the USD basket must be exactly {PANEL_CCYS}; found {sorted(found)}")
    bad = [i.pair for i in found.values() if i.usd_sign not in (1, -1) or i.pip is None or i.pip <= 0]
    if bad:
        raise ValueError(f"basket instruments without a usable sign or pip: {bad}")
    return found


def preset_problems(presets: DataFrame) -> DataFrame:
    """One row per (preset, problem) for unusable strategy parameters."""
    checks = [
        ("null_field", F.col("period").isNull() | F.col("timeframe").isNull()
         | F.col("threshold").isNull() | F.col("quiet_minutes").isNull()),
        ("bad_period", F.col("period") < 1),
        ("bad_timeframe", (F.col("timeframe") < 1) | (F.col("timeframe") > 60)),
        ("bad_threshold", F.col("threshold") <= 0),
        ("bad_quiet", F.col("quiet_minutes") < 0),
    ]
    problems = F.array(*[F.when(cond, F.lit(name)) for name, cond in checks])
    return (
        presets.select(F.col("preset").alias("item"), F.explode(problems).alias("problem"))
        .where(F.col("problem").isNotNull())
        .select(F.lit("preset").alias("source"), "item", "problem")
    )


def instrument_problems(instruments: DataFrame) -> DataFrame:
    """One row per (pair, problem) for basket instruments that break the rules."""
    basket = instruments.where(F.col("in_basket"))
    sign_ok = (
        ((F.col("base_ccy") == "USD") & (F.col("usd_sign") == 1))
        | ((F.col("quote_ccy") == "USD") & (F.col("usd_sign") == -1))
    )
    jpy_quoted = F.col("quote_ccy") == "JPY"
    pip_ok = F.when(jpy_quoted, F.col("pip") == 0.01).otherwise(F.col("pip") == 0.0001)
    per_pair = basket.select(
        F.col("pair").alias("item"),
        F.explode(F.array(
            F.when(~F.coalesce(sign_ok, F.lit(False)), F.lit("bad_sign")),
            F.when(~F.coalesce(pip_ok, F.lit(False)), F.lit("bad_pip")),
        )).alias("problem"),
    ).where(F.col("problem").isNotNull())
    size = basket.agg(
        F.count(F.lit(1)).alias("n"), F.count_distinct("basket_ccy").alias("d")
    ).where((F.col("n") != 7) | (F.col("d") != 7)).select(
        F.lit("basket").alias("item"), F.lit("basket_size").alias("problem")
    )
    return per_pair.unionByName(size).select(F.lit("instrument").alias("source"), "item", "problem")


def reference_checks(instruments: DataFrame, presets: DataFrame) -> DataFrame:
    """Every problem found in the instrument and preset tables."""
    return instrument_problems(instruments).unionByName(preset_problems(presets))


def usable_presets_table(presets: DataFrame) -> DataFrame:
    bad = preset_problems(presets).select(F.col("item").alias("preset")).distinct()
    return presets.join(bad, "preset", "left_anti").select(
        "preset", "period", "timeframe", "threshold", "quiet_minutes"
    )


def usable_presets(presets: DataFrame) -> list[Preset]:
    """Usable presets (no problem found), read into the driver; sorted by name."""
    rows = _bounded_collect(usable_presets_table(presets), "strategy_presets")
    return sorted(
        (Preset(r["preset"], int(r["period"]), int(r["timeframe"]), float(r["threshold"]),
                int(r["quiet_minutes"])) for r in rows),
        key=lambda p: p.name,
    )


def strength_expr(close: Column, sma: Column, period: int, inst: Instrument) -> Column:
    """Signed distance of a close from its adjusted average, in pips.

    Positive means USD is strong against the currency.  The two signs are not
    mirror images: evaluated exactly as below, a pair quoted against USD
    weighs (N+1)/(N-1) as much for the same distance.
    """
    n = float(period)
    if inst.usd_sign > 0:
        return (close - (sma + close / n - sma / n)) / F.lit(inst.pip)
    return (-close + (sma - close / n + sma / n)) / F.lit(inst.pip)


def basket_expr(columns: dict[str, Column]) -> Column:
    """Equal-weight mean of the seven strengths, added in the basket order."""
    total = None
    for ccy in BASKET_SUM_ORDER:
        total = columns[ccy] if total is None else total + columns[ccy]
    return total / F.lit(7.0)
