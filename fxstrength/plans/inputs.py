"""The tables a job reads, loaded once per job from one folder."""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fxstrength.session import cut_lineage, tune
from fxstrength.sources import bars as bar_source
from fxstrength.sources import parameters
from fxstrength.sources.tables import BARS, FEEDS, INSTRUMENTS, PRESETS, read_table


class Inputs:
    """Lazy access to the bar, feed, instrument and preset tables of a folder."""

    def __init__(self, spark: SparkSession, tables_dir: str):
        self.spark = tune(spark)
        self.tables_dir = tables_dir
        # Materialised stages shared by the steps of one job.
        self.aligned_cache: DataFrame | None = None
        # Jobs that trade signals read the basket bars several times; they
        # materialise them once and build the panel from them too.
        self.share_basket_bars = False
        self.strength_cache: dict[tuple[int, int], DataFrame] = {}

    @cached_property
    def raw_bars(self) -> DataFrame:
        """The raw bar lines, in at least as many splits as the cluster has cores.

        A large table arrives in many file splits and is read as it is.  A
        small file written as one row group plans a single split, and every
        step before the first shuffle (parsing, validation, partial
        aggregation) would then run in one task; such an input is copied once,
        spread over the cores, into a scratch table that is read instead.
        The check only looks at the planned split count.
        """
        raw = read_table(self.spark, self.tables_dir, BARS)
        cores = self.spark.sparkContext.defaultParallelism
        if raw.rdd.getNumPartitions() >= cores:
            return raw
        # The copy keeps only the fields the jobs read (not the long trailing extras).
        used = [f.name for f in bar_source.RAW_BAR_SCHEMA.fields if f.name != "extra"]
        return cut_lineage(raw.select(*used).repartition(cores), "bar_lines")

    @cached_property
    def feeds(self) -> DataFrame:
        return read_table(self.spark, self.tables_dir, FEEDS)

    @cached_property
    def instruments(self) -> DataFrame:
        return read_table(self.spark, self.tables_dir, INSTRUMENTS)

    @cached_property
    def presets(self) -> DataFrame:
        return read_table(self.spark, self.tables_dir, PRESETS)

    @cached_property
    def basket(self) -> dict[str, parameters.Instrument]:
        return parameters.basket_instruments(self.instruments)

    @cached_property
    def clean(self) -> DataFrame:
        return bar_source.clean_bars(self.raw_bars)

    @cached_property
    def clean_days(self) -> DataFrame:
        """Clean bars with their day, for work on one pair's day at a time."""
        return bar_source.clean_days(self.raw_bars)

    @cached_property
    def basket_bars(self) -> DataFrame:
        """Clean bars of the seven basket pairs (time, high, low, close), materialised."""
        pairs = [i.pair for i in self.basket.values()]
        return cut_lineage(
            self.clean.where(F.col("pair").isin(pairs)).select("feed_id", "pair", "ts", "high", "low", "close"),
            "basket_bars")

    @cached_property
    def valid(self) -> DataFrame:
        return bar_source.valid_lines(self.raw_bars)
