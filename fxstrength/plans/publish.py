"""Signal and training files of every feed under fixed names, for readers outside Spark.

Below the base folder each feed has a folder of four files:

* ``Buy_USD_MA33_M5_Tr15_Thr121.csv`` and ``Sell_USD_MA33_M5_Tr15_Thr121.csv``:
  the M5 signals of a side, ten fields a line, without heading,
* ``out_b.csv`` and ``out_s.csv``: features and labels of its complete signals.

Files are written aside by Spark, one per feed and side, and then moved over those of
the run before.  ``manifest.csv`` follows when all are in place.  Feeds that the run
before had and this one has not keep their files, without rows.
"""

from __future__ import annotations

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fxstrength.functions.columns import signal_time_text
from fxstrength.operators import training as training_ops
from fxstrength.plans.inputs import Inputs
from fxstrength.plans.label_jobs import Labelling, handed_over_signals
from fxstrength.session import SharedFiles, cut_lineage, path_exists, scratch_dir, state_dir
from fxstrength.sources import files
from fxstrength.sources.parameters import M5

SIGNAL_NAME = "USD_MA{period}_M{timeframe}_Tr{threshold:g}_Thr{quiet_minutes}.csv".format(**vars(M5))
FILE_NAMES = {
    ("signals", "buy"): f"Buy_{SIGNAL_NAME}", ("signals", "sell"): f"Sell_{SIGNAL_NAME}",
    ("training", "buy"): "out_b.csv", ("training", "sell"): "out_s.csv",
}
MANIFEST = "manifest.csv"
MANIFEST_SCHEMA = "feed_id long, side string, dataset string, path string, rows long, first_ts timestamp_ntz, last_ts timestamp_ntz"
MOVES_AT_ONCE = 16


def _stage(spark: SparkSession, rows: DataFrame, columns: list, dataset: str, heading: bool) -> str:
    """One CSV file per feed and side, in time order, in a new folder."""
    path = scratch_dir(spark, f"publish-{dataset}")
    (rows.repartition("feed_id", "side").sortWithinPartitions("feed_id", "side", "ts").select(*columns, "feed_id", "side")
     .write.partitionBy("feed_id", "side").csv(path, header=heading))
    return path


def publish(feeds: DataFrame, datasets: dict[str, DataFrame], base_dir: str) -> DataFrame:
    """Write the files of ``feeds`` from signal and training rows; returns the manifest."""
    spark = feeds.sparkSession
    shared = SharedFiles(spark)
    staged = {
        "signals": _stage(spark, datasets["signals"], [signal_time_text(F.col("ts")).alias("time"), *files.SIGNAL_FIELDS], "signals", False),
        "training": _stage(spark, datasets["training"], files.training_file_columns(), "training", True),
    }
    names = F.array(*[F.struct(F.lit(side).alias("side"), F.lit(dataset).alias("dataset"), F.lit(name).alias("_name"))
                      for (dataset, side), name in FILE_NAMES.items()])
    counts = [rows.groupBy("feed_id", "side").agg(F.count(F.lit(1)).alias("rows"), F.min("ts").alias("first_ts"), F.max("ts").alias("last_ts"))
              .withColumn("dataset", F.lit(dataset)) for dataset, rows in datasets.items()]
    manifest = cut_lineage(feeds.select("feed_id", F.inline(names)).join(counts[0].unionByName(counts[1]), ["feed_id", "side", "dataset"], "left").select(
        "feed_id", "side", "dataset", F.concat_ws("/", F.col("feed_id").cast("string"), "_name").alias("path"),
        F.coalesce("rows", F.lit(0)).alias("rows"), "first_ts", "last_ts"), "manifest")

    place = lambda source: lambda path: shared.put(source(path), f"{base_dir}/{path.path}")
    _each(manifest.where("rows > 0"), place(lambda r: shared.parts(f"{staged[r.dataset]}/feed_id={r.feed_id}/side={r.side}/part-*")[0]))
    empty = manifest.where("rows = 0").select("dataset", "path")
    if path_exists(spark, f"{base_dir}/{MANIFEST}"):
        former = spark.read.schema(MANIFEST_SCHEMA).csv(f"{base_dir}/{MANIFEST}", header=True)
        empty = empty.unionByName(cut_lineage(former.join(feeds, "feed_id", "left_anti").select("dataset", "path"), "former-files"))
    aside = scratch_dir(spark, "publish-empty")
    _each(empty, place(lambda r: _empty_file(shared, f"{aside}/{r.path}", r.dataset)))

    listed = scratch_dir(spark, "publish-manifest")
    manifest.orderBy("feed_id", "dataset", "side").coalesce(1).write.csv(listed, header=True)
    shared.put(shared.parts(f"{listed}/part-*")[0], f"{base_dir}/{MANIFEST}")
    return manifest


def _empty_file(shared: SharedFiles, path: str, dataset: str) -> str:
    shared.write(path, ",".join(files.TRAINING_HEADER) + "\n" if dataset == "training" else "")
    return path


def _each(rows: DataFrame, move: Callable) -> None:
    """``move`` for every row, several at a time; rows come a partition at a time."""
    with ThreadPoolExecutor(MOVES_AT_ONCE) as pool:
        for _ in pool.map(move, rows.toLocalIterator()):
            pass


def publish_run(spark: SparkSession, tables_dir: str, base_dir: str | None = None) -> DataFrame:
    """Run both programs and publish their files below ``base_dir``, by default a folder kept for these tables."""
    inp = Inputs(spark, tables_dir)
    inp.share_basket_bars = True
    lab = Labelling(inp, handed_over_signals(inp, M5))
    feeds = cut_lineage(inp.clean.select("feed_id").distinct(), "feeds")
    training = cut_lineage(training_ops.training_table(lab.signals, lab.matrix), "training")
    return publish(feeds, {"signals": lab.signals, "training": training}, base_dir or state_dir(spark, "published", tables_dir))
