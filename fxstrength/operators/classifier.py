"""Win classifiers on the training tables.

For each side and basket pair, a small multilayer perceptron predicts the
pair's win label from the nine signal features.  Signals are split by time:
the latest share of each side's complete signals is held out and scored, so
no future signal trains a model that scores an earlier one.  Each fit is a
distributed Spark ML job; there are two sides times seven pairs of them.

A fit passes over its rows hundreds of times, and each pass is a short job.  The
rows are therefore written once and read back in as few parts as their size asks
for, and several fits run at a time.
"""

from __future__ import annotations

from functools import reduce
from multiprocessing.pool import ThreadPool

from pyspark import inheritable_thread_target
from pyspark.ml import Pipeline
from pyspark.ml.classification import MultilayerPerceptronClassifier
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fxstrength.operators.sequence import number_rows
from fxstrength.operators.training import FEATURES
from fxstrength.session import cut_lineage
from fxstrength.sources.parameters import TRAINING_CCYS

FEATURE_COLUMNS = [*FEATURES, "time_day", "time_diff"]
HELD_OUT_SHARE = 0.2
HIDDEN_UNITS = 8
SEED = 17
FITS_AT_A_TIME = 7


def split_by_time(training: DataFrame, held_out_share: float = HELD_OUT_SHARE) -> DataFrame:
    """Add ``held_out``: true for the latest share of each side's signals (all feeds together)."""
    numbered = number_rows(training, ["side"], ["ts", "feed_id"], F.to_date("ts"))
    sizes = training.groupBy("side").agg(F.count(F.lit(1)).alias("_n"))
    return (numbered.join(sizes, "side")
            .withColumn("held_out", F.col("_rn") >= F.floor(F.col("_n") * (1 - held_out_share)))
            .drop("_rn", "_n"))


def _model(seed: int) -> Pipeline:
    return Pipeline(stages=[
        VectorAssembler(inputCols=FEATURE_COLUMNS, outputCol="_raw"),
        StandardScaler(inputCol="_raw", outputCol="_features", withMean=True, withStd=True),
        MultilayerPerceptronClassifier(featuresCol="_features", labelCol="_label", layers=[
            len(FEATURE_COLUMNS), HIDDEN_UNITS, 2], seed=seed, maxIter=200),
    ])


def score_held_out(training: DataFrame, sides=("buy", "sell")) -> DataFrame:
    """Held-out signals scored by the classifier of their side and pair.

    Output: feed_id, side, ts, pair_ccy, label, prediction, p_win, n_train.
    A side and pair whose training rows hold a single class are scored by
    that class (no model can be fitted).
    """
    split = cut_lineage(split_by_time(training), "split-signals")
    labels = [f"res_{ccy.lower()}" for ccy in TRAINING_CCYS]
    stats = {r["side"]: r for r in split.where(~F.col("held_out")).groupBy("side").agg(
        F.count(F.lit(1)).alias("n"), *[f(c).alias(f"{name}_{c}") for c in labels for name, f in (("min", F.min), ("max", F.max))]).collect()}

    def score(part: tuple[str, str]) -> DataFrame:
        side, ccy = part
        label, known = f"res_{ccy.lower()}", stats[side]
        rows = split.where(F.col("side") == side).withColumn("_label", F.col(label).cast("double"))
        train, test = rows.where(~F.col("held_out")), rows.where(F.col("held_out"))
        if known[f"min_{label}"] == known[f"max_{label}"]:
            only = float(known[f"min_{label}"])
            scored = test.withColumn("prediction", F.lit(only)).withColumn("p_win", F.lit(only))
        else:
            scored = _model(SEED).fit(train).transform(test).withColumn("p_win", vector_to_array(F.col("probability"))[1])
        return scored.select(
            "feed_id", "side", "ts", F.lit(ccy).alias("ccy"), F.col("_label").cast("int").alias("label"),
            F.col("prediction").cast("int").alias("prediction"), F.col("p_win").cast("double").alias("p_win"),
            F.lit(int(known["n"])).cast("long").alias("n_train"))

    wanted = [(side, ccy) for side in sides if side in stats for ccy in TRAINING_CCYS]
    with ThreadPool(FITS_AT_A_TIME) as pool:
        parts = pool.map(inheritable_thread_target(training.sparkSession)(score), wanted)
    if not parts:
        return split.limit(0).select(
            "feed_id", "side", "ts", F.lit(None).cast("string").alias("ccy"), F.lit(None).cast("int").alias("label"),
            F.lit(None).cast("int").alias("prediction"), F.lit(None).cast("double").alias("p_win"),
            F.lit(None).cast("long").alias("n_train"))
    return reduce(DataFrame.unionByName, parts)
