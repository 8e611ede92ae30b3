"""From raw documents to packed training sequences, in five stages.

Each stage reads what the one before it kept, written as Parquet in between,
and works on all of it.  All but the last return the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fxstrength.llm import line_dedup, packing, repetition, shingle_join, toxicity
from fxstrength.llm.jobs import tokenizer_file
from fxstrength.llm.tables import read_table
from fxstrength.session import cut_lineage


def good_quality(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that are long enough and do not repeat themselves too much."""
    return repetition.keep_good(docs)


def civil(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that are not toxic, by a model fitted to the labelled ones."""
    return toxicity.keep_civil(docs, toxicity.learn(docs, read_table(spark, tables_dir, "labels")))


def without_common_lines(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents without the lines that many of them share; ``n_chars`` follows the text."""
    cleaned = line_dedup.drop_common_lines(docs).select(*docs.columns)
    return cleaned.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def one_of_each(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One row of every group of similar documents: that with the smallest id, if any has one.

    Rows are told apart by a key of their own, as ids may be missing or repeated.
    """
    keyed = cut_lineage(docs.withColumn("_row", F.monotonically_increasing_id()), "keyed-documents")
    groups = shingle_join.near_duplicates(keyed.select(F.col("_row").alias("doc_id"), "text"))
    order = F.struct(F.col("_id").isNull().alias("missing"), "_id", "_row")
    kept = (groups.select(F.col("doc_id").alias("_row"), "component_id")
            .join(keyed.select("_row", F.col("doc_id").alias("_id")), "_row")
            .groupBy("component_id").agg(F.min(order).alias("_first")).select(F.col("_first._row").alias("_row")))
    return keyed.join(kept, "_row", "left_semi").select(*docs.columns)


def packed(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Every document's pieces with the training sequence and place of each."""
    return packing.pack_documents(docs, tokenizer_file("word_bpe_49k.json"))


STAGES = [
    ("quality rules", good_quality),
    ("toxicity", civil),
    ("line dedup", without_common_lines),
    ("near duplicates", one_of_each),
    ("packing", packed),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages in turn over the ``documents`` of a folder."""
    docs = read_table(spark, tables_dir, "documents")
    for name, stage in STAGES:
        docs = cut_lineage(stage(spark, docs, tables_dir), name.replace(" ", "-"))
    return docs
