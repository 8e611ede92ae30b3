"""Reading the corpus tables and running numpy code over Arrow batches."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def map_batches(df: DataFrame, function: Callable[[pa.RecordBatch], pa.RecordBatch], schema) -> DataFrame:
    """``df`` with ``function`` applied to each Arrow batch where it lies; nothing is shuffled."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from function(batch)

    return df.mapInArrow(run, schema)


def append(schema: T.StructType, fields: str) -> T.StructType:
    """``schema`` with the columns of a DDL string behind its own; a column of the same name is replaced."""
    new = T.StructType.fromDDL(fields)
    return T.StructType([f for f in schema if f.name.lower() not in {n.lower() for n in new.names}] + new.fields)


def id_and_text(docs: DataFrame) -> DataFrame:
    """The two columns the operators read, so that no other column can clash or be scanned."""
    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
