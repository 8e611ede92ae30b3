"""Token counts of texts, kept in a cache by digest.

The cache is a Parquet table of counts by tokenizer digest and text digest.  A
run joins the digests of all texts to it, encodes each distinct text that it
lacks once, appends those counts, and reads every count from it.  The tokenizer
digest is that of its file, so a changed file never meets old counts.  Texts
are taken as they are, for any change could alter their tokens; only a null
text counts as an empty one, which has no tokens.

A failed run leaves the cache as it was or with more counts; two runs at once
may both store a count, and either copy serves.
"""

from __future__ import annotations

import hashlib

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fxstrength.llm.tables import id_and_text, map_batches
from fxstrength.llm.tokenizing import tokenizer
from fxstrength.llm.words import slices
from fxstrength.session import path_exists

MAX_TOKENS = 512
CACHE = "text_digest binary, n_tokens long"


def file_digest(path: str) -> str:
    with open(path, "rb") as file:
        return hashlib.file_digest(file, "sha256").hexdigest()


def encode_counts(texts: DataFrame, tokenizer_path: str) -> DataFrame:
    """``(text_digest, n_tokens)`` of every row of ``texts(text_digest, text)``."""

    def rows(batch):
        for part in slices(batch, "text", 1 << 20):
            counts = tokenizer(tokenizer_path, spaces=True).counts(part.column("text"))
            yield pa.RecordBatch.from_arrays([part.column("text_digest"), pa.array(counts)], ["text_digest", "n_tokens"])

    return map_batches(texts, rows, CACHE)


def count_tokens(docs: DataFrame, tokenizer_path: str, cache_dir: str, max_tokens: int = MAX_TOKENS) -> DataFrame:
    """Bytes and tokens of every document, and whether it has more than ``max_tokens``."""
    spark = docs.sparkSession
    stored = f"{cache_dir}/tokenizer={file_digest(tokenizer_path)}"
    text = F.coalesce("text", F.lit(""))
    known = id_and_text(docs).select("doc_id", text.alias("text"), F.unhex(F.sha2(text.cast("binary"), 256)).alias("text_digest"))
    missing = known.select("text_digest", "text")
    if path_exists(spark, stored):
        missing = missing.join(spark.read.schema(CACHE).parquet(stored), "text_digest", "left_anti")
    encode_counts(missing.dropDuplicates(["text_digest"]), tokenizer_path).write.mode("append").parquet(stored)

    counts = spark.read.schema(CACHE).parquet(stored).groupBy("text_digest").agg(F.max("n_tokens").alias("n_tokens"))
    return known.select("doc_id", F.octet_length("text").cast("long").alias("n_bytes"), "text_digest").join(
        counts, "text_digest").select("doc_id", "n_bytes", "n_tokens", (F.col("n_tokens") > max_tokens).alias("over_limit"))
