"""Each text operator as a job over the tables of one folder.

Jobs take ``(spark, tables_dir)``.  Tokenizer files lie in the folder that the
environment variable ``TOKENIZER_DIR`` names, unless another one is given.
"""

from __future__ import annotations

import hashlib
import os

from pyspark.sql import DataFrame, SparkSession

from fxstrength.llm import (centroids, conversation_trie, fingerprints, language_model, line_dedup, packing, page_text, piece_lattice,
                            repetition, shingle_join, source_mix, token_counts, toxicity)
from fxstrength.llm.tables import read_table
from fxstrength.session import checkpoint_root


def tokenizer_file(name: str, folder: str | None = None) -> str:
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def near_duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The group of similar documents that each document belongs to."""
    return shingle_join.near_duplicates(read_table(spark, tables_dir, "documents"))


def repetition_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts and verdict of the quality rules for each document."""
    return repetition.measure(read_table(spark, tables_dir, "documents"))


def toxic_severity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Expected severity of each document, learned from the labelled ones."""
    docs = read_table(spark, tables_dir, "documents")
    return toxicity.severity(docs, toxicity.learn(docs, read_table(spark, tables_dir, "labels")))


def common_line_removal(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What is left of each document without the lines that many documents share."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    return line_dedup.digest(line_dedup.drop_common_lines(docs))


def packed_sequences(spark: SparkSession, tables_dir: str, tokenizers: str | None = None) -> DataFrame:
    """The place of every document's tokens in sequences of 4096."""
    path = tokenizer_file("word_bpe_49k.json", tokenizers)
    return packing.pack_documents(read_table(spark, tables_dir, "documents"), path)


def cached_token_counts(spark: SparkSession, tables_dir: str, tokenizers: str | None = None, cache_dir: str | None = None) -> DataFrame:
    """Tokens of each document; by default every folder of tables has its own cache beside the checkpoints."""
    own = hashlib.sha256(tables_dir.encode()).hexdigest()[:16]
    cache_dir = cache_dir or f"{checkpoint_root(spark)}/token-counts/{own}"
    return token_counts.count_tokens(
        read_table(spark, tables_dir, "documents"), tokenizer_file("byte_bpe_50k.json", tokenizers), cache_dir)


def document_fingerprints(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprints of each document and of an edited one, and their likeness."""
    return fingerprints.compare_with_edited(read_table(spark, tables_dir, "documents"))


def language_model_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How likely each document is, given the others."""
    return language_model.score_texts(read_table(spark, tables_dir, "documents"))


def sentence_pieces(spark: SparkSession, tables_dir: str, tokenizers: str | None = None) -> DataFrame:
    """Piece ids of each document."""
    return piece_lattice.encode_texts(read_table(spark, tables_dir, "documents"), tokenizer_file("piece_bpe_32k.model", tokenizers))


def page_main_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What there is to read on each page."""
    return page_text.main_text(read_table(spark, tables_dir, "pages"))


def vector_clusters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The cluster of each embedding."""
    return centroids.cluster(read_table(spark, tables_dir, "embeddings"))


def mixed_sources(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words of each document go into a mix of all sources by weight."""
    return source_mix.mix(read_table(spark, tables_dir, "documents"))


def conversation_prefixes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The trie of beginnings that conversations share."""
    return conversation_trie.prefix_trie(read_table(spark, tables_dir, "conversations"))
