"""Lines that many documents share are removed from all of them.

Every line is normalised (spaces stripped at both ends, A-Z in lower case) and
hashed; the distinct documents of each hash are counted; lines found in at
least ``min_documents`` documents are dropped wherever they stand, and the
others are put together again in their order.

A null or empty text is one empty line, which is never dropped.  Rows with one
``doc_id``, or with none, count as one document, and each keeps its own lines.
Only DataFrame functions run here, and only hashes and positions are shuffled
until the few dropped positions meet the texts again.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MIN_DOCUMENTS = 10
SPACES = " \t\n\x0b\x0c\r"
UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def _lines(text: Column) -> Column:
    return F.split(F.coalesce(text, F.lit("")), "\n")


def _key(line: Column) -> Column:
    return F.translate(F.btrim(line, F.lit(SPACES)), UPPER, UPPER.lower())


def drop_common_lines(docs: DataFrame, min_documents: int = MIN_DOCUMENTS) -> DataFrame:
    """``docs`` with common lines gone from ``text``, and the counts ``n_lines`` and ``n_dropped``."""
    row = F.xxhash64("text")
    lines = docs.select(
        F.col("doc_id").alias("_doc"), row.alias("_row"),
        F.posexplode(F.transform(_lines(F.col("text")), _key)).alias("_pos", "_line"),
    ).where("_line <> ''").select("_doc", "_row", "_pos", F.xxhash64("_line").alias("_hash"))
    common = (lines.groupBy("_hash").agg(F.count_distinct(F.coalesce(F.col("_doc"), F.lit(-1))).alias("_docs"))
              .where(F.col("_docs") >= min_documents).select("_hash"))
    dropped = (lines.join(common, "_hash", "left_semi")
               .groupBy("_doc", "_row").agg(F.collect_set("_pos").alias("_dropped")))
    joined = docs.withColumn("_own", row).join(
        dropped, F.col("doc_id").eqNullSafe(F.col("_doc")) & F.col("_own").eqNullSafe(F.col("_row")), "left")
    # Positions are compared as sets, so that the work grows with the lines, not with lines times dropped ones.
    joined = joined.withColumn("_lines", _lines(F.col("text")))
    kept = F.transform(F.array_except(F.sequence(F.lit(0), F.size("_lines") - 1), F.col("_dropped")), lambda i: F.get(F.col("_lines"), i))
    text = F.when(F.col("_dropped").isNull(), F.coalesce("text", F.lit(""))).otherwise(F.concat_ws("\n", kept))
    return joined.select(
        *[text.alias(c) if c == "text" else F.col(c) for c in docs.columns if c not in ("n_lines", "n_dropped")],
        F.size("_lines").cast("long").alias("n_lines"),
        F.coalesce(F.size("_dropped"), F.lit(0)).cast("long").alias("n_dropped"))


def digest(cleaned: DataFrame) -> DataFrame:
    """Counts of each document and the SHA-256 of the text that it keeps."""
    return cleaned.select("doc_id", "n_lines", "n_dropped", F.sha2(F.col("text").cast("binary"), 256).alias("kept_sha256"))


COMMON_LINES_SQL = """
WITH lines AS (
    SELECT doc_id, unnest(string_split(coalesce(text, ''), chr(10))) AS line,
           unnest(range(len(string_split(coalesce(text, ''), chr(10))))) AS pos
    FROM documents
), keyed AS (
    SELECT *, translate(trim(line, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)),
                        'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS key
    FROM lines
), common AS (
    SELECT key FROM keyed WHERE key <> '' GROUP BY key HAVING count(DISTINCT doc_id) >= 10
), flagged AS (
    SELECT k.*, c.key IS NOT NULL AS gone FROM keyed k LEFT JOIN common c ON k.key = c.key
)
SELECT doc_id, count(*) AS n_lines, count(*) FILTER (WHERE gone) AS n_dropped,
       sha256(coalesce(string_agg(line, chr(10) ORDER BY pos) FILTER (WHERE NOT gone), '')) AS kept_sha256
FROM flagged GROUP BY doc_id
"""
