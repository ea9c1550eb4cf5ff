"""Propagates findings from original documents to their line-deduplicated versions.

Line deduplication can mask matches: a near-duplicate shrinks to its one edited line, which looks unique, and a leaked
benchmark item loses the lines it shares with another document. Downstream stages therefore check the originals too.
Only hashes are shuffled.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_except,
    coalesce,
    col,
    lit,
    size,
    split,
    struct,
    transform,
    xxhash64,
)

# Ids may be null or non-unique, so documents are keyed by id and text hash.
DOCUMENT_KEY = ["doc_id", "text_hash"]


def build_lineage(docs: DataFrame, originals: DataFrame) -> DataFrame:
    """Map each document's ``doc_id`` and ``text_hash`` to the ``original_hash`` of its source text.

    An original matches if it has the same id (null-safe) and contains all of the document's lines. Documents with no
    matching original are omitted. Duplicate rows count once.
    """

    def hash_lines(df: DataFrame, hash_col: str, lines_col: str) -> DataFrame:
        hashes = transform(
            split(coalesce("text", lit("")), "\n"), lambda line: xxhash64(line)
        )
        hashed = df.select(
            struct("doc_id").alias("id"),
            xxhash64("text").alias(hash_col),
            hashes.alias(lines_col),
        )
        return hashed.distinct()

    pairs = hash_lines(docs, "text_hash", "lines").join(
        hash_lines(originals, "original_hash", "old_lines"), "id"
    )
    is_line_subset = size(array_except("lines", "old_lines")) == 0
    return pairs.filter(is_line_subset).select(
        "id.doc_id", "text_hash", "original_hash"
    )


def propagate_findings(findings: DataFrame, lineage: DataFrame) -> DataFrame:
    """Re-key findings on original documents to each derived ``text_hash``, using the output of ``build_lineage``."""
    original_findings = findings.withColumnRenamed(
        "text_hash", "original_hash"
    ).withColumn("id", struct("doc_id"))
    hash_mapping = lineage.select(
        struct("doc_id").alias("id"), "original_hash", "text_hash"
    )
    return original_findings.join(hash_mapping, ["id", "original_hash"]).drop(
        "id", "original_hash"
    )


def exclude_documents(
    df: DataFrame, exclusions: DataFrame, text_hash: Column | None = None
) -> DataFrame:
    """Anti-join ``df`` against ``exclusions`` on id (null-safe) and ``text_hash``, preserving all columns."""
    keys = exclusions.select(
        col("doc_id").alias("unwanted_id"), col("text_hash").alias("unwanted_hash")
    )
    text_hash = xxhash64(df["text"]) if text_hash is None else text_hash
    join_condition = df["doc_id"].eqNullSafe(keys["unwanted_id"]) & (
        text_hash == keys["unwanted_hash"]
    )
    return df.join(keys, join_condition, "left_anti")
