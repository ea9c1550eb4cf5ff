"""Pipeline that converts raw documents into packed training sequences.

The stages remove toxic documents, repeated lines, near duplicates and benchmark leaks, in that order. Each stage is
checkpointed to Parquet and read by the next, so losing an executor recomputes at most part of one stage.

Every stage takes a session, the previous stage's output and the data directory, and processes full texts. All but the
last return ``DOCUMENT_COLUMNS`` and drop any other column, regardless of its name. Nulls in columns that a stage does
not evaluate pass through, and empty input produces empty output.

Line deduplication can hide near duplicates and leaks from the next two stages. Those stages therefore check both the
current text of each document and its original text, if the document came from the data directory.
"""

import hashlib
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import bool_or, col, crc32, length, size, split, when

from matchform.llm.decontamination import find_leaks
from matchform.llm.line_dedup import drop_repeated_lines
from matchform.llm.lineage import (
    DOCUMENT_KEY,
    propagate_findings,
    build_lineage,
    exclude_documents,
)
from matchform.llm.packing import pack_sequences
from matchform.llm.simhash import (
    compute_fingerprints,
    group_fingerprints,
    keep_group_representatives,
)
from matchform.llm.toxicity import fit_toxicity_model, with_toxicity
from matchform.sources.scratch import new_output_dir, scratch_scope, materialize
from matchform.sources.storage import read_signature, table_checksum, write_signature

DOCUMENT_COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]
INPUT_TABLES = ["documents", "labels", "benchmark"]


def remove_toxic_documents(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents flagged by the toxicity grammar. Null and empty texts and duplicate clean rows are kept.

    The model is trained on 80% of the labels; the rest are held out to evaluate this stage.
    """
    labels = spark.read.parquet(f"{sf_dir}/labels.parquet")
    model = fit_toxicity_model(
        docs, labels.filter(crc32(col("doc_id").cast("string")) % 5 != 0)
    )
    return (
        with_toxicity(docs, model)
        .filter(col("predicted") == 0)
        .select(DOCUMENT_COLUMNS)
    )


def remove_repeated_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the first occurrence of each repeated line run, update ``n_chars``, and drop documents left empty.

    Texts that were already null or empty are kept. Duplicate rows are also kept and count as one document.
    """
    is_modified = size("removed_lines") > 0
    deduplicated = drop_repeated_lines(
        docs.select(DOCUMENT_COLUMNS).withColumn("lines", size(split("text", "\n")))
    )
    return (
        deduplicated.filter(~is_modified | (size("removed_lines") < col("lines")))
        .withColumn(
            "n_chars", when(is_modified, length("text")).otherwise(col("n_chars"))
        )
        .select(DOCUMENT_COLUMNS)
    )


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the row with the smallest id in each SimHash group. Null and empty texts form one group.

    Documents are deduplicated by their original text first, and the remaining ones again by their current text.
    """
    docs = docs.select(DOCUMENT_COLUMNS)
    originals = spark.read.parquet(f"{sf_dir}/documents.parquet")
    original_hashes = propagate_findings(
        compute_fingerprints(originals, shingle_words=3), build_lineage(docs, originals)
    )
    groups = group_fingerprints(original_hashes, max_distance=3)
    duplicates = (
        groups.groupBy(*DOCUMENT_KEY)
        .agg(bool_or("is_first").alias("stays"))
        .filter(~col("stays"))
    )
    current_hashes = materialize(
        compute_fingerprints(docs, shingle_words=3), "fingerprints"
    )
    remaining_hashes = exclude_documents(
        current_hashes, duplicates, current_hashes["text_hash"]
    )
    return keep_group_representatives(
        docs, group_fingerprints(remaining_hashes, max_distance=3)
    )


def remove_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents whose current or original text contains a benchmark item.

    Null and empty texts and duplicate clean rows are kept.
    """
    docs = docs.select(DOCUMENT_COLUMNS)
    originals = spark.read.parquet(f"{sf_dir}/documents.parquet")
    texts = docs.select("doc_id", "text").unionByName(
        originals.select("doc_id", "text")
    )
    leaks = (
        find_leaks(texts, spark.read.parquet(f"{sf_dir}/benchmark.parquet"))
        .select(DOCUMENT_KEY)
        .distinct()
    )
    contaminated_keys = leaks.unionByName(
        propagate_findings(leaks, build_lineage(docs, originals))
    )
    # Materialize the keys so Spark knows their size and, if they are small enough, avoids shuffling the texts.
    return exclude_documents(
        docs, materialize(contaminated_keys.distinct(), "leaking-documents")
    )


def pack_documents(
    spark: SparkSession, docs: DataFrame, sf_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack all rows into 1,024-token sequences and return the segments with their token ids and a token id checksum.

    A null or empty text produces only the end token. Duplicate rows are packed separately.
    """
    tokenizer_file = os.path.join(
        tokenizer_dir or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"
    )
    return pack_sequences(docs, tokenizer_file, sequence_length=1024).withColumn(
        "ids_crc32", crc32("token_ids")
    )


STAGES = [
    ("toxicity", remove_toxic_documents),
    ("line_dedup", remove_repeated_lines),
    ("simhash_near_dedup", remove_near_duplicates),
    ("decontamination", remove_benchmark_leaks),
    ("packing", pack_documents),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir`` and return the packed segments.

    Each stage is written under its name in ``output_dir`` (by default a new directory under ``spark.checkpoint.dir``),
    and its scratch tables are then removed. A rerun with the same directory resumes from the first stage that has not
    completed for the same input signature.
    """
    output_dir = output_dir or new_output_dir(spark, "corpus")
    checksums = [
        table_checksum(spark.read.parquet(f"{sf_dir}/{name}.parquet"))
        for name in INPUT_TABLES
    ]
    signature = hashlib.sha256(" ".join(checksums).encode()).hexdigest()
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    is_current = True
    for name, stage in STAGES:
        stage_dir = f"{output_dir}/{name}"
        is_current = is_current and read_signature(spark, stage_dir) == signature
        if not is_current:
            with scratch_scope(spark):
                result = stage(spark, docs, sf_dir)
                write_signature(spark, stage_dir, "")
                result.write.mode("overwrite").parquet(stage_dir)
            write_signature(spark, stage_dir, signature)
        docs = spark.read.parquet(stage_dir)
    return docs
