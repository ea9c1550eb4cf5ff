"""Identifies the language of documents using multinomial naive Bayes over hashed character n-grams.

Training pre-aggregates n-gram counts within each partition and shuffles only the partial sums. The model is a matrix
of log probabilities whose size depends only on the number of languages. It is broadcast one block of languages at a
time, and scoring takes one pass per block, without a shuffle.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    crc32,
    exp,
    greatest,
    lit,
    struct,
    when,
)

from matchform.llm.text import iter_text_slices
from matchform.sources.scratch import materialize

UNDETERMINED_LANGUAGE = "und"
MAX_NGRAM_LENGTH = 4

# The row index within a text slice and the hash bucket are packed into one 32-bit key.
BUCKET_BITS = 18
NUM_BUCKETS = 1 << BUCKET_BITS
SLICE_BYTES = 1 << 16

# Each language adds 1 MB to the broadcast matrix and 2 MB to each training task.
LANGUAGES_PER_BLOCK = 64


class LanguageModel(NamedTuple):
    """Naive Bayes model: sorted languages, log priors, and materialized n-gram counts per (language, bucket) cell."""

    languages: list[str]
    log_priors: np.ndarray
    counts: DataFrame
    smoothing: float

    def log_probabilities(self, start: int) -> np.ndarray:
        """Return the language-by-bucket log probability matrix for the block of languages beginning at ``start``."""
        counts = np.full(
            (len(self.languages[start : start + LANGUAGES_PER_BLOCK]), NUM_BUCKETS),
            float(self.smoothing),
        )
        cells = self.counts.filter(
            col("cell").between(
                start * NUM_BUCKETS, start * NUM_BUCKETS + counts.size - 1
            )
        ).toArrow()
        counts.ravel()[cells["cell"].to_numpy() - start * NUM_BUCKETS] += cells[
            "ngrams"
        ].to_numpy()
        counts /= counts.sum(axis=1, keepdims=True)
        return np.log(counts, out=counts).astype(np.float32)


def count_ngrams(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the sparse text-by-bucket n-gram count matrix in COO format (rows, buckets, counts), sorted by row.

    Texts are lowercased and padded with a space at both ends, so every row has entries.
    """
    padded = [
        f" {text.decode(errors='replace').lower()} " for text in texts.to_pylist()
    ]
    code_points = np.frombuffer("".join(padded).encode("utf-32-le"), np.uint32)
    row_keys = np.repeat(
        np.arange(len(padded), dtype=np.uint32) << BUCKET_BITS,
        [len(text) for text in padded],
    )
    hashes = np.ones(len(code_points) + 1, np.uint32)
    keys = []
    for offset in range(MAX_NGRAM_LENGTH):
        hashes = (hashes[:-1] ^ code_points[offset:]) * np.uint32(0x9E3779B1)
        start_row_keys = row_keys[: len(hashes)]
        keys.append(
            (start_row_keys | (hashes >> (32 - BUCKET_BITS)))[
                start_row_keys == row_keys[offset:]
            ]
        )
    cells, counts = np.unique(np.concatenate(keys), return_counts=True)
    return (
        (cells >> BUCKET_BITS).astype(np.intp),
        (cells & (NUM_BUCKETS - 1)).astype(np.intp),
        counts,
    )


def fit_language_model(
    labelled_docs: DataFrame, smoothing: float = 0.1
) -> LanguageModel:
    """Fit the model on rows with a non-null ``lang`` and at least one letter in ``text``.

    Supports any number of languages. Duplicate rows are each counted. If no rows qualify, the model has no languages.
    """
    examples = labelled_docs.filter(
        col("lang").isNotNull() & col("text").rlike(r"\p{L}")
    ).select("lang", "text")
    doc_counts = dict(sorted(examples.groupBy("lang").count().collect()))
    languages = list(doc_counts)

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lang_ids = {language: i for i, language in enumerate(languages)}
        totals, current_block = (
            np.zeros(min(len(languages), LANGUAGES_PER_BLOCK) * NUM_BUCKETS, np.int64),
            0,
        )

        def flush_counts() -> pa.RecordBatch:
            cells = np.flatnonzero(totals)
            sums = {
                "cell": cells + current_block * LANGUAGES_PER_BLOCK * NUM_BUCKETS,
                "ngrams": totals[cells],
            }
            totals[cells] = 0
            return pa.record_batch(sums)

        for batch in batches:
            blocks, offsets = np.divmod(
                [lang_ids[name] for name in batch["lang"].to_pylist()],
                LANGUAGES_PER_BLOCK,
            )
            for block in np.unique(blocks).tolist():
                if block != current_block:
                    yield flush_counts()
                    current_block = block
                cell_offsets = offsets[blocks == block] * NUM_BUCKETS
                for row_slice, texts in iter_text_slices(
                    batch["text"].filter(blocks == block), SLICE_BYTES
                ):
                    rows, buckets, counts = count_ngrams(texts)
                    np.add.at(totals, cell_offsets[row_slice][rows] + buckets, counts)
        yield flush_counts()

    partial_counts = examples.mapInArrow(count_partition, "cell long, ngrams long")
    counts = materialize(
        partial_counts.groupBy("cell").agg(F.sum("ngrams").alias("ngrams")),
        "language-model",
    )
    priors = np.array(list(doc_counts.values()), float)
    return LanguageModel(languages, np.log(priors / priors.sum()), counts, smoothing)


def score_language_block(model: LanguageModel, start: int) -> Column:
    """Score each text against the block of languages beginning at ``start``.

    Returns a struct of the most likely ``language``, its log ``likelihood``, and the block's ``total`` likelihood
    relative to that language.
    """
    block = slice(start, start + LANGUAGES_PER_BLOCK)
    languages = model.languages[block]
    log_priors = model.log_priors[block]
    broadcast_matrix = model.counts.sparkSession.sparkContext.broadcast(
        model.log_probabilities(start)
    )

    @arrow_udf("language string, likelihood double, total double")
    def classify(batch: pa.Array) -> pa.Array:
        scores = np.tile(log_priors, (len(batch), 1))
        for row_slice, texts in iter_text_slices(batch, SLICE_BYTES):
            rows, buckets, counts = count_ngrams(texts)
            row_starts = np.searchsorted(rows, np.arange(len(texts)))
            for lang_idx, log_probabilities in enumerate(broadcast_matrix.value):
                scores[row_slice, lang_idx] += np.add.reduceat(
                    log_probabilities[buckets] * counts, row_starts
                )
        best = scores.max(axis=1)
        columns = [
            pa.array(languages).take(scores.argmax(axis=1)),
            best,
            np.exp(scores - best[:, None]).sum(axis=1),
        ]
        return pa.StructArray.from_arrays(columns, ["language", "likelihood", "total"])

    return classify("row.text")


def merge_block_scores(earlier: Column, later: Column) -> Column:
    """Merge the ``score_language_block`` results of two blocks."""
    max_likelihood = greatest(earlier.likelihood, later.likelihood)
    total = sum(
        block.total * exp(block.likelihood - max_likelihood)
        for block in (earlier, later)
    )
    return (
        when(earlier.likelihood == max_likelihood, earlier)
        .otherwise(later)
        .withField("total", total)
    )


def with_language(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add ``lang_pred``, the most likely language of the full text, and ``score``, its posterior probability.

    Texts that are null or contain no letters get ``und`` with score 0, as do all texts if the model has no languages.
    Ties go to the language that sorts first. Each row is scored only on its text, so duplicate rows and null ids are
    preserved and empty input produces empty output. Existing ``lang_pred`` and ``score`` columns are overwritten.
    """
    if not model.languages:
        return docs.withColumns(
            {"lang_pred": lit(UNDETERMINED_LANGUAGE), "score": lit(0.0)}
        )
    scored = docs.select(struct("*").alias("row")).withColumn(
        "best", score_language_block(model, 0)
    )
    for start in range(LANGUAGES_PER_BLOCK, len(model.languages), LANGUAGES_PER_BLOCK):
        # Materialize between blocks so that no task holds two matrices in memory.
        scored = materialize(scored, "language-scores").withColumn(
            "block", score_language_block(model, start)
        )
        scored = scored.select(
            "row", merge_block_scores(col("best"), col("block")).alias("best")
        )

    has_letter = col("row.text").rlike(r"\p{L}")
    output_columns = {
        "lang_pred": when(has_letter, col("best.language")).otherwise(
            UNDETERMINED_LANGUAGE
        ),
        "score": when(has_letter, 1 / col("best.total")).otherwise(0.0),
    }
    row = col("row")
    for name, value in output_columns.items():
        row = row.withField(name, value)
    return scored.select(row.alias("row")).select("row.*")


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the language of every document, holding out 25% of the documents from training."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    docs = docs.withColumn("held_out", crc32(col("doc_id").cast("string")) % 4 == 2)
    model = fit_language_model(docs.filter(~col("held_out")))
    return with_language(docs, model).select("doc_id", "held_out", "lang_pred", "score")
