"""Scores document quality with a factorisation machine over hashed words, structural statistics and metadata.

Each feature has a linear weight and a latent vector, and each pairwise interaction is the dot product of two vectors.
The sum over all pairs equals half of (the square of the sum minus the sum of the squares), so scoring is linear in a
document's feature count. The model is fitted on a bounded sample and then scores the corpus in one pass.
"""

import string
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    avg,
    broadcast,
    coalesce,
    col,
    crc32,
    length,
    lit,
    log2,
    pmod,
    rint,
    signum,
    xxhash64,
)
from pyspark.sql.types import NumericType

from matchform.llm.text import hash_words, iter_text_slices

# Each class contributes one structural statistic, based on the fraction of a text's bytes in that class.
BYTE_CLASSES = [
    string.ascii_uppercase,
    string.digits,
    " ",
    "\n",
    ".,;:",
    "!?",
    "#*$%&|<>",
]
NUM_STATISTICS = len(BYTE_CLASSES) + 8

# Feature index layout: statistics, then metadata hash buckets, then word hash buckets.
METADATA_BUCKETS = 1 << 12
WORD_BUCKETS = 1 << 15
NUM_FEATURES = NUM_STATISTICS + METADATA_BUCKETS + WORD_BUCKETS

BATCH_ROWS = 128
LEARNING_RATE = 0.1
# Hashed features are numerous and sparse, so they get stronger L2 regularisation than the statistics.
STATISTIC_PENALTY = 1e-4
HASHED_PENALTY = 2e-3


class SparseRows(NamedTuple):
    """A CSR sparse matrix. Row ``i`` has the ``features`` and ``values`` from ``offsets[i]`` to ``offsets[i + 1]``."""

    offsets: np.ndarray
    features: np.ndarray
    values: np.ndarray

    def take(self, row_indices: np.ndarray) -> "SparseRows":
        row_sizes = self.offsets[row_indices + 1] - self.offsets[row_indices]
        offsets = np.concatenate([[0], np.cumsum(row_sizes)])
        entry_indices = np.repeat(
            self.offsets[row_indices] - offsets[:-1], row_sizes
        ) + np.arange(offsets[-1])
        return SparseRows(
            offsets, self.features[entry_indices], self.values[entry_indices]
        )


class QualityModel(NamedTuple):
    """A fitted model. ``factors`` has one column per feature; ``centres`` and ``scales`` standardise feature values."""

    bias: np.ndarray
    weights: np.ndarray
    factors: np.ndarray
    centres: np.ndarray
    scales: np.ndarray
    metadata: tuple[str, ...]


def hash_metadata(docs: DataFrame, names: tuple[str, ...]) -> Column:
    """Hash each metadata column to a bucket. Numeric values are binned on a log scale, and null is its own category."""
    buckets = []
    for name in names:
        value = col(name)
        if isinstance(docs.schema[name].dataType, NumericType):
            value = rint(signum(value) * log2(F.abs(value.cast("double")) + 1))
        buckets.append(pmod(xxhash64(lit(name), value), lit(METADATA_BUCKETS)))
    return array(*buckets).cast("array<long>")


def featurise(texts: pa.Array, metadata: pa.Array) -> SparseRows:
    """Extract sparse features from a batch of texts.

    Word features use the square root of relative term frequency so that document length does not dominate.
    """
    n_docs = len(texts)
    hashes, word_rows = hash_words(texts)
    n_words = np.bincount(word_rows, minlength=n_docs)
    inv_n_words = 1 / np.maximum(n_words, 1)
    flat_indices, counts = np.unique(
        word_rows * WORD_BUCKETS + (hashes % WORD_BUCKETS).astype(np.intp),
        return_counts=True,
    )
    rows, buckets = np.divmod(flat_indices, WORD_BUCKETS)
    term_freqs = counts * inv_n_words[rows]

    raw_texts = texts.to_pylist()
    byte_counts = np.array(
        [
            np.bincount(np.frombuffer(text, np.uint8), minlength=256)
            for text in raw_texts
        ]
    )
    n_bytes = np.maximum(byte_counts.sum(axis=1), 1)
    lines_by_doc = [text.split(b"\n") for text in raw_texts]
    is_adjacent_repeat = (hashes[1:] == hashes[:-1]) & (word_rows[1:] == word_rows[:-1])
    statistics = np.column_stack(
        [
            *(
                np.sqrt(byte_counts[:, list(chars.encode())].sum(axis=1) / n_bytes)
                for chars in BYTE_CLASSES
            ),
            np.log1p(n_words),
            np.sqrt(inv_n_words),
            np.log(n_bytes * inv_n_words),
            np.bincount(rows, minlength=n_docs) * inv_n_words,
            np.bincount(rows[counts == 1], minlength=n_docs) * inv_n_words,
            np.sqrt(np.bincount(rows, term_freqs**2, minlength=n_docs)),
            np.bincount(word_rows[1:][is_adjacent_repeat], minlength=n_docs)
            * inv_n_words,
            [1 - len(set(lines)) / len(lines) for lines in lines_by_doc],
        ]
    )

    meta_buckets = metadata.flatten().to_numpy()
    all_rows = np.concatenate(
        [
            np.arange(n_docs).repeat(NUM_STATISTICS),
            np.arange(n_docs).repeat(len(meta_buckets) // n_docs),
            rows,
        ]
    )
    features = [
        np.tile(np.arange(NUM_STATISTICS), n_docs),
        NUM_STATISTICS + meta_buckets,
        NUM_STATISTICS + METADATA_BUCKETS + buckets,
    ]
    values = [statistics.ravel(), np.ones(len(meta_buckets)), np.sqrt(term_freqs)]
    order = np.argsort(all_rows, kind="stable")
    return SparseRows(
        np.searchsorted(all_rows[order], np.arange(n_docs + 1)),
        np.concatenate(features).astype(np.int32)[order],
        np.concatenate(values).astype(np.float32)[order],
    )


def forward(
    model: QualityModel, rows: SparseRows
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each row's probability, plus the standardised values and per-row factor sums needed for the gradient."""
    starts = rows.offsets[:-1]
    values = np.clip(
        (rows.values - model.centres[rows.features]) / model.scales[rows.features],
        -8,
        8,
    )
    terms = model.factors.take(rows.features, axis=1) * values
    factor_sums = np.add.reduceat(terms, starts, axis=1)
    interactions = (factor_sums**2 - np.add.reduceat(terms**2, starts, axis=1)).sum(
        axis=0
    ) / 2
    log_odds = (
        model.bias
        + np.add.reduceat(model.weights[rows.features] * values, starts)
        + interactions
    )
    return (1 + np.tanh(log_odds / 2)) / 2, values, factor_sums


def run_adagrad(
    model: QualityModel,
    examples: SparseRows,
    targets: np.ndarray,
    steps: int,
    seed: int,
) -> None:
    """Minimise L2-regularised log loss with Adagrad on random mini-batches, updating the model in place."""
    rng = np.random.default_rng(seed)
    penalty = np.where(
        np.arange(NUM_FEATURES) < NUM_STATISTICS, STATISTIC_PENALTY, HASHED_PENALTY
    )
    parameters = [model.bias, model.weights, model.factors]
    grad_sq_sums = [np.full_like(parameter, 1e-3) for parameter in parameters]
    for _ in range(steps):
        batch_indices = rng.integers(len(targets), size=BATCH_ROWS)
        batch = examples.take(batch_indices)
        probabilities, values, factor_sums = forward(model, batch)
        row_sizes = np.diff(batch.offsets)
        errors = (probabilities - targets[batch_indices]) / BATCH_ROWS
        weight_grads = errors.repeat(row_sizes) * values
        other_factor_sums = (
            factor_sums.repeat(row_sizes, axis=1)
            - model.factors.take(batch.features, axis=1) * values
        )
        gradients = [
            errors.sum(),
            np.bincount(batch.features, weight_grads, NUM_FEATURES)
            + penalty * model.weights,
            np.array(
                [
                    np.bincount(batch.features, weight_grads * row, NUM_FEATURES)
                    for row in other_factor_sums
                ]
            )
            + penalty * model.factors,
        ]
        for parameter, grad_sq_sum, gradient in zip(
            parameters, grad_sq_sums, gradients
        ):
            grad_sq_sum += gradient**2
            parameter -= LEARNING_RATE * gradient / np.sqrt(grad_sq_sum)


def fit_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    metadata: tuple[str, ...] = (),
    rank: int = 8,
    max_training_rows: int = 10_000,
    steps: int = 400,
    seed: int = 42,
) -> QualityModel:
    """Fit the model on the text and ``metadata`` columns, using ``labels`` with ``doc_id`` and ``quality`` (0 or 1).

    Samples at most ``max_training_rows`` labelled documents by id hash and collects only their hashed features to the
    driver. Null labels and ids are ignored. Duplicate ids count once, with their labels averaged. If there are no
    labelled documents, the model scores every document 0.5.
    """
    sample_df = (
        labels.filter(col("quality").isNotNull())
        .groupBy("doc_id")
        .agg(avg(col("quality").cast("double")).alias("target"))
        .join(docs.select("doc_id"), "doc_id", "left_semi")
        .orderBy(xxhash64("doc_id"), "doc_id")
        .limit(max_training_rows)
    )

    @arrow_udf("features array<int>, values array<float>")
    def extract_features(batch: pa.Array, meta_buckets: pa.Array) -> pa.Array:
        chunks = []
        for row_slice, texts in iter_text_slices(batch):
            offsets, *flat_columns = featurise(texts, meta_buckets[row_slice])
            list_arrays = [
                pa.ListArray.from_arrays(offsets, column) for column in flat_columns
            ]
            chunks.append(
                pa.StructArray.from_arrays(list_arrays, ["features", "values"])
            )
        return pa.concat_arrays(chunks)

    examples = (
        docs.select("doc_id", "text", hash_metadata(docs, metadata).alias("tags"))
        .join(broadcast(sample_df), "doc_id")
        .select("doc_id", "target", extract_features("text", "tags").alias("row"))
        .groupBy("doc_id", "target")
        .agg(F.min("row").alias("row"))
        .select("doc_id", "target", "row.*")
        .toArrow()
        .sort_by("doc_id")
    )
    model = QualityModel(
        np.zeros(1),
        np.zeros(NUM_FEATURES),
        np.zeros((rank, NUM_FEATURES)),
        np.zeros(NUM_FEATURES),
        np.ones(NUM_FEATURES),
        metadata,
    )
    if not examples.num_rows:
        return model

    features = examples["features"].combine_chunks()
    values = examples["values"].combine_chunks()
    rows = SparseRows(
        features.offsets.to_numpy(),
        features.values.to_numpy(),
        values.values.to_numpy(),
    )
    statistics = rows.values[rows.features < NUM_STATISTICS].reshape(-1, NUM_STATISTICS)
    model.centres[:NUM_STATISTICS] = statistics.mean(axis=0)
    model.scales[:NUM_STATISTICS] = np.maximum(statistics.std(axis=0), 0.02)
    model.factors[:] = np.random.default_rng(seed).normal(
        scale=0.01, size=model.factors.shape
    )
    run_adagrad(model, rows, examples["target"].to_numpy(), steps, seed)
    return model


def with_quality(
    docs: DataFrame, model: QualityModel, threshold: float = 0.3
) -> DataFrame:
    """Add ``score`` (probability that the full text is high quality) and ``predicted`` (1 if ``score >= threshold``).

    Null text is scored as an empty string. Rows are scored independently, so duplicates and null ids are preserved and
    empty input produces empty output. Existing ``score`` and ``predicted`` columns are overwritten.
    """
    model_bc = docs.sparkSession.sparkContext.broadcast(tuple(model))

    @arrow_udf("double")
    def predict_proba(batch: pa.Array, meta_buckets: pa.Array) -> pa.Array:
        fitted_model = QualityModel(*model_bc.value)
        scores = np.empty(len(batch))
        for row_slice, texts in iter_text_slices(batch):
            scores[row_slice], _, _ = forward(
                fitted_model, featurise(texts, meta_buckets[row_slice])
            )
        return pa.array(scores)

    scored_df = docs.withColumn(
        "score", predict_proba("text", hash_metadata(docs, model.metadata))
    )
    return scored_df.withColumn("predicted", (col("score") >= threshold).cast("int"))


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document using a model trained without the labels of the 20% holdout set.

    Recorded length is the only metadata feature. Language and source are excluded to avoid biasing scores for an entire
    language or source.
    """
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    labels = spark.read.parquet(f"{data_dir}/labels.parquet")
    held_out = crc32(col("doc_id").cast("string")) % 5 == 0
    docs = docs.withColumn("n_chars", coalesce("n_chars", length("text")))
    model = fit_quality_model(docs, labels.filter(~held_out), metadata=("n_chars",))
    return with_quality(docs, model).select(
        "doc_id", held_out.alias("held_out"), "score", "predicted"
    )
