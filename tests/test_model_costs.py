"""Tests that model fitting and scoring limit per-row cost without changing predictions."""

import threading
from pathlib import Path

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, floor, lit, make_date, udf, when

from matchform.models import outcome
from matchform.operators.training_set import MODEL_INPUTS
from matchform.sources.scratch import ensure_checkpoint_dir

TINY_BOOSTING_SETTINGS = outcome.BoostingSettings(trees=2)


@pytest.fixture(scope="module")
def run_dir(spark, tmp_path_factory):
    """Write a synthetic four-season training set and return its run directory."""
    output_dir = str(tmp_path_factory.mktemp("run"))
    id_col = col("id")
    spark.range(400, numPartitions=2).select(
        id_col.alias("match_id"),
        id_col.alias("position"),
        make_date(2020 + floor(id_col / 100), lit(1), lit(1)).alias(
            "estimated_match_date"
        ),
        (id_col % 7).alias("winner_rank"),
        (id_col % 11).alias("loser_rank"),
        when(id_col < 320, "train").otherwise("test").alias("split"),
        (F.hash(id_col, lit("rank_diff")) % 50 + id_col % 20 > 10)
        .cast("int")
        .alias("p1_won"),
        *[
            (F.hash(id_col, lit(name)) % 50).cast("double").alias(name)
            for name in MODEL_INPUTS
        ],
    ).write.parquet(f"{output_dir}/training_set")
    return output_dir


@pytest.fixture(scope="module")
def rows(spark, run_dir):
    return spark.read.parquet(f"{run_dir}/training_set")


@pytest.fixture(scope="module")
def model(rows):
    return outcome.fit_model(rows, TINY_BOOSTING_SETTINGS)


def test_scoring_builds_vectors_from_arrays_and_matches_pipeline_model(rows, model):
    scored_df = outcome.with_predictions(outcome.with_input_vector(rows, model), model)
    assert "struct(" not in scored_df._jdf.queryExecution().optimizedPlan().toString()
    expected = {
        row.match_id: row.probability[1] for row in model.transform(rows).collect()
    }
    assert {
        row.match_id: row.p1_win_probability for row in scored_df.collect()
    } == expected


@pytest.mark.parametrize(
    ("value", "message"), [(float("nan"), "NaN"), (None, "(?i)null")]
)
def test_scoring_raises_on_null_or_nan_feature(rows, model, value, message):
    invalid_df = rows.withColumn("age_diff", lit(value).cast("double"))
    for input_df in [invalid_df, outcome.with_input_vector(invalid_df, model)]:
        with pytest.raises(Exception, match=message):
            outcome.with_predictions(input_df, model).collect()


def test_fit_reads_input_once_and_cleans_up_scratch_files(spark, rows):
    read_count = spark.sparkContext.accumulator(0)
    checkpoint_dir = Path(ensure_checkpoint_dir(spark))
    files_before = set(checkpoint_dir.rglob("part-*"))

    @udf("double")
    def count_reads(value):
        read_count.add(1)
        return value

    outcome.fit_model(
        rows.withColumn("age_diff", count_reads("age_diff")), TINY_BOOSTING_SETTINGS
    )
    assert read_count.value == rows.count()
    assert set(checkpoint_dir.rglob("part-*")) <= files_before


@pytest.mark.parametrize(
    ("job", "fits"),
    [
        (outcome.walk_forward_backtest, 3),
        (outcome.tune_model_settings, 4),
        (outcome.feature_group_ablation, 4),
    ],
)
def test_fits_run_sequentially_when_cache_budget_is_exceeded(
    spark, run_dir, model, monkeypatch, job, fits
):
    thread_ids = []
    monkeypatch.setattr(outcome, "CACHED_ROWS_PER_CORE", 1, raising=False)
    monkeypatch.setattr(
        outcome,
        "fit_model",
        lambda rows, settings: thread_ids.append(threading.get_ident()) or model,
    )
    assert (
        len(job(spark, run_dir, TINY_BOOSTING_SETTINGS, run_dir).collect())
        == len(thread_ids)
        == fits
    )
    assert len(set(thread_ids)) == 1


def test_scheduled_match_scoring_checkpoints_features_without_string_columns(
    spark, messy_dir, tmp_path, monkeypatch
):
    original_checkpointed = outcome.checkpointed
    schemas = []
    monkeypatch.setattr(
        outcome,
        "checkpointed",
        lambda rows: schemas.append(dict(rows.dtypes)) or original_checkpointed(rows),
    )
    assert outcome.score_scheduled_matches(
        spark, messy_dir, str(tmp_path), TINY_BOOSTING_SETTINGS
    ).collect()
    (feature_schema,) = [schema for schema in schemas if "h2h_wins" in schema]
    assert "string" not in feature_schema.values()
