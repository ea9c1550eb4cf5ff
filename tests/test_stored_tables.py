"""Tests for stored tables and multi-stage builds: upserts, idempotency, and recovery after a crash."""

import os
from datetime import date, datetime
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql.functions import col, lit, raise_error, when

from matchform.models.outcome import BoostingSettings
from matchform.operators.weather import ENRICHED_COLUMNS, ENRICHED_VIEW
from matchform.plans import full_build
from matchform.sources.scratch import ensure_checkpoint_dir, new_scratch_dir
from matchform.sources.storage import (
    CSV_READ_OPTIONS,
    KeyedTable,
    list_completed_outputs,
)
from tests.tables import assert_same_rows, run_reference_sql, write_tables


class SimulatedCrash(Exception):
    """Raised to simulate a job being killed."""


def stop(*arguments):
    raise SimulatedCrash


def test_scratch_dir_is_under_configured_checkpoint_dir(spark):
    assert new_scratch_dir(spark, "step").startswith(
        spark.conf.get("spark.checkpoint.dir") + "/step-"
    )


def test_cluster_without_checkpoint_dir_raises():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        ensure_checkpoint_dir(SimpleNamespace(sparkContext=context, conf={}))


def test_upserts_replace_by_key_across_compactions(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), ["key"], compact_after=2)
    expected = {}
    for changes in [
        {"a": 1, None: 2},
        {"a": None, "b": 3},
        {None: 4, "b": 5},
        {"c": 6},
        {},
        {"a": 7},
    ]:
        table.upsert(
            spark.createDataFrame(list(changes.items()), "key string, value int")
        )
        expected |= changes
        assert sorted(table.read().collect(), key=str) == sorted(
            expected.items(), key=str
        )
    assert [int(path.name[:10]) for path in sorted(tmp_path.glob("*-snapshot"))] == [
        0,
        2,
        4,
    ]
    input_dirs = {Path(file).parent.name for file in table.read().inputFiles()}
    assert input_dirs == {"0000000004-snapshot", "0000000005-changes"}


def test_failed_or_replayed_upsert_leaves_table_unchanged(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), ["id"])
    table.upsert(spark.range(8).withColumn("value", lit("old")))
    fail_on_last_row = when(col("id") < 7, "new").otherwise(raise_error("lost"))
    with pytest.raises(Exception, match="lost"):
        table.upsert(spark.range(8).withColumn("value", fail_on_last_row))
    table.upsert(spark.range(8).withColumn("value", lit("replayed")), version=0)
    assert [row.value for row in table.read().collect()] == ["old"] * 8

    table.upsert(spark.range(8).withColumn("value", lit("new")))
    assert [row.value for row in table.read().collect()] == ["new"] * 8
    with pytest.raises(ValueError, match="past version 0"):
        table.upsert(
            spark.range(8).withColumn("value", lit("from another stream")), version=0
        )


def test_sync_overwrites_tables_and_rebuilds_view(
    spark, messy_dir, empty_dir, tmp_path
):
    summary_df = full_build.sync_stored_tables(spark, messy_dir, str(tmp_path))
    summary = {row.object_name: row[1:] for row in summary_df.collect()}
    for name, query_name, date_column in [
        ("matches", "typed_matches", "clean_tourney_date"),
        ("weather", "build_city_weather", "weather_date"),
        ("enriched", "enrich_matches", "estimated_match_date"),
    ]:
        dates = run_reference_sql(query_name, messy_dir)[date_column]
        non_null_dates = dates.drop_null().to_pylist()
        assert summary[name] == (
            len(dates),
            dates.null_count,
            min(non_null_dates),
            max(non_null_dates),
        )
    view_df = spark.table(ENRICHED_VIEW)
    assert "notes" in view_df.columns
    assert_same_rows(
        view_df.select(*ENRICHED_COLUMNS).toArrow(),
        run_reference_sql("enrich_matches", messy_dir),
    )
    for audit in ["city_mapping_audit", "missing_weather_audit"]:
        expected = run_reference_sql(audit, messy_dir)
        reader = spark.read.schema(spark.createDataFrame(expected).schema).options(
            **CSV_READ_OPTIONS
        )
        assert_same_rows(reader.csv(f"{tmp_path}/{audit}").toArrow(), expected)

    empty_summary_df = full_build.sync_stored_tables(spark, empty_dir, str(tmp_path))
    assert [row[1:] for row in empty_summary_df.collect()] == [(0, 0, None, None)] * 3


def test_full_build_resumes_from_first_incomplete_stage(
    spark, messy_dir, tmp_path, monkeypatch
):
    settings = BoostingSettings(trees=2)
    output_dir = str(tmp_path)
    expected = full_build.run_all_stages(spark, messy_dir, settings=settings).first()
    assert (
        expected.combined_rows
        == expected.enriched_rows
        == run_reference_sql("combine_match_files", messy_dir).num_rows
    )
    assert expected.matches_with_weather > 0 and expected.log_loss is not None

    with monkeypatch.context() as patch, pytest.raises(SimulatedCrash):
        patch.setattr(full_build, "to_training_set", stop)
        full_build.run_all_stages(spark, messy_dir, output_dir, settings)
    # Simulate partial output from an interrupted write.
    Path(output_dir, "training_set").mkdir()
    Path(output_dir, "training_set", "part-0.parquet").write_bytes(b"PAR1")
    completed_before = dict(list_completed_outputs(spark, output_dir))
    assert full_build.pending_stages(spark, output_dir) == [
        "training_set",
        "model_scores",
    ]

    resumed = full_build.run_all_stages(spark, messy_dir, output_dir, settings).first()
    assert tuple(resumed) == pytest.approx(tuple(expected))
    assert (
        completed_before.items()
        <= dict(list_completed_outputs(spark, output_dir)).items()
    )


def test_stage_older_than_its_input_is_rerun(spark, tmp_path):
    for stage, finished_at in zip(full_build.STAGES, [10, 50, 30, 60, 70, 80]):
        (tmp_path / stage).mkdir()
        (tmp_path / stage / "_SUCCESS").touch()
        os.utime(tmp_path / stage / "_SUCCESS", (finished_at, finished_at))
    assert full_build.pending_stages(spark, str(tmp_path)) == full_build.STAGES[2:]


def test_full_build_without_dated_matches_returns_counts_and_null_scores(
    spark, empty_dir, tmp_path
):
    (tmp_path / "a.csv").write_text("score\n6-0 6-0\n")
    summary_df = full_build.run_all_stages(spark, empty_dir, match_folder=str(tmp_path))
    assert summary_df.collect() == [(1, 0, 1, 0, 0, 0, 0, None, None)]


def test_full_build_on_empty_input_returns_zero_counts_and_null_scores(spark, tmp_path):
    data_dir = write_tables(
        tmp_path, match_files=[("a.csv", datetime(2026, 1, 1), "score\n")]
    )
    assert full_build.run_all_stages(spark, data_dir).collect() == [
        (0, 0, 0, 0, 0, 0, 0, None, None)
    ]
