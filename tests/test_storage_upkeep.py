"""Tests for row deletion, storage cleanup, and keeping update cost proportional to batch size."""

import os
import time
from datetime import timedelta
from pathlib import Path

import pytest
from pyspark.sql.functions import col, lit

from matchform.operators.weather import CITY_WEATHER_SCHEMA, ENRICHED_COLUMNS, MEASURES
from matchform.plans import live_view
from matchform.sources import scratch, storage
from matchform.sources.match_log import duplicate_match_audit
from matchform.sources.scratch import (
    checkpointed,
    new_output_dir,
    release_scratch,
    scratch_scope,
    materialize,
)
from matchform.sources.storage import KeyedTable
from matchform.streaming.streams import stream_player_form, stream_weekly_upsets
from tests.tables import (
    assert_same_rows,
    run_reference_sql,
    make_edge_case_tables,
    assign_match_ids,
    make_match_record,
    write_tables,
)


def get_file_mtimes(directory):
    """Map each file under `directory`, recursively, to its modification time in nanoseconds."""
    return {
        path: path.stat().st_mtime_ns
        for path in Path(directory).rglob("*")
        if path.is_file()
    }


@pytest.fixture
def new_scratch_files(spark):
    """Return a callable that lists files added to the checkpoint directory since the test started."""
    checkpoint_dir = spark.conf.get("spark.checkpoint.dir")
    mtimes_before = get_file_mtimes(checkpoint_dir)
    return lambda: get_file_mtimes(checkpoint_dir).keys() - mtimes_before.keys()


def test_scratch_scope_removes_only_its_own_temp_files(
    spark, new_scratch_files, tmp_path
):
    outer_df = materialize(spark.range(3), "earlier")
    with pytest.raises(ZeroDivisionError), scratch_scope(spark):
        output_dir = new_output_dir(spark, "output")
        spark.range(3).write.parquet(output_dir)
        output_files = new_scratch_files()
        assert (
            checkpointed(materialize(outer_df, "inner")).count() == 3
            and new_scratch_files() > output_files
        )
        for path in [output_dir, str(tmp_path)]:
            with pytest.raises(ValueError, match="not made in the current"):
                release_scratch(spark, path)
        raise ZeroDivisionError
    assert new_scratch_files() == output_files and outer_df.count() == 3


def test_deleted_keys_are_absent_until_reinserted(spark, tmp_path):
    def make_df(**values):
        pairs = [
            (None if key == "null" else key, value) for key, value in values.items()
        ]
        return spark.createDataFrame(pairs, "key string, value int")

    table = KeyedTable(
        spark,
        str(tmp_path),
        ["key"],
        make_df().schema,
        bucket_by=["key"],
        compact_after=3,
    )
    table.upsert(make_df(a=1, b=2, null=3))
    table.delete(make_df(null=0, unknown=0))
    assert sorted(table.read().collect()) == [("a", 1), ("b", 2)]
    table.upsert(make_df(c=4), deletions=make_df(a=0))
    assert table.read_matching(make_df(a=0, c=0, null=0)).collect() == [("c", 4)]
    table.upsert(make_df(a=5))
    assert table.vacuum() == [] and [path.name for path in tmp_path.iterdir()] == [
        "0000000003-snapshot"
    ]
    assert sorted(table.read().collect()) == [("a", 5), ("b", 2), ("c", 4)]


def test_vacuum_retains_and_reports_versions_from_previous_runs(spark, tmp_path):
    KeyedTable(spark, str(tmp_path), ["id"]).upsert(spark.range(4))
    table = KeyedTable(spark, str(tmp_path), ["id"])
    table.delete(spark.range(2))
    table.compact()
    assert table.vacuum() == [f"{tmp_path}/0000000000-snapshot"]
    assert sorted(path.name for path in tmp_path.iterdir()) == [
        "0000000000-snapshot",
        "0000000001-snapshot",
    ]
    assert sorted(row.id for row in table.read().collect()) == [2, 3]


def test_small_batch_lookup_prunes_buckets_of_large_table(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(storage, "ROWS_PER_BUCKET", 100)
    initial_df = spark.range(12_000).withColumn("value", lit("old"))
    table = KeyedTable(
        spark, str(tmp_path), ["id"], initial_df.schema, bucket_by=["id"]
    )
    table.upsert(initial_df)
    table.upsert(spark.range(300).withColumn("value", lit("new")))
    assert [
        len(list(version_dir.glob("part=*")))
        for version_dir in sorted(tmp_path.iterdir())
    ] == [128, 4]

    batch_df = spark.range(295, 305)
    snapshot_row_count = table.read(near=batch_df).filter(col("id") >= 300).count()
    assert snapshot_row_count < 12_000 / 10
    assert [row.value for row in sorted(table.read_matching(batch_df).collect())] == [
        "new"
    ] * 5 + ["old"] * 5


def test_state_retains_only_active_win_streaks(spark, tmp_path, new_scratch_files):
    match_log = assign_match_ids(
        [
            *(make_match_record(day, "Ana", "Bo") for day in [1, 2, 4]),
            make_match_record(3, "Cy", "Ana"),
            make_match_record(5, "Bo", "Cy"),
        ]
    )
    for batch_id, batch in enumerate([match_log[:3], match_log[3:4], match_log[4:]]):
        stream_player_form(
            spark,
            write_tables(tmp_path / "in", batch_id, match_log=batch),
            str(tmp_path),
        )
    wins_df = KeyedTable(spark, f"{tmp_path}/streak_wins", ["player", "place"]).read()
    assert sorted(wins_df.select("player", "place.match_id").collect()) == [
        ("Ana", 3),
        ("Bo", 5),
    ]
    assert not new_scratch_files()


def test_live_view_reflects_match_and_weather_updates(
    spark, messy_dir, tmp_path, new_scratch_files
):
    tables = make_edge_case_tables()
    output_dir = str(tmp_path / "out")
    readings = {name: tables[name] for name in ["station_daily", "station_hourly"]}
    cutoff = max(row[-1] for rows in readings.values() for row in rows) - timedelta(
        days=400
    )
    initial_readings = {
        name: [row for row in rows if row[-1] < cutoff]
        for name, rows in readings.items()
    }
    expected_before = run_reference_sql(
        "enrich_matches", write_tables(tmp_path / "early", **tables | initial_readings)
    )
    expected_after = run_reference_sql("enrich_matches", messy_dir)

    changes_df = live_view.live_enriched_view(
        spark, messy_dir, output_dir, "followed", new_days=400
    )
    columns = ["match_id", "target_city", "estimated_match_date", *MEASURES]
    assert_same_rows(
        changes_df.select(columns).toArrow(), expected_after.select(columns)
    )
    before_df = changes_df.select(
        "match_id", *[col(f"{name}_before").alias(name) for name in MEASURES]
    )
    assert_same_rows(before_df.toArrow(), expected_before.select(before_df.columns))
    assert all(row.changed == (row[3:6] != row[6:9]) for row in changes_df.collect())
    assert changes_df.filter("changed").count() > 0 and not new_scratch_files()
    assert_same_rows(
        spark.table("followed").select(ENRICHED_COLUMNS).toArrow(), expected_after
    )

    mtimes_before = get_file_mtimes(output_dir)
    live_view.update_weather(
        spark.createDataFrame([], CITY_WEATHER_SCHEMA), "followed_weather"
    )
    assert spark.table("followed").dropna(how="all", subset=MEASURES).count() == 0
    assert (
        get_file_mtimes(f"{output_dir}/followed_matches").items()
        <= mtimes_before.items()
    )
    spark.sql(
        "INSERT INTO followed_matches (match_id, tourney_name) VALUES (0, 'Alba Open')"
    )
    assert spark.table("followed").filter("match_id = 0").select(
        "target_city"
    ).collect() == [("Alba",)]

    live_view.live_enriched_view(spark, messy_dir, output_dir, "followed", new_days=400)
    assert len(get_file_mtimes(output_dir)) == len(mtimes_before)


@pytest.mark.parametrize("job", [live_view.live_enriched_view])
def test_empty_input_returns_no_rows(spark, empty_dir, job):
    assert job(spark, empty_dir).collect() == []


def test_materialize_with_shuffle_cleanup_removes_shuffle_files(spark):
    def list_block_manager_files():
        disk_manager = (
            spark._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager()
        )
        return {
            name
            for local_dir in disk_manager.localDirsString()
            for _, _, names in os.walk(local_dir)
            for name in names
        }

    files_before = list_block_manager_files()
    original_setting = spark.conf.get(scratch.SHUFFLE_CLEANUP_CONF)
    materialized_df = scratch.materialize_with_shuffle_cleanup(
        spark.range(1_000).repartition(4), "numbers"
    )
    # Poll because executors delete shuffle files asynchronously.
    deadline = time.monotonic() + 20
    while (
        remaining_files := [
            name
            for name in list_block_manager_files() - files_before
            if "shuffle" in name
        ]
    ) and time.monotonic() < deadline:
        time.sleep(0.1)
    assert (
        not remaining_files
        and spark.conf.get(scratch.SHUFFLE_CLEANUP_CONF) == original_setting
    )
    assert sorted(row.id for row in materialized_df.collect()) == list(range(1_000))
