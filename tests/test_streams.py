"""Tests that streaming output matches the batch result regardless of arrival order, batch boundaries and restarts."""

import random
import shutil

import pytest

from matchform.streaming import streams
from tests.tables import (
    assert_same_rows,
    run_reference_sql,
    make_edge_case_tables,
    assign_match_ids,
    make_match_record,
    write_tables,
)

SOURCES = {
    "stream_match_files": "match_files",
    "stream_enrich_matches": "match_log",
    "stream_hourly_to_daily": "station_hourly",
    "stream_latest_match_versions": "match_log",
    "stream_weekly_upsets": "match_log",
    "stream_player_form": "match_log",
}


def delete_last_commit(output_dir):
    """Delete the latest checkpoint commit to force a replay, as after a crash between batch write and commit."""
    (commits_dir,) = output_dir.glob("checkpoints/*/commits")
    last_commit = max(commits_dir.glob("[0-9]*"), key=lambda path: int(path.name))
    last_commit.unlink()
    last_commit.with_name(f".{last_commit.name}.crc").unlink(missing_ok=True)


@pytest.mark.parametrize("name", SOURCES)
def test_out_of_order_input_with_replay_matches_batch_result(
    spark, messy_dir, tmp_path, name
):
    job = getattr(streams, name)
    source = SOURCES[name]
    tables = make_edge_case_tables()
    rows = random.Random(1).sample(tables[source], len(tables[source]))
    data_dir = tmp_path / "in"
    output_dir = tmp_path / "out"

    write_tables(data_dir, 0, **tables | {source: rows[0::3]})
    write_tables(data_dir, 1, **{source: rows[1::3]})
    job(spark, str(data_dir), str(output_dir), files_per_batch=1)
    delete_last_commit(output_dir)

    write_tables(data_dir, 2, **{source: rows[2::3]})
    result_df = job(spark, str(data_dir), str(output_dir), files_per_batch=1)
    assert_same_rows(result_df.toArrow(), run_reference_sql(name, messy_dir))


@pytest.mark.parametrize("name", SOURCES)
def test_output_is_empty_before_first_file_arrives(spark, empty_dir, tmp_path, name):
    shutil.copytree(
        empty_dir,
        tmp_path / "in",
        ignore=shutil.ignore_patterns(f"{SOURCES[name]}.parquet"),
    )
    (tmp_path / "in" / f"{SOURCES[name]}.parquet").mkdir()
    assert_same_rows(
        getattr(streams, name)(spark, str(tmp_path / "in")).toArrow(),
        run_reference_sql(name, empty_dir),
    )


def test_batch_without_success_marker_is_ignored(spark, tmp_path):
    data_dir = write_tables(
        tmp_path / "in", match_log=assign_match_ids([make_match_record()])
    )
    table_dir = tmp_path / "match_weather"
    streams.stream_enrich_matches(spark, data_dir, str(tmp_path))
    shutil.copytree(
        table_dir / "batch=0",
        table_dir / "batch=1",
        ignore=shutil.ignore_patterns("*_SUCCESS*"),
    )
    assert streams.stream_enrich_matches(spark, data_dir, str(tmp_path)).count() == 1


def test_match_versions_stream_uses_rocksdb_state_store(spark, messy_dir, tmp_path):
    match_log = make_edge_case_tables()["match_log"]
    for part in range(2):
        data_dir = write_tables(tmp_path / "in", part, match_log=match_log[part::2])
        versions_df = streams.stream_latest_match_versions(
            spark, data_dir, str(tmp_path / "out")
        )
    assert_same_rows(
        versions_df.toArrow(),
        run_reference_sql("stream_latest_match_versions", messy_dir),
    )
    assert (
        streams.ROCKSDB_STATE_STORE
        in (tmp_path / "out/checkpoints/match_versions/offsets/0").read_text()
    )
    assert spark.conf.get(streams.STATE_STORE_CONF, None) is None


def test_late_arriving_loss_resets_win_streak_in_event_time_order(spark, tmp_path):
    four_wins = [make_match_record(day, "Ana", "Bo") for day in [1, 2, 4, 5]]
    match_log = assign_match_ids(
        [
            *four_wins,
            make_match_record(3, "Cy", "Ana"),
            make_match_record(0, "Ana", "Cy"),
        ]
    )
    streaks = []
    for part, batch in enumerate([match_log[:4], match_log[4:5], match_log[5:]]):
        data_dir = write_tables(tmp_path / "in", part, match_log=batch)
        form_rows = streams.stream_player_form(
            spark, data_dir, str(tmp_path / "out")
        ).collect()
        streaks += [
            (row.matches, row.win_streak) for row in form_rows if row.player == "Ana"
        ]
    assert streaks == [(4, 4), (5, 2), (6, 2)]
