"""Tests for match parsing, date estimation, cleaning and row indexing against hand-computed results."""

import math
from datetime import date

import pytest
from pyspark.sql.functions import col, spark_partition_id, when

from matchform.operators.matches import (
    clean_matches,
    estimated_match_dates,
    score_breakdown,
)
from matchform.operators.ordering import with_global_row_index
from matchform.sources.match_log import (
    duplicate_match_audit,
    parse_matches,
    typed_matches,
)
from tests.tables import assign_match_ids, make_match_record, write_tables


def test_integer_parsing_truncates_toward_zero_and_nulls_invalid_values(
    spark, tmp_path
):
    valid_cases = {
        "95.7": 95,
        "-95.7": -95,
        " 32.0 ": 32,
        "007": 7,
        "+1e2": 100,
        ".9": 0,
        "5.": 5,
    }
    invalid_values = [
        "",
        "NaN",
        "Infinity",
        "1:42",
        "12T",
        "12d",
        "0x10",
        "1 2",
        "٣",
        "7\n",
        "2147483648",
        "1e999",
        None,
    ]
    cases = valid_cases | {"2147483647.9": 2**31 - 1} | dict.fromkeys(invalid_values)
    data_dir = write_tables(
        tmp_path,
        match_log=assign_match_ids(make_match_record(minutes=text) for text in cases),
    )
    assert [
        row.minutes for row in sorted(typed_matches(spark, data_dir).collect())
    ] == list(cases.values())


def test_invalid_yyyymmdd_dates_and_non_finite_ages_become_null(spark, tmp_path):
    start_dates = [
        "20240229",
        "20240108.0",
        "20230229",
        "20241301",
        "2024018",
        "202401080",
        "2024-01-08",
    ]
    match_log = assign_match_ids(
        make_match_record(
            tourney_date=start_date, winner_age=math.nan, loser_age=-math.inf
        )
        for start_date in start_dates
    )
    rows = sorted(
        typed_matches(spark, write_tables(tmp_path, match_log=match_log)).collect()
    )
    assert [row.clean_tourney_date for row in rows] == [
        date(2024, 2, 29),
        date(2024, 1, 8),
        *[None] * 5,
    ]
    assert {(row.winner_age, row.loser_age) for row in rows} == {(None, None)}


def test_parse_matches_is_idempotent(spark, messy_dir):
    typed_df = typed_matches(spark, messy_dir)
    assert sorted(parse_matches(typed_df).collect()) == sorted(typed_df.collect())


def test_parse_error_lists_missing_columns(spark, messy_dir):
    log_df = spark.read.parquet(f"{messy_dir}/match_log.parquet").drop(
        "score", "loser_ioc"
    )
    with pytest.raises(ValueError, match="score, loser_ioc"):
        parse_matches(log_df)


def test_estimates_match_date_from_round_draw_size_and_match_number(spark, tmp_path):
    cases = [
        ("20260105", "Q1", "32", "9", date(2026, 1, 5)),
        ("20240101", "Q1", "32", "9", date(2023, 12, 30)),
        ("20240101", "Q2", "32", "9", date(2023, 12, 31)),
        ("20240101", "Q3", "32", "9", date(2024, 1, 1)),
        ("20240101", "R128", "128", "64", date(2024, 1, 8)),
        ("20240101", "F", "128", "127", date(2024, 1, 14)),
        ("20240101", "F", "96", "95", date(2024, 1, 12)),
        ("20240101", "R32", "32", "270", date(2024, 1, 7)),
        ("20240101", "R32", None, "1", date(2024, 1, 7)),
        ("20240101", "R32", "32", None, date(2024, 1, 1)),
        ("20240101", "F", "1", "5", date(2024, 1, 1)),
        ("20240101", "F", "-2147483648", "5", date(2024, 1, 1)),
        ("20240101", "F", "2", "-2147483648", None),
        ("99991231", "F", "32", "31", None),
        (None, "F", "32", "31", None),
    ]
    match_log = assign_match_ids(
        make_match_record(
            tourney_date=start_date,
            round=round_name,
            draw_size=draw_size,
            match_num=match_num,
        )
        for start_date, round_name, draw_size, match_num, _ in cases
    )
    rows = sorted(
        estimated_match_dates(
            spark, write_tables(tmp_path, match_log=match_log)
        ).collect()
    )
    assert [row.estimated_match_date for row in rows] == [case[-1] for case in cases]


def test_score_breakdown_extracts_retirements_and_sets_dropped(spark, tmp_path):
    cases = {
        ("6-4 6-3", "3"): (False, False, 2, 0, 2),
        ("6-4 3-6 7-6(5)", None): (False, False, 3, 1, 2),
        ("6-4 3-6 [10-8]", "3"): (False, False, 3, 1, 2),
        ("6-4 3-6 6-3 4-6 6-2", "5"): (False, False, 5, 2, 3),
        ("6-3 2-1 RET", "5"): (False, True, 2, 0, 3),
        ("6–3 2–1 ret.", "3"): (False, False, 0, 0, 2),
        ("W/O", "3"): (True, True, 0, 0, 0),
        (None, "3"): (False, False, 0, 0, 2),
    }
    match_log = assign_match_ids(
        make_match_record(score=score, best_of=best_of) for score, best_of in cases
    )
    rows = sorted(
        score_breakdown(spark, write_tables(tmp_path, match_log=match_log)).collect()
    )
    assert [row[1:] for row in rows] == list(cases.values())


def test_cleaning_drops_only_team_events_and_undated_matches(spark, tmp_path):
    match_log = assign_match_ids(
        [
            make_match_record(tourney_name="DAVIS CUP R1"),
            make_match_record(tourney_date="TBD"),
            make_match_record(
                tourney_name=None,
                winner=None,
                winner_rank="NR",
                minutes=None,
                round="RR",
            ),
            make_match_record(round="F"),
        ]
    )
    cleaned_df = clean_matches(spark, write_tables(tmp_path, match_log=match_log))
    assert sorted(
        cleaned_df.select("match_id", "winner_rank", "minutes", "round_num").collect()
    ) == [
        (3, 2000, 0, 1),
        (4, 10, 90, 10),
    ]


def test_duplicate_audit_distinguishes_null_name_from_opponent_name(spark, tmp_path):
    match_log = assign_match_ids(
        [
            make_match_record(loser=None),
            make_match_record(winner=None, loser="Ana"),
            make_match_record(loser="Ana"),
            make_match_record(loser=None),
        ]
    )
    (duplicate,) = duplicate_match_audit(
        spark, write_tables(tmp_path, match_log=match_log)
    ).collect()
    assert (duplicate.copies, duplicate.versions, duplicate.winner_disputed) == (
        3,
        2,
        True,
    )


def test_global_row_index_is_exact_across_range_partitions_with_hot_key(spark):
    day = when(col("id") % 3 == 0, 5).otherwise(col("id") % 11)
    df = spark.range(3_000).withColumn("day", day).repartition(5)
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        indexed_rows = (
            with_global_row_index(df, ["day", "id"])
            .withColumn("task", spark_partition_id())
            .collect()
        )
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert [
        row.position for row in sorted(indexed_rows, key=lambda row: (row.day, row.id))
    ] == list(range(3_000))
    assert {row.row_count for row in indexed_rows} == {3_000}
    assert len({row.task for row in indexed_rows if row.day == 5}) > 2
