"""Tests for the physical plan properties that the jobs rely on to scale."""

import re
from collections import Counter

import pytest
from pyspark.sql.functions import col, lit, spark_partition_id, when

from matchform.operators import (
    cities,
    features,
    matches,
    reports,
    training_set,
    weather,
)


def capture_query_plan(df, capsys):
    df.explain("formatted")
    return capsys.readouterr().out


@pytest.mark.parametrize(
    "job",
    [
        cities.city_rule_suggestions,
        weather.enrich_matches,
        weather.weather_gap_runs,
        features.scheduled_match_form,
        training_set.mirror_pairs_by_name,
        training_set.chronological_split,
    ],
)
def test_plan_has_no_cross_join_python_udf_or_single_partition_window(
    spark, sample_dir, capsys, job
):
    plan = capture_query_plan(job(spark, sample_dir), capsys).partition(
        "===== Subqueries"
    )[0]
    assert not re.search(
        "CartesianProduct|NestedLoopJoin|EvalPython|SinglePartition", plan
    )


def test_all_history_features_share_one_shuffle(spark, sample_dir, capsys):
    plan = capture_query_plan(features.player_features(spark, sample_dir), capsys)
    assert len(re.findall(r"^\(\d+\) Exchange", plan, re.MULTILINE)) == 1


def test_report_prunes_columns_and_parses_each_numeric_column_once(
    spark, sample_dir, capsys
):
    plan = capture_query_plan(reports.upsets_by_rank_gap(spark, sample_dir), capsys)
    (read_schema,) = re.findall("ReadSchema: (.*)", plan)
    assert not re.search("notes|score|minutes|winner_name", read_schema)
    for column in ["tourney_date", "draw_size", "match_num"]:
        assert plan.count(f"RLIKE({column}#") == 1


def test_match_date_range_is_pushed_down_to_both_weather_scans(
    spark, sample_dir, capsys
):
    plan = capture_query_plan(
        weather.monthly_weather_baselines(spark, sample_dir), capsys
    )
    assert len(re.findall(r"PushedFilters: .*GreaterThanOrEqual\(time", plan)) == 2


def test_unmapped_stations_are_filtered_before_first_shuffle(spark, sample_dir, capsys):
    plan_tree = capture_query_plan(
        weather.city_weather(spark, sample_dir), capsys
    ).partition("\n\n")[0]
    assert (
        len(
            re.findall(
                r"Exchange \(\d+\)\n.*Aggregate.*\n(?:.*Sort.*\n)?.*BroadcastHashJoin LeftSemi",
                plan_tree,
            )
        )
        == 2
    )


def test_enrichment_plan_scans_match_log_once_without_shuffle(
    spark, sample_dir, capsys
):
    plan = capture_query_plan(weather.enrich_matches(spark, sample_dir), capsys)
    assert plan.count("match_log.parquet") == 1 and not re.search(
        r"^\(\d+\) Exchange", plan, re.MULTILINE
    )


def test_enriched_preview_does_not_rescan_match_log(spark, sample_dir, capsys):
    assert "match_log.parquet" not in capture_query_plan(
        weather.enriched_preview(spark, sample_dir), capsys
    )


@pytest.mark.parametrize(
    "job", [matches.latest_ten_matches, reports.biggest_upsets_per_season]
)
def test_top_n_per_group_limit_is_applied_before_shuffle(
    spark, sample_dir, capsys, job
):
    assert re.search(
        r"row_number\(\), 10, Partial",
        capture_query_plan(job(spark, sample_dir), capsys),
    )


@pytest.mark.parametrize(("hot_city", "indoor"), [("0", "O"), ("0", "I"), (None, "O")])
def test_weather_join_without_broadcast_avoids_skew_on_hot_key(spark, hot_city, indoor):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.adaptive.enabled", "false")
    session.conf.set("spark.sql.shuffle.partitions", "32")
    is_hot_key = col("id") % 3 == 0
    match_date = lit("2026-01-01").cast("date")
    matches_df = session.range(30_000).select(
        col("id").alias("match_id"),
        when(is_hot_key, lit(hot_city))
        .otherwise((col("id") % 1_000).cast("string"))
        .alias("target_city"),
        match_date.alias("estimated_match_date"),
        when(is_hot_key, indoor).otherwise("O").alias("indoor"),
    )
    weather_df = session.range(1_000).select(
        col("id").cast("string").alias("target_city"),
        match_date.alias("weather_date"),
        *[col("id").cast("double").alias(name) for name in weather.MEASURES],
    )
    rows = (
        weather.with_weather(matches_df, weather_df)
        .withColumn("task", spark_partition_id())
        .collect()
    )

    assert sorted(row.match_id for row in rows) == list(range(30_000))
    for row in rows:
        assert row.max_temp == (
            float(row.target_city) if row.target_city and row.indoor == "O" else None
        )
    assert max(Counter(row.task for row in rows).values()) < len(rows) / 10
