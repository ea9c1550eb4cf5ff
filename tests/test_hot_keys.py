"""Skew tests: with a third of the rows on one key and broadcast joins and AQE off, each task gets under 10%."""

from collections import Counter
from datetime import timedelta

import pytest
from pyspark.sql.functions import col, floor, lit, spark_partition_id, when

from matchform.models.ratings import (
    monthly_elo_ratings,
    store_bucketed,
    with_next_ratings,
    with_ratings,
)
from matchform.operators.cities import with_city
from matchform.operators.features import home_ground
from matchform.operators.skew import (
    count_based_skew_join,
    salted_join,
    with_group_count_and_min,
)
from matchform.operators.training_set import mirror_pairs_by_name
from matchform.operators.weather import load_enriched_log
from matchform.sources.match_log import typed_matches
from matchform.sources.scratch import materialize
from matchform.streaming.streams import stream_player_form
from tests.tables import (
    BASE_DATE,
    RECEIVED_AT,
    assert_same_rows,
    run_reference_sql,
    assign_match_ids,
    make_match_record,
    write_tables,
)


@pytest.fixture
def session(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.adaptive.enabled", "false")
    session.conf.set("spark.sql.shuffle.partitions", "32")
    return session


@pytest.fixture(scope="module")
def hot_dir(tmp_path_factory):
    other_matches = [
        make_match_record(i % 50, f"P{i}", f"Q{i}", tourney_name=f"Town {i}")
        for i in range(1_200)
    ]
    return write_tables(
        tmp_path_factory.mktemp("hot"),
        match_log=assign_match_ids(
            [make_match_record(0, tourney_name="Alba Open")] * 600 + other_matches
        ),
        city_rules=[(1, "contains", "Alba", "Alba"), (2, "equals", "Town 1", "Cel")],
        host_countries=[("Alba", "XAA"), ("Town 2", "XBB")],
        city_stations=[("Alba", "01", "daily")],
        station_daily=[("01", BASE_DATE, 20.0, 31.0, 5.0, RECEIVED_AT)],
    )


def collect_and_check_skew(df, max_partition_fraction=0.1):
    """Collect `df` as an Arrow table, asserting each partition holds under `max_partition_fraction` of the rows."""
    table = df.withColumn("task", spark_partition_id()).toArrow()
    assert (
        max(Counter(table["task"].to_pylist()).values())
        < max_partition_fraction * table.num_rows
    )
    return table.drop_columns("task")


@pytest.mark.parametrize("hot_key", [0, None])
def test_salted_join_matches_plain_join(session, hot_key):
    df = session.range(6_000).withColumn(
        "key", when(col("id") % 3 == 0, hot_key).otherwise(col("id") % 900)
    )
    lookup_df = session.range(1_000).select(
        (col("id") % 800).alias("key"), col("id").alias("value")
    )
    joined = collect_and_check_skew(salted_join(df, lookup_df, ["key"], ["id"], "left"))
    assert_same_rows(joined, df.join(lookup_df, "key", "left").toArrow())


def test_group_count_and_min_match_window_aggregates(session):
    df = session.range(6_000).withColumn(
        "key", when(col("id") >= 4_000, -1).otherwise(floor(col("id") / 2))
    )
    totals = collect_and_check_skew(
        with_group_count_and_min(df, ["key"], ["id"], least=col("id"))
    ).sort_by("id")
    assert totals["group_rows"].to_pylist() == [2] * 4_000 + [2_000] * 2_000
    assert totals["group_least"].to_pylist() == [
        min(i // 2 * 2, 4_000) for i in range(6_000)
    ]


def test_weather_and_host_join_avoids_skew_on_hot_city(session, hot_dir):
    hosts_df = session.read.parquet(f"{hot_dir}/host_countries.parquet")
    enriched = collect_and_check_skew(load_enriched_log(session, hot_dir, hosts_df))
    expected = run_reference_sql("enrich_matches", hot_dir)
    assert_same_rows(enriched.select(expected.column_names), expected)
    assert Counter(enriched["tourney_ioc"].to_pylist()) == {
        "XAA": 600,
        "XBB": 1,
        None: 1_199,
    }


def test_salts_any_number_of_hot_date_keys(session, tmp_path):
    session.conf.set("spark.sql.shuffle.partitions", "400")
    readings = [
        ("01", BASE_DATE + timedelta(day), 20.0, float(day), 5.0, RECEIVED_AT)
        for day in range(120)
    ]
    match_log = assign_match_ids(make_match_record(i % 120) for i in range(12_000))
    data_dir = write_tables(
        tmp_path,
        match_log=match_log,
        station_daily=readings,
        city_stations=[("Alba", "01", "daily")],
    )
    rows = (
        load_enriched_log(session, data_dir)
        .select("max_temp", spark_partition_id())
        .collect()
    )
    partitions_per_day = Counter(max_temp for max_temp, _ in set(rows))
    assert (
        len(rows) == 12_000
        and sorted(partitions_per_day) == list(range(120))
        and min(partitions_per_day.values()) > 8
    )


def test_home_ground_avoids_skew_on_hot_city(session, hot_dir):
    assert_same_rows(
        collect_and_check_skew(home_ground(session, hot_dir)),
        run_reference_sql("home_ground", hot_dir),
    )


def test_city_rules_join_avoids_skew_on_hot_tournament_name(session, hot_dir):
    log_df, rules_df = (
        session.read.parquet(f"{hot_dir}/{name}.parquet")
        for name in ["match_log", "city_rules"]
    )
    expected = run_reference_sql("tournament_cities", hot_dir)
    assert_same_rows(
        collect_and_check_skew(with_city(log_df, rules_df, max_inline_rules=1)).select(
            expected.column_names
        ),
        expected,
    )


def test_mirror_pairs_avoid_skew_on_heavily_duplicated_match(session, hot_dir):
    sort_keys = [("winner_match_id", "ascending"), ("loser_match_id", "ascending")]
    pairs = collect_and_check_skew(mirror_pairs_by_name(session, hot_dir)).sort_by(
        sort_keys
    )
    assert pairs.num_rows == 600 * 600 + 1_200
    assert (
        pairs.columns
        == run_reference_sql("mirror_pairs_by_name", hot_dir).sort_by(sort_keys).columns
    )


def test_rating_lookup_avoids_skew_on_hot_player(session):
    one_way_df = session.range(1, 2_000).select(
        col("id").alias("player"), lit(0).cast("long").alias("opponent")
    )
    matchups_df = one_way_df.unionByName(one_way_df.toDF("opponent", "player"))
    ratings_df = session.range(1_000).select(
        col("id").alias("player"), col("id").cast("double").alias("rating")
    )
    rows = collect_and_check_skew(
        with_ratings(matchups_df, ratings_df, initial=1_000.0)
    ).to_pylist()
    assert len(rows) == 2 * 1_999
    for row in rows:
        assert (row["rating"], row["opponent_rating"]) == (
            min(row["player"], 1_000),
            min(row["opponent"], 1_000),
        )


def test_rating_iteration_scans_matchups_once_and_uses_bucketed_join(session, tmp_path):
    one_way_df = session.range(1, 2_000).select(
        col("id").alias("player"), lit(0).cast("long").alias("opponent")
    )
    bucketed_df = store_bucketed(
        one_way_df.unionByName(one_way_df.toDF("opponent", "player")),
        f"{tmp_path}/buckets",
    )
    players_df = bucketed_df.select(
        "player", "salts", col("player").cast("double").alias("next_rating")
    ).distinct()
    rated_df = with_next_ratings(bucketed_df, players_df.checkpoint())

    plan_above_scan, _ = (
        rated_df._jdf.queryExecution().executedPlan().toString().split("FileScan")
    )
    assert plan_above_scan.count("Exchange") == 0
    rows = collect_and_check_skew(rated_df).to_pylist()
    assert len(rows) == 2 * 1_999
    assert all(
        (row["rating"], row["opponent_rating"]) == (row["player"], row["opponent"])
        for row in rows
    )
    assert not session.catalog.listTables(pattern="meetings_*")


def test_form_and_ratings_are_unchanged_without_broadcast_joins(
    spark, session, hot_dir
):
    assert_same_rows(
        stream_player_form(session, hot_dir).toArrow(),
        run_reference_sql("stream_player_form", hot_dir),
    )
    assert_same_rows(
        monthly_elo_ratings(session, hot_dir).toArrow(),
        monthly_elo_ratings(spark, hot_dir).toArrow(),
    )


@pytest.mark.parametrize("how", ["inner", "left"])
def test_count_based_skew_join_matches_plain_join_without_shuffling_hot_key(spark, how):
    join_key = when(col("id") % 3 > 0, col("id") % 500).otherwise(7)
    df = spark.range(0, 3_000, numPartitions=6).withColumn("key", join_key)
    lookup_df = materialize(
        df.filter(col("key") < 400).groupBy("key").count(), "counts"
    )
    joined_df = count_based_skew_join(df, lookup_df, ["key"], col("count"), how)
    assert sorted(joined_df.collect()) == sorted(
        df.join(lookup_df, "key", how).collect()
    )
    assert (
        joined_df.filter(col("key") == 7)
        .select(spark_partition_id())
        .distinct()
        .count()
        == 6
    )
