"""End-to-end job tests on a small synthetic season, with all expected values calculated by hand.

Ana (right-handed, from XAA), Bo (left-handed, XBB) and Cy (right-handed, XBB) play seven matches:

    id  day  event  surface  round  winner  loser  ranks   score        minutes  weather
    1   0    T1     Clay     Q1     Ana     Bo     50 20   6-4 3-6 6-3  120      extreme heat, hot
    2   0    T1     Clay     QF     Ana     Cy     50 5    6-4 6-4      70       extreme heat, hot
    3   1    T1     Clay     SF     Bo      Ana    20 50   6-1 2-0 RET  40       hot, windy
    4   2    T1     Clay     F      Bo      Cy     20 5    6-4 6-4      90       extreme heat, windy
    5   10   T2     Hard     QF     Ana     Bo     40 20   6-4 6-4      80       indoors
    6   11   T2     Hard     SF     Cy      Ana    -  40   6-4 6-4      800      indoors
    7   20   T3     Hard     SF     Ana     Bo     30 20   6-4 6-4      60       unknown
"""

import csv
import math
from datetime import date, datetime, timedelta

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lead

from matchform.models import baselines
from matchform.operators import (
    cities,
    features,
    matches,
    reports,
    training_set,
    weather,
)
from matchform.sources.match_log import bad_value_audit, player_name_variants
from tests.tables import (
    BASE_DATE,
    RECEIVED_AT,
    assign_match_ids,
    make_match_record,
    write_tables,
)


def day(offset):
    return BASE_DATE + timedelta(days=offset)


@pytest.fixture(scope="module")
def season(tmp_path_factory):
    tournaments = {
        "T1": {"tourney_name": "Alba Open"},
        "T2": {"tourney_name": "Cel", "surface": "Hard", "indoor": "I"},
        "T3": {"tourney_name": "Aare Cup", "surface": "Hard"},
    }
    match_rows = [
        (0, "T1", "Q1", "Ana", "Bo", "50", "20", "6-4 3-6 6-3", "120"),
        (0, "T1", "QF", "Ana", "Cy", "50", "5", "6-4 6-4", "70"),
        (1, "T1", "SF", "Bo", "Ana", "20", "50", "6-1 2-0 RET", "40"),
        (2, "T1", "F", "Bo", "Cy", "20", "5", "6-4 6-4", "90"),
        (10, "T2", "QF", "Ana", "Bo", "40", "20", "6-4 6-4", "80"),
        (11, "T2", "SF", "Cy", "Ana", None, "40", "6-4 6-4", "800"),
        (20, "T3", "SF", "Ana", "Bo", "30", "20", "6-4 6-4", "60"),
    ]
    fields = [
        "tourney_id",
        "round",
        "winner",
        "loser",
        "winner_rank",
        "loser_rank",
        "score",
        "minutes",
    ]
    match_log = assign_match_ids(
        make_match_record(offset, **dict(zip(fields, row)), **tournaments[row[0]])
        for offset, *row in match_rows
    )
    players = {"Ana": ("R", "XAA"), "Bo": ("L", "XBB"), "Cy": ("R", "XBB")}
    for match in match_log:
        for side in ["winner", "loser"]:
            match[f"{side}_hand"], match[f"{side}_ioc"] = players[match[f"{side}_name"]]
    return write_tables(
        tmp_path_factory.mktemp("season"),
        match_log=match_log,
        city_rules=[
            (2, "contains", "Open", "Cel"),
            (1, "contains", "Alba", "Alba"),
            (3, "equals", "Aare", "Cel"),
        ],
        host_countries=[("Alba", "XAA"), ("Cel", "XBB")],
        city_stations=[("Alba", "01", "daily"), ("Cel", "H1", "hourly")],
        station_daily=[
            ("01", day(0), 26.0, 33.0, 5.0, RECEIVED_AT),
            ("01", day(1), 25.0, 29.0, 20.0, RECEIVED_AT),
            ("01", day(2), 18.0, 30.0, 41.0, RECEIVED_AT),
            ("H1", day(10), 1.0, 1.0, 1.0, RECEIVED_AT),
        ],
        station_hourly=[
            ("H1", datetime(2026, 1, 11, 0), 99.0, 99.0, datetime(2026, 1, 12)),
            ("H1", datetime(2026, 1, 11, 0), 10.0, None, RECEIVED_AT),
            ("H1", datetime(2026, 1, 11, 23), 14.0, 6.0, RECEIVED_AT),
        ],
        scheduled_matches=[
            {
                "fixture_id": 1,
                "match_date": day(11),
                "surface": "Clay",
                "p1_name": "Bo",
                "p2_name": "Ana",
            }
        ],
    )


def get_player_values(df, player, *columns):
    """Return one list of the player's values per column, ordered by match ID and wrapped in `pytest.approx`."""
    player_rows = (
        df.filter(col("player") == player)
        .orderBy("match_id")
        .select(*columns)
        .collect()
    )
    return [pytest.approx(list(values)) for values in zip(*player_rows)]


def test_opponent_hand_win_rate(spark, season):
    df = features.opponent_hand_win_rate(spark, season)
    assert get_player_values(df, "Ana", "win_pct_against_opponent_hand") == [
        [0.5, 0.5, 1, 0.5, 1, 2 / 3]
    ]


def test_head_to_head(spark, season):
    df = features.head_to_head_features(spark, season)
    assert get_player_values(
        df, "Ana", "h2h_wins", "h2h_total_matches", "h2h_win_pct"
    ) == [
        [0, 0, 1, 1, 1, 2],
        [0, 0, 1, 2, 1, 3],
        [0.5, 0.5, 1, 0.5, 1, 2 / 3],
    ]


def test_sets_dropped_and_best_win_reset_per_tournament(spark, season):
    df = features.tournament_load_features(spark, season)
    assert get_player_values(
        df, "Ana", "sets_dropped_this_tournament", "best_win_this_tournament"
    ) == [
        [0, 1, 1, 0, 0, 0],
        [2000, 20, 5, 2000, 20, 2000],
    ]


def test_weather_flags_and_win_rates(spark, season):
    flags = [
        row[1:] for row in sorted(weather.match_weather_flags(spark, season).collect())
    ]
    assert flags == [(1, 1, 0), (1, 1, 0), (0, 1, 1), (1, 0, 1), *[(0, 0, 0)] * 3]
    df = features.weather_win_rates(spark, season)
    assert get_player_values(
        df, "Bo", "extreme_heat_win_pct", "hot_weather_win_pct", "windy_weather_win_pct"
    ) == [
        [0.5, 0.5, 0, 1, 0.5],
        [0.5, 0, 0.5, 1, 0.5],
        [0.5, 0.5, 1, 0, 0],
    ]


def test_player_history_export_selects_champion(spark, season):
    history_df = features.player_history_export(spark, season)
    assert [(row.player, row.round_num) for row in history_df.collect()] == [
        ("Bo", round_num) for round_num in [1, 9, 11, 8, 9]
    ]
    assert get_player_values(
        history_df,
        "Bo",
        "time_on_court_last_match",
        "matches_on_surface_this_season",
        "is_home_ground",
    ) == [
        [0, 120, 40, 90, 80],
        [0, 1, 2, 0, 1],
        [0, 0, 0, 1, 0],
    ]


def test_scheduled_match_form_uses_only_prior_dates(spark, season):
    assert sorted(features.scheduled_match_form(spark, season).collect()) == [
        (1, 1, "Bo", 4, 1, 80, 2 / 3, 1, 3, 5),
        (1, 2, "Ana", 4, 1, 80, 2 / 3, 2, 3, 5),
    ]


def test_first_match_per_day_and_latest_matches(spark, season):
    first_match_df = matches.first_match_per_player_day(spark, season)
    assert get_player_values(first_match_df, "Ana", "match_id", "rows_that_day") == [
        [1, 3, 5, 6, 7],
        [2, 1, 1, 1, 1],
    ]
    latest_df = matches.latest_ten_matches(spark, season, matches=5)
    assert get_player_values(latest_df, "Ana", "match_id", "recency") == [
        [2, 3, 5, 6, 7],
        [5, 4, 3, 2, 1],
    ]


def test_city_weather_uses_configured_station_resolution(spark, season):
    assert weather.hourly_to_daily(spark, season).collect() == [
        ("H1", day(10), 2, 12.0, 14.0, 6.0)
    ]
    assert sorted(weather.build_city_weather(spark, season).collect())[2:] == [
        ("Alba", day(2), 18.0, 30.0, 41.0),
        ("Cel", day(10), 12.0, 14.0, 6.0),
    ]


def test_city_and_weather_audits(spark, season):
    assert cities.city_mapping_audit(spark, season).collect() == [
        ("Aare Cup", "Aare Cup", 1),
        ("Alba Open", "Alba", 4),
    ]
    assert weather.missing_weather_audit(spark, season).collect() == [
        ("Aare Cup", "Aare Cup", day(20), *[None] * 3)
    ]
    assert weather.weather_span_audit(spark, season).collect() == [
        (day(0), day(20), day(0), day(20), 5, 0, 0)
    ]
    null_counts = {
        row.column_name: row.null_count
        for row in weather.null_profile(spark, season).collect()
        if row.null_count
    }
    assert null_counts == {
        "winner_rank": 1,
        "average_temp": 3,
        "max_temp": 3,
        "wind_speed_kmh": 3,
    }
    preview = (
        weather.enriched_preview(spark, season)
        .select("match_id", "target_city", "max_temp")
        .collect()
    )
    assert preview == [
        (1, "Alba", 33),
        (2, "Alba", 33),
        (3, "Alba", 29),
        (4, "Alba", 30),
        (5, "Cel", None),
    ]


def test_city_and_weather_audits_sort_by_name_nulls_last(spark, tmp_path):
    names = ["b", None, "Z", "a", "Á"]
    data_dir = write_tables(
        tmp_path,
        match_log=assign_match_ids(
            make_match_record(tourney_name=name) for name in names
        ),
    )
    for audit in [cities.city_mapping_audit, weather.missing_weather_audit]:
        assert [row.tourney_name for row in audit(spark, data_dir).collect()] == [
            "Z",
            "a",
            "b",
            "Á",
            None,
        ]


def test_monthly_mean_imputation_error(spark, season):
    # Wind speeds of 5, 20 and 41 would be imputed as 30.5, 23 and 12.5.
    errors = {
        row[:2]: row[2:]
        for row in weather.weather_fallback_error(spark, season).collect()
    }
    assert errors["Alba", "wind_speed_kmh"] == (3, 19.0, 2, 1, 1)


def test_wind_outlier_and_uppercase_name_variant_are_reported(spark, tmp_path):
    wind_speeds = [10.0, 11.0, 12.0] * 4 + [120.0]
    data_dir = write_tables(
        tmp_path,
        match_log=assign_match_ids(
            [make_match_record(0), make_match_record(1), make_match_record(20, "ANA ")]
        ),
        city_stations=[("Alba", "01", "daily")],
        station_daily=[
            ("01", day(offset), None, None, speed, RECEIVED_AT)
            for offset, speed in enumerate(wind_speeds)
        ],
    )
    outliers_df = weather.weather_outlier_audit(spark, data_dir)
    assert outliers_df.collect() == [("Alba", day(12), "wind_speed_kmh", 120, 10, 12)]
    assert player_name_variants(spark, data_dir).collect() == [("ANA ", 1, "Ana", 2)]


def test_minutes_and_rank_audits(spark, season):
    assert matches.implausible_minutes_audit(spark, season).collect() == [
        (6, "T2", "6-4 6-4", 2, 800, 75.0)
    ]
    assert training_set.unranked_default_audit(spark, season).collect() == [
        (2026, 6, 1, 5, 4, 1)
    ]


def test_round_order_audit_reports_final_dated_before_semifinal(spark, tmp_path):
    rounds = [("SF", "29"), ("F", "1")]
    match_log = assign_match_ids(
        make_match_record(tourney_date="20240101", round=name, match_num=match_num)
        for name, match_num in rounds
    )
    violations = matches.round_order_audit(
        spark, write_tables(tmp_path, match_log=match_log)
    ).collect()
    assert violations == [("T1", 10, date(2024, 1, 7), date(2024, 1, 1), 1, 1)]


def test_date_estimate_error(spark, season):
    # Every match has match_num 1, so the estimate is the start date for the main draw and two days earlier for Q1.
    assert sorted(matches.date_estimate_error(spark, season).collect()) == [
        (32, 1, 1, 1, 0, 0, 2.0, 2),
        (32, 8, 2, 0, 2, 0, 0.0, 0),
        (32, 9, 3, 2, 1, 0, 2 / 3, 1),
        (32, 10, 1, 1, 0, 0, 2.0, 2),
    ]


def test_pairing_by_id_keeps_final_and_pairing_by_name_drops_it(spark, season):
    by_id = dict(
        training_set.match_pairs(spark, season)
        .select("match_id", "rank_edge")
        .collect()
    )
    by_name = dict(
        training_set.mirror_pairs_by_name(spark, season)
        .select("winner_match_id", "rank_edge")
        .collect()
    )
    assert by_id == {2: 45, 3: -30, 4: 15, 5: 20, 6: 1960, 7: 10}
    assert by_name == {2: 45, 3: -30, 5: 20, 6: -40, 7: 10}


def test_feature_file_without_ids_is_paired_regardless_of_column_order(spark, tmp_path):
    header = [
        "remark",
        *reversed([*training_set.NAME_PAIRING_COLUMNS, *training_set.MODEL_FEATURES]),
    ]
    match = {"estimated_match_date": "2026-01-01", "tourney_id": "", "round_num": "8"}
    winner = match | {
        "player": "Ana",
        "opponent": "Bo, Jr.",
        "match_won": "1",
        "rank": "NR",
        "age": "24.5",
    }
    loser = match | {
        "player": "Bo, Jr.",
        "opponent": "Ana",
        "match_won": "0",
        "rank": "20",
        "age": "20",
    }
    with open(tmp_path / "features.csv", "w", newline="") as file:
        writer = csv.DictWriter(file, header)
        writer.writeheader()
        writer.writerows(
            [
                winner,
                loser,
                loser,
                loser | {"opponent": "ANA"},
                winner | {"round_num": "3"},
            ]
        )

    pairs_df = training_set.pair_feature_file(
        spark, str(tmp_path / "features.csv"), str(tmp_path)
    )
    assert (
        pairs_df.collect()
        == [(day(0), None, 8, "Ana", "Bo, Jr.", -20.0, 4.5, *[0.0] * 22)] * 2
    )
    assert spark.read.parquet(f"{tmp_path}/pairing_report").collect() == [(5, 2)]
    with pytest.raises(ValueError, match="missing from the feature table: .*match_won"):
        training_set.pair_feature_table(pairs_df)


def test_upset_reports(spark, season):
    by_weather = {
        row[:2]: row[2:5] for row in reports.upsets_by_weather(spark, season).collect()
    }
    assert [by_weather["windy", state] for state in ["yes", "no", "unknown"]] == [
        (2, 1, 1),
        (1, 1, 0),
        (1, 1, 0),
    ]
    assert sorted(reports.upsets_by_rank_gap(spark, season).collect()) == [
        ("Clay", 10, 1, 1, 1.0),
        ("Clay", 25, 2, 1, 0.5),
        ("Hard", 10, 2, 2, 1.0),
        ("Hard", 500, 1, 1, 1.0),
    ]
    top_upsets_df = reports.biggest_upsets_per_season(spark, season).select(
        "surface", "place", "match_id", "rank_gap"
    )
    assert sorted(top_upsets_df.collect()) == [
        ("Clay", 1, 2, 45),
        ("Clay", 2, 4, 15),
        ("Hard", 1, 5, 20),
        ("Hard", 2, 7, 10),
    ]


def test_court_time_versus_rest(spark, season):
    # Before match 2, Ana had played two hours more than Cy, earlier on the same day.
    stats = {
        row[:2]: row[2:4]
        for row in reports.court_time_versus_rest(spark, season).collect()
    }
    assert (
        stats[2, "less"],
        stats[-2, "more"],
        sum(count for count, _ in stats.values()),
    ) == ((1, 1), (1, 0), 12)


def test_player_reports(spark, season):
    assert sorted(reports.player_season_summary(spark, season).collect()) == [
        ("Ana", 2026, 6, 4, 0, 1, 3, 1170, 30, 30),
        ("Bo", 2026, 5, 2, 1, 0, 3, 390, 20, 20),
        ("Cy", 2026, 3, 1, 0, 0, 2, 960, 5, 5),
    ]
    assert sorted(reports.rivalry_records(spark, season).collect()) == [
        ("Ana", "Bo", 4, 3, 1, day(0), day(20), "Ana"),
        ("Ana", "Cy", 2, 1, 1, day(0), day(11), "Cy"),
    ]
    assert sorted(reports.home_advantage_by_country(spark, season).collect()) == [
        ("XAA", 3, 2, 2, 1, 2 / 3, 0.5),
        ("XBB", 2, 1, 5, 2, 0.5, 0.4),
    ]
    assert ("Bo", "windy", 2, 2, 1, 0, 1.0, 0.0) in reports.player_weather_tolerance(
        spark, season
    ).collect()


def test_surface_reports(spark, season):
    assert sorted(reports.longest_surface_streaks(spark, season).collect())[:3] == [
        ("Ana", "Clay", 2, day(0), day(0), False),
        ("Ana", "Hard", 1, day(10), day(10), False),
        ("Bo", "Clay", 2, day(1), day(2), True),
    ]
    assert sorted(reports.player_surface_adaptability(spark, season).collect()) == [
        ("Ana", "Hard", 1, 1, 1, 1, 1.0, 1.0),
        ("Bo", "Hard", 1, 0, 1, 0, 0.0, 0.0),
        ("Cy", "Hard", 1, 1, 0, 0, 1.0, None),
    ]


def test_baseline_metrics_on_last_two_matches(spark, season):
    # Cy trailed Ana 0-1 and won (predicted probability 0). Ana led Bo 2-1 and won (predicted probability 2/3).
    metrics = {
        row[:2]: row[2:]
        for row in baselines.baseline_forecast_metrics(spark, season).collect()
    }
    assert metrics["train", "coin"] == pytest.approx((4, 0.5, math.log(2)))
    assert metrics["test", "h2h_win_pct"] == pytest.approx(
        (2, 0.5, -math.log(1e-15 * 2 / 3) / 2)
    )
    upset_metrics = {
        row[:2]: row[2:]
        for row in baselines.baseline_upset_calls(spark, season).collect()
    }
    assert upset_metrics["h2h_win_pct", "all"] == (2, 2, 1, 1, 1, 0, 1.0, 1.0, 0.5)


def test_leakage_audit_detects_injected_leakage(spark, season):
    def add_leaky_features(df):
        player_window = Window.partitionBy("player")
        next_minutes = lead("minutes").over(player_window.orderBy("match_id"))
        return df.withColumns(
            {
                "h2h_wins": F.sum("match_won").over(player_window),
                "time_on_court_last_match": next_minutes,
            }
        )

    # The cutoff is day 10. Ana (four rows up to the cutoff) and Cy (two) both win after it; all three play after it.
    audit_rows = training_set.feature_leakage_audit(
        spark, season, [*features.RESULT_FEATURE_STEPS, add_leaky_features]
    ).collect()
    assert {
        row.feature: row.rows_differing for row in audit_rows if row.rows_differing
    } == {
        "h2h_wins": 6,
        "time_on_court_last_match": 3,
    }


def test_bad_values_and_frequent_names(spark, tmp_path):
    invalid_records = [
        make_match_record(minutes="n/a", winner_rank=None),
        make_match_record(minutes="n/a", tourney_date="20260231"),
        make_match_record(best_of=""),
    ]
    valid_records = [
        make_match_record(winner=f"Player {i}", loser=None, minutes="95.7")
        for i in range(1_497)
    ]
    data_dir = write_tables(
        tmp_path, match_log=assign_match_ids([*valid_records, *invalid_records])
    )
    assert sorted(bad_value_audit(spark, data_dir).collect()) == [
        ("best_of", "", 1, 1_500),
        ("minutes", "n/a", 2, 1_498),
        ("tourney_date", "20260231", 1, 1_499),
    ]
    # Three rows are 0.2% of the log, and one is under 0.1%.
    assert sorted(reports.approx_frequent_names(spark, data_dir).collect()) == [
        ("loser_name", "Bo", 3, 1_500),
        ("tourney_name", "Alba", 1_500, 1_500),
        ("winner_name", "Ana", 3, 1_500),
    ]


def test_lookup_gap_and_weather_source_audits(spark, tmp_path):
    data_dir = write_tables(
        tmp_path,
        match_log=assign_match_ids(
            [
                make_match_record(0),
                make_match_record(1),
                make_match_record(1, indoor="I"),
                make_match_record(1, tourney_name="Cel"),
            ]
        ),
        city_stations=[("Alba", "01", "daily"), ("Unused", "02", "daily")],
        host_countries=[("Alba", "XAA"), ("Cel", "XBB")],
        station_daily=[
            ("01", day(0), 20.0, None, 5.0, RECEIVED_AT),
            ("01", day(1), None, None, 7.0, RECEIVED_AT),
        ],
    )
    gaps = cities.lookup_gap_audit(spark, data_dir).collect()
    assert sorted(gaps) == [("Cel", 1, 1, False, True), ("Unused", 0, 0, True, False)]
    assert sorted(weather.weather_source_audit(spark, data_dir).collect()) == [
        ("Alba", "average_temp", 2, 1, 1, 0),
        ("Alba", "max_temp", 2, 0, 0, 2),
        ("Alba", "wind_speed_kmh", 2, 2, 0, 0),
        *[("Cel", measure, 1, 0, 0, 1) for measure in weather.MEASURES],
    ]


def test_pairing_audit_counts_name_join_fanout_and_dropped_pairs(spark, tmp_path):
    match_log = [
        make_match_record(),
        make_match_record(),
        make_match_record(0, "Cy", "Di"),
        make_match_record(1, round="F"),
        make_match_record(round="Q1"),
    ]
    audit_df = training_set.pairing_fanout_audit(
        spark, write_tables(tmp_path, match_log=assign_match_ids(match_log))
    )
    assert audit_df.collect() == [(2026, 4, 1, 3 * 3, 2 * 2 + 1)]


def test_rank_feature_drift(spark, season):
    # The train split is matches 2-5 (rank edges 45, -30, 15 and 20). The test split is matches 6-7 (1960 and 10).
    drift_df = (
        training_set.feature_drift_report(spark, season)
        .filter(col("feature") == "rank")
        .drop("feature")
    )
    assert sorted(drift_df.collect()) == [
        ("test", 2, 2, 0, 0, 985.0, 1960.0),
        ("train", 4, 3, 0, 1, 27.5, 45.0),
    ]
