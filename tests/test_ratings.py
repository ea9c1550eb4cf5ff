"""Tests for the iteratively fitted models against pure Python reference implementations."""

import math
from collections import defaultdict

import pytest

from matchform.models.baselines import rank_only_model
from matchform.models.ratings import monthly_elo_ratings, player_strength_ratings
from tests.tables import (
    run_reference_sql,
    assign_match_ids,
    make_match_record,
    write_tables,
)


def logistic(value):
    return 1 / (1 + math.exp(-value))


def load_player_games(data_dir):
    """Yield (month, player, opponent, won) for both sides of each completed match between distinct named players."""
    for match in run_reference_sql("clean_matches", data_dir).to_pylist():
        winner = match["winner_name"]
        loser = match["loser_name"]
        month = match["estimated_match_date"].replace(day=1)
        if (
            None not in (winner, loser)
            and winner != loser
            and not match["retirement_or_wo"]
        ):
            yield month, winner, loser, 1
            yield month, loser, winner, 0


def assert_strengths_fit(spark, data_dir):
    rows_by_player = {
        row.player: row for row in player_strength_ratings(spark, data_dir).collect()
    }
    games_by_player = defaultdict(list)
    for _, player, opponent, won in load_player_games(data_dir):
        games_by_player[player].append(
            (
                won,
                logistic(
                    rows_by_player[player].rating - rows_by_player[opponent].rating
                ),
            )
        )
    assert rows_by_player.keys() == games_by_player.keys()
    for player, row in rows_by_player.items():
        outcomes, win_probabilities = zip(*games_by_player[player])
        assert (row.games, row.wins) == (len(outcomes), sum(outcomes))
        assert row.expected_wins == pytest.approx(
            sum(win_probabilities) + 2 * logistic(row.rating)
        )
        assert abs(row.expected_wins - (row.wins + 1)) <= 0.004 * (row.games + 2)


def test_strength_ratings_fit_observed_wins(spark, sample_dir, messy_dir, empty_dir):
    for data_dir in [sample_dir, messy_dir, empty_dir]:
        assert_strengths_fit(spark, data_dir)


def test_strength_ratings_converge_for_isolated_and_one_sided_matchups(spark, tmp_path):
    match_log = (
        [make_match_record(0, "A", "B")] * 300
        + [make_match_record(0, "B", "A")] * 100
        + [make_match_record(0, "C", "D")] * 500
    )
    match_log += [make_match_record(0, f"P{i}", f"P{i + 1}") for i in range(6)] * 5
    assert_strengths_fit(
        spark, write_tables(tmp_path, match_log=assign_match_ids(match_log))
    )


def test_monthly_elo_matches_reference_implementation(spark, messy_dir):
    games_by_month = defaultdict(lambda: defaultdict(list))
    for month, player, opponent, won in load_player_games(messy_dir):
        games_by_month[month][player].append((opponent, won))
    ratings = defaultdict(lambda: 1500.0)
    expected = {}
    for month in sorted(games_by_month):
        prev_ratings = ratings.copy()
        for player, games in games_by_month[month].items():
            wins = sum(won for _, won in games)
            expected_wins = sum(
                1 / (1 + 10 ** ((prev_ratings[other] - prev_ratings[player]) / 400))
                for other, _ in games
            )
            ratings[player] += min(32, 700 / len(games)) * (wins - expected_wins)
            expected[player, month] = pytest.approx(
                (len(games), wins, prev_ratings[player], ratings[player])
            )
    assert {
        row[:2]: row[2:] for row in monthly_elo_ratings(spark, messy_dir).collect()
    } == expected


def test_rank_slopes_maximise_penalised_likelihood(spark, messy_dir):
    splits = {
        row["match_id"]: row["split"]
        for row in run_reference_sql("chronological_split", messy_dir).to_pylist()
    }
    log_rank_ratios = defaultdict(list)
    for match in run_reference_sql("clean_matches", messy_dir).to_pylist():
        if (
            match["match_id"] in splits
            and match["surface"]
            and min(match["winner_rank"], match["loser_rank"]) > 0
        ):
            log_rank_ratio = math.log(match["loser_rank"] / match["winner_rank"])
            log_rank_ratios[match["surface"], splits[match["match_id"]]].append(
                log_rank_ratio
            )

    rows = rank_only_model(spark, messy_dir).collect()
    assert {row.surface for row in rows} == {
        surface for surface, split in log_rank_ratios if split == "train"
    }
    for row in rows:
        train, test = (
            log_rank_ratios[row.surface, "train"],
            log_rank_ratios[row.surface, "test"],
        )
        assert (row.train_rows, row.test_rows) == (len(train), len(test))
        assert sum(x * logistic(-row.slope * x) for x in train) == pytest.approx(
            row.slope, abs=1e-9
        )
        assert row.test_log_loss == pytest.approx(
            -sum(math.log(logistic(row.slope * x)) for x in test) / len(test)
        )


def test_empty_input_returns_no_ratings_or_slopes(spark, empty_dir):
    assert monthly_elo_ratings(spark, empty_dir).collect() == []
    assert rank_only_model(spark, empty_dir).collect() == []
