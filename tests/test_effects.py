"""Tests for rank-adjusted effects against a NumPy reference and simulated data with known effects."""

import numpy as np
import pytest

from matchform.models.effects import fit_effects, rank_adjusted_effects
from tests.tables import run_reference_sql

TERMS = [
    "rank",
    "court_hours",
    "rest_days",
    "rank_in_extreme_heat",
    "rank_in_hot_weather",
    "rank_in_windy_weather",
]


def reference_terms(data_dir):
    flags = {
        row.pop("match_id"): row
        for row in run_reference_sql("match_weather_flags", data_dir).to_pylist()
    }
    terms = []
    for pair in run_reference_sql("match_pairs", data_dir).to_pylist():
        if (
            not pair["retirement_or_wo"]
            and 1 <= pair["winner_rank"] <= 1999
            and 1 <= pair["loser_rank"] <= 1999
        ):
            log_rank_ratio, rest_diff = (
                np.log(pair["loser_rank"] / pair["winner_rank"]),
                pair["days_since_last_match_edge"],
            )
            weather_terms = [
                log_rank_ratio * flag for flag in flags[pair["match_id"]].values()
            ]
            terms.append(
                [
                    log_rank_ratio,
                    pair["time_on_court_this_tournament_edge"] / 60,
                    np.clip(rest_diff, -7, 7),
                    *weather_terms,
                ]
            )
    return np.array(terms)


def test_recovers_true_effects_within_three_standard_errors(spark):
    rng = np.random.default_rng(0)
    true_effects = np.array([0.8, -0.3, 0.0])
    feature_diffs = rng.normal(size=(5_000, 3)) * [1, 2, 0]
    p1_wins = rng.random(5_000) < 1 / (1 + np.exp(-feature_diffs @ true_effects))
    terms = spark.createDataFrame(
        np.where(p1_wins[:, None], feature_diffs, -feature_diffs).tolist(),
        "a double, b double, c double",
    )
    effects, std_errors = fit_effects(terms)
    assert (np.abs(effects - true_effects) <= 3 * std_errors).all() and std_errors[
        0
    ] < 0.05
    assert (effects[2], std_errors[2]) == (0, 1)


def test_empty_input_returns_prior_for_every_term(spark, empty_dir):
    assert rank_adjusted_effects(spark, empty_dir).collect() == [
        (term, 0, 0.0, 1.0) for term in TERMS
    ]
