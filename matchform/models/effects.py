"""Rank-adjusted effects of court time, rest and weather on match outcomes, with standard errors.

The model is a logistic regression with a standard normal prior on every coefficient. It has no intercept, since
swapping the players must invert the odds. It is fitted on all matches by Newton's method. Each iteration runs one
aggregation that collects the objective, gradient and Hessian (a few dozen numbers) to the driver.
"""

import itertools
from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, exp, greatest, least, lit, log, log1p

from matchform.operators.features import add_career_form, add_tournament_load
from matchform.operators.history import with_history_features
from matchform.operators.matches import CLEAN_COLUMNS, UNRANKED, clean, to_timeline
from matchform.operators.training_set import compute_feature_diffs
from matchform.operators.weather import (
    WEATHER_FLAGS,
    load_enriched_log,
    with_weather_flags,
)
from matchform.sources.scratch import checkpointed, scratch_scoped, materialize

# Rest differences are clipped to this many days. Longer gaps reflect breaks and injuries, not better recovery.
MAX_REST_DIFFERENCE = 7

MAX_ITERATIONS = 200
# The fit has converged when the next step would change no coefficient by more than this fraction of its standard error.
TOLERANCE = 1e-9


def match_terms(enriched: DataFrame) -> DataFrame:
    """Build the regression terms from the winner's perspective for completed main-draw matches of ranked players."""
    matches = checkpointed(
        with_weather_flags(clean(enriched)).select(*CLEAN_COLUMNS, *WEATHER_FLAGS)
    )
    # Set the flags on the winner's row only, so the winner-minus-loser differences equal the original flags.
    winner_flags = {name: col(name) * col("match_won") for name in WEATHER_FLAGS}
    timeline = with_history_features(
        to_timeline(matches, WEATHER_FLAGS), [add_tournament_load, add_career_form]
    ).withColumns(winner_flags)
    feature_diffs = compute_feature_diffs(
        timeline,
        ["time_on_court_this_tournament", "days_since_last_match", *WEATHER_FLAGS],
    )

    is_ranked = col("winner_rank").between(1, UNRANKED - 1) & col("loser_rank").between(
        1, UNRANKED - 1
    )
    log_rank_ratio = log(col("loser_rank") / col("winner_rank"))
    rest_diff = col("days_since_last_match_edge")
    return feature_diffs.filter(is_ranked & ~col("retirement_or_wo")).select(
        log_rank_ratio.alias("rank"),
        (col("time_on_court_this_tournament_edge") / 60).alias("court_hours"),
        greatest(
            least(rest_diff, lit(MAX_REST_DIFFERENCE)), lit(-MAX_REST_DIFFERENCE)
        ).alias("rest_days"),
        *[
            (log_rank_ratio * col(f"{flag}_edge")).alias(
                flag.replace("is_", "rank_in_")
            )
            for flag in WEATHER_FLAGS
        ],
    )


def evaluate_objective(
    terms: DataFrame, coefs: Sequence[float]
) -> tuple[float, np.ndarray, np.ndarray]:
    """Return the penalised log likelihood of the observed outcomes, its gradient and its negative Hessian."""
    term_cols, coefs = [col(name) for name in terms.columns], np.array(coefs)
    log_odds = col("log_odds")
    p_win = col("won")
    p_loss = col("lost")
    scored = terms.withColumn(
        "log_odds", sum(term * coef for term, coef in zip(term_cols, coefs.tolist()))
    )
    probabilities = scored.withColumns(
        {"won": 1 / (1 + exp(-log_odds)), "lost": 1 / (1 + exp(log_odds))}
    )
    loss = greatest(-log_odds, lit(0.0)) + log1p(exp(-F.abs(log_odds)))
    gradient_aggs = [F.sum(term * p_loss) for term in term_cols]
    hessian_aggs = [
        F.sum(x_i * x_j * p_win * p_loss)
        for x_i, x_j in itertools.combinations_with_replacement(term_cols, 2)
    ]
    total_loss, *sums = (
        total or 0.0
        for total in probabilities.agg(
            F.sum(loss), *gradient_aggs, *hessian_aggs
        ).first()
    )

    upper_triangle = np.zeros((len(term_cols), len(term_cols)))
    upper_triangle[np.triu_indices(len(term_cols))] = sums[len(term_cols) :]
    neg_hessian = upper_triangle + np.triu(upper_triangle, 1).T + np.eye(len(term_cols))
    return (
        -total_loss - coefs @ coefs / 2,
        np.array(sums[: len(term_cols)]) - coefs,
        neg_hessian,
    )


def fit_effects(terms: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """Estimate the effect of each column of ``terms`` on the winner's log odds, and its standard error.

    ``terms`` is scanned once per iteration, so materialize it first. An all-zero column has effect 0 and error 1.
    """
    coefs = step = np.zeros(len(terms.columns))
    best_objective = -np.inf
    for _ in range(MAX_ITERATIONS):
        objective, gradient, neg_hessian = evaluate_objective(terms, coefs + step)
        # Backtrack if an outlier makes the step overshoot. The tolerance allows for rounding error near the optimum.
        if objective < best_objective - 1e-11 * abs(best_objective):
            step = step / 2
            continue
        coefs = coefs + step
        best_objective = objective
        covariance = np.linalg.inv(neg_hessian)
        step = covariance @ gradient
        std_errors = np.sqrt(np.diag(covariance))
        if (np.abs(step) <= TOLERANCE * std_errors).all():
            return coefs + step, std_errors
    raise RuntimeError(f"The effects did not settle in {MAX_ITERATIONS} passes")


@scratch_scoped
def rank_adjusted_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate how court time, rest, heat and wind affect match outcomes, controlling for rank.

    Returns one row per term. ``rank`` is the log rank ratio, ``court_hours`` the difference in hours played in this
    tournament, ``rest_days`` the difference in rest, and ``rank_in_...`` the interaction of rank with a weather flag.
    An effect more than two standard errors from 0 is unlikely to be due to chance.
    """
    terms = materialize(match_terms(load_enriched_log(spark, data_dir)), "match-terms")
    coefs, std_errors = fit_effects(terms)
    rows = zip(
        terms.columns,
        itertools.repeat(terms.count()),
        coefs.tolist(),
        std_errors.tolist(),
    )
    return spark.createDataFrame(
        list(rows), "term string, matches long, effect double, standard_error double"
    )
