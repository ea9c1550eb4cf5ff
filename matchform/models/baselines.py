"""Baselines for evaluating trained models: a coin flip, single win rates, form heuristics and a rank-only model."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    count_if,
    exp,
    greatest,
    inline,
    lit,
    log,
    log1p,
    struct,
    try_divide,
    when,
)

from matchform.functions.columns import mean_log_loss, upset_metrics
from matchform.operators.features import (
    add_head_to_head,
    add_opponent_hand_form,
    add_surface_form,
    add_tournament_form,
)
from matchform.operators.history import with_history_features
from matchform.operators.matches import (
    FIRST_MAIN_DRAW_ROUND,
    MATCH_ORDER,
    clean,
    to_timeline,
)
from matchform.operators.skew import salted_join
from matchform.operators.training_set import (
    compute_feature_diffs,
    with_train_test_split,
)
from matchform.sources.match_log import parse_matches
from matchform.sources.scratch import new_scratch_dir

MAX_NEWTON_STEPS = 100
GRADIENT_TOLERANCE = 1e-7


def baseline_forecast_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute accuracy and log loss per split for the coin-flip baseline and each single win rate baseline.

    The actual winner's predicted probability is 0.5 plus half the difference between the players' win rates. A
    prediction of exactly 0.5 counts as half correct.
    """
    match_log = spark.read.parquet(f"{data_dir}/match_log.parquet")
    win_rate_cols = ["surface_win_pct", "win_pct_against_opponent_hand", "h2h_win_pct"]
    feature_steps = [add_surface_form, add_opponent_hand_form, add_head_to_head]
    pairs = with_train_test_split(
        compute_feature_diffs(
            with_history_features(
                to_timeline(clean(parse_matches(match_log))), feature_steps
            ),
            win_rate_cols,
        )
    )

    forecasts = [
        lit(0.5).alias("coin"),
        *[(0.5 + col(f"{name}_edge") / 2).alias(name) for name in win_rate_cols],
    ]
    win_prob = col("chance")
    return (
        pairs.unpivot("split", forecasts, "forecaster", "chance")
        .groupBy("split", "forecaster")
        .agg(
            count("*").alias("pairs"),
            avg(
                when(win_prob > 0.5, 1.0).when(win_prob == 0.5, 0.5).otherwise(0.0)
            ).alias("accuracy"),
            mean_log_loss(win_prob).alias("log_loss"),
        )
    )


def baseline_upset_calls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate, on the test split, a heuristic that predicts an upset when the underdog leads in a given feature.

    Each of the three features is evaluated on all matches and on completed matches only.
    """
    match_log = spark.read.parquet(f"{data_dir}/match_log.parquet")
    feature_cols = ["surface_win_pct", "h2h_win_pct", "main_draw_wins_last_tournament"]
    feature_steps = [add_surface_form, add_head_to_head, add_tournament_form]
    pairs = with_train_test_split(
        compute_feature_diffs(
            with_history_features(
                to_timeline(clean(parse_matches(match_log))), feature_steps
            ),
            feature_cols,
        )
    )
    test_pairs = pairs.filter(
        (col("split") == "test") & (col("winner_rank") != col("loser_rank"))
    )

    underdog_won = col("winner_rank") > col("loser_rank")
    metrics = []
    for name in feature_cols:
        feature_diff = col(f"{name}_edge")
        underdog_leads = when(underdog_won, feature_diff > 0).otherwise(
            feature_diff < 0
        )
        for scope, in_scope in [
            ("all", lit(True)),
            ("completed", ~col("retirement_or_wo")),
        ]:
            key_cols = [lit(name).alias("feature"), lit(scope).alias("scope")]
            metrics.append(
                struct(
                    *key_cols, *upset_metrics(underdog_won, underdog_leads, in_scope)
                )
            )
    return test_pairs.agg(array(*metrics).alias("scores")).select(inline("scores"))


def rank_only_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a logistic regression per surface that predicts the winner from rank alone.

    The winner's log odds are ``slope * ln(loser_rank / winner_rank)``, with a unit ridge penalty on the slope. All
    surfaces are fitted at once by Newton's method, with one aggregation over the distinct rank ratios per iteration.
    The curvature is greatest at the initial slope of 0, so no step overshoots.
    """
    match_log = spark.read.parquet(f"{data_dir}/match_log.parquet")
    work_dir = new_scratch_dir(spark, "rank-only-model")
    main_draw = clean(parse_matches(match_log)).filter(
        col("round_num") >= FIRST_MAIN_DRAW_ROUND
    )
    (
        with_train_test_split(
            main_draw.select(*MATCH_ORDER, "surface", "winner_rank", "loser_rank")
        )
        .filter(
            col("surface").isNotNull()
            & (col("winner_rank") > 0)
            & (col("loser_rank") > 0)
        )
        .groupBy(
            "surface", log(col("loser_rank") / col("winner_rank")).alias("advantage")
        )
        .agg(
            count_if(col("split") == "train").alias("train"),
            count_if(col("split") == "test").alias("test"),
        )
        .write.parquet(f"{work_dir}/pairings")
    )
    pairings = spark.read.parquet(f"{work_dir}/pairings")

    log_rank_ratio = col("advantage")
    slope = col("slope")
    n_train = col("train")
    n_test = col("test")
    log_odds = slope * log_rank_ratio
    win_prob = 1 / (1 + exp(-log_odds))
    gradient = F.sum(n_train * log_rank_ratio * (1 - win_prob)) - slope
    curvature = (
        F.sum(n_train * log_rank_ratio * log_rank_ratio * win_prob * (1 - win_prob)) + 1
    )

    with_slopes = pairings.withColumn("slope", lit(0.0))
    for iteration in range(MAX_NEWTON_STEPS):
        newton_steps = with_slopes.groupBy("surface", "slope").agg(
            (gradient / curvature).alias("step")
        )
        newton_steps.withColumn("slope", slope + col("step")).write.parquet(
            f"{work_dir}/step-{iteration}"
        )
        slopes = spark.read.schema(newton_steps.schema).parquet(
            f"{work_dir}/step-{iteration}"
        )
        with_slopes = salted_join(
            pairings, slopes, ["surface"], spread_by=["advantage"]
        )
        if slopes.filter(F.abs("step") > GRADIENT_TOLERANCE).isEmpty():
            break
    else:
        raise RuntimeError(f"The slopes did not settle in {MAX_NEWTON_STEPS} steps")

    loss = greatest(-log_odds, lit(0.0)) + log1p(exp(-F.abs(log_odds)))
    fitted = with_slopes.groupBy("surface", "slope").agg(
        F.sum(n_train).alias("train_rows"),
        F.sum(n_test).alias("test_rows"),
        try_divide(F.sum(n_test * loss), F.sum(n_test)).alias("test_log_loss"),
    )
    return fitted.filter(col("train_rows") > 0).select(
        "surface", "train_rows", "test_rows", "slope", "test_log_loss"
    )
