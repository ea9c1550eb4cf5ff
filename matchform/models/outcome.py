"""Training, evaluation and fixture scoring for the gradient-boosted match outcome model.

The model's only inputs are the 24 feature differences between the two players. It is fitted with MLlib on the oldest
80% of the main-draw matches and tested on the rest. An empty training set yields no model and no predictions.

``store_training_reports`` saves the training set and model of a run. Pass that run's directory as ``run_dir`` to the
other jobs to reuse them instead of rebuilding the features and refitting the same model.
"""

import logging
import math
from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, replace
from itertools import pairwise

from pyspark import inheritable_thread_target
from pyspark.ml import PipelineModel
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    avg,
    broadcast,
    col,
    concat_ws,
    count_if,
    desc,
    exp,
    explode,
    floor,
    inline,
    isnan,
    least,
    lit,
    map_from_arrays,
    posexplode,
    raise_error,
    row_number,
    struct,
    try_divide,
    try_mod,
    when,
)

from matchform.functions.columns import mean_log_loss, upset_metrics
from matchform.operators.cities import with_city
from matchform.operators.features import (
    ROW_KEY,
    VENUE_COLUMNS,
    count_missing_ranks,
    player_features,
    to_fixture_timeline,
    with_features,
)
from matchform.operators.matches import CLEAN_COLUMNS, clean, to_timeline
from matchform.operators.ordering import with_global_row_index
from matchform.operators.training_set import (
    FILL_VALUES,
    MODEL_FEATURES,
    MODEL_INPUTS,
    SEED,
    TRAIN_PERCENT,
    build_training_set,
    to_training_set,
)
from matchform.operators.weather import (
    city_weather,
    coverage_by_city,
    enrich_match_records,
    tournament_days,
    tournament_date_range,
    with_weather,
    with_weather_flags,
)
from matchform.sources.match_log import parse_matches
from matchform.sources.scratch import (
    checkpointed,
    scratch_scoped,
    new_output_dir,
    scratch_scope,
)

logger = logging.getLogger(__name__)

# Every level of every tree is a two-stage Spark job, so each task is launched over a thousand times per fit. The task
# count only exceeds PREFERRED_TASKS when partitions would otherwise exceed MAX_ROWS_PER_TASK.
MIN_ROWS_PER_TASK = 20_000
MAX_ROWS_PER_TASK = 500_000
PREFERRED_TASKS = 12

# A fit leaves the executors idle between its many short jobs, so independent fits run concurrently. Each fit
# caches all its rows and scans them for every level of every tree, so large fits run sequentially instead.
MAX_PARALLEL_FITS = 4
CACHED_ROWS_PER_CORE = 1_000_000

# The feature response (partial dependence) job scores each match up to 120 times, so its partitions are kept small.
RESPONSE_ROWS_PER_TASK = 5_000

# Fixed-point scale for summing probabilities as integers. Its resolution is finer than that of a double near 0.5.
PROBABILITY_SCALE = 2.0**59

FEATURE_GROUPS = {
    "weather": ["extreme_heat_win_pct", "hot_weather_win_pct", "windy_weather_win_pct"],
    "fatigue": [
        "days_since_last_match",
        "time_on_court_last_match",
        "time_on_court_this_tournament",
        "sets_dropped_this_tournament",
    ],
    "ranking": [
        "rank",
        "avg_career_rank",
        "career_high_rank",
        "days_since_career_high",
    ],
}


@dataclass(frozen=True)
class BoostingSettings:
    """Input columns and hyperparameters of the gradient-boosted model."""

    inputs: Sequence[str] = tuple(MODEL_INPUTS)
    trees: int = 150
    max_depth: int = 4
    learning_rate: float = 0.03
    row_sample: float = 0.8
    feature_sample: float = 0.8
    seed: int = SEED


DEFAULT_SETTINGS = BoostingSettings()


def get_num_fit_tasks(row_count: int) -> int:
    """Return the number of tasks to use when fitting a model on ``row_count`` rows."""
    num_waves = math.ceil(row_count / (PREFERRED_TASKS * MAX_ROWS_PER_TASK))
    return min(math.ceil(row_count / MIN_ROWS_PER_TASK), num_waves * PREFERRED_TASKS)


def get_fit_parallelism(spark: SparkSession, row_count: int) -> int:
    """Return the number of models to fit concurrently, each on at most ``row_count`` rows."""
    max_cached_rows = CACHED_ROWS_PER_CORE * spark.sparkContext.defaultParallelism
    return max(1, min(MAX_PARALLEL_FITS, max_cached_rows // max(row_count, 1)))


def fit_model(
    train: DataFrame, settings: BoostingSettings = DEFAULT_SETTINGS
) -> PipelineModel | None:
    """Fit the outcome model on labelled rows, or return None if there are none.

    MLlib's sampling depends on partitioning and row order, so the rows are first repartitioned and sorted by match id,
    with a partition count derived only from the row count. This keeps the model deterministic regardless of input
    order, cluster or executor loss.

    The prepared rows are checkpointed for the duration of the fit. MLlib would otherwise shuffle them twice, sort and
    assemble them for each of its initial passes, and serialize that lineage with every task of every tree.
    """
    row_count = train.count()
    if row_count == 0:
        return None
    partitioned = train.select("match_id", "p1_won", *settings.inputs).repartition(
        get_num_fit_tasks(row_count), "match_id"
    )

    assembler = VectorAssembler(inputCols=list(settings.inputs), outputCol="features")
    classifier = GBTClassifier(
        labelCol="p1_won",
        maxIter=settings.trees,
        maxDepth=settings.max_depth,
        stepSize=settings.learning_rate,
        subsamplingRate=settings.row_sample,
        featureSubsetStrategy=str(float(settings.feature_sample)),
        seed=settings.seed,
    )
    assembled = assembler.transform(
        partitioned.sortWithinPartitions("match_id")
    ).select("p1_won", "features")
    with scratch_scope(train.sparkSession):
        return PipelineModel([assembler, classifier.fit(checkpointed(assembled))])


def with_input_vector(df: DataFrame, model: PipelineModel | None) -> DataFrame:
    """Add the feature vector for ``with_predictions``, avoiding ``VectorAssembler``'s per-value boxing.

    Use this when predictions are only aggregated. Use the assembler for rows that are filtered and rescored.
    """
    if model is None:
        return df
    assembler = model.stages[0]
    inputs = array(*[col(name).cast("double") for name in assembler.getInputCols()])
    validated = when(
        isnan(array_max(inputs)), raise_error("An input of the model is NaN")
    ).otherwise(inputs)
    return df.withColumn(assembler.getOutputCol(), array_to_vector(validated))


def with_predictions(df: DataFrame, model: PipelineModel | None) -> DataFrame:
    """Add ``p1_win_probability`` and a ``prediction`` of 1 where it exceeds 0.5. Return no rows without a model."""
    if model is None:
        scored = df.limit(0).withColumn("p1_win_probability", lit(None).cast("double"))
    else:
        assembler, ensemble = model.stages
        scorer = ensemble if assembler.getOutputCol() in df.columns else model
        probability = vector_to_array(col("probability"))[1]
        scored = scorer.transform(df).select(
            *df.columns, probability.alias("p1_win_probability")
        )
    return scored.withColumn(
        "prediction", (col("p1_win_probability") > 0.5).cast("int")
    )


def rank_feature_importances(
    model: PipelineModel | None, train: DataFrame
) -> list[tuple[str, float]]:
    """Return each feature with its share of the total split gain on the training rows, in descending order.

    MLlib takes a full step with the first tree and small steps with the others, but its built-in importances weight all
    trees equally, which understates the strongest features. Here each tree is weighted by its loss reduction.
    """
    if model is None:
        return []
    assembler, ensemble = model.stages
    # MLlib's loss is twice the log loss, and every predicted probability is 0.5 before the first tree.
    losses = [
        2 * math.log(2),
        *ensemble.evaluateEachIteration(assembler.transform(train)),
    ]
    gains = sum(
        max(loss_before - loss_after, 0.0) * tree.featureImportances.toArray()
        for tree, (loss_before, loss_after) in zip(ensemble.trees, pairwise(losses))
    )
    importances = gains / gains.sum() if gains.any() else gains
    return sorted(
        zip(assembler.getInputCols(), importances.tolist()),
        key=lambda item: (-item[1], item[0]),
    )


def get_top_importances(model: PipelineModel | None, train: DataFrame) -> DataFrame:
    """Return the ``place``, ``feature`` and ``importance`` of the ten most important features."""
    top_ten = [
        (rank, *entry)
        for rank, entry in enumerate(
            rank_feature_importances(model, train)[:10], start=1
        )
    ]
    return train.sparkSession.createDataFrame(
        top_ten, "place int, feature string, importance double"
    )


def training_run(
    spark: SparkSession,
    source_dir: str,
    settings: BoostingSettings,
    run_dir: str | None,
) -> tuple[DataFrame, PipelineModel | None]:
    """Load the training set and model from ``run_dir`` if given, otherwise build them from ``source_dir``."""
    if run_dir:
        model = PipelineModel.load(f"{run_dir}/outcome_model")
        return spark.read.parquet(f"{run_dir}/training_set"), (
            model if model.stages else None
        )
    dataset = to_training_set(player_features(spark, source_dir))
    return dataset, fit_model(dataset.filter(col("split") == "train"), settings)


def _forecast_metrics() -> list[Column]:
    """Return the ``accuracy`` and ``log_loss`` aggregate expressions for labelled predictions."""
    probability = col("p1_win_probability")
    return [
        avg((col("prediction") == col("p1_won")).cast("int")).alias("accuracy"),
        mean_log_loss(
            when(col("p1_won") == 1, probability).otherwise(1 - probability)
        ).alias("log_loss"),
    ]


def _upset_probability() -> Column:
    probability = col("p1_win_probability")
    return when(col("p1_is_underdog") == 1, probability).otherwise(1 - probability)


def holdout_predictions(
    spark: SparkSession,
    data_dir: str,
    settings: BoostingSettings = DEFAULT_SETTINGS,
    run_dir: str | None = None,
) -> DataFrame:
    """Fit the model on the older matches and predict a win probability for each newer one."""
    dataset, model = training_run(spark, data_dir, settings, run_dir)
    return with_predictions(dataset.filter(col("split") == "test"), model).select(
        "match_id",
        "estimated_match_date",
        "winner_rank",
        "loser_rank",
        "retirement_or_wo",
        "p1_won",
        "p1_is_underdog",
        "p1_win_probability",
        "prediction",
    )


def evaluate_model(dataset: DataFrame, model: PipelineModel | None) -> DataFrame:
    """Return one row with the model's accuracy, log loss and upset metrics on the test split of ``dataset``.

    With equal ranks, player 1 counts as the favourite.
    """
    train = dataset.filter(col("split") == "train")
    is_upset = col("p1_is_underdog") == col("p1_won")
    is_predicted_upset = col("p1_is_underdog") == col("prediction")
    metrics = with_predictions(dataset.filter(col("split") == "test"), model).agg(
        lit(train.count()).cast("long").alias("train_rows"),
        F.count("*").alias("test_rows"),
        *_forecast_metrics(),
        *upset_metrics(is_upset, is_predicted_upset, lit(True)),
    )
    return metrics.drop("matches").filter(col("train_rows") > 0)


def store_model(
    dataset: DataFrame, output_dir: str, settings: BoostingSettings
) -> None:
    """Fit the model once and overwrite ``outcome_model``, ``feature_importances`` and ``model_scores``.

    If there are no training rows, an empty pipeline is saved so that no stale model remains.
    """
    train = dataset.filter(col("split") == "train")
    model = fit_model(train, settings)
    (model or PipelineModel([])).write().overwrite().save(f"{output_dir}/outcome_model")
    importances = get_top_importances(model, train)
    importances.coalesce(1).write.mode("overwrite").parquet(
        f"{output_dir}/feature_importances"
    )
    evaluate_model(dataset, model).write.mode("overwrite").parquet(
        f"{output_dir}/model_scores"
    )


def train_and_evaluate(
    spark: SparkSession,
    data_dir: str,
    feature_csv: str | None = None,
    settings: BoostingSettings = DEFAULT_SETTINGS,
    output_dir: str | None = None,
) -> DataFrame:
    """Train the model on the older matches and report accuracy, log loss and upset metrics on the newer ones.

    ``feature_csv`` is a feature table written by ``build_player_features``. If omitted, one is built first. The model,
    its metrics, the label balance and the ten most important features are written to ``output_dir``.
    """
    output_dir = output_dir or new_output_dir(spark, "training-run")
    store_model(
        build_training_set(spark, data_dir, feature_csv, output_dir),
        output_dir,
        settings,
    )
    for row in spark.read.parquet(f"{output_dir}/feature_importances").collect():
        logger.info("Importance of %s: %.4f", row.feature, row.importance)
    return spark.read.parquet(f"{output_dir}/model_scores")


@scratch_scoped
def store_training_reports(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: BoostingSettings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Train once and write the run's ``training_set``, model and ``reports``, overwriting any previous output.

    Returns one row per ``report`` and ``item``. Station coverage, missing ranks and sizes use the ``counted`` column.
    Label balance, scores and importances use ``measured``, and are omitted if there are no training rows.
    """
    output_dir = output_dir or new_output_dir(spark, "training-run")
    matches = parse_matches(spark.read.parquet(f"{data_dir}/match_log.parquet"))
    rules = spark.read.parquet(f"{data_dir}/city_rules.parquet")
    hosts = spark.read.parquet(f"{data_dir}/host_countries.parquet")
    stations = spark.read.parquet(f"{data_dir}/city_stations.parquet")

    days = tournament_days(matches)
    weather = checkpointed(city_weather(spark, data_dir, tournament_date_range(days)))
    enriched = with_weather_flags(
        clean(enrich_match_records(matches, rules, weather, hosts, days))
    )
    timeline = to_timeline(
        checkpointed(enriched.select(*CLEAN_COLUMNS, *VENUE_COLUMNS)), VENUE_COLUMNS
    )
    to_training_set(with_features(timeline)).write.mode("overwrite").parquet(
        f"{output_dir}/training_set"
    )
    dataset = spark.read.parquet(f"{output_dir}/training_set")
    store_model(dataset, output_dir, settings)
    metrics = spark.read.parquet(f"{output_dir}/model_scores").drop(
        "train_rows", "test_rows"
    )
    importances = spark.read.parquet(f"{output_dir}/feature_importances")

    row_counts = {
        "features": timeline.count(),
        "pairs": dataset.count(),
        "train": 0,
        "test": 0,
    }
    row_counts |= dict(dataset.groupBy("split").count().collect())
    reports = {
        "station_coverage": coverage_by_city(stations, weather).select(
            col("target_city").alias("item"), col("days").alias("counted")
        ),
        "missing_ranks": count_missing_ranks(matches).select(
            concat_ws("_", "side", "step").alias("item"),
            col("missing").alias("counted"),
        ),
        "sizes": spark.createDataFrame(row_counts.items(), "item string, counted long"),
    }
    if row_counts["train"]:
        by_label = dataset.groupBy(col("p1_won").cast("string").alias("item"))
        reports["label_balance"] = by_label.agg(
            (F.count("*") / row_counts["pairs"]).alias("measured")
        )
        reports["scores"] = metrics.unpivot([], metrics.columns, "item", "measured")
        reports["importances"] = importances.select(
            col("place").cast("string").alias("item"),
            col("importance").alias("measured"),
            "feature",
        )

    combined = spark.createDataFrame(
        [], "report string, item string, counted long, measured double, feature string"
    )
    for name, report in reports.items():
        combined = combined.unionByName(
            report.withColumn("report", lit(name)), allowMissingColumns=True
        )
    combined.hint("rebalance").write.mode("overwrite").parquet(f"{output_dir}/reports")
    return spark.read.parquet(f"{output_dir}/reports")


def top_feature_importances(
    spark: SparkSession,
    data_dir: str,
    settings: BoostingSettings = DEFAULT_SETTINGS,
    run_dir: str | None = None,
) -> DataFrame:
    """Return the model's ten most important features."""
    dataset, model = training_run(spark, data_dir, settings, run_dir)
    return get_top_importances(model, dataset.filter(col("split") == "train"))


def model_feature_response(
    spark: SparkSession,
    data_dir: str,
    settings: BoostingSettings = DEFAULT_SETTINGS,
    run_dir: str | None = None,
) -> DataFrame:
    """Compute the partial dependence of the win probability on each feature over the test matches.

    One input at a time is fixed at ``set_to`` in every match: 0 at ``level`` 0, the exact median of its absolute values
    at level 1, their exact 90th percentile at level 2, and the negatives of these at levels -1 and -2.
    """
    dataset, model = training_run(spark, data_dir, settings, run_dir)
    test = dataset.filter(col("split") == "test").select("match_id", *MODEL_INPUTS)
    test_count = test.count()

    # After sorting by feature and magnitude, each feature occupies exactly test_count consecutive positions.
    magnitudes = test.select(
        "match_id", posexplode(array(*map(F.abs, MODEL_INPUTS))).alias("input", "size")
    )
    indexed = with_global_row_index(magnitudes, ["input", "size", "match_id"])
    rank_in_feature = try_mod("position", lit(test_count)) + 1
    quantiles = indexed.filter(
        rank_in_feature.isin((test_count + 1) // 2, (9 * test_count + 9) // 10)
    )
    levels = [
        (index, MODEL_INPUTS[index], level, value)
        for index, median, p90 in quantiles.groupBy("input")
        .agg(F.min("size"), F.max("size"))
        .collect()
        for level, value in enumerate(
            [0.0 - p90, 0.0 - median, 0.0, median, p90], start=-2
        )
    ]
    # Deduplicate so that levels with the same value are scored only once.
    level_table = spark.createDataFrame(
        levels, "input int, feature string, level int, set_to double"
    )
    grid_values = level_table.select("input", "set_to").distinct()

    overrides = {
        name: when(col("input") == index, col("set_to")).otherwise(col(name))
        for index, name in enumerate(MODEL_INPUTS)
    }
    # Repartition to avoid skew: the dataset is sorted by time, so the test matches are in its last few partitions.
    partitioned = test.repartition(
        max(math.ceil(test_count / RESPONSE_ROWS_PER_TASK), 1), "match_id"
    )
    per_feature = partitioned.withColumn(
        "input", explode(lit(list(range(len(MODEL_INPUTS)))))
    )
    perturbed = per_feature.join(broadcast(grid_values), "input").withColumns(overrides)
    # Sum as integers so that equal probabilities give exactly equal means, regardless of task completion order.
    scaled_probability = (col("p1_win_probability") * PROBABILITY_SCALE).cast("long")
    probability_sum = (
        F.sum(scaled_probability.cast("decimal(18, 0)")).cast("double")
        / PROBABILITY_SCALE
    )
    return (
        with_predictions(with_input_vector(perturbed, model), model)
        .groupBy("input", "set_to")
        .agg(
            F.count("*").alias("test_rows"),
            (probability_sum / F.count("*")).alias("mean_probability"),
        )
        .join(broadcast(level_table), ["input", "set_to"])
        .select("feature", "level", "set_to", "test_rows", "mean_probability")
    )


def model_upset_report(
    spark: SparkSession,
    data_dir: str,
    settings: BoostingSettings = DEFAULT_SETTINGS,
    run_dir: str | None = None,
) -> DataFrame:
    """Report the model's upset precision and recall for all test matches and for completed ones only."""
    is_upset = col("p1_is_underdog") == col("p1_won")
    is_predicted_upset = col("p1_is_underdog") == col("prediction")
    scopes = []
    for scope, in_scope in [
        ("all", lit(True)),
        ("completed", ~col("retirement_or_wo")),
    ]:
        match_count, *metrics = upset_metrics(is_upset, is_predicted_upset, in_scope)
        underdog_wins = count_if(
            in_scope & (col("winner_rank") > col("loser_rank"))
        ).alias("underdog_wins")
        equal_ranks = count_if(
            in_scope & (col("winner_rank") == col("loser_rank"))
        ).alias("equal_ranks")
        scopes.append(
            struct(
                lit(scope).alias("scope"),
                match_count,
                underdog_wins,
                equal_ranks,
                *metrics,
            )
        )
    predictions = holdout_predictions(spark, data_dir, settings, run_dir)
    return predictions.agg(array(*scopes).alias("scopes")).select(inline("scopes"))


def model_calibration(
    spark: SparkSession,
    data_dir: str,
    settings: BoostingSettings = DEFAULT_SETTINGS,
    run_dir: str | None = None,
) -> DataFrame:
    """Compare predicted and observed upset rates across ten bands of upset probability."""
    predictions = (
        holdout_predictions(spark, data_dir, settings, run_dir)
        .filter(col("winner_rank") != col("loser_rank"))
        .withColumn("upset_probability", _upset_probability())
        .withColumn("band", least(floor(col("upset_probability") * 10), lit(9)))
    )
    # Aggregate all bands into a single row so that empty bands are still reported.
    bands = []
    for band in range(10):
        in_band = col("band") == band
        match_count = count_if(in_band)
        upset_count = count_if(in_band & (col("winner_rank") > col("loser_rank")))
        bands.append(
            struct(
                lit(band).alias("band"),
                F.count("*").alias("total_matches"),
                match_count.alias("matches"),
                upset_count.alias("upsets"),
                avg(when(in_band, col("upset_probability"))).alias("mean_probability"),
                try_divide(upset_count, match_count).alias("upset_rate"),
            )
        )
    return predictions.agg(array(*bands).alias("bands")).select(inline("bands"))


def boosting_learning_curve(
    spark: SparkSession,
    data_dir: str,
    settings: BoostingSettings = DEFAULT_SETTINGS,
    every: int = 10,
    run_dir: str | None = None,
) -> DataFrame:
    """Compute training and test log loss by number of trees, to check whether the ensemble is large enough.

    One model is fitted and each of its trees is applied once. A cumulative sum of their weighted outputs gives the
    staged predictions for every smaller ensemble.
    """
    dataset, model = training_run(spark, data_dir, settings, run_dir)
    if model is None:
        return spark.createDataFrame(
            [],
            "trees int, train_rows bigint, test_rows bigint, "
            "train_log_loss double, test_log_loss double, test_accuracy double",
        )

    assembler, ensemble = model.stages
    scored = assembler.transform(dataset)
    margin = lit(0.0)
    margins = {}
    for tree_num, (tree, weight) in enumerate(
        zip(ensemble.trees, ensemble.treeWeights), start=1
    ):
        scored = tree.setPredictionCol(f"tree_{tree_num}").transform(scored)
        margin += weight * col(f"tree_{tree_num}")
        if tree_num % every == 0 or tree_num == len(ensemble.treeWeights):
            scored = scored.select(
                "split",
                "p1_won",
                "features",
                *margins.values(),
                margin.alias(f"margin_{tree_num}"),
            )
            margin = margins[tree_num] = col(f"margin_{tree_num}")

    # MLlib's margin is half the log odds.
    staged_margins = explode(
        map_from_arrays(lit(list(margins)), array(*margins.values()))
    )
    split_metrics = (
        scored.select("split", "p1_won", staged_margins.alias("trees", "margin"))
        .withColumn("p1_win_probability", 1 / (1 + exp(-2 * col("margin"))))
        .withColumn("prediction", (col("p1_win_probability") > 0.5).cast("int"))
        .groupBy("trees", "split")
        .agg(F.count("*").alias("rows"), *_forecast_metrics())
    )
    is_train = col("split") == "train"
    curve = split_metrics.groupBy("trees").agg(
        F.max(when(is_train, col("rows"))).alias("train_rows"),
        F.max(when(~is_train, col("rows"))).alias("test_rows"),
        F.max(when(is_train, col("log_loss"))).alias("train_log_loss"),
        F.max(when(~is_train, col("log_loss"))).alias("test_log_loss"),
        F.max(when(~is_train, col("accuracy"))).alias("test_accuracy"),
    )
    return curve.orderBy("trees")


def walk_forward_backtest(
    spark: SparkSession,
    data_dir: str,
    settings: BoostingSettings = DEFAULT_SETTINGS,
    run_dir: str | None = None,
) -> DataFrame:
    """Backtest the model season by season, training only on earlier seasons each time."""
    if run_dir:
        dataset = spark.read.parquet(f"{run_dir}/training_set")
    else:
        dataset = to_training_set(player_features(spark, data_dir))
    season = F.year("estimated_match_date")
    season_counts = dict(dataset.groupBy(season).count().collect())

    def backtest_season(year: int) -> tuple:
        model = fit_model(dataset.filter(season < year), settings)
        favourite_won = (col("winner_rank") < col("loser_rank")).cast("int")
        metrics = with_predictions(dataset.filter(season == year), model).agg(
            avg(favourite_won), *_forecast_metrics()
        )
        train_count = sum(
            count for other_year, count in season_counts.items() if other_year < year
        )
        return year, train_count, season_counts[year], *metrics.first()

    years = sorted(season_counts)
    with ThreadPoolExecutor(
        get_fit_parallelism(spark, sum(season_counts[year] for year in years[:-1]))
    ) as pool:
        results = list(
            pool.map(inheritable_thread_target(spark)(backtest_season), years[1:])
        )
    return spark.createDataFrame(
        results,
        "test_year int, train_rows bigint, test_rows bigint, "
        "favourite_win_rate double, accuracy double, log_loss double",
    )


def feature_group_ablation(
    spark: SparkSession,
    data_dir: str,
    settings: BoostingSettings = DEFAULT_SETTINGS,
    run_dir: str | None = None,
) -> DataFrame:
    """Refit without each feature group (weather, fatigue, ranking) and report the change in test log loss."""
    if run_dir:
        dataset = spark.read.parquet(f"{run_dir}/training_set")
    else:
        dataset = to_training_set(player_features(spark, data_dir))
    train = dataset.filter(col("split") == "train")
    test = dataset.filter(col("split") == "test")
    split_counts = dict(dataset.groupBy("split").count().collect())

    def evaluate_without_group(group: str) -> tuple:
        inputs = [
            f"{name}_diff"
            for name in MODEL_FEATURES
            if name not in FEATURE_GROUPS.get(group, [])
        ]
        model = fit_model(train, replace(settings, inputs=inputs))
        metrics = with_predictions(test, model).agg(*_forecast_metrics()).first()
        return (
            group,
            len(inputs),
            split_counts["train"],
            split_counts["test"],
            metrics.accuracy,
            metrics.log_loss,
        )

    groups = ["none", *FEATURE_GROUPS] if "train" in split_counts else []
    with ThreadPoolExecutor(
        get_fit_parallelism(spark, split_counts.get("train", 0))
    ) as pool:
        results = list(
            pool.map(inheritable_thread_target(spark)(evaluate_without_group), groups)
        )
    full_model_loss = results[0][-1] if results else None
    return spark.createDataFrame(
        results,
        "dropped_group string, features_used int, train_rows bigint, test_rows bigint, "
        "accuracy double, log_loss double",
    ).withColumn("log_loss_increase", col("log_loss") - full_model_loss)


def tune_model_settings(
    spark: SparkSession,
    data_dir: str,
    settings: BoostingSettings = DEFAULT_SETTINGS,
    run_dir: str | None = None,
) -> DataFrame:
    """Grid-search tree depth and learning rate, validating on the latest 20% of training matches, not the test set."""
    if run_dir:
        dataset = spark.read.parquet(f"{run_dir}/training_set")
    else:
        dataset = to_training_set(player_features(spark, data_dir))
    train = dataset.filter(col("split") == "train")
    train_count = train.count()
    fit_count = train_count * TRAIN_PERCENT // 100
    fit_set = train.filter(col("position") < fit_count)
    validation_set = train.filter(col("position") >= fit_count)

    def evaluate_candidate(candidate: tuple[int, int]) -> tuple:
        depth, rate_percent = candidate
        model = fit_model(
            fit_set,
            replace(settings, max_depth=depth, learning_rate=rate_percent / 100),
        )
        metrics = (
            with_predictions(validation_set, model).agg(*_forecast_metrics()).first()
        )
        return (
            depth,
            rate_percent,
            fit_count,
            train_count - fit_count,
            metrics.accuracy,
            metrics.log_loss,
        )

    # List simpler candidates first so that ties are broken in their favour.
    candidates = (
        [(depth, rate_percent) for depth in [2, 4] for rate_percent in [3, 10]]
        if fit_count
        else []
    )
    with ThreadPoolExecutor(get_fit_parallelism(spark, fit_count)) as pool:
        results = list(
            pool.map(inheritable_thread_target(spark)(evaluate_candidate), candidates)
        )
    best_result = min(results, key=lambda result: result[-1], default=None)
    return spark.createDataFrame(
        [(*result, result is best_result) for result in results],
        "max_depth int, learning_rate_percent int, fit_rows bigint, validation_rows bigint, "
        "accuracy double, log_loss double, chosen boolean",
    )


def score_scheduled_matches(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: BoostingSettings = DEFAULT_SETTINGS,
    model_dir: str | None = None,
) -> DataFrame:
    """Predict win and upset probabilities for every dated fixture.

    ``model_dir`` is the path of a saved model. If omitted, one is fitted, saved as ``outcome_model`` and reloaded for
    scoring. Fixtures without a date have no point-in-time history, so they are quarantined in ``undated_fixtures``.
    Features are computed once, over the union of played and scheduled matches.
    """
    output_dir = output_dir or new_output_dir(spark, "fixture-scores")
    matches = parse_matches(spark.read.parquet(f"{data_dir}/match_log.parquet"))
    fixtures = spark.read.parquet(f"{data_dir}/scheduled_matches.parquet")
    rules = spark.read.parquet(f"{data_dir}/city_rules.parquet")
    hosts = spark.read.parquet(f"{data_dir}/host_countries.parquet")
    days = tournament_days(matches)
    weather = checkpointed(city_weather(spark, data_dir, tournament_date_range(days)))

    fixtures.filter(col("match_date").isNull()).write.mode("overwrite").parquet(
        f"{output_dir}/undated_fixtures"
    )
    dated_fixtures = fixtures.filter(col("match_date").isNotNull()).withColumn(
        "estimated_match_date", col("match_date")
    )

    played = to_timeline(
        with_weather_flags(
            clean(enrich_match_records(matches, rules, weather, hosts, days))
        ),
        VENUE_COLUMNS,
    )
    enriched_fixtures = with_weather(
        with_city(dated_fixtures, rules), weather, spread_by="fixture_id", hosts=hosts
    )
    scheduled = to_fixture_timeline(
        with_weather_flags(enriched_fixtures), VENUE_COLUMNS
    )
    timeline = checkpointed(played.unionByName(scheduled, allowMissingColumns=True))
    # A checkpoint blocks column pruning, so drop unused columns first rather than carry them through every window.
    required_cols = [
        *ROW_KEY,
        "side",
        "estimated_match_date",
        "round_num",
        "injury_loss",
        *MODEL_FEATURES,
    ]
    features = checkpointed(with_features(timeline).select(*required_cols))

    if model_dir is None:
        dataset = to_training_set(features.filter(col("side").isNull()))
        fitted_model = fit_model(dataset.filter(col("split") == "train"), settings)
        if fitted_model is not None:
            model_dir = f"{output_dir}/outcome_model"
            fitted_model.write().overwrite().save(model_dir)
    model = PipelineModel.load(model_dir) if model_dir else None

    sign = when(col("side") == 1, 1.0).otherwise(-1.0)
    feature_diffs = (
        features.filter(col("side").isNotNull())
        .fillna(FILL_VALUES)
        .groupBy(col("match_id").alias("fixture_id"))
        .agg(
            *[F.sum(sign * col(name)).alias(f"{name}_diff") for name in MODEL_FEATURES]
        )
    )
    rank_diff = col("rank_diff")
    probability = col("p1_win_probability")
    return with_predictions(feature_diffs, model).select(
        "fixture_id",
        "rank_diff",
        "surface_win_pct_diff",
        "hot_weather_win_pct_diff",
        when(rank_diff > 0, 1).when(rank_diff < 0, 2).alias("underdog"),
        "p1_win_probability",
        when(rank_diff > 0, probability)
        .when(rank_diff < 0, 1 - probability)
        .alias("upset_probability"),
    )


def explain_upset_calls(
    spark: SparkSession,
    data_dir: str,
    settings: BoostingSettings = DEFAULT_SETTINGS,
    reasons: int = 3,
    run_dir: str | None = None,
) -> DataFrame:
    """Return the features that contribute most to each predicted upset in the test matches.

    Each match is rescored once per feature, with that feature's difference set to zero. ``probability_lift`` is the
    resulting drop in upset probability, and ``underdog_edge`` is the underdog's value minus the favourite's. Features
    interact, so the lifts are not necessarily additive. ``is_reason`` is true only for a positive lift; if a match has
    fewer than ``reasons`` such features, the next-highest lifts fill the remaining rows.
    """
    match_log = spark.read.parquet(f"{data_dir}/match_log.parquet")
    dataset, model = training_run(spark, data_dir, settings, run_dir)

    test = dataset.filter(
        (col("split") == "test") & (col("winner_rank") != col("loser_rank"))
    )
    predicted_upsets = (
        with_predictions(test, model)
        .filter(col("prediction") == col("p1_is_underdog"))
        .withColumn("upset_probability", _upset_probability())
        .drop("p1_win_probability", "prediction")
        .join(
            match_log.select("match_id", "winner_name", "loser_name").hint("merge"),
            "match_id",
        )
    )

    inputs = model.stages[0].getInputCols() if model else MODEL_INPUTS
    exploded_inputs = explode(map_from_arrays(lit(inputs), array(*inputs))).alias(
        "feature", "difference"
    )
    ablated = predicted_upsets.select("*", exploded_inputs).withColumns(
        {
            name: when(col("feature") == name, 0.0).otherwise(col(name))
            for name in inputs
        }
    )
    lift_window = Window.partitionBy("match_id").orderBy(
        desc("probability_lift"), "feature"
    )
    top_features = (
        with_predictions(ablated, model)
        .withColumn("probability_lift", col("upset_probability") - _upset_probability())
        .withColumn("place", row_number().over(lift_window))
        .filter(col("place") <= reasons)
    )

    underdog_won = col("winner_rank") > col("loser_rank")
    difference = col("difference")
    return top_features.select(
        "match_id",
        "estimated_match_date",
        when(underdog_won, col("winner_name"))
        .otherwise(col("loser_name"))
        .alias("underdog"),
        when(underdog_won, col("loser_name"))
        .otherwise(col("winner_name"))
        .alias("favourite"),
        underdog_won.alias("upset_happened"),
        "upset_probability",
        "place",
        "feature",
        when(col("p1_is_underdog") == 1, difference)
        .otherwise(0.0 - difference)
        .alias("underdog_edge"),
        "probability_lift",
        (col("probability_lift") > 0).alias("is_reason"),
    )
