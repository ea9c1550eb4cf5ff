"""Tests for side assignment, the chronological train/test split, and approximations with no exact reference SQL."""

import math

import pytest
from pyspark.sql.functions import col, current_date, lit

from matchform.operators.reports import approx_distinct_players
from matchform.operators.training_set import (
    MODEL_FEATURES,
    approx_feature_quantiles,
    build_training_set,
    label_balance,
    hash_side_assignment,
    with_train_test_split,
)
from tests.tables import (
    run_reference_sql,
    assign_match_ids,
    make_match_record,
    write_tables,
)


@pytest.fixture(scope="module")
def training_rows(spark, messy_dir):
    return build_training_set(spark, messy_dir).collect()


def test_label_balance_matches_training_set_counts(spark, training_rows, messy_dir):
    rows = label_balance(spark, messy_dir).collect()
    assert len(rows) == 4
    for row in rows:
        labels = [match.p1_won for match in training_rows if match.split == row.split]
        assert row[2:] == (
            labels.count(row.p1_won),
            len(labels),
            labels.count(row.p1_won) / len(labels),
        )


def test_label_balance_includes_zero_count_labels(spark, tmp_path):
    rows = label_balance(
        spark, write_tables(tmp_path, match_log=assign_match_ids([make_match_record()]))
    ).collect()
    assert sorted((row.split, row.pairs) for row in rows) == [("test", 0), ("test", 1)]


def test_side_assignment_is_balanced_and_independent_of_partitioning(spark):
    matches_df = spark.range(0, 80_000, 2).toDF("match_id")
    selected_rows = [
        set(df.filter(hash_side_assignment() == 1).collect())
        for df in [matches_df, matches_df.repartition(3)]
    ]
    assert selected_rows[0] == selected_rows[1]
    assert abs(len(selected_rows[0]) / 40_000 - 0.5) < 2.5 / math.sqrt(40_000)


@pytest.mark.parametrize(
    ("size", "train_size"), [(1, 0), (4, 3), (5, 4), (28_496, 22_796)]
)
def test_train_test_split_is_exact_when_dates_are_tied(spark, size, train_size):
    matches_df = spark.range(size).select(
        col("id").alias("match_id"),
        current_date().alias("estimated_match_date"),
        lit(4).alias("round_num"),
    )
    train_df = with_train_test_split(matches_df).filter(col("split") == "train")
    assert sorted(row.match_id for row in train_df.collect()) == list(range(train_size))


def test_feature_file_missing_required_columns_raises(spark, tmp_path):
    (tmp_path / "features.csv").write_text("match_id,rank\n1,2\n")
    with pytest.raises(
        ValueError, match="Required columns are missing from .*features.csv"
    ):
        build_training_set(spark, "unused", str(tmp_path / "features.csv"))


def test_approx_distinct_players_is_close_to_exact_counts(
    spark, larger_sample_dir, messy_dir
):
    for data_dir in [larger_sample_dir, messy_dir]:
        groups = {}
        for row in run_reference_sql("player_timeline", data_dir).to_pylist():
            if row["player"] is not None:
                groups.setdefault((row["match_year"], row["surface"]), []).append(
                    (row["player"], row["opponent"])
                )
        rows = approx_distinct_players(spark, data_dir).collect()
        assert len(rows) == len(groups)
        for row in rows:
            matchups = groups[row.match_year, row.surface]
            assert row.appearances == len(matchups)
            assert row.players == pytest.approx(
                len({player for player, _ in matchups}), rel=0.03
            )
            assert row.matchups == pytest.approx(
                len({pair for pair in matchups if pair[1] is not None}), rel=0.03
            )


def test_high_cardinality_estimates_are_accurate_and_ignore_order_and_duplicates(
    spark, tmp_path
):
    match_log = [make_match_record(0, f"W{i}", f"L{i % 500}") for i in range(40_000)]
    estimates = [
        approx_distinct_players(
            spark, write_tables(tmp_path / name, match_log=assign_match_ids(records))
        ).first()[3:]
        for name, records in [
            ("plain", match_log),
            ("repeated", match_log[::-7] + match_log),
        ]
    ]
    assert estimates[0] == estimates[1] == pytest.approx((40_500, 80_000), rel=0.03)
