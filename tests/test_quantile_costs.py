"""Tests for the number of rows processed when computing approximate feature quantiles."""

from pyspark.sql.functions import col

from matchform.operators import training_set
from matchform.operators.training_set import MODEL_FEATURES


def test_approx_quantiles_do_not_expand_rows_per_feature(spark, monkeypatch):
    edge_cols = [
        (col("id") * -float(scale)).alias(f"{name}_edge")
        for scale, name in enumerate(MODEL_FEATURES)
    ]
    pairs_df = spark.range(1, 101, numPartitions=2).select(*edge_cols)
    monkeypatch.setattr(training_set, "match_pairs", lambda spark, data_dir: pairs_df)
    quantiles_df = training_set.approx_feature_quantiles(spark, "unused")

    plan_below_aggregate = (
        quantiles_df._jdf.queryExecution()
        .optimizedPlan()
        .toString()
        .partition("Aggregate")[2]
    )
    assert "Range" in plan_below_aggregate and "Expand" not in plan_below_aggregate
    assert sorted(quantiles_df.collect()) == sorted(
        (name, percentile, 100, percentile * scale)
        for scale, name in enumerate(MODEL_FEATURES)
        for percentile in [10, 25, 50, 75, 90, 99]
    )

    pairs_df = pairs_df.limit(0)
    assert training_set.approx_feature_quantiles(spark, "unused").collect() == []
