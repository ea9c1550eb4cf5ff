"""Tests for scratch disk usage when building the training set."""

from pathlib import Path

from matchform.operators import training_set
from matchform.sources.scratch import ensure_checkpoint_dir


def test_intermediate_feature_csv_is_compressed_and_cleaned_up(
    spark, messy_dir, tmp_path, monkeypatch
):
    scratch_dir = Path(ensure_checkpoint_dir(spark))
    original_to_training_set = training_set.to_training_set
    intermediate_files = set()
    existing_files = set(scratch_dir.rglob("part-*"))

    def to_training_set_spy(features_df):
        intermediate_files.update(set(scratch_dir.rglob("part-*")) - existing_files)
        return original_to_training_set(features_df)

    monkeypatch.setattr(training_set, "to_training_set", to_training_set_spy)
    training_df = training_set.build_training_set(
        spark, messy_dir, output_dir=str(tmp_path)
    )

    assert intermediate_files and all(
        file.name.endswith(".csv.gz") for file in intermediate_files
    )
    assert (
        len({file.parent for file in set(scratch_dir.rglob("part-*")) - existing_files})
        == 1
    )
    assert len(training_df.collect()) > 0
