"""Tests for reading CSV files in splits against Python's csv module. The malformed files are synthetic test data."""

import csv
import io
import random

import pytest

from matchform.operators.training_set import (
    MODEL_FEATURES,
    NAME_PAIRING_COLUMNS,
    pair_feature_file,
)
from matchform.sources.match_files import combine_match_folder


@pytest.fixture
def split_into(spark):
    """Yield a function that sets the input split size in bytes."""
    yield lambda size: spark.conf.set("spark.sql.files.maxPartitionBytes", str(size))
    spark.conf.unset("spark.sql.files.maxPartitionBytes")


def written(rows, line_terminator="\n"):
    buffer = io.StringIO()
    csv.writer(buffer, lineterminator=line_terminator).writerows(rows)
    return buffer.getvalue()


def test_rejects_record_with_30_000_fields_and_keeps_valid_records(
    spark, tmp_path, split_into
):
    malformed_record = ",".join(['"x"'] * 30_000)
    (tmp_path / "a.csv").write_text(
        f'minutes,score\n61,"6-0\n6-1"\n{malformed_record}\n62,6-2\n'
    )
    (tmp_path / "b.csv").write_text('"never closed\n1,2\n')
    split_into(20_000)
    combined = combine_match_folder(spark, str(tmp_path), str(tmp_path / "out"))
    assert sorted(combined.select("minutes", "score").collect()) == [
        (61, "6-0\n6-1"),
        (62, "6-2"),
    ]
    rejected = sorted(spark.read.parquet(f"{tmp_path}/out/rejected_records").collect())
    assert rejected == [
        ("a.csv", 2, malformed_record),
        ("b.csv", 0, '"never closed'),
        ("b.csv", 0, "1,2"),
    ]


def test_header_only_feature_file_returns_no_pairs(spark, tmp_path):
    (tmp_path / "features.csv").write_text(
        written([[*NAME_PAIRING_COLUMNS, *MODEL_FEATURES]])
    )
    assert (
        pair_feature_file(
            spark, str(tmp_path / "features.csv"), str(tmp_path / "out")
        ).collect()
        == []
    )
    assert spark.read.parquet(f"{tmp_path}/out/pairing_report").collect() == [(0, 0)]
