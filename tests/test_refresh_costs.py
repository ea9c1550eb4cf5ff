"""Tests that refreshing stored features avoids recomputing the same rows."""

from pyspark.sql.functions import udf
from matchform.sources.storage import KeyedTable


def test_upsert_with_known_row_count_evaluates_input_once_and_sizes_buckets(
    spark, tmp_path, monkeypatch
):
    read_count = spark.sparkContext.accumulator(0)

    @udf("boolean")
    def count_reads(_):
        read_count.add(1)
        return True

    monkeypatch.setattr("matchform.sources.storage.ROWS_PER_BUCKET", 25)
    df = spark.range(100, numPartitions=1).filter(count_reads("id"))
    table = KeyedTable(spark, str(tmp_path), ["id"], df.schema, bucket_by=["id"])
    table.upsert(df, row_count=100)

    assert read_count.value == table.read().count() == 100
    assert len(list(tmp_path.glob("*/part=*"))) == 4
