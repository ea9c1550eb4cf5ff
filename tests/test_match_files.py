"""Tests for parsing match files using each file's header. All malformed and edge-case files are synthetic."""

import csv
import io

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import col, spark_partition_id

from matchform.sources.match_files import (
    RECORDS_PER_RUN,
    combine_match_files,
    combine_match_folder,
    load_match_files,
    file_header_audit,
    parse_files,
    read_records,
)
from matchform.sources.storage import CSV_READ_OPTIONS, CSV_WRITE_OPTIONS
from tests.tables import (
    RECEIVED_AT,
    assert_same_rows,
    run_reference_sql,
    make_edge_case_tables,
    write_tables,
)

EDGE_CASE_TEXT = st.text(alphabet='ab é😀,"\r\n\\#\t\x00\x0b\u2028\ufeff', max_size=6)


@given(
    st.lists(
        st.tuples(EDGE_CASE_TEXT, EDGE_CASE_TEXT, EDGE_CASE_TEXT),
        min_size=80,
        max_size=80,
    )
)
def test_parse_files_round_trips_csv_writer_output(spark, tmp_path_factory, records):
    buffer = io.StringIO()
    csv.writer(buffer).writerows([("score", "remark", "winner_name"), *records])
    data_dir = write_tables(
        tmp_path_factory.mktemp("files"),
        match_files=[("a.csv", RECEIVED_AT, buffer.getvalue())],
    )
    parsed_df = parse_files(
        spark.read.parquet(f"{data_dir}/match_files.parquet")
    ).orderBy("record_number")
    assert parsed_df.select("score", "extras.remark", "winner_name").collect() == [
        tuple(value or None for value in record) for record in records
    ]


@given(
    st.lists(
        st.tuples(st.none() | EDGE_CASE_TEXT, st.none() | EDGE_CASE_TEXT),
        min_size=80,
        max_size=80,
    )
)
def test_csv_output_round_trips(spark, tmp_path_factory, text_pairs):
    schema = "first string, number int, last string"
    path = str(tmp_path_factory.mktemp("csv") / "table")
    rows = [(first, number, last) for number, (first, last) in enumerate(text_pairs)]
    spark.createDataFrame(rows, schema).write.options(**CSV_WRITE_OPTIONS).csv(path)
    assert (
        spark.read.schema(schema)
        .options(**CSV_READ_OPTIONS)
        .csv(path)
        .orderBy("number")
        .collect()
        == rows
    )


def test_outputs_include_extra_columns_and_rejected_records(spark, tmp_path):
    files = [
        (
            "a.csv",
            RECEIVED_AT,
            "\ufeff\nminutes,score\n95.7,6-4\n\n61\n1,2,3\nminutes,score",
        ),
        ("b.csv", RECEIVED_AT, 'score,w_ace,minutes,Score,\r\n"6-0, 6-0",4,48,x,y\r\n'),
        ("Final.csv", RECEIVED_AT, "score\nskipped\n"),
    ]
    data_dir = write_tables(tmp_path / "in", match_files=files)
    output_dir = str(tmp_path / "out")
    for _ in range(2):
        combined_df = combine_match_files(spark, data_dir, output_dir)
    values = set(combined_df.select("minutes", "score").collect())
    assert values == {(95, "6-4"), (61, None), (None, "score"), (48, "6-0, 6-0")}

    output_df = spark.read.options(**CSV_READ_OPTIONS).csv(
        f"{output_dir}/combined_matches"
    )
    assert output_df.count() == 4
    extras_df = output_df.filter(col("file_name") == "b.csv").select(
        "w_ace", "Score_extra", "_extra"
    )
    assert extras_df.collect() == [("4", "x", "y")]
    assert spark.read.parquet(f"{output_dir}/rejected_records").collect() == [
        ("a.csv", 3, "1,2,3")
    ]


def test_raises_when_no_match_file_qualifies(spark, tmp_path):
    data_dir = write_tables(
        tmp_path, match_files=[("combined.csv", RECEIVED_AT, "score\n6-0\n")]
    )
    with pytest.raises(ValueError, match="No match file"):
        combine_match_files(spark, data_dir)


def test_combining_folder_in_place_ignores_previous_output(spark, messy_dir, tmp_path):
    for name, _, content in make_edge_case_tables()["match_files"]:
        (tmp_path / name).write_bytes(content.encode())
    for _ in range(2):
        combined_df = combine_match_folder(spark, str(tmp_path), str(tmp_path))
    assert_same_rows(
        combined_df.toArrow(), run_reference_sql("combine_match_files", messy_dir)
    )


def test_large_file_is_split_across_partitions_and_preserves_record_numbers(
    spark, tmp_path
):
    record_count = 8 * RECORDS_PER_RUN + 1
    long_note = '"' + 'say ""hi"",\n' * 20_000 + '"'
    content = f"minutes,notes\n1,{long_note}\n" + "".join(
        f"{i},\n" for i in range(2, record_count + 1)
    )
    data_dir = write_tables(tmp_path, match_files=[("big.csv", RECEIVED_AT, content)])
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        parsed_df = parse_files(spark.read.parquet(f"{data_dir}/match_files.parquet"))
        rows = parsed_df.select(
            "record_number", "minutes", spark_partition_id().alias("task")
        ).collect()
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert sorted(row[:2] for row in rows) == [
        (i, i) for i in range(1, record_count + 1)
    ]
    assert len({row.task for row in rows}) > 2
    assert file_header_audit(spark, data_dir).first().accepted_records == record_count


def test_folder_and_table_sources_yield_same_records(spark, tmp_path):
    files = {
        name: content for name, _, content in make_edge_case_tables()["match_files"]
    } | {
        "_2024.csv": "score\n6-0\n",
        ".2025.csv": '\ufeff"score",minutes\r\n\r\n"6-1\r\n6-2","61"\r\n,\r\n#1,2,\r\n"a\nb",2,3\r\n 6-3 ',
        "[a] {b}*100%+1.csv": "\ufeff\n\nscore,notes\n6-2,x\n",
        "nothing.csv": "",
    }
    (tmp_path / "drop").mkdir()
    for name, content in files.items():
        (tmp_path / "drop" / name).write_bytes(content.encode())
    data_dir = write_tables(
        tmp_path,
        match_files=[(name, RECEIVED_AT, content) for name, content in files.items()],
    )
    table_records, folder_records = (
        sorted(
            read_records(load_match_files(spark, data_dir, folder))
            .drop("received_at")
            .collect()
        )
        for folder in [None, str(tmp_path / "drop")]
    )
    assert folder_records == table_records
    assert [row.score for row in folder_records if row.file_name == "_2024.csv"] == [
        "6-0"
    ]


def test_header_supports_any_number_of_extra_columns(spark, tmp_path):
    columns = ["score", *(f"x{i}" for i in range(1_001))]
    content = ",".join(columns) + "\n" + ",".join(name.upper() for name in columns)
    data_dir = write_tables(
        tmp_path / "in", match_files=[("wide.csv", RECEIVED_AT, content)]
    )
    assert combine_match_files(spark, data_dir, str(tmp_path)).select(
        "score"
    ).collect() == [("SCORE",)]
    output_row = (
        spark.read.options(**CSV_READ_OPTIONS)
        .csv(f"{tmp_path}/combined_matches")
        .first()
    )
    assert [output_row[name] for name in columns] == [name.upper() for name in columns]
