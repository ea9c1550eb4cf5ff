"""Pipeline tests on a corpus with one targeted case per stage. All texts, including the insult, are synthetic."""

import os
from pathlib import Path

import numpy as np
import pytest
from pyspark.sql.functions import col, lit
from tokenizers import Tokenizer

import corpus_pipeline
from corpus_pipeline import DOCUMENT_COLUMNS, STAGES, run
from matchform.llm.simhash import find_near_duplicate_groups
from tests.llm.corpus import EDGE_CASE_ROWS, make_edge_case_documents, generate_text

BENCHMARK_ITEM = "\n".join(generate_text(seed, 15) for seed in [90, 91, 92])
TEXTS = {
    1: f"{generate_text(1, 50)}\n{generate_text(80, 60)}",
    2: f"{generate_text(2, 50)}. You are a moron.\n{generate_text(81, 10)}",
    3: f"{generate_text(80, 60)}\n{generate_text(3, 50)}\n{generate_text(81, 10)}",
    4: f"{generate_text(1, 50)}\n{generate_text(80, 60)}",
    5: generate_text(5, 900),
    6: generate_text(5, 900).replace("b", "B"),
    7: f"{generate_text(7, 40)} {BENCHMARK_ITEM} {generate_text(70, 40)}",
    8: f"{generate_text(8, 40)} {BENCHMARK_ITEM} {generate_text(88, 40)}",
}


def write_corpus(spark, folder, texts, benchmark_text):
    rows = [(doc_id, text, "xx", None, len(text)) for doc_id, text in texts.items()]
    docs = spark.createDataFrame(
        rows, "doc_id long, text string, lang string, source string, n_chars long"
    )
    docs.write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([(1, 0)], "doc_id long, toxic int").write.parquet(
        f"{folder}/labels.parquet"
    )
    spark.createDataFrame(
        [(1, benchmark_text)], "item_id long, text string"
    ).write.parquet(f"{folder}/benchmark.parquet")
    return str(folder)


@pytest.fixture(scope="module")
def data_dir(spark, tmp_path_factory):
    return write_corpus(spark, tmp_path_factory.mktemp("corpus"), TEXTS, BENCHMARK_ITEM)


def read_retained_ids(spark, output_dir):
    stage_outputs = (
        spark.read.parquet(f"{output_dir}/{name}") for name, _ in STAGES[:-1]
    )
    return [sorted(row.doc_id for row in df.collect()) for df in stage_outputs]


def test_pipeline_applies_every_stage(spark, data_dir, tmp_path):
    segments = run(spark, data_dir, str(tmp_path)).collect()
    stage_outputs = [
        spark.read.parquet(f"{tmp_path}/{name}") for name, _ in STAGES[:-1]
    ]
    assert all(
        df.dtypes == spark.read.parquet(f"{data_dir}/documents.parquet").dtypes
        for df in stage_outputs
    )
    assert read_retained_ids(spark, tmp_path) == [
        [1, 3, 4, 5, 6, 7, 8],
        [1, 3, 5, 6, 7, 8],
        [1, 3, 5, 7, 8],
        [1, 3, 5],
    ]

    tokenizer = Tokenizer.from_file(
        os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    )
    expected = {
        1: TEXTS[1],
        3: f"{generate_text(3, 50)}\n{generate_text(81, 10)}",
        5: TEXTS[5],
    }
    for row in stage_outputs[-1].collect():
        packed = b"".join(
            segment.token_ids
            for segment in sorted(segments)
            if segment.doc_id == row.doc_id
        )
        assert (
            tokenizer.decode(np.frombuffer(packed, "<u4")[:-1].tolist())
            == row.text
            == expected[row.doc_id]
        )
        assert row.n_chars == len(row.text)


def test_line_dedup_does_not_mask_near_duplicates_or_leaks_and_failed_run_resumes(
    spark, tmp_path, monkeypatch
):
    originals = {
        doc_id: [generate_text(100 * doc_id + line, 12) for line in range(20)]
        for doc_id in range(20)
    }
    texts = {doc_id: "\n".join(lines) for doc_id, lines in originals.items()}
    texts |= {
        100 + doc_id: text.replace("\n", " added\n", 1)
        for doc_id, text in texts.items()
    }
    benchmark_lines = [generate_text(9_000 + line, 9) for line in range(6)]
    texts[200] = f"{generate_text(9_100, 40)}\n{benchmark_lines[2]}"
    texts[201] = "\n".join([generate_text(9_101, 40), *benchmark_lines])
    texts[202] = f"x{' ' * 1_200_000}y"
    data_dir = write_corpus(spark, tmp_path / "in", texts, "\n".join(benchmark_lines))
    groups = find_near_duplicate_groups(
        spark.read.parquet(f"{data_dir}/documents.parquet")
    ).collect()
    canonical_ids = sorted(row.doc_id for row in groups if row.is_first)
    assert len(texts) - len(canonical_ids) >= 10

    output_dir = tmp_path / "out"
    scratch_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    scratch_before = set(scratch_dir.glob("*-*/*"))
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(corpus_pipeline, "find_leaks", lambda *args: 1 / 0)
        run(spark, data_dir, str(output_dir))
    committed_files = set(output_dir.glob("*/part-*"))
    segments = run(spark, data_dir, str(output_dir))
    assert (
        committed_files <= set(output_dir.glob("*/part-*"))
        and set(scratch_dir.glob("*-*/*")) == scratch_before
    )
    clean_ids = [doc_id for doc_id in canonical_ids if doc_id != 201]
    assert read_retained_ids(spark, output_dir)[1:] == [
        sorted(texts),
        canonical_ids,
        clean_ids,
    ]
    assert (
        sorted(
            row.doc_id
            for row in segments.filter(col("start") == 0).select("doc_id").collect()
        )
        == clean_ids
    )


@pytest.mark.parametrize(("name", "stage"), STAGES)
def test_stage_handles_edge_cases_and_empty_input(spark, data_dir, name, stage):
    null_cols = {"lang": "string", "source": "string", "n_chars": "long"}
    docs = make_edge_case_documents(spark).withColumns(
        {column: lit(None).cast(dtype) for column, dtype in null_cols.items()}
    )
    result = stage(spark, docs, data_dir)
    if name == "packing":
        assert result.filter(col("start") == 0).count() == len(EDGE_CASE_ROWS)
    else:
        assert result.columns == DOCUMENT_COLUMNS
        assert len(result.collect()) == (
            8 if name == "simhash_near_dedup" else len(EDGE_CASE_ROWS)
        )
    assert stage(spark, docs.limit(0), data_dir).collect() == []
