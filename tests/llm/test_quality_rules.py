"""Test quality rules against their SQL definition and hand-computed examples. The low-quality texts are synthetic."""

import unicodedata
from collections import Counter

import duckdb
import pytest
from pyspark.errors import PySparkException

from matchform.llm import quality_rules
from matchform.llm.quality_rules import (
    QUALITY_VERDICTS_SQL,
    apply_policy,
    build_audit_table,
    quality_verdicts,
    compute_rule_ablations,
    rule_mask,
)
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    make_documents,
    sorted_rows,
    make_edge_case_documents,
    generate_text,
)
from tests.tables import assert_same_rows


@pytest.fixture(scope="module")
def ledger(spark, tmp_path_factory):
    symbol_text = generate_text(2, 80).replace(" ", "# ")
    texts = [
        generate_text(0, 80),
        generate_text(1, 80).upper(),
        symbol_text,
        symbol_text.upper(),
        "spam " * 49,
        generate_text(5, 50),
    ]
    return build_audit_table(
        make_documents(spark, texts), str(tmp_path_factory.mktemp("rules") / "ledger")
    )


def test_verdicts_match_sql_on_sample_and_edge_case_texts(
    spark, larger_sample_dir, tmp_path
):
    make_documents(spark, [text for _, text in EDGE_CASE_ROWS]).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    for data_dir in [larger_sample_dir, str(tmp_path)]:
        with duckdb.connect() as conn:
            conn.register(
                "documents",
                spark.read.parquet(f"{data_dir}/documents.parquet").toArrow(),
            )
            expected = conn.sql(QUALITY_VERDICTS_SQL).to_arrow_table()
        assert_same_rows(quality_verdicts(spark, data_dir).toArrow(), expected)


def test_metrics_match_hand_computed_values(spark, tmp_path):
    texts = ["a b c\n\n \na b c\n \nd 😀<\na b c ", "x x x x", "x x x", "a b A b a B"]
    audit_table = build_audit_table(
        make_documents(spark, texts), str(tmp_path / "ledger")
    ).orderBy("doc_id")
    assert audit_table.select(
        "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"
    ).collect() == [
        (11, 12, 1, 1, 9),
        (4, 4, 0, 0, 4),
        (3, 3, 0, 0, 0),
        (6, 6, 0, 0, 0),
    ]


def test_each_policy_version_applies_only_its_own_rules(ledger):
    for version, expected_ids in {1: {0, 1, 2, 3, 5}, 2: {0, 1, 5}, 3: {0, 5}}.items():
        assert {
            row.doc_id for row in apply_policy(ledger, version).collect() if row.kept
        } == expected_ids
    assert sorted(apply_policy(ledger).collect())[3].failed_rules == [
        "many_symbols",
        "mostly_capitals",
    ]


def test_ablations_count_documents_recovered_by_dropping_a_rule(ledger):
    ablations = {row[:2]: row[2:] for row in compute_rule_ablations(ledger).collect()}
    assert ablations[2, "many_symbols"] == (3, 2, 2, 160, 0, 0)
    assert ablations[3, "many_symbols"] == (
        2,
        2,
        1,
        80,
        rule_mask(["mostly_capitals"]),
        0,
    )
    assert ablations[3, "too_few_words"] == (
        2,
        1,
        0,
        0,
        *[rule_mask(["repeated_phrases"])] * 2,
    )


def test_audit_table_includes_all_edge_case_rows(spark, tmp_path):
    rows = build_audit_table(
        make_edge_case_documents(spark), str(tmp_path / "ledger")
    ).collect()
    expected = [
        (doc_id, len((text or "").encode().split())) for doc_id, text in EDGE_CASE_ROWS
    ]
    assert sorted_rows((row.doc_id, row.n_words) for row in rows) == sorted_rows(
        expected
    )
    assert {row.failure_bits for row in rows if row.n_words == 0} == {
        rule_mask(["too_few_words"])
    }


def test_empty_input_returns_no_audit_rows_or_ablations(spark, tmp_path):
    audit_table = build_audit_table(make_documents(spark, []), str(tmp_path / "ledger"))
    assert (
        apply_policy(audit_table).collect()
        == compute_rule_ablations(audit_table).collect()
        == []
    )


def reference_quality_result(text):
    words = text.encode().split()
    lines = [line for line in text.encode().split(b"\n") if line.split()]
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    n_repeat_words = len(
        {
            start + offset
            for start, trigram in enumerate(trigrams)
            if counts[trigram] > 1
            for offset in range(3)
        }
    )
    n_chars, n_symbols = len(b"".join(words).decode()), sum(map(text.count, "#*$%&|<>"))
    n_dup_lines = len(lines) - len(set(lines))
    n_letters = sum(map(str.isalpha, text))
    n_uppercase = sum(unicodedata.category(character) == "Lu" for character in text)
    base_failed = len(words) < 50 or n_repeat_words > len(words) / 2
    is_noisy = n_symbols > len(words) / 10 or (
        n_dup_lines > 2 and 10 * n_dup_lines > 3 * len(lines)
    )
    is_prose = (
        3 * len(words) <= n_chars <= 12 * len(words)
        and 10 * n_letters >= 6 * n_chars
        and n_uppercase <= n_letters / 2
    )
    return (
        len(words),
        n_chars,
        n_symbols,
        n_dup_lines,
        n_repeat_words,
        base_failed,
        not base_failed and not is_noisy and is_prose,
    )


def test_sample_corpus_verdicts_match_python_reference(spark, larger_sample_dir):
    docs = spark.read.parquet(f"{larger_sample_dir}/documents.parquet").collect()
    expected = sorted((row.doc_id, *reference_quality_result(row.text)) for row in docs)
    assert sorted(quality_verdicts(spark, larger_sample_dir).collect()) == expected


def test_rule_missing_from_audit_table_is_not_treated_as_passed(ledger, monkeypatch):
    monkeypatch.setitem(quality_rules.RULES, "one_line", lambda df: df.n_lines < 2)
    monkeypatch.setitem(quality_rules.POLICIES, 4, ["too_few_words", "one_line"])
    with pytest.raises(PySparkException, match="lacks rules of policy 4"):
        apply_policy(ledger, 4).select("kept").collect()
    assert apply_policy(ledger, 3).filter("kept").count() == 2
    assert {row.policy_version for row in compute_rule_ablations(ledger).collect()} == {
        1,
        2,
        3,
    }
