"""Test line deduplication against a brute-force comparison of all pairs of identical lines."""

import random
import re
from collections import defaultdict
from os.path import commonprefix

import pytest

from matchform.llm.line_dedup import (
    drop_repeated_lines,
    line_deduplicated_documents,
    build_line_suffixes,
    find_duplicate_lines,
    build_suffix_array,
    with_lcp,
)
from tests.llm.corpus import (
    DOCUMENT_SCHEMA,
    EDGE_CASE_ROWS,
    make_documents,
    sorted_rows,
    make_edge_case_documents,
    generate_text,
)


def reference_line_dedup(texts, min_lines, min_chars):
    lines = [text.split("\n") for text in texts]
    positions = [
        (doc, line)
        for doc, doc_lines in enumerate(lines)
        for line in range(len(doc_lines))
    ]
    removed = [set() for _ in texts]
    longest = [0] * len(texts)
    occurrences = defaultdict(list)
    for doc, line in positions:
        occurrences[lines[doc][line]].append((doc, line))
        for other_doc, other_line in occurrences[lines[doc][line]][:-1]:
            run = commonprefix([lines[doc][line:], lines[other_doc][other_line:]])
            if run and (len(run) >= min_lines or sum(map(len, run)) >= min_chars):
                removed[doc].update(range(line, line + len(run)))
                longest[doc], longest[other_doc] = max(longest[doc], len(run)), max(
                    longest[other_doc], len(run)
                )
    return [
        (
            doc,
            "\n".join(
                text for line, text in enumerate(doc_lines) if line not in dropped
            ),
            sorted(dropped),
            longest[doc],
        )
        for doc, (doc_lines, dropped) in enumerate(zip(lines, removed))
    ]


def test_removes_later_duplicates_but_keeps_isolated_short_lines(spark):
    notice = "All rights are reserved here."
    texts = [f"a\nb\nc\nYes.\n{notice}", f"x\nYes.\ny\n{notice}\nz\na\nb\nc", notice]
    assert sorted(drop_repeated_lines(make_documents(spark, texts)).collect()) == [
        (0, texts[0], [], 3),
        (1, "x\nYes.\ny\nz", [3, 5, 6, 7], 3),
        (2, "", [0], 1),
    ]


@pytest.mark.parametrize(("min_lines", "min_chars"), [(3, 20), (5, 12), (1, 99)])
def test_random_and_periodic_texts_match_brute_force(spark, min_lines, min_chars):
    rng = random.Random(min_lines)
    line_pool = ["", "a", "b", "five5", "é" * 9, "x" * 21]
    texts = [
        "\n".join(
            rng.choice([*line_pool, *line_pool, str(rng.random())])
            for _ in range(rng.randint(1, 14))
        )
        for _ in range(40)
    ]
    texts += [texts[3], texts[4] + "\n" + texts[5], "a\n" * 13, "a\nb\n" * 6 + "b"]
    result = drop_repeated_lines(make_documents(spark, texts), min_lines, min_chars)
    assert sorted(result.collect()) == reference_line_dedup(texts, min_lines, min_chars)


def test_suffix_array_is_sorted_and_has_exact_lcp(spark):
    rng = random.Random(2)
    base = rng.choices([-5, 7], k=30)
    sequences = [
        [9 if rng.random() < 0.05 else value for value in base[rng.randint(0, 9) :]]
        for _ in range(25)
    ]
    sequences += [[7] * 29, [7], [9, 9]]
    rows = [
        (doc, doc, line, value, 1)
        for doc, sequence in enumerate(sequences)
        for line, value in enumerate(sequence)
    ]
    lines = spark.createDataFrame(
        rows, "doc int, doc_id int, line int, line_id long, chars int"
    )
    suffix_array = (
        with_lcp(build_suffix_array(build_line_suffixes(lines, 1, 0).checkpoint()))
        .orderBy("position")
        .collect()
    )

    suffixes = [sequences[row.doc][row.line :] for row in suffix_array]
    assert len(suffixes) == len(rows) and suffixes == sorted(suffixes)
    assert [row.lcp for row in suffix_array] == [
        0,
        *(len(commonprefix(pair)) for pair in zip(suffixes, suffixes[1:])),
    ]


def test_preserves_edge_case_rows_and_uses_no_python_udfs(spark, tmp_path, capsys):
    duplicate_docs = spark.createDataFrame(
        [(-9, generate_text(7, 80)), (10, f"new\n{generate_text(1099, 60)}")],
        DOCUMENT_SCHEMA,
    )
    make_edge_case_documents(spark).unionByName(
        duplicate_docs, allowMissingColumns=True
    ).write.parquet(str(tmp_path / "docs"))
    result = drop_repeated_lines(spark.read.parquet(str(tmp_path / "docs")))
    expected = [(*row, [], "extra") for row in EDGE_CASE_ROWS] + [
        (-9, "", [0], None),
        (10, "new", [1], None),
    ]
    assert sorted_rows(
        result.select("doc_id", "text", "removed_lines", "row").collect()
    ) == sorted_rows(expected)
    result.explain()
    assert not re.search("Python|Arrow|Pandas", capsys.readouterr().out)


def test_empty_input_returns_no_rows(spark):
    assert drop_repeated_lines(make_documents(spark, [])).collect() == []


def test_sample_corpus_matches_brute_force(spark, larger_sample_dir):
    docs = spark.read.parquet(f"{larger_sample_dir}/documents.parquet")
    doc_ids, texts = zip(*sorted(docs.select("doc_id", "text").collect()))
    expected = [
        (doc_ids[doc], text, len(removed), longest)
        for doc, text, removed, longest in reference_line_dedup(texts, 3, 20)
    ]
    assert (
        sorted(line_deduplicated_documents(spark, larger_sample_dir).collect())
        == expected
    )
    assert any(n_removed for _, _, n_removed, _ in expected)


def test_partial_hash_collisions_are_not_duplicates(spark):
    hashes = [(1, 1), (1, 2), (2, 1), (1, 2), (1, 1), (1, 3)]
    rows = [
        (doc, doc, 0, *hash_parts, 30, 100 + doc)
        for doc, hash_parts in enumerate(hashes)
    ]
    lines = spark.createDataFrame(
        rows, ["doc", "doc_id", "line", "hash_high", "hash_low", "chars", "serial"]
    )
    assert dict(find_duplicate_lines(lines).select("doc", "line_id").collect()) == {
        0: 100,
        4: 100,
        1: 101,
        3: 101,
    }
