"""Heuristic quality filtering backed by an audit table of rule failures, using only built-in Spark functions.

The texts are scanned once to store each document's metrics and one failure bit per rule. Policies and ablations are
bitmasks over the audit table, so evaluating another policy or measuring a rule's impact never rescans the texts.
"""

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    bit_and,
    bit_or,
    coalesce,
    col,
    concat_ws,
    count,
    flatten,
    get,
    inline,
    length,
    lit,
    raise_error,
    regexp_count,
    regexp_extract_all,
    shiftleft,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
)

from matchform.sources.scratch import new_scratch_dir

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
SYMBOL_PATTERN = r"[#*$%&|<>]"

# Failure predicate for each rule. Append only: a rule's position is its bit index in stored audit tables.
RULES = {
    "too_few_words": lambda df: df.n_words < 50,
    "repeated_phrases": lambda df: 100 * df.n_repeat_words > 50 * df.n_words,
    "many_symbols": lambda df: 100 * df.n_symbols > 10 * df.n_words,
    "duplicate_lines": lambda df: (df.n_dup_lines > 2)
    & (100 * df.n_dup_lines > 30 * df.n_lines),
    "short_words": lambda df: df.word_chars < 3 * df.n_words,
    "long_words": lambda df: df.word_chars > 12 * df.n_words,
    "few_letters": lambda df: 100 * df.n_letters < 60 * df.word_chars,
    "mostly_capitals": lambda df: 100 * df.n_capitals > 50 * df.n_letters,
}

# Rules enforced by each policy version. Released versions are immutable.
POLICIES = {
    1: ["too_few_words", "repeated_phrases"],
    2: ["too_few_words", "repeated_phrases", "many_symbols", "duplicate_lines"],
    3: list(RULES)[:8],
}
BASE_POLICY = 1
CURRENT_POLICY = 3

METRIC_COLUMNS = [
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "n_lines",
    "n_letters",
    "n_capitals",
]

# DuckDB query equivalent to quality_verdicts.
QUALITY_VERDICTS_SQL = r"""
WITH texts AS (
    SELECT doc_id, coalesce(text, '') AS body, regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words,
           regexp_extract_all(coalesce(text, ''), '[^\n]*[^\x20\x09-\x0D][^\n]*') AS lines
    FROM documents
), words AS (
    SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM texts
), phrases AS (
    SELECT doc_id, place, word || ' ' || lead(word) OVER w || ' ' || lead(word, 2) OVER w AS phrase
    FROM words WINDOW w AS (PARTITION BY doc_id ORDER BY place)
), repeated AS (
    SELECT doc_id, place FROM phrases WHERE phrase IS NOT NULL QUALIFY count(*) OVER (PARTITION BY doc_id, phrase) > 1
), covered AS (
    SELECT doc_id, count(DISTINCT place) AS n
    FROM (SELECT doc_id, unnest([place, place + 1, place + 2]) AS place FROM repeated) GROUP BY doc_id
), measured AS (
    SELECT doc_id, len(words) AS n_words, length(regexp_replace(body, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
           len(regexp_extract_all(body, '[#*$%&|<>]')) AS n_symbols,
           len(lines) - len(list_distinct(lines)) AS n_dup_lines, coalesce(n, 0) AS n_repeat_words,
           len(lines) AS n_lines, length(regexp_replace(body, '\PL', '', 'g')) AS n_letters,
           len(regexp_extract_all(body, '\p{Lu}')) AS n_capitals
    FROM texts LEFT JOIN covered USING (doc_id)
)
SELECT doc_id, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words,
       n_words < 50 OR 2 * n_repeat_words > n_words AS base_failed,
       NOT base_failed AND 10 * n_symbols <= n_words AND (n_dup_lines <= 2 OR 10 * n_dup_lines <= 3 * n_lines)
           AND word_chars BETWEEN 3 * n_words AND 12 * n_words AND 10 * n_letters >= 6 * word_chars
           AND 2 * n_capitals <= n_letters AS kept
FROM measured
"""


def rule_mask(rules: Iterable[str]) -> int:
    """Return the bitmask for the given rule names."""
    return sum(1 << list(RULES).index(rule) for rule in set(rules))


def build_audit_table(docs: DataFrame, path: str) -> DataFrame:
    """Compute metrics on each full text, evaluate all rules, write the audit table to ``path`` and read it back.

    The table has ``doc_id``, ``failure_bits``, ``evaluated_bits`` (all currently defined rules) and ``METRIC_COLUMNS``.
    ``word_chars`` counts code points in words, ``n_dup_lines`` counts non-blank lines that duplicate an earlier line,
    and ``n_repeat_words`` counts words covered by a trigram that occurs more than once in the text.

    Returns one row per input row, including duplicates and null ids. Null or empty text has all-zero metrics and fails
    only ``too_few_words``. Repeats are detected by sorting, so the cost is O(n log n) even for very long texts. Other
    columns are ignored.
    """
    text = col("text")
    words = col("words")
    phrases = col("phrases")
    starts = col("starts")
    texts_df = docs.select("doc_id", coalesce(text, lit("")).alias("text"))
    parsed_df = texts_df.select(
        "doc_id",
        regexp_extract_all(text, lit(WORD_PATTERN), 0).alias("words"),
        F.filter(split(text, "\n"), lambda line: line.rlike(WORD_PATTERN)).alias(
            "lines"
        ),
        regexp_count(text, lit(SYMBOL_PATTERN)).alias("n_symbols"),
        (length(text) - regexp_count(text, lit(r"\P{L}"))).alias("n_letters"),
        regexp_count(text, lit(r"\p{Lu}")).alias("n_capitals"),
    )

    # The last two phrases have fewer than three words, so they never match another phrase.
    def build_trigram(word: Column, start: Column) -> Column:
        phrase = concat_ws(" ", word, get(words, start + 1), get(words, start + 2))
        return struct(phrase.alias("phrase"), start.alias("start"))

    def is_duplicate(entry: Column, idx: Column) -> Column:
        return (entry.phrase == get(phrases, idx - 1).phrase) | (
            entry.phrase == get(phrases, idx + 1).phrase
        )

    counts_df = parsed_df.withColumns(
        {
            "n_words": size(words),
            "word_chars": length(concat_ws("", words)),
            "n_lines": size("lines"),
            "n_dup_lines": size("lines") - size(array_distinct("lines")),
            "phrases": sort_array(transform(words, build_trigram)),
        }
    )
    repeats_df = counts_df.withColumn(
        "starts", F.filter(phrases, is_duplicate)["start"]
    )
    repeat_positions = array_distinct(
        flatten(transform(starts, lambda start: array(start, start + 1, start + 2)))
    )
    metrics_df = repeats_df.withColumn("n_repeat_words", size(repeat_positions)).select(
        "doc_id", *(col(name).cast("long") for name in METRIC_COLUMNS)
    )

    failure_bits = lit(0).cast("long")
    for bit, predicate in enumerate(RULES.values()):
        failure_bits = failure_bits.bitwiseOR(
            shiftleft(predicate(metrics_df).cast("long"), bit)
        )
    evaluated_bits = lit(rule_mask(RULES)).cast("long")
    metrics_df.withColumns(
        {"failure_bits": failure_bits, "evaluated_bits": evaluated_bits}
    ).write.parquet(path)
    return docs.sparkSession.read.parquet(path)


def was_evaluated(mask: Column) -> Column:
    """Check whether all rules in ``mask`` were evaluated for a row. An unset failure bit is a pass only if so."""
    return col("evaluated_bits").bitwiseAND(mask) == mask


def apply_policy(audit_df: DataFrame, version: int = CURRENT_POLICY) -> DataFrame:
    """Add ``policy_version``, ``failed_rules`` (the policy rules each document fails) and the ``kept`` flag.

    Existing columns with these names are overwritten. Rows that predate any of the policy's rules raise an error.
    """
    stale_error = raise_error(
        f"The ledger lacks rules of policy {version}: build it again"
    )
    bits = when(
        was_evaluated(lit(rule_mask(POLICIES[version]))), col("failure_bits")
    ).otherwise(stale_error)
    failed_rules = [
        when(bits.bitwiseAND(rule_mask([rule])) != 0, rule)
        for rule in POLICIES[version]
    ]
    return audit_df.withColumns(
        {
            "policy_version": lit(version),
            "failed_rules": array_compact(array(*failed_rules)),
            "kept": bits.bitwiseAND(rule_mask(POLICIES[version])) == 0,
        }
    )


def compute_rule_ablations(audit_df: DataFrame) -> DataFrame:
    """Return ablation statistics per ``policy_version`` and ``rule``, or no rows if the audit table is empty.

    ``failed_docs`` counts documents that fail the rule. ``rescued_docs`` and ``rescued_words`` cover those that fail no
    other rule in the policy, so removing the rule would add them to ``kept_docs``. ``ever_with`` and ``always_with``
    are bitmasks of the policy's other rules failed by any and by all of the failing documents, respectively; a nonzero
    ``always_with`` means the rule is redundant. A policy's statistics cover only documents evaluated on all its rules.
    """
    agg_exprs = [count("*").alias("docs"), F.sum("n_words").alias("words")]
    mask_counts_df = audit_df.groupBy("failure_bits", "evaluated_bits").agg(*agg_exprs)
    ablation_cases = [
        struct(
            lit(version).alias("policy_version"),
            lit(rule).alias("rule"),
            lit(rule_mask([rule])).alias("rule_bit"),
            lit(rule_mask(rules) ^ rule_mask([rule])).alias("other_bits"),
        )
        for version, rules in POLICIES.items()
        for rule in rules
    ]
    fails_rule = col("failure_bits").bitwiseAND(col("rule_bit")) != 0
    other_failures = col("failure_bits").bitwiseAND(col("other_bits"))
    return (
        mask_counts_df.select("*", inline(array(*ablation_cases)))
        .filter(was_evaluated(col("rule_bit").bitwiseOR(col("other_bits"))))
        .groupBy("policy_version", "rule")
        .agg(
            F.sum(
                when(~fails_rule & (other_failures == 0), col("docs")).otherwise(0)
            ).alias("kept_docs"),
            F.sum(when(fails_rule, col("docs")).otherwise(0)).alias("failed_docs"),
            F.sum(
                when(fails_rule & (other_failures == 0), col("docs")).otherwise(0)
            ).alias("rescued_docs"),
            F.sum(
                when(fails_rule & (other_failures == 0), col("words")).otherwise(0)
            ).alias("rescued_words"),
            bit_or(when(fails_rule, other_failures)).alias("ever_with"),
            bit_and(when(fails_rule, other_failures)).alias("always_with"),
        )
    )


def quality_verdicts(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return each document's metrics, whether it fails the base policy, and whether it passes the current policy.

    Writes the ``ledger`` (audit) and ``ablations`` tables under ``output_dir``; neither may already exist.
    """
    output_dir = output_dir or new_scratch_dir(spark, "quality-rules")
    audit_df = build_audit_table(
        spark.read.parquet(f"{data_dir}/documents.parquet"), f"{output_dir}/ledger"
    )
    compute_rule_ablations(audit_df).write.parquet(f"{output_dir}/ablations")
    base_df = apply_policy(audit_df, BASE_POLICY).withColumn(
        "base_failed", ~col("kept")
    )
    return apply_policy(base_df, CURRENT_POLICY).select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        "kept",
    )
