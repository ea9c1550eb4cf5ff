"""Deduplicates repeated runs of lines using a suffix array built with only native Spark functions.

Lines with the same 128-bit hash share an id, so a document is a sequence of ids. Prefix doubling sorts the suffixes of
those sequences, making all occurrences of a run adjacent. The longest common prefix (LCP) of adjacent suffixes then
splits the array into intervals, one per repeated run. Only the first occurrence in each interval is kept.

Only ids are shuffled until the final join. A unique line cannot be part of a repeat, so it is filtered out up front
and terminates the preceding suffixes, just like a document boundary.
"""

import math

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_distinct,
    array_except,
    array_join,
    array_remove,
    array_size,
    broadcast,
    coalesce,
    col,
    collect_list,
    count,
    element_at,
    explode,
    flatten,
    floor,
    greatest,
    lag,
    last,
    lead,
    least,
    length,
    lit,
    monotonically_increasing_id,
    pmod,
    posexplode,
    row_number,
    sequence,
    shiftright,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
    zip_with,
)

from matchform.operators.ordering import with_global_row_index
from matchform.operators.skew import with_group_count_and_min
from matchform.sources.scratch import checkpointed, new_scratch_dir

# Rank assigned to positions past the end of a suffix.
NULL_SENTINEL = -(1 << 63)

LINE_HASH_COLUMNS = ["hash_high", "hash_low"]

RESULT_COLUMNS = ["removed_lines", "longest_repeat"]


def find_duplicate_lines(lines: DataFrame) -> DataFrame:
    """Return the materialised lines whose hash is not unique, with the minimum ``serial`` per hash as ``line_id``.

    64-bit line hashes would collide in a very large corpus. Serial numbers are the same size and collision-free.
    """
    grouped = with_group_count_and_min(
        lines, LINE_HASH_COLUMNS, spread_by=["doc", "line"], least=col("serial")
    )
    duplicates = grouped.filter(col("group_rows") > 1)
    return duplicates.select(
        "doc", "doc_id", "line", col("group_least").alias("line_id"), "chars"
    )


def build_line_suffixes(lines: DataFrame, min_lines: int, min_chars: int) -> DataFrame:
    """Build one suffix per distinct document and line from the output of ``find_duplicate_lines``.

    ``stretch_lines`` is the length of the enclosing segment of consecutive duplicate lines. ``room`` is the suffix
    length, up to the end of that segment. ``needed`` is the minimum length of a removable run starting at this line.
    """
    deduplicated = lines.repartition("doc").dropDuplicates(["doc", "line"])
    doc_window = Window.partitionBy("doc").orderBy("line")
    segment_window = Window.partitionBy("doc", "stretch")
    too_short = [
        F.sum("chars").over(doc_window.rowsBetween(0, end)) < min_chars
        for end in range(min_lines - 1)
    ]
    return deduplicated.withColumn(
        "stretch", col("line") - row_number().over(doc_window)
    ).select(
        "doc",
        "doc_id",
        "line",
        "line_id",
        (F.max("line").over(segment_window) - col("line") + 1).alias("room"),
        count("*").over(segment_window).alias("stretch_lines"),
        sum((flag.cast("int") for flag in too_short), lit(1)).alias("needed"),
    )


def build_suffix_array(suffixes: DataFrame) -> DataFrame:
    """Add each suffix's ``position`` in the lexicographic order of line ids, using prefix doubling.

    Entry k of ``ranks`` orders the suffixes by their first 2**k lines. Each iteration pairs a rank with the one 2**k
    lines ahead and ranks the pairs. Fully ranked segments leave the active set, so later iterations process few rows.
    """
    spark = suffixes.sparkSession
    scratch_dir = new_scratch_dir(spark, "line-ranks")
    num_salts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    window = Window.partitionBy("doc").orderBy("line")
    pair_cols = ["first_half", "second_half"]
    max_segment_lines = suffixes.agg(F.max("stretch_lines")).first()[0] or 0

    active = suffixes.withColumn("ranks", array("line_id")).drop("line_id")
    ranked = active.filter(col("stretch_lines") == 1)
    span = 1
    while span < max_segment_lines:
        rank = element_at("ranks", -1)
        paired = active.filter(col("stretch_lines") > span).withColumns(
            {
                "first_half": rank,
                "second_half": when(
                    col("room") > span, lead(rank, span).over(window)
                ).otherwise(NULL_SENTINEL),
                "salt": pmod(xxhash64("doc", "line"), lit(num_salts)),
            }
        )
        # Ranks must follow pair order but may have gaps. A frequent pair is sorted once per salt, not per occurrence.
        new_ranks = (
            paired.select(*pair_cols, "salt")
            .distinct()
            .repartitionByRange(*pair_cols)
            .sortWithinPartitions(*pair_cols, "salt")
            .withColumn("rank", monotonically_increasing_id())
            .withColumn("rank", F.min("rank").over(Window.partitionBy(*pair_cols)))
        )
        span *= 2
        doubled = paired.join(new_ranks, [*pair_cols, "salt"]).withColumn(
            "ranks", array_append("ranks", col("rank"))
        )
        doubled.select(active.columns).write.parquet(f"{scratch_dir}/{span}")
        active = spark.read.schema(active.schema).parquet(f"{scratch_dir}/{span}")
        ranked = ranked.unionByName(active.filter(col("stretch_lines") <= span))
    # A scalar leading sort key resolves most comparisons without comparing the arrays.
    ranked = ranked.drop("stretch_lines").withColumn("line_id", col("ranks")[0])
    return with_global_row_index(ranked, ["line_id", "ranks", "doc", "line"]).drop(
        "row_count"
    )


def with_lcp(suffix_array: DataFrame) -> DataFrame:
    """Add ``lcp``, the length in lines of the longest common prefix of each suffix and its predecessor in the array.

    If a suffix and its predecessor continue the previous line's match, their LCP is that match's LCP minus one. Lines
    are compared only for the remaining suffixes, whose LCPs sum to O(n log n) even in periodic text.
    """
    doc_window = Window.partitionBy("doc").orderBy("line")
    predecessors = suffix_array.select(
        (col("position") + 1).alias("position"),
        struct("doc", "line", "room", "ranks").alias("before"),
    )
    # Equal ranks at k levels bound the LCP between 2**(k - 1) and 2**k lines, unless a suffix ends earlier.
    rank_matches = zip_with(
        "ranks", "before.ranks", lambda left, right: left.eqNullSafe(right)
    )
    bound = F.pow(lit(2), col("equal_levels")).cast("long")
    max_lcp = (
        when(bound > 1, least(bound, "room", "before.room")).otherwise(0).cast("int")
    )
    lcp_bounds = (
        suffix_array.join(predecessors, "position", "left")
        .withColumn(
            "equal_levels",
            coalesce(array_size(array_remove(rank_matches, False)), lit(0)),
        )
        .select(
            "doc",
            "doc_id",
            "line",
            "position",
            "needed",
            col("before.doc").alias("other_doc"),
            (col("before.line") - col("line")).alias("shift"),
            least(shiftright(bound, 1), max_lcp).cast("int").alias("at_least"),
            max_lcp.alias("at_most"),
        )
    )
    alignment = struct("other_doc", "shift")
    continues_match = (lag("at_least").over(doc_window) > 1) & (
        lag(alignment).over(doc_window) == alignment
    )
    pairs = checkpointed(
        lcp_bounds.withColumn("continues", coalesce(continues_match, lit(False)))
    )

    line_ids = suffix_array.select("doc", col("line").alias("probe"), "line_id")
    other_ids = line_ids.toDF("other_doc", "other_probe", "other_id")
    lines_to_compare = sequence(
        col("line") + col("at_least"), col("line") + col("at_most") - 1
    )
    mismatches = (
        pairs.filter(~col("continues") & (col("at_least") < col("at_most")))
        .select(
            "doc",
            "line",
            "other_doc",
            "shift",
            explode(lines_to_compare).alias("probe"),
        )
        .withColumn("other_probe", col("probe") + col("shift"))
        .join(line_ids, ["doc", "probe"])
        .join(other_ids, ["other_doc", "other_probe"])
        .filter(col("line_id") != col("other_id"))
        .groupBy("doc", "line")
        .agg(F.min("probe").alias("mismatch"))
    )
    match_end = when(
        ~col("continues"), coalesce("mismatch", col("line") + col("at_most"))
    )
    lcp = last(match_end, ignorenulls=True).over(doc_window) - col("line")
    joined = pairs.join(mismatches, ["doc", "line"], "left")
    return joined.select(
        "doc", "doc_id", "line", "position", "needed", lcp.alias("lcp")
    )


def find_run_occurrences(suffix_array: DataFrame, min_lines: int) -> DataFrame:
    """Return one row per suffix and enclosing LCP interval, for each ``depth`` from ``needed`` to ``min_lines``.

    Suffixes in an interval share their first ``depth`` lines, and ``is_copy`` flags all but the first occurrence.
    Deeper intervals are redundant, since a longer run is the union of its sub-runs of ``min_lines`` lines.
    ``repeat_lines`` is the length of the maximal repeat that starts at the suffix.
    """
    num_partitions = int(
        suffix_array.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    rows_per_block = max(math.ceil(suffix_array.count() / (4 * num_partitions)), 1)
    next_lcps = suffix_array.select(
        (col("position") - 1).alias("position"), col("lcp").alias("next_lcp")
    )
    blocks = suffix_array.withColumn("block", floor(col("position") / rows_per_block))

    # An interval is identified by its start position. It may span much of the array, so scan the array in blocks and
    # use one summary row per block to forward-fill the last interval start at each depth into later blocks.
    depths = range(1, min_lines + 1)
    last_starts = {
        f"carried_{depth}": F.max(when(col("lcp") < depth, col("position")))
        for depth in depths
    }
    preceding_window = Window.orderBy("block").rowsBetween(
        Window.unboundedPreceding, -1
    )
    preceding_starts = (
        blocks.groupBy("block")
        .agg(*(start.alias(name) for name, start in last_starts.items()))
        .withColumns({name: F.max(name).over(preceding_window) for name in last_starts})
    )
    block_window = Window.partitionBy("block").orderBy("position")
    intervals = array(
        *(
            coalesce(start.over(block_window), name)
            for name, start in last_starts.items()
        )
    )
    members = (
        blocks.join(next_lcps, "position", "left")
        .join(broadcast(preceding_starts), "block")
        .withColumns(
            {"intervals": intervals, "repeat_lines": greatest("lcp", "next_lcp")}
        )
        .select(
            "doc",
            "doc_id",
            "line",
            "needed",
            "repeat_lines",
            posexplode("intervals").alias("level", "interval"),
        )
        .withColumn("depth", col("level") + 1)
        .filter(col("depth").between(col("needed"), col("repeat_lines")))
        .select("doc", "doc_id", "line", "repeat_lines", "depth", "interval")
        .transform(checkpointed)
    )
    sort_key = struct("doc_id", "doc", "line")
    grouped = with_group_count_and_min(
        members, ["interval", "depth"], spread_by=["doc", "line"], least=sort_key
    )
    return grouped.select(
        "doc",
        "line",
        "depth",
        "repeat_lines",
        (sort_key != col("group_least")).alias("is_copy"),
    )


def drop_repeated_lines(
    docs: DataFrame, min_lines: int = 3, min_chars: int = 20
) -> DataFrame:
    """Remove all but the first occurrence of each repeated run of lines from ``text``, without dropping rows.

    Lines are split on ``\\n`` and compared by a 128-bit hash of their bytes. A run qualifies if it has at least
    ``min_lines`` lines or ``min_chars`` characters, so a lone "Yes." or blank line is kept. Occurrences are ordered by
    ``doc_id`` (nulls first), then by line; they may have any length, share a document or overlap. Adds
    ``removed_lines``, the zero-based numbers of the removed lines, and ``longest_repeat``, the line count of the
    document's longest qualifying run that also occurs at another position.

    Null text stays null, and text with every line removed becomes empty. Rows with the same id but different text are
    separate documents, ordered by a hash of the text. Rows with the same id and text are one document and get the same
    result. Other columns pass through, but existing columns named like the two result columns are overwritten.
    """
    if min_lines < 1:
        raise ValueError("min_lines must be positive")
    spark = docs.sparkSession
    scratch_dir = new_scratch_dir(spark, "line-dedup")
    # Ids may be null or non-unique, so key each document by a hash of its id and text.
    doc_key = xxhash64("doc_id", "text").alias("doc")

    hash_cols = [
        xxhash64(lit(seed), "content").alias(name)
        for seed, name in enumerate(LINE_HASH_COLUMNS)
    ]
    lines = (
        docs.select(doc_key, "doc_id", "text")
        .select(
            "doc", "doc_id", posexplode(split("text", "\n")).alias("line", "content")
        )
        .select("doc", "doc_id", "line", *hash_cols, length("content").alias("chars"))
        .withColumn("serial", monotonically_increasing_id())
    )
    lines.write.parquet(f"{scratch_dir}/lines")
    duplicates = find_duplicate_lines(spark.read.parquet(f"{scratch_dir}/lines"))
    build_line_suffixes(duplicates, min_lines, min_chars).write.parquet(
        f"{scratch_dir}/suffixes"
    )
    with_lcp(
        build_suffix_array(spark.read.parquet(f"{scratch_dir}/suffixes"))
    ).write.parquet(f"{scratch_dir}/array")
    occurrences = find_run_occurrences(
        spark.read.parquet(f"{scratch_dir}/array"), min_lines
    )

    lines_to_remove = when(
        col("is_copy"), sequence("line", col("line") + col("depth") - 1)
    )
    edits = occurrences.groupBy("doc").agg(
        sort_array(array_distinct(flatten(collect_list(lines_to_remove)))).alias(
            "removed"
        ),
        F.max("repeat_lines").alias("longest"),
    )
    edits.write.parquet(f"{scratch_dir}/edits")

    keyed_docs = docs.drop(*RESULT_COLUMNS).select(doc_key, struct("*").alias("row"))
    old_lines = col("old_lines")
    retained_indices = array_except(sequence(lit(0), size(old_lines) - 1), "removed")
    new_text = array_join(
        transform(retained_indices, lambda index: old_lines[index]), "\n"
    )
    text = when(old_lines.isNotNull(), new_text).otherwise(col("row.text"))
    return (
        keyed_docs.join(spark.read.parquet(f"{scratch_dir}/edits"), "doc", "left")
        .withColumn("old_lines", when(size("removed") > 0, split("row.text", "\n")))
        .withColumn("row", col("row").withField("text", text))
        .select(
            "row.*",
            coalesce("removed", array()).alias("removed_lines"),
            coalesce("longest", lit(0)).alias("longest_repeat"),
        )
    )


def line_deduplicated_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every document with repeated line runs deduplicated, along with the number of lines removed."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    return drop_repeated_lines(docs).select(
        "doc_id",
        "text",
        size("removed_lines").alias("n_removed_lines"),
        "longest_repeat",
    )
