"""Tournament-to-city mapping, with audits of the mapping rules and lookup tables."""

import json

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    bool_or,
    coalesce,
    col,
    collect_set,
    count,
    count_if,
    explode,
    from_json,
    get,
    levenshtein,
    lit,
    lower,
    min_by,
    overlay,
    sequence,
    struct,
    trim,
)
from pyspark.sql.types import ArrayType

from matchform.operators.skew import salted_join
from matchform.sources.scratch import checkpointed
from matchform.sources.storage import require_columns

RULE_COLUMNS = ["priority", "kind", "pattern", "target_city"]

# Up to this many rules are evaluated inline on each row, avoiding a join. Larger rule sets are applied with a join.
MAX_INLINE_RULES = 100

# Maximum Levenshtein distance between an unmatched name and a suggested city.
MAX_EDITS = 2


def with_city(
    matches: DataFrame, rules: DataFrame, max_inline_rules: int = MAX_INLINE_RULES
) -> DataFrame:
    """Add ``target_city`` and the ``rule_priority`` of the matching rule.

    A rule of kind ``equals`` or ``contains`` compares ``tourney_name`` with its literal, case-sensitive pattern.
    The matching rule with the lowest priority value applies. If none matches, the city defaults to the tournament name.
    """
    require_columns(rules, RULE_COLUMNS, "the city rules")
    rules = rules.filter(col("kind").isin("equals", "contains")).select(*RULE_COLUMNS)
    name = col("tourney_name")

    collected_rules = rules.orderBy("priority").take(max_inline_rules + 1)
    if len(collected_rules) > max_inline_rules:
        best_rules = _find_best_rule_per_name(matches.select(name).distinct(), rules)
        salt_cols = ["match_id"] if "match_id" in matches.columns else matches.columns
        joined = salted_join(matches, best_rules, ["tourney_name"], salt_cols, "left")
        return joined.withColumn("target_city", coalesce("target_city", name))

    # Embed the rules as data rather than as a CASE expression, whose generated code would quickly grow too large for
    # the JVM to compile and slow down the entire scan.
    rule_array = from_json(
        lit(json.dumps([rule.asDict() for rule in collected_rules])),
        ArrayType(rules.schema),
    )

    def matches_rule(rule: Column) -> Column:
        return name.contains(rule["pattern"]) & (
            (rule["kind"] == "contains") | (name == rule["pattern"])
        )

    return (
        matches.withColumn("rule", get(F.filter(rule_array, matches_rule), 0))
        .withColumns(
            {
                "target_city": coalesce("rule.target_city", name),
                "rule_priority": col("rule.priority"),
            }
        )
        .drop("rule")
    )


def _find_best_rule_per_name(names: DataFrame, rules: DataFrame) -> DataFrame:
    """Find each name's best rule in a rule set of any size by equi-joining patterns to same-length substrings."""
    name = col("tourney_name")
    length = col("length")
    pattern_lengths = rules.agg(collect_set(F.length("pattern"))).scalar()
    substrings = (
        names.withColumn("lengths", pattern_lengths)
        .withColumn("length", explode("lengths"))
        .filter(length <= F.length(name))
        .withColumn("start", explode(sequence(lit(1), F.length(name) - length + 1)))
        .select(name, name.substr(col("start"), length).alias("pattern"))
    )
    return (
        substrings.join(rules, "pattern")
        .filter((col("kind") == "contains") | (col("pattern") == name))
        .groupBy(name)
        .agg(
            min_by("target_city", "priority").alias("target_city"),
            F.min("priority").alias("rule_priority"),
        )
    )


def tournament_cities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each match's free-text tournament name to a city using priority-ordered rules."""
    match_log = spark.read.parquet(f"{data_dir}/match_log.parquet")
    rules = spark.read.parquet(f"{data_dir}/city_rules.parquet")
    return with_city(match_log, rules).select(
        "match_id", "tourney_name", "target_city", "rule_priority"
    )


def city_mapping_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mapped city for each outdoor tournament name, sorted by name for manual review."""
    match_log = spark.read.parquet(f"{data_dir}/match_log.parquet")
    rules = spark.read.parquet(f"{data_dir}/city_rules.parquet")
    name_counts = (
        match_log.filter(col("indoor") == "O")
        .groupBy("tourney_name")
        .agg(count("*").alias("matches"))
    )
    mapped = with_city(name_counts, rules).select(
        "tourney_name", "target_city", "matches"
    )
    return mapped.orderBy(asc_nulls_last("tourney_name"))


def lookup_gap_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return cities missing a weather station or host country, and lookup entries that no match references."""
    match_log = spark.read.parquet(f"{data_dir}/match_log.parquet")
    rules = spark.read.parquet(f"{data_dir}/city_rules.parquet")
    stations = spark.read.parquet(f"{data_dir}/city_stations.parquet")
    hosts = spark.read.parquet(f"{data_dir}/host_countries.parquet")

    city_references = (
        with_city(match_log, rules)
        .select("target_city", lit("match").alias("source"), "indoor")
        .unionByName(
            stations.select("target_city", lit("station").alias("source")),
            allowMissingColumns=True,
        )
        .unionByName(
            hosts.select("target_city", lit("host").alias("source")),
            allowMissingColumns=True,
        )
    )
    source = col("source")
    cities = city_references.groupBy("target_city").agg(
        count_if(source == "match").alias("matches"),
        count_if(col("indoor") == "O").alias("outdoor_matches"),
        bool_or(source == "station").alias("has_station"),
        bool_or(source == "host").alias("has_host"),
    )
    is_complete = col("has_station") & col("has_host") & (col("matches") > 0)
    return cities.filter(col("target_city").isNotNull() & ~is_complete)


def city_rule_suggestions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fuzzy-match each outdoor venue without a station to the closest known city to find likely misspellings.

    Uses the symmetric delete algorithm to avoid a cross join. Two strings within ``MAX_EDITS`` edits become equal
    after deleting at most that many characters from each, so joining on these deletion variants finds every
    candidate. Levenshtein distance is then computed only for the candidates.
    """
    match_log = spark.read.parquet(f"{data_dir}/match_log.parquet")
    rules = spark.read.parquet(f"{data_dir}/city_rules.parquet")
    stations = spark.read.parquet(f"{data_dir}/city_stations.parquet")

    normalized_city = lower(trim("target_city"))
    cities = stations.select(
        col("target_city").alias("suggested_city"), normalized_city.alias("city_text")
    )
    unmatched = (
        with_city(
            match_log.filter(col("indoor") == "O").dropna(subset=["tourney_name"]),
            rules,
        )
        .groupBy("target_city")
        .agg(count("*").alias("matches"))
        .join(stations, "target_city", "left_anti")
        .select(
            col("target_city").alias("unmatched_name"),
            "matches",
            normalized_city.alias("name_text"),
        )
        .transform(checkpointed)
    )

    # Skip names too long to match any city, since they would generate a large number of deletion variants.
    max_city_length = cities.agg(F.max(F.length("city_text"))).scalar()
    candidate_names = unmatched.filter(
        F.length("name_text") <= max_city_length + MAX_EDITS
    )
    # Spark's size estimates ignore rows added by explode(), so force a sort-merge join to prevent a broadcast.
    closest_cities = (
        _with_deletion_variants(candidate_names, "name_text")
        .join(_with_deletion_variants(cities, "city_text").hint("merge"), "shortened")
        .withColumn("distance", levenshtein("name_text", "city_text"))
        .filter(col("distance") <= MAX_EDITS)
        .groupBy("unmatched_name")
        .agg(F.min(struct("distance", "suggested_city")).alias("nearest"))
    )
    return unmatched.join(closest_cities, "unmatched_name", "left").select(
        "unmatched_name", "matches", "nearest.suggested_city", "nearest.distance"
    )


def _with_deletion_variants(df: DataFrame, text_col: str) -> DataFrame:
    """Generate one row for each way to delete up to ``MAX_EDITS`` characters from ``text_col``, left to right."""
    variant = col("shortened")
    delete_pos = col("cut")
    df = df.withColumns({"shortened": col(text_col), "cut": lit(1)})
    for _ in range(MAX_EDITS):
        # Deleting at the position just past the end of the string is a no-op.
        df = df.withColumn("cut", explode(sequence(delete_pos, F.length(variant) + 1)))
        df = df.withColumn("shortened", overlay(variant, lit(""), delete_pos, 1))
    return df.drop("cut")
