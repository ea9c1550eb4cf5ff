"""Ingestion of match CSV files whose headers vary from file to file.

Spark's CSV reader maps columns by position, so reading such files together silently puts values in the wrong columns.
This module splits each record into fields, then uses column expressions to align them with their own file's header.

Files in a directory are parsed in parallel by ``csv_files`` and can be any size. The ``match_files`` table, which can
also be streamed, stores each file's text in a column that file readers cannot access, so it is parsed with regexes.
"""

import re

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    array_join,
    col,
    concat,
    concat_ws,
    explode,
    get,
    lit,
    map_from_arrays,
    map_keys,
    posexplode,
    regexp_extract_all,
    replace,
    sequence,
    sha2,
    size,
    sort_array,
    substring_index,
    timestamp_millis,
    transform,
    url_decode,
    when,
)

from matchform.operators.skew import salted_join
from matchform.sources.csv_files import (
    FIELD,
    content_checksums,
    field_positions,
    lined_up,
    read_csv_files,
    split_fields,
    with_headers,
)
from matchform.sources.match_log import MATCH_COLUMNS, parse_matches
from matchform.sources.scratch import (
    scratch_scoped,
    hadoop_path,
    new_output_dir,
    new_scratch_dir,
    materialize,
)
from matchform.sources.storage import CSV_WRITE_OPTIONS, require_columns

# Files whose names contain one of these keywords (case-insensitive) are outputs of a previous run, not inputs.
OUTPUT_FILE_KEYWORDS = ["combined", "final"]

# Matches one non-empty record, skipping any byte order mark and preceding empty lines.
CSV_RECORD_PATTERN = rf"\G(?:\A\x{{FEFF}})?+(?:\r?\n)*+(?!\z)({FIELD}(?:,{FIELD})*+)"

# Records are distributed across tasks in chunks of this size, so that a large file is not parsed by a single task.
RECORDS_PER_RUN = 1_000


def is_match_file(file_name: Column) -> Column:
    """Return whether a file name identifies a match input file."""
    is_output = file_name.rlike("(?i)" + "|".join(map(re.escape, OUTPUT_FILE_KEYWORDS)))
    return file_name.endswith(".csv") & ~is_output


def list_files(spark: SparkSession, folder: str) -> DataFrame:
    """List the ``file_name``, ``received_at``, ``size`` and ``path`` of each file in a directory, non-recursively."""
    file_system, dir_path = hadoop_path(spark, folder)
    listing = [
        (status.getModificationTime(), status.getLen(), status.getPath().toString())
        for status in file_system.listStatus(dir_path)
        if status.isFile()
    ]
    files_df = spark.createDataFrame(
        listing, "received_at long, size long, path string"
    )
    received_at = (
        timestamp_millis("received_at").cast("timestamp_ntz").alias("received_at")
    )
    return files_df.select(
        substring_index("path", "/", -1).alias("file_name"), received_at, "size", "path"
    )


def load_match_files(
    spark: SparkSession, table_dir: str | None, match_folder: str | None = None
) -> DataFrame:
    """Load match files from ``match_folder`` if set, otherwise from the ``match_files`` table. Raise if none exist."""
    files_df = (
        list_files(spark, match_folder)
        if match_folder
        else spark.read.parquet(f"{table_dir}/match_files.parquet")
    )
    files_df = files_df.filter(is_match_file(col("file_name")))
    if files_df.isEmpty():
        raise ValueError(
            f"No match file found: a name must end in .csv and not hold {' or '.join(OUTPUT_FILE_KEYWORDS)}"
        )
    return files_df


def _with_column_positions(headers_df: DataFrame) -> DataFrame:
    """Add each header's unexpected columns as ``extra_names``, and the ``positions`` of the match and extra columns."""
    header = col("header")
    expected_columns = lit(MATCH_COLUMNS)
    with_extras_df = headers_df.withColumn(
        "extra_names", array_except(header, expected_columns)
    )
    return with_extras_df.withColumn(
        "positions", field_positions(header, concat(expected_columns, "extra_names"))
    )


def _map_fields_to_columns(records_df: DataFrame) -> DataFrame:
    """Map each record's ``fields`` to named columns using ``positions``. Empty fields become null."""
    extra_values = F.slice("values", len(MATCH_COLUMNS) + 1, size("extra_names"))
    return records_df.withColumn(
        "values", lined_up(col("fields"), col("positions"))
    ).select(
        "file_name",
        "received_at",
        "record_number",
        *[col("values")[index].alias(name) for index, name in enumerate(MATCH_COLUMNS)],
        map_from_arrays("extra_names", extra_values).alias("extras"),
        "rejected_record",
    )


def _read_records_from_content(files_df: DataFrame) -> DataFrame:
    """Parse records from the CSV text in the ``content`` column."""
    require_columns(
        files_df, ["file_name", "received_at", "content"], "the match files"
    )
    lines = col("lines")
    chunk_starts = when(
        size(lines) > 1, sequence(lit(2), size(lines), lit(RECORDS_PER_RUN))
    )
    file_chunks = transform(
        chunk_starts, lambda start: F.slice(lines, start, RECORDS_PER_RUN)
    )
    chunks_df = (
        files_df.filter(is_match_file(col("file_name")))
        .withColumn("lines", regexp_extract_all("content", lit(CSV_RECORD_PATTERN), 1))
        .withColumn("header", split_fields(get(lines, 0)))
        .select(
            "file_name",
            "received_at",
            "header",
            posexplode(file_chunks).alias("run", "records"),
        )
        .repartition("file_name", "run")
    )
    # Resolve column positions once per chunk rather than once per record.
    return _map_fields_to_columns(
        _with_column_positions(chunks_df)
        .select("*", posexplode("records").alias("offset", "record"))
        .withColumn(
            "record_number",
            col("run").cast("long") * RECORDS_PER_RUN + col("offset") + 1,
        )
        .withColumn("fields", split_fields(col("record")))
        .withColumn(
            "rejected_record", when(size("fields") > size("header"), col("record"))
        )
    )


def _file_name_from_uri(source: Column) -> Column:
    """Extract the decoded file name from a URI reported by Spark's readers, preserving literal plus signs."""
    return url_decode(replace(substring_index(source, "/", -1), lit("+"), lit("%2B")))


def _resolve_read_paths(files_df: DataFrame) -> tuple[list[str], DataFrame]:
    """Return glob-escaped paths for the listed files, and a lookup from each ``read_as`` name to the original file.

    Spark's readers skip names that start with "_" or ".", so those files are copied to scratch space under new names.
    """
    spark = files_df.sparkSession
    hadoop_fs = files_df.sparkSession._jvm.org.apache.hadoop.fs
    staging_dir = new_scratch_dir(spark, "hidden-files")
    hadoop_conf = spark._jsc.hadoopConfiguration()
    patterns, lookup_rows = [], []
    for file_name, received_at, read_path in files_df.select(
        "file_name", "received_at", "path"
    ).toLocalIterator():
        if file_name.startswith(("_", ".")):
            source_path = hadoop_fs.Path(read_path)
            target_path = hadoop_fs.Path(f"{staging_dir}/{len(patterns)}")
            source_fs = source_path.getFileSystem(hadoop_conf)
            target_fs = target_path.getFileSystem(hadoop_conf)
            hadoop_fs.FileUtil.copy(
                source_fs, source_path, target_fs, target_path, False, hadoop_conf
            )
            read_path = target_path.toString()
        patterns.append(re.sub(r"[\\{}\[\]*?]", r"\\\g<0>", read_path))
        lookup_rows.append((read_path.rpartition("/")[2], file_name, received_at))
    file_lookup_df = spark.createDataFrame(
        lookup_rows, "read_as string, file_name string, received_at timestamp_ntz"
    )
    return patterns, materialize(file_lookup_df.coalesce(1), "file-names")


def _read_records_from_paths(files_df: DataFrame) -> DataFrame:
    """Read records from the files returned by ``list_files``."""
    patterns, file_lookup_df = _resolve_read_paths(files_df)
    headers_df, records_df = read_csv_files(files_df.sparkSession, patterns)
    joined_df = with_headers(records_df, _with_column_positions(headers_df)).withColumn(
        "read_as", _file_name_from_uri(col("source"))
    )
    return _map_fields_to_columns(
        salted_join(
            joined_df,
            file_lookup_df,
            ["read_as"],
            spread_by=["record_number", "record"],
        )
    )


def file_checksums(files_df: DataFrame) -> DataFrame:
    """Return ``file_name`` and a ``checksum`` of content and arrival time for each file from ``load_match_files``."""
    if "path" in files_df.columns:
        patterns, file_lookup_df = _resolve_read_paths(files_df)
        checksums_df = content_checksums(
            files_df.sparkSession, patterns
        ).withColumnRenamed("checksum", "content")
        keyed_checksums_df = checksums_df.withColumn(
            "read_as", _file_name_from_uri(col("source"))
        )
        files_df = file_lookup_df.join(keyed_checksums_df, "read_as", "left")
    digest = sha2(concat_ws(":", col("received_at").cast("string"), "content"), 256)
    return files_df.select("file_name", digest.alias("checksum"))


def read_records(files_df: DataFrame) -> DataFrame:
    """Split ``load_match_files`` output into records with ``file_name``, ``received_at`` and string match columns.

    ``record_number`` is 1-based within each file, and ``extras`` maps any additional columns to their values.
    Any record with more fields than its header is rejected: its raw text goes in ``rejected_record``, which is null
    for accepted records. When reading from a directory, the lines after an unclosed quote are also rejected.
    """
    return (
        _read_records_from_paths(files_df)
        if "path" in files_df.columns
        else _read_records_from_content(files_df)
    )


def parse_files(files_df: DataFrame) -> DataFrame:
    """Return ``read_records`` output with typed match columns. Also supports streaming the ``match_files`` table."""
    return parse_matches(read_records(files_df))


def combine_files(files_df: DataFrame, output_dir: str) -> DataFrame:
    """Write ``parsed_records``, ``rejected_records`` and the ``combined_matches`` CSV; return the accepted records.

    The CSV includes every extra column from every file. All outputs overwrite those of a previous run.
    """
    parse_files(files_df).write.mode("overwrite").parquet(
        f"{output_dir}/parsed_records"
    )
    records_df = files_df.sparkSession.read.parquet(f"{output_dir}/parsed_records")

    rejected_df = records_df.filter(col("rejected_record").isNotNull())
    rejected_df = rejected_df.select("file_name", "record_number", "rejected_record")
    rejected_df.write.mode("overwrite").parquet(f"{output_dir}/rejected_records")

    accepted_df = records_df.filter(col("rejected_record").isNull()).drop(
        "rejected_record"
    )
    extra_names = accepted_df.select(explode(map_keys("extras"))).distinct().collect()

    # Spark column names are case-insensitive, so an extra "Surface" needs a suffix to avoid colliding with "surface".
    used_names = {"", "file_name", *MATCH_COLUMNS}
    extra_columns = []
    for (name,) in sorted(extra_names):
        alias = name
        while alias.lower() in used_names:
            alias += "_extra"
        used_names.add(alias.lower())
        extra_columns.append(col("extras")[name].alias(alias))

    combined_df = accepted_df.select("file_name", *MATCH_COLUMNS, *extra_columns)
    combined_df.write.mode("overwrite").options(**CSV_WRITE_OPTIONS).csv(
        f"{output_dir}/combined_matches"
    )
    return accepted_df


@scratch_scoped
def combine_match_files(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Combine the files in the ``match_files`` table into one typed DataFrame, and also write it as CSV."""
    files_df = load_match_files(spark, data_dir)
    accepted_df = combine_files(
        files_df, output_dir or new_output_dir(spark, "combined-matches")
    )
    return accepted_df.select("file_name", *MATCH_COLUMNS)


@scratch_scoped
def combine_match_folder(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Combine the top-level match CSV files in a directory into one typed DataFrame, and also write it as CSV.

    Outputs go to subdirectories, which are never read as input, so ``output_dir`` may be the same as ``data_dir``.
    """
    files_df = load_match_files(spark, None, match_folder=data_dir)
    accepted_df = combine_files(
        files_df, output_dir or new_output_dir(spark, "combined-matches")
    )
    return accepted_df.select("file_name", *MATCH_COLUMNS)


def file_header_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each file's read status, missing and extra columns, and accepted and rejected record counts."""
    files_df = spark.read.parquet(f"{data_dir}/match_files.parquet")
    lines = col("lines")
    header = col("header")
    expected_columns = lit(MATCH_COLUMNS)
    is_input = is_match_file(col("file_name"))
    parsed_df = (
        files_df.withColumn(
            "lines",
            when(is_input, regexp_extract_all("content", lit(CSV_RECORD_PATTERN), 1)),
        )
        .withColumn("header", split_fields(get(lines, 0)))
        .withColumn(
            "too_long",
            size(F.filter(lines, lambda line: size(split_fields(line)) > size(header))),
        )
    )
    has_header = header.isNotNull()
    return parsed_df.select(
        "file_name",
        when(has_header, "read")
        .when(is_input, "empty")
        .otherwise("skipped")
        .alias("status"),
        array_join(sort_array(array_except(expected_columns, header)), ",").alias(
            "missing_columns"
        ),
        array_join(sort_array(array_except(header, expected_columns)), ",").alias(
            "extra_columns"
        ),
        when(has_header, size(lines) - 1 - col("too_long"))
        .cast("long")
        .alias("accepted_records"),
        when(has_header, col("too_long")).cast("long").alias("rejected_records"),
    )
