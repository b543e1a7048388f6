"""CSV ingestion that splits large files across tasks where possible.

Spark cannot split a file whose quoted values may contain line breaks. Large files are therefore first scanned in
parallel for such values. Files with one record per line are read in single-line mode, the rest in multiLine mode.
"""

import re
from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.functions import bool_and, bool_or, col

from shelfledger.sources.formats import CSV_OPTIONS

_FILE_LISTING_SCHEMA = (
    "path string, modificationTime timestamp, length bigint, content binary"
)
_LARGE_FILE_BYTES = 32 << 20

_FIELD_PATTERN = r'(?:"(?:[^"\r]++|"")*+"|[^",\r]*+)'
# Whitespace-only lines must not match, because single-line mode would skip them instead of reporting them.
_COMPLETE_RECORD_PATTERN = (
    rf"\A(?![\x00-\x20]+\z){_FIELD_PATTERN}(?:,{_FIELD_PATTERN})*+\r?\z"
)


def stream_file_listing(
    spark: SparkSession, source_dir: str, options: Mapping[str, str]
) -> DataFrame:
    """Return a streaming listing of the files in ``source_dir`` without reading their contents."""
    files = (
        spark.readStream.format("binaryFile")
        .schema(_FILE_LISTING_SCHEMA)
        .options(**options)
        .load(source_dir)
    )
    return files.select("path", "length", col("_metadata.file_path").alias("uri"))


def read_records(
    files: DataFrame, schema: str, options: Mapping[str, str]
) -> DataFrame:
    """Read the CSV records from the files in a ``stream_file_listing`` micro-batch."""
    # Deduplicate: if one file name looks like a glob pattern, the stream repeats the other files in the batch.
    spark = files.sparkSession
    unique_files = sorted(set(files.collect()))
    splittable = _find_line_delimited_files(
        spark, [file for file in unique_files if file.length > _LARGE_FILE_BYTES]
    )

    def read_csv(by_line: bool) -> DataFrame:
        reader = (
            spark.read.schema(schema)
            .options(**CSV_OPTIONS, **options)
            .option("multiLine", not by_line)
        )
        return reader.csv(
            _escape_glob_paths(
                file for file in unique_files if (file.uri in splittable) == by_line
            )
        )

    return (
        read_csv(by_line=False).union(read_csv(by_line=True))
        if splittable
        else read_csv(by_line=False)
    )


def _find_line_delimited_files(spark: SparkSession, files: list[Row]) -> set[str]:
    """Return the URIs of files with one complete record per line and consistent line endings."""
    if not files:
        return set()
    line = col("value")
    lines = spark.read.text(_escape_glob_paths(files), lineSep="\n").groupBy(
        col("_metadata.file_path").alias("uri")
    )
    uniform_endings = bool_and(line.endswith("\r")) | ~bool_or(line.endswith("\r"))
    file_checks = lines.agg(
        (bool_and(line.rlike(_COMPLETE_RECORD_PATTERN)) & uniform_endings).alias(
            "is_splittable"
        )
    )
    return {file.uri for file in file_checks.filter("is_splittable").collect()}


def _escape_glob_paths(files: Iterable[Row]) -> list[str]:
    """Escape glob metacharacters, because Spark readers treat every path as a glob pattern."""
    return [re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", file.path) for file in files]
