"""Text format options for ingested and exported files."""

_TIMESTAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ss[.SSSSSS]"

# RFC 4180 with a header row. Whitespace is preserved, and quoted values may contain line breaks.
CSV_OPTIONS = {
    "header": "true",
    "encoding": "UTF-8",
    "escape": '"',
    "multiLine": "true",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}

# Spark's writers truncate timestamps to milliseconds by default.
STRICT_TIMESTAMP_OPTIONS = {"timestampNTZFormat": _TIMESTAMP_FORMAT}

# Holds the raw text of records that do not match the declared schema.
CORRUPT_RECORD_COLUMN = "unparsed_record"
PERMISSIVE_OPTIONS = {
    "mode": "PERMISSIVE",
    "columnNameOfCorruptRecord": CORRUPT_RECORD_COLUMN,
}
