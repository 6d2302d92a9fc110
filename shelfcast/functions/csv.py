"""Strict CSV line parsing.

Spark's CSV parser tolerates malformed quotes and requires one schema for all files. Incoming files
must be rejected for malformed quotes, and each has its own header.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    length,
    lit,
    regexp_extract_all,
    replace,
    split,
    transform,
    when,
)

# Possessive quantifiers keep matching linear-time and avoid stack overflows on long lines.
FIELD = r'(?:"(?:[^"]++|"")*+"|[^",]*+)'


def matches(text: Column, pattern: str) -> Column:
    """Check whether `text` fully matches. Unlike `$`, this does not ignore a trailing newline."""
    return text.rlike(rf"\A(?:{pattern})\z")


def split_fields(line: Column) -> Column:
    """Split a line into unquoted fields, returning null if its quoting is malformed."""
    quoted_fields = regexp_extract_all(concat(line, lit(",")), lit(f"({FIELD}),"))
    return when(~line.contains('"'), split(line, ",")).when(
        matches(line, f"{FIELD}(?:,{FIELD})*+"), transform(quoted_fields, _unquote)
    )


def _unquote(field: Column) -> Column:
    unquoted = replace(field.substr(lit(2), length(field) - 2), lit('""'), lit('"'))
    return when(field.startswith('"'), unquoted).otherwise(field)
