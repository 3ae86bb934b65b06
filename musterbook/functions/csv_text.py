"""Parse CSV text with Spark's regular expression functions.

Spark's CSV reader applies one header to all files in a read and cannot number records. Each input
file here has its own header, and errors are reported by record number.

Fields are separated by commas and records by line endings; empty lines are skipped. A double-quoted
field may contain commas, line breaks and doubled quotes. Any other quote, including an unclosed
opening quote, is treated as a literal character. All quantifiers are possessive, so matching takes
linear time and constant stack space regardless of field length.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    length,
    lit,
    nullif,
    regexp_extract,
    regexp_extract_all,
    replace,
    split,
    substr,
    substring,
    transform,
    when,
)

_OPEN_QUOTED_PATTERN = r'"(?:[^"]++|"")*+'
_FIELD_PATTERN = rf'(?:{_OPEN_QUOTED_PATTERN}")?+[^,\r\n]*+'
_RECORD_PATTERN = rf"(?=[^\r\n]){_FIELD_PATTERN}(?:,{_FIELD_PATTERN})*+"


def first_record(content: Column) -> Column:
    """Return the text of the first record, or null if there is none."""
    return nullif(regexp_extract(content, _RECORD_PATTERN, 0), lit(""))


def split_blocks(content: Column, records_per_block: int) -> Column:
    """Split ``content`` into blocks of ``records_per_block`` records; the last may have fewer."""
    block_pattern = rf"(?:{_RECORD_PATTERN}[\r\n]*+){{1,{records_per_block}}}+"
    return regexp_extract_all(content, lit(block_pattern), 0)


def split_records(content: Column) -> Column:
    """Split ``content`` into records, without their line endings."""
    return regexp_extract_all(content, lit(_RECORD_PATTERN), 0)


def ends_inside_quotes(line: Column, starts_in_quotes: bool) -> Column:
    """Check whether a line ends inside a quoted field, given whether it starts inside one."""
    text = concat(lit('"'), line) if starts_in_quotes else line
    return text.rlike(
        rf'\A(?:(?:{_OPEN_QUOTED_PATTERN}"|(?!"))[^,\r\n]*+,)*+{_OPEN_QUOTED_PATTERN}\z'
    )


def can_close_quotes(line: Column) -> Column:
    """Check whether the line would close a quoted field left open by an earlier line."""
    return concat(lit('"'), line).rlike(rf'\A{_OPEN_QUOTED_PATTERN}"')


def _unquote(field: Column) -> Column:
    quoted_length = length(regexp_extract(field, rf'\A{_OPEN_QUOTED_PATTERN}"', 0))
    unescaped = replace(substring(field, 2, quoted_length - 2), lit('""'), lit('"'))
    unquoted = concat(unescaped, substr(field, quoted_length + 1))
    return when(field.startswith('"'), unquoted).otherwise(field)


def split_fields(record: Column) -> Column:
    """Split a record into fields, unquoted but otherwise unchanged."""
    fields = regexp_extract_all(
        concat(record, lit(",")), lit(f"({_FIELD_PATTERN}),"), 1
    )
    has_quotes = record.contains('"')
    return when(has_quotes, transform(fields, _unquote)).otherwise(split(record, ","))
