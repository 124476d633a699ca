"""Parse and format CSV text stored in a string column.

Spark can read CSV files and parse single lines, but cannot parse a whole document stored in a
column value. Fields are delimited by commas and records by LF or CRLF. A quoted field may contain
either delimiter and escapes quotes by doubling them. All regex quantifiers are possessive, so
matching runs in linear time and needs no backtracking stack.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

_FIELD_PATTERN = r'(?:"(?:[^"]++|"")*+"?+)?+(?:[^,\r\n]++|\r(?!\n))*+'
_RECORD_PATTERN = rf"{_FIELD_PATTERN}(?:,{_FIELD_PATTERN})*+"
_LINE_END_PATTERN = r"(?:\r?\n|\z)"


def extract_first_record(document: Column | str) -> Column:
    """Return the first record without its line terminator."""
    return F.regexp_extract(document, _RECORD_PATTERN, 0)


def split_into_blocks(document: Column | str, records_per_block: int) -> Column:
    """Split a document on record boundaries into blocks that separate tasks can parse."""
    pattern = (
        rf"(?:(?!\z){_RECORD_PATTERN}{_LINE_END_PATTERN}){{1,{records_per_block}}}+"
    )
    return F.regexp_extract_all(document, F.lit(pattern), 0)


def records(document: Column | str) -> Column:
    """Split a document into records, dropping line terminators and blank lines."""
    return F.array_remove(
        F.regexp_extract_all(
            document, F.lit(f"({_RECORD_PATTERN}){_LINE_END_PATTERN}"), 1
        ),
        "",
    )


def fields(record: Column) -> Column:
    """Split a record into unquoted field values; a blank record yields an empty array."""
    raw_fields = F.regexp_extract_all(
        F.concat(F.lit(","), record), F.lit(f",({_FIELD_PATTERN})"), 1
    )
    return F.when(record == "", F.array()).otherwise(F.transform(raw_fields, _unquote))


def quoted(value: Column) -> Column:
    """Quote and escape a value as a CSV field; null and empty values become an empty string."""
    escaped = F.replace(value, F.lit('"'), F.lit('""'))
    return F.when(value != "", F.concat(F.lit('"'), escaped, F.lit('"'))).otherwise("")


def format_record(*quoted_fields: Column) -> Column:
    """Join fields, or arrays of fields, into one LF-terminated record."""
    return F.concat(F.concat_ws(",", *quoted_fields), F.lit("\n"))


def _unquote(field: Column) -> Column:
    unescaped = F.replace(
        F.substring(field, 2, F.length(field) - 2), F.lit('""'), F.lit('"')
    )
    return F.when(field.startswith('"') & field.endswith('"'), unescaped).otherwise(
        field
    )
