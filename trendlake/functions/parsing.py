"""Strict parsers for raw text from source files. Malformed values become null.

Spark's casts are more lenient than the source formats (tabs around numbers, ``yes`` as a boolean,
dates without a time), so each parser validates the format first and leaves range checks to the cast.
"""

import uuid

from pyspark.sql import Column
from pyspark.sql import functions as F

_INTEGER_PATTERN = r"\A *[+-]?[0-9]+ *\z"
_CHART_DATE_PATTERN = r"\A\d\d\.\d\d\.\d\d\z"
_TIMESTAMP_PATTERN = r"\A(?!0000)\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d\.\d{3}Z\z"
_BOOLEAN_PATTERN = r"(?i)\A(?:true|false)\z"
_UNESCAPED_PERCENT_PATTERN = r"%(?![0-9A-Fa-f]{2})"
_END_MARKER = f"end_{uuid.uuid4().hex}"

# Placeholder that chart files use for a video with no tags.
NO_TAGS = "[none]"


def integer(text: Column, sql_type: str = "bigint") -> Column:
    """Parse ASCII digits as ``sql_type``, allowing a sign and surrounding spaces."""
    return F.when(text.rlike(_INTEGER_PATTERN), text.try_cast(sql_type))


def chart_day(text: Column) -> Column:
    """Parse a ``yy.dd.MM`` date in this century: ``24.15.03`` is 15 March 2024."""
    return F.when(text.rlike(_CHART_DATE_PATTERN), F.try_to_date(text, "yy.dd.MM"))


def instant(text: Column) -> Column:
    """Parse a UTC timestamp formatted like ``2024-03-07T10:50:46.000Z``."""
    return F.when(text.rlike(_TIMESTAMP_PATTERN), text.try_cast("timestamp"))


def flag(text: Column) -> Column:
    """Parse ``true`` or ``false`` as a boolean, ignoring case."""
    return F.when(text.rlike(_BOOLEAN_PATTERN), text.try_cast("boolean"))


def tag_list(text: Column) -> Column:
    """Split tags on ``|``, preserving quotes and empty tags; ``NO_TAGS`` yields an empty array."""
    return F.when(text == NO_TAGS, F.array()).otherwise(F.split(text, r"\|"))


def parse_json_document(body: Column, fields_ddl: str) -> Column:
    """Parse ``body`` as a struct of ``fields_ddl``; null unless it is one complete JSON object.

    On its own, ``from_json`` returns partial results for a truncated document and ignores trailing
    text. To detect both, the body is wrapped in an array with an end marker, which must parse as
    the second and last element. The marker's name is random, so the input cannot spoof it.
    """
    envelope = F.from_json(
        F.concat(F.lit("["), body, F.lit(f',{{"{_END_MARKER}":true}}]')),
        f"array<struct<{fields_ddl}, {_END_MARKER}: boolean>>",
        {"allowSingleQuotes": "false"},
    )

    def extract_document(parsed: Column) -> Column:
        is_complete = (F.array_size(parsed) == 2) & F.get(parsed, 1)[_END_MARKER]
        return F.when(is_complete, F.get(parsed, 0).dropFields(_END_MARKER))

    # Bind the result to a lambda variable so the JSON is parsed once, however many fields are read.
    return F.transform(F.array(envelope), extract_document)[0]


def url_decoded(text: Column) -> Column:
    """Decode ``+`` and ``%XX`` once, preserving any ``%`` that does not start a valid escape."""
    return F.url_decode(F.regexp_replace(text, _UNESCAPED_PERCENT_PATTERN, "%25"))


def url_decode_path(text: Column) -> Column:
    """Decode ``%XX`` escapes in a file URI, treating ``+`` as a literal character."""
    return F.url_decode(F.replace(text, F.lit("+"), F.lit("%2B")))
