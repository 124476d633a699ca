"""Tag normalization and word tokenization for matching and counting terms."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Unicode letters, digits and combining marks.
_WORD_PATTERN = r"[\p{L}\p{M}\p{N}]+"


def distinct_tags(tags: Column | str = "tags_array") -> Column:
    """Return the distinct non-empty tags, lowercased and trimmed of spaces and quotes."""

    def normalize_tag(tag: Column) -> Column:
        return F.coalesce(F.lower(F.btrim(tag, F.lit(' "'))), F.lit(""))

    return F.array_remove(F.array_distinct(F.transform(tags, normalize_tag)), "")


def distinct_words(text: Column | str) -> Column:
    """Tokenize text into distinct lowercase words."""
    return F.array_distinct(
        F.regexp_extract_all(F.lower(text), F.lit(_WORD_PATTERN), 0)
    )
