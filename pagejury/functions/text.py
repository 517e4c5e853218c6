"""Column expressions for titles and other short strings."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def decode_title(raw: Column) -> Column:
    """Decode bytes as UTF-8, replacing each invalid sequence with U+FFFD."""
    return F.make_valid_utf8(raw.cast("string"))


def display_title(page_title: Column | str = "page_title") -> Column:
    """Replace underscores with spaces to get the human-readable title used in verdicts."""
    return F.replace(page_title, F.lit("_"), F.lit(" "))


def normalize_title(title: Column | str) -> Column:
    """Normalize a title for matching: replace underscores with spaces, trim and lowercase."""
    return F.lower(F.trim(display_title(title)))


def body_length(body: Column | str) -> Column:
    """Return the text length in code points, not bytes."""
    return F.char_length(body)


def null_if_empty(text: Column | str) -> Column:
    """Convert empty strings to null. Whitespace-only strings are preserved."""
    return F.nullif(text, F.lit(""))


def tokenize_words(text: Column | str) -> Column:
    """Split text into lowercase tokens of Unicode letters and digits."""
    return F.regexp_extract_all(F.lower(text), F.lit(r"[\p{L}\p{N}]+"), 0)
