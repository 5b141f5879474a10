"""Column expressions for string matching, length checks and normalization."""

import string
from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

UNKNOWN = "UNKNOWN"


def matches(text: Column, pattern: str) -> Column:
    """Return whether the entire string matches the pattern. Anchoring with ``$`` would accept a trailing newline."""
    return text.rlike(rf"\A(?:{pattern})\z")


def stored_length(text: Column | str) -> Column:
    """Return the length used for column limit checks: code points, excluding trailing spaces."""
    return F.length(F.rtrim(text))


def exceeds_length(
    text: Column, limit: int, length_fn: Callable[[Column], Column] = stored_length
) -> Column:
    """Return whether the string is longer than ``limit``. Characters are counted only if the byte length exceeds it."""
    return (F.octet_length(text) > limit) & (length_fn(text) > limit)


def ascii_lower(text: Column | str) -> Column:
    """Lowercase ASCII letters, leaving all other characters unchanged."""
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def normalize_whitespace(text: Column | str) -> Column:
    """Collapse each run of spaces, tabs and line breaks into a single space, and trim both ends."""
    return F.trim(F.regexp_replace(text, r"[ \t\r\n]+", " "))


def coalesce_unknown(text: Column | str) -> Column:
    """Replace nulls with ``UNKNOWN``, the label that reports use for missing values."""
    return F.coalesce(text, F.lit(UNKNOWN))
