"""Text expressions. Lengths count code points, and "space" always means U+0020."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

# Replacements that convert the form encoding produced by `url_encode` to URL path encoding.
_FORM_TO_PATH = {"+": "%20", "*": "%2A", "%7E": "~", "%2F": "/"}


def replace_each(text: Column, replacements: Mapping[str, str]) -> Column:
    """Apply literal replacements in order."""
    for old, new in replacements.items():
        text = F.replace(text, F.lit(old), F.lit(new))
    return text


def percent_encode(text: Column | str) -> Column:
    """Percent-encode text for a URL path, escaping all UTF-8 bytes except ASCII letters, digits and `_.-~/`."""
    return replace_each(F.url_encode(text), _FORM_TO_PATH)


def normalize_text(text: Column | str) -> Column:
    """Trim and lowercase text for comparison, returning null if the result is empty."""
    return F.when(F.trim(text) != "", F.lower(F.trim(text)))


def exceeds_length(text: Column | str, max_length: int) -> Column:
    """Return whether text exceeds `max_length`. Trailing spaces are ignored, since they are truncated on write."""
    return F.length(F.rtrim(text)) > max_length


def matches_fully(text: Column | str, pattern: str) -> Column:
    """Return whether the entire text matches `pattern`. Unlike `$`, this does not allow an extra trailing newline."""
    return F.regexp_like(text, F.lit(rf"\A(?:{pattern})\z"))


def extract_number_after(text: Column | str, prefix: str, max_digits: int) -> Column:
    """Extract the number from text that is exactly `prefix` followed by up to `max_digits` digits; otherwise return null."""
    digits = F.substr(text, F.lit(len(prefix) + 1))
    return F.when(
        matches_fully(text, rf"\Q{prefix}\E[0-9]{{1,{max_digits}}}"),
        digits.try_cast("bigint"),
    )
