"""Hashtag lists as collections store them: ``['#ndp', '#ndp']`` or ``[]``."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A whole, well-formed list: brackets around comma-separated single-quoted strings.
HASHTAG_LIST_PATTERN = r"^\[('[^']*'(, '[^']*')*)?\]$"
_ITEM_PATTERN = r"'([^']*)'"


def is_hashtag_list(value: Column) -> Column:
    """True when ``value`` is a complete bracketed list of single-quoted strings."""
    return F.coalesce(value.rlike(HASHTAG_LIST_PATTERN), F.lit(False))


def parse_hashtags(value: Column) -> Column:
    """The list items in order, repeats kept; null when the value does not parse."""
    return F.when(is_hashtag_list(value), F.regexp_extract_all(value, F.lit(_ITEM_PATTERN), 1))
