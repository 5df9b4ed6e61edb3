"""Parsing of catalogue entries: `Name (year)` titles and `a|b|c` genre lists.

All three are native Spark expressions, so they run inside whole-stage
codegen next to the scan.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Release year: the digits inside parentheses that end the title.  `\z` is
# the very end of the text (`$` would also match before a final newline).
YEAR_PATTERN = r"\(([0-9]+)\)\z"
# The suffix removed from a title: one space, then the parenthesised digits.
YEAR_SUFFIX_PATTERN = r" \([0-9]+\)\z"


def extract_year(raw_title: Column | str) -> Column:
    """Year at the end of a title as an int; null when absent or too large.

    `Harbor(1987)` still has year 1987; `Harbor (1987) ` has none.
    """
    digits = F.regexp_extract(F.col(raw_title) if isinstance(raw_title, str) else raw_title, YEAR_PATTERN, 1)
    return digits.try_cast("int")


def strip_year(raw_title: Column | str) -> Column:
    """Title without a final ` (digits)`; unchanged when the space is missing."""
    col = F.col(raw_title) if isinstance(raw_title, str) else raw_title
    return F.regexp_replace(col, YEAR_SUFFIX_PATTERN, "")


def split_genres(raw_genres: Column | str) -> Column:
    """Genre list: split on `|`, empty pieces dropped, order and repeats kept.

    Null stays null and an empty string gives an empty list.
    """
    col = F.col(raw_genres) if isinstance(raw_genres, str) else raw_genres
    return F.array_remove(F.split(col, r"\|"), "")


def genres_or_null_genre(genres: Column | str) -> Column:
    """A genre list in which a missing list counts as one unknown genre.

    Exploding the result gives one row per genre piece, a single null-genre
    row for a movie without genre text, and no row for an empty list.
    """
    col = F.col(genres) if isinstance(genres, str) else genres
    return F.coalesce(col, F.array(F.lit(None).cast("string")))
