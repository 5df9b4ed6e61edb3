"""Column expressions: title and genre parsing, labels and number formats."""

from reelstats.functions.labels import (
    age_label,
    concat_label,
    float_ratio,
    format_percent,
    gender_label,
    to_percent,
)
from reelstats.functions.titles import extract_year, split_genres, strip_year

__all__ = [
    "age_label",
    "concat_label",
    "extract_year",
    "float_ratio",
    "format_percent",
    "gender_label",
    "split_genres",
    "strip_year",
    "to_percent",
]
