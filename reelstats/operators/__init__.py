"""Reusable DataFrame operators the queries are built from."""

from reelstats.operators.contrast import cohort_contrast
from reelstats.operators.ranking import asc_first, desc_last, top_k_per_group
from reelstats.operators.stats import count_by, merge_stats, rating_stats, supported_mean
from reelstats.operators.support import keep_supported, supported_keys

__all__ = [
    "asc_first",
    "cohort_contrast",
    "count_by",
    "desc_last",
    "keep_supported",
    "merge_stats",
    "rating_stats",
    "supported_keys",
    "supported_mean",
    "top_k_per_group",
]
