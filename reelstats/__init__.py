"""reelstats: demographic and catalogue analytics over movie ratings, on Spark.

The library turns four tables (ratings, users, movies, occupations) into
counts, vote shares, rankings per audience segment, cohort contrasts and
report-ready chart tables.  Every query is a function from DataFrames to a
DataFrame built from native Spark expressions, so Catalyst plans it and the
work scales with the cluster.
"""

from reelstats.tables import RatingTables

__all__ = ["RatingTables"]
