"""Structured Streaming versions of the rating results.

Ratings arrive as parquet files in a landing folder; each query keeps its
state in Spark's checkpointed state store and publishes a new version of
its result after every micro-batch (`publish`), so a stopped query resumes
from its checkpoint without counting a row twice or missing one.
"""
