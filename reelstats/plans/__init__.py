"""The project's queries, grouped by theme.

Each query takes a `RatingTables` (or the DataFrames it needs) and returns a
DataFrame; `query.from_dir(spark, data_dir)` loads the tables and runs it.
"""
