"""Removing all data of users who closed their account."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reelstats.tables import read_table
from reelstats.workspace import new_output_dir, stored

#: The tables that hold users' data, and what their rows are called in a receipt.
COUNTED = {"ratings": "rating_rows", "rating_events": "event_rows", "rating_lines": "line_rows"}
TABLES = ["registrations", *COUNTED]


def line_owner(line: str) -> Column:
    """The user whom a raw line names: the first digits of its first tab-separated field, however malformed the rest."""
    digits = F.regexp_extract(F.substring_index(line, "\t", 1), "[0-9]+", 0)
    return digits.try_cast("long")


def _owner(table: str) -> Column:
    return line_owner("line") if table == "rating_lines" else F.col("user_id")


def closed_accounts(registrations: DataFrame, users: DataFrame) -> DataFrame:
    """Ids that registered but are no longer among the users."""
    return registrations.select("user_id").dropna().distinct().join(users.select("user_id"), "user_id", "left_anti")


def erase_users(tables: dict[str, DataFrame], closed: DataFrame, out_dir: str) -> DataFrame:
    """Write `tables` (see `TABLES`) without the users in `closed` (user_id) to `out_dir`; returns a receipt per user.

    Each table goes to `<out_dir>/<table>.parquet`, where every query can read
    it.  Rows that name no user stay.  The written files are read again, and an
    error is raised if they still hold an erased user.  The given tables aren't
    touched: whoever owns them puts the written ones in their place.
    """
    spark = closed.sparkSession
    gone = stored(closed.select(F.col("user_id").alias("_gone")), "closed-accounts")
    receipts = [gone.select(F.col("_gone").alias("user_id"), *(F.lit(0).cast("long").alias(name) for name in COUNTED.values()))]
    for name in TABLES:
        path, table = f"{out_dir}/{name}.parquet", tables[name]
        table.join(gone, _owner(name) == gone["_gone"], "left_anti").write.mode("errorifexists").parquet(path)
        written = spark.read.schema(table.schema).parquet(path)
        if not written.join(gone, _owner(name) == gone["_gone"], "left_semi").isEmpty():
            raise RuntimeError(f"{path} still holds erased users")
        if name in COUNTED:
            found = table.select(_owner(name).alias("user_id")).groupBy("user_id").agg(F.count(F.lit(1)).alias("n"))
            found = found.join(gone, found["user_id"] == gone["_gone"], "left_semi")
            counts = (F.when(F.lit(column == COUNTED[name]), F.col("n")).otherwise(0).alias(column) for column in COUNTED.values())
            receipts.append(found.select("user_id", *counts))
    return reduce(DataFrame.unionByName, receipts).groupBy("user_id").agg(*(F.sum(name).alias(name) for name in COUNTED.values()))


def run_erase_users_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Erase the closed accounts of the tables in `data_dir`, into new tables."""
    tables = {name: read_table(spark, data_dir, name) for name in TABLES}
    closed = closed_accounts(tables["registrations"], read_table(spark, data_dir, "users"))
    return erase_users(tables, closed, new_output_dir(spark, "erased_users"))


ERASE_USERS_SQL = r"""
WITH closed AS (SELECT DISTINCT user_id FROM registrations WHERE user_id NOT IN (SELECT user_id FROM users)),
l AS (SELECT TRY_CAST(regexp_extract(string_split(line, chr(9))[1], '[0-9]+') AS BIGINT) AS user_id FROM rating_lines)
SELECT user_id, (SELECT count(*) FROM ratings r WHERE r.user_id = c.user_id) AS rating_rows,
       (SELECT count(*) FROM rating_events e WHERE e.user_id = c.user_id) AS event_rows,
       (SELECT count(*) FROM l WHERE l.user_id = c.user_id) AS line_rows
FROM closed c
"""
