"""Stored tables that change by numbered versions, which never replace files.

A version is written to `<table_dir>/batch=<number>/try=<n>` and counts once
Spark has put its `_SUCCESS` file there.  Writing a number again takes the next
try, so an unfinished write is neither seen nor removed.  If the number is
complete already, it stays, since repeating a batch gives the same rows.

Tables of whole results (`write_version`, `current_snapshot`) are what their
newest version holds.  Tables that are merged by key (`merge_into`,
`merged_table`) are dealt into parts by a hash of the key.  Their versions hold
only the parts that a delivery touches, and each part is read from the newest
version that has it.

Tables that take many small deliveries (`add_delivery`, `delivered_table`) store
each delivery by itself and merge them when the table is read.  Every
`DELIVERIES_PER_MERGE`th version holds the whole table, so a reader never
merges more than that many.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

#: Parts of a merged table, unless told otherwise.  A table keeps the number that it began with.
PARTS = 64
_PART = "_part"
#: Deliveries after which a table that stores them one by one is written anew as a whole.
DELIVERIES_PER_MERGE = 8


class _Folder:
    """A table's folder on whatever file system holds it."""

    def __init__(self, spark: SparkSession, table_dir: str):
        context = spark.sparkContext
        self.table_dir, self._path = table_dir, context._jvm.org.apache.hadoop.fs.Path
        self._files = self._path(table_dir).getFileSystem(context._jsc.hadoopConfiguration())

    def numbers(self, prefix: str, *below: str) -> list[int]:
        """The numbers after `prefix` in the names of the folders at `below`, in order."""
        folder = self._path("/".join([self.table_dir, *below]))
        names = [status.getPath().getName() for status in self._files.listStatus(folder)] if self._files.exists(folder) else []
        return sorted(int(name.removeprefix(prefix)) for name in names if name.startswith(prefix))

    def complete(self, number: int) -> str | None:
        """The path of the version's first complete try, if it has one, below the table's folder."""
        for attempt in self.numbers("try=", f"batch={number}"):
            path = f"batch={number}/try={attempt}"
            if self._files.exists(self._path(f"{self.table_dir}/{path}/_SUCCESS")):
                return path
        return None


def write_version(df: DataFrame, table_dir: str, number: int, *partitions: str) -> None:
    """Store `df` as version `number` of the table at `table_dir`, unless that version is complete."""
    folder = _Folder(df.sparkSession, table_dir)
    if folder.complete(number) is None:
        attempt = len(folder.numbers("try=", f"batch={number}"))
        df.write.partitionBy(*partitions).parquet(f"{table_dir}/batch={number}/try={attempt}")


def _versions(spark: SparkSession, table_dir: str, before: int | None = None) -> list[tuple[int, str]]:
    """(number, path) of the complete versions (below `before` if given), the newest first."""
    folder = _Folder(spark, table_dir)
    numbers = [number for number in reversed(folder.numbers("batch=")) if before is None or number < before]
    return [(number, path) for number in numbers if (path := folder.complete(number))]


def newest_version(spark: SparkSession, table_dir: str, before: int | None = None) -> int | None:
    """The number of the newest complete version (below `before` if given), or None."""
    return next((number for number, _ in _versions(spark, table_dir, before)), None)


def current_snapshot(spark: SparkSession, table_dir: str, before: int | None = None) -> DataFrame | None:
    """The newest version at `table_dir` (only versions below `before` if given), or None."""
    versions = _versions(spark, table_dir, before)
    return spark.read.parquet(f"{table_dir}/{versions[0][1]}") if versions else None


def all_batches(spark: SparkSession, table_dir: str) -> DataFrame | None:
    """Every row of all complete versions at `table_dir`, or None without any."""
    paths = [f"{table_dir}/{path}" for _, path in _versions(spark, table_dir)]
    return spark.read.parquet(*paths) if paths else None


def merged_table(
    spark: SparkSession, table_dir: str, schema: T.StructType, before: int | None = None, parts: set[int] | None = None
) -> DataFrame:
    """The merged table as it stands (before version `before` if given), or only some of its parts."""
    folder, newest = _Folder(spark, table_dir), {}
    for _, path in _versions(spark, table_dir, before):
        for part in folder.numbers(f"{_PART}=", path):
            if parts is None or part in parts:
                newest.setdefault(part, f"{table_dir}/{path}/{_PART}={part}")
    return spark.read.schema(schema).parquet(*newest.values()) if newest else spark.createDataFrame([], schema)


def merge_into(
    table_dir: str, batch: DataFrame, merge: Callable[[DataFrame | None, DataFrame], DataFrame], key: str,
    number: int | None = None, parts: int = PARTS,
) -> DataFrame:
    """Merge a delivery into the table at `table_dir` and return the table.

    `merge` gets the stored rows (None for a new table) and the delivered ones,
    and may combine only rows with the same `key`.  So the parts without a
    delivered key stay as they are and aren't even read.  The delivery becomes
    version `number`, by default the next one.  One writer at a time may change
    a table.
    """
    spark = batch.sparkSession
    newest = newest_version(spark, table_dir, number)
    number = number if number is not None else 0 if newest is None else newest + 1
    part = F.pmod(F.xxhash64(key), F.lit(parts)).cast("int")
    merged = merge(None, batch)
    schema = merged.schema
    if newest is not None:
        touched = {row[0] for row in batch.select(part).distinct().collect()}
        merged = merge(merged_table(spark, table_dir, schema, number, touched), batch)
    # Spark splits large parts among several tasks and puts small ones together.
    dealt = merged.withColumn(_PART, part).hint("rebalance", _PART)
    write_version(dealt, table_dir, number, _PART)
    return merged_table(spark, table_dir, schema, number + 1)


def delivered_table(
    spark: SparkSession, table_dir: str, merge: Callable[[DataFrame | None, DataFrame], DataFrame], schema: T.StructType, before: int | None = None
) -> DataFrame:
    """The table that `add_delivery` keeps, as it stands (before version `before` if given)."""
    paths = []
    for number, path in _versions(spark, table_dir, before):
        paths.append(f"{table_dir}/{path}")
        if (number + 1) % DELIVERIES_PER_MERGE == 0:
            break
    return merge(None, spark.read.schema(schema).parquet(*paths)) if paths else spark.createDataFrame([], schema)


def add_delivery(table_dir: str, batch: DataFrame, merge: Callable[[DataFrame | None, DataFrame], DataFrame], number: int) -> None:
    """Upsert a delivery into the table at `table_dir` as version `number`.

    `merge` works as for `merge_into`, and merging its results again must change
    nothing.  Most deliveries cost only their own size, however large the table is.
    """
    merged = merge(None, batch)
    if (number + 1) % DELIVERIES_PER_MERGE == 0:
        merged = merge(delivered_table(batch.sparkSession, table_dir, merge, merged.schema, number), batch)
    write_version(merged, table_dir, number)
