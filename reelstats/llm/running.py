"""Numbers and running totals over a whole sorted table, without one task that holds all of a group."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reelstats.llm.storage import stored

#: Rows whose running totals are worked out together.
BLOCK = 65_536
#: `monotonically_increasing_id` gives the partition above these bits and the row's place in it below.
_PLACE_BITS = 33


def numbered(rows: DataFrame, spread: list[str], order: list[Column | str], keep: list[Column | str], name: str) -> DataFrame:
    """The columns `keep` with `position`, counted from 0 in the sort order `order`.

    Rows are spread over tasks by ranges of the columns `spread`, which `order`
    must begin with.  Only one number for each task is added up in one place.
    """
    placed = rows.repartitionByRange(*spread).sortWithinPartitions(*order).select(*keep, F.monotonically_increasing_id().alias("place"))
    placed = stored(placed, name)
    task = F.shiftright("place", _PLACE_BITS)
    sizes = placed.groupBy(task.alias("task")).agg(F.count("*").alias("n"))
    starts = sizes.select("task", (F.sum("n").over(Window.orderBy("task")) - F.col("n")).alias("start"))
    position = F.col("start") + F.col("place").bitwiseAND(F.lit(2**_PLACE_BITS - 1))
    return placed.join(F.broadcast(starts), task == F.col("task")).withColumn("position", position).drop("place", "task", "start")


def running(rows: DataFrame, groups: list[str], position: str, columns: list[str], add=F.sum, join=lambda a, b: a + b) -> DataFrame:
    """`rows` with each of `columns` replaced by its total up to and including the row, within `groups`.

    Totals are taken inside blocks of positions first.  Blocks then get the
    total of the blocks before them, of which there is one for 65,536 rows.
    """
    rows = rows.withColumn("block", F.floor(F.col(position) / BLOCK))
    so_far = Window.partitionBy(*groups, "block").orderBy(position).rowsBetween(Window.unboundedPreceding, 0)
    before = Window.partitionBy(*groups).orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    blocks = rows.groupBy(*groups, "block").agg(*(add(c).alias(c) for c in columns))
    blocks = blocks.select(*groups, "block", *(F.coalesce(add(c).over(before), F.lit(0)).alias(f"{c}_before") for c in columns))
    inside = rows.select(*(c for c in rows.columns if c not in columns), *(add(c).over(so_far).alias(c) for c in columns))
    joined = inside.join(blocks, [*groups, "block"])
    return joined.select(*(join(F.col(c), F.col(f"{c}_before")).alias(c) if c in columns else c for c in rows.columns if c != "block"))
