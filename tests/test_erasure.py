"""Erased users leave no row behind, and all other rows stay as they are."""

from __future__ import annotations

import os

import pytest

from reelstats.plans import erasure
from reelstats.tables import read_table
from tests.compare import assert_same_rows, duck


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_erasure_equals_its_sql_and_finds_nothing_again(spark, data_root, scratch, folder):
    path = os.path.join(data_root, folder)
    users = read_table(spark, path, "users")
    tables = {name: read_table(spark, path, name) for name in erasure.TABLES}
    receipt = erasure.erase_users(tables, erasure.closed_accounts(tables["registrations"], users), f"{scratch}/first")
    assert_same_rows(receipt, duck(path), erasure.ERASE_USERS_SQL)
    left = {name: read_table(spark, f"{scratch}/first", name) for name in erasure.TABLES}
    removed = receipt.groupBy().sum("rating_rows", "event_rows", "line_rows").first()
    for name, rows in zip(erasure.COUNTED, removed):
        assert left[name].count() == tables[name].count() - (rows or 0)
    assert erasure.closed_accounts(left["registrations"], users).isEmpty()


def test_lines_belong_to_the_first_digits_of_their_first_field(spark):
    # Made-up lines, some of them malformed on purpose.
    lines = ["0012\t5\t3\t1", "# user 7 left\t9", "\ufeff8\t1", '"4"x5\t1', "\t6", "", None, "9" * 30]
    df = spark.createDataFrame([(line,) for line in lines], "line string")
    assert [row[0] for row in df.select(erasure.line_owner("line")).collect()] == [12, 7, 8, 4, None, None, None, None]
