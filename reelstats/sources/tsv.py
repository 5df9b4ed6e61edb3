"""Headerless tab-separated text, the format every result is published in.

Written text has no quoting, escaping or trimming: fields are the values'
plain text joined by one tab, a null is an empty field, and a list is its
items joined by `|`.  Values must not hold tabs or newlines.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def _field(df: DataFrame, name: str):
    dtype = df.schema[name].dataType
    col = F.col(name)
    text = F.array_join(col, "|") if isinstance(dtype, T.ArrayType) else col.cast("string")
    return F.coalesce(text, F.lit(""))


def tsv_lines(df: DataFrame) -> DataFrame:
    """One `line` per row: the row's fields as text, joined by tabs.

    `concat_ws` would drop nulls and shift later fields, so each field is
    made an empty string first.  Row order is kept.
    """
    return df.select(F.concat_ws("\t", *[_field(df, c) for c in df.columns]).alias("line"))


def write_tsv(df: DataFrame, path: str, single_file: bool = False) -> None:
    """Write `df` as headerless TSV part files in a new folder `path`.

    Fails, writing nothing, when `path` exists.  A sorted DataFrame is written
    in order across its part files; `single_file` gathers one part file,
    which is only sensible for small results.
    """
    lines = tsv_lines(df)
    if single_file:
        lines = lines.coalesce(1)
    lines.write.mode("errorifexists").text(path)


def read_tsv(spark: SparkSession, path: str, schema: T.StructType, encoding: str = "UTF-8") -> DataFrame:
    """Read headerless TSV by position into `schema`.

    Short rows are padded with nulls, extra fields are dropped, and an empty
    field or one that is not a valid value of its column is null.  Quotes,
    backslashes and spaces are ordinary characters, and lines without any
    value stay as rows of nulls.  `encoding` may be any that keeps ASCII bytes.
    """
    lines = spark.read.option("lineSep", "\n").text(path)
    value = F.col("value")
    text = F.make_valid_utf8(value) if encoding.upper() == "UTF-8" else F.decode(value.cast("binary"), encoding)
    fields = lines.select(F.split(F.regexp_replace(text, r"\r\z", ""), "\t").alias("f"))
    columns = []
    for i, column in enumerate(schema):
        field = F.nullif(F.get("f", F.lit(i)), F.lit(""))
        columns.append((field if column.dataType == T.StringType() else field.try_cast(column.dataType)).alias(column.name))
    return fields.select(*columns)


def reload_result(spark: SparkSession, path: str, names: Sequence[str]) -> DataFrame:
    """Read a published result folder back with column `names` and inferred types."""
    df = (
        spark.read.option("sep", "\t")
        .option("quote", "")
        .option("inferSchema", True)
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .csv(path)
    )
    return df.toDF(*names)
