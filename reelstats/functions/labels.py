"""Labels and number formats used by the chart tables."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Age bucket codes and the ranges they stand for.
AGE_LABELS = {
    1: "Under 18",
    18: "18-24",
    25: "25-34",
    35: "35-44",
    45: "45-49",
    50: "50-55",
    56: "56+",
}

# A US postal code as typed: five digits, optionally a dash and four more (ZIP+4).
US_ZIP_PATTERN = r"\A[0-9]{5}(-[0-9]{4})?\z"

# Gender codes and their labels; any other text has no label.
GENDER_LABELS = {"F": "Female", "M": "Male"}


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _lookup(mapping: dict, key: Column) -> Column:
    pairs = []
    for k, v in mapping.items():
        pairs += [F.lit(k), F.lit(v)]
    return F.try_element_at(F.create_map(*pairs), key)


def age_label(age: Column | str) -> Column:
    """Age range for an age code; null for an unknown code or null."""
    return _lookup(AGE_LABELS, _col(age))


def gender_label(gender: Column | str) -> Column:
    """`Female` for exactly `F`, `Male` for exactly `M`, otherwise null."""
    return _lookup(GENDER_LABELS, _col(gender))


def concat_label(*parts: Column | str, sep: str = ", ") -> Column:
    """`a, b` label; null as soon as any part is null (unlike `concat_ws`)."""
    cols = []
    for i, p in enumerate(parts):
        if i:
            cols.append(F.lit(sep))
        cols.append(_col(p).cast("string"))
    return F.concat(*cols)


def float_ratio(numerator: Column | str, denominator: Column | str) -> Column:
    """`numerator / denominator` as a 32-bit float; null when dividing by zero."""
    return F.try_divide(_col(numerator), _col(denominator)).cast("float")


def to_percent(numerator: Column | str, denominator: Column | str) -> Column:
    """`100 * numerator / denominator` as a double; null when dividing by zero."""
    return F.try_divide(F.lit(100) * _col(numerator), _col(denominator).cast("double"))


def format_percent(percentage: Column | str) -> Column:
    """Percentage rounded half up to one decimal and printed as `6.3%`."""
    rounded = F.floor(_col(percentage) * 10 + 0.5) / 10
    return F.format_string("%.1f%%", rounded)


def postal_region(zip_code: Column | str) -> Column:
    """The leading digit of a US postal code (its national area, `0` to `9`).

    ZIP+4 codes count by the same digit.  A null or blank code is `unknown`;
    any other text (letter-and-digit codes, stray characters) is `other`.
    """
    col = _col(zip_code)
    return (
        F.when(col.isNull() | (F.trim(col) == ""), F.lit("unknown"))
        .when(col.rlike(US_ZIP_PATTERN), F.substring(col, 1, 1))
        .otherwise(F.lit("other"))
    )
