"""Column expressions shared by every player table.

All of them stay inside Spark's expression engine (no Python UDF), so the
aggregates built from them keep whole-stage code generation and partial
(map-side) aggregation.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, WindowSpec
from pyspark.sql import functions as F


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def ratio(num: str | Column, den: str | Column) -> Column:
    """``num / den`` as a double, null when ``den`` is 0 or null."""
    return F.try_divide(col(num).cast("double"), col(den).cast("double"))


def total(x: str | Column) -> Column:
    """Sum that skips nulls and is 0 when nothing was summed, as a long."""
    return F.coalesce(F.sum(col(x)), F.lit(0)).cast("long")


def is_true(p: Column) -> Column:
    """A predicate where a null test counts as false."""
    return F.coalesce(p, F.lit(False))


def count_where(p: Column) -> Column:
    """Number of rows where ``p`` holds; null tests do not count."""
    return F.count_if(is_true(p)).cast("long")


def share(p: Column) -> Column:
    """Share of rows where ``p`` holds; a null test stays in the denominator."""
    return F.avg(F.when(is_true(p), 1.0).otherwise(0.0))


def mean_where(p: Column, x: str | Column) -> Column:
    """Mean of ``x`` over rows meeting ``p``; null when no row does."""
    return F.avg(F.when(is_true(p), col(x)))


def flag(x: str | Column) -> Column:
    """0/1 flag column tested for 1, null-safe."""
    return is_true(col(x) == 1)


def contains_any(text: Column, words: list[str]) -> Column:
    """True when lower-cased ``text`` contains any of ``words`` (null: false)."""
    low = F.lower(text)
    return is_true(_or_all([low.contains(w) for w in words]))


def _or_all(preds: list[Column]) -> Column:
    out = preds[0]
    for p in preds[1:]:
        out = out | p
    return out


def as_int_flag(p: Column) -> Column:
    """1 when ``p`` holds, else 0 (null tests give 0)."""
    return F.when(is_true(p), 1).otherwise(0)


def trim_spaces(x: str | Column) -> Column:
    """Strip spaces only; tabs and other white space stay."""
    return F.trim(col(x), F.lit(" "))


def full_name(first: str | Column, last: str | Column) -> Column:
    """Trimmed first and last name joined by one space; empty, never null."""
    parts = F.concat_ws(" ", F.coalesce(trim_spaces(first), F.lit("")),
                        F.coalesce(trim_spaces(last), F.lit("")))
    return trim_spaces(parts)


def round4(x: str | Column) -> Column:
    """Half-up rounding to four decimals, computed in doubles."""
    return F.floor(col(x) * 10000 + 0.5) / 10000


def non_empty(x: str | Column) -> Column:
    """True for a non-null, non-empty string."""
    return is_true(col(x).isNotNull() & (col(x) != ""))


def first_of_group(df: DataFrame, window: WindowSpec) -> DataFrame:
    """The first row of each group of ``window`` (ties: any of them).

    That is the row with none before it.  A filter on ``row_number`` would make Spark sort every
    file's rows before the shuffle as well, which spills on large files and saves little where
    few keys repeat.
    """
    return df.withColumn("_before", F.lag(F.lit(1)).over(window)).filter("_before is null").drop("_before")
