"""Column expressions shared by the flight jobs.

All of them are built from ``pyspark.sql.functions`` so they stay inside
whole-stage code generation; none needs a Python worker.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def nan_to_null(c: str | Column) -> Column:
    """NULL where the float value is NaN, the value otherwise.

    Landed files mark some missing measures as NaN. Spark treats NaN as a
    number (``NaN > 0`` is true and it poisons ``avg``), so it is cleaned to
    NULL before any metric is computed.
    """
    c = col(c)
    return F.when(~F.isnan(c), c)


def clean_floats(df, columns=None):
    """Replace NaN by NULL in every float or double column (or the given ones)."""
    float_types = (T.FloatType, T.DoubleType)
    targets = set(
        columns
        if columns is not None
        else [f.name for f in df.schema.fields if isinstance(f.dataType, float_types)]
    )
    return df.select(
        *[
            nan_to_null(F.col(f.name)).cast(f.dataType).alias(f.name)
            if f.name in targets
            else F.col(f.name)
            for f in df.schema.fields
        ]
    )


def count_positive(c: str | Column) -> Column:
    """Number of values above zero; NULL is not counted."""
    return F.count_if(col(c) > 0)


def sum_flag(c: str | Column) -> Column:
    """Sum of a 0/1 flag as bigint (never overflows the narrow input type)."""
    return F.sum(col(c).cast("bigint"))


def masked_mean(value: str | Column, keep: Column) -> Column:
    """Mean of the non-null values on rows where ``keep`` holds."""
    return F.avg(F.when(keep, col(value)).cast("double"))


def mean(value: str | Column) -> Column:
    return F.avg(col(value).cast("double"))


def pct_within(value: str | Column, threshold: float) -> Column:
    """100 times the share of non-null values at most ``threshold``.

    NULL when the group has no non-null value.
    """
    v = col(value)
    return F.try_divide(
        F.count_if(v <= threshold).cast("double") * 100.0,
        F.count(v).cast("double"),
    )


def ratio(numerator: Column, denominator: Column) -> Column:
    """Double division that gives NULL instead of failing on a zero divisor."""
    return F.try_divide(numerator.cast("double"), denominator.cast("double"))


def share_pct(part: Column, total: Column) -> Column:
    """100 × part / total, or 0 when the total is not positive."""
    return F.when(total > 0, F.coalesce(part, F.lit(0.0)) * 100.0 / total).otherwise(
        F.lit(0.0)
    )
