"""Arithmetic and aggregate expressions for count columns."""

from __future__ import annotations

import operator
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, struct, when


def exact_product(*factors: Column | int) -> Column:
    """Multiply counts exactly as decimals, since products overflow 64 bits on a large corpus."""
    return reduce(
        operator.mul, (lit(factor).cast("decimal(19,0)") for factor in factors)
    )


def coalesce_to_zero(count_col: Column | str) -> Column:
    """Return the count as a long, replacing null with 0."""
    return coalesce(count_col, lit(0).cast("long"))


def sum_where(condition: Column, count_col: Column | str = "cnt") -> Column:
    """Aggregate: sum ``count_col`` over rows matching ``condition``, or return 0 if none match."""
    value = col(count_col) if isinstance(count_col, str) else count_col
    return coalesce_to_zero(F.sum(when(condition, value)))


def most_frequent(value_col: str, count_col: str = "cnt") -> Column:
    """Aggregate: return the value with the highest positive count; ties go to the lowest value."""
    return F.min(when(col(count_col) > 0, struct(-col(count_col), value_col)))[
        value_col
    ]
