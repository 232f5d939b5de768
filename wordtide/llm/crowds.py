"""Handle hash buckets that are skewed by a hot key.

Hashing distributes distinct keys evenly, but sends identical rows to the same bucket. Operators
that number rows per bucket therefore measure bucket sizes and split the skewed ones into slices.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import monotonically_increasing_id

from wordtide.operators.ranking import SortOrder, number_rows
from wordtide.session import checkpoint

# A bucket is very unlikely to exceed both this multiple of the mean and this row count by chance.
SKEW_FACTOR = 4
MIN_CROWD_ROWS = 64


def skew_threshold(n_rows: int, n_buckets: int) -> int:
    """Return the row count above which a bucket is skewed. Under 25% of buckets can exceed it."""
    return max(MIN_CROWD_ROWS, SKEW_FACTOR * n_rows // n_buckets)


def number_skewed_rows(
    df: DataFrame,
    by: Sequence[str],
    order: SortOrder,
    running_sums: Mapping[str, str] | None = None,
) -> DataFrame:
    """Apply `number_rows`, breaking ties in ``order`` arbitrarily to spread them across tasks."""
    # Checkpoint so that a retried task sees the same tiebreaker IDs.
    with_tiebreaker = checkpoint(df.withColumn("serial", monotonically_increasing_id()))
    return number_rows(with_tiebreaker, by, [*order, "serial"], running_sums).drop(
        "serial"
    )
