"""Sort, limit and rank rows without shuffling an entire group into one task.

Words are ordered by descending count, then by code point. This is a total order, so ranks have no
ties or gaps, and top-k results are deterministic even when counts tie at the cutoff.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    broadcast,
    coalesce,
    col,
    desc,
    lit,
    row_number,
    spark_partition_id,
    struct,
)

from wordtide.session import checkpoint, get_shuffle_partitions

REPORT_SIZE = 100
GROUP_LIMIT_CONF_KEY = "spark.sql.optimizer.windowGroupLimitThreshold"

SortOrder = Sequence[Column | str]


def frequency_order() -> SortOrder:
    """Return sort keys for descending frequency, breaking ties by code point."""
    return [desc("cnt"), asc("word")]


def score_order(score_col: str, tie_break_col: str) -> SortOrder:
    """Return sort keys for descending score, rounded to six decimals to ignore float error."""
    return [F.round(score_col, 6).desc(), asc(tie_break_col)]


def sort_counts(counts: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Sort a whole count table by group and then by frequency."""
    return counts.orderBy(*by, *frequency_order())


def top_k(
    df: DataFrame,
    k: int = REPORT_SIZE,
    by: Sequence[str] = (),
    order: SortOrder | None = None,
) -> DataFrame:
    """Return the top ``k`` rows per group as ``(*by, rank, ...)``, ordered by frequency by default.

    Each task keeps only its local top ``k`` rows per group before the shuffle, so skewed groups do
    not cause stragglers. Spark applies this optimization to a filtered ``row_number`` only up to a
    configured threshold; larger values of ``k`` fall back to `number_rows`.
    """
    if k < 1:
        raise ValueError(f"k must be at least 1, not {k}")
    order = order or frequency_order()
    if k >= int(df.sparkSession.conf.get(GROUP_LIMIT_CONF_KEY)):
        ranked = number_rows(df, by, order)
    else:
        candidates = df if by else df.orderBy(*order).limit(k)
        ranked = candidates.withColumn(
            "rank", row_number().over(Window.partitionBy(*by).orderBy(*order))
        )
    return _reorder_rank_columns(ranked.filter(col("rank") <= k), by)


def rank_words(counts: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Rank all words in each group by frequency, starting at 1."""
    return _reorder_rank_columns(number_rows(counts, by, frequency_order()), by)


def number_rows(
    df: DataFrame,
    by: Sequence[str],
    order: SortOrder,
    running_sums: Mapping[str, str] | None = None,
) -> DataFrame:
    """Add ``rank`` and optional running sums within groups of any size.

    ``running_sums`` maps each output column to the column it sums. ``order`` must be a total order.

    Rows are range-partitioned evenly and numbered within each partition, then offset by their
    group's totals from preceding partitions. Only a partition's first group can start in an earlier
    partition, so there is at most one offset per partition to broadcast.
    """
    summands = {
        "rank": lit(1),
        **{dst: col(src) for dst, src in (running_sums or {}).items()},
    }
    n_partitions = get_shuffle_partitions(df.sparkSession)
    # Range boundaries are sampled. Checkpoint so that both branches see the same partitions.
    partitioned = checkpoint(
        df.repartitionByRange(n_partitions, *by, *order).withColumn(
            "_slice", spark_partition_id()
        )
    )
    join_key = struct("_slice", *by).alias("_part")

    offset_window = (
        Window.partitionBy(*by)
        .orderBy("_slice")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    offsets = (
        partitioned.groupBy("_slice", *by)
        .agg(*(F.sum(value).alias(name) for name, value in summands.items()))
        .select(
            join_key,
            struct(*(F.sum(n).over(offset_window).alias(n) for n in summands)).alias(
                "_add"
            ),
        )
        .filter(col("_add.rank").isNotNull())
    )

    running_window = (
        Window.partitionBy("_slice", *by)
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return (
        partitioned.repartitionById(n_partitions, "_slice")
        .withColumns(
            {
                name: F.sum(value).over(running_window)
                for name, value in summands.items()
            }
        )
        .select("*", join_key)
        .join(broadcast(offsets), "_part", "left")
        .withColumns({n: col(n) + coalesce(f"_add.{n}", lit(0)) for n in summands})
        .drop("_part", "_add", "_slice")
    )


def _reorder_rank_columns(ranked: DataFrame, by: Sequence[str]) -> DataFrame:
    other_cols = [name for name in ranked.columns if name not in (*by, "rank")]
    return ranked.select(*by, col("rank").cast("long"), *other_cols)
