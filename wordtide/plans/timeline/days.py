"""Top words, bursts and word lifespans computed from the ``(day, word, cnt)`` table."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    count,
    date_add,
    date_sub,
    datediff,
    explode,
    inline,
    lag,
    lead,
    lit,
    sequence,
    struct,
    trunc,
    unix_date,
    when,
)

from wordtide.functions.numbers import exact_product, most_frequent, coalesce_to_zero
from wordtide.operators.counts import daily_counts, sum_counts, total_counts
from wordtide.operators.ranking import top_k
from wordtide.session import get_shuffle_partitions
from wordtide.sources.tables import read_corpus

ROLLUP_GRAINS = ("week", "month", "quarter")


def rank_periods(daily_df: DataFrame, k: int = 10) -> DataFrame:
    """Return the top ``k`` words per day, week, month and quarter, using untruncated counts."""
    period_starts = {
        "day": col("day"),
        **{grain: trunc("day", grain) for grain in ROLLUP_GRAINS},
    }
    periods = [
        struct(lit(grain).alias("grain"), start.alias("period_start"))
        for grain, start in period_starts.items()
    ]
    group_cols = ["period_start", "grain"]
    counts = sum_counts(
        _repartition_by_word(daily_df).select("word", "cnt", inline(array(*periods))),
        group_cols,
    )
    return top_k(counts, k, group_cols).select(
        "grain", "period_start", "rank", "word", "cnt"
    )


def rank_rolling(daily_df: DataFrame, window_days: int = 7, k: int = 10) -> DataFrame:
    """Return the top ``k`` words over the trailing ``window_days`` for each day with data.

    ``prev_cnt`` is the count in the preceding window. Each daily count emits three delta events:
    entering the current window, moving to the previous window and expiring. Running sums over
    these events give both counts for every date interval in one sorted pass.
    """

    def build_event(
        window_offset: int, current_sign: int, previous_sign: int
    ) -> Column:
        return struct(
            date_add("day", window_offset * window_days).alias("since"),
            (col("cnt") * current_sign).alias("cnt"),
            (col("cnt") * previous_sign).alias("prev_cnt"),
        )

    events = array(build_event(0, 1, 0), build_event(1, -1, 1), build_event(2, 0, -1))
    word_window = Window.partitionBy("word").orderBy("since")
    cumulative_window = word_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    intervals = (
        _repartition_by_word(daily_df)
        .select("word", inline(events))
        .select(
            "word",
            "since",
            date_sub(lead("since").over(word_window), 1).alias("until"),
            F.sum("cnt").over(cumulative_window).alias("cnt"),
            F.sum("prev_cnt").over(cumulative_window).alias("prev_cnt"),
        )
        .filter("cnt > 0 AND since <= until")
    )
    rolling_counts = intervals.select(
        explode(sequence("since", "until")).alias("day"), "word", "cnt", "prev_cnt"
    )
    active_days = total_counts(daily_df, ["day"]).filter("total > 0").select("day")
    return top_k(rolling_counts, k, ["day"]).join(active_days, "day")


def find_bursts(
    daily_df: DataFrame, baseline_days: int = 28, min_count: int = 3, min_lift: int = 5
) -> DataFrame:
    """Find days when a word's share is at least ``min_lift`` times its baseline share.

    The baseline covers the preceding ``baseline_days``. Add-one smoothing of the baseline count and
    total keeps ``lift`` finite for previously unseen words.
    """
    baseline_window = Window.orderBy(unix_date("day")).rangeBetween(-baseline_days, -1)
    day_totals = total_counts(daily_df, ["day"]).withColumn(
        "base_total", coalesce_to_zero(F.sum("total").over(baseline_window))
    )
    cnt, total = col("cnt"), col("total")
    base_cnt = col("base_cnt") + 1
    base_total = col("base_total") + 1
    lift = (cnt / total) / (base_cnt / base_total)
    return (
        daily_df.withColumn(
            "base_cnt",
            coalesce_to_zero(F.sum("cnt").over(baseline_window.partitionBy("word"))),
        )
        .filter(cnt >= min_count)
        .join(broadcast(day_totals), "day")
        .filter(
            exact_product(cnt, base_total) >= exact_product(min_lift, total, base_cnt)
        )
        .select("day", "word", "cnt", "base_cnt", lift.alias("lift"))
    )


def summarize_lifespans(daily_df: DataFrame) -> DataFrame:
    """Return each word's first, last and peak day, and its longest streak of consecutive days."""
    word_window = Window.partitionBy("word").orderBy("day")
    is_consecutive = datediff("day", lag("day").over(word_window)).eqNullSafe(1)
    return (
        daily_df.withColumn("run_start", when(~is_consecutive, col("day")))
        .withColumn("run", datediff("day", F.max("run_start").over(word_window)) + 1)
        .groupBy("word")
        .agg(
            F.sum("cnt").alias("total"),
            F.min("day").alias("first_day"),
            F.max("day").alias("last_day"),
            count("*").alias("day_cnt"),
            most_frequent("day").alias("peak_day"),
            F.max("cnt").alias("peak_cnt"),
            F.max("run").cast("long").alias("longest_run"),
        )
        .withColumnRenamed("total", "cnt")
    )


def _repartition_by_word(daily_df: DataFrame) -> DataFrame:
    """Repartition by word before exploding rows, to avoid shuffling the larger result."""
    return daily_df.repartition(get_shuffle_partitions(daily_df.sparkSession), "word")


def calendar_top_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the top ten words per day, week, month and quarter for use in digests.

    Returns ``(grain, period_start, rank, word, cnt)``.
    """
    return rank_periods(daily_counts(*read_corpus(spark, data_dir)))


def rolling_top_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the top ten words over a rolling seven-day window, with the previous week's counts.

    Returns ``(day, rank, word, cnt, prev_cnt)`` for each day with data.
    """
    return rank_rolling(daily_counts(*read_corpus(spark, data_dir)))


def daily_word_bursts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect breaking news: words whose daily share is at least five times their 28-day baseline.

    Returns ``(day, word, cnt, base_cnt, lift)``.
    """
    return find_bursts(daily_counts(*read_corpus(spark, data_dir)))


def word_lifespans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize how long each word stays in use: its date range, peak day and longest streak.

    Returns ``(word, cnt, first_day, last_day, day_cnt, peak_day, peak_cnt, longest_run)``.
    """
    return summarize_lifespans(daily_counts(*read_corpus(spark, data_dir)))
