"""Summary statistics for each year's word frequency distribution."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    col,
    count,
    desc,
    explode,
    first,
    greatest,
    least,
    lit,
    log,
    log2,
    min_by,
    regr_slope,
    sequence,
    when,
)

from wordtide.functions.numbers import sum_where
from wordtide.operators.counts import yearly_counts
from wordtide.operators.ranking import REPORT_SIZE
from wordtide.session import get_shuffle_partitions
from wordtide.sources.tables import read_corpus

RANKS_PER_CHUNK = 10_000


def profile_years(counts: DataFrame, k: int = REPORT_SIZE) -> DataFrame:
    """Compute each year's size, long-tail metrics, top-``k`` share, entropy and Zipf slope.

    Words with the same count are interchangeable here, so they are grouped into one tier and the
    vocabulary is never sorted. A year with N tokens has fewer than ``sqrt(2 N)`` tiers.
    """
    tiers = _build_frequency_tiers(counts)
    cnt = col("cnt")
    words = col("words")
    total = col("total")
    words_before = col("words_before")
    tokens_before = col("uses_before")

    words_in_top = greatest(least(words, k - words_before), lit(0))
    twice_gap_to_half = total - 2 * tokens_before
    words_to_half = words_before + call_function(
        "div", twice_gap_to_half + 2 * cnt - 1, 2 * cnt
    )
    metrics = tiers.groupBy("year").agg(
        first(total).alias("kept_words"),
        F.sum(words).alias("distinct_words"),
        sum_where(cnt == 1, words).alias("once_words"),
        (F.sum(cnt * words_in_top) / first(total)).alias("top_share"),
        min_by(words_to_half, when(twice_gap_to_half > 0, cnt)).alias("half_words"),
        F.sum(words * cnt / total * log2(total / cnt)).alias("entropy"),
    )
    return metrics.join(_fit_zipf_slopes(tiers), "year")


def _build_frequency_tiers(counts: DataFrame) -> DataFrame:
    """Count words per ``(year, cnt)`` tier, with word and token totals of all higher tiers."""
    year_window = Window.partitionBy("year")
    cumulative_window = year_window.orderBy(desc("cnt"))
    words = col("words")
    tokens = col("words") * col("cnt")
    return (
        counts.groupBy("year", "cnt")
        .agg(count("*").alias("words"))
        .withColumns(
            {
                "words_before": F.sum(words).over(cumulative_window) - words,
                "uses_before": F.sum(tokens).over(cumulative_window) - tokens,
                "total": F.sum(tokens).over(year_window),
            }
        )
    )


def _fit_zipf_slopes(tiers: DataFrame) -> DataFrame:
    """Regress ln(count) on ln(rank) for each year.

    Tiers are split into chunks to avoid skew, since one tier may hold half the vocabulary.
    """
    last_rank = col("words_before") + col("words")
    chunk_starts = sequence(col("words_before") + 1, last_rank, lit(RANKS_PER_CHUNK))
    ranks = sequence("start", least(col("start") + RANKS_PER_CHUNK - 1, last_rank))
    return (
        tiers.withColumn("start", explode(chunk_starts))
        .repartition(get_shuffle_partitions(tiers.sparkSession), "year", "start")
        .withColumn("rank", explode(ranks))
        .groupBy("year")
        .agg(regr_slope(log("cnt"), log("rank")).alias("zipf_slope"))
    )


def vocabulary_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each year's word frequency distribution to show how much a top 100 omits.

    Returns ``(year, kept_words, distinct_words, once_words, top_share, half_words, entropy,
    zipf_slope)``.
    """
    return profile_years(yearly_counts(*read_corpus(spark, data_dir)))
