"""Estimate vocabulary size and profile line lengths."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    date_format,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    when,
)

from wordtide.functions.text import folded_words, group_label, length_or_zero
from wordtide.operators.tokens import kept_tokens
from wordtide.operators.word_set import WordSet
from wordtide.operators.years import lines_with_month
from wordtide.plans.estimates.shards import with_shard
from wordtide.session import new_temp_path
from wordtide.sinks.tables import write_table
from wordtide.sources.saved_counts import OVERALL_SCOPE
from wordtide.sources.tables import read_corpus, read_table

# 2^15 HyperLogLog registers take 32 kB and have a standard error of 0.6%.
REGISTER_BITS = 15

PERCENTILES = (50, 90, 99)


def build_monthly_sketches(lines: DataFrame, stop_words: WordSet) -> DataFrame:
    """Return ``(month, kept_words, sketch)``, with a HyperLogLog sketch of the non-stop words."""
    return (
        with_shard(kept_tokens(lines_with_month(lines), stop_words))
        .groupBy("month", "shard")
        .agg(
            count("*").alias("cnt"),
            hll_sketch_agg("word", REGISTER_BITS).alias("sketch"),
        )
        .groupBy("month")
        .agg(F.sum("cnt").alias("kept_words"), hll_union_agg("sketch").alias("sketch"))
    )


def estimate_vocabulary(sketches: DataFrame) -> DataFrame:
    """Roll up sketches into ``(scope, kept_words, est_distinct)`` by month, by year and overall."""
    periods = (date_format("month", pattern) for pattern in ("yyyy-MM", "yyyy"))
    return (
        sketches.withColumn("scope", explode(array(*periods, lit(OVERALL_SCOPE))))
        .groupBy("scope")
        .agg(
            F.sum("kept_words").alias("kept_words"),
            hll_sketch_estimate(hll_union_agg("sketch")).alias("est_distinct"),
        )
    )


def profile_line_lengths(lines: DataFrame) -> DataFrame:
    """Return each feed's line count and the percentiles and maximum of words per line.

    Lengths are low-cardinality integers, so their histogram is smaller than a quantile sketch,
    can be merged in parallel across all tasks, and is exact.
    """
    length = length_or_zero(folded_words("line")).alias("length")
    histogram = lines.groupBy(group_label("feed"), length).agg(
        count("*").alias("lines")
    )
    window = Window.partitionBy("feed")
    cum_percent = (
        100
        * F.sum("lines").over(window.orderBy("length"))
        / F.sum("lines").over(window)
    )
    candidates = {p: when(col("percent") >= p, col("length")) for p in PERCENTILES}
    return (
        histogram.withColumn("percent", cum_percent)
        .groupBy("feed")
        .agg(
            F.sum("lines").alias("line_cnt"),
            *(F.min(lengths).alias(f"p{p}") for p, lengths in candidates.items()),
            F.max("length").alias("max_words"),
        )
    )


def approx_vocabulary_size(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write one compact sketch per month and estimate distinct word counts from the sketches.

    Returns ``(scope, kept_words, est_distinct)``.
    """
    sketches = build_monthly_sketches(*read_corpus(spark, data_dir))
    output = output or new_temp_path(spark, "approx_vocabulary_size")
    return estimate_vocabulary(write_table(sketches, output))


def approx_line_lengths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile line lengths per feed, since a feed of full articles skews the word counts.

    Returns ``(feed, line_cnt, p50, p90, p99, max_words)``.
    """
    return profile_line_lengths(read_table(spark, data_dir, "news_lines"))
