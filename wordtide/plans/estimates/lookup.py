"""Estimate any word's yearly frequency from a fixed-size count-min sketch.

The sketch is stored as a plain table of counters, so sketches can be merged by summing and any
number of words can be looked up with a join.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    count,
    explode,
    lit,
    pmod,
    xxhash64,
)

from wordtide.functions.numbers import coalesce_to_zero
from wordtide.operators.counts import total_counts
from wordtide.operators.tokens import kept_tokens
from wordtide.operators.years import lines_with_year
from wordtide.session import new_temp_path
from wordtide.sinks.tables import write_table
from wordtide.sources.tables import read_table

# The probability of overestimating by 1/10,000 of the year's token count is at most
# (10,000 / SKETCH_WIDTH) ** SKETCH_DEPTH, which is under 0.06%.
SKETCH_DEPTH = 4
SKETCH_WIDTH = 1 << 16


def build_yearly_sketches(lines: DataFrame) -> DataFrame:
    """Build a count-min sketch of all tokens in each year.

    Returns ``(year, counter, cnt)``, with at most ``SKETCH_DEPTH * SKETCH_WIDTH`` rows per year.
    """
    tokens = kept_tokens(lines_with_year(lines))
    increments = tokens.select("year", explode(_counter_indices()).alias("counter"))
    return increments.groupBy("year", "counter").agg(count("*").alias("cnt"))


def estimate_word_counts(sketches: DataFrame, words: DataFrame) -> DataFrame:
    """Return ``(year, word, est_cnt, year_words)`` for each sketched year; never underestimates."""
    totals = total_counts(
        sketches.filter(col("counter") < SKETCH_WIDTH), ["year"], "year_words"
    )
    return (
        words.select("word")
        .distinct()
        .withColumn("years", totals.agg(collect_list("year")).scalar())
        .withColumn("year", explode("years"))
        .withColumn("counter", explode(_counter_indices()))
        .join(sketches, ["year", "counter"], "left")
        .groupBy("year", "word")
        .agg(F.min(coalesce_to_zero("cnt")).alias("est_cnt"))
        .join(totals, "year")
    )


def _counter_indices() -> Column:
    """Return one counter index per sketch row, hashing ``word`` with the row number as seed."""
    buckets = (
        pmod(xxhash64(lit(row), "word"), SKETCH_WIDTH) for row in range(SKETCH_DEPTH)
    )
    return array(
        *(
            (row * SKETCH_WIDTH + bucket).cast("int")
            for row, bucket in enumerate(buckets)
        )
    )


def approx_word_lookup(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write a fixed-size sketch per year and estimate watch term word counts from it alone.

    Returns ``(year, word, est_cnt, year_words)``.
    """
    sketches = build_yearly_sketches(read_table(spark, data_dir, "news_lines"))
    stored_sketches = write_table(
        sketches, output or new_temp_path(spark, "approx_word_lookup")
    )
    watch_words = kept_tokens(read_table(spark, data_dir, "watch_terms"), col="term")
    return estimate_word_counts(stored_sketches, watch_words)
