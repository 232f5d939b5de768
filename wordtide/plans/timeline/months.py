"""Monthly time series of watch terms, word trends and vocabulary growth."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    broadcast,
    coalesce,
    col,
    count,
    count_if,
    explode,
    expr,
    first,
    lit,
    month,
    sequence,
    try_divide,
    year,
)

from wordtide.functions.numbers import coalesce_to_zero
from wordtide.operators.counts import monthly_counts, total_counts
from wordtide.operators.terms import count_term_matches, term_phrases
from wordtide.operators.years import lines_with_month
from wordtide.session import checkpoint
from wordtide.sources.tables import read_corpus, read_table

MILLION = 1e6


def build_term_time_series(lines: DataFrame, terms: DataFrame) -> DataFrame:
    """Return each term's count and rate per million words for every month in the input's range."""
    phrases = term_phrases(terms)
    counts = checkpoint(count_term_matches(lines_with_month(lines), phrases, "month"))
    totals = counts.filter(col("term_id").isNull()).select(
        "month", col("cnt").alias("total")
    )
    date_spine = totals.agg(
        sequence(F.min("month"), F.max("month"), expr("INTERVAL 1 MONTH"))
    )
    per_million = coalesce(try_divide(col("cnt") * MILLION, "total"), lit(0.0))
    return (
        phrases.select("term_id", date_spine.scalar().alias("months"))
        .select("term_id", explode("months").alias("month"))
        .join(counts, ["term_id", "month"], "left")
        .join(broadcast(totals), "month", "left")
        .select(
            "term_id",
            "month",
            coalesce_to_zero("cnt").alias("cnt"),
            per_million.alias("per_million"),
        )
    )


def fit_trends(monthly_df: DataFrame, min_count: int = 20) -> DataFrame:
    """Fit a least-squares line to each frequent word's rate per million, over all months.

    Months without the word have a rate of 0 and do not affect the sums, so they are not zero-filled.
    The result is empty if there are fewer than two months to fit.
    """
    global_window = Window.partitionBy()
    month_number = year("month") * 12 + month("month")
    elapsed_months = month_number - F.min(month_number).over(global_window)
    month_stats = (
        total_counts(monthly_df, ["month"])
        .withColumn("elapsed", elapsed_months)
        .withColumn("x", col("elapsed") - avg("elapsed").over(global_window))
        .withColumns(
            {
                "month_cnt": count("*").over(global_window),
                "x_squares": F.sum(col("x") ** 2).over(global_window),
                "next_x": F.max("x").over(global_window) + 1,
            }
        )
        .filter("month_cnt >= 2")
    )
    rate = col("cnt") * MILLION / col("total")
    mean_rate = F.sum(rate) / first("month_cnt")
    slope = F.sum(rate * col("x")) / first("x_squares")
    return (
        monthly_df.join(broadcast(month_stats), "month")
        .groupBy("word")
        .agg(
            F.sum("cnt").alias("occurrences"),
            mean_rate.alias("mean_rate"),
            slope.alias("slope"),
            (mean_rate + slope * first("next_x")).alias("next_rate"),
        )
        .withColumnRenamed("occurrences", "cnt")
        .filter(col("cnt") >= min_count)
    )


def track_vocabulary(monthly_df: DataFrame) -> DataFrame:
    """Return the total, distinct and new word counts per month, with running totals."""
    is_new = col("month") == F.min("month").over(Window.partitionBy("word"))
    cumulative_window = Window.orderBy("month")
    return (
        monthly_df.withColumn("is_new", is_new)
        .groupBy("month")
        .agg(
            F.sum("cnt").alias("kept_words"),
            count("*").alias("distinct_words"),
            count_if("is_new").alias("new_words"),
        )
        .withColumn("words_so_far", F.sum("kept_words").over(cumulative_window))
        .withColumn("vocabulary_so_far", F.sum("new_words").over(cumulative_window))
    )


def watch_term_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a zero-filled monthly time series of match counts for each watch term.

    Returns ``(term_id, month, cnt, per_million)``.
    """
    lines = read_table(spark, data_dir, "news_lines")
    return build_term_time_series(lines, read_table(spark, data_dir, "watch_terms"))


def word_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each frequent word's linear trend and forecast its rate for the next month.

    Returns ``(word, cnt, mean_rate, slope, next_rate)``.
    """
    return fit_trends(monthly_counts(*read_corpus(spark, data_dir)))


def vocabulary_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the words first seen in each month, to support capacity planning for the count table.

    Returns ``(month, kept_words, distinct_words, new_words, words_so_far, vocabulary_so_far)``.
    """
    return track_vocabulary(monthly_counts(*read_corpus(spark, data_dir)))
