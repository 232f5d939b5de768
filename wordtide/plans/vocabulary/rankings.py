"""Full-vocabulary rankings and top words by document frequency."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    broadcast,
    col,
    count_distinct,
    explode,
)

from wordtide.functions.dates import parse_line_date
from wordtide.functions.text import folded_words
from wordtide.operators.counts import count_words, overall_counts, yearly_counts
from wordtide.operators.ranking import (
    REPORT_SIZE,
    frequency_order,
    number_rows,
    rank_words,
    top_k,
)
from wordtide.operators.tokens import deduplicate_lines
from wordtide.operators.word_set import WordSet
from wordtide.session import new_temp_path
from wordtide.sinks.tables import write_table
from wordtide.sources.tables import read_corpus


def rank_with_coverage(counts: DataFrame) -> DataFrame:
    """Rank all words and add ``coverage``, the cumulative share of tokens at each rank."""
    ranked = number_rows(counts, [], frequency_order(), running_sums={"covered": "cnt"})
    coverage = col("covered") / ranked.agg(F.sum("cnt")).scalar()
    return ranked.select("rank", "word", "cnt", coverage.alias("coverage"))


def rank_by_document_frequency(
    lines: DataFrame, stop_words: WordSet, k: int = REPORT_SIZE
) -> DataFrame:
    """Return the top ``k`` words by line count, with exact distinct feed and day counts.

    Feeds and days are counted in a second pass, for the top words only. This is far cheaper than
    shuffling every word's feeds and days, and is unaffected by duplicate rows.
    """

    def explode_words(df: DataFrame) -> DataFrame:
        return df.withColumn("word", explode(array_distinct(folded_words("line"))))

    top_words = top_k(
        count_words(stop_words.drop_from(explode_words(deduplicate_lines(lines)))), k
    )
    return (
        explode_words(lines.withColumn("day", parse_line_date("line")))
        .join(broadcast(top_words), "word")
        .groupBy("rank", "word", col("cnt").alias("line_cnt"))
        .agg(
            count_distinct("feed").alias("feed_cnt"),
            count_distinct("day").alias("day_cnt"),
        )
    )


def rank_vocabulary(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Rank the full vocabulary and write it to files that are globally sorted by rank.

    Returns ``(rank, word, cnt, coverage)``.
    """
    ranked = rank_with_coverage(overall_counts(*read_corpus(spark, data_dir)))
    output = output or new_temp_path(spark, "rank_vocabulary")
    return write_table(ranked.sortWithinPartitions("rank"), output).orderBy("rank")


def rank_vocabulary_by_year(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Rank and write each year's full vocabulary, so any top-k query is a filter on ``rank``.

    Returns ``(year, rank, word, cnt)``.
    """
    ranked = rank_words(yearly_counts(*read_corpus(spark, data_dir)), ["year"])
    output = output or new_temp_path(spark, "rank_vocabulary_by_year")
    return write_table(
        ranked.sortWithinPartitions("year", "rank"), output, partition_by=["year"]
    )


def top_words_by_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the top 100 words by line count, which is robust to pasted articles and duplicates.

    Returns ``(rank, word, line_cnt, feed_cnt, day_cnt)``.
    """
    return rank_by_document_frequency(*read_corpus(spark, data_dir))
