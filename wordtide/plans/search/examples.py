"""Keyword-in-context examples for the words in the yearly reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    array_position,
    broadcast,
    col,
    dense_rank,
    desc,
    explode,
    least,
    lit,
)

from wordtide.functions.text import folded_words
from wordtide.operators.counts import yearly_counts
from wordtide.operators.ranking import REPORT_SIZE, top_k
from wordtide.operators.word_set import WordSet
from wordtide.operators.years import lines_with_year
from wordtide.sources.tables import read_corpus


def find_examples(
    lines: DataFrame,
    stop_words: WordSet,
    k: int = REPORT_SIZE,
    max_examples: int = 3,
    context_size: int = 5,
) -> DataFrame:
    """Return the latest uses of each year's top ``k`` words, with ``context_size`` words per side.

    Lines are ranked by arrival time and ID only, so each task shuffles just its latest candidates.
    Text is joined back only for the selected lines. Both broadcast tables have at most
    ``k * max_examples`` rows per year.
    """
    top_words = top_k(yearly_counts(lines, stop_words), k, ["year"]).select(
        "year", "word"
    )
    recency_window = Window.partitionBy("year", "word").orderBy(
        desc("arrived_at"), "line_id"
    )
    latest_matches = (
        lines_with_year(lines)
        .withColumn("word", explode(array_distinct(folded_words("line"))))
        .join(broadcast(top_words), ["year", "word"])
        .select(
            "year", "word", "line_id", dense_rank().over(recency_window).alias("rank")
        )
        .filter(col("rank") <= max_examples)
        .distinct()
    )

    position = array_position("words", col("word")).cast("int")
    words_before = least(position - 1, lit(context_size))
    return (
        lines.select("line_id", "line")
        .join(broadcast(latest_matches), "line_id")
        .dropDuplicates(["year", "word", "rank"])
        .withColumn("words", folded_words("line"))
        .select(
            "year",
            "word",
            col("rank").cast("int").alias("example_no"),
            "line_id",
            array_join(
                F.slice("words", position - words_before, words_before), " "
            ).alias("left_text"),
            array_join(F.slice("words", position + 1, context_size), " ").alias(
                "right_text"
            ),
        )
    )


def top_word_examples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Show the three latest uses of each word in the yearly reports, with surrounding context.

    Returns ``(year, word, example_no, line_id, left_text, right_text)``.
    """
    return find_examples(*read_corpus(spark, data_dir))
