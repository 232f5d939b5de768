"""Upsert batches of new headlines into the stored yearly counts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col

from wordtide.functions.numbers import coalesce_to_zero
from wordtide.functions.text import lower_case
from wordtide.operators.counts import sum_counts, yearly_counts
from wordtide.operators.word_set import WordSet
from wordtide.session import new_temp_path
from wordtide.sinks.yearly import YearlyCounts
from wordtide.sources.saved_counts import OVERALL_SCOPE, validate_saved_counts
from wordtide.sources.tables import read_corpus, read_table


def build_initial_counts(saved_counts: DataFrame) -> DataFrame:
    """Aggregate earlier runs' valid yearly rows into a lowercased ``(year, word, cnt)`` table."""
    yearly = validate_saved_counts(saved_counts).valid.filter(
        col("scope") != OVERALL_SCOPE
    )
    normalized_keys = {"year": col("scope").try_cast("int"), "word": lower_case("word")}
    return sum_counts(yearly.withColumns(normalized_keys), ["year"])


def upsert_delivery(
    table: YearlyCounts, lines: DataFrame, stop_words: WordSet, delivery: str
) -> DataFrame:
    """Upsert the counts of ``lines``, unless the batch named ``delivery`` was already applied.

    Returns the table as of that batch: ``(year, word, old_cnt, added_cnt, cnt)``.
    """
    table.add(yearly_counts(lines, stop_words), delivery)
    old_counts = table.read_before(delivery).withColumnRenamed("cnt", "old_cnt")
    old_cnt = coalesce_to_zero("old_cnt")
    cnt = coalesce("cnt", "old_cnt")
    return old_counts.join(table.changes(delivery), ["year", "word"], "full").select(
        "year",
        "word",
        old_cnt.alias("old_cnt"),
        (cnt - old_cnt).alias("added_cnt"),
        cnt.alias("cnt"),
    )


def upsert_count_table(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Initialize a yearly count table from the saved counts, then upsert the headline counts.

    Returns ``(year, word, old_cnt, added_cnt, cnt)``.
    """
    table = YearlyCounts(spark, output or new_temp_path(spark, "upsert_count_table"))
    table.replace(
        build_initial_counts(read_table(spark, data_dir, "saved_counts")),
        "saved_counts",
    )
    return upsert_delivery(table, *read_corpus(spark, data_dir), delivery="news_lines")
