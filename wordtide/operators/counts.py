"""Word count tables with schema ``(*group_cols, word, cnt)`` and 64-bit counts.

Tokens are partially aggregated before the shuffle, so even the most frequent word produces only one
row per task.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count

from wordtide.functions.dates import NEWS_YEARS, YearRange
from wordtide.functions.numbers import coalesce_to_zero
from wordtide.operators.tokens import kept_tokens
from wordtide.operators.word_set import WordSet
from wordtide.operators.years import lines_with_day, lines_with_month, lines_with_year


def count_words(tokens: DataFrame, group_cols: Sequence[str] = ()) -> DataFrame:
    """Count the occurrences of each word, grouped by ``group_cols``."""
    return tokens.groupBy(*group_cols, "word").agg(count("*").alias("cnt"))


def count_kept_tokens(tokens: DataFrame) -> DataFrame:
    """Return a single row with ``input_words``, the total number of tokens counted."""
    return tokens.agg(count("*").alias("input_words"))


def sum_counts(counts: DataFrame, group_cols: Sequence[str] = ()) -> DataFrame:
    """Sum each word's counts, grouped by ``group_cols``, dropping all other columns."""
    return counts.groupBy(*group_cols, "word").agg(F.sum("cnt").alias("cnt"))


def merge_counts(*tables: DataFrame) -> DataFrame:
    """Union and sum count tables with the same columns, such as a corpus's per-shard counts."""
    combined = reduce(DataFrame.unionByName, tables)
    return sum_counts(
        combined, [name for name in combined.columns if name not in ("word", "cnt")]
    )


def total_counts(
    counts: DataFrame, group_cols: Sequence[str] = (), output_col: str = "total"
) -> DataFrame:
    """Sum the counts of all words into ``output_col``, grouped by ``group_cols``."""
    return counts.groupBy(*group_cols).agg(
        coalesce_to_zero(F.sum("cnt")).alias(output_col)
    )


def overall_counts(lines: DataFrame, stop_words: WordSet) -> DataFrame:
    """Return ``(word, cnt)`` for the lowercased, filtered words in all lines, dated or not."""
    return count_words(kept_tokens(lines, stop_words))


def yearly_counts(
    lines: DataFrame, stop_words: WordSet, years: YearRange = NEWS_YEARS
) -> DataFrame:
    """Return ``(year, word, cnt)`` for the lowercased, filtered words in lines with a year."""
    return count_words(kept_tokens(lines_with_year(lines, years), stop_words), ["year"])


def monthly_counts(
    lines: DataFrame, stop_words: WordSet, years: YearRange = NEWS_YEARS
) -> DataFrame:
    """Return ``(month, word, cnt)`` for the lowercased, filtered words in fully dated lines."""
    return count_words(
        kept_tokens(lines_with_month(lines, years), stop_words), ["month"]
    )


def daily_counts(
    lines: DataFrame, stop_words: WordSet, years: YearRange = NEWS_YEARS
) -> DataFrame:
    """Return ``(day, word, cnt)`` for the lowercased, filtered words in fully dated lines."""
    return count_words(kept_tokens(lines_with_day(lines, years), stop_words), ["day"])
