"""Core word frequency rankings. Each builds a single lazy plan that scans its input once."""

from __future__ import annotations

from collections.abc import Sequence
from typing import Literal

from pyspark.sql import DataFrame

from wordtide.functions.dates import NEWS_YEARS, YearRange
from wordtide.operators.counts import count_words, total_counts
from wordtide.operators.ranking import REPORT_SIZE, top_k
from wordtide.operators.tokens import kept_tokens
from wordtide.operators.word_set import NO_STOP_WORDS, WordSet
from wordtide.operators.years import check_years, extract_year


def top_words(
    lines: DataFrame,
    stop_words: WordSet = NO_STOP_WORDS,
    case_sensitive: bool = True,
    k: int = REPORT_SIZE,
) -> DataFrame:
    """Return the ``k`` most frequent words in column ``line``, as ``(rank, word, cnt)``."""
    return top_k(count_words(kept_tokens(lines, stop_words, case_sensitive)), k)


def top_words_by_year(
    lines: DataFrame,
    stop_words: WordSet = NO_STOP_WORDS,
    case_sensitive: bool = True,
    k: int = REPORT_SIZE,
    years: YearRange = NEWS_YEARS,
    on_invalid: Literal["error", "drop"] = "error",
) -> DataFrame:
    """Return the ``k`` most frequent words per year, as ``(year, rank, word, cnt)``.

    Unless ``on_invalid`` is ``'drop'``, the job fails if a line has words left after stop word
    removal but no valid year in ``years``.
    """
    tokens = kept_tokens(extract_year(lines), stop_words, case_sensitive)
    return top_k(
        check_years(count_words(tokens, ["year"]), years, on_invalid), k, ["year"]
    )


def top_k_with_total(
    counts: DataFrame, k: int = REPORT_SIZE, by: Sequence[str] = ()
) -> DataFrame:
    """Return the ``k`` most frequent words per group, with the group's ``total`` word count."""
    ranked = top_k(counts, k, by)
    totals = total_counts(counts, by)
    return (
        ranked.join(totals, list(by))
        if by
        else ranked.withColumn("total", totals.scalar())
    )
