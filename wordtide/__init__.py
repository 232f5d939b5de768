"""Scalable word frequency analysis of dated text on Apache Spark."""

from wordtide.functions.dates import ANY_YEAR, NEWS_YEARS, YearRange
from wordtide.operators.counts import count_kept_tokens, count_words, merge_counts
from wordtide.operators.ranking import rank_words, sort_counts, top_k
from wordtide.operators.tokens import (
    drop_stop_words,
    fold_case,
    kept_tokens,
    strip_non_letters,
    tokenize,
)
from wordtide.operators.top_words import top_words, top_words_by_year
from wordtide.operators.word_set import WordSet
from wordtide.operators.years import check_years, extract_year
from wordtide.plans.reports.count_files import run_count_file_reports
from wordtide.plans.reports.files import run_overall_report, run_yearly_reports
from wordtide.session import build_session
from wordtide.sinks.count_files import write_counts, write_sequence_counts
from wordtide.sinks.reports import format_report, write_reports
from wordtide.sources.inputs import read_lines, read_stop_words
from wordtide.sources.saved_counts import read_counts, read_sequence_counts
from wordtide.sources.stop_files import union_stop_words

__all__ = [
    "ANY_YEAR",
    "NEWS_YEARS",
    "WordSet",
    "YearRange",
    "build_session",
    "check_years",
    "count_kept_tokens",
    "count_words",
    "drop_stop_words",
    "extract_year",
    "fold_case",
    "format_report",
    "kept_tokens",
    "merge_counts",
    "rank_words",
    "read_counts",
    "read_lines",
    "read_sequence_counts",
    "read_stop_words",
    "run_count_file_reports",
    "run_overall_report",
    "run_yearly_reports",
    "sort_counts",
    "strip_non_letters",
    "tokenize",
    "top_k",
    "top_words",
    "top_words_by_year",
    "union_stop_words",
    "write_counts",
    "write_reports",
    "write_sequence_counts",
]
