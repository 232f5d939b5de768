"""Count and rank words, then publish the results to an output directory.

The directory must not already exist, and becomes visible only after all writes complete::

    reports/        report.txt, or one per partition directory, such as year=2008
    summary.json    total word count and number of rejected rows per reason
    <reason>/       one Parquet table of rejected rows per reason
"""

from __future__ import annotations

import logging
from collections.abc import Mapping, Sequence
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    array_append,
    coalesce,
    col,
    explode,
    lit,
    sequence,
    spark_partition_id,
    struct,
    when,
)

from wordtide.functions.dates import NEWS_YEARS, YearRange
from wordtide.functions.numbers import sum_where
from wordtide.functions.text import folded_words, group_label, letter_runs
from wordtide.operators.counts import count_words
from wordtide.operators.ranking import REPORT_SIZE
from wordtide.operators.tokens import kept_tokens
from wordtide.operators.top_words import top_k_with_total
from wordtide.operators.word_set import NO_STOP_WORDS, WordSet
from wordtide.operators.years import check_years, extract_year, lines_without_year
from wordtide.paths import publishing, write_json
from wordtide.session import checkpoint, run_concurrently
from wordtide.sinks.reports import write_reports
from wordtide.sources.lines import REJECT_REASON_COLUMN, Input

LINES_WITHOUT_YEAR_TABLE = "lines_without_year"

log = logging.getLogger(__name__)


class ReportRun(NamedTuple):
    """Result of a report job.

    ``ranking`` has columns ``([group,] rank, word, cnt, total)``, where ``total`` is the group's
    token count after filtering, including words outside the top k. ``kept_words`` is the sum of
    these totals over all groups.
    """

    ranking: DataFrame
    kept_words: int


def publish_overall_report(
    lines: DataFrame,
    output: str,
    stop: WordSet = NO_STOP_WORDS,
    case_sensitive: bool = True,
    k: int = REPORT_SIZE,
    rejected_tables: Mapping[str, DataFrame] | None = None,
) -> ReportRun:
    """Write one report of the ``k`` most frequent words in all lines, including undated ones."""
    counts = count_words(kept_tokens(lines, stop, case_sensitive))
    return publish_reports(counts, output, [], k, rejected_tables)


def publish_yearly_reports(
    lines: DataFrame,
    output: str,
    stop: WordSet = NO_STOP_WORDS,
    case_sensitive: bool = True,
    k: int = REPORT_SIZE,
    years: YearRange = NEWS_YEARS,
    strict: bool = False,
    rejected_tables: Mapping[str, DataFrame] | None = None,
) -> ReportRun:
    """Write a report of the ``k`` most frequent words for each year.

    Lines that do not start with a year in ``years`` are written to ``lines_without_year``. If
    ``strict`` is set, the run fails when such a line has any tokens left after stop word removal.
    """
    tokens = kept_tokens(extract_year(lines, years), stop, case_sensitive)
    counts = check_years(
        count_words(tokens, ["year"]), years, "error" if strict else "drop"
    )
    rejected_tables = {
        **(rejected_tables or {}),
        LINES_WITHOUT_YEAR_TABLE: lines_without_year(lines, years),
    }
    return publish_reports(counts, output, ["year"], k, rejected_tables)


def publish_input_reports(
    source: Input,
    output: str,
    stop: WordSet = NO_STOP_WORDS,
    case_sensitive: bool = True,
    k: int = REPORT_SIZE,
    years: YearRange | None = None,
    strict: bool = False,
) -> ReportRun:
    """Write the overall report, or yearly reports if ``years`` is given, decoding the input once.

    Each rejected row is attached to an empty-string sentinel token and aggregated with the words.
    All outputs therefore derive from one table, sized by the vocabulary plus the rejected rows.
    """
    rows, reasons, group_cols = source.rows, source.reasons, []
    if years:
        reason = coalesce(
            REJECT_REASON_COLUMN, when(col("year").isNull(), LINES_WITHOUT_YEAR_TABLE)
        )
        rows = extract_year(rows, years).withColumn(REJECT_REASON_COLUMN, reason)
        reasons, group_cols = (*reasons, LINES_WITHOUT_YEAR_TABLE), ["year"]

    # Salt with the partition ID so duplicate rows are aggregated per partition, not in one task.
    row = struct(*source.lines.columns).alias("row")
    rejection = when(
        col(REJECT_REASON_COLUMN).isNotNull(),
        struct(REJECT_REASON_COLUMN, spark_partition_id(), row),
    )
    words = coalesce((letter_runs if case_sensitive else folded_words)("line"), array())
    words_with_sentinel = when(col("aside").isNull(), words).otherwise(
        array_append(words, "")
    )
    tokens = (
        rows.select(*group_cols, "line", rejection.alias("aside"))
        .select(*group_cols, "aside", explode(words_with_sentinel).alias("word"))
        .withColumn("aside", when(col("word") == "", col("aside")))
    )
    combined_counts = checkpoint(
        count_words(stop.drop_from(tokens), [*group_cols, "aside"])
    )

    counts = combined_counts.filter(col("word") != "").drop("aside")
    if years:
        counts = check_years(counts, years, "error" if strict else "drop")
    exploded_df = combined_counts.select("aside.*", explode(sequence(lit(1), "cnt")))
    rejected_tables = {
        name: exploded_df.filter(col(REJECT_REASON_COLUMN) == name).select("row.*")
        for name in reasons
    }
    return publish_reports(counts, output, group_cols, k, rejected_tables)


def publish_group_reports(
    df: DataFrame,
    output: str,
    group: str,
    text: str = "line",
    stop: WordSet = NO_STOP_WORDS,
    case_sensitive: bool = True,
    k: int = REPORT_SIZE,
) -> ReportRun:
    """Write one report per value of column ``group``, labeling missing values ``'unknown'``."""
    tokens = kept_tokens(
        df.select(group_label(group), text), stop, case_sensitive, text
    )
    return publish_reports(count_words(tokens, [group]), output, [group], k)


def publish_reports(
    counts: DataFrame,
    output: str,
    group_cols: Sequence[str] = (),
    k: int = REPORT_SIZE,
    rejected_tables: Mapping[str, DataFrame] | None = None,
) -> ReportRun:
    """Write one report per group in ``counts``, along with ``rejected_tables`` and a summary."""
    spark = counts.sparkSession

    def rank_and_write(folder: str) -> ReportRun:
        ranking = checkpoint(top_k_with_total(counts, k, group_cols))
        total_df = ranking.agg(sum_where(col("rank") == 1, "total"))
        _, (token_count,) = run_concurrently(
            spark,
            partial(write_reports, ranking, f"{folder}/reports", group_cols),
            total_df.first,
        )
        return ReportRun(ranking, token_count)

    def write_rejected_rows(rejected_df: DataFrame, path: str) -> int:
        rejected_df.write.parquet(path)
        return spark.read.schema(rejected_df.schema).parquet(path).count()

    rejected_tables = rejected_tables or {}
    with publishing(spark, output) as staging_dir:
        run, *rejected_counts = run_concurrently(
            spark,
            partial(rank_and_write, staging_dir),
            *(
                partial(write_rejected_rows, df, f"{staging_dir}/{reason}")
                for reason, df in rejected_tables.items()
            ),
        )
        summary = {
            "kept_words": run.kept_words,
            **dict(zip(rejected_tables, rejected_counts, strict=True)),
        }
        write_json(spark, f"{staging_dir}/summary.json", summary)
    log.info("Wrote the reports to %s: %s", output, summary)
    return run
