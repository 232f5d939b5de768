"""Validate the year of every line before a yearly run."""

from __future__ import annotations

import logging
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count_if, length, when

from wordtide.functions.dates import NEWS_YEARS, YearRange
from wordtide.operators.tokens import deduplicate_lines, with_filtered_word_count
from wordtide.operators.word_set import WordSet
from wordtide.operators.years import extract_year, lines_without_year
from wordtide.paths import publishing, write_json
from wordtide.session import checkpoint, new_temp_path, run_concurrently
from wordtide.sources.tables import read_corpus

log = logging.getLogger(__name__)

STATUSES = ("ok", "too_short", "not_a_year", "out_of_range")


def with_year_status(lines: DataFrame, years: YearRange = NEWS_YEARS) -> DataFrame:
    """Add ``year``, parsed from any four leading digits, and its validation ``status``."""
    status = (
        when(col("line").isNull() | (length("line") < 4), "too_short")
        .when(col("year").isNull(), "not_a_year")
        .when(~col("year").between(*years), "out_of_range")
        .otherwise("ok")
    )
    return extract_year(lines).withColumn("status", status)


def audit_years(
    lines: DataFrame, output: str, stop_words: WordSet, years: YearRange = NEWS_YEARS
) -> DataFrame:
    """Return each distinct line's validation status and whether it would fail a strict run.

    Invalid lines are written to ``quarantine`` with their text, and line counts per status to
    ``summary.json``. The result drops the text before deduplication to avoid shuffling it.
    """
    spark = lines.sparkSession
    validated = with_filtered_word_count(with_year_status(lines, years), stop_words)
    results = validated.select("line_id", "year", "status", "kept_words").distinct()
    invalid_lines = with_year_status(
        deduplicate_lines(lines_without_year(lines, years)), years
    )
    with publishing(spark, output) as staging_dir:
        results, _ = run_concurrently(
            spark,
            partial(checkpoint, results),
            partial(invalid_lines.write.parquet, f"{staging_dir}/quarantine"),
        )
        status_counts = results.agg(
            *(count_if(col("status") == s).alias(s) for s in STATUSES)
        ).first()
        write_json(spark, f"{staging_dir}/summary.json", status_counts.asDict())
    log.info("Lines per status: %s", status_counts.asDict())
    fails_strict = (col("status") != "ok") & (col("kept_words") > 0)
    return results.withColumn("fails_strict", fails_strict)


def validate_years(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Find the lines that a yearly run would skip or fail on, before starting it.

    Returns ``(line_id, year, status, kept_words, fails_strict)``.
    """
    lines, stop_words = read_corpus(spark, data_dir)
    return audit_years(
        lines, output or new_temp_path(spark, "validate_years"), stop_words
    )
