"""Incrementally refresh the yearly reports from rows that arrived since the last run."""

from __future__ import annotations

from datetime import UTC, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, unix_micros

from wordtide.operators.counts import yearly_counts
from wordtide.operators.ranking import REPORT_SIZE
from wordtide.operators.word_set import WordSet
from wordtide.session import new_temp_path
from wordtide.sinks.yearly import YearlyCounts, YearlyReports
from wordtide.sources.tables import read_corpus

LAST_FULL_RUN = datetime(2016, 1, 1, tzinfo=UTC)
EPOCH = datetime(1970, 1, 1, tzinfo=UTC)

# A run's label encodes its watermark, so the counts and the watermark are committed atomically.
LABEL_FORMAT = "before-%Y%m%dT%H%M%S.%fZ"


def refresh_reports(
    lines: DataFrame,
    base_dir: str,
    stop_words: WordSet,
    before: datetime | None = None,
    k: int = REPORT_SIZE,
) -> DataFrame:
    """Add unprocessed rows to the counts in ``base_dir`` and replace the affected reports.

    Rows are processed by ``arrived_at``, up to the exclusive cutoff ``before`` or, by default,
    through the latest row. If rows can be stored some time after they arrive, set ``before`` far
    enough in the past to cover that ingestion lag.

    Returns the refreshed reports, with each word's ``old_rank`` from the replaced report. The
    result is empty if there is nothing to process.
    """
    spark = lines.sparkSession
    counts = YearlyCounts(spark, f"{base_dir}/counts")
    reports = YearlyReports(spark, f"{base_dir}/reports", k)

    runs = _list_run_labels(counts)
    watermark = (
        datetime.strptime(runs[-1], LABEL_FORMAT).replace(tzinfo=UTC) if runs else None
    )
    new_lines = lines.filter(col("arrived_at") >= watermark) if watermark else lines
    before = before or _just_after_last_arrival(new_lines)
    if before and (watermark is None or before > watermark):
        label = before.astimezone(UTC).strftime(LABEL_FORMAT)
        counts.add(
            yearly_counts(new_lines.filter(col("arrived_at") < before), stop_words),
            label,
        )

    # This also recovers a run that committed its counts but not its reports.
    reports.update_current()
    reported = set(_list_run_labels(reports))
    pending = [label for label in _list_run_labels(counts) if label not in reported]
    old_ranks = reports.read().select("year", "word", col("rank").alias("old_rank"))
    affected_years = old_ranks.select("year").limit(0)
    for label in pending:
        reports.follow(counts.changes(label), label)
        affected_years = affected_years.union(reports.changes(label).select("year"))
    return (
        reports.read()
        .join(affected_years, "year", "left_semi")
        .join(old_ranks, ["year", "word"], "left")
        .select("year", "rank", "word", "cnt", "old_rank")
    )


def _list_run_labels(table: YearlyCounts | YearlyReports) -> list[str]:
    return [version.label for version in table.versions() if not version.is_snapshot]


def _just_after_last_arrival(lines: DataFrame) -> datetime | None:
    (micros,) = lines.agg(unix_micros(F.max("arrived_at"))).first()
    return None if micros is None else EPOCH + timedelta(microseconds=micros + 1)


def refresh_changed_years(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Build reports from pre-2016 arrivals, then refresh only the years affected by later ones.

    Returns ``(year, rank, word, cnt, old_rank)``.
    """
    lines, stop_words = read_corpus(spark, data_dir)
    output = output or new_temp_path(spark, "refresh_changed_years")
    refresh_reports(lines, output, stop_words, before=LAST_FULL_RUN)
    return refresh_reports(lines, output, stop_words)
