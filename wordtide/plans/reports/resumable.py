"""Report jobs that persist word counts and resume from them after an interruption."""

from __future__ import annotations

import json
import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    bit_xor,
    col,
    count,
    explode,
    lit,
    xxhash64,
)

from wordtide.functions.dates import NEWS_YEARS, YearRange
from wordtide.operators.counts import count_words, sum_counts
from wordtide.operators.ranking import REPORT_SIZE
from wordtide.operators.tokens import kept_tokens
from wordtide.operators.top_words import top_k_with_total
from wordtide.operators.years import extract_year
from wordtide.paths import (
    exists,
    intermediate_folder,
    publishing,
    read_json,
    write_json,
)
from wordtide.session import new_temp_path
from wordtide.sinks.count_files import write_counts
from wordtide.sinks.reports import write_reports
from wordtide.sinks.tables import write_table
from wordtide.sources.inputs import read_lines, read_stop_words
from wordtide.sources.saved_counts import OVERALL_SCOPE, read_counts
from wordtide.sources.tables import get_table_path

COUNTS_PREFIX = "counts-"
RANKING_SCHEMA = (
    "scope STRING, rank BIGINT, word STRING, cnt BIGINT, scope_words BIGINT"
)


def publish_resumable_reports(
    spark: SparkSession,
    source: str,
    output: str,
    stop_lists: Sequence[str] = (),
    k: int = REPORT_SIZE,
    years: YearRange = NEWS_YEARS,
) -> DataFrame:
    """Write the overall and yearly reports; rerun with the same ``output`` to resume.

    The job writes the full count table, the ranking and then the report files. Each step's output
    is renamed into place only when complete, and a step is skipped if its output exists. The count
    table is deleted last. ``run.json`` records the input fingerprints and options; resuming with
    different ones raises ``FileExistsError``.
    """
    fingerprints = {path: _fingerprint(spark, path) for path in (source, *stop_lists)}
    run_id = _start_or_resume_run(
        spark,
        output,
        {"inputs": fingerprints, "k": k, "years": [years.first, years.last]},
    )
    ranking_path = f"{output}/ranking"
    reports_path = f"{output}/reports"
    with intermediate_folder(spark, output, COUNTS_PREFIX, run_id) as counts_path:
        if not exists(spark, ranking_path):
            if not exists(spark, counts_path):
                lines = extract_year(read_lines(spark, source).lines, years)
                tokens = kept_tokens(lines, read_stop_words(spark, stop_lists))
                with publishing(spark, counts_path) as staging_dir:
                    write_counts(count_words(tokens, ["year"]), staging_dir)
            write_table(
                rank_scopes(read_counts(spark, counts_path, by_year=True), k),
                ranking_path,
            )
        ranking = spark.read.schema(RANKING_SCHEMA).parquet(ranking_path)
        if not exists(spark, reports_path):
            with publishing(spark, reports_path) as staging_dir:
                write_reports(ranking, staging_dir, by=["scope"])
    return ranking


def rank_scopes(counts: DataFrame, k: int = REPORT_SIZE) -> DataFrame:
    """Rank ``(year, word, cnt)`` per year and overall; rows with a null year only count overall."""
    scopes = array_compact(array(lit(OVERALL_SCOPE), col("year").cast("string")))
    scope_counts = sum_counts(counts.withColumn("scope", explode(scopes)), ["scope"])
    return top_k_with_total(scope_counts, k, ["scope"]).withColumnRenamed(
        "total", "scope_words"
    )


def _fingerprint(spark: SparkSession, path: str) -> dict[str, int | None]:
    """Return a fingerprint that changes if a file under ``path`` is added, removed or rewritten."""
    files = spark.read.load(path, "binaryFile", recursiveFileLookup=True)
    digest = bit_xor(xxhash64("path", "length", "modificationTime")).alias("digest")
    file_stats = files.agg(
        count("*").alias("files"), F.sum("length").alias("bytes"), digest
    )
    return file_stats.first().asDict()


def _start_or_resume_run(
    spark: SparkSession, output: str, description: dict
) -> uuid.UUID:
    """Create the run manifest in ``output``, or validate the existing one, and return the run ID."""
    manifest_path = f"{output}/run.json"
    if not exists(spark, output):
        with publishing(spark, output) as staging_dir:
            write_json(spark, f"{staging_dir}/run.json", description)
    elif read_json(spark, manifest_path) != description:
        raise FileExistsError(
            f"{output} does not belong to a run with these inputs and options"
        )
    return uuid.uuid5(uuid.NAMESPACE_URL, json.dumps(description, sort_keys=True))


def resumable_reports(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Publish the overall and yearly reports in steps, so a restart can reuse the saved counts.

    Returns ``(scope, rank, word, cnt, scope_words)``.
    """
    source = get_table_path(data_dir, "news_lines")
    stop_words_path = get_table_path(data_dir, "stop_words")
    output = output or new_temp_path(spark, "resumable_reports")
    return publish_resumable_reports(spark, source, output, [stop_words_path])
