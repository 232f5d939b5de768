"""Generate reports with fixed file names from MapReduce key/value count files."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, posexplode

from wordtide.functions.dates import NEWS_YEARS, YearRange
from wordtide.functions.text import split_lines
from wordtide.operators.counts import sum_counts
from wordtide.operators.ranking import REPORT_SIZE, top_k
from wordtide.paths import child_names, intermediate_folder, move, publishing
from wordtide.session import checkpoint, run_concurrently
from wordtide.sinks.reports import REPORT_NAME, write_reports
from wordtide.sources.saved_counts import (
    OVERALL_SCOPE,
    read_sequence_counts,
    validate_saved_counts,
)

# Downstream consumers depend on these file names.
OVERALL_FILE = "problem1_out.txt"
YEARLY_FILE = "problem2_out{year}.txt"


def run_count_file_reports(
    spark: SparkSession,
    source: str,
    output: str,
    by_year: bool = False,
    k: int = REPORT_SIZE,
    years: YearRange = NEWS_YEARS,
) -> DataFrame:
    """Rank counts from SequenceFiles keyed by ``word``, or like ``2008word`` if ``by_year`` is set.

    Each report is a single text file directly under ``output``, which must not already exist.
    Empty reports produce no file. Records with an invalid key or count are written to the
    ``invalid_counts`` table in the same directory.

    Returns ``(file_name, rank, report_line)``, read back from the written files.
    """
    records = read_sequence_counts(spark, source).select("count_key", "cnt")
    run_columns = {"shard_id": lit(0), "by_year": lit(by_year)}
    valid_df, invalid_df = validate_saved_counts(
        checkpoint(records).withColumns(run_columns), years
    )
    ranking = checkpoint(top_k(sum_counts(valid_df, ["scope"]), k, ["scope"]))
    with publishing(spark, output) as staging_dir:
        run_concurrently(
            spark,
            partial(_write_named_reports, ranking, staging_dir),
            partial(
                invalid_df.drop(*run_columns).write.parquet,
                f"{staging_dir}/invalid_counts",
            ),
        )

    files = spark.read.text(output, wholetext=True, pathGlobFilter="*.txt")
    lines = files.select("_metadata.file_name", posexplode(split_lines("value")))
    rank = (col("pos") + 1).cast("long")
    return lines.select(
        "file_name", rank.alias("rank"), col("col").alias("report_line")
    )


def _write_named_reports(ranking: DataFrame, folder: str) -> None:
    spark = ranking.sparkSession
    with intermediate_folder(spark, folder, "_reports-") as temp_dir:
        write_reports(ranking, temp_dir, ["scope"])
        for name in child_names(spark, temp_dir):
            if name.startswith("scope="):
                scope = name.removeprefix("scope=")
                file_name = (
                    OVERALL_FILE
                    if scope == OVERALL_SCOPE
                    else YEARLY_FILE.format(year=scope)
                )
                move(spark, f"{temp_dir}/{name}/{REPORT_NAME}", f"{folder}/{file_name}")
