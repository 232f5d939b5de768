"""Convert the raw CSV export into date-prefixed text lines for the word count jobs."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from wordtide.functions.dates import NEWS_YEARS, YearRange
from wordtide.paths import publishing
from wordtide.session import checkpoint, new_temp_path, run_concurrently
from wordtide.sources.csv_export import REJECTED_RECORDS, rejected_records
from wordtide.sources.inputs import read_csv_export
from wordtide.sources.tables import get_table_path


def convert_csv_export(
    spark: SparkSession, source: str, output: str, years: YearRange = NEWS_YEARS
) -> DataFrame:
    """Write valid records as text files to ``lines`` and invalid ones to ``rejected_records``.

    Returns every record with its ``status`` and ``line``.
    """
    parsed = checkpoint(read_csv_export(spark, source, years))
    valid_lines = parsed.filter(col("status") == "ok").select("line")
    with publishing(spark, output) as staging_dir:
        run_concurrently(
            spark,
            partial(valid_lines.write.text, f"{staging_dir}/lines"),
            partial(
                rejected_records(parsed).write.parquet,
                f"{staging_dir}/{REJECTED_RECORDS}",
            ),
        )
    return parsed


def csv_to_dated_lines(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Convert the CSV export for the word count jobs and report each record's validation status.

    Returns ``(record_id, status, line)``.
    """
    output = output or new_temp_path(spark, "csv_to_dated_lines")
    parsed = convert_csv_export(spark, get_table_path(data_dir, "csv_records"), output)
    return parsed.select("record_id", "status", "line")
