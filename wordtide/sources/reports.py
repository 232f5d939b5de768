"""Read report files back into rankings."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import split


def parse_report_lines(report: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Split the ``rank:word,cnt`` lines in column ``value`` into their three columns."""
    fields = split("value", "[:,]")
    return report.select(
        *by,
        fields[0].cast("long").alias("rank"),
        fields[1].alias("word"),
        fields[2].cast("long").alias("cnt"),
    )
