"""Parse the year or date of each line and handle missing or invalid values."""

from __future__ import annotations

from typing import Literal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import raise_error, trunc, when

from wordtide.functions.dates import (
    ANY_YEAR,
    NEWS_YEARS,
    YearRange,
    parse_line_date,
    parse_line_year,
)


def extract_year(
    lines: DataFrame, years: YearRange = ANY_YEAR, col: str = "line"
) -> DataFrame:
    """Add ``year``, parsed from the line's first four characters, or null if not in ``years``."""
    return lines.withColumn("year", parse_line_year(col, years))


def check_years(
    df: DataFrame,
    years: YearRange = NEWS_YEARS,
    on_invalid: Literal["error", "drop"] = "error",
) -> DataFrame:
    """Fail the job on a row whose ``year`` is null or outside ``years``, or drop such rows."""
    is_valid = F.col("year").between(years.first, years.last)
    if on_invalid == "drop":
        return df.filter(is_valid)
    if on_invalid != "error":
        raise ValueError(f"on_invalid must be 'error' or 'drop', not {on_invalid!r}")
    message = f"Found words in a line that starts with no year from {years.first} to {years.last}"
    return df.withColumn(
        "year", when(is_valid, F.col("year")).otherwise(raise_error(message))
    )


def lines_with_year(lines: DataFrame, years: YearRange = NEWS_YEARS) -> DataFrame:
    """Filter to lines that start with a year in ``years`` and add the ``year`` column."""
    return extract_year(lines, years).filter(F.col("year").isNotNull())


def lines_without_year(lines: DataFrame, years: YearRange = NEWS_YEARS) -> DataFrame:
    """Return the lines that do not start with a year in ``years``, which yearly jobs exclude."""
    return lines.filter(parse_line_year("line", years).isNull())


def lines_with_day(lines: DataFrame, years: YearRange = NEWS_YEARS) -> DataFrame:
    """Filter to lines that start with a valid ``yyyy/MM/dd`` date in ``years`` and add ``day``."""
    return lines.withColumn("day", parse_line_date("line", years)).filter(
        F.col("day").isNotNull()
    )


def lines_with_month(lines: DataFrame, years: YearRange = NEWS_YEARS) -> DataFrame:
    """Filter to lines with a valid date and add ``month``, the date truncated to the month."""
    month = trunc(parse_line_date("line", years), "month")
    return lines.withColumn("month", month).filter(F.col("month").isNotNull())
