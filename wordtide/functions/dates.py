"""Date parsing and time bucketing expressions, all independent of the session time zone."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql.functions import (
    call_function,
    lit,
    pmod,
    replace,
    substring,
    unix_micros,
    when,
)

MICROS_PER_HOUR = 3_600_000_000
MICROS_PER_DAY = 24 * MICROS_PER_HOUR


class YearRange(NamedTuple):
    """Inclusive range of years that a job accepts."""

    first: int
    last: int

    def each(self) -> range:
        """Return the years as a ``range``."""
        return range(self.first, self.last + 1)


NEWS_YEARS = YearRange(2008, 2016)
ANY_YEAR = YearRange(0, 9999)


def parse_line_year(line: Column | str, years: YearRange = NEWS_YEARS) -> Column:
    """Parse the first four characters as a year; null unless they are ASCII digits in ``years``.

    The line is not trimmed and the full date is not parsed, so ``'20081 x'`` yields 2008.
    """
    prefix = substring(line, 1, 4)
    is_valid = prefix.between(f"{years.first:04d}", f"{years.last:04d}") & prefix.rlike(
        "^[0-9]{4}"
    )
    return when(is_valid, prefix.try_cast("int"))


def parse_line_date(line: Column | str, years: YearRange = NEWS_YEARS) -> Column:
    """Parse the first ten characters as ``yyyy/MM/dd``; null if invalid or outside ``years``."""
    prefix = substring(line, 1, 10)
    return _parse_date(prefix, "/", years)


def parse_iso_date(text: Column, years: YearRange = NEWS_YEARS) -> Column:
    """Parse the entire string as ``yyyy-MM-dd``; null if invalid or outside ``years``."""
    return _parse_date(text, "-", years)


def _parse_date(text: Column, separator: str, years: YearRange) -> Column:
    pattern = separator.join(["^[0-9]{4}", "[0-9]{2}", r"[0-9]{2}\z"])
    in_range = substring(text, 1, 4).between(f"{years.first:04d}", f"{years.last:04d}")
    parsed_date = replace(text, lit(separator), lit("-")).try_cast("date")
    return when(in_range & text.rlike(pattern), parsed_date)


def period_number(timestamp: Column | str, period_micros: int) -> Column:
    """Return the number of periods from the Unix epoch to ``timestamp``, rounded down."""
    micros = unix_micros(timestamp)
    return call_function(
        "div", micros - pmod(micros, period_micros), lit(period_micros)
    )
