"""Column expressions for text cleaning, line splitting and tokenization."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_size,
    coalesce,
    col,
    collate,
    concat,
    lit,
    lower,
    make_valid_utf8,
    regexp_extract_all,
    regexp_replace,
)

UNKNOWN_GROUP = "unknown"

# Equivalent to [A-Za-z], but faster to match on the JVM (25x faster when negated).
ASCII_LETTER = r"\p{Alpha}"


def lower_case(text: Column | str) -> Column:
    """Lowercase ``text`` using the full Unicode case mapping, regardless of locale.

    Without a collation Spark uses the JVM locale, and a Turkish locale would split words at "I".
    """
    return lower(collate(text, "UNICODE")).cast("string")


def blank_non_letters(text: Column | str) -> Column:
    """Replace each code point that is not an ASCII letter with a single space."""
    return regexp_replace(text, f"[^{ASCII_LETTER} ]", " ")


def letter_runs(text: Column | str) -> Column:
    """Tokenize ``text`` into maximal runs of ASCII letters, preserving case and order."""
    return regexp_extract_all(text, lit(f"{ASCII_LETTER}+"), 0)


def folded_words(text: Column | str) -> Column:
    """Tokenize ``text`` into lowercase words.

    Case is folded first, so a character that lowercases to an ASCII letter, such as the Kelvin
    sign, becomes part of a token instead of acting as a delimiter.
    """
    return letter_runs(lower_case(text))


def length_or_zero(array_col: Column | str) -> Column:
    """Return the array size as a long, or 0 for a null array."""
    return coalesce(array_size(array_col), lit(0)).cast("long")


def split_lines(text: Column | str) -> Column:
    """Split ``text`` into lines on CRLF, LF or CR. The final line terminator is optional."""
    return regexp_extract_all(text, lit(r"(?!\z)([^\r\n]*)(?:\r\n?|\n)?"), 1)


def decode_utf8(content: Column) -> Column:
    """Decode bytes as UTF-8, replacing each invalid sequence with U+FFFD."""
    return make_valid_utf8(content.cast("string"))


def remove_markup(line: Column | str) -> Column:
    """Remove scraping artifacts from a dated line so they are not counted as words.

    Handles the ``b`` prefix of a bytes literal, escaped line breaks and tabs, and common HTML
    entities, including those whose ampersand was escaped multiple times.
    """
    line = regexp_replace(line, r"""(?s)^(.{10} )b(['"])""", "$1 $2")
    line = regexp_replace(line, r"\\[rnt]", " ")
    line = regexp_replace(line, "&(?:amp;)++", "&")
    return regexp_replace(line, "&(?:quot|lt|gt|nbsp);", " ")


def group_label(group_col: str) -> Column:
    """Cast ``group_col`` to string, replacing null with ``'unknown'``."""
    return coalesce(col(group_col).cast("string"), lit(UNKNOWN_GROUP)).alias(group_col)


def report_line() -> Column:
    """Format a ranked word as a report line: ``rank:word,cnt``."""
    return concat("rank", lit(":"), "word", lit(","), "cnt")
