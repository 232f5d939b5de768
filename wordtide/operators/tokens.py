"""Tokenization operators. Each works on any DataFrame with a text column."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_size,
    coalesce,
    explode,
    get,
    lit,
    posexplode,
    posexplode_outer,
    sequence,
    sort_array,
)

from wordtide.functions.numbers import coalesce_to_zero
from wordtide.functions.text import (
    blank_non_letters,
    folded_words,
    length_or_zero,
    letter_runs,
    lower_case,
)
from wordtide.operators.word_set import NO_STOP_WORDS, WordSet
from wordtide.session import checkpoint


def fold_case(lines: DataFrame, col: str = "line") -> DataFrame:
    """Lowercase the text using full Unicode case mapping."""
    return lines.withColumn(col, lower_case(col))


def strip_non_letters(lines: DataFrame, col: str = "line") -> DataFrame:
    """Replace everything except ASCII letters with spaces, preserving the text length."""
    return lines.withColumn(col, blank_non_letters(col))


def tokenize(lines: DataFrame, col: str = "line") -> DataFrame:
    """Explode the text into one ``word`` row per run of ASCII letters. Null text yields no rows."""
    other_cols = [name for name in lines.columns if name != col]
    return lines.select(*other_cols, explode(letter_runs(col)).alias("word"))


def drop_stop_words(tokens: DataFrame, stop_words: WordSet) -> DataFrame:
    """Drop tokens that match a stop word. Matching is case-sensitive."""
    return stop_words.drop_from(tokens)


def kept_tokens(
    lines: DataFrame,
    stop_words: WordSet = NO_STOP_WORDS,
    case_sensitive: bool = False,
    col: str = "line",
) -> DataFrame:
    """Return one ``word`` row per token, excluding stop words, with the line's other columns."""
    normalized = lines if case_sensitive else fold_case(lines, col)
    return drop_stop_words(tokenize(normalized, col), stop_words)


def with_filtered_words(lines: DataFrame, stop_words: WordSet) -> DataFrame:
    """Add a ``words`` array of the line's lowercased words in order, excluding stop words."""
    words = coalesce(folded_words("line"), array())
    return stop_words.drop_from_arrays(lines.withColumn("words", words))


def with_filtered_word_count(lines: DataFrame, stop_words: WordSet) -> DataFrame:
    """Add ``kept_words``, the line's word count after stop word removal."""
    counted = with_filtered_words(lines, stop_words).withColumn(
        "kept_words", length_or_zero("words")
    )
    return counted.drop("words")


def explode_words(lines: DataFrame) -> DataFrame:
    """Explode ``words`` into ``word`` and 0-based ``pos``, keeping the array column.

    With an inner explode, Spark would infer a non-empty filter on the array and tokenize each line
    a second time to evaluate it.
    """
    exploded = lines.select("*", posexplode_outer("words").alias("pos", "word"))
    return exploded.filter(F.col("word").isNotNull())


def deduplicate_lines(lines: DataFrame) -> DataFrame:
    """Deduplicate by ``line_id``. Partial aggregation merges duplicates before the shuffle."""
    return lines.dropDuplicates(["line_id"])


def build_word_bags(
    lines: DataFrame, stop_words: WordSet, keep: Sequence[str] = ()
) -> DataFrame:
    """Build a checkpointed bag of words per distinct line, as ``(line_id, *keep, words, ends)``.

    ``words`` is sorted, and ``ends`` holds the exclusive end offset of each run of equal words.
    Lines with no words left after stop word removal are dropped.
    """
    filtered = with_filtered_words(deduplicate_lines(lines), stop_words)
    bags = filtered.select("line_id", *keep, sort_array("words").alias("words"))
    ends = F.filter(
        sequence(lit(0), array_size("words")),
        lambda end: (end > 0) & ~get("words", end - 1).eqNullSafe(get("words", end)),
    )
    return checkpoint(bags.withColumn("ends", ends)).filter(array_size("ends") > 0)


def postings(bags: DataFrame) -> DataFrame:
    """Explode each bag from `build_word_bags` into one ``(..., word, cnt)`` row per distinct word.

    Counts are derived from ``ends``, so no aggregation is needed.
    """
    start = coalesce_to_zero(get("ends", F.col("pos") - 1))
    return bags.select("*", posexplode("ends").alias("pos", "end")).select(
        *(name for name in bags.columns if name not in ("words", "ends")),
        get("words", F.col("end") - 1).alias("word"),
        (F.col("end") - start).alias("cnt"),
    )
