"""Merge the counts of likely misspellings into their canonical words."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    explode,
    length,
    lit,
    overlay,
    sequence,
    shiftright,
)

from wordtide.functions.numbers import most_frequent
from wordtide.operators.counts import overall_counts
from wordtide.operators.graph import find_roots
from wordtide.operators.joins import Lookup
from wordtide.session import checkpoint, get_shuffle_partitions
from wordtide.sources.tables import read_corpus

# Shorter words are one edit from too many real words; longer tokens are not natural language.
MIN_LETTERS, MAX_LETTERS = 5, 30


def find_parents(counts: DataFrame, min_ratio: int = 3) -> DataFrame:
    """Return ``(word, cnt, parent_word)`` for each likely misspelling.

    The parent is the most frequent word at edit distance 1 that occurs at least ``min_ratio``
    times as often.

    Two words are one edit apart if and only if they share a single-wildcard pattern, such as
    ``ho_se``. At most 27 words match a pattern, so the join has no hot key and the work is linear
    in the vocabulary size.
    """
    candidates = _wildcard_patterns(counts.filter(col("cnt") >= min_ratio)).toDF(
        "parent_word", "parent_cnt", "pattern"
    )
    return (
        _wildcard_patterns(counts)
        .join(candidates.hint("shuffle_hash"), "pattern")
        .filter(col("parent_cnt") >= min_ratio * col("cnt"))
        .groupBy("word", "cnt")
        .agg(most_frequent("parent_word", "parent_cnt").alias("parent_word"))
    )


def merge_into_roots(counts: DataFrame, min_ratio: int = 3) -> DataFrame:
    """Resolve each misspelling to its ``root_word`` and compute the root's ``merged_cnt``."""
    eligible = counts.filter(length("word").between(MIN_LETTERS, MAX_LETTERS))
    words = checkpoint(
        eligible.repartition(get_shuffle_partitions(counts.sparkSession), "word")
    )
    misspellings = find_roots(find_parents(words, min_ratio))
    roots = (
        misspellings.groupBy("root_word")
        .agg(F.sum("cnt").alias("credit"), count("*").alias("error_cnt"))
        .join(words.withColumnRenamed("word", "root_word"), "root_word")
        .select(
            "root_word", "error_cnt", (col("cnt") + col("credit")).alias("merged_cnt")
        )
    )
    merged = Lookup.of(roots, ["root_word"], "error_cnt").join(misspellings)
    return merged.select(
        "word", "cnt", "parent_word", "root_word", "hops", "merged_cnt"
    )


def _wildcard_patterns(counts: DataFrame) -> DataFrame:
    """Explode each word into patterns with a wildcard substituted or inserted at each position."""
    edit = col("edit")
    position = shiftright(edit, 1) + 1
    replace_len = edit.bitwiseAND(1)
    edits = counts.withColumn("edit", explode(sequence(lit(0), 2 * length("word"))))
    pattern = overlay("word", lit("_"), position, replace_len)
    return edits.select("word", "cnt", pattern.alias("pattern"))


def merge_misspellings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge rare spelling variants into their canonical word to recover its full count.

    Returns ``(word, cnt, parent_word, root_word, hops, merged_cnt)``.
    """
    return merge_into_roots(overall_counts(*read_corpus(spark, data_dir)))
