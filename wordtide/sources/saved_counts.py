"""Read and validate count tables from earlier runs, keyed by ``word`` or by ``2008word``."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, substr, substring, when

from wordtide.functions.dates import ANY_YEAR, NEWS_YEARS, YearRange, parse_line_year

OVERALL_SCOPE = "all"


class SavedCounts(NamedTuple):
    """Saved counts, split into valid and invalid rows.

    ``valid`` has ``(shard_id, scope, word, cnt)``, where ``scope`` is a year string or ``'all'``.
    ``invalid`` has the original columns plus a ``reason``.
    """

    valid: DataFrame
    invalid: DataFrame


def read_counts(spark: SparkSession, path: str, by_year: bool = False) -> DataFrame:
    """Read a Parquet count table as ``([year,] word, cnt)``."""
    schema = (
        "year INT, word STRING, cnt BIGINT" if by_year else "word STRING, cnt BIGINT"
    )
    return spark.read.schema(schema).parquet(path)


def read_sequence_counts(
    spark: SparkSession, path: str, by_year: bool = False
) -> DataFrame:
    """Read SequenceFiles of ``(Text, IntWritable)`` as ``(count_key, [year,] word, cnt)``."""
    pair_rdd = spark.sparkContext.sequenceFile(path)
    counts = spark.createDataFrame(
        pair_rdd, "count_key STRING, cnt BIGINT", verifySchema=False
    )
    if not by_year:
        return counts.select("count_key", col("count_key").alias("word"), "cnt")
    return counts.select(
        "count_key",
        parse_line_year("count_key", ANY_YEAR).alias("year"),
        substr("count_key", lit(5)).alias("word"),
        "cnt",
    )


def validate_saved_counts(
    counts: DataFrame, years: YearRange = NEWS_YEARS
) -> SavedCounts:
    """Parse the keys of ``(shard_id, by_year, count_key, cnt)`` rows and separate invalid rows.

    A row is invalid if its count is not positive (e.g. after a 32-bit overflow) or its key is
    malformed. A key must be a word, prefixed with one of ``years`` if and only if ``by_year`` is true.
    """
    by_year = col("by_year")
    key = col("count_key")
    scope = when(by_year, substring(key, 1, 4)).otherwise(OVERALL_SCOPE)
    word = when(by_year, substr(key, lit(5))).otherwise(key)
    reject_reason = (
        when(col("cnt") <= 0, "count_not_positive")
        .when(by_year & parse_line_year(key, years).isNull(), "bad_year")
        .when(~word.rlike(r"^[A-Za-z]+\z"), "not_a_word")
    )
    return SavedCounts(
        valid=counts.filter(reject_reason.isNull()).select(
            "shard_id",
            scope.alias("scope"),
            word.alias("word"),
            col("cnt").cast("long"),
        ),
        invalid=counts.withColumn("reason", reject_reason).filter(
            col("reason").isNotNull()
        ),
    )
