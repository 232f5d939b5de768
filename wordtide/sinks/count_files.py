"""Write full count tables, so they can be ranked or merged without the source text."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, concat, lit, lpad, raise_error, when

MAX_INT32 = 2**31 - 1


def write_counts(counts: DataFrame, path: str) -> None:
    """Write a count table as Parquet, with 64-bit counts. Fails if ``path`` exists."""
    counts.withColumn("cnt", col("cnt").cast("long")).write.parquet(path)


def write_sequence_counts(counts: DataFrame, path: str) -> None:
    """Write a count table as SequenceFiles of ``(Text, IntWritable)`` for MapReduce jobs.

    The key is the word, prefixed with its four-digit year (no separator) if the table has a
    ``year`` column. A count that overflows 32 bits fails the job instead of wrapping around.
    """
    key = col("word")
    if "year" in counts.columns:
        key = concat(lpad(col("year").cast("string"), 4, "0"), key)
    overflow_error = raise_error(
        concat(lit("The count does not fit in 32 bits for "), key)
    )
    value = when(col("cnt") <= MAX_INT32, col("cnt").cast("int")).otherwise(
        overflow_error
    )
    counts.select(key, value).rdd.map(tuple).saveAsNewAPIHadoopFile(
        path,
        "org.apache.hadoop.mapreduce.lib.output.SequenceFileOutputFormat",
        keyClass="org.apache.hadoop.io.Text",
        valueClass="org.apache.hadoop.io.IntWritable",
    )
