"""Read stop lists from text files with one entry per line.

Entries are read verbatim, with no trimming, lowercasing or byte-order mark removal. Comments and
patterns are not supported.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count_distinct, explode, lit

from wordtide.functions.text import decode_utf8, split_lines
from wordtide.paths import file_size, escape_glob


def read_stop_file(spark: SparkSession, path: str) -> DataFrame:
    """Read a stop list as one ``(file_name, word)`` row per entry.

    Counting without a requested list would give plausible but wrong reports, so a missing file
    raises ``FileNotFoundError`` and an unreadable one fails the job.
    """
    if file_size(spark, path) is None:
        raise FileNotFoundError(f"The stop list {path} is missing or is not a file")
    if path.rsplit("/", 1)[-1].startswith(("_", ".")):
        raise ValueError(
            f"The stop list {path} has a hidden name, which Spark would skip"
        )
    reader = spark.read.options(ignoreCorruptFiles=False, ignoreMissingFiles=False)
    file_df = reader.text(escape_glob(path), wholetext=True)
    text = decode_utf8(col("value"))
    return split_stop_files(
        file_df.select(lit(path).alias("file_name"), text.alias("file_text"))
    )


def split_stop_files(files: DataFrame) -> DataFrame:
    """Explode a ``(file_name, file_text)`` table of stop lists into one row per entry."""
    return files.select("file_name", explode(split_lines("file_text")).alias("word"))


def union_stop_words(*stop_lists: DataFrame) -> DataFrame:
    """Union stop lists and count the distinct files containing each ``word`` as ``file_cnt``."""
    entries = reduce(DataFrame.unionByName, stop_lists)
    return entries.groupBy("word").agg(count_distinct("file_name").alias("file_cnt"))
