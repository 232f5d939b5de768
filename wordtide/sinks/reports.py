"""Text reports of ``rank:word,cnt`` lines."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    concat,
    explode,
    length,
    lit,
    sha2,
    url_encode,
    when,
)
from pyspark.sql.types import StringType

from wordtide.functions.text import report_line
from wordtide.paths import rename_part_files
from wordtide.session import get_shuffle_partitions

REPORT_NAME = "report.txt"
LABELS_TABLE = "_labels"

# File names are limited to 255 bytes, and Spark escapes each "%" in a label as "%25".
MAX_LABEL_LENGTH = 120


def format_report(ranked: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Format a ranking as report lines in a ``value`` column, keeping the ``by`` columns."""
    return ranked.select(*by, report_line().alias("value"))


def write_reports(ranked: DataFrame, path: str, by: Sequence[str] = ()) -> None:
    """Write a top-k ranking as one text file per group, in rank order, with LF line endings.

    Each group's ``report.txt`` is written to its partition directory, such as ``year=2008``. Labels
    that cannot be used as directory names are hashed, and the ``_labels`` table maps the hashes
    back. Without ``by``, a single file is written, which is empty if no word was ranked. Fails if
    ``path`` exists.
    """
    string_cols = [
        name for name in by if isinstance(ranked.schema[name].dataType, StringType)
    ]
    encoded = ranked.withColumns({name: _folder_label(name) for name in string_cols})
    num_partitions = get_shuffle_partitions(ranked.sparkSession) if by else 1
    sorted_df = encoded.repartition(num_partitions, *by).sortWithinPartitions(
        *by, "rank"
    )
    writer = format_report(sorted_df, by).write.option("maxRecordsPerFile", 0)
    writer.partitionBy(*by).text(path, lineSep="\n")
    rename_part_files(ranked.sparkSession, path, len(by), REPORT_NAME)
    if string_cols:
        labels = ranked.filter("rank = 1").select(
            explode(array(*string_cols)).alias("label")
        )
        digests = labels.withColumn("folder", _folder_label("label")).filter(
            "folder LIKE '~%'"
        )
        if not digests.isEmpty():
            digests.distinct().write.parquet(f"{path}/{LABELS_TABLE}")


def _folder_label(col: str) -> Column:
    """Build an ASCII partition value: URL-encoded, or hashed if that is empty or too long."""
    encoded = url_encode(col)
    is_valid_length = length(encoded).between(1, MAX_LABEL_LENGTH)
    return when(is_valid_length, encoded).otherwise(concat(lit("~"), sha2(col, 256)))
