"""Load text folders and stop-list files as tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from wordtide.session import new_temp_path
from wordtide.sinks.tables import write_routed_tables
from wordtide.sources.inputs import read_lines, read_stop_entries
from wordtide.sources.lines import REJECT_REASON_COLUMN
from wordtide.sources.stop_files import union_stop_words
from wordtide.sources.tables import get_table_path


def load_text_folder(spark: SparkSession, source: str, output: str) -> DataFrame:
    """Load a file, folder or glob into the ``lines`` table and return that table.

    Files that cannot be decompressed are recorded in the sibling ``unreadable_files`` table.
    """
    text_input = read_lines(spark, source)
    df = text_input.rows.fillna("lines", [REJECT_REASON_COLUMN])
    return write_routed_tables(
        df, REJECT_REASON_COLUMN, ["lines", *text_input.reasons], output
    )["lines"]


def read_text_folder(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Ingest the input folder into a table of lines so downstream jobs need not reread the files.

    Returns ``(file_id, line)``.
    """
    output = output or new_temp_path(spark, "read_text_folder")
    lines = load_text_folder(spark, get_table_path(data_dir, "text_files"), output)
    return lines.select("file_id", "line")


def load_stop_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge and deduplicate the stop-list entries, counting the files that contain each one.

    Returns ``(word, file_cnt)``.
    """
    return union_stop_words(
        read_stop_entries(spark, [get_table_path(data_dir, "stop_files")])
    )
