"""Read text files as lines, from a folder or from a table with one file per row.

The same rules apply to both sources, regardless of file size. Files starting with ``_`` or ``.``
are incomplete uploads and are skipped. Only ``.gz`` files are decompressed, and they yield no lines
if any part is corrupt. Text is UTF-8 with an optional byte-order mark, and lines end at CRLF, LF
or CR. Rows are ``(file_id, file_name, line)``; a corrupt file produces a single rejected row.
"""

from __future__ import annotations

import gzip
import io
import re
import zlib
from collections.abc import Iterator, Sequence
from functools import partial

import pyarrow as pa
from py4j.protocol import Py4JJavaError
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    lit,
    regexp_replace,
    substring,
    when,
    xxhash64,
)

from wordtide.functions.text import decode_utf8, split_lines
from wordtide.paths import escape_glob
from wordtide.session import run_concurrently
from wordtide.sources.lines import REJECT_REASON_COLUMN, Input

UNREADABLE_FILES = "unreadable_files"

# File extensions that Spark's text source uses to select a compression codec.
CODEC_EXTENSION_PATTERN = r"(?i)\.(gz|gzip|bz2|deflate|lz4|lzo|snappy|zst|zstd)$"
# Error messages from the Hadoop and zlib decompressors that indicate corrupt data.
CORRUPTION_ERROR_PATTERN = re.compile(
    "Unexpected end of input stream|not a gzip file|gzip (stream|header|data|flag|size)"
    "|DataFormatException|incorrect (header|data|length) check|unknown (compression|header)"
    "|invalid (bit|block|code|distance|literal|stored)"
)

# Gzip files up to this size are held in memory compressed; larger files are streamed twice.
MAX_HELD_GZIP_BYTES = 1 << 28

# Decompressed text is emitted in chunks of about this many characters, regardless of file size.
PIECE_CHARACTERS = 1 << 22


def read_text_files(spark: SparkSession, paths: Sequence[str]) -> Input:
    """Read files, folders or globs. ``file_id`` is a hash of the file's full path.

    Plain files are split across tasks. Gzip is not splittable, so a large gzip file is validated in
    a separate job, then streamed by a single task, and its lines are rebalanced across partitions.
    """
    name = col("_metadata.file_name")
    size = col("_metadata.file_size")
    file_cols = xxhash64("_metadata.file_path").alias("file_id"), name.alias(
        "file_name"
    )

    def load(file_format: str, paths: Sequence[str]) -> DataFrame:
        return spark.read.load(list(paths), file_format, recursiveFileLookup=True)

    def to_rows(files: DataFrame, line: Column | None, reason: str | None) -> DataFrame:
        return files.select(
            *file_cols, lit(line).cast("string"), lit(reason).cast("string")
        )

    binary_df = load("binaryFile", paths)
    line = decode_utf8(col("value"))
    is_large = name.endswith(".gz") & (size > MAX_HELD_GZIP_BYTES)
    in_memory_df = binary_df.filter(name.rlike(CODEC_EXTENSION_PATTERN) & ~is_large)
    df = unpack_text_files(
        in_memory_df.select(*file_cols, col("content").alias("file_bytes"))
    ).rows
    df = df.union(
        to_rows(
            load("text", paths).filter(~name.rlike(CODEC_EXTENSION_PATTERN)), line, None
        )
    )

    large_paths = [
        escape_glob(row.path)
        for row in binary_df.filter(is_large).select("path").collect()
    ]
    checks = run_concurrently(
        spark, *(partial(_is_valid_gzip, spark, path) for path in large_paths)
    )
    if valid_paths := [
        path for path, is_valid in zip(large_paths, checks, strict=True) if is_valid
    ]:
        df = df.union(to_rows(load("text", valid_paths), line, None).hint("rebalance"))
    if corrupt_paths := sorted(set(large_paths) - set(valid_paths)):
        df = df.union(
            to_rows(load("binaryFile", corrupt_paths), None, UNREADABLE_FILES)
        )
    return Input(_exclude_hidden_files(df), (UNREADABLE_FILES,))


def unpack_text_files(files: DataFrame) -> Input:
    """Read the files in a ``(file_id, file_name, file_bytes)`` table."""
    visible_files = _exclude_hidden_files(files)
    is_gzip = col("file_name").endswith(".gz")
    plain_files = visible_files.filter(~is_gzip).select(
        "file_id",
        "file_name",
        regexp_replace(decode_utf8(col("file_bytes")), r"^\uFEFF", "").alias("text"),
    )
    lines = plain_files.unionByName(_inflate(visible_files.filter(is_gzip))).select(
        "file_id",
        "file_name",
        explode(coalesce(split_lines("text"), array("text"))).alias("line"),
    )
    reject_reason = when(col("line").isNull(), UNREADABLE_FILES)
    return Input(
        lines.withColumn(REJECT_REASON_COLUMN, reject_reason), (UNREADABLE_FILES,)
    )


def _exclude_hidden_files(df: DataFrame) -> DataFrame:
    return df.filter(~substring("file_name", 1, 1).isin("_", "."))


def _is_valid_gzip(spark: SparkSession, path: str) -> bool:
    """Validate a gzip file with a full read. Errors other than corruption (e.g. outages) propagate."""
    try:
        spark.read.option("ignoreCorruptFiles", False).text(path).count()
    except Py4JJavaError as error:
        if CORRUPTION_ERROR_PATTERN.search(str(error)):
            return False
        raise
    return True


def _inflate(files: DataFrame) -> DataFrame:
    """Decompress gzip files into chunks of whole lines; a corrupt file yields one null ``text``.

    Spark has no built-in function to decompress a column. The helpers are nested so that they are
    serialized with the job and shipped to the executors.
    """
    chunk_size = PIECE_CHARACTERS

    def read_chunks(compressed: bytes) -> Iterator[str | None]:
        with gzip.open(
            io.BytesIO(compressed), "rt", encoding="utf-8", errors="replace"
        ) as reader:
            try:
                first, second = (
                    reader.read(chunk_size) + reader.readline() for _ in range(2)
                )
                # A single-chunk file is already fully read. Validate longer ones in a separate pass.
                if second:
                    with gzip.open(io.BytesIO(compressed)) as validation_stream:
                        validation_stream.seek(0, io.SEEK_END)
            except (OSError, EOFError, zlib.error):
                yield None
                return
            yield first.removeprefix("\N{BYTE ORDER MARK}") + second
            while chunk := reader.read(chunk_size):
                yield chunk + reader.readline()

    def decompress_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        schema = pa.schema(
            {"file_id": pa.int64(), "file_name": pa.string(), "text": pa.string()}
        )
        rows, buffered_chars = [], 0
        for file in (file for batch in batches for file in batch.to_pylist()):
            for chunk in read_chunks(file.pop("file_bytes")):
                rows.append({**file, "text": chunk})
                buffered_chars += len(chunk or " ")
                if buffered_chars >= chunk_size:
                    yield pa.RecordBatch.from_pylist(rows, schema)
                    rows, buffered_chars = [], 0
        yield pa.RecordBatch.from_pylist(rows, schema)

    return files.select("file_id", "file_name", "file_bytes").mapInArrow(
        decompress_batches, "file_id BIGINT, file_name STRING, text STRING"
    )
