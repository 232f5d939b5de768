"""File system utilities that work on any Hadoop-compatible file system."""

from __future__ import annotations

import json
import re
import uuid
from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from typing import Any

from pyspark.sql import SparkSession


def _resolve_hadoop_path(spark: SparkSession, path: str) -> tuple[Any, Any]:
    """Return the Hadoop ``FileSystem`` and ``Path`` objects for ``path``."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists at ``path``."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.exists(hadoop_path)


def file_size(spark: SparkSession, path: str) -> int | None:
    """Return the file size in bytes, or None if ``path`` is a folder or does not exist."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.getFileStatus(hadoop_path).getLen() if fs.isFile(hadoop_path) else None


def child_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted entry names in ``folder``, or an empty list if it does not exist."""
    fs, hadoop_path = _resolve_hadoop_path(spark, folder)
    if not fs.exists(hadoop_path):
        return []
    return sorted(status.getPath().getName() for status in fs.listStatus(hadoop_path))


def write_json(spark: SparkSession, path: str, values: Mapping[str, Any]) -> None:
    """Write a small mapping to a new JSON file."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    stream = fs.create(hadoop_path, False)
    try:
        stream.write((json.dumps(values, indent=2) + "\n").encode())
    finally:
        stream.close()


def read_json(spark: SparkSession, path: str) -> dict[str, Any] | None:
    """Read a file written by `write_json`, or return None if it does not exist."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    if not fs.exists(hadoop_path):
        return None
    stream = fs.open(hadoop_path)
    try:
        return json.loads(bytes(stream.readAllBytes()))
    finally:
        stream.close()


def escape_glob(path: str) -> str:
    """Escape glob metacharacters so that ``path`` is matched literally."""
    return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", path)


def make_folder(spark: SparkSession, folder: str) -> None:
    """Create ``folder`` and its parents if they do not exist."""
    fs, hadoop_path = _resolve_hadoop_path(spark, folder)
    fs.mkdirs(hadoop_path)


def move(spark: SparkSession, source: str, target: str) -> None:
    """Rename a file or folder to ``target``, which must not already exist."""
    fs, target_path = _resolve_hadoop_path(spark, target)
    if fs.exists(target_path) or not fs.rename(
        _resolve_hadoop_path(spark, source)[1], target_path
    ):
        raise OSError(f"Could not move {source} to {target}")


def rename_part_files(spark: SparkSession, folder: str, depth: int, name: str) -> None:
    """Rename the single part file in each folder ``depth`` levels below ``folder`` to ``name``."""
    fs, pattern = _resolve_hadoop_path(
        spark, f"{escape_glob(folder)}/{'*/' * depth}part-*"
    )
    path_class = spark._jvm.org.apache.hadoop.fs.Path
    for status in fs.globStatus(pattern):
        part_path = status.getPath()
        if not fs.rename(part_path, path_class(part_path.getParent(), name)):
            raise OSError(f"Could not rename {part_path}")


def copy_over(spark: SparkSession, source: str, target: str) -> None:
    """Copy the small file ``source`` to ``target``, atomically replacing any existing file."""
    hadoop = spark._jvm.org.apache.hadoop.fs
    conf = spark._jsc.hadoopConfiguration()
    fs, target_path = _resolve_hadoop_path(spark, target)
    if fs.getScheme() == "file":
        # Use the raw file system: a checksum sidecar cannot be replaced atomically with the target.
        fs = hadoop.FileSystem.getLocal(conf).getRaw()
    temp_path = hadoop.Path(target_path.getParent(), f"_draft-{uuid.uuid4().hex}")
    hadoop.FileUtil.copy(
        *_resolve_hadoop_path(spark, source), fs, temp_path, False, conf
    )
    if not fs.rename(temp_path, target_path):
        # Unlike a local disk, a distributed file system needs an explicit overwrite option.
        options = spark.sparkContext._gateway.new_array(hadoop.Options.Rename, 1)
        options[0] = hadoop.Options.Rename.OVERWRITE
        hadoop.FileContext.getFileContext(fs.getUri(), conf).rename(
            temp_path, target_path, options
        )


@contextmanager
def publishing(spark: SparkSession, target: str) -> Iterator[str]:
    """Yield a unique, hidden staging path and rename it to ``target`` if the block succeeds.

    Raises ``FileExistsError`` on entry if ``target`` exists. If the block fails, the staged
    output is deleted and ``target`` is not created.
    """
    fs, target_path = _resolve_hadoop_path(spark, target)
    if fs.exists(target_path):
        raise FileExistsError(f"The output folder {target} already exists")
    parent = fs.makeQualified(target_path).getParent().toString()
    staging_dir = f"{parent.rstrip('/')}/_draft-{uuid.uuid4().hex}"
    _, staging_path = _resolve_hadoop_path(spark, staging_dir)
    try:
        yield staging_dir
        move(spark, staging_dir, target)
    except BaseException:
        fs.delete(staging_path, True)
        raise


@contextmanager
def intermediate_folder(
    spark: SparkSession, parent: str, prefix: str, run: uuid.UUID | None = None
) -> Iterator[str]:
    """Yield a run-specific path under ``parent`` and delete it if the block succeeds.

    The folder is retained on failure. A resumable run passes its ID as ``run`` to get the same
    path on every attempt.
    """
    folder = f"{parent}/{prefix}{(run or uuid.uuid4()).hex}"
    yield folder
    fs, hadoop_path = _resolve_hadoop_path(spark, folder)
    fs.delete(hadoop_path, True)
