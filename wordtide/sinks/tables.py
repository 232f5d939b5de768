"""Parquet table writers. Each returns the stored data to avoid recomputation."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import partial

from pyspark.sql import DataFrame

from wordtide.paths import exists, move, publishing
from wordtide.session import run_concurrently


def write_table(
    df: DataFrame, path: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Publish ``df`` as a new table. Fails if ``path`` exists."""
    with publishing(df.sparkSession, path) as staging_dir:
        df.write.partitionBy(*partition_by).parquet(staging_dir)
    return _read_back(df, path)


def write_tables(
    tables: Mapping[str, DataFrame], base_dir: str
) -> dict[str, DataFrame]:
    """Atomically publish a new directory containing one table per name."""
    spark = next(iter(tables.values())).sparkSession
    with publishing(spark, base_dir) as staging_dir:
        writes = [
            partial(df.write.parquet, f"{staging_dir}/{name}")
            for name, df in tables.items()
        ]
        run_concurrently(spark, *writes)
    return {name: _read_back(df, f"{base_dir}/{name}") for name, df in tables.items()}


def write_routed_tables(
    df: DataFrame, route_col: str, table_names: Sequence[str], base_dir: str
) -> dict[str, DataFrame]:
    """Like `write_tables`, but in one pass: ``route_col`` holds each row's target table name."""
    spark = df.sparkSession
    payload = df.drop(route_col)
    with publishing(spark, base_dir) as staging_dir:
        df.write.partitionBy(route_col).parquet(staging_dir)
        for name in table_names:
            if exists(spark, f"{staging_dir}/{route_col}={name}"):
                move(
                    spark, f"{staging_dir}/{route_col}={name}", f"{staging_dir}/{name}"
                )
            else:
                payload.limit(0).write.parquet(f"{staging_dir}/{name}")
    return {name: _read_back(payload, f"{base_dir}/{name}") for name in table_names}


def _read_back(df: DataFrame, path: str) -> DataFrame:
    return df.sparkSession.read.schema(df.schema).parquet(path).select(*df.columns)
