"""Build training shards: language filtering, deduplication, decontamination, mixing and sharding.

Every stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the input table directory. All
stages except the last preserve the columns of ``docs``, including extra columns of any name. Texts
are never truncated, and empty input produces empty output.
"""

from __future__ import annotations

from argparse import ArgumentParser
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from wordtide.llm import (
    Mix,
    SlotMaps,
    drop_contaminated,
    drop_near_duplicates,
    keep_languages,
    mix_documents,
    shard_documents,
    train_language_model,
)
from wordtide.llm.queries import N_SHARDS, cycling_weights, read_input
from wordtide.paths import publishing
from wordtide.session import build_session, new_temp_path, scratch_tables


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Train a language classifier on the labelled documents and drop low-confidence rows.

    Texts that are null, empty or have no letters are dropped. The filter depends only on the text,
    so nulls in other columns have no effect and duplicate rows get the same result. If no document
    has a language label, all texts containing letters are kept.
    """
    return keep_languages(docs, train_language_model(docs))


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove exact and near duplicates, keeping the document with the smallest id in each group.

    Rows with no words or a null id belong to no group and are kept. Rows that share an id are
    deduplicated to one row.
    """
    return drop_near_duplicates(docs)


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain an item from the ``benchmark`` table.

    Null and empty texts never match and are kept. The filter depends only on the text, so nulls in
    other columns have no effect and duplicate rows get the same result.
    """
    return drop_contaminated(docs, read_input(spark, sf_dir, "benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample or upsample each source to its target share; upsampled copies keep their id.

    Null and empty texts contribute no words and are dropped. Null is a valid source and a valid id.
    Duplicate rows count separately, and block allocation ties go to the first source in code point
    order.
    """
    return mix_documents(docs, Mix(cycling_weights, n_shards=N_SHARDS))


def assign_shards(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign each row a shard and a position within it, balancing the shards by size in bytes.

    Every row gets its own position, including duplicates and rows with nulls. Existing
    ``virtual_slot``, ``shard``, ``position`` and ``map_version`` columns are overwritten.
    """
    return shard_documents(
        docs, SlotMaps(spark, new_temp_path(spark, "slot-maps")), N_SHARDS
    )


STAGES = [
    ("language", keep_known_languages),
    ("near_duplicates", keep_one_of_each_group),
    ("decontamination", drop_benchmark_leaks),
    ("mixing", mix_sources),
    ("sharding", assign_shards),
]


def run(spark: SparkSession, sf_dir: str, output: str | None = None) -> DataFrame:
    """Run the stages on ``documents``, with each stage reading the previous one's Parquet output.

    Intermediate tables are stored in the session's shared directory, so losing an executor never
    recomputes an earlier stage. Each is nearly a full copy of the corpus, and they are deleted once
    the last stage is written to the new directory ``output``, which is published atomically.
    """
    output = output or new_temp_path(spark, "corpus")
    *earlier_stages, last_stage = (stage for _, stage in STAGES)
    docs = read_input(spark, sf_dir, "documents")
    with publishing(spark, output) as staging_path, scratch_tables(
        spark
    ) as materialize:
        for stage in earlier_stages:
            docs = materialize(stage(spark, docs, sf_dir))
        result = last_stage(spark, docs, sf_dir)
        result.write.parquet(staging_path)
    return spark.read.schema(result.schema).parquet(output)


def main(argv: Sequence[str] | None = None) -> None:
    """Run the pipeline as a standalone job via ``python`` or ``spark-submit``."""
    parser = ArgumentParser(description="Turn raw documents into training shards.")
    parser.add_argument(
        "data_dir", help="the folder of documents.parquet and benchmark.parquet"
    )
    parser.add_argument("output", help="the new folder to write")
    args = parser.parse_args(argv)
    result = run(build_session(), args.data_dir, args.output)
    print(f"Wrote {result.count()} rows to {args.output}")


if __name__ == "__main__":
    main()
