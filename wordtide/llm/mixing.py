"""Mix sources to target weights by sampling blocks with a fixed word count.

Each source's documents are concatenated in seeded order, repeated up to the repeat limit, and the
resulting stream is split into blocks. The Sainte-Lague method apportions blocks among the sources
shard by shard, so that every shard and every prefix of the shards is close to the target mix. A
seeded permutation then selects the blocks that fill each quota.

A document's offset in its stream is a running sum. It is computed within hash buckets of a source
(the ``lane`` column), so a dominant source is spread across all tasks. Buckets skewed by duplicate
rows are split further. Only one row per source is collected for planning.
"""

from __future__ import annotations

import math
import random
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from itertools import count
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_compact,
    array_repeat,
    broadcast,
    call_function,
    col,
    element_at,
    explode,
    expr,
    flatten,
    greatest,
    least,
    lit,
    regexp_count,
    sequence,
    shiftright,
    struct,
    transform,
    when,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from wordtide.functions.numbers import coalesce_to_zero
from wordtide.llm.apportionment import allocate_capped_shares, sainte_lague
from wordtide.llm.crowds import skew_threshold, number_skewed_rows
from wordtide.session import checkpoint, get_shuffle_partitions

# A plan has one quota per source and shard. Plans that would exceed this limit are rejected.
MAX_QUOTAS = 4_000_000

SourceName = str | None
Weights = Mapping[SourceName, float] | Callable[[Sequence[SourceName]], Sequence[float]]

PLAN_SCHEMA = (
    "source string, source_no int, source_size long, target double, block_size long, drawn long,"
    " quota_ends array<long>, stride long, shift long"
)


class SourcePlan(NamedTuple):
    """The sampling plan for one source."""

    source: SourceName
    source_no: int
    source_size: int
    target: float
    block_size: int
    # Total words in the sampled blocks. Only the last block of an exhausted source can be partial.
    drawn: int
    # Shard s gets the slots in [quota_ends[s - 1], quota_ends[s]).
    quota_ends: list[int]
    # Block b maps to slot (b * stride + shift) modulo the number of blocks.
    stride: int
    shift: int


@dataclass(frozen=True)
class Mix:
    """Configuration for mixing sources.

    ``weights`` is either a mapping from source to weight (missing sources default to 0) or a
    function of the source list, sorted by code point with null last. The total word budget is
    ``volume`` times the corpus size, with each source capped at ``max_repeats`` times its own size.
    """

    weights: Weights
    volume: float = 1.0
    max_repeats: int = 3
    n_shards: int = 24
    max_block_size: int = 2048
    seed: int = 0

    def __post_init__(self) -> None:
        if (
            self.volume < 0
            or min(self.max_repeats, self.n_shards, self.max_block_size) < 1
        ):
            raise ValueError(
                "volume must not be negative, and the counts must be at least 1"
            )

    def plan(self, sizes: Mapping[SourceName, int], n_docs: int) -> list[SourcePlan]:
        """Compute each source's target and shard quotas from the source sizes.

        The block size is reduced from ``max_block_size`` if it exceeds 1% of the smallest target,
        but not below 1/16 of the average document size.
        """
        sources = sorted(sizes, key=lambda source: (source is None, source))
        word_limits = [self.max_repeats * sizes[source] for source in sources]
        total_words = sum(sizes.values())
        targets = allocate_capped_shares(
            self.volume * total_words, self._weights_of(sources), word_limits
        )
        min_target = int(min(filter(None, targets), default=0))
        preferred_block_size = max(
            min_target // 100, total_words // (16 * n_docs or 1), 1
        )
        block_size = min(preferred_block_size, self.max_block_size)

        # For a source that will be exhausted, count its final partial block as a full block.
        block_limits = [-(-limit // block_size) for limit in word_limits]
        block_targets = [
            block_limit if target == limit else target / block_size
            for target, limit, block_limit in zip(
                targets, word_limits, block_limits, strict=True
            )
        ]
        n_blocks = round(sum(block_targets))
        shard_ends = [
            n_blocks * (shard + 1) // self.n_shards for shard in range(self.n_shards)
        ]
        allocations = [
            sainte_lague(block_targets, shard_end, block_limits)
            for shard_end in shard_ends
        ]

        def build_source_plan(source_no: int, source: SourceName) -> SourcePlan:
            quota_ends = [allocation[source_no] for allocation in allocations]
            rng = random.Random(f"{self.seed} {source!r}")
            strides = count(rng.randrange(1, 1 << 20))
            stride = next(
                step for step in strides if math.gcd(step, quota_ends[-1] or 1) == 1
            )
            sampled_words = min(quota_ends[-1] * block_size, word_limits[source_no])
            size_fields = sizes[source], targets[source_no], block_size, sampled_words
            return SourcePlan(
                source,
                source_no,
                *size_fields,
                quota_ends,
                stride,
                rng.randrange(1 << 40),
            )

        return [
            build_source_plan(source_no, source)
            for source_no, source in enumerate(sources)
        ]

    def _weights_of(self, sources: list[SourceName]) -> list[float]:
        if callable(self.weights):
            weights = list(self.weights(sources))
        else:
            weights = [self.weights.get(source, 0) for source in sources]
        if len(weights) != len(sources) or not all(
            0 <= weight < math.inf for weight in weights
        ):
            raise ValueError("Each source needs one finite weight that is not negative")
        return weights


def select_blocks(docs: DataFrame, mix: Mix) -> DataFrame:
    """Return the spans sampled from each row of ``docs(doc_id, text, source)``.

    The output has ``doc_id``, ``source``, ``size`` in words, the source's ``source_size`` and
    ``target``, ``taken`` (words sampled, including repeats), and the sampled ``spans``, each as
    ``(shard, block, first_word, n_words)``. Each source's total is within about one block of its
    target.

    The result depends only on the rows and the seed. Words are split on ASCII whitespace. Null or
    empty text has size 0 and is never sampled; long text spans multiple blocks. Null is a valid
    source or ID. Duplicate rows are counted separately. Other columns are ignored, and empty input
    gives empty output.
    """
    selected = _select_documents(docs, struct("doc_id"), mix)
    return selected.select(
        "row.*", "source", "size", "source_size", "target", "taken", "spans"
    )


def mix_documents(docs: DataFrame, mix: Mix) -> DataFrame:
    """Return each row of ``docs`` unchanged, once for each time `select_blocks` samples it.

    A source's blocks are contiguous, so at most one document copy per source is partially sampled.
    That copy is included in full if at least half of it is sampled.
    """
    n_copies = expr("(2 * taken + size) div (2 * size)").cast("int")
    selected = _select_documents(docs, struct("*"), mix).where("size > 0")
    return selected.select("row", explode(array_repeat(lit(0), n_copies))).select(
        "row.*"
    )


def _select_documents(docs: DataFrame, row: Column, mix: Mix) -> DataFrame:
    """Plan the mix and return each document's ``row`` with its plan, ``spans`` and ``taken``."""
    spark = docs.sparkSession
    doc_hash = xxhash64(lit(mix.seed), "doc_id", "text")
    bucket_bits = (8 * get_shuffle_partitions(spark)).bit_length()
    bucketed_docs = docs.select(
        row.alias("row"),
        col("source").cast("string"),
        coalesce_to_zero(regexp_count("text", lit(r"[^\x20\x09-\x0D]+")))
        .cast("long")
        .alias("size"),
        doc_hash.alias("draw"),
    ).withColumn("lane", shiftright("draw", 64 - bucket_bits))
    bucket_stats = checkpoint(
        bucketed_docs.groupBy("source", "lane").agg(
            F.sum("size").alias("size"), F.count("*").alias("n")
        )
    )
    plan = broadcast(_build_plan_df(bucket_stats, mix))

    def encode_source(df: DataFrame) -> DataFrame:
        source_ids = plan.select(col("source").alias("name"), "source_no")
        return df.join(source_ids, col("source").eqNullSafe(col("name"))).drop(
            "name", "source"
        )

    def sum_preceding_sizes(partition_cols: list[str], order_col: str) -> Column:
        window = (
            Window.partitionBy(*partition_cols)
            .orderBy(order_col)
            .rowsBetween(Window.unboundedPreceding, 0)
        )
        return F.sum("size").over(window) - col("size")

    bucket_keys = ["source_no", "lane"]
    bucket_offsets = encode_source(bucket_stats).select(
        *bucket_keys,
        "n",
        sum_preceding_sizes(bucket_keys[:1], "lane").alias("lane_start"),
    )

    def add_offsets(df: DataFrame) -> DataFrame:
        return df.withColumn("start", sum_preceding_sizes(bucket_keys, "draw")).join(
            bucket_offsets, bucket_keys
        )

    keyed_docs = encode_source(bucketed_docs)
    n_docs, max_bucket_rows = bucket_stats.agg(
        coalesce_to_zero(F.sum("n")), coalesce_to_zero(F.max("n"))
    ).first()
    row_limit = skew_threshold(n_docs, 1 << bucket_bits)
    if max_bucket_rows <= row_limit:
        with_offsets = add_offsets(keyed_docs)
    else:
        skewed_buckets = broadcast(bucket_offsets.where(col("n") > row_limit))
        skewed_docs = number_skewed_rows(
            keyed_docs.join(skewed_buckets, bucket_keys),
            bucket_keys,
            ["draw"],
            {"end": "size"},
        )
        skewed_docs = skewed_docs.withColumn("start", col("end") - col("size")).drop(
            "rank", "end"
        )
        with_offsets = add_offsets(
            keyed_docs.join(skewed_buckets, bucket_keys, "left_anti")
        ).unionByName(skewed_docs)

    sampled_words = aggregate(
        "spans", lit(0).cast("long"), lambda acc, span: acc + span.n_words
    )
    return (
        with_offsets.join(plan, "source_no")
        .withColumn("spans", _spans(col("lane_start") + col("start"), mix.max_repeats))
        .withColumn("taken", sampled_words)
    )


def _build_plan_df(bucket_stats: DataFrame, mix: Mix) -> DataFrame:
    max_sources = MAX_QUOTAS // mix.n_shards
    totals = (
        bucket_stats.groupBy("source")
        .agg(F.sum("size"), F.sum("n"))
        .take(max_sources + 1)
    )
    if len(totals) > max_sources:
        raise ValueError(
            f"A mix of {mix.n_shards} shards can have at most {max_sources} sources"
        )
    plans = mix.plan(
        {source: size for source, size, _ in totals}, sum(n for *_, n in totals)
    )
    schema = to_arrow_schema(StructType.fromDDL(PLAN_SCHEMA))
    table = pa.Table.from_pylist([plan._asdict() for plan in plans], schema)
    return bucket_stats.sparkSession.createDataFrame(table)


def _spans(offset: Column, max_repeats: int) -> Column:
    """Return the overlaps of the document at ``offset`` with sampled blocks, across all repeats."""
    block_size = col("block_size")
    quota_ends = col("quota_ends")

    def build_repeat_spans(repeat: Column) -> Column:
        doc_start = offset + repeat * col("source_size")
        end = least(doc_start + col("size"), col("drawn"))

        def build_span(block: Column) -> Column:
            slot = (block * col("stride") + col("shift")) % element_at(quota_ends, -1)
            span_start = greatest(doc_start, block * block_size)
            return struct(
                F.size(F.filter(quota_ends, lambda quota_end: quota_end <= slot)).alias(
                    "shard"
                ),
                block.alias("block"),
                (span_start - doc_start).alias("first_word"),
                (least(end, (block + 1) * block_size) - span_start).alias("n_words"),
            )

        blocks = sequence(
            *(call_function("div", pos, block_size) for pos in (doc_start, end - 1))
        )
        return when(doc_start < end, transform(blocks, build_span))

    repeats = sequence(lit(0), lit(max_repeats - 1))
    return flatten(array_compact(transform(repeats, build_repeat_spans)))
