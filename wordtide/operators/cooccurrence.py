"""Exact line-level word co-occurrence counts.

Words are partitioned into a few blocks, and each pair is counted in the tile for its two blocks.
Only pairs that satisfy the caller's predicate are materialized as rows.

Short lines (headlines) have few words, so their pairs are generated, pre-aggregated and packed
before the shuffle. Pairs whose word frequencies differ too much to qualify are pruned first.

Long lines (pasted articles) have millions of pairs, so each tile instead receives the line's words
in its blocks, which shuffles each word once per block. Within a tile, long lines add to the counts
of short-line pairs, and introduce new pairs only among words that occur in enough long lines to
qualify on those alone (prefix filtering). Lines are never truncated.

Word sets are deduplicated first, so a line duplicated under a million ids is processed once.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_size,
    col,
    collect_list,
    count,
    count_if,
    desc,
    explode,
    expr,
    get,
    greatest,
    inline,
    least,
    lit,
    pmod,
    posexplode,
    rank,
    sequence,
    shiftright,
    sort_array,
    struct,
    transform,
    when,
)

from wordtide.functions.numbers import coalesce_to_zero, sum_where
from wordtide.operators.joins import Lookup
from wordtide.operators.long_lines import (
    PAIR_COLUMNS,
    PairPredicate,
    count_tile,
    short_line_pairs,
)
from wordtide.operators.pair_tiles import PACKED_PAIRS_SCHEMA, assign_word_ids
from wordtide.operators.ranking import top_k
from wordtide.operators.tokens import deduplicate_lines, with_filtered_words
from wordtide.operators.word_set import WordSet
from wordtide.session import checkpoint, choose_task_count

# Lines with more distinct words than this are processed as long lines.
MAX_SHORT_WORDS = 64
# Approximate per-tile limit on each of: long-line words, long lines and pairs.
TILE_LOAD = 2_000_000
MIN_TASK_LOAD = 20_000

PAIR_KEYS = PAIR_COLUMNS[:-1]


def word_sets(lines: DataFrame, stop: WordSet) -> DataFrame:
    """Return distinct filtered word sets ``(set_id, words, copies)``, one copy per ``line_id``."""
    filtered_lines = with_filtered_words(deduplicate_lines(lines), stop)
    sets = filtered_lines.groupBy(
        sort_array(array_distinct("words")).alias("words")
    ).agg(F.min("line_id").alias("set_id"), count("*").alias("copies"))
    return checkpoint(sets).filter(array_size("words") > 0)


class Cooccurrence:
    """Co-occurrence counts for the words in `word_sets` that occur in at least ``min_lines`` lines.

    Results hold the words in ``word``, ``partner`` and ``third``. ``word_lines`` and its equivalents
    count the lines containing each word, and ``shared_lines`` counts those containing all of them.
    """

    def __init__(self, sets: DataFrame, min_lines: int) -> None:
        members = sets.withColumn(
            "is_long", array_size("words") > MAX_SHORT_WORDS
        ).select("set_id", "copies", "is_long", explode("words").alias("word"))
        word_stats = members.groupBy("word").agg(
            F.sum("copies").alias("lines"),
            sum_where(col("is_long"), "copies").alias("long_lines"),
            count("*").alias("load"),
        )
        frequent_words = word_stats.filter(col("lines") >= min_lines)
        self._words, self._lines = assign_word_ids(
            frequent_words, ["lines", "long_lines"], "load"
        )
        ids_by_frequency = sort_array(collect_list("id"))
        by_set = self._words.join(members).groupBy("set_id", "copies", "is_long")
        self._sets = checkpoint(by_set.agg(ids_by_frequency.alias("members")))

    def pairs(self, predicate: PairPredicate) -> DataFrame:
        """Return one row per pair that satisfies ``predicate``, with the rarer word first."""
        return self._named(self._count_pairs(predicate), "word", "partner")

    def best_partners(self, k: int, min_shared: int) -> DataFrame:
        """Return each word's top ``k`` partners by Jaccard similarity.

        Only pairs that co-occur in at least ``min_shared`` lines are considered.
        """
        shared = col("shared_lines")
        id_cols = ["word_id", "partner_id"]
        swapped = struct(
            col(id_cols[1]).alias(id_cols[0]), col(id_cols[0]).alias(id_cols[1])
        )
        rank_window = Window.partitionBy("word_id").orderBy(desc("jaccard"))
        # Ties are broken alphabetically, so keep those at rank k until ids are resolved to words.
        candidates = (
            self._count_pairs(lambda shared, *_: shared >= min_shared, best=k)
            .withColumn(
                "jaccard", shared / (col("word_lines") + col("partner_lines") - shared)
            )
            .select("shared_lines", "jaccard", inline(array(struct(*id_cols), swapped)))
            .withColumn("place", rank().over(rank_window))
            .filter(col("place") <= k)
        )
        word_pairs = self._named(candidates, "word", "partner")
        return top_k(word_pairs, k, ["word"], ["place", "partner"])

    def triples(self, pairs: DataFrame, min_shared: int) -> DataFrame:
        """Return one row per triple that occurs in at least ``min_shared`` lines.

        ``pairs`` must contain every pair that meets the same threshold. Each triple is counted
        under its rarest word, using only that word's partners from ``pairs`` in the same line.
        There are few of those, because they must all be more frequent than that word.
        """
        id_cols = ["word_id", "partner_id"]
        frequent_pairs = Lookup.of(
            pairs.select(*id_cols, "shared_lines"), id_cols, "shared_lines"
        )
        set_pairs = _explode_pairs(self._sets, *id_cols)
        partners = (
            frequent_pairs.join(set_pairs)
            .groupBy("set_id", "copies", "word_id")
            .agg(sort_array(collect_list("partner_id")).alias("members"))
        )
        triples = (
            _explode_pairs(partners, "partner_id", "third_id")
            .groupBy(*id_cols, "third_id")
            .agg(F.sum("copies").alias("shared_lines"))
            .filter(col("shared_lines") >= min_shared)
        )
        return self._named(triples, "word", "partner", "third")

    def _count_pairs(
        self, predicate: PairPredicate, best: int | None = None
    ) -> DataFrame:
        """Aggregate pair counts from short and long lines, one tile at a time.

        When there are very many long lines they are also partitioned into slices, since a single
        word may occur in all of them.
        """
        spark = self._sets.sparkSession
        line_counts = self._lines
        is_long = col("is_long")
        size = F.size("members").cast("long")
        n_long_sets, n_members, n_pairs = self._sets.agg(
            count_if(is_long),
            sum_where(is_long, size),
            sum_where(~is_long, shiftright(size * (size - 1), 1)),
        ).first()
        slices = n_long_sets // TILE_LOAD + 1
        tiles = max(
            n_pairs // TILE_LOAD + 1,
            choose_task_count(spark, n_pairs + n_members, MIN_TASK_LOAD),
        )
        blocks = max(math.isqrt(2 * tiles), 2 * n_members // (slices * TILE_LOAD) + 1)

        def generate_pairs(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            return short_line_pairs(batches, line_counts, blocks, predicate)

        def aggregate_tile(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            tile = pa.Table.from_batches(list(batches))
            return count_tile(
                tile, line_counts, blocks, predicate, best, is_whole=slices == 1
            )

        packed_pairs = (
            self._sets.filter(~is_long)
            .select("members", "copies")
            .mapInArrow(generate_pairs, PACKED_PAIRS_SCHEMA)
            .withColumn("slice", explode(sequence(lit(0), lit(slices - 1))))
        )
        pair_counts = (
            _replicate_to_tiles(self._sets.filter(is_long), blocks, slices)
            .unionByName(packed_pairs, allowMissingColumns=True)
            .withColumn("task", _tile_partition_index(blocks, slices).cast("int"))
            .repartitionById(math.ceil(blocks**2 / 2) * slices, "task")
            .groupBy("task", "low", "high", "slice")
            .applyInArrow(
                aggregate_tile, ", ".join(f"{name} BIGINT" for name in PAIR_COLUMNS)
            )
        )
        if slices == 1:
            return pair_counts
        totals = pair_counts.groupBy(*PAIR_KEYS).agg(
            F.sum("shared_lines").alias("shared_lines")
        )
        return totals.filter(
            predicate(*map(col, ["shared_lines", "word_lines", "partner_lines"]))
        )

    def _named(self, df: DataFrame, *roles: str) -> DataFrame:
        """Look up the word and its line count for each role's id column."""
        df = checkpoint(df.drop("word_lines", "partner_lines"))
        for role in roles:
            renames = {"id": f"{role}_id", "word": role, "lines": f"{role}_lines"}
            df = (
                self._words.renamed(renames, [f"{role}_id"])
                .join(df)
                .drop("load", "long_lines")
            )
        return df


def _replicate_to_tiles(long_sets: DataFrame, blocks: int, slices: int) -> DataFrame:
    """Split each long line's ``members`` by block and replicate them to the tiles needing them."""

    def get_block(word_id: Column) -> Column:
        return (word_id % blocks).cast("int")

    block = col("block")
    return (
        long_sets.withColumn("blocks", array_distinct(transform("members", get_block)))
        .withColumn("block", explode("blocks"))
        .withColumn(
            "members", F.filter("members", lambda word_id: get_block(word_id) == block)
        )
        .withColumn("other", explode("blocks"))
        .withColumns({"low": least(block, "other"), "high": greatest(block, "other")})
        .withColumn("slice", pmod(F.hash("set_id"), lit(slices)))
        .select("low", "high", "slice", "set_id", "copies", "members")
    )


def _tile_partition_index(blocks: int, slices: int) -> Column:
    """Return a tile's partition index; hash partitioning would be skewed with so few tiles.

    Diagonal (single-block) tiles have half as many pairs as the others, so two share a partition.
    """
    off_diagonal = expr("bigint(high) * (high - 1) div 2 + low")
    diagonal = expr("low div 2") + math.comb(blocks, 2)
    return when(col("low") < col("high"), off_diagonal).otherwise(
        diagonal
    ) * slices + col("slice")


def _explode_pairs(df: DataFrame, first_col: str, second_col: str) -> DataFrame:
    """Explode ``members`` into pairs of an element (``first_col``) and each later one."""
    last_index = F.size("members") - 1
    return (
        df.select("*", posexplode("members").alias("place", first_col))
        .filter(col("place") < last_index)
        .withColumn("place", explode(sequence(col("place") + 1, last_index)))
        .withColumn(second_col, get("members", "place"))
        .drop("members", "place")
    )
