"""PageRank on an undirected, weighted graph of words."""

from __future__ import annotations

import math
import sys
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, coalesce, col, count, lit, pmod, xxhash64

from wordtide.operators.graph import symmetrize_edges
from wordtide.operators.joins import Lookup
from wordtide.operators.word_blocks import (
    Block,
    StepValues,
    WordBlocks,
    choose_block_count,
    build_edge_rows,
)
from wordtide.session import checkpoint

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Words with more neighbours than this have their edges salted across tasks to limit skew.
MAX_LINKS_PER_SLICE = 500_000
STEPS_PER_CHECKPOINT = 4


def page_rank(
    edges: DataFrame, damping: float = 0.85, tolerance: float = 1e-8
) -> DataFrame:
    """Return ``(word, neighbour_cnt, score)`` for distinct ``(word, partner, weight)`` edges.

    Iterates ``score = 1 - damping + damping * inflow`` until no score changes by more than the
    relative ``tolerance``. Scores average 1. Edges are partitioned into blocks once, so each
    iteration is a sparse matrix-vector product per block and shuffles only partial sums. Scores
    are checkpointed to shared storage every few iterations.
    """
    edges = checkpoint(edges.select("word", "partner", "weight"))
    degrees = (
        symmetrize_edges(edges).groupBy("word").agg(count("*").alias("neighbour_cnt"))
    )
    words = Lookup.of(degrees, ["word"], "neighbour_cnt")
    if not words.total_weight:
        return words.table.withColumn("score", lit(1.0))

    update = partial(_update_scores, damping=damping, tolerance=tolerance)
    with _build_edge_blocks(edges, words) as blocks:
        state = blocks.in_shards(
            _init_scores, blocks.in_blocks(_compute_weighted_degrees)
        )
        while True:
            for _ in range(STEPS_PER_CHECKPOINT):
                state = blocks.in_shards(
                    update, blocks.in_blocks(_compute_inflows, state)
                )
            state = checkpoint(state)
            if not blocks.totals(state).any():
                break
        scores = blocks.word_table(
            blocks.in_blocks(_compute_inflows, state),
            lambda inputs: StepValues(inputs.kept),
        )
        scores = checkpoint(scores.select("word", col("figures")[0].alias("score")))
    return words.table.join(scores, "word")


def _build_edge_blocks(edges: DataFrame, words: Lookup) -> WordBlocks:
    """Assign each edge to one block by hashing its first word, salting high-degree words."""
    n_blocks = choose_block_count(edges.sparkSession, words.total_weight)
    is_hub = col("neighbour_cnt") > MAX_LINKS_PER_SLICE
    hubs = Lookup.of(words.table.filter(is_hub), ["word"], "neighbour_cnt")
    n_slices = coalesce(ceil(col("neighbour_cnt") / MAX_LINKS_PER_SLICE), lit(1))
    block = pmod(xxhash64("word", pmod(F.hash("partner"), n_slices)), lit(n_blocks))

    def prepare(rows: pa.Table) -> pa.Table:
        return build_edge_rows(*(column.combine_chunks() for column in rows.columns))

    assigned = hubs.join(edges, "left").select(
        "word", "partner", "weight", block.alias("block")
    )
    return WordBlocks(assigned, n_blocks, prepare)


def _compute_weighted_degrees(block: Block, _: None) -> StepValues:
    return StepValues(block.sum_over_links(np.ones((1, block.n_words))))


def _compute_inflows(block: Block, per_weight: StepValues) -> StepValues:
    return StepValues(block.sum_over_links(per_weight.per_word))


def _init_scores(strengths: StepValues) -> StepValues:
    """Initialize scores to 1 and emit each word's score per unit of edge weight.

    The retained state holds each word's last two scores and its weighted degree.
    """
    ones = np.ones_like(strengths.per_word)
    return StepValues(
        ones / strengths.per_word, kept=np.vstack([ones, ones, strengths.per_word])
    )


def _update_scores(inflows: StepValues, damping: float, tolerance: float) -> StepValues:
    """Update scores with momentum, which is valid because an undirected graph has real eigenvalues.

    The new score is the standard update plus ``momentum`` times its difference from the score two
    iterations ago. At the default damping, this scales the error by 0.56 per iteration instead of
    0.85. The returned total is the number of scores that have not converged.
    """
    momentum = 2 / (1 + math.sqrt(1 - damping**2)) - 1
    prev_score, older_score, weighted_degree = inflows.kept
    score = (1 + momentum) * (
        1 - damping + damping * inflows.per_word
    ) - momentum * older_score
    n_unconverged = (np.abs(score - prev_score) > tolerance * np.abs(score)).sum(axis=1)
    return StepValues(
        score / weighted_degree,
        n_unconverged,
        np.vstack([score, prev_score, weighted_degree]),
    )
