"""Iterative algorithms on word graphs. Each undirected edge is a ``(word, partner)`` row.

Each algorithm runs to convergence with no iteration limit and checkpoints its state to shared
storage, so losing an executor costs at most the iterations since the last checkpoint.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    count,
    explode,
    greatest,
    inline,
    least,
    lit,
    pmod,
    row_number,
    sequence,
    struct,
    when,
    xxhash64,
)

from wordtide.operators.joins import Lookup, broadcast_if_small
from wordtide.session import checkpoint, scratch_tables

# A high-degree vertex's edges are salted into buckets of about this size to avoid join skew.
LINKS_PER_PIECE = 100_000


def symmetrize_edges(edges: DataFrame) -> DataFrame:
    """Emit each edge in both directions, in a single pass."""
    reversed_edge = struct(col("partner").alias("word"), col("word").alias("partner"))
    other_cols = [name for name in edges.columns if name not in ("word", "partner")]
    return edges.select(
        inline(array(struct("word", "partner"), reversed_edge)), *other_cols
    )


def connected_components(input_edges: DataFrame) -> DataFrame:
    """Return ``(word, component)`` for each vertex, labelling components by their smallest word.

    Alternates the large-star and small-star steps of Kiveris et al. (2014). These shorten paths
    geometrically and need only each word's minimum neighbour, never its full adjacency list.
    """
    edge_cols = ["word", "partner"]
    with scratch_tables(input_edges.sparkSession) as save:
        edges = save(
            input_edges.select(greatest(*edge_cols), least(*edge_cols)).toDF(*edge_cols)
        )
        while True:
            vertices = _min_neighbours(symmetrize_edges(edges))
            # Converged once every component is a star: words with a smaller neighbour are leaves.
            if vertices.table.filter("lowest < word AND degree > 1").isEmpty():
                return vertices.table.select("word", col("lowest").alias("component"))
            large_stars = vertices.renamed({"word": "partner"}, ["partner"]).join(edges)
            edges = save(
                _small_star_step(large_stars.select("word", "lowest").toDF(*edge_cols))
            )


def _min_neighbours(edges: DataFrame) -> Lookup:
    """Return each word's ``degree`` and ``lowest``, the minimum of it and its out-neighbours."""
    min_neighbour = least(F.min("partner"), "word").alias("lowest")
    vertices = edges.groupBy("word").agg(min_neighbour, count("*").alias("degree"))
    return Lookup.of(vertices, ["word"], "degree")


def _small_star_step(edges: DataFrame) -> DataFrame:
    """Connect each word and its smaller neighbours to the minimum among them."""
    source = when(col("partner") == col("lowest"), col("word")).otherwise(
        col("partner")
    )
    new_edges = _min_neighbours(edges).join(edges).select(source, "lowest")
    return new_edges.toDF("word", "partner").distinct()


def find_nearest_seeds(
    input_edges: DataFrame, seeds: DataFrame, group: str
) -> DataFrame:
    """Run a multi-source breadth-first search from the ``(group, word)`` seeds of all groups.

    Returns ``(group, word, hops, seed_word)`` for every reachable word, breaking distance ties by
    the smallest seed word. The frontier's neighbours can only be in the previous, current or next
    level, so each iteration checks the last two levels instead of the full visited set.
    """
    edges = checkpoint(symmetrize_edges(input_edges.select("word", "partner")))
    salt_counts = edges.groupBy("word").agg(
        ceil(count("*") / LINKS_PER_PIECE).alias("pieces")
    )
    hubs = Lookup.of(salt_counts.filter("pieces > 1"), ["word"], "pieces")
    n_salts = coalesce("pieces", lit(1))
    edges = hubs.join(edges, "left").withColumn(
        "piece", pmod(xxhash64("partner"), n_salts)
    )
    all_salts = explode(sequence(lit(0), n_salts - 1))
    # Use integer seed ids, because min() on strings forces Spark into a sort-based aggregation.
    seed_id = row_number().over(Window.partitionBy(group).orderBy("word"))
    levels = [
        checkpoint(
            seeds.select(group, "word", lit(0).alias("hops"), seed_id.alias("seed"))
        )
    ]
    while not levels[-1].isEmpty():
        frontier = hubs.join(levels[-1], "left").withColumn("piece", all_salts)
        neighbours = edges.join(broadcast_if_small(frontier), ["word", "piece"]).select(
            group, "partner", col("hops") + 1, "seed"
        )
        nearest = (
            reduce(DataFrame.union, [*levels[-2:], neighbours])
            .groupBy(group, "word")
            .agg(F.min("hops").alias("hops"), F.min("seed").alias("seed"))
        )
        levels.append(checkpoint(nearest.filter(col("hops") == len(levels))))
    seed_words = levels[0].select(group, "seed", col("word").alias("seed_word"))
    visited = reduce(DataFrame.union, levels).join(seed_words, [group, "seed"])
    return visited.select(group, "word", "hops", "seed_word")


def find_roots(parent_edges: DataFrame) -> DataFrame:
    """Add ``root_word`` and ``hops`` to the ``(word, parent_word)`` rows of a forest.

    Uses pointer jumping: each iteration moves to the ancestor's ancestor, doubling the distance.
    """
    paths = checkpoint(
        parent_edges.withColumns({"root_word": col("parent_word"), "hops": lit(1)})
    )
    max_hops = 1
    while not paths.filter(col("hops") == max_hops).isEmpty():
        jumps = paths.select("word", "root_word", "hops").toDF(
            "root_word", "further", "more_hops"
        )
        roots = paths.groupBy("root_word").agg(count("*").alias("descendants"))
        ancestors = Lookup.of(
            roots.join(jumps, "root_word", "left"), ["root_word"], "descendants"
        )
        extended_paths = ancestors.join(paths).withColumns(
            {
                "root_word": coalesce("further", "root_word"),
                "hops": col("hops") + coalesce("more_hops", lit(0)),
            }
        )
        paths = checkpoint(extended_paths.select(*paths.columns))
        max_hops = 2 * max_hops
    return paths
