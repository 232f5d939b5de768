"""Exact Jaccard similarity self-join of documents on word shingles, using parity sketches.

1. Documents with identical shingle sets form an equivalence class, represented by its smallest id.
2. Each set is sketched per size band (see `parity`). A single packed shuffle, at eight bytes per
   block, prunes the sets that share too few blocks to have a match. This removes most sets.
3. The remaining sets join on their rarest blocks, as many as the pigeonhole principle requires
   (prefix filtering), so boilerplate generates no candidates. Pairs are not materialized: each
   block picks one of the sets containing it as its leader, and the sets that join on blocks with
   the same leader form that leader's candidate group, called a *circle*.
4. Candidates are verified in tiles of bounded size, first by Hamming distance and then by exact
   intersection. When only connected components are needed, each set is first compared with the
   leader it shares the most blocks with. Sets connected this way are not compared with each other,
   so the cost of a large cluster of near-duplicates stays linear.

No step uses sampling or truncation. Shingles are compared by 64-bit hashes; the probability that a
hash collision affects a given pair is about one in 10**12.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from fractions import Fraction
from itertools import batched, groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    count,
    desc,
    explode,
    expr,
    greatest,
    inline,
    least,
    lit,
    max_by,
    min_by,
    monotonically_increasing_id,
    pmod,
    sequence,
    shiftleft,
    struct,
    when,
    xxhash64,
)

from wordtide.functions.numbers import coalesce_to_zero
from wordtide.llm.arrays import RaggedArray, run_start_mask, mix64
from wordtide.llm.batches import limit_arrow_batch_size, pieces, text_bytes
from wordtide.llm.parity import BlockSketches, build_block_sketches, find_similar_pairs
from wordtide.llm.shingles import WHITESPACE_TRANSLATION, SHINGLE_WORDS, shingle_sets
from wordtide.operators.graph import connected_components
from wordtide.operators.joins import Lookup, broadcast_if_small
from wordtide.session import checkpoint, scratch_tables, get_shuffle_partitions

MIN_JACCARD = 0.75

# A posting stores part of a block in its high bits and the sketch's tag in its low bits. Buckets
# are small enough for those bits to distinguish most blocks; a collision only delays pruning a set.
TAG_BITS = 40
TAG_MASK = (1 << TAG_BITS) - 1
BUCKET_POSTINGS = 1 << 19
CHUNKS_PER_FLUSH = 16

# A tile holds one or two slices of a circle, each limited to roughly this many shingles or sets.
SLICE_SHINGLES = 1 << 19
SLICE_SETS = 128

SET_KEY = ["key", "second_key"]
TILE_KEY = ["leader", "tile"]
EDGE_COLUMNS = ["doc_id", "set_no", "partner", "partner_no"]


def jaccard_components(
    docs: DataFrame, threshold: float = MIN_JACCARD, width: int = SHINGLE_WORDS
) -> DataFrame:
    """Return ``(doc_id, n_shingles, component_id)`` for each row of ``docs(doc_id, text)``.

    Text is split on ASCII whitespace, and A-Z is lowercased. Two documents share an edge if their
    sets of ``width``-word shingles have a Jaccard similarity of at least ``threshold``.
    ``component_id`` is the smallest id in the document's connected component, including its own.

    A text with fewer than ``width`` words is a single shingle, and long texts are not truncated. A
    text that is null or has no words has no shingles and no edges. Rows with the same integer id
    are treated as one document with the union of their edges, and all of them are returned. Rows
    with a null id are excluded from matching and get a null component. Other columns are ignored,
    and empty input returns no rows.
    """
    with scratch_tables(docs.sparkSession) as save:
        join = _SketchJoin.of(docs, threshold, width, save)
        profiles = join.profiles()
        classes = join.classes(profiles)
        edges = join.links(classes, every_link=False).select("doc_id", "partner")
        edges = edges.union(_link_duplicate_ids(profiles, classes)).distinct()
        components = connected_components(edges.toDF("word", "partner")).toDF(
            "doc_id", "lowest"
        )
        class_components = (
            classes.join(components, "doc_id", "left")
            .filter("copies > 1 OR lowest IS NOT NULL")
            .select(*SET_KEY, "copies", coalesce("lowest", "doc_id").alias("lowest"))
        )
        labelled = Lookup.of(class_components, SET_KEY, "copies").join(profiles, "left")
        component = when(col("doc_id").isNotNull(), coalesce("lowest", "doc_id"))
        return checkpoint(
            labelled.select("doc_id", "n_shingles", component.alias("component_id"))
        )


def jaccard_links(
    docs: DataFrame, threshold: float = MIN_JACCARD, width: int = SHINGLE_WORDS
) -> tuple[DataFrame, DataFrame]:
    """Return the complete join as ``(doc_id, partner, jaccard)`` and ``(doc_id, representative)``.

    The first DataFrame has every edge between equivalence class representatives, smaller id first.
    The matching rules are those of `jaccard_components`, but here the output is quadratic in the
    size of a near-duplicate cluster. The second maps each row with an id and at least one word to
    its class representative.
    """
    with scratch_tables(docs.sparkSession) as save:
        join = _SketchJoin.of(docs, threshold, width, save)
        profiles = join.profiles()
        classes = join.classes(profiles)
        edges = join.links(classes, every_link=True).distinct()
        members = _build_representative_lookup(classes).join(
            profiles.filter("doc_id IS NOT NULL")
        )
        return checkpoint(edges), checkpoint(members.select("doc_id", "representative"))


def drop_near_duplicates(
    docs: DataFrame, threshold: float = MIN_JACCARD, width: int = SHINGLE_WORDS
) -> DataFrame:
    """Deduplicate ``docs``, keeping the document with the smallest id in each component.

    All columns are preserved. Documents with no words or a null id have no edges, so they are kept.
    Among rows with the same id, the one whose text sorts first is kept. See `jaccard_components`
    for the matching rules.
    """
    duplicates = checkpoint(
        jaccard_components(docs, threshold, width)
        .filter("doc_id IS NOT NULL")
        .groupBy("doc_id")
        .agg(
            count("*").alias("n_rows"),
            (F.min("component_id") < col("doc_id")).alias("goes"),
        )
        .filter("goes OR n_rows > 1")
    )

    def filter_by_ids(ids: DataFrame, how: str) -> DataFrame:
        ids = broadcast_if_small(ids.select("doc_id"))
        return docs.join(ids, docs["doc_id"] == ids["doc_id"], how)

    unique_docs = filter_by_ids(duplicates, "left_anti")
    repeated_ids = duplicates.filter("NOT goes")
    if repeated_ids.isEmpty():
        return unique_docs
    first_row = min_by(struct("*"), text_bytes()).alias("row")
    deduplicated = (
        filter_by_ids(repeated_ids, "left_semi").groupBy("doc_id").agg(first_row)
    )
    return unique_docs.union(deduplicated.select("row.*"))


@dataclass(frozen=True)
class _SketchJoin:
    """Stages of the similarity join. ``save`` writes an intermediate table to shared storage."""

    texts: DataFrame
    threshold: Fraction
    width: int
    save: Callable[[DataFrame], DataFrame]

    @classmethod
    def of(
        cls, docs: DataFrame, threshold: float, width: int, save: Callable
    ) -> _SketchJoin:
        if not 0.01 <= threshold <= 1 or width < 1:
            raise ValueError("threshold must be from 0.01 to 1, and width at least 1")
        texts = limit_arrow_batch_size(docs).select(
            col("doc_id").cast("long"), text_bytes()
        )
        return cls(texts, Fraction(threshold).limit_denominator(10_000), width, save)

    def profiles(self) -> DataFrame:
        """Compute each row's shingle count, 128-bit set key, and sketch tags and sizes."""
        threshold, width = self.threshold, self.width

        def profile_batches(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for ids, texts in pieces(batches):
                sets = shingle_sets(texts, WHITESPACE_TRANSLATION, width)
                sketches = build_block_sketches(sets, threshold)
                fields = [
                    _compute_tags(sets, sketches).view(np.int64),
                    sketches.blocks.sizes,
                ]
                columns = {
                    "doc_id": ids["doc_id"],
                    "n_shingles": sets.sizes,
                    "key": sets.sums(sets.values).view(np.int64),
                    "second_key": sets.sums(mix64(sets.values)).view(np.int64),
                    "sketches": pa.ListArray.from_arrays(
                        np.searchsorted(sketches.owner, np.arange(len(texts) + 1)),
                        pa.StructArray.from_arrays(
                            [*fields, sketches.spare], ["tag", "n_blocks", "spare"]
                        ),
                    ),
                }
                yield pa.record_batch(columns)

        profiles = self.texts.mapInArrow(
            profile_batches,
            "doc_id long, n_shingles long, key long, second_key long,"
            " sketches array<struct<tag: long, n_blocks: long, spare: long>>",
        )
        # Empty sets belong to no class. Key them by document id to avoid partition skew.
        key = when(col("n_shingles") > 0, col("key")).otherwise(xxhash64("doc_id"))
        return self.save(profiles.withColumn("key", key))

    def classes(self, profiles: DataFrame) -> DataFrame:
        """Return each distinct set's key, sketches, smallest ``doc_id`` and ``copies`` count."""
        by_set = profiles.filter("n_shingles > 0").groupBy(*SET_KEY, "sketches")
        classes = by_set.agg(
            F.min("doc_id").alias("doc_id"), count("*").alias("copies")
        )
        return self.save(classes.filter("doc_id IS NOT NULL"))

    def links(self, classes: DataFrame, every_link: bool) -> DataFrame:
        """Return all ``(doc_id, partner, jaccard)`` edges, or enough to span each component."""
        sets = self._candidate_sets(classes)
        leaders = self._leaders(sets)
        members = leaders.filter("joins").select("leader", "set_no", "n_shingles")
        if every_link:
            tiles = self._circle_tiles(members.withColumn("group", col("set_no")))
            edges = self._verified(tiles, sets, every_link)
        else:
            star_edges = self.save(
                self._verified(self._star_tiles(leaders), sets, every_link)
            )
            groups = star_edges.select("partner_no", "set_no").toDF("set_no", "group")
            members = members.join(groups, "set_no", "left")
            tiles = self._circle_tiles(
                members.withColumn("group", coalesce("group", "set_no"))
            )
            edges = star_edges.union(self._verified(tiles, sets, every_link))
        ids = ["doc_id", "partner"]
        ordered = edges.select(least(*ids), greatest(*ids), "jaccard").toDF(
            *ids, "jaccard"
        )
        return ordered.filter("doc_id < partner")

    def _shared_blocks(self, n_blocks: int) -> DataFrame:
        """Return ``(tag, n_shared)``, an upper bound on the blocks a sketch shares with others."""
        threshold, width = self.threshold, self.width
        n_partitions = get_shuffle_partitions(self.texts.sparkSession)
        n_buckets = max(4 * n_partitions, n_blocks // BUCKET_POSTINGS)

        def build_tagged_blocks(texts: list[bytes]) -> np.ndarray:
            sets = shingle_sets(texts, WHITESPACE_TRANSLATION, width)
            sketches = build_block_sketches(sets, threshold)
            tags = np.repeat(_compute_tags(sets, sketches), sketches.blocks.sizes)
            return np.stack([sketches.blocks.values, tags])

        def emit_postings(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for chunks in batched(pieces(batches), CHUNKS_PER_FLUSH):
                blocks, tags = np.hstack(
                    [build_tagged_blocks(texts) for _, texts in chunks]
                )
                yield _postings_by_bucket(blocks, tags, n_buckets)

        return (
            self.texts.select("text")
            .mapInArrow(
                emit_postings,
                "bucket int, postings binary, sharers binary, n_shared binary",
            )
            .repartitionById(n_partitions, "bucket")
            .groupBy("bucket")
            .applyInArrow(_count_shared_blocks, "tag long, n_shared long")
            .groupBy("tag")
            .agg(F.sum("n_shared").alias("n_shared"))
        )

    def _candidate_sets(self, classes: DataFrame) -> DataFrame:
        """Return ``(doc_id, text, oddness, set_no)`` for representatives that may have a match.

        ``oddness`` ranks them by their number of unshared blocks, so an original sorts before its
        near-duplicates. It corrects for every copy of a set having been counted. Tiles are assigned
        by ``set_no`` because any number of texts may have the same id.
        """
        sketches = classes.select("doc_id", "copies", inline("sketches"))
        (n_blocks,) = sketches.agg(coalesce_to_zero(F.sum("n_blocks"))).first()
        n_unshared = greatest(F.min(expr("n_blocks - n_shared div copies")), lit(0))
        candidates = self.save(
            sketches.join(self._shared_blocks(n_blocks), "tag")
            .filter("n_shared > spare")
            .groupBy("doc_id")
            .agg((shiftleft(n_unshared, 32) + F.hash("doc_id")).alias("oddness"))
        )
        sets = self.texts.join(broadcast_if_small(candidates), "doc_id").distinct()
        return self.save(sets.withColumn("set_no", monotonically_increasing_id()))

    def _leaders(self, sets: DataFrame) -> DataFrame:
        """Return ``(leader, set_no, n_shingles, n_blocks, joins)`` for each set's block leaders.

        This is the prefix filter. All sketches rank their blocks in the same order, and a set
        ``joins`` the circles of all its blocks except up to ``spare`` of the most frequent. Two
        similar sets therefore both retain the rarest block they share.
        """
        threshold, width = self.threshold, self.width

        def sketch_batches(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for rows, texts in pieces(batches):
                shingles = shingle_sets(texts, WHITESPACE_TRANSLATION, width)
                sketches = build_block_sketches(shingles, threshold)
                values, offsets = sketches.blocks
                columns = {
                    **{
                        name: rows[name].take(sketches.owner)
                        for name in rows.column_names
                    },
                    "n_shingles": shingles.sizes[sketches.owner],
                    "tag": _compute_tags(shingles, sketches).view(np.int64),
                    "spare": sketches.spare,
                    "blocks": pa.ListArray.from_arrays(offsets, values.view(np.int64)),
                }
                yield pa.record_batch(columns)

        schema = "set_no long, oddness long, n_shingles long, tag long, spare long"
        texts = sets.select("set_no", "oddness", "text")
        sketches = self.save(
            texts.mapInArrow(sketch_batches, f"{schema}, blocks array<long>")
        )
        blocks = sketches.withColumn("block", explode("blocks"))
        block_stats = blocks.groupBy("block").agg(
            count("*").alias("holders"), min_by("set_no", "oddness").alias("leader")
        )
        frequency_window = Window.partitionBy("set_no", "tag").orderBy(
            desc("holders"), "leader"
        )
        return self.save(
            Lookup.of(block_stats.filter("holders > 1"), ["block"], "holders")
            .join(blocks)
            .groupBy("set_no", "tag", "n_shingles", "spare", "holders", "leader")
            .count()
            .withColumn("joins", F.sum("count").over(frequency_window) > col("spare"))
            .groupBy("leader", "set_no")
            .agg(
                F.max("n_shingles").alias("n_shingles"),
                F.sum("count").alias("n_blocks"),
                F.max("joins").alias("joins"),
            )
        )

    def _star_tiles(self, leaders: DataFrame) -> DataFrame:
        """Build tiles that pair each set with the leader it shares the most blocks with."""
        nearest_leaders = leaders.groupBy("set_no").agg(
            F.max(struct("n_blocks", "leader")).leader.alias("leader"),
            F.max("n_shingles").alias("n_shingles"),
            F.max("joins").alias("joins"),
        )
        members = self.save(nearest_leaders.filter("joins AND set_no != leader"))
        star_sizes = members.groupBy("leader").agg(
            ceil(F.sum(_slice_load())).alias("n_slices")
        )
        large_stars = Lookup.of(
            star_sizes.filter("n_slices > 1"), ["leader"], "n_slices"
        )
        tiles = large_stars.join(members, "left").select(
            "leader",
            _slice_id(coalesce("n_slices", lit(1))).alias("tile"),
            explode(array("leader", "set_no")).alias("set_no"),
        )
        return tiles.distinct().selectExpr(
            "*", "set_no = leader AS is_probe", "set_no AS group"
        )

    def _circle_tiles(self, members: DataFrame) -> DataFrame:
        """Build tiles covering all pairs in a circle, except within its largest known ``group``.

        A small circle fits in one tile. In a large one, sets outside that group fill the first
        (outer) slices and the group fills the remaining (inner) slices. There is one tile for each
        pair of slices that includes an outer slice.
        """
        members = self.save(members)
        groups = members.groupBy("leader", "group").agg(
            F.sum(_slice_load()).alias("load")
        )
        circle_stats = groups.groupBy("leader").agg(
            max_by("group", "load").alias("largest"),
            F.sum("load").alias("load"),
            ceil(F.sum("load") - F.max("load")).alias("n_outer"),
            when(F.sum("load") > 1, ceil(F.max("load"))).otherwise(0).alias("n_inner"),
        )
        n_outer, n_inner, own, other = map(col, ["n_outer", "n_inner", "own", "other"])
        is_inner = (col("group") == col("largest")) & (n_inner > 0)
        slice_id = when(is_inner, n_outer + _slice_id(n_inner)).otherwise(
            _slice_id(n_outer)
        )
        n_paired_slices = when(is_inner, n_outer).otherwise(n_outer + n_inner)
        tile_id = least(own, other) * (n_outer + n_inner) + greatest(own, other)
        return (
            Lookup.of(circle_stats, ["leader"], "load")
            .join(members)
            .filter(n_outer > 0)
            .withColumn("own", slice_id)
            .withColumn("other", explode(sequence(lit(0), n_paired_slices - 1)))
            .withColumns({"tile": tile_id, "is_probe": own <= other})
            .select(*TILE_KEY, "set_no", "is_probe", "group")
        )

    def _verified(
        self, tiles: DataFrame, sets: DataFrame, every_link: bool
    ) -> DataFrame:
        """Return `EDGE_COLUMNS` and ``jaccard`` for the verified matches of each tile's probes."""
        threshold = self.threshold
        width = self.width
        get_ids = itemgetter("doc_id", "set_no")

        def find_edges(tile: list[dict]) -> Iterator[tuple]:
            shingles = shingle_sets(
                [row["text"] for row in tile], WHITESPACE_TRANSLATION, width
            ).rows()
            groups = None if every_link else np.array([row["group"] for row in tile])
            n_probes = sum(row["is_probe"] for row in tile)
            for probe, other, jaccard in find_similar_pairs(
                shingles, n_probes, threshold, groups
            ):
                yield *get_ids(tile[probe]), *get_ids(tile[other]), jaccard

        def verify_batches(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            rows = (
                {**row, "text": text}
                for metadata, texts in pieces(batches)
                for row, text in zip(metadata.to_pylist(), texts, strict=True)
            )
            tiles = (list(tile) for _, tile in groupby(rows, itemgetter(*TILE_KEY)))
            edges = (
                edge for tile in tiles if len(tile) > 1 for edge in find_edges(tile)
            )
            for edge_batch in batched(edges, 10_000):
                columns = [pa.array(column) for column in zip(*edge_batch, strict=True)]
                yield pa.record_batch(columns, [*EDGE_COLUMNS, "jaccard"])

        # Spread each circle's tiles across consecutive partitions.
        n_partitions = get_shuffle_partitions(sets.sparkSession)
        partition_id = pmod(F.hash("leader") + col("tile"), lit(n_partitions)).cast(
            "int"
        )
        return (
            tiles.join(sets.select("set_no", "doc_id", "text"), "set_no")
            .repartitionById(n_partitions, partition_id)
            .sortWithinPartitions(*TILE_KEY, desc("is_probe"), "set_no")
            .mapInArrow(
                verify_batches,
                "".join(f"{name} long, " for name in EDGE_COLUMNS) + "jaccard double",
            )
        )


def _compute_tags(sets: RaggedArray, sketches: BlockSketches) -> np.ndarray:
    """Compute a short hash identifying each sketch. Identical sets get the same tags."""
    keys = sets.sums(sets.values)[sketches.owner]
    return mix64(keys + sketches.band.view(np.uint64)) & TAG_MASK


def _postings_by_bucket(
    blocks: np.ndarray, tags: np.ndarray, n_buckets: int
) -> pa.RecordBatch:
    """Partition blocks and their sketch tags into one packed row per bucket.

    Only the minimum and maximum tag of each block get a posting, so frequent blocks do not become
    hot keys. The tags in between are already known to share the block, so their counts are
    pre-aggregated here and partitioned by tag.
    """
    order = np.argsort(blocks)
    blocks, tags = blocks[order], tags[order]
    starts = np.flatnonzero(run_start_mask(blocks))
    run_sizes = np.diff(starts, append=len(blocks))
    min_tags = np.minimum.reduceat(tags, starts)
    max_tags = np.maximum.reduceat(tags, starts)
    is_between = (np.repeat(min_tags, run_sizes) < tags) & (
        tags < np.repeat(max_tags, run_sizes)
    )
    shared_tags, n_shared = np.unique(tags[is_between], return_counts=True)
    multi_tag_runs = np.flatnonzero(min_tags != max_tags)
    blocks = np.insert(blocks[starts], multi_tag_runs, blocks[starts[multi_tag_runs]])
    postings = blocks << TAG_BITS | np.insert(
        min_tags, multi_tag_runs, max_tags[multi_tag_runs]
    )

    bucket_ids = [
        blocks // ((1 << 64) // n_buckets),
        shared_tags // ((1 << TAG_BITS) // n_buckets),
    ]
    buckets = np.union1d(*(ids[run_start_mask(ids)] for ids in bucket_ids))

    def pack_by_bucket(values: np.ndarray, ids: np.ndarray) -> pa.Array:
        offsets = 8 * np.append(np.searchsorted(ids, buckets), len(ids)).astype(
            np.int32
        )
        buffers = [None, pa.py_buffer(offsets), pa.py_buffer(values)]
        return pa.Array.from_buffers(pa.binary(), len(buckets), buffers)

    columns = {
        "bucket": buckets.astype(np.int32),
        "postings": pack_by_bucket(postings, bucket_ids[0]),
        "sharers": pack_by_bucket(shared_tags, bucket_ids[1]),
        "n_shared": pack_by_bucket(n_shared, bucket_ids[1]),
    }
    return pa.record_batch(columns)


def _count_shared_blocks(bucket: pa.Table) -> pa.Table:
    """Return ``(tag, n_shared)`` rows for a bucket's blocks that occur in multiple sketches."""

    def unpack_column(column: str) -> np.ndarray:
        return np.frombuffer(b"".join(bucket[column].to_pylist()), np.uint64)

    postings = np.sort(unpack_column("postings"))
    starts = np.flatnonzero(run_start_mask(postings >> TAG_BITS))
    run_sizes = np.diff(starts, append=len(postings))
    tags_differ = postings[starts] != postings[starts + run_sizes - 1]
    shared_tags = postings[np.repeat(tags_differ, run_sizes)] & TAG_MASK
    tags = np.concatenate([shared_tags, unpack_column("sharers")])
    counts = np.concatenate([np.ones_like(shared_tags), unpack_column("n_shared")])
    return pa.table({"tag": tags.view(np.int64), "n_shared": counts.view(np.int64)})


def _slice_load() -> Column:
    """Return the fraction of a slice's capacity that a set uses."""
    load = greatest(col("n_shingles") / SLICE_SHINGLES, lit(1 / SLICE_SETS))
    return least(load, lit(1))


def _slice_id(n_slices: Column) -> Column:
    return pmod(xxhash64("set_no"), n_slices)


def _build_representative_lookup(classes: DataFrame) -> Lookup:
    representatives = classes.select(
        *SET_KEY, "copies", col("doc_id").alias("representative")
    )
    return Lookup.of(representatives, SET_KEY, "copies")


def _link_duplicate_ids(profiles: DataFrame, classes: DataFrame) -> DataFrame:
    """Link each id that has several distinct texts to the class representative of each text."""
    rows = profiles.filter("doc_id IS NOT NULL").select("doc_id", *SET_KEY)
    differs = (F.min("key") < F.max("key")).alias("differs")
    conflicts = (
        rows.groupBy("doc_id")
        .agg(differs, count("*").alias("n_rows"))
        .filter("differs")
    )
    if conflicts.isEmpty():
        return rows.select("doc_id", "doc_id").limit(0)
    conflicting_rows = Lookup.of(conflicts, ["doc_id"], "n_rows").join(rows).distinct()
    edges = _build_representative_lookup(classes).join(conflicting_rows)
    return edges.filter("representative < doc_id").select("representative", "doc_id")
