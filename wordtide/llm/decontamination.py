"""Find benchmark items in documents using MinHash containment search, partitioned by item size.

The Jaccard similarity of a short item and a long document is close to zero, so fixed-length
signatures would miss the item. Containment is estimated from the item instead: each of its smallest
shingle hashes (a bottom-k MinHash sketch) appears in the document with probability equal to the
containment. Items are partitioned by size, and a partition's sketch length slightly exceeds the
number of missing shingles allowed for its largest item. A contained item therefore always produces
enough sketch hits, regardless of document length, and only those candidates are fully verified.

The index is shipped to the executors, so the corpus text is never shuffled for the search.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    explode,
    lit,
    octet_length,
    pmod,
    sort_array,
    struct,
    xxhash64,
)

from wordtide.functions.numbers import coalesce_to_zero
from wordtide.llm.arrays import RaggedArray, concat_ranges
from wordtide.llm.batches import annotate, decoded, text_bytes
from wordtide.llm.shingles import PUNCTUATION_TRANSLATION, SHINGLE_WORDS, shingle_sets
from wordtide.session import checkpoint

MIN_CONTAINMENT = 0.75

# Maximum benchmark text per index. An index is two to three times the size of its text.
MAX_INDEX_TEXT_BYTES = 16 << 20
# Sketch hits required per document, so that one common phrase does not produce a candidate.
MIN_SKETCH_HITS = 3
FILTER_BITS = 22

MATCHES_SCHEMA = "array<struct<item_id: long, containment: double>>"


def find_benchmark_items(
    docs: DataFrame,
    items: DataFrame,
    threshold: float = MIN_CONTAINMENT,
    width: int = SHINGLE_WORDS,
) -> DataFrame:
    """Add ``benchmark_items``, a sorted list of ``(item_id, containment)``, to ``docs``.

    An item in ``items(item_id, text)`` matches if the document contains at least ``threshold`` of
    its distinct ``width``-word shingles, in any position or order. Case and ASCII punctuation are
    ignored. A benchmark too large for one index is searched block by block, with the same result.

    Documents and items that are null or have no words never match. An item shorter than a shingle
    is too common to indicate contamination, and matches only a document of exactly those words.
    Texts are never truncated. Items are deduplicated, a null item ID is reported as null, and
    duplicate documents each get their own list. Other columns pass through, but an existing
    ``benchmark_items`` column is replaced.
    """
    if not 0 < threshold <= 1 or width < 1:
        raise ValueError(
            "threshold must be above 0 and at most 1, and width at least 1"
        )

    def search(df: DataFrame, block: DataFrame) -> DataFrame:
        index = _ContainmentIndex.of(
            block.toArrow(), Fraction(threshold).limit_denominator(10_000), width
        )
        return annotate(
            df, lambda texts: [index.search(texts)], f"benchmark_items {MATCHES_SCHEMA}"
        )

    blocks = _blocks(items.select(col("item_id").cast("long"), text_bytes()).distinct())
    if len(blocks) == 1:
        return search(docs, blocks[0])

    # Join on both ID and text hash, so that duplicate texts do not skew a single task.
    join_key = struct("doc_id", xxhash64("text").alias("digest"))
    text_df = docs.select(join_key.alias("name"), "text")
    hits = (
        search(text_df, block).select("name", explode("benchmark_items"))
        for block in blocks
    )
    matches = (
        reduce(DataFrame.union, map(checkpoint, hits)).distinct().toDF("name", "item")
    )
    doc_matches = matches.groupBy("name").agg(
        sort_array(collect_list("item")).alias("items")
    )
    rows = docs.drop("benchmark_items").select(
        join_key.alias("name"), struct("*").alias("row")
    )
    matches_col = coalesce("items", array().cast(MATCHES_SCHEMA)).alias(
        "benchmark_items"
    )
    return rows.join(doc_matches, "name", "left").select("row.*", matches_col)


def drop_contaminated(
    docs: DataFrame,
    items: DataFrame,
    threshold: float = MIN_CONTAINMENT,
    width: int = SHINGLE_WORDS,
) -> DataFrame:
    """Return the rows of ``docs``, unchanged, that have no `find_benchmark_items` matches."""
    rows = docs.select("doc_id", "text", struct("*").alias("row"))
    annotated = find_benchmark_items(rows, items, threshold, width)
    return annotated.filter(F.size("benchmark_items") == 0).select("row.*")


def _blocks(items: DataFrame) -> list[DataFrame]:
    """Hash items into blocks that fit the index size limit, excluding each block's longest item."""
    item_bytes = octet_length("text") + 16
    n_blocks = 1
    while True:
        block_id = pmod(xxhash64("item_id", "text"), lit(n_blocks))
        sizes = items.groupBy(block_id).agg(
            (F.sum(item_bytes) - F.max(item_bytes)).alias("load")
        )
        (max_block_bytes,) = sizes.agg(coalesce_to_zero(F.max("load"))).first()
        if max_block_bytes <= MAX_INDEX_TEXT_BYTES:
            return [items.filter(block_id == i) for i in range(n_blocks)]
        n_blocks = n_blocks * max_block_bytes // MAX_INDEX_TEXT_BYTES + 1


def _shingles(texts: list[bytes], width: int) -> RaggedArray:
    lowercased = pc.utf8_lower(
        pa.array(map(decoded, texts), pa.large_string(), size=len(texts))
    )
    return shingle_sets(
        lowercased.cast(pa.large_binary()).to_pylist(), PUNCTUATION_TRANSLATION, width
    )


@dataclass(frozen=True)
class _SizePartition:
    """Sorted lookup table of the sketches of items whose sizes are within a factor of two."""

    sketch_length: int
    values: np.ndarray
    items: np.ndarray

    @classmethod
    def of(
        cls, sets: RaggedArray, items: np.ndarray, max_missing: np.ndarray
    ) -> _SizePartition:
        sketch_length = int(max_missing[items].max()) + MIN_SKETCH_HITS
        lengths = np.minimum(sets.sizes[items], sketch_length)
        values = sets.values[concat_ranges(sets.offsets[items], lengths)]
        order = np.argsort(values)
        return cls(sketch_length, values[order], np.repeat(items, lengths)[order])

    def hits(self, shingles: np.ndarray, docs: np.ndarray) -> tuple[np.ndarray, ...]:
        """Count sketch hits per document and item, returning ``(doc, item, count)`` arrays."""
        starts = np.searchsorted(self.values, shingles, "left")
        n_matches = np.searchsorted(self.values, shingles, "right") - starts
        pairs = (
            np.repeat(docs, n_matches) << 32
            | self.items[concat_ranges(starts, n_matches)]
        )
        pairs, counts = np.unique(pairs, return_counts=True)
        return pairs >> 32, pairs & 0xFFFFFFFF, counts


@dataclass(frozen=True)
class _ContainmentIndex:
    """Index of a block of items: size-partitioned sketches, plus full sets for verification."""

    ids: list[int | None]
    sets: RaggedArray
    may_lack: np.ndarray
    partitions: list[_SizePartition]
    # Bitmap prefilter on the low bits of sketch values; lets most shingles skip the table lookups.
    sketched: np.ndarray
    width: int

    @classmethod
    def of(cls, items: pa.Table, threshold: Fraction, width: int) -> _ContainmentIndex:
        sets = _shingles(items["text"].to_pylist(), width)
        max_missing = (
            sets.sizes * (1 - threshold).numerator // (1 - threshold).denominator
        )
        _, size_classes = np.frexp(sets.sizes)
        partitions = [
            _SizePartition.of(
                sets, np.flatnonzero(size_classes == size_class), max_missing
            )
            for size_class in np.unique(size_classes[sets.sizes > 0])
        ]
        n_values = sum(len(partition.values) for partition in partitions)
        prefilter = np.zeros(1 << min(FILTER_BITS, (64 * n_values).bit_length()), bool)
        for partition in partitions:
            prefilter[partition.values & (len(prefilter) - 1)] = True
        return cls(
            items["item_id"].to_pylist(),
            sets,
            max_missing,
            partitions,
            prefilter,
            width,
        )

    def search(self, texts: list[bytes]) -> list[list[tuple]]:
        """Return the ``(item_id, containment)`` matches for each text."""
        docs = _shingles(texts, self.width)
        doc_sets = docs.rows()
        matches = [set() for _ in texts]
        for doc, item in self._candidates(docs):
            item_set = self.sets.values[
                self.sets.offsets[item] : self.sets.offsets[item + 1]
            ]
            nearest = doc_sets[doc].take(
                np.searchsorted(doc_sets[doc], item_set), mode="clip"
            )
            overlap = int(np.count_nonzero(nearest == item_set))
            if len(item_set) - overlap <= self.may_lack[item]:
                matches[doc].add((self.ids[item], overlap / len(item_set)))
        return [
            sorted(hits, key=lambda match: (match[0] is not None, match))
            for hits in matches
        ]

    def _candidates(self, docs: RaggedArray) -> Iterator[tuple[int, int]]:
        low_bits = docs.values.view(np.int64) & (len(self.sketched) - 1)
        positions = np.flatnonzero(self.sketched[low_bits])
        doc_indices = np.searchsorted(docs.offsets, positions, "right") - 1
        for partition in self.partitions:
            doc, item, count = partition.hits(docs.values[positions], doc_indices)
            size = self.sets.offsets[item + 1] - self.sets.offsets[item]
            is_candidate = (
                np.minimum(size, partition.sketch_length) - count <= self.may_lack[item]
            )
            yield from zip(
                doc[is_candidate].tolist(), item[is_candidate].tolist(), strict=True
            )
