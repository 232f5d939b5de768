"""Size-balanced sharding using fixed virtual slots and a versioned slot-to-shard map.

A document id always hashes to the same one of thousands of virtual slots, and a small map assigns
each slot to a shard. Rebalancing for new data or a different shard count updates the latest map and
saves it as a new version, so only documents in reassigned slots move and every earlier layout stays
reproducible. Documents are processed with built-in Spark functions only.

A heavily duplicated id would skew its slot, and therefore a task and a shard. The map flags such
slots as ``is_crowded``, and their duplicate ids are spread round-robin over the following slots.
"""

from __future__ import annotations

import heapq
import json
import re
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    from_json,
    lit,
    octet_length,
    pmod,
    posexplode,
    row_number,
    struct,
    xxhash64,
)

from wordtide.functions.numbers import coalesce_to_zero
from wordtide.llm.crowds import skew_threshold, number_skewed_rows
from wordtide.paths import child_names, publishing

N_SLOTS = 8192
# Per-record size of the id, counted in addition to the text.
RECORD_OVERHEAD_BYTES = 8
# A shard keeps all its slots as long as it exceeds the mean size by at most this fraction.
TOLERANCE = 0.01

SHARD_MAP_SCHEMA = (
    "virtual_slot int, shard int, n_rows long, n_bytes long, is_crowded boolean"
)


def record_size() -> Column:
    """Return a document's size in bytes: its UTF-8 text, if any, plus its id."""
    return coalesce_to_zero(octet_length("text")).cast("long") + RECORD_OVERHEAD_BYTES


@dataclass(frozen=True)
class SlotMaps:
    """Immutable versions of a slot-to-shard map, stored in ``folder`` and numbered from 1."""

    spark: SparkSession
    folder: str
    n_slots: int = N_SLOTS

    def latest_version(self) -> int:
        """Return the latest map version, or 0 if none exists."""
        matches = (
            re.fullmatch(r"version=(\d+)", n)
            for n in child_names(self.spark, self.folder)
        )
        return max((int(match[1]) for match in matches if match), default=0)

    def read(self, version: int) -> DataFrame:
        """Read each slot's ``shard``, ``n_rows``, ``n_bytes`` and ``is_crowded`` at ``version``."""
        return self.spark.read.schema(SHARD_MAP_SCHEMA).parquet(
            f"{self.folder}/version={version}"
        )

    def rebalance(self, docs: DataFrame, n_shards: int) -> int:
        """Compute slot sizes for ``docs``, save the rebalanced map and return its version.

        The write is atomic, and only one of two concurrent updates succeeds.
        """
        return self._rebalanced(docs, n_shards)[0]

    def route(self, docs: DataFrame, version: int) -> DataFrame:
        """Add ``virtual_slot`` and ``shard`` from a stored map, shuffling only skewed slots."""
        self._shards(version)
        shard_map = self.read(version)
        skewed_slots = [
            slot
            for (slot,) in shard_map.filter("is_crowded")
            .select("virtual_slot")
            .collect()
        ]
        return _join_shard_map(
            self._slotted(docs, skewed_slots), shard_map.select("virtual_slot", "shard")
        )

    def _rebalanced(self, docs: DataFrame, n_shards: int) -> tuple[int, DataFrame]:
        """Save a rebalanced map; return its version and the documents with their assigned slots."""
        if not 1 <= n_shards <= self.n_slots:
            raise ValueError(
                f"n_shards must be from 1 to {self.n_slots}, not {n_shards}"
            )
        version = self.latest_version()
        previous_map = self._shards(version) if version else {}
        slotted_docs = self._slotted(docs)
        n_rows, n_bytes = self._loads(slotted_docs)
        threshold = skew_threshold(sum(n_rows), self.n_slots)
        skewed_slots = [
            slot for slot, row_count in enumerate(n_rows) if row_count > threshold
        ]
        if skewed_slots:
            slotted_docs = self._slotted(docs, skewed_slots)
            n_rows, n_bytes = self._loads(slotted_docs)

        assignments = rebalance_shard_map(previous_map, n_bytes, n_shards)
        entries = json.dumps(list(zip(assignments, n_rows, n_bytes, strict=True)))
        slots = self.spark.range(1, numPartitions=1).select(
            posexplode(from_json(lit(entries), "array<array<long>>")).alias(
                "slot", "entry"
            )
        )
        shard_map = slots.select(
            col("slot").alias("virtual_slot"),
            col("entry")[0].cast("int").alias("shard"),
            col("entry")[1].alias("n_rows"),
            col("entry")[2].alias("n_bytes"),
            col("slot").isin(skewed_slots).alias("is_crowded"),
        )
        with publishing(
            self.spark, f"{self.folder}/version={version + 1}"
        ) as staging_path:
            shard_map.write.parquet(staging_path)
        return version + 1, slotted_docs

    def _loads(self, slotted_docs: DataFrame) -> tuple[list[int], list[int]]:
        """Return the row count and byte count of each slot."""
        n_rows = [0] * self.n_slots
        n_bytes = [0] * self.n_slots
        slot_stats = slotted_docs.groupBy("virtual_slot").agg(
            count("*"), F.sum(record_size())
        )
        for slot, row_count, byte_count in slot_stats.collect():
            n_rows[slot], n_bytes[slot] = row_count, byte_count
        return n_rows, n_bytes

    def _shards(self, version: int) -> dict[int, int]:
        assignments = dict(self.read(version).select("virtual_slot", "shard").collect())
        if len(assignments) != self.n_slots:
            raise ValueError(
                f"The stored map has {len(assignments)} slots, not {self.n_slots}"
            )
        return assignments

    def _slotted(self, docs: DataFrame, skewed_slots: Sequence[int] = ()) -> DataFrame:
        """Add ``virtual_slot``, spreading duplicate keys in ``skewed_slots`` round-robin."""

        def to_slot(value: Column) -> Column:
            return pmod(value, lit(self.n_slots)).cast("int")

        # Hash the id as a string so that its slot does not depend on the column's integer type.
        key = xxhash64(coalesce(col("doc_id").cast("string"), "text"))
        slotted_docs = docs.drop("virtual_slot").withColumn(
            "virtual_slot", to_slot(key)
        )
        if not skewed_slots:
            return slotted_docs
        is_skewed = col("virtual_slot").isin(skewed_slots)
        skewed_docs = slotted_docs.filter(is_skewed).select(
            struct("*"), key, xxhash64("text")
        )
        ranked = number_skewed_rows(
            skewed_docs.toDF("row", "key", "digest"), ["key"], ["digest"]
        )
        new_slot = to_slot(col("row.virtual_slot") + col("rank") - 1)
        reassigned = ranked.select(
            col("row").withField("virtual_slot", new_slot).alias("row")
        )
        return slotted_docs.filter(~is_skewed).union(reassigned.select("row.*"))


def shard_documents(docs: DataFrame, slot_maps: SlotMaps, n_shards: int) -> DataFrame:
    """Rebalance ``slot_maps`` for ``docs(doc_id, text)`` and assign shards from the new version.

    Adds ``virtual_slot``, ``shard``, ``position`` (contiguous from 0 within each shard) and
    ``map_version``. Rows are numbered per slot, so no task holds a whole shard, and duplicate texts
    are distributed like any other documents.

    For a null or empty text only the id counts towards the size, and long texts are never split.
    Rows with a null id are hashed by text. Rows that share an id are adjacent and ordered by text
    hash, unless their slot is skewed, in which case they are spread over consecutive slots. Empty
    input still produces a map. Other columns are preserved unless an added column replaces them.
    """
    version, slotted_docs = slot_maps._rebalanced(docs, n_shards)
    shard_window = Window.partitionBy("shard").orderBy("virtual_slot")
    shard_map = slot_maps.read(version).select(
        "virtual_slot",
        "shard",
        (F.sum("n_rows").over(shard_window) - col("n_rows")).alias("position"),
        lit(version).alias("map_version"),
    )
    slot_window = Window.partitionBy("virtual_slot").orderBy("doc_id", xxhash64("text"))
    position = col("position") + row_number().over(slot_window) - 1
    return _join_shard_map(slotted_docs, shard_map).withColumn("position", position)


def _join_shard_map(slotted_docs: DataFrame, shard_map: DataFrame) -> DataFrame:
    """Broadcast join ``shard_map`` on ``virtual_slot``, replacing columns of the same name."""
    docs = slotted_docs.drop(*shard_map.drop("virtual_slot").columns)
    doc_slot = docs["virtual_slot"]
    return docs.join(broadcast(shard_map), doc_slot == shard_map["virtual_slot"]).drop(
        doc_slot
    )


def write_shards(sharded_docs: DataFrame, path: str) -> None:
    """Write `shard_documents` output to ``shard=N`` partitions, each file sorted by position."""
    sharded_docs.sortWithinPartitions("shard", "position").write.partitionBy(
        "shard"
    ).parquet(path)


def rebalance_shard_map(
    previous_map: Mapping[int, int], slot_sizes: Sequence[int], n_shards: int
) -> list[int]:
    """Return each slot's shard, limiting data movement from ``previous_map``, which may be empty.

    An oversized shard keeps the slots that fit within the mean shard size, largest first. Its other
    slots and any unassigned ones go greedily, largest first, to the least-loaded shard. Empty slots
    go to the shard with the fewest slots, to balance future data.
    """
    mean_load = sum(slot_sizes) / n_shards
    previous_loads = [0] * n_shards
    for slot, shard in previous_map.items():
        if shard < n_shards:
            previous_loads[shard] += slot_sizes[slot]

    assignments = [0] * len(slot_sizes)
    unassigned_slots = []
    loads = [0] * n_shards
    slot_counts = [0] * n_shards

    def assign_slot(slot: int, shard: int) -> None:
        assignments[slot] = shard
        loads[shard] += slot_sizes[slot]
        slot_counts[shard] += 1

    def can_keep_slot(slot: int, shard: int) -> bool:
        if not slot_sizes[slot]:
            return slot_counts[shard] < len(slot_sizes) / n_shards
        fits = not loads[shard] or loads[shard] + slot_sizes[slot] <= mean_load
        return (
            fits
            or max(previous_loads[shard] - mean_load, mean_load - min(previous_loads))
            <= TOLERANCE * mean_load
        )

    for slot in sorted(range(len(slot_sizes)), key=lambda slot: -slot_sizes[slot]):
        if previous_map.get(slot, n_shards) < n_shards and can_keep_slot(
            slot, previous_map[slot]
        ):
            assign_slot(slot, previous_map[slot])
        else:
            unassigned_slots.append(slot)

    for metric, is_empty in ((loads, False), (slot_counts, True)):
        shard_heap = sorted(zip(metric, range(n_shards), strict=True))
        for slot in unassigned_slots:
            if is_empty == (not slot_sizes[slot]):
                shard = shard_heap[0][1]
                assign_slot(slot, shard)
                heapq.heapreplace(shard_heap, (metric[shard], shard))
    return assignments
