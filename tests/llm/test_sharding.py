"""Tests for shard balance, contiguous positions, rebalancing cost and slot map versioning."""

import random
from collections import Counter, defaultdict

import pytest
from pyspark.sql.functions import lit

from tests.llm.corpus import max_partition_fraction, documents, create_texts_df
from tests.support import get_executed_plan_nodes, rows
from wordtide.llm import SlotMaps, shard_documents, write_shards
from wordtide.llm.sharding import rebalance_shard_map

# A third of the documents are duplicates of one text.
TEXTS = ["copy " * 20 if i % 3 == 0 else "é" * (i % 200) for i in range(3_000)]


def sorted_shard_sizes(shards, sizes):
    totals = Counter()
    for shard, size in zip(shards, sizes, strict=True):
        totals[shard] += size
    return sorted(totals.values())


def assert_contiguous_positions(sharded_rows):
    positions_by_shard = defaultdict(list)
    for row in sharded_rows:
        positions_by_shard[row.shard].append(row.position)
    assert all(
        sorted(positions) == list(range(len(positions)))
        for positions in positions_by_shard.values()
    )


def test_shards_are_balanced_by_bytes_without_python_udfs(spark, output):
    sharded_df = shard_documents(
        create_texts_df(spark, TEXTS), SlotMaps(spark, output), 24
    )
    sharded_rows = sharded_df.collect()
    sizes = sorted_shard_sizes(
        [row.shard for row in sharded_rows],
        [len(row.text.encode()) + 8 for row in sharded_rows],
    )
    assert sorted(row.doc_id for row in sharded_rows) == list(range(len(TEXTS)))
    assert len(sizes) == 24 and sizes[-1] < 1.005 * sizes[0]
    assert_contiguous_positions(sharded_rows)
    node_names = " ".join(
        node.nodeName() for node in get_executed_plan_nodes(sharded_df)
    )
    assert not any(
        keyword in node_names for keyword in ("Python", "Arrow", "Pandas", "NestedLoop")
    )


def test_adding_shard_moves_proportional_bytes_and_preserves_old_versions(
    spark, output
):
    docs = create_texts_df(spark, TEXTS)
    slot_maps = SlotMaps(spark, output)
    assert [slot_maps.rebalance(docs, n_shards) for n_shards in (4, 5, 5)] == [1, 2, 3]
    v1_rows, v2_rows, v3_rows = (
        rows(slot_maps.route(docs, v).select("doc_id", "shard")) for v in (1, 2, 3)
    )
    assert {shard for _, shard in v1_rows} == {0, 1, 2, 3}
    sizes = [len(text.encode()) + 8 for text in TEXTS]
    moved_bytes = sum(
        size
        for size, old, new in zip(sizes, v1_rows, v2_rows, strict=True)
        if old != new
    )
    assert moved_bytes == pytest.approx(sum(sizes) / 5, rel=0.01)
    assert v3_rows == v2_rows
    with pytest.raises(ValueError, match="has 8192 slots"):
        SlotMaps(spark, output, n_slots=64).route(docs, 1)


@pytest.mark.parametrize(
    "crowd", [(7, "same"), (None, "same"), (None, None), (7, "own")]
)
def test_hot_key_is_spread_across_shards_and_partitions(spark, output, crowd):
    doc_id, text = crowd
    data = [
        (
            (i, f"text {i}")
            if i % 3
            else (doc_id, text and text.replace("own", unique_text))
        )
        for i, unique_text in enumerate(map(str, range(3_000)), 10)
    ]
    conflicting_cols = {name: lit(name) for name in ("row", "key", "rank", "serial")}
    docs = documents(spark, data).withColumns(conflicting_cols)
    slot_maps = SlotMaps(spark, output)
    sharded_df = shard_documents(docs, slot_maps, 24)
    sharded_rows = sharded_df.collect()
    sizes = sorted_shard_sizes(
        [row.shard for row in sharded_rows],
        [len(row.text or "") + 8 for row in sharded_rows],
    )
    assert len(sizes) == 24 and sizes[-1] < 1.02 * sizes[0]
    assert max_partition_fraction(sharded_df) < 0.2
    assert_contiguous_positions(sharded_rows)
    assert rows(sharded_df.select(*docs.columns)) == rows(docs)
    routing_cols = ["doc_id", "text", "virtual_slot", "shard"]
    assert rows(slot_maps.route(docs.repartition(5), 1).select(*routing_cols)) == rows(
        sharded_df.select(*routing_cols)
    )


def test_hot_key_does_not_change_slots_of_unique_ids(spark, output):
    docs = create_texts_df(spark, TEXTS)
    slot_maps = SlotMaps(spark, output, n_slots=64)
    baseline_df = shard_documents(docs, slot_maps, 4)
    skewed_df = shard_documents(
        docs.union(documents(spark, 1_500 * [(-1, "crowd")])), slot_maps, 4
    )
    assert slot_maps.read(2).where("is_crowded").count() == 1
    slot_cols = ["doc_id", "virtual_slot"]
    assert rows(skewed_df.where("doc_id >= 0").select(*slot_cols)) == rows(
        baseline_df.select(*slot_cols)
    )


@pytest.mark.parametrize(
    ("before", "after"), [(24, 25), (25, 24), (200, 201), (24, 48)]
)
def test_rebalance_data_movement_is_near_minimal(before, after):
    rng = random.Random(0)
    sizes = [rng.randrange(500, 1_500) for _ in range(8_192)]
    old_map = rebalance_shard_map({}, sizes, before)
    new_map = rebalance_shard_map(dict(enumerate(old_map)), sizes, after)
    moved_fraction = sum(
        size for size, a, b in zip(sizes, old_map, new_map, strict=True) if a != b
    ) / sum(sizes)
    assert moved_fraction < abs(after - before) / max(after, before) + 0.02
    assert len(sorted_shard_sizes(new_map, sizes)) == after
    assert (
        sorted_shard_sizes(new_map, sizes)[-1] - sorted_shard_sizes(new_map, sizes)[0]
        <= 1_500
    )


def test_edge_case_rows_are_sharded_and_written(spark, tmp_path):
    data = [
        (1, None),
        (2, ""),
        *2 * [(3, "a")],
        (None, "b"),
        (None, None),
        (4, "x" * 2_000_000),
    ]
    docs = documents(spark, data).withColumns(
        {"shard": lit("old"), "n_rows": lit("mine")}
    )
    sharded_df = shard_documents(docs, SlotMaps(spark, str(tmp_path / "maps")), 3)
    write_shards(sharded_df, str(tmp_path / "shards"))
    written_rows = spark.read.parquet(str(tmp_path / "shards")).collect()
    assert Counter((row.doc_id, row.text) for row in written_rows) == Counter(data)
    assert {row.n_rows for row in written_rows} == {"mine"}
    assert_contiguous_positions(written_rows)


def test_empty_input_produces_uniform_slot_map(spark, output):
    slot_maps = SlotMaps(spark, output)
    assert shard_documents(create_texts_df(spark, []), slot_maps, 4).count() == 0
    assert rows(slot_maps.read(1).groupBy("shard").count()) == [
        (shard, 2048) for shard in range(4)
    ]
