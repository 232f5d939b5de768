"""Tests for sorting, row numbering and joins on skewed keys."""

import random
from itertools import accumulate, groupby

import pytest
from pyspark.sql.functions import col, spark_partition_id, when

from tests.support import get_executed_plan_nodes, rows
from wordtide import rank_words, sort_counts, top_k
from wordtide.operators import joins
from wordtide.operators.joins import Lookup
from wordtide.operators.ranking import frequency_order, number_rows


@pytest.fixture(scope="module")
def table():
    rng = random.Random(1)
    groups = ["hot"] * 12 + [None] * 6 + ["a", "z"]
    return [
        (rng.choice(groups), f"w{n}", rng.choice([1, 1, 2, n])) for n in range(1, 3000)
    ]


@pytest.fixture(scope="module")
def counts(spark, table):
    return spark.createDataFrame(table, "feed STRING, word STRING, cnt BIGINT")


def sort_by_group_and_count(table):
    return sorted(table, key=lambda row: (row[0] or "", -row[2], row[1]))


def test_counts_are_sorted_by_group_count_and_word(counts, table):
    assert [
        tuple(row) for row in sort_counts(counts, ["feed"]).collect()
    ] == sort_by_group_and_count(table)


def test_row_numbers_and_running_sums_continue_across_partitions(counts, table):
    expected = set()
    for _, group in groupby(sort_by_group_and_count(table), key=lambda row: row[0]):
        group = list(group)
        running_sums = accumulate(cnt for *_, cnt in group)
        expected |= {
            (*row, rank, total)
            for rank, (row, total) in enumerate(zip(group, running_sums), 1)
        }
    numbered_df = number_rows(counts, ["feed"], frequency_order(), {"so_far": "cnt"})
    assert set(rows(numbered_df)) == expected


def test_skewed_group_is_ranked_across_multiple_partitions(counts, table):
    ranked_df = rank_words(counts, ["feed"]).select(
        "rank", spark_partition_id().alias("task")
    )
    partition_sizes = ranked_df.toPandas().groupby("task").size()
    assert partition_sizes.max() < len(table) / 4


@pytest.mark.parametrize("by", [[], ["feed"]])
@pytest.mark.parametrize("k", [7, 1500])
def test_top_k_matches_prefix_of_full_ranking(counts, by, k):
    assert rows(top_k(counts, k, by)) == rows(
        rank_words(counts, by).where(col("rank") <= k)
    )


def test_large_lookup_broadcasts_hot_keys_and_shuffles_only_the_rest(
    spark, limit_broadcasts
):
    limit_broadcasts(400)
    join_key = when(col("id") < 8_000, "hot").otherwise(col("id").cast("string"))
    skewed_df = spark.range(10_000).withColumn("key", join_key)
    key_counts_df = skewed_df.where("id < 9500").groupBy("key").count()
    joined_df = Lookup.of(key_counts_df, ["key"], "count").join(skewed_df)
    assert rows(joined_df) == rows(skewed_df.join(key_counts_df, "key"))

    def get_metric_values(node_name, metric):
        nodes = [
            node
            for node in get_executed_plan_nodes(joined_df)
            if node.nodeName() == node_name
        ]
        return {node.metrics().apply(metric).value() for node in nodes}

    assert get_metric_values("BroadcastExchange", "numOutputRows") == {1}
    assert get_metric_values("Exchange", "shuffleRecordsWritten") == {2_000, 1_500}


def test_broadcast_hint_is_applied_only_within_size_limit(counts, monkeypatch):
    assert joins.broadcast_if_small(counts) is not counts
    monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", 100_000)
    assert joins.broadcast_if_small(counts) is counts
