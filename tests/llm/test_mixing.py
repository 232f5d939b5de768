"""Test that source mixing meets its targets in whole blocks per shard, under any partitioning."""

from collections import Counter
from fractions import Fraction

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit

from tests.llm.corpus import max_partition_fraction, documents, generate_text
from tests.support import rows
from wordtide.llm import Mix, crowds, mix_documents, select_blocks
from wordtide.llm.apportionment import allocate_capped_shares, sainte_lague
from wordtide.llm.queries import cycling_weights

SOURCES = 300 * ["hot"] + 100 * ["mid"] + 10 * ["tiny"] + 90 * [None]
DOCUMENT_ROWS = [
    (n, generate_text(n, 10 + n % 40), None, source) for n, source in enumerate(SOURCES)
]
MIX = Mix(cycling_weights, n_shards=5, max_block_size=3)


@pytest.fixture(scope="module")
def selected(spark):
    return select_blocks(documents(spark, DOCUMENT_ROWS), MIX).collect()


@settings(deadline=None)
@given(
    st.lists(st.tuples(st.integers(0, 50), st.integers(0, 90)), max_size=7),
    st.integers(0, 200),
)
def test_sainte_lague_matches_sequential_allocation(parties, seats):
    votes = [vote for vote, _ in parties]
    caps = [cap for _, cap in parties]
    allocated = [0] * len(parties)
    for _ in range(seats):
        if eligible := [
            p for p, vote in enumerate(votes) if vote and allocated[p] < caps[p]
        ]:
            allocated[
                max(eligible, key=lambda p: Fraction(votes[p], 2 * allocated[p] + 1))
            ] += 1
    assert sainte_lague(votes, seats, caps) == allocated


def test_redistributes_excess_until_no_cap_is_exceeded():
    assert allocate_capped_shares(120, [1, 2, 3, 0], [300, 60, 6, 50]) == [54, 60, 6, 0]
    assert allocate_capped_shares(120, [1, 1], [5, 7]) == [5, 7]


def test_each_source_is_within_one_block_of_target(selected):
    source_sizes = Counter()
    selected_sizes = Counter()
    for row in selected:
        assert row.size == 10 + row.doc_id % 40 and row.taken <= 3 * row.size
        source_sizes[row.source] += row.size
        selected_sizes[row.source] += row.taken
    unit_share = (source_sizes.total() - 3 * source_sizes["tiny"]) / 4
    targets = {
        "hot": unit_share,
        "mid": 2 * unit_share,
        "tiny": 3 * source_sizes["tiny"],
        None: unit_share,
    }
    assert {(r.source, r.source_size, r.target) for r in selected} == {
        (source, source_sizes[source], target) for source, target in targets.items()
    }
    assert all(
        abs(selected_sizes[source] - target) <= 3 for source, target in targets.items()
    )


def test_blocks_have_equal_size_and_fill_shard_quotas(selected):
    block_sizes = Counter()
    for row in selected:
        for span in row.spans:
            assert 0 <= span.first_word < span.first_word + span.n_words <= row.size
            block_sizes[row.source, span.shard, span.block] += span.n_words
    assert set(block_sizes.values()) == {3}
    block_counts = Counter(key[:2] for key in block_sizes)
    for plan in MIX.plan(
        {row.source: row.source_size for row in selected}, len(selected)
    ):
        quotas = [
            end - start for start, end in zip([0, *plan.quota_ends], plan.quota_ends)
        ]
        assert [block_counts[plan.source, shard] for shard in range(5)] == quotas
        assert max(quotas) - min(quotas) <= 2


def test_selection_depends_on_seed_but_not_row_order_or_partitioning(spark, selected):
    shuffled = documents(spark, reversed(DOCUMENT_ROWS)).repartition(7)
    assert rows(select_blocks(shuffled, MIX)) == sorted(map(tuple, selected))
    reseeded = select_blocks(
        shuffled, Mix(cycling_weights, n_shards=5, max_block_size=3, seed=1)
    )
    assert rows(reseeded.select("doc_id", "taken")) != sorted(
        (r.doc_id, r.taken) for r in selected
    )


def test_mixing_preserves_whole_documents_and_input_columns(spark, selected):
    conflicting_cols = {
        name: lit(name) for name in ("size", "taken", "row", "lane", "col")
    }
    docs = documents(spark, DOCUMENT_ROWS).withColumns(conflicting_cols)
    copy_counts = {row.doc_id: int(row.taken / row.size + 0.5) for row in selected}
    assert rows(mix_documents(docs, MIX)) == [
        (*row, *conflicting_cols)
        for row in DOCUMENT_ROWS
        for _ in range(copy_counts[row[0]])
    ]


def test_heavily_duplicated_row_does_not_skew_partitions(
    spark, monkeypatch, limit_broadcasts
):
    docs = documents(spark, DOCUMENT_ROWS + 250 * [(-1, "the same row", None, "hot")])
    balanced_df = select_blocks(docs, MIX)
    assert max_partition_fraction(balanced_df) < 0.25
    monkeypatch.setattr(crowds, "MIN_CROWD_ROWS", 1_000)
    skewed_df = select_blocks(docs, MIX)
    assert max_partition_fraction(skewed_df) >= 1 / 3
    assert rows(balanced_df) == rows(skewed_df)


def test_handles_edge_case_rows(spark):
    data = [
        (1, None),
        (2, " \n"),
        (3, "a b"),
        (3, "a b"),
        (None, "c"),
        (4, generate_text(0, 100_000)),
    ]
    docs = documents(
        spark, [*data, (5, "", None, "empty"), (6, "left out", None, "unweighted")]
    )
    mix = Mix({None: 1, "empty": 1}, volume=5, max_repeats=2)
    assert rows(select_blocks(docs, mix).select("doc_id", "taken")) == [
        *((1, 0), (2, 0), (3, 4), (3, 4), (4, 200_000), (5, 0), (6, 0), (None, 2))
    ]
    assert mix_documents(docs, mix).count() == 8


@pytest.mark.parametrize("table", [[], [(1, None)]])
def test_corpus_without_words_returns_empty_mix(spark, table):
    assert rows(mix_documents(documents(spark, table), MIX)) == []


def test_rejects_negative_weight():
    with pytest.raises(ValueError, match="weight"):
        Mix({"a": -1}).plan({"a": 1}, 1)
