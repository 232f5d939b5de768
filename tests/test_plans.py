"""Tests for the physical plan properties that the jobs rely on at scale."""

from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest
from pyspark.sql.functions import rand

from tests.support import (
    assert_matches_definition,
    get_executed_plan_nodes,
    session_settings,
)
from wordtide.operators.counts import overall_counts, yearly_counts
from wordtide.operators.top_words import top_k_with_total
from wordtide.plans.catalog import discover_queries
from wordtide.plans.search.index import build_index
from wordtide.session import (
    CHECKPOINT_SETTING,
    checkpoint,
    new_temp_path,
    scratch_tables,
    get_shared_folder,
    get_shuffle_partitions,
)
from wordtide.sources.tables import read_corpus

QUERIES = discover_queries()


def names(nodes) -> list[str]:
    return [node.nodeName().strip() for node in nodes]


def test_overall_ranking_scans_one_column_and_shuffles_once(spark, sample_dir):
    nodes = get_executed_plan_nodes(QUERIES["overall_ranking"](spark, sample_dir))
    assert names(nodes).count("Exchange") == 1
    assert "TakeOrderedAndProject" in names(nodes)
    assert list(nodes[-1].requiredSchema().fieldNames()) == ["line"]


def test_yearly_ranking_applies_group_limit_before_shuffling_by_year(spark, sample_dir):
    operators = names(
        get_executed_plan_nodes(QUERIES["yearly_ranking"](spark, sample_dir))
    )
    assert [op for op in operators if op in ("Exchange", "WindowGroupLimit")] == 2 * [
        "WindowGroupLimit",
        "Exchange",
    ]


def test_report_totals_and_ranking_share_one_scan(spark, sample_dir):
    corpus = read_corpus(spark, sample_dir)
    for counts_df, group_cols in [
        (overall_counts(*corpus), []),
        (yearly_counts(*corpus), ["year"]),
    ]:
        assert (
            names(
                get_executed_plan_nodes(top_k_with_total(counts_df, by=group_cols))
            ).count("Scan parquet")
            == 1
        )


def get_shuffle_row_counts(df) -> list[int]:
    exchanges = [
        node for node in get_executed_plan_nodes(df) if node.nodeName() == "Exchange"
    ]
    return [node.metrics().apply("shuffleRecordsWritten").value() for node in exchanges]


def test_index_shuffles_only_partition_boundary_blocks_after_sort(spark, sample_dir):
    (shuffled_rows,) = get_shuffle_row_counts(
        build_index(*read_corpus(spark, sample_dir), block_size=10)
    )
    assert shuffled_rows <= 2 * get_shuffle_partitions(spark)


def test_top_word_examples_apply_group_limit_before_single_shuffle(spark, sample_dir):
    operators = names(
        get_executed_plan_nodes(QUERIES["top_word_examples"](spark, sample_dir))
    )
    relevant_ops = [
        op for op in operators if op in ("Exchange", "WindowGroupLimit", "Generate")
    ]
    assert relevant_ops[1:5] == [
        "WindowGroupLimit",
        "Exchange",
        "WindowGroupLimit",
        "Generate",
    ]


@pytest.mark.parametrize(
    "name",
    [
        "calendar_top_words",
        "daily_word_bursts",
        "decoded_top_words",
        "distinctive_words_by_year",
        "document_top_words",
        "kept_word_totals",
        "rolling_top_words",
        "top_phrases_by_year",
        "vocabulary_profile",
        "word_trends",
    ],
)
def test_query_scans_once_without_python_udfs_or_cross_joins(spark, sample_dir, name):
    operators = names(get_executed_plan_nodes(QUERIES[name](spark, sample_dir)))
    assert operators.count("Scan parquet") == 1
    disallowed = ("Python", "Pandas", "Arrow", "Cartesian", "NestedLoop")
    assert not [op for op in operators if any(keyword in op for keyword in disallowed)]


@pytest.mark.parametrize(
    "name",
    [
        "apply_line_fixes",
        "collocations",
        "expand_watch_terms",
        "frequent_word_sets",
        "headline_keywords",
        "merge_misspellings",
        "search_headlines",
        "story_word_groups",
        "stream_watch_sessions",
        "suggest_stop_words",
        "watch_term_series",
    ],
)
@pytest.mark.parametrize("limit", [0, 2_000], ids=["no keys", "hot keys"])
def test_results_are_unchanged_when_tables_exceed_broadcast_limit(
    spark, odd_dir, limit_broadcasts, name, limit
):
    limit_broadcasts(limit)
    assert_matches_definition(QUERIES[name](spark, odd_dir), QUERIES[name], odd_dir)


@pytest.mark.parametrize(
    "name", ["story_word_groups", "collocations", "yearly_top_words_reports"]
)
def test_results_are_unchanged_without_aqe_or_ansi_mode(spark, odd_dir, name):
    settings = {
        "spark.sql.adaptive.enabled": "false",
        "spark.sql.ansi.enabled": "false",
    }
    with session_settings(spark, settings):
        assert_matches_definition(QUERIES[name](spark, odd_dir), QUERIES[name], odd_dir)


def test_checkpoint_uses_reliable_storage(spark):
    checkpointed_df = checkpoint(spark.range(10).withColumn("draw", rand()))
    assert "ReliableCheckpointRDD" in checkpointed_df.rdd.toDebugString().decode()


def test_scratch_tables_are_deleted_on_context_exit(spark):
    with scratch_tables(spark) as save:
        scratch_df = save(spark.range(3))
        files = [Path(urlparse(file).path) for file in scratch_df.inputFiles()]
        checkpointed_df = checkpoint(scratch_df)
    assert files and not any(file.exists() for file in files)
    assert checkpointed_df.count() == 3


def test_temp_path_uses_configured_checkpoint_dir(spark, tmp_path):
    get_shared_folder(spark)
    with session_settings(
        spark, {"spark.sql.legacy.setCommandRejectsSparkCoreConfs": "false"}
    ):
        with session_settings(spark, {CHECKPOINT_SETTING: str(tmp_path)}):
            assert Path(new_temp_path(spark, "report")).parent == tmp_path


def test_cluster_requires_shared_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match=CHECKPOINT_SETTING):
        get_shared_folder(SimpleNamespace(sparkContext=context, conf={}))
