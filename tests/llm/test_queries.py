"""Tests for the table-level queries and the end-to-end corpus pipeline."""

import hashlib
import re
import zlib
from collections import Counter
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import lit

import corpus_pipeline
from tests.llm.corpus import (
    documents,
    documents_table,
    replace_random_words,
    reference_tokenize,
    generate_text,
)
from tests.llm.test_personal_data import PATTERNS, reference_spans
from tests.support import read_rows, rows
from wordtide.llm import queries
from wordtide.plans.definitions import get_sql_definition
from wordtide.session import get_shared_folder
from wordtide.sources.tables import get_table_path

PHRASES = {
    "under the mit license": "mit",
    "apache license version 2": "apache-2",
    "cc by nc": "cc-by-nc",
}


@pytest.fixture(scope="module")
def docs(larger_sample_dir):
    return sorted(
        read_rows(larger_sample_dir, "documents"), key=lambda doc: doc["doc_id"]
    )


def write_corpus(data_dir, doc_rows, benchmark_texts):
    pq.write_table(
        documents_table(doc_rows), get_table_path(str(data_dir), "documents")
    )
    benchmark = {
        "item_id": pa.array(range(len(benchmark_texts)), "int64"),
        "text": pa.array(benchmark_texts, "string"),
    }
    pq.write_table(pa.table(benchmark), get_table_path(str(data_dir), "benchmark"))
    return str(data_dir)


@pytest.mark.parametrize(
    "query", [queries.nearest_embeddings, queries.near_duplicate_groups]
)
def test_query_matches_sql_definition(spark, larger_sample_dir, query):
    with duckdb.connect() as conn:
        for name in ("documents", "embeddings"):
            conn.read_parquet(get_table_path(larger_sample_dir, name)).create_view(name)
        expected = conn.sql(get_sql_definition(query))
        result_df = query(spark, larger_sample_dir)
        assert (result_df.columns, rows(result_df)) == (
            expected.columns,
            sorted(expected.fetchall()),
        )


def test_language_detection_is_accurate_on_held_out_documents(
    spark, larger_sample_dir, docs
):
    actual = rows(queries.document_languages(spark, larger_sample_dir))
    held_out = [zlib.crc32(str(doc["doc_id"]).encode()) % 4 == 2 for doc in docs]
    assert [row[1] for row in actual] == held_out
    is_correct = [
        row[2] == doc["lang"] for row, doc in zip(actual, docs, strict=True) if row[1]
    ]
    assert sum(is_correct) > 0.98 * len(is_correct)


def test_source_mix_preserves_corpus_size(spark, larger_sample_dir, docs):
    actual = rows(queries.source_mix(spark, larger_sample_dir))
    assert [row[1] for row in actual] == [
        len(reference_tokenize(doc["text"])) for doc in docs
    ]
    sampled_words = Counter()
    for _, _, _, target, n_words, source, _ in actual:
        sampled_words[source, target] += n_words
    assert sum(target for _, target in sampled_words) == pytest.approx(
        sum(row[1] for row in actual)
    )
    assert all(
        n_words == pytest.approx(target, rel=0.01)
        for (_, target), n_words in sampled_words.items()
    )


def test_shard_report_has_size_and_checksum_per_document(
    spark, larger_sample_dir, docs
):
    actual = rows(queries.document_shards(spark, larger_sample_dir))
    texts = [doc["text"].encode() for doc in docs]
    assert [row[1:4] for row in actual] == [
        (len(t) + 8, zlib.crc32(t), "bytes") for t in texts
    ]
    assert {row[4] for row in actual} == set(range(24))


def test_license_report_counts_all_phrase_matches(spark, larger_sample_dir, docs):
    actual = rows(queries.document_licenses(spark, larger_sample_dir))
    for doc, row in zip(docs, actual, strict=True):
        words = reference_tokenize(doc["text"], r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
        line = f" {' '.join(words)} "
        labels_by_position = {
            line.count(" ", 0, match.start()): label
            for phrase, label in PHRASES.items()
            for match in re.finditer(f"(?= {phrase} )", line)
        }
        position_bounds = min(labels_by_position, default=None), max(
            labels_by_position, default=None
        )
        assert row[1:6] == (
            len(words),
            len(labels_by_position),
            *position_bounds,
            ",".join(sorted(set(labels_by_position.values()))),
        )
        assert set(labels_by_position.values()) <= set(row[6].split(",")) and (
            row[7] > 0
        ) == bool(row[6])


def test_personal_data_report_counts_and_hashes_regex_spans(
    spark, larger_sample_dir, docs
):
    actual = rows(queries.personal_data_spans(spark, larger_sample_dir))
    for doc, row in zip(docs, actual, strict=True):
        spans = reference_spans(doc["text"])
        serialized_spans = [":".join(map(str, span)) for span in spans]
        assert list(row[1:5]) == [
            sum(span[0] == kind for span in spans) for kind in PATTERNS
        ]
        assert row[5] == hashlib.sha256(",".join(serialized_spans).encode()).hexdigest()
        assert set(serialized_spans) <= set(row[6].split(","))


def test_flags_benchmark_contamination_with_few_false_positives(
    spark, larger_sample_dir, docs
):
    items = [item["text"] for item in read_rows(larger_sample_dir, "benchmark")]
    contaminated_ids = {
        doc["doc_id"] for doc in docs if any(item in doc["text"] for item in items)
    }
    report_df = queries.benchmark_contamination(spark, larger_sample_dir)
    flagged_ids = {row.doc_id for row in report_df.collect() if row.contaminated}
    assert contaminated_ids <= flagged_ids and len(flagged_ids) < 1.5 * len(
        contaminated_ids
    )


def test_removes_boilerplate_shared_by_five_or_more_documents(
    spark, larger_sample_dir, docs
):
    report_df = queries.documents_without_boilerplate(spark, larger_sample_dir)
    cleaned = [row.text for row in report_df.collect()]
    doc_frequency = Counter(
        line for text in cleaned for line in set(text.split("\n")) if line.strip()
    )
    assert max(doc_frequency.values()) < 5
    assert sum(map(len, cleaned)) > 0.95 * sum(len(doc["text"]) for doc in docs)


def test_pipeline_applies_every_stage(spark, tmp_path):
    benchmark_text = generate_text("item", 30)
    clean_rows = [(n, generate_text(n, 100), "xx", "ab"[n % 2]) for n in range(60)]
    rejected_texts = [
        "12345",
        None,
        clean_rows[1][1],
        replace_random_words(clean_rows[3][1], 1, 0),
        f"{generate_text(-1, 50)} {benchmark_text}",
    ]
    data = [
        *clean_rows,
        *((100 + n, text, "xx", "b") for n, text in enumerate(rejected_texts)),
    ]
    result = corpus_pipeline.run(
        spark, write_corpus(tmp_path, data, [benchmark_text])
    ).collect()
    assert {tuple(row[:4]) for row in result} <= set(clean_rows)
    assert Counter(row.source for row in result) == {"a": 20, "b": 40}
    assert {row.doc_id for row in result if row.source == "b"} == set(range(1, 60, 2))
    assert len({(row.shard, row.position) for row in result}) == 60


@pytest.mark.parametrize(
    ("name", "expected"),
    [
        ("language", [3, 3, 4, 5, None]),
        ("near_duplicates", [1, 2, 3, 5, None]),
        ("decontamination", [1, 2, 3, 3, 4, 5, None]),
        ("mixing", [3, 3, 4, 5, None]),
        ("sharding", [1, 2, 3, 3, 4, 5, None]),
    ],
)
def test_each_stage_handles_edge_case_rows(spark, tmp_path, name, expected):
    data = [
        (1, None, "xx"),
        (2, ""),
        *2 * [(3, generate_text(0, 9_000), "xx")],
        (4, generate_text(0, 9_000)),
    ]
    data += [(5, generate_text(1, 300_000)), (None, generate_text(2, 9_000))]
    conflicting_cols = {
        column: lit(column) for column in ("score", "row", "size", "name", "n_shingles")
    }
    docs = documents(spark, data).withColumns(conflicting_cols)
    result_df = dict(corpus_pipeline.STAGES)[name](
        spark, docs, write_corpus(tmp_path, [], [None, ""])
    )
    assert result_df.dtypes[: len(docs.columns)] == docs.dtypes
    assert rows(result_df.select("doc_id", *conflicting_cols)) == [
        (doc_id, *conflicting_cols) for doc_id in expected
    ]


def test_pipeline_handles_empty_corpus_and_cleans_up_stage_tables(
    spark, tmp_path, output
):
    shared_dir = Path(get_shared_folder(spark))
    staging_dirs_before = set(shared_dir.glob("steps-*"))
    assert (
        corpus_pipeline.run(spark, write_corpus(tmp_path, [], []), output).count() == 0
    )
    assert "shard" in pq.read_table(output).column_names
    assert set(shared_dir.glob("steps-*")) == staging_dirs_before


def test_cli_runs_pipeline(spark, tmp_path, output, monkeypatch, capsys):
    monkeypatch.setattr(corpus_pipeline, "build_session", lambda: spark)
    monkeypatch.setattr(corpus_pipeline, "STAGES", corpus_pipeline.STAGES[-1:])
    corpus_pipeline.main([write_corpus(tmp_path, [(1, "one"), (2, "two")], []), output])
    assert sorted(pq.read_table(output)["doc_id"].to_pylist()) == [1, 2]
    assert capsys.readouterr().out == f"Wrote 2 rows to {output}\n"


def test_pipeline_raises_if_output_exists(spark, tmp_path):
    with pytest.raises(FileExistsError):
        corpus_pipeline.run(spark, write_corpus(tmp_path, [], []), str(tmp_path))
