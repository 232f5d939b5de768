"""Tests for the output files written by the jobs."""

import os
from functools import partial
from itertools import batched
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from tests.support import (
    create_lines_df,
    read_reports,
    rows,
    session_settings,
    create_stop_words,
    summary,
)
from wordtide import (
    YearRange,
    read_sequence_counts,
    run_count_file_reports,
    write_sequence_counts,
)
from wordtide.cli import main
from wordtide.plans.ingest.words import token_table
from wordtide.plans.quality.years import audit_years
from wordtide.plans.reports import resumable
from wordtide.plans.reports.headlines import top_words_by_feed, yearly_top_words_reports
from wordtide.plans.reports.publish import (
    publish_group_reports,
    publish_overall_report,
    publish_yearly_reports,
)
from wordtide.plans.search.index import build_index, find_lines_with_word, write_index
from wordtide.plans.upkeep.saved import merge_saved_counts, rank_saved_counts
from wordtide.plans.vocabulary.rankings import rank_vocabulary, rank_vocabulary_by_year

TEXTS = ["2008 b a B the", "2009 a c", "undated a", None]


@pytest.fixture(scope="module")
def lines(spark):
    return create_lines_df(spark, TEXTS)


@pytest.fixture(scope="module")
def stop(spark):
    return create_stop_words(spark, "the")


def parse_ranks(report):
    return [int(line.split(":")[0]) for line in report.splitlines()]


def test_overall_report_writes_single_file_and_summary(lines, stop, output):
    result = publish_overall_report(lines, output, stop, case_sensitive=False, k=3)
    assert read_reports(f"{output}/reports") == {".": "1:a,3\n2:b,2\n3:c,1\n"}
    assert result.kept_words == 7
    assert summary(output) == {"kept_words": 7}


def test_empty_corpus_writes_one_empty_report(spark, output):
    assert publish_overall_report(create_lines_df(spark, []), output).kept_words == 0
    assert read_reports(f"{output}/reports") == {".": ""}


def test_yearly_reports_quarantine_undated_lines(spark, lines, stop, output):
    assert publish_yearly_reports(lines, output, stop).kept_words == 5
    assert read_reports(f"{output}/reports") == {
        "year=2008": "1:B,1\n2:a,1\n3:b,1\n",
        "year=2009": "1:a,1\n2:c,1\n",
    }
    assert summary(output) == {"kept_words": 5, "lines_without_year": 2}
    undated_df = spark.read.parquet(f"{output}/lines_without_year")
    assert rows(undated_df.select("line")) == [("undated a",), (None,)]


def test_existing_output_dir_raises_and_is_not_modified(lines, tmp_path):
    (tmp_path / "keep").write_text("mine")
    with pytest.raises(FileExistsError):
        publish_overall_report(lines, str(tmp_path))
    assert os.listdir(tmp_path) == ["keep"]


def test_failed_strict_run_leaves_no_partial_output(lines, tmp_path, output):
    with pytest.raises(Exception, match="no year from 2008 to 2009"):
        publish_yearly_reports(lines, output, years=YearRange(2008, 2009), strict=True)
    assert os.listdir(tmp_path) == []


@pytest.mark.parametrize(
    "query", [yearly_top_words_reports, top_words_by_feed, rank_saved_counts]
)
def test_writes_one_report_per_group_in_rank_order(spark, odd_dir, output, query):
    ranking = query(spark, odd_dir, output).collect()
    reports = read_reports(f"{output}/reports").values()
    assert len(reports) == sum(row.rank == 1 for row in ranking)
    assert all(
        parse_ranks(text) == list(range(1, text.count("\n") + 1)) for text in reports
    )
    report_lines = sorted(line for text in reports for line in text.splitlines())
    assert report_lines == sorted(f"{row.rank}:{row.word},{row.cnt}" for row in ranking)


@pytest.mark.parametrize("query", [rank_saved_counts, merge_saved_counts])
def test_invalid_saved_counts_are_quarantined(spark, odd_dir, output, query):
    query(spark, odd_dir, output)
    reason_counts_df = (
        spark.read.parquet(f"{output}/invalid_counts").groupBy("reason").count()
    )
    assert rows(reason_counts_df) == [
        ("bad_year", 3),
        ("count_not_positive", 2),
        ("not_a_word", 6),
    ]


def test_year_audit_quarantines_invalid_lines_and_counts_by_status(
    spark, lines, stop, output
):
    audit_years(lines.union(lines), output, stop, YearRange(2009, 2010))
    assert summary(output) == {
        "ok": 1,
        "too_short": 1,
        "not_a_year": 1,
        "out_of_range": 1,
    }
    assert rows(
        spark.read.parquet(f"{output}/quarantine").select("status", "line")
    ) == [
        ("not_a_year", "undated a"),
        ("out_of_range", "2008 b a B the"),
        ("too_short", None),
    ]


@pytest.mark.parametrize("query", [rank_vocabulary, rank_vocabulary_by_year])
def test_full_rankings_read_back_in_rank_order(spark, sample_dir, output, query):
    query(spark, sample_dir, output)
    files = sorted(Path(output).rglob("part-*"))
    assert len(files) > 1
    for folder in {file.parent for file in files}:
        parts = [
            pq.ParquetFile(file).read()["rank"]
            for file in files
            if file.parent == folder
        ]
        ranks = [rank for part in parts for rank in part.to_pylist()]
        assert ranks == list(range(1, len(ranks) + 1))


def test_token_table_is_partitioned_by_year(spark, sample_dir, output):
    token_table(spark, sample_dir, output)
    assert len(list(Path(output).glob("year=*"))) == 10


def test_inverted_index_maps_word_to_all_line_ids(spark, stop, output):
    lines_df = create_lines_df(
        spark, ["hot hot" + " rare" * (n == 7) for n in range(250)]
    )
    index_df = write_index(
        build_index(lines_df.union(lines_df), stop, block_size=100), output
    )
    assert rows(index_df) == [
        ("hot", 0, list(range(100)), 200),
        ("hot", 1, list(range(100, 200)), 200),
        ("hot", 2, list(range(200, 250)), 100),
        ("rare", 0, [7], 1),
    ]
    assert rows(find_lines_with_word(index_df, "hot")) == [(n,) for n in range(250)]


def test_index_blocks_are_not_split_at_partition_or_batch_boundaries(spark, stop):
    texts = [
        " ".join("a" * n for n in range(1, 9) if line_id % n == 0)
        for line_id in range(400)
    ]
    with session_settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "5"}):
        index = rows(build_index(create_lines_df(spark, texts), stop, block_size=7))
    assert index == [
        ("a" * n, block_no, list(ids), len(ids))
        for n in range(1, 9)
        for block_no, ids in enumerate(batched(range(0, 400, n), 7))
    ]


def test_overlong_group_label_is_mapped_to_its_partition_dir(spark, output):
    lines_df = spark.createDataFrame(
        [("x" * 300, "a"), ("short", "b")], "feed STRING, line STRING"
    )
    publish_group_reports(lines_df, output, "feed")
    ((label, partition_value),) = rows(
        spark.read.parquet(f"{output}/reports/_labels/*")
    )
    assert label == "x" * 300
    expected = {"feed=short": "1:b,1\n", f"feed={partition_value}": "1:a,1\n"}
    assert read_reports(f"{output}/reports") == expected


def test_count_file_reports_use_fixed_file_names(spark, tmp_path):
    records = [
        ("2008b", 2**31 - 1),
        ("2008b", 2),
        ("2008B", 1),
        ("2008a", 1),
        ("2016z", 1),
    ]
    records += [("word", 4), ("2017late", 1), ("2009wrapped", -5), ("2009two words", 1)]
    counts_path = str(tmp_path / "counts")
    write_sequence_counts(
        spark.createDataFrame(records, "word STRING, cnt BIGINT"), counts_path
    )

    def read_report_files(folder):
        return {
            file.name: file.read_bytes() for file in (tmp_path / folder).glob("*.txt")
        }

    main(["rank", counts_path, str(tmp_path / "yearly"), "--by-year", "-k", "2"])
    assert read_report_files("yearly") == {
        "problem2_out2008.txt": b"1:b,2147483649\n2:B,1\n",
        "problem2_out2016.txt": b"1:z,1\n",
    }
    invalid_df = spark.read.parquet(str(tmp_path / "yearly/invalid_counts"))
    assert rows(invalid_df.drop("reason")) == sorted(records[5:])

    overall_df = run_count_file_reports(spark, counts_path, str(tmp_path / "overall"))
    assert rows(overall_df) == [("problem1_out.txt", 1, "1:word,4")]
    with pytest.raises(FileExistsError):
        run_count_file_reports(spark, counts_path, str(tmp_path / "overall"))
    out_of_range_options = {"by_year": True, "years": YearRange(1990, 1991)}
    empty_df = run_count_file_reports(
        spark, counts_path, str(tmp_path / "none"), **out_of_range_options
    )
    assert rows(empty_df) == [] and read_report_files("none") == {}


def test_sequence_files_store_text_keys_and_32_bit_counts(spark, tmp_path):
    counts_df = spark.createDataFrame(
        [("a", 1), ("b", 2**31 - 1)], "word STRING, cnt BIGINT"
    )
    write_sequence_counts(counts_df, str(tmp_path / "fits"))
    header = next((tmp_path / "fits").glob("part-*")).read_bytes()[:80]
    assert (
        header.startswith(b"SEQ")
        and b"io.Text" in header
        and b"io.IntWritable" in header
    )
    loaded_df = read_sequence_counts(spark, str(tmp_path / "fits"))
    assert rows(loaded_df.drop("count_key")) == rows(counts_df)
    with pytest.raises(Exception, match="does not fit in 32 bits for b"):
        write_sequence_counts(
            counts_df.withColumn("cnt", counts_df.cnt + 1), str(tmp_path / "overflows")
        )


RESUMED_REPORTS = {
    "scope=all": "1:a,3\n2:b,2\n",
    "scope=2008": "1:b,2\n2:a,1\n",
    "scope=2009": "1:a,1\n2:c,1\n",
}


@pytest.fixture
def resumable_run(spark, tmp_path, output):
    (tmp_path / "in.txt").write_text("\n".join(filter(None, TEXTS)))
    (tmp_path / "stop").write_text("the")
    source = str(tmp_path / "in.txt")
    stop_lists = [str(tmp_path / "stop")]
    return partial(
        resumable.publish_resumable_reports, spark, source, output, stop_lists, k=2
    )


def test_uninterrupted_resumable_run_cleans_up_intermediate_counts(
    resumable_run, output
):
    resumable_run()
    assert read_reports(f"{output}/reports") == RESUMED_REPORTS
    assert sorted(p.name for p in Path(output).glob("[!.]*")) == [
        "ranking",
        "reports",
        "run.json",
    ]


def test_resuming_with_different_options_or_input_raises(resumable_run, tmp_path):
    resumable_run()
    with pytest.raises(FileExistsError):
        resumable_run(k=3)
    (tmp_path / "in.txt").write_text("2008 other words")
    with pytest.raises(FileExistsError):
        resumable_run()


@pytest.mark.parametrize("step", ["write_counts", "write_table", "write_reports"])
def test_resumable_run_recovers_after_interruption(
    resumable_run, output, monkeypatch, step
):
    original_step = getattr(resumable, step)

    def run_then_interrupt(*args, **kwargs):
        original_step(*args, **kwargs)
        raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(resumable, step, run_then_interrupt)
        resumable_run()

    # Once the counts are complete, resuming must not re-read the input lines.
    if step != "write_counts":
        monkeypatch.delattr(resumable, "read_lines")
    resumable_run()
    assert read_reports(f"{output}/reports") == RESUMED_REPORTS
    assert not list(Path(output).glob("counts-*"))


def test_cli_generates_reports_from_files(spark, tmp_path):
    (tmp_path / "in.txt").write_text("1999 The end, the END\n2001 start\n")
    (tmp_path / "in.csv").write_text('date,headline\n2010-01-01,"end\nof the end"\n')
    (tmp_path / "stop").write_text("the\n")

    def run_cli(command, source, *options):
        output = tmp_path / f"out{len(os.listdir(tmp_path))}"
        main([command, str(tmp_path / source), str(output), *options])
        return read_reports(output / "reports")

    common_args = ["--ignore-case", "--stop-list", str(tmp_path / "stop")]
    assert run_cli("top", "in.txt", "-k", "2") == {".": "1:END,1\n2:The,1\n"}
    assert run_cli("top", "in.txt", *common_args) == {".": "1:end,2\n2:start,1\n"}
    assert run_cli("yearly", "in.txt", *common_args, "--years", "1990-2000") == {
        "year=1999": "1:end,2\n"
    }
    assert run_cli("yearly", "in.csv", *common_args, "--csv") == {
        "year=2010": "1:end,2\n2:of,1\n"
    }


def test_cli_runs_grouped_reports_and_named_queries(spark, odd_dir, tmp_path, capsys):
    table_path = f"{odd_dir}/documents.parquet"
    main(
        [
            "grouped",
            table_path,
            str(tmp_path / "langs"),
            "--group",
            "lang",
            "--text",
            "text",
        ]
    )
    assert set(read_reports(tmp_path / "langs/reports")) == {
        "lang=EN",
        "lang=en",
        "lang=unknown",
    }
    main(["query", "kept_word_totals", odd_dir, str(tmp_path / "totals")])
    assert pq.read_table(tmp_path / "totals").num_rows == 4
    main(["queries"])
    assert "word_lifespans" in capsys.readouterr().out
