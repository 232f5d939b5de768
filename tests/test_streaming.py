"""Tests for streaming jobs under interruptions, restarts and out-of-order input."""

import os
import random
from itertools import count
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.functions import unix_seconds

from tests.odd_tables import build_edge_case_tables
from tests.support import (
    create_arrow_table,
    at,
    read_reports,
    rows,
    session_settings,
    create_table_df,
    write_data_folder,
)
from wordtide.cli import main
from wordtide.operators.word_set import NO_STOP_WORDS
from wordtide.streaming import ingest
from wordtide.streaming.arrivals import read_table_stream
from wordtide.streaming.counts import (
    LiveYearlyReports,
    RunningCounts,
    stream_running_counts,
)
from wordtide.streaming.emerging import EmergingWords
from wordtide.streaming.feeds import DailyFeedTotals
from wordtide.streaming.lateness import WatermarkedDailyCounts
from wordtide.streaming.sliding import SlidingTopWords
from wordtide.streaming.waves import CoverageSessions


@pytest.fixture(scope="module")
def shuffled_dir(tmp_path_factory):
    tables = build_edge_case_tables()
    for name in ("news_lines", "line_fixes"):
        random.Random(3).shuffle(tables[name])
    return write_data_folder(tmp_path_factory.mktemp("shuffled"), **tables)


@pytest.fixture
def deliver(spark, tmp_path):
    """Write ``(line_id, hours, line)`` rows to a new input file and run a job on pending input."""
    input_dir, file_ids = tmp_path / "inbox", count()
    input_dir.mkdir()

    def write_and_process(job, *lines, backdated=False):
        records = [(line_id, "wire", at(hours), line) for line_id, hours, line in lines]
        file = input_dir / f"{next(file_ids)}.parquet"
        pq.write_table(create_arrow_table("news_lines", records), file)
        if backdated:
            os.utime(file, (1, 1))
        return job.catch_up(
            read_table_stream(spark, str(input_dir), "news_lines", files_per_batch=1)
        )

    return write_and_process


def hours_since_start(col_name):
    return (unix_seconds(col_name) - int(at().timestamp())) / 3600


def test_multi_file_table_is_streamed_in_place(spark, tmp_path, output):
    table_dir = tmp_path / "news_lines.parquet"
    table_dir.mkdir()
    for i in range(6):
        lines = create_arrow_table("news_lines", [(i, None, at(), "word")])
        pq.write_table(lines, table_dir / f"{i}.parquet")
    pq.write_table(
        create_arrow_table("stop_words", []), tmp_path / "stop_words.parquet"
    )
    assert stream_running_counts(spark, str(tmp_path), output).first().cnt == 6
    assert len(list(Path(output, "counts").glob("version=*"))) == 3
    assert not Path(output, "backfill").exists()


def test_running_query_picks_up_new_files(spark, tmp_path, output):
    input_dir = tmp_path / "inbox"
    input_dir.mkdir()
    job = RunningCounts(spark, output, NO_STOP_WORDS)
    (query,) = job.start(
        read_table_stream(spark, str(input_dir), "news_lines", 1),
        interval="0.1 seconds",
    )
    try:
        for i in (1, 2):
            pq.write_table(
                create_arrow_table("news_lines", [(i, None, at(), "a")]),
                input_dir / "_new",
            )
            (input_dir / "_new").rename(input_dir / f"{i}.parquet")
            # The first call may return after a trigger that listed the directory before the rename.
            query.processAllAvailable()
            query.processAllAvailable()
            assert rows(job.result().select("cnt")) == [(i,)]
    finally:
        query.stop()


def test_live_report_includes_prior_counts_of_newly_ranked_word(spark, output, deliver):
    job = LiveYearlyReports(spark, output, NO_STOP_WORDS, k=1)
    deliver(job, (1, 0, "2008 a a a b b"), (2, 0, "2009 c"), (3, 0, "undated"))
    assert rows(deliver(job, (4, 1, "2008 b b"))) == [
        (2008, 1, "b", 4),
        (2009, 1, "c", 1),
    ]
    latest_version_dir = job.reports.versions()[-1].folder_name
    assert read_reports(f"{output}/reports/{latest_version_dir}") == {
        "year=2008": "1:b,4\n"
    }
    assert Path(output, "reports/current/2008.txt").read_text() == "1:b,4\n"
    assert rows(spark.read.parquet(f"{output}/lines_without_year").select("line")) == [
        ("undated",)
    ]


def test_redelivered_rows_are_deduplicated_after_restart(spark, output, deliver):
    deliver(DailyFeedTotals(spark, output, NO_STOP_WORDS), (1, 0, "two words"))
    totals_df = deliver(
        DailyFeedTotals(spark, output, NO_STOP_WORDS),
        (1, 0, "two words"),
        (2, 23, None),
    )
    assert rows(totals_df) == [("wire", at().date(), 2, 2)]


def test_late_rows_are_written_to_side_table(spark, output, deliver):
    job = WatermarkedDailyCounts(spark, output, NO_STOP_WORDS)
    daily_df = deliver(
        job, (1, 71, "2012/03/01 early"), (2, 72, "2012/03/01 tardy tardy")
    )
    assert rows(daily_df) == [(at().date(), 1, 1, 1, 2, "early", "tardy")]
    assert rows(spark.read.parquet(f"{output}/late").select("line_id")) == [(2,)]


def test_late_row_merges_two_sessions(spark, output, deliver):
    job = CoverageSessions(
        spark, output, create_table_df(spark, "watch_terms", [(1, "Big storm")])
    )
    columns = hours_since_start("first_at"), hours_since_start("last_at"), "line_cnt"
    sessions_df = deliver(
        job, (1, 0, "big storm"), (2, 48, "big storm, big storm"), (3, 24, "storm big")
    )
    assert rows(sessions_df.select(*columns)) == [(0, 0, 1), (48, 48, 1)]
    assert rows(deliver(job, (4, 24, "a BIG-storm")).select(*columns)) == [(0, 48, 3)]


def test_late_rows_update_and_retract_alert(spark, output, deliver):
    job = EmergingWords(spark, output, NO_STOP_WORDS)

    def collect_alerts(*lines):
        return rows(
            deliver(job, *lines).select(
                "word", hours_since_start("first_at"), hours_since_start("alert_at")
            )
        )

    assert (
        collect_alerts(*((n, n, "new new") for n in range(1, 5)), (1, 1, "new new"))
        == []
    )
    assert collect_alerts((1, 1, "new new"), (5, 9, "new")) == [("new", 1, 9)]
    assert collect_alerts((6, 0, "new")) == [("new", 0, 4)]
    assert collect_alerts((7, -200, "new")) == []


def test_ingest_loads_each_file_exactly_once(spark, tmp_path, output):
    input_dir = tmp_path / "inbox"
    input_dir.mkdir()
    (input_dir / "a.txt").write_text("2008 first\nundated\n")
    (input_dir / "_b.txt").write_text("2009 second\n")
    main(["ingest", str(input_dir), output])
    (input_dir / "_b.txt").rename(input_dir / "b.txt")
    (input_dir / "c.gz").write_text("not gzip")
    main(["ingest", str(input_dir), output, "--files-per-batch", "1"])

    def read_output_rows(table, *columns):
        return rows(
            spark.read.parquet(f"{output}/{table}").select("file_name", *columns)
        )

    assert read_output_rows("lines", "year") == [("a.txt", 2008), ("b.txt", 2009)]
    assert read_output_rows("quarantine", "line") == [("a.txt", "undated")]
    assert read_output_rows("unreadable_files") == [("c.gz",)]


def test_late_file_with_old_mtime_is_counted(spark, output, deliver):
    deliver(RunningCounts(spark, output, NO_STOP_WORDS), (1, 0, "fresh"))
    counts_df = deliver(
        RunningCounts(spark, output, NO_STOP_WORDS), (2, 0, "old"), backdated=True
    )
    assert rows(counts_df.select("word", "cnt")) == [("fresh", 1), ("old", 1)]


def test_text_file_with_old_mtime_is_ingested_once_in_parallel(
    spark, tmp_path, output, monkeypatch
):
    input_dir = tmp_path / "inbox"
    original_move = ingest.move
    input_dir.mkdir()
    (input_dir / "fresh.txt").write_text("2008 fresh\n")
    main(["ingest", str(input_dir), output])
    (input_dir / "old [1].txt").write_text("2009 old\n" * 1_000 + "undated\n")
    os.utime(input_dir / "old [1].txt", (1, 1))

    def move_then_fail(*args):
        original_move(*args)
        raise RuntimeError("power cut")

    with session_settings(spark, {"spark.sql.files.maxPartitionBytes": "2000"}):
        with monkeypatch.context() as patch, pytest.raises(
            StreamingQueryException, match="cut"
        ):
            patch.setattr(ingest, "move", move_then_fail)
            main(["ingest", str(input_dir), output])
        main(["ingest", str(input_dir), output])
    summary_df = ingest.FolderIngest(spark, output).result().select("scope", "line_cnt")
    assert rows(summary_df) == [("2008", 1), ("2009", 1_000), ("rejected", 1)]
    assert len(list(Path(output, "lines").glob("*/year=2009/part-*"))) == 5


@pytest.mark.parametrize(
    ("job_class", "table"), [(DailyFeedTotals, "seen"), (SlidingTopWords, "slots")]
)
def test_small_batch_reads_only_affected_day_partitions(
    spark, output, deliver, job_class, table
):
    job = job_class(spark, output, NO_STOP_WORDS)
    before = rows(deliver(job, *((day, 72 * day, "word") for day in range(20))))
    partitions = sorted(Path(output, table).glob("*/part=*"))
    for file in (
        file for partition in partitions[:-1] for file in partition.glob("part-*")
    ):
        file.write_text("made up to fail any read")
    after = rows(deliver(job, (99, 72 * 19, "word")))
    assert len(partitions) == 20 and len(after) == len(before)
    assert (after[0][-1], before[-1][-1], after[-1][-1]) == (1, 1, 2)
