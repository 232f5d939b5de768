"""Tests for persisted tables under repeated, overlapping and interrupted updates."""

from pathlib import Path

import pytest
from pyspark.sql.functions import col, every, raise_error, when

from tests.support import at, create_lines_df, read_reports, rows, create_table_df
from wordtide.operators.word_set import NO_STOP_WORDS
from wordtide.plans.upkeep.deliveries import upsert_delivery
from wordtide.plans.upkeep.fixes import CorrectedCounts
from wordtide.plans.upkeep.refresh import refresh_reports
from wordtide.sinks import versioned, yearly
from wordtide.sinks.periodic import PeriodicTable
from wordtide.sinks.yearly import YearlyCounts, YearlyReports
from wordtide.streaming import fixes as live_fixes


def create_counts_df(spark, *records):
    return spark.createDataFrame(list(records), "year INT, word STRING, cnt BIGINT")


def read_current_reports(output_dir):
    return {
        file.name: file.read_text()
        for file in Path(output_dir, "reports/current").iterdir()
    }


def test_upsert_delivery_is_idempotent(spark, output):
    table = YearlyCounts(spark, output)
    table.replace(
        create_counts_df(spark, (2008, "old", 1), (2008, "both", 2**31)), "start"
    )
    delivery_df = create_lines_df(spark, ["2008 both new"])
    expected = [
        (2008, "both", 2**31, 1, 2**31 + 1),
        (2008, "new", 0, 1, 1),
        (2008, "old", 1, 0, 1),
    ]
    for _ in range(2):
        assert (
            rows(upsert_delivery(table, delivery_df, NO_STOP_WORDS, "a/b c"))
            == expected
        )
        assert rows(table.read()) == [
            (year, word, cnt) for year, word, *_, cnt in expected
        ]


def test_failed_write_leaves_table_unchanged(spark, output):
    table = YearlyCounts(spark, output)
    table.add(create_counts_df(spark, (2008, "a", 1)), "first")
    increments_df = create_counts_df(spark, (2008, "a", 1), (2008, "b", 2))
    failing_expr = when(col("word") == "b", raise_error("lost")).otherwise(col("cnt"))
    with pytest.raises(Exception, match="lost"):
        table.apply(increments_df.withColumn("cnt", failing_expr), "second")
    assert rows(table.read()) == [(2008, "a", 1)]
    table.add(increments_df, "second")
    assert rows(table.read()) == [(2008, "a", 2), (2008, "b", 2)]


def test_snapshots_preserve_rows_and_idempotency(spark, output, monkeypatch):
    monkeypatch.setattr(versioned, "CHANGES_PER_SNAPSHOT", 2)
    table = YearlyCounts(spark, output)
    changes = [("gone", 1), ("kept", 1), ("gone", -1), ("kept", 1), ("late", 1)]
    for _ in range(2):
        for change_id, (word, increment) in enumerate(changes):
            table.add(create_counts_df(spark, (2008, word, increment)), str(change_id))
    assert rows(table.read()) == [(2008, "kept", 2), (2008, "late", 1)]
    assert sum(version.is_snapshot for version in table.versions()) == 2


def test_fixes_are_applied_incrementally(spark, output):
    lines_df = create_lines_df(spark, ["2008 first stays", "2008 stays"])
    corrected = CorrectedCounts(lines_df.union(lines_df), NO_STOP_WORDS, output)

    def apply_fixes(delivery_id, *fixes):
        return rows(
            corrected.apply(create_table_df(spark, "line_fixes", fixes), delivery_id)
        )

    year_change_fix = (1, 0, at(5), False, "2009 second")
    unmatched_fix = (2, 99, at(5), True, None)
    expected = [(2008, "first", 2, 0), (2008, "stays", 4, 2), (2009, "second", 0, 2)]
    assert apply_fixes("monday", year_change_fix, unmatched_fix) == expected
    assert apply_fixes("monday", year_change_fix, unmatched_fix) == expected
    assert apply_fixes("resent", year_change_fix) == []
    assert apply_fixes("outdated", (3, 0, at(4), False, "2010 older")) == []
    assert rows(corrected.counts.read()) == [(2008, "stays", 2), (2009, "second", 2)]

    assert apply_fixes("withdrawal", (4, 0, at(6), True, None)) == [
        (2009, "second", 2, 0)
    ]
    assert apply_fixes("restoral", (5, 0, at(7), False, "2008 stays")) == [
        (2008, "stays", 2, 4)
    ]
    assert rows(corrected.counts.read()) == [(2008, "stays", 4)]
    assert rows(corrected.unknown.read().select("fix_id")) == [(2,)]


def test_refresh_rewrites_only_affected_years_and_is_idempotent(spark, output):
    lines_df = create_lines_df(
        spark, ["2008 a", "2009 a a a b b c", "2009 c c c", "2010 123"]
    )
    refresh_reports(lines_df, output, NO_STOP_WORDS, before=at(2), k=2)
    rank_changes_df = refresh_reports(lines_df, output, NO_STOP_WORDS, k=2)
    assert rows(rank_changes_df) == [(2009, 1, "c", 4, None), (2009, 2, "a", 3, 1)]
    assert rows(refresh_reports(lines_df, output, NO_STOP_WORDS, k=2)) == []

    reports = YearlyReports(spark, f"{output}/reports")
    _, latest_version = reports.versions()
    assert read_reports(f"{reports.path}/{latest_version.folder_name}") == {
        "year=2009": "1:c,4\n2:a,3\n"
    }
    assert rows(reports.read()) == [
        (2008, 1, "a", 1),
        (2009, 1, "c", 4),
        (2009, 2, "a", 3),
    ]
    assert read_current_reports(output) == {
        "2008.txt": "1:a,1\n",
        "2009.txt": "1:c,4\n2:a,3\n",
    }


def test_refresh_recovers_from_failure_during_report_swap(spark, output, monkeypatch):
    lines_df = create_lines_df(spark, ["2008 a", "2009 b", "2008 c c"])
    refresh_reports(lines_df, output, NO_STOP_WORDS, before=at(2))
    original_stat = Path(output, "reports/current/2009.txt").stat()
    with monkeypatch.context() as patch, pytest.raises(NameError):
        patch.delattr(yearly, "copy_over")
        refresh_reports(lines_df, output, NO_STOP_WORDS)
    assert read_current_reports(output)["2008.txt"] == "1:a,1\n"
    refresh_reports(lines_df, output, NO_STOP_WORDS)
    assert read_current_reports(output) == {
        "2008.txt": "1:c,2\n2:a,1\n",
        "2009.txt": "1:b,1\n",
    }
    assert (
        Path(output, "reports/current/2009.txt").stat().st_mtime_ns
        == original_stat.st_mtime_ns
    )


def test_read_periods_scans_few_files_regardless_of_history_length(
    spark, output, monkeypatch
):
    monkeypatch.setattr(versioned, "CHANGES_PER_SNAPSHOT", 3)
    listing_calls = []
    child_names = versioned.child_names
    monkeypatch.setattr(
        versioned,
        "child_names",
        lambda *args: listing_calls.append(args) or child_names(*args),
    )

    def open_table():
        merge_fn = versioned.sum_per_key("day")
        return PeriodicTable(spark, output, "day INT, cnt BIGINT", "day", 1, merge_fn)

    writer = open_table()
    for day in range(24):
        writer.apply(
            spark.sql(f"VALUES ({day}, 1L), (-1, 1L)").toDF("day", "cnt"),
            f"batch-{day}",
        )
    assert len(listing_calls) == 1

    cold_period_df = open_table().read_periods({2})
    hot_period_df = open_table().read_periods({-1})
    assert rows(cold_period_df) == [(2, 1)] and len(cold_period_df.inputFiles()) == 1
    assert (
        rows(hot_period_df) == [(-1, 1), (-1, 1), (-1, 22)]
        and len(hot_period_df.inputFiles()) == 3
    )
    assert rows(open_table().read()) == [(-1, 24), *((day, 1) for day in range(24))]
    latest_snapshot = sorted(Path(output).glob("*-snapshot-*"))[-1]
    assert len(list(latest_snapshot.glob("part=*"))) == 4


def test_applying_fixes_reads_only_affected_buckets(spark, output, monkeypatch):
    monkeypatch.setattr(live_fixes, "LINES_PER_BUCKET", 10)
    lines_df = create_lines_df(spark, 100 * ["2008 old"])
    corrected = live_fixes.IndexedCorrectedCounts(lines_df, NO_STOP_WORDS, output)
    stored_df = spark.read.parquet(f"{output}/lines")
    bucket_flags_df = stored_df.groupBy("bucket").agg(every(col("line_id") != 7))
    unaffected_buckets = [
        bucket for bucket, is_unaffected in bucket_flags_df.collect() if is_unaffected
    ]
    for file in (
        f
        for b in unaffected_buckets
        for f in Path(output, f"lines/bucket={b}").glob("part-*")
    ):
        file.write_text("made up to fail any read")
    fixes_df = create_table_df(spark, "line_fixes", [(1, 7, at(), False, "2008 new")])
    changes_df = corrected.apply(fixes_df, "monday")
    assert len(unaffected_buckets) == 10
    assert rows(changes_df) == [(2008, "new", 0, 1), (2008, "old", 100, 99)]


def test_refresh_recovers_from_failure_before_report_write(spark, output, monkeypatch):
    def raise_interrupted(*_):
        raise InterruptedError

    lines_df = create_lines_df(spark, ["2008 a", "2009 b"])
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(YearlyReports, "follow", raise_interrupted)
        refresh_reports(lines_df, output, NO_STOP_WORDS, before=at(1))
    rank_changes_df = refresh_reports(lines_df, output, NO_STOP_WORDS)
    assert rows(rank_changes_df) == [(2008, 1, "a", 1, None), (2009, 1, "b", 1, None)]
