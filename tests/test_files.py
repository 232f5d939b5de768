"""Tests for the text folder, stop list and CSV readers, and the jobs that use them."""

import gzip
import random
import re
import zlib
from collections import Counter
from pathlib import Path

import pytest

from tests.support import (
    reference_ranking,
    reference_tokenize,
    reference_year,
    read_rows,
    rows,
    session_settings,
    summary,
    create_table_df,
)
from wordtide import read_lines, read_stop_words, union_stop_words
from wordtide.plans.ingest.csv_lines import convert_csv_export
from wordtide.plans.ingest.folders import load_text_folder, read_text_folder
from wordtide.plans.reports.files import (
    folder_top_words,
    folder_yearly_top_words,
    run_yearly_reports,
)
from wordtide.sources import csv_export, text_files
from wordtide.sources.csv_export import read_csv_records
from wordtide.sources.inputs import read_csv_lines, read_stop_entries
from wordtide.streaming.ingest import stream_folder_ingest

CORRUPT_FILES = ["checksum.gz", "cut.gz", "plain.gz"]


def reference_split_lines(text):
    lines = re.split("\r\n|\r|\n", text)
    return lines if lines[-1] else lines[:-1]


def reference_read_folder(data_dir):
    """Return ``(file_id, line)`` pairs for the folder, decoded with the standard library."""
    lines = []
    for file_id, name, content in (
        row.values() for row in read_rows(data_dir, "text_files")
    ):
        try:
            content = gzip.decompress(content) if name.endswith(".gz") else content
        except (OSError, EOFError, zlib.error):
            continue
        if not name.startswith(("_", ".")):
            text = content.decode("utf-8", "replace").removeprefix(
                "\N{BYTE ORDER MARK}"
            )
            lines += [(file_id, line) for line in reference_split_lines(text)]
    return lines


def test_read_text_folder_matches_reference(spark, data_dir):
    assert rows(read_text_folder(spark, data_dir)) == sorted(
        reference_read_folder(data_dir)
    )


def test_streaming_ingest_accounts_for_every_line(spark, data_dir):
    lines = reference_read_folder(data_dir)
    expected = Counter(
        (file_id, str(reference_year(line) or "rejected")) for file_id, line in lines
    )
    assert rows(stream_folder_ingest(spark, data_dir)) == sorted(
        (*key, count) for key, count in expected.items()
    )


def test_folder_reports_match_reference_counts(spark, data_dir):
    stop_words = {
        e
        for row in read_rows(data_dir, "stop_files")
        for e in reference_split_lines(row["file_text"])
    }
    lines = [line for _, line in reference_read_folder(data_dir)]

    def build_ranking(texts):
        return reference_ranking(
            Counter(
                word for line in texts for word in reference_tokenize(line, stop_words)
            )
        )

    assert rows(folder_top_words(spark, data_dir)) == [
        (rank, word, cnt, f"{rank}:{word},{cnt}")
        for rank, word, cnt in build_ranking(lines)
    ]
    assert rows(folder_yearly_top_words(spark, data_dir)) == [
        (year, *row)
        for year in range(2008, 2017)
        for row in build_ranking(line for line in lines if reference_year(line) == year)
    ]


def test_corrupt_gzip_files_are_reported(spark, odd_dir, output):
    read_text_folder(spark, odd_dir, output)
    unreadable = spark.read.parquet(f"{output}/unreadable_files").collect()
    assert sorted(row.file_name for row in unreadable) == CORRUPT_FILES


@pytest.mark.parametrize("held_bytes", [1 << 20, 0], ids=["held", "streamed"])
def test_folder_on_disk_matches_text_files_table(
    spark, odd_dir, tmp_path, monkeypatch, held_bytes
):
    monkeypatch.setattr(text_files, "MAX_HELD_GZIP_BYTES", held_bytes)
    for file_id, name, content in (
        row.values() for row in read_rows(odd_dir, "text_files")
    ):
        (tmp_path / str(file_id)).mkdir()
        (tmp_path / str(file_id) / name).write_bytes(content)
    result = read_lines(spark, str(tmp_path))
    expected = Counter(line for _, line in reference_read_folder(odd_dir))
    assert Counter(row.line for row in result.lines.collect()) == expected
    unreadable = result.set_aside("unreadable_files").collect()
    assert sorted(row.file_name for row in unreadable) == CORRUPT_FILES


def test_only_files_with_gz_extension_are_decompressed(spark, tmp_path):
    names = ["a.deflate", "b.bz2", "c.GZ", "d.gzip", "e.zst", "f.snappy", "g [1].lz4"]
    for name in names:
        (tmp_path / name).write_text(f"{name}\n")
    assert rows(read_lines(spark, str(tmp_path)).lines.select("line")) == [
        (n,) for n in names
    ]


@pytest.mark.parametrize("job", [run_yearly_reports, load_text_folder])
def test_job_decompresses_input_once_for_all_outputs(spark, tmp_path, monkeypatch, job):
    inflate = text_files._inflate
    file_count = spark.sparkContext.accumulator(0)

    def count_files(batches):
        for batch in batches:
            file_count.add(len(batch))
            yield batch

    monkeypatch.setattr(
        text_files,
        "_inflate",
        lambda df: inflate(df.mapInArrow(count_files, df.schema)),
    )
    (tmp_path / "in").mkdir()
    (tmp_path / "in/good.gz").write_bytes(gzip.compress(b"2008 a\nundated\nundated\n"))
    (tmp_path / "in/bad.gz").write_text("made up to be unreadable")
    output = str(tmp_path / "out")
    job(spark, str(tmp_path / "in"), output)
    assert file_count.value == 2
    unreadable_df = spark.read.parquet(f"{output}/unreadable_files")
    assert rows(unreadable_df.select("file_name")) == [("bad.gz",)]
    if job is run_yearly_reports:
        assert summary(output) == {
            "kept_words": 1,
            "unreadable_files": 1,
            "lines_without_year": 2,
        }


def test_read_lines_accepts_single_file_or_glob(spark, tmp_path):
    (tmp_path / "a.txt").write_text("a\n")
    (tmp_path / "a.txt.gz").write_bytes(gzip.compress(b"zipped\n"))
    (tmp_path / "b.log").write_text("b\n")

    def read(pattern):
        lines_df = read_lines(spark, f"{tmp_path}/{pattern}").lines
        return sorted(row.line for row in lines_df.collect())

    assert read("a.txt") == ["a"]
    assert read("a.txt.gz") == ["zipped"]
    assert read("a.*") == ["a", "zipped"]
    with pytest.raises(Exception, match="PATH_NOT_FOUND"):
        read("missing")


def test_chunked_gzip_decompression_preserves_line_boundaries(spark, monkeypatch):
    monkeypatch.setattr(text_files, "PIECE_CHARACTERS", 7)
    text = (
        "".join("x" * (n % 11) + ["\r\n", "\n", "\r"][n % 3] for n in range(200))
        + "end"
    )
    files_df = create_table_df(
        spark, "text_files", [(1, "a.gz", gzip.compress(text.encode()))]
    )
    lines_df = text_files.unpack_text_files(files_df).lines
    assert [row.line for row in lines_df.collect()] == reference_split_lines(text)


@pytest.mark.parametrize("held_bytes", [50, 1 << 20])
def test_truncated_gzip_yields_no_lines_regardless_of_size(
    spark, tmp_path, monkeypatch, held_bytes
):
    monkeypatch.setattr(text_files, "MAX_HELD_GZIP_BYTES", held_bytes)
    monkeypatch.setattr(text_files, "PIECE_CHARACTERS", 1_000)
    lines = [str(number) for number in range(50_000)]
    compressed = gzip.compress("\n".join(lines).encode())
    (tmp_path / "huge [1].gz").write_bytes(compressed)
    (tmp_path / "cut.gz").write_bytes(compressed[:-2_000])
    (tmp_path / "small.gz").write_bytes(gzip.compress(b"one"))
    result = read_lines(spark, str(tmp_path))
    assert sorted(row.line for row in result.lines.collect()) == sorted([*lines, "one"])
    assert rows(result.set_aside("unreadable_files").select("file_name")) == [
        ("cut.gz",)
    ]


def test_stop_list_bom_is_preserved_from_file_and_table(spark, tmp_path):
    text = "\N{BYTE ORDER MARK}the\r\nof"
    (tmp_path / "list").write_bytes(text.encode())
    stop_files_df = create_table_df(spark, "stop_files", [("list", text)])
    stop_files_df.write.parquet(str(tmp_path / "lists.parquet"))
    for path in ("list", "lists.parquet"):
        entries_df = read_stop_entries(spark, [str(tmp_path / path)]).select("word")
        assert rows(entries_df) == [("of",), ("\N{BYTE ORDER MARK}the",)]


def test_stop_files_are_read_verbatim_and_unioned(spark, tmp_path):
    (tmp_path / "a").write_bytes(b"the\r\nu\nx\r\r\n of \r\nthe\nlast")
    (tmp_path / "b").write_bytes(b"the\n")
    (tmp_path / "c").write_bytes(b"")
    entries_df = union_stop_words(
        read_stop_entries(spark, [str(tmp_path / name) for name in "abc"])
    )
    assert rows(entries_df) == [
        ("", 1),
        (" of ", 1),
        ("last", 1),
        ("the", 2),
        ("u", 1),
        ("x", 1),
    ]


def test_unreadable_stop_file_raises(spark, tmp_path):
    (tmp_path / "broken.gz").write_text("not gzip")
    (tmp_path / "_hidden").write_text("the")
    with pytest.raises(FileNotFoundError):
        read_stop_words(spark, [str(tmp_path / "missing")])
    with pytest.raises(FileNotFoundError):
        read_stop_words(spark, [str(tmp_path)])
    with pytest.raises(ValueError, match="hidden"):
        read_stop_words(spark, [str(tmp_path / "_hidden")])
    with pytest.raises(Exception, match="FAILED_READ_FILE"):
        read_stop_words(spark, [str(tmp_path / "broken.gz")])


def test_csv_conversion_writes_dated_lines_and_quarantines_invalid_records(
    spark, tmp_path, output
):
    # The invalid records are synthetic test data.
    csv_path = tmp_path / "export.csv"
    csv_path.write_bytes(
        b"date,headline\r\n"
        b'2010-01-02,"two\r\nlines, ""quoted"""\r\n'
        b"2010-01-03, back\\slash \r\n"
        b"2010-01-04,\r\n"
        b"2010-02-30,no such day\r\n"
        b"2010-01-05,one,too many\r\n"
        b"lonely\r\n"
    )
    convert_csv_export(spark, str(csv_path), output)
    output_text = "".join(
        file.read_text() for file in sorted(Path(output, "lines").glob("part-*"))
    )
    assert sorted(output_text.splitlines()) == [
        '2010/01/02 two lines, "quoted"',
        "2010/01/03  back\\slash ",
        "2010/01/04 ",
    ]
    rejected_df = spark.read.parquet(f"{output}/rejected_records").select(
        "csv_text", "status"
    )
    assert rows(rejected_df) == [
        ("2010-01-05,one,too many", "malformed"),
        ("2010-02-30,no such day", "bad_date"),
        ("lonely", "malformed"),
    ]


def test_csv_records_are_parsed_across_splits_and_after_unclosed_quote(spark, tmp_path):
    # The malformed records are synthetic test data.
    records = ["date,headline"] + 40 * [
        '2010-01-01,"first\n2011-01-01,looks like a record\n\n""last"""',
        '2010-01-02,"\nstarts with a line break"',
        '2010-01-03,"unclosed',
        "2010-01-04,plain",
        '2010-01-05,"quoted"',
        '2010-01-06,stray quote"',
        '2010-01-07,"ends in a\ncomma,"',
        "",
    ]
    (tmp_path / "export.csv").write_text("".join(f"{record}\n" for record in records))
    with session_settings(spark, {"spark.sql.files.maxPartitionBytes": "301"}):
        actual = rows(read_csv_records(spark, str(tmp_path / "export.csv")))
    assert [text for *_, text in actual] == records
    assert [line_no for _, line_no, _ in actual[:4]] == [1, 2, 6, 8]


@pytest.mark.parametrize("line_end", ["\n", "\r\n", "\r"])
def test_well_formed_csv_records_round_trip(spark, tmp_path, line_end):
    rng = random.Random(line_end)
    parts = ["a", ",", '""', "\n", "\n", "\r\n", "\r", "2011-01-01,", " "]

    def make_quoted_field():
        return '"' + "".join(rng.choices(parts, k=rng.randrange(6))) + '"'

    records = [
        '2010-01-01,"first\n2011-01-01,""quoted"" end"',
        '2010-01-02,"a\n2012-05-05,inner\n2013-01-01,"',
    ]
    for _ in range(2_000):
        date = rng.choice([*4 * ["2010-01-03"], "", make_quoted_field()])
        records.append(
            f"{date},{rng.choice(['bare', make_quoted_field(), make_quoted_field()])}"
        )
    (tmp_path / "export.csv").write_bytes(line_end.join(records).encode())
    with session_settings(spark, {"spark.sql.files.maxPartitionBytes": "3001"}):
        actual = rows(read_csv_records(spark, str(tmp_path / "export.csv")))
    assert [text for *_, text in actual] == records


def test_quote_exceeding_max_record_lines_is_treated_as_unclosed(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(csv_export, "MAX_RECORD_LINES", 2)
    lines = ['2010-01-01,"open', "2010-01-02,plain", '2010-01-03,stray"']
    (tmp_path / "export.csv").write_text("\n".join(lines))
    actual = rows(read_csv_records(spark, str(tmp_path / "export.csv")))
    assert [text for *_, text in actual] == lines


def test_csv_file_and_parquet_table_yield_same_lines(
    spark, larger_sample_dir, tmp_path
):
    texts = [
        row["csv_text"] or "" for row in read_rows(larger_sample_dir, "csv_records")
    ]
    (tmp_path / "export.csv").write_bytes("\r\n".join(texts).encode())
    from_table = read_csv_lines(spark, f"{larger_sample_dir}/csv_records.parquet")
    from_file = read_csv_lines(spark, str(tmp_path / "export.csv"))
    assert rows(from_file.lines.select("line")) == rows(from_table.lines.select("line"))
