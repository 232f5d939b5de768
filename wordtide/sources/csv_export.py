"""Read the raw headline CSV export: ``yyyy-MM-dd,headline`` records with RFC 4180 quoting."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    col,
    collect_list,
    concat,
    count,
    explode,
    expr,
    first,
    inline,
    lit,
    monotonically_increasing_id,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    replace,
    rtrim,
    sequence,
    sort_array,
    struct,
    when,
)
from pyspark.sql.types import StringType, StructField, StructType

from wordtide.functions.dates import NEWS_YEARS, YearRange, parse_iso_date
from wordtide.functions.text import decode_utf8
from wordtide.operators.joins import broadcast_if_small
from wordtide.operators.ranking import number_rows
from wordtide.session import checkpoint

RECORD_SCHEMA = StructType(
    [StructField("date", StringType()), StructField("headline", StringType())]
)
HEADER = ",".join(RECORD_SCHEMA.names)
REJECTED_RECORDS = "rejected_records"
REJECTED_STATUSES = ("malformed", "bad_date")

# Possessive quantifiers prevent a regex stack overflow on very long fields.
QUOTED_TEXT_PATTERN = '[^"]*+(?:""[^"]*+)*+'
FIELD_PATTERN = rf'(?:"{QUOTED_TEXT_PATTERN}"|[^,"\r\n]*+)'
RECORD_PATTERN = rf"^({FIELD_PATTERN}),({FIELD_PATTERN})\z"

# Match the first, middle and last lines of a multiline record. A line can match both first and last.
FIRST_LINE_PATTERN = rf'^(?:{FIELD_PATTERN},)*+"{QUOTED_TEXT_PATTERN}\z'
MIDDLE_LINE_PATTERN = (
    rf'^{QUOTED_TEXT_PATTERN}(?:",(?:{FIELD_PATTERN},)*+"{QUOTED_TEXT_PATTERN})?\z'
)
LAST_LINE_PATTERN = rf'^{QUOTED_TEXT_PATTERN}"(?:,{FIELD_PATTERN})*+\z'

# A record must fit in one row. A quote spanning more lines than this is treated as unclosed.
MAX_RECORD_LINES = 100_000


def read_csv_records(spark: SparkSession, path: str) -> DataFrame:
    """Read CSV files as ``(file_name, line_no, csv_text)``, one row per record, headers included.

    A record is multiline if a quote left open on one line is closed by the next unescaped quote;
    its embedded line endings are preserved. Every other line is its own record, so an unclosed
    quote corrupts only one record. Spark's multiline reader would also consume the following
    records, and would read each file in a single task. This reader splits files at line feeds and
    only shuffles the text of multiline records.
    """
    lines = _read_numbered_lines(spark, path)
    multiline_index = broadcast_if_small(checkpoint(_find_multiline_records(lines)))
    joined = lines.join(multiline_index, ["file_name", "line_no"], "left")

    sorted_lines = sort_array(collect_list(struct("line_no", "text")))["text"]
    multiline_groups = joined.filter("first IS NOT NULL").groupBy("file_name", "first")
    single_line_records = joined.filter("first IS NULL").select(
        "file_name", "line_no", "text"
    )
    records = single_line_records.union(
        multiline_groups.agg(array_join(sorted_lines, ""))
    )
    return records.select(
        "file_name", "line_no", _strip_line_ending("text").alias("csv_text")
    )


def _read_numbered_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read ``(file_name, line_no, text)`` with line endings intact, without shuffling the text."""
    terminated = concat(decode_utf8(col("value")), lit("\n"))
    line_text = explode(
        regexp_extract_all(terminated, lit(r"[^\r\n]*+(?:\r\n?|\n)"), 0)
    )
    lines = spark.read.text(path, lineSep="\n").select(
        col("_metadata.file_path").alias("file_name"),
        col("_metadata.file_block_start").alias("split"),
        line_text.alias("text"),
    )
    lines = checkpoint(lines.withColumn("place", monotonically_increasing_id()))
    splits = lines.groupBy("file_name", "split").agg(
        count("*").alias("size"), F.max("place").alias("last_place")
    )
    last_line_no = F.sum("size").over(Window.partitionBy("file_name").orderBy("split"))
    offsets = splits.select(
        "file_name", "split", (last_line_no - splits.last_place).alias("shift")
    )
    return lines.join(
        broadcast_if_small(checkpoint(offsets)), ["file_name", "split"]
    ).select("file_name", (col("place") + col("shift")).alias("line_no"), "text")


def _find_multiline_records(lines: DataFrame) -> DataFrame:
    """Map each ``line_no`` in a multiline record to the record's starting line, ``first``.

    Only lines with an unescaped quote matter. An ambiguous line closes a quote if one is open and
    otherwise opens one, so after each unambiguous line they alternate between the two roles.
    """
    text = _strip_line_ending("text")
    line_no = col("line_no")
    quoted = lines.filter(
        col("text").contains('"') & ~text.rlike(MIDDLE_LINE_PATTERN)
    ).select(
        "file_name",
        "line_no",
        text.rlike(FIRST_LINE_PATTERN).alias("may_open"),
        text.rlike(LAST_LINE_PATTERN).alias("may_close"),
    )
    quoted = quoted.withColumn("is_clear", expr("int(NOT (may_open AND may_close))"))
    window = Window.partitionBy("file_name", "clear_lines").orderBy("line_no")
    opens_quote = col("opens")
    closes_quote = col("may_close") & ~col("opens")
    return (
        number_rows(
            checkpoint(quoted), ["file_name"], ["line_no"], {"clear_lines": "is_clear"}
        )
        .withColumn(
            "opens",
            first("may_open").over(window) == (count("*").over(window) % 2 == 1),
        )
        .groupBy("file_name", col("rank") - closes_quote.cast("int"))
        .agg(
            F.min(when(opens_quote, line_no)).alias("first"),
            F.min(when(closes_quote, line_no)).alias("last"),
        )
        .filter(col("last") - col("first") < MAX_RECORD_LINES)
        .select(
            "file_name", "first", explode(sequence("first", "last")).alias("line_no")
        )
    )


def _strip_line_ending(text: str) -> Column:
    return rtrim(text, lit("\r\n"))


def parse_csv_records(records: DataFrame, years: YearRange = NEWS_YEARS) -> DataFrame:
    """Validate each ``csv_text``, adding its ``status`` and, if that is ``'ok'``, a dated ``line``.

    The other statuses are ``'header'``, ``'malformed'`` (not exactly two correctly quoted fields)
    and ``'bad_date'`` (not a valid date within ``years``). Validation uses a regex because
    ``from_csv`` silently repairs broken quoting.
    """
    text, date = col("csv_text"), col("date")
    fields = struct(
        *(_unquote(regexp_extract(text, RECORD_PATTERN, group)) for group in (1, 2))
    )
    record = when(text.rlike(RECORD_PATTERN), fields.cast(RECORD_SCHEMA))
    line = concat(
        replace(date, lit("-"), lit("/")),
        lit(" "),
        regexp_replace("headline", r"[\r\n]+", " "),
    )

    def build_result(status: str, line: Column | None = None) -> Column:
        return struct(
            lit(status).alias("status"), lit(line).cast("string").alias("line")
        )

    validation_result = (
        when(text == HEADER, build_result("header"))
        .when(date.isNull(), build_result("malformed"))
        .when(parse_iso_date(date, years).isNull(), build_result("bad_date"))
        .otherwise(build_result("ok", line))
    )
    # Use single-row generators, since Spark would inline a plain expression into later filters.
    parsed = records.select("*", inline(array(record)))
    return parsed.select(*records.columns, inline(array(validation_result)))


def rejected_records(parsed: DataFrame) -> DataFrame:
    """Return the parsed records to quarantine, with their raw text and status."""
    return parsed.filter(col("status").isin(*REJECTED_STATUSES)).drop("line")


def _unquote(field: Column) -> Column:
    return replace(regexp_replace(field, r'^"|"\z', ""), lit('""'), lit('"'))
