"""Test data builders and pure-Python reference implementations of tokenization and ranking."""

from __future__ import annotations

import json
import re
import tempfile
from collections import Counter
from contextlib import contextmanager
from datetime import UTC, datetime, timedelta
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq

from wordtide import WordSet
from wordtide.plans.definitions import get_sql_definition
from wordtide.sources.tables import SCHEMAS, get_table_path

ARROW_TYPES = {
    "BIGINT": pa.int64(),
    "INT": pa.int32(),
    "STRING": pa.string(),
    "BOOLEAN": pa.bool_(),
    "BINARY": pa.binary(),
    "TIMESTAMP": pa.timestamp("us", "UTC"),
}


def at(hours: float = 0, microseconds: int = 0) -> datetime:
    """Return the timestamp at the given offset from 2012-03-01 00:00 UTC."""
    return datetime(2012, 3, 1, tzinfo=UTC) + timedelta(
        hours=hours, microseconds=microseconds
    )


def create_arrow_table(name: str, table_rows) -> pa.Table:
    fields = dict(field.split() for field in SCHEMAS[name].split(","))
    schema = pa.schema(
        {column: ARROW_TYPES[sql_type] for column, sql_type in fields.items()}
    )
    return pa.Table.from_pylist(
        [dict(zip(fields, row, strict=True)) for row in table_rows], schema
    )


def write_data_folder(data_dir: Path, **tables) -> str:
    """Write all standard tables as Parquet. Omitted tables are written empty."""
    data_dir.mkdir(exist_ok=True)
    for name in SCHEMAS:
        pq.write_table(
            create_arrow_table(name, tables.get(name, [])),
            get_table_path(str(data_dir), name),
        )
    return str(data_dir)


def read_rows(data_dir: str, name: str) -> list[dict]:
    return pq.read_table(get_table_path(data_dir, name)).to_pylist()


def create_table_df(spark, name: str, table_rows):
    return spark.createDataFrame(create_arrow_table(name, table_rows))


def create_lines_df(spark, texts):
    return create_table_df(
        spark, "news_lines", [(i, "wire", at(i), t) for i, t in enumerate(texts)]
    )


def create_stop_words(spark, *words) -> WordSet:
    return WordSet(
        create_table_df(spark, "stop_words", [("base", word) for word in words])
    )


@contextmanager
def session_settings(spark, settings: dict[str, str]):
    """Temporarily set Spark configs. On exit they revert to their defaults, not prior values."""
    for name, value in settings.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name in settings:
            spark.conf.unset(name)


def rows(df) -> list[tuple]:
    """Collect the rows of ``df`` as sorted tuples, with nulls last."""
    return sorted(
        map(tuple, df.collect()), key=lambda row: [(v is None, v) for v in row]
    )


def get_executed_plan_nodes(df) -> list:
    """Execute ``df`` and return its physical plan nodes, without expanding reused exchanges."""

    def seq_to_list(scala_seq):
        return [scala_seq.apply(i) for i in range(scala_seq.size())]

    def walk(node):
        yield node
        if node.nodeName() == "AdaptiveSparkPlan":
            children = [node.executedPlan()]
        elif node.nodeName().endswith("QueryStage"):
            children = [node.plan()]
        else:
            children = seq_to_list(node.children()) + seq_to_list(node.subqueries())
        for child in children:
            yield from walk(child)

    df.collect()
    return list(walk(df._jdf.queryExecution().executedPlan()))


def count_shuffled_rows(spark, build_df) -> int:
    """Count shuffle records written by all stages while building and collecting ``build_df()``."""
    sc = spark.sparkContext._jsc.sc()
    jvm = spark.sparkContext._jvm
    spark_conf = sc.getConf()
    for option in ("compress", "rolling.enabled"):
        spark_conf.set(f"spark.eventLog.{option}", "false")
    with tempfile.TemporaryDirectory() as log_dir:
        log_uri = jvm.java.net.URI(Path(log_dir).as_uri())
        hadoop_conf = sc.hadoopConfiguration()
        listener = jvm.org.apache.spark.scheduler.EventLoggingListener(
            "events", sc.applicationAttemptId(), log_uri, spark_conf, hadoop_conf
        )
        sc.listenerBus().waitUntilEmpty()
        listener.start()
        sc.addSparkListener(listener)
        try:
            build_df().collect()
            sc.listenerBus().waitUntilEmpty()
        finally:
            sc.removeSparkListener(listener)
            listener.stop()
        events = Path(log_dir, "events").read_text()
    return sum(map(int, re.findall(r'"Shuffle Records Written":(\d+)', events)))


def read_reports(output_dir) -> dict[str, str]:
    """Return report text keyed by subdirectory, asserting that no other text files exist."""
    files = sorted(Path(output_dir).rglob("*.txt"))
    assert {file.name for file in files} <= {"report.txt"}
    return {
        str(file.parent.relative_to(output_dir)): file.read_bytes().decode()
        for file in files
    }


def summary(output_dir: str) -> dict:
    return json.loads(Path(output_dir, "summary.json").read_text())


def reference_tokenize(text: str | None, stop_words=frozenset()) -> list[str]:
    return [
        word
        for word in re.findall("[a-z]+", (text or "").lower())
        if word not in stop_words
    ]


def reference_year(text: str | None) -> int | None:
    return int(text[:4]) if re.match("20(0[89]|1[0-6])", text or "") else None


def reference_ranking(counts: Counter, k: int = 100) -> list[tuple]:
    ordered = sorted(counts.items(), key=lambda item: (-item[1], item[0]))
    return [(rank, word, cnt) for rank, (word, cnt) in enumerate(ordered[:k], start=1)]


def reference_corpus(data_dir: str, distinct: bool = False) -> list[dict]:
    """Return the headline rows with added ``year`` and ``kept`` (non-stop-word tokens) fields."""
    stop_words = {row["word"] for row in read_rows(data_dir, "stop_words")}
    corpus = [
        {
            **row,
            "year": reference_year(row["line"]),
            "kept": reference_tokenize(row["line"], stop_words),
        }
        for row in read_rows(data_dir, "news_lines")
    ]
    return (
        list({row["line_id"]: row for row in corpus}.values()) if distinct else corpus
    )


def assert_matches_definition(result_df, query, data_dir: str) -> None:
    """Assert that the schema and rows of ``result_df`` match the query's SQL definition."""
    with duckdb.connect() as conn:
        for name in SCHEMAS:
            conn.read_parquet(get_table_path(data_dir, name)).create_view(name)
        expected = _normalize_for_comparison(
            conn.sql(get_sql_definition(query)).to_arrow_table()
        )
    actual = _normalize_for_comparison(result_df.toArrow())
    assert actual.schema == expected.schema
    assert len(actual) == len(expected)
    for name in actual.column_names:
        if pa.types.is_floating(actual[name].type):
            np.testing.assert_allclose(
                actual[name], expected[name], 1e-9, 1e-9, err_msg=name
            )
        else:
            assert actual[name].to_pylist() == expected[name].to_pylist(), name


def _normalize_for_comparison(table: pa.Table) -> pa.Table:
    def normalize_column(column):
        if pa.types.is_list(column.type):
            return pc.binary_join(column.cast(pa.list_(pa.string())), ",")
        return column.cast(pa.int64()) if pa.types.is_timestamp(column.type) else column

    table = pa.table(
        {name: normalize_column(table[name]) for name in table.column_names}
    )
    sort_cols = [
        field.name for field in table.schema if not pa.types.is_floating(field.type)
    ]
    return table.sort_by([(name, "ascending") for name in sort_cols])
