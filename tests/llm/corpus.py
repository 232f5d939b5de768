"""Small synthetic corpora and pure Python references for tokenization and shingling."""

from __future__ import annotations

import random
import re
from collections import Counter
from itertools import product

import pyarrow as pa
from pyspark.sql.functions import spark_partition_id

from tests.support import session_settings

NO_COALESCE_CONF = {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
DOCUMENTS_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "lang": pa.string(),
        "source": pa.string(),
    }
)
VOCABULARY = [
    "".join(letters) for letters in product("bdgklmnprst", "aeiou", "bdgklmn", "aeiou")
]


def documents_table(rows) -> pa.Table:
    """Build a table from ``(doc_id, text, lang, source)`` rows, padding short rows with nulls."""
    return pa.Table.from_pylist(
        [dict(zip(DOCUMENTS_SCHEMA.names, row)) for row in rows], DOCUMENTS_SCHEMA
    )


def documents(spark, rows):
    return spark.createDataFrame(documents_table(rows)).coalesce(2)


def create_texts_df(spark, texts):
    return documents(spark, enumerate(texts))


def generate_text(seed, n_words: int) -> str:
    return " ".join(random.Random(seed).choices(VOCABULARY, k=n_words))


def replace_random_words(text: str, n_edits: int, seed) -> str:
    """Replace ``n_edits`` randomly chosen words with random vocabulary words."""
    rng, words = random.Random(seed), text.split()
    for index in rng.sample(range(len(words)), n_edits):
        words[index] = rng.choice(VOCABULARY)
    return " ".join(words)


def reference_tokenize(
    text: str | None, pattern: str = r"[^\x20\x09-\x0D]+"
) -> list[str]:
    return re.findall(pattern, (text or "").encode().lower().decode())


def reference_shingles(words: list[str], width: int = 5) -> set[tuple[str, ...]]:
    starts = range(max(1, len(words) - width + 1)) if words else ()
    return {tuple(words[start : start + width]) for start in starts}


def max_partition_fraction(df) -> float:
    """Return the fraction of rows in the largest partition, with AQE coalescing disabled."""
    with session_settings(df.sparkSession, NO_COALESCE_CONF):
        partition_ids = (
            df.withColumn("task", spark_partition_id()).toArrow()["task"].to_pylist()
        )
    return max(Counter(partition_ids).values()) / len(partition_ids)


def collect_column_by_id(df, column: str) -> list:
    """Collect one column as a list, ordered by ``doc_id``."""
    table = df.select("doc_id", column).toArrow().sort_by("doc_id")
    return table[column].to_pylist()
