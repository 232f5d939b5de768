"""Pass a DataFrame's text column to Python in bounded-size chunks.

Texts are never split across chunks, so task memory scales with the longest single text rather than
the partition size. Texts are transferred as UTF-8 bytes, and nulls are treated as empty.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, arrow_udf, coalesce, col, inline, lit
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from wordtide.llm.arrays import sizes_to_offsets, run_start_mask

# Small enough for the arrays built from a chunk to fit in the CPU cache.
CHUNK_BYTES = 1 << 18
MAX_CHUNK_ROWS = 1 << 12

# Spark's default 64 MB batch is buffered off-heap several times per task.
BATCH_BYTES_CONF_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"
BATCH_BYTES = 1 << 22


def text_bytes() -> Column:
    """Return the ``text`` column as non-null binary, as expected by `pieces`."""
    return coalesce(col("text").cast("binary"), lit(b"")).alias("text")


def limit_arrow_batch_size(df: DataFrame) -> DataFrame:
    """Lower the session's Arrow batch size limit unless already set, and return ``df``."""
    if df.sparkSession.conf.get(BATCH_BYTES_CONF_KEY, None) is None:
        df.sparkSession.conf.set(BATCH_BYTES_CONF_KEY, BATCH_BYTES)
    return df


def decoded(text: bytes) -> str:
    """Decode UTF-8 text, substituting replacement characters for invalid bytes."""
    return text.decode(errors="replace")


def pieces(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[tuple[pa.RecordBatch, list[bytes]]]:
    """Split batches into chunks, yielding the non-text columns and the texts of each chunk."""
    for batch in batches:
        weights = (
            pc.binary_length(batch["text"]).to_numpy() + CHUNK_BYTES // MAX_CHUNK_ROWS
        )
        starts = np.flatnonzero(
            run_start_mask(sizes_to_offsets(weights)[:-1] // CHUNK_BYTES)
        )
        for start, end in pairwise([*starts.tolist(), len(batch)]):
            chunk = batch.slice(start, end - start)
            yield chunk.drop_columns("text"), chunk["text"].to_pylist()


def annotate(
    docs: DataFrame,
    batch_fn: Callable[[list[bytes]], Sequence[Sequence]],
    schema_ddl: str,
) -> DataFrame:
    """Add the columns declared in ``schema_ddl`` by applying ``batch_fn`` to each chunk of texts.

    Input columns with the same names are replaced. Only the text is sent to Python, once, and no
    shuffle is required.
    """
    schema = StructType.fromDDL(schema_ddl)
    fields = list(to_arrow_schema(schema))

    def annotate_chunk(texts: list[bytes]) -> pa.Array:
        arrays = [
            pa.array(v, field.type)
            for v, field in zip(batch_fn(texts), fields, strict=True)
        ]
        return pa.StructArray.from_arrays(arrays, fields=fields)

    @arrow_udf(schema)
    def annotate_udf(texts: pa.Array) -> pa.Array:
        results = [
            annotate_chunk(chunk)
            for _, chunk in pieces([pa.record_batch({"text": texts})])
        ]
        return pa.chunked_array(results, pa.struct(fields)).combine_chunks()

    # Wrap the UDF in a generator so a downstream filter on the new columns cannot run it twice.
    new_columns = inline(array(annotate_udf(text_bytes())))
    return limit_arrow_batch_size(docs).drop(*schema.names).select("*", new_columns)
