"""Report queries that each run a corpus operator over full tables in a data directory."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    array_max,
    array_min,
    array_sort,
    col,
    concat_ws,
    crc32,
    lit,
    sha2,
    size,
    transform,
)

from wordtide.functions.numbers import coalesce_to_zero
from wordtide.llm.decontamination import find_benchmark_items
from wordtide.llm.jaccard import jaccard_components
from wordtide.llm.language import identify_languages, train_language_model
from wordtide.llm.licenses import scan_licenses
from wordtide.llm.line_templates import drop_template_lines
from wordtide.llm.mixing import Mix, SourceName, select_blocks
from wordtide.llm.personal_data import find_personal_data
from wordtide.llm.sharding import SlotMaps, record_size, shard_documents
from wordtide.llm.vector_search import quantized, top_inner_products
from wordtide.session import new_temp_path
from wordtide.sources.tables import get_table_path

N_SHARDS = 24
COUNTED_KINDS = ("email", "ip", "card", "phone")
VECTOR_SCALE = 64
QUERY_STRIDE = 20
N_NEIGHBOURS = 20


def read_input(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read a Parquet table from the data directory with all of its columns."""
    return spark.read.parquet(get_table_path(data_dir, table_name))


def cycling_weights(sources: Sequence[SourceName]) -> list[int]:
    """Assign the repeating weights 1, 2, 3, 1, 2, 3, ... to the sources in order."""
    return [1 + index % 3 for index in range(len(sources))]


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict every document's language, holding out 25% from training to measure accuracy.

    Columns: ``doc_id``, ``held_out``, ``lang_pred``, ``score``.
    """
    held_out = (crc32(col("doc_id").cast("string").cast("binary")) % 4).eqNullSafe(2)
    docs = read_input(spark, data_dir, "documents").withColumn("held_out", held_out)
    model = train_language_model(docs.filter(~col("held_out")))
    return identify_languages(docs, model).select(
        "doc_id", "held_out", "lang_pred", "score"
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mix sources by `cycling_weights` into a corpus of the same size, with up to three repeats.

    Columns: ``doc_id``, ``size``, ``source_size``, ``target``, ``taken``, ``source``, ``n_shards``
    (the number of shards containing words from the document).
    """
    docs = read_input(spark, data_dir, "documents")
    selected = select_blocks(docs, Mix(cycling_weights, n_shards=N_SHARDS))
    n_shards = size(array_distinct("spans.shard")).alias("n_shards")
    return selected.select(
        "doc_id", "size", "source_size", "target", "taken", "source", n_shards
    )


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign documents to 24 shards of roughly equal byte size.

    Columns: ``doc_id``, ``size``, ``text_crc32`` (0 for missing text), ``law`` (the balancing
    metric), ``shard``, ``slot`` (position within the shard), ``grown_shard`` (null, since IDs alone
    don't determine the assignment after adding shards), ``virtual_slot``, ``map_version``.
    """
    slot_maps = SlotMaps(spark, new_temp_path(spark, "slot-maps"))
    # Compute the size and checksum first to avoid shuffling the text.
    metric_cols = {"size": record_size(), "text_crc32": coalesce_to_zero(crc32("text"))}
    docs = read_input(spark, data_dir, "documents").withColumns(metric_cols)
    return shard_documents(docs, slot_maps, N_SHARDS).select(
        "doc_id",
        "size",
        "text_crc32",
        lit("bytes").alias("law"),
        "shard",
        col("position").alias("slot"),
        lit(None).cast("int").alias("grown_shard"),
        "virtual_slot",
        "map_version",
    )


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label every document with the licences that it mentions, grants or quotes.

    Columns: ``doc_id``, ``n_words``; for fixed-phrase mentions, ``n_base``, ``first_word`` and
    ``last_word`` (the earliest and latest start positions) and ``base_labels``; for all templates,
    ``labels`` and ``score`` (the maximum coverage).
    """

    def format_labels(labels_col: str) -> Column:
        return array_join(array_sort(array_distinct(labels_col)), ",")

    scanned = scan_licenses(read_input(spark, data_dir, "documents"))
    mentions = F.filter("licenses", lambda match: match.kind == "mention")
    return scanned.withColumn("mentions", mentions).select(
        "doc_id",
        "n_words",
        size("mentions").cast("long").alias("n_base"),
        array_min("mentions.first_word").alias("first_word"),
        array_max("mentions.first_word").alias("last_word"),
        format_labels("mentions.label").alias("base_labels"),
        format_labels("licenses.label").alias("labels"),
        coalesce_to_zero(array_max("licenses.coverage")).alias("score"),
    )


def documents_without_boilerplate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove the lines whose template recurs across documents.

    Columns: ``doc_id``, ``n_lines``, ``n_dropped``, and the cleaned ``text``.
    """
    docs = read_input(spark, data_dir, "documents").select("doc_id", "text")
    return drop_template_lines(docs).select("doc_id", "n_lines", "n_dropped", "text")


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the benchmark items contained in each document.

    Columns: ``doc_id``, ``contaminated``, ``n_items``, the maximum ``containment`` (0 if no item
    matches), and the comma-separated ``item_ids``.
    """
    docs, items = (
        read_input(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    n_items = size("benchmark_items").cast("long")
    return find_benchmark_items(docs.select("doc_id", "text"), items).select(
        "doc_id",
        (n_items > 0).alias("contaminated"),
        n_items.alias("n_items"),
        coalesce_to_zero(array_max("benchmark_items.containment")).alias("containment"),
        array_join(col("benchmark_items.item_id").cast("array<string>"), ",").alias(
            "item_ids"
        ),
    )


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the 20 nearest neighbours of every 20th embedding by quantised inner product.

    The query itself is excluded. Columns: ``query_id``, ``rank``, ``vec_id``, ``score``.
    """
    vector = quantized(col("embedding"), VECTOR_SCALE).alias("vector")
    vectors = read_input(spark, data_dir, "embeddings").select("vec_id", vector)
    queries = vectors.filter(col("vec_id") % QUERY_STRIDE == 0)
    return top_inner_products(queries, vectors, N_NEIGHBOURS)


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicate documents into connected components.

    Columns: ``doc_id``, ``n_shingles``, ``component_id``.
    """
    return jaccard_components(read_input(spark, data_dir, "documents"))


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the PII spans in every document.

    Columns: ``doc_id``, ``n_email``, ``n_ip``, ``n_card``, ``n_phone``, ``base_sha256`` (a digest
    of the spans of those four kinds), and all ``spans`` as comma-separated ``kind:start:end``.
    """

    def filter_spans(*kinds: str) -> Column:
        return F.filter("personal_data", lambda span: span.kind.isin(*kinds))

    def format_spans(spans: Column) -> Column:
        formatted = transform(
            spans, lambda span: concat_ws(":", span.kind, span.start, span.end)
        )
        return array_join(formatted, ",")

    return find_personal_data(read_input(spark, data_dir, "documents")).select(
        "doc_id",
        *(
            size(filter_spans(kind)).cast("long").alias(f"n_{kind}")
            for kind in COUNTED_KINDS
        ),
        sha2(format_spans(filter_spans(*COUNTED_KINDS)), 256).alias("base_sha256"),
        format_spans(col("personal_data")).alias("spans"),
    )
