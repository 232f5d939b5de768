"""Detect side effects of the simple tokenizer: merged case variants, word fragments and markup."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    btrim,
    col,
    count,
    count_if,
    explode,
    inline,
    lit,
    split,
    struct,
    upper,
    when,
)

from wordtide.functions.numbers import most_frequent, sum_where
from wordtide.functions.text import letter_runs, lower_case, remove_markup
from wordtide.operators.counts import count_words, sum_counts
from wordtide.operators.ranking import REPORT_SIZE, top_k
from wordtide.operators.tokens import kept_tokens, tokenize
from wordtide.operators.word_set import WordSet
from wordtide.sources.tables import read_corpus, read_table

# Punctuation that may surround a word without making it a fragment.
OUTER_PUNCTUATION = ".,:;!?'\"()"


def find_case_variants(lines: DataFrame, stop_words: WordSet) -> DataFrame:
    """Return one row per lower-cased word that has more than one case variant.

    A high ``upper_cnt`` together with ``is_stop`` indicates an acronym that a case-insensitive run
    drops as a stop word.
    """
    spellings = count_words(tokenize(lines)).withColumnRenamed("word", "spelling")
    words = spellings.groupBy(lower_case("spelling").alias("word")).agg(
        F.sum("cnt").alias("total"),
        count("*").alias("spelling_cnt"),
        most_frequent("spelling").alias("top_spelling"),
        F.max("cnt").alias("top_cnt"),
        sum_where(col("spelling") == upper("spelling")).alias("upper_cnt"),
    )
    return stop_words.flag(
        words.filter("spelling_cnt > 1").withColumnRenamed("total", "cnt"), "is_stop"
    )


def find_fragments(lines: DataFrame, min_count: int = 3) -> DataFrame:
    """Find words that mostly occur as fragments of longer chunks, with their most common source.

    A chunk is a space-delimited token with its outer punctuation stripped, such as ``don't`` or
    ``u.s``. Chunks are aggregated first, so each distinct one is tokenized only once.
    """
    raw_chunks = lines.select(explode(split(lower_case("line"), " ")).alias("piece"))
    chunks = raw_chunks.groupBy(
        btrim("piece", lit(OUTER_PUNCTUATION)).alias("chunk")
    ).agg(count("*").alias("cnt"))
    sources = sum_counts(
        chunks.withColumn("word", explode(letter_runs("chunk"))), ["chunk"]
    )
    fragment_count = when(col("word") != col("chunk"), col("cnt")).otherwise(0)
    return (
        sources.withColumn("fragments", fragment_count)
        .groupBy("word")
        .agg(
            F.sum("cnt").alias("cnt"),
            F.sum("fragments").alias("fragment_cnt"),
            most_frequent("chunk", "fragments").alias("top_source"),
            F.max("fragments").alias("source_cnt"),
        )
        .filter((col("cnt") >= min_count) & (col("fragment_cnt") * 2 > col("cnt")))
    )


def rank_without_markup(
    lines: DataFrame, stop_words: WordSet, k: int = REPORT_SIZE
) -> DataFrame:
    """Return the top ``k`` words after removing markup, with their original counts in ``raw_cnt``.

    Most lines have no markup, so they are tokenized once and contribute to both counts.
    """

    def build_variant(text_col: str, clean: bool, raw: bool) -> Column:
        flags = lit(clean).alias("is_clean"), lit(raw).alias("is_raw")
        return struct(col(text_col).alias("line"), *flags)

    variants = when(
        col("clean") == col("line"), array(build_variant("line", clean=True, raw=True))
    ).otherwise(
        array(
            build_variant("clean", clean=True, raw=False),
            build_variant("line", clean=False, raw=True),
        )
    )
    texts = lines.select("line", remove_markup("line").alias("clean")).select(
        inline(variants)
    )
    counts = (
        kept_tokens(texts, stop_words)
        .groupBy("word")
        .agg(count_if("is_clean").alias("cnt"), count_if("is_raw").alias("raw_cnt"))
    )
    return top_k(counts.filter("cnt > 0"), k)


def case_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the words merged by case folding, to catch acronyms that become stop words.

    Returns ``(word, cnt, spelling_cnt, top_spelling, top_cnt, upper_cnt, is_stop)``.
    """
    return find_case_variants(*read_corpus(spark, data_dir))


def fragment_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trace unexpected report entries such as ``s`` or ``amp`` back to their source text.

    Returns ``(word, cnt, fragment_cnt, top_source, source_cnt)``.
    """
    return find_fragments(read_table(spark, data_dir, "news_lines"))


def decoded_top_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the top 100 words with scraper markup removed, alongside their raw counts.

    Returns ``(rank, word, cnt, raw_cnt)``.
    """
    return rank_without_markup(*read_corpus(spark, data_dir))
