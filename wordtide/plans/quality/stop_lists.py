"""Measure the effect of the stop lists and suggest new stop words."""

from __future__ import annotations

from itertools import product

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_set,
    count,
    count_if,
    create_map,
    explode,
    inline_outer,
    lit,
    regexp_extract_all,
    struct,
    when,
)

from wordtide.functions.numbers import coalesce_to_zero, sum_where
from wordtide.functions.text import group_label, lower_case
from wordtide.operators.counts import count_words, sum_counts
from wordtide.operators.joins import build_totals_lookup
from wordtide.operators.ranking import REPORT_SIZE, score_order, top_k
from wordtide.operators.tokens import kept_tokens, tokenize
from wordtide.operators.word_set import WordSet
from wordtide.session import checkpoint, run_concurrently
from wordtide.sources.tables import read_corpus, read_table


def count_words_per_mode(lines: DataFrame, stop_words: WordSet) -> DataFrame:
    """Count total and distinct words for each combination of the case and stop-word options.

    The text is scanned once to count sequences of Unicode letters. These contain the words for
    both case settings, so the remaining steps process only the vocabulary.
    """
    raw_tokens = lines.select(
        explode(regexp_extract_all("line", lit(r"\p{L}+"), 0)).alias("word")
    )
    text_by_case = create_map(lit(True), "word", lit(False), lower_case("word"))
    variants = count_words(raw_tokens).select(
        "cnt", explode(text_by_case).alias("cased", "text")
    )
    counts = stop_words.flag(
        sum_counts(tokenize(variants, "text"), ["cased"]), "is_stop"
    )

    def aggregate_mode(case_sensitive: bool, skip_stop_words: bool) -> Column:
        is_counted = (col("cased") == case_sensitive) & ~(
            col("is_stop") & skip_stop_words
        )
        return struct(
            lit(case_sensitive).alias("case_sensitive"),
            lit(skip_stop_words).alias("skip_stop_words"),
            sum_where(is_counted).alias("input_words"),
            count_if(is_counted).alias("distinct_words"),
        )

    modes = array(
        *(aggregate_mode(*options) for options in product([True, False], repeat=2))
    )
    return counts.agg(modes.alias("modes")).select(inline_outer("modes"))


def audit_stop_lists(lines: DataFrame, entries: DataFrame) -> DataFrame:
    """Return each ``(list_name, word)`` entry with its ``copies``, ``hits`` and ``status``.

    The status is the first that applies: ``'cannot_match'`` if the entry is not all lower-case
    letters, ``'unused'`` if it has no hits, ``'shared'`` if it is also in another list, and
    otherwise ``'active'``.
    """
    stop_tokens = WordSet(entries).flag(kept_tokens(lines), "is_stop").filter("is_stop")
    hits = count_words(stop_tokens).withColumnRenamed("cnt", "hits")
    status = (
        when(~col("word").rlike(r"^[a-z]+\z"), "cannot_match")
        .when(col("hits").isNull(), "unused")
        .when(count("*").over(Window.partitionBy("word")) > 1, "shared")
        .otherwise("active")
    )
    return (
        entries.filter(col("word").isNotNull())
        .groupBy("list_name", "word")
        .agg(count("*").alias("copies"))
        .join(hits, "word", "left")
        .withColumn("status", status)
        .select(
            "list_name",
            "word",
            "copies",
            coalesce_to_zero("hits").alias("hits"),
            "status",
        )
    )


def rank_without_each_list(
    lines: DataFrame, entries: DataFrame, k: int = REPORT_SIZE
) -> DataFrame:
    """Rank the top ``k`` words with each list disabled in turn; ``usual_rank`` is the baseline.

    Disabling a list restores only the words exclusive to it, so one word count serves all lists:
    each list's exclusive words are ranked together with the baseline top ``k``.
    """
    counts = checkpoint(count_words(kept_tokens(lines)))
    list_names = entries.agg(collect_set("list_name")).scalar()
    baseline = (
        top_k(WordSet(entries).drop_from(counts), k)
        .select(
            "word", "cnt", col("rank").alias("usual_rank"), list_names.alias("lists")
        )
        .withColumn("list_name", explode("lists"))
        .drop("lists")
    )
    exclusive_words = (
        entries.groupBy("word")
        .agg(
            F.min("list_name").alias("list_name"), F.max("list_name").alias("last_list")
        )
        .filter("list_name = last_list")
    )
    restored_words = counts.join(exclusive_words, "word").drop("last_list")
    return top_k(
        baseline.unionByName(restored_words, allowMissingColumns=True), k, ["list_name"]
    )


def rank_evenly_distributed_words(
    lines: DataFrame, stop_words: WordSet, k: int = REPORT_SIZE
) -> DataFrame:
    """Rank non-stop words by ``even_cnt``, the part of their count spread evenly across feeds.

    Each feed's contribution is capped at the count expected from its size, so a word concentrated
    in one feed ranks low. Capped and uncapped feeds are summed separately, as integers, so row
    order cannot affect the score.
    """
    tokens = kept_tokens(lines.select(group_label("feed"), "line"), stop_words)
    counts = checkpoint(count_words(tokens, ["feed"]))
    feed_totals, word_totals = run_concurrently(
        lines.sparkSession,
        lambda: build_totals_lookup(counts, "feed", "feed_total"),
        lambda: build_totals_lookup(counts, "word", "word_total"),
    )

    word_share = col("word_total") / (feed_totals.total_weight or 1)
    is_capped = col("cnt") > word_share * col("feed_total")
    even_cnt = sum_where(~is_capped) + word_share * sum_where(is_capped, "feed_total")
    scored = (
        word_totals.join(feed_totals.join(counts))
        .groupBy("word", "word_total")
        .agg(count("*").alias("feed_cnt"), even_cnt.alias("even_cnt"))
        .withColumnRenamed("word_total", "cnt")
    )
    return top_k(scored, k, order=score_order("even_cnt", "word"))


def kept_word_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare word totals across the four combinations of the case and stop-word options.

    Returns ``(case_sensitive, skip_stop_words, input_words, distinct_words)``.
    """
    return count_words_per_mode(*read_corpus(spark, data_dir))


def stop_list_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify every stop-list entry by its effect, so unused and duplicate ones can be pruned.

    Returns ``(list_name, word, copies, hits, status)``.
    """
    lines = read_table(spark, data_dir, "news_lines")
    return audit_stop_lists(lines, read_table(spark, data_dir, "stop_words"))


def stop_list_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Show each stop list's impact by ranking the overall top 100 words without that list.

    Returns ``(list_name, rank, word, cnt, usual_rank)``.
    """
    lines = read_table(spark, data_dir, "news_lines")
    return rank_without_each_list(lines, read_table(spark, data_dir, "stop_words"))


def suggest_stop_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest 100 stop-word candidates: frequent words that are evenly distributed across feeds.

    Returns ``(rank, word, cnt, feed_cnt, even_cnt)``.
    """
    return rank_evenly_distributed_words(*read_corpus(spark, data_dir))
