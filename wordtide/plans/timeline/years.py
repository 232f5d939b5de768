"""Compare word frequencies across years using the ``(year, word, cnt)`` table.

The yearly top-``k`` rankings have at most ``k`` rows per year, which bounds the size of every
broadcast in this module.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    collect_list,
    count,
    desc,
    explode,
    lit,
    log,
    sqrt,
    struct,
    try_divide,
    when,
)

from wordtide.functions.dates import NEWS_YEARS, YearRange
from wordtide.functions.numbers import exact_product, coalesce_to_zero, sum_where
from wordtide.operators.counts import count_words, total_counts, yearly_counts
from wordtide.operators.ranking import REPORT_SIZE, score_order, top_k
from wordtide.operators.tokens import kept_tokens
from wordtide.operators.years import extract_year
from wordtide.session import checkpoint
from wordtide.sources.tables import read_corpus


def pivot_by_year(
    counts: DataFrame, k: int = REPORT_SIZE, years: YearRange = NEWS_YEARS
) -> DataFrame:
    """Return the overall top ``k`` words with one count column per year.

    ``years_in_top`` is the number of years in which the word ranks in the top ``k``. Counts with a
    null year contribute to the overall ranking and are reported in ``cnt_no_year``.
    """
    year = col("year")
    pivoted = (
        _with_yearly_rank(checkpoint(counts), k)
        .groupBy("word")
        .agg(
            F.sum("cnt").alias("total"),
            *(sum_where(year == y).alias(f"cnt_{y}") for y in years.each()),
            sum_where(year.isNull()).alias("cnt_no_year"),
            count("rank").cast("int").alias("years_in_top"),
        )
    )
    return top_k(pivoted.withColumnRenamed("total", "cnt"), k)


def compute_rank_changes(
    counts: DataFrame, k: int = REPORT_SIZE, years: YearRange = NEWS_YEARS
) -> DataFrame:
    """Compute year-over-year rank changes for words in either year's top ``k``."""
    counts = checkpoint(counts)
    top_words = top_k(counts, k, ["year"]).select("word").distinct()
    history = _with_yearly_rank(counts, k).join(broadcast(top_words), "word")
    is_previous = col("years_later") == 1
    rank = col("rank")
    prev_rank = col("prev_rank")
    movement = (
        when(prev_rank.isNull(), "entered")
        .when(rank.isNull(), "left")
        .when(rank < prev_rank, "up")
        .when(rank > prev_rank, "down")
        .otherwise("same")
    )
    return (
        history.select("word", "year", rank.alias("place"), col("cnt").alias("uses"))
        .withColumn("years_later", explode(lit([0, 1])))
        .groupBy((col("year") + col("years_later")).alias("year"), "word")
        .agg(
            F.max(when(~is_previous, col("place"))).alias("rank"),
            F.max(when(is_previous, col("place"))).alias("prev_rank"),
            sum_where(~is_previous, "uses").alias("cnt"),
            sum_where(is_previous, "uses").alias("prev_cnt"),
        )
        .filter(col("year").between(years.first + 1, years.last))
        .filter(rank.isNotNull() | prev_rank.isNotNull())
        .withColumn("movement", movement)
    )


def rank_distinctive(counts: DataFrame, k: int = REPORT_SIZE) -> DataFrame:
    """Rank each year's top ``k`` overrepresented words by log-likelihood against other years."""
    totals = total_counts(counts, ["year"]).withColumn(
        "other_total", F.sum("total").over(Window.partitionBy()) - col("total")
    )
    cnt, other_cnt = col("cnt"), col("other_cnt")
    total = col("total")
    other_total = col("other_total")
    overall_share = (cnt + other_cnt) / (total + other_total)

    def log_likelihood_term(observed: Column, corpus_size: Column) -> Column:
        term = observed * log(try_divide(observed, corpus_size * overall_share))
        return when(observed > 0, term).otherwise(0.0)

    score = 2 * (
        log_likelihood_term(cnt, total) + log_likelihood_term(other_cnt, other_total)
    )
    scored = (
        counts.withColumn(
            "other_cnt", F.sum("cnt").over(Window.partitionBy("word")) - cnt
        )
        .join(broadcast(totals), "year")
        .filter(exact_product(cnt, other_total) > exact_product(other_cnt, total))
        .select("year", "word", "cnt", "other_cnt", score.alias("score"))
    )
    return top_k(scored, k, ["year"], score_order("score", "word"))


def compare_years(counts: DataFrame, k: int = REPORT_SIZE) -> DataFrame:
    """Compute vocabulary overlap, top-``k`` overlap, Jaccard and cosine similarity per year pair.

    Each count is paired only with the same word's counts in later years, so the number of years
    bounds the work per word, and a word that occurs in a single year produces no pairs.
    """
    counts = checkpoint(counts)
    cnt = col("cnt").cast("double")
    ranked_counts = _with_yearly_rank(counts, k).select("word", "year", cnt, "rank")
    overlaps = (
        _pair_with_later_years(ranked_counts, by=["word"])
        .groupBy("year_a", "year_b")
        .agg(
            count("*").alias("shared_words"),
            F.sum(col("a.cnt") * col("b.cnt")).alias("dot"),
            count(col("a.rank") + col("b.rank")).alias("shared_top"),
        )
    )
    year_stats = counts.groupBy("year").agg(
        count("*").alias("words"), sqrt(F.sum(cnt * cnt)).alias("norm")
    )
    shared = coalesce_to_zero("shared_words")
    return (
        _pair_with_later_years(year_stats)
        .join(overlaps, ["year_a", "year_b"], "left")
        .select(
            "year_a",
            "year_b",
            shared.alias("shared_words"),
            (shared / (col("a.words") + col("b.words") - shared)).alias("jaccard"),
            (coalesce_to_zero("dot") / (col("a.norm") * col("b.norm"))).alias("cosine"),
            coalesce_to_zero("shared_top").alias("shared_top"),
        )
    )


def _pair_with_later_years(df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Pair each row (struct ``a``) with every later-year row in its group (struct ``b``)."""
    row = struct(*(name for name in df.columns if name not in by))
    window = Window.partitionBy(*by).orderBy(desc("year"))
    later_rows = collect_list(row).over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        df.select(row.alias("a"), later_rows.alias("later"))
        .select("a", explode("later").alias("b"))
        .withColumns({"year_a": col("a.year"), "year_b": col("b.year")})
    )


def _with_yearly_rank(counts: DataFrame, k: int) -> DataFrame:
    """Add each word's ``rank`` within its year; null outside the top ``k`` or for a null year."""
    yearly_ranks = top_k(counts, k, ["year"]).drop("cnt")
    return counts.join(broadcast(yearly_ranks), ["year", "word"], "left")


def top_words_year_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the overall report with the yearly reports, word by word.

    Returns ``(rank, word, cnt, cnt_2008, ..., cnt_2016, cnt_no_year, years_in_top)``.
    """
    lines, stop_words = read_corpus(spark, data_dir)
    tokens = kept_tokens(extract_year(lines, NEWS_YEARS), stop_words)
    return pivot_by_year(count_words(tokens, ["year"]))


def yearly_rank_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report year-over-year rank changes in the top 100, including words that entered or left.

    Returns ``(year, word, rank, prev_rank, cnt, prev_cnt, movement)``.
    """
    return compute_rank_changes(yearly_counts(*read_corpus(spark, data_dir)))


def distinctive_words_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each year's 100 most distinctive words, which common words outrank by raw count.

    Returns ``(year, rank, word, cnt, other_cnt, score)``.
    """
    return rank_distinctive(yearly_counts(*read_corpus(spark, data_dir)))


def year_similarity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pairwise similarity between years to measure vocabulary drift.

    Returns ``(year_a, year_b, shared_words, jaccard, cosine, shared_top)``.
    """
    return compare_years(yearly_counts(*read_corpus(spark, data_dir)))
