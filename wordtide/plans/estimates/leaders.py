"""Estimate the most frequent words without computing a full count table."""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from itertools import batched

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, greatest, lit, xxhash64

from wordtide.operators.counts import overall_counts
from wordtide.operators.ranking import REPORT_SIZE, top_k
from wordtide.operators.tokens import kept_tokens
from wordtide.operators.word_set import WordSet
from wordtide.operators.years import lines_with_year
from wordtide.session import checkpoint
from wordtide.sources.tables import read_corpus

# A summary's count error is less than 1 / MAX_TRACKED_WORDS of the tokens it processed.
MAX_TRACKED_WORDS = 20_000
BATCHES_PER_MERGE = 64


def estimate_yearly_top_words(
    lines: DataFrame,
    stop: WordSet,
    k: int = REPORT_SIZE,
    tracked: int = MAX_TRACKED_WORDS,
) -> DataFrame:
    """Return ``(year, rank, word, est_cnt, kept_words)`` from per-year Misra-Gries summaries.

    The input is scanned once, and tasks hold and shuffle only their summaries, regardless of
    vocabulary size. Summaries are merged by summing counts, preserving the relative error bound.
    """
    tokens = kept_tokens(lines_with_year(lines), stop).select("year", "word")
    summaries = checkpoint(_build_misra_gries_summaries(tokens, max(tracked, k)))
    totals = summaries.groupBy("year").agg(F.sum("seen").alias("kept_words"))
    # Every word in a summary occurred at least once, even if its count was decremented to zero.
    estimate = greatest(F.sum("cnt"), lit(1)).alias("cnt")
    ranked = top_k(summaries.groupBy("year", "word").agg(estimate), k, ["year"])
    return ranked.join(totals, "year").withColumnRenamed("cnt", "est_cnt")


def _build_misra_gries_summaries(tokens: DataFrame, tracked: int) -> DataFrame:
    """Return up to ``tracked`` ``(year, word, cnt)`` rows per partition and year.

    One row of each summary carries its total token count in ``seen``.

    When a summary exceeds its capacity, all counts are decremented by the largest evicted count.
    Unlike Spark's built-in sketch, it retains words whose count reaches zero, so even a year with
    a uniform word distribution has enough candidates to rank.
    """

    def sum_by_word(counts: pa.Table) -> pa.Table:
        totals = counts.group_by("word", use_threads=False).aggregate([("cnt", "sum")])
        return pa.table({"word": totals["word"], "cnt": totals["cnt_sum"]})

    def prune_summary(counts: pa.Table) -> pa.Table:
        if len(counts) <= tracked:
            return counts
        counts = counts.sort_by([("cnt", "descending")])
        decremented = pc.subtract(counts["cnt"], counts["cnt"][tracked])
        return pa.table({"word": counts["word"], "cnt": decremented}).slice(0, tracked)

    def summarize_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        summaries, token_totals = {}, Counter()
        for chunk in batched(batches, BATCHES_PER_MERGE):
            groups = pa.Table.from_batches(chunk).group_by(
                ["year", "word"], use_threads=False
            )
            counts = groups.aggregate([([], "count_all")]).rename_columns(
                {"count_all": "cnt"}
            )
            for year in counts["year"].unique().to_pylist():
                delta = counts.filter(pc.equal(counts["year"], year)).select(
                    ["word", "cnt"]
                )
                token_totals[year] += pc.sum(delta["cnt"]).as_py()
                merged = sum_by_word(
                    pa.concat_tables([summaries.get(year, delta[:0]), delta])
                )
                summaries[year] = prune_summary(merged)
        for year, summary in summaries.items():
            totals = pa.array([token_totals[year], *[0] * (len(summary) - 1)])
            years = pa.repeat(pa.scalar(year, pa.int32()), len(summary))
            result = summary.append_column("year", years).append_column("seen", totals)
            yield from result.to_batches()

    return tokens.mapInArrow(
        summarize_partition, "word STRING, cnt BIGINT, year INT, seen BIGINT"
    )


def sample_lines(lines: DataFrame, one_in: int, seed: int = 0) -> DataFrame:
    """Sample lines with probability ``1 / one_in``, keeping all rows of each sampled line.

    Sampling hashes ``line_id``, so it is deterministic regardless of row order or task retries.
    """
    normalized_hash = xxhash64(lit(seed), "line_id") / 2.0**64 + 0.5
    return lines.filter(normalized_hash <= 1 / one_in)


def estimate_top_words_from_sample(
    lines: DataFrame,
    stop: WordSet,
    one_in: int = 10,
    seed: int = 0,
    k: int = REPORT_SIZE,
) -> DataFrame:
    """Return a sample's top ``k`` words as ``(rank, word, est_cnt)``, scaled to the full corpus."""
    ranked = top_k(overall_counts(sample_lines(lines, one_in, seed), stop), k)
    return ranked.select("rank", "word", (col("cnt") * one_in).alias("est_cnt"))


def approx_yearly_top_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each year's top 100 words, with count error within 0.01% of the year's tokens.

    Returns ``(year, rank, word, est_cnt, kept_words)``.
    """
    return estimate_yearly_top_words(*read_corpus(spark, data_dir))


def sampled_top_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the top 100 words from a 10% sample of lines, for quickly tuning stop lists.

    Returns ``(rank, word, est_cnt)``.
    """
    return estimate_top_words_from_sample(*read_corpus(spark, data_dir))
