"""Tests that approximate results stay within their stated error bounds."""

import math
import re
from collections import Counter, defaultdict
from datetime import date
from itertools import product
from string import ascii_lowercase

from tests.odd_tables import VOCABULARY
from tests.support import (
    get_executed_plan_nodes,
    create_lines_df,
    reference_corpus,
    reference_ranking,
    reference_tokenize,
    read_rows,
    rows,
)
from wordtide.operators.word_set import NO_STOP_WORDS
from wordtide.plans.estimates import leaders, lookup
from wordtide.plans.estimates.leaders import (
    approx_yearly_top_words,
    estimate_yearly_top_words,
    sample_lines,
    sampled_top_words,
)
from wordtide.plans.estimates.sizes import approx_line_lengths, approx_vocabulary_size


def counts_by_year(corpus, get_words):
    counts = defaultdict(Counter)
    for row in corpus:
        if row["year"] and get_words(row):
            counts[row["year"]].update(get_words(row))
    return counts


def reference_date(line):
    match = re.match(r"(20(?:0[89]|1[0-6]))/(\d\d)/(\d\d)", line or "", re.ASCII)
    try:
        return match and date(*map(int, match.groups()))
    except ValueError:
        return None


def test_yearly_top_words_are_exact_when_vocabulary_fits_sketch(spark, data_dir):
    counts = counts_by_year(reference_corpus(data_dir), lambda row: row["kept"])
    assert rows(approx_yearly_top_words(spark, data_dir)) == [
        (year, *row, counts[year].total())
        for year in sorted(counts)
        for row in reference_ranking(counts[year])
    ]


def test_sketch_over_capacity_finds_heavy_hitters_and_returns_k_words(spark):
    texts = [f"2008 top top next {word}" for word in VOCABULARY]
    texts += [f"2009 {word}" for word in VOCABULARY]
    actual = estimate_yearly_top_words(
        create_lines_df(spark, texts), NO_STOP_WORDS, k=5, tracked=20
    )
    corpus = [
        {"year": int(text[:4]), "kept": reference_tokenize(text)} for text in texts
    ]
    actual, counts = rows(actual), counts_by_year(corpus, lambda row: row["kept"])
    assert [row[:2] for row in actual] == [
        (y, rank) for y in (2008, 2009) for rank in range(1, 6)
    ]
    assert [row[2] for row in actual[:2]] == ["top", "next"]
    for year, _, word, estimate, total in actual:
        assert counts[year][word] > 0
        assert abs(estimate - counts[year][word]) <= total / 9


def test_uniform_counts_are_ranked_from_bounded_size_summaries(spark, monkeypatch):
    monkeypatch.setattr(leaders, "BATCHES_PER_MERGE", 1)
    words = ["".join(letters) for letters in product(ascii_lowercase, repeat=3)]
    lines_df = create_lines_df(
        spark, [f"2008 {word} {word}" for word in words]
    ).coalesce(1)
    result_df = estimate_yearly_top_words(lines_df, NO_STOP_WORDS, tracked=200)
    scans = [
        node for node in get_executed_plan_nodes(result_df) if "Scan" in node.nodeName()
    ]
    assert {node.metrics().apply("numOutputRows").value() for node in scans} == {200}
    assert len({row.word for row in result_df.collect()} & set(words)) == 100
    assert rows(result_df.select("est_cnt", "kept_words").distinct()) == [
        (1, 2 * len(words))
    ]


def test_vocabulary_sizes_are_within_five_percent(spark, data_dir):
    words_by_scope = defaultdict(list)
    for row in reference_corpus(data_dir):
        if row["kept"] and (day := reference_date(row["line"])):
            for scope in (f"{day:%Y-%m}", f"{day:%Y}", "all"):
                words_by_scope[scope] += row["kept"]
    actual = rows(approx_vocabulary_size(spark, data_dir))
    assert [row[:2] for row in actual] == sorted(
        (s, len(words)) for s, words in words_by_scope.items()
    )
    for scope, _, estimate in actual:
        exact = len(set(words_by_scope[scope]))
        assert abs(estimate - exact) <= max(0.05 * exact, 3)


def test_word_lookup_never_underestimates_and_stays_within_error_bound(
    spark, data_dir, output
):
    counts = counts_by_year(
        reference_corpus(data_dir), lambda row: reference_tokenize(row["line"])
    )
    watch_words = {
        w
        for row in read_rows(data_dir, "watch_terms")
        for w in reference_tokenize(row["term"])
    }
    actual = rows(lookup.approx_word_lookup(spark, data_dir, output))
    assert [row[:2] for row in actual] == sorted(
        (year, w) for year in counts for w in watch_words
    )
    for year, word, estimate, total in actual:
        assert total == counts[year].total()
        assert 0 <= estimate - counts[year][word] <= math.ceil(total / 10_000)
    assert (
        spark.read.parquet(output).count()
        <= len(counts) * lookup.SKETCH_DEPTH * lookup.SKETCH_WIDTH
    )


def test_percentile_rank_error_is_within_half_a_percent(spark, data_dir):
    lengths = defaultdict(list)
    for row in reference_corpus(data_dir):
        feed = "unknown" if row["feed"] is None else row["feed"]
        lengths[feed].append(len(reference_tokenize(row["line"])))
    actual = rows(approx_line_lengths(spark, data_dir))
    assert [row[0] for row in actual] == sorted(lengths)
    for feed, line_cnt, *percentiles, max_length in actual:
        sorted_lengths = sorted(lengths[feed])
        assert (line_cnt, max_length) == (len(sorted_lengths), sorted_lengths[-1])
        for quantile, estimate in zip((0.5, 0.9, 0.99), percentiles, strict=True):
            min_rank = max(math.floor((quantile - 0.005) * line_cnt), 1)
            assert (
                estimate
                in sorted_lengths[
                    min_rank - 1 : math.ceil((quantile + 0.005) * line_cnt) + 1
                ]
            )


def test_sampled_top_words_approximate_exact_ranking(spark, larger_sample_dir):
    counts_by_line = defaultdict(Counter)
    for row in reference_corpus(larger_sample_dir):
        counts_by_line[row["line_id"]].update(row["kept"])
    counts, sum_squares = Counter(), Counter()
    for line_counts in counts_by_line.values():
        counts.update(line_counts)
        sum_squares.update({word: cnt**2 for word, cnt in line_counts.items()})
    tolerance = {
        word: 18 * math.sqrt(sum_sq) + 50 for word, sum_sq in sum_squares.items()
    }

    actual = rows(sampled_top_words(spark, larger_sample_dir))
    estimates = Counter({word: estimate for _, word, estimate in actual})
    assert len(actual) == 100 and actual == reference_ranking(estimates)
    assert all(
        abs(estimates[word] - counts[word]) <= tolerance[word] for word in estimates
    )
    assert all(
        counts[w] <= actual[-1][2] + tolerance[w] for w in counts if w not in estimates
    )


def test_sampling_selects_a_tenth_of_ids_regardless_of_row_order(spark):
    lines_df = spark.range(20_000).toDF("line_id")
    sample = rows(sample_lines(lines_df, one_in=10))
    assert 1_800 < len(sample) < 2_200
    assert rows(
        sample_lines(lines_df.union(lines_df).repartition(3), one_in=10)
    ) == sorted(sample * 2)
    assert rows(sample_lines(lines_df, one_in=10, seed=1)) != sample
