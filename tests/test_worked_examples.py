"""Edge-case tests for each query, with hand-computed expected results."""

from datetime import date
from itertools import product
from math import log, log2, sqrt

import pytest

from tests.support import at, rows, write_data_folder
from wordtide.plans.catalog import discover_queries

QUERIES = discover_queries()
# 100 words in alphabetical order, enough to fill a report.
FILLER_WORDS = [
    "".join(letters) for letters in product("m", "abcdefghij", "abcdefghij")
]
FILLER = " ".join(FILLER_WORDS)
KELVIN_SIGN = "\N{KELVIN SIGN}"


@pytest.fixture
def run(spark, tmp_path):
    """Run a query on lines given as text or as ``(line_id, feed, text)``; "the" is a stop word."""

    def run_query(name, *lines, **tables):
        records = [
            line if isinstance(line, tuple) else (i, "wire", line)
            for i, line in enumerate(lines)
        ]
        news_lines = [(line_id, feed, at(), text) for line_id, feed, text in records]
        tables = {"news_lines": news_lines, "stop_words": [("base", "the")], **tables}
        return rows(QUERIES[name](spark, write_data_folder(tmp_path, **tables)))

    return run_query


def close(*expected):
    return [pytest.approx(row, abs=1e-9) for row in expected]


def test_cleaning_preserves_length_and_folds_case_first(run):
    actual = run("clean_lines", f"1\t{KELVIN_SIGN}é🙂Ab", None)
    assert actual == [(0, "     Ab", "  k  ab"), (1, None, None)]
    assert run("letters_only_lines", "Don't 2") == [(0, "Don t  ")]


def test_word_totals_differ_by_case_and_stop_word_mode(run):
    assert run("kept_word_totals", "The the cat Cat", None) == [
        (False, False, 4, 2),
        (False, True, 2, 1),
        (True, False, 4, 4),
        (True, True, 3, 3),
    ]


def test_current_and_previous_rolling_windows_each_span_seven_days(run):
    text_by_day = {1: "a", 2: "a a", 8: "a a a a", 9: "a", 15: "b"}
    actual = run(
        "rolling_top_words",
        *(f"2012/03/{day:02} {text}" for day, text in text_by_day.items()),
    )
    assert actual[-2:] == [
        (date(2012, 3, 15), 1, "a", 1, 6),
        (date(2012, 3, 15), 2, "b", 1, 0),
    ]
    assert actual[2] == (date(2012, 3, 8), 1, "a", 6, 1)


def test_burst_requires_at_least_five_times_28_day_baseline(run):
    lines = ["2012/02/29 a", "2012/03/01 b b b b", "2012/03/29 a a a"]
    lines += ["2013/03/01 b b b", "2013/03/02 a a a"]
    assert run("daily_word_bursts", *lines) == [
        (date(2012, 3, 29), "a", 3, 0, pytest.approx(5))
    ]


def test_calendar_week_can_span_year_boundary(run):
    lines = "2014/12/31 a", "2015/01/04 a", "2015/01/05 a", "2015/02/30 a"
    actual = run("calendar_top_words", *lines)
    assert [
        (grain, str(start), cnt) for grain, start, _, _, cnt in actual if grain != "day"
    ] == [
        ("month", "2014-12-01", 1),
        ("month", "2015-01-01", 2),
        ("quarter", "2014-10-01", 1),
        ("quarter", "2015-01-01", 2),
        ("week", "2014-12-29", 2),
        ("week", "2015-01-05", 1),
    ]


def test_word_with_equal_relative_frequency_is_not_distinctive(run):
    assert run(
        "distinctive_words_by_year", "2008 a same", "2009 b b same same"
    ) == close((2008, 1, "a", 1, 0, 2 * log(3)), (2009, 1, "b", 2, 0, 4 * log(1.5)))


def test_tie_at_rank_cutoff_drops_alphabetically_last_word(run):
    actual = run("yearly_rank_changes", f"2015 {FILLER} z", f"2016 {FILLER} z z")
    changes_2016 = {word: rest for year, word, *rest in actual if year == 2016}
    assert changes_2016["maa"] == [2, 1, 1, 1, "down"]
    assert changes_2016["mjj"] == [None, 100, 1, 1, "left"]
    assert changes_2016["z"] == [1, None, 2, 1, "entered"]
    assert len(actual) == 201


def test_year_matrix_includes_counts_outside_yearly_top_k(run):
    actual = run("top_words_year_matrix", f"2008 {FILLER} z", "2016 z", "2017 z", "z")
    assert actual[0] == (1, "z", 4, 1, 0, 0, 0, 0, 0, 0, 0, 1, 2, 1)
    assert actual[-1][:2] == (100, "mji")


def test_year_similarity_includes_years_with_disjoint_vocabularies(run):
    assert run(
        "year_similarity", "2008 a a b", "2009 a c", "2010 d", "2011 the"
    ) == close(
        (2008, 2009, 1, 1 / 3, 2 / sqrt(10), 1),
        (2008, 2010, 0, 0, 0, 0),
        (2009, 2010, 0, 0, 0, 0),
    )


def test_vocabulary_profile_half_coverage_threshold_is_inclusive(run):
    assert run("vocabulary_profile", "2008 a b", "2009 a a a a b", "2010 a") == close(
        (2008, 2, 2, 2, 1, 1, 1, 0),
        (2009, 5, 2, 1, 1, 1, log2(5) - 1.6, -2),
        (2010, 1, 1, 1, 1, 1, 0, None),
    )


def test_trend_skips_empty_months_but_preserves_time_gaps(run):
    lines = "2012/01/01" + " a" * 15, "2012/03/01" + " a" * 5 + " b" * 15
    assert run("word_trends", *lines) == [
        pytest.approx(("a", 20, 625_000, -375_000, -125_000))
    ]


def test_collocation_requires_lift_of_at_least_eight(run):
    assert run("collocations", *5 * ["a, b"], "a the b", "c " * 36) == close(
        ("a", "b", 5, 3)
    )
    assert run("collocations", *5 * ["a, b"], "c " * 35) == []


def test_keywords_deduplicate_lines_and_break_ties_alphabetically(run):
    lines = *2 * [(1, None, "all d c c b")], (2, None, "all"), (3, None, "the")
    assert run("headline_keywords", *lines) == close(
        (1, 1, "c", 2, 2 * log(2)),
        (1, 2, "b", 1, log(2)),
        (1, 3, "d", 1, log(2)),
        (2, 1, "all", 1, 0),
    )


def test_search_scores_each_query_word_once(run):
    terms = [(7, "The A, a"), (8, "the"), (9, None)]
    assert run("search_headlines", "a a b", "a", "c c", watch_terms=terms) == close(
        (7, 1, 1, log(1.6) * 2.2 / 1.75), (7, 2, 0, log(1.6) * 4.4 / 3.65)
    )


def test_fragment_must_account_for_majority_of_word_occurrences(run):
    lines = "(it's) he's it's, s", "don't can't t t"
    assert run("fragment_sources", *lines) == [("s", 4, 3, "it's", 2)]


def test_decoding_removes_repeatedly_escaped_markup(run):
    line = r"2008/01/01 b'one\nit &amp;amp;quot;one&gt; &amp;'"
    assert run("decoded_top_words", line) == [(1, "one", 2, 2), (2, "it", 1, 0)]


def test_stop_word_suggestions_adjust_counts_for_dispersion(run):
    lines = (1, "x", "even own own own"), (2, None, "even b"), (3, "unknown", "b b")
    assert run("suggest_stop_words", *lines) == close(
        (1, "even", 2, 2, 2), (2, "b", 3, 1, 1.5), (3, "own", 3, 1, 1.5)
    )


def test_lifespan_streak_spans_leap_day_and_peak_ties_use_earliest_date(run):
    lines = "2012/02/28 a", "2012/02/29 a a", "2012/03/01 a", "2012/03/03 a a"
    assert run("word_lifespans", *lines) == [
        ("a", 6, date(2012, 2, 28), date(2012, 3, 3), 4, date(2012, 2, 29), 2, 3)
    ]


def test_watch_term_series_includes_empty_months_and_overlapping_matches(run):
    lines = ("2012/12/31 the the the a", "2013/02/01")
    terms = [(1, "The, the"), (2, "?")]
    assert run("watch_term_series", *lines, watch_terms=terms) == [
        (1, date(2012, 12, 1), 2, 500_000),
        (1, date(2013, 1, 1), 0, 0),
        (1, date(2013, 2, 1), 0, 0),
    ]


def test_vocabulary_growth_excludes_months_with_only_stop_words(run):
    assert run(
        "vocabulary_growth", "2012/01/31 a a b", "2012/02/01 the", "2012/03/01 b c"
    ) == [
        (date(2012, 1, 1), 3, 2, 2, 3, 2),
        (date(2012, 3, 1), 2, 2, 1, 5, 3),
    ]


def test_case_variant_ties_prefer_uppercase(run):
    assert run("case_variants", "us US The the the lone") == [
        ("the", 3, 2, "the", 2, 0, True),
        ("us", 2, 2, "US", 1, 1, False),
    ]


def test_stop_list_audit_assigns_first_matching_status(run):
    entries = [
        ("x", "a"),
        ("x", "a"),
        ("x", "B"),
        ("x", "c"),
        ("y", "c"),
        ("x", "d"),
        ("y", "d"),
    ]
    assert run("stop_list_audit", "A a B c", stop_words=[*entries, ("y", None)]) == [
        ("x", "B", 1, 0, "cannot_match"),
        ("x", "a", 2, 2, "active"),
        ("x", "c", 1, 1, "shared"),
        ("x", "d", 1, 0, "unused"),
        ("y", "c", 1, 1, "shared"),
        ("y", "d", 1, 0, "unused"),
    ]


def test_stop_list_impact_excludes_words_filtered_by_other_lists(run):
    entries = [("x", "a"), ("x", "b"), ("y", "b")]
    assert run("stop_list_impact", "a a b b b c", stop_words=entries) == [
        ("x", 1, "a", 2, None),
        ("x", 2, "c", 1, 1),
        ("y", 1, "c", 1, 1),
    ]


def test_documents_with_null_language_are_grouped_as_unknown(run):
    documents = [
        (1, "The\nthe café", None, ""),
        (2, "the", "unknown", ""),
        (3, None, "x", ""),
    ]
    assert run("document_top_words", documents=documents) == [
        ("unknown", 1, "the", 3, 2),
        ("unknown", 2, "caf", 1, 1),
    ]


def test_reach_ignores_repeated_words_and_duplicate_rows(run):
    lines = (
        *3 * [(1, None, "a a a a")],
        (2, "x", "2012/03/01 b"),
        (3, "X", "2012/03/01 b"),
    )
    assert run("top_words_by_reach", *lines) == [(1, "b", 2, 2, 1), (2, "a", 1, 0, 0)]


def test_phrases_cannot_start_or_end_with_stop_word(run):
    assert run("top_phrases_by_year", "2008 the a, the b b b") == [
        (2008, 2, 1, "b b", 2),
        (2008, 3, 1, "a the b", 1),
        (2008, 3, 2, "b b b", 1),
    ]


def test_chained_misspellings_require_count_ratio_of_at_least_three(run):
    line = "market " * 9 + "markt " * 3 + "markx " + "marker " * 4 + "mark"
    assert run("merge_misspellings", line) == [
        ("markt", 3, "market", "market", 1, 13),
        ("markx", 1, "markt", "market", 2, 13),
    ]
