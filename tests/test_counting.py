"""Tests for tokenization, stop words, year extraction, and overall and per-year rankings."""

from collections import Counter

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.support import (
    create_lines_df,
    reference_ranking,
    reference_tokenize,
    reference_year,
    rows,
    create_stop_words,
)
from wordtide import (
    ANY_YEAR,
    count_kept_tokens,
    count_words,
    extract_year,
    format_report,
    kept_tokens,
    merge_counts,
    top_words,
    top_words_by_year,
)
from wordtide.operators import joins, word_set
from wordtide.operators.tokens import with_filtered_words

CORPUS = [
    "2008/06/08 The river floods; the RIVER-bank holds",
    "2008/12/31 U.S. ports don't close &amp; river rises",
    "2009/01/01 Caf\N{LATIN SMALL LETTER E WITH ACUTE} opens in G20 port",
    "2009/03/04 Port, port and bank",
    "2016/07/01 12345 !!!",
]


@pytest.fixture(scope="module")
def lines(spark):
    return create_lines_df(spark, CORPUS)


@pytest.fixture(scope="module")
def stop(spark):
    return create_stop_words(spark, "the", "and", "in", "s", "t", "u")


def report(ranked_df):
    return " ".join(
        row.value for row in format_report(ranked_df.orderBy("rank")).collect()
    )


def test_top_words_ignoring_case_and_stop_words(lines, stop):
    assert report(top_words(lines, stop, case_sensitive=False)) == (
        "1:port,3 2:river,3 3:bank,2 4:amp,1 5:caf,1 6:close,1 7:don,1 8:floods,1 9:g,1 "
        "10:holds,1 11:opens,1 12:ports,1 13:rises,1"
    )


def test_top_words_is_case_sensitive_by_default_and_truncates_ties_at_k(lines):
    assert report(top_words(lines, k=4)) == "1:bank,2 2:port,2 3:river,2 4:Caf,1"


def test_year_without_words_has_no_ranking(lines, stop):
    assert rows(top_words_by_year(lines, stop, case_sensitive=False, k=2)) == [
        (2008, 1, "river", 3),
        (2008, 2, "amp", 1),
        (2009, 1, "port", 3),
        (2009, 2, "bank", 1),
    ]


def test_stop_words_are_not_case_folded(lines, stop):
    assert rows(count_kept_tokens(kept_tokens(lines))) == [(25,)]
    assert rows(count_kept_tokens(kept_tokens(lines, stop, case_sensitive=True))) == [
        (21,)
    ]
    assert rows(count_kept_tokens(kept_tokens(lines, stop))) == [(18,)]


def test_text_is_lowercased_before_tokenization(spark):
    text = "\N{KELVIN SIGN}elvin \N{LATIN CAPITAL LETTER I WITH DOT ABOVE}stanbul"
    tokens_df = kept_tokens(create_lines_df(spark, [text]))
    assert [row.word for row in tokens_df.collect()] == ["kelvin", "i", "stanbul"]


@pytest.mark.parametrize(
    ("line", "year"),
    [
        ("", None),
        ("200", None),
        (None, None),
        ("-123", None),
        (" 123", None),
        ("20081", 2008),
    ],
)
def test_extract_year_parses_first_four_characters(spark, line, year):
    assert extract_year(create_lines_df(spark, [line])).first().year == year


@pytest.mark.parametrize(
    "line", ["Date,News", "-123 x", "2007/01/01 x", "2017/01/01 x"]
)
def test_lines_with_invalid_year_raise_or_are_dropped(spark, line):
    lines = create_lines_df(spark, [line, "2010 fine"])
    assert rows(top_words_by_year(lines, on_invalid="drop")) == [(2010, 1, "fine", 1)]
    with pytest.raises(Exception, match="no year from 2008 to 2016"):
        top_words_by_year(lines).collect()


def test_invalid_year_is_ignored_when_no_tokens_remain(spark, stop):
    assert (
        rows(
            top_words_by_year(
                create_lines_df(spark, [None, "", "200", "1999 the"]), stop
            )
        )
        == []
    )


def test_any_year_accepts_years_outside_default_range(spark):
    ranked_df = top_words_by_year(create_lines_df(spark, ["1999 x"]), years=ANY_YEAR)
    assert rows(ranked_df) == [(1999, 1, "x", 1)]


def test_invalid_options_raise_value_error(lines):
    with pytest.raises(ValueError, match="on_invalid"):
        top_words_by_year(lines, on_invalid="ignore")
    with pytest.raises(ValueError, match="at least 1"):
        top_words(lines, k=0)


def test_merge_counts_avoids_int32_overflow(spark):
    counts_df = spark.createDataFrame([("w", 2**31 - 1)], "word STRING, cnt INT")
    assert rows(merge_counts(counts_df, counts_df)) == [("w", 2**32 - 2)]


@pytest.mark.parametrize("route", ["inline", "broadcast", "shuffle"])
def test_word_set_is_consistent_across_lookup_strategies(spark, monkeypatch, route):
    if route != "inline":
        monkeypatch.setattr(word_set, "MAX_INLINE_WORDS", 1)
    if route == "shuffle":
        monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", 0)
    stop_words = create_stop_words(spark, "a", "a", "c", None, "", " b", "B")
    lines = create_lines_df(spark, ["b a d b c", None, "a", "d", "b a d b c"])
    word_arrays_df = with_filtered_words(lines, word_set.NO_STOP_WORDS).select(
        "line_id", "words"
    )

    assert rows(count_words(kept_tokens(lines, stop_words))) == [("b", 4), ("d", 3)]
    flagged_df = stop_words.flag(count_words(kept_tokens(lines)), "listed")
    assert rows(flagged_df) == [
        ("a", 3, True),
        ("b", 4, False),
        ("c", 2, True),
        ("d", 3, False),
    ]
    unmatched = [
        "".join(words) for _, words in rows(stop_words.drop_from_arrays(word_arrays_df))
    ]
    assert unmatched == ["bdb", "", "", "d", "bdb"]
    matched = [
        "".join(words) for _, words in rows(stop_words.keep_in_arrays(word_arrays_df))
    ]
    assert matched == ["ac", "", "a", "", "ac"]


LINES = st.lists(
    st.none()
    | st.builds(
        str.__add__,
        st.sampled_from(["2008", "2016/01/01 ", "2017", ""]),
        st.text("abAB '1\t\N{KELVIN SIGN}\N{LATIN SMALL LETTER SHARP S}", max_size=30),
    ),
    max_size=12,
)


@settings(max_examples=12, deadline=None, database=None, derandomize=True)
@given(texts=LINES, k=st.integers(1, 6), partitions=st.integers(1, 5))
def test_rankings_match_reference_for_any_partitioning(spark, texts, k, partitions):
    lines = create_lines_df(spark, texts).repartition(partitions)
    stop_words = create_stop_words(spark, "a")

    def compute_expected_ranking(input_texts):
        return reference_ranking(
            Counter(w for text in input_texts for w in reference_tokenize(text, {"a"})),
            k,
        )

    assert rows(top_words(lines, stop_words, False, k)) == compute_expected_ranking(
        texts
    )
    assert rows(top_words_by_year(lines, stop_words, False, k, on_invalid="drop")) == [
        (year, *row)
        for year in (2008, 2016)
        for row in compute_expected_ranking(
            text for text in texts if reference_year(text) == year
        )
    ]
