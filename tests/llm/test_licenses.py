"""Test that license templates accept the variants in their markup but enforce mandatory wording."""

import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit

from tests.llm.corpus import (
    collect_column_by_id,
    documents,
    generate_text,
    create_texts_df,
)
from tests.support import rows
from wordtide.llm import LicenseTemplate, scan_licenses
from wordtide.llm.markup import Automaton

MARKUP = """<<beginOptional>>c<<endOptional>> A, b <<var;name="x";words=2>>
    <<beginOptional>>a <<beginOptional>>b b<<endOptional>> a<<endOptional>> c"""
EQUIVALENT_REGEX = "c?ab.{0,2}(a(bb)?a)?c"

# The copyright holder is fictional.
BSD = """Redistribution and use in source and binary forms, with or without modification, are
 * permitted provided that the following conditions are met:
 * 1. Redistributions of source code must retain the above copyright notice, this list of conditions
 *    and the following disclaimer.
 * - Redistributions in binary form must reproduce the above copyright notice, this list of
 *    conditions and the following disclaimer in the documentation and/or other materials provided
 *    with the distribution. {}
 * THIS SOFTWARE IS PROVIDED BY EXAMPLE WIDGETS LTD ``AS IS'' AND ANY WARRANTIES ARE DISCLAIMED."""
ENDORSEMENT = """(c) Neither the name of Example Widgets Ltd
nor the names of its contributors may be
used to endorse or promote products derived from this software without specific prior written
permission."""


@settings(deadline=None, max_examples=500)
@given(st.sampled_from(["", "ab", "cab"]), st.text("abc", max_size=9))
def test_automaton_matches_equivalent_regex(prefix, suffix):
    letters = prefix + suffix
    match = Automaton.compile(MARKUP).match(letter.encode() for letter in letters)
    assert bool(match) == bool(re.match(EQUIVALENT_REGEX, letters))
    assert not match or re.fullmatch(EQUIVALENT_REGEX, letters[: match[0]])


@pytest.mark.parametrize(
    "markup",
    [
        "",
        "a",
        "<<var>> a b",
        "a b <<beginOptional>>",
        "a b <<endOptional>>",
        "a b <<x>>",
    ],
)
def test_rejects_invalid_markup(markup):
    with pytest.raises(ValueError):
        Automaton.compile(markup)


def test_distinguishes_licenses_by_mandatory_wording(spark):
    expected = {
        BSD.format(""): {"bsd-2-clause"},
        BSD.format(ENDORSEMENT): {"bsd-3-clause"},
        BSD.format("").replace("must retain", "may retain"): set(),
        "Licensed under the GNU General Public License, version 3.": {"gpl-3"},
        "under the terms of the GNU Lesser General Public License version 3": {
            "lgpl-3"
        },
        "Shared under a Creative Commons Attribution-ShareAlike 4.0 License": {
            "cc-by-sa"
        },
        "Released UNDER the MIT\nlicense. All rights reserved.": {
            "mit",
            "all-rights-reserved",
        },
        "// SPDX-License-Identifier: GPL-2.0-or-later": {"gpl-2"},
        "# SPDX-License-Identifier: LGPL-2.1-only": {"lgpl-2.1"},
        "SPDX-License-Identifier: GPL-1.0": set(),
        "Photo under CC BY-ND 4.0": {"cc-by-nd"},
        "under the MIT licenses, or under the MIT licenseé": set(),
        "a text that ends under the": set(),
        "MIT license starts the next": set(),
    }
    actual = collect_column_by_id(
        scan_licenses(create_texts_df(spark, expected)), "licenses"
    )
    assert [{match["label"] for match in matches} for matches in actual] == list(
        expected.values()
    )


def test_reports_every_occurrence_and_handles_edge_case_rows(spark):
    templates = [
        LicenseTemplate("own", "notice", "ha ha <<beginOptional>>ho ho<<endOptional>>")
    ]
    long_row = (3, f"{generate_text(0, 200_000)} ha ha")
    data = [(1, None), (2, ""), (None, "Ha, ha-ha HO ho"), long_row, long_row]
    docs = documents(spark, data).withColumn("n_words", lit("mine"))
    result = scan_licenses(docs, templates)
    assert rows(
        result.select("doc_id", "n_words", "licenses.first_word", "licenses.coverage")
    ) == [
        *((1, 0, [], []), (2, 0, [], [])),
        *2 * [(3, 200_002, [200_000], [0.5])],
        (None, 5, [0, 1], [0.5, 1.0]),
    ]
    assert rows(scan_licenses(create_texts_df(spark, []))) == []
