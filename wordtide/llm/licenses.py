"""Detect licenses by matching tokenized text against automata compiled from license templates."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame

from wordtide.llm.batches import annotate
from wordtide.llm.license_templates import TEMPLATES, LicenseTemplate
from wordtide.llm.markup import Automaton
from wordtide.llm.shingles import PUNCTUATION_TRANSLATION, TokenizedTexts, window_hashes

MATCH_SCHEMA = "struct<label: string, kind: string, first_word: long, n_words: long, coverage: double>"
FILTER_MASK = (1 << 18) - 1


def scan_licenses(
    docs: DataFrame, templates: Sequence[LicenseTemplate] = TEMPLATES
) -> DataFrame:
    """Add ``n_words`` and ``licenses``, an array of all template matches in ``text``.

    Each match has the template's ``label`` and ``kind``, a zero-based ``first_word``, a length
    ``n_words``, and ``coverage``: the fraction of the template's words that matched, counting
    optional parts. Text is split on non-alphanumeric ASCII characters. Matches may overlap and are
    sorted by position, then by template order.

    A null or empty text has no words and no matches, and long texts are not truncated. Duplicate
    rows are preserved. Other columns pass through, except those with the same name as an output
    column. There is no shuffle, and an automaton only runs where a bigram could start its template.
    """
    matchers_by_prefix: dict[int, list[tuple[LicenseTemplate, Automaton]]] = {}
    for template in templates:
        automaton = Automaton.compile(template.markup)
        for prefix in automaton.openings():
            (prefix_hash,) = window_hashes(
                TokenizedTexts.of(prefix, PUNCTUATION_TRANSLATION).hashes(), 2
            ).tolist()
            matchers_by_prefix.setdefault(prefix_hash, []).append((template, automaton))
    prefix_filter = np.zeros(FILTER_MASK + 1, bool)
    prefix_filter[[prefix_hash & FILTER_MASK for prefix_hash in matchers_by_prefix]] = (
        True
    )

    def scan_texts(texts: list[bytes]) -> tuple[np.ndarray, list[list[tuple]]]:
        words = TokenizedTexts.of(texts, PUNCTUATION_TRANSLATION)
        bigrams = window_hashes(words.hashes(), 2)
        matches = [[] for _ in texts]
        for pos in np.flatnonzero(
            prefix_filter[bigrams.view(np.int64) & FILTER_MASK]
        ).tolist():
            for (label, kind, _), automaton in matchers_by_prefix.get(
                int(bigrams[pos]), ()
            ):
                text_index = np.searchsorted(words.offsets, pos, "right") - 1
                start, end = words.offsets[text_index : text_index + 2].tolist()
                remaining = (
                    words.data[words.starts[i] : words.ends[i]] for i in range(pos, end)
                )
                if match := automaton.match(remaining):
                    length, n_literal_words = match
                    coverage = n_literal_words / automaton.n_words
                    matches[text_index].append(
                        (label, kind, pos - start, length, coverage)
                    )
        return np.diff(words.offsets), matches

    return annotate(docs, scan_texts, f"n_words long, licenses array<{MATCH_SCHEMA}>")
