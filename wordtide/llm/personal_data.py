"""Detect and redact personal data (PII) by anchor expansion.

A single Aho-Corasick pass finds all anchors in a text: at-signs, URL schemes, digits and keywords.
The parsers in `identifiers` then inspect only the text around each anchor, so runtime is linear in
the text length and adding a PII kind needs no extra pass. No shuffle is required.
"""

from __future__ import annotations

from collections.abc import Sequence

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, col

from wordtide.llm.batches import annotate, decoded, limit_arrow_batch_size
from wordtide.llm.identifiers import PII_KINDS, PiiKind

SPANS_SCHEMA = "array<struct<kind: string, start: long, end: long>>"


def find_personal_data(
    docs: DataFrame, kinds: Sequence[PiiKind] = PII_KINDS
) -> DataFrame:
    """Add a ``personal_data`` column with the ``(kind, start, end)`` spans found in ``text``.

    Offsets are zero-based code point indices, with exclusive ends. Spans of the same kind never
    overlap (the leftmost takes precedence); spans of different kinds may. Spans are sorted by start
    offset, then by the order of ``kinds``.

    Null or empty text has no spans, and long text is scanned in full. Duplicate rows are annotated
    independently. Other columns pass through, except an existing ``personal_data`` column.
    """
    finder = SpanFinder(kinds)
    return annotate(
        docs,
        lambda texts: [list(map(finder.spans, texts))],
        f"personal_data {SPANS_SCHEMA}",
    )


def redact_personal_data(
    docs: DataFrame, kinds: Sequence[PiiKind] = PII_KINDS
) -> DataFrame:
    """Replace each `find_personal_data` span in ``text`` with its kind, such as ``[EMAIL]``.

    Overlapping spans are merged and labelled with the first span's kind. Null text stays null, and
    everything else passes through unchanged.
    """
    finder = SpanFinder(kinds)

    @arrow_udf("string")
    def redact_batch(texts: pa.Array) -> pa.Array:
        redacted_texts = [
            finder.redact(text.as_py()) if text.is_valid else None for text in texts
        ]
        return pa.array(redacted_texts, pa.string())

    return limit_arrow_batch_size(docs).withColumn(
        "text", redact_batch(col("text").cast("binary"))
    )


class SpanFinder:
    """Finds PII spans using one shared anchor automaton and a parser for each kind."""

    def __init__(self, kinds: Sequence[PiiKind] = PII_KINDS) -> None:
        if not kinds:
            raise ValueError("Name at least one kind of personal data")
        self._kinds = tuple(kinds)
        self._anchors = ahocorasick.Automaton()
        for anchor in {anchor for kind in kinds for anchor in kind.anchors}:
            kind_ids = [
                kind_id for kind_id, kind in enumerate(kinds) if anchor in kind.anchors
            ]
            self._anchors.add_word(anchor, (len(anchor), kind_ids))
        self._anchors.make_automaton()

    def spans(self, text: bytes) -> list[tuple[str, int, int]]:
        """Return the ``(kind, start, end)`` PII spans in UTF-8 encoded text."""
        lowercased = decoded(text.lower())
        cursors, matches = [0] * len(self._kinds), []
        for last_index, (length, kind_ids) in self._anchors.iter(lowercased):
            start = last_index + 1 - length
            for kind_id in kind_ids:
                if start < cursors[kind_id]:
                    continue
                if span := self._kinds[kind_id].parse(
                    lowercased, start, last_index + 1, cursors[kind_id]
                ):
                    cursors[kind_id] = span.end
                    if span.is_valid:
                        matches.append((span.start, kind_id, span.end))
        return [
            (self._kinds[kind_id].name, start, end)
            for start, kind_id, end in sorted(matches)
        ]

    def redact(self, text: bytes) -> str:
        """Return the text with its PII spans replaced by placeholders."""
        original, parts, cursor = decoded(text), [], 0
        for kind, start, end in self.spans(text):
            if start >= cursor:
                parts += original[cursor:start], f"[{kind.upper()}]"
            cursor = max(cursor, end)
        return "".join([*parts, original[cursor:]])
