"""Test anchor-based PII detection against a full-text regex scan, and validation of other types.

All addresses, numbers and credentials here are synthetic test data.
"""

import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit, right

from tests.llm.corpus import documents, create_texts_df
from tests.support import rows
from wordtide.llm import find_personal_data, redact_personal_data
from wordtide.llm.personal_data import SpanFinder

FINDER = SpanFinder()
NUMBERS = ["25", "256", "007", "1.2.3", "+1 (555) ", "4111 1111 ", "1111"]
TEXT_FRAGMENTS = [*"@@..  -+()aZé🙂1٣_", "a.b", *NUMBERS]


def passes_luhn(digits):
    values = [
        int(digit) * (1 + index % 2) for index, digit in enumerate(reversed(digits))
    ]
    return (
        12 <= len(values) <= 19
        and sum(value - 9 * (value > 9) for value in values) % 10 == 0
    )


PATTERNS = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+){3}",
        lambda value: max(map(int, value.split("."))) <= 255,
    ),
    "card": (
        r"[0-9]([ -]?[0-9])+",
        lambda value: passes_luhn(re.findall("[0-9]", value)),
    ),
    "phone": (
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda value: 9 <= len(re.findall("[0-9]", value)) <= 15,
    ),
}


def reference_spans(text):
    spans = [
        (kind, *match.span())
        for kind, (pattern, is_valid) in PATTERNS.items()
        for match in re.finditer(pattern, text)
        if is_valid(match[0])
    ]
    return sorted(spans, key=lambda span: span[1])


@settings(deadline=None, max_examples=1_000)
@given(st.lists(st.sampled_from(TEXT_FRAGMENTS), min_size=10, max_size=60).map("".join))
def test_spans_match_full_text_regex_scan(text):
    spans = FINDER.spans(text.encode())
    assert [span for span in spans if span[0] in PATTERNS] == reference_spans(text)


@pytest.mark.parametrize(
    ("text", "expected"),
    [
        ("é a@b.c@d.e", "é [EMAIL]@d.e"),
        ("999.1.1.1.1, but 010.0.0.255.", "999.1.1.1.1, but [IP]."),
        ("4111-1111-1111-1111, not 4111111111111112", "[CARD], not 4111111111111112"),
        ("call +1 (555) 010-0199.", "call [PHONE]."),
        ("TEL:555-0100, hotel:5550100", "TEL:[TEL], hotel:5550100"),
        ("(see HTTPS://example.com/a_(b)), http://!", "(see [URL]), http://!"),
        ("ftp://ann:pw@example.com/x!", "[URL]!"),
        ("@ann_1 met me @ noon", "[HANDLE] met me @ noon"),
        ("IBAN: GB82 WEST 1234 5698 7654 32 and more", "IBAN: [IBAN] and more"),
        ("IBAN: GB83 WEST 1234 5698 7654 33", "IBAN: GB83 WEST 1234 5698 7654 33"),
        (
            "Account no. 12-345678, an account of 2012",
            "Account no. [ACCOUNT], an account of 2012",
        ),
        ("SSN 123-45-6789, ssn 000-45-6789", "SSN [SSN], ssn 000-45-6789"),
        (
            'my_token = "abc123def"; password: unknown',
            'my_token = "[SECRET]"; password: unknown',
        ),
    ],
)
def test_redacts_valid_spans_at_exact_boundaries(text, expected):
    assert FINDER.redact(text.encode()) == expected


@pytest.mark.parametrize(
    "unit", [*"a@1", "a@", "1.", "+1", "+1 ", "token=", "http://", "iban "]
)
def test_scans_pathological_input_in_linear_time(unit):
    assert len(FINDER.spans(f"{unit * 100_000} a@b.c".encode())) >= 1


def test_handles_edge_case_rows(spark):
    data = [(1, None), (2, ""), (None, "a@b.c"), *2 * [(3, "🙂" * 500_000 + "1.2.3.4")]]
    docs = documents(spark, data).withColumn("personal_data", lit("mine"))
    assert rows(find_personal_data(docs).select("doc_id", "personal_data")) == [
        *((1, []), (2, [])),
        *2 * [(3, [("ip", 500_000, 500_007)])],
        (None, [("email", 0, 5)]),
    ]
    suffixes_df = (
        redact_personal_data(docs)
        .select(right("text", lit(7)), "personal_data")
        .distinct()
    )
    assert rows(suffixes_df) == [
        (text, "mine") for text in ("", "[EMAIL]", "🙂🙂🙂[IP]", None)
    ]
    assert rows(find_personal_data(create_texts_df(spark, []))) == []
