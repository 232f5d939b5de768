"""Small edge-case tables for tests. All data, including the malformed text, is synthetic."""

from __future__ import annotations

import gzip
import random
from datetime import UTC, datetime, timedelta
from itertools import product

from tests.support import at

BOM = "\N{BYTE ORDER MARK}"
VOCABULARY = [
    "".join(parts) for parts in product("bdglmr", "aeiou", "lnt", "ao", ["", "s", "ks"])
]

MALFORMED_LINES = [
    None,
    "",
    "200",
    "2008",
    "\U0001f600\U0001f600\U0001f600",
    "Date,News",
    "-123 signed",
    " 2010/01/01 padded",
    f"{BOM}2010/01/01 marked",
    "\uff12\uff10\uff11\uff10/01/01 wide digits",
    "2007/12/31 too early",
    "2017/01/01 too late",
    "201a/01/01 nearly a year",
    "20081 glued",
    "2009/02/29 no such day",
    "2012/02/29leap day",
    "2010-01-01 dashes",
    "2010/1/1 short date",
    "2014/05/05 12345 !!!",
    "2014/07/07 the and of",
    "2009/01/01 \N{KELVIN SIGN}elvin \u0130stanbul Caf\u00e9 STRASSE stra\u00dfe",
    "2009/01/01 U.S. US us The THE don't don't don't (don't) o'clock",
    "2009/01/02 b'quoted\\r\\nbytes &amp;amp;quot;x&quot; &amp; &AMP; &lt;b&gt;&nbsp;'",
    '2009/01/02 b"other\\tquote\\\\n"',
    "2009/01/03 tab\there\nnew line\N{LINE SEPARATOR}separator\r",
    "2009/01/03 " + "z" * 5000,
    "2015/12/31 echo echo echo echo",
    "2016/01/01 echo the echo of echo",
]

EDGE_CASE_FEEDS = [
    None,
    "unknown",
    "",
    " wire",
    "Wire",
    "a/b=c%",
    "\u00fcber",
    "x" * 300,
]


def build_edge_case_tables() -> dict[str, list[tuple]]:
    lines = _news_lines()
    return {
        "news_lines": lines,
        "line_fixes": _line_fixes(),
        "text_files": _text_files(),
        "csv_records": list(enumerate(_csv_texts())),
        "saved_counts": _saved_counts(),
        "stop_words": [
            *(
                ("base", word)
                for word in ["the", "the", "and", "of", "us", "bala", "never"]
            ),
            *(
                ("house", word)
                for word in [None, "", "the", "The", " echo", "echo\n", "t", "e.*"]
            ),
            *(
                ("house", word)
                for word in ["don't", "two words", "caf\u00e9", "x') OR ('1"]
            ),
        ],
        "stop_files": [
            ("mixed.txt", "the\r\nu\nx\r\r\n of \r\nthe\nlast"),
            ("ended.txt", "the\nand\n\n"),
            ("blank.txt", "\r\n"),
            ("empty.txt", ""),
        ],
        "watch_terms": list(
            enumerate(
                [
                    None,
                    "",
                    "2012",
                    "the",
                    "ECHO!",
                    "echo",
                    "echo echo",
                    "echo the echo",
                    "nowhere",
                ]
                + ["storm", "chain a", "balas  baloks", "chaina chainj", "Kelvin"]
            )
        ),
        "documents": [
            (doc_id, text, [None, "unknown", "en", "EN"][doc_id % 4], "web")
            for doc_id, (*_, text) in enumerate(lines[:120])
        ],
    }


def _news_lines() -> list[tuple]:
    rng = random.Random(7)
    arrivals = [(at(), text) for text in MALFORMED_LINES]

    # Arrival times exactly on and just past the wave, grace period and alert boundaries.
    arrivals += [
        (at(*offset), "2012/03/01 storm")
        for offset in [(0,), (24,), (48, 1), (72, -1), (72,)]
    ]
    arrivals += [(at(hours), "2012/03/02 rising") for hours in (0, 1, 1, 2, 168)]
    arrivals += [
        (at(*offset), "2012/03/03 slow")
        for offset in [(0,), (1,), (2,), (3,), (168, 1)]
    ]
    arrivals += [
        (
            datetime(1969, 12, 31, 23, 59, tzinfo=UTC),
            "2008/01/01 storm before the epoch",
        )
    ]
    arrivals += [(datetime(2016, 1, 1, tzinfo=UTC), "2008/06/08 very late")]

    # A long co-occurrence chain, a chain of misspellings, and words that co-occur only in articles.
    chain_words = [f"chain{letter}" for letter in "hcjafbiedg"]
    arrivals += [
        (at(), f"2013/01/01 {a} {b}")
        for a, b in zip(chain_words, chain_words[1:])
        for _ in range(3)
    ]
    spelling_counts = {
        "harbour": 81,
        "harbor": 27,
        "harbors": 9,
        "harbars": 3,
        "warbars": 1,
        "hrabour": 1,
    }
    arrivals += [
        (at(), "2013/02/02 " + f"{word} " * count)
        for word, count in spelling_counts.items()
    ]
    for size in (20, 25, 30, 400):
        arrivals.append(
            (at(), "2013/03/03 alone in articles " + " ".join(VOCABULARY[-size:]))
        )

    weights = [1 / rank for rank in range(1, len(VOCABULARY) + 1)]
    for i in range(450):
        day = datetime(rng.choice([2008, 2009, 2012, 2015]), 12, 15, tzinfo=UTC)
        day = day + timedelta(days=rng.randrange(35)) if i % 3 else at()
        words = rng.choices(VOCABULARY, weights, k=rng.randrange(1, 12))
        text = rng.choice([str.lower, str.title, str.upper])(" ".join(words))
        arrivals.append(
            (day + timedelta(hours=rng.expovariate(1 / 40)), f"{day:%Y/%m/%d} {text}")
        )

    lines = [
        (line_id - 5, rng.choice(["wire"] * 4 + EDGE_CASE_FEEDS), arrived_at, text)
        for line_id, (arrived_at, text) in enumerate(arrivals)
    ]
    return lines + lines[::9] + [lines[26]] * 300


def _line_fixes() -> list[tuple]:
    return [
        (1, 21, at(1), False, "2011/01/01 moved echo"),
        (1, 21, at(1), False, "2011/01/01 moved echo"),
        (9, 22, at(1), True, None),
        (2, 22, at(2), False, "2016/01/01 restored"),
        (3, 23, at(1), False, "2012/03/01 outvoted"),
        (4, 23, at(1), True, "2012/03/01 withdrawn with text"),
        (5, 24, at(1), False, None),
        (6, -5, at(1), False, "2010/01/01 was null"),
        (7, 25, at(1), False, "2012/03/01 STORM"),
        (8, 10**12, at(1), False, "2010/01/01 never arrived"),
    ]


def _text_files() -> list[tuple]:
    text = f"{BOM}2008 one two\r\n2009 \N{KELVIN SIGN}\r\r\n\n{BOM}2010 x\nno\x0b\x85the".encode()
    large_text = "".join(f"2011 {word} the\n" for word in VOCABULARY * 20).encode()
    invalid_utf8 = b"2012 caf\xe9 \xf0\x9f\x98 \xed\xa0\x80 x\n\xff2012 y\n"
    files = [
        ("a.txt", text),
        ("a.txt", text),
        ("a.txt.gz", gzip.compress(text)),
        (
            "members.gz",
            gzip.compress(b"2013 first\r") + gzip.compress(b"\n2013 second\n"),
        ),
        ("many.gz", gzip.compress(large_text)),
        ("cut.gz", gzip.compress(large_text)[:-20]),
        ("checksum.gz", gzip.compress(large_text)[:-8] + bytes(8)),
        ("plain.gz", text),
        ("hollow.gz", gzip.compress(b"")),
        ("nothing.gz", b""),
        ("empty.txt", b""),
        ("mark.txt", BOM.encode()),
        ("marks.txt", f"{BOM}{BOM}2008 twice".encode()),
        ("newline.txt", b"\n"),
        ("latin.txt", invalid_utf8),
        ("latin.gz", gzip.compress(invalid_utf8)),
        ("quiz", b"2014 name ends in z"),
        ("_upload.txt", b"2015 unfinished"),
        (".upload.gz", b"not even gzip"),
    ]
    return [(file_id, name, content) for file_id, (name, content) in enumerate(files)]


def _csv_texts() -> list[str | None]:
    return [
        None,
        "",
        ",",
        "date,headline",
        '"date","headline"',
        "2010-01-01",
        "2010-01-01,a,b",
        "2010-01-01,",
        '2010-01-01,""',
        '2010-01-01,""""',
        '2010-01-01,"""',
        "2010-01-01, padded the ",
        '"2010-01-01","both, ""quoted"""',
        '2010-01-01,"two\r\n\nlines\n"',
        '2010-01-01,"unclosed',
        '2010-01-01,bare "quote"',
        '2010-01-01,"closed" early',
        "2010-01-01,line end\n",
        '2010-01-01,"back\\"',
        '"2010-01-01\n",date with a line end',
        " 2010-01-01,padded date",
        "2010-1-1,short date",
        "2010/01/01,slashes",
        "2011-02-29,no such day",
        "2012-02-29,leap day",
        "2017-01-01,too late",
        '2016-12-31,"' + 'very ""long"", ' * 20_000 + '"',
    ]


def _saved_counts() -> list[tuple]:
    int32_max = 2**31 - 1
    return [
        *[(1, True, "2009echo", int32_max)] * 2,
        (2, True, "2009Echo", 5),
        (2, True, "2015echo", 1),
        (2, True, "2015the", 4),
        (3, False, "echo", int32_max),
        (4, False, "echo", int32_max),
        *(
            (1, True, key, 1)
            for key in ["2009", "2007old", "Dateword", "2009a b", "2009a\n", ""]
        ),
        *((3, False, key, 1) for key in ["2009echo", "", "caf\u00e9"]),
        (3, False, "wrapped", -int32_max),
        (3, False, "zero", 0),
        *((5, False, word, 1 + i % 3) for i, word in enumerate(VOCABULARY)),
    ]
