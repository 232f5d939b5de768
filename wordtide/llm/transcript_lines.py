"""Extract speaker marker and layout features from each line of a chat transcript."""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterator, Sequence
from itertools import pairwise
from typing import NamedTuple

_SPEAKER_NAME = r"([^\W\d_][\w.-]{0,19}(?: [\w.-]{1,19})?)"
_TIMESTAMP = r"(?:\[?\d{1,2}:\d\d(?::\d\d)?\]? )?"
# Supported speaker marker formats: "### Name:", "**Name:**", "[Name]", "<Name>" and "Name:".
_MARKER_STYLES = (
    rf"#{{1,4}} ?{_SPEAKER_NAME}(?::|$)",
    rf"\*\*{_SPEAKER_NAME}:?\*\*:?",
    rf"\[{_SPEAKER_NAME}\]:?",
    rf"<\|?{_SPEAKER_NAME}\|?>:?",
    rf"{_SPEAKER_NAME}:",
)
SPEAKER_MARKER = re.compile(rf"{_TIMESTAMP}(?:{'|'.join(_MARKER_STYLES)})(?:[ \t]|$)")
END_PUNCTUATION = ".?!:"

# Cardinality of each feature. Speaker names are hashed to keep the model size fixed.
FEATURE_SIZES = {
    "marker_style": len(_MARKER_STYLES) + 1,
    "speaker_name": 4096,
    "speaker_echo": 4,
    "blank_before": 2,
    "length": 13,
    "ending": len(END_PUNCTUATION) + 1,
}
MISSING = -1


class Line(NamedTuple):
    """A non-blank line. ``features`` are in `FEATURE_SIZES` order, and some may be `MISSING`."""

    number: int
    marker_end: int
    features: tuple[int, ...]


def split_lines(text: str) -> list[str]:
    """Split ``text`` on LF or CRLF line endings."""
    return text.replace("\r\n", "\n").split("\n")


def extract_line_features(lines: Sequence[str]) -> Iterator[Line]:
    """Yield the features of each non-blank line, ignoring speaker markers inside code fences.

    ``speaker_echo`` encodes recency: whether the same name appeared in the previous marker, the one
    before that, an earlier one or never. This lets a model track speakers with unseen names.
    ``blank_before`` is `MISSING` unless the transcript has blank lines between its non-blank ones.
    """
    nonblank_indices = [index for index, line in enumerate(lines) if line.strip()]
    has_blank_lines = any(curr > prev + 1 for prev, curr in pairwise(nonblank_indices))
    last_seen: dict[str, int] = {}
    n_markers, in_code_fence = 0, False
    for index in nonblank_indices:
        line = lines[index]
        style = 0
        name_hash = MISSING
        recency = MISSING
        marker_end = 0
        if not in_code_fence and (marker := SPEAKER_MARKER.match(line)):
            style, marker_end = marker.lastindex, marker.end()
            speaker = marker[style].casefold()
            name_hash = zlib.crc32(speaker.encode()) % FEATURE_SIZES["speaker_name"]
            recency = min(n_markers - last_seen.get(speaker, n_markers), 3)
            last_seen[speaker], n_markers = n_markers, n_markers + 1
        content = line[marker_end:].strip()
        in_code_fence ^= content.startswith("```") and content.count("```") == 1
        may_follow_blank = has_blank_lines and index > nonblank_indices[0]
        blank_before = (
            int(not lines[index - 1].strip()) if may_follow_blank else MISSING
        )
        length_bucket = min(len(content).bit_length(), FEATURE_SIZES["length"] - 1)
        ending = END_PUNCTUATION.find(content[-1]) + 1 if content else MISSING
        yield Line(
            index,
            marker_end,
            (style, name_hash, recency, blank_before, length_bucket, ending),
        )
