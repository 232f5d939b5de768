"""Parse raw chat transcripts into canonical turns using a line-level hidden Markov model.

Each role has two hidden states: turn start and turn continuation. Each line emits the features
defined in `transcript_lines`. The model is trained on labelled transcripts in one aggregation, and
Viterbi decoding finds the most likely state sequence for a transcript. Context resolves cases that
marker-based rules cannot: unknown speaker names, missing markers, and lines like ``Note: ...``.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array_join, col, concat, lit, replace, transform

from wordtide.llm.batches import (
    annotate,
    decoded,
    limit_arrow_batch_size,
    pieces,
    text_bytes,
)
from wordtide.llm.transcript_lines import (
    FEATURE_SIZES,
    MISSING,
    extract_line_features,
    split_lines,
)

# Ties are broken in favour of the earlier role.
ROLES = ("user", "assistant", "system", "tool")
SMOOTHING = 0.1
# Pseudo-count, in lines, that smooths each state towards the distribution pooled over all roles.
POOLED_LINES = 30
TURN_START = "<|im_start|>"
TURN_END = "<|im_end|>"

TURNS_SCHEMA = "array<struct<role: string, content: string, line: int>>"


@dataclass(frozen=True)
class TranscriptModel:
    """HMM log probabilities. State ``2 * r`` starts role ``r``'s turn; ``2 * r + 1`` continues it.

    ``transitions`` has one row per previous state, plus a final row for the initial distribution.
    Each table in ``emissions`` has one row per feature value, plus a final row of zeros for a
    missing value.
    """

    roles: tuple[str, ...]
    transitions: np.ndarray
    emissions: tuple[np.ndarray, ...]

    def parse(self, text: bytes) -> list[tuple[str, str, int]]:
        """Parse one transcript into ``(role, content, line)`` turns."""
        lines = split_lines(decoded(text))
        observations = list(extract_line_features(lines))
        if not observations:
            return []
        features = np.array([line.features for line in observations]).T
        scores = sum(
            table[values]
            for table, values in zip(self.emissions, features, strict=True)
        )
        states = viterbi(self.transitions[-1], self.transitions[:-1], scores)
        turn_starts = [i for i, state in enumerate(states) if state % 2 == 0]
        turns = []
        for start, end in pairwise([*turn_starts, len(observations)]):
            first = observations[start]
            last = observations[end - 1]
            content = "\n".join(lines[first.number : last.number + 1])[
                first.marker_end :
            ]
            turns.append(
                (self.roles[states[start] // 2], content.lstrip("\n"), first.number)
            )
        return turns


def viterbi(
    initial: np.ndarray, transitions: np.ndarray, emissions: np.ndarray
) -> list[int]:
    """Return the most likely state sequence, breaking ties in favour of the lower state.

    ``emissions`` has one row of log likelihoods per step.
    """
    scores = initial + emissions[0]
    backpointers = np.zeros(emissions.shape, np.int16)
    for step in range(1, len(emissions)):
        paths = scores[:, None] + transitions
        backpointers[step], scores = (
            paths.argmax(axis=0),
            paths.max(axis=0) + emissions[step],
        )
    states = [int(scores.argmax())]
    for step in range(len(emissions) - 1, 0, -1):
        states.append(int(backpointers[step, states[-1]]))
    return states[::-1]


def train_transcript_model(
    labelled_df: DataFrame, roles: Sequence[str] = ROLES
) -> TranscriptModel:
    """Train a model on all rows of ``labelled_df(text, turns)``.

    ``turns`` lists each turn's ``role`` and zero-based starting ``line``. Turns with an unknown or
    null role, and rows without text or turns, are ignored.
    """
    roles = tuple(roles)
    n_states = 2 * len(roles)
    key_cols = ["table", "value", "state"]

    def count_events(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = Counter()
        for chunk, texts in pieces(batches):
            for text, turns in zip(texts, chunk["turns"].to_pylist(), strict=True):
                counts.update(_extract_training_events(text, turns or [], roles))
        rows = np.array([(*event, n) for event, n in counts.items()], np.int64).reshape(
            -1, 4
        )
        yield pa.record_batch(list(rows.T), [*key_cols, "n"])

    training_df = limit_arrow_batch_size(labelled_df).select("turns", text_bytes())
    counts_df = training_df.mapInArrow(
        count_events, "table long, value long, state long, n long"
    )
    tables = [
        np.zeros((size + 1, n_states)) for size in (n_states, *FEATURE_SIZES.values())
    ]
    for table, value, state, n in counts_df.groupBy(*key_cols).sum("n").collect():
        tables[table][value, state] = n
    return TranscriptModel(
        roles,
        _transition_log_probs(tables[0]),
        tuple(map(_emission_log_probs, tables[1:])),
    )


def format_chats(transcripts: DataFrame, model: TranscriptModel) -> DataFrame:
    """Add the parsed ``turns``, as ``(role, content, line)``, and their ChatML rendering ``chat``.

    Every non-blank line is assigned to exactly one turn. Only speaker markers and the blank lines
    around turns are removed, and CRLF is normalized to LF.

    Null, empty or blank texts produce no turns and an empty rendering. Long texts are not truncated
    and duplicate rows are preserved. Other columns pass through, but existing ``turns`` and
    ``chat`` columns are replaced. No shuffle is required.
    """
    parsed = annotate(
        transcripts,
        lambda texts: [list(map(model.parse, texts))],
        f"turns {TURNS_SCHEMA}",
    )
    return parsed.withColumn("chat", render_turns(col("turns")))


def render_turns(turns: Column) -> Column:
    """Render turns as ChatML, escaping delimiters in the content to prevent turn injection."""

    def render_turn(turn: Column) -> Column:
        content = replace(turn.content, lit("<|im_"), lit("< |im_"))
        return concat(
            lit(TURN_START), turn.role, lit("\n"), content, lit(f"{TURN_END}\n")
        )

    return array_join(transform(turns, render_turn), "")


def _extract_training_events(
    text: bytes, turns: list[dict], roles: tuple[str, ...]
) -> Iterator[tuple[int, ...]]:
    """Yield ``(table, value, state)`` events. Table 0 counts transitions, the others emissions."""
    start_roles = {turn["line"]: turn["role"] for turn in turns if turn}
    prev_state, role = 2 * len(roles), None
    for line in extract_line_features(split_lines(decoded(text))):
        role = start_roles.get(line.number, role)
        state = (
            2 * roles.index(role) + (line.number not in start_roles)
            if role in roles
            else MISSING
        )
        if state != MISSING:
            values = enumerate((prev_state, *line.features))
            yield from (
                (table, value, state) for table, value in values if value != MISSING
            )
        prev_state = state


def _transition_log_probs(counts: np.ndarray) -> np.ndarray:
    """Compute smoothed transition log probabilities.

    A new turn can start at any line, but only the current turn can be continued.
    """
    prev_state, state = np.indices(counts.shape)
    allowed = (state % 2 == 0) | (prev_state // 2 == state // 2)
    smoothed = counts + SMOOTHING
    totals = (smoothed * allowed).sum(axis=1, keepdims=True)
    return np.where(allowed, np.log(smoothed / totals), -np.inf)


def _emission_log_probs(counts: np.ndarray) -> np.ndarray:
    """Compute one feature's emission log probabilities. Unseen values score zero in every state.

    Sparse counts are smoothed towards the start or continuation distribution pooled over all roles.
    """
    seen = counts.any(axis=1)
    n_roles = counts.shape[1] // 2
    pooled = counts[seen].reshape(-1, n_roles, 2).sum(axis=1) + SMOOTHING
    smoothed = counts[seen] + POOLED_LINES * np.tile(
        pooled / pooled.sum(axis=0), n_roles
    )
    log_probs = np.zeros(counts.shape)
    log_probs[seen] = np.log(smoothed / smoothed.sum(axis=0))
    return log_probs
