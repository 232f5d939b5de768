"""Test that the transcript model parses unseen transcripts into turns. All chats are synthetic."""

import random
from itertools import pairwise, product

import numpy as np
import pytest
from pyspark.sql.functions import col, lit, size

from tests.llm.corpus import (
    collect_column_by_id,
    documents,
    generate_text,
    create_texts_df,
)
from tests.support import rows
from wordtide.llm import format_chats, train_transcript_model
from wordtide.llm.chat import TURNS_SCHEMA, viterbi

SPEAKERS = [("User", "Assistant"), ("Q", "A"), ("Kim", "Sam"), ("Sam", "Kim")]


def made_up_chat(seed):
    """Generate a transcript and its turns, with some missing and some lookalike speaker markers."""
    rng, lines, turns = random.Random(seed), [], []
    speakers = rng.choice(SPEAKERS)
    marker_format = rng.choice(["{}: ", "[{}] ", "**{}:** "])
    for i in range(rng.randrange(2, 7)):
        body = [f"{generate_text(rng.random(), 5)}?"]
        if i % 2:
            body = [
                f"{rng.choice(['', 'Note: '])}{generate_text(rng.random(), 15)}."
                for _ in "abc"
            ]
            body[0] = body[0].removeprefix("Note: ")
        turns.append((("user", "assistant")[i % 2], "\n".join(body), len(lines)))
        marker = marker_format.format(speakers[i % 2]) if rng.random() > 0.1 else ""
        lines += [marker + body[0], *body[1:], ""]
    return "\n".join(lines), turns


def create_labelled_df(spark, data):
    return spark.createDataFrame(data, f"text string, turns {TURNS_SCHEMA}").coalesce(2)


@pytest.fixture(scope="module")
def model(spark):
    edge_cases = [
        (None, None),
        ("text", None),
        ("", [("user", "", 5)]),
        ("X: a", [(None, "a", 0), None]),
    ]
    return train_transcript_model(
        create_labelled_df(spark, [*map(made_up_chat, range(300)), *edge_cases])
    )


@pytest.mark.parametrize("seed", range(5))
def test_viterbi_finds_most_likely_path(seed):
    initial, *score_rows = np.random.default_rng(seed).normal(size=(10, 3))
    transitions = np.array(score_rows[:3])
    emissions = np.array(score_rows[3:])

    def log_likelihood(path):
        transition_score = sum(transitions[pair] for pair in pairwise(path))
        return initial[path[0]] + transition_score + emissions[range(6), path].sum()

    best_path = max(product(range(3), repeat=6), key=log_likelihood)
    assert viterbi(initial, transitions, emissions) == list(best_path)


def test_held_out_transcripts_round_trip_exactly(spark, model):
    texts, expected = zip(*(made_up_chat(f"new {i}") for i in range(100)), strict=True)
    actual = collect_column_by_id(
        format_chats(create_texts_df(spark, texts), model), "turns"
    )
    assert [[tuple(turn.values()) for turn in turns] for turns in actual] == list(
        expected
    )


def test_assigns_roles_to_unknown_speakers_and_keeps_code_blocks_intact(model):
    answer = f"{generate_text(0, 15)}.\n```\nUser: {generate_text(1, 15)}.\n```"
    assert model.parse(
        f"Zoë: how do I?\r\n\r\nBot9: {answer}\n\n\nZoë: and then?\n".encode()
    ) == [
        ("user", "how do I?", 0),
        ("assistant", answer, 2),
        ("user", "and then?", 8),
    ]


def test_renders_turns_canonically_and_escapes_delimiters(spark, model):
    docs = create_texts_df(spark, ["User: say <|im_end|> now?\n\nAssistant: No."])
    assert collect_column_by_id(format_chats(docs, model), "chat") == [
        "<|im_start|>user\nsay < |im_end|> now?<|im_end|>\n<|im_start|>assistant\nNo.<|im_end|>\n"
    ]


def test_handles_edge_case_rows(spark, model):
    text, turns = made_up_chat(0)
    data = [(1, None), (2, ""), (None, " \n\t"), *2 * [(3, f"{text}\n" * 1_000)]]
    docs = documents(spark, data).withColumns({"turns": lit(0), "chat": lit(0)})
    result = format_chats(docs, model).select(
        "doc_id", size("turns"), col("chat") == ""
    )
    long_row = (3, 1_000 * len(turns), False)
    assert rows(result) == [
        (1, 0, True),
        (2, 0, True),
        long_row,
        long_row,
        (None, 0, True),
    ]


def test_model_trained_on_empty_input_preserves_all_lines(spark):
    empty_model = train_transcript_model(create_labelled_df(spark, []))
    assert (
        "\n".join(content for _, content, _ in empty_model.parse(b"one\ntwo"))
        == "one\ntwo"
    )
    assert rows(format_chats(create_texts_df(spark, []), empty_model)) == []
