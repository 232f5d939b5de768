"""Test language identification on synthetic data: accuracy, sparsity, calibration, edge cases."""

import random

import numpy as np
import pytest
from pyspark.sql.functions import lit

from tests.llm.corpus import collect_column_by_id, documents, create_texts_df
from tests.support import rows
from wordtide.llm import (
    identify_languages,
    keep_languages,
    language,
    train_language_model,
)
from wordtide.llm.logistic import Example, Ftrl, fit_temperature, softmax

# The first two languages have the same letters, so only longer n-grams tell them apart.
SYLLABLES = {"ka": "ka ri to mu", "ak": "ku ra ti mo", "ru": "ка ри то му"}


def generate_language_text(lang: str, seed, n_words: int = 12) -> str:
    rng = random.Random(seed)
    syllables = SYLLABLES[lang].split()
    return " ".join("".join(rng.choices(syllables, k=3)) for _ in range(n_words))


@pytest.fixture(scope="module")
def labelled(spark):
    langs = 300 * ["ka"] + 60 * ["ak"] + 20 * ["ru"]
    data = [(i, generate_language_text(lang, i), lang) for i, lang in enumerate(langs)]
    return documents(
        spark, [*data, *data[:5], (None, None, "xx"), (1, "123", "xx"), (2, "abc")]
    )


@pytest.fixture(scope="module")
def model(labelled):
    return train_language_model(labelled, max_examples=120)


def test_identifies_common_and_rare_languages_in_unseen_texts(spark, model):
    langs = 30 * list(SYLLABLES)
    docs = create_texts_df(
        spark,
        [
            generate_language_text(lang, f"new {n}").upper()
            for n, lang in enumerate(langs)
        ],
    )
    result = identify_languages(docs, model)
    assert model.languages == ("ak", "ka", "ru")
    assert collect_column_by_id(result, "lang_pred") == langs
    assert all(0.8 < score < 1 for score in collect_column_by_id(result, "score"))


def test_classifies_long_text_without_truncation(spark, model):
    text = f"{generate_language_text('ka', 0, 20_000)} {generate_language_text('ru', 0, 200_000)}"
    assert collect_column_by_id(
        identify_languages(create_texts_df(spark, [text]), model), "lang_pred"
    ) == ["ru"]


def test_ngram_counts_do_not_depend_on_window_size(monkeypatch):
    texts = [
        generate_language_text("ru", 0).encode(),
        b"",
        b"a-b",
        generate_language_text("ka", 0).encode(),
    ]
    (features, offsets), counts = language._ngram_counts(texts)
    monkeypatch.setattr(language, "WINDOW_CHARACTERS", 7)
    np.testing.assert_equal(
        language._ngram_counts(texts), ((features, offsets), counts)
    )


def test_training_sample_respects_byte_limit(labelled):
    assert train_language_model(labelled, max_sample_bytes=200).languages == (
        "ak",
        "ka",
    )


def test_model_does_not_depend_on_partitioning(labelled, model):
    retrained = train_language_model(labelled.repartition(5), max_examples=120)
    np.testing.assert_array_equal(retrained.weights, model.weights)
    assert retrained.temperature == model.temperature


def test_document_frequencies_use_all_rows_not_just_training_sample(model):
    ((feature, *_), _), _ = language._ngram_counts([b"q"])
    assert model.idf[feature] == pytest.approx(1 + np.log(1 + 385))


def test_texts_without_letters_are_undetermined(spark, model):
    docs = create_texts_df(spark, [None, "", "12 + 3", "🙂"]).withColumn(
        "score", lit("mine")
    )
    assert rows(identify_languages(docs, model).select("lang_pred", "score")) == 4 * [
        ("und", 0.0)
    ]


def test_drops_other_languages_and_low_confidence_rows_and_preserves_the_rest(
    spark, model
):
    ka_text = generate_language_text("ka", "x")
    data = [
        (1, ka_text),
        (1, ka_text),
        (None, ka_text),
        (2, generate_language_text("ru", 0)),
        (3, "漢字"),
        (4, None),
    ]
    docs = documents(spark, data).withColumns(
        {"score": lit(-1), "lang_pred": lit("mine")}
    )
    filtered_df = keep_languages(docs, model, ["ka", "ak"])
    assert filtered_df.dtypes == docs.dtypes
    assert rows(filtered_df.select("doc_id", "score")) == [(1, -1), (1, -1), (None, -1)]


@pytest.mark.parametrize(
    ("table", "expected"), [([], ("und", 0)), ([(1, "a", "xx")], ("xx", 1))]
)
def test_model_with_zero_or_one_language_still_predicts(spark, table, expected):
    model = train_language_model(documents(spark, table))
    result = identify_languages(create_texts_df(spark, ["word"]), model)
    assert rows(result.select("lang_pred", "score")) == [expected]
    assert collect_column_by_id(
        keep_languages(create_texts_df(spark, ["word", "1", None]), model), "text"
    ) == ["word"]
    assert keep_languages(create_texts_df(spark, []), model).count() == 0


def test_l1_penalty_zeroes_out_noise_features():
    rng = np.random.default_rng(0)
    examples = [
        Example(n % 2, np.array([n % 2, rng.integers(2, 200)]), np.ones(2, np.float32))
        for n in range(400)
    ]
    dense, sparse = (Ftrl(l1=l1).fit(examples, 200, 2) for l1 in (0, 1.5))
    assert np.flatnonzero(sparse.any(axis=1)).tolist() == [0, 1]
    assert sparse[:2].argmax(axis=1).tolist() == [0, 1]
    assert dense.any(axis=1).sum() > 100


@pytest.mark.parametrize("exaggeration", [0.25, 4.0])
def test_temperature_calibration_recovers_logit_scale(exaggeration):
    rng = np.random.default_rng(0)
    logits = 2 * rng.normal(size=(5_000, 3))
    labels = [rng.choice(3, p=probabilities) for probabilities in softmax(logits)]
    assert fit_temperature(exaggeration * logits, labels) == pytest.approx(
        exaggeration, rel=0.06
    )
