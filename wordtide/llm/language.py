"""Language identification: sparse logistic regression on TF-IDF character n-grams.

Document frequencies are computed over all labelled documents. The weights are then fitted on a
bounded sample and calibrated on a held-out split of that sample. Prediction is a single pass with
no shuffle. Feature hashing and a limit on the number of languages bound the model size.
"""

from __future__ import annotations

from collections.abc import Collection, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    least,
    lit,
    octet_length,
    struct,
    xxhash64,
)

from wordtide.llm.arrays import RaggedArray, sizes_to_offsets, run_start_mask
from wordtide.llm.batches import (
    annotate,
    decoded,
    limit_arrow_batch_size,
    pieces,
    text_bytes,
)
from wordtide.llm.logistic import Example, Ftrl, fit_temperature, softmax
from wordtide.operators.ranking import top_k
from wordtide.session import checkpoint, run_concurrently

UNDETERMINED = "und"
MAX_EXAMPLES = 8_000
MAX_SAMPLE_BYTES = 32 << 20
MAX_LANGUAGES = 256
MIN_SCORE = 0.65

FEATURE_BITS = 18
N_FEATURES = 1 << FEATURE_BITS
# N-grams in longer texts are counted one window at a time.
WINDOW_CHARACTERS = 1 << 20
# Every fifth example of each language is held out for calibration.
CALIBRATION_STRIDE = 5


@dataclass(frozen=True)
class LanguageModel:
    """A trained language classifier.

    The weights of feature ``f`` are ``weights[weight_rows[f]]``. Unused features all map to row 0.
    """

    languages: tuple[str, ...]
    idf: np.ndarray
    weight_rows: np.ndarray
    weights: np.ndarray
    temperature: float

    def predict(self, texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Return the most likely language of each text and its calibrated probability."""
        if not self.languages:
            return np.full(len(texts), UNDETERMINED), np.zeros(len(texts))
        features, values = _tf_idf(texts, self.idf)
        weights = self.weights.take(self.weight_rows[features.values], axis=0)
        logits = features.sums(weights * values[:, None]).astype(float)
        probs = softmax(logits / self.temperature)
        predictions = np.array(self.languages, object)[probs.argmax(axis=1)]
        has_letters = features.sizes > 0
        return (
            np.where(has_letters, predictions, UNDETERMINED),
            probs.max(axis=1) * has_letters,
        )


def train_language_model(
    labelled_docs: DataFrame,
    max_examples: int = MAX_EXAMPLES,
    max_sample_bytes: int = MAX_SAMPLE_BYTES,
    optimizer: Ftrl | None = None,
) -> LanguageModel:
    """Train a language classifier on ``labelled_docs(text, lang)``.

    Other columns, and rows missing either value, are ignored. The weights are fitted on distinct,
    untruncated texts, sampled by hash and balanced across languages as far as the data allows, up
    to ``max_examples`` or ``max_sample_bytes``. The model does not depend on row order or
    partitioning. With no examples, it has no languages. More than 256 languages raise `ValueError`.
    """
    is_usable = col("lang").isNotNull() & _has_letters()
    docs = (
        limit_arrow_batch_size(labelled_docs)
        .filter(is_usable)
        .select("lang", text_bytes())
    )
    idf, sample = run_concurrently(
        docs.sparkSession,
        lambda: _idf(docs),
        lambda: _stratified_sample(docs, max_examples, max_sample_bytes),
    )
    vectors = _vectorize(sample, idf).toArrow()
    vectors = vectors.sort_by([("rank", "ascending"), ("lang", "ascending")])
    labels = vectors["lang"].to_pylist()
    languages = sorted(set(labels))
    if len(languages) > MAX_LANGUAGES:
        raise ValueError(
            f"Found {len(languages)} languages; a model holds up to {MAX_LANGUAGES}"
        )

    features = [row.values.to_numpy() for row in vectors["features"]]
    is_seen = np.zeros(N_FEATURES, bool)
    for row in features:
        is_seen[row] = True
    feature_to_column = np.cumsum(is_seen, dtype=np.int32) - 1
    training, holdout = [], []
    for rank, lang, row, values in zip(
        vectors["rank"].to_pylist(), labels, features, vectors["values"], strict=True
    ):
        example = Example(
            languages.index(lang), feature_to_column[row], values.values.to_numpy()
        )
        (training if rank % CALIBRATION_STRIDE else holdout).append(example)

    weights = (optimizer or Ftrl()).fit(training, int(is_seen.sum()), len(languages))
    logits = np.array(
        [example.values @ weights[example.features] for example in holdout], float
    )
    temperature = fit_temperature(
        logits.reshape(len(holdout), len(languages)),
        [example.label for example in holdout],
    )
    is_nonzero = weights.any(axis=1)
    weight_rows = np.zeros(N_FEATURES, np.int32)
    weight_rows[is_seen] = np.cumsum(is_nonzero) * is_nonzero
    weights = np.insert(weights[is_nonzero], 0, 0, axis=0)
    return LanguageModel(tuple(languages), idf, weight_rows, weights, temperature)


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add ``lang_pred`` and its probability ``score``, based only on each row's full ``text``.

    The result is ``und`` with score 0 if the text is null or has no letters, or if the model has no
    languages. Ties go to the language that sorts first by code point. Duplicate rows are preserved.
    Other columns pass through, except those with the same name as an output column.
    """
    return annotate(docs, model.predict, "lang_pred string, score double")


def keep_languages(
    docs: DataFrame,
    model: LanguageModel,
    languages: Collection[str] | None = None,
    min_score: float = MIN_SCORE,
) -> DataFrame:
    """Filter ``docs`` to rows in one of ``languages`` with a score of at least ``min_score``.

    Rows are returned unchanged. ``languages`` defaults to all of the model's languages. Texts
    without letters are always dropped; if the model has no languages, only those are dropped.
    """
    if not model.languages:
        return docs.filter(_has_letters())
    allowed = set(model.languages if languages is None else languages) - {UNDETERMINED}
    predictions = identify_languages(
        docs.select("text", struct("*").alias("row")), model
    )
    is_accepted = col("lang_pred").isin(sorted(allowed)) & (col("score") >= min_score)
    return predictions.filter(is_accepted).select("row.*")


def _has_letters() -> Column:
    return col("text").rlike(r"\p{L}")


def _ngram_counts(texts: list[bytes]) -> tuple[RaggedArray, np.ndarray]:
    """Return each text's distinct hashed n-grams and their term frequencies."""
    lowered = [f"{decoded(text).lower()} " for text in texts]
    joined = "".join([" ", *lowered, " "])
    offsets = sizes_to_offsets([len(text) for text in lowered])
    text_keys = np.arange(len(texts) + 1, dtype=np.uint32) << FEATURE_BITS

    def count_window(start: int) -> tuple[np.ndarray, np.ndarray]:
        end = start + WINDOW_CHARACTERS
        char_text_keys = np.repeat(text_keys[:-1], np.diff(offsets.clip(start, end)))
        keys = np.sort(_ngram_keys(joined[start : end + 2], char_text_keys))
        run_starts = np.flatnonzero(run_start_mask(keys))
        return keys[run_starts], np.diff(run_starts, append=len(keys))

    keys, counts = count_window(0)
    for new_keys, new_counts in map(
        count_window, range(0, offsets[-1], WINDOW_CHARACTERS)[1:]
    ):
        keys, inverse = np.unique(np.append(keys, new_keys), return_inverse=True)
        counts = np.bincount(inverse, np.append(counts, new_counts))
    features = (keys & (N_FEATURES - 1)).view(np.int32)
    return RaggedArray(features, np.searchsorted(keys, text_keys)), counts


def _ngram_keys(window: str, text_keys: np.ndarray) -> np.ndarray:
    """Return one key per n-gram, with its text's key in the high bits and its hash in the low bits.

    The first and last characters of ``window`` are context only. Each letter yields a unigram, a
    bigram with the next character, and a trigram with both neighbours. All non-letters are
    normalized to the same word boundary symbol.
    """
    code_points = np.frombuffer(window.encode("utf-32-le"), np.uint32)
    is_letter = np.strings.isalpha(code_points.view("U1"))
    code_points = code_points * is_letter
    hashes = np.zeros(len(text_keys), np.uint32)
    keys = []
    for neighbours in (code_points[1:-1], code_points[2:], code_points[:-2]):
        hashes = ((hashes ^ (hashes >> 15)) + neighbours) * 0x9E3779B1
        keys.append((hashes >> (32 - FEATURE_BITS) | text_keys)[is_letter[1:-1]])
    return np.concatenate(keys)


def _tf_idf(texts: list[bytes], idf: np.ndarray) -> tuple[RaggedArray, np.ndarray]:
    """Return each text's features and their L2-normalized, sublinear TF-IDF values."""
    features, counts = _ngram_counts(texts)
    values = (1 + np.log(counts, dtype=np.float32)) * idf[features.values]
    return features, values / np.repeat(
        np.sqrt(features.sums(values * values)), features.sizes
    )


def _idf(docs: DataFrame) -> np.ndarray:
    """Compute the smoothed inverse document frequency of every feature over ``docs``."""

    def count_docs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # The extra element at the end holds the total document count.
        totals = np.zeros(N_FEATURES + 1, np.int64)
        for _, texts in pieces(batches):
            np.add.at(totals, _ngram_counts(texts)[0].values, 1)
            totals[-1] += len(texts)
        yield pa.record_batch(
            {"feature": np.flatnonzero(totals), "docs": totals[totals > 0]}
        )

    partial_counts = docs.select("text").mapInArrow(
        count_docs, "feature long, docs long"
    )
    counts = (
        partial_counts.groupBy("feature").agg(F.sum("docs").alias("docs")).toArrow()
    )
    doc_freqs = np.zeros(N_FEATURES + 1)
    doc_freqs[counts["feature"].to_numpy()] = counts["docs"].to_numpy()
    return (1 + np.log((1 + doc_freqs[-1]) / (1 + doc_freqs[:-1]))).astype(np.float32)


def _stratified_sample(docs: DataFrame, max_examples: int, max_bytes: int) -> DataFrame:
    """Sample ``(lang, text, rank)`` round-robin across languages, ranking only the text hashes."""
    hashed = docs.withColumn("draw", xxhash64("text"))
    # Cap the size, since a text of any length has at most N_FEATURES features.
    size = least(octet_length("text"), lit(N_FEATURES)).alias("size")
    candidates = checkpoint(hashed.select("lang", "draw", size).distinct())
    round_robin_order = ["rank", "lang"]
    sample_keys = checkpoint(
        top_k(candidates, max_examples, ["lang"], ["draw"])
        .orderBy(*round_robin_order)
        .limit(max_examples)
        .withColumn("size", F.sum("size").over(Window.orderBy(*round_robin_order)))
        .filter(col("size") <= max_bytes)
        .drop("size")
    )
    return hashed.join(broadcast(sample_keys), ["lang", "draw"]).drop("draw").distinct()


def _vectorize(sample: DataFrame, idf: np.ndarray) -> DataFrame:
    """Replace the sample's text with sparse TF-IDF ``features`` and ``values`` columns."""

    def vectorize_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for rows, texts in pieces(batches):
            (features, offsets), values = _tf_idf(texts, idf)
            rows = rows.append_column(
                "features", pa.ListArray.from_arrays(offsets, features)
            )
            yield rows.append_column(
                "values", pa.ListArray.from_arrays(offsets, values)
            )

    schema = "lang string, rank long, features array<int>, values array<float>"
    return sample.mapInArrow(vectorize_batches, schema)
