"""Predict a line's year from its words with a naive Bayes classifier.

A model is a table with one row per word and one weight per year, in columns such as ``y2008``. It
is trained by aggregation and applied by a join, so the vocabulary never has to fit on one machine.
The class priors are stored under the empty token, which is appended to every line.
"""

from __future__ import annotations

import logging
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_distinct,
    array_max,
    avg,
    broadcast,
    coalesce,
    col,
    count,
    count_if,
    exp,
    explode,
    lit,
    log1p,
    pmod,
    sort_array,
    struct,
    try_divide,
    when,
)

from wordtide.functions.dates import NEWS_YEARS, YearRange
from wordtide.operators.joins import Lookup
from wordtide.operators.tokens import deduplicate_lines, with_filtered_words
from wordtide.operators.word_set import WordSet
from wordtide.operators.years import extract_year
from wordtide.paths import publishing, write_json
from wordtide.session import checkpoint, new_temp_path, run_concurrently
from wordtide.sources.tables import read_corpus

log = logging.getLogger(__name__)

FOLDS = 5
# Fold ID of unlabelled lines, and of the model trained on all labelled lines that scores them.
NO_FOLD = -1
PRIOR_TOKEN = ""
# A word's observed year counts outweigh the prior once it appears in about this many lines.
SMOOTHING_LINES = 20


def train_and_predict_years(
    lines: DataFrame, output: str, stop_words: WordSet, years: YearRange = NEWS_YEARS
) -> DataFrame:
    """Return ``(line_id, year, guessed_year, confidence)`` for lines with words after filtering.

    Dated lines are cross-validated: each is scored by a model trained on the other folds. Folds are
    assigned by hashing a line's words, so duplicates cannot leak the label. The model trained on
    all dated lines scores the undated ones and is saved to ``model``. Held-out accuracy is written
    to ``summary.json``.
    """
    spark = lines.sparkSession
    examples = _with_folds(
        checkpoint(_build_examples(lines, stop_words, years)).filter("size(words) > 0")
    )
    models = Lookup.of(_train_models(examples, years), ["fold", "word"], "uses")
    full_model = models.table.filter(col("fold") == NO_FOLD)
    with publishing(spark, output) as staging_dir:
        predictions, _ = run_concurrently(
            spark,
            partial(checkpoint, _predict(examples, models)),
            partial(full_model.write.parquet, f"{staging_dir}/model"),
        )
        accuracy = _held_out_accuracy(predictions)
        write_json(spark, f"{staging_dir}/summary.json", accuracy)
    log.info("Years guessed on lines that were not learned from: %s", accuracy)
    return predictions


def predict_years(lines: DataFrame, stop_words: WordSet, model_path: str) -> DataFrame:
    """Predict the years of new lines with a saved model."""
    model = Lookup.of(
        lines.sparkSession.read.parquet(model_path), ["fold", "word"], "uses"
    )
    examples = _build_examples(lines, stop_words, NEWS_YEARS).filter("size(words) > 0")
    return _predict(examples.withColumn("fold", lit(NO_FOLD)), model).drop("year")


def _build_examples(
    lines: DataFrame, stop_words: WordSet, years: YearRange
) -> DataFrame:
    tokenized = with_filtered_words(
        extract_year(deduplicate_lines(lines), years), stop_words
    )
    return tokenized.select(
        "line_id", "year", sort_array(array_distinct("words")).alias("words")
    )


def _with_folds(examples: DataFrame) -> DataFrame:
    """Add ``fold``. If all dated lines hash to the same fold, the first line gets its own."""
    is_dated = col("year").isNotNull()
    fold = pmod(F.hash("words"), FOLDS)
    is_single_fold, first_id = (
        examples.filter(is_dated)
        .agg(F.min(fold) == F.max(fold), F.min("line_id"))
        .first()
    )
    if is_single_fold:
        fold = (col("line_id") == first_id).cast("int")
    return examples.withColumn("fold", when(is_dated, fold).otherwise(NO_FOLD))


def _explode_words(examples: DataFrame) -> DataFrame:
    word = explode(array_append("words", PRIOR_TOKEN))
    return examples.select("line_id", "year", "fold", word.alias("word"))


def _train_models(examples: DataFrame, years: YearRange) -> DataFrame:
    """Train all models from one aggregation by subtracting each fold's counts from the totals."""
    year_cols = [f"y{year}" for year in years.each()]
    year_counts = (
        count_if(col("year") == year).alias(f"y{year}") for year in years.each()
    )
    fold_counts = checkpoint(
        _explode_words(examples)
        .groupBy("fold", "word")
        .agg(count("*").alias("uses"), *year_counts)
    )

    def get_training_counts(counts: DataFrame) -> DataFrame:
        word_window = Window.partitionBy("word")
        out_of_fold = counts.withColumns(
            {n: F.sum(n).over(word_window) - col(n) for n in year_cols}
        )
        totals = counts.groupBy("word").agg(
            *(F.sum(n).alias(n) for n in ["uses", *year_cols])
        )
        return out_of_fold.filter(col("fold") != NO_FOLD).unionByName(
            totals.withColumn("fold", lit(NO_FOLD))
        )

    line_count = sum(map(col, year_cols))
    priors = get_training_counts(fold_counts.filter(col("word") == PRIOR_TOKEN)).select(
        "fold",
        struct(*(try_divide(n, line_count).alias(n) for n in year_cols)).alias("share"),
    )

    def compute_weight(name: str) -> Column:
        """Return a year's log weight: null without training lines, so it is never predicted."""
        prior = col("share")[name]
        evidence = log1p(try_divide(name, prior * SMOOTHING_LINES))
        return (
            when(col("word") == PRIOR_TOKEN, F.log(prior))
            .otherwise(evidence)
            .alias(name)
        )

    counts_with_priors = get_training_counts(fold_counts).join(
        broadcast(priors), "fold"
    )
    return counts_with_priors.select(
        "fold", "word", "uses", *map(compute_weight, year_cols)
    )


def _predict(examples: DataFrame, models: Lookup) -> DataFrame:
    year_cols = [name for name in models.table.columns if name[1:].isdigit()]
    scores = (
        models.join(_explode_words(examples))
        .groupBy("line_id", "year")
        .agg(*(F.sum(name).alias(name) for name in year_cols))
        .withColumn("best", array_max(array(*year_cols)))
    )
    max_score = col("best")
    prediction = coalesce(
        *(when(col(name) == max_score, int(name[1:])) for name in year_cols)
    )
    normalizer = sum(
        coalesce(exp(col(name) - max_score), lit(0.0)) for name in year_cols
    )
    return scores.select(
        "line_id",
        "year",
        prediction.alias("guessed_year"),
        try_divide(lit(1.0), normalizer).alias("confidence"),
    )


def _held_out_accuracy(predictions: DataFrame) -> dict[str, float | None]:
    is_correct = (col("guessed_year") == col("year")).cast("int")
    metrics = count(is_correct).alias("held_out_lines"), avg(is_correct).alias(
        "accuracy"
    )
    return predictions.agg(*metrics).first().asDict()


def guess_line_years(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Predict each line's year from its words alone, so undated lines can be assigned a year.

    Returns ``(line_id, year, guessed_year, confidence)``.
    """
    lines, stop_words = read_corpus(spark, data_dir)
    return train_and_predict_years(
        lines, output or new_temp_path(spark, "guess_line_years"), stop_words
    )
