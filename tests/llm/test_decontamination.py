"""Test the sketch-based benchmark search against a brute-force containment check."""

import pytest
from pyspark.sql.functions import lit

from tests.llm.corpus import (
    collect_column_by_id,
    documents,
    replace_random_words,
    reference_shingles,
    reference_tokenize,
    generate_text,
    create_texts_df,
)
from tests.support import rows
from wordtide.llm import decontamination, drop_contaminated, find_benchmark_items

BENCHMARK_ITEMS = [
    *(generate_text(f"item {n}", n) for n in (5, 8, 12, 20, 36, 70, 300)),
    "Écho est un mot très beau",
]


def create_items_df(spark, items):
    return spark.createDataFrame(list(items), "item_id long, text string").coalesce(1)


def generate_contaminated_texts():
    texts = [None, "", "ÉCHO, est (un) mot; TRÈS beau!", generate_text("clean", 500)]
    for i, item in enumerate(BENCHMARK_ITEMS):
        words = item.split()
        half = len(words) // 2
        variants = [
            replace_random_words(item, n_edits, n_edits) for n_edits in (0, 1, 2, 4)
        ]
        variants += [
            " ".join(words[:n])
            for n in range(len(words) * 3 // 4, len(words) * 3 // 4 + 3)
        ]
        variants.append(
            " ".join([*words[half:], generate_text("between", 900), *words[:half]])
        )
        texts += [
            f"{generate_text(i, 40)} {variant}\n{generate_text(-i - 1, 40)}"
            for variant in variants
        ]
    return [
        *texts,
        f"{generate_text('long', 200_000)} {BENCHMARK_ITEMS[0]}",
        " ".join(BENCHMARK_ITEMS),
    ]


def reference_matches(text, threshold):
    def get_shingles(raw_text):
        return reference_shingles(reference_tokenize((raw_text or "").lower(), r"\w+"))

    doc_shingles = get_shingles(text)
    scores = [
        len(shingles & doc_shingles) / len(shingles)
        for shingles in map(get_shingles, BENCHMARK_ITEMS)
    ]
    return [
        {"item_id": n, "containment": s} for n, s in enumerate(scores) if s >= threshold
    ]


@pytest.mark.parametrize(
    ("threshold", "index_bytes"), [(0.75, 10**6), (0.3, 10**6), (0.75, 300)]
)
def test_matches_brute_force_search(spark, monkeypatch, threshold, index_bytes):
    monkeypatch.setattr(decontamination, "MAX_INDEX_TEXT_BYTES", index_bytes)
    texts = generate_contaminated_texts()
    items = create_items_df(spark, enumerate(BENCHMARK_ITEMS))
    result = find_benchmark_items(create_texts_df(spark, texts), items, threshold)
    assert collect_column_by_id(result, "benchmark_items") == [
        reference_matches(text, threshold) for text in texts
    ]


def test_handles_edge_case_benchmark_items(spark):
    items = [
        (1, None),
        (2, "?!"),
        (3, "the"),
        (None, BENCHMARK_ITEMS[0]),
        (4, BENCHMARK_ITEMS[0]),
        (4, BENCHMARK_ITEMS[0]),
    ]
    docs = create_texts_df(spark, ["The.", "the cat", BENCHMARK_ITEMS[0], None])
    actual = collect_column_by_id(
        find_benchmark_items(docs, create_items_df(spark, items)), "benchmark_items"
    )
    assert [[match["item_id"] for match in matches] for matches in actual] == [
        [3],
        [],
        [None, 4],
        [],
    ]


def test_clean_rows_pass_through_unchanged(spark):
    data = [
        (1, "clean"),
        (1, "clean"),
        (1, BENCHMARK_ITEMS[2]),
        (None, BENCHMARK_ITEMS[2]),
        (None, None),
    ]
    docs = documents(spark, data).withColumns(
        {"benchmark_items": lit(7), "row": lit(8)}
    )
    clean_df = drop_contaminated(
        docs, create_items_df(spark, enumerate(BENCHMARK_ITEMS))
    )
    assert rows(clean_df.drop("lang", "source")) == [
        *2 * [(1, "clean", 7, 8)],
        (None, None, 7, 8),
    ]


def test_handles_empty_documents_or_benchmark(spark):
    assert (
        drop_contaminated(
            create_texts_df(spark, ["a"]), create_items_df(spark, [])
        ).count()
        == 1
    )
    assert (
        drop_contaminated(
            create_texts_df(spark, []), create_items_df(spark, [(1, "a")])
        ).count()
        == 0
    )
