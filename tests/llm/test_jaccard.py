"""Test the sketch join's similar pairs and connected components against an all-pairs comparison."""

from itertools import combinations

import pytest
from pyspark.sql.functions import lit

from tests.llm.corpus import (
    documents,
    replace_random_words,
    reference_shingles,
    reference_tokenize,
    generate_text,
    create_texts_df,
)
from tests.support import rows
from wordtide.llm import (
    drop_near_duplicates,
    jaccard,
    jaccard_components,
    jaccard_links,
)


def generate_edge_case_texts() -> list[str | None]:
    base = generate_text("base", 120)
    passage = generate_text("passage", 60)
    ten_words = generate_text("ten", 10).split()
    chain = [generate_text("chain", 140)]
    for step in range(8):
        chain.append(replace_random_words(chain[-1], 3, step))
    return [
        *(None, "", " \t\n", "one", "ONE", "one two", "É", "é"),
        # Sharing 3 of 4 shingles meets the similarity threshold; sharing 2 of 3 does not.
        *(" ".join(ten_words[:n]) for n in (6, 7, 8)),
        *(replace_random_words(base, i % 6, i) for i in range(60)),
        *(f"{generate_text(i, i)} {passage}" for i in range(25)),
        *reversed(chain),
        # These lengths fall on both sides of a size band boundary.
        *(
            " ".join(generate_text("edge", 200).split()[:n])
            for n in (99, 100, 132, 176, 177)
        ),
        *(
            generate_text("long", 40_000),
            replace_random_words(generate_text("long", 40_000), 1_000, 0),
        ),
        *(generate_text(f"alone {i}", 50) for i in range(30)),
    ]


def reference_similar_pairs(texts, threshold_pct, width=5):
    sets = [reference_shingles(reference_tokenize(text), width) for text in texts]
    overlaps = {
        (a, b): len(sets[a] & sets[b]) for a, b in combinations(range(len(sets)), 2)
    }
    return sets, [
        (a, b, overlap / union)
        for (a, b), overlap in overlaps.items()
        if overlap
        and 100 * overlap
        >= threshold_pct * (union := len(sets[a]) + len(sets[b]) - overlap)
    ]


def reference_components(texts):
    sets, links = reference_similar_pairs(texts, 75)
    labels = list(range(len(texts)))
    for a, b, _ in links:
        low, high = sorted((labels[a], labels[b]))
        labels = [low if label == high else label for label in labels]
    return [(doc_id, len(sets[doc_id]), label) for doc_id, label in enumerate(labels)]


@pytest.fixture
def small_tiles(monkeypatch):
    monkeypatch.setattr(jaccard, "SLICE_SETS", 8)


def test_components_match_brute_force(spark):
    texts = generate_edge_case_texts()
    assert rows(
        jaccard_components(create_texts_df(spark, texts))
    ) == reference_components(texts)


def test_components_match_brute_force_with_small_tiles_and_no_broadcasts(
    spark, small_tiles, limit_broadcasts
):
    limit_broadcasts(200)
    texts = generate_edge_case_texts()
    assert rows(
        jaccard_components(create_texts_df(spark, texts))
    ) == reference_components(texts)


def test_join_finds_all_similar_pairs_of_distinct_shingle_sets(spark, small_tiles):
    texts = generate_edge_case_texts()
    sets, expected = reference_similar_pairs(texts, 60, width=3)
    links, members = jaccard_links(
        create_texts_df(spark, texts), threshold=0.6, width=3
    )
    canonical_ids = {
        doc_id: sets.index(shingles) for doc_id, shingles in enumerate(sets) if shingles
    }
    assert rows(members) == sorted(canonical_ids.items())
    assert rows(links) == [
        link for link in expected if all(canonical_ids[n] == n for n in link[:2])
    ]


def test_large_near_duplicate_group_is_verified_with_linear_work(
    spark, small_tiles, monkeypatch
):
    tile_row_counts = []
    original_verify = jaccard._SketchJoin._verified

    def count_tile_rows(join, tiles, *args):
        tile_row_counts.append(tiles.count())
        return original_verify(join, tiles, *args)

    monkeypatch.setattr(jaccard._SketchJoin, "_verified", count_tile_rows)
    texts = [
        replace_random_words(generate_text("hot", 200), min(i, 2), i)
        for i in range(600)
    ]
    result = jaccard_components(create_texts_df(spark, texts))
    assert rows(result.select("component_id").distinct()) == [(0,)]
    assert sum(tile_row_counts) < 3 * len(texts)


def test_tile_size_stays_bounded_with_skewed_doc_id(spark, small_tiles, monkeypatch):
    tile_sizes = []
    original_verify = jaccard._SketchJoin._verified

    def record_tile_sizes(join, tiles, sets, *args):
        joined_df = tiles.join(
            sets, [name for name in tiles.columns if name in sets.columns]
        )
        tile_sizes.extend(
            size for *_, size in rows(joined_df.groupBy(*jaccard.TILE_KEY).count())
        )
        return original_verify(join, tiles, sets, *args)

    monkeypatch.setattr(jaccard._SketchJoin, "_verified", record_tile_sizes)
    skewed = [(1_000, generate_text(i, 80)) for i in range(100)]
    near_duplicates = [
        (i, replace_random_words(text, 1, i)) for i, (_, text) in enumerate(skewed)
    ]
    unrelated = [(i, generate_text(i, 80)) for i in range(100, 200)]
    result = jaccard_components(documents(spark, skewed + near_duplicates + unrelated))
    assert rows(result.select("doc_id", "component_id")) == [
        *((i, 0 if i < 100 else i) for i in range(200)),
        *100 * [(1_000, 0)],
    ]
    assert max(tile_sizes) <= 2 * jaccard.SLICE_SETS


def test_keeps_one_row_per_group_with_edge_case_ids_and_conflicting_columns(spark):
    text_a, text_b, text_c = (generate_text(seed, 30) for seed in range(3))
    data = [
        (5, text_a),
        (5, text_a),
        (7, text_a),
        (8, text_b),
        (9, text_b),
        (9, text_a),
    ]
    data += [(None, text_a), (None, text_c), (1, None), (2, None), (3, "")]
    conflicting_cols = {"component_id": lit("mine"), "row": lit(1), "goes": lit(True)}
    docs = documents(spark, data).withColumns(conflicting_cols)
    deduplicated_df = drop_near_duplicates(docs)
    assert deduplicated_df.dtypes == docs.dtypes
    assert rows(deduplicated_df.select("doc_id", "text")) == [
        *((1, None), (2, None), (3, ""), (5, text_a)),
        *((None, text) for text in sorted([text_a, text_c])),
    ]


def test_empty_input_has_no_components(spark):
    assert rows(jaccard_components(create_texts_df(spark, []))) == []


def test_rejects_out_of_range_threshold(spark):
    with pytest.raises(ValueError, match="threshold"):
        jaccard_components(create_texts_df(spark, []), threshold=1.5)
