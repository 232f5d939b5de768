"""Check the array kernels against pure Python, and the parity bounds on arbitrary sets."""

from fractions import Fraction
from itertools import combinations

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpus import reference_shingles, reference_tokenize
from wordtide.llm.arrays import RaggedArray, sizes_to_offsets
from wordtide.llm.batches import MAX_CHUNK_ROWS, CHUNK_BYTES, pieces
from wordtide.llm.parity import build_bit_sketches, build_block_sketches
from wordtide.llm.shingles import WHITESPACE_TRANSLATION, shingle_sets

TEXT_FRAGMENTS = [
    "a",
    "A",
    "b",
    "é",
    "É",
    "\0",
    "abcdefgh",
    "\xa0",
    " ",
    " ",
    "\n",
    "\v",
]
TEXTS = st.lists(
    st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=30).map("".join), max_size=6
)


@settings(deadline=None)
@given(TEXTS, st.integers(1, 5))
def test_hashed_shingle_overlap_matches_reference(texts, width):
    hashed = shingle_sets(
        [text.encode() for text in texts], WHITESPACE_TRANSLATION, width
    ).rows()
    expected = [reference_shingles(reference_tokenize(text), width) for text in texts]
    assert list(map(len, hashed)) == list(map(len, expected))
    for a, b in combinations(range(len(texts)), 2):
        assert len(np.intersect1d(hashed[a], hashed[b])) == len(
            expected[a] & expected[b]
        )


@settings(deadline=None, max_examples=300)
@given(
    st.integers(0, 10**6),
    st.sampled_from([1, 2, 3, 6, 9, 95, 96, 110, 128, 129, 400, 512]),
    st.floats(0, 1),
    st.sampled_from([Fraction(1, 5), Fraction(3, 4), Fraction(1)]),
    st.sampled_from([0, 5, 20]),
)
def test_sets_at_similarity_threshold_share_a_block_after_pruning(
    seed, n_shared, split_fraction, threshold, skew_bits
):
    n_differing = int(n_shared / threshold) - n_shared
    values = np.random.default_rng(seed).integers(
        2**64, size=n_shared + n_differing, dtype=np.uint64
    )
    values >>= skew_bits
    split_index = int(split_fraction * n_differing)
    sets = [np.sort(values[: split_index + n_shared]), np.sort(values[split_index:])]

    ragged_sets = RaggedArray(
        np.concatenate(sets), sizes_to_offsets([len(hashes) for hashes in sets])
    )
    sketches = build_block_sketches(ragged_sets, threshold)
    retained_blocks = [set(), set()]
    for set_index, blocks, n_prunable in zip(
        sketches.owner, sketches.blocks.rows(), sketches.spare
    ):
        retained_blocks[set_index].update(sorted(blocks.tolist())[n_prunable:])
    assert retained_blocks[0] & retained_blocks[1]

    bits = build_bit_sketches(sets)
    assert np.bitwise_count(bits[0] ^ bits[1]).sum() <= n_differing


def test_chunks_are_bounded_and_preserve_texts_and_order():
    texts = [b""] * 10_000 + [b"x" * (3 * CHUNK_BYTES)] + [b"y" * 1000] * 600
    batch = pa.record_batch({"n": range(len(texts)), "text": texts})
    chunks = list(pieces([batch, batch.slice(0, 0)]))
    assert [text for _, chunk in chunks for text in chunk] == texts
    assert [n for rows, _ in chunks for n in rows["n"].to_pylist()] == list(
        range(len(texts))
    )
    assert all(
        len(chunk) <= MAX_CHUNK_ROWS and sum(map(len, chunk[:-1])) < CHUNK_BYTES
        for _, chunk in chunks
    )
