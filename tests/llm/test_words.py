"""Test that vectorised word splitting and hashing match per-text processing."""

from itertools import pairwise

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from ledger_lake.llm.arrays import pack, unpack
from ledger_lake.llm.texts import iter_slices
from ledger_lake.llm.words import RunHasher, split_normalised_words, split_words
from tests.llm.corpus import words_of

TEXT_FRAGMENTS = st.sampled_from(
    ["a", "é", "\0", " ", "\n", "\x1c", "\U0001f642", "b" * 7, "c" * 16]
)


@given(st.lists(st.none() | st.lists(TEXT_FRAGMENTS).map("".join)))
@settings(deadline=None, database=None)
def test_hashes_match_only_for_equal_words(texts):
    words = split_words(pa.array(["left out", *texts], pa.string())[1:])
    word_strings = words.strings(np.arange(len(words.starts))).to_pylist()
    assert [word_strings[start:end] for start, end in pairwise(words.bounds)] == list(
        map(words_of, texts)
    )
    hashes = words.hashes().tolist()
    assert (
        len(set(zip(word_strings, hashes)))
        == len(set(word_strings))
        == len(set(hashes))
    )


def test_normalised_words_ignore_case_and_punctuation():
    words = split_normalised_words(pa.array(["“ÉTÉ”—it's FINE!! 4。中"]))
    assert words.strings(np.arange(6)).to_pylist() == [
        "été",
        "it",
        "s",
        "fine",
        "4",
        "中",
    ]


def test_ngram_hash_is_independent_of_position():
    bigram_hashes = (
        RunHasher(split_words(pa.array(["a b a b b a"])).hashes()).of_all(2).tolist()
    )
    assert [bigram_hashes.index(bigram_hash) for bigram_hash in bigram_hashes] == [
        0,
        1,
        0,
        3,
        1,
    ]


def test_slices_cover_all_texts_and_stay_near_target_size():
    texts = pa.array(["x" * 1000] * 50 + ["y" * 50_000, None, ""])
    batches = [texts[row_slice] for row_slice in iter_slices(texts, 5000)]
    assert pa.concat_arrays(batches) == texts
    assert max(map(len, batches)) <= 6


def test_pack_uses_minimal_byte_width_and_round_trips():
    for values, byte_width in (([], 1), ([0, 255], 1), ([256], 2), ([1, 2**64 - 1], 8)):
        packed = pack(np.array(values, dtype=np.uint64))
        assert len(packed) == byte_width * len(values) + 1
        assert unpack(pa.scalar(packed)).tolist() == values
