"""Tests for chunked BPE encoding against unchunked tiktoken, and for round-trip decoding."""

import random
from collections import Counter
from dataclasses import replace

import pytest
import tiktoken

from ledger_lake.llm.bpe import SPLIT_PATTERN, decode, encode
from ledger_lake.llm.pretokens import Splitter, all_characters
from ledger_lake.llm.queries import load_multilingual_vocabulary
from tests.llm.corpus import documents, edge_case_rows

# Groups digits in threes, so scans that start misaligned in a long number never resynchronise.
DIGITS_IN_THREES = r"\p{N}{1,3}| ?\p{L}+|\s*[\r\n]|\s+(?!\S)|[\s\S]"


@pytest.fixture(scope="module")
def vocabulary():
    return load_multilingual_vocabulary()


def boundary_case_texts() -> list[str]:
    """Return texts likely to expose tokenisation errors at chunk boundaries."""
    rng = random.Random(0)
    fragments = [
        "'ll",
        "'",
        "l",
        "'s",
        " ",
        "  ",
        "\n",
        "word",
        "é",
        "42",
        "?!",
        "\U0001f642",
        "\x85",
    ]
    texts = ["".join(rng.choices(fragments, k=80)) for _ in range(60)]
    return texts + [" " * 200 + "a", "7" * 200, "a" * 90 + " b c" * 30, "<|endoftext|>"]


@pytest.mark.parametrize(
    "pattern, chunking, more",
    [
        (SPLIT_PATTERN, (), edge_case_rows()),
        (SPLIT_PATTERN, (16, 8), edge_case_rows()[8:]),
        (SPLIT_PATTERN, (5, 0), []),
        (DIGITS_IN_THREES, (10, 25), []),
    ],
    ids=["default chunks", "tiny chunks", "no overlap", "scans out of step"],
)
def test_chunked_encoding_matches_tiktoken_and_round_trips(
    spark, vocabulary, pattern, chunking, more
):
    rows = [*enumerate(boundary_case_texts()), *more]
    vocabulary = replace(vocabulary, pattern=pattern)
    reference = tiktoken.Encoding(
        "whole", pat_str=pattern, mergeable_ranks=vocabulary.ranks, special_tokens={}
    )
    encoded_df = encode(documents(spark, rows), vocabulary, *chunking)
    results = encoded_df.select("*", decode("token_ids", vocabulary)).collect()
    assert Counter(
        (doc_id, tuple(ids), bytes(decoded)) for doc_id, ids, decoded in results
    ) == Counter(
        (doc_id, tuple(reference.encode_ordinary(text or "")), (text or "").encode())
        for doc_id, text in rows
    )


@pytest.mark.parametrize("chunking", [(), (7, 3)], ids=["whole", "stitched"])
def test_encoding_of_recent_unicode_characters_matches_tiktoken(
    spark, vocabulary, chunking
):
    recent_chars = "\u088f\ua7ce\U00011de0\U000323b0"
    rows = [
        (n, f"a{char}'s 1{char}'ll {char}. b{char}" * 3)
        for n, char in enumerate(recent_chars)
    ]
    reference = tiktoken.Encoding(
        "whole",
        pat_str=SPLIT_PATTERN,
        mergeable_ranks=vocabulary.ranks,
        special_tokens={},
    )
    encoded_df = encode(documents(spark, rows), vocabulary, *chunking)
    assert dict(encoded_df.collect()) == {
        n: reference.encode_ordinary(text) for n, text in rows
    }


@pytest.mark.parametrize("kind", [r"\p{L}", r"\p{N}", r"\s"])
def test_character_classes_match_tiktoken(vocabulary, kind):
    class_encoding = tiktoken.Encoding(
        "class", pat_str=kind, mergeable_ranks=vocabulary.ranks, special_tokens={}
    )
    expected_chars = class_encoding.decode(
        class_encoding.encode_ordinary(all_characters())
    )
    assert not set(Splitter(kind).split(all_characters())) ^ set(expected_chars)


def test_decode_returns_raw_bytes_or_null(spark, vocabulary):
    lead_byte_id = vocabulary.ranks[b"\xc3"]
    id_lists = [[lead_byte_id], [], None, [lead_byte_id, None], [-1], [10**6]]
    ids_df = spark.createDataFrame(
        [(ids,) for ids in id_lists], "ids array<int>"
    ).coalesce(1)
    decoded = [row[0] for row in ids_df.select(decode("ids", vocabulary)).collect()]
    assert decoded == [b"\xc3", b"", None, None, None, None]


def test_empty_input_returns_no_rows(spark, vocabulary):
    assert encode(documents(spark, []), vocabulary).collect() == []
