"""Byte-level BPE: encode long texts in overlapping chunks, and decode to raw bytes.

A split pattern divides a text into pre-tokens (pieces), and no merge crosses their boundaries. A
scan that starts mid-text may split incorrectly at first, but once it reaches a boundary of the
full-text scan, all later boundaries match. Chunks can therefore be pre-tokenised by separate tasks
and merged at the first boundary that adjacent chunks share. The pieces are then encoded, with a
cache to avoid re-encoding duplicates.
"""

import base64
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import pairwise
from pathlib import Path
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tiktoken
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledger_lake.llm.arrays import lengths_to_bounds, pack, to_lists, unpack
from ledger_lake.llm.pretokens import Splitter
from ledger_lake.llm.texts import map_texts, iter_slices, sanitise_text

# The split pattern of the GPT-2 family of tokenizers.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# A chunk boundary can truncate the last pre-token and also change the one before it, as in "'l|l".
_UNSTABLE_PIECES = 2

_MAX_CACHED_PIECES = 1 << 18
_MAX_CACHED_PIECE_LENGTH = 64


@dataclass(frozen=True)
class Vocabulary:
    """Token merge ranks, which also serve as token ids, and the pre-tokenisation pattern.

    The pattern must match every character and must not use lookbehind.
    """

    ranks: dict[bytes, int]
    pattern: str = SPLIT_PATTERN

    @classmethod
    def load(cls, path: str | Path, pattern: str = SPLIT_PATTERN) -> Self:
        """Load a rank file with one Base64-encoded token and its rank per line."""
        lines = map(bytes.split, filter(None, Path(path).read_bytes().splitlines()))
        return cls(
            {base64.b64decode(token): int(rank) for token, rank in lines}, pattern
        )

    def tokens(self) -> pa.Array:
        """Return token bytes indexed by id, with a trailing null for unknown ids."""
        tokens_by_rank = {rank: token for token, rank in self.ranks.items()}
        return pa.array(
            [tokens_by_rank.get(rank) for rank in range(max(tokens_by_rank) + 2)],
            pa.binary(),
        )


def encode(
    docs_df: DataFrame,
    vocabulary: Vocabulary,
    chunk_chars: int = 32_768,
    overlap_chars: int = 256,
    round_trip: bool = False,
) -> DataFrame:
    """Return ``doc_id`` and ``token_ids`` for every row, including duplicates.

    There are no special tokens, and null or empty text yields no tokens. Text that fits in one
    chunk is encoded without a shuffle. Chunk size and overlap do not affect the result.
    ``round_trip`` adds the output of :func:`decode` as ``decoded``, without sending the ids to
    Python a second time.
    """
    if chunk_chars < 1 or overlap_chars < 0:
        raise ValueError("chunks need a positive size and an overlap of at least zero")
    text = sanitise_text().alias("text")
    docs_df = docs_df.select("doc_id", "text")
    may_span_chunks = F.zeroifnull(F.octet_length("text")) > chunk_chars
    output_schema = f"doc_id {dict(docs_df.dtypes)['doc_id']}, token_ids array<int>"
    output_schema += ", decoded binary" if round_trip else ""
    tokens = vocabulary.tokens() if round_trip else None
    splitter = Splitter(vocabulary.pattern)

    def append_output_columns(
        batch: pa.RecordBatch, ids: pa.ListArray
    ) -> pa.RecordBatch:
        batch = batch.append_column("token_ids", ids)
        return (
            batch.append_column("decoded", _concatenate(tokens, ids))
            if round_trip
            else batch
        )

    def encode_unchunked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _PieceEncoder(vocabulary)
        for batch in batches:
            for row_slice in iter_slices(batch["text"]):
                ids = encoder.encode(
                    map(splitter.split, batch["text"][row_slice].to_pylist())
                )
                yield append_output_columns(batch[row_slice].drop_columns("text"), ids)

    def encode_chunked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _PieceEncoder(vocabulary)
        for batch in batches:
            ids = encoder.encode(
                _merge_chunks(chunks.values, splitter) for chunks in batch["chunks"]
            )
            yield append_output_columns(batch.select(["copies", "doc_id"]), ids)

    short_docs_df = docs_df.filter(~may_span_chunks).select("doc_id", text)
    long_docs_df = docs_df.filter(may_span_chunks).select("doc_id", text)
    encoded_long_df = (
        _pretokenised_chunks(long_docs_df, splitter, chunk_chars, overlap_chars)
        .mapInArrow(encode_chunked, f"copies bigint, {output_schema}")
        .withColumn("copies", F.explode(F.sequence(F.lit(1), "copies")))
    )
    return short_docs_df.mapInArrow(encode_unchunked, output_schema).unionByName(
        encoded_long_df.drop("copies")
    )


def decode(token_ids: Column | str, vocabulary: Vocabulary) -> Column:
    """Decode token ids to bytes, which may not be valid UTF-8 if the ids cover only part of a text.

    Returns null if the array is null or contains a null or unknown id.
    """
    tokens = vocabulary.tokens()

    def on_batch(id_lists: pa.Array) -> pa.Array:
        return _concatenate(tokens, id_lists)

    return F.arrow_udf(on_batch, "binary")(token_ids)


def _concatenate(tokens: pa.Array, id_lists: pa.ListArray) -> pa.Array:
    bounds = lengths_to_bounds(id_lists.value_lengths().fill_null(0).to_numpy())
    unknown_id = len(tokens) - 1
    ids = id_lists.flatten().fill_null(unknown_id).to_numpy()
    token_bytes = tokens.take(np.where((ids < 0) | (ids > unknown_id), unknown_id, ids))
    return pc.if_else(
        id_lists.is_valid(), pc.binary_join(to_lists(bounds, token_bytes), b""), None
    )


class _PieceEncoder(dict):
    """Bounded cache that maps pre-tokens to packed token ids, encoding them on a miss."""

    def __init__(self, vocabulary: Vocabulary):
        match_all_pattern = r"[\s\S]+"
        self._merges = tiktoken.Encoding(
            "pieces",
            pat_str=match_all_pattern,
            mergeable_ranks=vocabulary.ranks,
            special_tokens={},
        )

    def __missing__(self, piece: str) -> bytes:
        ids = np.array(self._merges.encode_ordinary(piece), dtype=np.int32).tobytes()
        if len(self) >= _MAX_CACHED_PIECES:
            self.clear()
        if len(piece) <= _MAX_CACHED_PIECE_LENGTH:
            self[piece] = ids
        return ids

    def encode(self, texts: Iterable[list[str]]) -> pa.ListArray:
        """Return the token ids of each pre-tokenised text."""
        packed = [b"".join(map(self.__getitem__, pieces)) for pieces in texts]
        ids = np.frombuffer(b"".join(packed), dtype=np.int32)
        return to_lists(
            lengths_to_bounds([len(id_bytes) // ids.itemsize for id_bytes in packed]),
            ids,
        )


def _pretokenised_chunks(
    docs_df: DataFrame, splitter: Splitter, chunk_chars: int, overlap_chars: int
) -> DataFrame:
    """Return each distinct row with its occurrence count (``copies``) and ordered ``chunks``.

    A chunk's ``text`` excludes the overlap, while its pre-token ``lengths`` include it.
    """

    def split_into_chunks(texts: pa.Array) -> pa.Array:
        chunks = [
            [
                text[start : start + chunk_chars + overlap_chars]
                for start in range(0, len(text), chunk_chars)
            ]
            for text in texts.to_pylist()
        ]
        return pa.array(chunks, pa.list_(pa.string()))

    def compute_piece_lengths(chunks: pa.Array) -> pa.Array:
        chunk_pieces = map(splitter.split, chunks.to_pylist())
        return pa.array(
            [pack(np.fromiter(map(len, pieces), np.int64)) for pieces in chunk_pieces]
        )

    key_columns = ["doc_id", "digest"]
    chunks = F.posexplode_outer(
        map_texts(split_into_chunks, "array<string>", "text")
    ).alias("index", "text")
    chunks_df = (
        docs_df.select("doc_id", F.unhex(F.sha2("text", 256)).alias("digest"), "text")
        .select(*key_columns, chunks)
        .groupBy(*key_columns, "index", "text")
        .agg(F.count("*").alias("copies"))
    )
    lengths = map_texts(compute_piece_lengths, "binary", "text").alias("lengths")
    chunk = F.struct("index", F.left("text", F.lit(chunk_chars)).alias("text"), lengths)
    return (
        chunks_df.select(*key_columns, "copies", chunk.alias("chunk"))
        .groupBy(*key_columns, "copies")
        .agg(F.sort_array(F.collect_list("chunk")).alias("chunks"))
    )


def _merge_chunks(chunks: pa.StructArray, splitter: Splitter) -> list[str]:
    """Merge the pre-tokens of overlapping chunks into the pre-tokens of the full text.

    If a pre-token is longer than the overlap and leaves no shared boundary, scanning resumes from
    the last confirmed boundary until it reaches one of the next chunk's boundaries or passes them.
    """
    chunk_texts = chunks.field("text").to_pylist()
    text = "".join(chunk_texts)
    boundaries, find_next_boundary = [0], splitter.next_cut(text)

    def append_next_boundary() -> None:
        boundaries.append(find_next_boundary(boundaries[-1]))

    for start, lengths in zip(
        lengths_to_bounds(list(map(len, chunk_texts))), chunks.field("lengths")
    ):
        candidate_boundaries = start + lengths_to_bounds(
            unpack(lengths)[:-_UNSTABLE_PIECES]
        )
        while boundaries[-1] < candidate_boundaries[-1]:
            match_index = np.searchsorted(candidate_boundaries, boundaries[-1])
            if candidate_boundaries[match_index] == boundaries[-1]:
                boundaries += candidate_boundaries[match_index + 1 :].tolist()
            else:
                append_next_boundary()
    while boundaries[-1] < len(text):
        append_next_boundary()
    return [text[start:end] for start, end in pairwise(boundaries)]
