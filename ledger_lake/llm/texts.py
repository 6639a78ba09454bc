"""Helpers for processing text in size-bounded slices and joining results back to documents."""

from collections.abc import Callable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledger_lake.llm.arrays import run_bounds

# Vectorised code needs tens of bytes of memory per byte of text. A longer text gets its own slice.
SLICE_BYTES = 1 << 21
_BYTES_PER_ROW = 64


def sanitise_text(text: Column | str = "text") -> Column:
    """Replace nulls with an empty string and invalid UTF-8 bytes with U+FFFD."""
    return F.coalesce(F.make_valid_utf8(text), F.lit(""))


def document_join_key() -> Column:
    """Build a key for joining results back to documents, even with null or duplicate IDs.

    Rows with the same key have the same text, and therefore the same results.
    """
    doc_id = F.coalesce(F.col("doc_id").cast("bigint"), F.lit(-1))
    return F.struct(doc_id.alias("id"), F.xxhash64("text").alias("text_hash"))


def iter_slices(texts: pa.Array, target_bytes: int = SLICE_BYTES) -> Iterator[slice]:
    """Split a column into consecutive slices of whole texts, about ``target_bytes`` each."""
    row_bytes = (
        pc.binary_length(texts).fill_null(0).to_numpy().astype(np.int64)
        + _BYTES_PER_ROW
    )
    total_bytes = max(int(row_bytes.sum()), 1)
    slice_ids = (
        (np.cumsum(row_bytes) - row_bytes)
        * max(round(total_bytes / target_bytes), 1)
        // total_bytes
    )
    return (
        slice(start, end) for start, end in pairwise(run_bounds(slice_ids).tolist())
    )


def map_texts(
    func: Callable[[pa.Array], pa.Array], return_type: str, text: Column | str
) -> Column:
    """Apply ``func`` to slices of a text column as an Arrow UDF, producing one value per text."""

    def process_batch(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [func(texts[row_slice]) for row_slice in iter_slices(texts)]
        )

    return F.arrow_udf(process_batch, return_type)(sanitise_text(text))


def make_slice_mapper(func: Callable[[pa.RecordBatch], pa.RecordBatch]) -> Callable:
    """Wrap ``func`` for ``mapInArrow``. It runs per slice and may return any number of rows."""

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_slice in iter_slices(batch["text"]):
                yield func(batch[row_slice])

    return process_batches


def unique_column_name(df: DataFrame, name: str) -> str:
    """Return a temporary column name that does not collide with any column in ``df``."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name = f"_{name}"
    return name
