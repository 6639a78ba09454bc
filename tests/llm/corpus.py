"""Helpers for building small synthetic test corpora."""

import random
import re
import string
from collections.abc import Callable, Sequence
from itertools import combinations, product

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

_SYLLABLES = ("ka", "lo", "mi", "ré", "su", "ten", "ör", "pa", "ni", "do", "ve", "sha")
WORDS = [
    "".join(parts) for size in (1, 2, 3) for parts in product(_SYLLABLES, repeat=size)
]
_FREQUENCIES = [1 / rank for rank in range(5, len(WORDS) + 5)]
_ASCII_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)

# Column names the operators use internally.
CONFLICTING_COLUMNS = (
    "key row label score fold count spans leaks block doc copies index cell class_id kept start "
    "token_ids n_links first vector"
).split()

Rows = Sequence[tuple[int | None, str | None]]


def generate_text(seed: int, n_words: int) -> str:
    """Generate text with Zipf-like word frequencies, deterministic for a given seed."""
    return " ".join(random.Random(seed).choices(WORDS, _FREQUENCIES, k=n_words))


def apply_random_edits(text: str, seed: int, n_edits: int) -> str:
    """Apply random word substitutions, insertions and deletions to the text."""
    rng, words = random.Random(seed), text.split(" ")
    for edit_index in range(n_edits):
        position = rng.randrange(len(words))
        n_deleted, n_inserted = rng.choice([(1, 1), (0, 1), (1, 0)])
        words[position : position + n_deleted] = [
            f"new{seed}x{edit_index}"
        ] * n_inserted
    return " ".join(words)


def edge_case_rows() -> Rows:
    """Return rows with null, empty and long texts, unusual characters, and duplicate or null ids."""
    return [
        (9001, None),
        (9002, ""),
        (9003, " \t\r\n\x0b\x0c "),
        (9004, "one"),
        (9005, " ONE\n"),
        (9006, "É é \x00 \U0001f642 中文。 a b \x1c"),
        (9007, "x" * 70_000 + " " + "x" * 69_999 + "y"),
        (9008, generate_text(9008, 30_000)),
        (9009, generate_text(9009, 60)),
        (9009, generate_text(9009, 60)),
        (9010, generate_text(9010, 60)),
        (9010, generate_text(9011, 60)),
        (None, generate_text(9012, 60)),
        (None, generate_text(9011, 60)),
        (None, None),
        (-1, generate_text(9013, 60)),
    ]


def documents(spark: SparkSession, rows: Rows) -> DataFrame:
    """Create a documents DataFrame with a few partitions and extra conflicting columns."""
    return with_conflicting_columns(
        spark.createDataFrame(rows, "doc_id bigint, text string").coalesce(3)
    )


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    """Add a string column for each name in ``CONFLICTING_COLUMNS`` not already present."""
    return df.withColumns(
        {name: F.lit("extra") for name in CONFLICTING_COLUMNS if name not in df.columns}
    )


def labels(
    spark: SparkSession, rows: Sequence[tuple[int | None, int | None]]
) -> DataFrame:
    """Create a DataFrame of (doc_id, label) rows with extra conflicting columns."""
    rows = spark.createDataFrame(rows, "doc_id bigint, label int").coalesce(2)
    return with_conflicting_columns(rows).withColumn("text", F.lit("extra"))


def words_of(text: str | None, lower: bool = False) -> list[str]:
    """Split the text on ASCII whitespace, optionally lowercasing ASCII letters."""
    return re.findall(
        r"[^\x20\x09-\x0D]+", (text or "").translate(_ASCII_LOWER if lower else {})
    )


def brute_force_components(
    ids: Sequence[int | None], is_linked: Callable[[int, int], bool]
) -> list[tuple]:
    """Compare all pairs to get each row's degree and the minimum id in its connected component."""
    degrees = [0] * len(ids)
    components = [{row} for row in range(len(ids))]
    for i, j in combinations(range(len(ids)), 2):
        if is_linked(i, j):
            degrees[i] += 1
            degrees[j] += 1
            if components[i] is not components[j]:
                for row in (merged := components[i] | components[j]):
                    components[row] = merged
    component_members = (
        [ids[row] for row in component if ids[row] is not None]
        for component in components
    )
    return [
        (degree, min(member_ids, default=None))
        for degree, member_ids in zip(degrees, component_members)
    ]
