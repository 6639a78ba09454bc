"""String similarity join for edit distances up to two, without an all-pairs comparison.

Each string is split into segments. Two edits affect at most two segments, so the others appear
unchanged in any match, shifted by at most one character (based on Li, Deng, Wang and Feng,
"Pass-Join", 2011). Strings are therefore joined on what remains after dropping two segments. There
are no false negatives, and only strings that already share most of their characters are compared.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledger_lake.operators.lookup import lookup_join

MAX_EDITS = 2

# Possible length changes of the first and second dropped segments in the longer string.
_LENGTH_DELTAS = ((0, 0), (1, 0), (1, 1), (0, 1), (1, -1), (-1, 1))


def find_similar_pairs(rows: DataFrame, block_col: str, text_col: str) -> DataFrame:
    """Find unique pairs of different strings within two edits that share a blocking key.

    Returns ``block_col``, ``text_col``, ``other_<text_col>`` and the edit ``distance`` in code
    points. ``rows`` is evaluated several times, so it should be cheap to compute.
    """
    values = rows.select(block_col, text_col).dropna().distinct()
    # Larger blocks use more segments to reduce false-positive candidates.
    num_segments = F.greatest(
        F.ceil(1.5 * F.log10("count")), F.lit(MAX_EDITS + 1)
    ).cast("int")
    block_sizes = values.groupBy(block_col).count().filter(F.col("count") > 1)
    values = lookup_join(
        values,
        block_sizes.select(block_col, num_segments.alias("_segments")),
        block_col,
        "inner",
    )

    other_text_col = f"other_{text_col}"
    other_block_col = f"other_{block_col}"
    shorter = _compute_signatures(values, block_col, text_col, _LENGTH_DELTAS[:1])
    longer = _compute_signatures(values, block_col, text_col, _LENGTH_DELTAS).toDF(
        other_block_col, other_text_col, "_signature"
    )
    is_ordered = F.struct(F.length(text_col), F.col(text_col).alias("text")) < F.struct(
        F.length(other_text_col), F.col(other_text_col).alias("text")
    )
    return (
        # The planner underestimates the exploded signatures and might otherwise broadcast them.
        shorter.hint("merge")
        .join(longer, "_signature")
        .filter((F.col(block_col) == F.col(other_block_col)) & is_ordered)
        .select(
            block_col,
            text_col,
            other_text_col,
            F.levenshtein(text_col, other_text_col, MAX_EDITS).alias("distance"),
        )
        .filter(F.col("distance") > 0)
        .distinct()
    )


def _compute_signatures(
    values: DataFrame,
    block_col: str,
    text_col: str,
    length_deltas: tuple[tuple[int, int], ...],
) -> DataFrame:
    """Hash the remainder of each string for every pair of dropped segments and length deltas."""
    first = F.col("_first")
    second = F.col("_second")
    num_segments = F.col("_segments")
    delta_pairs = F.array(
        *(F.struct(F.lit(delta1), F.lit(delta2)) for delta1, delta2 in length_deltas)
    )
    first_delta = F.col("_shift")
    second_delta = F.col("_rest")
    combinations = (
        values.withColumn("_first", F.explode(F.sequence(F.lit(0), num_segments - 2)))
        .withColumn("_second", F.explode(F.sequence(first + 1, num_segments - 1)))
        .select("*", F.inline(delta_pairs).alias("_shift", "_rest"))
        # Adjacent segments have nothing between them, so only their combined delta matters.
        .filter((second > first + 1) | second_delta.between(0, first_delta))
    )
    base_length = F.length(text_col) - first_delta - second_delta

    def get_segment_start(segment: Column) -> Column:
        return F.floor(segment * base_length / num_segments).cast("int")

    middle_start = get_segment_start(first + 1)
    substrings = (
        F.left(F.col(text_col), get_segment_start(first)),
        F.substr(
            F.col(text_col),
            middle_start + first_delta + 1,
            get_segment_start(second) - middle_start,
        ),
        F.right(F.col(text_col), base_length - get_segment_start(second + 1)),
    )
    signature = F.xxhash64(block_col, base_length, first, second, *substrings)
    return combinations.select(block_col, text_col, signature.alias("_signature"))
